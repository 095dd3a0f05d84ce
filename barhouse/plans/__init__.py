"""Query plans over the stored tables.

Each public function takes ``(spark, base)`` where ``base`` is the folder that
holds the tables as ``<name>.parquet``, and returns a lazy DataFrame.  Where a
result can be stated in SQL, the module keeps that statement beside the code
as a constant (``*_SQL``); the tests run it with DuckDB over the same tables and
compare.
"""
