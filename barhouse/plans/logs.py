"""Log queries and the log ingestion stream over the stored tables."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.operators import logs as L
from barhouse.session import scratch_path
from barhouse.sources.logs import parse_records
from barhouse.sources.tables import read_table, table_path
from barhouse.streaming.logs import read_log_store, start_log_stream


def log_records(spark: SparkSession, base: str) -> DataFrame:
    """Typed records of the JSON-lines application log."""
    return parse_records(read_table(spark, base, "log_lines"))


def log_file_load(spark: SparkSession, base: str) -> DataFrame:
    """Typed records of the JSON-lines application log, blank and malformed lines skipped."""
    return log_records(spark, base)


def log_query(spark: SparkSession, base: str) -> DataFrame:
    """Log viewer: the last 200 error records in file order, newest first."""
    top = L.tail(log_records(spark, base), level="error", limit=200)
    return top.select("rank", "seq", "timestamp", "source", "message")


def log_levels(spark: SparkSession, base: str) -> DataFrame:
    """Each log record's level normalised by the rule of its source."""
    return L.normalised_levels(log_records(spark, base))


def log_context(spark: SparkSession, base: str) -> DataFrame:
    """Log contexts flattened into (seq, key, value type, value) rows."""
    return L.context_entries(log_records(spark, base))


def log_error_groups(spark: SparkSession, base: str) -> DataFrame:
    """Recurring errors of the application log: how often each kind occurred, and when first and last."""
    return L.error_groups(log_records(spark, base))


def dashboard_counts(spark: SparkSession, base: str) -> DataFrame:
    """Dashboard tiles: sessions, configured symbols and alerts among the latest 500 log records."""
    return L.dashboard(
        read_table(spark, base, "backtest_sessions"), read_table(spark, base, "settings_saves"), log_records(spark, base)
    )


def stream_table(spark: SparkSession, base: str, name: str, **options: str) -> DataFrame:
    """A stored table, one file or a folder of part files, read as a file stream."""
    schema = read_table(spark, base, name).schema
    # A stream's path must be a folder or a pattern; this pattern matches the table's own name alone.
    return spark.readStream.schema(schema).options(**options).parquet(f"{table_path(base, name)[:-1]}[t]")


def log_stream(spark: SparkSession, base: str) -> DataFrame:
    """Run the log ingestion stream over all stored batches, then read the appended records."""
    root = scratch_path(spark, f"log-stream-{uuid.uuid4().hex}")
    q = start_log_stream(stream_table(spark, base, "log_batches"), f"{root}/logs", f"{root}/checkpoint")
    q.awaitTermination()
    return read_log_store(spark, f"{root}/logs")


# ---------------------------------------------------------------------------
# DuckDB statements.

LOG_STREAM_SQL = """
SELECT batch_id, CAST(pos AS INTEGER) AS pos, e.timestamp, 'frontend' AS source,
  CASE WHEN lower(e.level) IN ('info', 'warning', 'error') THEN lower(e.level)
       WHEN lower(e.level) = 'warn' THEN 'warning'
       WHEN lower(e.level) IN ('critical', 'err') THEN 'error' ELSE 'info' END AS level,
  e.message,
  CASE WHEN json_valid(e.context) AND json_type(e.context) = 'OBJECT' THEN e.context ELSE '{}' END AS context,
  e.stack
FROM (SELECT batch_id, unnest(entries) AS e, unnest(range(1, len(entries) + 1)) AS pos FROM log_batches)
WHERE NOT coalesce(contains(e.message, '/1.1/logs'), false)
"""
