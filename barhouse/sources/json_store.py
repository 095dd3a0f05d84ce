"""JSON files as the terminal keeps them: keyed records, documents and JSON-lines logs.

* Keyed records (symbol settings, backtest sessions): one JSON object whose
  keys are record ids and whose values are the records.  An unreadable file
  reads as no records.
* Documents (saved chart layouts): one JSON document per file; bad files are
  skipped.
* JSON-lines logs: one record per line, in file order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.sources.logs import parse_records

SETTINGS_RECORD = (
    "name string, ticker string, description string, type string, exchange string, session string, "
    "timezone string, symbol_logo string, pricescale bigint"
)
SESSION_RECORD = (
    "id string, name string, symbol string, all_instruments boolean, all_time boolean, "
    "time_start string, time_end string, created_at bigint"
)
LAYOUT_DOCUMENT = "id string, name string, content string, timestamp bigint, clientId string, userId string"


def read_keyed_records(spark: SparkSession, path: str, record_schema: str, key: str = "key") -> DataFrame:
    """Rows (key, record fields...) from files each holding one JSON object of records."""
    text = spark.read.option("wholetext", True).text(path)
    parsed = text.select(F.from_json("value", f"map<string, struct<{record_schema}>>").alias("m"))
    return parsed.select(F.explode("m").alias(key, "r")).select(key, "r.*")


def read_documents(spark: SparkSession, folder: str, schema: str = LAYOUT_DOCUMENT) -> DataFrame:
    """One row per JSON document file in ``folder``; files that do not parse are skipped."""
    return spark.read.schema(schema).option("multiLine", True).option("mode", "DROPMALFORMED").json(folder)


def read_log_file(spark: SparkSession, path: str) -> DataFrame:
    """Typed records of a JSON-lines log; ``seq`` grows with the position of the line in the file."""
    lines = spark.read.text(path).select(F.monotonically_increasing_id().alias("seq"), F.col("value").alias("line"))
    return parse_records(lines)
