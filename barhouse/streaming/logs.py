"""Frontend log ingestion as a stream.

Batches arrive as rows of (batch_id, entries); each entry becomes one record
with a normalised level.  The file sink appends JSON lines and records every
committed micro-batch in its metadata log, and the checkpoint remembers which
input was consumed: a restarted query neither loses nor re-appends committed
batches.  Re-sent batches (a second attempt with the same entries) are kept,
as delivery is at-least-once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from barhouse.operators.logs import frontend_records

LIVE_TRIGGER = "3 seconds"
RECORD_SCHEMA = (
    "batch_id bigint, pos int, timestamp string, source string, level string, message string, "
    "context string, stack string"
)


def start_log_stream(batches: DataFrame, log_dir: str, checkpoint: str, live: bool = False) -> StreamingQuery:
    """Start appending normalised records of a streaming batch source to ``log_dir`` as JSON lines."""
    writer = (
        frontend_records(batches)
        .writeStream.format("json")
        .option("path", log_dir)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(processingTime=LIVE_TRIGGER) if live else writer.trigger(availableNow=True)
    return writer.start()


def read_log_store(spark: SparkSession, log_dir: str) -> DataFrame:
    """Committed records of the log folder (the sink's metadata log hides partial output)."""
    return spark.read.schema(RECORD_SCHEMA).json(log_dir)
