"""Hourly bars kept current from a stream of one-minute rows.

The aggregation keeps one state row per (symbol, hour) with no watermark, so
rows of any age still update their bucket (late backfills are the norm).  Each
micro-batch publishes the buckets it changed into its own folder of the bar
table (``epoch=<id>``, overwritten if the batch is replayed after a restart);
the current table is the newest version of every bucket.  With the state
store and the checkpoint, a restart neither loses nor double counts rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from barhouse.functions.timeframes import session_bucket
from barhouse.operators.rollup import BAR_OUT

PUBLISHED_SCHEMA = (
    "symbol string, ts timestamp_ntz, open double, high double, low double, close double, volume double, epoch bigint"
)


def hourly_updates(minute_stream: DataFrame) -> DataFrame:
    """Streaming aggregation of one-minute rows into hourly session-grid bars."""
    order = F.struct(F.col("ts"), F.col("import_id"), F.col("line_no"))
    rows = minute_stream.where(F.col("ts").isNotNull()).withColumn("_bucket", session_bucket(F.col("ts"), 60))
    return rows.groupBy("symbol", "_bucket").agg(
        F.min_by("open", order).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", order).alias("close"),
        F.sum("volume").alias("volume"),
    ).withColumnRenamed("_bucket", "ts")


def start_hourly_rollup(minute_stream: DataFrame, table_dir: str, checkpoint: str,
                        live: bool = False) -> StreamingQuery:
    """Start the stream; every micro-batch writes its changed buckets to ``table_dir/epoch=<id>``."""

    def publish(changed: DataFrame, epoch: int) -> None:
        changed.select(*BAR_OUT).write.mode("overwrite").parquet(f"{table_dir}/epoch={epoch}")

    writer = (
        hourly_updates(minute_stream)
        .writeStream.outputMode("update")
        .option("checkpointLocation", checkpoint)
        .foreachBatch(publish)
    )
    writer = writer.trigger(processingTime="10 seconds") if live else writer.trigger(availableNow=True)
    return writer.start()


def current_bars(spark: SparkSession, table_dir: str) -> DataFrame:
    """Newest published version of every (symbol, hour) bar."""
    versions = spark.read.schema(PUBLISHED_SCHEMA).parquet(table_dir)
    row = F.struct(*[F.col(c) for c in BAR_OUT[2:]])
    return (
        versions.groupBy("symbol", "ts")
        .agg(F.max_by(row, F.col("epoch")).alias("r"))
        .select("symbol", "ts", *[F.col(f"r.{c}").alias(c) for c in BAR_OUT[2:]])
    )
