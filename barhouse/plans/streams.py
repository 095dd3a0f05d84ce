"""Streaming rollup over the stored one-minute table."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession

from barhouse.plans.logs import stream_table
from barhouse.session import scratch_path
from barhouse.streaming.rollup import current_bars, start_hourly_rollup


def streaming_rollup_1h(spark: SparkSession, base: str) -> DataFrame:
    """Stream the minute table through the hourly rollup and read the published bars."""
    root = scratch_path(spark, f"hourly-stream-{uuid.uuid4().hex}")
    q = start_hourly_rollup(stream_table(spark, base, "minute_bars"), f"{root}/bars", f"{root}/checkpoint")
    q.awaitTermination()
    return current_bars(spark, f"{root}/bars")
