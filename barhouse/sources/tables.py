"""Parquet table access.

Tables live as ``<base>/<name>.parquet``.  Readers return lazy DataFrames, so
Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from barhouse.session import pin_utc

BAR_COLUMNS = ["symbol", "ts", "open", "high", "low", "close", "volume"]


def table_path(base: str, name: str) -> str:
    return os.path.join(base, f"{name}.parquet")


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table by name from the folder ``base``."""
    pin_utc(spark)
    return spark.read.parquet(table_path(base, name))


def minute_bars(spark: SparkSession, base: str) -> DataFrame:
    """The one-minute bar store with its load lineage (import_id, line_no)."""
    return read_table(spark, base, "minute_bars")
