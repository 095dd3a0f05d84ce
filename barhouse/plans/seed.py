"""Synthetic one-minute bars for configured symbols (charts and backtests without real data)."""

from __future__ import annotations

import math
import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barhouse.functions.symbols import import_symbol
from barhouse.operators import rollup as R
from barhouse.plans.imports import write_store
from barhouse.session import scratch_path
from barhouse.sources.tables import read_table

SEED_START = datetime(2025, 6, 24, 0, 0)
SEED_DAYS = 7
START_PRICE = 100.0
VOLATILITY = 0.001
PRICE_FLOOR = 0.01
SEED = 42


def _uniform(symbol: Column, minute: Column, stream: int, seed: int) -> Column:
    """Deterministic uniform in (0, 1) from (symbol, minute, stream, seed), whatever the partitioning."""
    h = F.xxhash64(symbol, minute, F.lit(stream), F.lit(seed))
    return (F.pmod(h, F.lit(1 << 52)).cast("double") + 0.5) / float(1 << 52)


def _normal(symbol: Column, minute: Column, stream: int, seed: int) -> Column:
    """Standard normal deviate by the Box-Muller transform of two hashed uniforms."""
    u1 = _uniform(symbol, minute, 2 * stream, seed)
    u2 = _uniform(symbol, minute, 2 * stream + 1, seed)
    return F.sqrt(-2.0 * F.log(u1)) * F.cos(2 * math.pi * u2)


def random_walk(symbols: DataFrame, start: datetime = SEED_START, days: int = SEED_DAYS,
                price: float = START_PRICE, sigma: float = VOLATILITY, seed: int = SEED) -> DataFrame:
    """One bar per symbol and minute: close = previous close * (1 + N(0, sigma)), open = previous close.

    Returns are hashed from (symbol, minute, seed), so the same seed gives the
    same rows on any cluster; the path is a running sum of log returns per
    symbol (one window partition per symbol, bounded by the minutes seeded).
    """
    # Every symbol gets every minute: the minute numbers are generated per row.
    minutes = symbols.withColumn("m", F.explode(F.sequence(F.lit(0).cast("bigint"), F.lit(days * 1440 - 1).cast("bigint"))))
    s, m = F.col("symbol"), F.col("m")
    r = F.greatest(F.lit(-0.99), _normal(s, m, 0, seed) * sigma)
    w = Window.partitionBy("symbol").orderBy("m")
    path = minutes.withColumn("_lr", F.log1p(r)).withColumn(
        "close", F.greatest(F.lit(PRICE_FLOOR), price * F.exp(F.sum("_lr").over(w.rowsBetween(Window.unboundedPreceding, 0))))
    )
    path = path.withColumn("open", F.coalesce(F.lag("close", 1).over(w), F.lit(price)))
    up = F.abs(_normal(s, m, 1, seed)) * (sigma / 2)
    down = F.least(F.abs(_normal(s, m, 2, seed)) * (sigma / 2), F.lit(0.5))
    vol = F.floor(_uniform(s, m, 6, seed) * 491) + 10
    start_ts = F.lit(start).cast("timestamp_ntz")
    return path.select(
        "symbol",
        (start_ts + F.make_dt_interval(mins=m.cast("int"))).alias("ts"),
        "open",
        (F.greatest("open", "close") * (1 + up)).alias("high"),
        (F.least("open", "close") * (1 - down)).alias("low"),
        "close",
        vol.cast("double").alias("volume"),
    )


def synthetic_minute_bars(spark: SparkSession, base: str) -> DataFrame:
    """Seed bars for every configured symbol and write them with their seven UTC rollups."""
    symbols = read_table(spark, base, "settings_saves").select(import_symbol(F.col("symbol")).alias("symbol")).distinct()
    bars = random_walk(symbols)
    root = scratch_path(spark, f"seeded-{uuid.uuid4().hex}")
    write_store(bars.withColumn("tf", F.lit("1m")), f"{root}/store", ["tf", "symbol"])
    stored = spark.read.schema(
        "ts timestamp_ntz, open double, high double, low double, close double, volume double, tf string, symbol string"
    ).parquet(f"{root}/store").where(F.col("tf") == "1m").select(*R.BAR_OUT)
    parts = [
        ("5m", R.rollup_utc_intraday(stored, 5)), ("15m", R.rollup_utc_intraday(stored, 15)),
        ("30m", R.rollup_utc_intraday(stored, 30)), ("1h", R.rollup_utc_intraday(stored, 60)),
        ("4h", R.rollup_utc_intraday(stored, 240)), ("1d", R.rollup_utc_days(stored)), ("1w", R.rollup_utc_weeks(stored)),
    ]
    rolled = None
    for tf, df in parts:
        t = df.withColumn("tf", F.lit(tf))
        rolled = t if rolled is None else rolled.unionByName(t)
    write_store(rolled, f"{root}/store", ["tf", "symbol"])
    return stored
