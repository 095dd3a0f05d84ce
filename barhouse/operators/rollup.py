"""OHLCV rollups of one-minute bars.

Row order inside a bucket is (ts, import_id, line_no): the store has no key,
so repeated and conflicting rows are all kept and the load lineage breaks ties.

Null rules differ by policy, on purpose:

* intraday (5m..4h) and every UTC-grid bar: open/close are the values of the
  first/last row even when null; volume is null when all volumes are null;
* session days and weeks: open/close skip nulls; volume is 0.0 when none.

``rollup_all`` computes every session timeframe from one pass over the
one-minute rows: they are aggregated once to 5-minute partials (carrying the
skip-null open/close beside the plain ones) and every coarser bar is built from
those.  Five-minute buckets nest in every coarser bucket (the session grid's
15m, 30m, 1h and 4h buckets, and New York session days, whose 17:00 boundary
is a whole UTC hour; weeks are built from the days), so the result equals the
direct rollup while only the first step touches the one-minute data.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.session import materialize
from barhouse.functions.timeframes import (
    INTRADAY_MINUTES,
    date_start,
    session_bucket,
    session_date,
    utc_bucket,
    utc_week_start,
)

OHLCV = ["open", "high", "low", "close", "volume"]
BAR_OUT = ["symbol", "ts", *OHLCV]
TIMEFRAMES = ["1m", "5m", "15m", "30m", "1h", "4h", "1d", "1w"]
TIE_BREAK = ["import_id", "line_no"]


def _row_order(df: DataFrame) -> Column:
    """Ordering of rows inside a bucket: ts, then the load lineage when present."""
    extra = [c for c in TIE_BREAK if c in df.columns]
    if not extra:
        return F.col("ts")
    return F.struct(F.col("ts"), *[F.col(c) for c in extra])


def _when_present(value: str, order: Column) -> Column:
    """Ordering that ignores rows whose ``value`` is null (min_by/max_by skip null keys)."""
    return F.when(F.col(value).isNotNull(), order)


def _aggregate(df: DataFrame, bucket: Column, order: Column, skip_nulls: bool) -> DataFrame:
    """Group rows by (symbol, bucket) and fold them into one OHLCV bar each."""
    keyed = df.where(F.col("ts").isNotNull()).withColumn("_bucket", bucket).withColumn("_ord", order)
    if skip_nulls:
        first = F.min_by("open", _when_present("open", F.col("_ord")))
        last = F.max_by("close", _when_present("close", F.col("_ord")))
        volume = F.coalesce(F.sum("volume"), F.lit(0.0))
    else:
        first = F.min_by("open", F.col("_ord"))
        last = F.max_by("close", F.col("_ord"))
        volume = F.sum("volume")
    return keyed.groupBy("symbol", "_bucket").agg(
        first.alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        last.alias("close"),
        volume.alias("volume"),
    ).select("symbol", F.col("_bucket").alias("ts"), *OHLCV)


def rollup_intraday(bars: DataFrame, minutes: int) -> DataFrame:
    """Intraday bars on the session grid anchored at 2000-01-02 22:00 UTC."""
    return _aggregate(bars, session_bucket(F.col("ts"), minutes), _row_order(bars), skip_nulls=False)


def rollup_session_days(bars: DataFrame) -> DataFrame:
    """Daily bars of New York 17:00 session dates (skip-null rules)."""
    return _aggregate(bars, date_start(session_date(F.col("ts"))), _row_order(bars), skip_nulls=True)


def iso_week_key(d: Column) -> Column:
    """(ISO week-numbering year, ISO week) of a date; the year is that of the week's Thursday."""
    iso_weekday = (F.dayofweek(d) + 5) % 7  # Monday = 0 .. Sunday = 6
    thursday = F.date_add(d, 3 - iso_weekday)
    return F.struct(F.year(thursday).alias("iso_year"), F.weekofyear(d).alias("iso_week"))


def rollup_session_weeks(bars: DataFrame) -> DataFrame:
    """Weekly bars per ISO week of the session date; ts is the first session date present."""
    order = _row_order(bars)
    sd = session_date(F.col("ts"))
    keyed = (
        bars.where(F.col("ts").isNotNull())
        .withColumn("_sd", sd)
        .withColumn("_wk", iso_week_key(F.col("_sd")))
        .withColumn("_ord", order)
    )
    return keyed.groupBy("symbol", "_wk").agg(
        date_start(F.min("_sd")).alias("ts"),
        F.min_by("open", _when_present("open", F.col("_ord"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", _when_present("close", F.col("_ord"))).alias("close"),
        F.coalesce(F.sum("volume"), F.lit(0.0)).alias("volume"),
    ).select(*BAR_OUT)


def rollup_utc_intraday(bars: DataFrame, minutes: int) -> DataFrame:
    """Intraday bars on epoch-aligned UTC buckets (the seeding path's grid)."""
    return _aggregate(bars, utc_bucket(F.col("ts"), minutes), _row_order(bars), skip_nulls=False)


def rollup_utc_days(bars: DataFrame) -> DataFrame:
    """Daily bars on UTC midnight boundaries."""
    return _aggregate(bars, utc_bucket(F.col("ts"), 1440), _row_order(bars), skip_nulls=False)


def rollup_utc_weeks(bars: DataFrame) -> DataFrame:
    """Weekly bars starting Monday 00:00 UTC."""
    return _aggregate(bars, utc_week_start(F.col("ts")), _row_order(bars), skip_nulls=False)


def session_rollup(bars: DataFrame, tf: str) -> DataFrame:
    """Bars of one session-policy timeframe computed directly from one-minute rows."""
    if tf in INTRADAY_MINUTES:
        return rollup_intraday(bars, INTRADAY_MINUTES[tf])
    if tf == "1d":
        return rollup_session_days(bars)
    if tf == "1w":
        return rollup_session_weeks(bars)
    raise ValueError(f"unknown timeframe {tf!r}; expected one of 5m 15m 30m 1h 4h 1d 1w")


# ---------------------------------------------------------------------------
# Cascade: every session timeframe from one pass over the one-minute rows.

_PARTIAL = ["open", "close", "open_nn", "close_nn", "high", "low", "volume"]


def _base_partials(bars: DataFrame, minutes: int) -> DataFrame:
    """First-level partial bars carrying both first/last and first/last non-null."""
    order = _row_order(bars)
    keyed = (
        bars.where(F.col("ts").isNotNull())
        .withColumn("_bucket", session_bucket(F.col("ts"), minutes))
        .withColumn("_ord", order)
    )
    return keyed.groupBy("symbol", "_bucket").agg(
        F.min_by("open", F.col("_ord")).alias("open"),
        F.max_by("close", F.col("_ord")).alias("close"),
        F.min_by("open", _when_present("open", F.col("_ord"))).alias("open_nn"),
        F.max_by("close", _when_present("close", F.col("_ord"))).alias("close_nn"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
    ).withColumnRenamed("_bucket", "ts")


def _coarsen(partials: DataFrame, bucket: Column) -> DataFrame:
    """Fold partial bars into coarser buckets; bar ts orders rows uniquely per symbol."""
    keyed = partials.withColumn("_bucket", bucket)
    ts = F.col("ts")
    return keyed.groupBy("symbol", "_bucket").agg(
        F.min_by("open", ts).alias("open"),
        F.max_by("close", ts).alias("close"),
        F.min_by("open_nn", _when_present("open_nn", ts)).alias("open_nn"),
        F.max_by("close_nn", _when_present("close_nn", ts)).alias("close_nn"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.sum("volume").alias("volume"),
    ).withColumnRenamed("_bucket", "ts")


def _intraday_view(partials: DataFrame) -> DataFrame:
    return partials.select(*BAR_OUT)


def _session_view(partials: DataFrame) -> DataFrame:
    return partials.select(
        "symbol",
        "ts",
        F.col("open_nn").alias("open"),
        "high",
        "low",
        F.col("close_nn").alias("close"),
        F.coalesce(F.col("volume"), F.lit(0.0)).alias("volume"),
    )


def rollup_all(bars: DataFrame, cut_lineage: bool = True) -> dict[str, DataFrame]:
    """All seven session-policy timeframes from one aggregation of the 1m rows.

    The one-minute rows are read and shuffled once, into 5-minute partials.
    With ``cut_lineage`` the partials are written as Parquet to the session's
    checkpoint folder and read back, and every coarser timeframe is one aggregation of them
    (weeks of the session days).  The plan stays flat and the one-minute data
    is never read twice.
    """
    m5 = _base_partials(bars, 5)
    if cut_lineage:
        m5 = materialize(m5, "partials-5m")
    m15 = _coarsen(m5, session_bucket(F.col("ts"), 15))
    m30 = _coarsen(m5, session_bucket(F.col("ts"), 30))
    h1 = _coarsen(m5, session_bucket(F.col("ts"), 60))
    h4 = _coarsen(m5, session_bucket(F.col("ts"), 240))
    d1 = _coarsen(m5, date_start(session_date(F.col("ts"))))
    # Weeks from session days: ts = first session date present in the ISO week.
    w1 = (
        d1.withColumn("_wk", iso_week_key(F.to_date("ts")))
        .groupBy("symbol", "_wk")
        .agg(
            F.min("ts").alias("ts"),
            F.min_by("open_nn", _when_present("open_nn", F.col("ts"))).alias("open_nn"),
            F.max_by("close_nn", _when_present("close_nn", F.col("ts"))).alias("close_nn"),
            F.max("high").alias("high"),
            F.min("low").alias("low"),
            F.sum("volume").alias("volume"),
        )
        .drop("_wk")
    )
    return {
        "5m": _intraday_view(m5),
        "15m": _intraday_view(m15),
        "30m": _intraday_view(m30),
        "1h": _intraday_view(h1),
        "4h": _intraday_view(h4),
        "1d": _session_view(d1),
        "1w": _session_view(w1),
    }


def rollup_all_tagged(bars: DataFrame, cut_lineage: bool = True) -> DataFrame:
    """Union of all session timeframes, tagged with ``tf``."""
    parts = rollup_all(bars, cut_lineage)
    out = None
    for tf, df in parts.items():
        tagged = df.select(F.lit(tf).alias("tf"), *BAR_OUT)
        out = tagged if out is None else out.unionByName(tagged)
    return out
