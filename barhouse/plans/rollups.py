"""Rollup queries: one-minute store -> higher timeframes."""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.timeframes import SESSION_ZONE
from barhouse.operators import rollup as R
from barhouse.operators.asof import asof_floor
from barhouse.session import scratch_path
from barhouse.sources.tables import minute_bars


def ohlcv_5m(spark: SparkSession, base: str) -> DataFrame:
    """Five-minute bars on the session grid."""
    return R.rollup_intraday(minute_bars(spark, base), 5)


def ohlcv_15m(spark: SparkSession, base: str) -> DataFrame:
    """Fifteen-minute bars on the session grid."""
    return R.rollup_intraday(minute_bars(spark, base), 15)


def ohlcv_30m(spark: SparkSession, base: str) -> DataFrame:
    """Thirty-minute bars on the session grid."""
    return R.rollup_intraday(minute_bars(spark, base), 30)


def ohlcv_1h(spark: SparkSession, base: str) -> DataFrame:
    """Hourly bars on the session grid."""
    return R.rollup_intraday(minute_bars(spark, base), 60)


def ohlcv_4h(spark: SparkSession, base: str) -> DataFrame:
    """Four-hour bars on the session grid (starts at 22, 02, 06, 10, 14, 18 UTC)."""
    return R.rollup_intraday(minute_bars(spark, base), 240)


def ohlcv_1d_session(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars of New York 17:00 session days."""
    return R.rollup_session_days(minute_bars(spark, base))


def ohlcv_1w_session(spark: SparkSession, base: str) -> DataFrame:
    """Weekly bars by ISO week of the session day."""
    return R.rollup_session_weeks(minute_bars(spark, base))


def ohlcv_4h_utc(spark: SparkSession, base: str) -> DataFrame:
    """Four-hour bars on plain UTC boundaries."""
    return R.rollup_utc_intraday(minute_bars(spark, base), 240)


def ohlcv_1d_utc(spark: SparkSession, base: str) -> DataFrame:
    """Daily bars on UTC midnight boundaries."""
    return R.rollup_utc_days(minute_bars(spark, base))


def ohlcv_1w_utc(spark: SparkSession, base: str) -> DataFrame:
    """Weekly bars starting Monday 00:00 UTC."""
    return R.rollup_utc_weeks(minute_bars(spark, base))


def multi_timeframe_bars(spark: SparkSession, base: str) -> DataFrame:
    """Every five-minute bar with the hourly, four-hour and daily bars that were finished when it closed.

    A strategy that decides at the close of a five-minute bar can use these
    columns without looking ahead.
    """
    return finished_bars(R.rollup_all(minute_bars(spark, base)))


def finished_bars(bars: dict[str, DataFrame]) -> DataFrame:
    """Rows of ``bars["5m"]`` with ts and close of the last finished ``1h``, ``4h`` and ``1d`` bar of their symbol.

    A day is finished at 17:00 in New York on its session date.
    """
    day_end = F.to_utc_timestamp((F.col("ts") + F.expr("INTERVAL 17 HOURS")).cast("timestamp"), SESSION_ZONE).cast("timestamp_ntz")
    ends = {
        "h1": ("1h", F.col("ts") + F.expr("INTERVAL 1 HOUR")),
        "h4": ("4h", F.col("ts") + F.expr("INTERVAL 4 HOURS")),
        "d1": ("1d", day_end),
    }
    marks = [bars[tf].select("symbol", end.alias("at"), F.struct("ts", "close").alias(name)) for name, (tf, end) in ends.items()]
    marks = reduce(lambda some, more: some.unionByName(more, allowMissingColumns=True), marks)
    moments = bars["5m"].select("symbol", "ts", "close", (F.col("ts") + F.expr("INTERVAL 5 MINUTES")).alias("at"))
    known = asof_floor(marks, moments, ["symbol"], "at", "at", list(ends), ["ts", "close"])
    finished = [F.col(f"{name}.{field}").alias(f"{name}_{field}") for name in ends for field in ("ts", "close")]
    return known.select("symbol", "ts", "close", *finished)


# Explicit schema for reading the partitioned tables back: partition values such
# as a numeric-looking symbol must stay strings.
TIMEFRAME_TABLE_SCHEMA = (
    "ts timestamp_ntz, open double, high double, low double, close double, volume double, "
    "tf string, symbol string"
)


def write_timeframe_tables(tagged: DataFrame, path: str) -> None:
    """Write tf-tagged bars partitioned by (tf, symbol).

    Dynamic partition overwrite replaces exactly the (tf, symbol) partitions the
    job produced, and only at job commit, so a failed job leaves the previous
    tables in place and a rerun writes the same files.
    """
    (
        tagged.hint("rebalance", "tf", "symbol")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("tf", "symbol")
        .parquet(path)
    )


def rollup_all_timeframes(spark: SparkSession, base: str) -> DataFrame:
    """Rebuild all seven session timeframes in one job and read the tables back."""
    path = scratch_path(spark, f"timeframes-{uuid.uuid4().hex}")
    write_timeframe_tables(R.rollup_all_tagged(minute_bars(spark, base)), path)
    return spark.read.schema(TIMEFRAME_TABLE_SCHEMA).parquet(path).select("tf", *R.BAR_OUT)


# ---------------------------------------------------------------------------
# DuckDB statements stating the same results (tables registered as views).

_INTRADAY_SQL = """
SELECT symbol, time_bucket(INTERVAL {minutes} MINUTE, ts, TIMESTAMP '{origin}') AS ts,
       first(open ORDER BY ts, import_id, line_no) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY ts, import_id, line_no) AS close,
       sum(volume) AS volume
FROM minute_bars WHERE ts IS NOT NULL
GROUP BY 1, 2
"""

SESSION_ORIGIN_TEXT = "2000-01-02 22:00:00"

OHLCV_5M_SQL = _INTRADAY_SQL.format(minutes=5, origin=SESSION_ORIGIN_TEXT)
OHLCV_15M_SQL = _INTRADAY_SQL.format(minutes=15, origin=SESSION_ORIGIN_TEXT)
OHLCV_30M_SQL = _INTRADAY_SQL.format(minutes=30, origin=SESSION_ORIGIN_TEXT)
OHLCV_1H_SQL = _INTRADAY_SQL.format(minutes=60, origin=SESSION_ORIGIN_TEXT)
OHLCV_4H_SQL = _INTRADAY_SQL.format(minutes=240, origin=SESSION_ORIGIN_TEXT)
OHLCV_4H_UTC_SQL = _INTRADAY_SQL.format(minutes=240, origin="1970-01-01 00:00:00")
OHLCV_1D_UTC_SQL = _INTRADAY_SQL.format(minutes=1440, origin="1970-01-01 00:00:00")
OHLCV_1W_UTC_SQL = _INTRADAY_SQL.format(minutes=10080, origin="1970-01-05 00:00:00")

_SESSION_DATE = "CAST(timezone('America/New_York', ts AT TIME ZONE 'UTC') + INTERVAL 7 HOUR AS DATE)"

OHLCV_1D_SESSION_SQL = f"""
SELECT symbol, CAST(sd AS TIMESTAMP) AS ts,
       first(open ORDER BY ts, import_id, line_no) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY ts, import_id, line_no) FILTER (WHERE close IS NOT NULL) AS close,
       coalesce(sum(volume), 0.0) AS volume
FROM (SELECT *, {_SESSION_DATE} AS sd FROM minute_bars WHERE ts IS NOT NULL)
GROUP BY symbol, sd
"""

OHLCV_1W_SESSION_SQL = f"""
SELECT symbol, CAST(min(sd) AS TIMESTAMP) AS ts,
       first(open ORDER BY ts, import_id, line_no) FILTER (WHERE open IS NOT NULL) AS open,
       max(high) AS high, min(low) AS low,
       last(close ORDER BY ts, import_id, line_no) FILTER (WHERE close IS NOT NULL) AS close,
       coalesce(sum(volume), 0.0) AS volume
FROM (SELECT *, {_SESSION_DATE} AS sd FROM minute_bars WHERE ts IS NOT NULL)
GROUP BY symbol, isoyear(sd), week(sd)
"""

MULTI_TIMEFRAME_BARS_SQL = f"""
WITH h1 AS (SELECT symbol, ts, close, ts + INTERVAL 1 HOUR AS done FROM ({OHLCV_1H_SQL})),
     h4 AS (SELECT symbol, ts, close, ts + INTERVAL 4 HOUR AS done FROM ({OHLCV_4H_SQL})),
     d1 AS (SELECT symbol, ts, close,
              timezone('UTC', timezone('America/New_York', ts + INTERVAL 17 HOUR)) AS done FROM ({OHLCV_1D_SESSION_SQL})),
     m5 AS (SELECT symbol, ts, close, ts + INTERVAL 5 MINUTE AS moment FROM ({OHLCV_5M_SQL}))
SELECT m5.symbol, m5.ts, m5.close, h1.ts AS h1_ts, h1.close AS h1_close, h4.ts AS h4_ts, h4.close AS h4_close,
       d1.ts AS d1_ts, d1.close AS d1_close
FROM m5
ASOF LEFT JOIN h1 ON m5.symbol = h1.symbol AND m5.moment >= h1.done
ASOF LEFT JOIN h4 ON m5.symbol = h4.symbol AND m5.moment >= h4.done
ASOF LEFT JOIN d1 ON m5.symbol = d1.symbol AND m5.moment >= d1.done
"""

ROLLUP_ALL_TIMEFRAMES_SQL = " UNION ALL ".join(
    f"SELECT '{tf}' AS tf, * FROM ({sql})"
    for tf, sql in [
        ("5m", OHLCV_5M_SQL),
        ("15m", OHLCV_15M_SQL),
        ("30m", OHLCV_30M_SQL),
        ("1h", OHLCV_1H_SQL),
        ("4h", OHLCV_4H_SQL),
        ("1d", OHLCV_1D_SESSION_SQL),
        ("1w", OHLCV_1W_SESSION_SQL),
    ]
)
