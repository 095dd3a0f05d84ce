"""Chart-side queries: indicators, price sources, rounding, export, drawings, layouts, seeding."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barhouse.functions.timeframes import from_epoch_seconds
from barhouse.operators import drawings as D
from barhouse.operators import history as H
from barhouse.operators import indicators as I
from barhouse.operators import rollup as R
from barhouse.operators import settings as ST
from barhouse.plans.rollups import OHLCV_1H_SQL as _HOURLY_SQL
from barhouse.session import materialize, scratch_path
from barhouse.sources.tables import minute_bars, read_table


def _hourly(spark: SparkSession, base: str) -> DataFrame:
    return R.rollup_intraday(minute_bars(spark, base), 60)


def _series(spark: SparkSession, base: str) -> DataFrame:
    return I.series(_hourly(spark, base))


def sma_20(spark, base):
    """Simple, weighted and volume-weighted 20-bar moving averages of hourly closes."""
    return I.moving_averages(_series(spark, base), 20)


def bollinger_20(spark, base):
    """Bollinger bands (20 bars, 2 standard deviations) and bandwidth on hourly closes."""
    return I.bollinger(_series(spark, base), 20, 2.0)


def donchian_20(spark, base):
    """Highest high, lowest low and midpoint of the last 20 hourly bars."""
    return I.donchian(_series(spark, base), 20)


def stochastic_14(spark, base):
    """Stochastic %K (14), its 3-bar %D and Williams %R (14) on hourly bars."""
    return I.stochastic(_series(spark, base), 14, 3)


def momentum_10(spark, base):
    """Momentum and rate of change of hourly closes over 10 bars."""
    return I.momentum(_series(spark, base), 10)


def atr_14(spark, base):
    """True range and its simple 14-bar average on hourly bars."""
    return I.atr(_series(spark, base), 14)


def volume_flow(spark, base):
    """On-balance volume, price-volume trend, accumulation/distribution and net volume on hourly bars."""
    return I.volume_flow(_series(spark, base))


def cci_20(spark, base):
    """Commodity channel index over 20 hourly bars."""
    return I.cci(_series(spark, base), 20)


def mfi_14(spark, base):
    """Money flow index over 14 hourly bars."""
    return I.mfi(_series(spark, base), 14)


def aroon_14(spark, base):
    """Aroon up and down over 14 hourly bars."""
    return I.aroon(_series(spark, base), 14)


def chaikin_money_flow_20(spark, base):
    """Chaikin money flow over 20 hourly bars."""
    return I.chaikin_money_flow(_series(spark, base), 20)


def ease_of_movement_14(spark, base):
    """Ease of movement over 14 hourly bars."""
    return I.ease_of_movement(_series(spark, base), 14)


def high_low_52w(spark, base):
    """52-week high and low of every symbol on each trading day."""
    return I.yearly_range(R.rollup_session_days(minute_bars(spark, base)))


def linreg_slope_20(spark, base):
    """20-bar least-squares slope of hourly closes and their correlation with BTCUSD."""
    s = _series(spark, base)
    return I.regression(s, s.where(F.col("symbol") == "BTCUSD"), 20)


def ema_20(spark, base):
    """20-bar exponential moving average of hourly closes, seeded by the first 20-bar mean."""
    return I.ema(I.complete_bars(_hourly(spark, base)))


def macd_12_26_9(spark, base):
    """MACD line, signal and histogram (12, 26, 9) on hourly closes."""
    return I.macd(I.complete_bars(_hourly(spark, base)))


def rsi_14(spark, base):
    """Relative strength index (14, Wilder smoothing) on hourly closes."""
    return I.rsi(I.complete_bars(_hourly(spark, base)))


def vwap_session(spark: SparkSession, base: str) -> DataFrame:
    """VWAP restarting every New York 17:00 session day, on five-minute bars."""
    from pyspark.sql import Window

    from barhouse.functions.timeframes import session_date

    bars = R.rollup_intraday(minute_bars(spark, base), 5)
    ok = bars.where(F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull())
    ok = ok.withColumn("session_date", session_date(F.col("ts"))).withColumn(
        "v", F.coalesce("volume", F.lit(0.0))
    )
    # One window partition per symbol and session day: bounded by 288 five-minute bars.
    run = Window.partitionBy("symbol", "session_date").orderBy("ts").rowsBetween(Window.unboundedPreceding, 0)
    tp = (F.col("high") + F.col("low") + F.col("close")) / 3
    pv = F.sum(tp * F.col("v")).over(run)
    vol = F.sum("v").over(run)
    return ok.select("symbol", "ts", "session_date", F.when(vol != 0, pv / vol).alias("vwap"))


def bar_change(spark: SparkSession, base: str) -> DataFrame:
    """Change and percent change of each hourly close against the symbol's previous hourly bar."""
    return I.bar_change(_hourly(spark, base))


def price_sources(spark: SparkSession, base: str) -> DataFrame:
    """hl2, hlc3, ohlc4 and hlcc4 of every hourly bar."""
    o, h, l, c = (F.col(x) for x in ("open", "high", "low", "close"))
    return _hourly(spark, base).select(
        "symbol", "ts", ((h + l) / 2).alias("hl2"), ((h + l + c) / 3).alias("hlc3"),
        ((o + h + l + c) / 4).alias("ohlc4"), ((h + l + 2 * c) / 4).alias("hlcc4"),
    )


def price_round(spark: SparkSession, base: str) -> DataFrame:
    """Prices rounded to the display tick 1/pricescale (halves away from zero)."""
    scales = ST.pricescale_of(ST.current_settings(read_table(spark, base, "settings_saves")))
    h = _hourly(spark, base).join(scales, "symbol", "left").withColumn(
        "pricescale", F.coalesce(F.col("pricescale"), F.lit(100000).cast("bigint"))
    )
    ps = F.col("pricescale").cast("double")
    return h.select(
        "symbol", "ts", "pricescale",
        *[(F.round(F.col(c) * ps, 0) / ps).alias(c) for c in ("open", "high", "low", "close")],
    )


def export_table(main: DataFrame, compare: DataFrame, compare_name: str) -> DataFrame:
    """One row per time in either series; NaN where a series has no bar, nulls of present bars kept."""
    m = main.select("ts", "open", "high", "low", "close", F.lit(True).alias("_m"))
    c = compare.select("ts", F.col("close").alias("_cc"), F.lit(True).alias("_c"))
    j = m.join(c, "ts", "full")
    nan = F.lit(float("nan"))

    def present(flag: str, value: str):
        return F.when(F.col(flag).isNull(), nan).otherwise(F.col(value))

    return j.select(
        F.unix_seconds(F.col("ts").cast("timestamp")).alias("time"),
        *[present("_m", x).alias(x) for x in ("open", "high", "low", "close")],
        present("_c", "_cc").alias(compare_name),
    )


def export_bars(spark: SparkSession, base: str) -> DataFrame:
    """BTCUSD hourly bars with the ETHUSD close beside them, written as CSV ordered by time."""
    h = R.rollup_intraday(minute_bars(spark, base).where(F.col("symbol").isin("BTCUSD", "ETHUSD")), 60)
    table = export_table(h.where(F.col("symbol") == "BTCUSD"), h.where(F.col("symbol") == "ETHUSD"), "ethusd_close")
    path = scratch_path(spark, f"export-{uuid.uuid4().hex}")
    table.orderBy("time").write.option("header", True).csv(path)
    return table


def layout_list(spark: SparkSession, base: str, client: str = "desktop", user: str = "public") -> DataFrame:
    """Layouts visible to a client and user: an empty owner field matches anyone."""
    lay = read_table(spark, base, "chart_layouts")
    visible = ((F.col("client_id") == "") | (F.col("client_id") == client)) & (
        (F.col("user_id") == "") | (F.col("user_id") == user)
    )
    return lay.where(visible).select("layout_id", "name", "timestamp")


# ---------------------------------------------------------------------------
# Drawing tools over each chart request's visible range.


def _request_spans(spark: SparkSession, base: str):
    req = read_table(spark, base, "history_requests")
    rows = minute_bars(spark, base).join(req.select("symbol").distinct(), "symbol", "left_semi")
    bars = materialize(H.numbered_bars(H.bars_by_timeframe(rows, ["1m"])), "numbered-bars")
    buckets = materialize(H.bar_buckets(bars), "bar-buckets")
    probes = req.select(
        "request_id", "symbol", F.lit("1m").alias("tf"),
        from_epoch_seconds(F.col("from_ts")).alias("lo"), from_epoch_seconds(F.col("to_ts")).alias("hi"),
    )
    return probes, materialize(H.range_spans(buckets, bars, probes, "lo", "hi"), "request-spans"), bars


def date_range_volume(spark: SparkSession, base: str) -> DataFrame:
    """Bars, first open, last close, change and volume inside each chart request's window."""
    return D.date_range_summary(*_request_spans(spark, base))


def anchored_vwap(spark: SparkSession, base: str) -> DataFrame:
    """VWAP from the first bar of each chart request's window through every later bar in it."""
    _, spans, bars = _request_spans(spark, base)
    return D.anchored_vwap(spans, bars)


def regression_trend(spark: SparkSession, base: str) -> DataFrame:
    """Regression channel (least-squares line, +-2 sigma bands) over each chart request's window."""
    _, spans, bars = _request_spans(spark, base)
    return D.regression_channel(spans, bars)


def volume_profile(spark: SparkSession, base: str) -> DataFrame:
    """Volume per price level, point of control and value area over each chart request's window."""
    _, spans, bars = _request_spans(spark, base)
    return D.volume_profile(spans, bars)


# ---------------------------------------------------------------------------
# DuckDB statements.

PRICE_SOURCES_SQL = """
SELECT symbol, ts, (high + low) / 2 AS hl2, (high + low + close) / 3 AS hlc3,
       (open + high + low + close) / 4 AS ohlc4, (high + low + 2 * close) / 4 AS hlcc4
FROM ({hourly})
""".format(hourly=_HOURLY_SQL)

BAR_CHANGE_SQL = """
SELECT symbol, ts, close, prev_close, close - prev_close AS change,
       CASE WHEN prev_close <> 0 THEN 100 * (close - prev_close) / prev_close END AS change_pct
FROM (SELECT symbol, ts, close, lag(close) OVER (PARTITION BY symbol ORDER BY ts) AS prev_close FROM ({hourly}))
""".format(hourly=_HOURLY_SQL)

LAYOUT_LIST_SQL = """
SELECT layout_id, name, timestamp FROM chart_layouts
WHERE (client_id = '' OR client_id = 'desktop') AND (user_id = '' OR user_id = 'public')
"""

_SERIES = """
SELECT *, row_number() OVER (PARTITION BY symbol ORDER BY ts) AS n, coalesce(volume, 0.0) AS vol
FROM ({hourly}) WHERE open IS NOT NULL AND high IS NOT NULL AND low IS NOT NULL AND close IS NOT NULL
""".format(hourly=_HOURLY_SQL)

DONCHIAN_20_SQL = """
SELECT symbol, ts, up AS upper, lo AS lower, (up + lo) / 2 AS mid FROM (
  SELECT symbol, ts,
    CASE WHEN n >= 20 THEN max(high) OVER w END AS up, CASE WHEN n >= 20 THEN min(low) OVER w END AS lo
  FROM ({series}) WINDOW w AS (PARTITION BY symbol ORDER BY ts ROWS BETWEEN 19 PRECEDING AND CURRENT ROW)
)
""".format(series=_SERIES)

MOMENTUM_10_SQL = """
SELECT symbol, ts, close - prev AS momentum, CASE WHEN prev <> 0 THEN 100 * (close / prev - 1) END AS roc
FROM (SELECT symbol, ts, close, lag(close, 10) OVER (PARTITION BY symbol ORDER BY ts) AS prev FROM ({series}))
""".format(series=_SERIES)
