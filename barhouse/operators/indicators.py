"""Technical indicators on a bar series.

The series is one symbol's bars at one timeframe (the queries use hourly
bars).  Bars are numbered without sorting a series in one task (per-bucket
counts give offsets), then cut into chunks of ``CHUNK`` bars.  Each chunk also
receives copies of the last bars of the chunk before it (a halo as long as the
longest look-back), so every sliding window and lag is evaluated inside one
(symbol, chunk) partition, and running sums add the totals of the earlier
chunks.  No symbol's series is gathered into a single task for the windowed
indicators.  The three recursive ones (EMA, MACD, RSI with Wilder smoothing)
cannot be written as window aggregates; they run as one pandas function per
symbol series via ``applyInPandas`` (bounded by the calendar: at most 8,784
hourly bars a year).
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.history import bucket_of, numbered_bars

CHUNK = 4096


def by_chunk() -> Window:
    return Window.partitionBy("symbol", "_chunk").orderBy("n")


def _frame(n: int) -> Window:
    return by_chunk().rowsBetween(-(n - 1), 0)


def numbered(bars: DataFrame, tf: str = "1h") -> DataFrame:
    """Bars with ``idx`` (0-based) and ``n`` (1-based) position per symbol, numbered per time bucket."""
    s = bars.withColumn("tf", F.lit(tf)).withColumn("b", bucket_of(F.col("tf"), F.col("ts")))
    return numbered_bars(s).withColumn("n", F.col("idx") + 1).drop("tf", "b", "blk")


def complete_bars(bars: DataFrame) -> DataFrame:
    """Bars with all of open/high/low/close present; null volume counts as 0."""
    ok = F.col("open").isNotNull() & F.col("high").isNotNull() & F.col("low").isNotNull() & F.col("close").isNotNull()
    return bars.where(ok).withColumn("volume", F.coalesce(F.col("volume"), F.lit(0.0)))


def series(bars: DataFrame, tf: str = "1h") -> DataFrame:
    """Complete bars with ``n`` = 1-based position per symbol (for the windowed indicators)."""
    return numbered(complete_bars(bars), tf)


def bar_change(bars: DataFrame, tf: str = "1h") -> DataFrame:
    """Close against the previous bar of the same symbol (whatever the gap), change and percent change."""
    s = chunked(numbered(bars, tf), 1)
    prev = F.when(F.col("n") > 1, F.lag("close", 1).over(by_chunk()))
    t = s.select("symbol", "ts", "_halo", "close", prev.alias("prev_close"))
    change = F.col("close") - F.col("prev_close")
    t = t.select(
        "symbol", "ts", "_halo", "close", "prev_close", change.alias("change"),
        F.when(F.col("prev_close") != 0, 100 * change / F.col("prev_close")).alias("change_pct"),
    )
    return _out(t, ["close", "prev_close", "change", "change_pct"])


def chunked(s: DataFrame, halo: int) -> DataFrame:
    """Rows keyed by (symbol, _chunk), plus ``halo`` copied rows from the end of the previous chunk."""
    if halo >= CHUNK:
        raise ValueError(f"look-back of {halo} bars needs chunks longer than {CHUNK}")
    base = s.withColumn("_chunk", F.floor(F.col("idx") / CHUNK).cast("bigint")).withColumn("_halo", F.lit(False))
    copies = (
        base.where(F.pmod(F.col("idx"), F.lit(CHUNK)) >= CHUNK - halo)
        .withColumn("_chunk", F.col("_chunk") + 1)
        .withColumn("_halo", F.lit(True))
    )
    return base.unionByName(copies)


def _after(n: int, value: Column) -> Column:
    return F.when(F.col("n") >= n, value)


def _nonzero_div(a: Column, b: Column) -> Column:
    return F.when(b != 0, a / b)


def _out(t: DataFrame, cols: list[str]) -> DataFrame:
    """Keep the chunk's own rows (halo copies only fed the windows)."""
    return t.where(~F.col("_halo")).select("symbol", "ts", *cols)


def moving_averages(s: DataFrame, n: int = 20) -> DataFrame:
    s = chunked(s, n - 1)
    w = _frame(n)
    closes = F.collect_list("close").over(w)
    weights = F.sequence(F.lit(1), F.lit(n)).cast("array<double>")
    weighted = F.aggregate(F.zip_with(closes, weights, lambda c, k: c * k), F.lit(0.0), lambda acc, x: acc + x)
    vol = F.sum("volume").over(w)
    t = s.select(
        "symbol",
        "ts",
        "_halo",
        _after(n, F.avg("close").over(w)).alias("sma"),
        _after(n, weighted / F.lit(n * (n + 1) / 2)).alias("wma"),
        _after(n, _nonzero_div(F.sum(F.col("close") * F.col("volume")).over(w), vol)).alias("vwma"),
    )
    return _out(t, ["sma", "wma", "vwma"])


def bollinger(s: DataFrame, n: int = 20, k: float = 2.0) -> DataFrame:
    s = chunked(s, n - 1)
    w = _frame(n)
    b = s.select(
        "symbol", "ts", "_halo",
        _after(n, F.avg("close").over(w)).alias("mid"), _after(n, F.stddev_pop("close").over(w)).alias("_sd"),
    )
    upper = F.col("mid") + k * F.col("_sd")
    lower = F.col("mid") - k * F.col("_sd")
    t = b.select(
        "symbol", "ts", "_halo", "mid", upper.alias("upper"), lower.alias("lower"),
        _nonzero_div(upper - lower, F.col("mid")).alias("bandwidth"),
    )
    return _out(t, ["mid", "upper", "lower", "bandwidth"])


def donchian(s: DataFrame, n: int = 20) -> DataFrame:
    s = chunked(s, n - 1)
    w = _frame(n)
    up = _after(n, F.max("high").over(w))
    lo = _after(n, F.min("low").over(w))
    t = s.select("symbol", "ts", "_halo", up.alias("upper"), lo.alias("lower"), ((up + lo) / 2).alias("mid"))
    return _out(t, ["upper", "lower", "mid"])


def stochastic(s: DataFrame, n: int = 14, smooth: int = 3) -> DataFrame:
    s = chunked(s, n - 1 + smooth - 1)
    w = _frame(n)
    hh, ll = F.max("high").over(w), F.min("low").over(w)
    rng = hh - ll
    k = _after(n, F.when(rng != 0, 100 * (F.col("close") - ll) / rng))
    wr = _after(n, F.when(rng != 0, -100 * (hh - F.col("close")) / rng))
    t = s.select("symbol", "ts", "n", "_chunk", "_halo", k.alias("k"), wr.alias("williams_r"))
    w3 = _frame(smooth)
    d = F.when(F.count("k").over(w3) == smooth, F.avg("k").over(w3))
    return _out(t.select("symbol", "ts", "_halo", "k", d.alias("d"), "williams_r"), ["k", "d", "williams_r"])


def momentum(s: DataFrame, n: int = 10) -> DataFrame:
    s = chunked(s, n)
    prev = F.lag("close", n).over(by_chunk())
    t = s.select(
        "symbol", "ts", "_halo",
        (F.col("close") - prev).alias("momentum"),
        F.when(prev != 0, 100 * (F.col("close") / prev - 1)).alias("roc"),
    )
    return _out(t, ["momentum", "roc"])


def true_range(s: DataFrame) -> DataFrame:
    """Adds ``true_range``; ``s`` must be chunked with a halo of at least one bar."""
    pc = F.when(F.col("n") > 1, F.lag("close", 1).over(by_chunk()))
    h, l = F.col("high"), F.col("low")
    return s.withColumn("true_range", F.greatest(h - l, F.abs(h - pc), F.abs(l - pc)))


def atr(s: DataFrame, n: int = 14) -> DataFrame:
    t = true_range(chunked(s, n))
    t = t.select("symbol", "ts", "_halo", "true_range", _after(n, F.avg("true_range").over(_frame(n))).alias("atr"))
    return _out(t, ["true_range", "atr"])


def _running(t: DataFrame, cols: list[str]) -> DataFrame:
    """Running sums of ``cols`` from each symbol's first bar: inside the chunk plus earlier chunks' totals."""
    own = t.where(~F.col("_halo"))
    inside = by_chunk().rowsBetween(Window.unboundedPreceding, 0)
    own = own.select("symbol", "ts", "_chunk", *cols, *[F.sum(c).over(inside).alias(f"_in{c}") for c in cols])
    totals = own.groupBy("symbol", "_chunk").agg(*[F.sum(c).alias(f"_t{c}") for c in cols])
    earlier = Window.partitionBy("symbol").orderBy("_chunk").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        "symbol", "_chunk", *[F.coalesce(F.sum(f"_t{c}").over(earlier), F.lit(0.0)).alias(f"_o{c}") for c in cols]
    )
    return own.join(offsets, ["symbol", "_chunk"]).select(
        "symbol", "ts", *cols, *[(F.col(f"_o{c}") + F.col(f"_in{c}")).alias(f"run{c}") for c in cols]
    )


def volume_flow(s: DataFrame) -> DataFrame:
    s = chunked(s, 1)
    pc = F.when(F.col("n") > 1, F.lag("close", 1).over(by_chunk()))
    c, h, l, v = F.col("close"), F.col("high"), F.col("low"), F.col("volume")
    obv_step = F.when(pc.isNull(), F.lit(0.0)).when(c > pc, v).when(c < pc, -v).otherwise(F.lit(0.0))
    pvt_step = F.when(pc.isNull() | (pc == 0), F.lit(0.0)).otherwise(v * (c - pc) / pc)
    ad_step = F.when(h == l, F.lit(0.0)).otherwise(v * ((c - l) - (h - c)) / (h - l))
    steps = s.select(
        "symbol", "ts", "n", "_chunk", "_halo", obv_step.alias("_obv"), pvt_step.alias("_pvt"), ad_step.alias("_ad")
    )
    run = _running(steps, ["_obv", "_pvt", "_ad"])
    return run.select(
        "symbol", "ts", F.col("run_obv").alias("obv"), F.col("run_pvt").alias("pvt"), F.col("run_ad").alias("ad"),
        F.col("_obv").alias("net_volume"),
    )


def cci(s: DataFrame, n: int = 20) -> DataFrame:
    s = chunked(s, n - 1)
    w = _frame(n)
    t = s.withColumn("tp", (F.col("high") + F.col("low") + F.col("close")) / 3)
    t = t.withColumn("m", F.avg("tp").over(w)).withColumn("_tps", F.collect_list("tp").over(w))
    md = F.aggregate(F.col("_tps"), F.lit(0.0), lambda acc, x: acc + F.abs(x - F.col("m"))) / n
    t = t.withColumn("md", md)
    t = t.select(
        "symbol", "ts", "_halo",
        _after(n, F.when(F.col("md") != 0, (F.col("tp") - F.col("m")) / (0.015 * F.col("md")))).alias("cci"),
    )
    return _out(t, ["cci"])


def aroon(s: DataFrame, n: int = 14) -> DataFrame:
    """How recent the highest high and the lowest low of this bar and the ``n`` before it are, in percent."""
    s = chunked(s, n)
    w = _frame(n + 1)
    high, low = F.max(F.struct("high", "n")).over(w)["n"], -F.min(F.struct("low", (-F.col("n")).alias("n"))).over(w)["n"]
    share = {"up": 100 * (n - (F.col("n") - high)) / n, "down": 100 * (n - (F.col("n") - low)) / n}
    return _out(s.select("symbol", "ts", "_halo", *(_after(n + 1, v).alias(k) for k, v in share.items())), list(share))


def chaikin_money_flow(s: DataFrame, n: int = 20) -> DataFrame:
    """Volume weighted by where closes lie between low and high, over the volume of the last ``n`` bars."""
    s = chunked(s, n - 1)
    w = _frame(n)
    high, low, close = F.col("high"), F.col("low"), F.col("close")
    flow = F.when(high == low, F.lit(0.0)).otherwise(F.col("volume") * ((close - low) - (high - close)) / (high - low))
    t = s.withColumn("flow", flow)
    cmf = _after(n, _nonzero_div(F.sum("flow").over(w), F.sum("volume").over(w)))
    return _out(t.select("symbol", "ts", "_halo", cmf.alias("cmf")), ["cmf"])


def ease_of_movement(s: DataFrame, n: int = 14) -> DataFrame:
    """Mean over ``n`` bars of the middle price's move times the bar's range, per 10,000th of its volume."""
    s = chunked(s, n)
    t = s.withColumn("mid", (F.col("high") + F.col("low")) / 2)
    moved = F.col("mid") - F.when(F.col("n") > 1, F.lag("mid").over(by_chunk()))
    t = t.withColumn("step", _nonzero_div(10_000 * moved * (F.col("high") - F.col("low")), F.col("volume")))
    w = _frame(n)
    eom = F.when(F.count("step").over(w) == n, F.avg("step").over(w))
    return _out(t.select("symbol", "ts", "_halo", eom.alias("eom")), ["eom"])


def yearly_range(days: DataFrame) -> DataFrame:
    """Highest high and lowest low of the 364 calendar days up to each daily bar (one row per symbol and day)."""
    day = F.unix_date(F.to_date("ts"))
    year = Window.partitionBy("symbol").orderBy(day).rangeBetween(-363, 0)
    return days.select("symbol", "ts", F.max("high").over(year).alias("high_52w"), F.min("low").over(year).alias("low_52w"))


def mfi(s: DataFrame, n: int = 14) -> DataFrame:
    s = chunked(s, n)
    t = s.withColumn("tp", (F.col("high") + F.col("low") + F.col("close")) / 3)
    prev = F.when(F.col("n") > 1, F.lag("tp", 1).over(by_chunk()))
    flow = F.col("tp") * F.col("volume")
    t = t.withColumn("_pos", F.when(F.col("tp") > prev, flow).otherwise(F.lit(0.0))).withColumn(
        "_neg", F.when(F.col("tp") < prev, flow).otherwise(F.lit(0.0))
    )
    w = _frame(n)
    pos, neg = F.sum("_pos").over(w), F.sum("_neg").over(w)
    value = F.when((pos + neg) != 0, 100 * pos / (pos + neg))
    return _out(t.select("symbol", "ts", "_halo", _after(n + 1, value).alias("mfi")), ["mfi"])


def regression(s: DataFrame, benchmark: DataFrame, n: int = 20) -> DataFrame:
    """Slope of close on bar number over the last n bars, and correlation with a benchmark series by ts."""
    ref = benchmark.select("ts", F.col("close").alias("_ref"))
    t = chunked(s, n - 1).join(ref, "ts", "left")
    w = _frame(n)
    slope = F.regr_slope(F.col("close"), F.col("n").cast("double")).over(w)
    full = F.count("_ref").over(w) == n
    # corr() fails with a division by zero where one of the prices stands still.
    spread = F.stddev_pop("close").over(w) * F.stddev_pop("_ref").over(w)
    corr = F.when(full, _nonzero_div(F.covar_pop("close", "_ref").over(w), spread))
    t = t.select("symbol", "ts", "_halo", _after(n, slope).alias("slope"), _after(n, corr).alias("corr_btc"))
    return _out(t, ["slope", "corr_btc"])


# ---------------------------------------------------------------------------
# Recursive indicators (one pandas call per symbol series).


def _seeded_ema(x: np.ndarray, n: int, alpha: float) -> np.ndarray:
    """Null for the first n-1 values, the mean of the first n at value n, then exponential smoothing."""
    out = np.full(len(x), np.nan)
    if len(x) < n:
        return out
    z = x[n - 1:].astype(float).copy()
    z[0] = x[:n].mean()
    out[n - 1:] = pd.Series(z).ewm(alpha=alpha, adjust=False).mean().to_numpy()
    return out


def _ema_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    x = pdf["close"].to_numpy(dtype=float)
    return pd.DataFrame({"symbol": pdf["symbol"], "ts": pdf["ts"], "ema": _seeded_ema(x, 20, 2 / 21)})


def _macd_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    pdf = pdf.sort_values("ts")
    x = pdf["close"].to_numpy(dtype=float)
    macd = _seeded_ema(x, 12, 2 / 13) - _seeded_ema(x, 26, 2 / 27)
    signal = np.full(len(x), np.nan)
    first = np.flatnonzero(~np.isnan(macd))
    if len(first):
        start = first[0]
        signal[start:] = _seeded_ema(macd[start:], 9, 2 / 10)
    return pd.DataFrame({"symbol": pdf["symbol"], "ts": pdf["ts"], "macd": macd, "signal": signal, "hist": macd - signal})


RSI_PERIOD = 14


def _rsi_frame(pdf: pd.DataFrame) -> pd.DataFrame:
    n = RSI_PERIOD
    pdf = pdf.sort_values("ts")
    x = pdf["close"].to_numpy(dtype=float)
    rsi = np.full(len(x), np.nan)
    if len(x) > n:
        change = np.diff(x)
        gain, loss = np.maximum(change, 0.0), np.maximum(-change, 0.0)
        ag = _seeded_ema(gain, n, 1 / n)
        al = _seeded_ema(loss, n, 1 / n)
        with np.errstate(divide="ignore", invalid="ignore"):
            r = 100 - 100 / (1 + ag / al)
        r = np.where((al == 0) & (ag > 0), 100.0, r)
        r = np.where((al == 0) & (ag == 0), 50.0, r)
        rsi[1:] = r
    return pd.DataFrame({"symbol": pdf["symbol"], "ts": pdf["ts"], "rsi": rsi})


def _recursive(s: DataFrame, fn, out_cols: list[str]) -> DataFrame:
    # Ship these functions by value so Python workers need not have the package installed.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    schema = "symbol string, ts timestamp_ntz, " + ", ".join(f"{c} double" for c in out_cols)
    res = s.select("symbol", "ts", "close").groupBy("symbol").applyInPandas(fn, schema)
    # pandas marks missing values as NaN; they are nulls in the result.
    return res.select("symbol", "ts", *[F.when(~F.isnan(c), F.col(c)).alias(c) for c in out_cols])


def ema(s: DataFrame) -> DataFrame:
    return _recursive(s, _ema_frame, ["ema"])


def macd(s: DataFrame) -> DataFrame:
    return _recursive(s, _macd_frame, ["macd", "signal", "hist"])


def rsi(s: DataFrame) -> DataFrame:
    return _recursive(s, _rsi_frame, ["rsi"])
