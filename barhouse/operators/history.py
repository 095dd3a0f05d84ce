"""Chart history: effective windows, range and count-back scans, next bar, as-of bar.

Bars of every timeframe are numbered per (symbol, tf) in the order of ts,
import_id and line_no.  Numbers come from a summary of coarse *time buckets* (a
span holding at most 1440 bars of a timeframe, e.g. one day of minutes), so no
series is sorted in one task.  A request is mapped to a first and a last bar
number by as-of lookups, cut into blocks of ``BLOCK`` numbers and equi-joined
with the bars on (symbol, tf, block).  No request is ever paired with all bars of
its symbol, and the bars it gets are neither sorted nor moved again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.functions.timeframes import from_epoch_seconds, resolution_to_tf, parse_day
from barhouse.operators import rollup as R
from barhouse.operators.asof import asof_floor, probe_salts

TF_MINUTES = {"1m": 1, "5m": 5, "15m": 15, "30m": 30, "1h": 60, "4h": 240, "1d": 1440, "1w": 10080}
BAR_VALUES = ["ts", "open", "high", "low", "close", "volume", "import_id", "line_no"]
KEYS = ["symbol", "tf"]
BLOCK = 1024
RUNS = (1, 16, 256, 4096, 65536)


def _micros(ts: Column) -> Column:
    return F.unix_micros(ts.cast("timestamp"))


def _from_micros(us: Column) -> Column:
    return F.timestamp_micros(us).cast("timestamp_ntz")


def bucket_of(tf: Column, ts: Column) -> Column:
    """Time bucket of a bar: spans of (timeframe minutes) days, so <= 1440 bars each."""
    width = F.create_map(*[F.lit(x) for kv in TF_MINUTES.items() for x in (kv[0], kv[1] * 86400)])
    return F.floor(F.unix_seconds(ts.cast("timestamp")) / F.try_element_at(width, tf)).cast("bigint")


def bars_by_timeframe(minute_rows: DataFrame, timeframes: list[str] | None = None) -> DataFrame:
    """(symbol, tf, b, ts, OHLCV, import_id, line_no): 1m rows as stored plus session rollups."""
    timeframes = timeframes or list(TF_MINUTES)
    parts = []
    if "1m" in timeframes:
        parts.append(
            minute_rows.where(F.col("ts").isNotNull()).select(
                "symbol", F.lit("1m").alias("tf"), *BAR_VALUES
            )
        )
    higher = [tf for tf in timeframes if tf != "1m"]
    if higher:
        rolled = R.rollup_all(minute_rows)
        for tf in higher:
            parts.append(
                rolled[tf].select(
                    "symbol",
                    F.lit(tf).alias("tf"),
                    *R.BAR_OUT[1:],
                    F.lit(None).cast("bigint").alias("import_id"),
                    F.lit(None).cast("bigint").alias("line_no"),
                )
            )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out.withColumn("b", bucket_of(F.col("tf"), F.col("ts")))


def bar_buckets(bars: DataFrame) -> DataFrame:
    """Non-empty buckets per (symbol, tf): k (1..), bar count n, bars before (cum_before), ts range."""
    s = bars.groupBy(*KEYS, "b").agg(
        F.count(F.lit(1)).alias("n"), F.min("ts").alias("first_ts"), F.max("ts").alias("last_ts")
    )
    w = Window.partitionBy(*KEYS).orderBy("b")
    return s.withColumn("k", F.row_number().over(w).cast("bigint")).withColumn(
        "cum_before",
        F.coalesce(F.sum("n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).cast("bigint"),
    )


def numbered_bars(bars: DataFrame) -> DataFrame:
    """Add ``idx`` (0-based bar number per symbol and tf) and ``blk`` = idx // BLOCK.

    ``bars`` carries (symbol, tf, b, ts, ...); rows sharing a ts are ordered by
    import_id, then line_no when those columns are present.
    """
    buckets = bar_buckets(bars).select(*KEYS, "b", "cum_before")
    tie = [c for c in ("import_id", "line_no") if c in bars.columns]
    w = Window.partitionBy(*KEYS, "b").orderBy("ts", *tie)
    n = bars.join(buckets, [*KEYS, "b"]).withColumn(
        "idx", (F.col("cum_before") + F.row_number().over(w) - 1).cast("bigint")
    )
    return n.withColumn("blk", F.floor(F.col("idx") / BLOCK).cast("bigint")).drop("cum_before")


def _with_numbers(bars: DataFrame) -> DataFrame:
    return bars if "idx" in bars.columns else numbered_bars(bars)


def _bars_until(buckets: DataFrame, bars: DataFrame, probes: DataFrame, at: Column, out: str,
                salts: DataFrame | None = None) -> DataFrame:
    """Attach ``out``, the number of bars of the probe's series with ts <= ``at``.

    Whole buckets are counted by the summary; only the bucket that holds ``at`` is looked up by bar.
    """
    cols = [c for c in probes.columns if c not in KEYS]
    p = probes.withColumn("_at", at).withColumn("_pb", bucket_of(F.col("tf"), F.col("_at")))
    ref = buckets.select(*KEYS, "b", (F.col("cum_before") + F.col("n")).alias("_whole"))
    p = asof_floor(ref, p.withColumn("_earlier", F.col("_pb") - 1), KEYS, "b", "_earlier", ["_whole"], [*cols, "_at", "_pb"], salts)
    marks = bars.select(*KEYS, F.col("b").alias("_pb"), F.struct("ts", "idx").alias("_mark"), "idx")
    last = F.struct(F.col("_at").alias("ts"), F.lit(2**63 - 1).alias("idx"))
    p = asof_floor(marks, p.withColumn("_last", last), [*KEYS, "_pb"], "_mark", "_last", ["idx"], [*cols, "_whole"])
    return p.select(*KEYS, *cols, F.coalesce(F.col("idx") + 1, "_whole", F.lit(0)).cast("bigint").alias(out))


def request_windows(requests: DataFrame, sessions: DataFrame, last_bars: DataFrame) -> DataFrame:
    """Effective window per request after session clamping and the shift past the last bar.

    A session clamps when it isn't for all time, both its dates are given and the
    start can be read; an end that can't be read leaves the start in force.
    ``last_bars`` holds (symbol, tf, last_ts).  Returns request columns plus
    tf, status, eff_from, eff_to, sess_start, sess_end and cap.
    """
    sess = sessions.select(
        "session_id",
        F.coalesce(F.col("all_time"), F.lit(False)).alias("_all_time"),
        parse_day(F.col("time_start")).alias("_s"),
        parse_day(F.col("time_end")).alias("_e"),
        ((F.col("time_start") != "") & (F.col("time_end") != "")).alias("_given"),
    )
    usable = (~F.col("_all_time")) & F.col("_given") & F.col("_s").isNotNull()
    sess = sess.select(
        "session_id", F.when(usable, F.col("_s")).alias("sess_start"), F.when(usable, F.col("_e")).alias("sess_end")
    )
    r = requests.withColumn("tf", resolution_to_tf(F.col("resolution")))
    r = r.join(sess, "session_id", "left").join(last_bars, KEYS, "left")
    frm = F.col("from_ts") * 1_000_000
    to = F.col("to_ts") * 1_000_000
    cap = F.least(_micros(F.col("last_ts")), _micros(F.col("sess_end")))
    shifted = cap.isNotNull() & (to > cap)
    to2 = F.when(shifted, cap).otherwise(to)
    from2 = F.when(shifted, cap - (to - frm)).otherwise(frm)
    start = _micros(F.col("sess_start"))
    from3 = F.when(start.isNotNull() & (from2 < start), start).otherwise(from2)
    bad = F.col("tf").isNull()
    status = F.when(bad, F.lit("bad_resolution")).when(from3 > to2, F.lit("no_data")).otherwise(F.lit("ok"))
    return r.select(
        *requests.columns,
        "tf",
        status.alias("status"),
        F.when(~bad, _from_micros(from3)).alias("eff_from"),
        F.when(~bad, _from_micros(to2)).alias("eff_to"),
        F.when(~bad, F.col("sess_start")).alias("sess_start"),
        F.when(~bad, F.col("sess_end")).alias("sess_end"),
        F.when(~bad, _from_micros(cap)).alias("cap"),
    )


def last_bar_times(buckets: DataFrame) -> DataFrame:
    return buckets.groupBy(*KEYS).agg(F.max("last_ts").alias("last_ts"))


def span_rows(spans: DataFrame, bars: DataFrame) -> DataFrame:
    """Join spans (symbol, tf, first, last, ...) to the bars numbered first..last."""
    blocks = F.sequence(F.floor(F.col("first") / BLOCK), F.floor(F.col("last") / BLOCK))
    ex = spans.where(F.col("first") <= F.col("last")).withColumn("blk", F.explode(blocks))
    return ex.join(_with_numbers(bars), [*KEYS, "blk"]).where(F.col("idx").between(F.col("first"), F.col("last")))


def run_totals(bars: DataFrame, *totals: Column) -> DataFrame:
    """Totals of every run of bars: runs of all lengths in ``RUNS``, each starting at a multiple of its length."""
    runs = bars.withColumn("run", F.explode(F.array(*map(F.lit, RUNS))))
    return runs.withColumn("blk", F.floor(F.col("idx") / F.col("run"))).groupBy(*KEYS, "run", "blk").agg(*totals)


def span_runs(spans: DataFrame) -> DataFrame:
    """Cut spans (symbol, tf, first, last, ...) into the fewest runs (run, blk), some dozens however long a span is."""
    def numbers(start: Column, end: Column) -> Column:
        return F.when(start < end, F.sequence(start, end - 1)).otherwise(F.array().cast("array<bigint>"))

    def named(run: int, found: Column) -> Column:
        return F.transform(found, lambda blk: F.struct(F.lit(run).alias("run"), blk.alias("blk")))

    def within(run: int) -> tuple[Column, Column]:
        return F.ceil(F.col("first") / run), F.floor((F.col("last") + 1) / run)

    parts = []
    for run, longer in zip(RUNS, [*RUNS[1:], None]):
        start, end = within(run)
        found = numbers(start, end)
        if longer:
            inner, outer = (x * (longer // run) for x in within(longer))
            found = F.when(inner < outer, F.concat(numbers(start, inner), numbers(outer, end))).otherwise(found)
        parts.append(named(run, found))
    return spans.where("first <= last").select("*", F.inline(F.concat(*parts)))


def range_spans(buckets: DataFrame, bars: DataFrame, req: DataFrame, lo: str, hi: str,
                salts: DataFrame | None = None) -> DataFrame:
    """Numbers of the first and last bar with lo <= ts <= hi per request row; first > last when there is none."""
    bars = _with_numbers(bars)
    p = req.select("request_id", *KEYS, F.col(lo).alias("_lo"), F.col(hi).alias("_hi"))
    salts = probe_salts(p, KEYS) if salts is None else salts
    p = _bars_until(buckets, bars, p, F.col("_hi"), "_until", salts)
    p = _bars_until(buckets, bars, p, F.col("_lo") - F.expr("INTERVAL '0.000001' SECOND"), "first", salts)
    return p.select("request_id", *KEYS, "first", (F.col("_until") - 1).alias("last"))


def range_rows(buckets: DataFrame, bars: DataFrame, req: DataFrame, lo: str, hi: str,
               salts: DataFrame | None = None) -> DataFrame:
    """Bars of (symbol, tf) with lo <= ts <= hi per request row (request_id, symbol, tf, lo, hi)."""
    bars = _with_numbers(bars)
    return span_rows(range_spans(buckets, bars, req, lo, hi, salts), bars)


def countback_spans(buckets: DataFrame, bars: DataFrame, req: DataFrame, hi: str, n: str,
                    start: str | None = None, salts: DataFrame | None = None) -> DataFrame:
    """Numbers of the ``n`` last bars with ts <= hi [and ts >= start] per request."""
    bars = _with_numbers(bars)
    p = req.select("request_id", *KEYS, F.col(hi).alias("_hi"), F.col(n).alias("_n"),
                   *([F.col(start).alias("_start")] if start else []))
    salts = probe_salts(p, KEYS) if salts is None else salts
    p = _bars_until(buckets, bars, p, F.col("_hi"), "_until", salts)
    first = F.greatest(F.col("_until") - F.col("_n"), F.lit(0))
    if start:
        p = _bars_until(buckets, bars, p, F.col("_start") - F.expr("INTERVAL '0.000001' SECOND"), "_before", salts)
        first = F.greatest(first, F.when(F.col("_start").isNotNull(), F.col("_before")))
    return p.select("request_id", *KEYS, first.cast("bigint").alias("first"), (F.col("_until") - 1).alias("last"))


def countback_rows(buckets: DataFrame, bars: DataFrame, req: DataFrame, hi: str, n: str,
                   start: str | None = None, salts: DataFrame | None = None) -> DataFrame:
    """The ``n`` last bars (ts, import_id, line_no order) with ts <= hi [and ts >= start] per request.

    Adds ``pos`` = 1 for the oldest chosen bar.
    """
    bars = _with_numbers(bars)
    rows = span_rows(countback_spans(buckets, bars, req, hi, n, start, salts), bars)
    return rows.withColumn("pos", F.col("idx") - F.col("first") + 1)


def next_bar_times(buckets: DataFrame, bars: DataFrame, req: DataFrame, salts: DataFrame | None = None) -> DataFrame:
    """Smallest bar ts > eff_to and <= cap (when cap exists) per request, as unix seconds."""
    bars = _with_numbers(bars)
    p = _bars_until(buckets, bars, req.select("request_id", *KEYS, "eff_to", "cap"), F.col("eff_to"), "idx", salts)
    p = p.join(bars.select(*KEYS, "idx", "ts"), [*KEYS, "idx"], "left")
    within = F.col("cap").isNull() | (F.col("ts") <= F.col("cap"))
    return p.select("request_id", F.when(within, F.unix_seconds(F.col("ts").cast("timestamp"))).alias("next_time"))


def asof_rows(buckets: DataFrame, bars: DataFrame, req: DataFrame, at: str) -> DataFrame:
    """Last bar with ts <= ``at`` per request (ties: largest import_id, then line_no)."""
    bars = _with_numbers(bars)
    p = _bars_until(buckets, bars, req.select("request_id", *KEYS, F.col(at).alias("at")), F.col("at"), "_until")
    values = ["open", "high", "low", "close", "volume"]
    p = p.withColumn("idx", F.col("_until") - 1).join(bars.select(*KEYS, "idx", "ts", *values), [*KEYS, "idx"], "left")
    return p.select("request_id", F.col("ts").alias("bar_ts"), *values)


def history_spans(windows: DataFrame, buckets: DataFrame, bars: DataFrame, salts: DataFrame | None = None) -> DataFrame:
    """Numbers of the bars returned per ok request: count-back mode when countback > 0, else the window."""
    bars = _with_numbers(bars)
    ok = windows.where(F.col("status") == "ok")
    salts = probe_salts(ok, KEYS) if salts is None else salts
    cb = ok.where(F.col("countback") > 0)
    rng = ok.where(F.col("countback").isNull() | (F.col("countback") <= 0))
    a = countback_spans(buckets, bars, cb, "eff_to", "countback", start="sess_start", salts=salts)
    return a.unionByName(range_spans(buckets, bars, rng, "eff_from", "eff_to", salts=salts))


def history_rows(windows: DataFrame, buckets: DataFrame, bars: DataFrame, salts: DataFrame | None = None) -> DataFrame:
    """Bars returned per ok request: count-back mode when countback > 0, else the window."""
    bars = _with_numbers(bars)
    return span_rows(history_spans(windows, buckets, bars, salts), bars).select("request_id", *BAR_VALUES)
