"""Risk/reward position plans simulated over stored bars.

A plan names a symbol, a timeframe and bar numbers (0-based positions in the
symbol's series at that timeframe).  Bars are numbered without sorting a whole
series in one task: per time bucket counts give each bucket's offset, and rows
are numbered inside their bucket.  Searches over a plan's bar span expand the
span into blocks of ``BLOCK`` bar numbers and equi-join on (symbol, tf, block).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.functions.symbols import DEFAULT_PRICESCALE
from barhouse.operators.history import BLOCK

NAN = float("nan")


def series_ends(bars: DataFrame) -> DataFrame:
    """(symbol, tf, last): number of the last bar."""
    return bars.groupBy("symbol", "tf").agg((F.count(F.lit(1)) - 1).cast("bigint").alias("last"))


def pricescales(settings: DataFrame) -> DataFrame:
    """(symbol, pricescale) from current settings, default when null."""
    return settings.select(
        "symbol", F.coalesce(F.col("pricescale"), F.lit(DEFAULT_PRICESCALE).cast("bigint")).alias("pricescale")
    )


def with_levels(positions: DataFrame, settings: DataFrame) -> DataFrame:
    """Add pricescale, stop_price and target_price (tick distances over the pricescale)."""
    ps = pricescales(settings)
    p = positions.join(ps, "symbol", "left").withColumn(
        "pricescale", F.coalesce(F.col("pricescale"), F.lit(DEFAULT_PRICESCALE).cast("bigint"))
    )
    long = F.col("side") == "long"
    stop_d = F.try_divide(F.col("stop_level").cast("double"), F.col("pricescale").cast("double"))
    tgt_d = F.try_divide(F.col("profit_level").cast("double"), F.col("pricescale").cast("double"))
    e = F.col("entry_price")
    return p.withColumn("stop_price", F.when(long, e - stop_d).otherwise(e + stop_d)).withColumn(
        "target_price", F.when(long, e + tgt_d).otherwise(e - tgt_d)
    )


def _first_in_span(spans: DataFrame, bars: DataFrame, lo: str, hi: str, hit: Column, extra: list[Column]) -> DataFrame:
    """First bar (smallest idx) with lo <= idx <= hi satisfying ``hit`` per position_id."""
    s = spans.where(F.col(lo) <= F.col(hi)).withColumn(
        "blk", F.explode(F.sequence(F.floor(F.col(lo) / BLOCK).cast("bigint"), F.floor(F.col(hi) / BLOCK).cast("bigint")))
    )
    j = s.join(bars, ["symbol", "tf", "blk"]).where((F.col("idx") >= F.col(lo)) & (F.col("idx") <= F.col(hi)) & hit)
    best = F.min_by(F.struct(F.col("idx"), F.col("ts"), *extra), F.col("idx"))
    return j.groupBy("position_id").agg(best.alias("hit")).select("position_id", "hit.*")


def entries(plans: DataFrame, bars: DataFrame, ends: DataFrame) -> DataFrame:
    """Entry bar per plan: first bar in [max(entry_index,0), min(last, close_index-1)] touching the entry price."""
    p = plans.join(ends, ["symbol", "tf"], "left").select(
        "position_id", "symbol", "tf", "entry_price",
        F.greatest(F.col("entry_index"), F.lit(0)).alias("_lo"),
        F.least(F.col("last"), F.col("close_index") - 1).alias("_hi"),
    )
    touch = (F.col("low") <= F.col("entry_price")) & (F.col("entry_price") <= F.col("high"))
    found = _first_in_span(p, bars, "_lo", "_hi", touch, [])
    return plans.select("position_id", "entry_price").join(found, "position_id", "left").select(
        "position_id",
        F.col("idx").alias("entry_bar"),
        F.col("ts").alias("entry_ts"),
        F.when(F.col("idx").isNotNull(), F.col("entry_price")).alias("fill_price"),
    )


def exits(plans: DataFrame, entered: DataFrame, bars: DataFrame, ends: DataFrame) -> DataFrame:
    """First stop or target hit from the entry bar to min(last, close_index-1); the stop is tested first."""
    p = (
        plans.join(entered.where(F.col("entry_bar").isNotNull()), "position_id")
        .join(ends, ["symbol", "tf"], "left")
        .select(
            "position_id", "symbol", "tf", "side", "stop_price", "target_price",
            F.col("entry_bar").alias("_lo"),
            F.least(F.col("last"), F.col("close_index") - 1).alias("_hi"),
        )
    )
    long = F.col("side") == "long"
    stop_hit = F.coalesce(
        F.when(long, F.col("low") <= F.col("stop_price")).otherwise(F.col("high") >= F.col("stop_price")), F.lit(False)
    )
    target_hit = F.coalesce(
        F.when(long, F.col("high") >= F.col("target_price")).otherwise(F.col("low") <= F.col("target_price")),
        F.lit(False),
    )
    reason = F.when(stop_hit, F.lit("stop")).otherwise(F.lit("target"))
    price = F.when(stop_hit, F.col("stop_price")).otherwise(F.col("target_price"))
    found = _first_in_span(p, bars, "_lo", "_hi", stop_hit | target_hit, [reason.alias("reason"), price.alias("exit_price")])
    return p.select("position_id").join(found, "position_id").select(
        "position_id", F.col("idx").alias("exit_bar"), F.col("ts").alias("exit_ts"), "reason", "exit_price"
    )


def _ratio(num: Column, den: Column) -> Column:
    """num / den with floating-point rules: x/0 is +-infinity (NaN for 0/0), nulls give NaN."""
    inf = F.lit(float("inf"))
    q = F.when(den == 0, F.when(num > 0, inf).when(num < 0, -inf).otherwise(F.lit(NAN))).otherwise(num / den)
    return F.when(num.isNull() | den.isNull(), F.lit(NAN)).otherwise(q)


def _min_nan(a: Column, b: Column) -> Column:
    """Minimum that propagates NaN (least() would skip it)."""
    return F.when(F.isnan(a) | F.isnan(b), F.lit(NAN)).otherwise(F.least(a, b))


def sizing(levels: DataFrame) -> DataFrame:
    """Risk amount, quantity and balances after target and stop."""
    acct, risk, pv = F.col("account_size"), F.col("risk"), F.col("point_value")
    e, stop, tgt = F.col("entry_price"), F.col("stop_price"), F.col("target_price")
    risk_size = F.when(F.col("risk_mode") == "percents", acct * risk / 100).otherwise(F.least(risk, acct))
    by_risk = _ratio(risk_size, F.abs(e - stop) * pv * F.col("entry_rate"))
    by_margin = _ratio(F.col("leverage") * acct, e * pv * F.col("entry_rate"))
    qty = _min_nan(by_risk, by_margin)
    side = F.when(F.col("side") == "long", F.lit(1.0)).otherwise(F.lit(-1.0))

    def amount(level: Column) -> Column:
        return acct + _ratio(side * (level - e) * F.col("qty") * pv, F.col("close_rate"))

    s = levels.withColumn("risk_size", risk_size).withColumn("qty", qty)
    return s.withColumn("amount_target", amount(tgt)).withColumn("amount_stop", amount(stop))


def marks(plans: DataFrame, bars: DataFrame, ends: DataFrame) -> DataFrame:
    """Close of the bar numbered min(last, close_index) per plan."""
    p = plans.join(ends, ["symbol", "tf"], "left").select(
        "position_id", "symbol", "tf", F.least(F.col("last"), F.col("close_index")).alias("idx")
    )
    return p.join(bars.select("symbol", "tf", "idx", F.col("close").alias("mark")), ["symbol", "tf", "idx"]).select(
        "position_id", "mark"
    )


def simulate(plans: DataFrame, settings: DataFrame, bars: DataFrame) -> DataFrame:
    """Levels, entry, exit or mark, size and result per plan (one row each).

    ``bars`` are the numbered series (see ``numbered_bars``) for the plans' symbols and timeframes.
    """
    ends = series_ends(bars)
    lv = sizing(with_levels(plans, settings))
    ent = entries(lv, bars, ends)
    ex = exits(lv, ent, bars, ends)
    mk = marks(lv, bars, ends)
    out = lv.join(ent, "position_id", "left").join(ex, "position_id", "left").join(mk, "position_id", "left")
    entered = F.col("entry_bar").isNotNull()
    closed = F.col("exit_bar").isNotNull()
    price = F.when(entered, F.when(closed, F.col("exit_price")).otherwise(F.col("mark")))
    long = F.col("side") == "long"
    pnl = F.when(long, price - F.col("entry_price")).otherwise(F.col("entry_price") - price)
    qty_pv = F.col("qty") * F.col("point_value")
    return out.select(
        "*",
        F.when(~entered, F.lit("not_entered")).when(closed, F.col("reason")).otherwise(F.lit("open")).alias("outcome"),
        F.when(entered, F.when(closed, F.lit("closed")).otherwise(F.lit("open"))).alias("status"),
        price.alias("price"),
        pnl.alias("pnl_per_unit"),
        F.when(entered, F.abs(F.col("target_price") - F.col("entry_price")) * qty_pv).alias("pnl_target"),
        F.when(entered, -F.abs(F.col("stop_price") - F.col("entry_price")) * qty_pv).alias("pnl_stop"),
    )
