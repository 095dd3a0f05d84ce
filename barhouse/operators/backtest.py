"""Backtest results: summaries of simulated trades, and a moving-average crossover over many lengths."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.indicators import by_chunk, chunked, numbered

_STRETCH = (
    "symbol string, tf string, first_ts timestamp_ntz, first_id long, trades long, wins long, losses long, "
    "gained double, lost double, total double, highest double, lowest double, fall double"
)


def finite(value: Column) -> Column:
    return value.isNotNull() & ~F.isnan(value) & (F.abs(value) < F.lit(float("inf")))


def closed_trades(simulated: DataFrame) -> DataFrame:
    """Trades that ended at their stop or target, with a finite ``profit`` (no currency rate applied)."""
    profit = F.col("pnl_per_unit") * F.col("qty") * F.col("point_value")
    trades = simulated.where(F.col("outcome").isin("stop", "target")).withColumn("profit", profit)
    return trades.where(finite(F.col("profit"))).select("symbol", "tf", "exit_ts", "position_id", "profit")


def _stretches(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Sum up consecutive trades of one series: how far their running total rises, drops and falls back."""
    for frame in frames:
        found = []
        for (symbol, tf), trades in frame.groupby(["symbol", "tf"], sort=False):
            profit = trades["profit"].to_numpy()
            totals = np.concatenate(([0.0], np.cumsum(profit)))
            found.append(
                (symbol, tf, trades["exit_ts"].iloc[0], trades["position_id"].iloc[0], len(profit), (profit > 0).sum(),
                 (profit < 0).sum(), profit[profit > 0].sum(), -profit[profit < 0].sum(), totals[-1], totals.max(),
                 totals.min(), (np.maximum.accumulate(totals) - totals).max())
            )
        yield pd.DataFrame(found, columns=[part.split()[0] for part in _STRETCH.split(", ")])


def performance(trades: DataFrame) -> DataFrame:
    """Performance per symbol and timeframe of trades (symbol, tf, exit_ts, position_id, profit).

    ``max_drawdown`` is the largest fall of the running total, by exit time,
    below its highest value so far.  A long history is cut into stretches that
    are summed up apart: a fall lies within one stretch or leads from the highest
    total before a stretch to its lowest.
    """
    order = ["symbol", "tf", "exit_ts", "position_id"]
    sorted_trades = trades.repartitionByRange(*order).sortWithinPartitions(*order)
    stretches = sorted_trades.mapInPandas(_stretches, _STRETCH)
    earlier = Window.partitionBy("symbol", "tf").orderBy("first_ts", "first_id").rowsBetween(Window.unboundedPreceding, -1)
    before = stretches.withColumn("before", F.coalesce(F.sum("total").over(earlier), F.lit(0.0)))
    peak = F.coalesce(F.max(F.col("before") + F.col("highest")).over(earlier), F.lit(0.0))
    falls = before.withColumn("fall", F.greatest("fall", peak - (F.col("before") + F.col("lowest"))))
    return falls.groupBy("symbol", "tf").agg(
        *(F.sum(name).alias(name) for name in ("trades", "wins", "losses")),
        F.sum("total").alias("net_profit"),
        F.when(F.sum("losses") > 0, F.try_divide(F.sum("gained"), F.sum("lost"))).alias("profit_factor"),
        F.max("fall").alias("max_drawdown"),
    )


def crossover_sweep(bars: DataFrame, tf: str, fast: list[int], slow: list[int]) -> DataFrame:
    """Hold a symbol while its fast moving average is above its slow one, for every pair of lengths.

    Series are the bars with a finite close above 0.  The bar after a signal
    earns the change from the signalling close to its own.  Returns per symbol,
    ``fast`` and ``slow``: ``trades`` (unbroken runs), ``bars_held``, ``growth``
    and, for buying once and holding, ``hold_growth``.  All pairs share the
    averages of one pass; series are worked on in chunks that know the bars
    before them, so a run across their border counts once.
    """
    series = numbered(bars.where(finite(F.col("close")) & (F.col("close") > 0)), tf)
    series = chunked(series, max(slow) + 1)
    window = by_chunk()
    means = {length: F.avg("close").over(window.rowsBetween(1 - length, 0)) for length in {*fast, *slow}}
    series = series.select(
        "symbol", "_chunk", "_halo", "n", "close", F.ln(F.col("close") / F.lag("close").over(window)).alias("step"),
        *(mean.alias(f"mean_{length}") for length, mean in means.items()),
    )
    pairs = {f"{a}_{b}": (a, b) for a in fast for b in slow}
    above = (
        ((F.col("n") >= b) & (F.col(f"mean_{a}") - F.col(f"mean_{b}") > 1e-9 * F.col(f"mean_{b}"))).alias(f"signal_{name}")
        for name, (a, b) in pairs.items()
    )
    series = series.select("symbol", "_chunk", "_halo", "n", "close", "step", *above)
    held = {name: F.lag(f"signal_{name}", 1, False).over(window) for name in pairs}
    older = {name: F.lag(f"signal_{name}", 2, False).over(window) for name in pairs}
    series = series.select(
        "symbol", "_halo", "n", "close", "step",
        *(column.alias(f"held_{name}") for name, column in held.items()),
        *((held[name] & ~older[name]).alias(f"start_{name}") for name in pairs),
    )
    results = [
        F.struct(
            F.lit(a).alias("fast"),
            F.lit(b).alias("slow"),
            F.count_if(f"start_{name}").alias("trades"),
            F.count_if(f"held_{name}").alias("bars_held"),
            F.exp(F.coalesce(F.sum(F.when(F.col(f"held_{name}"), F.col("step"))), F.lit(0.0))).alias("growth"),
        )
        for name, (a, b) in pairs.items()
    ]
    hold = (F.max_by("close", "n") / F.min_by("close", "n")).alias("hold_growth")
    swept = series.where(~F.col("_halo")).groupBy("symbol").agg(F.array(*results).alias("results"), hold)
    return swept.select("symbol", F.explode("results").alias("r"), "hold_growth").select("symbol", "r.*", "hold_growth")
