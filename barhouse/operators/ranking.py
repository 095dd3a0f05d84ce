"""Distributed global ranking.

A window without a partition key moves every row to one task.  ``global_rank``
instead sorts with a range-partitioned shuffle, counts rows per partition (one
row per partition reaches the next step), turns the counts into offsets and
adds each row's position inside its partition.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.session import materialize

_ROW_BITS = 33  # monotonically_increasing_id = partition id << 33 | row number in partition


def global_rank(df: DataFrame, order: list[Column], name: str = "rank") -> DataFrame:
    """Add a 1-based ``name`` column following ``order`` (give a total order for stable ranks).

    The sorted rows with their ids are written once under the checkpoint
    folder, so the per-partition counts and the rows they number come from the
    same files even if tasks are re-run.
    """
    ordered = materialize(df.orderBy(*order).withColumn("_mid", F.monotonically_increasing_id()), "ranked")
    ordered = ordered.withColumn("_pid", F.shiftright(F.col("_mid"), _ROW_BITS)).withColumn(
        "_row", F.col("_mid") - F.shiftleft(F.col("_pid"), _ROW_BITS)
    )
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    offsets = counts.withColumn(
        "_offset",
        F.coalesce(
            F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)
        ),
    ).select("_pid", "_offset")
    ranked = ordered.join(F.broadcast(offsets), "_pid")
    return ranked.withColumn(name, F.col("_offset") + F.col("_row") + 1).drop("_mid", "_pid", "_row", "_offset")
