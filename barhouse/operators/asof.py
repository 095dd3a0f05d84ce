"""As-of (nearest-left) lookups without an inequality join.

Mark rows (values known at a position) and probe rows are unioned, ordered by the lookup key inside
each partition key, and every probe takes the last mark values seen so
far.  No probe is paired with all mark rows of its key.

Hot keys: the mark side here is always a per-key summary bounded by the
calendar (one row per time bucket or day), while probes (requests, sessions)
can crowd on one key.  Each key is therefore split into ``ceil(probes /
PROBES_PER_TASK)`` salts; probes are spread over the salts by hash and the
key's mark rows are copied into every salt, so each salt answers its
probes exactly and no task holds more than about PROBES_PER_TASK probes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PROBES_PER_TASK = 2_000_000


def probe_salts(probes: DataFrame, keys: list[str], probes_per_task: int = PROBES_PER_TASK) -> DataFrame:
    """(keys, _salts) for the hot keys only: those whose probes need more than one task.

    There are at most (number of probes / probes_per_task) such keys, so the
    table is small by construction and safe to broadcast.
    """
    counted = probes.groupBy(*keys).agg(F.ceil(F.count(F.lit(1)) / F.lit(probes_per_task)).cast("int").alias("_salts"))
    return counted.where(F.col("_salts") > 1)


def asof_floor(
    marks: DataFrame,
    probes: DataFrame,
    keys: list[str],
    mark_key: str,
    probe_key: str,
    values: list[str],
    probe_cols: list[str],
    salts: DataFrame | None = None,
) -> DataFrame:
    """For each probe, the ``values`` of the mark row with the largest ``mark_key <= probe_key``.

    ``values`` must be non-null on mark rows.  Returns the probe columns
    plus ``values`` (null when no mark row qualifies).  At equal keys the
    mark row counts as at or before the probe.  ``salts`` (from
    ``probe_salts``) may be computed once and shared by lookups whose probes
    come from the same rows; keys missing from it get one salt.
    """
    mark_types = dict(marks.dtypes)
    probe_types = dict(probes.dtypes)
    salts = probe_salts(probes, keys) if salts is None else salts
    if salts.isEmpty():
        # No hot key: one salt everywhere, no extra joins.
        marks = marks.withColumn("_salts", F.lit(1))
        probes = probes.withColumn("_salts", F.lit(1))
    else:
        marks = marks.join(F.broadcast(salts), keys, "left")
        probes = probes.join(F.broadcast(salts), keys, "left")
    left = (
        marks.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.coalesce(F.col("_salts"), F.lit(1)) - 1)))
        .select(
            *keys,
            "_salt",
            F.col(mark_key).alias("_k"),
            F.lit(0).alias("_side"),
            *[F.col(v) for v in values],
            *[F.lit(None).cast(probe_types[c]).alias(c) for c in probe_cols],
        )
    )
    right = probes.select(
        *keys,
        F.pmod(
            F.xxhash64(*[F.col(c) for c in probe_cols], F.col(probe_key)), F.coalesce(F.col("_salts"), F.lit(1))
        ).cast("int").alias("_salt"),
        F.col(probe_key).alias("_k"),
        F.lit(1).alias("_side"),
        *[F.lit(None).cast(mark_types[v]).alias(v) for v in values],
        *[F.col(c) for c in probe_cols],
    )
    w = Window.partitionBy(*keys, "_salt").orderBy("_k", "_side").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    both = left.unionByName(right)
    filled = both.select(
        *keys, "_side", *probe_cols, *[F.last(v, ignorenulls=True).over(w).alias(v) for v in values]
    )
    return filled.where(F.col("_side") == 1).drop("_side")
