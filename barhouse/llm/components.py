"""Connected components of a link table by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.session import materialize


def _toward_least(edges: DataFrame, larger_only: bool) -> DataFrame:
    """Point the neighbours of every node at the least node among them and itself.

    ``larger_only`` moves the neighbours greater than the node (edges given in
    both directions); otherwise the node itself and its lesser neighbours move.
    """
    if larger_only:
        both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        least = both.groupBy("src").agg(F.least(F.col("src"), F.min("dst")).alias("least"))
        moved = both.join(least, "src").where("dst > src").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
    else:
        least = edges.groupBy("src").agg(F.min("dst").alias("least"))
        moved = edges.join(least, "src").where("dst != least").select(F.col("dst").alias("src"), F.col("least").alias("dst"))
        moved = moved.union(least.select("src", F.col("least").alias("dst")))
    return moved.where("src != dst").distinct()


def components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Label linked nodes: one row (node, root) per node with a link, root the least node it reaches.

    Links are undirected; self links, nulls and repeats are allowed and change
    nothing.  Each pass is written to the checkpoint folder, so long chains do
    not build up lineage and lost executors only repeat the current pass.
    Nodes without links do not appear.
    """
    a, b = F.col(left), F.col(right)
    edges = links.where(a != b).select(F.greatest(a, b).alias("src"), F.least(a, b).alias("dst")).distinct()
    edges, before = materialize(edges, "links"), None
    while True:
        mark = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst") % (1 << 32))).first()
        if mark == before or not mark[0]:
            return edges.select(F.col("src").alias("node"), F.col("dst").alias("root")).union(
                edges.select("dst", "dst").distinct()
            )
        before = mark
        edges = materialize(_toward_least(_toward_least(edges, True), False), "links")
