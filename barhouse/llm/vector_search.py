"""Exact nearest neighbours of many query vectors by a block matrix join.

Queries and stored vectors are dealt into blocks and every pair of blocks is one
tile.  A tile first multiplies int8 codes.  With the known rounding error of
every vector this bounds each cosine from both sides, and only pairs whose upper
bound reaches the k-th best lower bound are computed again in double precision.
Each tile gives the k best of its queries, and the tiles' short lists are merged.
"""

from __future__ import annotations

import heapq
import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barhouse.llm.vectors import matrix, stored_vectors, unit_rows
from barhouse.session import materialize

_QUERY_BLOCK = 16384
_STORED_BLOCK = 4096


def _codes(units: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """int8 codes of unit vectors, their scales, and the length of what rounding took away."""
    scale = np.abs(units).max(axis=1, keepdims=True) / 127
    codes = np.rint(units / scale).astype(np.int8)
    return codes, scale, np.sqrt(((units - codes * scale) ** 2).sum(axis=1, keepdims=True))


def _tile(query_ids: np.ndarray, queries: np.ndarray, ids: np.ndarray, stored: np.ndarray, k: int) -> list[tuple]:
    """The ``k`` nearest stored vectors of each query within one tile: (query, id, cosine)."""
    query_units, units = unit_rows(queries), unit_rows(stored)
    (a, a_scale, a_error), (b, b_scale, b_error) = _codes(query_units), _codes(units)
    products = a.astype(np.float32) @ b.astype(np.float32).T
    near = products * (a_scale * b_scale.T)
    slack = a_error + (1 + a_error) * b_error.T + 1e-6
    others = query_ids[:, None] != ids
    best = []
    for row in range(len(queries)):
        low = np.where(others[row], near[row] - slack[row], -np.inf)
        bar = np.partition(low, len(low) - k)[len(low) - k] if len(low) > k else -np.inf
        survivors = np.flatnonzero(others[row] & (near[row] + slack[row] >= bar))
        scores = (units[survivors] * query_units[row]).sum(axis=1)
        nearest = heapq.nsmallest(k, zip((-scores).tolist(), ids[survivors].tolist()))
        best += [(query_ids[row], i, -s) for s, i in nearest]
    return best


def _search(queries: pa.Table, stored: pa.Table, k: int) -> pa.Table:
    found: list[tuple] = []
    if len(queries) and len(stored):
        query_ids, ids = (t["id"].to_numpy() for t in (queries, stored))
        left, right = matrix(queries["vector"]), matrix(stored["vector"])
        for at in range(0, len(queries), 256):
            found += _tile(query_ids[at : at + 256], left[at : at + 256], ids, right, k)
    query, ids, scores = zip(*found) if found else ((), (), ())
    return pa.table(
        {"query_id": pa.array(query, pa.int64()), "id": pa.array(ids, pa.int64()), "score": pa.array(scores, pa.float64())}
    )


def nearest_neighbours(
    table: DataFrame, is_query: Column, k: int = 5, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """The ``k`` stored vectors with the largest cosine to each query row of ``table``.

    ``is_query`` is a condition on the id column.  Returns (query_id, rank from
    1, id, score), ties to the smaller id, fewer than ``k`` rows where there are
    fewer candidates.  Every other id is a candidate.  Null, zero and non-finite
    vectors take no part, nor do null ids; vectors of different lengths are not
    compared.  Of rows that repeat an id the least vector counts.  Ids are
    integers; other columns are ignored.
    """
    rows = materialize(stored_vectors(table, id_col, vector_col), "vectors")
    queries = rows.withColumnRenamed("id", id_col).where(is_query).withColumnRenamed(id_col, "id")
    query_blocks, blocks = (
        max(1, math.ceil(t.count() / size)) for t, size in ((queries, _QUERY_BLOCK), (rows, _STORED_BLOCK))
    )

    def dealt(side: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        """Put each row into its own block and copy it to every block of the other side."""
        return side.withColumn(own, F.pmod(F.xxhash64("id"), F.lit(own_blocks).cast("long"))).withColumn(
            other, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other_blocks - 1).cast("long")))
        )

    tile = ["dim", "query_block", "block"]
    left = dealt(queries, "query_block", query_blocks, "block", blocks).groupBy(*tile)
    right = dealt(rows, "block", blocks, "query_block", query_blocks).groupBy(*tile)
    found = left.cogroup(right).applyInArrow(
        lambda queries, stored: _search(queries, stored, k), "query_id long, id long, score double"
    )
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", F.col("id").alias(id_col), "score")
