"""Near-duplicate embeddings by random-hyperplane signs, exact cosines and connected components.

The signs of a vector's products with random hyperplanes are its bucket; several
tables of hyperplanes give a close pair several chances to share one.  The
number of hyperplanes follows the number of vectors, so that buckets stay small,
and the number of tables follows from the recall asked for pairs right at the
threshold.  Inside a bucket all cosines are one matrix product.  A large bucket
is cut into blocks, and each pair of blocks is its own piece of work.  Pairs are
never written out: a piece states each vector's number of links and one link
into its component, and a pair that shares several buckets counts in the first.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.components import components
from barhouse.llm.vectors import matrix, stored_vectors, unit_rows
from barhouse.session import materialize

_BUCKET_ROWS = 32
_BLOCK = 1024
_TILE = ["dim", "table", "code", "low", "high"]


def _plan(vectors: int, threshold: float, recall: float) -> tuple[int, int]:
    """Hyperplanes per table, and tables for the recall asked at the threshold."""
    bits = min(30, max(4, round(math.log2(max(1, vectors) / _BUCKET_ROWS + 1))))
    shared = (1 - math.acos(threshold) / math.pi) ** bits
    return bits, math.ceil(math.log(1 - recall) / math.log(1 - shared))


def _signed(batches: Iterator[pa.RecordBatch], bits: int, tables: int) -> Iterator[pa.RecordBatch]:
    planes: dict[int, np.ndarray] = {}
    weights = 1 << np.arange(bits)
    for batch in batches:
        dims = batch.column("dim").to_numpy()
        for dim in np.unique(dims).tolist():
            rows = batch.filter(pa.array(dims == dim))
            if dim not in planes:
                planes[dim] = np.random.default_rng(dim).standard_normal((dim, tables * bits))
            signs = unit_rows(matrix(rows.column("vector"))) @ planes[dim] > 0
            codes = signs.reshape(len(rows), tables, bits) @ weights
            offsets = pa.array(np.arange(len(rows) + 1, dtype=np.int32) * tables)
            codes = pa.ListArray.from_arrays(offsets, pa.array(codes.ravel().astype(np.int32)))
            yield pa.RecordBatch.from_arrays([*rows.columns, codes], ["id", "vector", "dim", "codes"])


def _links_in(tile: pa.Table, threshold: float) -> tuple[np.ndarray, np.ndarray, np.ndarray] | None:
    """Ids with links inside one piece of work, their numbers of links, and the least id they reach there."""
    table, low, high = (tile[name][0].as_py() for name in ("table", "low", "high"))
    ids, units = tile["id"].to_numpy(), unit_rows(matrix(tile["vector"]))
    close = units @ units.T >= threshold
    np.fill_diagonal(close, False)
    if low != high:
        block = tile["block"].to_numpy()
        close &= block[:, None] != block
    linked = np.flatnonzero(close.any(axis=1))
    if not len(linked):
        return None
    ids, close = ids[linked], close[np.ix_(linked, linked)]
    codes = np.stack(tile["codes"].combine_chunks().take(pa.array(linked)).to_numpy(zero_copy_only=False))
    first = close.copy()
    for earlier in range(table):
        first &= codes[:, earlier, None] != codes[:, earlier]
    root = np.full(len(ids), -1)
    for start in np.argsort(ids, kind="stable").tolist():
        if root[start] < 0:
            root[start], todo = start, [start]
            while todo:
                found = np.flatnonzero(close[todo.pop()] & (root < 0))
                root[found] = start
                todo += found.tolist()
    return ids, first.sum(axis=1), ids[root]


def _tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Whole pieces of work from batches sorted by piece."""
    rest: list[pa.RecordBatch] = []
    last = None
    for batch in batches:
        keys = np.stack([batch.column(name).to_numpy() for name in _TILE], axis=1)
        cuts = [0, *(np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1).tolist(), len(keys)]
        for start, end in zip(cuts[:-1], cuts[1:]):
            if end > start:
                key = tuple(keys[start].tolist())
                if key != last and rest:
                    yield pa.Table.from_batches(rest)
                    rest = []
                rest.append(batch.slice(start, end - start))
                last = key
    if rest:
        yield pa.Table.from_batches(rest)


def _found(batches: Iterator[pa.RecordBatch], threshold: float) -> Iterator[pa.RecordBatch]:
    for tile in _tiles(batches):
        if len(tile) > 1 and (links := _links_in(tile, threshold)):
            yield pa.RecordBatch.from_arrays([pa.array(x.astype(np.int64)) for x in links], ["id", "n_links", "reached"])


def near_duplicates(
    table: DataFrame,
    threshold: float = 0.9,
    recall: float = 0.97,
    id_col: str = "vec_id",
    vector_col: str = "embedding",
) -> DataFrame:
    """Link vectors with a cosine of ``threshold`` or more and group them.

    Returns one row per input row: the id, ``n_links`` (other vectors linked
    directly), ``component_id`` (the least id it reaches) and ``kept`` (it is
    that id).  No linked pair is below the threshold; a pair exactly at it is
    found with probability ``recall``, closer ones more often.  Null, zero and
    non-finite vectors and null ids link with nothing; vectors of different
    lengths do not link.  Rows that repeat an id are one vector, the least of
    them.  Ids are integers; other columns are ignored.
    """
    vectors = materialize(stored_vectors(table, id_col, vector_col), "vectors")
    bits, tables = _plan(vectors.count(), threshold, recall)
    kind = vectors.schema["vector"].dataType.simpleString()
    signed = materialize(
        vectors.select("id", "vector", "dim").mapInArrow(
            lambda rows: _signed(rows, bits, tables), f"id long, vector {kind}, dim int, codes array<int>"
        ),
        "signed",
    )
    bucket = ["dim", "table", "code"]
    buckets = (
        signed.select("dim", F.posexplode("codes").alias("table", "code"))
        .groupBy(*bucket)
        .agg(F.ceil(F.count(F.lit(1)) / _BLOCK).cast("int").alias("blocks"), F.count(F.lit(1)).alias("n"))
        .where("n > 1")
        .drop("n")
    )
    placed = (
        signed.select("*", F.posexplode("codes").alias("table", "code"))
        .join(buckets, bucket)
        .withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
        .withColumn("low", F.least("block", "other"))
        .withColumn("high", F.greatest("block", "other"))
        .drop("blocks", "other")
    )
    found = materialize(
        placed.repartition(*_TILE)
        .sortWithinPartitions(*_TILE)
        .mapInArrow(lambda rows: _found(rows, threshold), "id long, n_links long, reached long"),
        "vector-links",
    )
    counts = found.groupBy("id").agg(F.sum("n_links").alias("n_links"))
    roots = components(found.select("id", "reached"), "id", "reached")
    rows = table.select(F.col(id_col).alias("id"))
    rows = rows.join(counts, "id", "left").join(roots.withColumnRenamed("node", "id"), "id", "left")
    component = F.coalesce("root", "id")
    return rows.select(
        F.col("id").alias(id_col),
        F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"),
        (F.col("id") == component).alias("kept"),
    )
