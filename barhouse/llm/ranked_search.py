"""Ranked lexical search: the best documents of a whole table for each item of a query set.

Documents and items both stand in hierarchies whose nodes hold, for each term,
the largest value below them.  The product of two nodes' maxima bounds every
score between their members; when it stays under the weakest score that any of
the node's items still has among its best, the whole batch of documents is left
out without changing the result.  All scores are 64-bit integers, so results
don't depend on the order of the work.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from barhouse.llm.hashing import text_blocks, words_of
from barhouse.session import materialize, temporary_tables

_TERMS_TOGETHER = 20_000
_MATRIX_CELLS = 4_000_000
_ITEMS_IN_NODE = 8
_DOCUMENTS_IN_NODE = 16
_NODES_IN_NODE = 8

# Bytes of terms stay, all others become blanks: terms are runs of ASCII letters and digits and of all characters beyond ASCII.
_TERM_OR_BLANK = np.array([b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)], np.uint8)


class Items(NamedTuple):
    """A block of items: ids, the sorted hashes of their terms, and for each item the places of its terms there."""

    ids: list
    vocabulary: np.ndarray
    terms: list[np.ndarray]


def _term_hashes(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For blocks of texts the hashes of all terms, and where each text's terms begin (one more at the end)."""
    for _, data, offsets in text_blocks(texts):
        words = words_of(_TERM_OR_BLANK[data], offsets, lower=True)
        yield words.hashes, words.first


def item_blocks(items: DataFrame, id_col: str, text_col: str) -> Iterator[Items]:
    """The items in blocks of a bounded number of terms, each item once, with the terms of all rows that have its id."""
    rows = items.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).where("text is not null")
    rows = rows.groupBy("id").agg(F.concat_ws(" ", F.collect_set("text")).alias("text"))
    ids, found, size = [], [], 0

    def block() -> Items:
        vocabulary = np.unique(np.concatenate(found))
        return Items(ids, vocabulary, [np.searchsorted(vocabulary, terms) for terms in found])

    for row in rows.toLocalIterator():
        terms = np.unique(np.concatenate([hashes for hashes, _ in _term_hashes(pa.array([row.text]))]))
        if found and size + len(terms) > _TERMS_TOGETHER:
            yield block()
            ids, found, size = [], [], 0
        if len(terms):
            ids.append(row.id)
            found.append(terms)
            size += len(terms)
    if found:
        yield block()


def term_vectors(documents: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Documents (``id``, ``text``) as (``id``, ``n``: all terms with repeats, ``terms``: places in the vocabulary, ``counts``)."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            row = 0
            for hashes, first in _term_hashes(batch.column("text")):
                size = np.diff(first)
                at = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[at] == hashes
                text = np.repeat(np.arange(len(size)), size)[known]
                pairs, counts = np.unique(text * len(vocabulary) + at[known], return_counts=True)
                starts = np.searchsorted(pairs, np.arange(len(size) + 1) * len(vocabulary)).astype(np.int32)
                lists = [(pairs % len(vocabulary)).astype(np.int32), counts.astype(np.int64)]
                yield pa.RecordBatch.from_arrays(
                    [
                        batch.column("id").slice(row, len(size)),
                        pa.array(size.astype(np.int64)),
                        *(pa.ListArray.from_arrays(pa.array(starts), pa.array(values)) for values in lists),
                    ],
                    ["id", "n", "terms", "counts"],
                )
                row += len(size)

    kind = documents.schema["id"].dataType.simpleString()
    return documents.mapInArrow(counted, f"id {kind}, n long, terms array<int>, counts array<long>")


class ItemSearch:
    """Keeps the best documents of each item of a block while batches of documents pass."""

    def __init__(self, items: Items, weights: np.ndarray, best: int) -> None:
        self.items, self.weights, self.best = items, weights, best
        self.found: list[list[tuple[int, object]]] = [[] for _ in items.ids]
        self.weakest = np.ones(len(items.ids), np.int64)
        heaviest = [terms[np.argmax(weights[terms])] for terms in items.terms]
        order = np.argsort(heaviest, kind="stable")
        self.nodes = [order[at : at + _ITEMS_IN_NODE] for at in range(0, len(order), _ITEMS_IN_NODE)]
        self.node_terms = [np.unique(np.concatenate([items.terms[i] for i in node])) for node in self.nodes]

    def add(self, ids: pa.Array, values: np.ndarray) -> None:
        """Search a batch of documents: a row of ``values`` holds a document's share of the score for each term."""
        order = np.argsort((values * self.weights).argmax(axis=1), kind="stable")
        values = values[order]
        small = np.maximum.reduceat(values, np.arange(0, len(values), _DOCUMENTS_IN_NODE))
        large = np.maximum.reduceat(small, np.arange(0, len(small), _NODES_IN_NODE))
        for node, terms in zip(self.nodes, self.node_terms):
            near = self._reached(large, np.arange(len(large)), terms, self.weakest[node].min())
            if not len(near):
                continue
            for item in node:
                terms, weakest = self.items.terms[item], self.weakest[item]
                rows = self._reached(large, near, terms, weakest)
                rows = self._reached(small, _below(rows, _NODES_IN_NODE, len(small)), terms, weakest)
                rows = self._reached(values, _below(rows, _DOCUMENTS_IN_NODE, len(values)), terms, weakest)
                if len(rows):
                    scores = values[np.ix_(rows, terms)] @ self.weights[terms]
                    self._keep(item, ids, order[rows], scores)

    def _reached(self, maxima: np.ndarray, rows: np.ndarray, terms: np.ndarray, weakest: int) -> np.ndarray:
        """The rows whose product with the weights of the terms is not below ``weakest``."""
        return rows[maxima[np.ix_(rows, terms)] @ self.weights[terms] >= weakest]

    def _keep(self, item: int, ids: pa.Array, rows: np.ndarray, scores: np.ndarray) -> None:
        if len(rows) > self.best:
            enough = scores >= np.partition(scores, -self.best)[-self.best]
            rows, scores = rows[enough], scores[enough]
        found = self.found[item] + list(zip(scores.tolist(), ids.take(pa.array(rows)).to_pylist()))
        found.sort(key=lambda entry: (-entry[0], entry[1] is not None, entry[1]))
        self.found[item] = found[: self.best]
        if len(found) >= self.best:
            self.weakest[item] = self.found[item][-1][0]


def _below(nodes: np.ndarray, size: int, count: int) -> np.ndarray:
    """Members of the nodes, each of which holds ``size`` consecutive ones of ``count``."""
    members = (nodes[:, None] * size + np.arange(size)).ravel()
    return members[members < count]


def _best_of_block(vectors: DataFrame, items: Items, best: int, item_kind: DataType) -> DataFrame:
    """The best documents of each item within each task: ``item_id``, ``doc``, ``score``."""
    totals = vectors.agg(F.count(F.when(F.col("n") > 0, 1)).alias("documents"), F.sum("n").alias("terms")).first()
    count, length = totals.documents, totals.terms or 1
    holders = np.zeros(len(items.vocabulary), np.int64)
    for row in vectors.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holders[row.term] = row["count"]
    weights = np.array([math.floor(1000 * math.log((2 * count + 2) / (2 * n + 1))) for n in holders.tolist()], np.int64)
    shared = vectors.sparkSession.sparkContext.broadcast((items, weights))

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        items, weights = shared.value
        search = ItemSearch(items, weights, best)
        together = max(1, _MATRIX_CELLS // len(weights))
        kind = None
        for batch in batches:
            kind = batch.schema.field("id").type
            for at in range(0, len(batch), together):
                part = batch.slice(at, together)
                terms, tf = part.column("terms"), part.column("counts").flatten().to_numpy()
                sizes = np.diff(terms.offsets.to_numpy())
                row = np.repeat(np.arange(len(part)), sizes)
                measure = 10 + (90 * part.column("n").to_numpy() * count) // length
                values = np.zeros((len(part), len(weights)), np.int64)
                values[row, terms.flatten().to_numpy()] = 1_000_000_000 * tf // (1000 * tf + 8 * measure[row])
                search.add(part.column("id"), values)
        found = [(items.ids[i], doc, score) for i, best in enumerate(search.found) for score, doc in best]
        if found:
            item_ids, docs, scores = zip(*found)
            yield pa.RecordBatch.from_arrays(
                [pa.array(item_ids, to_arrow_type(item_kind)), pa.array(docs, kind), pa.array(scores, pa.int64())], ["item_id", "doc", "score"]
            )

    doc_kind = vectors.schema["id"].dataType.simpleString()
    return vectors.where(F.size("terms") > 0).mapInArrow(searched, f"item_id {item_kind.simpleString()}, doc {doc_kind}, score long")


def best_documents(documents: DataFrame, items: DataFrame, best: int = 10) -> DataFrame:
    """Rank all documents (``doc_id``, ``text``) for each item (``item_id``, ``text``).

    Terms are runs of letters and digits, A-Z lower-cased, and of any characters
    beyond ASCII.  A document's share for a term grows with the term's
    occurrences and falls with the document's length against the mean; shares
    are weighted by the term's rarity and summed over the item's distinct terms.

    Returns ``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of the
    ``best`` documents with a score above 0; equal scores are ordered by
    ``doc_id``.  Null and empty texts hold no terms.  Rows that repeat an
    ``item_id`` are one item with the terms of all their texts; documents that
    repeat a ``doc_id`` are ranked one by one.  Other columns are ignored.
    Items are handled in blocks with a bounded number of terms; each block
    reads the documents once.
    """
    spark, kind = documents.sparkSession, items.schema["item_id"].dataType
    texts = documents.select(F.col("doc_id").alias("id"), "text")
    doc_kind = texts.schema["id"].dataType.simpleString()
    order = Window.partitionBy("item_id").orderBy(F.desc("score"), "doc")
    ranked = spark.createDataFrame([], f"item_id {kind.simpleString()}, rank int, doc_id {doc_kind}, score long")
    with temporary_tables(spark) as keep:
        for block in item_blocks(items, "item_id", "text"):
            found = _best_of_block(keep(term_vectors(texts, block.vocabulary), "term-vectors"), block, best, kind)
            found = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= best)
            found = found.select("item_id", "rank", F.col("doc").alias("doc_id"), "score")
            ranked = ranked.unionByName(materialize(found, "ranked"))
    return ranked
