"""Find and remove word passages that stand more than once in a corpus, by seed and extend.

Every window of ``window`` words picks one of its short word runs as anchor:
the one with the least hash (winnowing), so equal windows pick equal anchors
and only a few words in a hundred start one.  Anchors found once end the search
for all their windows.  For the others the match is extended both ways to the
reach of the windows around the anchor:

* where all of that context recurs, everything in it is repeated, and a group
  of thousands of copies is one aggregated row;
* at the edges of repeats, one document per distinct context states its single
  windows, which are counted.

The union of repeated windows makes the maximal repeats.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.hashing import ngram_hashes, span_hashes, text_blocks, words_of
from barhouse.session import materialize

_ANCHOR_WORDS = 8
_POSITION = np.uint64(0xFFFFFFFF)


def _least_over(values: np.ndarray, width: int) -> np.ndarray:
    """Minimum of each run of ``width`` consecutive values."""
    have, out = 1, values
    while have < width:
        step = min(have, width - have)
        out, have = np.minimum(out[:-step], out[step:]), have + step
    return out


def _picked_anchors(hashes: np.ndarray, first: np.ndarray, window: int, anchor: int) -> tuple[np.ndarray, ...]:
    """Window starts that stay inside one text, the anchor position each picks, and the anchors' hashes."""
    if len(hashes) < window:
        return np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    grams = ngram_hashes(hashes, anchor)
    ranked = (grams & ~_POSITION) | np.arange(len(grams), dtype=np.uint64)
    picked = (_least_over(ranked, window - anchor + 1) & _POSITION).astype(np.int64)
    ends = np.repeat(first[1:], np.diff(first))[: len(picked)]
    starts = np.flatnonzero(np.arange(len(picked)) + window <= ends)
    return starts, picked[starts], grams


def _seeds(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        docs = batch.column(0).to_numpy(zero_copy_only=False)
        for row, data, offsets in text_blocks(batch.column(1)):
            hashes, first = words_of(data, offsets)
            _, picked, grams = _picked_anchors(hashes, first, window, anchor)
            at = picked[np.concatenate(([True], picked[1:] != picked[:-1]))] if len(picked) else picked
            text = np.searchsorted(first, at, "right") - 1
            low = np.maximum(first[text], at - (window - anchor))
            high = np.minimum(first[text + 1], at + window)
            context = span_hashes(hashes, low, high) ^ (at - low).astype(np.uint64)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs[row + text]),
                    pa.array((at - first[text]).astype(np.int32)),
                    pa.array(grams[at].view(np.int64) if len(at) else at),
                    pa.array(context.view(np.int64)),
                ],
                ["doc", "at", "anchor", "context"],
            )


def _windows(batches: Iterator[pa.RecordBatch], window: int, anchor: int) -> Iterator[pa.RecordBatch]:
    """The single windows that picked one of the listed anchors."""
    for batch in batches:
        docs, probes = batch.column(0).to_numpy(zero_copy_only=False), batch.column(2)
        for row, data, offsets in text_blocks(batch.column(1)):
            hashes, first = words_of(data, offsets)
            starts, picked, _ = _picked_anchors(hashes, first, window, anchor)
            wanted = np.zeros(len(hashes) + 1, bool)
            for i in range(len(first) - 1):
                wanted[first[i] + np.asarray(probes[row + i].values.to_numpy())] = True
            starts = starts[wanted[picked]]
            text = np.searchsorted(first, starts, "right") - 1
            yield pa.RecordBatch.from_arrays(
                [
                    pa.array(docs[row + text]),
                    pa.array((starts - first[text]).astype(np.int32)),
                    pa.array(span_hashes(hashes, starts, starts + window).view(np.int64)),
                ],
                ["doc", "start", "words"],
            )


def repeated_spans(docs: DataFrame, window: int = 35) -> DataFrame:
    """Repeated passages of ``docs`` (doc long, text string) as one row (doc, spans) per document that has any.

    ``spans`` lists word ranges <low, high>, unsorted and overlapping; their
    union is exactly the words covered by a window of ``window`` words that
    stands at two or more places of the corpus.  A range may reach past the
    document's ends.  Rows with the same ``doc`` must have the same text.
    """
    anchor = min(_ANCHOR_WORDS, window)
    seeds = materialize(
        docs.select("doc", "text").mapInArrow(
            lambda rows: _seeds(rows, window, anchor), "doc long, at int, anchor long, context long"
        ),
        "seeds",
    )
    # Counts are written before they are joined: only then can Spark split a frequent key over several tasks.
    shared = materialize(
        seeds.groupBy("anchor")
        .agg(F.count(F.lit(1)).alias("n"), (F.min("context") != F.max("context")).alias("varies"))
        .where("n > 1")
        .drop("n"),
        "shared-anchors",
    )
    hits = materialize(seeds.join(shared, "anchor"), "shared-seeds")
    contexts = materialize(
        hits.groupBy("anchor", "context").agg(
            F.count(F.lit(1)).alias("n"), F.min(F.struct("doc", "at")).alias("speaker")
        ),
        "contexts",
    )
    marks = materialize(
        hits.join(contexts, ["anchor", "context"])
        .select(
            "doc",
            "at",
            (F.col("n") > 1).alias("whole"),
            (F.col("varies") & (F.col("speaker") == F.struct("doc", "at"))).alias("probe"),
        )
        .where("whole or probe"),
        "marks",
    )
    probes = marks.where("probe").groupBy("doc").agg(F.collect_set("at").alias("probes"))
    windows = materialize(
        docs.select("doc", "text")
        .join(probes, "doc")
        .select("doc", "text", "probes")
        .mapInArrow(lambda rows: _windows(rows, window, anchor), "doc long, start int, words long"),
        "windows",
    )
    recurring = materialize(
        windows.groupBy("words").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("words"), "recurring"
    )
    single = windows.join(recurring, "words").select(
        "doc", F.col("start").alias("low"), (F.col("start") + window).alias("high")
    )
    whole = marks.where("whole").select(
        "doc", (F.col("at") - (window - anchor)).alias("low"), (F.col("at") + window).alias("high")
    )
    return single.union(whole).groupBy("doc").agg(F.collect_set(F.struct("low", "high")).alias("spans"))


def _cut(batches: Iterator[pa.RecordBatch], keep_text: bool) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        total, removed, digests, kept_texts = [], [], [], []
        for text, spans in zip(batch.column("text"), batch.column("spans")):
            words = (text.as_py() or "").encode().split()
            kept, n = words, len(words)
            if spans.is_valid:
                low, high = (np.clip(spans.values.field(i).to_numpy(), 0, n) for i in (0, 1))
                depth = np.bincount(low, minlength=n + 1) - np.bincount(high, minlength=n + 1)
                kept = [words[i] for i in np.flatnonzero(np.cumsum(depth)[:n] == 0).tolist()]
            joined = b" ".join(kept)
            total.append(n)
            removed.append(n - len(kept))
            digests.append(hashlib.sha256(joined).hexdigest())
            kept_texts.append(joined.decode() if keep_text else None)
        columns = {"n_words": pa.array(total, pa.int64()), "n_removed": pa.array(removed, pa.int64())}
        columns |= {"kept_sha256": pa.array(digests, pa.string()), "kept_text": pa.array(kept_texts, pa.string())}
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], ["id", *columns])


def remove_repeats(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = 35, keep_text: bool = True
) -> DataFrame:
    """Cut every repeated passage of at least ``window`` words out of all documents that hold it.

    Words are runs of characters other than space and the control characters 9
    to 13.  A word goes when it lies in a window whose word sequence starts at
    another place too, in the same document or another; windows are judged on
    the input.  Returns one row per input row: the id column, ``n_words``,
    ``n_removed``, ``kept_sha256`` of the kept words joined by one space, and
    ``kept_text`` (null unless ``keep_text``).  A null or empty text has no
    words; ids may be null or repeated; an exact copy of a row counts as
    another place; other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("id", "text"))
    kind = rows.schema["id"].dataType.simpleString()
    return (
        rows.join(repeated_spans(rows, window), "doc", "left")
        .select("id", "text", "spans")
        .mapInArrow(
            lambda batches: _cut(batches, keep_text),
            f"id {kind}, n_words long, n_removed long, kept_sha256 string, kept_text string",
        )
        .withColumnRenamed("id", id_col)
    )
