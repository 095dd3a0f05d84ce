"""Toxicity scores from the nearest labelled examples.

A bounded sample of labelled documents is the index.  Its terms are all words of
the examples, and those word beginnings that stand mostly in toxic ones, so that
inflected and compounded insults count together.  Documents are compared by the
cosine of their TF-IDF vectors over all their words, each term weighted up by how
unevenly toxic and other examples use it.

Terms are 64-bit hashes, counted by Spark; the index is a few arrays.  Examples
that resemble each other stand in blocks.  The largest weights of a block bound
the cosines of all its examples, and only blocks that can hold one of the nearest
are compared in full, so the neighbours are exact.  Their votes, weighted by
nearness and drawn toward the base rate, are turned into a probability that is
fitted on examples scored by the other ones; the neighbours are its evidence.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.hashing import BYTE_VALUES, span_hashes, text_blocks
from barhouse.llm.memory import release_memory
from barhouse.session import temporary_tables

_BEGINNINGS = (4, 5, 8)
_PRIOR_VOTES = 0.25
_COMMON = 0.05
_BLOCK = 64
_TOGETHER = 256
_CALIBRATION = 4_000
_ROWS = 1_000
_BLOCK_BYTES = 1 << 19
_ROUNDING = 1e-5
_LETTER = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])
_LOWER = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)


class ToxicityModel(NamedTuple):
    """Index of labelled examples, and the curve from their votes to a probability.

    ``terms`` are sorted hashes with their ``factors``.  ``columns`` numbers the
    common ones.  Their weights stand block by block, from ``blocks`` on, in
    ``common``, at ``spots`` of a table of columns and examples, and the largest
    ones of each block in ``bounds``.  The other terms have postings from
    ``starts`` on in ``places`` and ``weights``.
    """

    terms: np.ndarray
    factors: np.ndarray
    unseen: float
    columns: np.ndarray
    bounds: np.ndarray
    blocks: np.ndarray
    spots: np.ndarray
    common: np.ndarray
    starts: np.ndarray
    places: np.ndarray
    weights: np.ndarray
    ids: list
    toxic: np.ndarray
    base_rate: float
    neighbours: int
    curve: tuple[float, float]


def _counted(text: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, hash) pairs in order, and how often each occurs."""
    order = np.lexsort((hashes, text))
    text, hashes = text[order], hashes[order]
    first = np.flatnonzero(np.concatenate(([True], (text[1:] != text[:-1]) | (hashes[1:] != hashes[:-1])))[: len(text)])
    return text[first], hashes[first], np.diff(np.append(first, len(text)))


def features(texts: pa.Array) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]]]:
    """For blocks of texts their number, and (text, hash, count) of their words and of the words' beginnings."""
    for _, data, offsets in text_blocks(texts, _BLOCK_BYTES):
        letters = _LOWER[data]
        accented = np.flatnonzero((data[:-1] == 0xC3) & (data[1:] >= 0x80) & (data[1:] <= 0x9E)) + 1
        letters[accented] += 0x20
        solid = np.concatenate(([False], _LETTER[data], [False]))
        edge = np.zeros(len(data) + 1, bool)
        edge[offsets] = True
        starts = np.flatnonzero(solid[1:] & (~solid[:-1] | edge))
        ends = np.flatnonzero(solid[:-1] & (~solid[1:] | edge))
        text = np.searchsorted(offsets, starts, "right") - 1
        values = BYTE_VALUES[letters]
        words = _counted(text, span_hashes(values, starts, ends))
        long = [np.flatnonzero(ends - starts >= size) for size in _BEGINNINGS]
        hashes = [~span_hashes(values, starts[at], starts[at] + size) for at, size in zip(long, _BEGINNINGS)]
        yield len(offsets) - 1, [words, _counted(text[np.concatenate(long)], np.concatenate(hashes))]


def _known(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Places of hashes among the terms, -1 for others."""
    if not len(terms):
        return np.full(len(hashes), -1)
    at = np.minimum(np.searchsorted(terms, hashes), len(terms) - 1)
    return np.where(terms[at] == hashes, at, -1)


def _vectors(
    texts: pa.Array, terms: np.ndarray, factors: np.ndarray, unseen: float
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Known terms of each text and their weights in its unit vector, whose length counts all words."""
    for count, ((text, hashes, n), (begun, beginnings, m)) in features(texts):
        at, more = _known(terms, hashes), _known(terms, beginnings)
        weights = (1 + np.log(n)) * np.where(at >= 0, factors[at] if len(factors) else 0, unseen)
        squares = np.bincount(text, weights * weights, count)
        known, found = at >= 0, more >= 0
        extra = (1 + np.log(m[found])) * (factors[more[found]] if len(factors) else 0)
        squares += np.bincount(begun[found], extra * extra, count)
        owner = np.concatenate((text[known], begun[found]))
        order = np.argsort(owner, kind="stable")
        at, weights = np.concatenate((at[known], more[found]))[order], np.concatenate((weights[known], extra))[order]
        weights /= np.sqrt(np.maximum(squares, 1e-300))[owner[order]]
        bounds = np.searchsorted(owner[order], np.arange(count + 1)).tolist()
        yield from ((at[a:b], weights[a:b].astype(np.float32)) for a, b in zip(bounds[:-1], bounds[1:]))


def _term_table(sample: DataFrame) -> pa.Table:
    """How many examples and toxic examples hold each term: (term, n, n_toxic)."""

    def termed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        for batch in batches:
            toxic, row = batch.column("toxic").to_numpy(), 0
            for count, groups in features(batch.column("text")):
                for beginning, (text, hashes, _) in zip((False, True), groups):
                    terms, which = np.unique(hashes, return_inverse=True)
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(terms.view(np.int64)),
                            pa.array(np.full(len(terms), beginning)),
                            pa.array(np.bincount(which, minlength=len(terms))),
                            pa.array(np.bincount(which, toxic[row + text], len(terms)).astype(np.int64)),
                        ],
                        ["term", "beginning", "n", "n_toxic"],
                    )
                row += count
        release_memory()

    counts = sample.select("text", "toxic").mapInArrow(termed, "term long, beginning boolean, n long, n_toxic long")
    counts = counts.groupBy("term", "beginning").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic"))
    telling = ~F.col("beginning") | ((F.col("n_toxic") >= 3) & (2 * F.col("n_toxic") > F.col("n")))
    return counts.where(telling).select("term", F.col("n").cast("int"), F.col("n_toxic").cast("int")).toArrow()


def fit(
    documents: DataFrame,
    labels: DataFrame,
    may_learn: Column | None = None,
    examples: int = 20_000,
    neighbours: int = 15,
) -> ToxicityModel:
    """Build the index from documents (doc_id, text) and labels (doc_id, toxic 0/1).

    ``may_learn`` is a condition on labels; ``examples`` bounds the sample
    (about; chosen by hash).  Null labels, labels without a document and
    repeated labels are left out.  Without examples every score is 0.
    """
    usable = labels.where("doc_id is not null and toxic is not null")
    usable = usable.where(may_learn) if may_learn is not None else usable
    usable = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = min(1.0, examples / max(1, usable.count()))
    chosen = usable.where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < int(share * (1 << 30)))
    with temporary_tables(documents.sparkSession) as keep:
        sample = keep(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"), "examples")
        table = _term_table(sample)
        counts = sample.agg(F.count("*").alias("n"), F.sum("toxic").alias("toxic")).first()
        release_memory()
        model = _index(sample, table, counts.n, (counts.toxic or 0) / max(1, counts.n), neighbours)
        return model._replace(curve=_calibrate(sample, model))


def _index(sample: DataFrame, table: pa.Table, count: int, base: float, neighbours: int) -> ToxicityModel:
    terms, n, n_toxic = (table.column(name).to_numpy() for name in ("term", "n", "n_toxic"))
    order = np.argsort(terms.view(np.uint64))
    terms, n, n_toxic = terms.view(np.uint64)[order], n[order], n_toxic[order]
    excess = np.abs(n_toxic - n * base) / np.sqrt(np.maximum(n * base * (1 - base), 1e-9))
    factors = ((np.log((1 + count) / (1 + n)) + 1) * (1 + excess)).astype(np.float32)
    unseen = float(np.log(1 + count) + 1)
    columns = np.full(len(terms), -1, np.int32)
    columns[n >= _COMMON * count] = np.arange((n >= _COMMON * count).sum())
    shared = sample.sparkSession.sparkContext.broadcast((terms, factors, unseen))

    def weighted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, len(whole), _ROWS)):
            vectors = list(_vectors(batch.column("text"), *shared.value))
            at = pa.array([v[0].astype(np.int32).tobytes() for v in vectors], pa.binary())
            weights = pa.array([v[1].tobytes() for v in vectors], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), batch.column("toxic"), at, weights], ["doc_id", "toxic", "at", "weights"])

    kinds = {f.name: f.dataType.simpleString() for f in sample.schema}
    schema = f"doc_id {kinds['doc_id']}, toxic {kinds['toxic']}, at binary, weights binary"
    rows = sample.select("doc_id", "toxic", "text").mapInArrow(weighted, schema).orderBy("doc_id", "at", "weights").toArrow()
    shared.destroy()
    places = np.repeat(np.arange(count, dtype=np.int32), pc.binary_length(rows["at"]).to_numpy() // 4)
    at, weights = _values(rows, "at", np.int32), _values(rows, "weights", np.float32)
    rows = rows.select(["doc_id", "toxic"])
    usual = columns[at] >= 0
    column, common, seats = columns[at[usual]], weights[usual], places[usual]
    at, weights, places = at[~usual], weights[~usual], places[~usual]

    wide, blocks = int(columns.max(initial=-1)) + 1, -(-count // _BLOCK)
    order = _alike_together(count, wide, seats, column, common)
    moved = np.argsort(order).astype(np.int32)
    seats, places = moved[seats], moved[places]
    block = seats // _BLOCK
    bounds = np.zeros((wide, blocks), np.float32)
    np.maximum.at(bounds, (column, block), common)
    by_block, by_term = np.argsort(block, kind="stable"), np.argsort(at, kind="stable")

    def from_zero(numbers: np.ndarray, size: int) -> np.ndarray:
        return np.concatenate(([0], np.cumsum(np.bincount(numbers, minlength=size))))

    return ToxicityModel(
        terms=terms,
        factors=factors,
        unseen=unseen,
        columns=columns,
        bounds=bounds,
        blocks=from_zero(block, blocks),
        spots=(column * _BLOCK + seats % _BLOCK)[by_block],
        common=common[by_block],
        starts=from_zero(at, len(terms)),
        places=places.astype(np.min_scalar_type(count))[by_term],
        weights=weights[by_term],
        ids=rows["doc_id"].take(pa.array(order)).to_pylist(),
        toxic=rows["toxic"].to_numpy()[order].astype(float),
        base_rate=base,
        neighbours=neighbours,
        curve=(1.0, 0.0),
    )


def _values(rows: pa.Table, name: str, kind: type) -> np.ndarray:
    """The numbers of all rows of a binary column, one after the other."""
    return np.frombuffer(b"".join(value.as_buffer() for value in rows[name]), kind)


def _alike_together(count: int, wide: int, places: np.ndarray, column: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """An order of examples in which those with similar common terms, such as one language, are neighbours."""
    chosen = np.full(count, -1)
    chosen[:: max(1, count // _BLOCK)] = np.arange(len(chosen[:: max(1, count // _BLOCK)]))
    centre = chosen[places] >= 0
    centres = np.zeros((wide, chosen.max(initial=0) + 1), np.float32)
    centres[column[centre], chosen[places[centre]]] = weights[centre]
    nearest = np.zeros(count, np.int64)
    edges = np.searchsorted(places, range(0, count + 1024, 1024))
    for first, (low, high) in zip(range(0, count, 1024), zip(edges[:-1], edges[1:])):
        part = np.zeros((min(1024, count - first), wide), np.float32)
        part[places[low:high] - first, column[low:high]] = weights[low:high]
        nearest[first : first + 1024] = (part @ centres).argmax(axis=1)
    return np.argsort(nearest, kind="stable")


def nearest_examples(
    model: ToxicityModel, vectors: list[tuple[np.ndarray, np.ndarray]], own: list | None = None
) -> Iterator[list[tuple[float, int]]]:
    """For each vector the nearest examples as (cosine, place), nearest first, ties to the first place.

    ``own`` names for each vector the example that doesn't count, as it is the text itself.
    """
    wide, blocks = model.bounds.shape
    if not blocks:
        yield from ([] for _ in vectors)
        return
    size = blocks * _BLOCK
    dense, rare = np.zeros((len(vectors), wide), np.float32), np.zeros((len(vectors), size), np.float32)
    for row, (at, weights) in enumerate(vectors):
        column = model.columns[at]
        dense[row, column[column >= 0]] = weights[column >= 0]
        at, weights = at[column < 0], weights[column < 0]
        if not len(at):
            continue
        first, last = model.starts[at], model.starts[at + 1]
        posts = [slice(*ends) for ends in zip(first.tolist(), last.tolist())]
        places = np.concatenate([model.places[post] for post in posts])
        products = np.concatenate([model.weights[post] for post in posts])
        products *= np.repeat(weights, last - first)
        rare[row] = np.bincount(places, products, size)
    rare = rare.reshape(len(vectors), blocks, _BLOCK)
    bounds = dense @ model.bounds + rare.max(axis=2) + _ROUNDING
    compared = np.zeros(bounds.shape, bool)
    wanted, least = min(model.neighbours + 1, _BLOCK), np.zeros(len(vectors), np.float32)

    table = np.zeros(wide * _BLOCK, np.float32)

    def compare(rows: np.ndarray, block: int) -> None:
        entries = slice(model.blocks[block], model.blocks[block + 1])
        table[model.spots[entries]] = model.common[entries]
        found = dense[rows] @ table.reshape(wide, _BLOCK) + rare[rows, block]
        table[model.spots[entries]] = 0
        rare[rows, block], compared[rows, block] = found, True
        least[rows] = np.maximum(least[rows], np.partition(found, -wanted, axis=1)[:, -wanted])

    best = bounds.argmax(axis=1)
    for block in np.unique(best).tolist():
        compare(np.flatnonzero(best == block), block)
    for block in np.argsort(-bounds.max(axis=0), kind="stable").tolist():
        rows = np.flatnonzero((bounds[:, block] >= least) & (best != block))
        if len(rows):
            compare(rows, block)
    rare[~compared] = 0
    cosines = rare.reshape(len(vectors), size)
    for row, enough in enumerate(least):
        places = np.flatnonzero((cosines[row] >= enough - _ROUNDING) & (cosines[row] > 0))
        if own is not None:
            places = np.setdiff1d(places, own[row])
        near = np.round(cosines[row, places].astype(float), 6)
        order = np.argsort(-near, kind="stable")[: model.neighbours]
        yield list(zip(near[order].tolist(), places[order].tolist()))


def _vote(model: ToxicityModel, near: list[tuple[float, int]]) -> float:
    """Toxic share of the nearest examples, drawn toward the base rate."""
    votes = np.array([cosine for cosine, _ in near])
    toxic = model.toxic[[place for _, place in near]] if near else votes
    return float((votes @ toxic + _PRIOR_VOTES * model.base_rate) / (votes.sum() + _PRIOR_VOTES))


def _log_odds(share: np.ndarray) -> np.ndarray:
    share = np.clip(share, 1e-4, 1 - 1e-4)
    return np.log(share / (1 - share))


def _calibrate(sample: DataFrame, model: ToxicityModel) -> tuple[float, float]:
    """Slope and shift from the log odds of votes to those of being toxic, fitted on examples scored without themselves."""
    if not 0 < model.base_rate < 1:
        return 1.0, 0.0
    shared = sample.sparkSession.sparkContext.broadcast(model)

    def voted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, places = shared.value, {}
        for place, name in enumerate(model.ids):
            places.setdefault(name, []).append(place)
        for batch in batches:
            own = [places[name] for name in batch.column("doc_id").to_pylist()]
            near = _near_texts(model, batch.column("text"), own)
            yield pa.RecordBatch.from_arrays([pa.array([_vote(model, n) for n in near]), batch.column("toxic").cast(pa.int32())], ["vote", "toxic"])

    share = min(1.0, _CALIBRATION / len(model.ids))
    part = sample.where(F.pmod(F.xxhash64("doc_id", F.lit("calibration")), F.lit(1 << 30)) < int(share * (1 << 30)))
    rows = part.repartition("doc_id").mapInArrow(voted, "vote double, toxic int").toArrow()
    shared.destroy()
    odds, toxic = _log_odds(rows["vote"].to_numpy()), rows["toxic"].to_numpy().astype(float)
    inputs, curve = np.stack((odds, np.ones(len(odds)))), np.array([1.0, 0.0])
    for _ in range(30):  # Newton steps of a logistic regression that holds the curve near the votes themselves
        chance = 1 / (1 + np.exp(-(curve @ inputs)))
        slope = inputs @ (toxic - chance) - (curve - (1.0, 0.0))
        curve = curve + np.linalg.solve((inputs * chance * (1 - chance)) @ inputs.T + np.eye(2), slope)
    return float(max(curve[0], 0.1)), float(curve[1])


def _near_texts(model: ToxicityModel, texts: pa.Array, own: list | None = None) -> Iterator[list[tuple[float, int]]]:
    for start in range(0, len(texts), _TOGETHER):
        vectors = list(_vectors(texts.slice(start, _TOGETHER), model.terms, model.factors, model.unseen))
        yield from nearest_examples(model, vectors, own and own[start : start + _TOGETHER])


def score_documents(documents: DataFrame, model: ToxicityModel, text_col: str = "text") -> DataFrame:
    """Score whole texts: (``row``, ``score``, ``evidence``) per input row.

    ``row`` is the input row with all its columns; ``score`` is 0 to 1;
    ``evidence`` lists the three nearest examples as <id, cosine, toxic>.  Null
    and empty texts and texts that share no word with any example get the score
    that belongs to the toxic share of all examples.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)
    release_memory()

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release_memory()
        model = shared.value
        kind = pa.list_(pa.struct([("id", pa.string()), ("cosine", pa.float64()), ("toxic", pa.int32())]))
        for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, len(whole), _ROWS)):
            votes, evidence = [], []
            for near in _near_texts(model, batch.column("row").field(text_col)):
                votes.append(_vote(model, near))
                evidence.append([{"id": str(model.ids[i]), "cosine": c, "toxic": int(model.toxic[i])} for c, i in near[:3]])
            slope, shift = model.curve
            scores = 1 / (1 + np.exp(-(slope * _log_odds(np.array(votes, float)) + shift)))
            scores = scores if 0 < model.base_rate < 1 else np.full(len(votes), model.base_rate)
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), pa.array(scores, pa.float64()), pa.array(evidence, kind)], ["row", "score", "evidence"]
            )
            release_memory()

    rows = documents.select(F.struct("*").alias("row"))
    kind = rows.schema["row"].dataType.simpleString()
    return rows.mapInArrow(
        scored, f"row {kind}, score double, evidence array<struct<id:string,cosine:double,toxic:int>>"
    )
