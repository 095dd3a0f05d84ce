"""Exact self-join of documents on the Jaccard similarity of their word shingles.

All sets list their shingles in one common order.  Two sets that are as similar
as asked then share a shingle among the first few of each, so those few are the
keys of a set.  Any common order finds every pair; taking shingles from the
rarest to the most frequent leaves out those that a large part of the corpus
shares, such as licences and repeated lines, so that keys bring together little
but near copies.  Frequencies are counted in a table of fixed size, in which
shingles share counters.  Every pair found this way is verified on the full sets.

Equal sets are one node from the start.  Within a key, members are first
compared with one centre; only pairs that are still in different components
afterwards are compared directly, so a group of thousands of near copies does
not become all its pairs.  Sketches of a fixed size stand for the sets, and a
full set is only made for pairs whose sketches allow the similarity.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barhouse.llm.components import components
from barhouse.llm.hashing import mix, shingle_sets
from barhouse.llm.memory import small_batches
from barhouse.session import materialize, temporary_tables

_COUNTER_BITS = 21
_COUNTER_PARTS = 256
_SKETCH_BITS = 2048
_BRIEF_BITS = 512
_BROADCAST_ROWS = 1_000_000


def _counter(tokens: np.ndarray) -> np.ndarray:
    """The counter of each shingle in the frequency table."""
    return (tokens >> np.uint64(64 - _COUNTER_BITS)).astype(np.int64)


def _keys(tokens: np.ndarray, percent: int, levels: np.ndarray) -> np.ndarray:
    """The rarest shingles of one sorted set, as many as a similar set cannot lack altogether."""
    rarest_first = np.argsort(levels[_counter(tokens)], kind="stable")
    common = -(-len(tokens) * percent // 100)
    return tokens[rarest_first[: len(tokens) - common + 1]]


def _node(tokens: np.ndarray) -> int | None:
    """Name of a set: equal for equal sets, None for the empty one."""
    name = mix(mix(tokens.copy()).sum(dtype=np.uint64, keepdims=True) + np.uint64(len(tokens)))
    return int(name.view(np.int64)[0]) if len(tokens) else None


def _profiles(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        rows = [(len(tokens), _node(tokens)) for tokens in shingle_sets(batch.column(1), words)]
        sizes, nodes = (pa.array([row[i] for row in rows], pa.int64()) for i in (0, 1))
        yield pa.RecordBatch.from_arrays([batch.column(0), sizes, nodes], ["doc", "n_shingles", "node"])


def _counted(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """How many sets hold the shingles of each counter, as parts of one table (up to 65,535 from one task)."""
    counts = np.zeros(1 << _COUNTER_BITS, np.int64)
    for batch in small_batches(batches):
        for tokens in shingle_sets(batch.column(0), words):
            np.add.at(counts, _counter(tokens), 1)
    parts = np.minimum(counts, 65535).astype(np.uint16).reshape(_COUNTER_PARTS, -1)
    yield pa.RecordBatch.from_arrays(
        [pa.array(range(_COUNTER_PARTS), pa.int64()), pa.array([x.tobytes() for x in parts], pa.binary())], ["part", "counts"]
    )


def _levels_of(parts: pa.Table) -> pa.Table:
    """Add up one part of the table over all tasks and keep the logarithms, a byte each."""
    total = sum(np.frombuffer(x.as_buffer(), np.uint16).astype(np.int64) for x in parts.column("counts"))
    levels = np.minimum(8 * np.log2(total + 1), 255).astype(np.uint8)
    return pa.table({"part": parts.column("part")[:1], "levels": pa.array([levels.tobytes()], pa.binary())})


def _frequency_levels(texts: DataFrame, words: int) -> np.ndarray:
    """Table of how frequent shingles are, two million bytes whatever the size of the corpus."""
    counted = texts.mapInArrow(lambda rows: _counted(rows, words), "part long, counts binary")
    levels = counted.groupBy("part").applyInArrow(_levels_of, "part long, levels binary").collect()
    empty = bytes((1 << _COUNTER_BITS) // _COUNTER_PARTS)
    found = {row.part: bytes(row.levels) for row in levels}
    return np.frombuffer(b"".join(found.get(part, empty) for part in range(_COUNTER_PARTS)), np.uint8)


def _indexed(batches: Iterator[pa.RecordBatch], words: int, percent: int, levels: Broadcast) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        nodes, keys = [], []
        for tokens in shingle_sets(batch.column(0), words):
            if len(tokens):
                nodes.append(_node(tokens))
                keys.append(_keys(tokens, percent, levels.value).view(np.int64))
        if nodes:
            repeated = np.repeat(np.array(nodes), [len(k) for k in keys])
            yield pa.RecordBatch.from_arrays([pa.array(repeated), pa.array(np.concatenate(keys))], ["node", "key"])


def _parity(tokens: np.ndarray) -> np.ndarray:
    """Whether each hash bin holds an odd number of the shingles, a bit per bin."""
    held = np.bincount((tokens % np.uint64(_SKETCH_BITS)).astype(np.int64), minlength=_SKETCH_BITS)
    return np.packbits((held & 1).astype(bool)).view(np.int64)


def _sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    """The size of each document's set, and the parity of its shingles in many and in few hash bins."""
    for batch in small_batches(batches):
        tokens = list(shingle_sets(batch.column(1), words))
        parity = [_parity(t) for t in tokens]
        brief = [np.bitwise_xor.reduce(p.reshape(-1, _BRIEF_BITS // 64), axis=0) for p in parity]
        yield pa.RecordBatch.from_arrays(
            [
                batch.column(0),
                pa.array([len(t) for t in tokens], pa.int64()),
                pa.array(brief, pa.list_(pa.int64())),
                pa.array(parity, pa.list_(pa.int64())),
            ],
            ["node", "size", "brief", "parity"],
        )


def _full_sets(batches: Iterator[pa.RecordBatch], words: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        tokens = pa.array([t.tobytes() for t in shingle_sets(batch.column(1), words)], pa.binary())
        yield pa.RecordBatch.from_arrays([batch.column(0), tokens], ["node", "tokens"])


def _verified(batches: Iterator[pa.RecordBatch], percent: int) -> Iterator[pa.RecordBatch]:
    for batch in small_batches(batches):
        linked = []
        for a, b in zip(batch.column("tokens_a"), batch.column("tokens_b")):
            a, b = (np.frombuffer(x.as_buffer(), np.uint64) for x in (a, b))
            both = np.sort(np.concatenate((a, b)))
            common = int((both[1:] == both[:-1]).sum())
            linked.append(100 * common >= percent * (len(a) + len(b) - common))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(linked, pa.bool_())], ["a", "b", "linked"])


def _may_link(percent: int) -> Column:
    """Sizes and parities of a and b allow the similarity: differing parities each need a differing shingle."""
    total = F.col("size_a") + F.col("size_b")
    differ = F.zip_with("bits_a", "bits_b", lambda x, y: F.bit_count(x.bitwiseXOR(y)))
    apart = F.aggregate(differ, F.lit(0), lambda all_bits, bits: all_bits + bits)
    close = 100 * F.least("size_a", "size_b") >= percent * F.greatest("size_a", "size_b")
    return close & (apart * (100 + percent) <= total * (100 - percent))


def _sketch(sets: DataFrame, bits: str, side: str) -> DataFrame:
    """Size and parities of every set, named for one side of a pair."""
    return sets.select(F.col("node").alias(side), F.col("size").alias(f"size_{side}"), F.col(bits).alias(f"bits_{side}"))


def _links(
    pairs: DataFrame, sketches: DataFrame, full_sets: Callable[[DataFrame], DataFrame], percent: int,
    save: Callable[[DataFrame, str], DataFrame], tests: tuple[str, ...] = ("brief", "parity"),
) -> DataFrame:
    """The pairs (a, b) of nodes whose full sets are similar enough.

    Short parities thin out the pairs before long ones are moved, and full sets
    are made only for the pairs that both let pass.
    """
    for bits in tests:
        pairs = pairs.join(_sketch(sketches, bits, "a"), "a").join(_sketch(sketches, bits, "b"), "b")
        pairs = save(pairs.where(_may_link(percent)).select("a", "b"), "candidates")
    full = pairs
    for side in ("a", "b"):
        tokens = full_sets(pairs.select(F.col(side).alias("node")).distinct())
        full = full.join(tokens.select(F.col("node").alias(side), F.col("tokens").alias(f"tokens_{side}")), side)
    full = full.select("a", "b", "tokens_a", "tokens_b")
    checked = full.mapInArrow(lambda rows: _verified(rows, percent), "a long, b long, linked boolean")
    return save(checked.where("linked").select("a", "b"), "links")


def _light(rows: DataFrame) -> DataFrame:
    """Mark a written table of a few numbers per row for broadcast while it has at most a million rows."""
    return F.broadcast(rows) if rows.count() <= _BROADCAST_ROWS else rows


def _node_links(docs: DataFrame, profiles: DataFrame, words: int, percent: int) -> DataFrame:
    """Verified links between different sets, enough of them to connect every pair of similar sets."""
    with temporary_tables(docs.sparkSession) as save:
        named = profiles.where("node is not null").groupBy("node").agg(F.min("doc").alias("doc"))
        named = save(named, "named")
        copies = save(profiles.join(named.select("doc"), "doc", "left_anti").select("doc").distinct(), "copies")
        single = docs.select("doc", "text").join(_light(copies), "doc", "left_anti").select("text")
        levels = docs.sparkSession.sparkContext.broadcast(_frequency_levels(single, words))
        keys = save(single.mapInArrow(lambda rows: _indexed(rows, words, percent, levels), "node long, key long"), "keys")
        levels.unpersist()
        # Written before it is joined: only then can Spark split a frequent key over several tasks.
        shared = keys.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key")
        members = save(keys.join(save(shared, "shared-keys"), "key").distinct(), "key-members")
        centres = members.groupBy("key").agg(F.min("node").alias("centre"), F.max("node").alias("other"))
        centres = save(centres.where("centre < other").drop("other"), "centres")
        members = save(members.join(centres, "key"), "groups")
        speakers = named.join(members.select("node").distinct(), "node")
        speakers = save(speakers, "speakers")
        texts = docs.select("doc", "text").join(_light(speakers), "doc").select("node", "text")
        schema = "node long, size long, brief array<long>, parity array<long>"
        sketches = save(texts.mapInArrow(lambda rows: _sets(rows, words), schema).dropDuplicates(["node"]), "sketches")

        def full_sets(nodes: DataFrame) -> DataFrame:
            wanted = _light(save(speakers.join(nodes, "node"), "wanted"))
            texts = docs.select("doc", "text").join(wanted, "doc").select("node", "text")
            return texts.mapInArrow(lambda rows: _full_sets(rows, words), "node long, tokens binary").dropDuplicates(["node"])

        # First one partner for each set, the centre it shares most keys with; then centres it isn't connected to yet.
        stars = members.where("node != centre").groupBy("centre", "node").agg(F.count(F.lit(1)).alias("n"))
        stars = save(stars, "stars")
        nearest = stars.groupBy(F.col("node").alias("b")).agg(F.max_by("centre", F.struct("n", "centre")).alias("a"))
        links = _links(nearest.select("a", "b"), sketches, full_sets, percent, save)
        roots = components(links, "a", "b")
        ends = [roots.select(F.col("node").alias(x), F.col("root").alias(f"root_{x}")) for x in ("a", "b")]
        rest = stars.select(F.col("centre").alias("a"), F.col("node").alias("b"))
        rest = rest.join(ends[0], "a", "left").join(ends[1], "b", "left")
        rest = rest.where(F.coalesce("root_a", "a") != F.coalesce("root_b", "b")).select("a", "b")
        links = links.union(_links(rest, sketches, full_sets, percent, save))

        roots = components(links, "a", "b")
        placed = members.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        # Near copies share many keys; of those with the same members one is enough.
        held = [F.min("node").alias("least"), F.count("*").alias("n"), F.bit_xor(F.xxhash64("node")).alias("all")]
        split = placed.groupBy("key").agg((F.min("root") != F.max("root")).alias("split"), *held).where("split")
        split = split.groupBy("least", "n", "all").agg(F.min("key").alias("key")).select("key")
        placed = save(placed.join(split, "key"), "unsettled")
        # Two sets can share many keys, and meet only in the least of them.
        held = save(placed.groupBy("node").agg(F.collect_list("key").alias("keys")), "keys-held")
        ends = [
            placed.join(_sketch(sketches, "brief", x).withColumnRenamed(x, "node"), "node").join(held, "node").select(
                "key", F.col("node").alias(x), F.col("root").alias(f"root_{x}"), "centre", f"size_{x}", f"bits_{x}", F.col("keys").alias(f"keys_{x}")
            )
            for x in ("a", "b")
        ]
        met = F.array_min(F.array_intersect("keys_a", "keys_b")) == F.col("key")
        pairs = ends[0].join(ends[1].drop("centre"), "key").where("a < b and root_a != root_b and a != centre")
        pairs = save(pairs.where(_may_link(percent) & met).select("a", "b"), "pairs")
        return materialize(links.union(_links(pairs, sketches, full_sets, percent, save, ("parity",))), "links")


def _grouped(docs: DataFrame, words: int, percent: int) -> DataFrame:
    """Group the rows (doc, id, text): (doc, id, n_shingles, group), without a group for empty sets."""
    profiles = materialize(
        docs.select("doc", "text").mapInArrow(
            lambda rows: _profiles(rows, words), "doc long, n_shingles long, node long"
        ),
        "profiles",
    )
    roots = components(_node_links(docs, profiles, words, percent), "a", "b")
    return (
        docs.select("id", "doc")
        .join(profiles.select("doc", "n_shingles", "node").distinct(), "doc")
        .join(roots, "node", "left")
        .select("doc", "id", "n_shingles", F.coalesce("root", "node").alias("group"))
    )


def similar_groups(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Group documents connected by links of Jaccard similarity ``percent`` / 100 or more.

    A document's set is its distinct ``words``-word shingles after folding A-Z;
    a text with fewer words is one shingle, and one without words (or null) has
    an empty set and no links.  Returns one row per input row: the id column,
    ``n_shingles``, ``group`` (equal for the members of a group, null for empty
    sets) and ``component_id``, the least id in the group, or the row's own id
    without links.  Repeated rows and equal texts share a group; null ids take
    part and never count as least; other columns are ignored.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    placed = _grouped(docs.withColumn("doc", F.xxhash64("id", "text")), words, percent).drop("doc")
    placed = materialize(placed, "grouped")
    least = placed.where("group is not null").groupBy("group").agg(F.min("id").alias("component_id"), F.count("*").alias("n"))
    least = materialize(least.where("n > 1").drop("n"), "least-ids")
    return placed.join(least, "group", "left").select(
        F.col("id").alias(id_col), "n_shingles", "group", F.coalesce("component_id", "id").alias("component_id")
    )


def one_of_each_group(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", words: int = 5, percent: int = 80
) -> DataFrame:
    """Keep the document with the least id of every group of similar documents, with all its columns.

    Groups are those of ``similar_groups``.  Documents without words are kept,
    null ids come last, and rows that repeat an id and text count once.
    """
    rows = documents.select(F.struct("*").alias("row"), F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    rows = rows.withColumn("doc", F.xxhash64("id", "text"))
    placed = materialize(_grouped(rows.select("doc", "id", "text"), words, percent), "grouped")
    first = F.min(F.struct(F.col("id").isNull(), "id", "doc"))["doc"]
    kept = placed.groupBy(F.coalesce("group", "doc").alias("group")).agg(first.alias("doc")).select("doc")
    apart = placed.groupBy("doc").agg(F.count(F.lit(1)).alias("n")).join(kept.withColumn("kept", F.lit(True)), "doc", "left")
    apart = materialize(apart.where("kept is null or n > 1").select("doc", F.col("kept").isNotNull().alias("kept")), "apart")
    single = rows.select("doc", "row").join(_light(apart.select("doc")), "doc", "left_anti")
    repeated = apart.where("kept").select("doc")
    if not repeated.isEmpty():
        again = rows.select("doc", "row").join(_light(repeated), "doc", "left_semi").dropDuplicates(["doc"])
        single = single.union(again)
    return single.select("row.*")
