"""Mix sources to target weights with a low-discrepancy schedule.

The mix is a sequence of slots of equal word counts.  Slot ``i`` stands at the
fractional part of ``(i + 1/2) / golden ratio``; the source whose stretch of the
cumulated target weights holds that point fills the slot, so every stretch of
the mix has the target proportions.  A source's slots are ranked and joined with
its blocks: its documents in shuffled order, cut every ``block_words`` words and
read again from the start once used up.  The last block of a source is cut to
meet its target exactly.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barhouse.operators.ranking import global_rank
from barhouse.session import materialize

WEIGHTS = (5.0, 2.0, 1.0)
_GOLDEN = (math.sqrt(5) - 1) / 2
_WORD = r"[^\x20\x09-\x0D]+"
_SHUFFLE_BINS = 4096
_CHUNK = 1 << 16


def target_words(
    sizes: DataFrame, weights: tuple[float, ...], budget: float, most_passes: int, least_passes: int = 0
) -> DataFrame:
    """Words each source gives: (source, source_size, target).

    Sources by code point, null last, weigh ``weights`` in turn and share
    ``budget`` times the size of everything.  No target passes ``most_passes``
    times its source's size; the excess is shared again by weight.  With
    ``least_passes`` every source first gives that many times its size, and the
    rest of the budget is shared.
    """
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = global_rank(totals, [F.col("source").asc_nulls_last()], "place")
    turns = F.array(*map(F.lit, weights))
    ranked = materialize(
        ranked.withColumn("weight", F.element_at(turns, ((F.col("place") - 1) % len(weights) + 1).cast("int"))),
        "sources",
    )
    size = F.col("source_size").cast("double")
    most = most_passes - least_passes
    whole = (ranked.agg(F.sum(size)).first()[0] or 0.0) * min(budget - least_passes, most)
    level, full = 0.0, F.lit(False)
    while True:
        open_weight, taken = ranked.agg(
            F.sum(F.when(~full, F.col("weight"))), F.coalesce(F.sum(F.when(full, size * most)), F.lit(0.0))
        ).first()
        after = (whole - taken) / open_weight if open_weight else level
        if after <= level:
            break
        level = after
        full = size * most <= F.col("weight") * level
    target = size * least_passes + F.least(size * most, F.col("weight") * level)
    return ranked.select("source", "source_size", target.alias("target"), "place")


def _running_total(rows: DataFrame, key: str, value: str, order: list[str], part: str) -> DataFrame:
    """Add ``before``: the sum of ``value`` over earlier rows of the key, by ``part`` first, then ``order``.

    Totals per part are added up first, so the rows of a large key spread over
    many tasks.
    """
    parts = rows.groupBy(key, part).agg(F.sum(value).alias("part_total"))
    earlier = Window.partitionBy(key).orderBy(part).rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.select(key, part, F.coalesce(F.sum("part_total").over(earlier), F.lit(0)).alias("part_before"))
    inside = Window.partitionBy(key, part).orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    rows = rows.withColumn("inside", F.coalesce(F.sum(value).over(inside), F.lit(0)))
    return rows.join(parts, [key, part]).withColumn("before", F.col("part_before") + F.col("inside")).drop(
        "part_before", "inside"
    )


def slot_schedule(targets: DataFrame, block_words: int) -> DataFrame:
    """The slots of the mix: (place, slot, turn), ``turn`` counting a source's slots from 0.

    The sequence is as long as the sum of targets asks.  A source that the
    points give fewer slots than its target needs gets the missing ones after
    the end; slots beyond its need fall away.
    """
    spark = targets.sparkSession
    whole, cells = targets.agg(F.sum("target"), F.count(F.lit(1))).first()
    slots = math.ceil((whole or 0.0) / block_words)
    cells = max(1024, cells)
    offsets = _running_total(
        targets.select("place", "target", F.lit(0).alias("all"), F.floor(F.col("place") / _CHUNK).alias("part")),
        "all",
        "target",
        ["place"],
        "part",
    )
    low, high = F.col("before") / (whole or 1.0), (F.col("before") + F.col("target")) / (whole or 1.0)
    stretches = offsets.select("place", low.alias("low"), high.alias("high")).where("high > low")
    stretches = stretches.withColumn(
        "cell", F.explode(F.sequence(F.floor(F.col("low") * cells), F.floor(F.col("high") * cells)))
    )
    point = (F.col("id") + 0.5) * F.lit(_GOLDEN)
    points = spark.range(slots).select(F.col("id").alias("slot"), (point - F.floor(point)).alias("x"))
    points = points.withColumn("cell", F.floor(F.col("x") * cells))
    dealt = points.join(stretches, "cell").where("low <= x and x < high").select("place", "slot", F.lit(1).alias("one"))
    dealt = dealt.withColumn("part", F.floor(F.col("slot") / _CHUNK))
    ranked = _running_total(dealt, "place", "one", ["slot"], "part").select("place", "slot", F.col("before").alias("turn"))
    need = targets.select("place", F.ceil(F.col("target") / block_words).alias("need"))
    ranked = materialize(ranked.join(need, "place").where("turn < need").select("place", "slot", "turn"), "slots")
    have = ranked.groupBy("place").agg(F.count(F.lit(1)).alias("have"))
    missing = (
        need.join(have, "place", "left")
        .withColumn("have", F.coalesce("have", F.lit(0)))
        .where("have < need")
        .select("place", F.explode(F.expr("sequence(have, need - 1)")).alias("turn"))
    )
    return ranked.union(missing.select("place", (F.col("turn") + slots).alias("slot"), "turn"))


def mix_sources(
    documents: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
    budget: float = 1.5,
    most_passes: int = 2,
    least_passes: int = 0,
    block_words: int = 1024,
) -> DataFrame:
    """How many words the mix takes from every document.

    Returns one row per input row: the id column, ``size`` (words in the text),
    ``source_size``, ``target`` (words its source gives), ``taken`` (words the
    mix takes from it, repeats counted; at most ``most_passes`` times its size),
    ``copies`` (for each pass over the source, the first slot that reads it and
    the words read; null if never) and ``row_hash`` of its id and text.  The taken
    words of a source add up to its target, rounded down.  Null and empty texts
    have size 0 and are never taken; a null source is a source of its own; rows
    may repeat, and equal rows share evenly; other columns are ignored.  Reruns
    agree, whatever the partitioning.
    """
    sizes = documents.select(
        F.col(id_col).alias("id"),
        F.col(source_col).alias("source"),
        F.coalesce(F.regexp_count(text_col, F.lit(_WORD)), F.lit(0)).cast("long").alias("size"),
        F.xxhash64(id_col, text_col).alias("order"),
    )
    sizes = materialize(sizes, "sizes")
    targets = target_words(sizes, weights, budget, most_passes, least_passes)
    rows = sizes.join(targets.withColumnRenamed("source", "name"), F.col("source").eqNullSafe(F.col("name")))
    rows = rows.withColumn("part", F.pmod("order", F.lit(_SHUFFLE_BINS)))
    rows = materialize(_running_total(rows, "place", "size", ["order"], "part").drop("part", "source", "name"), "shuffled")

    end = F.least(F.col("begin") + F.col("size"), F.floor("target"))
    reads = (
        rows.where("size > 0")
        .withColumn("pass", F.explode(F.sequence(F.lit(0), F.lit(most_passes - 1))))
        .withColumn("begin", F.col("before") + F.col("pass") * F.col("source_size"))
        .withColumn("end", end)
        .where("begin < end")
        .withColumn(
            "turn", F.explode(F.sequence(F.floor(F.col("begin") / block_words), F.floor((F.col("end") - 1) / block_words)))
        )
        .select("place", "before", "pass", "begin", "end", "turn")
    )
    used = F.least("end", (F.col("turn") + 1) * block_words) - F.greatest("begin", F.col("turn") * block_words)
    taken = (
        reads.join(slot_schedule(targets, block_words), ["place", "turn"])
        .groupBy("place", "before", "pass")
        .agg(F.sum(used).alias("words"), F.min("slot").alias("slot"))
        .groupBy("place", "before")
        .agg(F.sum("words").alias("taken"), F.array_sort(F.collect_list(F.struct("slot", "words"))).alias("copies"))
        .withColumn("filled", F.lit(True))
    )
    return (
        rows.withColumn("filled", F.col("size") > 0)
        .join(taken, ["place", "before", "filled"], "left")
        .select(
            F.col("id").alias(id_col),
            "size",
            "source_size",
            "target",
            F.coalesce("taken", F.lit(0)).cast("long").alias("taken"),
            "copies",
            F.col("order").alias("row_hash"),
        )
    )


def mixed_documents(
    documents: DataFrame,
    extra: float = 0.5,
    id_col: str = "doc_id",
    text_col: str = "text",
    source_col: str = "source",
    weights: tuple[float, ...] = WEIGHTS,
) -> DataFrame:
    """Every document once, and more copies by source weight, sorted by their slots in the mix.

    ``extra`` is the size of the repeats against the size of the corpus; a
    document repeats when at least half of its words are taken again.  All
    columns are kept.  Texts without words come once, at the start.
    """
    mix = mix_sources(documents, id_col, text_col, source_col, weights, 1 + extra, most_passes=2, least_passes=1)
    copies = F.filter("copies", lambda c: 2 * c["words"] >= F.col("size"))
    mix = mix.select("row_hash", copies.alias("copies")).dropDuplicates(["row_hash"])
    rows = documents.select(F.struct("*").alias("row"), F.xxhash64(id_col, text_col).alias("row_hash"))
    dealt = rows.join(mix, "row_hash").select("row", "row_hash", F.explode_outer("copies").alias("copy"))
    return dealt.orderBy("copy.slot", "row_hash").select("row.*")
