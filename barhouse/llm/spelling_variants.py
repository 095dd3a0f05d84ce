"""Spelling variants: words of the whole corpus that differ by one edit from a much more frequent word.

Two words one edit apart agree in at least half of their letters from the start
or from the end.  The vocabulary is therefore sorted twice, by letters and by
reversed letters, and dealt by the half that words share; each group is a
stretch of the sorted list.  Within it all words are compared with the list at
once: the banded edit-matrix row of a shared beginning is computed once for all
list words that have it, and a beginning that is already more than one edit away
drops its whole stretch.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.session import materialize, temporary_tables

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_LIST_ROWS = 200_000
_QUERIES = 10_000


def letter_runs(documents: DataFrame, min_letters: int = 7, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every word of the whole texts with its document: maximal runs of Latin letters, A-Z lower-cased.

    Runs of fewer than ``min_letters`` letters are left out; null texts have none.
    """
    runs = F.regexp_extract_all(F.translate(text_col, _UPPER, _LOWER), F.lit(f"([a-zÀ-ÿ]{{{min_letters},}})"), F.lit(1))
    return documents.select(F.col(id_col).alias(id_col), F.explode(runs).alias("word"))


class SortedWords:
    """A stretch of the sorted word list: groups of words with a common beginning of ``shared`` letters."""

    def __init__(self, words: pa.Array, shared: np.ndarray, first_of_group: np.ndarray) -> None:
        letters = "".join(words.to_pylist()).encode("utf-32-le")
        self.letters = np.append(np.frombuffer(letters, "<u4"), np.uint32(0))
        self.size = pc.utf8_length(words).to_numpy().astype(np.int64)
        self.start = np.cumsum(self.size) - self.size
        self.shared = shared.astype(np.int64)
        self.ends = np.append(np.flatnonzero(first_of_group)[1:], len(words))[np.cumsum(first_of_group) - 1]
        self.prefix = self._common_prefixes(first_of_group)

    def letter(self, word: np.ndarray, at: np.ndarray) -> np.ndarray:
        """Letters of words at places counted from 0; 0 beyond the end."""
        inside = at < self.size[word]
        return np.where(inside, self.letters[np.where(inside, self.start[word] + at, -1)], 0)

    def _common_prefixes(self, first_of_group: np.ndarray) -> np.ndarray:
        """Letters after the shared ones in which each word agrees with the word before it; -1 for a group's first."""
        common = np.where(first_of_group, -1, 0)
        word = np.flatnonzero(~first_of_group)
        while len(word):
            at = self.shared[word] + common[word]
            letter = self.letter(word, at)
            word = word[(letter > 0) & (letter == self.letter(word - 1, at))]
            common[word] += 1
        return common

    def one_edit_apart(self, first: int, last: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs of the words ``first`` to ``last`` with later words of their group that are one edit away.

        All words go down the list together, one letter a step.  A state is a
        word, a stretch of the list with one beginning, and the edits between
        that beginning and the word's first letters: one fewer, as many, one more.
        """
        word = np.arange(first, last)
        low, high = word + 1, self.ends[first:last]
        fewer, same, more = np.ones(len(word), np.int8), np.zeros(len(word), np.int8), np.ones(len(word), np.int8)
        step = 0
        while len(word):
            keep = low < high
            word, low, high, fewer, same, more = (x[keep] for x in (word, low, high, fewer, same, more))
            depth = self.shared[word] + step
            whole = self.size[low] == depth if len(low) else keep[:0]
            longer = self.size[word] - depth
            edits = np.select([longer == -1, longer == 0, longer == 1], [fewer, same, more], 2)
            found = whole & (edits == 1)
            yield word[found], low[found]
            low = low + whole

            turns = np.flatnonzero(self.prefix <= step)
            begin, end = np.searchsorted(turns, low, "right"), np.searchsorted(turns, high, "left")
            count = np.where(low < high, end - begin + 1, 0)
            state = np.repeat(np.arange(len(word)), count)
            nth = np.arange(len(state)) - np.repeat(np.cumsum(count) - count, count)
            turns = np.append(turns, len(self.size))
            begin = begin[state] + nth
            low, high = np.where(nth == 0, low[state], turns[begin - 1]), np.where(nth == count[state] - 1, high[state], turns[begin])
            word, depth = word[state], depth[state]
            letter = self.letter(low, depth)
            fewer = np.minimum(fewer[state] + (self.letter(word, depth - 1) != letter), same[state] + 1)
            old_same, old_more = same[state], more[state]
            same = np.minimum(np.minimum(old_same + (self.letter(word, depth) != letter), old_more + 1), fewer + 1)
            more = np.minimum(old_more + (self.letter(word, depth + 1) != letter), same + 1)
            near = np.minimum(np.minimum(fewer, same), more) <= 1
            word, low, high = word[near], low[near], high[near]
            fewer, same, more = (x[near].astype(np.int8) for x in (fewer, same, more))
            step += 1

    def agree_at_end(self, word: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Whether two words also agree in as many last letters as their group shares first ones."""
        agree = np.ones(len(word), bool)
        for back in range(1, int(self.shared[word].max(initial=0)) + 1):
            same = self.letter(word, self.size[word] - back) == self.letter(other, self.size[other] - back)
            agree &= same | (back > self.shared[word])
        return agree


def _near_pairs(rows: pa.Table) -> Iterator[pa.RecordBatch]:
    """All pairs of whole groups (backward, start, word, n), each pair in both directions."""
    rows = rows.combine_chunks()
    backward, shared = rows["backward"].to_numpy(), pc.utf8_length(rows["start"]).to_numpy()
    first = np.ones(len(rows), bool)
    starts = rows["start"].combine_chunks()
    first[1:] = pc.not_equal(starts[1:], starts[:-1]).to_numpy(zero_copy_only=False) | (backward[1:] != backward[:-1])
    words = SortedWords(rows["word"].combine_chunks(), shared, first)
    for at in range(0, len(rows), _QUERIES):
        pairs = list(words.one_edit_apart(at, min(at + _QUERIES, len(rows))))
        a, b = (np.concatenate(side) for side in zip(*pairs))
        own = np.minimum(words.size[a], words.size[b]) // 2 == shared[a]
        a, b = a[own], b[own]
        again = backward[a]
        again[again] = words.agree_at_end(a[again], b[again])
        a, b = a[~again], b[~again]
        a, b = np.concatenate((a, b)), np.concatenate((b, a))
        yield pa.RecordBatch.from_arrays(
            [pa.array(backward[a]), *(rows[name].take(pa.array(at)).combine_chunks() for at, name in ((a, "word"), (b, "word"), (b, "n")))],
            ["backward", "word", "near", "near_n"],
        )


def _scanned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Collect sorted rows until enough whole groups are there, and search them."""
    waiting: list[pa.RecordBatch] = []
    size = 0
    for batch in batches:
        waiting.append(batch)
        size += len(batch)
        if size >= _LIST_ROWS:
            rows = pa.Table.from_batches(waiting)
            last = rows.slice(len(rows) - 1).select(["backward", "start"]).to_pylist()[0]
            same = pc.and_(pc.equal(rows["start"], last["start"]), pc.equal(rows["backward"], last["backward"]))
            whole = pc.index(same, True).as_py()
            if whole:
                yield from _near_pairs(rows.slice(0, whole))
            waiting = rows.slice(whole).to_batches()
            size = len(rows) - whole
    if size:
        yield from _near_pairs(pa.Table.from_batches(waiting))


def near_words(counts: DataFrame) -> DataFrame:
    """All pairs of distinct words (``word``, ``n``) exactly one inserted, deleted or replaced letter apart, both ways.

    Returns ``word``, ``near`` and ``near_n``.  A group holds distinct words of
    about the same length that share half of their letters, so a word that
    floods the corpus is one row in it.
    """
    readings = {False: F.col("word"), True: F.reverse("word")}
    sides = (F.struct(F.lit(backward).alias("backward"), word.alias("word")) for backward, word in readings.items())
    rows = counts.select(F.explode(F.array(*sides)).alias("side"), "n").select("side.backward", "side.word", "n")
    size = F.length("word")
    halves = F.explode(F.array_distinct(F.array(F.floor(size / 2), F.floor((size - 1) / 2)).cast("array<int>")))
    rows = rows.select("backward", "word", "n", halves.alias("half"))
    rows = rows.select("backward", F.substring("word", F.lit(1), F.col("half")).alias("start"), "word", "n")
    order = ["backward", "start", "word"]
    pairs = rows.repartition("backward", "start").sortWithinPartitions(*order)
    pairs = pairs.mapInArrow(_scanned, "backward boolean, word string, near string, near_n long")
    readable = (F.when(F.col("backward"), F.reverse(name)).otherwise(F.col(name)).alias(name) for name in ("word", "near"))
    return pairs.select(*readable, "near_n")


def _last_forms(links: DataFrame, keep: Callable[[DataFrame, str], DataFrame]) -> DataFrame:
    """Follow links (``word``, ``root``) to their ends; each round doubles the distance covered."""
    further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
    while True:
        stepped = links.join(further, "root", "left").select(
            "word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")
        )
        links = keep(stepped, "roots")
        if links.where("moved").isEmpty():
            return links.drop("moved")
        further = links.select(F.col("word").alias("root"), F.col("root").alias("next"))


def group_spellings(words: DataFrame, min_letters: int = 7, min_count: int = 2, ratio: int = 10) -> DataFrame:
    """Assign rare spellings to the frequent word they are one edit away from.

    ``words`` has one row per occurrence in the column ``word``; other columns
    are ignored.  Words are the distinct ones of ``min_letters`` or more letters
    that occur ``min_count`` times or more.  Returns per word its count ``n``,
    the number ``n_near`` of words one edit away, and as ``form`` the most
    frequent of those (ties: the first by code point) with its count ``form_n``,
    if it occurs ``ratio`` times as often or more, else null.  ``root`` is where
    the forms lead to in the end, or the word itself.  Null words don't count.
    """
    if ratio <= 1 or min_letters < 2:
        raise ValueError("ratio must be above 1 and min_letters at least 2")
    with temporary_tables(words.sparkSession) as keep:
        counts = words.where(F.length("word") >= min_letters).groupBy("word").agg(F.count("*").alias("n"))
        counts = keep(counts.where(F.col("n") >= min_count), "words")
        best = F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best")
        near = near_words(counts).groupBy("word").agg(F.count("*").alias("n_near"), best)
        much_rarer = -F.col("best.less") >= ratio * F.col("n")
        forms = counts.join(near, "word", "left").select(
            "word",
            F.when(much_rarer, F.col("best.near")).alias("form"),
            "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"),
            F.when(much_rarer, -F.col("best.less")).alias("form_n"),
        )
        forms = keep(forms, "forms")
        roots = _last_forms(forms.where("form is not null").select("word", F.col("form").alias("root")), keep)
        grouped = forms.join(roots, "word", "left").withColumn("root", F.coalesce("root", "word"))
        return materialize(grouped.select("word", "form", "root", "n", "n_near", "form_n"), "spellings")
