"""Token counts of whole texts without producing the tokens.

Most words of a text are single tokens.  Which vocabulary strings encode alone
as one token is proved once, by encoding each of them.  A text is then cut into
words by the tokenizer's split pattern; words proved to be one token are counted
by a lookup, and only the others are merged, once per word and worker.

The split runs on a faster regular expression engine than the tokenizer's own.
Letters and digits that only one of the two knows (younger Unicode characters)
are found by comparing both; texts that hold one are cut by the tokenizer.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterator
from functools import lru_cache

import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import ByteLevel

from barhouse.llm.bpe_codec import SPLIT_PATTERN, safe_parts

_KNOWN_WORDS = 1_000_000
_PART_CHARS = 1_000_000


def _young(split: Callable[[str], list], kind: str, start: str) -> str:
    """Ranges of characters of a Unicode class that ``split`` doesn't join to ``start``, one of that class."""
    characters = "".join(map(chr, (*range(0xD800), *range(0xE000, 0x110000))))
    runs = (run for found in regex.finditer(f"{kind}+", characters) for run in _pieces(split, start, found[0]))
    return "".join(f"{re.escape(run[0])}-{re.escape(run[-1])}" for run in runs if len(split(start + run)) > 1)


def _pieces(split: Callable[[str], list], start: str, text: str) -> list[str]:
    return [text[max(0, a - 1) : b - 1] for _, (a, b) in split(start + text) if b > 1]


def _byte_letters() -> dict[str, int]:
    """The byte that each letter of byte-level BPE stands for: printable ones mean themselves, the others follow in order."""
    alphabet = sorted(ByteLevel.alphabet())
    shown = [ord(letter) for letter in alphabet if ord(letter) < 256]
    return dict(zip(alphabet, [*shown, *sorted(set(range(256)).difference(shown))]))


class TokenCounter(dict):
    """Numbers of tokens by word, and of whole texts, for a byte-level BPE tokenizer file."""

    def __init__(self, tokenizer_file: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        splitter = json.loads(tokenizer.to_str())["pre_tokenizer"]
        if splitter["type"] != "ByteLevel" or splitter["add_prefix_space"] or tokenizer.normalizer:
            raise ValueError("only byte-level tokenizers that leave texts unchanged can be counted")
        added = tokenizer.get_added_tokens_decoder().values()
        if any(token.lstrip or token.rstrip or token.single_word for token in added):
            raise ValueError("added tokens that depend on their surroundings can't be counted")
        self.merge, self.own_split = tokenizer.model.tokenize, tokenizer.pre_tokenizer.pre_tokenize_str
        names = sorted((token.content for token in added), key=len, reverse=True)
        self.special = re.compile("|".join(map(re.escape, names))) if names else None
        self.words = regex.compile(SPLIT_PATTERN).findall
        young = _young(self.own_split, r"\p{L}", "a") + _young(self.own_split, r"\p{N}", "1")
        self.young = re.compile(f"[{young}]") if young else None
        letters = _byte_letters()
        self.letters = {byte: letter for letter, byte in letters.items()}
        self.single = dict.fromkeys(self._single_tokens(tokenizer, letters), 1)
        self.update(self.single)

    def _single_tokens(self, tokenizer: Tokenizer, letters: dict[str, int]) -> Iterator[str]:
        """The vocabulary strings that are whole characters and encode alone as one token."""
        for token in tokenizer.get_vocab(with_added_tokens=False):
            if len(self.merge(token)) == 1:
                try:
                    yield bytes(letters[letter] for letter in token).decode()
                except (KeyError, UnicodeDecodeError):
                    continue

    def __missing__(self, word: str) -> int:
        if len(self) > _KNOWN_WORDS:
            self.clear()
            self.update(self.single)
        count = len(self.merge(word.encode().decode("latin-1").translate(self.letters)))
        self[word] = count
        return count

    def _ordinary(self, text: str) -> int:
        if self.young and not text.isascii() and self.young.search(text):
            return sum(len(self.merge(word)) for word, _ in self.own_split(text))
        parts = (text,) if len(text) <= _PART_CHARS else safe_parts(text, _PART_CHARS)
        return sum(sum(map(self.__getitem__, self.words(part))) for part in parts)

    def count(self, text: str | None) -> int:
        """Tokens of a whole text; added tokens inside it count as one each, none are put around it."""
        if not text:
            return 0
        if self.special is None or not self.special.search(text):
            return self._ordinary(text)
        parts = self.special.split(text)
        return len(parts) - 1 + sum(map(self._ordinary, parts))


@lru_cache(maxsize=2)
def token_counter(tokenizer_file: str) -> TokenCounter:
    """The counter of a tokenizer file, prepared once per worker process."""
    return TokenCounter(tokenizer_file)


def count_tokens(
    documents: DataFrame, tokenizer_file: str, limit: int, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Size of every whole text: the id column, ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    One row per input row, whatever its id.  Null and empty texts have no bytes
    and no tokens; other columns are ignored.  ``tokenizer_file`` is a path on
    every worker.
    """

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = token_counter(tokenizer_file)
        for batch in batches:
            texts = batch.column(1)
            sizes = pc.fill_null(pc.binary_length(texts), 0).cast(pa.int64())
            counts = pa.array([counter.count(text.as_py()) for text in texts], pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column(0), sizes, counts], ["id", "n_bytes", "n_tokens"])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    kind = rows.schema["id"].dataType.simpleString()
    sized = rows.mapInArrow(counted, f"id {kind}, n_bytes long, n_tokens long")
    return sized.withColumn("over_limit", F.col("n_tokens") > limit).withColumnRenamed("id", id_col)
