"""Byte-level BPE encoding and decoding with a local rank file.

Each text is cut at safe boundaries before the library sees it: a single blank
between two other characters always starts a new match of the split pattern, so
the parts of a long text encode to the same ids as the whole, in bounded memory.
Decoding works on raw bytes, since a token may hold part of a character.
"""

from __future__ import annotations

import base64
import hashlib
import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
import tiktoken
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barhouse.llm.memory import release_memory

SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
_PART_CHARS = 50_000
_ROWS = 1000
_LONG_SPACE = regex.compile(r"\s{50000,}")


@lru_cache(maxsize=4)
def load_encoding(rank_file: str, pattern: str = SPLIT_PATTERN) -> tiktoken.Encoding:
    """The tokenizer of a rank file: lines of a base64 token and its id."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    return tiktoken.Encoding(os.path.basename(rank_file), pat_str=pattern, mergeable_ranks=ranks, special_tokens={})


def safe_parts(text: str, size: int = _PART_CHARS) -> Iterator[str]:
    """Cut ``text`` into parts of about ``size`` characters before blanks that stand between two non-space characters.

    A stretch without such a blank stays whole.
    """
    start, at = 0, size
    while (at := text.find(" ", at)) >= 0:
        if at + 1 < len(text) and not text[at - 1].isspace() and not text[at + 1].isspace():
            yield text[start:at]
            start, at = at, at + size
        else:
            at += 1
    yield text[start:]


def encode(encoding: tiktoken.Encoding, text: str | None) -> list[int]:
    """Ids of a whole text without special tokens; lone surrogates cannot occur in Spark strings."""
    if text is None or len(text) <= _PART_CHARS:
        return encoding.encode_ordinary(text or "")
    ids, at = [], 0
    for space in _LONG_SPACE.finditer(text):
        # One match of the split pattern, without the last character if more text follows: that one belongs to the next
        # match.  The library's splitter would run out of stack on it.
        end = space.end() - (space.end() < len(text))
        ids += _ordinary(encoding, text[at : space.start()])
        ids += encoding._encode_single_piece(text[space.start() : end].encode())
        at = end
    return ids + _ordinary(encoding, text[at:])


def _ordinary(encoding: tiktoken.Encoding, text: str) -> list[int]:
    return [i for part in safe_parts(text) for i in encoding.encode_ordinary(part)]


def _rank_file(path: str) -> str:
    """The rank file on this machine: the given path, or the copy that Spark distributed."""
    return path if os.path.exists(path) else SparkFiles.get(os.path.basename(path))


def _coded(batches: Iterator[pa.RecordBatch], path: str, pattern: str, keep: tuple[str, ...]) -> Iterator[pa.RecordBatch]:
    release_memory()
    encoding = load_encoding(_rank_file(path), pattern)
    names = [str(i) for i in range(encoding.n_vocab)]
    for batch in (whole.slice(at, _ROWS) for whole in batches for at in range(0, len(whole), _ROWS)):
        counts, id_digests, digests, id_lists, decoded = [], [], [], [], []
        for text in batch.column(1):
            ids = encode(encoding, text.as_py())
            raw = encoding.decode_bytes(ids)
            counts.append(len(ids))
            id_digests.append(hashlib.sha256(",".join([names[i] for i in ids]).encode()).hexdigest())
            digests.append(hashlib.sha256(raw).hexdigest())
            id_lists.append(np.array(ids, np.int32) if "ids" in keep else None)
            decoded.append(raw if "decoded" in keep else None)
        columns = {
            "n_tokens": pa.array(counts, pa.int64()),
            "ids_sha256": pa.array(id_digests, pa.string()),
            "decoded_sha256": pa.array(digests, pa.string()),
        }
        columns |= {"ids": pa.array(id_lists, pa.list_(pa.int32())), "decoded": pa.array(decoded, pa.binary())}
        yield pa.RecordBatch.from_arrays([batch.column(0), *columns.values()], ["id", *columns])
    release_memory()


def encode_documents(
    documents: DataFrame,
    rank_file: str,
    id_col: str = "doc_id",
    text_col: str = "text",
    pattern: str = SPLIT_PATTERN,
    keep: tuple[str, ...] = ("ids", "decoded"),
) -> DataFrame:
    """Encode every whole text and decode the ids again.

    Returns one row per input row: the id column, ``n_tokens``, ``ids_sha256``
    (of the decimal ids joined by commas), ``decoded_sha256`` (of the decoded
    bytes), ``ids`` and the ``decoded`` bytes; the last two only if named in ``keep``.  A null or
    empty text has no tokens; ids may be null or repeated; other columns are
    ignored.  ``rank_file`` is a path on every worker; a file that only the
    driver has is distributed with ``SparkContext.addFile`` first.
    """
    kind = documents.schema[id_col].dataType.simpleString()
    columns = f"id {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string, ids array<int>, decoded binary"
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    coded = rows.mapInArrow(lambda batches: _coded(batches, rank_file, pattern, keep), columns)
    return coded.drop(*{"ids", "decoded"}.difference(keep)).withColumnRenamed("id", id_col)
