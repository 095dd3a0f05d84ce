"""Token ids of documents in compressed binary packs with random access.

Documents are encoded in id order and every document is compressed on its own
with one shared zstandard dictionary, trained on a bounded sample of serialized
id arrays: short documents compress well and can be read without their
neighbours.  A pack holds many documents: their compressed ids one after the
other, an index of ids, lengths and byte offsets, and the hash of the dictionary
it needs.  Packs are rows of a Parquet table, so any store that Spark writes to
can hold them, and a lost task leaves nothing behind.
"""

from __future__ import annotations

import hashlib
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barhouse.llm.hashing import BYTE_VALUES, span_hashes, text_blocks
from barhouse.session import scratch_path

_PACK_BYTES = 4 << 20
_CACHED_PARTS = 3_000_000
_PUNCTUATION = np.frombuffer(b".,;:!?", np.uint8)
_DICTIONARY_BYTES = 64 << 10
_PACK_SCHEMA = (
    "part int, pack int, tokens_before long, ids array<{id}>, n_tokens array<long>, offsets array<long>, "
    "dictionary string, data binary"
)


def _part_starts(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Starts of text parts that encode independently.

    Every split pattern of byte-level BPE starts a new match at a single ASCII
    white space between two other characters, and at ASCII punctuation after a
    letter.  Bytes that may belong to Unicode white space do not count as other
    characters, and only ASCII and Latin-1 letters as letters.
    """
    space = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    lead = np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3))
    solid = np.ones(len(data) + 2, bool)
    solid[0] = solid[-1] = False
    solid[1:-1] = ~space & ((data < 0x1C) | (data > 0x1F))
    before = solid[:-2].copy()
    for back in (2, 3):
        before[back:] &= ~lead[:-back]
    after = solid[2:].copy()
    after[:-1] &= ~lead[1:]
    cut = space & before & after
    folded = data | 0x20
    letter = (folded >= 0x61) & (folded <= 0x7A) & (data < 0x80)
    letter[1:] |= (data[:-1] == 0xC3) & (data[1:] != 0x97) & (data[1:] != 0xB7)
    cut[1:] |= letter[:-1] & np.isin(data[1:], _PUNCTUATION)
    cut[offsets[:-1][offsets[:-1] < offsets[1:]]] = True
    return np.flatnonzero(cut)


def _byte_letters() -> dict[int, int]:
    """The printable character that byte-level BPE writes for each byte."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = sorted(set(range(256)).difference(shown))
    return dict(zip(shown, shown)) | {byte: 0x100 + i for i, byte in enumerate(hidden)}


class TextEncoder:
    """Encodes columns of texts with a byte-level BPE tokenizer.

    Parts seen before are looked up by their hash instead of encoded again: the
    hashes of known parts are kept sorted, with the place of each part's ids.
    """

    def __init__(self, tokenizer_file: str) -> None:
        tokenizer = Tokenizer.from_file(tokenizer_file)
        self.split, self.model = tokenizer.pre_tokenizer.pre_tokenize_str, tokenizer.model
        self.letters = _byte_letters()
        self.width = np.dtype("<u2") if tokenizer.get_vocab_size() <= 1 << 16 else np.dtype("<u4")
        self.forget()

    def forget(self) -> None:
        self.keys = np.zeros(0, np.uint64)
        self.places = np.zeros(0, np.int64)
        self.ids = np.zeros(0, self.width)
        self.ends = np.zeros(1, np.int64)

    def _encode_part(self, part: bytes) -> list[int]:
        text = part.decode()
        if text.removeprefix(" ").isalpha():
            return [token.id for token in self.model.tokenize(part.decode("latin-1").translate(self.letters))]
        return [token.id for piece, _ in self.split(text) for token in self.model.tokenize(piece)]

    def _places_of(self, keys: np.ndarray, parts: Callable[[int], bytes]) -> np.ndarray:
        """Places of the ids of parts given by sorted distinct hashes; unknown ones are encoded."""
        at = np.searchsorted(self.keys, keys)
        known = np.zeros(len(keys), bool)
        inside = at < len(self.keys)
        known[inside] = self.keys[at[inside]] == keys[inside]
        fresh = [self._encode_part(parts(i)) for i in np.flatnonzero(~known).tolist()]
        places = np.zeros(len(keys), np.int64)
        places[known] = self.places[at[known]]
        if fresh:
            places[~known] = len(self.ends) + np.arange(len(fresh))
            ends = self.ends[-1] + np.cumsum(np.fromiter(map(len, fresh), np.int64, len(fresh)))
            self.ends = np.concatenate((self.ends, ends))
            self.ids = np.concatenate((self.ids, np.fromiter(chain.from_iterable(fresh), self.width)))
            self.keys = np.insert(self.keys, at[~known], keys[~known])
            self.places = np.insert(self.places, at[~known], places[~known])
        return places

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """The ids of each text, without special tokens; null counts as empty."""
        for _, data, offsets in text_blocks(texts):
            if len(self.keys) > _CACHED_PARTS:
                self.forget()
            starts = _part_starts(data, offsets)
            ends = np.append(starts[1:], len(data))
            keys, first, which = np.unique(
                span_hashes(BYTE_VALUES[data], starts, ends), return_index=True, return_inverse=True
            )
            first_starts, first_ends = starts[first].tolist(), ends[first].tolist()
            raw = data.tobytes()
            place = self._places_of(keys, lambda i: raw[first_starts[i] : first_ends[i]])[which]
            begin = self.ends[place - 1]
            counts = self.ends[place] - begin
            totals = np.concatenate(([0], np.cumsum(counts)))
            ids = self.ids[np.repeat(begin - totals[:-1], counts) + np.arange(totals[-1])]
            bounds = totals[np.searchsorted(starts, offsets)].tolist()
            yield from (ids[a:b] for a, b in zip(bounds[:-1], bounds[1:]))


@lru_cache(maxsize=2)
def _encoder(tokenizer_file: str) -> TextEncoder:
    return TextEncoder(tokenizer_file)


def _shared(dictionary: bytes) -> dict[str, zstandard.ZstdCompressionDict]:
    return {"dict_data": zstandard.ZstdCompressionDict(dictionary)} if dictionary else {}


def train_dictionary(documents: DataFrame, tokenizer_file: str, end_id: int, sample: int = 1000) -> bytes:
    """A zstandard dictionary from the serialized ids of about ``sample`` documents (id, text), chosen by hash.

    Empty if they are too few or too uniform to train on.
    """
    share = min(1.0, sample / max(1, documents.count()))
    chosen = documents.where(F.pmod(F.xxhash64("id"), F.lit(1 << 30)) < int(share * (1 << 30)))

    def serialized(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _encoder(tokenizer_file)
        for batch in batches:
            rows = [np.append(ids, encoder.width.type(end_id)).tobytes() for ids in encoder.encode(batch.column(0))]
            yield pa.RecordBatch.from_arrays([pa.array(rows, pa.binary())], ["ids"])

    samples = [bytes(row.ids) for row in chosen.select("text").mapInArrow(serialized, "ids binary").toLocalIterator()]
    try:
        return zstandard.train_dictionary(_DICTIONARY_BYTES, sorted(samples)).as_bytes()
    except zstandard.ZstdError:
        return b""


def _packed(
    batches: Iterator[pa.RecordBatch], tokenizer_file: str, end_id: int, dictionary: bytes
) -> Iterator[pa.RecordBatch]:
    encoder, part = _encoder(tokenizer_file), TaskContext.get().partitionId()
    compressor = zstandard.ZstdCompressor(level=3, **_shared(dictionary))
    digest, end = hashlib.sha256(dictionary).hexdigest(), encoder.width.type(end_id)
    number = before = size = 0
    keys, counts, frames = [], [], []

    def pack() -> pa.RecordBatch:
        offsets = np.concatenate(([0], np.cumsum([len(f) for f in frames])))
        return pa.RecordBatch.from_arrays(
            [
                pa.array([part], pa.int32()),
                pa.array([number], pa.int32()),
                pa.array([before], pa.int64()),
                pa.ListArray.from_arrays([0, len(keys)], pa.array(keys, kind)),
                pa.array([counts], pa.list_(pa.int64())),
                pa.array([offsets.tolist()], pa.list_(pa.int64())),
                pa.array([digest]),
                pa.array([b"".join(frames)], pa.binary()),
            ],
            ["part", "pack", "tokens_before", "ids", "n_tokens", "offsets", "dictionary", "data"],
        )

    for batch in batches:
        kind = batch.schema.field(0).type
        for key, ids in zip(batch.column(0).to_pylist(), encoder.encode(batch.column(1))):
            frame = compressor.compress(np.append(ids, end).tobytes())
            keys.append(key)
            counts.append(len(ids) + 1)
            frames.append(frame)
            size += len(frame)
            if size >= _PACK_BYTES:
                yield pack()
                number, before, size = number + 1, before + sum(counts), 0
                keys, counts, frames = [], [], []
    if keys:
        yield pack()


def write_tokens(
    documents: DataFrame, path: str, tokenizer_file: str, end_id: int, id_col: str = "doc_id", text_col: str = "text"
) -> None:
    """Encode whole texts, append ``end_id`` to each and write them to ``path`` in ascending id order.

    ``path/packs`` holds the packs and ``path/dictionary`` the shared
    dictionary.  Null and empty texts hold the end id alone.  Null ids come
    first; rows that repeat an id are stored one after the other, in an order
    that depends on their texts alone.  Other columns are ignored.
    """
    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    dictionary = train_dictionary(rows, tokenizer_file, end_id)
    spark = documents.sparkSession
    spark.createDataFrame([(hashlib.sha256(dictionary).hexdigest(), dictionary)], "hash string, data binary").coalesce(
        1
    ).write.parquet(f"{path}/dictionary")
    packs = rows.repartitionByRange("id").sortWithinPartitions("id", F.xxhash64("text"))
    schema = _PACK_SCHEMA.format(id=rows.schema["id"].dataType.simpleString())
    packs.mapInArrow(lambda batches: _packed(batches, tokenizer_file, end_id, dictionary), schema).write.parquet(
        f"{path}/packs"
    )


def _decompressor(digest: str, dictionaries: dict[str, bytes]) -> zstandard.ZstdDecompressor:
    if digest not in dictionaries:
        raise ValueError(f"the packs need dictionary {digest}")
    return zstandard.ZstdDecompressor(**_shared(dictionaries[digest]))


def _unpacked(
    batches: Iterator[pa.RecordBatch], dictionaries: dict[str, bytes], keep_ids: bool
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in range(len(batch)):
            pack = {name: batch.column(name)[row] for name in batch.schema.names}
            reader = _decompressor(pack["dictionary"].as_py(), dictionaries)
            data, offsets = memoryview(pack["data"].as_buffer()), pack["offsets"].values.to_numpy()
            counts = pack["n_tokens"].values.to_numpy()
            checksums, ids = [], []
            for low, high, count in zip(offsets[:-1].tolist(), offsets[1:].tolist(), counts.tolist()):
                raw = reader.decompress(data[low:high])
                tokens = np.frombuffer(raw, f"<u{len(raw) // count}").astype("<u4")
                checksums.append(zlib.crc32(tokens))
                ids.append(tokens.astype(np.int64) if keep_ids else None)
            starts = pack["tokens_before"].as_py() + np.cumsum(counts) - counts
            columns = [pack["ids"].values, pa.array([pack["part"].as_py()] * len(counts), pa.int32()), pa.array(starts)]
            columns += [pa.array(counts), pa.array(checksums, pa.int64()), pa.array(ids, pa.list_(pa.int64()))]
            yield pa.RecordBatch.from_arrays(columns, ["id", "part", "start", "n_tokens", "ids_crc32", "ids"])


def read_tokens(spark: SparkSession, path: str, id_col: str = "doc_id", keep_ids: bool = True) -> DataFrame:
    """Read stored documents: the id, ``start`` (tokens of all documents before it), ``n_tokens``, ``ids_crc32``
    (of the ids as little-endian unsigned 32-bit integers) and ``ids`` (null unless ``keep_ids``)."""
    packs = spark.read.parquet(f"{path}/packs")
    dictionaries = {row.hash: bytes(row.data) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    kind = packs.schema["ids"].dataType.elementType.simpleString()
    rows = packs.mapInArrow(
        lambda batches: _unpacked(batches, dictionaries, keep_ids),
        f"id {kind}, part int, start long, n_tokens long, ids_crc32 long, ids array<long>",
    )
    totals = packs.groupBy("part").agg(F.sum(F.aggregate("n_tokens", F.lit(0).cast("long"), lambda a, x: a + x)).alias("n"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = totals.select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("parts_before"))
    return rows.join(F.broadcast(parts), "part").select(
        F.col("id").alias(id_col), (F.col("start") + F.col("parts_before")).alias("start"), "n_tokens", "ids_crc32", "ids"
    )


def read_document(spark: SparkSession, path: str, key: object) -> list[list[int]]:
    """The ids of the documents stored under one id; only their own bytes are decompressed."""
    dictionaries = {row.hash: bytes(row.data) for row in spark.read.parquet(f"{path}/dictionary").collect()}
    found = []
    for pack in spark.read.parquet(f"{path}/packs").where(F.array_contains("ids", key)).collect():
        reader = _decompressor(pack.dictionary, dictionaries)
        for at, count in ((i, n) for i, (k, n) in enumerate(zip(pack.ids, pack.n_tokens)) if k == key):
            raw = reader.decompress(bytes(pack.data[pack.offsets[at] : pack.offsets[at + 1]]))
            found.append(np.frombuffer(raw, f"<u{len(raw) // count}").tolist())
    return found


def token_path(spark: SparkSession, name: str) -> str:
    """A place for a token store in the session's shared folder."""
    return scratch_path(spark, name)
