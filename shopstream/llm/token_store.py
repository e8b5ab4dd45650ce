"""Writes documents as token ids in binary shards with constant-time access by document key."""

from __future__ import annotations

import json
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer, pre_tokenizers

from shopstream.llm.word_arrays import mix

#: Token ids after which a shard is closed.
SHARD_IDS = 1 << 20
#: Pieces of text whose ids a worker remembers.
_REMEMBERED = 600_000
#: Unicode white space, which the byte-level pattern splits at.
_SPACE = "".join(map(chr, (*range(0x09, 0x0E), 0x20, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F,
                           0x205F, 0x3000)))
_PIECES = re.compile(f" ?[^{_SPACE}]+|[{_SPACE}]+(?![^{_SPACE}])|[{_SPACE}]+")

SCHEMA = ("part int, start long, n_ids long, first_key long, last_key long, n_null int, ids binary, ends binary, "
          "keys binary, levels array<int>, bits binary, fingerprints binary, ordinals binary")

_ARROW = pa.schema([
    ("part", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("first_key", pa.int64()),
    ("last_key", pa.int64()), ("n_null", pa.int32()), ("ids", pa.binary()), ("ends", pa.binary()),
    ("keys", pa.binary()), ("levels", pa.list_(pa.int32())), ("bits", pa.binary()),
    ("fingerprints", pa.binary()), ("ordinals", pa.binary())])


class _PieceIds(dict):
    """Ids of pieces of text between spaces, as bytes, encoded when first asked for."""

    def __init__(self, tokenizer: Tokenizer):
        super().__init__()
        self.model = tokenizer.model
        self.split = pre_tokenizers.ByteLevel(add_prefix_space=False).pre_tokenize_str

    def __missing__(self, piece: str) -> bytes:
        ids = np.array([t.id for word, _ in self.split(piece) for t in self.model.tokenize(word)], "<u4").tobytes()
        if len(self) < _REMEMBERED:
            self[piece] = ids
        return ids


class Encoder:
    """Encodes whole texts to little-endian 32-bit ids.

    A byte-level tokenizer never merges across the start of a spaced word, so
    each such piece is encoded once and remembered.  Texts that spell a special
    token, and other kinds of tokenizers, are encoded whole.
    """

    def __init__(self, definition: str):
        self.tokenizer = Tokenizer.from_str(definition)
        parts = json.loads(definition)
        split = parts.get("pre_tokenizer") or {}
        byte_level = (split.get("type") == "ByteLevel" and split.get("use_regex", True)
                      and not split.get("add_prefix_space") and not parts.get("normalizer")
                      and not parts.get("truncation") and not parts.get("padding")
                      and parts["model"]["type"] == "BPE" and not parts["model"].get("dropout"))
        self.pieces = _PieceIds(self.tokenizer) if byte_level else None
        self.special = [t["content"] for t in parts.get("added_tokens") or []]

    def encode(self, text: str) -> bytes:
        if self.pieces is None or any(s in text for s in self.special):
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()
        return b"".join(map(self.pieces.__getitem__, _PIECES.findall(text)))


_encoders: dict[str, Encoder] = {}


def _encoder(definition: str) -> Encoder:
    """The worker's encoder for a tokenizer, kept between tasks."""
    if definition not in _encoders:
        _encoders.clear()
        _encoders[definition] = Encoder(definition)
    return _encoders[definition]


def _hashed(keys: np.ndarray, level: int) -> np.ndarray:
    return mix(keys.astype(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % (1 << 64)))


class KeyIndex:
    """A minimal perfect hash of distinct 64-bit keys to their ordinals.

    Level by level, keys that hash to a place of their own set its bit and the
    others go on to the next level.  The number of bits set before a key's bit
    is its slot, which holds a fingerprint of the key and its ordinal.
    """

    def __init__(self, levels: list[int], bits: bytes, fingerprints: bytes, ordinals: bytes):
        self.levels, self.bits = levels, np.frombuffer(bits, "<u8")
        self.fingerprints, self.ordinals = np.frombuffer(fingerprints, "<u4"), np.frombuffer(ordinals, "<u4")
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(self.bits), dtype=np.int64)])

    @staticmethod
    def build(keys: np.ndarray, ordinals: np.ndarray) -> KeyIndex:
        left, levels, bits = keys, [], []
        while len(left):
            size = 64 * -(-2 * len(left) // 64)
            place = (_hashed(left, len(levels)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(place, minlength=size) == 1
            levels.append(size)
            bits.append(np.packbits(alone, bitorder="little").tobytes())
            left = left[~alone[place]]
        index = KeyIndex(levels, b"".join(bits), b"", b"")
        order = np.argsort(index._slots(keys))
        index.fingerprints = (_hashed(keys, -1) >> np.uint64(32)).astype("<u4")[order]
        index.ordinals = ordinals.astype("<u4")[order]
        return index

    def _slots(self, keys: np.ndarray) -> np.ndarray:
        slots, base = np.full(len(keys), -1, np.int64), 0
        for level, size in enumerate(self.levels):
            place = base + (_hashed(keys, level) % np.uint64(size)).astype(np.int64)
            word, bit = self.bits[place >> 6], (place & 63).astype(np.uint64)
            found = (slots < 0) & ((word >> bit) & np.uint64(1) == 1)
            below = np.bitwise_count(word & ((np.uint64(1) << bit) - np.uint64(1)))
            slots[found] = (self.before[place >> 6] + below)[found]
            base += size
        return slots

    def find(self, keys: np.ndarray) -> np.ndarray:
        """The ordinal of each key, -1 for keys that are not there (but for one in 2^32)."""
        if not len(self.ordinals):
            return np.full(len(keys), -1, np.int64)
        slots = self._slots(keys)
        same = (slots >= 0) & (self.fingerprints[slots] == (_hashed(keys, -1) >> np.uint64(32)).astype("<u4"))
        return np.where(same, self.ordinals[slots].astype(np.int64), -1)


class Shard:
    """One row of the store: the ids of consecutive documents and the index of their keys."""

    def __init__(self, row: dict):
        self.ids = row["ids"]
        self.keys = np.frombuffer(row["keys"], "<i8")
        self.n_null = row["n_null"]
        self.ends = np.frombuffer(row["ends"], "<i8")
        self.index = KeyIndex(row["levels"], row["bits"], row["fingerprints"], row["ordinals"])

    def document(self, ordinal: int) -> memoryview:
        """The raw ids of a document by its place in the shard."""
        start = self.ends[ordinal - 1] if ordinal else 0
        return memoryview(self.ids)[4 * start:4 * self.ends[ordinal]]

    def get(self, key: int) -> np.ndarray | None:
        """The ids of the document with ``key`` (the first of repeated ones), or None."""
        ordinal = int(self.index.find(np.array([key], np.int64))[0])
        return None if ordinal < 0 else np.frombuffer(self.document(ordinal), "<u4")


def _shard(part: int, start: int, keys: list[int | None], texts: list[bytes]) -> dict:
    n_null = sum(k is None for k in keys)
    ids = np.array([k or 0 for k in keys], "<i8")
    distinct, first = np.unique(ids[n_null:], return_index=True)
    index = KeyIndex.build(distinct, first + n_null)
    ends = np.cumsum([len(t) // 4 for t in texts]).astype("<i8")
    return {"part": part, "start": start, "n_ids": int(ends[-1]), "first_key": keys[n_null] if len(distinct) else None,
            "last_key": keys[-1], "n_null": n_null, "ids": b"".join(texts), "ends": ends.tobytes(),
            "keys": ids.tobytes(), "levels": index.levels, "bits": index.bits.tobytes(),
            "fingerprints": index.fingerprints.tobytes(), "ordinals": index.ordinals.tobytes()}


def write_tokens(docs: DataFrame, path: str, tokenizer_file: str, end_id: int, shard_ids: int = SHARD_IDS) -> None:
    """Encode whole texts and write them to a new folder ``path`` in ascending order of ``doc_id``.

    Each row of the written Parquet table is a shard: the raw ids of
    consecutive documents (NULL texts are empty, ``end_id`` closes each) and a
    minimal perfect hash of their keys.  NULL keys come first and are not
    indexed; rows that repeat a key are all stored and the first is indexed.
    Spark's writer commits whole tasks, so a lost executor leaves no torn shard.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    end = np.array([end_id], "<u4").tobytes()

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part = _encoder(definition), TaskContext.get().partitionId()
        start, size, keys, texts = 0, 0, [], []
        for batch in batches:
            for key, text in zip(batch["doc_id"], batch["text"]):
                keys.append(key.as_py())
                texts.append(encoder.encode(text.as_py() or "") + end)
                size += len(texts[-1]) // 4
                if size >= shard_ids:
                    yield pa.RecordBatch.from_pylist([_shard(part, start, keys, texts)], _ARROW)
                    start, size, keys, texts = start + size, 0, [], []
        if keys:
            yield pa.RecordBatch.from_pylist([_shard(part, start, keys, texts)], _ARROW)

    (docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
     .repartitionByRange(F.col("doc_id").asc_nulls_first())
     .sortWithinPartitions(F.col("doc_id").asc_nulls_first(), "text").mapInArrow(packed, SCHEMA).write.parquet(path))


def _part_starts(shards: DataFrame) -> dict[int, int]:
    """The ids before each sorted partition of the store, one number per partition."""
    sizes = sorted(shards.groupBy("part").agg(F.sum("n_ids")).collect())
    before = np.cumsum([0] + [n for _, n in sizes]).tolist()
    return {part: start for (part, _), start in zip(sizes, before)}


def token_summary(spark: SparkSession, path: str) -> DataFrame:
    """One row per stored document, read back through the index: ``doc_id, start, n_tokens, ids_crc32``.

    ``start`` counts the ids of all documents before it.
    """
    shards = spark.read.schema(SCHEMA).parquet(path)
    part_starts = _part_starts(shards)

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                shard = Shard(row)
                at = np.arange(len(shard.keys))
                known = shard.index.find(shard.keys[shard.n_null:])
                # A repeated key is indexed at its first row; the rows after it follow in order.
                first = np.searchsorted(shard.keys[shard.n_null:], shard.keys[shard.n_null:]) + shard.n_null
                if not np.array_equal(known, first):
                    raise ValueError(f"the index of shard {row['part']}/{row['start']} does not find its keys")
                starts = np.concatenate([[0], shard.ends[:-1]])
                yield pa.RecordBatch.from_pydict({
                    "doc_id": pa.array(shard.keys, pa.int64(), mask=at < shard.n_null),
                    "start": starts + row["start"] + part_starts[row["part"]], "n_tokens": shard.ends - starts,
                    "ids_crc32": pa.array([zlib.crc32(shard.document(i)) for i in at], pa.int64())})

    return shards.mapInArrow(read, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_documents(spark: SparkSession, path: str, keys: list[int]) -> dict[int, np.ndarray]:
    """The ids of a few documents by key; only the shards whose range holds a key are read."""
    wanted = F.lit(False)
    for key in keys:
        wanted |= F.lit(key).between(F.col("first_key"), F.col("last_key"))
    found = {}
    for row in spark.read.schema(SCHEMA).parquet(path).filter(wanted).orderBy("part", "start").toLocalIterator():
        shard = Shard(row.asDict())
        for key in keys:
            if key not in found and (ids := shard.get(key)) is not None:
                found[key] = ids
    return found
