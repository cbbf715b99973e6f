"""Token ids as binary shard files with constant-time access by document key.

A shard file holds, all little-endian:

    magic "SRTOKEN1", then the counts of rows, distinct keys and hash levels and
    the bytes of an id (u64)
    row keys (i64), row starts in the payload (u64, one more than rows)
    hash level sizes in bits (u64), level bits and their running counts
    per slot: a fingerprint of the key (u32) and the key's first row (u32)
    payload: the ids of all rows (u16 if all of them fit, else u32)

The slots form a minimal perfect hash: a key takes the first level at which no
other key shares its bit, and its slot is the number of bits set before. A key
that was never stored fails the fingerprint check with all but a 2^-32 chance.
"""

from __future__ import annotations

import os
import uuid
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.config import new_run_dir
from sortie.llm import scan, tokens
from sortie.llm.storage import stored, table

END_ID = 2
MAGIC = b"SRTOKEN1"
# Text bytes a shard aims at.
SHARD_BYTES = 32 << 20
_SPREAD = 2  # bits a level has for each key that reaches it


def _level_hash(keys: np.ndarray, level: int) -> np.ndarray:
    return scan.mix(keys.view(np.uint64) + np.uint64((level + 1) * 0x9E3779B97F4A7C15 % 2**64))


def _fingerprint(keys: np.ndarray) -> np.ndarray:
    return (_level_hash(keys, 1_000_003) >> np.uint64(32)).astype(np.uint32)


class KeyIndex:
    """A minimal perfect hash from distinct int64 keys to rows."""

    def __init__(self, sizes: np.ndarray, bits: np.ndarray, fingerprints: np.ndarray, rows: np.ndarray):
        self.sizes, self.bits, self.fingerprints, self.rows = sizes, bits, fingerprints, rows
        self.starts = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
        self.flags = np.unpackbits(bits)
        self.before = np.concatenate([[0], np.cumsum(self.flags, dtype=np.int64)])

    @classmethod
    def build(cls, keys: np.ndarray, rows: np.ndarray) -> KeyIndex:
        left, sizes, levels = keys, [], []
        while len(left):
            size = -(-_SPREAD * len(left) // 8) * 8
            at = (_level_hash(left, len(sizes)) % np.uint64(size)).astype(np.int64)
            alone = np.bincount(at, minlength=size) == 1
            sizes.append(size)
            levels.append(alone)
            left = left[~alone[at]]
        bits = np.packbits(np.concatenate(levels)) if levels else np.zeros(0, np.uint8)
        index = cls(np.array(sizes, np.uint64), bits, np.zeros(len(keys), np.uint32), np.zeros(len(keys), np.uint32))
        slot = index.slots(keys)
        index.fingerprints[slot], index.rows[slot] = _fingerprint(keys), rows
        return index

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Each key's slot, or -1 if it hits no set bit."""
        slot = np.full(len(keys), -1)
        open_ = np.arange(len(keys))
        for level, size in enumerate(self.sizes):
            at = self.starts[level] + (_level_hash(keys[open_], level) % size).astype(np.int64)
            hit = self.flags[at] == 1
            slot[open_[hit]] = self.before[at[hit]]
            open_ = open_[~hit]
        return slot

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Each key's first row, or -1 for a key that is not stored."""
        if not len(self.rows):
            return np.full(len(keys), -1)
        slot = self.slots(keys)
        known = (slot >= 0) & (self.fingerprints[slot] == _fingerprint(keys))
        return np.where(known, self.rows[slot].astype(np.int64), -1)


def _shard_bytes(keys: np.ndarray, lengths: np.ndarray, ids: list[np.ndarray]) -> Iterator[bytes]:
    distinct, first = np.unique(keys, return_index=True)
    index = KeyIndex.build(distinct, first)
    width = 2 if all(int(part.max()) < 1 << 16 for part in ids) else 4
    yield MAGIC + np.array([len(keys), len(distinct), len(index.sizes), width], "<u8").tobytes()
    yield keys.astype("<i8").tobytes()
    yield np.concatenate([[0], np.cumsum(lengths)]).astype("<u8").tobytes()
    yield index.sizes.astype("<u8").tobytes() + index.bits.tobytes()
    yield index.fingerprints.astype("<u4").tobytes() + index.rows.astype("<u4").tobytes()
    for part in ids:
        yield part.astype(f"<u{width}").tobytes()


class Shard:
    """A shard file opened for reading; only the ids asked for are copied."""

    def __init__(self, data: bytes | memoryview):
        self.data = memoryview(data)
        if bytes(self.data[:8]) != MAGIC:
            raise ValueError("not a token shard")
        self.at = 8
        rows, keys, levels, width = self._read("<u8", 4).tolist()
        self.keys = self._read("<i8", rows)
        self.starts = self._read("<u8", rows + 1).astype(np.int64)
        sizes = self._read("<u8", levels)
        bits = self._read("u1", int(sizes.sum()) // 8)
        self.index = KeyIndex(sizes, bits, self._read("<u4", keys), self._read("<u4", keys))
        self.ids = self._read(f"<u{width}", int(self.starts[-1]))

    def _read(self, kind: str, n: int) -> np.ndarray:
        out = np.frombuffer(self.data, kind, n, self.at)
        self.at += out.nbytes
        return out

    def row(self, row: int) -> np.ndarray:
        return self.ids[self.starts[row] : self.starts[row + 1]].astype("<u4")

    def get(self, key: int) -> np.ndarray | None:
        """The ids stored under a key (of its first row, if it has several)."""
        row = int(self.index.find(np.array([key], np.int64))[0])
        return None if row < 0 else self.row(row)


def _location(path: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(path) if "://" in path or path.startswith("file:") else (fs.LocalFileSystem(), path)


def write_tokens(docs: DataFrame, tokenizer: str, folder: str, end_id: int = END_ID) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) and writes the ids as shard files in
    ascending key order. Returns the shards: ``path``, ``first_key``, ``rows``,
    ``n_tokens``.

    A null or empty text is the end id alone. Rows that repeat a key are stored
    in a row; rows without a key cannot be addressed and are left out. Every
    attempt of a task writes a file of its own, and only the files of attempts
    that succeeded are listed.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).where("doc_id is not null")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        keys, lengths, ids = [], [], []
        for batch in batches:
            keys.append(np.asarray(batch.column("doc_id")))
            for found in encoder.documents(batch.column("text")):
                ids.append(np.append(found, np.uint32(end_id)))
                ids[-1] = ids[-1].astype(np.uint16) if ids[-1].max() < 1 << 16 else ids[-1]
                lengths.append(len(ids[-1]))
        if not lengths:
            return
        all_keys = np.concatenate(keys)
        store, root = _location(folder)
        store.create_dir(root, recursive=True)
        name = f"tokens-{uuid.uuid4().hex}.bin"
        with store.open_output_stream(f"{root}/{name}") as out:
            for part in _shard_bytes(all_keys, np.array(lengths, np.int64), ids):
                out.write(part)
        yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "first_key": [int(all_keys[0])], "rows": [len(all_keys)], "n_tokens": [sum(lengths)]})

    shards = docs.repartitionByRange(max(1, -(-size // SHARD_BYTES)), "doc_id").sortWithinPartitions("doc_id")
    return stored(shards.mapInArrow(run, "path string, first_key long, rows long, n_tokens long"), "token_store")


def read_tokens(shards: DataFrame) -> DataFrame:
    """Every stored row, found through its shard's key index: ``doc_id``,
    ``start`` (ids of all rows before it), ``n_tokens`` and ``ids_crc32``."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, before in zip(batch.column("path").to_pylist(), batch.column("before").to_pylist()):
                store, name = _location(path)
                with store.open_input_file(name) as source:
                    shard = Shard(source.read_buffer())
                row = shard.index.find(shard.keys)
                # Rows of one key follow each other from the one the index names.
                row = row + np.arange(len(row)) - np.searchsorted(shard.keys, shard.keys)
                starts, ends = shard.starts[row], shard.starts[row + 1]
                sums = [zlib.crc32(shard.row(r)) for r in row.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(shard.keys), pa.array(starts + before), pa.array(ends - starts), pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
                )

    # One row per shard: small enough to number on the driver, whatever a shard holds.
    rows = shards.select("path", "first_key", "n_tokens").orderBy("first_key", "path").collect()
    before = np.concatenate([[0], np.cumsum([r["n_tokens"] for r in rows])]).astype(int).tolist()
    places = shards.sparkSession.createDataFrame([(r["path"], b) for r, b in zip(rows, before)], "path string, before long")
    return places.repartition(max(1, len(rows)), "path").mapInArrow(run, "doc_id long, start long, n_tokens long, ids_crc32 long")


def token_store_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Writes the token ids of all documents to shard files, reads them back
    through the key index and returns each document's place and checksum."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return read_tokens(write_tokens(table(spark, folder, "documents"), tokenizer, new_run_dir(spark, "token_shards")))
