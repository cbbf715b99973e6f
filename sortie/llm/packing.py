"""Packs tokenized documents into fixed-length training sequences.

Documents longer than a sequence are cut into whole sequences and a rest. The
rests are packed by minimum bin slack: the longest one left opens a sequence,
and a subset-sum over the lengths still waiting, held as one bitset, tells which
of them fill it closest to the brim.
"""

from __future__ import annotations

import os
from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm import tokens
from sortie.llm.storage import table

SEQUENCE_TOKENS = 2048
END_ID = 1
# A task packs when so many rests wait, and keeps a reserve so that later
# sequences still find fitting lengths.
WAITING = 4_096
RESERVE = 1_024


def fill(counts: dict[int, int], room: int) -> list[int]:
    """The multiset of lengths, no length more often than ``counts`` has it,
    whose sum comes closest to ``room`` without exceeding it."""
    reach = 1  # bit s: some multiset so far sums to s
    within = (1 << (room + 1)) - 1
    steps = []
    for length in sorted((n for n in counts if n <= room), reverse=True):
        steps.append((length, reach))
        # Doubling: 1, 2, 4, ... copies, and what is left of the count.
        left, copies = min(counts[length], room // length), 1
        while left:
            copies = min(copies, left)
            reach |= (reach << (length * copies)) & within
            left -= copies
            copies *= 2
        if reach >> room & 1:
            break
    total, chosen = reach.bit_length() - 1, []
    for length, before in reversed(steps):
        # The fewest copies that leave a sum reachable without this length.
        while not before >> total & 1:
            chosen.append(length)
            total -= length
    return chosen


class Packer:
    """Packs (length, item) pairs; ``place`` is called for every sequence with
    its items in order."""

    def __init__(self, size: int, place: Callable[[list], None]):
        self.size, self.place = size, place
        self.items: dict[int, list] = defaultdict(list)
        self.counts: dict[int, int] = {}
        self.waiting = 0

    def add(self, length: int, item) -> None:
        self.items[length].append(item)
        self.counts[length] = self.counts.get(length, 0) + 1
        self.waiting += 1
        if self.waiting >= WAITING:
            self.pack(RESERVE)

    def _take(self, length: int):
        self.waiting -= 1
        self.counts[length] -= 1
        if not self.counts[length]:
            del self.counts[length]
        return self.items[length].pop()

    def pack(self, keep: int = 0) -> None:
        while self.waiting > keep:
            longest = max(self.counts)
            sequence = [self._take(longest)]
            sequence += [self._take(n) for n in fill(self.counts, self.size - longest)]
            self.place(sequence)


_SCHEMA = "doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


def pack_documents(docs: DataFrame, tokenizer: str, size: int = SEQUENCE_TOKENS, end_id: int = END_ID) -> DataFrame:
    """Encodes ``docs`` (doc_id, text) and packs all ids into sequences.

    Each document is its ids and ``end_id``; a null or empty text is the end id
    alone. Returns one row per piece: ``doc_id``, ``start`` (the document's ids
    before it), ``length``, ``doc_tokens`` (all ids of the document),
    ``sequence_id``, ``offset`` (in the sequence, without gaps from 0) and
    ``ids`` (little-endian unsigned 32-bit). Each task packs its own documents,
    so only a task's last few sequences can stay short. ``tokenizer`` is a
    vocabulary file that every executor can read.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokens.encoder(tokenizer)
        context = TaskContext.get()
        next_id = (context.partitionId() if context else 0) << 33
        rows: list[tuple] = []

        def place(pieces: list[tuple]) -> None:
            nonlocal next_id
            at = 0
            for doc, start, ids, total in pieces:
                rows.append((doc, start, len(ids), total, next_id, at, ids.tobytes()))
                at += len(ids)
            next_id += 1

        def placed() -> pa.RecordBatch:
            columns = list(zip(*rows))
            rows.clear()
            return pa.RecordBatch.from_arrays(
                [pa.array(c, pa.int64()) for c in columns[:6]] + [pa.array(columns[6], pa.binary())],
                ["doc_id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"],
            )

        packer = Packer(size, place)
        for batch in batches:
            keys = batch.column("doc_id").to_pylist()
            for doc, ids in zip(keys, encoder.documents(batch.column("text"))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                whole = len(ids) // size * size
                for start in range(0, whole, size):
                    place([(doc, start, ids[start : start + size], len(ids))])
                if whole < len(ids):
                    packer.add(len(ids) - whole, (doc, whole, ids[whole:], len(ids)))
                if len(rows) >= 2_000:
                    yield placed()
        packer.pack()
        if rows:
            yield placed()

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, _SCHEMA)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every token of every document lies in the packed sequences, with a
    checksum of each piece."""
    tokenizer = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    return pack_documents(table(spark, folder, "documents"), tokenizer).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
