"""Removes long byte strings that already occur earlier in the corpus.

A byte goes if some window of ``WINDOW`` bytes around it also starts earlier: in
a document with a smaller id, or further ahead in the same one.

Every window has an anchor, the place in its first ``REACH`` bytes whose next
bytes have the least hash. Equal windows have equal anchors, so only stretches
of text whose anchors recur are ever moved. Equal stretches are settled by their
hash. The others, at the edges of a repeat, are laid out as eight-byte symbols
counted from their anchors; a suffix array finds those that share a window's
whole symbols, and the few bytes around these are then compared themselves.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm import scan
from sortie.llm.storage import stored, table
from sortie.llm.suffix_array import suffix_array

WINDOW = 100
REACH = 64
ANCHOR_BYTES = WINDOW - REACH
SYMBOL = 8
# Whole symbols that any window has, however it lies.
WHOLE = (WINDOW - SYMBOL + 1) // SYMBOL
EDGE = WINDOW - WHOLE * SYMBOL
# Symbols a task sorts at once.
BATCH_SYMBOLS = 1 << 18
_PLACE = np.uint64((1 << 31) - 1)


def _stretches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Runs of windows with one anchor: document, first window, number of
    windows, anchor's distance from the first window, anchor hash, and hash of
    the whole stretch."""
    sizes = np.diff(offsets)
    if len(data) < WINDOW or sizes.max() < WINDOW:
        return (np.zeros(0, np.int64),) * 6
    sums = scan.byte_sums(data)
    inverse = scan.powers(len(data) + 1)[1]
    hashes = scan.mix((sums[8:] - sums[:-8]) * inverse[: len(data) - 7])
    least = (hashes & ~_PLACE) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < REACH:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    long = sizes >= WINDOW
    counts = np.where(long, sizes - WINDOW + 1, 0)
    owner = np.repeat(np.arange(len(sizes)), counts)
    window = np.arange(counts.sum()) + np.repeat(offsets[:-1] - np.cumsum(counts) + counts, counts)
    anchor = (least[window] & _PLACE).astype(np.int64)
    first = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (owner[1:] != owner[:-1])]))
    number = np.diff(np.append(first, len(anchor)))
    doc, start, anchor = owner[first], window[first], anchor[first]
    key = scan.mix((sums[anchor + ANCHOR_BYTES] - sums[anchor]) * inverse[anchor])
    whole = scan.mix((sums[start + number + WINDOW - 1] - sums[start]) * inverse[start] + (number * 64 + anchor - start).astype(np.uint64))
    return doc, start - offsets[doc], number, anchor - start, key.view(np.int64), whole.view(np.int64)


def _anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for _, data, offsets in scan.text_runs(batch.column("text")):
            yield pa.RecordBatch.from_arrays([pa.array(_stretches(data, offsets)[4], pa.int64())], ["anchor"])


def _located(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids = np.asarray(batch.column("doc_id"))
        for row, data, offsets in scan.text_runs(batch.column("text")):
            doc, start, number, distance, anchor, whole = _stretches(data, offsets)
            yield pa.RecordBatch.from_arrays(
                [pa.array(anchor, pa.int64()), pa.array(whole, pa.int64()), pa.array(ids[row + doc], pa.int64()), *(pa.array(x.astype(np.int32)) for x in (start, number, distance))],
                ["anchor", "whole", "doc_id", "start", "number", "distance"],
            )


def repeated_windows(rows: list[tuple[int, int, int, int, bytes]]) -> list[tuple[int, int, int]]:
    """(document, first window, number) of windows that occur earlier among
    ``rows``: (document, first window, number of windows, anchor's distance,
    bytes of the stretch)."""
    doc, start, number, distance = (np.array(c, np.int64) for c in list(zip(*rows))[:4])
    lead = distance % SYMBOL
    length = number + WINDOW - 1
    symbols = (length - lead) // SYMBOL
    begin = np.concatenate([[0], np.cumsum(symbols + 1)])  # one closing symbol each
    text = np.zeros(begin[-1] + WHOLE, np.int64)
    inside = np.ones(begin[-1], bool)
    inside[begin[1:] - 1] = False
    parts = [np.frombuffer(r[4], "<u8", k, a) for r, k, a in zip(rows, symbols.tolist(), lead.tolist())]
    text[: begin[-1]][inside] = np.unique(np.concatenate(parts), return_inverse=True)[1] + 1
    order = suffix_array(text[: begin[-1]])
    same = np.ones(len(order) - 1, bool)
    for k in range(WHOLE):
        same &= text[order[1:] + k] == text[order[:-1] + k]
    group = np.empty(len(order), np.int64)
    group[order] = np.cumsum(np.concatenate([[True], ~same]))
    shared = np.bincount(group)[group] > 1

    row = np.repeat(np.arange(len(rows)), number)
    q = np.arange(len(row)) - np.repeat(np.cumsum(number) - number, number)
    whole = np.maximum(q - lead[row] + SYMBOL - 1, 0) // SYMBOL
    at = begin[row] + whole
    open_ = shared[at]
    row, q, at, left = row[open_], q[open_], at[open_], (lead[row] + SYMBOL * whole - q)[open_]
    if not len(row):
        return []
    data = np.frombuffer(b"".join(r[4] for r in rows), np.uint8)
    first = (np.cumsum(length) - length)[row] + q
    k = np.arange(EDGE)
    edge = data[first[:, None] + k + np.where(k < left[:, None], 0, WHOLE * SYMBOL)]
    edge = np.concatenate([edge, np.zeros((len(edge), 16 - EDGE), np.uint8)], 1).view("<u8")
    keys = (group[at] * SYMBOL + left, edge[:, 0], edge[:, 1])
    place = start[row] + q
    by = np.lexsort((place, doc[row], *keys))
    again = np.zeros(len(by), bool)
    again[by[1:]] = np.logical_and.reduce([x[by[1:]] == x[by[:-1]] for x in keys])
    row, place = row[again], place[again]
    cuts = np.flatnonzero(np.concatenate([[True], (row[1:] != row[:-1]) | (place[1:] != place[:-1] + 1)])) if len(row) else np.zeros(0, np.int64)
    return list(zip(doc[row[cuts]].tolist(), place[cuts].tolist(), np.diff(np.append(cuts, len(row))).tolist()))


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows among stretches; those of one anchor arrive together."""

    def found(rows: list[tuple]) -> pa.RecordBatch:
        columns = list(zip(*repeated_windows(rows))) or [(), (), ()]
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int32()), pa.array(columns[2], pa.int32())], ["doc_id", "start", "number"])

    key, rows, symbols = None, [], 0
    for batch in batches:
        for anchor, *row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "doc_id", "start", "number", "distance", "stretch"))):
            if anchor != key and symbols >= BATCH_SYMBOLS:
                yield found(rows)
                rows, symbols = [], 0
            key = anchor
            rows.append(tuple(row))
            symbols += len(row[4]) // SYMBOL
    if rows:
        yield found(rows)


def _at_characters(data: bytes, start: int, end: int) -> tuple[int, int]:
    """The part of a span that holds whole UTF-8 characters only."""
    while start < end and data[start] & 0xC0 == 0x80:
        start += 1
    while start < end < len(data) and data[end] & 0xC0 == 0x80:
        end -= 1
    return start, end


def _cut(batches: Iterator[pa.RecordBatch], characters: bool = False) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, ranges in zip(batch.column("text").to_pylist(), batch.column("ranges").to_pylist()):
            data = (text or "").encode()
            spans: list[list[int]] = []
            for start, end in sorted((r["start"], r["start"] + r["number"] + WINDOW - 1) for r in ranges or ()):
                if spans and start <= spans[-1][1]:
                    spans[-1][1] = max(spans[-1][1], end)
                else:
                    spans.append([start, end])
            if characters:
                spans = [[a, b] for a, b in (_at_characters(data, *s) for s in spans) if a < b]
            cuts = [0, *(x for s in spans for x in s), len(data)]
            rows.append((len(data), sum(b - a for a, b in spans), len(spans), b"".join(data[a:b] for a, b in zip(cuts[::2], cuts[1::2]))))
        sizes, removed, spans, kept = zip(*rows) if rows else ((),) * 4
        yield pa.RecordBatch.from_arrays(
            [batch.column("doc_id"), *(pa.array(c, pa.int64()) for c in (sizes, removed, spans)), pa.array(kept, pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"]
        )


def remove_repeats(docs: DataFrame, characters: bool = False) -> DataFrame:
    """``docs`` (doc_id, text) without bytes that an earlier equal window covers.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed runs)
    and ``kept``, the remaining UTF-8 bytes. With ``characters``, a character of
    which only some bytes repeat stays whole, so ``kept`` is valid text. Texts shorter than a window, empty
    and null ones stay as they are, null as empty. Rows that share an id or have
    none are cut alike: what is removed of one is removed of the other.
    """
    docs = docs.select(F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("doc_id"), F.col("text").cast("string").alias("text"))
    recurring = stored(docs.mapInArrow(_anchors, "anchor long").groupBy("anchor").count().where("count > 1").select("anchor"), "repeats")
    located = stored(docs.mapInArrow(_located, "anchor long, whole long, doc_id long, start int, number int, distance int").join(recurring, "anchor"), "repeats")
    # The first of equal stretches stands for them; the others are repeats.
    first = stored(located.groupBy("anchor", "whole").agg(F.min(F.struct("doc_id", "start", "number", "distance")).alias("first"), F.count("*").alias("n")), "repeats")
    copies = located.join(first.where("n > 1"), ["anchor", "whole"]).where("doc_id > first.doc_id or start > first.start").select("doc_id", "start", "number")
    differing = first.groupBy("anchor").count().where("count > 1").select("anchor")
    open_ = first.join(differing, "anchor").select("anchor", "first.*").groupBy("doc_id").agg(F.collect_list(F.struct("anchor", "start", "number", "distance")).alias("s"))
    stretch = F.expr(f"substring(cast(text as binary), s.start + 1, s.number + {WINDOW - 1})")
    compared = (
        docs.join(open_, "doc_id").select("doc_id", F.col("text").cast("binary").alias("text"), F.explode("s").alias("s")).select("doc_id", "s.*", stretch.alias("stretch"))
        .repartition("anchor").sortWithinPartitions("anchor").mapInArrow(_compare, "doc_id long, start int, number int")
    )
    ranges = stored(copies.union(stored(compared, "repeats")).groupBy("doc_id").agg(F.collect_list(F.struct("start", "number")).alias("ranges")), "repeats")
    return docs.join(ranges, "doc_id", "left").select("doc_id", "text", "ranges").mapInArrow(
        lambda batches: _cut(batches, characters), "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary"
    ).withColumn("doc_id", F.expr("nullif(doc_id, -9223372036854775808)"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of every document repeats earlier text, with a digest of the rest."""
    return remove_repeats(table(spark, folder, "documents")).select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
