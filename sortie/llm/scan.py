"""Vectorized scans of text columns inside Arrow tasks: words, word hashes and
word shingles of many documents at once.

A word is a run of bytes other than space and the controls 0x09-0x0D, with
A-Z lower-cased. Hashes are 64-bit polynomial hashes taken from one running
sum over the bytes, so a text costs a few passes whatever its words look like.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Documents are scanned together in runs of about this many bytes; a longer
# document is a run of its own and is never cut.
RUN_BYTES = 1 << 20

_rng = np.random.default_rng(20_240_917)
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_BYTE_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)[_LOWER]
_RAW_VALUE = _rng.integers(1, 2**63, 256, dtype=np.uint64)
_BASE = np.uint64(0x9E3779B97F4A7C13)  # 3 modulo 8: its powers differ in the high bits
_BASE_INVERSE = np.uint64(pow(0x9E3779B97F4A7C13, -1, 2**64))
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def mix(h: np.ndarray) -> np.ndarray:
    """Spreads every input bit over all 64 output bits."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The first n powers of the hash base and of its inverse."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, RUN_BYTES + 1)
        _powers = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, _BASE)]))
        _inverses = np.cumprod(np.concatenate([np.ones(1, np.uint64), np.full(size - 1, _BASE_INVERSE)]))
    return _powers[:n], _inverses[:n]


class Sorted:
    """Looks up hashes among ``hashes``, which are sorted and evenly spread: their
    first bits tell where to look."""

    def __init__(self, hashes: np.ndarray):
        self.hashes = np.append(hashes, np.uint64(2**64 - 1))
        bits = max(len(hashes).bit_length(), 1)
        self._shift = np.uint64(64 - bits)
        counts = np.bincount((hashes >> self._shift).astype(np.int64), minlength=1 << bits)
        self._starts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """The place of each hash; where it is missing, the number of all."""
        place = self._starts[hashes >> self._shift].astype(np.int64)
        rows = np.flatnonzero(self.hashes[place] < hashes)
        while len(rows):
            place[rows] += 1
            rows = rows[self.hashes[place[rows]] < hashes[rows]]
        return np.where(self.hashes[place] == hashes, place, len(self.hashes) - 1)


def text_runs(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(first row, bytes, row offsets into them) of consecutive rows; a null
    text counts as empty."""
    if isinstance(texts, pa.ChunkedArray):
        texts = texts.combine_chunks()
    if not len(texts):
        return
    texts = texts.fill_null("").cast(pa.large_string())
    offsets = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset : texts.offset + len(texts) + 1]
    buffer = texts.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer is not None and buffer.size else np.zeros(0, np.uint8)
    row = 0
    while row < len(texts):
        end = int(np.searchsorted(offsets, offsets[row] + RUN_BYTES, side="right")) - 1
        end = min(max(end, row + 1), len(texts))
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def byte_sums(data: np.ndarray) -> np.ndarray:
    """Running hash sums over raw bytes, one longer than ``data``."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_RAW_VALUE[data] * powers(len(data))[0], out=sums[1:])
    return sums


class Words:
    """Words of a run of documents: byte ``start`` and ``end``, ``hash``, and
    ``first``: for each document the index of its first word, plus the total.
    ``starting`` gives the hash of each word's first bytes. Without ``fold``
    capitals keep their case; ``apart`` marks the bytes between words."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, fold: bool = True, apart: np.ndarray = _SPACE):
        n = len(data)
        solid = np.zeros(n + 1, bool)
        solid[:n] = ~apart[data]
        begins = solid.copy()
        begins[1:] &= ~solid[:-1]
        inner = offsets[(offsets > 0) & (offsets < n)]
        begins[inner] = solid[inner]
        self.start = np.flatnonzero(begins)
        ends = np.zeros(n + 1, bool)
        ends[1:] = solid[:-1] & ~solid[1:]
        ends[inner] = solid[inner - 1]
        self.end = np.flatnonzero(ends)
        sums = np.zeros(n + 1, np.uint64)
        power, inverse = powers(n + 1)
        np.cumsum((_BYTE_VALUE if fold else _RAW_VALUE)[data] * power[:n], out=sums[1:])
        self._sums, self._inverse = sums, inverse
        self.hash = self.starting(self.end - self.start)
        self.first = np.searchsorted(self.start, offsets)

    def starting(self, n: np.ndarray) -> np.ndarray:
        """Hash of each word's first ``n`` bytes."""
        return mix((self._sums[self.start + n] - self._sums[self.start]) * self._inverse[self.start])


def shingles(words: Words, size: int) -> Iterator[np.ndarray]:
    """For each document the sorted distinct hashes of its ``size``-word
    shingles. A shorter document has one shingle, its whole word sequence; a
    document without words has none."""
    h = words.hash
    weights = powers(size + 1)[0][1:]
    joined = np.zeros(max(len(h) - size + 1, 0), np.uint64)
    for k in range(size):
        joined += h[k : k + len(joined)] * weights[k]
    joined = mix(joined)
    for a, b in zip(words.first[:-1], words.first[1:]):
        if b - a >= size:
            s = np.sort(joined[a : b - size + 1])
            yield s[np.concatenate([[True], s[1:] != s[:-1]])]
        elif b > a:
            yield mix((h[a:b] * weights[: b - a]).sum(keepdims=True, dtype=np.uint64) + np.uint64(b - a))
        else:
            yield np.zeros(0, np.uint64)
