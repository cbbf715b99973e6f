"""Finds stretches of a text in which the same words come around again and again.

A run is a stretch of words that repeats with a smallest period at least
``LEAST_POWERS`` times, is ``LEAST_WORDS`` long or longer, and cannot be extended
with that period. The suffixes that start at its first word and one period later
share a prefix (LCP) as long as the run less one period.

So the suffixes of a text are sorted and neighbours are united by decreasing
LCP, as in Kruskal's algorithm. Each class keeps its positions in order. Two
positions that become neighbours in a class, at a distance well within the LCP
at which their classes meet, start a run if the words before them differ.
"""

from __future__ import annotations

from bisect import bisect
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sortie.llm import scan
from sortie.llm.suffix_array import suffix_array

LEAST_WORDS = 6
LEAST_POWERS = 4


def common_prefixes(text: list[int], order: list[int]) -> list[int]:
    """For each suffix in sorted order, the symbols it shares with the one before."""
    place = [0] * len(text)
    for k, i in enumerate(order):
        place[i] = k
    shared, h, n = [0] * len(text), 0, len(text)
    for i in range(n):
        if not place[i]:
            h = 0
            continue
        j = order[place[i] - 1]
        while i + h < n and j + h < n and text[i + h] == text[j + h]:
            h += 1
        shared[place[i]] = h
        h = max(h - 1, 0)
    return shared


def runs_of(text: np.ndarray, least_words: int = LEAST_WORDS, least_powers: int = LEAST_POWERS) -> list[tuple[int, int, int]]:
    """(start, length, period) of all runs in a sequence of integers."""
    order = suffix_array(text).tolist()
    symbols = text.tolist()
    shared = common_prefixes(symbols, order)
    levels = np.array(shared, np.int64)
    edges = np.flatnonzero(levels >= _least_prefix(least_words, least_powers))
    edges = edges[np.argsort(-levels[edges], kind="stable")].tolist()
    parent = list(range(len(order)))
    positions: dict[int, list[int]] = {}
    found = []

    def root(k: int) -> int:
        while parent[k] != k:
            parent[k] = parent[parent[k]]
            k = parent[k]
        return k

    def meet(i: int, j: int, level: int) -> None:
        period = j - i
        if level >= (least_powers - 1) * period and level + period >= least_words and (not i or symbols[i - 1] != symbols[j - 1]):
            found.append((i, level + period, period))

    for k in edges:
        level, a, b = shared[k], root(k - 1), root(k)
        more, fewer = positions.pop(a, None) or [order[a]], positions.pop(b, None) or [order[b]]
        if len(more) < len(fewer):
            a, b, more, fewer = b, a, fewer, more
        parent[b] = a
        last = -1
        for at, i in enumerate(fewer):
            place = bisect(more, i)
            if place and more[place - 1] > last:
                meet(more[place - 1], i, level)
            if place < len(more) and (at + 1 == len(fewer) or more[place] < fewer[at + 1]):
                meet(i, more[place], level)
            more.insert(place, i)
            last = i
        positions[a] = more
    return found


def _least_prefix(least_words: int, least_powers: int) -> int:
    """The shortest prefix that the first two periods of any run share."""
    return -(-least_words * (least_powers - 1) // least_powers)


def _runs_of_texts(words: scan.Words, least_words: int, least_powers: int) -> dict[int, list[tuple[int, int, int]]]:
    """Runs of each text that has any, by start and period. Only words inside
    windows that recur in their text can lie in classes of two or more, so only
    these are sorted; a symbol of its own closes each stretch of them."""
    size = _least_prefix(least_words, least_powers)
    n = len(words.hash)
    if n < size:
        return {}
    owner = np.repeat(np.arange(len(words.first) - 1), np.diff(words.first))
    hashes = scan.mix(words.hash + scan.mix(owner.astype(np.uint64)))
    weights = scan.powers(size)[0]
    window = np.zeros(n - size + 1, np.uint64)
    for k in range(size):
        window += hashes[k : k + len(window)] * weights[k]
    by_hash = np.argsort(window)
    same = window[by_hash[1:]] == window[by_hash[:-1]]
    again = np.zeros(len(window), bool)
    again[by_hash[1:][same]] = again[by_hash[:-1][same]] = True
    again &= owner[size - 1 :] == owner[: len(window)]
    depth = np.zeros(n + 1, np.int64)
    depth[np.flatnonzero(again)] += 1
    depth[np.flatnonzero(again) + size] -= 1
    inside = np.flatnonzero(np.cumsum(depth)[:n])
    if not len(inside):
        return {}
    stretch = np.cumsum(np.concatenate([[0], (inside[1:] != inside[:-1] + 1) | (owner[inside[1:]] != owner[inside[:-1]])]))
    text = np.full(len(inside) + stretch[-1] + 1, -1, np.int64)
    at = np.arange(len(inside)) + stretch
    text[at] = np.unique(hashes[inside], return_inverse=True)[1]
    closing = np.flatnonzero(text < 0)
    text[closing] = len(inside) + np.arange(len(closing))
    word = np.zeros(len(text), np.int64)
    word[at] = inside
    found: dict[int, list[tuple[int, int, int]]] = {}
    for start, length, period in sorted(runs_of(text, least_words, least_powers), key=lambda r: (r[0], r[2])):
        doc = int(owner[word[start]])
        found.setdefault(doc, []).append((int(word[start] - words.first[doc]), length, period))
    return found


def find_runs(docs: DataFrame, least_words: int = LEAST_WORDS, least_powers: int = LEAST_POWERS) -> DataFrame:
    """Runs of ``docs`` (doc_id, text), whose words are what lies between white
    space, capitals kept.

    Returns one row per row of ``docs``: ``doc_id``, ``runs`` (start word from 0,
    length and period in words, by start and period) and ``collapsed``: the words
    joined by single spaces, where of each run only the first period stays. A text
    without words, null or not, has no runs and collapses to an empty one.
    Repeated rows each get a row; other columns are ignored.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in scan.text_runs(batch.column("text")):
                found = _runs_of_texts(scan.Words(data, offsets, fold=False), least_words, least_powers)
                collapsed = []
                for doc, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist())):
                    words = data[a:b].tobytes().split()
                    if doc in found:
                        kept = np.ones(len(words), bool)
                        for start, length, period in found[doc]:
                            kept[start + period : start + length] = False
                        words = [words[i] for i in np.flatnonzero(kept)]
                    collapsed.append(b" ".join(words))
                n = len(offsets) - 1
                runs = [[dict(zip(("start", "length", "period"), r)) for r in found.get(doc, ())] for doc in range(n)]
                kind = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, n), pa.array(runs, kind), pa.array(collapsed, pa.binary()).cast(pa.string())], ["doc_id", "runs", "collapsed"]
                )

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        run, "doc_id long, runs array<struct<start: long, length: long, period: long>>, collapsed string"
    )


def run_digests(docs: DataFrame) -> DataFrame:
    """Number of runs, the longest run (of equal ones the first, then the one
    with the shortest period) and digests of all runs and of the collapsed text."""
    longest = F.expr("array_min(transform(runs, r -> struct(-r.length as l, r.start as start, r.period as period)))")
    told = F.expr("array_join(transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n')), '')")
    return find_runs(docs).withColumn("longest", longest).select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), F.col("longest.start").alias("start"), (-F.col("longest.l")).alias("length"), F.col("longest.period").alias("period"),
        F.expr("-longest.l * 1000 div longest.period").alias("exponent_milli"), F.sha2(told, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
