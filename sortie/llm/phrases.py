"""Mines word phrases that occur together far more often than apart.

Phrases are found by Toivonen's method. A sample of the documents proposes
phrases that may be frequent. A pass over all documents then counts these and
their negative border, the phrases whose parts are all proposed: a phrase is
counted where the words without its last one and those without its first one are
proposed. If one of the border turns out frequent, phrases beyond it may be too;
further passes count these until nothing new is frequent. Every count is exact,
whatever the sample missed.

The proposed phrases reach the tasks as a bit table of fixed size. A phrase that
shares a bit with one of them is counted for nothing, which costs time only.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.llm import scan
from sortie.llm.storage import stored, table

LONGEST = 4
LEAST_COUNT = 30
TOP = 2_000
# One document in so many proposes phrases.
SAMPLE = 8
# A longer phrase with this share (per cent) of a phrase's occurrences stands for it.
STANDS_FOR = 80
TABLE_BITS = 26
# Words that a task counts at once.
BATCH_WORDS = 1 << 22

_BREAKS = np.zeros(256, bool)
_BREAKS[[*b".,;:!?", *range(0x0A, 0x0E)]] = True
_APART = _BREAKS.copy()
_APART[[0x20, 0x09]] = True


class BitTable:
    """A set of keys in a table of ``2 ** TABLE_BITS`` bits; may hold others too."""

    def __init__(self, words: np.ndarray):
        self.words = words

    @classmethod
    def of(cls, keys: DataFrame) -> BitTable:
        bit = F.shiftrightunsigned("key", 64 - TABLE_BITS)
        rows = keys.groupBy(F.shiftright(bit, 6).alias("at")).agg(F.bit_or(F.expr(f"shiftleft(1L, int(shiftrightunsigned(key, {64 - TABLE_BITS}) & 63))")).alias("bits")).toArrow()
        words = np.zeros(1 << (TABLE_BITS - 6), np.int64)
        words[np.asarray(rows["at"])] = np.asarray(rows["bits"])
        return cls(words.view(np.uint64))

    def has(self, keys: np.ndarray) -> np.ndarray:
        bit = keys >> np.uint64(64 - TABLE_BITS)
        return (self.words[bit >> np.uint64(6)] >> (bit & np.uint64(63))) & np.uint64(1) == 1


class Phrases:
    """Keys of all phrases in a run of texts: ``keys[k - 1][i]`` is that of the k
    words from word i on, and ``whole[k - 1][i]`` tells whether no break parts
    them. A key's last two bits hold its length less one."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, languages: np.ndarray, longest: int):
        self.words = words = scan.Words(data, offsets, apart=_APART)
        counts = np.diff(words.first)
        self.text = np.repeat(np.arange(len(counts)), counts)
        language = np.repeat(languages, counts)
        piece = np.cumsum(_BREAKS[data])[words.start] + self.text if len(data) else self.text
        weights = scan.powers(longest + 1)[0]
        n = len(self.text)
        total = np.zeros(n, np.uint64)
        self.keys, self.whole = [], []
        for k in range(1, longest + 1):
            total = total[: max(n - k + 1, 0)] + words.hash[k - 1 :] * weights[k]
            self.keys.append((scan.mix(total + language[: len(total)]) & ~np.uint64(3)) | np.uint64(k - 1))
            self.whole.append(piece[k - 1 :] == piece[: len(total)])


def _language_hashes(languages: pa.Array) -> np.ndarray:
    names, which = np.unique(np.array(languages.fill_null("und").to_pylist(), dtype=object).astype(str), return_inverse=True)
    runs = [scan.byte_sums(np.frombuffer(name.encode(), np.uint8))[-1] for name in names]
    return scan.mix(np.array(runs, np.uint64))[which] if len(runs) else np.zeros(0, np.uint64)


def _phrases(batches: Iterator[pa.RecordBatch], longest: int) -> Iterator[tuple[Phrases, pa.Array, np.ndarray]]:
    for batch in batches:
        hashes = _language_hashes(batch.column("lang"))
        for row, data, offsets in scan.text_runs(batch.column("text")):
            n = len(offsets) - 1
            yield Phrases(data, offsets, hashes[row : row + n], longest), batch.column("lang").slice(row, n), data


def _count(docs: DataFrame, longest: int, wanted: Callable[[Phrases, int], np.ndarray]) -> DataFrame:
    """(key, count) of the phrases of ``docs`` that ``wanted`` marks."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        size = 0

        def counted() -> pa.RecordBatch:
            keys, counts = np.unique(np.concatenate(held), return_counts=True)
            held.clear()
            return pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64)), pa.array(counts)], ["key", "count"])

        for phrases, *_ in _phrases(batches, longest):
            for k in range(1, longest + 1):
                held.append(phrases.keys[k - 1][phrases.whole[k - 1] & wanted(phrases, k)])
                size += len(held[-1])
            if size >= BATCH_WORDS:
                yield counted()
                size = 0
        if held:
            yield counted()

    return docs.mapInArrow(run, "key long, count long").groupBy("key").agg(F.sum("count").alias("count"))


def _open_to(proposed: BitTable | None, phrases: Phrases, k: int) -> np.ndarray:
    """Phrases of k words that are proposed or on the border: both parts of one
    word less are proposed. Single words always are."""
    n = len(phrases.keys[k - 1])
    if k == 1 or proposed is None:
        return np.full(n, k == 1 and proposed is not None)
    part = proposed.has(phrases.keys[k - 2])
    return part[:n] & part[1 : n + 1]


def _names(docs: DataFrame, longest: int, frequent: DataFrame) -> DataFrame:
    """(key, lang, phrase, words) of each phrase of ``docs`` that is among
    ``frequent``, and of some others. Rows without a key tell the number of words
    in each language."""
    known = docs.sparkSession.sparkContext.broadcast(BitTable.of(frequent))

    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        told: set[int] = set()
        for phrases, languages, data in _phrases(batches, longest):
            languages = languages.fill_null("und")
            words = phrases.words
            keys, names, places, counts = [], [], [], []
            for k in range(1, longest + 1):
                at = np.flatnonzero(phrases.whole[k - 1] & known.value.has(phrases.keys[k - 1]))
                found, first = np.unique(phrases.keys[k - 1][at], return_index=True)
                for key, i in zip(found.view(np.int64).tolist(), at[first].tolist()):
                    if key not in told:
                        told.add(key)
                        keys.append(key)
                        names.append(b" ".join(data[words.start[i] : words.end[i + k - 1]].tobytes().lower().split()))
                        places.append(phrases.text[i])
            sizes = np.bincount(phrases.text, minlength=len(languages))
            if len(told) > BATCH_WORDS >> 2:
                told.clear()  # telling a name again does no harm
            named = pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.int64()), languages.take(pa.array(places, pa.int64())), pa.array(names, pa.binary()).cast(pa.string()), pa.nulls(len(keys), pa.int64())],
                ["key", "lang", "phrase", "words"],
            )
            each = pa.table({"lang": languages, "words": sizes}).group_by("lang").aggregate([("words", "sum")])
            n = len(each)
            totals = pa.RecordBatch.from_arrays([pa.nulls(n, pa.int64()), each["lang"].combine_chunks(), pa.nulls(n, pa.string()), each["words_sum"].combine_chunks()], named.schema.names)
            yield named
            yield totals

    return docs.mapInArrow(name, "key long, lang string, phrase string, words long").groupBy("key", "lang", "phrase").agg(F.sum("words").alias("words"))


def frequent_phrases(docs: DataFrame, longest: int = LONGEST, least: int = LEAST_COUNT, sample: int = SAMPLE) -> DataFrame:
    """All phrases of one to ``longest`` words (four at most) that occur
    ``least`` times or more in ``docs`` (doc_id, text, lang) of a language.

    A phrase is words with only blanks between them, lower-cased (A-Z); other
    white space and any of ``.,;:!?`` end it. Null languages count as ``und``.
    Returns ``lang``, ``phrase`` (words joined by single spaces; null for the row
    that tells a language's number of words) and ``count``.
    """
    spark = docs.sparkSession
    drawn = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(sample)) == 0)
    enough = max(least // (2 * sample), 2)
    proposals = _count(drawn, longest - 1, lambda phrases, k: np.ones(len(phrases.keys[k - 1]), bool)).where(F.col("count") >= enough)
    bits, before = spark.sparkContext.broadcast(BitTable.of(proposals)), None
    frequent = None
    while True:

        def wanted(phrases: Phrases, k: int, bits=bits, before=before) -> np.ndarray:
            return _open_to(bits.value, phrases, k) & ~_open_to(before and before.value, phrases, k)

        new = stored(_count(docs, longest, wanted).where(F.col("count") >= least), "phrases")
        frequent = new if frequent is None else frequent.union(new)
        now = BitTable.of(frequent.where(F.col("key").bitwiseAND(3) < longest - 1))
        now.words |= bits.value.words
        if (now.words == bits.value.words).all():
            break
        bits, before = spark.sparkContext.broadcast(now), bits
    # The sample has most phrases; the others are told by all documents.
    named = stored(_names(drawn, longest, frequent).where("key is not null"), "phrases")
    unnamed = stored(frequent.join(named, "key", "left_anti"), "phrases")
    rest = stored(_names(docs, longest, unnamed), "phrases")
    totals = rest.where("key is null").select("lang", "phrase", F.col("words").alias("count"))
    return named.join(frequent, "key").union(rest.join(unnamed, "key")).select("lang", "phrase", "count").union(totals)


def _cut_scores(phrases: DataFrame) -> DataFrame:
    """The lowest-scoring cut of each phrase of two words or more: ``l``, ``r``
    and ``score``, 2,000,000 times the phrase's share in its parts' occurrences."""
    counts = phrases.select("lang", "phrase", "a")
    cuts = phrases.where("size(w) > 1").select("lang", "phrase", "a", "w", F.explode(F.expr("sequence(1, size(w) - 1)")).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", F.expr("array_join(slice(w, 1, k), ' ')").alias("head"), F.expr("array_join(slice(w, k + 1, size(w)), ' ')").alias("tail"))
    for part, count in (("head", "l"), ("tail", "r")):
        cuts = cuts.join(counts.select("lang", F.col("phrase").alias(part), F.col("a").alias(count)), ["lang", part])
    score = F.expr("2000000 * cast(a as decimal(20, 0)) div (l + r)")
    lowest = cuts.groupBy("lang", "phrase").agg(F.min(F.struct(score.alias("score"), "k", "l", "r", "a")).alias("cut"))
    return lowest.select("lang", "phrase", "cut.a", "cut.l", "cut.r", "cut.score")


def collocations(docs: DataFrame, top: int = TOP, **options) -> DataFrame:
    """The ``top`` phrases of each language, by how strongly their parts belong
    together, among the :func:`frequent_phrases` of ``docs``.

    A phrase that lies in a longer one with ``STANDS_FOR`` per cent of its
    occurrences is left to that. Returns ``lang``, ``rank``, ``phrase``, ``a``
    (its occurrences), ``l`` and ``r`` (those of its parts), ``n`` (all words of
    the language) and ``score``; equal scores go by ``a``, then by phrase.
    Repeated documents count each; empty and null texts have no phrases.
    """
    docs = docs.select(*(F.col(c).cast(kind).alias(c) for c, kind in (("doc_id", "bigint"), ("text", "string"), ("lang", "string"))))
    found = stored(frequent_phrases(docs, **options), "phrases")
    sizes = found.where("phrase is null").select("lang", F.col("count").alias("n"))
    phrases = found.where("phrase is not null").select("lang", "phrase", F.col("count").alias("a"), F.split("phrase", " ").alias("w"))
    inner = phrases.where("size(w) > 2").select("lang", "a", "w", F.explode(F.expr("sequence(2, size(w) - 1)")).alias("k"))
    inner = inner.select("lang", "a", "k", "w", F.explode(F.expr("sequence(1, size(w) - k + 1)")).alias("i"))
    longer = inner.groupBy("lang", F.expr("array_join(slice(w, i, k), ' ')").alias("phrase")).agg(F.max("a").alias("longer"))
    scored = _cut_scores(phrases).join(longer, ["lang", "phrase"], "left").where(f"longer is null or 100 * longer < {STANDS_FOR} * a")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
    return best.join(sizes, "lang").select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The strongest phrases of every language in all documents."""
    return collocations(table(spark, folder, "documents"))
