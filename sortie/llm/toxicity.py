"""Toxicity scores from a factorization machine over hashed terms.

Besides a weight per term, the model learns a short vector per term; the dot
product of two terms' vectors is the weight of their meeting in one text. An
insult beside a mention of a group can so weigh more than both alone. Terms enter
the model if they tell toxic texts by themselves or beside another term.

The model is fitted on a bounded sample of labelled texts; every text is scored
whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm import counters, scan
from sortie.llm.storage import stored, table

# At most so many labelled texts are learned from, drawn by a hash of their ids.
TRAINING_ROWS = 20_000
# Terms are hashed into this many buckets; the model keeps the most telling ones.
BUCKETS = 1 << 22
TERMS = 4_096
LEAST_TEXTS = 4
LEAST_APART = 2.0
# Words that tell only beside another one are found among pairs of words at most
# so many different words apart. Pairs are counted by hash first; those whose shares
# lie far apart are then counted one by one.
BESIDE = 16
PAIR_COUNTERS = 1 << 21
PAIR_APART = 5.0
PAIR_TERMS = 1_024
DECAY = 0.2
FACTORS = 8
# A term is a word or the first bytes of a longer word: inflected and compound
# forms share their beginnings.
BEGINNINGS = (5, 7, 9)
THRESHOLD = 0.7

_APART = np.arange(256, dtype=np.uint8)
_APART[[c for c in range(128) if not chr(c).isalnum()]] = 0x20


@dataclass
class Model:
    terms: np.ndarray  # sorted buckets
    bias: float
    weights: np.ndarray
    factors: np.ndarray  # one row a term

    def scores(self, owner: np.ndarray, term: np.ndarray, rows: int) -> np.ndarray:
        """Probabilities of ``rows`` texts from their (text, term) pairs."""
        z = self.bias + np.bincount(owner, self.weights[term], rows)
        for f in self.factors.T:
            z += 0.5 * (np.bincount(owner, f[term], rows) ** 2 - np.bincount(owner, f[term] ** 2, rows))
        return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def _terms(texts: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, rows, text, bucket): each distinct term of each text once."""
    for row, data, offsets in scan.text_runs(texts):
        words = scan.Words(_APART[data], offsets)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        length = words.end - words.start
        hashes, owners = [words.hash], [owner]
        for k in BEGINNINGS:
            longer = length > k
            hashes.append(scan.mix(words.starting(np.minimum(length, k))[longer] + np.uint64(k)))
            owners.append(owner[longer])
        pairs = np.unique(np.concatenate(owners) * BUCKETS + (np.concatenate(hashes) & np.uint64(BUCKETS - 1)).astype(np.int64))
        yield row, len(offsets) - 1, pairs // BUCKETS, pairs % BUCKETS


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Per term the number of toxic and other texts that have it."""
    for batch in batches:
        toxic = np.asarray(batch.column("toxic"))
        for row, _, owner, bucket in _terms(batch.column("text")):
            found, which = np.unique(bucket, return_inverse=True)
            mark = toxic[row + owner]
            yield pa.RecordBatch.from_arrays(
                [pa.array(found), pa.array(np.bincount(which, mark, len(found)).astype(np.int64)), pa.array(np.bincount(which, 1 - mark, len(found)).astype(np.int64))],
                ["term", "toxic", "other"],
            )


def _pairs(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """(row, smaller term, larger term, counter) of words near each other; each
    pair once a text, since only the first place of every word counts."""
    for row, data, offsets in scan.text_runs(texts):
        words = scan.Words(_APART[data], offsets)
        owner = np.repeat(np.arange(len(offsets) - 1), np.diff(words.first))
        bucket = (words.hash & np.uint64(BUCKETS - 1)).astype(np.int64)
        first = np.sort(np.unique(owner * BUCKETS + bucket, return_index=True)[1])
        owner, bucket = owner[first], bucket[first]
        for gap in range(1, BESIDE + 1):
            near = owner[gap:] == owner[:-gap]
            x, y = bucket[gap:][near], bucket[:-gap][near]
            a, b = np.minimum(x, y), np.maximum(x, y)
            counter = scan.mix((a * BUCKETS + b).astype(np.uint64)) & np.uint64(PAIR_COUNTERS - 1)
            yield row + owner[gap:][near], a, b, counter.astype(np.int64)


def _count_pairs(batches: Iterator[pa.RecordBatch]) -> np.ndarray:
    """Texts with the pairs of each counter, first other texts, then toxic ones."""
    counts = np.zeros(2 * PAIR_COUNTERS, np.int64)
    for batch in batches:
        toxic = np.asarray(batch.column("toxic"))
        for row, _, _, counter in _pairs(batch.column("text")):
            np.add.at(counts, toxic[row] * PAIR_COUNTERS + counter, 1)
    return counts


def _apart(toxic, other, totals: dict[int, int]):
    """How far the shares of toxic and of other texts lie apart, in standard
    errors; of two columns or two arrays."""
    n, m = max(totals.get(1, 0), 1), max(totals.get(0, 0), 1)
    a, b = toxic / n, other / m
    return ((a - b) * (a - b) / ((a + 1e-4) / n + (b + 1e-4) / m)) ** 0.5


def _terms_of_pairs(sample: DataFrame, single: DataFrame, totals: dict[int, int]) -> DataFrame:
    """Terms of pairs that tell more than either term does by itself. ``single``
    has each ``term`` with how far ``apart`` it is."""
    other, toxic = counters.summed(sample, _count_pairs, 2 * PAIR_COUNTERS).reshape(2, -1)
    telling = _apart(toxic, other, totals) >= PAIR_APART

    def named(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            mark = np.asarray(batch.column("toxic"))
            for row, a, b, counter in _pairs(batch.column("text")):
                hit = telling[counter]
                yield pa.RecordBatch.from_arrays([pa.array(a[hit]), pa.array(b[hit]), pa.array(mark[row[hit]])], ["a", "b", "toxic"])

    pairs = sample.mapInArrow(named, "a long, b long, toxic long").groupBy("a", "b").agg(F.sum("toxic").alias("toxic"), F.sum(1 - F.col("toxic")).alias("other"))
    pairs = pairs.where(F.col("toxic") + F.col("other") >= LEAST_TEXTS).select("a", "b", _apart(F.col("toxic"), F.col("other"), totals).alias("together")).where(F.col("together") >= PAIR_APART)
    for side in ("a", "b"):
        pairs = pairs.join(single.select(F.col("term").alias(side), F.col("apart").alias(f"{side}_apart")), side)
    more = pairs.where(F.col("together") >= F.greatest("a_apart", "b_apart") + LEAST_APART)
    return more.select(F.explode(F.array("a", "b")).alias("term"), "together").groupBy("term").agg(F.max("together").alias("together")).orderBy(F.desc("together"), "term").limit(PAIR_TERMS)


def _known(terms: np.ndarray, owner: np.ndarray, bucket: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(terms):
        return owner[:0], bucket[:0]
    at = np.minimum(np.searchsorted(terms, bucket), len(terms) - 1)
    known = terms[at] == bucket
    return owner[known], at[known]


def _examples(terms: np.ndarray):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, owner, bucket in _terms(batch.column("text")):
                owner, at = _known(terms, owner, bucket)
                parts = np.split(at.astype(np.int32), np.searchsorted(owner, np.arange(1, rows)))
                yield pa.RecordBatch.from_arrays([batch.column("toxic").slice(row, rows), pa.array([p.tobytes() for p in parts], pa.binary())], ["toxic", "terms"])

    return run


class _Sums:
    """Adds up rows of a matrix, ``take`` naming the row and ``into`` the sum that
    each belongs to."""

    def __init__(self, take: np.ndarray, into: np.ndarray, size: int):
        order = np.argsort(into, kind="stable")
        self.take, self.size = take[order], size
        self.found, self.starts = np.unique(into[order], return_index=True)

    def __call__(self, rows: np.ndarray) -> np.ndarray:
        sums = np.zeros((self.size, rows.shape[1]))
        for k, column in enumerate(np.ascontiguousarray(rows.T)):
            sums[self.found, k] = np.add.reduceat(column[self.take], self.starts)
        return sums


def _fit(terms: np.ndarray, toxic: np.ndarray, owner: np.ndarray, term: np.ndarray, steps: int = 250) -> Model:
    """Minimises the logistic loss with decay by Adam over all examples."""
    n = max(len(toxic), 1)
    share = (toxic.sum() + 0.5) / (n + 1)
    rng = np.random.default_rng(7)
    model = Model(terms, float(np.log(share / (1 - share))), np.zeros(len(terms)), rng.normal(0, 0.01, (len(terms), FACTORS)))
    if not len(term):
        return model
    parameters = np.column_stack([model.weights, model.factors])
    first, second, bias = np.zeros_like(parameters), np.zeros_like(parameters), np.zeros(2)
    over_terms, over_texts = _Sums(term, owner, n), _Sums(owner, term, len(terms))
    for step in range(1, steps + 1):
        factors = parameters[:, 1:]
        sums = over_terms(np.column_stack([parameters, (factors**2).sum(1)]))
        z = model.bias + sums[:, 0] + 0.5 * ((sums[:, 1:-1] ** 2).sum(1) - sums[:, -1])
        error = 1 / (1 + np.exp(-np.clip(z, -30, 30))) - toxic
        gradient = over_texts(np.column_stack([error, error[:, None] * sums[:, 1:-1]]))
        gradient[:, 1:] -= gradient[:, :1] * factors
        gradient = (gradient + DECAY * parameters) / n
        first, second = 0.9 * first + 0.1 * gradient, 0.99 * second + 0.01 * gradient**2
        parameters = parameters - 0.05 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
        g = error.mean()
        bias = 0.9 * bias[0] + 0.1 * g, 0.99 * bias[1] + 0.01 * g * g
        model.bias -= 0.05 * (bias[0] / (1 - 0.9**step)) / (np.sqrt(bias[1] / (1 - 0.99**step)) + 1e-8)
    model.weights, model.factors = parameters[:, 0], parameters[:, 1:]
    return model


def train(docs: DataFrame, labels: DataFrame) -> Model:
    """Learns from the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id,
    toxic 0 or 1) marks, at most ``TRAINING_ROWS`` of them. Without usable labels
    the model gives every text the same score."""
    marked = labels.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("toxic").cast("bigint").alias("toxic")).where("toxic in (0, 1)")
    marked = marked.groupBy("doc_id").agg(F.max("toxic").alias("toxic")).orderBy(F.xxhash64("doc_id"), "doc_id").limit(TRAINING_ROWS)
    # The sample is bounded, so it may travel to every task.
    sample = stored(docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text").join(F.broadcast(marked), "doc_id").select("text", "toxic"), "toxicity")
    totals = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    counted = sample.mapInArrow(_count, "term long, toxic long, other long").groupBy("term").agg(F.sum("toxic").alias("toxic"), F.sum("other").alias("other"))
    single = stored(counted.where(F.col("toxic") + F.col("other") >= LEAST_TEXTS).select("term", _apart(F.col("toxic"), F.col("other"), totals).alias("apart")), "toxicity")
    alone = single.where(F.col("apart") >= LEAST_APART).orderBy(F.desc("apart"), "term").limit(TERMS)
    chosen = alone.select("term").union(_terms_of_pairs(sample, single, totals).select("term")).distinct()
    terms = np.sort(np.array([r["term"] for r in chosen.collect()], np.int64))
    examples = sample.mapInArrow(_examples(terms), "toxic long, terms binary").toArrow()
    parts = [np.frombuffer(t, np.int32) for t in examples["terms"].to_pylist()]
    owner = np.repeat(np.arange(len(parts)), [len(p) for p in parts])
    term = np.concatenate(parts).astype(np.int64) if parts else np.zeros(0, np.int64)
    return _fit(terms, np.array(examples["toxic"].to_pylist(), float), owner, term)


def score(docs: DataFrame, model: Model) -> DataFrame:
    """``docs`` (doc_id, text) as (doc_id, score), the score from 0 to 1. A null
    or empty text gets the score of a text without telling terms."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, rows, owner, bucket in _terms(batch.column("text")):
                owner, at = _known(model.terms, owner, bucket)
                yield pa.RecordBatch.from_arrays([batch.column("doc_id").slice(row, rows), pa.array(model.scores(owner, at, rows))], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(run, "doc_id long, score double")


def _third(doc_id: str = "doc_id"):
    return F.crc32(F.col(doc_id).cast("string")) % 3


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores every document; a third of the ids, drawn by hash, is held out
    from learning so that the scores of their labelled texts can be judged."""
    docs = table(spark, folder, "documents")
    model = train(docs, table(spark, folder, "labels").where(_third() != 1))
    return score(docs, model).select(
        "doc_id", F.coalesce(_third() == 1, F.lit(False)).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted")
    )
