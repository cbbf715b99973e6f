"""Mixes documents of several sources so that each source gives a wanted share
of the words.

Within a source, documents are taken by systematic sampling: each is expected
some number of times, these numbers are summed up along a fixed order, one random
offset is added, and a document is taken once for every whole number that the sum
passes at it. Documents go in order of their size, so that long and short ones
are taken alike and the words taken come close to the target.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sortie.llm.storage import stored, table
from sortie.operators.ordered import chunk_prefix

# Expected copies are counted in these parts of one, so that sums are exact.
ONE = 1 << 24
# Documents of one source and like size are ordered in chunks of about so many.
CHUNK_ROWS = 1 << 17
# Bands of like sizes: so many for each doubling.
BANDS = 8


def word_count(text: str | Column) -> Column:
    """Number of words between white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycled_weights(sources: DataFrame, weights: Sequence[float]) -> DataFrame:
    """``sources`` (source, ...) with a ``weight`` each: the weights in turn, by
    source name in code point order, null last."""
    row = F.monotonically_increasing_id()  # the partition, and 33 bits for the row in it
    placed = stored(sources.orderBy(F.asc_nulls_last("source")).withColumn("row", row), "mixing")
    part = F.shiftright("row", 33)
    sizes = placed.groupBy(part.alias("part")).agg(F.count("*").alias("n"))
    before = F.coalesce(F.sum("n").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    starts = sizes.select("part", before.alias("before"))
    number = (F.col("before") + F.col("row").bitwiseAND((1 << 33) - 1)) % len(weights)
    weight = F.get(F.array(*[F.lit(float(w)) for w in weights]), number.cast("int"))
    return placed.withColumn("part", part).join(starts, "part").withColumn("weight", weight).drop("part", "row", "before")


def source_targets(sources: DataFrame, share: float, most: float) -> DataFrame:
    """Adds ``target`` to ``sources`` (source, source_size, weight): ``share``
    times all words, dealt by weight. A source gives ``most`` times its words at
    most; what it cannot give goes to the others by weight, until all can."""
    limit = F.col("source_size") * F.lit(float(most))
    level, known = 0.0, -1
    while True:
        # What a weight of one gets when the sources full at the last level stay so.
        full = limit <= F.col("weight") * F.lit(level)
        n, words, given, weight = sources.agg(F.count_if(full), F.sum("source_size"), F.sum(F.when(full, limit)), F.sum(F.when(~full, F.col("weight")))).first()
        if n == known or not weight:
            break
        level, known = (share * words - (given or 0)) / weight, n
    return sources.withColumn("target", F.least(limit, F.col("weight") * F.lit(level)))


def plan_mixture(docs: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0, seed: int = 0) -> DataFrame:
    """How often a mixture takes each of ``docs`` (doc_id, text, source).

    The mixture has ``share`` times the words of all documents. Sources get
    ``weights`` in turn by name, null being a source of its own that comes last,
    and give no more than ``most`` times their words. Returns one row per row of
    ``docs``: ``doc_id``, ``size`` (words; 0 for null), ``source_size``,
    ``target`` (both of its source), ``copies`` (at most ``most``, rounded up)
    and ``document``, the whole row. The result depends on the rows and ``seed``
    alone; repeated rows count each.
    """
    sized = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("source").cast("string").alias("source"), word_count(F.col("text").cast("string")).alias("size"), F.struct("*").alias("document"))
    sources = stored(sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("n")), "mixing")
    planned = source_targets(stored(cycled_weights(sources, weights), "mixing"), share, most)
    expected = F.when(F.col("source_size") > 0, F.round(F.col("target") / F.col("source_size") * ONE)).otherwise(0).cast("long")
    planned = planned.select(F.col("source").alias("of"), "source_size", "target", expected.alias("expected"), F.expr(f"n div {CHUNK_ROWS} + 1").alias("chunks"))
    placed = sized.join(planned, F.col("source").eqNullSafe(F.col("of")))
    # Ordered by bands of like size; a large source's band is cut by hash.
    band = F.floor(F.log2(F.col("size") + 1) * BANDS).cast("long")
    chunk = band * F.col("chunks") + F.pmod(F.xxhash64("doc_id", "size"), F.col("chunks"))
    placed = placed.withColumn("chunk", chunk).withColumn("source", F.struct("of"))
    sums = placed.groupBy("source", "chunk").agg(F.sum("expected").alias("sum"))
    before = chunk_prefix(sums, ["source"], "chunk", "sum", "before", "sum").select("source", "chunk", "before")
    here = F.sum("expected").over(Window.partitionBy("source", "chunk").orderBy("size", "doc_id").rowsBetween(Window.unboundedPreceding, Window.currentRow))
    offset = F.pmod(F.xxhash64(F.lit(seed), F.col("source.of")), F.lit(ONE))
    passed = F.col("before") + F.col("here") + offset
    copies = F.shiftright(passed, 24) - F.shiftright(passed - F.col("expected"), 24)
    return placed.withColumn("here", here).join(before, ["source", "chunk"]).select("doc_id", "size", "source_size", "target", copies.alias("copies"), "document")


def mix_documents(docs: DataFrame, **options) -> DataFrame:
    """The mixture itself: rows of ``docs``, each as often as :func:`plan_mixture`
    takes it."""
    taken = plan_mixture(docs, **options).where("copies > 0")
    return taken.select("document", F.explode(F.expr("sequence(1, copies)"))).select("document.*")


def mixture_shares(spark: SparkSession, folder: str) -> DataFrame:
    """How many words a mixture of all documents takes of each."""
    return plan_mixture(table(spark, folder, "documents")).select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"))
