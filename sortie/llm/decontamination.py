"""Finds passages of benchmark items in documents, with some words replaced.

A seed is a hash of some words of a short window; a fixed mask says which. The
words that a mask skips may differ, so a replaced word spoils only the windows
that look at it. Every window of items and documents is hashed, and however the
replaced words of a passage lie, some window looks at none of them. Where a seed
matches, the document's words are laid beside the item's and compared one by one.

Long items have long seeds, which everyday phrases seldom hold. Items of a few words
must stand in the document whole and unchanged.

Everything runs as DataFrame expressions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.storage import stored, table

# Items with fewer words than this are sought whole, without replaced words.
LEAST_WORDS = 9
# Word positions that each mask looks at, for items from LEAST_WORDS and from
# LONG_WORDS on. Each set leaves a seed however the replaced words lie.
MASKS = ((0, 1, 2, 3), (0, 1, 2, 4))
LONG_WORDS = 12
LONG_MASKS = ((0, 1, 2, 3, 5, 6), (0, 1, 2, 4, 8, 9), (0, 1, 6, 7, 9, 10), (0, 1, 2, 4, 5, 6))
# A passage is a stretch of so many words, or a whole shorter item, of which at
# least this share stands at its place in the document.
PASSAGE_WORDS = 20
SIMILARITY = 0.8
# Up to so many item seeds travel to every task; more are joined by a shuffle.
BROADCAST_SEEDS = 1_000_000


def words(text: Column) -> Column:
    """Lower-cased words between white space."""
    return F.filter(F.split(F.lower(text), r"[\x20\x09-\x0D]+"), lambda w: w != "")


def masks(n: int) -> tuple[tuple[int, ...], ...]:
    """The masks for items of ``n`` words."""
    if n < LEAST_WORDS:
        return (tuple(range(n)),)
    return MASKS if n < LONG_WORDS else LONG_MASKS


def _seeds(chosen: list[tuple[tuple[int, ...], str]]) -> Column:
    """(word position, seed) of every window of the column ``words`` under each
    mask whose condition holds."""
    windows = (
        f"transform(if({condition} and size(words) > {mask[-1]}, sequence(0, size(words) - {mask[-1] + 1}), array()), "
        f"i -> struct(i as at, xxhash64({sum(1 << p for p in mask)}, {', '.join(f'words[i + {p}]' for p in mask)}) as seed))"
        for mask, condition in chosen
    )
    return F.expr(f"concat({', '.join(windows)})")


def find_passages(docs: DataFrame, items: DataFrame) -> DataFrame:
    """Passages of ``items`` (item_id, text) in ``docs`` (doc_id, text).

    Returns one row per document and item that meet: ``doc_id``, ``item_id``,
    ``first_word`` (where the item's first word would stand in the document, may
    be negative), ``matched_words`` (item words at their place) and
    ``item_words``. Items under nine words are found only unchanged; very short
    ones also occur by chance, which ``item_words`` lets a caller judge. Null and
    empty texts match nothing. Repeated rows change nothing.
    """
    docs = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), F.col("text").cast("string").alias("text"))
    items = stored(items.where("item_id is not null").select("item_id", words(F.col("text")).alias("words")).where(F.size("words") > 0).distinct(), "decontamination")
    # At most LONG_WORDS values; documents are hashed only under masks of some item.
    length = f"least(size(words), {LONG_WORDS})"
    lengths = sorted(r["n"] for r in items.select(F.expr(length).alias("n")).distinct().collect()) or [LONG_WORDS]
    of_items = [(mask, f"{length} = {n}") for n in lengths for mask in masks(n)]
    of_docs = [(mask, "true") for mask in dict.fromkeys(mask for mask, _ in of_items)]
    item_seeds = stored(items.select("item_id", F.size("words").alias("n"), F.explode(_seeds(of_items)).alias("s")).select("item_id", "n", F.col("s.at").alias("item_at"), "s.seed"), "decontamination")
    if item_seeds.count() <= BROADCAST_SEEDS:
        item_seeds = F.broadcast(item_seeds)
    doc_seeds = docs.select("doc_id", words(F.col("text")).alias("words")).select("doc_id", F.explode(_seeds(of_docs)).alias("s")).select("doc_id", "s.at", "s.seed")
    hits = doc_seeds.join(item_seeds, "seed").select("doc_id", "item_id", "n", (F.col("at") - F.col("item_at")).alias("first_word")).distinct()
    hits = stored(hits.groupBy("doc_id").agg(F.collect_list(F.struct("item_id", "n", "first_word")).alias("hits")), "decontamination")

    # Only the words beside the item are kept of a document.
    beside = F.expr("transform(hits, h -> struct(h.item_id, h.first_word, transform(sequence(0, h.n - 1), k -> get(words, h.first_word + k)) as beside))")
    laid = docs.join(hits, "doc_id").select("doc_id", "hits", words(F.col("text")).alias("words")).select("doc_id", F.explode(beside).alias("h")).select("doc_id", "h.*")
    same = F.expr("transform(words, (w, k) -> if(w <=> beside[k], 1, 0))")
    compared = laid.join(items, "item_id").select("doc_id", "item_id", "first_word", F.size("words").alias("item_words"), same.alias("same"))
    stretch = F.expr(f"least(item_words, {PASSAGE_WORDS})")
    best = F.expr("array_max(transform(sequence(0, item_words - stretch), s -> aggregate(slice(same, s + 1, stretch), 0, (a, x) -> a + x)))")
    matched = F.expr("aggregate(same, 0, (a, x) -> a + x)")
    least = F.when(F.col("item_words") < LEAST_WORDS, F.col("item_words")).otherwise(F.ceil(F.col("stretch") * SIMILARITY))
    return (
        compared.withColumn("stretch", stretch).where(best >= least)
        .groupBy("doc_id", "item_id").agg(F.max(F.struct(matched.alias("matched_words"), "first_word", "item_words")).alias("m"))
        .select("doc_id", "item_id", "m.first_word", "m.matched_words", "m.item_words")
    )


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of all benchmark items in all documents."""
    return find_passages(table(spark, folder, "documents"), table(spark, folder, "benchmark"))
