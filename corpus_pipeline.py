"""From raw documents to packed training sequences: drops toxic documents, near
copies, repeated passages and benchmark leaks, then packs what is left."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm import decontamination, ngram_join, packing, repeats, toxicity
from sortie.llm.storage import stored, table


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents that score below the toxicity threshold."""
    model = toxicity.train(docs, table(spark, folder, "labels"))
    toxic = toxicity.score(docs, model).where(F.col("score") >= toxicity.THRESHOLD).select("doc_id")
    return docs.join(toxic, "doc_id", "left_anti").select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    copies = ngram_join.similar_documents(docs).where("doc_id <> component_id").select("doc_id")
    return docs.join(copies, "doc_id", "left_anti").select(docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cuts passages that an earlier document has, and drops documents of which
    nothing is left."""
    cut = repeats.remove_repeats(docs, characters=True).where("n_removed > 0").select("doc_id", F.col("kept").cast("string").alias("kept"))
    # Columns go by table, since documents may have any others.
    kept = F.col("cut.kept")
    left = docs.alias("docs").join(cut.dropDuplicates(["doc_id"]).alias("cut"), F.col("docs.doc_id") == F.col("cut.doc_id"), "left")
    changed = {"text": kept, "n_chars": F.length(kept)}
    column = lambda c: F.col(f"docs.`{c}`")
    columns = [F.coalesce(changed[c], column(c)).alias(c) if c in changed else column(c) for c in docs.columns]
    return left.where(kept.isNull() | (kept != "")).select(*columns)


def drop_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keeps documents without passages of the benchmark. Items under five words
    occur in clean texts by chance and drop nothing."""
    leaks = decontamination.find_passages(docs, table(spark, folder, "benchmark")).where("item_words >= 5").select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Packed token sequences, one row per piece of a document."""
    return packing.pack_documents(docs, os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_copies", drop_near_copies),
    ("repeats", cut_repeats),
    ("benchmark_leaks", drop_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Applies all stages to the ``documents`` table of a data folder."""
    docs = table(spark, folder, "documents")
    for name, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, folder), f"pipeline_{name}")
    return STAGES[-1][1](spark, docs, folder)
