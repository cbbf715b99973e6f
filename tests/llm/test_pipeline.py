"""Every stage of the corpus pipeline on a few texts made up for the tests, with
nulls, repeated rows and columns named like those the stages add."""

from __future__ import annotations

import os
import random
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[2]))

import corpus_pipeline

SCHEMA = "doc_id long, text string, kept string, score double, component_id long, length int"


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    where = str(tmp_path_factory.mktemp("corpus"))
    rng = random.Random(5)
    words = [f"{a}{b}" for a in "bdfgklmnprst" for b in ("an", "el", "ir", "os", "um")]
    text = lambda n: " ".join(rng.choices(words, k=n))
    texts = {i: text(60) + (" vileword" if i % 4 == 0 else "") for i in range(80)}
    texts |= {100: texts[1], 101: texts[2] + " more", 102: text(30) + " " + texts[3], 103: None, 104: "", 105: "one", 106: text(20)}
    question = text(24)
    texts[107] = f"{text(15)} {question} {text(15)}"
    rows = [(i, t, "x", 0.5, 1, 3) for i, t in texts.items()]
    spark.createDataFrame([*rows, rows[6], (None, "no id", None, None, None, None)], SCHEMA).write.parquet(f"{where}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i % 4 == 0)) for i in range(80)], "doc_id long, quality int, toxic int").write.parquet(f"{where}/labels.parquet")
    spark.createDataFrame([(1, question), (2, None)], "item_id long, text string").write.parquet(f"{where}/benchmark.parquet")
    return where


def test_each_stage_drops_what_it_is_for(spark, folder):
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    stages = dict(corpus_pipeline.STAGES)
    ids = lambda df: {r["doc_id"] for r in df.select("doc_id").collect()}
    for name in ("toxicity", "near_copies", "repeats", "benchmark_leaks"):
        result = stages[name](spark, docs, folder)
        assert result.schema.names == docs.columns
        gone = ids(docs) - ids(result)
        expected = {"toxicity": {i for i in range(80) if i % 4 == 0}, "near_copies": {100, 101}, "repeats": {100}, "benchmark_leaks": {107}}[name]
        assert gone == expected, name
        assert stages[name](spark, docs.limit(0), folder).count() == 0


def test_the_whole_pipeline_packs_what_is_left(spark, folder):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    packed = {r["doc_id"] for r in corpus_pipeline.run(spark, folder).collect()}
    assert {1, 2, 3, 102, 103, 105, None} <= packed and not packed & {0, 4, 100, 101, 107}
