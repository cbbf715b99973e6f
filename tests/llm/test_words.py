"""Periodic runs, source mixtures and phrases against brute force. All texts are
made up for the tests."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest

from sortie.llm import mixing, periodic_runs, phrases

ODD = [None, "", " \n\t\r", "one", "a a a a a", "a a a a a a", "A a A a A a A a A a", "x" * 150, "ä b " * 9, "a\nb\x0ba b\fa\tb a b a b "]
SCHEMA = "doc_id long, text string, lang string, source string, count int, key string, size string, document string"


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_runs(words: list) -> list[tuple[int, int, int]]:
    found = {}
    for period in range(1, len(words) // 4 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end + period - start
            if length >= max(6, 4 * period):
                found.setdefault((start, length), period)  # the smallest period comes first
            start = end + 1
    return sorted((s, n, p) for (s, n), p in found.items())


def test_runs_of_small_alphabets_equal_brute_force():
    rng = np.random.default_rng(4)
    for _ in range(400):
        text = rng.integers(0, rng.integers(1, 4) + 1, rng.integers(1, 60))
        if rng.random() < 0.5:
            text = np.tile(text[:7], 6)[: rng.integers(5, 42)]
        assert sorted(periodic_runs.runs_of(text), key=lambda r: (r[0], r[2])) == brute_force_runs(text.tolist())


def test_runs_and_collapsed_texts(spark):
    rng = random.Random(2)
    texts = [" ".join(rng.choices("abc", k=rng.randint(1, 80))) for _ in range(60)]
    texts += ["Start " + "kept words go round " * 900 + "end", "z " * 40_000, *ODD, texts[0]]
    docs = spark.createDataFrame([(i, t, "en", "s", 1, "k", "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    got = {r["doc_id"]: r for r in periodic_runs.find_runs(docs).collect()}
    digests = {r["doc_id"]: r for r in periodic_runs.run_digests(docs).collect()}
    assert len(got) == len(digests) == len(texts)
    for i, text in enumerate(texts):
        words = words_of(text)
        runs = brute_force_runs(words) if len(words) < 5_000 else [(0, len(words), 1)]
        dropped = {k for s, n, p in runs for k in range(s + p, s + n)}
        collapsed = " ".join(w for k, w in enumerate(words) if k not in dropped)
        assert [tuple(r) for r in got[i]["runs"]] == runs and got[i]["collapsed"] == collapsed
        longest = min(((-n, s, p) for s, n, p in runs), default=None)
        expected = (longest[1], -longest[0], longest[2], -1000 * longest[0] // longest[2]) if longest else (None,) * 4
        assert (digests[i]["start"], digests[i]["length"], digests[i]["period"], digests[i]["exponent_milli"]) == expected
        told = "".join(f"{s},{n},{p}\n" for s, n, p in runs)
        assert digests[i]["runs_sha256"] == hashlib.sha256(told.encode()).hexdigest()
        assert digests[i]["collapsed_sha256"] == hashlib.sha256(collapsed.encode()).hexdigest()
    assert periodic_runs.run_digests(docs.limit(0)).count() == 0


def expected_targets(sizes: dict, weights=(5, 2, 1), share=1.5, most=2.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, (s or "").encode()))
    weight = {s: weights[i % len(weights)] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while True:
        each = left / max(sum(weight[s] for s in open_), 1)
        full = {s for s in open_ if weight[s] * each > most * sizes[s]}
        if not full:
            return target | {s: weight[s] * each for s in open_}
        target |= {s: most * sizes[s] for s in full}
        open_ -= full
        left -= sum(most * sizes[s] for s in full)


@pytest.mark.parametrize("chunk", [1 << 17, 50])
def test_mixture_meets_its_targets(spark, monkeypatch, chunk):
    monkeypatch.setattr(mixing, "CHUNK_ROWS", chunk)
    rng = random.Random(7)
    rows = [(i, " ".join(["w"] * rng.choice([1, 5, 30, 200])), "en", rng.choices(["a", "B", "é", None, "hot"], [1, 2, 3, 2, 12])[0]) for i in range(1_500)]
    rows += [(5_000 + i, t, None, "odd") for i, t in enumerate([None, "", " ", "one"])] + [(7_000, None, None, "empty")] + [(8_000, "same row", None, "a")] * 3
    docs = spark.createDataFrame([(*r, 1, "k", "x", "y") for r in rows], SCHEMA)
    got = mixing.plan_mixture(docs.repartition(5)).collect()
    assert len(got) == len(rows)
    sizes = Counter()
    for _, text, _, source in rows:
        sizes[source] += len(words_of(text))
    targets = expected_targets(sizes)
    taken = Counter()
    for r in got:
        source = r["document"]["source"]
        assert r["size"] == len(words_of(r["document"]["text"])) and r["source_size"] == sizes[source] and 0 <= r["copies"] <= 2
        assert r["target"] == pytest.approx(targets[source])
        taken[source] += r["copies"] * r["size"]
    for source in sizes:
        assert abs(taken[source] - targets[source]) <= 400
    again = mixing.plan_mixture(docs.repartition(2)).collect()
    counts = lambda plan: Counter((r["doc_id"], r["size"], r["copies"]) for r in plan)
    assert counts(again) == counts(got)
    mixed = mixing.mix_documents(docs)
    assert mixed.columns == docs.columns and mixed.count() == sum(r["copies"] for r in got)
    assert mixing.plan_mixture(docs.limit(0)).count() == 0


def brute_force_collocations(rows: list[tuple], top: int, least: int) -> dict:
    counts, sizes = Counter(), Counter()
    for _, text, lang, *_ in rows:
        lang = "und" if lang is None else lang
        text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        sizes[lang] += 0
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", text):
            words = re.findall(r"[^\x20\x09]+", piece)
            sizes[lang] += len(words)
            counts.update((lang, *words[i : i + k]) for k in range(1, 5) for i in range(len(words) - k + 1))
    kept = {p: a for p, a in counts.items() if len(p) > 2 and a >= least}
    covered = Counter()
    for (lang, *w), a in kept.items():
        for k in range(2, len(w)):
            for i in range(len(w) - k + 1):
                covered[lang, *w[i : i + k]] = max(covered[lang, *w[i : i + k]], a)
    found = {}
    for (lang, *w), a in kept.items():
        if 100 * covered[lang, *w] >= 80 * a:
            continue
        cuts = [(2_000_000 * a // (counts[lang, *w[:k]] + counts[lang, *w[k:]]), k) for k in range(1, len(w))]
        score, k = min(cuts)
        found.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), counts[lang, *w[:k]], counts[lang, *w[k:]]))
    return {
        (lang, rank): (phrase.decode(), -a, left, right, sizes[lang], -score)
        for lang, rows in found.items() for rank, (score, a, phrase, left, right) in enumerate(sorted(rows)[:top], 1)
    }


@pytest.mark.parametrize("sample", [2, 10**9])
def test_collocations_equal_brute_force(spark, sample):
    """Also where the sample is empty, so that all phrases are found by expansion."""
    rng = random.Random(11)
    vocabulary = [f"{a}{b}" for a in "bdgkmnprst" for b in ("a", "E", "ü", "ou")]
    fixed = [" ".join(rng.choices(vocabulary, k=rng.randint(2, 5))) for _ in range(12)]
    rows = []
    for i in range(700):
        parts = [rng.choice(fixed) if rng.random() < 0.4 else " \t".join(rng.choices(vocabulary[: rng.choice([6, 40])], k=rng.randint(1, 6))) for _ in range(rng.randint(0, 9))]
        rows.append((i, rng.choice([" ", " ", ", ", "\n", "?"]).join(parts), rng.choice(["en", "de", None, "und"]), "s", 1, "k", "x", "y"))
    rows += [(900 + i, t, "en", "s", 1, "k", "x", "y") for i, t in enumerate(ODD)] + [(7, "Same text again " * 40, "fr", "s", 1, "k", "x", "y")] * 2
    docs = spark.createDataFrame(rows, SCHEMA).repartition(3)
    got = {(r["lang"], r["rank"]): tuple(r)[2:] for r in phrases.collocations(docs, top=60, sample=sample).collect()}
    assert got == brute_force_collocations(rows, 60, 30)
    assert phrases.collocations(docs.limit(0)).count() == 0
