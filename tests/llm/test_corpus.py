"""Corpus operators against brute force, exact round trips and held-out
accuracy. All texts, vectors and chat turns are made up for the tests."""

from __future__ import annotations

import itertools
import math
import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest

from sortie.llm import chat, components, decontamination, embeddings, language_model, licenses, ngram_join, packing, repeats, suffix_array, token_store, tokens, toxicity

WORDS = [f"{a}{b}{c}" for a in ("ka", "lo", "mi", "ru") for b in ("s", "t", "nd") for c in ("a", "er", "ing", "ü")]
ODD = [None, "", " \n\t", "one", "One two  three", "x" * 150, "ä" * 130]


def corpus(n: int = 60, seed: int = 3) -> list[tuple]:
    """Random texts with exact and near copies, a shared passage, one very long
    text and odd rows; extra columns clash with names the operators use."""
    rng = random.Random(seed)
    texts = [" ".join(rng.choices(WORDS, k=rng.randint(5, 90))) for _ in range(n)]
    for i in range(0, n, 6):
        words = texts[i].split()
        words[rng.randrange(len(words))] = "changed"
        texts += [texts[i], " ".join(words), " ".join(words[:-1])]
    passage = " ".join(rng.choices(WORDS, k=40))
    texts += [f"{t} {passage}" for t in texts[:5]] + [" ".join(rng.choices(WORDS, k=9_000))] + ODD
    return [(i * 3, t, i % 2, "a") for i, t in enumerate(texts)]


SCHEMA = "doc_id long, text string, count int, block string"


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(corpus(), SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def tokens_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def vocabulary(name: str) -> str:
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def least_reachable(nodes: list[int], edges: list[tuple[int, int]]) -> dict[int, int]:
    label = {n: n for n in nodes}
    while True:
        before = dict(label)
        for a, b in edges:
            label[a] = label[b] = min(label[a], label[b])
        if label == before:
            return label


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (None, 3)]
    got = {r["node"]: r["component"] for r in components.components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {i: 0 for i in range(41)} | {i: 100 for i in range(100, 130)}


def test_similar_documents_equal_brute_force(docs, empty):
    sets = {}
    for doc, text, *_ in corpus():
        w = tokens_of(text)
        sets[doc] = {tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} if w else set()
    links = [(a, b) for a in sets for b in sets if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b])]
    expected = least_reachable(list(sets), links)
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in ngram_join.similar_documents(docs).collect()}
    assert got == {d: (len(sets[d]), expected[d]) for d in sets}
    assert ngram_join.similar_documents(empty).count() == 0


def test_recurring_phrases_alone_make_no_candidates(spark):
    rng = random.Random(12)
    phrases = [" ".join(rng.choices(WORDS, k=12)) for _ in range(40)]
    texts = [" ".join(f"{rng.choice(phrases)} own{i}a{k} own{i}b{k}" for k in range(8)) for i in range(300)]
    docs = spark.createDataFrame([*enumerate(texts), (300, texts[0] + " more")], "doc_id long, text string")
    groups = [r["candidates"] for r in ngram_join.candidate_groups(docs).collect()]
    # Only the text and its longer copy, and few that share a counter by chance.
    assert 2 <= len(groups) <= 12


def test_long_texts_with_a_passage_in_common_make_no_candidates(spark):
    # Made-up texts, each of which has a passage from the text before it.
    own = [[f"w{i}x{k}" for k in range(400)] for i in range(60)]
    texts = [" ".join(own[i] + own[i - 1][:20]) for i in range(60)]
    docs = spark.createDataFrame([*enumerate(texts), (60, texts[0] + " more")], "doc_id long, text string")
    assert ngram_join.candidate_groups(docs).count() == 2


def test_candidates_take_two_passes_over_the_texts(spark, docs):
    classes, rows = ngram_join._described(docs)[1].persist(), docs.count()
    read = spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(len(batch))
            yield batch

    assert ngram_join.candidate_groups(docs.mapInArrow(counted, SCHEMA), classes).count()
    assert read.value == 2 * rows  # one counts shingles, one takes the prefixes


def test_shared_shingles_are_found_across_batches():
    rows = sorted(random.Random(4).choices([(s, i) for s in range(-9, 9) for i in range(3)], k=60))
    expected = sorted({r for r in rows if len({i for s, i in rows if s == r[0]}) > 1})
    for size in (1, 2, 7, 60):
        cuts = [rows[k : k + size] for k in range(0, len(rows), size)]
        found = ngram_join._shared(pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*cut)], ["shingle", "set_id"]) for cut in cuts)
        assert [tuple(r.values()) for batch in found for r in batch.to_pylist()] == expected


def test_sketches_rule_out_no_similar_pair():
    rng = np.random.default_rng(8)
    sets = []
    for n in (1, 3, 60, 125, 130, 1000, 1030, 9000):
        base = rng.integers(0, 2**63, n, dtype=np.uint64)
        sets += [np.unique(np.concatenate([base[rng.random(n) >= lost], rng.integers(0, 2**63, n // 20 + 1, dtype=np.uint64)])) for lost in (0, 0.02, 0.05, 0.1, 0.15, 0.5)]
    sketches, size = [ngram_join._sketch(s) for s in sets] * 2, np.array([len(s) for s in sets] * 2)
    x, y = ngram_join.possible_links(np.repeat([4, -7], len(sets)), size, sketches)
    reached = least_reachable(list(range(len(size))), list(zip(x.tolist(), y.tolist())))
    similar = [(i, j) for i in range(len(sets)) for j in range(i) if 100 * len(np.intersect1d(sets[i], sets[j])) >= 80 * len(np.union1d(sets[i], sets[j]))]
    assert len(similar) > 20 and all(reached[i + k] == reached[j + k] for i, j in similar for k in (0, len(sets)))
    assert not any(i < len(sets) <= j for i, j in zip(x, y))


def test_links_of_a_large_group_connect_what_pairs_connect():
    rng = np.random.default_rng(5)
    base = rng.integers(0, 2**63, 120, dtype=np.uint64)
    sets = [np.unique(np.concatenate([base[rng.random(120) > rng.choice([0.02, 0.1, 0.2])], rng.integers(0, 2**63, 6, dtype=np.uint64)])) for _ in range(150)]
    similar = lambda a, b: 100 * len(np.intersect1d(a, b)) >= 80 * len(np.union1d(a, b))
    links = [(i, j) for i in range(150) for j in range(i) if similar(sets[i], sets[j])]
    assert least_reachable(list(range(150)), ngram_join.similar_links(sets)) == least_reachable(list(range(150)), links)


def test_suffix_array_equals_sorting():
    rng = np.random.default_rng(1)
    for _ in range(300):
        text = rng.integers(0, rng.integers(1, 5) + 1, rng.integers(0, 40))
        assert suffix_array.suffix_array(text).tolist() == sorted(range(len(text)), key=lambda i: text[i:].tolist())


def test_repeats_equal_brute_force(docs, empty):
    seen, expected = set(), {}
    for doc, text, *_ in corpus():
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - 99):
            if data[i : i + 100] in seen:
                gone[i : i + 100] = b"\1" * 100
            seen.add(data[i : i + 100])
        expected[doc] = (len(data), sum(gone), len(re.findall(b"\1+", gone)), bytes(b for b, g in zip(data, gone) if not g))
    got = {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], bytes(r["kept"])) for r in repeats.remove_repeats(docs).collect()}
    assert got == expected
    assert all(bytes(r["kept"]).decode() is not None for r in repeats.remove_repeats(docs, characters=True).collect())
    assert repeats.remove_repeats(empty).count() == 0


def test_passages_with_replaced_words_are_found(spark, docs, empty):
    rng = random.Random(9)
    item = [f"{w}{i}" for i, w in enumerate(rng.choices(WORDS, k=30))]
    changed = [w if i % 11 else "other" for i, w in enumerate(item)]
    leaks = spark.createDataFrame([(1, "before " + " ".join(item) + " after"), (2, " ".join(changed)), (3, " ".join(item[:8])), (4, None)], "doc_id long, text string")
    items = spark.createDataFrame([(5, " ".join(item)), (6, "too short"), (7, None), (None, "x")], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"], r["first_word"], r["matched_words"]) for r in decontamination.find_passages(leaks, items).collect()}
    assert found == {(1, 5, 1, 30), (2, 5, 0, 27)}
    assert decontamination.find_passages(docs, items).count() == decontamination.find_passages(empty, items).count() == 0


def test_every_accepted_replacement_leaves_a_seed():
    for n in range(decontamination.LEAST_WORDS, decontamination.PASSAGE_WORDS + 1):
        windows = [{i + p for p in mask} for mask in decontamination.masks(n) for i in range(n - mask[-1])]
        for replaced in itertools.combinations(range(n), n - math.ceil(n * decontamination.SIMILARITY)):
            assert any(w.isdisjoint(replaced) for w in windows), (n, replaced)


def test_passages_equal_brute_force(spark):
    rng = random.Random(21)
    items = [[rng.choice(WORDS) for _ in range(n)] for n in (1, 2, 3, 5, 8, 9, 10, 11, 12, 15, 20, 26)]
    texts = []
    for _ in range(60):
        words = rng.choices(WORDS, k=rng.randint(0, 12))
        for item in rng.sample(items, 2):
            words += [w if rng.random() > 0.15 else "other" for w in item] + rng.choices(WORDS, k=3)
        texts.append(words)

    def found(words: list[str], item: list[str]) -> bool:
        n, part = len(item), min(len(item), 20)
        least = n if n < 9 else math.ceil(part * 0.8)
        for at in range(-n + 1, len(words)):
            same = [0 <= at + k < len(words) and words[at + k] == w for k, w in enumerate(item)]
            if any(sum(same[s : s + part]) >= least for s in range(n - part + 1)):
                return True
        return False

    expected = {(d, i) for d, words in enumerate(texts) for i, item in enumerate(items) if found(words, item)}
    docs = spark.createDataFrame([(d, " ".join(words)) for d, words in enumerate(texts)] * 2, "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in enumerate(items)] * 2, "item_id long, text string")
    rows = [(r["doc_id"], r["item_id"]) for r in decontamination.find_passages(docs, benchmark).collect()]
    assert len(rows) == len(set(rows)) and set(rows) == expected
    assert {i for _, i in rows} == set(range(len(items)))


def test_short_and_much_changed_items_are_found_at_any_place(spark):
    item = [f"{w}{i}" for i, w in enumerate(WORDS[:15])]
    changed = [w if i % 4 != 3 else "other" for i, w in enumerate(item)]
    items = spark.createDataFrame([(1, " ".join(item)), (2, " ".join(WORDS[20:29]))], "item_id long, text string")
    leaks = [(k, " ".join(["before"] * k + words)) for k in range(2) for words in (changed + WORDS[20:29],)]
    found = {(r["doc_id"], r["item_id"], r["matched_words"]) for r in decontamination.find_passages(spark.createDataFrame(leaks, "doc_id long, text string"), items).collect()}
    assert found == {(k, i, n) for k in range(2) for i, n in ((1, 12), (2, 9))}


def test_toxic_words_are_learned(spark, empty):
    rng = random.Random(4)
    rows = [(i, " ".join(rng.choices(WORDS, k=30) + (["vile", "rotten"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(400)]
    data = spark.createDataFrame([*rows, (1_000, None, 0), (1_001, "", None)], "doc_id long, text string, toxic int")
    model = toxicity.train(data.where("doc_id < 300"), data)
    scores = {r["doc_id"]: r["score"] for r in toxicity.score(data, model).collect()}
    held_out = rows[300:]
    assert sum((scores[d] >= 0.7) == bool(y) for d, _, y in held_out) >= 0.95 * len(held_out)
    assert scores[1_000] == scores[1_001] < 0.7
    assert toxicity.score(empty, toxicity.train(empty, data)).count() == 0


def test_pairs_of_harmless_words_are_learned(spark):
    rng = random.Random(14)
    # Every word is as frequent in toxic texts as in others; only pairs tell.
    left, right = ("stupid", "lazy"), ("northerners", "gardeners")
    rows = []
    for i in range(1_000):
        a, b = rng.randrange(2), rng.randrange(2)
        words = rng.choices(WORDS, k=20)
        words.insert(rng.randrange(20), left[a])
        words.insert(rng.randrange(20), right[b])
        rows.append((i, " ".join(words), int(a == b)))
    data = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train(data.where("doc_id < 700"), data)

    def accuracy() -> float:
        scores = {r["doc_id"]: r["score"] for r in toxicity.score(data.where("doc_id >= 700"), model).collect()}
        return sum((scores[i] >= 0.5) == bool(y) for i, _, y in rows[700:]) / 300

    assert accuracy() >= 0.9
    model.factors = np.zeros_like(model.factors)
    assert accuracy() < 0.65


def test_every_token_is_packed_once(docs, empty):
    pieces = packing.pack_documents(docs, vocabulary("byte_bpe_50k.json")).toPandas()
    total = pieces.groupby("doc_id").agg(placed=("length", "sum"), tokens=("doc_tokens", "first"))
    assert len(total) == len(corpus()) and (total.placed == total.tokens).all()
    for _, sequence in pieces.groupby("sequence_id"):
        sequence = sequence.sort_values("offset")
        assert sequence.length.sum() <= packing.SEQUENCE_TOKENS
        assert (sequence.offset == sequence.length.cumsum() - sequence.length).all()
    assert packing.pack_documents(empty, vocabulary("byte_bpe_50k.json")).count() == 0


def test_fill_finds_the_closest_sum():
    rng = random.Random(2)
    for _ in range(200):
        counts = {rng.randint(1, 30): rng.randint(1, 3) for _ in range(4)}
        room = rng.randint(0, 60)
        sums = {0}
        for length, n in counts.items():
            sums |= {s + k * length for s in sums for k in range(n + 1)}
        chosen = packing.fill(counts, room)
        assert sum(chosen) == max(s for s in sums if s <= room)
        assert all(chosen.count(length) <= counts[length] for length in chosen)


def test_token_shards_give_back_every_row(docs, empty, tmp_path):
    from tokenizers import Tokenizer

    path = vocabulary("word_bpe_49k.json")
    shards = token_store.write_tokens(docs, path, str(tmp_path))
    got = {r["doc_id"]: (r["start"], r["n_tokens"], r["ids_crc32"]) for r in token_store.read_tokens(shards).collect()}
    tokenizer, at, expected = Tokenizer.from_file(path), 0, {}
    for doc, text, *_ in corpus():
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        expected[doc] = (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)
    assert got == expected
    with open(shards.first()["path"], "rb") as f:
        assert token_store.Shard(f.read()).get(-5) is None
    assert token_store.read_tokens(token_store.write_tokens(empty, path, str(tmp_path))).count() == 0


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_added_tokens_in_texts_are_encoded_as_one_id(name):
    import pyarrow as pa
    from tokenizers import Tokenizer

    # End marks inside texts, made up for the test.
    texts = ["one two", "one<|endoftext|>two", "<|startoftext|> a", "<|endof", "text|>", "b <|endoftext|>", None]
    tokenizer = Tokenizer.from_file(vocabulary(name))
    expected = [tokenizer.encode(t or "", add_special_tokens=False).ids for t in texts]
    assert [ids.tolist() for ids in tokens.Encoder(vocabulary(name)).documents(pa.array(texts))] == expected


def test_near_vectors_equal_brute_force(spark):
    rng = np.random.default_rng(8)
    base = rng.normal(size=(30, 16))
    x = np.concatenate([base, base[:10] + rng.normal(scale=0.15, size=(10, 16)), base[:5]])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    odd = [(100, None), (101, []), (102, [0.0] * 16), (103, [float("nan")] * 16), (104, [None] * 16), (105, [1.0, 2.0])]
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    near = unit @ unit.T >= 0.95
    component = least_reachable([*range(len(x))], [(i, j) for i in range(len(x)) for j in range(i) if near[i, j]])
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in embeddings.near_duplicates(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    assert got == {i: (int(near[i].sum()) - 1, component[i]) for i in range(len(x))} | {i: (0, i) for i, _ in odd}
    assert embeddings.near_duplicates(spark.createDataFrame([], "vec_id long, embedding array<double>")).count() == 0


def test_conversations_survive_formatting(spark):
    texts = ["</s>[INST] ok [/INST]", "<\\s>", "</\\s>", "a\nb", "", None, "\\n <s>"]
    rows = [(1, i, "assistant" if i % 2 else "user", t) for i, t in enumerate(texts)] + [(2, 0, "user", "hi"), (3, None, None, None)]
    examples = chat.format_conversations(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string"))
    got = {r["conv_id"]: r for r in chat.read_conversations(examples).collect()}
    assert [(t["role"], t["text"]) for t in got[1]["turns"]] == [("assistant" if i % 2 else "user", t or "") for i, t in enumerate(texts)]
    assert got[1]["replies"] == [t or "" for t in texts[1::2]] and got[2]["replies"] == []
    assert [tuple(t) for t in got[3]["turns"]] == [("", "")]


def test_language_model_beats_its_base_on_unseen_texts(spark, empty):
    from pyspark.sql import functions as F

    rng = random.Random(6)
    follow = {w: rng.sample(WORDS, 2) for w in WORDS[:12]}

    def text() -> str:
        words = ["ka"]
        for _ in range(60):
            words.append(rng.choice(follow.get(words[-1], WORDS[:12])))
        return " ".join(words)

    data = spark.createDataFrame([(i, text()) for i in range(200)] + [(500, None), (501, "")], "doc_id long, text string")
    scored = language_model.score_texts(data, F.col("doc_id") % 5 != 0)
    rows = {r["doc_id"]: r for r in scored.collect()}
    unseen = [r for r in rows.values() if not r["learned"] and r["n_tokens"] > 1]
    assert sum(r["score"] for r in unseen) > 0.8 * sum(r["base_score"] for r in unseen)
    assert rows[500]["n_tokens"] == rows[501]["n_tokens"] == 1 and rows[500]["score"] == rows[501]["score"] < 0
    assert language_model.score_texts(empty, F.lit(True)).count() == 0


def test_every_preceding_word_predicts_the_next(spark):
    from pyspark.sql import functions as F

    rng = random.Random(7)
    # 600 word pairs, each far below a hundredth of all words.
    data = spark.createDataFrame([(i, " ".join(f"le{k} ri{k}" for k in rng.choices(range(600), k=30))) for i in range(400)], "doc_id long, text string")
    rows = [r for r in language_model.score_texts(data, F.col("doc_id") % 5 != 0).collect() if not r["learned"]]
    # Half of the words follow from the one before.
    assert sum(r["score"] for r in rows) > 0.65 * sum(r["base_score"] for r in rows)


def test_licence_families_are_named(spark, docs):
    lines = {1: "This software is licensed under the terms of the MIT license", 2: "Licensed under the Apache License, Version 2.0", 3: "We sell fishing licences.", 4: None}
    texts = spark.createDataFrame([(k, None if v is None else f"kasa\n{v}\nloter") for k, v in lines.items()], "doc_id long, text string")
    model = licenses.train(docs)
    found = {r["doc_id"]: (r["paragraph"], r["family"]) for r in licenses.find_licenses(texts, *model).collect()}
    assert found == {1: (1, "MIT"), 2: (1, "Apache-2.0"), 3: (1, "unknown")}


def test_statements_without_their_usual_words_are_found(spark, docs):
    # Made-up notices that begin in the middle of a statement.
    texts = spark.createDataFrame([(1, "is hereby granted, free of charge, to any person obtaining a copy"), (2, "The sun rises.")], "doc_id long, text string")
    assert not any(h in r["text"].lower() for r in texts.collect() for h in licenses.HINTS)
    assert [(r["doc_id"], r["family"]) for r in licenses.find_licenses(texts, *licenses.train(docs)).collect()] == [(1, "MIT")]


def test_common_notices_are_named(spark, docs):
    notices = [
        ("The MIT License (MIT)", "MIT"), ("// SPDX-License-Identifier: MIT", "MIT"), (licenses.STATEMENTS["MIT"][5], "MIT"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy", "MIT"),
        (" * it under the terms of the GNU General Public License as published by", "GPL"),
        ("This program is free software; you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation; either version 2 of the License, or (at your option) any later version.", "GPL"),
        ("# SPDX-License-Identifier: GPL-2.0-or-later", "GPL"), ("# SPDX-License-Identifier: Apache-2.0", "Apache-2.0"),
        ('Licensed under the Apache License, Version 2.0 (the "License");', "Apache-2.0"),
        ("Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:", "BSD"),
        ("SPDX-License-Identifier: BSD-3-Clause", "BSD"), ("This Source Code Form is subject to the terms of the Mozilla Public", "MPL-2.0"),
        ("SPDX-License-Identifier: CC-BY-SA-4.0", "CC-BY-SA"), ("SPDX-License-Identifier: Artistic-2.0", "unknown"),
        ("MIT licensed", "MIT"), ("The licence is MIT", "MIT"), ("Licensed under GPLv3", "GPL"), ("License: BSD", "BSD"), ("GPLv2+", "GPL"),
        ("Text available under CC BY-SA 3.0", "CC-BY-SA"), ("Released under CC0 by its authors.", "CC0"), ("The map is in the public domain.", "Public-Domain"),
        ("SPDX-License-Identifier: AGPL-3.0-only", "AGPL"), ("SPDX-License-Identifier: ISC", "ISC"), ("zlib License", "Zlib"), ("Eclipse Public License - v 2.0", "EPL"),
        ("it under the terms of the GNU Lesser General Public License as published by", "LGPL"), ("All rights reserved by the city.", "unknown"),
    ]
    texts = spark.createDataFrame([(k, text) for k, (text, _) in enumerate(notices)], "doc_id long, text string")
    found = {r["text"]: r["family"] for r in licenses.find_licenses(texts, *licenses.train(docs)).collect()}
    assert found == dict(notices)
