"""Finds licence statements in documents and names their family.

A logistic regression over word n-grams, trained on known statements with words
left out, rates each paragraph that speaks of rights or may hold a statement. Its
``unknown`` class takes ordinary paragraphs and statements of no listed family; how
sure the model must be is calibrated on examples that it has not seen. A named
family is then confirmed by comparing the paragraph with that family's statements.

Everything runs as DataFrame expressions and Spark ML stages.
"""

from __future__ import annotations

import re

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sortie.llm.storage import stored, table

UNKNOWN = "unknown"
_MIT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files (the \"Software\"), "
    "to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or "
    "sell copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions:"
)
_GPL = "it under the terms of the GNU General Public License as published by"
# Usual statements of each licence family: sentences, titles, file headers, the
# openings of the licence texts, whole and as their first line, and SPDX lines.
# The model learns from these.
STATEMENTS = {
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.", "This project is released under the terms of the Apache License 2.0.",
        "Apache License, Version 2.0", "Apache License", "SPDX-License-Identifier: Apache-2.0",
        "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
        "http://www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD": [
        "Distributed under the BSD 3-Clause License.", "Released under the two-clause BSD license.", "BSD 3-Clause License", "BSD 2-Clause License", "License: BSD", "BSD licensed",
        "SPDX-License-Identifier: BSD-3-Clause", "SPDX-License-Identifier: BSD-2-Clause", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
        "Redistribution and use in source and binary forms, with or without",
    ],
    "CC-BY": [
        "Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Creative Commons Attribution 4.0 International", "SPDX-License-Identifier: CC-BY-4.0",
    ],
    "CC-BY-NC": [
        "Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Creative Commons Attribution-NonCommercial 4.0 International", "SPDX-License-Identifier: CC-BY-NC-4.0",
    ],
    "CC-BY-SA": [
        "Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License.",
        "Text available under CC BY-SA 3.0.", "Creative Commons Attribution-ShareAlike 4.0 International", "SPDX-License-Identifier: CC-BY-SA-4.0",
    ],
    "AGPL": [
        "GNU Affero General Public License", "Licensed under AGPLv3", "AGPLv3", "SPDX-License-Identifier: AGPL-3.0-only", "SPDX-License-Identifier: AGPL-3.0-or-later", _GPL.replace("GNU", "GNU Affero"),
    ],
    "CC0": [
        "CC0 1.0 Universal", "Released under CC0", "Licensed under CC0 1.0", "SPDX-License-Identifier: CC0-1.0",
        "To the extent possible under law, the author has waived all copyright and related or neighboring rights to this work.",
    ],
    "EPL": [
        "Eclipse Public License Version 2.0", "Eclipse Public License", "Licensed under EPL 2.0", "SPDX-License-Identifier: EPL-2.0", "SPDX-License-Identifier: EPL-1.0",
        "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",
    ],
    "GPL": [
        "Licensed under GPLv3", "Licensed under GPLv2", "License: GPL", "GPLv2+", "GPLv3+", "GPLv2", "GPLv3",
        "This work is licensed under the GNU General Public License, version 3.", "Distributed under the terms of the GNU GPL, version 2 or later.",
        "GNU General Public License", "SPDX-License-Identifier: GPL-3.0-or-later", "SPDX-License-Identifier: GPL-2.0-only", _GPL,
        f"This program is free software: you can redistribute it and/or modify {_GPL} the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ],
    "ISC": [
        "ISC License", "License: ISC", "ISC licensed", "SPDX-License-Identifier: ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ],
    "LGPL": [
        "GNU Lesser General Public License", "Licensed under LGPLv3", "LGPLv2.1", "LGPLv3", "SPDX-License-Identifier: LGPL-3.0-or-later", "SPDX-License-Identifier: LGPL-2.1-only", _GPL.replace("GNU", "GNU Lesser"),
    ],
    "MIT": [
        "MIT licensed", "License: MIT", "The licence is MIT",
        "Released under the MIT License.", "This software is licensed under the terms of the MIT license.", "The MIT License (MIT)", "MIT License", "SPDX-License-Identifier: MIT",
        _MIT, "Permission is hereby granted, free of charge, to any person obtaining a copy",
    ],
    "MPL-2.0": [
        "This file is subject to the terms of the Mozilla Public License, version 2.0.", "Licensed under the MPL 2.0.", "Mozilla Public License Version 2.0", "SPDX-License-Identifier: MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "This Source Code Form is subject to the terms of the Mozilla Public",
    ],
    "Public-Domain": [
        "Public domain", "This work is in the public domain.", "This is free and unencumbered software released into the public domain.", "SPDX-License-Identifier: Unlicense",
    ],
    "Zlib": [
        "zlib License", "License: zlib", "SPDX-License-Identifier: Zlib",
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages arising from the use of this software.",
    ],
    UNKNOWN: [
        "All rights reserved.", "See the license file for details.", "Copyright by the authors.", "You need a driving license to rent a car.",
        "The license was granted by the city council.", "Licensed under the terms agreed with the publisher.", "This work is protected by copyright law.",
        "Released under a commercial license.", "The terms of this license are secret.", "SPDX-License-Identifier: CC-BY-ND-4.0", "SPDX-License-Identifier: Artistic-2.0",
        "License: see below", "The licence is valid for one year.",
    ],
}


def _hints() -> list[str]:
    """Plain lower-case strings, one of which every mention has: general words, and
    the first three words of each statement that has none of these."""
    hints = ["licen", "copyright", "all rights reserved"]
    for statement in (s.lower() for f in STATEMENTS for s in STATEMENTS[f]):
        if not any(h in statement for h in hints):
            hints.append(" ".join(statement.split()[:3]))
    return hints


HINTS = _hints()
MENTION = "(?i)" + "|".join(map(re.escape, HINTS))
# Ordinary paragraphs that the unknown class learns from, drawn by hash.
ORDINARY = 500
FEATURES = 1 << 14
# Share of a statement's n-grams that a paragraph must hold to confirm it.
CONFIRMED = 0.6


def _needed() -> list[str]:
    """Words without which no paragraph holds enough of any statement to confirm it:
    each statement's n-grams that have none of them are less than that share. Words
    that ordinary paragraphs rarely have come first."""
    frequent = set("a and any as at be by for from in is it its of on or the this that to under you".split())
    needed: list[str] = []
    for statement in (s for f in STATEMENTS if f != UNKNOWN for s in STATEMENTS[f]):
        words = re.findall(r"[^\W_]+", statement.lower())
        ngrams = {tuple(words[i : i + n]) for n in (1, 2, 3) for i in range(len(words) - n + 1)}
        left = {g for g in ngrams if not set(g) & set(needed)}
        while len(left) >= CONFIRMED * len(ngrams):
            rare = lambda w: (w not in frequent and not w.isdigit(), len(w) * sum(w in g for g in left), w)
            needed.append(max({w for g in left for w in g}, key=rare))
            left = {g for g in left if needed[-1] not in g}
    return needed


NEEDED = rf"(?<![\p{{L}}\p{{N}}])(?:{'|'.join(_needed())})(?![\p{{L}}\p{{N}}])"


def with_ngrams(df: DataFrame) -> DataFrame:
    """Adds ``ngrams``: the distinct runs of one to three lower-case words of
    ``text``. The words are a column of their own, so that they are split once."""
    df = df.withColumn("words", F.filter(F.split(F.lower("text"), r"[^\p{L}\p{N}]+"), lambda w: w != ""))
    runs = F.expr("flatten(transform(words, (w, i) -> array(w, concat(w, ' ', get(words, i + 1)), concat(w, ' ', get(words, i + 1), ' ', get(words, i + 2)))))")
    return df.withColumn("ngrams", F.array_distinct(F.array_compact(runs))).drop("words")


def _examples(docs: DataFrame) -> DataFrame:
    """Statements whole, those of four words or more also with each word left out,
    and ordinary paragraphs. What is short names a licence only as a whole, so whole
    statements are always learned from."""
    spark = docs.sparkSession
    families = sorted(STATEMENTS, key=lambda f: (f != UNKNOWN, f))
    known = spark.createDataFrame([(float(k), s) for k, f in enumerate(families) for s in STATEMENTS[f]], "label double, text string")
    without = F.posexplode(F.expr("transform(sequence(-1, if(size(split(text, ' ')) > 3, size(split(text, ' ')) - 1, -1)), k -> array_join(filter(split(text, ' '), (w, i) -> i <> k), ' '))"))
    # Another licence's name without a word can be a family's own name.
    named = [s for f in families[1:] for s in STATEMENTS[f]]
    known = known.select("label", without.alias("cut", "text")).where((F.col("label") > 0) | ~F.col("text").isin(named))
    ordinary = docs.where("text is not null").orderBy(F.xxhash64("doc_id")).limit(ORDINARY).select(F.lit(0.0).alias("label"), F.lit(1).alias("cut"), F.substring_index("text", "\n", 1).alias("text")).where(~F.col("text").rlike(MENTION))
    return with_ngrams(known.union(ordinary)).select("label", "ngrams", ((F.col("cut") > 0) & (F.pmod(F.xxhash64("text"), F.lit(4)) == 0)).alias("held_out"))


def train(docs: DataFrame) -> tuple[PipelineModel, float]:
    """The classifier, and the probability of any listed licence from which a family
    counts: halfway between what unseen unknown examples reach and what unseen
    statements get. Families that word their notices alike share it."""
    examples = stored(_examples(docs).coalesce(1), "licenses")  # some hundred short rows
    hashing = HashingTF(inputCol="ngrams", outputCol="features", numFeatures=FEATURES, binary=True)
    regression = LogisticRegression(family="multinomial", maxIter=60, regParam=1e-3)
    model = PipelineModel([hashing, regression.fit(hashing.transform(examples.where("not held_out")))])
    listed = F.lit(1.0) - F.get(vector_to_array("probability"), F.lit(0))
    rated = model.transform(examples.where("held_out")).groupBy((F.col("label") == 0).alias("unknown")).agg(F.percentile(listed, F.lit(0.95)).alias("high"), F.percentile(listed, F.lit(0.05)).alias("low")).collect()
    high = next((r["high"] for r in rated if r["unknown"]), 0.0)
    low = next((r["low"] for r in rated if not r["unknown"]), 1.0)
    return model, (high + low) / 2


def find_licenses(docs: DataFrame, model: PipelineModel, least: float) -> DataFrame:
    """Paragraphs of ``docs`` (doc_id, text) that speak of rights or hold most of a
    known statement, whatever their words. Only paragraphs that can be neither are not rated.

    Returns ``doc_id``, ``paragraph`` (number of the line, from 0), ``family`` or
    ``unknown``, ``probability`` of the best family, ``similarity`` to its closest
    statement, and ``text``. Null and empty texts have no such paragraph.
    """
    families = sorted(STATEMENTS, key=lambda f: (f != UNKNOWN, f))
    lines = docs.select("doc_id", F.posexplode(F.split("text", "\n")).alias("paragraph", "text"))
    lines = lines.where(F.col("text").rlike(MENTION) | F.lower("text").rlike(NEEDED))
    rated = model.transform(with_ngrams(lines)).withColumn("p", vector_to_array("probability"))
    rated = rated.withColumn("listed", F.lit(1.0) - F.get("p", F.lit(0))).withColumn("p", F.slice("p", 2, len(families) - 1))
    rated = rated.withColumn("probability", F.array_max("p")).withColumn("best", F.get(F.array(*map(F.lit, families[1:])), F.array_position("p", F.col("probability")).cast("int") - 1))
    statements = stored(with_ngrams(docs.sparkSession.createDataFrame([(f, s) for f in families for s in STATEMENTS[f]], "best string, text string").coalesce(1)), "licenses")
    # N-grams that only one family's statements have. What names no licence, such
    # as "SPDX-License-Identifier", confirms none.
    own = statements.select("best", F.explode("ngrams").alias("ngram")).groupBy("ngram").agg(F.min("best").alias("best"), F.max("best").alias("last")).where("best = last")
    own = own.groupBy("best").agg(F.collect_list("ngram").alias("own"))
    # One row a family: a fixed list.
    statements = statements.join(own, "best").groupBy("best").agg(F.collect_list(F.struct("ngrams", F.array_intersect("ngrams", "own").alias("own"))).alias("statements"))
    similarity = F.array_max(F.transform("statements", lambda s: F.when(F.arrays_overlap(s.own, "ngrams"), F.size(F.array_intersect(s.ngrams, F.col("ngrams"))) / F.size(s.ngrams)).otherwise(0.0)))
    # Every row has its family; an inner join would make Spark check that in a
    # filter before the join, which repeats the whole rating word by word.
    compared = rated.join(F.broadcast(statements), "best", "left").withColumn("similarity", similarity)
    family = F.when((F.col("listed") >= least) & (F.col("similarity") >= CONFIRMED), F.col("best")).otherwise(UNKNOWN)
    found = F.struct(F.col("doc_id").cast("bigint").alias("doc_id"), "paragraph", family.alias("family"), "probability", "similarity", "text")
    # A filter on a generated row stays behind the rating instead of repeating it.
    return compared.select(F.inline(F.array(found))).where((F.col("family") != UNKNOWN) | F.col("text").rlike(MENTION))


def license_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Licence statements in all documents."""
    docs = table(spark, folder, "documents").select("doc_id", "text")
    return find_licenses(docs, *train(docs))
