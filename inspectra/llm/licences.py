"""Licence statements in texts and the licence family that each one names.

A text is read line by line, and since notices are often wrapped, also in runs
of neighbouring lines joined by a space. Those with a legal cue
word go to a logistic regression over sparse word n-grams, trained on variations
of published notices and on legal prose that grants nothing. Its probability is
trusted only above a threshold calibrated on held-out variations, and only if
the line or run also holds most of one of the family's notices, with the
licence's name whole and no word beside it that makes it another licence
(*Lesser*, *ShareAlike*) or denies it; a statement that fails either test is ``unknown``: a licence may apply, but not a named one.

Everything runs in built-in and MLlib expressions.

Defined results for odd input: null and empty texts have no statements; repeated
rows each give theirs; an empty table gives an empty result. Only the id and text
columns are read.
"""

from __future__ import annotations

import random
import re
from dataclasses import dataclass

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from inspectra.llm.quality import once

CUES = r"\b(licen[cs]\w*|copyright\w*|spdx\w*|warrant(y|ies)|permission|redistribut\w*|public\W+domain|all\W+rights\W+reserved)\b"
CUE = f"(?i){CUES}"
#: A cue that begins in the first of several lines.
CUE_IN_FIRST_LINE = rf"(?i)\A[^\n]*{CUES}"

#: Sentences by which published licences are stated, by family. A statement must hold the parts in brackets as they are.
SENTENCES = {
    "apache-2.0": [
        "Licensed under the [Apache License], Version [2.0]",
        "you may not use this file except in compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/[LICENSE-2.0]",
    ],
    "mit": [
        "Released under the [MIT License]",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
    ],
    "gpl": [
        "This work is licensed under the [GNU General Public License], version 3",
        "you can redistribute it and/or modify it under the terms of the [GNU General Public License] as published by the Free Software Foundation",
    ],
    "lgpl": [
        "This work is licensed under the [GNU Lesser General Public License], version 3",
        "you can redistribute it and/or modify it under the terms of the [GNU Lesser General Public License] as published by the Free Software Foundation",
        "under the terms of the [GNU Library General Public License] as published by the Free Software Foundation",
    ],
    "agpl": [
        "This work is licensed under the [GNU Affero General Public License], version 3",
        "you can redistribute it and/or modify it under the terms of the [GNU Affero General Public License] as published by the Free Software Foundation",
    ],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "Licensed under the [BSD 3-Clause] License",
        "Licensed under the [BSD 2-Clause] License",
    ],
    "mpl-2.0": ["This Source Code Form is subject to the terms of the [Mozilla Public License], v. [2.0]"],
    "epl-2.0": [
        "This program and the accompanying materials are made available under the terms of the [Eclipse Public License] [2.0]",
        "This Source Code Form is subject to the terms of the [Eclipse Public License], v. [2.0]",
    ],
    "cc-by": [
        "This work is licensed under a [Creative Commons Attribution] 4.0 International License",
        "Licensed under [CC BY] 4.0",
    ],
    "cc-by-sa": [
        "This work is licensed under a Creative Commons [Attribution-ShareAlike] 4.0 International License",
        "Licensed under CC [BY-SA] 4.0",
    ],
    "cc-by-nd": [
        "This work is licensed under a Creative Commons [Attribution-NoDerivatives] 4.0 International License",
        "Licensed under CC [BY-ND] 4.0",
    ],
    "cc-by-nc": [
        "Licensed under CC [BY-NC] 4.0",
        "This work is licensed under a Creative Commons [Attribution-NonCommercial] 4.0 International License",
    ],
    "cc-by-nc-sa": [
        "Licensed under CC [BY-NC-SA] 4.0",
        "This work is licensed under a Creative Commons [Attribution-NonCommercial-ShareAlike] 4.0 International License",
    ],
    "cc-by-nc-nd": [
        "Licensed under CC [BY-NC-ND] 4.0",
        "This work is licensed under a Creative Commons [Attribution-NonCommercial-NoDerivatives] 4.0 International License",
    ],
}
#: SPDX identifiers by family.
IDENTIFIERS = {
    "apache-2.0": "Apache-2.0",
    "mit": "MIT",
    "gpl": "GPL-2.0 GPL-2.0+ GPL-2.0-only GPL-2.0-or-later GPL-3.0 GPL-3.0+ GPL-3.0-only GPL-3.0-or-later",
    "lgpl": "LGPL-2.1 LGPL-2.1-only LGPL-2.1-or-later LGPL-3.0 LGPL-3.0-only LGPL-3.0-or-later",
    "agpl": "AGPL-3.0 AGPL-3.0-only AGPL-3.0-or-later",
    "bsd": "BSD-2-Clause BSD-3-Clause",
    "mpl-2.0": "MPL-2.0",
    "epl-2.0": "EPL-2.0",
    "cc-by": "CC-BY-3.0 CC-BY-4.0",
    "cc-by-sa": "CC-BY-SA-3.0 CC-BY-SA-4.0",
    "cc-by-nd": "CC-BY-ND-4.0",
    "cc-by-nc": "CC-BY-NC-4.0",
    "cc-by-nc-sa": "CC-BY-NC-SA-4.0",
    "cc-by-nc-nd": "CC-BY-NC-ND-4.0",
}
MARKED = {f: [*s, *[f"SPDX-License-Identifier: [{i}]" for i in IDENTIFIERS[f].split()]] for f, s in SENTENCES.items()}
NOTICES = {family: [re.sub(r"[\[\]]", "", s) for s in sentences] for family, sentences in MARKED.items()}
#: Next to a word of a notice these make it say something else, unless they are its own.
CONTRARY = (
    "not never nor longer t lesser library affero sharealike share-alike share noncommercial non-commercial non"
    " noderivatives noderivs no-derivatives sa nc nd"
).split()
UNKNOWN = "unknown"
#: Legal prose that names none of the families.
OTHERS = [
    "All rights reserved",
    "Copyright by the authors and their publisher",
    "No part of this publication may be copied without written permission of the publisher",
    "The driver must carry a valid licence and the insurance papers",
    "The warranty covers parts and labour for two years from the date of purchase",
    "The council granted permission to build a second storey",
    "Use of this material is governed by the licence agreement between you and the vendor",
    "The fishing license is issued by the county office each year",
    "They redistributed the land among the tenants",
    "Licensed under the Educational Community License, Version 2.0",
    "Licensed under the Academic Free License, version 3.0",
    "This Source Code Form is subject to the terms of the Common Public License, v. 1.0",
]
FAMILIES = [*NOTICES, UNKNOWN]
#: Words of the longest notice.
LONGEST = max(len(re.findall(r"[\w.-]+", s)) for sentences in NOTICES.values() for s in sentences)
#: Distinct n-grams are hashed to so many model inputs.
INPUTS = 1 << 13


def words(text: Column) -> Column:
    return F.filter(F.split(F.lower(text), r"[^\p{L}\p{N}.-]+|[.-](?=\s|$)"), lambda w: w != "")


def bigrams(tokens: str) -> Column:
    """Neighbouring words as pairs; a lone word counts as one."""
    pairs = F.zip_with(F.slice(tokens, F.lit(1), F.greatest(F.size(tokens) - 1, F.lit(0))), F.slice(tokens, F.lit(2), F.size(tokens)), lambda a, b: F.concat(a, F.lit(" "), b))
    return F.array_distinct(F.when(F.size(tokens) < 2, F.col(tokens)).otherwise(pairs))


def with_ngrams(texts: DataFrame, text_col: str) -> DataFrame:
    return with_token_ngrams(texts.withColumn("_tokens", words(F.col(text_col))))


def with_token_ngrams(texts: DataFrame) -> DataFrame:
    paired = texts.withColumn("_pairs", bigrams("_tokens"))
    return paired.withColumn("_ngrams", F.concat("_tokens", "_pairs"))


def plain_words(text: str) -> list[str]:
    """The words of one of the sentences above, as ``words`` finds them."""
    return [w.strip(".-") for w in re.findall(r"[\w.-]+", text.lower())]


def confirmations(sentence: str) -> tuple[list[str], list[str]]:
    """For a sentence with brackets: n-grams that a statement of it must hold, and word pairs that it must not."""
    must = []
    for part in re.findall(r"\[(.*?)\]", sentence):
        name = plain_words(part)
        must += [" ".join(pair) for pair in zip(name, name[1:])] or name
    own = plain_words(re.sub(r"[\[\]]", "", sentence))
    # Short words stand next to anything.
    beside = [(c, w) for c in CONTRARY if c not in own for w in own if len(w) > 4 or w in ("by", "mit")]
    return must, sorted({f"{c} {w}" for c, w in beside} | {f"{w} {c}" for c, w in beside})


def variations(spark: SparkSession, each: int, seed: int) -> DataFrame:
    """Labelled statements: every sentence above ``each`` times, with words outside brackets lost or strange words around it."""
    pick = random.Random(seed)
    strange = ["".join(pick.choices("abcdefghilmnoprstuv", k=pick.randint(2, 9))) for _ in range(500)]
    rows = []
    for label, family in enumerate(FAMILIES):
        for sentence in MARKED.get(family, OTHERS):
            for n in range(each):
                parts = re.findall(r"\S*\[.*?\]\S*|\S+", sentence)
                kept = [p.replace("[", "").replace("]", "") for p in parts if not n or "[" in p or pick.random() > 0.08]
                around = [pick.choices(strange, k=pick.randint(0, 6) if n % 2 else 0) for _ in range(2)]
                rows.append((float(label), " ".join([*around[0], *kept, *around[1]])))
    return spark.createDataFrame(rows, "label double, text string")


@dataclass(frozen=True)
class LicenceModel:
    classifier: PipelineModel
    threshold: float


def train_licences(spark: SparkSession, each: int = 24, precision: float = 0.99) -> LicenceModel:
    """Fit the classifier and calibrate, on variations it has not seen, the least probability at which named
    families are right in ``precision`` of the cases. The sentences above times ``each`` bound the sample."""
    regression = LogisticRegression(featuresCol="_counts", labelCol="label", regParam=0.001, maxIter=40)
    classifier = Pipeline(stages=[HashingTF(inputCol="_ngrams", outputCol="_counts", numFeatures=INPUTS, binary=True), regression])
    fitted = classifier.fit(with_ngrams(variations(spark, each, seed=1), "text").coalesce(1))
    unseen = fitted.transform(with_ngrams(variations(spark, each // 3, seed=2), "text"))
    named = unseen.where(F.col("prediction") < len(NOTICES)).select(F.array_max(vector_to_array("probability")).alias("p"), F.col("prediction") == F.col("label"))
    right, threshold = 0, 1.0
    for n, (probability, true) in enumerate(sorted(map(tuple, named.collect()), reverse=True), 1):
        right += true
        if right >= precision * n:
            threshold = probability
    return LicenceModel(fitted, threshold)


def runs() -> str:
    """SQL lambda from the lines of a text to every line and run of lines with a cue that a notice may fill.

    Lines are structs of ``line``, ``statement`` and ``words``, none without words; ``cue`` is added. A notice that
    reaches from the first line of a run to its last holds all words between, which bounds the run.
    """
    cue = f"array_join(transform(slice(w, i + 1, 3), x -> x.statement), '\\n') RLIKE r'{CUE_IN_FIRST_LINE}'"
    marked = f"transform(w, (l, i) -> struct(l.line, l.statement, l.words, {cue} AS cue))"
    between = "aggregate(slice(m, i + 2, greatest(j - i - 2, 0)), 0, (n, x) -> n + size(x.words))"
    ends = f"filter(sequence(i + 1, least(i + {LONGEST}, size(m))), j -> exists(slice(m, i + 1, j - i), x -> x.cue) AND {between} <= {LONGEST - 2})"
    return f"w -> transform(array({marked}), m -> flatten(transform(m, (l, i) -> transform({ends}, j -> slice(m, i + 1, j - i)))))[0]"


def candidates(documents: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """One row per line or run of lines with a cue: ``_text`` numbers the text, ``_cues`` are the lines in which cues begin."""
    lines = F.transform(F.split(F.col(text_col), "\n"), lambda s, i: F.struct(i.alias("line"), s.alias("statement"), words(s).alias("words")))
    texts = documents.where(F.col(text_col).rlike(CUE)).select(
        F.col(id_col), F.monotonically_increasing_id().alias("_text"), F.filter(lines, lambda line: F.size(line["words"]) > 0).alias("_lines")
    )
    found = texts.select(id_col, "_text", F.explode(once("_lines", runs())).alias("_run"))
    # Of the outer lines of a run only the words next to the others can belong to the same notice.
    near = (
        "flatten(transform(_run, (l, i) -> CASE WHEN size(_run) = 1 THEN l.words"
        f" WHEN i = 0 THEN slice(l.words, -least({LONGEST}, size(l.words)), {LONGEST}) ELSE slice(l.words, 1, {LONGEST}) END))"
    )
    return found.select(
        id_col,
        "_text",
        F.col("_run")[0]["line"].alias("line"),
        F.array_join("_run.statement", " ").alias("statement"),
        F.size("_run").alias("_size"),
        F.expr("transform(filter(_run, l -> l.cue), l -> l.line)").alias("_cues"),
        F.expr(near).alias("_tokens"),
        F.least(F.size(F.col("_run")[0]["words"]), F.lit(LONGEST)).alias("_first"),
        F.least(F.size(F.element_at("_run", -1)["words"]), F.lit(LONGEST)).alias("_last"),
    ).where(F.col("statement").rlike(CUE))


def scan_licences(documents: DataFrame, model: LicenceModel, similarity: float = 0.6, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per statement: the document's id, its first ``line`` (from 0) and ``statement`` (wrapped lines joined by
    a space), the ``family``, its ``probability``, and ``similarity``, the share of the nearest notice's word pairs that
    it holds (0 if it confirms none). Each line with a cue is in the statement that names a family best, or else stands alone as ``unknown``."""
    spark = documents.sparkSession
    judged = model.classifier.transform(with_token_ngrams(candidates(documents, id_col, text_col)))
    rest = judged.withColumn("_after", F.expr("slice(_tokens, _first + 1, size(_tokens))")).withColumn("_before", F.expr("slice(_tokens, 1, greatest(size(_tokens) - _last, 0))"))
    guessed = rest.select(
        id_col, "_text", "line", "statement", "_size", "_cues", "_first", "_last", "_pairs", "_ngrams",
        bigrams("_after").alias("_after"), bigrams("_before").alias("_before"),
        F.col("prediction").cast("int").alias("_guess"), F.array_max(vector_to_array("probability")).alias("probability"),
    )
    notices = spark.createDataFrame(
        [(n, plain, *confirmations(marked)) for n, f in enumerate(NOTICES) for plain, marked in zip(NOTICES[f], MARKED[f], strict=True)],
        "_guess int, notice string, must array<string>, never array<string>",
    )
    families = with_ngrams(notices, "notice").groupBy("_guess").agg(F.collect_list(F.struct(F.col("_pairs").alias("pairs"), "must", "never")).alias("_notices"))
    # A run is one statement only if its first and last line each add to what it holds of the notice.
    gains = " AND ".join(
        f"size(array_intersect(n.pairs, _pairs)) - size(array_intersect(n.pairs, {others})) >= least(size(n.pairs) / 10, {own} / 2)" for others, own in (("_after", "_first"), ("_before", "_last"))
    )
    confirmed = f"size(array_except(n.must, _ngrams)) = 0 AND NOT arrays_overlap(n.never, _pairs) AND (_size = 1 OR ({gains}))"
    held = f"array_max(transform(filter(_notices, n -> {confirmed}), n -> size(array_intersect(n.pairs, _pairs)) / size(n.pairs)))"
    compared = guessed.join(F.broadcast(families), "_guess", "left").withColumn("similarity", F.coalesce(F.expr(held), F.lit(0.0)))
    sure = (F.col("probability") >= model.threshold) & (F.col("similarity") >= similarity)
    names = F.array(*[F.lit(f) for f in FAMILIES])
    named = compared.withColumn("family", F.when(sure, names[F.col("_guess")]).otherwise(UNKNOWN))
    found = F.struct(id_col, "line", "statement", "family", "probability", "similarity", "_size")
    order = F.struct(sure, F.when(sure, F.col("similarity")).otherwise(0.0), -F.col("_size"), "line")
    best = named.select("_text", F.explode("_cues").alias("_cue"), found.alias("_found"), order.alias("_order"))
    chosen = best.groupBy("_text", "_cue").agg(F.max_by("_found", "_order").alias("_found")).select("_text", "_found.*")
    return chosen.dropDuplicates(["_text", "line", "_size"]).drop("_text", "_size")
