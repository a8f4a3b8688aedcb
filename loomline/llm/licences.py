"""Licence notices in texts, by family, with DataFrame functions only.

A sparse softmax over single words and word pairs is trained on known notices,
each also cut short in several ways, against everyday wording that shares their
words.  Its lasso penalty leaves a few dozen weighted words and pairs, a small table.

Every paragraph (line) of every text is taken apart into words and pairs.  Where their
weights could make a family likely enough, or the paragraph holds one of the few words
without which no known notice does, they are joined with the table and summed per family.  A paragraph whose most likely family stays below a threshold, set on
wording kept out of training, is of unknown licence.  A prediction must also be
confirmed: enough of the paragraph's or the template's words must be common to both.

NULL and empty texts have no notices.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Notices as projects commonly write them, several for each family.
NOTICES = {
    "apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in compliance with the License.',
        "This project is released under the Apache License 2.0.",
        "SPDX-License-Identifier: Apache-2.0",
    ],
    "mit": [
        "Released under the MIT License.",
        "This project is licensed under the terms of the MIT license.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files",
        "SPDX-License-Identifier: MIT",
    ],
    "gpl": [
        "This work is licensed under the GNU General Public License, version 3.",
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License",
        "Released under the GPL version 2 or later.",
        "Licensed under the GNU GPL.",
        "SPDX-License-Identifier: GPL-3.0-or-later",
    ],
    "lgpl": [
        "Licensed under the GNU Lesser General Public License, version 2.1.",
        "Released under the LGPL version 3.",
        "This library is free software; you can redistribute it under the terms of the GNU Lesser General Public License",
        "SPDX-License-Identifier: LGPL-2.1-or-later",
    ],
    "agpl": [
        "Licensed under the GNU Affero General Public License, version 3.",
        "Released under the AGPL version 3.",
        "SPDX-License-Identifier: AGPL-3.0-only",
    ],
    "isc": [
        "Released under the ISC License.",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
        "SPDX-License-Identifier: ISC",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain.",
        "Released under the Unlicense.",
        "Dedicated to the public domain under CC0 1.0 Universal.",
        "SPDX-License-Identifier: Unlicense",
        "SPDX-License-Identifier: CC0-1.0",
    ],
    "bsd": [
        "Released under the BSD 3-Clause License.",
        "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file.",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met",
        "SPDX-License-Identifier: BSD-2-Clause",
    ],
    "cc-by": [
        "Licensed under CC BY 4.0.",
        "This work is licensed under a Creative Commons Attribution 4.0 International License.",
        "Text is available under the Creative Commons Attribution-ShareAlike License.",
        "Licensed under CC BY-SA 4.0.",
    ],
    "cc-by-nc": [
        "Licensed under CC BY-NC 4.0.",
        "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License.",
        "Licensed under CC BY-NC-SA 4.0.",
        "Available under CC BY-NC-ND 4.0 for noncommercial use.",
    ],
    "mpl-2.0": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
        "Licensed under the Mozilla Public License 2.0.",
        "SPDX-License-Identifier: MPL-2.0",
    ],
    "all-rights-reserved": [
        "All rights reserved.",
        "Copyright 2024 Example Corporation. All rights reserved.",
        "No part of this publication may be reproduced without prior written permission of the publisher.",
    ],
}
# Everyday wording that shares words with notices.
OTHER_WORDING = [
    "He lost his driving license and was not allowed to use the car.",
    "The general public is free to use the library in the city.",
    "The right of way belongs to all persons on the road.",
    "This version of the file was released in the spring.",
    "The table was reserved under the name of the publisher.",
    "A copy of the work may be found in the source below.",
    "The apache helicopter flew over the common.",
    "Students at MIT work on software and hardware.",
    "The terms of the project are subject to conditions.",
    "Permission to leave the building was granted by the general.",
    "The attribution of the painting to the master is not certain.",
    "You can find more information in the following documentation.",
    "This program is on television at eight.",
    "Binary stars move around each other without end.",
]
HELD_OUT_WORDING = [
    "The license of the bar was withdrawn by the public authorities.",
    "All of the rights of the people are set out in this work.",
    "The software version of the commons debate was released to the general public.",
    "Please reserve a copy of the file under your own name.",
]
UNKNOWN = "unknown"
# A line break inside a sentence: after a word that none ends with, or before a small letter.
WRAPPED = (
    r"\n(?:(?<=[\s,](?:a|an|and|any|by|for|in|of|or|the|this|to|under|with)[ \t\r]{0,2}\n)[ \t]*(?=[A-Za-z])"
    r"|(?<=[a-z,][ \t\r]{0,2}\n)[ \t]*(?=[a-z]))"
)
# Besides a word for licence, a notice that no family explains has one of these.
CUES = ("under ", "spdx", "terms", "governed by")
NOT_A_WORD = r"[^\p{L}\p{N}.+-]+"
LEAST_SHARED = 0.5
LEAST_WORDS = 3  # what a share is taken of at least, so that one common word confirms nothing


def _terms(text: str) -> list[str]:
    """Words and neighbouring pairs, split the same way as in ``notice_terms``."""
    words = [w.strip(".") for w in re.split(r"[^\w.+-]+", text.lower().replace("_", " "))]
    words = [w for w in words if w]
    return sorted({*words, *(f"{a} {b}" for a, b in zip(words, words[1:], strict=False))})


@dataclass
class LicenceModel:
    families: list[str]
    weights: dict[str, list[float]]  # by term, one number per family
    bias: list[float]
    threshold: float


def train(penalty: float = 0.002, steps: int = 1500) -> LicenceModel:
    """Fit the sparse softmax; the last class stands for wording that is no notice."""
    families = list(NOTICES)
    rows: list[tuple[list[str], int]] = []
    for label, family in enumerate(families):
        for notice in NOTICES[family]:
            words = notice.split()
            cuts = {notice, " ".join(words[: max(3, len(words) * 2 // 3)]), " ".join(words[-max(3, len(words) * 2 // 3) :])}
            rows += [(_terms(cut), label) for cut in sorted(cuts)]
    rows += [(_terms(text), len(families)) for text in OTHER_WORDING for _ in range(3)] + [([], len(families))] * 6
    terms = sorted({t for found, _ in rows for t in found})
    place = {t: i for i, t in enumerate(terms)}

    def matrix(found: list[list[str]]) -> np.ndarray:
        out = np.zeros((len(found), len(terms)))
        for row, own in zip(out, found, strict=True):
            row[[place[t] for t in own if t in place]] = 1
        return out

    def softmax(logits: np.ndarray) -> np.ndarray:
        logits = np.exp(logits - logits.max(1, keepdims=True))
        return logits / logits.sum(1, keepdims=True)

    x, y = matrix([found for found, _ in rows]), np.eye(len(families) + 1)[[label for _, label in rows]]
    weights, bias = np.zeros((len(terms), y.shape[1])), np.zeros(y.shape[1])
    step = 2.0 / (np.linalg.norm(x, 2) ** 2 / len(x) + 1)
    for _ in range(steps):
        error = (softmax(x @ weights + bias) - y) / len(x)
        weights -= step * x.T @ error
        weights = np.sign(weights) * np.maximum(np.abs(weights) - step * penalty, 0)
        bias -= step * error.sum(0)
    unseen = softmax(matrix([_terms(text) for text in HELD_OUT_WORDING]) @ weights + bias)[:, :-1].max()
    kept = {t: w.tolist() for t, w in zip(terms, weights, strict=True) if np.abs(w).max() > 1e-6}
    return LicenceModel(families, kept, bias.tolist(), float(min(0.9, max(0.6, unseen + 0.05))))


def sign_words(least_length: int = 7) -> list[str]:
    """A few long words of which every known notice holds at least one, such as "license" and "reserved"."""
    left, signs = [notice.lower() for notices in NOTICES.values() for notice in notices], []
    while left:
        words = sorted({w for notice in left for w in re.findall(r"[a-z]+", notice) if len(w) >= least_length})
        signs.append(max(words, key=lambda word: sum(word in notice for notice in left)))
        left = [notice for notice in left if signs[-1] not in notice]
    return signs


def _one_spelling(text: Column) -> Column:
    return F.replace(F.lower(text), F.lit("licence"), F.lit("license"))


def most_likely(model: LicenceModel, terms: Column) -> Column:
    """A bound that the log-odds of every family against wording that is no notice stay under."""
    other = model.bias[-1]
    gains = {term: max(w - own[-1] for w in own[:-1]) for term, own in model.weights.items()}
    table = F.create_map(*[F.lit(x) for term, gain in sorted(gains.items()) if gain > 0 for x in (term, gain)])
    return F.aggregate(terms, F.lit(max(model.bias[:-1]) - other), lambda total, term: total + F.coalesce(table[term], F.lit(0.0)))


def notice_words(paragraph: Column) -> Column:
    """The paragraph's lower-cased words, without full stops at their ends."""
    words = F.split(F.translate(_one_spelling(paragraph), "_", " "), NOT_A_WORD)
    return F.filter(F.transform(words, lambda w: F.btrim(w, F.lit("."))), lambda w: w != "")


def find_licences(docs: DataFrame, model: LicenceModel | None = None) -> DataFrame:
    """(doc_id, paragraph, family, probability, shared, notice): each licence notice in the whole texts.

    ``paragraph`` counts the text's paragraphs from 0: lines, joined where a sentence goes on.
    ``family`` is ``unknown`` where a paragraph speaks of a licence that applies but no family is
    likely enough and confirmed.  Repeated rows repeat their notices; of equally likely families the first counts.
    ``shared`` is the largest share of words common with one of the family's templates.
    Common words alone, such as "the" and "of", make no unlikely paragraph a notice.
    """
    model = model or train()
    spark = docs.sparkSession
    families = model.families
    signs = sign_words()

    unwrapped = F.regexp_replace("text", WRAPPED, " ")
    lines = docs.where(F.col("text").isNotNull()).select(
        "doc_id", F.posexplode(F.split(unwrapped, r"\n")).alias("paragraph", "notice")
    )
    read = lines.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "paragraph", "notice", notice_words(F.col("notice")).alias("words")
    )
    pairs = F.transform(
        F.sequence(F.lit(1), F.size("words") - 1), lambda i: F.concat_ws(" ", F.get("words", i - 1), F.get("words", i))
    )
    terms = F.concat("words", F.when(F.size("words") > 1, pairs).otherwise(F.array().cast("array<string>")))
    known = F.array_intersect(terms, F.array(*map(F.lit, sorted(model.weights))))
    has_sign = reduce(Column.__or__, [_one_spelling(F.col("notice")).contains(sign) for sign in signs])
    least = float(np.log(model.threshold / (1 - model.threshold))) - 1e-6
    marked = read.withColumn("terms", known).where(has_sign | (most_likely(model, F.col("terms")) >= least))
    # The table of weights is as small as the notices above; it does not grow with the documents.
    table = F.broadcast(_weight_table(spark, model))
    logits = [
        (F.lit(bias) + F.sum(F.coalesce(F.col("weights")[k], F.lit(0.0)))).alias(f"logit{k}")
        for k, bias in enumerate(model.bias)
    ]
    scored = (
        marked.withColumn("term", F.explode("terms"))
        .join(table, "term")
        .groupBy("doc_id", "paragraph", "row")
        .agg(F.first("notice").alias("notice"), F.first("words").alias("words"), *logits)
    )
    columns = [F.col(f"logit{k}") for k in range(len(model.bias))]
    top = F.greatest(*columns[:-1])
    total = sum((F.exp(c - F.greatest(*columns)) for c in columns), F.lit(0.0))
    likely = F.coalesce(*[F.when(c == top, F.lit(name)) for name, c in zip(families, columns, strict=False)])
    named = scored.select(
        "doc_id", "paragraph", "notice", "words", likely.alias("family"), (F.exp(top - F.greatest(*columns)) / total).alias("probability")
    )
    sure = (F.col("probability") >= model.threshold) & (F.col("shared") >= LEAST_SHARED)
    spelt = _one_spelling(F.col("notice"))
    speaks_of_one = spelt.contains("license") & reduce(Column.__or__, [spelt.contains(cue) for cue in CUES])
    likely_or_named = named.where((F.col("probability") >= model.threshold) | speaks_of_one)
    return (
        likely_or_named.withColumn("shared", _most_shared(F.col("words"), F.col("family")))
        .where(sure | speaks_of_one)
        .select(
            "doc_id",
            "paragraph",
            F.when(sure, F.col("family")).otherwise(F.lit(UNKNOWN)).alias("family"),
            "probability",
            "shared",
            "notice",
        )
    )


def _weight_table(spark: SparkSession, model: LicenceModel) -> DataFrame:
    return spark.createDataFrame(sorted(model.weights.items()), "term string, weights array<double>")


def _most_shared(words: Column, family: Column) -> Column:
    """The largest share of words in common with a notice of the family, of whichever has fewer distinct words."""
    entries = []
    for name, notices in NOTICES.items():
        known = [sorted({t for t in _terms(notice) if " " not in t}) for notice in notices]
        entries += [F.lit(name), F.array(*(F.array(*map(F.lit, own)) for own in known))]

    def share(known: Column) -> Column:
        fewer = F.least(F.size(known), F.size(F.array_distinct(words)))
        return F.size(F.array_intersect(words, known)) / F.greatest(fewer, F.lit(LEAST_WORDS))

    return F.array_max(F.transform(F.create_map(*entries)[family], share))
