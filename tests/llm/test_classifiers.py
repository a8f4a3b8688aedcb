"""Toxicity and quality models on held-out made-up texts, and their answers for odd ones."""

import math
import random

from pyspark.sql import functions as F

from loomline.llm import quality, toxicity
from loomline.llm.corpus import id_remainder
from tests.llm.conftest import prose

INSULTS = ["gremlinface", "dunderhead", "numbskull"]  # made-up stand-ins for abusive words


def test_toxic_texts_are_told_apart_even_when_misspelt(spark):
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = prose(i, rng.randint(20, 120)).split()
        for _ in range(2 + len(words) // 30 if i % 2 else 0):
            words.insert(rng.randrange(len(words)), rng.choice(INSULTS))
        rows.append((" ".join(words), i % 2))
    model = toxicity.train(rows[:300])
    cache = model.word_logits()
    scores = model.score([text for text, _ in rows[300:]], cache)
    assert sum((s >= 0.5) == label for s, (_, label) in zip(scores, rows[300:], strict=True)) >= 95
    clean, misspelt = prose(999, 40), prose(999, 40) + " gremlinfaces dunderheadd numbskul"
    low, high = model.score([clean, misspelt], cache)
    assert low < 0.5 < high


def test_odd_texts_get_a_toxicity_score(odd_docs, no_docs, spark):
    labels = spark.createDataFrame([(1, 0, 1), (5, 1, 0), (6, None, None), (None, 1, 1), (7, 1, 0)], "doc_id long, quality int, toxic int")
    model = toxicity.fit_toxicity(odd_docs, labels, F.lit(True))
    scores = odd_docs.select("text", toxicity.toxicity_score(model, F.col("text")).alias("s")).collect()
    assert all(0 <= r.s <= 1 for r in scores)
    assert len({r.s for r in scores if not (r.text or "").strip()}) == 1
    untrained = toxicity.fit_toxicity(no_docs, labels.limit(0))
    assert odd_docs.where(toxicity.toxicity_score(untrained, F.col("text")) >= 0.5).count() == 0


def test_quality_rules_hold_on_texts_not_learned_from(spark):
    rng = random.Random(2)
    rows = []
    for i in range(500):
        text = prose(i, rng.randint(30, 150))
        if i % 5 == 0:
            word = text.split()[0]
            text = rng.choice([" ".join([word] * 60), text.upper(), text.replace(" ", "&&& "), text.replace(" ", " | ")])
        else:
            text = text.capitalize() + "."
        rows.append((i, text, int(i % 5 != 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    fold = id_remainder(4) != 2
    model = quality.fit_quality(docs.select("doc_id", "text"), docs.select("doc_id", "quality"), fold)
    held_out = docs.where(~fold)
    judged = quality.quality_scores(held_out, model).join(held_out, "doc_id").collect()
    assert sum((r.score >= 0.5) == bool(r.quality) for r in judged) >= 0.95 * len(judged)
    assert model.describe()


def test_the_size_of_the_sample_leaves_the_class_ratio_alone(spark):
    """Texts that tell nothing get the share of their class among all labelled ones."""
    docs = spark.createDataFrame([(i, "the same text", int(i % 10 == 0)) for i in range(400)], "doc_id long, text string, label int")
    labels = docs.select("doc_id", F.col("label").alias("toxic"), (1 - F.col("label")).alias("quality"))
    one = docs.limit(1)
    for rows_per_class in (20, 1000):
        model = quality.fit_quality(docs, labels, rows_per_class=rows_per_class)
        assert abs(quality.quality_scores(one, model).first().score - 0.9) < 0.02
    shift = toxicity.labelled_sample(docs, labels, "toxic", F.lit(True), 20)[1]
    few, rows = toxicity.fit_toxicity(docs, labels, rows_per_class=20), [("the same text", i % 2) for i in range(40)]
    assert abs(shift - math.log(40 / 360)) < 1e-9
    assert abs(few.bias - toxicity.train(rows).bias - shift) < 0.2


def test_odd_texts_get_a_quality_score(odd_docs, odd_texts, no_docs, spark):
    labels = spark.createDataFrame([(1, 0), (5, 1), (6, None), (None, 1)], "doc_id long, quality int")
    model = quality.fit_quality(odd_docs, labels)
    scores = quality.quality_scores(odd_docs, model).collect()
    assert len(scores) == len(odd_texts) and all(0 <= r.score <= 1 for r in scores)
    assert quality.quality_scores(no_docs, quality.fit_quality(no_docs, labels)).count() == 0
