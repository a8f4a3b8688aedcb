"""A quality classifier made of a few readable rules, run as plain Spark column expressions.

Shallow trees are grown over statistics of labelled texts.  Every path in them
is a candidate rule, such as "few distinct words and many capitals".  A logistic
model with a lasso penalty weighs the rules and drops most.  The rest are
compiled into one column expression, so scoring runs inside Spark's own code
over every text, and the rules can be printed and reviewed.

NULL and empty texts have statistics of zero and are scored like any other.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomline.llm.corpus import WORD_GAP, sampled_ids, whole_text
from loomline.llm.forest import Node, grow_forest

SAMPLE_PER_CLASS = 2500
# Characters of each kind that the statistics count.
CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZÀÁÂÄÇÈÉÊËÍÑÓÖÚÜ"
DIGITS = "0123456789"
SENTENCE_MARKS = ".,;:?"
OTHER_MARKS = "!#$%&*+<=>@[\\]^_`{|}~"

Condition = tuple[str, bool, float]  # statistic, whether above the bound, bound


def text_statistics(text: Column) -> dict[str, Column]:
    """The statistics of one text, by name; shares are per character or per word."""
    length = F.greatest(F.length(text), F.lit(1))
    words = F.filter(F.split(text, WORD_GAP), lambda word: word != "")
    count = F.greatest(F.size(words), F.lit(1))

    def share(characters: str) -> Column:
        # translate() with a shorter replacement drops the characters, so the rest is what remains.
        return (F.length(text) - F.length(F.translate(text, characters, ""))) / length

    return {
        "words": F.size(words).cast("double"),
        "word_length": F.length(text) / count,
        "distinct_words": F.size(F.array_distinct(words)) / count,
        "capitals": share(CAPITALS),
        "digits": share(DIGITS),
        "sentence_marks": share(SENTENCE_MARKS),
        "other_marks": share(OTHER_MARKS),
        "line_breaks": share("\n"),
    }


@dataclass
class RuleModel:
    """Weighted conjunctions; a text's logit is ``bias`` plus the weights of the rules that hold."""

    bias: float
    rules: list[tuple[tuple[Condition, ...], float]]

    def describe(self) -> list[str]:
        return [
            " and ".join(f"{name} {'>' if above else '<='} {bound:.4g}" for name, above, bound in rule) + f": {weight:+.3f}"
            for rule, weight in self.rules
        ]

    def logit(self, statistics: dict[str, Column]) -> Column:
        total = F.lit(self.bias)
        for rule, weight in self.rules:
            holds = F.lit(True)
            for name, above, bound in rule:
                holds &= statistics[name] > bound if above else statistics[name] <= bound
            total += F.when(holds, F.lit(weight)).otherwise(F.lit(0.0))
        return total


def tree_rules(tree: Node, names: list[str], path: tuple[Condition, ...] = ()) -> list[tuple[Condition, ...]]:
    """The conjunction that leads to each node but the root."""
    found = [path] if path else []
    if tree.low is not None:
        found += tree_rules(tree.low, names, (*path, (names[tree.feature], False, tree.cut)))
        found += tree_rules(tree.high, names, (*path, (names[tree.feature], True, tree.cut)))
    return found


def lasso_logistic(
    rows: np.ndarray, labels: np.ndarray, penalty: float, steps: int = 600
) -> tuple[np.ndarray, float]:
    """Logistic weights under an absolute-value penalty, by accelerated proximal gradient steps; the bias is free."""
    n, width = rows.shape
    step = 4.0 / (np.linalg.norm(rows, 2) ** 2 / n + 1)
    weights, bias = np.zeros(width), 0.0
    ahead, ahead_bias, pace = weights, bias, 1.0
    for _ in range(steps):
        error = 1 / (1 + np.exp(-np.clip(rows @ ahead + ahead_bias, -50, 50))) - labels
        moved = ahead - step * (rows.T @ error) / n
        moved = np.sign(moved) * np.maximum(np.abs(moved) - step * penalty, 0)
        moved_bias = ahead_bias - step * error.mean()
        next_pace = (1 + np.sqrt(1 + 4 * pace**2)) / 2
        ahead = moved + (pace - 1) / next_pace * (moved - weights)
        ahead_bias = moved_bias + (pace - 1) / next_pace * (moved_bias - bias)
        weights, bias, pace = moved, moved_bias, next_pace
    return weights, float(bias)


def train(
    rows: np.ndarray, labels: np.ndarray, names: list[str], trees: int = 40, depth: int = 3, penalty: float = 0.002
) -> RuleModel:
    """Grow trees, weigh their rules, keep those with a weight.

    With no rows, too few to split, or rows of one class only, every text gets the share of good rows.
    """
    share = (labels.sum() + 1e-6) / (len(labels) + 2e-6)
    even = RuleModel(float(np.log(share / (1 - share))), [])
    if len(labels) == 0 or labels.min() == labels.max():
        return even
    forest = grow_forest(rows, labels, trees, depth, tried=3, least=10)
    place = {name: i for i, name in enumerate(names)}
    held: dict[bytes, tuple[tuple[Condition, ...], np.ndarray]] = {}
    for rule in (rule for tree in forest for rule in tree_rules(tree, names)):
        holds = np.ones(len(labels), bool)
        for name, above, bound in rule:
            values = rows[:, place[name]]
            holds &= values > bound if above else values <= bound
        if holds.any() and not holds.all():
            # Of rules that hold for the same rows, the shortest stays.
            known = held.get(holds.tobytes())
            if known is None or len(rule) < len(known[0]):
                held[holds.tobytes()] = (rule, holds)
    rules = list(held.values())
    if not rules:
        return even
    weights, bias = lasso_logistic(np.stack([holds for _, holds in rules], 1).astype(float), labels, penalty)
    return RuleModel(bias, [(rule, float(w)) for (rule, _), w in zip(rules, weights, strict=True) if abs(w) > 1e-3])


def fit_quality(
    docs: DataFrame, labels: DataFrame, fold: Column | None = None, rows_per_class: int = SAMPLE_PER_CLASS
) -> RuleModel:
    """Train on the statistics of at most ``rows_per_class`` labelled documents of each class where ``fold`` holds.

    The bias is then set for the share of good documents among all labelled ones.
    """
    wanted = labels.where(F.col("quality").isin(0, 1) & F.col("doc_id").isNotNull())
    if fold is not None:
        wanted = wanted.where(fold)
    wanted = wanted.groupBy("doc_id").agg(F.max("quality").cast("int").alias("label"))
    picked, shift = sampled_ids(wanted, rows_per_class)
    statistics = text_statistics(whole_text())
    names = list(statistics)
    if not picked:
        return train(np.zeros((0, len(names))), np.zeros(0), names)
    few = docs.sparkSession.createDataFrame(picked, "doc_id bigint, quality int")
    rows = (
        docs.select("doc_id", "text")
        .join(F.broadcast(few), "doc_id")
        .select("doc_id", "quality", *[c.alias(name) for name, c in statistics.items()])
        .collect()
    )
    rows.sort(key=tuple)
    table = np.array([row[2:] for row in rows], float).reshape(-1, len(names))
    model = train(table, np.array([row.quality for row in rows], float), names)
    model.bias += shift
    return model


def quality_scores(docs: DataFrame, model: RuleModel) -> DataFrame:
    """(doc_id, score): the probability, from 0 to 1, that the whole text is of good quality."""
    statistics = text_statistics(whole_text())
    measured = docs.select("doc_id", *[c.alias(name) for name, c in statistics.items()])
    logit = model.logit({name: F.col(name) for name in statistics})
    return measured.select("doc_id", (1 / (1 + F.exp(-logit))).alias("score"))
