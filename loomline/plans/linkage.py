"""Customer records that are probably one person, despite misspelt names and missing contact data.

Records are compared only if they share a telling value: an e-mail address, a telephone with a
date of birth, or either of them with the letters of the name.  A name's letters in
alphabetical order stay the same when two are swapped.  The records of one value are each
compared with the first of them, so a widely shared value costs no more than its records.

Each pair agrees, differs or lacks a value in several fields.  How much each agreement speaks
for one person is learned without known matches, by expectation-maximisation over the counts of
agreement patterns.  There are few patterns, whatever the number of pairs.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomline.functions import columns as C
from loomline.operators.components import star_links

MISSING = -1
EXACT = ("date_of_birth", "telephone", "email", "city", "gender", "job_title")
FIELDS = ("name", *EXACT)
LEVELS = 3  # of agreement: differs, nearly the same (names only), the same


def _prepared(records: DataFrame) -> DataFrame:
    """The compared fields in one spelling; empty texts and N/A count as missing."""

    def known(value: Column) -> Column:
        return F.when(~F.lower(value).isin("", "n/a"), value)

    return records.select(
        F.col("record_id").alias("id"),
        known(F.trim(F.lower("name"))).alias("name"),
        F.col("date_of_birth").cast("string").alias("date_of_birth"),
        known(C.digits_only("telephone")).alias("telephone"),
        known(C.normalized_email("email")).alias("email"),
        *(known(F.trim(F.lower(c))).alias(c) for c in ("city", "gender", "job_title")),
    )


def candidate_pairs(prepared: DataFrame) -> DataFrame:
    """(src, dst): records that share a telling value, each with the first record of that value."""
    letters = F.array_join(F.array_sort(F.split("name", "")), "")
    shared = [
        ("email", ["email"]),
        ("born", [letters, "date_of_birth"]),
        ("phone", [letters, "telephone"]),
        ("both", ["telephone", "date_of_birth"]),
    ]
    # ``concat`` is NULL when a part is, and such keys link nothing.
    keys = [F.concat(F.lit(kind), *(x for part in parts for x in (F.lit("\n"), part))) for kind, parts in shared]
    return star_links(prepared.select(F.col("id").alias("node"), F.explode(F.array(*keys)).alias("key")))


def _agreement(a: str, b: str, field: str) -> Column:
    first, second = F.col(f"{a}.{field}"), F.col(f"{b}.{field}")
    near = F.when(F.levenshtein(first, second) <= 2, 1) if field == "name" else F.when(F.lit(False), 1)
    level = F.when(first == second, LEVELS - 1).otherwise(F.coalesce(near, F.lit(0)))
    return F.when(first.isNull() | second.isNull(), MISSING).otherwise(level).alias(field)


def learn_weights(patterns: np.ndarray, counts: np.ndarray, rounds: int = 200) -> np.ndarray:
    """The probability that pairs of each agreement pattern are one person.

    Two kinds of pairs are assumed, each with its own chance of every level of agreement in every
    field.  Missing values say nothing.  The start favours agreement among pairs of one person.
    """
    start = np.array([0.1, 0.2, 0.7])
    chance = np.stack([np.tile(start, (patterns.shape[1], 1)), np.tile(start[::-1], (patterns.shape[1], 1))])
    share = 0.5
    fields = np.arange(patterns.shape[1])
    seen = patterns != MISSING
    for _ in range(rounds):
        logs = np.where(seen, np.log(chance[:, fields, np.maximum(patterns, 0)]), 0.0).sum(2)
        odds = np.log(share) - np.log(1 - share) + logs[0] - logs[1]
        same = 1 / (1 + np.exp(-np.clip(odds, -500, 500)))
        share = float(np.clip((same * counts).sum() / counts.sum(), 1e-6, 1 - 1e-6))
        for kind, weight in enumerate((same * counts, (1 - same) * counts)):
            for level in range(LEVELS):
                chance[kind, :, level] = ((patterns == level) * weight[:, None]).sum(0) + 0.1
            chance[kind] /= chance[kind].sum(1, keepdims=True)
    return same


def link_records(records: DataFrame, least: float = 0.5) -> DataFrame:
    """(record_a, record_b, match_probability) for pairs that are at least that likely one person.

    ``records`` needs ``record_id``, a text, and the columns of a customer.
    """
    spark = records.sparkSession
    prepared = _prepared(records.where(F.col("record_id").isNotNull())).checkpoint()
    row = F.struct(*FIELDS)
    pairs = (
        candidate_pairs(prepared)
        .select(F.least("src", "dst").alias("record_a"), F.greatest("src", "dst").alias("record_b"))
        .distinct()
        .join(prepared.select(F.col("id").alias("record_a"), row.alias("a")), "record_a")
        .join(prepared.select(F.col("id").alias("record_b"), row.alias("b")), "record_b")
        .select("record_a", "record_b", *(_agreement("a", "b", field) for field in FIELDS))
        .checkpoint()
    )
    counted = pairs.groupBy(*FIELDS).count().collect()  # at most (LEVELS + 1) ** fields patterns
    if not counted:
        return pairs.select("record_a", "record_b", F.lit(0.0).alias("match_probability"))
    patterns = np.array([r[:-1] for r in counted])
    same = learn_weights(patterns, np.array([r[-1] for r in counted], float))
    schema = ", ".join(f"{field} int" for field in FIELDS) + ", match_probability double"
    judged = spark.createDataFrame([(*map(int, p), float(s)) for p, s in zip(patterns, same, strict=True)], schema)
    likely = F.broadcast(judged.where(F.col("match_probability") >= least))
    return pairs.join(likely, list(FIELDS)).select("record_a", "record_b", "match_probability")
