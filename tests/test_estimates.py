"""Approximate, sampled and mined reports checked against exact or brute-force results."""

from __future__ import annotations

import itertools
import math
from collections import Counter

from pyspark.sql import functions as F

from loomline.functions import columns as C
from loomline.plans import approximate, baskets
from loomline.plans.star import Star


def _star(spark, folder):
    return Star.from_parquet(spark, folder)


def test_approx_distinct_customers_within_five_percent(spark, sf01):
    star = _star(spark, sf01)
    got = {(r.month, r.country): r.approx_customers for r in approximate.approx_distinct_customers_monthly(star.fact, star.dim_stores).collect()}
    exact = (
        star.fact.where(F.col("transaction_date").isNotNull())
        .join(star.dim_stores.select("store_id", "country"), "store_id", "left")
        .groupBy(C.month_start("transaction_date").alias("month"), "country")
        .agg(F.count_distinct("customer_id").alias("n"))
        .collect()
    )
    assert len(got) == len(exact)
    for r in exact:
        assert abs(got[(r.month, r.country)] - r.n) <= 0.05 * r.n


def test_quantiles_occur_in_the_data_with_small_rank_error(spark, sf01):
    star = _star(spark, sf01)
    result = approximate.approx_line_total_quantiles(star.fact).collect()
    values = {}
    for r in star.fact.where(F.col("line_total").isNotNull()).select("currency", "transaction_type", "line_total").collect():
        values.setdefault((r.currency, r.transaction_type), []).append(r.line_total)
    for r in result:
        group = sorted(values[(r.currency, r.transaction_type)])
        assert r.line_count == len(group)
        for q, v in ((0.5, r.p50), (0.9, r.p90), (0.99, r.p99)):
            assert v in group
            at_most = sum(1 for x in group if x <= v) / len(group)
            below = sum(1 for x in group if x < v) / len(group)
            assert at_most >= q - 0.01 and below <= q + 0.01


def test_heavy_hitters_are_complete_and_exact(spark, sf01):
    star = _star(spark, sf01)
    got = {r.product_id: r.approx_lines for r in approximate.approx_top_products(star.fact).collect()}
    counts = Counter(r.product_id for r in star.fact.select("product_id").collect())
    n = sum(counts.values())
    assert {p for p, c in counts.items() if c >= 0.001 * n} == set(got)
    assert all(abs(got[p] - counts[p]) <= 0.0001 * n for p in got)


def test_sample_is_a_repeatable_per_store_share_of_fact_lines(spark, sf01):
    star = _star(spark, sf01)
    sample = approximate.stratified_line_sample(star.fact)
    rows = sample.collect()
    again = Counter(tuple(r) for r in approximate.stratified_line_sample(star.fact).collect())
    assert Counter(tuple(r) for r in rows) == again
    fact = Counter(tuple(r) for r in star.fact.collect())
    for row, k in Counter(tuple(r) for r in rows).items():
        assert fact[row] >= k
    per_store = Counter(r.store_id for r in star.fact.select("store_id").collect())
    sampled = Counter(r.store_id for r in rows)
    for store, n in per_store.items():
        assert abs(sampled.get(store, 0) - 0.01 * n) <= 4 * math.sqrt(0.01 * n) + 2


def _brute_itemsets(item_sets, min_support):
    n = len(item_sets)
    labels = sorted(set().union(*item_sets))
    frequent = {}
    size = 1
    current = [frozenset([x]) for x in labels]
    while current:
        counts = {s: sum(1 for b in item_sets if s <= b) for s in current}
        kept = {s: c for s, c in counts.items() if c >= min_support * n}
        frequent.update(kept)
        size += 1
        keys = sorted({x for s in kept for x in s})
        current = [frozenset(c) for c in itertools.combinations(keys, size)
                   if all(frozenset(sub) in kept for sub in itertools.combinations(c, size - 1))]
    return frequent, n


def test_frequent_sets_and_rules_match_brute_force(spark, sf01):
    star = _star(spark, sf01)
    item_sets = [frozenset(r["items"]) for r in baskets.invoice_baskets(star.fact, star.dim_products).collect()]
    frequent, n = _brute_itemsets(item_sets, 0.01)
    got = {frozenset(r["items"]): (r.basket_count, r.support, r.set_size)
           for r in baskets.frequent_subcategory_sets(star.fact, star.dim_products).collect()}
    assert set(got) == set(frequent)
    for s, c in frequent.items():
        assert got[s][0] == c and math.isclose(got[s][1], c / n) and got[s][2] == len(s)
    expected_rules = {}
    for s, c in frequent.items():
        if len(s) < 2:
            continue
        for y in s:
            x = s - {y}
            confidence = c / frequent[x]
            if confidence >= 0.3:
                expected_rules[(tuple(sorted(x)), y)] = (c / n, confidence, confidence / (frequent[frozenset([y])] / n))
    rules = {(tuple(r.antecedent), r.consequent): (r.support, r.confidence, r.lift)
             for r in baskets.subcategory_association_rules(star.fact, star.dim_products).collect()}
    assert set(rules) == set(expected_rules)
    for key, values in expected_rules.items():
        assert all(math.isclose(a, b, rel_tol=1e-9) for a, b in zip(rules[key], values))
