"""Purchase sequences, promotion reach and level breaks on made-up sales."""

from __future__ import annotations

import datetime as dt
import random
from itertools import product

import numpy as np
import pytest

from loomline.plans import level_breaks
from loomline.plans.purchase_sequences import purchase_sequences
from loomline.plans.reach import customer_sketches, promotion_customer_reach

START = dt.date(2024, 1, 1)


def day(n):
    return START + dt.timedelta(n)


def follows(days, wanted):
    at = 0
    for bought in days:
        if at < len(wanted) and wanted[at] in bought:
            at += 1
    return at == len(wanted)


def test_purchase_sequences_match_a_search_of_every_order(spark):
    rng = random.Random(8)
    groups = {1: ("A", "x"), 2: ("A", None), 3: (None, "x"), 4: ("B", "y")}
    lines = [(rng.randint(1, 30), rng.randint(1, 4), day(rng.randint(0, 6)), rng.choice(["Sale", "Sale", "Sale", "Return"])) for _ in range(330)]
    lines += [(99, 1, None, "Sale"), (98, 1, day(1), "sale"), (97, 1, day(1), None)]
    fact = spark.createDataFrame(lines, "customer_id long, product_id long, transaction_date date, transaction_type string")
    products = spark.createDataFrame([(i, *g) for i, g in groups.items()], "product_id long, category string, sub_category string")
    named = {i: "/".join(part or "N/A" for part in g) for i, g in groups.items()}
    bought = {}
    for customer, item, when, kind in lines:
        if kind == "Sale" and when:
            bought.setdefault(customer, {}).setdefault(when, set()).add(named[item])
    ordered = [[days[d] for d in sorted(days)] for days in bought.values()]
    expected = {}
    for length in range(2, 8):
        for wanted in product(sorted(named.values()), repeat=length):
            count = sum(follows(days, wanted) for days in ordered)
            if count >= 0.25 * len(ordered):
                expected[wanted] = (length, count, count / len(ordered))
    found = {tuple(r.groups): (r.sequence_length, r.customer_count, r.support) for r in purchase_sequences(fact, products).collect()}
    assert found == expected and len(found) > 20
    assert purchase_sequences(fact.limit(0), products).count() == 0


def test_reach_counts_a_customer_once_over_days_and_groups(spark):
    lines = [(c, 1 + c % 2, 1 + d % 2, day(d)) for c in range(3000) for d in (0, 1, 5)] + [(7, 1, 1, None)]
    fact = spark.createDataFrame(lines, "customer_id long, store_id long, product_id long, transaction_date date")
    stores = spark.createDataFrame([(1, "Spain"), (2, None)], "store_id long, country string")
    products = spark.createDataFrame([(1, "A", None), (2, "B", "y")], "product_id long, category string, sub_category string")
    promotions = spark.createDataFrame(
        [(day(0), day(1), None, None), (day(1), day(1), "A", None), (day(0), day(9), "B", "y"), (day(3), day(2), None, None), (None, day(2), None, None)],
        "start_date date, end_date date, category string, sub_category string",
    )
    found = {tuple(r)[:5]: r.approx_customers for r in promotion_customer_reach(customer_sketches(fact, stores, products), promotions).collect()}
    exact = {(day(0), day(1), None, None, c): 1500 for c in ("Spain", None)} | {(day(0), day(9), "B", "y", c): 1500 for c in ("Spain", None)}
    assert set(found) == set(exact) and all(abs(found[k] / n - 1) < 0.05 for k, n in exact.items())


def cost(values, firsts, penalty):
    ends = [*firsts[1:], len(values)]
    return sum(((values[a:b] - values[a:b].mean()) ** 2).sum() + penalty for a, b in zip(firsts, ends, strict=True))


def divisions(n, shortest, first=0):
    yield [first]
    for a in range(first + shortest, n - shortest + 1):
        for rest in divisions(n, shortest, a):
            yield [first, *rest]


@pytest.mark.parametrize("seed", range(5))
def test_levels_have_the_least_cost(seed):
    rng = np.random.default_rng(seed)
    values = np.r_[rng.poisson(3, 7), rng.poisson(12, 6), rng.poisson(5, 6)].astype(float)
    penalty = 0.5 * np.mean(np.diff(values) ** 2) / 2 * np.log(len(values))
    found = level_breaks.levels(values, shortest=3, strictness=0.5)
    best = min(cost(values, d, penalty) for d in divisions(len(values), 3))
    assert abs(cost(values, found, penalty) - best) < 1e-6
    assert found == level_breaks.levels(values + 1000, shortest=3, strictness=0.5)


def test_planted_breaks_are_found_and_flat_stores_have_one_level(spark):
    rng = random.Random(3)
    lines = [(1, f"{d}-{i}", day(d)) for d in range(200) for i in range(20 if d < 90 else 30) if rng.random() < 0.9]
    lines += [(2, f"flat {d}-{i}", day(d)) for d in range(0, 200) for i in range(2) for _ in range(2)] + [(1, None, day(3)), (1, "x", None)]
    fact = spark.createDataFrame(lines, "store_id long, invoice_id string, transaction_date date")
    found = sorted(tuple(r) for r in level_breaks.store_sales_level_breaks(fact).collect())
    assert [r[:3] for r in found] == [(1, day(0), day(89)), (1, day(90), day(199)), (2, day(0), day(199))]
    assert found[0][4] is None and abs(found[1][4] - 9) < 1 and found[2][3:] == (2.0, None)
    assert level_breaks.store_sales_level_breaks(fact.limit(0)).count() == 0
