"""Units lost while a product was out of stock, against a plain match of days and periods."""

from __future__ import annotations

import datetime as dt
import random

from loomline.plans.inventory import stockout_lost_sales

START = dt.date(2024, 1, 1)


def plain(lines, counts, stores, products):
    held = {}
    for s, p, day, units in counts:
        if None not in (s, p, day, units) and s in stores and p in products:
            held.setdefault((s, p), {}).setdefault(day, []).append(units)
    latest = max(day for days in held.values() for day in days)
    first = min(day for _, _, day, _ in lines if day)
    found = []
    for (s, p), days in held.items():
        dates = sorted(days)
        out = [max(days[d]) <= 0 for d in dates]
        for i, d in enumerate(dates):
            if not out[i] or (i and out[i - 1]):
                continue
            back = next((dates[j] for j in range(i, len(dates)) if not out[j]), None)
            to = back - dt.timedelta(1) if back else latest

            def units(a, b):
                return sum(q or 0 for s2, p2, day, q in lines if (s2, p2) == (s, p) and day and a <= day <= b)

            before, during = units(d - dt.timedelta(90), d - dt.timedelta(1)), units(d, to)
            n = (to - d).days + 1
            lost = max(before * n / 90 - during, 0.0) if (d - first).days >= 90 else None
            found.append((s, p, d, to, n, before, during, lost))
    return sorted(found)


def test_lost_units_of_random_stock_outs(spark):
    rng = random.Random(4)

    def day(n):
        return START + dt.timedelta(n)

    lines = [(rng.randint(1, 2), rng.randint(1, 3), day(rng.randint(0, 400)), rng.choice([1, 2, 5, -1, None])) for _ in range(900)]
    lines += [(1, 1, None, 7)]
    counts = [(rng.randint(1, 3), rng.randint(1, 4), day(30 * rng.randint(0, 13)), rng.choice([0, 0, -1, 3])) for _ in range(75)]
    counts += [(1, 1, None, 0), (1, 1, day(5), None), (None, 1, day(6), 0), (1, 2, day(380), 0)]
    keys = [spark.createDataFrame([(i,) for i in known], f"{name} long") for known, name in (([1, 2, None], "store_id"), ([1, 2, 3], "product_id"))]
    fact = spark.createDataFrame(lines, "store_id long, product_id long, transaction_date date, quantity long").repartition(3)
    snapshots = spark.createDataFrame(counts, "store_id long, product_id long, snapshot_date date, units_on_hand long")
    found = sorted(tuple(r) for r in stockout_lost_sales(fact, snapshots, *keys).collect())
    expected = plain(lines, counts, {1, 2}, {1, 2, 3})
    assert [r[:7] for r in found] == [r[:7] for r in expected] and len(found) > 5
    assert all(a is b is None or abs(a - b) < 1e-9 for a, b in zip([r[7] for r in found], [r[7] for r in expected], strict=True))
    assert any(r[7] for r in found) and any(r[7] is None for r in found)


def test_no_counts_and_no_sales(spark):
    fact = spark.createDataFrame([], "store_id long, product_id long, transaction_date date, quantity long")
    snapshots = spark.createDataFrame([(1, 1, START, 0)], "store_id long, product_id long, snapshot_date date, units_on_hand long")
    stores, products = spark.createDataFrame([(1,)], "store_id long"), spark.createDataFrame([(1,)], "product_id long")
    assert [tuple(r) for r in stockout_lost_sales(fact, snapshots, stores, products).collect()] == [(1, 1, START, START, 1, 0, 0, None)]
    assert stockout_lost_sales(fact, snapshots.limit(0), stores, products).count() == 0
