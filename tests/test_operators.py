"""Distributed operators against brute-force versions on small generated rows."""

from __future__ import annotations

import random

from loomline.operators.components import connected_components, star_links
from loomline.operators.ranking import count_ahead


def _brute_ahead(rows, descending):
    out = {}
    for i, (g, v) in enumerate(rows):
        if v is None:
            out[i] = None
            continue
        better = [w for (h, w) in rows if h == g and w is not None and ((w > v) if descending else (w < v))]
        out[i] = len(better)
    return out


def test_count_ahead_matches_brute_force_with_ties_nulls_and_a_hot_group(spark):
    rnd = random.Random(3)
    rows = []
    for i in range(600):
        group = "hot" if i % 3 else rnd.choice(["a", "b", None])
        value = None if rnd.random() < 0.05 else rnd.randint(0, 40)
        rows.append((group, value))
    df = spark.createDataFrame([(i, g, v) for i, (g, v) in enumerate(rows)], "rid int, g string, v bigint")
    for descending in (False, True):
        got = {
            r.rid: r.n_ahead
            for r in count_ahead(df, "v", by=["g"], descending=descending, buckets=7).collect()
        }
        assert got == _brute_ahead(rows, descending)


def test_count_ahead_without_groups_and_nonnull_totals(spark):
    values = [5.5, 1.0, 1.0, None, 3.25, 9.0, 5.5]
    df = spark.createDataFrame([(i, v) for i, v in enumerate(values)], "rid int, v double")
    out = {r.rid: (r.n_ahead, r.total) for r in count_ahead(df, "v", out_nonnull="total", buckets=3).collect()}
    assert out == {0: (3, 6), 1: (0, 6), 2: (0, 6), 3: (None, 6), 4: (2, 6), 5: (5, 6), 6: (3, 6)}


def _union_find(n_nodes, edges):
    parent = list(range(n_nodes))

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for a, b in edges:
        ra, rb = find(a), find(b)
        if ra != rb:
            parent[max(ra, rb)] = min(ra, rb)
    comp = {}
    for v in range(n_nodes):
        comp.setdefault(find(v), []).append(v)
    return {v: min(members) for members in comp.values() for v in members}


def test_connected_components_match_union_find_on_chains_and_random_links(spark):
    rnd = random.Random(11)
    n = 300
    edges = [(i, i + 1) for i in range(0, 60)]  # a long chain
    edges += [(rnd.randrange(n), rnd.randrange(n)) for _ in range(120)]
    nodes = spark.createDataFrame([(i,) for i in range(n)], "node bigint")
    links = spark.createDataFrame(edges, "src bigint, dst bigint")
    got = {r.node: r.component for r in connected_components(nodes, links).collect()}
    assert got == _union_find(n, edges)


def test_star_links_connect_each_member_to_the_smallest(spark):
    members = spark.createDataFrame(
        [(5, "k1"), (3, "k1"), (9, "k1"), (4, "k2"), (None, "k1"), (7, None)], "node bigint, key string"
    )
    assert sorted(tuple(r) for r in star_links(members).collect()) == [(5, 3), (9, 3)]


def test_keep_referenced_gives_the_same_rows_on_every_path(spark):
    from collections import Counter

    from loomline.operators.keys import keep_referenced

    lines = spark.createDataFrame(
        [(i, i % 7 if i % 11 else None, i % 5) for i in range(200)], "line int, customer_id bigint, store_id bigint"
    )
    customers = spark.createDataFrame([(c,) for c in (0, 1, 2, 3, 4, 5)], "customer_id bigint")
    stores = spark.createDataFrame([(s,) for s in (0, 1, 2)], "store_id bigint")
    refs = {"customer_id": customers, "store_id": stores}
    expected = Counter(
        tuple(r) for r in lines.collect()
        if r.customer_id is not None and r.customer_id in {0, 1, 2, 3, 4, 5} and r.store_id in {0, 1, 2}
    )
    for limit in (1_000_000, 3, 0):
        got = Counter(tuple(r) for r in keep_referenced(lines, refs, max_broadcast_rows=limit).collect())
        assert got == expected


def test_identity_clusters_match_union_find_on_real_customers(spark, sf01):
    import re

    from loomline import entrypoints
    from loomline.plans.star import Star

    customers = Star.from_parquet(spark, sf01).silver_customers.select("customer_id", "email", "telephone").collect()
    ids = sorted({r.customer_id for r in customers if r.customer_id is not None})
    index = {c: i for i, c in enumerate(ids)}
    holders = {}
    for r in customers:
        if r.customer_id is None:
            continue
        if r.email is not None and r.email.strip().lower():
            holders.setdefault("e:" + r.email.strip().lower(), []).append(index[r.customer_id])
        phone = re.sub(r"[^0-9]", "", r.telephone) if r.telephone is not None else ""
        if phone:
            holders.setdefault("p:" + phone, []).append(index[r.customer_id])
    edges = [(members[0], m) for members in holders.values() for m in members[1:]]
    smallest = _union_find(len(ids), edges)
    expected_cluster = {ids[i]: ids[c] for i, c in smallest.items()}
    sizes = {}
    for c in expected_cluster.values():
        sizes[c] = sizes.get(c, 0) + 1
    got = {r.customer_id: (r.cluster_id, r.cluster_size) for r in entrypoints.customer_identity_clusters(spark, sf01).collect()
           if r.customer_id is not None}
    assert got == {c: (k, sizes[k]) for c, k in expected_cluster.items()}
    assert any(size > 1 for size in sizes.values())


def test_keep_referenced_with_a_superset_key_source(spark):
    from collections import Counter

    from loomline.operators.keys import keep_referenced

    lines = spark.createDataFrame([(i, i % 9) for i in range(100)], "line int, customer_id bigint")
    source = spark.createDataFrame([(i % 12,) for i in range(300)], "customer_id bigint")
    customers = spark.createDataFrame([(c,) for c in range(5)], "customer_id bigint")
    expected = Counter(tuple(r) for r in lines.collect() if r.customer_id < 5)
    got = keep_referenced(lines, {"customer_id": customers}, max_broadcast_rows=2, key_source=source)
    assert Counter(tuple(r) for r in got.collect()) == expected


def test_count_ahead_each_matches_single_measure_ranks(spark):
    import random

    rnd = random.Random(5)
    rows = [(i, rnd.randint(0, 9), None if i % 13 == 0 else round(rnd.random() * 50, 2)) for i in range(300)]
    df = spark.createDataFrame(rows, "rid bigint, a bigint, b double")
    from loomline.operators.ranking import count_ahead_each

    got = {r.rid: (r["__ahead_a"], r["__ahead_b"], r.n) for r in count_ahead_each(df, {"a": True, "b": False}, total="n").collect()}
    for rid, a, b in rows:
        ahead_a = sum(1 for _, x, _ in rows if x > a)
        ahead_b = None if b is None else sum(1 for _, _, y in rows if y is not None and y < b)
        assert got[rid] == (ahead_a, ahead_b, len(rows))


def test_long_chains_in_any_order_are_one_component(spark):
    import random

    ids = list(range(1000))
    shuffled = random.Random(5).sample(ids, len(ids))
    for order in (shuffled, [0, *reversed(ids[1:])]):
        links = spark.createDataFrame(list(zip(order, order[1:], strict=False)), "src long, dst long")
        nodes = spark.createDataFrame([(i,) for i in ids], "node long")
        assert {r.component for r in connected_components(nodes, links).collect()} == {0}
