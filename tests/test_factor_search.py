"""The search for the best items of every user, against all pairs."""

from __future__ import annotations

import numpy as np

from loomline.operators.factor_search import best_items


def test_best_items_are_those_of_all_pairs_across_blocks(spark):
    random = np.random.default_rng(5)
    users, items = random.normal(size=(70, 4)).astype("float32"), random.normal(size=(1500, 4)).astype("float32")
    items *= random.lognormal(size=(1500, 1)).astype("float32")
    users[3] = 0
    frames = [
        spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "id int, features array<float>")
        for vectors in (users, items)
    ]
    found = {}
    for r in best_items(*frames, k=5, users_per_block=30, items_per_block=700).collect():
        found.setdefault(r.user, {})[r["rank"]] = (r["item"], r.score)
    scores = users @ items.T
    assert len(found) == 70
    for user, ranked in found.items():
        assert sorted(ranked) == [1, 2, 3, 4, 5]
        got = [ranked[n] for n in range(1, 6)]
        assert np.allclose([s for _, s in got], np.sort(scores[user])[::-1][:5], atol=1e-4)
        assert np.allclose([scores[user, i] for i, _ in got], [s for _, s in got], atol=1e-4)


def test_users_get_all_items_if_there_are_fewer_than_asked_for(spark):
    users = spark.createDataFrame([(7, [1.0, 0.0])], "id int, features array<float>")
    items = spark.createDataFrame([(1, [-1.0, 0.0]), (2, [2.0, 1.0])], "id int, features array<float>")
    assert [tuple(r) for r in best_items(users, items, k=3).orderBy("rank").collect()] == [(7, 2, 2.0, 1), (7, 1, -1.0, 2)]
