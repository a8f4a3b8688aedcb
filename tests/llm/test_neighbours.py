import numpy as np
from pyspark.sql import functions as F

from loomline.llm.neighbours import nearest_neighbours


def plain(rows, queries, wanted=5):
    ids = np.array(sorted(rows))
    table = np.array([rows[i] for i in ids], float)
    out = {}
    for q in queries:
        cosines = table @ np.array(rows[q], float) / np.linalg.norm(table, axis=1) / np.linalg.norm(rows[q])
        out[q] = [(int(i), float(c)) for i, c in sorted(zip(ids, cosines, strict=True), key=lambda p: (-round(p[1], 12), p[0])) if i != q][:wanted]
    return out


def answers(df):
    out = {}
    for r in sorted(df.collect(), key=lambda r: (r.query_id, r.rank)):
        out.setdefault(r.query_id, []).append((r.vec_id, r.score))
        assert r.rank == len(out[r.query_id])
    return out


def test_most_true_neighbours_are_found(spark):
    rng = np.random.default_rng(2)
    rows = {i: rng.normal(size=32).astype(np.float32).tolist() for i in range(3000)}
    found = answers(nearest_neighbours(spark.createDataFrame(list(rows.items()), "vec_id long, embedding array<float>"), F.col("vec_id") % 50 == 0, shard_rows=1500))
    wanted = plain(rows, range(0, 3000, 50))
    hits = sum(len({i for i, _ in wanted[q]} & {i for i, _ in found[q]}) for q in wanted)
    assert set(found) == set(wanted) and hits >= 0.9 * 5 * len(wanted)


def test_ties_copies_and_unusable_vectors(spark):
    nan, inf = float("nan"), float("inf")
    rows = [(i, [1.0, 2.0, 3.0]) for i in range(20)] + [(20, [3.0, 2.0, 1.0]), (25, [2.0, 4.0, 6.0])]
    odd = [(30, None), (31, [0.0, 0.0, 0.0]), (32, [1.0, None, 2.0]), (33, [nan, 1.0, 1.0]), (34, [inf, 1.0, 1.0]), (35, [1.0]), (None, [1.0, 2.0, 3.0])]
    table = spark.createDataFrame([(i, v, "x", 1) for i, v in rows + odd], "vec_id long, embedding array<double>, rank string, shard int")
    found = answers(nearest_neighbours(table, F.col("vec_id") % 5 == 0))
    assert set(found) == {0, 5, 10, 15, 20, 25}
    assert [i for i, _ in found[0]] == [1, 2, 3, 4, 5]
    assert [i for i, _ in found[5]] == [0, 1, 2, 3, 4]
    assert [i for i, _ in found[20]] == [0, 1, 2, 3, 4]
    few = answers(nearest_neighbours(table.where("vec_id in (0, 20)"), F.lit(True)))
    assert {q: [i for i, _ in a] for q, a in few.items()} == {0: [20], 20: [0]}


def test_no_vectors(spark):
    assert nearest_neighbours(spark.createDataFrame([], "vec_id long, embedding array<float>"), F.lit(True)).count() == 0
