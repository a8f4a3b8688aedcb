import hashlib
import random

import pytest

from loomline.llm import prefix_trie

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256"]


def plain(turns, more=()):
    """The trie built node by node."""
    talks = {c: [] for c in more}
    for c, turn, role, text in turns:
        if c is not None:
            talks.setdefault(c, []).append((turn is not None, turn or 0, role or "", text or ""))
    members, ends = {}, {}
    for c, said in talks.items():
        path = tuple(t[2:] for t in sorted(said))
        for d in range(len(path) + 1):
            members.setdefault(path[:d], []).append(c)
        ends.setdefault(path, []).append(c)
    rows = []
    for path, inside in members.items():
        below = [p for p in members if p[: len(path)] == path]
        children = [p for p in below if len(p) == len(path) + 1]
        leaves = [p for p in below if not any(q[:-1] == p for q in members if q)]
        saved = sum((len(members[p]) - 1) * len(p[-1][1].split()) for p in below if p)
        digest = hashlib.sha256(",".join(map(str, sorted(ends.get(path, [])))).encode()).hexdigest()
        parent = min(members[path[:-1]]) if path else None
        rows.append((min(inside), len(path), parent, len(inside), len(children), len(leaves), saved, digest))
    return sorted(rows, key=str)


def found(df):
    assert df.columns == COLUMNS
    return sorted((tuple(r) for r in df.collect()), key=str)


def table(spark, turns):
    """Turns with columns whose names the operator also uses inside."""
    rows = [(*t, 1, "x") for t in turns]
    return spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, depth int, a string").repartition(4)


@pytest.mark.parametrize("busy", [1000, 3])
def test_shared_beginnings(spark, monkeypatch, busy):
    """Made-up conversations of up to 30 turns with few different turns."""
    monkeypatch.setattr(prefix_trie, "BUSY", busy)
    rng = random.Random(busy)
    turns = []
    for c in rng.sample(range(-20, 20_000), 60):
        length = rng.choice([1, 2, 3, 7, 8, 9, 16, 17, 30])
        turns += [(c, i, "user", "one two " * (rng.random() < 0.1) + "hello") for i in range(length)]
    silent = [5_000_000, -77]
    talks = spark.createDataFrame([(c,) for c in silent] + [(turns[0][0],), (None,)], "conv_id long")
    assert found(prefix_trie.prefix_trie(table(spark, turns), talks)) == plain(turns, silent)


def test_odd_turns(spark):
    """Made-up rows: NULLs, repeated rows, white space, one very long text."""
    turns = [
        (1, None, None, None),
        (1, 0, "user", ""),
        (2, None, "", ""),
        (2, 0, "user", None),
        (2, 1, "user", "word " * 50_000),
        (3, 4, "user", " a\tb\n"),
        (3, 4, "user", " a\tb\n"),
        (4, 1, "user", " a\tb\n"),
        (None, 1, "user", "lost"),
    ]
    assert found(prefix_trie.prefix_trie(table(spark, turns))) == plain(turns)


def test_no_turns(spark):
    nothing = table(spark, [(None, 1, "user", "lost")])
    assert found(prefix_trie.prefix_trie(nothing)) == []
