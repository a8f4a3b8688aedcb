import random

import numpy as np
import pytest

from loomline.llm import reports, word_runs


def plain(w):
    """Runs by trying every period at every place."""
    found = []
    for q in range(1, len(w) // 4 + 1):
        i = 0
        while i + q < len(w):
            j = i
            while j + q < len(w) and w[j] == w[j + q]:
                j += 1
            length = j - i + q
            if length >= max(6, 4 * q) and not any(w[i : j + q - r] == w[i + r : j + q] for r in range(1, q)):
                found.append((i, length, q))
            i = j + 1
    return sorted(found, key=lambda run: (run[0], run[2]))


@pytest.mark.parametrize("share", [1, 40])
def test_random_loops(monkeypatch, share):
    monkeypatch.setattr(word_runs, "MERGE_SHARE", share)
    rng = random.Random(share)
    for _ in range(300):
        words = []
        for _ in range(rng.randint(0, 9)):
            loop = [rng.choice("abc") for _ in range(rng.randint(1, 7))]
            words += (loop * rng.randint(1, 6))[: rng.randint(1, 40)]
        assert word_runs.find_runs(word_runs.number_words(words)) == plain(words)


def test_long_loops():
    assert word_runs.find_runs(np.zeros(200_000, np.int64)) == [(0, 200_000, 1)]
    assert word_runs.find_runs(np.arange(200_000) % 999) == [(0, 200_000, 999)]


def test_odd_documents(odd_docs, odd_texts, spark):
    looped = [(20, "go  on\tand on and\non and on and on!"), (None, "Ha ha ha ha ha ha ha"), (21, "ha ha " * 6)]
    docs = odd_docs.select("doc_id", "text", "part").unionByName(
        spark.createDataFrame([(*t, 1) for t in looped], "doc_id long, text string, part int")
    )
    found = {(r.doc_id, r.collapsed, tuple(map(tuple, r.runs))) for r in word_runs.periodic_runs(docs).collect()}
    expected = set()
    for i, text in odd_texts + looped:
        words = (text or "").encode().split()
        runs = plain(words) if len(words) < 1000 else []
        gone = {k for s, n, q in runs for k in range(s + q, s + n)}
        expected.add((i, b" ".join(w for k, w in enumerate(words) if k not in gone).decode(), tuple(runs)))
    assert found == expected


def test_summary_picks_the_run_with_most_rounds(spark):
    texts = [(1, "a b a b a b a b x c c c c c c"), (2, "c c c c c c x d d d d d d"), (3, None)]
    found = reports.run_summary(spark.createDataFrame(texts, "doc_id long, text string")).orderBy("doc_id").collect()
    assert [tuple(r)[:6] for r in found] == [(1, 2, 9, 6, 1, 6000), (2, 2, 0, 6, 1, 6000), (3, 0, None, None, None, None)]


def test_no_documents(no_docs):
    assert word_runs.periodic_runs(no_docs).count() == 0
