import hashlib
import string
from collections import Counter

import pytest

from loomline.llm import frequent_lines, reports

BLANKS = " \t\n\x0b\f\r"
LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def plain(texts, least_documents, least_length=1):
    keys = [[line.strip(BLANKS).translate(LOWER) for line in (t or "").split("\n")] for _, t in texts]
    documents = Counter(k for own in keys for k in set(own))
    out = []
    for (i, t), own in zip(texts, keys, strict=True):
        gone = [len(k) >= least_length and documents[k] >= least_documents for k in own]
        kept = [line for line, g in zip((t or "").split("\n"), gone, strict=True) if not g]
        out.append((i, "\n".join(kept), len(own), sum(gone)))
    return sorted(out, key=str)


def found(df):
    assert df.columns == ["doc_id", "text", "n_lines", "n_dropped"]
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_odd_documents(odd_docs, odd_texts):
    for least in (1, 2, 4):
        assert found(frequent_lines.without_frequent_lines(odd_docs, least)) == plain(odd_texts, least)


@pytest.mark.parametrize("few", [True, False])
def test_lines_shared_by_some(spark, monkeypatch, few):
    """Made-up pages; shared lines are looked up once in every task and once by hash."""
    if not few:
        monkeypatch.setattr(frequent_lines, "stored_broadcast_if_small", lambda df: df.hint("merge"))
    texts = [(i, "\n".join(["\t Menu\r", "É", "Straße", f"own {i}", "x" * (i % 3), "é", "MENU", ""][i % 5 :])) for i in range(40)]
    texts += [(100, "menu\n" * 20_000 + "end"), (101, "\n"), (102, "menu")]
    docs = spark.createDataFrame(texts, "doc_id long, text string").repartition(5)
    for least, length in ((8, 1), (9, 2), (17, 0)):
        assert found(frequent_lines.without_frequent_lines(docs, least, length)) == plain(texts, least, length)


def test_no_documents(no_docs):
    assert frequent_lines.without_frequent_lines(no_docs, 1).count() == 0


def test_report_on_documents(spark, sf001):
    rows = spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()
    expected = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, t, n, d in plain([tuple(r) for r in rows], 10)]
    report = reports.frequent_line_removal(spark, sf001)
    assert report.columns == ["doc_id", "n_lines", "n_dropped", "kept_sha256"]
    assert sorted(map(tuple, report.collect())) == sorted(expected)
    assert sum(r[2] for r in expected) > 0
