import math
import sys
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from loomline.llm import language_model as lm


def plain_base(texts, learned):
    words = [[*(t or "").encode().lower().split(), "end"] for t in texts]
    counts = Counter(w for own, learn in zip(words, learned, strict=True) if learn for w in own)
    n, v = sum(counts.values()), len(counts)
    rows = []
    for own in words:
        score = sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own)
        rows.append((len(own), sum(counts[w] > 0 for w in own), n, round(score, 6)))
    return sorted(rows)


def test_base_scores_of_odd_documents(odd_docs, odd_texts, rank_file):
    found = lm.score_documents(odd_docs, F.col("doc_id") % 5 != 2, rank_file).collect()
    learned = [i is not None and i % 5 != 2 for i, _ in odd_texts]
    wanted = plain_base([t for _, t in odd_texts], learned)
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in found) == wanted
    assert all(r.score < 0 and math.isfinite(r.score) for r in found)
    assert sum(r.held_out for r in found) == learned.count(False)
    # Smaller and more parts than the session's partitions give the same.
    many = lm.score_documents(odd_docs, F.col("doc_id") % 5 != 2, rank_file, part_bytes=5000).collect()
    assert sorted((r.n_tokens, r.n_known, r.train_tokens, round(r.base_score, 6)) for r in many) == wanted


def test_nothing_to_learn_from(odd_docs, no_docs, rank_file):
    assert lm.score_documents(no_docs, F.lit(True), rank_file).count() == 0
    rows = lm.score_documents(odd_docs, F.lit(False), rank_file).collect()
    assert all(r.train_tokens == 0 and r.n_known == 0 and r.base_score == 0 and r.score < 0 for r in rows)


def odds(weights, layout, texts):
    return lm.log_odds(weights, layout, np.concatenate(texts).astype(np.int32), np.array([len(t) for t in texts]))


@pytest.fixture(scope="module")
def small_layout():
    counts = np.random.default_rng(3).integers(0, 50, 3000).astype(float)
    return lm.Layout.of(counts, [str(i).encode() for i in range(3000)])


def test_next_id_odds_sum_to_one(small_layout):
    weights = lm.first_weights(small_layout.priors)
    start = np.array([5, 900, 17] * 8, np.uint16)
    before = odds(weights, small_layout, [start])[0]
    after = odds(weights, small_layout, [np.append(start, np.uint16(i)) for i in range(3000)])
    assert np.exp(after - before).sum() == pytest.approx(1, abs=1e-3)


def test_a_text_scores_the_same_alone_and_among_others(small_layout):
    weights = lm.first_weights(small_layout.priors)
    texts = [np.random.default_rng(i).integers(0, 3000, n).astype(np.uint16) for i, n in enumerate((1, 15, 16, 17, 200))]
    together = odds(weights, small_layout, texts)
    assert together == pytest.approx([odds(weights, small_layout, [t])[0] for t in texts], rel=1e-4)


def test_gradients_match_differences(small_layout):
    """One small step along the slope lowers the loss on the same text."""
    weights = lm.first_weights(small_layout.priors)
    text = [np.tile(np.arange(40, dtype=np.uint16), 20)]
    scores = [odds(weights, small_layout, text)[0]]
    for _ in range(5):
        weights = lm.descend(weights, small_layout, text[0].astype(np.int32), np.array([800]), rate=0.01)
        scores.append(odds(weights, small_layout, text)[0])
    assert all(b > a for a, b in zip(scores, scores[1:], strict=False))


def test_attention_beats_counts_on_held_out_texts(spark, rank_file):
    rows = [(i, " ".join(["open the door", "close the window", "read a book"][(i + k) % 3] for k in range(40))) for i in range(300)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    scores = lm.score_documents(docs, F.col("doc_id") % 7 != 2, rank_file).where("held_out").collect()
    assert sum(r.score for r in scores) > sum(r.base_score for r in scores)


def test_every_round_reads_whole_texts(spark, rank_file, monkeypatch):
    texts = ["open the door " * 3000, "close the window", "", None]
    read = spark.sparkContext.accumulator(0)

    def only_reading(*_):
        def characters(batches):
            for batch in batches:
                read.add(sum(len(text.as_py() or "") for text in batch.column(0)))
            yield from ()

        return characters

    monkeypatch.setattr(lm, "_descent", only_reading)
    lm.train(spark.createDataFrame([(text,) for text in texts], "text string"), rank_file, rounds=2)
    assert read.value == 2 * sum(len(text or "") for text in texts)


def test_words_are_those_between_ascii_white_space():
    texts = [None, "", " \n ", "A b\x0bB\tÉ\x1cé  ", "\x85a a", "\u00a0", "end\r\n"]
    chunks = list(lm.Chunk.each(pa.chunked_array([texts[:3], texts[3:]], pa.string())))
    found = [chunk.words[code] for chunk in chunks for code in chunk.codes]
    assert found == [word for text in texts for word in [*(text or "").encode().lower().split(), lm.END]]
    assert [size for chunk in chunks for size in chunk.sizes] == [len((t or "").encode().split()) + 1 for t in texts]


def test_numbering_words_takes_no_python_call_for_each():
    texts, calls = pa.array([" ".join(map(str, range(5000)))]), []
    sys.setprofile(lambda *event: calls.append(event[1]))
    try:
        (chunk,) = lm.Chunk.each(texts)
    finally:
        sys.setprofile(None)
    assert len(chunk.words) == 5001
    assert len(calls) < 1000
