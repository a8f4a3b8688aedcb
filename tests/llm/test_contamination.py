import random

from loomline.llm import contamination
from tests.llm.conftest import prose


def plain_common(a, b):
    row = [0] * (len(b) + 1)
    for x in a:
        before = row[:]
        for j, y in enumerate(b):
            row[j + 1] = before[j] + 1 if x == y else max(before[j + 1], row[j])
    return row[-1]


def test_common_words_match_the_table_of_the_textbook():
    rng = random.Random(3)
    for _ in range(200):
        a, b = ([rng.choice("abcdef") for _ in range(rng.randint(0, 70))] for _ in range(2))
        assert contamination.common_words(a, b) == plain_common(a, b)


def test_whole_and_reworded_items_are_found_and_clean_texts_are_not(spark):
    rng = random.Random(4)
    items = [(i, f"{prose(1000 + i, rng.randint(20, 50))}. {prose(2000 + i, 6)}.") for i in range(30)]
    docs, wanted = [], set()
    for i in range(200):
        text = prose(i, rng.choice([30, 300, 1500]))
        if i % 4 == 0:
            words = items[i % 30][1].split()
            if i % 8 == 0:  # reworded: every tenth word is another one
                words = [w if k % 10 else "other" for k, w in enumerate(words)]
            at = rng.randrange(len(text))
            text = f"{text[:at]} {' '.join(words).upper()} {text[at:]}"
            wanted.add((i, i % 30))
        docs.append((i, text))
    found = contamination.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} == wanted


def test_every_item_of_mixed_lengths_is_found_alone_and_among_others(spark):
    rng = random.Random(5)
    items = [(i, prose(5000 + i, rng.choice([10, 15, 25, 60, 150]))) for i in range(600)]
    docs = [(i, f"{prose(i, 200)} {text} {prose(9000 + i, 200)}") for i, text in items]
    docs.append((1000, " ".join(text for _, text in items)))
    found = contamination.contaminated_documents(
        spark.createDataFrame(docs, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    ).collect()
    assert {(r.doc_id, r.item_id) for r in found} >= {(k, i) for i, _ in items for k in (i, 1000)}


def test_odd_documents_and_items(odd_docs, no_docs, spark):
    items = spark.createDataFrame(
        [(1, prose(2, 80), "x"), (1, prose(2, 80), "x"), (2, None, "x"), (3, " ... ", "x"), (None, "short", "x")],
        "item_id long, text string, doc_id string",
    )
    found = {(r.doc_id, r.item_id) for r in contamination.contaminated_documents(odd_docs, items).collect()}
    assert found == {(1, 1), (7, 1), (11, 1), (None, 1), (10, None)}
    assert contamination.contaminated_documents(no_docs, items).count() == 0
    assert contamination.contaminated_documents(odd_docs, items.limit(0)).count() == 0


def test_leading_directions_are_those_of_the_full_decomposition():
    import numpy as np

    rng = np.random.default_rng(5)
    matrix = rng.normal(size=(400, 8)) * 2.0 ** -np.arange(8) @ rng.normal(size=(8, 60)) + 1e-3 * rng.normal(size=(400, 60))
    sketch = rng.normal(size=(60, 14))
    vectors, values = contamination.leading_directions(matrix.T @ (matrix @ sketch), sketch, 5)
    _, expected, directions = np.linalg.svd(matrix, full_matrices=False)
    assert np.allclose(values, expected[:5], rtol=1e-3)
    assert np.allclose(np.abs(np.sum(vectors.T * directions[:5], axis=1)), 1, atol=1e-3)
    # Fewer directions than asked for.
    flat = np.outer(np.ones(9), np.arange(4.0))
    vectors, values = contamination.leading_directions(flat.T @ flat @ np.eye(4), np.eye(4), 4)
    assert np.allclose(values[0], np.linalg.norm(flat)) and np.allclose(vectors.T @ vectors, np.eye(vectors.shape[1]), atol=1e-6)
