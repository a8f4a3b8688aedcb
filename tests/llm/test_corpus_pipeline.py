"""Each stage of the corpus pipeline on odd documents, and all of them in turn."""

import random

import numpy as np
import pytest

import corpus_pipeline

from tests.llm.conftest import SCHEMA, prose

SECRET = "password = 'tR7#kQ92!vLm'"  # made up for this test


@pytest.fixture(scope="module")
def folder(spark, odd_texts, tmp_path_factory):
    """Labelled documents, of which some insult, some are copies, one leaks an item and one holds a secret."""
    rng = random.Random(5)
    insults = ["idiot", "moron", "scum"]  # made up for this test
    texts = [(i, prose(i, 120)) for i in range(100, 260)]
    toxic = {i for i, _ in texts if i % 4 == 0}
    texts = [(i, " ".join(rng.sample(insults, 3) + [t]) if i in toxic else t) for i, t in texts]
    item = prose(9000, 30)
    texts += [(300, prose(101, 120)), (301, prose(301, 50) + " " + item + " " + prose(302, 50)), (302, prose(303, 80) + "\n" + SECRET)]
    root = tmp_path_factory.mktemp("tables")

    def save(name, rows, schema):
        spark.createDataFrame(rows, schema).coalesce(2).write.parquet(str(root / f"{name}.parquet"))

    save("documents", [(i, t, None, "a", len(t or ""), 1, 0.5) for i, t in odd_texts + texts], SCHEMA)
    save("labels", [(i, 1, int(i in toxic)) for i, _ in texts if i < 300], "doc_id long, quality int, toxic int")
    save("benchmark", [(1, item), (2, None)], "item_id long, text string")
    return str(root), toxic


def test_stages_in_turn(spark, folder, rank_file):
    sf_dir, toxic = folder
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    columns = docs.columns
    seen = {}
    for name, stage in corpus_pipeline.STAGES:
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        docs = stage(spark, docs, sf_dir).checkpoint()
        seen[name] = before - {r.doc_id for r in docs.select("doc_id").collect()}
        assert name == "encoding" or docs.columns == columns
        if name == "secrets":
            text = docs.where("doc_id = 302").first().text
            assert "tR7#kQ92!vLm" not in text and text.startswith(prose(303, 80)) and docs.where("doc_id = 302").first().n_chars == len(text)
            texts = {(r.doc_id, r.text or "") for r in docs.collect()}
    assert len(seen["toxicity"] & toxic) > 0.9 * len(toxic) and not seen["toxicity"] - toxic
    assert 300 in seen["near_duplicates"] and 101 not in seen["near_duplicates"] and seen["decontamination"] == {301}
    assert not seen["secrets"] and not seen["encoding"]
    from loomline.llm.byte_pairs import decode, parse_ranks

    tokens = {rank: token for token, rank in parse_ranks(rank_file).items()}
    rows = docs.collect()
    assert {(r.doc_id, decode(r.ids, tokens).decode()) for r in rows} == texts
    assert all(r.n_tokens == len(np.frombuffer(r.ids, "<u4")) for r in rows)


def test_stages_without_documents(spark, folder, no_docs, rank_file):
    docs = no_docs
    for name, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, folder[0])
        assert docs.count() == 0, name
