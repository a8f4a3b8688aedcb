"""A corpus made ready for training a language model, in five stages.

Each stage gets the documents that the one before it kept, works on all of them,
and writes its result as a table before the next one starts, so a stage can be
looked at and a lost executor repeats one stage only.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.llm import byte_pairs, contamination, near_duplicates, secrets, toxicity
from loomline.llm.corpus import read_table
from loomline.llm.reports import read_ranks
from loomline.session import fresh_folder

LEAST_TOXIC = 0.5


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model, trained on all labelled ones among them, does not reject.

    NULL and empty texts are judged by the share of toxic documents alone; repeated rows all stay or all go.
    """
    model = toxicity.fit_toxicity(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.toxicity_score(model, F.col("text")) < LEAST_TOXIC)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near-duplicates, and those without an id.

    Documents without a word are alike, so one of them stays.  Rows that repeat an id stay together.
    """
    groups = near_duplicates.near_duplicate_groups(docs)
    kept = groups.where(F.col("doc_id") == F.col("component_id")).select("doc_id").distinct()
    return docs.join(kept, "doc_id", "left_semi").unionByName(docs.where(F.col("doc_id").isNull()))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item; those without a text or an id hold none that could be reported."""
    leaks = contamination.contaminated_documents(docs, read_table(spark, sf_dir, "benchmark"))
    return docs.join(leaks.select("doc_id").distinct(), "doc_id", "left_anti")


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked and their lengths, if given, counted anew."""
    masked = docs.withColumn("text", secrets.without_secrets(F.col("text")))
    if "n_chars" not in docs.columns:
        return masked
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, decoded again to check that they give its text; NULL texts have none."""
    others = [c for c in docs.columns if c in ("lang", "source")]
    encoded = byte_pairs.encode_texts(docs, read_ranks(), keep=("doc_id", *others), checked=True)
    return encoded.select("doc_id", *others, (F.length("ids") / 4).cast("long").alias("n_tokens"), "ids")


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``; each result is stored under the shared checkpoint folder."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        folder = fresh_folder(spark, name)
        stage(spark, docs, sf_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
