"""The operators of this package applied to a folder of tables, each with its working parameters.

Every function takes a session and the folder that holds ``documents.parquet``
and its companions, and reads whole tables.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.llm import byte_pairs, contamination, frequent_lines, language_model, licences, near_duplicates
from loomline.llm import neighbours, quality, repeats, secrets, toxicity, word_runs
from loomline.llm.corpus import id_remainder, read_table

RANK_FILE = "byte_bpe_50k.tiktoken"


def read_ranks(folder: str | None = None) -> bytes:
    """The merge ranks in the tokenizer folder, by default the one that TOKENIZER_DIR names."""
    return Path(folder or os.environ["TOKENIZER_DIR"], RANK_FILE).read_bytes()


def vector_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """The five nearest vectors for every fiftieth id, by cosine."""
    return neighbours.nearest_neighbours(read_table(spark, folder, "embeddings"), F.col("vec_id") % 50 == 0)


def document_toxicity(spark: SparkSession, folder: str) -> DataFrame:
    """A toxicity score for each document; a fifth of the documents is never learned from."""
    docs = read_table(spark, folder, "documents")
    model = toxicity.fit_toxicity(docs, read_table(spark, folder, "labels"), id_remainder(5) != 0)
    scored = docs.select("doc_id", toxicity.toxicity_score(model, F.col("text")).alias("score"))
    return _judged(scored, id_remainder(5) == 0, 0.5)


def _judged(scored: DataFrame, held_out: Column, threshold: float) -> DataFrame:
    return scored.select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= threshold).cast("int").alias("predicted")
    )


def document_licences(spark: SparkSession, folder: str) -> DataFrame:
    """Licence notices found in the documents."""
    return licences.find_licences(read_table(spark, folder, "documents"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document earlier documents already hold, and a digest of the rest."""
    found = repeats.without_repeats(read_table(spark, folder, "documents"))
    removed = F.aggregate(
        F.sequence(F.lit(1), F.size("spans")), F.lit(0).cast("long"), lambda total, i: total + F.get("spans", i - 1) * F.when(i % 2 == 0, 1).otherwise(-1)
    )
    removed = F.when(F.size("spans") > 0, removed).otherwise(F.lit(0).cast("long"))
    return found.select(
        "doc_id",
        (F.length("kept") + removed).cast("long").alias("n_bytes"),
        removed.alias("n_removed"),
        (F.size("spans") / 2).cast("long").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def token_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's token count, with digests of its ids and of the text decoded from them."""
    ranks = read_ranks()
    encoded = byte_pairs.encode_texts(read_table(spark, folder, "documents"), ranks)
    return encoded.select(
        "doc_id",
        (F.length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_pairs.decoded_bytes(F.col("ids"), ranks), 256).alias("decoded_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    groups = near_duplicates.near_duplicate_groups(read_table(spark, folder, "documents"))
    return groups.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, word for word or reworded."""
    return contamination.contaminated_documents(
        read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")
    )


def language_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is under word counts and under the language model."""
    return language_model.score_documents(read_table(spark, folder, "documents"), id_remainder(7) != 2, read_ranks())


def document_quality(spark: SparkSession, folder: str) -> DataFrame:
    """A quality score for each document; a quarter of the documents is never learned from."""
    docs = read_table(spark, folder, "documents")
    model = quality.fit_quality(docs, read_table(spark, folder, "labels"), id_remainder(4) != 2)
    return _judged(quality.quality_scores(docs, model), id_remainder(4) == 2, 0.7)


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets found in the documents, by position, with a digest in place of the value."""
    found = secrets.find_secrets(read_table(spark, folder, "documents"))
    return found.select("doc_id", "start", "end", "score", F.sha2("value", 256).alias("value_sha256"))


def frequent_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """How many lines of each document ten or more documents share, and a digest of the rest."""
    kept = frequent_lines.without_frequent_lines(read_table(spark, folder, "documents"), least_documents=10)
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def run_summary(docs: DataFrame) -> DataFrame:
    """For each row of ``docs`` its periodic runs: their number, the one with most rounds, and digests.

    Of runs with equally many rounds the first, and then the one of the shortest period, is reported.
    """
    found = word_runs.periodic_runs(docs)

    def longer(top: Column, run: Column) -> Column:
        return F.when(run["length"] * top["period"] > top["length"] * run["period"], run).otherwise(top)

    def line(run: Column) -> Column:
        return F.concat(F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))

    most = F.aggregate("runs", F.get("runs", F.lit(0)), longer)
    return found.withColumn("most", most).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "most.start",
        "most.length",
        "most.period",
        F.expr("1000 * most.length div most.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform("runs", line), "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"),
    )
