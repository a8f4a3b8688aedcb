"""Helpers that the text operators share."""

from __future__ import annotations

import math
import string

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from loomline.session import fresh_folder

# White space that separates words: space and the controls from tab to carriage return.
WORD_GAP = r"[\x20\x09-\x0D]+"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def whole_text(column: str = "text") -> Column:
    """The text, with NULL read as the empty text."""
    return F.coalesce(F.col(column), F.lit(""))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are."""
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def id_remainder(divisor: int, column: str = "doc_id") -> Column:
    """A fixed fold number per document: the checksum of its id as text, modulo ``divisor``.

    A NULL id falls in fold 0.
    """
    return F.coalesce(F.crc32(F.col(column).cast("string")) % divisor, F.lit(0)).cast("int")


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as a table to the shared checkpoint folder and read back, so that later steps start from it."""
    folder = fresh_folder(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def shuffle_width(spark: SparkSession) -> int:
    """How many partitions the session shuffles into."""
    return max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))


def sampled_ids(wanted: DataFrame, rows_per_class: int) -> tuple[list[Row], float]:
    """At most ``rows_per_class`` of the (doc_id, label) rows of each class, and what a model's logit lacks.

    A model fitted on the sample learns the sample's class ratio.  The second value,
    added to its bias, gives it the ratio among all the rows.
    """
    counts = dict(wanted.groupBy("label").count().collect())
    picked, shift = [], 0.0
    for value, sign in ((0, -1), (1, 1)):
        own = wanted.where(F.col("label") == value).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows_per_class).collect()
        if own:
            shift += sign * math.log(counts[value] / len(own))
        picked += own
    return picked, shift


def labelled_sample(
    docs: DataFrame, labels: DataFrame, label: str, fold: Column, rows_per_class: int
) -> tuple[list[tuple[str, int]], float]:
    """At most ``rows_per_class`` (text, label) rows of each class from the documents where ``fold`` holds.

    With them comes the correction of the bias that ``sampled_ids`` gives.  The rows with the smallest hash of their id are taken, so the sample is the
    same on every run.  Documents without a text, id or label are left out.
    The ids are picked before texts are read.
    """
    wanted = (
        labels.where(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull() & fold)
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .groupBy("doc_id")
        .agg(F.max("label").alias("label"))
    )
    picked, shift = sampled_ids(wanted, rows_per_class)
    if not picked:
        return [], shift
    few = docs.sparkSession.createDataFrame(picked, "doc_id bigint, label int")
    rows = (
        docs.where(F.col("text").isNotNull())
        .select("doc_id", "text")
        .join(F.broadcast(few), "doc_id")
        .select("text", "label", "doc_id")
        .collect()
    )
    return [(r.text, r.label) for r in sorted(rows, key=lambda r: (r.doc_id, r.text))], shift
