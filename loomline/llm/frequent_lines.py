"""Removal of lines that many documents share: menus, footers, cookie notices.

A line's key is the line without white space at both ends and with A-Z in lower case.
Keys are found in three steps, all in Spark's own functions:

1. Each document gives each of its keys once, as a hash, and the documents of every
   hash are counted.  Counts are added up before they are sent, so a line that occurs
   everywhere costs one row per task.  The hashes at or over the threshold are stored.
2. Lines whose hash is among them are listed by position.  If the stored hashes are few
   they are sent to every task; otherwise both sides meet by hash.
3. Each document is put together again from the stretches between its dropped positions.

Hashes have 128 bits.  Every row is a document of its own, also where ids repeat or are
NULL; rows alike in id and text get the same result.  A NULL text is one empty line.
Keys shorter than ``least_length`` characters, by default empty ones, never go.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomline.llm.corpus import lower_ascii, whole_text
from loomline.operators.joins import stored_broadcast_if_small

BLANKS = " \t\n\x0b\f\r"


def _keys(text: Column) -> Column:
    """The key of each line, in order."""
    return F.transform(F.split(lower_ascii(text), "\n"), lambda line: F.btrim(line, F.lit(BLANKS)))


def _hashes(key: Column) -> list[Column]:
    return [F.xxhash64(key).alias("hash"), F.xxhash64(F.lit(1), key).alias("check")]


def frequent_keys(docs: DataFrame, least_documents: int, least_length: int = 1) -> DataFrame:
    """Hashes (hash, check) of the line keys that at least ``least_documents`` rows of ``docs`` hold."""
    keys = docs.select(F.explode(F.array_distinct(_keys(whole_text()))).alias("key"))
    counts = keys.where(F.length("key") >= least_length).select(*_hashes(F.col("key"))).groupBy("hash", "check").count()
    return counts.where(F.col("count") >= least_documents).select("hash", "check")


def without_frequent_lines(docs: DataFrame, least_documents: int = 10, least_length: int = 1) -> DataFrame:
    """Each row's doc_id and text without shared lines, with ``n_lines`` before and ``n_dropped``.

    ``docs`` needs ``doc_id`` and ``text``; other columns are ignored.  An empty table gives no rows.
    """
    texts = docs.select("doc_id", whole_text().alias("text")).withColumn("digest", F.xxhash64("text"))
    frequent = stored_broadcast_if_small(frequent_keys(docs, least_documents, least_length))
    lines = texts.select("doc_id", "digest", F.posexplode(_keys(F.col("text"))).alias("position", "key"))
    dropped = (
        lines.where(F.length("key") >= least_length)
        .select("doc_id", "digest", "position", *_hashes(F.col("key")))
        .join(frequent, ["hash", "check"])
        .groupBy(F.col("doc_id").alias("found_id"), F.col("digest").alias("found_digest"))
        .agg(F.array_sort(F.collect_set("position")).alias("dropped"))
    )
    same = F.col("doc_id").eqNullSafe(F.col("found_id")) & (F.col("digest") == F.col("found_digest"))
    split = texts.join(dropped, same, "left").select(
        "doc_id",
        "text",
        F.split("text", "\n").alias("lines"),
        F.coalesce("dropped", F.array().cast("array<int>")).alias("dropped"),
    )
    n_lines, n_dropped = F.size("lines"), F.size("dropped")
    # Stretch i lies between the dropped lines i - 1 and i, counted from 1; the ends count as dropped.
    edges = F.concat(F.array(F.lit(-1)), "dropped", F.array(n_lines))
    stretches = F.transform(
        F.arrays_zip(F.slice(edges, 1, n_dropped + 1).alias("a"), F.slice(edges, 2, n_dropped + 1).alias("b")),
        lambda gap: F.slice("lines", gap["a"] + 2, gap["b"] - gap["a"] - 1),
    )
    return split.select(
        "doc_id",
        F.when(n_dropped == 0, F.col("text")).otherwise(F.array_join(F.flatten(stretches), "\n")).alias("text"),
        n_lines.cast("long").alias("n_lines"),
        n_dropped.cast("long").alias("n_dropped"),
    )
