"""Approximate nearest neighbours of vectors by a forest of hash-prefix trees.

Each tree gives a vector a long string of bits, one per random hyperplane, and
keeps the strings in a sorted array.  A query descends to the longest prefix it
shares with any vector in any tree, then all trees ascend together, one bit at a
time, and every vector under the shorter prefixes becomes a candidate.  The ascent
ends when a vector as near as the worst of the answers so far would have shared a
prefix of that length in some tree with the wanted probability.  Close neighbours
thus end it early and distant ones late, at any size of the table.

The table is dealt into shards of bounded size, each searched with its own forest,
for blocks of queries; the shards' answers are merged per query.  Of equal vectors
only as many as can be answers are indexed, those with the smallest ids.

Vectors that are NULL, zero, of another length than most, or hold NULL or
non-finite numbers take no part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomline.llm.corpus import shuffle_width

TREES = 48
BITS = 24
FOUND = 0.97
SHARD_ROWS = 100_000
LEAST_SHARD_ROWS = 8_000
QUERY_ROWS = 4_096


class Forest:
    """Sorted hash strings of ``vectors`` (rows of length one) in every tree."""

    def __init__(self, vectors: np.ndarray, trees: int = TREES, bits: int = BITS, seed: int = 17):
        self.bits = bits
        self.planes = np.random.default_rng(seed).normal(size=(trees, bits, vectors.shape[1])).astype(np.float32)
        self.vectors = vectors
        strings = self.strings(vectors)
        self.order = np.argsort(strings, axis=1, kind="stable").astype(np.int32)
        self.sorted = np.take_along_axis(strings, self.order, axis=1)
        self.tree_starts = np.arange(trees) * len(vectors)
        self.turn = np.zeros(len(vectors), np.int64)

    def strings(self, vectors: np.ndarray) -> np.ndarray:
        powers = (1 << np.arange(self.bits)[::-1]).astype(np.int64)
        return np.stack([(vectors.astype(np.float32) @ tree.T > 0) @ powers for tree in self.planes])

    def prefix_ranges(self, queries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Where each tree holds the vectors that share a prefix with a query: from and to, by query, length - 1, tree."""
        dropped = np.arange(self.bits)[::-1]
        first = np.empty((len(queries), self.bits, len(self.planes)), np.int32)
        last = np.empty_like(first)
        for tree, strings in enumerate(self.strings(queries)):
            low = strings[:, None] >> dropped << dropped
            first[:, :, tree] = np.searchsorted(self.sorted[tree], low)
            last[:, :, tree] = np.searchsorted(self.sorted[tree], low + (1 << dropped))
        return first, last

    def _members(self, first: np.ndarray, last: np.ndarray) -> np.ndarray:
        """The vectors in one range of each tree, each once."""
        sizes = last - first
        places = np.arange(sizes.sum())
        members = self.order.ravel()[np.repeat(first + self.tree_starts - np.cumsum(sizes) + sizes, sizes) + places]
        self.turn[members] = places
        return members[self.turn[members] == places]

    def candidates(
        self, query: np.ndarray, first: np.ndarray, last: np.ndarray, wanted: int, found: float
    ) -> tuple[np.ndarray, np.ndarray]:
        """The vectors compared with ``query`` and their cosines; ``first`` and ``last`` are its prefix ranges."""
        seen = np.zeros(len(self.vectors), bool)
        places, likeness = [], []
        best = np.full(wanted, -np.inf, np.float32)

        def compare(fresh: np.ndarray) -> None:
            seen[fresh] = True
            places.append(fresh)
            likeness.append(self.vectors[fresh] @ query)

        left = right = first[-1]
        for length in range(self.bits, 0, -1):
            # A shorter prefix adds vectors on both sides of the range that is already compared.
            for a, b in ((first[length - 1], left), (right, last[length - 1])):
                fresh = self._members(a, b)
                fresh = fresh[~seen[fresh]]
                if len(fresh):
                    compare(fresh)
                    best = np.partition(np.concatenate((best, likeness[-1])), -wanted)[-wanted:]
            left, right = first[length - 1], last[length - 1]
            if best[0] == -np.inf:
                continue
            shared = 1 - np.arccos(np.clip(best[0], -1, 1)) / np.pi  # the chance that one hyperplane does not part them
            if 1 - (1 - shared**length) ** len(self.planes) >= found:
                break
        else:
            compare(np.flatnonzero(~seen))
        return np.concatenate(places), np.concatenate(likeness)


def _cosines(query: np.ndarray, rows: np.ndarray) -> np.ndarray:
    return (rows * query).sum(1) / (np.sqrt((rows * rows).sum(1)) * np.sqrt((query * query).sum()))


def search_shard(
    ids: np.ndarray, rows: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, wanted: int, found: float
) -> pd.DataFrame:
    """The ``wanted`` nearest rows for each query, its own id left out; cosines in double precision."""
    forest = Forest((rows / np.sqrt((rows * rows).sum(1))[:, None]).astype(np.float32))
    units = (queries / np.sqrt((queries * queries).sum(1))[:, None]).astype(np.float32)
    first, last = forest.prefix_ranges(units)
    found_ids, found_scores = [], []
    for i, query_id in enumerate(query_ids):
        places, rough = forest.candidates(units[i], first[i], last[i], min(wanted + 1, len(ids)), found)
        if len(places) > 4 * wanted:
            # Single precision picks the few rows that can be answers; all that tie with the last stay.
            places = places[rough >= np.partition(rough, -wanted - 1)[-wanted - 1] - 1e-5]
        places = places[ids[places] != query_id]
        scores = _cosines(queries[i], rows[places])
        best = np.lexsort((ids[places], -scores))[:wanted]
        found_ids.append(ids[places][best])
        found_scores.append(scores[best])
    return pd.DataFrame(
        {
            "query_id": np.repeat(query_ids, [len(found) for found in found_ids]),
            "vec_id": np.concatenate(found_ids),
            "score": np.concatenate(found_scores),
        }
    )


def usable_vectors(table: DataFrame, vector: str = "embedding") -> DataFrame:
    """(vec_id, vector) with finite, non-zero vectors of the most common length, in double precision."""
    rows = table.where(F.col("vec_id").isNotNull() & F.col(vector).isNotNull()).select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col(vector).cast("array<double>").alias("vector")
    )
    lengths = rows.groupBy(F.size("vector").alias("length")).count().orderBy(F.desc("count"), F.desc("length")).head()
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return rows.where((F.size("vector") == (lengths.length if lengths else 0)) & finite & F.exists("vector", lambda x: x != 0))


def nearest_neighbours(
    table: DataFrame, is_query: Column, wanted: int = 5, found: float = FOUND, shard_rows: int = SHARD_ROWS
) -> DataFrame:
    """(query_id, rank, vec_id, score): the nearest rows found for each row where ``is_query`` holds.

    ``is_query`` may use ``vec_id``.  Ranks start at 1; ties go to the smaller id.
    """
    rows = usable_vectors(table).checkpoint()
    same = Window.partitionBy("vector").orderBy("vec_id")
    indexed = rows.withColumn("copy", F.row_number().over(same)).where(F.col("copy") <= wanted + 1)
    queries = rows.where(is_query)
    count = rows.count()
    # Small tables are still spread over the session's tasks; large ones get full shards.
    shards = max(1, -(-count // shard_rows), min(shuffle_width(table.sparkSession), count // LEAST_SHARD_ROWS))
    blocks = max(1, -(-queries.count() // QUERY_ROWS))
    shard = F.pmod(F.xxhash64("vec_id"), F.lit(shards)).cast("int")
    block = F.pmod(F.xxhash64(F.lit("block"), "vec_id"), F.lit(blocks)).cast("int")
    left = indexed.select(
        "vec_id", "vector", shard.alias("shard"), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")
    )
    right = queries.select(
        "vec_id", "vector", block.alias("block"), F.explode(F.sequence(F.lit(0), F.lit(shards - 1))).alias("shard")
    )

    def searched(index: pd.DataFrame, asked: pd.DataFrame) -> pd.DataFrame:
        if index.empty or asked.empty:
            return pd.DataFrame({"query_id": [], "vec_id": [], "score": []})
        return search_shard(
            index.vec_id.to_numpy(), np.stack(index.vector), asked.vec_id.to_numpy(), np.stack(asked.vector), wanted, found
        )

    answers = (
        left.groupBy("shard", "block")
        .cogroup(right.groupBy("shard", "block"))
        .applyInPandas(searched, "query_id long, vec_id long, score double")
    )
    nearest = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        answers.withColumn("rank", F.row_number().over(nearest))
        .where(F.col("rank") <= wanted)
        .select("query_id", "rank", "vec_id", "score")
    )
