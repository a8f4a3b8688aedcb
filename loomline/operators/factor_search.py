"""For every user vector the items with the largest inner products, found exactly.

Vectors are packed into blocks and each block of users meets each block of items, so a task
holds one of each, however many there are.  A block lists its longest vectors first.  No inner
product exceeds the product of the two lengths, so a user leaves the search of a block as soon
as the items that remain are too short to beat those already found.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Workers get these functions by value, so they need not import the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

USERS_PER_BLOCK = 10_000
ITEMS_PER_BLOCK = 250_000
# Scores computed at a time: users x items that fit a processor's cache.
USER_TILE, ITEM_TILE = 1024, 512
# Lengths and scores are rounded differently; this much is allowed for.
SLACK = np.float32(1.0001)


def _pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """The vectors of a partition as one row, the longest first."""
    parts = [(frame["id"].to_numpy("int32"), np.stack(frame["features"])) for frame in frames if len(frame)]
    if parts:
        ids, vectors = (np.concatenate(part) for part in zip(*parts))
        order = np.argsort(-np.linalg.norm(vectors, axis=1), kind="stable")
        yield pd.DataFrame({"ids": [ids[order].tobytes()], "vectors": [vectors[order].astype("float32").tobytes()]})


def largest_in_block(users: np.ndarray, items: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Scores and positions of each user's ``k`` best items, best first; position -1 where there are fewer."""
    best, at = np.full((len(users), k), -np.inf, "float32"), np.full((len(users), k), -1)
    reach, lengths = np.linalg.norm(users, axis=1) * SLACK, np.linalg.norm(items, axis=1)
    for first in range(0, len(items), ITEM_TILE):
        searching = np.flatnonzero(reach * lengths[first] > best[:, -1])
        if not len(searching):
            break
        scores = users[searching] @ items[first : first + ITEM_TILE].T
        improved = scores.max(axis=1) > best[searching, -1]
        who, scores = searching[improved], scores[improved]
        tile = np.broadcast_to(np.arange(first, first + scores.shape[1]), scores.shape)
        scores, places = np.hstack([best[who], scores]), np.hstack([at[who], tile])
        kept = np.argpartition(-scores, k - 1, axis=1)[:, :k]
        kept = np.take_along_axis(kept, np.argsort(-np.take_along_axis(scores, kept, 1), axis=1, kind="stable"), 1)
        best[who], at[who] = np.take_along_axis(scores, kept, 1), np.take_along_axis(places, kept, 1)
    return best, at


def _blocks(factors: DataFrame, size: int, prefix: str) -> DataFrame:
    count = -(-factors.count() // size)
    packed = factors.repartition(max(count, 1)).mapInPandas(_pack, "ids binary, vectors binary")
    return packed.toDF(f"{prefix}_ids", f"{prefix}_vectors").checkpoint()


def best_items(
    users: DataFrame, items: DataFrame, k: int, users_per_block: int = USERS_PER_BLOCK, items_per_block: int = ITEMS_PER_BLOCK
) -> DataFrame:
    """(user, item, score, rank) of the ``k`` items with the largest inner product with each user.

    Both inputs have an integer ``id`` and its ``features``, an array of floats of one length.
    """

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for pair in frame.itertuples():
                user_ids, item_ids = np.frombuffer(pair.user_ids, "int32"), np.frombuffer(pair.item_ids, "int32")
                vectors = np.frombuffer(pair.user_vectors, "float32").reshape(len(user_ids), -1)
                others = np.frombuffer(pair.item_vectors, "float32").reshape(len(item_ids), -1)
                for first in range(0, len(user_ids), USER_TILE):
                    best, at = largest_in_block(vectors[first : first + USER_TILE], others, k)
                    found = at >= 0
                    asked = np.repeat(user_ids[first : first + USER_TILE], found.sum(axis=1))
                    yield pd.DataFrame({"user": asked, "item": item_ids[at[found]], "score": best[found]})

    pairs = _blocks(users, users_per_block, "user").crossJoin(_blocks(items, items_per_block, "item"))
    order = Window.partitionBy("user").orderBy(F.desc("score"), "item")
    found = pairs.mapInPandas(search, "user int, item int, score float")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
