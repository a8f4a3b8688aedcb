"""Near-duplicate texts by 64-bit fingerprints whose few differing bits are found with BK-trees.

A text's fingerprint is the bitwise majority over the hashes of its word
shingles.  Texts whose fingerprints differ in at most ``radius`` bits are linked,
and linked texts form a group, named by its smallest document id.

Equal fingerprints are first reduced to one row.  Two fingerprints within the
radius must agree on whole blocks when the 64 bits are cut into a few more blocks
than the radius, so each combination of agreeing blocks is a shard key, and both
fingerprints meet in at least one shard.  How finely the bits are cut follows the
number of fingerprints, so that shards stay small; every cut finds all links.

A shard's task builds a BK-tree: each child is filed under its distance to its
parent, and a search follows only edges that can lead inside the radius.  Only
links that join two parts of a shard are passed on, so a group of many copies
gives as many links as members, not as many as pairs.

NULL and wordless texts have fingerprint zero, linked like any other.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomline.operators.components import connected_components

SHINGLE_WORDS = 4
MAX_BITS = 4
HASH_SEED = 42
SHARD_ROWS = 256


def fingerprint_of(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint as an unsigned number."""
    # On bytes, lower() and split() know only ASCII letters and white space.
    words = text.encode().lower().split() if text else []
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]).tolist()
    starts = [0, *ends]
    width = min(shingle_words, len(words))
    digest, seed = xxhash.xxh64_intdigest, HASH_SEED
    hashes = np.array(
        [digest(joined[a : b - 1], seed) for a, b in zip(starts, ends[width - 1 :], strict=False)], "<u8"
    )
    ones = np.zeros(64, np.int64)
    for part in range(0, len(hashes), 1 << 16):
        block = hashes[part : part + (1 << 16)]
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int32)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The fingerprint of the whole text, its 64 bits held in a signed long."""

    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(np.array([fingerprint_of(t, shingle_words) for t in texts], np.uint64).view(np.int64))

    fingerprints.__annotations__ = {"texts": pd.Series, "return": pd.Series}
    return F.pandas_udf(fingerprints, "long")(text)


def block_masks(rows: int, radius: int, shard_rows: int = SHARD_ROWS) -> list[int]:
    """Masks such that any two fingerprints within ``radius`` bits agree under at least one."""
    shared = 1
    while shared < 4 and rows > shard_rows * 2 ** (64 * shared // (radius + shared)):
        shared += 1
    count = radius + shared
    edges = [64 * i // count for i in range(count + 1)]
    blocks = [(1 << b) - (1 << a) for a, b in zip(edges, edges[1:], strict=False)]
    return [sum(chosen) for chosen in combinations(blocks, shared)]


def shard_links(fingerprints: list[int], nodes: list[int], radius: int) -> list[tuple[int, int]]:
    """Links that join the fingerprints of one shard into the parts that distances within ``radius`` make."""
    links = []
    part = list(range(len(nodes)))

    def root(i: int) -> int:
        while part[i] != i:
            part[i] = part[part[i]]
            i = part[i]
        return i

    children: list[dict[int, int]] = [{}]
    for new in range(1, len(nodes)):
        value = fingerprints[new]
        open_nodes = [0]
        while open_nodes:
            at = open_nodes.pop()
            distance = (value ^ fingerprints[at]).bit_count()
            if distance <= radius:
                a, b = root(new), root(at)
                if a != b:
                    part[a] = b
                    links.append((nodes[new], nodes[at]))
            for edge, child in children[at].items():
                if distance - radius <= edge <= distance + radius:
                    open_nodes.append(child)
        at = 0
        while True:
            distance = (value ^ fingerprints[at]).bit_count()
            below = children[at].get(distance)
            if below is None:
                children[at][distance] = new
                break
            at = below
        children.append({})
    return links


def fingerprint_links(distinct: DataFrame, radius: int = MAX_BITS) -> DataFrame:
    """Links (src, dst) between nodes whose fingerprints differ in at most ``radius`` bits.

    ``distinct`` has one row per fingerprint: (fingerprint, node).
    """
    masks = [mask - (1 << 64) if mask >> 63 else mask for mask in block_masks(distinct.count(), radius)]
    shards = F.array(
        *[F.struct(F.lit(i).alias("cut"), F.col("fingerprint").bitwiseAND(F.lit(m)).alias("bits")) for i, m in enumerate(masks)]
    )
    rows = distinct.select("fingerprint", "node", F.explode(shards).alias("shard")).select(
        "shard.cut", "shard.bits", "fingerprint", "node"
    )

    def linked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, values, members = None, [], []
        for batch in batches:
            found = []
            for cut, bits, value, node in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if (cut, bits) != shard:
                    found += shard_links(values, members, radius)
                    shard, values, members = (cut, bits), [], []
                values.append(value & (1 << 64) - 1)
                members.append(node)
            yield _link_batch(found)
        yield _link_batch(shard_links(values, members, radius))

    return (
        rows.repartition("cut", "bits")
        .sortWithinPartitions("cut", "bits", "node")
        .mapInArrow(linked, "src long, dst long")
    )


def _link_batch(links: list[tuple[int, int]]) -> pa.RecordBatch:
    pairs = np.array(links, np.int64).reshape(-1, 2)
    return pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], names=["src", "dst"])


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = SHINGLE_WORDS, radius: int = MAX_BITS
) -> DataFrame:
    """(doc_id, fingerprint, component_id) for every document.

    ``component_id`` is the smallest id reachable over links, the document's own
    included.  Documents with a NULL id belong to the group of their fingerprint
    but never name it; a group of only such documents is named NULL.
    """
    marked = docs.select("doc_id", fingerprint(F.col("text"), shingle_words).alias("fingerprint")).checkpoint()
    distinct = (
        marked.where(F.col("doc_id").isNotNull()).groupBy("fingerprint").agg(F.min("doc_id").alias("node")).checkpoint()
    )
    links = fingerprint_links(distinct, radius).distinct().checkpoint()
    linked = links.select(F.explode(F.array("src", "dst")).alias("node")).distinct()
    groups = connected_components(linked, links).withColumnRenamed("component", "smaller")
    named = distinct.join(groups, "node", "left").select(
        "fingerprint", F.coalesce("smaller", "node").alias("component_id")
    )
    return marked.join(named, "fingerprint", "left").select("doc_id", "fingerprint", "component_id")
