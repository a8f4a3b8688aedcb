"""The trie of shared conversation beginnings.

A node is a distinct sequence of first turns; the root is the empty one.  Its members are
the conversations that start with it.  A server that caches prompts by prefix, or a packer
that stores shared beginnings once, saves the words of a node for every member but one.

Turns are numbered and laid out in columns, ``WIDTH`` to a row.  A longer conversation
continues in further rows, each keyed by the node where the row before ended.  One
``ROLLUP`` over these columns then gives every node of every row at once.  Only digests of
turns are moved, never their texts.

Sums over a node's subtree need no walk over the tree.  Each node belongs to its smallest
member.  A conversation thus owns the nodes from some depth down to its end, and what it
owns counts for every node that it is a member of: a second ``ROLLUP``.

Turns are taken in order of ``turn``, NULL first; turns with the same number in the order of
their digests.  A NULL role or text is read as the empty one.  Repeated rows are turns of
their own.  Rows without a ``conv_id`` are left out.  An empty table has no nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomline.llm.corpus import WORD_GAP, stored, whole_text
from loomline.operators.joins import broadcast_if_small

WIDTH = 8
# Ids of conversations that end at one node are joined in stretches of 2 ** STRETCH_BITS possible ids.
STRETCH_BITS = 12
# A node with at least this many children is busy; there are at most one in BUSY of all nodes.
BUSY = 1000

NODE = ("node_a", "node_b")
PARENT = ("parent_a", "parent_b")
SLOTS = [f"t{i}" for i in range(WIDTH)]


def _numbered(turns: DataFrame) -> DataFrame:
    """Turns with their depth, their digest (a, b), the node they lead to and the words ``before`` them.

    A node's digest combines those of its turns, each of which depends on its place.
    """
    role, text = whole_text("role"), whole_text("text")
    digests = turns.where(F.col("conv_id").isNotNull()).select(
        F.col("conv_id").cast("long").alias("conv_id"),
        F.col("turn"),
        F.xxhash64(role, text).alias("first"),
        F.xxhash64(F.lit(1), role, text).alias("second"),
        F.size(F.filter(F.split(text, WORD_GAP), lambda word: word != "")).cast("long").alias("words"),
    )
    whole = Window.partitionBy("conv_id")
    order = whole.orderBy(F.col("turn").asc_nulls_first(), "first", "second")
    so_far = order.rowsBetween(Window.unboundedPreceding, 0)
    return (
        digests.withColumn("depth", F.row_number().over(order))
        .withColumn("a", F.xxhash64("first", "second", "depth"))
        .withColumn("b", F.xxhash64("second", "depth", "first"))
        .select(
            "conv_id",
            "depth",
            "a",
            "b",
            F.bit_xor("a").over(so_far).alias("node_a"),
            F.bit_xor("b").over(so_far).alias("node_b"),
            (F.sum("words").over(so_far) - F.col("words")).alias("before"),
            F.sum("words").over(whole).alias("total"),
            F.count("*").over(whole).cast("int").alias("length"),
        )
    )


def _rows(turns: DataFrame, conversations: DataFrame | None) -> DataFrame:
    """Conversations in rows of ``WIDTH`` turns: (conv_id, start, key_a, key_b, t0 ...), with their length and words.

    ``start`` turns lie before a row and lead to the node (key_a, key_b); the row ends at (node_a, node_b).
    """
    numbered = _numbered(turns)
    slot = (F.col("depth") - 1) % WIDTH
    rows = numbered.groupBy("conv_id", (F.col("depth") - 1 - slot).alias("start"), "length", "total").agg(
        *(
            F.max(F.when(slot == 0, F.col(f"node_{x}").bitwiseXOR(F.col(x)))).alias(f"key_{x}")
            for x in ("a", "b")
        ),
        *(F.max(F.when(slot == i, F.struct("a", "b", "before"))).alias(t) for i, t in enumerate(SLOTS)),
        *(F.max_by(n, "depth").alias(n) for n in NODE),
    )
    if conversations is None:
        return rows
    silent = (
        conversations.select(F.col("conv_id").cast("long").alias("conv_id"))
        .where(F.col("conv_id").isNotNull())
        .distinct()
        .join(rows.select("conv_id"), "conv_id", "left_anti")
    )
    empty = {c: None if c in SLOTS else 0 for c in rows.columns if c != "conv_id"}
    return rows.unionByName(
        silent.select("conv_id", *(F.lit(v).cast(rows.schema[c].dataType).alias(c) for c, v in empty.items()))
    )


def _nodes(rows: DataFrame, *sums: str) -> DataFrame:
    """Every node with its parent, its depth, the words ``before`` its last turn and ``sums`` over its members."""
    slots = ", ".join(SLOTS)
    rolled = rows.sparkSession.sql(
        f"""SELECT start, key_a, key_b, {slots}, {WIDTH} - bit_count(grouping_id()) AS level, {", ".join(sums)}
        FROM {{rows}} GROUP BY start, key_a, key_b, ROLLUP({slots})""",
        rows=rows,
    )
    # Conversations that ended before a level have no turn there; a row's top is the node that the row before ended at.
    filled = sum((F.col(t).isNotNull().cast("int") for t in SLOTS), F.lit(0))
    last = F.coalesce(*reversed(SLOTS))
    node = []
    for x in ("a", "b"):
        digest = F.col(f"key_{x}")
        for t in SLOTS:
            digest = digest.bitwiseXOR(F.coalesce(F.col(t)[x], F.lit(0)))
        node += [digest.alias(f"node_{x}"), digest.bitwiseXOR(F.coalesce(last[x], F.lit(0))).alias(f"parent_{x}")]
    named = [c for c in rolled.columns if c not in ("start", "key_a", "key_b", "level", *SLOTS)]
    return rolled.where((filled == F.col("level")) & ((F.col("level") > 0) | (F.col("start") == 0))).select(
        *node,
        (F.col("start") + F.col("level")).cast("int").alias("depth"),
        F.coalesce(last["before"], F.lit(0)).alias("before"),
        *named,
    )


def _owners(rows: DataFrame) -> DataFrame:
    """Conversations that own nodes: from which depth on, the node they branch off, and whether they end in a leaf."""
    nodes = _nodes(rows, "min(struct(conv_id, length)) AS least", "max(length) AS longest")
    leaf = (F.col("least.length") == F.col("depth")) & (F.col("longest") == F.col("depth"))
    return (
        nodes.groupBy(F.col("least.conv_id").alias("conv_id"))
        .agg(
            F.min(F.struct("depth", "before", *PARENT)).alias("top"),
            F.max(leaf.cast("long")).alias("leaf"),
        )
        .select("conv_id", F.col("top.depth").alias("own_depth"), F.col("top.before").alias("own_before"), "top", "leaf")
    )


def _joined_ids(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """A digest of all ids of each node; its stretches come one after the other."""
    node, digest = None, None
    for part in parts:
        done = []
        for a, b, ids in part.itertuples(index=False):
            if node == (a, b):
                digest.update(b",")
            else:
                if node:
                    done.append((*node, digest.hexdigest()))
                node, digest = (a, b), hashlib.sha256()
            digest.update(ids.encode())
        yield pd.DataFrame(done, columns=["node_a", "node_b", "ends_sha256"])
    if node:
        yield pd.DataFrame([(*node, digest.hexdigest())], columns=["node_a", "node_b", "ends_sha256"])


def _ends(rows: DataFrame) -> DataFrame:
    """For each node where conversations end, a digest of their ids in order, joined by commas."""
    ids = F.transform(F.array_sort(F.collect_list("conv_id")), lambda i: i.cast("string"))
    stretches = (
        rows.where(F.col("length") - F.col("start") <= WIDTH)
        .groupBy(*NODE, F.shiftright("conv_id", STRETCH_BITS).alias("stretch"))
        .agg(F.array_join(ids, ",").alias("ids"))
    )
    ordered = stretches.repartition(*NODE).sortWithinPartitions(*NODE, "stretch")
    return ordered.select(*NODE, "ids").mapInPandas(_joined_ids, "node_a long, node_b long, ends_sha256 string")


def _with_parents(nodes: DataFrame) -> DataFrame:
    """``nodes`` with the smallest member of each node's parent.

    Only where a conversation branches off does the parent belong to another one.  Nodes with
    very many branches are sent to every task, as long as there are few, and the others meet by node.
    """
    parents = nodes.select(*(F.col(n).alias(p) for n, p in zip(NODE, PARENT, strict=True)),
                           F.col("conv_id").alias("parent_conv_id"), F.col("n_children").alias("branches"))
    busy = F.col("branches") >= BUSY
    branching = (F.col("own_depth") == F.col("depth")) & (F.col("depth") > 0)
    looked_up = nodes.where(branching).join(
        broadcast_if_small(parents.where(busy).drop("branches")), [*PARENT], "left"
    )
    rest = looked_up.where(F.col("parent_conv_id").isNull()).drop("parent_conv_id")
    inherited = nodes.where(~branching).withColumn("parent_conv_id", F.when(F.col("depth") > 0, F.col("conv_id")))
    return (
        inherited.unionByName(looked_up.where(F.col("parent_conv_id").isNotNull()))
        .unionByName(rest.join(parents.where(~busy).drop("branches"), [*PARENT]))
    )


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row per node: its smallest member ``conv_id`` and ``depth``, the parent's, and what it and its subtree hold.

    ``turns`` needs ``conv_id``, ``turn``, ``role`` and ``text``; other columns are ignored.
    ``conversations`` may name further ``conv_id`` values, which count as conversations without turns.
    ``n_convs`` counts members, ``n_children`` and ``n_leaves`` nodes; ``saved_tokens`` are the words that
    members repeat in the subtree; ``ends_sha256`` is a digest of the ids that end at the node.
    """
    rows = stored(_rows(turns, conversations), "conversation-rows")
    owners = stored(_owners(rows), "conversation-owners")
    branches = (
        owners.where("own_depth > 0")
        .groupBy(*(F.col(f"top.{p}").alias(n) for p, n in zip(PARENT, NODE, strict=True)))
        .agg(F.count("*").alias("branches"))
    )
    owned = rows.join(owners.drop("top"), "conv_id", "left")
    summed = _nodes(
        owned,
        "min(struct(conv_id, length, own_depth, own_before)) AS least",
        "count(*) AS n_convs",
        "sum(total) AS words",
        "sum(total - own_before) AS own_words",
        "sum(leaf) AS n_leaves",
    )
    # Words of all members from this node on, less those of each distinct node once.
    before = F.col("before")
    saved = F.col("words") - F.col("n_convs") * before - (F.col("own_words") + F.col("least.own_before") - before)
    continues = (F.col("least.length") > F.col("depth")).cast("long")
    nodes = (
        summed.join(branches, [*NODE], "left")
        .join(_ends(rows), [*NODE], "left")
        .select(
            *NODE,
            *PARENT,
            "least.conv_id",
            "least.own_depth",
            "depth",
            "n_convs",
            (F.coalesce("branches", F.lit(0)) + continues).alias("n_children"),
            "n_leaves",
            saved.alias("saved_tokens"),
            F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256"),
        )
    )
    columns = ("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "ends_sha256")
    return _with_parents(stored(nodes, "conversation-nodes")).select(*columns)
