"""Connected components of a graph given as DataFrames of ids and links.

Nodes that share a key (an e-mail, a telephone) are linked to the smallest id
holding that key, a star per key, so a key shared by a million ids produces a
million links rather than a million squared.

Every node carries a label, at first its own id.  In each round a link passes
the smaller label on twice: to the node at its end, and to the node which that
end's label names.  Then each node takes its label's label.  Labels thus merge
as trees, not link by link, and a chain of any length needs only about as many
rounds as its length has digits in base two.  Rounds stop when no label changes.

Each round is a few joins and grouped minimums (partial aggregation keeps hot
labels cheap) and its result is written as a table in the shared checkpoint folder,
so lineage stays short and a lost executor recomputes one round, not all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.session import fresh_folder


def star_links(memberships: DataFrame, node: str = "node", key: str = "key") -> DataFrame:
    """Links (src, dst) from each member of a key to the key's smallest member."""
    pairs = memberships.select(F.col(node).alias("src"), F.col(key).alias("key")).where(
        F.col("src").isNotNull() & F.col("key").isNotNull()
    )
    centres = pairs.groupBy("key").agg(F.min("src").alias("dst"))
    return (
        pairs.join(centres, on="key", how="inner")
        .where(F.col("src") != F.col("dst"))
        .select("src", "dst")
        .distinct()
    )


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to a new folder and read back; unlike after a checkpoint, the next plan starts from nothing."""
    folder = fresh_folder(df.sparkSession, "components")
    df.write.parquet(folder)
    return df.sparkSession.read.parquet(folder)


def connected_components(nodes: DataFrame, links: DataFrame) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a non-NULL ``node`` column; ``links`` has ``src`` and ``dst``,
    which are nodes.  Returns (node, component).
    """
    edges = _stored(
        links.select("src", "dst")
        .unionByName(links.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
        .where(F.col("src") != F.col("dst"))
        .distinct()
    )
    neighbour_min = edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("nmin"))
    labels = _stored(
        nodes.select("node")
        .distinct()
        .join(neighbour_min, on="node", how="left")
        .select("node", F.least("node", "nmin").alias("label"))
    )
    while True:
        ends = edges.join(labels.select(F.col("node").alias("dst"), F.col("label").alias("offer")), on="dst").join(
            labels.select(F.col("node").alias("src"), F.col("label").alias("held")), on="src"
        )
        offers = (
            ends.where(F.col("offer") < F.col("held"))
            .select(F.explode(F.array("src", "held")).alias("node"), "offer")
            .groupBy("node")
            .agg(F.min("offer").alias("offer"))
        )
        moved = labels.join(offers, on="node", how="left").select(
            "node", F.least("label", "offer").alias("label"), F.col("label").alias("old")
        )
        named = moved.select(F.col("node").alias("label"), F.col("label").alias("jump"))
        stored = _stored(
            moved.join(named, on="label", how="left")
            .select("node", F.least("label", "jump").alias("label"), "old")
        )
        labels = stored.select("node", "label")
        if stored.where(F.col("label") != F.col("old")).isEmpty():
            return labels.withColumnRenamed("label", "component")
