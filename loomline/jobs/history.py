"""History of records that arrive as full deliveries: which values held from when to when.

A delivery stores only what it changes, as one partition of events: records that are new or
have other values, and records that are gone.  Earlier partitions are never rewritten, so the
work of a load follows the changes and not the length of the history.  Loading a delivery again
replaces its own partition.  Deliveries load in order of date; after an older one is
corrected, load the later ones again.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline import session
from loomline.operators.dedup import dedup_by_key
from loomline.sinks.tables import replace_partitions

DELIVERED = "delivered_on"


def load_delivery(delivery: DataFrame, on: dt.date, key: str, values: Sequence[str], table: str, path: str) -> None:
    """Store what the full ``delivery`` of that date changes.

    Of several rows of a key the smallest by its values counts, NULL last.  Rows without a key are left out.
    """
    spark = session.prepare(delivery.sparkSession)
    held = F.struct(*values)
    listed = dedup_by_key(delivery.where(F.col(key).isNotNull()).select(key, *values), [key]).select(key, held.alias("new"))
    if spark.catalog.tableExists(table):
        last = F.max_by(F.when(F.col("listed"), held), DELIVERED)
        before = spark.table(table).where(F.col(DELIVERED) < F.lit(on)).groupBy(key).agg(last.alias("old"))
    else:
        before = listed.limit(0).withColumnRenamed("new", "old")
    # Stored first, as the table that the changes are written to is also the one they are found with.
    changed = (
        before.join(listed, key, "full")
        .where(~F.col("old").eqNullSafe(F.col("new")))
        .select(key, *(F.col(f"new.{v}").alias(v) for v in values), F.col("new").isNotNull().alias("listed"), F.lit(on).alias(DELIVERED))
        .checkpoint()
    )
    scope = spark.createDataFrame([(on,)], f"{DELIVERED} date")
    replace_partitions(changed, table, path, DELIVERED, scope, [key, *values, "listed", DELIVERED])


def periods(spark: SparkSession, table: str, key: str, values: Sequence[str]) -> DataFrame:
    """One row per record and unbroken run of deliveries with the same values.

    ``valid_to`` is the date of the first delivery after the run, NULL while it lasts.
    """
    following = F.lead(DELIVERED).over(Window.partitionBy(key).orderBy(DELIVERED))
    return (
        spark.table(table)
        .withColumn("valid_to", following)
        .where("listed")
        .select(key, *values, F.col(DELIVERED).alias("valid_from"), "valid_to", F.col("valid_to").isNull().alias("is_current"))
    )
