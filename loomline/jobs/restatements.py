"""Daily sales totals kept current as shards land, with a record of every restated day.

What each shard adds to each day is stored in a partition of its own.  Loading a shard again
replaces that partition, so its lines count once, also after a stopped run.  Only the
months that the shards of a run touch are summed again, from these contributions and not
from invoice lines.  Exact decimals are stored, so totals equal those of a full rebuild.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline import session
from loomline.functions import columns as C
from loomline.jobs.layout import Layout
from loomline.operators.keys import null_safe_join
from loomline.sinks.tables import replace_partitions

CONTRIBUTIONS = "sales_daily_by_shard"
TOTALS = "sales_daily_current"
COLUMNS = ("source_file", "transaction_date", "line_count", "total_before", "total_after")


def contributions(lines: DataFrame) -> DataFrame:
    """Lines and exact sales per shard and day."""
    return lines.groupBy("source_file", "transaction_date").agg(
        F.count("*").alias("line_count"), F.sum(C.as_money("line_total")).alias("amount")
    )


def restatements(shards: DataFrame) -> DataFrame:
    """Days of a shard that an earlier-named shard has too, with the day's total before and after it."""
    by_name = Window.partitionBy("transaction_date").orderBy("source_file")
    total = F.sum("amount")
    return (
        shards.withColumn("place", F.row_number().over(by_name))
        .withColumn("total_before", F.round(total.over(by_name.rowsBetween(Window.unboundedPreceding, -1)), 2).cast("double"))
        .withColumn("total_after", F.round(total.over(by_name.rowsBetween(Window.unboundedPreceding, 0)), 2).cast("double"))
        .where("place > 1")
        .select(*COLUMNS)
    )


def load_shards(spark: SparkSession, lines: DataFrame, shards: DataFrame, layout: Layout) -> DataFrame:
    """Add the fact lines of some shards to the stored totals; returns the days that these shards restate.

    ``lines`` has ``source_file``, ``transaction_date`` and ``line_total``.  ``shards`` names every shard of
    the run in ``source_file``, also those without fact lines.  Shards count in the order of their names.
    """
    session.prepare(spark)
    layout.create_layers(spark)
    table = layout.table(layout.gold, CONTRIBUTIONS)
    path = layout.path(layout.gold, CONTRIBUTIONS)
    loaded = shards.select("source_file").distinct().checkpoint()
    before = _days_of(spark, table, loaded)
    replace_partitions(
        contributions(lines), table, path, "source_file", loaded, ["transaction_date", "line_count", "amount", "source_file"]
    )
    stored = spark.table(table)
    month = C.month_start("transaction_date").alias("month")
    # A day that a shard no longer has is restated too.
    days = _days_of(spark, table, loaded)
    months = (days.unionByName(before) if before else days).select(month).distinct().checkpoint()
    current = null_safe_join(stored.withColumn("month", month), F.broadcast(months), ["month"])
    totals = current.groupBy("month", "transaction_date").agg(F.round(F.sum("amount"), 2).cast("double").alias("total_amount"))
    replace_partitions(
        totals,
        layout.table(layout.gold, TOTALS),
        layout.path(layout.gold, TOTALS),
        "month",
        months,
        ["transaction_date", "total_amount", "month"],
    )
    return restatements(stored).join(F.broadcast(loaded), "source_file", "left_semi").select(*COLUMNS)


def _days_of(spark: SparkSession, table: str, shards: DataFrame) -> DataFrame | None:
    """The days to which the table's shards now add, stored."""
    if not spark.catalog.tableExists(table):
        return None
    return spark.table(table).join(F.broadcast(shards), "source_file", "left_semi").select("transaction_date").distinct().checkpoint()


def stored_totals(spark: SparkSession, layout: Layout) -> DataFrame:
    """The stored daily totals."""
    return spark.table(layout.table(layout.gold, TOTALS)).select("transaction_date", "total_amount")
