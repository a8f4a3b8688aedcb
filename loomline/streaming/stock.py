"""Alerts for products that a store has sold out before the next stock count shows it.

Invoice lines and stock counts arrive as streams, in any order.  Each batch is
reduced to one row per store, product and day and stored in a partition of its
own, so a batch repeated after a stop replaces what it wrote before.  The items
that a batch touches are then judged anew from all their stored days, so late
lines and late counts also correct earlier alerts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomline import session
from loomline.jobs.layout import Layout
from loomline.plans.inventory import stock_depletions
from loomline.sinks.tables import ensure_partitioned_table, session_setting

MOVES = "stock_moves"
JUDGED = "stock_alerts_by_batch"
ITEM = ["store_id", "product_id"]
ALERT_COLUMNS = ["snapshot_date", "units_on_hand", "alert_date", "units_remaining"]


def stock_moves(lines: DataFrame, counts: DataFrame) -> DataFrame:
    """Fact lines and stock counts as rows (store_id, product_id, day, units, units_on_hand).

    Lines without a date and counts with a NULL in any column say nothing about a day's stock.
    """
    sold = lines.select(*ITEM, F.col("transaction_date").alias("day"), F.col("quantity").cast("long").alias("units"))
    counted = counts.select(*ITEM, F.col("snapshot_date").alias("day"), "units_on_hand").dropna()
    return sold.where(F.col("day").isNotNull()).unionByName(counted, allowMissingColumns=True)


def by_day(moves: DataFrame) -> DataFrame:
    """One row per store, product and day; of several counts of a day the largest holds."""
    return moves.groupBy(*ITEM, "day").agg(F.sum("units").alias("units"), F.max("units_on_hand").alias("units_on_hand"))


def _store_batch(rows: DataFrame, layout: Layout, name: str, batch_id: int) -> DataFrame:
    """Write the rows as the batch's partition of a table, in place of an earlier attempt; returns the table."""
    spark, table = rows.sparkSession, layout.table(layout.gold, name)
    rows = rows.withColumn("batch", F.lit(batch_id).cast("long"))
    ensure_partitioned_table(spark, rows, table, layout.path(layout.gold, name), "batch")
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        rows.write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def judge_batch(moves: DataFrame, batch_id: int, layout: Layout) -> None:
    """Store a batch of moves and the present alerts of every item in it, also of items that have none."""
    stored = _store_batch(by_day(moves), layout, MOVES, batch_id)
    touched = stored.where(F.col("batch") == batch_id).select(*ITEM).distinct()
    depleted = stock_depletions(by_day(stored.join(touched, ITEM, "left_semi")))
    alerts = depleted.groupBy(*ITEM).agg(F.sort_array(F.collect_list(F.struct(*ALERT_COLUMNS))).alias("alerts"))
    _store_batch(touched.join(alerts, ITEM, "left"), layout, JUDGED, batch_id)


def watch_stock(
    spark: SparkSession, lines: DataFrame, counts: DataFrame, layout: Layout, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Start the stream that keeps the alerts current.

    ``lines`` (fact columns) and ``counts`` are streaming DataFrames.  ``current_alerts`` reads the result.
    """
    session.prepare(spark)
    layout.create_layers(spark)
    writer = (
        stock_moves(lines, counts)
        .writeStream.foreachBatch(lambda moves, batch_id: judge_batch(moves, batch_id, layout))
        .option("checkpointLocation", checkpoint)
    )
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def current_alerts(spark: SparkSession, layout: Layout) -> DataFrame:
    """The alerts that hold after the last batch: of each item those of the batch that touched it last."""
    judged = spark.table(layout.table(layout.gold, JUDGED))
    return judged.groupBy(*ITEM).agg(F.max_by("alerts", "batch").alias("alerts")).select(*ITEM, F.inline("alerts"))
