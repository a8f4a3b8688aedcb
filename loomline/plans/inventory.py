"""Stock reports: month-end stock, sell-through and days of cover.

Stock counts are reduced to one figure per store, product and month before they
meet the product dimension, and sales to units per store, product and month, so
the joins and the last grouping move summaries instead of counts or invoice lines.

A count takes part when none of its columns is NULL and its store and product
are known.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from loomline.functions import columns as C
from loomline.operators.keys import keep_referenced

COUNT_COLUMNS = ["store_id", "product_id", "snapshot_date", "units_on_hand"]
COVER_AS_OF = date(2025, 7, 1)
COVER_DAYS = 90
LOOK_BACK_DAYS = 90


def _counts(snapshots: DataFrame, **dimensions: DataFrame) -> DataFrame:
    return keep_referenced(snapshots.select(*COUNT_COLUMNS).dropna(), dimensions)


def _latest(counts: DataFrame, *keys: str) -> DataFrame:
    """The count of the latest day per key; of several on that day, the largest."""
    newest = F.max(F.struct("snapshot_date", "units_on_hand")).alias("newest")
    return counts.groupBy(*keys).agg(newest).select(*keys, "newest.snapshot_date", "newest.units_on_hand")


def month_end_stock(snapshots: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """(store_id, product_id, month, units_on_hand) of known stores, from each month's latest count."""
    counts = _counts(snapshots, store_id=dim_stores).withColumn("month", C.month_start("snapshot_date"))
    return _latest(counts, "store_id", "product_id", "month").drop("snapshot_date")


def _with_group(rows: DataFrame, dim_products: DataFrame) -> DataFrame:
    return rows.join(dim_products.select("product_id", "category", "sub_category"), "product_id")


def sell_through_by_store(
    fact: DataFrame, snapshots: DataFrame, dim_stores: DataFrame, dim_products: DataFrame
) -> DataFrame:
    """Units sold and on hand per store, month and product group, and the sold share of both together."""
    sold = (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("store_id", "product_id", C.month_start("transaction_date").alias("month"))
        .agg(F.sum("quantity").alias("units_sold"))
    )
    both = sold.unionByName(month_end_stock(snapshots, dim_stores), allowMissingColumns=True)
    available = F.col("units_sold") + F.col("units_on_hand")
    return (
        _with_group(both, dim_products)
        .groupBy("store_id", "month", "category", "sub_category")
        .agg(
            F.coalesce(F.sum("units_sold"), F.lit(0)).alias("units_sold"),
            F.sum("units_on_hand").alias("units_on_hand"),
        )
        .withColumn("sell_through", F.when(available > 0, F.col("units_sold") / available))
    )


def stock_cover_by_product(
    fact: DataFrame,
    snapshots: DataFrame,
    dim_stores: DataFrame,
    dim_products: DataFrame,
    as_of: date = COVER_AS_OF,
    days: int = COVER_DAYS,
) -> DataFrame:
    """How many days the latest stock of each product in each store lasts at the sales of the last ``days`` days.

    Products without net sales in that time have NULL ``cover_days``.
    """
    counts = _counts(snapshots.where(F.col("snapshot_date") <= F.lit(as_of)), store_id=dim_stores, product_id=dim_products)
    recent = F.col("transaction_date").between(F.lit(as_of - timedelta(days)), F.lit(as_of - timedelta(1)))
    sold = fact.where(recent).groupBy("store_id", "product_id").agg(F.sum("quantity").alias("units_sold"))
    return (
        _latest(counts, "store_id", "product_id")
        .join(sold, ["store_id", "product_id"], "left")
        .withColumn("units_sold", F.coalesce("units_sold", F.lit(0)))
        .withColumn(
            "cover_days", F.when(F.col("units_sold") > 0, F.col("units_on_hand") * days / F.col("units_sold"))
        )
    )


def inventory_trend_monthly(snapshots: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Month-end stock, stock-outs and the change since the month before, per country and product group."""
    stock = _with_group(month_end_stock(snapshots, dim_stores), dim_products)
    months = (
        stock.join(dim_stores.select("store_id", "country"), "store_id")
        .groupBy("month", "country", "category", "sub_category")
        .agg(
            F.count(F.lit(1)).alias("counted_items"),
            F.sum("units_on_hand").alias("units_on_hand"),
            F.count_if(F.col("units_on_hand") <= 0).alias("out_of_stock_items"),
        )
    )
    earlier = Window.partitionBy("country", "category", "sub_category").orderBy("month")
    follows = F.lag("month").over(earlier) == F.add_months("month", -1)
    change = F.col("units_on_hand") - F.lag("units_on_hand").over(earlier)
    return months.withColumn("units_change", F.when(follows, change))


def stock_outs(counts: DataFrame) -> DataFrame:
    """Runs of counts at or under zero per store and product: (store_id, product_id, out_from, out_to).

    A run ends the day before the next count, or with the latest count of all if none follows.
    """
    item = Window.partitionBy("store_id", "product_id").orderBy("snapshot_date")
    in_stock = (F.col("units_on_hand") > 0).cast("int")
    return (
        counts.withColumn("run", F.sum(in_stock).over(item))
        .withColumn("next_count", F.lead("snapshot_date").over(item))
        .where(F.col("units_on_hand") <= 0)
        .groupBy("store_id", "product_id", "run")
        .agg(F.min("snapshot_date").alias("out_from"), F.max_by("next_count", "snapshot_date").alias("next_count"))
        .select(
            "store_id",
            "product_id",
            "out_from",
            F.coalesce(F.date_sub("next_count", 1), counts.agg(F.max("snapshot_date")).scalar()).alias("out_to"),
        )
    )


def stock_depletions(moves: DataFrame) -> DataFrame:
    """Counts whose stock was sold before the next count, with the first day on which none was left.

    ``moves`` has one row per store, product and ``day``: ``units`` sold, NULL for none, and
    ``units_on_hand`` if the product was counted.  A count holds from the day after it through the day
    of the next one.  What is left is the count less what the running total of units grew by since.
    """
    item = Window.partitionBy("store_id", "product_id").orderBy("day")
    count = F.when(F.col("units_on_hand").isNotNull(), F.struct("day", "units_on_hand", "sold"))
    left = F.col("count.units_on_hand") + F.col("count.sold") - F.col("sold")
    return (
        moves.withColumn("sold", F.sum(F.coalesce("units", F.lit(0))).over(item))
        .withColumn("count", F.last(count, ignorenulls=True).over(item.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("units_remaining", left)
        .where((F.col("count.units_on_hand") > 0) & (F.col("units_remaining") <= 0))
        .groupBy("store_id", "product_id", F.col("count.day").alias("snapshot_date"))
        .agg(
            F.first("count.units_on_hand").alias("units_on_hand"),
            F.min("day").alias("alert_date"),
            F.min_by("units_remaining", "day").alias("units_remaining"),
        )
    )


def stockout_lost_sales(
    fact: DataFrame, snapshots: DataFrame, dim_stores: DataFrame, dim_products: DataFrame, days: int = LOOK_BACK_DAYS
) -> DataFrame:
    """Units that each stock-out kept a store from selling, at the rate of the ``days`` days before it.

    Units sold in a period are the difference of two running totals of the product in the store, so
    sales and periods are sorted once instead of being paired.  ``lost_units`` is NULL when the
    earlier days reach back before the first sale of all.
    """
    known = _counts(snapshots, store_id=dim_stores, product_id=dim_products)
    counts = known.groupBy("store_id", "product_id", "snapshot_date").agg(F.max("units_on_hand").alias("units_on_hand")).checkpoint()
    sold = (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("store_id", "product_id", F.col("transaction_date").alias("day"))
        .agg(F.coalesce(F.sum("quantity"), F.lit(0)).alias("units"))
        .checkpoint()
    )

    def total(day: Column, before: int, during: int) -> Column:
        """The running total on ``day`` counts this often in the units before and during the stock-out."""
        return F.struct(day.alias("day"), F.lit(before).alias("before"), F.lit(during).alias("during"))

    totals = F.array(
        total(F.date_sub("out_from", days + 1), -1, 0),
        total(F.date_sub("out_from", 1), 1, -1),
        total(F.col("out_to"), 0, 1),
    )
    wanted = stock_outs(counts).select("*", F.explode(totals).alias("total")).select("*", "total.*").drop("total")
    item = Window.partitionBy("store_id", "product_id").orderBy("day")
    so_far = F.coalesce(F.sum("units").over(item), F.lit(0))
    periods = (
        wanted.unionByName(sold, allowMissingColumns=True)
        .withColumn("so_far", so_far)
        .where(F.col("out_from").isNotNull())
        .groupBy("store_id", "product_id", "out_from", "out_to")
        .agg(
            F.sum(F.col("so_far") * F.col("before")).alias("units_before"),
            F.sum(F.col("so_far") * F.col("during")).alias("units_during"),
        )
        .withColumn("days_out", F.date_diff("out_to", "out_from") + 1)
    )
    expected = F.col("units_before") * F.col("days_out") / days
    first_sale = sold.agg(F.min("day")).scalar()
    return periods.select(
        "store_id",
        "product_id",
        "out_from",
        "out_to",
        "days_out",
        "units_before",
        "units_during",
        F.when(
            F.col("out_from") >= F.date_add(first_sale, days), F.greatest(expected - F.col("units_during"), F.lit(0.0))
        ).alias("lost_units"),
    )
