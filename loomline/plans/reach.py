"""Distinct customers over any range of days, from stored daily summaries.

A day's customers per country and product group are stored as a sketch of at most a few
kilobytes.  Sketches merge without counting anyone twice, so a question about any days,
countries and groups reads summaries and no invoice lines.  The standard error is under 1%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.operators.joins import broadcast_if_small

SKETCH_BITS = 14
GROUP = ("transaction_date", "country", "category", "sub_category")


def customer_sketches(fact: DataFrame, dim_stores: DataFrame, dim_products: DataFrame) -> DataFrame:
    """One sketch of the customers per day, store country and product group."""
    stores = broadcast_if_small(dim_stores.select("store_id", "country"))
    products = broadcast_if_small(dim_products.select("product_id", "category", "sub_category"))
    lines = fact.where(F.col("transaction_date").isNotNull()).select("transaction_date", "store_id", "product_id", "customer_id")
    return (
        lines.join(stores, "store_id")
        .join(products, "product_id")
        .groupBy(*GROUP)
        .agg(F.hll_sketch_agg("customer_id", SKETCH_BITS).alias("customers"))
    )


def promotion_customer_reach(sketches: DataFrame, dim_discounts: DataFrame) -> DataFrame:
    """About how many customers bought a promotion's products while it ran, per country."""
    promotions = dim_discounts.where(F.col("start_date") <= F.col("end_date")).select(
        "start_date",
        "end_date",
        F.col("category").alias("of_category"),
        F.col("sub_category").alias("of_sub_category"),
        F.explode(F.sequence("start_date", "end_date")).alias("transaction_date"),
    )
    covered = (F.col("of_category").isNull() | (F.col("of_category") == F.col("category"))) & (
        F.col("of_sub_category").isNull() | (F.col("of_sub_category") == F.col("sub_category"))
    )
    return (
        sketches.join(broadcast_if_small(promotions), "transaction_date")
        .where(covered)
        .groupBy("start_date", "end_date", F.col("of_category").alias("category"), F.col("of_sub_category").alias("sub_category"), "country")
        .agg(F.hll_sketch_estimate(F.hll_union_agg("customers")).cast("double").alias("approx_customers"))
    )
