"""Product reports: best sellers, discount depth, margins and assortment mix."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.functions import columns as C
from loomline.operators.ranking import count_ahead


def _product_groups(dim_products: DataFrame) -> DataFrame:
    return dim_products.select("product_id", "category", "sub_category", "production_cost")


def top_products_by_category(fact: DataFrame, dim_products: DataFrame, k: int = 10) -> DataFrame:
    """Products whose net units rank within the top ``k`` of their category (ties may add rows).

    The rank is 1 + the number of products of the category with strictly more
    units; unknown units (all quantities NULL) are fewer than any number.
    """
    per_product = fact.groupBy("product_id").agg(
        F.sum("quantity").alias("units"), F.count(F.lit(1)).alias("line_count")
    )
    grouped = per_product.join(dim_products.select("product_id", "category"), on="product_id", how="left")
    ranked = count_ahead(grouped, "units", by=["category"], descending=True, out="__ahead", out_nonnull="__known")
    return (
        ranked.select(
            "category",
            "product_id",
            "units",
            "line_count",
            (F.lit(1) + F.coalesce("__ahead", "__known")).cast("int").alias("units_rank"),
        )
        .where(F.col("units_rank") <= k)
    )


def discount_depth_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Share of discounted lines and their mean discount per (category, sub-category).

    Lines are first counted per product (a partial aggregate on the lines'
    side), so only one row per product meets the product dimension.
    """
    discounted = F.coalesce(F.col("discount") > 0, F.lit(False))
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(discounted).alias("discounted"),
        F.sum(F.when(discounted, F.col("discount"))).alias("discount_sum"),
    )
    return (
        per_product.join(_product_groups(dim_products), on="product_id", how="left")
        .groupBy("category", "sub_category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("discounted").alias("discounted_lines"),
            F.sum("discount_sum").alias("__discount_sum"),
        )
        .select(
            "category",
            "sub_category",
            "line_count",
            "discounted_lines",
            (F.col("discounted_lines") / F.col("line_count")).cast("double").alias("discounted_share"),
            F.when(F.col("discounted_lines") > 0, F.col("__discount_sum") / F.col("discounted_lines")).alias(
                "avg_discount"
            ),
        )
    )


def gross_margin_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Revenue, production cost and margin per (category, sub-category, currency).

    Only lines with a known line total and product cost count; the cost is
    taken as being in the line's currency.  Revenue and units are summed per
    (product, currency) first; a product's cost is one number, so its cost is
    that number times its units, exactly.
    """
    per_product = (
        fact.where(F.col("line_total").isNotNull())
        .groupBy("product_id", "currency")
        .agg(
            F.count(F.lit(1)).alias("lines"),
            F.sum(C.as_money("line_total")).alias("revenue"),
            F.sum(F.col("quantity").cast("decimal(18,0)")).alias("units"),
        )
    )
    costed = per_product.join(_product_groups(dim_products), on="product_id", how="inner").where(
        F.col("production_cost").isNotNull()
    )
    sums = costed.groupBy("category", "sub_category", "currency").agg(
        F.sum("lines").alias("costed_lines"),
        F.sum("revenue").alias("__revenue"),
        F.sum(C.as_money("production_cost") * F.col("units")).alias("__cost"),
    )
    return sums.select(
        "category",
        "sub_category",
        "currency",
        "costed_lines",
        F.round("__revenue", 2).cast("double").alias("revenue"),
        F.round("__cost", 2).cast("double").alias("cost"),
        F.round(F.col("__revenue") - F.col("__cost"), 2).cast("double").alias("margin"),
    )


def size_color_mix(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Lines and units per (category, sub-category, size, colour) as sold, counted per product first."""
    per_product = fact.groupBy("product_id", "size", "color").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("quantity").alias("qty")
    )
    return (
        per_product.join(_product_groups(dim_products), on="product_id", how="left")
        .groupBy("category", "sub_category", "size", "color")
        .agg(F.sum("lines").alias("line_count"), F.sum("qty").alias("units"))
    )
