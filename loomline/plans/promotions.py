"""The promotion calendar and the matching of sold lines to promotions.

Promotions are few and short, so the calendar is expanded to one row per
promotion day and joined to the lines on the sale date (an equi-join) with the
category rules as a join condition.  The expanded calendar is broadcast only
after its row count has been checked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.functions import columns as C
from loomline.operators.joins import broadcast_if_small
from loomline.operators.keys import null_safe_join

GROUP_COLUMNS = ["start_date", "end_date", "category", "sub_category"]
LOOKUP_COLUMNS = [
    "invoice_id", "line", "product_id", "transaction_date", "category", "sub_category",
    "line_discount", "discount_key", "promo_discount",
]


def discount_key(*columns: str):
    """A stable text key of the grouping values: SHA-256 of their length-prefixed text.

    Each value is written as ``<length>:<text>`` and NULL as ``~``, joined by
    commas, so NULL is told apart from any text and no two groups share an
    encoding.
    """
    parts = []
    for c in columns:
        text = F.col(c).cast("string")
        parts.append(F.when(text.isNull(), F.lit("~")).otherwise(F.concat(F.length(text).cast("string"), F.lit(":"), text)))
    return F.sha2(F.concat_ws(",", *parts), 256)


def dim_discounts(raw_discounts: DataFrame) -> DataFrame:
    """One row per (start, end, category, sub-category) promotion, keyed by a hash of those values.

    The rate is the largest among the group's raw rows, with the description
    of a row carrying that rate.
    """
    best = F.max(F.struct(F.col("discount"), F.col("description"))).alias("__best")
    return (
        raw_discounts.groupBy(*GROUP_COLUMNS)
        .agg(best)
        .select(
            discount_key(*GROUP_COLUMNS).alias("discount_key"),
            "start_date",
            "end_date",
            F.col("__best.discount").alias("discount"),
            F.col("__best.description").alias("description"),
            "category",
            "sub_category",
        )
    )


def _promotion_days(dim_discounts_df: DataFrame) -> DataFrame:
    valid = dim_discounts_df.where(
        F.col("start_date").isNotNull() & F.col("end_date").isNotNull() & (F.col("start_date") <= F.col("end_date"))
    )
    return valid.select(
        F.explode(F.sequence("start_date", "end_date")).alias("__day"),
        "discount_key",
        F.col("category").alias("__p_category"),
        F.col("sub_category").alias("__p_sub_category"),
        F.col("discount").alias("promo_discount"),
    )


def match_promotions(fact: DataFrame, dim_products: DataFrame, dim_discounts_df: DataFrame) -> DataFrame:
    """Every fact line with each promotion running for its product group on its sale date.

    A promotion's NULL category or sub-category means "all"; a line without a
    match keeps one row with NULL promotion columns.  All fact columns are
    kept so summaries can use them.
    """
    lines = fact.join(dim_products.select("product_id", "category", "sub_category"), on="product_id", how="left")
    days = broadcast_if_small(_promotion_days(dim_discounts_df))
    cond = (
        (lines["transaction_date"] == days["__day"])
        & (days["__p_category"].isNull() | (days["__p_category"] == lines["category"]))
        & (days["__p_sub_category"].isNull() | (days["__p_sub_category"] == lines["sub_category"]))
    )
    return lines.join(days, on=cond, how="left").drop("__day", "__p_category", "__p_sub_category")


def promotion_lookup(fact: DataFrame, dim_products: DataFrame, dim_discounts_df: DataFrame) -> DataFrame:
    """Fact lines matched to running promotions (one row per line and promotion)."""
    return match_promotions(fact, dim_products, dim_discounts_df).select(
        *[c if c != "line_discount" else F.col("discount").alias("line_discount") for c in LOOKUP_COLUMNS]
    )


def promotion_sales_summary(fact: DataFrame, dim_products: DataFrame, dim_discounts_df: DataFrame) -> DataFrame:
    """Per (promotion, currency): lines sold during it, lines that got its rate, units and sales."""
    matched = match_promotions(fact, dim_products, dim_discounts_df).where(F.col("discount_key").isNotNull())
    applied = F.abs(F.col("discount") - F.col("promo_discount")) <= F.lit(1e-9)
    return matched.groupBy("discount_key", "currency").agg(
        F.count(F.lit(1)).alias("matched_lines"),
        F.count_if(F.coalesce(applied, F.lit(False))).alias("applied_lines"),
        F.sum("quantity").alias("units"),
        C.money_sum("line_total").alias("total_amount"),
    )


def discount_outside_promotion(fact: DataFrame, dim_products: DataFrame, dim_discounts_df: DataFrame) -> DataFrame:
    """Discounted lines whose rate no running promotion explains, per (store, month, currency).

    A discounted line (discount > 0) is explained when a promotion runs for its
    product group on its sale date with the same rate (within 1e-9).  Returns
    the discounted lines, the unexplained ones, their share and their sales
    (exact decimal sum rounded to cents) for every store, month and currency
    with discounted lines.
    """
    lines = fact.where(F.col("discount") > 0).join(
        dim_products.select("product_id", "category", "sub_category"), on="product_id", how="left"
    )
    days = broadcast_if_small(_promotion_days(dim_discounts_df))
    explained = (
        (lines["transaction_date"] == days["__day"])
        & (days["__p_category"].isNull() | (days["__p_category"] == lines["category"]))
        & (days["__p_sub_category"].isNull() | (days["__p_sub_category"] == lines["sub_category"]))
        & (F.abs(lines["discount"] - days["promo_discount"]) <= F.lit(1e-9))
    )
    month = C.month_start("transaction_date").alias("month")
    keys = ["store_id", "month", "currency"]
    discounted = lines.groupBy("store_id", month, "currency").agg(F.count(F.lit(1)).alias("discounted_lines"))
    unexplained = (
        lines.join(days, on=explained, how="left_anti")
        .groupBy("store_id", month, "currency")
        .agg(
            F.count(F.lit(1)).alias("unexplained_lines"),
            C.money_sum("line_total").alias("unexplained_amount"),
        )
    )
    return null_safe_join(discounted, unexplained, keys, how="left").select(
        *keys,
        "discounted_lines",
        F.coalesce(F.col("unexplained_lines"), F.lit(0)).alias("unexplained_lines"),
        (F.coalesce(F.col("unexplained_lines"), F.lit(0)) / F.col("discounted_lines")).cast("double").alias(
            "unexplained_share"
        ),
        "unexplained_amount",
    )


def promotion_uplift(fact: DataFrame, dim_products: DataFrame, dim_discounts_df: DataFrame) -> DataFrame:
    """Units sold during each promotion against as many days just before it.

    Lines are first summed per day and product group.  ``uplift`` is NULL when
    nothing was sold before, or when the earlier days reach back before the
    first sale.
    """
    per_product = fact.groupBy("transaction_date", "product_id").agg(F.sum("quantity").alias("units"))
    daily = (
        per_product.join(dim_products.select("product_id", "category", "sub_category"), "product_id", "left")
        .groupBy("transaction_date", F.col("category").alias("__category"), F.col("sub_category").alias("__sub_category"))
        .agg(F.coalesce(F.sum("units"), F.lit(0)).alias("units"))
        .checkpoint()
    )
    first_sale = daily.agg(F.min("transaction_date")).head()[0]
    length = F.date_diff("end_date", "start_date") + 1
    periods = dim_discounts_df.where(F.col("start_date") <= F.col("end_date")).withColumn(
        "__before", F.date_sub("start_date", length)
    )
    days = broadcast_if_small(
        periods.select(
            "discount_key",
            "category",
            "sub_category",
            "start_date",
            F.explode(F.sequence("__before", "end_date")).alias("transaction_date"),
        )
    )
    same_group = (F.col("category").isNull() | (F.col("category") == F.col("__category"))) & (
        F.col("sub_category").isNull() | (F.col("sub_category") == F.col("__sub_category"))
    )
    during = F.col("transaction_date") >= F.col("start_date")
    sold = (
        daily.join(days, "transaction_date")
        .where(same_group)
        .groupBy("discount_key")
        .agg(
            F.sum(F.when(during, F.col("units"))).alias("promo_units"),
            F.sum(F.when(~during, F.col("units"))).alias("before_units"),
        )
    )
    known = (F.col("before_units") > 0) & (F.col("__before") >= F.lit(first_sale).cast("date"))
    return (
        periods.join(sold, "discount_key", "left")
        .fillna(0, ["promo_units", "before_units"])
        .select(
            *GROUP_COLUMNS,
            "discount",
            "promo_units",
            "before_units",
            F.when(known, F.col("promo_units") / F.col("before_units") - 1).alias("uplift"),
        )
    )
