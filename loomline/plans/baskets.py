"""Market-basket analysis of product groups bought together on one invoice.

Baskets are built with a grouped ``collect_set`` whose size is bounded by the
number of distinct product groups, and mined with Spark ML's parallel
FP-growth, which counts every frequent item set exactly.
"""

from __future__ import annotations

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.functions import columns as C

MIN_SUPPORT = 0.01
MIN_CONFIDENCE = 0.3
# FP-growth's own cut-off is set a hair lower, and the exact cut-off is applied
# on integer counts afterwards, so floating-point rounding never drops a set.
_SLACK = 1e-9


def invoice_baskets(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """One row per invoice with the distinct ``category/sub_category`` labels on it."""
    label = F.concat(C.fill_default("category"), F.lit("/"), C.fill_default("sub_category"))
    return (
        fact.where(F.col("invoice_id").isNotNull())
        .select("invoice_id", "product_id")
        .join(dim_products.select("product_id", "category", "sub_category"), on="product_id", how="left")
        .groupBy("invoice_id")
        .agg(F.collect_set(label).alias("items"))
    )


def _min_count(min_support: float, n: int):
    """``min_support * n`` in exact decimal arithmetic."""
    return F.lit(str(min_support)).cast("decimal(20,12)") * F.lit(n).cast("decimal(20,0)")


def _model(baskets: DataFrame, min_support: float, min_confidence: float):
    miner = FPGrowth(
        itemsCol="items",
        minSupport=max(min_support - _SLACK, 0.0),
        minConfidence=max(min_confidence - _SLACK, 0.0),
    )
    return miner.fit(baskets)


def frequent_subcategory_sets(
    fact: DataFrame, dim_products: DataFrame, min_support: float = MIN_SUPPORT
) -> DataFrame:
    """Every product-group set on at least ``min_support`` of invoices, with its count and support."""
    baskets = invoice_baskets(fact, dim_products).checkpoint()
    n = baskets.count()
    itemsets = _model(baskets, min_support, MIN_CONFIDENCE).freqItemsets
    return itemsets.where(F.col("freq") >= _min_count(min_support, n)).select(
        F.array_sort("items").alias("items"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("basket_count"),
        (F.col("freq") / F.lit(n)).alias("support"),
    )


def subcategory_association_rules(
    fact: DataFrame,
    dim_products: DataFrame,
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> DataFrame:
    """Rules X -> y between product groups from frequent sets, with support, confidence and lift."""
    baskets = invoice_baskets(fact, dim_products).checkpoint()
    n = baskets.count()
    model = _model(baskets, min_support, min_confidence)
    counts = model.freqItemsets.select(F.array_sort("items").alias("items"), "freq")
    rules = model.associationRules.select(
        F.array_sort("antecedent").alias("antecedent"), F.col("consequent")[0].alias("consequent")
    )
    whole = rules.select(
        "antecedent", "consequent", F.array_sort(F.array_union("antecedent", F.array("consequent"))).alias("items")
    )
    # Confidence and lift from exact integer counts.
    joined = (
        whole.join(counts.withColumnRenamed("freq", "__set"), on="items", how="inner")
        .join(
            counts.select(F.col("items").alias("antecedent"), F.col("freq").alias("__ante")),
            on="antecedent",
            how="inner",
        )
        .join(
            counts.where(F.size("items") == 1).select(
                F.col("items")[0].alias("consequent"), F.col("freq").alias("__cons")
            ),
            on="consequent",
            how="inner",
        )
    )
    confidence = F.col("__set") / F.col("__ante")
    out = joined.where(F.col("__set") >= _min_count(min_support, n)).select(
        "antecedent",
        "consequent",
        (F.col("__set") / F.lit(n)).alias("support"),
        confidence.alias("confidence"),
        (confidence / (F.col("__cons") / F.lit(n))).alias("lift"),
    )
    return out.where(F.col("confidence") >= F.lit(min_confidence))

