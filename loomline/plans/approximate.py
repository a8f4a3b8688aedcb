"""Approximate and sampled reports over fact lines.

Distinct counts use HyperLogLog++ and quantiles use Spark's
Greenwald-Khanna-style percentile sketch; both are mergeable aggregates, so
they combine map-side like a sum and never gather a group's values in one
place.  Heavy hitters are found with an exact grouped count, which is itself a
partial aggregate and costs no more than a sketch at this grain.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.functions import columns as C
from loomline.operators.joins import with_grand_total

# Relative standard error of the distinct-count sketch (reports must stay within 5%).
DISTINCT_RSD = 0.01
# Rank accuracy of the quantile sketch: 1 / QUANTILE_ACCURACY of the group's size.
QUANTILE_ACCURACY = 10_000
QUANTILES = (0.5, 0.9, 0.99)


def approx_distinct_customers_monthly(fact: DataFrame, dim_stores: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct buying customers per (month, store country)."""
    return (
        fact.where(F.col("transaction_date").isNotNull())
        .join(dim_stores.select("store_id", "country"), on="store_id", how="left")
        .groupBy(C.month_start("transaction_date").alias("month"), "country")
        .agg(F.approx_count_distinct("customer_id", rsd).cast("double").alias("approx_customers"))
    )


def approx_line_total_quantiles(fact: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Median, 90th and 99th percentile of line totals per (currency, transaction type)."""
    quantiles = F.percentile_approx("line_total", list(QUANTILES), accuracy)
    return (
        fact.where(F.col("line_total").isNotNull())
        .groupBy("currency", "transaction_type")
        .agg(F.count(F.lit(1)).alias("line_count"), quantiles.alias("__q"))
        .select(
            "currency",
            "transaction_type",
            "line_count",
            F.col("__q")[0].alias("p50"),
            F.col("__q")[1].alias("p90"),
            F.col("__q")[2].alias("p99"),
        )
    )


def approx_top_products(fact: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Products on at least ``min_share`` of all fact lines, with their line counts."""
    per_product = fact.groupBy("product_id").agg(F.count(F.lit(1)).alias("__lines"))
    with_total = with_grand_total(per_product, "__lines", "__n")
    return with_total.where(F.col("__lines") >= F.lit(min_share) * F.col("__n")).select(
        "product_id", F.col("__lines").cast("double").alias("approx_lines")
    )


def stratified_line_sample(fact: DataFrame, fraction: float = 0.01, seed: int = 17) -> DataFrame:
    """About ``fraction`` of the lines of every store, the same sample on every run.

    Each line is kept when a 64-bit hash of its values and the seed falls in
    the lowest ``fraction`` of the hash range.  The test is a narrow filter (no
    shuffle), every store is sampled at the same rate, and the result does not
    depend on how the input is partitioned or ordered.  Lines that are exact
    copies share one decision.
    """
    buckets = 1 << 30
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[F.col(c) for c in fact.columns]), F.lit(buckets))
    return fact.where(bucket < F.lit(int(fraction * buckets)))
