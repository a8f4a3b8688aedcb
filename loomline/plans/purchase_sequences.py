"""Orders in which customers buy product groups over time."""

from __future__ import annotations

from pyspark.ml.fpm import PrefixSpan
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MIN_SUPPORT = 0.25
LONGEST = 1_000_000  # in effect no limit


def product_groups(dim_products: DataFrame) -> DataFrame:
    """(product_id, group): category and sub-category as one text, N/A where missing."""
    names = [F.coalesce(c, F.lit("N/A")) for c in ("category", "sub_category")]
    return dim_products.select("product_id", F.concat_ws("/", *names).alias("group"))


def purchase_days(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """One row per buying customer: the groups of each day they bought on, days in order."""
    bought = (
        fact.where((F.col("transaction_type") == "Sale") & F.col("transaction_date").isNotNull())
        .select("customer_id", "transaction_date", "product_id")
        .distinct()
        .join(product_groups(dim_products), "product_id")
    )
    days = bought.groupBy("customer_id", "transaction_date").agg(F.array_sort(F.collect_set("group")).alias("groups"))
    in_order = F.array_sort(F.collect_list(F.struct("transaction_date", "groups")))
    return days.groupBy("customer_id").agg(F.transform(in_order, lambda d: d["groups"]).alias("sequence"))


def purchase_sequences(fact: DataFrame, dim_products: DataFrame, min_support: float = MIN_SUPPORT) -> DataFrame:
    """Sequences of two or more groups, each bought on a later day, that ``min_support`` of the customers follow.

    Other purchases may lie between, and a group may come again.
    """
    customers = purchase_days(fact, dim_products).select("sequence").checkpoint()
    n = customers.count()
    miner = PrefixSpan(minSupport=min_support, maxPatternLength=LONGEST, sequenceCol="sequence")
    found = miner.findFrequentSequentialPatterns(customers)
    # The miner also finds groups bought together on one day; here each step is a single group.
    single = (F.size("sequence") > 1) & F.forall("sequence", lambda day: F.size(day) == 1)
    return found.where(single).select(
        F.flatten("sequence").alias("groups"),
        F.size("sequence").alias("sequence_length"),
        F.col("freq").alias("customer_count"),
        (F.col("freq") / n).alias("support"),
    )
