"""Customer reports: purchase summaries, RFM scores, cohorts and identity checks."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomline.functions import columns as C
from loomline.operators.components import connected_components, star_links
from loomline.operators.ranking import count_ahead_each

AS_OF = dt.date(2025, 7, 1)


def customer_purchase_summary(fact: DataFrame, dim_customers: DataFrame) -> DataFrame:
    """Per buying customer: invoices, lines, units, spend and first and last purchase dates."""
    per_customer = fact.groupBy("customer_id").agg(
        F.count_distinct("invoice_id").alias("invoice_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        C.money_sum("line_total").alias("total_amount"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
    )
    return per_customer.join(dim_customers.select("customer_id", "name"), on="customer_id", how="left").select(
        "customer_id", "name", "invoice_count", "line_count", "units", "total_amount", "first_date", "last_date"
    )


def rfm_inputs(fact: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency (days since the last purchase), frequency (invoices) and monetary value per customer."""
    return (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(as_of), F.max("transaction_date")).alias("recency_days"),
            F.count_distinct("invoice_id").alias("frequency"),
            C.money_sum("line_total").alias("monetary"),
        )
    )


def customer_rfm_scores(fact: DataFrame, as_of: dt.date = AS_OF) -> DataFrame:
    """Recency, frequency and monetary scores from 1 to 5 (5 best) for every buying customer.

    A score is 1 + floor(5 x share of customers strictly worse on that
    measure); tied customers share a score.  The three measures are ranked
    together with ``count_ahead_each``, which stores the inputs once and
    spreads each global ranking over many tasks.
    """
    inputs = rfm_inputs(fact, as_of)
    ranked = count_ahead_each(
        inputs, {"recency_days": True, "frequency": False, "monetary": False}, prefix="__ahead_", total="__n"
    )

    def score(ahead: str):
        # A NULL measure has no customer strictly below it.
        return (F.lit(1) + F.floor(F.lit(5) * F.coalesce(F.col(ahead), F.lit(0)) / F.col("__n"))).cast("int")

    return ranked.select(
        "customer_id",
        F.col("recency_days").cast("int").alias("recency_days"),
        "frequency",
        "monetary",
        score("__ahead_recency_days").alias("r_score"),
        score("__ahead_frequency").alias("f_score"),
        score("__ahead_monetary").alias("m_score"),
    )


def customer_cohort_retention(fact: DataFrame) -> DataFrame:
    """Active customers per acquisition month and months since it."""
    activity = (
        fact.where(F.col("transaction_date").isNotNull())
        .select("customer_id", C.month_start("transaction_date").alias("month"))
        .distinct()
    )
    first_month = F.min("month").over(Window.partitionBy("customer_id"))
    retained = (
        activity.withColumn("cohort_month", first_month)
        .groupBy("cohort_month", F.months_between("month", "cohort_month").cast("int").alias("months_since"))
        .agg(F.count(F.lit(1)).alias("active_customers"))
    )
    # Every customer of a cohort is active in its first month.
    size = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("cohort_month"))
    return retained.select("cohort_month", "months_since", size.alias("cohort_size"), "active_customers")


def customer_email_duplicates(silver_customers: DataFrame) -> DataFrame:
    """Normalised e-mail addresses held by two or more customer ids, with those ids ascending."""
    holders = (
        silver_customers.select(C.normalized_email("email").alias("email_norm"), "customer_id")
        .where(F.col("email_norm").isNotNull() & (F.col("email_norm") != ""))
        .distinct()
    )
    return (
        holders.groupBy("email_norm")
        .agg(
            F.count("customer_id").alias("customer_count"),
            F.array_sort(F.collect_list("customer_id")).alias("customer_ids"),
        )
        .where(F.col("customer_count") >= 2)
    )


def customer_identity_clusters(silver_customers: DataFrame) -> DataFrame:
    """Customer ids that share an e-mail or telephone, grouped transitively.

    Returns each id with the smallest id of its cluster and the cluster size.
    """
    customers = silver_customers.select(
        "customer_id",
        C.normalized_email("email").alias("email_norm"),
        C.digits_only("telephone").alias("phone_norm"),
    )
    memberships = customers.select(
        F.col("customer_id").alias("node"), F.concat(F.lit("e:"), "email_norm").alias("key")
    ).where(F.col("email_norm") != "").unionByName(
        customers.select(
            F.col("customer_id").alias("node"), F.concat(F.lit("p:"), "phone_norm").alias("key")
        ).where(F.col("phone_norm") != "")
    )
    nodes = customers.where(F.col("customer_id").isNotNull()).select(F.col("customer_id").alias("node"))
    labels = connected_components(nodes, star_links(memberships))
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("cluster_size"))
    clustered = labels.join(sizes, on="component", how="inner").select(
        F.col("node").alias("customer_id"), F.col("component").alias("cluster_id"), "cluster_size"
    )
    unkeyed = silver_customers.where(F.col("customer_id").isNull()).select(
        "customer_id", F.lit(None).cast("bigint").alias("cluster_id"), F.lit(1).cast("bigint").alias("cluster_size")
    )
    return clustered.unionByName(unkeyed)
