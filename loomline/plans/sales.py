"""Sales reports over fact lines: by day, store, country, category, hour and invoice.

Amounts are exact decimal sums of ``line_total`` rounded half away from zero
to cents.  Returns carry negative amounts and subtract.  Amounts in different
currencies are only added where a report says so.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomline.functions import columns as C
from loomline.operators.keys import null_safe_join


def _with_country(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    return fact.join(dim_stores.select("store_id", "country"), on="store_id", how="left")


def _product_groups(dim_products: DataFrame) -> DataFrame:
    return dim_products.select("product_id", "category", "sub_category")


def sales_daily_by_currency(fact: DataFrame) -> DataFrame:
    """Lines and sales per (day, currency); currencies are never added together."""
    return fact.groupBy("transaction_date", "currency").agg(
        F.count(F.lit(1)).alias("line_count"),
        C.money_sum("line_total").alias("total_amount"),
    )


def store_daily_sales(fact: DataFrame) -> DataFrame:
    """Invoices, lines, units and sales per (store, day, currency)."""
    return fact.groupBy("store_id", "transaction_date", "currency").agg(
        F.count_distinct("invoice_id").alias("invoice_count"),
        F.count(F.lit(1)).alias("line_count"),
        F.sum("quantity").alias("units"),
        C.money_sum("line_total").alias("total_amount"),
    )


def sales_monthly_by_country(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Invoices and sales per (month, store country, currency)."""
    return (
        _with_country(fact, dim_stores)
        .groupBy(C.month_start("transaction_date").alias("month"), "country", "currency")
        .agg(
            F.count_distinct("invoice_id").alias("invoice_count"),
            C.money_sum("line_total").alias("total_amount"),
        )
    )


def sales_by_category_month(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Units and sales per (month, category, sub-category, currency).

    Lines are summed per (product, month, currency) first, so only those
    partial sums meet the product dimension; decimal sums stay exact.
    """
    per_product = fact.groupBy(
        "product_id", C.month_start("transaction_date").alias("month"), "currency"
    ).agg(F.sum("quantity").alias("qty"), F.sum(C.as_money("line_total")).alias("amount"))
    return (
        per_product.join(_product_groups(dim_products), on="product_id", how="left")
        .groupBy("month", "category", "sub_category", "currency")
        .agg(F.sum("qty").alias("units"), F.round(F.sum("amount"), 2).cast("double").alias("total_amount"))
    )


def returns_by_category(fact: DataFrame, dim_products: DataFrame) -> DataFrame:
    """Return lines, returned units and return rate per (category, sub-category), counted per product first."""
    is_return = F.coalesce(F.col("transaction_type") == F.lit("Return"), F.lit(False))
    per_product = fact.groupBy("product_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(is_return).alias("returns"),
        F.sum(F.when(is_return, F.col("quantity"))).alias("returned_qty"),
    )
    return (
        per_product.join(_product_groups(dim_products), on="product_id", how="left")
        .groupBy("category", "sub_category")
        .agg(
            F.sum("lines").alias("line_count"),
            F.sum("returns").alias("return_lines"),
            F.coalesce(-F.sum("returned_qty"), F.lit(0)).alias("returned_units"),
        )
        .withColumn("return_rate", (F.col("return_lines") / F.col("line_count")).cast("double"))
    )


def payment_method_mix(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Share of each store country's invoices paid by each method."""
    invoices = _with_country(fact, dim_stores).select("country", "payment_method", "invoice_id").distinct()
    counts = invoices.groupingSets([["country", "payment_method"], ["country"]], "country", "payment_method").agg(
        F.count_distinct("invoice_id").alias("invoice_count"), F.grouping("payment_method").alias("__all_methods")
    )
    all_methods = F.max(F.when(F.col("__all_methods") == 1, F.col("invoice_count"))).over(Window.partitionBy("country"))
    return (
        counts.withColumn("__country_invoices", all_methods)
        .where(F.col("__all_methods") == 0)
        .select(
            "country",
            "payment_method",
            "invoice_count",
            F.when(F.col("__country_invoices") > 0, F.col("invoice_count") / F.col("__country_invoices")).alias("share"),
        )
    )


def invoice_summary(fact: DataFrame) -> DataFrame:
    """One row per invoice: lines, distinct line numbers, units, recomputed and stated totals."""
    return (
        fact.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.min("transaction_date").alias("transaction_date"),
            F.min("store_id").alias("store_id"),
            F.min("customer_id").alias("customer_id"),
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("line").alias("distinct_lines"),
            F.sum("quantity").alias("units"),
            C.money_sum("line_total").alias("computed_total"),
            F.max("invoice_total").alias("stated_total"),
        )
    )


def basket_size_distribution(fact: DataFrame) -> DataFrame:
    """How many invoices have each number of distinct lines, for sales and returns apart."""
    baskets = (
        fact.where(F.col("invoice_id").isNotNull())
        .groupBy("invoice_id")
        .agg(
            F.count_distinct("line").alias("basket_size"),
            F.min("transaction_type").alias("transaction_type"),
        )
    )
    return baskets.groupBy("transaction_type", "basket_size").agg(F.count(F.lit(1)).alias("invoice_count"))


def hourly_sales_profile(referenced_lines: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Lines and sales per (store country, ISO weekday, UTC hour).

    ``referenced_lines`` are silver lines that pass the fact's key checks; they
    still carry the full ``date`` timestamp the fact truncates.
    """
    return (
        _with_country(referenced_lines.where(F.col("date").isNotNull()), dim_stores)
        .groupBy(
            "country",
            (F.weekday(F.col("date")) + 1).alias("weekday"),
            F.hour(F.col("date")).alias("hour"),
        )
        .agg(F.count(F.lit(1)).alias("line_count"), C.money_sum("line_total").alias("total_amount"))
    )


def sales_year_over_year(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Monthly sales per (country, currency) against the same month a year earlier."""
    monthly = (
        _with_country(fact.where(F.col("transaction_date").isNotNull()), dim_stores)
        .groupBy(C.month_start("transaction_date").alias("month"), "country", "currency")
        .agg(C.money_sum("line_total").alias("total_amount"))
    )
    prior = monthly.select(
        F.add_months("month", 12).alias("month"),
        "country",
        "currency",
        F.col("total_amount").alias("prior_amount"),
    )
    joined = null_safe_join(monthly, prior, ["month", "country", "currency"], how="left")
    growth = F.when(
        F.col("prior_amount").isNotNull() & (F.col("prior_amount") != 0),
        (F.col("total_amount") - F.col("prior_amount")) / F.col("prior_amount"),
    )
    return joined.select(
        "month", "country", "currency", "total_amount", "prior_amount", growth.cast("double").alias("growth")
    )


def rolling_7day_store_sales(fact: DataFrame) -> DataFrame:
    """Each store-day's sales and the sales of the seven calendar days ending on it."""
    daily = (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("store_id", "currency", "transaction_date")
        .agg(F.sum(C.as_money("line_total")).alias("__day"))
    )
    # The frame is by calendar day, so days without sales add nothing.
    week = (
        Window.partitionBy("store_id", "currency")
        .orderBy(F.unix_date("transaction_date"))
        .rangeBetween(-6, 0)
    )
    return daily.select(
        "store_id",
        "currency",
        "transaction_date",
        F.round("__day", 2).cast("double").alias("day_amount"),
        F.round(F.sum("__day").over(week), 2).cast("double").alias("rolling_7d_amount"),
    )
