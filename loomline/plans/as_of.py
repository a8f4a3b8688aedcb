"""Reports that look up the latest earlier value: exchange rates of a day, purchases before a return.

Both sides are first reduced to one row per key and day.  A running window over
their union then carries the latest value forward, so the work is linear in the
days of a key and no pair of days is compared.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from loomline.functions import columns as C

# Rates are read with six places, so that amounts times rates stay exact decimals.
RATE_TYPE = "decimal(12,6)"
DAY_TOTAL_TYPE = "decimal(24,6)"


def sales_daily_in_reporting_currency(fact: DataFrame, exchange_rates: DataFrame) -> DataFrame:
    """Sales of each day in one currency, at the rate of the day or else the latest one before it.

    Of several rates for a day the largest counts.  Lines without a rate are
    counted in ``unconverted_lines`` and left out of the total.
    """
    rates = (
        exchange_rates.select("currency", "rate_date", "rate_to_reporting_currency")
        .dropna()
        .groupBy("currency", F.col("rate_date").alias("transaction_date"))
        .agg(F.max("rate_to_reporting_currency").cast(RATE_TYPE).alias("rate"))
    )
    days = fact.groupBy("currency", "transaction_date").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(C.as_money("line_total")).cast(DAY_TOTAL_TYPE).alias("amount")
    )
    # Rows of the same day are peers in this window, so a rate reaches the sales of its own day.
    so_far = Window.partitionBy("currency").orderBy("transaction_date").rangeBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return (
        days.unionByName(rates, allowMissingColumns=True)
        .withColumn("rate", F.last("rate", ignorenulls=True).over(so_far))
        .where(F.col("lines").isNotNull())
        .groupBy("transaction_date")
        .agg(
            F.sum("lines").alias("line_count"),
            F.coalesce(F.sum(F.when(F.col("rate").isNull(), F.col("lines"))), F.lit(0)).alias("unconverted_lines"),
            F.round(F.sum(F.col("amount") * F.col("rate")), 2).cast("double").alias("total_amount"),
        )
    )


def returns_matched_to_sales(fact: DataFrame) -> DataFrame:
    """Each returned line with the customer's latest purchase of that product up to the day of the return."""
    pair = ["customer_id", "product_id"]
    sold = F.col("transaction_type") == "Sale"
    days = (
        fact.where(F.col("transaction_type").isin("Sale", "Return") & F.col("transaction_date").isNotNull())
        .groupBy(*pair, F.col("transaction_date").alias("return_date"))
        .agg(F.bool_or(sold).alias("sold"), F.bool_or(~sold).alias("returned"))
    )
    so_far = Window.partitionBy(*pair).orderBy("return_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    purchases = (
        days.withColumn("sale_date", F.max(F.when(F.col("sold"), F.col("return_date"))).over(so_far))
        .where("returned")
        .select(*pair, "return_date", "sale_date")
    )
    returned = fact.where(F.col("transaction_type") == "Return").select(
        "invoice_id", "line", *pair, "store_id", F.col("transaction_date").alias("return_date")
    )
    return returned.join(purchases, [*pair, "return_date"], "left").select(
        "invoice_id", "line", *pair, "store_id", "return_date", "sale_date",
        F.date_diff("return_date", "sale_date").alias("days_to_return"),
    )
