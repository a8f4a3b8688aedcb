"""Staff reports: sales ranks within stores, cross-store sales and head counts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.functions import columns as C
from loomline.operators.ranking import count_ahead


def employee_sales_rank_in_store(fact: DataFrame) -> DataFrame:
    """Rank each employee within the store where the sales were rung up.

    Ties share a rank; employees whose total is NULL rank after all others.
    Ranking uses ``count_ahead`` so a store with most of the staff is still
    ranked by many tasks.
    """
    per_employee = fact.groupBy("store_id", "employee_id").agg(
        F.count(F.lit(1)).alias("line_count"),
        C.money_sum("line_total").alias("total_amount"),
    )
    ranked = count_ahead(
        per_employee, "total_amount", by=["store_id"], descending=True, out="__ahead", out_nonnull="__nonnull"
    )
    return ranked.select(
        "store_id",
        "employee_id",
        "line_count",
        "total_amount",
        (F.lit(1) + F.coalesce(F.col("__ahead"), F.col("__nonnull"))).cast("int").alias("sales_rank"),
    )


def employee_store_mismatch(fact: DataFrame, silver_employees: DataFrame) -> DataFrame:
    """Employees with sales rung up in a store other than their home store."""
    homes = silver_employees.select("employee_id", F.col("store_id").alias("home_store_id"))
    # Lines are first counted per (employee, store, invoice), so at most one row
    # per invoice, not per line, meets the employee table.
    per_invoice = fact.groupBy("employee_id", F.col("store_id").alias("sale_store_id"), "invoice_id").agg(
        F.count(F.lit(1)).alias("__lines")
    )
    return (
        per_invoice.join(homes, on="employee_id", how="inner")
        .where(F.col("sale_store_id") != F.col("home_store_id"))
        .groupBy("employee_id", "home_store_id", "sale_store_id")
        .agg(
            F.sum("__lines").alias("line_count"),
            F.count("invoice_id").alias("invoice_count"),
        )
    )


def store_headcount_check(silver_stores: DataFrame, silver_employees: DataFrame) -> DataFrame:
    """Each store's declared head count against the number of employees on its roster."""
    roster = silver_employees.groupBy("store_id").agg(F.count(F.lit(1)).alias("roster"))
    return (
        silver_stores.select("store_id", F.col("number_of_employees").alias("declared"))
        .join(roster, on="store_id", how="left")
        .select(
            "store_id",
            "declared",
            F.coalesce(F.col("roster"), F.lit(0)).alias("roster"),
            (F.coalesce(F.col("roster"), F.lit(0)) - F.col("declared")).alias("difference"),
        )
    )


def employee_productivity_daily(fact: DataFrame) -> DataFrame:
    """Lines, invoices, units and sales per (employee, store, working day, currency).

    A working day is a sale date with at least one line rung up by the
    employee; lines with no date are skipped.  Currencies are kept apart.
    This is the base table for staffing and commission reports.
    """
    return (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("employee_id", "store_id", "transaction_date", "currency")
        .agg(
            F.count(F.lit(1)).alias("line_count"),
            F.count_distinct("invoice_id").alias("invoice_count"),
            F.sum("quantity").alias("units"),
            C.money_sum("line_total").alias("total_amount"),
        )
    )
