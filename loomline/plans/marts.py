"""The warehouse's reporting marts over the fact and dimensions.

The fixed parameters of these reports (five groups, ten staff, the United
States, Sales Associate) are default arguments.  Top-k reports break ties on the group
columns so that repeated runs return the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.functions import columns as C

SALES_ASSOCIATE = "Sales Associate"
UNITED_STATES = "United States"


def sales_daily(fact: DataFrame) -> DataFrame:
    """Total sales per calendar day (currencies and returns not separated), in date order."""
    return (
        fact.groupBy("transaction_date")
        .agg(C.money_sum("line_total").alias("total_amount"))
        .orderBy(F.col("transaction_date").asc_nulls_first())
    )


def sales_monthly(fact: DataFrame) -> DataFrame:
    """Total sales per calendar month, labelled by its first day, summed from the lines."""
    return (
        fact.groupBy(C.month_start("transaction_date").alias("transaction_date"))
        .agg(C.money_sum("line_total").alias("total_amount"))
        .orderBy(F.col("transaction_date").asc_nulls_first())
    )


def product_categories(dim_products: DataFrame) -> DataFrame:
    """Distinct product categories, NULL included."""
    return dim_products.select("category").distinct()


def product_sub_categories(dim_products: DataFrame) -> DataFrame:
    """Distinct product sub-categories, compared exactly."""
    return dim_products.select("sub_category").distinct()


def product_count(dim_products: DataFrame) -> DataFrame:
    """Number of products in the product dimension."""
    return dim_products.agg(F.count(F.lit(1)).alias("total_count"))


def product_count_by_category(dim_products: DataFrame) -> DataFrame:
    """Products per (category, sub-category) pair, in category order."""
    return (
        dim_products.groupBy("category", "sub_category")
        .agg(F.count(F.lit(1)).alias("total_count"))
        .select("total_count", "category", "sub_category")
        .orderBy(F.col("category").asc_nulls_first(), F.col("sub_category").asc_nulls_first())
    )


def product_count_by_sub_category(dim_products: DataFrame) -> DataFrame:
    """Products per sub-category across categories."""
    return (
        dim_products.groupBy("sub_category")
        .agg(F.count(F.lit(1)).alias("total_count"))
        .select("total_count", "sub_category")
    )


def _price_extremes(fact: DataFrame, dim_products: DataFrame, agg, name: str, k: int, ascending: bool):
    # The extreme price per product first, so one row per product meets the dimension.
    per_product = fact.groupBy("product_id").agg(agg("unit_price").alias("__price"))
    groups = (
        per_product.join(dim_products.select("product_id", "category", "sub_category"), on="product_id", how="inner")
        .groupBy("sub_category", "category")
        .agg(C.round_money(agg("__price")).alias(name))
    )
    order = F.col(name).asc_nulls_last() if ascending else F.col(name).desc_nulls_last()
    return (
        groups.orderBy(order, F.col("sub_category").asc_nulls_last(), F.col("category").asc_nulls_last())
        .limit(k)
        .select(name, "sub_category", "category")
    )


def top_highest_price(fact: DataFrame, dim_products: DataFrame, k: int = 5) -> DataFrame:
    """The k (sub-category, category) groups with the largest maximum unit price sold."""
    return _price_extremes(fact, dim_products, F.max, "highest_price", k, ascending=False)


def top_lowest_price(
    fact: DataFrame, dim_products: DataFrame, k: int = 5, ascending: bool = False
) -> DataFrame:
    """Groups ranked by their minimum unit price sold.

    By default the k *largest* minima are kept, which is how this report is
    defined; ``ascending=True`` gives the k cheapest groups instead.
    """
    return _price_extremes(fact, dim_products, F.min, "lowest_price", k, ascending=ascending)


def staff_in_position(
    dim_employees: DataFrame, position: str = SALES_ASSOCIATE, country: str | None = None
) -> DataFrame:
    """Employees in one exact position (optionally one exact country); namesakes repeat."""
    cond = F.col("position") == F.lit(position)
    if country is not None:
        cond = cond & (F.col("country") == F.lit(country))
    return dim_employees.where(cond).select("name", "country", "position")


def sales_associates(dim_employees: DataFrame, position: str = SALES_ASSOCIATE) -> DataFrame:
    """All staff whose position is exactly Sales Associate, with their store's country."""
    return staff_in_position(dim_employees, position)


def sales_associates_in_country(
    dim_employees: DataFrame, position: str = SALES_ASSOCIATE, country: str = UNITED_STATES
) -> DataFrame:
    """Sales Associates of one country's stores."""
    return staff_in_position(dim_employees, position, country)


def _lines_by_staff(lines: DataFrame, dim_employees: DataFrame, country: str, position: str | None):
    staff = dim_employees.where(F.col("country") == F.lit(country))
    if position is not None:
        staff = staff.where(F.col("position") == F.lit(position))
    # Lines are counted per employee first, so one row per employee meets the staff table.
    per_employee = lines.groupBy("employee_id").agg(F.count("invoice_id").alias("__lines"))
    return (
        per_employee.join(staff.select("employee_id", "name", "position"), on="employee_id", how="inner")
        .groupBy("position", "name")
        .agg(F.sum("__lines").alias("total_transactions_processed"))
        .select("total_transactions_processed", "name", "position")
    )


def employee_transactions(
    fact: DataFrame, dim_employees: DataFrame, country: str = UNITED_STATES
) -> DataFrame:
    """Fact lines with an invoice id per (position, name) of one country's staff, largest first.

    Lines are counted, not invoices, and staff sharing a name and position are
    merged into one row.
    """
    return _lines_by_staff(fact, dim_employees, country, None).orderBy(
        F.col("total_transactions_processed").desc(),
        F.col("name").asc_nulls_last(),
        F.col("position").asc_nulls_last(),
    )


def top_employees(
    silver_lines: DataFrame,
    dim_employees: DataFrame,
    country: str = UNITED_STATES,
    k: int = 10,
    position: str | None = None,
) -> DataFrame:
    """Top k (position, name) groups by lines processed, counted on silver lines.

    Silver lines include those the fact rejects (unknown customers or stores).
    Any position counts unless ``position`` is given.
    """
    return (
        _lines_by_staff(silver_lines, dim_employees, country, position)
        .orderBy(
            F.col("total_transactions_processed").desc(),
            F.col("name").asc_nulls_last(),
            F.col("position").asc_nulls_last(),
        )
        .limit(k)
    )
