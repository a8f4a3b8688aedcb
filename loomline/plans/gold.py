"""Gold models: the dimensions and the sales fact of the star schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline import schemas
from loomline.functions import columns as C
from loomline.operators.keys import keep_referenced


def dim_employees(silver_employees: DataFrame, silver_stores: DataFrame) -> DataFrame:
    """Each clean employee with their store's city and country; employees of unknown stores drop out."""
    stores = silver_stores.select("store_id", "city", "country")
    return silver_employees.join(stores, on="store_id", how="inner").select(*schemas.DIM_EMPLOYEE_COLUMNS)


def referenced_lines(
    silver_lines: DataFrame,
    dim_products: DataFrame | None,
    dim_employees: DataFrame,
    dim_stores: DataFrame,
    dim_customers: DataFrame,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Silver lines whose product, employee, store and customer all exist (NULL ids never match).

    Each dimension argument only needs its key column.  ``dim_products`` may
    be None when the lines were built by joining the product feed, which
    already guarantees the product exists.  Repeats are kept.  Whether the
    employee works at that store is not checked.  ``key_source`` (for example
    the raw lines the silver lines came from) is where unknown keys are looked
    for when a dimension is too large to broadcast.
    """
    references = {
        "store_id": dim_stores,
        "employee_id": dim_employees,
        "customer_id": dim_customers,
    }
    if dim_products is not None:
        references = {"product_id": dim_products, **references}
    return keep_referenced(silver_lines, references, key_source=key_source)


def as_fact(lines: DataFrame) -> DataFrame:
    """Referenced lines in fact column order, ``date`` replaced by its UTC calendar date."""
    return lines.withColumn("transaction_date", C.utc_date(F.col("date"))).select(*schemas.FACT_COLUMNS)


def fact_lines(
    silver_lines: DataFrame,
    dim_products: DataFrame,
    dim_employees: DataFrame,
    dim_stores: DataFrame,
    dim_customers: DataFrame,
) -> DataFrame:
    """Fully referenced invoice lines with their UTC calendar date, in fact column order."""
    return as_fact(referenced_lines(silver_lines, dim_products, dim_employees, dim_stores, dim_customers))
