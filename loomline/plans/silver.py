"""Silver models: one clean row per entity id, and enriched invoice lines.

Each cleaner first projects the columns it publishes (so the scan reads only
those) and then keeps one whole row per id, before any value is changed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loomline import schemas
from loomline.functions import columns as C
from loomline.operators.dedup import dedup_by_key
from loomline.operators.joins import NARROW_ROW_LIMIT, broadcast_if_small


def clean_stores(raw: DataFrame) -> DataFrame:
    """One row per store id; Chinese and Spanish place names in English."""
    stores = dedup_by_key(raw.select(*schemas.SILVER_STORE_COLUMNS), ["store_id"])
    return stores.select(
        "store_id",
        C.recode("country", C.COUNTRY_NAMES).alias("country"),
        C.recode("city", C.CITY_NAMES).alias("city"),
        C.recode("store_name", C.STORE_NAMES).alias("store_name"),
        "number_of_employees",
        "zip_code",
        "latitude",
        "longitude",
    )


def clean_employees(raw: DataFrame) -> DataFrame:
    """One row per employee id; text passes unchanged."""
    return dedup_by_key(raw.select(*schemas.SILVER_EMPLOYEE_COLUMNS), ["employee_id"])


def clean_products(raw: DataFrame) -> DataFrame:
    """One row per product id with the English description; missing colour and sizes marked N/A."""
    products = dedup_by_key(raw.select(*schemas.SILVER_PRODUCT_COLUMNS), ["product_id"])
    return products.select(
        "product_id",
        "category",
        "sub_category",
        "description_en",
        C.fill_default("color").alias("color"),
        C.fill_default("sizes").alias("sizes"),
        "production_cost",
    )


def clean_customers(raw: DataFrame) -> DataFrame:
    """One row per customer id; places translated, gender restricted to M/F, job title filled."""
    customers = dedup_by_key(raw.select(*schemas.SILVER_CUSTOMER_COLUMNS), ["customer_id"])
    return customers.select(
        "customer_id",
        "name",
        "email",
        "telephone",
        C.recode("city", C.CITY_NAMES).alias("city"),
        C.recode("country", C.COUNTRY_NAMES).alias("country"),
        C.restrict("gender", C.GENDERS).alias("gender"),
        "date_of_birth",
        C.fill_default("job_title").alias("job_title"),
    )


def enrich_transactions(
    raw_lines: DataFrame,
    raw_products: DataFrame,
    load_time: Column | None = None,
) -> DataFrame:
    """Invoice lines joined to the raw product rows, with SKU and lineage.

    The product feed is joined *before* deduplication, by design: a product
    listed k times yields k copies of each of its lines, and lines of
    unknown products drop out.  ``raw_lines`` must carry ``source_file`` (the
    landing shard's base name); ``load_time`` defaults to the statement's
    timestamp, one value for every row.
    """
    products = raw_products.select(
        "product_id", F.col("category").alias("__category"), F.col("sub_category").alias("__sub_category")
    )
    # Lines stay where they were read; moving them would also scatter each shard's days over all tasks.
    lines = raw_lines.join(broadcast_if_small(products, NARROW_ROW_LIMIT), on="product_id", how="inner")
    stamp = load_time if load_time is not None else F.current_timestamp()
    return lines.select(
        "invoice_id",
        "line",
        "customer_id",
        "product_id",
        C.fill_default("size").alias("size"),
        C.fill_default("color").alias("color"),
        "unit_price",
        "quantity",
        "date",
        "discount",
        "line_total",
        "store_id",
        "employee_id",
        "currency",
        "currency_symbol",
        C.sku("__category", "__sub_category", "product_id").alias("sku"),
        "transaction_type",
        "payment_method",
        "invoice_total",
        "source_file",
        stamp.alias("load_time"),
    )
