"""The daily warehouse build and the mart refresh, as rerunnable Spark jobs.

``build_warehouse`` reads the five landed feeds, overwrites the silver tables
and dimensions, reloads the fact by date, and gates on the gold row counts.
Every step rewrites its output from its inputs, so running the job twice, or
again after a stop at any point, leaves the tables as one clean run does.
Each stored layer is read back by the next step, so the gzip shards are parsed
once and later steps scan Parquet columns only.

``refresh_marts`` gates on the gold tables first and only then rewrites the
stored daily and monthly sales marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline import schemas, session
from loomline.functions import columns as C
from loomline.jobs.declared import load_promotion_calendar
from loomline.jobs.layout import Layout
from loomline.plans import gold, marts, quality, silver
from loomline.sinks.tables import overwrite_table, replace_partitions
from loomline.sources.csv import MixedLayouts, header_layouts, landing_glob, read_landed, register_csv_table

ENTITIES = ("stores", "employees", "products", "customers", "transactions")
GOLD_TABLES = ("dim_customers", "dim_employees", "dim_products", "dim_stores", "fact_transactions")
REPORT_SCHEMA = "table_name string, row_count bigint, passed boolean"


def register_bronze(spark: SparkSession, landing_root: str, layout: Layout) -> dict[str, DataFrame]:
    """Create or replace the five bronze tables over the landing files; transactions carry their shard name.

    A table reads its files in place if they share their columns; otherwise it stores their rows, bound by column name.
    """
    return {entity: _bronze_table(spark, landing_root, entity, layout) for entity in ENTITIES}


def _bronze_table(spark: SparkSession, landing_root: str, entity: str, layout: Layout) -> DataFrame:
    table, named = layout.table(layout.bronze, entity), entity == "transactions"
    try:
        rows = register_csv_table(spark, table, landing_root, entity)
    except MixedLayouts:
        landed = read_landed(spark, landing_root, entity, with_source_file=named)
        return overwrite_table(landed, table, layout.path(layout.bronze, entity))
    return rows.withColumn("source_file", F.col("_metadata.file_name")) if named else rows


def build_silver(bronze: dict[str, DataFrame], layout: Layout) -> dict[str, DataFrame]:
    """Overwrite the five silver tables; return them as stored."""
    L = layout
    built = {
        "stores": silver.clean_stores(bronze["stores"]),
        "employees": silver.clean_employees(bronze["employees"]),
        "products": silver.clean_products(bronze["products"]),
        "customers": silver.clean_customers(bronze["customers"]),
        "transactions": silver.enrich_transactions(bronze["transactions"], bronze["products"]),
    }
    return {name: overwrite_table(df, L.table(L.silver, name), L.path(L.silver, name)) for name, df in built.items()}


def build_gold(spark: SparkSession, stored_silver: dict[str, DataFrame], layout: Layout) -> dict[str, DataFrame]:
    """Overwrite the four dimensions and reload the fact's dates; return the gold tables as stored."""
    L = layout
    dims = {
        "dim_stores": stored_silver["stores"],
        "dim_products": stored_silver["products"],
        "dim_customers": stored_silver["customers"],
        "dim_employees": gold.dim_employees(stored_silver["employees"], stored_silver["stores"]),
    }
    stored = {name: overwrite_table(df, L.table(L.gold, name), L.path(L.gold, name)) for name, df in dims.items()}
    lines = stored_silver["transactions"]
    rows = gold.fact_lines(
        lines, stored["dim_products"], stored["dim_employees"], stored["dim_stores"], stored["dim_customers"]
    )
    # The run owns every date present in its silver input, computed before the key checks.
    scope = lines.select(C.utc_date("date").alias("transaction_date"))
    fact_table = L.table(L.gold, "fact_transactions")
    replace_partitions(
        rows, fact_table, L.path(L.gold, "fact_transactions"), "transaction_date", scope, schemas.FACT_COLUMNS
    )
    stored["fact_transactions"] = spark.table(fact_table).select(*schemas.FACT_COLUMNS)
    return stored


def gate(spark: SparkSession, tables: dict[str, DataFrame]) -> DataFrame:
    """Count each table and fail (after counting all) when any is empty; return the report."""
    rows = quality.enforce_row_counts(quality.row_count_report(tables))
    return spark.createDataFrame(rows, REPORT_SCHEMA)


def build_warehouse(spark: SparkSession, landing_root: str, layout: Layout) -> DataFrame:
    """Landing files to bronze, silver, dimensions and the date-reloaded fact, then the gold gate.

    A landed promotion calendar is loaded too; without one its dimension stays as it was.
    """
    session.prepare(spark)
    layout.create_layers(spark)
    bronze = register_bronze(spark, landing_root, layout)
    stored_silver = build_silver(bronze, layout)
    stored_gold = build_gold(spark, stored_silver, layout)
    if header_layouts(spark, *landing_glob(landing_root, "discounts")):
        load_promotion_calendar(spark, landing_root, layout)
    return gate(spark, {name: stored_gold[name] for name in GOLD_TABLES})


def stored_gold(spark: SparkSession, layout: Layout) -> dict[str, DataFrame]:
    """The five gold tables as stored."""
    return {name: spark.table(layout.table(layout.gold, name)) for name in GOLD_TABLES}


def refresh_marts(spark: SparkSession, layout: Layout) -> DataFrame:
    """Gate on gold; if it passes, overwrite the stored daily and monthly sales marts and check each."""
    session.prepare(spark)
    layout.create_layers(spark)
    gate(spark, stored_gold(spark, layout))
    fact = spark.table(layout.table(layout.gold, "fact_transactions"))
    written = {}
    for name, build in (("sales_daily", marts.sales_daily), ("sales_monthly", marts.sales_monthly)):
        written[name] = overwrite_table(
            build(fact), layout.table(layout.mart_layer, name), layout.path(layout.mart_layer, name)
        )
    return gate(spark, written)
