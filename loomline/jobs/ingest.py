"""Ingestion jobs: land files, register bronze tables, typed loads and the stores snapshot."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline import schemas, session
from loomline.jobs.layout import Layout
from loomline.jobs.warehouse import ENTITIES, register_bronze
from loomline.sinks.tables import overwrite_counted
from loomline.sources.csv import read_typed, register_typed_table, validate_typed
from loomline.sources.landing import land_entities

TYPED_ENTITIES = ("stores", "employees", "products")


def upload_landing(
    raw: Mapping[str, DataFrame],
    landing_root: str,
    headers: Mapping[str, Mapping[str, str]] | None = None,
) -> DataFrame:
    """Write each entity to its landing folder; one row per written file (entity, file_name, row_count)."""
    return land_entities(raw, landing_root, headers)


def bronze_registration(spark: SparkSession, landing_root: str, layout: Layout) -> DataFrame:
    """Register the five bronze tables over the landing files; one row per entity with the rows read."""
    session.prepare(spark)
    layout.create_layers(spark)
    tables = register_bronze(spark, landing_root, layout)
    counts = [
        tables[e].agg(F.count(F.lit(1)).alias("row_count")).select(F.lit(e).alias("entity"), "row_count")
        for e in ENTITIES
    ]
    report = counts[0]
    for c in counts[1:]:
        report = report.unionByName(c)
    return spark.createDataFrame(report.collect(), "entity string, row_count bigint")


def typed_bronze_load(spark: SparkSession, landing_root: str, layout: Layout) -> DataFrame:
    """Load stores, employees and products with declared types bound by position.

    Every row and column is parsed; a value of the wrong type or a missing
    required id fails the whole load before any table is registered.  Then
    the three typed tables are registered over the landing files.
    """
    session.prepare(spark)
    layout.create_layers(spark)
    counts = {}
    for entity in TYPED_ENTITIES:
        df = read_typed(spark, landing_root, entity)
        counts[entity] = validate_typed(df, schemas.REQUIRED_COLUMNS[entity], entity)
    for entity in TYPED_ENTITIES:
        register_typed_table(spark, layout.table(layout.bronze, f"typed_{entity}"), landing_root, entity)
    return spark.createDataFrame([(e, counts[e]) for e in TYPED_ENTITIES], "entity string, row_count bigint")


def load_stores_snapshot(spark: SparkSession, landing_root: str, table: str, path: str) -> tuple[DataFrame, int]:
    """Copy the stores landing file into a stored typed table, replacing its contents.

    Returns the stored table and the number of rows loaded (counted from the
    stored table).
    """
    session.prepare(spark)
    typed = read_typed(spark, landing_root, "stores")
    loaded = overwrite_counted(typed, table, path)
    return spark.table(table), loaded
