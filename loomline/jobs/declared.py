"""Loads of landing files by declared fields: any feed from a field list, and the promotion calendar.

Every value of every row is parsed before a table is registered or stored, so a
file that breaks its declaration leaves the tables as they were.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomline import session
from loomline.jobs.layout import Layout
from loomline.plans.promotions import dim_discounts
from loomline.sinks.tables import overwrite_table
from loomline.sources.csv import (
    LoadError,
    header_layouts,
    header_schema,
    landing_glob,
    read_typed,
    register_typed_table,
    validate_typed,
)

Field = tuple[str, str, str]  # name, type, mode
FIELD_TYPES = {
    "INTEGER": T.LongType(),
    "FLOAT": T.DoubleType(),
    "FLOAT64": T.DoubleType(),
    "STRING": T.StringType(),
}
MODES = ("REQUIRED", "NULLABLE")
REPORT_SCHEMA = "entity string, position int, column_name string, column_type string, required boolean, filled_rows bigint"
# The calendar has no use for empty text apart from NULL.
EMPTY_AS_NULL = {"nullValue": ""}


def declared_schema(fields: Sequence[Field]) -> T.StructType:
    """The columns of a field list; an unknown type or mode raises ``LoadError``."""
    for name, kind, mode in fields:
        if kind not in FIELD_TYPES or mode not in MODES:
            raise LoadError(f"field {name}: unknown type or mode {kind}, {mode}")
    return T.StructType([T.StructField(name, FIELD_TYPES[kind]) for name, kind, _ in fields])


def load_declared(
    spark: SparkSession, landing_root: str, feeds: Mapping[str, Sequence[Field]], layout: Layout
) -> DataFrame:
    """Register one typed bronze table per feed from its field list; one report row per field.

    Fields are bound to the files' columns by position.  The load fails before
    any table is registered when a list does not fit its files, a value is not
    of its type or a required one is missing.  ``filled_rows`` counts values
    that are neither NULL nor empty.
    """
    session.prepare(spark)
    layout.create_layers(spark)
    loaded = {entity: declared_schema(fields) for entity, fields in feeds.items()}
    for entity, schema in loaded.items():
        for files in header_layouts(spark, *landing_glob(landing_root, entity)):
            if len(header_schema(spark, files, entity)) != len(schema):
                raise LoadError(f"{entity}: {files[0]} does not have the {len(schema)} declared columns")
        required = [name for name, _, mode in feeds[entity] if mode == "REQUIRED"]
        validate_typed(read_typed(spark, landing_root, entity, schema), required, entity)
    report = []
    for entity, schema in loaded.items():
        table = register_typed_table(spark, layout.table(layout.bronze, f"declared_{entity}"), landing_root, entity, schema)
        filled = table.agg(*[F.count_if(F.col(f.name).cast("string") != "") for f in schema]).head()
        report += [
            (entity, i + 1, name, schema[i].dataType.simpleString(), mode == "REQUIRED", filled[i])
            for i, (name, _, mode) in enumerate(feeds[entity])
        ]
    return spark.createDataFrame(report, REPORT_SCHEMA)


def load_promotion_calendar(spark: SparkSession, landing_root: str, layout: Layout) -> DataFrame:
    """Register the landed promotion calendar in bronze and overwrite the stored discount dimension from it.

    Returns the bronze table.  A date or rate of the wrong type raises
    ``LoadError`` and leaves the dimension as it was.
    """
    session.prepare(spark)
    layout.create_layers(spark)
    validate_typed(read_typed(spark, landing_root, "discounts", options=EMPTY_AS_NULL), (), "discounts")
    bronze = register_typed_table(
        spark, layout.table(layout.bronze, "discounts"), landing_root, "discounts", options=EMPTY_AS_NULL
    )
    gold = layout.gold
    overwrite_table(dim_discounts(bronze), layout.table(gold, "dim_discounts"), layout.path(gold, "dim_discounts"))
    return bronze
