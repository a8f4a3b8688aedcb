"""CSV landing files as bronze tables.

Landing folders hold one CSV per entity, or shards matching a pattern
(``customers-*.csv``, ``transaction-*.csv.gz``; gzip is picked by extension).
Each file has one header row.  Readers here

* bind columns by the *normalised header name* (``ZIP Code`` -> ``zip_code``),
  so column order in the files does not matter, and give known columns their
  declared types without an inference pass (ZIP codes stay text);
* or, for the typed load, bind a declared schema *by position*, ignoring the
  header, and fail the whole load on a missing required id or a value that is
  not of its column's type;
* record each row's landing file name as lineage.

Quoted fields may hold commas, quotes and line breaks; an empty field is NULL
and a quoted empty field an empty string.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomline import schemas

# A NULL never appears in landing files as this text, so the reader keeps
# quoted empty fields as empty strings and reads unquoted empty fields as NULL.
_NULL_TOKEN = "\u0001"

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "emptyValue": "",
    "nullValue": _NULL_TOKEN,
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}

# Landing folder and file pattern of each entity.
LANDING_PATTERNS = {
    "stores": ("stores", "stores.csv"),
    "employees": ("employees", "employees.csv"),
    "products": ("products", "products.csv"),
    "customers": ("customers", "customers-*.csv"),
    "transactions": ("transactions", "transaction-*.csv.gz"),
    "discounts": ("discounts", "discounts.csv"),
}


class LoadError(RuntimeError):
    """A landing file breaks its declared schema or misses a required value."""


class MixedLayouts(LoadError):
    """Landed files of one entity have different columns, or the same in another order."""


def normalize_column_name(name: str) -> str:
    """Lower case, every run of non-alphanumerics as one ``_``: ``Number of Employees`` -> ``number_of_employees``."""
    return re.sub(r"[^0-9a-z]+", "_", name.strip().lower()).strip("_")


def normalize_columns(df: DataFrame) -> DataFrame:
    """Rename every column to its normalised name."""
    return df.toDF(*[normalize_column_name(c) for c in df.columns])


def landing_glob(landing_root: str, entity: str) -> tuple[str, str]:
    """(folder, file pattern) of an entity under a landing root."""
    folder, pattern = LANDING_PATTERNS[entity]
    return f"{landing_root.rstrip('/')}/{folder}", pattern


def _reader(spark: SparkSession, pattern: str, options: Mapping[str, str] | None = None):
    reader = spark.read.options(**READ_OPTIONS).option("pathGlobFilter", pattern)
    if options:
        reader = reader.options(**options)
    return reader


def header_layouts(spark: SparkSession, folder: str, pattern: str) -> list[list[str]]:
    """The landed files, grouped by equal header lines; only those lines are read."""
    jvm, conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
    path = jvm.org.apache.hadoop.fs.Path
    system = path(folder).getFileSystem(conf)
    codecs = jvm.org.apache.hadoop.io.compress.CompressionCodecFactory(conf)
    layouts: dict[str, list[str]] = {}
    for status in system.globStatus(path(f"{folder}/{pattern}")) or []:
        codec = codecs.getCodec(status.getPath())
        stream = system.open(status.getPath())
        stream = codec.createInputStream(stream) if codec else stream
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        layouts.setdefault(reader.readLine() or "", []).append(status.getPath().toString())
        reader.close()
    return list(layouts.values())


def header_schema(spark: SparkSession, files: Sequence[str], entity: str) -> T.StructType:
    """Schema in the column order of ``files``: normalised header names, declared types for known columns.

    The files share one header.  Only that line is parsed (all columns read as text, none inferred).
    """
    header = _reader(spark, "*").csv(files[0]).columns
    declared = {f.name: f.dataType for f in schemas.ENTITY_SCHEMAS[entity].fields}
    fields = []
    for raw in header:
        name = normalize_column_name(raw)
        fields.append(T.StructField(name, declared.get(name, T.StringType()), True))
    return T.StructType(fields)


def read_landed(
    spark: SparkSession,
    landing_root: str,
    entity: str,
    with_source_file: bool = False,
) -> DataFrame:
    """An entity's landed rows, columns bound by normalised header name.

    With ``with_source_file``, adds ``source_file``: the base name of the file
    each row came from, taken at the scan so it survives later joins.
    """
    folder, pattern = landing_glob(landing_root, entity)
    layouts = header_layouts(spark, folder, pattern)
    if not layouts:
        raise LoadError(f"{entity}: no file matches {folder}/{pattern}")
    read = []
    for files in layouts:
        schema = header_schema(spark, files, entity)
        df = _reader(spark, "*").schema(schema).csv(files)
        if with_source_file:
            df = df.withColumn("source_file", F.col("_metadata.file_name"))
        wanted = [f.name for f in schemas.ENTITY_SCHEMAS[entity].fields if f.name in schema.fieldNames()]
        read.append(df.select(*wanted, *(["source_file"] if with_source_file else [])))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), read)


def single_layout(spark: SparkSession, landing_root: str, entity: str) -> T.StructType | None:
    """The schema that all landed files of an entity share, or None while there is none.

    Tables and streams read every file with one schema, so files whose headers
    differ are refused instead of being read into the wrong columns.
    """
    folder, pattern = landing_glob(landing_root, entity)
    found = [header_schema(spark, files, entity) for files in header_layouts(spark, folder, pattern)]
    if any(schema != found[0] for schema in found):
        raise MixedLayouts(f"{entity}: landed files differ in their columns; read them with read_landed")
    return found[0] if found else None


def register_csv_table(spark: SparkSession, table: str, landing_root: str, entity: str) -> DataFrame:
    """Create or replace a catalog table over an entity's landing files, read in place.

    The table is dropped and recreated (CSV tables cannot be replaced in
    place) and its file listing refreshed, so shards landed since the last
    run are seen.  Returns the table.
    """
    folder, pattern = landing_glob(landing_root, entity)
    schema = single_layout(spark, landing_root, entity)
    if schema is None:
        raise LoadError(f"{entity}: no file matches {folder}/{pattern}")
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    options = dict(READ_OPTIONS, pathGlobFilter=pattern)
    rendered = ", ".join(f"'{k}' '{_sql_text(v)}'" for k, v in options.items())
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING csv OPTIONS ({rendered}) LOCATION '{_sql_text(folder)}'")
    spark.catalog.refreshTable(table)
    return spark.table(table)


def register_typed_table(
    spark: SparkSession,
    table: str,
    landing_root: str,
    entity: str,
    schema: T.StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Create or replace a catalog table over an entity's landing files, its declared columns bound by position."""
    folder, pattern = landing_glob(landing_root, entity)
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema or schemas.ENTITY_SCHEMAS[entity])
    settings = {**READ_OPTIONS, "pathGlobFilter": pattern, "mode": "FAILFAST", **(options or {})}
    rendered = ", ".join(f"'{k}' '{_sql_text(v)}'" for k, v in settings.items())
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    spark.sql(f"CREATE TABLE {table} ({columns}) USING csv OPTIONS ({rendered}) LOCATION '{_sql_text(folder)}'")
    return spark.table(table)


def _sql_text(value: str) -> str:
    return value.replace("\\", "\\\\").replace("'", "\\'").replace("\u0001", "\\u0001")


def read_typed(
    spark: SparkSession,
    landing_root: str,
    entity: str,
    schema: T.StructType | None = None,
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read an entity with a declared schema bound by position (header names ignored).

    Any value that does not parse as its column's type fails the read
    (``FAILFAST``).  Required columns are checked by ``validate_typed``.
    """
    folder, pattern = landing_glob(landing_root, entity)
    declared = schema or schemas.ENTITY_SCHEMAS[entity]
    return (
        _reader(spark, pattern, {"mode": "FAILFAST", "enforceSchema": "true", **(options or {})})
        .schema(declared)
        .csv(folder)
    )


def validate_typed(df: DataFrame, required: Sequence[str], entity: str) -> int:
    """Parse every column of every row and check required columns; return the row count.

    The CSV reader neither enforces ``nullable=False`` nor parses columns a
    query does not read, so this aggregate touches every column: a badly
    typed value anywhere raises, and NULLs in required columns raise
    ``LoadError``.
    """
    checks = [F.count(F.lit(1)).alias("__rows")]
    checks += [F.count(F.col(c)).alias(f"__seen_{i}") for i, c in enumerate(df.columns)]
    checks += [F.count_if(F.col(c).isNull()).alias(f"__missing_{c}") for c in required]
    try:
        row = df.agg(*checks).collect()[0]
    except Exception as exc:
        raise LoadError(f"{entity}: a value does not match its declared type ({exc.__class__.__name__})") from exc
    missing = {c: row[f"__missing_{c}"] for c in required if row[f"__missing_{c}"]}
    if missing:
        raise LoadError(f"{entity}: required columns hold NULL: {missing}")
    return int(row["__rows"])
