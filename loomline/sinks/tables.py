"""Stored tables: full overwrites and date-partitioned reloads.

Tables are Parquet folders under a warehouse root, registered in the session
catalog as ``<layer>.<table>`` so they can be queried by name.  Registration
is repeatable: a new session re-creates the catalog entry over the existing
folder and recovers its partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from contextlib import contextmanager
from datetime import date
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

# Of stored tables; their files are about a third smaller than with Spark's default.
COMPRESSION = "zstd"


def ensure_layer(spark: SparkSession, layer: str, location: str) -> None:
    """Create the catalog database of a layer if missing, located under the warehouse root."""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer} LOCATION '{location}'")


def overwrite_table(df: DataFrame, table: str, path: str) -> DataFrame:
    """Replace every row of ``table`` (stored as Parquet at ``path``) with ``df``; return the stored table."""
    spark = df.sparkSession
    df.write.mode("overwrite").format("parquet").options(path=path, compression=COMPRESSION).saveAsTable(table)
    spark.catalog.refreshTable(table)
    return spark.table(table)


def overwrite_counted(df: DataFrame, table: str, path: str) -> int:
    """``overwrite_table`` that also reports the rows written, counted from the stored table.

    Counting stored Parquet reads only file footers, so the input is not
    computed twice.
    """
    return overwrite_table(df, table, path).count()


def _ddl(df: DataFrame) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema.fields)


def ensure_partitioned_table(spark: SparkSession, df: DataFrame, table: str, path: str, by: str) -> None:
    """Create a Parquet table partitioned by ``by`` at ``path`` if missing, and see its existing partitions."""
    if not spark.catalog.tableExists(table):
        spark.sql(
            f"CREATE TABLE {table} ({_ddl(df)}) USING parquet OPTIONS (compression '{COMPRESSION}') "
            f"PARTITIONED BY ({by}) LOCATION '{path}'"
        )
    if path_exists(spark, path):
        spark.sql(f"ALTER TABLE {table} RECOVER PARTITIONS")


def path_exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    hadoop_path = jvm.org.apache.hadoop.fs.Path(path)
    return bool(hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hadoop_path))


@contextmanager
def session_setting(spark: SparkSession, key: str, value: str):
    previous = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if previous is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, previous)


def partition_of(path: str, by: str, dates: bool = True) -> date | str | None:
    """The partition value, a date or a text, that a data file's folder names."""
    value = unquote(path.split(f"/{by}=")[1].split("/")[0])
    if value == "__HIVE_DEFAULT_PARTITION__":
        return None
    return date.fromisoformat(value) if dates else value


def _literal(value: date | str | None) -> str:
    if value is None:
        return "NULL"
    return f"DATE'{value.isoformat()}'" if isinstance(value, date) else "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def replace_partitions(
    rows: DataFrame,
    table: str,
    path: str,
    by: str,
    scope: DataFrame,
    column_order: Sequence[str],
) -> list:
    """Reload a table partitioned by a date or a text: replace every partition in ``scope``.

    ``rows`` are the new rows; ``scope`` holds the partition values the run
    owns (one column named ``by``, NULL allowed).  Partitions of ``scope`` that
    receive rows are overwritten (dynamic partition overwrite), partitions of
    ``scope`` left without rows are emptied, and every other partition keeps
    its rows.  Running again with the same input gives the same table, so a
    run stopped half-way is repaired by rerunning it.  Returns the scope values
    that were emptied.

    ``rows`` are computed once: a partition got none if its old files are still there after the write.
    """
    spark = rows.sparkSession
    ordered = rows.select(*column_order)
    ensure_partitioned_table(spark, ordered, table, path, by)
    stored = spark.table(table)
    table_order = stored.columns
    old_files = set(stored.inputFiles())
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        # Rows are clustered by partition value and split where a day is large,
        # so each day is written by few tasks in few files.
        ordered.hint("rebalance", by).select(*table_order).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)
    untouched = old_files.intersection(spark.table(table).inputFiles()) if old_files else ()
    dates = isinstance(stored.schema[by].dataType, DateType)
    kept = {partition_of(f, by, dates) for f in untouched}
    # Partition values the run owns but gave no rows (a short list: at most one per day).
    emptied = [r[0] for r in scope.where(value_in(by, kept)).select(by).distinct().collect()] if kept else []
    other = [c for c in table_order if c != by]
    empty_select = ", ".join(f"CAST(NULL AS {ordered.schema[c].dataType.simpleString()}) AS `{c}`" for c in other)
    for value in emptied:
        spark.sql(f"INSERT OVERWRITE TABLE {table} PARTITION ({by} = {_literal(value)}) SELECT {empty_select} WHERE false")
    spark.catalog.refreshTable(table)
    return emptied


def value_in(column: str, values: Iterable[date | str | None]) -> Column:
    """Whether ``column`` has one of the values, of which one may be NULL; prunes partitions."""
    values = set(values)
    known = F.col(column).isin([v for v in values if v is not None])
    return known | F.col(column).isNull() if None in values else F.coalesce(known, F.lit(False))
