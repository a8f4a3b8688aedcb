"""Write entities to landing folders as named CSV files, from the executors.

Spark writes part files into a staging folder made for this run; the part
files are then renamed (a metadata operation, no bytes pass through the
driver) to the names the bronze readers expect, replacing files of the same
name.  The staging folder, which this run created, is removed afterwards.
"""

from __future__ import annotations

import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.sinks.tables import session_setting
from loomline.sources.csv import READ_OPTIONS, landing_glob

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
}
# Higher levels take twice as long for files a fifth smaller.
GZIP_OPTIONS = {"compression": "gzip", "zlib.compress.level": "BEST_SPEED"}
# Customers land in shards of about this many rows, since one task reads a whole shard.
ROWS_PER_SHARD = 500_000
UNKNOWN_SHARD = "transaction-unknown.csv.gz"
# Most files that a task writes at once; if it meets more names, it sorts the lines that are left.
OPEN_FILES = 50


class LandingError(RuntimeError):
    """An entity to land has no rows."""


class _Files:
    """Hadoop file-system calls on the session's configuration."""

    def __init__(self, spark: SparkSession, folder: str):
        jvm = spark.sparkContext._jvm
        self._jvm = jvm
        self._conf = spark.sparkContext._jsc.hadoopConfiguration()
        self._path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(folder).getFileSystem(self._conf)
        self._fc = jvm.org.apache.hadoop.fs.FileContext.getFileContext(self._path(folder).toUri(), self._conf)

    def mkdirs(self, folder: str) -> None:
        self._fs.mkdirs(self._path(folder))

    def data_files(self, folder: str, suffix: str) -> list[str]:
        status = self._fs.listStatus(self._path(folder))
        return sorted(
            s.getPath().toString()
            for s in status
            if s.isFile() and s.getPath().getName().startswith("part-") and s.getPath().getName().endswith(suffix)
        )

    def subfolders(self, folder: str) -> list[str]:
        return sorted(s.getPath().toString() for s in self._fs.listStatus(self._path(folder)) if s.isDirectory())

    def replace(self, source: str, target: str) -> None:
        """Rename ``source`` to ``target``, atomically replacing an existing ``target``."""
        overwrite = self._jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
        options = self._jvm.java.lang.reflect.Array.newInstance(overwrite.getClass(), 1)
        options[0] = overwrite
        self._fc.rename(self._path(source), self._path(target), options)

    def remove_own(self, folder: str) -> None:
        """Remove a staging folder this run created."""
        self._fs.delete(self._path(folder), True)


def _stage(landing_root: str, entity: str) -> tuple[str, str]:
    folder, _ = landing_glob(landing_root, entity)
    return folder, f"{folder}/_staging-{uuid.uuid4().hex}"


def land_single_file(df: DataFrame, landing_root: str, entity: str, file_name: str) -> None:
    """Write all rows as one CSV file ``<entity folder>/<file_name>``."""
    spark = df.sparkSession
    folder, staging = _stage(landing_root, entity)
    files = _Files(spark, folder)
    files.mkdirs(folder)
    df.coalesce(1).write.options(**WRITE_OPTIONS).csv(staging)
    parts = files.data_files(staging, ".csv")
    if len(parts) != 1:
        raise LandingError(f"expected one file for {file_name}, found {len(parts)}")
    files.replace(parts[0], f"{folder}/{file_name}")
    files.remove_own(staging)


def land_shards(df: DataFrame, landing_root: str, entity: str, prefix: str, shards: int) -> None:
    """Write rows as ``<prefix>0.csv`` ... CSV shards, spread evenly over ``shards`` tasks."""
    spark = df.sparkSession
    folder, staging = _stage(landing_root, entity)
    files = _Files(spark, folder)
    files.mkdirs(folder)
    df.repartition(shards).write.options(**WRITE_OPTIONS).csv(staging)
    for i, part in enumerate(files.data_files(staging, ".csv")):
        files.replace(part, f"{folder}/{prefix}{i}.csv")
    files.remove_own(staging)


def land_by_file_name(df: DataFrame, landing_root: str, entity: str, name_column: str) -> None:
    """Write one gzip CSV per distinct value of ``name_column``, named exactly that value.

    The name column itself is not written into the files.  Rows whose name is
    NULL go to ``transaction-unknown.csv.gz``.
    """
    spark = df.sparkSession
    folder, staging = _stage(landing_root, entity)
    files = _Files(spark, folder)
    files.mkdirs(folder)
    named = df.withColumn(name_column, F.coalesce(F.col(name_column), F.lit(UNKNOWN_SHARD)))
    # One row per file.  Each file has a task of its own, and the largest ones start first.
    sizes = named.groupBy(name_column).count().orderBy(F.desc("count"), name_column).collect()
    tasks = spark.createDataFrame([(row[0], i) for i, row in enumerate(sizes)], f"`{name_column}` string, __task int")
    placed = named.join(F.broadcast(tasks), name_column, "left")
    # A task keeps its files open side by side; with one open file it would first sort all its lines, and spill them.
    with session_setting(spark, "spark.sql.maxConcurrentOutputFileWriters", str(OPEN_FILES)):
        (
            placed.repartitionById(max(1, len(sizes)), F.coalesce("__task", F.lit(0)))
            .select(*named.columns)
            .write.options(**WRITE_OPTIONS)
            .options(**GZIP_OPTIONS)
            .partitionBy(name_column)
            .csv(staging)
        )
    for sub in files.subfolders(staging):
        shard = _partition_value(sub.rsplit("/", 1)[-1], name_column)
        parts = files.data_files(sub, ".csv.gz")
        if len(parts) != 1:
            raise LandingError(f"expected one file for {shard}, found {len(parts)}")
        files.replace(parts[0], f"{folder}/{shard}")
    files.remove_own(staging)


def _partition_value(segment: str, column: str) -> str:
    from urllib.parse import unquote

    return unquote(segment[len(column) + 1 :])


def land_entities(
    raw: Mapping[str, DataFrame],
    landing_root: str,
    headers: Mapping[str, Mapping[str, str]] | None = None,
    customer_shards: int | None = None,
) -> DataFrame:
    """Land stores, employees, products (one file each), customers (shards) and transactions (by shard name).

    ``headers`` optionally renames columns per entity in the files (for
    instance to a feed's spaced header form).  Returns one row per written
    file: entity, base file name and data rows, counted by reading the files
    back.  Fails if an entity has no rows.
    """
    spark = next(iter(raw.values())).sparkSession

    def named(entity: str, df: DataFrame) -> DataFrame:
        mapping = (headers or {}).get(entity, {})
        return df.select(*[F.col(c).alias(mapping.get(c, c)) for c in df.columns])

    for entity, file_name in (("stores", "stores.csv"), ("employees", "employees.csv"), ("products", "products.csv")):
        land_single_file(named(entity, raw[entity]), landing_root, entity, file_name)
    shards = customer_shards or max(1, -(-raw["customers"].count() // ROWS_PER_SHARD))
    land_shards(named("customers", raw["customers"]), landing_root, "customers", "customers-", shards)
    lines = raw["transactions"]
    mapping = (headers or {}).get("transactions", {})
    staged = lines.select(
        *[F.col(c).alias(mapping.get(c, c)) for c in lines.columns if c != "source_file"],
        F.col("source_file").alias("__shard"),
    )
    land_by_file_name(staged, landing_root, "transactions", "__shard")
    return landed_files(spark, landing_root)


def landed_files(spark: SparkSession, landing_root: str) -> DataFrame:
    """Rows per landed file, read back from the landing folders; fails if an entity has none."""
    parts = []
    for entity in ("stores", "employees", "products", "customers", "transactions"):
        folder, pattern = landing_glob(landing_root, entity)
        counted = (
            spark.read.options(**READ_OPTIONS)
            .option("pathGlobFilter", pattern)
            .csv(folder)
            .select(F.col("_metadata.file_name").alias("file_name"))
            .groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("row_count"))
            .select(F.lit(entity).alias("entity"), "file_name", "row_count")
        )
        parts.append(counted)
    report = parts[0]
    for p in parts[1:]:
        report = report.unionByName(p)
    rows = report.collect()
    landed = {r["entity"] for r in rows if r["row_count"] > 0}
    empty = [e for e in ("stores", "employees", "products", "customers", "transactions") if e not in landed]
    if empty:
        raise LandingError(f"entities without rows: {', '.join(empty)}")
    return spark.createDataFrame(rows, "entity string, file_name string, row_count bigint")
