"""Compaction: the rows of a date-partitioned table in fewer, well-filled files.

Late loads add small files to days that already have some.  ``compact_partitions``
rewrites the days that lie in more files than their size needs.

Spark replaces a partition by deleting its folder and moving the new one in, so a stop
between the two would lose the day.  The job therefore first copies the crowded days to a
folder of its own and lists their files beside the copy.  The next run looks at the copies
that stopped runs left.  A day that has lost some of the listed files, and gained no others, is
put back from the copy.  Run the job again after a stop, before other jobs change the table.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from loomline.operators.keys import null_safe_join
from loomline.sinks.tables import path_exists, session_setting, value_in

FILE_BYTES = 128 << 20
DONE = "_DONE"


def data_files(spark: SparkSession, table: str, by: str) -> DataFrame:
    """(``by``, file, bytes, rows) for each data file of the table that holds rows."""
    spark.catalog.refreshTable(table)
    return spark.table(table).groupBy(
        by, F.col("_metadata.file_name").alias("file"), F.col("_metadata.file_size").alias("bytes")
    ).agg(F.count("*").alias("rows"))


def _days(files: DataFrame, by: str, file_bytes: int) -> DataFrame:
    """Rows and files of each partition, and in how many files it fits."""
    needed = F.greatest(F.lit(1), F.ceil(F.sum("bytes") / file_bytes)).cast("int")
    return files.groupBy(by).agg(F.sum("rows").alias("row_count"), F.count("*").alias("files"), needed.alias("needed"))


def _write_days(rows: DataFrame, days: DataFrame, table: str, by: str) -> None:
    """Replace the partitions of ``days`` (few rows: one per day) with their rows in as many files as needed."""
    part = F.pmod(F.xxhash64(*[c for c in rows.columns if c != by]), "needed")
    spread = null_safe_join(rows, F.broadcast(days.select(by, "needed")), [by]).repartition(by, part)
    spark = rows.sparkSession
    with session_setting(spark, "spark.sql.sources.partitionOverwriteMode", "dynamic"):
        spread.select(*spark.table(table).columns).write.insertInto(table, overwrite=True)
    spark.catalog.refreshTable(table)


def _file_system(spark: SparkSession, folder: str):
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(folder)
    return path, path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())


def _copies(spark: SparkSession, work: str) -> list[str]:
    """Complete copies in ``work`` whose days have not all been written yet."""
    if not path_exists(spark, work):
        return []
    path, files = _file_system(spark, work)
    folders = [str(status.getPath()) for status in files.listStatus(path)]
    return sorted(f for f in folders if path_exists(spark, f"{f}/files/_SUCCESS") and not path_exists(spark, f"{f}/{DONE}"))


def _mark_done(spark: SparkSession, copy: str) -> None:
    path, files = _file_system(spark, f"{copy}/{DONE}")
    files.create(path).close()


def restore_lost(spark: SparkSession, table: str, by: str, work: str, file_bytes: int = FILE_BYTES) -> list:
    """Put back the days that a stopped compaction took away; returns them."""
    restored = []
    for copy in _copies(spark, work):
        listed = spark.read.parquet(f"{copy}/files")
        owned = value_in(by, [r[0] for r in listed.select(by).distinct().collect()])
        now = data_files(spark, table, by).where(owned).select(by, "file")
        gone = null_safe_join(listed.select(by, "file"), now, [by, "file"], "left_anti").select(by).distinct()
        new = null_safe_join(now, listed.select(by, "file"), [by, "file"], "left_anti").select(by).distinct()
        lost = null_safe_join(gone, new, [by], "left_anti")
        days = [r[0] for r in lost.collect()]
        if days:
            sizes = _days(listed, by, file_bytes).where(value_in(by, days))
            _write_days(spark.read.parquet(f"{copy}/rows").where(value_in(by, days)), sizes, table, by)
            restored += days
        _mark_done(spark, copy)
    return restored


def compact_partitions(spark: SparkSession, table: str, by: str, work: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Rewrite crowded days of ``table``; one row per day with its rows and its files before and after.

    ``by`` is the partition column, a date.  ``work`` is a folder for the copies, the same in every run.
    Days that already lie in as few files as they need are not touched.
    """
    restore_lost(spark, table, by, work, file_bytes)
    before = _days(data_files(spark, table, by), by, file_bytes).checkpoint()
    days = before
    while crowded := [r[0] for r in days.where("files > needed").select(by).collect()]:
        copy = f"{work}/{uuid.uuid4().hex}"
        wanted = value_in(by, crowded)
        spark.table(table).where(wanted).write.parquet(f"{copy}/rows")
        data_files(spark, table, by).where(wanted).write.parquet(f"{copy}/files")
        _write_days(spark.read.parquet(f"{copy}/rows"), days.where(wanted), table, by)
        _mark_done(spark, copy)
        path, files = _file_system(spark, copy)
        files.delete(path, True)  # made above, by this run
        # The new files may be smaller together, and then fit in still fewer.
        days = _days(data_files(spark, table, by), by, file_bytes).checkpoint()
    after = days.select(by, F.col("files").alias("files_after"))
    return null_safe_join(before, after, [by]).select(by, "row_count", F.col("files").alias("files_before"), "files_after")
