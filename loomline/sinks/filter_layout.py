"""A copy of a table laid out so that filters on any of several columns read few files.

Rows are cut into equal slices by the first column, each slice by the second, and so on.
Every file then covers a short range of every column, and a reader skips files by the
ranges in their footers.  Sorting by one column would serve that column alone.

Cuts are quantiles, found with one grouped aggregate per column.  Values are spread by a
fraction made from the whole row, so a very frequent value is cut as evenly as rare ones.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from loomline.operators.ranking import count_ahead
from loomline.sinks.tables import overwrite_table

LEAST_FILES = 64
ROWS_PER_FILE = 5_000_000


def _number(column: str) -> Column:
    return F.unix_date(column) if column.endswith("_date") else F.col(column)


def _position(column: str, row: Column) -> Column:
    """The value as a number, with a fraction that orders equal values; NULL comes first."""
    return F.coalesce(_number(column).cast("double"), F.lit(-1e9)) + F.pmod(row, F.lit(1 << 20)) / (1 << 20)


def _cells(rows: DataFrame, columns: Sequence[str], slices: int) -> DataFrame:
    """``rows`` with the number of the file that each goes to, as ``__cell``."""
    cut = rows.withColumns({"__row": F.xxhash64(*rows.columns), "__cell": F.lit(0)})
    shares = [i / slices for i in range(1, slices)]
    for column in columns:
        position = _position(column, F.xxhash64(F.lit(column), "__row"))
        bounds = cut.groupBy("__cell").agg(F.percentile_approx(position, shares, 10_000).alias("__bounds"))
        # Plain comparisons share one position per row; a function over the array would hash the row for each bound.
        passed = [(F.col("__bounds")[i] < position).cast("int") for i in range(len(shares))]
        # One row per slice so far: far fewer than files.
        cut = cut.join(F.broadcast(bounds.checkpoint()), "__cell").withColumn(
            "__cell", sum(passed, F.col("__cell") * slices)
        ).drop("__bounds")
    return cut.drop("__row")


def store_for_filters(
    rows: DataFrame, columns: Sequence[str], table: str, path: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Replace ``table`` with ``rows``, in files that filters on ``columns`` (numbers or dates) can skip.

    There are at least ``LEAST_FILES`` files, or one per row if there are fewer rows.
    """
    count = rows.count()
    if count < LEAST_FILES:
        files = max(count, 1)
        placed = rows.withColumn("__cell", F.row_number().over(Window.orderBy(*columns)) - 1)
    else:
        slices = 1
        while slices ** len(columns) < max(LEAST_FILES, count / rows_per_file):
            slices += 1
        files = slices ** len(columns)
        placed = _cells(rows, columns, slices)
    return overwrite_table(placed.repartitionById(files, F.col("__cell").cast("int")).drop("__cell"), table, path)


def files_read(spark: SparkSession, table: str, columns: Sequence[str]) -> DataFrame:
    """For each column the table's files, and how many of them a filter on one value reads on average.

    A file is read if the value lies in its range.  The distinct values in a range are counted
    by rank, so values and files are never paired.
    """
    stored = spark.table(table)
    values, ends = [], []
    for c in columns:
        name, number = F.lit(c).alias("column_name"), _number(c).cast("long")
        values.append(stored.select(name, number.alias("value")).where("value IS NOT NULL").distinct())
        ends.append(F.struct(name, F.min(number).alias("low"), F.max(number).alias("high")))
    ranges = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(F.array(*ends).alias("ends")).checkpoint()
    ranked = count_ahead(reduce(DataFrame.unionByName, values), "value", by=["column_name"], out="ahead").checkpoint()
    edges = ranges.select(F.explode("ends").alias("end")).select(
        "end.column_name",
        F.explode(
            F.array(
                F.struct(F.col("end.low").alias("value"), F.lit(False).alias("last")),
                F.struct(F.col("end.high").alias("value"), F.lit(True).alias("last")),
            )
        ).alias("edge"),
    )
    inside = F.sum(F.when(F.col("last"), F.col("ahead") + 1).otherwise(-F.col("ahead")))
    read = edges.select("column_name", "edge.*").join(ranked, ["column_name", "value"]).groupBy("column_name").agg(inside.alias("read"))
    names = spark.createDataFrame([(c,) for c in columns], "column_name string")
    return (
        names.join(ranked.groupBy("column_name").agg(F.count("*").alias("distinct")), "column_name", "left")
        .join(read, "column_name", "left")
        .select("column_name", F.lit(ranges.count()).cast("long").alias("file_count"), (F.col("read") / F.col("distinct")).alias("mean_files"))
    )
