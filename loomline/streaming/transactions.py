"""Structured Streaming jobs over landed transaction shards.

* ``ingest_transactions``: each new ``transaction-*.csv.gz`` shard is read
  once (the file source records every file it has taken in its checkpoint, so
  a shard re-sent under the same name is not read again), joined to the static
  product feed, and appended to the silver lines table by Spark's Parquet file
  sink, whose commit log makes the output exactly-once across restarts.
  Silver is stored partitioned by sale date so later jobs prune to the days
  they need.
* ``upsert_fact``: reads the silver table as a stream; each micro-batch
  rebuilds every sale date it touches from all silver lines of those dates
  received so far and reloads those fact partitions.  Replaying a batch after
  a restart rebuilds the same dates from the same lines, so it is idempotent.
* ``stream_sales_daily``: keeps daily sales totals in the streaming state
  store (one row per day) and rewrites the stored daily table each batch; late
  lines update their own day and nothing is dropped for lateness.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from loomline import schemas, session
from loomline.functions import columns as C
from loomline.plans import gold, silver
from loomline.sinks.tables import overwrite_table, replace_partitions
from loomline.sources.csv import READ_OPTIONS, landing_glob, single_layout

SALE_DATE = "transaction_date"


def shard_stream(spark: SparkSession, landing_root: str, files_per_batch: int = 1) -> DataFrame:
    """Raw invoice lines of landed shards as a stream, with each line's shard name.

    The column layout is taken from the header of the shards already landed
    (names normalised, declared types); without any shard yet the declared
    column order is used.
    """
    folder, pattern = landing_glob(landing_root, "transactions")
    schema = single_layout(spark, landing_root, "transactions") or schemas.TRANSACTIONS
    return (
        spark.readStream.options(**READ_OPTIONS)
        .option("pathGlobFilter", pattern)
        .option("maxFilesPerTrigger", files_per_batch)
        .schema(schema)
        .csv(folder)
        .withColumn("source_file", F.col("_metadata.file_name"))
    )


def _run(writer, available_now: bool) -> StreamingQuery:
    if available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def ingest_transactions(
    spark: SparkSession,
    landing_root: str,
    raw_products: DataFrame,
    silver_path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start the shard-to-silver stream; with ``available_now`` it stops once every landed shard is in."""
    session.prepare(spark)
    lines = shard_stream(spark, landing_root, files_per_batch)
    enriched = silver.enrich_transactions(lines, raw_products).withColumn(SALE_DATE, C.utc_date("date"))
    writer = (
        enriched.writeStream.format("parquet")
        .option("path", silver_path)
        .option("checkpointLocation", checkpoint)
        .partitionBy(SALE_DATE)
        .outputMode("append")
    )
    return _run(writer, available_now)


def read_silver(spark: SparkSession, silver_path: str) -> DataFrame:
    """Silver lines committed by the ingest stream, in silver column order."""
    return spark.read.parquet(silver_path).select(*schemas.SILVER_TRANSACTION_COLUMNS)


def _touched_lines(spark: SparkSession, silver_path: str, days: list) -> DataFrame:
    stored = spark.read.parquet(silver_path)
    known = [d for d in days if d is not None]
    cond = F.col(SALE_DATE).isin(known) if known else F.lit(False)
    if any(d is None for d in days):
        cond = cond | F.col(SALE_DATE).isNull()
    # A partition filter: only the touched days' folders are read.
    return stored.where(cond)


def upsert_fact(
    spark: SparkSession,
    silver_path: str,
    dims: Mapping[str, DataFrame],
    fact_table: str,
    fact_path: str,
    checkpoint: str,
    available_now: bool = True,
) -> StreamingQuery:
    """Start the silver-to-fact stream that reloads every touched sale date per micro-batch.

    ``dims`` holds ``dim_products``, ``dim_employees``, ``dim_stores`` and
    ``dim_customers``.
    """
    session.prepare(spark)

    def reload(batch: DataFrame, batch_id: int) -> None:
        # The sale dates of one batch: at most one row per calendar day.
        days = [r[0] for r in batch.select(SALE_DATE).distinct().collect()]
        if not days:
            return
        lines = _touched_lines(spark, silver_path, days)
        rows = gold.fact_lines(
            lines.drop(SALE_DATE), dims["dim_products"], dims["dim_employees"], dims["dim_stores"], dims["dim_customers"]
        )
        scope = spark.createDataFrame([(d,) for d in days], f"{SALE_DATE} date")
        replace_partitions(rows, fact_table, fact_path, SALE_DATE, scope, schemas.FACT_COLUMNS)

    stream = spark.readStream.schema(spark.read.parquet(silver_path).schema).parquet(silver_path)
    writer = stream.writeStream.foreachBatch(reload).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def stream_sales_daily(
    spark: SparkSession,
    landing_root: str,
    raw_products: DataFrame,
    dims: Mapping[str, DataFrame],
    table: str,
    path: str,
    checkpoint: str,
    available_now: bool = True,
    files_per_batch: int = 1,
) -> StreamingQuery:
    """Start a stream keeping the stored daily sales table current as shards land.

    Lines pass the same product join and key checks as the fact; the running
    sum per day is exact decimal state, rounded to cents when stored.
    """
    session.prepare(spark)
    lines = silver.enrich_transactions(shard_stream(spark, landing_root, files_per_batch), raw_products)
    referenced = gold.referenced_lines(
        lines, dims["dim_products"], dims["dim_employees"], dims["dim_stores"], dims["dim_customers"]
    )
    totals = referenced.groupBy(C.utc_date("date").alias(SALE_DATE)).agg(
        F.sum(C.as_money("line_total")).alias("__total")
    )

    def store(batch: DataFrame, batch_id: int) -> None:
        # Complete output: the batch holds every day's running total (one row per day).
        daily = batch.select(SALE_DATE, F.round("__total", 2).cast("double").alias("total_amount"))
        overwrite_table(daily.orderBy(F.col(SALE_DATE).asc_nulls_first()), table, path)

    writer = totals.writeStream.outputMode("complete").foreachBatch(store).option("checkpointLocation", checkpoint)
    return _run(writer, available_now)


def await_stream(query: StreamingQuery, timeout_seconds: float | None = None) -> None:
    """Wait for a stream started with ``available_now`` to finish; re-raise its failure."""
    query.awaitTermination(timeout_seconds)
    if query.exception() is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {query.exception()}")


def run_to_end(start: Callable[[], StreamingQuery], timeout_seconds: float | None = None) -> None:
    """Start a stream and wait until it has processed everything available."""
    await_stream(start(), timeout_seconds)
