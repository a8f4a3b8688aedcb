"""Invoice lines meet products and ids without being moved between tasks, whatever size Spark expects those to have."""

from __future__ import annotations

from pyspark.sql import functions as F

from loomline import schemas
from loomline.operators.keys import keep_referenced
from loomline.plans import silver
from loomline.sinks.tables import session_setting


def plan_of(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def test_lines_are_not_moved_to_meet_their_products(spark):
    lines = spark.createDataFrame([], schemas.TRANSACTIONS).withColumn("source_file", F.lit("shard"))
    products = spark.createDataFrame([], schemas.PRODUCTS)
    with session_setting(spark, "spark.sql.autoBroadcastJoinThreshold", "-1"):
        plan = plan_of(silver.enrich_transactions(lines, products))
    assert "BroadcastHashJoin" in plan and "SortMergeJoin" not in plan


def test_streamed_lines_are_not_moved_to_check_their_ids(spark, scratch_dir):
    stores = spark.createDataFrame([(1,)], "store_id long")
    lines = spark.readStream.schema("store_id long").parquet(scratch_dir)
    assert "strategy=broadcast" in keep_referenced(lines, {"store_id": stores})._jdf.queryExecution().analyzed().toString()
    large = keep_referenced(lines, {"store_id": stores}, max_broadcast_rows=0)
    assert "strategy=broadcast" not in large._jdf.queryExecution().analyzed().toString()
