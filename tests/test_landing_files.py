"""Shards named by a column, written side by side, and tables of many files."""

from __future__ import annotations

from pyspark.sql import functions as F

from loomline import session
from loomline.sources import landing
from loomline.sources.csv import READ_OPTIONS


def test_each_name_gets_one_file_even_with_more_names_than_open_files(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(landing, "OPEN_FILES", 2)
    name = F.concat(F.lit("transaction-2024-0"), F.col("id") % 7 + 1, F.lit(".csv.gz"))
    landing.land_by_file_name(spark.range(700).withColumn("shard", name), scratch_dir, "transactions", "shard")
    assert spark.conf.get("spark.sql.maxConcurrentOutputFileWriters", "0") == "0"
    landed = spark.read.options(**READ_OPTIONS).csv(f"{scratch_dir}/transactions").select("id", F.col("_metadata.file_name").alias("file"))
    found = {r.file: (r["count"], r.ids) for r in landed.groupBy("file").agg(F.count("*").alias("count"), F.collect_set(F.col("id") % 7).alias("ids")).collect()}
    assert found == {f"transaction-2024-0{i + 1}.csv.gz": (100, [i]) for i in range(7)}


def widest_stage(spark, group, work):
    """The number of tasks of the widest stage that ``work`` runs."""
    spark.sparkContext.setJobGroup(group, group)
    try:
        work()
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    tracker = spark.sparkContext.statusTracker()
    stages = [i for job in tracker.getJobIdsForGroup(group) for i in tracker.getJobInfo(job).stageIds]
    return max(info.numTasks for info in map(tracker.getStageInfo, stages) if info)


def test_each_named_file_has_a_task_of_its_own(spark, scratch_dir):
    lines = spark.range(300).withColumn("shard", F.concat(F.lit("transaction-"), F.col("id") % 30, F.lit(".csv.gz")))
    assert widest_stage(spark, scratch_dir, lambda: landing.land_by_file_name(lines, scratch_dir, "transactions", "shard")) == 30


def test_tables_of_many_files_are_listed_by_few_tasks(spark, scratch_dir):
    session.prepare(spark)
    spark.range(100, numPartitions=1).withColumn("day", F.col("id")).write.partitionBy("day").parquet(f"{scratch_dir}/days")
    assert widest_stage(spark, scratch_dir, lambda: spark.read.parquet(f"{scratch_dir}/days")) <= 64
