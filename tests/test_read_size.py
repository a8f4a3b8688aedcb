"""How much of a file one task reads."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from loomline import entrypoints, schemas, session
from loomline.sinks.tables import session_setting

READ = "spark.sql.files.maxPartitionBytes"


def test_a_smaller_limit_on_what_a_task_reads_is_kept(spark):
    with session_setting(spark, READ, "1m"):
        assert session.prepare(spark).conf.get(READ) == "1m"


@pytest.fixture
def empty_feeds(spark, scratch_dir):
    for entity, schema in schemas.ENTITY_SCHEMAS.items():
        feed = spark.createDataFrame([], schema)
        if entity == "transactions" and "source_file" not in feed.columns:
            feed = feed.withColumn("source_file", F.lit("").cast("string"))
        feed.write.parquet(f"{scratch_dir}/raw_{entity}.parquet")
    return scratch_dir


@pytest.mark.parametrize("report", ["dedup_transactions", "bronze_null_profile", "duplicate_line_report", "invoice_total_check"])
def test_tasks_that_hold_whole_lines_read_a_bounded_part_of_a_file(spark, empty_feeds, report):
    with session_setting(spark, READ, "128m"):
        getattr(entrypoints, report)(spark, empty_feeds)
        assert int(spark.conf.get(READ).rstrip("b")) == session.READ_BYTES
