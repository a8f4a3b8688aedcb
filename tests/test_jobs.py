"""The warehouse build and mart refresh jobs, end to end on the smallest tables."""

from __future__ import annotations

import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loomline import schemas
from loomline.jobs import ingest, warehouse
from loomline.jobs.layout import Layout
from loomline.plans import marts
from loomline.plans.promotions import dim_discounts
from loomline.plans.star import Bronze, Star
from loomline.sinks.tables import overwrite_table, replace_partitions
from loomline.sources.landing import land_by_file_name, land_entities, land_single_file
from loomline.sources.raw import read_feed


def _land(spark, folder, scratch):
    bronze = Bronze.from_parquet(spark, folder)
    raw = {
        "stores": bronze.stores,
        "employees": bronze.employees,
        "products": bronze.products,
        "customers": bronze.customers,
        "transactions": bronze.transactions,
    }
    landing = f"{scratch}/landing"
    land_entities(raw, landing)
    return landing


def _layout(scratch):
    tag = uuid.uuid4().hex[:8]
    return Layout(root=f"{scratch}/wh", bronze=f"b{tag}", silver=f"s{tag}", gold=f"g{tag}")


def _bag(df, drop=()):
    return Counter(tuple(r) for r in df.drop(*drop).collect())


@pytest.fixture(scope="module")
def built(spark, sf001, tmp_path_factory):
    scratch = str(tmp_path_factory.mktemp("warehouse"))
    landing = _land(spark, sf001, scratch)
    layout = _layout(scratch)
    report = warehouse.build_warehouse(spark, landing, layout).collect()
    return landing, layout, report


def test_build_matches_the_models_and_gates_every_gold_table(spark, sf001, built):
    _, layout, report = built
    assert sorted(r.table_name for r in report) == sorted(warehouse.GOLD_TABLES)
    assert all(r.passed for r in report)
    star = Star.from_parquet(spark, sf001)
    stored_fact = spark.table(layout.table(layout.gold, "fact_transactions")).select(*schemas.FACT_COLUMNS)
    assert _bag(stored_fact) == _bag(star.fact)
    assert _bag(spark.table(layout.table(layout.gold, "dim_employees"))) == _bag(star.dim_employees)
    silver = spark.table(layout.table(layout.silver, "transactions"))
    assert _bag(silver, ["load_time"]) == _bag(star.silver_transactions, ["load_time"])
    assert silver.select("load_time").distinct().count() == 1


def test_rebuild_leaves_gold_unchanged_and_adds_a_landed_promotion_calendar(spark, sf001, built):
    landing, layout, _ = built
    calendar = read_feed(spark, sf001, "discounts").select(*schemas.DISCOUNTS.fieldNames())
    land_single_file(calendar, landing, "discounts", "discounts.csv")
    before = {t: _bag(spark.table(layout.table(layout.gold, t))) for t in warehouse.GOLD_TABLES}
    warehouse.build_warehouse(spark, landing, layout)
    after = {t: _bag(spark.table(layout.table(layout.gold, t))) for t in warehouse.GOLD_TABLES}
    assert before == after
    assert _bag(spark.table(layout.table(layout.gold, "dim_discounts"))) == _bag(dim_discounts(calendar))


def test_a_stopped_build_is_completed_by_a_rerun(spark, built, tmp_path, monkeypatch):
    landing, finished, _ = built
    layout = _layout(tmp_path)

    def stop(*_):
        raise RuntimeError("stopped")

    def stop_half_way(rows, table, path, by, scope, order):
        early = F.col(by) < "2024-04-01"
        replace_partitions(rows.where(early), table, path, by, scope.where(early), order)
        stop()

    for step, stopped in (("build_gold", stop), ("replace_partitions", stop_half_way)):
        with monkeypatch.context() as patched, pytest.raises(RuntimeError, match="stopped"):
            patched.setattr(warehouse, step, stopped)
            warehouse.build_warehouse(spark, landing, layout)
    warehouse.build_warehouse(spark, landing, layout)
    for name in warehouse.GOLD_TABLES:
        assert _bag(spark.table(layout.table(layout.gold, name))) == _bag(spark.table(finished.table(finished.gold, name)))


def test_fact_date_filters_prune_partitions(spark, built, capsys):
    _, layout, _ = built
    fact = spark.table(layout.table(layout.gold, "fact_transactions"))
    fact.where(F.col("transaction_date") == "2024-01-05").explain("formatted")
    plan = capsys.readouterr().out
    assert "PartitionFilters: [isnotnull(transaction_date" in plan


def test_mart_refresh_writes_both_marts(spark, sf001, built):
    _, layout, _ = built
    report = {r.table_name: r.row_count for r in warehouse.refresh_marts(spark, layout).collect()}
    star = Star.from_parquet(spark, sf001)
    assert report == {"sales_daily": marts.sales_daily(star.fact).count(), "sales_monthly": marts.sales_monthly(star.fact).count()}
    stored = spark.table(layout.table(layout.gold, "sales_monthly"))
    assert _bag(stored) == _bag(marts.sales_monthly(star.fact))


def test_bronze_registration_reads_every_raw_row(spark, sf001, built):
    landing, layout, _ = built
    report = {r.entity: r.row_count for r in ingest.bronze_registration(spark, landing, layout).collect()}
    bronze = Bronze.from_parquet(spark, sf001)
    assert report == {
        "stores": bronze.stores.count(),
        "employees": bronze.employees.count(),
        "products": bronze.products.count(),
        "customers": bronze.customers.count(),
        "transactions": bronze.transactions.count(),
    }
    registered = spark.table(layout.table(layout.bronze, "transactions")).withColumn(
        "source_file", F.col("_metadata.file_name")
    )
    assert _bag(registered.select(*bronze.transactions.columns)) == _bag(bronze.transactions)
    assert _bag(spark.table(layout.table(layout.bronze, "customers"))) == _bag(bronze.customers)


def test_shards_with_columns_in_another_order_are_registered_too(spark, sf001, tmp_path):
    landing, layout = _land(spark, sf001, tmp_path), _layout(tmp_path)
    layout.create_layers(spark)
    raw = Bronze.from_parquet(spark, sf001).transactions
    turned = raw.where(F.col("source_file") == raw.agg(F.max("source_file")).scalar())
    assert turned.count() > 0
    # A further shard, written for this test, holds the last one's rows with the columns turned round.
    name = F.lit("transaction-2031-01.csv.gz")
    land_by_file_name(turned.drop("source_file").select(*reversed(turned.drop("source_file").columns), name.alias("shard")), landing, "transactions", "shard")
    for _ in range(2):
        found = warehouse.register_bronze(spark, landing, layout)["transactions"].select(*raw.columns)
        expected = raw.unionByName(turned.withColumn("source_file", name))
        assert _bag(found) == _bag(expected)
