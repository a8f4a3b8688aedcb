"""Compaction, the layout for filters and restated totals: stored tables keep their rows."""

from __future__ import annotations

import datetime as dt
import random
import uuid
from collections import Counter

import pytest
from pyspark.sql import functions as F

from loomline import schemas
from loomline.entrypoints import rejected_lines_quarantine
from loomline.jobs import restatements
from loomline.jobs.layout import Layout
from loomline.plans.marts import sales_daily
from loomline.sinks import compaction, filter_layout
from loomline.sinks.tables import ensure_partitioned_table

START = dt.date(2024, 1, 1)
BY = "transaction_date"


def day(n):
    return START + dt.timedelta(n)


def rows(df):
    return Counter(tuple(r) for r in df.collect())


@pytest.fixture
def layout(spark, scratch_dir):
    tag = uuid.uuid4().hex[:8]
    made = Layout(root=scratch_dir, bronze=f"b{tag}", silver=f"s{tag}", gold=f"g{tag}")
    made.create_layers(spark)
    return made


@pytest.fixture
def crowded(spark, layout):
    """A table with a day in three files, one in one file, and a NULL day in two; some rows repeat."""
    table = f"{layout.gold}.lines"
    loads = [[(1, day(0)), (1, day(0)), (2, day(1)), (3, None)], [(1, day(0)), (4, None)], [(5, day(0))]]
    for i, load in enumerate(loads):
        df = spark.createDataFrame(load, f"v long, {BY} date").coalesce(1)
        if not i:
            ensure_partitioned_table(spark, df, table, f"{layout.root}/lines", BY)
        df.write.insertInto(table)
    return table


def test_compaction_keeps_rows_and_leaves_good_days_alone(spark, crowded, scratch_dir):
    before, single = rows(spark.table(crowded)), [f for f in spark.table(crowded).inputFiles() if "2024-01-02" in f]
    report = compaction.compact_partitions(spark, crowded, BY, f"{scratch_dir}/work")
    assert rows(report) == Counter({(day(0), 4, 3, 1): 1, (day(1), 1, 1, 1): 1, (None, 2, 2, 1): 1})
    files = spark.table(crowded).inputFiles()
    assert rows(spark.table(crowded)) == before and set(single) <= set(files) and len(files) == 3
    again = compaction.compact_partitions(spark, crowded, BY, f"{scratch_dir}/work")
    assert rows(again.where("files_before = files_after")) == rows(again)
    assert sorted(spark.table(crowded).inputFiles()) == sorted(files)


@pytest.mark.parametrize("part", [True, False])
def test_compaction_after_a_stop_loses_and_doubles_nothing(spark, crowded, scratch_dir, monkeypatch, part):
    """The stop comes after Spark has deleted a day, in whole or in part, and before it moved the new files in."""
    before = rows(spark.table(crowded))

    def stopped(*_):
        from pathlib import Path

        files = sorted(Path(scratch_dir, "lines", f"{BY}=2024-01-01").glob("*.parquet"))
        for f in files[:1] if part else files:
            f.unlink()
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(compaction, "_write_days", stopped)
        with pytest.raises(RuntimeError):
            compaction.compact_partitions(spark, crowded, BY, f"{scratch_dir}/work")
    spark.catalog.refreshTable(crowded)
    assert rows(spark.table(crowded)) != before
    compaction.compact_partitions(spark, crowded, BY, f"{scratch_dir}/work")
    assert rows(spark.table(crowded)) == before and len(spark.table(crowded).inputFiles()) == 3


def test_an_old_copy_does_not_replace_a_reloaded_day(spark, crowded, scratch_dir, monkeypatch):
    def stopped(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as m:
        m.setattr(compaction, "_write_days", stopped)
        with pytest.raises(RuntimeError):
            compaction.compact_partitions(spark, crowded, BY, f"{scratch_dir}/work")
    spark.sql(f"INSERT OVERWRITE TABLE {crowded} PARTITION ({BY} = DATE'2024-01-01') VALUES (9L)")
    now = rows(spark.table(crowded))
    assert compaction.restore_lost(spark, crowded, BY, f"{scratch_dir}/work") == []
    assert rows(spark.table(crowded)) == now


@pytest.mark.parametrize("n", [5000, 70, 9])
def test_filters_skip_files_of_the_second_copy(spark, layout, n):
    rng = random.Random(n)
    lines = [(rng.choice([1, 1, 1, *range(2, 30)]), min(rng.randint(1, 400), 300), day(rng.randint(0, 300)) if rng.random() < 0.98 else None) for _ in range(n)]
    columns = ["store_id", "product_id", BY]
    fact = spark.createDataFrame(lines, f"store_id long, product_id long, {BY} date").repartition(3)
    table = f"{layout.gold}.for_filters"
    for _ in range(2):
        stored = filter_layout.store_for_filters(fact, columns, table, f"{layout.root}/for_filters")
    assert rows(stored) == Counter(lines)
    sizes = stored.groupBy(F.col("_metadata.file_path").alias("file")).agg(
        F.count("*").alias("n"), *(F.struct(F.min(c), F.max(c)).alias(c) for c in columns)
    ).collect()
    files = len(stored.inputFiles())
    assert len(sizes) == files == min(n, 64) and max(s.n for s in sizes) <= 4 * n / files
    report = {r.column_name: r for r in filter_layout.files_read(spark, table, columns).collect()}
    for i, c in enumerate(columns):
        values = {line[i] for line in lines} - {None}
        ranges = [tuple(s[c]) for s in sizes if s[c][0] is not None]
        mean = sum(low <= v <= high for v in values for low, high in ranges) / len(values)
        assert report[c].file_count == files and abs(report[c].mean_files - mean) < 1e-9
        assert n < 5000 or mean <= files / 2


def test_restated_days_and_totals_follow_every_load(spark, layout):
    """Shards are loaded in turn; one is loaded twice, then again with a day less."""
    shards = {
        "a": [(day(0), 1.1), (day(0), 2.2), (day(40), None), (None, 5.0)],
        "b": [(day(0), -0.3), (day(1), 1.0), (day(40), 4.0)],
        "c": [],
        "d": [(day(40), -4.0), (None, 1.0)],
    }

    def load(*names):
        lines = [(name, *line) for name in names for line in shards[name]]
        df = spark.createDataFrame(lines, f"source_file string, {BY} date, line_total double")
        found = restatements.load_shards(spark, df, spark.createDataFrame([(n,) for n in names], "source_file string"), layout)
        return rows(found)

    def check(*names):
        lines = spark.createDataFrame([line for name in names for line in shards[name]], f"{BY} date, line_total double")
        assert rows(restatements.stored_totals(spark, layout)) == rows(sales_daily(lines))

    assert load("a") == Counter()
    for _ in range(2):
        assert load("b") == Counter([("b", day(0), 1, 3.3, 3.0), ("b", day(40), 1, None, 4.0)])
        check("a", "b")
    assert load("c", "d") == Counter([("d", day(40), 1, 4.0, 0.0), ("d", None, 1, 5.0, 6.0)])
    check("a", "b", "c", "d")
    shards["b"] = shards["b"][1:2]
    shards["d"] = []
    assert load("b", "d") == Counter()
    check("a", "b", "c", "d")


def test_quarantine_drops_lines_once_their_ids_are_known(spark, scratch_dir):
    def feed(name, schema, values):
        spark.createDataFrame(values, schema).write.mode("overwrite").parquet(f"{scratch_dir}/raw_{name}.parquet")

    nothing = [None] * 11
    feed("stores", schemas.STORES, [(1, *nothing[:7])])
    feed("employees", schemas.EMPLOYEES, [(1, 1, None, None)])
    feed("customers", schemas.CUSTOMERS, [(1, *nothing[:8])])
    feed("products", schemas.PRODUCTS, [(1, *nothing)])
    lines = [(i, 1, 1, p, *nothing[:7], 1, 1, *nothing[:5], None) for i, p in (("A", 1), ("B", 2), ("B", 2), ("C", None))]
    feed("transactions", schemas.TRANSACTIONS.add("source_file", "string"), lines)
    for products, left in (([1], ["B", "B", "C"]), ([1, 2], ["C"]), ([1, 2], ["C"])):
        feed("products", schemas.PRODUCTS, [(p, *nothing) for p in products])
        stored = rejected_lines_quarantine(spark, scratch_dir)
        assert sorted(r.invoice_id for r in stored.collect()) == left


def test_rows_are_placed_in_files_without_a_function_call_per_bound(spark):
    lines = spark.range(200).select(F.col("id").alias("store_id"), (F.col("id") % 7).alias("product_id"))
    placed = filter_layout._cells(lines, ["store_id", "product_id"], 4)
    assert "lambda" not in placed._jdf.queryExecution().optimizedPlan().toString()
    assert sorted(placed.columns) == ["__cell", "product_id", "store_id"]
    sizes = [r["count"] for r in placed.groupBy("__cell").count().collect()]
    assert len(sizes) == 16 and max(sizes) <= 20
