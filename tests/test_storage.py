"""Stored tables: the date reload law and CSV landing files, on rows built here."""

from __future__ import annotations

import datetime as dt
import gzip
import os
import uuid

import pytest
from pyspark.sql import functions as F

from loomline.sinks.tables import overwrite_counted, replace_partitions
from loomline.sources.csv import LoadError, read_landed, read_typed, register_csv_table, validate_typed
from loomline.sources.landing import land_entities

D = dt.date


def _rows(spark, items):
    return spark.createDataFrame(items, "v string, transaction_date date")


def _table(spark, name):
    return sorted((r.v, r.transaction_date) for r in spark.table(name).collect())


def test_reload_replaces_owned_dates_clears_emptied_ones_and_keeps_the_rest(spark, scratch_dir):
    db = f"t{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch_dir}/{db}'")
    table, path = f"{db}.fact", f"{scratch_dir}/fact"
    first = _rows(spark, [("a1", D(2024, 1, 1)), ("b1", D(2024, 1, 2)), ("c1", D(2024, 1, 3))])
    replace_partitions(first, table, path, "transaction_date", first.select("transaction_date"), ["v", "transaction_date"])
    # Silver holds day 2 (changed), day 3 (only orphans: no fact rows) and day 4.
    scope = _rows(spark, [("x", D(2024, 1, 2)), ("x", D(2024, 1, 3)), ("x", D(2024, 1, 4))]).select("transaction_date")
    second = _rows(spark, [("b2", D(2024, 1, 2)), ("d2", D(2024, 1, 4))])
    expected = [("a1", D(2024, 1, 1)), ("b2", D(2024, 1, 2)), ("d2", D(2024, 1, 4))]
    emptied = replace_partitions(second, table, path, "transaction_date", scope, ["v", "transaction_date"])
    assert emptied == [D(2024, 1, 3)]
    assert _table(spark, table) == expected
    # A rerun on the same input leaves the table unchanged.
    replace_partitions(second, table, path, "transaction_date", scope, ["v", "transaction_date"])
    assert _table(spark, table) == expected
    # An empty input owns no dates and changes nothing.
    empty = _rows(spark, [])
    replace_partitions(empty, table, path, "transaction_date", empty.select("transaction_date"), ["v", "transaction_date"])
    assert _table(spark, table) == expected
    # A new catalog entry over the same folder sees the stored partitions.
    spark.sql(f"DROP TABLE {table}")
    replace_partitions(empty, table, path, "transaction_date", empty.select("transaction_date"), ["v", "transaction_date"])
    assert _table(spark, table) == expected


def test_reload_handles_the_null_date(spark, scratch_dir):
    db = f"t{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch_dir}/{db}'")
    table, path = f"{db}.fact", f"{scratch_dir}/fact"
    rows = _rows(spark, [("n1", None), ("a1", D(2024, 1, 1))])
    replace_partitions(rows, table, path, "transaction_date", rows.select("transaction_date"), ["v", "transaction_date"])
    scope = _rows(spark, [("x", None)]).select("transaction_date")
    replace_partitions(_rows(spark, []), table, path, "transaction_date", scope, ["v", "transaction_date"])
    assert _table(spark, table) == [("a1", D(2024, 1, 1))]


def _write(path, text, compressed=False):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    data = text.encode("utf-8")
    if compressed:
        with gzip.open(path, "wb") as f:
            f.write(data)
    else:
        with open(path, "wb") as f:
            f.write(data)


def test_shards_are_read_as_one_table_and_other_files_ignored(spark, scratch_dir):
    _write(f"{scratch_dir}/customers/customers-1.csv", "Customer ID,Name\n1,Ann\n2,Bob\n")
    _write(f"{scratch_dir}/customers/customers-2.csv", "Customer ID,Name\n3,Cy\n")
    _write(f"{scratch_dir}/customers/other.csv", "Customer ID,Name\n9,Zed\n")
    got = sorted(tuple(r) for r in read_landed(spark, scratch_dir, "customers").collect())
    assert got == [(1, "Ann"), (2, "Bob"), (3, "Cy")]


def test_gzip_shards_carry_their_file_name(spark, scratch_dir):
    header = "Invoice ID,Line,Line Total\n"
    _write(f"{scratch_dir}/transactions/transaction-2024-01.csv.gz", header + "A,1,2.5\n", compressed=True)
    _write(f"{scratch_dir}/transactions/transaction-2024-02.csv.gz", header + "B,1,3.0\nB,2,1.0\n", compressed=True)
    df = read_landed(spark, scratch_dir, "transactions", with_source_file=True)
    got = sorted(tuple(r) for r in df.collect())
    assert got == [
        ("A", 1, 2.5, "transaction-2024-01.csv.gz"),
        ("B", 1, 3.0, "transaction-2024-02.csv.gz"),
        ("B", 2, 1.0, "transaction-2024-02.csv.gz"),
    ]


def test_spaced_headers_zip_codes_and_quoted_commas(spark, scratch_dir):
    _write(
        f"{scratch_dir}/stores/stores.csv",
        'Store ID,Country,City,Store Name,Number of Employees,ZIP Code,Latitude,Longitude\n'
        '1,United States,"Boston, MA",Store Boston,10,06000,1.5,-2.5\n',
    )
    row = read_landed(spark, scratch_dir, "stores").collect()[0]
    assert row.zip_code == "06000" and row.city == "Boston, MA" and row.number_of_employees == 10
    table = register_csv_table(spark, f"t{uuid.uuid4().hex[:8]}", scratch_dir, "stores")
    assert table.collect()[0].zip_code == "06000"


def test_typed_load_rejects_missing_required_ids_and_bad_numbers(spark, scratch_dir):
    _write(f"{scratch_dir}/employees/employees.csv", "employeeid,storeid,name,position\n1,2,Ann,Cashier\n,3,Bob,Cashier\n")
    with pytest.raises(LoadError):
        validate_typed(read_typed(spark, scratch_dir, "employees"), ["employee_id", "store_id"], "employees")
    bad = f"{scratch_dir}/bad"
    _write(f"{bad}/employees/employees.csv", "employeeid,storeid,name,position\n1,2,Ann,Cashier\nx7,3,Bob,Cashier\n")
    with pytest.raises(LoadError):
        validate_typed(read_typed(spark, bad, "employees"), ["employee_id", "store_id"], "employees")
    good = f"{scratch_dir}/good"
    _write(f"{good}/employees/employees.csv", "employeeid,storeid,name,position\n1,2,Ann,Cashier\n")
    assert validate_typed(read_typed(spark, good, "employees"), ["employee_id", "store_id"], "employees") == 1


def test_landing_round_trip_keeps_nulls_empty_strings_spaces_and_line_breaks(spark, scratch_dir):
    # Made-up rows for the test, with awkward text.
    stores = spark.createDataFrame(
        [(1, "España", "Madrid", "Store, \"Main\"", None, "06000", 1.0, None),
         (2, "", " ", "two\nlines", 5, None, None, 2.0)],
        "store_id bigint, country string, city string, store_name string, number_of_employees bigint,"
        " zip_code string, latitude double, longitude double",
    )
    employees = spark.createDataFrame([(1, 1, "Ann", "Cashier")], "employee_id bigint, store_id bigint, name string, position string")
    products = spark.createDataFrame([(1, "Feminine", None)], "product_id bigint, category string, sub_category string")
    customers = spark.createDataFrame([(i, f"c{i}") for i in range(10)], "customer_id bigint, name string")
    lines = spark.createDataFrame(
        [("A", 1, 2.5, "transaction-2024-01.csv.gz"), ("B", 1, None, "transaction-2024-02.csv.gz"),
         ("C", 1, 1.0, None)],
        "invoice_id string, line bigint, line_total double, source_file string",
    )
    raw = {"stores": stores, "employees": employees, "products": products, "customers": customers,
           "transactions": lines}
    report = {(r.entity, r.file_name): r.row_count for r in land_entities(raw, scratch_dir, customer_shards=3).collect()}
    assert report[("stores", "stores.csv")] == 2
    assert report[("transactions", "transaction-2024-02.csv.gz")] == 1
    assert report[("transactions", "transaction-unknown.csv.gz")] == 1
    assert sum(v for (e, _), v in report.items() if e == "customers") == 10
    back = sorted(tuple(r) for r in read_landed(spark, scratch_dir, "stores").collect())
    assert back == sorted(tuple(r) for r in stores.collect())
    shards = read_landed(spark, scratch_dir, "transactions", with_source_file=True)
    assert sorted(r.source_file for r in shards.collect()) == [
        "transaction-2024-01.csv.gz", "transaction-2024-02.csv.gz", "transaction-unknown.csv.gz"
    ]


def test_overwrite_counted_reports_rows_written(spark, scratch_dir):
    db = f"t{uuid.uuid4().hex[:8]}"
    spark.sql(f"CREATE DATABASE {db} LOCATION '{scratch_dir}/{db}'")
    df = spark.range(7).withColumn("x", F.col("id") * 2)
    assert overwrite_counted(df, f"{db}.snap", f"{scratch_dir}/snap") == 7
    assert overwrite_counted(df.limit(3), f"{db}.snap", f"{scratch_dir}/snap") == 3
    assert spark.table(f"{db}.snap").count() == 3


def test_landed_times_keep_their_microseconds_and_columns_are_bound_by_name(spark, scratch_dir):
    import datetime as dt

    from loomline.sources.csv import LoadError, single_layout
    from loomline.sources.landing import land_by_file_name

    sold = dt.datetime(2024, 1, 2, 3, 4, 5, 123456)
    lines = spark.createDataFrame(
        [("A", 1, sold, "transaction-2024-01.csv.gz")], "invoice_id string, line bigint, date timestamp, source_file string"
    )
    land_by_file_name(lines, scratch_dir, "transactions", "source_file")
    turned = lines.select("date", F.lit(2).cast("long").alias("line"), F.lit("B").alias("invoice_id"), F.lit("transaction-2024-02.csv.gz").alias("source_file"))
    land_by_file_name(turned, scratch_dir, "transactions", "source_file")
    back = read_landed(spark, scratch_dir, "transactions").select("invoice_id", "line", "date").collect()
    assert sorted(tuple(r) for r in back) == [("A", 1, sold), ("B", 2, sold)]
    with pytest.raises(LoadError):
        single_layout(spark, scratch_dir, "transactions")
    assert single_layout(spark, f"{scratch_dir}/none", "transactions") is None
