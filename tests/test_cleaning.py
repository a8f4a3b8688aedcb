"""Edge cases of the cleaning rules, on small rows built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from loomline import schemas
from loomline.functions import columns as C
from loomline.operators.dedup import dedup_by_key
from loomline.plans import gold, marts, silver
from loomline.sources.csv import normalize_column_name, normalize_columns


def test_recode_translates_exact_values_only(spark):
    df = spark.createDataFrame([("中国",), ("Deutschland",), (None,), ("中国 ",)], "country string")
    got = [r[0] for r in df.select(C.recode("country", C.COUNTRY_NAMES)).collect()]
    assert got == ["China", "Deutschland", None, "中国 "]


def test_restrict_keeps_exact_m_and_f(spark):
    df = spark.createDataFrame([("M",), ("F",), ("m",), ("D",), (None,), ("F ",), ("",)], "gender string")
    got = [r[0] for r in df.select(C.restrict("gender", C.GENDERS)).collect()]
    assert got == ["M", "F", "N/A", "N/A", "N/A", "N/A", "N/A"]


def test_fill_default_keeps_empty_strings(spark):
    df = spark.createDataFrame([(None,), ("",)], "color string")
    assert [r[0] for r in df.select(C.fill_default("color")).collect()] == ["N/A", ""]


def test_sku(spark):
    df = spark.createDataFrame(
        [("Feminine", "Coats", 12), (None, None, 3), ("a", "T-shirts", 7), ("Masculine", "T-shirts", 7)],
        "category string, sub_category string, product_id bigint",
    )
    got = [r[0] for r in df.select(C.sku("category", "sub_category", "product_id")).collect()]
    assert got == ["FECO12", "XXXX3", "AT-7", "MAT-7"]


def test_money_sum_rounds_exact_decimals_half_away_from_zero(spark):
    df = spark.createDataFrame([(1.005,), (None,)], "x double")
    assert df.select(C.money_sum("x")).collect()[0][0] == 1.01
    neg = spark.createDataFrame([(-2.345,)], "x double")
    assert neg.select(C.money_sum("x")).collect()[0][0] == -2.35
    empty = spark.createDataFrame([(None,)], "x double")
    assert empty.select(C.money_sum("x")).collect()[0][0] is None


def test_normalize_column_name():
    assert normalize_column_name("ZIP Code") == "zip_code"
    assert normalize_column_name("Number of Employees") == "number_of_employees"
    assert normalize_column_name("Store ID") == "store_id"


def test_normalize_columns_renames_every_column(spark):
    df = spark.createDataFrame([(1, "06000")], "`Store ID` bigint, `ZIP Code` string")
    assert normalize_columns(df).columns == ["store_id", "zip_code"]


def test_dedup_keeps_one_whole_row_per_key_and_one_null_group(spark):
    df = spark.createDataFrame(
        [(1, "Bo", "x"), (1, "Al", "y"), (None, "Cy", "z"), (None, "Cy", "z"), (2, "Di", None)],
        "id bigint, name string, other string",
    )
    rows = sorted(dedup_by_key(df, ["id"]).collect(), key=lambda r: (r.id is None, r.id))
    assert [tuple(r) for r in rows] == [(1, "Al", "y"), (2, "Di", None), (None, "Cy", "z")]


def test_dedup_order_by_picks_earliest(spark):
    df = spark.createDataFrame(
        [("a", 2, "late"), ("a", 1, "early"), ("a", None, "undated")], "k string, d int, tag string"
    )
    out = dedup_by_key(df, ["k"], order_by=[F.col("d").asc_nulls_last()]).collect()
    assert [r.tag for r in out] == ["early"]


def _products(spark):
    return spark.createDataFrame(
        [
            (5, "Masculine", "Shirts", None, None, None, None, "shirt", None, None, None, 3.0),
            (5, "Masculine", "Shirts", None, None, None, None, "shirt", None, None, None, 3.0),
            (6, "Feminine", "Coats", None, None, None, None, "coat", "red", "S|M", None, 9.0),
        ],
        schemas.PRODUCTS,
    )


def _raw_line_schema():
    from pyspark.sql import types as T

    return T.StructType(schemas.TRANSACTIONS.fields + [T.StructField("source_file", T.StringType())])


def _line(spark, invoice, product, employee=1, store=1, customer=1, date="2024-01-01 10:00:00", total=10.0):
    return (invoice, 1, customer, product, None, None, total, 1, dt.datetime.fromisoformat(date), 0.0, total,
            store, employee, "USD", "$", "Sale", "Card", total, "transaction-2024-01.csv.gz")


def test_repeated_product_multiplies_lines_and_unknown_product_drops(spark):
    raw_schema = _raw_line_schema()
    lines = spark.createDataFrame([_line(spark, "A", 5), _line(spark, "B", 99)], raw_schema)
    out = silver.enrich_transactions(lines, _products(spark)).collect()
    assert len(out) == 2 and {r.invoice_id for r in out} == {"A"}
    assert out[0].sku == "MASH5" and out[0].size == "N/A" and out[0].color == "N/A"
    assert out[0].load_time == out[1].load_time
    assert silver.enrich_transactions(lines, _products(spark)).columns == schemas.SILVER_TRANSACTION_COLUMNS


def test_employee_of_unknown_store_is_kept_out_of_dimension_and_fact(spark):
    stores = spark.createDataFrame([(1, "United States", "Boston", "Store Boston", 3, "02101", 1.0, 2.0)], schemas.STORES)
    employees = spark.createDataFrame(
        [(1, 1, "Ann", "Cashier"), (2, 999, "Bob", "Cashier")], schemas.EMPLOYEES
    )
    customers = spark.createDataFrame(
        [(1, "Cy", None, None, None, None, "F", None, None)], schemas.CUSTOMERS
    )
    raw_schema = _raw_line_schema()
    lines = spark.createDataFrame([_line(spark, "A", 6, employee=1), _line(spark, "B", 6, employee=2)], raw_schema)
    s_lines = silver.enrich_transactions(lines, _products(spark))
    dim_emp = gold.dim_employees(silver.clean_employees(employees), silver.clean_stores(stores))
    assert [r.employee_id for r in dim_emp.collect()] == [1]
    fact = gold.fact_lines(
        s_lines, silver.clean_products(_products(spark)), dim_emp, silver.clean_stores(stores),
        silver.clean_customers(customers),
    )
    assert [r.invoice_id for r in fact.collect()] == ["A"]
    assert fact.columns == schemas.FACT_COLUMNS
    assert fact.collect()[0].transaction_date == dt.date(2024, 1, 1)


def _fact(spark, rows):
    """Fact rows from (invoice, product, employee, date, line_total, unit_price)."""
    full = []
    for invoice, product, employee, day, total, price in rows:
        full.append((invoice, 1, 1, product, "N/A", "N/A", price, 1, day, 0.0, total, 1, employee, "USD", "$",
                     "SKU", "Sale", "Card", total))
    schema = ", ".join(
        f"{c} {t}" for c, t in zip(
            schemas.FACT_COLUMNS,
            ["string", "bigint", "bigint", "bigint", "string", "string", "double", "bigint", "date", "double",
             "double", "bigint", "bigint", "string", "string", "string", "string", "string", "double"],
        )
    )
    return spark.createDataFrame(full, schema)


def test_daily_and_monthly_totals_round_after_summing(spark):
    fact = _fact(spark, [("A", 1, 1, dt.date(2024, 1, 1), 0.004, 1.0), ("B", 1, 1, dt.date(2024, 1, 2), 0.004, 1.0)])
    daily = [tuple(r) for r in marts.sales_daily(fact).collect()]
    assert daily == [(dt.date(2024, 1, 1), 0.0), (dt.date(2024, 1, 2), 0.0)]
    monthly = [tuple(r) for r in marts.sales_monthly(fact).collect()]
    assert monthly == [(dt.date(2024, 1, 1), 0.01)]


def test_lowest_price_keeps_the_largest_minima(spark):
    dim = spark.createDataFrame(
        [(i, "Feminine", f"g{i}", None, "N/A", "N/A", 1.0) for i in range(1, 7)],
        ", ".join(f"{c} {t}" for c, t in zip(schemas.SILVER_PRODUCT_COLUMNS,
                                               ["bigint", "string", "string", "string", "string", "string", "double"])),
    )
    fact = _fact(spark, [(f"I{i}", i, 1, dt.date(2024, 1, 1), 1.0, float(i)) for i in range(1, 7)])
    got = [r.lowest_price for r in marts.top_lowest_price(fact, dim).collect()]
    assert got == [6.0, 5.0, 4.0, 3.0, 2.0]
    cheapest = [r.lowest_price for r in marts.top_lowest_price(fact, dim, ascending=True).collect()]
    assert cheapest == [1.0, 2.0, 3.0, 4.0, 5.0]


def test_namesakes_are_merged_and_silver_lines_count_for_top_employees(spark):
    dim_emp = spark.createDataFrame(
        [(1, "Kim", "Cashier", "Boston", "United States"), (2, "Kim", "Cashier", "Austin", "United States"),
         (3, "Lee", "Store Manager", "Boston", "United States")],
        "employee_id bigint, name string, position string, city string, country string",
    )
    fact = _fact(spark, [("A", 1, 1, dt.date(2024, 1, 1), 1.0, 1.0), ("A", 1, 1, dt.date(2024, 1, 1), 1.0, 1.0),
                         ("B", 1, 2, dt.date(2024, 1, 1), 1.0, 1.0)])
    rows = [tuple(r) for r in marts.employee_transactions(fact, dim_emp).collect()]
    assert rows == [(3, "Kim", "Cashier")]
    silver_lines = fact.withColumnRenamed("transaction_date", "date").unionByName(
        _fact(spark, [(f"M{i}", 1, 3, dt.date(2024, 1, 1), 1.0, 1.0) for i in range(5)]).withColumnRenamed(
            "transaction_date", "date"
        )
    )
    top = [tuple(r) for r in marts.top_employees(silver_lines, dim_emp).collect()]
    assert top[0] == (5, "Lee", "Store Manager")
