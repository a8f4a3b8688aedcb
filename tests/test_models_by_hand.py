"""Cleaned tables, dimensions, marts and checks on made-up rows with repeats, NULLs, ties and other spellings."""

from __future__ import annotations

import datetime as dt

from loomline import schemas
from loomline.plans import gold, marts, products
from loomline.plans.star import Bronze, Star

SOLD = dt.datetime(2024, 3, 1, 12)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def star(spark, **feeds):
    """The model graph over the given raw rows; feeds not given are empty."""
    tables = {
        "stores": schemas.STORES,
        "employees": schemas.EMPLOYEES,
        "products": schemas.PRODUCTS,
        "customers": schemas.CUSTOMERS,
        "transactions": schemas.TRANSACTIONS,
    }
    return Star(Bronze(**{name: spark.createDataFrame(feeds.get(name, []), schema) for name, schema in tables.items()}))


def test_clean_stores_keep_one_row_per_id_in_english(spark):
    made = star(
        spark,
        stores=[
            (1, "中国", "上海", "Store 上海", 5, "06000", 1.5, 2.5),
            (1, "中国", "上海", "Store 上海", 5, "06000", 1.5, 2.5),
            (2, "España", None, "Store Madrid", None, None, None, None),
            (3, "Spain", "Düsseldorf", "Store X", 4, "X", 0.0, 0.0),
            (3, "France", "Düsseldorf", "Store X", 9, "X", 0.0, 0.0),
            (None, "China", " 上海", None, 1, "1", 0.0, 0.0),
        ],
    )
    expected = [
        (1, "China", "Shanghai", "Store Shanghai", 5, "06000", 1.5, 2.5),
        (2, "Spain", None, "Store Madrid", None, None, None, None),
        (3, "France", "Düsseldorf", "Store X", 9, "X", 0.0, 0.0),
        (None, "China", " 上海", None, 1, "1", 0.0, 0.0),
    ]
    assert rows(made.silver_stores) == expected and rows(made.dim_stores) == expected
    assert made.dim_stores.columns == schemas.STORES.fieldNames()


def test_clean_employees_keep_text_and_lose_repeats(spark):
    made = star(
        spark,
        stores=[(1, "US", "Boston", "S", 1, "1", 0.0, 0.0)],
        employees=[(7, 1, "Ann Jr", " Cashier"), (7, 1, "Ann", "CASHIER"), (8, 900, "李", None), (8, 900, "李", None)],
    )
    assert rows(made.silver_employees) == [(7, 1, "Ann", "CASHIER"), (8, 900, "李", None)]
    assert rows(made.dim_employees) == [(7, "Ann", "CASHIER", "Boston", "US")]


def test_clean_products_keep_the_english_text_and_mark_gaps(spark):
    def product(i, category, text, color, sizes, cost):
        return (i, category, "Coats", "pt", "de", "fr", "es", text, "zh", color, sizes, cost)

    made = star(
        spark,
        products=[
            product(1, "Masculine", "Coat", None, None, None),
            product(2, None, "", "", "S|M", 2.5),
            product(2, "Children", "", "", "S|M", 2.5),
            product(2, None, "", "", "S|M", 2.5),
        ],
    )
    expected = [(1, "Masculine", "Coats", "Coat", "N/A", "N/A", None), (2, "Children", "Coats", "", "", "S|M", 2.5)]
    assert rows(made.silver_products) == expected and rows(made.dim_products) == expected
    assert made.dim_products.columns == ["product_id", "category", "sub_category", "description_en", "color", "sizes", "production_cost"]


def test_clean_customers_restrict_gender_and_fill_job_titles(spark):
    born = dt.date(1900, 1, 1)
    made = star(
        spark,
        customers=[
            (1, "Ann", " A@x.org", None, "北京", "中国", "F", born, None),
            (2, None, None, None, None, None, "m", None, ""),
            (3, "Bo", None, "1", "Lyon", "France", "D", None, "Cook"),
            (3, "Al", None, "1", "Lyon", "France", "M", None, "Cook"),
        ],
    )
    expected = [
        (1, "Ann", " A@x.org", None, "Beijing", "China", "F", born, "N/A"),
        (2, None, None, None, None, None, "N/A", None, ""),
        (3, "Al", None, "1", "Lyon", "France", "M", None, "Cook"),
    ]
    assert rows(made.silver_customers) == expected and rows(made.dim_customers) == expected


def test_product_marts_count_null_groups_and_case_apart(spark):
    dim = spark.createDataFrame(
        [(1, "A", "x"), (2, "A", "x"), (3, "A", "X"), (4, None, "x"), (5, None, None)],
        "product_id long, category string, sub_category string",
    )
    assert rows(marts.product_categories(dim)) == [("A",), (None,)]
    assert rows(marts.product_sub_categories(dim)) == [("X",), ("x",), (None,)]
    assert rows(marts.product_count(dim)) == [(5,)] and rows(marts.product_count(dim.limit(0))) == [(0,)]
    by_pair = [tuple(r) for r in marts.product_count_by_category(dim).collect()]
    assert by_pair == [(1, None, None), (1, None, "x"), (1, "A", "X"), (2, "A", "x")]
    assert rows(marts.product_count_by_sub_category(dim)) == [(1, "X"), (1, None), (3, "x")]


def test_highest_prices_break_ties_by_name_and_leave_null_prices_last(spark):
    dim = spark.createDataFrame(
        [(i, c, s) for i, (c, s) in enumerate([("A", "p"), ("A", "q"), ("B", "q"), (None, "r"), ("A", "s"), ("A", "t"), ("A", "u")])],
        "product_id long, category string, sub_category string",
    )
    prices = [(0, 5.0), (0, 9.999), (1, 7.0), (2, 7.0), (3, 7.0), (4, None), (5, 1.0), (6, 2.0), (6, None), (99, 50.0)]
    fact = spark.createDataFrame(prices, "product_id long, unit_price double")
    assert [tuple(r) for r in marts.top_highest_price(fact, dim).collect()] == [
        (10.0, "p", "A"), (7.0, "q", "A"), (7.0, "q", "B"), (7.0, "r", None), (2.0, "u", "A")
    ]
    assert [tuple(r) for r in marts.top_highest_price(fact, dim, k=9).collect()][-1] == (None, "s", "A")


def test_sales_associates_match_the_position_exactly(spark):
    staff = spark.createDataFrame(
        [("Ann", "Sales Associate", "United States"), ("Ann", "Sales Associate", "United States"), ("Bo", "sales associate", "United States"),
         ("Cy", " Sales Associate", "Spain"), (None, "Sales Associate", None), ("Di", None, "United States")],
        "name string, position string, country string",
    )
    american = ("Ann", "United States", "Sales Associate")
    assert rows(marts.sales_associates(staff)) == [american, american, (None, None, "Sales Associate")]
    assert rows(marts.sales_associates_in_country(staff)) == [american, american]


def test_products_without_known_units_rank_last(spark):
    dim = spark.createDataFrame([(i, "A") for i in range(1, 5)] + [(9, None)], "product_id long, category string")
    fact = spark.createDataFrame([(1, 5), (1, -1), (2, 4), (3, None), (4, -2), (9, None)], "product_id long, quantity long")
    ranked = products.top_products_by_category(fact, dim, k=3)
    assert rows(ranked) == [("A", 1, 4, 2, 1), ("A", 2, 4, 1, 1), ("A", 4, -2, 1, 3), (None, 9, None, 1, 1)]
    assert ("A", 3, None, 1, 4) in rows(products.top_products_by_category(fact, dim, k=4))


def test_employees_of_unknown_stores_are_no_staff(spark):
    staff = spark.createDataFrame([(1, 1, "Ann", "Cook"), (2, None, "Bo", "Cook")], schemas.EMPLOYEES)
    stores = spark.createDataFrame([(1, "Spain", "Madrid"), (None, "US", "X")], "store_id long, country string, city string")
    assert rows(gold.dim_employees(staff, stores)) == [(1, "Ann", "Cook", "Madrid", "Spain")]
