"""Reports on a few made-up rows whose results can be worked out by hand."""

from __future__ import annotations

import datetime as dt

from loomline.plans import as_of, customers, inventory, promotions, sales

JAN = dt.date(2024, 1, 1)


def day(n):
    return JAN + dt.timedelta(n - 1)


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_payment_shares_count_an_invoice_once_per_method_and_once_per_country(spark):
    fact = spark.createDataFrame(
        [(1, "Card", "A"), (1, "Card", "A"), (1, "Cash", "A"), (1, None, "B"), (2, "Cash", "C")],
        "store_id long, payment_method string, invoice_id string",
    )
    stores = spark.createDataFrame([(1, "Spain"), (2, None)], "store_id long, country string")
    assert rows(sales.payment_method_mix(fact, stores)) == [
        ("Spain", "Card", 1, 0.5), ("Spain", "Cash", 1, 0.5), ("Spain", None, 1, 0.5), (None, "Cash", 1, 1.0)
    ]


def test_cohorts_follow_customers_by_month(spark):
    fact = spark.createDataFrame(
        [(1, day(3)), (1, day(9)), (1, day(70)), (2, day(20)), (3, day(40)), (4, None)], "customer_id long, transaction_date date"
    )
    assert rows(customers.customer_cohort_retention(fact)) == [
        (JAN, 0, 2, 2), (JAN, 2, 2, 1), (dt.date(2024, 2, 1), 0, 1, 1)
    ]


def test_promotions_match_their_group_and_days(spark):
    fact = spark.createDataFrame(
        [("A", 1, 1, day(10), 0.4, 5), ("B", 1, 1, day(12), None, 1), ("C", 1, 2, day(11), 0.0, 2), ("D", 1, 1, day(9), 0.0, 2)],
        "invoice_id string, line long, product_id long, transaction_date date, discount double, quantity long",
    )
    products = spark.createDataFrame([(1, "F", "Coats"), (2, "F", None)], "product_id long, category string, sub_category string")
    calendar = promotions.dim_discounts(
        spark.createDataFrame(
            [(day(10), day(11), 0.4, "sale", "F", "Coats"), (day(10), day(11), 0.3, "sale", "F", "Coats"),
             (day(11), day(11), 0.2, "all", None, None), (day(9), day(8), 0.9, "reversed", None, None)],
            "start_date date, end_date date, discount double, description string, category string, sub_category string",
        )
    )
    found = promotions.promotion_lookup(fact, products, calendar).select("invoice_id", "promo_discount")
    assert rows(found) == [("A", 0.4), ("B", None), ("C", 0.2), ("D", None)]
    uplift = promotions.promotion_uplift(fact, products, calendar).select("discount", "promo_units", "before_units", "uplift")
    # The days before the first promotion reach back before the first sale.
    assert rows(uplift) == [(0.2, 2, 5, 2 / 5 - 1), (0.4, 5, 2, None)]


def test_rates_carry_forward_and_never_back(spark):
    fact = spark.createDataFrame(
        [("EUR", day(1), 1.0), ("EUR", day(2), 1.5), ("EUR", day(4), 1.0), ("USD", day(4), 2.0), ("USD", day(4), None), (None, None, 1.0)],
        "currency string, transaction_date date, line_total double",
    )
    rates = spark.createDataFrame(
        [("EUR", day(2), 1.01), ("EUR", day(2), 1.03), ("EUR", day(3), None), ("EUR", day(5), 9.0), ("USD", day(1), 1.0)],
        "currency string, rate_date date, rate_to_reporting_currency double",
    )
    # 1.5 x 1.03 is 1.545, which rounds away from zero.
    assert rows(as_of.sales_daily_in_reporting_currency(fact, rates)) == [
        (None, 1, 1, None), (day(1), 1, 1, None), (day(2), 1, 0, 1.55), (day(4), 3, 0, 3.03)
    ]


def test_returns_take_the_latest_purchase_up_to_their_day(spark):
    fact = spark.createDataFrame(
        [("S1", 1, 1, 7, 1, day(1), "Sale"), ("S2", 1, 1, 7, 2, day(5), "Sale"), ("S3", 1, 1, 7, 1, day(9), "Sale"),
         ("R1", 1, 1, 7, 1, day(5), "Return"), ("R2", 1, 1, 7, 1, day(8), "Return"), ("R2", 1, 1, 7, 1, day(8), "Return"),
         ("R3", 1, 2, 7, 1, day(8), "Return"), ("R4", 1, 1, 7, 1, None, "Return")],
        "invoice_id string, line long, customer_id long, product_id long, store_id long, transaction_date date, transaction_type string",
    )
    found = as_of.returns_matched_to_sales(fact).select("invoice_id", "sale_date", "days_to_return")
    assert rows(found) == [("R1", day(5), 0), ("R2", day(5), 3), ("R2", day(5), 3), ("R3", None, None), ("R4", None, None)]


def test_stock_reports_use_the_latest_count_and_net_sales(spark):
    counts = spark.createDataFrame(
        [(1, 7, day(10), 9), (1, 7, day(31), 4), (1, 7, day(31), 6), (1, 8, day(31), 0), (1, 7, day(60), 2), (1, 99, day(31), 5), (1, 7, None, 5)],
        "store_id long, product_id long, snapshot_date date, units_on_hand long",
    )
    fact = spark.createDataFrame([(1, 7, day(2), 3), (1, 7, day(3), -1), (1, 8, day(40), None)], "store_id long, product_id long, transaction_date date, quantity long")
    stores = spark.createDataFrame([(1, "Spain")], "store_id long, country string")
    products = spark.createDataFrame([(7, "F", None), (8, "F", None)], "product_id long, category string, sub_category string")
    feb = dt.date(2024, 2, 1)
    assert rows(inventory.sell_through_by_store(fact, counts, stores, products)) == [
        (1, JAN, "F", None, 2, 6, 0.25), (1, feb, "F", None, 0, 2, 0.0)
    ]
    assert rows(inventory.inventory_trend_monthly(counts, stores, products)) == [(JAN, "Spain", "F", None, 2, 6, 1, None), (feb, "Spain", "F", None, 1, 2, 0, -4)]
    cover = inventory.stock_cover_by_product(fact, counts, stores, products, as_of=day(31), days=30)
    assert rows(cover) == [(1, 7, day(31), 6, 2, 90.0), (1, 8, day(31), 0, 0, None)]
