"""Ready-to-run reports over a folder of raw feeds.

Each function takes a Spark session and the folder holding the
``raw_<feed>.parquet`` files, builds the model graph lazily and returns the
report as a DataFrame (nothing is collected).  They are what a scheduler or a
notebook calls; the functions they wrap take DataFrames and can be reused on
any source.
"""

from __future__ import annotations

from zlib import crc32

from pyspark.sql import DataFrame, SparkSession

from loomline import session
from loomline.plans import approximate, as_of, baskets, customers, inventory, marts, products, promotions, quality
from loomline.plans import reach, sales, staff
from loomline.plans.star import Star
from loomline.sinks import filter_layout, tables
from loomline.sources.raw import read_feed


def _star(spark: SparkSession, tables_dir: str, with_discounts: bool = False) -> Star:
    session.prepare(spark)
    return Star.from_parquet(spark, tables_dir, with_discounts)


# Silver and gold models


def silver_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).silver_stores


def silver_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).silver_employees


def silver_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).silver_products


def silver_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).silver_customers


def silver_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).silver_transactions


def dim_stores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_stores


def dim_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_products


def dim_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_customers


def dim_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _star(spark, tables_dir).dim_employees


def fact_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The fact rows as one reload of an empty table would store them."""
    return _star(spark, tables_dir).fact


# Marts


def sales_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_daily(_star(spark, tables_dir).fact)


def sales_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_monthly(_star(spark, tables_dir).fact)


def product_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_categories(_star(spark, tables_dir).dim_products)


def product_sub_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_sub_categories(_star(spark, tables_dir).dim_products)


def product_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_count(_star(spark, tables_dir).dim_products)


def product_count_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_count_by_category(_star(spark, tables_dir).dim_products)


def product_count_by_sub_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.product_count_by_sub_category(_star(spark, tables_dir).dim_products)


def top_highest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return marts.top_highest_price(star.fact, star.dim_products)


def top_lowest_price(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return marts.top_lowest_price(star.fact, star.dim_products)


def sales_associates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_associates(_star(spark, tables_dir).dim_employees)


def sales_associates_in_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    return marts.sales_associates_in_country(_star(spark, tables_dir).dim_employees)


def employee_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return marts.employee_transactions(star.fact, star.dim_employees)


def top_employees(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return marts.top_employees(star.silver_transactions, star.dim_employees)


# Sales reports


def sales_daily_by_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.sales_daily_by_currency(_star(spark, tables_dir).fact)


def store_daily_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.store_daily_sales(_star(spark, tables_dir).fact)


def sales_monthly_by_country(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return sales.sales_monthly_by_country(star.fact, star.dim_stores)


def sales_by_category_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return sales.sales_by_category_month(star.fact, star.dim_products)


def returns_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return sales.returns_by_category(star.fact, star.dim_products)


def payment_method_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return sales.payment_method_mix(star.fact, star.dim_stores)


def invoice_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.invoice_summary(_star(spark, tables_dir).fact)


def basket_size_distribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.basket_size_distribution(_star(spark, tables_dir).fact)


def hourly_sales_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return sales.hourly_sales_profile(star.referenced_lines, star.dim_stores)


def sales_year_over_year(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return sales.sales_year_over_year(star.fact, star.dim_stores)


def rolling_7day_store_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return sales.rolling_7day_store_sales(_star(spark, tables_dir).fact)


# Customer reports


def customer_purchase_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return customers.customer_purchase_summary(star.fact, star.dim_customers)


def customer_rfm_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_rfm_scores(_star(spark, tables_dir).fact)


def customer_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_cohort_retention(_star(spark, tables_dir).fact)


def customer_email_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_email_duplicates(_star(spark, tables_dir).silver_customers)


def customer_identity_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    return customers.customer_identity_clusters(_star(spark, tables_dir).silver_customers)


# Staff reports


def employee_sales_rank_in_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.employee_sales_rank_in_store(_star(spark, tables_dir).fact)


def employee_store_mismatch(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return staff.employee_store_mismatch(star.fact, star.silver_employees)


def store_headcount_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return staff.store_headcount_check(star.silver_stores, star.silver_employees)


# Product reports


def top_products_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return products.top_products_by_category(star.fact, star.dim_products)


def discount_depth_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return products.discount_depth_by_category(star.fact, star.dim_products)


def gross_margin_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return products.gross_margin_by_category(star.fact, star.dim_products)


def size_color_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return products.size_color_mix(star.fact, star.dim_products)


# Approximate and sampled reports


def approx_distinct_customers_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return approximate.approx_distinct_customers_monthly(star.fact, star.dim_stores)


def approx_line_total_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_line_total_quantiles(_star(spark, tables_dir).fact)


def approx_top_products(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.approx_top_products(_star(spark, tables_dir).fact)


def stratified_line_sample(spark: SparkSession, tables_dir: str) -> DataFrame:
    return approximate.stratified_line_sample(_star(spark, tables_dir).fact)


# Baskets


def frequent_subcategory_sets(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return baskets.frequent_subcategory_sets(star.fact, star.dim_products)


def subcategory_association_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir)
    return baskets.subcategory_association_rules(star.fact, star.dim_products)


# Promotions


def dim_discounts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return promotions.dim_discounts(_star(spark, tables_dir, with_discounts=True).bronze.discounts)


def promotion_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir, with_discounts=True)
    return promotions.promotion_lookup(star.fact, star.dim_products, star.dim_discounts)


def promotion_sales_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir, with_discounts=True)
    return promotions.promotion_sales_summary(star.fact, star.dim_products, star.dim_discounts)


# Data quality


def line_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.line_total_check(_star(spark, tables_dir).bronze.transactions)


def invoice_total_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.invoice_total_check(_star(spark, tables_dir).bronze.transactions)


def duplicate_line_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.duplicate_line_report(_star(spark, tables_dir).bronze.transactions)


def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.late_arrival_report(_star(spark, tables_dir).bronze.transactions)


def dedup_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.dedup_transactions(_star(spark, tables_dir).silver_transactions)


def key_integrity_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.key_integrity_check(_star(spark, tables_dir).bronze.raw_tables())


def bronze_null_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.bronze_null_profile(_star(spark, tables_dir, with_discounts=True).bronze.raw_tables())


def freshness_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    return quality.freshness_check(_star(spark, tables_dir).fact)


def gold_row_count_gate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the five gold tables; raises ``GateFailed`` after counting if any is empty."""
    star = _star(spark, tables_dir)
    rows = quality.enforce_row_counts(quality.row_count_report(star.gold_tables()))
    return spark.createDataFrame(rows, "table_name string, row_count bigint, passed boolean")


# Ingestion


def landing_upload(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the five raw feeds as CSV under a new folder of the shared checkpoint root; one row per file."""
    from loomline.jobs import ingest

    bronze = _star(spark, tables_dir).bronze
    raw = {
        "stores": bronze.stores,
        "employees": bronze.employees,
        "products": bronze.products,
        "customers": bronze.customers,
        "transactions": bronze.transactions,
    }
    return ingest.upload_landing(raw, session.fresh_folder(spark, "landing"))


# Forecasts and models


def daily_sales_forecast(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loomline.plans import forecast

    star = _star(spark, tables_dir)
    return forecast.daily_sales_forecast(star.fact, star.dim_stores)


def customer_segments(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loomline.plans import models

    return models.customer_segments(_star(spark, tables_dir).fact)


def return_propensity_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loomline.plans import models

    star = _star(spark, tables_dir)
    return models.return_propensity(star.referenced_lines, star.dim_products)


def product_recommendations(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loomline.plans import models

    return models.product_recommendations(_star(spark, tables_dir).fact)


def discount_outside_promotion(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir, with_discounts=True)
    return promotions.discount_outside_promotion(star.fact, star.dim_products, star.dim_discounts)


def employee_productivity_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    return staff.employee_productivity_daily(_star(spark, tables_dir).fact)


def promotion_uplift(spark: SparkSession, tables_dir: str) -> DataFrame:
    star = _star(spark, tables_dir, with_discounts=True)
    return promotions.promotion_uplift(star.fact, star.dim_products, star.dim_discounts)


# Stock


def sell_through_by_store(spark: SparkSession, tables_dir: str) -> DataFrame:
    star, snapshots = _star(spark, tables_dir), read_feed(spark, tables_dir, "inventory_snapshots")
    return inventory.sell_through_by_store(star.fact, snapshots, star.dim_stores, star.dim_products)


def stock_cover_by_product(spark: SparkSession, tables_dir: str) -> DataFrame:
    star, snapshots = _star(spark, tables_dir), read_feed(spark, tables_dir, "inventory_snapshots")
    return inventory.stock_cover_by_product(star.fact, snapshots, star.bronze.stores, star.bronze.products)


def inventory_trend_monthly(spark: SparkSession, tables_dir: str) -> DataFrame:
    star, snapshots = _star(spark, tables_dir), read_feed(spark, tables_dir, "inventory_snapshots")
    return inventory.inventory_trend_monthly(snapshots, star.dim_stores, star.dim_products)


# Latest earlier values


def sales_daily_in_reporting_currency(spark: SparkSession, tables_dir: str) -> DataFrame:
    rates = read_feed(spark, tables_dir, "exchange_rates")
    return as_of.sales_daily_in_reporting_currency(_star(spark, tables_dir).fact, rates)


def returns_matched_to_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    return as_of.returns_matched_to_sales(_star(spark, tables_dir).fact)


# Missing and rejected lines


def store_feed_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    bronze = _star(spark, tables_dir).bronze
    return quality.store_feed_gaps(bronze.transactions, bronze.stores)


def _stored_report(spark: SparkSession, tables_dir: str, name: str) -> tuple[str, str]:
    """Table and path that belong to one report on one folder of feeds, the same in every run."""
    layer = f"reports_{crc32(tables_dir.encode()):08x}"
    root = f"{session.checkpoint_root(spark)}/{layer}"
    tables.ensure_layer(spark, layer, root)
    return f"{layer}.{name}", f"{root}/{name}"


def rejected_lines_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines that the fact leaves out for an unknown id; each run overwrites the stored table."""
    star = _star(spark, tables_dir)
    known = {
        "product_id": star.bronze.products,
        "employee_id": star.dim_employees,
        "store_id": star.bronze.stores,
        "customer_id": star.bronze.customers,
    }
    rejected = quality.rejected_lines(star.bronze.transactions, known)
    return tables.overwrite_table(rejected, *_stored_report(spark, tables_dir, "rejected_lines"))


# Lost sales, customer behaviour and lasting changes


def stockout_lost_sales(spark: SparkSession, tables_dir: str) -> DataFrame:
    star, snapshots = _star(spark, tables_dir), read_feed(spark, tables_dir, "inventory_snapshots")
    return inventory.stockout_lost_sales(star.fact, snapshots, star.bronze.stores, star.bronze.products)


def promotion_customer_reach(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers reached by each promotion, from daily summaries that this run stores."""
    star = _star(spark, tables_dir, with_discounts=True)
    sketches = reach.customer_sketches(star.fact, star.dim_stores, star.dim_products)
    stored = tables.overwrite_table(sketches, *_stored_report(spark, tables_dir, "daily_customers"))
    return reach.promotion_customer_reach(stored, star.dim_discounts)


def purchase_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loomline.plans import purchase_sequences as sequences

    star = _star(spark, tables_dir)
    return sequences.purchase_sequences(star.fact, star.dim_products)


def store_sales_level_breaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    from loomline.plans import level_breaks

    return level_breaks.store_sales_level_breaks(_star(spark, tables_dir).fact)


def fact_filter_layout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Store a copy of the fact for filters on store, product or day; report how many files each reads."""
    columns = ["store_id", "product_id", "transaction_date"]
    table, path = _stored_report(spark, tables_dir, "fact_for_filters")
    filter_layout.store_for_filters(_star(spark, tables_dir).fact.checkpoint(), columns, table, path)
    return filter_layout.files_read(spark, table, columns)
