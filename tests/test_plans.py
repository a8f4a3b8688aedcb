"""Plan shape of the reports: no Python in the hot path, no cartesian products, pruned scans."""

from __future__ import annotations

import pytest

from loomline import entrypoints

REPORTS = [
    "silver_transactions", "fact_transactions", "sales_daily", "sales_monthly", "top_highest_price",
    "store_daily_sales", "sales_monthly_by_country",
    "payment_method_mix", "invoice_summary", "basket_size_distribution", "hourly_sales_profile",
    "sales_year_over_year", "rolling_7day_store_sales", "customer_purchase_summary",
    "customer_cohort_retention", "customer_email_duplicates", "employee_store_mismatch",
    "store_headcount_check", "discount_depth_by_category", "gross_margin_by_category", "size_color_mix",
    "approx_distinct_customers_monthly", "approx_line_total_quantiles", "approx_top_products",
    "stratified_line_sample", "promotion_lookup", "promotion_sales_summary", "line_total_check",
    "invoice_total_check", "duplicate_line_report", "late_arrival_report", "dedup_transactions",
    "key_integrity_check", "bronze_null_profile", "freshness_check", "customer_rfm_scores",
    "employee_sales_rank_in_store", "top_products_by_category", "customer_identity_clusters",
]


def _plan(df, capsys) -> str:
    df.explain("formatted")
    return capsys.readouterr().out


@pytest.mark.parametrize("name", REPORTS)
def test_report_plan_stays_in_the_jvm_without_cartesian_products(spark, sf001, capsys, name):
    plan = _plan(getattr(entrypoints, name)(spark, sf001), capsys)
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, f"{name} plans {forbidden}"


def test_product_scans_read_only_published_columns(spark, sf001, capsys):
    plan = _plan(entrypoints.dim_products(spark, sf001), capsys)
    assert "description_pt" not in plan and "description_en" in plan


def test_fact_scan_pushes_key_filters_down(spark, sf001, capsys):
    plan = _plan(entrypoints.fact_transactions(spark, sf001), capsys)
    assert "PushedFilters: [IsNotNull(product_id)" in plan
    assert "WindowGroupLimit" in plan
