"""Forecast and trained models, judged on held-out data."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pandas as pd

from loomline.plans import forecast
from loomline.plans.star import Star


def test_forecast_beats_a_flat_mean_on_held_out_weeks(spark, sf01):
    star = Star.from_parquet(spark, sf01)
    daily = forecast.daily_country_sales(star.fact, star.dim_stores).toPandas()
    errors_model, errors_flat = [], []
    for (_, _), series in daily.groupby(["country", "currency"]):
        series = series.sort_values("transaction_date")
        days = pd.to_datetime(series["transaction_date"])
        cutoff = days.max() - pd.Timedelta(days=28)
        train = series[days <= cutoff]
        test = series[days > cutoff]
        if len(train) < 100 or test.empty:
            continue
        projected = forecast.fit_and_project(train, horizon=28)
        merged = test.merge(projected, left_on="transaction_date", right_on="forecast_date", how="inner")
        errors_model.append(np.abs(merged["amount"] - merged["forecast_amount"]).mean())
        errors_flat.append(np.abs(merged["amount"] - train["amount"].mean()).mean())
    assert errors_model
    assert np.mean(errors_model) <= np.mean(errors_flat) * 1.05


def test_forecast_covers_each_series_for_the_horizon(spark, sf01):
    star = Star.from_parquet(spark, sf01)
    out = forecast.daily_sales_forecast(star.fact, star.dim_stores, horizon=14).collect()
    per_series = {}
    for r in out:
        per_series.setdefault((r.country, r.currency), []).append(r.forecast_date)
        assert r.lower_amount <= r.forecast_amount <= r.upper_amount
    for dates in per_series.values():
        assert len(dates) == 14 and len(set(dates)) == 14


def made_up_fact(spark, last_day):
    """Two shops; the second stopped selling long before ``last_day``."""
    import datetime as dt

    rows = [
        (i % 9, f"I{i}", i % 2, last_day - dt.timedelta(days=i // 2 + 60 * (i % 2)), 1, 5.0 + i % 7, "EUR", "Sale")
        for i in range(120)
    ]
    return spark.createDataFrame(
        rows,
        "customer_id long, invoice_id string, store_id long, transaction_date date, quantity long, line_total double,"
        " currency string, transaction_type string",
    )


def test_forecasts_start_after_the_newest_sale_of_all_shops(spark):
    import datetime as dt

    last_day = dt.date(2026, 3, 1)
    stores = spark.createDataFrame([(0, "Here"), (1, "There")], "store_id long, country string")
    out = forecast.daily_sales_forecast(made_up_fact(spark, last_day), stores, horizon=5).collect()
    days = [last_day + dt.timedelta(days=d) for d in range(1, 6)]
    for country in ("Here", "There"):
        assert sorted(r.forecast_date for r in out if r.country == country) == days
