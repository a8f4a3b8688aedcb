"""Daily sales forecast per store country for the weeks after the data ends.

Spark aggregates the fact to one row per (country, currency, day); the series
of one country is at most one row per calendar day, whatever the data volume.
Each series is then fitted in its own task (``applyInPandas``) with a
least-squares model of trend, weekday and yearly seasonality, and projected
``horizon`` days past the last sale date, with a band of two residual standard
deviations.  Currencies are kept apart, so amounts are never mixed.
"""

from __future__ import annotations

import datetime as dt
import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.functions import columns as C

HORIZON_DAYS = 28
FORECAST_SCHEMA = (
    "country string, currency string, forecast_date date, forecast_amount double, "
    "lower_amount double, upper_amount double, history_days int"
)


def daily_country_sales(fact: DataFrame, dim_stores: DataFrame) -> DataFrame:
    """Sales per (country, currency, day), exact decimal sums as doubles."""
    return (
        fact.where(F.col("transaction_date").isNotNull())
        .join(dim_stores.select("store_id", "country"), on="store_id", how="left")
        .groupBy("country", "currency", "transaction_date")
        .agg(C.money_sum("line_total").alias("amount"))
    )


def _design(days: np.ndarray, origin: int) -> np.ndarray:
    """Columns: intercept, trend, 6 weekday dummies, 2 yearly harmonics (sin, cos)."""
    t = (days - origin).astype(float)
    weekday = (days + 3) % 7  # day 0 of the epoch (1970-01-01) was a Thursday; 0 = Monday
    columns = [np.ones_like(t), t / 365.25]
    columns += [(weekday == d).astype(float) for d in range(1, 7)]
    for k in (1, 2):
        angle = 2 * np.pi * k * t / 365.25
        columns += [np.sin(angle), np.cos(angle)]
    return np.column_stack(columns)


def fit_and_project(
    series: pd.DataFrame, horizon: int = HORIZON_DAYS, data_end: dt.date | None = None
) -> pd.DataFrame:
    """Fit one daily series up to ``data_end`` (by default its own last day) and project it.

    Days without sales count as zero sales.
    """
    epoch = pd.Timestamp("1970-01-01")
    days = ((pd.to_datetime(series["transaction_date"]) - epoch).dt.days).to_numpy()
    first = int(days.min())
    last = int(days.max()) if data_end is None else (pd.Timestamp(data_end) - epoch).days
    full = np.arange(first, last + 1)
    amounts = pd.Series(series["amount"].fillna(0.0).to_numpy(), index=days).groupby(level=0).sum()
    y = amounts.reindex(full, fill_value=0.0).to_numpy()
    X = _design(full, first)
    coef, *_ = np.linalg.lstsq(X, y, rcond=None)
    residual = y - X @ coef
    spread = float(np.std(residual)) if len(residual) > 1 else 0.0
    future = np.arange(last + 1, last + 1 + horizon)
    predicted = _design(future, first) @ coef
    return pd.DataFrame(
        {
            "country": series["country"].iloc[0],
            "currency": series["currency"].iloc[0],
            "forecast_date": (epoch + pd.to_timedelta(future, unit="D")).date,
            "forecast_amount": predicted,
            "lower_amount": predicted - 2 * spread,
            "upper_amount": predicted + 2 * spread,
            "history_days": len(full),
        }
    )


def daily_sales_forecast(fact: DataFrame, dim_stores: DataFrame, horizon: int = HORIZON_DAYS) -> DataFrame:
    """Forecast of daily sales per (country, currency) for ``horizon`` days after the newest sale of all."""
    # A row per country, currency and day; stored because the newest date is needed before the fits.
    daily = daily_country_sales(fact, dim_stores).checkpoint()
    data_end = daily.agg(F.max("transaction_date")).head()[0]
    # The fitting code travels with the task, so executors need numpy and
    # pandas but not this package.
    cloudpickle.register_pickle_by_value(sys.modules[__name__])
    return daily.groupBy("country", "currency").applyInPandas(
        lambda pdf: fit_and_project(pdf, horizon, data_end), schema=FORECAST_SCHEMA
    )
