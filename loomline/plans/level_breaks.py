"""Days on which a store's level of business changed lastingly."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHORTEST_LEVEL = 28
STRICTNESS = 3.0
SCHEMA = "store_id bigint, first_date date, last_date date, daily_invoices double, change double"

cloudpickle.register_pickle_by_value(sys.modules[__name__])


def levels(values: np.ndarray, shortest: int = SHORTEST_LEVEL, strictness: float = STRICTNESS) -> list[int]:
    """First positions of the levels that divide ``values`` at the least cost.

    The cost is the squared distance of each value from its level's mean, and a penalty per level that
    grows with the noise between neighbouring values.  The best division of every beginning is
    kept, so each end is tried against all earlier ones once.
    """
    n = len(values)
    if n < 2 * shortest:
        return [0]
    values = values - values.mean()
    penalty = strictness * np.mean(np.diff(values) ** 2) / 2 * np.log(n)
    total, squares = np.r_[0.0, np.cumsum(values)], np.r_[0.0, np.cumsum(values**2)]
    best = np.full(n + 1, np.inf)
    count, start = np.zeros(n + 1, int), np.zeros(n + 1, int)
    best[0] = 0.0
    slack = 1e-9 * (1.0 + squares[-1])
    for end in range(shortest, n + 1):
        a = np.arange(end - shortest + 1)
        cost = best[a] + squares[end] - squares[a] - (total[end] - total[a]) ** 2 / (end - a) + penalty
        equal = a[cost <= cost.min() + slack]
        start[end] = equal[np.argmin(count[equal])]  # of equally good divisions one with the fewest levels
        best[end], count[end] = cost[start[end]], count[start[end]] + 1
    firsts, end = [], n
    while end:
        end = int(start[end])
        firsts.append(end)
    return firsts[::-1]


def _store_levels(days: pd.DataFrame) -> pd.DataFrame:
    days = days.sort_values("day")
    values = days["invoices"].to_numpy(float)
    firsts = levels(values)
    ends = [*firsts[1:], len(values)]
    means = [values[a:b].mean() for a, b in zip(firsts, ends, strict=True)]
    dates = days["day"].tolist()
    return pd.DataFrame(
        {
            "store_id": days["store_id"].iloc[0],
            "first_date": [dates[a] for a in firsts],
            "last_date": [dates[b - 1] for b in ends],
            "daily_invoices": means,
            "change": [None, *np.diff(means)],
        }
    )


def store_sales_level_breaks(fact: DataFrame) -> DataFrame:
    """Levels of each store's daily invoices, from the first to the last day on which any store sold.

    One store's days, at most a few thousand numbers, are divided in one task.
    """
    daily = (
        fact.where(F.col("transaction_date").isNotNull())
        .groupBy("store_id", F.col("transaction_date").alias("day"))
        .agg(F.count_distinct("invoice_id").alias("invoices"))
        .checkpoint()
    )
    first, last = daily.agg(F.min("day"), F.max("day")).head()
    calendar = F.sequence(F.lit(first).cast("date"), F.lit(last).cast("date"))
    every_day = daily.select("store_id").distinct().select("store_id", F.explode(calendar).alias("day"))
    return (
        every_day.join(daily, ["store_id", "day"], "left").fillna(0, ["invoices"]).groupBy("store_id").applyInPandas(_store_levels, SCHEMA)
    )
