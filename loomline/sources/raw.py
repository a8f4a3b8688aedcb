"""Raw (bronze) feeds stored as Parquet, one file or folder per feed.

A feed folder holds ``raw_<feed>.parquet`` for each of the six feeds, and the
exchange rates and stock counts under their own names.  Only
the columns a job selects are read: Parquet scans prune columns and push
filters down, so no reader here fixes a projection.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

FEEDS = ("stores", "employees", "products", "customers", "transactions", "discounts")
COMPANION_FEEDS = ("exchange_rates", "inventory_snapshots")


def raw_path(tables_dir: str, feed: str) -> str:
    name = feed if feed in COMPANION_FEEDS else f"raw_{feed}"
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_feed(spark: SparkSession, tables_dir: str, feed: str) -> DataFrame:
    """The raw rows of one feed, as delivered (repeats, NULLs and all)."""
    if feed not in FEEDS + COMPANION_FEEDS:
        raise ValueError(f"unknown feed {feed!r}; expected one of {FEEDS + COMPANION_FEEDS}")
    return spark.read.parquet(raw_path(tables_dir, feed))
