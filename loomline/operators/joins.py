"""Join helpers: broadcast only behind an explicit size check."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest number of rows a side may have to be shipped whole to every task.
BROADCAST_ROW_LIMIT = 1_000_000
# The same for rows that hold little more than an id, which take under 200 MB at this number.
NARROW_ROW_LIMIT = 2_000_000


def fits(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> bool:
    """True when ``df`` has at most ``max_rows`` rows; each task sends one count, no rows."""
    return df.count() <= max_rows


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Mark ``df`` for broadcast when it has at most ``max_rows`` rows.

    Above the limit the DataFrame is returned unmarked and Spark plans a
    shuffle join instead.
    """
    return F.broadcast(df) if fits(df, max_rows) else df


def with_grand_total(df: DataFrame, column: str, out: str) -> DataFrame:
    """Append the sum of ``column`` over all rows as ``out``.

    The total is a scalar subquery: a global aggregate computed once (partial
    sums per task, then one tiny merge) and read as a constant, so no window
    gathers the rows into one task and no join is needed.
    """
    return df.withColumn(out, df.agg(F.sum(column)).scalar())


def checkpoint_counted(df: DataFrame) -> tuple[DataFrame, int]:
    """Checkpoint ``df`` to the shared checkpoint folder and count the stored rows.

    The count reads the stored copy, not the plan that produced it.
    """
    stored = df.checkpoint()
    return stored, stored.count()


def stored_broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_ROW_LIMIT) -> DataFrame:
    """Checkpoint ``df``; mark the stored copy for broadcast when it has at most ``max_rows`` rows."""
    stored, rows = checkpoint_counted(df)
    return F.broadcast(stored) if rows <= max_rows else stored
