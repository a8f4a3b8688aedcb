"""Keep one whole row per key.

``row_number() == 1`` over a window keyed by the dedup key is planned by Spark
as a *partial* group limit before the shuffle and a final one after it, so a
key repeated a billion times ships at most one row per map task: hot keys are
collapsed map-side, like a combiner.  Ties are broken on the remaining columns
(ascending, NULLs last) so the survivor is the same in every run.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def dedup_by_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[Column | str] | None = None,
) -> DataFrame:
    """One row per distinct ``keys`` (NULL keys form one group).

    ``order_by`` chooses the survivor (first in that order); the remaining
    columns then break ties, so the result is repeatable.
    """
    keys = list(keys)
    rest = [c for c in df.columns if c not in keys]
    ordering = [F.col(c) if isinstance(c, str) else c for c in (order_by or [])]
    ordering += [F.col(c).asc_nulls_last() for c in rest]
    if not ordering:
        return df.dropDuplicates(keys)
    window = Window.partitionBy(*keys).orderBy(*ordering)
    rank_col = "__dedup_rank"
    return (
        df.withColumn(rank_col, F.row_number().over(window))
        .where(F.col(rank_col) == 1)
        .drop(rank_col)
    )
