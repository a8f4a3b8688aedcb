"""Exact ranks without funnelling a whole group through one task.

``rank() over (partition by g order by v)`` sends every row of a group to a
single task; with one group (a global score) or a hot group (the flagship
store) that task holds a third of the data.  ``count_ahead`` computes the same
number -- how many rows of the group have a strictly better value -- in a way
that spreads any group over many tasks:

1. rows are reduced to distinct ``(group, value)`` pairs with a multiplicity
   (a partial aggregate, so a value repeated a billion times is one row);
2. approximate quantiles of each group's values (one small aggregate, brought
   to the driver: groups x buckets numbers) cut the values into buckets of
   similar size, a deterministic function of the value;
3. a running count inside each ``(group, bucket)`` plus the counts of all
   earlier buckets of the group (a table of groups x buckets rows) gives the
   exact number of rows ahead;
4. the result (one row per distinct value, checkpointed) is joined back to
   the rows on ``(group, value)``, broadcast when it is proven small.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from loomline.operators.joins import stored_broadcast_if_small
from loomline.operators.keys import null_safe_join

_CNT = "__rank_cnt"
_KEY = "__rank_key"
_BKT = "__rank_bucket"
_BOUNDS = "__rank_bounds"
_LOCAL = "__rank_local"
_OFF = "__rank_offset"
_MEASURE = "__rank_measure"
_VALUE = "__rank_value"
_WEIGHT = "__rank_weight"
_TALL_AHEAD = "__rank_tall_ahead"


def _bucket_count(df: DataFrame) -> int:
    try:
        return max(1, int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))
    except (TypeError, ValueError):
        return 200


def count_ahead(
    df: DataFrame,
    value: str,
    by: Sequence[str] = (),
    descending: bool = False,
    out: str = "n_ahead",
    out_nonnull: str | None = None,
    buckets: int | None = None,
    weight: str | None = None,
) -> DataFrame:
    """Add ``out``: rows of the same ``by`` group whose ``value`` is strictly better.

    Better means larger when ``descending`` else smaller.  Rows whose value is
    NULL get NULL in ``out``; ``out_nonnull`` (when given) holds the number of
    non-NULL values of the group, which is what a NULL ranked last has ahead of
    it.  Groups compare NULL equal to NULL.  ``value`` must be numeric.
    With ``weight``, each row counts as that many rows (for rows that already
    stand for several).
    """
    spark = df.sparkSession
    nb = buckets or _bucket_count(df)
    by = list(by)
    # The rows are read three times (boundaries, ranks, final join); store them
    # once so whatever produced them is computed once.
    df = df.checkpoint()

    key = -F.col(value) if descending else F.col(value)
    values = (
        df.where(F.col(value).isNotNull())
        .groupBy(*by, value)
        .agg((F.sum(weight) if weight else F.count(F.lit(1))).alias(_CNT))
        .withColumn(_KEY, key)
    )

    # Bucket boundaries: nb - 1 approximate quantiles of each group's distinct values,
    # brought to the driver (groups x buckets numbers) and used as constants.
    fractions = [i / nb for i in range(1, nb)]
    if not fractions:
        bucketed = values.withColumn(_BKT, F.lit(0))
    elif not by:
        found = values.agg(F.percentile_approx(_KEY, fractions, 10000)).collect()[0][0] or []
        bounds = F.array(*[F.lit(b) for b in found]) if found else F.array().cast(
            T.ArrayType(values.schema[_KEY].dataType)
        )
        bucketed = values.withColumn(_BKT, F.size(F.filter(bounds, lambda b: b < F.col(_KEY))))
    else:
        key_type = values.schema[_KEY].dataType
        bounds_rows = (
            values.groupBy(*by)
            .agg(F.percentile_approx(_KEY, fractions, 10000).alias(_BOUNDS))
            .collect()
        )
        bounds_schema = T.StructType(
            [values.schema[c] for c in by] + [T.StructField(_BOUNDS, T.ArrayType(key_type))]
        )
        bounds = spark.createDataFrame([tuple(r) for r in bounds_rows], bounds_schema)
        # The boundary table has (groups x buckets) entries, built on the driver above.
        bucketed = (
            null_safe_join(values, F.broadcast(bounds), by)
            .withColumn(_BKT, F.size(F.filter(F.col(_BOUNDS), lambda b: b < F.col(_KEY))))
            .drop(_BOUNDS)
        )

    local_window = (
        Window.partitionBy(*by, _BKT).orderBy(_KEY).rowsBetween(Window.unboundedPreceding, -1)
    )
    local = bucketed.withColumn(_LOCAL, F.coalesce(F.sum(_CNT).over(local_window), F.lit(0)))

    # One row per (group, bucket): windows over it hold at most ``nb`` rows per group.
    per_bucket = bucketed.groupBy(*by, _BKT).agg(F.sum(_CNT).alias(_CNT))
    offset_window = Window.partitionBy(*by).orderBy(_BKT).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.select(
        *by, _BKT, F.coalesce(F.sum(_CNT).over(offset_window), F.lit(0)).alias(_OFF)
    )
    ranked = null_safe_join(local, offsets, by + [_BKT]).select(
        *by, value, (F.col(_OFF) + F.col(_LOCAL)).alias(out)
    )
    # One row per distinct (group, value), stored once.  When a row-count check
    # proves it small it is broadcast, so the rows are not shuffled by value (a
    # common value, such as one invoice per customer, would otherwise make one
    # task take all its rows); otherwise it is a sort-merge join.
    ranked = stored_broadcast_if_small(ranked)
    result = null_safe_join(df, ranked, by + [value], how="left")

    if out_nonnull:
        if by:
            group_totals = per_bucket.groupBy(*by).agg(F.sum(_CNT).alias(out_nonnull))
            result = null_safe_join(result, group_totals, by, how="left")
        else:
            result = result.withColumn(out_nonnull, per_bucket.agg(F.sum(_CNT)).scalar())
        result = result.withColumn(out_nonnull, F.coalesce(F.col(out_nonnull), F.lit(0)).cast("bigint"))
    return result


def count_ahead_each(
    df: DataFrame,
    measures: dict[str, bool],
    prefix: str = "__ahead_",
    total: str | None = None,
) -> DataFrame:
    """``count_ahead`` for several measures of the same rows, ranked together.

    ``measures`` maps a column (integer or double) to ``descending``.  Adds
    ``<prefix><column>`` for each, NULL where the measure is NULL, and, when
    ``total`` is given, the number of rows.  The distinct values of all
    measures form one small tall table (measure, value, count) that is ranked
    in a single pass, instead of one pass per measure.
    """
    rows = df.checkpoint()
    tall = None
    for column, descending in measures.items():
        key = (-F.col(column) if descending else F.col(column)).cast("double")
        part = (
            rows.where(F.col(column).isNotNull())
            .groupBy(F.lit(column).alias(_MEASURE), key.alias(_VALUE))
            .agg(F.count(F.lit(1)).alias(_WEIGHT))
        )
        tall = part if tall is None else tall.unionByName(part)
    ranked = count_ahead(tall, _VALUE, by=[_MEASURE], weight=_WEIGHT, out=_TALL_AHEAD)
    ranked = stored_broadcast_if_small(ranked.select(_MEASURE, _VALUE, _TALL_AHEAD))
    out = rows
    for column, descending in measures.items():
        key = (-F.col(column) if descending else F.col(column)).cast("double")
        one = ranked.where(F.col(_MEASURE) == column).select(
            F.col(_VALUE).alias(f"{_VALUE}_{column}"), F.col(_TALL_AHEAD).alias(f"{prefix}{column}")
        )
        out = out.withColumn(f"{_VALUE}_{column}", key).join(one, on=f"{_VALUE}_{column}", how="left").drop(
            f"{_VALUE}_{column}"
        )
    if total:
        out = out.withColumn(total, rows.agg(F.count(F.lit(1))).scalar())
    return out
