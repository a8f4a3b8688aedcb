"""Key lookups between fact lines and dimensions.

A lookup that only tests existence never multiplies rows, so it is a semi
join.  ``keep_referenced`` picks the cheapest exact plan per key:

* when the dimension's key set is proven small (a row-count check), it is
  broadcast and the lines are filtered where they are, with no shuffle;
* otherwise the distinct keys of the lines are compared with the dimension's
  keys (a shuffle of keys, not of lines, and partial aggregation collapses
  hot keys first).  Unknown keys are few in practice: when that set is proven
  small it is broadcast and the lines are filtered by an anti-join, again
  without moving them;
* only when both sets are large do the lines take part in a sort-merge semi
  join on the key.

Streaming inputs can't be searched for unknown keys beforehand, so they take part in the
semi join whenever the dimension's key set is large.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from loomline.operators.joins import NARROW_ROW_LIMIT, checkpoint_counted, fits


def keep_referenced(
    df: DataFrame,
    references: Mapping[str, DataFrame],
    max_broadcast_rows: int = NARROW_ROW_LIMIT,
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Keep rows whose every key column exists in its dimension (NULL never matches).

    ``references`` maps a key column of ``df`` to a DataFrame holding that
    column; only that column of each dimension is read.  ``key_source``, when
    given, is a cheaper DataFrame holding every key value of ``df`` (a
    superset is fine, such as the raw feed ``df`` was derived from); unknown
    keys are looked for there instead of recomputing ``df``.
    """
    out = df
    source = key_source if key_source is not None else df
    for key, dim in references.items():
        known = dim.select(key).where(F.col(key).isNotNull())
        small = fits(known, max_broadcast_rows)
        if df.isStreaming or small:
            out = out.join(F.broadcast(known) if small else known, on=key, how="left_semi")
            continue
        seen = source.select(key).where(F.col(key).isNotNull()).distinct()
        unknown, unknown_rows = checkpoint_counted(seen.join(known, on=key, how="left_anti"))
        if unknown_rows <= max_broadcast_rows:
            out = out.where(F.col(key).isNotNull()).join(F.broadcast(unknown), on=key, how="left_anti")
        else:
            out = out.join(known, on=key, how="left_semi")
    return out.select(*df.columns)


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join on ``keys`` treating NULL as a value equal to itself; keeps one copy of each key."""
    r = right
    renamed = {}
    for k in keys:
        alias = f"__r_{k}"
        r = r.withColumnRenamed(k, alias)
        renamed[k] = alias
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[renamed[k]])
        cond = c if cond is None else cond & c
    joined = left.join(r, on=cond, how=how)
    if how in ("left_semi", "left_anti"):
        return joined
    return joined.drop(*renamed.values())
