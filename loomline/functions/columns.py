"""Column expressions shared by the models: recodes, defaults, SKUs and money.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation; none needs a Python UDF.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# Place names some feeds send in local script or spelling, and their English form.
COUNTRY_NAMES = {"中国": "China", "España": "Spain"}
CITY_NAMES = {
    "上海": "Shanghai",
    "北京": "Beijing",
    "广州": "Guangzhou",
    "深圳": "Shenzhen",
    "重庆": "Chongqing",
}
# Store names are "Store " followed by the city, so they translate with it.
STORE_NAMES = {f"Store {local}": f"Store {english}" for local, english in CITY_NAMES.items()}

GENDERS = ("M", "F")
NOT_AVAILABLE = "N/A"

# Money is summed exactly: each double is read as a decimal with six places,
# summed, and rounded half away from zero to cents.
MONEY_TYPE = "decimal(18,6)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def recode(c: str | Column, mapping: Mapping[str, str]) -> Column:
    """Replace whole values by exact match; other values and NULL pass through."""
    column = col_of(c)
    if not mapping:
        return column
    expr = None
    for source, target in mapping.items():
        cond = column == F.lit(source)
        expr = F.when(cond, F.lit(target)) if expr is None else expr.when(cond, F.lit(target))
    return expr.otherwise(column)


def restrict(c: str | Column, allowed: Sequence[str], default: str = NOT_AVAILABLE) -> Column:
    """Keep a value only when it is exactly one of ``allowed``; anything else, NULL too, becomes ``default``."""
    column = col_of(c)
    return F.when(column.isin(list(allowed)), column).otherwise(F.lit(default))


def fill_default(c: str | Column, default: str = NOT_AVAILABLE) -> Column:
    """Replace NULL by ``default``; empty strings stay."""
    return F.coalesce(col_of(c), F.lit(default))


def sku(category: str | Column, sub_category: str | Column, product_id: str | Column) -> Column:
    """Two upper-cased letters of category and sub-category (``XX`` when NULL) and the plain id.

    (``Masculine``, ``T-shirts``, 7) gives ``MAT-7``.
    """

    def part(c):
        return F.substring(F.upper(F.coalesce(col_of(c), F.lit("XX"))), 1, 2)

    return F.concat(part(category), part(sub_category), col_of(product_id).cast("string"))


def utc_date(c: str | Column) -> Column:
    """Calendar date of a timestamp; the session zone is pinned to UTC by ``session.prepare``."""
    return F.to_date(col_of(c))


def month_start(c: str | Column) -> Column:
    """First day of the month of a date or timestamp, as a DATE."""
    return F.trunc(F.to_date(col_of(c)), "month")


def as_money(c: str | Column) -> Column:
    return col_of(c).cast(MONEY_TYPE)


def round_money(c: str | Column) -> Column:
    """Round a value to cents, halves away from zero, returned as DOUBLE."""
    return F.round(as_money(c), 2).cast("double")


def money_sum(c: str | Column) -> Column:
    """Exact decimal sum of a money column rounded to cents (NULLs ignored; NULL if all are NULL)."""
    return F.round(F.sum(as_money(c)), 2).cast("double")


def normalized_email(c: str | Column) -> Column:
    """E-mail with surrounding (Unicode) white space removed and lower-cased."""
    return F.lower(F.regexp_replace(col_of(c), r"(?U)^\s+|\s+$", ""))


def digits_only(c: str | Column) -> Column:
    """Telephone reduced to its digits."""
    return F.regexp_replace(col_of(c), r"[^0-9]", "")
