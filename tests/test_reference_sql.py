"""Every report that has reference SQL returns exactly the SQL's rows.

The comparison runs on the sf0.01 tables and on the ``odd`` tables (NULLs,
repeated rows and repeated keys) when present.
"""

from __future__ import annotations

from pathlib import Path

import pytest

from loomline import entrypoints
from loomline.plans import reference

from compare import diff, duckdb_rows, normalize

NAMES = reference.available()


def _folders(data_root: Path) -> list[str]:
    found = [str(data_root / "sf0.01")]
    if (data_root / "odd").is_dir():
        found.append(str(data_root / "odd"))
    return found


@pytest.mark.parametrize("name", NAMES)
def test_report_matches_reference_sql(spark, data_root, name):
    for folder in _folders(data_root):
        df = getattr(entrypoints, name)(spark, folder)
        if name in reference.WITHOUT_RUN_TIME:
            df = df.drop("load_time")
        actual = df.collect()
        cols, expected = duckdb_rows(folder, reference.reference_sql(name))
        assert [c.lower() for c in df.columns] == [c.lower() for c in cols], (name, df.columns, cols)
        assert normalize(actual) == normalize(expected), f"{name} on {folder}: {diff(expected, actual)}"


ORDERED = {
    "sales_daily": "transaction_date",
    "sales_monthly": "transaction_date",
}


@pytest.mark.parametrize("name", sorted(ORDERED))
def test_report_order(spark, sf01, name):
    rows = getattr(entrypoints, name)(spark, sf01).collect()
    keys = [r[ORDERED[name]] for r in rows]
    non_null = [k for k in keys if k is not None]
    assert non_null == sorted(non_null)
    assert keys.count(None) <= 1
