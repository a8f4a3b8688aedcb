"""Loads by field list and the promotion calendar, on made-up landing files."""

from __future__ import annotations

import datetime as dt
import uuid
from pathlib import Path

import pytest

from loomline.jobs.declared import load_declared, load_promotion_calendar
from loomline.jobs.layout import Layout
from loomline.sources.csv import LoadError

STAFF = [("employeeid", "INTEGER", "REQUIRED"), ("storeid", "INTEGER", "REQUIRED"), ("name", "STRING", "NULLABLE")]


def _land(root, entity, text):
    folder = Path(root, entity)
    folder.mkdir(parents=True, exist_ok=True)
    (folder / f"{entity}.csv").write_text(text, encoding="utf-8")
    return str(root)


def _layout(root):
    tag = uuid.uuid4().hex[:8]
    return Layout(root=f"{root}/warehouse", bronze=f"b{tag}", silver=f"s{tag}", gold=f"g{tag}")


def test_fields_are_bound_by_position_and_counted(spark, tmp_path):
    landing = _land(tmp_path, "employees", 'A,B,C\n1,10,Ann\n2,10,\n2,10,""\n')
    report = load_declared(spark, landing, {"employees": STAFF}, _layout(tmp_path)).collect()
    assert [tuple(r) for r in report] == [
        ("employees", 1, "employeeid", "bigint", True, 3),
        ("employees", 2, "storeid", "bigint", True, 3),
        ("employees", 3, "name", "string", False, 1),
    ]


@pytest.mark.parametrize(
    "rows, fields",
    [
        ("1,,Ann\n", STAFF),
        ("1,ten,Ann\n", STAFF),
        ("1,10,Ann\n", STAFF[:2]),
        ("1,10,Ann\n", [*STAFF[:2], ("name", "TEXT", "NULLABLE")]),
        ("1,10,Ann\n", [*STAFF[:2], ("name", "STRING", "REPEATED")]),
    ],
)
def test_files_that_break_their_list_fail_the_load(spark, tmp_path, rows, fields):
    landing, layout = _land(tmp_path, "employees", "A,B,C\n" + rows), _layout(tmp_path)
    with pytest.raises(LoadError):
        load_declared(spark, landing, {"employees": fields}, layout)
    assert not spark.catalog.tableExists(layout.table(layout.bronze, "declared_employees"))


def test_the_calendar_is_stored_and_survives_a_bad_file(spark, tmp_path):
    header = "Start,End,Discont,Description,Category,Sub Category\n"
    row = '2024-01-01,2024-01-09,0.4,"Winter, ""big"" sale",Feminine,""\n'
    landing, layout = _land(tmp_path, "discounts", header + row + row), _layout(tmp_path)
    start, end = dt.date(2024, 1, 1), dt.date(2024, 1, 9)
    for _ in range(2):
        rows = load_promotion_calendar(spark, landing, layout).collect()
        assert [tuple(r) for r in rows] == [(start, end, 0.4, 'Winter, "big" sale', "Feminine", None)] * 2
        stored = spark.table(layout.table(layout.gold, "dim_discounts")).collect()
        assert [(r.start_date, r.end_date, r.discount, r.sub_category) for r in stored] == [(start, end, 0.4, None)]
    bad = _land(tmp_path / "next", "discounts", header + "2024-01-01,soon,0.4,x,,\n")
    with pytest.raises(LoadError):
        load_promotion_calendar(spark, bad, layout)
    assert spark.table(layout.table(layout.gold, "dim_discounts")).collect() == stored
