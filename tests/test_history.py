"""Periods of made-up staff records over several deliveries."""

from __future__ import annotations

import datetime as dt
import uuid

from loomline.jobs.history import load_delivery, periods
from loomline.sinks.tables import ensure_layer

FIRST, SECOND, THIRD = (dt.date(y, 1, 1) for y in (2023, 2024, 2025))


def test_periods_follow_changes_absences_and_returns(spark, scratch_dir):
    layer = f"h{uuid.uuid4().hex[:8]}"
    ensure_layer(spark, layer, scratch_dir)
    table, path, values = f"{layer}.changes", f"{scratch_dir}/changes", ["store_id", "position"]

    def load(on, *staff):
        load_delivery(spark.createDataFrame(staff, "id long, store_id long, position string, extra int"), on, "id", values, table, path)

    def found():
        return sorted((tuple(r) for r in periods(spark, table, "id", values).collect()), key=repr)

    load(FIRST, (1, 1, "Cook", 0), (2, 1, None, 0), (3, 5, "B", 0), (3, 5, "A", 0), (None, 1, "x", 0))
    second = [(1, 2, "Cook", 0), (2, 1, None, 0), (4, 1, "Cook", 0)]
    load(SECOND, *second)
    load(THIRD, (1, 2, "Cook", 1), (2, 1, "Chef", 0), (3, 5, "A", 0))
    expected = [
        (1, 1, "Cook", FIRST, SECOND, False), (1, 2, "Cook", SECOND, None, True),
        (2, 1, "Chef", THIRD, None, True), (2, 1, None, FIRST, THIRD, False),
        (3, 5, "A", FIRST, SECOND, False), (3, 5, "A", THIRD, None, True),
        (4, 1, "Cook", SECOND, THIRD, False),
    ]
    assert found() == sorted(expected, key=repr)
    load(THIRD, (1, 2, "Cook", 1), (2, 1, "Chef", 0), (3, 5, "A", 0))
    assert found() == sorted(expected, key=repr)
    load(THIRD, *second)  # a corrected delivery without changes leaves no events
    assert (4, 1, "Cook", SECOND, None, True) in found() and len(found()) == 5
