"""Stock alerts from streams, against a day-by-day count of what is left."""

from __future__ import annotations

import datetime as dt
import random

from loomline.jobs.layout import Layout
from loomline.streaming import stock
from loomline.streaming.transactions import run_to_end

LINES = "store_id long, product_id long, transaction_date date, quantity long"
COUNTS = "store_id long, product_id long, snapshot_date date, units_on_hand long"


def day(n):
    return dt.date(2024, 1, 1) + dt.timedelta(n)


def plain(lines, counts, last=day(400)):
    held = {}
    for s, p, d, units in counts:
        if None not in (s, p, d, units):
            days = held.setdefault((s, p), {})
            days[d] = max(units, days.get(d, units))
    found = []
    for (s, p), days in held.items():
        for d, units in days.items():
            until = min((other for other in days if other > d), default=last)
            left, today = units, d + dt.timedelta(1)
            while units > 0 and today <= until:
                left -= sum(q or 0 for s2, p2, d2, q in lines if (s2, p2, d2) == (s, p, today))
                if left <= 0:
                    found.append((s, p, d, units, today, left))
                    break
                today += dt.timedelta(1)
    return sorted(found)


def test_late_lines_and_counts_correct_alerts(spark, scratch_dir):
    rng = random.Random(8)
    lines = [(rng.randint(1, 2), rng.randint(1, 4), day(rng.randint(0, 200)), rng.choice([1, 1, 2, 4, -3, None])) for _ in range(500)]
    lines += [(1, 1, None, 500), lines[0], lines[0]]
    counts = [(rng.randint(1, 3), rng.randint(1, 4), day(rng.randint(0, 210)), rng.choice([0, -2, 5, 9, 20])) for _ in range(60)]
    counts += [(1, 1, None, 1), (None, 1, day(3), 1), (1, 1, day(3), None), (1, 2, day(40), 6), (1, 2, day(40), 8)]
    rng.shuffle(lines)
    rng.shuffle(counts)
    name = f"alerts_{abs(hash(scratch_dir)) % 10**8}"
    layout = Layout(root=f"{scratch_dir}/warehouse", bronze=f"{name}_b", silver=f"{name}_s", gold=f"{name}_g")

    def arrive(new_lines, new_counts):
        spark.createDataFrame(new_lines, LINES).coalesce(2).write.mode("append").parquet(f"{scratch_dir}/lines")
        spark.createDataFrame(new_counts, COUNTS).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/counts")

    def found():
        streams = [
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1).parquet(f"{scratch_dir}/{kind}")
            for kind, schema in (("lines", LINES), ("counts", COUNTS))
        ]
        run_to_end(lambda: stock.watch_stock(spark, *streams, layout, f"{scratch_dir}/checkpoint"))
        return sorted(tuple(r) for r in stock.current_alerts(spark, layout).collect())

    arrive(lines[:300], counts[:30])
    early = found()
    assert early == plain(lines[:300], counts[:30])
    arrive(lines[300:], counts[30:])
    whole = plain(lines, counts)
    assert found() == whole and len(whole) > 10 and set(early) - set(whole)
    # Started again without news, and with a batch that a stop made it repeat.
    assert found() == whole
    moves = spark.table(layout.table(layout.gold, stock.MOVES))
    last = moves.agg({"batch": "max"}).head()[0]
    stock.judge_batch(moves.where(moves.batch == last).drop("batch").checkpoint(), last, layout)
    assert sorted(tuple(r) for r in stock.current_alerts(spark, layout).collect()) == whole
