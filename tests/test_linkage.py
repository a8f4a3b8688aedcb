"""Linking made-up customer records with misspelt names and missing contact data."""

from __future__ import annotations

import random

import numpy as np

from loomline.plans.linkage import learn_weights, link_records

SCHEMA = "record_id string, name string, email string, telephone string, city string, gender string, date_of_birth date, job_title string"


def people(n, seed=1):
    import datetime as dt

    rng = random.Random(seed)
    syllables = ["an", "bel", "cor", "din", "eva", "fre", "gus", "hol", "iri", "jon"]
    for i in range(n):
        name = "".join(rng.choices(syllables, k=3)).title() + " " + "".join(rng.choices(syllables, k=3)).title()
        born = dt.date(1960, 1, 1) + dt.timedelta(rng.randint(0, 15_000))
        yield (f"A{i}", name, f"{i}@x.org", f"+1 555 {i:05d}", rng.choice("XYZ"), rng.choice("MF"), born, rng.choice(["Cook", "N/A"]))


def test_damaged_copies_are_linked_and_households_are_not(spark):
    rows = list(people(400))
    copies = []
    for i, (_, name, _, phone, _, gender, born, job) in enumerate(rows[:120]):
        swapped = name[0] + name[2] + name[1] + name[3:]
        copies.append((f"B{i}", swapped, None, phone if i % 2 else None, None, gender, None if i % 2 else born, job))
    # Another person with the same address or telephone, and records with nothing to compare.
    others = [(f"C{i}", *row[1:2], rows[i][2], rows[i][3], *row[4:]) for i, row in enumerate(people(60, seed=2))]
    nothing = [("D1", None, None, None, None, None, None, None), ("D2", "", "", "", "", "", None, ""), (None, *rows[0][1:])]
    found = link_records(spark.createDataFrame(rows + copies + others + nothing, SCHEMA).repartition(3)).collect()
    assert all(r.record_a < r.record_b and 0.5 <= r.match_probability <= 1 for r in found)
    assert {(r.record_a, r.record_b) for r in found} == {(f"A{i}", f"B{i}") for i in range(120)}


def test_no_records(spark):
    assert link_records(spark.createDataFrame([], SCHEMA)).collect() == []


def test_weights_tell_two_kinds_of_pairs_apart():
    rng = np.random.default_rng(5)
    same = rng.random(4000) < 0.3
    levels = np.where(rng.random((4000, 7)) < np.where(same, 0.9, 0.15)[:, None], 2, 0)
    levels[rng.random((4000, 7)) < 0.2] = -1
    patterns, place, counts = np.unique(levels, axis=0, return_inverse=True, return_counts=True)
    judged = learn_weights(patterns, counts.astype(float))[place.ravel()] >= 0.5
    assert (judged == same).mean() > 0.97
