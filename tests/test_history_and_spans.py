"""Histories that don't depend on the order of loading, bitmaps of patients, and document structures.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import json
import random
import tempfile

import pytest

from clinicflow.operators.distinct_patients import merge_bitmaps, month_bitmaps, unique_patients_by_span
from clinicflow.operators.history import load_extract, versions
from clinicflow.plans.warehouse import load_patient_extract
from clinicflow.sources.schemas import SOURCE_SCHEMAS

DAYS = [dt.date(2024, month, 1) for month in (1, 4, 7, 10)]
OPEN = dt.date(9999, 12, 31)


def _load(spark, extracts: dict[dt.date, list[tuple]], order: list[dt.date]) -> list[tuple]:
    history, loaded = None, set()
    for day in order:
        extract = spark.createDataFrame(extracts[day], "patient_id long, is_active string, city string")
        following = min((d for d in loaded if d > day), default=None)
        history = load_extract(history, extract, "patient_id", ["is_active", "city"], day, following)
        loaded.add(day)
    return [tuple(r) for r in versions(history, "patient_id").orderBy("patient_id", "effective_from").collect()]


def _expected(extracts: dict[dt.date, list[tuple]]) -> list[tuple]:
    """Runs of equal values over the extracts that hold a patient."""
    out = []
    for patient in sorted({row[0] for rows in extracts.values() for row in rows}):
        seen = [(day, row[1:]) for day in DAYS for row in extracts[day] if row[0] == patient]
        runs = [seen[0], *[b for a, b in itertools.pairwise(seen) if a[1] != b[1]]]
        ends = [day - dt.timedelta(days=1) for day, _ in runs[1:]] + [OPEN]
        out += [(patient, *values, day, end, "Y" if end == OPEN else "N") for (day, values), end in zip(runs, ends)]
    return out


@pytest.mark.parametrize("order", [(0, 1, 2, 3), (3, 2, 1, 0), (2, 0, 3, 1), (1, 3, 1, 0, 2, 2)])
def test_history_is_the_same_in_any_order(spark, order):
    chance = random.Random(6)
    extracts = {
        day: [(p, "Y", chance.choice(["Bay", "Hill", None])) for p in range(40) if chance.random() < 0.8] for day in DAYS
    }
    assert _load(spark, extracts, [DAYS[k] for k in order]) == _expected(extracts)


def test_a_late_extract_splits_and_a_repeat_rejoins(spark):
    root = tempfile.mkdtemp(prefix="history-")
    schema = SOURCE_SCHEMAS["patients"]

    def load(day: int, city: str) -> list[tuple]:
        row = {name: None for name in schema.names} | {"patient_id": 7, "is_active": "Y ", "city": city}
        found = load_patient_extract(spark, spark.createDataFrame([row], schema), root, DAYS[day])
        return [(r.is_active, r.city, r.effective_from, r.current_flag) for r in found.orderBy("effective_from").collect()]

    load(0, "Bay")
    assert load(2, " Bay") == [("Y", "Bay", DAYS[0], "Y")]
    assert load(1, "Hill") == [("Y", "Bay", DAYS[0], "N"), ("Y", "Hill", DAYS[1], "N"), ("Y", "Bay", DAYS[2], "Y")]
    assert load(1, "Bay") == [("Y", "Bay", DAYS[0], "Y")]


def test_spans_count_each_patient_once(spark):
    chance = random.Random(7)
    rows = [(k, chance.choice([3, 40_000, 40_001, 100_000_000 + chance.randrange(50)]), chance.randrange(300)) for k in range(400)]
    start = dt.date(2024, 1, 1)
    visits = spark.createDataFrame([(p, start + dt.timedelta(days=d)) for _, p, d in rows], "patient_id long, visit_date date")
    none = spark.createDataFrame([], SOURCE_SCHEMAS["appointments"])
    early, late = visits.where("visit_date < '2024-05-10'"), visits.where("visit_date >= '2024-04-20'")
    stored = merge_bitmaps(month_bitmaps(none, early), month_bitmaps(none, late))

    months = {}
    for _, patient, day in rows:
        months.setdefault((start + dt.timedelta(days=day)).isoformat()[:7], set()).add(patient)
    want = [
        (a, b, 0, len(set().union(*[months[m] for m in months if a <= m <= b])))
        for a, b in itertools.combinations_with_replacement(sorted(months), 2)
    ]
    assert sorted(tuple(r) for r in unique_patients_by_span(stored).collect()) == want
