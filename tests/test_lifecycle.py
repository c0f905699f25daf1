"""Appointment feed operators against brute-force versions on small rows."""

from __future__ import annotations

import datetime as dt
import itertools
import random

from clinicflow.operators import lifecycle

COLS = ("appointment_id bigint, patient_id bigint, provider_id bigint, service_id bigint, appointment_date date, "
        "start_time timestamp_ntz, end_time timestamp_ntz, status string, reason_for_visit string, notes string, "
        "created_date timestamp_ntz, updated_date timestamp_ntz")


def _row(aid, provider, start, minutes, status="CONFIRMED", updated=None):
    end = start + dt.timedelta(minutes=minutes)
    stamp = updated or dt.datetime(2024, 1, 1)
    return (aid, 1, provider, 1, start.date(), start, end, status, None, None, stamp, stamp)


def _brute_overlaps(rows):
    live = [r for r in rows if (r[7] or "").strip().upper() != "CANCELLED" and r[6] > r[5]]
    pairs = {}
    for a, b in itertools.combinations(live, 2):
        if a[2] == b[2] and a[5] < b[6] and b[5] < a[6]:
            pairs.setdefault(a[2], set()).add((a[0], b[0]))
    out = {}
    for p, ps in pairs.items():
        out[p] = (len(ps), len({x for pair in ps for x in pair}))
    return out


def test_overlaps_match_brute_force(spark):
    rng = random.Random(5)
    base = dt.datetime(2024, 5, 6, 8, 0)
    rows = []
    for aid in range(1, 160):
        start = base + dt.timedelta(minutes=15 * rng.randrange(0, 200))
        minutes = rng.choice([0, -15, 15, 30, 45, 90, 600])   # empty, reversed and cross-midnight odd rows
        status = rng.choice(["CONFIRMED", "CANCELLED", " cancelled ", None, "COMPLETED"])
        rows.append(_row(aid, rng.choice([1, 2, 3]), start, minutes, status))
    df = spark.createDataFrame(rows, COLS)
    got = {r.provider_id: (r.overlapping_pairs, r.appointments_involved)
           for r in lifecycle.overlapping_appointments(df).collect()}
    assert got == _brute_overlaps(rows)


def test_invalid_transitions(spark):
    t = dt.datetime(2024, 1, 1)
    rows = [
        _row(1, 1, t, 30, "SCHEDULED", t), _row(1, 1, t, 30, "CONFIRMED", t + dt.timedelta(hours=1)),
        _row(1, 1, t, 30, "COMPLETED", t + dt.timedelta(hours=2)),          # skips CHECKED_IN
        _row(2, 1, t, 30, "CONFIRMED", t), _row(2, 1, t, 30, "no_show ", t + dt.timedelta(hours=1)),
        _row(3, 1, t, 30, None, t), _row(3, 1, t, 30, "CANCELLED", t + dt.timedelta(hours=1)),
        _row(4, 1, t, 30, "SCHEDULED", t), _row(4, 1, t, 30, "SCHEDULED", t),   # exact repeat
    ]
    got = sorted((r.appointment_id, r.from_status, r.to_status)
                 for r in lifecycle.invalid_transitions(spark.createDataFrame(rows, COLS)).collect())
    assert got == [(1, "CONFIRMED", "COMPLETED"), (3, None, "CANCELLED")]


def test_merge_current_is_order_free(spark):
    t = dt.datetime(2024, 1, 1)
    old = _row(1, 1, t, 30, "SCHEDULED", t)
    new = _row(1, 1, t, 30, "CONFIRMED", t + dt.timedelta(days=1))
    a = spark.createDataFrame([new], COLS)
    b = spark.createDataFrame([old], COLS)
    once = lifecycle.merge_current(a, b).collect()
    twice = lifecycle.merge_current(lifecycle.merge_current(b, a), b).collect()
    assert [r.status for r in once] == ["CONFIRMED"] == [r.status for r in twice]
