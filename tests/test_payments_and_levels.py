"""Payments matched to charges, figures at all levels, audits of supporting tables, and stuck check-ins.

All rows are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import itertools
import os
import random
import tempfile
from collections import defaultdict
from decimal import Decimal

from pyspark.sql import functions as F

from clinicflow.functions.columns import percent
from clinicflow.operators import ledger
from clinicflow.operators.summaries import appointment_cube
from clinicflow.operators.supporting_audits import audit_supporting_tables
from clinicflow.plans import queries as q
from clinicflow.sources.schemas import JOB_SCHEMAS
from clinicflow.streaming import stuck_checkins
from tests.conftest import assert_same_rows

AS_OF = dt.date(2026, 3, 1)


def _pay_oldest_first(entries: list[tuple]) -> list[tuple]:
    """Pay cent by cent, one credit after the other."""
    out = []
    for patient, rows in itertools.groupby(sorted(entries), key=lambda e: e[0]):
        rows = list(rows)
        credits = [[-amount, day] for _, day, _, _, amount in rows if amount < 0]
        for _, day, bill, entry, amount in rows:
            if amount <= 0:
                continue
            left, paid_on = amount, None
            while left and credits:
                used = min(left, credits[0][0])
                left, paid_on = left - used, credits[0][1]
                credits[0][0] -= used
                if not credits[0][0]:
                    credits.pop(0)
            settled = None if left else max(day, paid_on)
            out.append((patient, bill, entry, day, amount, left, settled, max(0, ((settled or AS_OF) - day).days)))
    return out


def test_payments_settle_the_oldest_charges(spark):
    chance = random.Random(9)
    start, entries = dt.date(2025, 1, 1), []
    for bill in range(600):
        patient = chance.choice([1, 1, 1, 2, 3])  # one patient has most bills
        day = start + dt.timedelta(days=chance.randrange(400))
        amount = Decimal(chance.choice([-500, 0, 1, 2550, 99999])) / 100
        entries.append((patient, day, bill, "charge", amount))
        if chance.random() < 0.7:
            paid = Decimal(chance.choice([1, 2550, 60000, -100])) / 100
            entries.append((patient, day + dt.timedelta(days=chance.randrange(-5, 60)), bill, "payment", -paid))
    table = spark.createDataFrame(entries, "patient_id long, entry_date date, bill_id long, entry string, amount decimal(10,2)")
    got = ledger.allocate_payments(table.repartition(4), AS_OF).collect()
    assert sorted((tuple(r) for r in got), key=str) == sorted(_pay_oldest_first(entries), key=str)


def test_open_charges_add_up_to_the_balance(spark, small):
    accounts = q.patient_account_ledger(spark, small)
    last = accounts.groupBy("patient_id").agg(F.max_by("balance", F.struct("entry_date", "bill_id", "entry")).alias("balance"))
    owed = q.allocate_payments(spark, small).groupBy("patient_id").agg(F.sum("open_amount").alias("open"))
    wrong = last.join(owed, "patient_id", "left").where(F.coalesce("open", F.lit(0)) != F.greatest("balance", F.lit(0)))
    assert last.count() > 0 and wrong.count() == 0


def test_every_level_equals_its_own_query(spark):
    chance = random.Random(10)
    rows = [
        (chance.randrange(4), chance.randrange(2), f"2025-{chance.randrange(1, 13):02d}", chance.randrange(9), *chance.choice(["YNN", "NYN", "NNY", "NNN"]))
        for _ in range(300)
    ]
    facts = spark.createDataFrame(rows, "provider_key long, specialty_key long, year_month string, patient_key long, is_completed string, is_noshow string, is_cancelled string")
    cube = appointment_cube(facts)
    groups = defaultdict(list)
    for provider, specialty, month, *rest in rows:
        quarter = f"2025-Q{(int(month[5:]) + 2) // 3}"
        for member in (("provider", provider), ("specialty", specialty), ("clinic", None)):
            for period in (("month", month), ("quarter", quarter), ("all", None)):
                groups[member + period].append(rest)
    want = [
        (*key, len(found), *[sum(r[k] == "Y" for r in found) for k in (1, 2, 3)], len({r[0] for r in found}))
        for key, found in groups.items()
    ]
    assert sorted((tuple(r) for r in cube.drop("completion_rate").collect()), key=str) == sorted(want, key=str)
    rate = percent(F.col("completed_count"), F.col("total_appointments"))
    assert cube.where(F.col("completion_rate") != rate).count() == 0


def test_missing_keys_have_levels_but_missing_patients_do_not_count(spark):
    rows = [
        (1, None, "2025-01", 7), (1, None, "2025-02", 7), (1, 4, "2025-02", None), (None, 4, "2025-02", None),
        (None, 4, "2025-04", 8), (None, 4, "2025-04", 8), (2, 4, None, 7), (2, 4, "2025-04", 7),
    ]
    facts = spark.createDataFrame(rows, "provider_key long, specialty_key long, year_month string, patient_key long")
    cube = appointment_cube(facts.withColumns({c: F.lit("N") for c in ("is_completed", "is_noshow", "is_cancelled")}))
    groups = defaultdict(list)
    for provider, specialty, month, patient in rows:
        quarter = month and f"2025-Q{(int(month[5:]) + 2) // 3}"
        for member in (("provider", provider), ("specialty", specialty), ("clinic", None)):
            for period in (("month", month), ("quarter", quarter), ("all", None)):
                groups[member + period].append(patient)
    want = [(*key, len(found), len({*found} - {None})) for key, found in groups.items()]
    got = cube.select("member_level", "member_key", "period_level", "period", "total_appointments", "unique_patients")
    assert sorted(map(tuple, got.collect()), key=str) == sorted(want, key=str)


def test_patients_are_not_repeated_for_every_level(spark):
    facts = spark.createDataFrame([(1, 2, "2025-01", 3, "Y", "N", "N")], "provider_key long, specialty_key long, year_month string, patient_key long, is_completed string, is_noshow string, is_cancelled string")
    plan = appointment_cube(facts)._jdf.queryExecution().executedPlan().toString()
    repeated = [line for line in plan.splitlines() if "Expand [" in line]
    assert repeated and not any("patient_key#" in line for line in repeated)


def test_supporting_tables_are_audited(spark):
    day, stamp = dt.date(2025, 1, 2), dt.datetime(2025, 1, 2, 8, 30)
    made = {
        "diagnosis_codes": [(1, "A1", "Flu", None, "Y", None), (2, " A1", " ", "x" * 101, "y", None)],
        "provider_schedules": [(1, 7, 8, "09:00", "08:00", None, None, None), (1, 9, 1, "08:00", "09:00:00", None, "N", None)],
        "appointment_status_history": [(5, None, "COMPLETED", stamp, None, None), (6, None, "", None, None, None)] * 2,
        "claims": [(1, 3, 4, "C1", day, Decimal(5), None, Decimal(6), None, "PAID", None, None),
                   (2, 8, None, "C2", day, Decimal(-1), None, None, None, "paid ", None, None)],
    }
    tables = {name: spark.createDataFrame(rows, JOB_SCHEMAS[name]) for name, rows in made.items()}
    parents = {
        "visit_diagnoses": spark.createDataFrame([(9, 1), (9, 3), (9, None)], "visit_id long, diagnosis_id long"),
        "appointments": spark.createDataFrame([(5,)], "appointment_id long"), "bills": spark.createDataFrame([(3,)], "bill_id long"),
        "insurance_plans": spark.createDataFrame([(4,)], "insurance_id long"), "providers": spark.createDataFrame([(7,)], "provider_id long"),
    }
    got = {(r.table_name, r.rule, r.row_key) for r in audit_supporting_tables(tables | parents).collect()}
    assert got == {
        ("diagnosis_codes", "required:diagnosis_name", "2"), ("diagnosis_codes", "unique:icd10_code", "1"),
        ("diagnosis_codes", "unique:icd10_code", "2"), ("diagnosis_codes", "check:flag", "2"), ("diagnosis_codes", "size:category", "2"),
        ("provider_schedules", "unique:schedule_id", "1"), ("provider_schedules", "ref:provider_id", "1"),
        ("provider_schedules", "check:day", "1"), ("provider_schedules", "check:slot_order", "1"), ("provider_schedules", "size:end_time", "1"),
        ("appointment_status_history", "required:new_status", "6||"), ("appointment_status_history", "ref:appointment_id", "6||"),
        ("claims", "check:paid_cap", "1"), ("claims", "required:insurance_id", "2"), ("claims", "ref:bill_id", "2"),
        ("claims", "check:claim_amounts", "2"), ("claims", "check:claim_status", "2"),
        ("visit_diagnoses", "ref:diagnosis_id", "9|3"),
    }


def test_audits_send_no_growing_table_to_every_task(spark):
    tables = {
        name: spark.createDataFrame([tuple(1 if f.name.endswith("_id") else None for f in schema)], schema)
        for name, schema in JOB_SCHEMAS.items()
    }
    parents = {"appointments": "appointment_id", "bills": "bill_id", "insurance_plans": "insurance_id", "providers": "provider_id"}
    tables |= {name: spark.createDataFrame([(1,)], f"{key} long") for name, key in parents.items()}
    tables["visit_diagnoses"] = spark.createDataFrame([(1, 1)], "visit_id long, diagnosis_id long")
    plan = audit_supporting_tables(tables)._jdf.queryExecution().executedPlan().toString()
    for column in ("appointment_id", "bill_id", "_value"):
        assert f"SortMergeJoin [{column}#" in plan and f"BroadcastHashJoin [{column}#" not in plan


def test_stuck_checkins_survive_restarts_and_late_events(spark):
    chance, start = random.Random(11), dt.datetime(2025, 1, 1, 8)
    events = [
        (chance.randrange(60), None, chance.choice(["CHECKED_IN", "checked_in ", "COMPLETED", "NO_SHOW", "CONFIRMED"]),
         start + dt.timedelta(minutes=30 * chance.randrange(40)), None, None)
        for _ in range(220)
    ]
    want, end = [], max(e[3] for e in events)
    for appointment in range(60):
        own = [(e[2].strip().upper(), e[3]) for e in events if e[0] == appointment]
        arrivals = [t for status, t in own if status == "CHECKED_IN"]
        if arrivals:
            first, due = min(arrivals), min(arrivals) + dt.timedelta(hours=2)
            if due < end and not any(s in stuck_checkins.CLOSED and first <= t <= due for s, t in own):
                want.append((appointment, first, due))
    assert want

    scratch = tempfile.mkdtemp(prefix="checkins-")
    log, out, progress = (os.path.join(scratch, name) for name in ("log", "out", "progress"))
    for part in range(4):  # the stream is stopped and started again for each part
        rows = events[part::4] + events[:5]
        spark.createDataFrame(rows, JOB_SCHEMAS["appointment_status_history"]).coalesce(1).write.mode("append").parquet(log)
        stuck_checkins.watch_checkins(stuck_checkins.read_status_log(spark, log), out, progress).awaitTermination()
    assert_same_rows(stuck_checkins.read_stuck_checkins(spark, out).collect(), want)
