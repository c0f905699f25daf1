"""Dense keys and slowly changing dimensions on small hand-built rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinicflow.operators import dimensions as dims
from clinicflow.operators.keys import assign_keys
from clinicflow.operators.scd import scd1, version_at


def test_keys_are_dense_ordered_and_continue(spark):
    ids = [17, 3, 99, 42, 5, 8, 1000, 2, 64, 31]
    df = spark.createDataFrame([(i, f"n{i}") for i in ids], "id bigint, name string").repartition(3)
    keyed = assign_keys(df, ["id"], "k", base=40, partitions=4)
    got = sorted((r["id"], r["k"]) for r in keyed.collect())
    assert got == [(i, 41 + n) for n, i in enumerate(sorted(ids))]


def _patients(spark, rows):
    return spark.createDataFrame(rows, "patient_id bigint, first_name string, last_name string, "
                                       "date_of_birth date, gender string, city string, state string, is_active string")


def test_scd2_versions_over_three_loads(spark):
    born = dt.date(1980, 1, 1)
    load1 = _patients(spark, [(1, "Ann", "Lee", born, "F", "Oslo", "S", "Y"),
                              (2, "Bo", None, born, "M", None, "S", "Y"),
                              (3, "Cy", "Ng", born, "M", "Rome", "S", "Y")])
    d1, _ = dims.dim_patient(load1, None, "2024-01-01")
    # Patient 1 moves, patient 2 gains a city, patient 3 vanishes, only a name changes for none.
    load2 = _patients(spark, [(1, "Ann", "Lee", born, "F", "Bergen", "S", "Y"),
                              (2, "Bob", None, born, "M", "Paris", "S", "Y")])
    d2, inserted2 = dims.dim_patient(load2, d1, "2025-01-01")
    load3 = _patients(spark, [(1, "Ann", "Lee", born, "F", "Oslo", "S", "Y"),
                              (2, "Bob", None, born, "M", "Paris", "S", "Y")])
    d3, _ = dims.dim_patient(load3, d2, "2026-01-01")
    rows = {(r.patient_key): r for r in d3.collect()}
    assert inserted2.count() == 2
    by_id = {}
    for r in rows.values():
        by_id.setdefault(r.patient_id, []).append(r)
    assert len(by_id[1]) == 3 and sum(r.current_flag == "Y" for r in by_id[1]) == 1
    closed = sorted((r.effective_from, r.effective_to) for r in by_id[1] if r.current_flag == "N")
    assert closed == [(dt.date(2024, 1, 1), dt.date(2024, 12, 31)), (dt.date(2025, 1, 1), dt.date(2025, 12, 31))]
    assert len(by_id[2]) == 2
    assert [r.current_flag for r in by_id[3]] == ["Y"]
    assert sorted(rows) == [1, 2, 3, 4, 5, 6]
    # The closed version keeps the old name; the new one takes the source's.
    assert {(r.current_flag, r.patient_name) for r in by_id[2]} == {("N", "Bo"), ("Y", "Bob")}


def test_age_group_boundaries(spark):
    as_of = dt.date(2026, 3, 1)
    df = spark.createDataFrame([(as_of - dt.timedelta(days=7304),), (as_of - dt.timedelta(days=7305),)], "dob date")
    got = [r[0] for r in df.select(dims.age_group(F.col("dob"), as_of)).collect()]
    assert got == ["Under 20", "20-39"]


def test_scd1_overwrites_in_place_and_appends(spark):
    cols = ["insurance_id", "plan_name"]
    existing = spark.createDataFrame([(1, 10, "old"), (2, 20, "keep")], "insurance_key bigint, insurance_id bigint, plan_name string")
    source = spark.createDataFrame([(10, "new"), (30, "added")], "insurance_id bigint, plan_name string")
    dim, inserted = scd1(source, existing, "insurance_id", "insurance_key", cols)
    assert sorted(tuple(r) for r in dim.collect()) == [(1, 10, "new"), (2, 20, "keep"), (3, 30, "added")]


def test_version_at_skips_empty_ranges(spark):
    dim = spark.createDataFrame(
        [(1, 7, "A", dt.date(2024, 1, 1), dt.date(2024, 5, 31)),
         (2, 7, "B", dt.date(2024, 6, 1), dt.date(2024, 5, 31)),
         (3, 7, "C", dt.date(2024, 6, 1), dt.date(9999, 12, 31))],
        "patient_key bigint, patient_id bigint, city string, effective_from date, effective_to date")
    facts = spark.createDataFrame([(100, 7, dt.date(2024, 6, 1)), (101, 7, dt.date(2023, 1, 1))],
                                  "appointment_id bigint, patient_id bigint, appointment_date date")
    got = sorted(tuple(r) for r in version_at(facts, dim, "patient_id", "appointment_date", "patient_key", ["city"]).collect())
    assert got == [(100, 7, dt.date(2024, 6, 1), 3, "C"), (101, 7, dt.date(2023, 1, 1), None, None)]
