"""Warehouse load laws and report validation."""

from __future__ import annotations

import re
import tempfile

import pytest
from pyspark.sql import functions as F

from clinicflow.plans import kpi, queries as q
from clinicflow.plans.star import build_star
from clinicflow.plans.warehouse import TableStore, load_warehouse, merge_appointments
from clinicflow.sources.reader import latest_appointments


@pytest.fixture(scope="module")
def loaded(spark, small):
    root = tempfile.mkdtemp(prefix="star-")
    s = q.sources(spark, small)
    first = {r.table_name: r.rows_inserted for r in load_warehouse(spark, s, root, "FULL", "2026-03-01").collect()}
    return root, s, first


def test_full_load_counts_match_star(spark, loaded):
    root, s, first = loaded
    star = build_star(s, "2026-03-01")
    assert first["fact_appointments"] == star.fact_appointments.count()
    assert first["fact_bills_monthly"] == star.fact_bills_monthly.count()
    assert first["dim_patient"] == s.patients.count()


def test_incremental_rerun_adds_nothing(spark, loaded):
    root, s, _ = loaded
    store = TableStore(spark, root)
    before = {t: store.read(t).count() for t in ("dim_patient", "fact_appointments", "fact_bills_monthly")}
    again = load_warehouse(spark, s, root, "INCREMENTAL", "2026-03-01").collect()
    assert all(r.rows_inserted == 0 for r in again if r.step <= 9)
    after = {t: store.read(t).count() for t in before}
    assert before == after


def test_incremental_versions_changed_patients(spark, loaded):
    root, s, _ = loaded
    moved = s.replace(patients=s.patients.withColumn(
        "city", F.when(F.col("patient_id") % 5 == 0, F.lit("Elsewhere")).otherwise(F.col("city"))))
    out = {r.table_name: r.rows_inserted for r in load_warehouse(spark, moved, root, "INCREMENTAL", "2026-04-01").collect()}
    changed = s.patients.where((F.col("patient_id") % 5 == 0)
                               & ~F.col("city").eqNullSafe(F.lit("Elsewhere"))).count()
    assert out["dim_patient"] == changed
    dim = TableStore(spark, root).read("dim_patient")
    assert dim.where("current_flag = 'Y'").groupBy("patient_id").count().where("count > 1").count() == 0
    keys = [r[0] for r in dim.select("patient_key").collect()]
    assert len(keys) == len(set(keys)) and max(keys) == len(keys)


def test_unknown_mode_and_bad_month_fail(spark, small):
    s = q.sources(spark, small)
    with pytest.raises(ValueError):
        load_warehouse(spark, s, tempfile.mkdtemp(), "full", "2026-03-01")
    star = build_star(s, "2026-03-01")
    for month, segment in (("2025-13", "ALL"), ("2025-12", "NOPE"), ("1990-01", "ALL")):
        with pytest.raises(ValueError):
            kpi.kpi_report(star, s, month, segment)


def test_report_equals_its_parts(spark, small):
    s = q.sources(spark, small)
    star = build_star(s, "2026-03-01")
    report = kpi.kpi_report(star, s, "2025-12", "ALL").first().asDict()
    volume = kpi.appointment_volume(star, "2025-12").first()
    trend = kpi.revenue_trend(star, "2025-12").first()
    assert report["total_appointments"] == volume.total_appointments
    assert report["revenue_trend_pct"] == trend.revenue_trend_pct
    assert report["quality_verdict"] in ("GOOD", "ISSUES")


def test_month_filters_prune_stored_partitions(spark, loaded):
    root, s, _ = loaded
    star = TableStore(spark, root).read_star()
    plan = kpi.appointment_volume(star, "2025-12", "ALL")._jdf.queryExecution().executedPlan().toString()
    # The month and the one before, which trends need, and no other partition.
    assert re.search(r"PartitionFilters: \[year_month#\d+ IN \(2025-12,2025-11\)\]", plan)
    assert "ReadSchema: struct<is_completed:string,is_noshow:string,is_cancelled:string>" in plan
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan


def _star_rows(spark, root):
    return {name: sorted(map(str, df.collect())) for name, df in TableStore(spark, root).tables().items()}


@pytest.mark.parametrize("mode", ["FULL", "INCREMENTAL"])
def test_stopped_load_changes_nothing_and_can_run_again(spark, small, mode, monkeypatch, tmp_path):
    s = q.sources(spark, small)
    half = s.replace(
        patients=s.patients.where("patient_id % 3 > 0"), bills=s.bills.where("bill_date < '2025-07-01'"),
        appointments=s.appointments.where("appointment_date < '2025-07-01'"))
    stopped, whole = str(tmp_path / "stopped"), str(tmp_path / "whole")
    for root in (stopped, whole):
        load_warehouse(spark, half, root, "FULL", "2025-07-01")
    before = _star_rows(spark, stopped)

    write, calls = TableStore.write, []

    def write_some(self, table, df, add=False):
        if len(calls) == 8:  # among the facts
            raise RuntimeError("stopped")
        calls.append(table)
        return write(self, table, df, add)

    with monkeypatch.context() as patch:
        patch.setattr(TableStore, "write", write_some)
        with pytest.raises(RuntimeError, match="stopped"):
            load_warehouse(spark, s, stopped, mode, "2026-03-01")
    assert _star_rows(spark, stopped) == before
    load_warehouse(spark, s, stopped, mode, "2026-03-01")
    load_warehouse(spark, s, whole, mode, "2026-03-01")
    assert _star_rows(spark, stopped) == _star_rows(spark, whole)
    assert len(TableStore(spark, stopped).superseded()) > len(TableStore(spark, whole).superseded())


def test_load_without_any_facts(spark, small, tmp_path):
    s = q.sources(spark, small)
    empty = s.replace(visits=s.visits.limit(0), bills=s.bills.limit(0))
    root = str(tmp_path)
    counts = {r.table_name: r.rows_inserted for r in load_warehouse(spark, empty, root, "FULL", "2026-03-01").collect()}
    assert counts["fact_visits"] == counts["fact_bills_monthly"] == 0
    again = {r.table_name: r.rows_inserted for r in load_warehouse(spark, s, root, "INCREMENTAL", "2026-03-01").collect()}
    assert again["fact_visits"] > 0 and again["fact_bills_monthly"] > 0


def test_merging_late_and_repeated_batches(spark, small, tmp_path):
    feed = q.raw_sources(spark, small).appointments
    early, late = feed.where("month(updated_date) % 2 = 0"), feed.where("month(updated_date) % 2 = 1 OR updated_date IS NULL")
    for batch in (late, early, late):
        stored = merge_appointments(spark, batch, str(tmp_path))
    assert sorted(map(str, stored.collect())) == sorted(map(str, latest_appointments(feed).collect()))


def test_narrow_versions_are_those_of_the_whole_rows(spark, data_root):
    feed = q.raw_sources(spark, f"{data_root}/odd").appointments
    for columns in (["appointment_id", "status"], ["appointment_id", "patient_id", "end_time"], ["notes", "appointment_id"]):
        narrow, whole = latest_appointments(feed, *columns), latest_appointments(feed).select(*columns)
        assert sorted(map(str, narrow.collect())) == sorted(map(str, whole.collect()))


def test_unused_notes_are_not_read(spark, small):
    plan = q.orphaned_appointments(spark, small)._jdf.queryExecution().executedPlan().toString()
    assert "appointment_id" in plan and "notes" not in plan


def test_star_tables_are_built_on_first_use(spark, small):
    star = build_star(q.sources(spark, small), "2026-03-01")
    kpi.appointment_volume(star, "2025-12").collect()
    assert "fact_appointments" in vars(star) and "fact_bills_monthly" not in vars(star)


def test_rows_in_order_of_months_are_written_from_where_they_lie(spark, tmp_path):
    rows = spark.range(1, 101).selectExpr("id AS bill_key", "IF(id <= 50, '2025-01', '2025-02') AS year_month")
    store = TableStore(spark, str(tmp_path))
    stored = store.write_by_month("fact_bills_monthly", rows.repartitionByRange(4, "bill_key"))
    files = stored.groupBy(F.input_file_name()).agg(F.min("bill_key").alias("first"), F.max("bill_key").alias("last"), F.count("*").alias("n"))
    found = sorted((r["first"], r["last"], r["n"]) for r in files.collect())
    # Each of the 4 tasks wrote its own keys, once for each month it holds.
    assert 4 <= len(found) <= 5 and all(last - first + 1 == n for first, last, n in found)
    assert sorted(map(tuple, stored.collect())) == sorted(map(tuple, rows.collect()))


def test_visits_are_moved_once_for_patients_and_their_plans(spark, small):
    broadcast = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        plan = build_star(q.sources(spark, small), "2026-03-01").fact_visits._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast)
    # Visits, patients, policies and the plans found for them.
    assert plan.count("Exchange hashpartitioning(patient_id#") == 4
