"""A star brought up to date equals one loaded in full, however the changes arrive."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from clinicflow.operators.changes import row_changes
from clinicflow.plans import queries as q
from clinicflow.plans.star import SUMMARY_TABLES, build_star, build_summaries
from clinicflow.plans.sync import _Changed, _changed_appointments, _changed_billing, _changed_visits, sync_warehouse
from clinicflow.plans.warehouse import TableStore, load_warehouse
from tests.conftest import canonical_rows

KEYS = {
    "fact_appointments": ["appointment_id"], "fact_visits": ["visit_id"], "fact_bills_monthly": ["patient_key", "year_month"],
    "provider_specialty_summary": ["provider_key", "specialty_key"], "monthly_visit_summary": ["year_month"],
    "insurance_summary": ["insurance_key"],
}


def _star(sources) -> dict[str, dict]:
    """Facts and summaries of a full load, by key."""
    star = build_star(sources, "2026-03-01")
    names = [*[name for name in KEYS if name.startswith("fact")], "dim_provider"]
    return _by_key({name: getattr(star, name) for name in names} | build_summaries(star))


def _by_key(tables) -> dict[str, dict]:
    """Rows by key; a provider's versions count as the provider, as later versions get keys of their own."""
    providers = {r.provider_key: r.provider_id for r in tables["dim_provider"].collect()}
    out = {}
    for name, key in KEYS.items():
        rows = [{k: v for k, v in r.asDict().items() if k != "bill_key"} for r in tables[name].collect()]
        for row in rows:
            if "provider_key" in row:
                row["provider_key"] = providers[row["provider_key"]]
        out[name] = {tuple(r[k] for k in key): r for r in rows}
        assert len(out[name]) == len(rows)
    return out


def _differences(before: dict[str, dict], after: dict[str, dict]) -> list[tuple]:
    found = []
    for name, old in before.items():
        new = after[name]
        for key in old.keys() | new.keys():
            if old.get(key) != new.get(key):
                change = "insert" if key not in old else "delete" if key not in new else "update"
                found.append((name, change))
    return sorted(found)


def _changed(sources):
    """Made-up changes: bookings closed, moved or gone, late and cancelled bills, lost visit lines, a provider who moved on."""
    some = F.col("appointment_id") % 10
    appointments = sources.appointments.where(some != 1).withColumn(
        "status", F.when(some == 2, "NO_SHOW").when(some == 3, "LOST").otherwise(F.col("status"))
    ).withColumn("appointment_date", F.when(some == 4, F.date_sub("appointment_date", 40)).otherwise(F.col("appointment_date")))
    return sources.replace(
        appointments=appointments,
        visits=sources.visits.where("visit_id % 7 <> 0"),
        visit_services=sources.visit_services.where("visit_id % 5 <> 0"),
        bills=sources.bills.where("bill_id % 6 <> 0"),
        providers=sources.providers.withColumn(
            "specialty_id", F.when(F.col("provider_id") == sources.providers.agg(F.max("provider_id")).first()[0], F.lit(101))
            .otherwise(F.col("specialty_id")).cast("bigint")),
    )


@pytest.fixture(scope="module")
def sources(spark, small):
    return q.sources(spark, small)


def test_changes_reach_facts_and_summaries(spark, sources):
    root = tempfile.mkdtemp(prefix="sync-")
    other = _changed(sources)
    first, second = _star(other), _star(sources)
    assert sync_warehouse(spark, other, root).count() == 0
    assert _by_key(TableStore(spark, root).tables()) == first

    report = sync_warehouse(spark, sources, root).collect()
    assert _by_key(TableStore(spark, root).tables()) == second
    assert sorted((r.table_name, r.change) for r in report) == _differences(first, second)
    assert len({(r.table_name, r.row_key) for r in report}) == len(report)
    assert sync_warehouse(spark, sources, root).count() == 0

    # Back again in two steps: rows go, and sums are taken back.
    sync_warehouse(spark, other.replace(appointments=sources.appointments), root)
    sync_warehouse(spark, other, root)
    assert _by_key(TableStore(spark, root).tables()) == first


def test_a_star_without_digests_is_compared_in_full(spark, sources):
    root = tempfile.mkdtemp(prefix="sync-")
    earlier = sources.replace(visits=sources.visits.where("visit_id % 2 = 0"))
    load_warehouse(spark, earlier, root)
    report = sync_warehouse(spark, sources, root).collect()
    assert {r.table_name for r in report} == {"fact_visits", "monthly_visit_summary"}
    stored, wanted = TableStore(spark, root).tables(), build_summaries(build_star(sources, "2026-03-01"))
    for name in SUMMARY_TABLES:
        assert canonical_rows(stored[name].collect()) == canonical_rows(wanted[name].collect())


def test_other_months_keep_their_files(spark, sources):
    root = tempfile.mkdtemp(prefix="sync-")
    sync_warehouse(spark, sources, root)
    before = set(TableStore(spark, root).read("fact_visits").inputFiles())
    late = sources.visits.where("visit_date >= '2025-12-01' AND visit_date < '2026-01-01'").limit(3)
    sync_warehouse(spark, sources.replace(visits=sources.visits.join(late.select("visit_id"), "visit_id", "left_anti")), root)
    after = set(TableStore(spark, root).read("fact_visits").inputFiles())
    assert all("year_month=2025-12" in f for f in before ^ after) and before & after


def test_changed_billing_is_built_once(spark, sources):
    root = tempfile.mkdtemp(prefix="star-")
    sync_warehouse(spark, sources, root)
    loaded = TableStore(spark, root).tables()
    changed = _Changed(spark.createDataFrame([("bills", 0)], "table_name string, id_range long"))
    found = _changed_billing(sources, loaded, loaded["fact_bills_monthly"], loaded["dim_patient"], changed)
    # Numbering new rows has built the months already: comparing them doesn't read the bills again.
    assert not [path for path in found.inputFiles() if "/bills.parquet" in path]
    assert found.count() == 0


def test_changed_ranges_are_read_without_a_list_of_ids(spark, sources):
    root = tempfile.mkdtemp(prefix="star-")
    sync_warehouse(spark, sources, root)
    loaded = TableStore(spark, root).tables()
    changed = _Changed(spark.createDataFrame([("appointments", 0), ("visits", 0)], "table_name string, id_range long"))
    for build, fact, key in ((_changed_appointments, "fact_appointments", "appointment_id"), (_changed_visits, "fact_visits", "visit_id")):
        found = build(sources, loaded, loaded[fact], changed)
        # Ids from a list would come from a stored result, not from the tables.
        assert f"Scan ExistingRDD[{key}#" not in found._jdf.queryExecution().executedPlan().toString()
        assert found.count() == 0


def test_new_billing_months_are_numbered_after_the_others(spark, sources):
    root = tempfile.mkdtemp(prefix="sync-")
    nobody = sources.bills.limit(5).withColumn("patient_id", F.lit(None).cast("bigint"))
    sync_warehouse(spark, sources.replace(bills=sources.bills.where("bill_id % 3 <> 0")), root)

    def keys():
        rows = TableStore(spark, root).read("fact_bills_monthly").collect()
        return {(r.year_month, r.patient_key): r.bill_key for r in rows}

    before = keys()
    sync_warehouse(spark, sources.replace(bills=sources.bills.unionByName(nobody)), root)
    after = keys()
    assert before.items() <= after.items()
    # Patient keys follow patient ids here.
    new = sorted(after.keys() - before.keys())
    assert new and [after[k] for k in new] == [*range(len(before) + 1, len(after) + 1)]


def test_rows_differ_by_any_value_and_by_nulls(spark):
    columns = "id long, note string, number long"
    before = spark.createDataFrame([(1, "a", 1), (2, None, 2), (3, "c", 3), (4, None, None), (5, "e", 5)], columns)
    after = spark.createDataFrame([(1, "a", 9), (2, "b", 2), (3, "c", 3), (4, None, None), (6, None, None)], columns)
    found = {r.id: (r.change, r.before and r.before.note, r.after and r.after.note) for r in row_changes(before, after, ["id"], ("number",)).collect()}
    assert found == {2: ("update", None, "b"), 5: ("delete", "e", None), 6: ("insert", None, None)}
