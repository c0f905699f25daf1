"""Visit records, plan versions of claims, period summaries and star checks on small rows."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import scd, star_checks
from clinicflow.plans import queries as q
from clinicflow.plans import warehouse
from clinicflow.sources.reader import latest_appointments

DAY = dt.date(2025, 3, 4)
NOON = dt.datetime(2025, 3, 4, 12)


def test_claims_take_the_plan_version_of_their_date(spark, tmp_path):
    plans = "insurance_id long, coverage_percentage decimal(5,2)"
    first = scd.versioned_plans(spark.createDataFrame([(1, Decimal(70)), (2, None)], plans), None, "2024-01-01")
    versions = scd.versioned_plans(spark.createDataFrame([(1, Decimal(80)), (2, None)], plans), first, "2025-01-01")
    dates = [(1, 1, "2023-12-31"), (2, 1, "2024-12-31"), (3, 1, "2025-01-01"), (4, 2, "2025-06-01"), (5, 9, "2025-06-01")]
    claims = spark.createDataFrame([(c, p, dt.date.fromisoformat(d)) for c, p, d in dates],
                                   "claim_id long, insurance_id long, claim_date date")
    bound = warehouse.bind_claims(spark, claims, versions, str(tmp_path)).orderBy("claim_id").collect()
    assert [(r.plan_version_key, r.row_version, r.coverage_percentage) for r in bound] == [
        (None, None, None), (1, 1, 70), (3, 2, 80), (2, 1, None), (None, None, None)]


@pytest.fixture(scope="module")
def loaded(spark, small, tmp_path_factory):
    root = str(tmp_path_factory.mktemp("star"))
    sources = q.sources(spark, small)
    warehouse.load_warehouse(spark, sources, root, "FULL", "2026-03-01")
    return sources, root


def test_period_summaries_add_up(spark, loaded):
    _, root = loaded
    out = warehouse.refresh_period_summaries(spark, root)
    tables = warehouse.TableStore(spark, root).tables()
    totals = {r.summary: r for r in out.groupBy("summary").agg(
        F.sum("total_appointments").alias("n"), F.sum("total_amount").alias("amount")).collect()}
    assert totals["day"].n == totals["provider_month"].n == tables["fact_appointments"].count()
    assert totals["plan_month"].amount == tables["insurance_summary"].agg(F.sum("total_amount")).first()[0]


def test_star_checks_count_broken_rows(spark, loaded):
    sources, root = loaded
    tables = warehouse.TableStore(spark, root).tables()
    appointments = latest_appointments(sources.appointments, "appointment_id", "patient_id", "provider_id")
    clean = star_checks.audit_star(tables, appointments, sources.visits).collect()
    assert all(r.violations == 0 for r in clean) and len({(r.table_name, r.rule) for r in clean}) == len(clean)

    facts = tables["fact_appointments"]
    ids = [r[0] for r in facts.select("appointment_id").orderBy("appointment_id").limit(3).collect()]
    place = F.col("appointment_id")
    facts = facts.withColumn("service_key", F.when(place == ids[0], -1).when(place == ids[1], 0).otherwise(F.col("service_key")))
    other = F.when(F.col("patient_key") == 1, 2).otherwise(1)
    facts = facts.withColumn("patient_key", F.when(place == ids[2], other).otherwise(F.col("patient_key")))
    specialties = tables["dim_specialty"]
    broken = tables | {"fact_appointments": facts, "dim_specialty": specialties.union(specialties.limit(1))}
    found = star_checks.audit_star(broken, appointments, sources.visits).where("violations > 0").collect()
    assert {(r.table_name, r.rule): r.violations for r in found} == {
        ("fact_appointments", "ref:service_key"): 1,  # the key for unknown members passes
        ("fact_appointments", "bound:patient_key"): 1,
        ("dim_specialty", "unique:specialty_key"): 2,
        ("dim_specialty", "unique:specialty_id"): 2,
    }
