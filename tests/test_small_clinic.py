"""Figures of a clinic with a handful of rows, worked out by hand.

The clinic is made up for the tests.  December 2025 starts on a Monday.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clinicflow.operators import analytics, audits, derive, summaries
from clinicflow.operators import dimensions as dims
from clinicflow.plans import kpi
from clinicflow.plans.star import build_star
from clinicflow.sources.reader import Sources, clean_text
from clinicflow.sources.schemas import SOURCE_SCHEMAS
from tests.conftest import assert_same_rows


def _at(day: str, time: str | None) -> dt.datetime | None:
    return dt.datetime.fromisoformat(f"{day}T{time}") if time else None


def _appointment(key, patient, provider, service, day, start, end, status, updated="2025-12-30"):
    return {
        "appointment_id": key, "patient_id": patient, "provider_id": provider, "service_id": service,
        "appointment_date": dt.date.fromisoformat(day), "start_time": _at(day, start), "end_time": _at(day, end),
        "status": status, "created_date": _at("2025-10-01", "08:00"), "updated_date": _at(updated, "08:00"),
    }


def _visit(key, appointment, patient, provider, day, arrived, left, status):
    return {
        "visit_id": key, "appointment_id": appointment, "patient_id": patient, "provider_id": provider,
        "visit_date": dt.date.fromisoformat(day), "check_in_time": _at(day, arrived), "check_out_time": _at(day, left),
        "visit_status": status,
    }


def _bill(key, visit, patient, day, total, covered, paid, status):
    return {
        "bill_id": key, "visit_id": visit, "patient_id": patient, "bill_date": dt.date.fromisoformat(day),
        "total_amount": Decimal(total), "insurance_covered": Decimal(covered),
        "patient_responsibility": Decimal(total - covered), "paid_amount": Decimal(paid), "bill_status": status,
    }


ROWS = {
    "specialties": [
        {"specialty_id": 101, "specialty_name": "Cardiology", "specialty_code": "card", "is_active": "Y"},
        {"specialty_id": 102, "specialty_name": "General practice", "specialty_code": "GP", "is_active": "Y"},
    ],
    "insurance_plans": [
        {"insurance_id": 5, "plan_name": "Gold", "plan_code": "G", "provider_name": "Acme", "is_active": "Y"},
        {"insurance_id": 3, "plan_name": "Base", "plan_code": "B", "provider_name": "Acme", "is_active": "N"},
    ],
    "services": [
        {"service_id": 10, "service_name": "ECG", "service_code": "SVC-1", "standard_price": Decimal(100), "specialty_id": 101},
        {"service_id": 11, "service_name": "Talk", "service_code": "SVC-2", "standard_price": Decimal(50)},
    ],
    "patients": [
        {"patient_id": 1, "first_name": " Ana ", "last_name": "Roe", "date_of_birth": dt.date(1990, 1, 1), "city": "Bay", "is_active": "Y"},
        {"patient_id": 2, "first_name": "Bo", "last_name": "Ng", "date_of_birth": dt.date(2010, 6, 1), "city": "Hill", "is_active": "y"},
        {"patient_id": 3, "first_name": "Cy", "last_name": "Day", "date_of_birth": dt.date(1950, 6, 1), "city": None, "is_active": "N"},
    ],
    "providers": [
        {"provider_id": 21, "first_name": "Eve", "last_name": "Kay", "specialty_id": 101, "license_number": "L1", "is_active": "Y"},
        {"provider_id": 22, "first_name": "Dan", "last_name": "Poe", "specialty_id": 102, "license_number": "L2", "is_active": "Y"},
        {"provider_id": 23, "first_name": "Flo", "last_name": "Fay", "specialty_id": 199, "license_number": "L3", "is_active": "Y"},
    ],
    "patient_insurance": [
        {"patient_id": 1, "insurance_id": 5, "effective_date": dt.date(2024, 1, 1), "is_primary": "Y"},
        {"patient_id": 2, "insurance_id": 3, "effective_date": dt.date(2024, 1, 1), "is_primary": "Y"},
        {"patient_id": 2, "insurance_id": 5, "effective_date": dt.date(2025, 1, 1), "is_primary": "Y"},
    ],
    "appointments": [
        _appointment(31, 1, 21, 10, "2025-12-01", "09:00", "09:30", "SCHEDULED", updated="2025-11-01"),
        _appointment(31, 1, 21, 10, "2025-12-01", "09:00", "09:30", "COMPLETED"),
        _appointment(32, 1, 21, 10, "2025-12-02", "09:00", "09:20", "NO_SHOW"),
        _appointment(33, 2, 22, 11, "2025-12-03", "10:00", "10:30", "completed "),
        _appointment(34, 2, 21, 10, "2025-11-05", "14:00", "14:30", "COMPLETED"),
        _appointment(35, 3, 22, 11, "2025-12-09", "11:00", "11:40", "CANCELLED"),
        _appointment(36, 1, 23, 11, "2025-12-04", "10:00", "10:30", "SCHEDULED"),  # a provider of no known specialty
        _appointment(37, 9, 21, 11, "2025-12-06", "10:00", "10:30", "SCHEDULED"),  # an unknown patient
    ],
    "visits": [
        _visit(41, 31, 1, 21, "2025-12-01", "09:00", "09:40", "COMPLETED"),
        _visit(42, 33, 2, 22, "2025-12-03", "10:00", None, "IN_PROGRESS"),
        _visit(43, 34, 2, 21, "2025-11-05", "14:00", "14:30", "COMPLETED"),
    ],
    "visit_services": [
        {"visit_id": 41, "service_id": 10, "quantity": Decimal(1), "unit_price": Decimal(100), "discount_percentage": Decimal(10)},
        {"visit_id": 41, "service_id": 11, "quantity": Decimal(2), "unit_price": Decimal(50)},
        {"visit_id": 42, "service_id": 11, "quantity": Decimal(1), "unit_price": Decimal(50)},
    ],
    "visit_diagnoses": [{"visit_id": 41, "diagnosis_id": 300, "is_primary": "Y"}],
    "bills": [
        _bill(51, 41, 1, "2025-12-05", 190, 150, 40, "PAID"),
        _bill(52, 42, 2, "2025-12-06", 50, 0, 0, "PENDING"),
        _bill(53, 43, 2, "2025-11-10", 100, 80, 10, "PARTIAL"),
        _bill(54, None, 1, "2025-12-07", 10, 0, 0, "OVERDUE"),
    ],
    "visit_documents": [],
}


@pytest.fixture(scope="module")
def clinic(spark) -> Sources:
    def table(name: str):
        schema = SOURCE_SCHEMAS[name]
        return clean_text(spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in ROWS[name]], schema))

    return Sources(**{name: table(name) for name in ROWS})


@pytest.fixture(scope="module")
def star(clinic):
    return build_star(clinic, "2026-03-01")


def test_dimensions(clinic, star):
    assert_same_rows(star.dim_specialty.collect(), [(101, 101, "Cardiology", "CARD", "Y"), (102, 102, "General practice", "GP", "Y")])
    assert_same_rows(star.dim_insurance.select("insurance_key", "insurance_id").collect(), [(1, 3), (2, 5)])
    providers = star.dim_provider.select("provider_key", "provider_id", "provider_name", "specialty_code", "current_flag")
    assert_same_rows(providers.collect(), [(1, 21, "Eve Kay", "CARD", "Y"), (2, 22, "Dan Poe", "GP", "Y")])
    patients = star.dim_patient.select("patient_key", "patient_name", "age_group", "city")
    assert_same_rows(patients.collect(), [(1, "Ana Roe", "20-39", "Bay"), (2, "Bo Ng", "Under 20", "Hill"), (3, "Cy Day", "60+", None)])
    statuses = {r.status_code: r.status_category for r in star.dim_appointment_status.collect()}
    assert len(statuses) == 6 and statuses["NO_SHOW"] == "CANCELLED" and statuses["CHECKED_IN"] == "ACTIVE"
    codes = clinic.specialties.sparkSession.createDataFrame(
        [(300, "a1", "Flu", None, "Y", None)], "diagnosis_id long, icd10_code string, diagnosis_name string, category string, is_active string, created_date timestamp_ntz")
    assert_same_rows(dims.dim_diagnosis(codes, clinic.visit_diagnoses).collect(), [(300, 300, "A1", "Flu", None, "Y", 1, 1)])


def test_facts(star):
    booked = star.fact_appointments.select(
        "appointment_id", "date_key", "patient_key", "provider_key", "specialty_key", "status_key", "duration_minutes",
        "is_completed", "is_noshow", "is_cancelled")
    assert_same_rows(booked.collect(), [
        (31, 20251201, 1, 1, 101, 4, 30, "Y", "N", "N"), (32, 20251202, 1, 1, 101, 6, 20, "N", "Y", "N"),
        (33, 20251203, 2, 2, 102, 4, 30, "Y", "N", "N"), (34, 20251105, 2, 1, 101, 4, 30, "Y", "N", "N"),
        (35, 20251209, 3, 2, 102, 5, 40, "N", "N", "Y"),
    ])
    visits = star.fact_visits.select(
        "visit_id", "year_month", "service_key", "insurance_key", "visit_duration_minutes", "total_service_amount", "has_diagnosis")
    assert_same_rows(visits.collect(), [
        (41, "2025-12", 11, 2, 40, 200.0, "Y"), (42, "2025-12", 11, 2, None, 50.0, "N"), (43, "2025-11", -1, 2, 30, 0.0, "N"),
    ])


def test_summaries(star):
    outcomes = summaries.provider_specialty_summary(star.fact_appointments, star.dim_provider, star.dim_specialty)
    assert_same_rows(outcomes.collect(), [
        (1, 101, "Eve Kay", "Cardiology", 3, 2, 1, 0, 66.67), (2, 102, "Dan Poe", "General practice", 2, 1, 0, 1, 50.0)])
    assert_same_rows(summaries.monthly_visit_summary(star.fact_visits).collect(), [
        (dt.date(2025, 11, 1), "2025-11", 1, 1, 0.0, 0.0), (dt.date(2025, 12, 1), "2025-12", 2, 2, 125.0, 250.0)])
    assert_same_rows(summaries.insurance_summary(star.fact_bills_monthly, star.dim_insurance).collect(), [
        (2, "Gold", 3, 350.0, 230.0, 21.74)])


def test_monthly_report(clinic, star):
    report = kpi.kpi_report(star, clinic, "2025-12", "ALL", "2026-03-01").first().asDict()
    assert {k: float(v) if isinstance(v, Decimal) else v for k, v in report.items()} == {
        "report_month": "2025-12", "segment": "ALL", "total_appointments": 4, "completed": 2, "cancelled": 1, "no_shows": 1,
        "completion_rate": 50.0, "cancellation_rate": 25.0, "noshow_rate": 25.0, "total_billed": 250.0, "total_covered": 150.0,
        "total_responsibility": 100.0, "revenue_per_appointment": 62.5, "insurance_rate": 60.0, "out_of_pocket_rate": 40.0,
        "visit_count": 2, "avg_visit_minutes": 40.0, "avg_visit_amount": 125.0, "avg_appointment_minutes": 30.0,
        "unique_patients": 3, "active_patients": 2, "appointments_per_patient": 1.33, "utilization_rate": 150.0,
        "appointment_trend_pct": 300.0, "appointment_trend": "Increase", "revenue_trend_pct": 150.0, "revenue_trend": "Increase",
        "orphan_bills": 1, "undiagnosed_visits": 2, "dormant_patients": 0, "quality_verdict": "ISSUES",
    }
    heart = kpi.kpi_report(star, clinic, "2025-12", "CARD", "2026-03-01").first()
    assert (heart.total_appointments, heart.visit_count, heart.unique_patients, heart.appointment_trend_pct) == (2, 1, 1, 100)
    assert (heart.total_billed, heart.revenue_per_appointment, heart.avg_appointment_minutes) == (250, 125, 30)
    met = {r.kpi_id: r.met for r in kpi.kpi_targets(kpi.kpi_report(star, clinic, "2025-12")).collect()}
    assert met == {"KPI-001": False, "KPI-002": False, "KPI-003": False, "KPI-004": False, "KPI-005": False, "KPI-006": False, "KPI-009": True}


def test_an_empty_month_has_zeros_and_unknown_averages(star):
    figures = kpi.appointment_figures(star, "2025-02").first()
    assert (figures.total_appointments, figures.completion_rate, figures.avg_appointment_minutes) == (0, 0, None)
    assert (figures.appointment_trend_pct, figures.appointment_trend) == (0, "Stable")
    assert kpi.billing_totals(star, "2025-02").first().total_billed == 0
    assert kpi.visit_metrics(star, "2025-02").first().avg_visit_amount is None


def test_top_lists(star):
    assert_same_rows(kpi.top_providers(star, "2025-12").collect(), [(1, "Dan Poe", 2), (2, "Eve Kay", 2)])
    # Ana's 200 count twice and Bo's 50 once for cardiology; Bo's also for general practice.
    assert_same_rows(kpi.top_specialties(star, "2025-12").collect(), [(1, "Cardiology", 450.0), (2, "General practice", 50.0)])
    assert [r.rank for r in kpi.top_providers(star, "2025-12", k=1).collect()] == [1]


def test_derived_records(clinic):
    c = clinic
    assert_same_rows(derive.enrol_patients(c.patients, c.patient_insurance, c.insurance_plans, group="G1").collect(), [
        (3, 5, "POL-0003-005", "G1", dt.date(2026, 3, 1), None, "Y")])
    slots = derive.expand_schedules(c.providers, short_week=1).orderBy("schedule_id").collect()
    assert [(r.provider_id, r.day_of_week) for r in slots] == [(21, d) for d in range(2, 7)] + [(p, d) for p in (22, 23) for d in range(2, 6)]
    visits = derive.derive_visits(c.appointments, c.visits.where("visit_id < 43"), "2026-03-01")
    assert_same_rows(visits.select("visit_id", "appointment_id", "visit_date").collect(), [(43, 34, dt.date(2025, 11, 5))])
    lines = derive.attach_visit_lines(c.visits, c.visit_services, c.services, "SVC-1")
    assert_same_rows(lines.collect(), [(42, 10, 1.0, 100.0, 0.0), (43, 10, 1.0, 100.0, 0.0)])
    claims = derive.derive_claims(c.bills, c.patient_insurance)
    assert_same_rows(claims.select("claim_id", "bill_id", "insurance_id", "claim_number", "claim_amount").collect(), [
        (1, 51, 5, "CLM-000001", 150.0), (2, 53, 5, "CLM-000002", 80.0)])
    assert_same_rows(derive.claim_approval_rate(claims).collect(), [(2, 2, 100.0)])
    assert audits.purge_appointments(c.appointments, c.visits)[0].collect() == [(35, "purged")]
    outcomes, kept, _ = audits.purge_appointments(c.appointments, c.visits, c.appointments.where("appointment_id < 33").select("appointment_id"))
    assert_same_rows(outcomes.collect(), [(31, "refused"), (32, "purged")])
    assert kept.count() == len(ROWS["appointments"]) - 1


def test_analytics(clinic):
    c = clinic
    assert_same_rows(analytics.patient_cost_share(c.bills).collect(), [("2025-11", 80.0, 20.0, 20.0), ("2025-12", 60.0, 33.33, 40.0)])
    assert_same_rows(analytics.patients_by_location(c.appointments, c.providers).collect(), [
        ("Main Clinic", 3, 5), ("North Annex", 1, 1), (None, 1, 1)])
    assert_same_rows(analytics.provider_utilization(c.appointments, c.providers, "2025-12").collect(), [
        (21, 168.0, 0.5, 0.3), (22, 168.0, 0.5, 0.3), (23, 168.0, 0.0, 0.0)])
    assert_same_rows(analytics.reconcile_bills(c.bills, c.visit_services).collect(), [(53, "total", 100.0, 0.0)])
    assert_same_rows(analytics.patient_monthly_snapshot(c.appointments, c.visits, c.bills, c.patients).collect(), [
        (1, "2025-12", 3, 1, 0, 1, 200.0, 40.0, "Y"), (2, "2025-11", 1, 0, 0, 1, 100.0, 30.0, "Y"),
        (2, "2025-12", 1, 0, 0, 1, 50.0, None, "Y"), (3, "2025-12", 1, 0, 1, 0, 0.0, None, "N"), (9, "2025-12", 1, 0, 0, 0, 0.0, None, None)])
    visits = analytics.enriched_visits(c.visits, c.bills, c.visit_services, c.visit_diagnoses, c.services, c.appointments)
    assert_same_rows(visits.collect(), [
        (41, 51, dt.date(2025, 12, 5), 190.0, 2, 1, 200.0, 30, 40), (42, 52, dt.date(2025, 12, 6), 50.0, 1, 0, 50.0, 30, None),
        (43, 53, dt.date(2025, 11, 10), 100.0, 0, 0, 0.0, 30, 30)])
