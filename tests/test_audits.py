"""Audits over a few made-up rows with known faults."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

import pytest

from clinicflow.operators import audits
from clinicflow.plans import queries as q
from clinicflow.sources.schemas import SOURCE_SCHEMAS

DAY, NINE = dt.date(2025, 5, 5), dt.datetime(2025, 5, 5, 9)


@pytest.fixture(scope="module")
def tables(spark):
    rows = {
        "specialties": [
            dict(specialty_id=1, specialty_name="Cardiology", specialty_code="CARD", is_active="Y"),
            dict(specialty_id=2, specialty_name=" Cardiology ", specialty_code="HEART", is_active="y"),
            dict(specialty_id=3, specialty_name="  ", specialty_code="X" * 21, is_active=None),
        ],
        "services": [
            dict(service_id=1, service_name="Visit", service_code="A", standard_price=Decimal(-1), duration_minutes=14, specialty_id=9),
            dict(service_id=2, service_name="Scan", service_code="B", standard_price=Decimal(5), duration_minutes=15),
        ],
        "appointments": [
            dict(appointment_id=1, patient_id=7, provider_id=8, service_id=1, appointment_date=DAY, start_time=NINE,
                 end_time=NINE + dt.timedelta(minutes=minutes), status=status, updated_date=NINE + dt.timedelta(days=days))
            for minutes, status, days in ((30, "SCHEDULED", 0), (14, "completed ", 1))
        ],
    }
    return {
        name: spark.createDataFrame([tuple(row.get(c) for c in schema.names) for row in rows.get(name, [])], schema)
        for name, schema in SOURCE_SCHEMAS.items()
    }


def found(df):
    return {tuple(row) for row in df.collect()}


def test_required(tables):
    assert found(audits.audit_required(tables)) == {("specialties", "required:specialty_name", "3")}


def test_unique_ignores_blanks_and_older_versions(tables):
    assert found(audits.audit_unique(tables)) == {("specialties", "unique:specialty_name", key) for key in "12"}


def test_references(tables):
    assert found(audits.audit_references(tables)) == {
        ("services", "ref:specialty_id", "1"), ("appointments", "ref:patient_id", "1"), ("appointments", "ref:provider_id", "1"),
    }


def test_checks(tables):
    assert found(audits.audit_checks(tables)) == {
        ("specialties", "check:flag", "2"), ("services", "check:price", "1"), ("services", "check:duration", "1"),
        ("appointments", "check:status", "1"), ("appointments", "check:min_length", "1"),
    }


def test_sizes(tables):
    assert found(audits.audit_sizes(tables)) == {("specialties", "size:specialty_code", "3")}


def test_all_audits_together(spark, data_root):
    sources = q.raw_sources(spark, f"{data_root}/odd").as_dict()
    parts = (audits.audit_required, audits.audit_unique, audits.audit_references, audits.audit_checks, audits.audit_sizes)
    together = audits.audit_sources(sources).collect()
    assert len(together) == len(set(together)) > 0
    assert {tuple(r) for r in together} == set().union(*[found(part(sources)) for part in parts])
