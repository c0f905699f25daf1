"""Declared schemas of the clinic source extracts.

Ids are ``bigint``, money ``decimal(10,2)``, percentages ``decimal(5,2)``,
business days ``date`` and audit stamps zoneless timestamps.
"""

from __future__ import annotations

from pyspark.sql.types import (
    DateType,
    DecimalType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

_ID = LongType()
_MONEY = DecimalType(10, 2)
_PCT = DecimalType(5, 2)
_TEXT = StringType()
_DATE = DateType()
_TS = TimestampNTZType()


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SOURCE_SCHEMAS: dict[str, StructType] = {
    "specialties": _schema(
        ("specialty_id", _ID), ("specialty_name", _TEXT), ("specialty_code", _TEXT),
        ("is_active", _TEXT), ("created_date", _TS),
    ),
    "insurance_plans": _schema(
        ("insurance_id", _ID), ("plan_name", _TEXT), ("plan_code", _TEXT), ("provider_name", _TEXT),
        ("coverage_percentage", _PCT), ("copay_amount", _MONEY), ("deductible_amount", _MONEY),
        ("is_active", _TEXT), ("created_date", _TS),
    ),
    "services": _schema(
        ("service_id", _ID), ("service_name", _TEXT), ("service_code", _TEXT), ("description", _TEXT),
        ("standard_price", _MONEY), ("duration_minutes", LongType()), ("specialty_id", _ID),
        ("is_active", _TEXT), ("created_date", _TS),
    ),
    "patients": _schema(
        ("patient_id", _ID), ("first_name", _TEXT), ("last_name", _TEXT), ("date_of_birth", _DATE),
        ("gender", _TEXT), ("email", _TEXT), ("phone", _TEXT), ("address_line1", _TEXT),
        ("address_line2", _TEXT), ("city", _TEXT), ("state", _TEXT), ("zip_code", _TEXT),
        ("country", _TEXT), ("is_active", _TEXT), ("created_date", _TS), ("updated_date", _TS),
    ),
    "providers": _schema(
        ("provider_id", _ID), ("first_name", _TEXT), ("last_name", _TEXT), ("specialty_id", _ID),
        ("license_number", _TEXT), ("license_expiry_date", _DATE), ("email", _TEXT), ("phone", _TEXT),
        ("is_active", _TEXT), ("hire_date", _DATE), ("created_date", _TS), ("updated_date", _TS),
    ),
    "patient_insurance": _schema(
        ("patient_id", _ID), ("insurance_id", _ID), ("policy_number", _TEXT), ("group_number", _TEXT),
        ("effective_date", _DATE), ("expiry_date", _DATE), ("is_primary", _TEXT), ("created_date", _TS),
    ),
    "appointments": _schema(
        ("appointment_id", _ID), ("patient_id", _ID), ("provider_id", _ID), ("service_id", _ID),
        ("appointment_date", _DATE), ("start_time", _TS), ("end_time", _TS), ("status", _TEXT),
        ("reason_for_visit", _TEXT), ("notes", _TEXT), ("created_date", _TS), ("updated_date", _TS),
    ),
    "visits": _schema(
        ("visit_id", _ID), ("appointment_id", _ID), ("patient_id", _ID), ("provider_id", _ID),
        ("visit_date", _DATE), ("check_in_time", _TS), ("check_out_time", _TS),
        ("chief_complaint", _TEXT), ("hpi", _TEXT), ("assessment", _TEXT), ("treatment_plan", _TEXT),
        ("follow_up_days", LongType()), ("visit_status", _TEXT), ("created_date", _TS),
    ),
    "visit_services": _schema(
        ("visit_id", _ID), ("service_id", _ID), ("quantity", DecimalType(10, 2)),
        ("unit_price", _MONEY), ("discount_percentage", _PCT), ("notes", _TEXT),
    ),
    "visit_diagnoses": _schema(
        ("visit_id", _ID), ("diagnosis_id", _ID), ("is_primary", _TEXT), ("notes", _TEXT),
    ),
    "bills": _schema(
        ("bill_id", _ID), ("visit_id", _ID), ("patient_id", _ID), ("bill_date", _DATE),
        ("total_amount", _MONEY), ("insurance_covered", _MONEY), ("patient_responsibility", _MONEY),
        ("paid_amount", _MONEY), ("payment_date", _DATE), ("payment_method", _TEXT),
        ("bill_status", _TEXT), ("created_date", _TS),
    ),
    "visit_documents": _schema(
        ("document_id", _ID), ("visit_id", _ID), ("patient_id", _ID), ("provider_id", _ID),
        ("document_version", _TEXT), ("visit_document", _TEXT), ("document_checksum", _TEXT),
        ("created_date", _TS), ("modified_date", _TS), ("is_active", _TEXT),
    ),
}

SOURCE_TABLES: tuple[str, ...] = tuple(SOURCE_SCHEMAS)

# Extracts that only single jobs read; warehouse loads and source audits do without them.
JOB_SCHEMAS: dict[str, StructType] = {
    "diagnosis_codes": _schema(
        ("diagnosis_id", _ID), ("icd10_code", _TEXT), ("diagnosis_name", _TEXT), ("category", _TEXT),
        ("is_active", _TEXT), ("created_date", _TS),
    ),
    "provider_schedules": _schema(
        ("schedule_id", _ID), ("provider_id", _ID), ("day_of_week", LongType()), ("start_time", _TEXT),
        ("end_time", _TEXT), ("location", _TEXT), ("is_active", _TEXT), ("created_date", _TS),
    ),
    "appointment_status_history": _schema(
        ("appointment_id", _ID), ("old_status", _TEXT), ("new_status", _TEXT), ("changed_date", _TS),
        ("changed_by", _TEXT), ("notes", _TEXT),
    ),
    "claims": _schema(
        ("claim_id", _ID), ("bill_id", _ID), ("insurance_id", _ID), ("claim_number", _TEXT), ("claim_date", _DATE),
        ("claim_amount", _MONEY), ("approved_amount", _MONEY), ("paid_amount", _MONEY), ("payment_date", _DATE),
        ("claim_status", _TEXT), ("denial_reason", _TEXT), ("created_date", _TS),
    ),
}

# Code columns that cleaning upper-cases.
CODE_COLUMNS: frozenset[str] = frozenset(
    {"status", "visit_status", "bill_status", "gender", "is_active", "is_primary", "specialty_code"}
)

# Columns that identify a row of each table, as printed in audit output.
ROW_KEYS: dict[str, tuple[str, ...]] = {
    "specialties": ("specialty_id",),
    "insurance_plans": ("insurance_id",),
    "services": ("service_id",),
    "patients": ("patient_id",),
    "providers": ("provider_id",),
    "patient_insurance": ("patient_id", "insurance_id", "effective_date"),
    "appointments": ("appointment_id",),
    "visits": ("visit_id",),
    "visit_services": ("visit_id", "service_id"),
    "visit_diagnoses": ("visit_id", "diagnosis_id"),
    "bills": ("bill_id",),
    "visit_documents": ("document_id",),
}

APPOINTMENT_STATUSES: tuple[str, ...] = (
    "SCHEDULED", "CONFIRMED", "CHECKED_IN", "COMPLETED", "CANCELLED", "NO_SHOW",
)
VISIT_STATUSES: tuple[str, ...] = ("IN_PROGRESS", "COMPLETED", "PENDING_REVIEW")
BILL_STATUSES: tuple[str, ...] = ("PENDING", "PAID", "PARTIAL", "OVERDUE", "WRITTEN_OFF")
