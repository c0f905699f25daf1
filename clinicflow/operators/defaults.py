"""Declared column defaults of the source tables.

An extract may omit columns that have a declared default; those columns are
added with the default.  A column that is present keeps its values,
explicit NULLs included.  ``AS_OF`` stands for the load's clock (midnight of
``as_of`` for timestamps, the day itself for dates).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_date
from clinicflow.sources.schemas import SOURCE_SCHEMAS

AS_OF = object()

_STAMPED = ("created_date",)
_UPDATED = ("patients", "providers", "appointments")

# Declared defaults per table (besides the audit stamps, which every table but
# the status history has).
DECLARED_DEFAULTS: dict[str, dict[str, object]] = {
    "specialties": {"is_active": "Y"},
    "patients": {"country": "USA", "is_active": "Y"},
    "providers": {"is_active": "Y", "hire_date": AS_OF},
    "insurance_plans": {"coverage_percentage": 80, "copay_amount": 0, "deductible_amount": 0, "is_active": "Y"},
    "services": {"duration_minutes": 30, "is_active": "Y"},
    "patient_insurance": {"is_primary": "Y"},
    "appointments": {"status": "SCHEDULED"},
    "visits": {"visit_status": "IN_PROGRESS"},
    "visit_services": {"quantity": 1, "discount_percentage": 0},
    "visit_diagnoses": {"is_primary": "N"},
    "bills": {"bill_date": AS_OF, "insurance_covered": 0, "paid_amount": 0, "bill_status": "PENDING"},
    "visit_documents": {"is_active": "Y", "modified_date": AS_OF},
}


def table_defaults(table: str) -> dict[str, object]:
    defaults = dict(DECLARED_DEFAULTS.get(table, {}))
    if "created_date" in SOURCE_SCHEMAS[table].fieldNames():
        defaults["created_date"] = AS_OF
    if table in _UPDATED:
        defaults["updated_date"] = AS_OF
    return defaults


def apply_defaults(df: DataFrame, table: str, as_of: str | dt.date) -> DataFrame:
    """Add every declared-default column that ``df`` lacks, typed as declared."""
    day = as_date(as_of)
    schema = SOURCE_SCHEMAS[table]
    out = df
    for column, value in table_defaults(table).items():
        if column in df.columns:
            continue
        dtype = schema[column].dataType
        if value is AS_OF:
            # Text cast to a zoneless timestamp: midnight whatever the session time zone.
            literal = F.lit(f"{day.isoformat()} 00:00:00") if dtype.typeName() != "date" else F.lit(day)
        else:
            literal = F.lit(value)
        out = out.withColumn(column, literal.cast(dtype))
    return out
