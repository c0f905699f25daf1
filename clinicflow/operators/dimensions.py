"""Builders of the star schema's dimensions.

Inputs are cleaned source tables (text trimmed, empty text NULL, codes
upper-cased; see :func:`clinicflow.sources.clean_text`).  Each builder takes
the existing dimension (``None`` on a first load) and returns the new state,
together with the rows it inserted where that differs.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from clinicflow.functions.columns import as_date, date_key, week_of_year_from_jan1
from clinicflow.operators.keys import assign_keys, max_key
from clinicflow.operators.scd import scd2

# Appointment statuses of the status dimension: key, code, display name, category.
APPOINTMENT_STATUS_ROWS = [
    (1, "SCHEDULED", "Scheduled", "PENDING"),
    (2, "CONFIRMED", "Confirmed", "PENDING"),
    (3, "CHECKED_IN", "Checked In", "ACTIVE"),
    (4, "COMPLETED", "Completed", "COMPLETED"),
    (5, "CANCELLED", "Cancelled", "CANCELLED"),
    (6, "NO_SHOW", "No Show", "CANCELLED"),
]

DIM_DATE_COLUMNS = [
    "date_key", "calendar_date", "year_number", "quarter_number", "month_number", "week_number",
    "day_of_month", "day_of_week", "day_name", "month_name", "quarter_name", "is_weekend", "is_holiday",
]
DIM_PATIENT_COLUMNS = [
    "patient_key", "patient_id", "patient_name", "date_of_birth", "gender", "city", "state",
    "age_group", "is_active", "current_flag", "effective_from", "effective_to",
]
DIM_PROVIDER_COLUMNS = [
    "provider_key", "provider_id", "provider_name", "specialty_code", "specialty_name",
    "license_number", "license_expiry_date", "hire_date", "is_active", "current_flag",
    "effective_from", "effective_to",
]
DIM_INSURANCE_COLUMNS = [
    "insurance_key", "insurance_id", "plan_name", "plan_code", "provider_name",
    "coverage_percentage", "copay_amount", "deductible_amount", "is_active",
]


def calendar_bounds(appointments: DataFrame, bills: DataFrame) -> DataFrame:
    """One row: 1 January of the earliest and 31 December of the latest year
    among appointment and bill dates."""
    dates = appointments.select(F.col("appointment_date").alias("d")).unionByName(
        bills.select(F.col("bill_date").alias("d"))
    )
    return dates.agg(F.min("d").alias("lo"), F.max("d").alias("hi")).select(
        F.make_date(F.year("lo"), F.lit(1), F.lit(1)).alias("start"),
        F.make_date(F.year("hi"), F.lit(12), F.lit(31)).alias("end"),
    )


def dim_date(
    appointments: DataFrame,
    bills: DataFrame,
    start: str | dt.date | None = None,
    end: str | dt.date | None = None,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Calendar rows from ``start`` to ``end`` inclusive not yet in ``existing``.

    Defaults cover whole years of the data.  Weeks count from 1 January,
    Sunday is day 1, names are upper-case English padded to 9 characters.
    """
    bounds = calendar_bounds(appointments, bills)
    if start is not None:
        bounds = bounds.withColumn("start", F.lit(as_date(start)))
    if end is not None:
        bounds = bounds.withColumn("end", F.lit(as_date(end)))
    d = F.col("calendar_date")
    days = bounds.select(F.explode(F.sequence("start", "end", F.expr("INTERVAL 1 DAY"))).alias("calendar_date"))
    out = days.select(
        date_key(d).alias("date_key"),
        d,
        F.year(d).cast("int").alias("year_number"),
        F.quarter(d).cast("int").alias("quarter_number"),
        F.month(d).cast("int").alias("month_number"),
        week_of_year_from_jan1(d).alias("week_number"),
        F.dayofmonth(d).cast("int").alias("day_of_month"),
        F.dayofweek(d).cast("int").alias("day_of_week"),
        F.rpad(F.upper(F.date_format(d, "EEEE")), 9, " ").alias("day_name"),
        F.rpad(F.upper(F.date_format(d, "MMMM")), 9, " ").alias("month_name"),
        F.concat(F.lit("Q"), F.quarter(d).cast("string"), F.lit(" "), F.year(d).cast("string")).alias("quarter_name"),
        F.when(F.dayofweek(d).isin(1, 7), F.lit("Y")).otherwise(F.lit("N")).alias("is_weekend"),
        F.lit("N").alias("is_holiday"),
    )
    if existing is not None:
        out = out.join(existing.select("date_key"), "date_key", "left_anti")
    return out.select(*DIM_DATE_COLUMNS)


def dim_specialty(specialties: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Specialty rows keyed by their own id; only new ids on a later load."""
    out = specialties.select(
        F.col("specialty_id").alias("specialty_key"),
        "specialty_id", "specialty_name", "specialty_code", "is_active",
    )
    if existing is not None:
        out = out.join(existing.select("specialty_id"), "specialty_id", "left_anti")
    return out.select("specialty_key", "specialty_id", "specialty_name", "specialty_code", "is_active")


def dim_service(services: DataFrame, specialties: DataFrame, existing: DataFrame | None = None) -> DataFrame:
    """Service catalogue with the specialty code of each service (NULL if unknown)."""
    codes = specialties.select("specialty_id", "specialty_code")
    out = services.join(codes, "specialty_id", "left").select(
        F.col("service_id").alias("service_key"),
        "service_id", "service_name", "service_code", "standard_price", "duration_minutes",
        F.upper(F.col("specialty_code")).alias("specialty_code"),
        "is_active",
    )
    if existing is not None:
        out = out.join(existing.select("service_id"), "service_id", "left_anti")
    return out.select(
        "service_key", "service_id", "service_name", "service_code", "standard_price",
        "duration_minutes", "specialty_code", "is_active",
    )


def dim_diagnosis(
    diagnosis_codes: DataFrame, visit_diagnoses: DataFrame, existing: DataFrame | None = None
) -> DataFrame:
    """The diagnosis catalogue keyed by its own ids, with how many visits use each diagnosis.

    Ids in use that the catalogue lacks get a row without code and name.  Only new
    ids on a later load.
    """
    used = visit_diagnoses.where(F.col("diagnosis_id").isNotNull()).groupBy("diagnosis_id").agg(
        F.count_distinct("visit_id").alias("visit_count"),
        F.count_distinct(F.when(F.col("is_primary") == "Y", F.col("visit_id"))).alias("primary_visit_count"),
    )
    catalogue = diagnosis_codes.select(
        "diagnosis_id", F.upper("icd10_code").alias("icd10_code"), "diagnosis_name", "category", "is_active"
    )
    out = catalogue.join(used, "diagnosis_id", "full").fillna(0, ["visit_count", "primary_visit_count"])
    if existing is not None:
        out = out.join(existing.select("diagnosis_id"), "diagnosis_id", "left_anti")
    return out.select(
        F.col("diagnosis_id").alias("diagnosis_key"), "diagnosis_id", "icd10_code", "diagnosis_name", "category",
        "is_active", "visit_count", "primary_visit_count",
    )


def dim_insurance(insurance_plans: DataFrame, existing: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Plan dimension with dense keys continuing across loads.

    Returns ``(dimension, inserted)``; existing rows never change.
    """
    src = insurance_plans.select(*DIM_INSURANCE_COLUMNS[1:])
    if existing is None:
        inserted = assign_keys(src, ["insurance_id"], "insurance_key").select(*DIM_INSURANCE_COLUMNS)
        return inserted, inserted
    existing = existing.select(*DIM_INSURANCE_COLUMNS)
    fresh = src.join(existing.select("insurance_id"), "insurance_id", "left_anti")
    inserted = assign_keys(fresh, ["insurance_id"], "insurance_key", base=max_key(existing, "insurance_key"))
    inserted = inserted.select(*DIM_INSURANCE_COLUMNS)
    return existing.unionByName(inserted), inserted


def dim_appointment_status(spark: SparkSession) -> DataFrame:
    """The six appointment statuses in four categories."""
    schema = StructType([
        StructField("status_key", LongType(), False),
        StructField("status_code", StringType(), False),
        StructField("status_name", StringType(), True),
        StructField("status_category", StringType(), True),
    ])
    return spark.createDataFrame(APPOINTMENT_STATUS_ROWS, schema)


def full_name(first: str = "first_name", last: str = "last_name"):
    """First and last name trimmed and joined by one blank, skipping NULLs."""
    parts = [F.nullif(F.trim(F.col(c)), F.lit("")) for c in (first, last)]
    return F.concat_ws(" ", *parts)


def age_group(date_of_birth, as_of: dt.date):
    """Whole years ``floor(days / 365.25)`` bucketed for reporting."""
    years = F.floor(F.datediff(F.lit(as_of), date_of_birth) * F.lit(4) / F.lit(1461))
    return (
        F.when(years < 20, F.lit("Under 20"))
        .when(years < 40, F.lit("20-39"))
        .when(years < 60, F.lit("40-59"))
        .otherwise(F.lit("60+"))
    )


def dim_patient(
    patients: DataFrame, existing: DataFrame | None, as_of: str | dt.date
) -> tuple[DataFrame, DataFrame]:
    """Type-2 patient dimension tracking ``is_active`` and ``city``."""
    as_of = as_date(as_of)
    source = patients.select(
        "patient_id",
        full_name().alias("patient_name"),
        "date_of_birth", "gender", "city", "state",
        age_group(F.col("date_of_birth"), as_of).alias("age_group"),
        "is_active",
    )
    return scd2(source, existing, "patient_id", ["is_active", "city"], "patient_key", as_of,
                DIM_PATIENT_COLUMNS[1:9])


def dim_provider(
    providers: DataFrame, specialties: DataFrame, existing: DataFrame | None, as_of: str | dt.date
) -> tuple[DataFrame, DataFrame]:
    """Type-2 provider dimension tracking ``is_active``, ``specialty_code`` and
    ``license_number``.  Providers whose specialty is unknown get no row."""
    as_of = as_date(as_of)
    source = providers.join(
        specialties.select("specialty_id", "specialty_code", "specialty_name"), "specialty_id"
    ).select(
        "provider_id",
        full_name().alias("provider_name"),
        F.upper(F.col("specialty_code")).alias("specialty_code"),
        "specialty_name", "license_number", "license_expiry_date", "hire_date", "is_active",
    )
    return scd2(source, existing, "provider_id", ["is_active", "specialty_code", "license_number"],
                "provider_key", as_of, DIM_PROVIDER_COLUMNS[1:9])


# Reference SQL (DuckDB) over the source extracts: the calendar for whole
# years of the data, and the service dimension from cleaned text.
DIM_DATE_SQL = """
WITH bounds AS (
  SELECT make_date(year(min(d)), 1, 1) AS lo, make_date(year(max(d)), 12, 31) AS hi
  FROM (SELECT appointment_date AS d FROM appointments UNION ALL SELECT bill_date FROM bills)),
days AS (SELECT CAST(g.generate_series AS DATE) AS d FROM bounds, generate_series(bounds.lo, bounds.hi, INTERVAL 1 DAY) g)
SELECT CAST(strftime(d, '%Y%m%d') AS INTEGER) AS date_key, d AS calendar_date,
       year(d)::INTEGER AS year_number, quarter(d)::INTEGER AS quarter_number, month(d)::INTEGER AS month_number,
       ((dayofyear(d) - 1) // 7 + 1)::INTEGER AS week_number, day(d)::INTEGER AS day_of_month,
       (dayofweek(d) + 1)::INTEGER AS day_of_week,
       rpad(upper(dayname(d)), 9, ' ') AS day_name, rpad(upper(monthname(d)), 9, ' ') AS month_name,
       'Q' || quarter(d) || ' ' || year(d) AS quarter_name,
       CASE WHEN dayofweek(d) IN (0, 6) THEN 'Y' ELSE 'N' END AS is_weekend, 'N' AS is_holiday
FROM days
"""

DIM_SERVICE_SQL = """
SELECT s.service_id AS service_key, s.service_id, nullif(trim(s.service_name), '') AS service_name,
       nullif(trim(s.service_code), '') AS service_code, s.standard_price, s.duration_minutes,
       upper(nullif(trim(p.specialty_code), '')) AS specialty_code,
       upper(nullif(trim(s.is_active), '')) AS is_active
FROM services s LEFT JOIN specialties p ON p.specialty_id = s.specialty_id
"""
