"""Set-based derivation of source records from other source records.

Row caps and constants of a one-off seed script become parameters here, and
every derived id is numbered densely after the ids already in use.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from clinicflow.functions.columns import as_date, norm_code, pad_digits, percent
from clinicflow.operators.facts import primary_plans
from clinicflow.operators.keys import assign_keys, max_key
from clinicflow.sources.reader import latest_appointments

# Weekly slot template: day of week (Sunday 1), start, end, location, and
# whether only the first few providers (by id) work that slot.
SCHEDULE_TEMPLATE = [
    (2, "09:00", "17:00", "Main Clinic", False),
    (3, "09:00", "17:00", "Main Clinic", False),
    (4, "09:00", "17:00", "Main Clinic", False),
    (5, "09:00", "17:00", "North Annex", False),
    (6, "10:00", "14:00", "Main Clinic", True),
]
SHORT_WEEK_PROVIDERS = 4

# Prior status implied by an appointment's current status.
PRIOR_STATUS = {"CHECKED_IN": "CONFIRMED", "COMPLETED": "CHECKED_IN"}
PAST_SCHEDULED = ("CONFIRMED", "CHECKED_IN", "COMPLETED", "CANCELLED", "NO_SHOW")


def enrol_patients(
    patients: DataFrame,
    patient_insurance: DataFrame,
    insurance_plans: DataFrame,
    cohort: DataFrame | None = None,
    plan: int | None = None,
    group: str | None = None,
    start: str | dt.date = "2026-03-01",
) -> DataFrame:
    """One primary policy per cohort patient in one plan.

    Defaults: the cohort is every patient without a policy; the plan is the
    smallest active plan id.  Policy numbers are
    ``POL-<patient, ≥4 digits>-<plan, ≥3 digits>``, padded but never cut.
    """
    if plan is None:
        row = insurance_plans.where(norm_code(F.col("is_active")) == "Y").agg(F.min("insurance_id")).first()
        plan = row[0]
    if cohort is None:
        cohort = patients.select("patient_id").join(patient_insurance.select("patient_id"), "patient_id", "left_anti")
    members = cohort.select("patient_id").where(F.col("patient_id").isNotNull()).distinct()
    if plan is None:
        members = members.where(F.lit(False))
    plan_col = F.lit(plan).cast("bigint")
    return members.select(
        "patient_id",
        plan_col.alias("insurance_id"),
        F.concat(F.lit("POL-"), pad_digits(F.col("patient_id"), 4), F.lit("-"), pad_digits(plan_col, 3)).alias(
            "policy_number"
        ),
        F.lit(group).cast("string").alias("group_number"),
        F.lit(as_date(start)).alias("effective_date"),
        F.lit(None).cast("date").alias("expiry_date"),
        F.lit("Y").alias("is_primary"),
    )


def expand_schedules(providers: DataFrame, template=SCHEDULE_TEMPLATE, short_week: int = SHORT_WEEK_PROVIDERS) -> DataFrame:
    """One schedule row per provider and applicable weekly slot, numbered
    1, 2, ... in ascending provider id then weekday."""
    first_ids = [r[0] for r in providers.select("provider_id").where(F.col("provider_id").isNotNull())
                 .distinct().orderBy("provider_id").limit(short_week).collect()]
    slots = F.array(*[
        F.struct(F.lit(day).alias("day_of_week"), F.lit(s).alias("start_time"), F.lit(e).alias("end_time"),
                 F.lit(loc).alias("location"), F.lit(limited).alias("limited"))
        for day, s, e, loc, limited in template
    ])
    rows = providers.select("provider_id", F.explode(slots).alias("slot")).select("provider_id", "slot.*")
    rows = rows.where(~F.col("limited") | F.col("provider_id").isin(*first_ids)).drop("limited")
    rows = rows.withColumn("day_of_week", F.col("day_of_week").cast("int")).withColumn("is_active", F.lit("Y"))
    keyed = assign_keys(rows, ["provider_id", "day_of_week"], "schedule_id")
    return keyed.select("schedule_id", "provider_id", "day_of_week", "start_time", "end_time", "location", "is_active")


def derive_status_events(appointments: DataFrame) -> DataFrame:
    """One history event per current appointment past SCHEDULED, with the
    implied prior status."""
    latest = latest_appointments(appointments, "appointment_id", "status", "updated_date").withColumn("_status", norm_code(F.col("status")))
    prior = F.create_map(*[F.lit(x) for kv in PRIOR_STATUS.items() for x in kv])
    return latest.where(F.col("_status").isin(*PAST_SCHEDULED)).select(
        "appointment_id",
        F.coalesce(prior[F.col("_status")], F.lit("SCHEDULED")).alias("old_status"),
        F.col("_status").alias("new_status"),
        F.col("updated_date").alias("changed_date"),
        F.lit(None).cast("string").alias("changed_by"),
        F.lit(None).cast("string").alias("notes"),
    )


def derive_visits(appointments: DataFrame, visits: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Visits for completed appointments dated before ``as_of`` that have
    none, numbered after the largest existing visit id."""
    latest = latest_appointments(
        appointments, "appointment_id", "patient_id", "provider_id", "appointment_date", "start_time", "end_time", "status"
    )
    due = latest.where(
        (norm_code(F.col("status")) == "COMPLETED") & (F.col("appointment_date") < F.lit(as_date(as_of)))
    ).join(visits.select("appointment_id").where(F.col("appointment_id").isNotNull()), "appointment_id", "left_anti")
    rows = due.select(
        "appointment_id", "patient_id", "provider_id",
        F.col("appointment_date").alias("visit_date"),
        F.col("start_time").alias("check_in_time"),
        F.col("end_time").alias("check_out_time"),
        F.lit("COMPLETED").alias("visit_status"),
    )
    keyed = assign_keys(rows, ["appointment_id"], "visit_id", base=max_key(visits, "visit_id"))
    return keyed.select(
        "visit_id", "appointment_id", "patient_id", "provider_id", "visit_date", "check_in_time",
        "check_out_time", "visit_status",
    )


def attach_visit_lines(
    visits: DataFrame, visit_services: DataFrame, services: DataFrame, code: str = "SVC-001"
) -> DataFrame:
    """A line for service ``code`` at list price on every visit lacking one."""
    svc = services.where(F.col("service_code") == code).orderBy("service_id").select(
        "service_id", "standard_price"
    ).limit(1).collect()
    ids = visits.select("visit_id").where(F.col("visit_id").isNotNull()).distinct()
    if not svc:
        ids = ids.where(F.lit(False))
        service_id, price = None, None
    else:
        service_id, price = svc[0]["service_id"], svc[0]["standard_price"]
    have = visit_services.where(F.col("service_id") == F.lit(service_id)).select("visit_id")
    return ids.join(have, "visit_id", "left_anti").select(
        "visit_id",
        F.lit(service_id).cast("bigint").alias("service_id"),
        F.lit(1).cast(DecimalType(10, 2)).alias("quantity"),
        F.lit(price).cast(DecimalType(10, 2)).alias("unit_price"),
        F.lit(0).cast(DecimalType(5, 2)).alias("discount_percentage"),
    )


def attach_visit_diagnoses(
    visits: DataFrame, visit_diagnoses: DataFrame, diagnosis_codes: DataFrame, code: str = "Z00.00"
) -> DataFrame:
    """Diagnosis ``code`` as the primary one of every visit that has none.

    Where the visit already holds this diagnosis, the row replaces it.  An unknown
    code gives no rows.
    """
    matches = norm_code(F.col("icd10_code")) == code.strip().upper()
    diagnosis_id = diagnosis_codes.where(matches).agg(F.min("diagnosis_id")).first()[0]
    primary = visit_diagnoses.where(norm_code(F.col("is_primary")) == "Y").select("visit_id")
    return visits.where(F.lit(diagnosis_id is not None)).join(primary, "visit_id", "left_anti").select(
        "visit_id", F.lit(diagnosis_id).cast("bigint").alias("diagnosis_id"), F.lit("Y").alias("is_primary")
    )


def derive_claims(bills: DataFrame, patient_insurance: DataFrame) -> DataFrame:
    """One claim for the covered amount of each PAID or PARTIAL bill whose
    patient has a primary policy; numbered in ascending bill id."""
    plans = primary_plans(patient_insurance.withColumn("is_primary", norm_code(F.col("is_primary"))))
    eligible = bills.where(norm_code(F.col("bill_status")).isin("PAID", "PARTIAL")).join(plans, "patient_id")
    rows = eligible.select(
        "bill_id", "insurance_id",
        F.col("insurance_covered").cast(DecimalType(10, 2)).alias("claim_amount"),
    )
    keyed = assign_keys(rows, ["bill_id"], "claim_id")
    return keyed.select(
        "claim_id", "bill_id", "insurance_id",
        F.concat(F.lit("CLM-"), pad_digits(F.col("claim_id"), 6)).alias("claim_number"),
        F.lit(None).cast("date").alias("claim_date"),
        "claim_amount",
        F.col("claim_amount").alias("approved_amount"),
        F.col("claim_amount").alias("paid_amount"),
        F.lit("PAID").alias("claim_status"),
    )


def claim_approval_rate(claims: DataFrame) -> DataFrame:
    """Share of claims with status PAID, in percent."""
    agg = claims.agg(
        F.count(F.lit(1)).alias("claims"),
        F.count(F.when(norm_code(F.col("claim_status")) == "PAID", 1)).alias("paid_claims"),
    )
    return agg.select("claims", "paid_claims", percent(F.col("paid_claims"), F.col("claims")).alias("approval_rate"))


# Reference SQL (DuckDB) over the source extracts.
DERIVE_STATUS_EVENTS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY appointment_id
                                 ORDER BY updated_date DESC NULLS LAST, created_date DESC NULLS LAST,
                                          status DESC NULLS LAST) AS rn
    FROM appointments) WHERE rn = 1)
SELECT appointment_id,
       CASE upper(trim(status)) WHEN 'CHECKED_IN' THEN 'CONFIRMED' WHEN 'COMPLETED' THEN 'CHECKED_IN'
            ELSE 'SCHEDULED' END AS old_status,
       upper(trim(status)) AS new_status, updated_date AS changed_date,
       NULL::VARCHAR AS changed_by, NULL::VARCHAR AS notes
FROM latest
WHERE upper(trim(status)) IN ('CONFIRMED','CHECKED_IN','COMPLETED','CANCELLED','NO_SHOW')
"""
ATTACH_VISIT_DIAGNOSES_SQL = """
SELECT visit_id, d.id, 'Y'
FROM visits, (SELECT min(diagnosis_id) AS id FROM diagnosis_codes WHERE upper(trim(icd10_code)) = 'Z00.00') d
WHERE d.id IS NOT NULL
  AND visit_id NOT IN (SELECT visit_id FROM visit_diagnoses WHERE upper(trim(is_primary)) = 'Y')
"""
