"""Builders of the three fact tables.

Facts are insert-only: on a later load only appointment ids, visit ids and
(patient, month) pairs that are not yet loaded are added, so status changes
and late bills in a loaded month wait for the next full load.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import AMOUNT, count_when, date_key, minutes_between, year_month
from clinicflow.operators.dimensions import APPOINTMENT_STATUS_ROWS
from clinicflow.operators.keys import assign_keys, max_key
from clinicflow.sources.reader import latest_appointments
from clinicflow.sources.schemas import APPOINTMENT_STATUSES

FACT_APPOINTMENT_COLUMNS = [
    "appointment_key", "appointment_id", "date_key", "year_month", "patient_key", "provider_key",
    "service_key", "specialty_key", "status_key", "appointment_count", "duration_minutes",
    "is_completed", "is_noshow", "is_cancelled",
]
FACT_VISIT_COLUMNS = [
    "visit_key", "visit_id", "appointment_id", "date_key", "year_month", "patient_key",
    "provider_key", "service_key", "specialty_key", "insurance_key", "visit_duration_minutes",
    "total_service_amount", "visit_count", "has_diagnosis",
]
FACT_BILL_COLUMNS = [
    "bill_key", "year_month", "date_key", "patient_key", "insurance_key", "total_bills_count",
    "total_bill_amount", "total_insurance_covered", "total_patient_responsibility",
    "total_paid_amount", "bills_paid_count", "bills_partial_count", "bills_pending_count",
    "bills_overdue_count",
]


def _yn(cond) -> F.Column:
    return F.when(cond, F.lit("Y")).otherwise(F.lit("N"))


def current_keys(dim: DataFrame, natural_key: str, key: str) -> DataFrame:
    """``(natural_key, key)`` of the current versions of a type-2 dimension."""
    return dim.where(F.col("current_flag") == "Y").select(natural_key, key)


def primary_plans(patient_insurance: DataFrame) -> DataFrame:
    """One primary plan per patient: the ``is_primary = 'Y'`` policy with the
    latest ``effective_date``, then the lowest ``insurance_id``; policy dates
    are otherwise ignored."""
    best = F.max(F.struct(F.col("effective_date"), (-F.col("insurance_id")).alias("neg_id")))
    return (
        patient_insurance.where((F.col("is_primary") == "Y") & F.col("insurance_id").isNotNull())
        .groupBy("patient_id")
        .agg(best.alias("_p"))
        .select("patient_id", (-F.col("_p.neg_id")).alias("insurance_id"))
    )


def plan_keys(patient_insurance: DataFrame, dim_insurance: DataFrame) -> DataFrame:
    """``(patient_id, insurance_key)`` of each patient's primary plan."""
    return primary_plans(patient_insurance).join(
        dim_insurance.select("insurance_id", "insurance_key"), "insurance_id"
    ).select("patient_id", "insurance_key")


def _status_key():
    pairs = []
    for key, code, _, _ in APPOINTMENT_STATUS_ROWS:
        pairs += [F.lit(code), F.lit(key)]
    return F.create_map(*pairs)


def fact_appointments(
    appointments: DataFrame,
    providers: DataFrame,
    services: DataFrame,
    dim_patient: DataFrame,
    dim_provider: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """One row per current appointment with a known status whose patient and
    provider have current dimension rows and whose service exists.

    ``specialty_key`` is the provider's specialty id (not the service's).
    """
    appts = latest_appointments(
        appointments, "appointment_id", "patient_id", "provider_id", "service_id", "appointment_date", "start_time",
        "end_time", "status",
    ).where(F.col("status").isin(*APPOINTMENT_STATUSES))
    if existing is not None:
        appts = appts.join(existing.select("appointment_id"), "appointment_id", "left_anti")
    joined = (
        appts.join(current_keys(dim_patient, "patient_id", "patient_key"), "patient_id")
        .join(current_keys(dim_provider, "provider_id", "provider_key"), "provider_id")
        .join(providers.select("provider_id", F.col("specialty_id").alias("specialty_key")), "provider_id")
        .join(services.select("service_id"), "service_id", "left_semi")
    )
    status = F.col("status")
    return joined.select(
        F.col("appointment_id").alias("appointment_key"),
        "appointment_id",
        date_key(F.col("appointment_date")).alias("date_key"),
        year_month(F.col("appointment_date")).alias("year_month"),
        "patient_key",
        "provider_key",
        F.col("service_id").alias("service_key"),
        F.col("specialty_key").cast("bigint").alias("specialty_key"),
        _status_key()[status].cast("bigint").alias("status_key"),
        F.lit(1).cast("bigint").alias("appointment_count"),
        minutes_between(F.col("start_time"), F.col("end_time")).alias("duration_minutes"),
        _yn(status == "COMPLETED").alias("is_completed"),
        _yn(status == "NO_SHOW").alias("is_noshow"),
        _yn(status == "CANCELLED").alias("is_cancelled"),
    )


def visit_line_totals(visit_services: DataFrame, services: DataFrame) -> DataFrame:
    """Per visit: Σ unit_price × quantity over distinct lines (discount
    ignored) and the largest catalogued service id among its lines."""
    lines = visit_services.groupBy("visit_id", "service_id").agg(
        F.max(F.col("unit_price") * F.col("quantity")).alias("amount")
    )
    known = services.select("service_id").distinct().withColumn("_known", F.lit(True))
    return (
        lines.join(known, "service_id", "left")
        .groupBy("visit_id")
        .agg(
            F.sum("amount").alias("line_amount"),
            F.max(F.when(F.col("_known"), F.col("service_id"))).alias("line_service"),
        )
    )


def fact_visits(
    visits: DataFrame,
    visit_services: DataFrame,
    visit_diagnoses: DataFrame,
    services: DataFrame,
    providers: DataFrame,
    patient_insurance: DataFrame,
    dim_patient: DataFrame,
    dim_provider: DataFrame,
    dim_insurance: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """One row per visit (any status) whose patient and provider are current.

    Lines are aggregated per visit before any join; a visit without lines
    gets service -1 and amount 0, a patient without a primary plan -1.
    """
    v = visits
    if existing is not None:
        v = v.join(existing.select("visit_id"), "visit_id", "left_anti")
    diagnosed = visit_diagnoses.select("visit_id").distinct().withColumn("_diag", F.lit(True))
    joined = (
        # Both joins by patient come first: large tables are then moved once for both, before they get wider.
        v.join(current_keys(dim_patient, "patient_id", "patient_key"), "patient_id")
        .join(plan_keys(patient_insurance, dim_insurance), "patient_id", "left")
        .join(current_keys(dim_provider, "provider_id", "provider_key"), "provider_id")
        .join(providers.select("provider_id", F.col("specialty_id").alias("specialty_key")), "provider_id")
        .join(visit_line_totals(visit_services, services), "visit_id", "left")
        .join(diagnosed, "visit_id", "left")
    )
    return joined.select(
        F.col("visit_id").alias("visit_key"),
        "visit_id",
        "appointment_id",
        date_key(F.col("visit_date")).alias("date_key"),
        year_month(F.col("visit_date")).alias("year_month"),
        "patient_key",
        "provider_key",
        F.coalesce(F.col("line_service"), F.lit(-1)).cast("bigint").alias("service_key"),
        F.col("specialty_key").cast("bigint").alias("specialty_key"),
        F.coalesce(F.col("insurance_key"), F.lit(-1)).cast("bigint").alias("insurance_key"),
        minutes_between(F.col("check_in_time"), F.col("check_out_time")).alias("visit_duration_minutes"),
        F.coalesce(F.col("line_amount"), F.lit(0)).cast(AMOUNT).alias("total_service_amount"),
        F.lit(1).cast("bigint").alias("visit_count"),
        _yn(F.col("_diag").isNotNull()).alias("has_diagnosis"),
    )


def monthly_billing(bills: DataFrame) -> DataFrame:
    """Counts and sums of bills per ``patient_id`` and ``year_month``."""
    status = F.col("bill_status")
    return (
        bills.withColumn("year_month", year_month(F.col("bill_date")))
        .groupBy("patient_id", "year_month")
        .agg(
            F.count(F.lit(1)).alias("total_bills_count"),
            F.sum("total_amount").cast(AMOUNT).alias("total_bill_amount"),
            F.sum("insurance_covered").cast(AMOUNT).alias("total_insurance_covered"),
            F.sum("patient_responsibility").cast(AMOUNT).alias("total_patient_responsibility"),
            F.sum("paid_amount").cast(AMOUNT).alias("total_paid_amount"),
            count_when(status == "PAID").alias("bills_paid_count"),
            count_when(status == "PARTIAL").alias("bills_partial_count"),
            count_when(status == "PENDING").alias("bills_pending_count"),
            count_when(status == "OVERDUE").alias("bills_overdue_count"),
        )
    )


def billing_rows(
    monthly: DataFrame, patient_insurance: DataFrame, dim_patient: DataFrame, dim_insurance: DataFrame
) -> DataFrame:
    """Monthly billing joined to the current patient version and primary plan: snapshot rows with ``patient_id``, without key."""
    joined = monthly.join(current_keys(dim_patient, "patient_id", "patient_key"), "patient_id").join(
        plan_keys(patient_insurance, dim_insurance), "patient_id", "left"
    )
    return joined.select(
        "year_month",
        date_key(F.last_day(F.to_date(F.concat(F.col("year_month"), F.lit("-01"))))).alias("date_key"),
        "patient_id",
        "patient_key",
        F.coalesce(F.col("insurance_key"), F.lit(-1)).cast("bigint").alias("insurance_key"),
        "total_bills_count", "total_bill_amount", "total_insurance_covered",
        "total_patient_responsibility", "total_paid_amount", "bills_paid_count",
        "bills_partial_count", "bills_pending_count", "bills_overdue_count",
    )


def fact_bills_monthly(
    bills: DataFrame,
    patient_insurance: DataFrame,
    dim_patient: DataFrame,
    dim_insurance: DataFrame,
    existing: DataFrame | None = None,
) -> DataFrame:
    """Monthly billing snapshot per patient and bill month.

    Bills are aggregated per (patient, month) first (map-side partial sums),
    then joined to the current patient version and primary plan.  Keys run in
    (month, patient) order, continuing from the largest existing key; a later
    load adds only (patient_id, month) pairs not yet present.
    """
    monthly = monthly_billing(bills)
    base = 0
    if existing is not None:
        loaded = existing.join(dim_patient.select("patient_key", "patient_id"), "patient_key").select(
            "patient_id", "year_month"
        )
        monthly = monthly.join(loaded, ["patient_id", "year_month"], "left_anti")
        base = max_key(existing, "bill_key")
    shaped = billing_rows(monthly, patient_insurance, dim_patient, dim_insurance)
    keyed = assign_keys(shaped, ["year_month", "patient_id"], "bill_key", base=base)
    return keyed.select(*FACT_BILL_COLUMNS)


# Reference SQL (DuckDB) over the source extracts: the billing snapshot of a
# first load (patient keys follow patient ids, plan keys follow plan ids).
FACT_BILLS_MONTHLY_SQL = """
WITH pk AS (SELECT patient_id, row_number() OVER (ORDER BY patient_id) AS patient_key FROM patients),
ik AS (SELECT insurance_id, row_number() OVER (ORDER BY insurance_id) AS insurance_key FROM insurance_plans),
prim AS (
  SELECT patient_id, insurance_id FROM (
    SELECT patient_id, insurance_id,
           row_number() OVER (PARTITION BY patient_id ORDER BY effective_date DESC NULLS LAST, insurance_id ASC) AS rn
    FROM patient_insurance WHERE upper(trim(is_primary)) = 'Y' AND insurance_id IS NOT NULL) WHERE rn = 1),
monthly AS (
  SELECT patient_id, strftime(bill_date, '%Y-%m') AS year_month, count(*) AS total_bills_count,
         sum(total_amount) AS a, sum(insurance_covered) AS c, sum(patient_responsibility) AS r, sum(paid_amount) AS p,
         count(*) FILTER (WHERE upper(trim(bill_status)) = 'PAID') AS np,
         count(*) FILTER (WHERE upper(trim(bill_status)) = 'PARTIAL') AS npa,
         count(*) FILTER (WHERE upper(trim(bill_status)) = 'PENDING') AS npe,
         count(*) FILTER (WHERE upper(trim(bill_status)) = 'OVERDUE') AS no
  FROM bills GROUP BY 1, 2)
SELECT row_number() OVER (ORDER BY m.year_month, m.patient_id)::BIGINT AS bill_key, m.year_month,
       CAST(strftime(last_day(CAST(m.year_month || '-01' AS DATE)), '%Y%m%d') AS INTEGER) AS date_key,
       pk.patient_key::BIGINT AS patient_key, coalesce(ik.insurance_key, -1)::BIGINT AS insurance_key,
       m.total_bills_count::BIGINT, m.a::DECIMAL(20,2), m.c::DECIMAL(20,2), m.r::DECIMAL(20,2), m.p::DECIMAL(20,2),
       m.np::BIGINT, m.npa::BIGINT, m.npe::BIGINT, m.no::BIGINT
FROM monthly m JOIN pk USING (patient_id) LEFT JOIN prim USING (patient_id) LEFT JOIN ik USING (insurance_id)
"""
