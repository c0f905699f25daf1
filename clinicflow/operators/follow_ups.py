"""Patients to call back because a recommended follow-up never took place."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_date, norm_code
from clinicflow.sources.reader import latest_appointments


def overdue_follow_ups(visits: DataFrame, appointments: DataFrame, providers: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Visits whose follow-up was due before ``as_of`` without another booking after them in the same field.

    The field is the provider's specialty, or the provider alone if unknown.
    Cancelled and missed appointments don't count as bookings.
    """
    fields = providers.select("provider_id", F.concat(F.lit("specialty "), "specialty_id").alias("field")).distinct()

    def in_field(rows: DataFrame) -> DataFrame:
        alone = F.concat(F.lit("provider "), "provider_id")
        return rows.join(fields, "provider_id", "left").withColumn("field", F.coalesce("field", alone))

    booked = in_field(latest_appointments(appointments, "appointment_id", "patient_id", "provider_id", "appointment_date", "status"))
    booked = booked.where(~F.coalesce(norm_code(F.col("status")).isin("CANCELLED", "NO_SHOW"), F.lit(False))).alias("b")
    day = F.lit(as_date(as_of))
    due = in_field(visits.where("follow_up_days IS NOT NULL")).withColumn(
        "due_date", F.date_add("visit_date", F.col("follow_up_days").cast("int"))
    ).where(F.col("due_date") < day).alias("v")
    later = (
        (F.col("b.patient_id") == F.col("v.patient_id")) & (F.col("b.field") == F.col("v.field"))
        & (F.col("b.appointment_date") > F.col("v.visit_date")) & (F.col("b.appointment_id") != F.col("v.appointment_id"))
    )
    return due.join(booked, later, "left_anti").select(
        "visit_id", "patient_id", "provider_id", "due_date", F.datediff(day, "due_date").alias("days_overdue")
    )


# Reference SQL (DuckDB) over the source extracts.
OVERDUE_FOLLOW_UPS_SQL = """
WITH booked AS (
  SELECT a.*, p.specialty_id FROM appointments a LEFT JOIN providers p USING (provider_id)
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY a.updated_date DESC NULLS LAST,
                             a.created_date DESC NULLS LAST, a.status DESC NULLS LAST) = 1),
due AS (
  SELECT v.*, p.specialty_id, v.visit_date + v.follow_up_days::INT AS due_date
  FROM visits v LEFT JOIN providers p USING (provider_id) WHERE v.follow_up_days IS NOT NULL)
SELECT visit_id, patient_id, provider_id, due_date, DATE '2026-03-01' - due_date
FROM due d
WHERE due_date < DATE '2026-03-01' AND NOT EXISTS (
  SELECT 1 FROM booked b
  WHERE b.patient_id = d.patient_id AND b.appointment_id <> d.appointment_id AND b.appointment_date > d.visit_date
    AND coalesce(upper(trim(b.status)), '') NOT IN ('CANCELLED', 'NO_SHOW')
    AND (b.provider_id = d.provider_id OR b.specialty_id = d.specialty_id))
"""
