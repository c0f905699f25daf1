"""Business rules stated in prose, flagged in bulk.

Each rule returns violating rows as ``(table_name, rule, row_key)``, like the
schema audits.  Rules that need the current state of an appointment use its
newest version.  ``as_of`` replaces the clock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_date, norm_code, row_key
from clinicflow.operators.analytics import place_in_slots
from clinicflow.sources.reader import latest_appointments

PEDIATRICS_CODE = "PED"
ADULT_AGE = 18
RECENT_DAYS = 30


def _flag(df: DataFrame, table: str, rule: str, *key_cols: str) -> DataFrame:
    return df.select(
        F.lit(table).alias("table_name"), F.lit(f"rule:{rule}").alias("rule"),
        row_key(*[F.col(c) for c in key_cols]).alias("row_key"),
    )


def audit_business_rules(
    providers: DataFrame,
    appointments: DataFrame,
    visits: DataFrame,
    visit_services: DataFrame,
    visit_diagnoses: DataFrame,
    patient_insurance: DataFrame,
    patients: DataFrame,
    specialties: DataFrame,
    provider_schedules: DataFrame,
    claims: DataFrame,
    as_of: str | dt.date = "2026-03-01",
) -> DataFrame:
    """Flag rows breaking the clinic's business rules:

    * ``expired_licence`` — an active provider whose licence expired before ``as_of``;
    * ``visit_without_service`` / ``visit_without_diagnosis`` — a completed visit lacking lines;
    * ``cancelled_without_note`` — a cancelled appointment with no note;
    * ``policy_after_appointment`` — a booking before every policy of an insured patient starts;
    * ``future_completion`` — a COMPLETED appointment dated after ``as_of``;
    * ``booked_before_creation`` — an appointment dated before the day it was created;
    * ``minor_outside_pediatrics`` — a patient under 18 booked outside Pediatrics;
    * ``outside_schedule`` — an appointment in no active slot of its provider's weekly schedule;
    * ``inactive_patient_booked`` — an inactive patient booked within 30 days before ``as_of``;
    * ``overlapping_booking`` — an appointment overlapping another of the same provider;
    * ``provider_without_schedule`` — an active provider with no active weekly slot;
    * ``approved_above_claimed`` — a claim of which more was approved than claimed.
    """
    as_of = as_date(as_of)
    day = F.lit(as_of)
    latest = latest_appointments(appointments).withColumn("_status", norm_code(F.col("status")))
    flags = []

    active = norm_code(F.col("is_active")) == "Y"
    flags.append(_flag(providers.where(active & (F.col("license_expiry_date") < day)),
                       "providers", "expired_licence", "provider_id"))

    slots = provider_schedules.where(active).select("provider_id")
    flags.append(_flag(providers.where(active).join(slots, "provider_id", "left_anti"),
                       "providers", "provider_without_schedule", "provider_id"))
    flags.append(_flag(claims.where(F.col("approved_amount") > F.col("claim_amount")),
                       "claims", "approved_above_claimed", "claim_id"))

    completed = visits.where(norm_code(F.col("visit_status")) == "COMPLETED")
    flags.append(_flag(completed.join(visit_services.select("visit_id"), "visit_id", "left_anti"),
                       "visits", "visit_without_service", "visit_id"))
    flags.append(_flag(completed.join(visit_diagnoses.select("visit_id"), "visit_id", "left_anti"),
                       "visits", "visit_without_diagnosis", "visit_id"))

    # All rules on single appointments in one pass.
    first_policy = patient_insurance.groupBy("patient_id").agg(F.min("effective_date").alias("first_policy"))
    people = patients.select("patient_id", "date_of_birth", norm_code(F.col("is_active")).alias("patient_active"))
    codes = providers.select("provider_id", "specialty_id").join(
        specialties.select("specialty_id", norm_code(F.col("specialty_code")).alias("code")), "specialty_id"
    ).select("provider_id", "code")
    status, on = F.col("_status"), F.col("appointment_date")
    age = F.floor(F.datediff(on, F.col("date_of_birth")) * 4 / 1461)
    broken = {
        "cancelled_without_note": (status == "CANCELLED") & F.col("notes").isNull(),
        "policy_after_appointment": on < F.col("first_policy"),
        "future_completion": (status == "COMPLETED") & (on > day),
        "booked_before_creation": on < F.to_date("created_date"),
        "minor_outside_pediatrics": (age < ADULT_AGE) & (F.col("code") != PEDIATRICS_CODE),
        "inactive_patient_booked": (F.col("patient_active") == "N") & on.between(F.date_sub(day, RECENT_DAYS), day),
    }
    known = latest.join(first_policy, "patient_id", "left").join(people, "patient_id", "left").join(codes, "provider_id", "left")
    names = F.array_compact(F.array(*[F.when(rule, F.lit(f"rule:{name}")) for name, rule in broken.items()]))
    flags.append(known.select(
        F.lit("appointments").alias("table_name"), F.explode(names).alias("rule"), row_key(F.col("appointment_id")).alias("row_key")
    ))

    placed = place_in_slots(appointments, provider_schedules.where(active))
    flags.append(_flag(placed.where("schedule_id IS NULL"), "appointments", "outside_schedule", "appointment_id"))
    flags.append(_flag(overlapping_ids(latest), "appointments", "overlapping_booking", "appointment_id"))

    out = flags[0]
    for f in flags[1:]:
        out = out.unionByName(f)
    return out.distinct()


def overlapping_ids(latest: DataFrame) -> DataFrame:
    """Ids of current, non-cancelled appointments overlapping another booking
    of the same provider, found with the sweep of
    :func:`clinicflow.operators.lifecycle.overlapping_appointments`."""
    from clinicflow.operators.lifecycle import overlap_scores

    scored = overlap_scores(latest)
    return scored.where((F.col("_earlier_overlaps") > 0) | F.coalesce(F.col("_later"), F.lit(False))).select(
        "appointment_id"
    )
