"""No-show features use earlier days only, and the model ranks no-shows higher."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from clinicflow.operators.risk_model import earlier_outcomes, noshow_features, noshow_risk_scores
from clinicflow.plans import queries as q
from clinicflow.sources.reader import latest_appointments
from tests.conftest import assert_same_rows


def test_outcomes_on_the_day_of_booking_are_unknown(spark):
    day = dt.date(2025, 5, 1)
    visits = spark.createDataFrame(
        [(7, day - dt.timedelta(days=1), "COMPLETED"), (7, day, "NO_SHOW"), (7, day + dt.timedelta(days=1), "NO_SHOW")],
        "patient_id long, appointment_date date, status string")
    bookings = spark.createDataFrame(
        [(1, 7, dt.datetime(2025, 5, 1, 23, 0)), (2, 7, dt.datetime(2025, 5, 1)), (3, 8, None)],
        "appointment_id long, patient_id long, created_date timestamp_ntz")
    found = {r.appointment_id: (r.prior_total, r.prior_noshow) for r in earlier_outcomes(visits, bookings).collect()}
    assert found == {1: (1.0, 0.0), 2: (1.0, 0.0), 3: (0.0, 0.0)}


def test_later_outcomes_change_no_features(spark, small):
    """An outcome dated after a booking was made must not reach its features."""
    s = q.raw_sources(spark, small)
    day = dt.date(2025, 4, 1)
    swapped = F.when(F.trim("status") == "COMPLETED", "NO_SHOW").when(F.trim("status") == "NO_SHOW", "COMPLETED")
    later = F.when(F.col("appointment_date") >= day, F.coalesce(swapped, "status")).otherwise(F.col("status"))

    def features(appointments):
        rows = noshow_features(appointments, s.patients, s.providers).drop("label")
        booked = latest_appointments(s.appointments, "appointment_id", "created_date").where(F.col("created_date") < day)
        return rows.join(booked.select("appointment_id"), "appointment_id", "left_semi").collect()

    before, after = features(s.appointments), features(s.appointments.withColumn("status", later))
    assert len(before) > 100
    assert_same_rows(before, after)


def test_no_shows_score_higher(spark, medium):
    s = q.raw_sources(spark, medium)
    labels = latest_appointments(s.appointments, "appointment_id", "status")
    scored = noshow_risk_scores(s.appointments, s.patients, s.providers).join(labels, "appointment_id").toPandas()
    ranks, missed = scored["no_show_probability"].rank(), scored["status"].str.strip().str.upper() == "NO_SHOW"
    n, m = missed.sum(), (~missed).sum()
    assert (ranks[missed].sum() - n * (n + 1) / 2) / (n * m) >= 0.62
