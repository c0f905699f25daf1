"""No-show risk: features known at booking time and a logistic model.

Features per appointment, all as of its ``created_date``: lead time in
days, weekday and hour, the patient's age, the patient's earlier appointments
and outcomes, and the smoothed no-show rates of the service, provider and
specialty.  Only outcomes dated before the booking was made count anywhere.

History is an as-of lookup done without pairing appointments: outcomes are
counted per (patient, day) and accumulated over days, and each booking reads
the running totals of the last day strictly before its creation; likewise for
services, providers and specialties.  Every step is bounded by the number of
distinct days, so a patient or provider with a huge share of bookings stays
cheap.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_date, norm_code
from clinicflow.session import reliable_checkpoint
from clinicflow.sources.reader import latest_appointments

#: A rate starts as if so many outcomes with this share of no-shows were known.
SMOOTHING, USUAL_SHARE = 20.0, 0.1
HISTORY = ("prior_total", "prior_noshow", "prior_completed", "prior_cancelled")
RATES = {"service_id": "service_rate", "provider_id": "provider_rate", "specialty_id": "specialty_rate"}
FEATURES = [
    "lead_days", "log_lead", "weekday", "hour", "age", "service_rate", "provider_rate", "specialty_rate",
    "prior_total", "prior_noshow", "prior_completed", "prior_cancelled", "prior_noshow_share",
]


def earlier_outcomes(appointments: DataFrame, bookings: DataFrame, key: str = "patient_id") -> DataFrame:
    """Per booking ``(appointment_id, key, created_date)``: counts of current
    appointments with the same ``key`` on days before that of ``created_date``."""
    status = norm_code(F.col("status"))
    per_day = appointments.groupBy(key, F.col("appointment_date").alias("day")).agg(
        F.count(F.lit(1)).alias("n_total"),
        F.count(F.when(status == "NO_SHOW", 1)).alias("n_noshow"),
        F.count(F.when(status == "COMPLETED", 1)).alias("n_completed"),
        F.count(F.when(status == "CANCELLED", 1)).alias("n_cancelled"),
    )
    upto = Window.partitionBy(key).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    running = per_day.select(
        key, "day", F.lit(0).alias("kind"),
        *[F.sum(src).over(upto).alias(dst) for src, dst in zip(
            ("n_total", "n_noshow", "n_completed", "n_cancelled"), HISTORY)],
    )
    keyed = bookings.withColumn("day", F.date_sub(F.to_date("created_date"), 1))
    asked = keyed.select(key, "day").distinct().select(
        key, "day", F.lit(1).alias("kind"), *[F.lit(None).cast("bigint").alias(h) for h in HISTORY]
    )
    order = Window.partitionBy(key).orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    answered = running.unionByName(asked).select(
        key, "day", "kind",
        *[F.coalesce(F.last(h, ignorenulls=True).over(order), F.lit(0)).alias(h) for h in HISTORY],
    ).where(F.col("kind") == 1).drop("kind")
    return keyed.join(answered, [key, "day"], "left").select(
        "appointment_id", *[F.coalesce(F.col(h), F.lit(0)).cast("double").alias(h) for h in HISTORY]
    )


def noshow_features(appointments: DataFrame, patients: DataFrame, providers: DataFrame) -> DataFrame:
    """Labelled current appointments (COMPLETED or NO_SHOW) with booking-time features."""
    latest = latest_appointments(
        appointments, "appointment_id", "patient_id", "provider_id", "service_id", "appointment_date", "start_time",
        "status", "created_date",
    )
    latest = latest.join(providers.select("provider_id", "specialty_id").dropDuplicates(["provider_id"]), "provider_id", "left")
    labelled = latest.where(norm_code(F.col("status")).isin("COMPLETED", "NO_SHOW")).select(
        "appointment_id", "patient_id", "provider_id", "service_id", "specialty_id", "appointment_date", "start_time",
        "created_date", (norm_code(F.col("status")) == "NO_SHOW").cast("double").alias("label"),
    )
    history = earlier_outcomes(latest, labelled.select("appointment_id", "patient_id", "created_date"))
    for key, name in RATES.items():
        known = earlier_outcomes(latest, labelled.select("appointment_id", key, "created_date"), key)
        rate = (F.col("prior_noshow") + USUAL_SHARE * SMOOTHING) / (F.col("prior_noshow") + F.col("prior_completed") + SMOOTHING)
        history = history.join(known.select("appointment_id", rate.alias(name)), "appointment_id")
    births = patients.select("patient_id", "date_of_birth").dropDuplicates(["patient_id"])
    return (
        labelled.join(history, "appointment_id", "left")
        .join(births, "patient_id", "left")
        .select(
            "appointment_id", "appointment_date", "label", *RATES.values(),
            F.datediff("appointment_date", F.to_date("created_date")).cast("double").alias("lead_days"),
            F.log1p(F.greatest(F.datediff("appointment_date", F.to_date("created_date")), F.lit(0)).cast("double"))
            .alias("log_lead"),
            F.dayofweek("appointment_date").cast("double").alias("weekday"),
            F.hour("start_time").cast("double").alias("hour"),
            F.coalesce(F.floor(F.datediff(F.to_date("created_date"), "date_of_birth") * 4 / 1461), F.lit(-1))
            .cast("double").alias("age"),
            *HISTORY,
            (F.col("prior_noshow") / F.greatest(F.col("prior_total"), F.lit(1.0))).alias("prior_noshow_share"),
        )
    )


def noshow_risk_scores(
    appointments: DataFrame,
    patients: DataFrame,
    providers: DataFrame,
    train_before: str | dt.date = "2025-07-01",
    score_from: str | dt.date = "2025-07-01",
    score_to: str | dt.date = "2026-02-28",
) -> DataFrame:
    """Train on labelled appointments dated before ``train_before`` and score
    those dated from ``score_from`` to ``score_to``:
    ``(appointment_id, no_show_probability)``."""
    feats = reliable_checkpoint(noshow_features(appointments, patients, providers))
    train = feats.where(F.col("appointment_date") < F.lit(as_date(train_before)))
    score = feats.where(F.col("appointment_date").between(F.lit(as_date(score_from)), F.lit(as_date(score_to))))
    # Rows missing a booking stamp or time get neutral zeros rather than NaN.
    train = train.fillna(0.0, subset=FEATURES)
    score = score.fillna(0.0, subset=FEATURES)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="features", handleInvalid="keep")
    learner = LogisticRegression(labelCol="label", featuresCol="features", maxIter=100, regParam=0.01)
    model = Pipeline(stages=[assembler, learner]).fit(train)
    scored = model.transform(score)
    return scored.select(
        "appointment_id", vector_to_array(F.col("probability"))[1].alias("no_show_probability")
    )
