"""The monthly KPI report over the star.

Each fact is read once: one aggregate over the month and the one before gives all
figures that come from it, as a row keyed by ``(report_month, segment)``.  Single
figures are columns of that row, and the report joins the rows of the three facts.
Month filters hit the ``year_month`` partition column, so a stored star is pruned to
the two months involved.

Segment rules, kept from the report's definition: the segment (a specialty
code, or ``'ALL'``) narrows only the appointment counts, visit figures and
distinct patients.  Billing figures, booked minutes, active patients and the
previous month of the appointment trend are never segmented, so revenue per
appointment divides all revenue by the segment's appointments.
"""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import AMOUNT, RATE, mean, percent, ratio
from clinicflow.plans.star import Star

_MONTH = re.compile(r"^\d{4}-(0[1-9]|1[0-2])$")
KEY = ["report_month", "segment"]


def previous_month(month: str) -> str:
    """``YYYY-MM`` of the calendar month before ``month``."""
    year, mon = int(month[:4]), int(month[5:7])
    return f"{year - 1}-12" if mon == 1 else f"{year}-{mon - 1:02d}"


def _tag(df: DataFrame, month: str, segment: str) -> DataFrame:
    return df.select(F.lit(month).alias("report_month"), F.lit(segment).alias("segment"), "*")


def _two_months(facts: DataFrame, star: Star, month: str, segment: str) -> DataFrame:
    """Facts of the month and the one before, with ``in_month``, and ``counted`` for those in the month and segment."""
    facts = facts.where(F.col("year_month").isin(month, previous_month(month))).withColumn(
        "in_month", F.col("year_month") == month
    )
    if segment == "ALL":
        return facts.withColumn("counted", F.col("in_month"))
    codes = star.dim_specialty.select("specialty_key", (F.col("specialty_code") == segment).alias("in_segment"))
    in_segment = F.coalesce("in_segment", F.lit(False))
    return facts.join(codes, "specialty_key", "left").withColumn("counted", F.col("in_month") & in_segment)


def appointment_figures(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """Everything the report takes from appointments, in one row."""
    counted, pct = F.col("counted"), F.col("appointment_trend_pct")
    sums = _two_months(star.fact_appointments, star, month, segment).agg(
        F.count_if(counted).alias("total_appointments"),
        F.count_if(counted & (F.col("is_completed") == "Y")).alias("completed"),
        F.count_if(counted & (F.col("is_cancelled") == "Y")).alias("cancelled"),
        F.count_if(counted & (F.col("is_noshow") == "Y")).alias("no_shows"),
        mean(
            F.sum(F.when(F.col("in_month"), F.col("duration_minutes"))),
            F.count(F.when(F.col("in_month"), F.col("duration_minutes"))),
        ).alias("avg_appointment_minutes"),
        F.count_distinct(F.when(counted, F.col("patient_key"))).alias("unique_patients"),
        F.count_if(~F.col("in_month")).alias("_before"),
    )
    total, before = F.col("total_appointments"), F.col("_before")
    return _tag(sums, month, segment).withColumns({
        "completion_rate": percent(F.col("completed"), total),
        "cancellation_rate": percent(F.col("cancelled"), total),
        "noshow_rate": percent(F.col("no_shows"), total),
        "appointments_per_patient": ratio(total, F.col("unique_patients")),
        "appointment_trend_pct": percent(total - before, before),
    }).withColumn("appointment_trend", _direction(pct)).drop("_before")


def billing_figures(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """Everything the report takes from the billing snapshot, in one row; the segment does not apply."""

    def total(column: str, condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col(column))), F.lit(0)).cast(AMOUNT)

    this = F.col("in_month")
    sums = _two_months(star.fact_bills_monthly, star, month, "ALL").agg(
        total("total_bill_amount", this).alias("total_billed"),
        total("total_insurance_covered", this).alias("total_covered"),
        total("total_patient_responsibility", this).alias("total_responsibility"),
        total("total_bill_amount", ~this).alias("_before"),
    )
    insurance_rate = percent(F.col("total_covered"), F.col("total_billed"))
    trend = percent(F.col("total_billed") - F.col("_before"), F.col("_before"))
    return _tag(sums, month, segment).withColumns({
        "insurance_rate": insurance_rate,
        "out_of_pocket_rate": (F.lit(100) - insurance_rate).cast(RATE),
        "revenue_trend_pct": trend,
        "revenue_trend": _direction(trend),
    }).drop("_before")


def visit_metrics(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """Visit count, average visit minutes and average service amount."""
    visits = _two_months(star.fact_visits.where(F.col("year_month") == month), star, month, segment).where("counted")
    return _tag(visits.agg(
        F.count(F.lit(1)).alias("visit_count"),
        mean(F.sum("visit_duration_minutes"), F.count("visit_duration_minutes")).alias("avg_visit_minutes"),
        mean(F.sum("total_service_amount"), F.count("total_service_amount")).alias("avg_visit_amount"),
    ), month, segment)


def _with_active_patients(figures: DataFrame, star: Star) -> DataFrame:
    """Add the number of active patients, and the share of them that was booked."""
    active = star.dim_patient.where((F.col("current_flag") == "Y") & (F.col("is_active") == "Y"))
    return figures.join(active.agg(F.count(F.lit(1)).alias("active_patients"))).withColumn(
        "utilization_rate", percent(F.col("unique_patients"), F.col("active_patients"))
    )


def _revenue_per_appointment() -> Column:
    return ratio(F.col("total_billed"), F.col("total_appointments")).alias("revenue_per_appointment")


def appointment_volume(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """Total, completed, cancelled and no-show appointments of the month."""
    return appointment_figures(star, month, segment).select(*KEY, "total_appointments", "completed", "cancelled", "no_shows")


def appointment_rates(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """Completion, cancellation and no-show rates in percent (0 without rows)."""
    return appointment_figures(star, month, segment).select(*KEY, "completion_rate", "cancellation_rate", "noshow_rate")


def billing_totals(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """Billed, covered and patient-responsibility sums of the month, over all bill statuses."""
    return billing_figures(star, month, segment).select(*KEY, "total_billed", "total_covered", "total_responsibility")


def financial_ratios(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """Revenue per (segment) appointment, insurance share and out-of-pocket share."""
    joined = billing_figures(star, month, segment).join(appointment_figures(star, month, segment), KEY)
    return joined.select(*KEY, _revenue_per_appointment(), "insurance_rate", "out_of_pocket_rate")


def appointment_duration(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """Average booked minutes of all the month's appointments (segment ignored)."""
    return appointment_figures(star, month, segment).select(*KEY, "avg_appointment_minutes")


def patient_engagement(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """Distinct patient versions booked, active patients, appointments per
    patient and the share of active patients booked."""
    return _with_active_patients(appointment_figures(star, month, segment), star).select(
        *KEY, "unique_patients", "active_patients", "appointments_per_patient", "utilization_rate"
    )


def _direction(pct: Column) -> Column:
    return F.when(pct > 0, F.lit("Increase")).when(pct < 0, F.lit("Decrease")).otherwise(F.lit("Stable"))


def appointment_trend(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """This month's (segment) appointments against all of the previous month's."""
    return appointment_figures(star, month, segment).select(*KEY, "appointment_trend_pct", "appointment_trend")


def revenue_trend(star: Star, month: str, segment: str = "ALL") -> DataFrame:
    """This month's billed amount against the previous month's."""
    return billing_figures(star, month, segment).select(*KEY, "revenue_trend_pct", "revenue_trend")


def _ranked(df: DataFrame, measure: str, name: str, k: int) -> DataFrame:
    top = df.orderBy(F.col(measure).desc(), F.col(name).asc_nulls_first()).limit(k)
    order = Window.orderBy(F.col(measure).desc(), F.col(name).asc_nulls_first())
    return top.select(F.row_number().over(order).cast("int").alias("rank"), name, measure)


def top_providers(star: Star, month: str, k: int = 5) -> DataFrame:
    """The ``k`` provider names with most appointments in the month, counting
    only facts bound to current provider versions; ties by name."""
    per_key = star.fact_appointments.where(F.col("year_month") == month).groupBy("provider_key").agg(
        F.count(F.lit(1)).alias("_n")
    )
    current = star.dim_provider.where(F.col("current_flag") == "Y").select("provider_key", "provider_name")
    by_name = per_key.join(current, "provider_key").groupBy("provider_name").agg(
        F.sum("_n").cast("bigint").alias("appt_count")
    )
    return _ranked(by_name, "appt_count", "provider_name", k)


def top_specialties(star: Star, month: str, k: int = 5) -> DataFrame:
    """The ``k`` specialties with most revenue in the month by the report's
    rule: a patient's monthly bill counts once per appointment the patient
    ever had in the specialty.  This deliberately inflates revenue; see
    :func:`clinicflow.operators.analytics.revenue_by_specialty` for the sound
    figure.  Appointments are counted per (patient, specialty) first, so no
    bill is ever paired with individual appointment rows.
    """
    bills = star.fact_bills_monthly.where(F.col("year_month") == month).select(
        "patient_key", "total_bill_amount"
    )
    counts = star.fact_appointments.groupBy("patient_key", "specialty_key").agg(F.count(F.lit(1)).alias("_n"))
    per_key = bills.join(counts, "patient_key").groupBy("specialty_key").agg(
        F.sum(F.col("total_bill_amount") * F.col("_n")).alias("_revenue")
    )
    by_name = per_key.join(star.dim_specialty.select("specialty_key", "specialty_name"), "specialty_key").groupBy(
        "specialty_name"
    ).agg(F.sum("_revenue").cast(AMOUNT).alias("total_revenue"))
    return _ranked(by_name, "total_revenue", "specialty_name", k)


def orphan_bills(bills: DataFrame, visits: DataFrame) -> DataFrame:
    """Bills whose ``visit_id`` is NULL or matches no visit."""
    missing = bills.join(visits.select("visit_id"), "visit_id", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("orphan_bills"))


def undiagnosed_visits(visits: DataFrame, visit_diagnoses: DataFrame) -> DataFrame:
    """Visits without any diagnosis row."""
    missing = visits.join(visit_diagnoses.select("visit_id"), "visit_id", "left_anti")
    return missing.agg(F.count(F.lit(1)).alias("undiagnosed_visits"))


def dormant_patients(patients: DataFrame, appointments: DataFrame, as_of: str | dt.date) -> DataFrame:
    """Active patients with no appointment (any version or status) dated on or
    after ``as_of`` minus 365 days; future bookings count as activity."""
    from clinicflow.functions.columns import as_date

    cutoff = as_date(as_of) - dt.timedelta(days=365)
    recent = appointments.where(F.col("appointment_date") >= F.lit(cutoff)).select("patient_id")
    active = patients.where(F.upper(F.trim(F.col("is_active"))) == "Y")
    return active.join(recent, "patient_id", "left_anti").agg(F.count(F.lit(1)).alias("dormant_patients"))


def validate(star: Star, month: str, segment: str) -> None:
    """Reject a malformed month, an unknown segment or a month the calendar
    does not cover."""
    if not isinstance(month, str) or not _MONTH.match(month):
        raise ValueError(f"report month must be YYYY-MM, got {month!r}")
    if segment != "ALL":
        if star.dim_specialty.where(F.col("specialty_code") == segment).limit(1).count() == 0:
            raise ValueError(f"segment {segment!r} matches no specialty code")
    first_day = dt.date(int(month[:4]), int(month[5:7]), 1)
    if star.dim_date.where(F.col("calendar_date") == F.lit(first_day)).limit(1).count() == 0:
        raise ValueError(f"month {month} lies outside the calendar dimension")


def kpi_report(star: Star, sources, month: str, segment: str = "ALL", as_of: str | dt.date = "2026-03-01") -> DataFrame:
    """All scalar figures of the monthly report as one row, with the quality
    verdict: 'GOOD' when there are no orphan bills and no undiagnosed visits."""
    validate(star, month, segment)

    report = _with_active_patients(appointment_figures(star, month, segment), star)
    report = report.join(billing_figures(star, month, segment), KEY).join(visit_metrics(star, month, segment), KEY)
    for quality in (
        orphan_bills(sources.bills, sources.visits),
        undiagnosed_visits(sources.visits, sources.visit_diagnoses),
        dormant_patients(sources.patients, sources.appointments, as_of),
    ):
        report = report.join(quality)  # one row each
    verdict = F.when((F.col("orphan_bills") == 0) & (F.col("undiagnosed_visits") == 0), F.lit("GOOD")).otherwise(
        F.lit("ISSUES")
    )
    report = report.select("*", _revenue_per_appointment(), verdict.alias("quality_verdict"))
    return report.select(*KPI_REPORT_COLUMNS)


KPI_REPORT_COLUMNS = [
    "report_month", "segment", "total_appointments", "completed", "cancelled", "no_shows",
    "completion_rate", "cancellation_rate", "noshow_rate", "total_billed", "total_covered",
    "total_responsibility", "revenue_per_appointment", "insurance_rate", "out_of_pocket_rate",
    "visit_count", "avg_visit_minutes", "avg_visit_amount", "avg_appointment_minutes",
    "unique_patients", "active_patients", "appointments_per_patient", "utilization_rate",
    "appointment_trend_pct", "appointment_trend", "revenue_trend_pct", "revenue_trend",
    "orphan_bills", "undiagnosed_visits", "dormant_patients", "quality_verdict",
]

# KPI thresholds: id, report column, target, direction.
KPI_TARGETS = [
    ("KPI-001", "completion_rate", 85, "above"),
    ("KPI-002", "cancellation_rate", 5, "below"),
    ("KPI-003", "noshow_rate", 10, "below"),
    ("KPI-004", "revenue_per_appointment", 150, "above"),
    ("KPI-005", "insurance_rate", 75, "above"),
    ("KPI-006", "out_of_pocket_rate", 25, "below"),
    ("KPI-009", "utilization_rate", 50, "above"),
]


def kpi_targets(report: DataFrame) -> DataFrame:
    """One row per KPI with its target and whether it is met (strictly)."""
    rows = [
        F.struct(
            F.lit(kpi_id).alias("kpi_id"),
            F.lit(name).alias("kpi_name"),
            F.col(name).cast(RATE).alias("value"),
            F.lit(target).cast(RATE).alias("target"),
            F.lit(direction).alias("direction"),
        )
        for kpi_id, name, target, direction in KPI_TARGETS
    ]
    exploded = report.select(F.explode(F.array(*rows)).alias("k")).select("k.*")
    met = F.when(F.col("direction") == "above", F.col("value") > F.col("target")).otherwise(
        F.col("value") < F.col("target")
    )
    return exploded.withColumn("met", met)


# Reference SQL (DuckDB) over the source extracts for the defaults above
# (first load as of 2026-03-01, December 2025, all specialties).  A first
# load keeps each appointment's newest version with a known status, patient,
# provider (of a known specialty) and service.
_FIRST_LOAD_APPOINTMENTS_SQL = """
WITH ranked AS (
  SELECT *, upper(trim(status)) AS st,
         row_number() OVER (PARTITION BY appointment_id
                            ORDER BY updated_date DESC NULLS LAST, created_date DESC NULLS LAST,
                                     upper(trim(status)) DESC NULLS LAST) AS rn
  FROM appointments),
facts AS (
  SELECT * FROM ranked r
  WHERE rn = 1
    AND st IN ('SCHEDULED','CONFIRMED','CHECKED_IN','COMPLETED','CANCELLED','NO_SHOW')
    AND EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = r.patient_id)
    AND EXISTS (SELECT 1 FROM providers v JOIN specialties s ON s.specialty_id = v.specialty_id
                WHERE v.provider_id = r.provider_id)
    AND EXISTS (SELECT 1 FROM services x WHERE x.service_id = r.service_id))
"""

APPOINTMENT_VOLUME_SQL = _FIRST_LOAD_APPOINTMENTS_SQL + """
SELECT '2025-12' AS report_month, 'ALL' AS segment,
       count(*)::BIGINT AS total_appointments,
       count(*) FILTER (WHERE st = 'COMPLETED')::BIGINT AS completed,
       count(*) FILTER (WHERE st = 'CANCELLED')::BIGINT AS cancelled,
       count(*) FILTER (WHERE st = 'NO_SHOW')::BIGINT AS no_shows
FROM facts WHERE strftime(appointment_date, '%Y-%m') = '2025-12'
"""

BILLING_TOTALS_SQL = """
SELECT '2025-12' AS report_month, 'ALL' AS segment,
       coalesce(sum(total_amount), 0)::DECIMAL(20,2) AS total_billed,
       coalesce(sum(insurance_covered), 0)::DECIMAL(20,2) AS total_covered,
       coalesce(sum(patient_responsibility), 0)::DECIMAL(20,2) AS total_responsibility
FROM bills b
WHERE strftime(bill_date, '%Y-%m') = '2025-12'
  AND EXISTS (SELECT 1 FROM patients p WHERE p.patient_id = b.patient_id)
"""

ORPHAN_BILLS_SQL = """
SELECT count(*)::BIGINT AS orphan_bills FROM bills b
WHERE b.visit_id IS NULL OR NOT EXISTS (SELECT 1 FROM visits v WHERE v.visit_id = b.visit_id)
"""

UNDIAGNOSED_VISITS_SQL = """
SELECT count(*)::BIGINT AS undiagnosed_visits FROM visits v
WHERE NOT EXISTS (SELECT 1 FROM visit_diagnoses d WHERE d.visit_id = v.visit_id)
"""

DORMANT_PATIENTS_SQL = """
SELECT count(*)::BIGINT AS dormant_patients FROM patients p
WHERE upper(trim(p.is_active)) = 'Y'
  AND NOT EXISTS (SELECT 1 FROM appointments a
                  WHERE a.patient_id = p.patient_id AND a.appointment_date >= DATE '2025-03-01')
"""
