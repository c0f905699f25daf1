"""Operational analytics over the source tables.

Every operator here aggregates before it joins wherever the grain allows,
so hot patients or providers are combined map-side before a shuffle.
"""

from __future__ import annotations

import calendar
import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DecimalType

from clinicflow.functions.columns import (
    AMOUNT,
    count_when,
    mean,
    minutes_between,
    norm_code,
    percent,
    ratio,
    rounded_quotient,
    year_month,
)
from clinicflow.operators.derive import expand_schedules
from clinicflow.sources.reader import latest_appointments


def _status_is(column: str, *values: str) -> Column:
    return norm_code(F.col(column)).isin(*values)


def collected_revenue(bills: DataFrame, visits: DataFrame) -> DataFrame:
    """Per month: revenue of PAID and PARTIAL bills, completed visits, and
    revenue per completed visit.  One grouped pass over both inputs."""
    money = bills.select(
        year_month(F.col("bill_date")).alias("year_month"),
        F.when(_status_is("bill_status", "PAID", "PARTIAL"), F.col("total_amount")).alias("_collected"),
        F.lit(0).alias("_completed"),
    )
    done = visits.select(
        year_month(F.col("visit_date")).alias("year_month"),
        F.lit(None).cast(DecimalType(10, 2)).alias("_collected"),
        F.when(_status_is("visit_status", "COMPLETED"), 1).otherwise(0).alias("_completed"),
    )
    agg = money.unionByName(done).where(F.col("year_month").isNotNull()).groupBy("year_month").agg(
        F.coalesce(F.sum("_collected"), F.lit(0)).cast(AMOUNT).alias("collected_revenue"),
        F.sum("_completed").cast("bigint").alias("completed_visits"),
    )
    return agg.select(
        "year_month", "collected_revenue", "completed_visits",
        ratio(F.col("collected_revenue"), F.col("completed_visits")).alias("revenue_per_visit"),
    )


def patient_cost_share(bills: DataFrame) -> DataFrame:
    """Per bill month: insurer coverage rate, average patient responsibility
    and the patient's share of billed amounts."""
    agg = bills.groupBy(year_month(F.col("bill_date")).alias("year_month")).agg(
        F.coalesce(F.sum("total_amount"), F.lit(0)).alias("_billed"),
        F.coalesce(F.sum("insurance_covered"), F.lit(0)).alias("_covered"),
        F.coalesce(F.sum("patient_responsibility"), F.lit(0)).alias("_resp"),
        F.count("patient_responsibility").alias("_resp_n"),
    )
    return agg.select(
        "year_month",
        percent(F.col("_covered"), F.col("_billed")).alias("coverage_rate"),
        ratio(F.col("_resp"), F.col("_resp_n")).alias("avg_responsibility"),
        percent(F.col("_resp"), F.col("_billed")).alias("out_of_pocket_pct"),
    )


def follow_up_days(visits: DataFrame) -> DataFrame:
    """Per visit month: visits, those with a recommended follow-up, and the
    average recommended interval."""
    agg = visits.groupBy(year_month(F.col("visit_date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.count("follow_up_days").alias("with_follow_up"),
        F.sum("follow_up_days").alias("_days"),
    )
    return agg.select(
        "year_month", "visits", "with_follow_up",
        mean(F.col("_days"), F.col("with_follow_up")).alias("avg_follow_up_days"),
    )


def revenue_by_specialty(bills: DataFrame, visits: DataFrame, providers: DataFrame, specialties: DataFrame) -> DataFrame:
    """Monthly billed revenue per specialty code, each bill counted once
    under its visit provider's specialty (NULL when any link is missing)."""
    codes = providers.select("provider_id", "specialty_id").join(
        specialties.select("specialty_id", F.upper(F.col("specialty_code")).alias("specialty_code")),
        "specialty_id",
    ).select("provider_id", "specialty_code")
    visit_codes = visits.select("visit_id", "provider_id").join(codes, "provider_id").select("visit_id", "specialty_code")
    attributed = bills.select("visit_id", "bill_date", "total_amount").join(visit_codes, "visit_id", "left")
    return attributed.groupBy(year_month(F.col("bill_date")).alias("year_month"), "specialty_code").agg(
        F.count(F.lit(1)).alias("bills"),
        F.coalesce(F.sum("total_amount"), F.lit(0)).cast(AMOUNT).alias("total_revenue"),
    )


def _hhmm(ts: Column) -> Column:
    return F.date_format(ts, "HH:mm")


def place_in_slots(appointments: DataFrame, schedules: DataFrame) -> DataFrame:
    """Each current appointment with its provider's slot that contains it:
    ``schedule_id`` (the smallest when several do; NULL when none) and ``location``."""
    appts = latest_appointments(
        appointments, "appointment_id", "patient_id", "provider_id", "appointment_date", "start_time", "end_time"
    ).select(
        "appointment_id", "patient_id", "provider_id",
        F.dayofweek("appointment_date").alias("_dow"),
        _hhmm(F.col("start_time")).alias("_from"),
        _hhmm(F.col("end_time")).alias("_to"),
    )
    slots = schedules.select(
        F.col("provider_id").alias("_sp"), F.col("day_of_week").alias("_sd"),
        F.col("start_time").alias("_ss"), F.col("end_time").alias("_se"), "schedule_id", "location",
    )
    cond = (
        (F.col("provider_id") == F.col("_sp")) & (F.col("_dow") == F.col("_sd"))
        & (F.col("_ss") <= F.col("_from")) & (F.col("_to") <= F.col("_se"))
    )
    matched = appts.join(slots, cond, "left")
    best = matched.groupBy("appointment_id", "patient_id").agg(
        F.min(F.when(F.col("schedule_id").isNotNull(), F.struct("schedule_id", "location"))).alias("_slot")
    )
    return best.select("appointment_id", "patient_id", "_slot.schedule_id", "_slot.location")


def patients_by_location(appointments: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct patients and appointments per clinic location."""
    placed = place_in_slots(appointments, expand_schedules(providers))
    return placed.groupBy("location").agg(
        F.count_distinct("patient_id").alias("unique_patients"),
        F.count(F.lit(1)).alias("appointments"),
    )


def _slot_minutes(start: Column, end: Column) -> Column:
    def mins(c: Column) -> Column:
        return F.substring(c, 1, 2).cast("int") * 60 + F.substring(c, 4, 2).cast("int")

    return mins(end) - mins(start)


def provider_utilization(appointments: DataFrame, providers: DataFrame, month: str = "2025-12") -> DataFrame:
    """Completed appointment hours as a share of scheduled hours per provider
    for one month."""
    year, mon = int(month[:4]), int(month[5:7])
    first = dt.date(year, mon, 1)
    last = dt.date(year, mon, calendar.monthrange(year, mon)[1])
    spark = appointments.sparkSession
    weekday_counts = spark.range(1).select(
        F.explode(F.sequence(F.lit(first), F.lit(last), F.expr("INTERVAL 1 DAY"))).alias("d")
    ).groupBy(F.dayofweek("d").alias("day_of_week")).agg(F.count(F.lit(1)).alias("_days"))
    schedules = expand_schedules(providers).where(F.col("is_active") == "Y")
    scheduled = schedules.join(weekday_counts, "day_of_week").groupBy("provider_id").agg(
        F.sum(_slot_minutes(F.col("start_time"), F.col("end_time")) * F.col("_days")).alias("_sched")
    )
    worked = latest_appointments(
        appointments, "provider_id", "appointment_date", "start_time", "end_time", "status"
    ).where(
        _status_is("status", "COMPLETED")
        & (F.col("appointment_date") >= F.lit(first)) & (F.col("appointment_date") <= F.lit(last))
    ).groupBy("provider_id").agg(F.sum(minutes_between(F.col("start_time"), F.col("end_time"))).alias("_worked"))
    joined = scheduled.where(F.col("_sched") > 0).join(worked, "provider_id", "left").withColumn(
        "_worked", F.coalesce(F.col("_worked"), F.lit(0))
    )
    return joined.select(
        "provider_id",
        rounded_quotient(F.col("_sched"), F.lit(60)).cast(AMOUNT).alias("scheduled_hours"),
        rounded_quotient(F.col("_worked"), F.lit(60)).cast(AMOUNT).alias("appointment_hours"),
        rounded_quotient(F.col("_worked"), F.col("_sched"), 100).cast(AMOUNT).alias("utilization_rate"),
    )


def orphaned_appointments(appointments: DataFrame, visits: DataFrame) -> DataFrame:
    """Share of current COMPLETED appointments without any visit."""
    current = latest_appointments(appointments, "appointment_id", "status")
    done = current.where(_status_is("status", "COMPLETED")).select("appointment_id")
    visited = visits.select("appointment_id").where(F.col("appointment_id").isNotNull()).distinct().withColumn(
        "_v", F.lit(True)
    )
    agg = done.join(visited, "appointment_id", "left").agg(
        F.count(F.lit(1)).alias("completed_appointments"),
        count_when(F.col("_v").isNull()).alias("without_visit"),
    )
    return agg.select(
        "completed_appointments", "without_visit",
        percent(F.col("without_visit"), F.col("completed_appointments")).alias("orphaned_rate"),
    )


def diagnosis_completeness(visits: DataFrame, visit_diagnoses: DataFrame) -> DataFrame:
    """Completed visits lacking a primary diagnosis; visits with any diagnosis."""
    per_visit = visit_diagnoses.groupBy("visit_id").agg(
        F.max(F.when(norm_code(F.col("is_primary")) == "Y", F.lit(1)).otherwise(0)).alias("_primary")
    )
    joined = visits.select("visit_id", "visit_status").join(per_visit, "visit_id", "left")
    completed = _status_is("visit_status", "COMPLETED")
    agg = joined.agg(
        count_when(completed).alias("completed_visits"),
        count_when(completed & ~F.coalesce(F.col("_primary") == 1, F.lit(False))).alias("missing_primary"),
        F.count(F.lit(1)).alias("visits"),
        count_when(F.col("_primary").isNotNull()).alias("_with_any"),
    )
    return agg.select(
        "completed_visits", "missing_primary",
        percent(F.col("missing_primary"), F.col("completed_visits")).alias("missing_primary_rate"),
        "visits",
        percent(F.col("_with_any"), F.col("visits")).alias("with_diagnosis_rate"),
    )


def expected_bill_totals(visit_services: DataFrame) -> DataFrame:
    """Per visit: Σ over distinct lines of quantity × price × (1 − discount%),
    each line rounded to cents; NULL discount as 0, above 100 as 100."""
    lines = visit_services.groupBy("visit_id", "service_id").agg(
        F.max(F.struct("quantity", "unit_price", "discount_percentage")).alias("_l")
    )
    disc = F.least(F.coalesce(F.col("_l.discount_percentage"), F.lit(0)), F.lit(100))
    line_total = F.round(
        F.col("_l.quantity") * F.col("_l.unit_price") * (F.lit(100) - disc) / F.lit(100), 2
    )
    return lines.groupBy("visit_id").agg(F.sum(line_total).cast(AMOUNT).alias("expected_total"))


def reconcile_bills(bills: DataFrame, visit_services: DataFrame) -> DataFrame:
    """Bills disagreeing with their visit's lines or their own amount rules."""
    joined = bills.where(F.col("visit_id").isNotNull()).join(
        expected_bill_totals(visit_services), "visit_id", "left"
    ).withColumn("expected_total", F.coalesce(F.col("expected_total"), F.lit(0).cast(AMOUNT)))
    issues = F.array_compact(F.array(
        F.when(F.col("total_amount") != F.col("expected_total"), F.lit("total")),
        F.when(F.col("insurance_covered") > F.col("total_amount"), F.lit("covered")),
        F.when(
            F.col("patient_responsibility") != F.col("total_amount") - F.col("insurance_covered"),
            F.lit("responsibility"),
        ),
    ))
    return joined.select(
        "bill_id", F.explode(issues).alias("issue"), "total_amount", "expected_total"
    )


def enriched_visits(
    visits: DataFrame,
    bills: DataFrame,
    visit_services: DataFrame,
    visit_diagnoses: DataFrame,
    services: DataFrame,
    appointments: DataFrame,
) -> DataFrame:
    """Each visit with its first bill, line and diagnosis counts, list-price
    amount, booked and actual minutes.  Every child table is reduced to one
    row per visit before it is joined."""
    first_bill = bills.where(F.col("visit_id").isNotNull()).groupBy("visit_id").agg(
        F.min(F.struct("bill_id", "bill_date", "total_amount")).alias("_b")
    )
    prices = services.select("service_id", "standard_price")
    lines = visit_services.groupBy("visit_id", "service_id").agg(F.max("quantity").alias("quantity"))
    line_stats = lines.join(prices, "service_id", "left").groupBy("visit_id").agg(
        F.count(F.lit(1)).alias("service_lines"),
        F.sum(F.col("standard_price") * F.col("quantity")).alias("_list"),
    )
    diag = visit_diagnoses.groupBy("visit_id").agg(F.count(F.lit(1)).alias("diagnoses"))
    booked = latest_appointments(appointments, "appointment_id", "start_time", "end_time").select(
        "appointment_id", minutes_between(F.col("start_time"), F.col("end_time")).alias("booked_minutes")
    )
    joined = (
        visits.join(first_bill, "visit_id", "left")
        .join(line_stats, "visit_id", "left")
        .join(diag, "visit_id", "left")
        .join(booked, "appointment_id", "left")
    )
    return joined.select(
        "visit_id",
        F.col("_b.bill_id").alias("bill_id"),
        F.col("_b.bill_date").alias("bill_date"),
        F.col("_b.total_amount").alias("billed_amount"),
        F.coalesce(F.col("service_lines"), F.lit(0)).cast("bigint").alias("service_lines"),
        F.coalesce(F.col("diagnoses"), F.lit(0)).cast("bigint").alias("diagnoses"),
        F.coalesce(F.col("_list"), F.lit(0)).cast(AMOUNT).alias("list_amount"),
        "booked_minutes",
        minutes_between(F.col("check_in_time"), F.col("check_out_time")).alias("actual_minutes"),
    )


def enriched_appointments(appointments: DataFrame, visits: DataFrame, services: DataFrame) -> DataFrame:
    """Each current appointment with its first visit's actual minutes and its
    service's list price."""
    first_visit = visits.where(F.col("appointment_id").isNotNull()).groupBy("appointment_id").agg(
        F.min(F.struct("visit_id", "check_in_time", "check_out_time")).alias("_v")
    )
    current = latest_appointments(appointments, "appointment_id", "service_id", "start_time", "end_time")
    joined = current.join(first_visit, "appointment_id", "left").join(
        services.select("service_id", "standard_price"), "service_id", "left"
    )
    return joined.select(
        "appointment_id",
        minutes_between(F.col("start_time"), F.col("end_time")).alias("booked_minutes"),
        F.col("_v.visit_id").alias("visit_id"),
        minutes_between(F.col("_v.check_in_time"), F.col("_v.check_out_time")).alias("actual_minutes"),
        F.col("standard_price").alias("list_price"),
    )


def patient_monthly_snapshot(
    appointments: DataFrame, visits: DataFrame, bills: DataFrame, patients: DataFrame
) -> DataFrame:
    """Per patient and month: appointments, no-shows, cancellations, visits,
    billed revenue, average visit minutes and active flag.

    The three activity streams are stacked and grouped once, instead of
    full outer joins, so partial aggregation happens map-side.
    """
    zero = F.lit(0)
    none_amount = F.lit(None).cast(DecimalType(10, 2))
    none_minutes = F.lit(None).cast("bigint")
    status = norm_code(F.col("status"))
    appts = latest_appointments(appointments, "patient_id", "appointment_date", "status").select(
        "patient_id", year_month(F.col("appointment_date")).alias("year_month"),
        F.lit(1).alias("_a"), F.when(status == "NO_SHOW", 1).otherwise(0).alias("_ns"),
        F.when(status == "CANCELLED", 1).otherwise(0).alias("_c"), zero.alias("_v"),
        none_amount.alias("_rev"), none_minutes.alias("_min"),
    )
    vis = visits.select(
        "patient_id", year_month(F.col("visit_date")).alias("year_month"),
        zero.alias("_a"), zero.alias("_ns"), zero.alias("_c"), F.lit(1).alias("_v"), none_amount.alias("_rev"),
        minutes_between(F.col("check_in_time"), F.col("check_out_time")).alias("_min"),
    )
    bil = bills.select(
        "patient_id", year_month(F.col("bill_date")).alias("year_month"),
        zero.alias("_a"), zero.alias("_ns"), zero.alias("_c"), zero.alias("_v"),
        F.col("total_amount").alias("_rev"), none_minutes.alias("_min"),
    )
    agg = appts.unionByName(vis).unionByName(bil).groupBy("patient_id", "year_month").agg(
        F.sum("_a").cast("bigint").alias("appointments"),
        F.sum("_ns").cast("bigint").alias("no_shows"),
        F.sum("_c").cast("bigint").alias("cancelled"),
        F.sum("_v").cast("bigint").alias("visits"),
        F.coalesce(F.sum("_rev"), F.lit(0)).cast(AMOUNT).alias("revenue"),
        F.sum("_min").alias("_minutes"),
        F.count("_min").alias("_timed"),
    )
    active = patients.select("patient_id", "is_active").dropDuplicates(["patient_id"])
    return agg.join(active, "patient_id", "left").select(
        "patient_id", "year_month", "appointments", "no_shows", "cancelled", "visits", "revenue",
        mean(F.col("_minutes"), F.col("_timed")).alias("avg_visit_minutes"),
        "is_active",
    )


def approx_monthly_unique_patients(appointments: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per appointment month: exact appointment count and an HLL estimate of
    distinct patients.  ``hll_sketch_agg`` sketches are mergeable, so month
    estimates union without rescanning (see :func:`merge_patient_sketches`)."""
    monthly = monthly_patient_sketches(appointments, lg_config_k)
    return monthly.select(
        "year_month", "appointments", F.hll_sketch_estimate("sketch").cast("bigint").alias("approx_patients")
    )


def monthly_patient_sketches(appointments: DataFrame, lg_config_k: int = 14) -> DataFrame:
    """Per month: appointments and a binary HLL sketch of patient ids."""
    current = latest_appointments(appointments, "patient_id", "appointment_date")
    return current.groupBy(year_month(F.col("appointment_date")).alias("year_month")).agg(
        F.count(F.lit(1)).alias("appointments"),
        F.hll_sketch_agg(F.col("patient_id"), lg_config_k).alias("sketch"),
    )


def merge_patient_sketches(sketches: DataFrame) -> DataFrame:
    """Distinct-patient estimate over any set of monthly sketches."""
    return sketches.agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).cast("bigint").alias("approx_patients"))


def approx_visit_duration_quantiles(
    visits: DataFrame, providers: DataFrame, specialties: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile of visit minutes per specialty.

    ``percentile_approx`` keeps a mergeable summary per group, so a large
    specialty is combined map-side rather than collected into one task.
    """
    codes = providers.select("provider_id", "specialty_id").join(
        specialties.select("specialty_id", F.upper(F.col("specialty_code")).alias("specialty_code")), "specialty_id"
    ).select("provider_id", "specialty_code")
    minutes = visits.select(
        "provider_id", minutes_between(F.col("check_in_time"), F.col("check_out_time")).alias("m")
    ).where(F.col("m").isNotNull()).join(codes, "provider_id", "left")
    agg = minutes.groupBy("specialty_code").agg(
        F.count(F.lit(1)).alias("visits"),
        F.percentile_approx("m", [0.5, 0.9], accuracy).alias("_q"),
    )
    return agg.select(
        "specialty_code", "visits",
        F.col("_q")[0].cast("double").alias("p50_minutes"),
        F.col("_q")[1].cast("double").alias("p90_minutes"),
    )


# Reference SQL (DuckDB) over the source extracts.  Ratios are rounded in
# integers: for n >= 0 and d > 0, (200 * n + d) // (2 * d) is n / d in
# hundredths, rounded half away from zero.
_LATEST_APPOINTMENTS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY appointment_id
                                 ORDER BY updated_date DESC NULLS LAST, created_date DESC NULLS LAST,
                                          status DESC NULLS LAST) AS rn
    FROM appointments) WHERE rn = 1)
"""

ORPHANED_APPOINTMENTS_SQL = _LATEST_APPOINTMENTS_SQL + """
, done AS (
  SELECT l.appointment_id,
         EXISTS (SELECT 1 FROM visits v WHERE v.appointment_id = l.appointment_id) AS visited
  FROM latest l WHERE upper(trim(l.status)) = 'COMPLETED')
SELECT count(*)::BIGINT AS completed_appointments,
       count(*) FILTER (WHERE NOT visited)::BIGINT AS without_visit,
       CASE WHEN count(*) > 0
            THEN ((20000 * count(*) FILTER (WHERE NOT visited) + count(*)) // (2 * count(*)))::DECIMAL(20,0) * 0.01
            ELSE 0 END::DECIMAL(20,2) AS orphaned_rate
FROM done
"""

FOLLOW_UP_DAYS_SQL = """
SELECT strftime(visit_date, '%Y-%m') AS year_month,
       count(*)::BIGINT AS visits,
       count(follow_up_days)::BIGINT AS with_follow_up,
       CASE WHEN count(follow_up_days) > 0
            THEN ((200 * sum(follow_up_days) + count(follow_up_days)) // (2 * count(follow_up_days)))::DECIMAL(20,0) * 0.01
       END::DECIMAL(20,2) AS avg_follow_up_days
FROM visits GROUP BY 1
"""

COLLECTED_REVENUE_SQL = """
WITH money AS (
  SELECT strftime(bill_date, '%Y-%m') AS year_month,
         sum(total_amount) FILTER (WHERE upper(trim(bill_status)) IN ('PAID','PARTIAL')) AS collected
  FROM bills GROUP BY 1),
done AS (
  SELECT strftime(visit_date, '%Y-%m') AS year_month,
         count(*) FILTER (WHERE upper(trim(visit_status)) = 'COMPLETED') AS completed
  FROM visits GROUP BY 1),
months AS (SELECT year_month FROM money UNION SELECT year_month FROM done)
SELECT m.year_month,
       coalesce(money.collected, 0)::DECIMAL(20,2) AS collected_revenue,
       coalesce(done.completed, 0)::BIGINT AS completed_visits,
       CASE WHEN coalesce(done.completed, 0) > 0 THEN
         (sign(coalesce(money.collected, 0)) *
          ((200 * abs(coalesce(money.collected, 0) * 100)::HUGEINT + done.completed * 100)
           // (2 * done.completed * 100)))::DECIMAL(20,0) * 0.01
       ELSE 0 END::DECIMAL(20,2) AS revenue_per_visit
FROM months m LEFT JOIN money USING (year_month) LEFT JOIN done USING (year_month)
"""

REVENUE_BY_SPECIALTY_SQL = """
SELECT strftime(b.bill_date, '%Y-%m') AS year_month, upper(s.specialty_code) AS specialty_code,
       count(*)::BIGINT AS bills, coalesce(sum(b.total_amount), 0)::DECIMAL(20,2) AS total_revenue
FROM bills b
LEFT JOIN (SELECT v.visit_id, s.specialty_code FROM visits v
           JOIN providers p ON p.provider_id = v.provider_id
           JOIN specialties s ON s.specialty_id = p.specialty_id) s ON s.visit_id = b.visit_id
GROUP BY 1, 2
"""

ENRICHED_APPOINTMENTS_SQL = _LATEST_APPOINTMENTS_SQL + """
, first_visit AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY appointment_id ORDER BY visit_id) AS vn
                 FROM visits WHERE appointment_id IS NOT NULL) WHERE vn = 1)
SELECT l.appointment_id,
       (sign(epoch(date_trunc('second', l.end_time)) - epoch(date_trunc('second', l.start_time)))
        * floor((abs(epoch(date_trunc('second', l.end_time)) - epoch(date_trunc('second', l.start_time))) + 30) / 60)
       )::BIGINT AS booked_minutes,
       f.visit_id,
       (sign(epoch(date_trunc('second', f.check_out_time)) - epoch(date_trunc('second', f.check_in_time)))
        * floor((abs(epoch(date_trunc('second', f.check_out_time)) - epoch(date_trunc('second', f.check_in_time))) + 30) / 60)
       )::BIGINT AS actual_minutes,
       s.standard_price AS list_price
FROM latest l LEFT JOIN first_visit f ON f.appointment_id = l.appointment_id
LEFT JOIN services s ON s.service_id = l.service_id
"""

DIAGNOSIS_COMPLETENESS_SQL = """
WITH per_visit AS (
  SELECT v.visit_id, upper(trim(v.visit_status)) = 'COMPLETED' AS done,
         EXISTS (SELECT 1 FROM visit_diagnoses d WHERE d.visit_id = v.visit_id) AS any_dx,
         EXISTS (SELECT 1 FROM visit_diagnoses d WHERE d.visit_id = v.visit_id
                 AND upper(trim(d.is_primary)) = 'Y') AS primary_dx
  FROM visits v),
agg AS (
  SELECT count(*) FILTER (WHERE done) AS c, count(*) FILTER (WHERE done AND NOT primary_dx) AS m,
         count(*) AS n, count(*) FILTER (WHERE any_dx) AS a FROM per_visit)
SELECT c::BIGINT AS completed_visits, m::BIGINT AS missing_primary,
       CASE WHEN c > 0 THEN ((20000 * m + c) // (2 * c))::DECIMAL(20,0) * 0.01 ELSE 0 END::DECIMAL(20,2)
         AS missing_primary_rate,
       n::BIGINT AS visits,
       CASE WHEN n > 0 THEN ((20000 * a + n) // (2 * n))::DECIMAL(20,0) * 0.01 ELSE 0 END::DECIMAL(20,2)
         AS with_diagnosis_rate
FROM agg
"""
