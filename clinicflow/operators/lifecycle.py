"""Appointment change feed: current state, lifecycle checks and double bookings."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import norm_code
from clinicflow.sources.reader import latest_appointments, latest_versions
from clinicflow.sources.schemas import APPOINTMENT_STATUSES

# Allowed forward steps of the appointment lifecycle; any known status may
# also move to CANCELLED or NO_SHOW.
FORWARD_STEPS = [("SCHEDULED", "CONFIRMED"), ("CONFIRMED", "CHECKED_IN"), ("CHECKED_IN", "COMPLETED")]
TERMINAL_FROM_ANY = ("CANCELLED", "NO_SHOW")


def current_appointments(appointments: DataFrame) -> DataFrame:
    """One row per appointment: its newest version, values unchanged."""
    return latest_appointments(appointments)


def merge_current(current: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert a batch of feed rows into a current-state table.

    The result does not depend on batch order or on applying a batch twice:
    it is the newest version over both inputs, so an older row never replaces
    a newer one.
    """
    return latest_versions(current.unionByName(updates), "appointment_id",
                           ["updated_date", "created_date", "status"])


def appointment_milestones(appointments: DataFrame, status_history: DataFrame) -> DataFrame:
    """When each appointment reached each status by the log, and whether log and appointment agree.

    One row per appointment, with or without logged changes; the log's rows may
    repeat and come in any order.  An appointment without changes is SCHEDULED.
    """
    new = norm_code(F.col("new_status"))
    reached = {
        "confirmed_at": "CONFIRMED", "checked_in_at": "CHECKED_IN", "completed_at": "COMPLETED",
        "cancelled_at": "CANCELLED", "no_show_at": "NO_SHOW",
    }
    logged = status_history.groupBy("appointment_id").agg(
        F.max(F.struct("changed_date", new.alias("status")))["status"].alias("logged"),
        *[F.min(F.when(new == code, F.col("changed_date"))).alias(name) for name, code in reached.items()],
    )
    current = latest_appointments(appointments, "appointment_id", "status").select(
        "appointment_id", norm_code(F.col("status")).alias("status")
    )
    log_status = F.coalesce("logged", F.lit("SCHEDULED"))
    return current.join(logged, "appointment_id", "left").select(
        "appointment_id", "status", log_status.alias("log_status"),
        F.coalesce(F.col("status") == log_status, F.lit(False)).alias("agrees"), *reached,
    )


def invalid_transitions(appointments: DataFrame) -> DataFrame:
    """Status changes between consecutive versions that leave the lifecycle.

    Versions of one appointment are its distinct rows ordered by
    ``updated_date`` (ties by status, NULL first).  A change involving a
    NULL or unknown status is always reported.
    """
    versions = appointments.distinct().withColumn("status", norm_code(F.col("status")))
    order = Window.partitionBy("appointment_id").orderBy(
        F.col("updated_date").asc_nulls_first(), F.col("status").asc_nulls_first()
    )
    steps = versions.select(
        "appointment_id",
        F.lag("status").over(order).alias("from_status"),
        F.col("status").alias("to_status"),
        F.col("updated_date").alias("changed_at"),
        F.row_number().over(order).alias("_pos"),
    ).where((F.col("_pos") > 1) & ~F.col("from_status").eqNullSafe(F.col("to_status")))
    known = F.col("from_status").isin(*APPOINTMENT_STATUSES) & F.col("to_status").isin(*APPOINTMENT_STATUSES)
    forward = F.lit(False)
    for a, b in FORWARD_STEPS:
        forward = forward | ((F.col("from_status") == a) & (F.col("to_status") == b))
    allowed = known & (forward | F.col("to_status").isin(*TERMINAL_FROM_ANY))
    return steps.where(~F.coalesce(allowed, F.lit(False))).select(
        "appointment_id", "from_status", "to_status", "changed_at"
    )


def overlapping_appointments(appointments: DataFrame) -> DataFrame:
    """Double bookings per provider among current, non-cancelled appointments.

    Intervals are half-open ``[start, end)``; empty ones are ignored.  No
    pairs are materialised.  With intervals ordered by (start, id), the
    number of earlier intervals overlapping ``a`` is the number of earlier
    starts minus the number of ends at or before ``a.start``; ``a`` overlaps
    a later interval exactly when the next start falls before ``a.end``.
    Running counts are taken per (provider, day) and offset by earlier days'
    totals, so a provider with a huge share of bookings is still split across
    many tasks.
    """
    scored = overlap_scores(latest_appointments(
        appointments, "appointment_id", "provider_id", "start_time", "end_time", "status"
    ))
    per_provider = scored.groupBy("provider_id").agg(
        F.sum("_earlier_overlaps").cast("bigint").alias("overlapping_pairs"),
        F.count(F.when((F.col("_earlier_overlaps") > 0) | F.coalesce(F.col("_later"), F.lit(False)), 1)).alias(
            "appointments_involved"
        ),
    )
    return per_provider.where(F.col("overlapping_pairs") > 0)


def overlap_scores(latest: DataFrame) -> DataFrame:
    """Per live appointment: how many earlier intervals of its provider it
    overlaps (``_earlier_overlaps``) and whether a later one overlaps it
    (``_later``); see :func:`overlapping_appointments`."""
    live = latest.where(
        ~norm_code(F.col("status")).eqNullSafe(F.lit("CANCELLED"))
        & (F.col("end_time") > F.col("start_time"))
        & F.col("provider_id").isNotNull()
    ).select("provider_id", "appointment_id", "start_time", "end_time")

    starts = live.select(
        "provider_id", F.col("start_time").alias("t"), F.lit(1).alias("kind"), "appointment_id", "end_time"
    )
    ends = live.select(
        "provider_id", F.col("end_time").alias("t"), F.lit(0).alias("kind"), "appointment_id",
        F.lit(None).cast("timestamp_ntz").alias("end_time"),
    )
    events = starts.unionByName(ends).withColumn("day", F.to_date("t"))

    per_day = events.groupBy("provider_id", "day").agg(
        F.count(F.when(F.col("kind") == 1, 1)).alias("_starts"),
        F.count(F.when(F.col("kind") == 0, 1)).alias("_ends"),
        F.min(F.when(F.col("kind") == 1, F.col("t"))).alias("_first_start"),
    )
    days = Window.partitionBy("provider_id").orderBy("day")
    earlier = days.rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_day.select(
        "provider_id", "day",
        F.coalesce(F.sum("_starts").over(earlier), F.lit(0)).alias("_starts_before"),
        F.coalesce(F.sum("_ends").over(earlier), F.lit(0)).alias("_ends_before"),
        F.first("_first_start", ignorenulls=True).over(
            days.rowsBetween(1, Window.unboundedFollowing)
        ).alias("_next_day_start"),
    )

    in_day = Window.partitionBy("provider_id", "day").orderBy("t", "kind", "appointment_id")
    running = events.select(
        "provider_id", "day", "kind", "appointment_id", "t", "end_time",
        (F.sum(F.when(F.col("kind") == 1, 1).otherwise(0)).over(in_day) - F.col("kind")).alias("_starts_in_day"),
        F.sum(F.when(F.col("kind") == 0, 1).otherwise(0)).over(in_day).alias("_ends_in_day"),
        F.lead(F.when(F.col("kind") == 1, F.col("t")), 1).over(
            Window.partitionBy("provider_id", "day", "kind").orderBy("t", "appointment_id")
        ).alias("_next_start_in_day"),
    ).where(F.col("kind") == 1)

    scored = running.join(offsets, ["provider_id", "day"]).select(
        "provider_id", "appointment_id",
        (F.col("_starts_before") + F.col("_starts_in_day") - F.col("_ends_before") - F.col("_ends_in_day")).alias(
            "_earlier_overlaps"
        ),
        (F.coalesce(F.col("_next_start_in_day"), F.col("_next_day_start")) < F.col("end_time")).alias("_later"),
    )
    return scored


# Reference SQL (DuckDB) over the source extracts.  The overlap check is the
# brute-force self-join, fine for checking small tables.
OVERLAPPING_APPOINTMENTS_SQL = """
WITH latest AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY appointment_id
                                 ORDER BY updated_date DESC NULLS LAST, created_date DESC NULLS LAST,
                                          status DESC NULLS LAST) AS rn
    FROM appointments) WHERE rn = 1),
live AS (
  SELECT appointment_id, provider_id, start_time, end_time FROM latest
  WHERE upper(trim(status)) IS DISTINCT FROM 'CANCELLED' AND end_time > start_time),
pairs AS (
  SELECT a.provider_id, a.appointment_id AS a_id, b.appointment_id AS b_id
  FROM live a JOIN live b ON a.provider_id = b.provider_id AND a.appointment_id < b.appointment_id
   AND a.start_time < b.end_time AND b.start_time < a.end_time)
SELECT provider_id, count(*)::BIGINT AS overlapping_pairs,
       (SELECT count(DISTINCT x) FROM (SELECT a_id AS x FROM pairs p2 WHERE p2.provider_id = pairs.provider_id
                                       UNION ALL
                                       SELECT b_id FROM pairs p3 WHERE p3.provider_id = pairs.provider_id))::BIGINT
         AS appointments_involved
FROM pairs GROUP BY provider_id
"""

CURRENT_APPOINTMENTS_SQL = """
SELECT appointment_id, patient_id, provider_id, service_id, appointment_date, start_time, end_time, status,
       reason_for_visit, notes, created_date, updated_date
FROM (SELECT DISTINCT * FROM appointments)
QUALIFY row_number() OVER (PARTITION BY appointment_id
                           ORDER BY updated_date DESC NULLS LAST, created_date DESC NULLS LAST,
                                    status DESC NULLS LAST, patient_id DESC NULLS LAST,
                                    provider_id DESC NULLS LAST, service_id DESC NULLS LAST,
                                    appointment_date DESC NULLS LAST, start_time DESC NULLS LAST,
                                    end_time DESC NULLS LAST, reason_for_visit DESC NULLS LAST,
                                    notes DESC NULLS LAST) = 1
"""

INVALID_TRANSITIONS_SQL = """
WITH versions AS (
  SELECT DISTINCT appointment_id, patient_id, provider_id, service_id, appointment_date, start_time, end_time,
         status AS raw_status, reason_for_visit, notes, created_date, updated_date
  FROM appointments),
steps AS (
  SELECT appointment_id, upper(trim(raw_status)) AS to_status, updated_date AS changed_at,
         lag(upper(trim(raw_status))) OVER w AS from_status, row_number() OVER w AS pos
  FROM versions
  WINDOW w AS (PARTITION BY appointment_id ORDER BY updated_date ASC NULLS FIRST,
                                                   upper(trim(raw_status)) ASC NULLS FIRST))
SELECT appointment_id, from_status, to_status, changed_at FROM steps
WHERE pos > 1 AND from_status IS DISTINCT FROM to_status
  AND NOT coalesce(
    from_status IN ('SCHEDULED','CONFIRMED','CHECKED_IN','COMPLETED','CANCELLED','NO_SHOW')
    AND to_status IN ('SCHEDULED','CONFIRMED','CHECKED_IN','COMPLETED','CANCELLED','NO_SHOW')
    AND ((from_status, to_status) IN (('SCHEDULED','CONFIRMED'), ('CONFIRMED','CHECKED_IN'), ('CHECKED_IN','COMPLETED'))
         OR to_status IN ('CANCELLED','NO_SHOW')), FALSE)
"""
APPOINTMENT_MILESTONES_SQL = """
WITH cur AS (
  SELECT appointment_id, upper(trim(status)) AS status FROM appointments
  QUALIFY row_number() OVER (PARTITION BY appointment_id
    ORDER BY updated_date DESC NULLS LAST, created_date DESC NULLS LAST, status DESC NULLS LAST) = 1),
log AS (SELECT appointment_id, upper(trim(new_status)) AS s, changed_date AS t FROM appointment_status_history),
ends AS (SELECT appointment_id, s FROM log
         QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY t DESC, s DESC) = 1)
SELECT c.appointment_id, c.status, coalesce(e.s, 'SCHEDULED') AS log_status,
       coalesce(c.status = coalesce(e.s, 'SCHEDULED'), false) AS agrees,
       min(l.t) FILTER (WHERE l.s = 'CONFIRMED'), min(l.t) FILTER (WHERE l.s = 'CHECKED_IN'),
       min(l.t) FILTER (WHERE l.s = 'COMPLETED'), min(l.t) FILTER (WHERE l.s = 'CANCELLED'),
       min(l.t) FILTER (WHERE l.s = 'NO_SHOW')
FROM cur c LEFT JOIN ends e USING (appointment_id) LEFT JOIN log l USING (appointment_id)
GROUP BY c.appointment_id, c.status, e.s
"""
