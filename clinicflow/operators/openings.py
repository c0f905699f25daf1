"""Free time in the providers' weekly schedules."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_date, norm_code
from clinicflow.sources.reader import latest_appointments

CLOCK_TIME = "^([01][0-9]|2[0-3]):[0-5][0-9]$"


def _at(day: Column, time: Column) -> Column:
    text = F.concat_ws(" ", F.date_format(day, "yyyy-MM-dd"), F.when(time.rlike(CLOCK_TIME), time))
    return F.when(time.rlike(CLOCK_TIME), F.to_timestamp_ntz(text, F.lit("yyyy-MM-dd HH:mm")))


def open_appointment_slots(
    schedules: DataFrame,
    providers: DataFrame,
    appointments: DataFrame,
    from_date: str | dt.date,
    to_date: str | dt.date,
    min_minutes: int = 15,
) -> DataFrame:
    """Stretches of ``min_minutes`` or more that no booking overlaps, from ``from_date`` to ``to_date`` inclusive.

    Active slots of active providers open on their weekday.  Slots whose times are
    no clock times or out of order never open; slots that overlap are looked at
    one by one.  Bookings that aren't cancelled take their time, whatever their
    ``appointment_date`` says.
    """
    first, last = F.lit(as_date(from_date)), F.lit(as_date(to_date))
    active = norm_code(F.col("is_active")) == "Y"
    slots = schedules.where(active).join(providers.where(active).select("provider_id"), "provider_id", "left_semi")
    openings = (
        slots.withColumn("day", F.explode(F.sequence(first, last)))
        .where(F.dayofweek("day") == F.col("day_of_week"))
        .select(
            "schedule_id", "provider_id", "location", "day",
            _at(F.col("day"), F.col("start_time")).alias("opens"), _at(F.col("day"), F.col("end_time")).alias("closes"),
        )
        .where("closes > opens")
    )
    booked = latest_appointments(appointments, "appointment_id", "provider_id", "start_time", "end_time", "status")
    begin, end = F.greatest(F.to_date("start_time"), first), F.least(F.to_date("end_time"), last)
    booked = (
        booked.where("end_time > start_time").where(~norm_code(F.col("status")).eqNullSafe("CANCELLED"))
        .where(begin <= end)
        .select("provider_id", "start_time", "end_time", F.explode(F.sequence(begin, end)).alias("day"))
    )
    busy = (
        openings.join(booked, ["provider_id", "day"])
        .where("start_time < closes AND end_time > opens")
        .select(*openings.columns, F.col("start_time").alias("busy_from"), F.col("end_time").alias("busy_until"))
    )
    # The closing time ends the last free stretch as a booking would.
    ends = openings.select("*", F.col("closes").alias("busy_from"), F.col("closes").alias("busy_until"))
    before = Window.partitionBy("schedule_id", "day").orderBy("busy_from", "busy_until").rowsBetween(
        Window.unboundedPreceding, -1
    )
    free = busy.unionByName(ends).select(
        "schedule_id", "provider_id", "location",
        F.greatest("opens", F.max("busy_until").over(before)).alias("free_from"), F.col("busy_from").alias("free_until"),
    )
    return free.where(F.col("free_until") >= F.col("free_from") + F.make_dt_interval(mins=F.lit(min_minutes)))


# Reference SQL (DuckDB) over the source extracts, March to June 2026: a free
# stretch starts at an opening or a booking's end that no booking covers, and
# lasts until the next booking.
OPEN_APPOINTMENT_SLOTS_SQL = """
WITH cur AS (
  SELECT * FROM appointments QUALIFY row_number() OVER (PARTITION BY appointment_id
    ORDER BY updated_date DESC NULLS LAST, created_date DESC NULLS LAST, status DESC NULLS LAST) = 1),
booked AS (
  SELECT provider_id, start_time AS s, end_time AS e FROM cur
  WHERE end_time > start_time AND upper(trim(status)) IS DISTINCT FROM 'CANCELLED'),
openings AS (
  SELECT schedule_id, provider_id, location, d + CAST(start_time AS TIME) AS o, d + CAST(end_time AS TIME) AS c
  FROM provider_schedules, (SELECT CAST(unnest(range(DATE '2026-03-01', DATE '2026-07-01', INTERVAL 1 DAY)) AS DATE) AS d)
  WHERE dayofweek(d) + 1 = day_of_week AND upper(trim(is_active)) = 'Y' AND end_time > start_time
    AND provider_id IN (SELECT provider_id FROM providers WHERE upper(trim(is_active)) = 'Y')),
starts AS (
  SELECT o.*, o.o AS f FROM openings o
  UNION SELECT o.*, b.e FROM openings o JOIN booked b USING (provider_id) WHERE b.e > o.o AND b.e < o.c),
free AS (
  SELECT * FROM starts t WHERE NOT EXISTS (
    SELECT 1 FROM booked b WHERE b.provider_id = t.provider_id AND b.s <= t.f AND b.e > t.f))
SELECT schedule_id, provider_id, location, f, until FROM (
  SELECT t.schedule_id, t.provider_id, t.location, t.f, least(t.c, coalesce(min(b.s), t.c)) AS until
  FROM free t LEFT JOIN booked b ON b.provider_id = t.provider_id AND b.s > t.f
  GROUP BY t.schedule_id, t.provider_id, t.location, t.f, t.c)
WHERE until >= f + INTERVAL 15 MINUTE
"""
