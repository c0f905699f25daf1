"""Exact distinct patients over any span of months, from stored bitmaps.

Every month has bitmaps of its patients, one for each range of 32,768 ids.  The
patients of several months are the bits that are set in any of them, so late rows
are merged in and any span is counted without reading appointments or visits again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import year_month
from clinicflow.sources.reader import latest_appointments

KEY = ["year_month", "kind", "id_range"]


def month_bitmaps(appointments: DataFrame, visits: DataFrame) -> DataFrame:
    """``year_month, kind, id_range, patients``: who was 'booked' or 'seen' in each month."""
    booked = latest_appointments(appointments, "patient_id", "appointment_date")
    days = booked.select("patient_id", F.col("appointment_date").alias("day"), F.lit("booked").alias("kind")).unionByName(
        visits.select("patient_id", F.col("visit_date").alias("day"), F.lit("seen").alias("kind"))
    )
    return days.where("patient_id IS NOT NULL").groupBy(
        year_month(F.col("day")).alias("year_month"), "kind", F.bitmap_bucket_number("patient_id").alias("id_range")
    ).agg(F.bitmap_construct_agg(F.bitmap_bit_position("patient_id")).alias("patients"))


def merge_bitmaps(stored: DataFrame, added: DataFrame) -> DataFrame:
    """Stored bitmaps with further ones taken in; repeats change nothing."""
    return stored.unionByName(added).groupBy(*KEY).agg(F.bitmap_or_agg("patients").alias("patients"))


def unique_patients_by_span(bitmaps: DataFrame) -> DataFrame:
    """Distinct patients for every pair of months that have any: ``from_month, to_month, booked_patients, seen_patients``."""
    months = bitmaps.select("year_month").distinct()
    spans = months.toDF("from_month").join(months.toDF("to_month"), F.col("from_month") <= F.col("to_month"))
    # All months of a range of ids meet in one task; each span takes one bitmap of 4 KB there.
    held = bitmaps.repartition("id_range").join(
        F.broadcast(spans), F.col("year_month").between(F.col("from_month"), F.col("to_month"))
    )
    merged = held.groupBy("id_range", "from_month", "to_month", "kind").agg(F.bitmap_or_agg("patients").alias("patients"))
    count = F.bitmap_count("patients")
    return merged.groupBy("from_month", "to_month").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == "booked", count)), F.lit(0)).alias("booked_patients"),
        F.coalesce(F.sum(F.when(F.col("kind") == "seen", count)), F.lit(0)).alias("seen_patients"),
    )


# Reference SQL (DuckDB) over the source extracts.
UNIQUE_PATIENTS_BY_SPAN_SQL = """
WITH latest AS (
  SELECT patient_id, appointment_date FROM appointments
  QUALIFY row_number() OVER (PARTITION BY appointment_id ORDER BY updated_date DESC NULLS LAST,
                             created_date DESC NULLS LAST, status DESC NULLS LAST) = 1),
rows AS (
  SELECT DISTINCT strftime(appointment_date, '%Y-%m') AS m, patient_id AS booked, NULL AS seen FROM latest
  UNION ALL SELECT DISTINCT strftime(visit_date, '%Y-%m'), NULL, patient_id FROM visits),
months AS (SELECT DISTINCT m FROM rows)
SELECT a.m AS from_month, b.m AS to_month, count(DISTINCT booked), count(DISTINCT seen)
FROM months a JOIN months b ON a.m <= b.m JOIN rows r ON r.m BETWEEN a.m AND b.m
GROUP BY 1, 2
"""
