"""Streams reach the batch result in several batches and across a restart."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import functions as F
from clinicflow.operators.lifecycle import current_appointments
from clinicflow.plans import queries


def _split(df, folder, parts):
    """Write ``df`` as ``parts`` files in a shuffled order of rows."""
    shuffled = df.withColumn("_r", F.rand(3)).withColumn("_p", (F.col("_r") * parts).cast("int"))
    for p in range(parts):
        shuffled.where(F.col("_p") == p).drop("_r", "_p").coalesce(1).write.parquet(os.path.join(folder, f"part{p:02d}"))


def _flat_folder(folder, parts):
    """Move nothing: return the list of part folders to feed one at a time."""
    return [os.path.join(folder, f"part{p:02d}") for p in range(parts)]


def _stored_both_ways(df, name):
    """Two folders with ``df`` as extract ``name``, beside another table: as one file, and as a folder of three files."""
    root = tempfile.mkdtemp(prefix="extracts-")
    whole, parts = os.path.join(root, "whole"), os.path.join(root, "parts")
    for base in (whole, parts):
        df.sparkSession.range(5).write.parquet(os.path.join(base, "other.parquet"))
    df.repartition(3).write.parquet(os.path.join(parts, f"{name}.parquet"))
    df.coalesce(1).write.parquet(os.path.join(root, "one"))
    file = next(f for f in os.listdir(os.path.join(root, "one")) if f.endswith(".parquet"))
    os.link(os.path.join(root, "one", file), os.path.join(whole, f"{name}.parquet"))
    return whole, parts


def _appointments(spark):
    rows = [(k % 20, k % 7, k % 3, 1, f"2025-12-{1 + k % 5:02d}", " scheduled" if k < 20 else "COMPLETED", k) for k in range(50)]
    return spark.createDataFrame(rows, "a long, p long, d long, s long, day string, status string, k long").selectExpr(
        "a AS appointment_id", "p AS patient_id", "d AS provider_id", "s AS service_id", "date(day) AS appointment_date",
        "CAST(NULL AS timestamp_ntz) AS start_time", "CAST(NULL AS timestamp_ntz) AS end_time", "status",
        "CAST(NULL AS string) AS reason_for_visit", "CAST(NULL AS string) AS notes",
        "CAST('2025-11-01' AS timestamp_ntz) AS created_date",
        "CAST('2025-11-01' AS timestamp_ntz) + make_dt_interval(0, k) AS updated_date",
    )


def test_stuck_checkins_read_extracts_stored_as_file_or_folder(spark):
    rows = [(k, None, "CHECKED_IN", 0) for k in range(12)] + [(k, "CHECKED_IN", "COMPLETED", k) for k in range(12)]
    log = spark.createDataFrame(rows, "appointment_id long, old_status string, new_status string, hours long").selectExpr(
        "appointment_id", "old_status", "new_status",
        "CAST('2025-12-01' AS timestamp_ntz) + make_dt_interval(0, hours) AS changed_date",
        "CAST(NULL AS string) AS changed_by", "CAST(NULL AS string) AS notes",
    )
    for base in _stored_both_ways(log, "appointment_status_history"):
        assert sorted(r.appointment_id for r in queries.stuck_checkins_stream(spark, base).collect()) == list(range(3, 12))
