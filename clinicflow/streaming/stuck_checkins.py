"""Patients who checked in but whose appointment wasn't closed in time, from the live status log.

Log rows come in any order, however late.  So each batch writes for its appointments
the first check-in and the times they were closed.  Whether an appointment is stuck
follows from all batches together and from how far the log has got; a late event
withdraws a report that it disproves.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.columns import norm_code
from clinicflow.sources.schemas import JOB_SCHEMAS

CLOSED = ("COMPLETED", "CANCELLED", "NO_SHOW")
STATE = "appointment_id bigint, checked_in_at timestamp_ntz, closed_at array<timestamp_ntz>, last_change timestamp_ntz"


def read_status_log(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Status log files in ``folder`` whose names match ``pattern``, as a stream."""
    reader = spark.readStream.schema(JOB_SCHEMAS["appointment_status_history"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def watch_checkins(log: DataFrame, out: str, checkpoint: str):
    """Start the stream; each batch writes the appointments with new events.  Returns the running query."""
    status, changed = norm_code(F.col("new_status")), F.col("changed_date")

    def write(batch: DataFrame, batch_id: int) -> None:
        states = batch.groupBy("appointment_id").agg(
            F.min(F.when(status == "CHECKED_IN", changed)).alias("checked_in_at"),
            F.collect_set(F.when(status.isin(*CLOSED), changed)).alias("closed_at"),
            F.max(changed).alias("last_change"),
        )
        # A batch that is run again after a stop replaces what it wrote before.
        states.write.mode("overwrite").parquet(f"{out.rstrip('/')}/checkins/b{batch_id:010d}")

    return (
        log.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_stuck_checkins(spark: SparkSession, out: str, limit: dt.timedelta = dt.timedelta(hours=2)) -> DataFrame:
    """Appointments not closed within ``limit`` of their check-in, once each: ``appointment_id, checked_in_at, due_at``.

    An appointment is due once the log has got past that time.
    """
    states = spark.read.schema(STATE).parquet(f"{out.rstrip('/')}/checkins/b*")
    log_end = states.agg(F.max("last_change").alias("log_end"))
    checked_in = states.groupBy("appointment_id").agg(
        F.min("checked_in_at").alias("checked_in_at"), F.flatten(F.collect_list("closed_at")).alias("closed_at")
    ).where("checked_in_at IS NOT NULL").withColumn(
        "due_at", F.col("checked_in_at") + F.lit(limit)
    )
    in_time = F.exists("closed_at", lambda t: t.between(F.col("checked_in_at"), F.col("due_at")))
    return checked_in.where(~in_time).join(log_end, F.col("due_at") < F.col("log_end")).select(
        "appointment_id", "checked_in_at", "due_at"
    )
