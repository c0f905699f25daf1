"""What changed in a table since it was last seen.

Each source table is summed up in digests: the number of its rows and the sum of
their hashes, for every range of ids.  Ids mostly grow with time and so do changes,
so a day's changes leave most digests as they were.  Only rows in ranges whose
digest differs need a closer look.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.sources.reader import Sources

#: Ids in one range.
RANGE_IDS = 1024

# Source tables that facts are built from: the id whose ranges are summed up (None
# for small catalogues, which count as a whole) and the columns that matter.
DIGESTED = {
    "specialties": (None, ("specialty_id", "specialty_name", "specialty_code", "is_active")),
    "services": (None, ("service_id", "service_name", "service_code", "standard_price", "duration_minutes",
                        "specialty_id", "is_active")),
    "insurance_plans": (None, ("insurance_id", "plan_name", "plan_code", "provider_name", "coverage_percentage",
                               "copay_amount", "deductible_amount", "is_active")),
    "patients": ("patient_id", ("first_name", "last_name", "date_of_birth", "gender", "city", "state", "is_active")),
    "providers": ("provider_id", ("first_name", "last_name", "specialty_id", "license_number", "license_expiry_date",
                                  "hire_date", "is_active")),
    "patient_insurance": ("patient_id", ("insurance_id", "effective_date", "is_primary")),
    "appointments": ("appointment_id", ("patient_id", "provider_id", "service_id", "appointment_date", "start_time",
                                        "end_time", "status", "created_date", "updated_date")),
    "visits": ("visit_id", ("appointment_id", "patient_id", "provider_id", "visit_date", "check_in_time",
                            "check_out_time")),
    "visit_services": ("visit_id", ("service_id", "quantity", "unit_price")),
    "visit_diagnoses": ("visit_id", ("diagnosis_id",)),
    "bills": ("patient_id", ("bill_date", "total_amount", "insurance_covered", "patient_responsibility", "paid_amount",
                             "bill_status")),
}


def id_range(key: Column) -> Column:
    """Number of the range an id lies in; ids that are NULL share one."""
    return F.coalesce(F.floor(key / RANGE_IDS), F.lit(-1)).cast("long")


def source_digests(sources: Sources) -> DataFrame:
    """``table_name, id_range, row_count, digest`` of every source table that facts are built from."""
    out = None
    for name, (key, columns) in DIGESTED.items():
        rows = getattr(sources, name)
        own = F.lit(0).cast("long") if key is None else id_range(F.col(key))
        hashed = F.xxhash64(*[F.col(c) for c in ((key,) if key else ()) + columns]).cast("decimal(20,0)")
        part = rows.select(own.alias("id_range"), hashed.alias("row_hash")).groupBy("id_range").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum("row_hash").cast("decimal(38,0)").alias("digest")
        )
        part = part.select(F.lit(name).alias("table_name"), "*")
        out = part if out is None else out.unionByName(part)
    return out


def changed_ranges(before: DataFrame | None, after: DataFrame) -> DataFrame:
    """``table_name, id_range`` of all digests that are new, gone or different; all of them without a ``before``."""
    if before is None:
        return after.select("table_name", "id_range")
    states = after.withColumn("side", F.lit(1)).unionByName(before.withColumn("side", F.lit(-1)))
    # A digest that stayed the same occurs once on either side.
    return states.groupBy("table_name", "id_range", "row_count", "digest").agg(F.sum("side").alias("side")).where(
        "side <> 0"
    ).select("table_name", "id_range").distinct()


def row_changes(before: DataFrame, after: DataFrame, key: list[str], ignored: tuple[str, ...] = ()) -> DataFrame:
    """Rows that differ between two states of a table with unique ``key``.

    Returns the key, ``change`` ('insert', 'update' or 'delete'), and the whole rows
    ``before`` and ``after`` (NULL where there is none).  Columns in ``ignored`` don't
    make a difference.
    """
    compared = [c for c in after.columns if c not in ignored]

    def packed(rows: DataFrame, side: str) -> DataFrame:
        return rows.select(*key, F.struct(*rows.columns).alias(side))

    def values(side: str) -> Column:
        return F.struct(*[F.col(f"{side}.{c}") for c in compared])

    joined = packed(before, "before").join(packed(after, "after"), key, "full")
    change = F.when(F.col("before").isNull(), "insert").when(F.col("after").isNull(), "delete").otherwise("update")
    different = F.col("before").isNull() | F.col("after").isNull() | ~values("before").eqNullSafe(values("after"))
    return joined.where(different).select(*key, change.alias("change"), "before", "after")


def merge_partials(partials: DataFrame, added: DataFrame, removed: DataFrame, key: list[str]) -> DataFrame:
    """Add sums to stored partial sums and take others back.

    All three have the same columns: ``key`` and sums, the first of which counts
    rows.  Groups without any rows left go.
    """
    sums = [c for c in partials.columns if c not in key]
    taken = removed.select(*key, *[(-F.col(c)).alias(c) for c in sums])
    merged = partials.unionByName(added).unionByName(taken).groupBy(*key).agg(
        *[F.sum(c).cast(partials.schema[c].dataType).alias(c) for c in sums]
    )
    return merged.where(F.col(sums[0]) > 0)
