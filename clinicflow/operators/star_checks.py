"""Checks of a loaded star: unique keys, resolvable references, right bindings."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import count_when

#: Columns, or groups of columns, whose values no two rows of a table share.
UNIQUE: dict[str, tuple[str, ...]] = {
    "dim_date": ("date_key", "calendar_date"),
    "dim_specialty": ("specialty_key", "specialty_id"),
    "dim_service": ("service_key", "service_id"),
    "dim_insurance": ("insurance_key", "insurance_id"),
    "dim_patient": ("patient_key", "patient_id"),
    "dim_provider": ("provider_key", "provider_id"),
    "dim_appointment_status": ("status_key", "status_code"),
    "fact_appointments": ("appointment_key", "appointment_id"),
    "fact_visits": ("visit_key", "visit_id"),
    "fact_bills_monthly": ("bill_key", "patient_key,year_month"),
}
#: Ids that several versions of a dimension row share; only current ones are checked.
VERSIONED = ("patient_id", "provider_id")
UNKNOWN_KEY = -1


def _outcome(df: DataFrame, table: str, rule: str, checked: Column, violations: Column) -> DataFrame:
    none = F.lit(0)
    return df.agg(F.coalesce(checked, none).alias("c"), F.coalesce(violations, none).alias("v")).select(
        F.lit(table).alias("table_name"), F.lit(rule).alias("rule"),
        F.col("c").cast("bigint").alias("rows_checked"), F.col("v").cast("bigint").alias("violations"),
    )


def _unique(table: str, df: DataFrame, columns: str) -> DataFrame:
    names = columns.split(",")
    if columns in VERSIONED:
        df = df.where("current_flag = 'Y'")
    missing = reduce(lambda a, b: a | b, [F.col(c).isNull() for c in names])
    groups = df.groupBy(*names).agg(F.count(F.lit(1)).alias("n"))
    return _outcome(groups, table, f"unique:{columns}", F.sum("n"), F.sum(F.when(missing | (F.col("n") > 1), F.col("n"))))


def _references(table: str, df: DataFrame, column: str, dimension: DataFrame) -> DataFrame:
    known = dimension.select(column, F.lit(True).alias("known")).distinct()
    values = df.groupBy(column).agg(F.count(F.lit(1)).alias("n")).join(known, column, "left")
    passes = F.coalesce("known", F.col(column) == UNKNOWN_KEY, F.lit(False))
    return _outcome(values, table, f"ref:{column}", F.sum("n"), F.sum(F.when(~passes, F.col("n"))))


def _bindings(table: str, df: DataFrame, source: DataFrame, row_id: str, dimension: DataFrame, who: str) -> DataFrame:
    key, natural = f"{who}_key", f"{who}_id"
    bound = (
        df.select(row_id, key)
        .join(dimension.select(key, F.col(natural).alias("bound")), key, "left")
        .join(source.select(row_id, natural), row_id, "left")
    )
    wrong = F.col("bound").isNotNull() & ~F.col("bound").eqNullSafe(F.col(natural))
    return _outcome(bound, table, f"bound:{key}", F.count(F.lit(1)), count_when(wrong))


def audit_star(tables: dict[str, DataFrame], appointments: DataFrame, visits: DataFrame) -> DataFrame:
    """Rows checked and violations for each table and rule of a star.

    ``appointments`` holds current versions, ``visits`` the source visits; facts
    must be bound to the patients and providers named there.  A NULL key, or one
    absent from its dimension, breaks a reference; the key for unknown members
    passes.
    """
    rules = [_unique(table, tables[table], columns) for table, keys in UNIQUE.items() for columns in keys]
    for table in ("fact_appointments", "fact_visits", "fact_bills_monthly"):
        own = UNIQUE[table][0]
        for column in [c for c in tables[table].columns if c.endswith("_key") and c != own]:
            dimension = "dim_appointment_status" if column == "status_key" else f"dim_{column.removesuffix('_key')}"
            rules.append(_references(table, tables[table], column, tables[dimension]))
    for who in ("patient", "provider"):
        members = tables[f"dim_{who}"]
        rules.append(_bindings("fact_appointments", tables["fact_appointments"], appointments, "appointment_id", members, who))
        rules.append(_bindings("fact_visits", tables["fact_visits"], visits, "visit_id", members, who))
    return reduce(DataFrame.unionByName, rules)
