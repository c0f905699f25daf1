"""Integrity rules of the tables around appointments: diagnosis codes, status log, claims and schedules.

Rules and output are those of the source audits: ``table_name, rule, row_key`` for
every row that breaks a rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import row_key

# What identifies a row, and the columns that must have a value.
ROW_KEYS = {
    "diagnosis_codes": ("diagnosis_id",),
    "claims": ("claim_id",),
    "provider_schedules": ("schedule_id",),
    "appointment_status_history": ("appointment_id", "date_format(changed_date, 'yyyy-MM-dd HH:mm:ss')", "new_status"),
    "visit_diagnoses": ("visit_id", "diagnosis_id"),
}
REQUIRED = {
    "diagnosis_codes": ("diagnosis_id", "icd10_code", "diagnosis_name"),
    "claims": ("claim_id", "bill_id", "insurance_id", "claim_number", "claim_date", "claim_amount"),
    "provider_schedules": ("schedule_id", "provider_id", "start_time", "end_time"),
    "appointment_status_history": ("appointment_id", "new_status"),
}
UNIQUE = (
    ("diagnosis_codes", "diagnosis_id"), ("diagnosis_codes", "icd10_code"), ("claims", "claim_id"),
    ("claims", "claim_number"), ("provider_schedules", "schedule_id"),
)
# Child table, column, parent table.
REFERENCES = (
    ("appointment_status_history", "appointment_id", "appointments"), ("claims", "bill_id", "bills"),
    ("claims", "insurance_id", "insurance_plans"), ("provider_schedules", "provider_id", "providers"),
    ("visit_diagnoses", "diagnosis_id", "diagnosis_codes"),
)
# Parents that grow with the clinic's work; the others are catalogues.
GROWING = ("appointments", "bills")
CLAIM_STATUSES = ("SUBMITTED", "APPROVED", "DENIED", "PARTIAL", "PAID")
# Declared sizes of text columns, in characters.
SIZES = {
    1: ("is_active",), 5: ("start_time", "end_time"), 20: ("icd10_code", "old_status", "new_status", "claim_status"),
    100: ("category", "changed_by", "claim_number", "location"), 300: ("diagnosis_name",), 500: ("notes", "denial_reason"),
}


def _checks() -> dict[str, dict[str, Column]]:
    """Conditions that are true for rows that break a rule; an unknown value breaks none."""
    flag = ~F.col("is_active").isin("Y", "N")
    return {
        "diagnosis_codes": {"flag": flag},
        "provider_schedules": {
            "flag": flag, "day": ~F.col("day_of_week").between(1, 7), "slot_order": ~(F.col("end_time") > F.col("start_time")),
        },
        "claims": {
            "claim_amounts": ~((F.col("claim_amount") >= 0) & (F.col("paid_amount") >= 0)),
            "claim_status": ~F.col("claim_status").isin(*CLAIM_STATUSES),
            "paid_cap": F.col("paid_amount") > F.col("claim_amount"),
        },
        "appointment_status_history": {},
    }


def _value(column: str) -> Column:
    """The value to compare: text trimmed, NULL if nothing is left."""
    return F.nullif(F.trim(F.col(column).cast("string")), F.lit(""))


def _found(rows: DataFrame, table: str, rule: Column) -> DataFrame:
    key = row_key(*[F.expr(part) for part in ROW_KEYS[table]])
    return rows.select(F.lit(table).alias("table_name"), rule.alias("rule"), key.alias("row_key"))


def _dealt(rows: DataFrame, column: str) -> DataFrame:
    """``rows`` spread over all shuffle partitions by ``column``.

    Ids and short texts compress so well that Spark takes millions of them for a small
    table: it would send them all to every task, or leave them in a few partitions.
    """
    return rows.repartition(int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions")), column)


def audit_supporting_tables(tables: dict[str, DataFrame]) -> DataFrame:
    """All violations, once each.  ``tables`` holds the four audited ones, visit diagnoses and the parents."""
    parts = []
    for table, checks in _checks().items():
        rules = {f"required:{c}": _value(c).isNull() for c in REQUIRED[table]}
        rules |= {f"check:{name}": broken for name, broken in checks.items()}
        rules |= {
            f"size:{c}": F.char_length(c) > size for size, columns in SIZES.items() for c in columns if c in tables[table].columns
        }
        names = F.array_compact(F.array(*[F.when(broken, F.lit(name)) for name, broken in rules.items()]))
        parts.append(_found(tables[table], table, F.explode(names)))
    for table, column in UNIQUE:
        rows = _dealt(tables[table].withColumn("_value", _value(column)).where("_value IS NOT NULL"), "_value")
        shared = rows.groupBy("_value").count().where("count > 1")
        parts.append(_found(rows.join(shared.hint("merge"), "_value", "left_semi"), table, F.lit(f"unique:{column}")))
    for table, column, parent in REFERENCES:
        rows, ids = tables[table].where(F.col(column).isNotNull()), tables[parent].select(column)
        if parent in GROWING:
            rows, ids = _dealt(rows, column), _dealt(ids, column).hint("merge")
        parts.append(_found(rows.join(ids, column, "left_anti"), table, F.lit(f"ref:{column}")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out.distinct()
