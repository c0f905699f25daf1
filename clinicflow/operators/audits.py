"""Integrity rules of the source schema, run as bulk audits.

Parquet accepts no constraints, so each rule family returns its violations as
``(table_name, rule, row_key)`` instead of rejecting rows.  Each table is
scanned once per family: every rule becomes an array element that is NULL
when the row passes, and ``explode(array_compact(...))`` emits one row per
broken rule.  Audits read tables as stored (no cleaning), since they check
the extract itself.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from clinicflow.functions.columns import row_key
from clinicflow.sources.reader import latest_appointments
from clinicflow.sources.schemas import (
    APPOINTMENT_STATUSES,
    BILL_STATUSES,
    ROW_KEYS,
    SOURCE_SCHEMAS,
    VISIT_STATUSES,
)

AUDIT_COLUMNS = ["table_name", "rule", "row_key"]

# Mandatory columns besides each table's key columns.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "specialties": ("specialty_name", "specialty_code"),
    "insurance_plans": ("plan_name", "plan_code", "provider_name"),
    "services": ("service_name", "service_code", "standard_price"),
    "patients": ("first_name", "last_name", "date_of_birth", "email"),
    "providers": ("first_name", "last_name", "specialty_id", "license_number", "license_expiry_date", "email"),
    "patient_insurance": ("policy_number",),
    "appointments": ("patient_id", "provider_id", "service_id", "appointment_date", "start_time", "end_time"),
    "visits": ("appointment_id", "patient_id", "provider_id", "visit_date"),
    "visit_services": ("unit_price",),
    "visit_diagnoses": (),
    "bills": ("visit_id", "patient_id", "bill_date", "total_amount", "patient_responsibility"),
    "visit_documents": ("visit_id", "patient_id", "provider_id", "visit_document"),
}

# Unique keys besides each table's row key.
UNIQUE_KEYS: dict[str, tuple[tuple[str, ...], ...]] = {
    "specialties": (("specialty_name",), ("specialty_code",)),
    "insurance_plans": (("plan_code",),),
    "services": (("service_code",),),
    "patients": (("email",),),
    "providers": (("license_number",), ("email",)),
    "patient_insurance": (("policy_number", "insurance_id"),),
    "appointments": (),
    "visits": (("appointment_id",),),
    "visit_services": (),
    "visit_diagnoses": (),
    "bills": (("visit_id",),),
    "visit_documents": (("visit_id",),),
}

# Foreign keys: child table, column, parent table, parent column.
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("providers", "specialty_id", "specialties", "specialty_id"),
    ("services", "specialty_id", "specialties", "specialty_id"),
    ("patient_insurance", "patient_id", "patients", "patient_id"),
    ("patient_insurance", "insurance_id", "insurance_plans", "insurance_id"),
    ("appointments", "patient_id", "patients", "patient_id"),
    ("appointments", "provider_id", "providers", "provider_id"),
    ("appointments", "service_id", "services", "service_id"),
    ("visits", "appointment_id", "appointments", "appointment_id"),
    ("visits", "patient_id", "patients", "patient_id"),
    ("visits", "provider_id", "providers", "provider_id"),
    ("visit_services", "visit_id", "visits", "visit_id"),
    ("visit_services", "service_id", "services", "service_id"),
    ("bills", "visit_id", "visits", "visit_id"),
    ("bills", "patient_id", "patients", "patient_id"),
    ("visit_documents", "visit_id", "visits", "visit_id"),
    ("visit_documents", "patient_id", "patients", "patient_id"),
    ("visit_documents", "provider_id", "providers", "provider_id"),
)

# Declared text sizes, in characters, by column name.
TEXT_LIMITS: dict[int, tuple[str, ...]] = {
    1: ("gender", "is_active", "is_primary"),
    10: ("document_version",),
    20: ("specialty_code", "phone", "zip_code", "status", "visit_status", "bill_status"),
    32: ("document_checksum",),
    50: ("state", "country", "license_number", "plan_code", "service_code", "payment_method"),
    100: ("specialty_name", "first_name", "last_name", "city", "policy_number", "group_number"),
    200: ("email", "address_line1", "address_line2", "plan_name", "provider_name", "service_name"),
    500: ("description", "reason_for_visit", "chief_complaint"),
    2000: ("hpi", "assessment", "treatment_plan"),
}
# ``notes`` differs by table.
NOTES_LIMITS: dict[str, int] = {"visit_services": 500, "visit_diagnoses": 500, "appointments": 1000}
MONEY_COLUMNS = (
    "copay_amount", "deductible_amount", "standard_price", "unit_price", "total_amount",
    "insurance_covered", "patient_responsibility", "paid_amount",
)
PERCENT_COLUMNS = ("coverage_percentage", "discount_percentage")
MONEY_LIMIT = "99999999.99"
PERCENT_LIMIT = "999.99"


def _key(table: str) -> Column:
    return row_key(*[F.col(c) for c in ROW_KEYS[table]])


def rule_violations(df: DataFrame, table: str, rules: list[tuple[str, Column]]) -> DataFrame:
    """One output row per (row, failing rule) in a single pass over ``df``.

    ``rules`` pairs a rule name with a condition that is true when the row
    breaks it; a NULL condition passes.
    """
    if not rules:
        return df.sparkSession.createDataFrame([], "table_name string, rule string, row_key string")
    flags = F.array_compact(F.array(*[F.when(fail, F.lit(name)) for name, fail in rules]))
    return df.select(
        F.lit(table).alias("table_name"), F.explode(flags).alias("rule"), _key(table).alias("row_key")
    )


def _union(frames: list[DataFrame]) -> DataFrame:
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.distinct()


def _is_text(table: str, column: str) -> bool:
    return isinstance(SOURCE_SCHEMAS[table][column].dataType, StringType)


def _blank_as_null(table: str, column: str) -> Column:
    c = F.col(column)
    return F.nullif(F.trim(c), F.lit("")) if _is_text(table, column) else c


def _required_rules(table: str) -> list[tuple[str, Column]]:
    cols = dict.fromkeys(ROW_KEYS[table] + REQUIRED_COLUMNS[table])
    return [(f"required:{c}", _blank_as_null(table, c).isNull()) for c in cols]


def audit_required(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows with NULL (or empty text) in a key or mandatory column."""
    return _union([rule_violations(df, t, _required_rules(t)) for t, df in tables.items()])


def _latest_rows(appointments: DataFrame) -> DataFrame:
    """Appointment rows carrying their id's greatest ``updated_date`` (repeats kept)."""
    latest = appointments.groupBy("appointment_id").agg(F.max("updated_date").alias("_latest"))
    return appointments.join(latest, "appointment_id").where(
        F.col("updated_date").eqNullSafe(F.col("_latest"))
    ).drop("_latest")


def audit_unique(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows sharing a primary or unique key value with another row.

    Keys are compared after trimming text (case-sensitive); a key with a NULL
    part never collides.  Duplicate key values are found by an aggregate
    (partial counts map-side) and joined back to name the rows.  Appointments
    are checked at their latest version.
    """
    frames = []
    for table, df in tables.items():
        if table == "appointments":
            df = _latest_rows(df)
        for key_cols in (ROW_KEYS[table],) + UNIQUE_KEYS[table]:
            normal = [_blank_as_null(table, c).alias(f"_k{i}") for i, c in enumerate(key_cols)]
            names = [f"_k{i}" for i in range(len(key_cols))]
            keyed = df.select(*normal, _key(table).alias("row_key"))
            for n in names:
                keyed = keyed.where(F.col(n).isNotNull())
            shared = keyed.groupBy(*names).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1)
            hits = keyed.join(shared.select(*names), names, "left_semi")
            frames.append(hits.select(
                F.lit(table).alias("table_name"),
                F.lit("unique:" + ",".join(key_cols)).alias("rule"),
                "row_key",
            ))
    return _union(frames)


def audit_references(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows whose non-NULL foreign key matches no parent row."""
    frames = []
    for child, column, parent, parent_column in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(parent_column).alias(column)).where(F.col(column).isNotNull())
        orphans = tables[child].where(F.col(column).isNotNull()).join(parents, column, "left_anti")
        frames.append(orphans.select(
            F.lit(child).alias("table_name"), F.lit(f"ref:{column}").alias("rule"), _key(child).alias("row_key")
        ))
    return _union(frames)


def _check_rules(table: str) -> list[tuple[str, Column]]:
    c = F.col
    rules: list[tuple[str, Column]] = []
    for flag in ("is_active", "is_primary"):
        if flag in SOURCE_SCHEMAS[table].fieldNames():
            rules.append(("check:flag", ~c(flag).isin("Y", "N")))
    if table == "patients":
        rules.append(("check:gender", ~c("gender").isin("M", "F", "O")))
    if table == "insurance_plans":
        rules += [
            ("check:coverage", ~c("coverage_percentage").between(0, 100)),
            ("check:copay", c("copay_amount") < 0),
            ("check:deductible", c("deductible_amount") < 0),
        ]
    if table == "services":
        rules += [("check:price", c("standard_price") < 0), ("check:duration", c("duration_minutes") < 15)]
    if table == "patient_insurance":
        rules.append(("check:policy_dates", ~(c("expiry_date") > c("effective_date"))))
    if table == "appointments":
        rules += [
            ("check:status", ~c("status").isin(*APPOINTMENT_STATUSES)),
            ("check:appointment_order", ~(c("end_time") > c("start_time"))),
            ("check:min_length", c("end_time") < c("start_time") + F.expr("INTERVAL 15 MINUTES")),
        ]
    if table == "providers":
        rules.append(("check:licence", ~(c("license_expiry_date") > F.to_date(c("created_date")))))
    if table == "visits":
        rules += [
            ("check:visit_status", ~c("visit_status").isin(*VISIT_STATUSES)),
            ("check:check_order", ~(c("check_out_time") > c("check_in_time"))),
        ]
    if table == "visit_services":
        rules += [
            ("check:quantity", ~(c("quantity") > 0)),
            ("check:unit_price", c("unit_price") < 0),
            ("check:discount", ~c("discount_percentage").between(0, 100)),
        ]
    if table == "bills":
        amounts_ok = (
            (c("total_amount") >= 0) & (c("insurance_covered") >= 0)
            & (c("patient_responsibility") >= 0) & (c("paid_amount") >= 0)
        )
        rules += [
            ("check:bill_amounts", ~amounts_ok),
            ("check:bill_status", ~c("bill_status").isin(*BILL_STATUSES)),
            ("check:payment_order", c("payment_date") < c("bill_date")),
            ("check:paid_cap", c("paid_amount") > c("patient_responsibility")),
        ]
    return rules


def audit_checks(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows failing a declared value check; codes compare exactly as stored."""
    return _union([rule_violations(df, t, _check_rules(t)) for t, df in tables.items()])


def _size_rules(table: str) -> list[tuple[str, Column]]:
    limits = {name: n for n, names in TEXT_LIMITS.items() for name in names}
    if table in NOTES_LIMITS:
        limits["notes"] = NOTES_LIMITS[table]
    rules: list[tuple[str, Column]] = []
    for field in SOURCE_SCHEMAS[table].fields:
        name = field.name
        if name in limits and isinstance(field.dataType, StringType):
            rules.append((f"size:{name}", F.char_length(F.col(name)) > limits[name]))
        elif name in MONEY_COLUMNS:
            rules.append((f"size:{name}", F.abs(F.col(name)) > F.lit(MONEY_LIMIT).cast("decimal(12,2)")))
        elif name in PERCENT_COLUMNS:
            rules.append((f"size:{name}", F.abs(F.col(name)) > F.lit(PERCENT_LIMIT).cast("decimal(6,2)")))
    return rules


def audit_sizes(tables: dict[str, DataFrame]) -> DataFrame:
    """Text longer, or numbers larger, than their declared column size."""
    return _union([rule_violations(df, t, _size_rules(t)) for t, df in tables.items()])


def audit_sources(tables: dict[str, DataFrame]) -> DataFrame:
    """Every audit family over the source tables, without repeated rows.

    The rules that look at single rows share one pass over each table.
    """
    by_row = [rule_violations(df, t, _required_rules(t) + _check_rules(t) + _size_rules(t)) for t, df in tables.items()]
    return _union([*by_row, audit_unique(tables), audit_references(tables)])


def row_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Rows stored in each table, repeats and versions included."""
    frames = [df.agg(F.count(F.lit(1)).alias("n")).select(F.lit(t).alias("entity"), "n") for t, df in tables.items()]
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def purge_appointments(
    appointments: DataFrame,
    visits: DataFrame,
    ids: DataFrame | None = None,
    status_history: DataFrame | None = None,
) -> tuple[DataFrame, DataFrame, DataFrame | None]:
    """Delete appointments with all versions and status history, refusing any
    that has a visit.

    ``ids`` is a one-column frame of ``appointment_id``; by default the
    appointments whose latest version is CANCELLED.  Returns
    ``(outcomes, kept_appointments, kept_history)`` where outcomes lists each
    requested id present in ``appointments`` as 'purged' or 'refused'.
    """
    if ids is None:
        latest = latest_appointments(appointments)
        ids = latest.where(F.upper(F.trim(F.col("status"))) == "CANCELLED").select("appointment_id")
    requested = ids.select("appointment_id").distinct().join(
        appointments.select("appointment_id"), "appointment_id", "left_semi"
    )
    visited = visits.select("appointment_id").distinct().withColumn("_visited", F.lit(True))
    outcomes = requested.join(visited, "appointment_id", "left").select(
        "appointment_id",
        F.when(F.col("_visited"), F.lit("refused")).otherwise(F.lit("purged")).alias("outcome"),
    )
    purged = outcomes.where(F.col("outcome") == "purged").select("appointment_id")
    kept = appointments.join(purged, "appointment_id", "left_anti")
    kept_history = None
    if status_history is not None:
        kept_history = status_history.join(purged, "appointment_id", "left_anti")
    return outcomes, kept, kept_history


# Reference SQL (DuckDB) over the source extracts.
ROW_COUNTS_SQL = """
SELECT 'specialties' AS entity, count(*)::BIGINT AS n FROM specialties
UNION ALL SELECT 'insurance_plans', count(*) FROM insurance_plans
UNION ALL SELECT 'services', count(*) FROM services
UNION ALL SELECT 'patients', count(*) FROM patients
UNION ALL SELECT 'providers', count(*) FROM providers
UNION ALL SELECT 'patient_insurance', count(*) FROM patient_insurance
UNION ALL SELECT 'appointments', count(*) FROM appointments
UNION ALL SELECT 'visits', count(*) FROM visits
UNION ALL SELECT 'visit_services', count(*) FROM visit_services
UNION ALL SELECT 'visit_diagnoses', count(*) FROM visit_diagnoses
UNION ALL SELECT 'bills', count(*) FROM bills
UNION ALL SELECT 'visit_documents', count(*) FROM visit_documents
"""
