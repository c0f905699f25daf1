"""Writing the warehouse: source ingest, star loads, summaries and audits.

Storage layout.  Every write of a table goes to a new folder,
``<root>/<table>/load=<number>``.  A table is one or more of these folders:
dimensions and summaries are replaced by a new one, incremental loads add one
to each fact, and corrected months take the place of the same months in earlier
folders.  Which folders make up which table stands in a publication, a
small file written last, ``<root>/publications/<number>``.  So readers see all
tables of a load or none of them, and a load that was stopped leaves only
folders that nobody reads; running it again gives what an uninterrupted run
gives.  One load runs at a time.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from clinicflow.functions.columns import as_date
from clinicflow.operators import audits
from clinicflow.operators import dimensions as dims
from clinicflow.operators import distinct_patients
from clinicflow.operators import document_schemas
from clinicflow.operators import documents
from clinicflow.operators import facts
from clinicflow.operators import history
from clinicflow.operators import lifecycle
from clinicflow.operators import scd
from clinicflow.operators import star_checks
from clinicflow.operators import summaries
from clinicflow.plans.star import PARTITIONED, STAR_TABLES, Star, build_summaries
from clinicflow.sources.reader import Sources, check_schema, latest_appointments, read_source
from clinicflow.sources.schemas import SOURCE_TABLES

LOAD_MODES = ("FULL", "INCREMENTAL")
PUBLICATION = "table_name string, folders array<string>, columns string"


class TableStore:
    """Parquet tables below one root folder; written tables become visible together."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        jvm = spark.sparkContext._jvm
        self._Path = jvm.org.apache.hadoop.fs.Path
        self._fs = self._Path(self.root).getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._written: dict[str, tuple[list[str], str]] = {}

    def _numbers(self, folder: str, prefix: str = "") -> list[int]:
        base = self._Path(f"{self.root}/{folder}")
        if not self._fs.exists(base):
            return []
        names = [status.getPath().getName() for status in self._fs.listStatus(base)]
        return sorted(int(n[len(prefix):]) for n in names if n.startswith(prefix) and n[len(prefix):].isdigit())

    def _published(self) -> dict[str, tuple[list[str], str]]:
        """Folders and schema of every table in the newest complete publication."""
        for number in reversed(self._numbers("publications")):
            path = f"{self.root}/publications/{number:06d}"
            if self._fs.exists(self._Path(path, "_SUCCESS")):
                rows = self.spark.read.schema(PUBLICATION).json(path).collect()
                return {r.table_name: (list(r.folders), r.columns) for r in rows}
        return {}

    def _open(self, table: str, folders: list[str], columns: str) -> DataFrame:
        schema = StructType.fromJson(json.loads(columns))
        base = f"{self.root}/{table}"
        reader = self.spark.read.schema(schema).option("basePath", base)
        return reader.parquet(*[f"{base}/{folder}" for folder in folders]).select(*schema.names)

    def tables(self) -> dict[str, DataFrame]:
        """All published tables, as one publication has them."""
        return {name: self._open(name, *state) for name, state in self._published().items()}

    def read(self, table: str) -> DataFrame | None:
        """A published table, or None."""
        state = self._published().get(table)
        return self._open(table, *state) if state else None

    def write(self, table: str, df: DataFrame, add: bool = False) -> DataFrame:
        """Write ``df`` as the new state of ``table``, or ``add`` it to the published rows.

        Returns that state.  Others see it after :meth:`publish`.
        """
        return self._write(table, df, self._published().get(table, ([], ""))[0] if add else [])

    def write_by_month(self, table: str, df: DataFrame, add: bool = False) -> DataFrame:
        """As :meth:`write`, for rows that lie in the order of months over all tasks: they are written from there."""
        return self._write(table, df, self._published().get(table, ([], ""))[0] if add else [], by_month=True)

    def replace_months(self, table: str, months: list[str], df: DataFrame) -> DataFrame:
        """Write ``df`` as the new content of some ``months`` of ``table``; other months stay as they are."""
        replaced = {f"{PARTITIONED[table]}={month}" for month in months}
        kept = []
        for folder in self._published()[table][0]:
            if "/" in folder:
                parts = [folder]
            else:
                path = self._Path(f"{self.root}/{table}/{folder}")
                parts = [f"{folder}/{s.getPath().getName()}" for s in self._fs.listStatus(path) if s.isDirectory()]
            kept += [part for part in parts if part.split("/")[1] not in replaced]
        return self._write(table, df, kept)

    def _write(self, table: str, df: DataFrame, others: list[str], by_month: bool = False) -> DataFrame:
        folder = f"load={max(self._numbers(table, 'load='), default=0) + 1:06d}"
        columns = df.schema.json()
        if table in PARTITIONED:
            month = PARTITIONED[table]
            if not by_month:
                # A month's rows go to a few tasks, so that each task writes few files.
                tasks = max(1, int(self.spark.conf.get("spark.sql.shuffle.partitions")) // 8)
                df = df.repartition(F.col(month), F.pmod(F.xxhash64(df.columns[0]), F.lit(tasks)))
            writer = df.write.partitionBy(month)
        else:
            writer = df.write
        writer.mode("errorifexists").parquet(f"{self.root}/{table}/{folder}")
        self._written[table] = ([*others, folder], columns)
        return self._open(table, *self._written[table])

    def publish(self) -> None:
        """Make everything written since the last call visible, in one step."""
        state = self._published() | self._written
        number = max(self._numbers("publications"), default=0) + 1
        rows = [(name, folders, columns) for name, (folders, columns) in state.items()]
        path = f"{self.root}/publications/{number:06d}"
        self.spark.createDataFrame(rows, PUBLICATION).coalesce(1).write.mode("errorifexists").json(path)
        self._written = {}

    def superseded(self) -> list[str]:
        """Folders that no published table uses.

        They can be deleted once no load runs and no reader of an earlier state is left.
        """
        used = {f"{table}/{folder.split('/')[0]}" for table, (folders, _) in self._published().items() for folder in folders}
        tables = [s.getPath().getName() for s in self._fs.listStatus(self._Path(self.root))]
        folders = [f"{table}/load={n:06d}" for table in sorted(tables) for n in self._numbers(table, "load=")]
        return [f"{self.root}/{folder}" for folder in folders if folder not in used]

    def read_star(self) -> Star:
        stored = self.tables()
        names = (*STAR_TABLES, "dim_appointment_status")
        missing = [name for name in names if name not in stored]
        if missing:
            raise ValueError(f"no stored star tables: {', '.join(missing)}")
        return Star(**{name: stored[name] for name in names})


def _count(df: DataFrame | None) -> int:
    return 0 if df is None else df.count()


def _audit_frame(spark: SparkSession, rows: list[tuple[int, str, int]]) -> DataFrame:
    return spark.createDataFrame(rows, "step int, table_name string, rows_inserted bigint")


def load_warehouse(
    spark: SparkSession, sources: Sources, root: str, mode: str = "FULL", as_of: str | dt.date = "2026-03-01"
) -> DataFrame:
    """Load the star below ``root`` from cleaned ``sources``.

    FULL ignores every stored table except ``dim_appointment_status`` (kept
    if present), so type-2 history starts over.  INCREMENTAL keeps the
    stored tables and adds new calendar days, new catalogue ids, new
    dimension versions and facts for unseen ids or (patient, month) pairs;
    loaded facts never change.  Summaries are recomputed either way.  All
    tables become visible together, at the end.
    Returns ``(step, table_name, rows_inserted)`` per step.
    """
    if mode not in LOAD_MODES:
        raise ValueError(f"load mode must be one of {LOAD_MODES}, got {mode!r}")
    as_of = as_date(as_of)
    store = TableStore(spark, root)
    full = mode == "FULL"
    s = sources

    published = store.tables()

    def prior(table: str) -> DataFrame | None:
        return None if full else published.get(table)

    if "dim_appointment_status" not in published:
        store.write("dim_appointment_status", dims.dim_appointment_status(spark))

    audit: list[tuple[int, str, int]] = []

    def replace(step: int, table: str, new_state: DataFrame, before: DataFrame | None) -> DataFrame:
        old_rows = _count(before)
        stored = store.write(table, new_state)
        audit.append((step, table, stored.count() - old_rows))
        return stored

    def union_prior(before: DataFrame | None, added: DataFrame) -> DataFrame:
        return added if before is None else before.unionByName(added)

    before = prior("dim_date")
    dim_date = replace(1, "dim_date", union_prior(before, dims.dim_date(s.appointments, s.bills, existing=before)), before)
    before = prior("dim_specialty")
    dim_specialty = replace(2, "dim_specialty", union_prior(before, dims.dim_specialty(s.specialties, before)), before)
    before = prior("dim_service")
    dim_service = replace(3, "dim_service", union_prior(before, dims.dim_service(s.services, s.specialties, before)), before)
    before = prior("dim_insurance")
    dim_insurance = replace(4, "dim_insurance", dims.dim_insurance(s.insurance_plans, before)[0], before)
    before = prior("dim_patient")
    dim_patient = replace(5, "dim_patient", dims.dim_patient(s.patients, before, as_of)[0], before)
    before = prior("dim_provider")
    dim_provider = replace(6, "dim_provider", dims.dim_provider(s.providers, s.specialties, before, as_of)[0], before)

    def add_facts(step: int, table: str, rows: DataFrame, write=store.write) -> DataFrame:
        old_rows = _count(prior(table))
        stored = write(table, rows, add=not full)
        audit.append((step, table, stored.count() - old_rows))
        return stored

    fact_appointments = add_facts(7, "fact_appointments", facts.fact_appointments(
        s.appointments, s.providers, s.services, dim_patient, dim_provider, prior("fact_appointments")))
    fact_visits = add_facts(8, "fact_visits", facts.fact_visits(
        s.visits, s.visit_services, s.visit_diagnoses, s.services, s.providers, s.patient_insurance,
        dim_patient, dim_provider, dim_insurance, prior("fact_visits")))
    # Numbering has put the snapshot in the order of months.
    fact_bills = add_facts(9, "fact_bills_monthly", facts.fact_bills_monthly(
        s.bills, s.patient_insurance, dim_patient, dim_insurance, prior("fact_bills_monthly")), store.write_by_month)

    star = Star(dim_date, dim_specialty, dim_service, dim_insurance, dim_patient, dim_provider,
                fact_appointments, fact_visits, fact_bills)
    for step, (name, df) in enumerate(build_summaries(star).items(), start=10):
        stored = store.write(name, df)
        audit.append((step, name, stored.count()))
    store.publish()
    return _audit_frame(spark, audit)


def refresh_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the three summaries from the stored star and store them.  Returns ``(table_name, row_count)``."""
    store = TableStore(spark, root)
    star = store.read_star()
    rows = []
    for name, df in build_summaries(star).items():
        rows.append((name, store.write(name, df).count()))
    store.publish()
    return spark.createDataFrame(rows, "table_name string, row_count bigint")


def refresh_period_summaries(spark: SparkSession, root: str) -> DataFrame:
    """Recompute the periodic summaries from the stored star and store each as its own table.

    They are ``provider_month_summary``, ``plan_month_summary`` and ``day_summary``.
    Returns all three in one frame; the measures of the other kind are NULL.
    """
    store = TableStore(spark, root)
    star = store.read_star()
    by_provider = store.write("provider_month_summary", summaries.provider_month_summary(star.fact_appointments))
    by_plan = store.write("plan_month_summary", summaries.plan_month_summary(star.fact_bills_monthly, star.dim_insurance))
    by_day = store.write("day_summary", summaries.day_summary(star.fact_appointments))
    store.publish()
    parts = [
        by_provider.selectExpr("'provider_month' AS summary", "provider_key AS member_key", "year_month AS period", "*"),
        by_plan.selectExpr("'plan_month' AS summary", "insurance_key AS member_key", "year_month AS period", "*"),
        by_day.selectExpr("'day' AS summary", "CAST(NULL AS bigint) AS member_key",
                          "CAST(calendar_date AS string) AS period", "*"),
    ]
    out = parts[0].unionByName(parts[1], allowMissingColumns=True).unionByName(parts[2], allowMissingColumns=True)
    return out.select(
        "summary", "member_key", "period", "total_appointments", "completed_count", "noshow_count", "cancelled_count",
        "completion_rate", "total_amount", "insurance_amount", "payment_rate",
    )


def audit_star(spark: SparkSession, sources: Sources, root: str) -> DataFrame:
    """Check the stored star against itself and the ``sources`` it was loaded from."""
    appointments = latest_appointments(sources.appointments, "appointment_id", "patient_id", "provider_id")
    return star_checks.audit_star(TableStore(spark, root).tables(), appointments, sources.visits)


def bind_claims(spark: SparkSession, claims: DataFrame, versions: DataFrame, root: str) -> DataFrame:
    """Store all plan ``versions`` and give each claim the one valid on its date.

    Claims for unknown plans, or from before a plan's first version, keep NULL.
    """
    stored = store_table(spark, "plan_versions", versions, root)
    return scd.version_at(
        claims.select("claim_id", "insurance_id", "claim_date"), stored, "insurance_id", "claim_date",
        "plan_version_key", ["row_version", "coverage_percentage"],
    )


def store_visit_documents(spark: SparkSession, records: DataFrame, root: str) -> DataFrame:
    """Store nested visit records, and each as JSON text in ``visit_documents``.  Returns the records."""
    store = TableStore(spark, root)
    stored = store.write("visit_records", records)
    text = F.to_json(F.struct("*"), {"ignoreNullFields": "false"})
    store.write("visit_documents", stored.select("visit_id", text.alias("visit_document")))
    store.publish()
    return stored


def ingest_sources(spark: SparkSession, raw_base: str, root: str) -> DataFrame:
    """Read the twelve extracts under their declared schemas (failing on a
    mismatch), clean their text and store them as typed source tables.

    Returns ``(table_name, rows_read, rows_written)``.
    """
    store = TableStore(spark, root)
    rows = []
    for name in SOURCE_TABLES:
        check_schema(spark, raw_base, name)
        rows_read = read_source(spark, raw_base, name).count()
        written = store.write(name, read_source(spark, raw_base, name, clean=True)).count()
        rows.append((name, rows_read, written))
    store.publish()
    return spark.createDataFrame(rows, "table_name string, rows_read bigint, rows_written bigint")


def audit_sources(spark: SparkSession, sources: Sources, root: str) -> DataFrame:
    """Run every audit and store the violations as
    ``source_violations``.  Violations never stop the job."""
    store = TableStore(spark, root)
    stored = store.write("source_violations", audits.audit_sources(sources.as_dict()))
    store.publish()
    return stored


def merge_appointments(spark: SparkSession, updates: DataFrame, root: str) -> DataFrame:
    """Merge rows of the appointment feed into the stored current appointments.

    Only a newer version replaces a stored one, so batches may come late or
    twice.  Returns the stored table.
    """
    store = TableStore(spark, root)
    current = store.read("current_appointments")
    merged = lifecycle.current_appointments(updates) if current is None else lifecycle.merge_current(current, updates)
    stored = store.write("current_appointments", merged)
    store.publish()
    return stored


def store_table(spark: SparkSession, table: str, rows: DataFrame, root: str) -> DataFrame:
    """Store one table, facts partitioned by month, and return it as stored."""
    store = TableStore(spark, root)
    stored = store.write(table, rows)
    store.publish()
    return stored


def ingest_documents(spark: SparkSession, sources: Sources, root: str) -> DataFrame:
    """Classify raw visit documents, storing accepted documents and the
    quarantined ones with their reason.  Returns the classification."""
    store = TableStore(spark, root)
    verdicts = documents.classify_documents(sources.visit_documents, sources.visits, sources.patients, sources.providers)
    stored = store.write("document_verdicts", verdicts)
    docs = sources.visit_documents
    store.write("visit_documents_accepted",
                docs.join(stored.where("accepted").select("document_id"), "document_id", "left_semi"))
    store.write("visit_documents_quarantine",
                docs.join(stored.where(~F.col("accepted")).select("document_id", "reason"), "document_id"))
    store.publish()
    return stored


def purge_appointments(spark: SparkSession, sources: Sources, root: str, ids: DataFrame | None = None) -> DataFrame:
    """Purge appointments (see :func:`clinicflow.operators.audits.purge_appointments`)
    and store the rewritten appointments and status history."""
    from clinicflow.operators.derive import derive_status_events

    store = TableStore(spark, root)
    history = store.read("appointment_status_history")
    if history is None:
        history = derive_status_events(sources.appointments)
    outcomes, kept, kept_history = audits.purge_appointments(sources.appointments, sources.visits, ids, history)
    stored = store.write("purge_outcomes", outcomes)
    store.write("appointments", kept)
    store.write("appointment_status_history", kept_history)
    store.publish()
    return stored


def load_patient_extract(spark: SparkSession, patients: DataFrame, root: str, day: str | dt.date) -> DataFrame:
    """Take the patients as extracted on ``day`` into the stored history, whatever was loaded before.

    Tracks ``is_active`` and ``city``, trimmed, with empty text as NULL.  Returns the versions of all patients.
    """
    day = as_date(day)
    store = TableStore(spark, root)
    days = {r.day for r in store.read("patient_extracts").collect()} if store.read("patient_extracts") else set()
    tracked = {c: F.nullif(F.trim(c), F.lit("")) for c in ("is_active", "city")}
    points = history.load_extract(
        store.read("patient_history"), patients.withColumns(tracked), "patient_id", list(tracked), day,
        min((d for d in days if d > day), default=None),
    )
    stored = store.write("patient_history", points)
    store.write("patient_extracts", spark.createDataFrame([(d,) for d in days | {day}], "day date"))
    store.publish()
    return history.versions(stored, "patient_id")


def count_patients_by_span(spark: SparkSession, appointments: DataFrame, visits: DataFrame, root: str) -> DataFrame:
    """Merge the patients of these rows into the stored monthly bitmaps, and count every span of months from them."""
    store = TableStore(spark, root)
    added, stored = distinct_patients.month_bitmaps(appointments, visits), store.read("patient_bitmaps")
    stored = store.write("patient_bitmaps", added if stored is None else distinct_patients.merge_bitmaps(stored, added))
    store.publish()
    return distinct_patients.unique_patients_by_span(stored)


def register_document_schemas(spark: SparkSession, visit_documents: DataFrame, root: str) -> DataFrame:
    """Store the structure of every document version; returns it with the changes between versions."""
    registry = document_schemas.schema_registry(document_schemas.document_paths(visit_documents))
    return document_schemas.schema_changes(store_table(spark, "document_schemas", registry, root))
