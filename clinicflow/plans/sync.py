"""Bringing a loaded star up to date with everything that changed in the sources.

An incremental load only adds rows.  This one also corrects and removes them: after
it, facts and summaries are those of a full load over the same sources, but only
what changed is built again.  The digests of the sources stand in the warehouse, so
the next run finds what differs from the last.  Changed facts go into new folders
for their months; other months stay untouched.  The summaries take the changes as
additions to and subtractions from stored partial sums, without reading old facts.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_date, row_key
from clinicflow.operators import changes
from clinicflow.operators import dimensions as dims
from clinicflow.operators import facts, scd, summaries
from clinicflow.operators.keys import assign_keys, max_key
from clinicflow.plans.warehouse import TableStore, load_warehouse
from clinicflow.session import reliable_checkpoint
from clinicflow.sources.reader import Sources

CATALOGUES = {"specialties", "services", "insurance_plans"}

# Partial sums that each summary is made of: their table, key, and the fact they sum up.
PARTIALS = {
    "provider_outcomes": (["provider_key", "specialty_key"], "fact_appointments", summaries.provider_outcomes),
    "patient_month_visits": (["year_month", "patient_key"], "fact_visits", summaries.patient_month_visits),
    "plan_amounts": (["insurance_key"], "fact_bills_monthly", summaries.plan_amounts),
}


class _Changed:
    """Which ranges of ids changed in which source table."""

    def __init__(self, ranges: DataFrame):
        self._ranges = reliable_checkpoint(ranges)
        # At most one row for each source table.
        self.tables = {r.table_name for r in self._ranges.select("table_name").distinct().collect()}

    def rows(self, df: DataFrame, key: str, *tables: str) -> DataFrame:
        """Rows of ``df`` whose ``key`` lies in a changed range of one of ``tables``."""
        ranges = self._ranges.where(F.col("table_name").isin(*tables)).select("id_range").distinct()
        return df.join(ranges, changes.id_range(F.col(key)) == F.col("id_range"), "left_semi")

    def chosen(
        self, key: str, loaded: DataFrame, source: DataFrame, own: tuple[str, ...], others: dict[str, tuple[str, ...]]
    ) -> Callable[[DataFrame], DataFrame]:
        """A filter for rows of all facts to build again, by their ``key``.

        Digests of the ``own`` tables are by ranges of ``key``, those of ``others`` by ranges of another column
        of ``source``.
        """
        if self.tables & CATALOGUES:
            return lambda df: df
        others = {column: tables for column, tables in others.items() if self.tables & set(tables)}
        if not others:
            # The ranges alone tell the rows: no list of ids has to be read from the tables first.
            return lambda df: self.rows(df.where(F.col(key).isNotNull()), key, *own)
        found = self.rows(loaded, key, *own).select(key)
        for column, tables in (others | {key: own} if self.tables & set(own) else others).items():
            found = found.unionByName(self.rows(source, column, *tables).select(key))
        ids = reliable_checkpoint(found.distinct())
        return lambda df: df.join(ids, key, "left_semi")


def _dimensions(store: TableStore, loaded: dict[str, DataFrame], s: Sources, changed: set[str], as_of: dt.date) -> dict[str, DataFrame]:
    """All dimensions, those with changed sources written anew."""
    plans = dims.DIM_INSURANCE_COLUMNS[1:]
    builders = {
        "dim_date": ({"appointments", "bills"}, lambda old: old.unionByName(dims.dim_date(s.appointments, s.bills, existing=old))),
        "dim_specialty": ({"specialties"}, lambda old: dims.dim_specialty(s.specialties)),
        "dim_service": ({"services", "specialties"}, lambda old: dims.dim_service(s.services, s.specialties)),
        "dim_insurance": ({"insurance_plans"}, lambda old: scd.scd1(s.insurance_plans, old, "insurance_id", "insurance_key", plans)[0]),
        "dim_patient": ({"patients"}, lambda old: dims.dim_patient(s.patients, old, as_of)[0]),
        "dim_provider": ({"providers", "specialties"}, lambda old: dims.dim_provider(s.providers, s.specialties, old, as_of)[0]),
    }
    return {
        name: store.write(name, build(loaded[name])) if changed & inputs else loaded[name]
        for name, (inputs, build) in builders.items()
    }


def _changed_appointments(s: Sources, dim: dict[str, DataFrame], loaded: DataFrame, changed: _Changed) -> DataFrame:
    key = "appointment_id"
    chosen = changed.chosen(key, loaded, s.appointments, ("appointments",), {"patient_id": ("patients",), "provider_id": ("providers",)})
    after = facts.fact_appointments(
        chosen(s.appointments), s.providers, s.services, dim["dim_patient"], dim["dim_provider"]
    )
    return changes.row_changes(chosen(loaded), after, [key])


def _changed_visits(s: Sources, dim: dict[str, DataFrame], loaded: DataFrame, changed: _Changed) -> DataFrame:
    key = "visit_id"
    chosen = changed.chosen(
        key, loaded, s.visits, ("visits", "visit_services", "visit_diagnoses"),
        {"patient_id": ("patients", "patient_insurance"), "provider_id": ("providers",)},
    )
    after = facts.fact_visits(
        chosen(s.visits), chosen(s.visit_services), chosen(s.visit_diagnoses), s.services,
        s.providers, s.patient_insurance, dim["dim_patient"], dim["dim_provider"], dim["dim_insurance"],
    )
    return changes.row_changes(chosen(loaded), after, [key])


def _changed_billing(
    s: Sources, dim: dict[str, DataFrame], loaded: DataFrame, versions: DataFrame, changed: _Changed
) -> DataFrame:
    """Changes of the snapshot by ``patient_id`` and month; new rows get keys after the largest one in use."""
    before = loaded.join(versions.select("patient_key", "patient_id"), "patient_key")
    chosen = changed.chosen("patient_id", before, s.bills, ("bills", "patients", "patient_insurance"), {})
    monthly = facts.monthly_billing(chosen(s.bills))
    after = facts.billing_rows(monthly, s.patient_insurance, dim["dim_patient"], dim["dim_insurance"])
    after = after.withColumn("bill_key", F.lit(None).cast("bigint"))
    key, columns = ["patient_id", "year_month"], [*facts.FACT_BILL_COLUMNS, "patient_id"]
    found = changes.row_changes(chosen(before).select(*columns), after.select(*columns), key, ignored=("bill_key",))
    # Numbering reads the changes more than once, so they are built before.
    found = reliable_checkpoint(found)
    fresh = assign_keys(
        found.where("change = 'insert'"), ["year_month", "patient_id"], "new_key", base=max_key(loaded, "bill_key")
    )
    kept = found.where("change <> 'insert'").withColumn("new_key", F.col("before.bill_key"))
    keyed = F.col("after").withField("bill_key", F.col("new_key"))
    return kept.unionByName(fresh).withColumn("after", keyed).drop("new_key")


def _apply(store: TableStore, table: str, loaded: DataFrame, found: DataFrame, key: str) -> None:
    """Write the months in which facts changed anew."""
    both = F.array("before.year_month", "after.year_month")
    months = [r[0] for r in found.select(F.explode(F.array_compact(both))).distinct().collect()]  # calendar months
    if months:
        gone = found.where("before IS NOT NULL").select(f"before.{key}")
        kept = loaded.where(F.col("year_month").isin(*months)).join(gone, key, "left_anti")
        new = found.where("after IS NOT NULL").select("after.*").select(*loaded.columns)
        store.replace_months(table, months, kept.unionByName(new))


def _partials(store: TableStore, table: str, loaded: dict[str, DataFrame], found: DataFrame) -> DataFrame:
    """Partial sums of a fact with its changes taken in."""
    key, fact, summed = PARTIALS[table]
    added, removed = (summed(found.where(f"{side} IS NOT NULL").select(f"{side}.*")) for side in ("after", "before"))
    stored = loaded.get(table)
    if stored is None:
        return store.write(table, changes.merge_partials(summed(loaded[fact]), added, removed, key))
    if table != "patient_month_visits":
        return store.write(table, changes.merge_partials(stored, added, removed, key))
    months = [r[0] for r in added.select("year_month").union(removed.select("year_month")).distinct().collect()]
    if not months:
        return stored
    merged = changes.merge_partials(stored.where(F.col("year_month").isin(*months)), added, removed, key)
    return store.replace_months(table, months, merged)


def _summaries(partials: dict[str, DataFrame], dim: dict[str, DataFrame]) -> dict[str, tuple[list[str], DataFrame]]:
    return {
        "provider_specialty_summary": (["provider_key", "specialty_key"], summaries.named_outcomes(
            partials["provider_outcomes"], dim["dim_provider"], dim["dim_specialty"])),
        "monthly_visit_summary": (["year_month"], summaries.month_totals(partials["patient_month_visits"])),
        "insurance_summary": (["insurance_key"], summaries.named_plan_amounts(partials["plan_amounts"], dim["dim_insurance"])),
    }


def sync_warehouse(spark: SparkSession, sources: Sources, root: str, as_of: str | dt.date = "2026-03-01") -> DataFrame:
    """Bring the star below ``root`` to the state of ``sources``, or load it if there is none.

    Afterwards facts and summaries equal those of a full load over ``sources``, except
    for surrogate keys; all facts refer to the current versions of patients and
    providers.  Several loads, in any order, end in the same state.  Everything becomes
    visible together at the end, so a run that was stopped leaves the star as it was.

    Returns ``table_name, row_key, change`` ('insert', 'update' or 'delete') for every
    row of the facts and summaries that the run changed; nothing for a first load.
    """
    store = TableStore(spark, root)
    loaded = store.tables()
    first = "fact_appointments" not in loaded
    if first:
        load_warehouse(spark, sources, root, "FULL", as_of)
        loaded = store.tables()
    digests = store.write("source_digests", changes.source_digests(sources))
    nothing = spark.createDataFrame([], "table_name string, row_key string, change string")
    if first:
        for table, (_, fact, summed) in PARTIALS.items():
            store.write(table, summed(loaded[fact]))
        store.publish()
        return nothing

    changed = _Changed(changes.changed_ranges(loaded.get("source_digests"), digests))
    if not changed.tables:
        return nothing
    dim = _dimensions(store, loaded, sources, changed.tables, as_date(as_of))
    found = {
        "fact_appointments": _changed_appointments(sources, dim, loaded["fact_appointments"], changed),
        "fact_visits": _changed_visits(sources, dim, loaded["fact_visits"], changed),
        "fact_bills_monthly": _changed_billing(sources, dim, loaded["fact_bills_monthly"], dim["dim_patient"], changed),
    }
    found = {table: reliable_checkpoint(rows) for table, rows in found.items()}
    for table, key in (("fact_appointments", "appointment_id"), ("fact_visits", "visit_id"), ("fact_bills_monthly", "bill_key")):
        _apply(store, table, loaded[table], found[table], key)

    partials = {table: _partials(store, table, loaded, found[fact]) for table, (_, fact, _) in PARTIALS.items()}
    report = [
        (table, key, found[table])
        for table, key in (("fact_appointments", ["appointment_id"]), ("fact_visits", ["visit_id"]),
                           ("fact_bills_monthly", ["patient_id", "year_month"]))
    ]
    for table, (key, rows) in _summaries(partials, dim).items():
        report.append((table, key, reliable_checkpoint(changes.row_changes(loaded[table], store.write(table, rows), key))))
    store.publish()
    parts = [
        rows.select(F.lit(table).alias("table_name"), row_key(*[F.col(c) for c in key]).alias("row_key"), "change")
        for table, key, rows in report
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
