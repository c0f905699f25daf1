"""Named queries over a folder of clinic extracts.

Each function takes ``(spark, base)``, where ``base`` holds one Parquet file
per source table, and returns a DataFrame.  Report queries use the report's
defaults: a full load as of 2026-03-01, month 2025-12 and segment 'ALL'.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from clinicflow.operators import analytics, audits, derive, follow_ups, ledger, lifecycle, openings
from clinicflow.operators import dimensions as dims
from clinicflow.operators import summaries, supporting_audits
from clinicflow.plans import kpi, warehouse
from clinicflow.plans.star import Star, build_star
from clinicflow.session import scratch_path
from clinicflow.sources.reader import Sources, read_source, table_files
from clinicflow.sources.schemas import JOB_SCHEMAS

AS_OF = "2026-03-01"
MONTH = "2025-12"
SEGMENT = "ALL"
TOP_K = 5


def sources(spark: SparkSession, base: str) -> Sources:
    """Cleaned source tables below ``base``."""
    return Sources.load(spark, base, clean=True)


def raw_sources(spark: SparkSession, base: str) -> Sources:
    """Source tables below ``base`` exactly as stored."""
    return Sources.load(spark, base, clean=False)


def star(spark: SparkSession, base: str, as_of: str = AS_OF) -> Star:
    """The star a full load at ``as_of`` produces, as DataFrames."""
    return build_star(sources(spark, base), as_of)


# ---- dimensions and facts -------------------------------------------------

def dim_date(spark: SparkSession, base: str) -> DataFrame:
    s = sources(spark, base)
    return dims.dim_date(s.appointments, s.bills)


def dim_specialty(spark: SparkSession, base: str) -> DataFrame:
    return dims.dim_specialty(sources(spark, base).specialties)


def dim_service(spark: SparkSession, base: str) -> DataFrame:
    s = sources(spark, base)
    return dims.dim_service(s.services, s.specialties)


def dim_diagnosis(spark: SparkSession, base: str) -> DataFrame:
    catalogue = read_source(spark, base, "diagnosis_codes", clean=True)
    return dims.dim_diagnosis(catalogue, sources(spark, base).visit_diagnoses)


def dim_insurance(spark: SparkSession, base: str) -> DataFrame:
    return dims.dim_insurance(sources(spark, base).insurance_plans)[0]


def dim_patient(spark: SparkSession, base: str) -> DataFrame:
    return dims.dim_patient(sources(spark, base).patients, None, AS_OF)[0]


def dim_provider(spark: SparkSession, base: str) -> DataFrame:
    s = sources(spark, base)
    return dims.dim_provider(s.providers, s.specialties, None, AS_OF)[0]


def fact_appointments(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.store_table(spark, "fact_appointments", star(spark, base).fact_appointments, scratch_path(spark, "facts"))


def fact_visits(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.store_table(spark, "fact_visits", star(spark, base).fact_visits, scratch_path(spark, "facts"))


def fact_bills_monthly(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.store_table(spark, "fact_bills_monthly", star(spark, base).fact_bills_monthly, scratch_path(spark, "facts"))


# ---- summaries --------------------------------------------------------------

def provider_specialty_summary(spark: SparkSession, base: str) -> DataFrame:
    st = star(spark, base)
    return summaries.provider_specialty_summary(st.fact_appointments, st.dim_provider, st.dim_specialty)


def monthly_visit_summary(spark: SparkSession, base: str) -> DataFrame:
    return summaries.monthly_visit_summary(star(spark, base).fact_visits)


def insurance_summary(spark: SparkSession, base: str) -> DataFrame:
    st = star(spark, base)
    return summaries.insurance_summary(st.fact_bills_monthly, st.dim_insurance)


def period_summary(spark: SparkSession, base: str) -> DataFrame:
    st = star(spark, base)
    return summaries.period_summary(st.fact_appointments, st.dim_specialty)


def appointment_cube(spark: SparkSession, base: str) -> DataFrame:
    cube = summaries.appointment_cube(star(spark, base).fact_appointments)
    return warehouse.store_table(spark, "appointment_cube", cube, scratch_path(spark, "cube"))


def unique_patients_by_span(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return warehouse.count_patients_by_span(spark, s.appointments, s.visits, scratch_path(spark, "patients"))


# ---- KPI report -------------------------------------------------------------

def appointment_volume(spark: SparkSession, base: str) -> DataFrame:
    return kpi.appointment_volume(star(spark, base), MONTH, SEGMENT)


def appointment_rates(spark: SparkSession, base: str) -> DataFrame:
    return kpi.appointment_rates(star(spark, base), MONTH, SEGMENT)


def billing_totals(spark: SparkSession, base: str) -> DataFrame:
    return kpi.billing_totals(star(spark, base), MONTH, SEGMENT)


def financial_ratios(spark: SparkSession, base: str) -> DataFrame:
    return kpi.financial_ratios(star(spark, base), MONTH, SEGMENT)


def visit_metrics(spark: SparkSession, base: str) -> DataFrame:
    return kpi.visit_metrics(star(spark, base), MONTH, SEGMENT)


def appointment_duration(spark: SparkSession, base: str) -> DataFrame:
    return kpi.appointment_duration(star(spark, base), MONTH, SEGMENT)


def patient_engagement(spark: SparkSession, base: str) -> DataFrame:
    return kpi.patient_engagement(star(spark, base), MONTH, SEGMENT)


def appointment_trend(spark: SparkSession, base: str) -> DataFrame:
    return kpi.appointment_trend(star(spark, base), MONTH, SEGMENT)


def revenue_trend(spark: SparkSession, base: str) -> DataFrame:
    return kpi.revenue_trend(star(spark, base), MONTH, SEGMENT)


def top_providers(spark: SparkSession, base: str) -> DataFrame:
    return kpi.top_providers(star(spark, base), MONTH, TOP_K)


def top_specialties(spark: SparkSession, base: str) -> DataFrame:
    return kpi.top_specialties(star(spark, base), MONTH, TOP_K)


def orphan_bills(spark: SparkSession, base: str) -> DataFrame:
    s = sources(spark, base)
    return kpi.orphan_bills(s.bills, s.visits)


def undiagnosed_visits(spark: SparkSession, base: str) -> DataFrame:
    s = sources(spark, base)
    return kpi.undiagnosed_visits(s.visits, s.visit_diagnoses)


def dormant_patients(spark: SparkSession, base: str) -> DataFrame:
    s = sources(spark, base)
    return kpi.dormant_patients(s.patients, s.appointments, AS_OF)


def kpi_report(spark: SparkSession, base: str) -> DataFrame:
    s = sources(spark, base)
    return kpi.kpi_report(build_star(s, AS_OF), s, MONTH, SEGMENT, AS_OF)


def kpi_targets(spark: SparkSession, base: str) -> DataFrame:
    return kpi.kpi_targets(kpi_report(spark, base))


# ---- audits -----------------------------------------------------------------

def _tables(spark: SparkSession, base: str) -> dict:
    return raw_sources(spark, base).as_dict()


def audit_required(spark: SparkSession, base: str) -> DataFrame:
    return audits.audit_required(_tables(spark, base))


def audit_unique(spark: SparkSession, base: str) -> DataFrame:
    return audits.audit_unique(_tables(spark, base))


def audit_references(spark: SparkSession, base: str) -> DataFrame:
    return audits.audit_references(_tables(spark, base))


def audit_checks(spark: SparkSession, base: str) -> DataFrame:
    return audits.audit_checks(_tables(spark, base))


def audit_sizes(spark: SparkSession, base: str) -> DataFrame:
    return audits.audit_sizes(_tables(spark, base))


def row_counts(spark: SparkSession, base: str) -> DataFrame:
    return audits.row_counts(_tables(spark, base))


def purge_appointments(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.purge_appointments(spark, raw_sources(spark, base), scratch_path(spark, "purge"))


# ---- derived records ----------------------------------------------------------

def enrol_patients(spark: SparkSession, base: str) -> DataFrame:
    s = sources(spark, base)
    return derive.enrol_patients(s.patients, s.patient_insurance, s.insurance_plans, start=AS_OF)


def expand_schedules(spark: SparkSession, base: str) -> DataFrame:
    return derive.expand_schedules(sources(spark, base).providers)


def derive_status_events(spark: SparkSession, base: str) -> DataFrame:
    return derive.derive_status_events(raw_sources(spark, base).appointments)


def derive_visits(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return derive.derive_visits(s.appointments, s.visits, AS_OF)


def attach_visit_lines(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return derive.attach_visit_lines(s.visits, s.visit_services, s.services)


def attach_visit_diagnoses(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return derive.attach_visit_diagnoses(s.visits, s.visit_diagnoses, read_source(spark, base, "diagnosis_codes"))


def derive_claims(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return derive.derive_claims(s.bills, s.patient_insurance)


def claim_approval_rate(spark: SparkSession, base: str) -> DataFrame:
    return derive.claim_approval_rate(derive_claims(spark, base))


# ---- appointment feed -----------------------------------------------------------

def current_appointments(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.merge_appointments(spark, raw_sources(spark, base).appointments, scratch_path(spark, "feed"))


def invalid_transitions(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.invalid_transitions(raw_sources(spark, base).appointments)


def appointment_milestones(spark: SparkSession, base: str) -> DataFrame:
    history = read_source(spark, base, "appointment_status_history")
    return lifecycle.appointment_milestones(raw_sources(spark, base).appointments, history)


def open_appointment_slots(spark: SparkSession, base: str) -> DataFrame:
    """Free time from March to June 2026."""
    s = raw_sources(spark, base)
    schedules = read_source(spark, base, "provider_schedules")
    return openings.open_appointment_slots(schedules, s.providers, s.appointments, "2026-03-01", "2026-06-30")


def overlapping_appointments(spark: SparkSession, base: str) -> DataFrame:
    return lifecycle.overlapping_appointments(raw_sources(spark, base).appointments)


# ---- documents --------------------------------------------------------------------


# ---- analytics --------------------------------------------------------------------

def collected_revenue(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return analytics.collected_revenue(s.bills, s.visits)


def reconcile_claims(spark: SparkSession, base: str) -> DataFrame:
    return ledger.reconcile_claims(raw_sources(spark, base).bills, read_source(spark, base, "claims"))


def patient_account_ledger(spark: SparkSession, base: str) -> DataFrame:
    return ledger.patient_account_ledger(raw_sources(spark, base).bills)


def allocate_payments(spark: SparkSession, base: str) -> DataFrame:
    return ledger.allocate_payments(patient_account_ledger(spark, base), AS_OF)


def patient_cost_share(spark: SparkSession, base: str) -> DataFrame:
    return analytics.patient_cost_share(raw_sources(spark, base).bills)


def follow_up_days(spark: SparkSession, base: str) -> DataFrame:
    return analytics.follow_up_days(raw_sources(spark, base).visits)


def overdue_follow_ups(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return follow_ups.overdue_follow_ups(s.visits, s.appointments, s.providers, AS_OF)


def revenue_by_specialty(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return analytics.revenue_by_specialty(s.bills, s.visits, s.providers, s.specialties)


def patients_by_location(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return analytics.patients_by_location(s.appointments, s.providers)


def provider_utilization(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return analytics.provider_utilization(s.appointments, s.providers, MONTH)


def orphaned_appointments(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return analytics.orphaned_appointments(s.appointments, s.visits)


def diagnosis_completeness(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return analytics.diagnosis_completeness(s.visits, s.visit_diagnoses)


def reconcile_bills(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return analytics.reconcile_bills(s.bills, s.visit_services)


def enriched_visits(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return analytics.enriched_visits(s.visits, s.bills, s.visit_services, s.visit_diagnoses, s.services, s.appointments)


def enriched_appointments(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return analytics.enriched_appointments(s.appointments, s.visits, s.services)


def patient_monthly_snapshot(spark: SparkSession, base: str) -> DataFrame:
    s = sources(spark, base)
    return analytics.patient_monthly_snapshot(s.appointments, s.visits, s.bills, s.patients)


def approx_monthly_unique_patients(spark: SparkSession, base: str) -> DataFrame:
    return analytics.approx_monthly_unique_patients(raw_sources(spark, base).appointments)


def approx_visit_duration_quantiles(spark: SparkSession, base: str) -> DataFrame:
    s = raw_sources(spark, base)
    return analytics.approx_visit_duration_quantiles(s.visits, s.providers, s.specialties)


def document_schema_registry(spark: SparkSession, base: str) -> DataFrame:
    documents = raw_sources(spark, base).visit_documents
    return warehouse.register_document_schemas(spark, documents, scratch_path(spark, "schemas"))


def ingest_documents(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.ingest_documents(spark, raw_sources(spark, base), scratch_path(spark, "documents"))


# ---- stored runs ------------------------------------------------------------------

def load_warehouse_full(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    return warehouse.load_warehouse(spark, sources(spark, base), root, "FULL", AS_OF)


def refresh_summaries(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    warehouse.load_warehouse(spark, sources(spark, base), root, "FULL", AS_OF)
    return warehouse.refresh_summaries(spark, root)


def refresh_period_summaries(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    warehouse.load_warehouse(spark, sources(spark, base), root, "FULL", AS_OF)
    return warehouse.refresh_period_summaries(spark, root)


def audit_star(spark: SparkSession, base: str) -> DataFrame:
    root = scratch_path(spark, "warehouse")
    s = sources(spark, base)
    warehouse.load_warehouse(spark, s, root, "FULL", AS_OF)
    return warehouse.audit_star(spark, s, root)


def ingest_sources(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.ingest_sources(spark, base, scratch_path(spark, "sources"))


def audit_sources(spark: SparkSession, base: str) -> DataFrame:
    return warehouse.audit_sources(spark, raw_sources(spark, base), scratch_path(spark, "audit"))


def audit_supporting_tables(spark: SparkSession, base: str) -> DataFrame:
    tables = _tables(spark, base) | {name: read_source(spark, base, name) for name in JOB_SCHEMAS}
    found = supporting_audits.audit_supporting_tables(tables)
    return warehouse.store_table(spark, "supporting_violations", found, scratch_path(spark, "audit"))


# ---- streams ----------------------------------------------------------------------

def _stream_folders(spark: SparkSession, label: str) -> tuple[str, str]:
    root = scratch_path(spark, label)
    return f"{root}/out", f"{root}/progress"


def stuck_checkins_stream(spark: SparkSession, base: str) -> DataFrame:
    from clinicflow.streaming import stuck_checkins

    out, progress = _stream_folders(spark, "stuck-checkins")
    log = stuck_checkins.read_status_log(spark, table_files(base, "appointment_status_history"), "*")
    stuck_checkins.watch_checkins(log, out, progress).awaitTermination()
    return stuck_checkins.read_stuck_checkins(spark, out)


def document_stream_ingest(spark: SparkSession, base: str) -> DataFrame:
    from clinicflow.streaming import document_ingest

    out, progress = _stream_folders(spark, "document-stream")
    s = raw_sources(spark, base)
    stream = document_ingest.read_documents(spark, table_files(base, "visit_documents"), "*")
    document_ingest.validate_documents(stream, s.visits, s.patients, s.providers, out, progress).awaitTermination()
    return document_ingest.read_verdicts(spark, out)


# ---- record linkage and risk --------------------------------------------------------

def duplicate_patient_clusters(spark: SparkSession, base: str) -> DataFrame:
    from clinicflow.operators import clusters

    return clusters.duplicate_patient_clusters(raw_sources(spark, base).patients)


def noshow_risk_model(spark: SparkSession, base: str) -> DataFrame:
    from clinicflow.operators import risk_model

    s = raw_sources(spark, base)
    return risk_model.noshow_risk_scores(s.appointments, s.patients, s.providers)


def audit_business_rules(spark: SparkSession, base: str) -> DataFrame:
    from clinicflow.operators import business_rules

    s = raw_sources(spark, base)
    return business_rules.audit_business_rules(
        s.providers, s.appointments, s.visits, s.visit_services, s.visit_diagnoses, s.patient_insurance,
        s.patients, s.specialties, read_source(spark, base, "provider_schedules"), read_source(spark, base, "claims"),
        AS_OF)
