"""Reference SQL (DuckDB dialect) stating what some queries return.

The statements read the source extracts registered as views under their
table names, and use the queries' default parameters.  Each statement is
defined beside the code of its query; this module only collects them.
"""

from __future__ import annotations

from clinicflow.operators import analytics, audits, derive, dimensions, distinct_patients, facts, follow_ups, ledger, lifecycle, openings
from clinicflow.plans import kpi

ORACLE_SQL: dict[str, str] = {
    "appointment_volume": kpi.APPOINTMENT_VOLUME_SQL,
    "billing_totals": kpi.BILLING_TOTALS_SQL,
    "orphan_bills": kpi.ORPHAN_BILLS_SQL,
    "undiagnosed_visits": kpi.UNDIAGNOSED_VISITS_SQL,
    "dormant_patients": kpi.DORMANT_PATIENTS_SQL,
    "orphaned_appointments": analytics.ORPHANED_APPOINTMENTS_SQL,
    "follow_up_days": analytics.FOLLOW_UP_DAYS_SQL,
    "collected_revenue": analytics.COLLECTED_REVENUE_SQL,
    "revenue_by_specialty": analytics.REVENUE_BY_SPECIALTY_SQL,
    "enriched_appointments": analytics.ENRICHED_APPOINTMENTS_SQL,
    "overlapping_appointments": lifecycle.OVERLAPPING_APPOINTMENTS_SQL,
    "current_appointments": lifecycle.CURRENT_APPOINTMENTS_SQL,
    "invalid_transitions": lifecycle.INVALID_TRANSITIONS_SQL,
    "diagnosis_completeness": analytics.DIAGNOSIS_COMPLETENESS_SQL,
    "derive_status_events": derive.DERIVE_STATUS_EVENTS_SQL,
    "appointment_milestones": lifecycle.APPOINTMENT_MILESTONES_SQL,
    "attach_visit_diagnoses": derive.ATTACH_VISIT_DIAGNOSES_SQL,
    "open_appointment_slots": openings.OPEN_APPOINTMENT_SLOTS_SQL,
    "patient_account_ledger": ledger.PATIENT_ACCOUNT_LEDGER_SQL,
    "reconcile_claims": ledger.RECONCILE_CLAIMS_SQL,
    "row_counts": audits.ROW_COUNTS_SQL,
    "dim_date": dimensions.DIM_DATE_SQL,
    "dim_service": dimensions.DIM_SERVICE_SQL,
    "fact_bills_monthly": facts.FACT_BILLS_MONTHLY_SQL,
    "overdue_follow_ups": follow_ups.OVERDUE_FOLLOW_UPS_SQL,
    "unique_patients_by_span": distinct_patients.UNIQUE_PATIENTS_BY_SPAN_SQL,
}
