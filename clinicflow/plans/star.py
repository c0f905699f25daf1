"""The star schema as a set of DataFrames, built in dependency order."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import DataFrame

from clinicflow.functions.columns import as_date
from clinicflow.operators import dimensions as dims
from clinicflow.operators import facts
from clinicflow.operators import summaries
from clinicflow.sources.reader import Sources

STAR_TABLES = (
    "dim_date", "dim_specialty", "dim_service", "dim_insurance", "dim_patient", "dim_provider",
    "fact_appointments", "fact_visits", "fact_bills_monthly",
)
SUMMARY_TABLES = ("provider_specialty_summary", "monthly_visit_summary", "insurance_summary")
PARTITIONED = {
    "fact_appointments": "year_month", "fact_visits": "year_month", "fact_bills_monthly": "year_month",
    "patient_month_visits": "year_month",
}


@dataclass(repr=False, eq=False)
class Star:
    """Dimensions and facts of the clinic warehouse."""

    dim_date: DataFrame
    dim_specialty: DataFrame
    dim_service: DataFrame
    dim_insurance: DataFrame
    dim_patient: DataFrame
    dim_provider: DataFrame
    fact_appointments: DataFrame
    fact_visits: DataFrame
    fact_bills_monthly: DataFrame
    dim_appointment_status: DataFrame | None = None


class FirstLoad(Star):
    """The star that a first load writes; each table is built when it is first asked for."""

    def __init__(self, sources: Sources, as_of: dt.date):
        self._sources = sources
        self._as_of = as_of

    @cached_property
    def dim_date(self) -> DataFrame:
        return dims.dim_date(self._sources.appointments, self._sources.bills)

    @cached_property
    def dim_specialty(self) -> DataFrame:
        return dims.dim_specialty(self._sources.specialties)

    @cached_property
    def dim_service(self) -> DataFrame:
        return dims.dim_service(self._sources.services, self._sources.specialties)

    @cached_property
    def dim_insurance(self) -> DataFrame:
        return dims.dim_insurance(self._sources.insurance_plans, None)[0]

    @cached_property
    def dim_patient(self) -> DataFrame:
        return dims.dim_patient(self._sources.patients, None, self._as_of)[0]

    @cached_property
    def dim_provider(self) -> DataFrame:
        return dims.dim_provider(self._sources.providers, self._sources.specialties, None, self._as_of)[0]

    @cached_property
    def fact_appointments(self) -> DataFrame:
        s = self._sources
        return facts.fact_appointments(s.appointments, s.providers, s.services, self.dim_patient, self.dim_provider)

    @cached_property
    def fact_visits(self) -> DataFrame:
        s = self._sources
        return facts.fact_visits(
            s.visits, s.visit_services, s.visit_diagnoses, s.services, s.providers,
            s.patient_insurance, self.dim_patient, self.dim_provider, self.dim_insurance,
        )

    @cached_property
    def fact_bills_monthly(self) -> DataFrame:
        s = self._sources
        return facts.fact_bills_monthly(s.bills, s.patient_insurance, self.dim_patient, self.dim_insurance)

    @cached_property
    def dim_appointment_status(self) -> DataFrame:
        return dims.dim_appointment_status(self._sources.appointments.sparkSession)


def build_star(sources: Sources, as_of: str | dt.date) -> Star:
    """Everything a first (full) load at ``as_of`` writes, as DataFrames.

    ``sources`` must be cleaned source tables.
    """
    return FirstLoad(sources, as_date(as_of))


def build_summaries(star: Star) -> dict[str, DataFrame]:
    """The three summary tables over a star."""
    return {
        "provider_specialty_summary": summaries.provider_specialty_summary(
            star.fact_appointments, star.dim_provider, star.dim_specialty
        ),
        "monthly_visit_summary": summaries.monthly_visit_summary(star.fact_visits),
        "insurance_summary": summaries.insurance_summary(star.fact_bills_monthly, star.dim_insurance),
    }
