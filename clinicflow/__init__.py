"""clinicflow: a Spark-native clinic analytics warehouse.

The package turns raw clinic extracts (appointments, visits, bills, insurance
and JSON visit documents) into audited source tables, a star schema with
type-2 history, summary tables, a monthly KPI report and flattened document
views.  Every operator is a function from DataFrames to DataFrames; only the
functions in :mod:`clinicflow.plans.warehouse` and :mod:`clinicflow.streaming`
write files.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
