"""Extracts are read under their declared types, also from narrower ones."""

from __future__ import annotations

import tempfile

import pytest

from clinicflow.sources.reader import check_schema, read_source, widens
from clinicflow.sources.schemas import SOURCE_SCHEMAS


def _extract(spark, **types: str) -> str:
    """A made-up extract of visit lines whose columns have the given types instead of the declared ones."""
    folder = tempfile.mkdtemp(prefix="extract-")
    row = spark.createDataFrame([(7, 8, 1, 25, 10, "x")], "visit_id long, service_id long, quantity long, unit_price long, discount_percentage long, notes string")
    declared = {f.name: f.dataType.simpleString() for f in SOURCE_SCHEMAS["visit_services"].fields} | types
    row.selectExpr(*[f"CAST({c} AS {t}) AS {c}" for c, t in declared.items()]).write.parquet(f"{folder}/visit_services.parquet")
    return folder


def test_narrower_types_are_widened(spark):
    folder = _extract(spark, visit_id="int", unit_price="decimal(6,1)")
    check_schema(spark, folder, "visit_services")
    rows = read_source(spark, folder, "visit_services")
    assert rows.schema == SOURCE_SCHEMAS["visit_services"]
    assert [(r.visit_id, float(r.unit_price)) for r in rows.collect()] == [(7, 25.0)]


@pytest.mark.parametrize("types", [{"visit_id": "string"}, {"quantity": "decimal(12,2)"}, {"unit_price": "double"}])
def test_other_types_are_refused(spark, types):
    with pytest.raises(ValueError, match="does not match"):
        check_schema(spark, _extract(spark, **types), "visit_services")


def test_equal_types_fit():
    assert all(widens(f.dataType, f.dataType) for schema in SOURCE_SCHEMAS.values() for f in schema.fields)
