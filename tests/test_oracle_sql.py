"""Every query that has reference SQL agrees with DuckDB on the same tables."""

from __future__ import annotations

import os

import duckdb
import pytest

from clinicflow.plans import queries as q
from clinicflow.plans.oracle import ORACLE_SQL
from clinicflow.sources.schemas import JOB_SCHEMAS, SOURCE_TABLES
from tests.conftest import assert_same_rows


def duck_rows(folder: str, sql: str):
    con = duckdb.connect()
    for name in (*SOURCE_TABLES, *JOB_SCHEMAS):
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{os.path.join(folder, name)}.parquet')")
    return con.execute(sql).fetchall()


@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
@pytest.mark.parametrize("folder_name", ["sf0.001", "odd"])
def test_query_matches_reference_sql(spark, data_root, name, folder_name):
    folder = os.path.join(data_root, folder_name)
    expected = duck_rows(folder, ORACLE_SQL[name])
    actual = getattr(q, name)(spark, folder).collect()
    assert_same_rows(actual, expected)
