"""Slowly changing dimensions: type 2 (versioned) and type 1 (overwrite)."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_date
from clinicflow.operators.keys import assign_keys, max_key

OPEN_END = dt.date(9999, 12, 31)


def _differs(tracked: list[str], left: str, right: str) -> Column:
    cond = F.lit(False)
    for c in tracked:
        cond = cond | ~F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}"))
    return cond


def scd2(
    source: DataFrame,
    existing: DataFrame | None,
    natural_key: str,
    tracked: list[str],
    key: str,
    as_of: str | dt.date,
    columns: list[str],
) -> tuple[DataFrame, DataFrame]:
    """Apply one snapshot of ``source`` to a type-2 dimension.

    A current row whose tracked values differ (NULL-safely) from the source is
    closed: ``current_flag`` 'N' and ``effective_to`` the day before ``as_of``.
    Every source id then lacking a current row gets a new one, open from
    ``as_of`` to 9999-12-31, with keys numbered on from the largest existing
    key in ascending natural id.  Ids missing from the source and changes to
    untracked columns alter nothing.

    Returns ``(dimension, inserted)``: all rows after the change, and the new
    rows alone.
    """
    as_of = as_date(as_of)
    src = source.select(*columns)
    out_cols = [key, *columns, "current_flag", "effective_from", "effective_to"]
    opened = (
        src.withColumn("current_flag", F.lit("Y"))
        .withColumn("effective_from", F.lit(as_of))
        .withColumn("effective_to", F.lit(OPEN_END))
    )
    if existing is None:
        inserted = assign_keys(opened, [natural_key], key, base=0).select(*out_cols)
        return inserted, inserted

    existing = existing.select(*out_cols)
    current = existing.where(F.col("current_flag") == "Y")
    changed = (
        current.alias("c")
        .join(src.alias("s"), F.col(f"c.{natural_key}") == F.col(f"s.{natural_key}"))
        .where(_differs(tracked, "c", "s"))
        .select(F.col(f"c.{key}").alias(key), F.lit(True).alias("_changed"))
    )
    marked = existing.join(changed, key, "left")
    closing = F.coalesce(F.col("_changed"), F.lit(False)) & (F.col("current_flag") == "Y")
    closed_to = F.when(closing, F.lit(as_of - dt.timedelta(days=1))).otherwise(F.col("effective_to"))
    flag = F.when(closing, F.lit("N")).otherwise(F.col("current_flag"))
    updated = marked.select(
        *[flag.alias(c) if c == "current_flag" else closed_to.alias(c) if c == "effective_to" else F.col(c)
          for c in out_cols]
    )
    still_current = updated.where(F.col("current_flag") == "Y").select(natural_key)
    fresh = opened.join(still_current, natural_key, "left_anti")
    inserted = assign_keys(fresh, [natural_key], key, base=max_key(existing, key)).select(*out_cols)
    return updated.unionByName(inserted), inserted


def scd1(
    source: DataFrame,
    existing: DataFrame | None,
    natural_key: str,
    key: str,
    columns: list[str],
) -> tuple[DataFrame, DataFrame]:
    """Overwrite attributes in place, keeping surrogate keys; append new ids.

    Existing ids take every attribute from ``source``; ids that left the
    source stay as they are; new ids get keys numbered on from the largest
    existing key in ascending natural id.  Returns ``(dimension, inserted)``.
    """
    src = source.select(*columns)
    out_cols = [key, *columns]
    if existing is None:
        inserted = assign_keys(src, [natural_key], key, base=0).select(*out_cols)
        return inserted, inserted
    existing = existing.select(*out_cols)
    keys = existing.select(key, natural_key)
    overwritten = src.join(keys, natural_key).select(*out_cols)
    untouched = existing.join(src.select(natural_key), natural_key, "left_anti").select(*out_cols)
    fresh = src.join(keys, natural_key, "left_anti")
    inserted = assign_keys(fresh, [natural_key], key, base=max_key(existing, key)).select(*out_cols)
    return overwritten.unionByName(untouched).unionByName(inserted), inserted


VERSIONED_CATALOGUE_COLUMNS = [
    "service_version_key", "service_id", "standard_price", "row_version",
    "current_flag", "effective_from", "effective_to",
]


def _versioned(
    values: DataFrame, existing: DataFrame | None, as_of: str | dt.date, natural_key: str, tracked: str, key: str
) -> DataFrame:
    """Type-2 history of one tracked column with a ``row_version`` per id."""
    source = values.select(natural_key, tracked)
    if existing is None:
        source = source.withColumn("row_version", F.lit(1))
    else:
        versions = existing.groupBy(natural_key).agg(F.max("row_version").alias("_last"))
        source = source.join(versions, natural_key, "left").select(
            natural_key, tracked, (F.coalesce(F.col("_last"), F.lit(0)) + 1).alias("row_version")
        )
    source = source.withColumn("row_version", F.col("row_version").cast("int"))
    return scd2(source, existing, natural_key, [tracked], key, as_of, [natural_key, tracked, "row_version"])[0]


def versioned_plans(insurance_plans: DataFrame, existing: DataFrame | None, as_of: str | dt.date) -> DataFrame:
    """Type-2 history of plan coverage with a per-plan ``row_version``.

    A new version opens whenever ``coverage_percentage`` changes (NULL-safely);
    keys continue across loads in ascending plan id.
    """
    return _versioned(insurance_plans, existing, as_of, "insurance_id", "coverage_percentage", "plan_version_key")


def versioned_catalogue(services: DataFrame, existing: DataFrame | None, as_of: str | dt.date) -> DataFrame:
    """Type-2 history of service prices with a per-service ``row_version``.

    A new version opens whenever ``standard_price`` changes (NULL-safely);
    keys continue across loads in ascending service id.
    """
    dim = _versioned(services, existing, as_of, "service_id", "standard_price", "service_version_key")
    return dim.select(*VERSIONED_CATALOGUE_COLUMNS)


def version_at(
    facts: DataFrame,
    dim: DataFrame,
    natural_key: str,
    date_col: str,
    key: str,
    attributes: list[str],
) -> DataFrame:
    """Attach the dimension version valid on each fact's date.

    Joins on the natural key plus ``effective_from <= date <= effective_to``
    (an empty range matches nothing); facts without a valid version keep NULL
    key and attributes.  The equi-key keeps this a hash or sort-merge join,
    never a nested loop.
    """
    versions = dim.select(
        F.col(natural_key).alias("_nk"), F.col("effective_from").alias("_from"),
        F.col("effective_to").alias("_to"), F.col(key).alias("_key"),
        *[F.col(a).alias(f"_a_{a}") for a in attributes],
    )
    cond = (
        (F.col(natural_key) == F.col("_nk"))
        & (F.col("_from") <= F.col(date_col)) & (F.col(date_col) <= F.col("_to"))
    )
    joined = facts.join(versions, cond, "left")
    return joined.select(
        *facts.columns, F.col("_key").alias(key), *[F.col(f"_a_{a}").alias(a) for a in attributes]
    )
