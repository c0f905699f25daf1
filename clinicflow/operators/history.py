"""Type-2 history from dated extracts that may arrive in any order.

The history holds change points: from which extract on an entity had which values,
NULL for not being in the extracts.  Between two points nothing changed in any
extract loaded so far.  An extract that arrives late splits the range it falls into,
and the old values resume with the extract after it.  Points that change nothing go,
which rejoins ranges.  So the points depend only on the extracts, not on their order.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.operators.scd import OPEN_END


def _changes_only(points: DataFrame, key: str) -> DataFrame:
    before = F.lag("state").over(Window.partitionBy(key).orderBy("since"))
    return points.withColumn("_before", before).where(~F.col("state").eqNullSafe(F.col("_before"))).drop("_before")


def load_extract(
    history: DataFrame | None, extract: DataFrame, key: str, tracked: list[str], day: dt.date, following: dt.date | None
) -> DataFrame:
    """Take the extract of one ``day`` into ``history``.

    ``following`` is the day of the next later extract loaded before, if any.  An
    extract loaded again replaces the one of its day.  Returns ``key, since, state``.
    """
    now = extract.select(key, F.struct(*tracked).alias("now"))
    if history is None:
        return now.select(key, F.lit(day).alias("since"), F.col("now").alias("state"))
    held = history.where(F.col("since") <= F.lit(day)).groupBy(key).agg(F.max_by("state", "since").alias("held"))
    states = held.join(now, key, "full")
    points = history.where(F.col("since") != F.lit(day)).unionByName(
        states.select(key, F.lit(day).alias("since"), F.col("now").alias("state"))
    )
    if following is not None:
        resumed = states.join(history.where(F.col("since") == F.lit(following)).select(key), key, "left_anti")
        points = points.unionByName(resumed.select(key, F.lit(following).alias("since"), F.col("held").alias("state")))
    return _changes_only(points, key)


def versions(history: DataFrame, key: str) -> DataFrame:
    """Versions without gaps or overlaps: ``key``, the tracked values, ``effective_from, effective_to, current_flag``.

    An entity that is missing from an extract keeps the values it had.
    """
    present = _changes_only(history.where("state IS NOT NULL"), key)
    following = F.lead("since").over(Window.partitionBy(key).orderBy("since"))
    return present.withColumn("_next", following).select(
        key, "state.*", F.col("since").alias("effective_from"),
        F.coalesce(F.date_sub("_next", 1), F.lit(OPEN_END)).alias("effective_to"),
        F.when(F.col("_next").isNull(), "Y").otherwise("N").alias("current_flag"),
    )
