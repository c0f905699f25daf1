"""Dense, repeatable surrogate keys without a single-partition window.

A global ``row_number()`` funnels every row through one task.  Instead the
rows are range-partitioned on the ordering columns (Spark samples the
boundaries), numbered locally inside each partition, and offset by the
running count of the partitions before them.  The per-partition counts are
bounded by the partition count, so broadcasting them is safe at any size.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.session import reliable_checkpoint


def max_key(existing: DataFrame | None, key: str) -> int:
    """Largest key already used in ``existing``, or 0 (one scalar aggregate)."""
    if existing is None:
        return 0
    value = existing.agg(F.max(key)).first()[0]
    return int(value) if value is not None else 0


def assign_keys(
    df: DataFrame,
    order: list[str],
    key: str,
    base: int = 0,
    partitions: int | None = None,
) -> DataFrame:
    """Add ``key`` = base + 1, 2, ... in ascending ``order``.

    ``base`` is the largest key already in use (see :func:`max_key`), so keys
    continue from an existing table.  Ties in
    ``order`` are broken by the remaining columns.  The numbered rows are
    checkpointed so a lost executor can never renumber them.
    """
    spark = df.sparkSession
    n = partitions or max(1, int(spark.conf.get("spark.sql.shuffle.partitions")))
    tie_break = [c for c in df.columns if c not in order]
    sort_cols: list[Column | str] = [F.col(c).asc_nulls_first() for c in order + tie_break]
    numbered = (
        df.repartitionByRange(n, *[F.col(c).asc_nulls_first() for c in order])
        .sortWithinPartitions(*sort_cols)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    numbered = reliable_checkpoint(numbered)
    counts = numbered.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_pos").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(
        "_part", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset")
    )
    offsets = offsets.withColumn("_base", F.lit(int(base)).cast("bigint"))
    out = numbered.join(F.broadcast(offsets), "_part").withColumn(
        key, (F.col("_base") + F.col("_offset") + (F.col("_pos") - F.col("_first")) + 1).cast("bigint")
    )
    return out.drop("_part", "_pos", "_first", "_offset", "_base")
