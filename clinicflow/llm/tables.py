"""Intermediate tables in the cluster's shared scratch folder."""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame

from clinicflow.session import scratch_path

#: Removes a statement's shuffle files when it ends.  Else they stay until the driver next collects garbage.
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Folders of the tables that were stored here.
_folders: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def free_name(df: DataFrame, name: str) -> str:
    """``name``, or the next longer one that is no column of ``df``."""
    taken = {column.lower() for column in df.columns}
    while name.lower() in taken:
        name += "_"
    return name


def stored(df: DataFrame, label: str, **options: str) -> DataFrame:
    """Write ``df`` to a new shared folder and read it back.

    Later steps then see exactly these rows, are planned with their real size,
    and lose nothing when an executor is lost.  What was shuffled for them is
    deleted at once.  ``options`` are those of ``DataFrameWriter.parquet``.
    """
    spark, path = df.sparkSession, scratch_path(df.sparkSession, label)
    before = spark.conf.get(SHUFFLE_CLEANUP)
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        df.write.parquet(path, **options)
    finally:
        spark.conf.set(SHUFFLE_CLEANUP, before)
    table = spark.read.schema(df.schema).parquet(path)
    _folders[table] = path
    return table


def discard(table: DataFrame) -> None:
    """Delete a table that :func:`stored` returned, once nothing reads it any longer."""
    spark = table.sparkSession
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(_folders.pop(table))
    folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(folder, True)
