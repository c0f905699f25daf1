"""Continuous validation of visit documents.

A document's verdict can change after it was first written: when a
well-formed document with a smaller id arrives later for the same visit,
the earlier one becomes a duplicate.  Every batch keeps its documents, and
judges them against all those of the same visits so far; a document that it
withdraws gets a new verdict and is added to the quarantine.  The final
verdict of a document is its row from the latest batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.operators.documents import classify_documents, with_parsed
from clinicflow.sources.schemas import SOURCE_SCHEMAS

DOCUMENT_SCHEMA = (
    "document_id long, visit_id long, patient_id long, provider_id long, visit_document string, well_formed boolean, "
    "batch long"
)
VERDICT_SCHEMA = "document_id long, visit_id long, accepted boolean, reason string, batch long"


def read_documents(
    spark: SparkSession, folder: str, pattern: str = "*.parquet", files_per_batch: int | None = None
) -> DataFrame:
    """Visit document files in ``folder`` whose names match ``pattern``, as a stream."""
    reader = spark.readStream.schema(SOURCE_SCHEMAS["visit_documents"]).option("pathGlobFilter", pattern)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def _first_per_visit(documents: DataFrame) -> DataFrame:
    return documents.where("well_formed AND visit_id IS NOT NULL").groupBy("visit_id").agg(
        F.min("document_id").alias("first_id")
    )


def validate_documents(
    stream: DataFrame, visits: DataFrame, patients: DataFrame, providers: DataFrame, out: str, checkpoint: str
):
    """Start the validation stream; writes per batch the verdicts, the
    accepted documents and the quarantined documents with their reason."""
    root = out.rstrip("/")

    def write(batch: DataFrame, batch_id: int) -> None:
        def folder(name: str) -> str:
            return f"{root}/{name}/b{batch_id:010d}"

        staged = with_parsed(batch).select(
            "document_id", "visit_id", "patient_id", "provider_id", "visit_document",
            F.col("doc").isNotNull().alias("well_formed"), F.lit(batch_id).cast("bigint").alias("batch"),
        )
        staged.write.mode("overwrite").parquet(folder("documents"))
        read = batch.sparkSession.read
        new = read.schema(DOCUMENT_SCHEMA).parquet(folder("documents"))
        known = read.schema(DOCUMENT_SCHEMA).parquet(f"{root}/documents/b*").where(F.col("batch") <= batch_id).join(
            new.select("visit_id").distinct(), "visit_id", "left_semi"
        )
        first, earlier = _first_per_visit(known), known.where(F.col("batch") < batch_id)
        overtaken = _first_per_visit(earlier).toDF("visit_id", "document_id").join(first, "visit_id").where(
            "first_id < document_id"
        )
        withdrawn = earlier.join(overtaken.select("document_id"), "document_id", "left_semi")
        judged = new.unionByName(withdrawn.select(*new.columns)).drop("batch")
        verdicts = classify_documents(judged, visits, patients, providers, first).withColumn(
            "batch", F.lit(batch_id).cast("bigint")
        )
        verdicts.write.mode("overwrite").parquet(folder("verdicts"))
        verdicts = read.schema(VERDICT_SCHEMA).parquet(folder("verdicts"))
        texts = judged.drop("visit_id", "well_formed").join(verdicts, "document_id")
        texts.where("accepted").drop("reason", "accepted").write.mode("overwrite").parquet(folder("accepted"))
        texts.where("NOT accepted").drop("accepted").write.mode("overwrite").parquet(folder("quarantine"))

    return (
        stream.writeStream
        .option("checkpointLocation", checkpoint)
        .foreachBatch(write)
        .trigger(availableNow=True)
        .start()
    )


def read_verdicts(spark: SparkSession, out: str) -> DataFrame:
    """Final verdict per document: its row from the latest batch."""
    rows = spark.read.schema(VERDICT_SCHEMA).parquet(f"{out.rstrip('/')}/verdicts/b*")
    latest = Window.partitionBy("document_id").orderBy(F.col("batch").desc())
    return rows.withColumn("_n", F.row_number().over(latest)).where(F.col("_n") == 1).select(
        "document_id", "visit_id", "accepted", "reason"
    )


def read_accepted(spark: SparkSession, out: str) -> DataFrame:
    """The documents that are accepted now, with their text; withdrawn ones are left out."""
    documents = spark.read.schema(DOCUMENT_SCHEMA).parquet(f"{out.rstrip('/')}/accepted/b*").drop("well_formed", "batch")
    return documents.join(read_verdicts(spark, out).where("accepted").select("document_id"), "document_id", "left_semi")
