"""Grouping patient records that likely belong to one person.

Patients are linked through shared normalised emails or phone numbers and
clusters are the connected components of those links.  A token links each of its
patients to the smallest one, so a token shared by very many patients costs one
row per patient rather than one per pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.components import connected_components

MIN_PHONE_DIGITS = 7


def contact_tokens(patients: DataFrame) -> DataFrame:
    """``(patient_id, token)``: the trimmed lower-case email and the phone's
    digits (when at least seven), each tagged by kind."""
    email = F.nullif(F.lower(F.trim(F.col("email"))), F.lit(""))
    digits = F.regexp_replace(F.coalesce(F.col("phone"), F.lit("")), r"[^0-9]", "")
    phone = F.when(F.length(digits) >= MIN_PHONE_DIGITS, digits)
    tokens = patients.where(F.col("patient_id").isNotNull()).select(
        "patient_id",
        F.explode(F.array_compact(F.array(
            F.concat(F.lit("email:"), email), F.concat(F.lit("phone:"), phone)
        ))).alias("token"),
    )
    return tokens.distinct()


def contact_links(tokens: DataFrame) -> DataFrame:
    """``(a, b)``: each patient of a token linked to the token's smallest patient id."""
    first = tokens.groupBy("token").agg(F.min("patient_id").alias("a"))
    return tokens.join(first, "token").select("a", F.col("patient_id").alias("b"))


def duplicate_patient_clusters(patients: DataFrame) -> DataFrame:
    """One row per patient in a cluster of two or more:
    ``patient_id, cluster_id`` (smallest id in the cluster), ``cluster_size``."""
    labels = connected_components(contact_links(contact_tokens(patients))).toDF("patient_id", "label")
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("cluster_size")).where(F.col("cluster_size") >= 2)
    return labels.join(sizes, "label").select(
        "patient_id", F.col("label").alias("cluster_id"), F.col("cluster_size").cast("bigint")
    )
