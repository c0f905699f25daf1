"""Exact token counts of whole texts, however long they are."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tokenizer import tokenizer


def token_counts(docs: DataFrame, tokenizer_path: str, limit: int = 512) -> DataFrame:
    """Count the bytes and tokens of every text, and tell which exceed ``limit`` tokens.

    Huge texts are encoded in overlapping chunks that are spliced at stable
    common boundaries (see :mod:`clinicflow.llm.tokenizer`), so counts are those
    of the whole text.  A null text counts as an empty one; rows that repeat a
    ``doc_id`` are counted one by one.

    Returns ``doc_id, n_bytes, n_tokens, over_limit``, one row per input row.
    """

    @F.pandas_udf("long")
    def count(texts: pd.Series) -> pd.Series:
        encoder = tokenizer(tokenizer_path)
        return pd.Series([len(encoder.encode(text)) if text else 0 for text in texts], dtype="int64")

    return docs.select(
        "doc_id",
        F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"),
        count("text").alias("n_tokens"),
    ).withColumn("over_limit", F.col("n_tokens") > limit)
