"""Ready-to-run jobs over a folder of corpus tables: (spark, folder) -> DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.llm.centroid_clusters import centroid_clusters
from clinicflow.llm.collocations import collocations
from clinicflow.llm.decontamination import benchmark_matches
from clinicflow.llm.kd_sharding import kd_shards
from clinicflow.llm.language_id import fit_languages, identify_languages
from clinicflow.llm.line_dedup import line_dedup
from clinicflow.llm.packing import pack_documents
from clinicflow.llm.secret_scan import secret_scan
from clinicflow.llm.set_sketches import sketched_near_copies
from clinicflow.llm.substring_dedup import substring_dedup
from clinicflow.llm.token_counts import token_counts
from clinicflow.llm.topk_search import scaled, top_k

TOKENIZER_FILE = "byte_bpe_50k.json"


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_path() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)


def count_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it exceeds 512 tokens."""
    return token_counts(table(spark, folder, "documents"), tokenizer_path())


def pack_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens with related neighbours."""
    return pack_documents(table(spark, folder, "documents"), tokenizer_path())


def shard_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt into 16 shards of near-equal bytes, by length and language."""
    docs = table(spark, folder, "documents")
    total = docs.agg(F.sum(F.coalesce(F.octet_length("text"), F.lit(0)) + 1)).first()[0] or 1
    return kd_shards(docs, ["n_chars", "lang"], target_bytes=-(-total // 16)).select(
        "doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def dedup_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Every document without passages of 50 words or more that an earlier one has."""
    return line_dedup(table(spark, folder, "documents")).select("doc_id", "removed_lines", "text")


def scan_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document; a source is an owner, and its languages are its repositories."""
    docs = table(spark, folder, "documents")
    found = secret_scan(docs, repository=F.concat_ws("/", "source", "lang"), owner=F.col("source"))
    return found.select(
        "doc_id", "n_assign", "n_access", "n_hex", F.sha2("spans", 256).alias("base_sha256"), "spans",
        "live_spans", "n_live", "n_example", "max_owners", "max_repositories",
    )


def search_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best inner products for every hundredth vector, against all others."""
    vectors = table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding")).alias("vector"))
    return top_k(vectors.where("vec_id % 100 = 0"), vectors, "vec_id", "vector", k=10)


def cluster_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """All 64-component vectors in 16 clusters, after three rounds of k-means."""
    vectors = table(spark, folder, "embeddings").select("vec_id", scaled(F.col("embedding"), 64.0).alias("vector"))
    return centroid_clusters(vectors, dimension=64, clusters=16, rounds=3)


def held_out() -> Column:
    """Documents that no model learns from: a third, by the checksum of their id."""
    return F.crc32(F.encode(F.col("doc_id").cast("string"), "UTF-8")) % 3 == 1


def predict_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, learnt from the labelled ones that are not held out."""
    docs = table(spark, folder, "documents")
    model = fit_languages(docs.where(~held_out()))
    return identify_languages(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "lang_pred", "score"
    )


def find_benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a passage of a benchmark item, with the item and the place."""
    return benchmark_matches(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def mine_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 phrases of two or three words that stick together most, for each language."""
    return collocations(table(spark, folder, "documents"), longest=3, least=10, best=2000, absorbed=50)


def group_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """The group of near copies of every document: three-word shingles, similarity of 0.85 or more."""
    return sketched_near_copies(table(spark, folder, "documents"), words=3, percent=85)


def cut_repeated_strings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without 100-byte strings that occur earlier."""
    return substring_dedup(table(spark, folder, "documents"))
