"""Finds credentials in texts and tells copied examples from live-looking ones.

Every text is searched once for three kinds of candidates.  A candidate's value
is then followed through the whole corpus: in how many repositories, and under
how many owners, does it occur?  A value that several owners hold is a copied
example; one that stays with few owners looks live.  All steps are column
expressions, joins and grouped counts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tables import stored

#: Kind, pattern, group that holds the value, fewest characters of that group.
KINDS = (
    (
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    ("access", r"(AKIA[A-Z0-9]+)", 1, 20),
    ("hex", r"([0-9a-f]+)", 1, 24),
)
#: A long enough run of the kind's characters; texts without one need no search.
HINTS = {"hex": r"[0-9a-f]{24}", "access": r"AKIA[A-Z0-9]{16}"}
SPAN = "struct<start:bigint,rank:int,end:bigint,kind:string,value:string>"


def _spans(text: Column, kind: str, pattern: str, group: int, least: int, rank: int) -> Column:
    """Leftmost non-overlapping matches of one kind, with code point offsets."""
    regex = F.lit(pattern)
    matches = F.arrays_zip(
        F.split(text, pattern, -1).alias("gap"),
        F.regexp_extract_all(text, regex, 0).alias("all"),
        F.regexp_extract_all(text, regex, group).alias("value"),
    )
    start = F.struct(F.lit(0).cast("bigint").alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(done: Column, match: Column) -> Column:
        begin = done["at"] + F.length(match["gap"])
        end = begin + F.coalesce(F.length(match["all"]), F.lit(0))
        span = F.struct(
            begin.alias("start"), F.lit(rank).alias("rank"), end.alias("end"), F.lit(kind).alias("kind"),
            match["value"].alias("value"),
        )
        kept = F.when(F.length(match["value"]) >= least, F.array(span)).otherwise(F.array().cast(f"array<{SPAN}>"))
        return F.struct(end.alias("at"), F.concat(done["spans"], kept).alias("spans"))

    found = F.aggregate(matches, start, step, lambda done: done["spans"])
    return F.when(text.rlike(HINTS.get(kind, pattern)), found).otherwise(F.array().cast(f"array<{SPAN}>"))


def _of_kind(spans: Column, kind: str) -> Column:
    return F.filter(spans, lambda s: s["kind"] == kind)


def _written(spans: Column) -> Column:
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))),
        ",",
    )


def secret_scan(docs: DataFrame, repository: Column, owner: Column, example_owners: int = 3) -> DataFrame:
    """Candidates of every whole text, with their spread over the corpus.

    ``repository`` and ``owner`` say where a text comes from.  A value held by
    ``example_owners`` or more distinct owners is an example, any other one
    looks live.  A null text is empty; an unknown (null) owner or repository
    counts as one of its own.  Rows that repeat a ``doc_id`` are scanned each and
    share their counts of live and copied candidates.

    Returns per document its spans (``kind:start:end``, code points), counts per
    kind, ``live_spans`` and ``n_live``, ``n_example``, and ``max_owners`` and
    ``max_repositories``: the widest spread of any of its values.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    kinds = [_spans(text, kind, pattern, group, least, k) for k, (kind, pattern, group, least) in enumerate(KINDS)]
    found = docs.select(
        "doc_id",
        repository.cast("string").alias("repository"),
        owner.cast("string").alias("owner"),
        F.array_sort(F.concat(*kinds)).alias("found"),
    )
    found = stored(found, "secrets")
    candidates = found.where(F.size("found") > 0).select(
        "doc_id", "repository", "owner", F.explode("found").alias("span")
    ).withColumn("value_hash", F.sha2("span.value", 256))
    spread = (
        candidates.groupBy("value_hash", "owner", "repository").agg(F.lit(1).alias("one"))
        .groupBy("value_hash", "owner").agg(F.count("*").alias("repositories"))
        .groupBy("value_hash").agg(F.count("*").alias("owners"), F.sum("repositories").alias("repositories"))
    )
    live = F.col("owners") < example_owners
    judged = (
        candidates.join(spread, "value_hash")
        .groupBy("doc_id")
        .agg(
            F.array_sort(F.collect_set(F.when(live, F.col("span")))).alias("live"),
            F.sum(live.cast("long")).alias("n_live"),
            F.sum((~live).cast("long")).alias("n_example"),
            F.max("owners").alias("max_owners"),
            F.max("repositories").alias("max_repositories"),
        )
    )
    counts = [F.size(_of_kind(F.col("found"), kind)).cast("long").alias(f"n_{kind}") for kind, *_ in KINDS]
    none = F.lit(0).cast("long")
    return (
        found.select("doc_id", *counts, _written(F.col("found")).alias("spans"))
        .join(judged, "doc_id", "left")
        .select(
            "doc_id", *[f"n_{kind}" for kind, *_ in KINDS], "spans",
            F.coalesce(_written(F.col("live")), F.lit("")).alias("live_spans"),
            *[F.coalesce(c, none).alias(c) for c in ("n_live", "n_example", "max_owners", "max_repositories")],
        )
    )
