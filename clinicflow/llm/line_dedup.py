"""Removes passages of whole lines that an earlier document, or line, already has.

A passage is a run of consecutive lines that holds ``min_words`` words or more.
For every line, the shortest such runs that start and that end there are windows;
those inside a passage cover it from its first line to its last.  A window's
smallest line hash is its fingerprint (winnowing): equal passages have equal
fingerprints at equal places.  Fingerprints seen only once in the corpus
end the search there.  Around each of the others, the windows that it stands for
reach out both ways; a window goes if an equal one starts earlier.  Overlapping
windows join into the whole repeated run, of which the first copy stays.

All steps are column expressions, joins and grouped minima.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tables import free_name, stored


def _filled_lines(text: Column) -> Column:
    """Position, hash and number of words of each line that has words."""
    lines = F.transform(F.split(text, "\n", -1), lambda line, at: F.struct(at.alias("at"), F.trim(line).alias("line")))
    return F.transform(
        F.filter(lines, lambda x: x["line"] != ""),
        lambda x: F.struct(
            x["at"].alias("at"),
            F.xxhash64(x["line"]).alias("hash"),
            F.size(F.split(x["line"], " +")).alias("words"),
        ),
    )


def _windows(lines: Column, min_words: int) -> Column:
    """For each line the shortest runs from there, and up to there, that have ``min_words`` words."""

    def add(run: Column, line: Column) -> Column:
        longer = F.struct(
            (run["words"] + line["words"]).alias("words"),
            line["at"].alias("end"),
            F.xxhash64(run["run"], line["hash"]).alias("run"),
            F.least(run["fingerprint"], line["hash"]).alias("fingerprint"),
        )
        return F.when(run["words"] >= min_words, run).otherwise(longer)

    def shortest(near: Column, seed: int) -> Column:
        """The run of the first lines of ``near``; another seed keeps both directions' hashes apart."""
        empty = F.struct(
            F.lit(0).alias("words"), F.lit(-1).alias("end"), F.lit(seed).cast("long").alias("run"),
            F.lit(None).cast("long").alias("fingerprint"),
        )
        return F.aggregate(near, empty, add)

    def window(first: Column, last: Column, run: Column, words: Column) -> Column:
        return F.struct(
            first.alias("first"), last.alias("last"), run["run"].alias("run"), run["fingerprint"].alias("fingerprint"),
            words.alias("words"),
        )

    def onward(line: Column, k: Column) -> Column:
        run = F.array(shortest(F.slice(lines, k + 1, min_words), 42))
        return F.transform(run, lambda r: window(line["at"], r["end"], r, r["words"]))[0]

    def back(line: Column, k: Column) -> Column:
        before = F.slice(lines, F.greatest(k + 2 - min_words, F.lit(1)), F.least(k + 1, F.lit(min_words)))
        run = F.array(shortest(F.reverse(before), 43))
        # With enough words before its last line, it is not the shortest run from its first line.
        return F.transform(run, lambda r: window(r["end"], line["at"], r, r["words"] - line["words"]))[0]

    return F.filter(F.concat(F.transform(lines, onward), F.transform(lines, back)), lambda w: w["words"] >= min_words)


def repeated_lines(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """``doc_id, text_hash, lines``: the line numbers (from 0) that repeat an earlier passage."""
    windows = stored(
        docs.where("text IS NOT NULL")
        .select("doc_id", F.xxhash64("text").alias("text_hash"), _filled_lines(F.col("text")).alias("filled"))
        .select("doc_id", "text_hash", F.explode(_windows(F.col("filled"), min_words)).alias("w"))
        .select("doc_id", "text_hash", "w.first", "w.last", "w.fingerprint", "w.run"),
        "line-windows",
    )
    place = F.struct("doc_id", "text_hash", "first")
    repeated = (
        windows.groupBy("fingerprint")
        .agg(F.min(place).alias("earliest"), F.max(place).alias("latest"))
        .where("earliest <> latest")
        .select("fingerprint")
    )
    near = windows.join(repeated, "fingerprint", "left_semi")
    origins = near.groupBy("run").agg(F.min(place).alias("origin"), F.max(place).alias("latest")).where("origin <> latest")
    return (
        near.join(origins.select("run", "origin"), "run")
        .where(place != F.col("origin"))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set(F.struct("first", "last")).alias("runs"))
        .select(
            "doc_id", "text_hash",
            F.array_distinct(F.flatten(F.transform("runs", lambda r: F.sequence(r["first"], r["last"])))).alias("lines"),
        )
    )


def line_dedup(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """All rows and columns of ``docs``, the text without passages that came earlier.

    "Earlier" goes by ``doc_id``, then by position.  Lines are compared without
    outer blanks; runs of fewer than ``min_words`` words stay, as do null texts
    and texts without a repeat, unchanged.  Rows equal in ``doc_id`` and text are
    one document and are cut alike.  An empty table gives an empty result.  Adds ``removed_lines``, the number of lines
    taken out (an equally named column is replaced).
    """
    columns = [c for c in docs.columns if c != "removed_lines"]
    cut = free_name(docs, "cut")
    cuts = repeated_lines(docs, min_words).select(F.struct("doc_id", "text_hash", "lines").alias(cut))
    joined = docs.select(*columns).join(
        cuts, (F.col("doc_id") == F.col(f"{cut}.doc_id")) & (F.xxhash64("text") == F.col(f"{cut}.text_hash")), "left"
    )
    gone = F.col(f"{cut}.lines")

    def kept(lines: Column) -> Column:
        """All lines but those that go, each looked up by its number."""
        numbers = F.array_except(F.sequence(F.lit(0), F.size(lines) - 1), gone)
        return F.array_join(F.transform(numbers, lambda at: lines[at]), "\n")

    text = F.when(gone.isNull(), F.col("text")).otherwise(F.transform(F.array(F.split("text", "\n", -1)), kept)[0])
    return joined.select(
        *[text.alias("text") if c == "text" else F.col(c) for c in columns],
        F.coalesce(F.size(gone), F.lit(0)).alias("removed_lines"),
    )
