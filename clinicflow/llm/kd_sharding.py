"""Splits a corpus into shards of near-equal bytes along its metadata.

A k-d tree over metadata columns: each cell is cut along its widest dimension
at the weighted median, until every leaf holds the target number of bytes.  The
medians of all cells of a level are found together by narrowing histograms, so
no task sorts a cell and the driver sees one row per cell.  Within equal
metadata, rows are ordered by a hash of the text and then of the document:
copies stay side by side, and a value or text that holds much of the corpus can
still be cut.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.tables import stored
from clinicflow.operators.keys import assign_keys

#: An order key holds 24 bits of the dimension, 24 of the text's hash and 14 of the document's.
DIMENSION_BITS, TEXT_BITS, DOC_BITS = 24, 24, 14
BINS = 1 << 18


def _number(df: DataFrame, name: str) -> Column:
    """A column as an order-keeping number; of text, the first six bytes."""
    if dict(df.dtypes)[name] == "string":
        return F.conv(F.rpad(F.substring(F.hex(F.encode(name, "UTF-8")), 1, 12), 12, "0"), 16, 10).cast("double")
    return F.col(name).cast("double")


def _keyed(docs: DataFrame, dimensions: list[str]) -> DataFrame:
    """``doc_id, size, text_crc32`` and an order key per dimension."""
    numbers = [_number(docs, name) for name in dimensions]
    edges = docs.agg(*[F.struct(F.min(n), F.max(n)) for n in numbers]).first()
    text = F.coalesce(F.col("text"), F.lit(""))
    tie = F.shiftleft(F.xxhash64(text).bitwiseAND((1 << TEXT_BITS) - 1), DOC_BITS) + F.xxhash64("doc_id").bitwiseAND(
        (1 << DOC_BITS) - 1
    )
    top = (1 << DIMENSION_BITS) - 1
    keys = []
    for k, (number, (low, high)) in enumerate(zip(numbers, edges)):
        width = high - low if low is not None and high > low else 1.0
        place = F.coalesce((number - F.lit(low or 0.0)) / F.lit(width), F.lit(0.0))
        keys.append((F.shiftleft(F.floor(place * top).cast("long"), TEXT_BITS + DOC_BITS) + tie).alias(f"key{k}"))
    rows = docs.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(F.encode(text, "UTF-8")).alias("text_crc32"),
        *keys,
    )
    return stored(rows, "shard-keys")


def _small(df: DataFrame, columns: dict[str, tuple[str, list]]) -> DataFrame:
    """A local table with one row per cell, which Spark plans with its size."""
    kinds = {"int": pa.int32(), "long": pa.int64(), "double": pa.float64()}
    return df.sparkSession.createDataFrame(pa.table({n: pa.array(v, kinds[t]) for n, (t, v) in columns.items()}))


def _cuts(cells: DataFrame, tasks: dict[int, dict], dimensions: int, tolerance: float) -> dict[int, tuple[int, int]]:
    """For each cell the dimension and the key at which its left part reaches its goal."""
    done: dict[int, tuple[int, int]] = {}
    while tasks:
        kinds = {"dimension": "int", "low": "long", "width": "long", "below": "double", "goal": "double"}
        wanted = _small(
            cells, {"cell": ("int", [*tasks])} | {n: (kind, [t[n] for t in tasks.values()]) for n, kind in kinds.items()}
        )
        key = F.element_at(F.array(*[f"key{k}" for k in range(dimensions)]), F.col("dimension") + 1)
        bins = (
            cells.join(F.broadcast(wanted), "cell")  # one row for each cell of the tree
            .withColumn("bin", F.floor((key - F.col("low")) / F.col("width")).cast("long"))
            .where(f"bin >= 0 AND bin < {BINS}")
            .groupBy("cell", "below", "goal", "bin")
            .agg(F.sum("size").alias("size"), F.count("*").alias("n"))
        )
        upto = F.col("below") + F.sum("size").over(Window.partitionBy("cell").orderBy("bin"))
        reached = (
            bins.withColumn("upto", upto).where("upto >= goal")
            .groupBy("cell").agg(F.min(F.struct("bin", "upto", "size", "n")).alias("b"))
        )
        following = {}
        for row in reached.collect():
            task, (at, upto_bytes, size, n) = tasks[row["cell"]], row["b"]
            low = task["low"] + at * task["width"]
            if task["width"] == 1 or n == 1 or size <= tolerance:
                over = upto_bytes - task["goal"] <= task["goal"] - (upto_bytes - size)
                done[row["cell"]] = (task["dimension"], low + task["width"] if over else low)
            else:
                width = max(1, -(-task["width"] // BINS))
                following[row["cell"]] = task | {"low": low, "width": width, "below": upto_bytes - size}
        tasks = following
    return done


def kd_shards(docs: DataFrame, dimensions: list[str], target_bytes: int, tolerance: float = 0.002) -> DataFrame:
    """Deal documents into shards of about ``target_bytes`` (text bytes plus one each).

    Cuts lie within ``tolerance`` of the target from the exact weighted median.
    Null metadata sorts first; a null text has no bytes.  An empty table gives no
    rows, and repeated rows are dealt each.

    Returns ``doc_id, size, text_crc32, shard, slot``; shards count from 0 in tree
    order, and slots from 0 without gaps in each shard.
    """
    rows = _keyed(docs, dimensions)
    total = rows.agg(F.sum("size")).first()[0] or 0
    leaves = {0: max(1, -(-total // target_bytes))}
    cells = rows.withColumn("cell", F.lit(0))
    names = [f"key{k}" for k in range(len(dimensions))]
    while any(n > 1 for n in leaves.values()):
        widths = cells.groupBy("cell").agg(
            F.sum("size").alias("size"), *[f(n).alias(f"{w}_{n}") for n in names for w, f in (("lo", F.min), ("hi", F.max))]
        )
        tasks = {}
        for row in widths.collect():
            if leaves[row["cell"]] > 1:
                spans = [row[f"hi_{n}"] - row[f"lo_{n}"] for n in names]
                widest = spans.index(max(spans))
                left = leaves[row["cell"]] // 2 / leaves[row["cell"]]
                tasks[row["cell"]] = {
                    "dimension": widest, "low": row[f"lo_{names[widest]}"], "width": spans[widest] // BINS + 1,
                    "below": 0.0, "goal": row["size"] * left,
                }
        cuts = _cuts(cells, tasks, len(names), tolerance * target_bytes)
        tree = _small(cells, {
            "cell": ("int", [*cuts]), "dimension": ("int", [d for d, _ in cuts.values()]),
            "cut": ("long", [at for _, at in cuts.values()]), "right": ("int", [c + leaves[c] // 2 for c in cuts]),
        })
        key = F.element_at(F.array(*names), F.col("dimension") + 1)
        cells = cells.join(F.broadcast(tree), "cell", "left").select(
            *rows.columns, F.when(key >= F.col("cut"), F.col("right")).otherwise(F.col("cell")).alias("cell")
        )
        leaves = reduce(
            lambda a, b: a | b, ({c: n // 2, c + n // 2: n - n // 2} if c in cuts else {c: 1} for c, n in leaves.items()), {}
        )
    numbered = assign_keys(
        cells.select("doc_id", "size", "text_crc32", F.col("cell").alias("shard")), ["shard", "doc_id"], "number"
    )
    first = numbered.groupBy("shard").agg(F.min("number").alias("first"))
    return numbered.join(F.broadcast(first), "shard").select(  # one row for each shard
        "doc_id", "size", "text_crc32", "shard", (F.col("number") - F.col("first")).alias("slot")
    )
