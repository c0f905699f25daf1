"""Near copies found by sketches: SetSketch registers of word shingles.

Every shingle of a document throws points on a time line, at a steady rate, each
into a random register.  A register keeps its earliest point, as a whole number
that falls with the logarithm of the time.  So the registers of a text are the
greater ones of its parts', and two documents agree in a register about as often
as their sets overlap.

Registers are cut into bands, and documents meet where a whole band is equal.  For
those that meet, the likelihood of the registers tells whether their sets may be
similar enough; if so, the sets themselves are compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tables import stored
from clinicflow.llm.word_hashes import mix, shingle_hashes, text_buffer, word_hashes, word_spans
from clinicflow.operators.components import connected_components

#: 40 bands of 8: of 100,000 pairs that agree in 85% of their registers, all but one share a band.
BANDS, BAND_REGISTERS = 40, 8
REGISTERS = BANDS * BAND_REGISTERS
#: Each step of a register stands for a time shorter by this factor.
BASE = 1.001
#: Points of one shingle in one register per unit of time; with 20, even one shingle fills every register.
RATE = 20.0
LAST_STEP = (1 << 16) - 1
#: The likelihood may put a pair so far below the wanted similarity, five standard errors.
MARGIN = 0.1
#: Shingles of the sets that one task compares.
PART_SHINGLES = 1_000_000
_STEP = np.uint64(0x9E3779B97F4A7C15)


def shingle_sets(texts: pa.Array, words: int) -> list[np.ndarray]:
    """Each text's distinct runs of ``words`` words, sorted; of a shorter text, all its words as one."""
    raw, starts = text_buffer(texts)
    begins, ends, first = word_spans(raw, starts)
    hashes = word_hashes(raw, begins, ends)
    return [np.unique(shingle_hashes(hashes[a:b], max(1, min(words, b - a)))) for a, b in zip(first[:-1], first[1:])]


def sketches(sets: list[np.ndarray]) -> np.ndarray:
    """The registers of every set, one row each."""
    earliest = np.full((len(sets), REGISTERS), np.inf)
    shingles = np.concatenate(sets or [np.empty(0, np.uint64)])
    owner = np.repeat(np.arange(len(sets)), [len(s) for s in sets])
    time = np.zeros(len(shingles))
    thrown, width = 0, 1
    while len(shingles):
        numbers = np.arange(thrown + 1, thrown + width + 1, dtype=np.uint64) * _STEP
        draw = mix(shingles[:, None] + numbers)
        wait = -np.log(((draw >> np.uint64(20)).astype(np.float64) + 0.5) / (1 << 44)) / (RATE * REGISTERS)
        points = time[:, None] + np.cumsum(wait, axis=1)
        register = ((draw & np.uint64((1 << 20) - 1)) * np.uint64(REGISTERS)) >> np.uint64(20)
        place = owner[:, None] * REGISTERS + register.astype(np.int64)
        np.minimum.at(earliest.reshape(-1), place.ravel(), points.ravel())
        # A shingle is done once its next points come too late for every register.
        live = points[:, -1] < earliest.max(axis=1)[owner]
        shingles, owner, time = shingles[live], owner[live], points[live, -1]
        thrown += width
        if thrown >= 4:
            width *= 2
    with np.errstate(divide="ignore"):
        steps = np.floor(1 - np.log(earliest) / np.log(BASE))
    return np.clip(steps, 0, LAST_STEP).astype(np.uint16)


def likely_similar(registers: np.ndarray, sizes: np.ndarray, own: np.ndarray, size: int, least: float) -> np.ndarray:
    """Which sets the registers most likely show to have a similarity of ``least`` or more with one's own.

    The likelihood has a single peak, so it is enough that it doesn't fall at ``least``.
    """
    more, fewer = (registers > own).sum(axis=1), (registers < own).sum(axis=1)
    share = sizes / (sizes + size)
    step, unit = (BASE - 1) / BASE, np.log(BASE)
    slope = np.zeros(len(sizes))
    equal, equal_change = np.ones(len(sizes)), np.zeros(len(sizes))
    for count, part, rest in ((more, share, 1 - share), (fewer, 1 - share, share)):
        only = np.maximum(part - rest * least, 1e-12)
        chance = -np.log1p(-only * step) / unit
        change = rest * step / (unit * (1 - only * step))
        slope -= count * change / chance
        equal, equal_change = equal - chance, equal_change + change
    return slope + (registers.shape[1] - more - fewer) * equal_change / np.maximum(equal, 1e-12) >= 0


def _similar_pairs(rows: pd.DataFrame, percent: int) -> list[tuple[int, int]]:
    """Links between probes and other sets of a group, as many as it takes to connect them."""
    names, probe = rows["set_id"].to_numpy(), rows["probe"].to_numpy()
    group = np.unique(rows["component"], return_inverse=True)[1]
    registers = np.frombuffer(b"".join(rows["registers"]), "<u2").reshape(len(rows), -1)
    sets = [np.frombuffer(s, "<u8") for s in rows["shingles"]]
    sizes = np.array([len(s) for s in sets])
    links = []
    for k in np.flatnonzero(probe):
        near = (group != group[k]) & (100 * np.minimum(sizes, sizes[k]) >= percent * np.maximum(sizes, sizes[k]))
        others = np.flatnonzero(near)
        fits = likely_similar(registers[others], sizes[others], registers[k], sizes[k], percent / 100 - MARGIN)
        for other in others[fits]:
            if group[other] == group[k]:
                continue
            shared = len(np.intersect1d(sets[k], sets[other], assume_unique=True))
            if 100 * shared >= percent * (sizes[k] + sizes[other] - shared):
                links.append((names[k], names[other]))
                group[group == group[other]] = group[k]
    return links


def _links(members: DataFrame, probes: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Compare each of a leader's ``probes`` with all its ``members``.

    Both have ``leader, set_id, component, n_shingles``.  A leader with many of them
    is dealt to several tasks, so that each probe meets each member in one.
    """
    def parts(rows: DataFrame, name: str) -> DataFrame:
        return rows.groupBy("leader").agg(F.ceil(F.sum("n_shingles") / PART_SHINGLES).alias(name))

    counts = parts(members, "high_parts").join(parts(probes, "low_parts"), "leader")

    def dealt(rows: DataFrame, own: str, other: str, probe: bool) -> DataFrame:
        return rows.join(counts, "leader").select(
            "leader", "set_id", "component", F.lit(probe).alias("probe"),
            F.pmod(F.xxhash64("set_id"), f"{own}_parts").alias(own),
            F.explode(F.sequence(F.lit(0).cast("long"), F.col(f"{other}_parts") - 1)).alias(other),
        )

    rows = dealt(members, "high", "low", False).unionByName(dealt(probes, "low", "high", True)).join(sets, "set_id")

    def compare(group: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(_similar_pairs(group, percent), columns=["a", "b"], dtype="int64")

    return stored(rows.groupBy("leader", "low", "high").applyInPandas(compare, "a long, b long"), "similar-sets")


def _sketched(docs: DataFrame, words: int, whole: bool) -> DataFrame:
    """The set of every document: its name and size, with its bands, or ``whole`` with registers and shingles."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                rows = batch.slice(at, 500)
                sets = shingle_sets(rows.column(1), words)
                names = [int.from_bytes(hashlib.blake2b(s.tobytes(), digest_size=8).digest(), "little", signed=True) for s in sets]
                registers = sketches(sets)
                if whole:
                    more = [[r.tobytes() for r in registers], [s.tobytes() for s in sets]]
                else:
                    bands = registers.reshape(-1, BANDS, BAND_REGISTERS).astype(np.uint64)
                    keys = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bands.shape[:2])
                    for k in range(BAND_REGISTERS):
                        keys = mix(keys * _STEP + bands[:, :, k])
                    more = [pa.array(list(keys.view(np.int64)), pa.list_(pa.int64()))]
                columns = [rows.column(0), pa.array(names, pa.int64()), pa.array([len(s) for s in sets], pa.int64())]
                yield pa.RecordBatch.from_arrays(
                    [*columns, *[m if isinstance(m, pa.Array) else pa.array(m, pa.binary()) for m in more]], schema=schema
                )

    fields = [("doc_id", pa.int64()), ("set_id", pa.int64()), ("n_shingles", pa.int64())]
    fields += [("registers", pa.binary()), ("shingles", pa.binary())] if whole else [("bands", pa.list_(pa.int64()))]
    schema = pa.schema(fields)
    kind = "registers binary, shingles binary" if whole else "bands array<bigint>"
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        describe, f"doc_id long, set_id long, n_shingles long, {kind}"
    )


def sketched_near_copies(docs: DataFrame, words: int = 3, percent: int = 85) -> DataFrame:
    """Group documents whose sets of ``words``-word shingles have a similarity of ``percent`` or more.

    Returns ``doc_id, n_shingles, component_id, kept``, one row per input row with an
    id: the size of its set, the smallest ``doc_id`` reachable by links, and whether
    that is the row's own.  Links are confirmed on the whole sets.  A text that is
    null or has no words has an empty set and its own component.  Rows without a
    ``doc_id`` take no part, those that repeat one are compared each.  An empty table
    gives an empty result.
    """
    documents = stored(_sketched(docs.where("doc_id IS NOT NULL"), words, whole=False), "sketched-documents")
    # A smaller set can't reach the similarity with another one, only with its copies.
    sets = documents.where(F.col("n_shingles") * (100 - percent) >= percent).groupBy("set_id").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands")
    )
    entries = stored(sets.select("set_id", "doc_id", "n_shingles", F.explode("bands").alias("band")), "sketch-bands")
    # Similar sets share most bands, and then the same leader.
    rank = F.struct(F.xxhash64("set_id"), "set_id", "doc_id", "n_shingles")
    leaders = entries.groupBy("band").agg(F.min(rank).alias("first"), F.count("*").alias("n")).where("n > 1")
    met = entries.join(leaders, "band").where("set_id <> first.set_id").select(
        F.col("first.set_id").alias("leader"), F.struct("first.doc_id", "first.n_shingles").alias("first"),
        "set_id", "doc_id", "n_shingles",
    )
    members = stored(met.distinct(), "sketch-groups")
    heads = members.select("leader", F.col("leader").alias("set_id"), "first.doc_id", "first.n_shingles").distinct()

    chosen = members.select("doc_id").unionByName(heads.select("doc_id")).distinct().hint("shuffle_hash")
    whole = stored(_sketched(docs.join(chosen, "doc_id", "left_semi"), words, whole=True), "whole-sets")
    whole = whole.select("set_id", "registers", "shingles")

    def labelled(rows: DataFrame) -> DataFrame:
        return rows.select("leader", "set_id", F.col("set_id").alias("component"), "n_shingles")

    links = _links(labelled(members), labelled(heads), whole, percent)
    groups = stored(connected_components(links).toDF("set_id", "component"), "linked-sets")

    # What its leader doesn't resemble may still resemble others of the group.
    everyone = labelled(members).unionByName(labelled(heads)).drop("component").join(groups, "set_id", "left")
    everyone = everyone.withColumn("component", F.coalesce("component", "set_id"))
    own = everyone.where("set_id = leader").select("leader", F.col("component").alias("leading"))
    everyone = stored(everyone.join(own, "leader"), "labelled-groups")
    apart = everyone.where("component <> leading")
    open_groups = everyone.join(apart.select("leader").distinct(), "leader", "left_semi")
    more = _links(open_groups, apart, whole, percent)
    if not more.isEmpty():
        joined = groups.select(F.col("set_id").alias("a"), F.col("component").alias("b")).unionByName(more)
        groups = connected_components(joined).toDF("set_id", "component")

    named = documents.drop("bands").join(groups, "set_id", "left")
    named = stored(named.withColumn("group", F.coalesce("component", "set_id")).drop("component"), "document-groups")
    smallest = named.where("n_shingles > 0").groupBy("group").agg(F.min("doc_id").alias("smallest"))
    first = F.when(F.col("n_shingles") > 0, F.col("smallest")).otherwise(F.col("doc_id"))
    return named.join(smallest, "group", "left").select(
        "doc_id", "n_shingles", first.alias("component_id"), (F.col("doc_id") == first).alias("kept")
    )
