"""Removes every byte of a long string that occurs earlier in the corpus.

Strings of ``length`` bytes are matched by fingerprints.  Each string is given
an anchor: of the 32-byte pieces in it, the one with the smallest hash.  Equal
strings have equal anchors at equal places, and neighbouring strings mostly
share one, so a corpus has some thirty times fewer anchors than strings.

1. Of equal texts, all but the first are repeats from end to end and need no
   search.
2. Anchors found only once in the corpus are set aside; their strings have no
   equal.
3. The others meet by hash, each with the bytes that its strings cover.  There,
   every string is compared, and all but its first occurrence are marked.  Where
   very many documents share an anchor, its strings are reduced to the first of
   their kind in each slice of the corpus and meet by their own hash instead.
4. The marks go back to their documents, where the bytes they cover are cut.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tables import stored
from clinicflow.llm.word_hashes import WORD_BASE, mix, text_buffer

PIECE = 32
PLACE_BITS = np.uint64(30)
SLICE_BYTES = 2 << 20
BUCKET_ANCHORS = 500_000
BUCKET_CONTEXTS = 50_000
BUCKET_STRINGS = 2_000_000
_BYTES = mix(np.arange(1, 257, dtype=np.uint64))


def _piece_hashes(raw: np.ndarray, size: int) -> np.ndarray:
    """A hash of the ``size`` bytes from every place along the last axis."""
    total, covered = None, 0
    part, width, base = _BYTES[raw], 1, int(WORD_BASE)
    while True:
        if size & width:
            if total is None:
                total = part
            else:
                n = part.shape[-1] - covered
                total = total[..., :n] * np.uint64(base) + part[..., covered : covered + n]
            covered += width
        if covered == size:
            return mix(total[..., : raw.shape[-1] - size + 1])
        part = part[..., :-width] * np.uint64(base) + part[..., width:]
        width, base = 2 * width, base * base % (1 << 64)


def anchors(raw: np.ndarray, starts: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """``hash, place, first, last`` of each anchor: its strings start at first..last."""
    none = (np.empty(0, np.uint64), *[np.empty(0, np.int64)] * 3)
    if len(raw) < length:
        return none
    hashes = _piece_hashes(raw, PIECE)
    order = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
    span, width = length - PIECE + 1, 1
    while 2 * width <= span:
        order = np.minimum(order[:-width], order[width:])
        width *= 2
    if span > width:
        order = np.minimum(order[: width - span], order[span - width :])
    place = (order & np.uint64((1 << 30) - 1)).astype(np.int64)
    inside = np.zeros(len(place) + 1, dtype=np.int32)  # strings that don't run over a text's end
    long = np.diff(starts) >= length
    np.add.at(inside, starts[:-1][long], 1)
    np.add.at(inside, starts[1:][long] - length + 1, -1)
    valid = np.flatnonzero(np.cumsum(inside[:-1]))
    if not len(valid):
        return none
    place = place[valid]
    new = np.flatnonzero(np.concatenate([[True], (place[1:] != place[:-1]) | (valid[1:] != valid[:-1] + 1)]))
    last = valid[np.append(new[1:], len(valid)) - 1]
    return mix(hashes[place[new]]), place[new], valid[new], last  # mixed, as the smallest hashes lie close together


def _slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """Parts of a batch of some megabytes of text each."""
    sizes = np.cumsum([len(t or "") for t in batch.column(1).to_pylist()]) if batch.num_rows else np.empty(0)
    at = 0
    while at < batch.num_rows:
        reached = int(np.searchsorted(sizes, (sizes[at - 1] if at else 0) + SLICE_BYTES, side="right"))
        yield batch.slice(at, max(1, reached - at))
        at = max(at + 1, reached)


def _row(names: list[str], *values) -> pa.RecordBatch:
    kinds = [pa.binary() if isinstance(v, bytes) else pa.int64() for v in values]
    return pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(values, kinds)], names)


def _edges(hashes: np.ndarray, buckets: int) -> np.ndarray:
    """Where sorted hashes pass from one bucket to the next."""
    inner = np.arange(1, buckets, dtype=np.uint64) * np.uint64(((1 << 64) - 1) // buckets)
    return np.concatenate([[0], np.searchsorted(hashes, inner), [len(hashes)]]).astype(np.int64)


def _copies(docs: DataFrame, length: int) -> DataFrame:
    """``doc_id, start, stop`` of texts that equal an earlier one: all their strings occur earlier."""
    texts = docs.select(
        "doc_id", F.unhex(F.sha2("text", 256)).alias("digest"), (F.octet_length("text") - length + 1).cast("long").alias("stop")
    )
    first = texts.groupBy("digest").agg(F.min("doc_id").alias("first"), F.count("*").alias("n")).where("n > 1")
    return texts.join(first, "digest").where("doc_id > first").select("doc_id", F.lit(0).cast("long").alias("start"), "stop")


def _repeated_anchors(docs: DataFrame, length: int, common: int) -> DataFrame:
    """``doc_id, places, common``: anchors whose hash occurs elsewhere too, and those with over ``common`` occurrences."""
    names = ["bucket", "doc_ids", "hashes", "owners", "places"]
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = max(1, int(-(-size // (PIECE * BUCKET_ANCHORS))))

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                raw, starts = text_buffer(part.column(1))
                hashes, place, _, _ = anchors(raw, starts, length)
                order = np.argsort(hashes)
                hashes, place = hashes[order], place[order]
                owner = np.searchsorted(starts, place, side="right") - 1
                inside = (place - starts[owner]).astype("<u4")
                doc_ids = part.column(0).to_numpy(zero_copy_only=False).astype("<i8").tobytes()
                edges = _edges(hashes, buckets)
                for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    blobs = (hashes[a:b].tobytes(), owner[a:b].astype("<u4").tobytes(), inside[a:b].tobytes())
                    yield _row(names, bucket, doc_ids, *blobs)

    def answer(rows: pd.DataFrame) -> pd.DataFrame:
        parts = [np.frombuffer(x, "<u8") for x in rows["hashes"]]
        every = np.sort(np.concatenate(parts))
        repeated, others = np.unique(every[1:][every[1:] == every[:-1]], return_counts=True)
        found = []
        for hashes, doc_ids, owners, places in zip(parts, rows["doc_ids"], rows["owners"], rows["places"]):
            near = np.searchsorted(repeated, hashes)
            hit = np.append(repeated, np.uint64(0))[near] == hashes if len(repeated) else np.zeros(len(hashes), dtype=bool)
            owners = np.frombuffer(doc_ids, "<i8")[np.frombuffer(owners, "<u4")[hit]]
            places = np.frombuffer(places, "<u4")[hit].astype("<i4")
            found.append(pd.DataFrame({"doc_id": owners, "place": places, "often": others[near[hit]] >= common}))
        return pd.concat(found).sort_values("doc_id")

    sent = docs.mapInArrow(send, "bucket long, doc_ids binary, hashes binary, owners binary, places binary")
    answers = sent.groupBy("bucket").applyInPandas(answer, "doc_id long, place int, often boolean")
    return answers.groupBy("doc_id").agg(
        F.collect_list(F.when(~F.col("often"), F.col("place"))).alias("places"),
        F.collect_list(F.when(F.col("often"), F.col("place"))).alias("common"),
    )


def _repeats(docs: DataFrame, shared: DataFrame, length: int, count: int) -> DataFrame:
    """``doc_id, start, stop``: strings that start in start..stop-1 occur earlier."""
    buckets = max(1, -(-count // BUCKET_CONTEXTS))
    reach = length - PIECE  # bytes before an anchor that its strings may cover
    context = reach + length

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                raw, starts = text_buffer(part.column(1))
                hashes, place, first, last = anchors(raw, starts, length)
                wanted = np.zeros(len(raw) + 1, dtype=bool)
                places = part.column(2)
                wanted[np.repeat(starts[:-1], pc.list_value_length(places)) + places.flatten().to_numpy()] = True
                kept = np.flatnonzero(wanted[place])
                kept = kept[np.argsort(hashes[kept])]
                hashes, place, first, last = hashes[kept], place[kept], first[kept], last[kept]
                owner = np.searchsorted(starts, place, side="right") - 1
                doc_ids = part.column(0).to_numpy(zero_copy_only=False).astype("<i8")[owner]
                padded = np.concatenate([np.zeros(reach, np.uint8), raw, np.zeros(length, np.uint8)])
                edges = _edges(hashes, buckets)
                for bucket, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
                    if a == b:
                        continue
                    near = np.lib.stride_tricks.sliding_window_view(padded, context)[place[a:b]]
                    at, low = np.arange(context, dtype=np.int16), (first[a:b] - place[a:b] + reach).astype(np.int16)
                    high = (last[a:b] - place[a:b] + reach + length).astype(np.int16)
                    near[(at < low[:, None]) | (at >= high[:, None])] = 0  # packs better
                    facts = np.stack([
                        doc_ids[a:b], place[a:b] - starts[owner[a:b]], place[a:b] - last[a:b], place[a:b] - first[a:b]
                    ])
                    yield _row(["bucket", "facts", "near"], bucket, zstandard.compress(facts.tobytes(), 1), zstandard.compress(near.tobytes(), 3))

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        facts = np.concatenate([np.frombuffer(zstandard.decompress(x), "<i8").reshape(4, -1) for x in rows["facts"]], axis=1)
        near = np.concatenate([np.frombuffer(zstandard.decompress(x), np.uint8).reshape(-1, context) for x in rows["near"]])
        order = np.lexsort((facts[1], facts[0]))  # by document, then by place
        (doc_ids, place, low, high), near = facts[:, order], near[order]
        offsets = np.arange(reach, -1, -1)  # how far before its anchor a string starts
        strings, owners = [], []
        for a in range(0, len(near), 4096):
            inside = (offsets >= low[a : a + 4096, None]) & (offsets <= high[a : a + 4096, None])
            strings.append(_piece_hashes(near[a : a + 4096], length)[inside])
            owners.append(np.flatnonzero(inside.ravel()) + a * len(offsets))
        strings, owners = np.concatenate(strings), np.concatenate(owners)
        order = np.argsort(strings, kind="stable")
        later = np.zeros(len(strings), dtype=bool)
        later[order[1:]] = strings[order[1:]] == strings[order[:-1]]
        cells = owners[later]
        row, offset = cells // len(offsets), offsets[cells % len(offsets)]
        start = place[row] - offset
        new = np.flatnonzero((np.diff(row, prepend=-1) != 0) | (np.diff(start, prepend=-2) != 1))
        stop = start[np.append(new[1:], len(cells)) - 1] + 1 if len(cells) else start
        return pd.DataFrame({"doc_id": doc_ids[row[new]], "start": start[new], "stop": stop})

    sent = docs.join(shared.hint("shuffle_hash"), "doc_id").mapInArrow(send, "bucket long, facts binary, near binary")
    return sent.groupBy("bucket").applyInPandas(compare, "doc_id long, start long, stop long")


def _pack(doc_ids: np.ndarray, start: np.ndarray) -> bytes:
    """Places of strings; in ascending order they pack best."""
    return zstandard.compress(np.diff(np.stack([doc_ids, start]).astype("<i8"), axis=1, prepend=0).tobytes(), 1)


def _unpack(places: list[bytes]) -> np.ndarray:
    """Documents and starts of all strings in ``places``."""
    return np.concatenate(
        [np.cumsum(np.frombuffer(zstandard.decompress(x), "<i8").reshape(2, -1), axis=1) for x in places], axis=1
    )


def _later(strings: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Which strings equal the one before them in ``order``."""
    later = np.zeros(len(strings), dtype=bool)
    later[order[1:]] = strings[order[1:]] == strings[order[:-1]]
    return later


def _dealt_strings(docs: DataFrame, shared: DataFrame, length: int, buckets: int) -> DataFrame:
    """``bucket, slice, strings, places``: strings around repeated anchors, dealt by their own hash.

    Of equal strings in a slice of the corpus only the first is dealt; the places
    of the others come in a row without strings.
    """
    names = ["bucket", "slice", "strings", "places"]

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in _slices(batch):
                part = part.take(pc.sort_indices(part.column(0)))
                raw, starts = text_buffer(part.column(1))
                _, place, first, last = anchors(raw, starts, length)
                wanted = np.zeros(len(raw) + 1, dtype=bool)
                places = part.column(2)
                wanted[np.repeat(starts[:-1], pc.list_value_length(places)) + places.flatten().to_numpy()] = True
                kept = wanted[place]
                inside = np.zeros(len(raw) + 1, dtype=np.int8)
                inside[first[kept]] += 1
                inside[last[kept] + 1] -= 1
                at = np.flatnonzero(np.cumsum(inside[:-1], dtype=np.int8))
                if not len(at):
                    continue
                strings = _piece_hashes(raw, length)[at]
                owner = np.searchsorted(starts, at, side="right") - 1
                doc_ids, start = part.column(0).to_numpy(zero_copy_only=False)[owner], at - starts[owner]
                label = int(doc_ids[0])
                later = _later(strings, np.argsort(strings, kind="stable"))
                if later.any():
                    yield _row(names, label % buckets, label, b"", _pack(doc_ids[later], start[later]))
                strings, doc_ids, start = strings[~later], doc_ids[~later], start[~later]
                bucket = ((strings >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                strings, doc_ids, start = strings[order], doc_ids[order], start[order]
                edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
                for k in np.flatnonzero(np.diff(edges)).tolist():
                    a, b = edges[k], edges[k + 1]
                    yield _row(names, k, label, strings[a:b].tobytes(), _pack(doc_ids[a:b], start[a:b]))

    return docs.join(shared.hint("shuffle_hash"), "doc_id").mapInArrow(
        send, "bucket long, slice long, strings binary, places binary"
    )


def _common_repeats(docs: DataFrame, shared: DataFrame, length: int, count: int) -> DataFrame:
    """The same as ``_repeats``, for anchors with too many occurrences to meet in one place."""
    buckets = max(1, -(-count * (length - PIECE + 2) // (2 * BUCKET_STRINGS)))  # anchors change twice in such a stretch

    def compare(rows: pd.DataFrame) -> pd.DataFrame:
        known, rows = rows[rows["strings"].str.len() == 0], rows[rows["strings"].str.len() > 0]
        found = [known[["slice", "places"]]]
        if len(rows):
            strings = np.frombuffer(b"".join(rows["strings"]), "<u8")
            doc_ids, start = _unpack(rows["places"].tolist())
            later = _later(strings, np.lexsort((doc_ids, strings)))
            ends = np.cumsum(rows["strings"].str.len().to_numpy() // 8).tolist()
            marks = [_pack(doc_ids[a:b][later[a:b]], start[a:b][later[a:b]]) for a, b in zip([0, *ends[:-1]], ends)]
            some = [bool(later[a:b].any()) for a, b in zip([0, *ends[:-1]], ends)]
            found.append(pd.DataFrame({"slice": rows["slice"], "places": marks})[some])
        return pd.concat(found)

    def join_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for places in batch.column(0).to_pylist():
                doc_ids, start = _unpack(places)
                order = np.lexsort((start, doc_ids))
                doc_ids, start = doc_ids[order], start[order]
                new = np.flatnonzero(np.concatenate([[True], (np.diff(doc_ids) != 0) | (np.diff(start) != 1)]))
                stop = start[np.append(new[1:], len(start)) - 1] + 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array(doc_ids[new]), pa.array(start[new]), pa.array(stop)], ["doc_id", "start", "stop"]
                )

    marks = _dealt_strings(docs, shared, length, buckets).groupBy("bucket").applyInPandas(compare, "slice long, places binary")
    return marks.groupBy("slice").agg(F.collect_list("places").alias("places")).select("places").mapInArrow(
        join_up, "doc_id long, start long, stop long"
    )


def substring_dedup(docs: DataFrame, length: int = 100, common: int = 20_000) -> DataFrame:
    """Cut each byte that lies in a ``length``-byte string which also starts earlier.

    Earlier means in a document with a smaller ``doc_id``, or further ahead in the
    same one; the texts are judged as given, not after earlier cuts.  Strings don't
    span documents.  A null text is empty.  ``doc_id`` must be an integer that no
    two rows share; rows without one are left out.

    Anchors that occur more than ``common`` times are compared string by string;
    the result does not depend on it.

    Returns ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``: the text's bytes,
    those cut, in how many runs, and the checksum of the rest.
    """
    if length < 2 * PIECE:
        raise ValueError(f"strings need at least {2 * PIECE} bytes")
    docs = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    long = docs.where(F.octet_length("text") >= length)
    copies = stored(_copies(long, length), "copied-texts")
    shared = _repeated_anchors(long, length, common).join(copies.hint("shuffle_hash"), "doc_id", "left_anti")
    shared = stored(shared, "repeated-anchors")
    few, many = (n or 0 for n in shared.agg(F.sum(F.size("places")), F.sum(F.size("common"))).first())
    runs = _repeats(long, shared.select("doc_id", "places").where(F.size("places") > 0), length, few).unionByName(copies)
    if many:
        often = shared.select("doc_id", F.col("common").alias("places")).where(F.size("common") > 0)
        runs = runs.unionByName(_common_repeats(long, often, length, many))
    runs = runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("runs"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, found in zip(batch.column(1).to_pylist(), batch.column(2)):
                raw = np.frombuffer((text or "").encode("utf-8"), dtype=np.uint8)
                covered = np.zeros(len(raw) + 1, dtype=np.int64)
                if found.is_valid:
                    start, stop = (found.values.field(k).to_numpy() for k in (0, 1))
                    np.add.at(covered, start, 1)
                    np.add.at(covered, stop - 1 + length, -1)
                gone = np.cumsum(covered)[: len(raw)] > 0
                spans = int(np.count_nonzero(gone[1:] & ~gone[:-1]) + (len(gone) > 0 and gone[0]))
                rows.append((len(raw), int(gone.sum()), spans, hashlib.sha256(raw[~gone].tobytes()).hexdigest()))
            columns = zip(*rows) if rows else ((),) * 4
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.string())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array(c, k) for c, k in zip(columns, kinds)]],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256"],
            )

    return docs.join(runs.hint("shuffle_hash"), "doc_id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"
    )
