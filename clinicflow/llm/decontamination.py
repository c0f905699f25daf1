"""Finds passages of benchmark items in texts.

Texts are looked at in windows of an item's size.  A window is described by a
64-bit SimHash of its five-word shingles.  Item fingerprints are indexed by
eight blocks of eight bits, each with all its values up to two changed bits:
two fingerprints that differ in at most 23 bits differ in at most two bits of
some block, so the index misses none of them.  Candidates are then compared
exactly, by the shingles they share, weighted with their number.

Similarity of 0.8 needs common shingles, so only windows that line up with one
of an item's shingles are described at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.word_hashes import shingle_hashes, text_buffer, word_hashes, word_spans

SHINGLE_WORDS = 5
BLOCKS, FLIPS = 8, 2
RADIUS = BLOCKS * (FLIPS + 1) - 1
ITEMS_AT_ONCE = 20000
MATCHES = "doc_id long, item_id long, similarity double, first_word long, n_words long"


def simhash(shingles: np.ndarray) -> np.uint64:
    """For each bit, what most shingles have; a repeated one counts each time."""
    bits = np.unpackbits(shingles.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1)
    return np.packbits(2 * bits.sum(axis=0, dtype=np.int64) > len(shingles)).view("<u8")[0]


def weighted_similarity(a: np.ndarray, b: np.ndarray) -> float:
    """Shared shingles over all shingles, each with its number of occurrences."""
    both = np.concatenate([a, b])
    kinds, place = np.unique(both, return_inverse=True)
    left = np.bincount(place[: len(a)], minlength=len(kinds))
    right = np.bincount(place[len(a) :], minlength=len(kinds))
    return float(np.minimum(left, right).sum() / np.maximum(left, right).sum())


class ItemIndex:
    """Items by shingle, and by fingerprint block for searches within ``RADIUS`` bits."""

    def __init__(self, item_ids: list[int], texts: pa.Array):
        raw, starts = text_buffer(texts)
        begins, ends, first = word_spans(raw, starts)
        words = word_hashes(raw, begins, ends)
        every = [shingle_hashes(words[a:b], SHINGLE_WORDS) for a, b in zip(first[:-1], first[1:])]
        self.items = [(i, s) for i, s in zip(item_ids, every) if len(s)]
        self.prints = np.array([simhash(s) for _, s in self.items], dtype="<u8")
        flips = [sum(1 << b for b in bits) for n in range(FLIPS + 1) for bits in combinations(range(8), n)]
        self.near: list[list[set[int]]] = [[set() for _ in range(256)] for _ in range(BLOCKS)]
        for k, parts in enumerate(self.prints.view(np.uint8).reshape(-1, BLOCKS)):
            for block, value in enumerate(parts):
                for flip in flips:
                    self.near[block][value ^ flip].add(k)
        shingles = np.concatenate([s for _, s in self.items] or [np.empty(0, np.uint64)])
        owner = np.repeat(np.arange(len(self.items)), [len(s) for _, s in self.items])
        place = np.concatenate([np.arange(len(s)) for _, s in self.items] or [np.empty(0, np.int64)])
        order = np.argsort(shingles, kind="stable")
        self.shingles, self.owner, self.place = shingles[order], owner[order], place[order]
        self.screen = np.zeros(1 << 20, dtype=bool)
        self.screen[self.shingles & np.uint64((1 << 20) - 1)] = True

    def windows(self, shingles: np.ndarray, first: np.ndarray, last: np.ndarray) -> set[tuple[int, int, int]]:
        """(text, start, length) of item-sized windows that line up with a common shingle."""
        hits = np.flatnonzero(self.screen[shingles & np.uint64((1 << 20) - 1)])
        low = np.searchsorted(self.shingles, shingles[hits])
        high = np.searchsorted(self.shingles, shingles[hits], side="right")
        out = set()
        text = np.searchsorted(first, hits, side="right") - 1
        for hit, t, a, b in zip(hits.tolist(), text.tolist(), low.tolist(), high.tolist()):
            if hit >= last[t]:  # a run of words that spans two texts
                continue
            for k in range(a, b):
                length = len(self.items[self.owner[k]][1])
                start = min(max(first[t], hit - self.place[k]), max(first[t], last[t] - length))
                out.add((t, int(start), int(min(length, last[t] - start))))
        return out

    def within_radius(self, fingerprint: np.uint64) -> list[int]:
        parts = np.array([fingerprint], dtype="<u8").view(np.uint8)
        found = sorted(set().union(*(self.near[b][v] for b, v in enumerate(parts))))
        if not found:
            return []
        return [k for k, d in zip(found, np.bitwise_count(self.prints[found] ^ fingerprint)) if d <= RADIUS]


def find_items(index: ItemIndex, texts: pa.Array, threshold: float) -> list[tuple[int, int, float, int, int]]:
    """Best match per text and item: (text, item id, similarity, first word, words)."""
    raw, starts = text_buffer(texts)
    begins, ends, first = word_spans(raw, starts)
    shingles = shingle_hashes(word_hashes(raw, begins, ends), SHINGLE_WORDS)
    last = np.maximum(first[1:] - SHINGLE_WORDS + 1, first[:-1])
    best: dict[tuple[int, int], tuple[float, int, int]] = {}
    for text, start, length in sorted(index.windows(shingles, first[:-1], last)):
        window = shingles[start : start + length]
        for k in index.within_radius(simhash(window)):
            item_id, item = index.items[k]
            found = (weighted_similarity(window, item), -(start - int(first[text])), length + SHINGLE_WORDS - 1)
            if found[0] >= threshold and found > best.get((text, item_id), (0.0, 0, 0)):
                best[text, item_id] = found
    return [(text, item_id, s, -at, n) for (text, item_id), (s, at, n) in best.items()]


def benchmark_matches(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """Passages of ``items`` (``item_id, text``) in ``docs`` (``doc_id, text``).

    One row per document and item whose best window reaches ``threshold``, with
    that window's words.  Null texts and texts or items of fewer than five words
    match nothing.  Items are taken in blocks of a bounded number, each block
    against all documents.  Rows with a repeated ``doc_id`` are searched each.
    """
    items = items.where("text IS NOT NULL AND item_id IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    blocks = max(1, -(-items.count() // ITEMS_AT_ONCE))
    found = None
    for block in range(blocks):
        part = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block).toArrow().combine_chunks()
        index = ItemIndex(part.column("item_id").to_pylist(), pa.chunked_array(part.column("text")).combine_chunks())
        matches = _search(docs, index, threshold)
        found = matches if found is None else found.unionByName(matches)
    return found


def _search(docs: DataFrame, index: ItemIndex, threshold: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1000):
                part = batch.slice(at, 1000)
                rows = find_items(index, part.column(1), threshold)
                texts, item_ids, similarity, first, words = zip(*rows) if rows else ((),) * 5
                doc_ids = part.column(0).take(pa.array(texts, pa.int64()))
                columns = [pa.array(item_ids, pa.int64()), pa.array(similarity, pa.float64())]
                columns += [pa.array(first, pa.int64()), pa.array(words, pa.int64())]
                yield pa.RecordBatch.from_arrays([doc_ids, *columns], [f.split()[0] for f in MATCHES.split(", ")])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(search, MATCHES)


def without_benchmark(docs: DataFrame, items: DataFrame, threshold: float = 0.8) -> DataFrame:
    """The rows of ``docs`` that hold no passage of ``items``; all columns are kept."""
    leaked = benchmark_matches(docs, items, threshold).select("doc_id").distinct()
    return docs.join(leaked, "doc_id", "left_anti")
