"""Packs documents into full training sequences, each with lexically related texts.

Documents are encoded once and stored.  Their rarest terms, picked by min-hashing,
decide where each one goes, so documents with the same rare terms meet wherever they
were stored.  In that order they are cut into index
shards of a bounded number of tokens; every shard gets a BM25 inverted index
over its documents' token ids, weighted with document frequencies of the whole
corpus.  The document that opens a window is its seed: its rarest terms query
the index, and the best-scoring documents not yet used fill the window.  The
document that crosses the window's end is cut there and becomes the next seed,
so only a shard's very end can fall short of a window; it is cut into sequences
whose lengths are powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tables import stored
from clinicflow.llm.tokenizer import tokenizer

K1, B = 1.2, 0.75
#: Min-hashes by which documents are ordered; terms in more than this share of documents don't count.
PLACES, COMMON_SHARE = 4, 0.1
PIECES = (
    "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long"
)


def encode_documents(docs: DataFrame, tokenizer_path: str, end_id: int) -> DataFrame:
    """``doc_id, ids``: the little-endian 16- or 32-bit token ids of each text, then ``end_id``."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = tokenizer(tokenizer_path)
        kind = id_type(max(encoder.size, end_id + 1))
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                ids = [
                    np.append(encoder.encode(text or ""), end_id).astype(kind).tobytes()
                    for text in part.column(1).to_pylist()
                ]
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(ids, pa.binary())], ["doc_id", "ids"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(encode, "doc_id long, ids binary")


def id_type(size: int) -> str:
    return "<u2" if size <= 1 << 16 else "<u4"


def _unpack(column: pa.Array, kind: str) -> tuple[np.ndarray, np.ndarray]:
    """All ids of a batch in one array, and each document's number of ids."""
    rows = column.to_pylist()
    ids = np.frombuffer(b"".join(rows), dtype=kind)
    return ids, np.array([len(r) for r in rows], dtype=np.int64) // np.dtype(kind).itemsize


def _terms(ids: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (term, document) pairs in that order, and how often each occurs."""
    n = max(1, len(lengths))
    keys = ids.astype(np.int64) * n + np.repeat(np.arange(len(lengths)), lengths)
    keys.sort()
    first = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[first] // n, keys[first] % n, np.diff(first, append=len(keys))


def document_frequencies(encoded: DataFrame, size: int) -> np.ndarray:
    """In how many documents of the corpus each token id occurs (one number per vocabulary entry)."""
    kind = id_type(size)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, dtype=np.int64)
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                ids, lengths = _unpack(batch.column(0).slice(at, 256), kind)
                present = np.zeros((len(lengths), size), dtype=bool)
                present[np.repeat(np.arange(len(lengths)), lengths), ids] = True
                total += np.count_nonzero(present, axis=0)
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["term", "n"])

    counted = encoded.select("ids").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    found = counted.toPandas()
    out = np.zeros(size, dtype=np.int64)
    out[found["term"].to_numpy(dtype=np.int64)] = found["n"].to_numpy(dtype=np.int64)
    return out


def by_content(encoded: DataFrame, frequencies: np.ndarray, count: int, idf: np.ndarray) -> DataFrame:
    """``doc_id, ids``, documents that share rare terms next to each other.

    Each min-hash picks one of a document's terms, the weightier the likelier, and two
    documents the same one as often as their rare terms agree.  A group of copies may
    span several partitions.
    """
    kind = id_type(len(idf))
    draws = np.random.default_rng(0).exponential(size=(PLACES, len(idf))) / idf
    ranks = draws.argsort(axis=1).argsort(axis=1).astype(np.uint32)
    ranks[:, frequencies > COMMON_SHARE * count] = len(idf)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 256):
                part = batch.slice(at, 256)
                ids, lengths = _unpack(part.column(1), kind)
                begins = np.cumsum(lengths) - lengths
                least = np.stack([np.minimum.reduceat(rank[ids], begins) for rank in ranks], axis=1)
                places = [row.tobytes() for row in least.astype(">u4")]
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(places, pa.binary())], ["doc_id", "ids", "place"])

    placed = encoded.mapInArrow(place, "doc_id long, ids binary, place binary")
    return placed.repartitionByRange("place", "doc_id").sortWithinPartitions("place", "doc_id").select("doc_id", "ids")


class LexicalShard:
    """A BM25 inverted index over the documents of one shard."""

    def __init__(self, ids: np.ndarray, lengths: np.ndarray, idf: np.ndarray, query_terms: int):
        self.ids, self.idf, self.query_terms = ids, idf, query_terms
        self.ends = np.cumsum(lengths)
        self.begins = self.ends - lengths
        terms, self.documents, often = _terms(ids, lengths)
        relative = lengths[self.documents] / max(1.0, lengths.mean())
        self.weights = idf[terms] * often * (K1 + 1) / (often + K1 * (1 - B + B * relative))
        self.first = np.searchsorted(terms, np.arange(len(idf) + 1))

    def neighbours(self, seed: int, used: np.ndarray) -> np.ndarray:
        """Unused documents that share one of the seed's weightiest terms, best first."""
        terms, often = np.unique(self.ids[self.begins[seed] : self.ends[seed]], return_counts=True)
        value = self.idf[terms] * often / (often + K1)
        terms = terms[np.argsort(-value, kind="stable")[: self.query_terms]]
        postings = [slice(self.first[t], self.first[t + 1]) for t in terms.astype(np.int64)]
        documents = np.concatenate([self.documents[p] for p in postings])
        scores = np.bincount(documents, np.concatenate([self.weights[p] for p in postings]), len(self.ends))
        scores[used] = 0
        found = np.flatnonzero(scores)
        return found[np.argsort(-scores[found], kind="stable")]


def filling_order(shard: LexicalShard, lengths: np.ndarray, window: int) -> np.ndarray:
    """The order in which a shard's documents fill windows one after another."""
    used = np.zeros(len(lengths), dtype=bool)
    order, room, queue, upcoming = [], window, iter(()), 0
    while len(order) < len(lengths):
        chosen = next((d for d in queue if not used[d]), None)
        if chosen is None:
            while used[upcoming]:
                upcoming += 1
            chosen = upcoming
        used[chosen] = True
        order.append(chosen)
        fits = lengths[chosen] < room
        room = room - lengths[chosen] if fits else window - (lengths[chosen] - room) % window
        if not fits or len(order) == 1:
            queue = _later(shard, chosen, used)
    return np.array(order, dtype=np.int64)


def _later(shard: LexicalShard, seed: int, used: np.ndarray) -> Iterator[int]:
    """The seed's neighbours, looked up when the first one is wanted."""
    yield from shard.neighbours(seed, used).tolist()


def sequence_starts(total: int, window: int) -> np.ndarray:
    """Where the sequences of ``total`` tokens start: full windows, then falling powers of two."""
    starts = list(range(0, total - total % window, window))
    at = total - total % window
    while at < total:
        starts.append(at)
        at += 1 << ((total - at).bit_length() - 1)
    return np.array(starts, dtype=np.int64)


def pack_shard(ids, lengths, doc_ids, idf, window, query_terms, first_sequence) -> pa.RecordBatch:
    """Pieces of one shard's documents, in the columns of ``PIECES``."""
    order = filling_order(LexicalShard(ids, lengths, idf, query_terms), lengths, window)
    ends = np.cumsum(lengths[order])
    begins = ends - lengths[order]
    sequences = sequence_starts(int(ends[-1]), window)
    cuts = np.union1d(begins, sequences)
    length = np.diff(cuts, append=ends[-1])
    place = np.searchsorted(begins, cuts, side="right") - 1
    sequence = np.searchsorted(sequences, cuts, side="right") - 1
    document, start = order[place], cuts - begins[place]
    source = (np.cumsum(lengths) - lengths)[document] + start
    checks = [zlib.crc32(ids[a : a + n].astype("<u4").tobytes()) for a, n in zip(source.tolist(), length.tolist())]
    columns = [
        doc_ids.take(pa.array(document)), start, length, np.array(checks, dtype=np.int64), lengths[document],
        first_sequence + sequence, cuts - sequences[sequence],
    ]
    names = [field.split()[0] for field in PIECES.split(", ")]
    return pa.RecordBatch.from_arrays([c if isinstance(c, pa.Array) else pa.array(c) for c in columns], names)


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    window: int = 2048,
    end_id: int = 1,
    shard_tokens: int = 1 << 21,
    query_terms: int = 12,
) -> DataFrame:
    """Pack every document's tokens into sequences of at most ``window`` tokens.

    Returns one row per piece of a document: ``start`` and ``length`` in the
    document's ids (``end_id`` included), their checksum, and the piece's
    sequence and ``offset`` there.  Each id lies in exactly one piece.  A null or
    empty text is packed as its end id alone; repeated rows are packed each.  An empty
    table gives an empty result.
    Column ``doc_id`` must hold integers; other columns are not read.
    """
    encoded = stored(encode_documents(docs, tokenizer_path, end_id), "encoded")
    size = max(tokenizer(tokenizer_path).size, end_id + 1)
    kind, frequencies, count = id_type(size), document_frequencies(encoded, size), encoded.count()
    idf = np.log1p((count - frequencies + 0.5) / (frequencies + 0.5))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, tokens, sequence = [], 0, None

        def packed() -> pa.RecordBatch:
            nonlocal sequence
            table = pa.Table.from_batches(waiting).combine_chunks()
            ids, lengths = _unpack(table.column("ids").combine_chunks(), kind)
            doc_ids = table.column("doc_id").combine_chunks()
            out = pack_shard(ids, lengths, doc_ids, idf, window, query_terms, sequence)
            sequence += len(sequence_starts(len(ids), window))
            return out

        for batch in batches:
            if batch.num_rows and sequence is None:
                sequence = batch.column("part")[0].as_py() << 36
            for at in range(0, batch.num_rows, 100):
                part = batch.slice(at, 100)
                waiting.append(part)
                tokens += sum(map(len, part.column("ids").to_pylist())) // np.dtype(kind).itemsize
                if tokens >= shard_tokens:
                    yield packed()
                    waiting, tokens = [], 0
        if waiting:
            yield packed()

    ordered = by_content(encoded, frequencies, count, idf)
    return ordered.select("doc_id", "ids", F.spark_partition_id().alias("part")).mapInArrow(pack, PIECES)
