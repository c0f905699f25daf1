"""Exact top-k search by inner product with Fagin's threshold algorithm.

Vectors are held in blocks.  A block keeps, for each dimension, its rows sorted
by that component.  For a query, all lists are read from their best end in
step; every row met is scored in full, and reading stops once the best score
that an unmet row could still have lies below the kth best so far.  The best
rows of all blocks are merged per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Vectors mostly have one length; so many parts of them, or more, meet the queries side by side.
PARTS = 32
#: Above that, a part holds about so many blocks.
PART_BLOCKS = 16
BLOCK = "dimension int, ids binary, vectors binary"


def _blocks(vectors: DataFrame, rows: int) -> DataFrame:
    """Rows of (id, vector) gathered into blocks of one dimension, at most ``rows`` each."""

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: dict[int, list] = {}

        def block(dimension: int) -> pa.RecordBatch:
            ids, values = zip(*waiting.pop(dimension))
            data = [[dimension], [np.array(ids, dtype="<i8").tobytes()], [np.array(values, dtype="<f8").tobytes()]]
            kinds = (pa.int32(), pa.binary(), pa.binary())
            return pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(data, kinds)], ["dimension", "ids", "vectors"])

        for batch in batches:
            for vec_id, vector in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                waiting.setdefault(len(vector), []).append((vec_id, vector))
                if len(waiting[len(vector)]) == rows:
                    yield block(len(vector))
        for dimension in list(waiting):
            yield block(dimension)

    return vectors.mapInArrow(gather, BLOCK)


class SortedLists:
    """The rows of a block, in the order of each component."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        self.order = np.argsort(self.vectors, axis=0)
        self.sorted = np.take_along_axis(self.vectors, self.order, axis=0)

    def best(self, query_id: int, query: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k best rows and scores; of equal scores the smaller ids."""
        n, used = len(self.ids), np.flatnonzero(query)
        # A list is read downwards for a positive component and upwards for a negative one.
        down = query[used] > 0
        seen = np.zeros(n, dtype=bool)
        rows, scores = np.empty(0, dtype=np.int64), np.empty(0)
        depth, step = 0, max(k, n // 64)
        while depth < n:
            upto = min(n, depth + step)
            if not len(used):
                upto = n
            met = np.zeros(n, dtype=bool)
            met[self.order[n - upto : n - depth, used[down]]] = True
            met[self.order[depth:upto, used[~down]]] = True
            if not len(used):
                met[:] = True
            fresh = np.flatnonzero(met & ~seen)
            seen |= met
            fresh = fresh[self.ids[fresh] != query_id]
            rows, scores = np.append(rows, fresh), np.append(scores, self.vectors[fresh] @ query)
            order = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[order], scores[order]
            depth, step = upto, step * 2
            edge = np.where(down, self.sorted[n - upto, used], self.sorted[upto - 1, used])
            if len(rows) == k and (edge * query[used]).sum() < scores[-1]:
                break
        return self.ids[rows], scores


def _finite(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))


def top_k(queries: DataFrame, vectors: DataFrame, key: str, vector: str, k: int, block_rows: int = 8192) -> DataFrame:
    """The ``k`` rows of ``vectors`` with the highest inner product for each query.

    Both tables hold an integer ``key`` and an array ``vector`` of whole numbers,
    small enough for products to stay exact in doubles.  A query never meets rows
    of its own key, nor vectors of another length.  Rows with a null, or a null or
    non-finite component, take no part.  Of a key that occurs in several queries,
    the smallest vector is asked.

    Returns ``query_id, rank, vec_id, score``; fewer than ``k`` rows if there are
    no more.
    """
    def clean(df: DataFrame) -> DataFrame:
        values = F.col(vector).cast("array<double>")
        rows = df.select(F.col(key).cast("long").alias("id"), values.alias("vector"))
        return rows.where(F.col("id").isNotNull() & F.col("vector").isNotNull() & _finite(F.col("vector")))

    asked = clean(queries).groupBy("id").agg(F.min("vector").alias("vector"))
    asked = _blocks(asked, 1024).toDF("dimension", "query_ids", "query_vectors")
    held = _blocks(clean(vectors), block_rows)
    parts = max(PARTS, vectors.count() // (PART_BLOCKS * block_rows))
    asked = asked.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    # A merge join takes a block with all its queries before the next block, so its lists are sorted once.
    pairs = held.withColumn("part", F.pmod(F.xxhash64("ids"), F.lit(parts)).cast("int")).join(
        asked.hint("merge"), ["dimension", "part"]
    ).drop("part")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, lists = None, None
        for batch in batches:
            for row in range(batch.num_rows):
                dimension, ids, values, query_ids, query_values = (c[row].as_py() for c in batch.columns)
                if last != ids:
                    last = ids
                    lists = SortedLists(np.frombuffer(ids, "<i8"), np.frombuffer(values, "<f8").reshape(-1, dimension))
                wanted = np.frombuffer(query_ids, "<i8")
                found = [
                    lists.best(q, v, k) for q, v in zip(wanted, np.frombuffer(query_values, "<f8").reshape(-1, dimension))
                ]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.repeat(wanted, [len(f[0]) for f in found])),
                        pa.array(np.concatenate([f[0] for f in found])),
                        pa.array(np.concatenate([f[1] for f in found]).astype(np.int64)),
                    ],
                    ["query_id", "vec_id", "score"],
                )

    found = pairs.mapInArrow(search, "query_id long, vec_id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def scaled(vector: Column, factor: float = 1024.0) -> Column:
    """Each component as a whole number: floor(factor * x); non-finite ones become null."""

    def whole(x: Column) -> Column:
        value = x.cast("double")
        return F.when(~F.isnan(value) & (F.abs(value) < float("inf")), F.floor(value * factor).cast("double"))

    return F.transform(vector, whole)
