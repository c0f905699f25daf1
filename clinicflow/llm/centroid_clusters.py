"""k-means over blocks of vectors in Hilbert order, each with its bounding box.

Vectors that are close together mostly lie close together on a Hilbert curve.  So
they are sorted along it and stored in blocks with the least and greatest value of
every component, a zone map.  In each round, a block's box tells which centroids
can be nearest to any vector inside it; only these are compared with its vectors.
All numbers are whole, so distances, ties and means are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.tables import stored

#: Bits of each component that count for the order.
ORDER_BITS = 4
BLOCK_ROWS = 32
#: Vectors in one stored row of blocks.
GROUP_ROWS = 4096
#: Components up to this size keep every sum of squares exact in a double.
LARGEST = 1 << 20
GROUP = "ids binary, vectors binary, low binary, high binary"


def hilbert_keys(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place on the Hilbert curve of every row of ``cells``, as bytes in sorting order.

    ``cells`` holds whole numbers of ``bits`` bits, one column per dimension.
    """
    axes = cells.T.astype(np.uint16)
    for bit in range(bits - 1, 0, -1):
        below = np.uint16((1 << bit) - 1)
        for axis in axes:
            # A set bit mirrors the first axis below it; a clear one swaps the two axes there.
            mirrored = (axis >> bit & 1).astype(bool)
            change = np.where(mirrored, below, (axes[0] ^ axis) & below)
            axes[0] ^= change
            axis ^= np.where(mirrored, np.uint16(0), change)
    axes = np.bitwise_xor.accumulate(axes, axis=0)
    turn = np.zeros(axes.shape[1], dtype=np.uint16)
    for bit in range(bits - 1, 0, -1):
        turn ^= np.where(axes[-1] >> bit & 1, (1 << bit) - 1, 0).astype(np.uint16)
    axes ^= turn
    planes = [axes >> bit & 1 for bit in range(bits - 1, -1, -1)]
    return np.packbits(np.concatenate(planes).astype(np.uint8).T, axis=1)


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """For each box and centroid, whether it can be nearest to a point of the box.

    It can't if another one, here the nearest to the box's middle, is nearer to all of the box.
    """
    middle = (low + high) / 2
    best = centroids[((middle[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)][:, None]
    # How much farther away the best one is, at the corner where it does worst.
    corner = np.where(centroids > best, high[:, None], low[:, None])
    return ((corner - best) ** 2 - (corner - centroids) ** 2).sum(axis=2) >= 0


def nearest(vectors: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number and squared distance of each vector's nearest centroid; of equal ones the smallest number."""
    # Blocks with the same candidates are compared together.
    sets, kind = np.unique(candidates(low, high, centroids), axis=0, return_inverse=True)
    kind = np.repeat(kind.ravel(), BLOCK_ROWS)[: len(vectors)]
    cluster, distance = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64)
    for number, chosen in enumerate(sets):
        rows, possible = np.flatnonzero(kind == number), np.flatnonzero(chosen)
        own, near = vectors[rows], centroids[possible]
        far = (own**2).sum(axis=1)[:, None] - 2 * own @ near.T + (near**2).sum(axis=1)
        first = far.argmin(axis=1)
        cluster[rows], distance[rows] = possible[first], far[np.arange(len(far)), first]
    return cluster, distance


def _in_order(vectors: DataFrame, dimension: int) -> DataFrame:
    """Blocks of ``id, vector`` rows along the Hilbert curve, with their boxes."""
    edges = vectors.agg(
        F.percentile_approx(F.array_min("vector"), 0.1), F.percentile_approx(F.array_max("vector"), 0.9)
    ).first()
    least, width = edges[0] or 0, max(1, (edges[1] or 0) - (edges[0] or 0) + 1)

    def place(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = part.column(1).flatten().to_numpy(zero_copy_only=False).reshape(-1, dimension)
            cells = np.clip((values - least) * (1 << ORDER_BITS) // width, 0, (1 << ORDER_BITS) - 1)
            keys = [k.tobytes() for k in hilbert_keys(cells, ORDER_BITS)]
            rows = [v.tobytes() for v in values.astype("<i4")]
            yield pa.RecordBatch.from_arrays(
                [pa.array(keys, pa.binary()), part.column(0), pa.array(rows, pa.binary())], ["place", "id", "vector"]
            )

    def gather(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for at in range(0, part.num_rows, GROUP_ROWS):
                rows = part.slice(at, GROUP_ROWS)
                values = np.frombuffer(b"".join(rows.column(1).to_pylist()), "<i4").reshape(-1, dimension)
                starts = np.arange(0, len(values), BLOCK_ROWS)
                arrays = [
                    rows.column(0).to_numpy(zero_copy_only=False).astype("<i8"), values,
                    np.minimum.reduceat(values, starts), np.maximum.reduceat(values, starts),
                ]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([a.tobytes()], pa.binary()) for a in arrays], ["ids", "vectors", "low", "high"]
                )

    placed = vectors.mapInArrow(place, "place binary, id long, vector binary")
    # The id parts equal vectors, however many there are.
    ordered = placed.repartitionByRange("place", "id").sortWithinPartitions("place", "id").select("id", "vector")
    return stored(ordered.mapInArrow(gather, GROUP), "vector-blocks")


def _open(row: dict, dimension: int) -> tuple[np.ndarray, ...]:
    ids = np.frombuffer(row["ids"], "<i8")
    return ids, *[np.frombuffer(row[c], "<i4").reshape(-1, dimension).astype(float) for c in ("vectors", "low", "high")]


def _means(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round: each the rounded-down mean of its vectors, or as it was if it has none."""
    count, dimension = centroids.shape

    def total(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((count, dimension + 1), dtype=np.int64)
        for part in parts:
            for row in part.to_pylist():
                _, vectors, low, high = _open(row, dimension)
                cluster, _ = nearest(vectors, low, high, centroids)
                for k in np.unique(cluster):
                    own = vectors[cluster == k]
                    sums[k] += np.append(own.sum(axis=0), len(own)).astype(np.int64)
        place = np.indices(sums.shape)
        yield pa.RecordBatch.from_arrays([pa.array(x.ravel()) for x in (*place, sums)], ["cluster", "component", "total"])

    sums = blocks.mapInArrow(total, "cluster long, component long, total long")
    # At most one row for each component of a centroid.
    found = {(r.cluster, r.component): r.total for r in sums.groupBy("cluster", "component").agg(F.sum("total").alias("total")).collect()}
    new = centroids.copy()
    for k in range(count):
        if rows := found.get((k, dimension), 0):
            new[k] = [found[k, i] // rows for i in range(dimension)]
    return new


def centroid_clusters(vectors: DataFrame, dimension: int, clusters: int = 16, rounds: int = 3, seed: int = 1) -> DataFrame:
    """Assign every vector to one of ``clusters`` centroids after ``rounds`` rounds of k-means.

    ``vectors`` has an integer ``vec_id`` and an array ``vector`` of whole numbers.
    The first centroids are the vectors whose ``seed:vec_id`` has the smallest
    SHA-256.  Returns ``vec_id, cluster, distance`` (squared Euclidean),
    ``cluster_inertia, inertia`` (distances summed over the cluster and over all)
    and ``centroid_sha256`` of the centroid's components, joined by commas.

    Vectors that are null, of another length, hold a null or a component beyond
    2^20 take no part.  Rows that repeat a ``vec_id`` are assigned each.  With fewer
    vectors than clusters there are as many centroids as vectors; an empty table
    gives an empty result.  A sum beyond 64 bits is null.
    """
    fits = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) <= LARGEST))
    kept = vectors.select(F.col("vec_id").cast("long").alias("id"), "vector").where((F.size("vector") == dimension) & fits)
    kept = kept.select("id", F.col("vector").cast("array<long>").alias("vector"))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = kept.orderBy(draw.asc_nulls_last(), "vector").limit(clusters).collect()
    centroids = np.array([r.vector for r in first], dtype=float).reshape(-1, dimension)

    blocks = _in_order(kept, dimension)
    for _ in range(rounds if first else 0):
        centroids = _means(blocks, centroids)

    def assign(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            for row in part.to_pylist():
                ids, *block = _open(row, dimension)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x) for x in (ids, *nearest(*block, centroids))], ["vec_id", "cluster", "distance"]
                )

    assigned = blocks.mapInArrow(assign, "vec_id long, cluster long, distance long")
    assigned = stored(assigned.withColumn("cluster", F.col("cluster").cast("int")), "assigned-vectors")
    texts = [(k, ",".join(str(int(x)) for x in c)) for k, c in enumerate(centroids)]
    names = vectors.sparkSession.createDataFrame(texts, "cluster int, components string")
    # One row for each cluster.
    sums = assigned.groupBy("cluster").agg(F.try_sum("distance").alias("cluster_inertia")).join(F.broadcast(names), "cluster")
    whole = assigned.agg(F.try_sum("distance").alias("inertia"))
    return assigned.join(F.broadcast(sums), "cluster").join(F.broadcast(whole)).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", F.sha2("components", 256).alias("centroid_sha256")
    )
