"""Centroid clustering of vectors held as bit planes, in exact integers.

A vector of up to 64 components becomes one 64-bit word per binary digit: bit j
of word i is digit i of component j. The dot product of two vectors is then the
sum of 2**(i + k) * popcount(plane i AND plane k), and distances follow from it.
A plane table takes about a third of the bytes of the floats it stands for.

Every round is one pass over the stored planes. A task adds up its own vectors
per centroid, so a round moves one row per task and centroid, however large or
uneven the clusters are; only the centroids themselves reach the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fairtally.session import materialize

# Components of a larger size could give squared distances beyond 64 bits.
LARGEST = 1 << 27

# Vectors compared at once; their intermediate results stay in the cache.
_VECTORS_AT_ONCE = 1024


def to_planes(numbers: np.ndarray, planes: int) -> np.ndarray:
    """Bit planes, one row per vector, of non-negative integers under 2**planes."""
    digits = (numbers[:, None, :] >> np.arange(planes)[None, :, None]) & 1
    packed = np.packbits(digits.astype(np.uint8), axis=2, bitorder="little")
    padded = np.zeros((*packed.shape[:2], 8), np.uint8)
    padded[:, :, :packed.shape[2]] = packed
    return padded.view("<u8")[:, :, 0]


def from_planes(planes: np.ndarray, size: int) -> np.ndarray:
    """The integers of ``to_planes``, one row of ``size`` components per vector."""
    digits = np.unpackbits(np.ascontiguousarray(planes, "<u8").view(np.uint8), axis=1, bitorder="little")
    digits = digits.reshape(len(planes), planes.shape[1], 64)[:, :, :size]
    numbers = np.zeros((len(planes), size), np.int64)
    for place in range(planes.shape[1]):
        numbers += digits[:, place].astype(np.int64) << place
    return numbers


def dot_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Exact dot product of every left vector with every right one, from their planes."""
    total = np.zeros((len(left), len(right)), np.int64)
    for weight in range(left.shape[1] + right.shape[1] - 1):
        ones = np.zeros(total.shape, np.uint16)
        for place in range(max(0, weight - right.shape[1] + 1), min(weight + 1, left.shape[1])):
            ones += np.bitwise_count(left[:, place, None] & right[None, :, weight - place])
        total += ones.astype(np.int64) << weight
    return total


def nearest(planes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of every vector, the smaller of equals, and the squared distance."""
    lengths = (from_planes(centroids, 64) ** 2).sum(axis=1)
    number, distance = np.empty(len(planes), np.int32), np.empty(len(planes), np.int64)
    for start in range(0, len(planes), _VECTORS_AT_ONCE):
        part = planes[start:start + _VECTORS_AT_ONCE]
        beyond = lengths - 2 * dot_products(part, centroids)
        best = beyond.argmin(axis=1)
        number[start:start + len(part)] = best
        distance[start:start + len(part)] = (beyond[np.arange(len(part)), best]
                                             + (from_planes(part, 64) ** 2).sum(axis=1))
    return number, distance


def _planes_of(column: pa.Array, planes: int) -> np.ndarray:
    return column.flatten().to_numpy().view(np.uint64).reshape(-1, planes)


def _integers(vectors: DataFrame, id_col: str, vector_col: str, size: int, scale: int) -> DataFrame:
    """Usable vectors as ``id`` and ``numbers``, the components times ``scale``, rounded down."""
    scaled = F.transform(F.col(vector_col), lambda x: x.cast("double") * scale)
    usable = (F.size(scaled) == size) & F.forall(
        scaled, lambda x: x.isNotNull() & ~F.isnan(x) & (x >= -LARGEST) & (x < LARGEST))
    return (vectors.select(F.col(id_col).alias("id"), scaled.alias("scaled"), usable.alias("usable"))
            .where("usable").select("id", F.transform("scaled", lambda x: F.floor(x)).alias("numbers")))


def cluster_vectors(vectors: DataFrame, clusters: int, rounds: int, size: int = 64, scale: int = 256,
                    salt: str = "", id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The nearest of ``clusters`` centroids for every vector, after ``rounds`` of moving them.

    Components count as ``floor(scale * x)``, and all arithmetic on them is
    exact. The first centroids are the vectors whose ids, written after
    ``salt``, have the smallest SHA-256. A round sends every vector to the nearest
    centroid and moves each centroid to the rounded-down mean of its vectors; one
    without vectors stays.

    Returns ``id``, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (distances summed over the cluster and over all) and
    ``centroid_sha256``, of the centroid's components joined by commas.

    Vectors that are null, of another length, or hold a null, a NaN, an infinity
    or a scaled component of 2**27 or more have no row. Repeated rows count
    and are returned each time. Vectors without an id are clustered, but start no
    centroid unless ids run out. Fewer vectors than ``clusters`` give as many
    centroids as vectors, no vectors an empty result.
    """
    if not 1 <= size <= 64:
        raise ValueError("a bit plane holds 1 to 64 components")
    spark = vectors.sparkSession
    whole = _integers(vectors, id_col, vector_col, size, scale)
    digest = F.sha2(F.concat(F.lit(salt), F.col("id").cast("string")), 256)
    first = whole.orderBy(digest.asc_nulls_last(), "numbers").limit(clusters).collect()
    low, high = whole.agg(F.min(F.array_min("numbers")), F.max(F.array_max("numbers"))).first()
    id_type = whole.schema["id"].dataType.simpleString()
    columns = f"id {id_type}, cluster int, distance bigint"
    if not first:
        return spark.createDataFrame([], f"{columns}, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    # Distances do not change when all components move by the same amount.
    planes = max(1, int(high - low).bit_length())
    centroids = np.array([row["numbers"] for row in first], np.int64) - low

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            numbers = batch.column("numbers").flatten().to_numpy().reshape(-1, size) - low
            packed = to_planes(numbers, planes).view(np.int64).reshape(-1)
            ends = pa.array(np.arange(0, len(packed) + 1, planes, dtype=np.int32))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.ListArray.from_arrays(ends, pa.array(packed))], ["id", "planes"])

    packed = materialize(whole.mapInArrow(pack, f"id {id_type}, planes array<bigint>"), "bit-planes")
    for _ in range(rounds):
        centroids = _moved(packed, centroids, planes, size)

    ends = to_planes(centroids, planes)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            number, distance = nearest(_planes_of(batch.column("planes"), planes), ends)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(number), pa.array(distance)],
                                             ["id", "cluster", "distance"])

    assigned = materialize(packed.mapInArrow(assign, columns), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in
               assigned.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    about = [(number, inertia[number], sum(inertia.values()),
              hashlib.sha256(",".join(map(str, (centroids[number] + low).tolist())).encode()).hexdigest())
             for number in sorted(inertia)]
    return assigned.join(F.broadcast(spark.createDataFrame(
        about, "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")), "cluster").select(
            "id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def _moved(packed: DataFrame, centroids: np.ndarray, planes: int, size: int) -> np.ndarray:
    """Every centroid at the rounded-down mean of the vectors nearest to it."""
    ends = to_planes(centroids, planes)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros(len(ends), np.int64), np.zeros((len(ends), size), np.int64)
        for batch in batches:
            rows = _planes_of(batch.column("planes"), planes)
            number, _ = nearest(rows, ends)
            order = np.argsort(number, kind="stable")
            held, starts = np.unique(number[order], return_index=True)
            if len(held):
                sums[held] += np.add.reduceat(from_planes(rows[order], size), starts, axis=0)
                counts += np.bincount(number, minlength=len(ends))
        held = np.flatnonzero(counts)
        ends_of = pa.array(np.arange(0, len(held) * size + 1, size, dtype=np.int32))
        yield pa.RecordBatch.from_arrays(
            [pa.array(held.astype(np.int32)), pa.array(counts[held]),
             pa.ListArray.from_arrays(ends_of, pa.array(sums[held].reshape(-1)))], ["cluster", "n", "sums"])

    totals = packed.mapInArrow(add_up, "cluster int, n bigint, sums array<bigint>").groupBy("cluster").agg(
        F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[j]) for j in range(size)]).alias("sums"))
    moved = centroids.copy()
    for row in totals.collect():
        moved[row["cluster"]] = np.array(row["sums"], np.int64) // row["n"]
    return moved
