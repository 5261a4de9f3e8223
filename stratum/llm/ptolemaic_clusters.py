"""Exact centroid clustering with Ptolemaic lower bounds.

Vectors become whole numbers, so that all distances and means are exact. A bounded
sample is clustered first, and its centroids serve as fixed pivots, which affect
the work but not the result. Each vector's distances to them are computed once and
stored. In each round, Ptolemy's inequality over pairs of pivots p and q bounds the
distance of a vector v from a centroid c from below::

    |v - c| >= | |v - p| |c - q| - |v - q| |c - p| | / |p - q|

Bounds are lowered by more than their rounding error. The exact distance to the
centroid with the least bound rules out all centroids whose bound is above it,
and only the others are compared exactly.

Each task sums up its own vectors, so the driver sees one row for each centroid.
Vectors that are null, have another number of components or hold null or
non-finite ones take no part. Repeated rows count each time, with fewer vectors
than centroids there are fewer centroids, and an empty table gives no rows.
Components of 524,288 or more stop the job, as distances would pass 64 bits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stratum.llm.shared import Scratch, stored

_SCALE, _LARGEST = 256, 1 << 27
#: Vectors from which the pivots come, and pivots with which each one is paired.
_SAMPLE, _PARTNERS = 8192, 3
#: Vectors compared with all centroids at a time.
_BLOCK = 1024
#: Far above the rounding error of a few operations on doubles.
_SLACK = 1e-12


def whole(vector: Column) -> Column:
    """The components as integers: floor(256 * x)."""
    return F.transform(vector, lambda x: F.floor(x.cast("double") * F.lit(float(_SCALE))).cast("long"))


def usable(vector: Column, size: int) -> Column:
    """Whether a vector has ``size`` components, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(vector) == size) & finite, F.lit(False))


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distances between neighbouring rows."""
    away = a - b
    return np.einsum("...i,...i->...", away, away)


def choose_pivots(sample: np.ndarray, clusters: int, rounds: int) -> np.ndarray:
    """The different centroids of a sample, near which those of all vectors should come to lie."""
    centroids = sample[:clusters].copy()
    for _ in range(rounds):
        away = (centroids**2).sum(1) - 2.0 * (sample.astype(float) @ centroids.T.astype(float))
        which = away.argmin(1)
        for i in np.unique(which).tolist():
            centroids[i] = np.floor(sample[which == i].mean(0))
    return np.unique(centroids, axis=0)


def pivot_distances(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    return np.sqrt(squares(vectors[:, None], pivots[None]).astype(float))


def lower_bounds(near: np.ndarray, of_centroids: np.ndarray, between: np.ndarray) -> np.ndarray:
    """For each vector and centroid a distance that the true one is not below, from their distances to the pivots.

    A centroid takes the pairs of its nearest pivot, each of which goes with those farthest from it.
    """
    out = np.zeros((len(near), len(of_centroids)))
    p, rows = of_centroids.argmin(1), np.arange(len(of_centroids))
    for partner in np.argsort(-between, 1, kind="stable")[:, : min(_PARTNERS, len(between) - 1)].T:
        q = partner[p]
        one, other = near[:, p] * of_centroids[rows, q], near[:, q] * of_centroids[rows, p]
        np.maximum(out, (np.abs(one - other) - _SLACK * (one + other)) / between[p, q], out=out)
    return out


def assign(vectors: np.ndarray, near: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray, int]:
    """Each vector's nearest centroid, the squared distance, and how many pairs were compared exactly. Ties go to the smaller number."""
    of_centroids, between = pivot_distances(centroids, pivots), pivot_distances(pivots, pivots)
    cluster, distance, compared = np.empty(len(vectors), np.int64), np.empty(len(vectors), np.int64), 0
    for at in range(0, len(vectors), _BLOCK):
        own = vectors[at : at + _BLOCK]
        bounds = lower_bounds(near[at : at + _BLOCK], of_centroids, between)
        guess = bounds.argmin(1)
        reached = squares(own, centroids[guess])
        left = bounds <= np.sqrt(reached.astype(float))[:, None] * (1 + _SLACK)
        found = np.full(left.shape, np.iinfo(np.int64).max)
        rows, columns = np.nonzero(left)
        found[rows, columns] = squares(own[rows], centroids[columns])
        found[np.arange(len(own)), guess] = reached
        cluster[at : at + _BLOCK] = found.argmin(1)
        distance[at : at + _BLOCK] = found.min(1)
        compared += len(rows)
    return cluster, distance, compared


def _matrix(column: pa.Array, width: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def cluster(rows: DataFrame, clusters: int = 40, rounds: int = 5, size: int = 64, seed: int = 2, id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """The cluster of each usable vector, with digests and sums of the final centroids.

    The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``. A centroid without vectors stays where it is. Vectors without
    an id are never first centroids.
    """
    spark = rows.sparkSession
    scratch = Scratch(spark)
    kept = rows.where(usable(F.col(vector), size)).select(F.col(id).alias("id"), whole(F.col(vector)).alias("parts"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")).cast("binary"), 256)
    first = kept.where(F.col("id").isNotNull()).orderBy(order, "parts").limit(max(clusters, _SAMPLE)).select("parts").collect()
    sample = np.array([r.parts for r in first], np.int64).reshape(-1, size)
    centroids = sample[:clusters]
    out_type = f"id {rows.schema[id].dataType.simpleString()}, cluster int, distance long"
    if not len(centroids):
        nothing = F.lit(None)
        return rows.limit(0).select(F.col(id), *(nothing.cast(t).alias(n) for n, t in (("cluster", "int"), ("distance", "long"), ("cluster_inertia", "long"), ("inertia", "long"), ("centroid_sha256", "string"))))
    pivots = choose_pivots(sample, clusters, rounds)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = _matrix(batch.column("parts"), size)
            if len(own) and np.abs(own).max() >= _LARGEST:
                raise ValueError(f"a vector has a component of {_LARGEST // _SCALE} or more")
            near = pivot_distances(own, pivots).ravel()
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("parts"), pa.ListArray.from_arrays(np.arange(0, len(near) + 1, len(pivots), dtype=np.int32), near)], names=["id", "parts", "near"])

    kinds = f"id {rows.schema[id].dataType.simpleString()}, parts array<long>, near array<double>"
    table = scratch.keep(kept.mapInArrow(measure, kinds), "vectors")

    def assigned(batch: pa.RecordBatch, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        own = _matrix(batch.column("parts"), size)
        return own, *assign(own, _matrix(batch.column("near"), len(pivots)), centroids, pivots)[:2]

    for _ in range(rounds):

        def sums(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            totals, counts = np.zeros(centroids.shape, object), np.zeros(len(centroids), np.int64)
            for batch in batches:
                own, which, _ = assigned(batch, centroids)
                part = np.zeros(centroids.shape, np.int64)
                np.add.at(part, which, own)
                totals += part
                counts += np.bincount(which, minlength=len(centroids))
            some = np.flatnonzero(counts).tolist()
            yield pa.RecordBatch.from_arrays([pa.array(some, pa.int32()), pa.array(counts[some]), pa.array([[str(x) for x in totals[i]] for i in some], pa.list_(pa.string()))], names=["cluster", "rows", "sums"])

        # Sums of many tasks may pass 64 bits.
        columns = [F.sum(F.col("sums")[i].cast("decimal(38,0)")).alias(f"s{i}") for i in range(size)]
        found = table.mapInArrow(sums, "cluster int, rows long, sums array<string>").groupBy("cluster").agg(F.sum("rows").alias("rows"), *columns).collect()
        centroids = centroids.copy()
        for r in found:
            centroids[r["cluster"]] = [int(r[f"s{i}"]) // r["rows"] for i in range(size)]

    def last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            _, which, distance = assigned(batch, centroids)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(which, pa.int32()), pa.array(distance)], names=["id", "cluster", "distance"])

    result = stored(table.mapInArrow(last, out_type), "clusters")
    scratch.drop("vectors")
    totals = {r["cluster"]: r["total"] for r in result.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in centroids.tolist()]
    known = spark.createDataFrame([(i, t, sum(totals.values()), digests[i]) for i, t in totals.items()], "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return result.join(F.broadcast(known), "cluster").select(F.col("id").alias(id), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
