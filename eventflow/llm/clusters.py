"""Clusters of vectors around centroids, in exact integer arithmetic.

Vectors are cut into short runs of dimensions.  A batch of vectors holds few
different runs at each place, so it is stored without loss as a dictionary of
them and codes into it.  A round computes the distance from each different run
to each centroid once, and then adds these up by code for every vector.

Rounds need only the sums and counts of each cluster, which tasks add up before
they pass them on.  What reaches the driver is one row per cluster and dimension.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventflow.session import stored
from eventflow.sources.tables import read_table

DIMENSIONS = 64
CLUSTERS = 16
ROUNDS = 3
#: Integer steps in a distance of 1.
SCALE = 64

#: Dimensions in a run (two make one key of 64 bits), and vectors that share a dictionary; codes fit two bytes.
RUN = 2
BATCH = 1 << 15
#: Larger components are held to this, so that a distance fits 64 bits.
LARGEST = 1 << 26
#: The greatest sum of distances that a column can hold.
MOST = (1 << 63) - 1


def is_whole(values: str, dimensions: int) -> Column:
    """Whether a vector of doubles has all its components, and none but finite ones."""
    finite = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(values) == dimensions) & finite, F.lit(False))


def vector_values(vectors: DataFrame, column: str) -> DataFrame:
    """``vec_id`` and ``values``, the components as doubles; other columns are left behind."""
    return vectors.select(F.col("vec_id").cast("bigint").alias("vec_id"), F.col(column).cast("array<double>").alias("values"))


def as_matrix(column: pa.Array, dimensions: int) -> np.ndarray:
    """A list column without nulls as rows of numbers."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, dimensions)


def _as_integers(values: np.ndarray) -> np.ndarray:
    with np.errstate(over="ignore"):
        return np.clip(np.floor(SCALE * values), -LARGEST, LARGEST).astype(np.int64)


def _batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Record batches joined, or cut, into tables of up to ``BATCH`` rows."""
    held, rows = [], 0
    for part in parts:
        while rows + part.num_rows >= BATCH:
            yield pa.Table.from_batches([*held, part.slice(0, BATCH - rows)])
            part, held, rows = part.slice(BATCH - rows), [], 0
        if part.num_rows:
            held.append(part)
            rows += part.num_rows
    if held:
        yield pa.Table.from_batches(held)


ENCODED = "ids array<bigint>, entries array<bigint>, sizes array<int>, codes binary"


def encode(vectors: DataFrame, dimensions: int = DIMENSIONS) -> DataFrame:
    """One row per batch of vectors: their ids, the different runs at each place, and codes."""

    def dictionaries(parts):
        for table in _batches(parts):
            numbers = _as_integers(as_matrix(table.column("values").combine_chunks(), dimensions))
            entries, sizes, codes = [], [], []
            for start in range(0, dimensions, RUN):
                runs = numbers[:, start:start + RUN]
                _, first, code = np.unique(runs @ [4 * LARGEST, 1], return_index=True, return_inverse=True)
                entries.append(runs[first].ravel())
                sizes.append(len(first))
                codes.append(code.astype(np.uint16).ravel())
            yield pa.RecordBatch.from_pydict({
                "ids": pa.array([table.column("vec_id").to_pylist()], pa.list_(pa.int64())),
                "entries": pa.array([np.concatenate(entries)], pa.list_(pa.int64())),
                "sizes": pa.array([sizes], pa.list_(pa.int32())),
                "codes": pa.array([np.concatenate(codes).tobytes()], pa.binary())})

    return vectors.mapInArrow(dictionaries, ENCODED)


def _decoded(part: pa.RecordBatch) -> Iterator[tuple[list[np.ndarray], np.ndarray]]:
    """Of each batch of vectors, the dictionary for each run of dimensions and the codes."""
    for entries, sizes, codes in zip(part["entries"], part["sizes"], part["codes"]):
        ends = np.cumsum(sizes.values.to_numpy()) * RUN
        runs = np.split(entries.values.to_numpy(), ends[:-1])
        yield [run.reshape(-1, RUN) for run in runs], np.frombuffer(codes.as_py(), np.uint16).reshape(len(ends), -1)


def nearest(runs: list[np.ndarray], codes: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid (the first of equals) and squared distance to it."""
    total = np.zeros((codes.shape[1], len(centroids)), np.int64)
    for place, (run, code) in enumerate(zip(runs, codes)):
        apart = run[:, None] - centroids[None, :, place * RUN:(place + 1) * RUN]
        total += (apart * apart).sum(axis=2)[code]
    cluster = total.argmin(axis=1)
    return cluster, total[np.arange(len(total)), cluster]


def _moved(encoded: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids after one round; one without vectors stays."""

    def sums(parts):
        total, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for part in parts:
            for runs, codes in _decoded(part):
                cluster, _ = nearest(runs, codes, centroids)
                count += np.bincount(cluster, minlength=len(centroids))
                for place, (run, code) in enumerate(zip(runs, codes)):
                    uses = np.bincount(cluster * len(run) + code, minlength=len(centroids) * len(run))
                    total[:, place * RUN:(place + 1) * RUN] += uses.reshape(-1, len(run)) @ run
        number, dimension = np.nonzero(np.broadcast_to(count[:, None] > 0, total.shape))
        yield pa.RecordBatch.from_arrays(
            [pa.array(number, pa.int32()), pa.array(dimension, pa.int32()), pa.array(total[number, dimension]),
             pa.array(count[number])], ["cluster", "dimension", "total", "n"])

    added = encoded.select("entries", "sizes", "codes").mapInArrow(
        sums, "cluster int, dimension int, total bigint, n bigint").groupBy("cluster", "dimension").agg(
        F.sum(F.col("total").cast("decimal(38,0)")).alias("total"), F.sum("n").alias("n"))
    moved = centroids.copy()
    for row in added.collect():
        moved[row["cluster"], row["dimension"]] = int(row["total"]) // row["n"]
    return moved


def starting_centroids(vectors: DataFrame, clusters: int = CLUSTERS, seed: int = 1) -> np.ndarray:
    """The vectors whose ids, hashed with ``seed``, come first."""
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = vectors.orderBy(place, "values").limit(clusters).select("values").collect()
    return _as_integers(np.array([row["values"] for row in first], float)) if first else np.empty((0, 0), np.int64)


def find_clusters(vectors: DataFrame, column: str = "embedding", dimensions: int = DIMENSIONS,
                  clusters: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 1) -> DataFrame:
    """Assign every vector to the nearest of ``clusters`` centroids.

    Components count in steps of 1/64, rounded down.  Returns ``vec_id, cluster,
    distance`` (squared), ``cluster_inertia`` and ``inertia`` (distances summed
    over the cluster and over all) and ``centroid_sha256``.

    Vectors that are null, have another number of components, or hold null or
    non-finite ones are left out.  Components beyond a million in size are held
    to that, and sums beyond 64 bits to the greatest number.  Repeated rows count
    each.  With fewer vectors than clusters, each vector starts one; without any,
    the result is empty.  Other columns are ignored.
    """
    if dimensions % RUN:
        raise ValueError(f"the number of dimensions must be a multiple of {RUN}")
    kept = vector_values(vectors, column).where(is_whole("values", dimensions))
    centroids = starting_centroids(kept, clusters, seed)
    encoded = stored(encode(kept, dimensions), "encoded-vectors")
    for _ in range(rounds if len(centroids) else 0):
        centroids = _moved(encoded, centroids)

    def assign(parts):
        for part in parts:
            for ids, (runs, codes) in zip(part["ids"], _decoded(part)):
                cluster, distance = nearest(runs, codes, centroids)
                yield pa.RecordBatch.from_arrays([ids.values, pa.array(cluster, pa.int32()), pa.array(distance)],
                                                 ["vec_id", "cluster", "distance"])

    assigned = stored(encoded.mapInArrow(assign, "vec_id bigint, cluster int, distance bigint"), "clusters")
    sums = assigned.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("inertia")).collect()
    inertias = {row["cluster"]: int(row["inertia"]) for row in sums}
    names = {c: hashlib.sha256(",".join(map(str, centroids[c].tolist())).encode()).hexdigest() for c in inertias}
    found = assigned.sparkSession.createDataFrame(
        [(c, min(own, MOST), min(sum(inertias.values()), MOST), names[c]) for c, own in inertias.items()],
        "cluster int, cluster_inertia bigint, inertia bigint, centroid_sha256 string")
    return assigned.join(F.broadcast(found), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def embedding_clusters(spark: SparkSession, root: str) -> DataFrame:
    """The clusters of all embeddings under ``root``."""
    return find_clusters(read_table(spark, root, "embeddings"))
