"""Exact integer k-means with an n-simplex projection that spares most distances.

A few pivots span a simplex. A vector's distances to them place it as a further
corner, the apex, whose coordinates need no more than those distances. Between two
apexes, the Euclidean distance is at most that of the vectors, and with the
last coordinate of one mirrored it is at least that. Apexes are
computed once and stored; each round compares a vector exactly only with centroids
whose lower bound doesn't exceed the least upper bound.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import sha256

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lakekit.llm.storage import stored
from lakekit.sources.tables import read_table

DIMENSIONS = 64
#: Components become whole multiples of 1 / SCALE, rounded down.
SCALE = 64
CLUSTERS = 16
ROUNDS = 3
#: Pivots at most; those that lie near the span of earlier ones add nothing and are left out.
PIVOTS = 8
#: Largest scaled component for which squared distances fit 64 bits.
LARGEST = 1 << 27
#: Allowance for rounding in the bounds, as a share of the squared lengths of the two apexes.
MARGIN = 1e-5


class Simplex:
    """Pivots and their own coordinates, from which apexes are computed."""

    def __init__(self, candidates: np.ndarray, most: int = PIVOTS) -> None:
        self.pivots, self.corners = candidates[:1], np.zeros((1, 0))
        for candidate in candidates[1:]:
            if len(self.pivots) == most:
                break
            apex = self.apexes(candidate[None])[0]
            if apex[-1] > 0.1 * np.linalg.norm(apex):
                self.corners = np.vstack([np.pad(self.corners, ((0, 0), (0, 1))), apex])
                self.pivots = np.vstack([self.pivots, candidate])

    def apexes(self, vectors: np.ndarray) -> np.ndarray:
        """One row per vector: its place along the span of the pivots, and last its height above that span."""
        squared = np.stack([_squared(vectors, pivot) for pivot in self.pivots], axis=1).astype(float)
        known = (squared[:, :1] - squared[:, 1:] + (self.corners[1:] ** 2).sum(1)) / 2
        along = np.linalg.solve(self.corners[1:], known.T).T if len(self.corners) > 1 else known
        return np.column_stack([along, np.sqrt(np.maximum(squared[:, 0] - (along**2).sum(1), 0))])


def _squared(vectors: np.ndarray, other: np.ndarray) -> np.ndarray:
    gap = vectors - other
    return np.einsum("ij,ij->i", gap, gap)


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, centroid_apexes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest centroid of each vector, the first of equally near ones, and the squared distance."""
    lengths = (apexes**2).sum(1)[:, None] + (centroid_apexes**2).sum(1)
    lower = lengths - 2 * apexes @ centroid_apexes.T
    upper = lower + 4 * np.outer(apexes[:, -1], centroid_apexes[:, -1])
    slack = MARGIN * lengths
    possible = lower - slack <= (upper + slack).min(1)[:, None]
    distance = np.full(possible.shape, np.iinfo(np.int64).max)
    for j, centroid in enumerate(centroids):
        rows = np.flatnonzero(possible[:, j])
        distance[rows, j] = _squared(vectors[rows], centroid)
    cluster = distance.argmin(1)
    return cluster, distance[np.arange(len(vectors)), cluster]


def _matrix(column: pa.Array, dtype: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), -1)


def _columns(**columns: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_pydict({name: pa.array(list(c) if c.ndim > 1 else c) for name, c in columns.items()})


def _with_apexes(vectors: DataFrame, simplex: Simplex) -> DataFrame:
    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                apexes = simplex.apexes(_matrix(batch.column(1), np.int64))
                yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(apexes))], ["id", "vector", "apex"])

    return vectors.mapInArrow(project, "id long, vector array<long>, apex array<double>")


def _moved(cached: DataFrame, centroids: np.ndarray, simplex: Simplex) -> np.ndarray:
    """The centroids after one round: the means of their vectors, rounded down; one without vectors stays."""
    centroid_apexes = simplex.apexes(centroids)

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((len(centroids), centroids.shape[1] + 1), np.int64)
        for batch in batches:
            if len(batch):
                vectors = _matrix(batch.column(0), np.int64)
                cluster, _ = nearest(vectors, _matrix(batch.column(1), float), centroids, centroid_apexes)
                np.add.at(sums, cluster, np.column_stack([vectors, np.ones(len(vectors), np.int64)]))
        cluster, place = np.indices(sums.shape)
        yield _columns(cluster=cluster.ravel(), place=place.ravel(), total=sums.ravel())

    parts = cached.select("vector", "apex").mapInArrow(add_up, "cluster long, place long, total long")
    moved, sums = centroids.copy(), np.zeros((len(centroids), centroids.shape[1] + 1), object)
    # One row per centroid and component.
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("total").cast("decimal(38,0)")).alias("total")).collect():
        sums[row["cluster"], row["place"]] = int(row["total"])
    for j in np.flatnonzero(sums[:, -1]):
        moved[j] = sums[j, :-1] // sums[j, -1]
    return moved


def _assigned(cached: DataFrame, centroids: np.ndarray, simplex: Simplex) -> DataFrame:
    centroid_apexes = simplex.apexes(centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if len(batch):
                found = nearest(_matrix(batch.column(1), np.int64), _matrix(batch.column(2), float), centroids, centroid_apexes)
                yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found[0].astype(np.int32)), pa.array(found[1])], ["id", "cluster", "distance"])

    return cached.mapInArrow(assign, "id long, cluster int, distance long")


def cluster_vectors(
    vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", clusters: int = CLUSTERS, rounds: int = ROUNDS, dimensions: int = DIMENSIONS
) -> DataFrame:
    """Per vector: id, ``cluster``, ``distance`` (squared), ``cluster_inertia``, ``inertia`` and ``centroid_sha256``.

    Vectors of another length, or with a component that is null or not finite,
    are left out. The first centroids are those whose SHA-256 of ``1:`` and the id
    comes first; of rows with the same id, the smaller vector does. With fewer
    vectors than clusters, each vector starts a cluster; an empty table gives an
    empty result. Equally near centroids: the smaller number. Ids may repeat or
    be missing. Components beyond about two million raise an error, as their
    squared distances wouldn't fit 64 bits. Other columns aren't read.
    """
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    kept = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
    kept = kept.where((F.size("vector") == dimensions) & finite)
    fits = F.forall("vector", lambda x: F.abs(x * SCALE) <= LARGEST)
    scaled = F.transform("vector", lambda x: F.floor(x * SCALE))
    kept = kept.select("id", F.when(fits, scaled).otherwise(F.raise_error(F.lit("a component is too large for exact distances"))).alias("vector"))
    order = F.sha2(F.concat(F.lit("1:"), F.coalesce(F.col("id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "vector").limit(clusters).collect()
    if not first:
        return kept.select(
            F.col("id").alias(id_col), F.lit(0).alias("cluster"),
            *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")], F.lit("").alias("centroid_sha256"),
        )
    centroids = np.array([row["vector"] for row in first], np.int64)
    simplex = Simplex(centroids)
    cached = stored(_with_apexes(kept, simplex), "apexes")
    for _ in range(rounds):
        centroids = _moved(cached, centroids, simplex)
    found = stored(_assigned(cached, centroids, simplex), "clusters")
    inertia = {row["cluster"]: row["inertia"] for row in found.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    facts = [
        (j, inertia[j], sum(inertia.values()), sha256(",".join(map(str, centroids[j].tolist())).encode()).hexdigest()) for j in inertia
    ]
    clusters_found = vectors.sparkSession.createDataFrame(facts, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    # One row per cluster.
    return found.withColumnRenamed("id", id_col).join(F.broadcast(clusters_found), "cluster").select(
        id_col, "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )


def document_clusters(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Group all embeddings around sixteen centroids."""
    return cluster_vectors(read_table(spark, sf_dir, "embeddings"))
