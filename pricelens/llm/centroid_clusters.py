"""Nearest-centroid clustering in whole numbers, decided by bisectors.

For each pair of centroids, the plane half-way between them says which of the two is
nearer. Its normal and threshold are computed once a round. A vector then finds its
centroid in a tournament: the winner so far meets the next centroid, and one inner
product decides. All figures are integers, so results are exact and don't depend on
how rows are spread over the cluster.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.session import cut_lineage

#: Steps of a component that make one.
SCALE = 256
#: Components must stay below this many steps, so that squared distances fit into 64 bits.
LARGEST = 1 << 26


class Bisectors:
    """The planes between all pairs of centroids."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        squares = (centroids * centroids).sum(1)
        self.normals = 2 * (centroids[None] - centroids[:, None])
        self.thresholds = squares[None] - squares[:, None]

    def nearest(self, vectors: np.ndarray) -> np.ndarray:
        """The number of each vector's nearest centroid; of equally near ones the smallest."""
        winner = np.zeros(len(vectors), np.int64)
        for rival in range(1, len(self.centroids)):
            side = np.einsum("ij,ij->i", vectors, self.normals[winner, rival])
            winner[side > self.thresholds[winner, rival]] = rival
        return winner


def _usable(vector: Column, length: int) -> Column:
    """Whether a vector has this length and only finite components of a size that can be squared."""
    limit = F.lit(float(LARGEST // SCALE))
    return F.coalesce((F.size(vector) == length)
                      & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x.cast("double")) < limit)), F.lit(False))


def _matrix(column: pa.Array, length: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(-1, length)


def _move(vectors: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """The centroids moved to the floor of their vectors' means; one without vectors stays."""
    count, length = centroids.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes, sums = Bisectors(centroids), np.zeros((count, length + 1), np.int64)
        for batch in batches:
            rows = _matrix(batch.column(0), length)
            winner = planes.nearest(rows)
            order = np.argsort(winner, kind="stable")
            found, first = np.unique(winner[order], return_index=True)
            if len(found):
                sums[found, :length] += np.add.reduceat(rows[order], first)
                sums[:, length] += np.bincount(winner, minlength=count)
        used = np.flatnonzero(sums[:, length])
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int32()), pa.array(list(sums[used]), pa.list_(pa.int64()))],
                                         ["cluster", "sums"])

    # one figure for each centroid and component reaches the driver
    figures = vectors.select("vector").mapInArrow(add_up, "cluster int, sums array<long>") \
        .select("cluster", F.posexplode("sums").alias("place", "part")) \
        .groupBy("cluster", "place").agg(F.sum("part").alias("total")).collect()
    totals = np.zeros((count, length + 1), np.int64)
    for row in figures:
        totals[row.cluster, row.place] = row.total
    used = totals[:, length] > 0
    return np.where(used[:, None], totals[:, :length] // np.maximum(totals[:, length:], 1), centroids)


def cluster_vectors(vectors: DataFrame, clusters: int = 40, rounds: int = 5, length: int = 64, seed: int = 2,
                    id_column: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """Cluster vectors around ``clusters`` centroids in ``rounds`` rounds of assigning and moving.

    Components count as ``floor(256 * x)``. Takes part: every row with an id and a
    vector of ``length`` components, none of them null, non-finite or of 262,144 and
    more. The first centroids are the vectors with the smallest SHA-256 of
    ``<seed>:<id>``, in that order, or all vectors if there are fewer. A vector belongs
    to the nearest centroid, of equally near ones to the one with the smallest number.

    Returns the id, ``cluster``, ``distance`` (squared), ``cluster_inertia`` and
    ``inertia`` (its sum over the cluster and over all) and ``centroid_sha256``, of the
    centroid's components joined by commas. Repeated rows count and are returned as
    often as they come. A table without usable vectors gives an empty result.

    The rounded vectors are written to the shared folder once. A round is one pass over
    them; each task sends one sum for each centroid.
    """
    rounded = F.transform(F.col("vector"), lambda x: F.floor(SCALE * x.cast("double")).cast("int"))
    rows = cut_lineage(
        vectors.select(vectors[f"`{id_column}`"].alias("id"), vectors[f"`{vector}`"].alias("vector"))
        .where(F.col("id").isNotNull() & _usable(F.col("vector"), length)).select("id", rounded.alias("vector")))
    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("id").cast("string")), 256)
    first = rows.orderBy(draw, "vector").limit(clusters).select("vector").collect()
    centroids = np.array([r.vector for r in first], np.int64).reshape(-1, length)
    for _ in range(rounds if len(centroids) else 0):
        centroids = _move(rows, centroids)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        planes = Bisectors(centroids)
        for batch in batches:
            own = _matrix(batch.column(1), length)
            winner = planes.nearest(own)
            distance = ((own - centroids[winner]) ** 2).sum(1)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(winner, pa.int32()), pa.array(distance)], ["id", "cluster", "distance"])

    kind = rows.schema["id"].dataType.simpleString()
    found = cut_lineage(rows.mapInArrow(assign, f"id {kind}, cluster int, distance long"))
    inertia = {r.cluster: r.total for r in found.groupBy("cluster").agg(F.sum("distance").alias("total")).collect()}
    figures = [(i, inertia[i], sum(inertia.values()),
                hashlib.sha256(",".join(map(str, centroids[i].tolist())).encode()).hexdigest()) for i in sorted(inertia)]
    # at most one row for each centroid
    table = vectors.sparkSession.createDataFrame(
        figures, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return found.join(F.broadcast(table), "cluster").select(
        F.col("id").alias(id_column), "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")
