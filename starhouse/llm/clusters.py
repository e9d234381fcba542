"""k-means clustering of vectors by Orchard's search.

Vectors become integers first, so that distances, sums and centroids are exact
and hang on neither the order of the rows nor their partitions.

To find a vector's nearest centroid, the search holds the best centroid so far
and goes through the other centroids by their distance from it. It stops at the
first that lies beyond twice the vector's own distance, as by the triangle
inequality none after it can be nearer. When it meets a nearer centroid, it goes
on in that one's list. Each task searches for whole batches of vectors at once.
Only the centroids and their sums, whose size doesn't grow with the table, pass
through the driver.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starhouse.session import checkpointed

#: Integers below this bound keep four times any squared distance of 64 components within a long.
LARGEST = 1 << 26
_PART = 8192


class Clusters(NamedTuple):
    """``centroids`` has a row of integers per cluster; ``assigned`` has
    ``vec_id``, ``cluster`` and ``distance`` (squared) of every vector."""

    centroids: np.ndarray
    assigned: DataFrame


def _integers(vectors: pa.Array, dimensions: int, scale: int) -> tuple[np.ndarray, np.ndarray]:
    """Which vectors are usable, and these as rows of integers."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    lengths = vectors.value_lengths().fill_null(-1).to_numpy(zero_copy_only=False)
    fits = lengths == dimensions
    flat = vectors.filter(pa.array(fits)).flatten()
    values = flat.cast(pa.float64()).fill_null(np.nan).to_numpy(zero_copy_only=False).reshape(-1, dimensions)
    with np.errstate(invalid="ignore", over="ignore"):
        scaled = np.floor(values * scale)
        good = (np.abs(scaled) < LARGEST).all(axis=1)
    usable = np.flatnonzero(fits)[good]
    return usable, scaled[good].astype(np.int64)


def _distances(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    apart = a - b
    return np.einsum("...i,...i->...", apart, apart)


class Orchard:
    """Exact nearest-centroid search; of equally near centroids the smaller number wins."""

    def __init__(self, centroids: np.ndarray) -> None:
        self.centroids = centroids
        self.apart = np.stack([_distances(centroids, one) for one in centroids])
        self.neighbours = np.argsort(self.apart, axis=1, kind="stable")

    def nearest(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Number of the nearest centroid and squared distance to it, per vector."""
        count = len(self.centroids)
        best = np.zeros(len(vectors), np.int64)
        least = _distances(vectors, self.centroids[0])
        visited = np.zeros((len(vectors), count), bool)
        visited[:, 0] = True
        place = np.zeros(len(vectors), np.int64)
        open_rows = np.arange(len(vectors))
        while len(open_rows):
            # Squared distances: twice as far is four times as much.
            at, here = place[open_rows], best[open_rows]
            other = self.neighbours[here, np.minimum(at, count - 1)]
            goes_on = (at < count) & (self.apart[here, other] <= 4 * least[open_rows])
            open_rows, other = open_rows[goes_on], other[goes_on]
            place[open_rows] += 1
            new = ~visited[open_rows, other]
            rows, other = open_rows[new], other[new]
            visited[rows, other] = True
            distance = _distances(vectors[rows], self.centroids[other])
            nearer = (distance < least[rows]) | ((distance == least[rows]) & (other < best[rows]))
            rows = rows[nearer]
            best[rows], least[rows], place[rows] = other[nearer], distance[nearer], 0
        return best, least


def _usable(vectors: DataFrame, dimensions: int) -> DataFrame:
    return vectors.select("vec_id", "embedding").where(F.size("embedding") == dimensions)


def first_centroids(vectors: DataFrame, count: int, dimensions: int, scale: int, seed: int) -> np.ndarray:
    """The ``count`` usable vectors with the smallest SHA-256 of ``seed:vec_id``.

    A vector without a vec_id never starts a cluster. Of rows that repeat a
    vec_id, the one whose components are smallest comes first.
    """

    def keep_usable(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, integers = _integers(batch.column("embedding"), dimensions, scale)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id").take(pa.array(rows)), pa.array(list(integers), pa.list_(pa.int64()))],
                ["vec_id", "components"],
            )

    draw = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    chosen = (
        _usable(vectors, dimensions).where("vec_id is not null")
        .mapInArrow(keep_usable, "vec_id long, components array<long>")
        .orderBy(draw, "components").limit(count).select("components").collect()
    )
    return np.array([row.components for row in chosen], np.int64).reshape(-1, dimensions)


def _next_centroids(vectors: DataFrame, centroids: np.ndarray, scale: int) -> np.ndarray:
    """Each centroid's vectors' mean, rounded down; a centroid without any stays."""
    dimensions = centroids.shape[1]

    def sums(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Orchard(centroids)
        totals, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
        for batch in batches:
            for low in range(0, batch.num_rows, _PART):
                _, integers = _integers(batch.column("embedding").slice(low, _PART), dimensions, scale)
                cluster, _ = search.nearest(integers)
                order = np.argsort(cluster, kind="stable")
                found, first = np.unique(cluster[order], return_index=True)
                if len(found):
                    totals[found] += np.add.reduceat(integers[order], first, axis=0)
                    counts += np.bincount(cluster, minlength=len(centroids))
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(np.repeat(np.arange(len(centroids)), dimensions)),
                pa.array(np.tile(np.arange(dimensions), len(centroids))),
                pa.array(totals.ravel()),
                pa.array(np.repeat(counts, dimensions)),
            ],
            ["cluster", "component", "total", "n"],
        )

    summed = (
        vectors.mapInArrow(sums, "cluster long, component long, total long, n long")
        .groupBy("cluster", "component")
        .agg(F.sum(F.col("total").cast("decimal(20,0)")).alias("total"), F.sum("n").alias("n"))
        .where("n > 0")
        .collect()
    )
    moved = centroids.copy()
    for row in summed:
        moved[row.cluster, row.component] = int(row.total) // row.n
    return moved


def cluster_vectors(
    vectors: DataFrame, clusters: int = 8, rounds: int = 10, dimensions: int = 64, scale: int = 1024, seed: int = 3
) -> Clusters:
    """Cluster the rows of ``vectors`` (``vec_id``, ``embedding``) by k-means.

    A component x counts as floor(``scale`` * x). Vectors that are null, have
    another number of components, or a component that is null, not finite or
    beyond ``LARGEST`` after scaling are left out. With fewer usable vectors
    than ``clusters``, each of them starts one; a table without any gives no
    rows. Rows that repeat a vec_id each count; other columns are ignored.
    """
    usable = _usable(vectors, dimensions)
    centroids = first_centroids(vectors, clusters, dimensions, scale, seed)
    for _ in range(rounds if len(centroids) else 0):
        moved = _next_centroids(usable, centroids, scale)
        if np.array_equal(moved, centroids):
            break
        centroids = moved

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = Orchard(centroids) if len(centroids) else None
        for batch in batches:
            for low in range(0, batch.num_rows if search else 0, _PART):
                part = batch.slice(low, _PART)
                rows, integers = _integers(part.column("embedding"), dimensions, scale)
                cluster, distance = search.nearest(integers)
                yield pa.RecordBatch.from_arrays(
                    [part.column("vec_id").take(pa.array(rows)), pa.array(cluster.astype(np.int32)), pa.array(distance)],
                    ["vec_id", "cluster", "distance"],
                )

    return Clusters(centroids, usable.mapInArrow(assign, "vec_id long, cluster int, distance long"))


def described(found: Clusters) -> DataFrame:
    """Every vector with its cluster, the summed distances of its cluster and
    of all clusters, and a digest of its centroid."""
    spark = found.assigned.sparkSession
    assigned = checkpointed(found.assigned)
    inertia = {row.cluster: int(row.inertia) for row in assigned.groupBy("cluster").agg(
        F.sum(F.col("distance").cast("decimal(20,0)")).alias("inertia")).collect()}
    rows = [
        (number, inertia.get(number, 0), sum(inertia.values()), hashlib.sha256(",".join(map(str, centroid)).encode()).hexdigest())
        for number, centroid in enumerate(found.centroids.tolist())
    ]
    about = spark.createDataFrame(rows, "cluster int, cluster_inertia long, inertia long, centroid_sha256 string")
    return assigned.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
