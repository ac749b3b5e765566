"""Clusters of vectors around centroids, with few exact distances (LAESA).

Every vector's distances to a few fixed pivots are computed once and stored.
In each round, the difference between a vector's and a centroid's distance
to a pivot is a lower bound of the distance between the two. Only centroids
whose bounds don't rule them out get an exact distance, in integers, so the
result doesn't depend on how the vectors are spread over tasks.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from hangar.llm.columns import stored

#: Whole components stay below this, so that squared distances fit into 64 bits.
LARGEST = 1 << 27
#: Vectors compared at once, which bounds a task's memory.
BLOCK = 1024


def whole_vectors(vectors: DataFrame, size: int, scale: int) -> DataFrame:
    """``vec_id`` and ``point``, floor(scale * x) of each component, for every complete and finite vector."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    small = F.forall("point", lambda x: F.abs(x) < LARGEST)
    return (
        vectors.where((F.size("embedding") == size) & F.forall("embedding", finite))
        .select("vec_id", whole.alias("point"))
        .withColumn("point", F.when(small, F.col("point")).otherwise(F.raise_error(F.lit(f"a component is too large: {LARGEST} or more after scaling"))))
    )


def as_matrix(column: pa.ListArray) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact squared distance of each pair of rows."""
    apart = a - b
    return np.einsum("ij,ij->i", apart, apart)


def distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distance of each point to each of the few ``others``."""
    return np.sqrt(np.stack([squares(points, other).astype(float) for other in others], 1))


def spread_out(points: np.ndarray, most: int) -> np.ndarray:
    """Up to ``most`` of the points, each as far as possible from those chosen before."""
    chosen = points[:1]
    while len(chosen) < min(most, len(points)):
        chosen = np.vstack([chosen, points[distances(points, chosen).min(1).argmax()]])
    return chosen


def nearest(points: np.ndarray, to_pivots: np.ndarray, centroids: np.ndarray, pivots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each point's nearest centroid, the first of several, and its squared distance."""
    bounds = np.abs(to_pivots[:, None] - distances(centroids, pivots)).max(2)
    likely = bounds.argmin(1)
    reached = np.sqrt(squares(points, centroids[likely]).astype(float))
    # Roots are rounded: the slack keeps every centroid that may be as near.
    row, centroid = np.nonzero(bounds <= reached[:, None] * (1 + 1e-9) + 1e-6)
    exact = np.full(bounds.shape, np.iinfo(np.int64).max)
    exact[row, centroid] = squares(points[row], centroids[centroid])
    return exact.argmin(1), exact.min(1)


def cluster_vectors(
    vectors: DataFrame, clusters: int = 40, rounds: int = 5, seed: int = 2, pivots: int = 8, size: int = 64, scale: int = 256
) -> DataFrame:
    """Assign each vector (``vec_id``, ``embedding``) to one of ``clusters`` centroids.

    Vectors with another number of components than ``size``, or with a null
    or non-finite one, are left out; one that is too large for exact distances
    fails the job. Centroids start as the vectors with the least SHA-256 of
    "seed:vec_id", fewer if there are fewer vectors, and then move ``rounds``
    times to the floored mean of their vectors; one without vectors stays.
    Of equally near centroids the first counts. Returns one row per vector
    kept, repeated ones too: ``vec_id``, ``cluster``, ``distance`` (squared),
    ``cluster_inertia``, ``inertia`` (distances summed over the cluster and
    over all) and ``centroid_sha256`` (of the final components, with commas).
    """
    whole = whole_vectors(vectors, size, scale)
    place = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(place.asc_nulls_last(), "point").limit(clusters).collect()
    centroids = np.array([r["point"] for r in first], np.int64).reshape(-1, size)
    fixed = spread_out(centroids, pivots)

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = distances(as_matrix(batch.column(1)), fixed) if len(batch) else np.zeros((0, 1))
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(list(found), pa.list_(pa.float64()))], ["vec_id", "point", "to_pivots"])

    table = stored(whole.mapInArrow(measure, "vec_id long, point array<long>, to_pivots array<double>"))

    def assigned(batches: Iterator[pa.RecordBatch], centroids: np.ndarray) -> Iterator[tuple]:
        for batch in batches:
            for start in range(0, len(batch), BLOCK):
                part = batch.slice(start, BLOCK)
                points = as_matrix(part.column(1))
                yield part.column(0), points, *nearest(points, as_matrix(part.column(2)), centroids, fixed)

    for _ in range(rounds):

        def add_up(batches: Iterator[pa.RecordBatch], centroids: np.ndarray = centroids) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(centroids), np.zeros(len(centroids), np.int64)
            for _, points, cluster, _ in assigned(batches, centroids):
                np.add.at(sums, cluster, points)
                counts += np.bincount(cluster, minlength=len(counts))
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.arange(len(counts))), pa.array(counts), pa.array(list(sums), pa.list_(pa.int64()))], ["cluster", "n", "sums"]
            )

        totals = table.mapInArrow(add_up, "cluster long, n long, sums array<long>").groupBy("cluster").agg(
            F.sum("n").alias("n"), F.array(*[F.sum(F.col("sums")[k]) for k in range(size)]).alias("sums")
        )
        centroids = centroids.copy()
        for r in totals.where("n > 0").collect():  # one row for each centroid
            centroids[r["cluster"]] = [s // r["n"] for s in r["sums"]]

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, _, cluster, distance in assigned(batches, centroids):
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])

    final = stored(table.mapInArrow(assign, "vec_id long, cluster int, distance long"))
    sums = {r["cluster"]: r["inertia"] for r in final.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digest = lambda c: hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest()
    about = vectors.sparkSession.createDataFrame(
        [(k, sums.get(k, 0), sum(sums.values()), digest(c)) for k, c in enumerate(centroids)],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return final.join(F.broadcast(about), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256"
    )
