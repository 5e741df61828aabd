"""Clusters vectors around centroids, found by equal-average equal-variance search.

The squared distance of two vectors is at least the squared difference of their sums plus that of their
deviations, both over the number of components.  With centroids sorted by their sum, a vector looks outward
from its own sum, passes over centroids whose deviation is too different, and stops where the sums alone
rule out the rest.  Distances and means are exact whole numbers, so results never depend on partitioning.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.text import small_batches
from tabscore.llm.vectors import matrix, whole_vectors
from tabscore.session import written_table

CLUSTERS = 8
ROUNDS = 10
SCALE = 1024
WIDTH = 64
#: What rounding may add to a bound, relative to the numbers that it comes from.
_ROUNDING = 1e-7


@dataclass
class Clustering:
    """Centroids (a row of whole numbers each) and, per cluster, the squared distances summed up."""

    centroids: np.ndarray
    inertia: list[int]

    def digests(self) -> list[str]:
        """The sha256 of each centroid's components, as decimal numbers joined by commas."""
        return [hashlib.sha256(",".join(map(str, c)).encode()).hexdigest() for c in self.centroids.tolist()]


def _sums_and_deviations(x: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sum of components, deviation times their number, and the latter's possible error."""
    sums, size = x.sum(axis=1).astype(np.float64), np.einsum("ij,ij->i", x, x) * float(x.shape[1])
    return sums, np.sqrt(np.maximum(size - sums**2, 0)), _ROUNDING * np.sqrt(size)


def nearest_centroids(x: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The number of each row's nearest centroid, ties to the smaller one, and the squared distance."""
    by_sum = np.argsort(centroids.sum(axis=1), kind="stable")
    sums, spread, blur = _sums_and_deviations(centroids[by_sum])
    own_sum, own_spread, own_blur = _sums_and_deviations(x)
    fair = (1 - _ROUNDING) / max(1, x.shape[1])
    sums = np.concatenate([sums, [np.inf, -np.inf]])  # places k and -1: nothing left on that side
    right = np.searchsorted(sums[:-2], own_sum)
    left = right - 1
    which, best = np.full(len(x), len(centroids)), np.full(len(x), np.iinfo(np.int64).max)
    open_rows = np.arange(len(x))
    while True:
        below, above = own_sum[open_rows] - sums[left[open_rows]], sums[right[open_rows]] - own_sum[open_rows]
        gap = np.minimum(below, above)
        going = np.isfinite(gap) & (gap**2 * fair <= best[open_rows])
        if not going.any():
            return which, best
        open_rows, gap, down = open_rows[going], gap[going], (below <= above)[going]
        place = np.where(down, left[open_rows], right[open_rows])
        left[open_rows] -= down
        right[open_rows] += ~down
        apart = np.maximum(np.abs(own_spread[open_rows] - spread[place]) - own_blur[open_rows] - blur[place], 0)
        near = (gap**2 + apart**2) * fair <= best[open_rows]
        rows, number = open_rows[near], by_sum[place[near]]
        difference = x[rows] - centroids[number]
        distance = np.einsum("ij,ij->i", difference, difference)
        better = (distance < best[rows]) | ((distance == best[rows]) & (number < which[rows]))
        best[rows[better]], which[rows[better]] = distance[better], number[better]


def _summarise(vectors: DataFrame, centroids: np.ndarray) -> tuple[list[int], list[int], list[list[int]]]:
    """Per cluster: how many vectors, their squared distances summed up, and their components summed up."""
    k, width = centroids.shape

    def partial(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        sums = np.zeros((k, width + 2), object)  # Python numbers don't overflow
        for batch in batches:
            x = matrix(batch["vector"], width)
            which, distance = nearest_centroids(x, centroids)
            for c in np.unique(which):
                mine = which == c
                sums[c] += [int(mine.sum()), sum(distance[mine].tolist()), *x[mine].sum(axis=0).tolist()]
        used = np.flatnonzero(sums[:, 0])
        if len(used):
            yield pd.DataFrame({"cluster": np.repeat(used, width + 2), "place": np.tile(np.arange(width + 2), len(used)),
                                "value": [str(v) for v in sums[used].ravel()]})

    total = np.zeros((k, width + 2), object)
    parts = vectors.select("vector").transform(small_batches).mapInPandas(partial, "cluster int, place int, value string")
    for row in parts.groupBy("cluster", "place").agg(F.sum(F.col("value").cast("decimal(38,0)")).alias("value")).collect():
        total[row.cluster, row.place] = int(row.value)  # a row for each centroid and component
    return total[:, 0].tolist(), total[:, 1].tolist(), total[:, 2:].tolist()


def fit_centroids(vectors: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, seed: int = 3) -> Clustering:
    """Moves ``k`` centroids ``rounds`` times to the floor of their vectors' mean; empty ones stay.

    They start as the vectors whose text ``seed:vec_id`` has the smallest sha256 (null ids last, equal ids
    by their vector).  ``vectors`` comes from ``whole_vectors`` with a width; repeated rows all count.  With fewer
    vectors than ``k`` there are as many centroids as vectors.
    """
    first = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = vectors.orderBy(first.asc_nulls_last(), "vector").limit(k).select("vector").collect()
    centroids = matrix([row.vector for row in start])
    if not len(centroids):
        return Clustering(centroids, [])
    for _ in range(rounds):
        counts, inertia, sums = _summarise(vectors, centroids)
        moved = np.array([[v // n for v in s] if n else c for n, s, c in zip(counts, sums, centroids.tolist(), strict=True)], np.int64)
        if (moved == centroids).all():
            return Clustering(centroids, inertia)
        centroids = moved
    return Clustering(centroids, _summarise(vectors, centroids)[1])


def assign_clusters(vectors: DataFrame, clustering: Clustering) -> DataFrame:
    """vec_id, cluster and the squared distance to its centroid, for each of ``vectors``."""
    centroids = clustering.centroids

    def assign(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            cluster, distance = nearest_centroids(matrix(batch["vector"], centroids.shape[1]), centroids)
            yield pd.DataFrame({"vec_id": batch["vec_id"].astype("Int64"), "cluster": cluster, "distance": distance})

    return vectors.select("vec_id", "vector").transform(small_batches).mapInPandas(assign, "vec_id long, cluster int, distance long")


def cluster_vectors(spark: SparkSession, rows: DataFrame, k: int = CLUSTERS, rounds: int = ROUNDS, scale: int = SCALE,
                    width: int = WIDTH) -> DataFrame:
    """Each of ``rows`` (vec_id, vector) that ``whole_vectors`` keeps, with its cluster.

    Returns vec_id, cluster, distance, cluster_inertia, inertia (squared distances summed over the cluster and over
    all) and centroid_sha256.  An empty table gives no rows; columns other than the two are ignored.
    """
    vectors = written_table(spark, whole_vectors(rows.select(F.col("vec_id").cast("long"), "vector"), scale, width), "centroids")
    clustering = fit_centroids(vectors, k, rounds)
    per_cluster = [F.array(*map(F.lit, values))[F.col("cluster")] if values else F.lit(None) for values in (clustering.inertia, clustering.digests())]
    return assign_clusters(vectors, clustering).select(
        "*", per_cluster[0].cast("long").alias("cluster_inertia"), F.lit(sum(clustering.inertia)).cast("long").alias("inertia"),
        per_cluster[1].cast("string").alias("centroid_sha256"))


def cluster_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Eight clusters of all embeddings that have 64 finite components."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return cluster_vectors(spark, rows.select("vec_id", F.col("embedding").alias("vector")))
