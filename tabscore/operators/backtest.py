"""Least-squares fits of many groups from additive sums: one pass over the rows, however many groups or folds."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabscore.functions.hashing import seeded_md5
from tabscore.operators.selection import PREFIX_CHARS


@dataclass
class FitSums:
    """Counts, sums and cross-products of features and label, which add up over disjoint sets of rows."""

    n: int
    x: np.ndarray
    y: float
    xx: np.ndarray
    xy: np.ndarray

    def __add__(self, other: FitSums) -> FitSums:
        return FitSums(self.n + other.n, self.x + other.x, self.y + other.y, self.xx + other.xx, self.xy + other.xy)

    def __sub__(self, other: FitSums) -> FitSums:
        return FitSums(self.n - other.n, self.x - other.x, self.y - other.y, self.xx - other.xx, self.xy - other.xy)

    def solve(self) -> tuple[float, np.ndarray]:
        """Intercept and weights of the least-squares fit; if it isn't unique, with the smallest squared weights."""
        mean = self.x / self.n
        weights, *_ = np.linalg.lstsq(self.xx / self.n - np.outer(mean, mean), self.xy / self.n - mean * self.y / self.n, rcond=1e-12)
        return float(self.y / self.n - mean @ weights), weights


def fit_sums(rows: DataFrame, group: str, features: list[str], label: str) -> dict:
    """The ``FitSums`` of each group's labelled rows; one row per group reaches the driver.

    The features should be scaled, so that the sums keep their precision.
    """
    p = len(features)
    x, y = [F.col(f).cast("double") for f in features], F.col(label).cast("double")
    pairs = [(i, j) for i in range(p) for j in range(i, p)]
    sums = [F.sum(y), *map(F.sum, x), *[F.sum(c * y) for c in x], *[F.sum(x[i] * x[j]) for i, j in pairs]]
    out = {}
    for row in rows.where(F.col(label).isNotNull()).groupBy(group).agg(F.count("*"), *sums).collect():
        values, xx = np.array(row[2:], float), np.empty((p, p))
        for (i, j), value in zip(pairs, values[1 + 2 * p:], strict=True):
            xx[i, j] = xx[j, i] = value
        out[row[0]] = FitSums(row[1], values[1:1 + p], values[0], xx, values[1 + p:1 + 2 * p])
    return out


def split_cutoffs(rows: DataFrame, group: str, key: str, seed: int = 42, share: float = 0.2) -> DataFrame:
    """Per group, the largest seeded MD5 among the ceil(share * n) keys whose MD5 sorts smallest.

    Counts keys per beginning of the hash and sorts only those that share the deciding beginning.
    """
    hashed = rows.select(group, seeded_md5(seed, key).alias("hash")).withColumn("begin", F.substring("hash", 1, PREFIX_CHARS))
    counts = hashed.groupBy(group, "begin").agg(F.count("*").alias("n"))
    by_group = Window.partitionBy(group)
    up_to = F.sum("n").over(by_group.orderBy("begin"))
    quota = F.ceil(F.sum("n").over(by_group) * F.lit(share) - 1e-9)
    deciding = (counts.select(group, "begin", "n", up_to.alias("up_to"), quota.alias("quota"))
                .where((F.col("up_to") >= F.col("quota")) & (F.col("up_to") - F.col("n") < F.col("quota")))
                .select(group, "begin", (F.col("quota") - F.col("up_to") + F.col("n")).cast("int").alias("still")))
    return (hashed.join(deciding, [group, "begin"]).groupBy(group)
            .agg(F.element_at(F.array_sort(F.collect_list("hash")), F.first("still")).alias("cutoff")))


def scaled(feature: str, mean: Column, scale: Column) -> Column:
    """A feature as the models take it: standardised and rounded to single precision."""
    return ((F.col(feature).cast("double") - mean) / scale).cast("float")
