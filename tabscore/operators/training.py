"""Regression training: exact least squares from one aggregate, forests and boosted trees.

Least squares reads the data twice (means, then centred cross-products), summed on the executors;
only the small p x p system reaches the driver.  Forests grow and stay on the executors; boosting is
one job whose tasks keep their rows from round to round and only exchange sums.
"""

from __future__ import annotations

import base64
import hashlib
import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import BarrierTaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.hashing import row_fingerprint
from tabscore.operators.forest import BINS, ROWS_PER_TASK, Forest, RandomForest, Scale, best_splits, fit_scale
from tabscore.operators.scoring import LinearModel


def least_squares(df: DataFrame, features: list[str], label: str) -> LinearModel:
    """Ordinary least squares with an intercept, unregularised; the minimum-norm solution if not unique.

    Two aggregate passes: the means, then the cross-products of the centred features and label,
    so large feature means do not cost precision.  Solving on centred data leaves the intercept
    out of the norm, as a solver that centres X and y before solving does.
    """
    p = len(features)
    rows = df.where(F.col(label).isNotNull())
    x = [F.col(f).cast("double") for f in features]
    y = F.col(label).cast("double")
    first = rows.agg(F.count(F.lit(1)).alias("n"), F.avg(y).alias("my"),
                     *[F.avg(x[i]).alias(f"mx{i}") for i in range(p)]).first()
    n = first["n"]
    if not n:
        raise ValueError("no rows with a label to fit")
    mx = np.array([first[f"mx{i}"] for i in range(p)], dtype=float)
    my = float(first["my"])
    cx = [x[i] - F.lit(float(mx[i])) for i in range(p)]
    cy = y - F.lit(my)
    second = rows.agg(*[F.avg(cx[i] * cy).alias(f"xy{i}") for i in range(p)],
                      *[F.avg(cx[i] * cx[j]).alias(f"xx{i}_{j}") for i in range(p) for j in range(i, p)]).first()
    cov = np.empty((p, p))
    for i in range(p):
        for j in range(i, p):
            cov[i, j] = cov[j, i] = second[f"xx{i}_{j}"]
    cxy = np.array([second[f"xy{i}"] for i in range(p)])
    beta, *_ = np.linalg.lstsq(cov, cxy, rcond=1e-12)
    intercept = my - float(mx @ beta)
    return LinearModel(float(intercept), tuple(float(b) for b in beta), tuple(features))


@dataclass(frozen=True)
class ForestConfig:
    n_trees: int
    max_depth: int | None
    min_split: int


FOREST_CONFIGS = (ForestConfig(100, 10, 5), ForestConfig(200, 15, 10), ForestConfig(150, None, 2))


def random_forest(config: ForestConfig, seed: int = 42) -> RandomForest:
    return RandomForest(config.n_trees, config.max_depth, config.min_split, seed)


def fit_predict(estimator: RandomForest, train: DataFrame, data: DataFrame, features: list[str], label: str,
                key: str | None = None, scale: Scale | None = None) -> tuple[Forest, DataFrame]:
    """Fits on ``train`` and returns (model, ``data`` with a ``prediction`` column)."""
    model = estimator.fit(train, features, label, key, scale)
    return model, model.transform(data)


def importances(model: Forest, features: list[str]) -> list[tuple[str, float]]:
    """Impurity-based importances (non-negative, summing to 1) by feature name."""
    return list(zip(features, map(float, model.importances()), strict=True))


def prediction_column(model: LinearModel) -> Column:
    return model.score()


class Tree(NamedTuple):
    """A complete binary tree, level by level: rows with ``features[i] <= thresholds[i]`` go from node i to 2i + 1, others to 2i + 2.

    ``values`` are those of the lowest level.
    """

    features: list[int]
    thresholds: list[float]
    values: list[float]


@dataclass
class BoostedTrees:
    """Squared-error gradient boosting: the training mean plus ``rate`` times each tree's prediction."""

    base: float
    rate: float
    trees: list[Tree]
    features: list[str]

    def save(self, path: str) -> None:
        """Writes the ensemble as one row."""
        spark = SparkSession.getActiveSession()
        spark.createDataFrame([(self.base, self.rate, self.features, [tuple(t) for t in self.trees])], "base double, rate double, features array<string>, "
                              "trees array<struct<features: array<int>, thresholds: array<double>, values: array<double>>>") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/description")

    @classmethod
    def load(cls, path: str) -> "BoostedTrees":
        d = SparkSession.getActiveSession().read.parquet(f"{path}/description").first()
        return cls(d["base"], d["rate"], [Tree(*t) for t in d["trees"]], list(d["features"]))

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Adds ``out`` to ``df``, in one pass for all trees."""
        base, rate, trees = self.base, self.rate, [tuple(map(np.array, t)) for t in self.trees]

        @F.pandas_udf("double")
        def predict(*columns: pd.Series) -> pd.Series:
            x = np.column_stack(columns).astype(float)
            rows, total = np.arange(len(x)), np.full(len(x), base)
            for features, thresholds, values in trees:
                node = np.zeros(len(x), np.int64)
                while len(node) and node[0] < len(features):
                    node = 2 * node + 2 - (x[rows, features[node]] <= thresholds[node])
                total += rate * values[node - len(features)]
            return pd.Series(total)

        return df.withColumn(out, predict(*[F.col(f).cast("double") for f in self.features]))


def boosted_trees(train: DataFrame, features: list[str], label: str, key: str | None = None, n_trees: int = 100,
                  rate: float = 0.1, depth: int = 5, subsample: float = 0.8, seed: int = 42,
                  rows_per_task: int = ROWS_PER_TASK, scale: Scale | None = None) -> BoostedTrees:
    """Fits squared-error boosting with depth-limited regression trees.

    Starts from the training mean; each round fits a tree to the current residuals of a seeded
    ``subsample`` of the rows and adds ``rate`` times its prediction, so every tree, the first
    included, is shrunk.  A row's draw in each round is a hash of the seed, the round and the
    row's ``key`` (or its values), so it does not depend on partitioning.

    All rounds are one job.  Its tasks share the rows and run side by side; for each level of a tree they
    add up their sums of residuals by node, feature and bin, and all take the same splits from the total.
    """
    spark, p = train.sparkSession, len(features)
    x, y = [F.col(f).cast("double") for f in features], F.col(label).cast("double")
    rows = train.where(F.col(label).isNotNull())
    n, base, unit, edges = scale or fit_scale(train, features, label)
    tasks = max(1, min(-(-n // rows_per_task), spark.sparkContext.defaultParallelism))

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = pa.Table.from_batches(batches, schema=layout)
        keys = [k.encode() for k in own.column("key").to_pylist()]
        values = [own.column(f"x{j}").to_pandas().to_numpy(float) for j in range(p)]
        bins = np.column_stack([np.searchsorted(e, v) for e, v in zip(edges, values, strict=True)])
        target = own.column("y").to_numpy()
        places, found, trees = bins + np.arange(p) * (BINS + 1), np.full(len(target), base), []
        context = BarrierTaskContext.get() if tasks > 1 else None

        def total(sums: np.ndarray) -> np.ndarray:
            if context is None:
                return sums
            parts = context.allGather(base64.b64encode(sums.tobytes()).decode())
            return sum(np.frombuffer(base64.b64decode(part)).reshape(sums.shape) for part in parts)

        for m in range(n_trees):
            begin = hashlib.md5(f"{seed}:{m}:".encode())
            draws = []
            for k in keys:
                h = begin.copy()
                h.update(k)
                draws.append(h.digest()[:4])
            drawn = np.flatnonzero((np.frombuffer(b"".join(draws), ">u4") + 0.5) / 2**32 < subsample)
            residual, own_places = np.round((target - found) / unit)[drawn].repeat(p), places[drawn]
            node, tree = np.zeros(len(target), np.int64), Tree([], [], [])
            for level in range(depth):
                at = (node[drawn, None] * (p * (BINS + 1)) + own_places).ravel()
                size = 2**level * p * (BINS + 1)
                sums = np.stack([np.bincount(at, minlength=size).astype(float), np.bincount(at, residual, size)])
                feature, cut, children = best_splits(total(sums.reshape(2, 2**level, p, BINS + 1)))
                tree.features.extend(feature.tolist())
                tree.thresholds.extend(float(edges[f][c]) if c < len(edges[f]) else math.inf for f, c in zip(feature, cut, strict=True))
                node = 2 * node + (bins[np.arange(len(node)), feature[node]] > cut[node])
            leaf = children[1] / np.maximum(children[0], 1) * unit
            tree.values.extend(leaf.tolist())
            found += rate * leaf[node]
            trees.append(tree)
        if context is None or context.partitionId() == 0:
            kinds = (pa.int32(), pa.float64(), pa.float64())
            yield pa.RecordBatch.from_arrays([pa.array([t[i] for t in trees], pa.list_(kind)) for i, kind in enumerate(kinds)], list(Tree._fields))

    identity = F.col(key).cast("string") if key else row_fingerprint([*features, label])
    data = rows.select(identity.alias("key"), y.alias("y"), *[c.alias(f"x{j}") for j, c in enumerate(x)]).where("key is not null")
    layout = pa.schema([("key", pa.string()), ("y", pa.float64()), *[(f"x{j}", pa.float64()) for j in range(p)]])
    fitted = data.repartition(tasks).mapInArrow(fit, "features array<int>, thresholds array<double>, values array<double>", barrier=tasks > 1)
    return BoostedTrees(base, rate, [Tree(*map(list, t)) for t in fitted.collect()], list(features))
