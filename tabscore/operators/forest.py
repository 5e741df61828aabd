"""Regression forests that are grown, kept and applied on the executors.

The nodes of a deep forest grow in number with the training rows, so they never meet on the driver.  A tree's upper
levels are split by sums over all rows until its nodes have few enough rows for one task; from there tasks grow
the rest, each a part of one tree at a time.  Predictions bring blocks of rows to the parts they reach.
"""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from itertools import groupby
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from tabscore.functions.hashing import mix
from tabscore.session import small_batches, written_table

BINS = 32  # of a feature's values, between which trees split
ROWS_PER_TASK = 100_000  # of which a task grows a tree at most
BLOCK_ROWS = 4096  # that are scored together

#: A node of a tree: rows with ``bins[feature] <= cut`` go to ``child``, others to the node after it; a leaf has no child.
NODE = np.dtype([("feature", "u1"), ("cut", "u1"), ("child", "<i4"), ("value", "<f8")])
_PARTS = "tree int, part int, nodes binary, gains array<double>"
_TOP = -1  # the part that has a tree's upper levels
_POISSON = np.cumsum([math.exp(-1) / math.factorial(k) for k in range(16)])


class Scale(NamedTuple):
    """What trees need to know of all training rows; ``base`` is their mean label, a whole multiple of ``unit``.

    Residuals are counted in a unit so small that their sums are exact in any order.
    """

    n: int
    base: float
    unit: float
    edges: list[np.ndarray]


def fit_scale(train: DataFrame, features: list[str], label: str) -> Scale:
    """The scale of the labelled rows, which all trees over them can share."""
    x, y, steps = [F.col(f).cast("double") for f in features], F.col(label).cast("double"), [i / BINS for i in range(1, BINS)]
    rows = train.where(F.col(label).isNotNull())
    n, mean, low, high, *edges = rows.agg(F.count("*"), F.avg(y), F.min(y), F.max(y), *[F.percentile_approx(F.when(~F.isnan(c), c), steps) for c in x]).first()
    if not n:
        raise ValueError("no rows with a label to fit")
    unit = 2.0 ** (math.ceil(math.log2(max(high - low, 1e-300) * n)) - 50)
    return Scale(n, float(round(mean / unit) * unit if high > low else low), unit, [np.unique(np.array(e or [], float)) for e in edges])


def best_splits(sums: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node the feature and the last bin of its left child that reduce the squared error most, and the children's (count, sum).

    ``sums`` has counts and sums of residuals by node, feature and bin.  A node that no split improves keeps all
    its rows on the left, and both children have its sums.
    """
    n, s = np.cumsum(sums, axis=3)
    whole = np.stack([n[:, 0, -1], s[:, 0, -1]])
    with np.errstate(invalid="ignore", divide="ignore"):
        all_n, all_s = whole[:, :, None, None]
        gain = np.nan_to_num(s**2 / n + (all_s - s)**2 / (all_n - n) - all_s**2 / all_n, nan=0.0, posinf=0.0, neginf=0.0)
    gain[(n == 0) | (n == all_n)] = 0
    nodes, best = np.arange(len(gain)), gain.reshape(len(gain), -1).argmax(axis=1)
    feature, cut = np.divmod(best, gain.shape[2])
    left = np.stack([n[nodes, feature, cut], s[nodes, feature, cut]])
    split = gain[nodes, feature, cut] > 0
    children = np.stack([np.where(split, left, whole), np.where(split, whole - left, whole)], axis=2)
    return feature, np.where(split, cut, gain.shape[2]), children.reshape(2, -1)


def _bins(batch: pa.RecordBatch, edges: list[np.ndarray]) -> np.ndarray:
    """Bins by feature and row; the features are the last columns of ``batch``, and a missing value comes after all others."""
    columns = batch.columns[batch.num_columns - len(edges):]
    return np.stack([np.searchsorted(e, c.to_numpy(zero_copy_only=False).astype(float)) for e, c in zip(edges, columns, strict=True)]).astype(np.uint8)


def _times_drawn(ids: np.ndarray, seed: int, tree: int) -> np.ndarray:
    """How often a tree's bootstrap sample has each row, which depends on nothing but the row's id, the seed and the tree."""
    start = mix(np.array([(seed << 32) + tree + 1], np.int64).view(np.uint64))
    return np.searchsorted(_POISSON, (mix(ids.view(np.uint64) ^ start) >> np.uint64(11)) * 2.0**-53, "right")


def _record_batches(rows: Iterable[tuple], layout: pa.Schema, size: int = 1 << 20) -> Iterator[pa.RecordBatch]:
    """``rows``, whose last column is their longest, in batches of about ``size`` bytes."""
    waiting, length = [], 0
    for row in rows:
        waiting.append(row)
        length += len(row[-1])
        if length >= size:
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), layout, strict=True)], schema=layout)
            waiting, length = [], 0
    if waiting:
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*waiting), layout, strict=True)], schema=layout)


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for batch in batches:
        yield from zip(*(c.to_pylist() for c in batch.columns), strict=True)


def leaves(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """The number of the leaf that each row reaches."""
    at, on = np.zeros(bins.shape[1], np.int64), np.arange(bins.shape[1])
    while len(on := on[nodes["child"][at[on]] > 0]):
        node = nodes[at[on]]
        at[on] = node["child"] + (bins[node["feature"], on] > node["cut"])
    return at


def grow(bins: np.ndarray, times: np.ndarray, residuals: np.ndarray, depth: float, min_split: int) -> tuple[np.ndarray, np.ndarray]:
    """A tree over rows that count ``times``, level by level, and by how much each feature's splits reduce the squared error.

    Each feature keeps the rows in the order of their node and bin, so that a level takes a few passes over them.
    """
    order, node = np.argsort(bins, axis=1, kind="stable"), np.zeros(bins.shape[1], np.int64)
    sums, gains, levels, made = times * residuals, np.zeros(len(bins)), [], 1
    while len(node):
        rows, starts = order[0], np.flatnonzero(np.diff(node, prepend=-1))
        n, s = np.add.reduceat(times[rows], starts), np.add.reduceat(sums[rows], starts)
        level = np.zeros(len(starts), NODE)
        level["value"] = s / n
        levels.append(level)
        if len(levels) > depth:
            break
        sorted_bins = np.take_along_axis(bins, order, 1)
        place, feature = np.nonzero(((sorted_bins[:, 1:] != sorted_bins[:, :-1]) & (node[1:] == node[:-1])).T)
        if not len(place):
            break
        of = node[place]
        left_n = np.cumsum(times[order], axis=1)[feature, place] - (np.cumsum(n) - n)[of]
        left_s = np.cumsum(sums[order], axis=1)[feature, place] - (np.cumsum(s) - s)[of]
        whole = s**2 / n
        gain = left_s**2 / left_n + (s[of] - left_s)**2 / (n[of] - left_n) - whole[of]
        begin = np.flatnonzero(np.diff(of, prepend=-1))
        best = np.flatnonzero(gain == np.maximum.reduceat(gain, begin).repeat(np.diff(begin, append=len(of))))
        best = best[np.unique(of[best], return_index=True)[1]]
        best = best[(gain[best] > 1e-12 * whole[of[best]]) & (n[of[best]] >= min_split)]
        split = of[best]
        level["feature"][split], level["cut"][split] = feature[best], sorted_bins[feature[best], place[best]]
        level["child"][split] = made + 2 * np.arange(len(split))
        made += 2 * len(split)
        np.add.at(gains, feature[best], gain[best])

        goes_right = np.zeros(bins.shape[1], bool)
        goes_right[rows] = bins[level["feature"][node], rows] > level["cut"][node]
        on = level["child"][node] > 0
        order, parent = order[:, on], (np.cumsum(level["child"] > 0) - 1)[node[on]]
        if not len(parent):
            break
        right, starts = goes_right[order], np.flatnonzero(np.diff(parent, prepend=-1))
        n_right = np.add.reduceat(right[0].astype(np.int64), starts)
        middle = (np.append(starts[1:], len(parent)) - n_right)[parent]
        rights, places = np.cumsum(right, axis=1) - (np.cumsum(n_right) - n_right)[parent], np.arange(len(parent))
        moved = np.empty_like(order)
        np.put_along_axis(moved, np.where(right, middle + rights - 1, places - rights), order, 1)
        order, node = moved, 2 * parent + (places >= middle)
    return np.concatenate(levels), gains


@dataclass
class Forest:
    """Fitted trees, whose mean is the prediction.

    ``parts`` has their nodes, a row for each part of a tree; values are differences from ``base``.  ``tops`` are the upper
    levels of trees that have several parts.
    """

    n_trees: int
    base: float
    features: list[str]
    edges: list[list[float]]
    parts: DataFrame
    tops: dict[int, np.ndarray]

    def save(self, path: str) -> None:
        self.parts.write.mode("overwrite").option("compression", "zstd").parquet(f"{path}/trees")
        self.parts.sparkSession.createDataFrame([(self.n_trees, self.base, self.features, self.edges)],
                                                "n_trees int, base double, features array<string>, edges array<array<double>>") \
            .coalesce(1).write.mode("overwrite").parquet(f"{path}/forest")

    @classmethod
    def load(cls, path: str) -> Forest:
        spark = SparkSession.getActiveSession()
        d = spark.read.parquet(f"{path}/forest").first()
        parts = spark.read.schema(_PARTS).parquet(f"{path}/trees")
        tops = {r["tree"]: np.frombuffer(r["nodes"], NODE) for r in parts.where(F.col("part") == _TOP).collect()}
        return cls(d["n_trees"], d["base"], list(d["features"]), [list(e) for e in d["edges"]], parts, tops)

    def importances(self) -> np.ndarray:
        """By how much each feature's splits reduce the squared error, as the mean of its share in each tree."""
        by_tree = self.parts.select("tree", F.posexplode("gains")).groupBy("tree", "pos").agg(F.sum("col").alias("gain"))
        whole = by_tree.groupBy("tree").agg(F.sum("gain").alias("whole")).where("whole > 0")
        shares = {r["pos"]: r["share"] for r in by_tree.join(whole, "tree").groupBy("pos").agg(F.sum(F.col("gain") / F.col("whole")).alias("share")).collect()}
        found = np.array([shares.get(j, 0.0) for j in range(len(self.features))])
        return found / max(found.sum(), 1e-300)

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """Adds ``out`` to ``df``.  Each block of rows visits every tree, and its predictions meet again in the block."""
        own, edges, n_trees, base, tops = df.drop(out), [np.array(e, float) for e in self.edges], self.n_trees, self.base, self.tops
        tasks, kept = 2 * df.sparkSession.sparkContext.defaultParallelism, len(own.columns)
        layout = pa.schema([("tree", pa.int32()), ("part", pa.int32()), ("block", pa.int64()), ("places", pa.binary()), ("data", pa.binary())])
        schema = "tree int, part int, block long, places binary, data binary"

        def send(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            block = TaskContext.get().partitionId() << 32
            for batch in batches:
                for start in range(0, batch.num_rows, BLOCK_ROWS):
                    rows = batch.slice(start, BLOCK_ROWS)
                    whole = pa.RecordBatch.from_arrays(rows.columns[:kept], schema=pa.schema(list(rows.schema)[:kept]))
                    stream = pa.BufferOutputStream()
                    with pa.ipc.new_stream(stream, whole.schema) as writer:
                        writer.write_batch(whole)
                    yield -1 - block % tasks, 0, block, None, stream.getvalue().to_pybytes()
                    bins = _bins(rows, edges)
                    for tree in range(n_trees):
                        if tree not in tops:
                            yield tree, 0, block, None, bins.tobytes()
                            continue
                        part = leaves(tops[tree], bins)
                        for k in np.unique(part).tolist():
                            places = np.flatnonzero(part == k)
                            yield tree, k, block, places.astype(np.int32).tobytes(), bins[:, places].tobytes()
                    block += 1

        def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            here, nodes = None, None
            for tree, part, block, places, data in _rows(batches):
                if block < 0:
                    here, nodes = (tree, part), np.frombuffer(data, NODE)
                    continue
                if tree >= 0:
                    bins = np.frombuffer(data, np.uint8).reshape(len(edges), -1)
                    # a tree whose sample was empty has no nodes
                    data = (nodes["value"][leaves(nodes, bins)] if here == (tree, part) else np.zeros(bins.shape[1])).tobytes()
                yield tree, part, block, places, data

        def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, of_block in groupby(_rows(batches), lambda row: row[2]):
                rows = pa.ipc.open_stream(next(of_block)[4]).read_next_batch()
                total = np.zeros(rows.num_rows)
                for _, _, _, places, data in of_block:
                    total[slice(None) if places is None else np.frombuffer(places, np.int32)] += np.frombuffer(data)
                yield pa.RecordBatch.from_arrays([*rows.columns, pa.array(base + total / n_trees)], names=[*rows.schema.names, out])

        sent = own.select("*", *[df[f].cast("double").alias(f"feature {j} of the forest") for j, f in enumerate(self.features)]).transform(small_batches).mapInArrow(lambda batches: _record_batches(send(batches), layout), schema)
        trees = self.parts.where(F.col("part") != _TOP).select("tree", "part", F.lit(-1).cast("long").alias("block"), F.lit(None).cast("binary").alias("places"), F.col("nodes").alias("data"))
        asked = sent.union(trees).repartitionById(tasks, F.pmod(F.col("tree") + F.col("part"), F.lit(tasks)).cast("int")).sortWithinPartitions("tree", "part", "block").mapInArrow(lambda batches: _record_batches(ask(batches), layout), schema)
        return asked.repartition(tasks, "block").sortWithinPartitions("block", "tree", "part").mapInArrow(gather, StructType([*own.schema.fields, StructField(out, DoubleType())]))


@dataclass(frozen=True)
class RandomForest:
    """Settings of a forest of bootstrapped regression trees that may split by any feature; without ``max_depth``, trees grow while a split helps."""

    n_trees: int
    max_depth: int | None
    min_split: int
    seed: int = 42
    rows_per_task: int = ROWS_PER_TASK

    def fit(self, train: DataFrame, features: list[str], label: str, key: str | None = None, scale: Scale | None = None) -> Forest:
        """Trees over the labelled rows, whose ``scale`` may be known already.

        A row's draws depend on its ``key``, or else on its values, not on partitioning.
        """
        x, y = [F.col(f).cast("double") for f in features], F.col(label).cast("double")
        rows = train.where(F.col(label).isNotNull())
        scale, spark = scale or fit_scale(train, features, label), train.sparkSession
        data = rows.select(F.xxhash64(*([key] if key else [*features, label])).alias("id"), y.alias("y"), *[c.alias(f"x{j}") for j, c in enumerate(x)]).transform(small_batches)
        tops, ended, gains = self._tops(data, scale) if scale.n > self.rows_per_task and self.max_depth != 0 else ({}, {}, {})
        seed, n_trees, min_split = self.seed, self.n_trees, self.min_split
        depth = math.inf if self.max_depth is None else self.max_depth
        layout = pa.schema([("tree", pa.int32()), ("part", pa.int32()), *[(c, pa.binary()) for c in ("times", "residuals", "bins")]])

        def draw(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
            for batch in batches:
                ids, residuals, bins = batch.column(0).to_numpy(), _residuals(batch, scale), _bins(batch, scale.edges)
                for tree in range(n_trees):
                    times = _times_drawn(ids, seed, tree)
                    part = leaves(tops[tree][0], bins) if tree in tops else np.zeros(len(ids), np.int64)
                    for k in np.unique(part[times > 0]).tolist():
                        if (tree, k) not in ended:
                            own = np.flatnonzero((times > 0) & (part == k))
                            yield tree, k, times[own].astype(np.uint8).tobytes(), residuals[own].tobytes(), bins[:, own].T.tobytes()

        def fit_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for (tree, part), rows in groupby(_rows(batches), lambda row: row[:2]):
                times, residuals, bins = (b"".join(c) for c in list(zip(*rows))[2:])
                level = tops[tree][1][part] if tree in tops else 0
                nodes, gain = grow(np.ascontiguousarray(np.frombuffer(bins, np.uint8).reshape(-1, len(scale.edges)).T), np.frombuffer(times, np.uint8).astype(float),
                                   np.frombuffer(residuals), depth - level, min_split)
                nodes["value"] *= scale.unit
                yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([part], pa.int32()), pa.array([nodes.tobytes()]), pa.array([gain.tolist()])],
                                                 ["tree", "part", "nodes", "gains"])

        tasks = 2 * spark.sparkContext.defaultParallelism
        parts = (data.mapInArrow(lambda batches: _record_batches(draw(batches), layout), "tree int, part int, times binary, residuals binary, bins binary")
                 .repartitionById(tasks, F.pmod(F.col("tree") + F.col("part"), F.lit(tasks)).cast("int")).sortWithinPartitions("tree", "part").mapInArrow(fit_parts, _PARTS))
        if tops:
            upper = [(tree, _TOP, bytearray(nodes.tobytes()), gains[tree].tolist()) for tree, (nodes, _) in tops.items()]
            upper += [(tree, part, bytearray(np.array([(0, 0, 0, value)], NODE).tobytes()), []) for (tree, part), value in ended.items()]
            parts = parts.union(spark.createDataFrame(upper, _PARTS))
        return Forest(n_trees, scale.base, list(features), [e.tolist() for e in scale.edges], written_table(spark, parts, "forest"),
                      {tree: nodes for tree, (nodes, _) in tops.items()})

    def _tops(self, data: DataFrame, scale: Scale) -> tuple[dict, dict, dict]:
        """Splits nodes of over ``rows_per_task`` rows, a level of all trees at a time.

        Returns each tree's upper nodes with their levels, the values of those leaves that stay as they are although they are large, and
        the gains by feature.  Only as many nodes reach the driver as there are times ``rows_per_task`` rows.
        """
        p, seed, most = len(scale.edges), self.seed, max(self.rows_per_task, self.min_split)
        tops = {tree: (np.zeros(1, NODE), [0]) for tree in range(self.n_trees)}
        ended, gains, waiting = {}, {tree: np.zeros(p) for tree in tops}, {tree: [0] for tree in tops}
        shape = (2, 1, p, BINS + 1)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            found = [(b.column(0).to_numpy(), _residuals(b, scale), _bins(b, scale.edges)) for b in batches]
            if not found:
                return
            ids, residuals, bins = (np.concatenate(c, axis=-1) for c in zip(*found))
            for tree, open_nodes in waiting.items():
                times, at = _times_drawn(ids, seed, tree), leaves(tops[tree][0], bins)
                for node in open_nodes:
                    own = np.flatnonzero((at == node) & (times > 0))
                    places, n = (bins[:, own] + np.arange(p)[:, None] * (BINS + 1)).ravel(), np.tile(times[own].astype(float), p)
                    sums = np.stack([np.bincount(places, n, p * (BINS + 1)), np.bincount(places, n * np.tile(residuals[own], p), p * (BINS + 1))])
                    yield pa.RecordBatch.from_arrays([pa.array([tree], pa.int32()), pa.array([node], pa.int32()), pa.array([sums.tobytes()])], ["tree", "node", "sums"])

        def choose(table: pa.Table) -> pa.Table:
            feature, cut, children = best_splits(sum(np.frombuffer(s.as_py()).reshape(shape) for s in table.column("sums")))
            return pa.table({"tree": table.column("tree")[:1], "node": table.column("node")[:1], "feature": pa.array(feature, pa.int32()),
                             "cut": pa.array(cut, pa.int32()), "children": pa.array([children.ravel().tolist()])})

        level = 0
        while waiting:
            level += 1
            found = (data.mapInArrow(add_up, "tree int, node int, sums binary").groupBy("tree", "node")
                     .applyInArrow(choose, "tree int, node int, feature int, cut int, children array<double>").collect())
            waiting = {}
            for tree, node, feature, cut, (left_n, right_n, left_s, right_s) in sorted(found):
                nodes, levels = tops[tree]
                if cut > BINS:
                    ended[tree, node] = left_s / max(left_n, 1) * scale.unit
                    continue
                nodes[node] = (feature, cut, len(nodes), 0)
                gains[tree][feature] += left_s**2 / left_n + right_s**2 / right_n - (left_s + right_s)**2 / (left_n + right_n)
                for child, n, s in ((len(nodes), left_n, left_s), (len(nodes) + 1, right_n, right_s)):
                    if level == self.max_depth:
                        ended[tree, child] = s / n * scale.unit
                    elif n > most:
                        waiting.setdefault(tree, []).append(child)
                tops[tree] = np.append(nodes, np.zeros(2, NODE)), [*levels, level, level]
        return tops, ended, gains


def _residuals(batch: pa.RecordBatch, scale: Scale) -> np.ndarray:
    return np.round((batch.column(1).to_numpy() - scale.base) / scale.unit)
