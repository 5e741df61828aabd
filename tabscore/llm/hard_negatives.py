"""Hard negatives: rows of another label that score nearly as well with an anchor as its positives do.

Every row stores its angles to a few reference directions.  The angle between two vectors lies between the
difference and the sum of their angles to any direction, which gives an interval for their cosine and, times
the norms, for their score.  Rows are grouped by their nearest direction and sorted by the angle to it, so the
rows whose interval can meet an anchor's window of scores lie next to each other; only these are scored, in
whole numbers.  All bounds are widened by more than rounding can move them.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from decimal import Decimal

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.text import small_batches
from tabscore.llm.vectors import matrix, whole_vectors
from tabscore.session import written_table

SCALE = 256
DIRECTIONS = 32
#: What one task holds at most, give or take the luck of hashing: rows of a group, and anchors.
ROWS_AT_ONCE = 8_192
ANCHORS_AT_ONCE = 8_192
_TILE = 64
_SLACK = 1e-6
_ANY = 2**62
_ROW = "vec_id long, label long, vector binary, norm double, angles array<double>, cell int"
_WINDOWS = "numbers array<int>, lows array<long>, highs array<long>"


def _directions(rows: DataFrame, number: int) -> np.ndarray:
    """Unit vectors along a few rows, chosen by hash; never more than ``number`` reach the driver."""
    some = rows.orderBy(F.xxhash64("vec_id"), "vec_id").limit(number).select("vector").collect()
    x = matrix([row.vector for row in some]).astype(float)
    norms = np.linalg.norm(x, axis=1)
    return x[norms > 0] / norms[norms > 0, None] if norms.any() else np.zeros((1, x.shape[1]))


def _described(rows: DataFrame, directions: np.ndarray) -> DataFrame:
    """``rows`` with their norm, their angle to every direction, and the number of the nearest (``cell``)."""
    def describe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = matrix(batch["vector"], directions.shape[1]).astype(float)
            norm = np.linalg.norm(x, axis=1)
            padded = np.pad(directions, ((0, 0), (0, x.shape[1] - directions.shape[1])))
            angles = np.arccos(np.clip(x @ padded.T / np.maximum(norm, 1e-300)[:, None], -1, 1))
            yield batch.assign(norm=norm, angles=list(angles), cell=angles.argmin(axis=1))

    return rows.transform(small_batches).mapInPandas(describe, _ROW)


@dataclass
class Cells:
    """For each cell that has rows: its number, how many blocks they fill, and the ranges of norms and angles."""

    numbers: np.ndarray
    blocks: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray
    least: np.ndarray
    most: np.ndarray


def _summarise(rows: DataFrame, directions: int) -> Cells:
    ranges = [f(F.get("angles", F.lit(i))) for i in range(directions) for f in (F.min, F.max)]
    found = rows.groupBy("cell").agg(F.count("*"), F.min("norm"), F.max("norm"), *ranges).collect()  # a row per direction
    table = np.array([row[1:] for row in found], float)
    blocks = np.ceil(table[:, 0] / ROWS_AT_ONCE).astype(int)
    return Cells(np.array([row.cell for row in found]), blocks, table[:, 1], table[:, 2], table[:, 3::2], table[:, 4::2])


def _reach(least: np.ndarray, norms: np.ndarray, shortest: float, longest: float) -> np.ndarray:
    """The widest angle at which a vector of such a length can still score ``least``; below 0 if none can."""
    size = norms * np.where(least > 0, longest, shortest)
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where(size > 0, (least - 1) / size, np.where(least > 0, np.inf, -np.inf))
    return np.where(cosine > 1 + _SLACK, -1.0, np.arccos(np.clip(cosine, -1, 1)) + _SLACK)


def _nearness(most: np.ndarray, norms: np.ndarray, shortest: float) -> np.ndarray:
    """The angle below which every such vector scores more than ``most``."""
    size = norms * shortest
    with np.errstate(divide="ignore", invalid="ignore"):
        cosine = np.where((size > 0) & (most >= 0), (most + 1) / size, np.inf)
    return np.where(cosine < 1, np.arccos(np.clip(cosine, -1, 1)) - _SLACK, 0.0)


def _visits(asked: DataFrame, cells: Cells, own_cell: bool | None) -> DataFrame:
    """``asked`` once for each block of each cell that can hold a row in one of its windows."""
    def visit(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            low, norm, angles = batch["lows"].map(min).to_numpy(float), batch["norm"].to_numpy(), np.stack(batch["angles"])
            for c, number in enumerate(cells.numbers):
                apart = np.maximum(angles - cells.most[c], cells.least[c] - angles).max(axis=1)
                wanted = apart <= _reach(low, norm, cells.shortest[c], cells.longest[c]) + _SLACK
                if own_cell is not None:
                    wanted &= (batch["cell"].to_numpy() == number) == own_cell
                for block in range(cells.blocks[c]) if wanted.any() else ():
                    yield batch[wanted].assign(visited=number, block=block)

    return asked.transform(small_batches).mapInPandas(visit, f"{_ROW}, {_WINDOWS}, visited int, block int")


def _solver(k: int, same_label: bool):
    def solve(asked: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        """The ``k`` best of ``rows``, which share a cell, in each window of each anchor."""
        found: list[tuple] = []
        if len(asked) and len(rows):
            cell, angles = rows["cell"].iloc[0], np.stack(rows["angles"])
            order = np.argsort(angles[:, cell], kind="stable")
            rows, angle, norms = rows.iloc[order], angles[order, cell], rows["norm"].to_numpy()
            own, own_angles = asked["norm"].to_numpy(), np.stack(asked["angles"])
            reach = _reach(asked["lows"].map(min).to_numpy(float), own, norms.min(), norms.max()) + _SLACK
            inner = _nearness(asked["highs"].map(max).to_numpy(float), own, norms.min())
            apart = np.maximum(own_angles - angles.max(axis=0), angles.min(axis=0) - own_angles).max(axis=1)
            near = own_angles[:, cell]
            first = np.searchsorted(angle, np.maximum(near - reach, inner - near - _SLACK))
            last = np.searchsorted(angle, near + reach, "right")
            todo = np.flatnonzero((apart <= reach) & (first < last))
            todo = todo[np.argsort(near[todo], kind="stable")]  # a tile's windows lie close together
            width = max(max(map(len, column)) // 4 for column in (rows["vector"], asked["vector"]))
            kind = np.float64 if own.max() * norms.max() < 2**52 else np.int64  # both exact, the former faster
            x, y = matrix(rows["vector"], width).astype(kind), matrix(asked["vector"], width).astype(kind)
            ids, labels = rows["vec_id"].to_numpy(), rows["label"].to_numpy()
            anchors = list(zip(asked["vec_id"], asked["label"], asked["numbers"], asked["lows"], asked["highs"], strict=True))
            for begin in range(0, len(todo), _TILE):
                tile = todo[begin:begin + _TILE]
                part = slice(first[tile].min(), last[tile].max())
                for i, scores in zip(tile, y[tile] @ x[part].T, strict=True):
                    anchor, label, *windows = anchors[i]
                    fits = ((labels[part] == label) == same_label) & (ids[part] != anchor)
                    for number, low, high in zip(*windows, strict=True):
                        good = np.flatnonzero(fits & (scores >= low) & (scores <= high))
                        if len(good) > k:
                            good = good[scores[good] >= np.partition(scores[good], -k)[-k]]
                        best = good[np.lexsort((ids[part][good], -scores[good]))][:k]
                        found += [(anchor, number, ids[part][j], int(scores[j])) for j in best]
        return pd.DataFrame(found, columns=["anchor_id", "number", "vec_id", "score"])

    return solve


def _top(found: DataFrame, k: int) -> DataFrame:
    order = Window.partitionBy("anchor_id", "number").orderBy(F.desc("score"), "vec_id")
    return found.select("anchor_id", "number", "vec_id", "score", F.row_number().over(order).alias("rank")).filter(F.col("rank") <= k)


def best_in_windows(asked: DataFrame, n_asked: int, rows: DataFrame, cells: Cells, k: int, same_label: bool,
                    own_cell: bool | None = None) -> DataFrame:
    """The ``k`` rows that score best in each of the windows (numbers, lows, highs) of each anchor in ``asked``.

    Only rows of the anchor's label count, or only others.  Looks at the anchor's own cell, at the other
    cells, or at all.  Returns anchor_id, number (of the window), vec_id, score and rank.
    """
    parts = max(1, -(-n_asked // ANCHORS_AT_ONCE))
    blocks = np.ones(max(cells.numbers) + 1, int)
    blocks[cells.numbers] = cells.blocks
    visits = _visits(asked, cells, own_cell).withColumn("part", F.pmod(F.hash("vec_id"), F.lit(parts)))
    block = F.pmod(F.hash("vec_id"), F.array(*map(F.lit, blocks.tolist()))[F.col("cell")])
    dealt = rows.withColumn("block", block).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    found = (visits.groupBy("visited", "block", "part").cogroup(dealt.groupBy("cell", "block", "part"))
             .applyInPandas(_solver(k, same_label), "anchor_id long, number int, vec_id long, score long"))
    return _top(found, k)


def _with_windows(anchors: DataFrame, windows: DataFrame) -> DataFrame:
    """``anchors`` that have rows (anchor_id, number, low, high) in ``windows``, with all of them."""
    lists = windows.groupBy("anchor_id").agg(F.sort_array(F.collect_list(F.struct("number", "low", "high"))).alias("w"))
    return anchors.join(lists, F.col("vec_id") == F.col("anchor_id")).select(
        *anchors.columns, F.col("w.number").alias("numbers"), F.col("w.low").alias("lows"), F.col("w.high").alias("highs"))


def mine_hard_negatives(spark: SparkSession, rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3,
                        low: int = 50, high: int = 95, scale: int = SCALE) -> DataFrame:
    """For each anchor and each of its positives, the best-scoring rows of other labels in the positive's window.

    ``rows`` has vec_id, label and vector; ``is_anchor`` is a condition on vec_id or label.  Scores are inner products
    of floor(scale * x); higher ones come first, ties by smaller vec_id.  An anchor's positives are its best
    ``positives`` other rows of the same label.  A negative scores from ``low`` to ``high`` percent of the positive; the
    first ``negatives`` count, or all if there are fewer.  Returns anchor_id, positive_id, rank, negative_id,
    positive_score and negative_score.

    Rows with a null id or label, or a vector that ``whole_vectors`` leaves out, take no part.  Of rows that
    share an id, the one with the smallest label, then vector, counts.  Shorter vectors are filled up with
    zeros.  Other columns are ignored, and a table without anchors gives no rows.
    """
    whole = whole_vectors(rows.select(F.col("vec_id").cast("long"), F.col("label").cast("long"), "vector").dropna(subset=["vec_id", "label"]), scale)
    directions = _directions(whole, DIRECTIONS)
    single = whole.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    described = written_table(spark, _described(single, directions), "hard-negatives")
    anchors = described.filter(is_anchor)
    n_anchors = anchors.count()
    if not n_anchors:
        return spark.createDataFrame([], "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long")
    cells = _summarise(described, len(directions))

    def best_positives(least: DataFrame, own_cell: bool) -> DataFrame:
        windows = least.select("anchor_id", F.lit(0).alias("number"), "low", F.lit(_ANY).alias("high"))
        return best_in_windows(_with_windows(anchors, windows), n_anchors, described, cells, positives, True, own_cell)

    # the own cell first: its best scores are what others have to reach
    close = written_table(spark, best_positives(anchors.select(F.col("vec_id").alias("anchor_id"), F.lit(-_ANY).alias("low")), True), "hard-negatives")
    least = close.groupBy("anchor_id").agg(F.when(F.count("*") >= positives, F.min("score")).alias("low"))
    least = anchors.select(F.col("vec_id").alias("anchor_id")).join(least, "anchor_id", "left").fillna(-_ANY, "low")
    chosen = written_table(spark, _top(close.drop("rank").union(best_positives(least, False).drop("rank")), positives), "hard-negatives")

    percent = F.col("score").cast("decimal(20,0)") * F.lit(Decimal("0.01"))
    windows = chosen.select("anchor_id", F.col("rank").alias("number"), F.ceil(percent * low).cast("long").alias("low"),
                            F.floor(percent * high).cast("long").alias("high")).filter("low <= high")
    found = best_in_windows(_with_windows(anchors, windows), n_anchors, described, cells, negatives, False)
    pairs = chosen.select("anchor_id", F.col("rank").alias("number"), F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(pairs, ["anchor_id", "number"]).select(
        "anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score"))
