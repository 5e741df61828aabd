"""Exact top-k search by inner product as a Voronoi join.

Queries form cells around pivots.  A summary of each cell, its pivot and its radius, bounds the score
of any vector against any of its queries from both sides: the k-th best lower bound over all data is a
score that every query of the cell reaches, and a vector whose upper bound is below it isn't needed
there.  The others are copied to the cell, where its queries are answered.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.text import small_batches
from tabscore.session import written_table

SCALE = 256
QUERIES_PER_CELL = 512
#: Pivots are sent to all tasks, so their number has a bound; cells then grow and are dealt to blocks.
MAX_CELLS = 1_024
VECTORS_PER_BLOCK = 20_000


def _matrix(column: pd.Series, width: int) -> np.ndarray:
    out = np.zeros((len(column), width))
    for i, values in enumerate(column):
        out[i, :len(values)] = values
    return out


def whole_components(vector: Column) -> Column:
    """floor(256 x) of each component, or null if a component isn't a finite number."""
    good = F.forall(vector, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x.cast("double")) < float("inf")), F.lit(False)))
    return F.when(good, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE)))


def _distinct(rows: DataFrame, most: int) -> DataFrame:
    """Each distinct vector with its ``most`` smallest ids."""
    def few(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:  # so that a vector with very many ids sends a few from each batch
            batch = batch.assign(key=[np.asarray(v, "<i8").tobytes() for v in batch["vector"]]).drop_duplicates(["key", "vec_id"])
            yield batch.sort_values("vec_id").groupby("key").head(most)[["vector", "vec_id"]]

    return (rows.transform(small_batches).mapInPandas(few, "vector array<long>, vec_id long").groupBy("vector")
            .agg(F.slice(F.array_sort(F.collect_set("vec_id")), 1, most).alias("ids")))


def top_scores(spark: SparkSession, queries: DataFrame, data: DataFrame, k: int = 5) -> DataFrame:
    """query_id, rank, vec_id and score of each query's ``k`` best among ``data``, ties to smaller ids.

    Both tables have vec_id and vector (array of whole numbers).  Rows where either is null take no
    part; nor do, for a query, rows with its own id.  Repeated rows count once, and of vectors with different
    lengths the shorter is filled up with zeros.
    """
    queries = queries.filter("vector is not null and vec_id is not null")
    data = written_table(spark, _distinct(data.filter("vector is not null and vec_id is not null").select("vector", "vec_id"), k + 1), "nearest")
    asked = written_table(spark, queries.select("vector").distinct(), "nearest")
    n_data, width, n_asked = (*data.agg(F.count("*"), F.max(F.size("vector"))).first(), asked.count())
    if not n_data or not n_asked:
        return spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    width = max(width, asked.agg(F.max(F.size("vector"))).first()[0], 1)
    n_cells = min(MAX_CELLS, -(-n_asked // QUERIES_PER_CELL))
    pivots = _matrix(asked.orderBy(F.xxhash64("vector"), "vector").limit(n_cells).toPandas()["vector"], width)

    def place(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["vector"], width)
            squares = np.maximum((x**2).sum(axis=1)[:, None] - 2 * x @ pivots.T + (pivots**2).sum(axis=1), 0)
            yield batch.assign(cell=squares.argmin(axis=1), distance=np.sqrt(squares.min(axis=1)))

    cells = written_table(spark, asked.transform(small_batches).mapInPandas(place, "vector array<long>, cell long, distance double"), "nearest")
    radius = np.full(n_cells, -1.0)
    for row in cells.groupBy("cell").agg(F.max("distance").alias("radius")).collect():  # a row for each cell
        radius[row.cell] = row.radius

    def low(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = np.full((0, n_cells), 0.0)
        for batch in batches:
            x = _matrix(batch["vector"], width)
            bounds = x @ pivots.T - np.sqrt((x**2).sum(axis=1))[:, None] * np.maximum(radius, 0)
            best = -np.sort(-np.vstack([best, bounds]), axis=0)[:k + 1]
        yield pd.DataFrame({"cell": np.tile(np.arange(n_cells), len(best)), "bound": best.ravel()})

    bounds = (data.select("vector").transform(small_batches).mapInPandas(low, "cell long, bound double").groupBy("cell")
              .agg(F.sort_array(F.collect_list("bound"), False).alias("best")).select("cell", F.get("best", F.lit(k)).alias("least")))
    least = np.full(n_cells, -np.inf)  # fewer vectors than asked for: all are needed
    for row in bounds.filter("least is not null").collect():
        least[row.cell] = row.least
    n_blocks = max(1, -(-n_data // VECTORS_PER_BLOCK))

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            x = _matrix(batch["vector"], width)
            upper = x @ pivots.T + np.sqrt((x**2).sum(axis=1))[:, None] * np.maximum(radius, 0)
            row, cell = np.nonzero((upper >= least - 1) & (radius >= 0))
            yield batch.iloc[row].assign(cell=cell)

    near = data.transform(small_batches).mapInPandas(copy, "vector array<long>, ids array<long>, cell long").withColumn("block", F.pmod(F.xxhash64("vector"), F.lit(n_blocks).cast("long")))
    dealt = cells.select("vector", "cell", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(n_blocks - 1).cast("long"))).alias("block"))

    def solve(asked_here: pd.DataFrame, near_here: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(asked_here) and len(near_here):
            near_here = near_here.assign(first=near_here["ids"].map(min)).sort_values("first")
            x, ids = _matrix(near_here["vector"], width), near_here["ids"].to_numpy()
            for begin in range(0, len(asked_here), 256):
                some = asked_here["vector"].iloc[begin:begin + 256]
                scores = _matrix(some, width) @ x.T  # whole numbers far below 2^53: exact
                for vector, row in zip(some, scores, strict=True):
                    cut = np.partition(row, -(k + 1))[-(k + 1)] if len(row) > k else -np.inf
                    good = np.flatnonzero(row >= cut)
                    good = good[np.argsort(-row[good], kind="stable")][:k + 1]
                    found = sorted((-int(row[j]), int(i)) for j in good for i in ids[j])[:k + 1]
                    out.append((vector, [i for _, i in found], [-s for s, _ in found]))
        return pd.DataFrame(out, columns=["vector", "ids", "scores"])

    answers = (dealt.groupBy("cell", "block").cogroup(near.groupBy("cell", "block"))
               .applyInPandas(solve, "vector array<long>, ids array<long>, scores array<long>"))
    best = (answers.select("vector", F.explode(F.transform(F.arrays_zip("ids", "scores"), lambda x: F.struct((-x["scores"]).alias("s"), x["ids"].alias("i")))).alias("one"))
            .groupBy("vector").agg(F.slice(F.array_sort(F.collect_list("one")), 1, k + 1).alias("best")))
    others = F.filter("best", lambda x: x["i"] != F.col("query_id"))
    return (queries.select(F.col("vec_id").alias("query_id"), "vector").distinct().join(best, "vector")
            .select("query_id", F.posexplode(F.slice(others, 1, k)).alias("rank", "one"))
            .select("query_id", (F.col("rank") + 1).alias("rank"), F.col("one.i").alias("vec_id"), (-F.col("one.s")).alias("score")))


def search_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The five vectors that score best with each vector whose id is divisible by 50."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", whole_components(F.col("embedding")).alias("vector"))
    return top_scores(spark, rows.filter("vec_id % 50 = 0"), rows)
