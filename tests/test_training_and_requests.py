"""Least squares against numpy, tree sanity, and validation of scoring-request bodies."""

import json
import math
from dataclasses import replace
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscore.operators.reports import regression_metrics
from tabscore.operators.forest import NODE, Forest, RandomForest
from tabscore.operators.training import FOREST_CONFIGS, ForestConfig, boosted_trees, fit_predict, importances, least_squares, random_forest


def linear_rows(n=400, seed=3):
    rng = random.Random(seed)
    weights = [0.8, 2.4, -1.7, -0.3, 4.1]
    rows = []
    for _ in range(n):
        x = [rng.gauss(0, 1) for _ in weights]
        rows.append(tuple(x) + (sum(w * v for w, v in zip(weights, x)) + 0.7 + rng.gauss(0, 0.35),))
    return rows, weights


def test_least_squares_matches_numpy_and_recovers_weights(spark):
    rows, weights = linear_rows()
    cols = [f"feature_{i}" for i in range(5)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in cols) + ", target double")
    model = least_squares(df, cols, "target")
    a = np.array([r[:5] for r in rows])
    y = np.array([r[5] for r in rows])
    coef, *_ = np.linalg.lstsq(np.c_[np.ones(len(a)), a], y, rcond=None)
    assert model.intercept == pytest.approx(coef[0], abs=1e-8)
    assert list(model.weights) == pytest.approx(list(coef[1:]), abs=1e-8)
    assert list(model.weights) == pytest.approx(weights, abs=0.15)


def test_least_squares_minimum_norm_for_duplicate_columns(spark):
    rows, _ = linear_rows(200)
    df = spark.createDataFrame([r[:1] + r[:1] + r[5:] for r in rows], "a double, b double, y double")
    model = least_squares(df, ["a", "b"], "y")
    assert model.weights[0] == pytest.approx(model.weights[1], abs=1e-8)


def test_forest_beats_mean_and_importances_sum_to_one(spark):
    rows, _ = linear_rows(300)
    cols = [f"feature_{i}" for i in range(5)]
    df = spark.createDataFrame([r + ("train" if i % 5 else "test",) for i, r in enumerate(rows)],
                               ", ".join(f"{c} double" for c in cols) + ", target double, split string")
    train = df.where("split = 'train'")
    model, scored = fit_predict(random_forest(ForestConfig(20, 5, 5)), train, df, cols, "target")
    metrics = {r.split: r for r in regression_metrics(scored, "target", "prediction").collect()}
    mean = train.agg(F.avg("target")).first()[0]
    base = scored.where("split = 'test'").agg(F.sqrt(F.avg((F.col("target") - mean) ** 2))).first()[0]
    assert metrics["test"].rmse < base
    assert sum(v for _, v in importances(model, cols)) == pytest.approx(1.0)
    assert len(FOREST_CONFIGS) == 3


def test_forest_grows_on_the_executors_in_few_jobs_and_alike_however_many_tasks_share_a_tree(spark, tmp_path):
    rows, _ = linear_rows(400, seed=5)
    cols = [f"feature_{i}" for i in range(5)]
    df = spark.createDataFrame([r + (f"k{i}",) for i, r in enumerate(rows)], ", ".join(f"{c} double" for c in cols) + ", target double, key string").repartition(3).cache()
    df.count()
    spark.sparkContext.setJobGroup("forest", "")
    try:
        whole, scored = fit_predict(random_forest(ForestConfig(12, None, 2)), df, df, cols, "target", "key")
        first = {r.key: r for r in scored.collect()}
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("forest")) < 20
    assert len(first) == 400 and all(tuple(first[f"k{i}"])[:6] == r for i, r in enumerate(rows))
    sizes = [len(r.nodes) // NODE.itemsize for r in whole.parts.collect()]
    assert len(sizes) == 12 and min(sizes) > 300  # trees without a depth limit have a leaf for nearly every row

    divided = replace(random_forest(ForestConfig(12, None, 2)), rows_per_task=60).fit(df.repartition(5), cols, "target", "key")
    parts = divided.parts.groupBy("tree").count().collect()
    assert len(parts) == 12 and min(r["count"] for r in parts) > 400 / 60
    y = np.array([r[5] for r in rows])
    for model in (whole, divided):
        model.save(str(tmp_path / "forest"))
        again = {r.key: r.prediction for r in Forest.load(str(tmp_path / "forest")).transform(df.repartition(2)).collect()}
        found = np.array([again[f"k{i}"] for i in range(400)])
        assert ((y - found) ** 2).mean() < 0.1 * y.var() and y.min() <= found.min() and found.max() <= y.max()
        # equal gains may be taken at another place
        assert found == pytest.approx([first[f"k{i}"].prediction for i in range(400)], abs=1e-9 if model is whole else 0.3 * y.std())
        assert sum(model.importances()) == pytest.approx(1.0)


def test_forest_ends_at_its_depth_and_at_rows_that_are_alike(spark):
    df = spark.createDataFrame([(float(i % 2), float(i % 4 // 2), float(i % 2 * 10 + i % 3), f"k{i}") for i in range(600)], "a double, b double, y double, key string")
    for depth, rows_per_task, values in ((None, 50, 4), (1, 50, 2), (1, 1000, 2), (0, 1000, 1)):
        forest = RandomForest(5, depth, 2, rows_per_task=rows_per_task).fit(df, ["a", "b"], "y", "key")
        found = {(r.a, r.b): r.prediction for r in forest.transform(df).select("a", "b", "prediction").distinct().collect()}
        assert len(found) == 4 and len(set(found.values())) == values
        if depth != 0:
            assert all(abs(p - 10 * a - 1) < 0.4 for (a, _), p in found.items())


def test_r2_guard_for_constant_label(spark):
    df = spark.createDataFrame([("a", 1.0, 1.0), ("a", 1.0, 1.0), ("b", 2.0, 2.5), ("b", 2.0, 2.0)],
                               "split string, y double, p double")
    got = {r.split: r.r2 for r in regression_metrics(df, "y", "p").collect()}
    assert got == {"a": 1.0, "b": 0.0}


# A customer made up for the test.
RECORD = {"age": 58, "income": 31250, "credit_score": 604, "account_length_days": 2917, "num_products": 1,
          "total_spend_last_30d": 87.25, "num_transactions_last_30d": 4, "region": "West",
          "customer_segment": "Basic", "has_mobile_app": False, "email_opens_last_30d": 2,
          "support_tickets_last_90d": 6}


def body(*records):
    return json.dumps({"customers": list(records)})


def test_least_squares_with_large_feature_means(spark):
    rows, _ = linear_rows(300, seed=5)
    shifted = [(r[0] * 3.0 + 1e7, r[1], r[5] + 2.0 * r[0]) for r in rows]
    df = spark.createDataFrame(shifted, "big double, small double, y double")
    model = least_squares(df, ["big", "small"], "y")
    a = np.array([[r[0], r[1]] for r in shifted])
    y = np.array([r[2] for r in shifted])
    ac, yc = a - a.mean(axis=0), y - y.mean()
    beta, *_ = np.linalg.lstsq(ac, yc, rcond=None)
    assert list(model.weights) == pytest.approx(list(beta), rel=1e-7)


def test_boosting_starts_from_the_mean_and_reloads(spark, tmp_path):
    from tabscore.operators.training import BoostedTrees

    rows, _ = linear_rows(200, seed=9)
    cols = [f"feature_{i}" for i in range(5)]
    df = spark.createDataFrame([r + (f"k{i}",) for i, r in enumerate(rows)],
                               ", ".join(f"{c} double" for c in cols) + ", target double, key string")
    model = boosted_trees(df, cols, "target", key="key", n_trees=12, depth=3)
    mean = sum(r[5] for r in rows) / len(rows)
    assert model.base == pytest.approx(mean)
    zero_trees = BoostedTrees(model.base, model.rate, [], cols).transform(df).select("prediction").distinct().collect()
    assert [r.prediction for r in zero_trees] == [pytest.approx(mean)]
    scored = model.transform(df)
    rmse = math.sqrt(scored.agg(F.avg((F.col("target") - F.col("prediction")) ** 2)).first()[0])
    base = math.sqrt(sum((r[5] - mean) ** 2 for r in rows) / len(rows))
    assert rmse < base
    model.save(str(tmp_path / "gbt"))
    again = BoostedTrees.load(str(tmp_path / "gbt")).transform(df)
    first = {r.key: r.prediction for r in scored.collect()}
    assert all(abs(first[r.key] - r.prediction) < 1e-12 for r in again.collect())
    shuffled = boosted_trees(df.repartition(5), cols, "target", key="key", n_trees=12, depth=3).transform(df)
    assert all(abs(first[r.key] - r.prediction) < 1e-9 for r in shuffled.collect())


def test_boosting_is_one_job_and_agrees_however_many_tasks_share_it(spark):
    rows, _ = linear_rows(400, seed=3)
    cols = [f"feature_{i}" for i in range(5)]
    df = spark.createDataFrame([r + (f"k{i}",) for i, r in enumerate(rows)], ", ".join(f"{c} double" for c in cols) + ", target double, key string").cache()
    df.count()
    spark.sparkContext.setJobGroup("boosting", "")
    try:
        alone = boosted_trees(df, cols, "target", key="key", n_trees=30)
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert len(spark.sparkContext.statusTracker().getJobIdsForGroup("boosting")) < 10
    shared = boosted_trees(df, cols, "target", key="key", n_trees=3, depth=3, rows_per_task=150)
    assert shared == boosted_trees(df, cols, "target", key="key", n_trees=3, depth=3)
    x, f = np.array([r[:5] for r in rows]), np.full(len(rows), alone.base)
    for tree in alone.trees:
        for i, row in enumerate(x):
            node = 0
            while node < len(tree.features):
                node = 2 * node + (1 if row[tree.features[node]] <= tree.thresholds[node] else 2)
            f[i] += alone.rate * tree.values[node - len(tree.features)]
    y = np.array([r[5] for r in rows])
    assert [r.prediction for r in alone.transform(df).orderBy(F.substring("key", 2, 9).cast("int")).collect()] == pytest.approx(f.tolist())
    assert ((y - f) ** 2).mean() < 0.2 * y.var()
