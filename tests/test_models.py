"""Jobs without reference SQL, checked by brute force or held-out accuracy on the small tables."""

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscore.operators.registry import run_metrics_table
from tabscore.operators.training import ForestConfig
from tabscore.plans import customers, registry, scoring, training
from tabscore.plans.defaults import busiest_days
from tabscore.schemas import MODEL_FEATURES, NUMERIC_INPUTS
from tabscore.sources.model_store import ModelStore
from tabscore.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="module")
def train_rows(spark, tables):
    _, _, table = training.materialized_day(spark, tables)
    return [r for r in table.collect() if r.churn_probability is not None]


def mean_rmse(train, test):
    m = sum(r.churn_probability for r in train) / len(train)
    return math.sqrt(sum((r.churn_probability - m) ** 2 for r in test) / len(test))


def test_linear_fit_equals_numpy_and_coefficients_reproduce_it(spark, tables, train_rows):
    train = [r for r in train_rows if r.split == "train"]
    x = np.array([[float(getattr(r, f)) for f in MODEL_FEATURES] for r in train])
    y = np.array([r.churn_probability for r in train])
    xc, yc = x - x.mean(axis=0), y - y.mean()
    beta, *_ = np.linalg.lstsq(xc, yc, rcond=None)
    intercept = y.mean() - x.mean(axis=0) @ beta
    coef = {r.term: r.value for r in training.linear_coefficients(spark, tables).collect()}
    assert coef["intercept"] == pytest.approx(intercept, abs=1e-6)
    assert [coef[f] for f in MODEL_FEATURES] == pytest.approx(list(beta), abs=1e-6)
    metrics = {r.split: r for r in training.train_linear(spark, tables).collect()}
    pred = intercept + x @ beta
    assert metrics["train"].n == len(train)
    assert metrics["train"].mse == pytest.approx(float(np.mean((y - pred) ** 2)), rel=1e-6)


def test_forest_beats_the_mean_and_stays_in_label_range(spark, tables, train_rows):
    train = [r for r in train_rows if r.split == "train"]
    test = [r for r in train_rows if r.split == "test"]
    metrics = {r.split: r for r in training.train_random_forest(spark, tables).collect()}
    assert (metrics["train"].n, metrics["test"].n) == (len(train), len(test))
    assert metrics["test"].rmse < mean_rmse(train, test)
    assert metrics["train"].r2 <= 1.0


def test_forest_search_selects_lowest(spark, tables, train_rows):
    rows = training.search_forest_configs(spark, tables).collect()
    assert [r.config for r in rows] == [1, 2, 3] and sum(r.selected for r in rows) == 1
    best = min(rows, key=lambda r: (r.test_rmse, r.config))
    assert best.selected
    train = [r for r in train_rows if r.split == "train"]
    test = [r for r in train_rows if r.split == "test"]
    assert all(r.test_rmse < mean_rmse(train, test) for r in rows)


def test_importances(spark, tables):
    rows = training.top_feature_importances(spark, tables).collect()
    assert [r.rank for r in rows] == list(range(1, 11))
    assert len({r.feature for r in rows}) == 10 and {r.feature for r in rows} <= set(MODEL_FEATURES)
    values = [r.importance for r in rows]
    assert values == sorted(values, reverse=True) and sum(values) <= 1.0 + 1e-9


def test_boosting_beats_the_mean(spark, tables, train_rows):
    train = [r for r in train_rows if r.split == "train"]
    test = [r for r in train_rows if r.split == "test"]
    metrics = {r.split: r for r in training.train_gradient_boosting(spark, tables).collect()}
    assert metrics["train"].rmse < mean_rmse(train, train)
    assert metrics["test"].rmse < mean_rmse(train, test)


def test_train_select_register(spark, tables, scratch_dir):
    rows = training.train_select_register(spark, tables, out_root=scratch_dir).collect()
    assert [r.ordinal for r in rows] == [1, 2, 3] and sum(r.selected for r in rows) == 1
    winner = [r for r in rows if r.selected][0]
    assert winner.test_rmse == min(r.test_rmse for r in rows)
    top = read_table(spark, tables, "model_versions").where("model_name = 'customer_churn_model'") \
        .agg(F.max("version")).first()[0]
    assert winner.version == top + 1
    store = ModelStore(spark, scratch_dir, read_table(spark, tables, "model_versions"))
    registered = store.version("customer_churn_model", top + 1)
    assert {t["key"]: t["value"] for t in registered.tags}["stage"] == "staging"
    runs = {r.run_id: r for r in run_metrics_table(store.runs()).collect()}
    assert len(runs) == 5 and runs[registered.run_id].test_rmse == winner.test_rmse


SMALL_MODELS = {"forest_configs": (ForestConfig(4, 3, 5),), "boosting_rounds": 3}


def test_retraining_counts_on_and_scores_with_its_own_model(spark, tables, scratch_dir):
    cust = read_table(spark, tables, "customer_days")
    first_day, day = busiest_days(cust)
    other = cust.where(F.col("snapshot_date") < F.lit(first_day)).agg(F.max("snapshot_date")).first()[0]
    store = ModelStore(spark, scratch_dir, read_table(spark, tables, "model_versions"))
    top = store.versions().where("model_name = 'customer_churn_model'").agg(F.max("version")).first()[0]
    one = training.retrain_and_score(spark, tables, first_day, other, out_root=scratch_dir, **SMALL_MODELS).collect()
    two = training.retrain_and_score(spark, tables, other, day, out_root=scratch_dir, **SMALL_MODELS).collect()
    assert {r.model_version for r in one} == {top + 1} and {r.model_version for r in two} == {top + 2}
    assert {r.model_stage for r in two} == {"ready"} and {r.prediction_date for r in two} == {day}
    for version, rows, scored_day in ((top + 1, one, other), (top + 2, two, day)):
        saved = store.version("customer_churn_model", version).source
        again = scoring.score_with_saved_model(saved, cust, scored_day, version, "ready")
        assert sorted(map(tuple, again.collect())) == sorted(map(tuple, rows))
    assert sorted(map(tuple, scoring.read_predictions(spark, f"{scratch_dir}/predictions", other).collect())) == sorted(map(tuple, one))


def test_new_versions_follow_those_registered_before(spark, tables, scratch_dir):
    first = {r.model_name: r.version for r in registry.version_best_models(spark, tables, scratch_dir).collect()}
    again = {r.model_name: r.version for r in registry.version_best_models(spark, tables, scratch_dir).collect()}
    assert first and again == {name: version + 1 for name, version in first.items()}


def test_hourly_regression_accuracy(spark, tables, scratch_dir):
    metrics = {r.split: r for r in training.hourly_value_regression(spark, tables, out_root=scratch_dir).collect()}
    log = read_table(spark, tables, "hourly_measures")
    n = log.where(F.col("value").isNotNull() & ~F.isnan("value")).count()
    assert metrics["train"].n + metrics["test"].n == n and metrics["test"].n == math.ceil(0.2 * n)
    data = spark.read.parquet(f"{scratch_dir}/dataset")
    m = data.where("split = 'train'").agg(F.avg("value")).first()[0]
    base = data.where("split = 'test'").agg(F.sqrt(F.avg((F.col("value") - m) ** 2))).first()[0]
    assert metrics["test"].rmse <= 1.01 * base
    assert spark.read.parquet(f"{scratch_dir}/residuals").count() == metrics["test"].n


def test_approximate_median_fill_rank_bound(spark, tables):
    source = read_table(spark, tables, "customer_days")
    filled = customers.impute_median_approx(spark, tables)
    src, out = source.collect(), filled.collect()
    for c in NUMERIC_INPUTS:
        values = sorted(float(getattr(r, c)) for r in src if getattr(r, c) is not None
                        and math.isfinite(float(getattr(r, c))))
        fills = {float(getattr(o, c)) for s, o in zip(src, out)
                 if getattr(s, c) is None or not math.isfinite(float(getattr(s, c)))}
        assert len(fills) <= 1
        for m in fills:
            # Some rank of m (its copies occupy ranks lo..hi) lies within 1% of N/2.
            lo, hi = values.index(m), len(values) - 1 - values[::-1].index(m)
            n = len(values)
            assert lo <= n / 2 + 0.01 * n and hi >= n / 2 - 0.01 * n


def test_defect_injection_exact_counts(spark, tables):
    out = customers.inject_quality_defects(spark, tables)
    day = busiest_days(read_table(spark, tables, "customer_days"))[1]
    n = read_table(spark, tables, "customer_days").where(F.col("snapshot_date") == day).count()
    assert out.count() == n
    assert out.where("opens_blanked").count() == math.floor(0.05 * n)
    assert out.where("spend_boosted").count() == math.floor(0.02 * n)
    assert out.where("opens_blanked and email_opens_last_30d is not null").count() == 0


def test_sanity_check_counts(spark, tables, scratch_dir):
    row = scoring.sanity_score_check(spark, tables, out_root=scratch_dir).first()
    day = busiest_days(read_table(spark, tables, "customer_days"))[1]
    ids = read_table(spark, tables, "customer_days").where(F.col("snapshot_date") == day) \
        .select("customer_id").distinct().count()
    assert row.rows_scored == min(200, ids) and row.null_scores == 0
    inputs = spark.read.parquet(f"{scratch_dir}/inputs")
    assert inputs.where("timestamp is not null or churn_probability is not null").count() == 0


def test_summary_document_agrees_with_parts(spark, tables, scratch_dir):
    doc = scoring.prediction_summary_document(spark, tables, out_root=scratch_dir).first()
    summary = scoring.score_summary(spark, tables).first()
    bands = {r.risk_category: r.customers for r in scoring.risk_distribution(spark, tables).collect()}
    assert doc.total_customers == summary.total_customers and dict(doc.risk_distribution) == bands
    assert doc.churn_stats.mean == pytest.approx(summary.mean) and doc.churn_stats.std == pytest.approx(summary.std)


def test_select_feature_columns(spark, tables):
    rows = [(r.position, r.column_name, r.kind) for r in customers.select_feature_columns(spark, tables).collect()]
    assert rows[-2:] == [(12, "hour", "numeric"), (13, "spend_per_transaction", "numeric")]
    assert ("region" in [r[1] for r in rows]) and dict((r[1], r[2]) for r in rows)["has_mobile_app"] == "boolean"
    assert not {"customer_id", "timestamp", "snapshot_date", "churn_probability"} & {r[1] for r in rows}


def test_saved_pipelines_reload_to_the_same_predictions(spark, tables, scratch_dir):
    from tabscore.operators.pipeline import score_with_saved
    from tabscore.operators.preparation import customers_of_day
    from tabscore.operators.training import least_squares

    out = f"{scratch_dir}/train"
    training.train_select_register(spark, tables, out_root=out, **SMALL_MODELS)
    paths = {r.model_type: r.artifact_uri for r in ModelStore(spark, out, read_table(spark, tables, "model_versions")).runs().collect()}
    day, prep, table = training.materialized_day(spark, tables)
    rows = customers_of_day(read_table(spark, tables, "customer_days"), day)
    linear = least_squares(table.where("split = 'train'"), MODEL_FEATURES, "churn_probability")
    loaded = score_with_saved(paths["linear_regression"], rows)
    direct = table.select("customer_id", linear.score().alias("p"))
    got = {r.customer_id: r.prediction for r in loaded.collect()}
    want = {r.customer_id: r.p for r in direct.collect()}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in want)
    for kind in ("random_forest", "gradient_boosting"):
        trees = score_with_saved(paths[kind], rows)
        assert trees.where("prediction is null").count() == 0 and trees.count() == len(want)


def test_saved_linear_pipeline_scores_like_the_preset_path(spark, tables, scratch_dir):
    from tabscore.operators.pipeline import linear_pipeline
    from tabscore.operators.preparation import fit_training_stats
    from tabscore.plans.defaults import CHAMPION

    cust = read_table(spark, tables, "customer_days")
    t, d = busiest_days(cust)
    linear_pipeline(fit_training_stats(cust, t), CHAMPION).write().overwrite().save(f"{scratch_dir}/m")
    loaded = scoring.score_with_saved_model(f"{scratch_dir}/m", cust, d, 7, "Staging")
    preset = scoring.score_day(spark, tables, d, t, CHAMPION.with_version(7, "Staging"), model_name=None).predictions
    assert sorted(map(tuple, loaded.collect())) == sorted(map(tuple, preset.collect()))


def test_saved_forest_scores_customers_alike_whoever_else_is_scored(spark, tables, scratch_dir):
    from tabscore.operators.forest import Forest
    from tabscore.operators.pipeline import save_trees, score_with_saved
    from tabscore.operators.preparation import customers_of_day
    from tabscore.operators.training import random_forest

    day, prep, table = training.materialized_day(spark, tables)
    forest = random_forest(ForestConfig(6, None, 2)).fit(table, MODEL_FEATURES, "churn_probability", "customer_id")
    save_trees(prep.stats, forest, f"{scratch_dir}/m")
    assert Forest.load(f"{scratch_dir}/m").n_trees == 6
    rows = customers_of_day(read_table(spark, tables, "customer_days"), day)
    want = {r.customer_id: r.prediction for r in forest.transform(table).collect()}
    assert {r.customer_id: r.prediction for r in score_with_saved(f"{scratch_dir}/m", rows).collect()} == want
    few = {r.customer_id: r.prediction for r in score_with_saved(f"{scratch_dir}/m", rows.where("age > 40")).collect()}
    assert 0 < len(few) < len(want) and few.items() <= want.items()
