"""Backtests against fits made one by one."""

import datetime as dt
import hashlib

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscore.operators.preparation import fit_training_stats, prepare_like_training, prepare_training_set
from tabscore.operators import forest, training
from tabscore.operators.training import ForestConfig, least_squares
from tabscore.plans import backtest
from tabscore.plans.backtest import cross_validate_models, walk_forward_backtest
from tabscore.plans.defaults import busiest_days
from tabscore.schemas import LABEL, MODEL_FEATURES
from tabscore.sources.tables import read_table


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_backtest_equals_separate_fits(spark, tables):
    customers = read_table(spark, tables, "customer_days")
    got = {r.snapshot_date: r for r in walk_forward_backtest(spark, tables).collect()}
    first = customers.agg(F.min("snapshot_date")).first()[0]
    assert min(got) > first and all((r.trained_on - first).days % 7 == 0 and r.trained_on < d for d, r in got.items())
    for day in (min(got), first + dt.timedelta(days=36)):
        trained_on = got[day].trained_on
        table = prepare_training_set(customers, trained_on).table
        model = least_squares(table.where("split = 'train'"), MODEL_FEATURES, LABEL)
        label = customers.where(F.col("snapshot_date") == F.lit(day)).groupBy("customer_id").agg(F.max_by(LABEL, F.struct("timestamp", LABEL)).alias("y"))
        rows = (prepare_like_training(customers, day, fit_training_stats(customers, trained_on)).join(label, "customer_id")
                .where("y is not null").select("y", model.score().alias("p")).collect())
        y, p = np.array([r.y for r in rows]), np.array([r.p for r in rows])
        mse = ((y - p) ** 2).mean()
        assert got[day].n == len(rows)
        assert [got[day].mean_predicted, got[day].mean_actual, got[day].rmse, got[day].r2] == pytest.approx([p.mean(), y.mean(), mse**0.5, 1 - mse / y.var()], rel=1e-6)


def test_cross_validation_of_least_squares_is_exact(spark, tables):
    rows = cross_validate_models(spark, tables, forest_configs=(ForestConfig(3, 3, 5),), boosting_rounds=2).collect()
    assert [r.model_type for r in rows] == ["linear_regression", "random_forest", "gradient_boosting"]
    assert [r.selected for r in rows] == [r.mean_rmse == min(x.mean_rmse for x in rows) for r in rows]
    customers = read_table(spark, tables, "customer_days")
    table = [r for r in prepare_training_set(customers, busiest_days(customers)[0]).table.collect() if r[LABEL] is not None]
    table.sort(key=lambda r: hashlib.md5(f"42:{r.customer_id}".encode()).hexdigest())
    x, y = np.array([[r[f] for f in MODEL_FEATURES] for r in table], float), np.array([r[LABEL] for r in table])
    errors = []
    for fold in range(5):
        test = np.arange(len(y)) % 5 == fold
        mean = x[~test].mean(axis=0)
        weights = np.linalg.lstsq(x[~test] - mean, y[~test] - y[~test].mean(), rcond=None)[0]
        errors.append(np.sqrt(((y[test] - y[~test].mean() - (x[test] - mean) @ weights) ** 2).mean()))
    assert [rows[0].mean_rmse, rows[0].std_rmse] == pytest.approx([np.mean(errors), np.std(errors)], rel=1e-6)


def test_cross_validation_bins_the_features_once_per_fold(spark, tables, monkeypatch):
    seen = []

    def counted(*args):
        seen.append(1)
        return forest.fit_scale(*args)

    for module in (backtest, training):
        monkeypatch.setattr(module, "fit_scale", counted)
    configs = (ForestConfig(2, 3, 5), ForestConfig(2, None, 2))
    rows = cross_validate_models(spark, tables, forest_configs=configs, boosting_rounds=2).collect()
    assert len(rows) == 4 and len(seen) == 5
