"""Training jobs: least squares, forests and boosted trees on a prepared day, model search and registration.

The prepared day is written once and read back, so every fit reads the same materialised rows
instead of recomputing the preparation; trees are fitted on the executors and only the small
least-squares system, the metrics and the importances reach the driver.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from tabscore.functions import columns as C
from tabscore.operators import reports
from tabscore.operators.encoding import level_table
from tabscore.operators.pipeline import linear_pipeline, save_trees
from tabscore.operators.preparation import PreparedDay, prepare_training_set
from tabscore.operators.registry import deployment_status
from tabscore.operators.selection import number_rows, select_smallest_hashes
from tabscore.operators.training import (
    FOREST_CONFIGS,
    ForestConfig,
    fit_predict,
    boosted_trees,
    importances,
    least_squares,
    random_forest,
)
from tabscore.operators.validation import validate_training_set
from tabscore.plans.defaults import DEFAULT_MODEL_NAME, DEFAULT_SEED, busiest_days
from tabscore.plans.scoring import read_predictions, score_with_saved_model
from tabscore.schemas import LABEL, MODEL_FEATURES
from tabscore.session import new_run_folder
from tabscore.sources.model_store import ModelStore
from tabscore.sources.sinks import read_training_set, replace_day, write_csv, write_parquet, write_training_set
from tabscore.sources.tables import read_table

SPLIT_METRICS = StructType([StructField("split", StringType()), StructField("n", LongType()),
                            StructField("rmse", DoubleType()), StructField("r2", DoubleType())])


def materialized_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                     out_root: str | None = None) -> tuple[dt.date, PreparedDay, DataFrame]:
    """Prepares ``day`` (default: the busiest day), writes it to the training-set store and reads it back."""
    customers = read_table(spark, tables_dir, "customer_days")
    day = day or busiest_days(customers)[0]
    prep = prepare_training_set(customers, day)
    store = f"{out_root or new_run_folder(spark, 'training')}/training_sets"
    write_training_set(prep.table, store)
    table = read_training_set(spark, store, day).select(
        "customer_id", "snapshot_date", *MODEL_FEATURES, LABEL, "split")
    return day, prep, table


def _split_metrics(scored: DataFrame, label: str = LABEL, prediction: str = "prediction") -> DataFrame:
    return reports.regression_metrics(scored, label, prediction, with_mse=False)


def train_linear(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Least squares with intercept on the train split; n, MSE, RMSE and R^2 per split."""
    _, _, table = materialized_day(spark, tables_dir, day)
    model = least_squares(table.where(F.col("split") == "train"), MODEL_FEATURES, LABEL)
    return reports.regression_metrics(table, LABEL, model.score())


def linear_coefficients(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Intercept (position -1) and one coefficient per feature of the least-squares fit."""
    _, _, table = materialized_day(spark, tables_dir, day)
    model = least_squares(table.where(F.col("split") == "train"), MODEL_FEATURES, LABEL)
    rows = [(-1, "intercept", model.intercept)] + [(i, f, w) for i, (f, w) in
                                                   enumerate(zip(model.features, model.weights))]
    return spark.createDataFrame(rows, "position int, term string, value double")


def _fit_forest(table: DataFrame, config: ForestConfig, seed: int = DEFAULT_SEED):
    train = table.where(F.col("split") == "train")
    return fit_predict(random_forest(config, seed), train, table, MODEL_FEATURES, LABEL, "customer_id")


def train_random_forest(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                        config: ForestConfig = FOREST_CONFIGS[0]) -> DataFrame:
    """Bootstrapped regression forest on the train split; n, RMSE and R^2 per split."""
    _, _, table = materialized_day(spark, tables_dir, day)
    _, scored = _fit_forest(table, config)
    return _split_metrics(scored)


def search_forest_configs(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                          configs: tuple[ForestConfig, ...] = FOREST_CONFIGS) -> DataFrame:
    """The three forest configurations fitted on one split; the lowest test RMSE is selected."""
    _, _, table = materialized_day(spark, tables_dir, day)
    results = []
    for i, cfg in enumerate(configs, start=1):
        _, scored = _fit_forest(table, cfg)
        test = _split_metrics(scored).where(F.col("split") == "test").first()
        results.append((i, cfg.n_trees, cfg.max_depth, cfg.min_split, test["rmse"], test["r2"]))
    best = min(results, key=lambda r: (r[4], r[0]))[0]
    rows = [r + (r[0] == best,) for r in results]
    return spark.createDataFrame(rows, "config int, n_trees int, max_depth int, min_split int, test_rmse double, "
                                       "test_r2 double, selected boolean")


def train_gradient_boosting(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Squared-error boosting from the training mean (100 trees, rate 0.1, depth 5, subsample 0.8,
    seed 42); n, RMSE and R^2 per split."""
    _, _, table = materialized_day(spark, tables_dir, day)
    model = boosted_trees(table.where(F.col("split") == "train"), MODEL_FEATURES, LABEL, key="customer_id")
    return _split_metrics(model.transform(table))


def top_feature_importances(spark: SparkSession, tables_dir: str, day: dt.date | None = None, k: int = 10) -> DataFrame:
    """The forest's ``k`` most important features by impurity importance, ties by name."""
    _, _, table = materialized_day(spark, tables_dir, day)
    model, _ = _fit_forest(table, FOREST_CONFIGS[0])
    ranked = sorted(importances(model, MODEL_FEATURES), key=lambda fi: (-fi[1], fi[0]))[:k]
    return spark.createDataFrame([(i + 1, f, v) for i, (f, v) in enumerate(ranked)],
                                 "rank int, feature string, importance double")


CANDIDATE_SCHEMA = StructType([
    StructField("model_type", StringType()), StructField("ordinal", IntegerType()),
    StructField("train_rmse", DoubleType()), StructField("train_r2", DoubleType()),
    StructField("test_mse", DoubleType()), StructField("test_rmse", DoubleType()),
    StructField("test_r2", DoubleType()), StructField("selected", BooleanType()), StructField("version", LongType()),
])


def _metrics_of(scored: DataFrame) -> dict[str, dict[str, float]]:
    return {r["split"]: r.asDict() for r in reports.regression_metrics(scored, LABEL, "prediction").collect()}


@dataclass
class Candidate:
    """A fitted and saved model with its metrics per split."""

    run_id: str
    model_type: str
    ordinal: int
    params: dict[str, str | None]
    metrics: dict[str, dict[str, float]]


def train_and_register(store: ModelStore, customers: DataFrame, day: dt.date, model_name: str,
                       forest_configs: tuple[ForestConfig, ...] = FOREST_CONFIGS,
                       boosting_rounds: int = 100) -> tuple[list[Candidate], Candidate, int]:
    """Trains every candidate model on ``day``, saves them and registers the best one's next version.

    Each model is saved with the day's preprocessing and its input signature; then the runs are recorded,
    and the winner's version row comes last.  Returns the best candidate of each algorithm, the winner and its
    version.
    """
    spark = store.spark
    prep = prepare_training_set(customers, day)
    write_training_set(prep.table, f"{store.root}/training_sets")
    table = read_training_set(spark, f"{store.root}/training_sets", day).select(
        "customer_id", "snapshot_date", *MODEL_FEATURES, LABEL, "split")
    gate = validate_training_set(table, MODEL_FEATURES).first()
    if not gate["valid"]:
        raise ValueError(f"training set for {day} failed validation: {gate['errors']}")
    signature = json.dumps({"inputs": MODEL_FEATURES, "label": LABEL, "training_date": day.isoformat(),
                            "input_schema": json.loads(table.select(*MODEL_FEATURES).schema.json())})
    started = _now()
    train, fits = table.where(F.col("split") == "train"), []

    def saved(model_type: str, ordinal: int, params: dict, metrics: dict, save: Callable[[str], None]) -> None:
        run_id = uuid.uuid4().hex
        save(store.model_path(run_id))
        spark.createDataFrame([(signature,)], "signature string").coalesce(1).write.text(f"{store.model_path(run_id)}_signature")
        fits.append(Candidate(run_id, model_type, ordinal, params, metrics))

    linear = least_squares(train, MODEL_FEATURES, LABEL)
    saved("linear_regression", 1, {"fit_intercept": "True"}, _metrics_of(table.withColumn("prediction", linear.score())),
          linear_pipeline(prep.stats, linear).save)
    for cfg in forest_configs:
        model, scored = _fit_forest(table, cfg)
        params = {"n_estimators": str(cfg.n_trees), "max_depth": None if cfg.max_depth is None else str(cfg.max_depth),
                  "min_samples_split": str(cfg.min_split), "random_state": str(DEFAULT_SEED)}
        saved("random_forest", 2, params, _metrics_of(scored), lambda path: save_trees(prep.stats, model, path))
    boosted = boosted_trees(train, MODEL_FEATURES, LABEL, key="customer_id", n_trees=boosting_rounds)
    saved("gradient_boosting", 3, {"n_estimators": str(boosting_rounds), "learning_rate": "0.1", "max_depth": "5", "subsample": "0.8",
                                   "random_state": str(DEFAULT_SEED)},
          _metrics_of(boosted.transform(table)), lambda path: save_trees(prep.stats, boosted, path))

    store.record_runs([
        (f.run_id, "churn_training", model_name, f.model_type, f.ordinal, day, started, _now(), "FINISHED", list(f.params.items()),
         [(f"{split}_{name}", float(f.metrics[split][name])) for split in ("train", "test") for name in ("mse", "rmse", "r2")],
         store.model_path(f.run_id)) for f in fits])
    # one candidate per algorithm; min keeps the earlier configuration on ties
    kept = [min((f for f in fits if f.ordinal == ordinal), key=lambda f: f.metrics["test"]["rmse"]) for ordinal in (1, 2, 3)]
    winner = min(kept, key=lambda f: (f.metrics["test"]["rmse"], f.ordinal))
    tags = {"deployment_status": "ready", "stage": "staging", "training_date": day.isoformat()}
    return kept, winner, store.register(model_name, winner.run_id, tags)


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


def train_select_register(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                          model_name: str = DEFAULT_MODEL_NAME, out_root: str | None = None, **params) -> DataFrame:
    """Weekly training: validate, fit linear, forests and boosting, record runs, select and register.

    Models, runs and the new version go to a ``ModelStore`` in ``out_root``, and a later run with the same
    folder counts on from there.
    """
    customers = read_table(spark, tables_dir, "customer_days")
    store = ModelStore(spark, out_root or new_run_folder(spark, "train_select_register"), read_table(spark, tables_dir, "model_versions"))
    kept, winner, version = train_and_register(store, customers, day or busiest_days(customers)[0], model_name, **params)
    rows = [(c.model_type, c.ordinal, c.metrics["train"]["rmse"], c.metrics["train"]["r2"], c.metrics["test"]["mse"],
             c.metrics["test"]["rmse"], c.metrics["test"]["r2"], c is winner, version if c is winner else None) for c in kept]
    return spark.createDataFrame(rows, CANDIDATE_SCHEMA)


def retrain_and_score(spark: SparkSession, tables_dir: str, training_day: dt.date | None = None,
                      scoring_day: dt.date | None = None, model_name: str = DEFAULT_MODEL_NAME,
                      out_root: str | None = None, **params) -> DataFrame:
    """The weekly cycle: trains and registers a model on one day, then scores another day's customers with it.

    The registered version's saved model is loaded again for scoring, with its own preprocessing.  Predictions
    replace those of the scoring day alone; a rerun with the same ``out_root`` registers and uses the next version.
    """
    customers = read_table(spark, tables_dir, "customer_days")
    if training_day is None or scoring_day is None:
        busiest = busiest_days(customers)
        training_day, scoring_day = training_day or busiest[0], scoring_day or busiest[1]
    store = ModelStore(spark, out_root or new_run_folder(spark, "retrain_and_score"), read_table(spark, tables_dir, "model_versions"))
    _, _, version = train_and_register(store, customers, training_day, model_name, **params)
    chosen = store.version(model_name, version)
    scored = score_with_saved_model(chosen["source"], customers, scoring_day, version, deployment_status(chosen["tags"]))
    predictions = f"{store.root}/predictions"
    replace_day(scored, predictions, "prediction_date", scoring_day)
    return read_predictions(spark, predictions, scoring_day)


def hourly_value_regression(spark: SparkSession, tables_dir: str, seed: int = DEFAULT_SEED,
                            out_root: str | None = None, n_trees: int = 100, max_depth: int = 10,
                            min_leaf_share: float = 0.02, min_leaf_rows: int = 20) -> DataFrame:
    """Notebook regression on the hourly log: time features and every category level predict value
    with a forest; writes test residuals and a CSV of predictions, returns n, RMSE and R^2 per split.

    The measurements are noisy around per-category levels, so leaves keep at least
    ``min_leaf_share`` of the training rows (and ``min_leaf_rows``); deeper, smaller leaves fit
    the noise and predict worse than the training mean.
    """
    log = read_table(spark, tables_dir, "hourly_measures")
    order = [F.col(c).asc_nulls_first() for c in ["timestamp", "user_id", "value", "category"]]
    numbered = number_rows(log, order)
    rows = numbered.where(F.col("value").isNotNull() & ~F.isnan("value"))
    levels = number_rows(level_table(log, ["category"]), [F.col("level")], "category_level").drop("column_name")
    n_levels = max(levels.count(), 1)
    data = rows.join(levels, F.col("category") == F.col("level"), "left").select(
        "row_id", "timestamp", "value", "category",
        C.hour_of_day("timestamp").alias("hour"), C.day_of_week("timestamp").alias("day_of_week"),
        C.is_weekend("timestamp").alias("is_weekend"),
        F.coalesce("category_level", F.lit(n_levels)).cast("double").alias("category_level"))
    data = data.withColumn("__h", F.md5(F.concat(F.lit(f"{seed}:"), F.col("row_id").cast("string"))))
    n = data.count()
    quota = -(-n // 5)
    data = select_smallest_hashes(data, "__h", quota, "__test")
    data = data.withColumn("split", F.when(F.col("__test"), "test").otherwise("train")).drop("__h", "__test")
    out_root = out_root or new_run_folder(spark, "hourly_value_regression")
    write_parquet(data, f"{out_root}/dataset")
    data = spark.read.parquet(f"{out_root}/dataset")
    from pyspark.ml.feature import OneHotEncoder
    from pyspark.ml.regression import RandomForestRegressor

    # One indicator per level, as sparse vectors; the last number stands for a missing category and has none.
    data = data.withMetadata("category_level", {"ml_attr": {"type": "nominal", "num_vals": n_levels + 1}})
    data = OneHotEncoder(inputCol="category_level", outputCol="indicators").fit(data).transform(data)
    features = ["hour", "day_of_week", "is_weekend", "indicators"]
    data = VectorAssembler(inputCols=features, outputCol="features").transform(data).drop("indicators")

    n_train = n - quota
    forest = RandomForestRegressor(numTrees=n_trees, maxDepth=max_depth, featureSubsetStrategy="all", seed=seed,
                                   minInstancesPerNode=max(min_leaf_rows, int(min_leaf_share * n_train)),
                                   labelCol="value", featuresCol="features", maxMemoryInMB=512)
    model = forest.fit(data.where(F.col("split") == "train"))
    scored = model.transform(data).drop("features")
    write_parquet(scored.where(F.col("split") == "test").select(
        "row_id", F.col("value").alias("actual"), F.col("prediction").alias("predicted"),
        (F.col("value") - F.col("prediction")).alias("error")), f"{out_root}/residuals")
    write_csv(scored.select("row_id", "timestamp", "category", "value", "prediction", "split"),
              f"{out_root}/predictions_csv")
    return reports.regression_metrics(scored, "value", "prediction", with_mse=False)
