"""Batch scoring jobs: score a day with a registered linear model, band, summarise, alert and backfill.

Scoring is a projection: the day's customers are prepared with the training day's statistics
(literals in the plan) and scored with literal weights, so no shuffle is needed beyond the
one-row-per-customer selection, and a customer's score never depends on the other rows.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.columns import risk_category
from tabscore.operators import reports
from tabscore.operators.dedup import latest_per_key
from tabscore.operators.preparation import (
    customers_of_day,
    fit_training_stats,
    prepare_rows,
    prepare_training_set,
    scaled_feature_columns,
)
from tabscore.operators.pipeline import score_with_saved
from tabscore.operators.registry import deployment_status, resolve_by_stage, resolve_by_tag
from tabscore.operators.scaling import ScalerStats
from tabscore.operators.scoring import PREDICTION_COLUMNS, LinearModel, score_ab, score_prepared
from tabscore.plans.defaults import CHALLENGER, CHAMPION, DEFAULT_MODEL_NAME, busiest_days, day_counts
from tabscore.session import new_run_folder, path_exists
from tabscore.sources.sinks import append_parquet, replace_day, replace_partitions, write_json_document
from tabscore.sources.tables import read_table


@dataclass
class ScoredDay:
    """A scored day and everything needed to report on it."""

    predictions: DataFrame
    day: dt.date
    training_day: dt.date
    model: LinearModel
    stats: ScalerStats


def resolve_model_by_tag(spark: SparkSession, tables_dir: str, model: LinearModel,
                         model_name: str = DEFAULT_MODEL_NAME) -> LinearModel:
    """``model`` stamped with the version chosen by tag (and that version's deployment status)."""
    versions = read_table(spark, tables_dir, "model_versions").where(F.col("model_name") == model_name)
    chosen = resolve_by_tag(versions, extra=("tags",)).first()
    if chosen is None:
        raise LookupError(f"model {model_name!r} has no registered version")
    return model.with_version(int(chosen["version"]), deployment_status(chosen["tags"]))


def score_day(spark: SparkSession, tables_dir: str, scoring_day: dt.date | None = None,
              training_day: dt.date | None = None, model: LinearModel = CHAMPION,
              model_name: str | None = DEFAULT_MODEL_NAME) -> ScoredDay:
    """Scores one day's customers with ``model`` and the statistics fitted on ``training_day``.

    With ``model_name`` the version and stage are resolved from the registry by tag first.
    """
    customers = read_table(spark, tables_dir, "customer_days")
    if training_day is None or scoring_day is None:
        t, d = busiest_days(customers)
        training_day, scoring_day = training_day or t, scoring_day or d
    if model_name is not None:
        model = resolve_model_by_tag(spark, tables_dir, model, model_name)
    stats = fit_training_stats(customers, training_day)
    prepared = prepare_rows(customers_of_day(customers, scoring_day), stats)
    return ScoredDay(score_prepared(prepared, model, scoring_day), scoring_day, training_day, model, stats)


def publish_day(scored: ScoredDay, out_root: str, k: int = 10) -> dict[str, str]:
    """Writes the day's predictions partition, summary document, alerts and top-k list.

    Each output replaces only the day's own partition, so a rerun of a day is idempotent.
    """
    paths = {name: f"{out_root}/{name}" for name in ("predictions", "summary", "alerts", "top_risk")}
    replace_partitions(scored.predictions, paths["predictions"], ["prediction_date"])
    spark = scored.predictions.sparkSession
    written = read_predictions(spark, paths["predictions"], scored.day)
    m = scored.model
    write_json_document(reports.summary_document(written, scored.day, m.version, m.stage),
                        f"{paths['summary']}/prediction_date={scored.day.isoformat()}")
    replace_day(reports.high_risk(written), paths["alerts"], "prediction_date", scored.day)
    replace_day(reports.top_risk_customers(written, k).withColumn("prediction_date", F.lit(scored.day)),
                paths["top_risk"], "prediction_date", scored.day)
    return paths


def read_predictions(spark: SparkSession, path: str, day: dt.date | None = None) -> DataFrame:
    df = spark.read.parquet(path)
    if day is not None:
        df = df.where(F.col("prediction_date") == F.lit(day))
    return df.select(*PREDICTION_COLUMNS)


def batch_score_day(spark: SparkSession, tables_dir: str, scoring_day: dt.date | None = None,
                    training_day: dt.date | None = None, model: LinearModel = CHAMPION,
                    model_name: str = DEFAULT_MODEL_NAME, out_root: str | None = None) -> DataFrame:
    """Weekly scoring job: resolve the version by tag, score the day, write predictions, summary,
    alerts and top 10, and return the day's written predictions."""
    scored = score_day(spark, tables_dir, scoring_day, training_day, model, model_name)
    out_root = out_root or new_run_folder(spark, "batch_score_day")
    paths = publish_day(scored, out_root)
    return read_predictions(spark, paths["predictions"], scored.day)


def filter_high_risk(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """The day's alert list: scores strictly above 0.7."""
    return reports.high_risk(score_day(spark, tables_dir, **params).predictions)


def risk_distribution(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Customers per risk band for the scored day, empty bands included."""
    return reports.risk_distribution(score_day(spark, tables_dir, **params).predictions)


def score_summary(spark: SparkSession, tables_dir: str, **params) -> DataFrame:
    """Count, mean, sample deviation, min, max and high-risk count of the day's scores."""
    s = score_day(spark, tables_dir, **params)
    return reports.score_summary(s.predictions, s.day, s.model.version, s.model.stage)


def prediction_summary_document(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                                **params) -> DataFrame:
    """The nested summary document of the scored day, written as JSON for the day."""
    s = score_day(spark, tables_dir, **params)
    doc = reports.summary_document(s.predictions, s.day, s.model.version, s.model.stage)
    out_root = out_root or new_run_folder(spark, "prediction_summary_document")
    path = write_json_document(doc, f"{out_root}/summary/prediction_date={s.day.isoformat()}")
    return spark.read.schema(doc.schema).json(path)


def top_risk_customers(spark: SparkSession, tables_dir: str, k: int = 10, **params) -> DataFrame:
    """The ``k`` highest-scoring high-risk customers of the day, ties by customer id."""
    return reports.top_risk_customers(score_day(spark, tables_dir, **params).predictions, k)


def score_all_days(spark: SparkSession, tables_dir: str, training_day: dt.date | None = None,
                   model: LinearModel = CHAMPION, days: list[dt.date] | None = None) -> DataFrame:
    """Every snapshot day (or the given days) scored as a day is, in one pass over the table.

    ``model`` is used as given (its version and stage included).
    """
    customers = read_table(spark, tables_dir, "customer_days")
    training_day = training_day or busiest_days(customers)[0]
    stats = fit_training_stats(customers, training_day)
    rows = customers if days is None else customers.where(F.col("snapshot_date").isin(*days))
    latest = latest_per_key(rows, ["customer_id", "snapshot_date"], "timestamp")
    prepared = prepare_rows(latest, stats, keep=("customer_id", "snapshot_date"))
    return score_prepared(prepared, model, F.col("snapshot_date"))


def prediction_monitoring(spark: SparkSession, tables_dir: str, training_day: dt.date | None = None,
                          model: LinearModel = CHAMPION, model_name: str | None = DEFAULT_MODEL_NAME) -> DataFrame:
    """Per prediction date and model version: predictions, mean score and high-risk count.

    With ``model_name`` the version is resolved by tag, as the day scoring job does.
    """
    if model_name is not None:
        model = resolve_model_by_tag(spark, tables_dir, model, model_name)
    return reports.prediction_monitoring(score_all_days(spark, tables_dir, training_day, model))


def day_batches(day_counts: list[tuple[dt.date, int]], rows_per_batch: int) -> list[list[dt.date]]:
    """Consecutive days grouped so each group holds at most ``rows_per_batch`` rows (a bigger day stands alone)."""
    batches, current, rows = [], [], 0
    for day, n in sorted(day_counts):
        if current and rows + n > rows_per_batch:
            batches.append(current)
            current, rows = [], 0
        current.append(day)
        rows += n
    if current:
        batches.append(current)
    return batches


def backfill_daily_scores(spark: SparkSession, tables_dir: str, training_day: dt.date | None = None,
                          model: LinearModel = CHAMPION, out_root: str | None = None,
                          rows_per_batch: int = 200_000_000, stop_after_batches: int | None = None,
                          model_name: str | None = DEFAULT_MODEL_NAME) -> DataFrame:
    """Scores every delivery day into its own predictions partition, resumably.

    Days are grouped into batches of about ``rows_per_batch`` input rows.  After a batch's
    partitions are written its days are appended to a progress table, and a restart skips the
    recorded days.  The model and training day are stored first and used again by a restart, whatever has
    been registered since.  A batch interrupted mid-write is redone in full, and each day's partition
    is replaced, never appended, so nothing repeats.
    """
    customers = read_table(spark, tables_dir, "customer_days")
    out_root = out_root or new_run_folder(spark, "backfill_daily_scores")
    predictions, progress = f"{out_root}/predictions", f"{out_root}/_finished_days"
    counts = day_counts(customers)
    done = set()
    if path_exists(spark, progress):
        done = {r[0] for r in spark.read.parquet(progress).collect()}
    todo = [(d, n) for d, n in counts if d not in done]
    settings = f"{out_root}/_settings"
    if not path_exists(spark, f"{settings}/_SUCCESS"):
        if model_name is not None:
            model = resolve_model_by_tag(spark, tables_dir, model, model_name)
        spark.createDataFrame([(training_day or busiest_days(counts)[0], model.intercept, list(model.weights), list(model.features), model.version, model.stage)],
                              "training_day date, intercept double, weights array<double>, features array<string>, version int, stage string") \
            .write.mode("overwrite").parquet(settings)
    training_day, intercept, weights, features, version, stage = spark.read.parquet(settings).first()
    model = LinearModel(intercept, tuple(weights), tuple(features), version, stage)
    for i, batch in enumerate(day_batches(todo, rows_per_batch)):
        if stop_after_batches is not None and i >= stop_after_batches:
            break
        scored = score_all_days(spark, tables_dir, training_day, model, days=batch)
        replace_partitions(scored, predictions, ["prediction_date"])
        append_parquet(spark.createDataFrame([(d,) for d in batch], "day date"), progress)
    columns = ["prediction_date", "customer_id", "churn_probability", "model_version", "model_stage", "risk_category"]
    if not path_exists(spark, predictions):
        return score_all_days(spark, tables_dir, training_day, model, days=[]).select(*columns)
    return spark.read.parquet(predictions).select(*columns)


def default_version_models(name: str, version: int) -> LinearModel:
    """Weights of a registered version when no artifact store is attached: the preset champion."""
    return CHAMPION


def score_day_by_stage(spark: SparkSession, tables_dir: str, model_name: str = DEFAULT_MODEL_NAME,
                       scoring_day: dt.date | None = None, training_day: dt.date | None = None,
                       models: Callable[[str, int], LinearModel] = default_version_models,
                       out_root: str | None = None) -> DataFrame:
    """Serving-side job: the Production version of ``model_name``, else its Staging version, scores
    the day; fails before writing anything when neither exists."""
    versions = read_table(spark, tables_dir, "model_versions")
    chosen = resolve_by_stage(versions).where(F.col("model_name") == model_name).first()
    if chosen is None:
        raise LookupError(f"model {model_name!r} has no Production or Staging version")
    model = models(model_name, int(chosen["version"])).with_version(int(chosen["version"]), chosen["stage"])
    scored = score_day(spark, tables_dir, scoring_day, training_day, model, model_name=None)
    out_root = out_root or new_run_folder(spark, "score_day_by_stage")
    replace_partitions(scored.predictions, f"{out_root}/predictions", ["prediction_date"])
    written = read_predictions(spark, f"{out_root}/predictions", scored.day)
    write_json_document(reports.summary_document(written, scored.day, model.version, model.stage),
                        f"{out_root}/summary/prediction_date={scored.day.isoformat()}")
    return written


def sanity_score_check(spark: SparkSession, tables_dir: str, scoring_day: dt.date | None = None,
                       training_day: dt.date | None = None, model: LinearModel = CHAMPION, n: int = 200,
                       out_root: str | None = None, model_name: str | None = DEFAULT_MODEL_NAME) -> DataFrame:
    """Smoke-scores the ``n`` smallest customer ids of the day with capture time and label removed,
    saves inputs and outputs, and reports missing and out-of-range scores."""
    customers = read_table(spark, tables_dir, "customer_days")
    if model_name is not None:
        model = resolve_model_by_tag(spark, tables_dir, model, model_name)
    if training_day is None or scoring_day is None:
        t, d = busiest_days(customers)
        training_day, scoring_day = training_day or t, scoring_day or d
    stats = fit_training_stats(customers, training_day)
    stand_in = (customers_of_day(customers, scoring_day).orderBy("customer_id").limit(n)
                .withColumn("timestamp", F.lit(None).cast("timestamp_ntz"))
                .withColumn("churn_probability", F.lit(None).cast("double")))
    out_root = out_root or new_run_folder(spark, "sanity_score_check")
    stand_in.write.mode("overwrite").parquet(f"{out_root}/inputs")
    inputs = spark.read.schema(stand_in.schema).parquet(f"{out_root}/inputs")
    scored = score_prepared(prepare_rows(inputs, stats), model, scoring_day)
    scored.write.mode("overwrite").parquet(f"{out_root}/outputs")
    out = spark.read.schema(scored.schema).parquet(f"{out_root}/outputs")
    p = F.col("churn_probability")
    return out.agg(
        F.count(F.lit(1)).alias("rows_scored"),
        F.count_if(p.isNull()).alias("null_scores"),
        F.count_if((p < 0) | (p > 1)).alias("out_of_range"),
        F.avg(p).alias("mean_score"),
    ).withColumn("model_version", F.lit(model.version).cast("int"))


def ab_test_scoring(spark: SparkSession, tables_dir: str, scoring_day: dt.date | None = None,
                    training_day: dt.date | None = None, champion: LinearModel = CHAMPION,
                    challenger: LinearModel = CHALLENGER, share: float = 0.1) -> DataFrame:
    """Scores a stable ``share`` of customers with the challenger and the rest with the champion."""
    customers = read_table(spark, tables_dir, "customer_days")
    if training_day is None or scoring_day is None:
        t, d = busiest_days(customers)
        training_day, scoring_day = training_day or t, scoring_day or d
    stats = fit_training_stats(customers, training_day)
    return score_ab(prepare_rows(customers_of_day(customers, scoring_day), stats), champion, challenger, share)


def _prepared_day(spark: SparkSession, tables_dir: str, day: dt.date | None):
    customers = read_table(spark, tables_dir, "customer_days")
    day = day or busiest_days(customers)[0]
    return prepare_training_set(customers, day)


def residuals(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
              model: LinearModel = CHAMPION) -> DataFrame:
    """Per test customer of the prepared day: actual label, the model's prediction and the error."""
    table = _prepared_day(spark, tables_dir, day).table
    pred = model.score()
    return (table.where(F.col("split") == "test")
            .select("customer_id", F.col("churn_probability").alias("actual"), pred.alias("predicted"),
                    (F.col("churn_probability") - pred).alias("error")))


def regression_metrics(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                       model: LinearModel = CHAMPION) -> DataFrame:
    """MSE, RMSE and R^2 of the given linear model on the train and test splits of a prepared day."""
    table = _prepared_day(spark, tables_dir, day).table
    return reports.regression_metrics(table, "churn_probability", model.score())


def score_customer_file(spark: SparkSession, csv_path: str, stats: ScalerStats, model: LinearModel,
                        out_path: str | None = None) -> DataFrame:
    """Scores a CSV export of customers: every input column plus score and right-closed band.

    The file is parsed with the snapshot schema; each row is prepared with the training
    statistics independently of the other rows, so a one-row file scores like the full file.
    """
    from tabscore.schemas import CUSTOMER_DAYS
    from tabscore.sources.sinks import write_csv
    from tabscore.sources.tables import read_csv

    rows = read_csv(spark, csv_path, CUSTOMER_DAYS)
    inputs = [f.name for f in CUSTOMER_DAYS.fields if f.name != "churn_probability"]
    score = model.score(scaled_feature_columns(stats))
    scored = rows.select(*inputs, score.alias("churn_probability"), risk_category(score).alias("risk_category"))
    if out_path:
        write_csv(scored, out_path)
        return read_csv(spark, out_path, scored.schema)
    return scored


def score_with_saved_model(model_path: str, customers: DataFrame, day: dt.date, version: int | None, stage: str | None) -> DataFrame:
    """Scores one day's customers with a saved model (preprocessing included), then stamps the version, stage
    and date and bands the scores, as the weekly job does."""
    scored = score_with_saved(model_path, customers_of_day(customers, day))
    return scored.select(
        "customer_id",
        F.col("prediction").alias("churn_probability"),
        F.lit(version).cast("int").alias("model_version"),
        F.lit(stage).cast("string").alias("model_stage"),
        F.lit(day).cast("date").alias("prediction_date"),
        risk_category("prediction").alias("risk_category"),
    )
