"""Watching data and scores between trainings: drift of inputs and scores, and customers who become high risk."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.functions.columns import HIGH_RISK_THRESHOLD
from tabscore.operators.dedup import latest_per_key
from tabscore.operators.drift import distribution_drift
from tabscore.operators.preparation import fit_training_stats, prepare_rows
from tabscore.operators.scoring import LinearModel
from tabscore.plans.defaults import CHAMPION, busiest_days
from tabscore.plans.scoring import score_all_days
from tabscore.schemas import CATEGORICAL_INPUTS, NUMERIC_INPUTS
from tabscore.sources.tables import read_table


def feature_drift_report(spark: SparkSession, tables_dir: str, training_day: dt.date | None = None) -> DataFrame:
    """Per delivery day and model input: the share of missing values, and how far the others have moved from
    the training day."""
    customers = read_table(spark, tables_dir, "customer_days")
    training_day = training_day or busiest_days(customers)[0]
    latest = latest_per_key(customers, ["customer_id", "snapshot_date"], "timestamp")
    return distribution_drift(spark, latest, "snapshot_date", training_day, NUMERIC_INPUTS, [*CATEGORICAL_INPUTS, "has_mobile_app"])


def score_drift_by_region(spark: SparkSession, tables_dir: str, training_day: dt.date | None = None,
                          model: LinearModel = CHAMPION) -> DataFrame:
    """Per scoring day and region: customers, their mean score and its shift from the training day's.

    Regions are told apart exactly, as the model sees them; customers without one form a group of their own.
    """
    customers = read_table(spark, tables_dir, "customer_days")
    training_day = training_day or busiest_days(customers)[0]
    stats = fit_training_stats(customers, training_day)
    latest = latest_per_key(customers, ["customer_id", "snapshot_date"], "timestamp")
    scored = prepare_rows(latest, stats, keep=("snapshot_date", "region")).select("snapshot_date", "region", model.score().alias("score"))
    means = scored.groupBy(F.col("snapshot_date").alias("prediction_date"), "region").agg(F.count("*").alias("customers"), F.avg("score").alias("mean_score"))
    at_training = F.max(F.when(F.col("prediction_date") == F.lit(training_day), F.col("mean_score"))).over(Window.partitionBy("region"))
    return means.withColumn("shift", F.col("mean_score") - at_training)


def new_high_risk_customers(spark: SparkSession, tables_dir: str, training_day: dt.date | None = None,
                            model: LinearModel = CHAMPION) -> DataFrame:
    """Customers whose score is above 0.7 while their previous one, however old, was not or doesn't exist."""
    scores = score_all_days(spark, tables_dir, training_day, model).select("prediction_date", "customer_id", "churn_probability")
    history = Window.partitionBy("customer_id").orderBy("prediction_date")
    return (scores.withColumns({"previous_date": F.lag("prediction_date").over(history), "previous_score": F.lag("churn_probability").over(history)})
            .where((F.col("churn_probability") > HIGH_RISK_THRESHOLD)
                   & (F.col("previous_score").isNull() | (F.col("previous_score") <= HIGH_RISK_THRESHOLD))))
