"""Aggregate reports over scores, labels and measurements."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabscore.functions.columns import HIGH_RISK_THRESHOLD, RISK_BANDS, nan_to_null

BAND_NAMES = [b[0] for b in RISK_BANDS]


def _band_counts(scored: DataFrame) -> list[Column]:
    return [F.count_if(F.col("risk_category") == b).alias(b) for b in BAND_NAMES]


def risk_distribution(scored: DataFrame) -> DataFrame:
    """Exactly one row per band with its customer count (0 when empty); unbanded rows are not counted."""
    counts = scored.agg(*_band_counts(scored))
    stack = ", ".join(f"'{b}', `{b}`" for b in BAND_NAMES)
    return counts.selectExpr(f"stack({len(BAND_NAMES)}, {stack}) as (risk_category, customers)")


def _score_stats(p: Column) -> list[Column]:
    return [
        F.avg(p).alias("mean"),
        F.stddev_samp(p).alias("std"),
        F.min(p).alias("min"),
        F.max(p).alias("max"),
        F.count_if(p > HIGH_RISK_THRESHOLD).alias("high_risk_count"),
    ]


def score_summary(scored: DataFrame, day: dt.date, version: int | None, stage: str | None) -> DataFrame:
    """Count, mean, sample deviation, min, max and count above 0.7 of the day's scores."""
    p = nan_to_null("churn_probability")
    return scored.agg(F.count(F.lit(1)).alias("total_customers"), *_score_stats(p)).select(
        F.lit(day).cast("date").alias("prediction_date"),
        "total_customers",
        F.lit(version).cast("int").alias("model_version"),
        F.lit(stage).cast("string").alias("model_stage"),
        "mean", "std", "min", "max", "high_risk_count",
    )


def summary_document(scored: DataFrame, day: dt.date, version: int | None, stage: str | None) -> DataFrame:
    """The nested one-row summary: totals, model, band counts as a map, score statistics as a struct."""
    p = nan_to_null("churn_probability")
    agg = scored.agg(F.count(F.lit(1)).alias("total_customers"), *_band_counts(scored), *_score_stats(p))
    return agg.select(
        F.lit(day).cast("date").alias("prediction_date"),
        "total_customers",
        F.lit(version).cast("int").alias("model_version"),
        F.lit(stage).cast("string").alias("model_stage"),
        F.create_map(*[x for b in BAND_NAMES for x in (F.lit(b), F.col(b))]).alias("risk_distribution"),
        F.struct("mean", "std", "min", "max", "high_risk_count").alias("churn_stats"),
    )


def high_risk(scored: DataFrame) -> DataFrame:
    """Scores strictly above 0.7 (values above 1 included, null never)."""
    return scored.where(F.col("churn_probability") > HIGH_RISK_THRESHOLD)


def top_risk_customers(scored: DataFrame, k: int = 10, key: str = "customer_id") -> DataFrame:
    """The ``k`` highest high-risk scores, ties by key; a bounded top-k, not a table sort."""
    top = (high_risk(scored).select(key, "churn_probability")
           .orderBy(F.col("churn_probability").desc(), F.col(key).asc()).limit(k))
    rank = F.row_number().over(Window.orderBy(F.col("churn_probability").desc(), F.col(key).asc()))
    return top.select(rank.cast("int").alias("rank"), key, "churn_probability")


def prediction_monitoring(predictions: DataFrame) -> DataFrame:
    """Per prediction date and model version: predictions, mean score and count above 0.7."""
    p = nan_to_null("churn_probability")
    return predictions.groupBy("prediction_date", "model_version").agg(
        F.count(F.lit(1)).alias("predictions"),
        F.avg(p).alias("mean_score"),
        F.count_if(p > HIGH_RISK_THRESHOLD).alias("high_risk"),
    )


def regression_metrics(df: DataFrame, label: str, prediction: str | Column, by: str = "split",
                       with_mse: bool = True) -> DataFrame:
    """Per group: n, MSE, RMSE and R^2 = 1 - MSE / population variance of the label.

    Rows with a null label are left out.  When the label is constant, R^2 is 1 for a perfect
    fit and 0 otherwise.
    """
    pred = F.col(prediction) if isinstance(prediction, str) else prediction
    err = F.col(label) - pred
    agg = (df.where(F.col(label).isNotNull())
           .groupBy(by).agg(F.count(F.lit(1)).alias("n"), F.avg(err * err).alias("mse"),
                            F.var_pop(label).alias("var")))
    r2 = (F.when(F.col("var") == 0, F.when(F.col("mse") == 0, 1.0).otherwise(0.0))
          .otherwise(1.0 - F.col("mse") / F.col("var")))
    cols = [by, "n"] + (["mse"] if with_mse else []) + [F.sqrt("mse").alias("rmse"), r2.alias("r2")]
    return agg.select(*cols)


def category_stats(df: DataFrame, category: str = "category", value: str = "value") -> DataFrame:
    """Per exact non-null category: mean, total (0 if none), count and mean square of the non-null values.

    NaN counts as missing.  Spark aggregates partially on the map side, so a dominant
    category does not gather its rows in one task.
    """
    v = nan_to_null(value)
    return (df.where(F.col(category).isNotNull())
            .groupBy(category)
            .agg(F.avg(v).alias("avg_value"),
                 F.coalesce(F.sum(v), F.lit(0.0)).alias("total_value"),
                 F.count(v).alias("value_count"),
                 F.avg(v * v).alias("avg_value_squared")))
