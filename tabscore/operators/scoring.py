"""Scoring with a linear churn model, risk banding, stamping and A/B arm assignment."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.functions.columns import risk_category
from tabscore.functions.hashing import unit_uniform
from tabscore.schemas import CUSTOMER_KEY, MODEL_FEATURES

PREDICTION_COLUMNS = ["customer_id", "churn_probability", "model_version", "model_stage", "prediction_date",
                      "risk_category"]


@dataclass(frozen=True)
class LinearModel:
    """churn_probability = intercept + sum of weight x feature over the prepared features (not clamped)."""

    intercept: float
    weights: tuple[float, ...]
    features: tuple[str, ...] = field(default=tuple(MODEL_FEATURES))
    version: int | None = None
    stage: str | None = None

    def __post_init__(self) -> None:
        if len(self.weights) != len(self.features):
            raise ValueError(f"{len(self.weights)} weights for {len(self.features)} features")

    def score(self, columns: dict[str, Column] | None = None) -> Column:
        """The score as a Column over the feature columns (or over given feature expressions)."""
        total = F.lit(float(self.intercept))
        for f, w in zip(self.features, self.weights):
            x = columns[f] if columns is not None else F.col(f)
            total = total + F.lit(float(w)) * x.cast("double")
        return total

    def with_version(self, version: int | None, stage: str | None = None) -> "LinearModel":
        return replace(self, version=version, stage=stage)


def score_prepared(prepared: DataFrame, model: LinearModel, day: dt.date | Column, key: str = CUSTOMER_KEY) -> DataFrame:
    """Predictions table: score, model version and stage, prediction date and right-closed risk band.

    ``day`` is a date, or a date column when several days are scored at once.
    """
    date = day if isinstance(day, Column) else F.lit(day)
    scored = prepared.select(
        F.col(key),
        model.score().alias("churn_probability"),
        F.lit(model.version).cast("int").alias("model_version"),
        F.lit(model.stage).cast("string").alias("model_stage"),
        date.cast("date").alias("prediction_date"),
    )
    return scored.withColumn("risk_category", risk_category("churn_probability"))


def ab_arm(key: str | Column, challenger_share: float = 0.1, salt: str = "ab-arm") -> Column:
    """'B' for a stable ``challenger_share`` of keys (by hash of the key alone), else 'A'."""
    return F.when(unit_uniform(salt, key) < F.lit(challenger_share), "B").otherwise("A")


def score_ab(prepared: DataFrame, champion: LinearModel, challenger: LinearModel, share: float = 0.1,
             key: str = CUSTOMER_KEY) -> DataFrame:
    """Scores each row with the model of its arm; records the arm and the version that scored it."""
    arm = ab_arm(key, share)
    score = F.when(arm == "B", challenger.score()).otherwise(champion.score())
    version = F.when(arm == "B", F.lit(challenger.version)).otherwise(F.lit(champion.version)).cast("int")
    return prepared.select(F.col(key), arm.alias("arm"), version.alias("model_version"),
                           score.alias("churn_probability"), risk_category(score).alias("risk_category"))
