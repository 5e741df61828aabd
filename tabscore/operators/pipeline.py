"""Persistable pipeline stages: the churn feature preparation and a linear scorer.

A fitted model is saved as one ``PipelineModel``: ``ChurnFeatures`` (frozen levels and training
statistics held in Params) followed by the regressor, so loading the model brings its
preprocessing with it and scoring raw snapshot rows needs nothing else.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame

from tabscore.operators.preparation import scaled_feature_columns
from tabscore.operators.forest import Forest
from tabscore.operators.scaling import ScalerStats
from tabscore.operators.scoring import LinearModel
from tabscore.operators.training import BoostedTrees
from tabscore.session import path_exists


class ChurnFeatures(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Replaces raw snapshot columns by the prepared model features (derived, encoded, zero-filled,
    scaled with the training statistics held in this stage's Params)."""

    features = Param(Params._dummy(), "features", "prepared feature names, in model order",
                     typeConverter=TypeConverters.toListString)
    means = Param(Params._dummy(), "means", "training mean per feature", typeConverter=TypeConverters.toListFloat)
    scales = Param(Params._dummy(), "scales", "training scale per feature", typeConverter=TypeConverters.toListFloat)

    def __init__(self, stats: ScalerStats | None = None):
        super().__init__()
        if stats is not None:
            self._set(features=list(stats.features), means=[m if m is not None else 0.0 for m in stats.means],
                      scales=list(stats.scales))

    def stats(self) -> ScalerStats:
        return ScalerStats(tuple(self.getOrDefault(self.features)), 0, tuple(self.getOrDefault(self.means)),
                           tuple(self.getOrDefault(self.scales)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumns(scaled_feature_columns(self.stats()))


class LinearScorer(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """Adds ``prediction`` = intercept + sum of weight x feature."""

    intercept = Param(Params._dummy(), "intercept", "intercept", typeConverter=TypeConverters.toFloat)
    weights = Param(Params._dummy(), "weights", "one weight per feature", typeConverter=TypeConverters.toListFloat)
    features = Param(Params._dummy(), "features", "feature names", typeConverter=TypeConverters.toListString)

    def __init__(self, model: LinearModel | None = None):
        super().__init__()
        if model is not None:
            self._set(intercept=model.intercept, weights=list(model.weights), features=list(model.features))

    def model(self) -> LinearModel:
        return LinearModel(self.getOrDefault(self.intercept), tuple(self.getOrDefault(self.weights)),
                           tuple(self.getOrDefault(self.features)))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return dataset.withColumn("prediction", self.model().score())


def linear_pipeline(stats: ScalerStats, model: LinearModel) -> PipelineModel:
    return PipelineModel(stages=[ChurnFeatures(stats), LinearScorer(model)])


def save_trees(stats: ScalerStats, model: BoostedTrees | Forest, path: str) -> None:
    """Saves boosted trees or a forest, which aren't pipeline stages, with their preprocessing beside them."""
    model.save(path)
    ChurnFeatures(stats).save(f"{path}/preprocessing")


def score_with_saved(path: str, rows: DataFrame) -> DataFrame:
    """Raw snapshot rows with the ``prediction`` of the model saved at ``path``, of whatever kind it is."""
    spark = rows.sparkSession
    if path_exists(spark, f"{path}/preprocessing"):
        kind = Forest if path_exists(spark, f"{path}/forest") else BoostedTrees
        return kind.load(path).transform(ChurnFeatures.load(f"{path}/preprocessing").transform(rows))
    return score_with_pipeline(PipelineModel.load(path), rows)


def score_with_pipeline(model: PipelineModel, rows: DataFrame) -> DataFrame:
    """Raw snapshot rows with the model's ``prediction`` added (vector columns dropped)."""
    out = model.transform(rows)
    return out.drop("features") if "features" in out.columns else out
