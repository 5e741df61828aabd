"""Jobs over the tracked runs and the model registry tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabscore.operators import registry as R
from tabscore.session import new_run_folder
from tabscore.sources.model_store import ModelStore
from tabscore.sources.tables import read_table


def _runs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_runs")


def _versions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "model_versions")


def run_metrics_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs flattened to one row each with main parameters and train/test metrics as columns."""
    return R.run_metrics_table(_runs(spark, tables_dir))


def recent_runs(spark: SparkSession, tables_dir: str, k: int = 5) -> DataFrame:
    """Each experiment's ``k`` most recent runs with RMSE and R^2."""
    return R.recent_runs(_runs(spark, tables_dir), k)


def select_best_model(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The winning finished run per model name and training date."""
    return R.select_best_model(_runs(spark, tables_dir)).drop("artifact_uri")


def version_best_models(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Registers each name's latest winner as its next version, tagged ready and staging.

    The rows are appended to the ``ModelStore`` in ``out_root``, from which a later run counts on.
    """
    store = ModelStore(spark, out_root or new_run_folder(spark, "version_best_models"), _versions(spark, tables_dir))
    return store.append_versions(R.version_best_models(_runs(spark, tables_dir), store.versions()))


def resolve_by_tag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: highest version tagged stage=staging, else the highest version."""
    return R.resolve_by_tag(_versions(spark, tables_dir))


def resolve_by_stage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per name: highest Production version, else highest Staging version."""
    return R.resolve_by_stage(_versions(spark, tables_dir))


def resolve_by_version(spark: SparkSession, tables_dir: str, pinned: int | None = None) -> DataFrame:
    """Per name: the numerically highest version, or the pinned one."""
    return R.resolve_by_version(_versions(spark, tables_dir), pinned)


def model_lineage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each version's training date, from its tag or else its run."""
    return R.model_lineage(_versions(spark, tables_dir), _runs(spark, tables_dir))
