"""Tracked runs and registered model versions as tables: flatten, rank, select, version and resolve.

Every query groups by model name (and training date), so one job serves any number of models.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.operators.topk import top_k_per_group


def entry_value(entries: str, key: str) -> Column:
    """Value of the first ``{key, value}`` entry with exactly this key, else null."""
    return F.try_element_at(F.filter(F.col(entries), lambda e: e["key"] == F.lit(key)), F.lit(1))["value"]


def has_entry(entries: str, key: str) -> Column:
    return F.exists(F.col(entries), lambda e: e["key"] == F.lit(key))


def entry_or_fallback(entries: str, key: str, fallback: str) -> Column:
    """The ``key`` entry's value when the key is present (even with a null value), else ``fallback``'s."""
    return F.when(has_entry(entries, key), entry_value(entries, key)).otherwise(entry_value(entries, fallback))


def whole_number(text: Column) -> Column:
    """Text holding a whole number as an int; null for null, fractional or non-numeric text."""
    return F.when(text.rlike(r"^\s*[+-]?[0-9]+\s*$"), text.try_cast("int"))


def run_metrics_table(runs: DataFrame) -> DataFrame:
    """One row per run with n_estimators, max_depth and train/test RMSE and R^2 as columns."""
    return runs.select(
        "run_id", "experiment", "model_name", "model_type", "ordinal", "data_date", "start_time", "status",
        whole_number(entry_value("params", "n_estimators")).alias("n_estimators"),
        whole_number(entry_value("params", "max_depth")).alias("max_depth"),
        entry_value("metrics", "train_rmse").alias("train_rmse"),
        entry_value("metrics", "train_r2").alias("train_r2"),
        entry_or_fallback("metrics", "test_rmse", "rmse").alias("test_rmse"),
        entry_or_fallback("metrics", "test_r2", "r2").alias("test_r2"),
    )


def recent_runs(runs: DataFrame, k: int = 5) -> DataFrame:
    """Each experiment's ``k`` latest runs (start time descending, run id ascending) with RMSE and R^2."""
    flat = runs.select(
        "experiment", "run_id", "start_time", "status",
        entry_or_fallback("metrics", "test_rmse", "rmse").alias("rmse"),
        entry_or_fallback("metrics", "test_r2", "r2").alias("r2"),
    )
    ranked = top_k_per_group(flat, ["experiment"], [F.col("start_time").desc(), F.col("run_id").asc()], k, "rank")
    return ranked.select("experiment", F.col("rank").cast("int"), "run_id", "start_time", "status", "rmse", "r2")


def select_best_model(runs: DataFrame) -> DataFrame:
    """Per (model name, training date): the finished run with the lowest test RMSE.

    Ties go to the lower ordinal (linear, forest, boosting), then the earlier start, then the
    smaller run id.  A group with no candidate keeps a row with null run, type and RMSE.
    """
    rmse = entry_value("metrics", "test_rmse")
    candidate = (F.col("status") == "FINISHED") & rmse.isNotNull() & ~F.isnan(rmse)
    order = F.when(candidate, F.struct(rmse.alias("r"), F.col("ordinal").alias("o"),
                                       F.col("start_time").alias("t"), F.col("run_id").alias("id")))
    best = (runs.where(F.col("data_date").isNotNull())
            .groupBy("model_name", "data_date")
            .agg(F.min_by(F.struct(F.col("run_id"), F.col("model_type"), rmse.alias("test_rmse"),
                                   F.col("artifact_uri")), order).alias("w")))
    return best.select("model_name", "data_date", "w.run_id", "w.model_type", "w.test_rmse", "w.artifact_uri")


def latest_versions(versions: DataFrame) -> DataFrame:
    """Per model name, its numerically largest registered version."""
    return versions.groupBy("model_name").agg(F.max("version").alias("max_version"))


def version_best_models(runs: DataFrame, versions: DataFrame) -> DataFrame:
    """New version rows: each name's winner of its latest training date as the next version number.

    Tags are exactly deployment_status=ready, stage=staging and training_date; the stage is
    'None'.  Names whose latest date has no candidate get no row.
    """
    best = select_best_model(runs)
    latest = (best.groupBy("model_name")
              .agg(F.max_by(F.struct("run_id", "artifact_uri", "data_date"), F.col("data_date")).alias("w"))
              .where(F.col("w.run_id").isNotNull()))
    joined = latest.join(latest_versions(versions), "model_name", "left")
    return joined.select(
        "model_name",
        (F.coalesce(F.col("max_version"), F.lit(0)) + 1).cast("long").alias("version"),
        F.col("w.run_id").alias("run_id"),
        F.lit("None").alias("stage"),
        F.array(_tag("deployment_status", F.lit("ready")), _tag("stage", F.lit("staging")),
                _tag("training_date", F.date_format("w.data_date", "yyyy-MM-dd"))).alias("tags"),
        F.col("w.artifact_uri").alias("source"),
    )


def deployment_status(tags: list) -> str:
    """The value of a version's deployment_status tag, 'unknown' where it has none."""
    return next((t["value"] for t in tags or () if t["key"] == "deployment_status"), None) or "unknown"


def _tag(key: str, value: Column) -> Column:
    return F.struct(F.lit(key).alias("key"), value.alias("value"))


def _is_tagged_staging() -> Column:
    return F.exists(F.col("tags"), lambda t: (t["key"] == F.lit("stage")) & (t["value"] == F.lit("staging")))


def resolve_by_tag(versions: DataFrame, extra: tuple[str, ...] = ()) -> DataFrame:
    """Per name: the highest version tagged stage=staging, else the highest version (by_tag false).

    ``extra`` names further columns of the chosen row to carry along.
    """
    tagged = _is_tagged_staging()
    carried = ["version", "run_id", "source", *extra]
    return (versions.groupBy("model_name")
            .agg(F.max_by(F.struct(*[F.col(c) for c in carried], tagged.alias("by_tag")),
                          F.struct(tagged, F.col("version"))).alias("w"))
            .select("model_name", "w.version", "w.run_id", "w.source", "w.by_tag", *[f"w.{c}" for c in extra]))


def resolve_by_stage(versions: DataFrame) -> DataFrame:
    """Per name with a Production or Staging version: the highest Production, else the highest Staging."""
    prod = F.col("stage") == "Production"
    return (versions.where(F.col("stage").isin("Production", "Staging"))
            .groupBy("model_name")
            .agg(F.max_by(F.struct("version", "stage", "run_id", "source"), F.struct(prod, F.col("version")))
                 .alias("w"))
            .select("model_name", "w.version", "w.stage", "w.run_id", "w.source"))


def resolve_by_version(versions: DataFrame, pinned: int | None = None) -> DataFrame:
    """Per name: the numerically highest version, or the pinned version where the name has it."""
    if pinned is not None:
        return (versions.where(F.col("version") == F.lit(pinned))
                .dropDuplicates(["model_name", "version"])
                .select("model_name", "version", "stage", "run_id", "source"))
    return (versions.groupBy("model_name")
            .agg(F.max_by(F.struct("version", "stage", "run_id", "source"), F.col("version")).alias("w"))
            .select("model_name", "w.version", "w.stage", "w.run_id", "w.source"))


def model_lineage(versions: DataFrame, runs: DataFrame) -> DataFrame:
    """Each version's training date: its training_date tag, else its run's data date, else null."""
    tag_date = F.to_date(F.try_to_timestamp(entry_value("tags", "training_date"), F.lit("yyyy-MM-dd")))
    v = versions.select("model_name", "version", "run_id", tag_date.alias("tag_date"))
    r = runs.select(F.col("run_id").alias("r_run_id"), F.col("data_date").alias("run_date"))
    joined = v.join(r, v["run_id"] == r["r_run_id"], "left")
    return joined.select(
        "model_name", "version", "run_id",
        F.coalesce("tag_date", "run_date").alias("training_date"),
        F.when(F.col("tag_date").isNotNull(), "tag").when(F.col("run_date").isNotNull(), "run").alias("date_from"),
    )
