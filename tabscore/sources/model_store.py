"""Saved models with the tables that track them: training runs, and registered versions that later jobs count from."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.operators.registry import latest_versions
from tabscore.schemas import MODEL_RUNS, MODEL_VERSIONS
from tabscore.session import path_exists


class ModelStore:
    """A folder of models, runs and version rows, on top of the versions that are ``registered`` elsewhere.

    Rows are appended in the layouts of ``model_runs`` and ``model_versions``.  A model is saved before its
    version row is written, so a version always has its model.  One writer at a time may register.
    """

    def __init__(self, spark: SparkSession, root: str, registered: DataFrame):
        self.spark, self.root, self.registered = spark, root.rstrip("/"), registered

    def _appended(self, name: str, schema) -> DataFrame:
        path = f"{self.root}/{name}"
        return self.spark.read.schema(schema).parquet(path) if path_exists(self.spark, path) else self.spark.createDataFrame([], schema)

    def model_path(self, run_id: str) -> str:
        return f"{self.root}/models/{run_id}"

    def runs(self) -> DataFrame:
        """The runs recorded in this store."""
        return self._appended("model_runs", MODEL_RUNS)

    def versions(self) -> DataFrame:
        """All registered versions, those of this store included."""
        return self.registered.select(MODEL_VERSIONS.names).union(self._appended("model_versions", MODEL_VERSIONS))

    def record_runs(self, rows: list[tuple]) -> None:
        """Appends runs, given as tuples in the layout of ``model_runs``."""
        self.spark.createDataFrame(rows, MODEL_RUNS).coalesce(1).write.mode("append").parquet(f"{self.root}/model_runs")

    def append_versions(self, rows: DataFrame) -> DataFrame:
        """Appends version rows, stamped with the time, and returns ``rows`` as a small stored copy."""
        stamped = rows.withColumn("created_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None))).collect()  # one per model name
        if stamped:
            small = self.spark.createDataFrame([tuple(r[c] for c in MODEL_VERSIONS.names) for r in stamped], MODEL_VERSIONS)
            small.coalesce(1).write.mode("append").parquet(f"{self.root}/model_versions")
        return self.spark.createDataFrame([tuple(r)[:-1] for r in stamped], rows.schema)

    def register(self, model_name: str, run_id: str, tags: dict[str, str]) -> int:
        """Registers the model saved for ``run_id`` as the next version of ``model_name``."""
        current = latest_versions(self.versions().where(F.col("model_name") == model_name)).first()
        version = (current["max_version"] if current else 0) + 1
        row = (model_name, version, run_id, "None", [(k, v) for k, v in tags.items()], None, self.model_path(run_id))
        self.append_versions(self.spark.createDataFrame([row], MODEL_VERSIONS).drop("created_at"))
        return version

    def version(self, model_name: str, version: int):
        """The row of a registered version, whose ``source`` is where its model lies."""
        row = self.versions().where((F.col("model_name") == model_name) & (F.col("version") == version)).first()
        if row is None:
            raise LookupError(f"model {model_name!r} has no version {version}")
        return row
