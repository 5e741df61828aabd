"""Hourly serving metrics per model, kept current from the request stream."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.columns import HIGH_RISK_THRESHOLD
from tabscore.operators.scaling import ScalerStats
from tabscore.operators.scoring import LinearModel
from tabscore.operators.validation import parse_request_records
from tabscore.plans.defaults import CHAMPION, DEFAULT_MODEL_NAME
from tabscore.plans.serving import record_score, request_stats
from tabscore.schemas import SCORING_REQUESTS
from tabscore.session import new_run_folder, shared_root
from tabscore.sources.sinks import replace_partitions
from tabscore.streaming.common import file_stream, run_until_drained, table_source

_COUNTED = "model_name string, failed long, records long, total double, high long"
_CHANGE = f"received_at timestamp_ntz, {_COUNTED}, requests long"


def request_measures(requests: DataFrame, stats: ScalerStats, model: LinearModel, default_model_name: str) -> DataFrame:
    """What each request adds to its hour: whether it failed, else its records, the sum of their scores, and how
    many are high."""
    records = parse_request_records(F.col("body"))
    judged = requests.select("request_id", "received_at", F.coalesce("model_name", F.lit(default_model_name)).alias("model_name"), records.alias("records"))
    failed = F.col("records").isNull() | F.exists("records", lambda r: F.size(r["failures"]) > 0)
    scores = F.when(failed, F.array().cast("array<double>")).otherwise(F.transform("records", lambda r: record_score(r, stats, model)))
    scored = judged.select("request_id", "received_at", "model_name", failed.cast("long").alias("failed"), scores.alias("scores"))
    return scored.select("request_id", "received_at", "model_name", "failed", F.size("scores").cast("long").alias("records"),
                         F.aggregate("scores", F.lit(0.0), lambda a, x: a + x).alias("total"),
                         F.size(F.filter("scores", lambda x: x > HIGH_RISK_THRESHOLD)).cast("long").alias("high"))


def _take_back(key: tuple, copies: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
    """The change that new copies of a request make: nothing, or its earliest copy now counts instead of another."""
    old = state.get if state.exists else None
    first = min((row for frame in copies for row in frame.drop(columns="request_id").itertuples(index=False, name=None)), key=lambda r: r[0])
    micros = int(pd.Timestamp(first[0]).value // 1000)
    if old is None or micros < old[0]:
        state.update((micros, *first[1:]))
        rows = [(*first, 1)]
        if old is not None:
            rows.append((pd.Timestamp(old[0], unit="us"), old[1], -old[2], -old[3], -old[4], -old[5], -1))
        yield pd.DataFrame(rows, columns=["received_at", "model_name", "failed", "records", "total", "high", "requests"])


def serving_metrics_stream(spark: SparkSession, tables_dir: str, training_day: dt.date | None = None, model: LinearModel = CHAMPION,
                           default_model_name: str = DEFAULT_MODEL_NAME, out_root: str | None = None,
                           source_folder: str | None = None, max_files_per_trigger: int | None = None) -> DataFrame:
    """Per hour and model: requests, failures, predictions, mean score and high-risk count; returned once the
    stream is drained.

    Each request counts once, in the hour when it was first received.  The stream remembers what a request
    counted as; if an earlier copy turns up, however late, it takes that back and counts the earlier one.  A
    micro-batch adds one row of changes per hour and model it touches, and readers sum these.  Progress and memory are in
    the checkpoint under ``out_root``, and a repeated micro-batch replaces its own changes.
    """
    shared_root(spark)
    out_root = out_root or new_run_folder(spark, "serving_metrics_stream")
    source = file_stream(spark, source_folder or table_source(tables_dir, "scoring_requests"), SCORING_REQUESTS, max_files_per_trigger)
    measures = request_measures(source, request_stats(spark, tables_dir, training_day), model, default_model_name)
    changes = measures.groupBy("request_id").applyInPandasWithState(
        _take_back, _CHANGE, f"received_at long, {_COUNTED}", "append", "NoTimeout")

    def add_changes(batch: DataFrame, batch_id: int) -> None:
        sums = [F.sum(c).alias(c) for c in ("requests", "failed", "records", "total", "high")]
        hourly = batch.groupBy(F.date_trunc("hour", "received_at").cast("timestamp_ntz").alias("hour"), "model_name").agg(*sums)
        replace_partitions(hourly.withColumn("batch_id", F.lit(batch_id)), f"{out_root}/changes", ["batch_id"])

    query = (changes.writeStream.foreachBatch(add_changes).option("checkpointLocation", f"{out_root}/_checkpoints/metrics")
             .trigger(availableNow=True).start())
    run_until_drained(query)
    return current_metrics(spark, out_root)


def current_metrics(spark: SparkSession, out_root: str) -> DataFrame:
    """The metrics of all requests seen so far."""
    changes = spark.read.schema("hour timestamp_ntz, model_name string, requests long, failed long, records long, total double, "
                                "high long").parquet(f"{out_root}/changes")
    sums = changes.groupBy("hour", "model_name").agg(*[F.sum(c).alias(c) for c in changes.columns[2:]]).where("requests > 0")
    return sums.select("hour", "model_name", "requests", "failed", F.col("records").alias("prediction_count"),
                       F.when(F.col("records") > 0, F.col("total") / F.col("records")).alias("avg_churn_score"),
                       F.col("high").alias("high_risk_count"))
