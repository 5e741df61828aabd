"""Activity-stream ingest: one row per event id in a clean event table partitioned by event date."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.columns import normalized_token
from tabscore.schemas import ACCOUNT_EVENTS
from tabscore.session import new_run_folder
from tabscore.streaming.common import existing, file_stream, run_until_drained, table_source

EVENT_COLUMNS = [f.name for f in ACCOUNT_EVENTS.fields] + ["event_date"]


def clean_batch(batch: DataFrame) -> DataFrame:
    """A micro-batch once per event id, event type trimmed and lower-cased, event date added."""
    return (batch.dropDuplicates(["event_id"])
            .withColumn("event_type", normalized_token("event_type"))
            .withColumn("event_date", F.to_date("event_timestamp")))


def append_new_events(batch: DataFrame, store: str, keep_new: bool = True) -> DataFrame | None:
    """Appends the batch's events whose id is not yet in ``store``; returns the rows appended.

    Only the store partitions of the batch's event dates are read for the check, so the cost
    follows the batch, not the history.  A replayed batch finds its earlier rows and appends
    nothing twice.  With ``keep_new`` the appended rows are checkpointed and returned (they
    cannot be recomputed after the append, which changes the check's answer).
    """
    spark = batch.sparkSession
    clean = clean_batch(batch)
    new = clean
    if existing(spark, store):
        dates = [r[0] for r in clean.select("event_date").distinct().collect()]
        seen = (spark.read.parquet(store).where(F.col("event_date").isin(*dates))
                .select("event_date", "event_id"))
        new = clean.join(seen, ["event_date", "event_id"], "left_anti")
    new = new.select(*EVENT_COLUMNS)
    if keep_new:
        new = new.checkpoint(eager=True)
    new.hint("rebalance", "event_date").write.mode("append").partitionBy("event_date").parquet(store)
    return new if keep_new else None


def ingest_stream(spark: SparkSession, source: DataFrame, store: str, checkpoint: str) -> None:
    """Runs the ingest over everything available in ``source`` and stops."""
    query = (source.writeStream
             .foreachBatch(lambda batch, batch_id: append_new_events(batch, store, keep_new=False))
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True)
             .start())
    run_until_drained(query)


def account_events_stream_ingest(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                                 source_folder: str | None = None,
                                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingests the activity stream (by default the account_events file of ``tables_dir``) and returns
    the clean event table."""
    from tabscore.session import shared_root

    shared_root(spark)
    out_root = out_root or new_run_folder(spark, "account_events_stream_ingest")
    source = file_stream(spark, source_folder or table_source(tables_dir, "account_events"), ACCOUNT_EVENTS, max_files_per_trigger)
    store = f"{out_root}/events"
    ingest_stream(spark, source, store, f"{out_root}/_checkpoints/ingest")
    return spark.read.parquet(store).select(*EVENT_COLUMNS)
