"""Feature-store jobs: user statistics, point-in-time training frames, the online table and lookups,
daily activity features, snapshot enrichment and the example category ETL."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.columns import timestamp_literal
from tabscore.operators import feature_views as FV
from tabscore.operators.preparation import customers_of_day
from tabscore.operators.reports import category_stats
from tabscore.plans.defaults import DEFAULT_EVENT_TIME, busiest_days
from tabscore.schemas import HOURLY_MEASURES
from tabscore.session import new_run_folder
from tabscore.sources.online_table import OnlineTable
from tabscore.sources.sinks import write_csv, write_parquet
from tabscore.sources.tables import read_csv, read_table, table_path


def latest_time(df: DataFrame, column: str) -> dt.datetime:
    """The latest value of a timestamp column (one aggregate); the default as-of time of the feature jobs."""
    value = df.agg(F.max(column)).first()[0]
    if value is None:
        raise ValueError(f"no {column} values to take an as-of time from")
    return value


def user_stats_features(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None) -> DataFrame:
    """The user_stats features computed from raw activity as of ``as_of`` (default: the latest event)."""
    events = read_table(spark, tables_dir, "account_events")
    return FV.user_stats_features(events, as_of or latest_time(events, "event_timestamp"))


def historical_feature_retrieval(spark: SparkSession, tables_dir: str, out_root: str | None = None) -> DataFrame:
    """Training frame: every lookup row with the user_stats row valid at its request time (TTL 1 day)."""
    lookups = read_table(spark, tables_dir, "feature_lookups")
    features = read_table(spark, tables_dir, "user_feature_rows")
    frame = FV.point_in_time_join(lookups, features, "user_id", "requested_at")
    out = f"{out_root or new_run_folder(spark, 'historical_feature_retrieval')}/training_frame"
    write_parquet(frame, out)
    return spark.read.parquet(out).select("lookup_id", "user_id", "requested_at", "churned", *FV.USER_STATS_FEATURES)


def materialize_online_features(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                                online_table: str | None = None) -> DataFrame:
    """The online user_stats table after upserting each user's newest feature row at ``as_of`` (default: the
    latest feature time).  Users without a new row keep theirs."""
    features = read_table(spark, tables_dir, "user_feature_rows")
    as_of = as_of or latest_time(features, "event_timestamp")
    table = OnlineTable(spark, online_table or f"{new_run_folder(spark, 'materialize_online_features')}/online_user_stats")
    table.upsert(FV.latest_feature_rows(features, as_of), as_of)
    return table.read()


def lookup_features(spark: SparkSession, tables_dir: str, as_of: dt.datetime | None = None,
                    online_table: str | None = None) -> DataFrame:
    """Online lookup of total_purchases and avg_purchase_value for the requested users at ``as_of`` (default:
    the latest feature time).

    Only reads ``online_table``, in its version for ``as_of`` or the last one before; without one, a table is
    materialised first.  Rows older than a day at ``as_of`` don't count.
    """
    as_of = as_of or latest_time(read_table(spark, tables_dir, "user_feature_rows"), "event_timestamp")
    if online_table is None:
        online_table = f"{new_run_folder(spark, 'lookup_features')}/online_user_stats"
        materialize_online_features(spark, tables_dir, as_of, online_table)
    lookups = read_table(spark, tables_dir, "feature_lookups")
    online = OnlineTable(spark, online_table).read(as_of, users=lookups)
    online = online.where(F.col("event_timestamp").between(timestamp_literal(as_of - dt.timedelta(days=1)), timestamp_literal(as_of)))
    return FV.lookup_online(lookups, online, ["total_purchases", "avg_purchase_value"])


def activity_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily activity features of every user-day with an event."""
    return FV.activity_features(read_table(spark, tables_dir, "account_events"))


def customer_activity_enrichment(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """One day's customer snapshots with activity features as of each snapshot's capture time."""
    customers = read_table(spark, tables_dir, "customer_days")
    day = day or busiest_days(customers)[0]
    events = read_table(spark, tables_dir, "account_events")
    return FV.customer_activity_enrichment(customers_of_day(customers, day), events, day)


def category_feature_etl(spark: SparkSession, tables_dir: str, event_time: dt.datetime = DEFAULT_EVENT_TIME,
                         out_root: str | None = None, source_csv: str | None = None) -> DataFrame:
    """Example ETL: per-category value statistics of the hourly log, published as a feature table.

    Reads the log (CSV with an explicit schema when ``source_csv`` is given), writes the
    aggregate as CSV with a one-line header and the stamped feature table as Parquet.
    """
    out_root = out_root or new_run_folder(spark, "category_feature_etl")
    if source_csv:
        log = read_csv(spark, source_csv, HOURLY_MEASURES)
    else:
        log = spark.read.schema(HOURLY_MEASURES).parquet(table_path(tables_dir, "hourly_measures"))
    stats = category_stats(log)
    write_csv(stats, f"{out_root}/category_stats_csv")
    table = stats.withColumn("event_timestamp", timestamp_literal(event_time))
    write_parquet(table, f"{out_root}/category_features")
    return spark.read.parquet(f"{out_root}/category_features")
