"""Incremental daily activity features from the activity stream, late events included.

State is kept in four tables under the job folder:

* ``events``: every event once (the ingest table, partitioned by event date);
* ``daily``: one row per (user, day) with purchase count, amount sum and count and a login flag,
  partitioned by day;
* ``login_state``: per user, the latest login day before a cutoff day, versioned;
* ``features``: the published activity features, as the rows that each micro-batch changed.

A micro-batch appends its new events, recomputes the ``daily`` partitions of the days it touches
from the event table, and recomputes the features of the users it touches, each from the user's earliest
touched day on.  Only the week before the batch's earliest day is read from ``daily``; older logins come from
``login_state``, whose cutoff trails the newest day by more than the usual lateness.  An event may
be older than that: its login is folded into the state afterwards.

The changed features are stored as they are, so one old event costs its own user's rows and no one else's.
Readers take each user-day from the latest batch that has it; after ``COMPACT_AFTER`` batches these rows are
stored together, and reading starts from there.  Every step replaces whole folders or partitions
from stored data, so replaying a micro-batch gives the same tables.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabscore.schemas import ACCOUNT_EVENTS
from tabscore.session import finished_parts, new_run_folder, shared_root
from tabscore.sources.sinks import replace_partitions
from tabscore.streaming.common import file_stream, run_until_drained, table_source
from tabscore.streaming.ingest import append_new_events, clean_batch

FEATURE_COLUMNS = ["user_id", "activity_date", "transaction_count_7d", "avg_transaction_amount", "last_login_days_ago"]
FEATURE_SCHEMA = "user_id long, activity_date date, transaction_count_7d long, avg_transaction_amount double, last_login_days_ago long"
#: How many micro-batches' changes readers merge at most.
COMPACT_AFTER = 20
LATENESS_DAYS = 5
WINDOW_DAYS = 7


def daily_rows(events: DataFrame) -> DataFrame:
    """Per (user, day): purchase count, purchase amount sum and count, and whether a login happened."""
    is_purchase = F.col("event_type") == "purchase"
    amount = F.when(is_purchase, F.col("amount"))
    return (events.where(F.col("user_id").isNotNull())
            .groupBy("user_id", F.col("event_date").alias("activity_date"))
            .agg(F.count_if(is_purchase).alias("purchases"), F.sum(amount).alias("amount_sum"),
                 F.count(amount).alias("amount_n"), F.max(F.col("event_type") == "login").alias("logged_in")))


def _numbered(spark: SparkSession, folder: str) -> list[int]:
    """The numbers of the completely written folders ``.../name=number`` in ``folder``, in order."""
    return sorted(int(name.partition("=")[2]) for name in finished_parts(spark, folder))


def read_features(spark: SparkSession, folder: str) -> DataFrame:
    """The features as of the last finished micro-batch."""
    stored = _numbered(spark, f"{folder}/compacted")[-1:]
    changes = [batch for batch in _numbered(spark, f"{folder}/changes") if not stored or batch > stored[0]]
    paths = [f"{folder}/compacted/through={n}" for n in stored] + [f"{folder}/changes/batch={n}" for n in changes]
    if not paths:
        return spark.createDataFrame([], FEATURE_SCHEMA)
    rows = spark.read.schema(f"{FEATURE_SCHEMA}, changed_by long").parquet(*paths)
    latest = F.max_by(F.struct(*FEATURE_COLUMNS[2:]), "changed_by").alias("latest")
    return rows.groupBy("user_id", "activity_date").agg(latest).select("user_id", "activity_date", "latest.*")


def store_features(changed: DataFrame, folder: str, batch_id: int) -> None:
    """Stores the rows that a micro-batch changed, and now and then all rows together."""
    spark = changed.sparkSession
    changed.withColumn("changed_by", F.lit(batch_id).cast("long")).write.mode("overwrite").parquet(f"{folder}/changes/batch={batch_id}")
    stored = _numbered(spark, f"{folder}/compacted")[-1:]
    if len([batch for batch in _numbered(spark, f"{folder}/changes") if not stored or batch > stored[0]]) >= COMPACT_AFTER:
        (read_features(spark, folder).withColumn("changed_by", F.lit(batch_id).cast("long"))
         .write.mode("overwrite").parquet(f"{folder}/compacted/through={batch_id}"))


def read_login_state(spark: SparkSession, folder: str) -> tuple[dt.date | None, DataFrame | None]:
    """(cutoff, per-user last login day before the cutoff) from the newest complete version."""
    for version in _numbered(spark, folder)[-1:]:
        state = spark.read.parquet(f"{folder}/version={version}")
        cutoff = state.select("cutoff").first()
        return (cutoff[0] if cutoff else None), state.select("user_id", "last_login")
    return None, None


def logins_before(spark: SparkSession, daily: str, state_folder: str, users: DataFrame, day: dt.date) -> DataFrame:
    """Per touched user, the latest login day strictly before ``day``."""
    cutoff, state = read_login_state(spark, state_folder)
    logins = spark.read.parquet(daily).where("logged_in").select("user_id", "activity_date")
    if cutoff is None or cutoff > day:
        recent = logins.where(F.col("activity_date") < F.lit(day))  # no usable state: read all history
        state = None
    else:
        recent = logins.where((F.col("activity_date") >= F.lit(cutoff)) & (F.col("activity_date") < F.lit(day)))
    parts = recent.join(users, "user_id", "left_semi").select("user_id", F.col("activity_date").alias("last_login"))
    if state is not None:
        parts = parts.unionByName(state.join(users, "user_id", "left_semi"))
    return parts.groupBy("user_id").agg(F.max("last_login").alias("prior_login"))


def advance_login_state(spark: SparkSession, daily: str, state_folder: str, newest_day: dt.date, touched_days: list[dt.date]) -> None:
    """Moves the cutoff to newest_day - lateness - window, folding in the logins it passes and those of
    ``touched_days`` that it had passed before."""
    cutoff, state = read_login_state(spark, state_folder)
    target = newest_day - dt.timedelta(days=LATENESS_DAYS + WINDOW_DAYS)
    late = [day for day in touched_days if cutoff is not None and day < cutoff]
    if cutoff is not None and target <= cutoff and not late:
        return
    target = max(target, cutoff or target)
    passed = F.col("activity_date") < F.lit(target)
    if cutoff is not None:
        passed &= (F.col("activity_date") >= F.lit(cutoff)) | F.col("activity_date").isin(*late)
    folded = spark.read.parquet(daily).where(F.col("logged_in") & passed).select("user_id", F.col("activity_date").alias("last_login"))
    if state is not None:
        folded = folded.unionByName(state)
    version = max(_numbered(spark, state_folder), default=0) + 1
    (folded.groupBy("user_id").agg(F.max("last_login").alias("last_login"))
     .withColumn("cutoff", F.lit(target)).write.mode("overwrite").parquet(f"{state_folder}/version={version}"))


def update_features(batch: DataFrame, root: str, batch_id: int) -> None:
    spark = batch.sparkSession
    events, daily, features, state = f"{root}/events", f"{root}/daily", f"{root}/features", f"{root}/login_state"
    append_new_events(batch, events, keep_new=False)
    touched = clean_batch(batch).where(F.col("user_id").isNotNull()).select("user_id", "event_date")
    days = sorted(r[0] for r in touched.select("event_date").distinct().collect())
    if not days:
        return
    # The touched days of the day table, recomputed from the stored events.
    stored = spark.read.parquet(events).where(F.col("event_date").isin(*days))
    replace_partitions(daily_rows(stored).checkpoint(eager=True), daily, ["activity_date"])

    first_day = days[0]
    window_start = first_day - dt.timedelta(days=WINDOW_DAYS - 1)
    users = touched.groupBy("user_id").agg(F.min("event_date").alias("first_day")).checkpoint(eager=True)
    recent = (spark.read.parquet(daily).where(F.col("activity_date") >= F.lit(window_start))
              .join(users, "user_id"))
    prior = logins_before(spark, daily, state, users, window_start)
    day_num = F.datediff("activity_date", F.lit(dt.date(1970, 1, 1)))
    by_user = Window.partitionBy("user_id").orderBy(day_num)
    week = by_user.rangeBetween(-(WINDOW_DAYS - 1), 0)
    history = by_user.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    n = F.sum("amount_n").over(week)
    last_login = F.greatest(F.max(F.when(F.col("logged_in"), F.col("activity_date"))).over(history),
                            F.col("prior_login"))
    changed = (recent.join(prior, "user_id", "left")
               .select("user_id", "activity_date",
                       F.sum("purchases").over(week).cast("long").alias("transaction_count_7d"),
                       F.when(n > 0, F.sum("amount_sum").over(week) / n).alias("avg_transaction_amount"),
                       F.datediff("activity_date", last_login).cast("long").alias("last_login_days_ago"), "first_day")
               .where(F.col("activity_date") >= F.col("first_day")).drop("first_day"))
    store_features(changed, features, batch_id)
    newest = spark.read.parquet(daily).agg(F.max("activity_date")).first()[0]
    advance_login_state(spark, daily, state, newest, days)


def activity_features_stream(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                             source_folder: str | None = None,
                             max_files_per_trigger: int | None = None) -> DataFrame:
    """Maintains the daily activity feature table from the activity stream and returns it once drained."""
    shared_root(spark)
    out_root = out_root or new_run_folder(spark, "activity_features_stream")
    source = file_stream(spark, source_folder or table_source(tables_dir, "account_events"), ACCOUNT_EVENTS, max_files_per_trigger)
    query = (source.writeStream
             .foreachBatch(lambda batch, batch_id: update_features(batch, out_root, batch_id))
             .option("checkpointLocation", f"{out_root}/_checkpoints/activity")
             .trigger(availableNow=True).start())
    run_until_drained(query)
    return read_features(spark, f"{out_root}/features")
