"""Streams equal their batch results, drop redeliveries across micro-batches, and resume after a stop."""

import datetime as dt

from pyspark.sql import functions as F

from tabscore.operators import feature_views as FV
from tabscore.operators.reports import category_stats
from tabscore.schemas import ACCOUNT_EVENTS, HOURLY_MEASURES
from tabscore.streaming import activity
from tabscore.streaming.activity import activity_features_stream
from tabscore.streaming.category_stats import category_stats_stream
from tabscore.streaming.ingest import account_events_stream_ingest

D = dt.datetime(2025, 3, 1, 9)


def ev(eid, user, etype, days, amount=None, late_days=0.0):
    ts = D + dt.timedelta(days=days)
    return (eid, user, etype, amount, ts, ts + dt.timedelta(days=late_days), "web", "{}")


BATCHES = [
    [ev(1, 1, "purchase", 0, 10.0), ev(2, 1, "login", 1), ev(3, 2, " View", 1), ev(3, 2, " View", 1)],
    [ev(3, 2, " View", 1), ev(4, 1, "Purchase", 3, 20.0), ev(5, None, "purchase", 3, 5.0),
     ev(6, 2, "login", 0, late_days=4.5)],
    [ev(7, 1, "purchase", 9, None), ev(8, 1, "purchase", 2, 40.0, late_days=5), ev(4, 1, "Purchase", 3, 20.0)],
]


def land(spark, folder, i, rows, schema):
    spark.createDataFrame(rows, schema).coalesce(1).write.mode("overwrite").parquet(f"{folder}/part={i}")


def sorted_rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_ingest_drops_redeliveries_and_resumes(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/ingest"
    land(spark, landing, 0, BATCHES[0], ACCOUNT_EVENTS)
    first = account_events_stream_ingest(spark, "", out_root=out, source_folder=landing)
    assert first.count() == 3
    for i in (1, 2):
        land(spark, landing, i, BATCHES[i], ACCOUNT_EVENTS)
    final = account_events_stream_ingest(spark, "", out_root=out, source_folder=landing)
    ids = [r.event_id for r in final.collect()]
    assert sorted(ids) == [1, 2, 3, 4, 5, 6, 7, 8]
    types = {r.event_id: r.event_type for r in final.collect()}
    assert types[3] == "view" and types[4] == "purchase"


def test_activity_stream_equals_batch_with_late_events(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/activity"
    for i, rows in enumerate(BATCHES[:2]):
        land(spark, landing, i, rows, ACCOUNT_EVENTS)
    activity_features_stream(spark, "", out_root=out, source_folder=landing, max_files_per_trigger=1)
    land(spark, landing, 2, BATCHES[2], ACCOUNT_EVENTS)
    streamed = activity_features_stream(spark, "", out_root=out, source_folder=landing, max_files_per_trigger=1)
    everything = spark.createDataFrame([r for b in BATCHES for r in b], ACCOUNT_EVENTS)
    assert sorted_rows(streamed) == sorted_rows(FV.activity_features(everything))


def test_activity_stream_counts_very_late_logins(spark, scratch_dir, monkeypatch):
    monkeypatch.setattr(activity, "COMPACT_AFTER", 2)
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/activity"
    batches = [
        [ev(1, 1, "purchase", 0, 10.0), ev(2, 2, "login", 0), ev(3, 1, "view", 60)],
        [ev(4, 1, "view", 61), ev(5, 2, "view", 61)],
        [ev(6, 1, "login", 3, late_days=60), ev(7, 3, "login", 2, late_days=60)],  # older than anything kept at hand
        [ev(8, 1, "view", 64), ev(9, 3, "view", 64)],
        [ev(10, 1, "view", 90), ev(11, 2, "view", 91)],
    ]
    for i, rows in enumerate(batches):
        land(spark, landing, i, rows, ACCOUNT_EVENTS)
        streamed = activity_features_stream(spark, "", out_root=out, source_folder=landing, max_files_per_trigger=1)
        everything = spark.createDataFrame([r for b in batches[:i + 1] for r in b], ACCOUNT_EVENTS)
        assert sorted_rows(streamed) == sorted_rows(FV.activity_features(everything))
    changed = spark.read.parquet(f"{out}/features/changes/batch=2")
    assert {r.user_id for r in changed.collect()} == {1, 3}


def test_category_stats_stream_continues_totals(spark, scratch_dir):
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/stats"
    t = dt.datetime(2025, 1, 1)
    parts = [[(t, 1, 2.0, "A"), (t, 2, float("nan"), "A"), (t, 3, None, "B"), (t, 3, 4.0, None)],
             [(t, 1, 2.0, "A"), (t, 4, 6.0, "a"), (t, 5, 3.0, "B")]]
    land(spark, landing, 0, parts[0], HOURLY_MEASURES)
    category_stats_stream(spark, "", out_root=out, source_folder=landing)
    land(spark, landing, 1, parts[1], HOURLY_MEASURES)
    streamed = category_stats_stream(spark, "", out_root=out, source_folder=landing)
    batch = category_stats(spark.createDataFrame(parts[0] + parts[1], HOURLY_MEASURES))
    assert sorted_rows(streamed) == sorted_rows(batch.select(*streamed.columns))
    assert {r.category: r.total_value for r in streamed.collect()} == {"A": 4.0, "B": 3.0, "a": 6.0}


def test_activity_stream_over_real_arrivals_with_restart(spark, data_root, scratch_dir):
    from tabscore.sources.tables import read_table

    events = read_table(spark, f"{data_root}/sf0.001", "account_events")
    lo, hi = events.agg(F.min("ingested_at"), F.max("ingested_at")).first()
    step = (hi - lo) / 12
    landing, out = f"{scratch_dir}/landing", f"{scratch_dir}/activity"
    for i in range(12):
        start, end = lo + step * i, (lo + step * (i + 1) if i < 11 else hi + dt.timedelta(seconds=1))
        part = events.where((F.col("ingested_at") >= F.lit(start.isoformat(sep=" ")).cast("timestamp_ntz"))
                            & (F.col("ingested_at") < F.lit(end.isoformat(sep=" ")).cast("timestamp_ntz")))
        part.coalesce(1).write.parquet(f"{landing}/part={i:02d}")
        if i == 5:
            activity_features_stream(spark, "", out_root=out, source_folder=landing, max_files_per_trigger=1)
    streamed = activity_features_stream(spark, "", out_root=out, source_folder=landing, max_files_per_trigger=1)
    assert sorted_rows(streamed) == sorted_rows(FV.activity_features(events))
