"""Jobs over the small test tables: idempotent reruns, resumable backfill, clear failures."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from tabscore.plans import customers, feature_store, scoring
from tabscore.plans.defaults import busiest_days
from tabscore.sources.online_table import OnlineTable
from tabscore.sources.sinks import read_training_set
from tabscore.sources.tables import read_table
from tabscore.schemas import USER_FEATURE_ROWS
from tabscore.plans.defaults import CHALLENGER, CHAMPION


@pytest.fixture(scope="module")
def small(data_root):
    return f"{data_root}/sf0.001"


def rows_of(df):
    return sorted(tuple(r) for r in df.collect())


def test_backfill_resumes_without_repeats(spark, small, scratch_dir):
    full = scoring.backfill_daily_scores(spark, small, out_root=f"{scratch_dir}/one")
    partial = scoring.backfill_daily_scores(spark, small, out_root=f"{scratch_dir}/two", rows_per_batch=60,
                                            stop_after_batches=2)
    assert 0 < partial.count() < full.count()
    resumed = scoring.backfill_daily_scores(spark, small, out_root=f"{scratch_dir}/two", rows_per_batch=60)
    assert rows_of(resumed) == rows_of(full)
    assert resumed.groupBy("prediction_date", "customer_id").count().where("count > 1").count() == 0


def test_backfill_restart_keeps_its_model(spark, small, scratch_dir):
    run = {"out_root": scratch_dir, "rows_per_batch": 60}
    scoring.backfill_daily_scores(spark, small, stop_after_batches=1, **run)
    # by now another version is the one to use
    resumed = scoring.backfill_daily_scores(spark, small, model=CHALLENGER.with_version(99), model_name=None, **run)
    assert rows_of(resumed) == rows_of(scoring.backfill_daily_scores(spark, small))


def test_lookups_from_a_kept_online_table(spark, small, scratch_dir):
    table = f"{scratch_dir}/online"
    latest = feature_store.latest_time(read_table(spark, small, "user_feature_rows"), "event_timestamp")
    earlier = latest - dt.timedelta(days=20)
    feature_store.materialize_online_features(spark, small, earlier, table)
    before = rows_of(feature_store.lookup_features(spark, small, earlier, table).fillna(-1))
    feature_store.materialize_online_features(spark, small, latest, table)
    spark.createDataFrame([(1,)], "user_id long").write.parquet(f"{table}/parts/cut-off/bucket=0")  # as if the write had been cut off
    files = sorted(str(path) for path in pathlib.Path(table).rglob("*"))
    for as_of in (latest, earlier):
        kept = rows_of(feature_store.lookup_features(spark, small, as_of, table).fillna(-1))
        assert kept == rows_of(feature_store.lookup_features(spark, small, as_of).fillna(-1))
    assert kept == before
    assert files == sorted(str(path) for path in pathlib.Path(table).rglob("*"))


def test_online_table_rewrites_changed_buckets_only(spark, scratch_dir):
    table, day = OnlineTable(spark, f"{scratch_dir}/online", rows_per_bucket=10), dt.datetime(2025, 3, 1)
    rows = lambda users, at, purchases: spark.createDataFrame([(u, at, None, purchases, float("nan"), None) for u in users], USER_FEATURE_ROWS)
    held = lambda *args: {r.user_id: r.total_purchases for r in table.read(*args).collect()}
    parts = lambda: {part for part, _ in table._version()[2].values()}
    table.upsert(rows([], day, 1), day)
    assert held() == {}
    table.upsert(rows(range(100), day, 1), day)
    first, n_buckets = parts(), len(table._version()[2])
    assert n_buckets == 8 and held() == dict.fromkeys(range(100), 1)
    for _ in range(2):  # the second time changes nothing
        table.upsert(rows([7], day + dt.timedelta(days=1), 2), day + dt.timedelta(days=1))
        assert table._version()[0] == 3
    assert first < parts() and len(parts()) == 2
    changed = [bucket for bucket, (part, _) in table._version()[2].items() if part not in first]
    assert len(changed) == 1
    table.upsert(rows([7, 8], day - dt.timedelta(days=1), 9), day)  # older rows
    assert held() == dict.fromkeys(range(100), 1) | {7: 2} and held(day) == dict.fromkeys(range(100), 1)
    assert held(day - dt.timedelta(days=1)) == {}
    assert 7 in held(None, spark.createDataFrame([(7,)], "user_id long")) and len(held(None, spark.createDataFrame([(7,)], "user_id long"))) < 30
    table.upsert(rows(range(1000), day + dt.timedelta(days=2), 3), day + dt.timedelta(days=2))
    assert len(table._version()[2]) > n_buckets and held() == dict.fromkeys(range(1000), 3)


def test_ingest_rerun_is_idempotent_and_keeps_other_days(spark, small, scratch_dir):
    days = sorted(r[0] for r in read_table(spark, small, "customer_days").select("snapshot_date").distinct().collect())
    out = f"{scratch_dir}/ingest"
    first = rows_of(customers.ingest_customer_day(spark, small, day=days[0], out_root=out))
    customers.ingest_customer_day(spark, small, day=days[1], out_root=out)
    again = rows_of(customers.ingest_customer_day(spark, small, day=days[0], out_root=out))
    assert first == again
    stored = spark.read.parquet(f"{out}/prepared")
    assert {r[0] for r in stored.select("snapshot_date").distinct().collect()} == {days[0], days[1]}


def test_training_set_roundtrip_and_missing_day(spark, small, scratch_dir):
    out = f"{scratch_dir}/train"
    back = customers.training_set_roundtrip(spark, small, out_root=out)
    direct = customers.prepared(spark, small)[1].table
    assert rows_of(back) == rows_of(direct.select(*back.columns))
    with pytest.raises(FileNotFoundError):
        read_training_set(spark, f"{out}/training_sets", dt.date(1999, 1, 1))


def test_fallback_only_for_an_empty_day(spark, small):
    out = customers.read_with_fallback(spark, small, day=dt.date(1999, 1, 1))
    rows = out.collect()
    assert len(rows) == 100 and all(r.is_fallback for r in rows)
    assert rows[0].customer_id.startswith("SANITY_") and rows[0].timestamp is None
    present = customers.read_with_fallback(spark, small)
    assert present.where("is_fallback").count() == 0 and present.count() > 0


def test_stage_scoring_fails_without_staged_version(spark, small, scratch_dir):
    with pytest.raises(LookupError):
        scoring.score_day_by_stage(spark, small, model_name="no_such_model", out_root=f"{scratch_dir}/s")


def test_row_scores_the_same_alone(spark, small):
    scored = {r.customer_id: r.churn_probability for r in scoring.score_day(spark, small).predictions.collect()}
    one_id = sorted(scored)[0]
    cust = read_table(spark, small, "customer_days")
    t, d = busiest_days(cust)
    alone = scoring.score_day(spark, small, d, t)
    assert scored[one_id] == pytest.approx(
        [r.churn_probability for r in alone.predictions.where(F.col("customer_id") == one_id).collect()][0])


def test_csv_scoring_one_row_file_matches_full_file(spark, small, scratch_dir):
    from tabscore.operators.preparation import customers_of_day, fit_training_stats
    from tabscore.sources.sinks import write_csv

    cust = read_table(spark, small, "customer_days")
    t, d = busiest_days(cust)
    day_rows = customers_of_day(cust, d)
    write_csv(day_rows, f"{scratch_dir}/all.csv")
    first_id = sorted(r.customer_id for r in day_rows.collect())[0]
    write_csv(day_rows.where(F.col("customer_id") == first_id), f"{scratch_dir}/one.csv")
    stats = fit_training_stats(cust, t)
    full = scoring.score_customer_file(spark, f"{scratch_dir}/all.csv", stats, CHAMPION, f"{scratch_dir}/out_all")
    one = scoring.score_customer_file(spark, f"{scratch_dir}/one.csv", stats, CHAMPION).first()
    assert full.count() == day_rows.count()
    match = full.where(F.col("customer_id") == first_id).first()
    assert match.churn_probability == pytest.approx(one.churn_probability)
    assert match.risk_category == one.risk_category
    assert match.timestamp == one.timestamp
