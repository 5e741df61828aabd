"""Model selection, version resolution and point-in-time feature lookups on hand-built tables."""

import datetime as dt
import random

from tabscore.operators import feature_views as FV
from tabscore.operators import registry as R
from tabscore.schemas import MODEL_RUNS, MODEL_VERSIONS, USER_FEATURE_ROWS

T0 = dt.datetime(2025, 2, 1, 12, 0)


def run(run_id, ordinal, rmse, status="FINISHED", name="m", day=dt.date(2025, 2, 1), start=T0):
    metrics = [] if rmse is None else [("test_rmse", rmse), ("test_r2", 0.5)]
    return (run_id, "exp", name, ["linear_regression", "random_forest", "gradient_boosting"][ordinal - 1], ordinal,
            day, start, None, status, [("n_estimators", "100"), ("max_depth", None)], metrics, f"s3://a/{run_id}")


def test_select_best_tie_goes_to_lower_ordinal_and_empty_group_kept(spark):
    runs = spark.createDataFrame([
        run("b", 2, 0.1), run("a", 1, 0.1), run("c", 3, 0.2),
        run("d", 1, None, status="FAILED", day=dt.date(2025, 2, 2)),
        run("e", 2, float("nan"), day=dt.date(2025, 2, 2)),
    ], MODEL_RUNS)
    best = {(r.data_date, r.run_id) for r in R.select_best_model(runs).collect()}
    assert best == {(dt.date(2025, 2, 1), "a"), (dt.date(2025, 2, 2), None)}
    flat = {r.run_id: (r.n_estimators, r.max_depth, r.test_rmse) for r in R.run_metrics_table(runs).collect()}
    assert flat["a"] == (100, None, 0.1) and flat["d"][2] is None


def version(v, tags=(), stage="None", name="m"):
    return (name, v, f"run{v}", stage, list(tags), T0, f"s3://m/{v}")


def test_resolution_by_tag_stage_and_number(spark):
    plain = spark.createDataFrame([version(9), version(10)], MODEL_VERSIONS)
    assert R.resolve_by_tag(plain).first().version == 10
    assert R.resolve_by_tag(plain).first().by_tag is False
    tagged = spark.createDataFrame([version(9, [("stage", "staging")], stage="Staging"), version(10)], MODEL_VERSIONS)
    assert R.resolve_by_tag(tagged).first().version == 9
    assert R.resolve_by_version(tagged).first().version == 10
    assert R.resolve_by_version(tagged, pinned=9).first().version == 9
    assert R.resolve_by_stage(tagged).first().version == 9
    prod = spark.createDataFrame([version(3, stage="Production"), version(9, stage="Staging")], MODEL_VERSIONS)
    assert R.resolve_by_stage(prod).first().version == 3
    assert R.resolve_by_stage(plain).count() == 0


def test_next_version_counts_numerically(spark):
    runs = spark.createDataFrame([run("a", 1, 0.1, day=dt.date(2025, 2, 1)), run("z", 1, 0.3, day=dt.date(2025, 2, 5))],
                                 MODEL_RUNS)
    versions = spark.createDataFrame([version(9), version(10)], MODEL_VERSIONS)
    row = R.version_best_models(runs, versions).first()
    assert (row.version, row.run_id) == (11, "z")
    assert [(t.key, t.value) for t in row.tags] == [("deployment_status", "ready"), ("stage", "staging"),
                                                    ("training_date", "2025-02-05")]


def feature(user, ts, created=None, purchases=1, avg=1.0, days=1):
    return (user, ts, created, purchases, avg, days)


def test_point_in_time_join_ttl_edges(spark):
    t = dt.datetime(2025, 3, 10, 12, 0)
    ttl = dt.timedelta(days=1)
    cases = {
        1: feature(1, t, purchases=11),                                         # at t: match
        2: feature(2, t - ttl, purchases=22),                                   # at t - TTL: match
        3: feature(3, t - ttl - dt.timedelta(microseconds=1), purchases=33),    # just before: none
        4: feature(4, t + dt.timedelta(microseconds=1), purchases=44),          # just after: none
    }
    features = spark.createDataFrame(list(cases.values()) + [
        feature(5, t - dt.timedelta(hours=1), created=t, purchases=1),
        feature(5, t - dt.timedelta(hours=1), created=None, purchases=2),    # null write time is oldest
        feature(5, t - dt.timedelta(hours=3), created=t, purchases=3),
    ], USER_FEATURE_ROWS)
    lookups = spark.createDataFrame([(i, i, t, None) for i in range(1, 7)],
                                    "lookup_id bigint, user_id bigint, requested_at timestamp_ntz, churned boolean")
    got = {r.lookup_id: r.total_purchases for r in FV.point_in_time_join(lookups, features, "user_id", "requested_at")
           .collect()}
    assert got == {1: 11, 2: 22, 3: None, 4: None, 5: 1, 6: None}


def test_point_in_time_join_carries_features_between_slots(spark):
    rng, start = random.Random(5), dt.datetime(2025, 3, 29, 22)
    at = lambda: start + dt.timedelta(minutes=rng.choice([rng.randrange(0, 4000), rng.randrange(0, 40)]))
    rows = [feature(rng.randrange(3), at(), purchases=rng.randrange(4)) for _ in range(300)]
    lookups = [(i, rng.choice([0, 1, 2, 3, None]), at(), None) for i in range(300)]
    got = FV.point_in_time_join(
        spark.createDataFrame(lookups, "lookup_id bigint, user_id bigint, requested_at timestamp_ntz, churned boolean"),
        spark.createDataFrame(rows, USER_FEATURE_ROWS), "user_id", "requested_at", ttl=dt.timedelta(hours=3)).collect()
    smallest = dt.datetime.min
    want = {}
    for i, user, asked, _ in lookups:
        valid = [(r[1], r[2] or smallest, r[3]) for r in rows if r[0] == user and asked - dt.timedelta(hours=3) <= r[1] <= asked]
        want[i] = max(valid)[2] if valid else None
    assert {r.lookup_id: r.total_purchases for r in got} == want and len(got) == len(lookups)


def test_online_materialisation_keeps_newer_rows(spark):
    a1, a2 = dt.datetime(2025, 3, 1, 12), dt.datetime(2025, 3, 3, 12)
    rows = spark.createDataFrame([feature(1, a1 - dt.timedelta(hours=2), purchases=1),
                                  feature(2, a1 - dt.timedelta(hours=1), purchases=2),
                                  feature(1, a2 - dt.timedelta(hours=1), purchases=3)], USER_FEATURE_ROWS)
    first = FV.latest_feature_rows(rows, a1)
    second = FV.merge_newest(first.unionByName(FV.latest_feature_rows(rows, a2)))
    assert {r.user_id: r.total_purchases for r in second.collect()} == {1: 3, 2: 2}
    again = FV.merge_newest(second.unionByName(FV.latest_feature_rows(rows, a2)))
    assert sorted(map(tuple, again.collect())) == sorted(map(tuple, second.collect()))


def event(eid, user, etype, ts, amount=None):
    return (eid, user, etype, amount, ts, ts, "web", "{}")


def test_user_stats_and_activity_features(spark):
    d = dt.datetime(2025, 3, 1, 10)
    events = spark.createDataFrame([
        event(1, 7, " Purchase", d, 10.0), event(1, 7, " Purchase", d, 10.0),  # redelivered copy
        event(2, 7, "purchase", d + dt.timedelta(days=6), None),
        event(3, 7, "LOGIN", d + dt.timedelta(days=2)),
        event(4, 7, "purchase", d + dt.timedelta(days=7), 30.0),
        event(5, None, "purchase", d, 99.0),
    ], "event_id bigint, user_id bigint, event_type string, amount double, event_timestamp timestamp_ntz, "
       "ingested_at timestamp_ntz, channel string, detail string")
    stats = FV.user_stats_features(events, d + dt.timedelta(days=6, hours=1)).collect()
    assert [(r.user_id, r.total_purchases, r.avg_purchase_value, r.days_since_last_purchase) for r in stats] == \
        [(7, 2, 10.0, 0)]
    feats = {r.activity_date.day: (r.transaction_count_7d, r.avg_transaction_amount, r.last_login_days_ago)
             for r in FV.activity_features(events).collect()}
    assert feats == {1: (1, 10.0, None), 3: (1, 10.0, 0), 7: (2, 10.0, 4), 8: (2, 30.0, 5)}


def test_enrichment_uses_no_event_after_the_capture_time(spark):
    day = dt.date(2025, 3, 10)
    t = dt.datetime(2025, 3, 10, 12, 0)
    snapshot = spark.createDataFrame(
        [("CUST_000007", day, 40, 1.0, 700, 10, 2, 100.0, 3, "North", "Basic", True, 3.0, 0, t, 0.2),
         ("CUST_000008", day, 40, 1.0, 700, 10, 2, 100.0, 3, "North", "Basic", True, 3.0, 0, None, 0.3)],
        "customer_id string, snapshot_date date, age bigint, income double, credit_score bigint, "
        "account_length_days bigint, num_products bigint, total_spend_last_30d double, "
        "num_transactions_last_30d bigint, region string, customer_segment string, has_mobile_app boolean, "
        "email_opens_last_30d double, support_tickets_last_90d bigint, timestamp timestamp_ntz, "
        "churn_probability double")
    us = dt.timedelta(microseconds=1)
    events = spark.createDataFrame([
        event(1, 7, "purchase", t, 10.0),                               # at t: counts
        event(2, 7, "purchase", t + us, 99.0),                          # just after t: never counts
        event(3, 7, "login", t + us),                                   # login just after t: ignored
        event(4, 7, "login", t - dt.timedelta(days=2)),
        event(5, 7, "purchase", t - dt.timedelta(days=7), 50.0),        # exactly 7 days before: outside
        event(6, 8, "purchase", dt.datetime(2025, 3, 10, 23, 59), 5.0),  # null capture: end of day
    ], "event_id bigint, user_id bigint, event_type string, amount double, event_timestamp timestamp_ntz, "
       "ingested_at timestamp_ntz, channel string, detail string")
    got = {r.customer_id: (r.transaction_count_7d, r.avg_transaction_amount, r.last_login_days_ago)
           for r in FV.customer_activity_enrichment(snapshot, events, day).collect()}
    assert got == {"CUST_000007": (1, 10.0, 2), "CUST_000008": (1, 5.0, None)}
