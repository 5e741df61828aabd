"""Cleaning, encoding, scaling, splitting and the prepared training set on small hand-built tables."""

import datetime as dt
import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscore.operators import cleaning
from tabscore.operators.dedup import latest_per_key
from tabscore.operators.encoding import fit_levels, level_table, one_hot, one_hot_long
from tabscore.operators.preparation import prepare_rows, prepare_training_set
from tabscore.operators.scaling import fit_scaler
from tabscore.operators.selection import exact_fraction_flags, hash_split, number_rows
from tabscore.plans.customers import align_columns
from tabscore.schemas import CUSTOMER_DAYS, MODEL_FEATURES

DAY = dt.date(2025, 2, 3)


def customer(i, region="North", segment="Basic", ts_hour=10, day=DAY, **over):
    row = {
        "customer_id": f"CUST_{i:06d}", "snapshot_date": day, "age": 30 + i, "income": 1000.0 * (i + 1),
        "credit_score": 600 + i, "account_length_days": 10 * i, "num_products": 1 + i % 3,
        "total_spend_last_30d": 50.0 * i, "num_transactions_last_30d": i % 5, "region": region,
        "customer_segment": segment, "has_mobile_app": i % 2 == 0, "email_opens_last_30d": float(i % 7),
        "support_tickets_last_90d": i % 4,
        "timestamp": None if ts_hour is None else dt.datetime.combine(day, dt.time(ts_hour)),
        "churn_probability": (i % 10) / 10.0,
    }
    row.update(over)
    return tuple(row[f.name] for f in CUSTOMER_DAYS.fields)


def table(spark, rows):
    return spark.createDataFrame(rows, CUSTOMER_DAYS)


def test_latest_per_key_prefers_latest_capture_null_oldest(spark):
    rows = [customer(1, ts_hour=None, income=1.0), customer(1, ts_hour=5, income=2.0),
            customer(1, ts_hour=9, income=3.0), customer(1, ts_hour=9, income=3.0),
            customer(2, ts_hour=None, income=7.0)]
    out = {r.customer_id: r.income for r in latest_per_key(table(spark, rows), "customer_id", "timestamp").collect()}
    assert out == {"CUST_000001": 3.0, "CUST_000002": 7.0}


def test_encoding_levels_are_frozen(spark):
    fit = table(spark, [customer(1, region="North"), customer(2, region="East"), customer(3, region="South")])
    levels = fit_levels(fit, ["region"], drop_first=True)
    assert levels == {"region": ["North", "South"]}
    apply = table(spark, [customer(4, region="North"), customer(5, region="Central"), customer(6, region=None),
                          customer(7, region="north")])
    got = {r.customer_id: (r.region_North, r.region_South) for r in one_hot(apply, levels).collect()}
    assert got == {"CUST_000004": (1, 0), "CUST_000005": (0, 0), "CUST_000006": (0, 0), "CUST_000007": (0, 0)}
    single = one_hot(table(spark, [customer(8, region="North")]), levels).first()
    assert single.region_North == 1


def test_one_hot_long_full_levels_sum_to_one_when_seen(spark):
    fit = table(spark, [customer(1, region="North"), customer(2, region="East")])
    levels = fit_levels(fit, ["region"], drop_first=False)
    rows = one_hot_long(table(spark, [customer(3, region="East"), customer(4, region="West")]), "customer_id", levels)
    sums = {r.customer_id: r.s for r in rows.groupBy("customer_id").agg(F.sum("indicator").alias("s")).collect()}
    assert sums == {"CUST_000003": 1, "CUST_000004": 0}


def test_any_number_of_levels(spark):
    many = table(spark, [customer(1, region="North")]).drop("region").crossJoin(
        spark.range(10_050).select(F.format_string("r%05d", "id").alias("region")))
    levels = level_table(many, ["region"], drop_first=True)
    rows = one_hot_long(table(spark, [customer(1, region="r10049"), customer(2, region="r00000")]), "customer_id", levels, ["region"])
    assert rows.count() == 2 * 10_049
    assert [(r.customer_id, r.level) for r in rows.where("indicator = 1").collect()] == [("CUST_000001", "r10049")]


def test_alignment_with_any_number_of_levels(spark, scratch_dir):
    some = table(spark, [customer(1, region="South"), customer(2, region="North")])
    more = table(spark, [customer(3)]).crossJoin(spark.range(10_050)).withColumns(
        {"customer_id": F.format_string("more%05d", "id"), "region": F.format_string("r%05d", "id")}).drop("id")
    some.union(more).write.parquet(f"{scratch_dir}/customer_days.parquet")
    rows = align_columns(spark, scratch_dir, DAY).where("region_North + region_South > 0").collect()
    assert [(r.customer_id, r.region_South) for r in rows] == [("CUST_000001", 1.0)]  # North is the first level


def test_scaler_population_deviation_and_constant_column(spark):
    df = spark.createDataFrame([(1.0, 5.0), (2.0, 5.0), (3.0, 5.0)], "x double, c double")
    stats = fit_scaler(df, ["x", "c"])
    assert stats.scales[0] == pytest.approx(0.816497, abs=1e-6)
    assert stats.scales[1] == 1.0
    applied = stats.apply(spark.createDataFrame([(2.0, 9.0)], "x double, c double"), dtype="double").first()
    assert applied.x == pytest.approx(0.0) and applied.c == pytest.approx(4.0)


def test_exact_median_small_and_even(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (10.0,), (None,), (math.nan,), (math.inf,)], "v double")
    assert cleaning.exact_medians(df, ["v"]) == {"v": 2.5}
    filled = [r.v for r in cleaning.impute_median(df, ["v"]).collect()]
    assert filled == [1.0, 2.0, 3.0, 10.0, 2.5, 2.5, 2.5]


def test_exact_median_matches_numpy_through_histogram_passes(spark):
    rng = random.Random(7)
    values = [rng.lognormvariate(10, 2) for _ in range(3001)] + [5.0] * 500 + [None] * 20
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(5)
    clean = [v for v in values if v is not None]
    # A tiny collect limit forces the histogram narrowing passes.
    got = cleaning.exact_medians(df, ["v"], collect_limit=50, accuracy=100)
    assert got["v"] == pytest.approx(float(np.median(clean)), rel=0, abs=0)
    assert cleaning.exact_medians(df.where("v is null"), ["v"]) == {"v": None}


def test_approximate_median_within_rank_bound(spark):
    values = list(range(10_000))
    df = spark.createDataFrame([(float(v),) for v in values], "v double")
    m = cleaning.approximate_medians(df, ["v"])["v"]
    assert abs(values.index(int(m)) - len(values) / 2) <= 0.01 * len(values)


def test_hash_split_exact_count_and_layout_independent(spark):
    df = spark.createDataFrame([(f"CUST_{i:06d}",) for i in range(11)], "customer_id string")
    a = {r.customer_id: r.split for r in hash_split(df, "customer_id").collect()}
    b = {r.customer_id: r.split for r in hash_split(df.repartition(7), "customer_id").collect()}
    assert sum(1 for s in a.values() if s == "test") == 3 and a == b
    big = spark.createDataFrame([(f"CUST_{i:06d}",) for i in range(1003)], "customer_id string")
    assert hash_split(big, "customer_id").where("split = 'test'").count() == math.ceil(0.2 * 1003)


def test_exact_fraction_flags_with_repeated_rows(spark):
    # Many identical rows, and one row repeated in 300 of the 700 rows.
    rows = [(i % 37, "x") for i in range(400)] + [(99, "hot")] * 300
    df = spark.createDataFrame(rows, "k int, s string")
    specs = {"f": ("7:opens", 0.05), "g": ("7:spend", 0.5)}
    flagged = exact_fraction_flags(df, specs, chunk_rows=7)
    assert flagged.count() == 700 and flagged.where("f").count() == 35 and flagged.where("g").count() == 350
    assert sorted(tuple(r) for r in flagged.select("k", "s").collect()) == sorted(rows)
    again = exact_fraction_flags(df.repartition(9), specs)
    assert chosen_per_key(flagged) == chosen_per_key(again)


def chosen_per_key(df):
    return sorted(tuple(r) for r in df.where("f").groupBy("k").count().collect())


def test_number_rows_gap_free_in_order(spark):
    rows = [(None, 1.0), (2, math.nan), (2, 1.0), (1, None), (1, 1.0), (1, 1.0), (3, -1.0)] * 5
    df = spark.createDataFrame(rows, "a int, b double").repartition(3)
    order = [F.col("a").asc_nulls_first(), F.col("b").asc_nulls_first()]
    out = number_rows(df, order, partitions=4).orderBy("row_id").collect()
    assert [r.row_id for r in out] == list(range(len(rows)))
    keys = [((r.a is not None, r.a or 0), (r.b is not None, math.isnan(r.b) if r.b is not None else False,
             0 if r.b is None or math.isnan(r.b) else r.b)) for r in out]
    assert keys == sorted(keys)


def test_prepared_set_split_and_row_independence(spark):
    rows = [customer(i, region=["North", "South", "East", "West"][i % 4],
                     segment=["Basic", "Premium", "Standard"][i % 3]) for i in range(30)]
    rows.append(customer(3, ts_hour=None, income=-5.0))  # an older duplicate delivery of customer 3
    prep = prepare_training_set(table(spark, rows), DAY)
    out = prep.table.collect()
    assert len(out) == 30 and sum(r.split == "test" for r in out) == 6
    assert prep.manifest.prepared_partition == "year=2025/month=02/day=03" and prep.manifest.n_rows == 30
    # Features are standardised over the day: each has mean ~0.
    means = prep.table.agg(*[F.avg(f).alias(f) for f in MODEL_FEATURES]).first()
    assert all(abs(means[f]) < 1e-5 for f in MODEL_FEATURES)
    one = prepare_rows(table(spark, [rows[5]]), prep.stats).first()
    many = {r.customer_id: r for r in prepare_rows(table(spark, rows[:10]), prep.stats).collect()}
    assert tuple(one) == tuple(many["CUST_000005"])


def test_fill_and_sanitize(spark):
    rows = [customer(1, income=math.inf, email_opens_last_30d=math.nan, has_mobile_app=None,
                     churn_probability=math.nan)]
    df = table(spark, rows)
    s = cleaning.sanitize_non_finite(df, ["income", "email_opens_last_30d", "churn_probability"]).first()
    assert s.income is None and s.email_opens_last_30d is None and s.churn_probability is None
    f = cleaning.fill_constant(df, ["income", "email_opens_last_30d"], boolean_columns=("has_mobile_app",)).first()
    assert f.income == 0.0 and f.email_opens_last_30d == 0.0 and f.has_mobile_app is False
    assert math.isnan(f.churn_probability)


def test_scaler_fitted_on_train_rows_only(spark):
    rows = [customer(i) for i in range(20)]
    prep = prepare_training_set(table(spark, rows), DAY, fit_on="train")
    train = prep.table.where("split = 'train'")
    means = train.agg(F.avg("age").alias("age")).first()
    assert abs(means.age) < 1e-5 and prep.manifest.n_rows == 20
    assert prep.table.where("split = 'test'").count() == 4


def test_exact_median_with_values_on_bucket_edges(spark):
    # Values on a regular grid put many of them exactly on histogram bucket edges.
    values = [i / 1024.0 for i in range(4096)] + [1.0 / 3.0] * 7
    df = spark.createDataFrame([(v,) for v in values], "v double").repartition(4)
    got = cleaning.exact_medians(df, ["v"], collect_limit=10, accuracy=50, buckets=16)
    assert got["v"] == float(np.median(values))
