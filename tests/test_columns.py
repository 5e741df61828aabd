"""Edge cases of the scalar column builders (bands, missing values, time features, ratios)."""

import datetime as dt
import math

from pyspark.sql import functions as F

from tabscore.functions import columns as C


def values(spark, rows, schema, expr):
    return [r[0] for r in spark.createDataFrame(rows, schema).select(expr).collect()]


def test_right_closed_bands(spark):
    ps = [-0.1, 0.0, 0.3, 0.7, 1.0, 1.01, None, math.nan, 0.30000001]
    got = values(spark, [(p,) for p in ps], "p double", C.risk_category("p"))
    assert got == [None, None, "Low", "Medium", "High", None, None, None, "Medium"]


def test_left_closed_bands(spark):
    ps = [-0.1, 0.3, 0.7, 1.01, None, math.nan, 0.29]
    got = values(spark, [(p,) for p in ps], "p double", C.risk_category_left_closed("p"))
    assert got == ["Low", "Medium", "High", "High", None, None, "Low"]


def test_missing_opens(spark):
    rows = [(True, None), (True, math.nan), (None, 5.0), (True, 5.0), (False, 50.0), (True, -3.0)]
    df = spark.createDataFrame(rows, "app boolean, opens double")
    got = df.select(C.engagement_score("app", "opens").alias("e"), C.low_engagement("opens").alias("l")).collect()
    assert [r.e for r in got] == [None, None, None, 3.5, 3.0, 2.0]
    assert [r.l for r in got] == [0, 0, 0, 0, 0, 1]


def test_business_hours_and_weekday(spark):
    base = dt.datetime(2025, 1, 6)  # a Monday
    ts = [base.replace(hour=8, minute=59), base.replace(hour=9), base.replace(hour=17, minute=59),
          base.replace(hour=18), base + dt.timedelta(days=5, hours=10), None]
    df = spark.createDataFrame([(t,) for t in ts], "t timestamp_ntz")
    got = df.select(C.is_business_hours("t").alias("b"), C.day_of_week("t").alias("d"),
                    C.is_weekend("t").alias("w"), C.hour_of_day("t").alias("h")).collect()
    assert [r.b for r in got] == [0, 1, 1, 0, 1, 0]
    assert [r.d for r in got] == [0, 0, 0, 0, 5, None]
    assert [r.w for r in got] == [0, 0, 0, 0, 1, 0]
    assert [r.h for r in got] == [8, 9, 17, 18, 10, None]


def test_safe_ratio_zero_divisor_and_non_finite(spark):
    rows = [(100.0, -1), (100.0, 4), (None, 4), (math.inf, 4), (math.nan, 1)]
    got = values(spark, rows, "s double, n bigint", C.safe_ratio("s", F.col("n") + 1))
    assert got == [None, 20.0, None, None, None]
    filled = values(spark, rows, "s double, n bigint", C.zero_if_missing(C.safe_ratio("s", F.col("n") + 1)))
    assert filled == [0.0, 20.0, 0.0, 0.0, 0.0]


def test_clip_to_long_truncates_and_keeps_null(spark):
    got = values(spark, [(1.9,), (-5.0,), (99.7,), (None,), (math.nan,)], "x double", C.clip_to_long("x", 0, 50))
    assert got == [1, 0, 50, None, None]


def test_customer_number(spark):
    got = values(spark, [("CUST_000042",), ("CUST_1234567",), ("SANITY_000001",), (None,)], "c string",
                 C.customer_number("c"))
    assert got == [42, 1234567, None, None]


def test_normalized_token(spark):
    got = values(spark, [(" Purchase",), ("view\t",), ("LOGIN",), (None,)], "t string", C.normalized_token("t"))
    assert got == ["purchase", "view", "login", None]
