"""Generators: layout independence, distributions, exact defect counts and the known linear model."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from tabscore.operators.reports import category_stats
from tabscore.operators.training import least_squares
from tabscore.sources.generate import generate_customers, generate_hourly_series, generate_regression

DAY = dt.date(2025, 1, 15)


def test_customers_are_layout_independent_with_exact_defects(spark):
    a = generate_customers(spark, 2000, DAY)
    b = generate_customers(spark, 2000, DAY).repartition(7)
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    assert a.where("email_opens_last_30d is null").count() == 100
    s = a.agg(F.avg("age").alias("age"), F.min("age").alias("lo"), F.max("age").alias("hi"),
              F.avg(F.col("has_mobile_app").cast("int")).alias("app"), F.avg("num_transactions_last_30d").alias("tx"),
              F.min("churn_probability").alias("pmin"), F.max("churn_probability").alias("pmax")).first()
    assert 42 < s.age < 48 and s.lo >= 18 and s.hi <= 80
    assert 0.66 < s.app < 0.74 and 14 < s.tx < 16 and 0 < s.pmin and s.pmax < 1
    regions = {r.region for r in a.select("region").distinct().collect()}
    assert regions == {"North", "South", "East", "West"}


def test_regression_recovers_coefficients(spark):
    df = generate_regression(spark, 3000, [0.8, 2.4, -1.7, -0.3, 4.1], 0.35)
    model = least_squares(df, [f"feature_{k}" for k in range(5)], "target")
    assert list(model.weights) == pytest.approx([0.8, 2.4, -1.7, -0.3, 4.1], abs=0.06)


def test_hourly_series_category_table(spark):
    df = generate_hourly_series(spark, 100, dt.datetime(2024, 1, 1))
    got = {r.category: (r.avg_value, r.total_value, r.value_count, r.avg_value_squared)
           for r in category_stats(df).collect()}
    assert got["A"][:3] == (120.0, 3000.0, 25) and got["D"][:3] == (127.5, 3187.5, 25)
    assert got["A"][3] == pytest.approx(19600.0) and got["B"][3] == pytest.approx(20206.25)
