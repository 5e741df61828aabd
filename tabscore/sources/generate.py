"""Seeded table generators that run as Spark jobs of any size.

Every draw is a function of (seed, column, row number) through MD5, so the output does not depend
on partitioning or on the number of executors, and a row can be regenerated on its own.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.columns import timestamp_literal
from tabscore.functions.hashing import unit_uniform
from tabscore.operators.selection import select_smallest_hashes

# Daily customer table: distributions of the raw columns.
AGE_MEAN, AGE_SD, AGE_RANGE = 45.0, 15.0, (18, 80)
INCOME_LOG_MEAN, INCOME_LOG_SD = 10.5, 0.6
CREDIT_MEAN, CREDIT_SD, CREDIT_RANGE = 700.0, 100.0, (300, 850)
ACCOUNT_DAYS_MEAN = 365.0
PRODUCTS_MEAN, PRODUCTS_RANGE = 2.0, (1, 10)
SPEND_MEAN = 500.0
TRANSACTIONS_MEAN = 15.0
REGIONS = [("North", 0.25), ("South", 0.25), ("East", 0.25), ("West", 0.25)]
SEGMENTS = [("Premium", 0.2), ("Standard", 0.5), ("Basic", 0.3)]
APP_SHARE = 0.7
OPENS_MEAN = 5.0
TICKETS_MEAN = 0.5
MISSING_OPENS_SHARE, SPEND_OUTLIER_SHARE, SPEND_OUTLIER_FACTOR = 0.05, 0.02, 10.0

# Churn label: sigmoid of this weighted sum of raw columns plus Normal(0, 0.1) noise.
LABEL_WEIGHTS = {
    "account_length_days": -0.002,
    "credit_score": -0.001,
    "support_tickets_last_90d": 0.02,
    "has_mobile_app": -0.5,
    "email_opens_last_30d": -0.01,
    "age": 0.001,
    "num_products": -0.3,
}
LABEL_NOISE_SD = 0.1


def uniform(seed: int | str, name: str, key: Column) -> Column:
    return unit_uniform(f"{seed}:{name}", key)


def normal(seed: int | str, name: str, key: Column, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Box-Muller transform of two independent uniforms."""
    u1, u2 = uniform(seed, f"{name}:a", key), uniform(seed, f"{name}:b", key)
    return F.lit(mean) + F.lit(sd) * F.sqrt(-2.0 * F.log(u1)) * F.cos(2.0 * math.pi * u2)


def exponential(seed: int | str, name: str, key: Column, mean: float) -> Column:
    return -mean * F.log(uniform(seed, name, key))


def poisson(seed: int | str, name: str, key: Column, mean: float) -> Column:
    """Inverse-CDF draw with the CDF thresholds precomputed as literals."""
    u = uniform(seed, name, key)
    top = int(mean + 12 * math.sqrt(mean) + 12)
    p = cdf = math.exp(-mean)
    out = F.when(u < cdf, 0)
    for k in range(1, top):
        p *= mean / k
        cdf += p
        out = out.when(u < cdf, k)
    return out.otherwise(top).cast("long")


def choice(seed: int | str, name: str, key: Column, options: list[tuple[str, float]]) -> Column:
    u = uniform(seed, name, key)
    out, acc = None, 0.0
    for value, weight in options[:-1]:
        acc += weight
        out = F.when(u < acc, value) if out is None else out.when(u < acc, value)
    return out.otherwise(options[-1][0])


def clipped_long(x: Column, lo: int, hi: int) -> Column:
    return F.least(F.greatest(x, F.lit(float(lo))), F.lit(float(hi))).cast("long")


def logistic_label(df: DataFrame, seed: int | str, key: str = "customer_id", out: str = "churn_probability") -> DataFrame:
    """Adds the churn label: sigmoid of the weighted raw columns plus Normal(0, 0.1) noise."""
    z = normal(seed, "label_noise", F.col(key), 0.0, LABEL_NOISE_SD)
    for column, weight in LABEL_WEIGHTS.items():
        value = F.col(column).cast("int") if column == "has_mobile_app" else F.col(column)
        z = z + F.lit(weight) * F.coalesce(value.cast("double"), F.lit(0.0))
    return df.withColumn(out, 1.0 / (1.0 + F.exp(-z)))


def generate_customers(spark: SparkSession, n: int, day: dt.date, seed: int | None = None, prefix: str = "CUST_",
                       with_defects: bool = True) -> DataFrame:
    """A day of customer snapshots with the daily table's distributions, seeded by the date.

    The label is computed before defects are injected; with ``with_defects`` exactly
    floor(0.05 n) rows lose their email opens and floor(0.02 n) rows, chosen independently,
    have their spend multiplied by ten.
    """
    seed = int(day.strftime("%Y%m%d")) if seed is None else seed
    i = F.col("id")
    base = spark.range(n).select(
        F.format_string(f"{prefix}%06d", i).alias("customer_id"),
        F.lit(day).alias("snapshot_date"),
        clipped_long(normal(seed, "age", i, AGE_MEAN, AGE_SD), *AGE_RANGE).alias("age"),
        F.exp(normal(seed, "income", i, INCOME_LOG_MEAN, INCOME_LOG_SD)).alias("income"),
        clipped_long(normal(seed, "credit_score", i, CREDIT_MEAN, CREDIT_SD), *CREDIT_RANGE).alias("credit_score"),
        exponential(seed, "account_length_days", i, ACCOUNT_DAYS_MEAN).cast("long").alias("account_length_days"),
        F.least(F.greatest(poisson(seed, "num_products", i, PRODUCTS_MEAN), F.lit(PRODUCTS_RANGE[0])),
                F.lit(PRODUCTS_RANGE[1])).cast("long").alias("num_products"),
        exponential(seed, "total_spend_last_30d", i, SPEND_MEAN).alias("total_spend_last_30d"),
        poisson(seed, "num_transactions_last_30d", i, TRANSACTIONS_MEAN).alias("num_transactions_last_30d"),
        choice(seed, "region", i, REGIONS).alias("region"),
        choice(seed, "customer_segment", i, SEGMENTS).alias("customer_segment"),
        (uniform(seed, "has_mobile_app", i) < APP_SHARE).alias("has_mobile_app"),
        poisson(seed, "email_opens_last_30d", i, OPENS_MEAN).cast("double").alias("email_opens_last_30d"),
        poisson(seed, "support_tickets_last_90d", i, TICKETS_MEAN).alias("support_tickets_last_90d"),
        (timestamp_literal(dt.datetime.combine(day, dt.time()))
         + F.make_dt_interval(secs=F.floor(uniform(seed, "timestamp", i) * 86400).cast("int")))
        .cast("timestamp_ntz").alias("timestamp"),
    )
    labelled = logistic_label(base, seed)
    if not with_defects:
        return labelled
    blanked = select_smallest_hashes(labelled.withColumn("__h", F.md5(F.concat(F.lit(f"{seed}:opens:"), "customer_id"))),
                                     "__h", int(MISSING_OPENS_SHARE * n), "__blank")
    boosted = select_smallest_hashes(blanked.withColumn("__h", F.md5(F.concat(F.lit(f"{seed}:spend:"), "customer_id"))),
                                     "__h", int(SPEND_OUTLIER_SHARE * n), "__boost")
    return boosted.select(
        *[F.when(F.col("__blank"), F.lit(None).cast("double")).otherwise(F.col(c)).alias(c)
          if c == "email_opens_last_30d" else
          F.when(F.col("__boost"), F.col(c) * SPEND_OUTLIER_FACTOR).otherwise(F.col(c)).alias(c)
          if c == "total_spend_last_30d" else F.col(c) for c in labelled.columns])


def generate_regression(spark: SparkSession, n: int, coefficients: list[float], noise_sd: float,
                        seed: int = 42) -> DataFrame:
    """Standard-normal features feature_0..feature_{p-1} and target = sum of coefficient x feature + noise."""
    i = F.col("id")
    features = [normal(seed, f"feature_{k}", i).alias(f"feature_{k}") for k in range(len(coefficients))]
    df = spark.range(n).select(*features, normal(seed, "noise", i, 0.0, noise_sd).alias("__noise"))
    target = F.col("__noise")
    for k, c in enumerate(coefficients):
        target = target + F.lit(c) * F.col(f"feature_{k}")
    return df.withColumn("target", target).drop("__noise")


def generate_hourly_series(spark: SparkSession, n: int, start: dt.datetime, categories: tuple[str, ...] = ("A", "B", "C", "D"),
                           step: float = 2.5) -> DataFrame:
    """Hourly rows from ``start``: user_id = i, value = step x i, categories cycling."""
    i = F.col("id")
    return spark.range(n).select(
        (timestamp_literal(start) + F.make_dt_interval(hours=i.cast("int"))).cast("timestamp_ntz")
        .alias("timestamp"),
        i.alias("user_id"),
        (F.lit(step) * i).alias("value"),
        F.element_at(F.array(*[F.lit(c) for c in categories]), (i % len(categories) + 1).cast("int")).alias("category"),
    )
