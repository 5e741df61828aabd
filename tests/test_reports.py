"""Reports: top-k per group against brute force, band counts, summaries and the data-quality report."""

import datetime as dt
import math
import random

import pytest
from pyspark.sql import functions as F

from tabscore.functions.columns import risk_category
from tabscore.operators import reports
from tabscore.operators.quality import daily_data_quality
from tabscore.operators.topk import top_k_per_group
from tabscore.schemas import CUSTOMER_DAYS


def test_top_k_per_group_matches_brute_force_with_a_hot_group(spark):
    rng = random.Random(11)
    rows = [("hot" if rng.random() < 0.6 else f"g{rng.randint(0, 5)}", rng.randint(0, 50), f"id{i:05d}")
            for i in range(3000)]
    df = spark.createDataFrame(rows, "g string, score int, id string")
    got = {(r.g, r.rank): r.id for r in top_k_per_group(df, ["g"], [F.col("score").desc(), F.col("id")], 5).collect()}
    expected = {}
    for g in {r[0] for r in rows}:
        ranked = sorted((r for r in rows if r[0] == g), key=lambda r: (-r[1], r[2]))[:5]
        expected.update({(g, i + 1): r[2] for i, r in enumerate(ranked)})
    assert got == expected


def test_band_counts_summary_and_top_k(spark):
    scores = [("a", 0.9), ("b", 0.95), ("c", 1.2), ("d", -0.1), ("e", 0.5), ("f", None), ("g", 0.95)]
    df = (spark.createDataFrame(scores, "customer_id string, churn_probability double")
          .withColumn("risk_category", risk_category("churn_probability")))
    bands = {r.risk_category: r.customers for r in reports.risk_distribution(df).collect()}
    assert bands == {"Low": 0, "Medium": 1, "High": 3}
    s = reports.score_summary(df, dt.date(2025, 1, 1), 3, "Staging").first()
    assert s.total_customers == 7 and s.high_risk_count == 4 and s.max == 1.2
    top = [(r.rank, r.customer_id) for r in reports.top_risk_customers(df, 10).collect()]
    assert top == [(1, "c"), (2, "b"), (3, "g"), (4, "a")]
    one = spark.createDataFrame([("x", 0.5, "Medium")], "customer_id string, churn_probability double, "
                                                         "risk_category string")
    assert reports.score_summary(one, dt.date(2025, 1, 1), 1, None).first().std is None


def test_daily_quality_counts(spark):
    day = dt.date(2025, 2, 1)
    ts = dt.datetime(2025, 2, 1, 10)

    def row(cid, ts=ts, age=40, region="North", income=1.0, tx=3):
        return (cid, day, age, income, 700, 10, 2, 100.0, tx, region, "Basic", True, 3.0, 0, ts, 0.2)

    rows = [row("C1"), row("C1"), row("C2", ts=ts - dt.timedelta(days=2)), row("C2", ts=ts),
            row("C3", age=17, region="north"), row("C4", income=math.inf), row("C5", age=None, tx=-1)]
    out = daily_data_quality(spark.createDataFrame(rows, CUSTOMER_DAYS)).first()
    assert (out.rows, out.repeated_rows, out.corrected_customers, out.late_captures) == (7, 1, 1, 1)
    assert (out.missing_values, out.non_finite_values, out.age_out_of_range, out.negative_transactions,
            out.unknown_levels) == (1, 1, 1, 1, 1)
    assert out.clean_share == pytest.approx(4 / 7)
