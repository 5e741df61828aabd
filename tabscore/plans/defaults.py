"""Default parameters of the jobs: training and scoring days, the preset linear models and names."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabscore.operators.scoring import LinearModel

DEFAULT_MODEL_NAME = "customer_churn_model"
DEFAULT_SEED = 42

# Preset champion model: intercept and one weight per prepared feature, in model feature order
# (age, income, credit_score, account_length_days, num_products, total_spend_last_30d,
# num_transactions_last_30d, has_mobile_app, email_opens_last_30d, support_tickets_last_90d, hour,
# spend_per_transaction, region_North, region_South, region_West, customer_segment_Premium,
# customer_segment_Standard).
CHAMPION_INTERCEPT = 0.4
CHAMPION_WEIGHTS = (0.016, -0.08, -0.048, -0.128, -0.064, 0.032, -0.032, -0.096, -0.048, 0.08,
                    0.008, 0.016, 0.032, 0.0, -0.016, -0.048, 0.016)
CHAMPION = LinearModel(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS, version=1, stage="Staging")

# Preset challenger model for A/B scoring, same feature order.
CHALLENGER_INTERCEPT = 0.38
CHALLENGER_WEIGHTS = (0.02, -0.07, -0.05, -0.12, -0.06, 0.03, -0.03, -0.09, -0.05, 0.09,
                      0.0, 0.02, 0.03, 0.01, -0.02, -0.05, 0.02)
CHALLENGER = LinearModel(CHALLENGER_INTERCEPT, CHALLENGER_WEIGHTS, version=2, stage="None")

# Event time stamped on the example ETL feature table.
DEFAULT_EVENT_TIME = dt.datetime(2025, 4, 1, 0, 0, 0)


def day_counts(customers: DataFrame) -> list[tuple[dt.date, int]]:
    """Rows per snapshot day; one small row per distinct day reaches the driver."""
    rows = customers.groupBy("snapshot_date").count().where(F.col("snapshot_date").isNotNull()).collect()
    return [(r["snapshot_date"], r["count"]) for r in rows]


def busiest_days(customers: DataFrame | list[tuple[dt.date, int]]) -> tuple[dt.date, dt.date]:
    """(training day, scoring day): the snapshot day with the most rows, and the busiest day after it.

    Ties go to the earlier day.  When no day follows the training day, both are the same day.
    Accepts the customer table or its precomputed day counts.
    """
    counts = customers if isinstance(customers, list) else day_counts(customers)
    if not counts:
        raise ValueError("the customer table has no snapshot days")
    ranked = sorted(((-n, d) for d, n in counts))
    train_day = ranked[0][1]
    later = [d for _, d in ranked if d > train_day]
    return train_day, (later[0] if later else train_day)
