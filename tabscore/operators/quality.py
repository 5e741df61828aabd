"""Per-day data-quality report of the customer snapshots."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabscore.functions.columns import finite_or_null

# Levels the model knows; anything else (case, spacing or accent variants, new values) is unknown.
KNOWN_LEVELS = {"region": ["North", "South", "East", "West"], "customer_segment": ["Premium", "Standard", "Basic"]}
VALUE_COLUMNS = ["age", "income", "credit_score", "total_spend_last_30d", "region", "customer_segment",
                 "has_mobile_app", "email_opens_last_30d", "churn_probability"]
FLOAT_COLUMNS = ["income", "total_spend_last_30d", "email_opens_last_30d", "churn_probability"]


def _issues() -> dict[str, Column]:
    missing = F.lit(False)
    for c in VALUE_COLUMNS:
        missing = missing | F.col(c).isNull()
    non_finite = F.lit(False)
    for c in FLOAT_COLUMNS:
        non_finite = non_finite | (F.col(c).isNotNull() & finite_or_null(c).isNull())
    unknown = F.lit(False)
    for c, levels in KNOWN_LEVELS.items():
        unknown = unknown | (F.col(c).isNotNull() & ~F.col(c).isin(*levels))
    return {
        "missing_values": missing,
        "non_finite_values": non_finite,
        "age_out_of_range": F.col("age").isNotNull() & ~F.col("age").between(18, 100),
        "negative_transactions": F.col("num_transactions_last_30d") < 0,
        "unknown_levels": unknown,
    }


def daily_data_quality(customers: DataFrame) -> DataFrame:
    """One row per delivery day: row count, exact repeats, corrected customers, late and missing
    capture times, rows with missing, non-finite, out-of-range or unknown values, and the share of
    rows with none of those row-level issues.

    Identical rows are first collapsed with their copy count (a partial aggregation), so every
    later count weighs a distinct row by its copies instead of re-reading the repeats.
    """
    distinct = customers.groupBy(*customers.columns).agg(F.count(F.lit(1)).alias("copies"))
    copies = F.col("copies")
    issues = _issues()
    any_issue = F.lit(False)
    for flag in issues.values():
        any_issue = any_issue | flag
    per_day = distinct.groupBy("snapshot_date").agg(
        F.sum(copies).alias("rows"),
        F.sum(copies - 1).alias("repeated_rows"),
        F.sum(F.when(F.to_date("timestamp") < F.col("snapshot_date"), copies).otherwise(0)).alias("late_captures"),
        F.sum(F.when(F.col("timestamp").isNull(), copies).otherwise(0)).alias("missing_timestamp"),
        *[F.sum(F.when(flag, copies).otherwise(0)).alias(name) for name, flag in issues.items()],
        F.sum(F.when(~any_issue, copies).otherwise(0)).alias("clean_rows"),
    )
    corrected = (distinct.groupBy("snapshot_date", "customer_id").count()
                 .groupBy("snapshot_date").agg(F.count_if(F.col("count") > 1).alias("corrected_customers")))
    return (per_day.join(corrected, "snapshot_date", "left")
            .select("snapshot_date", F.col("rows").cast("long"), F.col("repeated_rows").cast("long"),
                    F.coalesce("corrected_customers", F.lit(0)).cast("long").alias("corrected_customers"),
                    *[F.col(c).cast("long") for c in ["late_captures", "missing_timestamp", *issues]],
                    (F.col("clean_rows") / F.col("rows")).alias("clean_share")))
