"""Jobs over the daily customer snapshots: cleaning, derived features, encoding, scaling and splits."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StringType, StructField, StructType

from tabscore.functions import columns as C
from tabscore.operators import cleaning
from tabscore.operators.encoding import indicator, indicator_name, level_table, one_hot_long, smallest_levels
from tabscore.operators.preparation import (
    classify_columns,
    customers_of_day,
    prepare_like_training as prepare_like_training_op,
    prepare_training_set as prepare_training_set_op,
    unscaled_features,
    with_hour_and_spend_ratio,
)
from tabscore.operators.scaling import fit_scaler as fit_scaler_op
from tabscore.operators.selection import exact_fraction_flags, hash_split, number_rows
from tabscore.operators.validation import AGE_RANGE, range_violations
from tabscore.operators.validation import validate_training_set as validate_training_set_op
from tabscore.plans.defaults import DEFAULT_SEED, busiest_days
from tabscore.schemas import CATEGORICAL_INPUTS, FLOAT_COLUMNS, LABEL, MODEL_FEATURES, NUMERIC_INPUTS, RAW_INPUTS
from tabscore.session import new_run_folder
from tabscore.sources.sinks import read_training_set, replace_day, replace_partitions, write_json_document, write_training_set
from tabscore.sources.tables import read_table, read_with_fallback as read_with_fallback_op


def customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "customer_days")


def _days(spark: SparkSession, tables_dir: str, training_day: dt.date | None, scoring_day: dt.date | None):
    if training_day is None or scoring_day is None:
        t, d = busiest_days(customers(spark, tables_dir))
        return training_day or t, scoring_day or d
    return training_day, scoring_day


def derive_customer_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scoring-time derived features of every snapshot row: time of day, weekday, weekend, business
    hours, spend ratios, engagement score and the ticket and engagement flags."""
    df = customers(spark, tables_dir)
    ts = F.col("timestamp")
    return df.select(
        "customer_id", "snapshot_date", "timestamp",
        C.hour_of_day(ts).alias("hour"),
        C.day_of_week(ts).alias("day_of_week"),
        C.is_weekend(ts).alias("is_weekend"),
        C.is_business_hours(ts).alias("is_business_hours"),
        C.safe_ratio("total_spend_last_30d", F.col("num_transactions_last_30d") + 1).alias("spend_per_transaction"),
        C.safe_ratio("total_spend_last_30d", F.col("num_products") + 1).alias("avg_product_value"),
        C.engagement_score("has_mobile_app", "email_opens_last_30d").alias("engagement_score"),
        C.high_support_tickets("support_tickets_last_90d").alias("high_support_tickets"),
        C.low_engagement("email_opens_last_30d").alias("low_engagement"),
    )


def sanitize_non_finite(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row with NaN and infinities of the floating columns turned into null."""
    return cleaning.sanitize_non_finite(customers(spark, tables_dir), FLOAT_COLUMNS)


def fill_constant(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every snapshot row with missing numeric features set to 0 and a missing app flag to false;
    the label is left untouched."""
    df = cleaning.fill_constant(customers(spark, tables_dir), NUMERIC_INPUTS, 0.0, boolean_columns=("has_mobile_app",))
    return df.select("customer_id", "snapshot_date", *RAW_INPUTS, LABEL)


def cast_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten model inputs of every snapshot row as 32-bit floats (the app flag as 1/0)."""
    df = cleaning.cast_to_float(customers(spark, tables_dir), RAW_INPUTS)
    return df.select("customer_id", *RAW_INPUTS)


def impute_median(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """One day's batch with each numeric column's missing values filled by its exact batch median."""
    day = day or _days(spark, tables_dir, None, None)[1]
    batch = customers(spark, tables_dir).where(F.col("snapshot_date") == F.lit(day))
    return cleaning.impute_median(batch, NUMERIC_INPUTS).select("customer_id", *NUMERIC_INPUTS)


def impute_median_approx(spark: SparkSession, tables_dir: str, accuracy: int = 10_000) -> DataFrame:
    """The whole snapshot table with missing numeric values filled by an approximate median per column."""
    df = customers(spark, tables_dir)
    return cleaning.impute_median_approx(df, NUMERIC_INPUTS, accuracy).select(
        "customer_id", "snapshot_date", *NUMERIC_INPUTS)


def standardize_batch(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Serving-path scaling: one day's numeric columns median-filled, then standardised by the batch."""
    day = day or _days(spark, tables_dir, None, None)[1]
    batch = customers(spark, tables_dir).where(F.col("snapshot_date") == F.lit(day))
    filled = cleaning.impute_median(batch, NUMERIC_INPUTS).select("customer_id", *NUMERIC_INPUTS)
    stats = fit_scaler_op(filled, NUMERIC_INPUTS)
    return stats.apply(filled, dtype="double")


def select_feature_columns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The model input columns of the snapshot table (plus derived hour and spend ratio) by kind."""
    df = with_hour_and_spend_ratio(customers(spark, tables_dir))
    rows = classify_columns(df.schema, ["customer_id", "timestamp", "snapshot_date", LABEL])
    schema = StructType([StructField("position", IntegerType(), False), StructField("column_name", StringType(), False),
                         StructField("kind", StringType(), False)])
    return spark.createDataFrame(rows, schema)


def ensure_row_id(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The hourly log with a gap-free row number in (timestamp, user, value, category) order."""
    df = read_table(spark, tables_dir, "hourly_measures")
    order = [F.col(c).asc_nulls_first() for c in ["timestamp", "user_id", "value", "category"]]
    return number_rows(df, order).select("row_id", "timestamp", "user_id", "value", "category")


def risk_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Right-closed risk band of every snapshot's label."""
    df = customers(spark, tables_dir)
    return df.select("customer_id", "snapshot_date", LABEL, C.risk_category(LABEL).alias("risk_category"))


def risk_category_left_closed(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Left-closed risk band of every snapshot's label, without outer bounds."""
    df = customers(spark, tables_dir)
    return df.select("customer_id", "snapshot_date", LABEL, C.risk_category_left_closed(LABEL).alias("risk_category"))


def validate_age_range(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Snapshots whose age is missing or outside 18..100."""
    return range_violations(customers(spark, tables_dir), "age", *AGE_RANGE,
                            keep=["customer_id", "snapshot_date", "age"])


def read_with_fallback(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """One day's rows, or 100 flagged stand-in customers when the day has none."""
    day = day or _days(spark, tables_dir, None, None)[1]
    return read_with_fallback_op(customers(spark, tables_dir), day)


def inject_quality_defects(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                           seed: int = DEFAULT_SEED) -> DataFrame:
    """One day's rows with email opens blanked in exactly 5% and spend times ten in exactly 2% of rows."""
    day = day or _days(spark, tables_dir, None, None)[1]
    rows = customers(spark, tables_dir).where(F.col("snapshot_date") == F.lit(day))
    flagged = exact_fraction_flags(rows, {"opens_blanked": (f"{seed}:opens", 0.05),
                                          "spend_boosted": (f"{seed}:spend", 0.02)})
    return flagged.select(
        "customer_id", "snapshot_date",
        F.when(F.col("opens_blanked"), F.lit(None).cast("double")).otherwise(F.col("email_opens_last_30d"))
        .alias("email_opens_last_30d"),
        F.when(F.col("spend_boosted"), F.col("total_spend_last_30d") * 10).otherwise(F.col("total_spend_last_30d"))
        .alias("total_spend_last_30d"),
        "opens_blanked", "spend_boosted")


def _one_hot_frozen(spark: SparkSession, tables_dir: str, drop_first: bool, fit_day: dt.date | None,
                    apply_day: dt.date | None) -> DataFrame:
    fit_day, apply_day = _days(spark, tables_dir, fit_day, apply_day)
    df = customers(spark, tables_dir)
    levels = level_table(df.where(F.col("snapshot_date") == F.lit(fit_day)), CATEGORICAL_INPUTS, drop_first)
    rows = customers_of_day(df, apply_day)
    return one_hot_long(rows, "customer_id", levels, CATEGORICAL_INPUTS)


def one_hot_drop_first(spark: SparkSession, tables_dir: str, fit_day: dt.date | None = None,
                       apply_day: dt.date | None = None) -> DataFrame:
    """Region and segment indicators with levels frozen on the fitting day, first level dropped, in long form."""
    return _one_hot_frozen(spark, tables_dir, True, fit_day, apply_day)


def one_hot_full(spark: SparkSession, tables_dir: str, fit_day: dt.date | None = None,
                 apply_day: dt.date | None = None) -> DataFrame:
    """Region and segment indicators for every level seen on the fitting day, in long form."""
    return _one_hot_frozen(spark, tables_dir, False, fit_day, apply_day)


def align_columns(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """A day encoded with its own levels (first dropped), aligned to the 17 trained features.

    The batch's indicator columns are built by exact name; only those that are trained
    features survive the alignment, so batch levels that differ from a trained level only in
    case or spacing never stand in for it.
    """
    day = day or _days(spark, tables_dir, None, None)[1]
    rows = with_hour_and_spend_ratio(customers_of_day(customers(spark, tables_dir), day))
    available = {c: (F.col(c).cast("int") if c == "has_mobile_app" else F.col(c)).cast("double")
                 for c in RAW_INPUTS + ["hour", "spend_per_transaction"]}
    for c, first in smallest_levels(rows, CATEGORICAL_INPUTS).items():  # a level that the batch lacks is 0 anyway
        trained = [f.removeprefix(f"{c}_") for f in MODEL_FEATURES if f.startswith(f"{c}_")]
        available.update({indicator_name(c, lv): indicator(c, lv, "double") for lv in trained if lv != first})
    return rows.select("customer_id", *[available.get(f, F.lit(0.0)).alias(f) for f in MODEL_FEATURES])


def fit_scaler(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """Mean and population deviation of the 17 unscaled features over one training day."""
    day = day or _days(spark, tables_dir, None, None)[0]
    raw = unscaled_features(customers_of_day(customers(spark, tables_dir), day))
    return fit_scaler_op(raw, MODEL_FEATURES).to_dataframe(spark)


def train_test_split(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                     seed: int = DEFAULT_SEED) -> DataFrame:
    """Train/test assignment of one day's customers with exactly ceil(0.2 n) test rows."""
    day = day or _days(spark, tables_dir, None, None)[0]
    rows = customers_of_day(customers(spark, tables_dir), day).select("customer_id")
    return hash_split(rows, "customer_id", seed=seed)


def prepared(spark: SparkSession, tables_dir: str, day: dt.date | None = None):
    day = day or _days(spark, tables_dir, None, None)[0]
    return day, prepare_training_set_op(customers(spark, tables_dir), day)


def feature_manifest(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """The manifest of one day's prepared training set."""
    _, prep = prepared(spark, tables_dir, day)
    return prep.manifest.to_dataframe(spark)


def prepare_like_training(spark: SparkSession, tables_dir: str, scoring_day: dt.date | None = None,
                          training_day: dt.date | None = None) -> DataFrame:
    """A scoring day's customers prepared with the training day's statistics."""
    training_day, scoring_day = _days(spark, tables_dir, training_day, scoring_day)
    df = customers(spark, tables_dir)
    stats = fit_scaler_op(unscaled_features(customers_of_day(df, training_day)), MODEL_FEATURES)
    return prepare_like_training_op(df, scoring_day, stats)


def validate_training_set(spark: SparkSession, tables_dir: str, day: dt.date | None = None) -> DataFrame:
    """The training gate over one day's prepared set."""
    _, prep = prepared(spark, tables_dir, day)
    return validate_training_set_op(prep.table, MODEL_FEATURES)


def clip_to_int(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer attributes as whole numbers in their valid ranges; one row per snapshot row."""
    return read_table(spark, tables_dir, "customer_days").select(
        "customer_id", "snapshot_date", C.clip_to_long("age", 18, 80).alias("age"),
        C.clip_to_long("credit_score", 300, 850).alias("credit_score"), C.clip_to_long("num_products", 1, 10).alias("num_products"),
        C.clip_to_long("email_opens_last_30d").alias("email_opens_last_30d"))


def head_sample(spark: SparkSession, tables_dir: str, day: dt.date | None = None, n: int = 5) -> DataFrame:
    """The first ``n`` rows of one day's prepared set by customer id."""
    _, prep = prepared(spark, tables_dir, day)
    return prep.table.orderBy("customer_id").limit(n).drop("snapshot_date").select(
        "customer_id", *MODEL_FEATURES, LABEL, "split")


def prepare_training_set(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                         out_root: str | None = None) -> DataFrame:
    """Prepares one day: writes the training table (by date and split), the fitted statistics of the
    day and the manifest, and returns the written table.  Rerunning a day replaces only that day."""
    day, prep = prepared(spark, tables_dir, day)
    out_root = out_root or new_run_folder(spark, "prepare_training_set")
    store = write_training_set(prep.table, f"{out_root}/training_sets")
    replace_partitions(prep.stats.to_dataframe(spark).withColumn("snapshot_date", F.lit(day)),
                       f"{out_root}/scaler_stats", ["snapshot_date"])
    write_json_document(prep.manifest.to_dataframe(spark), f"{out_root}/manifests/snapshot_date={day.isoformat()}")
    return read_training_set(spark, store, day).select("customer_id", "snapshot_date", *MODEL_FEATURES, LABEL, "split")


def training_set_roundtrip(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                           out_root: str | None = None) -> DataFrame:
    """Writes one day's training set by date and split and reads the day back; an unwritten day is an error."""
    day, prep = prepared(spark, tables_dir, day)
    store = f"{out_root or new_run_folder(spark, 'training_set_roundtrip')}/training_sets"
    write_training_set(prep.table, store)
    return read_training_set(spark, store, day).select("customer_id", "snapshot_date", *MODEL_FEATURES, LABEL, "split")


def ingest_customer_day(spark: SparkSession, tables_dir: str, day: dt.date | None = None,
                        out_root: str | None = None) -> DataFrame:
    """Daily ingest: one delivery day, one row per customer, bad ages quarantined with a reason, hour
    and spend ratio derived, and only that day of the prepared table replaced."""
    day = day or _days(spark, tables_dir, None, None)[1]
    out_root = out_root or new_run_folder(spark, "ingest_customer_day")
    kept = customers_of_day(customers(spark, tables_dir), day)
    age = F.col("age")
    reason = F.when(age.isNull(), "missing age").when(~age.between(*AGE_RANGE), "age out of range")
    checked = kept.withColumn("_reason", reason).checkpoint(eager=True)
    replace_day(checked.where(F.col("_reason").isNotNull()).withColumnRenamed("_reason", "reason"),
                f"{out_root}/quarantine", "snapshot_date", day)
    accepted = with_hour_and_spend_ratio(checked.where(F.col("_reason").isNull()).drop("_reason"))
    columns = accepted.columns
    replace_day(accepted, f"{out_root}/prepared", "snapshot_date", day)
    return (spark.read.parquet(f"{out_root}/prepared").where(F.col("snapshot_date") == F.lit(day))
            .select(*columns))


def daily_data_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per delivery day: repeats, corrections, late captures and rows with missing, non-finite,
    out-of-range or unknown values, with the share of clean rows."""
    from tabscore.operators.quality import daily_data_quality as quality

    return quality(customers(spark, tables_dir))
