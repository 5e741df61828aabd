"""Churn feature preparation shared by training and scoring.

Training and scoring run the same steps: one row per customer (latest capture), derived hour
and spend ratio, indicators for the frozen levels, zero fill, float cast, and scaling with
statistics fitted on the training day only.  A row's features never depend on the other rows
of its batch.
"""

from __future__ import annotations

import datetime as dt
import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    LongType,
    NumericType,
    StringType,
    StructField,
    StructType,
)

from tabscore.functions.columns import hour_of_day, safe_ratio, zero_if_missing
from tabscore.operators.dedup import latest_per_key
from tabscore.operators.encoding import indicator, indicator_name
from tabscore.operators.scaling import ScalerStats, fit_scaler
from tabscore.operators.selection import hash_split
from tabscore.schemas import CAPTURE_TIME, CUSTOMER_KEY, FLOAT_COLUMNS, LABEL, MODEL_FEATURES, MODEL_LEVELS, RAW_INPUTS
from tabscore.session import shared_root


def customers_of_day(customers: DataFrame, day: dt.date) -> DataFrame:
    """Rows of one snapshot day, one per customer: the latest capture, a null capture time being oldest."""
    return latest_per_key(customers.where(F.col("snapshot_date") == F.lit(day)), CUSTOMER_KEY, CAPTURE_TIME)


def with_hour_and_spend_ratio(df: DataFrame) -> DataFrame:
    """Adds ``hour`` of the capture time and ``spend_per_transaction`` = spend / (transactions + 1)."""
    return df.withColumns({
        "hour": hour_of_day(CAPTURE_TIME),
        "spend_per_transaction": safe_ratio("total_spend_last_30d", F.col("num_transactions_last_30d") + 1),
    })


def unscaled_feature_columns(levels: dict[str, list[str]] = MODEL_LEVELS) -> dict[str, Column]:
    """The model features before scaling as expressions over raw snapshot columns, in model order."""
    raw = {c: F.col(c) for c in RAW_INPUTS}
    raw["has_mobile_app"] = F.col("has_mobile_app").cast("int")
    raw["hour"] = hour_of_day(CAPTURE_TIME)
    raw["spend_per_transaction"] = safe_ratio("total_spend_last_30d", F.col("num_transactions_last_30d") + 1)
    # Only floating-point inputs can hold NaN or infinity; whole numbers just need the zero fill.
    floating = set(FLOAT_COLUMNS)
    out = {c: (zero_if_missing(e) if c in floating else F.coalesce(e.cast("double"), F.lit(0.0))).cast("float")
           for c, e in raw.items()}
    for c, lvs in levels.items():
        for lv in lvs:
            out[indicator_name(c, lv)] = indicator(c, lv, "float")
    return out


def scaled_feature_columns(stats: ScalerStats, levels: dict[str, list[str]] = MODEL_LEVELS) -> dict[str, Column]:
    """The prepared (scaled) model features as expressions over raw snapshot columns."""
    raw = unscaled_feature_columns(levels)
    return {f: ((raw[f].cast("double") - F.lit(m if m is not None else 0.0)) / F.lit(s)).cast("float")
            for f, m, s in zip(stats.features, stats.means, stats.scales)}


def unscaled_features(df: DataFrame, levels: dict[str, list[str]] = MODEL_LEVELS,
                      keep: tuple[str, ...] = (CUSTOMER_KEY,)) -> DataFrame:
    """The model features before scaling: zero-filled, as 32-bit floats, plus the ``keep`` columns.

    Null, NaN, infinity and a zero divisor all become 0; indicators compare values exactly.
    """
    features = unscaled_feature_columns(levels)
    return df.select(*[F.col(k) for k in keep], *[e.alias(name) for name, e in features.items()])


@dataclass(frozen=True)
class FeatureManifest:
    """What a prepared training set contains."""

    feature_columns: tuple[str, ...]
    numeric_columns: tuple[str, ...]
    label_col: str
    prepared_partition: str
    n_rows: int

    SCHEMA = StructType([
        StructField("feature_columns", ArrayType(StringType()), False),
        StructField("numeric_columns", ArrayType(StringType()), False),
        StructField("label_col", StringType(), False),
        StructField("prepared_partition", StringType(), False),
        StructField("n_rows", LongType(), False),
    ])

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame([(list(self.feature_columns), list(self.numeric_columns), self.label_col,
                                       self.prepared_partition, self.n_rows)], self.SCHEMA)


def day_partition(day: dt.date) -> str:
    return f"year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


@dataclass
class PreparedDay:
    """A prepared training day: the table, its fitted statistics and its manifest."""

    table: DataFrame
    stats: ScalerStats
    manifest: FeatureManifest


def fit_training_stats(customers: DataFrame, day: dt.date) -> ScalerStats:
    """Mean and scale of the 17 model features over the customers of ``day``."""
    return fit_scaler(unscaled_features(customers_of_day(customers, day)), MODEL_FEATURES)


def prepare_training_set(customers: DataFrame, day: dt.date, seed: int = 42, test_fraction: float = 0.2,
                         fit_on: str = "all") -> PreparedDay:
    """One day's standardised training table with label and a fixed hash-based train/test split.

    ``fit_on='all'`` fits the scaler on every kept row (test rows included); ``'train'`` fits on
    the training rows only.
    """
    rows = customers_of_day(customers, day)
    # The split and the statistics each pass over the day; they read one materialised copy.
    shared_root(customers.sparkSession)
    raw = unscaled_features(rows, keep=(CUSTOMER_KEY, "snapshot_date", LABEL)).checkpoint(eager=True)
    if fit_on == "all":
        stats = fit_scaler(raw, MODEL_FEATURES)  # its row count sizes the split too
        n = stats.n
        split = hash_split(raw, CUSTOMER_KEY, seed=seed, test_fraction=test_fraction, n_rows=n)
    else:
        n = raw.count()
        split = hash_split(raw, CUSTOMER_KEY, seed=seed, test_fraction=test_fraction, n_rows=n)
        stats = fit_scaler(split.where(F.col("split") == "train"), MODEL_FEATURES)
    table = stats.apply(split).select(CUSTOMER_KEY, "snapshot_date", *MODEL_FEATURES, LABEL, "split")
    manifest = FeatureManifest(tuple(MODEL_FEATURES), tuple(MODEL_FEATURES), LABEL, day_partition(day), n)
    return PreparedDay(table, stats, manifest)


def prepare_like_training(customers: DataFrame, day: dt.date, stats: ScalerStats) -> DataFrame:
    """Customers of ``day`` prepared with frozen levels and the training day's statistics."""
    return stats.apply(unscaled_features(customers_of_day(customers, day))).select(CUSTOMER_KEY, *MODEL_FEATURES)


def prepare_rows(rows: DataFrame, stats: ScalerStats, keep: tuple[str, ...] = (CUSTOMER_KEY,)) -> DataFrame:
    """Already-chosen customer rows prepared with the given statistics, ``keep`` columns carried."""
    return stats.apply(unscaled_features(rows, keep=keep)).select(*keep, *MODEL_FEATURES)


def align_columns(df: DataFrame, columns: list[str], keep: tuple[str, ...] = (CUSTOMER_KEY,),
                  dtype: str = "double") -> DataFrame:
    """Exactly ``columns`` in order after ``keep``: present ones copied, absent ones 0, extras dropped."""
    present = set(df.columns)
    return df.select(*keep, *[(F.col(c) if c in present else F.lit(0)).cast(dtype).alias(c) for c in columns])


def classify_columns(schema: StructType, exclude: list[str]) -> list[tuple[int, str, str]]:
    """Model input columns of a schema: (position, name, kind) with kind numeric, categorical or boolean."""
    out = []
    for field in schema.fields:
        if field.name in exclude:
            continue
        if isinstance(field.dataType, BooleanType):
            kind = "boolean"
        elif isinstance(field.dataType, NumericType):
            kind = "numeric"
        elif isinstance(field.dataType, StringType):
            kind = "categorical"
        else:
            continue
        out.append((len(out), field.name, kind))
    return out


def split_sizes_expected(n: int, test_fraction: float = 0.2) -> tuple[int, int]:
    test = math.ceil(test_fraction * n - 1e-9)
    return n - test, test
