"""Explicit schemas of the input tables and the fixed feature layout of the churn model."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DateType,
    DoubleType,
    FloatType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


def _struct(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


KEY_VALUE_STRING = ArrayType(_struct(("key", StringType()), ("value", StringType())))
KEY_VALUE_DOUBLE = ArrayType(_struct(("key", StringType()), ("value", DoubleType())))

CUSTOMER_DAYS = _struct(
    ("customer_id", StringType()),
    ("snapshot_date", DateType()),
    ("age", LongType()),
    ("income", DoubleType()),
    ("credit_score", LongType()),
    ("account_length_days", LongType()),
    ("num_products", LongType()),
    ("total_spend_last_30d", DoubleType()),
    ("num_transactions_last_30d", LongType()),
    ("region", StringType()),
    ("customer_segment", StringType()),
    ("has_mobile_app", BooleanType()),
    ("email_opens_last_30d", DoubleType()),
    ("support_tickets_last_90d", LongType()),
    ("timestamp", TimestampNTZType()),
    ("churn_probability", DoubleType()),
)

ACCOUNT_EVENTS = _struct(
    ("event_id", LongType()),
    ("user_id", LongType()),
    ("event_type", StringType()),
    ("amount", DoubleType()),
    ("event_timestamp", TimestampNTZType()),
    ("ingested_at", TimestampNTZType()),
    ("channel", StringType()),
    ("detail", StringType()),
)

USER_FEATURE_ROWS = _struct(
    ("user_id", LongType()),
    ("event_timestamp", TimestampNTZType()),
    ("created_timestamp", TimestampNTZType()),
    ("total_purchases", LongType()),
    ("avg_purchase_value", FloatType()),
    ("days_since_last_purchase", LongType()),
)

FEATURE_LOOKUPS = _struct(
    ("lookup_id", LongType()),
    ("user_id", LongType()),
    ("requested_at", TimestampNTZType()),
    ("churned", BooleanType()),
)

HOURLY_MEASURES = _struct(
    ("timestamp", TimestampNTZType()),
    ("user_id", LongType()),
    ("value", DoubleType()),
    ("category", StringType()),
)

SCORING_REQUESTS = _struct(
    ("request_id", StringType()),
    ("received_at", TimestampNTZType()),
    ("model_name", StringType()),
    ("content_type", StringType()),
    ("body", StringType()),
)

MODEL_RUNS = _struct(
    ("run_id", StringType()),
    ("experiment", StringType()),
    ("model_name", StringType()),
    ("model_type", StringType()),
    ("ordinal", IntegerType()),
    ("data_date", DateType()),
    ("start_time", TimestampNTZType()),
    ("end_time", TimestampNTZType()),
    ("status", StringType()),
    ("params", KEY_VALUE_STRING),
    ("metrics", KEY_VALUE_DOUBLE),
    ("artifact_uri", StringType()),
)

MODEL_VERSIONS = _struct(
    ("model_name", StringType()),
    ("version", LongType()),
    ("run_id", StringType()),
    ("stage", StringType()),
    ("tags", KEY_VALUE_STRING),
    ("created_at", TimestampNTZType()),
    ("source", StringType()),
)

TABLES: dict[str, StructType] = {
    "customer_days": CUSTOMER_DAYS,
    "account_events": ACCOUNT_EVENTS,
    "user_feature_rows": USER_FEATURE_ROWS,
    "feature_lookups": FEATURE_LOOKUPS,
    "hourly_measures": HOURLY_MEASURES,
    "scoring_requests": SCORING_REQUESTS,
    "model_runs": MODEL_RUNS,
    "model_versions": MODEL_VERSIONS,
}

CUSTOMER_KEY = "customer_id"
CAPTURE_TIME = "timestamp"
LABEL = "churn_probability"

# The ten raw numeric and boolean inputs of the churn model, in model order.
RAW_INPUTS = [
    "age",
    "income",
    "credit_score",
    "account_length_days",
    "num_products",
    "total_spend_last_30d",
    "num_transactions_last_30d",
    "has_mobile_app",
    "email_opens_last_30d",
    "support_tickets_last_90d",
]

# Numeric snapshot columns that cleaning and imputation operate on (the boolean app flag excluded).
NUMERIC_INPUTS = [c for c in RAW_INPUTS if c != "has_mobile_app"]

# Floating-point snapshot columns, the only ones that can hold NaN or infinity.
FLOAT_COLUMNS = ["income", "total_spend_last_30d", "email_opens_last_30d", "churn_probability"]

CATEGORICAL_INPUTS = ["region", "customer_segment"]

# Indicator levels kept by the trained model: the sorted levels of region (East, North, South, West)
# and segment (Basic, Premium, Standard) with the first of each dropped.
MODEL_LEVELS: dict[str, list[str]] = {
    "region": ["North", "South", "West"],
    "customer_segment": ["Premium", "Standard"],
}

# The 17 model features, in the order the model takes them.
MODEL_FEATURES = (
    RAW_INPUTS
    + ["hour", "spend_per_transaction"]
    + [f"{col}_{level}" for col, levels in MODEL_LEVELS.items() for level in levels]
)

# Fields every scoring-request record must carry, in schema order, with their JSON kind.
REQUEST_FIELDS: list[tuple[str, str]] = [
    ("age", "integer"),
    ("income", "number"),
    ("credit_score", "integer"),
    ("account_length_days", "integer"),
    ("num_products", "integer"),
    ("total_spend_last_30d", "number"),
    ("num_transactions_last_30d", "integer"),
    ("region", "string"),
    ("customer_segment", "string"),
    ("has_mobile_app", "boolean"),
    ("email_opens_last_30d", "integer"),
    ("support_tickets_last_90d", "integer"),
]

FLOAT = FloatType()
DOUBLE = DoubleType()
