"""Reference SQL (DuckDB dialect) stating what the jobs return with their default parameters.

Each statement runs over the input tables registered as views under their table names and
returns the same rows as the job of the same name.  The statements are written independently
of the Spark plans: plain joins, window functions and aggregates over the raw tables.
"""

from __future__ import annotations

from tabscore.plans.defaults import CHALLENGER_INTERCEPT, CHALLENGER_WEIGHTS, CHAMPION_INTERCEPT, CHAMPION_WEIGHTS
from tabscore.schemas import MODEL_FEATURES

RAW = ["age", "income", "credit_score", "account_length_days", "num_products", "total_spend_last_30d",
       "num_transactions_last_30d", "has_mobile_app", "email_opens_last_30d", "support_tickets_last_90d"]
NUMERIC = [c for c in RAW if c != "has_mobile_app"]
OTHER_COLUMNS = ["snapshot_date", "age", "income", "credit_score", "account_length_days", "num_products",
                 "total_spend_last_30d", "num_transactions_last_30d", "region", "customer_segment", "has_mobile_app",
                 "email_opens_last_30d", "support_tickets_last_90d", "churn_probability"]


def _finite(expr: str) -> str:
    return f"(CASE WHEN isfinite(CAST({expr} AS DOUBLE)) THEN CAST({expr} AS DOUBLE) END)"


def _ratio(num: str, den: str) -> str:
    return _finite(f"(CASE WHEN ({den}) <> 0 THEN CAST({num} AS DOUBLE) / ({den}) END)")


# Training day: the busiest snapshot day (earliest on ties); scoring day: the busiest later day.
DAYS_CTE = """
day_counts AS (SELECT snapshot_date, count(*) AS n FROM customer_days WHERE snapshot_date IS NOT NULL GROUP BY 1),
train_day AS (SELECT snapshot_date AS d FROM day_counts ORDER BY n DESC, snapshot_date LIMIT 1),
score_day AS (SELECT coalesce(
    (SELECT snapshot_date FROM day_counts WHERE snapshot_date > (SELECT d FROM train_day)
     ORDER BY n DESC, snapshot_date LIMIT 1), (SELECT d FROM train_day)) AS d)"""

_TIE_ORDER = ", ".join(f"{c} DESC NULLS LAST" for c in OTHER_COLUMNS)


def _latest(name: str, day_cte: str) -> str:
    """One row per customer of the day: latest capture (null oldest), remaining ties by the other columns."""
    return f"""
{name} AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id ORDER BY timestamp DESC NULLS LAST, {_TIE_ORDER}) AS rn
    FROM customer_days WHERE snapshot_date = (SELECT d FROM {day_cte})) WHERE rn = 1)"""


def _unscaled(name: str, source: str) -> str:
    cols = []
    for c in RAW:
        src = "CAST(has_mobile_app AS INTEGER)" if c == "has_mobile_app" else c
        cols.append(f"CAST(coalesce({_finite(src)}, 0) AS FLOAT) AS {c}")
    cols.append("CAST(coalesce(hour(timestamp), 0) AS FLOAT) AS hour")
    cols.append(f"CAST(coalesce({_ratio('total_spend_last_30d', 'num_transactions_last_30d + 1')}, 0) AS FLOAT)"
                " AS spend_per_transaction")
    for col, level in [("region", "North"), ("region", "South"), ("region", "West"),
                       ("customer_segment", "Premium"), ("customer_segment", "Standard")]:
        cols.append(f"CAST(CASE WHEN {col} = '{level}' THEN 1 ELSE 0 END AS FLOAT) AS {col}_{level}")
    return f"""
{name} AS (SELECT customer_id, snapshot_date, churn_probability, {', '.join(cols)} FROM {source})"""


def _stats(name: str, source: str) -> str:
    parts = []
    for f in MODEL_FEATURES:
        parts.append(f"avg({f}) AS m_{f}")
        parts.append(f"CASE WHEN coalesce(stddev_pop({f}), 0) = 0 THEN 1 ELSE stddev_pop({f}) END AS s_{f}")
    return f"""
{name} AS (SELECT count(*) AS n, {', '.join(parts)} FROM {source})"""


def _scaled(name: str, source: str, stats: str) -> str:
    cols = ", ".join(f"CAST((CAST(x.{f} AS DOUBLE) - s.m_{f}) / s.s_{f} AS FLOAT) AS {f}" for f in MODEL_FEATURES)
    return f"""
{name} AS (SELECT x.customer_id, x.snapshot_date, x.churn_probability, {cols} FROM {source} x CROSS JOIN {stats} s)"""


def _score(intercept: float, weights: tuple[float, ...], alias: str = "") -> str:
    prefix = f"{alias}." if alias else ""
    terms = " + ".join(f"({w!r}) * CAST({prefix}{f} AS DOUBLE)" for f, w in zip(MODEL_FEATURES, weights))
    return f"(({intercept!r}) + {terms})"


def _band(p: str) -> str:
    return (f"(CASE WHEN {p} > 0 AND {p} <= 0.3 THEN 'Low' WHEN {p} > 0.3 AND {p} <= 0.7 THEN 'Medium' "
            f"WHEN {p} > 0.7 AND {p} <= 1 THEN 'High' END)")


RESOLVED_CTE = """
resolved AS (SELECT version, coalesce(list_filter(tags, lambda t: t.key = 'deployment_status')[1].value, 'unknown') AS stage FROM model_versions WHERE model_name = 'customer_churn_model'
    ORDER BY len(list_filter(tags, lambda t: t.key = 'stage' AND t.value = 'staging')) > 0 DESC, version DESC LIMIT 1)"""

SCORING_CTES = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + "," + _unscaled("raw_t", "latest_t")
                + "," + _stats("stats_t", "raw_t") + "," + _latest("latest_d", "score_day") + ","
                + _unscaled("raw_d", "latest_d") + "," + _scaled("prep_d", "raw_d", "stats_t") + "," + RESOLVED_CTE
                + f""",
scored AS (SELECT customer_id, {_score(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS)} AS churn_probability,
    CAST((SELECT version FROM resolved) AS INTEGER) AS model_version, (SELECT stage FROM resolved) AS model_stage,
    (SELECT d FROM score_day) AS prediction_date FROM prep_d),
predictions AS (SELECT *, {_band('churn_probability')} AS risk_category FROM scored)
""")

SCORED_DAY_PREDICTIONS_SQL = SCORING_CTES + """SELECT customer_id, churn_probability, model_version, model_stage,
    prediction_date, risk_category FROM predictions"""

HIGH_RISK_ALERTS_SQL = SCORING_CTES + "SELECT * FROM predictions WHERE churn_probability > 0.7"

RISK_BAND_COUNTS_SQL = SCORING_CTES + """SELECT b.risk_category, count(p.customer_id) AS customers
FROM (VALUES ('Low'), ('Medium'), ('High')) b(risk_category)
LEFT JOIN predictions p ON p.risk_category = b.risk_category GROUP BY b.risk_category"""

DAY_SCORE_SUMMARY_SQL = SCORING_CTES + """SELECT (SELECT d FROM score_day) AS prediction_date,
    count(*) AS total_customers, CAST((SELECT version FROM resolved) AS INTEGER) AS model_version,
    (SELECT stage FROM resolved) AS model_stage, avg(churn_probability) AS mean, stddev_samp(churn_probability) AS std,
    min(churn_probability) AS min, max(churn_probability) AS max,
    count(*) FILTER (WHERE churn_probability > 0.7) AS high_risk_count FROM predictions"""

TOP_TEN_RISK_SQL = SCORING_CTES + """SELECT CAST(row_number() OVER (ORDER BY churn_probability DESC, customer_id) AS INTEGER)
    AS rank, customer_id, churn_probability FROM predictions WHERE churn_probability > 0.7
ORDER BY churn_probability DESC, customer_id LIMIT 10"""

SCORED_BY_STAGE_SQL = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + "," + _unscaled("raw_t", "latest_t")
                       + "," + _stats("stats_t", "raw_t") + "," + _latest("latest_d", "score_day") + ","
                       + _unscaled("raw_d", "latest_d") + "," + _scaled("prep_d", "raw_d", "stats_t") + f""",
staged AS (SELECT version, stage FROM model_versions WHERE model_name = 'customer_churn_model'
    AND stage IN ('Production', 'Staging') ORDER BY stage = 'Production' DESC, version DESC LIMIT 1)
SELECT customer_id, {_score(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS)} AS churn_probability,
    CAST((SELECT version FROM staged) AS INTEGER) AS model_version, (SELECT stage FROM staged) AS model_stage,
    (SELECT d FROM score_day) AS prediction_date,
    {_band(_score(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS))} AS risk_category FROM prep_d""")

AB_ARMS_SQL = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + "," + _unscaled("raw_t", "latest_t")
               + "," + _stats("stats_t", "raw_t") + "," + _latest("latest_d", "score_day") + ","
               + _unscaled("raw_d", "latest_d") + "," + _scaled("prep_d", "raw_d", "stats_t") + f""",
armed AS (SELECT *, CASE WHEN (CAST(('0x' || substr(md5('ab-arm:' || customer_id), 1, 8)) AS BIGINT) + 0.5)
    / 4294967296.0 < 0.1 THEN 'B' ELSE 'A' END AS arm FROM prep_d),
scored AS (SELECT customer_id, arm, CASE WHEN arm = 'B' THEN 2 ELSE 1 END AS model_version,
    CASE WHEN arm = 'B' THEN {_score(CHALLENGER_INTERCEPT, CHALLENGER_WEIGHTS)}
         ELSE {_score(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS)} END AS churn_probability FROM armed)
SELECT customer_id, arm, model_version, churn_probability, {_band('churn_probability')} AS risk_category FROM scored""")

# Every day scored with the training day's statistics, one row per (day, customer).
_ALL_DAYS = f"""
all_latest AS (SELECT * EXCLUDE (rn) FROM (
    SELECT *, row_number() OVER (PARTITION BY customer_id, snapshot_date
                                 ORDER BY timestamp DESC NULLS LAST, {_TIE_ORDER}) AS rn
    FROM customer_days) WHERE rn = 1)"""

ALL_DAYS_CTES = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + "," + _unscaled("raw_t", "latest_t")
                 + "," + _stats("stats_t", "raw_t") + "," + RESOLVED_CTE + "," + _ALL_DAYS + ","
                 + _unscaled("raw_all", "all_latest") + ","
                 + _scaled("prep_all", "raw_all", "stats_t") + f""",
all_scored AS (SELECT snapshot_date AS prediction_date, customer_id,
    {_score(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS)} AS churn_probability FROM prep_all)
""")

DAILY_MONITORING_SQL = ALL_DAYS_CTES + """SELECT prediction_date,
    CAST((SELECT version FROM resolved) AS INTEGER) AS model_version, count(*) AS predictions,
    avg(churn_probability) AS mean_score, count(*) FILTER (WHERE churn_probability > 0.7) AS high_risk
FROM all_scored GROUP BY prediction_date"""

BACKFILLED_SCORES_SQL = ALL_DAYS_CTES + f"""SELECT prediction_date, customer_id, churn_probability,
    CAST((SELECT version FROM resolved) AS INTEGER) AS model_version, (SELECT stage FROM resolved) AS model_stage,
    {_band('churn_probability')} AS risk_category FROM all_scored"""

REGION_SHIFT_SQL = ALL_DAYS_CTES + """, regional AS (SELECT s.prediction_date, l.region, count(*) AS customers,
    avg(s.churn_probability) AS mean_score FROM all_scored s
    JOIN all_latest l ON l.customer_id = s.customer_id AND l.snapshot_date = s.prediction_date GROUP BY ALL)
SELECT r.*, r.mean_score - t.mean_score AS shift FROM regional r
LEFT JOIN regional t ON t.region IS NOT DISTINCT FROM r.region AND t.prediction_date = (SELECT d FROM train_day)"""

BECAME_HIGH_RISK_SQL = ALL_DAYS_CTES + """SELECT prediction_date, customer_id, churn_probability, previous_date, previous_score FROM (
    SELECT *, lag(prediction_date) OVER w AS previous_date, lag(churn_probability) OVER w AS previous_score FROM all_scored
    WINDOW w AS (PARTITION BY customer_id ORDER BY prediction_date))
WHERE churn_probability > 0.7 AND (previous_score IS NULL OR previous_score <= 0.7)"""

CLIPPED_ATTRIBUTES_SQL = f"""SELECT customer_id, snapshot_date,
    CASE WHEN age IS NOT NULL THEN least(greatest(age, 18), 80) END AS age,
    CASE WHEN credit_score IS NOT NULL THEN least(greatest(credit_score, 300), 850) END AS credit_score,
    least(greatest(num_products, 1), 10) AS num_products,
    CAST(trunc({_finite('email_opens_last_30d')}) AS BIGINT) AS email_opens_last_30d FROM customer_days"""

_DRIFT_NUMBERS = ", ".join(f"('{c}', {_finite(c)}, NULL)" for c in NUMERIC)
_DRIFT_TEXTS = ", ".join(f"('{c}', NULL, CAST({c} AS VARCHAR))" for c in ["region", "customer_segment", "has_mobile_app"])
INPUT_DRIFT_SQL = "WITH" + DAYS_CTE + "," + _ALL_DAYS + f""",
long AS (SELECT snapshot_date, v.feature, v.number, v.text FROM all_latest, LATERAL (VALUES {_DRIFT_NUMBERS}, {_DRIFT_TEXTS}) v(feature, number, text)),
counts AS (SELECT snapshot_date, feature, number, text, count(*) AS n FROM long GROUP BY ALL),
sizes AS (SELECT snapshot_date, feature, sum(n) AS n, coalesce(sum(n) FILTER (WHERE number IS NOT NULL OR text IS NOT NULL), 0) AS present FROM counts GROUP BY ALL),
shares AS (SELECT c.snapshot_date, c.feature, number, text, c.n / present AS share FROM counts c JOIN sizes USING (snapshot_date, feature)
    WHERE number IS NOT NULL OR text IS NOT NULL),
gaps AS (SELECT snapshot_date, feature, number, text, sum(share) AS gap FROM (SELECT * FROM shares UNION ALL
    SELECT z.snapshot_date, s.feature, number, text, -share FROM shares s JOIN sizes z USING (feature)
    WHERE s.snapshot_date = (SELECT d FROM train_day)) GROUP BY ALL),
running AS (SELECT *, sum(gap) OVER (PARTITION BY snapshot_date, feature ORDER BY number) AS up_to FROM gaps),
drifts AS (SELECT snapshot_date, feature, CASE WHEN max(number) IS NULL THEN sum(abs(gap)) / 2 ELSE max(abs(up_to)) END AS drift FROM running GROUP BY ALL)
SELECT z.snapshot_date, z.feature, 1 - z.present / z.n AS missing_share,
    CASE WHEN z.present > 0 AND b.present > 0 THEN drift END AS drift
FROM sizes z JOIN sizes b ON b.feature = z.feature AND b.snapshot_date = (SELECT d FROM train_day)
LEFT JOIN drifts d ON d.snapshot_date = z.snapshot_date AND d.feature = z.feature"""

# The prepared training day: statistics fitted on all of the day's rows, hash-ranked test split.
PREPARED_CTES = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + "," + _unscaled("raw_t", "latest_t")
                 + "," + _stats("stats_t", "raw_t") + "," + _scaled("prep_t", "raw_t", "stats_t") + """,
ranked AS (SELECT *, row_number() OVER (ORDER BY md5('42:' || customer_id)) AS hash_rank, count(*) OVER () AS n_rows
    FROM prep_t),
prepared AS (SELECT * EXCLUDE (hash_rank, n_rows),
    CASE WHEN hash_rank <= ceil(0.2 * n_rows) THEN 'test' ELSE 'train' END AS split FROM ranked)
""")

_PREPARED_COLUMNS = ", ".join(MODEL_FEATURES)

PREPARED_TRAINING_SET_SQL = PREPARED_CTES + f"""SELECT customer_id, snapshot_date, {_PREPARED_COLUMNS},
    churn_probability, split FROM prepared"""

PREPARED_HEAD_SQL = PREPARED_CTES + f"""SELECT customer_id, {_PREPARED_COLUMNS}, churn_probability, split
FROM prepared ORDER BY customer_id LIMIT 5"""

TRAIN_TEST_ASSIGNMENT_SQL = PREPARED_CTES + "SELECT customer_id, split FROM prepared"

SCALER_STATISTICS_SQL = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + "," + _unscaled("raw_t", "latest_t")
                         + "," + _stats("stats_t", "raw_t") + "\n" + " UNION ALL ".join(
                             f"SELECT {i} AS position, '{f}' AS feature, n, m_{f} AS mean, s_{f} AS scale FROM stats_t"
                             for i, f in enumerate(MODEL_FEATURES)))

PREPARED_LIKE_TRAINING_SQL = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + ","
                              + _unscaled("raw_t", "latest_t") + "," + _stats("stats_t", "raw_t") + ","
                              + _latest("latest_d", "score_day") + "," + _unscaled("raw_d", "latest_d") + ","
                              + _scaled("prep_d", "raw_d", "stats_t")
                              + f"\nSELECT customer_id, {_PREPARED_COLUMNS} FROM prep_d")

TEST_RESIDUALS_SQL = PREPARED_CTES + f"""SELECT customer_id, churn_probability AS actual,
    {_score(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS)} AS predicted,
    churn_probability - {_score(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS)} AS error FROM prepared WHERE split = 'test'"""

SPLIT_ERROR_METRICS_SQL = PREPARED_CTES + f"""SELECT split, count(*) AS n, avg(power(churn_probability - p, 2)) AS mse,
    sqrt(avg(power(churn_probability - p, 2))) AS rmse,
    CASE WHEN var_pop(churn_probability) = 0 THEN (CASE WHEN avg(power(churn_probability - p, 2)) = 0 THEN 1.0 ELSE 0.0 END)
         ELSE 1 - avg(power(churn_probability - p, 2)) / var_pop(churn_probability) END AS r2
FROM (SELECT split, churn_probability, {_score(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS)} AS p FROM prepared
      WHERE churn_probability IS NOT NULL) GROUP BY split"""

DERIVED_CUSTOMER_FEATURES_SQL = f"""SELECT customer_id, snapshot_date, timestamp, hour(timestamp) AS hour,
    isodow(timestamp) - 1 AS day_of_week,
    CASE WHEN isodow(timestamp) - 1 >= 5 THEN 1 ELSE 0 END AS is_weekend,
    CASE WHEN hour(timestamp) BETWEEN 9 AND 17 THEN 1 ELSE 0 END AS is_business_hours,
    {_ratio('total_spend_last_30d', 'num_transactions_last_30d + 1')} AS spend_per_transaction,
    {_ratio('total_spend_last_30d', 'num_products + 1')} AS avg_product_value,
    CASE WHEN has_mobile_app IS NOT NULL AND email_opens_last_30d IS NOT NULL AND NOT isnan(email_opens_last_30d)
         THEN 2.0 * CAST(has_mobile_app AS INTEGER) + 3.0 * least(greatest(email_opens_last_30d / 10.0, 0.0), 1.0)
    END AS engagement_score,
    CASE WHEN support_tickets_last_90d > 2 THEN 1 ELSE 0 END AS high_support_tickets,
    CASE WHEN NOT isnan(email_opens_last_30d) AND email_opens_last_30d < 2 THEN 1 ELSE 0 END AS low_engagement
FROM customer_days"""

NON_FINITE_AS_NULL_SQL = """SELECT customer_id, snapshot_date, age,
    CASE WHEN isfinite(income) THEN income END AS income, credit_score, account_length_days, num_products,
    CASE WHEN isfinite(total_spend_last_30d) THEN total_spend_last_30d END AS total_spend_last_30d,
    num_transactions_last_30d, region, customer_segment, has_mobile_app,
    CASE WHEN isfinite(email_opens_last_30d) THEN email_opens_last_30d END AS email_opens_last_30d,
    support_tickets_last_90d, timestamp,
    CASE WHEN isfinite(churn_probability) THEN churn_probability END AS churn_probability FROM customer_days"""

ZERO_FILLED_SQL = ("SELECT customer_id, snapshot_date, "
                   + ", ".join(f"coalesce({_finite(c)}, 0.0) AS {c}" if c != "has_mobile_app"
                               else "coalesce(has_mobile_app, false) AS has_mobile_app" for c in RAW)
                   + ", churn_probability FROM customer_days")

FLOAT_INPUTS_SQL = ("SELECT customer_id, "
                    + ", ".join(f"CAST({'CAST(has_mobile_app AS INTEGER)' if c == 'has_mobile_app' else c} AS FLOAT) AS {c}"
                                for c in RAW) + " FROM customer_days")

_MEDIANS = ", ".join(f"median({_finite(c)}) AS {c}" for c in NUMERIC)

BATCH_MEDIAN_FILLED_SQL = ("WITH" + DAYS_CTE + f""",
batch AS (SELECT * FROM customer_days WHERE snapshot_date = (SELECT d FROM score_day)),
medians AS (SELECT {_MEDIANS} FROM batch)
SELECT b.customer_id, """ + ", ".join(f"coalesce({_finite('b.' + c)}, m.{c}) AS {c}" for c in NUMERIC)
                           + " FROM batch b CROSS JOIN medians m")

BATCH_STANDARDIZED_SQL = ("WITH" + DAYS_CTE + f""",
batch AS (SELECT * FROM customer_days WHERE snapshot_date = (SELECT d FROM score_day)),
medians AS (SELECT {_MEDIANS} FROM batch),
filled AS (SELECT b.customer_id, """ + ", ".join(f"coalesce({_finite('b.' + c)}, m.{c}) AS {c}" for c in NUMERIC)
                          + """ FROM batch b CROSS JOIN medians m),
moments AS (SELECT """ + ", ".join(f"avg({c}) AS m_{c}, CASE WHEN stddev_pop({c}) = 0 THEN 1 ELSE stddev_pop({c}) END AS s_{c}"
                                   for c in NUMERIC)
                          + """ FROM filled)
SELECT f.customer_id, """ + ", ".join(f"(f.{c} - s.m_{c}) / s.s_{c} AS {c}" for c in NUMERIC)
                          + " FROM filled f CROSS JOIN moments s")

RIGHT_CLOSED_BANDS_SQL = f"""SELECT customer_id, snapshot_date, churn_probability,
    CASE WHEN isnan(churn_probability) THEN NULL ELSE {_band('churn_probability')} END AS risk_category
FROM customer_days"""

LEFT_CLOSED_BANDS_SQL = """SELECT customer_id, snapshot_date, churn_probability,
    CASE WHEN churn_probability IS NULL OR isnan(churn_probability) THEN NULL
         WHEN churn_probability < 0.3 THEN 'Low' WHEN churn_probability < 0.7 THEN 'Medium' ELSE 'High' END
    AS risk_category FROM customer_days"""

AGE_VIOLATIONS_SQL = """SELECT customer_id, snapshot_date, age,
    CASE WHEN age IS NULL THEN 'missing' ELSE 'out_of_range' END AS reason
FROM customer_days WHERE age IS NULL OR age NOT BETWEEN 18 AND 100"""

DAY_OR_FALLBACK_SQL = ("WITH" + DAYS_CTE + """
SELECT *, false AS is_fallback FROM customer_days WHERE snapshot_date = (SELECT d FROM score_day)""")

INGESTED_DAY_SQL = ("WITH" + DAYS_CTE + "," + _latest("latest_d", "score_day") + f"""
SELECT *, CAST(hour(timestamp) AS INTEGER) AS hour,
    {_ratio('total_spend_last_30d', 'num_transactions_last_30d + 1')} AS spend_per_transaction
FROM latest_d WHERE age BETWEEN 18 AND 100""")

_LEVELS_LONG = """
levels AS (SELECT 'region' AS column_name, region AS level FROM customer_days
           WHERE snapshot_date = (SELECT d FROM train_day) AND region IS NOT NULL
           UNION SELECT 'customer_segment', customer_segment FROM customer_days
           WHERE snapshot_date = (SELECT d FROM train_day) AND customer_segment IS NOT NULL),
ranked_levels AS (SELECT *, row_number() OVER (PARTITION BY column_name ORDER BY level) AS lvl_rank
                  FROM levels)"""


def _one_hot_sql(drop_first: bool) -> str:
    keep = "WHERE lvl_rank > 1" if drop_first else ""
    return ("WITH" + DAYS_CTE + "," + _latest("latest_d", "score_day") + "," + _LEVELS_LONG + f"""
SELECT d.customer_id, l.column_name, l.level,
    CASE WHEN (l.column_name = 'region' AND d.region = l.level)
           OR (l.column_name = 'customer_segment' AND d.customer_segment = l.level) THEN 1 ELSE 0 END AS indicator
FROM latest_d d CROSS JOIN (SELECT * FROM ranked_levels {keep}) l""")


FROZEN_INDICATORS_DROP_FIRST_SQL = _one_hot_sql(True)
FROZEN_INDICATORS_ALL_LEVELS_SQL = _one_hot_sql(False)

CATEGORY_AGGREGATES_SQL = """SELECT category,
    avg(CASE WHEN NOT isnan(value) THEN value END) AS avg_value,
    coalesce(sum(CASE WHEN NOT isnan(value) THEN value END), 0.0) AS total_value,
    count(CASE WHEN NOT isnan(value) THEN value END) AS value_count,
    avg(CASE WHEN NOT isnan(value) THEN value * value END) AS avg_value_squared
FROM hourly_measures WHERE category IS NOT NULL GROUP BY category"""

CATEGORY_FEATURE_TABLE_SQL = ("SELECT *, TIMESTAMP '2025-04-01 00:00:00' AS event_timestamp FROM ("
                              + CATEGORY_AGGREGATES_SQL + ")")

ROW_NUMBERED_LOG_SQL = """SELECT row_number() OVER (ORDER BY timestamp NULLS FIRST, user_id NULLS FIRST,
    value NULLS FIRST, category NULLS FIRST) - 1 AS row_id, timestamp, user_id, value, category FROM hourly_measures"""

_CLEAN_EVENTS = """
clean_events AS (SELECT * EXCLUDE (rn) FROM (
    SELECT event_id, user_id, lower(regexp_replace(event_type, '^\\s+|\\s+$', '', 'g')) AS event_type, amount,
        event_timestamp, ingested_at, channel, detail, CAST(event_timestamp AS DATE) AS event_date,
        row_number() OVER (PARTITION BY event_id) AS rn
    FROM account_events) WHERE rn = 1)"""

CLEAN_EVENT_TABLE_SQL = "WITH" + _CLEAN_EVENTS + "\nSELECT * FROM clean_events"

DAILY_ACTIVITY_FEATURES_SQL = "WITH" + _CLEAN_EVENTS + """,
daily AS (SELECT user_id, event_date AS activity_date,
    count(*) FILTER (WHERE event_type = 'purchase') AS purchases,
    sum(amount) FILTER (WHERE event_type = 'purchase') AS amount_sum,
    count(amount) FILTER (WHERE event_type = 'purchase') AS amount_n,
    bool_or(event_type = 'login') AS logged_in
    FROM clean_events WHERE user_id IS NOT NULL GROUP BY 1, 2)
SELECT user_id, activity_date,
    CAST(sum(purchases) OVER w AS BIGINT) AS transaction_count_7d,
    CASE WHEN sum(amount_n) OVER w > 0 THEN sum(amount_sum) OVER w / sum(amount_n) OVER w END AS avg_transaction_amount,
    CAST(activity_date - max(CASE WHEN logged_in THEN activity_date END) OVER (
        PARTITION BY user_id ORDER BY activity_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS BIGINT)
        AS last_login_days_ago
FROM daily
WINDOW w AS (PARTITION BY user_id ORDER BY activity_date RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)"""

# Default as-of times: the latest event time, and the latest feature time.
_EVENTS_AS_OF = "(SELECT max(event_timestamp) FROM account_events)"
_FEATURES_AS_OF = "(SELECT max(event_timestamp) FROM user_feature_rows)"

USER_PURCHASE_STATS_SQL = "WITH" + _CLEAN_EVENTS + f"""
SELECT user_id, {_EVENTS_AS_OF} AS event_timestamp, count(*) AS total_purchases,
    CAST(avg(amount) AS FLOAT) AS avg_purchase_value,
    CAST(CAST({_EVENTS_AS_OF} AS DATE) - CAST(max(event_timestamp) AS DATE) AS BIGINT) AS days_since_last_purchase
FROM clean_events WHERE user_id IS NOT NULL AND event_timestamp <= {_EVENTS_AS_OF}
    AND event_type = 'purchase' GROUP BY user_id"""

_FEATURE_ORDER = ("f.event_timestamp DESC, f.created_timestamp DESC NULLS LAST, f.total_purchases DESC NULLS LAST, "
                  "f.avg_purchase_value DESC NULLS LAST, f.days_since_last_purchase DESC NULLS LAST")

POINT_IN_TIME_FRAME_SQL = f"""SELECT lookup_id, user_id, requested_at, churned, total_purchases, avg_purchase_value,
    days_since_last_purchase FROM (
    SELECT l.lookup_id, l.user_id, l.requested_at, l.churned, f.total_purchases, f.avg_purchase_value,
        f.days_since_last_purchase,
        row_number() OVER (PARTITION BY l.lookup_id ORDER BY {_FEATURE_ORDER}) AS rn
    FROM feature_lookups l LEFT JOIN user_feature_rows f ON f.user_id = l.user_id
        AND f.event_timestamp <= l.requested_at AND f.event_timestamp >= l.requested_at - INTERVAL 1 DAY)
WHERE rn = 1"""

ONLINE_USER_STATS_SQL = f"""SELECT user_id, event_timestamp, created_timestamp, total_purchases, avg_purchase_value,
    days_since_last_purchase FROM (
    SELECT f.*, row_number() OVER (PARTITION BY f.user_id ORDER BY {_FEATURE_ORDER}) AS rn
    FROM user_feature_rows f WHERE f.event_timestamp <= {_FEATURES_AS_OF}
        AND f.event_timestamp >= {_FEATURES_AS_OF} - INTERVAL 1 DAY) WHERE rn = 1"""

ONLINE_LOOKUP_SQL = f"""SELECT k.user_id, o.total_purchases, o.avg_purchase_value
FROM (SELECT DISTINCT user_id FROM feature_lookups) k LEFT JOIN ({ONLINE_USER_STATS_SQL}) o ON o.user_id = k.user_id"""


def _entry(entries: str, key: str) -> str:
    return f"list_filter({entries}, lambda e: e.key = '{key}')[1].value"


def _entry_or(entries: str, key: str, fallback: str) -> str:
    return (f"(CASE WHEN len(list_filter({entries}, lambda e: e.key = '{key}')) > 0 THEN {_entry(entries, key)} "
            f"ELSE {_entry(entries, fallback)} END)")


def _whole(text: str) -> str:
    return f"(CASE WHEN regexp_full_match({text}, '\\s*[+-]?[0-9]+\\s*') THEN TRY_CAST(trim({text}) AS INTEGER) END)"


RUN_METRICS_SQL = f"""SELECT run_id, experiment, model_name, model_type, ordinal, data_date, start_time, status,
    {_whole(_entry('params', 'n_estimators'))} AS n_estimators, {_whole(_entry('params', 'max_depth'))} AS max_depth,
    {_entry('metrics', 'train_rmse')} AS train_rmse, {_entry('metrics', 'train_r2')} AS train_r2,
    {_entry_or('metrics', 'test_rmse', 'rmse')} AS test_rmse, {_entry_or('metrics', 'test_r2', 'r2')} AS test_r2
FROM model_runs"""

LATEST_RUNS_SQL = f"""SELECT experiment, CAST(rank AS INTEGER) AS rank, run_id, start_time, status, rmse, r2 FROM (
    SELECT experiment, run_id, start_time, status, {_entry_or('metrics', 'test_rmse', 'rmse')} AS rmse,
        {_entry_or('metrics', 'test_r2', 'r2')} AS r2,
        row_number() OVER (PARTITION BY experiment ORDER BY start_time DESC, run_id) AS rank
    FROM model_runs) WHERE rank <= 5"""

_CANDIDATES = f"""
groups AS (SELECT DISTINCT model_name, data_date FROM model_runs WHERE data_date IS NOT NULL),
candidates AS (SELECT model_name, data_date, run_id, model_type, artifact_uri,
        {_entry('metrics', 'test_rmse')} AS test_rmse, ordinal, start_time
    FROM model_runs WHERE data_date IS NOT NULL AND status = 'FINISHED'
        AND {_entry('metrics', 'test_rmse')} IS NOT NULL AND NOT isnan({_entry('metrics', 'test_rmse')})),
winners AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model_name, data_date
        ORDER BY test_rmse, ordinal, start_time, run_id) AS rn FROM candidates) WHERE rn = 1),
best AS (SELECT g.model_name, g.data_date, w.run_id, w.model_type, w.test_rmse, w.artifact_uri
    FROM groups g LEFT JOIN winners w ON w.model_name = g.model_name AND w.data_date = g.data_date)"""

BEST_RUN_PER_DATE_SQL = "WITH" + _CANDIDATES + "\nSELECT model_name, data_date, run_id, model_type, test_rmse FROM best"

NEXT_VERSIONS_SQL = "WITH" + _CANDIDATES + """,
latest AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY data_date DESC)
    AS rn FROM best) WHERE rn = 1 AND run_id IS NOT NULL),
maxv AS (SELECT model_name, max(version) AS v FROM model_versions GROUP BY 1)
SELECT l.model_name, coalesce(m.v, 0) + 1 AS version, l.run_id, 'None' AS stage,
    [{'key': 'deployment_status', 'value': 'ready'}, {'key': 'stage', 'value': 'staging'},
     {'key': 'training_date', 'value': strftime(l.data_date, '%Y-%m-%d')}] AS tags, l.artifact_uri AS source
FROM latest l LEFT JOIN maxv m ON m.model_name = l.model_name"""

TAG_RESOLVED_SQL = """SELECT model_name, version, run_id, source, by_tag FROM (
    SELECT *, len(list_filter(tags, lambda t: t.key = 'stage' AND t.value = 'staging')) > 0 AS by_tag,
        row_number() OVER (PARTITION BY model_name ORDER BY
            len(list_filter(tags, lambda t: t.key = 'stage' AND t.value = 'staging')) > 0 DESC, version DESC) AS rn
    FROM model_versions) WHERE rn = 1"""

STAGE_RESOLVED_SQL = """SELECT model_name, version, stage, run_id, source FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY stage = 'Production' DESC, version DESC) AS rn
    FROM model_versions WHERE stage IN ('Production', 'Staging')) WHERE rn = 1"""

HIGHEST_VERSION_SQL = """SELECT model_name, version, stage, run_id, source FROM (
    SELECT *, row_number() OVER (PARTITION BY model_name ORDER BY version DESC) AS rn FROM model_versions) WHERE rn = 1"""

TRAINING_DATE_LINEAGE_SQL = f"""SELECT v.model_name, v.version, v.run_id,
    coalesce(CAST(try_strptime({_entry('v.tags', 'training_date')}, '%Y-%m-%d') AS DATE), r.data_date) AS training_date,
    CASE WHEN try_strptime({_entry('v.tags', 'training_date')}, '%Y-%m-%d') IS NOT NULL THEN 'tag'
         WHEN r.data_date IS NOT NULL THEN 'run' END AS date_from
FROM model_versions v LEFT JOIN model_runs r ON r.run_id = v.run_id"""

SNAPSHOT_ACTIVITY_SQL = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + "," + _CLEAN_EVENTS + """,
c AS (SELECT customer_id, CAST(regexp_extract(customer_id, '^CUST_([0-9]+)$', 1) AS BIGINT) AS user_id,
        coalesce(timestamp, CAST((SELECT d FROM train_day) AS TIMESTAMP) + INTERVAL 1 DAY - INTERVAL 1 MICROSECOND)
            AS as_of, churn_probability FROM latest_t),
e AS (SELECT * FROM clean_events WHERE user_id IS NOT NULL)
SELECT c.customer_id, c.user_id, c.as_of,
    (SELECT count(*) FROM e WHERE e.user_id = c.user_id AND e.event_type = 'purchase'
        AND e.event_timestamp <= c.as_of AND e.event_timestamp > c.as_of - INTERVAL 7 DAYS) AS transaction_count_7d,
    (SELECT avg(amount) FROM e WHERE e.user_id = c.user_id AND e.event_type = 'purchase'
        AND e.event_timestamp <= c.as_of AND e.event_timestamp > c.as_of - INTERVAL 7 DAYS) AS avg_transaction_amount,
    CAST(CAST(c.as_of AS DATE) - (SELECT CAST(max(event_timestamp) AS DATE) FROM e WHERE e.user_id = c.user_id
        AND e.event_type = 'login' AND e.event_timestamp <= c.as_of) AS BIGINT) AS last_login_days_ago,
    c.churn_probability
FROM c""")

_JSON_KIND = {
    "integer": "IN ('UBIGINT', 'BIGINT')",
    "number": "IN ('UBIGINT', 'BIGINT', 'DOUBLE')",
    "string": "= 'VARCHAR'",
    "boolean": "= 'BOOLEAN'",
}
_REQUEST_FIELDS = [("age", "integer"), ("income", "number"), ("credit_score", "integer"),
                   ("account_length_days", "integer"), ("num_products", "integer"),
                   ("total_spend_last_30d", "number"), ("num_transactions_last_30d", "integer"),
                   ("region", "string"), ("customer_segment", "string"), ("has_mobile_app", "boolean"),
                   ("email_opens_last_30d", "integer"), ("support_tickets_last_90d", "integer")]


def _field_ok(name: str, kind: str) -> str:
    ok = f"coalesce(json_type(rec, '$.{name}') {_JSON_KIND[kind]}, false)"
    if name == "age":
        ok += " AND coalesce(TRY_CAST(json_extract(rec, '$.age') AS BIGINT) BETWEEN 18 AND 100, false)"
    return ok


_RECORDS = """
parsed AS (SELECT request_id, received_at, model_name,
    CASE WHEN json_valid(body) AND json_type(body, '$.customers') = 'ARRAY'
         THEN CAST(json_extract(body, '$.customers[*]') AS JSON[]) END AS recs FROM {source}),
records AS (SELECT request_id, received_at, model_name, unnest(recs) AS rec,
    generate_subscripts(recs, 1) - 1 AS position FROM parsed WHERE recs IS NOT NULL),
checked AS (SELECT *, list_filter([""" + ", ".join(
    f"CASE WHEN NOT ({_field_ok(n, k)}) THEN '{n}' END" for n, k in _REQUEST_FIELDS) + """],
    lambda x: x IS NOT NULL) AS errors FROM records)"""

CHECKED_REQUEST_RECORDS_SQL = "WITH" + _RECORDS.format(source="scoring_requests") + """
SELECT request_id, received_at, CAST(position AS INTEGER) AS position, len(errors) = 0 AS valid, errors FROM checked
UNION ALL
SELECT request_id, received_at, CAST(NULL AS INTEGER), false, ['unparseable'] FROM parsed WHERE recs IS NULL"""


def _record_feature(name: str) -> str:
    if name == "has_mobile_app":
        return "coalesce(CAST(TRY_CAST(json_extract(rec, '$.has_mobile_app') AS BOOLEAN) AS INTEGER), 0)"
    if name == "hour":
        return "0"
    if name == "spend_per_transaction":
        spend = "TRY_CAST(json_extract(rec, '$.total_spend_last_30d') AS DOUBLE)"
        n = "TRY_CAST(json_extract(rec, '$.num_transactions_last_30d') AS DOUBLE)"
        return f"coalesce({_ratio(spend, n + ' + 1')}, 0)"
    if name.startswith("region_") or name.startswith("customer_segment_"):
        col, level = ("region", name[len("region_"):]) if name.startswith("region_") else \
            ("customer_segment", name[len("customer_segment_"):])
        return f"CASE WHEN json_extract_string(rec, '$.{col}') = '{level}' THEN 1 ELSE 0 END"
    return f"coalesce({_finite(f'TRY_CAST(json_extract(rec, {chr(39)}$.{name}{chr(39)}) AS DOUBLE)')}, 0)"


_RECORD_SCALED = ", ".join(
    f"CAST((CAST(CAST({_record_feature(f)} AS FLOAT) AS DOUBLE) - s.m_{f}) / s.s_{f} AS FLOAT) AS {f}"
    for f in MODEL_FEATURES)

REQUEST_SCORE_CTES = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + "," + _unscaled("raw_t", "latest_t")
                       + "," + _stats("stats_t", "raw_t") + "," + RESOLVED_CTE + """,
first_copy AS (SELECT * EXCLUDE (rn) FROM (SELECT *, row_number() OVER (PARTITION BY request_id
    ORDER BY received_at, body) AS rn FROM scoring_requests) WHERE rn = 1),""" + _RECORDS.format(source="first_copy")
                       + f""",
features AS (SELECT c.request_id, c.position, c.errors, {_RECORD_SCALED} FROM checked c CROSS JOIN stats_t s),
per_request AS (SELECT request_id, list({_score(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS)} ORDER BY position) AS predictions,
    CAST(count(*) AS INTEGER) AS n_records, bool_and(len(errors) = 0) AS all_valid FROM features GROUP BY request_id)
""")

SCORED_REQUESTS_SQL = REQUEST_SCORE_CTES + """SELECT r.request_id, r.predictions, r.n_records, coalesce(p.model_name, 'customer_churn_model') AS model_name,
    CAST((SELECT version FROM resolved) AS VARCHAR) AS model_version
FROM per_request r JOIN parsed p ON p.request_id = r.request_id WHERE r.all_valid"""

HOURLY_SERVING_SQL = REQUEST_SCORE_CTES + """, judged AS (
    SELECT date_trunc('hour', p.received_at) AS hour, coalesce(p.model_name, 'customer_churn_model') AS model_name,
        p.recs IS NULL OR NOT coalesce(r.all_valid, true) AS is_failed, coalesce(r.predictions, []) AS predictions
    FROM parsed p LEFT JOIN per_request r ON r.request_id = p.request_id)
SELECT CAST(hour AS TIMESTAMP) AS hour, model_name, count(*) AS requests, count(*) FILTER (WHERE is_failed) AS failed,
    coalesce(sum(len(predictions)) FILTER (WHERE NOT is_failed), 0) AS prediction_count,
    sum(list_sum(predictions)) FILTER (WHERE NOT is_failed) / nullif(sum(len(predictions)) FILTER (WHERE NOT is_failed), 0) AS avg_churn_score,
    coalesce(sum(len(list_filter(predictions, lambda x: x > 0.7))) FILTER (WHERE NOT is_failed), 0) AS high_risk_count
FROM judged GROUP BY hour, model_name"""

_ISSUES = {
    "missing_values": " OR ".join(f"{c} IS NULL" for c in ["age", "income", "credit_score", "total_spend_last_30d",
                                                          "region", "customer_segment", "has_mobile_app",
                                                          "email_opens_last_30d", "churn_probability"]),
    "non_finite_values": " OR ".join(f"({c} IS NOT NULL AND NOT isfinite({c}))" for c in
                                     ["income", "total_spend_last_30d", "email_opens_last_30d", "churn_probability"]),
    "age_out_of_range": "age IS NOT NULL AND age NOT BETWEEN 18 AND 100",
    "negative_transactions": "num_transactions_last_30d < 0",
    "unknown_levels": "(region IS NOT NULL AND region NOT IN ('North', 'South', 'East', 'West')) OR "
                      "(customer_segment IS NOT NULL AND customer_segment NOT IN ('Premium', 'Standard', 'Basic'))",
}

DAILY_QUALITY_SQL = """WITH corrected AS (
    SELECT snapshot_date, count(*) FILTER (WHERE n > 1) AS corrected_customers FROM (
        SELECT snapshot_date, customer_id, count(*) AS n FROM (SELECT DISTINCT * FROM customer_days)
        GROUP BY 1, 2) GROUP BY 1)
SELECT d.snapshot_date, count(*) AS rows, count(*) - (SELECT count(*) FROM (SELECT DISTINCT * FROM customer_days x
        WHERE x.snapshot_date IS NOT DISTINCT FROM d.snapshot_date)) AS repeated_rows,
    coalesce(max(c.corrected_customers), 0) AS corrected_customers,
    count(*) FILTER (WHERE CAST(timestamp AS DATE) < d.snapshot_date) AS late_captures,
    count(*) FILTER (WHERE timestamp IS NULL) AS missing_timestamp, """ + ", ".join(
    f"count(*) FILTER (WHERE {cond}) AS {name}" for name, cond in _ISSUES.items()) + """,
    count(*) FILTER (WHERE NOT (""" + " OR ".join(f"coalesce({c}, false)" for c in
                                              [f"({cond})" for cond in _ISSUES.values()]) + """)) / count(*) AS clean_share
FROM customer_days d LEFT JOIN corrected c ON c.snapshot_date IS NOT DISTINCT FROM d.snapshot_date
GROUP BY d.snapshot_date"""

_FEATURE_LIST = "[" + ", ".join(f"'{f}'" for f in MODEL_FEATURES) + "]"

TRAINING_MANIFEST_SQL = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + f"""
SELECT {_FEATURE_LIST} AS feature_columns, {_FEATURE_LIST} AS numeric_columns, 'churn_probability' AS label_col,
    strftime((SELECT d FROM train_day), 'year=%Y/month=%m/day=%d') AS prepared_partition,
    (SELECT count(*) FROM latest_t) AS n_rows""")

TRAINING_GATE_SQL = PREPARED_CTES + f""", sizes AS (SELECT count(*) FILTER (WHERE split = 'train') AS n_train,
    count(*) FILTER (WHERE split = 'test') AS n_test FROM prepared)
SELECT CAST({len(MODEL_FEATURES)} AS INTEGER) AS n_features, n_train, n_test, {_FEATURE_LIST} AS feature_list,
    n_train > 0 AND n_test > 0 AS valid,
    list_filter([CASE WHEN n_train = 0 THEN 'train split is empty' END,
                 CASE WHEN n_test = 0 THEN 'test split is empty' END], lambda x: x IS NOT NULL) AS errors
FROM sizes"""

SANITY_CHECK_SQL = ("WITH" + DAYS_CTE + "," + _latest("latest_t", "train_day") + "," + _unscaled("raw_t", "latest_t")
                    + "," + _stats("stats_t", "raw_t") + "," + _latest("latest_d", "score_day") + "," + RESOLVED_CTE
                    + """,
stand_in AS (SELECT * REPLACE (CAST(NULL AS TIMESTAMP) AS timestamp, CAST(NULL AS DOUBLE) AS churn_probability)
    FROM latest_d ORDER BY customer_id LIMIT 200),""" + _unscaled("raw_s", "stand_in") + ","
                    + _scaled("prep_s", "raw_s", "stats_t") + f"""
SELECT count(*) AS rows_scored, count(*) FILTER (WHERE p IS NULL) AS null_scores,
    count(*) FILTER (WHERE p < 0 OR p > 1) AS out_of_range, avg(p) AS mean_score,
    CAST((SELECT version FROM resolved) AS INTEGER) AS model_version
FROM (SELECT {_score(CHAMPION_INTERCEPT, CHAMPION_WEIGHTS)} AS p FROM prep_s)""")


def _aligned_indicator(col: str, level: str) -> str:
    return (f"CASE WHEN EXISTS (SELECT 1 FROM kept_levels k WHERE k.c = '{col}' AND k.level = '{level}') "
            f"THEN (CASE WHEN {col} = '{level}' THEN 1.0 ELSE 0.0 END) ELSE 0.0 END AS {col}_{level}")


ALIGNED_BATCH_SQL = ("WITH" + DAYS_CTE + "," + _latest("latest_d", "score_day") + """,
batch_levels AS (SELECT 'region' AS c, region AS level FROM latest_d WHERE region IS NOT NULL
    UNION SELECT 'customer_segment', customer_segment FROM latest_d WHERE customer_segment IS NOT NULL),
kept_levels AS (SELECT c, level FROM (SELECT *, row_number() OVER (PARTITION BY c ORDER BY level) AS r
    FROM batch_levels) WHERE r > 1)
SELECT customer_id, """ + ", ".join(
    f"CAST(CAST(has_mobile_app AS INTEGER) AS DOUBLE) AS has_mobile_app" if c == "has_mobile_app"
    else f"CAST({c} AS DOUBLE) AS {c}" for c in RAW) + """,
    CAST(hour(timestamp) AS DOUBLE) AS hour,
    """ + _ratio('total_spend_last_30d', 'num_transactions_last_30d + 1') + """ AS spend_per_transaction,
    """ + ",\n    ".join(_aligned_indicator(c, lv) for c, lv in [
        ("region", "North"), ("region", "South"), ("region", "West"),
        ("customer_segment", "Premium"), ("customer_segment", "Standard")]) + """
FROM latest_d""")

SUMMARY_DOCUMENT_SQL = SCORING_CTES + """SELECT (SELECT d FROM score_day) AS prediction_date,
    count(*) AS total_customers, CAST((SELECT version FROM resolved) AS INTEGER) AS model_version,
    (SELECT stage FROM resolved) AS model_stage,
    MAP {'Low': count(*) FILTER (WHERE risk_category = 'Low'),
         'Medium': count(*) FILTER (WHERE risk_category = 'Medium'),
         'High': count(*) FILTER (WHERE risk_category = 'High')} AS risk_distribution,
    {'mean': avg(churn_probability), 'std': stddev_samp(churn_probability), 'min': min(churn_probability),
     'max': max(churn_probability), 'high_risk_count': count(*) FILTER (WHERE churn_probability > 0.7)}
        AS churn_stats
FROM predictions"""

ORACLE_SQL: dict[str, str] = {
    "serving_metrics_stream": HOURLY_SERVING_SQL,
    "score_drift_by_region": REGION_SHIFT_SQL,
    "new_high_risk_customers": BECAME_HIGH_RISK_SQL,
    "clip_to_int": CLIPPED_ATTRIBUTES_SQL,
    "feature_drift_report": INPUT_DRIFT_SQL,
    "prediction_summary_document": SUMMARY_DOCUMENT_SQL,
    "feature_manifest": TRAINING_MANIFEST_SQL,
    "validate_training_set": TRAINING_GATE_SQL,
    "sanity_score_check": SANITY_CHECK_SQL,
    "align_columns": ALIGNED_BATCH_SQL,
    "daily_data_quality": DAILY_QUALITY_SQL,
    "derive_customer_features": DERIVED_CUSTOMER_FEATURES_SQL,
    "sanitize_non_finite": NON_FINITE_AS_NULL_SQL,
    "fill_constant": ZERO_FILLED_SQL,
    "cast_features": FLOAT_INPUTS_SQL,
    "impute_median": BATCH_MEDIAN_FILLED_SQL,
    "standardize_batch": BATCH_STANDARDIZED_SQL,
    "ensure_row_id": ROW_NUMBERED_LOG_SQL,
    "risk_category": RIGHT_CLOSED_BANDS_SQL,
    "risk_category_left_closed": LEFT_CLOSED_BANDS_SQL,
    "validate_age_range": AGE_VIOLATIONS_SQL,
    "read_with_fallback": DAY_OR_FALLBACK_SQL,
    "ingest_customer_day": INGESTED_DAY_SQL,
    "one_hot_drop_first": FROZEN_INDICATORS_DROP_FIRST_SQL,
    "one_hot_full": FROZEN_INDICATORS_ALL_LEVELS_SQL,
    "fit_scaler": SCALER_STATISTICS_SQL,
    "train_test_split": TRAIN_TEST_ASSIGNMENT_SQL,
    "prepare_training_set": PREPARED_TRAINING_SET_SQL,
    "training_set_roundtrip": PREPARED_TRAINING_SET_SQL,
    "head_sample": PREPARED_HEAD_SQL,
    "prepare_like_training": PREPARED_LIKE_TRAINING_SQL,
    "batch_score_day": SCORED_DAY_PREDICTIONS_SQL,
    "filter_high_risk": HIGH_RISK_ALERTS_SQL,
    "risk_distribution": RISK_BAND_COUNTS_SQL,
    "score_summary": DAY_SCORE_SUMMARY_SQL,
    "top_risk_customers": TOP_TEN_RISK_SQL,
    "score_day_by_stage": SCORED_BY_STAGE_SQL,
    "ab_test_scoring": AB_ARMS_SQL,
    "prediction_monitoring": DAILY_MONITORING_SQL,
    "backfill_daily_scores": BACKFILLED_SCORES_SQL,
    "residuals": TEST_RESIDUALS_SQL,
    "regression_metrics": SPLIT_ERROR_METRICS_SQL,
    "category_feature_etl": CATEGORY_FEATURE_TABLE_SQL,
    "category_stats_stream": CATEGORY_AGGREGATES_SQL,
    "account_events_stream_ingest": CLEAN_EVENT_TABLE_SQL,
    "activity_features": DAILY_ACTIVITY_FEATURES_SQL,
    "activity_features_stream": DAILY_ACTIVITY_FEATURES_SQL,
    "user_stats_features": USER_PURCHASE_STATS_SQL,
    "historical_feature_retrieval": POINT_IN_TIME_FRAME_SQL,
    "materialize_online_features": ONLINE_USER_STATS_SQL,
    "lookup_features": ONLINE_LOOKUP_SQL,
    "customer_activity_enrichment": SNAPSHOT_ACTIVITY_SQL,
    "run_metrics_table": RUN_METRICS_SQL,
    "recent_runs": LATEST_RUNS_SQL,
    "select_best_model": BEST_RUN_PER_DATE_SQL,
    "version_best_models": NEXT_VERSIONS_SQL,
    "resolve_by_tag": TAG_RESOLVED_SQL,
    "resolve_by_stage": STAGE_RESOLVED_SQL,
    "resolve_by_version": HIGHEST_VERSION_SQL,
    "model_lineage": TRAINING_DATE_LINEAGE_SQL,
}
