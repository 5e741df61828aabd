"""Physical plan properties: filters reach the scan, no Python in the hot path, scoring shuffles once."""

import pytest

from tabscore.plans import customers, feature_store, scoring
from tabscore.plans.defaults import busiest_days
from tabscore.sources.tables import read_table

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "MapInPandas", "FlatMapGroupsInPandas", "PythonUDF")


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.fixture(scope="module")
def tables(data_root):
    return f"{data_root}/sf0.01"


def test_day_scoring_pushes_the_day_filter_and_shuffles_once(spark, tables):
    scored = scoring.score_day(spark, tables).predictions
    text = plan_text(scored)
    assert "PushedFilters: [IsNotNull(snapshot_date), EqualTo(snapshot_date" in text
    assert text.count("Exchange") == 1  # only the one-row-per-customer grouping
    assert not any(node in text for node in PYTHON_NODES)


@pytest.mark.parametrize("job", [customers.derive_customer_features, customers.fill_constant,
                                 feature_store.activity_features, feature_store.user_stats_features])
def test_no_python_in_plans(spark, tables, job):
    assert not any(node in plan_text(job(spark, tables)) for node in PYTHON_NODES)


def test_column_pruning_reaches_the_scan(spark, tables):
    df = customers.risk_category(spark, tables)
    text = plan_text(df)
    assert "ReadSchema: struct<customer_id:string,snapshot_date:date,churn_probability:double>" in text


def test_training_day_is_busiest(spark, tables):
    counts = read_table(spark, tables, "customer_days").groupBy("snapshot_date").count().collect()
    t, d = busiest_days(read_table(spark, tables, "customer_days"))
    assert max(r["count"] for r in counts) == [r["count"] for r in counts if r["snapshot_date"] == t][0]
    assert d >= t


def test_as_of_join_sorts_instead_of_pairing(spark, tables):
    from tabscore.operators.feature_views import point_in_time_join

    df = point_in_time_join(read_table(spark, tables, "feature_lookups"), read_table(spark, tables, "user_feature_rows"),
                            "user_id", "requested_at")
    text = plan_text(df)
    assert "Window" in text and "Join" not in text


def test_defect_flags_collapse_copies_without_windows(spark, tables):
    from tabscore.operators.selection import exact_fraction_flags

    rows = read_table(spark, tables, "customer_days")
    text = plan_text(exact_fraction_flags(rows, {"f": ("1:x", 0.05)}))
    assert "Window" not in text and "Generate" in text
