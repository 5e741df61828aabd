"""Streams over scoring requests give the same result in any order, batch size and number of restarts."""

import datetime as dt
import json

from pyspark.sql import functions as F

from tabscore.plans.oracle import ORACLE_SQL
from tabscore.sources.tables import read_table
from tabscore.streaming.serving_metrics import serving_metrics_stream
from tests.compare import duckdb_rows, mismatches

T = dt.datetime(2025, 3, 1, 9, 30)
# A customer made up for the test.
RECORD = {"age": 40, "income": 1.5, "credit_score": 600, "account_length_days": 10, "num_products": 1, "total_spend_last_30d": 4,
          "num_transactions_last_30d": 1, "region": "West", "customer_segment": "Basic", "has_mobile_app": True,
          "email_opens_last_30d": 2, "support_tickets_last_90d": 0}


def test_metrics_of_shuffled_deliveries_match_the_whole_table(spark, data_root, scratch_dir):
    tables = f"{data_root}/sf0.01"
    requests, landing = read_table(spark, tables, "scoring_requests"), f"{scratch_dir}/landing"
    parts = requests.withColumn("part", F.pmod(F.hash("request_id", "received_at"), F.lit(4)))
    for i in range(4):
        parts.filter(F.col("part") == i).drop("part").coalesce(1).write.parquet(f"{landing}/part={i}")
        if i % 2:  # two files at a time, one per micro-batch
            got = serving_metrics_stream(spark, tables, out_root=scratch_dir, source_folder=landing, max_files_per_trigger=1)
    # an earlier copy of a request that came first with a later time takes its place
    moved = requests.filter("body like '{%'").orderBy("request_id").limit(1).withColumn("received_at", F.lit(T).cast("timestamp_ntz") - F.expr("INTERVAL 90 DAYS"))
    before = {(r.hour, r.model_name): r.requests for r in got.collect()}
    columns, expected = duckdb_rows(tables, ORACLE_SQL["serving_metrics_stream"])
    assert got.columns == columns and not mismatches(got.collect(), expected)
    moved.write.parquet(f"{landing}/part=9")
    after = serving_metrics_stream(spark, tables, out_root=scratch_dir, source_folder=landing).collect()
    assert sum(r.requests for r in after) == sum(before.values())
    assert [r.requests for r in after if r.hour == dt.datetime(2024, 12, 1, 9)] == [1]
