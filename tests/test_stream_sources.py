"""Streams read a table that is one file and a table that is a folder of part files alike."""

from tabscore.streaming.category_stats import category_stats_stream
from tabscore.streaming.ingest import account_events_stream_ingest


def test_streams_read_folder_tables(spark, data_root, tmp_path):
    source = f"{data_root}/sf0.001"
    for name in ("account_events", "hourly_measures"):
        spark.read.parquet(f"{source}/{name}.parquet").repartition(3).write.parquet(f"{tmp_path}/{name}.parquet")
    for job in (account_events_stream_ingest, category_stats_stream):
        one, many = job(spark, source), job(spark, str(tmp_path))
        assert one.count() == many.count() > 0
