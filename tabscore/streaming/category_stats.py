"""Running per-category value statistics of the hourly measurement log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.columns import nan_to_null
from tabscore.schemas import HOURLY_MEASURES
from tabscore.session import new_run_folder, shared_root
from tabscore.streaming.common import file_stream, run_until_drained, table_source

STAT_COLUMNS = ["category", "avg_value", "total_value", "value_count", "avg_value_squared"]


def running_sums(stream: DataFrame) -> DataFrame:
    """Streaming state per exact non-null category: sum, count and sum of squares of non-missing values."""
    v = nan_to_null("value")
    return (stream.where(F.col("category").isNotNull())
            .groupBy("category")
            .agg(F.sum(v).alias("s"), F.count(v).alias("n"), F.sum(v * v).alias("ss")))


def finish(sums: DataFrame) -> DataFrame:
    n = F.col("n")
    return sums.select(
        "category",
        F.when(n > 0, F.col("s") / n).alias("avg_value"),
        F.coalesce(F.col("s"), F.lit(0.0)).alias("total_value"),
        n.alias("value_count"),
        F.when(n > 0, F.col("ss") / n).alias("avg_value_squared"))


def category_stats_stream(spark: SparkSession, tables_dir: str, out_root: str | None = None,
                          source_folder: str | None = None,
                          max_files_per_trigger: int | None = None) -> DataFrame:
    """Keeps the per-category statistics table current as measurements stream in.

    The sums live in the stream's checkpointed state (one entry per category), so a restart
    continues the totals; each micro-batch rewrites the small statistics table whole.
    """
    shared_root(spark)
    out_root = out_root or new_run_folder(spark, "category_stats_stream")
    source = file_stream(spark, source_folder or table_source(tables_dir, "hourly_measures"), HOURLY_MEASURES, max_files_per_trigger)
    target = f"{out_root}/category_stats"

    def publish(batch: DataFrame, batch_id: int) -> None:
        finish(batch).write.mode("overwrite").parquet(target)

    query = (running_sums(source).writeStream.outputMode("complete")
             .foreachBatch(publish)
             .option("checkpointLocation", f"{out_root}/_checkpoints/category_stats")
             .trigger(availableNow=True).start())
    run_until_drained(query)
    return spark.read.parquet(target).select(*STAT_COLUMNS)
