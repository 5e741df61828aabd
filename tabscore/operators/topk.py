"""Top-k rows per group that stays balanced when one group holds most of the rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window


def top_k_per_group(df: DataFrame, group_cols: list[str], order: list[Column], k: int, rank_col: str = "rank",
                    salt_buckets: int = 64, salt_key: Column | None = None) -> DataFrame:
    """The first ``k`` rows of each group in ``order``, numbered 1..k in ``rank_col``.

    Rows are first ranked within (group, salt) sub-groups and cut to ``k`` there, so a hot group
    (even one of identical rows) is ranked by ``salt_buckets`` tasks in parallel; the final
    ranking then sees at most ``k * salt_buckets`` rows per group.  Any split of a group into
    sub-groups gives the same top k, so the random salt does not change the result.
    """
    salt = (F.floor(F.rand(23) * salt_buckets) if salt_key is None
            else F.abs(F.xxhash64(salt_key)) % salt_buckets)
    salted = df.withColumn("__salt", salt)
    pre = Window.partitionBy(*group_cols, "__salt").orderBy(*order)
    cut = salted.withColumn("__r", F.row_number().over(pre)).where(F.col("__r") <= k).drop("__r", "__salt")
    final = Window.partitionBy(*group_cols).orderBy(*order)
    return cut.withColumn(rank_col, F.row_number().over(final)).where(F.col(rank_col) <= k)
