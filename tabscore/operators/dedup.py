"""Row de-duplication: collapse repeated deliveries and keep the latest row per key."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_per_key(df: DataFrame, key: str | list[str], order: str) -> DataFrame:
    """One row per key: the row with the latest ``order`` value, a null value being the oldest.

    Exact repeats collapse into one row.  Remaining ties are resolved by comparing the other
    columns, so the choice is deterministic.  The work is a grouped ``max`` of a struct, which
    Spark aggregates partially on the map side, so a key holding a large share of the rows does
    not land whole in one task.
    """
    keys = [key] if isinstance(key, str) else list(key)
    others = [c for c in df.columns if c not in keys and c != order]
    ranked = F.struct(
        F.col(order).isNotNull().alias("__has_order"),
        F.col(order).alias("__order"),
        *[F.col(c) for c in others],
    )
    best = df.groupBy(*keys).agg(F.max(ranked).alias("__best"))
    return best.select(
        *[F.col(k) for k in keys],
        F.col("__best.__order").alias(order),
        *[F.col(f"__best.{c}").alias(c) for c in others],
    ).select(*df.columns)


def first_per_key(df: DataFrame, key: str | list[str]) -> DataFrame:
    """One row per key where rows equal in the key are copies of each other."""
    keys = [key] if isinstance(key, str) else list(key)
    return df.dropDuplicates(keys)
