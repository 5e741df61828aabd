"""Indicator (one-hot) encoding with levels frozen at fit time."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def smallest_levels(df: DataFrame, columns: list[str]) -> dict[str, str | None]:
    """The first value of each column by Unicode code point; null without values."""
    return df.agg(*[F.min(F.col(c).cast("string")).alias(c) for c in columns]).first().asDict()


def level_table(df: DataFrame, columns: list[str], drop_first: bool = False) -> DataFrame:
    """(column_name, level) for the distinct non-null values of each column, compared exactly.

    With ``drop_first`` the first level of each column is left out, as a reference level.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("level"))
                                for c in columns])).alias("p")
    levels = df.select(pairs).select("p.column_name", "p.level").where(F.col("level").isNotNull())
    if drop_first:
        for c, first in smallest_levels(df, columns).items():
            levels = levels.where((F.col("column_name") != c) | (F.col("level") != F.lit(first))) if first is not None else levels
    return levels.distinct()


def fit_levels(df: DataFrame, columns: list[str], drop_first: bool = False) -> dict[str, list[str]]:
    """The levels of ``level_table`` by column, sorted by Unicode code point, for a table with a column per level."""
    levels: dict[str, list[str]] = {c: [] for c in columns}
    for r in level_table(df, columns, drop_first).collect():
        levels[r["column_name"]].append(r["level"])
    return {c: sorted(values) for c, values in levels.items()}


def indicator(column: str, level: str, dtype: str = "int") -> Column:
    """1 when ``column`` equals ``level`` exactly, else 0 (null included)."""
    return F.when(F.col(column) == F.lit(level), 1).otherwise(0).cast(dtype)


def indicator_name(column: str, level: str) -> str:
    return f"{column}_{level}"


def one_hot(df: DataFrame, levels: dict[str, list[str]], dtype: str = "int", drop_source: bool = False) -> DataFrame:
    """Adds one ``<column>_<level>`` indicator per frozen level; unseen values and null give all zeros."""
    out = df.withColumns({indicator_name(c, lv): indicator(c, lv, dtype) for c, lvs in levels.items() for lv in lvs})
    return out.drop(*levels.keys()) if drop_source else out


def one_hot_long(df: DataFrame, key: str | list[str], levels: DataFrame | dict[str, list[str]],
                 columns: list[str] | None = None) -> DataFrame:
    """Long form of the indicators: one row per (key, column_name, level) with ``indicator`` 0/1.

    ``levels`` is what ``fit_levels`` gives, or the ``level_table`` of ``columns``, of any length.
    """
    keys = [key] if isinstance(key, str) else list(key)
    if isinstance(levels, dict):
        columns = list(levels)
        pairs = [(c, lv) for c, lvs in levels.items() for lv in lvs]
        levels = df.sparkSession.createDataFrame(pairs, "column_name string, level string")
    values = F.struct(*[F.col(c).cast("string").alias(c) for c in columns]).alias("_values")
    own = F.coalesce(*[F.when(F.col("column_name") == c, F.col("_values")[c]) for c in columns])
    return (df.select(*keys, values).crossJoin(levels)
            .select(*keys, "column_name", "level", F.when(own == F.col("level"), 1).otherwise(0).alias("indicator")))
