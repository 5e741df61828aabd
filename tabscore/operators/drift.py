"""How far each column's distribution has moved from a base day, exactly and without sorting a column in one task."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.functions.columns import finite_or_null
from tabscore.session import written_table


def _value_counts(rows: DataFrame, day: str, numbers: list[str], texts: list[str]) -> DataFrame:
    """Rows per day, feature and value; a missing value is null in both value columns."""
    def entry(name: str, number: Column, text: Column) -> Column:
        # adding 0.0 makes -0.0 the same number as 0.0
        return F.struct(F.lit(name).alias("feature"), (number + F.lit(0.0)).alias("number"), text.alias("text"))

    entries = [entry(c, finite_or_null(F.col(c).cast("double")), F.lit(None).cast("string")) for c in numbers]
    entries += [entry(c, F.lit(None).cast("double"), F.col(c).cast("string")) for c in texts]
    return (rows.select(F.col(day).alias("day"), F.explode(F.array(*entries)).alias("e"))
            .groupBy("day", "e.feature", "e.number", "e.text").agg(F.count("*").alias("n")))


def _runs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """For each stretch of a feature's sorted values: its sum, and the highest and lowest sum on the way."""
    for batch in batches:
        batch["sum"] = batch.groupby(["day", "feature"])["weight"].cumsum()
        yield batch.groupby(["day", "feature"], as_index=False).agg(
            first=("number", "first"), total=("sum", "last"), high=("sum", "max"), low=("sum", "min"))


def distribution_drift(spark: SparkSession, rows: DataFrame, day: str, base: dt.date, numbers: list[str], texts: list[str]) -> DataFrame:
    """snapshot_date, feature, missing_share and drift from the ``base`` day, for each day and feature.

    Null, NaN and infinite values are missing.  For ``numbers``, drift is the largest difference between the
    days' shares of values up to any x; for ``texts``, half the summed differences between the shares of each value.  It
    is null where either day has no value.

    A value weighs its count on the day times the base's number of values, minus the reverse, so sums are whole numbers
    and exact.  Values are dealt out by range; each range reports its sum and extremes, and a running sum
    over these few rows gives the extremes of the whole.
    """
    counts = written_table(spark, _value_counts(rows, day, numbers, texts), "drift")
    present = F.col("number").isNotNull() | F.col("text").isNotNull()
    sizes = counts.groupBy("day", "feature").agg(F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(present, F.col("n"))), F.lit(0)).alias("size"))
    base_sizes = sizes.filter(F.col("day") == F.lit(base)).select("feature", F.col("size").alias("base_size"))
    sizes = written_table(spark, sizes.join(base_sizes, "feature", "left").fillna(0, "base_size"), "drift")

    values = counts.filter(present)
    own = values.join(sizes, ["day", "feature"]).select("day", "feature", "number", "text", (F.col("n") * F.col("base_size")).alias("weight"))
    of_base = (values.filter(F.col("day") == F.lit(base)).drop("day").join(sizes, "feature")
               .select("day", "feature", "number", "text", (-F.col("n") * F.col("size")).alias("weight")))
    weights = own.union(of_base).groupBy("day", "feature", "number", "text").agg(F.sum("weight").alias("weight"))

    halves = (weights.filter(F.col("text").isNotNull()).groupBy("day", "feature")
              .agg((F.sum(F.abs("weight")) / 2).alias("distance")))
    order = ["feature", "day", "number"]
    stretches = (weights.filter(F.col("number").isNotNull()).select("day", "feature", "number", "weight")
                 .repartitionByRange(*order).sortWithinPartitions(*order)
                 .mapInPandas(_runs, "day date, feature string, first double, total long, high long, low long"))
    before = F.coalesce(F.sum("total").over(Window.partitionBy("day", "feature").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    largest = (stretches.select("day", "feature", F.greatest(F.abs(before + F.col("high")), F.abs(before + F.col("low"))).alias("distance"))
               .groupBy("day", "feature").agg(F.max("distance").cast("double").alias("distance")))

    both = F.col("size").cast("double") * F.col("base_size")
    return sizes.join(halves.union(largest), ["day", "feature"], "left").select(
        F.col("day").alias("snapshot_date"), "feature", (1 - F.col("size") / F.col("rows")).alias("missing_share"),
        F.when(both > 0, F.col("distance") / both).alias("drift"))
