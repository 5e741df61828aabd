"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.session import written_table


def _towards_least(links: DataFrame, only_smaller: bool) -> DataFrame:
    """Ties the neighbours of each node, or only its smaller ones and itself, to the least of them."""
    both = links if only_smaller else links.union(links.select("low", "high"))
    least = both.groupBy(F.col("high").alias("_node")).agg(F.min("low").alias("_low"))
    least = least.select("_node", F.least("_node", "_low").alias("_least"))
    near = both.join(least, F.col("high") == F.col("_node"))
    if only_smaller:
        near = near.select(F.col("low").alias("high"), F.col("_least").alias("low")).union(least.select("_node", "_least"))
    else:
        near = near.filter(F.col("low") > F.col("high")).select(F.col("low").alias("high"), F.col("_least").alias("low"))
    return near.filter("high != low").distinct()


def connected_components(spark: SparkSession, links: DataFrame) -> DataFrame:
    """node and component, its least node, of every node in ``links`` (its first two columns).

    Alternates between tying all larger neighbours and tying all smaller ones to the least node
    nearby, until each component is a star; a step is a few joins, and long chains take a number of
    steps that grows with their length's logarithm.
    """
    a, b = (F.col(c) for c in links.columns[:2])
    links = written_table(spark, links.select(F.greatest(a, b).alias("high"), F.least(a, b).alias("low")).filter("high != low").distinct(), "components")
    while True:
        larger = written_table(spark, _towards_least(links, False), "components")
        after = written_table(spark, _towards_least(larger, True), "components")
        if after.count() == links.count() and after.join(links, ["high", "low"], "left_anti").isEmpty():
            break
        links = after
    return links.select(F.col("high").alias("node"), F.col("low").alias("component")).union(
        links.select("low", "low").distinct())
