"""Standardisation: fit per-feature mean and population deviation, apply them as literals."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StringType, StructField, StructType

STATS_SCHEMA = StructType([
    StructField("position", IntegerType(), False),
    StructField("feature", StringType(), False),
    StructField("n", LongType(), False),
    StructField("mean", DoubleType(), True),
    StructField("scale", DoubleType(), False),
])


@dataclass(frozen=True)
class ScalerStats:
    """Fitted statistics: per feature, in order, the mean and the scale (population deviation, 1 if 0)."""

    features: tuple[str, ...]
    n: int
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def to_dataframe(self, spark: SparkSession) -> DataFrame:
        rows = [(i, f, self.n, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, STATS_SCHEMA)

    @classmethod
    def from_dataframe(cls, df: DataFrame) -> "ScalerStats":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return cls(tuple(r["feature"] for r in rows), rows[0]["n"] if rows else 0,
                   tuple(r["mean"] for r in rows), tuple(r["scale"] for r in rows))

    def apply(self, df: DataFrame, dtype: str = "float") -> DataFrame:
        """(x - mean) / scale per feature, as a single projection with literal statistics."""
        return df.withColumns({
            f: ((F.col(f).cast("double") - F.lit(m if m is not None else 0.0)) / F.lit(s)).cast(dtype)
            for f, m, s in zip(self.features, self.means, self.scales)
        })


def fit_scaler(df: DataFrame, features: list[str]) -> ScalerStats:
    """Mean and population standard deviation of each feature in one aggregate pass."""
    row = df.agg(
        F.count(F.lit(1)).alias("n"),
        *[F.avg(F.col(f).cast("double")).alias(f"m{i}") for i, f in enumerate(features)],
        *[F.stddev_pop(F.col(f).cast("double")).alias(f"s{i}") for i, f in enumerate(features)],
    ).first()
    scales = []
    for i in range(len(features)):
        s = row[f"s{i}"]
        scales.append(1.0 if s is None or s == 0.0 else float(s))
    return ScalerStats(tuple(features), int(row["n"]), tuple(row[f"m{i}"] for i in range(len(features))), tuple(scales))


def standardize_by_batch(df: DataFrame, columns: list[str]) -> DataFrame:
    """(x - batch mean) / batch population deviation per column, or x - mean where the deviation is 0."""
    stats = fit_scaler(df, columns)
    return stats.apply(df, dtype="double")
