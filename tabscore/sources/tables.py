"""Reading input tables with explicit schemas, day partitions and the opt-in fallback batch."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tabscore.schemas import CUSTOMER_DAYS, TABLES


def table_path(tables_dir: str, name: str) -> str:
    """Location of table ``name`` in a folder of Parquet tables (``<folder>/<name>.parquet``)."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_parquet(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame:
    """A Parquet table; with a schema, columns are read by name with the declared types."""
    reader = spark.read
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(path)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """One of the known input tables, read with its declared schema."""
    return read_parquet(spark, table_path(tables_dir, name), TABLES.get(name))


def read_day(customers: DataFrame, day: dt.date, date_col: str = "snapshot_date") -> DataFrame:
    """Rows of one delivery day; the filter reaches the Parquet scan (and prunes partitions)."""
    return customers.where(F.col(date_col) == F.lit(day))


def stand_in_customers(spark: SparkSession, n: int = 100, prefix: str = "SANITY_", day: dt.date | None = None,
                       seed: int = 42) -> DataFrame:
    """``n`` plausible generated customers with no capture time and no label."""
    from tabscore.sources.generate import generate_customers

    rows = generate_customers(spark, n, day or dt.date(1970, 1, 1), seed=seed, prefix=prefix, with_defects=False)
    return rows.withColumn("snapshot_date", F.lit(day).cast("date")) \
        .withColumn("timestamp", F.lit(None).cast("timestamp_ntz")) \
        .withColumn("churn_probability", F.lit(None).cast("double"))


def read_with_fallback(customers: DataFrame, day: dt.date, n_fallback: int = 100) -> DataFrame:
    """The day's rows flagged ``is_fallback=false``; only when the day has no rows, ``n_fallback`` stand-ins.

    Read errors propagate; only an empty day is replaced.
    """
    rows = read_day(customers, day)
    if not rows.isEmpty():
        return rows.withColumn("is_fallback", F.lit(False))
    spark = customers.sparkSession
    fallback = stand_in_customers(spark, n_fallback, day=day).select(*[F.col(f.name).cast(f.dataType)
                                                                       for f in CUSTOMER_DAYS.fields])
    return fallback.withColumn("is_fallback", F.lit(True))


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """CSV with a header row, parsed with an explicit schema.

    Text keeps its white space and line breaks.  An empty field is null and ``""`` is empty text; a row that
    doesn't fit the schema is an error.
    """
    # the marker stands for empty fields, which could otherwise not be told from empty text
    return (spark.read.schema(schema).option("header", "true").option("mode", "FAILFAST").option("multiLine", "true")
            .option("nullValue", "\\N").option("escape", '"')
            .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
            .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]").csv(path))
