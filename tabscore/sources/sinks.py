"""Writers: partition-replacing Parquet, CSV with a header, JSON documents and the training-set store."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tabscore.session import path_exists


def write_parquet(df: DataFrame, path: str) -> str:
    """Writes ``df`` as Parquet, replacing the target."""
    df.write.mode("overwrite").parquet(path)
    return path


def replace_partitions(df: DataFrame, path: str, partition_cols: list[str]) -> str:
    """Writes ``df`` partitioned by ``partition_cols``, replacing only the partitions it contains.

    Dynamic partition overwrite makes a rerun of one day idempotent and leaves other days alone.
    Rows are first rebalanced on the partition columns, so each output partition is written by
    few tasks (few files), while adaptive execution still splits an oversized partition.
    """
    (df.hint("rebalance", *partition_cols).write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).parquet(path))
    return path


def replace_day(df: DataFrame, path: str, column: str, day: dt.date) -> str:
    """Replaces one day's partition with ``df``, all of that day, also when ``df`` is empty.

    Dynamic overwrite leaves a partition alone that gets no rows, so an empty result is written to it.
    """
    if not df.isEmpty():
        return replace_partitions(df, path, [column])
    df.drop(column).write.mode("overwrite").parquet(f"{path}/{column}={day.isoformat()}")
    return path


def append_parquet(df: DataFrame, path: str, partition_cols: list[str] | None = None) -> str:
    writer = df.write.mode("append")
    if partition_cols:
        writer = df.hint("rebalance", *partition_cols).write.mode("append").partitionBy(*partition_cols)
    writer.parquet(path)
    return path


def write_csv(df: DataFrame, path: str, single_file: bool = False) -> str:
    """CSV with a one-line header and no index column, replacing the target; text is written as is
    (surrounding white space and line breaks kept), null as an empty field and empty text as ``""``."""
    out = df.coalesce(1) if single_file else df
    (out.write.mode("overwrite").option("header", "true").option("escape", '"')
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").csv(path))
    return path


def write_json_document(df: DataFrame, path: str) -> str:
    """A small document (a handful of rows) written as one JSON file, replacing an earlier one."""
    df.coalesce(1).write.mode("overwrite").json(path)
    return path


DAY_PARTS = ("year", "month", "day")


def with_day_parts(df: DataFrame, date_col: str = "snapshot_date") -> DataFrame:
    """Adds zero-padded text partition columns year=YYYY, month=MM, day=DD of ``date_col``."""
    return df.withColumns({"year": F.date_format(date_col, "yyyy"), "month": F.date_format(date_col, "MM"),
                           "day": F.date_format(date_col, "dd")})


def day_path(store: str, day: dt.date) -> str:
    return f"{store.rstrip('/')}/year={day.year:04d}/month={day.month:02d}/day={day.day:02d}"


def write_training_set(table: DataFrame, store: str) -> str:
    """Stores a prepared set under year=/month=/day=/split= partitions (zero-padded text);
    rewriting a date replaces that date only."""
    return replace_partitions(with_day_parts(table), store, [*DAY_PARTS, "split"])


def read_training_set(spark: SparkSession, store: str, day: dt.date, schema=None) -> DataFrame:
    """The prepared set of ``day``; a day never written is an error, not an empty result.

    Partition values are read as text (``month=01`` stays '01') and only the day's folder is listed.
    """
    if not path_exists(spark, day_path(store, day)):
        raise FileNotFoundError(f"no prepared training set for {day.isoformat()} in {store}")
    reader = spark.read.option("basePath", store.rstrip("/"))
    if schema is None:
        sample = spark.read.parquet(day_path(store, day))
        schema = sample.schema
    fields = [f for f in schema.fields if f.name not in (*DAY_PARTS, "split")]
    full = StructType(fields + [StructField(c, StringType()) for c in (*DAY_PARTS, "split")])
    df = reader.schema(full).parquet(day_path(store, day))
    parts = {"year": f"{day.year:04d}", "month": f"{day.month:02d}", "day": f"{day.day:02d}"}
    for c, v in parts.items():
        df = df.where(F.col(c) == v)
    return df.drop(*DAY_PARTS)
