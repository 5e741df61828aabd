"""The online feature table: one row per user, in buckets by key hash, with a log of versions."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.functions.columns import timestamp_literal
from tabscore.operators.feature_views import feature_row_order, merge_newest
from tabscore.schemas import USER_FEATURE_ROWS
from tabscore.session import path_exists, written_table

#: A bucket's size to aim for; the table doubles its buckets when they hold twice as many on average.
ROWS_PER_BUCKET = 1_000_000


class OnlineTable:
    """A folder with ``parts``, each some buckets' rows, and ``versions``, which says what a version consists of.

    An upsert writes those buckets anew in which a row changes and then adds its version: a row per bucket with
    the part that holds it, and ``as_of``, the time it was materialised for.  A version counts once its rows are
    there, so what a cut-off write left behind is never read.  One writer at a time may upsert; readers
    need no lock, as parts never change.
    """

    def __init__(self, spark: SparkSession, root: str, rows_per_bucket: int = ROWS_PER_BUCKET):
        self.spark, self.root, self.rows_per_bucket = spark, root.rstrip("/"), rows_per_bucket

    def _version(self, as_of: dt.datetime | None = None) -> tuple[int, dt.datetime | None, dict[int, tuple[str, int]]]:
        """(number, as_of, {bucket: (part, rows)}) of the newest version, or the newest for ``as_of`` or before."""
        if not path_exists(self.spark, f"{self.root}/versions"):
            return 0, None, {}
        log = self.spark.read.schema("version long, as_of timestamp_ntz, bucket int, part string, n_rows long").parquet(f"{self.root}/versions")
        if as_of is not None:
            log = log.where(F.col("as_of") <= timestamp_literal(as_of))
        newest = log.agg(F.max("version")).first()[0]
        rows = log.where(F.col("version") == newest).collect() if newest else []  # one per bucket
        return (newest, rows[0]["as_of"], {r["bucket"]: (r["part"], r["n_rows"]) for r in rows}) if rows else (0, None, {})

    def _rows(self, buckets: dict[int, tuple[str, int]]) -> DataFrame:
        paths = [f"{self.root}/parts/{part}/bucket={bucket}" for bucket, (part, n_rows) in buckets.items() if n_rows]
        return self.spark.read.schema(USER_FEATURE_ROWS).parquet(*paths) if paths else self.spark.createDataFrame([], USER_FEATURE_ROWS)

    @staticmethod
    def _bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int")

    def _touched(self, rows: DataFrame, n_buckets: int) -> set[int]:
        return {r[0] for r in rows.select(self._bucket(n_buckets)).distinct().collect()}

    def read(self, as_of: dt.datetime | None = None, users: DataFrame | None = None) -> DataFrame:
        """The table as it was for ``as_of`` (default: as it is), of ``users`` (user_id) only the buckets they are in."""
        _, _, buckets = self._version(as_of)
        if users is not None and buckets:
            touched = self._touched(users, len(buckets))
            buckets = {bucket: part for bucket, part in buckets.items() if bucket in touched}
        return self._rows(buckets)

    def upsert(self, candidates: DataFrame, as_of: dt.datetime) -> None:
        """Takes over each of ``candidates`` (one row per user) that is newer than the user's row.

        Repeating an upsert changes nothing and adds no version.
        """
        candidates = written_table(self.spark, candidates.select(USER_FEATURE_ROWS.names), "online-candidates")
        version, before, buckets = self._version()
        n_buckets = len(buckets) or 1
        held = self._rows({b: buckets[b] for b in self._touched(candidates, n_buckets) if b in buckets})
        held = held.select("user_id", feature_row_order().alias("held"))
        news = candidates.withColumn("order", feature_row_order()).join(held, "user_id", "left")
        news = news.where(F.col("held").isNull() | (F.col("order") > F.col("held"))).select("held", *USER_FEATURE_ROWS.names)
        counts = news.groupBy(self._bucket(n_buckets).alias("bucket")).agg(F.count_if(F.col("held").isNull()).alias("n")).collect()
        if not counts and before is not None and as_of <= before:
            return
        total, wanted = sum(n for _, n in buckets.values()) + sum(r["n"] for r in counts), n_buckets
        while total > 2 * self.rows_per_bucket * wanted:
            wanted *= 2
        changed = dict(buckets) if wanted != n_buckets else {r["bucket"]: buckets[r["bucket"]] for r in counts if r["bucket"] in buckets}
        kept = {} if wanted != n_buckets else {b: part for b, part in buckets.items() if b not in changed}
        if counts or not buckets:
            part = uuid.uuid4().hex
            written = {r["bucket"] for r in counts}
            fresh = candidates if wanted != n_buckets else candidates.where(self._bucket(n_buckets).isin(*written))
            merged = merge_newest(self._rows(changed).unionByName(fresh)).withColumn("bucket", self._bucket(wanted))
            merged.hint("rebalance", "bucket").write.partitionBy("bucket").parquet(f"{self.root}/parts/{part}")
            sizes = self.spark.read.schema("user_id long, bucket int").parquet(f"{self.root}/parts/{part}").groupBy("bucket").count().collect()
            kept |= {r["bucket"]: (part, r["count"]) for r in sizes}
        kept = {bucket: kept.get(bucket, ("", 0)) for bucket in range(wanted)}
        latest = max(as_of, before or as_of)
        rows = [(version + 1, latest, bucket, part, n_rows) for bucket, (part, n_rows) in kept.items()]
        (self.spark.createDataFrame(rows, "version long, as_of timestamp_ntz, bucket int, part string, n_rows long")
         .coalesce(1).write.mode("append").parquet(f"{self.root}/versions"))
