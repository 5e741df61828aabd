"""Exact-count selection by hash rank, and gap-free global row numbering, without a global sort."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from tabscore.functions.hashing import row_fingerprint, seeded_md5
from tabscore.session import shared_root

PREFIX_CHARS = 4  # 65,536 hash buckets


def select_smallest_hashes(df: DataFrame, hash_col: str, count: int, out: str) -> DataFrame:
    """Adds boolean ``out``: true on the ``count`` rows whose hex hash sorts smallest.

    Hashes must be distinct.  Rows are counted per hash prefix (a bounded set of buckets),
    whole buckets are taken up to the quota, and only the boundary bucket is ranked, to find
    the largest selected hash.  No step sorts or gathers the table.
    """
    if count <= 0:
        return df.withColumn(out, F.lit(False))
    prefix = F.substring(F.col(hash_col), 1, PREFIX_CHARS)
    buckets = sorted((r[0], r[1]) for r in df.groupBy(prefix.alias("p")).count().collect())
    taken = 0
    for p, n in buckets:
        if taken + n >= count:
            need = count - taken
            threshold = (df.where(prefix == p).select(hash_col).orderBy(hash_col).limit(need)
                         .agg(F.max(hash_col)).first()[0])
            return df.withColumn(out, F.col(hash_col) <= F.lit(threshold))
        taken += n
    return df.withColumn(out, F.lit(True))


def hash_split(df: DataFrame, key: str, seed: int = 42, test_fraction: float = 0.2,
               n_rows: int | None = None, out: str = "split") -> DataFrame:
    """'test' for the ceil(test_fraction * n) rows whose MD5 of '<seed>:<key>' sorts smallest, else 'train'.

    ``key`` must be unique.  The assignment depends only on the key and the seed.
    """
    n = df.count() if n_rows is None else n_rows
    quota = math.ceil(test_fraction * n - 1e-9)
    hashed = df.withColumn("__h", seeded_md5(seed, key))
    chosen = select_smallest_hashes(hashed, "__h", quota, "__test")
    return chosen.withColumn(out, F.when(F.col("__test"), "test").otherwise("train")).drop("__h", "__test")


def _weighted_threshold(df: DataFrame, hash_col: str, weight_col: str, quota: int) -> tuple[str | None, int]:
    """(h*, r): taking rows in hash order, rows with hash below h* fill the quota up to r more units,
    which come from the row with hash h*.  (None, 0) selects nothing; quota above the total selects all.

    Units are counted per hash-prefix bucket; only the boundary bucket is ranked.
    """
    if quota <= 0:
        return None, 0
    prefix = F.substring(F.col(hash_col), 1, PREFIX_CHARS)
    buckets = sorted((r[0], r[1]) for r in df.groupBy(prefix.alias("p")).agg(F.sum(weight_col)).collect())
    taken = 0
    for p, n in buckets:
        if taken + n >= quota:
            need = quota - taken
            running = F.sum(weight_col).over(Window.partitionBy(prefix).orderBy(hash_col))
            row = (df.where(prefix == p).select(hash_col, weight_col, running.alias("__cum"))
                   .where(F.col("__cum") >= need).orderBy("__cum").first())
            return row[hash_col], need - (row["__cum"] - row[weight_col])
        taken += n
    return "g", 0  # every hex hash sorts below 'g': all rows


def exact_fraction_flags(df: DataFrame, specs: dict[str, tuple[int | str, float]],
                         columns: list[str] | None = None, chunk_rows: int = 1_000_000) -> DataFrame:
    """Adds one boolean column per ``specs`` entry ``out: (seed, fraction)``, true on exactly
    floor(fraction * n) rows, chosen by seeded hash of the row's values (``columns``).

    Identical rows are first collapsed into one row with a copy count (aggregated on the map
    side), so a row repeated many times is one row to rank.  Whole rows are taken in hash
    order; the boundary row contributes only as many copies as the quota needs.  The copies are
    then regenerated, in chunks of ``chunk_rows`` spread over the cluster, with an occurrence
    number that decides which copies of the boundary row are flagged.  The result has the same
    rows as ``df`` (repeats included) and does not depend on file layout.
    """
    shared_root(df.sparkSession)
    cols = columns or df.columns
    collapsed = (df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("__copies"))
                 .withColumns({f"__h_{out}": seeded_md5(seed, row_fingerprint(cols))
                               for out, (seed, _) in specs.items()})
                 .checkpoint(eager=True))
    n = collapsed.agg(F.sum("__copies")).first()[0] or 0
    thresholds = {out: _weighted_threshold(collapsed, f"__h_{out}", "__copies", math.floor(fraction * n + 1e-9))
                  for out, (_, fraction) in specs.items()}
    chunks = collapsed.withColumn(
        "__chunk", F.explode(F.sequence(F.lit(0), ((F.col("__copies") - 1) / chunk_rows).cast("long"))))
    spread_out = chunks.repartition("__chunk", *[f"__h_{out}" for out in specs])
    start = F.col("__chunk") * chunk_rows + 1
    copies = spread_out.withColumn("__k", F.explode(F.sequence(start, F.least(start + chunk_rows - 1,
                                                                                F.col("__copies")))))
    flags = {}
    for out, (h_star, r) in thresholds.items():
        h = F.col(f"__h_{out}")
        flags[out] = F.lit(False) if h_star is None else ((h < F.lit(h_star)) |
                                                          ((h == F.lit(h_star)) & (F.col("__k") <= r)))
    return copies.select(*df.columns, *[flag.alias(out) for out, flag in flags.items()])


def number_rows(df: DataFrame, order: list[Column], out: str = "row_id", partitions: int | None = None) -> DataFrame:
    """Numbers rows 0..n-1 in the given order, without gaps, on a range-partitioned copy.

    The table is range-partitioned and sorted within partitions; each partition's row count
    gives its offset.  A random last sort key spreads rows with equal keys over several range
    partitions, so a run of identical keys does not fill one task.  The partitioned copy is
    checkpointed so both passes see the same rows.  Ties are numbered in any order; the
    numbers of distinct rows do not depend on the input file layout.
    """
    spark = df.sparkSession
    shared_root(spark)
    nparts = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    salted = df.withColumn("__salt", F.rand(17))
    keys = [*order, F.col("__salt")]
    ranged = (salted.repartitionByRange(nparts, *keys).sortWithinPartitions(*keys).drop("__salt")
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.checkpoint(eager=True)
    counts = sorted((r[0], r[1]) for r in ranged.groupBy(F.shiftright("__mid", 33).alias("pid")).count().collect())
    offsets, total = [], 0
    for pid, n in counts:
        offsets += [F.lit(pid), F.lit(total)]
        total += n
    offset = F.element_at(F.create_map(*offsets), F.shiftright("__mid", 33)) if offsets else F.lit(0)
    local = F.col("__mid").bitwiseAND(F.lit((1 << 33) - 1))
    return ranged.withColumn(out, (offset + local).cast("long")).drop("__mid")
