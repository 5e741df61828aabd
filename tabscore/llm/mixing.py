"""Mixes sources to target weights by drawing fixed-length blocks of their words.

Each source's documents, end to end, form a stream that is cut into blocks.  The mix is a row of
slots in output shards.  A shard draws how many of its slots each source fills; a source's slots,
numbered through all shards, map through pseudorandom permutations of its block numbers, one for
each pass over the source, so that a block is taken again only after all others.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.text import find_words, mix, pieces, small_batches
from tabscore.session import written_table

WEIGHTS = (5, 2, 1)
MOST_REPEATS = 3
BLOCK_WORDS = 64
SLOTS_PER_SHARD = 1 << 16
WORD = r"[^\x20\x09-\x0D]+"
_SALTS = 1024


def target_sizes(sizes: Sequence[int], weights: Sequence[float], cap: float = MOST_REPEATS) -> list[float]:
    """Shares the sum of ``sizes`` by weight; what is above ``cap`` times a size goes to the others."""
    targets, left, free = [0.0] * len(sizes), float(sum(sizes)), list(range(len(sizes)))
    while free:
        share = left / sum(weights[i] for i in free)
        full = [i for i in free if share * weights[i] > cap * sizes[i]]
        if not full:
            for i in free:
                targets[i] = share * weights[i]
            break
        for i in full:
            targets[i] = float(cap * sizes[i])
            left -= targets[i]
        free = [i for i in free if i not in set(full)]
    return targets


def permute(index: np.ndarray, n: int, key: int) -> np.ndarray:
    """A pseudorandom permutation of 0..n-1, applied to ``index``: a Feistel network that is
    repeated for numbers it takes beyond n."""
    half = np.uint64(max(1, (max(1, n - 1).bit_length() + 1) // 2))
    low, out = np.uint64((1 << int(half)) - 1), index.astype(np.uint64)
    keys = mix(np.arange(4, dtype=np.uint64) + np.uint64(key % 2**63))
    todo = np.arange(len(out))
    while len(todo):
        left, right = out[todo] >> half, out[todo] & low
        for k in keys:
            left, right = right, left ^ (mix(right + k) & low)
        out[todo] = (left << half) | right
        todo = todo[out[todo] >= n]
    return out.astype(np.int64)


def size_documents(docs: DataFrame) -> DataFrame:
    """doc_id, source, size in words and text_hash of each document; ``doc`` is the whole row."""
    return docs.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
                       F.xxhash64("text").alias("text_hash"), F.struct("*").alias("doc"))


def place_documents(spark: SparkSession, sized: DataFrame, weights: Sequence[float] = WEIGHTS,
                    block_words: int = BLOCK_WORDS) -> tuple[DataFrame, pd.DataFrame]:
    """``sized`` with source_no and place in the source's stream of words; the sources.

    Sources go by code point, null last, and take ``weights`` in turn.
    """
    sized = sized.withColumn("_salt", F.pmod(F.xxhash64("doc_id"), F.lit(_SALTS)))
    # a source's documents are dealt to salts; each salt's stretch of the stream follows the last one's
    salts = sized.groupBy("source", "_salt").agg(F.sum("size").alias("words"), F.count("*").alias("n"))
    sources = salts.groupBy("source").agg(F.sum("words").alias("source_size")).toPandas()
    sources = sources.sort_values("source", key=lambda s: s.map(lambda x: (x is None, x or ""))).reset_index(drop=True)
    sources["target"] = target_sizes(sources["source_size"].tolist(), [weights[i % len(weights)] for i in range(len(sources))])
    sources["blocks"] = -(-sources["source_size"] // block_words)
    rows = [(i, None if r.source is None else str(r.source), int(r.source_size), float(r.target)) for i, r in enumerate(sources.itertuples())]
    numbered = spark.createDataFrame(rows, "source_no int, source string, source_size long, target double")
    before = salts.select(F.col("source").alias("_source"), F.col("_salt").alias("_of"),
                          (F.sum("words").over(Window.partitionBy("source").orderBy("_salt")) - F.col("words")).alias("_before"))
    within = Window.partitionBy("source", "_salt").orderBy("doc_id", "size", "text_hash")
    placed = (sized.withColumn("_own", F.sum("size").over(within.rowsBetween(Window.unboundedPreceding, 0)) - F.col("size"))
              .join(before, F.col("source").eqNullSafe(F.col("_source")) & (F.col("_salt") == F.col("_of")))
              .withColumn("place", F.col("_before") + F.col("_own")).drop("_source", "_of", "_before", "_own", "_salt")
              .join(numbered.withColumnRenamed("source", "_source"), F.col("source").eqNullSafe(F.col("_source"))).drop("_source"))
    return placed, sources


def draw_blocks(spark: SparkSession, sources: pd.DataFrame, seed: int = 0, cap: int = MOST_REPEATS) -> DataFrame:
    """How often the mix takes each block: source_no, block, times (blocks it leaves out are missing)."""
    blocks = sources["blocks"].to_numpy(np.int64)
    with np.errstate(invalid="ignore", divide="ignore"):
        wanted = np.nan_to_num(sources["target"].to_numpy(float) * blocks / sources["source_size"].to_numpy(float))
    slots, share = round(wanted.sum()), wanted / max(wanted.sum(), 1)
    shards = max(1, -(-slots // SLOTS_PER_SHARD))

    def draw(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for shard in batch["id"].tolist():
                size = min(SLOTS_PER_SHARD, slots - shard * SLOTS_PER_SHARD)
                # whole expected slots are certain, and the draw settles the fractions
                sure = np.floor(share * size + 1e-9).astype(np.int64)
                rest = np.clip(share * size - sure, 0, None)
                drawn = np.random.default_rng([seed, shard]).multinomial(max(0, size - sure.sum()), rest / rest.sum()) if rest.sum() > 1e-6 else 0
                yield pd.DataFrame({"shard": shard, "source_no": np.arange(len(share), dtype=np.int32), "n": sure + drawn})

    def take(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for row in batch.itertuples():
                n = int(blocks[row.source_no])
                slot = np.arange(row.first, min(row.first + row.n, cap * n))
                for turn in np.unique(slot // max(n, 1)).tolist():
                    block = permute(slot[slot // n == turn] % n, n, hash((seed, row.source_no, turn)))
                    yield pd.DataFrame({"source_no": np.full(len(block), row.source_no, np.int32), "block": block})

    counts = spark.range(shards).transform(small_batches).mapInPandas(draw, "shard long, source_no int, n long")
    numbered = counts.withColumn("first", F.sum("n").over(Window.partitionBy("source_no").orderBy("shard")) - F.col("n"))
    return (numbered.transform(small_batches).mapInPandas(take, "source_no int, block long")
            .groupBy("source_no", "block").agg(F.count("*").alias("times")))


def mix_sources(spark: SparkSession, sized: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0,
                block_words: int = BLOCK_WORDS) -> DataFrame:
    """``sized`` with source_size, target and the parts of each document that the mix takes.

    ``taken`` counts the words taken, repeats included; ``parts`` lists the stretches of words, as
    (first, size, times).  Documents without words or outside the mix take nothing.  Repeated rows
    are documents of their own.  Reruns over the same rows agree.
    """
    placed, sources = place_documents(spark, sized, weights, block_words)
    placed = written_table(spark, placed.withColumn("_row", F.monotonically_increasing_id()), "mixing")
    drawn = draw_blocks(spark, sources, seed)
    cut = (placed.filter("size > 0").select("_row", "source_no", "place", "size",
           F.explode(F.expr(f"sequence(place div {block_words}, (place + size - 1) div {block_words})")).alias("block")))
    first = F.greatest(F.col("block") * block_words - F.col("place"), F.lit(0))
    last = F.least((F.col("block") + 1) * block_words - F.col("place"), F.col("size"))
    # Spark can't foresee how many blocks are drawn and would take them for few enough to send to every executor
    parts = (cut.join(drawn.hint("merge"), ["source_no", "block"])
             .select("_row", F.struct(first.alias("first"), (last - first).alias("size"), "times").alias("part"))
             .groupBy("_row").agg(F.sum(F.col("part.size") * F.col("part.times")).alias("taken"),
                                  F.array_sort(F.collect_list("part")).alias("parts")))
    return placed.join(parts, "_row", "left").withColumn("taken", F.coalesce("taken", F.lit(0).cast("long"))).drop("_row")


def mixed_documents(spark: SparkSession, docs: DataFrame, weights: Sequence[float] = WEIGHTS, seed: int = 0) -> DataFrame:
    """The mix itself, in the columns of ``docs``: a row for each time a document is taken, with the
    text taken that time.  ``n_chars``, where there is one, counts the new text."""
    taken = mix_sources(spark, size_documents(docs), weights, seed).filter("taken > 0").select("doc", "parts")
    count = docs.columns.index("n_chars") if "n_chars" in docs.columns else None

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, out, parts = [], [], batch.column("parts").to_pylist()
            docs_in = pa.RecordBatch.from_struct_array(batch.column("doc"))
            for texts in pieces(docs_in.column("text")):
                words, raw = find_words(texts), texts.data.tobytes()
                for i in range(len(texts)):
                    base, row = int(words.per_text[i]), texts.first + i
                    for turn in range(1, max(p["times"] for p in parts[row]) + 1):
                        runs: list[list[int]] = []
                        for p in (p for p in parts[row] if p["times"] >= turn):
                            if runs and runs[-1][1] == p["first"]:
                                runs[-1][1] += p["size"]
                            else:
                                runs.append([p["first"], p["first"] + p["size"]])
                        rows.append(row)
                        out.append(b"\n".join(raw[words.starts[base + a]:words.ends[base + b - 1]] for a, b in runs).decode())
            kept = docs_in.take(pa.array(rows, pa.int64()))
            kept = kept.set_column(kept.schema.get_field_index("text"), "text", pa.array(out, pa.string()))
            if count is not None:
                kept = kept.set_column(count, "n_chars", pc.utf8_length(kept.column("text")).cast(pa.int64()))
            yield kept

    return taken.transform(small_batches).mapInArrow(cut, docs.schema)


def mix_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What the mix takes of each document."""
    sized = size_documents(spark.read.parquet(f"{sf_dir}/documents.parquet")).drop("doc")
    return mix_sources(spark, sized).select("doc_id", "size", "source_size", "target", "taken")
