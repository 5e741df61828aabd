"""Token-id files with a minimal perfect hash index for keyed access.

The store is a folder of Parquet files, so any file system that Spark knows can hold it.  A row is
one shard: the ids of consecutive documents as little-endian unsigned 32-bit integers, raw and end
to end, and beside them an index from document key to place.  The index is minimal and perfect:
each key has a slot of its own and no slot is free.  A lookup reads one displacement and one slot,
and a stored fingerprint tells foreign keys.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.text import mix, pieces, small_batches
from tabscore.llm.tokens import default_tokenizer, load_encoder
from tabscore.session import scratch_folder

SHARD_BYTES = 4_000_000
KEYS_PER_BUCKET = 4
#: The key under which documents without one are kept.
NO_KEY = -(2**63)
_SHARD = ("part int, shard int, n_ids long, payload binary, keys binary, "
          "displacements binary, fingerprints binary, firsts binary, counts binary, offsets binary")


def _bucket(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) % np.uint64(n_buckets)).astype(np.int64)


def _slot(hashes: np.ndarray, displacements: np.ndarray, n: int) -> np.ndarray:
    return (mix(hashes + displacements.astype(np.uint64)) % np.uint64(n)).astype(np.int64)


def build_index(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The displacement of each bucket and the slot of each of the distinct ``keys``.

    Buckets choose from the largest down the first displacement that puts all their keys on free
    slots; a bucket of one key names its slot directly, as ``-1 - slot``.
    """
    n, hashes = len(keys), mix(keys.astype(np.uint64))
    displacements = np.zeros(max(1, -(-n // KEYS_PER_BUCKET)), np.int64)
    slots, taken = np.zeros(n, np.int64), np.zeros(n, bool)
    bucket = _bucket(hashes, len(displacements))
    order = np.argsort(bucket, kind="stable")
    groups = np.split(order, np.flatnonzero(np.diff(bucket[order])) + 1) if n else []
    groups.sort(key=len, reverse=True)
    tries = np.arange(64, dtype=np.uint64)
    singles = next((i for i, g in enumerate(groups) if len(g) == 1), len(groups))
    for group in groups[:singles]:
        first = 0
        while True:
            seen = np.sort(_slot(hashes[group][None, :], tries[:, None] + np.uint64(first), n), axis=1)
            good = np.flatnonzero(~taken[seen].any(axis=1) & (np.diff(seen, axis=1) > 0).all(axis=1))
            if len(good):
                break
            first += len(tries)
        displacements[bucket[group[0]]] = first + good[0]
        slots[group] = _slot(hashes[group], np.array([first + good[0]]), n)
        taken[slots[group]] = True
    for group, free in zip(groups[singles:], np.flatnonzero(~taken).tolist(), strict=True):
        displacements[bucket[group[0]]] = -1 - free
        slots[group] = free
    return displacements, slots


def _shard(keys: np.ndarray, ids: np.ndarray, offsets: np.ndarray) -> dict[str, bytes | int]:
    distinct, firsts, counts = np.unique(keys, return_index=True, return_counts=True)
    displacements, slots = build_index(distinct)
    at = np.argsort(slots)
    return {
        "n_ids": len(ids), "payload": ids.astype("<u4").tobytes(), "keys": distinct.astype("<i8").tobytes(),
        "displacements": displacements.astype("<i8").tobytes(),
        "fingerprints": mix(distinct[at].astype(np.uint64)).astype("<u4").tobytes(),
        "firsts": firsts[at].astype("<u4").tobytes(), "counts": counts[at].astype("<u4").tobytes(),
        "offsets": offsets.astype("<u8").tobytes(),
    }


class ShardReader:
    """Keyed access to one shard row."""

    def __init__(self, row: dict):
        self.ids = np.frombuffer(row["payload"], "<u4")
        self.displacements = np.frombuffer(row["displacements"], "<i8")
        self.fingerprints = np.frombuffer(row["fingerprints"], "<u4")
        self.firsts, self.counts = (np.frombuffer(row[x], "<u4") for x in ("firsts", "counts"))
        self.offsets = np.frombuffer(row["offsets"], "<u8")

    def find(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Position of each key's first document in the shard, and how many it has: 0 if unknown."""
        hashes, n = mix(keys.astype(np.uint64)), len(self.fingerprints)
        moves = self.displacements[_bucket(hashes, len(self.displacements))]
        slots = np.where(moves < 0, -1 - moves, _slot(hashes, np.maximum(moves, 0), n))
        known = self.fingerprints[slots] == hashes.astype(np.uint32)
        return self.firsts[slots].astype(np.int64), np.where(known, self.counts[slots], 0).astype(np.int64)

    def document(self, position: int) -> np.ndarray:
        return self.ids[self.offsets[position]:self.offsets[position + 1]]


def write_tokens(docs: DataFrame, folder: str, tokenizer: str | None = None, end_id: int = 1,
                 key: str = "doc_id", text: str = "text") -> None:
    """Encodes every whole text, ends it with ``end_id`` and stores the ids in ascending key order.

    A null or empty text has the end id alone.  Documents without a key come first; those that
    share a key follow one another, in the order of their texts.  Other columns are ignored.
    """
    tokenizer = tokenizer or default_tokenizer()

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, part, shard = load_encoder(tokenizer), TaskContext.get().partitionId(), 0
        for batch in batches:
            all_keys = batch.column(0).fill_null(NO_KEY).to_numpy(zero_copy_only=False)
            for texts in pieces(batch.column(1), SHARD_BYTES):
                ids, offsets = encoder.encode(texts)
                ends = offsets[1:] + np.arange(len(texts))
                full = np.full(len(ids) + len(texts), end_id, np.uint32)
                keep = np.ones(len(full), bool)
                keep[ends] = False
                full[keep] = ids
                row = _shard(all_keys[texts.first:texts.first + len(texts)], full, np.concatenate([[0], ends + 1]))
                yield pa.RecordBatch.from_pylist([{"part": part, "shard": shard} | row], schema=_arrow_schema())
                shard += 1

    (docs.select(F.col(key).cast("long").alias("key"), F.col(text).alias("text"))
     .repartitionByRange("key").sortWithinPartitions("key", "text")
     .transform(small_batches).mapInArrow(encode, _SHARD).write.option("compression", "zstd").parquet(folder))


def _arrow_schema() -> pa.Schema:
    kinds = {"int": pa.int32(), "long": pa.int64(), "binary": pa.binary()}
    return pa.schema([(name, kinds[kind]) for name, kind in (x.split() for x in _SHARD.split(","))])


def read_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """One row for each stored document, read through the index.

    key, start (ids of all documents before it), n_tokens and ids_crc32, the checksum of its ids.
    """
    shards = spark.read.parquet(folder)
    sizes = shards.select("part", "shard", "n_ids")
    parts = sizes.groupBy("part").agg(F.sum("n_ids").alias("part_ids"))
    # one row for each task that wrote the store, however many documents there are
    parts = parts.select("part", (F.sum("part_ids").over(Window.orderBy("part")) - F.col("part_ids")).alias("part_start"))
    starts = (sizes.join(parts, "part")
              .select("part", "shard", (F.col("part_start") + F.sum("n_ids").over(Window.partitionBy("part").orderBy("shard")) - F.col("n_ids")).alias("base")))

    def look_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]
                reader, keys = ShardReader(row), np.frombuffer(row["keys"], "<i8")
                firsts, counts = reader.find(keys)
                at = np.repeat(firsts - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
                keys = np.repeat(keys, counts)
                begins, ends = reader.offsets[at].astype(np.int64), reader.offsets[at + 1].astype(np.int64)
                yield pa.RecordBatch.from_arrays([
                    pa.array(keys, mask=keys == NO_KEY), pa.array(np.full(len(at), row["part"], np.int32)), pa.array(np.full(len(at), row["shard"], np.int32)),
                    pa.array(begins), pa.array(ends - begins),
                    pa.array([zlib.crc32(reader.document(p)) for p in at.tolist()], pa.int64()),
                ], ["key", "part", "shard", "begin", "n_tokens", "ids_crc32"])

    found = shards.transform(small_batches).mapInArrow(look_up, "key long, part int, shard int, begin long, n_tokens long, ids_crc32 long")
    return (found.join(starts, ["part", "shard"])
            .select("key", (F.col("base") + F.col("begin")).alias("start"), "n_tokens", "ids_crc32"))


def token_index(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Stores the ids of all documents and reads each back by its key."""
    folder = f"{scratch_folder(spark, 'token_store')}/shards"
    write_tokens(spark.read.parquet(f"{sf_dir}/documents.parquet"), folder)
    return read_tokens(spark, folder).withColumnRenamed("key", "doc_id")
