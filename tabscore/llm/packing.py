"""Packs documents into token sequences of a fixed length with the sum-of-squares rule."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.text import pieces, small_batches
from tabscore.llm.tokens import default_tokenizer, load_encoder
from tabscore.session import new_run_folder, written_table

LENGTH = 2048
#: Larger than elsewhere: the more text at once, the fewer words to look up.
PIECE_BYTES = 3_000_000
#: Pieces that one task packs; enough for the bins left open at the end not to matter.
PIECES_PER_GROUP = 100_000


def sum_of_squares_bins(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """The bin and the offset in it for each size, placed one after another.

    Each piece goes where the squared counts of open bins per remaining gap then sum up to the
    least; among equal choices into the smallest gap, and into a new bin last.
    """
    counts = np.zeros(capacity + 1, np.int64)  # open bins per gap; full ones don't count
    open_bins: list[list[int]] = [[] for _ in range(capacity + 1)]
    bins, offsets, n_bins = np.empty(len(sizes), np.int64), np.empty(len(sizes), np.int64), 0
    for i, size in enumerate(sizes.tolist()):
        after = counts[:capacity - size + 1]
        # a bin leaves one gap's count for another's; filling it up takes it out of the sum
        change = 2 * (after - counts[size:]) + 2
        change[0] = 1 - 2 * counts[size]
        change[counts[size:] == 0] = np.iinfo(np.int64).max
        gap = int(np.argmin(change)) + size
        if counts[gap] and change[gap - size] <= 2 * counts[capacity - size] + 1:
            bins[i] = open_bins[gap].pop()
            counts[gap] -= 1
        else:
            gap, bins[i], n_bins = capacity, n_bins, n_bins + 1
        offsets[i] = capacity - gap
        if gap > size:
            counts[gap - size] += 1
            open_bins[gap - size].append(int(bins[i]))
    return bins, offsets


def cut_documents(docs: DataFrame, length: int = LENGTH, tokenizer: str | None = None, end_id: int = 0) -> DataFrame:
    """Encodes every whole text, ends it with ``end_id`` and cuts what is longer than ``length``.

    doc_id, piece (from 0), start (the document's ids before it), length, ids (little-endian unsigned
    32-bit, compressed with zstd, as they are moved twice) and their ids_crc32.  A null or empty text gives one piece with the end id alone;
    repeated doc_ids are documents of their own.
    """
    tokenizer = tokenizer or default_tokenizer()
    names = ["doc_id", "piece", "start", "length", "ids", "ids_crc32"]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = load_encoder(tokenizer)
        for batch in batches:
            for texts in pieces(batch.column(1), PIECE_BYTES):
                ids, offsets = encoder.encode(texts)
                keys, rows = batch.column(0).slice(texts.first, len(texts)), ([], [], [], [], [])
                which = []
                for i, (a, b) in enumerate(zip(offsets[:-1].tolist(), offsets[1:].tolist(), strict=True)):
                    whole = np.append(ids[a:b], np.uint32(end_id)).astype("<u4").tobytes()
                    for k, start in enumerate(range(0, b - a + 1, length)):
                        part = whole[4 * start:4 * (start + length)]
                        which.append(i)
                        for column, value in zip(rows, (k, start, len(part) // 4, pa.compress(part, "zstd", asbytes=True), zlib.crc32(part)), strict=True):
                            column.append(value)
                kinds = (pa.int32(), pa.int64(), pa.int64(), pa.binary(), pa.int64())
                yield pa.RecordBatch.from_arrays([keys.take(pa.array(which)), *map(pa.array, rows, kinds)], names)

    return docs.select(F.col("doc_id").cast("long"), "text").transform(small_batches).mapInArrow(
        encode, "doc_id long, piece int, start long, length long, ids binary, ids_crc32 long")


def pack_pieces(spark: SparkSession, cut: DataFrame, length: int = LENGTH) -> DataFrame:
    """``cut`` with sequence_id and offset: no sequence holds more than ``length`` tokens.

    Columns other than ``length`` pass through.  Pieces are dealt at random to groups of about
    ``PIECES_PER_GROUP``, each packed by one task on its own.
    """
    groups = max(1, round(cut.count() / PIECES_PER_GROUP))
    names = cut.columns

    def pack(key: tuple, group: pd.DataFrame) -> pd.DataFrame:
        group = group.sort_values(["ids_crc32", "doc_id", "piece", *({"key"} & set(names))])  # a random order that reruns repeat
        sizes = group["length"].to_numpy()
        bins, offsets = sum_of_squares_bins(sizes, length)
        falling = np.argsort(-sizes, kind="stable")  # better where few pieces are left to fill gaps
        other = sum_of_squares_bins(sizes[falling], length)
        if other[0].max() < bins.max():
            bins[falling], offsets[falling] = other
        return group[names].assign(sequence_id=bins * groups + key[0], offset=offsets)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in cut.schema)
    dealt = cut.withColumn("_group", F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(groups)))
    return dealt.groupBy("_group").applyInPandas(pack, f"{schema}, sequence_id long, offset long")


def _join_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each sequence's ids end to end."""
    for batch in batches:
        parts, lengths = batch.column("ids"), batch.column("pieces").flatten().field("length").to_pylist()
        ids = [pa.decompress(part.as_buffer(), 4 * n, "zstd", asbytes=True) for part, n in zip(parts.flatten(), lengths, strict=True)]
        ends = np.cumsum(parts.value_lengths().to_numpy()).tolist()
        whole = [b"".join(ids[a:b]) for a, b in zip([0, *ends], ends, strict=False)]
        yield pa.RecordBatch.from_arrays([batch.column("sequence_id"), pa.array(whole, pa.binary()), batch.column("pieces")], ["sequence_id", "ids", "pieces"])


def packed_sequences(spark: SparkSession, docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """The sequences themselves: sequence_id, ids (little-endian unsigned 32-bit, at most ``length``) and
    pieces, a list of (offset, length, doc_id, piece, start) that says in order whose ids they are.

    A piece of full length is a sequence already, with an even id; the others are packed.
    """
    cut = written_table(spark, cut_documents(docs, length).withColumn("key", F.monotonically_increasing_id()), "packing")
    short = cut.filter(F.col("length") < length)
    places = pack_pieces(spark, short.drop("ids"), length).select("key", (2 * F.col("sequence_id") + 1).alias("sequence_id"), "offset")
    part = F.struct("offset", "length", "doc_id", "piece", "start", "ids")  # sorts by offset
    packed = short.join(places, "key").groupBy("sequence_id").agg(F.array_sort(F.collect_list(part)).alias("parts"))
    alone = cut.filter(F.col("length") == length).withColumn("offset", F.lit(0).cast("long")).select((2 * F.col("key")).alias("sequence_id"), F.array(part).alias("parts"))
    rows = packed.union(alone).select("sequence_id", F.col("parts.ids").alias("ids"), F.transform("parts", lambda x: x.dropFields("ids")).alias("pieces"))
    piece = "struct<offset: long, length: long, doc_id: long, piece: int, start: long>"
    return rows.transform(small_batches).mapInArrow(_join_ids, f"sequence_id long, ids binary, pieces array<{piece}>")


def piece_places(sequences: DataFrame) -> DataFrame:
    """Each piece in ``sequences`` with its place there and the checksum of the ids found at that place."""
    piece = sequences.select("sequence_id", "ids", F.explode("pieces").alias("p")).select("sequence_id", "ids", "p.*")
    own = F.substring("ids", (4 * F.col("offset") + 1).cast("int"), (4 * F.col("length")).cast("int"))
    return piece.select("doc_id", "piece", "start", "length", F.crc32(own).alias("ids_crc32"), "sequence_id", "offset")


def packed_documents(spark: SparkSession, docs: DataFrame, out_root: str | None = None) -> DataFrame:
    """Writes the packed sequences of ``docs`` and returns all pieces with their places in them."""
    folder = f"{out_root or new_run_folder(spark, 'packing')}/sequences"
    packed_sequences(spark, docs).write.option("compression", "zstd").parquet(folder)
    return piece_places(spark.read.parquet(folder))


def pack_corpus(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    """Packs all documents into sequences of 2048 tokens, writes these and returns the places of all pieces."""
    return packed_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"), out_root)
