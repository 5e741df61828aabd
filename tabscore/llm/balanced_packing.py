"""Packs documents into full token sequences by multiway differencing.

A few dozen windows' worth of documents at a time is divided into windows of nearly equal length: partial
divisions are merged so that the long windows of one meet the short windows of the other, always the two most
uneven ones first.  What a window then has above its capacity is cut off and goes to windows below theirs.  Where
the last documents of a task exceed the capacity of its full windows, the number of windows rises by shorter
ones, whose lengths are powers of two and need no padding either.
"""

from __future__ import annotations

import heapq
import zlib
from collections.abc import Iterator
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.text import pieces, small_batches
from tabscore.llm.tokens import default_tokenizer, load_encoder
from tabscore.session import new_run_folder

LENGTH = 4096
#: Windows that are filled together.
WINDOWS = 64
PIECE_BYTES = 3_000_000
_SEQUENCE = pa.struct([("offset", pa.int64()), ("length", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("doc_tokens", pa.int64())])

#: Part of a document: its number among those at hand, its first token, and how many tokens.
Part = tuple[int, int, int]


def divide(sizes: list[int], n: int) -> list[list[int]]:
    """The numbers of the ``sizes`` in each of ``n`` windows, whose sums are nearly equal."""
    # a division: how uneven it is, a number that settles ties, and (sum, members) from the longest window to
    # the shortest, where empty windows are left out and sums count from the shortest window's
    heap = [(-size, i, [(size, i)]) for i, size in enumerate(sizes)]
    heapq.heapify(heap)
    for number in range(len(sizes), 2 * len(sizes) - 1):
        one, other = heapq.heappop(heap)[2], heapq.heappop(heap)[2]
        meet = max(0, len(one) + len(other) - n)  # so many windows of one have to share with the other's
        a, b = len(one) - meet, len(other) - meet
        shared = [(x[0] + y[0], (x[1], y[1])) for x, y in zip(one[a:], reversed(other[b:]), strict=True)]
        merged = sorted(one[:a] + other[:b] + shared, key=itemgetter(0), reverse=True)
        if len(merged) == n:
            merged = [(size - merged[-1][0], members) for size, members in merged]
        heapq.heappush(heap, (-merged[0][0], number, merged))
    windows = [_flat(members) for _, members in heap[0][2]] if heap else []
    return windows + [[] for _ in range(n - len(windows))]


def _flat(members: int | tuple) -> list[int]:
    """The numbers in nested pairs, however deep."""
    out, todo = [], [members]
    while todo:
        one = todo.pop()
        if isinstance(one, tuple):
            todo += one
        else:
            out.append(one)
    return out


def take(parts: list[Part], tokens: int) -> list[Part]:
    """Removes the last ``tokens`` tokens from ``parts``, cutting one if need be, and returns them."""
    taken = []
    while tokens:
        doc, start, length = parts.pop()
        if length > tokens:
            parts.append((doc, start, length - tokens))
            start, length = start + length - tokens, tokens
        taken.append((doc, start, length))
        tokens -= length
    return taken[::-1]


def full_windows(parts: list[Part], capacity: int) -> list[list[Part]]:
    """Windows of exactly ``capacity`` tokens from ``parts``, which have a multiple of that in all."""
    full, others = [[p] for p in parts if p[2] == capacity], [p for p in parts if p[2] < capacity]
    windows = [[others[i] for i in sorted(members, key=lambda i: others[i][2])]
               for members in divide([p[2] for p in others], sum(p[2] for p in others) // capacity)] if others else []
    excess = [part for window in windows for part in take(window, max(0, sum(p[2] for p in window) - capacity))]
    for window in windows:
        window += take(excess, capacity - sum(p[2] for p in window))
    return full + windows


def short_windows(parts: list[Part]) -> list[list[Part]]:
    """Windows for all of ``parts``, each as long as the largest power of two that the rest fills."""
    parts, rest, windows = list(parts), sum(p[2] for p in parts), []
    while rest:
        windows.append(take(parts, 1 << rest.bit_length() - 1))
        rest = sum(p[2] for p in parts)
    return windows


def _record(sequences: list[list[Part]], first_id: int, keys: list, ids: list[np.ndarray]) -> pa.RecordBatch:
    """The sequences' tokens, and in order whose they are."""
    data = [b"".join(ids[doc][start:start + length].tobytes() for doc, start, length in sequence) for sequence in sequences]
    docs, starts, lengths = map(np.array, zip(*(part for sequence in sequences for part in sequence), strict=True))
    ends = np.cumsum([0, *map(len, sequences)])
    offsets = np.cumsum(lengths) - lengths
    offsets -= np.repeat(offsets[ends[:-1]], np.diff(ends))
    columns = [offsets, lengths, [keys[doc] for doc in docs.tolist()], starts, [len(ids[doc]) for doc in docs.tolist()]]
    rows = pa.StructArray.from_arrays([pa.array(c, pa.int64()) for c in columns], fields=list(_SEQUENCE))
    numbers = pa.array(range(first_id, first_id + len(sequences)), pa.int64())
    return pa.RecordBatch.from_arrays([numbers, pa.array(data, pa.binary()), pa.ListArray.from_arrays(pa.array(ends, pa.int32()), rows)], ["sequence_id", "ids", "pieces"])


def balanced_sequences(docs: DataFrame, length: int = LENGTH, tokenizer: str | None = None, end_id: int = 2) -> DataFrame:
    """All tokens of ``docs`` (doc_id, text) in sequences that need no padding.

    Returns sequence_id, ids (little-endian unsigned 32-bit: ``length`` of them or a smaller power of two) and pieces,
    a list of (offset, length, doc_id, start, doc_tokens) that says in order whose they are.  Every text
    ends with ``end_id``; a null or empty one consists of it.  Repeated doc_ids are documents of their own, and other
    columns are ignored.  Each task packs what it reads, so nothing is shuffled, and holds one very long text or
    ``WINDOWS`` windows at a time.
    """
    tokenizer = tokenizer or default_tokenizer()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, number = load_encoder(tokenizer), TaskContext.get().partitionId() << 40
        keys, ids, parts, held = [], [], [], 0
        for batch in batches:
            for texts in pieces(batch.column(1), PIECE_BYTES):
                found, offsets = encoder.encode(texts)
                for key, a, b in zip(batch.column(0).slice(texts.first, len(texts)).to_pylist(), offsets[:-1].tolist(), offsets[1:].tolist(), strict=True):
                    size = b - a + 1
                    parts += [(len(ids), start, min(length, size - start)) for start in range(0, size, length)]
                    keys.append(key)
                    ids.append(np.append(found[a:b], np.uint32(end_id)).astype("<u4"))
                    held += size
                    if held >= WINDOWS * length:
                        later = take(parts, held % length)
                        sequences = full_windows(parts, length)
                        yield _record(sequences, number, keys, ids)
                        number += len(sequences)
                        held %= length
                        docs_left = sorted({doc for doc, _, _ in later})
                        keys, ids = [keys[doc] for doc in docs_left], [ids[doc] for doc in docs_left]
                        parts = [(docs_left.index(doc), start, size) for doc, start, size in later]
        if parts:
            later = take(parts, held % length)
            yield _record(full_windows(parts, length) + short_windows(later), number, keys, ids)

    piece = "struct<offset: long, length: long, doc_id: long, start: long, doc_tokens: long>"
    return docs.select(F.col("doc_id").cast("long"), "text").transform(small_batches).mapInArrow(pack, f"sequence_id long, ids binary, pieces array<{piece}>")


def piece_places(sequences: DataFrame) -> DataFrame:
    """Each piece in ``sequences`` with its place there and the checksum of the ids found at that place."""
    def check(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column("pieces")
            number = np.repeat(np.arange(len(lists)), lists.value_lengths().to_numpy())
            rows = pa.RecordBatch.from_struct_array(lists.flatten())
            data = [memoryview(x.as_buffer()) for x in batch.column("ids")]
            sums = [zlib.crc32(data[i][4 * a:4 * (a + n)]) for i, a, n in zip(number.tolist(), *(rows.column(c).to_pylist() for c in ("offset", "length")), strict=True)]
            columns = [*map(rows.column, ("doc_id", "start", "length")), pa.array(sums, pa.int64()), rows.column("doc_tokens"), batch.column("sequence_id").take(pa.array(number)), rows.column("offset")]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"])

    return sequences.select("sequence_id", "ids", "pieces").transform(small_batches).mapInArrow(
        check, "doc_id long, start long, length long, ids_crc32 long, doc_tokens long, sequence_id long, offset long")


def pack_corpus(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    """Writes all documents as sequences of 4096 tokens and returns the places of their pieces."""
    folder = f"{out_root or new_run_folder(spark, 'balanced-packing')}/sequences"
    balanced_sequences(spark.read.parquet(f"{sf_dir}/documents.parquet")).write.option("compression", "zstd").parquet(folder)
    return piece_places(spark.read.parquet(folder))
