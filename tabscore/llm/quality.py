"""Quality rules: word statistics of whole texts and perplexity bands per language.

The language model is a modified Kneser-Ney model of all the 5-grams of bytes in the corpus.  Spark counts
them, works out their probabilities in tables that may grow with the corpus, and hands each block of documents
the probabilities of its own 5-grams as a sorted array.  No task and no driver ever holds the model.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabscore.llm.text import Texts, find_words, hash_spans, mix, pieces, small_batches
from tabscore.session import bucketed_table, written_table

MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
#: How many times the quartiles' distance a document may lie outside them.
BAND_WIDTH = 2.5
#: The least quartile distance of log perplexity, for languages with few or like documents.
LEAST_SPREAD = 0.01
_MARKS = np.isin(np.arange(256), list(b"#*$%&|<>"))

_BITS, _ORDER = 8, 5
#: How much text makes a block, which one task scores at a time; a longer text is a block of its own.
BLOCK_BYTES = 32 << 20
_BLOCK_SCHEMA = "block long, docs binary, grams array<long>, counts array<long>"


def gram_keys(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """The n-grams within each text, their bytes read as numbers, and where each text's begin."""
    n = max(0, len(texts.data) - _ORDER + 1)
    grams = np.zeros(n, np.int64)
    for i in range(_ORDER):
        grams <<= _BITS
        grams |= texts.data[i:i + n]
    inside = np.ones(n + _ORDER, bool)
    for i in range(1, _ORDER):  # grams that reach into the next text
        inside[np.maximum(texts.offsets[1:-1] - i, 0)] = False
    inside = inside[:n]
    return grams[inside], np.concatenate([[0], np.cumsum(inside)])[np.minimum(texts.offsets, n)]


def _merge_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    grams, at = np.unique(np.concatenate([part[0] for part in parts]), return_inverse=True)
    return grams, np.bincount(at, np.concatenate([part[1] for part in parts]), len(grams)).astype(np.int64)


def _to_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Blocks of documents with their word statistics, compressed, and the n-grams of each block with their counts."""
    docs: list[pa.RecordBatch] = []
    grams: list[tuple[np.ndarray, np.ndarray]] = []
    size = 0

    def block() -> pa.RecordBatch:
        sink, table = pa.BufferOutputStream(), pa.Table.from_batches(docs).combine_chunks()
        with pa.ipc.new_stream(sink, table.schema, options=pa.ipc.IpcWriteOptions(compression=pa.Codec("zstd", compression_level=9))) as stream:
            stream.write_table(table)
        keys, counts = _merge_counts(grams)
        row = [pa.array([uuid.uuid4().int >> 65]), pa.array([sink.getvalue().to_pybytes()]),
               *(pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), pa.array(x)) for x in (keys, counts))]
        return pa.RecordBatch.from_arrays(row, ["block", "docs", "grams", "counts"])

    for batch in batches:
        for texts in pieces(batch.column("text")):
            own = batch.slice(texts.first, len(texts))
            statistics = text_statistics(texts)
            docs.append(pa.RecordBatch.from_arrays(
                [own.column("doc_id"), own.column("lang"), own.column("text").cast(pa.large_binary()), *map(pa.array, statistics.values())],
                ["doc_id", "lang", "text", *statistics]))
            grams.append(np.unique(gram_keys(texts)[0], return_counts=True))
            size += len(texts.data)
            if size >= BLOCK_BYTES:
                yield block()
                docs, grams, size = [], [], 0
    if docs:
        yield block()


def log_probabilities(counts: DataFrame) -> DataFrame:
    """gram and log_p, the log probability of its last byte after the others, for n-grams with their counts ``n``.

    Modified Kneser-Ney smoothing: shorter grams count the distinct bytes seen before them.
    """
    tables = {_ORDER: counts}
    for order in range(_ORDER - 1, 0, -1):
        shorter = tables[order + 1].groupBy(F.col("gram").bitwiseAND((1 << _BITS * order) - 1).alias("gram")).agg(F.count(F.lit(1)).alias("n"))
        tables[order] = written_table(counts.sparkSession, shorter, "quality-counts")
    rare = reduce(DataFrame.union, [table.where("n <= 4").groupBy(F.lit(order).alias("order"), "n").agg(F.count(F.lit(1)).alias("grams")) for order, table in tables.items()])
    grams_of = {(row["order"], row["n"]): row["grams"] for row in rare.collect()}  # four for each order
    lower = None
    for order in range(1, _ORDER + 1):
        n1, n2, n3, n4 = (grams_of.get((order, n), 1) for n in (1, 2, 3, 4))
        y = n1 / (n1 + 2 * n2)
        discounts = np.clip([1 - 2 * y * n2 / n1, 2 - 3 * y * n3 / n2, 3 - 4 * y * n4 / n3], 0.1, [0.9, 1.8, 2.7])
        off = F.element_at(F.array(*map(F.lit, discounts.tolist())), F.least("n", F.lit(3)).cast("int"))
        context = Window.partitionBy(F.shiftright("gram", _BITS))  # at most 256 rows
        table = tables[order].select("gram", "n", off.alias("off")).select(
            "gram", (F.col("n") - F.col("off")).alias("own"), F.sum("n").over(context).alias("total"), F.sum("off").over(context).alias("left"))
        if lower is None:
            table = table.withColumn("lower_p", F.lit(1 / (1 << _BITS)))
        else:
            table = table.withColumn("lower", F.col("gram").bitwiseAND((1 << _BITS * (order - 1)) - 1)).join(lower, "lower")
        p = (F.col("own") + F.col("left") * F.col("lower_p")) / F.col("total")
        lower = table.select(F.col("gram").alias("lower"), p.alias("lower_p"))
    return lower.select(F.col("lower").alias("gram"), F.log("lower_p").cast("float").alias("log_p"))


def _score_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The documents of each block without their texts, with log_perplexity: the mean negative log
    probability of a byte, 0 for texts shorter than an n-gram."""
    for batch in batches:
        for row in range(batch.num_rows):
            grams, logs = (batch.column(name).slice(row, 1).flatten().to_numpy() for name in ("grams", "logs"))
            order = np.argsort(grams)
            grams, logs = grams[order], logs[order]
            for docs in pa.ipc.open_stream(batch.column("docs")[row].as_buffer()):
                sums = []
                for texts in pieces(docs.column("text")):
                    keys, begins = gram_keys(texts)
                    total = np.concatenate([[0.0], np.cumsum(logs[np.searchsorted(grams, keys)], dtype=np.float64)])
                    sums.append(-(total[begins[1:]] - total[begins[:-1]]) / np.maximum(1, np.diff(begins)))
                names = [name for name in docs.schema.names if name != "text"]
                yield pa.RecordBatch.from_arrays([*map(docs.column, names), pa.array(np.concatenate(sums))], [*names, "log_perplexity"])


def _repeated(keys: np.ndarray, owner: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys occur again within their text, and which of them are not the first there."""
    keys = mix(keys + mix(owner.astype(np.uint64)))
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    again, any_ = np.zeros(len(keys), bool), np.zeros(len(keys), bool)
    again[order[1:][same]] = True
    any_[order[:-1][same]] = True
    return any_ | again, again


def text_statistics(texts: Texts) -> dict[str, np.ndarray]:
    """n_words, word_chars, n_symbols, n_dup_lines and n_repeat_words of each text."""
    def per_text(flags: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        return np.diff(np.concatenate([[0], np.cumsum(flags)])[bounds])

    n, words = len(texts), find_words(texts)
    owner = np.repeat(np.arange(n), np.diff(words.per_text))
    hashes = hash_spans(texts.data, words.starts, words.ends)
    windows = np.flatnonzero(owner[2:] == owner[:-2]) if len(owner) > 2 else np.zeros(0, np.int64)
    shingles = mix(mix(hashes[windows]) + hashes[windows + 1]) + hashes[windows + 2] if len(windows) else np.zeros(0, np.uint64)
    found, repeated = windows[_repeated(shingles, owner[windows])[0]], np.zeros(len(owner), bool)
    for i in range(3):
        repeated[found + i] = True

    breaks = np.flatnonzero(texts.data == 0x0A)
    cuts = np.unique(np.concatenate([breaks + 1, texts.offsets]))
    starts = cuts[:-1]
    ends = cuts[1:] - np.isin(cuts[1:] - 1, breaks, assume_unique=True)
    filled = np.searchsorted(words.starts, ends) > np.searchsorted(words.starts, starts)
    starts, ends = starts[filled], ends[filled]
    line_owner = np.searchsorted(texts.offsets, starts, "right") - 1
    copies = line_owner[_repeated(hash_spans(texts.data, starts, ends), line_owner)[1]]

    solid = np.zeros(len(texts.data) + 1, np.int64)
    np.cumsum((texts.data & 0xC0) != 0x80, out=solid[1:])
    chars = np.concatenate([[0], np.cumsum(solid[words.ends] - solid[words.starts])])[words.per_text]
    return {
        "n_words": np.diff(words.per_text), "word_chars": np.diff(chars),
        "n_symbols": per_text(_MARKS[texts.data], texts.offsets),
        "n_dup_lines": np.bincount(copies, minlength=n), "n_repeat_words": per_text(repeated, words.per_text),
    }


def judge_documents(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """Word statistics, log_perplexity and verdict of each document.

    base_failed: fewer than 50 words, or over half of them in repeated 3-word windows.  kept: not so,
    and log_perplexity within its language's band, which reaches ``BAND_WIDTH`` quartile distances
    beyond the quartiles of the documents that pass the base rules.  Null texts have no words; a null
    language is one of its own.
    """
    texts = docs.select(F.col("doc_id").cast("long"), F.col("lang").cast("string"), "text").transform(small_batches)
    with bucketed_table(spark, texts.mapInArrow(_to_blocks, _BLOCK_SCHEMA), "block", "quality-blocks") as blocks:
        seen = blocks.select("block", F.explode(F.arrays_zip("grams", "counts")).alias("seen")).select("block", "seen.grams", "seen.counts")
        counts = written_table(spark, seen.groupBy(F.col("grams").alias("gram")).agg(F.sum("counts").alias("n")), "quality-counts")
        scored = (blocks.select("block", F.explode("grams").alias("gram")).join(log_probabilities(counts), "gram")
                  .groupBy("block").agg(F.collect_list(F.struct("gram", "log_p")).alias("model")))
        measured = blocks.select("block", "docs").join(scored.hint("merge"), "block", "left").select(
            "docs", F.coalesce("model.gram", F.array().cast("array<long>")).alias("grams"), F.coalesce("model.log_p", F.array().cast("array<float>")).alias("logs"))
        measured = measured.mapInArrow(
            _score_blocks, "doc_id long, lang string, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, log_perplexity double")
        failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
        measured = written_table(spark, measured.withColumn("base_failed", failed), "quality")
    quartiles = F.percentile_approx("log_perplexity", F.array(F.lit(0.25), F.lit(0.75)), F.lit(10_000))
    spread = F.greatest(F.col("q")[1] - F.col("q")[0], F.lit(LEAST_SPREAD)) * BAND_WIDTH
    bands = (measured.filter("not base_failed").groupBy(F.col("lang").alias("_lang")).agg(quartiles.alias("q"))
             .select("_lang", (F.col("q")[0] - spread).alias("least_log_perplexity"), (F.col("q")[1] + spread).alias("most_log_perplexity")))
    inside = F.col("log_perplexity").between(F.col("least_log_perplexity"), F.col("most_log_perplexity"))
    return (measured.join(bands, F.col("lang").eqNullSafe(F.col("_lang")), "left").drop("_lang")
            .withColumn("kept", ~F.col("base_failed") & F.coalesce(inside, F.lit(False))))


def judge_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Statistics and verdict of all documents."""
    return judge_documents(spark, spark.read.parquet(f"{sf_dir}/documents.parquet"))
