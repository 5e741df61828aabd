"""Near duplicates by circulant MinHash.

A signature takes two permutations of the hash space: one is applied once, and the other gives every
coordinate by a circular shift of its input.  Texts that share a band of coordinates are compared on
their full shingle sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.components import connected_components
from tabscore.llm.text import Texts, find_words, free_name, hash_spans, mix, pieces, small_batches
from tabscore.session import written_table

SHINGLE_WORDS = 5
MIN_PERCENT = 80
#: Two sets with a similarity of 0.8 share a band of 4 but for a chance of 5 in 10^8.
BANDS, ROWS = 32, 4
_HASH_BITS = 48
#: Equal bytes in the signatures of texts that are worth comparing: five standard deviations below
#: what a similarity of 0.8 gives.
MIN_EQUAL = 80
#: Texts of one band that a task compares with one another.
BLOCK_TEXTS = 2_000


def shingle_sets(texts: Texts, words_each: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """Each text's distinct shingle hashes in order, end to end, and where each text's begin."""
    words = find_words(texts)
    hashes = hash_spans(texts.data, words.starts, words.ends, fold_case=True)
    counts = np.diff(words.per_text)
    owner = np.repeat(np.arange(len(texts)), counts)
    left = words.per_text[1:][owner] - np.arange(len(owner)) if len(owner) else owner
    first = (left >= words_each) | ((left == counts[owner]) & (left < words_each))
    value, padded = np.zeros(len(owner), np.uint64), np.concatenate([hashes, np.zeros(words_each, np.uint64)])
    for i in range(words_each):
        value = mix(value + np.where(left > i, padded[i:i + len(owner)], np.uint64(i)))
    keys = (owner[first].astype(np.uint64) << np.uint64(_HASH_BITS)) | (value[first] >> np.uint64(64 - _HASH_BITS))
    keys = np.sort(keys)
    keys = keys[np.concatenate([[True], keys[1:] != keys[:-1]])] if len(keys) else keys
    begins = np.searchsorted(keys, np.arange(len(texts) + 1, dtype=np.uint64) << np.uint64(_HASH_BITS)) if len(texts) < 1 << 16 else np.append(
        np.searchsorted(keys, np.arange(len(texts), dtype=np.uint64) << np.uint64(_HASH_BITS)), len(keys))
    return keys & np.uint64((1 << _HASH_BITS) - 1), begins


def _permute(values: np.ndarray, a: int, b: int) -> np.ndarray:
    """A permutation of the 32-bit numbers."""
    values = (values ^ (values >> np.uint32(16))) * np.uint32(a)
    values = (values ^ (values >> np.uint32(13))) * np.uint32(b)
    return values ^ (values >> np.uint32(16))


def signatures(sets: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """``BANDS`` keys and the last byte of every coordinate for each of the sets, none of which is empty."""
    start = _permute((sets ^ (sets >> np.uint64(32))).astype(np.uint32), 0x85EBCA6B, 0xC2B2AE35)
    keys, last = np.empty((len(begins), BANDS), np.uint64), np.empty((len(begins), BANDS * ROWS), np.uint8)
    for band in range(BANDS):
        key = np.full(len(begins), band, np.uint64)
        for shift in range(band * ROWS, (band + 1) * ROWS):
            least = np.minimum.reduceat(_permute(start + np.uint32(shift), 0x7FEB352D, 0x846CA68B), begins)
            key, last[:, shift] = mix(key + least), least & np.uint32(255)
        keys[:, band] = key
    return keys, last


def _set_keys(sets: np.ndarray, begins: np.ndarray) -> list[bytes]:
    """128 bits that tell sets apart."""
    halves = [np.add.reduceat(mix(sets + np.uint64(salt)), begins) for salt in (1 << 50, 1 << 51)]
    return [row.tobytes() for row in np.stack(halves, axis=1)]


def _sketch(docs: DataFrame, words_each: int) -> DataFrame:
    """doc_id, n_shingles, set_key, bands and signature of each row; the last three are null for empty sets."""
    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(1)):
                sets, begins = shingle_sets(texts, words_each)
                sizes = np.diff(begins)
                full = np.flatnonzero(sizes)
                place = np.full(len(texts), -1)
                place[full] = np.arange(len(full))
                at = pa.array(place, mask=place < 0)
                keys = pa.array(_set_keys(sets, begins[full]) if len(full) else [], pa.binary())
                bands, last = signatures(sets, begins[full]) if len(full) else (np.zeros(0, np.uint64), [])
                bands, last = pa.array(bands.view(np.int64).ravel()), pa.array([row.tobytes() for row in last], pa.binary())
                lists = pa.ListArray.from_arrays(pa.array(np.arange(len(full) + 1, dtype=np.int32) * BANDS), bands)
                yield pa.RecordBatch.from_arrays([batch.column(0).slice(texts.first, len(texts)), pa.array(sizes), keys.take(at), lists.take(at), last.take(at)], ["doc_id", "n_shingles", "set_key", "bands", "signature"])

    return docs.select(F.col("doc_id").cast("long"), "text").transform(small_batches).mapInArrow(sketch, "doc_id long, n_shingles long, set_key binary, bands array<long>, signature binary")


def _sets_of(spark: SparkSession, docs: DataFrame, classes: DataFrame, keys: DataFrame, words_each: int) -> DataFrame:
    """set_key and shingles (binary) of the sets in ``keys``, read from one text of each."""
    wanted = written_table(spark, classes.join(keys, "set_key", "left_semi").select(F.col("doc_id").alias("_wanted")).distinct(), "near_duplicates")

    def read_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(0)):
                sets, begins = shingle_sets(texts, words_each)
                begins = np.append(begins[:-1][np.diff(begins) > 0], len(sets))
                if len(begins) > 1:
                    rows = [sets[a:b].tobytes() for a, b in zip(begins[:-1].tolist(), begins[1:].tolist(), strict=True)]
                    yield pa.RecordBatch.from_arrays([pa.array(_set_keys(sets, begins[:-1]), pa.binary()), pa.array(rows, pa.binary())], ["set_key", "shingles"])

    return written_table(spark, docs.join(wanted, F.col("doc_id").eqNullSafe(F.col("_wanted")), "left_semi").select("text")
                         .transform(small_batches).mapInArrow(read_sets, "set_key binary, shingles binary").dropDuplicates(["set_key"]), "near_duplicates")


def _linked(spark: SparkSession, docs: DataFrame, classes: DataFrame, pairs: DataFrame, words_each: int) -> DataFrame:
    """Those of ``pairs`` (low, high: set keys) whose full sets are similar enough."""
    pairs = written_table(spark, pairs, "near_duplicates")
    sets = _sets_of(spark, docs, classes, pairs.select(F.explode(F.array("low", "high")).alias("set_key")).distinct(), words_each)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good = []
            for a, b in zip(batch.column(2), batch.column(3), strict=True):
                a, b = np.frombuffer(a.as_buffer(), np.uint64), np.frombuffer(b.as_buffer(), np.uint64)
                both = np.sort(np.concatenate([a, b]))
                common = int((both[1:] == both[:-1]).sum())
                good.append(100 * common >= MIN_PERCENT * (len(both) - common))
            yield batch.select([0, 1]).filter(pa.array(good, pa.bool_()))

    low, high = (sets.select(F.col("set_key").alias(x), F.col("shingles").alias(f"{x}_set")) for x in ("low", "high"))
    return (pairs.join(high, "high").join(low, "low").select("low", "high", "low_set", "high_set")
            .transform(small_batches).mapInArrow(compare, "low binary, high binary"))


def _join_apart(group: pd.DataFrame) -> pd.DataFrame:
    """Links that join different components among texts that share a band, none of them needless.

    The rows lie in one block or two; those of one block are compared only where they are alone.  A
    pair that shares an earlier band is left to that one.
    """
    last = np.frombuffer(b"".join(group["signature"]), np.uint8).reshape(len(group), -1)
    bands, band = np.stack(group["bands"].to_numpy()), int(group["band"].iloc[0])
    sets = [np.frombuffer(x, np.uint64) for x in group["shingles"]]
    keys, block, size = group["set_key"].to_numpy(), group["block"].to_numpy(), np.array([len(x) for x in sets])
    component, two = np.unique(group["component"].to_numpy(), return_inverse=True)[1], len(np.unique(block)) > 1
    links = []
    for i in range(len(group) - 1):
        near = i + 1 + np.flatnonzero(component[i + 1:] != component[i])
        near = near[100 * np.minimum(size[near], size[i]) >= MIN_PERCENT * np.maximum(size[near], size[i])]
        near = near[block[near] != block[i]] if two else near
        near = near[~(bands[near, :band] == bands[i, :band]).any(axis=1)]
        near = near[(last[near] == last[i]).sum(axis=1) >= MIN_EQUAL]
        if len(near):
            others = np.concatenate([sets[j] for j in near])
            hits = sets[i][np.minimum(np.searchsorted(sets[i], others), size[i] - 1)] == others
            common = np.add.reduceat(hits.astype(np.int64), np.cumsum(size[near]) - size[near])
            for j in near[100 * common >= MIN_PERCENT * (size[near] + size[i] - common)].tolist():
                if component[j] != component[i]:
                    component[component == component[j]] = component[i]
                    links.append((keys[i], keys[j]))
    return pd.DataFrame(links, columns=["low", "high"])


def _links_across(spark: SparkSession, docs: DataFrame, classes: DataFrame, shared: DataFrame, found: DataFrame, words_each: int) -> DataFrame:
    """Further links between texts that share a band but have no chain in ``found`` so far."""
    placed = shared.join(found, F.col("set_key") == F.col("node"), "left").withColumn("component", F.coalesce("component", "set_key"))
    apart = (placed.groupBy("band", "key").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b")
             .select("band", "key"))
    placed = written_table(spark, placed.join(apart, ["band", "key"]).select("band", "key", "set_key", "component", "n"), "near_duplicates")
    sets = _sets_of(spark, docs, classes, placed.select("set_key").distinct(), words_each).join(classes.select("set_key", "bands", "signature"), "set_key")
    # each block of a band's texts meets every other and itself
    blocks = F.ceil(2 * F.col("n") / BLOCK_TEXTS).cast("int")
    dealt = placed.withColumn("block", F.pmod(F.xxhash64("set_key"), blocks).cast("int")).withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
    return (dealt.join(sets, "set_key").withColumns({"a": F.least("block", "other"), "b": F.greatest("block", "other")})
            .groupBy("band", "key", "a", "b").applyInPandas(_join_apart, "low binary, high binary").distinct())


def near_duplicate_groups(spark: SparkSession, docs: DataFrame, words_each: int = SHINGLE_WORDS) -> DataFrame:
    """doc_id, n_shingles, component_id and kept of each row of ``docs`` (doc_id, text).

    Links join texts whose sets of ``words_each``-word shingles, without case, have at least 80% in common; a
    shorter text is one shingle, and texts without words link with nothing.  component_id is the least
    doc_id reachable, and that document is kept.  Equal sets count as one text all along.  In each band
    all texts are first compared with one of them; then those that no chain of links joins yet.
    """
    sketches = written_table(spark, _sketch(docs, words_each), "near_duplicates")
    classes = written_table(spark, sketches.filter("n_shingles > 0").groupBy("set_key").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("bands").alias("bands"), F.first("signature").alias("signature")), "near_duplicates")
    entries = classes.select("set_key", "n_shingles", F.posexplode("bands").alias("band", "key"))
    heads = entries.groupBy("key").agg(F.min("set_key").alias("low"), F.count("*").alias("n")).filter("n > 1")
    shared = written_table(spark, entries.join(heads, "key"), "near_duplicates")
    pairs = shared.filter("set_key != low").select("low", F.col("set_key").alias("high")).distinct()
    links = written_table(spark, _linked(spark, docs, classes, pairs, words_each), "near_duplicates")
    found = written_table(spark, connected_components(spark, links), "near_duplicates")
    more = written_table(spark, _links_across(spark, docs, classes, shared.filter("n > 2"), found, words_each), "near_duplicates")  # two have been compared
    if not more.isEmpty():
        found = connected_components(spark, links.union(more))

    members = classes.select("set_key", "doc_id").join(found, F.col("set_key") == F.col("node"), "left").select("set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    least = members.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = members.join(least, "component").select("set_key", "component_id")
    out = sketches.drop("bands", "signature").join(named, "set_key", "left")
    own = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(F.col("doc_id"))
    return out.select("doc_id", "n_shingles", own.alias("component_id"), F.col("doc_id").eqNullSafe(own).alias("kept"))


def near_duplicate_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate groups of all documents by shingles of four words."""
    return near_duplicate_groups(spark, spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text"), 4)


def without_near_duplicates(spark: SparkSession, docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, and one of rows that are the same."""
    key, copies = free_name(docs, "kept"), free_name(docs, "copies")
    kept = (near_duplicate_groups(spark, docs.select("doc_id", "text")).filter("kept")
            .groupBy(F.col("doc_id").alias(key)).agg(F.count("*").alias(copies)))
    kept = written_table(spark, kept, "near_duplicates")
    rows = docs.join(kept, F.col("doc_id").eqNullSafe(F.col(key)))
    if kept.filter(F.col(copies) > 1).isEmpty():
        return rows.drop(key, copies)
    once, again = (rows.filter(some).drop(key, copies) for some in (F.col(copies) == 1, F.col(copies) > 1))
    return once.union(again.dropDuplicates(["doc_id", "text"]))
