"""Toxicity scores by weak supervision.

Voters are words and word beginnings that toxic texts use and clean ones don't, found in labelled
texts.  A generative label model estimates from the votes alone how accurate the voters are and how
much they repeat one another, and gives each text a probability.  A linear classifier learns those.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tabscore.llm.text import Texts, find_words, free_name, hash_spans, mix, pieces, small_batches

#: The most labelled texts used for fitting, in the order of a hash of their ids.
FIT_ROWS = 20_000
MAX_VOTERS = 512
#: How many toxic texts, and what share of them, must hold a voter's pattern.
MIN_TOXIC_TEXTS = 4
MIN_TOXIC_SHARE = 0.004
#: How many times as often toxic texts must hold a voter's pattern as clean ones.
MIN_RATIO = 20
#: Beginnings of words, in bytes, that count as patterns; 0 stands for whole words.
PATTERN_BYTES = (0, 4, 5)
_EDGE = np.isin(np.arange(256), list(b".,;:!?\"'()[]{}<>*#$%&|-_"))


def patterns(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words and word beginnings, without case and outer marks, and each one's text."""
    words = find_words(texts)
    owner = np.repeat(np.arange(len(texts)), np.diff(words.per_text))
    starts, ends = words.starts.copy(), words.ends.copy()
    for _ in range(3):
        starts += _EDGE[texts.data[np.minimum(starts, len(texts.data) - 1)]] & (starts < ends) if len(starts) else 0
        ends -= _EDGE[texts.data[np.maximum(ends - 1, 0)]] & (starts < ends) if len(ends) else 0
    filled = starts < ends
    starts, ends, owner = starts[filled], ends[filled], owner[filled]
    out, owners = [], []
    for size in PATTERN_BYTES:
        longer = ends - starts > size
        to = np.minimum(ends, starts + size) if size else ends
        out.append(mix(hash_spans(texts.data, starts[longer], to[longer], fold_case=True) + np.uint64(size)))
        owners.append(owner[longer])
    return np.concatenate(out), np.concatenate(owners)


def votes(texts: Texts, voters: np.ndarray) -> np.ndarray:
    """Which of the sorted ``voters`` each text has."""
    found = np.zeros((len(texts), len(voters)), bool)
    hashes, owner = patterns(texts)
    if len(voters) and len(hashes):
        at = np.minimum(np.searchsorted(voters, hashes), len(voters) - 1)
        hit = voters[at] == hashes
        found[owner[hit], at[hit]] = True
    return found


def label_model(found: np.ndarray, counts: np.ndarray, rounds: int = 50) -> np.ndarray:
    """The probability of being toxic for each combination of votes, from the votes alone, by expectation-maximisation.

    ``counts`` says how many texts have each combination.
    A voter speaks or abstains; only that all abstain speaks for a clean text.
    Voters that agree beyond what the labels explain share one voice: a voter's weight is one over
    the sum of its squared correlations with all voters, itself included, given the label.
    """
    x, silent, n = found.astype(float), ~found.any(axis=1), counts.sum()
    p = np.clip(x.sum(axis=1) / 3, 0.01, 0.95)
    weights = np.ones(x.shape[1])
    for step in range(rounds):
        toxic, clean = p * counts, (1 - p) * counts
        share = np.clip(toxic.sum() / n, 1e-4, 1 - 1e-4)
        hit = (toxic @ x + 0.5) / (toxic.sum() + 1)
        false = (clean @ x + 0.5) / (clean.sum() + 1)
        quiet = (toxic @ silent + 0.5) / (toxic.sum() + 1), (clean @ silent + 0.5) / (clean.sum() + 1)
        logit = np.log(share / (1 - share)) + x @ (weights * np.log(hit / false)) + silent * np.log(quiet[0] / quiet[1])
        p = 1 / (1 + np.exp(-np.clip(logit, -30, 30)))
        if step == rounds // 2:
            rest = x - np.outer(p, hit) - np.outer(1 - p, false)
            rest *= np.sqrt(counts / n)[:, None]
            rest /= np.sqrt(np.einsum("ij,ij->j", rest, rest)) + 1e-9
            weights = 1 / np.maximum(1, ((rest.T @ rest) ** 2).sum(axis=1))
    return p


def _inputs(found: np.ndarray) -> np.ndarray:
    total = found.sum(axis=1, keepdims=True)
    return np.hstack([found, np.log1p(total), total > 0, np.ones_like(total)]).astype(float)


@dataclass
class ToxicityModel:
    voters: np.ndarray
    weights: np.ndarray

    def score(self, texts: Texts) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(_inputs(votes(texts, self.voters)) @ self.weights, -30, 30)))


def _logistic(x: np.ndarray, target: np.ndarray, counts: np.ndarray, ridge: float = 1.0, rounds: int = 25) -> np.ndarray:
    """Logistic regression on probabilities, by Newton's method, each row standing for so many equal ones."""
    weights, penalty = np.zeros(x.shape[1]), ridge * np.eye(x.shape[1])
    penalty[-1, -1] = 1e-6
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        step = np.linalg.solve((x * (counts * (p * (1 - p) + 1e-9))[:, None]).T @ x + penalty, x.T @ (counts * (target - p)) - penalty @ weights)
        weights += np.clip(step, -4, 4)
        if np.abs(step).max() < 1e-6:
            break
    return weights


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fits on at most ``FIT_ROWS`` rows of ``labels`` (doc_id, toxic) and their texts in ``docs``."""
    chosen = (labels.filter("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(FIT_ROWS))
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")

    def mine(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False) > 0
            for texts in pieces(batch.column(0)):
                hashes, owner = patterns(texts)
                order = np.lexsort((owner, hashes))
                hashes, owner = hashes[order], owner[order]
                new = np.ones(len(hashes), bool)
                new[1:] = (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1])
                hashes, bad = hashes[new], toxic[texts.first + owner[new]]
                distinct, which = np.unique(hashes, return_inverse=True)
                n_bad = np.bincount(which, bad, len(distinct)).astype(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(distinct.view(np.int64)), pa.array(n_bad), pa.array(np.bincount(which, minlength=len(distinct)) - n_bad)], ["pattern", "n_toxic", "n_clean"])

    sizes = chosen.agg(F.sum("toxic"), F.count("*")).first()
    n_toxic, n_clean = max(1, sizes[0] or 0), max(1, sizes[1] - (sizes[0] or 0))
    found = (sample.transform(small_batches).mapInArrow(mine, "pattern long, n_toxic long, n_clean long").groupBy("pattern")
             .agg(F.sum("n_toxic").alias("n_toxic"), F.sum("n_clean").alias("n_clean"))
             .filter((F.col("n_toxic") >= max(MIN_TOXIC_TEXTS, MIN_TOXIC_SHARE * n_toxic)) & (F.col("n_toxic") / n_toxic > MIN_RATIO * (F.col("n_clean") + 0.5) / n_clean))
             .orderBy(F.desc(F.col("n_toxic") - F.col("n_clean")), "pattern").limit(MAX_VOTERS).toPandas())
    voters = np.sort(found["pattern"].to_numpy(np.int64).view(np.uint64))

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in pieces(batch.column(0)):
                bits = np.packbits(votes(texts, voters), axis=1)
                yield pa.RecordBatch.from_arrays([pa.array([row.tobytes() for row in bits], pa.binary())], ["votes"])

    # texts with the same votes are one row; most have none
    rows = sample.transform(small_batches).mapInArrow(ask, "votes binary").groupBy("votes").count().orderBy("votes").collect() if len(voters) else []
    if not rows:
        return ToxicityModel(voters[:0], np.array([0.0, 0.0, -5.0]))
    cast = np.unpackbits(np.frombuffer(b"".join(bytes(r.votes) for r in rows), np.uint8).reshape(len(rows), -1), axis=1)[:, :len(voters)].astype(bool)
    counts = np.array([r["count"] for r in rows], float)
    return ToxicityModel(voters, _logistic(_inputs(cast), label_model(cast, counts), counts))


def score_documents(docs: DataFrame, labels: DataFrame, name: str = "toxicity") -> DataFrame:
    """``docs`` with a column ``name``, the toxicity from 0 to 1.

    Whole texts are scored, however long.  Null and empty ones get the score of a text without votes, repeated
    rows the same score each; without toxic labels all scores are near 0.
    """
    model = train(docs, labels)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = [model.score(texts) for texts in pieces(batch.column("text"))]
            yield batch.append_column(name, pa.array(np.concatenate(values) if values else [], pa.float64()))

    return docs.transform(small_batches).mapInArrow(score, docs.select("*", F.lit(0.0).alias(name)).schema)


def in_fold(key: str, folds: int = 5) -> Column:
    """Whether a row belongs to the fold that learning leaves out."""
    return F.crc32(F.col(key).cast("string").cast("binary")) % folds == 0


def score_corpus(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Scores all documents with a model that never sees the labels of the held-out fold."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").filter(~in_fold("doc_id"))
    return score_documents(docs, labels).select(
        "doc_id", F.coalesce(in_fold("doc_id"), F.lit(False)).alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def without_toxic(docs: DataFrame, labels: DataFrame, limit: float = 0.5) -> DataFrame:
    """``docs`` without those that score ``limit`` or more."""
    name = free_name(docs, "toxicity")
    return score_documents(docs, labels, name).filter(F.col(name) < limit).drop(name)
