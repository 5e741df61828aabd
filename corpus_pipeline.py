"""Turns a table of raw documents into packed training sequences.

Each stage takes what its predecessor kept and returns documents; the last returns the sequences of tokens.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame, SparkSession

from tabscore.llm import mixing, near_duplicates, packing, repeats, toxicity
from tabscore.session import delete_scratch, new_run_folder, scratch_folder, scratch_folders

Stage = Callable[[SparkSession, DataFrame, str], DataFrame]
_last_stage: list[str] = []


def stage(work: Stage) -> Stage:
    """A stage that first deletes what the one before stored in between.

    A stage's result has to be written before the next stage starts, so nothing reads those tables any more.
    """
    @wraps(work)
    def run_stage(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
        delete_scratch(spark, _last_stage)
        before = set(scratch_folders())
        try:
            return work(spark, docs, sf_dir)
        finally:
            _last_stage[:] = [folder for folder in scratch_folders() if folder not in before]

    return run_stage


@stage
def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet")
    return toxicity.without_toxic(docs, labels.filter(~toxicity.in_fold("doc_id")))


@stage
def remove_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return near_duplicates.without_near_duplicates(spark, docs)


@stage
def remove_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return repeats.without_repeats(docs)


@stage
def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return mixing.mixed_documents(spark, docs)


@stage
def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    return packing.packed_sequences(spark, docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near duplicates", remove_near_duplicates),
    ("repeated passages", remove_repeated_passages),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, out_root: str | None = None) -> DataFrame:
    """All stages over the documents in ``sf_dir``, each stage's result written before the next starts.

    The sequences stay in ``out_root``; what a stage wrote goes as soon as the next one's result is written.
    """
    docs, last = spark.read.parquet(f"{sf_dir}/documents.parquet"), []
    for name, work in STAGES[:-1]:
        result = work(spark, docs, sf_dir)
        folder = scratch_folder(spark, f"pipeline-{name.replace(' ', '-')}")
        result.write.option("compression", "zstd").parquet(f"{folder}/documents")
        delete_scratch(spark, last)
        docs, last = spark.read.parquet(f"{folder}/documents"), [folder]
    folder = f"{out_root or new_run_folder(spark, 'pipeline')}/sequences"
    STAGES[-1][1](spark, docs, sf_dir).write.option("compression", "zstd").parquet(folder)
    delete_scratch(spark, last + _last_stage)
    return spark.read.parquet(folder)
