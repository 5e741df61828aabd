"""The corpus pipeline on texts made up for the tests: what each stage takes out, and that no token of the rest is lost."""

import random

import numpy as np
import pytest

import corpus_pipeline
from tabscore.llm import near_duplicates, toxicity
from tabscore.llm.tokens import default_tokenizer, load_encoder
from tabscore.session import scratch_folders


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    rng, folder = random.Random(4), str(tmp_path_factory.mktemp("tables"))
    words = ["".join(rng.choices("aeioulnrst", k=rng.randint(3, 8))) for _ in range(3000)]
    texts = [" ".join(rng.choices(words, k=rng.randint(60, 160))) for _ in range(300)]
    for i in range(0, 120, 4):
        texts[i] += " zounderkite gobermouch muckspout zounderkite"  # stands for an insult
    texts[201] = texts[200] + " more"
    rows = [(i, t, "en", "ab"[i % 2], len(t), i, -i, 0.5) for i, t in enumerate(texts)] + [(300, None, None, None, None, 0, 0, None), (301, "", "en", "a", 0, 0, 0, None)]
    # the last three columns clash with names that the stages might use
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long, copies long, kept long, toxicity double").write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, 1, int(i < 120 and i % 4 == 0)) for i in range(300)], "doc_id long, quality int, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_pipeline_packs_what_its_stages_keep(spark, tables, scratch_dir):
    before, docs = scratch_folders(), spark.read.parquet(f"{tables}/documents.parquet")
    for i, (name, work) in enumerate(corpus_pipeline.STAGES[:-1]):
        work(spark, docs, tables).write.parquet(f"{scratch_dir}/{i}")
        after = spark.read.parquet(f"{scratch_dir}/{i}")
        assert after.schema == docs.schema, name
        if i == 0:
            assert {r.doc_id for r in docs.select("doc_id").subtract(after.select("doc_id")).collect()} == set(range(0, 120, 4))
        if i == 1:
            assert {r.doc_id for r in docs.select("doc_id").subtract(after.select("doc_id")).collect()} == {201}
        docs = after
    sequences = corpus_pipeline.run(spark, tables, f"{scratch_dir}/out").collect()
    encoder = load_encoder(default_tokenizer()).tokenizer
    want = sorted(x for r in docs.collect() for x in [*encoder.encode(r.text or "", add_special_tokens=False).ids, 0])
    assert sorted(x for r in sequences for x in np.frombuffer(r.ids, "<u4").tolist()) == want
    assert scratch_folders() == before


def test_stages_on_an_empty_table(spark, tables):
    none = spark.read.parquet(f"{tables}/documents.parquet").limit(0)
    assert toxicity.without_toxic(none, spark.read.parquet(f"{tables}/labels.parquet")).count() == 0
    assert near_duplicates.without_near_duplicates(spark, none).count() == 0


def test_mixing_stage_gathers_no_blocks_in_one_place(spark, tables):
    mixed = corpus_pipeline.mix_sources(spark, spark.read.parquet(f"{tables}/documents.parquet"), tables)
    joins = [line for line in mixed._jdf.queryExecution().executedPlan().toString().splitlines() if "Join" in line and "block" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)
