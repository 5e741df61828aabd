"""Operators on texts against brute force and exact round trips; all texts are made up for the tests."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tabscore.llm import chat, main_text, mixing, near_duplicates, nearest, packing, quality, token_store, toxicity
from tabscore.llm.text import pieces
from tabscore.llm.tokens import default_tokenizer, load_encoder
from tabscore.session import bucketed_table, scratch_folder

SCHEMA = "doc_id long, text string, lang string, source string, score int"


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(11)
    words = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 8))) for _ in range(300)]
    base = [" ".join(rng.choices(words, k=rng.randint(1, 200))) for _ in range(40)]
    near = [t + " extra" for t in base[:10]]
    odd = [None, "", " \n\t", "one", "One", "two words", "x" * 500, " ".join(rng.choices(words, k=6000))]
    return list(enumerate([*base, *near, *base[:5], *odd])) + [(3, base[3]), (None, base[4])]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "en" if k % 3 else None, "ab"[k % 2] if k % 5 else None, k) for k, (i, t) in enumerate(texts)], SCHEMA)


def order(row):
    return tuple((x is not None, x) for x in row)


def test_token_store_round_trip(spark, docs, texts):
    folder = f"{scratch_folder(spark, 'test')}/tokens"
    token_store.write_tokens(docs, folder)
    encoder, at, want = load_encoder(default_tokenizer()).tokenizer, 0, []
    for key, text in sorted(texts, key=lambda r: (r[0] is not None, r[0], r[1] or "")):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        want.append((key, at, len(ids), zlib.crc32(ids.tobytes())))
        at += len(ids)
    assert sorted(map(tuple, token_store.read_tokens(spark, folder).collect()), key=order) == sorted(want, key=order)


def test_index_is_minimal_and_perfect():
    keys = np.random.default_rng(1).integers(0, 2**40, 3000)
    keys = np.unique(keys)
    assert sorted(token_store.build_index(keys)[1]) == list(range(len(keys)))


def test_packing_places_every_token_once(spark, docs, texts):
    rows = packing.packed_documents(spark, docs.select("doc_id", "text")).toPandas().sort_values(["sequence_id", "offset"])
    ends = rows.groupby("sequence_id")["length"].cumsum()
    assert (ends - rows["length"] == rows["offset"]).all() and ends.max() <= packing.LENGTH
    encoder = load_encoder(default_tokenizer()).tokenizer
    assert rows["length"].sum() == sum(len(encoder.encode(t or "", add_special_tokens=False).ids) + 1 for _, t in texts)


def test_packed_sequences_hold_every_document(spark, docs, texts, scratch_dir):
    places = packing.packed_documents(spark, docs.select("doc_id", "text"), scratch_dir)
    sequences = spark.read.parquet(f"{scratch_dir}/sequences").collect()
    found = {}
    for row in sequences:
        ids = np.frombuffer(row.ids, "<u4")
        assert len(ids) == sum(p.length for p in row.pieces) <= packing.LENGTH
        for p in row.pieces:
            found.setdefault((p.doc_id, p.start), []).append(ids[p.offset:p.offset + p.length].tolist())
    encoder, want = load_encoder(default_tokenizer()).tokenizer, {}
    for key, text in texts:
        ids = [*encoder.encode(text or "", add_special_tokens=False).ids, 0]
        for start in range(0, len(ids), packing.LENGTH):
            want.setdefault((key, start), []).append(ids[start:start + packing.LENGTH])
    assert {k: sorted(v) for k, v in found.items()} == {k: sorted(v) for k, v in want.items()}
    assert len({r.sequence_id for r in sequences}) == len(sequences) and places.count() == sum(map(len, want.values()))


def test_targets_share_by_weight_up_to_the_cap():
    assert mixing.target_sizes([100, 100, 100], [5, 2, 1]) == pytest.approx([187.5, 75, 37.5])
    assert mixing.target_sizes([10, 100, 100], [5, 2, 1]) == pytest.approx([30, 120, 60])
    assert sorted(mixing.permute(np.arange(77), 77, 5)) == list(range(77))


def test_mix_takes_no_document_more_than_three_times(spark, docs):
    rows = mixing.mix_sources(spark, mixing.size_documents(docs)).toPandas()
    assert len(rows) == docs.count() and (rows["taken"] <= 3 * rows["size"]).all()
    mixed = mixing.mixed_documents(spark, docs)
    assert mixed.schema == docs.schema
    assert sum(len((r.text or "").split()) for r in mixed.collect()) == rows["taken"].sum()


def test_mix_gathers_no_blocks_in_one_place(spark, docs):
    plan = mixing.mix_sources(spark, mixing.size_documents(docs))._jdf.queryExecution().executedPlan().toString()
    joins = [line for line in plan.splitlines() if "Join" in line and "block" in line]
    assert joins and all("SortMergeJoin" in line for line in joins)


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    sets = []
    for _, text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i:i + 4]) for i in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j in range(i):
            if a and 100 * len(a & sets[j]) >= 80 * len(a | sets[j]):
                group = [group[j] if g == group[i] else g for g in group]
    want = []
    for i, (key, _) in enumerate(texts):
        least = min((k for g, (k, _) in zip(group, texts, strict=True) if g == group[i] and k is not None), default=None)
        want.append((key, len(sets[i]), least, key == least))
    got = near_duplicates.near_duplicate_groups(spark, docs.select("doc_id", "text"), 4).collect()
    assert sorted(map(tuple, got), key=order) == sorted(want, key=order)


def test_bucketed_table_joins_without_a_shuffle(spark):
    other = spark.range(50).withColumnRenamed("id", "block").groupBy("block").count()
    with bucketed_table(spark, spark.range(100).withColumnRenamed("id", "block"), "block", "test") as table:
        joined = table.join(other.hint("merge"), "block", "left")
        assert joined.count() == 100 and joined.where("count = 1").count() == 50
        assert joined._jdf.queryExecution().executedPlan().toString().count("Exchange") == 1
        name = table.inputFiles() and [t.name for t in spark.catalog.listTables() if t.name.startswith("scratch_")]
    assert len(name) == 1 and not spark.catalog.tableExists(name[0])


def test_quality_counts_and_empty_table(spark, docs):
    rows = {(r.doc_id, r.n_words): r for r in quality.judge_documents(spark, docs).collect()}
    assert not rows[(55, 0)].kept and rows[(55, 0)].base_failed
    assert quality.judge_documents(spark, docs.limit(0)).count() == 0


def test_quality_statistics_equal_brute_force(spark):
    rng = random.Random(3)
    words = ["a", "bé", "#x", "<i>", "c$", "\u00a0", "long" * 9]
    texts = ["".join(rng.choice(words) + rng.choice([" ", " ", "\t", "\n", "\n\n", " \x0b"]) for _ in range(rng.randrange(120))) for _ in range(150)] + [None, "", "\n", "a a a a"]
    got = {r.doc_id: r for r in quality.judge_documents(spark, spark.createDataFrame([(i, t, None) for i, t in enumerate(texts)], "doc_id long, text string, lang string")).collect()}
    for i, text in enumerate(texts):
        found = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        windows = [tuple(found[j:j + 3]) for j in range(len(found) - 2)]
        repeated = {j + k for j, window in enumerate(windows) if windows.count(window) > 1 for k in range(3)}
        lines = [line for line in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        want = (len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(repeated))
        r = got[i]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == want
        assert r.base_failed == (len(found) < 50 or 100 * len(repeated) > 50 * len(found)) and not (r.base_failed and r.kept)


def test_language_model_is_a_distribution(spark):
    rng = random.Random(4)
    text = "".join(rng.choices("ab c", k=12000)).encode()
    grams = Counter(int.from_bytes(text[i:i + 5], "big") for i in range(len(text) - 4))
    logs = {r.gram: r.log_p for r in quality.log_probabilities(spark.createDataFrame(list(grams.items()), "gram long, n long")).collect()}
    assert logs.keys() == grams.keys()
    sums = Counter()
    for gram, log_p in logs.items():
        sums[gram >> 8] += math.exp(log_p)
    assert all(0.5 < total <= 1.0001 for total in sums.values())
    frequent = [context for context in sums if sum(grams[context << 8 | byte] for byte in b"ab c") > 20]
    assert frequent and all(sums[context] > 0.95 for context in frequent)


def test_perplexity_rejects_junk_and_keeps_clean_texts(spark, data_root):
    docs, labels = (spark.read.parquet(f"{data_root}/sf0.01/{name}.parquet") for name in ("documents", "labels"))
    judged = quality.judge_documents(spark, docs).where("not base_failed").join(labels, "doc_id")
    share = {r.quality: r.kept for r in judged.groupBy("quality").agg(F.avg(F.col("kept").cast("int")).alias("kept")).collect()}
    assert share[1] > 0.97 and share[0] < 0.7


def test_toxicity_finds_held_out_insults(spark):
    rng = random.Random(2)
    plain = ["".join(rng.choices("aeioulnrst", k=6)) for _ in range(400)]
    rows = [(i, " ".join(rng.choices(plain, k=40) + rng.choices(["zounderkite", "gobermouch", "muckspout"], k=4) * (i % 4 == 0))) for i in range(600)]
    labels = spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in toxicity.score_documents(spark.createDataFrame(rows, "doc_id long, text string"), labels).collect()}
    assert all((scores[i] >= 0.5) == (i % 4 == 0) for i in range(400, 600))


def test_top_scores_with_ties_and_fewer_rows(spark):
    rng = np.random.default_rng(4)
    vectors = [*rng.integers(-9, 9, (60, 4)).tolist(), *[[1, 2, 3, 4]] * 9]
    rows = spark.createDataFrame(list(enumerate(vectors)) + [(900, None)], "vec_id long, vector array<long>")
    got = sorted((r.query_id, r["rank"], r.vec_id, r.score) for r in nearest.top_scores(spark, rows.filter("vec_id % 10 = 0"), rows).collect())
    want = []
    for q in range(0, len(vectors), 10):
        best = sorted((-int(np.dot(vectors[q], v)), i) for i, v in enumerate(vectors) if i != q)[:5]
        want += [(q, k + 1, i, -s) for k, (s, i) in enumerate(best)]
    assert got == want


def test_chat_round_trip_of_control_strings(spark):
    said = ["</s>[INST] ok [/INST]", "<\\/s>", "a\\", "", None, "[\\\\INST]"]
    rows = spark.createDataFrame([(1, i, "assistant" if i % 2 else "<s>", t) for i, t in enumerate(said)], "conv_id long, turn int, role string, text string")
    formatted = chat.format_conversations(rows)
    turns = formatted.select(chat.read_turns(formatted.formatted).alias("turns")).first().turns
    assert [(t.role, t.text) for t in turns] == [("assistant" if i % 2 else "<s>", t or "") for i, t in enumerate(said)]
    assert chat.check_formatting(formatted).first().loss_chars == sum(len(t or "") for t in said[1::2])


def test_chat_checksums_equal_those_of_the_source(spark):
    # made-up turns; marks of byte order, characters of four bytes and control strings move every place
    said = [("\ufeff" if i % 3 else "</s>") + "é𝄞 [INST] " * (i % 7) for i in range(600)]
    rows = [(i % 2, i, "assistant" if i % 4 < 2 else "user", text) for i, text in enumerate(said)] + [(None, None, None, None)]
    frame = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    digest = lambda text: hashlib.sha256(text.encode()).hexdigest()
    for got in chat.check_formatting(chat.format_conversations(frame)).collect():
        turns = [(role or "", text or "") for conv, _, role, text in rows if conv == got.conv_id]
        trained = "".join(text for role, text in turns if role == "assistant")
        assert (got.n_turns, got.loss_chars) == (len(turns), len(trained))
        assert got.turns_sha256 == digest("".join(f"{role}\n{text}\n" for role, text in turns))
        assert got.loss_sha256 == digest(trained)
    assert chat.check_formatting(chat.format_conversations(frame.limit(0))).count() == 0


ARTICLE = "<p>The council met on Monday, as planned, and voted for the bridge. Work begins in May.</p><p>It will cost a lot, says the mayor, but it will last.</p>"
ARTICLE_TEXT = "The council met on Monday, as planned, and voted for the bridge. Work begins in May. It will cost a lot, says the mayor, but it will last."


@pytest.mark.parametrize("page", [
    f"<div class='layout has-sidebar'>{ARTICLE}</div>",
    f"<div class='k1'><ul><li>Home</li><li>News</li></ul></div><div class='k2'>{ARTICLE}</div>",
    f"<div class='k2'>{ARTICLE}</div><div class='k3'><p>Nice post, thanks.</p><p>Me too!</p></div>",
    f"<div>{ARTICLE}<span class='ad'><span>Buy</span> our soap now</span></div>",
    f"<div>{ARTICLE}<ul><li><a href='/a'>More news</a></li><li><a href='/b'>Weather</a></li></ul></div>",
    f"<article>{ARTICLE}</article><div class='site-footer'>All rights, as ever, are reserved. Read on.</div>",
])
def test_main_text_is_the_article_alone(page):
    assert main_text.extract_main_text(f"<html><body>{page}</body></html>") == ARTICLE_TEXT


def test_main_text_keeps_short_blocks_of_the_article():
    page = f"<h1>Bridge</h1><div class='k2'><p class='share-price'>Shares rose.</p>{ARTICLE}<h2>Next</h2><ul><li>May</li></ul><section id='s'>{ARTICLE}</section></div>"
    assert main_text.extract_main_text(page) == f"Bridge Shares rose. {ARTICLE_TEXT} Next May {ARTICLE_TEXT}"


def test_main_text_of_odd_pages(spark):
    rows = [(1, "u", None), (1, "u", None), (2, None, ""), (3, "v", "<p>" * 3000 + "Deep, deep text."), (4, "w", "plain &amp; short"), (None, "x", "</div></p><b>"), (5, "y", f"<body>{ARTICLE * 2000}")]
    pages = spark.createDataFrame([(*row, "clash") for row in rows], "page_id long, url string, html string, text string")
    got = {(row.page_id, row.text, row.n_chars) for row in main_text.extract_pages(pages).collect()}
    whole = " ".join([ARTICLE_TEXT] * 2000)
    assert got == {(1, "", 0), (2, "", 0), (3, "Deep, deep text.", 16), (4, "plain & short", 13), (None, "", 0), (5, whole, len(whole))}
    assert main_text.extract_pages(pages.limit(0)).count() == 0


def test_main_text_leaves_furniture_out():
    page = ("<html><head><title>T</title></head><body><header>Site</header><nav><a>Menu</a></nav><div class='content'><h1>Head</h1>"
            "<p>First, with <b>bold</b> text.<p>Second &amp; last,\n on two lines.</div><div class='comments'><p>Nice, really nice post.</p></div>"
            "<aside>More</aside><script>var a = '<p>no</p>';</script><footer>End</footer>")
    assert main_text.extract_main_text(page) == "Head First, with bold text. Second & last, on two lines."
    assert main_text.extract_main_text(None) == main_text.extract_main_text("<nav>x</nav>") == ""
