"""Clusters, hard negatives and balanced packing against brute force; all vectors and texts are made up for the tests."""

import hashlib
import random
import zlib
from itertools import pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tabscore.llm import balanced_packing, centroids, hard_negatives
from tabscore.llm.tokens import default_tokenizer, load_encoder
from tabscore.llm.vectors import LONGEST, matrix, whole_vectors

ODD = [None, [], [1.0, None, 0.0], [1.0, float("nan"), 0.0], [float("-inf"), 0.0, 0.0], [1e300, 0.0, 0.0], [1.0, 2.0]]


def vector_rows(spark, vectors, first=0):
    rows = [(first + i, i % 3, v, "x") for i, v in enumerate(vectors)]
    return spark.createDataFrame(rows, "vec_id long, label int, vector array<double>, cluster string")


def test_whole_vectors_leave_out_what_is_no_vector(spark):
    rows = vector_rows(spark, [*ODD, [-0.001, 0.5, 2.0]])
    assert {r.vec_id: matrix([r.vector]).tolist() for r in whole_vectors(rows, 1000).collect()} == {1: [[]], 6: [[1000, 2000]], 7: [[-1, 500, 2000]]}
    assert [r.vec_id for r in whole_vectors(rows, 1000, 3).collect()] == [7]


@pytest.mark.parametrize("k,width", [(1, 1), (5, 3), (60, 8)])
def test_search_by_mean_and_deviation_finds_the_nearest(k, width):
    rng = np.random.default_rng(k)
    for size in (3, 1000, int(np.sqrt(LONGEST / width) / 2)):
        x, c = rng.integers(-size, size, (300, width)), rng.integers(-size, size, (k, width))
        c[-1] = c[0]  # a tie for all that are nearest to it
        distances = ((x[:, None].astype(object) - c[None]) ** 2).sum(axis=2)
        number, distance = centroids.nearest_centroids(x, c)
        assert number.tolist() == [row.tolist().index(min(row)) for row in distances]
        assert distance.tolist() == distances.min(axis=1).tolist()


def test_clusters_match_plain_k_means(spark):
    rng = np.random.default_rng(5)
    vectors = rng.normal(size=(90, 3)).round(2).tolist()
    vectors += vectors[:5] * 4
    got = {r.vec_id: r for r in centroids.cluster_vectors(spark, vector_rows(spark, ODD, 1000).union(vector_rows(spark, vectors)), k=6, rounds=4, scale=100, width=3).collect()}
    x = np.floor(np.array(vectors) * 100).astype(int)
    c = x[sorted(range(len(x)), key=lambda i: hashlib.sha256(f"3:{i}".encode()).hexdigest())[:6]]
    for step in range(5):
        distances = ((x[:, None] - c) ** 2).sum(axis=2)
        which = distances.argmin(axis=1)
        if step < 4:
            c = np.array([x[which == i].sum(axis=0) // (which == i).sum() if (which == i).any() else c[i] for i in range(6)])
    least = distances.min(axis=1)
    assert sorted(got) == list(range(len(x)))
    for i, row in got.items():
        digest = hashlib.sha256(",".join(map(str, c[which[i]])).encode()).hexdigest()
        assert tuple(row) == (i, which[i], least[i], least[which == which[i]].sum(), least.sum(), digest)


def test_clusters_of_few_or_no_vectors(spark):
    assert centroids.cluster_vectors(spark, vector_rows(spark, ODD), width=3).count() == 0
    few = centroids.cluster_vectors(spark, vector_rows(spark, [[1.0], [1.0], [3.0]]), width=1).collect()
    assert [r.inertia for r in few] == [0, 0, 0]


def expected_negatives(rows, step):
    out = []
    for a, label, x in rows[::step]:
        scored = sorted((-int(np.dot(x, y)), i, other) for i, other, y in rows if i != a)
        for s, p in [(-s, i) for s, i, other in scored if other == label][:5]:
            fitting = [(i, -n) for n, i, other in scored if other != label and 50 * s <= -100 * n <= 95 * s]
            out += [(a, p, rank + 1, i, s, n) for rank, (i, n) in enumerate(fitting[:3])]
    return sorted(out)


def test_hard_negatives_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "ROWS_AT_ONCE", 16)
    monkeypatch.setattr(hard_negatives, "ANCHORS_AT_ONCE", 10)
    rng = np.random.default_rng(8)
    middles = rng.normal(size=(6, 5))
    vectors = [(middles[i % 6] * rng.uniform(0.5, 2) + rng.normal(size=5) * 0.2).round(2).tolist() for i in range(240)]
    vectors += [[0.0] * 5] * 9 + vectors[:1] * 12
    rows = vector_rows(spark, vectors)
    odd = vector_rows(spark, [v for v in ODD if v is None or len(v) == 3], 1000)
    no_label = rows.limit(5).withColumns({"vec_id": F.col("vec_id") + 5000, "label": F.lit(None).cast("int")})
    got = hard_negatives.mine_hard_negatives(spark, rows.union(rows.limit(40)).union(odd).union(no_label), F.col("vec_id") % 4 == 0)
    whole = [(i, i % 3, np.floor(np.array(v) * 256).astype(int)) for i, v in enumerate(vectors)]
    want = expected_negatives(whole, 4)
    assert len(want) > 300 and sorted(map(tuple, got.collect())) == want


def test_hard_negatives_without_anchors_or_positives(spark):
    rows = vector_rows(spark, [[1.0, 0.0], [0.9, 0.0], [0.8, 0.1]])
    assert hard_negatives.mine_hard_negatives(spark, rows.limit(0), F.col("vec_id") % 5 == 0).count() == 0
    assert hard_negatives.mine_hard_negatives(spark, rows, F.col("vec_id") == 77).count() == 0
    assert hard_negatives.mine_hard_negatives(spark, rows, F.col("vec_id") == 0).count() == 0


def test_division_is_nearly_equal():
    rng = random.Random(3)
    sizes = [rng.randint(1, 900) for _ in range(400)]
    windows = balanced_packing.divide(sizes, 20)
    sums = [sum(sizes[i] for i in w) for w in windows]
    assert sorted(i for w in windows for i in w) == list(range(400)) and max(sums) - min(sums) <= 30
    assert sorted(map(len, balanced_packing.divide([5, 4], 4))) == [0, 0, 1, 1] and balanced_packing.divide([], 2) == [[], []]


def test_balanced_sequences_hold_every_token_without_padding(spark, scratch_dir):
    rng = random.Random(6)
    texts = [None, "", " \n", "one", "word " * 700, *[" ".join(rng.choices(["abc", "de", "fgh!"], k=rng.randint(1, 90))) for _ in range(300)]]
    texts += texts[-3:]
    docs = spark.createDataFrame([(i if i != 9 else None, t, 0) for i, t in enumerate(texts)], "doc_id long, text string, start int").coalesce(2)
    folder = f"{scratch_dir}/sequences"
    balanced_packing.balanced_sequences(docs, length=128).write.parquet(folder)
    sequences = spark.read.parquet(folder)
    sizes = [len(r.ids) // 4 for r in sequences.collect()]
    assert max(sizes) == 128 and all(n & (n - 1) == 0 for n in sizes) and sum(n < 128 for n in sizes) <= 14
    encoder, places = load_encoder(default_tokenizer()).tokenizer, {}
    rows = balanced_packing.piece_places(sequences).collect()
    for r in rows:
        places.setdefault(r.doc_id, []).append(r)
    for i, text in enumerate(texts):
        ids = np.array([*encoder.encode(text or "", add_special_tokens=False).ids, 2], "<u4")
        mine = sorted(places[i if i != 9 else None], key=lambda r: r.start)
        assert sum(r.length for r in mine) == len(ids) and mine[0].start == 0
        assert all(a.start + a.length == b.start for a, b in pairwise(mine))
        assert all(r.doc_tokens == len(ids) and r.ids_crc32 == zlib.crc32(ids[r.start:r.start + r.length].tobytes()) for r in mine)
    rows.sort(key=lambda r: (r.sequence_id, r.offset))
    assert all(b.offset == (a.offset + a.length if a.sequence_id == b.sequence_id else 0) for a, b in pairwise(rows))
    assert balanced_packing.balanced_sequences(docs.limit(0)).count() == 0
