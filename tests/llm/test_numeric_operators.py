"""Language-model scores and nearest neighbours against plain computations."""

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import language_model as L
from barlake.llm import neighbours as N


@pytest.mark.parametrize("frequent", [1_000_000, 12])
def test_scores_use_exact_counts_and_pairs(spark, monkeypatch, frequent):
    monkeypatch.setattr(L, "FREQUENT", frequent)
    rng = random.Random(8)
    nouns = [f"n{i}" for i in range(60)]
    texts = [" ".join(f"{w} After{w}" for w in rng.choices(nouns, k=rng.randint(1, 40))) for _ in range(300)]
    texts += [None, "", " \n", "never seen words", "É é N1", "n1 " * 100_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, Score int")
    rows, names = L.score_texts(docs, training=F.col("doc_id") % 3 != 0)

    def tokens(t):
        return [w.lower() for w in (t or "").encode().split()] + [None]

    counts = Counter(w for i, t in enumerate(texts) if i % 3 for w in tokens(t))
    total, smooth = sum(counts.values()), sum(counts.values()) + len(counts) + 1
    got = {r["doc_id"]: {n: r[c] for n, c in names.items()} for r in rows.collect()}
    for i, t in enumerate(texts):
        seen = tokens(t)
        assert got[i]["n_tokens"] == len(seen) and got[i]["train_tokens"] == total
        assert got[i]["n_known"] == sum(w in counts for w in seen)
        assert got[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / smooth) for w in seen))
    held = [i for i in range(0, 300, 3)]
    assert sum(got[i]["score"] for i in held) > 0.75 * sum(got[i]["base_score"] for i in held)
    empty, _ = L.score_texts(docs.limit(0))
    assert empty.count() == 0


def test_filter_returns_quantised_counts():
    keys = np.arange(1, 40_001, dtype=np.uint64)
    model = L.CountFilter([L.filter_bits(keys * np.uint64(7919), ((keys % 9) ** 2 + 1).astype(np.int64))])
    got, want = model.counts(keys * np.uint64(7919)), (keys % 9) ** 2 + 1.0
    assert (got >= want / 2).all() and (got <= want * 1.5).mean() > 0.97
    assert (model.counts(np.arange(1, 40_001, dtype=np.uint64) * np.uint64(7919) + np.uint64(3)) > 0).mean() < 0.1


def test_all_counts_are_used_at_every_size(spark, monkeypatch):
    rng = random.Random(9)
    texts = [" ".join(f"w{rng.randint(0, 60_000)}" for _ in range(600)) for _ in range(400)]
    docs = spark.createDataFrame([*enumerate(texts), (400, texts[0]), (401, None)], "doc_id long, text string")

    def scores():
        rows, names = L.score_texts(docs, training=F.col("doc_id") < 400)
        return {r["doc_id"]: (r[names["score"]], r[names["base_score"]]) for r in rows.collect()}

    monkeypatch.setattr(L, "PART_TEXT", 100_000)
    monkeypatch.setattr(L, "BUFFER", 50_000)
    whole = scores()
    # Pairs seen once tell a copy of a training text from chance.
    assert whole[400][0] > 0.5 * whole[400][1]
    monkeypatch.setattr(L, "FILTER_BYTES", 1)
    counts, parts = L.count_ngrams(docs)
    assert counts.count() == parts > 9
    assert scores() == whole


def test_neighbours_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr(N, "BLOCK_VECTORS", 50)
    monkeypatch.setattr(N, "BLOCK_QUERIES", 7)
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 8)).astype(np.float32)
    x[100:400] = x[100]
    rows = [(i, v.tolist(), "own") for i, v in enumerate(x)]
    odd = [(2000, None), (2001, [0.0] * 8), (2002, [1.0] * 7 + [None]), (2003, [1.0] * 7 + [math.nan]), (2004, [math.inf] + [1.0] * 7), (None, [1.0] * 8)]
    vectors = spark.createDataFrame([*rows, *rows[:30], *((i, v, "odd") for i, v in odd)], "vec_id long, embedding array<float>, score string")

    def brute(q, k):
        s = (x.astype(float) * x[q].astype(float)).sum(1)
        return [(i, s[i]) for i in sorted((i for i in range(900) if i != q), key=lambda i: (-s[i], i))[:k]]

    asked = vectors.where("vec_id % 20 = 0")
    exact, near = (N.nearest_neighbours(vectors, asked, 10, share=s).collect() for s in (1.0, 0.7))
    by_query = {}
    for r in exact:
        by_query.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert sorted(by_query) == list(range(0, 900, 20))
    for q, got in by_query.items():
        want = brute(q, 10)
        assert [got[i + 1][0] for i in range(10)] == [w[0] for w in want]
        assert [got[i + 1][1] for i in range(10)] == pytest.approx([w[1] for w in want], abs=1e-12)
    found = {(r["query_id"], r["vec_id"]) for r in near}
    assert len(found & {(r["query_id"], r["vec_id"]) for r in exact}) >= 0.9 * len(exact)
    assert N.nearest_neighbours(vectors.limit(0), asked).count() == 0
    assert N.nearest_neighbours(vectors.where("vec_id < 5"), asked).where("query_id = 0").count() == 4
