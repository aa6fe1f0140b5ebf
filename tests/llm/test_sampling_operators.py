"""Importance resampling, language identification and hard negatives against plain computations.

All texts and vectors are made up for the tests.
"""

import hashlib
import math
import random
import re
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import language, negatives, queries, resampling

WORD = re.compile(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [crc32(w) % 10_000 for w in words] + [crc32(a + b" " + b) % 10_000 for a, b in zip(words, words[1:])]


def drawn_by_hand(docs, target, percent, least):
    found, wanted = {i: features(t) for i, t in docs}, [features(t)[1] for t in target]
    s, t = (np.bincount(np.concatenate([[0][:0], *fs]).astype(int), minlength=10_000).tolist() for fs in ([f for _, f in found.values()], wanted))
    gain = [math.floor(1000 * math.log((t[k] + 1) * (sum(s) + 10_000) / ((s[k] + 1) * (sum(t) + 10_000)))) for k in range(10_000)]
    rows = {}
    for i, (n, f) in found.items():
        weight = math.floor(sum(gain[k] for k in f) / len(f)) if f else 0
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = n, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32)))
    able = sorted((i for i in rows if rows[i][0] >= least), key=lambda i: (-rows[i][3], i))
    rank = {i: k + 1 for k, i in enumerate(able[: percent * len(able) // 100])}
    return {(i, f, w, score, rank.get(i)) for i, (_, f, w, score) in rows.items()}


def test_benchmark_like_sample_matches_plain_computation(spark, tmp_path):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(200)] + ["É", "ßa", "Über", "9"]
    texts = [", ".join(rng.choices(words[: rng.choice([20, 204])], k=rng.randint(1, 60))) for _ in range(600)]
    texts += [None, "", "!?", texts[0], texts[0], "W1 w2\x7fw3 " * 50_000]
    target = [" ".join(rng.choices(words[:20], k=30)) for _ in range(20)] + [None, ""]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id long, text string, Score int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, t) for i, t in enumerate(target)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = queries.benchmark_like_sample(spark, str(tmp_path))
    assert {t for _, t in got.dtypes} == {"bigint"}
    assert {tuple(r) for r in got.collect()} == drawn_by_hand([*enumerate(texts)], target, 25, 20)
    # Without documents or without a target there is still a defined result.
    empty, names = resampling.resample(docs.limit(0), docs)
    assert empty.count() == 0 and resampling.draw_order(empty, names)[0].count() == 0
    alone, names = resampling.resample(docs.withColumn("doc_id", F.expr("nullif(doc_id, 5)")), docs.limit(0), percent=100, least_words=0)
    assert alone.where(f"NOT {names['drawn']}").collect()[0]["doc_id"] is None and alone.where(names["drawn"]).count() == len(texts) - 1


@pytest.mark.parametrize("sketch", [4096, 8])
def test_cut_is_exact_among_ties_and_with_coarse_sketches(spark, monkeypatch, sketch):
    monkeypatch.setattr(resampling, "SKETCH", sketch)
    rng = random.Random(sketch)
    rows = [(rng.choice([-5, 0, 0, 0, 3, rng.randint(-1000, 1000)]), i) for i in range(3000)]
    table = spark.createDataFrame(rows, "score long, id long").cache()
    order = sorted(rows, key=lambda r: (-r[0], r[1]))
    for wanted in (0, 1, 700, 1500, 2999, 3000):
        assert resampling.find_cut(table, "score", "id", wanted, 3000) == (order[wanted - 1] if wanted else None)


def made_up_language(rng, letters, words=150):
    vocabulary = ["".join(rng.choices(letters, k=rng.randint(2, 7))) for _ in range(words)]
    return lambda k: " ".join(rng.choices(vocabulary, k=k))


def test_held_out_documents_get_their_language(spark, tmp_path):
    rng = random.Random(2)
    # The alphabets overlap, so single letters do not tell the languages apart.
    speak = {"aa": made_up_language(rng, "abcdefgh"), "bb": made_up_language(rng, "abcdefgé"), "cc": made_up_language(rng, "defghijк")}
    truth = [rng.choice(["aa", "aa", "bb", "cc"]) for _ in range(500)]
    rows = [(i, speak[lang](rng.randint(8, 60)).title() + rng.choice([".", " 12!", ""]), lang, 1) for i, lang in enumerate(truth)]
    odd = [None, "", "123 !?", "́", speak["cc"](100_000), "ωψξζ " * 50]
    rows += [(1000 + i, t, None, 1) for i, t in enumerate(odd)] + [(2000, rows[0][1], rows[0][2], 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, Identified int")
    docs.repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    got = {r["doc_id"]: r for r in queries.document_languages(spark, str(tmp_path)).collect()}
    assert all(got[i]["held_out"] == (crc32(str(i).encode()) % 4 == 2) and 0 <= got[i]["score"] <= 1 for i in got)
    held = [i for i in range(500) if got[i]["held_out"]]
    assert len(held) > 80 and sum(got[i]["lang_pred"] == truth[i] for i in held) >= 0.98 * len(held)
    assert [got[1000 + i]["lang_pred"] for i in range(5)] == ["und"] * 4 + ["cc"]
    # A text of unknown letters is nearest to some language, but fits none.
    assert got[1005]["lang_pred"] in speak and not got[1005]["accepted"] and got[1005]["score"] < 0.5
    assert sum(got[i]["accepted"] for i in held) > 0.9 * len(held)
    nothing, name = language.identify_language(docs, training=F.lit(False))
    assert nothing.where(F.col(name)["language"].isNotNull() | (F.col(name)["score"] != 0)).count() == 0
    assert language.identify_language(docs.limit(0))[0].count() == 0


def test_character_chances_add_up(spark):
    rng = random.Random(5)
    speak = made_up_language(rng, "abcd", 30)
    docs = spark.createDataFrame([(i, speak(40), rng.choice("xy")) for i in range(40)], "doc_id long, text string, lang string")
    models = language.fit_languages(docs)
    # After any context, known or not, the chances of all letters, the space and one unseen letter sum to 1.
    for context in ("abca", "ab c", "zzzz", "d"):
        one = -models.cross_entropy([context])[0][0] * len(context)
        chances = [np.exp(-models.cross_entropy([context + c])[0][0] * (len(context) + 1) - one) for c in "abcdq"]
        total = sum(chances)
        space = np.exp(-models.cross_entropy([context + " a"])[0][0] * (len(context) + 2) - one)
        assert (total < 1).all() and (total + space <= 1 + 1e-9).all()


def negatives_by_hand(rows, anchors, positives=5, k=10):
    ids, labels = np.array([r[0] for r in rows]), np.array([r[2] for r in rows])
    whole = np.floor(256 * np.array([r[1] for r in rows], np.float32).astype(float)).astype(np.int64)
    out = set()
    for a in np.flatnonzero(anchors(ids)):
        s = whole @ whole[a]
        order = np.lexsort((ids, -s))
        order = order[order != a]
        own, other = order[labels[order] == labels[a]][:positives], order[labels[order] != labels[a]]
        for p in own:
            inside = other[(30 * s[p] <= 100 * s[other]) & (100 * s[other] <= 90 * s[p])][:k]
            out |= {tuple(map(int, (ids[a], ids[p], rank + 1, ids[n], s[p], s[n]))) for rank, n in enumerate(inside)}
    return out


@pytest.mark.parametrize("block", [100_000, 60])
def test_hard_negatives_match_plain_computation(spark, tmp_path, monkeypatch, block):
    monkeypatch.setattr(negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(negatives, "BLOCK_ANCHORS", max(block // 20, 1))
    rng = np.random.default_rng(6)
    x = rng.normal(size=(900, 6)).astype(np.float32)
    x[200:500] = x[200]
    rows = [(i, v.tolist(), int(rng.choice([1, 1, 1, 2, 3, 9]))) for i, v in enumerate(x)]
    odd = [(2100, None, 1), (2101, [1.0] * 5 + [None], 1), (2200, [math.nan] + [1.0] * 5, 1), (2300, [1.0] * 6, None), (2400, [math.inf] * 6, 2), (2500, [], 1)]
    table = spark.createDataFrame([(*r, "x") for r in rows + odd], "vec_id long, embedding array<float>, label int, score string")
    table.repartition(3).write.parquet(f"{tmp_path}/embeddings.parquet")
    moved = [(i, v, (label + 1) % 10 if i % 7 == 0 else label) for i, v, label in rows]
    got = [tuple(r) for r in queries.hard_negatives(spark, str(tmp_path)).collect()]
    assert len(got) == len(set(got)) and set(got) == negatives_by_hand(moved, lambda ids: ids % 100 == 0)


def test_hard_negatives_are_exact_for_large_components(spark):
    rows = [(i, [float(2**22 + 3 * i), float(i % 5)], i % 2) for i in range(40)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = negatives.mine_negatives(table, F.col("vec_id") == 0, window=(30, 100)).collect()
    whole = {i: (int(256 * v[0]), int(256 * v[1])) for i, v, _ in rows}
    assert got and all(r["negative_score"] == sum(a * b for a, b in zip(whole[0], whole[r["negative_id"]])) for r in got)
    assert negatives.mine_negatives(table.limit(0), F.col("vec_id") == 0).count() == 0
    assert negatives.mine_negatives(table.where("label = 1 OR vec_id = 0"), F.col("vec_id") == 0).count() == 0
