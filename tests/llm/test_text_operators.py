"""Decontamination, mixing, line deduplication and quality scores on small invented tables."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from barlake.llm import decontamination as D
from barlake.llm import linededup as L
from barlake.llm import mixing as M
from barlake.llm import quality as Q

DOCS = "doc_id long, text string, source string, Size string, taken int"
WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def frame(spark, rows):
    return spark.createDataFrame([(i, t, s, "own", 0) for i, t, s in rows], DOCS)


def fold(text):
    return "".join(c.lower() if c.isascii() else c for c in text or "")


def plain_hits(text, items, n):
    found, hit, names = WORD.findall(fold(text)), set(), set()
    for item, passage in items:
        w = WORD.findall(fold(passage))
        size = min(n, len(w))
        for k in range(len(w) - size + 1) if w else ():
            for i in range(len(found) - size + 1):
                if found[i : i + size] == w[k : k + size]:
                    hit |= set(range(i, i + size))
                    names.add(item)
    return len(found), len(hit), sorted(names)


@pytest.mark.parametrize("block", [200_000, 40])
def test_contamination_matches_plain_search(spark, block):
    rng = random.Random(3)
    vocabulary = ["ab", "Cd", "é", "x1", "İ", "the", "zz"]

    def text(n):
        return "".join(rng.choice(vocabulary) + rng.choice([" ", "-", "\n", "\x7f", "  "]) for _ in range(n))

    items = [("b", text(9)), ("a", text(12)), ("10", text(3)), ("9", ""), ("8", None), ("a", text(7))]
    rows = [(i, text(rng.randint(0, 30)) + (rng.choice(items)[1] or "") + text(3), "s") for i in range(150)]
    rows += [(None, None, None), (1, "", "s"), (1, "", "s"), (2, "pad " * 300_000 + items[0][1], "s")]
    benchmark = spark.createDataFrame(items, "item_id string, text string")
    found, name = D.find_contamination(frame(spark, rows), benchmark, window=5, block=block)
    got = Counter((r["doc_id"], r[name]["n_words"], r[name]["n_hit"], *r[name]["items"]) for r in found.collect())
    want = [(i, *plain_hits(t, items, 5)) for i, t, _ in rows[:-1]]
    assert got - Counter({x: 1 for x in got if x[1] > 10_000}) == Counter((i, n, h, *names) for i, n, h, names in want)
    assert any(x[0] == 2 and x[1] > 300_000 and "b" in x for x in got)


def test_decontamination_removes_documents_or_spans(spark):
    passage = "one two three four five six seven eight nine ten eleven twelve thirteen"
    rows = [(1, f"Début, {passage.upper()}! end", "s"), (2, "clean text", "s"), (3, None, None), (4, "pad " * 300 + passage, "s")]
    docs, benchmark = frame(spark, rows), spark.createDataFrame([(1, passage)], "item_id int, text string")
    assert {r["doc_id"] for r in D.decontaminate(docs, benchmark).collect()} == {2, 3, 4}
    cut = {r["doc_id"]: r["text"] for r in D.decontaminate(docs, benchmark, "spans").collect()}
    assert cut == {1: "Début, ! end", 2: "clean text", 3: None, 4: "pad " * 300}
    assert D.decontaminate(docs.limit(0), benchmark.limit(0)).count() == 0


def plain_targets(sizes):
    order = sorted((s for s in sizes if s is not None), key=lambda s: [ord(c) for c in s]) + [None] * (None in sizes)
    weight = {s: (5, 2, 1)[i % 3] for i, s in enumerate(order)}
    target, left, free = {}, 1.5 * sum(sizes.values()), set(order)
    while free:
        total = sum(weight[s] for s in free)
        over = {s for s in free if left * weight[s] / total > 2 * sizes[s]}
        if not over:
            return target | {s: left * weight[s] / total for s in free}
        target |= {s: 2.0 * sizes[s] for s in over}
        left -= sum(2 * sizes[s] for s in over)
        free -= over
    return target


def test_mix_takes_the_target_of_each_source(spark):
    rng = random.Random(5)
    rows = [(i, "w " * rng.randint(0, 40), rng.choice(["a", "a", "a", "B", "é", "z", "𐀀", "￿", None])) for i in range(600)]
    rows += [(None, None, "a"), (None, "x y z", "only null key"), (5, "a b", "z"), (5, "a b", "z"), (900, "", "empty")]
    docs = frame(spark, rows)
    mixed, names = M.mix_sources(docs)
    assert mixed.columns[:5] == docs.columns
    out = [{n: r[c] for n, c in names.items()} | {"source": r["source"]} for r in mixed.collect()]
    sizes, taken = Counter(), Counter()
    for _, t, s in rows:
        sizes[s] += len((t or "").split())
    for r in out:
        assert 0 <= r["taken"] <= 2 * r["size"] and r["source_size"] == sizes[r["source"]]
        taken[r["source"]] += r["taken"]
    targets = plain_targets(sizes)
    for r in out:
        assert r["target"] == pytest.approx(targets[r["source"]])
    for s in sizes:
        assert abs(taken[s] - targets[s]) <= 2
    again = M.mix_sources(docs.repartition(5))[0]
    assert Counter(map(str, again.collect())) == Counter(map(str, mixed.collect()))
    words = M.mixture(docs).groupBy("source").agg(F.sum(M.word_count("text")).alias("n")).collect()
    assert {r["source"]: r["n"] for r in words} == {s: n for s, n in taken.items() if n}
    assert M.mixture(docs.limit(0)).count() == 0


def test_repeated_chunks_go_and_the_first_stays(spark):
    rng = random.Random(2)

    def lines(n):
        return [" ".join(rng.choices("abcdefghij", k=8)) for _ in range(n)]

    passage = lines(40)
    rows = [(i, "\n".join(lines(i % 5) + passage + lines(3)), "s") for i in range(1, 8)]
    copy = "\n".join(lines(6))
    rows += [(20, copy, "s"), (21, copy, "s"), (21, copy, "s"), (22, None, "s"), (23, "", "s"), (24, "\n\n\n\n", "s"), (25, "\n\n\n\n", "s")]
    rows += [(26, "one line", "s"), (27, "one line", "s"), (28, "\n".join(lines(20_000)), "s"), (None, "null key\nx", "s")]
    docs = frame(spark, rows)
    out, names = L.dedup_lines(docs)
    got = [(r["doc_id"], r["text"], r[names["n_removed"]], r[names["n_lines"]]) for r in out.collect()]
    assert len(got) == len(rows)
    by_id = {r[0]: r for r in got}
    before = {i: t for i, t, _ in rows}
    for i in (1, 20, 22, 23, 24, 25, 26, 27, 28, None):
        assert by_id[i][1] == before[i] and by_id[i][2] == 0
    assert [r[1:3] for r in got if r[0] == 21] == [("", 6)] * 2
    for i in range(2, 8):
        kept = by_id[i][1].split("\n")
        assert by_id[i][2] >= 25 and len(kept) == by_id[i][3] - by_id[i][2]
        assert set(before[i].split("\n")) - set(kept) <= set(passage)
    assert L.dedup_lines(docs.limit(0))[0].count() == 0


def test_short_passages_go_whole(spark):
    rng = random.Random(6)
    fresh = (f"line {i}" for i in range(100_000))
    passages = [[next(fresh) for _ in range(rng.choice([2, 2, 3, 4, 7, 12]))] for _ in range(60)]
    texts = []
    for _ in range(300):
        lines = [next(fresh) for _ in range(rng.randint(0, 3))]
        for p in rng.choices(passages, k=rng.randint(0, 3)):
            begin = rng.randint(0, len(p) - 2)
            lines += p[begin : rng.randint(begin + 2, len(p))] + rng.choice([[], [""], [next(fresh)]])
        texts.append(lines or [""])
    seen, want = set(), {}
    for i, lines in enumerate(texts):
        drop = set()
        for k, pair in enumerate(zip(lines, lines[1:])):
            if pair in seen and any(pair):
                drop |= {k, k + 1}
            seen.add(pair)
        want[i] = ("\n".join(x for k, x in enumerate(lines) if k not in drop), len(drop))
    out, names = L.dedup_lines(frame(spark, [(i, "\n".join(x), "s") for i, x in enumerate(texts)]))
    assert {r["doc_id"]: (r["text"], r[names["n_removed"]]) for r in out.collect()} == want


def test_repeated_passages_are_compared_without_storing_texts(spark, monkeypatch):
    kept, store = {}, L.stored
    monkeypatch.setattr(L, "stored", lambda df, name: kept.setdefault(name, store(df, name)))
    passage = [f"line {i}" for i in range(9)]
    out, names = L.dedup_lines(frame(spark, [(i, "\n".join([f"own {i}", *passage]), "s") for i in range(3)]))
    assert {r["doc_id"]: r[names["n_removed"]] for r in out.collect()} == {0: 0, 1: 9, 2: 9}
    assert "repeated-chunks" in kept and not [n for n, df in kept.items() if "string" in df.schema.simpleString()]


def test_quality_is_learnt_from_good_and_unlabelled_texts(spark):
    rng = random.Random(4)
    good = [(i, " ".join(rng.choice(["apple", "river", "stone", "walks", "over,", "the"]) for _ in range(rng.randint(20, 200))) + ".", "s") for i in range(400)]
    bad = [(i, " ".join(["BUY!!"] * rng.randint(5, 60) + ["now$$$"]), "s") for i in range(400, 500)]
    docs = frame(spark, [*good, *bad, (None, None, None), (900, "", "s")])
    labels = spark.createDataFrame([(i, int(i < 400)) for i in range(0, 500, 3)], "doc_id long, quality int")
    rows, name = Q.classify_quality(docs, labels, training=F.col("doc_id") % 2 == 0)
    scores = {r["doc_id"]: r[name] for r in rows.collect()}
    assert all(0 <= x <= 1 for x in scores.values()) and scores[None] == scores[900]
    held = [i for i in scores if i is not None and i < 500 and i % 2]
    assert np.mean([(scores[i] >= 0.5) == (i < 400) for i in held]) > 0.97
    empty, name = Q.classify_quality(docs.limit(0), labels)
    assert empty.count() == 0
    plain, name = Q.classify_quality(docs, labels.limit(0))
    assert {r[name] for r in plain.collect()} == {0.5}
