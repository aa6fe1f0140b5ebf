"""Removal of repeated byte strings against a search of all substrings."""

import random
from collections import Counter

import pytest

from barlake.llm.repeats import remove_repeats
from barlake.llm.suffixes import suffix_array


def test_suffixes_are_sorted():
    rng = random.Random(1)
    for _ in range(2000):
        letters = rng.choice([1, 2, 3, 8])
        text = [rng.randint(1, letters) for _ in range(rng.randint(0, 40))] + [0]
        assert suffix_array(text) == sorted(range(len(text)), key=lambda i: text[i:])


def plain(texts, length):
    data = [(t or "").encode() for t in texts]
    seen = Counter(d[i : i + length] for d in data for i in range(len(d) - length + 1))
    out = []
    for d in data:
        gone = [False] * len(d)
        for i in range(len(d) - length + 1):
            if seen[d[i : i + length]] > 1:
                gone[i : i + length] = [True] * length
        spans = sum(g and not (i and gone[i - 1]) for i, g in enumerate(gone))
        out.append((len(d), sum(gone), spans, bytes(b for b, g in zip(d, gone) if not g)))
    return out


@pytest.mark.parametrize("group", [1000, 3])
def test_matches_a_search_of_all_substrings(spark, group):
    rng = random.Random(9)

    def text(n):
        return "".join(rng.choice("ab é\n") for _ in range(n))

    passages = [text(60), text(33), text(24), "ab" * 40]
    texts = [None, "", "é", "a" * 300, "ab" * 100, text(5000) + passages[0]]
    for _ in range(150):
        a, b = (rng.choice(passages) for _ in range(2))
        texts.append(text(rng.randint(0, 30)) + a[rng.randint(0, 9) : len(a) - rng.randint(0, 9)] + text(rng.randint(0, 9)) + b)
    texts += texts[20:24] + [texts[30][:50] + "x" + texts[30][51:]]
    rows = [(i if i % 50 else None, t, "own") for i, t in enumerate(texts)] + [(7, texts[7], "own")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, Repeats string")
    out, name = remove_repeats(docs, length=25, group=group)
    got = Counter((r["doc_id"], r[name]["n_bytes"], r[name]["n_removed"], len(r[name]["spans"]), bytes(r[name]["kept"])) for r in out.collect())
    assert got == Counter((r[0], *p) for r, p in zip(rows, plain([r[1] for r in rows], 25)))
    assert remove_repeats(docs.limit(0))[0].count() == 0
