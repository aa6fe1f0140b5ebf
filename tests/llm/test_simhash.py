"""SimHash near duplicates against a comparison of all pairs."""

import random
import uuid

import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from barlake.llm import simhash as S
from barlake.llm import storage
from barlake.session import BATCH_BYTES, ship_package

DOCS = "doc_id long, text string, component string, Keep int"


def plain_fingerprint(text, n):
    words = (text or "").encode().lower().split()
    runs = [words[i : i + n] for i in range(len(words) - n + 1)] if len(words) >= n else [words] * bool(words)
    hashes = [xxhash.xxh64_intdigest(b" ".join(r), 42) for r in runs]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def plain_components(prints, radius):
    """Smallest reachable id for each id, by comparing all pairs."""
    label = {k: k for k in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if (prints[a] ^ prints[b]).bit_count() <= radius and label[b] < label[a]:
                    label[a], changed = label[b], True
    return label


def texts(rng, n):
    out = [None, "", " \t\n", "One", "one", "ONE two", "É a b c", "é a b c", "word " * 20000]
    while len(out) < n:
        words = [rng.choice("abcdefghijklmnop") * rng.randint(1, 3) for _ in range(rng.randint(3, 60))]
        out.append(" ".join(words))
        for _ in range(rng.randint(0, 3)):
            words[rng.randrange(len(words))] = "x"
            out.append("  ".join(words))
    return out


@pytest.mark.parametrize("bucket", [2048, 8])
def test_matches_all_pairs(spark, bucket):
    found = texts(random.Random(1), 300)
    docs = spark.createDataFrame([(i, t, "own", 1) for i, t in enumerate(found)], DOCS)
    rows, names = S.near_duplicates(docs, shingle=3, radius=3, bucket=bucket)
    got = {r["doc_id"]: r for r in rows.collect()}
    prints = {i: plain_fingerprint(t, 3) for i, t in enumerate(found)}
    assert {i: r[names["fingerprint"]] % 2**64 for i, r in got.items()} == prints
    labels = plain_components(prints, 3)
    assert {i: r[names["component"]] for i, r in got.items()} == labels
    assert {i for i, r in got.items() if r[names["keep"]]} == set(labels.values())
    assert got[5]["component"] == "own" and got[5]["Keep"] == 1


@pytest.mark.parametrize("radius", [1, 2, 3])
def test_masks_cover_every_pair_within_the_radius(radius):
    rng = random.Random(radius)
    masks = S.covering_masks(radius)
    for _ in range(3000):
        difference = sum(1 << i for i in rng.sample(range(64), radius))
        assert any(not difference & m for m in masks)


def test_repeated_rows_null_keys_and_empty_tables(spark):
    text = "the same five words here again and again"
    docs = spark.createDataFrame([(None, text, None, 0), (7, text, None, 0), (7, text, None, 0), (None, "z", None, 0)], DOCS)
    kept = S.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(map(str, (r["doc_id"] for r in kept.collect()))) == ["7", "None"]
    assert S.drop_near_duplicates(docs.limit(0)).count() == 0


def shuffled_rows(plan):
    """Rows that the exchanges of an executed plan have written."""
    kind = plan.nodeName()
    if kind == "AdaptiveSparkPlan":
        return shuffled_rows(plan.executedPlan())
    if kind.endswith("QueryStage"):
        return shuffled_rows(plan.plan())
    own = plan.metrics().apply("shuffleRecordsWritten").value() if kind == "Exchange" else 0
    return own + sum(shuffled_rows(plan.children().apply(i)) for i in range(plan.children().size()))


def test_texts_without_near_duplicates_are_not_shuffled(spark):
    rng = random.Random(8)
    rows = [(i, " ".join(rng.choices("abcdefghijklmnop", k=40)), None, 0) for i in range(400)]
    rows += [(400 + i, rows[i][1], None, 0) for i in range(5)]
    limit = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(limit)
    spark.conf.set(limit, "-1")
    try:
        kept = S.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
        assert {r["doc_id"] for r in kept.collect()} == set(range(400))
        assert shuffled_rows(kept._jdf.queryExecution().executedPlan()) < 100
    finally:
        spark.conf.set(limit, before)


def test_texts_without_near_duplicates_are_not_stored(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(storage, "scratch_path", lambda spark, name: str(tmp_path / f"{name}-{uuid.uuid4().hex}"))
    rng = random.Random(5)
    texts = [" ".join(f"{rng.getrandbits(64):x}" for _ in range(300)) for _ in range(100)]
    rows = [(i, t, "x", 0) for i, t in enumerate([*texts, texts[0]])]
    kept = S.drop_near_duplicates(spark.createDataFrame(rows, DOCS))
    assert sorted(r.doc_id for r in kept.collect()) == list(range(100))
    stored = sum(f.stat().st_size for f in tmp_path.rglob("*.parquet"))
    assert 0 < stored < sum(map(len, texts)) / 4


def test_long_texts_reach_workers_in_small_batches(spark):
    before = spark.conf.get(BATCH_BYTES)
    try:
        spark.conf.unset(BATCH_BYTES)
        ship_package(spark)
        rows = spark.range(0, 300, 1, 1).select(F.repeat(F.lit("long text "), 10_000).alias("text"))
        sizes = rows.mapInArrow(lambda batches: (pa.RecordBatch.from_pydict({"size": [b.nbytes]}) for b in batches), "size long").collect()
        assert sum(r.size for r in sizes) >= 30_000_000
        assert max(r.size for r in sizes) < 5_000_000
        spark.conf.set(BATCH_BYTES, "7000000")
        ship_package(spark)
        assert spark.conf.get(BATCH_BYTES) == "7000000"
    finally:
        spark.conf.set(BATCH_BYTES, before)
