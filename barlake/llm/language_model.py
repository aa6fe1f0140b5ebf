"""Language-model scores from n-gram counts in a log-frequency Bloom filter.

The filter holds each n-gram once for every step of its quantised count:
``level`` entries for a count from 2^(level - 1) on.  A count is read back by
asking for step after step until one is missing.  The filter is in parts, each
for a range of hashes, as many as the texts need: n-grams are shuffled once, to
the task that adds them up and fills their part.  Parts of up to
``FILTER_BYTES`` at a time are broadcast, and each such group takes one pass
over the texts.  A word's probability mixes its share after the word before
with its share among all words.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from barlake.llm.bytetext import NOT_SPACE, mix, slices, word_hashes, words
from barlake.llm.storage import free_name, stored
from barlake.session import ship_package

#: Largest part of the filter that is broadcast at once.
FILTER_BYTES = 256 << 20
#: Bits per entry, and bytes of text for each part of the filter.
ENTRY_BITS, PART_TEXT = 12, 8 << 20
#: N-grams that a task adds up before it sends them on.
BUFFER = 1 << 22
#: Most frequent words whose exact counts are broadcast, at most; the others' are joined.
FREQUENT = 1_000_000
#: Shares of the word pair in a probability; each text is scored with all, and these scores are averaged.
PAIR_WEIGHTS = (0.0, 0.1, 0.3, 0.6, 0.9)
SLICE = 1 << 20
_START, _END, _STEP, _PAIR = (np.uint64(x) for x in (0x1F83D9ABFB41BD6B, 0x5BE0CD19137E2179, 0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F))
_ONE = np.uint64(1)


def token_stream(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Keys of all tokens (a text's words, then its end), keys of the pairs they end, and where texts begin.

    Keys of single tokens are even, those of pairs odd.
    """
    start, end, first = words(data, offsets, NOT_SPACE)
    n = len(offsets) - 1
    tokens = np.full(len(start) + n, _END)
    tokens[np.arange(len(start)) + np.repeat(np.arange(n), np.diff(first))] = word_hashes(data, start, end)
    begins = first + np.arange(n + 1)
    before = np.roll(tokens, 1)
    before[begins[:-1]] = _START
    return tokens & ~_ONE, mix(before * _PAIR + tokens) | _ONE, begins


def part_of(keys: np.ndarray, parts: int) -> np.ndarray:
    """The part of each key; smaller keys are in earlier parts."""
    return ((keys >> np.uint64(32)) * np.uint64(parts) >> np.uint64(32)).astype(np.int64)


def packed_counts(keys: np.ndarray, parts: int) -> pa.RecordBatch:
    """How often each key occurs: a row per part, with its keys and their counts as bytes."""
    found, n = np.unique(keys, return_counts=True)
    part = part_of(found, parts)
    first = np.flatnonzero(np.diff(part, prepend=-1))
    ends = np.append(first, len(found))

    def cut(values: np.ndarray) -> pa.Array:
        offsets = pa.py_buffer((ends * values.itemsize).astype(np.int64).tobytes())
        return pa.Array.from_buffers(pa.large_binary(), len(first), [None, offsets, pa.py_buffer(values.tobytes())]).cast(pa.binary())

    return pa.RecordBatch.from_arrays([pa.array(part[first].astype(np.int32)), cut(found), cut(n.astype(np.int32))], ["part", "keys", "n"])


def count_ngrams(texts: DataFrame, text: str = "text") -> tuple[DataFrame, int]:
    """Count all tokens and token pairs; returns a row per part that has any, and the number of parts.

    A row has the ``part``, its piece of the filter (``bits``), and its single
    tokens with their exact counts (``keys``, ``n``).
    """
    size = texts.agg(F.sum(F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1)).first()[0] or 1
    parts = -(-size // PART_TEXT)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []
        for batch in batches:
            for _, data, offsets in slices(batch.column(0), SLICE):
                held += token_stream(data, offsets)[:2]
                if sum(map(len, held)) >= BUFFER:
                    keys, held = np.concatenate(held), []
                    yield packed_counts(keys, parts)
        if held:
            yield packed_counts(np.concatenate(held), parts)

    def add_up(rows: pa.Table) -> pa.Table:
        keys, n = (np.frombuffer(b"".join(rows[c].to_pylist()), t) for c, t in (("keys", np.uint64), ("n", np.int32)))
        keys, back = np.unique(keys, return_inverse=True)
        n = np.bincount(back, n).astype(np.int64)
        alone = keys & _ONE == 0
        lists = [pa.array([x[alone]], pa.list_(pa.int64())) for x in (keys.view(np.int64), n)]
        return pa.table([rows["part"][:1], pa.array([filter_bits(keys, n).tobytes()], pa.binary()), *lists], ["part", "bits", "keys", "n"])

    counted = texts.select(text).mapInArrow(count, "part int, keys binary, n binary")
    return counted.groupBy("part").applyInArrow(add_up, "part int, bits binary, keys array<bigint>, n array<bigint>"), parts


def _level(n: str) -> Column:
    return (F.floor(F.log2(F.col(n) + 0.5)) + 1).cast("int")


def filter_entry(keys: np.ndarray, step: int, size: np.ndarray | int) -> tuple[np.ndarray, np.ndarray]:
    """The word (of ``size``) and the four bits in it that stand for a step of each key."""
    x = mix(keys + np.uint64(step * int(_STEP) % 2**64))
    bits = _ONE << (x & np.uint64(63))
    for k in (6, 12, 18):
        bits |= _ONE << (x >> np.uint64(k) & np.uint64(63))
    return ((x >> np.uint64(32)) * np.asarray(size, np.uint64) >> np.uint64(32)).astype(np.int64), bits


def filter_bits(keys: np.ndarray, n: np.ndarray) -> np.ndarray:
    """A piece of the filter that holds the counts ``n`` of different keys."""
    levels = np.floor(np.log2(n + 0.5)).astype(np.int64) + 1
    bits = np.zeros(int(levels.sum()) * ENTRY_BITS // 64 + 1, np.uint64)
    for step in range(1, int(levels.max(initial=0)) + 1):
        np.bitwise_or.at(bits, *filter_entry(keys[levels >= step], step, len(bits)))
    return bits


class CountFilter:
    """Quantised counts by key; a missing n-gram has count 0, or rarely more.

    Holds the ``pieces`` of some of all ``parts``, from ``first`` on.
    """

    def __init__(self, pieces: list[np.ndarray], parts: int = 1, first: int = 0):
        self.starts, self.bits = np.cumsum([0, *map(len, pieces)]), np.concatenate(pieces)
        self.parts, self.first = parts, first

    def levels(self, keys: np.ndarray) -> np.ndarray:
        """The level of each key, 0 for those of parts that are not held."""
        level = np.zeros(len(keys), np.int8)
        part = part_of(keys, self.parts) - self.first
        open_ = np.flatnonzero((part >= 0) & (part < len(self.starts) - 1))
        step = 1
        while len(open_) and step < 64:
            start, end = self.starts[part[open_]], self.starts[part[open_] + 1]
            place, bits = filter_entry(keys[open_], step, end - start)
            open_ = open_[self.bits[start + place] & bits == bits]
            level[open_] = step
            step += 1
        return level

    def counts(self, keys: np.ndarray) -> np.ndarray:
        return level_counts(self.levels(keys))


def level_counts(level: np.ndarray) -> np.ndarray:
    """Counts within a level lean towards its lower end."""
    return np.where(level < 2, level, 1.35 * 2.0 ** (level.astype(float) - 1))


def read_filter(counts: DataFrame, parts: int, first: int, held: int) -> CountFilter:
    """The filter's parts from ``first`` on, at most ``held``."""
    pieces = [np.zeros(1, np.uint64)] * min(held, parts - first)
    for r in counts.where(F.col("part").between(first, first + held - 1)).select("part", "bits").toLocalIterator():
        pieces[r["part"] - first] = np.frombuffer(r["bits"], np.uint64)
    return CountFilter(pieces, parts, first)


def find_levels(model: CountFilter, tokens: np.ndarray, pairs: np.ndarray, earlier: pa.Array) -> np.ndarray:
    """Levels of each token and of the pair it ends, side by side; ``earlier`` has those of other parts by text."""
    different, back = np.unique(tokens, return_inverse=True)
    levels = np.stack([model.levels(different)[back], model.levels(pairs)], 1)
    if earlier.null_count < len(earlier):
        levels = np.maximum(levels, np.frombuffer(b"".join(earlier.to_pylist()), np.int8).reshape(-1, 2))
    return levels


def add_levels(rows: DataFrame, text: str, levels: str, model: CountFilter) -> DataFrame:
    """Note in column ``levels`` what one group of parts knows about each text."""
    shared = rows.sparkSession.sparkContext.broadcast(model)

    def probe(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        out = []
        for row, data, offsets in slices(texts, SLICE):
            tokens, pairs, begins = token_stream(data, offsets)
            found = find_levels(shared.value, tokens, pairs, earlier[row : row + len(offsets) - 1])
            ends = pa.py_buffer((begins * 2).astype(np.int32).tobytes())
            out.append(pa.Array.from_buffers(pa.binary(), len(begins) - 1, [None, ends, pa.py_buffer(found.tobytes())]))
        return pa.concat_arrays(out) if out else pa.array([], pa.binary())

    return rows.withColumn(levels, F.arrow_udf(probe, "binary")(text, levels))


def score_texts(
    docs: DataFrame, training: Column | None = None, text: str = "text", keep: list[str] | None = None
) -> tuple[DataFrame, dict[str, str]]:
    """Add token counts and log10 probabilities to every row; also returns the names of the added columns.

    ``keep`` names the columns of ``docs`` to return, all if not given: what is left out need not be stored.
    Learns from the rows where ``training`` holds (all if not given).
    ``n_tokens`` counts a text's words and its end, ``n_known`` those seen in
    training, ``train_tokens`` all tokens of the training.  ``base_score``
    uses exact single-token counts with one added to each; ``score`` is the
    model's.  A null or empty text is only an end.  Repeated rows count, and
    are scored, each on its own.
    """
    spark = docs.sparkSession
    ship_package(spark)
    names = {n: free_name(docs, n) for n in ("n_tokens", "n_known", "train_tokens", "base_score", "score")}
    keep = docs.columns if keep is None else keep
    counts, parts = count_ngrams(docs if training is None else docs.where(training), text)
    counts = stored(counts, "ngram-counts")
    single = counts.select(F.inline(F.arrays_zip(F.col("keys").alias("key"), "n")))
    levels = {r["level"]: r for r in single.groupBy(_level("n").alias("level")).agg(F.count("*").alias("v"), F.sum("n").alias("n")).collect()}
    total, distinct = sum(r["n"] for r in levels.values()), sum(r["v"] for r in levels.values())
    least, held = 65, 0
    for level in sorted(levels, reverse=True):
        if held + levels[level]["v"] > FREQUENT:
            break
        held, least = held + levels[level]["v"], level
    frequent = single.where(_level("n") >= least).toArrow()
    keys = frequent["key"].to_numpy().view(np.uint64)
    order = np.argsort(keys)
    known = spark.sparkContext.broadcast((keys[order], frequent["n"].to_numpy()[order]))
    smooth, levels_ = total + distinct + 1, free_name(docs, "levels")
    held = max(FILTER_BYTES // (counts.agg(F.max(F.octet_length("bits"))).first()[0] or 1), 1)
    noted = docs.withColumn(levels_, F.lit(None).cast("binary"))
    *groups, last = range(0, parts, held)
    for first in groups:
        before, noted = noted, add_levels(noted, text, levels_, read_filter(counts, parts, first, held)).persist(StorageLevel.DISK_ONLY)
        noted.count()
        before.unpersist()
    shared = spark.sparkContext.broadcast(read_filter(counts, parts, last, held))

    def score(texts: pa.Array, earlier: pa.Array) -> pa.Array:
        (common, common_n), model, out = known.value, shared.value, []
        for row, data, offsets in slices(texts, SLICE):
            tokens, pairs, begins = token_stream(data, offsets)
            found = level_counts(find_levels(model, tokens, pairs, earlier[row : row + len(offsets) - 1]))
            different, back = np.unique(tokens, return_inverse=True)
            # Before a text's first token stands the end of another text, as frequent as beginnings.
            own, before = found[:, 0], np.roll(found[:, 0], 1)
            share, alone = np.minimum(found[:, 1] / np.maximum(before, 1), 1), (own + 1) / smooth
            sums = np.stack([np.add.reduceat(np.log10(w * share + (1 - w) * alone), begins[:-1]) for w in PAIR_WEIGHTS])
            best = sums.max(0)
            scores = best + np.log10((10 ** (sums - best)).mean(0))
            at = np.minimum(np.searchsorted(common, different), max(len(common) - 1, 0))
            exact = common[at] == different if len(common) else np.zeros(len(different), bool)
            base = np.where(exact, np.log10(((common_n[at] if len(common) else 0) + 1) / smooth), 0.0)[back]
            rare = ~exact[back]
            ends = np.concatenate([[0], np.cumsum(rare)])[begins]
            out.append(pa.StructArray.from_arrays([
                pa.array(np.diff(begins)), pa.array(np.diff(begins) - np.diff(ends)), pa.array(np.add.reduceat(base, begins[:-1])), pa.array(scores),
                pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(tokens[rare].view(np.int64))),
            ], ["n", "known", "base", "score", "rare"]))
        return pa.concat_arrays(out) if out else pa.array([], pa.struct([("n", pa.int64()), ("known", pa.int64()), ("base", pa.float64()), ("score", pa.float64()), ("rare", pa.list_(pa.int64()))]))

    found, row = free_name(docs, "found"), free_name(docs, "row_number")
    kind = "struct<n:bigint,known:bigint,base:double,score:double,rare:array<bigint>>"
    scored = noted.withColumns({found: F.arrow_udf(score, kind)(text, levels_), row: F.monotonically_increasing_id()})
    rows = stored(scored.select(*keep, found, row), "scores")
    noted.unpersist()
    rare = rows.select(F.col(row).alias("row"), F.explode(F.col(found)["rare"]).alias("key"))
    rare = rare.join(single.where(_level("n") < least), "key", "left")
    base = F.log10((F.coalesce("n", F.lit(0)) + 1) / F.lit(float(smooth)))
    rare = rare.groupBy("row").agg(F.count("n").alias("more"), F.sum(base).alias("rest"))
    rare = rare.select(F.struct("*").alias(late := free_name(docs, "late")))
    joined = rows.join(rare, F.col(row) == F.col(late)["row"], "left")
    return joined.select(
        *keep,
        F.col(found)["n"].alias(names["n_tokens"]),
        (F.col(found)["known"] + F.coalesce(F.col(late)["more"], F.lit(0))).alias(names["n_known"]),
        F.lit(total).cast("long").alias(names["train_tokens"]),
        (F.col(found)["base"] + F.coalesce(F.col(late)["rest"], F.lit(0.0))).alias(names["base_score"]),
        F.col(found)["score"].alias(names["score"]),
    ), names
