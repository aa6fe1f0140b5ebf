"""Language identification with Kneser-Ney character models.

Every language gets an interpolated Kneser-Ney model of runs of characters: a
run's discounted count, plus what the discounts leave over times the
probability of the run without its first character, where shorter runs count
by the number of different characters seen before them.  All languages share
one sorted array of run hashes per length, with a row of log probabilities
beside each hash, so one search serves all of them.

A text's language is the one with the lowest cross-entropy per character.
Labelled texts kept out of the counts set how scores follow from the
differences, and how far above its usual cross-entropy a language may lie
before a text counts as none of those learnt.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.storage import free_name
from barlake.session import ship_package

#: Documents a language is learnt from, at most; every fifth of them calibrates.
SAMPLE = 2_000
#: Characters in the longest run.
LONGEST = 4
#: Characters of a column normalised together (one text is never cut), and positions scored together.
SLICE, STEP = 1 << 19, 1 << 17
#: Characters from which on a text's cross-entropy hardly gets any steadier.
STEADY = 200

_LAGS = np.random.default_rng(11).integers(1, 2**63, 16, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


@cache
def _kinds() -> np.ndarray:
    """For each code point: 2 for letters, 1 for marks on letters, 0 for others."""
    return np.array([{"L": 2, "M": 1}.get(unicodedata.category(chr(c))[0], 0) for c in range(0x110000)], np.uint8)


def characters(texts: list[str | None]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Lower-case letters of all texts, anything between them as one space; each text's offset, and whether it has a letter."""
    texts = [unicodedata.normalize("NFC", t.lower()) if t else "" for t in texts]
    codes = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4")
    offsets = np.cumsum([0, *map(len, texts)])
    kind = _kinds()[codes]
    keep = kind > 0
    codes = np.where(keep, codes, 32)
    keep[1:] |= keep[:-1].copy()
    first = offsets[:-1][offsets[:-1] < len(codes)]
    keep[first] = kind[first] > 0
    letters = np.concatenate([[0], np.cumsum(kind == 2)])[offsets]
    return codes[keep], np.concatenate([[0], np.cumsum(keep)])[offsets], np.diff(letters) > 0


def _slices(texts: pa.Array) -> Iterator[list[str | None]]:
    part, size = [], 0
    for text in texts:
        part.append(text.as_py())
        size += len(part[-1] or "")
        if size >= SLICE:
            yield part
            part, size = [], 0
    if part:
        yield part


def before(codes: np.ndarray, offsets: np.ndarray, a: int, b: int) -> list[np.ndarray]:
    """The characters at positions ``a`` to ``b``, then those 1, 2, ... places before them; spaces before a text's start."""
    out = []
    starts = offsets[np.searchsorted(offsets, a - LONGEST) : np.searchsorted(offsets, b)]
    for lag in range(LONGEST):
        earlier = np.full(b - a, 32, np.uint64)
        earlier[max(lag - a, 0) :] = codes[max(a - lag, 0) : b - lag]
        edge = (starts[:, None] + np.arange(lag)).ravel() - a
        earlier[edge[(edge >= 0) & (edge < b - a)]] = 32
        out.append(earlier)
    return out


def run_hash(run: list[np.ndarray], some: np.ndarray | slice = slice(None)) -> np.ndarray:
    """A hash of the run of characters given last to first."""
    total = np.zeros(len(run[0][some]) if run else len(np.atleast_1d(some)), np.uint64)
    for x, factor in zip(run, _LAGS):
        total += x[some] * factor
    return total


@dataclass
class Level:
    """Runs of one length: sorted hashes with log probabilities, and sorted contexts with the log of what their discounts leave."""

    runs: np.ndarray
    chances: np.ndarray
    contexts: np.ndarray
    left: np.ndarray


def find(sorted_hashes: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each hash lies, and whether it is there."""
    at = np.minimum(np.searchsorted(sorted_hashes, hashes), len(sorted_hashes) - 1)
    return at, sorted_hashes[at] == hashes


@dataclass
class LanguageModels:
    """Character models of several languages, with the figures that turn cross-entropies into decisions."""

    names: list[str]
    levels: list[Level]
    unseen: float
    sharpness: float = 1.0
    usual: np.ndarray | None = None
    limits: np.ndarray | None = None

    def cross_entropy(self, texts: list[str | None]) -> tuple[np.ndarray, np.ndarray]:
        """Mean negative log probability per character of each text in each language, and the number of characters (0 without a letter)."""
        codes, offsets, lettered = characters(texts)
        total = np.zeros((len(texts), len(self.names)))

        def add(rows: np.ndarray, values: np.ndarray) -> None:
            for k in range(len(self.names)):
                total[:, k] -= np.bincount(rows, values[:, k], len(texts))

        for a in range(0, len(codes), STEP):
            b = min(a + STEP, len(codes))
            run, text = before(codes, offsets, a, b), np.searchsorted(offsets, np.arange(a, b), "right") - 1
            todo = np.arange(b - a)
            for length in range(LONGEST, 0, -1):
                level = self.levels[length - 1]
                at, seen = find(level.runs, run_hash(run[:length], todo))
                add(text[todo[seen]], level.chances[at[seen]])
                todo = todo[~seen]
                if not len(todo):
                    break
                at, seen = find(level.contexts, run_hash(run[1:length], todo))
                add(text[todo[seen]], level.left[at[seen]])
            else:
                add(text[todo], np.full((len(todo), len(self.names)), self.unseen))
        size = np.diff(offsets) * lettered
        return total / np.maximum(size, 1)[:, None], size

    def excess(self, entropy: np.ndarray, size: np.ndarray, language: np.ndarray) -> np.ndarray:
        """How far texts lie above the usual cross-entropy of a language, in units that fit short and long texts."""
        return (entropy - self.usual[language]) * np.sqrt(size / (1 + size / STEADY))

    def chances(self, entropy: np.ndarray, size: np.ndarray, sharpness: float) -> np.ndarray:
        gap = (entropy - entropy.min(1, keepdims=True)) * np.sqrt(size)[:, None] * sharpness
        return np.exp(-gap) / np.exp(-gap).sum(1, keepdims=True)

    def calibrate(self, entropy: np.ndarray, size: np.ndarray, truth: np.ndarray, rejected: float = 0.01) -> None:
        """Set sharpness and limits from labelled texts, of which a share of ``rejected`` may lie beyond its language's limit."""
        self.usual, self.limits = np.zeros(len(self.names)), np.full(len(self.names), np.inf)
        if not len(truth):
            return
        own = entropy[np.arange(len(truth)), truth]
        self.usual = np.array([np.median(own[truth == k]) if (truth == k).any() else np.median(own) for k in range(len(self.names))])
        above = self.excess(own, size, truth)
        self.limits = np.array([np.quantile(above[truth == k] if (truth == k).sum() >= 20 else above, 1 - rejected) for k in range(len(self.names))])
        self.limits = np.maximum(self.limits, 1e-3)
        tried = np.geomspace(0.05, 50, 40)
        # Labels are taken to be wrong once in a thousand, so that no text counts as certain.
        loss = [-np.log(0.999 * self.chances(entropy, size, s)[np.arange(len(truth)), truth] + 0.001).mean() for s in tried]
        self.sharpness = float(tried[np.flatnonzero(loss <= min(loss) + 1e-4)[0]])


def count_runs(labelled: DataFrame) -> DataFrame:
    """How often each language (``language``, ``text``) has each longest run, with the hashes of its shorter ones and their contexts."""
    columns = [f"run{k}" for k in range(1, LONGEST + 1)] + [f"context{k}" for k in range(1, LONGEST + 1)]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            names = np.array(batch.column(0).to_pylist(), object)
            for name in set(names):
                for part in _slices(batch.column(1).filter(pa.array(names == name))):
                    codes, offsets, _ = characters(part)
                    for a in range(0, len(codes), STEP):
                        run = before(codes, offsets, a, min(a + STEP, len(codes)))
                        _, first, n = np.unique(run_hash(run), return_index=True, return_counts=True)
                        hashes = [run_hash(run[:k], first) for k in range(1, LONGEST + 1)] + [run_hash(run[1:k], first) for k in range(1, LONGEST + 1)]
                        yield pa.RecordBatch.from_arrays(
                            [pa.array([name] * len(n), pa.string()), pa.array(n), *(pa.array(h.view(np.int64)) for h in hashes)], ["language", "n", *columns]
                        )

    found = labelled.select("language", "text").mapInArrow(count, "language string, n long, " + ", ".join(f"{c} long" for c in columns))
    # The longest run fixes the rest.
    longest = columns[LONGEST - 1]
    return found.groupBy("language", longest).agg(F.sum("n").alias("n"), *(F.first(c).alias(c) for c in columns if c != longest))


def fit_levels(counts: pa.Table) -> LanguageModels:
    """Kneser-Ney probabilities of all runs in all languages, from the counts of the longest ones."""
    languages = np.array(counts["language"].to_pylist(), object)
    names = sorted(set(languages))
    hashes = {c: counts[c].to_numpy().view(np.uint64) for c in counts.column_names if c[0] in "rc"}
    # Per language and length, one row for each different run and its count.
    rows, seen = [np.flatnonzero(languages == name) for name in names], [counts["n"].to_numpy()[languages == name] for name in names]
    found = {LONGEST: (rows, seen)}
    for length in range(LONGEST - 1, 0, -1):
        shorter = [np.unique(hashes[f"run{length}"][r], return_index=True, return_counts=True) for r in found[length + 1][0]]
        found[length] = [r[s[1]] for r, s in zip(found[length + 1][0], shorter)], [s[2] for s in shorter]
    unseen = 1 / (len(np.unique(hashes["run1"])) + 1)
    levels: list[Level] = []
    for length in range(1, LONGEST + 1):
        run, context = hashes[f"run{length}"], hashes[f"context{length}"]
        runs, where = np.unique(run, return_index=True)
        contexts = np.unique(context)
        chances, left = np.zeros((len(runs), len(names))), np.ones((len(contexts), len(names)))
        for k, (r, n) in enumerate(zip(*found[length])):
            once, twice = (n == 1).sum(), (n == 2).sum()
            discount = min(max(once / max(once + 2 * twice, 1), 0.1), 0.9)
            place = np.searchsorted(contexts, context[r])
            total, kinds = np.bincount(place, n, len(contexts)), np.bincount(place, minlength=len(contexts))
            left[total > 0, k] = discount * kinds[total > 0] / total[total > 0]
            chances[np.searchsorted(runs, run[r]), k] = (n - discount) / total[place]
        shorter = np.exp(levels[-1].chances)[np.searchsorted(levels[-1].runs, hashes[f"run{length - 1}"][where])] if levels else unseen
        chances += left[np.searchsorted(contexts, context[where])] * shorter
        levels.append(Level(runs, np.log(chances), contexts, np.log(left)))
    return LanguageModels([str(n) for n in names], levels, float(np.log(unseen)))


def fit_languages(docs: DataFrame, text: str = "text", language: str = "lang", key: str = "doc_id") -> LanguageModels | None:
    """Learn the languages of labelled documents, from at most ``SAMPLE`` of each; None if there are none.

    The documents of a language are chosen by a hash of their keys.  Rows with
    a null key, language or text are left out.
    """
    ship_package(docs.sparkSession)
    known = docs.where(F.col(language).isNotNull() & F.col(key).isNotNull() & F.col(text).isNotNull())
    order = Window.partitionBy("language").orderBy(F.xxhash64("key"), "key")
    chosen = known.select(F.col(language).cast("string").alias("language"), F.col(key).alias("key")).distinct()
    chosen = chosen.withColumn("place", F.row_number().over(order)).where(F.col("place") <= SAMPLE)
    sample = known.select(F.col(key).alias("key"), F.col(language).cast("string").alias("language"), F.col(text).cast("string").alias("text"))
    # At most SAMPLE rows a language.
    sample = sample.join(F.broadcast(chosen), ["key", "language"])
    counts = count_runs(sample.where("place % 5 != 0")).toArrow()
    if not len(counts):
        return None
    models = fit_levels(counts)

    def measure(texts: pa.Array) -> pa.Array:
        parts = [models.cross_entropy(part) for part in _slices(texts)]
        return pa.array([[float(n), *e] for entropy, size in parts for e, n in zip(entropy.tolist(), size)], pa.list_(pa.float64()))

    held = sample.where("place % 5 = 0").select("language", F.arrow_udf(measure, "array<double>")("text").alias("m")).toArrow()
    truth, measured = held["language"].to_pylist(), np.array(held["m"].to_pylist()).reshape(len(held), -1)
    use = np.array([t in models.names for t in truth], bool) & (measured[:, 0] > 0 if len(held) else False)
    measured = measured[use] if len(held) else np.zeros((0, 1 + len(models.names)))
    models.calibrate(measured[:, 1:], measured[:, 0], np.array([models.names.index(t) for t, u in zip(truth, use) if u], int))
    return models


def language_column(text: Column | str, models: LanguageModels | None) -> Column:
    """``language`` (null without a letter), ``score`` from 0 to 1 and ``accepted`` of a text column."""

    def compute(texts: pa.Array) -> pa.Array:
        names, scores, accepted = [], [], []
        for part in _slices(texts):
            if models is None:
                names += [None] * len(part)
                scores.append(np.zeros(len(part)))
                accepted.append(np.zeros(len(part), bool))
                continue
            entropy, size = models.cross_entropy(part)
            best = entropy.argmin(1)
            lowest = entropy[np.arange(len(part)), best]
            above, limit = models.excess(lowest, size, best), models.limits[best]
            chance = models.chances(entropy, size, models.sharpness).max(1)
            names += [models.names[k] if n else None for k, n in zip(best, size)]
            scores.append(np.where(size > 0, chance * np.where(above > limit, limit / np.maximum(above, limit), 1), 0))
            accepted.append((size > 0) & (above <= limit))
        scores, accepted = np.concatenate([np.zeros(0), *scores]), np.concatenate([np.zeros(0, bool), *accepted])
        return pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores), pa.array(accepted)], ["language", "score", "accepted"])

    return F.arrow_udf(compute, "struct<language:string,score:double,accepted:boolean>")(text)


def identify_language(
    docs: DataFrame, training: Column | None = None, text: str = "text", language: str = "lang", key: str = "doc_id"
) -> tuple[DataFrame, str]:
    """Add a struct of ``language``, ``score`` and ``accepted`` to every row; returns the rows and the column's name.

    Learns from the labelled rows where ``training`` holds (all if not given).
    ``language`` is the nearest of the learnt ones, null for null texts and
    texts without a letter.  ``score`` is the chance that it is right, lowered
    for texts that fit none well; ``accepted`` is false for these.  Equal
    cross-entropies go to the first language by name.  Results depend on the
    text only; without labelled rows every language is null.
    """
    name = free_name(docs, "identified")
    models = fit_languages(docs if training is None else docs.where(training), text, language, key)
    return docs.withColumn(name, language_column(F.col(text).cast("string"), models)), name
