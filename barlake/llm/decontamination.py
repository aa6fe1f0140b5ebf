"""Benchmark decontamination: find test passages inside training texts.

Every window of ``window`` words of the benchmark goes into a hash set that
is broadcast; a scan of each text looks its own windows up, compares the
words behind every hit, and marks the words that lie inside a match.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import WORD_BYTES, run_hashes, slices, text_bytes, word_hashes, words
from barlake.llm.storage import free_name, stored
from barlake.session import ship_package

#: Benchmark windows in one broadcast; more are searched in further passes.
BLOCK = 200_000
#: Bytes of text looked at together: every byte takes some tens of bytes of memory.
SLICE = 1 << 18
_FILTER_BITS = 22

_SPAN = pa.struct([(n, pa.int64()) for n in ("first_word", "end_word", "first_byte", "end_byte")])
_FOUND = pa.struct([("n_words", pa.int64()), ("n_hit", pa.int64()), ("spans", pa.list_(_SPAN)), ("items", pa.list_(pa.string()))])
FOUND_TYPE = (
    "struct<n_words:bigint,n_hit:bigint,"
    "spans:array<struct<first_word:bigint,end_word:bigint,first_byte:bigint,end_byte:bigint>>,items:array<string>>"
)


def _join(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> bytes:
    return b" ".join(data[a:b].tobytes() for a, b in zip(starts, ends)).lower()


def benchmark_windows(benchmark: DataFrame, window: int = 13, item: str = "item_id", text: str = "text") -> DataFrame:
    """Distinct windows per item: ``words`` (their count), ``hash``, ``passage`` and ``item``.

    An item of fewer words than ``window`` is one shorter window; an item
    without words has none.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows, items = [], batch.column(0).to_pylist()
            for row, data, offsets in slices(batch.column(1), SLICE):
                s, e, first = words(data, offsets, WORD_BYTES)
                hashes = word_hashes(data, s, e)
                for doc, (a, b) in enumerate(zip(first[:-1], first[1:])):
                    size = min(window, b - a)
                    at = np.arange(a, b - size + 1 if size else a)
                    for i, h in zip(at, run_hashes(hashes, at, at + size).view(np.int64)):
                        rows.append((int(size), int(h), _join(data, s[i : i + size], e[i : i + size]).decode("utf-8", "replace"), items[row + doc]))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[k] for r in rows], t) for k, t in enumerate((pa.int32(), pa.int64(), pa.string(), pa.string()))],
                ["words", "hash", "passage", "item"],
            )

    source = benchmark.select(F.col(item).cast("string"), F.col(text))
    return source.mapInArrow(cut, "words int, hash bigint, passage string, item string").distinct()


class WindowSet:
    """Benchmark windows by length, with their words and items, for one broadcast."""

    def __init__(self, table: pa.Table):
        by_length: dict[int, dict[int, dict[bytes, list[str]]]] = {}
        for size, h, passage, item in zip(*(table[c].to_pylist() for c in ("words", "hash", "passage", "item"))):
            by_length.setdefault(size, {}).setdefault(h % 2**64, {}).setdefault(passage.encode(), []).append(item)
        self.by_length = {}
        for size, found in by_length.items():
            likely = np.zeros(1 << _FILTER_BITS, bool)
            likely[np.fromiter(found, np.uint64) >> np.uint64(64 - _FILTER_BITS)] = True
            self.by_length[size] = (likely, found)

    def hits(self, data, starts, ends, hashes, doc) -> Iterator[tuple[int, int, list[str]]]:
        """(first word, length, items) of every verified window inside one text."""
        for size, (likely, found) in self.by_length.items():
            if len(hashes) < size:
                continue
            at = np.arange(len(hashes) - size + 1)
            at = at[doc[at] == doc[at + size - 1]]
            runs = run_hashes(hashes, at, at + size)
            maybe = np.flatnonzero(likely[runs >> np.uint64(64 - _FILTER_BITS)])
            for i, h in zip(at[maybe].tolist(), runs[maybe].tolist()):
                if h in found and (items := found[h].get(_join(data, starts[i : i + size], ends[i : i + size]))) is not None:
                    yield i, size, items


def _scan(texts: pa.Array, before: pa.Array | None, windows: WindowSet) -> pa.Array:
    known = before.to_pylist() if before is not None else None
    out = []
    for row, data, offsets in slices(texts, SLICE):
        s, e, first = words(data, offsets, WORD_BYTES)
        doc = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
        change = np.zeros(len(s) + 1, np.int64)
        items: dict[int, set] = {}
        for i, size, names in windows.hits(data, s, e, word_hashes(data, s, e), doc):
            change[i] += 1
            change[i + size] -= 1
            items.setdefault(int(doc[i]), set()).update(names)
        for k in range(len(offsets) - 1) if known else ():
            items.setdefault(k, set()).update(known[row + k]["items"])
            for span in known[row + k]["spans"]:
                change[first[k] + span["first_word"]] += 1
                change[first[k] + span["end_word"]] -= 1
        hit = np.cumsum(change)[:-1] > 0
        for k, (a, b) in enumerate(zip(first[:-1].tolist(), first[1:].tolist())):
            if not items.get(k):
                marked = np.flatnonzero(hit[a:b]) if k in items else ()
                if not len(marked):
                    out.append((b - a, 0, [], []))
                    continue
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit[a:b], [False]]))).reshape(-1, 2)
            spans = [
                {"first_word": int(x), "end_word": int(y), "first_byte": int(s[a + x] - offsets[k]), "end_byte": int(e[a + y - 1] - offsets[k])}
                for x, y in edges
            ]
            out.append((b - a, int(hit[a:b].sum()), spans, sorted(x for x in items[k] if x is not None)))
    kinds = [f.type for f in _FOUND]
    return pa.StructArray.from_arrays([pa.array([r[i] for r in out], t) for i, t in enumerate(kinds)], fields=list(_FOUND))


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 13, text: str = "text", item: str = "item_id", block: int = BLOCK
) -> tuple[DataFrame, str]:
    """Add a struct of what each text shares with the benchmark; returns the rows and the column's name.

    ``n_words`` and ``n_hit`` count all words and those inside a matching
    window, ``spans`` holds the matching stretches as word and byte ranges,
    ``items`` the sorted ids of the items found.  Words are runs of ASCII
    letters, digits and non-ASCII characters, A-Z as a-z.

    Null texts have no words.  Repeated rows are judged each on its own.  An
    item without an id marks words but is not listed.  The broadcast holds at
    most about ``block`` windows; a larger benchmark is searched block by
    block, each pass adding to the marks of the one before.
    """
    spark = docs.sparkSession
    ship_package(spark)
    name = free_name(docs, "contamination")
    windows = stored(benchmark_windows(benchmark, window, item), "benchmark-windows")
    blocks = max(1, -(-windows.count() // block))
    rows = docs
    for k in range(blocks):
        part = windows.where(F.pmod(F.xxhash64("hash", "item"), F.lit(blocks)) == k)
        shared = spark.sparkContext.broadcast(WindowSet(part.toArrow()))
        if k:
            rows = stored(rows, "contamination").withColumn(name, _found_column(shared, text, name))
        else:
            rows = rows.withColumn(name, _found_column(shared, text))
    return rows, name


def _found_column(shared, *columns: str) -> Column:
    def first(texts: pa.Array) -> pa.Array:
        return _scan(texts, None, shared.value)

    def more(texts: pa.Array, before: pa.Array) -> pa.Array:
        return _scan(texts, before, shared.value)

    return F.arrow_udf(first if len(columns) == 1 else more, FOUND_TYPE)(*columns)


def is_contaminated(found: str, one_in: int = 20) -> Column:
    """True when at least one word in ``one_in`` lies inside a benchmark passage."""
    return (F.col(found)["n_hit"] > 0) & (F.col(found)["n_hit"] * one_in >= F.col(found)["n_words"])


def decontaminate(
    docs: DataFrame, benchmark: DataFrame, remove: str = "documents", window: int = 13, one_in: int = 20, text: str = "text"
) -> DataFrame:
    """Remove contaminated ``documents``, or only the matching ``spans`` of every text."""
    if remove not in ("documents", "spans"):
        raise ValueError(f"remove must be 'documents' or 'spans', not {remove!r}")
    rows, found = find_contamination(docs, benchmark, window, text)
    if remove == "documents":
        return rows.where(~is_contaminated(found, one_in)).select(*docs.columns)

    def cut(texts: pa.Array, marks: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        out = []
        for a, b, known, spans in zip(offsets[:-1], offsets[1:], texts.is_valid().to_pylist(), marks.to_pylist()):
            edges = [0, *(x for s in spans for x in (s["first_byte"], s["end_byte"])), int(b - a)]
            whole = data[a:b].tobytes()
            out.append(b"".join(whole[x:y] for x, y in zip(edges[::2], edges[1::2])).decode() if known else None)
        return pa.array(out, pa.string())

    return rows.withColumn(text, F.arrow_udf(cut, "string")(F.col(text), F.col(found)["spans"])).select(*docs.columns)
