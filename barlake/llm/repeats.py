"""Removal of long byte strings that repeat anywhere in a corpus, with suffix arrays.

Every string of ``length`` bytes has an anchor: the ``ANCHOR`` bytes in it
with the least hash.  Equal strings have equal anchors at equal places, so
only strings around equal anchors need comparing.  An anchor owns a run of
neighbouring strings, its stretch.  Anchors that occur once are ruled out
first.  Equal stretches are then counted together, so copies never gather.
Where different stretches share an anchor, their bytes are sorted as
suffixes: neighbours in that order that agree for ``length`` bytes are
repeats.  The anchor itself stands in them as one symbol.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import mix, powers, slices, text_bytes
from barlake.llm.storage import free_name, likely, prefix, stored
from barlake.llm.suffixes import suffix_array
from barlake.session import ship_package

#: Bytes of an anchor, as a share of the strings' length.
ANCHOR = 0.5
#: Different stretches of one anchor that are sorted together; beyond, their strings are counted one by one.
GROUP = 1_000
#: Bits of the broadcast table of anchors that may occur again: 16 MB at any size of the corpus.
TABLE_BITS = 27
_VALUES = np.random.default_rng(11).integers(1, 2**64, 256, dtype=np.uint64)
_RANGE = "first:int,last:int"
#: Bits for each of two distances inside a string, beside a position in a text.
_NEAR = 12


class RollingHash:
    """Hashes of any substrings of a byte array, each from two prefix sums."""

    def __init__(self, data: np.ndarray):
        up, self.down = powers(len(data) + 1)
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(_VALUES[data] * up[:-1], out=self.sums[1:])

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.down[starts])

    def all(self, size: int) -> np.ndarray:
        return mix((self.sums[size:] - self.sums[:-size]) * self.down[: len(self.sums) - size])


def least_places(values: np.ndarray, width: int) -> np.ndarray:
    """For each run of ``width`` values, the place of its least one (the first among equals)."""
    places, size = np.arange(len(values)), 1
    while size < width:
        step = min(size, width - size)
        left, right = places[:-step], places[step:]
        places = np.where(values[right] < values[left], right, left)
        size += step
    return places


def stretches(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Of all texts: anchor hash, stretch hash, first and last string and the anchor's place, per anchor.

    The last item tells where each text's anchors begin.
    """
    size = round(length * ANCHOR)
    if len(data) < length:
        return (*(np.zeros(0, np.int64),) * 5, np.zeros(len(offsets), np.int64))
    rolling = RollingHash(data)
    hashes = rolling.all(size)
    places = least_places(hashes, length - size + 1)
    inside = np.arange(len(places)) + length <= np.repeat(offsets[1:], np.diff(offsets))[: len(places)]
    same = np.concatenate([[False], inside[1:] & inside[:-1] & (places[1:] == places[:-1]), [False]])
    first, last = np.flatnonzero(inside & ~same[:-1]), np.flatnonzero(inside & ~same[1:])
    at = places[first]
    stretch = mix(rolling.of(first, last + length) ^ mix(((at - first) * length + last - first).astype(np.uint64)))
    return hashes[at].view(np.int64), stretch.view(np.int64), first, last, at, np.searchsorted(first, offsets)


def _table_place(anchor: str) -> Column:
    return F.shiftrightunsigned(anchor, 64 - TABLE_BITS) + 1


def _may_repeat(anchors: np.ndarray, table: np.ndarray) -> np.ndarray:
    place = anchors.view(np.uint64) >> np.uint64(64 - TABLE_BITS)
    return table[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8) & 1 == 1


def _lists(values: list[pa.Array], counts: list[np.ndarray], kind: pa.DataType) -> pa.Array:
    ends = np.concatenate([np.zeros(1, np.int64), *counts]).cumsum().astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(ends), pa.concat_arrays([pa.array([], kind), *values]))


def _anchors_column(text: str, length: int) -> Column:
    def compute(texts: pa.Array) -> pa.Array:
        found = [stretches(data, offsets, length) for _, data, offsets in slices(texts)]
        return _lists([pa.array(x[0]) for x in found], [np.diff(x[5]) for x in found], pa.int64())

    return F.arrow_udf(compute, "array<bigint>")(text)


def _stretches_column(text: str, length: int, again) -> Column:
    kind = pa.struct([(n, pa.int64()) for n in ("anchor", "stretch", "spot")])

    def compute(texts: pa.Array) -> pa.Array:
        values, counts = [], []
        for _, data, offsets in slices(texts):
            anchor, stretch, first, last, at, begins = stretches(data, offsets, length)
            start = np.repeat(offsets[:-1], np.diff(begins))
            spot = (first - start << 2 * _NEAR) + (last - first << _NEAR) + at - first
            chosen = _may_repeat(anchor, again.value)
            values.append(pa.StructArray.from_arrays([pa.array(x[chosen]) for x in (anchor, stretch, spot)], fields=list(kind)))
            counts.append(np.diff(np.concatenate([[0], np.cumsum(chosen)])[begins]))
        return _lists(values, counts, kind)

    return F.arrow_udf(compute, "array<struct<anchor:bigint,stretch:bigint,spot:bigint>>")(text)


def _pieces_column(text: str, wanted: str, length: int) -> Column:
    """The bytes before and after the anchor of each wanted stretch."""
    size = round(length * ANCHOR)

    def compute(texts: pa.Array, lists: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        out = []
        for a, rows in zip(offsets[:-1], lists.to_pylist()):
            out.append([
                {k: r[k] for k in ("anchor", "first", "last", "n")}
                | {"left": data[a + r["first"] : a + r["at"]].tobytes(), "right": data[a + r["at"] + size : a + r["last"] + length].tobytes()}
                for r in rows
            ])
        fields = [("anchor", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("n", pa.int64()), ("left", pa.binary()), ("right", pa.binary())]
        return pa.array(out, pa.list_(pa.struct(fields)))

    return F.arrow_udf(compute, f"array<struct<anchor:bigint,{_RANGE},n:bigint,left:binary,right:binary>>")(text, wanted)


def repeated_strings(pieces: list[tuple[bytes, bytes]], size: int) -> list[np.ndarray]:
    """For each stretch around one anchor, which of its strings (``size`` symbols, the anchor being one) stand elsewhere too."""
    symbols: list[int] = []
    starts = []
    for left, right in pieces:
        starts.append(len(symbols))
        symbols += [b + 3 for b in left] + [2] + [b + 3 for b in right] + [1]
    order = np.array(suffix_array([*symbols, 0]))
    text = np.array(symbols + [1] * size, np.uint16)
    valid = np.zeros(len(text), bool)
    for s, (left, right) in zip(starts, pieces):
        valid[s : s + len(left) + len(right) + 2 - size] = True
    order = order[valid[order]]
    windows = np.lib.stride_tricks.sliding_window_view(text, size)
    same = np.concatenate([(windows[order[at : at + 4096]] == windows[order[at + 1 : at + 4097]]).all(1) if len(order) - at > 4096 else
                           (windows[order[at:-1]] == windows[order[at + 1 :]]).all(1) for at in range(0, max(len(order) - 1, 1), 4096)])
    repeated = np.zeros(len(text), bool)
    repeated[order[:-1][same]] = repeated[order[1:][same]] = True
    return [repeated[s : s + len(left) + len(right) + 2 - size] for s, (left, right) in zip(starts, pieces)]


def _runs(marked: np.ndarray) -> list[tuple[int, int]]:
    edges = np.flatnonzero(np.diff(np.concatenate([[False], marked, [False]])))
    return [(int(a), int(b) - 1) for a, b in zip(edges[::2], edges[1::2])]


def _sorted_column(group: str, length: int) -> Column:
    """Ranges of repeated strings in the stretches of one anchor that occur once as a whole."""
    size = length - round(length * ANCHOR) + 1

    def compute(groups: pa.Array) -> pa.Array:
        out = []
        for rows in groups.to_pylist():
            found = repeated_strings([(r["left"], r["right"]) for r in rows], size)
            out.append([
                {"key": r["key"], "first": r["first"] + a, "last": r["first"] + b} for r, marked in zip(rows, found) if r["n"] == 1 for a, b in _runs(marked)
            ])
        return pa.array(out, pa.list_(pa.struct([("key", pa.int64()), ("first", pa.int32()), ("last", pa.int32())])))

    return F.arrow_udf(compute, f"array<struct<key:bigint,{_RANGE}>>")(group)


def _strings_column(left: str, right: str, length: int) -> Column:
    """The hash of every string of a stretch, for anchors with very many different stretches."""
    size = length - round(length * ANCHOR) + 1

    def compute(lefts: pa.Array, rights: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(lefts.to_pylist(), rights.to_pylist()):
            whole, count = a + b"\0" + b, len(a) + len(b) + 2 - size
            digests = (hashlib.blake2b(whole[i : i + size] + bytes([max(len(a) - i, 0)]), digest_size=8).digest() for i in range(count))
            out.append(np.frombuffer(b"".join(digests), np.int64))
        return pa.array(out, pa.list_(pa.int64()))

    return F.arrow_udf(compute, "array<bigint>")(left, right)


def _cut_column(text: str, marks: str, length: int, again) -> Column:
    """Cut out the strings of all stretches that may repeat, but for those marked unique (``last`` is -1), and of the marked ranges."""
    span = pa.struct([("start", pa.int64()), ("end", pa.int64())])
    kind = pa.struct([("n_bytes", pa.int64()), ("n_removed", pa.int64()), ("spans", pa.list_(span)), ("kept", pa.binary())])

    def compute(texts: pa.Array, lists: pa.Array) -> pa.Array:
        out = [pa.array([], kind)]
        for row, data, offsets in slices(texts):
            own, n = lists.slice(row, len(offsets) - 1), len(offsets) - 1
            flat, start = own.flatten(), np.repeat(offsets[:-1], own.value_lengths().fill_null(0).to_numpy())
            first, last = flat.field(0).to_numpy() + start, flat.field(1).to_numpy()
            anchor, _, begin, end = stretches(data, offsets, length)[:4]
            chosen = _may_repeat(anchor, again.value) & ~np.isin(begin, first[last < 0])
            begin = np.concatenate([begin[chosen], first[last >= 0]])
            end = np.concatenate([end[chosen], (last + start)[last >= 0]]) + length
            size = len(data) + 1
            gone = (np.bincount(begin, minlength=size) - np.bincount(end, minlength=size)).cumsum()[:-1] > 0
            edge = np.zeros(size, bool)
            edge[offsets] = True
            opens = np.flatnonzero(gone & (edge[:-1] | ~np.concatenate([[False], gone[:-1]])[: len(gone)]))
            closes = np.flatnonzero(gone & (edge[1:] | ~np.concatenate([gone[1:], [False]])[: len(gone)])) + 1
            counts, removed = np.diff(np.searchsorted(opens, offsets)), np.diff(np.concatenate([[0], np.cumsum(gone)])[offsets])
            shift = np.repeat(offsets[:-1], counts)
            spans = pa.StructArray.from_arrays([pa.array(opens - shift), pa.array(closes - shift)], fields=list(span))
            kept = np.concatenate([[0], np.cumsum(np.diff(offsets) - removed)]).astype(np.int32)
            kept = pa.Array.from_buffers(pa.binary(), n, [None, pa.py_buffer(kept), pa.py_buffer(data[~gone].tobytes())])
            out.append(pa.StructArray.from_arrays([pa.array(np.diff(offsets)), pa.array(removed), _lists([spans], [counts], span), kept], fields=list(kind)))
        return pa.concat_arrays(out)

    return F.arrow_udf(compute, "struct<n_bytes:bigint,n_removed:bigint,spans:array<struct<start:bigint,end:bigint>>,kept:binary>")(text, marks)


def remove_repeats(docs: DataFrame, length: int = 200, text: str = "text", key: str = "doc_id", group: int = GROUP) -> tuple[DataFrame, str]:
    """Remove every byte of every ``length``-byte string that also starts anywhere else.

    Adds a struct of ``n_bytes``, ``n_removed``, ``spans`` (maximal removed
    runs) and ``kept`` (the other bytes joined, which may cut characters);
    returns the rows and the column's name.  All occurrences go, the first
    too; overlapping ones count, within a text as well; no string reaches
    from one text into the next.  A null text is an empty one.  Repeated rows
    repeat each other, so they lose what is long enough.

    Strings are told apart by 64-bit hashes where stretches are equal or
    their anchors are, and by their bytes around the anchor elsewhere.  Texts
    are told apart by a 64-bit hash of key and text.
    """
    if not 2 <= length <= 2**_NEAR:
        raise ValueError(f"length must be from 2 to {2**_NEAR}, not {length}")
    spark = docs.sparkSession
    ship_package(spark)
    name = free_name(docs, "repeats")
    own = F.xxhash64(key, text)
    texts = docs.select(own.alias("key"), F.col(text).alias("text"))

    anchors = texts.select(F.explode(_anchors_column("text", length)).alias("anchor")).groupBy("anchor").count().where("count > 1")
    table = np.zeros(1 << (TABLE_BITS - 3), np.uint8)
    parts = anchors.groupBy(F.bitmap_bucket_number(_table_place("anchor")).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(_table_place("anchor"))).alias("bits")
    )
    for r in parts.toLocalIterator():
        table[(r["part"] - 1) * 4096 : r["part"] * 4096] = np.frombuffer(r["bits"], np.uint8)
    again = spark.sparkContext.broadcast(table)

    # Both firsts come from the same row.  Only stretches that occur once are sent back to their texts.
    places = texts.select("key", F.explode(_stretches_column("text", length, again)).alias("s")).select("key", "s.*")
    kinds = places.groupBy("anchor", "stretch").agg(F.count("*").alias("n"), F.first("key").alias("key"), F.first("spot").alias("spot"))
    kinds = stored(kinds.drop("stretch"), "stretches")
    spot = {
        "first": F.shiftright("spot", 2 * _NEAR).cast("int"),
        "last": (F.shiftright("spot", 2 * _NEAR) + F.shiftright("spot", _NEAR).bitwiseAND(2**_NEAR - 1)).cast("int"),
        "at": (F.shiftright("spot", 2 * _NEAR) + F.col("spot").bitwiseAND(2**_NEAR - 1)).cast("int"),
    }

    mixed = kinds.groupBy("anchor").agg(F.count("*").alias("kinds"), F.min("n").alias("least")).where("kinds > 1 AND least = 1")
    mixed = stored(mixed.select("anchor", "kinds"), "mixed-anchors")
    lists = kinds.join(mixed, "anchor", "left_semi").withColumns(spot)
    lists = stored(lists.groupBy("key").agg(F.collect_list(F.struct("anchor", "first", "last", "at", "n")).alias("wanted")), "wanted")
    pieces = texts.join(likely(lists, "key"), prefix("key") == F.col("_prefix"), "left_semi").join(lists, "key")
    pieces = pieces.select("key", F.explode(_pieces_column("text", "wanted", length)).alias("p")).select("key", "p.*")
    pieces = stored(pieces.join(mixed, "anchor"), "pieces")
    few = pieces.where(F.col("kinds") <= group).groupBy("anchor").agg(F.collect_list(F.struct("key", "first", "last", "n", "left", "right")).alias("g"))
    few = few.select(F.explode(_sorted_column("g", length)).alias("r")).select("r.*")
    many = pieces.where(F.col("kinds") > group)
    many = many.select("anchor", "key", "first", "n", F.posexplode(_strings_column("left", "right", length)).alias("i", "string"))
    shared = many.groupBy("anchor", "string").count().where("count > 1").drop("count")
    many = many.where("n = 1").join(shared, ["anchor", "string"]).select("key", F.expr("first + i AS first"), F.expr("first + i AS last"))

    unique = kinds.where("n = 1").select("key", spot["first"].alias("first"), F.lit(-1).alias("last"))
    marks = unique.unionByName(few).unionByName(many).groupBy("key").agg(F.collect_list(F.struct("first", "last")).alias("marks"))
    marks = marks.select(F.struct("*").alias(late := free_name(docs, "late")))
    rows = docs.join(marks, own == F.col(late)["key"], "left")
    return rows.withColumn(name, _cut_column(text, f"{late}.marks", length, again)).select(*docs.columns, name), name
