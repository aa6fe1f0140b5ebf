"""Removal of passages of several lines that occur earlier.

Texts are cut into chunks of lines.  Whether a chunk begins at a line depends
on that line and the next only, so a passage is cut alike wherever it stands.
A chunk that occurs more than once keeps its first occurrence.  What chunks
miss, short passages and the ends of long ones, is found by pairs of
neighbouring lines: every line of a repeated passage is in such a pair.
Everything is DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.storage import free_name, marked, stored


def _once(value: Column) -> Column:
    """Compute ``value`` once per row: as a generator's output it is never copied into later expressions."""
    return F.explode(F.array(value))


def _same(left: DataFrame, right: DataFrame) -> Column:
    """The rows of one document: equal keys (null too) and texts."""
    return left["key"].eqNullSafe(right["key"]) & (left["text_hash"] == right["text_hash"])


def line_chunks(rows: DataFrame) -> DataFrame:
    """Cut texts given as ``lines`` and their ``hashes`` into chunks: adds ``begin``, ``end`` and ``hash``.

    A chunk begins at a line of even hash before one of odd hash, but not at a
    text's second line, so every chunk of a text of several lines has at least two.
    """
    last = F.size("hashes") - 1
    begins = F.filter(
        F.sequence(F.lit(0), last),
        lambda i: (i == 0) | ((i > 1) & (i < last) & (F.get("hashes", i) % 2 == 0) & (F.get("hashes", i + 1) % 2 != 0)),
    )
    kept = rows.columns
    rows = rows.select("*", _once(begins).alias("begins"))
    ranges = F.transform("begins", lambda b, k: F.struct(b.alias("begin"), F.coalesce(F.get("begins", k + 1), F.size("hashes")).alias("end")))
    rows = rows.select(*kept, F.explode(ranges).alias("c"))
    chunk = F.slice("hashes", F.col("c.begin") + 1, F.col("c.end") - F.col("c.begin"))
    return rows.select(*kept, "c.begin", "c.end", F.xxhash64(chunk).alias("hash"))


def _lined(rows: DataFrame) -> DataFrame:
    """Add the ``lines`` of each ``text`` and their ``hashes``."""
    rows = rows.select("*", _once(F.split("text", "\n")).alias("lines"))
    return rows.select("*", _once(F.transform("lines", lambda x: F.xxhash64(x))).alias("hashes"))


def _later(runs: DataFrame, name: str) -> DataFrame:
    """Of runs of ``lines`` that are not all blank, those that occur earlier: ``removed`` by document.

    Only digests of the passages are stored and shuffled, never their texts.
    """
    passage = F.array_join(F.slice("lines", F.col("begin") + 1, F.col("end") - F.col("begin")), "\n")
    found = runs.select("key", "text_hash", "begin", "end", _once(passage).alias("passage")).where(F.col("passage").rlike(r"\S"))
    found = stored(found.withColumn("passage", F.unhex(F.sha2("passage", 256))), name)
    place = F.struct("key", "text_hash", "begin")
    first = found.groupBy("passage").agg(F.min(place).alias("first"))
    later = found.join(first, "passage").where(place > F.col("first"))
    return later.groupBy("key", "text_hash").agg(F.collect_set(F.struct("begin", "end")).alias("removed"))


def repeated_chunks(rows: DataFrame) -> DataFrame:
    """Chunks of two or more lines that occur earlier: ``removed`` (``begin``, ``end``) by ``key`` and ``text_hash``."""
    chunks = line_chunks(_lined(rows).drop("text")).where("end - begin > 1")
    again = stored(chunks.groupBy("hash").count().where("count > 1").select("hash"), "repeated-hashes")
    found, likely = marked(chunks, F.col("hash"), again, "hash")
    return _later(found.where(likely), "repeated-chunks")


def _pair_hash(begin: Column) -> Column:
    return F.xxhash64(F.get("hashes", begin), F.get("hashes", begin + 1))


def repeated_pairs(rows: DataFrame, chunks: DataFrame) -> DataFrame:
    """Pairs of neighbouring lines that occur earlier, but for those inside the repeated ``chunks``; same columns.

    A pair inside a repeated chunk goes with it, and is never the first of
    its kind, since the chunk's first occurrence has it too.  One between two
    repeated chunks may be the first, but need not be removed itself: texts
    are compared only where another pair of that hash comes later.
    """
    inside = F.flatten(F.transform("removed", lambda r: F.sequence(r["begin"], r["end"] - 2)))
    between = F.transform(F.array_intersect("removed.begin", "removed.end"), lambda i: i - 1)
    none = F.array().cast("array<int>")
    # Only documents with repeated chunks are shuffled to meet them.
    split, likely = marked(rows, F.col("text_hash"), chunks, "text_hash")
    cut, whole = (_lined(split.where(c).select(*rows.columns)).select("key", "text_hash", "hashes").where(F.size("hashes") > 1) for c in (likely, ~likely))
    cut = cut.join(chunks, _same(cut, chunks), "left").select(
        cut["key"], cut["text_hash"], "hashes", F.coalesce(inside, none).alias("inside"), F.coalesce(between, none).alias("between")
    )
    lined = cut.unionByName(whole.select("*", none.alias("inside"), none.alias("between")))
    begins = F.array_except(F.array_except(F.sequence(F.lit(0), F.size("hashes") - 2), "inside"), "between")
    kept = F.transform(begins, lambda i: F.struct(i.alias("begin"), F.lit(False).alias("gone")))
    gone = F.transform("between", lambda i: F.struct(i.alias("begin"), F.lit(True).alias("gone")))
    pairs = lined.select("key", "text_hash", "hashes", F.explode(F.concat(kept, gone)).alias("p")).select("key", "text_hash", "hashes", "p.*")
    pairs = pairs.select("key", "text_hash", "begin", "gone", _once(_pair_hash(F.col("begin"))).alias("hash"))
    # Most pairs occur once: only their hashes are shuffled, and they are never stored.
    repeated = stored(pairs.groupBy("hash").count().where("count > 1").select("hash"), "repeated-pair-hashes")
    again, likely = marked(pairs, F.col("hash"), repeated, "hash")
    again = stored(again.where(likely).select(*pairs.columns), "line-pairs")
    place = F.struct("key", "text_hash", "begin")
    open_ = again.groupBy("hash").agg(F.min(place).alias("first"), F.max(F.when(~F.col("gone"), place)).alias("last")).where("last > first")
    places = stored(again.join(open_.select("hash"), "hash", "left_semi").select("text_hash", "hash"), "repeated-pair-places")
    # The marks may let through pairs inside repeated chunks; these are removed anyway.
    texts, likely = marked(rows, F.col("text_hash"), places, "text_hash")
    found = _lined(texts.where(likely).select(*rows.columns)).where(F.size("hashes") > 1)
    found = found.select("key", "text_hash", "lines", "hashes", F.explode(F.sequence(F.lit(0), F.size("hashes") - 2)).alias("begin"))
    found = found.select("key", "text_hash", "lines", "begin", (F.col("begin") + 2).alias("end"), _once(_pair_hash(F.col("begin"))).alias("hash"))
    found, likely = marked(found, F.col("hash"), places, "hash")
    return _later(found.where(likely), "repeated-pairs")


def repeated_passages(docs: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """Lines to remove: ``removed`` (ranges of ``begin`` and ``end``, which may overlap) by ``key`` and ``text_hash``.

    A run of two or more lines that are not all blank is removed where the
    same lines occur earlier: in a document of a smaller key (null first), or
    further up in the same one.  The first occurrence of a line always stays.
    Of three or more blank lines in a row, inner ones may stay.
    """
    rows = docs.select(F.col(key).alias("key"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text")).where("text IS NOT NULL")
    chunks = stored(repeated_chunks(rows), "removed-chunks")
    both = chunks.unionByName(repeated_pairs(rows, chunks))
    return both.groupBy("key", "text_hash").agg(F.flatten(F.collect_list("removed")).alias("removed"))


def dedup_lines(docs: DataFrame, text: str = "text", key: str = "doc_id") -> tuple[DataFrame, dict[str, str]]:
    """Remove repeated passages from the texts; adds ``n_lines`` (before) and ``n_removed``, also returns their names.

    The remaining lines are joined again as they were; a text of which
    nothing remains is empty.  A null text stays null and has no lines; an
    empty one has one empty line.  Rows with the same key and text are one
    document listed twice and get the same result.  64-bit hashes only choose
    candidates: passages are the same when their SHA-256 digests are.
    """
    names = {n: free_name(docs, n) for n in ("n_lines", "n_removed")}
    removed = stored(repeated_passages(docs, text, key), "removed-lines")
    docs_, likely = marked(docs, F.xxhash64(text), removed, "text_hash")
    removed = removed.select(F.struct("*").alias(gone := free_name(docs, "gone")))
    same = F.col(key).eqNullSafe(F.col(gone)["key"]) & (F.xxhash64(text) == F.col(gone)["text_hash"])
    drop = F.array_distinct(F.flatten(F.transform(F.col(gone)["removed"], lambda r: F.sequence(r["begin"], r["end"] - 1))))
    whole = docs_.where(~likely).select(*docs.columns).withColumn(gone, F.lit(None).cast(removed.schema[gone].dataType))
    rows = docs_.where(likely).select(*docs.columns).join(removed, same, "left").unionByName(whole).withColumn(all_lines := free_name(docs, "all_lines"), _once(F.split(text, "\n")))
    keep = F.array_except(F.sequence(F.lit(0), F.size(all_lines) - 1), drop)
    rest = F.array_join(F.transform(keep, lambda i: F.coalesce(F.get(all_lines, i), F.lit(""))), "\n")
    cut = F.col(gone).isNotNull()
    return rows.select(
        *(F.when(cut, rest).otherwise(F.col(c)).alias(c) if c == text else F.col(c) for c in docs.columns),
        F.when(F.col(text).isNull(), 0).otherwise(F.size(all_lines)).cast("long").alias(names["n_lines"]),
        F.when(cut, F.size(drop)).otherwise(0).cast("long").alias(names["n_removed"]),
    ), names
