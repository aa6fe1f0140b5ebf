"""Near duplicates by SimHash fingerprints and covering locality-sensitive hashing.

A fingerprint has a bit for the majority of the hashes of a text's word
shingles.  Two texts are linked when their fingerprints differ in at most
``radius`` bits.  Links are found in tables that each compare only the bits
of one mask.  The masks are structured: every bit position gets a non-zero
vector of ``radius`` + 1 binary digits, and mask ``v`` keeps the positions
whose vector has an odd product with ``v``.  The vectors of any ``radius``
positions leave a ``v`` that is orthogonal to them all, so a pair within the
radius agrees on at least one whole mask: no link can be missed.
"""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.llm.bytetext import text_bytes
from barlake.llm.components import connected_components
from barlake.llm.storage import free_name, marked, stored
from barlake.session import cut_lineage, ship_package

BITS = 64
#: Fingerprints that one bucket may hold before it is divided by further masks.
BUCKET = 2048


def fingerprint(text: bytes, shingle: int, seed: int = 42) -> int:
    """The SimHash of a text: lower-case ASCII, words between white space.

    Repeated shingles count each time.  A text of fewer words than a shingle
    has one shingle of all its words; a text without words has fingerprint 0.
    """
    found = text.lower().split()
    if not found:
        return 0
    runs = zip(*(found[i:] for i in range(shingle))) if len(found) >= shingle else [found]
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(b" ".join(run), seed) for run in runs], "<u8")
    ones = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column | str, shingle: int) -> Column:
    """The fingerprint of a text column as a signed 64-bit number; null counts as empty."""

    def compute(texts: pa.Array) -> pa.Array:
        data, offsets = text_bytes(texts)
        prints = [fingerprint(data[a:b].tobytes(), shingle) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array(np.array(prints, np.uint64).view(np.int64))

    return F.arrow_udf(compute, "bigint")(text)


def covering_masks(radius: int, level: int = 0) -> list[int]:
    """The 2^(radius + 1) - 1 masks of one level; levels deal the vectors anew."""
    vectors = [1 + i % (2 ** (radius + 1) - 1) for i in range(BITS)]
    random.Random(level).shuffle(vectors)
    return [
        sum(1 << i for i, x in enumerate(vectors) if (x & v).bit_count() % 2) for v in range(1, 2 ** (radius + 1))
    ]


def bucket_links(prints: np.ndarray, radius: int) -> list[tuple[int, int]]:
    """Links that join all fingerprints of one bucket that can reach each other: a star for each set."""
    rest, found = np.sort(prints), []
    while rest.size > 1:
        root, front, rest = rest[0], rest[:1], rest[1:]
        while front.size and rest.size:
            near = (np.bitwise_count((front[:, None] ^ rest[None, :]).view(np.uint64)) <= radius).any(0)
            front, rest = rest[near], rest[~near]
            found += [(int(root), int(x)) for x in front]
    return found


def _links_column(members: str, radius: int) -> Column:
    kind = pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())]))

    def compute(groups: pa.Array) -> pa.Array:
        values, offsets = groups.flatten().to_numpy(), np.cumsum([0, *groups.value_lengths().to_pylist()])
        links = [bucket_links(values[a:b], radius) for a, b in zip(offsets[:-1], offsets[1:])]
        return pa.array([[{"a": a, "b": b} for a, b in x] for x in links], kind)

    return F.arrow_udf(compute, "array<struct<a:bigint,b:bigint>>")(members)


def fingerprint_links(prints: DataFrame, radius: int, bucket: int = BUCKET) -> DataFrame:
    """Links ``a``, ``b`` between distinct fingerprints (column ``print``) that join all within ``radius`` bits.

    A link stands for a chain of steps of at most ``radius`` bits.  A bucket
    of more than ``bucket`` members is not compared: its members go through
    the masks of the next level, over the bits they do not share yet.  Each
    level about halves those bits, so a bucket soon cannot hold more
    distinct fingerprints than ``bucket``.
    """
    state, parts, level = prints.select("print", F.lit(0).cast("long").alias("fixed")), [], 0
    while True:
        masks = F.array(*(F.lit(m - 2**64 if m >= 2**63 else m) for m in covering_masks(radius, level)))
        state = state.withColumn("mask", F.explode(masks)).selectExpr("print", "fixed | mask AS fixed")
        keyed = state.distinct() if level else state
        keyed = keyed.withColumn("shared", F.expr("print & fixed"))
        sizes = keyed.groupBy("fixed", "shared").count().where("count > 1")
        keyed = cut_lineage(keyed.join(sizes, ["fixed", "shared"]))
        groups = keyed.where(F.col("count") <= bucket).groupBy("fixed", "shared").agg(F.collect_list("print").alias("m"))
        parts.append(groups.select(F.explode(_links_column("m", radius)).alias("l")).select("l.a", "l.b"))
        state = keyed.where(F.col("count") > bucket).select("print", "fixed")
        if state.isEmpty():
            break
        level += 1
    links = parts[0]
    for part in parts[1:]:
        links = links.unionByName(part)
    return links.distinct()


def near_duplicates(
    docs: DataFrame, shingle: int = 5, radius: int = 3, text: str = "text", key: str = "doc_id", bucket: int = BUCKET
) -> tuple[DataFrame, dict[str, str]]:
    """Add to each row its fingerprint, its component and whether it is the one to keep.

    Returns the rows, stored, and the names of the added columns under
    ``fingerprint`` (signed 64-bit), ``component`` (smallest ``key`` that the
    row reaches through links, itself included) and ``keep``.  One row of
    each component is kept: the smallest key, the first read among equals.

    Texts that are null or have no words share fingerprint 0 and are linked
    like any other.  Rows with a null key take part; a component whose keys
    are all null has a null label.  Repeated rows are separate members of one
    component.  Copies never meet in a group: links join distinct
    fingerprints only.  Rows that are alone in their component are told by a
    broadcast set of marks, and their texts are neither stored nor shuffled:
    ``docs`` is read again for the result.
    """
    ship_package(docs.sparkSession)
    names = {n: free_name(docs, n) for n in ("fingerprint", "component", "keep")}
    fingerprints, row = fingerprint_column(text, shingle), free_name(docs, "row_number")
    found = stored(docs.select(F.xxhash64(text).alias("text_hash"), fingerprints.alias("print")), "fingerprints")
    prints = cut_lineage(found.groupBy("print").agg(F.count("*").alias("rows")))
    groups = connected_components(fingerprint_links(prints, radius, bucket)).withColumnRenamed("node", "print")
    shared = prints.join(groups, "print", "left").where("component IS NOT NULL OR rows > 1")
    shared = cut_lineage(shared.select("print", F.coalesce("component", "print").alias("component"), F.xxhash64("print").alias("hash")))
    found, likely = marked(found, F.xxhash64("print"), shared, "hash")
    hashes = stored(found.where(likely).select("text_hash").distinct(), "near-duplicate-hashes")
    docs_, likely = marked(docs, F.xxhash64(text), hashes, "text_hash")
    # Row numbers are fixed by storing the rows.
    near = docs_.where(likely).select(*docs.columns).withColumns({names["fingerprint"]: fingerprints, row: F.monotonically_increasing_id()})
    near = stored(near, "near-duplicates")
    first = F.min(F.struct(F.col("key").isNull().alias("none"), "key", "row"))
    members = near.select(F.col(names["fingerprint"]).alias("print"), F.col(key).alias("key"), F.col(row).alias("row"))
    firsts = members.groupBy("print").agg(first.alias("first"))
    heads = firsts.join(shared, "print").groupBy("component").agg(F.min("first").alias("head"))
    label = free_name(near, "label")
    labels = cut_lineage(shared.join(heads, "component").select(F.struct("print", "head").alias(label)))
    near = near.join(labels, F.col(names["fingerprint"]) == F.col(label)["print"], "left")
    head, single = F.col(label)["head"], F.col(label).isNull()
    alone = docs_.where(~likely).select(*docs.columns, fingerprints.alias(names["fingerprint"]), F.col(key).alias(names["component"]), F.lit(True).alias(names["keep"]))
    return near.select(
        *docs.columns,
        names["fingerprint"],
        F.when(single, F.col(key)).otherwise(head["key"]).alias(names["component"]),
        (single | (head["row"] == F.col(row))).alias(names["keep"]),
    ).unionByName(alone), names


def drop_near_duplicates(docs: DataFrame, shingle: int = 5, radius: int = 3, text: str = "text", key: str = "doc_id") -> DataFrame:
    """One row of each group of near duplicates, with the columns of ``docs``."""
    rows, names = near_duplicates(docs, shingle, radius, text, key)
    return rows.where(F.col(names["keep"])).select(*docs.columns)
