"""Mixing sources to target weights, counted in words.

Each document gets a random key from its id.  Within a source, documents are
ordered by that key, and the mix takes them in this order until the source's
budget of words is used, starting over when the source is smaller than its
budget.  The key's range is cut into equal parts whose sizes are summed first;
only the part in which a budget ends is then looked at key by key.  So no
source is ever sorted or gathered as a whole, and texts are not shuffled.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.llm.storage import free_name, stored
from barlake.operators.ranking import global_rank

WORD = r"[^\x20\x09-\x0D]+"
#: Parts of the key range, as a power of two.
PART_BITS = 12


def word_count(text: str) -> Column:
    """Words between white space; null counts as none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(WORD)), F.lit(0)).cast("long")


def source_targets(totals: DataFrame, weights: tuple[float, ...] = (5, 2, 1), total: float = 1.5, repeat: float = 2) -> DataFrame:
    """Add ``target`` to one row per source (``source``, ``source_size``).

    ``weights`` are dealt to the sources in order of their names by code
    point, null last, starting over when used up.  The sources share
    ``total`` times all words by weight; none gets more than ``repeat`` times
    its own, and what it leaves is shared again among the others.
    """
    order = totals.withColumn("none", F.col("source").isNull())
    ranked = stored(global_rank(order, ["none", "source"], "rank").drop("none"), "source-totals")
    dealt = F.array(*(F.lit(float(w)) for w in weights))
    ranked = ranked.withColumn("weight", F.get(dealt, F.pmod(F.col("rank") - 1, F.lit(len(weights))).cast("int")))
    cap, words = F.col("source_size") * float(repeat), ranked.agg(F.sum("source_size")).first()[0] or 0
    level = 0.0
    while True:
        full = cap <= F.col("weight") * level
        used, rest = ranked.agg(F.sum(F.when(full, cap)), F.sum(F.when(~full, F.col("weight")))).first()
        share = (words * total - (used or 0)) / rest if rest else level
        if share <= level:
            return ranked.withColumn("target", F.least(F.col("weight") * level, cap)).drop("weight", "rank")
        level = share


def mix_sources(
    docs: DataFrame,
    weights: tuple[float, ...] = (5, 2, 1),
    total: float = 1.5,
    repeat: float = 2,
    text: str = "text",
    source: str = "source",
    key: str = "doc_id",
    seed: int = 0,
) -> tuple[DataFrame, dict[str, str]]:
    """Add ``size``, ``source_size``, ``target`` and ``taken`` (words) to each row; also returns their names.

    The words taken from a source add up to its rounded target.  Each
    document is taken whole as often as the source is used up, plus once more
    while the last, partial round lasts; the document at which the budget
    ends is taken in part.  Rows that share a key, null included, share that
    part by size, so repeated rows get equal parts.  Null texts have size 0.
    The result depends on ids, sizes and ``seed`` only.
    """
    names = {n: free_name(docs, n) for n in ("size", "source_size", "target", "taken")}
    random = F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.col(key)), 1)
    rows = docs.select(F.col(source).alias("source"), random.alias("key"), F.col(text).alias("text"))
    rows = rows.withColumn("part", F.shiftright("key", 63 - PART_BITS))
    parts = stored(rows.groupBy("source", "part").agg(F.sum(word_count("text")).alias("size")), "part-sizes")
    totals = parts.groupBy("source").agg(F.sum("size").alias("source_size"))
    plan = source_targets(totals, weights, total, repeat)
    budget = F.round("target").cast("long")
    plan = plan.withColumns({
        "rounds": F.when(F.col("source_size") > 0, F.expr("cast(round(target) AS bigint) div source_size")).otherwise(0),
        "rest": F.when(F.col("source_size") > 0, budget % F.col("source_size")).otherwise(0),
    })
    plan = stored(plan, "source-plan").withColumnRenamed("source", "_source")
    same = F.col("source").eqNullSafe(F.col("_source"))
    at_end = (F.col("before") <= F.col("rest")) & (F.col("rest") < F.col("before") + F.col("size"))

    def running(order: str) -> Column:
        return F.sum("size").over(Window.partitionBy("source").orderBy(order)) - F.col("size")

    ends = parts.withColumn("before", running("part")).join(plan, same).where(at_end)
    ends = stored(ends.select("source", "part", "before", "rest"), "last-parts").selectExpr(
        "source AS _source", "part AS _part", "before AS part_before", "rest"
    )
    keys = rows.join(ends, same & (F.col("part") == F.col("_part"))).groupBy("source", "key", "part_before", "rest")
    keys = keys.agg(F.sum(word_count("text")).alias("size"))
    keys = keys.withColumn("before", running("key") + F.col("part_before")).where(at_end)
    keys = keys.select(F.col("source").alias("_cut"), F.col("key").alias("cut_key"), F.col("size").alias("cut_size"), F.expr("rest - before").alias("cut_words"))
    plan = stored(plan.join(keys, F.col("_source").eqNullSafe(F.col("_cut")), "left").drop("_cut", "rest"), "mixing-plan")
    plan = plan.select(F.struct(*plan.columns).alias(free_name(docs, "plan")))
    p, size = F.col(plan.columns[0]), F.col(names["size"])
    last = (
        F.when(random < p["cut_key"], size)
        .when(random == p["cut_key"], F.floor(size * p["cut_words"].cast("decimal(20,0)") / p["cut_size"]).cast("long"))
        .otherwise(0)
    )
    mixed = docs.withColumn(names["size"], word_count(text)).join(plan, F.col(source).eqNullSafe(p["_source"]))
    return mixed.select(
        *docs.columns,
        size,
        p["source_size"].alias(names["source_size"]),
        p["target"].alias(names["target"]),
        (size * p["rounds"] + last).cast("long").alias(names["taken"]),
    ), names


def mixture(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), text: str = "text", **options) -> DataFrame:
    """The mixed training set: one row for each time a document is taken, with the columns of ``docs``.

    A document taken in part keeps its first words, joined by single spaces.
    """
    mixed, names = mix_sources(docs, weights, text=text, **options)
    size, taken = F.col(names["size"]), F.col(names["taken"])
    copy = free_name(mixed, "copy_words")
    mixed = mixed.where(taken > 0).withColumn(
        copy, F.explode(F.transform(F.sequence(F.lit(0), F.ceil(taken / size).cast("int") - 1), lambda i: F.least(size, taken - i * size)))
    )
    head = F.array_join(F.slice(F.regexp_extract_all(F.col(text), F.lit(WORD), F.lit(0)), F.lit(1), F.col(copy).cast("int")), " ")
    return mixed.withColumn(text, F.when(F.col(copy) < size, head).otherwise(F.col(text))).select(*docs.columns)
