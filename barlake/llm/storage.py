"""Intermediate tables in the shared storage of the cluster."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.session import scratch_path

#: Leading bits of a hash that a broadcast set of prefixes may tell apart: it has at most 2^20 rows.
PREFIX_BITS = 20


def prefix(hashed: Column | str) -> Column:
    return F.shiftrightunsigned(hashed, 64 - PREFIX_BITS).cast("int")


def likely(hashes: DataFrame, column: str) -> DataFrame:
    """The hash prefixes that occur, to broadcast: rows with others need not be shuffled to be ruled out."""
    return F.broadcast(hashes.select(prefix(column).alias("_prefix")).distinct())


#: Size of a broadcast set of marks, as a power of two: 16 MB, however many hashes are marked.
MARK_BITS = 27


def _place(hashed: Column) -> tuple[Column, Column]:
    """The bitmap (of 2^15 bits) and the bit in it that stand for a hash."""
    mark = F.shiftrightunsigned(hashed, 64 - MARK_BITS)
    return F.shiftright(mark, 15).cast("int"), mark.bitwiseAND(F.lit(32767)).cast("int")


def marked(rows: DataFrame, hashed: Column, hashes: DataFrame, column: str) -> tuple[DataFrame, Column]:
    """Tell without a shuffle which ``rows`` may have a hash that is in ``hashes``; returns the rows and that condition.

    True for all that have one, and for few others while less than 2^27 hashes
    are marked.
    """
    bitmap, bit = _place(F.col(column))
    marks = hashes.groupBy(bitmap.alias("bitmap")).agg(F.bitmap_construct_agg(bit).alias("bits"))
    names = [free_name(rows, n) for n in ("mark_bitmap", "mark_bits")]
    bitmap, bit = _place(hashed)
    rows = rows.join(F.broadcast(marks.toDF(*names)), bitmap == F.col(names[0]), "left")
    byte = F.conv(F.hex(F.substring(F.col(names[1]), F.floor(bit / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
    return rows, F.coalesce(F.expr("1").bitwiseAND(F.call_function("shiftright", byte, bit % 8)) == 1, F.lit(False))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet to the shared folder and return it read back.

    Later jobs start from the files: lost executors cost no recomputation of
    what came before, and values such as generated row ids stay fixed.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` is called so (case is ignored)."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
