"""Telling apart, without a shuffle, rows whose key may be in a long list from those whose key isn't.

A blocked Bloom filter is built from the list and broadcast.  It has about ten bits per key, up
to a fixed size; lists beyond that only let more rows pass for an exact join to sort out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, functions as F

KEYS_PER_BLOCK = 6       # of 64 bits
MOST_BLOCKS = 1 << 20    # about 40 MB per executor, for six million keys
BITS = 5                 # set per key, all in one block


def _bits(key: Column) -> Column:
    """The key's bits within its block; each takes six bits of a second hash."""
    word = F.lit(0).cast("long")
    for i in range(BITS):
        at = F.shiftright(F.xxhash64(key, F.lit("bits")), 6 * i).bitwiseAND(F.lit(63)).cast("int")
        word = word.bitwiseOR(F.call_function("shiftleft", F.lit(1).cast("long"), at))
    return word


def split_by_keys(rows: DataFrame, key: Column, listed: DataFrame, entry: Column) -> tuple[DataFrame, DataFrame]:
    """``rows`` whose ``key`` may be an ``entry`` of ``listed``, and all others.  NULL is in no list."""
    blocks = min(MOST_BLOCKS, listed.count() // KEYS_PER_BLOCK + 1)
    block = lambda c: F.pmod(F.xxhash64(c), F.lit(blocks))
    words = listed.where(entry.isNotNull()).groupBy(block(entry).alias("__block")).agg(F.bit_or(_bits(entry)).alias("__word"))
    tested = rows.withColumn("__bits", F.when(key.isNotNull(), _bits(key))).join(F.broadcast(words), block(key) == F.col("__block"), "left")
    possible = F.coalesce(F.col("__word").bitwiseAND(F.col("__bits")) == F.col("__bits"), F.lit(False))
    return tuple(tested.where(c).select(*rows.columns) for c in (possible, ~possible))
