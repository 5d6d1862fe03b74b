"""Set rows aside before a join when their keys are surely not on its other side.

A large table that joins few keys then shuffles only the rows that may match.
The keys are hashed to places in a string of bits, about 16 for each key, which every
executor gets.  A row whose bit is off has no match.  One whose bit is on may have
one, so the join still has to decide.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BITS_PER_KEY = 16
#: Words of 64 bits in a block, and the most bits of a filter (128 MB).  More keys
#: than these suit are still right: more rows go through the join.
_BLOCK_WORDS = 512
_MOST_BITS = 1 << 30


def mark_candidates(rows: DataFrame, others: DataFrame, keys: Sequence[str], name: str) -> DataFrame:
    """``rows`` with the boolean ``name``: false only if no row of ``others`` has its keys.

    NULL matches NULL.  The keys need the same types on both sides.  ``others`` is
    read twice, so it should be stored.
    """
    bits = 64 * _BLOCK_WORDS
    least = min(BITS_PER_KEY * others.count(), _MOST_BITS)
    while bits < least:
        bits *= 2
    place = F.xxhash64(*keys).bitwiseAND(F.lit(bits - 1))
    # Words without a key are there too, so that a word's number is its place in the block.
    words = (
        others.select(place.alias("_place"))
        .selectExpr("shiftright(_place, 6) as _word", "shiftleft(1L, cast(_place & 63 as int)) as _bits")
        .unionByName(others.sparkSession.range(bits // 64).selectExpr("id as _word", "0L as _bits"))
        .groupBy("_word").agg(F.bit_or("_bits").alias("_bits"))
    )
    blocks = words.groupBy(F.expr(f"_word div {_BLOCK_WORDS}").alias("_block")).agg(
        F.array_sort(F.collect_list(F.struct("_word", "_bits"))).getField("_bits").alias("_words"))
    placed = rows.withColumn("_place", place).withColumn("_block", F.expr(f"_place div {64 * _BLOCK_WORDS}"))
    on = F.expr(f"getbit(_words[cast(shiftright(_place, 6) % {_BLOCK_WORDS} as int)], cast(_place & 63 as int)) = 1")
    return placed.join(F.broadcast(blocks), "_block").select(*rows.columns, on.alias(name))
