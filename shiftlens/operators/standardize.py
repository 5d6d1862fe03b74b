"""Bring returns to one spelling and merge the rows that then are equal.

The trend rules compare text exactly, so ``Total`` and ``TOTAL `` are not ``TOTAL``
to them, and repeated rows count repeatedly.  Standardized returns have neither.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.key_filter import mark_candidates
from shiftlens.session import cut_lineage, write_aside
from shiftlens.sources.tables import RAW_RETURN_COLUMNS

#: Every character that is white space by Unicode's definition.
WHITE_SPACE = "".join(map(chr, (*range(9, 14), 32, 0x85, 0xA0, 0x1680, *range(0x2000, 0x200B), 0x2028, 0x2029, 0x202F, 0x205F, 0x3000)))


def standard_text(text: str) -> Column:
    """Upper case without outer white space; inner spaces and accents stay."""
    return F.upper(F.btrim(text, F.lit(WHITE_SPACE)))


def standardize_returns(raw: DataFrame) -> DataFrame:
    """The twelve returns columns in standard form, and ``source_rows``.

    A missing ``state_po`` is filled in where the state's other rows agree on
    one code.  Nothing is filtered: ``source_rows`` adds up to the input rows.
    The standard text is written aside, as several steps read it.  Rows are counted by a
    hash first.  Only those whose hash recurs can be equal and are brought together.
    """
    columns = [c for c, _ in RAW_RETURN_COLUMNS]
    rows = write_aside(raw.select(*[(standard_text(c) if t == "string" else F.col(c)).alias(c) for c, t in RAW_RETURN_COLUMNS]))
    codes = (
        rows.where("state is not null and state_po is not null").groupBy("state")
        .agg(F.min("state_po").alias("lo"), F.max("state_po").alias("hi"))
        .where("lo = hi").select("state", F.col("lo").alias("code"))
    )
    # The code is left out of the hash, as it may still be filled in.
    hashed = rows.withColumn("_hash", F.xxhash64(*[c for c in columns if c != "state_po"]))
    recurring = cut_lineage(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    # At most one row for each state.
    filled = hashed.join(F.broadcast(codes), "state", "left").withColumn("state_po", F.coalesce("state_po", "code"))
    marked = mark_candidates(filled, recurring, ["_hash"], "_recurs")
    merged = marked.where("_recurs").groupBy(*columns).agg(F.count(F.lit(1)).alias("source_rows"))
    return marked.where("not _recurs").select(*columns, F.lit(1).cast("bigint").alias("source_rows")).unionByName(merged)
