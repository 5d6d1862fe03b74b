"""Mix sources to target weights by balanced sampling with the cube method.

Each source has a target number of words.  Its documents are taken as often as
the target is larger than the source, rounded down, and some of them once more.
Which ones is drawn by the cube method: every document starts with the same
fractional chance, and the chances of three documents at a time move along the
one direction that keeps both the expected words and the expected documents, until
one of them is 0 or 1.  A few chances of each block stay open.  Those of all
blocks go through the same steps again, until one block is left of the source.
There the last chances are rounded, and a few documents are traded for each other to
bring the words to the target.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce
from itertools import groupby, islice
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.llm.stored import write_aside
from shiftlens.operators.common import join_null_safe

WEIGHTS = (5, 2, 1)
MOST_COPIES = 3
BLOCK_DOCUMENTS = 1000
WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_NEAR = 1e-9
#: One in so many documents of a block stays open for the next turn.
_OPEN_SHARE = 8
#: Documents that a task decides about at once.
_UNITS_AT_ONCE = 2000


def source_targets(sources: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES) -> DataFrame:
    """``sources`` (``source``, ``source_size``) with ``target``, its part of all words.

    The sources, by code point with null last, have ``weights`` in turn.  None
    gets more than ``most`` times its size; the excess goes to the others by
    weight.  So a target is the weight times one common level, or that limit, and
    the level is the highest that the sources give when those that reach
    their limit first are taken out one after the other.  There is one row for
    each source, so one task may hold them all.
    """
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, weights)), (place % len(weights) + 1).cast("int"))
    limit = F.col("source_size").cast("double") * most
    weighed = sources.withColumn("weight", weight)
    whole = Window.partitionBy()
    before = Window.orderBy(limit / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    taken = lambda x: F.coalesce(F.sum(x).over(before), F.lit(0))
    level = (F.sum("source_size").over(whole) - taken(limit)) / (F.sum("weight").over(whole) - taken(F.col("weight")))
    return weighed.withColumn("level", level).withColumn("level", F.max("level").over(whole)).withColumn(
        "target", F.least(F.col("level") * F.col("weight"), limit)).drop("level", "weight")


def move_chances(units: list[list], random: Random) -> None:
    """Move the chances of three units, [chance, size, ...], until one is 0 or 1.

    The sum of the chances stays, and that of chance times size.  Each chance
    keeps its expected value.
    """
    a, b, c = (u[1] for u in units)
    way = [c - b, a - c, b - a] if not a == b == c else [1, -1, 0]
    ahead = min((1 - u[0] if w > 0 else u[0]) / abs(w) for u, w in zip(units, way) if w)
    back = min((u[0] if w > 0 else 1 - u[0]) / abs(w) for u, w in zip(units, way) if w)
    step = ahead if random.random() * (ahead + back) < back else -back
    for unit, w in zip(units, way):
        chance = unit[0] + step * w
        unit[0] = 0.0 if chance < _NEAR else 1.0 if chance > 1 - _NEAR else chance


def land(units: list[list], open_units: list[list], words: float) -> None:
    """Round the chances that are still open, then trade documents for each other
    until the chosen ones have nearly ``words`` words."""
    for unit in sorted(open_units, key=lambda u: -u[1]):
        own = [sum(u[0] * u[1] for u in units if u is not unit) + end * unit[1] for end in (0.0, 1.0)]
        unit[0] = float(abs(own[1] - words) < abs(own[0] - words))
    inside, outside = ([u for u in units if u[0] == end] for end in (1.0, 0.0))
    above = sum(u[1] for u in inside) - words
    while inside and outside:
        change = np.subtract.outer([u[1] for u in outside], [u[1] for u in inside])
        new, old = np.unravel_index(np.abs(above + change).argmin(), change.shape)
        if abs(above + change[new, old]) >= abs(above):
            break
        above += change[new, old]
        inside[old][0], outside[new][0] = 0.0, 1.0
        inside[old], outside[new] = outside[new], inside[old]


def balance(units: list[list], random: Random, last: bool) -> None:
    """Decide about the units of one block, [chance, size, ...].

    A share of them stays undecided, to make up for differences later on; none if this
    is the ``last`` turn.
    """
    units = [u for u in units if 0 < u[0] < 1]
    words = sum(u[0] * u[1] for u in units)
    active = []
    for unit in units if last else units[len(units) // _OPEN_SHARE :]:
        active.append(unit)
        if len(active) == 3:
            move_chances(active, random)
            active = [u for u in active if 0 < u[0] < 1]
    if last:
        land(units, active, words)


def _decider(seed: int, turn: int):
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for batch in batches:
            names = [n for n in batch.schema.names if n not in ("chance", "size")]
            yield from map(list, zip(*[batch.column(n).to_pylist() for n in ("chance", "size", *names)]))

    def decided(batches: Iterator[pa.RecordBatch]) -> Iterator[list]:
        for (source, block, blocks), units in groupby(rows(batches), key=lambda u: tuple(u[3:])):
            random = Random(f"{seed} {turn} {block} {source}")
            while part := list(islice(units, _UNITS_AT_ONCE)):
                balance(part, random, last=blocks == 1)
                yield from part

    def decide(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = decided(batches)
        while part := list(islice(found, 10_000)):
            columns = list(zip(*part))
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, t) for c, t in zip(columns, (pa.float64(), pa.int64(), pa.int64(), pa.string()))],
                ["chance", "size", "doc_id", "source"])

    return decide


def mix_sources(
    docs: DataFrame, weights: tuple[int, ...] = WEIGHTS, most: int = MOST_COPIES,
    block_documents: int = BLOCK_DOCUMENTS, seed: int = 1,
) -> DataFrame:
    """How often the mix takes each document: ``doc_id``, ``source``, ``size`` (its
    words), ``source_size``, ``target`` (of its source) and ``copies``.

    The same documents always give the same mix, in whatever order they come.
    The words taken of a source come within a few words of its target, or within half
    of its longest document where that holds a large part of the source.
    ``block_documents`` must be 50 or more.  A null
    text has no words; a null source is a source.  Equal rows are documents of
    their own.  Other columns of ``docs`` are not used.
    """
    if block_documents < 50:
        raise ValueError("block_documents must be 50 or more")
    sized = write_aside(docs.select(
        F.col("doc_id").cast("long"), F.col("source").cast("string"),
        F.coalesce(F.regexp_count("text", F.lit(WORD_PATTERN)), F.lit(0)).cast("long").alias("size")))
    sources = sized.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("documents"))
    targets = write_aside(source_targets(sources, weights, most))
    ratio = F.coalesce(F.try_divide(F.col("target"), F.col("source_size")), F.lit(0.0))
    targets = targets.select(
        "source", "source_size", "target", F.floor(ratio).cast("int").alias("times"), (ratio - F.floor(ratio)).alias("chance"),
        F.ceil(F.col("documents") / block_documents).cast("long").alias("blocks"))
    left = join_null_safe(sized, targets.select("source", "chance", "blocks"), ["source"])
    most_blocks = targets.agg(F.max("blocks")).first()[0] or 1
    decided, turn = [], 0
    while True:
        block = F.pmod(F.xxhash64("doc_id", F.lit(turn)), F.col("blocks")).alias("block")
        found = write_aside(
            left.select("chance", "size", "doc_id", "source", block, "blocks").repartition("source", "block")
            .sortWithinPartitions("source", "block", F.xxhash64("doc_id", F.lit(seed)), "doc_id", "size", "chance")
            .mapInArrow(_decider(seed, turn), "chance double, size long, doc_id long, source string"))
        decided.append(found.where("chance in (0, 1)"))
        if most_blocks <= 1:
            break
        turn, most_blocks = turn + 1, -(-most_blocks // (_OPEN_SHARE - 1))
        remaining = reduce(lambda n, _: F.ceil(n / (_OPEN_SHARE - 1)).cast("long"), range(turn), F.col("blocks")).alias("blocks")
        left = join_null_safe(found.where("chance not in (0, 1)"), targets.select("source", remaining), ["source"])
    chosen = reduce(DataFrame.unionByName, decided)
    return join_null_safe(chosen, targets.drop("chance", "blocks"), ["source"]).select(
        "doc_id", "source", "size", "source_size", "target", (F.col("times") + F.col("chance").cast("int")).alias("copies"))
