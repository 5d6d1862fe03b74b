"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.session import cut_lineage

ROWS_A_TASK = 20_000


def gather(df: DataFrame, rows: int) -> DataFrame:
    """``df`` in no more tasks than ``rows`` rows are worth.

    Steps over small tables would otherwise write a file for each pair of tasks,
    most of them empty.  Large tables stay as they are.
    """
    return df.coalesce(max(1, -(-rows // ROWS_A_TASK)))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for the ends of ``links``.

    ``links`` has ``a`` and ``b``.  In each step every node hands the smallest
    of its neighbours and itself first to its larger neighbours, then to its
    smaller ones.  The links become stars around the smallest nodes in a number
    of steps that grows with the logarithm of a component's width.  No step
    gathers a node's neighbours in one task: minima are combined before the
    shuffle, and each step's links are stored on the shared checkpoint folder.
    """
    links = cut_lineage(links.where("a <> b").select(
        F.greatest("a", "b").alias("node"), F.least("a", "b").alias("to")).distinct())
    size = links.count()
    links = gather(links, size)
    before = None
    while True:
        both = links.unionByName(links.select(F.col("to").alias("node"), F.col("node").alias("to")))
        least = both.groupBy("node").agg(F.least(F.min("to"), F.col("node")).alias("least"))
        large = both.where("to > node").join(least, "node").select(F.col("to").alias("node"), F.col("least").alias("to"))
        large = gather(gather(large.where("node <> to"), size).distinct(), size)
        least = large.groupBy("node").agg(F.min("to").alias("least"))
        small = gather(large.join(least, "node"), size).select(F.explode(F.array(
            F.struct(F.col("to").alias("node"), F.col("least").alias("to")),
            F.struct("node", F.col("least").alias("to")),
        )).alias("x")).select("x.*")
        links = cut_lineage(gather(small.where("node <> to").distinct(), size))
        state = links.agg(F.count("*"), F.sum(F.xxhash64("node", "to").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = links.select(F.col("to").alias("node")).distinct()
    return links.select("node", F.col("to").alias("component")).unionByName(
        roots.select("node", F.col("node").alias("component")))
