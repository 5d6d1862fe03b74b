"""Orderings and positions of counties within their state.

The county order is: Democratic shift descending, ties by county name
ascending with NULL last, then state_po ascending.  Positions count from 0.

Two strategies, chosen by what is asked:

* Top or bottom *k* per state uses ``row_number() <= k``, which Spark plans
  as a ``WindowGroupLimit``: every task keeps at most *k* rows per state
  before the shuffle, so no task ever holds a whole state.
* A full numbering of every county (tables, series) uses
  :func:`number_within_groups`: a range-partitioned sort spreads even the
  largest state over many tasks, a small table of per-block counts gives
  each block its offset, and a row's position is its block offset plus its
  place inside the block.  The sorted blocks are checkpointed once so that
  the counts and the rows agree on the blocks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.operators.common import join_null_safe
from shiftlens.session import cut_lineage


def county_order(shift: str = "dem_shift") -> list[Column]:
    return [F.col(shift).desc_nulls_last(), F.col("county_name").asc_nulls_last(), F.col("state_po").asc_nulls_last()]


def reversed_county_order(shift: str = "dem_shift") -> list[Column]:
    return [F.col(shift).asc_nulls_first(), F.col("county_name").desc_nulls_first(), F.col("state_po").desc_nulls_first()]


def number_within_groups(
    df: DataFrame,
    group_cols: Sequence[str],
    order: Sequence[Column],
    name: str = "position",
    size_name: str | None = None,
    blocks: int | None = None,
) -> DataFrame:
    """Add ``name``, the 0-based place of each row in ``order`` within its
    group, and optionally ``size_name``, the group's row count.

    The order must be total within a group (add key columns as tie-breakers)
    so that the numbering is deterministic on recomputation.  The per-block
    count table has at most ``blocks + groups`` rows.
    """
    group_cols = list(group_cols)
    spark = df.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sort_exprs = [F.col(g).asc_nulls_first() for g in group_cols] + list(order)
    # Materialised once: the block counts and the rows must see the same
    # range bounds and row ids, which two separate samplings would not give.
    ranged = cut_lineage(
        df.repartitionByRange(n, *sort_exprs)
        .sortWithinPartitions(*sort_exprs)
        .withColumn("_rid", F.monotonically_increasing_id())
        .withColumn("_pid", F.spark_partition_id())
    )
    counts = ranged.groupBy("_pid", *group_cols).agg(F.min("_rid").alias("_first"), F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    if size_name:
        counts = counts.withColumn(size_name, F.sum("_n").over(Window.partitionBy(*group_cols)))
    joined = join_null_safe(ranged, F.broadcast(counts), ["_pid", *group_cols])
    out = joined.withColumn(name, (F.col("_offset") + F.col("_rid") - F.col("_first")).cast("bigint"))
    return out.drop("_rid", "_pid", "_first", "_n", "_offset")


def county_positions(counties: DataFrame, size_name: str | None = None) -> DataFrame:
    """Every county row with its 0-based position within its state."""
    return number_within_groups(counties, ["state"], county_order(), "position", size_name)


def top_k(counties: DataFrame, k: int, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """The first ``k`` rows per state in ``order``, numbered from 1."""
    w = Window.partitionBy("state").orderBy(*order)
    return counties.withColumn(name, F.row_number().over(w).cast("bigint")).where(F.col(name) <= k)


def county_top_k(counties: DataFrame, k: int = 10) -> DataFrame:
    return top_k(counties, k, county_order()).select("state", "rank", "state_po", "county_name", "dem_shift")


def county_bottom_k(counties: DataFrame, k: int = 10) -> DataFrame:
    """The last ``k`` counties per state; rank 1 is the lowest shift."""
    return top_k(counties, k, reversed_county_order()).select("state", "rank", "state_po", "county_name", "dem_shift")


def state_sizes(counties: DataFrame) -> DataFrame:
    return counties.groupBy("state").agg(F.count(F.lit(1)).alias("_m"))


def county_extremes(counties: DataFrame, k: int = 10, show_all: bool = False) -> DataFrame:
    """Top ``k`` and bottom ``k`` counties per state, each once, with their
    positions; every county when ``show_all``."""
    cols = ["state", "position", "state_po", "county_name", "dem_shift"]
    if show_all:
        return county_positions(counties).select(*cols)
    top = top_k(counties, k, county_order(), "_r").withColumn("position", F.col("_r") - 1)
    bottom = join_null_safe(top_k(counties, k, reversed_county_order(), "_r"), state_sizes(counties), ["state"])
    bottom = bottom.withColumn("position", F.col("_m") - F.col("_r"))
    return top.select(*cols).unionByName(bottom.select(*cols)).distinct()


def county_table(counties: DataFrame) -> DataFrame:
    return county_positions(counties).select(
        "state", "position", "state_po", "county_name", "dem_shift", "rep_shift",
        "dem_2016", "dem_2020", "rep_2016", "rep_2020",
    )


def county_shift_series(counties: DataFrame) -> DataFrame:
    """Counties by ascending shift, counted from 0 at the lowest."""
    pos = county_positions(counties, size_name="_m")
    return pos.select(
        "state",
        (F.col("_m") - 1 - F.col("position")).cast("bigint").alias("series_position"),
        "state_po",
        "county_name",
        "dem_shift",
    )


def busiest_state(counties: DataFrame) -> DataFrame:
    """The non-NULL state value with the most rows, ties to the smallest."""
    return (
        counties.where(F.col("state").isNotNull())
        .groupBy("state")
        .count()
        .orderBy(F.col("count").desc(), F.col("state").asc())
        .limit(1)
        .select("state")
    )


def county_trends_for_state(counties: DataFrame, state: str | None = None) -> DataFrame:
    """One state's county rows, numbered from 0 by the county order.

    The state is compared as a value (never spliced into query text), so any
    name, quotes included, is safe; an unknown state gives no rows.
    """
    if state is None:
        chosen = counties.join(busiest_state(counties), "state", "left_semi")
    else:
        chosen = counties.where(F.col("state") == F.lit(state))
    pos = county_positions(chosen)
    return pos.select(
        "position", "state", "state_po", "county_name",
        "dem_2016", "dem_2020", "rep_2016", "rep_2020", "dem_shift", "rep_shift",
    )


def top_counties_nationwide(counties: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` largest shifts across all states (a top-k, planned as
    ``TakeOrderedAndProject``), ranked from 1."""
    order = [
        F.col("dem_shift").desc_nulls_last(),
        F.col("state").asc_nulls_last(),
        F.col("county_name").asc_nulls_last(),
        F.col("state_po").asc_nulls_last(),
    ]
    top = counties.orderBy(*order).limit(k)
    return top.select(
        F.row_number().over(Window.orderBy(*order)).cast("bigint").alias("rank"),
        "state", "state_po", "county_name", "dem_shift",
    )


def county_summary(counties: DataFrame, n: int = 3) -> DataFrame:
    """Per state: counties, counties with a gain, mean shift, and the names of
    the ``n`` strongest and ``n`` weakest counties (weakest first)."""
    stats = counties.groupBy("state").agg(
        F.count(F.lit(1)).alias("total_counties"),
        F.count_if(F.col("dem_shift") > 0).alias("counties_gained"),
        F.avg("dem_shift").alias("avg_dem_shift"),
    )

    def names(order, alias):
        ranked = top_k(counties, n, order, "_r")
        return ranked.groupBy("state").agg(
            F.transform(
                F.array_sort(F.collect_list(F.struct(F.col("_r"), F.col("county_name")))),
                lambda s: s["county_name"],
            ).alias(alias)
        )

    out = join_null_safe(stats, names(county_order(), "top_counties"), ["state"], "left")
    out = join_null_safe(out, names(reversed_county_order(), "bottom_counties"), ["state"], "left")
    return out.select("state", "total_counties", "counties_gained", "avg_dem_shift", "top_counties", "bottom_counties")
