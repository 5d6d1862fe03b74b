"""Merging the amendment feed into the returns.

The row key is (year, state, state_po, county_name, candidate, party, mode);
NULL matches NULL and text matches exactly.  The amendment in force for a
key is the one with the latest ``amended_at``, ties to the larger
``amendment_id``; arrival order does not matter, and a repeated delivery
(same ``amendment_id``, same row) changes nothing because it cannot change a
maximum.  Choosing the winner is therefore a single ``max`` of a struct per
key, which Spark combines map-side; no deduplication shuffle is needed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.numeric import percent_share
from shiftlens.operators.common import join_null_safe
from shiftlens.operators.key_filter import mark_candidates
from shiftlens.session import cut_lineage

ROW_KEY = ["year", "state", "state_po", "county_name", "candidate", "party", "mode"]
MERGED_COLUMNS = [
    "year", "state", "state_po", "county_name", "county_fips", "candidate", "party", "mode",
    "candidatevotes", "totalvotes",
]
UPSERT = "UPSERT"
DELETE = "DELETE"


def latest_amendments(amendments: DataFrame) -> DataFrame:
    """The winning amendment per row key."""
    payload = F.struct(
        F.col("amended_at"),
        F.col("amendment_id"),
        F.col("action"),
        F.col("county_fips"),
        F.col("candidatevotes"),
        F.col("totalvotes"),
    )
    win = amendments.groupBy(*ROW_KEY).agg(F.max(payload).alias("_w"))
    return win.select(
        *ROW_KEY,
        F.col("_w.amendment_id").alias("amendment_id"),
        F.col("_w.action").alias("action"),
        F.col("_w.county_fips").alias("county_fips"),
        F.col("_w.candidatevotes").alias("candidatevotes"),
        F.col("_w.totalvotes").alias("totalvotes"),
        F.col("_w.amended_at").alias("amended_at"),
    )


def split_amended(returns: DataFrame, winners: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The merged returns in two parts: rows that surely have no amendment, which
    are never shuffled, and all others.  The second part is small."""
    winners = cut_lineage(winners)
    marked = mark_candidates(returns.select(*MERGED_COLUMNS), winners, ROW_KEY, "_amended")
    perhaps = marked.where("_amended").select(*MERGED_COLUMNS)
    # Spark would move an anti join ahead of the filter, and so shuffle all returns.
    gone = winners.select(*ROW_KEY, F.lit(True).alias("_gone"))
    kept = join_null_safe(perhaps, gone, ROW_KEY, "left").where("_gone is null").select(*MERGED_COLUMNS)
    upserts = winners.where(F.col("action") == UPSERT).select(*MERGED_COLUMNS)
    return marked.where("not _amended").select(*MERGED_COLUMNS), kept.unionByName(upserts)


def apply_amendments(returns: DataFrame, winners: DataFrame) -> DataFrame:
    """Returns with every amended key replaced: base rows of a key with a
    winning amendment are removed (repeats included) and each winning upsert
    adds one row.  Other base rows pass through, repeats kept."""
    untouched, others = split_amended(returns, winners)
    return untouched.unionByName(others)


def amendment_changes(returns: DataFrame, winners: DataFrame) -> DataFrame:
    """What each winning amendment did: INSERT, UPDATE, DELETE or NOOP, with
    the number and summed votes of the base rows it hit.

    Base rows that surely have no amendment are left out first, so few others are
    aggregated.
    """
    winners = cut_lineage(winners)
    hit = mark_candidates(returns.select(*ROW_KEY, "candidatevotes"), winners, ROW_KEY, "_amended").where("_amended")
    base = hit.groupBy(*ROW_KEY).agg(
        F.count(F.lit(1)).alias("base_rows"),
        F.sum("candidatevotes").alias("old_votes"),
    )
    joined = join_null_safe(winners, base, ROW_KEY, "left")
    base_rows = F.coalesce(F.col("base_rows"), F.lit(0).cast("bigint"))
    change = (
        F.when((F.col("action") == UPSERT) & (base_rows == 0), F.lit("INSERT"))
        .when(F.col("action") == UPSERT, F.lit("UPDATE"))
        .when(base_rows > 0, F.lit("DELETE"))
        .otherwise(F.lit("NOOP"))
    )
    return joined.select(
        "amendment_id", *ROW_KEY, change.alias("change"), base_rows.alias("base_rows"),
        "old_votes", F.col("candidatevotes").alias("new_votes"),
    )


def late_amendments(amendments: DataFrame, lag: str = "1 day", blocks: int | None = None) -> DataFrame:
    """Amendments whose event time is behind the feed's watermark on arrival.

    Deliveries are ordered by (received_at, amendment_id), repeats counted
    once.  A row's watermark is the latest ``amended_at`` among rows strictly
    before it, minus ``lag``.  The running maximum is computed in parallel: a
    range-partitioned sort splits the feed into ordered blocks, a small table
    of per-block maxima gives each block the maximum of all earlier blocks,
    and a window inside each block finishes the job.  The blocks are
    checkpointed once so that both sides see the same range bounds.
    """
    spark = amendments.sparkSession
    n = blocks or int(spark.conf.get("spark.sql.shuffle.partitions"))
    feed = amendments.select("amendment_id", "amended_at", "received_at").dropDuplicates(["amendment_id"])
    order = [F.col("received_at").asc(), F.col("amendment_id").asc()]
    ranged = cut_lineage(feed.repartitionByRange(n, *order).withColumn("_pid", F.spark_partition_id()))
    block_max = ranged.groupBy("_pid").agg(F.max("amended_at").alias("_bmax"))
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    block_max = block_max.withColumn("_prior", F.max("_bmax").over(earlier)).select("_pid", "_prior")
    inside = Window.partitionBy("_pid").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max("amended_at").over(inside))
    joined = local.join(F.broadcast(block_max), "_pid", "left")
    mark = F.greatest(F.col("_prior"), F.col("_local"))
    out = joined.withColumn("watermark", mark - F.expr(f"INTERVAL {lag}"))
    return out.where(F.col("amended_at") < F.col("watermark")).select(
        "amendment_id", "amended_at", "received_at", "watermark"
    )


def amendment_exposure(returns: DataFrame, winners: DataFrame) -> DataFrame:
    """Per year and county, how many return rows the amendments in force replace
    or delete, and their share of all its rows.

    All rows are counted by county alone; only those that may have an amendment
    are joined to the amendments.
    """
    place = ["year", "state", "county_name"]
    winners = cut_lineage(winners)
    perhaps = mark_candidates(returns.select(*ROW_KEY), winners, ROW_KEY, "_amended").where("_amended")
    hit = join_null_safe(perhaps, winners.select(*ROW_KEY, "action"), ROW_KEY)
    rows = lambda action: F.count_if(F.col("action") == action)
    counted = returns.groupBy(*place).agg(
        F.count(F.lit(1)).alias("return_rows"), *[F.lit(0).cast("bigint").alias(c) for c in ("replaced_rows", "deleted_rows")])
    hits = hit.groupBy(*place).agg(
        F.lit(0).cast("bigint").alias("return_rows"), rows(UPSERT).alias("replaced_rows"), rows(DELETE).alias("deleted_rows"))
    per_county = counted.unionByName(hits).groupBy(*place).agg(
        *[F.sum(c).alias(c) for c in ("return_rows", "replaced_rows", "deleted_rows")])
    return per_county.withColumn(
        "exposure_pct", percent_share(F.col("replaced_rows") + F.col("deleted_rows"), "return_rows"))
