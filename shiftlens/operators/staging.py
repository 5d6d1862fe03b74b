"""Staging: keep usable return rows and add each row's share of its county.

A row is usable when it has a vote count and a positive county total.  Rows
that fail go to a quarantine with the reason, so that staged plus quarantined
rows account for every input row exactly once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.numeric import percent_share
from shiftlens.sources.tables import RETURN_COLUMNS

STAGED_COLUMNS = [c for c, _ in RETURN_COLUMNS] + ["vote_share_pct"]

NULL_CANDIDATEVOTES = "NULL_CANDIDATEVOTES"
BAD_TOTALVOTES = "BAD_TOTALVOTES"


def is_valid_return() -> Column:
    """Votes present and a county total above zero (a NULL total fails)."""
    return F.col("candidatevotes").isNotNull() & (F.col("totalvotes") > 0)


def stage_returns(returns: DataFrame) -> DataFrame:
    """Nine returns columns, unchanged, plus ``vote_share_pct`` for valid rows.

    Nothing else is filtered or normalised: any year, party, mode or NULL text
    value passes through, and repeated rows stay repeated.
    """
    return returns.where(is_valid_return()).select(
        *[F.col(c) for c, _ in RETURN_COLUMNS],
        percent_share("candidatevotes", "totalvotes").alias("vote_share_pct"),
    )


def rejection_reason() -> Column:
    return (
        F.when(F.col("candidatevotes").isNull(), F.lit(NULL_CANDIDATEVOTES))
        .when(F.col("totalvotes").isNull() | (F.col("totalvotes") <= 0), F.lit(BAD_TOTALVOTES))
    )


def quarantine_invalid_returns(raw: DataFrame) -> DataFrame:
    """Rows that staging drops, every column unchanged, with the reason."""
    return raw.where(~F.coalesce(is_valid_return(), F.lit(False))).withColumn(
        "reason", rejection_reason()
    )


def validation_report(raw: DataFrame) -> DataFrame:
    """Per (year, state): rows read, kept, and dropped for each reason.

    One aggregation with map-side combine; NULL year or state is a group.
    """
    null_votes = F.col("candidatevotes").isNull()
    bad_total = F.col("candidatevotes").isNotNull() & ~F.coalesce(F.col("totalvotes") > 0, F.lit(False))
    agg = raw.groupBy("year", "state").agg(
        F.count(F.lit(1)).alias("rows_read"),
        F.count_if(null_votes).alias("null_votes"),
        F.count_if(bad_total).alias("bad_total"),
    )
    return agg.select(
        "year",
        "state",
        "rows_read",
        (F.col("rows_read") - F.col("null_votes") - F.col("bad_total")).alias("rows_kept"),
        "null_votes",
        "bad_total",
    )
