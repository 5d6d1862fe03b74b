"""State trends as they were known on past dates.

An amendment counts on a date if it was received before that day began (UTC).
The returns are read and merged once for all dates: each row carries the dates
on which it was in force, and votes are tallied by those dates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.amendments import MERGED_COLUMNS, ROW_KEY, UPSERT
from shiftlens.operators.common import join_null_safe
from shiftlens.operators.reconcile import state_tallies, tag_pairs, vote_tallies
from shiftlens.operators.staging import is_valid_return
from shiftlens.operators.trends import name_years, trends_from_tagged
from shiftlens.session import cut_lineage
from shiftlens.spec import DEFAULT_SPEC, TrendSpec


def returns_by_date(returns: DataFrame, amendments: DataFrame, dates: Sequence[dt.date]) -> DataFrame:
    """The merged returns with ``known_on``, the places in ``dates`` of the days
    on which a row was in force.  Rows that never were are left out."""
    payload = F.struct("amended_at", "amendment_id", "action", "county_fips", "candidatevotes", "totalvotes")
    starts = [int(dt.datetime(d.year, d.month, d.day, tzinfo=dt.timezone.utc).timestamp()) for d in dates]
    winners = amendments.groupBy(*ROW_KEY).agg(F.array(*[
        F.max(F.when(F.col("received_at") < F.timestamp_seconds(F.lit(s)), payload)) for s in starts
    ]).alias("won"))
    places = F.sequence(F.lit(0), F.lit(len(dates) - 1))
    untouched = winners.select(*ROW_KEY, F.filter(places, lambda k: F.get("won", k).isNull()).alias("untouched"))
    base = join_null_safe(returns.select(*MERGED_COLUMNS), untouched, ROW_KEY, "left").select(
        *MERGED_COLUMNS, F.coalesce("untouched", places).alias("known_on"))
    added = winners.select(*ROW_KEY, F.posexplode("won").alias("place", "w")).where(F.col("w.action") == UPSERT)
    added = added.select(*ROW_KEY, "w.county_fips", "w.candidatevotes", "w.totalvotes", F.array("place").alias("known_on"))
    return base.where(F.size("known_on") > 0).unionByName(added)


def state_trend_versions(
    returns: DataFrame, amendments: DataFrame, dates: Sequence[dt.date], spec: TrendSpec = DEFAULT_SPEC
) -> DataFrame:
    """``as_of`` and the state trends known on each of ``dates``, of which there
    must be one at least.  A repeated date counts once."""
    dates = sorted(set(dates))
    if not dates:
        raise ValueError("state_trend_versions needs at least one date")
    merged = returns_by_date(returns, amendments, dates)
    valid = merged.where(is_valid_return())
    tallies = cut_lineage(vote_tallies(valid, spec.years, county=False, spec=spec, also_by=["known_on"]))
    versions = None
    for place, date in enumerate(dates):
        known = state_tallies(tallies.where(F.array_contains("known_on", place)))
        trends = name_years(trends_from_tagged(tag_pairs(known, [spec.years]), False, spec), spec)
        rows = trends.select(F.lit(date).alias("as_of"), "*")
        versions = rows if versions is None else versions.unionByName(rows)
    return versions
