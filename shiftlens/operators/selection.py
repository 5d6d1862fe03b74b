"""Choosing report rows: by region group, by explicit state list, or all.

Region membership comes from the ``region_groups`` table (region, state).
Membership is exact text equality; a state may belong to several regions
(the swing group overlaps the four named regions), so a selection by region
is a join that can repeat a state once per region.  The membership table is
small and fixed; Spark's size-based planning broadcasts it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.operators.common import not_excluded
from shiftlens.spec import DEFAULT_SPEC, TrendSpec


def report_rows(trends: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Trend rows that go into reports: the excluded states left out."""
    return trends.where(not_excluded(spec))


def region_names(region_groups: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Every selectable region: the all-states label and each distinct region."""
    spark = region_groups.sparkSession
    all_label = spark.range(1).select(F.lit(spec.all_states_label).alias("region"))
    return all_label.unionByName(region_groups.select("region").distinct()).distinct()


def by_region(rows: DataFrame, region_groups: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per (region, row) whose state is a member of the region, plus
    every row under the all-states label.  ``region`` comes first."""
    members = region_groups.select("region", "state").where(F.col("state").isNotNull()).distinct()
    all_rows = rows.select(F.lit(spec.all_states_label).alias("region"), *rows.columns)
    grouped = rows.join(members, "state", "inner").select("region", *rows.columns)
    return all_rows.unionByName(grouped)


def select_states(
    rows: DataFrame,
    region_groups: DataFrame,
    region: str | None = None,
    states: Sequence[str] | None = None,
    spec: TrendSpec = DEFAULT_SPEC,
) -> DataFrame:
    """Rows for an explicit state list, which wins when non-empty; otherwise
    the rows of one region (the all-states label keeps everything)."""
    if states:
        return rows.where(F.col("state").isin(list(states)))
    if region is None or region == spec.all_states_label:
        return rows
    members = region_groups.where(F.col("region") == F.lit(region)).select("state").distinct()
    return rows.join(members, "state", "left_semi")


def first_states(rows: DataFrame, n: int) -> DataFrame:
    """The ``n`` smallest distinct non-NULL state values, as a one-column frame."""
    return rows.select("state").where(F.col("state").isNotNull()).distinct().orderBy("state").limit(n)


def explicit_state_selection(
    rows: DataFrame,
    region_groups: DataFrame,
    states: Sequence[str] | None = None,
    region: str | None = "Swing States",
    default_count: int = 3,
    spec: TrendSpec = DEFAULT_SPEC,
) -> DataFrame:
    """State list selection whose default is the first ``default_count``
    report states, so the list (not the region) applies by default."""
    if states is None:
        return rows.join(first_states(rows, default_count), "state", "left_semi")
    return select_states(rows, region_groups, region=region, states=states, spec=spec)


def unassigned_states(rows: DataFrame, region_groups: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Report rows in none of the named regions (the swing group does not count)."""
    named = region_groups.where(F.col("region").isin(list(spec.named_regions))).select("state").distinct()
    return rows.join(named, "state", "left_anti")


def ordered_states(rows: DataFrame) -> DataFrame:
    """Distinct state values numbered from 1 in binary (code point) order.

    The distinct state list is bounded by the number of states, so one
    ordered window over it is cheap.
    """
    distinct = rows.select("state").distinct()
    position = F.row_number().over(Window.orderBy(F.col("state").asc_nulls_first())).cast("bigint")
    return distinct.select("state", position.alias("position"))
