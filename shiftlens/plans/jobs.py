"""One job per report or table, each a function of (spark, data_dir).

``data_dir`` is the folder that holds the stored tables (``county_returns``,
``return_amendments``, ``return_files``, ``region_groups``), one Parquet
dataset each.  Every job reads what it needs by column name and returns a
DataFrame.  Jobs built on the trend rules first materialise their tallies
(one job over the fact rows); the rest of their plan stays lazy.  Jobs that
store results say so.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shiftlens.functions.text import percent_text, thousands, title_case
from shiftlens.operators import amendments as A
from shiftlens.operators import quality as Q
from shiftlens.operators import ranking as R
from shiftlens.operators import selection as S
from shiftlens.operators import summaries as M
from shiftlens.operators import trends as T
from shiftlens.operators.reconcile import reconcile
from shiftlens.operators.histories import history_groups, share_forecasts, share_histories
from shiftlens.operators.results import compared_places, election_results, shift_sources
from shiftlens.operators.staging import stage_returns, validation_report
from shiftlens.operators.standardize import standardize_returns
from shiftlens.operators.trend_checks import count_failures, check_items
from shiftlens.operators.trend_intervals import slope_intervals
from shiftlens.operators.trend_versions import state_trend_versions
from shiftlens.operators.vote_flows import party_vote_flows
from shiftlens.plans import marts, reports, views
from shiftlens.session import cut_lineage, job_dir, store_table, stored_table, warehouse_dir
from shiftlens.sources.csv_lines import parse_return_lines
from shiftlens.sources.tables import (
    read_amendments,
    read_raw_returns,
    read_region_groups,
    read_return_lines,
    read_returns,
    read_returns_csv,
    table_path,
)
from shiftlens.spec import DEFAULT_SPEC
from shiftlens.streaming.amendment_stream import stream_amendments_to_end
from shiftlens.streaming.file_stream import stream_return_files_to_end
from shiftlens.streaming.trend_stream import stream_trends_to_end

SPEC = DEFAULT_SPEC
#: After the 2020 election: a week, certification, the year's end and two years on.
REPORT_DATES = (dt.date(2020, 11, 10), dt.date(2020, 12, 1), dt.date(2021, 1, 1), dt.date(2023, 1, 1))


# ---------------------------------------------------------------- inputs


def returns_path(data_dir: str) -> str:
    return table_path(data_dir, "county_returns")


def staged(spark: SparkSession, data_dir: str) -> DataFrame:
    return stage_returns(read_returns(spark, returns_path(data_dir)))


def regions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_region_groups(spark, table_path(data_dir, "region_groups"))


def state_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.report_rows(T.state_trends(staged(spark, data_dir), SPEC), SPEC)


def county_report_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.report_rows(T.county_trends(staged(spark, data_dir), SPEC), SPEC)


def stored_county_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """The county report rows, computed once for jobs that rank them in several ways."""
    return cut_lineage(county_report_rows(spark, data_dir))


def region_rows(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """(state report rows tagged by region, every region name)."""
    rg = regions(spark, data_dir)
    return S.by_region(state_report_rows(spark, data_dir), rg, SPEC), S.region_names(rg, SPEC)


# ---------------------------------------------------------------- staging and quality


def run_stage_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Staged returns, stored as the ``staged_returns`` table (partitioned by year)."""
    return marts.store_staged(staged(spark, data_dir))


def run_standardize_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Returns in one spelling, stored as the ``standardized_returns`` table."""
    return store_table(standardize_returns(read_raw_returns(spark, returns_path(data_dir))), "standardized_returns")


def run_quarantine_invalid_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.write_quarantine(spark, returns_path(data_dir))


def run_returns_validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return validation_report(read_raw_returns(spark, returns_path(data_dir)))


def run_duplicate_return_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.duplicate_rows(read_raw_returns(spark, returns_path(data_dir)))


def run_inconsistent_county_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.inconsistent_county_totals(read_raw_returns(spark, returns_path(data_dir)))


def run_state_reporting_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reporting_patterns(staged(spark, data_dir), ["state", "year"], SPEC)


def run_county_reporting_patterns(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.reporting_patterns(staged(spark, data_dir), ["state", "county_name", "year"], SPEC)


def run_ignored_breakdown_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.ignored_breakdown_counties(staged(spark, data_dir), SPEC)


def run_approx_distinct_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_distinct_counties(staged(spark, data_dir))


def run_store_returns_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    out = warehouse_dir(spark) + "/staged_returns_by_year"
    return marts.store_returns_by_year(spark, returns_path(data_dir), out)


# ---------------------------------------------------------------- reconciliation and marts


def run_reporting_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.reporting_coverage(staged(spark, data_dir), SPEC)


def run_reconciled_state_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.reconciled_state_totals(staged(spark, data_dir), SPEC)


def run_reconciled_county_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.reconciled_county_totals(staged(spark, data_dir), SPEC)


def run_state_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.state_vote_shares(staged(spark, data_dir), SPEC)


def run_county_vote_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.county_vote_shares(staged(spark, data_dir), SPEC)


def run_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.state_trends(staged(spark, data_dir), SPEC)


def run_county_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.county_trends(staged(spark, data_dir), SPEC)


def run_build_trend_marts(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.build_trend_marts(spark, returns_path(data_dir), SPEC)


def run_trend_model_tests(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many places and rows of both trend tables were tested, and how many
    failed.  Those that failed are stored as ``trend_test_failures``."""
    rows = staged(spark, data_dir)
    _, states, counties = T.trend_marts(rows, SPEC)
    items = cut_lineage(check_items(rows, states, counties, SPEC))
    store_table(items.where("failed").drop("failed"), "trend_test_failures")
    return count_failures(items)


def run_csv_trends(spark: SparkSession, csv_path: str) -> DataFrame:
    """Build and store the marts from CSV files of returns; the stored state trends."""
    marts.store_marts(read_returns_csv(spark, csv_path), csv_path, SPEC)
    return stored_table(spark, marts.STATE_TABLE)


def run_stored_trend_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each state's shift beside its counties' mean shift, from the stored marts."""
    return M.state_county_gaps(*marts.current_marts(spark, returns_path(data_dir), SPEC), SPEC)


def run_election_results(spark: SparkSession, data_dir: str) -> DataFrame:
    return election_results(staged(spark, data_dir), SPEC)


def run_shift_sources(spark: SparkSession, data_dir: str) -> DataFrame:
    return shift_sources(staged(spark, data_dir), SPEC)


def run_publish_trend_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Name the returns ``election_data`` and publish the three models as views over it."""
    views.register_returns(spark, returns_path(data_dir))
    return views.publish_models(spark, spec=SPEC)


def run_county_history_groups(spark: SparkSession, data_dir: str, groups: int = 6) -> DataFrame:
    """Groups of counties whose lead-party shares went alike in all elections."""
    return history_groups(share_histories(staged(spark, data_dir), SPEC.cycle_years, SPEC), groups)


def run_county_share_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each county's forecast share in the coming election, with a test on the latest."""
    return share_forecasts(share_histories(staged(spark, data_dir), SPEC.cycle_years, SPEC), SPEC)


def run_party_vote_flows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, how each party's voters of the first year chose in the second."""
    return party_vote_flows(staged(spark, data_dir), SPEC)


def run_trend_line_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region, the line of shift on turnout change across counties, with its interval."""
    share = lambda side: F.lit(100.0) * F.col(f"votes_{side}") / F.col(f"total_{side}")
    points = compared_places(staged(spark, data_dir), SPEC).select(
        "state", F.to_json(F.struct("state", "county_name")).alias("key"),
        (F.col("total_to") - F.col("total_from")).cast("double").alias("x"), (share("to") - share("from")).alias("y"))
    groups = regions(spark, data_dir)
    return slope_intervals(S.by_region(points, groups, SPEC), S.region_names(groups, SPEC))


def run_state_turnout_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.state_turnout_totals(staged(spark, data_dir), SPEC)


def run_county_turnout_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.county_turnout_changes(staged(spark, data_dir), SPEC)


def run_region_cycle_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and consecutive election pair: states analysed, plain mean
    Democratic shift and states with a gain, from the every-cycle trends."""
    cycles = S.report_rows(T.all_cycle_state_trends(staged(spark, data_dir), SPEC), SPEC)
    tagged = S.by_region(cycles, regions(spark, data_dir), SPEC)
    return tagged.groupBy("region", "from_year", "to_year").agg(
        F.count(F.lit(1)).alias("states_analyzed"),
        F.avg("dem_shift").alias("avg_dem_shift"),
        F.count_if(F.col("dem_shift") > 0).alias("states_gained"),
    )


def run_state_margin_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.margin_changes(T.state_trends(staged(spark, data_dir), SPEC), county=False, spec=SPEC)


def run_county_margin_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.margin_changes(T.county_trends(staged(spark, data_dir), SPEC), county=True, spec=SPEC)


def run_region_cycle_flips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per region and consecutive election pair, the report states whose
    leading party changed."""
    cycles = S.report_rows(T.all_cycle_state_trends(staged(spark, data_dir), SPEC), SPEC)
    return T.cycle_flips(S.by_region(cycles, regions(spark, data_dir), SPEC), SPEC)


def run_county_cycle_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per report county, its longest run of consecutive election pairs with a
    Democratic gain, from the every-cycle county trends."""
    cycles = S.report_rows(T.all_cycle_county_trends(staged(spark, data_dir), SPEC), SPEC)
    return T.gain_streaks(cycles, county=True, spec=SPEC)


def run_mode_share_of_votes(spark: SparkSession, data_dir: str) -> DataFrame:
    return Q.mode_shares(staged(spark, data_dir), SPEC)


def run_state_mode_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state and voting mode reported in both years, how the mode's share
    of the state's per-mode votes changed from 2016 to 2020."""
    return Q.mode_share_shift(staged(spark, data_dir), SPEC)


def run_amendment_trend_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per state, original and amended Democratic shares and shift, and how
    far the amendment feed moved the shift."""
    original = T.state_trends(staged(spark, data_dir), SPEC)
    amended = T.state_trends(stage_returns(amended_returns(spark, data_dir)), SPEC)
    return T.trend_differences(original, amended, SPEC)


def run_overlapping_share_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.overlapping_share_states(T.state_vote_shares(staged(spark, data_dir), SPEC))


def run_state_rollup_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    tallies, state, _ = T.trend_marts(staged(spark, data_dir), SPEC)
    return T.state_rollup_differences(state, reconcile(tallies, county=True, spec=SPEC), SPEC)


def run_prefer_total_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.prefer_total_trends(staged(spark, data_dir), SPEC)


def run_prefer_total_county_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.prefer_total_county_trends(staged(spark, data_dir), SPEC)


def run_flipped_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.flips(T.state_trends(staged(spark, data_dir), SPEC), county=False, spec=SPEC)


def run_flipped_counties(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.flips(T.county_trends(staged(spark, data_dir), SPEC), county=True, spec=SPEC)


def run_all_cycle_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.all_cycle_state_trends(staged(spark, data_dir), SPEC)


def run_all_cycle_county_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.all_cycle_county_trends(staged(spark, data_dir), SPEC)


# ---------------------------------------------------------------- state overview


def run_region_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = region_rows(spark, data_dir)
    return rows


def run_explicit_state_selection(
    spark: SparkSession, data_dir: str, states: Sequence[str] | None = None, region: str | None = "Swing States"
) -> DataFrame:
    return S.explicit_state_selection(state_report_rows(spark, data_dir), regions(spark, data_dir), states, region, spec=SPEC)


def run_selectable_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ordered_states(state_report_rows(spark, data_dir))


def run_unassigned_states(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = S.unassigned_states(state_report_rows(spark, data_dir), regions(spark, data_dir), SPEC)
    return rows.select("state", "state_po", "dem_shift")


def run_state_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, names = region_rows(spark, data_dir)
    return M.kpis(rows, names)


def run_state_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked state table with shares as percent text and turnout with
    thousands separators.  One ordered window over the state rows (bounded
    by the number of states)."""
    rows = state_report_rows(spark, data_dir)
    w = Window.orderBy(F.col("dem_shift").desc_nulls_last(), F.col("state").asc_nulls_last(), F.col("state_po").asc_nulls_last())
    return rows.select(
        F.row_number().over(w).cast("bigint").alias("rank"),
        "state",
        "state_po",
        *[percent_text(c).alias(c) for c in ("dem_shift", "rep_shift", "dem_2016", "dem_2020", "rep_2016", "rep_2020")],
        thousands("turnout_change").alias("turnout_change"),
    )


def _region_series(rows: DataFrame, measure: str, nulls_last: bool) -> DataFrame:
    m = F.col(measure).asc_nulls_last() if nulls_last else F.col(measure).asc_nulls_first()
    w = Window.partitionBy("region").orderBy(m, F.col("state").asc_nulls_last(), F.col("state_po").asc_nulls_last())
    return rows.select("region", "state", "state_po", measure, F.row_number().over(w).cast("bigint").alias("position"))


def run_shift_series(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = region_rows(spark, data_dir)
    return _region_series(rows, "dem_shift", nulls_last=True)


def run_turnout_series(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = region_rows(spark, data_dir)
    return _region_series(rows, "turnout_change", nulls_last=True)


def run_state_share_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, _ = region_rows(spark, data_dir)
    rng = M.share_range(rows, ["region"], "dem_2016", "dem_2020")
    return rows.join(rng, "region").select(
        "region", "state", "state_po", "dem_2016", "dem_2020", "dem_shift", "line_low", "line_high"
    )


def run_turnout_trend_fit(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, names = region_rows(spark, data_dir)
    return M.trend_fit(rows, names)


def run_turnout_trend_points(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, names = region_rows(spark, data_dir)
    fit = M.trend_fit(rows, names)
    pts = M.fitted_points(rows, fit)
    return pts.select("region", "state", "state_po", "turnout_change", "dem_shift", "fitted")


def run_regional_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, names = region_rows(spark, data_dir)
    return M.correlation(rows, names)


def run_region_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    rows, names = region_rows(spark, data_dir)
    k = M.kpis(rows, names).drop("avg_label", "gained_label")
    fit = M.trend_fit(rows, names).drop("n")
    corr = M.correlation(rows, names).drop("n")
    rng = M.share_range(rows, ["region"], "dem_2016", "dem_2020")
    return (
        k.join(fit, "region", "left")
        .join(corr, "region", "left")
        .join(rng, "region", "left")
        .select(
            "region", "states_analyzed", "avg_dem_shift", "states_gained", "biggest_gain_state_po",
            "biggest_gain", "slope", "intercept", "r2", "correlation", "line_low", "line_high",
        )
    )


# ---------------------------------------------------------------- county deep dive


def run_drilldown_states(spark: SparkSession, data_dir: str) -> DataFrame:
    return S.ordered_states(county_report_rows(spark, data_dir))


def run_county_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.county_table(county_report_rows(spark, data_dir))


def run_county_top_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.county_top_k(county_report_rows(spark, data_dir), k)


def run_county_bottom_k(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.county_bottom_k(county_report_rows(spark, data_dir), k)


def run_county_extremes(spark: SparkSession, data_dir: str, k: int = 10, show_all: bool = False) -> DataFrame:
    return R.county_extremes(stored_county_rows(spark, data_dir), k, show_all)


def run_county_shift_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.county_shift_series(county_report_rows(spark, data_dir))


def run_county_trends_for_state(spark: SparkSession, data_dir: str, state: str | None = None) -> DataFrame:
    return R.county_trends_for_state(T.county_trends(staged(spark, data_dir), SPEC), state)


def run_county_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return R.county_summary(stored_county_rows(spark, data_dir))


def run_county_narrative(spark: SparkSession, data_dir: str) -> DataFrame:
    return reports.county_narrative(stored_county_rows(spark, data_dir), SPEC)


def run_county_display_names(spark: SparkSession, data_dir: str) -> DataFrame:
    names = T.county_trends(staged(spark, data_dir), SPEC).select("county_name").where(F.col("county_name").isNotNull()).distinct()
    return names.select("county_name", title_case("county_name").alias("display_name"))


def run_county_share_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = county_report_rows(spark, data_dir)
    return M.share_comparison(
        rows, ["state"], "dem_2016", "dem_2020", ["state", "state_po", "county_name", "dem_2016", "dem_2020", "dem_shift"]
    ).select("state", "state_po", "county_name", "dem_2016", "dem_2020", "dem_shift", "line_low", "line_high")


def run_county_outlier_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.outlier_shifts(county_report_rows(spark, data_dir))


def run_top_counties_nationwide(spark: SparkSession, data_dir: str, k: int = 10) -> DataFrame:
    return R.top_counties_nationwide(county_report_rows(spark, data_dir), k)


def run_region_county_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    rows = county_report_rows(spark, data_dir)
    members = regions(spark, data_dir).select("region", "state").distinct()
    return rows.join(members, "state", "inner").select(
        "region", "state", "state_po", "county_name", "dem_2016", "dem_2020", "dem_shift"
    )


def run_region_county_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    rg = regions(spark, data_dir)
    rows = S.by_region(county_report_rows(spark, data_dir), rg, SPEC)
    return M.county_group_summary(rows, S.region_names(rg, SPEC))


def run_approx_county_shift_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    return M.approx_shift_quantiles(county_report_rows(spark, data_dir))


def run_county_deep_dive_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every state's county deep dive as one section table."""
    return reports.county_deep_dive(stored_county_rows(spark, data_dir), SPEC)


def run_state_overview_report(
    spark: SparkSession, data_dir: str, region: str | None = "Swing States", states: Sequence[str] | None = None
) -> DataFrame:
    """The state overview for one region (or an explicit state list) as one section table."""
    return reports.state_overview(state_report_rows(spark, data_dir), regions(spark, data_dir), region, states, SPEC)


# ---------------------------------------------------------------- raw CSV files


def _parsed(spark: SparkSession, data_dir: str, **options) -> tuple[DataFrame, DataFrame]:
    return parse_return_lines(read_return_lines(spark, table_path(data_dir, "return_files")), **options)


def run_ingest_return_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parsed rows, stored as the ``ingested_returns`` table (and the
    malformed lines as ``quarantined_return_lines``)."""
    parsed, bad = _parsed(spark, data_dir, materialize=True)
    store_table(bad, "quarantined_return_lines")
    return store_table(parsed, "ingested_returns")


def run_return_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    lines = read_return_lines(spark, table_path(data_dir, "return_files"))
    parsed, malformed = parse_return_lines(lines, materialize=True)
    return Q.return_file_audit(parsed, malformed, lines, read_returns(spark, returns_path(data_dir)))


def run_quarantined_return_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return _parsed(spark, data_dir)[1]


# ---------------------------------------------------------------- amendments


def _amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_amendments(spark, table_path(data_dir, "return_amendments"))


def amended_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    base = read_raw_returns(spark, returns_path(data_dir))
    return A.apply_amendments(base, A.latest_amendments(_amendments(spark, data_dir)))


def run_latest_return_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.latest_amendments(_amendments(spark, data_dir))


def run_apply_return_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merged returns, stored as the ``current_returns`` table."""
    return store_table(amended_returns(spark, data_dir), "current_returns")


def run_amendment_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    base = read_raw_returns(spark, returns_path(data_dir))
    return A.amendment_changes(base, A.latest_amendments(_amendments(spark, data_dir)))


def run_county_amendment_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    returns = read_returns(spark, returns_path(data_dir))
    return A.amendment_exposure(returns, A.latest_amendments(_amendments(spark, data_dir)))


def run_amended_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.state_trends(stage_returns(amended_returns(spark, data_dir)), SPEC)


def run_amended_county_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    return T.county_trends(stage_returns(amended_returns(spark, data_dir)), SPEC)


def run_state_trend_versions(
    spark: SparkSession, data_dir: str, dates: Sequence[dt.date] = REPORT_DATES
) -> DataFrame:
    """The state trends as they were known on each date."""
    returns = read_raw_returns(spark, returns_path(data_dir))
    return state_trend_versions(returns, _amendments(spark, data_dir), dates, SPEC)


def run_late_amendments(spark: SparkSession, data_dir: str) -> DataFrame:
    return A.late_amendments(_amendments(spark, data_dir))


def run_incremental_trend_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    return marts.refresh_trends(spark, returns_path(data_dir), table_path(data_dir, "return_amendments"), SPEC)


# ---------------------------------------------------------------- streams
#
# Each stream job reads a stored table, one file or a folder of them, as a
# stream of arriving files, processes everything that has arrived and returns
# the published result.  Progress lives in a folder
# keyed by the inputs, so a rerun resumes instead of starting over.


def arriving_table(data_dir: str, name: str) -> str:
    """A stored table as a stream source: a pattern that only it matches, since
    a stream takes a single file only through a pattern."""
    return table_path(data_dir, f"[{name[0]}]{name[1:]}")


def run_stream_state_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_dir(spark, "state_trends_stream", returns_path(data_dir))
    return stream_trends_to_end(spark, arriving_table(data_dir, "county_returns"), folder, county=False)


def run_stream_county_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_dir(spark, "county_trends_stream", returns_path(data_dir))
    return stream_trends_to_end(spark, arriving_table(data_dir, "county_returns"), folder, county=True)


def run_stream_return_files(spark: SparkSession, data_dir: str) -> DataFrame:
    folder = job_dir(spark, "return_files_stream", table_path(data_dir, "return_files"))
    return stream_return_files_to_end(spark, arriving_table(data_dir, "return_files"), folder)


def run_stream_amendment_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    amend = table_path(data_dir, "return_amendments")
    folder = job_dir(spark, "amendment_upsert_stream", returns_path(data_dir), amend)
    base = read_raw_returns(spark, returns_path(data_dir))
    return stream_amendments_to_end(spark, base, arriving_table(data_dir, "return_amendments"), folder)
