"""Plan shape: no Python UDFs, one fact scan per trend job, pushed filters."""

import pytest

from conftest import sf
from shiftlens.operators.histories import share_histories
from shiftlens.operators.reconcile import vote_tallies
from shiftlens.operators.results import counted_votes
from shiftlens.operators.staging import stage_returns
from shiftlens.plans import jobs
from shiftlens.sources.tables import read_returns

# Streams run to their end first, the CSV job takes the path of a file, and two
# estimates solve small problems with numpy.
JOB_NAMES = [n for n in dir(jobs) if n.startswith("run_") and not n.startswith("run_stream") and n not in {
    "run_csv_trends", "run_party_vote_flows", "run_trend_line_intervals"}]


def plan_text(df):
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", JOB_NAMES)
def test_no_python_udfs(spark, name):
    text = plan_text(getattr(jobs, name)(spark, sf("0.001")))
    for marker in ("BatchEvalPython", "ArrowEvalPython", "PythonUDF", "MapInPandas", "FlatMapGroupsInPandas"):
        assert marker not in text, f"{name} uses {marker}"


def test_tallies_scan_once_with_pushed_filters(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    staged = stage_returns(read_returns(spark, f"{sf('0.001')}/county_returns.parquet"))
    text = plan_text(vote_tallies(staged, (2016, 2020)))
    assert text.count("FileScan parquet") == 1
    assert "GreaterThan(totalvotes,0)" in text and "IsNotNull(candidatevotes)" in text
    assert "In(year, [2016,2020])" in text
    assert "county_fips" not in text.split("ReadSchema")[1].split("\n")[0]


@pytest.mark.parametrize("name", ["run_state_trends", "run_county_trends", "run_all_cycle_county_trends", "run_prefer_total_trends"])
def test_trend_query_does_not_rescan_facts(spark, name):
    # The fact rows are read by the tallies' materialisation; the query itself
    # works on the materialised tallies only.
    text = plan_text(getattr(jobs, name)(spark, sf("0.001")))
    assert "county_returns" not in text


def test_top_k_uses_group_limit(spark):
    text = plan_text(jobs.run_county_top_k(spark, sf("0.001")))
    assert "WindowGroupLimit" in text


def test_histories_shuffle_sums_only(spark):
    # One row for each county and year, and then one for each county.
    text = plan_text(share_histories(jobs.staged(spark, sf("0.001")), jobs.SPEC.cycle_years))
    assert text.count("Exchange hashpartitioning") == 2 and "Window" not in text


def test_returns_are_shuffled_once_to_count_votes(spark):
    assert plan_text(counted_votes(jobs.staged(spark, sf("0.001")))).count("Exchange hashpartitioning") == 1
