"""Trend tables under test, and trends as known on past dates."""

import datetime as dt
import os

import pytest

from conftest import data_root, sf
from shiftlens.operators.trend_checks import TESTS, count_failures, check_items
from shiftlens.plans import jobs
from shiftlens.session import stored_table

FOLDERS = [sf("0.001"), os.path.join(data_root(), "odd")]


def rows_of(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("folder", FOLDERS)
def test_versions_equal_merging_the_amendments_known_then(spark, folder):
    dates = [dt.date(2000, 1, 1), dt.date(2020, 12, 1), dt.date(2020, 12, 1), dt.date(2100, 1, 1)]
    found = jobs.run_state_trend_versions(spark, folder, dates).cache()
    expected = {
        dates[0]: jobs.run_state_trends(spark, folder),
        dates[1]: jobs.T.state_trends(jobs.stage_returns(jobs.A.apply_amendments(
            jobs.read_raw_returns(spark, jobs.returns_path(folder)),
            jobs.A.latest_amendments(jobs._amendments(spark, folder).where("received_at < timestamp'2020-12-01 00:00:00'"))))),
        dates[3]: jobs.run_amended_state_trends(spark, folder),
    }
    for date, trends in expected.items():
        assert rows_of(found.where(found.as_of == date).drop("as_of")) == rows_of(trends)
    assert found.select("as_of").distinct().count() == 3


def test_versions_need_a_date(spark):
    with pytest.raises(ValueError):
        jobs.run_state_trend_versions(spark, FOLDERS[0], [])


def test_failures_are_counted(spark):
    staged = spark.createDataFrame(
        [(2016, "A", "X"), (2020, "A", "Y"), (2020, "B", None), (2020, None, "Z"), (2012, "C", "X")],
        "year int, state string, county_name string")
    shares = "dem_2016 double, rep_2016 double, dem_2020 double, rep_2020 double"
    states = spark.createDataFrame(
        [("A", 50.0, 50.01, 1.0, None), ("A", 50.01, 50.01, 1.0, 1.0), (None, 1.0, 1.0, 99.0, 2.0)], f"state string, {shares}")
    counties = spark.createDataFrame(
        [("A", "X", 1.0, 1.0, 1.0, 1.0), ("A", None, 60.0, 60.0, 1.0, 1.0)], f"state string, county_name string, {shares}")
    items = check_items(staged, states, counties)
    assert rows_of(count_failures(items)) == [
        ("county_present", 2, 1), ("county_shares", 2, 1), ("county_unique", 1, 0),
        ("state_present", 2, 1), ("state_shares", 3, 2), ("state_unique", 1, 1)]
    nothing = check_items(staged.limit(0), states.limit(0), counties.limit(0))
    assert rows_of(count_failures(nothing)) == [(t, 0, 0) for t in sorted(TESTS)]


@pytest.mark.parametrize("folder", FOLDERS)
def test_failures_are_stored(spark, folder):
    counts = rows_of(jobs.run_trend_model_tests(spark, folder))
    stored = {r["test"]: r["count"] for r in stored_table(spark, "trend_test_failures").groupBy("test").count().collect()}
    assert [t for t, _, _ in counts] == sorted(TESTS)
    assert {t: n for t, _, n in counts if n} == stored
