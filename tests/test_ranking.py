"""Distributed numbering and top/bottom k against plain Python orderings."""

import random

import pytest
from shiftlens.operators.ranking import (
    county_bottom_k,
    county_extremes,
    county_order,
    county_summary,
    county_top_k,
    number_within_groups,
)


@pytest.fixture(scope="module")
def counties(spark):
    rnd = random.Random(7)
    rows = []
    # One hot state with many counties, a few small ones, ties and NULL names.
    for state, n in (("HOT", 400), ("TWO", 2), ("FIFTEEN", 15), ("TWENTY FIVE", 25), ("ONE", 1)):
        for i in range(n):
            name = None if i % 97 == 5 else f"C{i % 180:03d}"
            rows.append((state, rnd.choice(["AA", "AB", None]), name, float(rnd.randint(-30, 30)) / 2))
    df = spark.createDataFrame(rows, "state string, state_po string, county_name string, dem_shift double")
    return df.dropDuplicates(["state", "state_po", "county_name"]).cache()


def python_order(rows):
    def key(r):
        return (-r.dem_shift, r.county_name is None, r.county_name or "", r.state_po is None, r.state_po or "")

    by_state = {}
    for r in rows:
        by_state.setdefault(r.state, []).append(r)
    return {s: sorted(v, key=key) for s, v in by_state.items()}


def test_positions_match_plain_sort(spark, counties):
    want = python_order(counties.collect())
    for blocks in (1, 3, 16):
        got = number_within_groups(counties, ["state"], county_order(), "position", "m", blocks=blocks).collect()
        for r in got:
            ordered = want[r.state]
            assert r.m == len(ordered)
            w = ordered[r.position]
            assert (w.state_po, w.county_name) == (r.state_po, r.county_name)


def test_top_bottom_and_extremes(spark, counties):
    want = python_order(counties.collect())
    top = {(r.state, r.rank): r.county_name for r in county_top_k(counties, 10).collect()}
    bottom = {(r.state, r.rank): r.county_name for r in county_bottom_k(counties, 10).collect()}
    for s, rows in want.items():
        for i, r in enumerate(rows[:10]):
            assert top[(s, i + 1)] == r.county_name
        for i, r in enumerate(reversed(rows[-10:])):
            assert bottom[(s, i + 1)] == r.county_name
    ext = county_extremes(counties, 10).groupBy("state").count().collect()
    assert {r.state: r["count"] for r in ext} == {"HOT": 20, "TWO": 2, "FIFTEEN": 15, "TWENTY FIVE": 20, "ONE": 1}
    allrows = county_extremes(counties, 10, show_all=True).count()
    assert allrows == counties.count()


def test_summary_lists(spark, counties):
    want = python_order(counties.collect())
    got = {r.state: r for r in county_summary(counties).collect()}
    for s, rows in want.items():
        assert got[s].top_counties == [r.county_name for r in rows[:3]]
        assert got[s].bottom_counties == [r.county_name for r in list(reversed(rows))[:3]]
        assert got[s].total_counties == len(rows)
