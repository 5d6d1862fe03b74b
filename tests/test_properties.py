"""Invariants of the trend rules on small generated return tables."""

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from shiftlens.operators.staging import stage_returns
from shiftlens.operators.trends import county_trends, state_trends
from shiftlens.sources.tables import RETURN_COLUMNS

SCHEMA = ", ".join(f"{c} {t}" for c, t in RETURN_COLUMNS)
STATES = ["ALPHA", "BRAVO", "CHARLIE"]
MODES = ["TOTAL", "TOTAL", "ABSENTEE", "ELECTION DAY", None, "Total"]
PARTIES = ["DEMOCRAT", "REPUBLICAN", "OTHER", None]

row = st.tuples(
    st.sampled_from([2016, 2020, 2012]),
    st.sampled_from(STATES),
    st.sampled_from(["AA", "BB", None]),
    st.sampled_from(["NORTH", "SOUTH", None]),
    st.just("C"),
    st.sampled_from(PARTIES),
    st.sampled_from(MODES),
    st.one_of(st.none(), st.integers(0, 500)),
    st.one_of(st.none(), st.integers(-1, 1000)),
)
tables = st.lists(row, min_size=1, max_size=40)
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=lambda t: tuple((x is None, str(x)) for x in t))


@SETTINGS
@given(data=tables)
def test_row_order_and_partitions_do_not_matter(spark, data):
    df = spark.createDataFrame(data, SCHEMA)
    shuffled = spark.createDataFrame(list(reversed(data)), SCHEMA).repartition(5)
    assert rows(state_trends(stage_returns(df))) == rows(state_trends(stage_returns(shuffled)))
    assert rows(county_trends(stage_returns(df))) == rows(county_trends(stage_returns(shuffled)))


@SETTINGS
@given(data=tables, pick=st.integers(0, 1000), cut=st.integers(0, 500))
def test_splitting_a_breakdown_row_changes_nothing(spark, data, pick, cut):
    breakdowns = [i for i, r in enumerate(data) if r[6] not in (None, "TOTAL") and r[7] is not None]
    if not breakdowns:
        return
    i = breakdowns[pick % len(breakdowns)]
    r = data[i]
    a = min(cut, r[7])
    split = data[:i] + data[i + 1:] + [r[:7] + (a, r[8]), r[:7] + (r[7] - a, r[8])]
    before = spark.createDataFrame(data, SCHEMA)
    after = spark.createDataFrame(split, SCHEMA)
    assert rows(state_trends(stage_returns(before))) == rows(state_trends(stage_returns(after)))
    assert rows(county_trends(stage_returns(before))) == rows(county_trends(stage_returns(after)))


@SETTINGS
@given(data=tables, extra=st.lists(row, min_size=1, max_size=8))
def test_breakdowns_in_fully_covered_state_change_nothing(spark, data, extra):
    covered = [(2016, "DELTA", "DD", "N", "C", "DEMOCRAT", "TOTAL", 40, 100), (2020, "DELTA", "DD", "N", "C", "DEMOCRAT", "TOTAL", 50, 100)]
    added = [(r[0], "DELTA", "DD") + r[3:6] + ("ABSENTEE",) + r[7:] for r in extra]
    base = spark.createDataFrame(data + covered, SCHEMA)
    more = spark.createDataFrame(data + covered + added, SCHEMA)
    assert rows(state_trends(stage_returns(base))) == rows(state_trends(stage_returns(more)))
    assert rows(county_trends(stage_returns(base))) == rows(county_trends(stage_returns(more)))


@SETTINGS
@given(data=tables, state=st.sampled_from(STATES))
def test_state_filter_commutes_with_marts(spark, data, state):
    df = stage_returns(spark.createDataFrame(data, SCHEMA))
    after = county_trends(df).where(F.col("state") == state)
    before = county_trends(df.where(F.col("state") == state))
    assert rows(after) == rows(before)
    assert rows(state_trends(df).where(F.col("state") == state)) == rows(state_trends(df.where(F.col("state") == state)))


def test_no_rows_gives_no_trends(spark):
    empty = stage_returns(spark.createDataFrame([], SCHEMA))
    assert state_trends(empty).count() == 0 and county_trends(empty).count() == 0
