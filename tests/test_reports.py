"""Queries without a fixed output, checked against their building blocks or a
plain Python rule."""

import unicodedata

from pyspark.sql import functions as F

from compare import rows_of_spark
from conftest import sf
from shiftlens.plans import jobs


def python_title(name: str) -> str:
    out, prev_letter = [], False
    for ch in name:
        letter = unicodedata.category(ch).startswith("L")
        if letter:
            out.append(ch.upper() if not prev_letter else ch.lower())
        else:
            out.append(ch)
        prev_letter = letter
    return "".join(out)


def key(r):
    return tuple((x is None, str(x)) for x in r)


def test_display_names_follow_the_rule(spark):
    d = sf("0.01")
    got = {r.county_name: r.display_name for r in jobs.run_county_display_names(spark, d).collect()}
    names = {r.county_name for r in jobs.run_county_trends(spark, d).where(F.col("county_name").isNotNull()).collect()}
    assert set(got) == names
    for n in names:
        assert got[n] == python_title(n), n
    assert any(not n.isascii() for n in names) and any("'" in n for n in names)


def test_narrative_states_its_figures(spark):
    d = sf("0.001")
    summary = {r.state: r for r in jobs.run_county_summary(spark, d).collect()}
    names = {r.county_name: r.display_name for r in jobs.run_county_display_names(spark, d).collect()}
    rows = jobs.run_county_narrative(spark, d).collect()
    assert {r.state for r in rows} == set(summary)
    for r in rows:
        s = summary[r.state]
        assert f"up in {s.counties_gained} counties of {s.total_counties}" in r.narrative
        for c in s.top_counties + s.bottom_counties:
            if c is not None:
                assert names[c] in r.narrative


def test_deep_dive_sections_match_single_queries(spark):
    d = sf("0.001")
    report = jobs.run_county_deep_dive_report(spark, d).cache()
    ext = report.where("section = 'extremes'").select("state", "position", "state_po", "county_name", F.col("value").alias("dem_shift"))
    assert sorted(rows_of_spark(ext), key=key) == sorted(rows_of_spark(jobs.run_county_extremes(spark, d)), key=key)
    table = report.where("section = 'county_table' AND measure = 'rep_shift'").select(
        "state", "position", "state_po", "county_name", F.col("value").alias("rep_shift")
    )
    want = jobs.run_county_table(spark, d).select("state", "position", "state_po", "county_name", "rep_shift")
    assert sorted(rows_of_spark(table), key=key) == sorted(rows_of_spark(want), key=key)
    series = report.where("section = 'series'").select("state", F.col("position").alias("series_position"), "state_po", "county_name", F.col("value").alias("dem_shift"))
    assert sorted(rows_of_spark(series), key=key) == sorted(rows_of_spark(jobs.run_county_shift_series(spark, d)), key=key)


def test_state_overview_matches_single_queries(spark):
    d = sf("0.001")
    report = jobs.run_state_overview_report(spark, d, region="Swing States").cache()
    kp = {r.measure: r.value for r in report.where("section = 'kpis'").collect()}
    want = [r for r in jobs.run_state_kpis(spark, d).collect() if r.region == "Swing States"][0]
    assert kp["states_analyzed"] == want.states_analyzed and kp["states_gained"] == want.states_gained
    assert abs(kp["avg_dem_shift"] - want.avg_dem_shift) < 1e-9
    fit = {r.measure: r.value for r in report.where("section = 'trend_line'").collect()}
    wfit = [r for r in jobs.run_turnout_trend_fit(spark, d).collect() if r.region == "Swing States"][0]
    assert abs(fit["slope"] - wfit.slope) < 1e-12 and abs(fit["intercept"] - wfit.intercept) < 1e-9
    series = report.where("section = 'dem_shift_series'").select("state", "state_po", F.col("value").alias("dem_shift"), "position")
    wseries = jobs.run_shift_series(spark, d).where("region = 'Swing States'").drop("region")
    assert sorted(rows_of_spark(series), key=key) == sorted(rows_of_spark(wseries), key=key)
    listed = jobs.run_state_overview_report(spark, d, states=["CALDERRA"])
    assert {r.state for r in listed.where("state IS NOT NULL").collect()} <= {"CALDERRA"}
