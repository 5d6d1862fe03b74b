"""Approximate answers stay within their stated error bounds."""

import math

from pyspark.sql import functions as F

from conftest import sf
from shiftlens.plans import jobs


def test_quartiles_within_rank_bound(spark):
    d = sf("0.01")
    counties = jobs.county_report_rows(spark, d).where(F.col("dem_shift").isNotNull())
    shifts = {}
    for r in counties.select("state", "dem_shift").collect():
        shifts.setdefault(r.state, []).append(r.dem_shift)
    got = {r.state: r for r in jobs.run_approx_county_shift_quantiles(spark, d).collect()}
    assert set(got) == set(shifts)
    for state, values in shifts.items():
        values.sort()
        n = len(values)
        row = got[state]
        assert row.counties == n
        for q, v in ((0.25, row.p25), (0.5, row.p50), (0.75, row.p75)):
            target = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks, (state, q, v)
            assert min(abs(r - target) for r in ranks) <= math.ceil(0.01 * n), (state, q, v)


def test_distinct_counties_within_bound(spark):
    d = sf("0.01")
    exact = (
        jobs.staged(spark, d)
        .groupBy("state", "year")
        .agg(F.count_distinct("county_name").alias("exact"))
        .collect()
    )
    est = {(r.state, r.year): r.counties_est for r in jobs.run_approx_distinct_counties(spark, d).collect()}
    assert len(est) == len(exact)
    for r in exact:
        e = est[(r.state, r.year)]
        if r.exact < 20:
            assert abs(e - r.exact) <= 1
        else:
            assert abs(e - r.exact) <= 0.05 * r.exact
