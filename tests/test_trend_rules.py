"""State, county and every-cycle trends against a plain computation of the rules."""

from collections import defaultdict
from decimal import ROUND_HALF_UP, Decimal

import pyarrow.parquet as pq
import pytest

from conftest import data_root
from shiftlens.plans import jobs

YEARS = (2000, 2004, 2008, 2012, 2016, 2020, 2024)
PARTIES = ("DEMOCRAT", "REPUBLICAN")


def rounded(x):
    return float(Decimal(x).quantize(Decimal("0.01"), ROUND_HALF_UP))


def expected(rows, years, county):
    """Trends of one pair of years, place by place."""
    rows = [r for r in rows if r["year"] in years and r["candidatevotes"] is not None
            and (r["totalvotes"] or 0) > 0 and r["mode"] is not None]
    reporting = defaultdict(set)
    for r in rows:
        if r["mode"] == "TOTAL":
            reporting[r["state"]].add(r["year"])
    summed = {s for s, found in reporting.items() if len(found) == 1 and s is not None}
    votes, totals, channel_votes = defaultdict(int), defaultdict(list), defaultdict(int)
    for r in rows:
        from_total = r["mode"] == "TOTAL"
        if not from_total and (r["state"] not in summed or county and r["county_name"] is None):
            continue
        name = (r["county_name"],) if county else ()
        if not from_total:
            channel_votes[(r["year"], r["state"], *name)] += r["candidatevotes"]
        if r["party"] in PARTIES:
            key = (r["state"], r["state_po"], *name), r["year"], r["party"], from_total
            votes[key] += r["candidatevotes"]
            totals[key].append(r["totalvotes"])
    shares, size = defaultdict(list), defaultdict(list)
    for key, n in votes.items():
        place, year, party, from_total = key
        whole = (max if county else sum)(totals[key]) if from_total else channel_votes[(year, place[0], *place[2:])]
        if whole > 0:
            shares[place, party, year].append(rounded(Decimal(100 * n) / whole))
            size[place, year].append(whole)
    out = {}
    for place in {k[0] for k in shares}:
        figures = [max(shares[place, p, y], default=None) for p in PARTIES for y in years]
        if None in figures[:2]:
            continue
        shift = [None if None in pair else rounded(Decimal(str(pair[1])) - Decimal(str(pair[0])))
                 for pair in (figures[:2], figures[2:])]
        turnout = [] if county else [max(size[place, years[1]]) - max(size[place, years[0]])]
        out[place] = (*figures, *shift, *turnout)
    return out


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def tables(request):
    folder = f"{data_root()}/{request.param}"
    return folder, pq.read_table(f"{folder}/county_returns.parquet").to_pylist()


def test_state_and_county_trends(spark, tables):
    folder, rows = tables
    state = {tuple(r)[:2]: tuple(r)[2:] for r in jobs.run_state_trends(spark, folder).collect()}
    assert state == expected(rows, (2016, 2020), False) and state
    county = {tuple(r)[:3]: tuple(r)[3:] for r in jobs.run_county_trends(spark, folder).collect()}
    assert county == expected(rows, (2016, 2020), True) and county


def test_every_cycle(spark, tables):
    folder, rows = tables
    for county, job in ((False, jobs.run_all_cycle_state_trends), (True, jobs.run_all_cycle_county_trends)):
        found = defaultdict(dict)
        for r in map(tuple, job(spark, folder).collect()):
            found[r[:2]][r[2 : 5 if county else 4]] = r[5 if county else 4 :]
        for years in zip(YEARS, YEARS[1:]):
            assert found[years] == expected(rows, years, county)


def chosen_rows(rows, years):
    """The rows that count under the documented rule, and each county's total."""
    counties = defaultdict(list)
    for r in rows:
        if r["year"] in years and r["candidatevotes"] is not None and (r["totalvotes"] or 0) > 0 and r["mode"] is not None:
            counties[r["year"], r["state"], r["county_name"]].append(r)
    chosen, totals = [], {}
    for key, own in counties.items():
        reported = [r for r in own if r["mode"] == "TOTAL"]
        chosen += reported or own
        totals[key] = max(r["totalvotes"] for r in reported) if reported else sum(r["candidatevotes"] for r in own)
    return chosen, totals


def expected_by_documented_rule(rows, county):
    years = (2016, 2020)
    chosen, totals = chosen_rows(rows, years)
    whole, votes = defaultdict(int), defaultdict(int)
    for (year, state, name), total in totals.items():
        whole[(year, state, name) if county else (year, state)] += total
    for r in chosen:
        if r["party"] in PARTIES:
            place = (r["state"], r["state_po"], *([r["county_name"]] if county else []))
            votes[place, r["party"], r["year"]] += r["candidatevotes"]
    share = {}
    for (place, party, year), n in votes.items():
        total = whole[(year, place[0], *place[2:])]
        if total > 0:
            share[place, party, year] = rounded(Decimal(100 * n) / total)
    found = {}
    for place in {k[0] for k in share}:
        figures = [share.get((place, p, y)) for p in PARTIES for y in years]
        if None not in figures[:2]:
            found[place] = (*figures, *[
                None if None in pair else rounded(Decimal(str(pair[1])) - Decimal(str(pair[0]))) for pair in (figures[:2], figures[2:])])
    return found


def test_documented_rule(spark, tables):
    folder, rows = tables
    for county, job in ((False, jobs.run_prefer_total_trends), (True, jobs.run_prefer_total_county_trends)):
        columns = ["state", "state_po", *(["county_name"] if county else []), "dem_2016", "dem_2020", "rep_2016", "rep_2020", "dem_shift", "rep_shift"]
        places = 3 if county else 2
        found = {tuple(r)[:places]: tuple(r)[places:] for r in job(spark, folder).select(columns).collect()}
        assert found == expected_by_documented_rule(rows, county) and found


def test_shift_between_voting_channels(spark, tables):
    folder, rows = tables
    votes = defaultdict(int)
    for r in rows:
        channel = r["mode"] is not None and r["mode"].strip(" ").upper() != "TOTAL"
        if channel and r["year"] in (2016, 2020) and r["candidatevotes"] is not None and (r["totalvotes"] or 0) > 0:
            votes[r["state"], r["mode"], r["year"]] += r["candidatevotes"]
    whole = defaultdict(int)
    for (state, _, year), n in votes.items():
        whole[state, year] += n
    share = {k: rounded(Decimal(100 * n) / whole[k[0], k[2]]) for k, n in votes.items() if whole[k[0], k[2]]}
    wanted = {
        (state, mode, a, share[state, mode, 2020], rounded(Decimal(str(share[state, mode, 2020])) - Decimal(str(a))))
        for (state, mode, year), a in share.items() if year == 2016 and (state, mode, 2020) in share}
    assert {tuple(r) for r in jobs.run_state_mode_shift(spark, folder).collect()} == wanted
