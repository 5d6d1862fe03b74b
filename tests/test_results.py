"""Results, vote sources, standard spellings, file audit and amendment exposure,
against plain Python over small or whole tables."""

from collections import Counter, defaultdict
from math import isclose, sqrt

import pytest

from conftest import sf
from shiftlens.operators.results import election_results, shift_sources
from shiftlens.operators.staging import stage_returns
from shiftlens.operators.standardize import standardize_returns
from shiftlens.operators.summaries import outlier_shifts
from shiftlens.plans import jobs
from shiftlens.sources.tables import RAW_RETURN_COLUMNS, ddl, read_returns_csv

SCHEMA = ddl(RAW_RETURN_COLUMNS)


def row(year=2016, state="A", county="X", party="DEMOCRAT", votes=10, total=100, mode="TOTAL", po="AA", name="N"):
    return (year, state, po, county, 1, "US PRESIDENT", name, party, votes, total, "v", mode)


def chosen_votes(rows):
    """Votes per county-year and party, and county totals, by the documented rule."""
    counties = defaultdict(list)
    for r in rows:
        if r.year is not None and r.mode is not None:
            counties[r.year, r.state, r.county_name].append(r)
    votes, totals = Counter(), {}
    for place, own in counties.items():
        whole = [r for r in own if r.mode == "TOTAL"]
        totals[place] = max(r.totalvotes for r in whole) if whole else sum(r.candidatevotes for r in own)
        for r in whole or own:
            votes[(*place, r.party)] += r.candidatevotes
    return votes, totals


def test_election_results_match_plain_python(spark):
    staged = jobs.staged(spark, sf("0.001"))
    votes, totals = chosen_votes(staged.collect())
    want, all_of = Counter(), Counter()
    for (year, state, county, party), n in votes.items():
        for area in (("COUNTY", year, state, county), ("STATE", year, state, None), ("NATION", year, None, None)):
            want[(*area, party)] += n
    for (year, state, county), n in totals.items():
        for area in (("COUNTY", year, state, county), ("STATE", year, state, None), ("NATION", year, None, None)):
            all_of[area] += n
    by_area = defaultdict(list)
    for key, n in want.items():
        by_area[key[:4]].append(n)
    got = election_results(staged).collect()
    assert len(got) == len(want)
    for r in got:
        area = (r.level, r.year, r.state, r.county_name)
        assert (r.votes, r.total_votes) == (want[(*area, r.party)], all_of[area])
        assert r.rank == 1 + sum(n > r.votes for n in by_area[area])


def test_shift_sources_add_up(spark):
    staged = jobs.staged(spark, sf("0.001"))
    votes, totals = chosen_votes([r for r in staged.collect() if r.year in (2016, 2020)])
    want = {}
    for _, state, county in totals:
        old, new = [votes.get((y, state, county, "DEMOCRAT")) for y in (2016, 2020)]
        before, after = [totals.get((y, state, county), 0) for y in (2016, 2020)]
        if state not in (None, "DISTRICT OF COLUMBIA") and None not in (old, new) and before > 0 and after > 0:
            want[state, county] = new - old, (after - before) * old / before
    rows = shift_sources(staged).collect()
    assert {(r.state, r.county_name) for r in rows if r.level == "COUNTY"} == set(want)
    for r in rows:
        assert isclose(r.mobilization + r.persuasion, r.vote_change, abs_tol=1e-4)
        if r.level == "COUNTY":
            assert r.vote_change == want[r.state, r.county_name][0]
            assert isclose(r.mobilization, want[r.state, r.county_name][1], abs_tol=1e-6)
    (nation,) = [r for r in rows if r.level == "NATION"]
    assert nation.vote_change == sum(w[0] for w in want.values())


def test_shift_sources_of_nothing(spark):
    assert shift_sources(stage_returns(spark.createDataFrame([], SCHEMA))).collect() == []


def test_unchanged_share_is_no_persuasion(spark):
    rows = [row(votes=1, total=3), row(2020, votes=7, total=21)]
    assert {r.persuasion for r in shift_sources(stage_returns(spark.createDataFrame(rows, SCHEMA))).collect()} == {0.0}


def test_standard_spellings_merge(spark):
    rows = [row(mode="Total", state=" a"), row(mode="TOTAL "), row(po=None), row(name="Straße"), row(name=" "),
            row(state=None, po=None)]
    out = standardize_returns(spark.createDataFrame(rows, SCHEMA))
    found = {(r.state, r.state_po, r.candidate, r["mode"]): r.source_rows for r in out.collect()}
    assert found == {("A", "AA", "N", "TOTAL"): 3, ("A", "AA", "STRASSE", "TOTAL"): 1, ("A", "AA", "", "TOTAL"): 1,
                     (None, None, "N", "TOTAL"): 1}
    again = standardize_returns(out.drop("source_rows"))
    assert sorted(map(str, again.drop("source_rows").collect())) == sorted(map(str, out.drop("source_rows").collect()))


def test_rows_that_occur_once_are_not_shuffled_to_merge(spark):
    rows = [row(votes=k) for k in range(40)] + [row(votes=0, mode="total "), row(votes=1, po=None)]
    out = standardize_returns(spark.createDataFrame(rows, SCHEMA))
    assert {r.candidatevotes: r.source_rows for r in out.collect()} == {k: 2 if k < 2 else 1 for k in range(40)}
    plan = out._jdf.queryExecution().optimizedPlan()
    once, merged = [plan.children().apply(k).toString() for k in range(2)]
    assert plan.nodeName() == "Union" and "Aggregate [year" in merged and "Aggregate [year" not in once


def test_county_at_the_limit_is_no_outlier(spark):
    shifts = [("A", 0.11)] * 4 + [("A", 5.11)] + [("B", 0.1)] * 9 + [("B", -3.0)] + [("C", 0.7)] * 8
    rows = spark.createDataFrame([(s, "P", str(k), x) for k, (s, x) in enumerate(shifts)],
                                 "state string, state_po string, county_name string, dem_shift double")
    (found,) = outlier_shifts(rows).collect()
    mean = (0.1 * 9 - 3) / 10
    spread = sqrt((9 * (0.1 - mean) ** 2 + (-3 - mean) ** 2) / 10)
    assert (found.state, found.dem_shift) == ("B", -3.0)
    assert isclose(found.mean_shift, mean) and isclose(found.stddev_shift, spread)
    assert isclose(found.deviations, (-3 - mean) / spread)


def test_every_line_of_a_file_is_in_one_class(spark):
    d = sf("0.001")
    lines = spark.read.parquet(f"{d}/return_files.parquet")
    columns = ["year", "state", "state_po", "county_name", "candidate", "party", "mode", "candidatevotes", "totalvotes"]
    table = {tuple(r) for r in spark.read.parquet(f"{d}/county_returns.parquet").select(*columns).collect()}
    keys = {r[:7] for r in table}
    parsed = jobs.run_ingest_return_files(spark, d).select("file_name", *columns).collect()
    want = Counter((r[0], "matched" if tuple(r[1:]) in table else "changed" if tuple(r[1:8]) in keys else "missing")
                   for r in parsed)
    audit = jobs.run_return_file_audit(spark, d).collect()
    data_lines = Counter(r.file_name for r in lines.where("line_no > 1").collect())
    assert {r.file_name: r.data_lines for r in audit if r.data_lines} == dict(data_lines)
    for r in audit:
        assert r.data_lines == r.matched_lines + r.changed_lines + r.missing_lines + r.malformed_lines
        for kind in ("matched", "changed", "missing"):
            assert r[f"{kind}_lines"] == want[r.file_name, kind]


def test_amendment_exposure_matches_plain_python(spark):
    d = sf("0.001")
    key = ["year", "state", "state_po", "county_name", "candidate", "party", "mode"]
    action = {tuple(r[k] for k in key): r.action for r in jobs.run_latest_return_amendments(spark, d).collect()}
    want = defaultdict(Counter)
    for r in spark.read.parquet(f"{d}/county_returns.parquet").select(*key).collect():
        want[r.year, r.state, r.county_name][action.get(tuple(r))] += 1
    got = jobs.run_county_amendment_exposure(spark, d).collect()
    assert len(got) == len(want)
    for r in got:
        own = want[r.year, r.state, r.county_name]
        assert (r.return_rows, r.replaced_rows, r.deleted_rows) == (sum(own.values()), own["UPSERT"], own["DELETE"])
        assert abs(r.exposure_pct - (r.replaced_rows + r.deleted_rows) * 100 / r.return_rows) <= 0.005 + 1e-9


@pytest.mark.parametrize("text", ["a,b", 'say "x"', " outer ", "two\nlines", "two\r\nlines", "", "back\\slash", '"', None])
def test_csv_returns_keep_their_text(spark, scratch_dir, text):
    fields = ["NA" if text is None else '"' + text.replace('"', '""') + '"', "2016", "7"]
    header = "candidate,year,candidatevotes,state,state_po,county_name,party,mode,totalvotes,extra"
    with open(f"{scratch_dir}/returns.csv", "w", newline="") as f:
        f.write(header + "\n" + ",".join(fields) + ',A,AA,"NA",P,TOTAL,NA,x\n')
    (found,) = read_returns_csv(spark, f"{scratch_dir}/returns.csv").collect()
    assert (found.candidate, found.year, found.candidatevotes) == (text, 2016, 7)
    assert (found.county_name, found.totalvotes) == (None, None)
