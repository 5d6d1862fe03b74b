"""Streams give the batch result whatever the batch split, across restarts
and after a batch is replayed."""

import glob
import os
import shutil

import pyarrow.parquet as pq
import pytest

from compare import rows_of_spark
from conftest import sf
from shiftlens.operators.amendments import apply_amendments, latest_amendments
from shiftlens.operators.reconcile import tag_pairs
from shiftlens.operators.staging import stage_returns
from shiftlens.operators.trends import county_trends, name_years, state_trends, trends_from_tagged
from shiftlens.sources.csv_lines import parse_return_lines
from shiftlens.sources.tables import RETURN_COLUMNS, ddl, read_amendments, read_raw_returns, read_return_lines, read_returns
from shiftlens.streaming.amendment_stream import stream_amendments_to_end
from shiftlens.streaming.file_stream import quarantined_lines, stream_return_files_to_end
from shiftlens.streaming.trend_stream import party_tallies, running_tallies, stream_trends_to_end


def split_table(src: str, out_dir: str, parts: int, order_by: str | None = None, whole_by: str | None = None) -> list[str]:
    """Write ``src`` as ``parts`` Parquet files (not yet in the landing folder)."""
    table = pq.read_table(src)
    if order_by:
        table = table.sort_by(order_by)
    n = table.num_rows
    if whole_by:
        keys = table.column(whole_by).to_pylist()
        cuts, last = [0], None
        for i, k in enumerate(keys):
            if i and k != last and i >= len(cuts) * n // parts:
                cuts.append(i)
            last = k
        cuts.append(n)
    else:
        cuts = [i * n // parts for i in range(parts)] + [n]
    files = []
    for i in range(len(cuts) - 1):
        path = os.path.join(out_dir, f"part-{i:03d}.parquet")
        pq.write_table(table.slice(cuts[i], cuts[i + 1] - cuts[i]), path)
        files.append(path)
    return files


def land(files, landing):
    os.makedirs(landing, exist_ok=True)
    for f in files:
        shutil.copy(f, landing)


def replay_last_batch(job_folder):
    """Drop the last commit record so the next start runs that batch again."""
    commits = sorted(glob.glob(f"{job_folder}/checkpoint/commits/[0-9]*"), key=lambda p: int(os.path.basename(p)))
    last = commits[-1]
    os.remove(last)
    crc = os.path.join(os.path.dirname(last), f".{os.path.basename(last)}.crc")
    if os.path.exists(crc):
        os.remove(crc)


def same(a, b):
    key = lambda r: tuple((x is None, str(x)) for x in r)
    return sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b), key=key)


@pytest.mark.parametrize("county", [False, True])
def test_trend_stream_matches_batch(spark, scratch_dir, county):
    src = f"{sf('0.001')}/county_returns.parquet"
    files = split_table(src, scratch_dir, 5)
    landing, job = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    land(files[:2], landing)
    stream_trends_to_end(spark, landing, job, county=county, max_files_per_trigger=1)
    land(files[2:], landing)
    got = stream_trends_to_end(spark, landing, job, county=county, max_files_per_trigger=2)
    want = (county_trends if county else state_trends)(stage_returns(read_returns(spark, src)))
    assert same(got, want)
    replay_last_batch(job)
    assert same(stream_trends_to_end(spark, landing, job, county=county), want)


def test_return_files_stream_matches_batch(spark, scratch_dir):
    src = f"{sf('0.001')}/return_files.parquet"
    files = split_table(src, scratch_dir, 4, order_by=[("received_at", "ascending"), ("file_name", "ascending")], whole_by="file_name")
    landing, job = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    land(files[:1], landing)
    stream_return_files_to_end(spark, landing, job, max_files_per_trigger=1)
    land(files[1:], landing)
    stream_return_files_to_end(spark, landing, job, max_files_per_trigger=1)
    replay_last_batch(job)
    got = stream_return_files_to_end(spark, landing, job)
    want, bad = parse_return_lines(read_return_lines(spark, src))
    assert same(got, want)
    assert same(quarantined_lines(spark, f"{job}/out"), bad)


def test_amendment_stream_matches_batch(spark, scratch_dir):
    returns = f"{sf('0.001')}/county_returns.parquet"
    src = f"{sf('0.001')}/return_amendments.parquet"
    files = split_table(src, scratch_dir, 4, order_by=[("received_at", "ascending")])
    landing, job = f"{scratch_dir}/landing", f"{scratch_dir}/job"
    base = read_raw_returns(spark, returns)
    land(files[:2], landing)
    stream_amendments_to_end(spark, base, landing, job, max_files_per_trigger=1, slices=16)
    land(files[2:], landing)
    stream_amendments_to_end(spark, base, landing, job, max_files_per_trigger=1, slices=16)
    replay_last_batch(job)
    got = stream_amendments_to_end(spark, base, landing, job, slices=16)
    want = apply_amendments(base, latest_amendments(read_amendments(spark, src)))
    assert same(got, want)


def test_running_tallies_have_one_row_for_each_county_and_year(spark):
    parties = ["DEMOCRAT", "REPUBLICAN", "GREEN", "OTHER", None]
    rows = [(year, "A", "AA", county, "N", party, mode, 10 + k + year % 7, 100)
            for year in (2016, 2020) for county in ("X", "Y", None) for k, party in enumerate(parties)
            for mode in (("TOTAL",) if year == 2016 else ("EARLY", "MAIL"))]
    staged = stage_returns(spark.createDataFrame(rows, ddl(RETURN_COLUMNS)))
    for county, batch in ((True, county_trends), (False, state_trends)):
        running = running_tallies(staged, county)
        assert running.count() == (6 if county else 2)
        found = name_years(trends_from_tagged(tag_pairs(party_tallies(running, county), [(2016, 2020)]), county))
        assert sorted(map(str, found.collect())) == sorted(map(str, batch(staged).collect())) != []
