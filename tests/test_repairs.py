"""Edges: stored tables across sessions, whole-table streams, long fields, exact figures."""

import os
import subprocess
import sys
from decimal import ROUND_HALF_UP, Decimal

import pytest
from pyspark.sql import functions as F

from conftest import sf
from shiftlens.functions.numeric import percent_share
from shiftlens.operators.quality import mode_shares
from shiftlens.operators.summaries import correlation, trend_fit
from shiftlens.plans import jobs
from shiftlens.session import store_table, stored_table
from shiftlens.sources.csv_lines import parse_return_lines

SESSION = """
import sys
from pyspark.sql import SparkSession
from shiftlens.plans import jobs, marts
from shiftlens.session import _versions
spark = (SparkSession.builder.master("local[2]").config("spark.ui.enabled", "false")
         .config("spark.sql.shuffle.partitions", "4").config("spark.sql.warehouse.dir", sys.argv[1] + "/warehouse")
         .config("spark.checkpoint.dir", sys.argv[1] + "/checkpoints").getOrCreate())
for name in ("incremental_trend_refresh", "stage_returns", "quarantine_invalid_returns", "apply_return_amendments",
             "ingest_return_files"):
    print("ROWS", name, getattr(jobs, "run_" + name)(spark, sys.argv[2]).count())
print("ROWS builds", len(_versions(spark, marts.BUILD_TABLE)))
"""


def test_tables_outlive_their_session(scratch_dir):
    root = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
    runs = [subprocess.run([sys.executable, "-c", SESSION, scratch_dir, sf("0.001")], capture_output=True, text=True,
                           env={**os.environ, "PYTHONPATH": root}) for _ in range(2)]
    found = [[x for x in r.stdout.splitlines() if x.startswith("ROWS")] for r in runs]
    assert len(found[0]) == 6, runs[0].stderr[-2000:]
    assert found[0] == found[1] and found[0][-1] == "ROWS builds 1"


def test_an_unfinished_version_is_not_read(spark):
    store_table(spark.range(3), "half_written")
    path = spark.conf.get("spark.sql.warehouse.dir").removeprefix("file:") + "/half_written/version=2"
    os.makedirs(path)
    assert stored_table(spark, "half_written").count() == 3
    assert store_table(stored_table(spark, "half_written").where("id > 0"), "half_written").count() == 2


def test_streams_read_a_folder_of_parts(spark, scratch_dir):
    for name in ("county_returns", "return_amendments", "return_files"):
        table = spark.read.parquet(f"{sf('0.001')}/{name}.parquet")
        table.repartition(3).write.parquet(f"{scratch_dir}/{name}.parquet")
        table.limit(50).write.parquet(f"{scratch_dir}/{name}_old.parquet")
    rows = lambda df: sorted(map(str, df.collect()))
    for stream, batch in (("stream_state_trends", "state_trends"), ("stream_return_files", "ingest_return_files"),
                          ("stream_amendment_upsert", "apply_return_amendments")):
        found = getattr(jobs, "run_" + stream)(spark, scratch_dir)
        wanted = getattr(jobs, "run_" + batch)(spark, sf("0.001"))
        assert rows(found.select(wanted.columns)) == rows(wanted), stream


def test_long_short_and_headless_lines(spark):
    header = "year,state,state_po,county_name,candidate,party,mode,candidatevotes,totalvotes"
    long = "x,y" * 30_000
    lines = [("a", 1, header), ("a", 2, f'2020,IOWA,IA,A,"{long}",P,TOTAL,1,2'), ("a", 3, "2020"), ("b", 2, "2020,IOWA")]
    table = spark.createDataFrame(lines, "file_name string, line_no int, line string")
    for materialize in (False, True):
        parsed, bad = parse_return_lines(table, materialize)
        assert [r["candidate"] for r in parsed.collect()] == [long]
        assert sorted((r["file_name"], r["line_no"], r["reason"]) for r in bad.collect()) == [
            ("a", 3, "FIELD_COUNT"), ("b", 2, "FIELD_COUNT")]


def test_constant_sides_have_no_correlation(spark):
    points = spark.createDataFrame([("r", k, 0.11) for k in range(20)], "region string, turnout_change long, dem_shift double").repartition(4)
    groups = spark.createDataFrame([("r",)], "region string")
    assert correlation(points, groups).first()["correlation"] is None
    assert trend_fit(points, groups).first()["r2"] is None
    turned = points.select("region", F.col("dem_shift").alias("turnout_change"), F.col("turnout_change").alias("dem_shift"))
    assert trend_fit(turned, groups).first()["slope"] is None


@pytest.mark.parametrize("scale", [10**3, 10**12, 4 * 10**14, 9 * 10**17])
def test_shares_of_large_sums_are_exact(spark, scale):
    rows = [((k * 7919 * scale // 1000) % (scale + k + 1), scale + k) for k in range(1, 400)] + [(29, 20000)]
    found = spark.createDataFrame(rows, "v long, t long").select("v", "t", percent_share("v", "t").alias("share")).collect()
    for r in found:
        assert r["share"] == float((Decimal(r["v"]) * 100 / r["t"]).quantize(Decimal("0.01"), ROUND_HALF_UP))


def test_no_spelling_of_total_is_a_channel(spark):
    rows = [("A", 2020, m, 5) for m in ("TOTAL", "Total", "TOTAL ", "EARLY VOTING", None)]
    found = mode_shares(spark.createDataFrame(rows, "state string, year int, mode string, candidatevotes long")).collect()
    assert [(r["mode"], r["share_pct"]) for r in found] == [("EARLY VOTING", 100.0)]


def test_jobs_over_an_empty_table(spark, scratch_dir):
    """Made-up folder: no returns, or only returns that staging rejects."""
    returns = spark.read.parquet(f"{sf('0.001')}/county_returns.parquet")
    spark.read.parquet(f"{sf('0.001')}/return_amendments.parquet").where("false").write.parquet(f"{scratch_dir}/return_amendments.parquet")
    for case in (returns.where("false"), returns.limit(5).withColumn("totalvotes", F.lit(0).cast("long"))):
        case.write.mode("overwrite").parquet(f"{scratch_dir}/county_returns.parquet")
        for name in ("stage_returns", "store_returns_by_year", "stored_trend_report", "incremental_trend_refresh"):
            assert getattr(jobs, "run_" + name)(spark, scratch_dir).collect() == [], name
        assert {r["row_count"] for r in jobs.run_build_trend_marts(spark, scratch_dir).collect()} == {0}
