"""The command-line runner lists jobs and writes a job's result."""

from conftest import sf
from shiftlens.__main__ import job_names, main


def test_lists_every_job(capsys):
    assert main(["list"]) == 0
    listed = capsys.readouterr().out.split()
    assert listed == job_names()
    assert "state_trends" in listed and "stream_state_trends" in listed


def test_writes_result(spark, scratch_dir):
    out = f"{scratch_dir}/kpis"
    assert main(["state_kpis", sf("0.001"), "--out", out]) == 0
    written = spark.read.parquet(out)
    assert written.count() == spark.read.parquet(f"{sf('0.001')}/region_groups.parquet").select("region").distinct().count() + 1
