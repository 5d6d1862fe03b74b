"""Stored marts: rebuilds replace, refreshes apply amendments once, stored
partitions round-trip."""

from pyspark.sql import functions as F

from compare import rows_of_spark
from conftest import sf
from shiftlens.plans import jobs


def key(r):
    return tuple((x is None, str(x)) for x in r)


def same(a, b):
    return sorted(rows_of_spark(a), key=key) == sorted(rows_of_spark(b), key=key)


def test_rebuild_replaces_tables(spark):
    d = sf("0.001")
    first = {r.table_name: r.row_count for r in jobs.run_build_trend_marts(spark, d).collect()}
    second = {r.table_name: r.row_count for r in jobs.run_build_trend_marts(spark, d).collect()}
    assert first == second
    assert first["staged_returns"] == jobs.staged(spark, d).count()
    assert same(spark.table("state_trends"), jobs.run_state_trends(spark, d))


def test_refresh_touches_only_named_states(spark):
    d = sf("0.001")
    jobs.run_build_trend_marts(spark, d)
    before = spark.table("state_trends").collect()
    touched = {r.state for r in spark.read.parquet(f"{d}/return_amendments.parquet").select("state").distinct().collect()}
    jobs.run_incremental_trend_refresh(spark, d)
    after = {(r.state, r.state_po): r for r in spark.table("state_trends").collect()}
    for r in before:
        if r.state not in touched:
            assert after[(r.state, r.state_po)] == r


def test_store_by_year_round_trip(spark):
    d = sf("0.001")
    counts = {r.year: r.row_count for r in jobs.run_store_returns_by_year(spark, d).collect()}
    again = {r.year: r.row_count for r in jobs.run_store_returns_by_year(spark, d).collect()}
    assert counts == again
    want = {r.year: r["count"] for r in jobs.staged(spark, d).groupBy("year").count().collect()}
    assert counts == want
    stored = spark.read.parquet(spark.conf.get("spark.sql.warehouse.dir") + "/staged_returns_by_year")
    cols = [c for c in jobs.staged(spark, d).columns]
    assert same(stored.select(*cols).withColumn("year", F.col("year").cast("int")), jobs.staged(spark, d))
