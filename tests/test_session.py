"""Storage helpers: stable job folders, overwrite-only tables, lineage cuts."""

from shiftlens.session import checkpoint_root, cut_lineage, job_dir, store_table


def test_job_folder_is_stable_per_input(spark):
    a = job_dir(spark, "job", "/data/x")
    assert a == job_dir(spark, "job", "/data/x")
    assert a != job_dir(spark, "job", "/data/y")
    assert a.startswith(checkpoint_root(spark))


def test_store_table_replaces(spark):
    store_table(spark.range(5), "helper_table")
    again = store_table(spark.range(3), "helper_table")
    assert again.count() == 3


def test_cut_lineage_keeps_rows(spark):
    df = spark.range(100).selectExpr("id", "id % 7 AS k")
    cut = cut_lineage(df.groupBy("k").count())
    assert sorted(r["count"] for r in cut.collect()) == sorted(r["count"] for r in df.groupBy("k").count().collect())
    assert "Scan ExistingRDD" in cut._jdf.queryExecution().executedPlan().toString()
