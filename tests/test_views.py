"""Published models follow their source without being published again."""

from pyspark.sql import functions as F

from compare import rows_of_spark
from conftest import sf
from shiftlens.operators.staging import stage_returns
from shiftlens.operators.trends import county_trends, state_trends
from shiftlens.plans import jobs, views
from shiftlens.sources.tables import read_returns_table


def key(r):
    return tuple((x is None, str(x)) for x in r)


def check_views(spark):
    staged = stage_returns(read_returns_table(spark, views.SOURCE))
    for name, wanted in ((views.STAGING_VIEW, staged), (views.STATE_VIEW, state_trends(staged)), (views.COUNTY_VIEW, county_trends(staged))):
        found = spark.table(name)
        assert found.columns == wanted.columns
        assert sorted(rows_of_spark(found), key=key) == sorted(rows_of_spark(wanted), key=key), name
    return spark.table(views.STATE_VIEW).collect()


def test_views_follow_changed_files(spark, scratch_dir):
    returns = spark.read.parquet(f"{sf('0.001')}/county_returns.parquet")
    path = f"{scratch_dir}/county_returns.parquet"
    returns.write.parquet(path)
    first = jobs.run_publish_trend_models(spark, scratch_dir).collect()
    assert [tuple(r)[:2] for r in first] == [
        ("stg_election", "election_data"), ("mart_state_trends", "stg_election"), ("mart_county_trends", "stg_election")]
    before = check_views(spark)
    returns.withColumn("candidatevotes", F.col("candidatevotes") * F.when(F.col("party") == "DEMOCRAT", 2).otherwise(1)).write.mode("overwrite").parquet(path)
    assert check_views(spark) != before
    returns.write.mode("overwrite").parquet(path)
    assert jobs.run_publish_trend_models(spark, scratch_dir).collect() == first


def test_views_follow_a_stored_table(spark):
    returns = spark.read.parquet(f"{sf('0.001')}/county_returns.parquet")
    spark.sql(f"DROP VIEW IF EXISTS {views.SOURCE}")
    returns.where("state <> 'CALDERRA'").write.saveAsTable(views.SOURCE)
    views.publish_models(spark)
    before = len(check_views(spark))
    returns.where("state = 'CALDERRA'").write.insertInto(views.SOURCE)
    assert len(check_views(spark)) == before + 1
    spark.sql(f"DROP TABLE {views.SOURCE}")
