"""Apply the amendment feed as a stream to the current returns table.

Storage
  * the current returns, in slices: a hash of the row key's (year, state,
    state_po, county_name), so every key lives in exactly one slice.  Each batch
    writes new versions of the slices it touches into a folder of its own;
  * the manifest: per batch, the slices it replaced.  A slice's current version
    is that of the latest batch in the manifest, which may be empty;
  * the amendment log: every delivered amendment, written per batch id and
    partitioned by the same slice.

Each micro-batch appends its amendments to the log, finds the slices they
touch, takes the winning amendment of every key in those slices from the
whole log (latest ``amended_at``, ties to the larger id, so a late or
repeated delivery cannot override a newer one), applies the winners to the
current rows of those slices and writes them anew.  The manifest entry comes
last, so a batch that stops half-way changes nothing.  Applying a winner is
idempotent (remove the key's rows, add the upsert), so a batch replayed after a
stop gives the same table.  Files of other slices are never touched.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators.amendments import MERGED_COLUMNS, latest_amendments, split_amended
from shiftlens.sources.tables import AMENDMENT_COLUMNS, RAW_RETURN_COLUMNS, ddl, typed
from shiftlens.streaming.common import arriving_files, run_to_end

SLICE = "_slice"
CURRENT_COLUMNS = [(c, t) for c, t in RAW_RETURN_COLUMNS if c in MERGED_COLUMNS]
CURRENT_COLUMNS.sort(key=lambda ct: MERGED_COLUMNS.index(ct[0]))


def slice_of(slices: int):
    return F.pmod(F.xxhash64("year", "state", "state_po", "county_name"), F.lit(slices)).cast("int")


START = -1


def _read_current(spark: SparkSession, job_folder: str, before: int | None = None) -> DataFrame:
    """The current version of every slice, or the one before a batch."""
    manifest = spark.read.schema(f"{SLICE} int, batch_id bigint").parquet(f"{job_folder}/manifest")
    if before is not None:
        manifest = manifest.where(F.col("batch_id") < before)
    latest = manifest.groupBy(SLICE).agg(F.max("batch_id").alias("batch_id"))
    schema = ddl(CURRENT_COLUMNS + [("batch_id", "bigint"), (SLICE, "int")])
    return spark.read.schema(schema).parquet(f"{job_folder}/current").join(
        F.broadcast(latest), [SLICE, "batch_id"], "left_semi").drop("batch_id")


def _write_slices(rows: DataFrame, job_folder: str, batch_id: int, slices: list[int]) -> None:
    spark = rows.sparkSession
    rows.write.mode("overwrite").partitionBy(SLICE).parquet(
        f"{job_folder}/current/batch_id={batch_id}")
    spark.createDataFrame([(s,) for s in slices], f"{SLICE} int").coalesce(1).write.mode("overwrite").parquet(
        f"{job_folder}/manifest/batch_id={batch_id}")


def init_current(spark: SparkSession, returns: DataFrame, job_folder: str, slices: int) -> None:
    """Write the starting returns as the first version of all slices, once."""
    jvm = spark.sparkContext._jvm
    done = jvm.org.apache.hadoop.fs.Path(f"{job_folder}/manifest/batch_id={START}/_SUCCESS")
    if not done.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(done):
        start = returns.select(*[F.col(c) for c, _ in CURRENT_COLUMNS]).withColumn(SLICE, slice_of(slices))
        _write_slices(start.hint("rebalance", SLICE), job_folder, START, list(range(slices)))


def merge_batch(spark: SparkSession, batch: DataFrame, batch_id: int, job_folder: str, slices: int) -> None:
    log_dir = f"{job_folder}/log"
    feed = typed(batch, AMENDMENT_COLUMNS).withColumn(SLICE, slice_of(slices))
    feed.hint("rebalance", SLICE).write.mode("overwrite").partitionBy(SLICE).parquet(f"{log_dir}/batch_id={batch_id}")
    # The set of touched slices is bounded by the slice count.
    touched = [r[SLICE] for r in feed.select(SLICE).distinct().collect()]
    if not touched:
        return
    log = spark.read.schema(ddl(AMENDMENT_COLUMNS + [(SLICE, "int"), ("batch_id", "bigint")])).parquet(log_dir)
    winners = latest_amendments(log.where(F.col(SLICE).isin(touched)))
    current = _read_current(spark, job_folder, before=batch_id).where(F.col(SLICE).isin(touched))
    # A task reads few slices, so rows that stay as they are go back without a shuffle.
    untouched, others = (part.withColumn(SLICE, slice_of(slices)) for part in split_amended(current, winners))
    _write_slices(untouched.unionByName(others.hint("rebalance", SLICE)), job_folder, batch_id, touched)


def amendment_stream(
    spark: SparkSession,
    returns: DataFrame,
    source_dir: str,
    job_folder: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    slices: int | None = None,
    available_now: bool = True,
):
    slices = slices or 8 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    init_current(spark, returns, job_folder, slices)
    feed = arriving_files(spark, source_dir, AMENDMENT_COLUMNS, glob, max_files_per_trigger)
    writer = (
        feed.writeStream.foreachBatch(lambda b, i: merge_batch(spark, b, i, job_folder, slices))
        .option("checkpointLocation", f"{job_folder}/checkpoint")
        .queryName("amendment_upsert_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def current_returns(spark: SparkSession, job_folder: str) -> DataFrame:
    return _read_current(spark, job_folder).select(*MERGED_COLUMNS)


def stream_amendments_to_end(spark: SparkSession, returns: DataFrame, source_dir: str, job_folder: str, **kw) -> DataFrame:
    run_to_end(amendment_stream(spark, returns, source_dir, job_folder, **kw))
    return current_returns(spark, job_folder)
