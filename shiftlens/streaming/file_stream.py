"""Continuous ingest of raw CSV return files.

Arriving Parquet files hold whole CSV files as (file_name, line_no, line,
received_at) rows.  Each micro-batch is parsed with the batch parser; the
rows and the quarantined lines are written to a folder named by the batch
id, replacing it, so a batch replayed after a failure rewrites the same
output and nothing is lost or doubled.  The file source records which files
it has processed in the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shiftlens.sources.csv_lines import parse_return_lines
from shiftlens.sources.tables import RETURN_LINE_COLUMNS
from shiftlens.streaming.common import arriving_files, run_to_end

PARSED_SCHEMA = (
    "file_name string, line_no int, year int, state string, state_po string, county_name string, "
    "candidate string, party string, mode string, candidatevotes bigint, totalvotes bigint"
)
QUARANTINE_SCHEMA = "file_name string, line_no int, line string, reason string"


def return_files_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    available_now: bool = True,
):
    lines = arriving_files(spark, source_dir, RETURN_LINE_COLUMNS, glob, max_files_per_trigger)

    def ingest(batch: DataFrame, batch_id: int) -> None:
        parsed, bad = parse_return_lines(batch, materialize=True)
        parsed.write.mode("overwrite").parquet(f"{out_dir}/rows/batch_id={batch_id}")
        bad.write.mode("overwrite").parquet(f"{out_dir}/quarantine/batch_id={batch_id}")

    writer = (
        lines.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint_dir)
        .queryName("return_files_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    cols = [c.split()[0] for c in schema.split(", ")]
    try:
        return spark.read.parquet(path).select(*cols)
    except Exception as err:  # no batch has produced output yet
        if "PATH_NOT_FOUND" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return spark.createDataFrame([], schema)
        raise


def ingested_rows(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir}/rows", PARSED_SCHEMA)


def quarantined_lines(spark: SparkSession, out_dir: str) -> DataFrame:
    return _read(spark, f"{out_dir}/quarantine", QUARANTINE_SCHEMA)


def stream_return_files_to_end(spark: SparkSession, source_dir: str, job_folder: str, **kw) -> DataFrame:
    out = f"{job_folder}/out"
    run_to_end(return_files_stream(spark, source_dir, out, f"{job_folder}/checkpoint", **kw))
    return ingested_rows(spark, out)
