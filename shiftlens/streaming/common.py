"""Shared pieces of the streaming jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from shiftlens.sources.tables import ddl


def arriving_files(
    spark: SparkSession,
    source_dir: str,
    columns: list[tuple[str, str]],
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream over the Parquet files that land in ``source_dir``, columns
    bound by name to the given schema, oldest files first."""
    reader = spark.readStream.schema(ddl(columns))
    if glob:
        reader = reader.option("pathGlobFilter", glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", int(max_files_per_trigger))
    return reader.parquet(source_dir)


def run_to_end(query: StreamingQuery) -> None:
    """Wait for an ``availableNow`` query and surface its failure, if any."""
    query.awaitTermination()
    err = query.exception()
    if err is not None:
        raise RuntimeError(f"stream {query.name or query.id} failed: {err}")
