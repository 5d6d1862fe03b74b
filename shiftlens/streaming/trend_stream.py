"""State and county trends kept current while returns arrive as a stream.

The running state is the *tallies* of the batch trend rules, one row for each
year and geography.  It holds the summed votes and the sum or maximum of county totals
of each tracked party and of all others together, apart for TOTAL and per-mode rows.
They are all sums and maxima, so Spark's streaming
aggregation keeps them exactly across batches, whatever the batch
boundaries; the state grows with the number of counties, not with rows.
After each batch the complete tallies go through the same reconciliation
and pivot as the batch job and the whole current result is rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.operators.reconcile import geo_keys, tag_pairs
from shiftlens.operators.staging import stage_returns
from shiftlens.operators.trends import name_years, trends_from_tagged
from shiftlens.sources.tables import RAW_RETURN_COLUMNS, RETURN_COLUMNS, typed
from shiftlens.spec import DEFAULT_SPEC, TrendSpec
from shiftlens.streaming.common import arriving_files, run_to_end


def _kinds(spec: TrendSpec) -> list[tuple[str | None, bool]]:
    """Tracked parties and all others (None), each with TOTAL and with per-mode rows."""
    return [(party, is_total) for party in [*spec.party_values, None] for is_total in (True, False)]


def running_tallies(staged: DataFrame, county: bool, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """One row for each compared year and geography, with the figures of each kind."""
    total = F.max if county else F.sum
    tracked = F.coalesce(F.col("party").isin(list(spec.party_values)), F.lit(False))
    figures = []
    for k, (party, is_total) in enumerate(_kinds(spec)):
        own = (~tracked if party is None else F.col("party") == party) & ((F.col("mode") == spec.total_mode) == is_total)
        figures += [F.sum(F.when(own, F.col("candidatevotes"))).alias(f"votes_{k}"),
                    total(F.when(own, F.col("totalvotes"))).alias(f"total_{k}")]
    valid = F.col("mode").isNotNull() & F.col("year").isin(list(spec.years))
    return staged.where(valid).groupBy("year", *geo_keys(county)).agg(*figures)


def party_tallies(running: DataFrame, county: bool, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """The running tallies as the trend rules read them: a row for each kind that occurs."""
    kinds = F.array(*[F.struct(
        F.lit(party).cast("string").alias("party"), F.lit(is_total).alias("is_total"), F.col(f"votes_{k}").alias("votes"),
        F.col(f"total_{k}").alias("max_total" if county else "sum_total")) for k, (party, is_total) in enumerate(_kinds(spec))])
    return running.select("year", *geo_keys(county), F.inline(kinds)).where(F.col("votes").isNotNull())


def trends_stream(
    spark: SparkSession,
    source_dir: str,
    out_dir: str,
    checkpoint_dir: str,
    county: bool,
    glob: str | None = None,
    max_files_per_trigger: int | None = None,
    spec: TrendSpec = DEFAULT_SPEC,
    available_now: bool = True,
):
    """Start the stream; returns the ``StreamingQuery``.

    With ``available_now`` the query processes what has arrived and stops;
    otherwise it keeps running and publishes after every micro-batch.
    """
    rows = arriving_files(spark, source_dir, RAW_RETURN_COLUMNS, glob, max_files_per_trigger)
    tallies = running_tallies(stage_returns(typed(rows, RETURN_COLUMNS)), county, spec)

    def publish(batch: DataFrame, batch_id: int) -> None:
        # The reconciliation reads the tallies in several branches; keep the
        # batch's tallies so the stateful aggregation runs once per batch.
        batch.persist()
        try:
            trends = name_years(trends_from_tagged(tag_pairs(party_tallies(batch, county, spec), [spec.years]), county, spec), spec)
            trends.write.mode("overwrite").parquet(out_dir)
        finally:
            batch.unpersist()

    writer = (
        tallies.writeStream.outputMode("complete")
        .foreachBatch(publish)
        .option("checkpointLocation", checkpoint_dir)
        .queryName(("county" if county else "state") + "_trends_stream")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.start()


def stream_trends_to_end(spark: SparkSession, source_dir: str, job_folder: str, county: bool, **kw) -> DataFrame:
    """Process every arrived file, then return the published trends."""
    out = f"{job_folder}/trends"
    run_to_end(trends_stream(spark, source_dir, out, f"{job_folder}/checkpoint", county, **kw))
    return spark.read.parquet(out)
