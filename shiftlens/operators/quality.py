"""Data-quality views of the raw returns: repeats, disagreeing totals and how
each state and county reported (TOTAL rows, per-mode rows or both).

All are single aggregations with map-side combine, keyed so that NULL is a
group value and text compares exactly.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.numeric import percent_share
from shiftlens.operators.common import join_null_safe
from shiftlens.operators.key_filter import mark_candidates
from shiftlens.operators.reconcile import coverage
from shiftlens.operators.trends import pair_tallies
from shiftlens.session import cut_lineage
from shiftlens.sources.tables import RAW_RETURN_COLUMNS, RETURN_COLUMNS
from shiftlens.spec import DEFAULT_SPEC, TrendSpec


def duplicate_rows(raw: DataFrame) -> DataFrame:
    """Distinct row values that occur more than once, with their count.

    Rows are counted by a hash first.  Only those whose hash recurs are compared in full.
    """
    cols = [c for c, _ in RAW_RETURN_COLUMNS]
    hashed = raw.select(*cols, F.xxhash64(*cols).alias("_hash"))
    recurring = cut_lineage(hashed.groupBy("_hash").count().where("count > 1").select("_hash"))
    perhaps = mark_candidates(hashed, recurring, ["_hash"], "_recurs").where("_recurs")
    return perhaps.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)


def inconsistent_county_totals(raw: DataFrame) -> DataFrame:
    """County-years whose rows carry more than one distinct non-NULL total."""
    return (
        raw.where(F.col("totalvotes").isNotNull())
        .groupBy("year", "state", "county_name")
        .agg(
            F.min("totalvotes").alias("min_total"),
            F.max("totalvotes").alias("max_total"),
            F.count_distinct("totalvotes").alias("distinct_totals"),
            F.count(F.lit(1)).alias("rows"),
        )
        .where(F.col("distinct_totals") > 1)
    )


def reporting_patterns(staged: DataFrame, keys: list[str], spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Per group, TOTAL rows against per-mode rows and the resulting pattern.

    Only rows with a mode count; a mode is TOTAL only when it is exactly the
    marker, so ``Total`` or ``TOTAL `` are per-mode rows.
    """
    is_total = F.col("mode") == F.lit(spec.total_mode)
    agg = (
        staged.where(F.col("mode").isNotNull())
        .groupBy(*keys)
        .agg(F.count_if(is_total).alias("total_rows"), F.count_if(~is_total).alias("mode_rows"))
    )
    pattern = (
        F.when(F.col("mode_rows") == 0, F.lit("TOTAL"))
        .when(F.col("total_rows") == 0, F.lit("MODES"))
        .otherwise(F.lit("BOTH"))
    )
    return agg.select(*keys, pattern.alias("pattern"), "total_rows", "mode_rows")


def mode_shares(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (state, year, mode), the votes cast through that voting mode and
    their share of all per-mode votes of the state and year.  Shows which
    channels carry a state's vote, so rows with a NULL mode or any spelling of
    TOTAL are left out."""
    modes = staged.where(F.upper(F.trim("mode")) != F.lit(spec.total_mode))
    per_mode = modes.groupBy("state", "year", "mode").agg(F.sum("candidatevotes").alias("votes"))
    totals = per_mode.groupBy("state", "year").agg(F.sum("votes").alias("_all"))
    joined = join_null_safe(per_mode, totals, ["state", "year"])
    return joined.select("state", "year", "mode", "votes", percent_share("votes", "_all").alias("share_pct"))


def mode_share_shift(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (state, mode) reported in both compared years: the mode's share of
    the state's per-mode votes in each year and the change, in points."""
    a, b = spec.from_year, spec.to_year
    shares = mode_shares(staged.where(F.col("year").isin(a, b)), spec)
    wide = shares.groupBy("state", "mode").agg(
        F.max(F.when(F.col("year") == a, F.col("share_pct"))).alias(f"share_{a}"),
        F.max(F.when(F.col("year") == b, F.col("share_pct"))).alias(f"share_{b}"),
    )
    both = wide.where(F.col(f"share_{a}").isNotNull() & F.col(f"share_{b}").isNotNull())
    return both.withColumn("share_change", F.round(F.col(f"share_{b}") - F.col(f"share_{a}"), 2))


def ignored_breakdown_counties(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """County-years with only per-mode rows in states that are not flagged
    for summing, so the standard rules drop them.

    Built on the same tallies as the trends: per (year, state, county) the
    TOTAL and per-mode row counts, the state's TOTAL presence per year, and
    the coverage flags.
    """
    tagged = pair_tallies(staged, spec, county=True)
    flagged = coverage(tagged).select("state")
    county = tagged.groupBy("year", "state", "county_name").agg(
        F.sum(F.when(F.col("is_total"), F.col("rows")).otherwise(0)).alias("_total_rows"),
        F.sum("rows").alias("mode_rows"),
    )
    state_total = tagged.groupBy("year", "state").agg(F.bool_or("is_total").alias("state_has_total"))
    only_modes = county.where(F.col("_total_rows") == 0)
    not_flagged = only_modes.join(F.broadcast(flagged), only_modes["state"] == flagged["state"], "left_anti")
    out = join_null_safe(not_flagged, F.broadcast(state_total), ["year", "state"], "left")
    return out.select("year", "state", "county_name", "mode_rows", "state_has_total")


def return_file_audit(parsed: DataFrame, malformed: DataFrame, lines: DataFrame, returns: DataFrame) -> DataFrame:
    """Per return file, how many of its lines arrived in the returns.

    A line matches when a return row has the same nine values, and is changed
    when only the votes or the county total differ.  NULL matches NULL.  Returns that
    surely are in no file are left out before they are compared.  ``parsed`` is read
    several times, so it should be stored.
    """
    votes = ["candidatevotes", "totalvotes"]
    key = [c for c, _ in RETURN_COLUMNS if c not in votes]
    perhaps = mark_candidates(returns.select(*key, *votes), parsed, key, "_in_file").where("_in_file")
    whole = perhaps.select(*key, *votes).distinct()
    found = join_null_safe(parsed, whole.withColumn("same", F.lit(True)), [*key, *votes], "left")
    found = join_null_safe(found, whole.select(*key).distinct().withColumn("known", F.lit(True)), key, "left")
    kind = F.when(F.col("same"), "matched").when(F.col("known"), "changed").otherwise("missing")
    kinds = (
        found.select("file_name", kind.alias("kind"))
        .unionByName(malformed.select("file_name", F.lit("malformed").alias("kind")))
        .unionByName(lines.where("line_no = 1").select("file_name", F.lit("header").alias("kind")))
    )
    return kinds.groupBy("file_name").agg(
        F.count_if(F.col("kind") != "header").alias("data_lines"),
        *[F.count_if(F.col("kind") == k).alias(f"{k}_lines") for k in ("matched", "changed", "missing", "malformed")])
