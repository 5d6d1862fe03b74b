"""Reconciling places that report one TOTAL row with places that report
per-mode rows.

All of this works on *tallies*: one aggregation of the staged returns by
year, geography, party and whether the row is a ``TOTAL`` row, holding the
sum of votes, the sum and the maximum of the county totals and the row
count.  The tallies are the only step that touches the fact rows; it runs
with map-side partial aggregation, so a state holding a large share of the
rows costs one partial aggregate per task rather than a skewed shuffle.
Every rule after it (coverage, reported and derived totals, shares) works on
the tallies, which drop the candidate, mode and repeated rows: one row per
county, year, party and kind (about a fifth of the rows of the test feed,
and fewer columns).  The rules use aggregations and joins on fine-grained
keys, never a window over a whole state, so the hot state stays spread out.

Comparisons between years are tagged with a *pair* (``from_year``,
``to_year``).  The standard trends use one pair (2016, 2020); the every-cycle
trends use all consecutive pairs in the same pass.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.numeric import percent_share
from shiftlens.spec import DEFAULT_SPEC, TrendSpec

PAIR = ["from_year", "to_year"]
REPORTED = "reported"
DERIVED = "derived"


def geo_keys(county: bool) -> list[str]:
    return ["state", "state_po"] + (["county_name"] if county else [])


def vote_tallies(
    staged: DataFrame,
    years: Sequence[int] | None = None,
    county: bool = True,
    spec: TrendSpec = DEFAULT_SPEC,
    also_by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate staged rows with a non-NULL mode by year, geography, party,
    ``also_by`` and ``is_total`` (mode exactly the total marker).

    Columns: year, state, state_po, [county_name], party, [also_by], is_total, votes,
    sum_total, max_total, rows.
    """
    df = staged.where(F.col("mode").isNotNull())
    if years is not None:
        df = df.where(F.col("year").isin(list(years)))
    keys = ["year", *geo_keys(county), "party", *also_by]
    return df.groupBy(*keys, (F.col("mode") == F.lit(spec.total_mode)).alias("is_total")).agg(
        F.sum("candidatevotes").alias("votes"),
        F.sum("totalvotes").alias("sum_total"),
        F.max("totalvotes").alias("max_total"),
        F.count(F.lit(1)).alias("rows"),
    )


def state_tallies(county_tallies: DataFrame) -> DataFrame:
    """Roll county-grain tallies up to state grain (sums add, maxima max)."""
    keys = [c for c in county_tallies.columns if c in ("from_year", "to_year")]
    keys += ["year", "state", "state_po", "party", "is_total"]
    return county_tallies.groupBy(*keys).agg(
        F.sum("votes").alias("votes"),
        F.sum("sum_total").alias("sum_total"),
        F.max("max_total").alias("max_total"),
        F.sum("rows").alias("rows"),
    )


def tag_pairs(tallies: DataFrame, pairs: Sequence[tuple[int, int]]) -> DataFrame:
    """Attach every (from_year, to_year) pair a tally's year belongs to.

    A row narrow operation (explode of a literal array filtered by year), so
    no join or shuffle; years outside every pair drop out.
    """
    arr = F.array(
        *[
            F.struct(F.lit(int(a)).alias("from_year"), F.lit(int(b)).alias("to_year"))
            for a, b in pairs
        ]
    )
    mine = F.filter(arr, lambda p: (p["from_year"] == F.col("year")) | (p["to_year"] == F.col("year")))
    return tallies.select(F.explode(mine).alias("_pair"), "*").select(
        "_pair.from_year", "_pair.to_year", *[F.col(c) for c in tallies.columns]
    )


def coverage(tagged: DataFrame) -> DataFrame:
    """Per pair, the states whose TOTAL rows (any party) appear in exactly one
    of the two years.  Such states have their per-mode rows summed.  A NULL
    state is never listed."""
    return (
        tagged.where(F.col("is_total") & F.col("state").isNotNull())
        .groupBy(*PAIR, "state")
        .agg(F.count_distinct("year").alias("years_with_total"))
        .where(F.col("years_with_total") == 1)
    )


def reconcile(tagged: DataFrame, county: bool, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Reported and derived numerators and denominators for the tracked parties.

    * reported: TOTAL rows of a tracked party in any state; the denominator
      is the sum of county totals at state grain and their maximum at county
      grain.
    * derived: only for states flagged by :func:`coverage`; per-mode rows of a
      tracked party give the numerator and per-mode rows of every party
      (NULL party included) give the denominator per (year, state[, county]),
      ignoring state_po.  NULL county names do not take part.

    Both branches are kept, even when a key appears in both.
    """
    geo = geo_keys(county)
    tracked = F.col("party").isin(spec.party_values)
    total_col = F.max("max_total") if county else F.sum("sum_total")
    reported = (
        tagged.where(F.col("is_total") & tracked)
        .groupBy(*PAIR, "year", *geo, "party")
        .agg(F.sum("votes").alias("votes"), total_col.alias("total_votes"))
        .withColumn("branch", F.lit(REPORTED))
    )
    flagged = coverage(tagged).select(*PAIR, "state")
    # At most one row for each state and pair of years.
    breakdown = tagged.where(~F.col("is_total")).join(F.broadcast(flagged), [*PAIR, "state"], "left_semi")
    if county:
        breakdown = breakdown.where(F.col("county_name").isNotNull())
    numer = (
        breakdown.where(tracked)
        .groupBy(*PAIR, "year", *geo, "party")
        .agg(F.sum("votes").alias("votes"))
    )
    den_keys = [*PAIR, "year", "state"] + (["county_name"] if county else [])
    denom = breakdown.groupBy(*den_keys).agg(F.sum("votes").alias("total_votes"))
    derived = numer.join(denom, den_keys, "inner").withColumn("branch", F.lit(DERIVED))
    cols = [*PAIR, "year", *geo, "party", "branch", "votes", "total_votes"]
    return reported.select(*cols).unionByName(derived.select(*cols))


def vote_shares(reconciled: DataFrame) -> DataFrame:
    """Percentage share per reconciled row whose denominator is positive."""
    cols = [c for c in reconciled.columns if c != "votes"]
    return reconciled.where(F.col("total_votes") > 0).select(
        *cols, percent_share("votes", "total_votes").alias("vote_share_pct")
    )
