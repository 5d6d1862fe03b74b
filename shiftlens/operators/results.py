"""Full election results, and what moved a party's votes.

Both count votes by the documented rule: a county's ``TOTAL`` rows where it has
any in that year, and its per-mode rows otherwise.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.numeric import percent_share
from shiftlens.operators.common import not_excluded
from shiftlens.session import cut_lineage
from shiftlens.spec import DEFAULT_SPEC, TrendSpec

COUNTY, STATE, NATION = "COUNTY", "STATE", "NATION"
PLACE = ["state", "county_name"]


def counted_votes(staged: DataFrame, years: Sequence[int] | None = None, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Votes per year, county and party that count, with the county's total.

    Rows without a year are left out; a NULL county or party is one value.
    A county's few rows of one year meet in one task, in which they are summed by party
    and compared.  So the rows are shuffled once.
    """
    valid = F.col("mode").isNotNull() & F.col("year").isNotNull()
    rows = staged.where(valid if years is None else valid & F.col("year").isin(list(years))).select(
        "year", *PLACE, "party", (F.col("mode") == F.lit(spec.total_mode)).alias("is_total"), "candidatevotes", "totalvotes")
    tallies = rows.repartition("year", *PLACE).groupBy("year", *PLACE, "party", "is_total").agg(
        F.sum("candidatevotes").alias("votes"), F.max("totalvotes").alias("max_total"))
    county = Window.partitionBy("year", *PLACE)
    has_total = F.max("is_total").over(county)
    marked = tallies.withColumn("has_total", has_total).withColumn(
        "county_total",
        F.when(has_total, F.max(F.when(F.col("is_total"), F.col("max_total"))).over(county))
        .otherwise(F.sum("votes").over(county)),
    )
    return marked.where(F.col("is_total") == F.col("has_total")).select("year", *PLACE, "party", "votes", "county_total")


def lead_votes(staged: DataFrame, years: Sequence[int], spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """The lead party's ``votes`` that count (NULL if it has none) and the
    ``county_total``, per year and county.

    The same figures as in :func:`counted_votes`.  With one party wanted, a county's year
    is a single row of sums, which is all that is shuffled.
    """
    is_total = F.col("mode") == F.lit(spec.total_mode)
    lead = F.col("party") == F.lit(spec.parties[0][0])
    votes = F.col("candidatevotes")
    sums = staged.where(F.col("mode").isNotNull() & F.col("year").isin(list(years))).groupBy("year", *PLACE).agg(
        F.max(is_total).alias("has_total"),
        F.sum(F.when(is_total & lead, votes)).alias("reported"), F.max(F.when(is_total, F.col("totalvotes"))).alias("reported_total"),
        F.sum(F.when(~is_total & lead, votes)).alias("summed"), F.sum(F.when(~is_total, votes)).alias("summed_total"))
    pick = lambda whole, parts: F.when(F.col("has_total"), F.col(whole)).otherwise(F.col(parts))
    return sums.select(
        "year", *PLACE, pick("reported", "summed").alias("votes"), pick("reported_total", "summed_total").alias("county_total"))


def election_results(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Each party's votes, share and rank per year and county, state and nation.

    An area's total takes in all its counties, also those where the party has no
    votes.  Parties with equal votes share a rank.
    """
    county = Window.partitionBy("year", *PLACE).orderBy(F.desc("votes"))
    # Each county's total stands at one of its parties, so that sums over all parties count it once.
    once = F.when(F.row_number().over(county) == 1, F.col("county_total")).otherwise(F.lit(0))
    rows = cut_lineage(counted_votes(staged, spec=spec).select("*", F.rank().over(county).alias("rank"), once.alias("own_total")))
    parts = [(COUNTY, PLACE, rows.withColumnRenamed("county_total", "total_votes"))]
    for level, area in ((STATE, PLACE[:1]), (NATION, [])):
        place = Window.partitionBy("year", *area)
        votes = rows.groupBy("year", *area, "party").agg(F.sum("votes").alias("votes"), F.sum("own_total").alias("own_total"))
        parts.append((level, area, votes.select(
            "*", F.sum("own_total").over(place).alias("total_votes"), F.rank().over(place.orderBy(F.desc("votes"))).alias("rank"))))
    out = None
    for level, area, part in parts:
        part = part.select(
            F.lit(level).alias("level"), "year",
            *[F.col(c) if c in area else F.lit(None).cast("string").alias(c) for c in PLACE],
            "party", "votes", "total_votes",
            percent_share("votes", "total_votes").alias("vote_share_pct"),
            F.col("rank").cast("bigint").alias("rank"),
        )
        out = part if out is None else out.unionByName(part)
    return out


def compared_places(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Counties with the lead party's votes and a positive total in both years:
    ``votes_from``, ``votes_to``, ``total_from`` and ``total_to``."""
    reported = lead_votes(staged, spec.years, spec).where(F.col("state").isNotNull() & not_excluded(spec))
    figures = []
    for side, year in zip(("from", "to"), spec.years):
        own = F.col("year") == year
        figures += [F.max(F.when(own, F.col("votes"))).alias(f"votes_{side}"),
                    F.max(F.when(own, F.col("county_total"))).alias(f"total_{side}")]
    return reported.groupBy(*PLACE).agg(*figures).where(
        "votes_from is not null and votes_to is not null and total_from > 0 and total_to > 0")


def shift_sources(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Split the change in the lead party's votes into mobilization and persuasion.

    Mobilization is what the change in turnout would have brought at the old
    share; persuasion is the rest.  States and the nation sum their counties.
    """
    places = compared_places(staged, spec)
    exact = {c: F.col(c).cast("decimal(18,0)") for c in ("votes_from", "votes_to", "total_from", "total_to")}
    mobilized = (exact["total_to"] - exact["total_from"]) * exact["votes_from"]
    persuaded = exact["votes_to"] * exact["total_from"] - exact["votes_from"] * exact["total_to"]
    counties = cut_lineage(places.select(
        *PLACE,
        (F.col("votes_to") - F.col("votes_from")).alias("vote_change"),
        (mobilized.cast("double") / F.col("total_from")).alias("mobilization"),
        (persuaded.cast("double") / F.col("total_from")).alias("persuasion"),
    ))
    sums = [F.sum(c).alias(c) for c in ("vote_change", "mobilization", "persuasion")]
    missing = F.lit(None).cast("string")
    states = counties.groupBy("state").agg(*sums).withColumn("county_name", missing)
    nation = counties.agg(*sums).where("vote_change is not null").withColumns({c: missing for c in PLACE})
    out = None
    for level, part in ((COUNTY, counties), (STATE, states), (NATION, nation)):
        part = part.select(F.lit(level).alias("level"), *PLACE, "vote_change", "mobilization", "persuasion")
        out = part if out is None else out.unionByName(part)
    return out
