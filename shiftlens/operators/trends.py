"""Trend marts: shares in two years per state or county, and their shifts.

``state_trends`` and ``county_trends`` follow the standard rules exactly,
including their known oddities: coverage is judged per state, a flagged
state that has both kinds of row in one year gets two shares and the larger
wins, state denominators sum county totals while county ones take the
maximum, and shares are rounded before they are subtracted.  The
``prefer_total_*`` variants implement the documented rule instead (TOTAL rows
where a county has any, summed modes otherwise).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.numeric import percent_share, round2
from shiftlens.operators.common import join_null_safe, not_excluded
from shiftlens.operators.reconcile import (
    PAIR,
    coverage,
    geo_keys,
    reconcile,
    state_tallies,
    tag_pairs,
    vote_shares,
    vote_tallies,
)
from shiftlens.session import cut_lineage
from shiftlens.spec import DEFAULT_SPEC, TrendSpec


def pivot_trends(shares: DataFrame, county: bool, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """One row per pair and geography: each tracked party's largest share in
    the from and to year, the shifts, and (state grain) the turnout change.

    Rows without the lead party's share in both years are dropped.  Column
    names use ``from``/``to``; :func:`name_years` turns them into years.
    """
    geo = geo_keys(county)
    aggs = []
    for party, prefix in spec.parties:
        for side in ("from", "to"):
            cond = (F.col("year") == F.col(f"{side}_year")) & (F.col("party") == F.lit(party))
            aggs.append(F.max(F.when(cond, F.col("vote_share_pct"))).alias(f"{prefix}_{side}"))
    if not county:
        for side in ("from", "to"):
            aggs.append(
                F.max(F.when(F.col("year") == F.col(f"{side}_year"), F.col("total_votes"))).alias(f"_total_{side}")
            )
    wide = shares.groupBy(*PAIR, *geo).agg(*aggs)
    lead = spec.lead_prefix
    wide = wide.where(F.col(f"{lead}_from").isNotNull() & F.col(f"{lead}_to").isNotNull())
    out = [*PAIR, *geo]
    out += [f"{prefix}_{side}" for _, prefix in spec.parties for side in ("from", "to")]
    shifts = [round2(F.col(f"{prefix}_to") - F.col(f"{prefix}_from")).alias(f"{prefix}_shift") for _, prefix in spec.parties]
    extra = []
    if not county:
        extra.append((F.col("_total_to") - F.col("_total_from")).alias("turnout_change"))
    return wide.select(*out, *shifts, *extra)


def name_years(trends: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Drop the pair columns and name share columns by year (``dem_2016``)."""
    df = trends.drop(*PAIR)
    for _, prefix in spec.parties:
        df = df.withColumnRenamed(f"{prefix}_from", f"{prefix}_{spec.from_year}")
        df = df.withColumnRenamed(f"{prefix}_to", f"{prefix}_{spec.to_year}")
    return df


def pair_tallies(
    staged: DataFrame,
    spec: TrendSpec,
    county: bool,
    pairs: Sequence[tuple[int, int]] | None = None,
    materialize: bool = True,
) -> DataFrame:
    """Pair-tagged tallies of the years the pairs need.

    The reconciliation reads the tallies in several branches that filter
    them differently (TOTAL or per-mode rows, tracked or all parties).  Left
    lazy, the optimizer would push each branch's filter through the
    aggregation into its own scan of the fact table; materialising the
    tallies (a reliable checkpoint of a fraction of the fact data) keeps it
    to one scan and one shuffle of the fact rows.
    """
    pairs = list(pairs) if pairs is not None else [spec.years]
    years = sorted({y for p in pairs for y in p})
    tallies = vote_tallies(staged, years, county=county, spec=spec)
    # Materialise before tagging: tagging is a narrow explode, and a year in
    # two pairs would otherwise be stored twice.
    return tag_pairs(cut_lineage(tallies) if materialize else tallies, pairs)


# ---------------------------------------------------------------- standard rules


def reporting_coverage(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """States whose TOTAL rows appear in only one of the two years."""
    tagged = pair_tallies(staged, spec, county=False)
    return coverage(tagged).select("state", "years_with_total")


def reconciled_state_totals(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    return reconcile(pair_tallies(staged, spec, county=False), county=False, spec=spec).drop(*PAIR)


def reconciled_county_totals(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    return reconcile(pair_tallies(staged, spec, county=True), county=True, spec=spec).drop(*PAIR)


def state_vote_shares(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    return vote_shares(reconciled_state_totals(staged, spec))


def county_vote_shares(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    return vote_shares(reconciled_county_totals(staged, spec))


def trends_from_tagged(tagged: DataFrame, county: bool, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Pair-tagged trends from pair-tagged tallies of the matching grain."""
    return pivot_trends(vote_shares(reconcile(tagged, county=county, spec=spec)), county=county, spec=spec)


def state_trends(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (state, state_po): shares in both years, shifts and turnout change."""
    return name_years(trends_from_tagged(pair_tallies(staged, spec, county=False), False, spec), spec)


def county_trends(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Per (state, state_po, county_name): shares in both years and shifts."""
    return name_years(trends_from_tagged(pair_tallies(staged, spec, county=True), True, spec), spec)


def trend_marts(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> tuple[DataFrame, DataFrame, DataFrame]:
    """County tallies once (materialised), and both marts from them: the
    state tallies are a roll-up of the county tallies, so the facts are
    scanned and shuffled once for both marts.

    Returns (county tallies, state trends, county trends).
    """
    tagged_county = pair_tallies(staged, spec, county=True)
    state = name_years(trends_from_tagged(state_tallies(tagged_county), False, spec), spec)
    county = name_years(trends_from_tagged(tagged_county, True, spec), spec)
    return tagged_county, state, county


def all_cycle_state_trends(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """State trends for every consecutive pair of ``spec.cycle_years``, in one pass."""
    tagged = pair_tallies(staged, spec, county=False, pairs=spec.cycle_pairs())
    return trends_from_tagged(tagged, False, spec)


def all_cycle_county_trends(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    tagged = pair_tallies(staged, spec, county=True, pairs=spec.cycle_pairs())
    return trends_from_tagged(tagged, True, spec)


# ---------------------------------------------------------------- documented rule


def _prefer_total_shares(staged: DataFrame, county: bool, spec: TrendSpec) -> DataFrame:
    """Shares under the documented rule, pair-tagged.

    Per (year, state, county_name) (NULL county is one value): when any row is
    a TOTAL row, the chosen rows are the TOTAL rows and the county total is
    their largest ``totalvotes``; otherwise the chosen rows are the per-mode
    rows and the county total is their summed votes over all parties.
    """
    tagged = pair_tallies(staged, spec, county=True)
    cty = [*PAIR, "year", "state", "county_name"]
    w = Window.partitionBy(*cty)
    is_total = F.col("is_total")
    marked = tagged.withColumn("_has_total", F.max(is_total.cast("int")).over(w) == 1).withColumn(
        "_county_total",
        F.when(
            F.col("_has_total"), F.max(F.when(is_total, F.col("max_total"))).over(w)
        ).otherwise(F.sum(F.when(~is_total, F.col("votes"))).over(w)),
    )
    chosen = marked.where(is_total == F.col("_has_total"))
    tracked = F.col("party").isin(spec.party_values)
    if county:
        votes = chosen.where(tracked).groupBy(*PAIR, "year", "state", "state_po", "county_name", "party").agg(
            F.sum("votes").alias("votes"), F.first("_county_total").alias("total_votes")
        )
    else:
        county_totals = marked.groupBy(*cty).agg(F.first("_county_total").alias("_county_total"))
        totals = county_totals.groupBy(*PAIR, "year", "state").agg(F.sum("_county_total").alias("total_votes"))
        numer = chosen.where(tracked).groupBy(*PAIR, "year", "state", "state_po", "party").agg(
            F.sum("votes").alias("votes")
        )
        votes = join_null_safe(numer, totals, [*PAIR, "year", "state"])
    return votes.where(F.col("total_votes") > 0).withColumn(
        "vote_share_pct", percent_share("votes", "total_votes")
    )


def prefer_total_trends(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    return name_years(pivot_trends(_prefer_total_shares(staged, False, spec), False, spec), spec)


def prefer_total_county_trends(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    return name_years(pivot_trends(_prefer_total_shares(staged, True, spec), True, spec), spec)


# ---------------------------------------------------------------- derived views


def _leader(dem, rep, spec: TrendSpec):
    dem_party, rep_party = spec.parties[0][0], spec.parties[1][0]
    return F.when(dem > rep, F.lit(dem_party)).when(rep > dem, F.lit(rep_party))


def flips(trends: DataFrame, county: bool, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Report rows whose leading party changed between the two years.

    The leader is the party with the larger share; a tie or a NULL share has
    no leader, and such rows are never flips.
    """
    (_, d), (_, r) = spec.parties[0], spec.parties[1]
    a, b = spec.from_year, spec.to_year
    df = trends.where(not_excluded(spec)).select(
        *geo_keys(county),
        _leader(F.col(f"{d}_{a}"), F.col(f"{r}_{a}"), spec).alias(f"leader_{a}"),
        _leader(F.col(f"{d}_{b}"), F.col(f"{r}_{b}"), spec).alias(f"leader_{b}"),
        F.col(f"{d}_shift"),
    )
    return df.where(F.col(f"leader_{a}") != F.col(f"leader_{b}"))


def turnout_totals(staged: DataFrame, county: bool = False, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """The yearly totals behind the turnout change, per state (or county)
    trend row: the largest denominator among that year's tracked-party
    share rows of either branch."""
    shares = vote_shares(reconcile(pair_tallies(staged, spec, county=county), county=county, spec=spec))
    lead_party = spec.parties[0][0]
    a, b = spec.from_year, spec.to_year
    geo = geo_keys(county)
    wide = shares.groupBy(*geo).agg(
        F.max(F.when((F.col("year") == a) & (F.col("party") == lead_party), F.col("vote_share_pct"))).alias("_lf"),
        F.max(F.when((F.col("year") == b) & (F.col("party") == lead_party), F.col("vote_share_pct"))).alias("_lt"),
        F.max(F.when(F.col("year") == a, F.col("total_votes"))).alias(f"total_{a}"),
        F.max(F.when(F.col("year") == b, F.col("total_votes"))).alias(f"total_{b}"),
    )
    return wide.where(F.col("_lf").isNotNull() & F.col("_lt").isNotNull()).select(
        *geo,
        f"total_{a}",
        f"total_{b}",
        (F.col(f"total_{b}") - F.col(f"total_{a}")).alias("turnout_change"),
    )


def state_turnout_totals(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """The yearly totals behind ``turnout_change`` for every state trend row."""
    return turnout_totals(staged, county=False, spec=spec)


def county_turnout_changes(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Per county trend row, its largest reconciled total in each year and
    the change between them, so turnout can be compared below state level."""
    return turnout_totals(staged, county=True, spec=spec)


def margin_changes(trends: DataFrame, county: bool = False, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Lead party's share minus the second party's, per year, and the change
    in that margin; the measure behind a flip.  NULL where a share is missing."""
    (_, d), (_, r) = spec.parties[0], spec.parties[1]
    a, b = spec.from_year, spec.to_year
    ma = round2(F.col(f"{d}_{a}") - F.col(f"{r}_{a}"))
    mb = round2(F.col(f"{d}_{b}") - F.col(f"{r}_{b}"))
    return trends.where(not_excluded(spec)).select(
        *geo_keys(county), ma.alias(f"margin_{a}"), mb.alias(f"margin_{b}"), round2(mb - ma).alias("margin_change")
    )


def gain_streaks(cycle_trends: DataFrame, county: bool = True, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Per geography over the every-cycle trends: pairs present, pairs with a
    lead-party gain, and the longest run of consecutive election pairs that
    all gained (a missing pair breaks a run).

    Runs are found without ordering a whole state: the pair's index in the
    election cycle minus the row's rank among the gaining rows is constant
    along a run, so a window per geography (a county's few pairs) and a
    group-by find them.
    """
    geo = geo_keys(county)
    lead = spec.lead_prefix
    years = F.array(*[F.lit(int(y)) for y in spec.cycle_years])
    idx = F.array_position(years, F.col("from_year"))
    gained = cycle_trends.where(F.col(f"{lead}_shift") > 0).withColumn("_i", idx)
    w = Window.partitionBy(*geo).orderBy("_i")
    runs = gained.withColumn("_run", F.col("_i") - F.row_number().over(w)).groupBy(*geo, "_run").agg(
        F.count(F.lit(1)).alias("_len")
    )
    longest = runs.groupBy(*geo).agg(F.max("_len").alias("longest_gain_streak"))
    counts = cycle_trends.groupBy(*geo).agg(
        F.count(F.lit(1)).alias("pairs"), F.count_if(F.col(f"{lead}_shift") > 0).alias("gain_pairs")
    )
    out = join_null_safe(counts, longest, geo, "left")
    return out.select(*geo, "pairs", "gain_pairs", F.coalesce("longest_gain_streak", F.lit(0).cast("bigint")).alias("longest_gain_streak"))


def cycle_flips(cycle_trends: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Every-cycle trend rows whose leading party changed between the pair's
    two elections (a tie or a missing share has no leader)."""
    (_, d), (_, r) = spec.parties[0], spec.parties[1]
    rows = cycle_trends.select(
        *[c for c in cycle_trends.columns if c in ("region", "from_year", "to_year", "state", "state_po")],
        _leader(F.col(f"{d}_from"), F.col(f"{r}_from"), spec).alias("leader_from"),
        _leader(F.col(f"{d}_to"), F.col(f"{r}_to"), spec).alias("leader_to"),
        F.col(f"{d}_shift"),
    )
    return rows.where(F.col("leader_from") != F.col("leader_to"))


def trend_differences(original: DataFrame, amended: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """How far a change of inputs moved each state's lead-party shares and
    shift: amended minus original, per (state, state_po) present in either."""
    lead = spec.lead_prefix
    a, b = spec.from_year, spec.to_year
    cols = [f"{lead}_{a}", f"{lead}_{b}", f"{lead}_shift"]
    o = original.select("state", "state_po", *[F.col(c).alias(f"o_{c}") for c in cols])
    n = amended.select("state", "state_po", *[F.col(c).alias(f"n_{c}") for c in cols])
    joined = join_null_safe(o, n, ["state", "state_po"], "full")
    return joined.select(
        "state",
        "state_po",
        *[F.col(f"o_{c}").alias(f"original_{c}") for c in cols],
        *[F.col(f"n_{c}").alias(f"amended_{c}") for c in cols],
        round2(F.col(f"n_{lead}_shift") - F.col(f"o_{lead}_shift")).alias(f"{lead}_shift_change"),
    )


def overlapping_share_states(state_shares: DataFrame) -> DataFrame:
    """(year, state, state_po, party) keys with both a reported and a derived
    share; the larger one is what the state trends keep."""
    return (
        state_shares.groupBy("year", "state", "state_po", "party")
        .agg(
            F.max(F.when(F.col("branch") == "reported", F.col("vote_share_pct"))).alias("reported_share"),
            F.max(F.when(F.col("branch") == "derived", F.col("vote_share_pct"))).alias("derived_share"),
        )
        .where(F.col("reported_share").isNotNull() & F.col("derived_share").isNotNull())
        .withColumn("kept_share", F.greatest("reported_share", "derived_share"))
    )


def state_rollup_differences(
    state_trends_df: DataFrame, county_totals: DataFrame, spec: TrendSpec = DEFAULT_SPEC
) -> DataFrame:
    """Each state's lead-party share against the share rolled up from its
    reconciled county totals (both branches), per year."""
    lead_party, lead = spec.parties[0][0], spec.lead_prefix
    a, b = spec.from_year, spec.to_year
    cty = county_totals.where(F.col("party") == lead_party)
    rolled = cty.groupBy("state", "state_po").agg(
        *[
            percent_share(
                F.sum(F.when(F.col("year") == y, F.col("votes"))),
                F.sum(F.when(F.col("year") == y, F.col("total_votes"))),
            ).alias(f"rollup_{lead}_{y}")
            for y in (a, b)
        ]
    )
    joined = join_null_safe(state_trends_df.select("state", "state_po", f"{lead}_{a}", f"{lead}_{b}"), rolled, ["state", "state_po"], "left")
    return joined.select(
        "state",
        "state_po",
        f"{lead}_{a}",
        f"rollup_{lead}_{a}",
        (F.col(f"{lead}_{a}") - F.col(f"rollup_{lead}_{a}")).alias(f"diff_{a}"),
        f"{lead}_{b}",
        f"rollup_{lead}_{b}",
        (F.col(f"{lead}_{b}") - F.col(f"rollup_{lead}_{b}")).alias(f"diff_{b}"),
    )
