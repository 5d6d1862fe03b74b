"""Headline figures, fits and ranges, computed per group (region or state).

Each summary is one aggregation keyed by the group, so a caller gets every
region's figures in one job instead of one query per selection.  Groups
without rows still get a row (counts 0, the rest NULL) by joining the
aggregate onto the list of group names.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.functions.numeric import truncate_to_int
from shiftlens.functions.text import signed_percent_label
from shiftlens.operators.common import join_null_safe, not_excluded
from shiftlens.session import cut_lineage
from shiftlens.spec import DEFAULT_SPEC, TrendSpec


def _fill_counts(df: DataFrame, cols: list[str]) -> DataFrame:
    for c in cols:
        df = df.withColumn(c, F.coalesce(F.col(c), F.lit(0).cast("bigint")))
    return df


def kpis(selected: DataFrame, groups: DataFrame, by: str = "region", shift: str = "dem_shift", code: str = "state_po") -> DataFrame:
    """States analysed, plain mean shift, states with a gain, and the biggest
    gain with its state code (ties to the smallest state, then code)."""
    agg = selected.groupBy(by).agg(
        F.count(F.lit(1)).alias("states_analyzed"),
        F.avg(shift).alias("avg_dem_shift"),
        F.count_if(F.col(shift) > 0).alias("states_gained"),
        F.min_by(code, F.struct((-F.col(shift)).alias("s"), F.col("state"), F.col(code))).alias("biggest_gain_state_po"),
        F.max(shift).alias("biggest_gain"),
    )
    out = groups.join(agg, by, "left")
    out = _fill_counts(out, ["states_analyzed", "states_gained"])
    return out.select(
        by,
        "states_analyzed",
        "avg_dem_shift",
        "states_gained",
        "biggest_gain_state_po",
        "biggest_gain",
        signed_percent_label("avg_dem_shift").alias("avg_label"),
        F.format_string("%d of %d", F.col("states_gained"), F.col("states_analyzed")).alias("gained_label"),
    )


def _points(selected: DataFrame, x: str, y: str) -> DataFrame:
    return selected.where(F.col(x).isNotNull() & F.col(y).isNotNull())


def trend_fit(selected: DataFrame, groups: DataFrame, by: str = "region", x: str = "turnout_change", y: str = "dem_shift") -> DataFrame:
    """Least-squares line of ``y`` on ``x`` per group, with its r².

    NULL when fewer than two points or ``x`` is constant; r² is also NULL
    when ``y`` is constant (a flat line explains nothing).
    """
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    agg = _points(selected, x, y).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.regr_slope(yd, xd).alias("_slope"),
        F.regr_intercept(yd, xd).alias("_intercept"),
        F.var_pop(xd).alias("_vx"),
        F.var_pop(yd).alias("_vy"),
        F.covar_pop(yd, xd).alias("_cxy"),
        (F.min(xd) < F.max(xd)).alias("_x_varies"),
        (F.min(yd) < F.max(yd)).alias("_y_varies"),
    )
    ok = (F.col("n") >= 2) & F.col("_x_varies")
    corr = F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))
    out = groups.join(agg, by, "left")
    out = _fill_counts(out, ["n"])
    return out.select(
        by,
        "n",
        F.when(ok, F.col("_slope")).alias("slope"),
        F.when(ok, F.col("_intercept")).alias("intercept"),
        F.when(ok & F.col("_y_varies"), corr * corr).alias("r2"),
    )


def correlation(selected: DataFrame, groups: DataFrame, by: str = "region", x: str = "turnout_change", y: str = "dem_shift") -> DataFrame:
    """Pearson correlation of ``x`` and ``y`` per group; NULL for fewer than
    two points or a constant side."""
    xd, yd = F.col(x).cast("double"), F.col(y).cast("double")
    agg = _points(selected, x, y).groupBy(by).agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop(xd).alias("_vx"),
        F.var_pop(yd).alias("_vy"),
        F.covar_pop(yd, xd).alias("_cxy"),
        (F.min(xd) < F.max(xd)).alias("_x_varies"),
        (F.min(yd) < F.max(yd)).alias("_y_varies"),
    )
    ok = (F.col("n") >= 2) & F.col("_x_varies") & F.col("_y_varies")
    out = _fill_counts(groups.join(agg, by, "left"), ["n"])
    return out.select(by, "n", F.when(ok, F.col("_cxy") / F.sqrt(F.col("_vx") * F.col("_vy"))).alias("correlation"))


def fitted_points(selected: DataFrame, fit: DataFrame, by: str = "region", x: str = "turnout_change", y: str = "dem_shift") -> DataFrame:
    """Every point with its fitted value on its group's line."""
    pts = _points(selected, x, y)
    f = fit.select(by, "slope", "intercept")
    return pts.join(f, by, "left").withColumn("fitted", F.col("intercept") + F.col("slope") * F.col(x).cast("double"))


def share_range(selected: DataFrame, keys: list[str], a: str, b: str, pad: int = 2) -> DataFrame:
    """Ends of the no-change line per group: the smallest and largest of the
    two shares, truncated toward zero, widened by ``pad``."""
    return selected.groupBy(*keys).agg(
        (truncate_to_int(F.min(F.least(a, b))) - pad).alias("line_low"),
        (truncate_to_int(F.max(F.greatest(a, b))) + pad).alias("line_high"),
    )


def share_comparison(selected: DataFrame, keys: list[str], a: str, b: str, cols: list[str]) -> DataFrame:
    """Rows with their group's no-change line ends attached."""
    rng = share_range(selected, keys, a, b)
    # One row for each group, so groups with many rows are not gathered.
    return join_null_safe(selected.select(*keys, *[c for c in cols if c not in keys]), F.broadcast(rng), keys)


def county_group_summary(counties: DataFrame, groups: DataFrame, by: str = "region") -> DataFrame:
    """County counts, gains, mean shift and distinct states per group."""
    agg = counties.groupBy(by).agg(
        F.count(F.lit(1)).alias("counties"),
        F.count_if(F.col("dem_shift") > 0).alias("counties_gained"),
        F.avg("dem_shift").alias("avg_dem_shift"),
        F.count_distinct("state").alias("states"),
    )
    out = _fill_counts(groups.join(agg, by, "left"), ["counties", "counties_gained", "states"])
    return out.select(by, "counties", "counties_gained", "avg_dem_shift", "states")


def approx_shift_quantiles(counties: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of county shift per state with a mergeable
    sketch (no state's counties are gathered in one place); the count is exact."""
    q = F.percentile_approx("dem_shift", [0.25, 0.5, 0.75], accuracy)
    return (
        counties.where(F.col("dem_shift").isNotNull())
        .groupBy("state")
        .agg(F.count(F.lit(1)).alias("counties"), q.alias("_q"))
        .select("state", "counties", F.col("_q")[0].alias("p25"), F.col("_q")[1].alias("p50"), F.col("_q")[2].alias("p75"))
    )


def approx_distinct_counties(staged: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct county names per (state, year)."""
    return staged.groupBy("state", "year").agg(
        F.approx_count_distinct("county_name", rsd).cast("bigint").alias("counties_est")
    )


def outlier_shifts(county_rows: DataFrame, deviations: int = 2) -> DataFrame:
    """Counties whose lead-party shift lies more than ``deviations`` population
    standard deviations from the mean of their state's counties.

    The comparison is made on whole hundredths, squared and multiplied out, so
    that a county at exactly the limit is never listed.
    """
    rows = cut_lineage(county_rows.where("state is not null").withColumn(
        "hundredths", F.round(F.col("dem_shift") * 100).cast("bigint")))
    stats = rows.groupBy("state").agg(
        F.count(F.lit(1)).alias("n"), F.sum("hundredths").alias("total"),
        F.sum(F.col("hundredths") * F.col("hundredths")).alias("squares"))
    whole = lambda c: c.cast("decimal(18,0)")
    stats = stats.withColumn(
        "spread", whole(F.col("n")) * whole(F.col("squares")) - whole(F.col("total")) * whole(F.col("total")))
    away = F.col("n") * F.col("hundredths") - F.col("total")
    # One row for each state.
    found = rows.join(F.broadcast(stats), "state").where(
        whole(away) * whole(away) > F.lit(deviations**2) * F.col("spread"))
    root = F.sqrt(F.col("spread").cast("double"))
    return found.select(
        "state", "state_po", "county_name", "dem_shift",
        (F.col("total") / (F.col("n") * 100.0)).alias("mean_shift"),
        (root / (F.col("n") * 100.0)).alias("stddev_shift"),
        (away / root).alias("deviations"),
    )


def state_county_gaps(state_trends: DataFrame, county_trends: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Each state's shift beside the plain mean of its counties' shifts.

    A positive gap means that populous counties moved more towards the lead party.
    """
    geo = ["state", "state_po"]
    counties = county_trends.groupBy(*geo).agg(
        F.count(F.lit(1)).alias("counties"), F.count_if(F.col("dem_shift") > 0).alias("counties_gained"),
        F.avg("dem_shift").alias("avg_county_shift"))
    states = state_trends.where(F.col("state").isNotNull() & not_excluded(spec)).select(*geo, "dem_shift")
    joined = _fill_counts(join_null_safe(states, counties, geo, "left"), ["counties", "counties_gained"])
    return joined.withColumn("gap", F.col("dem_shift") - F.col("avg_county_shift"))
