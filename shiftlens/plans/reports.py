"""Whole report runs: the state overview for one selection and the county
deep dive for every state, each as one long table of sections.

A section row carries the group it belongs to (region or state), its place
in the section, the state or county it describes, a measure name, a number
and a text.  Sections are built by the same operators as the single
queries and unioned, so a whole report is one distributed job.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.functions.text import percent_text, signed_percent_label, thousands, title_case
from shiftlens.operators import ranking as R
from shiftlens.operators import selection as S
from shiftlens.operators import summaries as M
from shiftlens.operators.common import join_null_safe
from shiftlens.session import cut_lineage
from shiftlens.spec import DEFAULT_SPEC, TrendSpec

REPORT_SCHEMA = [
    ("section", "string"),
    ("grp", "string"),
    ("position", "bigint"),
    ("state", "string"),
    ("state_po", "string"),
    ("county_name", "string"),
    ("measure", "string"),
    ("value", "double"),
    ("text", "string"),
]


def _section(df: DataFrame, section: str, **cols: Column) -> DataFrame:
    out = []
    for name, typ in REPORT_SCHEMA:
        if name == "section":
            c = F.lit(section)
        else:
            c = cols.get(name)
            if c is None:
                c = F.lit(None)
        out.append(c.cast(typ).alias(name))
    return df.select(*out)


def _union(parts: list[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _signed(c: Column) -> Column:
    return F.when(c.isNotNull(), F.format_string("%+.2f%%", c))


def county_narrative(counties: DataFrame, spec: TrendSpec = DEFAULT_SPEC, n: int = 3) -> DataFrame:
    """Per state, the written paragraph of the county deep dive: gains, mean
    shift, and the strongest and weakest counties by name in title case."""
    stats = counties.groupBy("state").agg(
        F.count(F.lit(1)).alias("total_counties"),
        F.count_if(F.col("dem_shift") > 0).alias("counties_gained"),
        F.avg("dem_shift").alias("avg_dem_shift"),
    )

    def listed(order, alias):
        ranked = R.top_k(counties, n, order, "_r")
        item = F.concat(
            F.coalesce(title_case("county_name"), F.lit("(unnamed)")), F.lit(" ("), _signed(F.col("dem_shift")), F.lit(")")
        )
        return ranked.groupBy("state").agg(
            F.array_join(
                F.transform(F.array_sort(F.collect_list(F.struct(F.col("_r"), item.alias("t")))), lambda s: s["t"]),
                ", ",
            ).alias(alias)
        )

    out = join_null_safe(stats, listed(R.county_order(), "_top"), ["state"], "left")
    out = join_null_safe(out, listed(R.reversed_county_order(), "_bottom"), ["state"], "left")
    text = F.format_string(
        "%s, %d to %d. Mean county change in the Democratic share: %s; up in %d counties of %d. "
        "Top of the list: %s. Bottom: %s.",
        F.coalesce(title_case("state"), F.lit("(unnamed)")),
        F.lit(spec.from_year),
        F.lit(spec.to_year),
        signed_percent_label("avg_dem_shift"),
        F.col("counties_gained"),
        F.col("total_counties"),
        F.col("_top"),
        F.col("_bottom"),
    )
    return out.select("state", "total_counties", "counties_gained", "avg_dem_shift", text.alias("narrative"))


def county_deep_dive(counties: DataFrame, spec: TrendSpec = DEFAULT_SPEC, k: int = 10) -> DataFrame:
    """Every state's deep dive: summary figures, narrative, extremes, shift
    series, share comparison and the county table, as one section table.

    The county rows are checkpointed once (they are read by every section).
    """
    counties = cut_lineage(counties)
    summary = R.county_summary(counties)
    narrative = county_narrative(counties, spec)
    parts = [
        _section(summary, "summary", grp=F.col("state"), state=F.col("state"), measure=F.lit("counties_gained"),
                 value=F.col("counties_gained"), text=F.format_string("%d of %d", F.col("counties_gained"), F.col("total_counties"))),
        _section(summary, "summary", grp=F.col("state"), state=F.col("state"), measure=F.lit("avg_dem_shift"),
                 value=F.col("avg_dem_shift"), text=signed_percent_label("avg_dem_shift")),
        _section(narrative, "narrative", grp=F.col("state"), state=F.col("state"), text=F.col("narrative")),
    ]
    ext = R.county_extremes(counties, k)
    parts.append(_section(ext, "extremes", grp=F.col("state"), position=F.col("position"), state=F.col("state"),
                          state_po=F.col("state_po"), county_name=F.col("county_name"), measure=F.lit("dem_shift"),
                          value=F.col("dem_shift"), text=title_case("county_name")))
    table = R.county_positions(counties, size_name="_m")
    parts.append(_section(table, "series", grp=F.col("state"), position=F.col("_m") - 1 - F.col("position"),
                          state=F.col("state"), state_po=F.col("state_po"), county_name=F.col("county_name"),
                          measure=F.lit("dem_shift"), value=F.col("dem_shift"), text=title_case("county_name")))
    for m in ("dem_shift", "rep_shift", "dem_2016", "dem_2020", "rep_2016", "rep_2020"):
        parts.append(_section(table, "county_table", grp=F.col("state"), position=F.col("position"), state=F.col("state"),
                              state_po=F.col("state_po"), county_name=F.col("county_name"), measure=F.lit(m),
                              value=F.col(m), text=percent_text(m)))
    rng = M.share_range(counties, ["state"], "dem_2016", "dem_2020")
    parts.append(_section(rng, "share_line", grp=F.col("state"), state=F.col("state"), measure=F.lit("line_low"), value=F.col("line_low")))
    parts.append(_section(rng, "share_line", grp=F.col("state"), state=F.col("state"), measure=F.lit("line_high"), value=F.col("line_high")))
    return _union(parts)


def state_overview(
    rows: DataFrame,
    region_groups: DataFrame,
    region: str | None = None,
    states: Sequence[str] | None = None,
    spec: TrendSpec = DEFAULT_SPEC,
) -> DataFrame:
    """The state overview for one selection (a state list wins over a
    region): headline figures, ranked table, shift and turnout series, share
    comparison with its no-change line, and the shift-on-turnout line."""
    label = "States" if states else (region or spec.all_states_label)
    chosen = cut_lineage(S.select_states(rows, region_groups, region, states, spec).withColumn("region", F.lit(label)))
    spark = rows.sparkSession
    names = spark.range(1).select(F.lit(label).alias("region"))
    kp = M.kpis(chosen, names)
    fit = M.trend_fit(chosen, names)
    corr = M.correlation(chosen, names)
    rng = M.share_range(chosen, ["region"], "dem_2016", "dem_2020")
    g = F.col("region")
    parts = []
    for m in ("states_analyzed", "avg_dem_shift", "states_gained", "biggest_gain"):
        txt = {"avg_dem_shift": F.col("avg_label"), "states_gained": F.col("gained_label"),
               "biggest_gain": F.concat_ws(" ", F.col("biggest_gain_state_po"), _signed(F.col("biggest_gain")))}.get(m)
        parts.append(_section(kp, "kpis", grp=g, measure=F.lit(m), value=F.col(m), text=txt))
    for m in ("slope", "intercept", "r2"):
        parts.append(_section(fit, "trend_line", grp=g, measure=F.lit(m), value=F.col(m)))
    parts.append(_section(corr, "trend_line", grp=g, measure=F.lit("correlation"), value=F.col("correlation")))
    for m in ("line_low", "line_high"):
        parts.append(_section(rng, "share_line", grp=g, measure=F.lit(m), value=F.col(m)))
    w_rank = Window.orderBy(F.col("dem_shift").desc_nulls_last(), F.col("state").asc_nulls_last(), F.col("state_po").asc_nulls_last())
    ranked = chosen.withColumn("_rank", F.row_number().over(w_rank))
    for m in ("dem_shift", "rep_shift", "dem_2016", "dem_2020", "rep_2016", "rep_2020", "turnout_change"):
        txt = thousands(m) if m == "turnout_change" else percent_text(m)
        parts.append(_section(ranked, "state_table", grp=g, position=F.col("_rank"), state=F.col("state"),
                              state_po=F.col("state_po"), measure=F.lit(m), value=F.col(m), text=txt))
    for m in ("dem_shift", "turnout_change"):
        w = Window.orderBy(F.col(m).asc_nulls_last(), F.col("state").asc_nulls_last(), F.col("state_po").asc_nulls_last())
        parts.append(_section(chosen.withColumn("_p", F.row_number().over(w)), f"{m}_series", grp=g, position=F.col("_p"),
                              state=F.col("state"), state_po=F.col("state_po"), measure=F.lit(m), value=F.col(m)))
    for m in ("dem_2016", "dem_2020"):
        parts.append(_section(chosen, "share_comparison", grp=g, state=F.col("state"), state_po=F.col("state_po"),
                              measure=F.lit(m), value=F.col(m)))
    pts = M.fitted_points(chosen, fit)
    parts.append(_section(pts, "trend_points", grp=g, state=F.col("state"), state_po=F.col("state_po"),
                          measure=F.lit("fitted"), value=F.col("fitted")))
    return _union(parts)
