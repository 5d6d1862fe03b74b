"""The trend models as named views over a named source table.

Views are stored in the catalog as query text.  Each read resolves the names in it
again, so a view always shows the source as it is, without publishing anew, and no
rows are stored.  ``election_data`` may be any table or view with the nine returns columns.

A model is one pass over its source: rows are added up once, and windows over the
sums tell which of them count.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shiftlens.sources.tables import RETURN_COLUMNS
from shiftlens.spec import DEFAULT_SPEC, TrendSpec

SOURCE = "election_data"
STAGING_VIEW, STATE_VIEW, COUNTY_VIEW = "stg_election", "mart_state_trends", "mart_county_trends"


def _quoted(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _percent(votes: str, total: str) -> str:
    """``votes`` in percent of ``total``, exactly rounded to two decimals."""
    return f"CAST(round(CAST({votes} AS DECIMAL(20, 0)) * 100 / CAST({total} AS DECIMAL(20, 0)), 2) AS DOUBLE)"


def staging_text(source: str = SOURCE) -> str:
    columns = ", ".join(f"CAST({c} AS {t}) AS {c}" for c, t in RETURN_COLUMNS)
    return f"SELECT {columns}, {_percent('candidatevotes', 'totalvotes')} AS vote_share_pct FROM {source} " \
           "WHERE totalvotes > 0 AND candidatevotes IS NOT NULL"


def trends_text(county: bool, staging: str = STAGING_VIEW, spec: TrendSpec = DEFAULT_SPEC) -> str:
    """The query of a trend model.

    Per-mode sums count only in states that report totals in one of the two years.
    """
    place = ["state", "state_po", *(["county_name"] if county else [])]
    area = ", ".join(["year", "state", *place[2:], "in_total"])
    named = " AND ".join(f"{c} IS NOT NULL" for c in ["state", *place[2:]])
    share = lambda party, year: f"max(pct) FILTER (WHERE party = {_quoted(party)} AND year = {year})"
    shares = {f"{prefix}_{year}": share(party, year) for party, prefix in spec.parties for year in spec.years}
    shifts = [f"round({p}_{spec.to_year} - {p}_{spec.from_year}, 2) AS {p}_shift" for _, p in spec.parties]
    largest = {f"most_{year}": f"max(whole) FILTER (WHERE year = {year})" for year in spec.years}
    turnout = [] if county else [f"most_{spec.to_year} - most_{spec.from_year} AS turnout_change"]
    figures = ", ".join(f"{text} AS {name}" for name, text in (shares | largest).items())
    lead = spec.lead_prefix
    return f"""
WITH summed AS (
  SELECT year, {', '.join(place)}, party, mode = {_quoted(spec.total_mode)} AS in_total,
         sum(candidatevotes) AS votes, {'max' if county else 'sum'}(totalvotes) AS reported
  FROM {staging} WHERE year IN {spec.years} AND mode IS NOT NULL GROUP BY ALL
), weighed AS (
  SELECT *, sum(votes) OVER (PARTITION BY {area}) AS cast_votes,
         size(collect_set(CASE WHEN in_total THEN year END) OVER (PARTITION BY state)) AS years_with_total
  FROM summed
), counted AS (
  SELECT *, CASE WHEN in_total THEN reported WHEN years_with_total = 1 AND {named} THEN cast_votes END AS whole FROM weighed
), percentages AS (
  SELECT *, {_percent('votes', 'whole')} AS pct FROM counted
  WHERE whole > 0 AND party IN ({', '.join(_quoted(p) for p in spec.party_values)})
), by_place AS (SELECT {', '.join(place)}, {figures} FROM percentages GROUP BY ALL)
SELECT {', '.join([*place, *shares, *shifts, *turnout])} FROM by_place
WHERE {lead}_{spec.from_year} IS NOT NULL AND {lead}_{spec.to_year} IS NOT NULL"""


def register_returns(spark: SparkSession, path: str, name: str = SOURCE) -> None:
    """Give the Parquet table at ``path`` a name in the catalog; nothing is copied."""
    spark.sql(f"CREATE OR REPLACE VIEW {name} AS SELECT * FROM parquet.`{path.replace('`', '``')}`")


def publish_models(spark: SparkSession, source: str = SOURCE, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """Create or replace the three views; ``view_name``, ``reads`` and ``row_count`` of each."""
    models = {
        STAGING_VIEW: (source, staging_text(source)),
        STATE_VIEW: (STAGING_VIEW, trends_text(False, spec=spec)),
        COUNTY_VIEW: (STAGING_VIEW, trends_text(True, spec=spec)),
    }
    for name, (_, text) in models.items():
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {text}")
    return reduce(DataFrame.unionByName, [
        spark.table(name).agg(F.count("*").alias("row_count")).select(F.lit(name).alias("view_name"), F.lit(reads).alias("reads"), "row_count")
        for name, (reads, _) in models.items()])
