"""Tests of the two trend tables: is every place there, once, with possible shares?"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.spec import DEFAULT_SPEC, TrendSpec

TESTS = ["state_present", "state_unique", "state_shares", "county_present", "county_unique", "county_shares"]
#: Both parties' shares may add up to this many hundredths of a percent: each is rounded.
MOST_HUNDREDTHS = 10_001


def _named(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.dropna(subset=keys).groupBy(*keys).agg(F.count("*").alias("rows"))


def check_items(staged: DataFrame, states: DataFrame, counties: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """One row for each thing tested: ``test``, ``state``, ``county_name``, ``failed``.

    * present: a place with valid returns in either year has trends.
    * unique: a place has one row.
    * shares: a row's two shares of one year are not above 100 % together.

    Places are compared by exact name; those without a name are only tested for
    their shares.
    """
    expected = staged.where(F.col("year").isin(*spec.years)).select("state", "county_name").distinct()
    found = None
    for grain, trends, keys in (("state", states, ["state"]), ("county", counties, ["state", "county_name"])):
        places = _named(trends, keys)
        present = _named(expected, keys).drop("rows").join(places, keys, "left")
        over = F.lit(False)
        for year in spec.years:
            total = sum(F.coalesce(F.col(f"{prefix}_{year}"), F.lit(0.0)) for _, prefix in spec.parties)
            over = over | (F.round(total * 100) > MOST_HUNDREDTHS)
        for test, rows, failed in (
            ("present", present, F.col("rows").isNull()),
            ("unique", places, F.col("rows") > 1),
            ("shares", trends, over),
        ):
            county = F.col("county_name") if grain == "county" else F.lit(None).cast("string")
            part = rows.select(
                F.lit(f"{grain}_{test}").alias("test"), "state", county.alias("county_name"), failed.alias("failed"))
            found = part if found is None else found.unionByName(part)
    return found


def count_failures(items: DataFrame) -> DataFrame:
    """``checked`` and ``failures`` of every test, also of those with nothing to test."""
    counts = items.groupBy("test").agg(F.count("*").alias("checked"), F.count_if("failed").alias("failures"))
    tests = items.sparkSession.createDataFrame([(t,) for t in TESTS], "test string")
    return tests.join(counts, "test", "left").fillna(0, ["checked", "failures"])
