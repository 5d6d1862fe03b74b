"""A county's elections as one history: groups of alike counties, and forecasts.

Shares are those of the lead party in all votes that count under the documented rule
(a county's ``TOTAL`` rows where it has any that year, else its per-mode rows).  They
are not rounded.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.operators.results import PLACE, lead_votes
from shiftlens.session import cut_lineage
from shiftlens.spec import DEFAULT_SPEC, TrendSpec

GROUPS = 6
#: Earlier elections that a forecast looks at.
LAGS = 3
_STARTS = 5


def share_histories(staged: DataFrame, years: Sequence[int], spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """``state``, ``county_name`` and ``history``, the lead party's shares in ``years``.

    Counties need a name, a state and a share in every year.  A share above 100 is a
    fault in the data, and its county is left out.
    """
    share = F.col("votes") * 100.0 / F.col("county_total")
    shares = lead_votes(staged, years, spec).where((F.col("county_total") > 0) & F.col("state").isNotNull() & F.col("county_name").isNotNull())
    by_year = [F.max(F.when(F.col("year") == y, share)).alias(f"share_{y}") for y in years]
    whole = shares.groupBy(*PLACE).agg(*by_year).select(*PLACE, F.array(*[f"share_{y}" for y in years]).alias("history"))
    return whole.where(F.forall("history", lambda x: x.isNotNull() & (x <= 100)))


def _distance(a: str, b: str) -> Column:
    return F.sqrt(F.aggregate(F.zip_with(a, b, lambda x, y: (x - y) * (x - y)), F.lit(0.0), lambda total, x: total + x))


def history_groups(histories: DataFrame, groups: int = GROUPS) -> DataFrame:
    """Put counties with similar histories into ``groups`` groups by k-means.

    Adds ``group_id`` (from 1), ``group_history`` (the mean of the group's histories)
    and ``distance`` (of the county's own history to it).  There are fewer groups only if
    there are fewer different histories.  An empty table gives an empty table.
    """
    points = cut_lineage(histories.withColumn("features", array_to_vector("history")))
    different = points.select("history").distinct().limit(groups).count()
    if different < 2:
        grouped = points.withColumn("cluster", F.lit(0))
    else:
        # A start can leave a group without counties; another one is tried then.
        for seed in range(_STARTS):
            model = KMeans(k=different, seed=seed, maxIter=200, tol=1e-6, predictionCol="cluster").fit(points)
            grouped = cut_lineage(model.transform(points))
            if grouped.select("cluster").distinct().count() == different:
                break
    years = points.select(F.max(F.size("history"))).first()[0] or 0
    means = grouped.groupBy("cluster").agg(F.array(*[F.avg(F.col("history")[k]) for k in range(years)]).alias("group_history"))
    numbered = means.withColumn("group_id", F.row_number().over(Window.orderBy("group_history")))
    return grouped.join(F.broadcast(numbered), "cluster").select(
        *PLACE, "group_id", "group_history", _distance("history", "group_history").alias("distance"))


def _next_share(histories: DataFrame, known: int, lags: int) -> Column:
    """A forecast of the share that follows the first ``known`` ones of each history.

    One line is fitted to all counties and all elections among the known ones that have
    ``lags`` elections before them.  Its sums are taken by the executors.
    """
    targets = F.sequence(F.lit(lags), F.lit(known - 1))
    examples = histories.select(F.explode(targets).alias("at"), "history").select(
        F.element_at("history", F.col("at") + 1).alias("label"),
        array_to_vector(F.slice("history", F.col("at") - lags + 1, lags)).alias("features"))
    model = LinearRegression(solver="normal", regParam=1e-6).fit(examples)
    forecast = F.lit(float(model.intercept))
    for k, weight in enumerate(model.coefficients):
        forecast += F.lit(float(weight)) * F.col("history")[known - lags + k]
    return F.least(F.greatest(forecast, F.lit(0.0)), F.lit(100.0))


def share_forecasts(histories: DataFrame, spec: TrendSpec = DEFAULT_SPEC, next_year: int = 2028, lags: int = LAGS) -> DataFrame:
    """Forecasts of the coming election, and of the latest one as a test.

    The test forecast is fitted to earlier elections only, so the latest votes cannot
    reach it.  ``histories`` covers the election years of ``spec``.
    """
    last, n = spec.cycle_years[-1], len(spec.cycle_years)
    histories = cut_lineage(histories)
    if histories.isEmpty():
        tested = coming = F.lit(None).cast("double")
    else:
        tested, coming = _next_share(histories, n - 1, lags), _next_share(histories, n, lags)
    return histories.select(
        *PLACE, F.col("history")[n - 1].alias(f"actual_{last}"), tested.alias(f"predicted_{last}"), coming.alias(f"forecast_{next_year}"))
