"""Groups, forecasts, vote flows, intervals and name matches against plain checks."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from conftest import sf
from shiftlens.operators.county_names import matched_names
from shiftlens.operators.histories import history_groups, share_forecasts, share_histories
from shiftlens.operators.trend_intervals import slope_intervals
from shiftlens.operators.vote_flows import flow_rates
from shiftlens.plans import jobs

HISTORY = "state string, county_name string, history array<double>"


@pytest.fixture(scope="module")
def histories(spark):
    return share_histories(jobs.staged(spark, sf("0.01")), jobs.SPEC.cycle_years).cache()


def test_counties_are_in_their_nearest_group(histories):
    rows = history_groups(histories).collect()
    own = {(r["state"], r["county_name"]): np.array(r["history"]) for r in histories.collect()}
    means = {r["group_id"]: np.array(r["group_history"]) for r in rows}
    assert sorted(means) == [1, 2, 3, 4, 5, 6] and len(rows) == len(own)
    wrong = 0
    for r in rows:
        away = {g: np.linalg.norm(own[r["state"], r["county_name"]] - m) for g, m in means.items()}
        assert r["distance"] == pytest.approx(away[r["group_id"]])
        wrong += min(away.values()) < away[r["group_id"]] - 1e-9
    assert wrong <= 0.01 * len(rows)
    for g, mean in means.items():
        assert mean == pytest.approx(np.mean([own[r["state"], r["county_name"]] for r in rows if r["group_id"] == g], axis=0))


@pytest.mark.parametrize("different, groups", [(0, 0), (1, 1), (2, 2), (3, 3), (9, 4)])
def test_as_many_groups_as_different_histories_allow(spark, different, groups):
    rows = [("A", f"c{k}", [float(k % different) * 10, 5.0]) for k in range(12 * bool(different))] if different else []
    found = history_groups(spark.createDataFrame(rows, HISTORY), groups=4).collect()
    assert {r["group_id"] for r in found} == set(range(1, groups + 1)) and len(found) == len(rows)


def test_groups_read_their_input_once(spark):
    read = spark.sparkContext.accumulator(0)
    share = F.udf(lambda k: read.add(1) or float(k), "double").asNondeterministic()
    rows = spark.range(12).select(F.lit("A").alias("state"), F.col("id").cast("string").alias("county_name"), F.array(share("id")).alias("history"))
    assert history_groups(rows, groups=3).count() == 12
    assert read.value == 12


def test_forecasts(spark, histories):
    found = share_forecasts(histories).collect()
    last = {(r["state"], r["county_name"]): r["history"][-2] for r in histories.collect()}
    off = np.mean([abs(r["predicted_2024"] - r["actual_2024"]) for r in found])
    assert off < np.mean([abs(last[r["state"], r["county_name"]] - r["actual_2024"]) for r in found])
    assert all(0 <= r[c] <= 100 for r in found for c in ("predicted_2024", "forecast_2028"))
    changed = histories.withColumn("history", F.transform("history", lambda x, k: F.when(k == 6, 100 - x).otherwise(x)))
    again = {(r["state"], r["county_name"]): r["predicted_2024"] for r in share_forecasts(changed).collect()}
    assert again == {(r["state"], r["county_name"]): r["predicted_2024"] for r in found}
    assert share_forecasts(histories.where("false")).collect() == []


def test_flows_have_the_least_error():
    rng = np.random.default_rng(2)
    true = rng.dirichlet([1, 1, 1], (5, 3))
    old = rng.dirichlet([4, 4, 1], (5, 60))
    new = old @ true + rng.normal(0, 0.02, (5, 60, 3)) * np.arange(5)[:, None, None]
    votes = rng.integers(100, 10_000, (5, 60))
    sums = lambda a, b: np.einsum("sc,sci,scj->sij", votes, a, b)
    found = flow_rates(sums(old, old), sums(old, new))
    assert found.sum(axis=2) == pytest.approx(1) and found.min() >= 0
    assert found[0] == pytest.approx(true[0], abs=1e-4)
    error = lambda rates: (votes[:, :, None] * (new - old @ rates) ** 2).sum(axis=(1, 2))
    for step in (0.3, 0.03, 0.003):
        for _ in range(500):
            other = (1 - step) * found + step * rng.dirichlet([0.3] * 3, (5, 3))
            assert (error(found) <= error(other) * (1 + 1e-6) + 1e-6).all()


def test_flows_cover_every_reporting_state(spark):
    rows = jobs.run_party_vote_flows(spark, sf("0.001")).collect()
    total = {}
    for r in rows:
        assert 0 <= r["rate"] <= 1
        total[r["state"], r["from_party"]] = total.get((r["state"], r["from_party"]), 0) + r["rate"]
    assert len(rows) == 3 * len(total) and all(t == pytest.approx(1) for t in total.values())


def plain_slopes(points, draws, seed):
    rng, x, y = np.random.default_rng(seed), *np.array(points, float).T
    found = []
    for _ in range(draws):
        pick = rng.integers(0, len(x), len(x))
        if np.ptp(x[pick]):
            found.append(np.polyfit(x[pick] - x.mean(), y[pick], 1)[0])
    return found


@pytest.mark.parametrize("n, block", [(4, 1000), (60, 1000), (60, 7)])
def test_intervals_match_drawing_all_points(spark, n, block):
    rng = random.Random(n)
    points = [(rng.randint(-5000, 9000), rng.gauss(0, 3)) for _ in range(n)]
    rows = [("r", f"k{k}", float(x), y) for k, (x, y) in enumerate(points)] + [("one", "a", 1.0, 1.0)]
    rows += [("flat", k, 2.0, float(k)) for k in "123"]
    groups = spark.createDataFrame([("r",), ("one",), ("flat",), ("none",)], "region string")
    schema = "region string, key string, x double, y double"
    run = lambda rows, parts: {r["region"]: tuple(r)[1:] for r in slope_intervals(
        spark.createDataFrame(rows, schema).repartition(parts), groups, block_points=block).collect()}
    found = run(rows, 1)
    again = run(rows[::-1], 5)
    assert found["r"] == pytest.approx(again["r"], rel=1e-9)
    assert {g: found[g] for g in ("one", "flat", "none")} == {"one": (1, None, None, None), "flat": (3, None, None, None), "none": (0, None, None, None)}
    count, slope, low, high = found["r"]
    x, y = np.array(points, float).T
    assert count == n and slope == pytest.approx(np.polyfit(x, y, 1)[0])
    ends = np.quantile(plain_slopes(points, 20_000, 1), [0.01, 0.05, 0.95, 0.99])
    assert ends[0] - 1e-9 <= low <= ends[1] + 1e-9 and ends[2] - 1e-9 <= high <= ends[3] + 1e-9


def test_renamed_counties_are_found_once(spark):
    """Made-up counties; pairs that only look a little alike stay unmatched."""
    old = ["SAINT JOHN", "O'BRIEN", "DOÑA ANA", "LA PAZ", "LAKE", "CLAY", "SAME", "MONTGOMERY", None]
    new = ["ST. JOHN", "OBRIEN", "DONA ANA", "LA-PAZ", "LAKES", "LAKEE", "SAME", "MONGOMERY", "ADAIR", None]
    rows = [(2016, "A", n) for n in old * 2] + [(2020, "A", n) for n in new] + [(2020, "B", "O BRIEN"), (2012, "A", "ADAIRE"), (2016, None, "X")]
    found = {tuple(r) for r in matched_names(spark.createDataFrame(rows, "year int, state string, county_name string")).collect()}
    assert found == {("A", *pair) for pair in [
        ("SAINT JOHN", "ST. JOHN"), ("O'BRIEN", "OBRIEN"), ("DOÑA ANA", "DONA ANA"), ("LA PAZ", "LA-PAZ"), ("LAKE", "LAKEE"),
        ("MONTGOMERY", "MONGOMERY")]}
