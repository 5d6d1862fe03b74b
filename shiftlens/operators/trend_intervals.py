"""How sure is a trend line?  Intervals by drawing the points again.

The points are drawn with replacement many times; each draw gives a slope, and the middle
95 % of the slopes are the interval.  No draw is ever gathered.  The points lie in blocks.
First it is drawn how many points each block gives to each draw, then each block draws its
own and returns only their sums.
"""

from __future__ import annotations

import zlib

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.session import cut_lineage

DRAWS = 2000
BLOCK_POINTS = 1000
_SUMS = ("n", "x", "y", "xx", "xy")


def _random(*key) -> np.random.Generator:
    return np.random.default_rng(zlib.crc32(repr(key).encode()))


def _slopes(sums: np.ndarray) -> np.ndarray:
    """Slopes from rows of ``_SUMS``; NaN where x is constant."""
    n, x, y, xx, xy = sums.T
    spread = n * xx - x * x
    constant = spread <= 1e-9 * n * xx
    return np.where(constant, np.nan, (n * xy - x * y) / np.where(constant, 1, spread))


def slope_intervals(points: DataFrame, groups: DataFrame, draws: int = DRAWS, block_points: int = BLOCK_POINTS) -> DataFrame:
    """``region``, ``n``, ``slope``, ``slope_low`` and ``slope_high`` for each row of ``groups``.

    ``points`` has ``region``, a ``key`` that tells the points of a region apart, ``x`` and
    ``y``.  The slopes are null if there are fewer than two points or x is constant.  The
    same points give the same interval, in whatever order they come.
    """
    points = cut_lineage(points)
    sizes = points.groupBy("region").agg(
        F.count("*").alias("n"), F.avg("x").alias("middle"), F.min("x").alias("least"), F.max("x").alias("most"))
    sizes = cut_lineage(groups.join(sizes, "region", "left").withColumn("blocks", F.ceil(F.col("n") / block_points)))
    varied = sizes.where("least < most")
    # Centred values keep the sums small.
    dealt = cut_lineage(points.join(F.broadcast(varied), "region").select(
        "region", F.pmod(F.xxhash64("key"), F.col("blocks")).alias("block"), "key", (F.col("x") - F.col("middle")).alias("x"), "y"))

    def share_out(blocks: pd.DataFrame) -> pd.DataFrame:
        blocks = blocks.sort_values("block")
        n = int(blocks["n"].sum())
        given = _random(blocks["region"].iloc[0], draws).multinomial(n, blocks["n"] / n, draws)
        return pd.DataFrame({"region": blocks["region"], "block": blocks["block"], "given": list(given.T)})

    def draw(key: tuple, own: pd.DataFrame, given: pd.DataFrame) -> pd.DataFrame:
        own = own.sort_values(["key", "x", "y"])
        x, y = own["x"].to_numpy(), own["y"].to_numpy()
        even = np.full(len(own), 1 / len(own))
        times = _random(*map(str, key)).multinomial(np.asarray(given["given"].iloc[0]), even)
        sums = times @ np.stack([np.ones(len(own)), x, y, x * x, x * y], axis=1)
        return pd.DataFrame({"region": key[0], "draw": np.arange(draws), **dict(zip(_SUMS, sums.T))})

    given = dealt.groupBy("region", "block").agg(F.count("*").alias("n")).groupBy("region").applyInPandas(
        share_out, "region string, block long, given array<long>")
    schema = "region string, draw int, " + ", ".join(f"{c} double" for c in _SUMS)
    drawn = dealt.groupBy("region", "block").cogroup(given.groupBy("region", "block")).applyInPandas(draw, schema)

    @F.pandas_udf("double")
    def slope(n: pd.Series, x: pd.Series, y: pd.Series, xx: pd.Series, xy: pd.Series) -> pd.Series:
        return pd.Series(_slopes(np.stack([n, x, y, xx, xy], axis=1)))

    # The order of adding up must not matter, so sums are taken of rounded values.
    added = drawn.groupBy("region", "draw").agg(*[F.sum(F.col(c).cast("decimal(38,12)")).cast("double").alias(c) for c in _SUMS])
    slopes = added.select("region", slope(*_SUMS).alias("slope")).where(~F.isnan("slope"))
    interval = slopes.groupBy("region").agg(F.percentile("slope", F.array(F.lit(0.025), F.lit(0.975))).alias("ends"))
    line = dealt.groupBy("region").agg(F.regr_slope("y", "x").alias("slope"))
    return sizes.join(line, "region", "left").join(interval, "region", "left").select(
        "region", F.coalesce("n", F.lit(0)).cast("long").alias("n"), "slope",
        F.col("ends")[0].alias("slope_low"), F.col("ends")[1].alias("slope_high"))
