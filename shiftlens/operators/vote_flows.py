"""How each party's voters of one election chose in the next, estimated per state.

Nobody reports single voters.  But if a party's voters moved alike in all
counties of a state, each county's new shares are a mix of its old ones.  The rates of
that mix are those with the least squared error over the counties, weighted by
their votes.  The executors reduce a state's counties to a few sums, from which its
rates are found.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.operators.common import not_excluded
from shiftlens.operators.results import PLACE, counted_votes
from shiftlens.spec import DEFAULT_SPEC, TrendSpec

OTHER = "OTHER"
_TURNS = 200_000


def _onto_shares(x: np.ndarray) -> np.ndarray:
    """The nearest rows of parts that are not negative and add up to 1."""
    ordered = -np.sort(-x, axis=1)
    excess = (np.cumsum(ordered, axis=1) - 1) / np.arange(1, x.shape[1] + 1)
    last = (ordered > excess).sum(axis=1) - 1
    return np.maximum(x - excess[np.arange(len(x)), last][:, None], 0)


def flow_rates(old: np.ndarray, both: np.ndarray) -> np.ndarray:
    """Rates that minimise the squared error of several states.

    ``old`` holds each state's weighted sums of products of two old shares, ``both`` of
    an old and a new share.  One party's rates are set to their best values at a time,
    until none changes any more.
    """
    parties = old.shape[1]
    rates = np.full(both.shape, 1 / parties)
    for _ in range(_TURNS):
        before = rates.copy()
        for k in range(parties):
            own = old[:, k, k]
            some = own > 0
            rest = both[:, k] - np.einsum("sj,sjt->st", old[:, k], rates) + own[:, None] * rates[:, k]
            rates[some, k] = _onto_shares(rest[some] / own[some, None])
        if np.abs(rates - before).max(initial=0) < 1e-11:
            break
    return rates


def party_vote_flows(staged: DataFrame, spec: TrendSpec = DEFAULT_SPEC) -> DataFrame:
    """``state``, ``from_party``, ``to_party`` and ``rate``, nine rows for each state.

    A party's rates add up to 1.  Parties other than the tracked ones count as
    ``OTHER``.  Counties need a name, a state that reports, and votes in both years.
    """
    parties = [*spec.party_values, OTHER]
    n = len(parties)
    votes = counted_votes(staged, spec.years, spec).where(
        F.col("state").isNotNull() & F.col("county_name").isNotNull() & not_excluded(spec))
    party = F.when(F.col("party").isin(spec.party_values), F.col("party")).otherwise(OTHER)
    own = [F.sum(F.when((F.col("year") == y) & (party == p), F.col("votes")).otherwise(0)) for y in spec.years for p in parties]
    counties = votes.groupBy(*PLACE).agg(F.array(*own).alias("votes"))
    total = lambda first: sum(F.col("votes")[first + k] for k in range(n))
    counties = counties.withColumns({"old_total": total(0), "new_total": total(n)}).where("old_total > 0 and new_total > 0")
    old = [F.col("votes")[k] / F.col("old_total") for k in range(n)]
    new = [F.col("votes")[n + k] / F.col("new_total") for k in range(n)]
    sums = [F.sum(F.col("new_total") * a * b) for a in old for b in [*old, *new]]
    states = counties.groupBy("state").agg(F.array(*sums).alias("sums"))

    def solve(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            if len(batch):
                sums = np.stack(batch["sums"].to_list()).reshape(-1, n, 2 * n)
                rates = flow_rates(sums[:, :, :n], sums[:, :, n:])
                yield pd.DataFrame({
                    "state": np.repeat(batch["state"].to_numpy(), n * n), "from_party": np.tile(np.repeat(parties, n), len(batch)),
                    "to_party": np.tile(parties, n * len(batch)), "rate": rates.ravel()})

    return states.mapInPandas(solve, "state string, from_party string, to_party string, rate double")
