"""Approximate nearest neighbours through learned partitions.

A bounded sample of vectors gives a neighbour graph, which is divided into
partitions of equal size that cut few edges.  A small classifier learns which
partitions a vector's neighbours are in.  Every vector is then filed under its
most probable partition, and a query is compared with all vectors of its several
most probable ones.  How many partitions a query visits is set so that sample
vectors find the wanted share of their true neighbours; it visits more where
these hold too few vectors.  Their number grows with the square root of the
table, so that in clustered data a query meets a shrinking share of it.

Only the sample, of ``SAMPLE`` vectors at most, and the classifier pass through
one process.
"""

from __future__ import annotations

import math

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.llm.stored import write_aside

SAMPLE = 8192
#: At least this many partitions, and at most one for each 32 vectors of the sample.
PARTITIONS = 16
NEIGHBOURS = 10
WANTED_RECALL = 0.96
BLOCK_ROWS = 20_000
_STEPS = 300


def exact_neighbours(queries: np.ndarray, vectors: np.ndarray, k: int, skip_self: bool = False) -> np.ndarray:
    """Places of the ``k`` nearest vectors of each query."""
    out = []
    for at in range(0, len(queries), 256):
        part = queries[at : at + 256]
        away = (vectors**2).sum(axis=1) - 2 * part @ vectors.T
        if skip_self:
            away[np.arange(len(part)), at + np.arange(len(part))] = np.inf
        out.append(np.argpartition(away, k - 1, axis=1)[:, :k])
    return np.concatenate(out)


def balanced_partition(graph: np.ndarray, parts: int, rounds: int = 12, seed: int = 5) -> np.ndarray:
    """Divide a neighbour graph into equal parts that keep neighbours together.

    Nodes start dealt by breadth-first search.  In each round they move to the
    part that holds most of their neighbours, those with the clearest choice
    first, while there is room.
    """
    n = len(graph)
    room = -(-n // parts)
    near = [[] for _ in range(n)]
    for a, row in enumerate(graph.tolist()):
        for b in row:
            near[a].append(b)
            near[b].append(a)
    order, seen = [], np.zeros(n, bool)
    for start in np.random.default_rng(seed).permutation(n).tolist():
        if not seen[start]:
            seen[start] = True
            order.append(start)
            for node in iter(order[-1:]):
                queue = [node]
                while queue:
                    fresh = [b for b in dict.fromkeys(x for a in queue for x in near[a]) if not seen[b]]
                    seen[fresh] = True
                    order += fresh
                    queue = fresh
    part = np.empty(n, np.int64)
    part[order] = np.arange(n) // room
    source = np.repeat(np.arange(n), [len(x) for x in near])
    target = np.concatenate([np.array(x, np.int64) for x in near])
    for _ in range(rounds):
        votes = np.zeros((n, parts))
        np.add.at(votes, (source, part[target]), 1)
        votes[np.arange(n), part] += 0.5
        best = np.sort(votes, axis=1)
        used = [0] * parts
        choices = np.argsort(-votes, axis=1, kind="stable")
        for node in np.argsort(best[:, -2] - best[:, -1], kind="stable").tolist():
            for choice in choices[node]:
                if used[choice] < room:
                    part[node] = choice
                    used[choice] += 1
                    break
    return part


class Router:
    """A softmax classifier from vectors to partitions."""

    def __init__(self, sample: np.ndarray, parts: int = PARTITIONS, k: int = NEIGHBOURS, recall: float = WANTED_RECALL):
        self.centre, self.weights, self.visits = np.zeros(sample.shape[1]), np.zeros((sample.shape[1] + 1, 1)), 1
        if len(sample) <= max(parts * 4, k + 1):
            return
        graph = exact_neighbours(sample, sample, k, skip_self=True)
        part = balanced_partition(graph, parts)
        wanted = np.zeros((len(sample), parts))
        np.add.at(wanted, (np.repeat(np.arange(len(sample)), k), part[graph].ravel()), 1 / (2 * k))
        wanted[np.arange(len(sample)), part] += 0.5
        self.centre = sample.mean(axis=0)
        self.scale = float(np.sqrt(((sample - self.centre) ** 2).mean())) or 1.0
        self._fit(sample, wanted)
        order = self.order(sample)
        filed = order[:, 0]
        place = np.argsort(order, axis=1)[np.arange(len(sample))[:, None], filed[graph]]
        found = np.bincount(place.ravel(), minlength=parts).cumsum() / place.size
        self.visits = int(np.searchsorted(found, recall) + 1)

    def _inputs(self, vectors: np.ndarray) -> np.ndarray:
        scaled = (vectors - self.centre) / getattr(self, "scale", 1.0)
        return np.concatenate([scaled, np.ones((len(vectors), 1))], axis=1)

    def _fit(self, sample: np.ndarray, wanted: np.ndarray) -> None:
        x = self._inputs(sample)
        self.weights = np.zeros((x.shape[1], wanted.shape[1]))
        speed = np.zeros_like(self.weights)
        for _ in range(_STEPS):
            p = x @ self.weights
            p = np.exp(p - p.max(axis=1, keepdims=True))
            p /= p.sum(axis=1, keepdims=True)
            speed = 0.9 * speed - 0.3 * (x.T @ (p - wanted) / len(x) + 1e-4 * self.weights)
            self.weights += speed

    def order(self, vectors: np.ndarray) -> np.ndarray:
        """Partitions of each vector, the most probable first."""
        return np.argsort(-(self._inputs(vectors) @ self.weights), axis=1, kind="stable")

    def routes(self, vectors: np.ndarray, sizes: np.ndarray, wanted: int) -> list[np.ndarray]:
        """The partitions that each query visits: ``visits`` of them, and further
        ones until they hold ``wanted`` rows.  ``sizes`` has the rows of each."""
        order = self.order(vectors)
        enough = (sizes[order].cumsum(axis=1) < wanted).sum(axis=1) + 1
        return [o[:n].astype(np.int32) for o, n in zip(order, np.maximum(enough, self.visits))]


def _matrix(column: pd.Series) -> np.ndarray:
    return np.stack([np.asarray(v, np.float64) for v in column]) if len(column) else np.zeros((0, 1))


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id`` and ``embedding`` of rows with a finite vector that is not zero.

    Vectors of another length than most have no distance to them and go too.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    whole = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & ~bad & F.exists("embedding", lambda x: x != 0))
    sizes = whole.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), "size").first()
    return whole.where(F.size("embedding") == (sizes["size"] if sizes else 0))


def partitions_for(rows: int, sample: int = SAMPLE) -> int:
    """How many partitions a table of ``rows`` vectors gets."""
    return max(PARTITIONS, min(math.isqrt(rows) // 32, sample // 32))


def fit_router(vectors: DataFrame, sample: int = SAMPLE, **options) -> Router:
    """Train on the ``sample`` vectors with the least hash of their id."""
    options.setdefault("parts", partitions_for(vectors.count(), sample))
    rows = vectors.orderBy(F.xxhash64("vec_id"), "vec_id").limit(sample).select("embedding").toArrow()
    flat = rows["embedding"].combine_chunks().flatten().to_numpy()
    return Router(flat.reshape(rows.num_rows, -1) if rows.num_rows else np.zeros((0, 1)), **options)


def _nearest(k: int):
    def search(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(rows):
            q, v = _matrix(queries["embedding"]), _matrix(rows["embedding"])
            ids, lengths = rows["vec_id"].to_numpy(), (v**2).sum(axis=1)
            rounding = 8 * v.shape[1] * np.finfo(np.float64).eps
            for at in range(0, len(q), 256):
                part, own = q[at : at + 256], queries["vec_id"].to_numpy()[at : at + 256]
                away = lengths - 2 * part @ v.T + (part**2).sum(axis=1)[:, None]
                away[own[:, None] == ids] = np.inf
                far = np.partition(away, min(k, len(v)) - 1, axis=1)[:, min(k, len(v)) - 1]
                for j in range(len(part)):
                    # Rounding disturbs close distances, the more the longer the vectors are:
                    # measure all that may be as near as the k-th.
                    slack = rounding * ((part[j] ** 2).sum() + lengths.max())
                    near = np.flatnonzero((away[j] <= far[j] + slack) & (away[j] < np.inf))
                    exact = np.sqrt(((v[near] - part[j]) ** 2).sum(axis=1))
                    best = np.lexsort((ids[near], exact))[:k]
                    out.append((np.full(len(best), own[j]), ids[near][best], exact[best]))
        return pd.DataFrame({c: np.concatenate([o[i] for o in out]) if out else [] for i, c in enumerate(
            ("query_id", "vec_id", "score"))})

    return search


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, k: int = NEIGHBOURS, router: Router | None = None,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's nearest rows.

    Both tables have ``vec_id`` and ``embedding``.  Nearness is Euclidean
    distance in double precision; ties go to the smaller vec_id.  Rows with the
    query's own vec_id are not its neighbours.  Unusable vectors take no part.
    Every query gets ``k`` neighbours if there are as many other rows.  Ids must
    be unique: of several queries with one vec_id, any one is asked.
    A partition with many rows, such as copies of one vector, is searched in
    blocks; queries are blocked likewise, so no task holds a whole partition.
    """
    vectors = write_aside(usable(vectors))
    router = router or fit_router(vectors)

    @F.pandas_udf("int")
    def home(embedding: pd.Series) -> pd.Series:
        return pd.Series(router.order(_matrix(embedding))[:, 0].astype(np.int32))

    filed = write_aside(vectors.withColumn("part", home("embedding")))
    sizes = np.zeros(router.weights.shape[1], np.int64)
    for row in filed.groupBy("part").count().collect():
        sizes[row["part"]] = row["count"]

    @F.pandas_udf("array<int>")
    def visited(embedding: pd.Series) -> pd.Series:
        return pd.Series(router.routes(_matrix(embedding), sizes, k + 1))

    asked = write_aside(
        usable(queries).dropDuplicates(["vec_id"]).withColumn("part", F.explode(visited("embedding"))))
    blocks = filed.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias("row_blocks")).join(
        asked.groupBy("part").agg(F.ceil(F.count("*") / block_rows).alias("query_blocks")), "part")
    blocks = F.broadcast(blocks)
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n).cast("int") - 1))
    one = lambda n: F.pmod(F.xxhash64("vec_id"), F.col(n)).cast("int")
    key = ["part", "row_block", "query_block"]
    rows = filed.join(blocks, "part").withColumn("row_block", one("row_blocks")).withColumn("query_block", every("query_blocks"))
    asks = asked.join(blocks, "part").withColumn("query_block", one("query_blocks")).withColumn("row_block", every("row_blocks"))
    found = asks.select(*key, "vec_id", "embedding").groupBy(*key).cogroup(
        rows.select(*key, "vec_id", "embedding").groupBy(*key)
    ).applyInPandas(_nearest(k), "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy("score", "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
