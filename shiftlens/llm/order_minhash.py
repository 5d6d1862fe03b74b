"""Near-duplicate documents by Order MinHash and banded alignment.

A text is a sequence of overlapping runs of five words.  Repeated runs are told
apart by counting them, so each run with its count occurs once in a text.  One
sketch hashes all of them, takes the few smallest and keeps them in text order.
Two texts agree on a sketch only if they share those runs in the same order,
which becomes likely as their edit similarity rises.

The shortest texts have too few runs for that, so each of their runs is a sketch
too.  Texts that agree on a sketch are candidates.  Candidates are aligned: the longest
chain of shared runs that stand in the same order in both texts and no farther
apart than the wanted similarity allows.  The similarity is the share of the
longer text's words that lie in the chain.
"""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.components import connected_components, gather
from shiftlens.llm.word_encoder import forget_encoders
from shiftlens.llm.words import mix, run_hashes, word_hashes, word_spans
from shiftlens.llm.stored import write_aside
from shiftlens.session import cut_lineage

RUN_WORDS = 5
SIMILARITY = 0.8
SKETCHES = 40
MINIMA = 5
#: Turns that align one text of each sketch with the others go on while they link
#: more than this share of the texts.
WORTHWHILE_LINKS = 0.01
#: Runs held in one task when leftover texts are sifted.
SHARE_RUNS = 1_000_000

_MARKS = bytes(c if chr(c).isalnum() or c >= 128 else 32 for c in range(256))
_SEEDS = np.random.default_rng(7).integers(1, 1 << 63, 1024, np.uint64) | np.uint64(1)


def text_words(text: str) -> np.ndarray:
    """A 32-bit hash of each word; case and ASCII punctuation do not count."""
    data = np.frombuffer(text.lower().encode("utf-8", "surrogatepass").translate(_MARKS), np.uint8)
    return word_hashes(data, *word_spans(data)).astype(np.uint32)


def labelled_runs(words: np.ndarray) -> np.ndarray:
    """A hash of each run of five words and its count so far, in text order.

    Fewer than five words are one run.
    """
    runs = run_hashes(words.astype(np.uint64), min(RUN_WORDS, len(words))) if len(words) else words.astype(np.uint64)
    order = np.argsort(runs, kind="stable")
    ordered = runs[order]
    first = np.flatnonzero(np.concatenate([[True], ordered[1:] != ordered[:-1]])) if len(runs) else order
    nth = np.arange(len(runs)) - np.repeat(first, np.diff(np.append(first, len(runs))))
    out = np.empty_like(runs)
    out[order] = mix(ordered + nth.astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return out


def order_sketches(
    runs: np.ndarray, sketches: int = SKETCHES, minima: int = MINIMA
) -> tuple[np.ndarray, np.ndarray]:
    """For each sketch a hash of its smallest runs, in the order of the text, and
    the place of the first of them."""
    if not len(runs):
        return np.empty(0, np.uint64), np.empty(0, np.int64)
    values = runs[None, :] * _SEEDS[:sketches, None]
    rows, taken = np.arange(sketches), []
    for _ in range(min(minima, len(runs))):
        taken.append(values.argmin(axis=1))
        values[rows, taken[-1]] = np.iinfo(np.uint64).max
    places = np.sort(np.stack(taken, axis=1), axis=1)
    chosen = runs[places]
    out = np.arange(sketches).astype(np.uint64)
    for k in range(chosen.shape[1]):
        out = mix(out * np.uint64(0x9E3779B97F4A7C15) + chosen[:, k])
    return out, places[:, 0]


def _longest_chain(at: np.ndarray) -> np.ndarray:
    """Places of a longest increasing subsequence of distinct numbers."""
    if np.all(at[1:] > at[:-1]):
        return np.arange(len(at))
    ends, tails, before = [], [], []
    for k, x in enumerate(at.tolist()):
        place = bisect_left(ends, x)
        before.append(tails[place - 1] if place else -1)
        if place == len(ends):
            ends.append(x)
            tails.append(k)
        else:
            ends[place], tails[place] = x, k
    chain, k = [], tails[-1]
    while k >= 0:
        chain.append(k)
        k = before[k]
    return np.array(chain[::-1])


def aligned_share(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """The share of the longer text's words that lie in the best chain of shared runs.

    ``a`` and ``b`` are word hashes.  Runs farther apart than ``at_least``
    allows are outside the band.
    """
    if not len(a) or not len(b):
        return 0.0
    if np.array_equal(a, b):
        return 1.0
    longer = max(len(a), len(b))
    _, i, j = np.intersect1d(labelled_runs(a), labelled_runs(b), assume_unique=True, return_indices=True)
    near = np.abs(i - j) <= (1 - at_least) * longer
    i, j = i[near], j[near]
    if not len(i):
        return 0.0
    order = np.argsort(i)
    i, j = i[order], j[order]
    chain = _longest_chain(j)
    return float(min(RUN_WORDS + np.minimum(np.diff(x[chain]), RUN_WORDS).sum() for x in (i, j)) / longer)


def text_sketches(words: np.ndarray, similarity: float, sketches: int, minima: int) -> tuple[np.ndarray, np.ndarray]:
    """The sketches of a text and their places.

    A text of fewer than ``minima`` runs agrees on no order sketch with one that
    has more.  Each run is a sketch too in such texts and in all that are short
    enough to be similar to one.
    """
    runs = labelled_runs(words)
    found, places = order_sketches(runs, sketches, minima)
    if similarity * len(words) <= minima + RUN_WORDS - 2:
        found, places = np.concatenate([found, runs]), np.concatenate([places, np.arange(len(runs))])
    return found, places


def _sketcher(similarity: float, sketches: int, minima: int):
    def sketch(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        forget_encoders()
        for batch in batches:
            words = [text_words(t) for t in batch["text"]]
            found = [text_sketches(w, similarity, sketches, minima) for w in words]
            yield pd.DataFrame({
                "id": batch["id"], "words": [len(w) for w in words],
                "sketches": [s.view(np.int64) for s, _ in found], "places": [p for _, p in found],
            })

    return sketch


def _hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        yield pd.DataFrame({"id": batch["id"], "hashed": [text_words(t).tobytes() for t in batch["text"]]})


def _aligner(similarity: float):
    def align(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            linked = [
                aligned_share(np.frombuffer(a, np.uint32), np.frombuffer(b, np.uint32), similarity) >= similarity
                for a, b in zip(batch["hashed_a"], batch["hashed_b"])
            ]
            yield batch.loc[linked, ["a", "b"]]

    return align


def _linked(pairs: DataFrame, hashed: DataFrame, similarity: float) -> DataFrame:
    """The candidate pairs whose alignment reaches ``similarity``."""
    both = (
        pairs.join(hashed.withColumnsRenamed({"id": "a", "hashed": "hashed_a"}), "a")
        .join(hashed.withColumnsRenamed({"id": "b", "hashed": "hashed_b"}), "b")
    )
    return cut_lineage(both.mapInPandas(_aligner(similarity), "a long, b long"))


def _may_link(a: str, b: str, similarity: float):
    """Whether an alignment through the place where two texts agree can reach the
    wanted similarity: it has no more words before and after than either text."""
    words, place = [F.col(f"{x}words") for x in (a, b)], [F.col(f"{x}place") for x in (a, b)]
    after = F.least(words[0] - place[0], words[1] - place[1])
    return F.least(*place) + after >= similarity * F.greatest(*words)


def _with_one_each(members: DataFrame, turn: int, similarity: float) -> DataFrame:
    """Pairs of one text of each sketch and the texts of other components there."""
    chosen = members.groupBy("sketch").agg(
        F.min("component").alias("lo"), F.max("component").alias("hi"),
        F.min_by(F.struct("id", "component", "words", "place"), F.xxhash64("id", F.lit(turn))).alias("one"))
    pairs = members.join(chosen.where("lo < hi").select("sketch", "one"), "sketch")
    return pairs.where(
        (F.col("component") != F.col("one.component")) & _may_link("", "one.", similarity)
    ).select(F.least("id", "one.id").alias("a"), F.greatest("id", "one.id").alias("b")).distinct()


def _runs_of_block(texts: pd.DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """The runs of all texts of a block, and how many each text has."""
    runs = [labelled_runs(np.frombuffer(x, np.uint32)) for x in texts["hashed"]]
    return np.concatenate(runs), np.array([len(r) for r in runs])


def _deal_runs(shares: int):
    """A block's distinct runs with their smallest and largest component, dealt by run."""

    def deal(texts: pd.DataFrame) -> pd.DataFrame:
        runs, sizes = _runs_of_block(texts)
        component = np.repeat(texts["component"].to_numpy(), sizes)
        order = np.lexsort((component, runs, runs % np.uint64(shares)))
        runs, component = runs[order], component[order]
        new = runs[1:] != runs[:-1]
        first, last = np.flatnonzero(np.append(True, new)), np.flatnonzero(np.append(new, True))
        share, at = np.unique(runs[first] % np.uint64(shares), return_index=True)
        parts = lambda x: [p.tobytes() for p in np.split(x, at[1:])]
        return pd.DataFrame({
            "block": texts["block"].iloc[0], "share": share.astype(np.int64), "runs": parts(runs[first]),
            "lo": parts(component[first]), "hi": parts(component[last])})

    return deal


def _in_several_components(dealt: pd.DataFrame) -> pd.DataFrame:
    """Those of each block's runs that more than one component has."""
    runs = [np.frombuffer(x, np.uint64) for x in dealt["runs"]]
    lo, hi = (np.frombuffer(b"".join(dealt[x]), np.int64) for x in ("lo", "hi"))
    _, run = np.unique(np.concatenate(runs), return_inverse=True)
    any_of = np.empty(run.max() + 1, np.int64)
    any_of[run] = lo
    mixed = np.zeros(len(any_of), bool)
    mixed[run[(any_of[run] != lo) | (any_of[run] != hi)]] = True
    found = np.split(mixed[run], np.cumsum([len(r) for r in runs])[:-1])
    return pd.DataFrame({"block": dealt["block"], "runs": [r[f].tobytes() for r, f in zip(runs, found)]})


def _count_matching(texts: pd.DataFrame, shared: pd.DataFrame) -> pd.DataFrame:
    """How many words of each text of a block the shared runs cover."""
    runs, sizes = _runs_of_block(texts)
    found = np.isin(runs, np.frombuffer(b"".join(shared["runs"]), np.uint64))
    places = [np.flatnonzero(f) for f in np.split(found, np.cumsum(sizes)[:-1])]
    covered = [int(np.minimum(np.diff(p), RUN_WORDS).sum()) + RUN_WORDS * (len(p) > 0) for p in places]
    return pd.DataFrame({"id": texts["id"], "matching": covered})


def _still_open(members: DataFrame, hashed: DataFrame, similarity: float) -> DataFrame:
    """The members that a link to another component can still reach.

    Only words in runs that also occur in another component can match there.
    Texts in which these are too few share a passage, but no more than that;
    there may be very many of them, and pairing them would find nothing.
    """
    mixed = members.groupBy("sketch").agg(F.min("component").alias("lo"), F.max("component").alias("hi"))
    members = cut_lineage(members.join(mixed.where("lo < hi").select("sketch"), "sketch"))
    texts = members.select("id", "component", "words").distinct()
    shares = max(1, -(-(texts.agg(F.sum("words")).first()[0] or 0) // SHARE_RUNS))
    matching = _matching(texts, hashed, shares)
    return members.join(matching, "id").where(F.col("matching") >= similarity * F.col("words"))


def _matching(texts: DataFrame, hashed: DataFrame, shares: int) -> DataFrame:
    """How many words of each text lie in runs that another component has too.

    Texts are dealt into blocks.  A block sends each distinct run once, so a run
    that very many texts share costs one entry a block.
    """
    blocks = texts.join(hashed, "id").select(
        "id", "component", "hashed", F.pmod(F.xxhash64("id"), F.lit(shares)).alias("block"))
    shared = (
        blocks.groupBy("block").applyInPandas(_deal_runs(shares), "block long, share long, runs binary, lo binary, hi binary")
        .groupBy("share").applyInPandas(_in_several_components, "block long, runs binary"))
    return blocks.groupBy("block").cogroup(shared.groupBy("block")).applyInPandas(_count_matching, "id long, matching int")


def _between_components(members: DataFrame, similarity: float, best_only: bool) -> DataFrame:
    """All pairs of texts that share a sketch but not a component.

    Components are paired first, so the many texts of one component are never
    paired with each other.  Pairs that ``_may_link`` rules out are left out.  With
    ``best_only``, each two components give one pair a sketch: of either one the text
    that has most in common with others.
    """
    own = members.groupBy("sketch", "component").agg(
        F.min("words").alias("words"), F.max("place").alias("before"), F.max(F.col("words") - F.col("place")).alias("after"),
        F.max_by("id", F.struct(F.col("matching") / F.col("words"), "id")).alias("id"))
    side = lambda df, x: df.withColumnsRenamed({c: f"{x}_{c}" for c in df.columns if c != "sketch"})
    room = F.least("a_before", "b_before") + F.least("a_after", "b_after")
    pairs = side(own, "a").join(side(own, "b"), "sketch").where(
        (F.col("a_component") < F.col("b_component")) & (room >= similarity * F.greatest("a_words", "b_words")))
    if not best_only:
        members = members.drop("matching")
        pairs = (
            pairs.select("sketch", "a_component", "b_component")
            .join(side(members, "a"), ["sketch", "a_component"]).join(side(members, "b"), ["sketch", "b_component"])
            .where(_may_link("a_", "b_", similarity)))
    return pairs.select(F.least("a_id", "b_id").alias("a"), F.greatest("a_id", "b_id").alias("b")).distinct()


def near_duplicates(
    docs: DataFrame, similarity: float = SIMILARITY, sketches: int = SKETCHES, minima: int = MINIMA,
) -> DataFrame:
    """``doc_id`` and ``class_id`` (the smallest doc_id of its class) of each row.

    Equal texts share a class, and so do texts joined by a chain of links.
    In each turn, every sketch aligns one of its texts with those of other
    classes, which soon joins large groups at a cost in proportion to their
    size.  When a turn adds few links, classes that still meet in a sketch are
    joined through the texts that have most in common with others.  The texts that
    are left, which agree on a sketch, are still in different classes and share enough
    with other classes, are all aligned, so no link is left out.
    A null text is in a class of its own; a text without words only equals
    itself.
    """
    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("id"), "text")
    texts = rows.where("text is not null").select("id", "text")
    sketched = write_aside(texts.mapInPandas(_sketcher(similarity, sketches, minima), "id long, words int, sketches array<long>, places array<int>"))
    agreed = sketched.select("id", "words", F.explode(F.arrays_zip("sketches", "places")).alias("x")).select(
        "id", "words", F.col("x.sketches").alias("sketch"), F.col("x.places").alias("place"))
    shared = agreed.groupBy("sketch").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi")
    members = write_aside(agreed.join(shared.select("sketch"), "sketch").distinct())
    hashed = write_aside(
        texts.dropDuplicates(["id"]).join(members.select("id").distinct(), "id", "left_semi")
        .mapInPandas(_hashed, "id long, hashed binary"))

    n_texts, n_members = hashed.count(), members.count()
    placed, found = members.withColumn("component", F.col("id")), None
    turn, step = 0, "one of each sketch"
    while True:
        if step == "one of each sketch":
            pairs = _with_one_each(placed, turn, similarity)
        else:
            still_open = cut_lineage(_still_open(placed, hashed, similarity))
            pairs = _between_components(still_open, similarity, best_only=step == "best of each class")
        new = _linked(pairs, hashed, similarity)
        fresh = new.count()
        if found is None or fresh:
            stars = [found.select(F.col("node").alias("a"), F.col("component").alias("b"))] if found else []
            found = connected_components(reduce(DataFrame.unionByName, stars, new))
        if step == "all":
            break
        placed = members.join(found.withColumnRenamed("node", "id"), "id", "left")
        placed = cut_lineage(gather(placed.withColumn("component", F.coalesce("component", "id")), n_members))
        turn += 1
        if step == "best of each class":
            step = "all"
        elif fresh <= WORTHWHILE_LINKS * n_texts:
            step = "best of each class"

    known = rows.select("doc_id", F.when(F.col("text").isNotNull(), F.col("id")).alias("node"))
    known = known.join(found, "node", "left").select("doc_id", F.coalesce("component", "node").alias("component"))
    first = known.where("component is not null").groupBy("component").agg(F.min("doc_id").alias("class_id"))
    return known.join(first, "component", "left").select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"))
