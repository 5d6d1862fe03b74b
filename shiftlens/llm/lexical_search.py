"""Ranked lexical search by scanning the documents, without an index of them.

All terms of the searched items go into one Aho-Corasick automaton.  Each term
has a blank on either side, and so has each word of a text once other marks are
blanks, so the automaton finds whole words only.  One scan counts the terms of
every text.  The counts give each term's weight, and the automaton's outputs are
mapped to the items that hold the term to score a text for all of them at once.

Only the items' terms are broadcast.  Items are taken in groups of bounded size,
with one scan for each group.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import lru_cache, reduce
from math import floor, log
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.llm.stored import write_aside

RESULTS = 10
#: Characters of item texts whose terms are searched in one scan.
GROUP_CHARS = 8_000_000
_SCALE = 1_000_000_000
#: How much of a document's length counts against it, in percent.
_LENGTH_PERCENT = 90
_SCORES_AT_ONCE = 2_000_000

_TERM_BYTES = bytes(c + 32 if 65 <= c <= 90 else c if c >= 128 or chr(c).isalnum() else 32 for c in range(256))


def blanked(text: str) -> bytes:
    """The text's terms between blanks: ASCII letters in lower case, digits, and
    everything outside ASCII; all else is blank."""
    return b" " + text.encode("utf-8", "surrogatepass").translate(_TERM_BYTES) + b" "


@lru_cache(maxsize=1)
def term_automaton(terms: tuple[bytes, ...]):
    """Finds the terms, each between blanks, and gives their numbers."""
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for number, term in enumerate(terms):
        automaton.add_word(f" {term.decode('latin-1')} ", number)
    automaton.make_automaton()
    return automaton


def _counter(terms: tuple[bytes, ...]):
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = term_automaton(terms) if terms else None
        for batch in batches:
            sizes, found = [], []
            for text in batch.column("text").to_pylist():
                data = blanked(text or "")
                sizes.append(len(data.split()))
                found.append(Counter(map(itemgetter(1), automaton.iter(data.decode("latin-1")))) if terms else {})
            yield pa.RecordBatch.from_arrays([
                batch.column("doc_id"), pa.array(sizes, pa.int64()),
                pa.array([list(f) for f in found], pa.list_(pa.int32())),
                pa.array([list(f.values()) for f in found], pa.list_(pa.int64()))], ["doc_id", "size", "terms", "times"])

    return count


def term_weights(documents: int, holding: np.ndarray) -> np.ndarray:
    """A weight for each term, in thousandths; the fewer documents hold it, the more."""
    return np.array([floor(1000 * log((2 * documents + 2) / (2 * n + 1))) for n in holding.tolist()], np.int64)


class _Best:
    """The best ``k`` documents of each item so far."""

    def __init__(self, items: int, k: int):
        self.k = k
        self.least = np.ones(items, np.int64)
        self.item, self.doc, self.score = (np.empty(0, np.int64) for _ in range(3))

    def add(self, docs: np.ndarray, scores: np.ndarray) -> None:
        """``scores`` has a row for each document and a column for each item."""
        row, item = np.nonzero(scores >= self.least)
        if not len(row):
            return
        item = np.concatenate([self.item, item])
        doc = np.concatenate([self.doc, docs[row]])
        score = np.concatenate([self.score, scores[row, item[len(self.item):]]])
        order = np.lexsort((doc, -score, item))
        item, doc, score = item[order], doc[order], score[order]
        place = np.arange(len(item)) - np.searchsorted(item, item)
        kept = place < self.k
        self.item, self.doc, self.score = item[kept], doc[kept], score[kept]
        full = place[kept] == self.k - 1
        self.least[self.item[full]] = self.score[full]


def _scorer(weights: np.ndarray, holders: list[np.ndarray], items: int, documents: int, all_terms: int, k: int):
    """Scores documents for all items; each task returns its best ``k`` of each item."""
    holding = np.array([len(h) for h in holders], np.int64)
    first = np.cumsum(holding) - holding
    of_term = np.concatenate([*holders, np.empty(0, np.int64)])

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best, step = _Best(items, k), max(1, _SCORES_AT_ONCE // max(items, 1))
        for batch in batches:
            for at in range(0, len(batch), step):
                part = batch.iloc[at : at + step]
                row = np.repeat(np.arange(len(part)), part["terms"].map(len))
                term, times = (np.concatenate(part[c].to_list()).astype(np.int64) for c in ("terms", "times"))
                length = 100 - _LENGTH_PERCENT + _LENGTH_PERCENT * part["size"].to_numpy() * documents // all_terms
                value = weights[term] * (_SCALE * times // (1000 * times + 8 * length[row]))
                each = holding[term]
                place = np.arange(each.sum()) - np.repeat(np.cumsum(each) - each, each)
                cell = np.repeat(row, each) * items + of_term[np.repeat(first[term], each) + place]
                # Sums stay far below 2 ** 53, so doubles hold them exactly.
                scores = np.bincount(cell, np.repeat(value, each), len(part) * items).astype(np.int64)
                best.add(part["doc_id"].to_numpy(), scores.reshape(len(part), items))
        yield pd.DataFrame({"item": best.item, "doc_id": best.doc, "score": best.score})

    return score


def _item_groups(items: DataFrame, group_chars: int) -> Iterator[dict]:
    """Items and their distinct terms, in groups of about ``group_chars`` characters."""
    group, chars = {}, 0
    for row in items.select("item_id", "text").orderBy("item_id").toLocalIterator():
        if chars > group_chars and row["item_id"] not in group:
            yield group
            group, chars = {}, 0
        group.setdefault(row["item_id"], set()).update(blanked(row["text"] or "").split())
        chars += len(row["text"] or "")
    if group:
        yield group


def _search_group(docs: DataFrame, group: dict, id_type: str, k: int) -> DataFrame:
    spark, item_ids = docs.sparkSession, list(group)
    terms = tuple(sorted(set().union(*group.values())))
    counted = write_aside(docs.mapInArrow(_counter(terms), "doc_id long, size long, terms array<int>, times array<long>"))
    documents, all_terms = counted.where("size > 0").agg(F.count("*"), F.sum("size")).first()
    number = {term: n for n, term in enumerate(terms)}
    holding = np.zeros(len(terms), np.int64)
    for row in counted.select(F.explode("terms").alias("term")).groupBy("term").count().toLocalIterator():
        holding[row["term"]] = row["count"]
    holders = [[] for _ in terms]
    for item, own in enumerate(group.values()):
        for term in own:
            holders[number[term]].append(item)
    score = _scorer(
        term_weights(documents, holding), [np.array(h, np.int64) for h in holders], len(group), documents, all_terms or 1, k)
    found = counted.where("doc_id is not null and size(terms) > 0").mapInPandas(score, "item int, doc_id long, score long")
    order = Window.partitionBy("item").orderBy(F.desc("score"), "doc_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    names = spark.createDataFrame(list(enumerate(item_ids)), f"item int, item_id {id_type}")
    return ranked.join(F.broadcast(names), "item").select("item_id", "rank", "doc_id", "score")


def search(docs: DataFrame, items: DataFrame, k: int = RESULTS, group_chars: int = GROUP_CHARS) -> DataFrame:
    """``item_id``, ``rank`` (from 1), ``doc_id`` and ``score`` of each item's ``k`` best documents.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and ``text``.
    A document's score for an item adds up over the item's distinct terms: the
    term's weight times a share that rises with its occurrences and falls with
    the document's length.  Ties go to the smaller doc_id; documents that share
    no term with an item are not listed for it.  A null text has no terms.  Rows
    without a doc_id count in the statistics but are not listed.  Rows of
    ``items`` with the same id are one item.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text")
    id_type = items.schema["item_id"].dataType.simpleString()
    parts = [_search_group(docs, group, id_type, k) for group in _item_groups(items, group_chars)]
    if not parts:
        return docs.sparkSession.createDataFrame([], f"item_id {id_type}, rank int, doc_id long, score long")
    return reduce(DataFrame.unionByName, parts)
