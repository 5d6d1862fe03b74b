"""Group spelling variants of words by Bloom-guided neighbourhoods.

A variant differs from a word by one inserted, deleted or replaced character.
All edits of a word would be far too many to join with the vocabulary.  So each
edit is first looked up in a Bloom filter of the words of its length; the filters
are small enough to broadcast.  The few that pass go to an exact join with the
vocabulary, which removes those that the filter let through by mistake.

A pair of words is found from one side only: from the longer one by deleting, or
from the one that gets the later character by replacing.  A word's form is the
most frequent word near it, if that one is frequent enough to be the intended one.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from math import ceil, log

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.stored import write_aside
from shiftlens.llm.words import mix

LEAST_LETTERS = 6
LEAST_TIMES = 5
#: How many times more frequent than a word its form must be.
FORM_RATIO = 5
LETTERS = "A-Za-zÀ-ÿ"

FILTER_BITS_A_WORD = 16
#: Larger vocabularies share this many bytes; more edits then pass by mistake.
MOST_FILTER_BYTES = 64 << 20
_SEGMENT = 1 << 14
_COUNTED_WORDS = 200_000
_EDITS_AT_ONCE = 500_000
_BASE = np.uint64(0x9E3779B97F4A7C15)
_INVERSE = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def count_words(
    docs: DataFrame, letters: str = LETTERS, least_letters: int = LEAST_LETTERS, least_times: int = LEAST_TIMES
) -> DataFrame:
    """``word`` and ``n``, how often it occurs in all texts.

    A word is a longest run of ``letters`` (a character class); only A-Z are
    brought to lower case.  Tasks count before they send anything.
    """
    find = re.compile(f"[{letters}]{{{least_letters},}}").findall

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = Counter()
        for batch in batches:
            for text in batch["text"]:
                found.update(find(text or ""))
                if len(found) > _COUNTED_WORDS:
                    yield table(found)
                    found = Counter()
        if found:
            yield table(found)

    def table(found: Counter) -> pd.DataFrame:
        return pd.DataFrame({"word": [w.translate(_ASCII_LOWER) for w in found], "n": list(found.values())})

    counted = docs.select("text").mapInPandas(count, "word string, n long")
    return counted.groupBy("word").agg(F.sum("n").alias("n")).where(F.col("n") >= least_times)


def _bits(hashes: np.ndarray, blocks: int) -> tuple[np.ndarray, np.ndarray]:
    """The block of 64 bits and the four bits in it that stand for each hash."""
    mask = np.zeros(len(hashes), np.uint64)
    for k in range(4):
        mask |= np.uint64(1) << (hashes >> np.uint64(6 * k) & np.uint64(63))
    return (hashes >> np.uint64(24)) % np.uint64(blocks), mask


def _matrix(words: list[str]) -> np.ndarray:
    """Code points of words of one length, a row for each."""
    return np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").reshape(len(words), -1).astype(np.uint64)


def _powers(n: int) -> np.ndarray:
    return np.multiply.accumulate(np.concatenate([[np.uint64(1)], np.full(n, _BASE)]))


def word_hashes(words: list[str]) -> np.ndarray:
    codes = _matrix(words)
    return mix((codes * _powers(codes.shape[1])[:-1]).sum(axis=1, dtype=np.uint64))


def filter_sizes(lengths: dict[int, int], most_bytes: int = MOST_FILTER_BYTES) -> dict[int, int]:
    """Blocks of the filter of each word length; all take ``most_bytes`` at most."""
    wanted = {length: n * FILTER_BITS_A_WORD / 64 for length, n in lengths.items()}
    share = min(1.0, most_bytes / 8 / max(sum(wanted.values()), 1))
    return {length: max(1, int(n * share)) for length, n in wanted.items()}


def word_filters(vocabulary: DataFrame, sizes: dict[int, int]) -> dict[int, np.ndarray]:
    """A Bloom filter of the words of each length, built in segments by the tasks."""

    @F.pandas_udf("long")
    def segment(words: pd.Series) -> pd.Series:
        out = np.empty(len(words), np.int64)
        for length, at in words.groupby(words.str.len()).indices.items():
            out[at] = _bits(word_hashes(words.iloc[at].to_list()), sizes[length])[0] // _SEGMENT
        return pd.Series(out)

    def fill(group: pd.DataFrame) -> pd.DataFrame:
        length, part = int(group["length"].iloc[0]), int(group["segment"].iloc[0])
        block, mask = _bits(word_hashes(group["word"].to_list()), sizes[length])
        bits = np.zeros(min(_SEGMENT, sizes[length] - part * _SEGMENT), np.uint64)
        np.bitwise_or.at(bits, block.astype(np.int64) - part * _SEGMENT, mask)
        return pd.DataFrame({"length": [length], "segment": [part], "bits": [bits.tobytes()]})

    dealt = vocabulary.select("word", F.length("word").alias("length"), segment("word").alias("segment"))
    filled = dealt.groupBy("length", "segment").applyInPandas(fill, "length int, segment long, bits binary")
    filters = {length: np.zeros(blocks, np.uint64) for length, blocks in sizes.items()}
    for row in filled.toLocalIterator():
        bits = np.frombuffer(row["bits"], np.uint64)
        filters[row["length"]][row["segment"] * _SEGMENT :][: len(bits)] = bits
    return filters


def _passing(hashes: np.ndarray, bits: np.ndarray) -> np.ndarray:
    block, mask = _bits(hashes, len(bits))
    return bits[block.astype(np.int64)] & mask == mask


def likely_edits(words: list[str], filters: dict[int, np.ndarray], letters: np.ndarray) -> Iterator[tuple[int, str]]:
    """Place of a word and an edit of it that passes the filter of its length.

    ``words`` have one length.  The edits delete a character or put a later one of
    ``letters`` in its place.  Positions are taken one by one, so memory does not
    grow with the length of the words.
    """
    codes, length = _matrix(words), len(words[0])
    power = _powers(length)
    before = np.zeros(len(words), np.uint64)
    whole = (codes * power[:-1]).sum(axis=1, dtype=np.uint64)
    shorter, same = filters.get(length - 1), filters.get(length)
    for at in range(length):
        code = codes[:, at]
        here = code * power[at]
        if shorter is not None:
            # Of equal characters in a row only the last is deleted.
            rows = np.arange(len(words)) if at == length - 1 else np.flatnonzero(code != codes[:, at + 1])
            edited = mix((before + (whole - before - here) * _INVERSE)[rows])
            for row in rows[_passing(edited, shorter)].tolist():
                yield row, words[row][:at] + words[row][at + 1 :]
        if same is not None:
            rows, letter = np.nonzero(letters > code[:, None])
            edited = mix(whole[rows] + (letters[letter] - code[rows]) * power[at])
            found = np.flatnonzero(_passing(edited, same))
            for row, new in zip(rows[found].tolist(), letters[letter[found]].tolist()):
                yield row, words[row][:at] + chr(new) + words[row][at + 1 :]
        before += here


def near_words(vocabulary: DataFrame, most_filter_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
    """All pairs ``word``, ``near`` (both ways round) one edit apart, with ``near_n``."""
    lengths = {r["length"]: r["count"] for r in vocabulary.groupBy(F.length("word").alias("length")).count().collect()}
    filters = word_filters(vocabulary, filter_sizes(lengths, most_filter_bytes))
    used = vocabulary.select(F.explode(F.split("word", "")).alias("letter")).where("letter <> ''").distinct()
    letters = np.array(sorted(ord(r["letter"]) for r in used.collect()), np.uint64)

    def probe(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for length, own in batch.groupby(batch["word"].str.len()):
                step = max(1, _EDITS_AT_ONCE // max(len(letters), length))
                for at in range(0, len(own), step):
                    part = own.iloc[at : at + step]
                    found = list(likely_edits(part["word"].to_list(), filters, letters))
                    if found:
                        own_rows = part.iloc[[row for row, _ in found]]
                        yield own_rows.assign(near=[edit for _, edit in found])

    likely = vocabulary.mapInPandas(probe, "word string, n long, near string")
    pairs = likely.join(vocabulary.select(F.col("word").alias("near"), F.col("n").alias("near_n")), "near")
    return pairs.select(F.explode(F.array(
        F.struct("word", "near", "near_n"),
        F.struct(F.col("near").alias("word"), F.col("word").alias("near"), F.col("n").alias("near_n")),
    )).alias("x")).select("x.*")


def _follow(forms: DataFrame, most: int, ratio: float) -> DataFrame:
    """``word`` and ``root``, the last of the forms that follow from it.

    A form is ``ratio`` times as frequent as its word, which bounds the length of
    such a row of forms; each turn doubles the part that is known.
    """
    steps = max(1, ceil(log(max(most, 2), ratio)))
    roots = forms.select("word", F.col("form").alias("root"))
    for _ in range(steps.bit_length()):
        further = roots.select(F.col("word").alias("root"), F.col("root").alias("next"))
        roots = write_aside(roots.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return roots


def group_variants(words: DataFrame, ratio: float = FORM_RATIO, most_filter_bytes: int = MOST_FILTER_BYTES) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of each row of ``words``.

    ``words`` has distinct, non-empty ``word`` and their count ``n``.  ``form`` is the
    most frequent word one edit away (ties: the first in code-point order) if it is
    at least ``ratio`` (more than 1) times as frequent, else null.  ``root`` is the
    last of the forms that follow from a word, or the word itself.  ``n_near``
    counts the words one edit away.
    """
    vocabulary = write_aside(words.select("word", F.col("n").cast("long")))
    near = near_words(vocabulary, most_filter_bytes).groupBy("word").agg(
        F.count("*").alias("n_near"), F.min(F.struct((-F.col("near_n")).alias("less"), "near")).alias("best"))
    most = -F.col("best.less")
    enough = most >= ratio * F.col("n")
    found = write_aside(vocabulary.join(near, "word", "left").select(
        "word", F.when(enough, F.col("best.near")).alias("form"), "n",
        F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(enough, most).alias("form_n")))
    forms = found.where("form is not null")
    roots = _follow(forms, found.agg(F.max("n")).first()[0] or 1, ratio)
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
