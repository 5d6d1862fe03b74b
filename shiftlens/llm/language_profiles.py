"""Language identification by rank-order n-gram profiles.

A profile is a text's most frequent character n-grams (one to three
characters, within words) in order of frequency.  A text takes the language
whose profile is nearest by the out-of-place measure: the sum, over the text's
n-grams, of how far each one's rank is from its rank in the language, and the
profile length for n-grams the language lacks.

Profiles count every training text.  Ties in frequency and in distance go to
the smaller n-gram and to the first language by name.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.llm.word_encoder import forget_encoders

UNDETERMINED = "und"
PROFILE_SIZE = 600

_WORD = re.compile(r"[^\W\d_]+")
_SPACE = 32
_MERGE_AT = 500_000


def ngrams(text: str | None) -> np.ndarray:
    """Codes of all n-grams of a text; digits, marks and case do not count."""
    words = _WORD.findall(text.lower()) if text else []
    if words and not "".join(words).isalpha():
        # The pattern lets characters such as ½, ² or Ⅷ pass, which are no letters.
        words = "".join(c if c.isalpha() else " " for c in " ".join(words)).split()
    if not words:
        return np.empty(0, np.int64)
    c = np.frombuffer(f" {' '.join(words)} ".encode("utf-32-le"), np.uint32).astype(np.int64)
    pairs = c[:-1] << 21 | c[1:]
    inner = c[1:-1] != _SPACE
    return np.concatenate([c[c != _SPACE], pairs, (pairs[:-1] << 21 | c[2:])[inner]])


def _ranked(text: str | None, size: int) -> np.ndarray:
    codes, counts = np.unique(ngrams(text), return_counts=True)
    return codes[np.lexsort((codes, -counts))[:size]]


def _sum_counts(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
    codes, where = np.unique(np.concatenate([c for c, _ in parts]), return_inverse=True)
    return codes, np.bincount(where, np.concatenate([n for _, n in parts])).astype(np.int64)


def _count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """N-gram counts per language of one partition."""
    forget_encoders()
    parts: dict[str, list] = {}
    held: dict[str, int] = {}
    for batch in batches:
        for lang, text in zip(batch["lang"], batch["text"]):
            found = np.unique(ngrams(text), return_counts=True)
            parts.setdefault(lang, []).append(found)
            held[lang] = held.get(lang, 0) + len(found[0])
            if held[lang] > _MERGE_AT:
                parts[lang] = [_sum_counts(parts[lang])]
                held[lang] = 0
    for lang, found in parts.items():
        codes, counts = _sum_counts(found)
        yield pd.DataFrame({"lang": lang, "gram": codes, "n": counts})


def learn_profiles(labelled: DataFrame, size: int = PROFILE_SIZE) -> dict[str, list[int]]:
    """The ``size`` most frequent n-grams of each language, most frequent first.

    ``labelled`` has ``lang`` and ``text``; rows with a null in either are
    left out.  The result has one short list for each language.
    """
    counts = (
        labelled.select("lang", "text").dropna()
        .mapInPandas(_count, "lang string, gram long, n long")
        .groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    )
    order = Window.partitionBy("lang").orderBy(F.desc("n"), "gram")
    top = counts.withColumn("place", F.row_number().over(order)).where(F.col("place") <= size)
    profiles: dict[str, list[int]] = {}
    for row in sorted(top.collect(), key=lambda r: (r["lang"], r["place"])):
        profiles.setdefault(row["lang"], []).append(row["gram"])
    return profiles


class ProfileMatcher:
    """Compares texts with all profiles at once."""

    def __init__(self, profiles: dict[str, list[int]], size: int = PROFILE_SIZE):
        self.size = size
        self.langs = sorted(profiles)
        self.grams = np.unique(np.array([g for p in profiles.values() for g in p], np.int64))
        self.ranks = np.full((len(self.langs), len(self.grams) + 1), -1, np.int64)
        for k, lang in enumerate(self.langs):
            self.ranks[k, np.searchsorted(self.grams, profiles[lang])] = np.arange(len(profiles[lang]))

    def __call__(self, text: str | None) -> tuple[str, float]:
        """The nearest language and 1 - distance / largest possible distance."""
        own = _ranked(text, self.size)
        if not len(own) or not self.langs:
            return UNDETERMINED, 0.0
        at = np.searchsorted(self.grams, own)
        at[self.grams[np.minimum(at, len(self.grams) - 1)] != own] = len(self.grams)
        ranks = self.ranks[:, at]
        away = np.where(ranks < 0, self.size, np.abs(ranks - np.arange(len(own)))).sum(axis=1)
        best = int(away.argmin())
        return self.langs[best], float(1 - away[best] / (self.size * len(own)))


def identify_languages(
    docs: DataFrame, profiles: dict[str, list[int]], size: int = PROFILE_SIZE,
    lang_pred: str = "lang_pred", score: str = "score",
) -> DataFrame:
    """``docs`` with the predicted language and its score (0 to 1) of each row.

    Only ``text`` is looked at.  Texts that are null or have no letters get
    ``und`` and 0; so do all texts when there are no profiles.  Columns of
    ``docs`` that bear an output column's name are replaced.
    """
    matcher = ProfileMatcher(profiles, size)

    @F.pandas_udf("lang string, score double")
    def predict(texts: pd.Series) -> pd.DataFrame:
        return pd.DataFrame([matcher(t) for t in texts], columns=["lang", "score"])

    found = docs.withColumn("__language", predict("text"))
    return found.withColumns(
        {lang_pred: F.col("__language.lang"), score: F.col("__language.score")}
    ).drop("__language")
