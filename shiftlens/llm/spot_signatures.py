"""Document fingerprints from spot signatures.

Common words are anchors.  Each anchor with the content words that follow it is
a signature, so running prose yields many and menus or boilerplate few.  A
fingerprint is the set of a text's signatures, written as sorted 32-bit hashes
in hexadecimal.

Fingerprints are compared by Jaccard similarity.  Two sets can only be as alike
as the shorter is to the longer; ``length_partition`` numbers ranges of set
lengths so that sets with a wanted similarity lie in the same or the next one.
"""

from __future__ import annotations

import hashlib
import math
import re
import zlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Common words of English, French, German and Spanish.
ANCHORS = frozenset("""
a an and are as at be by for from has he in is it its of on that the this to was were will with
au avec ce dans des du elle en est et il la le les ne par pas pour que qui se sur un une
auf aus das dem den der die ein eine für im ist mit nicht sich und von zu
al con de del el las lo los no o para por su sus y
""".split())
CHAIN_WORDS = 2
BLOCK_CHARS = 16_000_000

_WORD = re.compile(r"\w+")
_MARK = re.compile(r"\S+")


def signatures(text: str | None, chain: int = CHAIN_WORDS) -> np.ndarray:
    """The sorted distinct signature hashes of a text.

    In a text without anchors every word is one; in a text without words every
    run of other marks is a word.  Only a blank text has no signatures.
    """
    text = (text or "").lower()
    words = _WORD.findall(text) or _MARK.findall(text)
    content: list[str] = []
    anchors = []
    for word in words:
        if word in ANCHORS:
            anchors.append((word, len(content)))
        else:
            content.append(word)
    if not anchors:
        anchors = [(word, k + 1) for k, word in enumerate(content)]
    found = {" ".join((word, *content[k : k + chain])) for word, k in anchors}
    return np.unique(np.array([zlib.crc32(s.encode("utf-8", "surrogatepass")) for s in found], np.uint32))


def as_text(signatures: np.ndarray) -> str:
    return signatures.astype(">u4").tobytes().hex()


def length_partition(length: int, similarity: float) -> int:
    """The number of the range of set lengths that ``length`` is in."""
    return int(math.log(max(length, 1)) / -math.log(similarity))


def likeness(a: np.ndarray, b: np.ndarray, at_least: float = 0.0) -> float:
    """Jaccard similarity of two fingerprints; 0 as soon as it cannot reach ``at_least``.

    Two empty fingerprints are alike.
    """
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    if min(len(a), len(b)) < at_least * max(len(a), len(b)):
        return 0.0
    both = len(np.intersect1d(a, b, assume_unique=True))
    share = both / (len(a) + len(b) - both)
    return share if share >= at_least else 0.0


def _in_blocks_with_next(docs: DataFrame, block_chars: int) -> DataFrame:
    """``docs`` in blocks of consecutive doc_ids.  Each block ends with a copy
    (``ahead``) of the document that follows it; the last, of the first one."""
    size = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    count = max(1, -(-size // block_chars))
    cuts = docs.agg(F.percentile_approx("doc_id", [k / count for k in range(1, count)] or [0.5], 100_000)).first()[0]
    bounds = np.array(sorted(set(cuts or [])), np.int64) if count > 1 else np.empty(0, np.int64)

    @F.pandas_udf("int")
    def block_of(doc_id: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(bounds, doc_id.to_numpy(), "left").astype(np.int32))

    placed = docs.withColumn("block", block_of("doc_id"))
    first = sorted(tuple(r) for r in docs.select("doc_id", block_of("doc_id").alias("block"))
                   .groupBy("block").agg(F.min("doc_id")).collect())
    follows = [(doc_id, first[k - 1][0]) for k, (_, doc_id) in enumerate(first)]
    ahead = docs.join(
        F.broadcast(docs.sparkSession.createDataFrame(follows, "doc_id long, block int")), "doc_id"
    ).select("doc_id", "text", "block")
    return (
        placed.withColumn("ahead", F.lit(False)).unionByName(ahead.withColumn("ahead", F.lit(True)))
        .repartition(max(1, len(first)), "block")
        .sortWithinPartitions("block", "ahead", "doc_id", F.xxhash64("text"))
    )


def _compare(doc_id, text: str, own: np.ndarray, following: str, following_own: np.ndarray) -> tuple:
    changed = len(text) // 4
    edited = text[: len(text) - changed] + following[:changed]
    edited_own = signatures(edited)
    return (
        doc_id, len(text), hashlib.sha256(edited.encode("utf-8", "surrogatepass")).hexdigest(),
        as_text(own), as_text(edited_own), likeness(own, edited_own), likeness(own, following_own),
    )


def _pairs(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
    waiting = None
    for batch in batches:
        rows = []
        for doc_id, text, block, ahead in zip(batch["doc_id"], batch["text"], batch["block"], batch["ahead"]):
            text = text or ""
            own = signatures(text)
            if waiting and waiting[0] == block:
                rows.append(_compare(*waiting[1:], text, own))
            waiting = None if ahead else (block, doc_id, text, own)
        yield pd.DataFrame(rows, columns=columns)


def fingerprint_edits(docs: DataFrame, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """Fingerprints of every text and of an edited one, with their likeness.

    The edited text has its last quarter replaced by the beginning of the next
    document by doc_id (after the last comes the first).  A null text is empty.
    Rows of one doc_id stand in a fixed order; rows without a doc_id come first.
    """
    least = F.lit(-(1 << 63))
    docs = docs.select(F.coalesce(F.col("doc_id").cast("long"), least).alias("doc_id"), "text")
    return _in_blocks_with_next(docs, block_chars).mapInPandas(
        _pairs, "doc_id long, n_chars long, edited_sha256 string, fingerprint string, "
        "edited_fingerprint string, near_edited double, near_next double",
    ).withColumn("doc_id", F.nullif("doc_id", least))
