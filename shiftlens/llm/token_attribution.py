"""Token counts of the sections of documents.

A document is encoded once, as a whole.  Its byte-level tokens lie end to end,
so their lengths give each token's span.  Spans are then joined with the spans
of the sections.  A token that crosses a boundary counts for one section:

* ``first``: the one with its first byte;
* ``most``: the one with most of its bytes, the earlier one at a tie.

So the sections' counts add up to the document's tokens, which separate
encodings of the sections would not.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.rank_files import fast_encoder, read_ranks

RULES = ("first", "most")


def line_spans(text: str) -> np.ndarray:
    """Start and end of each line in characters, its line end included."""
    chars = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    cuts = np.flatnonzero(chars == 10) + 1
    edges = np.unique(np.concatenate([[0], cuts, [len(chars)]]))
    return np.stack([edges[:-1], edges[1:]], axis=1) if len(chars) else np.zeros((1, 2), np.int64)


def count_by_span(lengths: np.ndarray, spans: np.ndarray, rule: str = "most") -> np.ndarray:
    """How many tokens each span gets; tokens outside all spans count for none.

    ``lengths`` are the tokens' lengths in bytes, ``spans`` sorted byte ranges
    that do not overlap.
    """
    ends = np.cumsum(lengths)
    starts = ends - lengths
    own = np.searchsorted(spans[:, 0], starts, "right") - 1
    last = np.searchsorted(spans[:, 0], ends - 1, "right") - 1
    inside = (own >= 0) & (starts < spans[np.maximum(own, 0), 1])
    if rule == "most":
        for k in np.flatnonzero((own != last) | ~inside):
            near = np.arange(max(own[k], 0), last[k] + 1)
            shared = np.minimum(spans[near, 1], ends[k]) - np.maximum(spans[near, 0], starts[k])
            inside[k] = len(near) > 0 and shared.max() > 0
            own[k] = near[shared.argmax()] if inside[k] else -1
    return np.bincount(own[inside], minlength=len(spans))


def count_section_tokens(docs: DataFrame, ranks: bytes, rule: str = "most", sections: str | None = None) -> DataFrame:
    """``doc_id``, ``section`` (from 0), its characters [``start``, ``end``) and ``n_tokens``.

    ``sections`` names a column of arrays of (start, end) structs in characters,
    sorted and without overlap; without it, sections are lines.  A null or empty
    text has one empty line without tokens.  ``ranks`` is the content of a rank
    file.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = fast_encoder(ranks)
        vocabulary = read_ranks(ranks)
        size_of = np.zeros(max(vocabulary.values()) + 1, np.int64)
        size_of[list(vocabulary.values())] = [len(t) for t in vocabulary]
        for batch in batches:
            for at in range(0, len(batch), 1000):
                yield _count_batch(batch.iloc[at : at + 1000], encoder, size_of)

    def _count_batch(batch: pd.DataFrame, encoder, size_of: np.ndarray) -> pd.DataFrame:
        out = []
        for doc_id, text, given in zip(batch["doc_id"], batch["text"], batch["sections"]):
            text = text or ""
            spans = line_spans(text) if sections is None else np.array(
                [(s["start"], s["end"]) for s in (given if given is not None else [])], np.int64).reshape(-1, 2)
            if not len(spans):
                continue
            data = np.frombuffer(text.encode(), np.uint8)
            at = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
            tokens = size_of[np.array(encoder.encode_ordinary(text), np.int64)]
            counts = count_by_span(tokens, at[np.minimum(spans, len(at) - 1)], rule)
            out.append((np.full(len(spans), doc_id), np.arange(len(spans)), spans[:, 0], spans[:, 1], counts))
        columns = ["doc_id", "section", "start", "end", "n_tokens"]
        return pd.DataFrame({c: np.concatenate([o[k] for o in out]) if out else [] for k, c in enumerate(columns)})

    given = F.col(sections) if sections else F.lit(None).cast("array<struct<start:long,end:long>>")
    return docs.select(F.col("doc_id").cast("long"), "text", given.alias("sections")).mapInPandas(
        count, "doc_id long, section int, start long, end long, n_tokens long")
