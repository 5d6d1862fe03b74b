"""Pack token sequences of documents into training sequences by best fit.

Documents longer than a sequence are cut into full pieces and a rest; all
others stay whole.  Pieces are dealt into groups, and each group is packed by
bounded-space online best fit: a fixed number of sequences is open at a time,
a piece goes to the open one with the least free space that holds it, and when
a new one is needed beyond that number, the fullest is closed.  A group's
pieces arrive in the order of a hash, so that short ones keep coming to fill what
long ones leave before it is closed.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.word_encoder import encoder
from shiftlens.session import cut_lineage

SEQUENCE_TOKENS = 4096
OPEN_SEQUENCES = 512
GROUP_PIECES = 200_000
_SEQUENCES_OF_GROUP = 40
_TEXTS_AT_ONCE = 500


class OpenSequences:
    """At most ``limit`` open sequences, found by free space.

    Bit f of ``free`` is set when an open sequence has f tokens left;
    ``at[f]`` lists those sequences as [number, tokens used].
    """

    def __init__(self, size: int, limit: int):
        self.size, self.limit = size, limit
        self.free = 0
        self.at: list[list[int]] = [[] for _ in range(size + 1)]
        self.open = self.started = 0

    def _take(self, space: int) -> int:
        number = self.at[space].pop()
        if not self.at[space]:
            self.free ^= 1 << space
        self.open -= 1
        return number

    def place(self, length: int) -> tuple[int, int]:
        """The sequence that a piece goes to and its offset there."""
        fits = self.free >> length
        if fits:
            space = length + (fits & -fits).bit_length() - 1
            number = self._take(space)
        else:
            if self.open == self.limit:
                self._take((self.free & -self.free).bit_length() - 1)
            number, space = self.started, self.size
            self.started += 1
        left = space - length
        if left:
            if not self.at[left]:
                self.free |= 1 << left
            self.at[left].append(number)
            self.open += 1
        return number, self.size - space


def _cutter(tokenizer: bytes, end_id: int, size: int):
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = encoder(tokenizer).encode
        end = end_id.to_bytes(4, "little")
        for batch in batches:
            rows = []
            for first in range(0, len(batch), _TEXTS_AT_ONCE):
                docs = batch.iloc[first : first + _TEXTS_AT_ONCE]
                for doc_id, ids in zip(docs["doc_id"], encode([text or "" for text in docs["text"]])):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * size)):
                        part = ids[at : at + 4 * size]
                        rows.append((doc_id, piece, at // 4, len(part) // 4, zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return cut


def cut_documents(
    docs: DataFrame, tokenizer: bytes, size: int = SEQUENCE_TOKENS, end_id: int = 1
) -> DataFrame:
    """Each document's tokens and the end id, as pieces of at most ``size`` tokens.

    ``tokenizer`` is the content of a tokenizer file.  A null text counts as
    empty: one piece that holds the end id.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        _cutter(tokenizer, end_id, size),
        "doc_id long, piece int, start long, length long, ids_crc32 long",
    )


def pack_pieces(
    pieces: DataFrame, size: int = SEQUENCE_TOKENS, open_sequences: int = OPEN_SEQUENCES,
    group_pieces: int = GROUP_PIECES,
) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``; every piece has a ``length``.

    Groups are packed apart from each other, so each one may leave a few
    sequences partly filled; with ``group_pieces`` pieces to a group these are
    a small share.  An empty table gives an empty table.
    """
    pieces = cut_lineage(pieces)
    groups = max(1, -(-pieces.count() // group_pieces))

    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        group = bins = None
        for batch in batches:
            placed = []
            for own, length in zip(batch["__group"], batch["length"]):
                if own != group:
                    group, bins = own, OpenSequences(size, open_sequences)
                number, offset = bins.place(length)
                placed.append((group << _SEQUENCES_OF_GROUP | number, offset))
            spots = pd.DataFrame(placed, columns=["sequence_id", "offset"], dtype="int64")
            yield pd.concat([batch.drop(columns="__group").reset_index(drop=True), spots], axis=1)

    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in pieces.schema)
    dealt = pieces.withColumn("__group", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(groups)))
    return (
        dealt.repartition(groups, "__group")
        .sortWithinPartitions("__group", F.xxhash64("doc_id", "piece", "length"), "doc_id", "piece", "length")
        .mapInPandas(pack, f"{schema}, sequence_id long, offset long")
    )
