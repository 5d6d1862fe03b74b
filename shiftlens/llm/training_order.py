"""Token sequences in a random but reproducible training order, as shards.

Texts become one stream of tokens per input partition, cut into sequences of
equal length.  A keyed Feistel permutation of 0 .. n - 1 gives each of the n
sequences its slot.  Nothing is sorted at random and no table of the order is
kept: a slot follows from the key and the sequence's number alone.  The network
permutes a power of four; numbers that land at n or above are permuted again
until they are below it (cycle-walking).

Slots are dealt to range partitions, which write shards: each is one row whose
``data`` holds consecutive slots at a fixed stride.  A reader finds any slot by
arithmetic, so training resumes anywhere.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.rank_files import fast_encoder
from shiftlens.llm.stored import write_aside
from shiftlens.llm.words import mix

SEQUENCE_TOKENS = 2048
SHARD_SEQUENCES = 512
_ROUNDS = 6


def permute(numbers: np.ndarray, n: int, key: int) -> np.ndarray:
    """The slots of ``numbers`` under the permutation of 0 .. n - 1 that ``key`` names."""
    half = np.uint64(max(1, -(-max(n - 1, 1).bit_length() // 2)))
    mask = np.uint64((1 << int(half)) - 1)
    keys = mix(np.uint64(key & (1 << 64) - 1) + np.arange(1, _ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    out = numbers.astype(np.uint64)
    walking = np.arange(len(out))
    while len(walking):
        left, right = out[walking] >> half, out[walking] & mask
        for k in keys:
            left, right = right, left ^ (mix(right + k) & mask)
        out[walking] = left << half | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def cut_sequences(docs: DataFrame, ranks: bytes, end_id: int, length: int = SEQUENCE_TOKENS) -> DataFrame:
    """``part``, ``number`` in it, ``n_tokens`` and ``tokens`` of each sequence.

    Every text ends with ``end_id``; a null text is empty.  Tokens are
    little-endian, two bytes wide if all ids fit.  Only the last sequence of an
    input partition may be short; it is filled up with ``end_id``.
    """
    kind = token_type(end_id, ranks)

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, part = fast_encoder(ranks), TaskContext.get().partitionId()
        held, number = bytearray(), 0
        stride, end = length * kind.itemsize, np.array([end_id], kind).tobytes()
        for batch in batches:
            rows = []
            for text in batch["text"]:
                held += np.array(encoder.encode_ordinary(text or ""), kind).tobytes() + end
                whole = len(held) - len(held) % stride
                rows += [bytes(held[at : at + stride]) for at in range(0, whole, stride)]
                del held[:whole]
            yield pd.DataFrame({"part": part, "number": np.arange(number, number + len(rows)),
                                "n_tokens": length, "tokens": rows})
            number += len(rows)
        if held:
            filled = bytes(held) + end * ((stride - len(held)) // kind.itemsize)
            yield pd.DataFrame({"part": [part], "number": [number], "n_tokens": [len(held) // kind.itemsize],
                                "tokens": [filled]})

    return docs.select("text").mapInPandas(cut, "part int, number long, n_tokens int, tokens binary")


def token_type(end_id: int, ranks: bytes) -> np.dtype:
    largest = max(end_id, int(ranks.rstrip().rpartition(b" ")[2]))
    return np.dtype("<u2" if largest < 1 << 16 else "<u4")


def write_order(sequences: DataFrame, key: int, shard_sequences: int = SHARD_SEQUENCES) -> DataFrame:
    """Shards of ``sequences`` in the order that ``key`` names.

    Columns: ``shard``, ``first_slot``, ``n_sequences``, ``stride`` in bytes,
    ``n_tokens`` without filling, and ``data``.  All shards but the last hold
    ``shard_sequences`` sequences.  The sequences are stored first, so that each
    keeps its number when a task runs again.
    """
    sequences = write_aside(sequences)
    before, starts = 0, []
    for part, n in sorted(tuple(r) for r in sequences.groupBy("part").count().collect()):
        starts.append((part, before))
        before += n
    total = before

    @F.pandas_udf("long")
    def slot(number: pd.Series) -> pd.Series:
        return pd.Series(permute(number.to_numpy(), total, key))

    def fill(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shard, held, tokens = None, [], 0
        for batch in batches:
            for own, n, data in zip(batch["shard"], batch["n_tokens"], batch["tokens"]):
                if own != shard and held:
                    yield _shard(shard, held, tokens)
                    held, tokens = [], 0
                shard = own
                held.append(data)
                tokens += n
        if held:
            yield _shard(shard, held, tokens)

    def _shard(shard: int, held: list[bytes], tokens: int) -> pd.DataFrame:
        return pd.DataFrame({
            "shard": [shard], "first_slot": [shard * shard_sequences], "n_sequences": [len(held)],
            "stride": [len(held[0])], "n_tokens": [tokens], "data": [b"".join(held)]})

    offsets = F.broadcast(sequences.sparkSession.createDataFrame(starts, "part int, start long"))
    placed = sequences.join(offsets, "part").withColumn("slot", slot(F.col("start") + F.col("number")))
    placed = placed.withColumn("shard", F.floor(F.col("slot") / shard_sequences))
    return placed.select("shard", "slot", "n_tokens", "tokens").repartitionByRange("shard").sortWithinPartitions(
        "slot").mapInPandas(
        fill, "shard long, first_slot long, n_sequences int, stride int, n_tokens long, data binary")


def read_order(shards: DataFrame, first_slot: int = 0) -> DataFrame:
    """``slot`` and ``tokens`` from ``first_slot`` on; earlier shards are not read."""

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for first, n, stride, data in zip(batch["first_slot"], batch["n_sequences"], batch["stride"], batch["data"]):
                slots = np.arange(max(first, first_slot), first + n)
                yield pd.DataFrame({"slot": slots, "tokens": [
                    data[(s - first) * stride : (s - first + 1) * stride] for s in slots]})

    return shards.where(F.col("first_slot") + F.col("n_sequences") > first_slot).select(
        "first_slot", "n_sequences", "stride", "data").mapInPandas(split, "slot long, tokens binary")
