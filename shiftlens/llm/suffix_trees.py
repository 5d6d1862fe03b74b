"""Remove long word passages that occur more than once, by suffix trees.

A passage of ``window`` words or more that occurs twice is the path to an inner
node of the suffix tree of all texts.  That tree would not fit in memory, so it
is built in parts:

1. Every run of ``window`` words has an anchor: the one of its shorter runs with
   the smallest hash.  Equal runs have equal anchors.  The words that a suffix
   begins with at its anchor are the prefix that decides its part of the tree.
   A prefix has an eighth of the window's words, or three quarters where all
   the short ones are common in the corpus.
2. Neighbouring suffixes mostly have the same anchor.  They travel together as
   one passage, which costs about three times the text (half of that when
   compressed) instead of ``window`` times.  A block of documents sends each distinct passage once, so copies
   within a block never pile up.
3. In each part, suffixes are ordered by their first 1, 2, 4, ... words.
   Suffixes that still agree after ``window`` words are below one deep inner
   node.  Together they cover the maximal repeats of at least ``window`` words.
4. Each block learns which of its suffixes are below such nodes and drops the
   words that they cover.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.words import mix, run_hashes, word_hashes, word_spans

WINDOW = 35
BLOCK_CHARS = 1_000_000
PART_SUFFIXES = 250_000
#: A short prefix is common from this many times the mean on.
COMMON = 8
_BITS = 15
_NEWLINE = b"\n"
_NONE = np.uint64(0xFFFFFFFFFFFFFFFF)


def _encoded(texts: list[str | None]) -> list[bytes]:
    return [(t or "").encode("utf-8", "surrogatepass") for t in texts]


class Block:
    """Words and suffixes of several texts, laid end to end."""

    def __init__(self, texts: list[bytes], window: int):
        self.data = np.frombuffer(_NEWLINE.join(texts) + _NEWLINE, np.uint8)
        ends = np.cumsum([len(t) + 1 for t in texts])
        self.text_starts = np.concatenate([[0], ends[:-1]]).astype(np.int64)
        self.starts, self.ends = word_spans(self.data)
        self.text_of = np.searchsorted(self.text_starts, self.starts, "right") - 1
        self.words = word_hashes(self.data, self.starts, self.ends)
        # A window that runs on into the next text is no suffix of either.
        fits = max(0, len(self.words) - window + 1)
        self.suffixes = np.flatnonzero(self.text_of[:fits] == self.text_of[window - 1 :][:fits])


def _cells(prefixes: np.ndarray) -> np.ndarray:
    return (prefixes >> np.uint64(64 - _BITS)).astype(np.int64)


def prefix_lengths(window: int) -> tuple[int, int]:
    """Words in a short and in a long prefix."""
    return max(1, window // 8), max(1, window * 3 // 4)


def _count_prefixes(window: int):
    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        total = np.zeros(1 << _BITS, np.int64)
        for batch in batches:
            for texts in _slices(batch["text"].tolist()):
                block = Block(_encoded(texts), window)
                prefixes = run_hashes(block.words, prefix_lengths(window)[0])
                total += np.bincount(_cells(prefixes[block.suffixes]), minlength=len(total))
        used = np.flatnonzero(total)
        yield pd.DataFrame({"cell": used, "n": total[used]})

    return count


def _slices(texts: list[str | None]) -> Iterator[list[str | None]]:
    part, chars = [], 0
    for text in texts:
        part.append(text)
        chars += len(text or "")
        if chars > BLOCK_CHARS:
            yield part
            part, chars = [], 0
    if part:
        yield part


def _least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of each ``width`` neighbouring values."""
    size, out = 1, values
    while size * 2 <= width:
        out = np.minimum(out[:-size], out[size:])
        size *= 2
    rest = width - size
    return np.minimum(out[: len(out) - rest], out[rest:])


def anchors(words: np.ndarray, window: int, common: np.ndarray) -> np.ndarray:
    """The hash of the anchoring prefix of each run of ``window`` words.

    ``common`` marks the cells of short prefixes that are too frequent to anchor.
    """
    if len(words) < window:
        return np.empty(0, np.uint64)
    short, long = prefix_lengths(window)
    prefixes = run_hashes(words, short)
    best = _least(np.where(common[_cells(prefixes)], _NONE, prefixes), window - short + 1)
    return np.where(best == _NONE, _least(run_hashes(words, long), window - long + 1), best)


class Passages:
    """The suffixes of a block, joined to passages of one anchor each.

    ``first`` and ``count`` tell which suffixes a passage has; ``sent`` are the
    distinct ones in order of their part, ``same`` the place there of each
    passage, ``times`` how often each occurs in the block.
    """

    def __init__(self, block: Block, window: int, parts: int, common: np.ndarray):
        anchor = anchors(block.words, window, common)[block.suffixes]
        new = np.ones(len(anchor), bool)
        new[1:] = (anchor[1:] != anchor[:-1]) | (np.diff(block.suffixes) != 1)
        self.first = np.flatnonzero(new)
        self.count = np.diff(np.append(self.first, len(anchor)))
        part = (mix(anchor[self.first]) % np.uint64(parts)).astype(np.int64)
        begin = block.starts[block.suffixes[self.first]].tolist()
        end = block.ends[block.suffixes[self.first + self.count - 1] + window - 1].tolist()
        # Number them by their bytes: rows of a block come in another order each time it is read.
        data = block.data.tobytes()
        found = [data[a:b] for a, b in zip(begin, end)]
        texts = sorted(set(found))
        number = dict(zip(texts, range(len(texts))))
        same = np.array([number[x] for x in found], np.int64)
        _, example = np.unique(same, return_index=True)
        order = np.argsort(part[example], kind="stable")
        place = np.empty_like(order)
        place[order] = np.arange(len(order))
        self.sent = [texts[i] for i in order.tolist()]
        self.part, self.sizes = part[example][order], self.count[example][order]
        self.same = place[same]
        self.times = np.bincount(self.same, minlength=len(order))

    def repeated(self, elsewhere: np.ndarray) -> np.ndarray:
        """Which suffixes of the block recur, given those of the sent passages that do."""
        starts = np.cumsum(self.sizes) - self.sizes
        within = np.arange(self.count.sum()) - np.repeat(self.first, self.count)
        return elsewhere[np.repeat(starts[self.same], self.count) + within] | np.repeat(
            self.times[self.same] > 1, self.count)


def below_deep_nodes(block: Block, window: int) -> np.ndarray:
    """Which suffixes share their first ``window`` words with another one."""
    deep = np.zeros(len(block.suffixes), bool)
    # Only suffixes whose hash recurs can be below a deep node: build the tree of those.
    labels = run_hashes(block.words, window)[block.suffixes]
    ordered = np.sort(labels)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return deep
    at = np.searchsorted(twice, labels)
    likely = np.flatnonzero(twice[np.minimum(at, len(twice) - 1)] == labels)
    edge = np.zeros(len(block.words) + 1, np.int64)
    np.add.at(edge, block.suffixes[likely], 1)
    np.add.at(edge, block.suffixes[likely] + window, -1)
    covered = np.cumsum(edge[:-1]) > 0
    place = (np.cumsum(covered) - 1)[block.suffixes[likely]]
    # Number the nodes at depth 1, 2, 4, ... in the order of their words.
    node, depth = np.unique(block.words[covered], return_inverse=True)[1], 1
    while depth * 2 <= window:
        node = _numbered(node[:-depth], node[depth:])
        depth *= 2
    leaf = _numbered(node[place], node[place + window - depth])
    deep[likely] = np.bincount(leaf)[leaf] > 1
    return deep


def _numbered(upper: np.ndarray, lower: np.ndarray) -> np.ndarray:
    return np.unique(upper * (int(lower.max()) + 1) + lower, return_inverse=True)[1]


def _repeats_of_part(window: int):
    def build(part: pd.DataFrame) -> pd.DataFrame:
        texts, counts = [], []
        for joined, lengths in zip(part["passages"], part["lengths"]):
            ends = np.cumsum(np.frombuffer(lengths, np.int64)).tolist()
            joined = pa.decompress(joined, ends[-1], "zstd", asbytes=True)
            texts += [joined[a:b] for a, b in zip([0, *ends], ends)]
            counts.append(len(ends))
        tree = Block(texts, window)
        deep = below_deep_nodes(tree, window)
        # Suffixes stand in the order of their passages, and so of their blocks.
        cuts = np.searchsorted(tree.text_of[tree.suffixes], np.cumsum(counts)[:-1])
        return pd.DataFrame({
            "__block": part["__block"], "part": part["part"],
            "repeated": [np.packbits(x).tobytes() for x in np.split(deep, cuts)],
        })

    return build


def _without_repeats(block: Block, repeated: np.ndarray, window: int):
    """Per text: words, removed words, and the kept words joined by one space."""
    n = len(block.starts)
    edge = np.zeros(n + 1, np.int64)
    at = block.suffixes[repeated]
    np.add.at(edge, at, 1)
    np.add.at(edge, at + window, -1)
    gone = np.cumsum(edge[:-1]) > 0
    texts = len(block.text_starts)
    words = np.bincount(block.text_of, minlength=texts)
    removed = np.bincount(block.text_of[gone], minlength=texts)
    # Keep the bytes of kept words and one separator after each.
    data, edge = block.data.copy(), np.zeros(len(block.data) + 1, np.int8)
    data[block.ends] = 32
    edge[block.starts[~gone]] += 1
    edge[block.ends[~gone] + 1] -= 1
    keep = np.cumsum(edge[:-1], dtype=np.int8) > 0
    bounds = np.append(block.text_starts, len(data))
    kept_before = np.concatenate([[0], np.cumsum(keep)])[bounds]
    flat = data[keep].tobytes()
    kept = [flat[a : max(a, b - 1)].decode("utf-8", "surrogatepass") for a, b in zip(kept_before, kept_before[1:])]
    return words, removed, kept


def remove_repeated_passages(
    docs: DataFrame, window: int = WINDOW, part_suffixes: int = PART_SUFFIXES,
    block_chars: int = BLOCK_CHARS,
) -> DataFrame:
    """``docs`` with ``n_words``, ``n_removed`` and ``kept_text``.

    A word goes if a run of ``window`` words that covers it also starts
    anywhere else, in the same text or another one.  All runs are judged on the
    input.  ``kept_text`` has the kept words joined by one space.  Null texts
    have no words and an empty ``kept_text``.  Rows are never merged: two equal
    rows are two texts.  Columns of ``docs`` with an output's name are replaced.
    """
    spark = docs.sparkSession
    docs = docs.drop("n_words", "n_removed", "kept_text")
    chars = docs.agg(F.sum(F.length("text"))).first()[0] or 0
    counts = np.zeros(1 << _BITS, np.int64)
    cells = docs.select("text").mapInPandas(_count_prefixes(window), "cell long, n long")
    for row in cells.groupBy("cell").agg(F.sum("n").alias("n")).collect():
        counts[row["cell"]] = row["n"]
    common = counts > max(COMMON * counts.mean(), part_suffixes / COMMON)
    parts = max(1, -(-int(counts.sum()) // part_suffixes))

    def send(block_rows: pd.DataFrame) -> pd.DataFrame:
        found = Passages(Block(_encoded(block_rows["text"].tolist()), window), window, parts, common)
        own, first = np.unique(found.part, return_index=True)
        groups = [found.sent[a:b] for a, b in zip(first, [*first[1:], len(found.sent)])]
        return pd.DataFrame({
            "__block": block_rows["__block"].iloc[0], "part": own,
            "passages": [pa.compress(b"".join(g), "zstd", asbytes=True) for g in groups],
            "lengths": [np.array([len(x) for x in g], np.int64).tobytes() for g in groups],
        })

    def drop(block_rows: pa.Table, nodes: pa.Table) -> pa.Table:
        block = Block(_encoded(block_rows["text"].to_pylist()), window)
        found = Passages(block, window, parts, common)
        bits = dict(zip(nodes["part"].to_pylist(), nodes["repeated"].to_pylist()))
        own, first = np.unique(found.part, return_index=True)
        sizes = np.add.reduceat(found.sizes, first) if len(own) else []
        elsewhere = [np.unpackbits(np.frombuffer(bits[p], np.uint8), count=n) for p, n in zip(own.tolist(), sizes)]
        repeated = found.repeated(np.concatenate([np.empty(0, np.uint8), *elsewhere]).astype(bool))
        words, removed, kept = _without_repeats(block, repeated, window)
        out = block_rows.drop_columns("__block")
        for name, values in (("n_words", words), ("n_removed", removed), ("kept_text", kept)):
            out = out.append_column(name, pa.array(values))
        return out

    blocks = max(1, -(-chars // block_chars))
    key = F.xxhash64("text", *[c for c in ("doc_id",) if c in docs.columns])
    dealt = docs.withColumn("__block", F.pmod(key, F.lit(blocks)))
    dealt = dealt.repartition(max(int(spark.conf.get("spark.sql.shuffle.partitions")), 1), "__block")
    nodes = (
        dealt.groupBy("__block").applyInPandas(send, "__block long, part long, passages binary, lengths binary")
        .groupBy("part").applyInPandas(_repeats_of_part(window), "__block long, part long, repeated binary")
    )
    schema = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema)
    return dealt.groupBy("__block").cogroup(nodes.groupBy("__block")).applyInArrow(
        drop, f"{schema}, n_words long, n_removed long, kept_text string")
