"""Byte-level BPE encoding and decoding as recursive queries.

Each partition of texts is encoded by queries of an embedded DuckDB.  The bytes
of all new words are rows of (word, position, token).  A step joins neighbouring
tokens with the table of merges and contracts each word's pair of least rank,
leftmost first; the recursion ends when no pair can merge.  An ordered
aggregation turns the rows into ids, and another one looks the ids up and joins
their bytes again.

Words recur far more often than new ones appear, so results are remembered, up
to a fixed number of words.  Beyond it, those that were not seen again for longest go.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shiftlens.llm.rank_files import SPLIT_PATTERN, read_ranks

REMEMBERED_WORDS = 1_200_000
_WORDS_A_QUERY = 50_000
_STEPS_A_QUERY = 100

#: One row for each token that is left after at most ``_STEPS_A_QUERY`` steps.
#: ``best`` is the least merge of a word, which is also the id of its result.  Places
#: count all tokens of all words.  In a run of overlapping pairs every second one is
#: taken, from the left.
MERGE_SQL = f"""
with recursive steps as (
  select word, pos, id, 0 as step from symbols
  union all (
    with pairs as materialized (
      select s.*, m.id as merged
      from (
        select *, row_number() over w as place, case when lead(word) over w = word then lead(id) over w end as after
        from steps where step < {_STEPS_A_QUERY} window w as (order by word << 32 | pos)
      ) s left join merges m on m.pair = (s.id << 32 | s.after)
    ), unfinished as (
      select word, min(merged) as best from pairs group by word having best is not null
    ), found as (
      select place, best, place - row_number() over (order by place) as run
      from pairs join unfinished using (word) where merged = best
    ), taken as materialized (
      select place, best from found qualify row_number() over (partition by run order by place) % 2 = 1
    )
    select word, pos, coalesce(best, id), step + 1
    from pairs semi join unfinished using (word) left join taken using (place)
    where place not in (select place + 1 from taken)
  )
)
select word, pos, id, step from steps
semi join (select word, max(step) as step from steps group by word) last using (word, step)
"""

DECODE_SQL = """
select word, string_agg(id::varchar, ' ' order by pos) as ids, string_agg(v.bytes, '' order by pos) as bytes
from tokens join vocabulary v using (id) group by word
"""


class QueryEncoder:
    def __init__(self, ranks: bytes):
        import duckdb
        import regex

        self.split = regex.compile(SPLIT_PATTERN).findall
        self.chunks = regex.compile(r"\s+\S*|\S+").findall
        self.uneven = re.compile(r" (?:\s|$)|\0").search
        vocabulary = read_ranks(ranks)
        self.byte_ids = np.array([vocabulary[bytes([b])] for b in range(256)])
        merges = [
            (vocabulary[t[:i]] << 32 | vocabulary[t[i:]], n)
            for t, n in vocabulary.items() for i in range(1, len(t)) if t[:i] in vocabulary and t[i:] in vocabulary
        ]
        self.db = duckdb.connect(config={"threads": 1})
        self._store("merges", pair=[m[0] for m in merges], id=[m[1] for m in merges])
        self._store("vocabulary", id=list(vocabulary.values()), bytes=[t.hex() for t in vocabulary])
        self.known: dict[str, tuple[bytes, bytes]] = {}
        self.before: dict[str, tuple[bytes, bytes]] = {}

    def _store(self, table: str, **columns) -> None:
        self.db.register("incoming", pa.table(columns))
        self.db.execute(f"create or replace table {table} as select * from incoming")
        self.db.unregister("incoming")

    def _encode_words(self, words: list[str]) -> None:
        encoded = [w.encode("utf-8", "surrogatepass") for w in words]
        sizes = np.array([len(w) for w in encoded])
        word = np.repeat(np.arange(len(words)), sizes)
        data = np.frombuffer(b"".join(encoded), np.uint8)
        self._store("symbols", word=word, pos=np.arange(len(data)) - (np.cumsum(sizes) - sizes)[word],
                    id=self.byte_ids[data])
        self.db.execute("create or replace table tokens as select word, pos, id from symbols where false")
        left = True
        while left:
            self.db.execute(f"create or replace table merged as {MERGE_SQL}")
            self.db.execute(f"insert into tokens select word, pos, id from merged where step < {_STEPS_A_QUERY}")
            self.db.execute(
                f"create or replace table symbols as select word, pos, id from merged where step = {_STEPS_A_QUERY}")
            left = self.db.execute("select count(*) from symbols").fetchall()[0][0]
        for k, ids, found in self.db.execute(DECODE_SQL).fetchall():
            self.known[words[k]] = ids.encode(), bytes.fromhex(found)

    def _learn(self, chunks: list[str]) -> None:
        """Encode and decode new chunks; each one is split into words first."""
        parts = {c: self.split(c) for c in chunks}
        new = {w for words in parts.values() for w in words if w not in self.known}
        again = new & self.before.keys()
        self.known.update((w, self.before[w]) for w in again)
        new = list(new - again)
        for at in range(0, len(new), _WORDS_A_QUERY):
            self._encode_words(new[at : at + _WORDS_A_QUERY])
        for chunk, words in parts.items():
            if len(words) > 1:
                found = [self.known[w] for w in words]
                self.known[chunk] = b" ".join([f[0] for f in found]), b"".join([f[1] for f in found])

    def _cut(self, text: str) -> list[str]:
        """Cut before white space that follows other marks.  No split of the
        pattern reaches across such a place."""
        if self.uneven(text):
            return self.chunks(text)
        chunks = text.replace(" ", "\0 ").split("\0")
        return chunks if chunks[0] else chunks[1:]

    def __call__(self, texts: list[str]) -> Iterator[tuple[bytes, bytes]]:
        """For each text its ids, joined by spaces, and the bytes they decode to."""
        if len(self.known) > REMEMBERED_WORDS // 2:
            self.before, self.known = self.known, {}
        cut = [self._cut(t) for t in texts]
        new = {c for chunks in cut for c in chunks if c not in self.known}
        again = new & self.before.keys()
        self.known.update((c, self.before[c]) for c in again)
        self._learn(list(new - again))
        for chunks in cut:
            found = [self.known[c] for c in chunks]
            yield b" ".join([f[0] for f in found]), b"".join([f[1] for f in found])


@lru_cache(maxsize=1)
def query_encoder(ranks: bytes) -> QueryEncoder:
    return QueryEncoder(ranks)


def encode_and_decode(docs: DataFrame, ranks: bytes) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``ids`` (decimal, joined by spaces), ``ids_sha256``,
    and the digest of the bytes that the ids decode to.

    ``ranks`` is the content of a rank file.  A null text counts as empty and
    has no tokens.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = query_encoder(ranks)
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                rows = [
                    (ids.count(b" ") + 1 if ids else 0, ids.decode(), hashlib.sha256(ids).hexdigest(),
                     hashlib.sha256(decoded).hexdigest())
                    for ids, decoded in encode([t or "" for t in part["text"]])
                ]
                out = pd.DataFrame(rows, columns=["n_tokens", "ids", "ids_sha256", "decoded_sha256"])
                out.insert(0, "doc_id", part["doc_id"].to_numpy())
                yield out

    return docs.select(F.col("doc_id").cast("long"), "text").mapInPandas(
        run, "doc_id long, n_tokens long, ids string, ids_sha256 string, decoded_sha256 string")
