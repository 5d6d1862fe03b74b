"""Conversations rebuilt from messages that quote each other.

Lines that begin with ``>`` are quotes; the number of marks is the level.  A run
of lines at one level is a passage.  Passages are normalised (case and white
space do not count) and hashed.  A quoted passage is linked to the latest
earlier message that wrote it as its own words, so a greeting that thousands of
messages share leads to the nearest one.  A message replies to the source of its
least deeply nested linked quote, the latest one if there are several.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator
from itertools import groupby

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shiftlens.llm.components import connected_components
from shiftlens.llm.stored import write_aside
from shiftlens.operators.ranking import number_within_groups

_MARKS = re.compile(r"(?:\s*>)+ ?")


def passages(text: str | None) -> list[tuple[int, str]]:
    """Level and lines of each passage; level 0 is the message's own words."""
    lines = []
    for line in (text or "").splitlines():
        marks = _MARKS.match(line)
        lines.append((marks[0].count(">"), line[marks.end() :]) if marks else (0, line))
    runs = [(level, "\n".join(x for _, x in run).strip()) for level, run in groupby(lines, lambda x: x[0])]
    return [(level, words) for level, words in runs if words]


def passage_key(words: str) -> int:
    """A 64-bit hash of a passage without case and white space."""
    plain = "".join(words.lower().split()).encode("utf-8", "surrogatepass")
    return int.from_bytes(hashlib.blake2b(plain, digest_size=8).digest(), "little", signed=True)


def _parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        rows = [
            (message_id, level, passage_key(words))
            for message_id, text in zip(batch["message_id"], batch["text"]) for level, words in passages(text)
        ]
        yield pd.DataFrame(rows, columns=["message_id", "level", "passage"])


def _latest_source(found: DataFrame) -> DataFrame:
    """Each quoted passage with the latest earlier message whose own words it is.

    Passages lie in range partitions by (passage, message), so that even one
    that a third of all messages share is spread out.  What a partition's first
    passage had as its latest source before is carried over from the partitions
    in front; that takes one row for each partition.
    """
    order = ["passage", "message_id", F.desc("level")]
    laid = write_aside(found.repartitionByRange(*order).withColumn("part", F.spark_partition_id()))
    own = F.when(F.col("level") == 0, F.col("message_id"))
    ends = laid.groupBy("part").agg(
        F.min("passage").alias("first"), F.max("passage").alias("last"),
        F.max(F.struct("passage", own.alias("source"))).alias("top")).orderBy("part").collect()
    carried, held = [], (None, None)
    for row in ends:
        carried.append((row["part"], row["first"], held[1] if held[0] == row["first"] else None))
        source = row["top"]["source"]
        if source is None and row["last"] == held[0] and row["first"] == row["last"]:
            source = held[1]
        held = (row["last"], source)
    carried = F.broadcast(laid.sparkSession.createDataFrame(carried, "part int, passage long, carried long"))
    before = Window.partitionBy("part", "passage").orderBy("message_id").rangeBetween(Window.unboundedPreceding, -1)
    return (
        laid.withColumn("source", F.max(own).over(before)).where("level > 0")
        .join(carried, ["part", "passage"], "left")
        .select("message_id", "level", F.coalesce("source", "carried").alias("source")).where("source is not null")
    )


def _own_words(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    for batch in batches:
        body = ["\n".join(words for level, words in passages(t) if level == 0) for t in batch["text"]]
        yield pd.DataFrame({"message_id": batch["message_id"], "body": body})


def build_conversations(messages: DataFrame) -> DataFrame:
    """``conversation_id``, ``turn``, ``message_id``, ``reply_to`` and ``body`` without quotes.

    ``messages`` has ``message_id``, in order of sending, and ``text``.  A
    conversation bears the id of its first message; turns count from 0 and no
    reply comes before what it replies to.  Messages without a linked quote
    begin conversations.  A null text is empty.  Rows without a message_id
    take no part, and of several rows with one id the least text counts.
    """
    messages = write_aside(
        messages.select(F.col("message_id").cast("long"), "text").where("message_id is not null")
        .groupBy("message_id").agg(F.min("text").alias("text")))
    found = messages.mapInPandas(_parse, "message_id long, level int, passage long")
    replies = write_aside(
        _latest_source(found).groupBy("message_id")
        .agg(F.max(F.struct(-F.col("level"), "source")).alias("best"))
        .select("message_id", F.col("best.source").alias("reply_to")))
    roots = connected_components(replies.select(F.col("message_id").alias("a"), F.col("reply_to").alias("b")))
    rows = (
        messages.mapInPandas(_own_words, "message_id long, body string")
        .join(replies, "message_id", "left")
        .join(roots.withColumnRenamed("node", "message_id"), "message_id", "left")
        .withColumn("conversation_id", F.coalesce("component", "message_id"))
    )
    return number_within_groups(rows, ["conversation_id"], [F.col("message_id").asc()], "turn").select(
        "conversation_id", "turn", "message_id", "reply_to", "body")
