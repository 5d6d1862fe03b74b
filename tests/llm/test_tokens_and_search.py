"""Fingerprints, byte-level BPE, token attribution, training order, neighbours and quotes."""

import hashlib
import os
import random

import numpy as np
import pytest

from shiftlens.llm import (
    byte_bpe,
    learned_partitions,
    quotation_threads,
    spot_signatures,
    token_attribution,
    training_order,
)
from shiftlens.llm.components import connected_components
from shiftlens.llm.queries import tokenizer_file
from shiftlens.llm.rank_files import fast_encoder

# Texts made up for these tests.
ODD = [
    None, "", " ", "...", "a  b \n\n c ", "\x0b\x1c x", "don't 12,345!?", "the the of", "é ü ñ  日本語 🎉🎉",
    "x" * 3000, "=-" * 40, "<|endoftext|> The end", "word", "word", " lead", "tail ", "zero\0byte here",
]
SCHEMA = "doc_id long, text string, n_tokens string, part string, block string"


def ranks():
    return tokenizer_file("byte_bpe_50k.tiktoken")


def docs(spark, texts):
    return spark.createDataFrame([(k, t, "x", "y", "z") for k, t in enumerate(texts)], SCHEMA)


def sha(data):
    return hashlib.sha256(data).hexdigest()


# --- fingerprints ------------------------------------------------------------

@pytest.mark.parametrize("block_chars", [10, 1000, 16_000_000])
def test_each_text_is_compared_with_an_edit_and_the_next(spark, block_chars):
    found = spot_signatures.fingerprint_edits(docs(spark, ODD), block_chars).orderBy("doc_id").collect()
    texts = [t or "" for t in ODD]
    assert len(found) == len(texts)
    for k, row in enumerate(found):
        following = texts[(k + 1) % len(texts)]
        cut = len(texts[k]) // 4
        edited = texts[k][: len(texts[k]) - cut] + following[:cut]
        own, other, after = map(spot_signatures.signatures, (texts[k], edited, following))
        assert (row["n_chars"], row["edited_sha256"]) == (len(texts[k]), sha(edited.encode()))
        assert (row["fingerprint"], row["edited_fingerprint"]) == (spot_signatures.as_text(own), spot_signatures.as_text(other))
        plain = lambda a, b: len(set(a) & set(b)) / len(set(a) | set(b)) if len(a) or len(b) else 1.0
        assert row["near_edited"] == pytest.approx(plain(own, other))
        assert row["near_next"] == pytest.approx(plain(own, after))


def test_fingerprints_of_repeated_and_missing_ids(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "c"), (None, None), (5, "the cat sat")]
    found = spot_signatures.fingerprint_edits(spark.createDataFrame(rows, "doc_id long, text string"), 3).collect()
    assert sorted((r["doc_id"] or 0, r["n_chars"]) for r in found) == [(0, 0), (0, 1), (1, 3), (1, 3), (5, 11)]
    empty = docs(spark, ["a"]).where("false")
    assert spot_signatures.fingerprint_edits(empty).count() == 0


def test_pruned_likeness():
    a, b = np.arange(10, dtype=np.uint32), np.arange(8, dtype=np.uint32)
    assert spot_signatures.likeness(a, b) == 0.8 == spot_signatures.likeness(a, b, 0.8)
    assert spot_signatures.likeness(a, b, 0.9) == 0
    for n in range(1, 200):
        for m in range(n, int(n / 0.8) + 1):
            assert spot_signatures.length_partition(m, 0.8) - spot_signatures.length_partition(n, 0.8) in (0, 1)


# --- byte-level BPE ----------------------------------------------------------

def test_encoding_matches_the_library_and_decodes_to_the_text(spark):
    rng = random.Random(3)
    marks = " \n\t'.,é日a1bTs  "
    texts = ODD + ["".join(rng.choice(marks) for _ in range(rng.randrange(60))) for _ in range(300)]
    plain = fast_encoder(ranks())
    for row in byte_bpe.encode_and_decode(docs(spark, texts), ranks()).collect():
        text = texts[row["doc_id"]] or ""
        ids = plain.encode_ordinary(text)
        assert (row["n_tokens"], row["ids"]) == (len(ids), " ".join(map(str, ids))), repr(text)
        assert (row["ids_sha256"], row["decoded_sha256"]) == (sha(row["ids"].encode()), sha(text.encode()))


def test_words_longer_than_one_query_reaches():
    letters = "".join(random.Random(4).choice("abcdefghijklmnopqrstuvwxyz") for _ in range(3000))
    (ids, decoded), = byte_bpe.QueryEncoder(ranks())([letters])
    assert ids.decode() == " ".join(map(str, fast_encoder(ranks()).encode_ordinary(letters)))
    assert decoded.decode() == letters


# --- token attribution -------------------------------------------------------

def test_lines_share_out_all_tokens(spark):
    texts = [*ODD, "one\ntwo\n\n\n three", "日本\n🎉"]
    found = {}
    for row in token_attribution.count_section_tokens(docs(spark, texts), ranks()).orderBy("doc_id", "section").collect():
        found.setdefault(row["doc_id"], []).append(row)
    for k, text in enumerate(texts):
        text = text or ""
        assert sum(r["n_tokens"] for r in found[k]) == len(fast_encoder(ranks()).encode_ordinary(text))
        assert "".join(text[r["start"] : r["end"]] for r in found[k]) == text
        assert all("\n" not in text[r["start"] : r["end"] - 1] for r in found[k])


@pytest.mark.parametrize("rule, wanted", [("first", [2, 1]), ("most", [1, 2])])
def test_tokens_that_cross_a_boundary(rule, wanted):
    lengths, spans = np.array([2, 4, 1, 3]), np.array([[0, 3], [3, 7]])
    assert token_attribution.count_by_span(lengths, spans, rule).tolist() == wanted


def test_given_sections(spark):
    rows = [(1, "The cat sat on the mat", [(4, 7), (15, 22)]), (2, "none", None), (3, None, [(0, 0)])]
    table = spark.createDataFrame(rows, "doc_id long, text string, parts array<struct<start:long,end:long>>")
    found = token_attribution.count_section_tokens(table, ranks(), sections="parts").collect()
    assert sorted((r["doc_id"], r["section"], r["n_tokens"]) for r in found) == [(1, 0, 1), (1, 1, 2), (3, 0, 0)]


# --- training order ----------------------------------------------------------

@pytest.mark.parametrize("n", [1, 2, 3, 5, 64, 1000, 4097])
def test_every_slot_is_used_once(n):
    slots = training_order.permute(np.arange(n), n, 9)
    assert sorted(slots.tolist()) == list(range(n))
    if n >= 64:
        assert slots.tolist() != training_order.permute(np.arange(n), n, 10).tolist()
        assert abs(np.corrcoef(np.arange(n), slots)[0, 1]) < 0.4


def test_shards_hold_all_tokens_and_resume_anywhere(spark):
    texts = ODD * 9
    sequences = training_order.cut_sequences(docs(spark, texts).repartition(3), ranks(), 50256, 16)
    shards = training_order.write_order(sequences, 5, 7).cache()
    rows = shards.orderBy("shard").collect()
    n = sum(r["n_sequences"] for r in rows)
    assert [r["first_slot"] for r in rows] == list(range(0, n, 7))
    assert all(len(r["data"]) == r["n_sequences"] * 32 and r["stride"] == 32 for r in rows)
    expected = [i for t in texts for i in [*fast_encoder(ranks()).encode_ordinary(t or ""), 50256]]
    assert sum(r["n_tokens"] for r in rows) == len(expected)
    found = np.frombuffer(b"".join(r["data"] for r in rows), "<u2")
    real = lambda ids: sorted(i for i in ids if i != 50256)
    assert real(found.tolist()) == real(expected)
    late = training_order.read_order(shards, 10).orderBy("slot").collect()
    assert [r["slot"] for r in late] == list(range(10, n))
    assert b"".join(r["tokens"] for r in late) == found[160:].tobytes()
    none = training_order.write_order(training_order.cut_sequences(docs(spark, ["a"]).where("false"), ranks(), 50256), 5)
    assert none.count() == 0


# --- neighbours --------------------------------------------------------------

def test_neighbours_against_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = np.concatenate([rng.normal(size=(900, 12)) + 4 * rng.normal(size=(1, 12)) for _ in range(3)])
    vectors[100:400] = vectors[100]
    rows = [(k, [float(x) for x in v], 0) for k, v in enumerate(vectors)]
    rows += [(9001, None, 0), (9002, [0.0] * 12, 0), (9003, [float("nan")] * 12, 0), (9100, [None] * 12, 0), (9200, [1.0], 0), (None, rows[0][1], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, score int")
    found = {}
    for r in learned_partitions.nearest_neighbours(table, table.where("vec_id % 100 = 0"), block_rows=150).orderBy("query_id", "rank").collect():
        found.setdefault(r["query_id"], []).append((r["rank"], r["vec_id"], r["score"]))
    assert sorted(found) == list(range(0, len(vectors), 100))
    hits = 0
    for q, near in found.items():
        away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
        away[q] = np.inf
        best = np.lexsort((np.arange(len(away)), away))[:10]
        hits += len({v for _, v, _ in near} & set(best.tolist()))
        assert [r for r, _, _ in near] == list(range(1, 11))
        assert all(score == away[v] for _, v, score in near)
        assert [(s, v) for _, v, s in near] == sorted((s, v) for _, v, s in near)
    assert hits >= 0.9 * 10 * len(found)
    assert [v for _, v, _ in found[200]] == list(range(100, 110))


def test_few_or_no_vectors(spark):
    table = spark.createDataFrame([(0, [1.0, 0.0]), (1, [0.0, 1.0]), (2, [1.0, 0.5])], "vec_id long, embedding array<float>")
    found = learned_partitions.nearest_neighbours(table, table.where("vec_id = 0")).collect()
    assert [(r["rank"], r["vec_id"]) for r in sorted(found)] == [(1, 2), (2, 1)]
    assert learned_partitions.nearest_neighbours(table.where("false"), table.where("false")).count() == 0


def test_small_partitions_and_long_vectors(spark):
    """All ten neighbours are found where partitions are tiny, and the nearest
    ones where rounding is far larger than the distances."""
    rng = np.random.default_rng(3)
    clusters = np.repeat(rng.normal(size=(30, 6)) * 50, 7, axis=0) + rng.normal(size=(210, 6))
    for vectors, exact in ((clusters, False), (1e6 + rng.normal(size=(60, 6)) / 100, True)):
        table = spark.createDataFrame([(k, v.tolist()) for k, v in enumerate(vectors)], "vec_id long, embedding array<double>")
        found = {}
        for r in learned_partitions.nearest_neighbours(table, table).orderBy("query_id", "rank").collect():
            found.setdefault(r["query_id"], []).append(r["vec_id"])
        assert sorted(found) == list(range(len(vectors)))
        assert {len(near) for near in found.values()} == {10}
        for q, near in found.items() if exact else ():
            away = np.sqrt(((vectors - vectors[q]) ** 2).sum(axis=1))
            away[q] = np.inf
            assert near == np.lexsort((np.arange(len(away)), away))[:10].tolist()


def test_a_larger_table_is_searched_in_smaller_shares():
    rng = np.random.default_rng(4)
    vectors = np.repeat(rng.normal(size=(200, 8)) * 9, 20, axis=0) + rng.normal(size=(4000, 8))
    shares = []
    for rows in (10_000, 5_000_000):
        parts = learned_partitions.partitions_for(rows)
        shares.append(learned_partitions.Router(vectors, parts).visits / parts)
    assert shares[1] < shares[0] / 2


def test_partitions_of_a_graph_are_balanced():
    vectors = np.random.default_rng(2).normal(size=(400, 4))
    graph = learned_partitions.exact_neighbours(vectors, vectors, 5, skip_self=True)
    part = learned_partitions.balanced_partition(graph, 8)
    assert np.bincount(part).max() <= 50
    assert (part[graph] == part[:, None]).mean() > 0.4


# --- quotes and links --------------------------------------------------------

def test_conversations_follow_quotes(spark):
    # Invented messages.
    rows = [
        (1, "Hello"), (2, "Hello"), (3, "> hello\nFirst answer"), (4, "Unrelated\n> never written"),
        (5, ">> Hello\n> First  answer\nSecond answer"), (6, "> Hello\nOther branch"), (7, None), (7, None),
        (8, "> > Hello\n> lost\nThird"), (9, "> later"), (10, "later"), (None, "x"),
    ]
    table = spark.createDataFrame(rows, "message_id long, text string")
    for partitions in ("1", "8"):
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        found = {r["message_id"]: r for r in quotation_threads.build_conversations(table).collect()}
        assert {k: r["reply_to"] for k, r in found.items()} == {
            1: None, 2: None, 3: 2, 4: None, 5: 3, 6: 2, 7: None, 8: 2, 9: None, 10: None}
        assert {k: (r["conversation_id"], r["turn"]) for k, r in found.items() if k in (2, 3, 5, 6, 8, 10)} == {
            2: (2, 0), 3: (2, 1), 5: (2, 2), 6: (2, 3), 8: (2, 4), 10: (10, 0)}
        assert found[5]["body"] == "Second answer" and found[7]["body"] == "" == found[9]["body"]
    assert quotation_threads.build_conversations(table.where("false")).count() == 0


def test_a_common_greeting_leads_to_the_nearest_message(spark):
    rows = [(2 * k, "Good day") for k in range(300)] + [(2 * k + 1, f"> Good day\nanswer {k}") for k in range(300)]
    found = quotation_threads.build_conversations(spark.createDataFrame(rows, "message_id long, text string")).collect()
    assert {r["message_id"]: r["reply_to"] for r in found} == {k: k - 1 if k % 2 else None for k in range(600)}


def test_components_against_a_plain_search(spark):
    rng = random.Random(8)
    links = [(rng.randrange(300), rng.randrange(300)) for _ in range(170)] + [(k, k + 1) for k in range(400, 460)] + [(999, 999)]
    label = {x: x for pair in links for x in pair}
    for _ in label:
        for a, b in links:
            label[a] = label[b] = min(label[a], label[b])
    found = connected_components(spark.createDataFrame(links, "a long, b long")).collect()
    linked = {x for a, b in links if a != b for x in (a, b)}
    assert {r["node"]: r["component"] for r in found} == {x: label[x] for x in linked}
    assert len(found) == len(linked)
