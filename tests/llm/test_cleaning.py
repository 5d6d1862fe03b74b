"""Language profiles, near-duplicates, repeated passages and packing."""

import os
import random
import re
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from shiftlens.llm import best_fit_packing, language_profiles, order_minhash, suffix_trees
from shiftlens.llm.queries import languages, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, n_words string"


def small_dir():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


def words(seed, n, vocabulary=4000):
    # Invented words.
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(n)]


def docs(spark, texts):
    return spark.createDataFrame([(k, t, None, "x") for k, t in enumerate(texts)], SCHEMA)


ODD = [None, "", " \n\t ", "...", "one", "one", "a b c d", "é ü ñ\x0bx", "x" * 5000]


# --- languages ---------------------------------------------------------------

def test_held_out_accuracy(spark):
    found = languages(spark, small_dir()).where("held_out")
    truth = spark.read.parquet(small_dir() + "/documents.parquet").select("doc_id", "lang")
    right = found.join(truth, "doc_id").agg(F.avg((F.col("lang") == F.col("lang_pred")).cast("int"))).first()[0]
    assert right > 0.95


def test_language_of_odd_texts(spark):
    labelled = spark.createDataFrame([("aa", "ab ab ac"), ("bb", "xy xy xz"), (None, "q"), ("cc", None)], "lang string, text string")
    profiles = language_profiles.learn_profiles(labelled)
    assert sorted(profiles) == ["aa", "bb"]
    out = language_profiles.identify_languages(docs(spark, [*ODD, "ab", "XY!"]), profiles).collect()
    assert [r["lang_pred"] for r in out[:4]] == ["und"] * 4
    assert [r["lang_pred"] for r in out[-2:]] == ["aa", "bb"]
    assert all(0 <= r["score"] <= 1 for r in out)
    none = language_profiles.identify_languages(docs(spark, ["ab"]), {}).first()
    assert (none["lang_pred"], none["score"]) == ("und", 0.0)


def test_profile_counts_match_a_plain_count(spark):
    texts = ["Ab ba, ab!", "b1a ab"]
    plain = Counter()
    for text in texts:
        joined = f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "
        for n in (1, 2, 3):
            grams = [joined[i : i + n] for i in range(len(joined) - n + 1)]
            plain.update(g for g in grams if g != " " and not (n == 3 and g[1] == " "))
    code = lambda g: int("".join(f"{ord(c):021b}" for c in g), 2)
    ranked = sorted(plain, key=lambda g: (-plain[g], code(g)))
    labelled = spark.createDataFrame([("aa", t) for t in texts], "lang string, text string")
    assert language_profiles.learn_profiles(labelled, 5)["aa"] == [code(g) for g in ranked[:5]]


# --- near-duplicates ---------------------------------------------------------

def classes(spark, texts):
    return {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicates(docs(spark, texts)).collect()}


def test_copies_and_near_copies_share_a_class(spark):
    base, other = words(1, 300), words(2, 300)
    edited = [*base]
    for k in (20, 90, 200):
        edited[k] = "changed"
    moved = base[150:] + base[:150]
    chained = [[*base]]
    for k in range(12):  # each copy differs a little from the one before
        chained.append([*chained[-1]])
        for j in range(k * 24, k * 24 + 24, 12):
            chained[-1][j] = f"new{j}"
    texts = [" ".join(x) for x in (base, other, edited, base, ["Extra"] + base, moved, *chained)]
    found = classes(spark, texts + ODD)
    assert {found[k] for k in (0, 2, 3, 4, *range(6, 19))} == {0}
    assert found[1] == 1 and found[5] == 5
    odd = [found[19 + k] for k in range(len(ODD))]
    assert odd[4] == odd[5] and len(set(odd)) == len(ODD) - 1


def test_unrelated_texts_and_exact_copies_only(spark):
    texts = [" ".join(words(k, 50)) for k in range(40, 46)]
    assert classes(spark, texts) == {k: k for k in range(6)}
    assert classes(spark, texts + texts[:3]) == {k: k % 6 for k in range(9)}


def test_short_texts_of_different_length_share_a_class(spark):
    texts = []
    for n in range(5, 12):
        text = words(n, n, 10**9)
        texts += [" ".join(text), " ".join([*text, "more"])]
    eight = words(50, 8, 10**9)
    texts += [" ".join(eight), " ".join([*eight, "two", "more"]), " ".join([*words(51, 7, 10**9), "more"])]
    found = classes(spark, texts)
    assert found == {k: k - k % 2 for k in range(len(texts))}


def test_classes_hold_every_similar_pair(spark):
    table = spark.read.parquet(small_dir() + "/documents.parquet").toPandas()
    found = {r["doc_id"]: r["class_id"] for r in order_minhash.near_duplicates(
        spark.read.parquet(small_dir() + "/documents.parquet")).collect()}
    assert len(found) == len(table)
    runs = {}
    for doc_id, text in zip(table["doc_id"], table["text"]):
        w = re.findall(r"\w+", text.lower())
        runs[doc_id] = {tuple(w[i : i + 5]) for i in range(max(1, len(w) - 4))}
    for a in runs:
        for b in runs:
            if a < b:
                share = len(runs[a] & runs[b]) / len(runs[a] | runs[b])
                if share >= 0.8:
                    assert found[a] == found[b], (a, b, share)
                elif share < 0.05 and found[a] == found[b]:
                    pytest.fail(f"{a} and {b} have nothing in common")


def test_words_in_runs_of_other_components(spark):
    common = words(60, 30)
    texts = [common + words(k, 20 + k) for k in range(61, 91)] + [words(91, 40)] * 2
    hashed = [order_minhash.text_words(" ".join(t)) for t in texts]
    rows = [(k, min(k, 30), h.tobytes()) for k, h in enumerate(hashed)]
    table = spark.createDataFrame(rows, "id long, component long, hashed binary")
    for shares in (1, 4):
        found = order_minhash._matching(table.drop("hashed"), table.drop("component"), shares).collect()
        assert {r["id"]: r["matching"] for r in found} == {k: 30 * (k < 30) for k in range(32)}
    block = table.toPandas().assign(block=0)
    sent = order_minhash._deal_runs(4)(block)
    assert len(sent) == 4
    assert sum(map(len, sent["runs"])) == 8 * len({r for h in hashed for r in order_minhash.labelled_runs(h).tolist()})


def test_alignment_keeps_order_and_stays_in_its_band():
    text = words(3, 200)
    a = order_minhash.text_words(" ".join(text))
    swapped = order_minhash.text_words(" ".join(text[100:] + text[:100]))
    edited = order_minhash.text_words(" ".join("new" if k % 20 == 19 else x for k, x in enumerate(text)))
    assert order_minhash.aligned_share(a, a) == 1
    assert order_minhash.aligned_share(a, edited) == 1 - 10 / 200
    assert order_minhash.aligned_share(a, a[30:]) == 170 / 200 == order_minhash.aligned_share(a[30:], a)
    assert order_minhash.aligned_share(a, swapped) == 0.5
    assert order_minhash.aligned_share(a, swapped, 0.8) == 0
    repeated = order_minhash.labelled_runs(order_minhash.text_words("a b c d e " * 50))
    assert len(set(repeated.tolist())) == len(repeated)


# --- repeated passages -------------------------------------------------------

def plain_removal(texts, window):
    split = [re.findall(r"[^\x20\x09-\x0D]+", t or "") for t in texts]
    seen = Counter(tuple(w[i : i + window]) for w in split for i in range(len(w) - window + 1))
    out = []
    for w in split:
        gone = set()
        for i in range(len(w) - window + 1):
            if seen[tuple(w[i : i + window])] > 1:
                gone.update(range(i, i + window))
        out.append((len(w), len(gone), " ".join(x for i, x in enumerate(w) if i not in gone)))
    return out


@pytest.mark.parametrize("part, block", [(2_000_000, 4_000_000), (30, 900)])
def test_removal_matches_a_plain_search(spark, part, block):
    shared = words(7, 12)
    texts = [" ".join(words(k, 60, 6 if k % 3 else 500) + shared * (k % 2) + words(k + 99, 20)) for k in range(40)]
    texts += [texts[0], texts[0] + " ", *ODD, "a " * 50]
    found = suffix_trees.remove_repeated_passages(docs(spark, texts), 6, part, block).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept_text"]) for r in found] == plain_removal(texts, 6)


def test_passages_do_not_depend_on_the_order_of_rows():
    texts = [" ".join(words(k % 7, 60, 30)).encode() for k in range(20)]
    common = np.zeros(1 << 15, bool)
    one, other = (suffix_trees.Passages(suffix_trees.Block(t, 6), 6, 3, common) for t in (texts, texts[::-1]))
    assert len(one.sent) > 20
    assert one.sent == other.sent
    assert one.part.tolist() == other.part.tolist()


def test_removal_on_documents(spark):
    table = spark.read.parquet(small_dir() + "/documents.parquet")
    found = suffix_trees.remove_repeated_passages(table).orderBy("doc_id").collect()
    assert [(r["n_words"], r["n_removed"], r["kept_text"]) for r in found] == plain_removal([r["text"] for r in found], 35)


def test_removal_from_an_empty_table(spark):
    assert suffix_trees.remove_repeated_passages(docs(spark, ["a"]).where("false")).count() == 0


# --- packing -----------------------------------------------------------------

def test_pieces_hold_all_tokens_and_fill_sequences(spark):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    texts = [*ODD, "<|endoftext|> ΣΑΣ it's we'll", *[" ".join(words(k, k * 9)) for k in range(60)]]
    pieces = best_fit_packing.cut_documents(docs(spark, texts), tokenizer_file("word_bpe_49k.json"), size=256)
    packed = best_fit_packing.pack_pieces(pieces, size=256).collect()
    tokenizer.encode_special_tokens = True
    for k, text in enumerate(texts):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 1], "<u4")
        own = sorted((r for r in packed if r["doc_id"] == k), key=lambda r: r["piece"])
        assert [(r["start"], r["length"], r["ids_crc32"]) for r in own] == [
            (i, len(ids[i : i + 256]), zlib.crc32(ids[i : i + 256].tobytes())) for i in range(0, len(ids), 256)]
    sequences = {}
    for r in packed:
        sequences.setdefault(r["sequence_id"], []).append((r["offset"], r["length"]))
    for spans in sequences.values():
        end = 0
        for offset, length in sorted(spans):
            assert offset == end
            end += length
        assert end <= 256
    assert len(sequences) <= 1.02 * sum(r["length"] for r in packed) / 256 + 1


def test_sequences_fill_up_when_few_of_them_are_open(spark):
    pieces = spark.range(8000).select(
        F.col("id").alias("doc_id"), F.lit(0).alias("piece"), (1 + F.pmod(F.xxhash64("id", F.lit(5)), F.lit(200))).alias("length"))
    packed = best_fit_packing.pack_pieces(pieces, size=256, open_sequences=64, group_pieces=4000)
    used = packed.groupBy("sequence_id").agg(F.sum("length").alias("used"), F.max(F.col("offset") + F.col("length")).alias("end"))
    n, total, longest = used.where("used = end").agg(F.count("*"), F.sum("used"), F.max("used")).first()
    assert total == pieces.agg(F.sum("length")).first()[0] and longest <= 256
    assert n <= 1.03 * total / 256


def test_the_fullest_sequence_closes_first():
    bins = best_fit_packing.OpenSequences(10, 2)
    assert [bins.place(n) for n in (6, 7, 8, 4, 3)] == [(0, 0), (1, 0), (2, 0), (0, 6), (3, 0)]


def test_only_letters_make_a_language():
    assert [len(language_profiles.ngrams(t)) for t in ("½ ² ① Ⅷ 12 ٣ _", "", None)] == [0, 0, 0]
    assert all(len(language_profiles.ngrams(t)) for t in ("a", "é½", "日", "ʰ"))


def test_distance_matches_a_plain_count_of_places():
    """Made-up languages of few letters; some texts have fewer n-grams than a profile."""
    rng, size = random.Random(4), 30
    text = lambda letters, n: "".join(rng.choice(letters) for _ in range(n))
    ranked = lambda t: language_profiles._ranked(t, size).tolist()
    profiles = {name: ranked(text(letters, 900)) for name, letters in (("x", "aab c"), ("y", "bcc a"), ("z", "abcd "))}
    match = language_profiles.ProfileMatcher(profiles, size)
    for n in [1, 2, 5, 40, 300] * 8:
        sample = "a" + text("abcde ", n)
        own = ranked(sample)
        away = {lang: sum(abs(k - p.index(g)) if g in p else size for k, g in enumerate(own)) for lang, p in profiles.items()}
        lang, score = match(sample)
        assert away[lang] == min(away.values()) and score == pytest.approx(1 - away[lang] / (size * len(own)))
