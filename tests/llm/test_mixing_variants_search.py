"""Source mixing, spelling variants and lexical search against plain versions."""

import random
import re
from collections import Counter, defaultdict
from math import floor, log

import pytest

from shiftlens.llm import lexical_search, source_mixing, spelling_variants

# --- source mixing -----------------------------------------------------------

DOCS = "doc_id long, text string, source string, size string, target string"


def plain_targets(sizes, weights, most):
    """Share the total by weight; stop those above their limit and share again."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[k % len(weights)] for k, s in enumerate(order)}
    found, free = {}, set(sizes)
    while free:
        left = sum(sizes.values()) - sum(found.values())
        share = {s: left * weight[s] / sum(weight[x] for x in free) for s in free}
        above = {s for s in free if share[s] > most * sizes[s]}
        if not above:
            return found | share
        found |= {s: most * sizes[s] for s in above}
        free -= above
    return found


@pytest.mark.parametrize("seed", range(6))
def test_targets_are_shared_until_none_is_above_its_limit(spark, seed):
    rng = random.Random(seed)
    names = ["a", "b", "é", "z", "", None, "𝒳", "ｘ"][: 2 + seed]
    sizes = {s: rng.choice([0, 1, 7, 100, 5000]) for s in names}
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_mixing.source_targets(table).collect()}
    assert found == pytest.approx(plain_targets(sizes, (5, 2, 1), 3))


def made_up_documents():
    """Invented documents: one source holds most of them, one has a single long text."""
    rng = random.Random(3)
    rows = [(k, "word " * int(rng.lognormvariate(3, 1.5)), "hot" if k % 3 else f"s{k % 7}") for k in range(3000)]
    rows += [(5000, "x " * 4000, "one"), (5001, None, None), (5002, "a b", None), (5003, "", "empty"), (7, "again", "hot")]
    return [(*r, "x", "y") for r in rows]


@pytest.mark.parametrize("block", [200, 10_000])
def test_mix_meets_its_targets(spark, block):
    rows = made_up_documents()
    mixed = source_mixing.mix_sources(spark.createDataFrame(rows, DOCS), block_documents=block).collect()
    assert Counter(r["doc_id"] for r in mixed) == Counter(r[0] for r in rows)
    sizes, taken, copies = Counter(), Counter(), Counter()
    for r in mixed:
        assert 0 <= r["copies"] <= 3
        sizes[r["source"]] += r["size"]
        taken[r["source"]] += r["size"] * r["copies"]
        copies[r["source"]] += r["copies"]
    goal = plain_targets(sizes, (5, 2, 1), 3)
    for r in mixed:
        assert (r["source_size"], r["target"]) == (sizes[r["source"]], pytest.approx(goal[r["source"]]))
    number = Counter(r["source"] for r in mixed)
    for source in set(sizes) - {"one", None, "empty"}:
        longest = max(r["size"] for r in mixed if r["source"] == source)
        assert abs(taken[source] - goal[source]) <= (5 if number[source] <= block else longest / 2)
        assert abs(copies[source] - number[source] * goal[source] / sizes[source]) <= 7
    assert taken["one"] in (4000 * floor(goal["one"] / 4000), 4000 * floor(goal["one"] / 4000) + 4000)


def test_same_documents_give_the_same_mix(spark):
    rows = made_up_documents()
    mix = lambda rows, parts: sorted(map(tuple, source_mixing.mix_sources(
        spark.createDataFrame(rows, DOCS).repartition(parts), block_documents=100).collect()), key=repr)
    assert mix(rows, 1) == mix(rows[::-1], 7)


def test_chances_keep_their_expected_value():
    sizes, chance, turns = [k * k % 37 for k in range(40, 0, -1)], 0.3, 5000
    hits = Counter()
    for seed in range(turns):
        units = [[chance, s, k] for k, s in enumerate(sizes)]
        source_mixing.balance(units, random.Random(seed), last=False)
        assert sum(u[0] for u in units) == pytest.approx(chance * len(sizes))
        assert sum(u[0] * u[1] for u in units) == pytest.approx(chance * sum(sizes))
        assert sum(0 < u[0] < 1 for u in units) <= 7
        for u in units:
            hits[u[2]] += u[0]
    assert all(hits[k] / turns == pytest.approx(chance, abs=0.03) for k in range(len(sizes)))


def test_empty_mix(spark):
    assert source_mixing.mix_sources(spark.createDataFrame([], DOCS)).count() == 0


# --- spelling variants -------------------------------------------------------


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) - len(a) == 1 and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def plain_groups(counts, ratio):
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    form = {}
    for w in counts:
        best = min(near[w], key=lambda x: (-counts[x], x), default=None)
        form[w] = best if best is not None and counts[best] >= ratio * counts[w] else None
    rows = set()
    for w in counts:
        root = w
        while form[root] is not None:
            root = form[root]
        rows.add((w, form[w], root, counts[w], len(near[w]), counts[form[w]] if form[w] else None))
    return rows


@pytest.mark.parametrize("most_filter_bytes", [1 << 20, 8])
def test_groups_match_a_comparison_of_all_pairs(spark, most_filter_bytes):
    """A filter of a few bytes lets nearly everything through; the result is the same."""
    rng = random.Random(1)
    counts = {"".join(rng.choices("abé", k=rng.randint(1, 6))): rng.choice([1, 2, 5, 6, 30, 160, 900]) for _ in range(300)}
    counts |= {"aaaaaaaa": 5, "aaaaaaa": 25, "aaaaaa": 125, "z" * 3000: 7, "z" * 2999: 70, "𝒳y": 9, "𝒳": 50}
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    found = spelling_variants.group_variants(table, most_filter_bytes=most_filter_bytes).collect()
    assert {tuple(r) for r in found} == plain_groups(counts, 5) and len(found) == len(counts)


def test_words_are_counted_over_whole_texts(spark):
    texts = ["Straße ÉCOLES écoles; Abcdef abcdef ABCDEF9abcdefg", None, "", "abcdef " * 4, "short", "x×y÷zz"]
    rows = spark.createDataFrame([(t, "n", 1) for t in texts], "text string, word string, n int")
    found = {r["word"]: r["n"] for r in spelling_variants.count_words(rows, least_times=1).collect()}
    plain = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    assert found == {w: n for w, n in plain.items() if len(w) >= 6}
    assert {r["word"] for r in spelling_variants.count_words(rows).collect()} == {"abcdef"}


def test_no_words(spark):
    assert spelling_variants.group_variants(spark.createDataFrame([], "word string, n long")).count() == 0


# --- lexical search ----------------------------------------------------------

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def plain_search(docs, items, k):
    terms = lambda t: [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in TERM.findall(t or "")]
    found = [(d, Counter(terms(t))) for d, t in docs]
    n_docs, n_terms = sum(bool(c) for _, c in found), sum(c.total() for _, c in found)
    holding = Counter(w for _, c in found for w in c)
    wanted = defaultdict(set)
    for item, text in items:
        wanted[item] |= set(terms(text))
    rows = set()
    for item, own in wanted.items():
        scored = []
        for doc, count in found:
            m = 10 + 90 * count.total() * n_docs // n_terms if n_terms else 0
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * holding[w] + 1))) * (10**9 * count[w] // (1000 * count[w] + 8 * m))
                for w in own if count[w])
            if score > 0 and doc is not None:
                scored.append((-score, doc))
        rows |= {(item, rank, doc, -score) for rank, (score, doc) in enumerate(sorted(scored)[:k], 1)}
    return rows


@pytest.mark.parametrize("group_chars", [5, 1_000_000])
def test_search_matches_scoring_every_document(spark, group_chars):
    rng = random.Random(5)
    words = ["The", "the", "of", "École", "école", "x9", "42", "日本", "a", "ab", "abc", "q"]
    text = lambda n: "".join(rng.choice(words) + rng.choice([" ", ", ", "\n", "-", "_", "\0"]) for _ in range(n))
    docs = [(k, text(rng.choice([0, 1, 3, 30]))) for k in range(200)]
    docs += [(300, docs[5][1]), (301, docs[5][1]), (302, None), (303, "..."), (304, "the " * 5000), (None, "abc 42")]
    items = [(1, "the école, 42"), (2, None), (3, "nowhere"), (4, "ab abc AB x9 x9"), (4, "q"), (None, "日本 of"), (6, "")]
    found = lexical_search.search(
        spark.createDataFrame([(*d, 1, "s") for d in docs], "doc_id long, text string, size int, terms string"),
        spark.createDataFrame([(*i, 2) for i in items], "item_id long, text string, rank int"), k=7, group_chars=group_chars)
    rows = [tuple(r) for r in found.collect()]
    assert len(rows) == len(set(rows)) and set(rows) == plain_search(docs, items, 7)


def test_search_of_empty_tables(spark):
    none, one = spark.createDataFrame([], "doc_id long, text string"), spark.createDataFrame([(1, "a")], "item_id long, text string")
    assert lexical_search.search(none, one).count() == 0
    assert lexical_search.search(one.withColumnRenamed("item_id", "doc_id"), one.where("false")).count() == 0
