"""Ranked search and source divergence against brute force, and the toxicity model on made-up reviews."""

import math
import random
import re
import string
from collections import Counter, defaultdict

import numpy as np
import pytest

from factmine.llm import ranked_search, source_divergence as divergence
from factmine.llm.ranked_search import ranked_documents
from factmine.llm.toxicity import Field, fit_toxicity, follow
from tests.llm.rows import documents, odd_documents, sentence

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def terms(text, pattern):
    return re.findall(pattern, (text or "").translate(LOWER))


def best_documents(docs, queries, top):
    """All scores, one document and query term at a time."""
    found = [(i, terms(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")) for i, text in docs]
    n_docs, n_terms = sum(bool(t) for _, t in found), sum(len(t) for _, t in found)
    holders = Counter(t for _, own in found for t in set(own))
    rows = []
    for query, text in queries:
        scores = []
        for i, own in found:
            score, m = 0, 100 - 25 + 25 * len(own) * n_docs // max(1, n_terms)
            for t in terms(text, r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * holders[t] + 1)))
                score += weight * (10**9 * own.count(t) // (1000 * own.count(t) + 12 * m))
            if score > 0:
                scores.append((-score, i is None, i or 0))
        rows += [(query, rank, None if none else i, -score) for rank, (score, none, i) in enumerate(sorted(scores)[:top], 1)]
    return Counter(rows)


@pytest.mark.parametrize("tile_docs, tile_terms, bits, items", [(512, 2048, 20, 512), (2, 3, 5, 2)])
def test_ranked_documents(spark, monkeypatch, tile_docs, tile_terms, bits, items):
    """The second case cuts documents, terms, weights and queries into many small tiles."""
    for name, value in (("TILE_DOCS", tile_docs), ("TILE_TERMS", tile_terms), ("WEIGHT_BITS", bits), ("PASS_ITEMS", items)):
        monkeypatch.setattr(ranked_search, name, value)
    rng = random.Random(5)
    docs = [*odd_documents(), (None, sentence(rng, 30), "", 0, 0)]
    queries = [(1, sentence(rng, 12)), (2, "alpha1 " * 300 + "BETA2 alpha1"), (3, None), (4, "..."), (None, "épsilon3 gamma4"), (None, "unheard"), (6, "two words")]
    got = ranked_documents(documents(spark, docs), spark.createDataFrame(queries, "item_id int, text string"), top=5)
    expected = best_documents([x[:2] for x in docs], queries, 5)
    assert Counter(tuple(x) for x in got.select("item_id", "rank", "doc_id", "score").collect()) == expected
    assert len(expected) > 10


def test_ranked_documents_of_empty_tables(spark):
    queries = spark.createDataFrame([(1, "one")], "item_id long, text string")
    assert ranked_documents(documents(spark, []), queries).count() == 0
    assert ranked_documents(documents(spark), queries.limit(0)).count() == 0


def divergences(docs, min_docs, top):
    """Every pair of sources and every term, straight from the definition."""
    counts, holders = defaultdict(Counter), Counter()
    for text, lang, source in docs:
        own = terms(text, r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
        counts[lang or "", source or ""].update(own)
        holders.update((lang or "", t) for t in set(own))
    rows = set()
    for lang in {x for x, _ in counts}:
        kept = sorted(t for (x, t), n in holders.items() if x == lang and n >= min_docs)
        groups = {s: [c[t] for t in kept] for (x, s), c in counts.items() if x == lang}
        chance = lambda c: [1 + 10**9 * (x + 2) // (sum(c) + 2 * len(kept)) for x in c]
        price = lambda p, q: (p - q) ** 2 // (p + q)
        usual = chance([sum(x) for x in zip(*groups.values())])
        for source, own in groups.items():
            pairs = [(-sum(map(price, chance(own), chance(c))), s) for s, c in groups.items() if s != source]
            marks = [(-price(p, q), t) for t, n, p, q in zip(kept, own, chance(own), usual) if n and p > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(marks)[:top])):
                rows |= {(lang, source, part, item, -value, rank) for rank, (value, item) in enumerate(found, 1)}
    return rows


@pytest.mark.parametrize("section", [1 << 17, 8])
def test_source_divergence(spark, monkeypatch, section):
    """The second case cuts the terms of a language into many sections."""
    monkeypatch.setattr(divergence, "SECTION_COUNTS", section)
    rng = random.Random(9)
    docs = [(rng.choice([sentence(rng, rng.randint(0, 40)), "Été straße x1y ÉTÉ"]), rng.choice(["en", "de", None]), rng.choice("abcde")) for _ in range(150)]
    docs += [(None, "en", None), ("alone here", "xx", "a"), ("", "yy", "a"), ("only", "yy", "b"), (docs[0])]
    table = spark.createDataFrame([(*x, 1, "clash") for x in docs], "text string, lang string, source string, docs int, term string")
    got = divergence.source_divergence(table, top=3).select("lang", "source", "part", "item", "value", "rank").collect()
    assert len(got) == len(set(got)) and set(map(tuple, got)) == divergences(docs, 10, 3)
    assert divergence.source_divergence(table.limit(0)).count() == 0


def test_chances_beyond_64_bits():
    counts = np.array([0, 7, 10**15 - 7])
    assert divergence.chance(counts, 10**15, 3).tolist() == [1 + 10**9 * (c + 2) // (10**15 + 6) for c in counts.tolist()]


def test_equal_subtrees_are_shared():
    trees = divergence.CountTrees(np.array([[1, 0] * 64, [1, 0] * 64, [0] * 128]))
    assert trees.roots[0] == trees.roots[1] and all(len(first) <= 2 for first, _, _ in trees.levels)
    calls = []
    assert trees.total(0, 2, lambda x, y: calls.append(len(x)) or x + y) == 64 and calls == [2]


def labelled_paths(field, index, bounds):
    """Chance of each word to be toxic, by adding up all label sequences of each text."""
    out = []
    for a, b in zip(bounds, bounds[1:]):
        total, toxic = 0.0, np.zeros(b - a)
        for path in np.ndindex(*[2] * (b - a)):
            if b > a:
                weight = sum(field.weights[index[a + k]].sum() + field.bias for k, x in enumerate(path) if x) + field.first * path[0]
                weight = math.exp(weight + sum(field.pairs[x, y] for x, y in zip(path, path[1:])))
                total, toxic = total + weight, toxic + weight * np.array(path)
        out += (toxic / total).tolist() if b > a else []
    return np.array(out)


def test_chances_of_a_chain_and_its_gradient():
    rng = np.random.default_rng(4)
    field = Field(rng.normal(size=9), -0.5, 0.7, rng.normal(size=(2, 2)))
    bounds = np.array([0, 0, 5, 6, 6, 14])
    index, toxic = rng.integers(0, 9, (14, 3)), rng.integers(0, 2, 14).astype(np.uint8)
    assert np.allclose(field.chances(index, bounds), labelled_paths(field, index, bounds))

    def fit(values):  # log-likelihood of the labels, over all label sequences
        f, total = Field(values[:9], values[9], values[10], values[11:].reshape(2, 2)), 0.0
        for a, b in zip(bounds, bounds[1:]):
            weight = lambda path: sum(f.weights[index[a + k]].sum() + f.bias for k, x in enumerate(path) if x) + (
                f.first * path[0] if path else 0) + sum(f.pairs[x, y] for x, y in zip(path, path[1:]))
            total += weight(tuple(toxic[a:b].tolist())) - math.log(sum(math.exp(weight(p)) for p in np.ndindex(*[2] * (b - a))))
        return total

    values = np.concatenate([field.weights, [field.bias, field.first], field.pairs.ravel()])
    slopes = [(fit(values + step) - fit(values - step)) / 2e-5 for step in np.eye(len(values)) * 1e-5]
    assert np.allclose(field.gradient(index, bounds, toxic), slopes, atol=1e-5)


def test_long_chains_are_followed_exactly():
    a, b, c, d = np.random.default_rng(1).random((4, 1000))
    x, expected = 0.0, []
    for k in range(1000):
        x = (a[k] + b[k] * x) / (c[k] + d[k] * x)
        expected.append(x)
    assert np.allclose(follow(a, b, c, d), expected)


def test_toxicity(spark):
    """Made-up insults: two words, and a stem with changing endings."""
    rng = random.Random(2)
    insult = lambda: rng.choice(["Grubnose", "stinkfoot", "wörmbrain" + rng.choice(string.ascii_lowercase) + rng.choice(string.ascii_lowercase)])
    rows = []
    for i in range(600):
        words = sentence(rng, rng.randint(5, 80)).split()
        if i % 4 == 0:
            words.insert(rng.randrange(len(words)), insult() + ",")
        rows.append((i, " ".join(words), "clash", i, i))
    docs = documents(spark, rows + [(1000, None, "", 0, 0), (1001, " .. ", "", 0, 0), (None, "you Grubnose", "", 0, 0), (3, rows[3][1], "", 0, 0)])
    labels = [(i, int(i % 4 == 0)) for i in range(400)] + [(5, None), (None, 1), (7777, 1), (8, 0)]
    labels = spark.createDataFrame(labels, "doc_id long, toxic int")
    found = fit_toxicity(docs, labels).score(docs).collect()
    assert len(found) == 604
    wrong = [r.doc_id for r in found if r.doc_id is not None and r.doc_id < 1000 and (r.toxicity >= 0.7) != (r.doc_id % 4 == 0)]
    assert len(wrong) <= 3
    others = {r.text: (r.toxicity, r.toxic_spans) for r in found}
    assert others[None] == (0.0, []) and others[" .. "] == (0.0, [])
    assert others["you Grubnose"][0] > 0.7 and others["you Grubnose"][1] == [[4, 12]]
    assert all(re.fullmatch("(Grubnose|stinkfoot|wörmbrain..)", r.text[a:b]) for r in found if r.toxicity >= 0.7 for a, b in r.toxic_spans)
    assert fit_toxicity(docs, labels.where("toxic = 0")).score(docs).where("toxicity > 0.01").count() == 0
    assert fit_toxicity(docs.limit(0), labels.limit(0)).score(docs.limit(0)).count() == 0
