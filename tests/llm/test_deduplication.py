"""Deduplication of lines, passages, texts and near copies against brute force on small odd tables."""

import re
import string
from collections import Counter

import pytest

from factmine.llm import near_copies as near
from factmine.llm.components import components
from factmine.llm.exact_copies import exact_copies
from factmine.llm.repeated_lines import PerfectHash, drop_repeated_lines
from factmine.llm.repeated_spans import drop_repeated_spans
from tests.llm.rows import documents, odd_documents

LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def rows(df, *columns):
    return Counter(tuple(r) for r in df.select(*columns).collect())


def test_exact_copies(spark):
    given = odd_documents()
    folded = [(i, (text or "").translate(LOWER)) for i, text, *_ in given]
    expected = Counter((i, max(j for j, t in folded if t == text), sum(t == text for _, t in folded)) for i, text in folded)
    assert rows(exact_copies(documents(spark), salts=3), "doc_id", "keep_id", "group_size") == expected


def test_exact_copies_uses_no_python(spark, capsys):
    exact_copies(documents(spark)).explain()
    assert not re.search("Python|Pandas|Arrow", capsys.readouterr().out)


def test_repeated_lines(spark):
    given = odd_documents()
    split = [(i, (text or "").split("\n")) for i, text, *_ in given]
    key = lambda line: line.strip(" \t\n\v\f\r").translate(LOWER)
    holders = Counter(k for _, lines in split for k in {key(x) for x in lines})
    last = {}
    for i, lines in split:
        for k in map(key, lines):
            last[k] = max(last.get(k, i), i)
    expected = Counter()
    for i, lines in split:
        kept = [x for x in lines if len(key(x)) < 20 or holders[key(x)] < 3 or last[key(x)] == i]
        expected[i, len(lines), len(lines) - len(kept), "\n".join(kept)] += 1
    assert rows(drop_repeated_lines(documents(spark)), "doc_id", "n_lines", "n_dropped", "text") == expected
    assert any(dropped for _, _, dropped, _ in expected)


def test_perfect_hash_gives_each_key_a_slot():
    import numpy as np
    keys = np.unique(np.random.default_rng(3).integers(0, 1 << 63, 5000).astype(np.uint64))
    assert sorted(PerfectHash(keys).slots(keys)) == list(range(len(keys)))


def test_repeated_spans(spark):
    given = [(i, words(text)) for i, text, *_ in odd_documents()]
    seen = Counter(tuple(w[k:k + 35]) for _, w in given for k in range(len(w) - 34))
    expected = Counter()
    for i, w in given:
        gone = {k + j for k in range(len(w) - 34) if seen[tuple(w[k:k + 35])] > 1 for j in range(35)}
        expected[i, len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone)] += 1
    got = drop_repeated_spans(documents(spark))
    assert rows(got, "doc_id", "n_words", "n_removed", "text") == expected
    for row in got.collect():
        assert sum(b - a for a, b in row.removed) == row.n_removed


def near_groups(given):
    """Brute force: number of shingles and smallest reachable id of every row."""
    sets = []
    for i, text, *_ in given:
        w = words((text or "").translate(LOWER))
        sets.append((i, {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()))
    label = list(range(len(sets)))
    for a, (_, x) in enumerate(sets):
        for b, (_, y) in enumerate(sets[:a]):
            if x and y and 100 * len(x & y) >= 75 * len(x | y):
                old, new = label[a], label[b]
                label = [new if k == old else k for k in label]
    return Counter((i, len(x), min(sets[k][0] for k in range(len(sets)) if label[k] == label[n])) for n, (i, x) in enumerate(sets))


@pytest.mark.parametrize("list_block, family_block", [(8192, 2_000_000), (2, 150)])
def test_near_copies(spark, monkeypatch, list_block, family_block):
    """The second case cuts every list and family into blocks."""
    monkeypatch.setattr(near, "LIST_BLOCK", list_block)
    monkeypatch.setattr(near, "FAMILY_BLOCK", family_block)
    got = near.near_copies(documents(spark))
    assert rows(got, "doc_id", "n_shingles", "component_id") == near_groups(odd_documents())


def test_components_of_a_long_path(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (7, 7)], "a long, b long")
    found = dict(components(links).collect())
    assert found == {i: 0 for i in range(41)} | {100: 100, 101: 100}


def test_empty_tables(spark):
    empty = documents(spark, [])
    for job in (exact_copies, drop_repeated_lines, drop_repeated_spans, near.near_copies):
        assert job(empty).count() == 0


def test_null_ids(spark):
    table = documents(spark, [(None, "same text", "", 0, 0), (None, "same text", "", 0, 0), (3, "Same text", "", 0, 0), (None, None, "", 0, 0)])
    assert rows(exact_copies(table), "doc_id", "keep_id", "kept") == {(None, 3, False): 2, (3, 3, True): 1, (None, None, True): 1}
    assert rows(near.near_copies(table), "doc_id", "component_id") == {(None, 3): 2, (3, 3): 1, (None, None): 1}
    for job in (drop_repeated_lines, drop_repeated_spans):
        assert job(table).count() == 4
