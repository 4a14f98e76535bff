"""Null and repeated ids, clashing column names, page faults and file order, on rows made up for the tests."""

import random
from collections import Counter

import pytest

import corpus_pipeline
from factmine.llm.benchmark_overlap import tiled_words
from factmine.llm.main_text import main_text
from factmine.llm.near_copies import near_copies
from factmine.llm.token_files import file_starts
from tests.llm.rows import sentence

RNG = random.Random(8)
BASE = sentence(RNG, 60)
OTHER = sentence(RNG, 60)


def table(spark, rows):
    return spark.createDataFrame([(i, text, "x", "y", "z") for i, text in rows], "doc_id long, text string, row_key string, place string, quality string")


def test_near_copies_with_null_ids(spark):
    docs = table(spark, [(None, BASE + " more"), (4, BASE), (None, OTHER), (None, None)])
    found = Counter((r.doc_id, r.component_id, r.kept) for r in near_copies(docs).collect())
    assert found == {(None, 4, False): 1, (4, 4, True): 1, (None, None, True): 2}


def test_documents_that_share_an_id_are_judged_apart(spark):
    docs = table(spark, [(3, BASE), (5, BASE + " more"), (5, OTHER), (5, "short"), (None, BASE + " again"), (None, "")])
    left = corpus_pipeline.drop_near_copies(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(3, BASE), (5, OTHER), (5, "short"), (None, "")])
    assert left.columns == docs.columns


def test_leaks_that_share_an_id_with_other_documents(spark, tmp_path):
    spark.createDataFrame([(1, BASE)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    docs = table(spark, [(5, "so " + BASE), (5, OTHER), (None, BASE), (None, None)])
    left = corpus_pipeline.drop_benchmark_leaks(spark, docs, str(tmp_path))
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(5, OTHER), (None, None)])


def test_copies_with_clashing_columns(spark):
    docs = table(spark, [(1, "a b"), (2, "A b"), (2, "A b"), (2, "c"), (None, None)])
    left = corpus_pipeline.drop_copies(spark, docs, "")
    assert Counter((r.doc_id, r.text) for r in left.collect()) == Counter([(2, "A b"), (2, "c"), (None, None)])


@pytest.mark.parametrize("stage", [corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies])
def test_stages_on_empty_tables(spark, stage):
    docs = table(spark, [])
    assert stage(spark, docs, "").count() == 0 and stage(spark, docs, "").columns == docs.columns


def test_stray_page_tag_and_unclosed_head(spark):
    text = "The council met on Monday, and it voted for the new bridge. Work starts in May, they said, and ends next year."
    pages = [(1, f"<html><body></page><article><p>{text}</p></article></page></body></html>"), (2, f"<html><head><title>t</title><meta a=b><article><p>{text}</p></article></html>")]
    found = {r.page_id: r.text for r in main_text(spark.createDataFrame(pages, "page_id long, html string")).collect()}
    assert found == {1: text, 2: text}


def test_longest_match_is_marked_first():
    """Brute force: mark the longest common run of free words, again and again."""
    import numpy as np
    rng = np.random.default_rng(6)
    for _ in range(300):
        item, text = rng.integers(0, 3, 14), rng.integers(0, 3, 25)
        seeds = [(i, j) for i in range(13) for j in range(24) if (item[i:i + 2] == text[j:j + 2]).all()]
        free_item, free_text, covered = [True] * 14, [True] * 25, 0
        while True:
            best = (1, 0, 0)
            for i in range(14):
                for j in range(25):
                    n = 0
                    while i + n < 14 and j + n < 25 and free_item[i + n] and free_text[j + n] and item[i + n] == text[j + n]:
                        n += 1
                    best = max(best, (n, -i, -j))
            n, i, j = best[0], -best[1], -best[2]
            if n < 2:
                break
            free_item[i:i + n], free_text[j:j + n], covered = [False] * n, [False] * n, covered + n
        assert tiled_words(item, text, seeds, 2) == covered


def test_file_starts_follow_the_file_numbers(spark, tmp_path):
    rows = [(f"part-{n:05}-x.txt", n) for n in (0, 9_999, 10_000, 99_999, 100_000)] + [("part-100000-x.txt", 1)]
    spark.createDataFrame(rows, "file string, n_tokens long").write.parquet(f"{tmp_path}/index")
    assert {int(r.file[5:-6]): r.file_start for r in file_starts(spark, str(tmp_path)).collect()} == {0: 0, 9_999: 0, 10_000: 9_999, 99_999: 19_999, 100_000: 119_998}
