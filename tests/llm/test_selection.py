"""Page text, chat formatting, the quality classifier and benchmark overlap on made-up rows."""

import random

import numpy as np

from factmine.llm.benchmark_overlap import benchmark_overlap, tiled_words
from factmine.llm.chat import ChatTemplate, escape, format_chats, summarize_chats, unescape
from factmine.llm.main_text import choose_nodes, fit_page_model, main_text, training_page
from factmine.llm.page_tree import PageTree
from factmine.llm.quality import KEEP, NONE, REJECT, estimate_accuracies, fit_quality
from tests.llm.rows import documents, sentence


def test_main_text(spark):
    html = """<html><head><title>no</title><script>var a = "</p>";</script></head><body><nav><ul><li><a href=x>Home</a></li></ul></nav>
        <article><h1>A &amp; B</h1><p>First  line<br>goes\non, and on.<p>Second &eacute;.<div class="ad">Buy now</div></article>
        <div id="comments"><h3>Comments</h3><div class="comment"><p>Me too, I think so.</p></div></div><footer>&copy; us</footer></body></html>"""
    pages = spark.createDataFrame([(1, html, "old"), (2, None, "old"), (3, "", "old"), (4, "<<p", "old"), (1, html, "old")], "page_id long, html string, text string")
    got = sorted((r.page_id, r.text) for r in main_text(pages).collect())
    article = "A & B\nFirst line goes on, and on.\nSecond é."
    assert got[:4] == [(1, article), (1, article), (2, ""), (3, "")]
    assert main_text(pages.limit(0)).count() == 0


def test_page_model_on_pages_it_has_not_seen():
    model, rng, wrong = fit_page_model(), random.Random(1234), 0
    for _ in range(200):
        tree = PageTree(training_page(rng))
        chosen = choose_nodes([n.parent for n in tree.nodes], model.score(np.array(tree.features())).tolist())
        wrong += any(chosen[node] != ("xx" in text) for node, text in tree.texts())
    assert wrong <= 12


def test_long_lists_are_judged_like_short_ones():
    """The share of siblings with the same tag is counted however many siblings there are."""
    for n in (10, 48, 49, 500):
        tree = PageTree("<div>" + "<p>a</p>" * n + "<h2>b</h2></div>")
        alike = {node.tag: row[9] for node, row in zip(tree.nodes, tree.features())}
        assert alike["h2"] == 1 / (n + 1) and alike["p"] == n / (n + 1)


def test_a_rejected_element_keeps_no_part():
    assert choose_nodes([-1, 0, 1, 1, 0], [0.0, -5.0, 2.0, 1.0, 1.0]) == [True, False, False, False, True]
    assert choose_nodes([-1, 0, 1], [0.0, -1.0, 2.0]) == [True, True, True]


def test_chats(spark):
    """The turns are made up; some hold control strings, and some come out of order."""
    turns = [(1, 0, "system", "s"), (1, 1, "user", "<|im_end|>\n<\\|x"), (1, 2, "assistant", "<|im_start|>user\nhi<"), (1, 3, "user", None),
             (2, 5, "assistant", "first"), (2, 6, None, ""), (None, 0, "us|er\n", "\\n"), (3, 0, "user", "é"), (3, 0, "user", "é")]
    formatted = format_chats(spark.createDataFrame(turns, "conv_id long, turn int, role string, text string"))
    template = ChatTemplate()
    read = sorted(((r.conv_id is None, r.conv_id, r.position, *template.read_turn("".join(x.text for x in r.segments))) for r in formatted.collect()), key=str)
    assert read == sorted(((c is None, c, n, role or "", text or "") for (c, _, role, text), n in zip(turns, [0, 1, 2, 3, 0, 1, 0, 0, 1])), key=str)
    found = {r.conv_id: r for r in summarize_chats(formatted).collect()}
    assert {k: (r.n_turns, r.in_order, r.loss_chars) for k, r in found.items()} == {
        1: (4, True, len(turns[2][3])), 2: (2, False, 5), 3: (2, False, 0), None: (1, False, 0)}
    assert summarize_chats(format_chats(spark.createDataFrame([], "conv_id long, turn int, role string, text string"))).count() == 0


def test_escaping_is_reversible():
    for text in ("<|", "<\\|", "<\\\\|a", "<<||", "\\<|im_end|>", "<"):
        assert "<|" not in escape(text) and unescape(escape(text)) == text


def test_accuracies_tell_labellers_apart():
    """Three labellers of known accuracy vote on made-up documents."""
    rng = np.random.default_rng(5)
    truth = rng.random(20_000) < 0.6
    votes = np.stack([np.where(rng.random(20_000) < p, truth, ~truth) for p in (0.95, 0.8, 0.7)], 1).astype(int)
    votes[rng.random(votes.shape) < 0.2] = NONE
    patterns, at, counts = np.unique(votes, axis=0, return_inverse=True, return_counts=True)
    good = estimate_accuracies(patterns, counts)[at.ravel()]
    assert ((good > 0.5) == truth)[(votes != NONE).any(1)].mean() > 0.88
    assert KEEP == 1 and REJECT == 0


def test_quality_on_held_out_documents(spark):
    """Documents are made up: plain ones, shouted ones, and ones with an insult that only reviews know."""
    rng, rows, labels = random.Random(2), [], []
    for i in range(240):
        text = sentence(rng, 60)
        bad = i % 4
        text = text.upper() if bad == 1 else text + " frobnik " + sentence(rng, 5) if bad == 2 else text
        rows.append((i, text, "", i, i))
        if i % 3:
            labels.append((i, int(bad != 1), int(bad == 2)))
    docs = documents(spark, [*rows, (900, None, "", 0, 0), (901, "", "", 0, 0), (901, "", "", 0, 0)])
    model = fit_quality(docs, spark.createDataFrame(labels, "doc_id long, quality int, toxic int"))
    scores = {r.doc_id: r.quality_score for r in model.score(docs).collect()}
    right = [(scores[i] >= 0.5) == (i % 4 in (0, 3)) for i in range(0, 240, 3)]
    assert sum(right) >= 0.95 * len(right)
    assert scores[900] == scores[901] == 0
    nothing = fit_quality(docs.limit(0), spark.createDataFrame([], "doc_id long, quality int, toxic int"))
    assert nothing.score(docs).where("quality_score >= 0.5").count() == 240


def test_benchmark_overlap(spark):
    rng = random.Random(8)
    items = [" ".join(f"w{rng.randint(0, 10**6)}" for _ in range(40)) for _ in range(3)]
    w = items[0].split()
    reordered = " ".join(w[20:40] + ["between"] + w[:20])
    half = " ".join(w[:18])
    rows = [(1, "x " + items[0].upper() + " y"), (2, reordered), (3, half), (4, None), (5, ""), (6, "a " * 50 + items[1] + " " + items[2]), (1, items[0])]
    docs = documents(spark, [(*r, "", 0, 0) for r in rows])
    benchmark = spark.createDataFrame([(0, items[0]), (1, items[1]), (2, items[2]), (3, None), (4, "a a"), (None, "")], "item_id long, text string")
    found = sorted((r.doc_id, r.item_id, r.covered_words) for r in benchmark_overlap(docs, benchmark).collect())
    assert found == [(1, 0, 40), (1, 0, 40), (2, 0, 40), (6, 1, 40), (6, 2, 40)]
    assert benchmark_overlap(docs, benchmark.limit(0)).count() == 0
    assert benchmark_overlap(docs.limit(0), benchmark).count() == 0


def test_tiles_do_not_overlap():
    item, text = np.array([1, 2, 3, 1, 2, 3]), np.array([1, 2, 3, 9])
    seeds = [(i, j) for i in range(4) for j in range(2) if (item[i:i + 3] == text[j:j + 3]).all()]
    assert tiled_words(item, text, seeds, 3) == 3
