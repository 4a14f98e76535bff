"""Main text of web pages: boosted trees judge every block element, and one consistent choice is decoded."""

from __future__ import annotations

import random
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from factmine.llm.bpe import with_column
from factmine.llm.page_tree import PageTree

#: Composed pages that the trees are fitted on, and the size of the ensemble.
TRAINING_PAGES, TREES, DEPTH, RATE, BINS = 500, 40, 3, 0.3, 8


def training_page(rng: random.Random) -> str:
    """A composed page for training; its article is made of the word `xx`, everything else of `yy`."""

    def say(word: str, low: int, high: int) -> str:
        said = [word * rng.randint(1, 4) + rng.choice(["", "", "", "", "", ",", "."]) for _ in range(rng.randint(low, high))]
        return " ".join(said) + rng.choice([".", ".", ""])

    def named(tag: str, *names: str, text: str) -> str:
        key = rng.choice(["class", "class", "id"])
        return f'<{tag} {key}="{rng.choice(names)}">{text}</{tag}>' if names and rng.random() < 0.85 else f"<{tag}>{text}</{tag}>"

    def links(n: int) -> str:
        return "<ul>" + "".join(f'<li><a href="#">{say("yy", 1, 4)}</a></li>' for _ in range(n)) + "</ul>"

    def furniture() -> str:
        made = [
            lambda: named("nav", "menu", "main-nav", "breadcrumbs", text=links(rng.randint(2, 9))),
            lambda: named("div", "menu", "navbar", "nav", text=links(rng.randint(2, 9))),
            lambda: named("aside", "sidebar", "related", "widget", text=f"<h3>{say('yy', 1, 4)}</h3>" + rng.choice([links(4), f"<p>{say('yy', 5, 40)}</p>"])),
            lambda: f'<div class="{rng.choice(["sidebar", "related-posts", "social share", "widget"])}">{say("yy", 2, 30)}{links(3)}</div>',
            lambda: f'<div class="{rng.choice(["ad", "ads", "advert", "promo", "sponsored"])}">{rng.choice(["", "<p>"])}{say("yy", 3, 40)}</div>',
            lambda: f'<div class="{rng.choice(["cookie-notice", "consent", "newsletter", "popup", "notice"])}"><p>{say("yy", 5, 40)}</p><button>{say("yy", 1, 2)}</button></div>',
            lambda: f"<form>{say('yy', 2, 12)}<input name=q><button>{say('yy', 1, 2)}</button></form>"]
        return rng.choice(made)()

    def comments() -> str:
        each = "".join(f'<{t} class="comment"><p>{say("yy", 5, 60)}</p></{t}>' for t in [rng.choice(["div", "li", "article"])] for _ in range(rng.randint(1, 6)))
        return f'<{rng.choice(["section", "div"])} {rng.choice(["id", "class"])}="{rng.choice(["comments", "discussion", "responses"])}"><h3>{say("yy", 1, 3)}</h3>{each}</section></div>'

    def article() -> str:
        title = f"<h1>{say('xx', 2, 14)}</h1>"
        parts = [f"<header>{title}</header>" if rng.random() < 0.15 else title] if rng.random() < 0.9 else []
        for _ in range(rng.choice([0, 1, 2, 4, 8, 15])):
            parts.append(rng.choice([
                f"<p>{say('xx', 1, 120)}</p>", f"<p>{say('xx', 10, 120)}</p>", f"<p><b>{say('xx', 5, 90)}<br>", f"<h2>{say('xx', 1, 8)}</h2>",
                f"<blockquote><p>{say('xx', 5, 40)}</p></blockquote>", f"<p>{say('xx', 5, 40)} <a href='#'>{say('xx', 1, 4)}</a> {say('xx', 5, 40)}</p>",
                "<ul>" + "".join(f"<li>{say('xx', 2, 20)}</li>" for _ in range(rng.randint(2, 6))) + "</ul>",
                "<table>" + f"<tr><td>{say('xx', 1, 5)}</td><td>{say('xx', 1, 5)}</td></tr>" * rng.randint(1, 4) + "</table>"]))
        if rng.random() < 0.3:
            parts.insert(rng.randint(0, len(parts)), furniture())
        if not parts or parts[0][:4] not in ("<h1>", "<hea"):
            parts.append(f"<p>{say('xx', 20, 80)}</p>")
        body = "".join(parts)
        return rng.choice([lambda: named("article", "post", "entry", text=body), lambda: f"<article>{body}</article>", lambda: f"<main>{body}</main>",
                           lambda: f"<main><article>{body}</article></main>",
                           lambda: f'<div class="{rng.choice(["content", "post-body", "entry-content", "story", "main"])}">{body}</div>',
                           lambda: f'<div id="main"><section>{body}</section></div>'])()

    top = named("header", "masthead", "site-header", text=f"<a href='#'>{say('yy', 1, 4)}</a>{rng.choice(['', links(4), '<p>' + say('yy', 2, 9) + '</p>'])}") if rng.random() < 0.5 else ""
    end = rng.choice(["footer", "footer", "footer", "div"])
    foot = f'<{end} class="footer">{say("yy", 3, 40)}{rng.choice(["", "", links(3)])}</{end}>' if end == "div" else f"<footer>{say('yy', 3, 40)}{rng.choice(['', '', links(3)])}</footer>"
    around = [furniture() for _ in range(rng.randint(0, 3))], [furniture() for _ in range(rng.randint(0, 2))]
    talk = comments() if rng.random() < 0.3 else ""
    return f"<html><body>{top}{''.join(around[0])}{article()}{talk}{''.join(around[1])}{foot}</body></html>"


class BoostedTrees:
    """Gradient-boosted trees of fixed depth for a yes-or-no target; scores are log-odds."""

    def __init__(self, rows: np.ndarray, target: np.ndarray):
        steps = [np.unique(np.quantile(column, np.linspace(0, 1, BINS + 1)[1:-1])) for column in rows.T]
        binned = [np.searchsorted(s, column, side="left").astype(np.int64) for s, column in zip(steps, rows.T)]
        self.start = float(np.log(target.mean() / (1 - target.mean())))
        self.trees: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        score = np.full(len(rows), self.start)
        for _ in range(TREES):
            chance = 1 / (1 + np.exp(-score))
            slope, bend = target - chance, chance * (1 - chance)
            feature, limit, at = np.zeros(2**DEPTH - 1, int), np.full(2**DEPTH - 1, np.inf), np.zeros(len(rows), int)
            for node in range(2**DEPTH - 1):
                here = np.flatnonzero(at == node)
                best, parts = 1e-6, (slope[here], bend[here])
                for f, edges in enumerate(steps):
                    if len(here) < 20 or not len(edges):
                        continue
                    cell = binned[f][here]
                    g, h = (np.cumsum(np.bincount(cell, x, len(edges) + 1)) for x in parts)
                    gain = g[:-1]**2 / (h[:-1] + 1) + (g[-1] - g[:-1])**2 / (h[-1] - h[:-1] + 1) - g[-1]**2 / (h[-1] + 1)
                    if gain.max() > best:
                        best, feature[node], limit[node] = gain.max(), f, edges[gain.argmax()]
                at[here] = 2 * node + 1 + (rows[here, feature[node]] > limit[node])
            leaf = at - (2**DEPTH - 1)
            value = RATE * np.bincount(leaf, slope, 2**DEPTH) / (np.bincount(leaf, bend, 2**DEPTH) + 1)
            self.trees.append((feature, limit, value))
            score += value[leaf]

    def score(self, rows: np.ndarray) -> np.ndarray:
        out, every = np.full(len(rows), self.start), np.arange(len(rows))
        for feature, limit, value in self.trees:
            at = np.zeros(len(rows), int)
            for _ in range(DEPTH):
                at = 2 * at + 1 + (rows[every, feature[at]] > limit[at])
            out += value[at - (2**DEPTH - 1)]
        return out


def fit_page_model(pages: int = TRAINING_PAGES, seed: int = 7) -> BoostedTrees:
    """Fit the trees on composed pages; a node is wanted if its subtree holds any article text."""
    rng, rows, target = random.Random(seed), [], []
    for _ in range(pages):
        tree = PageTree(training_page(rng))
        wanted = [False] * len(tree.nodes)
        for node, text in tree.texts():
            if "xx" in text:
                wanted[node] = True
        for i in range(len(wanted) - 1, 0, -1):
            wanted[tree.nodes[i].parent] |= wanted[i]
        rows += tree.features()
        target += wanted
    return BoostedTrees(np.array(rows), np.array(target, float))


def choose_nodes(parents: list[int], scores: list[float]) -> list[bool]:
    """The choice of nodes with the largest sum of scores in which every chosen node's parent is chosen.

    So no part of a rejected element is kept. The root is always chosen.
    """
    worth = list(scores)
    for i in range(len(parents) - 1, 0, -1):
        worth[parents[i]] += max(0.0, worth[i])
    chosen = [True] * len(parents)
    for i in range(1, len(parents)):
        chosen[i] = chosen[parents[i]] and worth[i] > 0
    return chosen


def main_text(pages: DataFrame, html_column: str = "html", text_column: str = "text", model: BoostedTrees | None = None) -> DataFrame:
    """Add the article of each page as text: its blocks in page order, joined by a line feed.

    Menus, page headers and footers, sidebars, notices, adverts, forms, comments, scripts and styles are left
    out. A page that is null, empty or without an article gives an empty text. An earlier column of that name is
    replaced; all others stay.
    """
    pages = pages.drop(text_column) if text_column != html_column else pages
    shared = pages.sparkSession.sparkContext.broadcast(model or fit_page_model())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees = shared.value
        for batch in batches:
            for at in range(0, len(batch), 200):
                part = batch.slice(at, 200)
                parsed = [PageTree(x or "") for x in part.column(html_column).to_pylist()]
                scores = trees.score(np.array([row for tree in parsed for row in tree.features()])).tolist()
                texts, done = [], 0
                for tree in parsed:
                    chosen = choose_nodes([n.parent for n in tree.nodes], scores[done:done + len(tree.nodes)])
                    done += len(tree.nodes)
                    texts.append("\n".join(text for node, text in tree.texts() if chosen[node]))
                yield pa.RecordBatch.from_arrays([*part.columns, pa.array(texts, pa.string())], [*part.schema.names, text_column])

    return pages.mapInArrow(run, with_column(pages, text_column, "string"))
