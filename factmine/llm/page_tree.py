"""The block elements of a web page as a tree, with the figures that tell articles from page furniture."""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
HIDDEN = frozenset("head script style noscript template svg iframe object title canvas".split())
IN_HEAD = HIDDEN | {"meta", "link", "base"}
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q ruby s samp small span "
                   "strike strong sub sup time tt u var".split())
#: An opening tag ends an open element of these kinds, up to the given containers.
ENDS = {"li": (("li",), ("ul", "ol", "menu")), "dt": (("dt", "dd"), ("dl",)), "dd": (("dt", "dd"), ("dl",)),
        "tr": (("tr",), ("table",)), "td": (("td", "th"), ("tr", "table")), "th": (("td", "th"), ("tr", "table")),
        "option": (("option",), ("select",))}

#: Families of tags, and of words in class, id and role attributes; each is a feature.
TAG_FAMILIES = [
    ("article", "main"), ("nav", "menu"), ("header",), ("footer",), ("aside", "dialog"),
    ("form", "button", "select", "textarea", "fieldset", "option", "input"), ("h1", "h2"), ("h3", "h4", "h5", "h6"),
    ("p", "blockquote", "pre"), ("ul", "ol", "dl"), ("li", "dt", "dd"), ("table", "tbody", "tr", "td", "th"), ("section",), ("div",)]
WORD_FAMILIES = [
    ("article", "body", "content", "entry", "main", "post", "story", "text"),
    ("breadcrumb", "breadcrumbs", "menu", "nav", "navbar", "navigation", "pager", "pagination", "toc"),
    ("banner", "copyright", "footer", "header", "masthead", "topbar", "contentinfo"),
    ("aside", "complementary", "recommended", "related", "share", "sharing", "sidebar", "social", "widget"),
    ("ad", "ads", "advert", "advertisement", "promo", "promotion", "sponsor", "sponsored"),
    ("alert", "consent", "cookie", "cookies", "gdpr", "modal", "newsletter", "notice", "paywall", "popup", "subscribe", "warning"),
    ("comment", "comments", "discussion", "disqus", "replies", "reply", "respond", "responses"),
    ("form", "login", "search", "signin", "signup")]

_TAG = {tag: i for i, family in enumerate(TAG_FAMILIES) for tag in family}
_WORD = {word: i for i, family in enumerate(WORD_FAMILIES) for word in family}


class Node:
    __slots__ = ("tag", "parent", "depth", "words", "own", "linked", "stops", "children")

    def __init__(self, tag: str, parent: int, depth: int, words: set[int]):
        self.tag, self.parent, self.depth, self.words = tag, parent, depth, words
        self.own = self.linked = self.stops = 0
        self.children: list[int] = []


class PageTree(HTMLParser):
    """Parses any text; unclosed and stray tags are repaired as browsers do for the common cases."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.nodes = [Node("", -1, 0, set())]  # no tag is called so
        self.blocks: list[tuple[int, list[str]]] = []
        self._open, self._hidden, self._links, self._fresh = [0], [], 0, True
        self.feed(html)
        self.close()

    def _end(self, tag: str) -> None:
        while self.nodes[self._open.pop()].tag != tag:
            pass
        self._fresh, self._links = True, 0

    def _is_open(self, tags: tuple[str, ...], within: tuple[str, ...]) -> str | None:
        for i in reversed(self._open):
            if self.nodes[i].tag in tags:
                return self.nodes[i].tag
            if self.nodes[i].tag in within:
                return None
        return None

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag == "body" or self._hidden == ["head"] and tag not in IN_HEAD:  # an unclosed head ends here
            self._hidden.clear()
        if self._hidden or tag in HIDDEN:
            if tag in HIDDEN:
                self._hidden.append(tag)
        elif tag == "a":
            self._links += 1
        elif tag in VOID:
            if tag == "br" and self.blocks and not self._fresh:
                self.blocks[-1][1].append(" ")
            elif tag == "hr":
                self._fresh = True
        elif tag not in INLINE:
            kinds, within = ENDS.get(tag, ((), ()))
            for earlier in (self._is_open(("p",), ("td", "th", "li", "div", "article", "section", "body")), self._is_open(kinds, within)):
                if earlier and self._is_open((earlier,), ()):
                    self._end(earlier)
            named = " ".join(value or "" for name, value in attrs if name in ("class", "id", "role"))
            words = re.findall(r"[a-z]+", re.sub(r"([a-z])([A-Z])", r"\1 \2", named).lower()) if named else ()
            parent = self._open[-1]
            self.nodes[parent].children.append(len(self.nodes))
            self._open.append(len(self.nodes))
            self.nodes.append(Node(tag, parent, self.nodes[parent].depth + 1, {_WORD[w] for w in words if w in _WORD}))
            self._fresh, self._links = True, 0

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)
        if tag in HIDDEN and self._hidden:
            self._hidden.pop()

    def handle_endtag(self, tag: str) -> None:
        if self._hidden:
            if tag in self._hidden:
                del self._hidden[self._hidden.index(tag):]
        elif tag == "a":
            self._links = max(0, self._links - 1)
        elif tag not in INLINE and tag not in VOID and self._is_open((tag,), ()):
            self._end(tag)

    def handle_data(self, data: str) -> None:
        if self._hidden:
            return
        if self._fresh:
            if data.isspace():
                return
            self.blocks.append((self._open[-1], []))
            self._fresh = False
        self.blocks[-1][1].append(data)
        node, size = self.nodes[self._open[-1]], len(data.strip())
        node.own += size
        node.linked += size if self._links else 0
        node.stops += data.count(".") + data.count(",")

    def texts(self) -> list[tuple[int, str]]:
        """Node and text of each block in page order, white space as single spaces, without empty blocks."""
        joined = ((node, " ".join("".join(parts).split())) for node, parts in self.blocks)
        return [(node, text) for node, text in joined if text]

    def features(self) -> list[list[float]]:
        """A row for each node: size and density of its subtree, links, place, siblings, tag, attribute words and ancestors."""
        totals = [[n.own, n.linked, n.stops, 1] for n in self.nodes]
        for i in range(len(self.nodes) - 1, 0, -1):
            up, own = totals[self.nodes[i].parent], totals[i]
            for k in range(4):
                up[k] += own[k]
        whole, rows = max(1, totals[0][0]), []
        before = 0
        kinds = [Counter(self.nodes[c].tag for c in node.children) for node in self.nodes]
        above: list[set[int]] = []  # families of tags and, after those, of words among a node's ancestors
        for i, node in enumerate(self.nodes):
            up = self.nodes[node.parent]
            above.append(above[node.parent] | {_TAG.get(up.tag, -1)} | {len(TAG_FAMILIES) + w for w in up.words} if i else set())
            chars, linked, stops, inside = totals[i]
            siblings = self.nodes[node.parent].children if i else [0]
            alike = kinds[node.parent][node.tag] if i else 1
            rows.append([math.log1p(chars), math.log1p(node.own), chars / inside, linked / max(1, chars), 100 * stops / max(1, chars),
                         chars / whole, before / whole, min(node.depth, 20), math.log1p(len(siblings)), alike / len(siblings),
                         *(float(_TAG.get(node.tag) == k) for k in range(len(TAG_FAMILIES))),
                         *(float(k in node.words) for k in range(len(WORD_FAMILIES))),
                         *(float(k in above[i]) for k in (*range(6), *range(len(TAG_FAMILIES), len(TAG_FAMILIES) + len(WORD_FAMILIES))))])
            before += node.own
        return rows
