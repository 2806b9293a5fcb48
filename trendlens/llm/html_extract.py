"""Main text of web pages, by gradient-boosted trees over DOM nodes.

Each element is described by the size and density of its subtree, its attribute words, its
depth and its siblings, and boosted trees score how likely it holds article text. The
scores are decoded over the whole tree: an element is kept only within kept ancestors, and
an ancestor only if it and its kept descendants are worth it together, so that choices
can't contradict each other. The trees are trained on pages that :func:`sample_page`
lays out at random, with marked article parts amid menus, adverts, forms and comments.
"""

from __future__ import annotations

import html
import random
import re
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TRAINING_PAGES = 800
TREES, TREE_DEPTH, RATE, BINS = 60, 4, 0.2, 24
# quotes in a tag count only behind an equals sign, as in browsers
_TOKEN = re.compile(r"<!--.*?(?:-->|\Z)|<([a-zA-Z][^\s/>]*)((?:[^>=]++|=\s*+\"[^\"]*+\"|=\s*+'[^']*+'|=)*+)>?|</([a-zA-Z][^\s>]*)[^>]*>?|<[!?][^>]*>?|[^<]+|<", re.S)
_ATTR = re.compile(r"\b(?:class|id|role)\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+))", re.I)
_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_HIDDEN = frozenset("script style noscript template svg iframe textarea select title object canvas".split())
# the content of these is text up to their own end tag, whatever it looks like
_RAW_END = {t: re.compile(rf"</{t}(?=[\s/>])[^>]*>?", re.I) for t in "script style noscript iframe textarea title".split()}
_INLINE = frozenset("""a abbr b bdi bdo big cite code del dfn em font i ins kbd label mark q s samp
small span strike strong sub sup time tt u var""".split())
_IN_SELECT = _INLINE | {"option", "optgroup", "hr", "button", "img", "svg", "selectedcontent"}    # other elements end an unclosed list
_ENDS_ITSELF = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}}
_TAGS = {t: i for i, group in enumerate([
    "", "article main", "p blockquote pre", "h1 h2 h3 h4 h5 h6", "nav menu", "footer", "header", "aside", "form fieldset button",
    "li dd dt", "ul ol dl", "section", "table tbody thead tr td th", "figure figcaption", "body html"]) for t in group.split()}
_NOISE_WORDS = frozenset("""ad ads advert advertisement sponsor sponsored promo promotion banner nav navigation menu
breadcrumb breadcrumbs footer header sidebar side widget comment comments reply replies discussion share social related
recommended subscribe newsletter cookie cookies consent notice alert warning message popup modal overlay login signup
form search pager pagination tags legal copyright masthead toolbar complementary contentinfo disqus respond""".split())
_TEXT_WORDS = frozenset("article content main post entry story body text page".split())


@dataclass
class Page:
    """Elements in the order they start, and the pieces of text with the block they stand in."""

    tags: list[str] = field(default_factory=lambda: ["html"])
    attrs: list[str] = field(default_factory=lambda: [""])
    parent: list[int] = field(default_factory=lambda: [-1])
    pieces: list[tuple[int, int, str, bool]] = field(default_factory=list)   # element, block, text, in a link


def parse(source: str) -> Page:
    """Read markup as browsers do where it is unclosed or wrongly nested."""
    page, block, links, hidden = Page(), 0, 0, ""
    stack: list[tuple[str, int]] = [("html", 0)]   # open elements; plain inline ones share their parent's number

    def close(at: int) -> None:
        nonlocal links
        links -= sum(t == "a" for t, _ in stack[at:])
        del stack[at:]

    at = 0
    while m := _TOKEN.match(source, at):
        at = m.end()
        start, attrs, end = m.group(1, 2, 3)
        if start and start.lower() in _RAW_END and not (hidden and attrs.endswith("/")):   # drawings may hold <title/>
            over = _RAW_END[start.lower()].search(source, at)
            at = over.end() if over else len(source)
        elif hidden and not (hidden == "select" and start and start.lower() not in _IN_SELECT):
            hidden = "" if end and end.lower() == hidden else hidden
        elif start:
            tag, hidden = start.lower(), ""
            if tag == "svg" and attrs.endswith("/"):     # a drawing without content
                continue
            if tag in _HIDDEN:
                hidden = tag
            elif tag in _VOID:
                page.pieces.append((stack[-1][1], block, " ", False))
                block += tag == "hr"
            elif tag == "html":
                page.attrs[0] = attrs
            else:
                inline = tag in _INLINE
                if not inline:
                    block += 1
                    ends = _ENDS_ITSELF.get(tag, ())
                    for i in range(len(stack) - 1, 0, -1):
                        if stack[i][0] == "p" or stack[i][0] in ends:
                            close(i)
                            break
                        if stack[i][0] not in _INLINE:
                            break
                node = stack[-1][1]
                if not inline or _ATTR.search(attrs):
                    node = len(page.tags)
                    page.tags.append(tag)
                    page.attrs.append(attrs)
                    page.parent.append(stack[-1][1])
                stack.append((tag, node))
                links += tag == "a"
        elif end:
            tag = end.lower()
            for i in range(len(stack) - 1, 0, -1):
                if stack[i][0] == tag:
                    close(i)
                    break
            block += tag not in _INLINE
        elif not m[0].startswith(("<!", "<?")):
            page.pieces.append((stack[-1][1], block, m[0], links > 0))
    return page


def describe(page: Page) -> np.ndarray:
    """The features of each element."""
    n, parent = len(page.tags), np.array(page.parent)
    own = np.zeros((n, 5))   # letters, letters in links, sentence marks, pieces, elements
    for node, _, text, linked in page.pieces:
        size = len(text.strip())
        if size:
            own[node] += (size, size * linked, text.count(".") + text.count(","), 1, 0)
    own[:, 4] = 1
    whole, depth, order, siblings = own.copy(), np.zeros(n), np.zeros(n), np.zeros(n)
    for i in range(n - 1, 0, -1):
        whole[parent[i]] += whole[i]
    for i in range(1, n):
        depth[i] = depth[parent[i]] + 1
        order[i] = siblings[parent[i]]
        siblings[parent[i]] += 1
    words = [set(re.findall("[a-z]+", " ".join(filter(None, sum(_ATTR.findall(a), ()))).lower())) if a else set() for a in page.attrs]
    noise = np.array([bool(w & _NOISE_WORDS) for w in words], float)
    good = np.array([bool(w & _TEXT_WORDS) for w in words], float)
    up = np.maximum(parent, 0)
    letters, above = whole[:, 0], whole[up, 0]
    kind = np.array([_TAGS.get(t, 0) for t in page.tags])
    return np.column_stack([
        np.log1p(letters), whole[:, 1] / np.maximum(letters, 1), whole[:, 2] / np.maximum(letters, 1),
        letters / whole[:, 4], np.log1p(own[:, 0]), depth, order, siblings[up], siblings,
        letters / np.maximum(above, 1), np.log1p(above / np.maximum(siblings[up], 1)), letters / max(letters[0], 1),
        noise, good, kind, kind[up], noise[up], good[up], np.eye(len(set(_TAGS.values())) + 1)[kind]])


@dataclass
class Trees:
    """Boosted trees of one depth: (trees, inner nodes) splits and (trees, leaves) values."""

    feature: np.ndarray
    border: np.ndarray
    leaf: np.ndarray

    def score(self, x: np.ndarray) -> np.ndarray:
        total, rows = np.zeros(len(x)), np.arange(len(x))
        for feature, border, leaf in zip(self.feature, self.border, self.leaf):
            at = np.zeros(len(x), int)
            for _ in range(TREE_DEPTH):
                at = 2 * at + 1 + (x[rows, feature[at]] > border[at])
            total += leaf[at - len(feature)]
        return total


def boost(x: np.ndarray, y: np.ndarray) -> Trees:
    """Fit the log odds of y with second-order gradient boosting over binned features."""
    borders = [np.unique(np.quantile(c, np.linspace(0, 1, BINS + 1)[1:-1])) for c in x.T]
    binned = np.column_stack([np.searchsorted(b, c, "left") for b, c in zip(borders, x.T)])
    inner, total, trees = 2 ** TREE_DEPTH - 1, np.zeros(len(x)), []
    for _ in range(TREES):
        p = 1 / (1 + np.exp(-total))
        slope, bend = y - p, p * (1 - p)
        at, feature, border = np.zeros(len(x), int), np.zeros(inner, int), np.full(inner, np.inf)
        for level in range(TREE_DEPTH):
            first, width = 2 ** level - 1, 2 ** level
            best = np.full(width, 1e-6)
            for f, cuts in enumerate(borders):
                cell = (at - first) * BINS + binned[:, f]
                g, h = (np.bincount(cell, v, width * BINS).reshape(width, BINS).cumsum(1) for v in (slope, bend))
                gain = g ** 2 / (h + 1) + (g[:, -1:] - g) ** 2 / (h[:, -1:] - h + 1) - g[:, -1:] ** 2 / (h[:, -1:] + 1)
                gain = gain[:, :len(cuts)]
                if gain.size:
                    top = gain.argmax(1)
                    better = gain[np.arange(width), top] > best
                    best[better] = gain[np.arange(width), top][better]
                    feature[first:first + width][better], border[first:first + width][better] = f, cuts[top[better]]
            at = 2 * at + 1 + (x[np.arange(len(x)), feature[at]] > border[at])
        g, h = (np.bincount(at - inner, v, inner + 1) for v in (slope, bend))
        leaf = RATE * g / (h + 1)
        total += leaf[at - inner]
        trees.append((feature, border, leaf))
    return Trees(*(np.array(part) for part in zip(*trees)))


def decode(parent: list[int], score: np.ndarray) -> np.ndarray:
    """The best consistent choice: an element is kept only if its parent is."""
    worth = score.astype(float).copy()
    for i in range(len(parent) - 1, 0, -1):
        worth[parent[i]] += max(worth[i], 0)
    keep = worth > 0
    for i in range(1, len(parent)):
        keep[i] &= keep[parent[i]]
    return keep


def text_of(page: Page, keep: np.ndarray) -> str:
    """Kept text in page order: references decoded, white space joined, one line a block."""
    blocks: dict[int, list[str]] = {}
    for node, block, text, _ in page.pieces:
        if keep[node]:
            blocks.setdefault(block, []).append(html.unescape(text) if "&" in text else text)
    lines = (" ".join("".join(parts).split()) for parts in blocks.values())
    return "\n".join(line for line in lines if line)


def sample_page(rng: random.Random) -> str:
    """A made-up page for training; elements of its article carry the attribute ``keep``."""
    def prose(low: int, high: int) -> str:
        words = ["".join(rng.choice("aeioustrnlmdp") for _ in range(rng.randint(1, 11))) for _ in range(rng.randint(low, high))]
        return " ".join(w + rng.choice(["", "", "", "", "", ",", "."]) for w in words).capitalize()

    def links(n: int) -> str:
        return "<ul>" + "".join(f"<li><a href='/x'>{prose(1, 3)}</a></li>" for _ in range(n)) + "</ul>"

    def named(words: str, inner: str, tags: str = "div div section aside") -> str:
        return "<{0} {1}='{2}'>{3}</{0}>".format(rng.choice(tags.split()), rng.choice(["class", "class", "id"]), rng.choice(words.split()), inner)

    some = lambda: "".join(f"<p>{prose(2, 40)}</p>" for _ in range(rng.randint(1, 4)))
    noise = {
        "menu": lambda: rng.choice([f"<nav>{links(rng.randint(2, 9))}</nav>", named("menu nav breadcrumbs navigation", links(rng.randint(2, 9)))]),
        "header": lambda: f"<header>{rng.choice([prose(1, 12), links(3), '<h1>' + prose(1, 4) + '</h1>'])}</header>",
        "footer": lambda: rng.choice([f"<footer>{prose(2, 30)}</footer>", f"<footer>&copy; {some()}</footer>", named("footer legal copyright", some())]),
        "aside": lambda: rng.choice([f"<aside>{some()}</aside>", named("sidebar widget related", some() + links(3)), f"<aside>{links(5)}</aside>"]),
        "ad": lambda: named("ad ads advert sponsored promo banner ad-box", rng.choice([prose(1, 30), some()]), "div div p section"),
        "notice": lambda: named("notice cookie-notice alert consent popup message", rng.choice([prose(3, 30), some()]), "div div p section"),
        "form": lambda: f"<form>{prose(1, 8)}<label>{prose(1, 3)}</label><input><button>{prose(1, 2)}</button></form>",
        "comments": lambda: named("comments discussion replies respond comment-list", f"<h3>{prose(1, 2)}</h3>" + "".join(
            rng.choice([f"<div class='comment'><p>{prose(2, 50)}</p></div>", f"<p>{prose(2, 50)}</p>"]) for _ in range(rng.randint(1, 6)))),
    }
    any_noise = lambda: noise[rng.choice(list(noise))]()

    def part() -> str:
        kind = rng.random()
        if kind < 0.7:
            return f"<p keep>{prose(1, 90)}" + rng.choice(["</p>", "</p>", "<br>"])
        if kind < 0.8:
            return f"<h2 keep>{prose(1, 8)}</h2>"
        if kind < 0.9:
            return "<ul keep>" + "".join(f"<li keep>{prose(1, 20)}</li>" for _ in range(rng.randint(2, 5))) + "</ul>"
        return rng.choice([f"<blockquote keep>{prose(4, 40)}</blockquote>", f"<div keep>{prose(5, 80)}</div>", f"<pre keep>{prose(4, 30)}</pre>",
                           f"<table keep><tr keep><td keep>{prose(1, 9)}</td><td keep>{prose(1, 9)}</td></tr></table>"])

    inner = [f"<h1 keep>{prose(1, 14)}</h1>", *(part() for _ in range(rng.choice([0, 1, 2, 4, 8, 20])))]
    for _ in range(rng.choice([0, 0, 0, 1, 2])):
        inner.insert(rng.randint(0, len(inner)), any_noise())
    body = "".join(inner)
    wrap = rng.choice(["article", "article", "article", "main", "section", "div class='content'", "div class='post-body'", "div id='main'", "div class='entry'", "div", ""])
    body = f"<{wrap} keep>{body}</{wrap.split()[0]}>" if wrap else body
    if rng.random() < 0.3:
        body = f"<div keep>{any_noise() if rng.random() < 0.5 else ''}{body}</div>"
    return (f"<html><head><title>x</title></head><body keep>{''.join(any_noise() for _ in range(rng.randint(0, 4)))}{body}"
            f"{''.join(any_noise() for _ in range(rng.randint(0, 4)))}</body></html>")


def train(pages: int = TRAINING_PAGES, seed: int = 11) -> Trees:
    """Boosted trees fitted on generated pages; the same for the same arguments."""
    rng = random.Random(seed)
    parsed = [parse(sample_page(rng)) for _ in range(pages)]
    kept = [np.array([i == 0 or re.search(r"\bkeep\b", a) is not None for i, a in enumerate(p.attrs)]) for p in parsed]
    return boost(np.vstack([describe(p) for p in parsed]), np.concatenate(kept).astype(float))


def main_texts(sources: list[str], trees: Trees) -> list[str]:
    """The main text of each page; empty if it has none."""
    pages = [parse(s) for s in sources]
    if not pages:
        return []
    scores = np.split(trees.score(np.vstack([describe(p) for p in pages])), np.cumsum([len(p.tags) for p in pages])[:-1])
    return [text_of(p, decode(p.parent, s)) for p, s in zip(pages, scores)]


def extract_pages(pages: DataFrame) -> DataFrame:
    """One row per page: page_id, url, text, n_chars (characters of text).

    The whole markup is read. Null and empty markup, and pages without an article, give an
    empty text; repeated rows give repeated results and an empty table none.
    """
    shared = pages.sparkSession.sparkContext.broadcast(train())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                rows = batch.slice(at, 200)
                texts = main_texts([s or "" for s in rows.column(2).to_pylist()], shared.value)
                yield pa.RecordBatch.from_arrays(
                    [rows.column(0), rows.column(1), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(F.col("page_id").cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
