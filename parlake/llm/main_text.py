"""The main text of web pages, by gradient-boosted trees over page elements.

Each element is described by its tag, the words in its class, id and role, its depth, the
density of text and links below it, and its siblings. Boosted trees give the odds that it
belongs to the article. A last pass over the tree picks the likeliest labels that agree:
below an element of the article lies only article or rejected matter, and below a rejected
element nothing is taken back.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from html.parser import HTMLParser

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession

# Tags that never hold text a reader sees as text.
HIDDEN = {"head", "script", "style", "noscript", "template", "svg", "iframe", "object", "select", "textarea", "button"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label",
          "mark", "q", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var"}
# An open element of the second group ends when a tag of the first begins.
CLOSES = {"li": ("li",), "dt": ("dt", "dd"), "dd": ("dt", "dd"), "tr": ("tr", "td", "th"), "td": ("td", "th"), "th": ("td", "th"),
          "option": ("option",)}
TEXT_TAGS = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "blockquote", "pre", "figcaption"}
BOX_TAGS = {"div", "section", "td", "center", "body", "html"}
ASIDE_TAGS = {"nav", "header", "footer", "aside", "form", "menu", "dialog"}
GOOD_WORDS = {"article", "articlebody", "body", "content", "entry", "main", "post", "story", "text"}
BAD_WORDS = {
    "ad", "ads", "advert", "advertisement", "alert", "banner", "breadcrumb", "breadcrumbs", "comment", "comments", "consent",
    "cookie", "cookies", "disqus", "footer", "form", "gdpr", "header", "login", "masthead", "menu", "modal", "nav", "navbar",
    "navigation", "newsletter", "notice", "notification", "pagination", "popup", "promo", "promoted", "related", "replies",
    "reply", "search", "share", "sharing", "sidebar", "signup", "social", "sponsor", "sponsored", "subscribe", "toolbar", "widget"}
# Words of the list above that an article may also be about, and words that name a part of one:
# "search-intro" introduces a search, where "search-box" is a form.
SUBJECT_WORDS = {"alert", "form", "login", "menu", "navigation", "notice", "notification", "search", "share", "sharing", "signup", "social", "subscribe"}
PART_WORDS = {"abstract", "chapter", "conclusion", "guide", "history", "intro", "introduction", "lead", "notes", "overview", "section", "summary"}
WORDS = re.compile(r"[a-z]+")
SPACE = re.compile(r"\s+")
FEATURES = 16


class Page(HTMLParser):
    """The elements of a page in page order, and its texts with the elements that hold them."""

    def __init__(self, html: str):
        super().__init__(convert_charrefs=True)
        self.parents, self.tags, self.words = [-1], ["html"], [frozenset()]
        self.texts: list[tuple[int, str]] = []  # element, text; -1 stands for a block's edge
        self.open, self.counts, self.hidden = [0], {}, 0
        self.feed(html)
        self.close()

    def pop_to(self, tag: str) -> None:
        while len(self.open) > 1:
            last = self.tags[self.open.pop()]
            self.counts[last] -= 1
            self.hidden -= last in HIDDEN
            if last not in INLINE:
                self.texts.append((-1, ""))
            if last == tag:
                return

    def handle_starttag(self, tag: str, attrs: list) -> None:
        if tag in VOID:
            if tag == "br":
                self.texts.append((self.open[-1], " "))
            elif tag == "hr":
                self.texts.append((-1, ""))
            return
        if tag == "html":
            return  # the root is there already
        if tag == "body" and self.counts.get("head"):
            self.pop_to("head")
        closes = CLOSES.get(tag, ()) if tag in CLOSES else () if tag in INLINE else ("p",)
        for other in closes:
            # A table or list inside an item begins items of its own.
            if self.counts.get(other) and (other == "p" or self.tags[self.open[-1]] in (other, *INLINE, "p")):
                self.pop_to(other)
        words = set()
        for name, value in attrs:
            if name in ("class", "id", "role", "itemprop") and value:
                words.update(WORDS.findall(value.lower()))
        self.parents.append(self.open[-1])
        self.tags.append(tag)
        self.words.append(frozenset(words))
        self.open.append(len(self.tags) - 1)
        self.counts[tag] = self.counts.get(tag, 0) + 1
        self.hidden += tag in HIDDEN
        if tag not in INLINE:
            self.texts.append((-1, ""))

    def handle_startendtag(self, tag: str, attrs: list) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.counts.get(tag):
            self.pop_to(tag)
        elif tag == "p":
            self.texts.append((-1, ""))

    def handle_data(self, data: str) -> None:
        if not self.hidden:
            self.texts.append((self.open[-1], data))


def describe(page: Page) -> np.ndarray:
    """One row of features for each element."""
    n = len(page.tags)
    parents = page.parents
    chars, linked, below, paragraphs = [0] * n, [0] * n, [1] * n, [0] * n
    depth, good, bad, aside = [0] * n, [0] * n, [0] * n, [0] * n
    position, children = [0] * n, [0] * n
    in_link = [False] * n
    for i in range(n):
        p, words, tag = parents[i], page.words[i], page.tags[i]
        good[i] = len(words & GOOD_WORDS) + (tag in ("article", "main"))
        bad[i] = len(words & BAD_WORDS - SUBJECT_WORDS if words & PART_WORDS else words & BAD_WORDS)
        aside[i] = int(tag in ASIDE_TAGS)
        in_link[i] = tag == "a"
        if p >= 0:
            depth[i] = depth[p] + 1
            position[i] = children[p]
            children[p] += 1
            in_link[i] |= in_link[p]
    for i, text in page.texts:
        if i >= 0:
            size = len(text) if not text.isspace() else 0
            chars[i] += size
            linked[i] += size * in_link[i]
    own = chars.copy()
    for i in range(n - 1, 0, -1):
        p = parents[i]
        chars[p] += chars[i]
        linked[p] += linked[i]
        below[p] += below[i]
        paragraphs[p] += paragraphs[i] + (page.tags[i] == "p")
    # Words of the elements above, without the page's outermost boxes.
    good_above, bad_above = [0] * n, [0] * n
    for i in range(1, n):
        p = parents[i]
        good_above[i] = min(3, good_above[p] + good[p]) if page.tags[p] not in ("html", "body") else 0
        bad_above[i] = min(3, bad_above[p] + bad[p] + aside[p]) if page.tags[p] not in ("html", "body") else 0
    out = np.empty((n, FEATURES))
    total = max(1, chars[0])
    for i in range(n):
        p, tag = max(parents[i], 0), page.tags[i]
        size = chars[i]
        out[i] = (tag in TEXT_TAGS, tag in BOX_TAGS, aside[i], tag in ("ul", "ol", "li", "dl"), good[i], bad[i],
                  good_above[i], bad_above[i], min(depth[i], 20), size / below[i], linked[i] / size if size else 0.0,
                  size / total, own[i] / size if size else 0.0, position[i] / children[p] if children[p] else 0.0,
                  min(children[p], 50), min(paragraphs[i], 20))
    return out


# Made-up pages to learn from ---------------------------------------------------------

def sample_page(seed: int) -> tuple[str, list[bool]]:
    """A made-up page and, for each of its elements, whether it belongs to the article.

    Pages vary in which parts they have, how parts are tagged and named, and whether the
    article carries any name at all.
    """
    rnd = random.Random(seed)
    words = ["".join(rnd.choice("aeioustrnlmd") for _ in range(rnd.randint(1, 9))) for _ in range(200)]
    labels: list[bool] = [False]

    def say(low: int, high: int) -> str:
        return " ".join(rnd.choice(words) for _ in range(rnd.randint(low, high)))

    def tag(name: str, main: bool, inside, attrs: str = "") -> str:
        labels.append(main)
        body = inside() if callable(inside) else inside
        return f"<{name}{attrs}>{body}</{name}>"

    def links(main: bool = False) -> str:
        return tag("ul", main, lambda: "".join(
            tag("li", main, lambda: tag("a", main, say(1, 4), ' href="/"')) for _ in range(rnd.randint(2, 9))))

    def named(names: str) -> str:
        return f' {rnd.choice(("class", "class", "id"))}="{rnd.choice(names.split())}{rnd.choice(("", "-box", " wide", "-2"))}"'

    def paragraphs(main: bool, low: int, high: int) -> str:
        return "".join(tag("p", main, lambda: say(1, 90) + (tag("b", main, say(1, 5)) if rnd.random() < 0.2 else ""))
                       for _ in range(rnd.randint(low, high)))

    parts = {
        "menu": lambda: tag("nav", False, links) if rnd.random() < 0.5 else tag("div", False, links, named("nav menu navbar navigation")),
        "head": lambda: (lambda t: tag(t, False, lambda: tag(rnd.choice(("h1", "div", "p")), False, say(1, 5)) + (
            links() if rnd.random() < 0.5 else ""), named("header masthead") if t == "div" else ""))(rnd.choice(("header", "div"))),
        "notice": lambda: tag("div", False, lambda: tag("p", False, say(5, 40)) if rnd.random() < 0.6 else say(5, 40), named("cookie consent notice alert banner gdpr")),
        "advert": lambda: tag(rnd.choice(("div", "div", "aside")), False, lambda: say(3, 30) if rnd.random() < 0.6 else tag("p", False, say(3, 30)), named("ad ads advert sponsored promo")),
        "side": lambda: tag(rnd.choice(("aside", "div")), False, lambda: tag("h3", False, say(1, 4)) + (links() if rnd.random() < 0.6 else paragraphs(False, 1, 3)), named("sidebar widget related")),
        "form": lambda: tag("form", False, lambda: tag("label", False, say(1, 8)) + tag("p", False, say(3, 20)), named("newsletter search subscribe login")),
        "comments": lambda: tag(rnd.choice(("section", "div", "ol")), False, lambda: tag("h3", False, say(1, 3)) + "".join(
            tag(rnd.choice(("div", "li", "article")), False, lambda: tag("p", False, say(4, 60)), named("comment reply")) for _ in range(rnd.randint(1, 8))), named("comments replies disqus")),
        "foot": lambda: tag("footer", False, lambda: (say(3, 25) if rnd.random() < 0.5 else tag("p", False, say(3, 25))) + (
            links() if rnd.random() < 0.4 else ""))
        if rnd.random() < 0.6 else tag("div", False, say(3, 25), named("footer")),
    }

    def some(names: str, chance: float) -> str:
        return "".join(parts[n]() for n in names.split() if rnd.random() < chance)

    def article() -> str:
        out = tag(rnd.choice(("h1", "h1", "h2")), True, say(2, 14)) if rnd.random() < 0.9 else ""
        for _ in range(rnd.randint(1, 4)):
            out += paragraphs(True, 1, 7)
            kind = rnd.random()
            if kind < 0.15:
                out += tag("ul", True, lambda: "".join(tag("li", True, say(3, 25)) for _ in range(rnd.randint(2, 6))))
            elif kind < 0.3:
                out += tag("blockquote", True, lambda: tag("p", True, say(5, 50)))
            elif kind < 0.45:
                out += tag("h2", True, say(1, 8))
            elif kind < 0.6:
                out += some("advert side form", 0.3)
        return out + some("comments side", 0.2)

    box = rnd.choice(("article", "article", "main", "div", "section"))
    attrs = named("article content entry main post story text") if rnd.random() < (0.8 if box in ("div", "section") else 0.4) else ""

    def page() -> str:
        main = lambda: tag(box, True, article, attrs)
        return some("notice head menu advert", 0.6) + (
            tag("div", False, lambda: main() + some("side comments", 0.5), named("page wrapper container row"))
            if rnd.random() < 0.4 else main()) + some("comments side form advert foot", 0.6)

    def wrapped(times: int) -> str:
        return tag("div", False, lambda: wrapped(times - 1), named("page wrapper container row") if rnd.random() < 0.5 else "") if times else page()

    def cells() -> str:
        """The page as a table without names: a menu above or beside the article, a footer below."""
        menu = lambda: tag("td", False, lambda: links() if rnd.random() < 0.3 else " ".join(
            tag("a", False, say(1, 3), ' href="/"') for _ in range(rnd.randint(2, 9))))
        row = lambda *inside: tag("tr", False, lambda: "".join(cell() for cell in inside))
        main, foot = lambda: tag("td", True, article), lambda: tag("td", False, lambda: say(3, 20))
        beside = rnd.random() < 0.6
        return (row(menu, main) if beside else row(menu) + row(main)) + (row(foot) if rnd.random() < 0.8 else "")

    head = tag("head", False, lambda: tag("title", False, say(1, 9)))
    if seed % 8 == 7:
        return head + tag("body", False, lambda: tag("table", False, cells)), labels
    return head + tag("body", False, lambda: wrapped(rnd.choice((0, 0, 0, 1, 2, 3)))), labels


def fit_elements(spark: SparkSession, pages: int = 400, trees: int = 12, depth: int = 5) -> list:
    """Train the boosted trees on ``pages`` made-up pages; returns each tree's weight and nodes."""
    rows = []
    for seed in range(pages):
        html, labels = sample_page(seed)
        rows += [(float(label), Vectors.dense(row)) for label, row in zip(labels, describe(Page(html)), strict=True)]
    sample = spark.createDataFrame(rows, ["label", "features"]).coalesce(1).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=depth, stepSize=0.3, seed=1).fit(sample)
    sample.unpersist()

    def nodes(node, out: list) -> int:
        """Append the node's feature, threshold, children and prediction; return its place."""
        at = len(out)
        out.append(None)
        if node.subtreeDepth() == 0:
            out[at] = (0, np.inf, at, at, node.prediction())
        else:
            split = node.split()
            left, right = nodes(node.leftChild(), out), nodes(node.rightChild(), out)
            out[at] = (split.featureIndex(), split.threshold(), left, right, 0.0)
        return at

    fitted = []
    for tree, weight in zip(model.trees, model.treeWeights):
        table: list = []
        nodes(tree._call_java("rootNode"), table)
        fitted.append((weight, depth, [np.array(c) for c in zip(*table)]))
    return fitted


def odds(trees: list, x: np.ndarray) -> np.ndarray:
    """The boosted trees' log-odds that each element belongs to the article."""
    total = np.zeros(len(x))
    rows = np.arange(len(x))
    for weight, depth, (feature, threshold, left, right, value) in trees:
        at = np.zeros(len(x), np.int64)
        for _ in range(depth):
            at = np.where(x[rows, feature[at]] <= threshold[at], left[at], right[at])
        total += weight * value[at]
    return 2 * total


def decode(parents: list[int], score: np.ndarray) -> list[bool]:
    """The likeliest labels without contradictions between elements above and below.

    Each element is outside the article with the article perhaps below it, in the article, or
    rejected with all that it holds.
    """
    n = len(parents)
    outside, inside, rejected = (-score).tolist(), score.tolist(), (-score).tolist()
    for i in range(n - 1, 0, -1):
        p = parents[i]
        outside[p] += max(outside[i], inside[i], rejected[i])
        inside[p] += max(inside[i], rejected[i])
        rejected[p] += rejected[i]
    state = [0] * n
    for i in range(n):
        above = state[parents[i]] if i else 0
        if above == 2 or above == 1 and rejected[i] > inside[i]:
            state[i] = 2
        elif above == 1 or inside[i] >= max(outside[i], rejected[i]):
            state[i] = 1
    return [s == 1 for s in state]


def article(html: str | None, trees: list) -> str:
    """The article's blocks, one a line, with single spaces inside."""
    if not html:
        return ""
    page = Page(html)
    chosen = decode(page.parents, odds(trees, describe(page)))
    blocks, block = [], []
    for i, text in [*page.texts, (-1, "")]:
        if i < 0:
            if joined := SPACE.sub(" ", "".join(block)).strip():
                blocks.append(joined)
            block = []
        elif chosen[i]:
            block.append(text)
    return "\n".join(blocks)


def extract_main_text(pages: DataFrame, trees: list | None = None) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` for every row of ``pages``.

    A null or empty html, and a page without an article, give an empty text. Unclosed and
    stray tags are repaired as browsers do in common cases. Repeated rows each give a row;
    other columns are ignored.
    """
    trees = trees or fit_elements(pages.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                some = batch.slice(at, 500)
                texts = [article(html.as_py(), trees) for html in some.column(2)]
                yield pa.RecordBatch.from_arrays(
                    [some.column(0), some.column(1), pa.array(texts, pa.string()), pa.array(map(len, texts), pa.int64())],
                    ["page_id", "url", "text", "n_chars"])

    return pages.select(pages["page_id"].cast("long"), "url", "html").mapInArrow(
        run, "page_id long, url string, text string, n_chars long")
