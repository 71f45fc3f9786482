"""The main text of web pages, found with a graphical model over the DOM tree.

Every element is content or not. How likely an element is content depends on
its parent's state and on what it is (tag and telling names in its attributes);
its text and links are further evidence. Sum-product message passing, once up
and once down the tree, gives each element's exact probability. All parameters
are counts from labelled pages.
"""

from __future__ import annotations

import html
import re
from collections import Counter
from dataclasses import dataclass, field

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.session import read_table, ship_library

#: About as many pages with an article element are used for training, picked by a hash.
TRAINING_PAGES = 300
#: How many times an example page counts.
EXAMPLE_WEIGHT = 5

_VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
_RAW = frozenset("script style title textarea noscript template iframe svg".split())
_INLINE = frozenset("a abbr b bdi bdo big br cite code del dfn em font i img ins kbd mark q s samp small span strike "
                    "strong sub sup time tt u var wbr".split())
#: An element of these kinds ends an open one of the same group.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
         "th": {"td", "th"}, "option": {"option"}}
#: Parts of class names, ids and roles that tell what an element holds.
_NAMES = {
    "rest": re.compile(r"(?i)\b(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notice|popup|modal|"
                       r"comments?|respond|disqus|replies|side-?bar|widget|nav\w*|menu|breadcrumbs?|foot(?:er)?|"
                       r"head(?:er)?|masthead|share|social|related|recommend\w*|subscribe|newsletter|login|search)\b"),
    "main": re.compile(r"(?i)\b(?:article|content|main|post|entry|story|body|text)\b"),
}
#: A comment, another declaration, or a tag. A quote belongs to the markup only around a value behind
#: an equals sign; one that is never closed counts as a plain character.
_MARKUP = re.compile(r"""<!--(?:-?>|.*?(?:--!?>|$))|<(?:[!?]|/(?![a-zA-Z]))[^>]*+>|<(/?)([a-zA-Z][^\s/>]*+)
                         ((?:[\s/]++|[^\s/>][^\s/>=]*+(?:\s*+=\s*+(?:"[^"]*+"|'[^']*+'|[^\s>"'][^\s>]*+|(?=>)))?+)*+)>""", re.S | re.X)
#: What begins markup; any other "<" is text.
_BEGINS = re.compile(r"<[a-zA-Z/!?]")
_NAMED = re.compile(r"""(?i)(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""")
_HIDDEN = re.compile(r"(?i)\shidden(?:[\s=]|$)|display\s*:\s*none|aria-hidden\s*=\s*[\"']?true")

#: Made-up pages whose elements marked ``keep`` are content with all that is in them, except
#: those marked ``drop``. They show layouts that the pages at hand may lack.
EXAMPLES = [
    "<body><header><h1>Site</h1><p>Motto</p></header><div id=content keep><h1>A</h1><p>Text.</p><ul><li>One</li></ul>"
    "<div class=share drop><p>Share</p></div><blockquote><p>Words.</p></blockquote></div>"
    "<div id=sidebar><h2>More</h2><ul><li>Link</li></ul></div><div class=cookie-notice><p>We use cookies.</p></div></body>",
    "<body><nav><ul><li>Home</li></ul></nav><main keep><article><header><h1>A</h1></header><section><h2>B</h2><p>Text.</p>"
    "<pre>Code</pre><table><tbody><tr><td>1</td></tr></tbody></table><figure><figcaption>A picture</figcaption></figure>"
    "</section><aside drop><p>See also</p></aside><form drop><label>Mail</label><p>Sign up</p></form>"
    "<section class=comments drop><h3>Comments</h3><div><p>Nice.</p></div></section></article></main>"
    "<aside><p>Popular</p></aside><footer><p>Legal</p></footer></body>",
    "<body><div class=wrapper><div class=menu><p>Home</p></div><div class=post keep><h2>A</h2><div><p>Text.</p></div>"
    "<ol><li>One</li></ol><dl><dt>A</dt><dd>B</dd></dl><div class=ad drop><p>Buy</p></div>"
    "<footer drop><p>Tags</p></footer><div id=comments drop><ol><li><p>Nice.</p></li></ol></div></div></div></body>",
    "<body><nav><ul><li>Home</li></ul></nav><article keep><h1>A</h1><p>Text.</p><p>More.</p>"
    "<div class=comments drop><h3>Comments</h3><p>Nice.</p></div></article><footer>Legal</footer></body>",
]


@dataclass
class Element:
    tag: str
    parent: int
    names: str = ""
    attributes: str = ""
    length: int = 0
    linked: int = 0

    def kind(self) -> tuple[str, str]:
        return self.tag, self.names

    def shape(self) -> str:
        if not self.length:
            return "empty"
        return ("links" if 2 * self.linked > self.length else "text") + ("+" if self.length > 100 else "")


@dataclass
class Page:
    """Elements in page order, parents first, and blocks of text as (element, pieces)."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1)])
    blocks: list[tuple[int, list[str]]] = field(default_factory=list)


class _OpenTags:
    """The open elements from the outermost to the innermost, each as (tag, the element that its text belongs to)."""

    def __init__(self) -> None:
        self.tags: list[tuple[str, int]] = [("html", 0)]
        self.count = Counter(["html"])

    def push(self, tag: str, owner: int) -> None:
        self.tags.append((tag, owner))
        self.count[tag] += 1

    def close_from(self, depth: int) -> None:
        for tag, _ in self.tags[depth:]:
            self.count[tag] -= 1
        del self.tags[depth:]

    def close(self, tag: str) -> None:
        """Close the innermost element of this kind with all in it; without one, nothing."""
        if self.count[tag] and tag != "html":
            self.close_from(next(k for k in range(len(self.tags) - 1, 0, -1) if self.tags[k][0] == tag))

    def make_room(self, tag: str) -> None:
        """Close what a new block element ends, up to the block around it."""
        ends = _ENDS.get(tag, {"p"})
        k = len(self.tags) - 1
        while k > 0 and any(self.count[end] for end in ends):
            if self.tags[k][0] in ends:
                self.close_from(k)
            elif self.tags[k][0] not in _INLINE and self.tags[k][0] != "p":
                break
            k -= 1


def parse(source: str) -> Page:
    """Read HTML as it comes: unclosed and stray tags are allowed. Inline elements belong to the block around them.

    The page is read once from start to end. A tag that is never closed takes
    the rest of the page with it, as in a browser.
    """
    page = Page()
    open_tags = _OpenTags()
    at, new_block = 0, True

    def add_text(raw: str) -> None:
        nonlocal new_block
        if not raw:
            return
        owner = open_tags.tags[-1][1]
        text = html.unescape(raw)
        if new_block or page.blocks[-1][0] != owner:
            page.blocks.append((owner, []))
            new_block = False
        page.blocks[-1][1].append(text)
        size = len(text.strip())
        page.elements[owner].length += size
        if open_tags.count["a"]:
            page.elements[owner].linked += size

    while begin := _BEGINS.search(source, at):
        add_text(source[at:begin.start()])
        found = _MARKUP.match(source, begin.start())
        if not found:
            return page
        at = found.end()
        closing, tag, attributes = found[1], (found[2] or "").lower(), found[3] or ""
        if not tag:
            continue
        if closing:
            open_tags.close(tag)
            new_block |= tag not in _INLINE
        elif tag == "svg" and attributes.endswith("/"):
            new_block = True  # a closed picture holds nothing
        elif tag in _RAW:
            end = re.compile(rf"(?i)</{tag}(?=[\s/>])[^>]*+>").search(source, at)
            at = end.end() if end else len(source)
            new_block |= tag not in _INLINE and tag != "script"
        elif tag == "br":
            add_text(" ")
        elif tag == "html" or tag in _VOID:
            new_block |= tag == "hr"
        else:
            named = " ".join(_NAMED.findall(attributes)) if attributes else ""
            names = next((name for name, known in _NAMES.items() if named and known.search(named)), "")
            if attributes and _HIDDEN.search(attributes):
                names = "rest"
            if tag in _INLINE:
                if names != "rest":
                    open_tags.push(tag, open_tags.tags[-1][1])
                    continue
            else:
                open_tags.make_room(tag)
                new_block = True
            page.elements.append(Element(tag, open_tags.tags[-1][1], names, attributes))
            open_tags.push(tag, len(page.elements) - 1)
    add_text(source[at:])
    return page


@dataclass
class Model:
    """Counts from labelled pages, turned into probabilities when asked."""

    states: Counter = field(default_factory=Counter)
    shapes: Counter = field(default_factory=Counter)

    def learn(self, page: Page, content: list[bool], weight: int = 1) -> None:
        for element, state in zip(page.elements, content):
            above = element.parent >= 0 and content[element.parent]
            for kind in (element.kind(), element.tag, element.names, None):
                self.states[above, kind, state] += weight
            self.shapes[state, element.shape()] += weight
            self.shapes[state, None] += weight

    def _chance(self, above: bool, element: Element) -> float:
        """Of being content, given the parent's state; rare kinds lean on wider ones."""
        chance = 0.5
        for kind in (None, element.tag, element.names if element.names else None, element.kind()):
            yes, no = self.states[above, kind, True], self.states[above, kind, False]
            chance = (yes + chance) / (yes + no + 1)
        return chance

    def marginals(self, page: Page) -> list[float]:
        """The probability of each element to be content, by messages up and down the tree."""
        elements = page.elements
        moves, evidence = [], []
        for element in elements:
            key = (element.kind(), element.shape())
            if key not in self._known:
                a, b = self._chance(False, element), self._chance(True, element)
                shape = [(self.shapes[s, key[1]] + 1) / (self.shapes[s, None] + 6) for s in (False, True)]
                self._known[key] = ((1 - a, a), (1 - b, b)), shape
            move, shape = self._known[key]
            moves.append(move)
            evidence.append(list(shape))
        up = [(1.0, 1.0)] * len(elements)
        for k in range(len(elements) - 1, 0, -1):
            own, total = evidence[k], sum(evidence[k])
            own[0], own[1] = own[0] / total, own[1] / total
            up[k] = tuple(move[0] * own[0] + move[1] * own[1] for move in moves[k])
            above = evidence[elements[k].parent]
            above[0] *= up[k][0]
            above[1] *= up[k][1]
            if above[0] + above[1] < 1e-100:
                above[0], above[1] = above[0] * 1e100, above[1] * 1e100
        down = [(1.0, 0.0)]  # the document itself is never content as a whole
        for k in range(1, len(elements)):
            parent, move = down[elements[k].parent], moves[k]
            # the parent's belief without what this element told it
            rest = [parent[s] / max(up[k][s], 1e-300) for s in (0, 1)]
            belief = [(rest[0] * move[0][s] + rest[1] * move[1][s]) * evidence[k][s] for s in (0, 1)]
            total = sum(belief) or 1.0
            down.append((belief[0] / total, belief[1] / total))
        return [belief[1] for belief in down]

    def __post_init__(self) -> None:
        self._known: dict = {}


def _inherited(page: Page, begins: list[bool], ends: list[bool]) -> list[bool]:
    content: list[bool] = []
    for element, begin, end in zip(page.elements, begins, ends):
        content.append(not end and (begin or (element.parent >= 0 and content[element.parent])))
    return content


def train(pages: list[str]) -> Model:
    """Learn from the example pages and from pages whose publishers mark their article with its own element."""
    model = Model()
    for source in EXAMPLES:
        page = parse(source)
        marks = [element.attributes.split() for element in page.elements]
        model.learn(page, _inherited(page, ["keep" in x for x in marks], ["drop" in x for x in marks]), EXAMPLE_WEIGHT)
    apart = {"nav", "aside", "footer", "form", "button"}
    for source in pages:
        page = parse(source)
        tags = [element.tag for element in page.elements]
        if "article" in tags:
            model.learn(page, _inherited(page, [tag == "article" for tag in tags],
                                         [x.tag in apart or x.names == "rest" for x in page.elements]))
    return model


def main_text(source: str, model: Model) -> str:
    """The text of all content blocks in page order, each on one line, with an empty line between."""
    page = parse(source)
    chance = model.marginals(page)
    blocks = (" ".join("".join(pieces).split()) for owner, pieces in page.blocks if chance[owner] >= 0.5)
    return "\n\n".join(block for block in blocks if block)


def extract(pages: DataFrame, model: Model) -> DataFrame:
    """The main text of every page: page_id, url, text and n_chars, one row per input row.

    A null page counts as empty and has an empty text. Ids and urls are passed
    on as they are, null or repeated; other columns are not read.
    """
    ship_library(pages.sparkSession)

    @F.pandas_udf("string")
    def texts(sources: pd.Series) -> pd.Series:
        return sources.fillna("").map(lambda source: main_text(source, model))

    return (pages.select(pages["page_id"].alias("page_id"), pages["url"].alias("url"), texts(pages["html"]).alias("text"))
            .select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars")))


def training_pages(pages: DataFrame) -> list[str]:
    """About TRAINING_PAGES different pages that mark their article, whatever the order of the table."""
    marked = pages.where(F.col("html").rlike(r"(?i)<article[\s/>]")).select("page_id", "html")
    bound = int(2**31 * min(1.0, TRAINING_PAGES / max(marked.count(), 1)))
    picked = marked.where(F.pmod(F.xxhash64("page_id", "html"), F.lit(2**31)) < bound)
    return [row["html"] for row in picked.select("html").distinct().collect()]


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The main text of every page, by a model trained on a bounded number of the same pages."""
    pages = read_table(spark, tables_dir, "pages")
    return extract(pages, train(training_pages(pages)))
