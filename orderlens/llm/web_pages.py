"""Main text of web pages, found by aligning pages of the same site.

Pages of one host come from one template. Each page's element tree is aligned
with those of other pages of its host by simple tree matching: elements match
if their names do, and the order of siblings is kept. Blocks with the same text
in all of them are template and go; blocks that vary are slots of the template,
and all of them are content. Where a page marks its article itself, that is
taken whole, also with a heading that other articles share. Menus, adverts,
comments and the like vary as well; they are known by their element or class,
but never if they hold a large part of the page's varying text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

TOKEN = re.compile(r"""<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|iframe)\b.*?(?:</\1\s*>|\Z)
                       |<(/?)([a-z][^\s/>]*)((?:[^>"']|"[^"]*"|'[^']*')*)>|<[!?][^>]*>""", re.S | re.I | re.X)
BROKEN_TAG = re.compile(r"<[a-z/!][^>]*\Z", re.I)
MARKS = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+))""", re.I)
LARGE_HOSTS, LEAST_SHARE, MOST_SHARE = 1000, 500, 20_000
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "source", "track", "wbr"}
INLINE = {"a", "abbr", "b", "bdi", "bdo", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "mark",
          "q", "s", "samp", "small", "span", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr"}
# Elements that end an open paragraph, list item or cell of their own kind.
CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
          "th": {"td", "th"}, "option": {"option"}}
# Elements whose class may say that they are no content; a marked heading or paragraph is part of its text.
CONTAINERS = {"div", "section", "main", "article", "table", "ul", "ol", "dl", "center", "details"}
OUTSIDE = {"head", "title", "nav", "header", "footer", "aside", "form", "button", "select", "menu", "dialog"}
OUTSIDE_MARKS = {"ad", "ads", "advert", "advertisement", "banner", "breadcrumb", "breadcrumbs", "comment", "comments",
                 "consent", "cookie", "cookies", "disclaimer", "footer", "header", "masthead", "menu", "nav", "navbar",
                 "navigation", "newsletter", "notice", "pagination", "popup", "promo", "related", "share", "sharing",
                 "sidebar", "social", "sponsored", "subscribe", "widget"}
# A marked element with this share of the varying text is a wrapper around the content.
WRAPPER_SHARE = 0.4
ARTICLE_SHARE = 0.5
CONTENT_SHARE = 0.9
# Another page with less varying text than this is a copy, and shows nothing of the template.
COPY_SHARE = 0.1


class Element:
    """One element: its parts are texts and child elements, in page order."""

    __slots__ = ("name", "parts", "outside", "marked")

    def __init__(self, name: str, outside: bool = False, marked: bool = False):
        self.name, self.parts, self.outside, self.marked = name, [], outside, marked

    def children(self) -> list[Element]:
        return [p for p in self.parts if isinstance(p, Element)]


def parse(page: str) -> Element:
    """Element tree of a page, however badly it is closed; scripts, styles and comments are left out."""
    root = Element("html")
    open_elements, at = [root], 0
    for token in TOKEN.finditer(page):
        if token.start() > at:
            open_elements[-1].parts.append(html.unescape(page[at:token.start()]))
        at = token.end()
        if not token[3]:
            continue
        name = token[3].lower()
        if token[2]:
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].name == name:
                    del open_elements[depth:]
                    break
            continue
        if name not in INLINE and name not in VOID:
            ends = CLOSES.get(name, {"p"})
            for depth in range(len(open_elements) - 1, 0, -1):
                if open_elements[depth].name in ends:
                    del open_elements[depth:]
                    break
                if open_elements[depth].name not in INLINE and open_elements[depth].name != "p":
                    break
        marks = {w for m in MARKS.finditer(token[4]) for w in re.split(r"[\s_-]+", (m[1] or m[2] or m[3] or "").lower())}
        inside_article = any(e.name == "article" for e in open_elements)
        outside = name in OUTSIDE and not (name == "header" and inside_article)
        element = Element(name, outside, name in CONTAINERS and bool(marks & OUTSIDE_MARKS))
        open_elements[-1].parts.append(element)
        if name not in VOID:
            open_elements.append(element)
    open_elements[-1].parts.append(html.unescape(BROKEN_TAG.sub("", page[at:])))
    return root


def common_lengths(left: list[str], right: list[str]) -> np.ndarray:
    """Length of the longest common subsequence of ``left`` and each beginning of ``right``.

    One step per name of ``left`` works on all of ``right`` at once, as the bits of a number.
    """
    where: dict[str, int] = {}
    for j, name in enumerate(right):
        where[name] = where.get(name, 0) | 1 << j
    every = (1 << len(right)) - 1
    state = every
    for name in left:
        found = state & where.get(name, 0)
        state = ((state + found) | (state - found)) & every
    bits = np.unpackbits(np.frombuffer(state.to_bytes(len(right) // 8 + 1, "little"), dtype=np.uint8), bitorder="little")
    return np.concatenate([[0], np.cumsum(bits[:len(right)] == 0)])


def matches(left: list[str], right: list[str]) -> Iterator[tuple[int, int]]:
    """Places of as many equal names as possible in two lists, in the order of both."""
    parts = [(0, len(left), 0, len(right))]
    while parts:
        a, b, c, d = parts.pop()
        while a < b and c < d and left[a] == right[c]:
            yield a, c
            a, c = a + 1, c + 1
        while a < b and c < d and left[b - 1] == right[d - 1]:
            b, d = b - 1, d - 1
            yield b, d
        if a == b or c == d:
            continue
        if b - a == 1:
            if left[a] in right[c:d]:
                yield a, right.index(left[a], c, d)
            continue
        middle = (a + b) // 2
        before = common_lengths(left[a:middle], right[c:d])
        after = common_lengths(left[middle:b][::-1], right[c:d][::-1])[::-1]
        cut = c + int(np.argmax(before + after))
        parts += [(a, middle, c, cut), (middle, b, cut, d)]


def aligned(a: Element, b: Element) -> Iterator[tuple[Element, Element]]:
    """Pairs of matching elements of two trees, by simple tree matching."""
    stack = [(a, b)]
    while stack:
        a, b = stack.pop()
        yield a, b
        left, right = a.children(), b.children()
        stack += [(left[i], right[j]) for i, j in matches([e.name for e in left], [e.name for e in right])]


def own_text(block: Element) -> str:
    """Text of a block without the blocks in it; an inline element's text belongs to its block."""
    if block.name in INLINE:
        return ""
    pieces, stack = [], block.parts[::-1]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            pieces.append(part)
        elif part.name in INLINE:
            stack += part.parts[::-1]
    return " ".join("".join(pieces).split())


def text_sizes(root: Element, constant: set[int]) -> dict[int, int]:
    """Characters of varying text below each element, parts outside the content not counted."""
    sizes: dict[int, int] = {}
    stack = [(root, False)]
    while stack:
        element, done = stack.pop()
        if element.outside:
            sizes[id(element)] = 0
        elif done:
            own = 0 if id(element) in constant else len(own_text(element))
            sizes[id(element)] = own + sum(sizes[id(c)] for c in element.children())
        else:
            stack.append((element, True))
            stack += [(c, False) for c in element.children()]
    return sizes


def block_text(element: Element, constant: set[int]) -> str:
    """Text of an element without ``constant`` blocks: a blank between blocks, none around inline elements."""
    pieces: list[str] = []
    stack: list[tuple[Element | str, bool]] = [(element, False)]
    while stack:
        part, silent = stack.pop()
        if isinstance(part, str):
            pieces.append("" if silent else part)
        elif not part.outside:
            if part.name not in INLINE:
                silent = id(part) in constant
            gap = [] if part.name in INLINE else [(" ", False)]
            stack += [*gap, *((p, silent) for p in reversed(part.parts)), *gap]
    return " ".join("".join(pieces).split())


def template_blocks(root: Element, others: list[Element]) -> set[int]:
    """Blocks of a page that have the same text in every other page that is not a copy of it."""
    found = None
    total = text_sizes(root, set())[id(root)]
    for other in others:
        same = {id(a) for a, b in aligned(root, other) if (text := own_text(a)) and text == own_text(b)}
        if text_sizes(root, same)[id(root)] >= COPY_SHARE * total:
            found = same if found is None else found & same
    return found or set()


def leave_out_marked(root: Element, sizes: dict[int, int]) -> None:
    """Put marked elements below ``root`` outside the content, but not those that wrap a large part of it."""
    stack = root.children()
    while stack:
        element = stack.pop()
        if element.marked and sizes[id(element)] < WRAPPER_SHARE * sizes[id(root)]:
            element.outside = True
        if not element.outside:
            stack += element.children()


def marked_article(root: Element, sizes: dict[int, int]) -> Element | None:
    """The element in which the page says its article lies, if it does.

    Of several, the largest counts if it holds most of the page's text; teasers
    of other articles and comments may be article elements too.
    """
    found, stack = [], [(root, False)]
    while stack:
        element, aside = stack.pop()
        if element.outside:
            continue
        aside |= element.marked and sizes[id(element)] < WRAPPER_SHARE * sizes[id(root)]
        if element.name in ("article", "main"):
            found.append((aside, element.name == "main", element))
        if element.name != "article":
            stack += [(c, aside) for c in element.children()]
    likeliest = min((kind for *kind, _ in found), default=None)
    articles = [element for *kind, element in found if kind == likeliest]
    largest = max(articles, key=lambda e: sizes[id(e)], default=None)
    if len(articles) > 1 and sizes[id(largest)] < ARTICLE_SHARE * sizes[id(root)]:
        return None
    return largest


def main_text(root: Element, others: list[Element]) -> str:
    """Text of the page's article, or of all blocks that vary between pages of its site.

    Template blocks in the smallest element around nearly all varying text
    stay, since headings such as "Ingredients" are part of every recipe.
    """
    constant = template_blocks(root, others)
    article = marked_article(root, text_sizes(root, constant))
    if article:
        leave_out_marked(article, text_sizes(article, set()))
        return block_text(article, set())
    leave_out_marked(root, text_sizes(root, constant))
    sizes = text_sizes(root, constant)
    around = root
    while inner := [c for c in around.children() if c.name in {"html", "body", *CONTAINERS}
                    and sizes[id(c)] >= CONTENT_SHARE * sizes[id(root)] > 0]:
        around = inner[0]
    stack = [around]
    while stack:
        element = stack.pop()
        constant.discard(id(element))
        stack += element.children()
    return block_text(root, constant)


def with_share(pages: DataFrame, least_share: int = LEAST_SHARE) -> DataFrame:
    """``pages`` with a column ``share`` that splits hosts with over a thousandth of all pages.

    A share holds about a thousandth of all pages, but some ``least_share`` at
    least, since every task that reads pages of a share sends on two to lend,
    and ``MOST_SHARE`` at most, which one task can read. Only the few hosts
    with more pages than a share are broadcast.
    """
    hosts = pages.groupBy("host").agg(F.count("*").alias("n"))
    share_size = F.least(F.greatest(hosts.agg(F.sum("n")).scalar() / LARGE_HOSTS, F.lit(least_share)), F.lit(MOST_SHARE))
    large = hosts.where(F.col("n") > share_size).select("host", F.ceil(F.col("n") / share_size).alias("shares"))
    share = F.pmod(F.xxhash64("page_id", F.lit("share")), F.coalesce("shares", F.lit(1)))
    return pages.join(F.broadcast(large), "host", "left").withColumn("share", share).drop("shares")


def extract_text(pages: DataFrame) -> DataFrame:
    """``pages`` (page_id, url, html) as (page_id, url, text); a null or empty page gives ''.

    Every host, or each share of a large one, lends two of its pages, chosen
    by a hash, to align the others with; a page is never aligned with a copy
    of itself. Repeated rows each give their text.
    """
    host = F.lower(F.regexp_extract("url", r"^[A-Za-z]+://([^/?#]+)", 1))
    pages = with_share(pages.select("page_id", "url", F.coalesce("html", F.lit("")).alias("html"),
                                    F.coalesce(host, F.lit("")).alias("host")))
    chosen = F.struct(F.xxhash64("page_id"), "page_id", "html")
    lent = (pages.where("host != ''").groupBy("host", "share")
            .agg(F.min(chosen).alias("one"), F.max(chosen).alias("two")))
    joined = pages.join(lent, ["host", "share"], "left").select(
        "page_id", "url", "html", F.col("one.html").alias("one"), F.col("two.html").alias("two"))

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        trees: dict[str, Element] = {}

        def tree(page: str) -> Element:
            if page not in trees:
                if len(trees) >= 200:
                    trees.clear()
                trees[page] = parse(page)
            return trees[page]

        for batch in batches:
            texts = []
            for page, *lent in zip(*(batch.column(c).to_pylist() for c in ("html", "one", "two"))):
                texts.append(main_text(parse(page), [tree(other) for other in dict.fromkeys(lent) if other and other != page]))
            yield pa.RecordBatch.from_arrays([batch.column("page_id"), batch.column("url"), pa.array(texts, pa.string())],
                                             names=["page_id", "url", "text"])

    return joined.select(F.col("page_id").cast("long"), "url", "html", "one", "two").mapInArrow(
        extract, "page_id long, url string, text string")
