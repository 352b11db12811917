"""The main text of web pages by composite text density.

A page is parsed to a tree.  Parts that are never main text (menus, forms,
scripts, adverts, ...) are cut off by tag, role and class; forms and classes
only where they do not enclose the article itself.  Every remaining node has a density: characters per tag, lowered where many of them belong to
links.  Tags inside a line of text, like bold or links, do not count as
nodes of their own.  The node whose children's densities sum highest holds
the main text, and so does all of the ``article`` or ``main`` around it.
Nodes beside its path from the body join in when their density comes near that
of the sparsest node on that path, when they stand between such nodes, or when
they are plain paragraphs, lists or tables.
"""

from __future__ import annotations

import math
import re
import sys
from html.parser import HTMLParser

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Code from this module runs in Python workers; ship it by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
CUT_TAGS = set(
    "head script style noscript template iframe object svg canvas audio video nav footer aside form "
    "button select textarea dialog menu".split()
)
CUT_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu form".split())
# Whole words of class and id values that mark boilerplate.
CUT_NAMES = set(
    "ad ads advert advertisement adverts advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies disqus footer masthead menu modal nav navbar navigation newsletter notice notices pagination popup promo "
    "related replies respond share sharing sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# Words that only say what kind of box a name of boilerplate is about.
BOX_NAMES = set(
    "area article articles bar block bottom box button buttons container entry feed form head header heading icon icons "
    "inline inner item items label left link links list module more news outer panel post posts right row section signup slot "
    "stories story title top unit wrap wrapper".split()
)
# What a head may hold; anything else begins the body.
HEAD_TAGS = set("base link meta noscript script style template title".split())
BLOCKS = set(
    "address article blockquote body center dd details div dl dt fieldset figcaption figure form h1 h2 h3 h4 h5 h6 header "
    "hgroup hr html li main ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
HEADINGS = set("h1 h2 h3 h4 h5 h6".split())
PROSE = HEADINGS | set("p blockquote dl figure ol pre table ul".split())
# An opening tag ends open elements of these names, up to the nearest scope.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
        "th": {"td", "th"}, "option": {"option"}}
SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"},
          "option": {"select"}}
# Share of the sparsest density on the path that a node beside it must reach.
NEARLY = 0.25
NAME_PARTS = re.compile(r"[A-Za-z]+")
# Characters outside links from which on a part of an article is a section of it.
SECTION = 200

MIXED, UNSURE, NAMED = 1, 2, 3


class Node:
    """An element: ``parts`` holds its child elements and texts in order.

    ``doubt`` is set on cut elements that may still hold the article:
    ``NAMED`` if a whole class or id says boilerplate, ``MIXED`` if it is part
    of an article and its name says other things as well, else ``UNSURE``.
    """

    __slots__ = ("tag", "cut", "doubt", "parts", "chars", "tags", "link_chars", "link_tags", "density", "sum")

    def __init__(self, tag: str, cut: bool = False, doubt: int = 0):
        self.tag, self.cut, self.doubt, self.parts = tag, cut, doubt, []
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


def _named_doubt(name: str, inside_article: bool) -> int:
    """How surely a class or id names boilerplate; 0 if not at all."""
    doubt = 0
    for word in name.lower().split():
        parts = set(NAME_PARTS.findall(word))
        if parts & CUT_NAMES:
            # "related work" and "ad-hoc-networks" are topics, "related" and "ad-box" are not.
            seen = set(NAME_PARTS.findall(name.lower())) if word == "related" else parts
            if inside_article and seen - CUT_NAMES - BOX_NAMES:
                doubt = max(doubt, MIXED)
            else:
                doubt = max(doubt, NAMED if word in CUT_NAMES else UNSURE)
    return doubt


def _cut(tag: str, attrs: list[tuple[str, str | None]], inside_article: bool) -> tuple[bool, int]:
    """Whether an element is cut, and the doubt about it."""
    if tag in CUT_TAGS and tag != "form" or (tag == "header" and not inside_article):
        return True, 0
    doubt = UNSURE if tag == "form" else 0
    for name, value in attrs:
        if name in ("class", "id") and value and tag not in ("html", "body", "main"):
            doubt = max(doubt, _named_doubt(value, inside_article))
        elif name == "role" and value and value.lower() == "form":
            doubt = max(doubt, UNSURE)
        elif name == "role" and value and value.lower() in CUT_ROLES or name == "hidden":
            return True, 0
    return doubt > 0, doubt


class _Tree(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.root = Node("html")
        self.open = [self.root]

    def handle_starttag(self, tag, attrs):
        if tag == "body":
            self._close({"head"}, {"template"})
        if tag in ("html", "body"):
            return
        if self.open[-1].tag == "head" and tag not in HEAD_TAGS:
            self.open.pop()
        ended = {"p"} if tag in BLOCKS else set()
        self._close(ended, {"article", "section", "div", "td", "li", "blockquote", "button"})
        self._close(ENDS.get(tag, set()), SCOPES.get(tag, set()))
        inside = any(n.tag in ("article", "main") for n in self.open)
        node = Node(tag, *_cut(tag, attrs, inside))
        self.open[-1].parts.append(node)
        if tag not in VOID:
            self.open.append(node)

    def handle_startendtag(self, tag, attrs):
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag):
        if tag in ("html", "body"):
            return
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag == tag:
                del self.open[i:]
                return
            # A stray inline end tag never closes the block around it.
            if self.open[i].tag in BLOCKS and tag not in BLOCKS and tag not in CUT_TAGS:
                return

    def handle_data(self, data):
        if self.open[-1].tag == "head" and data.strip():
            self.open.pop()
        self.open[-1].parts.append(data)

    def _close(self, names: set[str], scope: set[str]) -> None:
        for i in range(len(self.open) - 1, 0, -1):
            if self.open[i].tag in names:
                del self.open[i:]
                return
            if self.open[i].tag in scope:
                return


def _spare_article(root: Node) -> None:
    """Undo the cut of doubtful elements that hold the article.

    The article is the longest ``article`` element, inside ``main`` if there
    is one, and under as few elements as can be whose whole name says
    boilerplate: comments and related stories are often marked up as articles
    too.  Unless so named, an element with most of the page's text outside
    links holds it as well.  A part of an article with a mixed name stays if it
    has a section's text, most of it outside links.
    """
    order, stack = [], [(root, None, False, False, 0)]
    above, plain, linked = {}, {}, {}
    mains, articles = [], []
    while stack:
        node, parent, in_link, in_main, named = stack.pop()
        in_link, in_main, named = in_link or node.tag == "a", in_main or node.tag == "main", named + (node.doubt == NAMED)
        above[id(node)] = parent
        chars = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        plain[id(node)], linked[id(node)] = (0, chars) if in_link else (chars, 0)
        order.append(node)
        if node.tag == "main":
            mains.append(node)
        elif node.tag == "article":
            articles.append((in_main, -named, node))
        stack.extend((p, node, in_link, in_main, named) for p in node.parts if isinstance(p, Node) and (p.doubt or not p.cut))
    if not any(n.doubt for n in order):
        return
    for node in reversed(order[1:]):
        plain[id(above[id(node)])] += plain[id(node)]
        linked[id(above[id(node)])] += linked[id(node)]
    for node in order:
        if node.doubt == MIXED and plain[id(node)] >= max(SECTION, 2 * linked[id(node)]):
            node.cut, node.doubt = False, 0
    holders = [n for n in mains if plain[id(n)]]
    articles = [a for a in articles if plain[id(a[2])]]
    if articles:
        holders.append(max(articles, key=lambda a: (a[0], a[1], plain[id(a[2])]))[2])
    holders += [n for n in order if n.doubt == UNSURE and 2 * plain[id(n)] > plain[id(root)]]
    for node in holders:
        while node is not None:
            node.cut = node.cut and not node.doubt
            node = above[id(node)]


def _measure(root: Node) -> list[Node]:
    """Fill in the counts bottom-up; returns all nodes that are not cut,
    parents first."""
    order, stack = [], [(root, False)]
    linked = {}
    while stack:
        node, in_link = stack.pop()
        in_link = in_link or node.tag == "a"
        linked[id(node)] = in_link
        order.append(node)
        stack.extend((p, in_link) for p in node.parts if isinstance(p, Node) and not p.cut)
    for node in reversed(order):
        for p in node.parts:
            if isinstance(p, str):
                node.chars += len("".join(p.split()))
            elif not p.cut:
                node.chars += p.chars
                node.tags += p.tags + (p.tag in BLOCKS or p.tag == "a")
                node.link_chars += p.link_chars
                node.link_tags += p.link_tags + (p.tag == "a")
        if linked[id(node)]:
            node.link_chars = node.chars
    share = root.link_chars / max(root.chars, 1)
    for node in order:
        c, t, lc, lt = node.chars, max(node.tags, 1), node.link_chars, node.link_tags
        if c:
            base = math.log(c / max(c - lc, 1) * lc + share * c + math.e)
            node.density = c / t * math.log(max(c / max(lc, 1) * t / max(lt, 1), 1.0)) / math.log(max(base, 1.0001))
    for node in order:
        node.sum = sum(p.density for p in node.parts if isinstance(p, Node) and not p.cut and p.tag in BLOCKS)
    return order


def _chosen(root: Node, order: list[Node]) -> tuple[set[int], set[int]]:
    """Ids of the nodes whose whole subtrees are main text, and of those on
    the path above them, whose own lines are."""
    best = max(order, key=lambda n: n.sum)
    if best is root or best.sum == 0:
        return {id(root)}, set()
    parent = {id(p): n for n in order for p in n.parts if isinstance(p, Node)}
    path = [best]
    while path[-1] is not root:
        path.append(parent[id(path[-1])])
    threshold = NEARLY * min(n.density for n in path)
    # All of the article around the densest node belongs to it.
    holders = [[i for i, n in enumerate(path) if n.tag == tag] for tag in ("article", "main")]
    top = max(holders[0] or holders[1] or [0])
    chosen = {id(path[top])}
    for n, below in zip(path[top + 1:], path[top:]):
        shown = [p for p in n.parts if isinstance(p, Node) and not p.cut]
        held = []
        for k, p in enumerate(shown):
            inline = p.tag not in BLOCKS and n is not root
            prose = p.tag in PROSE and n is not root and top == 0 and 2 * p.link_chars <= p.chars
            if p is below or inline or prose or p.density >= threshold or (p.tag in HEADINGS and not p.link_chars):
                held.append(k)
        chosen.update(id(p) for p in shown[held[0]:held[-1] + 1] if p is not below)
    return chosen, {id(n) for n in path[top + 1:-1]}


def main_text(html: str | None) -> str:
    """The main text of a page: its blocks in page order, one per line.

    White space inside a block becomes one space, a line break tag too.
    Null, empty and text-free pages give an empty string.
    """
    if not html:
        return ""
    tree = _Tree()
    tree.feed(html)
    tree.close()
    _spare_article(tree.root)
    chosen, above = _chosen(tree.root, _measure(tree.root))
    blocks: list[list[str]] = [[]]
    # Texts and block borders in page order, without recursion for deep pages.
    stack: list[tuple[object, bool]] = [(tree.root, False)]
    while stack:
        item, inside = stack.pop()
        if item is None:
            blocks.append([])
        elif isinstance(item, str):
            if inside:
                blocks[-1].append(item)
        elif not item.cut:
            inside = inside or id(item) in chosen
            if item.tag == "br":
                stack.append((" ", inside))
                continue
            border = [(None, inside)] if item.tag in BLOCKS else []
            lines = inside or id(item) in above
            stack.extend(border + [(p, lines if isinstance(p, str) else inside) for p in reversed(item.parts)] + border)
    return "\n".join(text for b in blocks if (text := " ".join("".join(b).split())))


def extract_text(pages: DataFrame, html_col: str = "html", result_col: str = "text") -> DataFrame:
    """``pages`` with the main text of each in ``result_col``.

    Every row stays; a column already called ``result_col`` is replaced.
    """

    @F.pandas_udf("string")
    def main_texts(found: pd.Series) -> pd.Series:
        return pd.Series([main_text(page) for page in found], dtype=object)

    return pages.withColumn(result_col, main_texts(F.col(html_col)))
