"""Main text of web pages by composite text density.

Every node of a page's tree gets a density: its characters per tag, lowered
the more of its characters and tags are links.  The densities of a node's
children add up to its density sum, and the node with the largest sum holds
the main text.  The smallest density on the path from that node up to the body
is the threshold: any other part of the page that reaches it is main text too.
On pages without an article or main element, the smallest container around all
of these is taken whole, so that short parts between them stay.  Parts that are no text by their role, such as
menus, form controls and adverts, are taken out beforehand, but not a wrapper
that holds the page's content.
"""

from __future__ import annotations

import html
import math
import re
from collections import Counter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Quotes matter only behind an equals sign, as in browsers; no part is ever tried twice.
_REST = r"(?>[^>=]++|=\s*+(?:\"[^\"]*+\"|'[^']*+')?)*+"
TOKEN = re.compile(rf"<!--.*?(?:-->|\Z)|<(script|style|noscript|template|textarea|svg|title)\b{_REST}>.*?(?:</\1\s*>|\Z)|<(/?)([a-zA-Z][^\s/>]*)({_REST})>|<[!?][^>]*>", re.S | re.I)
ATTRIBUTE = re.compile(r"\b(class|id|role|hidden|aria-hidden)\b(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s>]+)))?", re.I)

VOID = set("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = set("address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody td tfoot th thead tr ul".split())

#: Elements, roles and class or id words of parts that are not the page's text.
OTHER_TAGS = set("head nav header footer aside button select label legend datalist iframe object dialog menu".split())
OTHER_ROLES = set("navigation banner contentinfo complementary search dialog alert alertdialog menu menubar".split())
OTHER_WORDS = set("ad ads advert adverts advertisement sponsor sponsored promo banner nav navbar navigation menu breadcrumb breadcrumbs sidebar header footer masthead cookie cookies consent notice popup modal newsletter subscribe signup social share sharing related recommended comment comments disqus reply replies widget toolbar pagination pager login search".split())

#: Those of the words that name texts of their own beside the main one, however long these are.
BESIDE_WORDS = set("related recommended comment comments disqus reply replies".split())

#: Those that name parts of a page's frame; a heading or paragraph that carries one is still text.
FRAME_WORDS = set("nav navbar navigation menu breadcrumb breadcrumbs sidebar header footer masthead toolbar pagination pager login search widget".split())
TEXT_TAGS = set("p h1 h2 h3 h4 h5 h6 blockquote pre li dt dd td th figcaption caption".split())

#: Elements that a start tag ends, as HTML's optional end tags have it.
ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
SCOPES = set("ul ol dl table article section div main aside nav body td th blockquote".split())


class Node:
    """An element with its text and child nodes in order, and the counts of its subtree."""

    __slots__ = ("tag", "parts", "other", "chars", "tags", "link_chars", "link_tags", "density", "sum", "parent", "article")

    def __init__(self, tag: str, parent: Node | None, other: str = ""):
        self.tag, self.parent, self.other, self.parts = tag, parent, other, []
        # The outermost article or main element around a node, itself included.
        self.article = parent.article if parent is not None and parent.article else self if tag in ("article", "main") else None
        self.chars = self.tags = self.link_chars = self.link_tags = 0
        self.density = self.sum = 0.0


def _other(tag: str, attributes: str, inside_article: bool) -> str:
    """What says that an element is not the page's text, else empty.

    Its "role"; a "word" of its class or id, or one for texts "beside" the main
    one; or a "hint", a name of which only a part is such a word.
    """
    if tag in OTHER_TAGS:
        return "" if tag == "header" and inside_article else "role"
    found = ""
    if not attributes:
        return found
    for name, *values in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), "".join(values).lower()
        if name == "hidden" or name == "aria-hidden" and value == "true" or name == "role" and value in OTHER_ROLES:
            return "role"
        if name in ("class", "id") and tag not in ("body", "html", "article", "main"):
            for whole in value.split():
                words = [w for w in re.split("[_-]+", whole) if w]
                known = OTHER_WORDS - FRAME_WORDS if tag in TEXT_TAGS else OTHER_WORDS
                if words and words[0] in BESIDE_WORDS:
                    found = "beside"
                elif found != "beside" and words and known.issuperset(words):
                    found = "word"
                elif not found and not known.isdisjoint(words):
                    found = "hint"
    return found


def _reopen(root: Node) -> None:
    """Clear the mark of parts that hold the page's content.

    These are wrappers around the main element or the only articles, those
    with most of the page's text outside links if just a word of a class or id
    speaks against them, and those with just a hint against them whose own text
    lies mostly outside links.
    """
    nodes = [root]
    for node in nodes:
        nodes.extend(p for p in node.parts if isinstance(p, Node))
    if not any(n.other for n in nodes):
        return
    plain, every, inside = {}, {}, {}
    for node in reversed(nodes):
        below = [p for p in node.parts if isinstance(p, Node)]
        own = sum(len(p) - sum(map(p.count, " \n\t\r")) for p in node.parts if isinstance(p, str))
        plain[id(node)] = 0 if node.tag == "a" else own + sum(plain[id(p)] for p in below)
        every[id(node)] = own + sum(every[id(p)] for p in below)
        inside[id(node)] = {p.tag for p in below if p.tag in ("article", "main")}.union(*(inside[id(p)] for p in below))
    found = any(n.tag in ("article", "main") for n in _nodes(root))
    waiting = [root]
    for node in waiting:
        for part in node.parts:
            if isinstance(part, Node):
                tags = inside[id(part)]
                if part.other and ("main" in tags or tags and not found and part.other != "beside" or part.other in ("word", "hint") and 2 * plain[id(part)] > plain[id(root)]
                                   or part.other == "hint" and 2 * plain[id(part)] > every[id(part)]):
                    part.other = ""
                if not part.other:
                    waiting.append(part)


def parse(source: str) -> Node:
    """The page's tree; unclosed and stray tags are mended as browsers do.

    Takes time in proportion to the page, however deep its elements lie and
    whatever is left open.
    """
    root = node = Node("html", None)
    opened: Counter[str] = Counter()
    at, end = 0, source.rfind(">") + 1  # no tag ends behind the last bracket

    def close(upto: Node) -> None:
        """Leave all elements inside ``upto``."""
        nonlocal node
        while node is not upto:
            opened[node.tag] -= 1
            node = node.parent

    for m in TOKEN.finditer(source, 0, end):
        if m.start() > at:
            node.parts.append(source[at : m.start()])
        at = m.end()
        if m[1] and at == end and not re.search(rf"</{m[1]}\s*>\Z", m[0], re.I) or m[0].startswith("<!--") and not m[0].endswith("-->"):
            at = len(source)  # never closed, so it goes on to the end
        tag = (m[3] or "").lower()
        if not tag:
            continue
        if m[2]:
            if opened[tag]:
                up = node
                while up.tag != tag:
                    up = up.parent
                close(up.parent)
            continue
        if tag in ("html", "body"):
            continue
        ends = {"p"} if tag in BLOCKS and tag not in ENDS else ENDS.get(tag, ())
        if any(opened[e] for e in ends):
            up = node
            while up is not root and up.tag not in ends and up.tag not in SCOPES:
                up = up.parent
            while up is not root and up.tag in ends:
                close(up.parent)
                up = node
        child = Node(tag, node, _other(tag, m[4], node.article is not None and node.article.tag == "article"))
        node.parts.append(child)
        if tag not in VOID and not m[4].endswith("/"):
            node = child
            opened[tag] += 1
    node.parts.append(source[at:].split("<!--")[0])
    _reopen(root)
    return root


def _nodes(root: Node) -> list[Node]:
    """All nodes that may hold text, parents first."""
    out = [root]
    for node in out:
        out.extend(p for p in node.parts if isinstance(p, Node) and not p.other)
    return out


def measure(root: Node) -> list[Node]:
    """Set densities and density sums of all nodes that may hold text."""
    nodes = _nodes(root)
    for node in reversed(nodes):
        for part in node.parts:
            if isinstance(part, str):
                node.chars += len(part) - sum(map(part.count, " \n\t\r"))
            elif not part.other:
                node.chars += part.chars
                node.tags += part.tags + 1
                node.link_chars += part.link_chars
                node.link_tags += part.link_tags + (part.tag == "a")
        if node.tag == "a":
            node.link_chars = node.chars
    all_chars, all_links = max(root.chars, 1), root.link_chars
    for node in reversed(nodes):
        if node.chars:
            plain, links, tags = max(node.chars - node.link_chars, 1), max(node.link_chars, 1), max(node.tags, 1)
            base = math.log(node.chars / plain * node.link_chars + all_links / all_chars * node.chars + math.e)
            node.density = node.chars / tags * max(0.0, math.log(node.chars / links * tags / max(node.link_tags, 1) + 1) / max(base, 1.0))
        node.sum = sum(p.density for p in node.parts if isinstance(p, Node) and not p.other)
    return nodes


def main_nodes(root: Node) -> list[Node]:
    """The nodes that hold the main text, in page order and none inside another."""
    nodes = measure(root)
    top = max(nodes, key=lambda n: n.sum)
    threshold, up = top.density, top
    while up.parent is not None:
        up = up.parent
        threshold = min(threshold, up.density)
    if top.sum == 0:
        return [root]

    # A part of an article is never the whole of it.
    chosen, above = set(), set()

    def choose(node: Node) -> None:
        node = node.article or node
        chosen.add(id(node))
        while node is not None and id(node) not in above:
            above.add(id(node))
            node = node.parent

    choose(top)
    waiting = [root]
    while waiting:  # other dense parts beside the chosen one
        node = waiting.pop()
        if id(node) in chosen:
            continue
        if node is not root and node.density >= threshold and node.tag in BLOCKS and id(node) not in above:
            choose(node)
        else:
            waiting.extend(p for p in node.parts if isinstance(p, Node) and not p.other)
    found = _in_order(root, chosen)
    return found if any(n.tag in ("article", "main") for n in nodes) else [_container(found)]


def _container(nodes: list[Node]) -> Node:
    """The smallest element that holds all of ``nodes``, which are in page order."""
    around, up = set(), nodes[0]
    while up is not None:
        around.add(id(up))
        up = up.parent
    up = nodes[-1]
    while id(up) not in around:
        up = up.parent
    return up


def _in_order(root: Node, chosen: set[int]) -> list[Node]:
    out, waiting = [], [root]
    while waiting:
        node = waiting.pop()
        if id(node) in chosen:
            out.append(node)
        else:
            waiting.extend(p for p in reversed(node.parts) if isinstance(p, Node) and not p.other)
    return out


def block_texts(node: Node) -> list[str]:
    """The text of a subtree by block, without markup; white space becomes one space."""
    pieces, waiting = [], [node]
    while waiting:
        part = waiting.pop()
        if part is None or isinstance(part, str):
            pieces.append(part)
        elif not part.other or part is node:
            edge = part.tag in BLOCKS
            if part.tag == "br":
                pieces.append(" ")
            if edge:
                pieces.append(None)
                waiting.append(None)
            waiting.extend(reversed(part.parts))
        elif part.tag in BLOCKS:
            pieces.append(None)
    blocks, now = [], []
    for piece in [*pieces, None]:
        if piece is None:
            blocks.append(" ".join(html.unescape("".join(now)).split()))
            now = []
        else:
            now.append(piece)
    return [b for b in blocks if b]


def main_text(source: str | None) -> str:
    """The main text of a page, one block a line; empty for null, or a page without text."""
    if not source:
        return ""
    return "\n".join(b for node in main_nodes(parse(source)) for b in block_texts(node))


def extract_pages(pages: DataFrame, source: str = "html", text: str = "text") -> DataFrame:
    """Add ``text``, the main text of every page, and its length ``n_chars`` in code points.

    Pages are read whole and one by one: repeated rows get equal results, null
    and empty pages an empty text, and an empty table gives an empty one.  Other columns stay; own columns of these
    names are replaced.
    """
    @F.arrow_udf("string")
    def extract(column: pa.Array) -> pa.Array:
        return pa.array([main_text(t.as_py()) for t in column], pa.string())

    return pages.withColumn(text, extract(F.col(source))).withColumn("n_chars", F.length(text).cast("long"))
