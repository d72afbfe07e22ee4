"""Main text of web pages by scoring the tree of their elements.

Paragraphs earn points for their length and commas and pass them on to the elements around
them, less with each level. An element's points are discounted by the share of its text that
stands in links. The best element is the article; siblings that score close to it, or that
are prose of their own, belong to it too. Elements that are never part of an article (menus,
forms, scripts, comments of readers and the like) are left out by their tag, role or class.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from .textcells import text_slices

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
RAW = frozenset(("script", "style", "noscript", "template", "textarea", "title", "svg", "iframe"))
DROPPED = RAW | frozenset(("nav", "footer", "aside", "button", "select", "head", "menu", "dialog"))
INLINE = frozenset("a abbr b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small "
                   "span strike strong sub sup time tt u var wbr img".split())
PROSE = frozenset(("p", "pre", "blockquote", "td", "li", "h1", "h2", "h3", "h4", "h5", "h6", "dd", "dt", "figcaption"))
HEADLINES = frozenset(("h1", "h2"))
ARTICLES = frozenset(("article", "main"))
PAGE = frozenset(("", "html", "body"))
# Elements that often hold a part of an article beside its paragraphs.
PARTS = frozenset("section ul ol dl table figure".split())
# A part belongs to the article with at least this share of the best container's score, a
# paragraph of its own with this many letters.
CLOSE = 0.2
PARAGRAPH = 80
LEGAL = re.compile(r"\s*(?:©|\(c\)\s|copyright\b|all rights reserved)", re.I)
# Starting one of these ends an open paragraph.
ENDS_PARAGRAPH = frozenset("address article aside blockquote div dl fieldset footer form h1 h2 h3 h4 h5 h6 header hr "
                           "main menu nav ol p pre section table ul".split())
# Elements that may stand in a head; any other one starts the body.
HEAD_PARTS = RAW | frozenset(("base", "link", "meta"))

# Class names and ids are matched whole: "no-sidebar" or "table-responsive" say nothing of the kind.
_BEFORE = r"(?:(?:site|page|main|global|top|bottom|left|right|primary|secondary|post|entry|article)[_-]+)?"
_AFTER = r"(?:[_-]+(?:box|bar|list|links?|buttons?|icons?|area|section|block|wrap(?:per)?|container|inner|form|\d+))*"
REMARKS = re.compile(f"{_BEFORE}(?:comments?|disqus(?:[_-]thread)?|respond|responses?){_AFTER}", re.I)
UNWANTED = re.compile(
    f"{_BEFORE}(?:ads?|advert\\w*|banner|sponsor(?:s|ed)?|promo(?:s|tions?)?|(?:cookies?[_-]+)?(?:consent|notice|banner)|"
    "cookies?|popup|modal|sidebar|side|nav(?:bar|igation)?|menu|breadcrumbs?|footer|masthead|related|share|sharing|social|"
    f"subscribe|newsletter|widget|pagination|pager|toolbar|skip){_AFTER}", re.I)
ROLES = frozenset(("navigation", "banner", "contentinfo", "complementary", "search", "dialog", "alert"))

_MARKUP = re.compile(r"<!--.*?(?:-->|$)|<[!?][^>]*(?:>|$)|<(/?)([a-zA-Z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*)(?:>|$)", re.S)
_ATTRIBUTE = re.compile(r"([^\s\"'>/=]+)(?:\s*=\s*(?:\"([^\"]*)\"|'([^']*)'|([^\s\"'>]+)))?")
_SPACE = re.compile(r"\s+")


# How an element is marked: not at all, as no part of an article unless it holds most of it, as
# comments of readers, or as never part of one.
FREE, DOUBTED, READERS, NEVER = range(4)


class Element:
    """An element with its children and texts in page order."""

    __slots__ = ("tag", "parent", "parts", "mark", "dropped", "score", "chars", "linked")

    def __init__(self, tag: str, parent: Element | None, mark: int = FREE):
        self.tag, self.parent, self.mark = tag, parent, mark
        self.dropped = mark == NEVER or (parent is not None and parent.dropped)
        self.parts: list[Element | str] = []
        self.score = 0.0
        self.chars = self.linked = 0


def _mark(tag: str, attributes: str, parent: Element) -> int:
    if tag in DROPPED:
        return NEVER
    mark = DOUBTED if tag == "form" or (tag == "header" and parent.tag in ("body", "html", "")) else FREE
    if not attributes or tag in ("body", "html", "article", "main"):
        return mark
    for name, *values in _ATTRIBUTE.findall(attributes):
        value, name = "".join(values), name.lower()
        if name in ("class", "id"):
            names = value.split()
            if any(map(REMARKS.fullmatch, names)):
                return READERS
            if any(map(UNWANTED.fullmatch, names)):
                mark = DOUBTED
        elif name == "hidden" or (name == "role" and value.lower() in ROLES):
            mark = DOUBTED
    return mark


def parse(page: str) -> Element:
    """The tree of a page. Unclosed elements end with their parent, stray end tags are ignored."""
    root = node = Element("", None)
    at, size = 0, len(page)
    while at < size:
        tag_at = _MARKUP.search(page, at)
        text = page[at:tag_at.start() if tag_at else size]
        if text:
            if node.tag == "head" and text.strip():
                node = node.parent
            node.parts.append(text)
        if tag_at is None:
            break
        at = tag_at.end()
        closing, tag, attributes = tag_at.groups()
        if tag is None:
            continue
        tag = tag.lower()
        if closing:
            open_node = node
            while open_node.parent is not None and open_node.tag != tag:
                open_node = open_node.parent
            if open_node.parent is not None:
                node = open_node.parent
            continue
        if node.tag == "head" and tag not in HEAD_PARTS:
            node = node.parent
        if tag in ENDS_PARAGRAPH or tag == "li":
            ended = "li" if tag == "li" else "p"
            open_node = node
            while open_node.tag in INLINE:
                open_node = open_node.parent
            if open_node.tag == ended:
                node = open_node.parent
        child = Element(tag, node, _mark(tag, attributes, node))
        node.parts.append(child)
        if tag in RAW:
            end = re.compile(f"</{re.escape(tag)}\\b[^>]*(?:>|$)", re.I).search(page, at)
            at = end.end() if end else size
        elif tag not in VOID and not attributes.endswith("/"):
            node = child
    _drop_marked(root)
    return root


def _drop_marked(root: Element) -> None:
    """Drop marked elements, but none that the article stands in."""
    nodes = _in_order(root)
    if not any(n.mark for n in nodes):
        return
    sizes: dict[int, int] = {}  # letters outside links and readers' comments
    articles: set[int] = set()  # elements that hold an article or main element
    for node in reversed(nodes):
        own = 0 if node.tag == "a" or node.mark == READERS else sizes.get(id(node), 0) + sum(
            len(p.strip()) for p in node.parts if isinstance(p, str))
        sizes[id(node)] = own
        if node.parent is not None:
            sizes[id(node.parent)] = sizes.get(id(node.parent), 0) + own
            if node.mark != READERS and (node.tag in ARTICLES or id(node) in articles):
                articles.add(id(node.parent))
    # Whether each element stands in an article, and whether in a marked element.
    within: dict[int, tuple[bool, bool]] = {}
    for node in nodes:
        article, marked = within.get(id(node.parent), (False, False))
        within[id(node)] = article or node.tag in ARTICLES, marked or node.mark != FREE
    plain = any(n.tag in ARTICLES and not within[id(n)][1] for n in nodes)
    total = sizes[id(root)]
    for node in nodes:
        if node.parent is None:
            continue
        wanted = node.mark == FREE
        if not wanted and (within[id(node)][0] or not plain):
            if node.mark == READERS:
                wanted = not total
            else:
                wanted = 2 * sizes[id(node)] > total or (node.tag == "form" and id(node) in articles)
        node.dropped = node.parent.dropped or not wanted


def _in_order(root: Element) -> list[Element]:
    """All kept elements, parents before children."""
    out, stack = [], [root]
    while stack:
        node = stack.pop()
        if not node.dropped:
            out.append(node)
            stack.extend(p for p in reversed(node.parts) if isinstance(p, Element))
    return out


def _best(root: Element) -> tuple[Element, list[Element]]:
    """The best container and the kept elements."""
    nodes = _in_order(root)
    commas: dict[int, int] = {}
    for node in reversed(nodes):
        texts = [p for p in node.parts if isinstance(p, str)]
        node.chars += sum(len(t.strip()) for t in texts)
        commas[id(node)] = commas.get(id(node), 0) + sum(t.count(",") for t in texts)
        if node.tag == "a":
            node.linked = node.chars
        if node.parent is not None:
            node.parent.chars += node.chars
            node.parent.linked += node.linked
            if node.tag in INLINE:
                commas[id(node.parent)] = commas.get(id(node.parent), 0) + commas[id(node)]
    for node in nodes:
        if node.tag in PROSE and node.chars:
            points = 1 + commas[id(node)] + node.chars / 100
            above, share = node.parent, 1.0
            while above is not None and share > 0.1:
                above.score += points * share
                above, share = above.parent, share / 2
    for node in nodes:
        node.score *= 1 - node.linked / max(node.chars, 1)
    # A paragraph left open can hold the rest of its article; what it stands in is the container.
    holders = [n for n in nodes if n.tag not in INLINE and n.tag not in PROSE]
    return max(holders, key=lambda n: n.score, default=root), nodes


def _text_of(top: Element) -> str:
    """Kept texts of the element in page order, white space as single spaces."""
    out: list[str] = []
    stack: list[Element | str] = [top]
    while stack:
        part = stack.pop()
        if isinstance(part, str):
            out.append(part)
        elif not part.dropped:
            edge = "" if part.tag in INLINE else " "
            stack.extend([edge, *reversed(part.parts), edge])
    return _SPACE.sub(" ", html.unescape("".join(out))).strip()


def _is_notice(part: Element | str) -> bool:
    """Whether a short part is a legal notice, as footers hold it."""
    text = part if isinstance(part, str) else _text_of(part) if part.chars < 300 else ""
    return LEGAL.match(html.unescape(text)) is not None


def _few_links(part: Element, most: float) -> bool:
    return part.linked <= most * part.chars


def _stands_with(part: Element | str, best_score: float) -> bool:
    """Whether a part beside the article, or directly in the body, belongs to the article by its own merit."""
    if _is_notice(part):
        return False
    if isinstance(part, str):
        return len(part.strip()) >= PARAGRAPH
    while part.tag not in PARTS:  # a wrapper stands for the one part in it
        held = [p for p in part.parts if not isinstance(p, str) or p.strip()]
        if len(held) != 1 or isinstance(held[0], str) or held[0].tag not in PARTS:
            break
        part = held[0]
    if part.tag in ARTICLES or part.tag in PARTS:
        return part.linked == 0 or (_few_links(part, 0.25) and part.score >= CLOSE * best_score)
    return _few_links(part, 0.25) and (part.score >= CLOSE * best_score or (part.tag in PROSE and part.chars >= PARAGRAPH))


def _cut_out(best: Element, nodes: list[Element]) -> Element:
    """Leave only the article around its best container in the tree, and return its top.

    The article reaches up to the article or main element around the container or, without one,
    to the lowest element that holds a headline too. An article element is kept whole. Elsewhere
    parts with many links and legal notices go. Beyond that edge, and directly in the body, each
    part is judged by its own score and links."""
    headed: set[int] = set()
    for node in reversed(nodes):
        if node.tag in HEADLINES or id(node) in headed:
            headed.update((id(node), id(node.parent)))
    line = [best]
    while line[-1].parent is not None:
        line.append(line[-1].parent)
    edge = next((n for n in line if n.tag in ARTICLES), None) or next(
        (n for n in line if id(n) in headed and n.tag not in PAGE), best)
    whole = edge.tag == "article"
    for node in nodes:  # teasers of other articles
        if node.tag == "article" and node.linked and node.score < CLOSE * best.score and node not in line:
            node.dropped = True
    if best.tag in PAGE:
        if best.score:
            best.parts = [p for p in best.parts if _stands_with(p, best.score) or (
                not _is_notice(p) and (isinstance(p, str) or id(p) in headed or (
                    (p.tag in PROSE or p.tag in INLINE) and _few_links(p, 0.5))))]
        return best
    inside, has_headline = edge is not best, id(edge) in headed
    for node, above in zip(line, line[1:]):
        before, kept = True, []
        for part in above.parts:
            if part is node:
                before, keep = False, True
            elif inside:
                keep = whole or (not _is_notice(part) and (isinstance(part, str) or _few_links(part, 0.5)))
            else:
                title = before and not has_headline and not whole and isinstance(part, Element) and id(part) in headed
                keep = (title and part.chars < 300 and _few_links(part, 0.5)) or _stands_with(part, best.score)
            if keep:
                kept.append(part)
        above.parts = kept
        inside = inside and above is not edge
    return line[-1]


def main_text(page: str) -> str:
    """The article of a page as plain text; empty if the page has no text of its own."""
    return _text_of(_cut_out(*_best(parse(page)))) if page else ""


def extract_text(pages: DataFrame, markup: str = "html", text: str = "text") -> DataFrame:
    """Replace the markup column by the main text of every page. NULL and empty pages give an
    empty text; a column named `text` is replaced, and every row keeps a row."""
    others = [f for f in pages.schema.fields if f.name not in (markup, text)]
    names = [f.name for f in others]
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in others)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, sources in text_slices(batches, markup):
            yield pa.RecordBatch.from_arrays(
                [*(part.column(part.schema.get_field_index(n)) for n in names),
                 pa.array([main_text(s) for s in sources], pa.string())], [*names, text])

    return pages.select(*names, markup).mapInArrow(run, f"{fields}`{text}` string")
