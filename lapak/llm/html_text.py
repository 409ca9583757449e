"""Main text of web pages by composite text density.

Every element of a page gets a density: its characters per tag, raised where
few of them are links and lowered where most are. An element's density sum adds
up the densities of its children, so it is largest for the element that
directly holds the paragraphs of an article. The least density on the way from
there up to the body is the threshold for further parts of the article
elsewhere in the page. A headline, an intro or a last section can be less dense,
so text from the headline on is also kept where its markup is that of running
text, or where it shares an element with the article.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from html.parser import HTMLParser

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F

from lapak.llm.rows import text_or_empty

VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body dd details div dl dt fieldset figcaption figure footer form "
    "h1 h2 h3 h4 h5 h6 header hr html legend li main nav ol p pre section summary table tbody td tfoot th "
    "thead tr ul".split())
# Elements that never hold an article's text.
SKIPPED = frozenset(
    "aside audio button canvas datalist dialog footer head iframe menu nav noscript object script "
    "select style svg template textarea video".split())
ROLES = frozenset("alert alertdialog banner complementary contentinfo dialog menu navigation search".split())
# Words in an element's class or id that mark what surrounds an article, or an
# element around both, such as a "layout has-sidebar".
MARKS = frozenset(
    "ad ads advert advertisement advertising banner breadcrumb breadcrumbs comment comments consent cookie "
    "cookies copyright disqus footer menu modal nav navbar navigation newsletter notice notification pager "
    "pagination popup promo promoted promotion related replies reply share sharing sidebar signup social "
    "sponsor sponsored subscribe toolbar widget".split())
# Those of elements that can have more running text than the article.
WORDY_MARKS = frozenset(
    "comment comments consent cookie cookies copyright disqus modal newsletter notice notification popup replies "
    "reply signup subscribe".split())
# Elements of running text, which counts beside an article however short it is.
PROSE = frozenset("blockquote dd figcaption h1 h2 h3 h4 h5 h6 p pre td".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# How a line about a page's owner begins, or what it says.
OWNER = re.compile(r"\W*(©|(\(c\)|copyright)\W*\d{4})|.*\ball rights reserved\b", re.I | re.S)
_CLOSES = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"},
           "th": {"td", "th"}, "option": {"option"}}
_HOLDS = {"ul", "ol", "dl", "table", "select", "article", "section", "div", "body", "main"}


class Element:
    """A node of the page: its tag and, in order, its texts and child elements."""

    __slots__ = ("tag", "parts", "parent", "within", "marks", "plain", "clear", "holds", "holds_clear", "chars", "tags",
                 "link_chars", "link_tags", "density", "total", "kinds")

    def __init__(self, tag: str, parent: Element | None) -> None:
        self.tag, self.parent, self.parts, self.marks = tag, parent, [], frozenset()
        around = parent.within if parent else frozenset()
        self.within = around if tag in around else around | {tag}  # its own tag and those of all elements around it


def _surrounds(tag: str, attributes: dict[str, str | None], inside: bool) -> bool:
    """Whether an element stands around an article or isn't shown, by its tag and attributes."""
    if tag in ("html", "body", "main", "article"):
        return False
    if tag in SKIPPED or (tag == "header" and not inside) or (attributes.get("role") or "").lower() in ROLES:
        return True
    return "hidden" in attributes or bool(re.search(r"display\s*:\s*none", attributes.get("style") or "", re.I))


def _marks(tag: str, attributes: dict[str, str | None]) -> frozenset[str]:
    """What speaks for an element standing around an article, though it may also hold it."""
    if tag == "form":
        return frozenset({tag})
    named = f"{attributes.get('class') or ''} {attributes.get('id') or ''}"
    if tag in ("main", "article") or named == " ":
        return frozenset()
    return MARKS.intersection(re.findall(r"[a-z]+", re.sub(r"(?<=[a-z])(?=[A-Z])", " ", named).lower()))


class _Page(HTMLParser):
    """Builds the tree of a page's elements, without those that never hold its article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.open = Element("html", None)
        self.skipping: list[str] = []
        self.skipped: Counter[str] = Counter()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skipping:
            if tag not in VOID:
                self._skip(tag)
            return
        if tag in ("html", "body"):
            if tag == "body" and self.open is self.root:
                self.open = self._add(tag)
            return
        if tag in BLOCKS:
            self._close({"p"}, _HOLDS | {"td", "th", "li"})
        if tag in _CLOSES:
            self._close(_CLOSES[tag], _HOLDS - ({"div"} if tag == "tr" else set()))
        if tag in VOID:
            self._add(tag)
        elif _surrounds(tag, dict(attrs), bool(self.open.within & {"article", "main"})):
            self._skip(tag)
        else:
            self.open = self._add(tag)
            self.open.marks = _marks(tag, dict(attrs))

    def handle_startendtag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self.handle_starttag(tag, attrs)

    def handle_endtag(self, tag: str) -> None:
        if self.skipping:
            if self.skipped[tag]:
                while (ended := self.skipping.pop()) != tag:
                    self.skipped[ended] -= 1
                self.skipped[tag] -= 1
                return
            if tag not in ("article", "main", "body", "html"):
                return
            self.skipping, self.skipped = [], Counter()  # an unclosed element ends with what holds it
        if tag not in VOID and tag not in ("html", "body"):
            self._close({tag}, set())

    def handle_data(self, data: str) -> None:
        if not self.skipping:
            self.open.parts.append(data)

    def _add(self, tag: str) -> Element:
        child = Element(tag, self.open)
        self.open.parts.append(child)
        return child

    def _skip(self, tag: str) -> None:
        self.skipping.append(tag)
        self.skipped[tag] += 1

    def _close(self, tags: set[str], barriers: set[str]) -> None:
        """Close the nearest open element of ``tags``, unless a barrier holds it."""
        node = self.open
        if not node.within & tags:
            return
        while node.parent and node.tag not in tags:
            if node.tag in barriers or node.tag == "body":
                return
            node = node.parent
        if node.parent:
            self.open = node.parent


def _in_order(root: Element) -> list[Element]:
    """All elements below and including ``root``, parents first."""
    found, rest = [], [root]
    while rest:
        node = rest.pop()
        found.append(node)
        rest += [p for p in reversed(node.parts) if isinstance(p, Element)]
    return found


def _holds_article(element: Element, region: Element) -> bool:
    """Whether a marked element holds the article of its region of the page, rather than standing beside it."""
    if "main" in element.holds:
        return True
    headed = "h1" in element.holds
    if region.holds_clear & {"article", "main"} or (not headed and ("h1" in region.holds_clear or element.marks & WORDY_MARKS)):
        return False
    if "article" in element.holds:
        return headed or element.plain >= region.clear
    return 2 * element.plain > region.plain


def _drop_marked(body: Element) -> None:
    """Take out the marked elements that stand around the article, and keep those that it stands in.

    The body, each article or main element and each marked element that is
    kept are regions, and decide about the marked elements directly in them.
    """
    nodes = _in_order(body)
    if not any(n.marks for n in nodes):
        return
    for node in reversed(nodes):
        inner = [p for p in node.parts if isinstance(p, Element)]
        own = sum(len(p.strip()) for p in node.parts if isinstance(p, str))
        node.plain = 0 if node.tag == "a" else own + sum(c.plain for c in inner)
        node.clear = 0 if node.tag == "a" else own + sum(c.clear for c in inner if not c.marks)
        tags = [c for c in inner if c.tag in ("article", "main", "h1") and c.plain]
        node.holds = frozenset(c.tag for c in tags).union(*[c.holds for c in inner])
        node.holds_clear = frozenset(c.tag for c in tags if not c.marks).union(*[c.holds_clear for c in inner if not c.marks])
    regions = [body]
    while regions:
        region = regions.pop()
        marked, rest = [], [region]
        while rest:
            for part in rest.pop().parts:
                if isinstance(part, Element):
                    (marked if part.marks else regions if part.tag in ("article", "main") else rest).append(part)
        holding = [e for e in marked if _holds_article(e, region)]
        if any(e.holds & {"article", "main"} for e in holding):
            holding = [e for e in holding if e.holds & {"article", "main"}]
        for element in holding:
            element.marks = frozenset()
        regions += holding
    for node in nodes:
        node.parts = [p for p in node.parts if isinstance(p, str) or not p.marks]


def _measure(nodes: list[Element]) -> None:
    """Count characters, tags and those in links, then set densities and their sums."""
    for node in reversed(nodes):
        inner = [p for p in node.parts if isinstance(p, Element)]
        node.chars = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str)) + sum(c.chars for c in inner)
        node.tags = sum(c.tags + 1 for c in inner)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in inner)
        node.link_tags = node.tags if link else sum(c.link_tags + (c.tag == "a") for c in inner)
    body = nodes[0]
    linked = body.link_chars / max(body.chars, 1)
    for node in reversed(nodes):
        c, t, lc, lt = node.chars, max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
        plain = max(node.chars - node.link_chars, 1)
        base = math.log(c / plain * node.link_chars + linked * c + math.e)
        node.density = c / t * math.log(max(c / lc * t / lt, 1.0)) / math.log(max(base, 1.0) + 1.0) if c else 0.0
        node.total = sum(p.density for p in node.parts if isinstance(p, Element))


def _classify(nodes: list[Element], threshold: float) -> None:
    """Note for each element whether it is or holds a dense part, running text, a heading or the headline."""
    for node in reversed(nodes):
        kinds = set().union(*[p.kinds for p in node.parts if isinstance(p, Element)])
        if node.chars and node.density >= threshold:
            kinds.add("dense")
        if node.tag in PROSE and node.chars > node.link_chars:
            kinds.add("prose")
        if node.tag in HEADINGS and node.chars:
            kinds |= {"heading", "headline"} if node.tag == "h1" else {"heading"}
        node.kinds = frozenset(kinds)


def _keep_article(body: Element) -> None:
    """Leave in the body what belongs to its article: the element with the
    largest density sum, and what stands beside it or beside an element around it
    and is text of the article too.

    From the densest element outwards, text before it counts up to the headline;
    before that only sections with a heading of their own do. An article or main
    element around it is a hint: outside, such sections and the headline count.
    """
    nodes = _in_order(body)
    _measure(nodes)
    node = max(reversed(nodes), key=lambda n: n.total)
    while node is not body and (node.tag in PROSE or node.tag not in BLOCKS):
        node = node.parent
    way = [node]
    while way[-1] is not body:
        way.append(way[-1].parent)
    _classify(nodes, min(n.density for n in way))
    if not node.within & {"article", "main"}:
        _keep_text(node)
    begun = "headline" in node.kinds
    hinted = sum(n.tag in ("article", "main") for n in way)
    for node, around in zip(way, way[1:], strict=False):
        hinted -= node.tag in ("article", "main")
        outside = not hinted and bool(node.within & {"article", "main"})
        at = next(i for i, part in enumerate(around.parts) if part is node)
        before = []
        for group in reversed(_groups(around.parts[:at])):
            if _counts(group, around is not body, begun or outside) or (not begun and "headline" in _kinds(group)):
                before.append(group)
            begun = begun or "headline" in _kinds(group)
        after = [g for g in _groups(around.parts[at + 1:]) if _counts(g, around is not body, outside)]
        around.parts = [part for group in [*reversed(before), [node], *after] for part in group]


def _keep_text(holder: Element) -> None:
    """Leave out labels before the headline and owner's lines where nothing parts
    them from the paragraphs, and lists of links if the body itself holds these."""
    groups = _groups(holder.parts)
    first = next((i for i, g in enumerate(groups) if "headline" in _kinds(g)), 0)
    holder.parts = [part for i, group in enumerate(groups)
                    if "prose" in _kinds(group) or _counts(group, i >= first, False)
                    or (holder.tag != "body" and i >= first and not OWNER.match(_line(group))) for part in group]


def _groups(parts: list[Element | str]) -> list[list[Element | str]]:
    """The parts of an element, with neighbouring inline parts and texts taken together."""
    groups, line = [], []
    for part in parts:
        if isinstance(part, str) or part.tag not in BLOCKS:
            if not line:
                groups.append(line)
            line.append(part)
        else:
            groups.append([part])
            line = []
    return groups


def _kinds(group: list[Element | str]) -> frozenset[str]:
    return frozenset().union(*[p.kinds for p in group if isinstance(p, Element)])


def _counts(group: list[Element | str], shared: bool, sections_only: bool) -> bool:
    """Whether parts beside an article belong to it; ``shared`` if an element other than the body holds both."""
    inner = [p for p in group if isinstance(p, Element)]
    chars = sum(len("".join(p.split())) for p in group if isinstance(p, str)) + sum(e.chars for e in inner)
    kinds = _kinds(group)
    if 2 * sum(e.link_chars for e in inner) >= chars:
        return False
    if sections_only:
        return {"heading", "dense"} <= kinds
    if not (shared or kinds & {"dense", "prose"}):
        return False
    return not OWNER.match(_line(group))


def _line(group: list[Element | str]) -> str:
    """The text of neighbouring parts in one line."""
    whole = Element("div", None)
    whole.parts = group
    return " ".join(_blocks(whole))


def _blocks(root: Element) -> list[str]:
    """The texts of ``root``'s blocks in page order, white space reduced to single spaces."""
    blocks, run = [], []

    def end() -> None:
        if text := " ".join("".join(run).split()):
            blocks.append(text)
        run.clear()

    rest: list[Element | str | None] = [root]
    while rest:
        part = rest.pop()
        if part is None:
            end()
        elif isinstance(part, str):
            run.append(part)
        elif part.tag == "br":
            run.append(" ")
        else:
            if part.tag in BLOCKS:
                end()
                rest.append(None)
            rest += reversed(part.parts)
    end()
    return blocks


def main_text(html: str) -> str:
    """The text of a page's article, a line for each block; empty if there is none."""
    page = _Page()
    page.feed(html)
    page.close()
    body = next((p for p in page.root.parts if isinstance(p, Element) and p.tag == "body"), page.root)
    _drop_marked(body)
    _keep_article(body)
    return "\n".join(_blocks(body))


def extract_text(html: Column | str) -> Column:
    """``main_text`` of each whole page; a null page counts as empty."""
    @F.pandas_udf("string")
    def text(pages: pd.Series) -> pd.Series:
        return pd.Series([main_text(p) for p in pages], dtype=object)
    return text(text_or_empty(html))
