"""The main text of web pages, by scoring the tree of their elements.

Every block of text passes points for its length and its commas to the elements
around it, fewer the further away they are.  An element's points are discounted
by the share of its text that is links.  The element with the most points holds
the article, together with those siblings that look like parts of it.
"""

from __future__ import annotations

import html
import re
from dataclasses import dataclass, field

from pyspark.sql import DataFrame

from tidewater.llm.texts import with_text_result

#: Elements that flow within a line; all others begin and end a block of text.
INLINE = frozenset("a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark nobr q rp rt ruby s samp "
                   "small span strike strong sub sup time tt u var".split())
#: Elements without content, and those among them that begin a new block.
VOID = frozenset("area base br col embed frame hr img input link meta param source track wbr".split())
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
#: Elements that hold one piece of an article's text, not the article.
PASSAGES = HEADINGS | frozenset("p pre li dt dd blockquote figcaption caption td th tr address summary".split())
#: Never part of an article.
LEFT_OUT = frozenset("nav footer aside menu dialog button select textarea fieldset svg math object video audio canvas map template head".split())
#: Words in classes and ids that name what stands beside an article.
BESIDE = frozenset("ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner sidebar comment comments disqus respond "
                   "cookie cookies consent gdpr notice newsletter subscribe subscription social share sharing related recommended recommendations "
                   "breadcrumb breadcrumbs menu nav navbar navigation footer masthead popup modal pagination pager login signup alert skip".split())
ROLES = frozenset("navigation banner contentinfo complementary search dialog alert menu menubar toolbar form".split())
#: Open elements that a start tag ends, innermost first.  All of a block's tags end a paragraph.
ENDS = {"li": ("p", "li"), "dt": ("p", "dt", "dd"), "dd": ("p", "dt", "dd"), "tr": ("td", "th", "tr"), "td": ("td", "th"), "th": ("td", "th")}
#: Elements that keep the tags inside them from ending anything outside.
CLOSED = frozenset("table td th caption button object template".split())
#: Elements whose end tag also ends open table cells.
TABLE = CLOSED | {"tr", "tbody", "thead", "tfoot"}

#: An attribute's quotes count only after "=", and what is never closed runs to the end.
_REST = r"""(?:[^>=]++|=\s*+(?:"[^"]*+(?:"|\Z)|'[^']*+(?:'|\Z))?)*+(?:>|\Z)"""
MARKUP = re.compile(
    rf"<!--(?:-?>|.*?(?:--!?>|\Z))|<(script|style|title|xmp|iframe|noembed|noframes|noscript)(?=[\s/>]){_REST}.*?(?:</\1(?=[\s/>]){_REST}|\Z)"
    rf"|<(/?)([a-z][^\s/>]*)({_REST})|<[!?/][^>]*(?:>|\Z)", re.I | re.S)
ATTRIBUTE = re.compile(r"""(?:^|[\s"'/])(class|id|role|hidden|aria-hidden)(?:\s*=\s*("[^"]*"|'[^']*'|[^\s>]+))?(?=[\s/>"']|$)""", re.I)
WORD = re.compile(r"[a-z]+|[A-Z][a-z]*")


@dataclass(slots=True)
class Element:
    tag: str
    parent: int
    beside: bool = False
    #: Holds the page's title or what the page itself marks as its article.
    vital: bool = False
    article: int | None = None
    points: float = 0.0
    chars: int = 0
    linked: int = 0


@dataclass(slots=True)
class Block:
    element: int
    text: str
    linked: int


@dataclass(slots=True)
class Page:
    """A page's elements, parents first, and its blocks of text in order."""

    elements: list[Element] = field(default_factory=lambda: [Element("html", -1)])
    blocks: list[Block] = field(default_factory=list)


def names_beside(tag: str, attributes: str, inside_article: bool) -> bool:
    """Whether an element is hidden, or its class, id or role names something beside an article.

    An article counts only if a whole class says so, as its classes often tell
    what it has ("comments-open"); in a line of text, "comment" may mark code.
    """
    if "=" not in attributes and "hidden" not in attributes:
        return False
    for name, value in ATTRIBUTE.findall(attributes):
        name, value = name.lower(), html.unescape(value.strip("\"'"))
        if name == "hidden" or (name == "aria-hidden" and value.lower() == "true" and tag != "a"):
            return True
        if name == "role" and value.lower() in ROLES:
            return True
        if name in ("class", "id"):
            words = value.lower().split() if tag == "article" else map(str.lower, WORD.findall(value))
            if found := BESIDE.intersection(words) if inside_article else (BESIDE | {"header"}).intersection(words):
                return tag not in INLINE or not found <= {"comment", "comments", "header"}
    return False


def read_page(source: str) -> Page:
    """The elements and blocks of a page, however badly it is written."""
    page = Page()
    elements, stack = page.elements, [0]
    places: dict[str, list[int]] = {}  # where in the stack the open elements of a tag are
    closed, blocks = [0], [0]  # where the open elements of CLOSED and those that aren't inline are
    texts: list[tuple[str, bool]] = []
    link = muted = 0  # how deep the open link and the open hidden part of a line are

    def end_block() -> None:
        if texts:
            text = " ".join("".join(t for t, _ in texts).split())
            if text:
                page.blocks.append(Block(stack[blocks[-1]], text, min(len(text), sum(len(t.strip()) for t, linked in texts if linked))))
            texts.clear()

    def close(place: int) -> None:
        nonlocal link, muted
        if place <= blocks[-1]:
            end_block()
        while len(stack) > place:
            tag = elements[stack.pop()].tag
            places[tag].pop()
            for kept in (closed, blocks):
                if kept[-1] == len(stack):
                    kept.pop()
        link, muted = (0 if depth > len(stack) else depth for depth in (link, muted))

    def add(text: str) -> None:
        if text and not muted:
            texts.append((html.unescape(text) if "&" in text else text, bool(link)))

    at = 0
    for found in MARKUP.finditer(source):
        add(source[at:found.start()])
        at = found.end()
        tag, attributes = (found[3] or "").lower(), found[4]
        if not tag:
            continue
        if found[2]:
            if tag == "br":
                add(" ")
            open_ = places.get(tag)
            # An inline element's end doesn't reach past a block, nor any other's past a table cell or list.
            if open_ and open_[-1] >= (blocks[-1] if tag in INLINE else closed[-1]):
                close(open_[-1])
            continue
        if tag in VOID:
            if tag == "hr":
                end_block()
            elif tag == "br":
                add(" ")
            continue
        inline = tag in INLINE
        if not inline:
            outside = max([closed[-1], *(places[around][-1] for around in ("ul", "ol") if places.get(around))]) if tag == "li" else closed[-1]
            for ended in ENDS.get(tag, ("p",)):
                open_ = places.get(ended)
                if open_ and open_[-1] >= outside:
                    close(open_[-1])
            end_block()
        if tag == "a" and not link:
            link = len(stack) + 1
        parent = stack[-1]
        inside = elements[parent]
        element = Element(tag, parent, article=inside.article)
        if tag in ("html", "body", "main"):
            element.vital = tag == "main"
        else:
            element.beside = tag in LEFT_OUT or tag == "form" or (tag == "header" and inside.article is None) or names_beside(tag, attributes, inside.article is not None)
            if inline and element.beside and not muted:
                muted = len(stack) + 1
        if tag == "h1" or (tag == "article" and not element.beside):
            element.vital = True
        if tag in ("article", "main") and not element.beside and (inside.article is None or elements[inside.article].tag == "main"):
            element.article = len(elements)
        places.setdefault(tag, []).append(len(stack))
        if tag in CLOSED:
            closed.append(len(stack))
        if not inline:
            blocks.append(len(stack))
        stack.append(len(elements))
        elements.append(element)
    add(source[at:])
    end_block()
    return page


def score(page: Page) -> None:
    """Gives every element its points, and the text and links below it.

    A passage passes its points to the element around it, half of them to the
    next one, and so on for five levels.  What the page marks as an article
    counts four times.
    """
    elements = page.elements
    for element in reversed(elements):  # what holds a vital element is no mere side part
        if element.vital and element.parent >= 0 and element.tag != "main" and elements[element.parent].tag not in LEFT_OUT:
            elements[element.parent].vital = True
    for element in elements[1:]:
        always = element.tag in LEFT_OUT or element.tag == "header"
        element.beside = elements[element.parent].beside or (element.beside and (always or not element.vital))
    page.blocks = [b for b in page.blocks if not elements[b.element].beside]
    for block in page.blocks:
        element = elements[block.element]
        element.chars += len(block.text)
        element.linked += block.linked
        share = (1 + block.text.count(",") + len(block.text) / 100) * (4 if element.article is not None else 1)
        at = block.element
        while elements[at].tag in PASSAGES | INLINE and elements[at].parent >= 0:
            at = elements[at].parent
        for _ in range(5):
            if at < 0:
                break
            elements[at].points += share
            share /= 2
            at = elements[at].parent
    for element in reversed(elements[1:]):
        elements[element.parent].chars += element.chars
        elements[element.parent].linked += element.linked
    for element in elements:
        element.points *= 1 - links(element)


def links(element: Element) -> float:
    """The share of an element's text that is links."""
    return element.linked / element.chars if element.chars else 0.0


def main_text(source: str) -> str:
    """The article of a page: its blocks of text in order, an empty line between them."""
    page = read_page(source)
    score(page)
    elements = page.elements
    best = max(range(len(elements)), key=lambda i: elements[i].points)
    if elements[best].article is not None:
        best = elements[best].article
    top = elements[best]
    kept = {best}
    for i, element in enumerate(elements):
        if element.parent != top.parent or i == best or element.beside:
            continue
        large = element.points >= top.points / 5 and links(element) < 0.5
        if top.tag == "article":
            belongs = element.tag == "article" and large
        else:
            belongs = large or (element.tag in HEADINGS and i < best) or (element.tag == "p" and links(element) < 0.25)
        if belongs:
            kept.add(i)
    for i, element in enumerate(elements):
        if element.parent in kept:
            kept.add(i)
    titles = [b.element for b in page.blocks if elements[b.element].tag == "h1"]
    if kept.isdisjoint(titles):  # the title may stand further out, before the container
        kept.update([i for i in titles if i < best][-1:])

    def in_menu(block: Block) -> bool:
        around = elements[elements[block.element].parent]
        return top.tag != "article" and block.linked > 0.9 * len(block.text) and links(around) > 0.5

    return "\n\n".join(b.text for b in page.blocks if b.element in kept and not in_menu(b))


def extract_main_text(pages: DataFrame, source: str = "html", into: str = "main") -> DataFrame:
    """``pages`` plus a struct ``into`` with the ``text`` of the article and its ``n_chars``.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts, styles
    and readers' comments are left out; an article's own heading stays.
    Character references are decoded, and white space within a block becomes one
    space.  A page that is null, empty or holds no text gives an empty text.
    Repeated rows each get their own; an existing column ``into`` is replaced.
    """

    def prepare():
        def measure(source_: str) -> tuple[str, int]:
            text = main_text(source_)
            return text, len(text)

        return measure

    return with_text_result(pages, source, into, "text string, n_chars long", prepare)
