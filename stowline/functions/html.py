"""Extract titles and links from HTML result lists, tolerating malformed markup.

Spark's XML functions reject malformed input, and the standard library parser raises on some
invalid declarations, so tags are matched with a regex and nesting is tracked with a stack.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

# HTML elements that never have an end tag.
_VOID_ELEMENTS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_MARKUP = re.compile(
    r"""
      <!-- .*? (?: --> | \Z )
    | < (?P<raw> script | style ) [\s/>] .*? (?: </ (?P=raw) \s* > | \Z )
    | < (?P<end> /? ) (?P<tag> [a-z] [^\s/>]* )
        (?P<attributes> (?: [^>=]+ | = \s* (?: "[^"]*"? | '[^']*'? )? )* ) (?P<whole> >? )
    | < [!?/] [^>]* >?
    """,
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s/=]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""", re.ASCII
)
# Unicode whitespace, excluding the four ASCII separator controls that Python also strips.
_WHITE_SPACE = "".join(
    c for c in map(chr, range(0x3001)) if c.isspace() and not "\x1c" <= c <= "\x1f"
)


def titled_links(
    html: Column | str, result_selector: str, title_selector: str, limit: int
) -> Column:
    """Extract a page's first ``limit`` results as an array of (title, href) in document order.

    Selectors have the form ``tag`` or ``tag.class``. Each result element yields the text of its
    first title element and the href of the first link inside that title. Results missing either
    are skipped. An end tag closes the innermost open element with that name and its descendants;
    unclosed elements extend to the end of the page.
    """
    arrow_type = pa.list_(pa.struct([("title", pa.string()), ("href", pa.string())]))

    @arrow_udf("array<struct<title: string, href: string>>")
    def extract_links(pages: pa.Array) -> pa.Array:
        links_by_page = (
            _iter_links(page.as_py() or "", result_selector, title_selector)
            for page in pages
        )
        return pa.array(
            [list(islice(links, limit)) for links in links_by_page], arrow_type
        )

    return extract_links(html)


class _Element:
    """An HTML element with its range of text nodes and the first title and href found inside it."""

    def __init__(self, tag: str, attributes: str, first_piece: int):
        self.tag, self.attributes = tag, attributes
        self.first_piece = first_piece
        self.end_piece = None
        self.title: _Element | None = None
        self.href: str | None = None

    def attribute(self, name: str) -> str | None:
        values = {
            key.lower(): "".join(rest)
            for key, *rest in _ATTRIBUTE.findall(self.attributes)
        }
        return unescape(values[name]) if name in values else None

    def matches(self, selector: str) -> bool:
        tag, _, css_class = selector.partition(".")
        return self.tag == tag and (
            not css_class or css_class in (self.attribute("class") or "").split()
        )


def _iter_elements(page: str, text_nodes: list[str]) -> Iterator[_Element]:
    """Yield each element at its start tag, appending the text between tags to ``text_nodes``."""
    stack: list[_Element] = []
    depth: Counter[str] = Counter()
    position = 0
    for markup in _MARKUP.finditer(page):
        text_nodes.append(page[position : markup.start()])
        position = markup.end()
        if not markup["whole"] or (tag := markup["tag"].lower()) in _VOID_ELEMENTS:
            continue
        if not markup["end"]:
            stack.append(_Element(tag, markup["attributes"], len(text_nodes)))
            depth[tag] += 1
            yield stack[-1]
        elif initial_depth := depth[tag]:
            while depth[tag] == initial_depth:
                closed = stack.pop()
                closed.end_piece = len(text_nodes)
                depth[closed.tag] -= 1
    text_nodes.append(page[position:])


def _iter_links(
    page: str, result_selector: str, title_selector: str
) -> Iterator[tuple[str, str]]:
    """Lazily yield each (title, href) pair once later markup can no longer change it."""
    text_nodes: list[str] = []
    results: list[_Element] = []
    awaiting_title: list[_Element] = []
    awaiting_link: list[_Element] = []

    def flush_results() -> Iterator[tuple[str, str]]:
        for title in (result.title for result in results):
            if title and title.href is not None:
                nodes = text_nodes[title.first_piece : title.end_piece]
                yield "".join(
                    unescape(node).strip(_WHITE_SPACE) for node in nodes
                ), title.href
        results.clear()

    for element in _iter_elements(page, text_nodes):
        if results and results[0].end_piece is not None:
            yield from flush_results()
        if awaiting_title and element.matches(title_selector):
            for ancestor in _pop_open_elements(awaiting_title):
                ancestor.title = element
            awaiting_link.append(element)
        if awaiting_link and element.tag == "a":
            for ancestor in _pop_open_elements(awaiting_link):
                ancestor.href = element.attribute("href")
        if element.matches(result_selector):
            results.append(element)
            awaiting_title.append(element)
    yield from flush_results()


def _pop_open_elements(pending: list[_Element]) -> list[_Element]:
    open_elements = [element for element in pending if element.end_piece is None]
    pending.clear()
    return open_elements
