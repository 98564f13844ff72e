"""Text blocks of web pages.

A forgiving tag scanner: pages in the wild leave elements open, nest them wrongly and break off
anywhere.  A block is the text between two block-level tags, with the elements around it.
"""

from __future__ import annotations

import html
import re
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

SILENT = frozenset("script style template noscript svg iframe select textarea title".split())
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img input ins kbd label mark math meta q s samp "
    "small span strike strong sub sup time tt u var wbr button link picture source audio video".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements that a new one of the given kind ends, as far up as the nearest scope.
ENDS = {
    "li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "option": {"option"}, "tr": {"tr", "td", "th"},
    "td": {"td", "th"}, "th": {"td", "th"}, "thead": {"tbody", "tr", "td", "th"}, "tbody": {"thead", "tbody", "tr", "td", "th"},
}
SCOPES = {"ul", "ol", "dl", "table", "select"}
ENDED_BY_ANY = {"p", "h1", "h2", "h3", "h4", "h5", "h6"}
_TOKEN = re.compile(
    r"<!--.*?(?:-->|\Z)|<(/?)([A-Za-z][^\s/>]*)((?:[^>\"']|\"[^\"]*\"|'[^']*')*+)>|<[!?][^>]*(?:>|\Z)|<[A-Za-z/][^>]*\Z|<[A-Za-z/][^>]*>",
    re.S,
)
_ATTRIBUTE = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
SPACE = " \t\n\r\f\v"


@dataclass(slots=True, eq=False)
class Element:
    """An open element, linked to the one around it, so that deep nesting copies nothing."""

    tag: str
    marks: tuple[str, ...]  # its tag and words of its class, id and role, unless an element around it has them
    outer: Element | None


@dataclass(slots=True)
class Block:
    text: str
    start: int  # where its text begins in the page
    inside: Element | None
    link_chars: int


class _OpenElements:
    """The open elements of a page; time does not depend on how deeply they are nested."""

    def __init__(self) -> None:
        self.stack: list[Element] = []
        self.places: dict[str, list[int]] = defaultdict(list)  # where in the stack the elements of a tag are
        self.marks: set[str] = set()

    def innermost(self) -> Element | None:
        return self.stack[-1] if self.stack else None

    def open(self, tag: str, marks: tuple[str, ...]) -> None:
        fresh = tuple(m for m in dict.fromkeys(marks) if m not in self.marks)
        self.marks.update(fresh)
        self.places[tag].append(len(self.stack))
        self.stack.append(Element(tag, fresh, self.innermost()))

    def _cut(self, size: int) -> None:
        while len(self.stack) > size:
            element = self.stack.pop()
            self.places[element.tag].pop()
            self.marks.difference_update(element.marks)

    def close(self, tag: str) -> None:
        if self.places.get(tag):
            self._cut(self.places[tag][-1])

    def make_room(self, tag: str) -> None:
        """End the elements that a new ``tag`` ends."""
        if self.stack and self.stack[-1].tag in ENDED_BY_ANY:
            self._cut(len(self.stack) - 1)
        if tag in ENDS:
            scope = max((self.places[s][-1] for s in SCOPES if self.places.get(s)), default=-1)
            ended = (self.places.get(t, []) for t in ENDS[tag])
            firsts = (places[k] for places in ended if (k := bisect_right(places, scope)) < len(places))
            self._cut(min(firsts, default=len(self.stack)))


def _marks(tag: str, attributes: str) -> tuple[str, ...]:
    if "=" not in attributes:
        return (tag,)
    words = (w.lower() for m in _ATTRIBUTE.finditer(attributes) for w in _WORD.findall(m[1] or m[2] or m[3] or ""))
    return (tag, *(f".{w}" for w in words))


def page_blocks(page: str) -> Iterator[Block]:
    """Blocks in page order, character references decoded, white space runs as one space.

    Text of scripts, styles and other elements that show no text is left out, also where such
    an element never ends.
    """
    around = _OpenElements()
    pieces: list[str] = []
    start = linked = links = at = 0

    def block() -> Iterator[Block]:
        text = " ".join(html.unescape("".join(pieces)).split())
        if text:
            yield Block(text, start, around.innermost(), linked)

    while at < len(page):
        token = _TOKEN.search(page, at)
        text = page[at : token.start() if token else len(page)]
        if text:
            if not pieces:
                start = at
            pieces.append(text)
            linked += len(text) if links else 0
        if not token:
            break
        at = token.end()
        if not token[2]:
            continue
        tag, closing = token[2].lower(), bool(token[1])
        if tag in SILENT:
            if not closing and not token[3].endswith("/"):
                end = re.compile(rf"</{re.escape(tag)}(?=[\s/>])[^>]*>|\Z", re.I).search(page, at)
                at = end.end()
            continue
        if tag in INLINE:
            if tag == "a":
                links = 0 if closing else 1
            if tag in ("br", "img", "input"):
                pieces.append(" ")
            continue
        yield from block()
        pieces, linked, links = [], 0, 0
        if closing:
            around.close(tag)
            continue
        around.make_room(tag)
        if tag not in VOID:
            around.open(tag, _marks(tag, token[3]))
    yield from block()
