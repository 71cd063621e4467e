"""Split a page into the leaf blocks of its DOM: runs of text not interrupted by a block element.

Parsing is single-pass, non-recursive and lenient like a browser's: end tags may be implied,
missing or unmatched, and the page may be truncated at any point.
"""

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# Elements that start a new block.
BLOCK_TAGS = frozenset(
    """address article aside blockquote body button caption center dd details dialog div dl dt
    fieldset figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr html label legend li
    main menu nav ol option p pre search section select summary table tbody td tfoot th thead tr
    ul""".split()
)
# Elements without content, and elements whose content is never rendered as page text.
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_NON_RENDERED_TAGS = (
    "iframe noembed noframes noscript script style svg template textarea title".split()
)
# The open elements that a start tag implicitly closes. Other block tags close only a paragraph.
_IMPLIED_END_TAGS = {
    "li": ("p", "li"),
    "option": ("option",),
    "tr": ("p", "td", "th", "tr"),
    **dict.fromkeys(("td", "th"), ("p", "td", "th")),
    **dict.fromkeys(("dd", "dt"), ("p", "dd", "dt")),
    **dict.fromkeys(("button", "label", "select"), ()),
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?+)*+"""
_MARKUP = re.compile(
    rf"<(?:(/?)([a-zA-Z][^\s/>]*+)({_ATTRIBUTES})>?|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+>?)",
    re.DOTALL,
)
_END_TAG_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])[^>]*+>?", re.IGNORECASE)
    for tag in _NON_RENDERED_TAGS
}
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_INVISIBLE_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Element:
    """A DOM node. `block` is the nearest block element, which may be the node itself."""

    __slots__ = ("number", "tag", "attributes", "parent", "block", "in_link", "hidden")

    def __init__(
        self,
        number: int,
        tag: str,
        attributes: dict[str, str],
        parent: "Element | None",
    ):
        self.number = number
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.block = self if parent is None or tag in BLOCK_TAGS else parent.block
        self.in_link = parent is not None and (parent.in_link or "href" in attributes)
        self.hidden = parent is not None and parent.hidden
        if attributes and tag not in ("html", "body"):
            hidden = "hidden" in attributes or _INVISIBLE_STYLE.search(
                attributes.get("style", "")
            )
            self.hidden = self.hidden or bool(hidden)


class Block(NamedTuple):
    """A block's whitespace-normalised text, its link density, and its enclosing element."""

    text: str
    link_share: float
    element: Element


class Page:
    """A parsed page: its `title`, its `elements` in document order, and its text `blocks`."""

    def __init__(self, html: str):
        self.title = ""
        self.elements = [Element(0, "", {}, None)]
        self.blocks: list[Block] = []
        self._current = self.elements[0]
        self._open: defaultdict[str, list[Element]] = defaultdict(list)
        self._runs: list[tuple[str, Element]] = []
        self._after_break = False
        pos = 0
        while markup := _MARKUP.search(html, pos):
            if markup.start() > pos:
                self._add_text(html[pos : markup.start()])
            pos = markup.end()
            is_end_tag, tag, attributes = markup.groups()
            tag = tag and tag.lower()
            if tag == "br":
                self._break_line()
            elif is_end_tag:
                self._end(tag)
            elif tag in _END_TAG_PATTERNS:
                pos = pos if attributes.endswith("/") else self._skip(tag, html, pos)
            elif tag:
                self._start(tag, attributes)
        self._add_text(html[pos:])
        self._end_block()

    def _skip(self, tag: str, html: str, pos: int) -> int:
        end_tag = _END_TAG_PATTERNS[tag].search(html, pos)
        if end_tag and tag == "title":
            self.title = " ".join(_decode(html[pos : end_tag.start()]).split())
        return end_tag.end() if end_tag else len(html)

    def _add_text(self, text: str) -> None:
        if not self._current.hidden:
            self._runs.append((_decode(text), self._current))
            self._after_break = self._after_break and text.isspace()

    def _break_line(self) -> None:
        """Treat a single `<br>` as whitespace and two in a row as a paragraph break."""
        if self._after_break:
            self._end_block()
        self._runs.append((" ", self._current))
        self._after_break = True

    def _start(self, tag: str, raw_attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self._end_block()
            while self._current.block.tag in _IMPLIED_END_TAGS.get(tag, ("p",)):
                self._close(self._current.block)
        elif tag == "a":
            self._end(tag)
        if tag not in _VOID_TAGS:
            matches = _ATTRIBUTE.findall(raw_attributes) if raw_attributes else ()
            attributes = {name.lower(): "".join(value) for name, *value in matches}
            self._current = Element(len(self.elements), tag, attributes, self._current)
            self.elements.append(self._current)
            self._open[tag].append(self._current)

    def _end(self, tag: str) -> None:
        is_block = tag in BLOCK_TAGS
        candidates = self._open[tag]
        if is_block:
            self._end_block()
        if candidates and (is_block or candidates[-1].block is self._current.block):
            self._close(candidates[-1])

    def _close(self, element: Element) -> None:
        while self._current is not element.parent:
            self._open[self._current.tag].pop()
            self._current = self._current.parent

    def _end_block(self) -> None:
        runs, self._runs = self._runs, []
        if runs and (text := " ".join("".join([run for run, _ in runs]).split())):
            parents = {element for run, element in runs if run.strip()}
            link_chars = sum(
                len(run.strip()) for run, element in runs if element.in_link
            )
            element = parents.pop() if len(parents) == 1 else self._current.block
            self.blocks.append(Block(text, min(1, link_chars / len(text)), element))


def _decode(text: str) -> str:
    """Unescape character references, truncating long numbers: Python rejects thousands of digits."""
    if "&#" in text:
        text = re.sub(r"&#0*(\d{1,8})\d*", r"&#\1", text)
    return unescape(text)
