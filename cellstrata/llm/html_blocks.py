"""Single-pass HTML parser that extracts visible text blocks and tolerates malformed markup."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html import unescape
from typing import NamedTuple

# HTML tags grouped by parsing and rendering behaviour.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img input ins kbd label mark nobr picture q ruby "
    "s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_RAW_TEXT_TAGS = frozenset(
    "iframe noembed noframes noscript script style textarea title".split()
)
_NON_CONTENT_TAGS = frozenset(
    "audio button canvas datalist object select svg template video".split()
)
PROSE_TAGS = frozenset("blockquote dd dt figcaption h1 h2 h3 h4 h5 h6 li p pre".split())
# Maps each start tag to the open elements it implicitly closes.
_IMPLIED_END_TAGS = {
    "a": {"a"},
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

_MARKUP_PATTERN = re.compile(
    r"""<(?: (/?) ([a-zA-Z][^\s/>]*) ((?: [^>=]+ | =\s*"[^"]*" | =\s*'[^']*' | = )*+) >?
           | !-- (?: -?> | .*? (?: --!?> | \Z ))
           | [!?/] [^>]* >? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
# A trailing slash in an unquoted attribute value is part of the value and does not close the tag.
_SELF_CLOSING_PATTERN = re.compile(r"""(?:^|["']|\s[\w-]*)/\Z""")
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?![^\s/>])[^>]*>?|\Z", re.IGNORECASE)
    for tag in _RAW_TEXT_TAGS
}
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_OVERLONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")


@dataclass(slots=True, eq=False)
class Element:
    """An HTML element. ``holder`` is the index of its nearest block-level ancestor, or its own if it is a block."""

    index: int
    parent: int
    holder: int
    tag: str
    attributes: dict[str, str]
    in_link: bool = False
    hidden: bool = False


class Block(NamedTuple):
    """Text between block-level tags. ``element`` is the index of the innermost element enclosing all of it."""

    text: str
    words: int
    link_density: float
    element: int


class Page(NamedTuple):
    """A parsed page. ``elements`` are in document order, starting with a synthetic root."""

    title: str
    blocks: list[Block]
    elements: list[Element]


def parse_page(html: str) -> Page:
    """Parse HTML into text blocks, decoding character references and collapsing whitespace. ``<br>`` ends a block."""
    return _Parser().parse(html.removeprefix("\ufeff"))


class _Parser:
    def __init__(self) -> None:
        self._elements = [Element(0, 0, 0, "", {})]
        self._open = self._elements.copy()
        self._open_tags: Counter[str] = Counter()
        self._blocks: list[Block] = []
        self._parts: list[str] = []
        self._link_words = 0
        self._around: int | None = None

    def parse(self, html: str) -> Page:
        title, position = "", 0
        while markup := _MARKUP_PATTERN.search(html, position):
            if markup.start() > position:
                self._add_text(html[position : markup.start()])
            position = markup.end()
            closing_slash, tag, raw_attributes = markup.groups("")
            tag = tag.lower()
            if closing_slash:
                self._end(tag)
            elif tag in _RAW_TEXT_TAGS and not _SELF_CLOSING_PATTERN.search(
                raw_attributes
            ):
                end_match = _RAW_TEXT_END_PATTERNS[tag].search(html, position)
                if tag == "title" and not title:
                    title = " ".join(
                        _unescape_html(html[position : end_match.start()]).split()
                    )
                position = end_match.end()
            elif tag and tag not in _RAW_TEXT_TAGS:
                self._start(tag, raw_attributes)
        self._add_text(html[position:])
        self._end_block()
        return Page(title, self._blocks, self._elements)

    def _start(self, tag: str, raw_attributes: str) -> None:
        is_block = tag not in _NON_CONTENT_TAGS and not self._is_inline(tag)
        if is_block:
            self._end_block()
            while (
                block_tag := self._elements[self._open[-1].holder].tag
            ) == "p" or block_tag in _IMPLIED_END_TAGS.get(tag, ()):
                self._end(block_tag)
        elif self._open[-1].tag in _IMPLIED_END_TAGS.get(tag, ()):
            self._end(tag)
        if (
            tag in _VOID_TAGS
            or tag in _NON_CONTENT_TAGS
            and raw_attributes.endswith("/")
        ):
            return
        attributes = {
            name.lower(): _unescape_html("".join(value))
            for name, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
        }
        parent = self._open[-1]
        index = len(self._elements)
        hidden = (
            parent.hidden
            or tag in _NON_CONTENT_TAGS
            or bool(attributes)
            and _is_hidden(attributes)
        )
        in_link = parent.in_link or tag == "a" and "href" in attributes
        element = Element(
            index,
            parent.index,
            index if is_block else parent.holder,
            tag,
            attributes,
            in_link,
            hidden,
        )
        self._elements.append(element)
        self._open.append(element)
        self._open_tags[tag] += 1

    def _is_inline(self, tag: str) -> bool:
        """Check whether a tag is inline.

        Custom elements in prose and tags inside non-content elements also count, to avoid splitting sentences.
        """
        current_element = self._open[-1]
        if (
            tag in _INLINE_TAGS
            or ("-" in tag or ":" in tag)
            and self._elements[current_element.holder].tag in PROSE_TAGS
        ):
            return True
        return current_element.hidden and any(
            self._open_tags[name] for name in _NON_CONTENT_TAGS
        )

    def _end(self, tag: str) -> None:
        if not self._is_inline(tag):
            self._end_block()
        remaining = self._open_tags[tag] - 1
        while self._open_tags[tag] > remaining >= 0:
            self._open_tags[self._open.pop().tag] -= 1

    def _add_text(self, raw_text: str) -> None:
        element = self._open[-1]
        if element.hidden:
            return
        self._parts.append(text := _unescape_html(raw_text))
        if element.in_link:
            self._link_words += len(text.split())
        if text.strip():
            self._around = (
                element.index
                if self._around in (None, element.index)
                else element.holder
            )

    def _end_block(self) -> None:
        if self._around is not None:
            words = "".join(self._parts).split()
            self._blocks.append(
                Block(
                    " ".join(words),
                    len(words),
                    min(self._link_words / len(words), 1),
                    self._around,
                )
            )
        self._parts, self._link_words, self._around = [], 0, None


def _is_hidden(attributes: dict[str, str]) -> bool:
    return "hidden" in attributes or bool(
        _HIDDEN_STYLE_PATTERN.search(attributes.get("style", ""))
    )


def _unescape_html(raw_text: str) -> str:
    """Decode HTML character references.

    Python rejects very long integers, so overlong references are shortened first. Out-of-range values remain so.
    """
    return (
        unescape(_OVERLONG_CHAR_REF_PATTERN.sub(r"&#\1", raw_text))
        if "&" in raw_text
        else raw_text
    )
