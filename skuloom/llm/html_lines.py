"""Parse HTML into text lines with tag counts, using the standard library's HTML parser."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass
from html.parser import HTMLParser
from typing import NamedTuple

PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 blockquote pre figcaption caption address".split()
)
LIST_TAGS = frozenset(
    "ul ol li dl dt dd table thead tbody tfoot tr figure hgroup".split()
)
_BLOCK_TAGS = PROSE_TAGS.union(
    LIST_TAGS,
    "html body main article section div td th center details summary fieldset".split(),
    "nav menu header footer aside form dialog".split(),
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
_IGNORED_TAGS = frozenset(
    "script style title template noscript iframe object svg canvas audio video".split()
    + "button label select textarea".split()
)
# Maps a start tag to the open elements it implicitly closes.
_IMPLICITLY_CLOSED_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Common boilerplate markers: tags, ARIA roles, and keywords in a class or id.
_BOILERPLATE_TAGS = frozenset("nav menu header footer aside form dialog".split())
_BOILERPLATE_ROLES = frozenset(
    "navigation menu menubar banner contentinfo complementary search form dialog alert".split()
)
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"\b(?:ads?|adv|ad(?:box|slot|unit)|advert\w*|sponsor\w*|promo\w*|banner|(?:top|main|sub)?nav"
    r"|navi|navbar|navigation|menu\w*|breadcrumbs?|pagination|pager|header|masthead|topbar|footer"
    r"|foot|copyright|legal|side|sidebar|aside|widgets?|related|recommend\w*|share|sharing|social"
    r"|tags|cookies?|consent|gdpr|notice|alert|popup|modal|newsletter|subscribe|signup|login"
    r"|comments?|commentlist|reply|replies|respond|discussion|disqus)\b"
)
# If the first class consists only of content keywords, the remaining classes are just modifiers.
_CONTENT_CLASS_PATTERN = re.compile(
    r"(?:(?:article|content|entry|main|post|story)(?:[-_]+(?:body|text))?[-_]*)+\s",
    re.IGNORECASE,
)
_LAYOUT_CLASS_PATTERN = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_NAME_PART_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False)
class Block:
    """A block-level element spanning lines ``first:end``.

    ``furniture`` flags boilerplate by tag or role; ``suspect`` flags likely boilerplate by class
    or id.
    """

    tag: str
    classes: str
    parent: Block | None
    furniture: bool
    suspect: bool
    first: int
    end: int = 0

    @property
    def lines(self) -> slice:
        return slice(self.first, self.end)


class Line(NamedTuple):
    """Text between two block boundaries, with the number of tags since the previous line."""

    text: str
    n_tags: int
    link_share: float
    suspect_share: float
    block: Block


class _OpenElement(NamedTuple):
    tag: str
    block: Block
    silent: bool
    link: bool
    suspect: bool


def parse_lines(html: str) -> tuple[list[Line], list[Block]]:
    """Return a page's visible lines and non-empty blocks, both in document order."""
    parser = _LineParser()
    parser.feed(html)
    parser.close()
    return parser.lines, [block for block in parser.blocks if block.first < block.end]


class _LineParser(HTMLParser):
    def __init__(self) -> None:
        super().__init__()
        self.lines: list[Line] = []
        self.blocks = [Block("", "", None, False, False, 0)]
        self._stack = [_OpenElement("", self.blocks[0], False, False, False)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._n_tags = self._link_chars = self._suspect_chars = 0

    def feed(self, data: str) -> None:
        # Replace oversized character references: they are invalid and can hit int()'s digit limit.
        super().feed(re.sub(r"&#[0-9]{1000,};?", "�", data))

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS and not self._stack[-1].silent
        if is_block or tag in ("br", "hr"):
            self._end_line()
        self._n_tags += 1
        if tag in _VOID_TAGS:
            return
        while is_block and self._stack[-1].block.tag in (
            "p",
            *_IMPLICITLY_CLOSED_TAGS.get(tag, ()),
        ):
            self._pop()
        parent = self._stack[-1]
        attr_map = {name: value or "" for name, value in attrs}
        boilerplate = (
            tag in _BOILERPLATE_TAGS
            or attr_map.get("role", "").lower() in _BOILERPLATE_ROLES
        )
        ignored = parent.silent or tag in _IGNORED_TAGS or _is_hidden(tag, attr_map)
        block = parent.block
        suspect = _has_boilerplate_name(tag, attr_map)
        if is_block:
            block = Block(
                tag,
                attr_map.get("class", ""),
                block,
                boilerplate,
                suspect,
                len(self.lines),
            )
            self.blocks.append(block)
        in_code = block.tag == "pre" or self._open_tags["code"]
        inline_suspect = (
            parent.suspect or (boilerplate or suspect) and not (is_block or in_code)
        )
        self._stack.append(
            _OpenElement(
                tag, block, ignored, parent.link or "href" in attr_map, inline_suspect
            )
        )
        self._open_tags[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._n_tags += 1
        if self._open_tags[tag]:
            while self._pop() != tag:
                pass
        elif tag in ("p", "br"):
            self._end_line()

    def handle_data(self, data: str) -> None:
        element = self._stack[-1]
        if not element.silent:
            self._pieces.append(data)
            if element.link or element.suspect:
                n_chars = len("".join(data.split()))
                self._link_chars += n_chars * element.link
                self._suspect_chars += n_chars * element.suspect

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Skip ``<![...>`` as browsers do; the base class raises on unknown keywords."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        self._end_line()
        for open_element in self._stack:
            open_element.block.end = len(self.lines)

    def _pop(self) -> str:
        tag, block, *_ = self._stack[-1]
        if block is not self._stack[-2].block:
            self._end_line()
            block.end = len(self.lines)
        self._stack.pop()
        self._open_tags[tag] -= 1
        return tag

    def _end_line(self) -> None:
        if words := "".join(self._pieces).split():
            text = " ".join(words)
            n_chars = len(text) - len(words) + 1
            char_ratios = self._link_chars / n_chars, self._suspect_chars / n_chars
            self.lines.append(
                Line(text, self._n_tags, *char_ratios, self._stack[-1].block)
            )
            self._n_tags = 0
        self._pieces, self._link_chars, self._suspect_chars = [], 0, 0


def _has_boilerplate_name(tag: str, attributes: dict[str, str]) -> bool:
    # Heading ids are generated from the heading text, so they do not indicate the element's role.
    names = (
        attributes.get("class", "")
        + " "
        + attributes.get("id", "") * (tag not in PROSE_TAGS)
    )
    if (
        names == " "
        or tag in ("html", "body", "main")
        or _CONTENT_CLASS_PATTERN.match(names)
    ):
        return False
    parts = _NAME_PART_PATTERN.findall(_LAYOUT_CLASS_PATTERN.sub("", names))
    return bool(_BOILERPLATE_NAME_PATTERN.search(" ".join(parts).lower()))


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    hidden = "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style", "")
    )
    return bool(hidden) and tag not in ("html", "body")
