"""A lenient HTML parser that produces block elements, their text blocks and a token stream.

A token is an element's start or end, a block's text, or a short block's first word. It is hashed
together with its role (the element path from the root), so the same text in a menu and in an
article produces two different tokens.
"""

from __future__ import annotations

import re
from collections import defaultdict
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape
from typing import NamedTuple

import xxhash

ROOT_ROLE = 0
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
# Elements that structure running text, as opposed to page layout.
PROSE_TAGS = HEADING_TAGS | frozenset(
    "address blockquote caption dd details dl dt figcaption figure hgroup li ol p pre summary "
    "table tbody tfoot th thead tr ul".split()
)
_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "article aside center dialog div fieldset footer form header legend main menu nav section "
    "td".split()
)
_NO_CONTENT_TAGS = frozenset(
    "area base body br col embed head hr html img input link meta param source track wbr".split()
)
_HIDDEN_TAGS = frozenset("audio button canvas object select svg template video".split())
_RAW_TEXT_END_PATTERNS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE)
    for tag in "iframe noembed noframes noscript script style textarea title".split()
}
# Open elements that each start tag implicitly closes. Any block tag also closes an open paragraph.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"td", "th", "tr"},
}
_IMPLIED_END_TAGS |= dict.fromkeys(("td", "th"), {"td", "th"}) | dict.fromkeys(
    HEADING_TAGS, HEADING_TAGS
)

# Tags, ARIA roles and class name keywords that identify boilerplate.
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_AD_KEYWORDS = frozenset(
    "ad ads advert advertisement advertising adverts promo sponsor sponsored".split()
)
_BOILERPLATE_KEYWORDS = _AD_KEYWORDS | frozenset(
    "alert alertdialog aside banner breadcrumb breadcrumbs comment commentlist comments "
    "complementary consent contentinfo cookie cookies dialog footer gdpr header masthead menu "
    "modal nav navbar navigation newsletter notice pager pagination popup related replies reply "
    "search share sharing sidebar signup social subscribe toolbar widget".split()
)

_MARKUP_PATTERN = re.compile(
    r"""<(?: !--(?:-?>|.*?(?:--!?>|\Z))
           | (/?)([a-zA-Z][^\s/>]*)((?:[^>=]+|=\s*(?:"[^"]*"|'[^']*')?)*)>?
           | [!?/][^>]*>? )""",
    re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?"""
)
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_MAX_LABELLED_CHARS = 120
_TAG_CACHE_SIZE = 4096


@dataclass(eq=False)
class Element:
    """A block element spanning the page's blocks from `start` (inclusive) to `end` (exclusive).

    `names` is its class attribute, falling back to its id. `is_furniture` flags boilerplate markup.
    """

    tag: str
    role: int
    parent: Element | None
    start: int
    end: int = 0
    names: str = ""
    is_furniture: bool = False

    @property
    def block_count(self) -> int:
        return self.end - self.start


@dataclass(eq=False)
class Block:
    """Text between two block boundaries. `own_chars` is its length excluding link text."""

    element: Element
    text: str
    own_chars: int
    tokens: list[int]


@dataclass
class Page:
    """Elements, blocks and `(token, role, own_chars)` tuples in document order, root first."""

    elements: list[Element] = field(default_factory=list)
    blocks: list[Block] = field(default_factory=list)
    tokens: list[tuple[int, int, int]] = field(default_factory=list)


class PageParser:
    """Parses HTML pages, caching parsed start tags because pages of the same site repeat them."""

    def __init__(self) -> None:
        self._read_tag = lru_cache(_TAG_CACHE_SIZE)(_read_tag)

    def parse(self, html: str) -> Page:
        """Parse any string as HTML, skipping scripts, styles, controls and hidden content."""
        builder = _PageBuilder()
        pos = int(html.startswith("\N{BYTE ORDER MARK}"))
        while match := _MARKUP_PATTERN.search(html, pos):
            if match.start() > pos:
                builder.add_text(html[pos : match.start()])
            (is_end, name, attributes), pos = match.groups(""), match.end()
            name = name.lower()
            if is_end:
                builder.end(name)
            elif name in _RAW_TEXT_END_PATTERNS and not attributes.endswith("/"):
                pos = _RAW_TEXT_END_PATTERNS[name].search(html, pos).start()
            elif name:
                builder.start(self._read_tag(name, attributes))
        builder.add_text(html[pos:])
        return builder.finish()


class _StartTag(NamedTuple):
    name: str
    label: str
    names: str
    is_block: bool
    is_empty: bool
    is_link: bool
    is_furniture: bool
    hides: bool


def _read_tag(name: str, raw_attributes: str) -> _StartTag:
    attributes = {
        key.lower(): "".join(value)
        for key, *value in _ATTRIBUTE_PATTERN.findall(raw_attributes)
    }
    is_block = name in _BLOCK_TAGS
    is_boilerplate = name in _BOILERPLATE_TAGS or _is_boilerplate(name, attributes)
    is_self_closing = raw_attributes.endswith("/") and not is_block and name != "a"
    return _StartTag(
        name,
        label=f"<{name} {_get_stable_name(attributes)}",
        names=attributes.get("class") or attributes.get("id", ""),
        is_block=is_block,
        is_empty=name in _NO_CONTENT_TAGS or is_self_closing,
        is_link="href" in attributes,
        is_furniture=is_boilerplate,
        hides=name in _HIDDEN_TAGS
        or _is_hidden(attributes)
        or (is_boilerplate and not is_block),
    )


def _hash_token(role: int, text: str) -> int:
    return xxhash.xxh3_64_intdigest(text.encode(), role) >> 1


class _PageBuilder:
    """Builds a page from a stack of open elements. Inline ones matter only if they hide content."""

    def __init__(self) -> None:
        self._element = Element("", ROOT_ROLE, None, 0)
        self._page = Page([self._element], [], [(ROOT_ROLE, ROOT_ROLE, 0)])
        self._open: list[_StartTag] = []
        self._open_tags: dict[str, int] = defaultdict(int)
        self._unnamed: dict[Element, int] = defaultdict(int)
        self._hidden, self._in_link = 0, False
        self._parts: list[str] = []
        self._linked_chars = 0

    def add_text(self, raw_text: str) -> None:
        if not self._hidden:
            self._parts.append(unescape(raw_text))
            if self._in_link:
                self._linked_chars += len(self._parts[-1].strip())

    def start(self, tag: _StartTag) -> None:
        if tag.is_empty:
            if tag.name in ("br", "hr") and not self._hidden:
                self._end_block()
            return
        if tag.name == "a":
            self._in_link = tag.is_link
        if tag.is_block:
            self.end("p")
            while self._element.tag in _IMPLIED_END_TAGS.get(tag.name, ()):
                self._pop()
            self._enter(tag)
        if tag.is_block or tag.hides or self._open_tags[tag.name]:
            self._open.append(tag)
            self._open_tags[tag.name] += 1
            self._hidden += tag.hides

    def end(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        if self._open_tags[name]:
            while self._pop() != name:
                pass

    def finish(self) -> Page:
        while self._open:
            self._pop()
        self._leave()
        return self._page

    def _pop(self) -> str:
        tag = self._open.pop()
        self._open_tags[tag.name] -= 1
        self._hidden -= tag.hides
        if tag.is_block:
            self._leave()
        return tag.name

    def _enter(self, tag: _StartTag) -> None:
        self._end_block()
        parent, label = self._element, tag.label
        if not tag.names and tag.name in ("div", "td"):
            # Layout elements without a class or id can only be distinguished by sibling position.
            self._unnamed[parent] += 1
            label += str(self._unnamed[parent])
        role = _hash_token(parent.role, label)
        start = len(self._page.blocks)
        self._element = Element(
            tag.name, role, parent, start, start, tag.names, tag.is_furniture
        )
        self._page.elements.append(self._element)
        self._page.tokens.append((role, role, 0))

    def _leave(self) -> None:
        self._end_block()
        element, self._element = self._element, self._element.parent
        element.end = len(self._page.blocks)
        self._page.tokens.append((~element.role, element.role, 0))
        # Prevent an unclosed link from marking the rest of the page as link text.
        self._in_link &= element.tag in PROSE_TAGS

    def _end_block(self) -> None:
        if self._parts:
            text = "".join(self._parts).strip()
            # The plain space is the only printable whitespace, so most text can skip the split.
            if "  " in text or not text.isprintable():
                text = " ".join(text.split())
            if text:
                self._add_block(text, own_chars=max(len(text) - self._linked_chars, 0))
            self._parts, self._linked_chars = [], 0

    def _add_block(self, text: str, own_chars: int) -> None:
        role = self._element.role
        tokens = [_hash_token(role, f"={text}")]
        self._page.tokens.append((tokens[0], role, own_chars))
        if (
            len(text) <= _MAX_LABELLED_CHARS
            and " " in text
            and self._element.tag not in HEADING_TAGS
        ):
            tokens.append(_hash_token(role, f"^{text.partition(' ')[0]}"))
            self._page.tokens.append((tokens[1], role, 0))
        self._page.blocks.append(Block(self._element, text, own_chars, tokens))


def _get_stable_name(attributes: dict[str, str]) -> str:
    """Return the class name or normalised id most likely to be stable across pages."""
    if classes := attributes.get("class", "").split():
        return min(classes, key=lambda name: any(map(str.isdigit, name)))
    return re.sub(r"(?<=[-_])\d+|\d{3,}", "0", attributes.get("id", ""))


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    # Ignore heading ids, which are usually generated from the heading text.
    keys = ("class", "role") if tag in HEADING_TAGS else ("class", "role", "id")
    names = " ".join(attributes.get(key, "") for key in keys)
    words = {word.lower() for word in _NAME_WORD_PATTERN.findall(names)}
    return not words.isdisjoint(
        _BOILERPLATE_KEYWORDS if tag in _BLOCK_TAGS else _AD_KEYWORDS
    )


def _is_hidden(attributes: dict[str, str]) -> bool:
    return (
        "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")))
    )
