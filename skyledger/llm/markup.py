"""Parse a web page into a tree of block elements with subtree hashes. Tolerates malformed HTML."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

import xxhash

# HTML tags grouped by layout role. All other tags are inline and do not split a text block.
_RAW_TEXT_TAGS = "script|style|title|textarea|noscript|template|iframe"
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_BLOCK_TAGS = _HEADING_TAGS | frozenset(
    "address article aside blockquote caption center dd details dialog div dl dt fieldset figcaption figure footer "
    "form header hgroup legend li main menu nav ol p pre section summary table tbody td tfoot th thead tr ul".split()
)
# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Boilerplate elements are identified by their tag or by a keyword in their class, id or role.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header menu nav select svg video".split()
)
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies disqus footer gdpr header masthead menu modal nav navbar "
    "navigation newsletter notice pager pagination popup promo related replies share sidebar social sponsor "
    "sponsored subscribe toolbar widget".split()
)
# Modifier classes like "has-comments" or "category-advertising" describe the content and do not indicate boilerplate.
_MODIFIER_CLASS = re.compile(r"(?<!\S)(?:category|has|no|tag|with)[-_]\S*")

_TOKEN = re.compile(
    rf"""<(?: ({_RAW_TEXT_TAGS})(?=[\s>]) (?: [^>]*+(?<=[\s"']/)> | .*? (?:</\1\s*>|\Z) )
           | (/?)([a-z][^\s/>]*) ((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+) (?:>|\Z)
           | !--.*?(?:-->|\Z)
           | [!?][^>]*>? )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE,
)
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_NAME_WORD = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
# Used to truncate long numeric references: eight digits already exceed the Unicode range, and int() rejects
# strings with thousands of digits.
_LONG_CHAR_REFERENCE = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)


@dataclass(slots=True)
class Element:
    """A block element. `digest` hashes its subtree's tags and text, excluding attributes, which often vary by page."""

    tag: str
    parent: int
    furniture: bool = False
    n_chars: int = 0
    holds_title: bool = False
    holds_main: bool = False
    digest: int = 0
    contents: list[str] = field(default_factory=list)


class Block(NamedTuple):
    """Text between block boundaries, with its enclosing element's index and whether it is mostly link text."""

    element: int
    text: str
    mostly_links: bool


@dataclass(slots=True)
class _InlineBoilerplateScope:
    """An open inline boilerplate element: its tag, enclosing block element and same-tag nesting depth."""

    tag: str
    within: int
    depth: int = 1


class Page:
    """A parsed page, with `elements` in pre-order (root first) and text `blocks` in document order."""

    def __init__(self, html: str):
        self.elements = [Element("html", parent=0)]
        self.blocks: list[Block] = []
        self._open = [0]
        self._n_open: Counter[str] = Counter()
        self._run: list[str] = []
        self._link_chars = 0
        self._in_link = False
        self._muting: _InlineBoilerplateScope | None = None

        parts = _TOKEN.split(html)
        self._add_text(parts[0])
        for closing, tag, attributes, text in zip(
            parts[2::5], parts[3::5], parts[4::5], parts[5::5]
        ):
            if closing:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), attributes)
            if text:
                self._add_text(text)
        while self._open:
            self._close()

    def _add_text(self, text: str) -> None:
        if not self._muting:
            self._run.append(
                unescape(_LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                if "&" in text
                else text
            )
            if self._in_link:
                self._link_chars += len(self._run[-1].strip())

    def _start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            tags_to_close = _IMPLIED_END_TAGS.get(tag, ())
            while (
                current_tag := self.elements[self._open[-1]].tag
            ) == "p" or current_tag in tags_to_close:
                self._close()
            self._flush()
            parsed_attrs = _parse_attributes(attributes)
            is_main = tag == "main" or parsed_attrs.get("role") == "main"
            element = Element(
                tag,
                self._open[-1],
                _is_boilerplate(tag, parsed_attrs),
                holds_title=tag == "h1",
                holds_main=is_main,
            )
            self._open.append(len(self.elements))
            self._n_open[tag] += 1
            self.elements.append(element)
        elif self._muting:
            self._muting.depth += tag == self._muting.tag and not attributes.endswith(
                "/"
            )
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._run.append(" ")
        elif tag == "hr":
            self._flush()
        elif not (tag in _VOID_TAGS or attributes.endswith("/") or self._n_open["pre"]):
            if tag not in ("html", "body") and _is_boilerplate(
                tag, _parse_attributes(attributes)
            ):
                self._muting = _InlineBoilerplateScope(tag, self._open[-1])

    def _end(self, tag: str) -> None:
        if self._muting and tag == self._muting.tag:
            self._muting.depth -= 1
            if not self._muting.depth:
                self._muting = None
        elif tag == "a":
            self._in_link = False
        elif self._n_open.get(tag):
            while self._close() != tag:
                pass
        elif (
            tag in _HEADING_TAGS and self.elements[self._open[-1]].tag in _HEADING_TAGS
        ):
            self._close()
        elif tag == "p":
            self._flush()

    def _flush(self) -> None:
        if self._run:
            if text := " ".join("".join(self._run).split()):
                element = self.elements[self._open[-1]]
                element.contents.append(text)
                element.n_chars += len(text)
                self.blocks.append(
                    Block(self._open[-1], text, 2 * self._link_chars > len(text))
                )
            self._run, self._link_chars = [], 0

    def _close(self) -> str:
        """Close the innermost block element and any unclosed inline elements within it, and return its tag."""
        self._flush()
        self._in_link = False
        if self._muting and self._muting.within == self._open[-1]:
            self._muting = None
        element = self.elements[self._open.pop()]
        self._n_open[element.tag] -= 1
        element.digest = (
            xxhash.xxh64_intdigest("\n".join([element.tag, *element.contents]).encode())
            >> 1
        )
        element.holds_main |= element.tag == "article" and element.holds_title
        if self._open:
            parent = self.elements[element.parent]
            parent.contents.append(f"\t{element.digest}")
            parent.n_chars += element.n_chars
            parent.holds_title |= element.holds_title
            parent.holds_main |= element.holds_main
        return element.tag


def _parse_attributes(text: str) -> dict[str, str]:
    return (
        {name.lower(): "".join(values) for name, *values in _ATTRIBUTE.findall(text)}
        if text
        else {}
    )


def _is_boilerplate(tag: str, attributes: dict[str, str]) -> bool:
    if tag in _BOILERPLATE_TAGS or not attributes:
        return tag in _BOILERPLATE_TAGS
    # Skip keyword matching for headings: the id repeats the heading text, and the class is often "header".
    names = (
        ""
        if tag in _HEADING_TAGS
        else " ".join(attributes.get(name, "") for name in ("class", "id", "role"))
    )
    return (
        not _BOILERPLATE_WORDS.isdisjoint(
            map(str.lower, _NAME_WORD.findall(_MODIFIER_CLASS.sub("", names)))
        )
        or "hidden" in attributes
        or attributes.get("aria-hidden") == "true"
        or bool(_HIDDEN_STYLE.search(attributes.get("style", "")))
    )
