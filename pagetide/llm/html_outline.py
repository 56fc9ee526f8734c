"""Parse an HTML page into text blocks and the hashed element subtrees that contain them."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from functools import lru_cache
from html import unescape

from xxhash import xxh3_64_intdigest

_MARKUP_PATTERN = re.compile(
    r"""<!--(?:-?>|.*?(?:--!?>|\Z))
      | <(script|style|title|textarea|noscript|template|iframe)(?=[\s/>])
        (?:[^<>]*/>|.*?(?:</\1(?:[\s/][^<>]*)?>|\Z))
      | <(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)(?:>|\Z)
      | <[!?/][^>]*(?:>|\Z)""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
# Truncates long character references: int() rejects thousands of digits, and 8 already exceed Unicode.
_LONG_CHAR_REF_PATTERN = re.compile(r"&#(?=[0-9]{9})0*([0-9]{1,8})[0-9]*")

# HTML block-level, heading and void elements.
_BLOCK_TAGS = frozenset(
    "address article aside blockquote body caption center dd details dialog div dl dt fieldset "
    "figcaption figure footer form h1 h2 h3 h4 h5 h6 header hgroup hr li main menu nav ol p pre "
    "section summary table tbody td tfoot th thead tr ul".split()
)
_HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)
# The open elements that each start tag implicitly closes, in addition to `<p>`.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dt": ("dt", "dd"),
    "dd": ("dt", "dd"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Tags, and keywords in class, id and role attributes, that mark an element as boilerplate.
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas datalist dialog footer form label menu nav object select svg "
    "video".split()
)
_BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert adverts advertisement alert aside banner breadcrumb breadcrumbs comment "
    "comments complementary consent contentinfo cookie cookies copyright foot footer gdpr masthead "
    "menu modal nav navbar navigation newsletter notice pagination popup promo related replies "
    "reply share sidebar signup social sponsor sponsored subscribe toolbar topbar widget".split()
)
# Modifier classes such as `has-sidebar` and `comments-open` describe an element's context, not its role.
_QUALIFIER_PATTERN = re.compile(
    r"(?:^|[\s-])(?:has|with|no|tag|category)-\S*|comments-(?:open|closed|enabled|disabled)"
)

ARTICLE = "article"
MAIN = "main"
HEADER = "header"
FURNITURE = "furniture"


@dataclass(slots=True)
class Subtree:
    """A block element or text node. Its descendants follow it, up to index `end` (exclusive)."""

    tag: str
    role: str | None
    parent: int
    text: str = ""
    end: int = 0
    chars: int = 0
    link_chars: int = 0
    has_title: bool = False
    digest: int = 0
    children: list[int] = field(default_factory=list)


def parse_outline(html: str) -> list[Subtree]:
    """Return a page's subtrees in pre-order, root first. Accepts any string, even malformed HTML."""
    builder = _OutlineBuilder()
    pos = 0
    for match in _MARKUP_PATTERN.finditer(html):
        if match.start() > pos:
            builder.text(html[pos : match.start()])
        pos = match.end()
        _, closing, tag, attributes = match.groups()
        if closing:
            builder.close(tag.lower())
        elif tag:
            builder.open(tag.lower(), attributes)
    builder.text(html[pos:])
    return builder.finish()


@lru_cache(maxsize=1024)
def _classify_element(tag: str, attributes: str) -> str | None:
    attrs = {
        name.lower(): value.strip("\"'")
        for name, value in _ATTRIBUTE_PATTERN.findall(attributes)
    }
    # Ignore heading ids, which are just slugs of the heading text, e.g. `related-work`.
    hint_attrs = ("class", "role") if tag in _HEADING_TAGS else ("class", "id", "role")
    hints = _QUALIFIER_PATTERN.sub(
        " ", " ".join(attrs.get(name, "") for name in hint_attrs)
    )
    words = {
        word.lower() for word in re.findall(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])", hints)
    }
    style = "".join(attrs.get("style", "").lower().split())
    is_hidden = "hidden" in attrs or "display:none" in style
    if tag in ("html", "body"):
        return None
    if tag == "main" or attrs.get("role") == "main":
        return MAIN
    if is_hidden or tag in _BOILERPLATE_TAGS or words & _BOILERPLATE_KEYWORDS:
        return FURNITURE
    if tag == "header" or "header" in words:
        return HEADER
    return ARTICLE if tag == "article" or attrs.get("role") == "article" else None


class _OutlineBuilder:
    """Builds the outline, tracking open block elements and any open link or inline boilerplate."""

    def __init__(self) -> None:
        self._subtrees = [Subtree("page", None, -1)]
        self._open, self._open_tags = [0], Counter()
        self._parts, self._link_chars = [], 0
        self._link_depth = self._mute_depth = 0
        self._muted_by: list[str] = []

    def text(self, raw: str) -> None:
        if not self._muted_by:
            self._parts.append(
                unescape(_LONG_CHAR_REF_PATTERN.sub(r"&#\1", raw))
                if "&" in raw
                else raw
            )
            self._link_chars += len(self._parts[-1].strip()) if self._link_depth else 0

    def open(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._end_run()
            while self._subtrees[self._open[-1]].tag in (
                "p",
                *_IMPLIED_END_TAGS.get(tag, ()),
            ):
                self._end_element()
            if tag not in _VOID_TAGS:
                self._subtrees.append(
                    Subtree(tag, _classify_element(tag, attributes), self._open[-1])
                )
                self._open.append(len(self._subtrees) - 1)
                self._open_tags[tag] += 1
        elif tag == "br":
            self.text(" ")
        elif tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open_inline(tag, attributes)

    def close(self, tag: str) -> None:
        if self._muted_by and self._muted_by[-1] == tag:
            self._muted_by.pop()
        if tag == "a":
            self._link_depth = 0
        elif tag in _BLOCK_TAGS:
            self._end_run()
            target_count = self._open_tags[tag] - 1
            while self._open_tags[tag] > max(target_count, 0):
                self._end_element()

    def finish(self) -> list[Subtree]:
        self._end_run()
        while self._open:
            self._end_element()
        return self._subtrees

    def _open_inline(self, tag: str, attributes: str) -> None:
        if self._muted_by:
            self._muted_by += [tag] * (tag == self._muted_by[0])
        elif (
            not self._open_tags["pre"]
            and _classify_element(tag, attributes) == FURNITURE
        ):
            self._muted_by, self._mute_depth = [tag], len(self._open)
        elif tag == "a":
            self._link_depth = len(self._open)

    def _end_run(self) -> None:
        text = " ".join("".join(self._parts).split())
        if text:
            text_node = Subtree(
                "", None, self._open[-1], text, 0, len(text), self._link_chars
            )
            self._subtrees.append(text_node)
            self._seal(text_node, text)
        self._parts, self._link_chars = [], 0

    def _end_element(self) -> None:
        element = self._subtrees[self._open.pop()]
        self._open_tags[element.tag] -= 1
        element.has_title |= element.tag == "h1" or element.role == MAIN
        self._seal(element, f"<{element.tag}>{element.children}")
        if len(self._open) < self._link_depth:
            self._link_depth = 0
        if len(self._open) < self._mute_depth:
            self._muted_by = []

    def _seal(self, subtree: Subtree, content: str) -> None:
        subtree.end, subtree.digest = (
            len(self._subtrees),
            xxh3_64_intdigest(content) >> 1,
        )
        if subtree.chars and subtree.parent >= 0:
            parent = self._subtrees[subtree.parent]
            parent.children.append(subtree.digest)
            parent.chars += subtree.chars
            parent.link_chars += subtree.link_chars
            parent.has_title |= subtree.has_title
