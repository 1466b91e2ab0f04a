"""Single-pass HTML parser that splits a page into block elements and text blocks, tolerating malformed markup."""

import html
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML tags by category. All other tags are treated as inline and do not split text blocks.
CONTAINERS = frozenset(
    "article aside body center details dialog div fieldset footer form header main menu nav section"
    " table tbody td tfoot thead tr".split()
)
PARAGRAPHS = frozenset(
    "address blockquote caption dd dl dt figcaption figure h1 h2 h3 h4 h5 h6 hgroup legend li ol p pre summary"
    " th ul".split()
)
BREAKS = frozenset(("br", "hr"))
INVISIBLE = (
    "button iframe noscript script select style svg template textarea title".split()
)
# Open elements that each start tag implicitly closes, since their end tags are optional.
IMPLIED_ENDS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
      | <(?P<slash>/?)(?P<tag>[A-Za-z][^\s/>]*+)(?P<attributes>(?:=\s*+"[^"]*+"|=\s*+'[^']*+'|[^>])*+)(?:>|\Z)
      | <[!?/][^>]*+(?:>|\Z)""",
    re.DOTALL | re.VERBOSE,
)
INVISIBLE_ENDS = {
    tag: re.compile(rf"</{tag}\b[^>]*+>?", re.IGNORECASE) for tag in INVISIBLE
}
ATTRIBUTE = re.compile(r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?""")
HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
# Numeric ids, as in class="post-123", vary between pages and are normalized before hashing a role.
SERIAL_NUMBER = re.compile(r"(?<![A-Za-z0-9])[0-9]++(?![A-Za-z])|[0-9]{3,}")
# Truncate long references: Python rejects integers with thousands of digits, and code points have at most seven.
LONG_CHAR_REFERENCE = re.compile(r"&#0*(\d{1,8})\d*")


@dataclass(eq=False, slots=True)
class Element:
    """A block-level element. ``role`` is a hash of its DOM path and is stable across pages that share a template.

    ``names`` holds its classes, id and ARIA role. ``start`` and ``end`` are token positions in the page, and
    ``n_links`` counts its links, excluding those in child elements.
    """

    tag: str
    names: str
    is_hidden: bool
    role: int
    parent: "Element | None"
    start: int
    end: int = 0
    n_links: int = 0
    children: list["Element"] = field(default_factory=list)


class Block(NamedTuple):
    """Text between block-level tags. ``n_plain`` is the number of non-link characters."""

    text: str
    n_plain: int
    element: Element
    position: int

    @property
    def token(self) -> int:
        """Hash of the text, seeded with its element's role."""
        return _hash(self.text, self.element.role)


class Page:
    """A parsed page with its ``elements`` and ``blocks`` in document order. The first element is the root."""

    def __init__(self, source: str | None):
        self.elements = [Element("body", "", False, 0, None, 0)]
        self.blocks: list[Block] = []
        self._open = self.elements[0]
        self._n_open = Counter()
        self._n_siblings = Counter()
        self._pieces: list[str] = []
        self._n_linked = 0
        self._in_link = False
        self._n_tokens = 1
        for text, is_end, tag, attributes in _iter_tags(source or ""):
            if text:
                self._pieces.append(
                    html.unescape(LONG_CHAR_REFERENCE.sub(r"&#\1", text))
                    if "&" in text
                    else text
                )
                self._n_linked += self._in_link * len(self._pieces[-1])
            if tag == "a":
                self._in_link = not is_end and "href" in attributes.lower()
                self._open.n_links += self._in_link
            elif tag in BREAKS or tag == "body":
                self._end_block()
            elif tag in CONTAINERS or tag in PARAGRAPHS:
                self._end_block()
                self._leave(tag) if is_end else self._enter(tag, attributes)
        self._end_block()
        while self._open:
            self._close()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append(
                Block(
                    text,
                    max(len(text) - self._n_linked, 0),
                    self._open,
                    self._next_token(),
                )
            )
        self._pieces, self._n_linked = [], 0

    def _enter(self, tag: str, attributes: str) -> None:
        while self._open.tag == "p" or self._open.tag in IMPLIED_ENDS.get(tag, ()):
            self._close()
        values = {
            name.lower(): "".join(value)
            for name, *value in ATTRIBUTE.findall(attributes)
        }
        names = " ".join(
            values[name] for name in ("class", "id", "role") if name in values
        )
        is_hidden = "hidden" in values or bool(
            HIDING_STYLE.search(values.get("style", ""))
        )
        path_segment = f"{tag} {SERIAL_NUMBER.sub('0', names)}"
        if tag in CONTAINERS:
            # Disambiguate identical containers by sibling index; repeated paragraphs share one role.
            self._n_siblings[self._open, path_segment] += 1
            path_segment += f" {self._n_siblings[self._open, path_segment]}"
        element = Element(
            tag,
            names,
            is_hidden,
            _hash(path_segment, self._open.role),
            self._open,
            self._next_token(),
        )
        self._open.children.append(element)
        self.elements.append(element)
        self._open = element
        self._n_open[tag] += 1

    def _leave(self, tag: str) -> None:
        target_depth = self._n_open[tag] - 1
        while 0 <= target_depth < self._n_open[tag]:
            self._close()

    def _close(self) -> None:
        closed, self._open = self._open, self._open.parent
        closed.end = self._next_token()
        self._n_open[closed.tag] -= 1
        self._in_link = self._in_link and not closed.n_links

    def _next_token(self) -> int:
        self._n_tokens += 1
        return self._n_tokens


def _iter_tags(source: str) -> Iterator[tuple[str, bool, str, str]]:
    """Yield ``(preceding text, is_end, name, attributes)`` per tag. The name is empty for comments and end of input."""
    pos, unclosed_tags = 0, set()
    while markup := MARKUP.search(source, pos):
        tag = (markup["tag"] or "").lower()
        attributes = markup["attributes"] or ""
        yield source[pos : markup.start()], bool(markup["slash"]), tag, attributes
        pos = markup.end()
        if (
            tag in INVISIBLE_ENDS
            and tag not in unclosed_tags
            and not markup["slash"]
            and not attributes.endswith("/")
        ):
            if end_tag := INVISIBLE_ENDS[tag].search(source, pos):
                pos = end_tag.end()
            elif tag in ("script", "style"):
                return
            else:
                unclosed_tags.add(tag)
    yield source[pos:], False, "", ""


def _hash(text: str, seed: int) -> int:
    return xxh3_64_intdigest(text.encode(), seed) >> 1
