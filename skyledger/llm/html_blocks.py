"""Parse a page of possibly malformed HTML into a tree of block elements and text blocks.

Inline markup is flattened into the surrounding text, and hidden or non-text content is dropped.
Missing end tags are inferred roughly as a browser would.
"""

import html
import re
from collections.abc import Container, Iterator
from dataclasses import dataclass, field
from functools import lru_cache

HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset("p blockquote pre ul ol dl table figure".split())

_BLOCK_TAGS = PROSE_TAGS | frozenset(
    "address article aside caption center dd details dialog div dt fieldset figcaption footer form"
    " header hgroup li main menu nav section summary td th tr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object select svg template video".split()
)

# Maps a start tag to (open tags it implicitly closes, scope boundary tags that stop the search).
_CELLS = frozenset(["td", "th"])
_TERMS = frozenset(["dd", "dt"])
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "tr": ({"tr"}, {"table"}),
    **dict.fromkeys(_CELLS, (_CELLS, {"tr", "table"})),
    **dict.fromkeys(_TERMS, (_TERMS, {"dl"})),
}
_ENDED_BY_ANY_BLOCK = HEADING_TAGS | {"p"}

# Tags beyond this depth still split text blocks, but do not create nested elements.
_MAX_DEPTH = 100

_MARKUP = re.compile(
    r"""<(?:!--(?:-?>|.*?(?:-->|\Z))
         |(script|style|textarea|title)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
         |(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+"[^"]*+"|=\s*+'[^']*+'|=)*+)>?
         |[!?/][^>]*+>?)""",
    re.DOTALL | re.IGNORECASE | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDDEN_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE)
_LONG_REFERENCE = re.compile(r"&#([0-9]{9,})")
_TITLE = re.compile(r"<title[^<>]*+>([^<]*+)", re.IGNORECASE)


@dataclass(slots=True, eq=False)
class TextBlock:
    """A block of text and the number of its characters that are inside links."""

    value: str
    linked: int


@dataclass(slots=True, eq=False)
class Element:
    """A block element.

    ``names`` holds its class, id and role values; ``label`` is its tag plus the first of them.
    """

    tag: str
    label: str
    names: str
    parent: "Element | None"
    content: "list[Element | Text]" = field(default_factory=list)
    children: "list[Element]" = field(default_factory=list)
    texts: list[TextBlock] = field(default_factory=list)

    def walk(self) -> list["Element"]:
        """Return this element and its descendants in document order."""
        elements, stack = [], [self]
        while stack:
            elements.append(stack.pop())
            stack.extend(reversed(elements[-1].children))
        return elements

    def lineage(self) -> Iterator["Element"]:
        """Yield this element and its ancestors, innermost first."""
        element = self
        while element:
            yield element
            element = element.parent


def parse_page(page: str) -> Element:
    """Parse a page and return its root element, with entities decoded and whitespace collapsed."""
    builder = _TreeBuilder()
    parts = _MARKUP.split(page)
    builder.text(parts[0])
    for closing, tag, attributes, text in zip(
        parts[2::5], parts[3::5], parts[4::5], parts[5::5]
    ):
        if closing:
            builder.end(tag.lower())
        elif tag:
            builder.start(tag.lower(), attributes)
        if text:
            builder.text(text)
    builder.finish_text()
    return builder.root


def extract_page_title(page: str) -> str:
    """Return the text of the page's title element, which usually contains the headline."""
    match = _TITLE.search(page)
    return " ".join(_decode_entities(match[1]).split()) if match else ""


def _decode_entities(raw: str) -> str:
    return (
        html.unescape(_LONG_REFERENCE.sub(_shorten_numeric_reference, raw))
        if "&" in raw
        else raw
    )


def _shorten_numeric_reference(reference: re.Match) -> str:
    """Return an equivalent numeric character reference short enough for integer conversion."""
    return "&#0" + reference[1].lstrip("0")[:8]


@lru_cache(maxsize=4096)
def _parse_tag(tag: str, attributes: str) -> tuple[str, str, bool]:
    """Return an element's label, names and hidden flag. Numbers in the label become ``#``."""
    values = {
        name.lower(): "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
    }
    names = " ".join(values.get(name, "") for name in ("class", "id", "role")).split()
    label = f"{tag}.{re.sub('[0-9]+', '#', names[0][:64])}" if names else tag
    is_hidden = "hidden" in values or values.get("aria-hidden") == "true"
    return (
        label,
        " ".join(names),
        is_hidden or bool(_HIDDEN_STYLE.search(values.get("style", ""))),
    )


class _TreeBuilder:
    """Builds the element tree from start tag, end tag and text events.

    The ``open`` stack holds block tags, plus every tag from the first one that hides its content.
    """

    def __init__(self):
        self.root = self.element = Element("body", "body", "", None)
        self.open: list[str] = []
        self.hidden_from: int | None = None
        self.link_from: int | None = None
        self.pieces: list[str] = []
        self.linked = 0
        self.after_break = False

    def text(self, raw: str) -> None:
        if self.hidden_from is None:
            decoded = _decode_entities(raw)
            self.pieces.append(decoded)
            self.after_break &= decoded.isspace()
            self.linked += 0 if self.link_from is None else len(decoded.strip())

    def finish_text(self) -> None:
        if self.pieces:
            if value := " ".join("".join(self.pieces).split()):
                text = TextBlock(value, min(self.linked, len(value)))
                self.element.content.append(text)
                self.element.texts.append(text)
            self.pieces, self.linked = [], 0

    def start(self, tag: str, attributes: str) -> None:
        if tag in _BLOCK_TAGS:
            self._close_nearest(_ENDED_BY_ANY_BLOCK, _BLOCK_TAGS)
            if tag in _IMPLIED_END_TAGS:
                self._close_nearest(*_IMPLIED_END_TAGS[tag])
            self._break("hr")
            self._open(tag, attributes)
        elif tag in _VOID_TAGS:
            self._break(tag)
        elif tag == "a" or not attributes.endswith("/"):
            self._open(tag, attributes)

    def end(self, tag: str) -> None:
        if tag == "a":
            self.link_from = None
        if tag in self.open:
            self._close_nearest((tag,), ())
        elif tag == "p" or tag in _BLOCK_TAGS and len(self.open) >= _MAX_DEPTH:
            self._break("hr")

    def _open(self, tag: str, attributes: str) -> None:
        needs_attributes = (
            tag in _BLOCK_TAGS or "hidden" in attributes or "none" in attributes
        )
        label, names, is_hidden = _parse_tag(
            tag, attributes if needs_attributes else ""
        )
        below_max_depth = len(self.open) < _MAX_DEPTH
        if self.hidden_from is not None:
            self.open += [tag] * below_max_depth
        elif is_hidden or tag in _NON_TEXT_TAGS:
            self.hidden_from = len(self.open)
            self.open.append(tag)
        elif tag == "a":
            self.link_from = len(self.open) if "href" in attributes.lower() else None
        elif tag in _BLOCK_TAGS and below_max_depth:
            self.open.append(tag)
            parent, self.element = self.element, Element(
                tag, label, names, self.element
            )
            parent.content.append(self.element)
            parent.children.append(self.element)

    def _break(self, tag: str) -> None:
        """Treat a single ``<br>`` as whitespace; end the text block on a second one or ``<hr>``."""
        if self.hidden_from is not None:
            return
        if tag == "hr" or tag == "br" and self.after_break:
            self.finish_text()
        elif tag == "br":
            self.pieces.append(" ")
            self.after_break = True

    def _close_nearest(
        self, target_tags: Container[str], boundary_tags: Container[str]
    ) -> None:
        for depth in reversed(range(len(self.open))):
            if self.open[depth] in target_tags:
                self._close_down_to(depth)
                break
            if self.open[depth] in boundary_tags:
                break

    def _close_down_to(self, depth: int) -> None:
        visible_depth = len(self.open) if self.hidden_from is None else self.hidden_from
        for _ in range(depth, visible_depth):
            self.finish_text()
            self.element = self.element.parent
        del self.open[depth:]
        if depth <= visible_depth:
            self.hidden_from = None
        if self.link_from is not None and depth < self.link_from:
            self.link_from = None
