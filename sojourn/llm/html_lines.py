"""Parse a page into lines of text using the standard library's event-based HTML parser.

No DOM tree is built. Each line records its amount of markup and its enclosing elements, which is all that
content extraction needs.
"""

import re
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from html.parser import HTMLParser

# HTML tag categories: void elements, inline elements, and elements whose text isn't rendered as page content.
VOID_TAGS = {
    "area",
    "base",
    "br",
    "col",
    "embed",
    "hr",
    "img",
    "input",
    "link",
    "meta",
    "source",
    "track",
    "wbr",
}
INLINE_TAGS = {
    *(
        "a",
        "abbr",
        "b",
        "bdi",
        "bdo",
        "big",
        "cite",
        "code",
        "data",
        "del",
        "dfn",
        "em",
        "font",
        "i",
        "img",
    ),
    *(
        "ins",
        "kbd",
        "mark",
        "nobr",
        "q",
        "ruby",
        "s",
        "samp",
        "small",
        "span",
        "strike",
        "strong",
        "sub",
    ),
    *("sup", "time", "tt", "u", "var", "wbr"),
}
NON_CONTENT_TAGS = {
    *(
        "audio",
        "button",
        "canvas",
        "iframe",
        "noscript",
        "object",
        "script",
        "select",
        "style",
        "svg",
    ),
    *("template", "textarea", "title", "video"),
}
HEADING_TAGS = {"h1", "h2", "h3", "h4", "h5", "h6"}

# Elements that wrap the whole page. The empty tag is the synthetic root, which is always present.
PAGE_TAGS = ("", "html", "body")

# Elements that make up body text, as opposed to layout containers.
TEXT_BLOCK_TAGS = {
    *HEADING_TAGS,
    *(
        "address",
        "blockquote",
        "dd",
        "details",
        "dl",
        "dt",
        "figcaption",
        "figure",
        "header",
        "hgroup",
    ),
    *("li", "ol", "p", "pre", "summary", "ul"),
}

# Maps a start tag to the open elements it implicitly closes, in addition to an open paragraph.
IMPLIED_END_TAGS = {
    "body": {"head"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "li": {"li"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "tr": {"td", "th", "tr"},
}

# Minimum length for text to count as substantial, regardless of its markup.
PARAGRAPH_CHARACTERS = 250

_OVERSIZED_CHARREF_PATTERN = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(eq=False, slots=True)
class Element:
    """A block-level HTML element.

    Attributes:
        kind: Hash of the tags and classes of this element and its ancestors. Parts of one list or article share it.
        first_line, end_line: Start (inclusive) and end (exclusive) indices of the lines it contains.
        classes, id, role: Values of the corresponding HTML attributes.
        article: The nearest element, starting from this one, whose tag or role is ``article`` or ``main``.
    """

    tag: str
    parent: "Element | None"
    kind: int
    first_line: int
    end_line: int = 0
    classes: str = ""
    id: str = ""
    role: str = ""
    article: "Element | None" = None

    @property
    def is_article(self) -> bool:
        """Whether this element's tag or role is ``article`` or ``main``."""
        return self.article is self

    @property
    def lines(self) -> range:
        """The indices of the lines inside this element."""
        return range(self.first_line, self.end_line)

    def outwards(self) -> Iterator["Element"]:
        """Yield this element, then each ancestor up to the root."""
        element = self
        while element:
            yield element
            element = element.parent


@dataclass(slots=True)
class Line:
    """The text of one block, with its link character count and the number of tags since the previous line."""

    text: str
    linked: int
    tags: int
    element: Element

    @property
    def prose(self) -> int:
        """The number of characters outside links."""
        return len(self.text) - self.linked

    @property
    def is_link_list(self) -> bool:
        """Whether the line is more than two-thirds link text and isn't a paragraph or heading."""
        return 3 * self.linked > 2 * len(self.text) and self.element.tag not in (
            "p",
            *HEADING_TAGS,
        )


@dataclass(frozen=True)
class Page:
    """A page's title, with its non-empty lines and block elements in document order. The first element is the root."""

    title: str
    lines: list[Line]
    elements: list[Element]

    @classmethod
    def parse(cls, html: str, has_block_class: Callable[[str], bool]) -> "Page":
        """Parse any string as HTML, tolerating malformed markup.

        Numeric character references that may exceed the ``int`` digit limit are replaced with U+FFFD.
        A ``span`` or ``ins`` between blocks is treated as a block if ``has_block_class`` accepts its class names.
        """
        parser = _LineParser(has_block_class)
        parser.feed(_OVERSIZED_CHARREF_PATTERN.sub("\ufffd", html))
        parser.close()
        return cls(
            " ".join("".join(parser.title).split()), parser.lines, parser.elements
        )


class _LineParser(HTMLParser):
    def __init__(self, has_block_class: Callable[[str], bool]) -> None:
        super().__init__(convert_charrefs=True)
        self._is_box = has_block_class
        self.title: list[str] = []
        self.lines: list[Line] = []
        self.elements = [Element("", None, 0, 0)]
        self._current = self.elements[0]
        self._open: Counter[str] = Counter()
        self._unseen: Element | None = None
        self._pieces: list[str] = []
        self._in_link = False
        self._linked = 0
        self._tags = 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        self._tags += 1
        attributes = {name: value or "" for name, value in attrs}
        skip_content = tag not in VOID_TAGS and (
            tag in NON_CONTENT_TAGS or bool(attributes) and _is_hidden(tag, attributes)
        )
        if (
            tag in INLINE_TAGS
            and not skip_content
            and self._unseen is None
            and not self._stands_alone(tag, attributes)
        ):
            self._in_link |= tag == "a" and "href" in attributes
            return
        if tag not in INLINE_TAGS and tag not in NON_CONTENT_TAGS:
            self._end_line()
            while self._current.tag == "p" or self._current.tag in IMPLIED_END_TAGS.get(
                tag, ()
            ):
                self._leave()
        if tag not in VOID_TAGS:
            self._enter(tag, attributes)
            if skip_content and self._unseen is None:
                self._unseen = self._current

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        self._in_link &= tag != "a"
        if self._open[tag]:
            while self._leave().tag != tag:
                pass

    def handle_data(self, data: str) -> None:
        if self._unseen is None:
            self._pieces.append(data)
            if self._in_link:
                self._linked += len(data.strip())
        elif self._unseen.tag == "title":
            self.title.append(data)

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![`` as the start of a comment, as browsers do. The base implementation may raise on it."""
        return self.parse_bogus_comment(i, report)

    def close(self) -> None:
        super().close()
        while self._current is not None:
            self._leave()

    def _stands_alone(self, tag: str, attributes: dict[str, str]) -> bool:
        may_be_block = (
            tag in ("ins", "span") and self._current.tag not in TEXT_BLOCK_TAGS
        )
        return (
            may_be_block
            and self._is_box(attributes.get("class", ""))
            and not any(map(str.strip, self._pieces))
        )

    def _enter(self, tag: str, attributes: dict[str, str]) -> None:
        classes, element_id, role = (
            attributes.get(name, "") for name in ("class", "id", "role")
        )
        kind = hash((self._current.kind, tag, classes))
        element = Element(
            tag,
            self._current,
            kind,
            len(self.lines),
            classes=classes,
            id=element_id,
            role=role,
        )
        element.article = (
            element if {tag, role} & {"article", "main"} else self._current.article
        )
        self.elements.append(element)
        self._open[tag] += 1
        self._current = element

    def _leave(self) -> Element:
        self._end_line()
        element = self._current
        element.end_line = len(self.lines)
        self._open[element.tag] -= 1
        self._current = element.parent
        if element is self._unseen:
            self._unseen = None
        return element

    def _end_line(self) -> None:
        if self._unseen is not None or not self._pieces:
            return
        if text := " ".join("".join(self._pieces).split()):
            self.lines.append(
                Line(text, min(self._linked, len(text)), self._tags, self._current)
            )
            self._tags = 0
        self._pieces, self._linked = [], 0


def _is_hidden(tag: str, attributes: dict[str, str]) -> bool:
    """Return whether an element is hidden. Page-level tags are exempt because a script is expected to show them."""
    is_marked_hidden = (
        "hidden" in attributes
        or _HIDDEN_STYLE_PATTERN.search(attributes.get("style", "")) is not None
    )
    return is_marked_hidden and tag not in PAGE_TAGS
