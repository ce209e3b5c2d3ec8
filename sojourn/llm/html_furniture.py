"""Detect boilerplate elements from a page's HTML markup.

Semantic tags and ARIA roles such as ``nav`` are strong signals. Class names and ids are weaker: ``side-effects`` and
``related-work`` share keywords with ``side-bar`` and ``related-posts``. A name therefore excludes an element only
if it is unambiguous and the element isn't the page's main content. Otherwise the element is only marked as suspect.

Some sites wrap the article itself in a ``form`` or a ``widget``. When the markup signals would leave a page with
no article, text density overrides them for the elements enclosing the densest text.
"""

import re
from collections import defaultdict
from collections.abc import Container, Iterable
from enum import IntEnum
from itertools import accumulate, pairwise
from string import digits

from sojourn.llm.html_lines import (
    HEADING_TAGS,
    PAGE_TAGS,
    PARAGRAPH_CHARACTERS,
    TEXT_BLOCK_TAGS,
    Element,
    Page,
)

# Tags and ARIA roles that indicate boilerplate.
BOILERPLATE_TAGS = {"aside", "dialog", "footer", "form", "header", "menu", "nav"}
BOILERPLATE_ROLES = {
    *(
        "alert",
        "alertdialog",
        "banner",
        "complementary",
        "contentinfo",
        "dialog",
        "menu",
        "navigation",
        "search",
    ),
}

# Keywords in class names and ids that indicate user comments, other boilerplate, and layout or position.
COMMENT_WORDS = {"comment", "commentlist", "comments", "disqus", "replies", "reply"}
BOILERPLATE_WORDS = COMMENT_WORDS | {
    *(
        "ad",
        "ads",
        "advert",
        "advertisement",
        "adverts",
        "aside",
        "banner",
        "breadcrumb",
        "breadcrumbs",
    ),
    *(
        "consent",
        "cookie",
        "cookies",
        "copyright",
        "foot",
        "footer",
        "gdpr",
        "header",
        "login",
        "masthead",
    ),
    *(
        "menu",
        "modal",
        "nav",
        "navbar",
        "navigation",
        "newsletter",
        "notice",
        "pagination",
        "popup",
        "promo",
    ),
    *(
        "related",
        "share",
        "sharing",
        "side",
        "sidebar",
        "signup",
        "social",
        "sponsor",
        "sponsored",
        "subscribe",
    ),
    *("toolbar", "topbar", "widget"),
}
LAYOUT_WORDS = {
    *(
        "area",
        "article",
        "articles",
        "bar",
        "block",
        "body",
        "bottom",
        "box",
        "buttons",
        "col",
        "column",
    ),
    *(
        "container",
        "content",
        "cta",
        "form",
        "global",
        "icons",
        "inline",
        "inner",
        "item",
        "items",
        "js",
        "left",
    ),
    *(
        "links",
        "list",
        "main",
        "mobile",
        "outer",
        "page",
        "panel",
        "post",
        "posts",
        "primary",
        "right",
    ),
    *(
        "secondary",
        "section",
        "site",
        "slot",
        "sticky",
        "stories",
        "text",
        "thread",
        "top",
        "unit",
        "wrap",
    ),
    "wrapper",
}

# Keywords showing that a name describes an element's features or topic rather than its purpose.
MODIFIER_WORDS = {"category", "has", "no", "tag", "topic", "with", "without"}

_NAME_TOKEN_PATTERN = re.compile(r"[A-Z]?[a-z0-9]+|[A-Z]+(?![a-z])")


class _BoilerplateEvidence(IntEnum):
    NONE, DOUBT, NAME, COMMENTS = range(4)


def find_boilerplate(
    page: Page, wrappers: Container[Element] = ()
) -> tuple[set[Element], set[Element]]:
    """Return the boilerplate elements and the suspected boilerplate elements, including their descendants.

    The given ``wrappers`` are exempt, as is any wrapper containing a headline and most of the text, or a heading
    and all of the text. Headings and long paragraphs in an article or section header are preserved.
    """
    headlines = _LinePrefixSums(line.element.tag == "h1" for line in page.lines)
    headings = _LinePrefixSums(line.element.tag in HEADING_TAGS for line in page.lines)
    link_lists = _LinePrefixSums(line.is_link_list for line in page.lines)
    prose = _LinePrefixSums(line.prose for line in page.lines)
    paragraphs = _LinePrefixSums(
        line.prose * (line.element.tag == "p") for line in page.lines
    )

    def is_wrapper(element: Element) -> bool:
        is_titled_content = headlines.share(element) and (
            element.is_article or prose.share(element) > 0.5
        )
        return element.tag != "header" and bool(
            is_titled_content or headings.share(element) and prose.share(element) == 1
        )

    def is_main_content(element: Element) -> bool:
        has_most_paragraph_text = (
            paragraphs.share(element) > 0.5
            if element.lines[1:]
            else paragraphs.share(element) == 1
        )
        return has_most_paragraph_text and prose.share(element) > 0.25

    def is_heading_or_lead(element: Element) -> bool:
        is_lead = element.tag == "p" and any(
            page.lines[i].prose >= PARAGRAPH_CHARACTERS for i in element.lines
        )
        return is_lead or element.tag in HEADING_TAGS

    def is_content_header(element: Element) -> bool:
        parent = element.parent
        is_header = (
            element.tag == "header"
            or headlines.share(element)
            or "header" in _words(element.classes)
        )
        return bool(
            is_header
            and (
                parent.article
                or parent.tag not in PAGE_TAGS
                and not link_lists.share(parent)
            )
        )

    boilerplate = set()
    suspects = set()
    content_header_elements = set()
    for element in page.elements:
        parent, evidence = element.parent, _classify_element(page, element)
        is_flagged = (
            _has_boilerplate_markup(element) or evidence
        ) and element not in wrappers
        if parent in boilerplate:
            boilerplate.add(element)
            if parent in content_header_elements and not is_flagged:
                content_header_elements.add(element)
        elif (
            is_flagged
            and element.tag not in (*PAGE_TAGS, "main", *HEADING_TAGS)
            and not is_wrapper(element)
        ):
            if is_main_content(element) and evidence != _BoilerplateEvidence.COMMENTS:
                evidence = (
                    _BoilerplateEvidence.DOUBT
                    if evidence == _BoilerplateEvidence.NAME
                    else _BoilerplateEvidence.NONE
                )
            if (
                _has_boilerplate_markup(element)
                or evidence > _BoilerplateEvidence.DOUBT
            ):
                boilerplate.add(element)
                if is_content_header(element):
                    content_header_elements.add(element)
            elif evidence and not (element.is_article or headlines.share(element)):
                suspects.add(element)
        if parent in suspects:
            suspects.add(element)
    return (
        boilerplate - set(filter(is_heading_or_lead, content_header_elements)),
        suspects,
    )


def has_article(page: Page, boilerplate: set[Element]) -> bool:
    """Return whether any text outside ``boilerplate`` is in an article element or directly below a heading."""
    return any(
        line.element.article
        or previous
        and previous.element.tag in HEADING_TAGS
        and previous.element not in boilerplate
        for previous, line in pairwise([None, *page.lines])
        if line.element not in boilerplate
        and line.element.tag not in HEADING_TAGS
        and not line.is_link_list
    )


def names_furniture(classes: str) -> bool:
    """Return whether any class name unambiguously indicates boilerplate other than user comments."""
    return any(
        _classify_name(name) == _BoilerplateEvidence.NAME for name in classes.split()
    )


def find_misclassified_wrappers(
    page: Page, boilerplate: set[Element], weights: list[int]
) -> set[Element]:
    """Return the wrappers of the highest-weight dense text if it is article-length and the retained text is not.

    Containers are grouped by ``kind``. A group needs multiple lines or its own heading, and must be inside the
    page's article element if there is one. User comments and boilerplate identified by tag or role (except forms)
    don't qualify, unless a missing end tag leaves the article nested inside them.

    Args:
        weights: Character count of each dense line, or 0 for sparse lines, ignoring boilerplate signals.
    """
    excluded = set()
    dense_lines_by_kind = defaultdict(list)
    for element in page.elements:
        is_misnested_article = (
            element.tag == "main"
            or element.is_article
            and element.parent.tag == "header"
        )
        is_definite_boilerplate = (
            _has_boilerplate_markup(element)
            and element.tag != "form"
            or _classify_element(page, element) == _BoilerplateEvidence.COMMENTS
        )
        if (
            is_definite_boilerplate
            or element.parent in excluded
            and not is_misnested_article
        ):
            excluded.add(element)
    has_landmark = any(
        element.is_article and element not in boilerplate for element in page.elements
    )
    for index, line in enumerate(page.lines):
        if (
            weights[index]
            and line.element not in excluded
            and (line.element.article or not has_landmark)
        ):
            dense_lines_by_kind[
                (
                    line.element.parent
                    if line.element.tag in TEXT_BLOCK_TAGS
                    else line.element
                ).kind
            ].append(index)

    headings = {
        i
        for i, line in enumerate(page.lines)
        if line.element.tag in HEADING_TAGS and line.element in boilerplate
    }
    weight_by_kind = {
        kind: sum(weights[i] for i in indices)
        for kind, indices in dense_lines_by_kind.items()
        if indices[1:] or indices[0] - 1 in headings
    }
    retained_weight = sum(
        weight
        for line, weight in zip(page.lines, weights)
        if line.element not in boilerplate
    )
    if (
        not max(weight_by_kind.values(), default=0)
        >= PARAGRAPH_CHARACTERS
        > retained_weight
    ):
        return set()
    best_lines = set(dense_lines_by_kind[max(weight_by_kind, key=weight_by_kind.get)])
    best_line_counts = _LinePrefixSums(
        index in best_lines for index in range(len(page.lines))
    )
    containers = (
        element
        for element in page.elements
        if element.tag == "header" or element.tag not in TEXT_BLOCK_TAGS
    )
    return set(filter(best_line_counts.share, containers))


class _LinePrefixSums:
    """Prefix sums of a per-line value, for aggregating over any element's line range."""

    def __init__(self, line_values: Iterable[int]):
        self._sums = list(accumulate(line_values, initial=0))

    def share(self, element: Element) -> float:
        """Return the fraction of the page total that falls inside ``element``."""
        return (self._sums[element.end_line] - self._sums[element.first_line]) / (
            self._sums[-1] or 1
        )


def _has_boilerplate_markup(element: Element) -> bool:
    return element.tag in BOILERPLATE_TAGS or element.role in BOILERPLATE_ROLES


def _classify_element(page: Page, element: Element) -> _BoilerplateEvidence:
    """Return the strongest boilerplate evidence from an element's class names and id.

    An id matching the element's heading only identifies a topic, so it is ignored unless it denotes comments.
    """
    names = element.classes.split()
    if element.id and element.lines:
        first_line = page.lines[element.first_line]
        id_words = _words(element.id)
        is_topic = (
            first_line.element.tag in HEADING_TAGS
            and _words(first_line.text) == id_words
            and not set(id_words) <= COMMENT_WORDS
        )
        names += [] if is_topic else [element.id]
    return max(map(_classify_name, names), default=_BoilerplateEvidence.NONE)


def _classify_name(name: str) -> _BoilerplateEvidence:
    """Return the boilerplate evidence for a single class name or id.

    ``ad2``, ``cookieNotice`` and ``user-comments`` indicate boilerplate; ``c4ad91`` and ``has-sidebar`` do not.
    """
    words = [word for word in _words(name) if word not in LAYOUT_WORDS]
    if BOILERPLATE_WORDS.isdisjoint(words) or not MODIFIER_WORDS.isdisjoint(words):
        return _BoilerplateEvidence.NONE
    if words[-1] in COMMENT_WORDS:
        return _BoilerplateEvidence.COMMENTS
    return (
        _BoilerplateEvidence.NAME
        if BOILERPLATE_WORDS.issuperset(words)
        else _BoilerplateEvidence.DOUBT
    )


def _words(name: str) -> list[str]:
    return [
        stem
        for word in _NAME_TOKEN_PATTERN.findall(name)
        if (stem := word.lower().rstrip(digits))
    ]
