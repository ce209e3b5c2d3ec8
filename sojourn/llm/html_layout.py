"""Locate a page's main content container and classify each line relative to it."""

from collections import Counter
from itertools import accumulate, pairwise

from sojourn.llm.html_lines import (
    HEADING_TAGS,
    PAGE_TAGS,
    TEXT_BLOCK_TAGS,
    Element,
    Page,
)

# Score multiplier for dense text inside an article element, applied again directly below the page's headline.
LANDMARK_WEIGHT = 8

# Maximum number of lines, such as a date or byline, between a headline and its body text.
LINES_UNDER_HEADLINE = 3

# Text outside a text block is treated as a label, such as a name or button, if it is shorter than this.
SENTENCE_CHARACTERS = 40

# A line of body text may have this many tags, or one tag per this many characters, whichever is greater.
PLAIN_TAGS = 8


class Layout:
    """Layout analysis of a page with at least one dense line.

    Attributes:
        weights: Character count of each dense line, or 0 for sparse lines.
        holders: Each line's container: its ``article``, or the nearest enclosing element that isn't a text block.
        headline: Line index of the page's headline, or None if there isn't one.
        home: The main container, whose own dense text scores highest. Ties go to the first.
        frame: Line range of the element known to contain only the article, or an empty range if there isn't one.
        parts: For each line, the outermost enclosing container that doesn't contain ``home``, falling back to
            the element whose body text includes the line.
    """

    def __init__(
        self,
        page: Page,
        weights: list[int],
        boilerplate: set[Element],
        suspects: set[Element],
    ):
        self.page = page
        self.lines = page.lines
        self.weights = weights
        self.furniture = boilerplate
        self.doubtful = suspects
        self._link_lists = list(
            accumulate((line.is_link_list for line in page.lines), initial=0)
        )
        self.holders, self.headline = self._holders(), self._headline()
        self.home = self._home()
        self._style = page.lines[
            max(self.home.lines, key=weights.__getitem__)
        ].element.kind
        self.frame, self.parts = self._frame(), self._parts()

    def has_headline(self, lines: range) -> bool:
        """Return whether ``lines`` includes the headline."""
        return self.headline is not None and self.headline in lines

    def has_links(self, lines: range) -> bool:
        """Return whether ``lines`` includes a link list."""
        return self._link_lists[lines.stop] > self._link_lists[lines.start]

    def is_prose(self, index: int) -> bool:
        """Return whether a line is dense and is neither a heading nor a label."""
        return (
            self.weights[index] > 0
            and self.lines[index].element.tag not in HEADING_TAGS
            and not self.is_label(index)
        )

    def is_label(self, index: int) -> bool:
        """Return whether a line is short text whose element isn't a text block, table cell or caption.

        Lines directly in the main container, or with the same ``kind`` as its longest dense line, are exempt.
        """
        line = self.lines[index]
        is_bare_text = (
            line.element.tag not in TEXT_BLOCK_TAGS
            and line.element.tag not in ("caption", "td", "th")
        )
        has_different_style = (
            line.element is not self.home and line.element.kind != self._style
        )
        return (
            is_bare_text
            and has_different_style
            and len(line.text) < SENTENCE_CHARACTERS
        )

    def is_marked_up(self, index: int) -> bool:
        """Return whether a line exceeds the tag limit for body text."""
        return self.lines[index].tags > max(
            PLAIN_TAGS, len(self.lines[index].text) / PLAIN_TAGS
        )

    def is_break(self, index: int) -> bool:
        """Return whether a line is sparse because of links or markup, rather than length alone."""
        line = self.lines[index]
        if (
            self.weights[index]
            or line.element in self.furniture
            or line.element.tag in ("pre", *HEADING_TAGS)
        ):
            return False
        return line.linked > 0 or self.is_marked_up(index)

    def is_plain(self, index: int) -> bool:
        """Return whether a line is body text, regardless of length."""
        return not self.is_label(index) and not self.is_break(index)

    def _holders(self) -> list[Element]:
        root, *descendants = self.page.elements
        containers = {root: root}
        for element in descendants:
            parent_container = containers[element.parent]
            containers[element] = (
                parent_container
                if element.tag in TEXT_BLOCK_TAGS or parent_container.tag == "article"
                else element
            )
        return [containers[line.element] for line in self.lines]

    def _headline(self) -> int | None:
        """Return the line index of the longest heading found in the title, or of the ``h1`` above the most text.

        A heading directly followed by a menu is treated as the site name and skipped.
        """
        title = self.page.title
        headings = [
            index
            for index, (line, next_line) in enumerate(pairwise(self.lines))
            if line.element not in self.furniture and not next_line.is_link_list
            if line.element.tag == "h1" or line.text in title
            if line.element.tag in HEADING_TAGS or 2 * len(line.text) >= len(title)
        ]
        scores = {
            index: (len(text) * (text in title), sum(self.weights[index:end]))
            for index, end in pairwise([*headings, None])
            for text in [self.lines[index].text]
        }
        return max(scores, key=scores.get, default=None)

    def _home(self) -> Element:
        containers = self.holders
        weights = self.weights
        headline = self.headline
        scores = Counter()
        for container, weight in zip(containers, weights):
            scores[container] += weight * (LANDMARK_WEIGHT if container.article else 1)
        if headline is not None:
            following_lines = range(
                headline + 1, min(headline + LINES_UNDER_HEADLINE + 2, len(weights))
            )
            has_own_text = (
                containers[headline] is containers[headline + 1]
                and scores[containers[headline]] > weights[headline]
            )
            lead_container = containers[
                (
                    headline
                    if has_own_text
                    else next((i for i in following_lines if weights[i]), headline + 1)
                )
            ]
            scores[lead_container] *= LANDMARK_WEIGHT
        return max(scores, key=scores.get)

    def _frame(self) -> range:
        """Return the line range of the article's wrapper, or an empty range if there isn't one.

        This is an ``article`` or ``main`` element, or a wrapper that starts with the headline or adds no link
        lists to the main container.
        """

        def is_page_wrapper(element: Element) -> bool:
            first_line = self.lines[element.first_line]
            return (
                element.tag in PAGE_TAGS
                or first_line.is_link_list
                or first_line.element in self.furniture
            )

        wrapper = self.home
        while (
            not wrapper.is_article
            and wrapper.parent
            and not self.has_headline(wrapper.lines)
        ):
            wrapper = wrapper.parent
        if (
            wrapper.is_article
            or self.has_headline(wrapper.lines[:LINES_UNDER_HEADLINE])
            and not is_page_wrapper(wrapper)
        ):
            return wrapper.lines
        if is_page_wrapper(self.home):
            return range(0)

        inner = self.home
        while not is_page_wrapper(outer := inner.parent) and outer.tag != "tr":
            added_ranges = range(outer.first_line, inner.first_line), range(
                inner.end_line, outer.end_line
            )
            if any(map(self.has_links, added_ranges)):
                break
            inner = outer
        return inner.lines

    def _parts(self) -> list[Element]:
        ancestors, parts = set(self.home.outwards()), {}
        for element in self.page.elements:
            is_container = (
                element.parent in ancestors
                and element.tag not in TEXT_BLOCK_TAGS
                and element.tag != "table"
            )
            parts[element] = (
                element
                if element in ancestors or is_container
                else parts[element.parent]
            )
        return [parts[line.element] for line in self.lines]
