"""Assemble an article from the dense lines of a page.

A *region* is a run of consecutive dense lines within one part of the page. Extraction starts from the highest-weight
region, the *core*, and expands to other regions of the article. Sparse lines, such as headings, captions and short
paragraphs, are included only with their surrounding regions. Embedded boilerplate without prose is then removed.
"""

from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from itertools import groupby, pairwise, takewhile

from sojourn.llm.html_layout import LINES_UNDER_HEADLINE, Layout
from sojourn.llm.html_lines import (
    HEADING_TAGS,
    PARAGRAPH_CHARACTERS,
    TEXT_BLOCK_TAGS,
    Element,
)


@dataclass(frozen=True)
class _Region:
    """Consecutive dense ``lines`` within one ``part``, weighted by their total character count."""

    part: Element
    lines: range
    weight: int


def select_article_lines(layout: Layout) -> list[int]:
    """Return the indices of the article's lines in document order."""
    main_container = layout.home
    boilerplate = layout.furniture | _find_embedded_boilerplate(layout)

    @cache
    def is_mostly_text(element: Element) -> bool:
        wraps_main_container = (
            element.first_line <= main_container.first_line
            and main_container.end_line <= element.end_line
        )
        return (
            not wraps_main_container
            and sum(
                layout.lines[i].prose - layout.lines[i].linked for i in element.lines
            )
            >= 0
        )

    def should_keep(index: int) -> bool:
        """Return whether a line is neither boilerplate nor navigation.

        A link list counts as navigation unless it is an item in a list or table row that is mostly text.
        """
        line = layout.lines[index]
        is_item = line.element.tag in ("dd", "dt", "li", "td", "th")
        is_navigation = line.is_link_list and not (
            is_item and is_mostly_text(line.element.parent)
        )
        return line.element not in boilerplate and not is_navigation

    return list(
        filter(
            should_keep,
            sorted(_include_sparse_lines(layout, _expand_core_region(layout))),
        )
    )


def _find_regions(layout: Layout) -> list[_Region]:
    runs = groupby(
        range(len(layout.lines)),
        lambda index: (layout.parts[index], layout.weights[index] > 0),
    )
    dense_runs = [(part, list(run)) for (part, is_dense), run in runs if is_dense]
    return [
        _Region(
            part,
            range(indices[0], indices[-1] + 1),
            sum(layout.weights[i] for i in indices),
        )
        for part, indices in dense_runs
    ]


def _expand_core_region(layout: Layout) -> list[_Region]:
    """Return the core region and the article regions found by scanning forward and backward from it."""
    regions = _find_regions(layout)
    core = max(
        regions,
        key=lambda candidate: (
            candidate.lines.start in layout.home.lines,
            candidate.weight,
        ),
    )
    selected = [core]
    selected_weight = core.weight
    core_index = regions.index(core)
    for scan_order in (regions[core_index:], regions[core_index::-1]):
        is_separated = False
        for previous, region in pairwise(scan_order):
            gap = range(
                min(previous.lines.stop, region.lines.stop),
                max(previous.lines.start, region.lines.start),
            )
            is_separated = is_separated or any(map(layout.is_break, gap))
            if _is_article_region(
                layout,
                region,
                is_separated,
                selected_weight,
                is_above=region.lines.start < core.lines.start,
            ):
                selected.append(region)
                selected_weight = selected_weight + region.weight
                is_separated = False
    return selected


def _is_article_region(
    layout: Layout,
    region: _Region,
    is_separated: bool,
    selected_weight: int,
    is_above: bool,
) -> bool:
    """Return whether a region has prose that is inside ``layout.frame`` or appears to continue the article."""
    main_container = layout.home
    part = region.part
    first_prose = next(filter(layout.is_prose, region.lines), None)
    if first_prose is None or first_prose in layout.frame:
        return first_prose is not None
    if layout.has_headline(range(first_prose + 1, main_container.end_line)):
        return False
    if _continues_article_container(layout, layout.holders[first_prose]):
        return True

    in_text_block = layout.lines[first_prose].element.tag in TEXT_BLOCK_TAGS
    weight = sum(
        layout.weights[index]
        for index in region.lines
        if not layout.is_marked_up(index)
    )
    is_substantial = (
        weight >= PARAGRAPH_CHARACTERS or in_text_block and weight > selected_weight
    )
    if part is main_container:
        return not is_separated or is_substantial
    follows_label = first_prose - 1 in part.lines and layout.is_label(first_prose - 1)
    if (
        is_separated
        or follows_label
        or part in layout.doubtful
        and part.tag != "section"
    ):
        return False

    is_lead = in_text_block and is_above and layout.has_headline(range(first_prose))
    if main_container.tag == "article":
        return is_lead
    is_titled = layout.lines[
        part.first_line
    ].element.tag in HEADING_TAGS and not layout.has_headline(layout.frame)
    is_section = (
        is_titled
        or part.tag == "section"
        or main_container.article is not None
        and part.article is main_container.article
    )
    return (
        is_substantial
        or is_lead
        or in_text_block
        and is_section
        and not layout.has_links(part.lines)
    )


def _continues_article_container(layout: Layout, container: Element) -> bool:
    """Return whether ``container`` continues an article split across containers of the same ``kind``."""
    main_container = layout.home
    if main_container.tag == "article":
        may_be_split = layout.has_headline(
            range(main_container.parent.first_line, main_container.first_line)
        )
    else:
        may_be_split = (
            bool(main_container.classes)
            or main_container.tag == "section"
            or len(main_container.lines) == 1
        )
    return (
        may_be_split
        and container is not main_container
        and container.kind == main_container.kind
        and not layout.has_links(container.lines)
    )


def _include_sparse_lines(layout: Layout, regions: list[_Region]) -> set[int]:
    """Return the line indices of ``regions``, plus related sparse lines in their containers, between and around them."""

    def is_in_main_container(index: int) -> bool:
        return layout.parts[index] is layout.home

    def is_body_text(index: int) -> bool:
        return (
            is_in_main_container(index)
            or layout.lines[index].element.tag in TEXT_BLOCK_TAGS
            or layout.is_plain(index)
        )

    containers = {
        region.part
        for region in regions
        if layout.home.first_line not in region.part.lines
    }
    span = range(
        min(region.lines.start for region in regions),
        max(region.lines.stop for region in regions),
    )
    selected = {index for block in (*regions, *containers) for index in block.lines}
    selected.update(
        index for index in span if index in layout.frame or index in layout.home.lines
    )
    selected.update(filter(is_body_text, layout.frame))
    for outer_indices in (
        reversed(range(span.start)),
        range(span.stop, len(layout.lines)),
    ):
        selected.update(
            takewhile(
                lambda index: is_in_main_container(index) and layout.is_plain(index),
                outer_indices,
            )
        )
    if layout.has_headline(
        range(min(selected) - LINES_UNDER_HEADLINE - 1, min(selected))
    ):
        selected.add(layout.headline)
    return selected


def _find_embedded_boilerplate(layout: Layout) -> set[Element]:
    """Return the boilerplate containers embedded in an article, including their descendants.

    Besides trailing boilerplate, these are containers that have no prose and are suspect or contain link lists.
    """
    prose_elements = {layout.home}
    link_elements = set()
    boilerplate = _find_trailing_boilerplate(layout)
    for index, line in enumerate(layout.lines):
        is_prose_candidate = (
            line.element.tag in TEXT_BLOCK_TAGS or line.element not in layout.doubtful
        )
        if (
            is_prose_candidate
            and layout.is_prose(index)
            and line.element not in boilerplate
            or index == layout.headline
        ):
            prose_elements.add(line.element)
        if line.is_link_list and line.element not in layout.furniture:
            link_elements.add(line.element)
    for element in reversed(layout.page.elements):
        for element_set in (prose_elements, link_elements):
            if element in element_set:
                element_set.add(element.parent)

    # A name shared with the article's own containers isn't evidence of boilerplate.
    article_kinds = {element.kind for element in layout.home.outwards()}
    for element in layout.page.elements:
        is_outermost = element.parent not in layout.doubtful
        has_suspect_name = (
            element in layout.doubtful
            and is_outermost
            and element.kind not in article_kinds
        )
        is_suspect = (
            has_suspect_name
            or element in link_elements
            and element.tag in ("div", "section")
        )
        if (
            element.parent in boilerplate
            or is_suspect
            and element not in prose_elements
        ):
            boilerplate.add(element)
    return boilerplate


def _find_trailing_boilerplate(layout: Layout) -> set[Element]:
    """Return the comments and teasers at the end of ``layout.frame``, including their descendants.

    These are detected as sibling containers of the same ``kind`` that each start with a link list.
    """
    main_container = layout.home
    sibling_groups = defaultdict(list)
    boilerplate = set()
    for element in layout.page.elements:
        is_candidate = (
            element.tag in ("article", "div", "li")
            and len(element.lines) > 1
            and element.kind != main_container.kind
        )
        if (
            is_candidate
            and element.first_line > main_container.first_line
            and layout.lines[element.first_line].is_link_list
        ):
            sibling_groups[element.parent, element.kind].append(element)
    prose_indices = list(filter(layout.is_prose, layout.frame))
    for siblings in sibling_groups.values():
        if (
            len(siblings) > 1
            and prose_indices
            and prose_indices[0] < siblings[0].first_line
            and prose_indices[-1] < siblings[-1].end_line
        ):
            boilerplate.update(siblings)
    for element in layout.page.elements:
        if element.parent in boilerplate:
            boilerplate.add(element)
    return boilerplate
