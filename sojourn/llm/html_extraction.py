"""Extract the main text of web pages using tag ratios (Weninger, Hsu and Han, "CETR", 2010).

Articles have long runs of text with little markup, while boilerplate has the opposite. Each line is scored
by its text-to-tag ratio. Gaussian smoothing is applied so that a short line among long ones counts as
dense. Two-means clustering then sets a per-page threshold between dense and sparse lines, and the article
is assembled from the runs of dense lines (see ``html_regions``).
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, length

from sojourn.llm.html_furniture import (
    find_boilerplate,
    has_article,
    find_misclassified_wrappers,
    names_furniture,
)
from sojourn.llm.html_layout import Layout
from sojourn.llm.html_lines import Element, Page
from sojourn.llm.html_regions import select_article_lines

# Standard deviation of the Gaussian smoothing kernel, in lines.
SMOOTHING = 1.0

# Multiplier applied to a line's tag count when a class name or id suggests boilerplate.
SUSPECT_PENALTY_FACTOR = 4


def extract_pages(pages: DataFrame, smoothing: float = SMOOTHING) -> DataFrame:
    """Return ``page_id``, ``url``, ``text`` (``extract_main_text`` of ``html``) and ``n_chars`` for each row.

    Rows are processed independently, so null ids, null URLs and duplicate rows pass through. Other columns are
    ignored regardless of name. Empty input returns no rows. No shuffle is required.
    """
    extracted = pages.select(
        "page_id", "url", extract_main_text("html", smoothing).alias("text")
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def extract_main_text(html: Column | str, smoothing: float = SMOOTHING) -> Column:
    """Extract a page's article as newline-separated blocks in document order, with whitespace normalized.

    Pages are read in full. Character references are decoded, and malformed markup is tolerated. If two candidate
    articles have equal weight, the first is selected. Returns '' for null input and pages without content.
    """

    @arrow_udf("string")
    def extract(pages: pa.Array) -> pa.Array:
        return pa.array(
            [extract_article_text(page.as_py() or "", smoothing) for page in pages],
            pa.string(),
        )

    return extract(html)


def extract_article_text(html: str, smoothing: float = SMOOTHING) -> str:
    """Extract the article from a single HTML string, as described in ``extract_main_text``."""
    page = Page.parse(html, names_furniture)
    boilerplate, suspect_elements = find_boilerplate(page)
    if not has_article(page, boilerplate):
        wrappers = find_misclassified_wrappers(
            page, boilerplate, _compute_line_weights(page, set(), set(), smoothing)
        )
        boilerplate, suspect_elements = find_boilerplate(page, wrappers)
    weights = _compute_line_weights(page, boilerplate, suspect_elements, smoothing)
    line_indices = (
        select_article_lines(Layout(page, weights, boilerplate, suspect_elements))
        if any(weights)
        else []
    )
    return "\n".join(page.lines[index].text for index in line_indices)


def dense_lines(ratios: np.ndarray, smoothing: float) -> np.ndarray:
    """Return a mask of the lines closer to the upper of two clusters of smoothed ratios.

    Ratios are log-scaled so that one huge paragraph doesn't make all others look sparse. The lower centroid
    is fixed at zero, so a page with only content is kept in full. Smoothing can only raise a line's score,
    so a single-paragraph article surrounded by menus stays dense.
    """
    radius = int(3 * smoothing)
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / smoothing) ** 2)
    log_ratios = np.log1p(ratios)
    smoothed = (
        np.convolve(log_ratios, kernel) / np.convolve(np.ones_like(log_ratios), kernel)
    )[radius:][: len(log_ratios)]

    upper_sums = np.cumsum(np.sort(smoothed)[::-1])
    upper_centroids = upper_sums / np.arange(1, len(log_ratios) + 1)
    threshold = upper_centroids[(upper_sums * upper_centroids).argmax()] / 2
    return (np.maximum(smoothed, log_ratios) >= threshold) & (ratios > 0)


def _compute_line_weights(
    page: Page,
    boilerplate: set[Element],
    suspect_elements: set[Element],
    smoothing: float,
) -> list[int]:
    """Return each line's non-link character count if ``dense_lines`` selects it, otherwise 0."""
    char_counts = [
        0 if line.element in boilerplate or line.is_link_list else line.prose
        for line in page.lines
    ]
    tag_counts = [
        max(line.tags, 1)
        * (SUSPECT_PENALTY_FACTOR if line.element in suspect_elements else 1)
        for line in page.lines
    ]
    return (
        np.where(
            dense_lines(np.divide(char_counts, tag_counts), smoothing), char_counts, 0
        ).tolist()
        if any(char_counts)
        else char_counts
    )
