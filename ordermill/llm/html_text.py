"""Main text extraction from web pages using tag ratios (Weninger, Hsu and Han, "CETR", 2010).

A line's density is its text-to-tag ratio, weighted by markup hints. Densities are smoothed with a Gaussian kernel, and
a threshold found by clustering separates dense lines from sparse ones. Each dense line selects its surrounding region,
which retains the headings, table cells and short paragraphs that thresholding alone would drop.
"""

from collections import defaultdict
from dataclasses import dataclass, field
from statistics import fmean

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import make_valid_utf8

from ordermill.llm.arrays import make_text_udf
from ordermill.llm.html_hints import DOUBTFUL_NAME, Hints
from ordermill.llm.html_lines import PROSE_TAGS, Element, PageLines

SMOOTHING_LINES = 1.0
# An ambiguous group within a region is kept if its mean smoothed density reaches this fraction of the threshold.
HYSTERESIS = 0.2
# Lower bound on the threshold when markup hints mark all of a page's text as likely boilerplate.
MIN_SHIFTED_DENSITY = 0.5


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add a `text` column with the `main_text` of the full `html`, without truncating or shuffling.

    A page that is null, empty or has no article yields an empty string. Malformed markup is parsed much as a browser
    would parse it. The result depends only on `html`, so duplicate pages yield identical text.
    """

    def extract(htmls: pa.Array) -> pa.Array:
        return pa.array(
            [main_text(html or "") for html in htmls.to_pylist()], pa.string()
        )

    return pages.withColumn(
        "text", make_text_udf(extract, "string")(make_valid_utf8("html"))
    )


def main_text(html: str) -> str:
    """Return a page's article blocks joined by spaces, with character references decoded and whitespace collapsed."""
    page = PageLines(html)
    own_chars = np.array([line.own_chars for line in page.lines])
    if not own_chars.any():
        return ""
    hints = Hints(page)
    # The square root keeps one very long paragraph from raising the threshold above all ordinary paragraphs.
    ratios = np.sqrt(own_chars / np.maximum([line.tags for line in page.lines], 1))
    densities = smoothed(ratios * hints.shifts, _group_adjacent_lines(page))
    threshold = cluster_threshold(densities[own_chars > 0])
    if np.array(hints.shifts)[own_chars > 0].max() < DOUBTFUL_NAME:
        threshold = max(threshold, MIN_SHIFTED_DENSITY)

    densities_by_group = defaultdict(list)
    for line, density in zip(page.lines, densities.tolist()):
        densities_by_group[hints.doubt_of[line.block]].append(density)
    sparse_groups = {
        key
        for key, values in densities_by_group.items()
        if key and fmean(values) < HYSTERESIS * threshold
    }
    selected = (
        page.lines[number]
        for number in _select_content_lines(
            page, hints, np.flatnonzero(densities >= threshold).tolist()
        )
    )
    return " ".join(
        line.text
        for line in selected
        if hints.doubt_of[line.block] not in sparse_groups
    )


def smoothed(
    ratios: np.ndarray,
    segment_ids: np.ndarray | int = 0,
    sigma: float = SMOOTHING_LINES,
) -> np.ndarray:
    """Apply Gaussian smoothing to the ratios within each segment, so that neighbouring lines get similar densities.

    `segment_ids` must be in ascending order. Segments are zero-padded, which lowers the density of an isolated line.
    """
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    positions = np.arange(len(ratios)) + radius * segment_ids
    return np.convolve(np.bincount(positions, ratios), kernel / kernel.sum())[
        positions + radius
    ]


def cluster_threshold(ratios: np.ndarray) -> float:
    """Return the boundary of the optimal 2-means clustering of positive ratios, with the lower centroid fixed at 0."""
    sums = np.sort(ratios)[::-1].cumsum()
    counts = np.arange(1, len(ratios) + 1)
    return (sums / counts)[np.argmax(sums**2 / counts)] / 2


def _group_adjacent_lines(page: PageLines) -> np.ndarray:
    """Assign a segment id to each run of adjacent lines in one container or in similar single-line containers."""
    containers = [line.block.container for line in page.lines]
    keys = [e.kind if e.line_count == 1 and not e.is_article else e for e in containers]
    return np.cumsum([key != prev_key for prev_key, key in zip([keys[0], *keys], keys)])


def _select_content_lines(
    page: PageLines, hints: Hints, dense_lines: list[int]
) -> list[int]:
    """Return the line indices selected by dense lines, in order. Boilerplate is kept only via its own dense lines."""
    enclosing: dict[Element | None, Element] = {None: page.elements[0]}
    for element in page.elements:
        # Treat a single-line container as a paragraph of its enclosing container, unless it is an article or `main`.
        is_paragraph = (
            element.line_count == 1 and not element.is_article and element.tag != "main"
        )
        is_container = (
            element.container is element or element.is_article
        ) and not is_paragraph
        enclosing[element] = element if is_container else enclosing[element.parent]
    regions = defaultdict(_Region)
    for number in dense_lines:
        block = page.lines[number].block
        regions[hints.zone_of[block]].add(
            number, block, enclosing[block], block in hints.inside
        )

    def is_selected(number: int, block: Element) -> bool:
        region = regions.get(hints.zone_of[block])
        is_declared = block in hints.inside
        if region is None or region.holds(number, block, is_declared):
            return region is not None
        is_lead = (
            hints.title is not None
            and hints.title <= number < region.first
            and block.tag in PROSE_TAGS
        )
        return is_lead and not hints.declared

    return [
        number
        for number, line in enumerate(page.lines)
        if is_selected(number, line.block)
    ]


@dataclass
class _Region:
    """The lines selected by a set of dense lines: those between them and those sharing a container with one of them."""

    first: int | None = None
    last: int | None = None
    boxes: set[Element] = field(default_factory=set)
    kinds: set[tuple] = field(default_factory=set)
    is_declared: bool = False

    def add(
        self, number: int, block: Element, enclosing: Element, is_declared: bool
    ) -> None:
        self.first, self.last = number if self.first is None else self.first, number
        self.boxes |= {enclosing, block.container, block.article or enclosing}
        self.kinds |= {
            e.kind
            for e in (enclosing, block.container)
            if e.classes or e.tag == "section"
        }
        self.is_declared |= is_declared

    def holds(self, number: int, block: Element, is_declared: bool) -> bool:
        """Return whether a line is in the region.

        A line matches by position, container (or a similar sibling), article, or declared content. The last of these
        excludes text placed directly in a `div`.
        """
        return (
            self.first <= number <= self.last
            or not self.boxes.isdisjoint((block.container, block.article))
            or block.container.kind in self.kinds
            or (self.is_declared and is_declared and block.tag != "div")
        )
