"""Extract the main text of web pages using line-block text density.

Stripping the markup produces one line per text block, with blank lines at layout boundaries. Text lengths are summed
over a sliding window of lines. The sum rises where body text begins and drops to zero where it ends, and the lines
in between form a candidate region. The longest candidate is selected as the article, with a boost for regions under
a headline and for text inside an article or main element.
"""

from __future__ import annotations

import re
from collections.abc import Collection, Iterator, Sequence
from itertools import accumulate, groupby, pairwise

import pyarrow as pa
from pyspark.sql import DataFrame

from basketry.llm.corpus import add_text_columns, sanitize_text
from basketry.llm.html_lines import Element, Line, extract_text_lines

# Prefer text under the headline even if another region, such as reader comments, is up to this many times longer.
_HEADLINE_BOOST = 8
# Text marked up as content gets only a small boost, because teasers and comments also use article elements.
_MARKED_CONTENT_BOOST = 1.5
_COPYRIGHT_RE = re.compile(r"©|(?:copyright|\(c\))\W+(?:c\) )?[0-9]{4}", re.IGNORECASE)


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    window_lines: int = 3,
    min_peak_chars: int = 100,
) -> DataFrame:
    """Add each page's article as a ``text`` column, replacing any existing column of that name.

    Character references are decoded, whitespace within a block is collapsed, and blocks are separated by a blank
    line. If no window reaches ``min_peak_chars``, the page's own peak is used as the threshold. Rows are processed
    independently and in full, however long or malformed. HTML that is null, empty or has no article yields "".
    """
    if window_lines < 1:
        raise ValueError("window_lines must be at least 1")

    def extract_batch(html: pa.Array) -> list:
        return [
            [
                extract_article(page, window_lines, min_peak_chars)
                for page in html.to_pylist()
            ]
        ]

    return add_text_columns(
        pages, extract_batch, "text string", sanitize_text(html_column)
    )


def extract_article(page: str, window_lines: int = 3, min_peak_chars: int = 100) -> str:
    """Extract the article text from a single HTML page."""
    candidates = list(
        _find_dense_regions(
            _pad_layout_boundaries(extract_text_lines(page), window_lines), window_lines
        )
    )
    if not candidates:
        return ""
    peaks, regions = zip(*candidates, strict=True)
    threshold = min(min_peak_chars, max(peaks))
    headlines = _map_regions_to_headlines(regions)
    scores = {
        idx: sum(map(_line_weight, region))
        * (_HEADLINE_BOOST if idx in headlines else 1)
        for idx, region in enumerate(regions)
        if peaks[idx] >= threshold or idx in headlines
    }
    main_idx = max(scores, key=scores.get)
    selected = _select_article_regions(
        regions, scores.keys(), main_idx, headlines.get(main_idx, main_idx)
    )
    return "\n\n".join(
        line.text
        for line in _trim_article([line for idx in selected for line in regions[idx]])
    )


def _effective_length(line: Line | None) -> int:
    return (
        0
        if line is None or (line.is_links and line.element.tag != "h1")
        else len(line.text)
    )


def _line_weight(line: Line) -> float:
    return _effective_length(line) * (
        1 if line.element.content is None else _MARKED_CONTENT_BOOST
    )


def _pad_layout_boundaries(lines: list[Line], window_lines: int) -> list[Line | None]:
    """Insert ``window_lines`` blank lines at each layout boundary and at both ends.

    A headline directly above marked-up content is separated from the preceding lines.
    """
    headlines = {
        line.element
        for line, next_line in pairwise(lines)
        if line.element.tag == "h1"
        and next_line.element.content not in (None, line.element.content)
    }
    padded: list[Line | None] = [None] * window_lines
    for _, group in groupby(
        lines,
        lambda line: (
            line.element if line.element in headlines else line.element.container
        ),
    ):
        padded += [*group, *[None] * window_lines]
    return padded


def _find_dense_regions(
    lines: list[Line | None], window_lines: int
) -> Iterator[tuple[int, list[Line]]]:
    """Yield the peak window sum and the lines for each run of non-empty windows."""
    prefix_sums = list(accumulate(map(_effective_length, lines), initial=0))
    window_sums = [
        end - start
        for start, end in zip(prefix_sums, prefix_sums[window_lines:], strict=False)
    ]
    for has_text, run in groupby(
        range(len(window_sums)), lambda start: window_sums[start] > 0
    ):
        if has_text:
            starts = list(run)
            yield max(window_sums[start] for start in starts), lines[
                starts[0] + window_lines - 1 : starts[-1] + 1
            ]


def _map_regions_to_headlines(regions: Sequence[list[Line]]) -> dict[int, int]:
    """Map region indices to their headline's region index. A standalone headline applies to the paragraphs after it."""
    region_tags = [
        {line.element.tag for line in region if not line.is_links} for region in regions
    ]
    headlines = {}
    for idx, tags in enumerate(region_tags):
        if "h1" in tags and ("p" in tags or len(regions[idx]) > 2):
            headlines[idx] = idx
        elif (
            "p" in tags
            and idx
            and "h1" in region_tags[idx - 1]
            and idx - 1 not in headlines
        ):
            headlines[idx] = idx - 1
    return headlines


def _select_article_regions(
    regions: Sequence[list[Line]],
    candidates: Collection[int],
    main_idx: int,
    headline_idx: int,
) -> list[int]:
    """Return the indices of the main region, its headline, its continuations and any paragraphs in between."""
    main_container, headline_container = (
        regions[idx][0].element.container for idx in (main_idx, headline_idx)
    )
    selected = {headline_idx}
    for idx, region in enumerate(regions):
        first = region[0].element
        # A single-line section is not a container, but still counts as a sibling of the other sections.
        is_single_line_section = (
            first.container is headline_container is not main_container
            and not first.is_page
            and first.parent.tag == "section"
        )
        container = first.parent if is_single_line_section else first.container
        if idx in candidates:
            in_article = (
                container is main_container
                or _is_article_container(container, main_container, headline_container)
                or _is_sibling_continuation(region, main_container, headline_container)
            )
        else:
            in_article = (
                idx > headline_idx
                and region[0].is_prose
                and _is_article_container(container, main_container, headline_container)
            )
        if in_article:
            selected.add(idx)
    for idx in range(min(selected), max(selected)):
        region = regions[idx]
        is_inside = not main_container.is_page and main_container.holds(
            region[0].element
        )
        if (
            is_inside
            and idx in candidates
            and all(line.is_prose and not line.is_links for line in region)
        ):
            selected.add(idx)
    return sorted(selected)


def _is_article_container(
    container: Element, main_container: Element, headline_container: Element
) -> bool:
    """Check for the main container, a child section of it, or a matching section under the same headline.

    Sharing only the page root does not count.
    """
    if container is main_container or (
        container.tag == "section" and container.parent is main_container
    ):
        return not main_container.is_page
    sections_match = (
        container.tag == main_container.tag == "section"
        and container.classes == main_container.classes
    )
    return (
        sections_match
        and container.parent is main_container.parent is headline_container
        and not headline_container.is_page
    )


def _is_sibling_continuation(
    region: list[Line], main_container: Element, headline_container: Element
) -> bool:
    """Check whether a sibling continues the main container, with matching markup or more text under its headline."""
    container = region[0].element.container
    if container.parent is not main_container.parent or (
        container.tag == "article"
    ) != (main_container.tag == "article"):
        return False
    markup_matches = (container.tag, container.classes) == (
        main_container.tag,
        main_container.classes,
    )
    if markup_matches and (container.classes or container.tag == "section"):
        return True
    is_under_headline = (
        container.parent is headline_container
        and not headline_container.is_page
        and (markup_matches or headline_container is headline_container.content)
    )
    return is_under_headline and all(
        line.element.tag == "p" and line.element.parent is container for line in region
    )


def _trim_article(lines: list[Line]) -> list[Line]:
    """Trim text before the headline and a trailing copyright notice if the article has no container of its own."""
    if not all(line.element.container.is_page for line in lines):
        return lines
    start = next((idx for idx, line in enumerate(lines) if line.element.tag == "h1"), 0)
    if sum(map(_effective_length, lines[:start])) < sum(
        map(_effective_length, lines[start:])
    ):
        lines = lines[start:]
    return (
        lines[:-1] if len(lines) > 1 and _COPYRIGHT_RE.match(lines[-1].text) else lines
    )
