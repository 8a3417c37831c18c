"""Main-text extraction from web pages using text-to-tag ratios (Weninger, Hsu and Han, "CETR", 2010).

An event-based parser splits a page into one line per block without building a DOM tree. A line's ratio is its
non-link text length divided by its tag count. The ratios are Gaussian-smoothed and clustered into dense and sparse
groups, and the elements containing the dense lines are the content regions. Each region is kept in full, with its
headline. Elements that the markup identifies as boilerplate count towards tags but contribute no text.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from html.parser import HTMLParser
from itertools import compress
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from spinney.llm.texts import map_texts

# HTML tags grouped by structural role.
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
CONTAINER_TAGS = frozenset("article body center div main section td".split())
PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())
OTHER_BLOCK_TAGS = frozenset(
    "address aside br caption dd details dialog dl dt fieldset figcaption figure footer form header hgroup hr li menu "
    "nav ol summary table tbody tfoot th thead tr ul".split()
)
BLOCK_TAGS = CONTAINER_TAGS | PROSE_TAGS | OTHER_BLOCK_TAGS
BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer form header iframe menu nav noscript object script select style svg "
    "template textarea title video".split()
)
# ARIA roles and class or id keywords that indicate boilerplate.
BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog menu navigation search".split()
)
BOILERPLATE_KEYWORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments consent cookie cookies "
    "copyright footer header masthead menu modal nav navbar navigation newsletter notice pagination popup promo "
    "related replies reply share sidebar social sponsor sponsored subscribe toolbar widget".split()
)
# A class or id containing one of these, such as "has-sidebar", describes something other than the element itself.
BOILERPLATE_EXEMPT_KEYWORDS = frozenset(
    "allowed category enabled free has layout no open tag with without".split()
)

# Minimum fraction of the dense text in a content region: for any element, and for an article or one with a headline.
REGION_SHARE, MARKED_REGION_SHARE = 0.75, 0.25
_FEED_CHUNK_CHARS = 2**16


def extract_main_text(
    pages: DataFrame,
    html_column: str = "html",
    text_column: str = "text",
    sigma: float = 1.0,
) -> DataFrame:
    """Replace each row's HTML with its main text, in a single map stage.

    Character references are decoded, whitespace is collapsed, and blocks are joined with a space in document order.
    Null, empty or boilerplate-only HTML yields an empty string; malformed markup is parsed on a best-effort basis.
    Pages are never truncated. All rows, including duplicates, and all other columns are preserved, except that an
    existing ``text_column`` is overwritten.

    Args:
        sigma: Standard deviation of the Gaussian smoothing kernel, in lines.
    """

    def extract_chunks(chunks: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for chunk in chunks:
            yield pa.array(
                [html_to_main_text(html, sigma) for html in chunk.to_pylist()],
                pa.string(),
            )

    extracted_df = pages.withColumn(
        text_column, map_texts(html_column, extract_chunks, "string")
    )
    return (
        extracted_df if html_column == text_column else extracted_df.drop(html_column)
    )


def html_to_main_text(html: str, sigma: float = 1.0) -> str:
    parser = _LineParser()
    for start in range(0, len(html), _FEED_CHUNK_CHARS):
        parser.feed(html[start : start + _FEED_CHUNK_CHARS])
    parser.close()
    lines = _restrict_to_main_content(parser.lines)
    non_empty_indices = [i for i, line in enumerate(lines) if line.text]
    if not non_empty_indices:
        return ""

    ratios = np.array([line.own_chars / max(line.tags, 1) for line in lines])
    smoothed = gaussian_smooth(np.log1p(ratios), sigma)[non_empty_indices]
    lines, is_dense = [lines[i] for i in non_empty_indices], (
        smoothed >= two_means_threshold(smoothed)
    ).tolist()
    regions = _find_content_regions(lines, is_dense, parser.parents)
    keep_mask = [
        line.scope.container in regions
        and (not line.is_menu_item or dense and line.scope.article > 0)
        for line, dense in zip(lines, is_dense)
    ]
    if (
        True in keep_mask
        and (first_idx := keep_mask.index(True))
        and lines[first_idx - 1].scope.prose == "h1"
    ):
        keep_mask[first_idx - 1] = True
    return " ".join(line.text for line in compress(lines, keep_mask))


def gaussian_smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    radius = int(3 * sigma) + 1
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    return np.convolve(values, kernel / kernel.sum())[radius:-radius]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the smallest value of the upper cluster in the two-way split that minimizes within-cluster variance."""
    sorted_values = np.sort(values)
    if len(sorted_values) == 1:
        return sorted_values[0]
    lower_sizes = np.arange(1, len(sorted_values))
    between_variance = np.cumsum(sorted_values - sorted_values.mean())[:-1] ** 2 / (
        lower_sizes * lower_sizes[::-1]
    )
    return sorted_values[between_variance.argmax() + 1]


class _ElementScope(NamedTuple):
    """An open element and its inherited state. Containers are numbered from 1 in document order; 0 is the root."""

    tag: str = ""
    container: int = 0
    article: int = 0
    in_main: bool = False
    prose: str = ""
    in_link: bool = False
    furniture: str = ""


class _Line(NamedTuple):
    text: str
    own_chars: int
    tags: int
    scope: _ElementScope

    @property
    def is_menu_item(self) -> bool:
        return 3 * self.own_chars < len(self.text) and not self.scope.prose


def _restrict_to_main_content(lines: list[_Line]) -> list[_Line]:
    """Blank the lines outside the main element if it has text, then those outside the article if there is only one."""
    if any(line.text and line.scope.in_main for line in lines):
        lines = [
            line if line.scope.in_main else _Line("", 0, line.tags, line.scope)
            for line in lines
        ]
    if len({line.scope.article for line in lines if line.own_chars} - {0}) == 1:
        lines = [
            line if line.scope.article else _Line("", 0, line.tags, line.scope)
            for line in lines
        ]
    return lines


def _find_content_regions(
    lines: list[_Line], is_dense: list[bool], parents: list[int]
) -> set[int]:
    """Return the articles with a dense line, or else the innermost container of enough dense text, with descendants."""
    dense_lines = list(compress(lines, is_dense))
    dense_chars = [0] * len(parents)
    h1_containers = {line.scope.container for line in lines if line.scope.prose == "h1"}
    for line in dense_lines:
        dense_chars[line.scope.container] += len(line.text)
    for container in range(len(parents) - 1, 0, -1):
        dense_chars[parents[container]] += dense_chars[container]
        if container in h1_containers:
            h1_containers.add(parents[container])

    regions = {line.scope.article for line in dense_lines} - {0}
    if (
        sum(dense_chars[article] for article in regions)
        < MARKED_REGION_SHARE * dense_chars[0]
    ):
        thresholds = (
            MARKED_REGION_SHARE if container in h1_containers else REGION_SHARE
            for container in range(len(dense_chars))
        )
        region = max(
            container
            for container, threshold in enumerate(thresholds)
            if dense_chars[container] >= threshold * dense_chars[0]
        )
        # A container with a single line outside any prose tag acts as a paragraph, so use its parent to keep siblings.
        direct_lines = [line for line in lines if line.scope.container == region]
        is_paragraph = (
            len(direct_lines) == 1
            and len(direct_lines[0].text) == dense_chars[region]
            and not direct_lines[0].scope.prose
        )
        regions = {parents[region] if is_paragraph else region}
    for container, parent in enumerate(parents):
        if parent in regions:
            regions.add(container)
    return regions


class _LineParser(HTMLParser):
    """HTML parser that collects a page's lines and the parent of each container."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.lines: list[_Line] = []
        self.parents, self._has_text = [0], False
        self._scopes = [_ElementScope()]
        self._open = Counter()
        self._parts = []
        self._link_chars = 0
        self._tags = 0
        self._line_scope = _ElementScope()

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in BLOCK_TAGS:
            if tag != "br" and self._open["p"]:
                self._close("p")
            if self._parts:
                self._end_line()
        if tag in ("a", "dd", "dt", "li", "td", "th") and self._scopes[-1].tag == tag:
            self._close(tag)
        self._tags += 1
        if tag not in VOID_TAGS:
            self._scopes.append(self._scope_of(tag, dict(attrs)))
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        self._tags += 1
        if tag in BLOCK_TAGS:
            self._end_line()
        if self._open[tag]:
            self._close(tag)

    def handle_data(self, data: str) -> None:
        scope = self._scopes[-1]
        if not scope.furniture and (self._parts or not data.isspace()):
            if not self._parts:
                self._line_scope, self._has_text = scope, True
            self._parts.append(data)
            self._link_chars += len(data.strip()) if scope.in_link else 0

    def close(self) -> None:
        super().close()
        self._end_line()

    def parse_marked_section(self, start: int, report: int = 1) -> int:
        """Parse ``<![...>`` as a comment, as browsers do; some Python versions raise on it."""
        return self.parse_bogus_comment(start, report)

    def _scope_of(self, tag: str, attributes: dict[str, str | None]) -> _ElementScope:
        _, container, article, in_main, prose_tag, in_link, boilerplate_tag = (
            self._scopes[-1]
        )
        is_main = tag == "main" or attributes.get("role") == "main"
        if tag in CONTAINER_TAGS:
            self.parents.append(container)
            container = len(self.parents) - 1
        # Some sites wrap the whole page in a form, or in an element named after its sidebar.
        if (
            is_main
            or tag == "article"
            and boilerplate_tag in ("form", "div")
            and not self._has_text
        ):
            boilerplate_tag = ""
        if (
            tag in BOILERPLATE_TAGS
            or not is_main
            and tag not in ("html", "body")
            and _is_boilerplate(attributes)
        ):
            boilerplate_tag = (
                boilerplate_tag if boilerplate_tag and tag == "form" else tag
            )
        article = article or container * (tag == "article")
        prose_tag = tag if tag in PROSE_TAGS else prose_tag
        in_link = in_link or tag == "a" and "href" in attributes
        return _ElementScope(
            tag,
            container,
            article,
            in_main or is_main,
            prose_tag,
            in_link,
            boilerplate_tag,
        )

    def _close(self, tag: str) -> None:
        """Close the innermost open ``tag`` and any unclosed elements inside it."""
        closed_tag = None
        while closed_tag != tag:
            closed_tag = self._scopes.pop().tag
            self._open[closed_tag] -= 1

    def _end_line(self) -> None:
        text = " ".join("".join(self._parts).split())
        self.lines.append(
            _Line(
                text, max(len(text) - self._link_chars, 0), self._tags, self._line_scope
            )
        )
        self._parts, self._link_chars, self._tags = [], 0, 0


def _is_boilerplate(attributes: dict[str, str | None]) -> bool:
    if not attributes:
        return False
    style = (attributes.get("style") or "").replace(" ", "").lower()
    if (
        "hidden" in attributes
        or "display:none" in style
        or attributes.get("role") in BOILERPLATE_ROLES
    ):
        return True
    names = f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
    word_sets = (
        {word.lower() for word in re.findall("[A-Z]?[a-z]+|[A-Z]+", name)}
        for name in names
    )
    return any(
        words & BOILERPLATE_KEYWORDS and not words & BOILERPLATE_EXEMPT_KEYWORDS
        for words in word_sets
    )
