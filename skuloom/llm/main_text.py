"""Extract the main text of web pages using text-to-tag ratios (Weninger, Hsu and Han 2010).

Per-line text-to-tag ratios are smoothed across the page, and the lines are split into a dense and
a sparse cluster. This runs in two passes. A narrow kernel first locates the dense region. A kernel
as wide as that region then raises the scores of its headings, lists and short paragraphs, and the
dense cluster is returned. Markup is only used to weight the ratios.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from skuloom.llm.columns import apply_batch_udf, sanitize_text, expand_struct
from skuloom.llm.html_lines import LIST_TAGS, PROSE_TAGS, Block, Line, parse_lines
from skuloom.llm.words import offsets_of

SMOOTHING_LINES = 1.5

_MAJORITY_RATIO = 0.7
_SENTENCE_CHARS = 80
_SUSPECT_BLOCK_WEIGHT = 0.05
_OUTSIDE_ARTICLE_WEIGHT = 0.02
_OUTSIDE_REGION_WEIGHT = 0.2
_UNDER_TITLE_WEIGHT = 4
_SECONDARY_REGION_RATIO = 0.25


def extract_main_text(pages: DataFrame, sigma: float = SMOOTHING_LINES) -> DataFrame:
    """Add the main content of ``html`` as ``text`` (one line per block) and its ``n_chars``.

    Character references are decoded, and whitespace within a block is collapsed to single spaces.
    Null, empty and boilerplate-only pages yield an empty string. Malformed HTML is parsed on a
    best-effort basis, and pages are never truncated. Ties between equally dense regions go to the
    first. All rows are preserved, including duplicates, and empty input gives empty output.
    Existing ``text`` and ``n_chars`` columns are overwritten.
    """
    if sigma <= 0:
        raise ValueError("sigma must be positive")

    def extract(batch: pa.Array) -> list[list]:
        texts = [main_text(html, sigma) for html in batch.to_pylist()]
        return [texts, list(map(len, texts))]

    schema = "text STRING, n_chars BIGINT"
    return expand_struct(
        pages, apply_batch_udf(sanitize_text("html"), lambda: extract, schema)
    )


def main_text(html: str, sigma: float = SMOOTHING_LINES) -> str:
    lines, blocks = parse_lines(html)
    chars = np.array([len(line.text) * (1.01 - line.link_share) for line in lines])
    weights = _weights_by_tags(lines, blocks, chars)
    if not weights.any():
        return ""
    ratios = chars / np.maximum([line.n_tags for line in lines], 1)
    weights *= _weights_by_names(lines, blocks, weights * chars)
    is_dense = find_dense_lines(ratios, weights, sigma)
    in_region = _find_content_regions(
        lines, np.where(is_dense, weights * chars, 0), weights > 0
    )
    first, last = np.flatnonzero(in_region)[[0, -1]]
    weights[~in_region] *= _OUTSIDE_REGION_WEIGHT
    is_content = find_dense_lines(
        ratios, weights, sigma + last - first, bare_lines=len(lines)
    )
    return "\n".join(lines[i].text for i in np.flatnonzero(is_content))


def find_dense_lines(
    ratios: np.ndarray, weights: np.ndarray, sigma: float, bare_lines: int = 0
) -> np.ndarray:
    """Return a mask of the lines in the upper cluster of the smoothed, log-scaled ratios.

    The lower cluster is padded with ``bare_lines`` zero-density (markup-only) lines so that a page
    consisting entirely of content is not split in two.
    """
    density = weights * np.log1p(smooth(weights * ratios, sigma))
    threshold = two_means_threshold(np.append(density, np.zeros(bare_lines)))
    return (density >= threshold) & (weights > 0)


def smooth(values: np.ndarray, sigma: float) -> np.ndarray:
    """Apply zero-padded Gaussian smoothing, using FFT convolution to keep wide kernels fast."""
    radius = int(np.ceil(3 * sigma))
    kernel = np.exp(-0.5 * (np.arange(-radius, radius + 1) / sigma) ** 2)
    n_fft = 1 << (len(values) + 2 * radius).bit_length()
    smoothed = np.fft.irfft(
        np.fft.rfft(values, n_fft) * np.fft.rfft(kernel / kernel.sum(), n_fft)
    )
    return smoothed[radius : radius + len(values)]


def two_means_threshold(values: np.ndarray) -> float:
    """Return the minimum of the upper cluster in the optimal 1-D k-means split (k=2)."""
    ordered = np.sort(values)
    n_lower = np.arange(1, len(ordered))
    separation = np.cumsum(ordered - ordered.mean())[:-1] ** 2 / (
        n_lower * n_lower[::-1]
    )
    return ordered[1 + separation.argmax()] if len(n_lower) else ordered[0]


def _weights_by_tags(
    lines: list[Line], blocks: list[Block], chars: np.ndarray
) -> np.ndarray:
    """Weight lines by tag: zero in boilerplate, low outside an explicit article or main element."""
    weights = np.ones(len(lines))
    is_title = np.array([line.block.tag == "h1" for line in lines], bool)
    candidates = (block for block in blocks if not (block.furniture or block.suspect))
    articles = [block for block in candidates if block.tag in ("article", "main")]
    in_article = np.zeros(len(lines), bool)
    article_ancestors = set()
    for article in articles:
        in_article[article.lines] = True
        ancestor = article.parent
        while ancestor and ancestor not in article_ancestors:
            article_ancestors.add(ancestor)
            ancestor = ancestor.parent
    for block in (
        block for block in blocks if block.furniture and weights[block.lines].any()
    ):
        span = block.lines
        has_title = is_title[block.lines].any()
        if block in article_ancestors:
            wraps_article = chars[span] @ in_article[
                span
            ] > chars @ in_article / 2 and (
                has_title
                or not is_title[in_article].any()
                and chars[span].sum() > chars.sum() / 2
            )
        elif in_article[block.first]:
            wraps_article = has_title
        else:
            is_fallback = (
                block.tag in ("div", "section", "form", "article") and not articles
            )
            wraps_article = (
                is_fallback and has_title and chars[span].sum() > chars.sum() / 2
            )
        if not wraps_article:
            weights[span] = 0
    if weights[in_article].any():
        is_external_title = is_title & ~is_title[in_article].any()
        weights[~in_article & ~is_external_title] *= _OUTSIDE_ARTICLE_WEIGHT
    return weights


def _weights_by_names(
    lines: list[Line], blocks: list[Block], chars: np.ndarray
) -> np.ndarray:
    """Down-weight menus and suspected boilerplate, unless it contains the page's only text."""
    is_suspect = _find_menu_items(lines) | [
        line.suspect_share >= _MAJORITY_RATIO for line in lines
    ]
    is_title = np.array([line.block.tag == "h1" for line in lines])
    body_chars = np.where(is_suspect | is_title, 0, chars)
    offsets = offsets_of(np.ceil(body_chars))
    title_offsets = offsets_of(is_title)
    sizes = {
        block: offsets[block.end] - offsets[block.first]
        for block in blocks
        if block.suspect
    }

    def build_mask(suspects: Iterable[Block]) -> np.ndarray:
        depth_deltas = np.zeros(len(lines) + 1, int)
        for block in suspects:
            depth_deltas[[block.first, block.end]] += 1, -1
        return np.cumsum(depth_deltas)[:-1] > 0

    def wraps_article(block: Block) -> bool:
        has_title = title_offsets[block.end] > title_offsets[block.first]
        return has_title and bool(
            2 * sizes[block] > offsets[-1] or _find_enclosing_article(block)
        )

    suspects = [block for block in sizes if not wraps_article(block)]
    max_size = max((sizes[block] for block in suspects), default=0)
    if body_chars[~build_mask(suspects)].sum() < min(
        _SENTENCE_CHARS, _SUSPECT_BLOCK_WEIGHT * max_size
    ):
        large_blocks = [
            block
            for block in suspects
            if sizes[block] >= _SECONDARY_REGION_RATIO * max_size
        ]
        first_end = min(block.end for block in large_blocks)
        suspects = set(suspects) - {
            block for block in large_blocks if block.first < first_end
        }
    return np.where(is_suspect | build_mask(suspects), _SUSPECT_BLOCK_WEIGHT, 1)


def _find_menu_items(lines: list[Line]) -> np.ndarray:
    """Flag link-heavy lines, except list items with plain-text siblings or between paragraphs."""
    container_cache: dict[Block, Block] = {}
    is_menu = np.array(
        [
            x.link_share >= _MAJORITY_RATIO and x.block.tag not in PROSE_TAGS
            for x in lines
        ]
    )
    plain_lists = {
        line.block.parent for line, link in zip(lines, is_menu, strict=True) if not link
    }
    paragraphs: dict[Block, list[int]] = defaultdict(list)
    for i, line in enumerate(lines):
        if line.block.tag in PROSE_TAGS:
            paragraphs[_find_container(line.block, container_cache)].append(i)
    for i in np.flatnonzero(is_menu):
        block = lines[i].block
        if block.tag in LIST_TAGS or block.tag == "td":
            prose_idx = paragraphs[_find_container(block, container_cache)] or [i]
            is_menu[i] = not (
                prose_idx[0] < i < prose_idx[-1] or block.parent in plain_lists
            )
    return is_menu


def _find_content_regions(
    lines: list[Line], dense_chars: np.ndarray, usable: np.ndarray
) -> np.ndarray:
    """Flag the lines in the container with the most dense text and in its continuations."""
    total_chars: dict[Block, float] = defaultdict(float)
    prose_chars: dict[Block, float] = defaultdict(float)
    container_cache: dict[Block, Block] = {}
    for i in np.flatnonzero(dense_chars):
        container = _find_container(lines[i].block, container_cache)
        total_chars[container] += dense_chars[i]
        prose_chars[container] += dense_chars[i] * (lines[i].block.tag in PROSE_TAGS)
    is_title = usable & [line.block.tag == "h1" for line in lines]

    def get_title_window(block: Block) -> slice:
        return slice(max(block.first - 2, 0), block.first + 2)

    core = max(
        total_chars,
        key=lambda x: total_chars[x]
        * _UNDER_TITLE_WEIGHT ** is_title[get_title_window(x)].any(),
    )
    best, min_chars = core, _SECONDARY_REGION_RATIO * total_chars[core]
    while best.parent and prose_chars[best.parent] >= min_chars:
        best = best.parent
    best = _find_enclosing_article(best) or best
    matching_siblings = [
        block
        for block in total_chars
        if (block.parent, block.tag, block.classes)
        == (best.parent, best.tag, best.classes)
        and (
            prose_chars[block] >= min_chars
            or prose_chars[block]
            and (block.classes or block.tag == "section")
        )
    ]
    in_region = np.zeros(len(lines), bool)
    for block in {best, *matching_siblings}:
        should_trim = (
            block.tag != "article" and prose_chars[block] > total_chars[block] / 2
        )
        in_region[
            _trim_to_prose(block, core, lines) if should_trim else block.lines
        ] = True
        in_region[get_title_window(block)] |= is_title[get_title_window(block)]
    first, last = np.flatnonzero(in_region)[[0, -1]]
    for i in first + np.flatnonzero(~in_region[first:last]):
        gap_container = _find_container(lines[i].block, container_cache)
        is_continuation = (
            gap_container is best.parent or gap_container.classes == best.classes
        )
        in_region[i] = is_continuation and lines[i].block.tag in PROSE_TAGS | LIST_TAGS
    return in_region


def _trim_to_prose(container: Block, core: Block, lines: list[Line]) -> slice:
    """Return a container's line range, trimming nested divs before and after its own content."""
    in_nested_div = {container: False, core: False}

    def is_direct_content(i: int) -> bool:
        block, path = lines[i].block, []
        while block not in in_nested_div and block.tag != "div":
            path.append(block)
            block = block.parent
        in_nested_div.update(dict.fromkeys(path, in_nested_div.get(block, True)))
        return not in_nested_div.get(block, True)

    indices = range(container.first, container.end)
    first, last = (
        next(filter(is_direct_content, order), order[0])
        for order in (indices, indices[::-1])
    )
    return slice(first, last + 1)


def _find_container(block: Block, cache: dict[Block, Block]) -> Block:
    """Return the nearest ancestor-or-self of ``block`` that is not a paragraph, list or cell."""
    path = []
    while block.parent and block not in cache:
        single_line = block.end - block.first == 1 and block.tag not in (
            "article",
            "main",
            "body",
        )
        if not (
            block.tag in PROSE_TAGS
            or block.tag in LIST_TAGS
            or (single_line and not path)
        ):
            break
        path.append(block)
        block = block.parent
    container = cache.get(block, block)
    cache.update(dict.fromkeys(path, container))
    return container


def _find_enclosing_article(block: Block | None) -> Block | None:
    while block and block.tag != "article":
        block = block.parent
    return block
