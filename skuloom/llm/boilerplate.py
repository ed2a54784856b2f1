"""Remove boilerplate lines that appear on too large a fraction of a site's pages.

Detection is based on line hash counts. When a site has many versions of one article, its lines are
as frequent as menu lines. However, a page with a menu also has unique text, while a version has
only frequent lines and edits of them. Such near-duplicates are down-weighted to share one vote.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.llm.columns import sanitize_text, with_lookup
from skuloom.operators.skew import join_lookup
from skuloom.scratch import materialize, materialize_with_cleanup

MAX_RATIO = 0.01
EXEMPT_PAGES = 2

# A page gets a full vote if at least a tenth of its text is unique. Votes are scaled to integer
# millionths so that their sum does not depend on row order.
_OWN_TEXT_PARTS = 10
_VOTE_SCALE = 1_000_000

# A line counts as an edit of a frequent line if they share this many leading or trailing words.
_END_WORDS = 3


def extract_host(column: str) -> Column:
    """Extract a URL's lowercase host. Other values, such as source names, are returned as is."""
    value = F.col(column).cast("string")
    host = F.regexp_extract(
        value, r"^(?:[A-Za-z][\w+.-]*:)?//(?:[^/?#]*@)?(\[.*?]|[^/?#:]+)", 1
    )
    return F.coalesce(F.lower(F.nullif(host, F.lit(""))), value)


def line_frequencies(
    docs: DataFrame,
    site_col: str = "source",
    max_ratio: float = MAX_RATIO,
    spare_pages: int = EXEMPT_PAGES,
) -> DataFrame:
    """Return lines found on over ``max_ratio`` of a host's pages, not counting ``spare_pages``.

    Columns are ``host``, ``line`` (the line hash), ``pages`` (distinct pages with the line),
    ``host_pages`` and the vote-weighted ``ratio``. A page's vote is ten times its fraction of
    unique text, capped at 1, and at least ``1 / pages`` of its rarest frequent line.
    """
    if not (0 < max_ratio <= 1 and spare_pages >= 0):
        raise ValueError(
            "max_ratio must lie above 0 and up to 1, and spare_pages not below 0"
        )
    pages = materialize(
        _extract_page_lines(docs, site_col).dropDuplicates(["host", "page"])
    )
    page_lines = pages.selectExpr("host", "page", "inline(lines)")
    affix_aggs = {affix: f"min({affix})" for affix in ("head", "tail")}
    line_counts = aggregate_by(
        page_lines, ["host", "line"], pages="count(*)", **affix_aggs
    )
    host_totals = aggregate_by(pages, ["host"], host_pages="count(*)")
    candidates = join_lookup(
        line_counts.filter(f"pages > {spare_pages}"), host_totals, ["host"], "inner"
    )
    frequent_lines = materialize(
        candidates.filter(f"(pages - {spare_pages}) / host_pages > {max_ratio}D")
    )
    votes = aggregate_by(
        _compute_page_votes(page_lines, frequent_lines),
        ["line"],
        votes=f"sum(vote) / {_VOTE_SCALE}",
    )
    return frequent_lines.join(votes, "line").selectExpr(
        "host",
        "line",
        "pages",
        "host_pages",
        f"(votes - {spare_pages}) / host_pages AS ratio",
    )


def strip_boilerplate(
    docs: DataFrame,
    site_col: str = "source",
    max_ratio: float = MAX_RATIO,
    spare_pages: int = EXEMPT_PAGES,
) -> DataFrame:
    """Remove lines from ``text`` whose ratio in ``line_frequencies`` exceeds ``max_ratio``.

    ``site_col`` is a column of URLs or site names. ``spare_pages`` is subtracted from every count,
    regardless of host size, so that two pages of a small site may share a line. Lines are trimmed
    for comparison, and blank lines are kept. Adds or replaces the columns ``n_lines`` and
    ``n_removed``.

    Returns one row per input row. Duplicate texts count once and get the same result. Null text
    stays null and has zero lines, long texts are processed in full, and a page containing only
    boilerplate becomes empty. Rows with a null site are grouped as one site. A line exactly at the
    threshold is kept. Regardless of page count, a host's hash list is bounded by ``1 / max_ratio``
    times its average number of lines per page.
    """

    def build_lookup() -> DataFrame:
        frequencies = line_frequencies(docs, site_col, max_ratio, spare_pages)
        boilerplate = frequencies.filter(F.col("ratio") > max_ratio)
        strides = "transform(sequence(int(log2(size(lines))) + 1, 0), bit -> shiftleft(1, bit))"
        lines_by_host = aggregate_by(
            boilerplate, ["host"], lines="sort_array(collect_list(line))"
        )
        return lines_by_host.selectExpr(
            "struct(host) AS key", "lines", f"{strides} AS strides"
        )

    join_key = F.struct(extract_host(site_col).alias("host"))
    lookup_df = materialize_with_cleanup(docs.sparkSession, build_lookup)
    return with_lookup(docs, join_key, lookup_df, _remove_boilerplate_lines)


def _extract_page_lines(docs: DataFrame, site_col: str) -> DataFrame:
    """Return each row's ``host``, text hash (``page``) and distinct ``lines``."""

    def build_line_struct(line: Column) -> Column:
        head, tail = (
            F.substring_index(line, " ", n_words)
            for n_words in (_END_WORDS, -_END_WORDS)
        )
        return F.struct(
            F.xxhash64("host", line).alias("line"),
            F.xxhash64("host", head).alias("head"),
            F.xxhash64("host", tail).alias("tail"),
            F.octet_length(line).alias("size"),
        )

    texts = docs.select(extract_host(site_col).alias("host"), "text")
    non_blank_lines = F.array_remove(F.transform(_split_lines(), _trim_line), "")
    lines = F.transform(F.array_distinct(non_blank_lines), build_line_struct)
    return texts.select(
        "host", F.xxhash64(sanitize_text("text")).alias("page"), lines.alias("lines")
    )


def _compute_page_votes(page_lines: DataFrame, frequent_lines: DataFrame) -> DataFrame:
    """Return each page's ``vote``, with one row per frequent ``line`` on the page."""
    joined = page_lines.join(frequent_lines.select("line", "pages"), "line", "left")
    for affix in ("head", "tail"):
        joined = join_lookup(
            joined,
            with_column_exprs(
                frequent_lines.select(affix).distinct(), **{f"{affix}s": "true"}
            ),
            [affix],
        )
    page_scores = aggregate_by(
        joined,
        ["host", "page"],
        own=f"{_OWN_TEXT_PARTS * _VOTE_SCALE} * sum(IF(heads OR tails, 0, size)) DIV sum(size)",
        least=f"{_VOTE_SCALE} DIV min(pages)",
        lines="collect_list(IF(pages IS NULL, NULL, line))",
    )
    return page_scores.selectExpr(
        f"greatest(least(own, {_VOTE_SCALE}), least) AS vote", "explode(lines) line"
    )


def _split_lines() -> Column:
    return F.split(sanitize_text("text"), "\n")


def _trim_line(line: Column) -> Column:
    return F.trim(line, F.lit(" \t\r\f\v"))


def _remove_boilerplate_lines(host: Column) -> Column:
    def should_keep(line: Column) -> Column:
        line_hash = F.xxhash64(host["key"]["host"], _trim_line(line))
        return ~F.exists(F.array(line_hash), lambda x: _is_boilerplate_line(x, host))

    def build_result(retained_lines: Column) -> Column:
        has_text = F.col("text").isNotNull()
        return F.struct(
            F.when(has_text, F.array_join(retained_lines, "\n")).alias("text"),
            F.when(has_text, F.size(_split_lines()))
            .otherwise(0)
            .cast("long")
            .alias("n_lines"),
            (F.size(_split_lines()) - F.size(retained_lines))
            .cast("long")
            .alias("n_removed"),
        )

    return F.transform(F.array(F.filter(_split_lines(), should_keep)), build_result)[0]


def _is_boilerplate_line(line_hash: Column, host: Column) -> Column:
    """Binary search the host's sorted line hashes, halving the stride at each step."""
    sorted_hashes = host["lines"]
    return F.aggregate(
        host["strides"],
        F.lit(0),
        lambda i, stride: F.when(
            F.get(sorted_hashes, i + stride) <= line_hash, i + stride
        ).otherwise(i),
        lambda i: F.get(sorted_hashes, i) == line_hash,
    ).eqNullSafe(True)
