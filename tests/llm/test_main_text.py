"""Test article extraction on synthetic page layouts and malformed HTML."""

import html
import math
import re
from statistics import pvariance

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings, strategies

from skuloom.llm import jobs
from skuloom.llm.html_lines import parse_lines
from skuloom.llm.main_text import (
    find_dense_lines,
    extract_main_text,
    main_text,
    smooth,
    two_means_threshold,
)
from tests.llm.corpus import make_text, with_extra_columns
from tests.support import frame, collect_sorted_tuples

FIRST = make_text(0, 70)
SECOND = make_text(1, 50)
OTHER = make_text(2, 25)
BODY = f"""<p>{FIRST} <a href="/x">a link</a>,\n <b>bo</b>ld &amp;&nbsp;&#x1F600;<h2 id="comments">
    Part</h2><p>Short.</p><ul><li>One<li>Two</ul><script>"</p>"</script><p>{SECOND}</p><p>End."""
ARTICLE = f"Title\n{FIRST} a link, bold & 😀\nPart\nShort.\nOne\nTwo\n{SECOND}\nEnd."
LINKS = "<ul>" + '<li><a href="/">Some page</a></li>' * 8 + "</ul>"

LAYOUTS = {
    "semantic tags": f"""<title>Tab</title><header><h1>Site</h1></header><nav>{LINKS}</nav><main>
        <article><header><h1>Title</h1></header>{BODY}<footer>{OTHER}</footer></article>
        <section id="comments"><article><p>{make_text(3, 900)}</article></section></main>
        <aside><p>{OTHER}</aside><form><p>{OTHER}</form>""",
    "named classes": f"""<div class="page with-sidebar"><div class="cookieBar">{OTHER}</div>
        <div class="post"><h1>Title</h1><div class="ad-slot">{OTHER}</div>{BODY}
        <p hidden>{OTHER}</div><div class="comment-list"><p>{make_text(3, 900)}</div></div>""",
    "no hints": f"""<div>{LINKS}</div><div>{OTHER}</div><div><div><h1>Title</h1>{BODY}</div>
        <div><h3>More</h3>{LINKS}<p>{OTHER}</div></div>
        <div>{f"<div><div>Someone wrote</div><p>{OTHER}</p></div>" * 9}</div><div>(c) Site</div>""",
    "no container": f"""<body><div>{OTHER}</div>{LINKS}<h1>Title</h1>{BODY}
        <div><div><p>{OTHER}</div><div><p>{OTHER}</div></div><div>(c) Site</div>""",
    "table": f"""<table><tr><td>{LINKS}<td><h1>Title</h1>{BODY}<td>{OTHER}
        <tr><td>(c) Site</table>""",
    "title apart": f"<div>{OTHER}</div>{LINKS}<div><h1>Title</h1><div>{BODY}</div></div>",
    "inside a form": f"<form><nav>{LINKS}</nav><div><h1>Title</h1>{BODY}</div></form>",
    "modifier after the title": f'{LINKS}<h1>Title</h1><article class="post comments-open">{BODY}',
    "modifier inside": f'<article><h1>Title</h1><div class="entry-content share-enabled">{BODY}',
    "misleading name": f"""<div class="cookies">{OTHER}</div>{LINKS}
        <div class="wide sidebar-right"><h2>Title</h2><div class="ad">{OTHER}</div>{BODY}</div>
        <div class="comments"><p>{make_text(3, 200)}</div>""",
    "unclosed menu": f"<nav>{LINKS}<article><h1>Title</h1>{BODY}{LINKS}",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_extracts_only_article_text(layout):
    assert main_text(LAYOUTS[layout]) == ARTICLE


def test_merges_article_containers_and_skips_interleaved_boilerplate():
    render_part = '<div class="k"><p>{}</p><p>And so on.</p></div>'.format
    page = f'<div>{render_part(FIRST)}<div class="z">Buy now</div>{render_part(SECOND)}</div>{LINKS}'
    assert main_text(page) == f"{FIRST}\nAnd so on.\n{SECOND}\nAnd so on."


def test_prefers_dense_text_over_longer_tag_heavy_text():
    tag_heavy_html = "".join(
        f"<div>{'<i><b>word</b></i> ' * 9}</div>" for _ in range(40)
    )
    assert main_text(f"<div>{tag_heavy_html}</div><div><p>{FIRST}</p></div>") == FIRST


def test_preserves_link_text_inside_article():
    link_list = '<ul><li><a href="/a">A source</a><li><a href="/b">Another</a></ul>'
    page = f"""{LINKS}<article><p>{FIRST} <a class="related-link" href="/">in passing</a> too</p>
        {link_list}<p><span class="advert">Buy now</span></p><p>{SECOND}</p></article>"""
    assert main_text(page) == f"{FIRST} in passing too\nA source\nAnother\n{SECOND}"


def reference_line_selection(ratios, weights, sigma, n_empty_lines=0):
    """Return a mask of dense lines using non-vectorized smoothing and 2-means clustering."""
    offsets = range(-math.ceil(3 * sigma), math.ceil(3 * sigma) + 1)
    kernel = {offset: math.exp(-0.5 * (offset / sigma) ** 2) for offset in offsets}
    weighted = list(enumerate(weight * ratio for weight, ratio in zip(weights, ratios)))
    density = [
        weight
        * math.log1p(
            sum(kernel.get(i - center, 0) * x for i, x in weighted)
            / sum(kernel.values())
        )
        for center, weight in enumerate(weights)
    ]
    values = sorted(density + [0.0] * n_empty_lines)
    split_index = min(
        range(1, len(values)),
        key=lambda i: sum(
            len(cluster) * pvariance(cluster) for cluster in (values[:i], values[i:])
        ),
    )
    return [value >= values[split_index] for value in density]


@pytest.mark.parametrize(("sigma", "bare_lines"), [(1.5, 0), (9, 40)])
def test_find_dense_lines_matches_reference(sigma, bare_lines):
    rng = np.random.default_rng(0)
    for _ in range(10):
        ratios = rng.lognormal(2, 2, 40)
        weights = rng.choice([1, 1, 0.2, 0.05], 40)
        actual = find_dense_lines(ratios, weights, sigma, bare_lines)
        assert actual.tolist() == reference_line_selection(
            ratios, weights, sigma, bare_lines
        )


def test_extraction_requires_both_smoothing_and_clustering():
    page = f'<div><h1>Title</h1><div class="ad">{OTHER}</div>{BODY}</div>'
    lines, _ = parse_lines(page)
    ratios = [len(line.text) * (1 - line.link_share) / line.n_tags for line in lines]
    weights = [0.05 if line.text == OTHER else 1 for line in lines]

    def extract_text(sigma):
        mask = reference_line_selection(ratios, weights, sigma, len(lines))
        return "\n".join(
            line.text for line, is_selected in zip(lines, mask) if is_selected
        )

    assert main_text(page) == extract_text(sigma=len(lines)) == ARTICLE
    assert extract_text(sigma=0.01).count("\n") == 1 and OTHER in [
        line.text for line in lines
    ]


def test_smoothing_and_clustering():
    smoothed = smooth(np.eye(21)[10], sigma=2)
    assert smoothed.sum() == pytest.approx(1)
    assert smoothed[12] / smoothed[10] == pytest.approx(np.exp(-0.5))
    values = np.random.default_rng(0).exponential(size=50)

    def compute_inertia(threshold):
        return sum(
            cluster.var() * len(cluster)
            for cluster in (values[values < threshold], values[values >= threshold])
        )

    assert two_means_threshold(values) == min(sorted(values)[1:], key=compute_inertia)


TAGS = "p div li td tr a b h1 nav article main form script svg br".split()
HTML_FRAGMENTS = [f"<{slash}{tag}>" for tag in TAGS for slash in ("", "/")]
HTML_FRAGMENTS += [
    "word ",
    "<",
    ">",
    "<![",
    "<!--",
    "&#",
    "&amp",
    '<div class="ad">',
    "<b hidden>",
    "\0",
]


@settings(deadline=None, max_examples=500, database=None)
@given(strategies.lists(strategies.sampled_from(HTML_FRAGMENTS), max_size=60))
def test_arbitrary_markup_yields_nonempty_normalized_lines(fragments):
    text = main_text("".join(fragments))
    assert all(line and line == " ".join(line.split()) for line in text.splitlines())


@pytest.mark.side_by_side
def test_handles_edge_case_pages(spark):
    cases = [
        (None, ""),
        ("", ""),
        (f"<nav>{LINKS}</nav><footer>{OTHER}</footer>", ""),
        *[("just 😀", "just 😀")] * 2,
        ("<div>" * 20_000 + "deep &#" + "9" * 5000, "deep �"),
        (f"<p>{OTHER}" * 5000, "\n".join([OTHER] * 5000)),
    ]
    rows = [{"page_id": i, "html": page} for i, (page, _) in enumerate(cases)]
    pages_df = frame(spark, "page_id INT, url STRING, html STRING", rows)
    extracted_df = extract_main_text(with_extra_columns(pages_df, "text", "n_chars"))
    actual = collect_sorted_tuples(extracted_df, "page_id", "text", "n_chars")
    assert actual == [(i, text, len(text)) for i, (_, text) in enumerate(cases)]
    assert extract_main_text(pages_df.limit(0)).collect() == []


@pytest.mark.side_by_side
def test_job_extracts_articles_from_sample_pages(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    actual = dict(
        collect_sorted_tuples(jobs.page_texts(spark, data_dir), "page_id", "text")
    )
    for page in pq.read_table(f"{data_dir}/pages.parquet").to_pylist():
        fragments = re.split(
            "<[^>]*>", re.search("(?s)<article>(.*)</article>", page["html"])[1]
        )
        lines = [" ".join(html.unescape(fragment).split()) for fragment in fragments]
        assert actual[page["page_id"]] == "\n".join(filter(None, lines))
