"""Test per-site boilerplate removal against Python and SQL reference implementations."""

import random
from collections import Counter
from fractions import Fraction

import duckdb
import pytest

from skuloom.jobs import get_equivalent_sql
from skuloom.llm import jobs
from skuloom.llm.boilerplate import extract_host, strip_boilerplate
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document,
    documents,
    make_text,
    make_revisions,
    with_extra_columns,
)
from tests.support import assert_same_rows, get_executed_plan, collect_rows

pytestmark = pytest.mark.side_by_side


def brute_force(rows, max_ratio, spare_pages):
    def get_affixes(site, line):
        words = line.split(" ")
        return {(site, "head", *words[:3]), (site, "tail", *words[-3:])}

    def filter_frequent(counts):
        return {
            key: n
            for key, n in counts.items()
            if (n - spare_pages) / page_counts[key[0]] > max_ratio
        }

    pages = {(row["source"], row["text"] or "") for row in rows}
    page_counts = Counter(site for site, _ in pages)
    page_lines = [
        {(site, line.strip(" \t\r")) for line in text.split("\n")} - {(site, "")}
        for site, text in pages
    ]
    candidates = filter_frequent(
        Counter(line for lines in page_lines for line in lines)
    )
    shared_affixes = {affix for line in candidates for affix in get_affixes(*line)}
    votes = Counter()
    for lines in (lines for lines in page_lines if lines & candidates.keys()):
        sizes = {line: len(line[1].encode()) for line in lines}
        content_bytes = sum(
            size
            for line, size in sizes.items()
            if not get_affixes(*line) & shared_affixes
        )
        min_frequency = min(candidates[line] for line in lines & candidates.keys())
        vote = max(
            min(1, Fraction(10 * content_bytes, sum(sizes.values()))),
            Fraction(1, min_frequency),
        )
        votes.update(dict.fromkeys(lines & candidates.keys(), vote))
    boilerplate = filter_frequent({line: float(count) for line, count in votes.items()})
    for row in rows:
        lines = [] if row["text"] is None else row["text"].split("\n")
        content_lines = [
            line
            for line in lines
            if (row["source"], line.strip(" \t\r")) not in boilerplate
        ]
        yield row["text"] and "\n".join(content_lines), len(lines), len(lines) - len(
            content_lines
        )


@pytest.mark.parametrize("broadcast_limit", ["-1", "10m"])
def test_strip_boilerplate_matches_brute_force(spark, broadcast_limit):
    rng = random.Random(0)
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", broadcast_limit)
    lines = ["", " ", *(f"{pad}line {n}" for n in range(60) for pad in ("", " \t"))]
    weights = [1 / (1 + i) for i in range(len(lines))]
    texts = ["\n".join(rng.choices(lines, weights, k=12)) for _ in range(300)]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(f"line {n}" for n in range(50_000)),
    ]
    texts += [
        *make_revisions(0, 150),
        *(f"{make_text(0, 150)}\n{make_text(n, n % 9)}" for n in range(150)),
    ]
    sites = ["hot", "hot", "hot", "a", "b", None, ""]
    rows = [
        make_document(i, text, source=rng.choice(sites)) for i, text in enumerate(texts)
    ]
    docs_df = with_extra_columns(
        documents(session, rows), "host", "N_LINES", "key", "lines"
    )
    stripped_df = strip_boilerplate(docs_df, max_ratio=0.1)
    assert collect_by_doc_id(stripped_df, "text", "n_lines", "n_removed") == list(
        brute_force(rows, 0.1, 2)
    )
    assert ("Exchange hashpartitioning" in get_executed_plan(stripped_df)) == (
        broadcast_limit == "-1"
    )


def test_removes_line_only_on_hosts_where_it_exceeds_max_ratio(spark):
    def make_pages(host, n_with_menu):
        texts = (("Menu\n" if i < n_with_menu else "") + f"page {i}" for i in range(10))
        return [
            make_document(0, text, source=f"https://{host}/{i}")
            for i, text in enumerate(texts)
        ]

    rows = [*make_pages("Shop.example", 4), *make_pages("blog.example", 3)]
    rows += [make_document(None, "stored often", source="//blog.example/0")] * 30
    rows.remove(make_document(0, "page 9", source="https://blog.example/9"))
    stripped_df = strip_boilerplate(
        documents(spark, rows), max_ratio=0.3, spare_pages=0
    )
    removed_counts_df = stripped_df.groupBy(extract_host("source")).sum("n_removed")
    assert dict(removed_counts_df.collect()) == {"shop.example": 4, "blog.example": 0}


def test_preserves_near_duplicate_bodies_and_strips_template_from_short_pages(
    spark, tmp_path
):
    template = "\n".join(make_text(seed, 8) for seed in range(100, 105))
    bodies = [
        *make_revisions(0, 20),
        *make_revisions(1, 6, n_lines=2),
        *(make_text(n, 20) for n in range(10)),
    ]
    docs_df = documents(spark, [f"{template}\n{body}" for body in bodies])
    docs_df.write.parquet(str(tmp_path / "documents.parquet"))
    stripped_df = jobs.dedup_lines(spark, str(tmp_path))
    assert collect_by_doc_id(stripped_df, "text") == bodies
    with duckdb.connect() as conn:
        conn.read_parquet(f"{tmp_path}/documents.parquet/*.parquet").create_view(
            "documents"
        )
        expected = (
            conn.sql(get_equivalent_sql(jobs.dedup_lines)).to_arrow_table().to_pylist()
        )
    assert_same_rows(collect_rows(stripped_df), expected)


def test_strips_large_template_and_preserves_article_revisions(spark):
    rng = random.Random(0)
    template = "\n".join(make_text(seed, 50) for seed in range(900, 910))
    bodies = [make_text(seed, 55) for seed in range(200)]
    words = make_revisions(7, 1)[0].split(" ")
    edit_positions = rng.choices(
        [i for i, word in enumerate(words) if word.isalpha()], k=200
    )
    sites = {
        "all under one template": (bodies, []),
        "one section under it": (
            bodies,
            [make_text(seed, 80) for seed in range(200, 700)],
        ),
        "a small site": (bodies[:4], []),
        "only versions": ([], make_revisions(3, 60)),
        "only edits": (
            [],
            [" ".join([*words[:i], f"x{i}", *words[i + 1 :]]) for i in edit_positions],
        ),
    }
    pages = [
        (site, f"{header}{text}", text)
        for site, groups in sites.items()
        for header, texts in zip((f"{template}\n", ""), groups)
        for text in texts
    ]
    rows = [
        make_document(i, page, source=site) for i, (site, page, _) in enumerate(pages)
    ]
    assert collect_by_doc_id(strip_boilerplate(documents(spark, rows)), "text") == [
        x[-1] for x in pages
    ]


def test_extract_host(spark):
    urls = [
        "HTTP://me:pw@A.example:80/x?y",
        "http://[::1]:8/",
        "News",
        "http:///x",
        None,
    ]
    hosts_df = documents(spark, urls).withColumn("host", extract_host("text"))
    assert collect_by_doc_id(hosts_df, "host") == [
        "a.example",
        "[::1]",
        "News",
        "http:///x",
        None,
    ]


def test_empty_input_returns_no_rows(spark):
    assert strip_boilerplate(documents(spark, [])).collect() == []


def test_job_matches_equivalent_sql(spark, test_data):
    data_dir = str(test_data / "sf0.01")
    rows = collect_rows(jobs.dedup_lines(spark, data_dir))
    with duckdb.connect() as conn:
        conn.read_parquet(f"{data_dir}/documents.parquet").create_view("documents")
        expected = (
            conn.sql(get_equivalent_sql(jobs.dedup_lines)).to_arrow_table().to_pylist()
        )
    assert_same_rows(rows, expected)
    assert any(row["n_removed"] for row in rows)
