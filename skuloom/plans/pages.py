"""Views of the landed HTTP responses: envelopes, pagination, items, product cards and provenance."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions import http, json_tokens, product
from skuloom.functions.json_digest import items_digest_udf
from skuloom.functions.sql import with_column_exprs, safe_ratio, aggregate_by
from skuloom.jobs import job
from skuloom.operators.chains import PAGE_KEY
from skuloom.operators.sequences import lag, scan
from skuloom.scratch import materialize
from skuloom.sources import feeds
from skuloom.sources.tables import read_table, read_tables

# Only the response headers needed for caching and parsing are retained.
PROVENANCE_HEADERS = {
    "etag": "etag",
    "last_modified": "last-modified",
    "content_type": "content-type",
}


def provenance_columns() -> dict[str, str]:
    """Return SQL expressions, by column name, that identify a response without storing its body."""
    header_exprs = {
        column: http.header("headers", name)
        for column, name in PROVENANCE_HEADERS.items()
    }
    return {
        "response_sha256": "sha2(body, 256)",
        "response_bytes": "bigint(octet_length(body))",
        **header_exprs,
    }


def _load_pages(
    spark: SparkSession, data_dir: str, source_kinds: Sequence[str]
) -> DataFrame:
    requests, responses = read_tables(
        spark, data_dir, "crawl_requests", "feed_responses"
    )
    return feeds.read_pages(requests, responses, source_kinds)


@job
def page_envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate retries and return each page's state, attempt and item counts, and next page."""
    responses = read_table(spark, data_dir, "feed_responses")
    attempts = aggregate_by(responses, PAGE_KEY, attempts="count(DISTINCT response_id)")
    pages = _load_pages(spark, data_dir, feeds.ALL_KINDS).join(attempts, PAGE_KEY)
    return pages.select(
        *PAGE_KEY, "response_id", "attempts", "page_state", "item_count", "next_page"
    )


@job
def page_chain_walk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Follow each crawl's pagination from its cursor and return its pages and termination reason."""
    pages = _load_pages(spark, data_dir, feeds.ALL_KINDS)
    links = materialize(
        pages.select(*PAGE_KEY, "page_state", "item_count", "next_page")
    )
    visited_pages = feeds.walk(read_table(spark, data_dir, "crawl_requests"), links)
    return visited_pages.select("request_id", "step", "page", "item_count", "ending")


@job
def json_page_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode paginated JSON responses into one raw row per item, with its page's metadata."""
    items = feeds.explode_page_items(_load_pages(spark, data_dir, feeds.JSON_KINDS))
    return with_column_exprs(
        items, sent=json_tokens.fields("item", ["external_id"])
    ).selectExpr(
        *PAGE_KEY,
        "ordinal",
        "supplier",
        "source_kind",
        f"{json_tokens.as_json('item')} AS item",
        f"{json_tokens.keys('item')} AS field_names",
        f"{json_tokens.as_identifier('sent.external_id')} AS external_id",
        "etag",
        "last_modified",
    )


@job
def html_product_cards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw product rows from the data attributes of product cards in crawled HTML pages."""
    cards = feeds.explode_page_items(_load_pages(spark, data_dir, ["html"]))
    return with_column_exprs(
        cards, sent=json_tokens.fields("item", product.FIELDS)
    ).selectExpr(
        *PAGE_KEY,
        "ordinal",
        "supplier",
        f"{json_tokens.keys('item')} AS field_names",
        *(
            f"{json_tokens.as_string(f'sent.{name}')} AS {name}"
            for name in product.FIELDS
        ),
    )


@job
def unchanged_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each JSON page with its previous crawl by etag and by a fingerprint of its items."""
    requests, responses = read_tables(
        spark, data_dir, "crawl_requests", "feed_responses"
    )
    pages = feeds.read_pages(requests, responses, feeds.JSON_KINDS, items_digest_udf)
    fingerprints = pages.filter(
        "page_state = 'ok' AND supplier IS NOT NULL"
    ).selectExpr(
        *PAGE_KEY, "supplier", "etag", "source_fingerprint AS page_fingerprint"
    )
    request_times = requests.select("request_id", "requested_at")
    pages_with_previous = scan(
        materialize(fingerprints.join(request_times, "request_id")),
        ["supplier", "page"],
        ["requested_at", "request_id"],
        {"before": lag("struct(request_id, etag, page_fingerprint)")},
    )
    return pages_with_previous.selectExpr(
        *PAGE_KEY,
        "supplier",
        "before.request_id AS previous_request_id",
        "IF(before IS NULL, NULL, etag <> '' AND etag = before.etag) AS same_etag",
        "page_fingerprint = before.page_fingerprint AS same_items",
        "page_fingerprint",
    )


@job
def response_provenance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the digest, size and cache headers of every raw response."""
    provenance_exprs = [
        f"{expr} AS {name}" for name, expr in provenance_columns().items()
    ]
    feed, catalog = (
        read_table(spark, data_dir, f"{origin}_responses").selectExpr(
            f"'{origin}' AS origin", "response_id", "status_code", *provenance_exprs
        )
        for origin in ("feed", "catalog")
    )
    return feed.distinct().unionByName(catalog)


@job
def source_reliability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each supplier's fetch failure rate and the number of pages recovered by retries."""
    requests, responses = read_tables(
        spark, data_dir, "crawl_requests", "feed_responses"
    )
    is_successful = f"({http.is_success_status('status_code')} OR status_code <=> {http.NOT_MODIFIED})"
    count_exprs = {
        "attempts": "count(*)",
        "throttled": f"count_if(status_code = {http.TOO_MANY_REQUESTS})",
        "timeouts": "count_if(status_code IS NULL)",
    }
    page_stats = aggregate_by(
        responses.select(*PAGE_KEY, "response_id", "status_code").distinct(),
        PAGE_KEY,
        **count_exprs,
        failures=f"count_if(NOT {is_successful})",
        landed=f"max_by({is_successful}, response_id)",
    )
    return aggregate_by(
        page_stats.join(requests.filter("supplier <> ''"), "request_id"),
        ["supplier"],
        **{name: f"sum({name})" for name in count_exprs},
        pages="count(*)",
        pages_saved_by_retry="count_if(landed AND failures > 0)",
        pages_lost="count_if(NOT landed)",
        failure_rate=safe_ratio("sum(failures)", "sum(attempts)"),
    )
