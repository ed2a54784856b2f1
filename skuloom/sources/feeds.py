"""Parse landed HTTP attempts from crawled web sources into pages, items and crawl outcomes."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuloom.functions import http, json_tokens
from skuloom.functions.html_cards import html_envelope_udf
from skuloom.functions.sql import (
    with_column_exprs,
    with_column_exprs_once,
    literals,
    aggregate_by,
)
from skuloom.operators import gate
from skuloom.operators.chains import PAGE_KEY, traverse_pages
from skuloom.operators.changes import run_struct
from skuloom.operators.sequences import (
    group_min,
    group_sum,
    running_sum,
    scan,
    windowed,
)
from skuloom.operators.skew import default_partition_count

JSON_KINDS = ("rest", "internal")
ALL_KINDS = (*JSON_KINDS, "html", "dynamic")

# Each task sorts its pages' items twice, so large crawls are split into partitions of this size.
_BODY_BYTES_PER_TASK = 32 * 2**20

# A missing batch id is derived deterministically from the request, so reruns produce the same id.
EFFECTIVE_BATCH_ID = """IF(batch_id <> '', batch_id,
    concat('auto-', request_id, '-', md5(string(unix_micros(requested_at)))))"""


def filter_by_source_kind(requests: DataFrame, kinds: Sequence[str]) -> DataFrame:
    return requests.filter(f"source_kind IN ({literals(kinds)})")


def get_crawl_order_columns(requests: DataFrame) -> tuple[str, str]:
    """Return the timestamp and sequence columns that order crawls, by completion if available."""
    if "end_no" in requests.columns:
        return "ended_at", "end_no"
    return "requested_at", "request_id"


def admission_verdict_expr(host: str, allowlist: http.Allowlist) -> str:
    """Build a SQL expression that validates a row's ``supplier``, ``url`` and host."""
    return f"""CASE WHEN coalesce(supplier, '') = '' OR url IS NULL THEN 'invalid'
                    WHEN {allowlist.allows(host)} THEN 'admitted'
                    ELSE 'forbidden_host' END"""


def validate_requests(
    requests: DataFrame, allowlist: http.Allowlist = http.LOCAL_HOSTS
) -> DataFrame:
    """Add each request's ``host``, ``verdict`` and ``effective_batch_id``."""
    return with_column_exprs(
        with_column_exprs(requests, host=http.host("url")),
        verdict=admission_verdict_expr("host", allowlist),
        effective_batch_id=EFFECTIVE_BATCH_ID,
    )


def read_pages(
    requests: DataFrame,
    responses: DataFrame,
    kinds: Sequence[str] = ALL_KINDS,
    digest: Callable[[Column], Column] | None = None,
) -> DataFrame:
    """Return one row per landed page for requests of ``kinds``, parsed from its latest attempt.

    ``page_state`` is ok, end, not_modified, http_error or drift. An ok page has its ``items`` as
    JSON tokens, an ``item_count`` and, if it links to one, a ``next_page``. A failed page has a
    ``cause``. If given, ``digest`` computes each ok page's ``source_fingerprint`` from its body.
    """
    request_sources = filter_by_source_kind(requests, kinds).select(
        "request_id", "supplier", "source_kind"
    )
    response_struct = (
        "struct(response_id, supplier, source_kind, status_code, headers, body)"
    )
    latest_responses = aggregate_by(
        responses.join(request_sources, "request_id"),
        PAGE_KEY,
        answer=f"max_by({response_struct}, response_id)",
    ).select(*PAGE_KEY, "answer.*")
    is_success = http.is_success_status("status_code")
    is_dynamic = "source_kind = 'dynamic'"
    bodies_df = with_column_exprs(
        latest_responses, body=f"IF({is_success}, body, NULL)"
    )
    if "html" in kinds:
        html_body = F.expr("IF(source_kind = 'html', body, NULL)")
        cards_df = bodies_df.withColumn("cards", html_envelope_udf(html_body, "page"))
        bodies_df = with_column_exprs(
            cards_df, body="IF(source_kind = 'html', cards, body)"
        )

    parsed_df = with_column_exprs_once(
        bodies_df,
        envelope=json_tokens.parse_fields(
            f"IF({is_dynamic}, NULL, body)", ["items", "next_page"]
        ),
        bare_list=json_tokens.parse(f"IF({is_dynamic}, body, NULL)"),
    )
    next_token = "envelope.next_page"
    no_next_page = json_tokens.is_falsy(next_token)
    extracted_df = with_column_exprs_once(
        parsed_df,
        items=json_tokens.array_elements("coalesce(bare_list, envelope.items)"),
        next_page=f"""CASE WHEN {is_dynamic} THEN try_add(page, 1)
                           WHEN NOT {no_next_page} THEN {json_tokens.as_integer(next_token)} END""",
    )
    state = f"""CASE WHEN status_code = {http.NOT_MODIFIED} THEN 'not_modified'
                     WHEN NOT {is_success} THEN 'http_error'
                     WHEN items IS NULL THEN 'drift'
                     WHEN {is_dynamic} AND size(items) = 0 THEN 'end'
                     WHEN {no_next_page} OR next_page IS NOT NULL THEN 'ok'
                     ELSE 'drift' END"""
    etag, last_modified = (
        f"coalesce({http.header('headers', name)}, '')"
        for name in ("etag", "last-modified")
    )
    cause = f"""CASE WHEN page_state = 'http_error' THEN nvl2(status_code, page_state, 'timeout')
                     WHEN page_state <> 'drift' THEN NULL
                     WHEN source_kind = 'html' THEN 'no_cards'
                     WHEN items IS NOT NULL THEN 'bad_next_page'
                     WHEN {json_tokens.parse("body")} IS NULL THEN 'invalid_json'
                     ELSE 'no_items_list' END"""
    valid_body = F.expr("IF(page_state = 'ok', body, NULL)")
    fingerprint = digest(valid_body) if digest else F.expr("string(NULL)")
    classified_df = with_column_exprs(extracted_df, page_state=state).withColumn(
        "source_fingerprint", fingerprint
    )
    return classified_df.selectExpr(
        *PAGE_KEY,
        "response_id",
        "supplier",
        "source_kind",
        "page_state",
        "status_code",
        f"{cause} AS cause",
        "source_fingerprint",
        "IF(page_state = 'ok', items, NULL) AS items",
        "IF(page_state = 'ok', bigint(size(items)), NULL) AS item_count",
        "IF(page_state = 'ok', next_page, NULL) AS next_page",
        f"IF({is_dynamic}, concat('local-dynamic-', page), {etag}) AS etag",
        f"IF({is_dynamic}, '', {last_modified}) AS last_modified",
    )


def explode_page_items(pages: DataFrame) -> DataFrame:
    """Explode ok pages into one row per item, with its ``ordinal`` and its token as ``item``."""
    return pages.selectExpr("* EXCEPT (items)", "posexplode(items) AS (ordinal, item)")


def sum_body_bytes(responses: DataFrame) -> int:
    return responses.selectExpr("coalesce(sum(octet_length(body)), 0)").first()[0]


def check_pages(pages: DataFrame, most_bytes: int = 0) -> DataFrame:
    """Validate every item and add its page's ``faulty_items`` and ``first_fault``.

    A page without items keeps one row with a null ``ordinal``. Each page arrives as a single value,
    so window sizes are bounded. Pages are repartitioned before exploding, so their items are never
    shuffled. ``most_bytes``, the total size of the page bodies, determines the partition count.
    """
    num_tasks = -(-most_bytes // _BODY_BYTES_PER_TASK)
    if num_tasks > 1:
        repartitioned_df = pages.repartition(
            max(default_partition_count(pages), num_tasks), *PAGE_KEY
        )
    else:
        repartitioned_df = pages.repartition(*PAGE_KEY)
    items = repartitioned_df.selectExpr(
        "* EXCEPT (items)", "posexplode_outer(items) AS (ordinal, item)"
    )
    validated_df = gate.flag_duplicate_ids(
        gate.parse_and_validate_items(items, tokens=True), PAGE_KEY
    )
    item_faults_df = with_column_exprs(
        validated_df, faults="IF(ordinal IS NULL, array(), faults)"
    )
    # Each item's faults are already ordered. Duplicate ids rank after all content faults.
    fault_struct = "struct(faults[0].fault = 'duplicate_id' AS repeated, ordinal, faults[0] AS found)"
    fault_aggs = {
        "faulty_items": group_sum("int(size(faults) > 0)"),
        "first_fault": group_min(f"IF(size(faults) > 0, {fault_struct}, NULL)"),
    }
    page_faults_df = windowed(item_faults_df, PAGE_KEY, ["ordinal"], fault_aggs)
    return gate.keep_payload_or_item(page_faults_df, json_tokens.as_json("item"))


def get_page_summaries(validated_items: DataFrame) -> DataFrame:
    """Reduce the output of ``check_pages`` to one row per page."""
    first_rows = validated_items.filter("coalesce(ordinal, 0) = 0")
    return first_rows.drop("ordinal", "item", "external_id", "payload", "faults")


def walk(requests: DataFrame, pages: DataFrame) -> DataFrame:
    """Return the pages each request visits, numbered by ``step``, with ``ending`` on the last."""
    ending = """CASE WHEN NOT is_last THEN NULL
                     WHEN page_state IS NULL THEN 'not_landed'
                     WHEN page_state NOT IN ('ok', 'end') THEN page_state
                     WHEN next_page IS NULL THEN 'complete'
                     ELSE 'loop' END"""
    visited_pages = traverse_pages(requests, pages).join(pages, PAGE_KEY, "left")
    return with_column_exprs(visited_pages, ending=ending).drop("is_last")


def traverse_pages_until_error(
    requests: DataFrame, validated_items: DataFrame
) -> DataFrame:
    """Like ``walk``, but stop at the first page with an invalid item and mark it schema_changed."""
    pages = with_column_exprs(
        get_page_summaries(validated_items),
        page_state="IF(faulty_items > 0, 'schema_changed', page_state)",
        next_page="IF(faulty_items > 0, NULL, next_page)",
    )
    return walk(requests, pages)


def resolve_crawl_outcomes(
    requests: DataFrame,
    route: DataFrame,
    committed_ids: DataFrame | None = None,
    allowlist: http.Allowlist | None = None,
) -> DataFrame:
    """Compute each request's ``run``, ``outcome``, staged counts and final ``position``.

    ``route`` is the output of ``traverse_pages_until_error``. A batch id commits only once: later
    requests with that id, or with one in ``committed_ids`` (which must be distinct), are duplicates.
    An ``allowlist`` applies to all requests; without one, only internal requests are restricted, to
    local hosts. A failed crawl has a ``failure`` with the failing page, cause and status code.
    """
    allowlist_applies = "true" if allowlist else "source_kind = 'internal'"
    is_staged = "page_state = 'ok'"
    position = "struct(coalesce(next_page, 0) AS next_cursor, etag, last_modified)"
    last_page = """struct(page, coalesce(first_fault.found.fault, cause, ending) AS cause,
                          first_fault.ordinal, first_fault.found.detail, status_code)"""
    crawl_stats = aggregate_by(
        route,
        ["request_id"],
        ending="max(ending)",
        pages_staged=f"count_if({is_staged})",
        rows_staged=f"sum(IF({is_staged}, item_count, 0))",
        position=f"max_by({position}, IF({is_staged}, step, NULL))",
        source_fingerprint=f"max_by(source_fingerprint, IF({is_staged}, step, NULL))",
        last_page=f"max_by({last_page}, step)",
    )
    initial_outcomes = with_column_exprs(
        validate_requests(requests, allowlist or http.LOCAL_HOSTS).join(
            crawl_stats, "request_id"
        ),
        batch_id="effective_batch_id",
        run=run_struct(*get_crawl_order_columns(requests), "effective_batch_id"),
        outcome=f"""CASE WHEN coalesce(supplier, '') = '' THEN 'rejected'
                         WHEN {allowlist_applies} AND verdict <> 'admitted' THEN 'rejected'
                         WHEN ending = 'complete' THEN 'committed'
                         WHEN ending IN ('not_modified', 'schema_changed') THEN ending
                         ELSE 'source_unavailable' END""",
    )
    commit_flag = "int(outcome = 'committed')"
    is_duplicate = f"commits_so_far > {commit_flag}"
    commit_counts = scan(
        initial_outcomes,
        ["batch_id"],
        ["run"],
        {"commits_so_far": running_sum(commit_flag)},
    )
    if committed_ids is not None:
        commit_counts = commit_counts.join(
            with_column_exprs(committed_ids, taken="true"), "batch_id", "left"
        )
        is_duplicate += " OR taken"
    final_outcomes = with_column_exprs(
        commit_counts,
        outcome=f"IF(outcome <> 'rejected' AND ({is_duplicate}), 'duplicate', outcome)",
    )
    is_skipped = "outcome IN ('rejected', 'duplicate')"
    return final_outcomes.selectExpr(
        "request_id",
        "run",
        "supplier",
        "source_kind",
        "outcome",
        f"IF({is_skipped}, 0, pages_staged) AS pages_staged",
        f"IF({is_skipped}, 0, rows_staged) AS rows_staged",
        f"IF({is_skipped}, NULL, position) AS position",
        f"IF({is_skipped}, NULL, source_fingerprint) AS source_fingerprint",
        "IF(outcome IN ('schema_changed', 'source_unavailable'), last_page, NULL) AS failure",
    )
