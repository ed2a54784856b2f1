"""Reference model for paginated crawls of web sources."""

import html
import json
import re
from collections import defaultdict
from decimal import Decimal
from hashlib import sha256
from urllib.parse import urlsplit

from tests.model.ingest import Ledger, count_delta_kinds
from tests.model.items import (
    ATTRIBUTES,
    UNPARSEABLE,
    JsonNumber,
    distinct,
    dump,
    group_by,
    get_external_id,
    load,
    page_faults,
    pick,
    build_product,
    rate,
    text_or_empty,
    to_typed_row,
)

JSON_KINDS = ("rest", "internal")
ALL_KINDS = (*JSON_KINDS, "html", "dynamic")

_NON_CONTENT_HTML = re.compile(r"<!--.*?-->|<(script|style)\b.*?</\1>", re.S | re.I)
_TAG = re.compile(r"""<([a-zA-Z]\w*)((?:"[^"]*"|'[^']*'|[^>"'])*)>""")
_ATTRIBUTE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")


def header(response, name):
    values = [
        entry["header_value"]
        for entry in response["headers"] or []
        if (entry["header_name"] or "").lower() == name
        and entry["header_value"] is not None
    ]
    return ", ".join(values) if values else None


def is_successful(response):
    return response["status_code"] in range(200, 300)


def _parse_html_page(body):
    cards, has_next = [], False
    for tag, raw_attrs in _TAG.findall(_NON_CONTENT_HTML.sub("", body or "")):
        matches = _ATTRIBUTE.findall(raw_attrs)
        attrs = {
            name.lower(): html.unescape("".join(value)) for name, *value in matches
        }
        if "data-product" in attrs:
            cards.append(
                {name[5:]: attrs[name] for name in attrs if name[:5] == "data-"}
            )
        has_next = has_next or (tag.lower(), attrs.get("rel")) == ("a", "next")
    return cards, has_next


def _parse_response_body(kind, page, body):
    """Return the page state, items and next page number of a successful response."""
    parsed = load(body)
    if kind == "html":
        cards, has_next = _parse_html_page(body)
        if cards:
            return "ok", cards, page + 1 if has_next else None
    elif kind == "dynamic":
        if isinstance(parsed, list):
            return ("ok", parsed, page + 1) if parsed else ("end", None, None)
    elif isinstance(parsed, dict) and isinstance(parsed.get("items"), list):
        cursor = parsed.get("next_page")
        if text_or_empty(cursor) == "":
            return "ok", parsed["items"], None
        if isinstance(cursor, JsonNumber) or (
            isinstance(cursor, str) and re.fullmatch("[0-9]+", cursor)
        ):
            if -(2**63) <= Decimal(cursor) < 2**63 and Decimal(cursor) == int(
                Decimal(cursor)
            ):
                return "ok", parsed["items"], int(Decimal(cursor))
    return "drift", None, None


def _read_pages(tables, kinds=ALL_KINDS):
    requests = {row["request_id"]: row for row in tables["crawl_requests"]}
    attempts = group_by(
        distinct(tables["feed_responses"], "response_id"), "request_id", "page"
    )
    pages = {}
    for (request_id, page), (*_, response) in attempts.items():
        request = requests.get(request_id)
        if not request or request["source_kind"] not in kinds:
            continue
        state = "not_modified" if response["status_code"] == 304 else "http_error"
        items = next_page = None
        if is_successful(response):
            state, items, next_page = _parse_response_body(
                request["source_kind"], page, response["body"]
            )
        pages[request_id, page] = request | {
            **pick(response, "page", "response_id", "status_code", "body"),
            "attempts": len(attempts[request_id, page]),
            "page_state": state,
            "items": items or [],
            "item_count": None if items is None else len(items),
            "next_page": next_page,
            "etag": header(response, "etag") or "",
            "last_modified": header(response, "last-modified") or "",
        }
    return pages


def _traverse_pages(request, pages):
    """Follow a request's pagination and return the visited pages and the stop reason."""
    visited, cursor = [], request["start_page"]
    while cursor not in [page["page"] for page in visited]:
        missing_page = {"page": cursor, "page_state": "not_landed", "item_count": None}
        page = pages.get((request["request_id"], cursor), missing_page)
        visited.append(page)
        if page["page_state"] not in ("ok", "end"):
            return visited, page["page_state"]
        cursor = page["next_page"]
        if cursor is None:
            return visited, "complete"
    return visited, "loop"


def _parse_host(url):
    try:
        return urlsplit(url or "").hostname or ""
    except ValueError:
        return ""


def _get_admission_verdict(request):
    if not request["supplier"] or request["url"] is None:
        return "invalid"
    allowed = re.fullmatch(
        r"localhost|127\.0\.0\.1|::1|.*\.(local|test)", _parse_host(request["url"])
    )
    return "admitted" if allowed else "forbidden_host"


def _crawl(tables, kinds, leading_sort_keys=(), match=False):
    pages = _read_pages(tables)
    ledger = Ledger()
    committed_batch_ids = set()
    runs = []
    staged_products = defaultdict(list)
    states = defaultdict(
        lambda: dict(next_cursor=0, completed=False, etag="", last_modified="")
    )
    for request in distinct(
        tables["crawl_requests"], *leading_sort_keys, "requested_at", "request_id"
    ):
        supplier, kind = request["supplier"], request["source_kind"]
        if kind not in kinds:
            continue
        run = request | {
            "pages_staged": 0,
            "rows_staged": 0,
            "deltas": [],
            "staged": [],
        }
        runs.append(run)
        if not supplier or (
            kind == "internal" and _get_admission_verdict(request) != "admitted"
        ):
            run["outcome"] = "rejected"
            continue
        if request["batch_id"] and request["batch_id"] in committed_batch_ids:
            run["outcome"] = "duplicate"
            continue
        visited, ending = _traverse_pages(request, pages)
        run["ended"] = visited[-1], ending
        outcomes = {"complete": "committed", "not_modified": "not_modified"}
        run["outcome"] = outcomes.get(ending, "source_unavailable")
        for page in (page for page in visited if page["page_state"] == "ok"):
            if any(page_faults(page["items"])):
                run["outcome"], run["ended"] = "schema_changed", (page, "fault")
                break
            staged_products[supplier] += [
                build_product(supplier, item) for item in page["items"]
            ]
            run["staged"].append(page)
            run["pages_staged"] += 1
            run["rows_staged"] += page["item_count"]
            states[supplier] = pick(page, "etag", "last_modified")
            if kind == "dynamic":
                states[supplier] = {
                    "etag": f"local-dynamic-{page['page']}",
                    "last_modified": "",
                }
            states[supplier] |= {"next_cursor": page["next_page"], "completed": False}
        if run["outcome"] == "committed":
            products = staged_products.pop(supplier, [])
            run["decisions"] = (
                [result["decision"] for result in ledger.decide(products)]
                if match
                else []
            )
            run["deltas"] = ledger.commit(request["request_id"], supplier, products)
            states[supplier] |= {"next_cursor": 0, "completed": True}
            committed_batch_ids.add(request["batch_id"])
    return runs, ledger, states


def admit_crawl_requests(tables):
    """Yield each request's admission result, using '*' as a placeholder for generated batch IDs."""
    for request in tables["crawl_requests"]:
        is_admitted = _get_admission_verdict(request) == "admitted"
        yield {
            "request_id": request["request_id"],
            "host": _parse_host(request["url"]),
            "verdict": _get_admission_verdict(request),
            "effective_batch_id": (request["batch_id"] or "*") if is_admitted else None,
            "batch_id_generated": is_admitted and not request["batch_id"],
        }


def page_envelopes(tables):
    columns = (
        "request_id page response_id attempts page_state item_count next_page".split()
    )
    return [pick(page, *columns) for page in _read_pages(tables).values()]


def page_chain_walk(tables):
    pages = _read_pages(tables)
    for request in tables["crawl_requests"]:
        visited, ending = _traverse_pages(request, pages)
        for step, page in enumerate(visited, 1):
            yield pick(page, "page", "item_count") | {
                "request_id": request["request_id"],
                "step": step,
                "ending": ending if step == len(visited) else None,
            }


def json_page_items(tables):
    columns = ("request_id", "page", "supplier", "source_kind", "etag", "last_modified")
    for page in _read_pages(tables, JSON_KINDS).values():
        for ordinal, item in enumerate(page["items"]):
            yield pick(page, *columns) | {
                "ordinal": ordinal,
                "item": dump(item),
                "field_names": sorted(item) if isinstance(item, dict) else None,
                "external_id": get_external_id(item),
            }


def html_product_cards(tables):
    for page in _read_pages(tables, ["html"]).values():
        for ordinal, card in enumerate(page["items"]):
            yield pick(page, "request_id", "page", "supplier") | {
                "ordinal": ordinal,
                "field_names": sorted(card),
                **{name: card.get(name) for name in ("external_id", *ATTRIBUTES)},
            }


def _canonicalize_json(value):
    if isinstance(value, dict):
        return frozenset(
            (key, _canonicalize_json(child)) for key, child in value.items()
        )
    if isinstance(value, list):
        return tuple(map(_canonicalize_json, value))
    scalar = json.loads(value) if isinstance(value, JsonNumber) else value
    return type(scalar), scalar


def unchanged_pages(tables):
    """Compare each valid JSON page with the supplier's previous version of that page.

    ``page_fingerprint`` is opaque: two values are equal if and only if the items are equal.
    """
    latest_pages = {}
    pages = _read_pages(tables, JSON_KINDS).values()
    for page in distinct(pages, "requested_at", "request_id", "page"):
        if page["page_state"] == "ok" and page["supplier"] is not None:
            previous = latest_pages.get((page["supplier"], page["page"]))
            latest_pages[page["supplier"], page["page"]] = page
            yield pick(page, "request_id", "page", "supplier") | {
                "previous_request_id": previous and previous["request_id"],
                "same_etag": previous and previous["etag"] == page["etag"] != "",
                "same_items": previous
                and _canonicalize_json(previous["items"])
                == _canonicalize_json(page["items"]),
                "page_fingerprint": _canonicalize_json(page["items"]),
            }


def compute_body_metadata(body):
    if body is None:
        return {"response_sha256": None, "response_bytes": None}
    return {
        "response_sha256": sha256(body.encode()).hexdigest(),
        "response_bytes": len(body.encode()),
    }


def response_provenance(tables):
    header_columns = ("etag", "last_modified", "content_type")
    for origin in ("feed", "catalog"):
        for response in distinct(tables[f"{origin}_responses"], "response_id"):
            yield pick(response, "response_id", "status_code") | {
                "origin": origin,
                **compute_body_metadata(response["body"]),
                **{
                    name: header(response, name.replace("_", "-"))
                    for name in header_columns
                },
            }


def source_reliability(tables):
    attempts = group_by(
        distinct(tables["feed_responses"], "response_id"), "request_id", "page"
    )
    for supplier, pages in group_by(_read_pages(tables).values(), "supplier").items():
        page_attempts = [attempts[page["request_id"], page["page"]] for page in pages]
        status_codes = [
            attempt["status_code"] for page in page_attempts for attempt in page
        ]
        success_flags = [
            [is_successful(resp) or resp["status_code"] == 304 for resp in page]
            for page in page_attempts
        ]
        if supplier:
            yield {
                "supplier": supplier,
                "attempts": len(status_codes),
                "throttled": status_codes.count(429),
                "timeouts": status_codes.count(None),
                "pages": len(pages),
                "pages_saved_by_retry": sum(
                    flags[-1] and not all(flags) for flags in success_flags
                ),
                "pages_lost": sum(not flags[-1] for flags in success_flags),
                "failure_rate": rate(
                    sum(flags.count(False) for flags in success_flags),
                    len(status_codes),
                ),
            }


def crawl_json_feeds(tables):
    columns = ("request_id", "supplier", "outcome", "pages_staged", "rows_staged")
    return [
        pick(run, *columns) | count_delta_kinds(run["deltas"])
        for run in _crawl(tables, JSON_KINDS)[0]
    ]


def crawl_html_feeds(tables):
    return [
        to_typed_row(entry["product"])
        | pick(entry, "missing", "versions")
        | {"last_request_id": entry["last"]}
        for entry in _crawl(tables, ["html"])[1].entries()
    ]


def crawl_dynamic_feeds(tables):
    return [
        pick(run, "request_id")
        | pick(delta, "supplier", "external_id", "occurrence", "kind")
        for run in _crawl(tables, ["dynamic"])[0]
        for delta in run["deltas"]
    ]


def crawl_states(tables):
    runs, _, states = _crawl(tables, ALL_KINDS)
    return [
        states[supplier]
        | {"supplier": supplier, "last_outcome": supplier_runs[-1]["outcome"]}
        for supplier, supplier_runs in group_by(runs, "supplier").items()
        if supplier
    ]


def _get_failure_cause(page, ending):
    """Return the failure cause, item ordinal and detail for a crawl that stopped on this page."""
    if ending == "fault":
        priority = [
            "not_object",
            "missing_fields",
            "invalid_price",
            "invalid_stock",
            "duplicate_id",
        ]
        item_faults = enumerate(page_faults(page["items"]))
        faults = [
            (name, i, details[name])
            for i, details in item_faults
            for name in priority
            if name in details
        ]
        return min(faults, key=lambda fault: fault[0] == "duplicate_id")
    if ending == "http_error" and page["status_code"] is None:
        ending = "timeout"
    elif ending == "drift":
        parsed = load(page["body"])
        kind = page["source_kind"]
        has_envelope = kind in JSON_KINDS and isinstance(parsed, dict)
        causes = {
            "no_cards": kind == "html",
            "invalid_json": parsed is UNPARSEABLE,
            "no_items_list": not (
                has_envelope and isinstance(parsed.get("items"), list)
            ),
            "bad_next_page": True,
        }
        ending = next(filter(causes.get, causes))
    return ending, None, None


def crawl_failures(tables):
    for run in _crawl(tables, ALL_KINDS)[0]:
        if run["outcome"] in ("schema_changed", "source_unavailable"):
            page = run["ended"][0]
            yield pick(run, "request_id", "supplier") | {
                "error_code": run["outcome"].upper(),
                "page": page["page"],
                **dict(
                    zip(
                        ("cause", "ordinal", "detail"),
                        _get_failure_cause(*run["ended"]),
                        strict=True,
                    )
                ),
                "status_code": page.get("status_code"),
                "attempts": page.get("attempts", 0),
            }


def crawl_checkpoint_log(tables):
    for runs in group_by(_crawl(tables, ALL_KINDS)[0], "supplier").values():
        staged = [
            (run_index, page)
            for run_index, run in enumerate(runs)
            for page in run["staged"]
        ]
        for checkpoint_no, (run_index, page) in enumerate(staged, 1):
            commit_ids = (
                run["request_id"]
                for run in runs[run_index:]
                if run["outcome"] == "committed"
            )
            items_json = json.dumps(json.loads(dump(page["items"])), sort_keys=True)
            yield pick(page, "request_id", "page", "supplier") | {
                "checkpoint_no": checkpoint_no,
                "is_current": checkpoint_no == len(staged),
                "rows_staged": page["item_count"],
                "commit_request_id": next(commit_ids, None),
                "source_fingerprint": sha256(items_json.encode()).hexdigest(),
            }


def crawl_counters(tables):
    dated_runs = [
        run | {"run_date": run["requested_at"].date()}
        for run in _crawl(tables, ALL_KINDS)[0]
    ]
    for runs in group_by(dated_runs, "source_kind", "run_date").values():
        by_outcome = group_by(runs, "outcome")
        completed = len(by_outcome["committed"] + by_outcome["not_modified"])
        failed = len(by_outcome["schema_changed"] + by_outcome["source_unavailable"])
        yield pick(runs[0], "source_kind", "run_date") | {
            "requests": len(runs),
            "runs_completed": completed,
            "runs_failed": failed,
            "runs_skipped": len(runs) - completed - failed,
            "pages_ingested": sum(run["pages_staged"] for run in runs),
            "pages_in_committed_runs": sum(
                run["pages_staged"] for run in by_outcome["committed"]
            ),
            "error_rate": rate(failed, failed + completed),
        }


def stream_concurrent_crawls(tables):
    responses = group_by(tables["feed_responses"], "request_id")
    times_by_supplier = defaultdict(list)
    requests = []
    for request in distinct(tables["crawl_requests"], "requested_at", "request_id"):
        event_times = (
            []
            if request["supplier"] is None
            else times_by_supplier[request["supplier"]]
        )
        event_times.append(request["requested_at"])
        event_times += [
            response["fetched_at"] for response in responses[request["request_id"]]
        ]
        requests.append(request | {"ended_at": max(event_times)})
    for run in _crawl(
        tables | {"crawl_requests": requests}, ALL_KINDS, ["ended_at"], match=True
    )[0]:
        row = pick(run, "request_id", "supplier", "ended_at", "outcome")
        for decision in ("MATCH", "MANUAL_REVIEW", "NO_MATCH"):
            row[f"matches_{decision.lower()}"] = run.get("decisions", []).count(
                decision
            )
        yield row | count_delta_kinds(run["deltas"]) | {
            "pages_ingested": run["pages_staged"]
        }


def stream_stage_pages(tables):
    for page in _read_pages(tables).values():
        if page["page_state"] == "ok":
            invalid_count = sum(map(bool, page_faults(page["items"])))
            yield pick(
                page, "request_id", "page", "response_id", "supplier", "item_count"
            ) | {
                "faulty_items": invalid_count,
                "rows_staged": 0 if invalid_count else page["item_count"],
            }
