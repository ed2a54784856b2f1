"""Reference model for public catalogs: search responses, runs and bulk exports."""

import csv
import re
from collections import Counter
from itertools import pairwise

from tests.model.crawls import compute_body_metadata, header, is_successful
from tests.model.ingest import Ledger, count_delta_kinds
from tests.model.items import (
    ATTRIBUTES,
    UNPARSEABLE,
    distinct,
    group_by,
    load,
    pick,
    build_product,
    rate,
    text_or_empty,
)
from tests.model.matching import DECISION_COLUMNS, count_decisions

DESCRIPTION_COLUMNS = ("sku", "name", "brand", "url", "source_updated_at")
SKIP_REASONS = ("not_object", "missing_code", "missing_product_name")
CSV_HEADER = "code,product_name,brands,quantity,last_modified_t,url".split(",")


def _build_registry(tables):
    return {
        row["source_slug"]: row
        for row in distinct(tables["catalog_sources"], "run_order")
    }


def _map_record(record, base_url):
    empty_row = dict.fromkeys(("external_id", *ATTRIBUTES))
    if not isinstance(record, dict):
        return empty_row | {"skip_reason": "not_object"}
    code, name, brand, _, modified, url = (
        text_or_empty(record.get(key)) for key in CSV_HEADER
    )
    code, name = code.strip(), name.strip()
    if "" in (code, name):
        return empty_row | {
            "skip_reason": "missing_product_name" if code else "missing_code"
        }
    values = (code, code, "", name, brand, None, "", "0", "catalog_item")
    values += (url or f"{base_url}/product/{code}", modified)
    return dict(zip(empty_row, values, strict=True), skip_reason=None)


def _validate_response(response, base_url=""):
    body = load(response["body"]) if is_successful(response) else None
    result = response | {"field_names": None, "absent_fields": None, "records": []}
    if not is_successful(response):
        return result | {
            "verdict": (
                "not_modified" if response["status_code"] == 304 else "http_error"
            )
        }
    if not isinstance(body, dict):
        return result | {"verdict": "invalid_json"}
    if not isinstance(body.get("products"), list):
        return result | {"verdict": "not_a_list"}
    field_names = set().union(
        *(item for item in body["products"] if isinstance(item, dict))
    )
    missing = [name for name in ("code", "product_name") if name not in field_names]
    records = [_map_record(item, base_url) for item in body["products"]]
    id_counts = Counter(
        record["external_id"] for record in records if not record["skip_reason"]
    )
    has_duplicates = max(id_counts.values(), default=0) > 1
    return result | {
        "field_names": sorted(field_names),
        "absent_fields": missing,
        "records": records,
        "verdict": (
            "missing_fields"
            if missing
            else "duplicate_id" if has_duplicates else "accepted"
        ),
    }


def _validate_registered_responses(tables):
    registry = _build_registry(tables)
    return [
        _validate_response(response, registry[response["source_slug"]]["base_url"])
        for response in distinct(
            tables["catalog_responses"], "retrieved_at", "response_id"
        )
        if response["source_slug"] in registry
    ]


def _build_products(slug, records):
    return [
        build_product(slug, record) for record in records if not record["skip_reason"]
    ]


def catalog_response_gate(tables):
    columns = (
        "response_id",
        "run_id",
        "source_slug",
        "verdict",
        "field_names",
        "absent_fields",
    )
    return [
        pick(_validate_response(response), *columns)
        for response in tables["catalog_responses"]
    ]


def map_catalog_records(tables):
    return [
        pick(response, "response_id", "source_slug") | record | {"ordinal": ordinal}
        for response in _validate_registered_responses(tables)
        for ordinal, record in enumerate(response["records"])
    ]


def catalog_source_shares(tables):
    responses = group_by(
        _validate_registered_responses(tables), "source_slug", "verdict"
    )
    rows = []
    for slug, source in _build_registry(tables).items():
        accepted = responses[slug, "accepted"]
        reasons = Counter(
            record["skip_reason"] for resp in accepted for record in resp["records"]
        )
        rows.append(
            pick(source, "source_slug", "source_label")
            | pick(reasons, *SKIP_REASONS)
            | {
                "responses": len(accepted),
                "records_accepted": reasons[None],
                "records_skipped": reasons.total() - reasons[None],
            }
        )
    max_count = max((row["records_accepted"] for row in rows), default=0)
    return [
        row
        | {
            "bar_width": (
                500 * row["records_accepted"] / max_count if max_count else None
            )
        }
        for row in rows
    ]


def accumulate_catalog_samples(tables):
    samples = [
        product | pick(response, "source_slug", "retrieved_at")
        for response in _validate_registered_responses(tables)
        if response["verdict"] == "accepted"
        for product in _build_products(response["source_slug"], response["records"])
    ]
    for history in group_by(samples, "source_slug", "external_id").values():
        yield pick(history[-1], "source_slug", "external_id", *DESCRIPTION_COLUMNS) | {
            "first_seen_at": history[0]["retrieved_at"],
            "last_seen_at": history[-1]["retrieved_at"],
            "sightings": len(history),
            "updates": sum(
                pick(a, *DESCRIPTION_COLUMNS) != pick(b, *DESCRIPTION_COLUMNS)
                for a, b in pairwise(history)
            ),
        }


def _replay_runs(tables):
    """Yield each run's per-source result rows and all products stored after that run."""
    responses = group_by(
        _validate_registered_responses(tables), "run_id", "source_slug"
    )
    ledger = Ledger()
    for run_id in group_by(
        distinct(tables["catalog_responses"], "retrieved_at", "run_id"), "run_id"
    ):
        rows = []
        for slug, source in _build_registry(tables).items():
            (response,) = responses[run_id, slug] or [{"verdict": "no_response"}]
            is_accepted = response["verdict"] == "accepted"
            records = response["records"] if is_accepted else []
            products = _build_products(slug, records)
            rows.append(
                pick(source, "source_slug", "source_label")
                | compute_body_metadata(response["body"] if is_accepted else None)
                | count_decisions(ledger.decide(products))
                | count_delta_kinds(
                    ledger.commit(run_id, slug, products) if is_accepted else []
                )
                | {
                    "run_id": run_id,
                    "verdict": response["verdict"],
                    "records_returned": len(records),
                    "records_accepted": len(products),
                    "records_skipped": len(records) - len(products),
                }
            )
        if rows:
            yield rows, [entry["product"] for entry in ledger.entries()]


def public_catalog_run(tables):
    return [row for rows, _ in _replay_runs(tables) for row in rows]


def public_catalog_summary(tables):
    for rows, products in _replay_runs(tables):
        failed = [
            row for row in rows if row["verdict"] not in ("accepted", "not_modified")
        ]
        accepted_count, auto_match_count, review_count = (
            sum(row[name] for row in rows)
            for name in ("records_accepted", "exact_auto", "manual_review")
        )
        yield {
            "run_id": rows[0]["run_id"],
            "sources_attempted": len(rows),
            "sources_succeeded": len(rows) - len(failed),
            "sources_failed": len(failed),
            "errors": [f"{row['source_slug']}:{row['verdict']}" for row in failed],
            "records_accepted": accepted_count,
            "exact_auto_matches": auto_match_count,
            "manual_review": review_count,
            "unique_source_keys": len(products),
            "unique_normalized_skus": len(group_by(products, "sku")),
            "manual_review_rate": rate(review_count, accepted_count),
            "error_rate": rate(len(failed), len(rows)),
        }


def _parse_page_sizes(url):
    parameters = (url or "").partition("#")[0].partition("?")[2].split("&")
    return [
        int(param[10:])
        for param in parameters
        if re.fullmatch("page_size=[0-9]{1,9}", param)
    ]


def compare_catalog_runs(tables):
    responses, previous = (
        group_by(_validate_registered_responses(tables), "run_id"),
        None,
    )
    checks = {
        "same_request": "request_url",
        "same_body": "body",
        "same_fields": "field_names",
    }
    for rows, _ in _replay_runs(tables):
        run_responses = responses[rows[0]["run_id"]]
        timestamps = [resp["retrieved_at"] for resp in run_responses]
        accepted = {
            resp["source_slug"]: resp
            for resp in run_responses
            if resp["verdict"] == "accepted"
        }
        comparison = dict.fromkeys(
            ["previous_run_id", "sources_compared", *checks, "comparable"]
        )
        if previous:
            pairs = [
                (accepted[slug], resp)
                for slug, resp in previous[1].items()
                if slug in accepted
            ]
            comparison = {
                name: sum(a[col] == b[col] for a, b in pairs)
                for name, col in checks.items()
            }
            counts = {
                len(accepted),
                len(previous[1]),
                comparison["same_request"],
                comparison["same_fields"],
            }
            comparison["comparable"] = bool(pairs) and len(counts) == 1
            comparison |= {
                "previous_run_id": previous[0],
                "sources_compared": len(pairs),
            }
        previous = rows[0]["run_id"], accepted
        yield comparison | {
            "run_id": rows[0]["run_id"],
            "page_size": max(
                (
                    n
                    for resp in run_responses
                    for n in _parse_page_sizes(resp["request_url"])
                ),
                default=None,
            ),
            "fetch_seconds": (
                (max(timestamps) - min(timestamps)).total_seconds()
                if run_responses
                else None
            ),
            "runs_completed": sum(
                resp["verdict"] in ("accepted", "not_modified")
                for resp in run_responses
            ),
            "pages_ingested": len(accepted),
            "matches_match": sum(row["exact_auto"] for row in rows),
            "matches_manual_review": sum(row["manual_review"] for row in rows),
            "matches_no_match": sum(row["no_match"] for row in rows),
        }


def _parse_csv_record(line):
    if '"' in re.sub(r'(?<![^,])"(?:[^"]|"")*"(?![^,])', "", line):
        return None
    try:
        (fields,) = csv.reader([line], strict=True)
        return dict(zip(CSV_HEADER, fields, strict=True))
    except (csv.Error, ValueError):
        return None


def _get_modified_time(product):
    modified = product["source_updated_at"]
    return int(modified) if re.fullmatch("[+-]?[0-9]+", modified) else float("-inf")


def _load_exports(tables, file_format, parse_line, first_line):
    registry, products = _build_registry(tables), []
    for line in distinct(tables["catalog_export_lines"], "export_id", "line_no"):
        slug = line["source_slug"]
        if (
            line["file_format"] == file_format
            and slug in registry
            and line["line_no"] >= first_line
        ):
            products += _build_products(
                slug,
                [
                    _map_record(
                        parse_line(line["line_text"]), registry[slug]["base_url"]
                    )
                ],
            )
    for (slug, _), versions in group_by(products, "supplier", "external_id").items():
        latest = max(
            versions,
            key=lambda row: (
                _get_modified_time(row),
                *pick(row, *DESCRIPTION_COLUMNS[1:]).values(),
            ),
        )
        yield pick(latest, "external_id", *DESCRIPTION_COLUMNS) | {
            "source_slug": slug,
            "records": len(versions),
        }


def load_jsonl_exports(tables):
    return _load_exports(tables, "jsonl", load, first_line=1)


def load_csv_exports(tables):
    return _load_exports(tables, "csv", _parse_csv_record, first_line=2)


def _reconcile_files(tables):
    """Return the reconciliation counts for each file and the loaded products."""
    registry = _build_registry(tables)
    stats_by_file = {}
    records = []
    loaded = []
    statuses = (
        "unregistered",
        "header",
        "blank",
        "malformed",
        "skipped",
        "superseded",
        "loaded",
    )
    for copies in group_by(
        tables["catalog_export_lines"], "export_id", "line_no"
    ).values():
        line = copies[0]
        file_key = pick(copies[0], "export_id", "source_slug", "file_format")
        slug = line["source_slug"]
        text = line["line_text"]
        is_csv = line["file_format"] == "csv"
        parsed = (_parse_csv_record(text) or UNPARSEABLE) if is_csv else load(text)
        mapped = _map_record(parsed, registry.get(slug, {}).get("base_url"))
        checks = (
            slug not in registry,
            is_csv and line["line_no"] <= 1,
            not text.strip(" \t"),
        )
        status = statuses[
            [*checks, parsed is UNPARSEABLE, bool(mapped["skip_reason"]), True].index(
                True
            )
        ]
        initial_stats = file_key | dict.fromkeys(("lines", "copies", *statuses), 0)
        file_stats = stats_by_file.setdefault(tuple(file_key.values()), initial_stats)
        for name, count in (("lines", 1), ("copies", len(copies) - 1), (status, 1)):
            file_stats[name] += count
        if status == "superseded":
            product = build_product(slug, mapped)
            version_key = (
                _get_modified_time(product),
                *pick(product, *DESCRIPTION_COLUMNS[1:]).values(),
            )
            rank = (*version_key, -line["export_id"], -line["line_no"])
            records.append(product | {"account": file_stats, "rank": rank})
    for versions in group_by(records, "supplier", "external_id").values():
        loaded.append(max(versions, key=lambda row: row["rank"]))
        file_stats = loaded[-1]["account"]
        file_stats["superseded"] -= 1
        file_stats["loaded"] += 1
    return stats_by_file.values(), loaded


def reconcile_exports(tables):
    return _reconcile_files(tables)[0]


def match_catalog_exports(tables):
    ledger = Ledger()
    loaded = group_by(_reconcile_files(tables)[1], "supplier")
    for slug in _build_registry(tables):
        for product, outcome in zip(
            loaded[slug], ledger.decide(loaded[slug]), strict=True
        ):
            identifiers = pick(product, "external_id", "sku") | {"source_slug": slug}
            yield identifiers | pick(outcome, *DECISION_COLUMNS, "reasons")
        ledger.commit(slug, slug, loaded[slug])


def verify_catalog_archive(tables):
    """Yield the expected archive rows, excluding the duration column."""
    for response in (
        resp
        for resp in _validate_registered_responses(tables)
        if resp["verdict"] == "accepted"
    ):
        headers = {
            name: header(response, name)
            for name in ("etag", "last-modified", "content-type")
        }
        yield pick(response, "run_id", "source_slug", "request_url", "field_names") | {
            "http_status": response["status_code"],
            "license": _build_registry(tables)[response["source_slug"]]["license"],
            **{name.replace("-", "_"): value for name, value in headers.items()},
            **dict(
                zip(
                    ("raw_sha256", "raw_bytes"),
                    compute_body_metadata(response["body"]).values(),
                )
            ),
            "raw_state": "intact",
        }


def latest_catalog_page(tables):
    columns = ("source_slug", "external_id", "name", "brand", "source_updated_at")
    for products in group_by(load_jsonl_exports(tables), "source_slug").values():
        page = sorted(
            products, key=lambda row: (-_get_modified_time(row), row["external_id"])
        )[:12]
        yield from (
            pick(row, *columns) | {"row_no": row_no}
            for row_no, row in enumerate(page, 1)
        )
