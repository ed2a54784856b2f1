"""Reference model for product store listings and snapshot history."""

import json
from datetime import UTC, datetime
from decimal import Decimal
from fractions import Fraction
from itertools import groupby, pairwise

from tests.model.ingest import Ledger, count_delta_kinds
from tests.model.items import (
    ATTRIBUTES,
    distinct,
    group_by,
    round_to_nine_places,
    pick,
    to_typed_row,
)

KEY = ("supplier", "external_id")


def _load_snapshots(tables):
    ordered = distinct(tables["stored_snapshots"], "snapshot_id")
    return [json.loads(row["payload"]) | row for row in ordered]


def _group_versions_by_key(tables):
    return group_by(_load_snapshots(tables), *KEY)


def _get_committed_batches(tables):
    """Yield committed batches in order, with their ``rows`` and the ``last`` row per external ID."""
    snapshots_by_batch = group_by(_load_snapshots(tables), "batch_id", "supplier")
    for batch in distinct(tables["crawl_batches"], "created_at", "batch_id"):
        if batch["status"] == "committed":
            rows = snapshots_by_batch[batch["batch_id"], batch["supplier"]]
            yield batch | {
                "rows": rows,
                "last": {row["external_id"]: row for row in rows},
            }


def _replay_commits(tables):
    ledger = Ledger()
    for batch in _get_committed_batches(tables):
        products = [json.loads(row["payload"]) for row in batch["rows"]]
        yield batch, ledger.commit(batch["batch_id"], batch["supplier"], products)


def export_products(tables):
    for row_no, row in enumerate(distinct(tables["stored_products"], *KEY), 1):
        product = json.loads(row["payload"])
        text_fields = {"price_text": product["price"], "stock_text": product["stock"]}
        yield to_typed_row(product) | text_fields | {
            "row_no": row_no,
            "missing": row["missing"],
        }


def snapshot_history(tables):
    for versions in _group_versions_by_key(tables).values():
        for version_no, row in enumerate(versions, 1):
            version_info = {
                "version_no": version_no,
                "is_latest": version_no == len(versions),
            }
            yield to_typed_row(row) | pick(
                row, "snapshot_id", "batch_id", "created_at"
            ) | version_info


def list_runs(tables):
    snapshots_by_batch = group_by(tables["stored_snapshots"], "batch_id")
    seen_suppliers = set()
    newest_first = reversed(distinct(tables["crawl_batches"], "created_at", "batch_id"))
    for row_no, batch in enumerate(newest_first, 1):
        rows = snapshots_by_batch[batch["batch_id"]]
        yield batch | {
            "row_no": row_no,
            "is_latest": batch["supplier"] not in seen_suppliers,
            "snapshots": len(rows),
            "products": len(group_by(rows, "external_id")),
            "committed_at": max((row["created_at"] for row in rows), default=None),
        }
        seen_suppliers.add(batch["supplier"])


def rebuild_delta_log(tables):
    log = []
    for batch, deltas in _replay_commits(tables):
        snapshot_ids = (row["snapshot_id"] for row in batch["rows"])
        for delta in deltas:
            lineage = {
                "batch_id": batch["batch_id"],
                "snapshot_id": next(snapshot_ids, None),
            }
            log.append(pick(delta, *KEY, "kind") | lineage)
    return [delta | {"row_no": row_no} for row_no, delta in enumerate(reversed(log), 1)]


def batch_churn(tables):
    live_counts = {}
    for batch, deltas in _replay_commits(tables):
        live_before = live_counts.get(batch["supplier"], 0)
        delta_counts = count_delta_kinds(deltas)
        live_counts[batch["supplier"]] = len(batch["last"])
        yield pick(batch, "batch_id", "supplier") | {
            **delta_counts,
            "live_before": live_before,
            "live_after": len(batch["last"]),
            "missing_share": (
                delta_counts["missing"] / live_before if live_before else None
            ),
            "suspect": 0 < live_before <= 2 * delta_counts["missing"],
        }


def catalog_as_of(tables):
    batches_as_of = (
        batch
        for batch in _get_committed_batches(tables)
        if batch["created_at"] <= datetime(2025, 2, 1, tzinfo=UTC)
    )
    return [
        to_typed_row(row) | pick(row, "batch_id", "snapshot_id")
        for batches in group_by(batches_as_of, "supplier").values()
        for row in batches[-1]["last"].values()
    ]


def product_validity_periods(tables):
    periods = []
    for batches in group_by(_get_committed_batches(tables), "supplier").values():
        open_periods = {}
        for batch in batches:
            for external_id, period in list(open_periods.items()):
                row = batch["last"].get(external_id)
                if row and row["payload"] == period["payload"]:
                    period["batches"] += 1
                else:
                    reason = "updated" if row else "missing"
                    open_periods.pop(external_id).update(
                        valid_to=batch["created_at"], end_reason=reason
                    )
            for external_id in batch["last"].keys() - open_periods.keys():
                open_periods[external_id] = pick(
                    batch["last"][external_id], "snapshot_id", *KEY, "payload"
                )
                open_periods[external_id] |= dict(
                    valid_from=batch["created_at"], valid_to=None, end_reason=None
                )
                open_periods[external_id]["batches"] = 1
                periods.append(open_periods[external_id])
    return periods


def field_changes(tables):
    for versions in _group_versions_by_key(tables).values():
        for old, new in pairwise(versions):
            changed_fields = [name for name in ATTRIBUTES if old[name] != new[name]]
            for name in changed_fields:
                yield pick(new, "snapshot_id", *KEY, "batch_id") | {
                    "field_name": name,
                    "old_value": old[name],
                    "new_value": new[name],
                    "timestamp_only": changed_fields == ["source_updated_at"],
                }


def price_changes(tables):
    for versions in _group_versions_by_key(tables).values():
        for old, new in pairwise(row for row in versions if row["price"] is not None):
            old_price = round_to_nine_places(old["price"])
            new_price = round_to_nine_places(new["price"])
            if old_price != new_price and pick(old, "currency", "unit") == pick(
                new, "currency", "unit"
            ):
                yield pick(new, "snapshot_id", *KEY, "currency") | {
                    "previous_snapshot_id": old["snapshot_id"],
                    "changed_at": new["created_at"],
                    "old_price": old_price,
                    "new_price": new_price,
                    "change_ratio": (
                        float(Fraction(new_price) / Fraction(old_price) - 1)
                        if old_price
                        else None
                    ),
                }


def stock_outages(tables):
    for versions in _group_versions_by_key(tables).values():
        periods = [
            list(rows)
            for _, rows in groupby(versions, lambda row: Decimal(row["stock"]) > 0)
        ]
        for period, (next_snapshot, *_) in pairwise([*periods, [None]]):
            if Decimal(period[0]["stock"]) <= 0:
                yield pick(period[0], *KEY) | {
                    "first_snapshot_id": period[0]["snapshot_id"],
                    "started_at": period[0]["created_at"],
                    "ended_at": next_snapshot and next_snapshot["created_at"],
                    "snapshots": len(period),
                    "restocked_to": next_snapshot
                    and round_to_nine_places(next_snapshot["stock"]),
                }


def rekeyed_products(tables):
    for batch, deltas in _replay_commits(tables):
        candidates = [
            delta["product"] | delta
            for delta in deltas
            if delta["kind"] in ("created", "missing")
        ]
        for (sku, _), group in group_by(candidates, "sku", "brand").items():
            if sku and [delta["kind"] for delta in group] == ["created", "missing"]:
                yield pick(group[0], "supplier", "sku", "brand") | {
                    "batch_id": batch["batch_id"],
                    "new_external_id": group[0]["external_id"],
                    "old_external_id": group[1]["external_id"],
                }


def audit_store(tables):
    versions = _group_versions_by_key(tables)
    products = group_by(tables["stored_products"], *KEY)
    live_rows = {
        batch["supplier"]: batch["last"] for batch in _get_committed_batches(tables)
    }
    for key in versions.keys() | products.keys():
        (product,), (*_, last_snapshot) = products.get(key, [None]), versions.get(
            key, [None]
        )
        problems = {"no_snapshot": not last_snapshot, "no_product": not product}
        if product and last_snapshot:
            problems["payload_differs"] = product["payload"] != last_snapshot["payload"]
            problems["flag_differs"] = product["missing"] == (
                key[1] in live_rows.get(key[0], ())
            )
        for problem in filter(problems.get, problems):
            finding = {
                "problem": problem,
                "last_snapshot_id": last_snapshot and last_snapshot["snapshot_id"],
            }
            yield pick(product or last_snapshot, *KEY) | finding


def stream_key_deltas(tables):
    for versions in _group_versions_by_key(tables).values():
        for old, new in pairwise([None, *versions]):
            is_unchanged = old and old["payload"] == new["payload"]
            yield pick(new, "snapshot_id", *KEY) | {
                "kind": (
                    "unchanged" if is_unchanged else "updated" if old else "created"
                ),
                "previous_snapshot_id": old and old["snapshot_id"],
            }


def stream_missing_products(tables):
    missing_events, latest_by_key = [], {}
    for batch, deltas in _replay_commits(tables):
        for delta in deltas:
            key = delta["supplier"], delta["external_id"]
            if delta["kind"] == "restored":
                latest_by_key[key]["restored_batch_id"] = batch["batch_id"]
            elif delta["kind"] == "missing":
                latest_by_key[key] = pick(delta, *KEY) | {
                    "missing_batch_id": batch["batch_id"],
                    "missing_since": batch["created_at"],
                    "restored_batch_id": None,
                }
                missing_events.append(latest_by_key[key])
    return missing_events
