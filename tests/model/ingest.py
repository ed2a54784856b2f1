"""Reference model of a store that commits batches sequentially."""

import json
from collections import Counter, defaultdict
from datetime import UTC, datetime

from tests.model import matching, queues
from tests.model.items import (
    distinct,
    compute_fingerprint,
    group_by,
    landed,
    pick,
    build_product,
    to_typed_row,
)
from tests.model.matching import (
    DECISION_COLUMNS,
    decide_match,
    count_decisions,
    rank_candidates,
)

DELTA_KINDS = ("created", "updated", "unchanged", "restored", "missing")


def count_delta_kinds(deltas):
    counts = Counter(delta["kind"] for delta in deltas)
    return {kind: counts[kind] for kind in DELTA_KINDS}


class Ledger:
    def __init__(self, stored_products=()):
        self.shelves = defaultdict(dict)
        for row in stored_products:
            entry = {"product": json.loads(row["payload"]), "last": None, "versions": 0}
            self.shelves[row["supplier"]][row["external_id"]] = entry | pick(
                row, "missing"
            )

    def entries(self):
        return [
            entry
            for entries_by_id in self.shelves.values()
            for entry in entries_by_id.values()
        ]

    def decide(self, products):
        catalog = [entry["product"] for entry in self.entries() if not entry["missing"]]
        return [decide_match(rank_candidates(product, catalog)) for product in products]

    def commit(self, label, supplier, products):
        """Upsert ``products`` and mark the supplier's other products as missing.

        Return the upsert deltas in input order, then the newly missing ones sorted by ID.
        """
        entries_by_id = self.shelves[supplier]
        occurrences = Counter()
        deltas = []
        for product in products:
            external_id = product["external_id"]
            previous = entries_by_id.get(external_id, {"versions": 0})
            if "product" not in previous:
                kind = "created"
            elif previous["missing"]:
                kind = "restored"
            else:
                kind = "unchanged" if previous["product"] == product else "updated"
            occurrences[external_id] += 1
            entries_by_id[external_id] = dict(
                product=product,
                missing=False,
                last=label,
                versions=previous["versions"] + 1,
            )
            deltas.append((external_id, occurrences[external_id], kind, product))
        for external_id in sorted(entries_by_id.keys() - occurrences.keys()):
            if not entries_by_id[external_id]["missing"]:
                entries_by_id[external_id]["missing"] = True
                deltas.append(
                    (external_id, 1, "missing", entries_by_id[external_id]["product"])
                )
        columns = ("supplier", "external_id", "occurrence", "kind", "product")
        return [dict(zip(columns, (supplier, *delta), strict=True)) for delta in deltas]


def _validate_batches(tables):
    rows_by_batch = group_by(landed(tables), "batch_id")
    for batch in distinct(tables["crawl_batches"], "created_at", "batch_id"):
        rows = staged = rows_by_batch[batch["batch_id"]]
        first_bad_page = min(
            (row["page"] for row in rows if row["faults"]), default=None
        )
        if batch["status"] == "committed":
            verdict, first_bad_page, staged = "duplicate", None, []
        elif first_bad_page is not None:
            verdict = "rejected"
            staged = [row for row in rows if row["page"] < first_bad_page]
        else:
            verdict = "accepted" if batch["status"] == "fetched" else "interrupted"
        yield batch | {
            "verdict": verdict,
            "first_bad_page": first_bad_page,
            "landed": rows,
            "staged": staged,
        }


def _assign_rows_to_commits(tables):
    """Yield ``(batch, applied_rows)`` per accepted batch, then ``(None, uncommitted_rows)``."""
    pending_by_supplier = defaultdict(list)
    for batch in _validate_batches(tables):
        pending_by_supplier[batch["supplier"]] += batch["staged"]
        if batch["verdict"] == "accepted":
            yield batch, pending_by_supplier.pop(batch["supplier"])
    yield None, [row for rows in pending_by_supplier.values() for row in rows]


def _ingest(tables, match=False, before=None):
    ledger = Ledger(tables["stored_products"])
    commits = []
    for batch, rows in _assign_rows_to_commits(tables):
        if batch and (before is None or batch["created_at"] < before):
            products = [build_product(batch["supplier"], row["value"]) for row in rows]
            decisions = ledger.decide(products) if match else []
            deltas = ledger.commit(batch["batch_id"], batch["supplier"], products)
            deltas = [delta | pick(batch, "batch_id") for delta in deltas]
            matches = [
                deltas[index] | decision for index, decision in enumerate(decisions)
            ]
            commits.append(batch | {"rows": rows, "deltas": deltas, "matches": matches})
    return ledger, commits


_ROW_KEY = ("batch_id", "supplier", "external_id", "occurrence")


def batch_verdicts(tables):
    for batch in _validate_batches(tables):
        row = pick(batch, "batch_id", "supplier", "verdict", "first_bad_page")
        for stage in ("landed", "staged"):
            row[f"pages_{stage}"] = len(group_by(batch[stage], "page"))
            row[f"rows_{stage}"] = len(batch[stage])
        yield row


def carry_over_staged(tables):
    for batch, rows in _assign_rows_to_commits(tables):
        for commit_order, row in enumerate(rows, 1):
            yield pick(row, "batch_id", "page", "ordinal", "supplier") | {
                "external_id": build_product("", row["value"])["external_id"],
                "commit_batch_id": batch and batch["batch_id"],
                "commit_order": batch and commit_order,
            }


def ingest_batches(tables):
    return [
        pick(delta, *_ROW_KEY, "kind")
        for commit in _ingest(tables)[1]
        for delta in commit["deltas"]
    ]


def merge_products(tables):
    return [
        to_typed_row(entry["product"])
        | {"missing": entry["missing"], "last_batch_id": entry["last"]}
        for entry in _ingest(tables)[0].entries()
    ]


def ingest_matches(tables):
    commits = _ingest(tables, match=True)[1]
    return [
        pick(row, *_ROW_KEY, *DECISION_COLUMNS)
        for commit in commits
        for row in commit["matches"]
    ]


def ingest_review_queue(tables):
    for commit in _ingest(tables, match=True)[1]:
        review_rows = [
            row for row in commit["matches"] if row["decision"] == "MANUAL_REVIEW"
        ]
        for first, *_ in group_by(review_rows, "external_id").values():
            yield pick(first, "batch_id", "candidates", "confidence") | {
                "source_key": f"{first['supplier']}:{first['external_id']}",
                "decision": "pending",
            }


def deliver_erp_packets(tables):
    for commit in _ingest(tables, match=True)[1]:
        for ordinal, row in enumerate(commit["matches"]):
            yield pick(row["product"], "supplier", "external_id", "price", "stock") | {
                "batch_id": commit["batch_id"],
                "ordinal": ordinal,
                "route": "review" if row["decision"] == "MANUAL_REVIEW" else "staging",
                "fingerprint": compute_fingerprint(row["product"]),
            }


def lookup_products(tables):
    (ledger, commits), history = _ingest(tables), defaultdict(list)
    current = {
        (x["supplier"], x["external_id"]): x["payload"]
        for x in tables["stored_products"]
    }
    for row in distinct(tables["stored_snapshots"], "snapshot_id"):
        history[row["supplier"], row["external_id"]].append(
            (row["batch_id"], row["payload"])
        )
    for row in (
        row
        for commit in commits
        for row in commit["deltas"]
        if row["kind"] != "missing"
    ):
        key = row["supplier"], row["external_id"]
        current[key] = json.dumps(row["product"], sort_keys=True)
        history[key].append((row["batch_id"], current[key]))
    review_keys = {
        x["source_key"] for x in tables["review_actions"] if x["action_kind"] == "add"
    }
    for source_key in review_keys - {None}:
        supplier, external_id = key = (*source_key.split(":", 1), None)[:2]
        missing = ledger.shelves[supplier].get(external_id, {}).get("missing")
        for version, (batch_id, payload) in list(enumerate(history[key], 1)) or [
            (0, (None, None))
        ]:
            yield {
                "source_key": source_key,
                "version_no": version,
                "batch_id": batch_id,
                "payload": payload,
                "product_state": {True: "missing", False: "live", None: "unknown"}[
                    missing
                ],
                "equals_current": payload is not None and payload == current.get(key),
            }


def run_review_cycle(tables):
    queue = [
        row | {"origin": "stored"}
        for row in distinct(tables["stored_reviews"], "review_id")
    ]
    start_times = {
        batch["batch_id"]: batch["created_at"] for batch in tables["crawl_batches"]
    }
    new_reviews = [
        row | {"at": start_times[row["batch_id"]]}
        for row in ingest_review_queue(tables)
    ]
    for row in distinct(new_reviews, "at", "batch_id", "source_key"):
        review_id = queue[-1]["review_id"] + 1 if queue else 1
        review_fields = {
            "review_id": review_id,
            "candidates": json.dumps(row["candidates"]),
        }
        queue.append(row | review_fields | {"origin": "ingest", "resolution": None})
    queue = queues.append_reviews(tables | {"stored_reviews": queue})
    products = [
        x | {"key": f"{x['supplier']}:{x['external_id']}"}
        for x in merge_products(tables)
    ]
    by_key = group_by(products, "key")
    for review in queues.answered(tables | {"stored_reviews": queue})[0].values():
        states = [
            "missing" if row["missing"] else "live"
            for row in by_key[review["source_key"]]
        ]
        yield pick(review, "review_id", "source_key", "decision", "resolution") | {
            "origin": review.get("origin", "added"),
            "batch_id": review.get("batch_id"),
            "candidates": json.loads(review["candidates"]),
            "product_state": min(states, default="unknown"),
        }


def refresh_matches(tables):
    ledgers = Ledger(tables["stored_products"]), _ingest(tables)[0]
    catalogs = [
        [x["product"] for x in ledger.entries() if not x["missing"]]
        for ledger in ledgers
    ]
    old, new = (
        matching.match_catalog_with_settings(matching.SETTINGS["standard"], x)
        for x in catalogs
    )
    fields = ("supplier", "external_id", "sku", "manufacturer_sku", "brand", "name")
    unchanged = set.intersection(
        *(set(group_by(catalog, *fields)) for catalog in catalogs)
    )
    unchanged = {values[:2] for values in unchanged}
    for key in old.keys() | new.keys():
        states = {"old": old.get(key, {}), "new": new.get(key, {})}
        ties = [
            set(group_by(state.get("tied", []), *matching.PAIR_KEY))
            for state in states.values()
        ]
        change_flags = {
            "entered": key not in old,
            "left": key not in new,
            "redecided": states["old"].get("decision") != states["new"].get("decision"),
            "retargeted": ties[0] != ties[1],
        }
        if any(change_flags.values()):
            yield dict(zip(fields[:2], key, strict=True)) | {
                "change_kind": next(filter(change_flags.get, change_flags)),
                "own_change": key not in unchanged,
                **{
                    f"{prefix}_{column}": state.get(column)
                    for prefix, state in states.items()
                    for column in DECISION_COLUMNS
                    if column != "confidence"
                },
            }


def restart_ingest(tables):
    suppliers = {
        row["supplier"] for row in tables["stored_products"] + tables["crawl_batches"]
    }
    phases = {
        "stopped": datetime(2025, 3, 16, tzinfo=UTC),
        "resumed": None,
        "repeated": None,
    }
    for phase, cutoff in phases.items():
        ledger, commits = _ingest(tables, before=cutoff)
        by_supplier = group_by(commits, "supplier")
        for supplier in suppliers:
            missing_flags = [
                entry["missing"] for entry in ledger.shelves[supplier].values()
            ]
            yield {
                "phase": phase,
                "supplier": supplier,
                "live_products": missing_flags.count(False),
                "missing_products": missing_flags.count(True),
                "commits": len(by_supplier[supplier]),
                "snapshots": sum(
                    len(commit["rows"]) for commit in by_supplier[supplier]
                ),
                "deltas": sum(
                    len(commit["deltas"]) for commit in by_supplier[supplier]
                ),
            }


def stream_commit_batches(tables):
    for commit in _ingest(tables)[1]:
        yield pick(commit, "batch_id", "supplier") | {
            "rows_applied": len(commit["rows"]),
            "rows_carried": sum(
                row["batch_id"] != commit["batch_id"] for row in commit["rows"]
            ),
            **count_delta_kinds(commit["deltas"]),
        }


def custom_source_ingest(tables):
    commits = _ingest({**tables, "stored_products": []})[1]
    deltas_by_batch = {commit["batch_id"]: commit["deltas"] for commit in commits}
    commit_id_by_batch = {
        row["batch_id"]: commit["batch_id"]
        for commit in commits
        for row in [commit, *commit["rows"]]
    }
    statuses = {"accepted": "committed", "duplicate": "skipped"}
    for batch in batch_verdicts(tables):
        yield pick(batch, "batch_id", "supplier", "pages_staged", "rows_staged") | {
            "source": "archive",
            "status": statuses.get(batch["verdict"], "failed"),
            "outcome": batch["verdict"],
            "applied_in": commit_id_by_batch.get(batch["batch_id"]),
            **count_delta_kinds(deltas_by_batch.get(batch["batch_id"], [])),
        }


def ingest_metrics(tables):
    decisions_by_supplier = group_by(ingest_matches(tables), "supplier")
    rows_by_commit = group_by(carry_over_staged(tables), "supplier", "commit_batch_id")
    for supplier, batches in group_by(batch_verdicts(tables), "supplier").items():
        verdicts = Counter(batch["verdict"] for batch in batches)
        yield count_decisions(decisions_by_supplier[supplier]) | {
            "supplier": supplier,
            "runs_completed": verdicts["accepted"],
            "runs_failed": verdicts["rejected"] + verdicts["interrupted"],
            "pages_ingested": sum(batch["pages_staged"] for batch in batches),
            "rows_waiting": len(rows_by_commit[supplier, None]),
        }
