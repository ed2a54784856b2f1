"""Reference model for the review queue and ERP imports."""

import json

from tests.model.items import distinct, group_by, get_external_id, load, pick
from tests.model.matching import stored


def _get_actions(tables, kind):
    actions = distinct(tables["review_actions"], "submitted_at", "action_id")
    return [action for action in actions if action["action_kind"] == kind]


def answered(tables):
    reviews = {
        row["review_id"]: row | {"action_id": None} for row in tables["stored_reviews"]
    }
    outcomes = []
    for action in _get_actions(tables, "resolve"):
        review = reviews.get(action["review_id"])
        if None in (action["review_id"], action["resolution"]):
            outcome = "invalid"
        elif not review:
            outcome = "not_found"
        elif review["decision"] == "pending":
            outcome = "applied"
            review.update(pick(action, "resolution", "action_id"), decision="resolved")
        else:
            outcome = "already_resolved"
        outcomes.append(pick(action, "action_id", "review_id") | {"outcome": outcome})
    return reviews, outcomes


def resolve_reviews(tables):
    reviews, outcomes = answered(tables)
    return [
        row | {"final_resolution": reviews.get(row["review_id"], {}).get("resolution")}
        for row in outcomes
    ]


def stream_review_resolutions(tables):
    columns = ("review_id", "source_key", "decision", "resolution", "action_id")
    return [pick(review, *columns) for review in answered(tables)[0].values()]


def append_reviews(tables):
    rows = [
        row | {"action_id": None}
        for row in distinct(tables["stored_reviews"], "review_id")
    ]
    for action in _get_actions(tables, "add"):
        if None not in (action["source_key"], action["candidates"]):
            review_id = rows[-1]["review_id"] + 1 if rows else 1
            new_review = {
                "review_id": review_id,
                "decision": "pending",
                "resolution": None,
            }
            rows.append(
                pick(action, "source_key", "candidates", "action_id") | new_review
            )
    return rows


def join_review_products(tables):
    """Left join reviews to stored products, adding ``supplier`` and the product as ``subject``."""
    products = {(p["supplier"], p["external_id"]): p for p in stored(tables)}
    for review in tables["stored_reviews"]:
        key = tuple(review["source_key"].split(":", 1))
        yield review | {"supplier": key[0], "subject": products.get(key)}


def expand_review_candidates(tables):
    """Yield each review once per candidate ID, with that ID and other suppliers' products for it."""
    products_by_id = group_by(stored(tables), "external_id")
    for review in join_review_products(tables):
        for candidate_id in set(json.loads(review["candidates"])):
            yield review, candidate_id, [
                p
                for p in products_by_id[candidate_id]
                if p["supplier"] != review["supplier"]
            ]


def review_worklist(tables):
    for review, candidate_id, candidates in expand_review_candidates(tables):
        if review["decision"] == "pending":
            product = review["subject"] or {}
            for candidate in candidates or [{}]:
                yield pick(review, "review_id", "source_key") | {
                    "candidate_id": candidate_id,
                    "candidate_supplier": candidate.get("supplier", ""),
                    "suppliers_with_id": len(candidates),
                    **{name: product.get(name) for name in ("name", "brand")},
                    **{
                        f"candidate_{name}": candidate.get(name)
                        for name in ("name", "brand", "missing")
                    },
                }


def review_backlog(tables):
    for supplier, reviews in group_by(join_review_products(tables), "supplier").items():
        pending, resolved = (
            group_by(reviews, "decision")[name] for name in ("pending", "resolved")
        )
        resolved_keys = {review["source_key"] for review in resolved}
        yield {
            "supplier": supplier,
            "pending": len(pending),
            "resolved": len(resolved),
            "pending_keys": len(group_by(pending, "source_key")),
            "pending_answered": sum(
                review["source_key"] in resolved_keys for review in pending
            ),
            "pending_stale": sum(
                not review["subject"] or review["subject"]["missing"]
                for review in pending
            ),
            "oldest_pending_id": min(
                (review["review_id"] for review in pending), default=None
            ),
        }


def _validate_packets(tables):
    accepted_batch_ids = set()
    for packet in distinct(tables["import_packets"], "received_at", "packet_id"):
        body = load(packet["body"])
        body = body if isinstance(body, dict) else {}
        batch_id = (
            body["batch_id"] or None if type(body.get("batch_id")) is str else None
        )
        status = "duplicate" if batch_id in accepted_batch_ids else "invalid"
        items = []
        if (
            batch_id
            and batch_id not in accepted_batch_ids
            and isinstance(body.get("items"), list)
        ):
            status, items = "accepted", body["items"]
            accepted_batch_ids.add(batch_id)
        yield {"packet_id": packet["packet_id"], "batch_id": batch_id}, status, items


def _is_ambiguous(item):
    return isinstance(item, dict) and item.get("ambiguous") is True


def import_erp_packets(tables):
    for packet, status, items in _validate_packets(tables):
        review_count = sum(map(_is_ambiguous, items))
        yield packet | {
            "status": status,
            "review_rows": review_count,
            "staged_rows": len(items) - review_count,
        }


def stream_import_routing(tables):
    for packet, _, items in _validate_packets(tables):
        for ordinal, item in enumerate(items):
            route = "review" if _is_ambiguous(item) else "staging"
            yield packet | {
                "ordinal": ordinal,
                "route": route,
                "external_id": get_external_id(item),
            }
