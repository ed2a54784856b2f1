"""Reference model for brute-force pairwise matching and the outputs derived from it."""

import json
from collections import Counter, defaultdict
from decimal import Context
from difflib import SequenceMatcher
from functools import cache, reduce
from itertools import combinations

from tests.model.items import (
    distinct,
    group_by,
    round_to_nine_places,
    pick,
    rate,
    usable,
)

DECISION_COLUMNS = (
    "decision",
    "confidence",
    "canonical_supplier",
    "canonical_id",
    "candidate_count",
)
PAIR_KEY = ("supplier", "external_id", "candidate_supplier", "candidate_id")
EVIDENCE_COLUMNS = ("same_sku", "same_maker_sku", "brand_conflict")
REASONS = (
    "normalized_sku",
    "brand_manufacturer_sku",
    "brand_conflict",
    "fuzzy_name_candidate",
)

# Weights for SKU, manufacturer SKU, brand conflict and name, followed by the
# minimum name similarity and the confidence threshold.
SETTINGS = {
    "standard": (1, 0.8, 0.7, 0.65, 0.72, 0.8),
    "strict": (1, 0.8, 1, 0.65, 0.85, 1.5),
    "lenient": (0.9, 1, 0.1, 0.95, 0.68, 0.75),
}


@cache
def likeness(name, other):
    return (
        SequenceMatcher(a=name.casefold(), b=other.casefold()).ratio()
        if name and other
        else 0.0
    )


def compute_evidence(a, b):
    same_brand = a["brand"] == b["brand"]
    return (
        a["sku"] == b["sku"] != "",
        same_brand
        and a["brand"] != ""
        and a["manufacturer_sku"] == b["manufacturer_sku"] != "",
        not same_brand and "" not in (a["brand"], b["brand"]),
    )


def rank_candidates(product, catalog, settings=SETTINGS["standard"]):
    """Return all match candidates for a product, sorted by descending score."""
    sku_weight, maker_sku_weight, conflict_penalty, name_weight, min_similarity, _ = (
        settings
    )
    pairs = []
    for candidate in catalog:
        shares_blocking_key = (
            candidate["brand"] == product["brand"] or candidate["sku"] == product["sku"]
        )
        if not shares_blocking_key or candidate["supplier"] == product["supplier"]:
            continue
        evidence = compute_evidence(product, candidate)
        same_brand = candidate["brand"] == product["brand"]
        similarity = likeness(product["name"], candidate["name"]) if same_brand else 0
        names_comparable = same_brand and "" not in (product["name"], candidate["name"])
        reason_flags = [*evidence, names_comparable and similarity >= min_similarity]
        key_score = (
            sku_weight * evidence[0]
            + maker_sku_weight * evidence[1]
            - conflict_penalty * evidence[2]
        )
        if (
            score := float(max(key_score, name_weight * similarity * reason_flags[3]))
        ) > 0:
            pairs.append(
                pick(product, "supplier", "external_id")
                | dict(zip(EVIDENCE_COLUMNS, evidence, strict=True))
                | {
                    "candidate_supplier": candidate["supplier"],
                    "candidate_id": candidate["external_id"],
                    "key_score": key_score,
                    "similarity": similarity,
                    "same_name": product["name"].casefold()
                    == candidate["name"].casefold(),
                    "score": score,
                    "reasons": [
                        reason
                        for reason, flag in zip(REASONS, reason_flags, strict=True)
                        if flag
                    ],
                }
            )
    return sorted(
        pairs, key=lambda p: (-p["score"], p["candidate_id"], p["candidate_supplier"])
    )


def decide_match(pairs, threshold=0.8):
    tied = [pair for pair in pairs if pairs[0]["score"] - pair["score"] < 1e-9]
    is_match = len(tied) == 1 and tied[0]["score"] > threshold - 1e-9
    return {
        "decision": "MATCH" if is_match else "MANUAL_REVIEW" if tied else "NO_MATCH",
        "confidence": tied[0]["score"] if tied else None,
        "canonical_supplier": tied[0]["candidate_supplier"] if is_match else None,
        "canonical_id": tied[0]["candidate_id"] if is_match else None,
        "candidate_count": len(tied),
        "candidates": sorted(pair["candidate_id"] for pair in tied),
        "reasons": tied[0]["reasons"] if tied else [],
        "tied": tied,
    }


def stored(tables):
    return [
        json.loads(row["payload"]) | pick(row, "missing")
        for row in tables["stored_products"]
    ]


def live(tables):
    return [product for product in stored(tables) if not product["missing"]]


def _rank_catalog_candidates(tables):
    catalog = live(tables)
    return [
        (pick(p, "supplier", "external_id"), rank_candidates(p, catalog))
        for p in catalog
    ]


def _rank_key_matches(pairs):
    key_matches = [
        pair | {"score": pair["key_score"]} for pair in pairs if pair["key_score"] > 0
    ]
    return sorted(key_matches, key=lambda pair: -pair["score"])


def match_key_pairs(tables):
    return [
        pick(pair, *PAIR_KEY, *EVIDENCE_COLUMNS, "score")
        for _, pairs in _rank_catalog_candidates(tables)
        for pair in _rank_key_matches(pairs)
    ]


def match_name_pairs(tables):
    return [
        pick(pair, *PAIR_KEY, "similarity", "same_name")
        for _, pairs in _rank_catalog_candidates(tables)
        for pair in pairs
        if pair["similarity"] >= 0.72
    ]


def match_pair_scores(tables):
    return [
        pick(pair, *PAIR_KEY, "score", "reasons") | {"candidate_rank": rank}
        for _, pairs in _rank_catalog_candidates(tables)
        for rank, pair in enumerate(pairs, 1)
    ]


def rematch_catalog(tables):
    columns = (*DECISION_COLUMNS, "candidates", "reasons")
    return [
        key | pick(decide_match(pairs), *columns)
        for key, pairs in _rank_catalog_candidates(tables)
    ]


def match_catalog_with_settings(settings, catalog):
    return {
        (product["supplier"], product["external_id"]): decide_match(
            rank_candidates(product, catalog, settings), settings[-1]
        )
        for product in catalog
    }


def evaluate_match_settings(tables):
    labels = {
        review["source_key"]: review["resolution"]
        for review in distinct(tables["stored_reviews"], "review_id")
        if review["decision"] == "resolved"
        and review["resolution"] in ["no_match", *json.loads(review["candidates"])]
    }
    by_setting = {
        name: match_catalog_with_settings(values, live(tables))
        for name, values in SETTINGS.items()
    }
    columns = ("decision", "canonical_supplier", "canonical_id")
    for name, outcomes in by_setting.items():
        for decision in ("MATCH", "MANUAL_REVIEW", "NO_MATCH"):
            group = {
                key: row for key, row in outcomes.items() if row["decision"] == decision
            }
            labeled = [(labels.get(":".join(key)), row) for key, row in group.items()]
            yield {
                "setting": name,
                "decision": decision,
                "products": len(group),
                "changed": sum(
                    pick(group[key], *columns)
                    != pick(by_setting["standard"][key], *columns)
                    for key in group
                ),
                "answered": sum(label is not None for label, _ in labeled),
                "agreed": sum(
                    label in (row["candidates"] or ["no_match"])
                    for label, row in labeled
                ),
            }


def match_exact_only(tables):
    for key, pairs in _rank_catalog_candidates(tables):
        outcome = pick(decide_match(_rank_key_matches(pairs)), *DECISION_COLUMNS)
        below_threshold = (outcome["confidence"] or 0) < 0.8
        yield key | outcome | ({"decision": "UNSETTLED"} if below_threshold else {})


def count_decisions(decisions):
    counts = Counter(row["decision"] for row in decisions)
    return {
        "exact_auto": counts["MATCH"],
        "manual_review": counts["MANUAL_REVIEW"],
        "no_match": counts["NO_MATCH"],
    }


def match_rates(tables):
    decisions = group_by(rematch_catalog(tables), "supplier")
    for supplier, products in group_by(stored(tables), "supplier").items():
        counts = count_decisions(decisions[supplier])
        yield counts | {
            "supplier": supplier,
            "unique_source_keys": len(products),
            "unique_normalized_skus": len({product["sku"] for product in products}),
            "live_products": len(decisions[supplier]),
            "manual_review_rate": rate(
                counts["manual_review"], len(decisions[supplier])
            ),
        }


def match_with_resolutions(tables):
    reviews = distinct(tables["stored_reviews"], "review_id")
    resolved_by_key = {
        row["source_key"]: row for row in reviews if row["decision"] == "resolved"
    }
    for key, pairs in _rank_catalog_candidates(tables):
        outcome = decide_match(pairs)
        row = key | pick(outcome, "decision", "canonical_supplier", "canonical_id")
        row |= {"auto_decision": outcome["decision"], "review_id": None}
        review = resolved_by_key.get(f"{key['supplier']}:{key['external_id']}")
        if review and outcome["decision"] == "MANUAL_REVIEW":
            selected = [
                pair
                for pair in outcome["tied"]
                if pair["candidate_id"] == review["resolution"]
            ]
            if review["resolution"] == "no_match":
                row |= {"decision": "NO_MATCH", "review_id": review["review_id"]}
            elif len(selected) == 1:
                row |= {
                    "decision": "MATCH",
                    "review_id": review["review_id"],
                    "canonical_supplier": selected[0]["candidate_supplier"],
                    "canonical_id": selected[0]["candidate_id"],
                }
        yield row


def stream_match_rows(tables):
    catalog = live(tables)
    return [
        row_key
        | pick(product, "supplier", "external_id")
        | pick(decide_match(rank_candidates(product, catalog)), *DECISION_COLUMNS)
        for row_key, product in usable(tables)
    ]


def _build_clusters(tables):
    """Yield ``(cluster_key, members)`` for each connected component of the key-match graph."""
    products = {
        (product["supplier"], product["external_id"]): product
        for product in live(tables)
    }
    neighbours = defaultdict(set)
    for pair in match_key_pairs(tables):
        if pair["score"] >= 0.8:
            edge = tuple(pair[name] for name in PAIR_KEY)
            neighbours[edge[:2]].add(edge[2:])
    for root_key in sorted(products):
        members, frontier = [], [root_key]
        while frontier:
            key = frontier.pop()
            if key in products:
                members.append(products.pop(key))
                frontier.extend(neighbours[key])
        if members:
            yield {
                "cluster_supplier": root_key[0],
                "cluster_external_id": root_key[1],
            }, members


def product_clusters(tables):
    for cluster, members in _build_clusters(tables):
        sizes = {
            "cluster_size": len(members),
            "cluster_suppliers": len(group_by(members, "supplier")),
        }
        yield from (
            pick(member, "supplier", "external_id") | cluster | sizes
            for member in members
        )


def master_catalog(tables):
    for cluster, members in _build_clusters(tables):
        row = cluster | {
            "offers": len(members),
            "brands": len({m["brand"] for m in members} - {""}),
        }
        for field in ("name", "brand", "sku", "manufacturer_sku"):
            value_counts = Counter(member[field] for member in members if member[field])
            row[field] = max(sorted(value_counts), key=value_counts.get, default="")
        yield row


def best_offers(tables):
    for cluster, members in _build_clusters(tables):
        typed_rows = [
            m | {key: round_to_nine_places(m[key]) or 0 for key in ("price", "stock")}
            for m in members
        ]
        valid_offers = [
            m for m in typed_rows if m["price"] > 0 and m["stock"] > 0 and m["currency"]
        ]
        for offers in group_by(valid_offers, "currency", "unit").values():
            ranked = distinct(offers, "price", "supplier", "external_id")
            yield cluster | {
                **pick(ranked[0], "currency", "unit"),
                "offers": len(offers),
                "best_supplier": ranked[0]["supplier"],
                "best_external_id": ranked[0]["external_id"],
                "best_price": ranked[0]["price"],
                "highest_price": ranked[-1]["price"],
                "total_stock": reduce(
                    Context(prec=60).add, (offer["stock"] for offer in offers)
                ),
            }


def _group_by_sku(tables):
    return group_by([product for product in live(tables) if product["sku"]], "sku")


def brand_conflicts(tables):
    conflicts = defaultdict(list)
    for sku, products in _group_by_sku(tables).items():
        for a, b in combinations(products, 2):
            if a["supplier"] != b["supplier"] and compute_evidence(a, b)[2]:
                conflicts[tuple(sorted((a["brand"], b["brand"])))].append(sku)
    for (brand_a, brand_b), skus in conflicts.items():
        yield {
            "brand_a": brand_a,
            "brand_b": brand_b,
            "product_pairs": len(skus),
            "shared_skus": len(set(skus)),
            "first_sku": min(skus),
        }


def duplicate_listings(tables):
    for products in _group_by_sku(tables).values():
        for supplier_products in group_by(products, "supplier").values():
            if len(supplier_products) > 1:
                yield pick(supplier_products[0], "supplier", "sku") | {
                    "listings": len(supplier_products),
                    "external_ids": sorted(
                        product["external_id"] for product in supplier_products
                    ),
                    "brands": len(
                        {product["brand"] for product in supplier_products} - {""}
                    ),
                    "other_products": len(products) - len(supplier_products),
                }


def filler_skus(tables):
    for sku, products in _group_by_sku(tables).items():
        brands = [product["brand"] for product in products]
        if len(set(brands) - {""}) >= 3:
            yield {
                "sku": sku,
                "listings": len(products),
                "suppliers": len(group_by(products, "supplier")),
                "brands": len(set(brands) - {""}),
                "brandless_listings": brands.count(""),
            }


def supplier_overlap(tables):
    catalogs = group_by(live(tables), "supplier")
    skus_by_supplier = {
        supplier: {p["sku"] for p in products} - {""}
        for supplier, products in catalogs.items()
    }
    for a, b in combinations(sorted(skus_by_supplier), 2):
        if shared := skus_by_supplier[a] & skus_by_supplier[b]:
            yield {
                "supplier_a": a,
                "supplier_b": b,
                "skus_a": len(skus_by_supplier[a]),
                "skus_b": len(skus_by_supplier[b]),
                "shared_skus": len(shared),
                "jaccard": len(shared) / len(skus_by_supplier[a] | skus_by_supplier[b]),
            }
