"""Assertions that compare job output with the pure-Python reference model."""

import json
import re
from collections import defaultdict

import numpy as np
from pytest import approx

from tests.model import catalogs, crawls, history, ingest, items, matching, queues
from tests.support import assert_same_rows

_MODELS = (catalogs, crawls, history, ingest, items, matching, queues)


def check_job_result(job_name, rows, tables):
    """Compare rows with the reference model, using a custom check if the job's output can vary."""
    if job_name in _CUSTOM_CHECKS:
        _CUSTOM_CHECKS[job_name](rows, tables)
    else:
        model = next(
            getattr(module, job_name) for module in _MODELS if hasattr(module, job_name)
        )
        assert_same_rows(rows, model(tables))


def _check_admissions(rows, tables):
    generated_ids = [
        row["effective_batch_id"] for row in rows if row["batch_id_generated"]
    ]
    provided_ids = {request["batch_id"] for request in tables["crawl_requests"]}
    assert len(set(generated_ids) - provided_ids - {None, ""}) == len(generated_ids)
    masked_rows = [
        row | {"effective_batch_id": "*"} if row["batch_id_generated"] else row
        for row in rows
    ]
    assert_same_rows(masked_rows, crawls.admit_crawl_requests(tables))


def _check_page_items(rows, tables):
    normalized_rows = [
        row | {"item": items.dump(items.load(row["item"]))} for row in rows
    ]
    assert_same_rows(normalized_rows, crawls.json_page_items(tables))


def _check_page_comparisons(rows, tables):
    def normalize_fingerprints(pages):
        fingerprint_ids = {}
        for page in items.distinct(pages, "request_id", "page"):
            fingerprint_id = fingerprint_ids.setdefault(
                page["page_fingerprint"], len(fingerprint_ids)
            )
            yield page | {"page_fingerprint": fingerprint_id}

    assert all(re.fullmatch("[0-9a-f]{64}", row["page_fingerprint"]) for row in rows)
    assert len(items.distinct(rows, "request_id", "page")) == len(rows)
    assert_same_rows(
        normalize_fingerprints(rows),
        normalize_fingerprints(crawls.unchanged_pages(tables)),
    )


def _check_archive(rows, tables):
    comparable_rows = [dict(row) for row in rows]
    assert all(0 < row.pop("duration_ms") < 3_600_000 for row in comparable_rows)
    assert_same_rows(comparable_rows, catalogs.verify_catalog_archive(tables))


def check_name_recall(rows, expected_pairs):
    actual = {
        tuple(row[name] for name in matching.PAIR_KEY): row["similarity"]
        for row in rows
    }
    expected = {
        tuple(row[name] for name in matching.PAIR_KEY): row["similarity"]
        for row in expected_pairs
    }
    assert len(actual) == len(rows) and actual.items() <= expected.items()
    for min_similarity, min_recall in ((0.72, 0.9), (0.9, 0.95), (1, 1)):
        relevant_pairs = [
            pair
            for pair, similarity in expected.items()
            if similarity >= min_similarity
        ]
        assert sum(pair in actual for pair in relevant_pairs) >= min_recall * len(
            relevant_pairs
        )


def _check_unique_counts(rows, tables):
    snapshots_by_period = defaultdict(list, all=list(tables["stored_snapshots"]))
    for snapshot in tables["stored_snapshots"]:
        snapshots_by_period[f"{snapshot['created_at']:%Y-%m-%d}"].append(snapshot)
    assert sorted(row["period"] for row in rows) == sorted(snapshots_by_period)
    for row in rows:
        snapshots = snapshots_by_period[row["period"]]
        keys = items.group_by(snapshots, "supplier", "external_id")
        skus = {json.loads(snapshot["payload"])["sku"] for snapshot in snapshots}
        assert row["snapshots"] == len(snapshots)
        assert row["unique_source_keys"] == approx(len(keys), rel=0.05)
        assert row["unique_normalized_skus"] == approx(len(skus), rel=0.05)


def _check_similar_suppliers(rows, tables):
    exact_jaccard = {
        (p["supplier_a"], p["supplier_b"]): p["jaccard"]
        for p in matching.supplier_overlap(tables)
    }
    estimates = {
        (row["supplier_a"], row["supplier_b"]): row["jaccard_estimate"] for row in rows
    }
    assert len(estimates) == len(rows)
    assert {
        pair for pair in exact_jaccard if exact_jaccard[pair] >= 0.3
    } <= estimates.keys()
    for pair, estimate in estimates.items():
        assert exact_jaccard[pair] >= 0.1 and estimate == approx(
            exact_jaccard[pair], abs=0.1
        )


def _is_labelled(review):
    valid_resolutions = ["no_match", *json.loads(review["candidates"])]
    return (
        review["decision"] == "resolved" and review["resolution"] in valid_resolutions
    )


def _check_weights(rows, tables):
    examples = [
        (
            *matching.compute_evidence(review["subject"], candidate),
            matching.likeness(review["subject"]["name"], candidate["name"]),
            1,
            candidate_id == review["resolution"],
        )
        for review, candidate_id, candidate_records in queues.expand_review_candidates(
            tables
        )
        if _is_labelled(review) and review["subject"]
        for candidate in candidate_records
    ]
    if len({example[-1] for example in examples}) < 2:
        assert rows == []
        return
    data = np.array(examples, float)
    x = data[:, :-1]
    y = data[:, -1]
    weights = np.zeros(5)
    ridge = np.diag([0.001] * 4 + [0])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        gradient = x.T @ (p - y) / len(y) + ridge @ weights
        weights -= 0.5 * np.linalg.solve(
            x.T * (p * (1 - p)) @ x / len(y) + ridge, gradient
        )
    terms = (*matching.EVIDENCE_COLUMNS, "name_similarity", "intercept")
    expected = dict(zip(terms, weights, strict=True))
    assert {row["term"]: row["weight"] for row in rows} == approx(
        expected, rel=0.002, abs=1e-6
    )
    assert [row["examples"] for row in rows] == [len(examples)] * 5


def _check_suggestions(rows, tables):
    reviews = {review["review_id"]: review for review in tables["stored_reviews"]}
    assert sorted(row["review_id"] for row in rows) == sorted(reviews)
    outcomes = []
    for row in rows:
        review = reviews[row["review_id"]]
        valid_resolutions = [*json.loads(review["candidates"]), "no_match"]
        assert row["labelled"] == _is_labelled(review)
        assert row["suggestion"] in valid_resolutions and 0 <= row["confidence"] <= 1
        if row["labelled"]:
            predictions = row["suggestion"], "no_match", valid_resolutions[0]
            outcomes.append(
                [prediction == review["resolution"] for prediction in predictions]
            )
    if len(outcomes) >= 200:
        accuracy, *baselines = np.mean(outcomes, axis=0)
        assert accuracy > max(baselines) + (0.15 if len(outcomes) >= 1000 else 0)


_CUSTOM_CHECKS = {
    "admit_crawl_requests": _check_admissions,
    "json_page_items": _check_page_items,
    "unchanged_pages": _check_page_comparisons,
    "approx_name_pairs": lambda rows, tables: check_name_recall(
        rows, matching.match_name_pairs(tables)
    ),
    "approx_unique_counts": _check_unique_counts,
    "approx_similar_suppliers": _check_similar_suppliers,
    "learn_match_weights": _check_weights,
    "suggest_resolutions": _check_suggestions,
    "verify_catalog_archive": _check_archive,
}
