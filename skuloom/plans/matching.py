"""Matching the stored catalog against itself."""

from __future__ import annotations

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions import product
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import (
    with_column_exprs,
    literal,
    literals,
    safe_ratio,
    aggregate_by,
)
from skuloom.jobs import job
from skuloom.matching import decisions, names, pairs, rules
from skuloom.matching.decisions import DECISION_COLUMNS
from skuloom.matching.offers import Offers
from skuloom.operators.skew import groups_within, join_lookup
from skuloom.plans.reviews import CANDIDATE_IDS, NO_MATCH
from skuloom.scratch import run_concurrently, materialize, materialize_with_metrics
from skuloom.sources.tables import read_table


def read_stored_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    return rules.get_live_listings(read_table(spark, data_dir, "stored_products"))


def _read_probes_and_offers(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, Offers]:
    """Return the live listings as both the probe rows and the offers to match them against."""
    listings, metrics = materialize_with_metrics(read_stored_listings(spark, data_dir))
    return listings, Offers(listings, 2 * metrics["rows"])


@job
def match_key_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find and score cross-supplier product pairs that share a SKU or manufacturer SKU."""
    return pairs.find_key_pairs(read_stored_listings(spark, data_dir))


@job
def match_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find all cross-supplier product pairs with the same brand and a similar name."""
    return names.find_name_pairs(read_stored_listings(spark, data_dir))


@job
def approx_name_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find similar names approximately with MinHash LSH, avoiding all-pairs comparison per brand."""
    return names.find_approximate_name_pairs(
        read_stored_listings(spark, data_dir)
    ).drop("same_name")


@job
def match_pair_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score and rank every candidate of every product, with the reasons for each score."""
    return pairs.score_candidate_pairs(read_stored_listings(spark, data_dir))


@job
def match_exact_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match products on exact keys and flag undecided ones for name matching."""
    listings, offers = _read_probes_and_offers(spark, data_dir)
    return decisions.decide_on_keys(listings, offers).select(
        *KEY_COLUMNS, *DECISION_COLUMNS
    )


@job
def rematch_catalog(
    spark: SparkSession, data_dir: str, settings: str = "standard"
) -> DataFrame:
    """Match every live product against all other suppliers, including candidates and reasons."""
    match_settings = rules.MatchSettings.parse(settings)
    listings, offers = _read_probes_and_offers(spark, data_dir)
    matches = materialize(decisions.decide(listings, offers, settings=match_settings))
    with groups_within(offers.listings):
        matches_with_candidates = decisions.with_candidates(
            matches, decisions.explode_offer_keys(listings)
        )
    matches_with_reasons = pairs.with_reasons(matches_with_candidates, match_settings)
    return matches_with_reasons.select(
        *KEY_COLUMNS, *DECISION_COLUMNS, "candidates", "reasons"
    )


@job
def evaluate_match_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the named match settings by review volume and agreement with reviewers.

    Agreement means the reviewer rejected all candidates for NO_MATCH, or otherwise chose a top one.
    """
    listings, offers = _read_probes_and_offers(spark, data_dir)
    is_valid_resolution = (
        f"resolution = '{NO_MATCH}' OR array_contains({CANDIDATE_IDS}, resolution)"
    )
    resolved_reviews = read_table(spark, data_dir, "stored_reviews").filter(
        "decision = 'resolved'"
    )
    latest_resolutions = aggregate_by(
        resolved_reviews.filter(is_valid_resolution),
        ["source_key"],
        answer="max_by(resolution, review_id)",
    )

    def match_with_settings(name: str) -> DataFrame:
        matches = decisions.decide(
            listings, offers, settings=rules.NAMED_SETTINGS[name]
        )
        outcome_expr = "struct(decision, canonical_supplier, canonical_id) AS outcome"
        outcomes = matches.selectExpr(
            *KEY_COLUMNS, f"{literal(name)} AS setting", outcome_expr, "tied_keys"
        )
        return materialize(outcomes)

    results = run_concurrently(
        spark, *(partial(match_with_settings, name) for name in rules.NAMED_SETTINGS)
    )
    matches = with_column_exprs(
        reduce(DataFrame.union, results), source_key=product.source_key()
    )
    baseline = matches.filter("setting = 'standard'").selectExpr(
        *KEY_COLUMNS, "outcome AS usual"
    )
    matches_with_resolutions = matches.join(baseline, list(KEY_COLUMNS)).join(
        latest_resolutions, "source_key", "left"
    )

    # Look up each resolution by the tied match keys to avoid building candidate lists.
    resolution_keys = matches.join(latest_resolutions, "source_key").selectExpr(
        "*", "explode(tied_keys) AS match_key"
    )
    offer_keys = with_column_exprs(
        decisions.explode_offer_keys(listings), answer="external_id"
    )
    join_keys = ["match_key", "answer"]
    supplier_bounds = aggregate_by(
        offer_keys, join_keys, first="min(supplier)", last="max(supplier)"
    )
    cross_supplier_matches = join_lookup(
        resolution_keys, supplier_bounds, join_keys, "inner"
    ).filter("supplier <> first OR supplier <> last")
    confirmed_matches = cross_supplier_matches.selectExpr(
        *KEY_COLUMNS, "setting", "true AS fits"
    ).distinct()
    count_exprs = {
        "products": "count(*)",
        "changed": "count_if(outcome <> usual)",
        "answered": "count(answer)",
        "agreed": f"count_if(IF(decision = 'NO_MATCH', answer = '{NO_MATCH}', fits))",
    }
    evaluated = with_column_exprs(
        matches_with_resolutions.join(
            confirmed_matches, [*KEY_COLUMNS, "setting"], "left"
        ),
        decision="outcome.decision",
    )
    group_keys = ["setting", "decision"]
    all_combinations = spark.range(1).selectExpr(
        f"explode(array({literals(rules.NAMED_SETTINGS)})) AS setting",
        "explode(array('MATCH', 'MANUAL_REVIEW', 'NO_MATCH')) AS decision",
    )
    return all_combinations.join(
        aggregate_by(evaluated, group_keys, **count_exprs), group_keys, "left"
    ).fillna(0)


@job
def match_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how much of each supplier's catalog is matched, needs review or is unmatched."""
    catalog_sizes = aggregate_by(
        product.unpack_payload(read_table(spark, data_dir, "stored_products"), ["sku"]),
        ["supplier"],
        unique_source_keys="count(*)",
        unique_normalized_skus="count(DISTINCT sku)",
        live_products="count_if(NOT missing)",
    )
    listings, offers = _read_probes_and_offers(spark, data_dir)
    matches = decisions.decide(listings, offers)
    decision_counts = aggregate_by(matches, ["supplier"], **rules.DECISION_COUNTS)
    supplier_counts = catalog_sizes.join(decision_counts, "supplier", "left").fillna(
        0, list(rules.DECISION_COUNTS)
    )
    return with_column_exprs(
        supplier_counts, manual_review_rate=safe_ratio("manual_review", "live_products")
    )


@job
def match_with_resolutions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Override MANUAL_REVIEW decisions with the latest review resolution, if it is still valid."""
    listings, offers = _read_probes_and_offers(spark, data_dir)
    latest_resolutions = aggregate_by(
        read_table(spark, data_dir, "stored_reviews").filter("decision = 'resolved'"),
        ["source_key"],
        answer="max(struct(review_id, resolution))",
    )
    matches = with_column_exprs(
        decisions.decide(listings, offers), source_key=product.source_key()
    )
    matches_with_resolutions = materialize(
        with_column_exprs(
            matches.join(latest_resolutions, "source_key", "left"),
            answer="IF(decision = 'MANUAL_REVIEW', answer, NULL)",
        )
    )
    # Look up each resolution by the tied match keys to avoid building candidate lists.
    resolution_keys = matches_with_resolutions.filter(
        "answer.resolution IS NOT NULL"
    ).selectExpr(
        *KEY_COLUMNS,
        "explode(tied_keys) AS match_key",
        "answer.resolution AS chosen_id",
    )
    join_keys = ["match_key", "chosen_id"]
    supplier_bounds = aggregate_by(
        with_column_exprs(
            decisions.explode_offer_keys(listings), chosen_id="external_id"
        ),
        join_keys,
        crowded="count(*) > 2",
        outermost="array_distinct(array(min(supplier), max(supplier)))",
    )
    other_suppliers = join_lookup(
        resolution_keys, supplier_bounds, join_keys, "inner"
    ).selectExpr(
        *KEY_COLUMNS, "crowded", "explode(array_remove(outermost, supplier)) AS rival"
    )
    unique_supplier_expr = "IF(count(*) = 1 AND NOT bool_or(crowded), min(rival), NULL)"
    resolved_suppliers = aggregate_by(
        other_suppliers, KEY_COLUMNS, chosen_supplier=unique_supplier_expr
    )
    is_rejected = f"answer.resolution = '{NO_MATCH}'"
    is_confirmed = f"chosen_supplier IS NOT NULL AND NOT {is_rejected}"
    return matches_with_resolutions.join(
        resolved_suppliers, list(KEY_COLUMNS), "left"
    ).selectExpr(
        *KEY_COLUMNS,
        "decision AS auto_decision",
        f"CASE WHEN {is_rejected} THEN 'NO_MATCH' WHEN {is_confirmed} THEN 'MATCH' ELSE decision END"
        " AS decision",
        f"IF({is_confirmed}, chosen_supplier, canonical_supplier) AS canonical_supplier",
        f"IF({is_confirmed}, answer.resolution, canonical_id) AS canonical_id",
        f"IF({is_rejected} OR {is_confirmed}, answer.review_id, NULL) AS review_id",
    )
