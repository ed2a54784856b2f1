"""Generate candidate pairs for audits. Match decisions do not need them: see ``decisions``."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.similarity import name_similarity
from skuloom.functions.sql import with_column_exprs, fan_out, aggregate_by
from skuloom.matching import keys, rules
from skuloom.matching.names import find_name_pairs
from skuloom.operators.pairing import cross_owner_pairs
from skuloom.operators.sequences import running_sum, scan
from skuloom.scratch import materialize

PAIR_KEY = (*KEY_COLUMNS, "candidate_supplier", "candidate_id")
KEY_EVIDENCE = tuple(rules.key_evidence("a", "b"))


def find_key_pairs(listings: DataFrame) -> DataFrame:
    """Return ordered cross-supplier pairs that share a SKU, or a brand and manufacturer SKU."""
    identifiers = listings.select(*KEY_COLUMNS, "sku", "manufacturer_sku", "brand")
    key_rules = [
        (keys.HAS_SKU, keys.SKU_KEY, "true"),
        (keys.HAS_MANUFACTURER_SKU, keys.MANUFACTURER_SKU_KEY, "false"),
    ]
    join_keys = ["match_key", "by_sku"]
    pairs = cross_owner_pairs(
        fan_out(identifiers, join_keys, key_rules), join_keys, "supplier"
    )
    # A pair that shares both keys appears twice; keep only the row joined on SKU.
    deduplicated = with_column_exprs(pairs, **rules.key_evidence("a", "b")).filter(
        "by_sku OR NOT same_sku"
    )
    both_directions = (
        "stack(2, a.supplier, a.external_id, b.supplier, b.external_id,"
        f" b.supplier, b.external_id, a.supplier, a.external_id) AS ({', '.join(PAIR_KEY)})"
    )
    return deduplicated.selectExpr(
        both_directions, *KEY_EVIDENCE, f"{rules.key_score()} AS score"
    )


def score_candidate_pairs(listings: DataFrame) -> DataFrame:
    """Return all candidates for each listing, with their score, reasons and rank."""
    evidence = find_key_pairs(listings).unionByName(
        find_name_pairs(listings), allowMissingColumns=True
    )
    merged = aggregate_by(
        evidence,
        PAIR_KEY,
        **{flag: f"bool_or({flag})" for flag in KEY_EVIDENCE},
        similar_name="count(similarity) > 0",
        score=f"greatest(max(score), max(similarity) * {rules.STANDARD.name_weight}D)",
    )
    scored = materialize(
        merged.selectExpr(*PAIR_KEY, "score", f"{rules.reasons()} AS reasons")
    )
    order_by = ["score DESC", "candidate_id", "candidate_supplier"]
    ranked = scan(scored, KEY_COLUMNS, order_by, {"candidate_rank": running_sum("1")})
    return with_column_exprs(ranked, candidate_rank="int(candidate_rank)")


def with_reasons(
    decisions: DataFrame, settings: rules.MatchSettings = rules.STANDARD
) -> DataFrame:
    """Add the match ``reasons`` for ``leader``, the top candidate's matching fields or null.

    Names on both sides must be case-folded.
    """
    with_key_evidence = with_column_exprs(
        decisions,
        **rules.key_evidence("struct(sku, manufacturer_sku, brand)", "leader"),
    )
    # Compute similarity only if the top candidate matched on an identifier and its name differs.
    is_comparable = "brand = leader.brand AND name <> '' AND leader.name <> ''"
    is_known_similar = "(name = leader.name OR NOT (same_sku OR same_maker_sku))"
    needs_similarity = F.expr(f"{is_comparable} AND NOT {is_known_similar}")
    names_to_compare = [
        F.when(needs_similarity, F.col(name)) for name in ("name", "leader.name")
    ]
    evidence = with_column_exprs(
        with_key_evidence.withColumn("similarity", name_similarity(*names_to_compare)),
        similar_name=f"{is_comparable} AND ({is_known_similar} OR similarity >= {settings.min_similarity}D)",
    )
    return with_column_exprs(evidence, reasons=rules.reasons())
