"""Match signals, weights and thresholds for deciding whether two listings are the same product."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import astuple, dataclass
from math import isfinite

from pyspark.sql import DataFrame

from skuloom.functions import product, text
from skuloom.functions.sql import with_column_exprs

MATCH_FIELDS = ("sku", "manufacturer_sku", "brand", "name")

# Scores that differ by less than this are treated as equal.
TIE_MARGIN = 1e-9


@dataclass(frozen=True)
class MatchSettings:
    """Match signal weights, and the thresholds for name similarity and automatic matching."""

    sku_weight: float = 1.0
    maker_sku_weight: float = 0.8
    brand_conflict_penalty: float = 0.7
    name_weight: float = 0.65
    min_similarity: float = 0.72
    match_threshold: float = 0.8

    def __post_init__(self) -> None:
        if not all(isfinite(value) and value >= 0 for value in astuple(self)):
            raise ValueError(
                f"weights and thresholds must be finite and not negative: {self}"
            )
        if self.min_similarity > 1:
            raise ValueError(f"no similarity exceeds 1: {self}")

    @classmethod
    def parse(cls, spec: str) -> MatchSettings:
        """Parse a preset name from ``NAMED_SETTINGS`` or six comma-separated values."""
        if spec in NAMED_SETTINGS:
            return NAMED_SETTINGS[spec]
        if spec.count(",") + 1 != len(astuple(STANDARD)):
            raise ValueError(
                f"give six numbers or one of {list(NAMED_SETTINGS)}, not {spec!r}"
            )
        return cls(*map(float, spec.split(",")))

    def is_sure(self, confidence: str) -> str:
        return f"{confidence} > {self.match_threshold - TIE_MARGIN}D"


STANDARD = MatchSettings()
NAMED_SETTINGS = {
    "standard": STANDARD,
    "strict": MatchSettings(1.0, 0.8, 1.0, 0.65, 0.85, 1.5),
    "lenient": MatchSettings(0.9, 1.0, 0.1, 0.95, 0.68, 0.75),
}

# Reason code for each match signal column, in reporting order.
REASONS = {
    "same_sku": "normalized_sku",
    "same_maker_sku": "brand_manufacturer_sku",
    "brand_conflict": "brand_conflict",
    "similar_name": "fuzzy_name_candidate",
}

DECISION_COUNTS = {
    "exact_auto": "count_if(decision = 'MATCH')",
    "manual_review": "count_if(decision = 'MANUAL_REVIEW')",
    "no_match": "count_if(decision = 'NO_MATCH')",
}


def get_live_listings(
    products: DataFrame, fields: Sequence[str] = MATCH_FIELDS
) -> DataFrame:
    """Return the key and the given payload fields of every product not flagged as missing."""
    return product.unpack_payload(
        products.filter("NOT missing").select(*product.KEY_COLUMNS, "payload"), fields
    )


def with_folded_name(listings: DataFrame) -> DataFrame:
    return with_column_exprs(listings, name=text.fold_case("name"))


def key_evidence(a: str, b: str) -> dict[str, str]:
    """Build SQL for the exact-key signals between two structs of match fields. All are symmetric."""

    def field_matches(field: str) -> str:
        return f"{a}.{field} <> '' AND {a}.{field} = {b}.{field}"

    return {
        "same_sku": field_matches("sku"),
        "same_maker_sku": f"{field_matches('brand')} AND {field_matches('manufacturer_sku')}",
        "brand_conflict": f"{a}.brand <> '' AND {b}.brand <> '' AND {a}.brand <> {b}.brand",
    }


def key_score() -> str:
    """Build SQL that scores the ``key_evidence`` columns with the standard weights."""
    return (
        f"IF(same_sku, {STANDARD.sku_weight}D, 0)"
        f" + IF(same_maker_sku, {STANDARD.maker_sku_weight}D, 0)"
        f" - IF(brand_conflict, {STANDARD.brand_conflict_penalty}D, 0)"
    )


def reasons() -> str:
    """Build SQL for the array of reason codes whose signal columns are true."""
    reason_exprs = ", ".join(
        f"IF({column}, '{reason}', NULL)" for column, reason in REASONS.items()
    )
    return f"array_compact(array({reason_exprs}))"


def decision(settings: MatchSettings) -> str:
    """Build SQL that derives the match decision from ``confidence`` and ``candidate_count``."""
    return f"""CASE WHEN confidence IS NULL THEN 'NO_MATCH'
                    WHEN {settings.is_sure("confidence")} AND candidate_count = 1 THEN 'MATCH'
                    ELSE 'MANUAL_REVIEW' END"""
