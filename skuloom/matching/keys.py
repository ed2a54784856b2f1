"""Match keys: the field combinations on which two listings can match, and their scores.

A key is stored as a 128-bit hash of its type and values, which keeps shuffled rows small.
"""

from __future__ import annotations

from skuloom.matching.rules import TIE_MARGIN, MatchSettings

MATCH_KEY_TYPE = "STRUCT<high: BIGINT, low: BIGINT>"


def hash128(*exprs: str) -> str:
    args = ", ".join(exprs)
    return f"named_struct('high', xxhash64(1, {args}), 'low', xxhash64(2, {args}))"


def sku_key(brand: str) -> str:
    return hash128("'sku of brand'", "sku", brand)


def name_key(name: str) -> str:
    return hash128("'name'", "brand", name)


SKU_KEY = hash128("'sku'", "sku")
MANUFACTURER_SKU_KEY = hash128("'maker sku'", "brand", "manufacturer_sku")
BOTH_SKUS_KEY = hash128("'both skus'", "sku", "brand", "manufacturer_sku")
NAME_KEY = name_key("name")

HAS_SKU = "sku <> ''"
HAS_SKU_AND_BRAND = "sku <> '' AND brand <> ''"
HAS_MANUFACTURER_SKU = "brand <> '' AND manufacturer_sku <> ''"
HAS_BOTH_SKUS = f"{HAS_SKU} AND {HAS_MANUFACTURER_SKU}"
HAS_NAME = "name <> ''"

# (condition, key) pairs: an offer is indexed under each key whose condition it satisfies.
IDENTIFIER_KEY_RULES = (
    (HAS_BOTH_SKUS, BOTH_SKUS_KEY),
    (HAS_SKU, sku_key("brand")),
    (HAS_SKU, SKU_KEY),
    (HAS_MANUFACTURER_SKU, MANUFACTURER_SKU_KEY),
)
NAME_KEY_RULE = (HAS_NAME, NAME_KEY)
KEY_RULES = (*IDENTIFIER_KEY_RULES, NAME_KEY_RULE)


def lookup_rules(settings: MatchSettings) -> list[tuple[str, str, float]]:
    """Return a ``(condition, key, score)`` rule for each key that a probe can look up.

    A score applies only if no higher-scoring key has offers. Identifier keys with equal scores
    must never share an offer, so a key is omitted if it scores no higher than a broader one.
    """
    sku_score = settings.sku_weight
    manufacturer_score = settings.maker_sku_weight
    conflict_score = sku_score - settings.brand_conflict_penalty
    rules = [
        (f"{HAS_SKU} AND brand = ''", SKU_KEY, sku_score),
        (HAS_MANUFACTURER_SKU, MANUFACTURER_SKU_KEY, manufacturer_score),
        (HAS_NAME, NAME_KEY, settings.name_weight),
        (HAS_SKU_AND_BRAND, SKU_KEY, conflict_score),
    ]
    if min(sku_score, manufacturer_score) >= TIE_MARGIN:
        rules.append((HAS_BOTH_SKUS, BOTH_SKUS_KEY, sku_score + manufacturer_score))
    if sku_score - conflict_score >= TIE_MARGIN:
        rules += [
            (HAS_SKU_AND_BRAND, sku_key(brand), sku_score) for brand in ("brand", "''")
        ]
    scores = [score for *_, score in rules]
    return [
        (
            condition if score > 0 else "false",
            key,
            max(x for x in scores if x - score < TIE_MARGIN),
        )
        for condition, key, score in rules
    ]
