"""Compute match decisions by counting candidates per key instead of joining candidate pairs.

Exact matches allow only a few scores, and each corresponds to a match key. An offer is indexed
under up to five keys, a probe looks up about as many, and its decision depends on how many offers
from other suppliers share its highest-scoring non-empty key. The counts are running sums over offer
start and end events, so one sorted pass serves probes at any number of points in time, and a SKU
shared by n listings costs n rows, not n * n. Probes whose result a fuzzy name match could still
change then look up the keys of similar names in the same way.

A probe has ``supplier``, the matching fields, the ``run`` as of which it is matched, and any extra
columns, which are passed through. An offer has its key, the matching fields, ``valid_from`` and
``valid_to``. Without the temporal columns, every offer is active for every probe.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import (
    with_column_exprs,
    fan_out,
    let,
    aggregate_by,
    add_missing_columns,
)
from skuloom.matching import keys, rules
from skuloom.matching.names import NAME_COLUMNS, TILE_ROWS, NameSearch, name_links
from skuloom.matching.offers import KEY_TERMS, NAME_TERM, Offers, as_offers
from skuloom.matching.rules import STANDARD, TIE_MARGIN, MatchSettings, with_folded_name
from skuloom.operators.changes import RUN_TYPE
from skuloom.operators.pairing import build_tiles
from skuloom.operators.sequences import (
    WindowMeasure,
    SubgroupMeasures,
    running_sum,
    running_xor,
    scan,
)
from skuloom.operators.skew import (
    semi_join,
    broadcast_if_small,
    groups_within,
    join_lookup,
    repartition_if_large,
)
from skuloom.scratch import materialize, materialize_with_metrics
from skuloom.store import Transaction

# A function such as ``decide`` that a commit calls with its probes, offers and transaction.
Matcher = Callable[[DataFrame, Offers, Transaction], DataFrame]

DECISION_COLUMNS = (
    "decision",
    "confidence",
    "canonical_supplier",
    "canonical_id",
    "candidate_count",
)

# When a key has exactly one offer, the XOR of its offer hashes identifies that product.
_OFFER_HASH = keys.hash128(*KEY_COLUMNS)
_HASH_FIELDS = ("high", "low")

# Adjacent probes tend to be similar, so they compress well when shuffled in blocks.
_PROBES_PER_BLOCK = 32


def decide(
    probes: DataFrame,
    offers: DataFrame | Offers,
    memory: Transaction | None = None,
    settings: MatchSettings = STANDARD,
    tile_rows: int = TILE_ROWS,
    approximate: bool = False,
) -> DataFrame:
    """Add ``DECISION_COLUMNS``, and the ``tied_keys`` and ``tie_tag`` of the top candidates.

    Ties between the same products have the same ``tie_tag``. Names are returned case-folded. With
    ``memory``, name comparisons cached in its store are reused. With ``approximate``, similar names
    are found by MinHash, which misses a few of the weaker matches.
    """
    offers = Offers.facing(probes, offers)
    search = NameSearch(settings.min_similarity, approximate, tile_rows)
    probes = _assign_probe_ids(probes)
    few_probes = offers.plentiful
    # A key's timeline has one row per probe and two per offer.
    with groups_within(2 * offers.listings):
        key_offers = with_folded_name(offers.near(probes, KEY_TERMS))
        scored, metrics = materialize_with_metrics(
            _with_best_keys(probes, key_offers, settings, few_probes),
            unsettled=f"count_if({name_match_possible(settings)})",
            dated=f"count_if({name_match_possible(settings)} AND run IS NOT NULL)",
        )
        if metrics["unsettled"]:
            unresolved = scored.filter(name_match_possible(settings))
            links = name_links(unresolved, offers, search, memory, metrics["dated"])
            candidate_names = links.selectExpr("brand", "candidate AS name")
            name_offers = with_folded_name(offers.near(candidate_names, [NAME_TERM]))
            name_lookups = build_name_lookups(unresolved, links, settings)
            # Links can grow quadratically with brand size, so the input size is a poor estimate.
            expected_rows = links.count() + metrics["unsettled"]
            rescored = _merge_name_matches(
                unresolved,
                _best_name_matches(
                    name_lookups, name_offers, few_probes, expected_rows
                ),
            )
            resolved = scored.filter(f"({name_match_possible(settings)}) IS NOT TRUE")
            scored = resolved.unionByName(materialize(rescored))
        fetched_offers = with_folded_name(offers.consulted())
        if _identifiers_can_tie_with_names(settings):
            scored = _correct_double_counts(scored, fetched_offers)
    canonical_ids = (
        semi_join(_canonical_ids_by_hash(fetched_offers), scored, _HASH_FIELDS)
        if few_probes
        else _canonical_ids_by_hash(fetched_offers)
    )
    return _with_decision(scored, canonical_ids, settings)


def decide_on_keys(
    probes: DataFrame,
    offers: DataFrame | Offers,
    memory: Transaction | None = None,
    settings: MatchSettings = STANDARD,
) -> DataFrame:
    """Match like ``decide``, but ignore names. Probes below the threshold are marked UNSETTLED."""
    offers = Offers.facing(probes, offers)
    probes = _assign_probe_ids(with_column_exprs(probes, name="''"))
    key_offers = with_column_exprs(offers.near(probes, KEY_TERMS), name="''")
    with groups_within(2 * offers.listings):
        scored = materialize(
            _with_best_keys(probes, key_offers, settings, offers.plentiful)
        )
    decisions = _with_decision(scored, _canonical_ids_by_hash(key_offers), settings)
    return with_column_exprs(
        decisions,
        decision=f"IF({settings.is_sure('confidence')}, decision, 'UNSETTLED')",
    )


def explode_offer_keys(offers: DataFrame) -> DataFrame:
    """Return one row per offer and ``match_key`` it is indexed under."""
    return fan_out(with_folded_name(as_offers(offers)), ["match_key"], keys.KEY_RULES)


def name_match_possible(settings: MatchSettings) -> str:
    """Return a SQL predicate for rows where a fuzzy name match could reach ``confidence``."""
    return f"{keys.HAS_NAME} AND coalesce(confidence, 0) < {settings.name_weight - TIE_MARGIN}D"


def build_key_lookups(probes: DataFrame, settings: MatchSettings) -> DataFrame:
    """Return one row per probe and ``match_key`` to look up, with the ``score`` of a match."""
    return fan_out(probes, ["match_key", "score"], _key_cases(settings))


def build_name_lookups(
    probes: DataFrame, links: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Build lookups like ``build_key_lookups``, for each probe's similar names in ``links``."""
    return with_column_exprs(
        probes.join(links, list(NAME_COLUMNS)),
        match_key=keys.name_key("candidate"),
        score=f"similarity * {settings.name_weight}D",
    ).filter("score > 0")


def _key_cases(settings: MatchSettings) -> list[tuple[str, str, str]]:
    return [
        (condition, key, f"{score}D")
        for condition, key, score in keys.lookup_rules(settings)
    ]


def _assign_probe_ids(listings: DataFrame) -> DataFrame:
    """Add a unique ``probe`` ID, with the block as ``high`` and the offset within it as ``low``."""
    normalized = with_folded_name(add_missing_columns(listings, run=RUN_TYPE))
    numbered = materialize(
        with_column_exprs(normalized, probe="monotonically_increasing_id()")
    )
    probe_id = f"struct(probe DIV {_PROBES_PER_BLOCK} AS high, probe % {_PROBES_PER_BLOCK} AS low)"
    return with_column_exprs(numbered, probe=probe_id)


def _repartition_by_block(matches: DataFrame) -> DataFrame:
    """Repartition by the probe's ``_block``, so aggregating and joining need no further shuffle."""
    return with_column_exprs(
        matches, _block="probe.high", _seat="probe.low"
    ).repartition("_block")


def _join_probe_summaries(probes: DataFrame, summaries: DataFrame) -> DataFrame:
    """Left join each probe to its summary on ``_block`` and ``_seat`` (the offset in the block)."""
    # A plain equality would make the offset a shuffle key too, splitting blocks across partitions.
    join_condition = F.expr("probe.high = _block AND probe.low - _seat = 0")
    return probes.join(summaries.hint("merge"), join_condition, "left").drop(
        "_block", "_seat"
    )


def _with_best_keys(
    probes: DataFrame, offers: DataFrame, settings: MatchSettings, few_probes: bool
) -> DataFrame:
    """Add each probe's best score, the keys with that score, and their offer count and XOR hash."""
    scores = sorted({score for *_, score in keys.lookup_rules(settings)}, reverse=True)
    measures = {"offers": "sum", "high": "bit_xor", "low": "bit_xor"}
    tier_aggs = {
        f"_{name}_{tier}": f"{agg_func}(IF(score = {score}D, {name}, NULL))"
        for name, agg_func in measures.items()
        for tier, score in enumerate(scores)
    }
    matches = _find_matching_keys(
        build_key_lookups(probes, settings), offers, keys.KEY_RULES, few_probes
    )

    def best_tier_expr(template: str) -> str:
        branches = (
            f"WHEN _offers_{tier} > 0 THEN {template.format(tier=tier, score=score)}"
            for tier, score in enumerate(scores)
        )
        return f"CASE {' '.join(branches)} END"

    def best_keys_expr(is_name_key: bool) -> str:
        key_arrays = (
            f"IF({condition} AND confidence = {score}, array({key}), array())"
            for condition, key, score in _key_cases(settings)
            if (key == keys.NAME_KEY) == is_name_key
        )
        return f"concat({', '.join(key_arrays)})"

    scored = with_column_exprs(
        _join_probe_summaries(
            probes,
            aggregate_by(
                _repartition_by_block(matches), ["_block", "_seat"], **tier_aggs
            ),
        ),
        confidence=best_tier_expr("{score}D"),
        candidate_count=f"coalesce({best_tier_expr('_offers_{tier}')}, 0)",
        high=best_tier_expr("_high_{tier}"),
        low=best_tier_expr("_low_{tier}"),
    )
    return with_column_exprs(
        scored, code_keys=best_keys_expr(False), name_keys=best_keys_expr(True)
    ).drop(*tier_aggs)


def _best_name_matches(
    lookups: DataFrame, offers: DataFrame, few_probes: bool, expected_rows: int
) -> DataFrame:
    """Return each probe's best fuzzy name score, with its keys, offer count and XOR hash."""
    matches = _find_matching_keys(
        lookups, offers, [keys.NAME_KEY_RULE], few_probes, expected_rows
    )
    repartitioned = repartition_if_large(
        _repartition_by_block(matches), ["_block"], expected_rows
    )
    with_top_score = with_column_exprs(
        repartitioned, top="max(score) OVER (PARTITION BY _block, _seat)"
    )
    return aggregate_by(
        with_top_score.filter(f"top - score < {TIE_MARGIN}D"),
        ["_block", "_seat"],
        similar="struct(max(score) AS score, sum(offers) AS offers, bit_xor(high) AS high,"
        " bit_xor(low) AS low, sort_array(collect_list(match_key)) AS keys)",
    )


def _merge_name_matches(scored: DataFrame, name_matches: DataFrame) -> DataFrame:
    """Replace exact matches with higher-scoring fuzzy name matches, or combine them on a tie."""
    score_diff = "similar.score - coalesce(confidence, -1)"

    def merge_expr(column: str, similar_field: str, operator: str) -> str:
        return f"""CASE WHEN {score_diff} >= {TIE_MARGIN}D THEN similar.{similar_field}
                        WHEN {score_diff} > -{TIE_MARGIN}D THEN {column} {operator} similar.{similar_field}
                        ELSE {column} END"""

    return with_column_exprs(
        _join_probe_summaries(scored, name_matches),
        confidence="greatest(confidence, similar.score)",
        candidate_count=merge_expr("candidate_count", "offers", "+"),
        code_keys=f"IF({score_diff} >= {TIE_MARGIN}D, array(), code_keys)",
        name_keys=merge_expr("name_keys", "keys", "||"),
        **{field: merge_expr(field, field, "^") for field in _HASH_FIELDS},
    ).drop("similar")


def _identifiers_can_tie_with_names(settings: MatchSettings) -> bool:
    min_name_score = settings.name_weight * settings.min_similarity
    max_name_score = settings.name_weight
    scores = (
        score for _, key, score in keys.lookup_rules(settings) if key != keys.NAME_KEY
    )
    return any(
        min_name_score - TIE_MARGIN < score < max_name_score + TIE_MARGIN
        for score in scores
    )


def _correct_double_counts(scored: DataFrame, offers: DataFrame) -> DataFrame:
    """Correct the count and hash for tied offers that matched on both an identifier and a name."""
    by_identifier = scored.selectExpr("*", "explode(code_keys) AS code_key")
    lookups = with_column_exprs(
        by_identifier.selectExpr("*", "explode(name_keys) AS name_key"),
        match_key=keys.hash128("code_key", "name_key"),
        score="confidence",
    )
    key_rules = [
        (condition, keys.hash128(key, keys.NAME_KEY))
        for condition, key in keys.IDENTIFIER_KEY_RULES
    ]
    duplicates = aggregate_by(
        _find_matching_keys(lookups, offers, key_rules, few_questions=True),
        ["probe"],
        twice="struct(sum(offers) AS offers, bit_xor(high) AS high, bit_xor(low) AS low)",
    )
    return with_column_exprs(
        scored.join(materialize(duplicates), "probe", "left"),
        candidate_count="candidate_count - coalesce(twice.offers, 0)",
        **{field: f"{field} ^ coalesce(twice.{field}, 0)" for field in _HASH_FIELDS},
    ).drop("twice")


def _find_matching_keys(
    lookups: DataFrame,
    offers: DataFrame,
    key_rules: Sequence[Sequence[str]],
    few_questions: bool,
    expected_rows: int = 0,
) -> DataFrame:
    """Return the lookups that match other suppliers' ``offers``, with their count and XOR hash.

    Lookups and offer start and end events are merged into one timeline per ``match_key``. A
    lookup's result is the key's running total at that point, minus its own supplier's share. On the
    timeline, ``high`` and ``low`` hold the product hash of an offer, or the probe ID of a lookup.
    """
    common_columns = (
        "match_key.high AS key_high",
        "match_key.low AS key_low",
        "supplier",
    )
    partition_keys = ["key_high", "key_low"]
    lookup_events = lookups.selectExpr(
        *common_columns, "run", "0 AS change", "probe.*", "score"
    )
    keyed_offers = fan_out(
        with_column_exprs(offers, tag=_OFFER_HASH), ["match_key"], key_rules
    )
    events_expr = "stack(2, valid_from, 1, valid_to, -1) AS (run, change)"
    offer_events = keyed_offers.selectExpr(
        *common_columns, events_expr, "tag.*"
    ).filter("change = 1 OR run IS NOT NULL")
    if few_questions:
        offer_events = semi_join(offer_events, lookup_events, partition_keys)

    def build_running_totals(scope: str) -> dict[str, WindowMeasure]:
        hashes = {
            f"{scope}_{field}": running_xor(f"IF(change = 0, 0, {field})")
            for field in _HASH_FIELDS
        }
        return {f"{scope}_offers": running_sum("change"), **hashes}

    timeline = scan(
        lookup_events.unionByName(offer_events, allowMissingColumns=True),
        partition_keys,
        ["run", "score", *_HASH_FIELDS],
        build_running_totals("all"),
        SubgroupMeasures(["supplier"], build_running_totals("own")),
        expected_rows=expected_rows,
    )
    return timeline.filter("change = 0 AND all_offers > own_offers").selectExpr(
        "struct(high, low) AS probe",
        "struct(key_high AS high, key_low AS low) AS match_key",
        "score",
        "all_offers - own_offers AS offers",
        *(f"all_{field} ^ own_{field} AS {field}" for field in _HASH_FIELDS),
    )


def _canonical_ids_by_hash(offers: DataFrame) -> DataFrame:
    return with_column_exprs(offers, tag=_OFFER_HASH).selectExpr(
        "tag.*", "supplier AS canonical_supplier", "external_id AS canonical_id"
    )


def _with_decision(
    scored: DataFrame, canonical_ids: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Add the decision. Only MATCH rows are joined on the offer hash to get their canonical ID."""
    decisions = with_column_exprs(
        scored,
        decision=rules.decision(settings),
        tied_keys="concat(code_keys, name_keys)",
        tie_tag="struct(high, low)",
    ).drop("probe", "code_keys", "name_keys")
    matched = join_lookup(
        decisions.filter("decision = 'MATCH'"), canonical_ids.distinct(), _HASH_FIELDS
    )
    unmatched = decisions.filter("decision <> 'MATCH'")
    return matched.unionByName(unmatched, allowMissingColumns=True).drop(*_HASH_FIELDS)


def with_candidates(
    decisions: DataFrame,
    keyed_offers: DataFrame,
    scope: Sequence[str] = (),
    tile_rows: int = 256,
) -> DataFrame:
    """Resolve ``tied_keys`` to ``candidates`` (the sorted IDs) and ``leader`` (the first offer).

    ``keyed_offers`` has the format returned by ``explode_offer_keys``. The ``scope`` columns are
    additional join keys. Rows with a single key that has at most ``tile_rows`` offers are resolved
    in one join. The remaining rows use a tiled join.
    """
    join_keys = [*scope, "match_key"]
    detail_columns = ", ".join(
        column
        for column in keyed_offers.columns
        if column not in (*join_keys, *KEY_COLUMNS)
    )
    offer_entries = keyed_offers.selectExpr(
        *join_keys, f"struct(external_id, supplier, {detail_columns}) AS offered"
    )
    key_counts = aggregate_by(offer_entries, join_keys, _crowd="count(*)")
    hot_keys, metrics = materialize_with_metrics(
        key_counts.filter(f"_crowd > {tile_rows}")
    )
    hot_keys = broadcast_if_small(hot_keys, metrics["rows"])
    keyed_decisions = with_column_exprs(decisions, match_key="get(tied_keys, 0)").join(
        hot_keys, join_keys, "left"
    )
    has_single_small_key = "size(tied_keys) <=> 1 AND _crowd IS NULL"

    small_key_offers = offer_entries.join(hot_keys, join_keys, "left_anti")
    offer_lists = aggregate_by(
        small_key_offers, join_keys, offered="collect_list(offered)"
    ).hint("merge")
    joined = join_lookup(
        keyed_decisions.filter(has_single_small_key), offer_lists, join_keys
    )
    direct_results = with_column_exprs(
        with_column_exprs(joined, offered=_other_supplier_offers("supplier", "run")),
        candidates="coalesce(sort_array(offered.external_id), array())",
        leader="array_min(offered)",
    )
    remaining = keyed_decisions.filter(f"NOT ({has_single_small_key})").select(
        decisions.columns
    )
    tiled_results = _with_tiled_candidates(remaining, offer_entries, scope, tile_rows)
    return direct_results.select(tiled_results.columns).union(tiled_results)


def _other_supplier_offers(supplier: str, run: str) -> str:
    """Return SQL that filters ``offered`` to offers active at ``run`` and not from ``supplier``."""
    return f"""filter(offered, _offer -> _offer.supplier <> {supplier}
                                     AND coalesce(_offer.valid_from < {run}, true)
                                     AND coalesce({run} < _offer.valid_to, true))"""


def _with_tiled_candidates(
    decisions: DataFrame, offer_entries: DataFrame, scope: Sequence[str], tile_rows: int
) -> DataFrame:
    """Add candidates with a tiled join, building one list per supplier, run, keys and scope."""
    tie_fields = ", ".join(
        ["supplier", "run", f"{keys.hash128('tied_keys')} AS keys", *scope]
    )
    with_tie_key = with_column_exprs(decisions, tie=f"struct({tie_fields})")
    lookups = with_tie_key.selectExpr(
        *scope, "explode(tied_keys) AS match_key", "tie AS asking"
    ).distinct()
    join_keys = [*scope, "match_key"]
    tiles = build_tiles(
        lookups.unionByName(offer_entries, allowMissingColumns=True),
        join_keys,
        tile_rows,
    )
    eligible_offers = _other_supplier_offers("_tie.supplier", "_tie.run")
    partial_lists = tiles.selectExpr(
        f"inline(transform(asking, _tie -> (_tie, {eligible_offers}))) AS (tie, part)"
    )
    # An offer tied on both an identifier and its name appears twice, so deduplicate the list.
    sorted_offers = (
        "sort_array(flatten(collect_list(arrays_zip(part.external_id, part.supplier))))"
    )
    deduplicated_ids = "filter(_found, (_offer, _at) -> NOT _offer <=> get(_found, _at - 1)).external_id"
    candidate_lists = aggregate_by(
        partial_lists,
        ["tie"],
        candidates=let("_found", sorted_offers, deduplicated_ids),
        leader="min(array_min(part))",
    )
    joined = join_lookup(with_tie_key, candidate_lists.hint("merge"), ["tie"]).drop(
        "tie"
    )
    return with_column_exprs(joined, candidates="coalesce(candidates, array())")
