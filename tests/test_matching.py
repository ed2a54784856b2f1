"""Tests for matching at scale: many tiles, skewed keys, few probes and approximate search."""

from math import comb

import pyarrow as pa
import pytest

from skuloom import Store
from skuloom.functions.sql import aggregate_by
from skuloom.matching import decisions, name_hashing, names
from skuloom.matching.clusters import with_cluster_key
from skuloom.matching.offers import Offers
from skuloom.matching.rules import MatchSettings
from skuloom.operators.changes import RUN_TYPE
from skuloom.operators.pairing import build_salted_tiles
from skuloom.scratch import materialize
from tests.expectations import check_name_recall
from tests.model import matching as model
from tests.model.items import pick
from tests.support import (
    assert_same_rows,
    day,
    frame,
    get_executed_plan,
    collect_rows,
    collect_sorted_tuples,
)

FIELDS = ("supplier", "external_id", "sku", "manufacturer_sku", "brand", "name")
SCHEMA = ", ".join(f"{field} STRING" for field in FIELDS)


@pytest.fixture(scope="module")
def true_name_pairs(catalog):
    pairs = (
        pair for listing in catalog for pair in model.rank_candidates(listing, catalog)
    )
    columns = (*model.PAIR_KEY, "similarity", "same_name")
    return [pick(pair, *columns) for pair in pairs if pair["similarity"] >= 0.72]


def test_small_tiles_find_all_name_pairs(spark, catalog, true_name_pairs):
    pairs_df = names.find_name_pairs(frame(spark, SCHEMA, catalog), tile_rows=32)
    assert_same_rows(collect_rows(pairs_df), true_name_pairs)


def test_approximate_search_has_high_recall_and_no_false_positives(
    spark, catalog, true_name_pairs
):
    def search(listings):
        df = frame(spark, SCHEMA, listings)
        return collect_rows(names.find_approximate_name_pairs(df, tile_rows=16))

    pairs = search(catalog)
    assert 200 < len(pairs) < len(true_name_pairs)
    check_name_recall(pairs, true_name_pairs)
    unrelated = [
        catalog[0] | {"supplier": "new", "name": str(7**i)} for i in range(5, 60)
    ]
    assert_same_rows(search([*catalog[::-1], *unrelated]), pairs)


@pytest.mark.side_by_side
def test_approximate_search_compares_small_fraction_of_pairs(spark, catalog):
    names_df = (
        frame(spark, SCHEMA, catalog)
        .filter("brand = ''")
        .select("brand", "name")
        .distinct()
    )
    flagged_df = names_df.selectExpr("*", "true AS asked", "true AS offered")
    tiles = aggregate_by(
        names.build_band_tiles(flagged_df, ["brand"]),
        ["tile"],
        asking="collect_list(IF(asks, name, NULL))",
        offered="collect_list(IF(offers, name, NULL))",
    ).collect()
    pairs = {
        frozenset((a, b))
        for tile in tiles
        for a in tile.asking
        for b in tile.offered
        if a != b
    }
    assert len(pairs) < 0.2 * comb(names_df.count(), 2)


@pytest.mark.side_by_side
def test_band_keys_are_computed_once(spark, catalog):
    names_df = materialize(
        frame(spark, SCHEMA, catalog).select("brand", "name").distinct()
    )
    tiles_df = names.build_band_tiles(
        names_df.selectExpr("*", "true asked", "true offered"), ["brand"]
    )
    assert get_executed_plan(tiles_df).count("ArrowEvalPython") == 1


@pytest.mark.parametrize(
    ("sampled", "most_rows"), [("id % 7 = 0", 140), ("false", 600)]
)
@pytest.mark.side_by_side
def test_salting_splits_skewed_key_and_covers_each_pair_once(spark, sampled, most_rows):
    df = spark.range(1800).selectExpr(
        "IF(id % 3 = 0, -1L, id DIV 6) bucket",
        "id",
        "id % 4 > 0 asks",
        "id % 5 > 1 offers",
    )
    tiles = aggregate_by(
        build_salted_tiles(df, "id", df.filter(sampled), 7),
        ["tile"],
        asking="collect_list(IF(asks, id, NULL))",
        offered="collect_list(IF(offers, id, NULL))",
        seats="count(*)",
    ).collect()
    probes, offers = (
        collect_sorted_tuples(df.filter(side), "bucket", "id")
        for side in ("asks", "offers")
    )
    expected = [
        (a, b)
        for bucket_a, a in probes
        for bucket_b, b in offers
        if bucket_a == bucket_b
    ]
    assert sorted(
        (a, b) for tile in tiles for a in tile.asking for b in tile.offered
    ) == sorted(expected)
    assert max(tile.seats for tile in tiles) <= most_rows


@pytest.mark.parametrize("step_bytes", [1, 50, 10_000])
def test_rebatching_does_not_split_tiles(step_bytes):
    tiles = [-5, -5, *[0] * 9, 3, 4, 4, 4, 8]
    records = pa.record_batch({"tile": tiles})
    batches = [
        records.slice(0, 0),
        *(records.slice(i, 2) for i in range(0, len(tiles), 2)),
    ]
    rebatched = [
        batch["tile"].to_pylist()
        for batch in name_hashing.rebatch_by_tile(batches, step_bytes)
    ]
    assert sum(rebatched, []) == tiles and all(rebatched)
    assert sum(len(set(batch)) for batch in rebatched) == len(set(tiles))


def test_approximate_search_handles_long_names_and_empty_input(spark, catalog):
    long_name = " ".join(listing["name"] for listing in catalog[:5])
    listings = [
        catalog[0] | {"supplier": suffix, "name": long_name + suffix} for suffix in "ab"
    ]
    pairs_df = names.find_approximate_name_pairs(frame(spark, SCHEMA, listings))
    assert collect_sorted_tuples(pairs_df, "supplier", "candidate_supplier") == [
        ("a", "b"),
        ("b", "a"),
    ]
    assert names.find_approximate_name_pairs(frame(spark, SCHEMA, [])).isEmpty()


@pytest.mark.parametrize(
    "values",
    [
        model.SETTINGS["lenient"],
        (0.9, 0.9, 0, 0.9, 0.5, 0.5),
        (0.8, 0, 0.05, 1, 0.7, 0.8),
        (0, 0.75, 2, 1, 0, 0),
        (0, 0, 0, 0, 1, 0),
    ],
)
@pytest.mark.side_by_side
def test_decisions_with_custom_settings_match_reference_model(spark, catalog, values):
    # These listings can tie on both code and name, but each must still count as one candidate.
    base = catalog[0] | {
        "sku": "T",
        "manufacturer_sku": "T",
        "brand": "T",
        "name": "abcde",
    }
    duplicates = [
        base | {"supplier": "t1"},
        base | {"supplier": "t2", "manufacturer_sku": ""},
    ]
    duplicates += [base | {"supplier": "t3", "manufacturer_sku": "", "name": "abcdx"}]
    listings_df = frame(spark, SCHEMA, duplicates + catalog[:120])
    settings = MatchSettings(*values)
    decisions_df = materialize(
        decisions.decide(listings_df, listings_df, settings=settings)
    )
    result_df = decisions.with_candidates(
        decisions_df, decisions.explode_offer_keys(listings_df)
    )
    columns = (*model.DECISION_COLUMNS, "candidates")
    expected = model.match_catalog_with_settings(values, duplicates + catalog[:120])
    assert_same_rows(
        collect_rows(
            result_df.selectExpr("array(supplier, external_id) AS key", *columns)
        ),
        [
            pick(outcome, *columns) | {"key": list(key)}
            for key, outcome in expected.items()
        ],
    )


@pytest.mark.parametrize(
    "given", ["-1,1,1,1,1,1", "1,nan,1,1,1,1", "1,1,1,1,1.1,1", "1,1", "lax"]
)
def test_invalid_settings_are_rejected(given):
    with pytest.raises(ValueError):
        MatchSettings.parse(given)


@pytest.mark.side_by_side
def test_name_cache_preserves_decisions_as_offers_change(spark, catalog, store):
    without_skus = [
        listing | {"sku": "", "manufacturer_sku": ""} for listing in catalog
    ]
    columns = ("external_id", *model.DECISION_COLUMNS)
    for probe_count, offer_slice in (
        (40, slice(200)),
        (20, slice(100, 250)),
        (60, slice(50, 300)),
    ):
        probes, offers = without_skus[:probe_count], without_skus[offer_slice]
        with store.transaction() as txn:
            input_dfs = (frame(spark, SCHEMA, side) for side in (probes, offers))
            actual = collect_rows(decisions.decide(*input_dfs, txn).select(*columns))
        expected = [
            probe | model.decide_match(model.rank_candidates(probe, offers))
            for probe in probes
        ]
        assert_same_rows(actual, [pick(row, *columns) for row in expected])


@pytest.mark.parametrize("probe_count", [12, 300])
@pytest.mark.side_by_side
def test_decisions_and_ties_across_tiles(spark, catalog, probe_count):
    probes = catalog[:probe_count]
    offers_df = frame(spark, SCHEMA, catalog)
    decisions_df = materialize(
        decisions.decide(frame(spark, SCHEMA, probes), offers_df, tile_rows=16)
    )
    result_df = decisions.with_candidates(
        decisions_df, decisions.explode_offer_keys(offers_df), tile_rows=2
    )
    columns = ("external_id", *model.DECISION_COLUMNS, "candidates")
    expected = [
        pick(
            probe | model.decide_match(model.rank_candidates(probe, catalog)), *columns
        )
        for probe in probes
    ]
    assert_same_rows(collect_rows(result_df.select(*columns)), expected)


@pytest.mark.side_by_side
def test_long_history_is_searched_by_epoch_and_cached_without_losing_links(
    strained, catalog
):
    def make_run(day_offset):
        return {"started_at": day(day_offset), "serial": 0, "batch_id": "b"}

    probes = [
        listing | {"run": make_run(i % 60 + 0.5)} for i, listing in enumerate(catalog)
    ]
    offers = [
        listing
        | {
            "valid_from": make_run(i % 71 - 5),
            "valid_to": make_run(i % 71) if i % 50 else None,
        }
        for i, listing in enumerate(catalog)
    ]

    def get_offers_as_of(timestamp):
        started = (
            offer for offer in offers if offer["valid_from"]["started_at"] < timestamp
        )
        return [
            offer
            for offer in started
            if timestamp < (offer["valid_to"] or make_run(99))["started_at"]
        ]

    probes_df = frame(strained, f"{SCHEMA}, run {RUN_TYPE}", probes)
    offers_df = frame(
        strained, f"{SCHEMA}, valid_from {RUN_TYPE}, valid_to {RUN_TYPE}", offers
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    names.with_epochs(probes_df, offers_df, len(probes))[0], "epoch"
                )
            )
        )
        > 3
    )
    columns = ("external_id", *model.DECISION_COLUMNS)
    expected = [
        pick(
            probe
            | model.decide_match(
                model.rank_candidates(
                    probe, get_offers_as_of(probe["run"]["started_at"])
                )
            ),
            *columns,
        )
        for probe in probes
    ]
    store = Store(strained)
    versioned_offers_df = offers_df.selectExpr("*", "1L AS listed_in")
    with store.transaction() as txn:
        decisions_df = decisions.decide(probes_df, versioned_offers_df, txn)
        assert_same_rows(collect_rows(decisions_df.select(*columns)), expected)

    # Names that never shared an epoch must not be cached as already compared.
    with store.transaction() as txn:
        active_offers = Offers(
            versioned_offers_df.drop("valid_from", "valid_to"), 2 * len(catalog)
        )
        cached_links, recomputed_links = (
            collect_sorted_tuples(
                names.name_links(
                    probes_df, active_offers, names.NameSearch(), cache_txn
                ),
                "*",
            )
            for cache_txn in (txn, None)
        )
    assert cached_links == recomputed_links


@pytest.fixture(scope="module")
def crowded(spark):
    """Return skewed listings in equal thirds: same SKU, same name and one supplier's duplicates."""
    return spark.range(60_000).selectExpr(
        "IF(id % 3 = 2, 'copier', string(id DIV 3 % 100)) AS supplier",
        "string(id) AS external_id",
        "IF(id % 3 = 0, 'NA', '') AS sku",
        "'' AS manufacturer_sku",
        "'' AS brand",
        "array('', 'Hex bolt', 'Hex bolts')[int(id % 3)] AS name",
    )


def test_skewed_key_candidates_are_counted_without_generating_all_pairs(crowded):
    counts_df = (
        decisions.decide(crowded, crowded)
        .groupBy("confidence", "candidate_count")
        .count()
    )
    assert collect_sorted_tuples(counts_df, "*") == [
        (0.65 * (16 / 17), 20_000, 20_000),
        (0.65, 19_800, 20_000),
        (1.0, 19_800, 20_000),
    ]


def test_skewed_key_forms_single_cluster(crowded):
    sizes_df = (
        with_cluster_key(crowded)
        .groupBy("cluster_supplier", "cluster_external_id")
        .count()
    )
    assert collect_sorted_tuples(sizes_df.filter("count > 1"), "*") == [
        ("0", "0", 20_000)
    ]
