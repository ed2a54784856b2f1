"""Fuzzy name matching within a brand.

At a threshold of 0.72 almost any two names share a short n-gram, so no n-gram join is both lossless
and selective. Instead, a brand's distinct names are split into bounded tiles distributed across the
cluster. Within a tile, matrix bounds prune almost every pair, and only true matches become rows.
Listings are joined to those links afterwards, and a store caches them for its next commit.

The cost is quadratic in the number of names per brand. The approximate search instead builds tiles
from names that share a MinHash band key, and misses a few of the weaker links.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.similarity import name_similarity
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.matching import name_hashing, tile_search
from skuloom.matching.offers import Offers
from skuloom.matching.rules import STANDARD, with_folded_name
from skuloom.operators.pairing import (
    build_self_join_tiles,
    build_salted_tiles,
    count_tile_entries,
    build_tiles,
)
from skuloom.operators.sequences import running_sum, scan
from skuloom.operators.skew import (
    semi_join,
    get_group_limit,
    groups_within,
    join_lookup,
    default_partition_count,
)
from skuloom.scratch import materialize, materialize_with_metrics
from skuloom.segments import Table, collect_lookup_keys
from skuloom.store import Transaction

TILE_ROWS = 2048

NAME_COLUMNS = ("brand", "name")
NAME_LINKS = Table(
    "name_links",
    ("brand STRING", "name STRING", "candidate STRING", "similarity DOUBLE"),
    key=(*NAME_COLUMNS, "candidate"),
    cluster_by=NAME_COLUMNS,
)
# Per-name watermark: the name has been compared with all active offers listed up to this version.
QUERIED_NAMES = Table(
    "asked_names",
    ("brand STRING", "name STRING", "asked_in BIGINT"),
    key=NAME_COLUMNS,
    cluster_by=NAME_COLUMNS,
)

_SEARCH_SETTINGS_MARK = "name_link_search"
_LISTINGS_PER_CHUNK = 256
_SAMPLED_PER_TILE = 64
_EPOCHS_PER_GROUP_LIMIT = 10


class NameSearch(NamedTuple):
    """Similarity threshold and search strategy for fuzzy name matching."""

    floor: float = STANDARD.min_similarity
    approximate: bool = False
    tile_rows: int = TILE_ROWS


def find_name_pairs(listings: DataFrame, tile_rows: int = TILE_ROWS) -> DataFrame:
    """Return all ordered cross-supplier listing pairs with the same brand and similar names."""
    chunks, metrics = materialize_with_metrics(_chunk_by_name(listings))
    names = chunks.filter("chunk = 0").selectExpr("brand", "struct(name) AS entry")
    with groups_within(metrics["rows"]):
        tiles = build_self_join_tiles(names, ["brand"], tile_rows)
    return _expand_to_listing_pairs(
        chunks, _search_tiles(tiles, STANDARD.min_similarity, both_ways=True)
    )


def find_approximate_name_pairs(
    listings: DataFrame, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Approximate ``find_name_pairs`` with far fewer comparisons. Identical names always match.

    Two names are compared if one probes a band key of the other, regardless of any other products.
    """
    chunks, metrics = materialize_with_metrics(_chunk_by_name(listings))
    name_roles = chunks.filter("chunk = 0").selectExpr(
        *NAME_COLUMNS, "true AS asked", "true AS offered"
    )
    search = NameSearch(tile_rows=tile_rows)
    with groups_within(metrics["rows"]):
        candidates = _prefilter_pairs(
            build_band_tiles(name_roles, ["brand"], tile_rows), search.floor
        )
    pairs = candidates.selectExpr(
        "brand", "least(name, candidate) a", "greatest(name, candidate) b"
    )
    both_ways = _deduplicate_pairs(pairs).selectExpr(
        "brand", "stack(2, a, b, b, a) AS (name, candidate)"
    )
    return _expand_to_listing_pairs(
        chunks, _filter_by_similarity(both_ways, search.floor)
    )


def build_band_tiles(
    name_roles: DataFrame, blocking_keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Group the ``asked`` names that probe a band key with the ``offered`` names indexed under it.

    The ``asks`` and ``offers`` flags give a name's role in a ``tile``. Names are compared only if
    their ``blocking_keys`` match. Hot keys are split into tiles of about ``tile_rows`` rows, and
    never dropped.
    """
    names = name_roles.filter("asked OR offered").repartition(
        default_partition_count(name_roles), "name"
    )
    stride = max(1, tile_rows // _SAMPLED_PER_TILE)
    sample = _explode_band_keys(
        names.filter(f"crc32(name) % {stride} = 0"), blocking_keys
    )
    return build_salted_tiles(
        _explode_band_keys(names, blocking_keys), "name", sample, tile_rows / stride
    )


def _explode_band_keys(names: DataFrame, blocking_keys: Sequence[str]) -> DataFrame:
    with_keys = names.withColumn("keys", name_hashing.band_keys("name"))
    keys_expr = f"IF(asked, keys, slice(keys, 1, {name_hashing.BANDS}))"
    # With an inner explode, Spark would compute the keys again to check that they are non-empty.
    exploded = with_keys.selectExpr(
        "* EXCEPT (keys)", f"posexplode_outer({keys_expr}) AS (probe, key)"
    )
    return exploded.selectExpr(
        f"xxhash64(key, {', '.join(blocking_keys)}) AS bucket",
        *NAME_COLUMNS,
        "asked AS asks",
        f"offered AND probe < {name_hashing.BANDS} AS offers",
    )


def _prefilter_pairs(tiles: DataFrame, min_similarity: float) -> DataFrame:
    prefilter = partial(name_hashing.plausible_pairs, min_similarity)
    return tiles.mapInArrow(prefilter, "brand STRING, name STRING, candidate STRING")


def _deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Deduplicate pairs without letting AQE coalesce them: they are small but costly to score."""
    return pairs.repartition(default_partition_count(pairs), *pairs.columns).distinct()


def _filter_by_similarity(pairs: DataFrame, min_similarity: float) -> DataFrame:
    similarity_once = F.explode(F.array(name_similarity("name", "candidate")))
    return pairs.withColumn("similarity", similarity_once).filter(
        F.col("similarity") >= min_similarity
    )


def _chunk_by_name(listings: DataFrame) -> DataFrame:
    """Group listings by brand and case-folded name into numbered chunks of bounded size."""
    normalized = with_folded_name(
        listings.filter("name <> ''").select(*KEY_COLUMNS, *NAME_COLUMNS)
    )
    numbered = scan(normalized, NAME_COLUMNS, KEY_COLUMNS, {"place": running_sum("1")})
    return aggregate_by(
        with_column_exprs(numbered, chunk=f"(place - 1) DIV {_LISTINGS_PER_CHUNK}"),
        [*NAME_COLUMNS, "chunk"],
        members="collect_list(struct(supplier, external_id))",
        sole="IF(min(supplier) = max(supplier), min(supplier), NULL)",
    )


def _expand_to_listing_pairs(chunks: DataFrame, fuzzy_links: DataFrame) -> DataFrame:
    exact_links = chunks.filter("chunk = 0 AND size(members) > 1").selectExpr(
        *NAME_COLUMNS, "name", "1D"
    )
    links = fuzzy_links.union(exact_links)
    candidate_chunks = chunks.selectExpr(
        "brand", "name AS candidate", "members AS rivals", "sole AS rival"
    )
    chunk_pairs = links.join(chunks, list(NAME_COLUMNS)).join(
        candidate_chunks, ["brand", "candidate"]
    )
    # Repartition chunk pairs before exploding them, so a common name is spread across many tasks.
    repartitioned = chunk_pairs.filter("coalesce(sole <> rival, true)").repartition(
        default_partition_count(chunks)
    )
    pairs = repartitioned.selectExpr("*", "inline(members)").selectExpr(
        *KEY_COLUMNS,
        "inline(rivals) AS (candidate_supplier, candidate_id)",
        "similarity",
        "name = candidate AS same_name",
    )
    return pairs.filter("supplier <> candidate_supplier")


def _search_tiles(
    tiles: DataFrame, min_similarity: float, both_ways: bool
) -> DataFrame:
    search = partial(tile_search.similar_names, min_similarity, both_ways)
    return tiles.select("brand", "asking", "offered").mapInArrow(
        search, NAME_LINKS.schema
    )


def name_links(
    probes: DataFrame,
    offers: Offers,
    search: NameSearch,
    transaction: Transaction | None = None,
    dated_count: int = 0,
) -> DataFrame:
    """Return distinct ``NAME_LINKS`` from probe names to similar, non-identical offer names.

    Probe names must be case-folded. ``dated_count`` is the number of probes with a ``run``. With a
    ``transaction``, a name already queried in its store is compared only with offers listed since
    then, and the new links are written to that transaction.
    """
    search_settings = [search.floor, search.approximate]
    use_cache = (
        transaction and transaction.store.mark(_SEARCH_SETTINGS_MARK) == search_settings
    )
    if use_cache:
        lookup_keys = collect_lookup_keys(probes, NAME_COLUMNS)
        probe_side, offer_side = _pending_comparisons(
            probes, offers, transaction.store.read(QUERIED_NAMES, lookup_keys)
        )
    else:
        probe_side, offer_side = (
            with_column_exprs(df, is_new="true")
            for df in (probes, offers.of_brands(probes))
        )
    sides = probe_side, with_folded_name(offer_side.filter("name <> ''"))
    epoch_sides = with_epochs(*sides, dated_count)
    name_roles = materialize(
        _uses(*epoch_sides or (with_column_exprs(side, epoch="0L") for side in sides))
    )
    links = _compare_names(name_roles, ["brand", "epoch", "is_new"], search)
    links = materialize(links.distinct()) if epoch_sides else links
    if transaction:
        # With epochs, a name has not been compared with every offer listed in the current version.
        watermark = transaction.version - 1 if epoch_sides else transaction.version
        queried_names = name_roles.filter("asked").selectExpr(
            *NAME_COLUMNS, f"{watermark} AS asked_in"
        )
        write = transaction.upsert if use_cache else transaction.replace
        write(QUERIED_NAMES, queried_names.distinct() if epoch_sides else queried_names)
        write(NAME_LINKS, links)
        transaction.set_mark(_SEARCH_SETTINGS_MARK, search_settings)
    if not use_cache:
        return links
    cached_links = semi_join(
        transaction.store.read_log(NAME_LINKS, lookup_keys), probes, NAME_COLUMNS
    )
    return materialize(cached_links.unionByName(links).distinct())


def _pending_comparisons(
    probes: DataFrame, offers: Offers, queried_names: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the probes and offers still to be compared, both flagged with ``is_new``.

    New names are compared with their whole brand, and known names only with its newer offers.
    """
    flagged = with_column_exprs(
        probes.join(queried_names, list(NAME_COLUMNS), "left"),
        is_new="asked_in IS NULL",
    )
    probe_side, metrics = materialize_with_metrics(flagged, horizon="min(asked_in)")
    known_probes = probe_side.filter("NOT is_new")
    watermarks = aggregate_by(known_probes, ["brand"], horizon="min(asked_in)")
    recent_offers = join_lookup(
        offers.of_brands(known_probes, metrics["horizon"]),
        watermarks,
        ["brand"],
        "inner",
    )
    incremental_offers = recent_offers.filter(
        "coalesce(listed_in > horizon, true)"
    ).drop("horizon")
    brand_offers = offers.of_brands(probe_side.filter("is_new"))
    return probe_side, with_column_exprs(brand_offers, is_new="true").unionByName(
        with_column_exprs(incremental_offers, is_new="false")
    )


def _uses(probes: DataFrame, offers: DataFrame) -> DataFrame:
    """Return distinct names per block, flagged as probe (``asked``) and offer (``offered``)."""
    keys = (*NAME_COLUMNS, "epoch", "is_new")
    combined = probes.selectExpr(*keys, "true AS asks").union(
        offers.selectExpr(*keys, "false")
    )
    return aggregate_by(
        combined, keys, asked="bool_or(asks)", offered="NOT bool_and(asks)"
    )


def _compare_names(
    name_roles: DataFrame, blocking_keys: list[str], search: NameSearch
) -> DataFrame:
    min_similarity, approximate, tile_rows = search
    if approximate:
        candidates = _prefilter_pairs(
            build_band_tiles(name_roles, blocking_keys, tile_rows), min_similarity
        )
        return materialize(
            _filter_by_similarity(_deduplicate_pairs(candidates), min_similarity)
        )
    sides = name_roles.selectExpr(
        *blocking_keys,
        "IF(asked, struct(name), NULL) AS asking",
        "IF(offered, struct(name), NULL) AS offered",
    )
    tiles = build_tiles(
        sides,
        blocking_keys,
        tile_rows,
        count_tile_entries(sides, blocking_keys, tile_rows),
    )
    return materialize(_search_tiles(tiles, min_similarity, both_ways=False))


def with_epochs(
    probes: DataFrame, offers: DataFrame, dated: int
) -> tuple[DataFrame, DataFrame] | None:
    """Add an ``epoch`` time bucket to both sides, so a probe shares one with every active offer.

    This avoids comparing all pairs across a long history of short-lived offers. An epoch is at
    least twice the mean offer lifetime, so offers are replicated 1.5 times on average, and has
    enough probes to fill its tiles. Epochs are numbered backwards in time from 0, the latest.
    Returns None if there would be only one epoch.
    """
    max_epochs = dated * _EPOCHS_PER_GROUP_LIMIT / get_group_limit(probes)
    if max_epochs <= 1:
        return None
    to_seconds = "unix_seconds({}.started_at)".format
    min_time, max_time = probes.selectExpr(
        f"min({to_seconds('run')})", f"max({to_seconds('run')})"
    ).first()
    intervals = with_column_exprs(
        offers,
        _begun=f"{max_time}L - greatest({to_seconds('valid_from')}, {min_time}L)",
        _ended=f"{max_time}L - least({to_seconds('valid_to')}, {max_time}L)",
    ).filter("_ended <= _begun")
    mean_lifetime = intervals.selectExpr("avg(_begun - _ended)").first()[0] or 0
    epoch_length = int(max(2 * mean_lifetime, (max_time - min_time) / max_epochs)) + 1
    if epoch_length > max_time - min_time:
        return None
    epochs_expr = f"explode(sequence(_ended DIV {epoch_length}, _begun DIV {epoch_length})) AS epoch"
    dated = with_column_exprs(
        probes, epoch=f"({max_time}L - {to_seconds('run')}) DIV {epoch_length}"
    )
    return dated, intervals.selectExpr("* EXCEPT (_begun, _ended)", epochs_expr)
