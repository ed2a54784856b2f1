"""Incremental refresh of the catalog's match decisions.

Each commit queues the listings it added or removed. A changed listing can only affect a product
if it scores at least as high as that product's current top candidate. The index is used to find
those products from the changed keys and similar names, and only they are rematched.
"""

from __future__ import annotations

from dataclasses import astuple

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.jobs import job
from skuloom.layout import (
    PRODUCT_TABLE_OPTIONS,
    DECISION,
    PRODUCT_KEY_COLUMNS,
    PRODUCTS,
)
from skuloom.matching import decisions, keys
from skuloom.matching.decisions import DECISION_COLUMNS
from skuloom.matching.names import NameSearch, name_links
from skuloom.matching.offers import (
    LISTING_COLUMNS,
    LISTING_CHANGES,
    IndexedOffers,
    Offers,
    find_listings_sharing_terms,
)
from skuloom.matching.rules import (
    MATCH_FIELDS,
    STANDARD,
    TIE_MARGIN,
    MatchSettings,
    with_folded_name,
)
from skuloom.operators.skew import groups_within, join_lookup
from skuloom.plans.commit import CATALOG_SETTINGS_MARK, index_offers, read_live_offers
from skuloom.plans.ingest import ingest, open_seeded_store
from skuloom.scratch import materialize, materialize_with_metrics
from skuloom.segments import Table
from skuloom.sources.tables import read_tables
from skuloom.store import Store, Transaction

# Each product's match decision, with hashes of its top candidates and its own match fields. All
# non-key columns are null for a removed product (a tombstone).
CATALOG_MATCHES = Table(
    "catalog_matches",
    (
        *PRODUCT_KEY_COLUMNS,
        *DECISION,
        f"tie_tag {keys.MATCH_KEY_TYPE}",
        f"fields {keys.MATCH_KEY_TYPE}",
    ),
    counters=(("products_rematched", "count(decision)"),),
    **PRODUCT_TABLE_OPTIONS,
)


def catalog_matches(store: Store) -> DataFrame:
    """Return the match decision of every product that was live at the last ``rematch_store``."""
    return store.read(CATALOG_MATCHES).filter("decision IS NOT NULL")


def rematch_store(store: Store, settings: MatchSettings = STANDARD) -> None:
    """Refresh ``catalog_matches`` incrementally, or fully on a first call or settings change."""
    index_offers(store)
    with store.transaction() as txn:
        if store.mark(CATALOG_SETTINGS_MARK) != list(astuple(settings)):
            _rematch_all(txn, settings)
        elif store.has(LISTING_CHANGES):
            _rematch_affected(txn, settings)


def find_affected_listings(
    store: Store, listing_changes: DataFrame, settings: MatchSettings
) -> DataFrame:
    """Return products whose top score a changed listing ties or beats. May contain duplicates."""
    related_listings = materialize(find_listings_sharing_terms(store, listing_changes))
    current_scores = store.read_near(CATALOG_MATCHES, related_listings).select(
        *KEY_COLUMNS, "confidence"
    )
    scored_listings = with_column_exprs(
        related_listings.join(current_scores, list(KEY_COLUMNS)),
        listing=f"struct({', '.join(LISTING_COLUMNS)})",
    )
    neighbours = materialize(with_folded_name(scored_listings))

    name_matchable = neighbours.filter(decisions.name_match_possible(settings))
    changed_offers = Offers(listing_changes, store.size(LISTING_CHANGES))
    links = name_links(
        name_matchable, changed_offers, NameSearch(settings.min_similarity)
    )
    lookups = decisions.build_key_lookups(neighbours, settings).unionByName(
        decisions.build_name_lookups(name_matchable, links, settings),
        allowMissingColumns=True,
    )
    eligible_lookups = lookups.filter(
        f"score > coalesce(confidence, 0) - {TIE_MARGIN}D"
    )
    changed_keys = aggregate_by(
        decisions.explode_offer_keys(listing_changes),
        ["match_key"],
        first="min(supplier)",
        last="max(supplier)",
    )
    affected_lookups = join_lookup(
        eligible_lookups, changed_keys, ["match_key"], "inner"
    )
    return affected_lookups.filter("supplier <> first OR supplier <> last").select(
        "listing.*"
    )


def _rematch_all(txn: Transaction, settings: MatchSettings) -> None:
    listings = read_live_offers(txn.store)
    product_count = txn.store.size(PRODUCTS)
    offers = Offers(listings, 2 * product_count)
    match_decisions = decisions.decide(
        _with_match_fields_hash(listings.select(*LISTING_COLUMNS)),
        offers,
        txn,
        settings,
    )
    txn.replace(CATALOG_MATCHES, match_decisions, expected_rows=product_count)
    txn.clear(LISTING_CHANGES)
    txn.set_mark(CATALOG_SETTINGS_MARK, list(astuple(settings)))


def _rematch_affected(txn: Transaction, settings: MatchSettings) -> None:
    store = txn.store
    listing_changes = materialize(store.read(LISTING_CHANGES))
    with groups_within(store.size(PRODUCTS) + store.size(LISTING_CHANGES)):
        affected = find_affected_listings(store, listing_changes, settings)
    to_rematch, counts = materialize_with_metrics(
        affected.union(
            listing_changes.filter("change > 0").select(*LISTING_COLUMNS)
        ).distinct()
    )
    offers = IndexedOffers(store, counts["rows"])
    match_decisions = decisions.decide(
        _with_match_fields_hash(to_rematch), offers, txn, settings
    )
    tombstones = aggregate_by(
        listing_changes, KEY_COLUMNS, balance="sum(change)"
    ).filter("balance < 0")
    updates = match_decisions.unionByName(tombstones, allowMissingColumns=True)
    txn.upsert(CATALOG_MATCHES, updates, expected_rows=counts["rows"])
    txn.clear(LISTING_CHANGES)


def _with_match_fields_hash(listings: DataFrame) -> DataFrame:
    return with_column_exprs(listings, fields=keys.hash128(*MATCH_FIELDS))


@job
def refresh_matches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the feed, rematch affected products and return those whose result changed.

    A result covers the decision and its top candidates, so other suppliers' changes can affect it.
    """
    store = open_seeded_store(spark, data_dir, output_dir)
    if not store.mark(CATALOG_SETTINGS_MARK):
        rematch_store(store)
    before = catalog_matches(store).selectExpr(*KEY_COLUMNS, "struct(*) AS old")
    ingest(
        store, *read_tables(spark, data_dir, "feed_rows", "crawl_batches"), matcher=None
    )
    rematch_store(store)
    after = catalog_matches(store).selectExpr(*KEY_COLUMNS, "struct(*) AS new")
    output_columns = [column for column in DECISION_COLUMNS if column != "confidence"]
    diff = before.join(after, list(KEY_COLUMNS), "full").selectExpr(
        *KEY_COLUMNS,
        """CASE WHEN old IS NULL THEN 'entered'
                WHEN new IS NULL THEN 'left'
                WHEN old.decision <> new.decision THEN 'redecided'
                WHEN old.tie_tag <> new.tie_tag THEN 'retargeted' END AS change_kind""",
        "NOT old.fields <=> new.fields AS own_change",
        *(
            f"{state}.{name} AS {state}_{name}"
            for state in ("old", "new")
            for name in output_columns
        ),
    )
    return diff.filter("change_kind IS NOT NULL")
