"""Offer sources for matching: a DataFrame, or key lookups in a store's inverted index.

Every active listing is indexed under the *terms* that it could share with another. The index is a
log: a commit appends -1 for each removed posting and +1 for each added one, so price and stock
changes need no writes. A posting includes the listing's matching fields, to avoid reading products,
and the store version in which it was listed, so that older postings can be skipped.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame

from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import fan_out, add_missing_columns
from skuloom.functions.text import fold_case
from skuloom.matching import keys
from skuloom.matching.rules import MATCH_FIELDS
from skuloom.operators.changes import RUN_TYPE
from skuloom.scratch import materialize
from skuloom.segments import Table, sum_net_amounts
from skuloom.store import Store

LISTING_COLUMNS = (*KEY_COLUMNS, *MATCH_FIELDS)
_LISTING_CHANGE_SCHEMA = (*(f"{name} STRING" for name in LISTING_COLUMNS), "change INT")

OFFER_INDEX = Table(
    "offer_index",
    ("term BIGINT", "listed_in BIGINT", *_LISTING_CHANGE_SCHEMA),
    cluster_by=("term",),
    group_rows=500,
    shards=16,
    prehashed=True,
    netted_by="change",
)

# Listings added or removed since the catalog's decisions were last refreshed.
LISTING_CHANGES = Table("moved_listings", _LISTING_CHANGE_SCHEMA, netted_by="change")

# A (condition, term hash) pair. Hash collisions only fetch extra offers that do not score.
Term = tuple[str, str]
NAME_TERM = (keys.HAS_NAME, f"xxhash64('name', brand, {fold_case('name')})")
KEY_TERMS = (
    (keys.HAS_SKU, "xxhash64('sku', sku)"),
    (keys.HAS_MANUFACTURER_SKU, "xxhash64('maker sku', brand, manufacturer_sku)"),
    NAME_TERM,
)
BRAND_TERM = (keys.HAS_NAME, "xxhash64('brand', brand)")
TERMS = (*KEY_TERMS, BRAND_TERM)

# Offers are prefiltered before the shuffle when the offer-to-probe ratio exceeds this value.
_PLENTY = 20


def build_postings(listings: DataFrame, terms: Sequence[Term] = TERMS) -> DataFrame:
    """Return one row per listing and applicable ``term``."""
    return fan_out(listings, ["term"], terms)


def find_listings_sharing_terms(
    store: Store,
    listings: DataFrame,
    terms: Sequence[Term] = TERMS,
    after_version: int = 0,
) -> DataFrame:
    """Return the store's active listings that share one of ``terms`` with any of ``listings``.

    Only listings added after store version ``after_version`` are read.
    """
    postings = store.read_log_at(OFFER_INDEX, build_postings(listings, terms)).filter(
        f"listed_in > {after_version}"
    )
    return sum_net_amounts(postings.drop("term"), "change").drop("change")


def as_offers(listings: DataFrame) -> DataFrame:
    """Add any missing validity and version columns.

    A listing with no validity interval is always active. One with no version always counts as new.
    """
    return add_missing_columns(
        listings, valid_from=RUN_TYPE, valid_to=RUN_TYPE, listed_in="BIGINT"
    )


class Offers:
    """Offers backed by a DataFrame. ``listings`` is an upper bound on offers plus probes."""

    def __init__(self, rows: DataFrame, listings: int, plentiful: bool = False) -> None:
        self.rows = as_offers(rows)
        self.listings = listings
        self.plentiful = plentiful

    @classmethod
    def facing(cls, probes: DataFrame, offers: DataFrame | Offers) -> Offers:
        """Return an ``Offers`` instance as is, or wrap a DataFrame after counting both sides."""
        if isinstance(offers, Offers):
            return offers
        sides = probes.selectExpr("true AS asks").union(offers.selectExpr("false"))
        probe_count, listings = sides.selectExpr("count_if(asks)", "count(*)").first()
        return cls(
            offers, listings, plentiful=listings - probe_count > _PLENTY * probe_count
        )

    def near(self, probes: DataFrame, terms: Sequence[Term]) -> DataFrame:
        """Return a superset of the offers that share a term with a probe, without duplicates."""
        return self.rows

    def consulted(self) -> DataFrame:
        """Return all offers that ``near`` has returned so far, without duplicates."""
        return self.rows

    def of_brands(self, probes: DataFrame, after_version: int = 0) -> DataFrame:
        """Return a superset of the probe brands' named offers listed after ``after_version``."""
        return self.rows


class IndexedOffers(Offers):
    """Offers backed by a store's index, reading only the active listings that the probes look up.

    During a commit, offers of the ``committing_suppliers`` come from ``rows`` instead of the index.
    """

    def __init__(
        self,
        store: Store,
        probe_count: int,
        rows: DataFrame | None = None,
        committing_suppliers: DataFrame | None = None,
    ) -> None:
        rows = (
            OFFER_INDEX.empty(store.spark).select(*LISTING_COLUMNS)
            if rows is None
            else rows
        )
        super().__init__(rows, 2 * probe_count + store.size(OFFER_INDEX))
        self._store = store
        self._committing = committing_suppliers
        self._found: list[DataFrame] = []

    def near(self, probes: DataFrame, terms: Sequence[Term]) -> DataFrame:
        self._found.append(materialize(self._of_others(probes, terms)))
        return self._with_own(self._found[-1])

    def consulted(self) -> DataFrame:
        return self._with_own(reduce(DataFrame.union, self._found).distinct())

    def of_brands(self, probes: DataFrame, after_version: int = 0) -> DataFrame:
        return self._with_own(self._of_others(probes, [BRAND_TERM], after_version))

    def _of_others(
        self, probes: DataFrame, terms: Sequence[Term], after_version: int = 0
    ) -> DataFrame:
        indexed_offers = find_listings_sharing_terms(
            self._store, probes, terms, after_version
        )
        if self._committing is None:
            return indexed_offers
        return indexed_offers.join(self._committing, "supplier", "left_anti")

    def _with_own(self, indexed_offers: DataFrame) -> DataFrame:
        return self.rows.unionByName(indexed_offers, allowMissingColumns=True)
