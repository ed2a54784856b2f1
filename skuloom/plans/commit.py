"""Staging and committing: the two transactions that every source goes through.

``stage_runs`` records the data from a set of runs. ``commit`` then applies all ready runs in order,
across all suppliers, in a constant number of Spark jobs. Both steps are safe to retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.functions import product
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.layout import (
    MATCH_CANDIDATES,
    DELTAS,
    MATCHES,
    OPEN_RUNS,
    PRODUCTS,
    QUARANTINE,
    READY_ROWS,
    REVIEWS,
    RUNS,
    SNAPSHOTS,
    STAGED,
    STATES,
)
from skuloom.matching.decisions import Matcher, decide, explode_offer_keys
from skuloom.matching.offers import (
    LISTING_COLUMNS,
    LISTING_CHANGES,
    OFFER_INDEX,
    TERMS,
    IndexedOffers,
    Offers,
    build_postings,
)
from skuloom.matching.rules import MATCH_FIELDS
from skuloom.operators.changes import (
    ReplayColumns,
    assign_commits,
    deltas,
    join_first_commit,
    replay_changes,
)
from skuloom.operators.sequences import lead, latest, lag
from skuloom.operators.skew import semi_join, broadcast_if_small, groups_within
from skuloom.plans.reviews import with_new_review_ids
from skuloom.plans.runs import close_runs, open_runs
from skuloom.scratch import run_concurrently, materialize, materialize_with_metrics
from skuloom.segments import sum_net_amounts
from skuloom.store import Store, Transaction

# The mark that holds the match settings of a store that maintains catalog-wide match decisions.
CATALOG_SETTINGS_MARK = "catalog_match_settings"

_PENDING_COMMIT_MARK = "awaits_commit"
_PRODUCTS_SEEDED_MARK = "products_seeded"
_HISTORY_SEEDED_MARK = "history_seeded"
_OFFERS_INDEXED_MARK = "offers_indexed"
_UNMATCHED_COMMITS_MARK = "has_unmatched_commits"


def seed_products(store: Store, products: DataFrame, indexed: bool = True) -> None:
    """Seed an empty store from an exported products table. A populated store is not reseeded.

    If ``indexed`` is False, indexing the offers is deferred until they are first matched.
    """
    if not (store.has(PRODUCTS) or store.mark(_PRODUCTS_SEEDED_MARK)):
        with store.transaction() as txn:
            store.make_room(PRODUCTS, products.count())
            seed_rows = with_column_exprs(
                _with_fingerprint_and_fields(products),
                versions="0",
                listed_in=str(txn.version),
            )
            txn.replace(PRODUCTS, seed_rows)
            txn.set_mark(_PRODUCTS_SEEDED_MARK, True)
    if indexed:
        index_offers(store)


def seed_history(store: Store, snapshots: DataFrame) -> None:
    """Backfill exported snapshots as history preceding the store's own, at most once."""
    if not store.mark(_HISTORY_SEEDED_MARK):
        seed_rows = with_column_exprs(
            snapshots,
            run="(created_at, 0, batch_id)",
            fingerprint=product.fingerprint("payload"),
        )
        with store.transaction() as txn:
            store.make_room(SNAPSHOTS, snapshots.count())
            txn.append(SNAPSHOTS, seed_rows)
            txn.set_mark(_HISTORY_SEEDED_MARK, True)


def read_live_offers(store: Store) -> DataFrame:
    return (
        store.read(PRODUCTS).filter("NOT missing").select(*LISTING_COLUMNS, "listed_in")
    )


def index_offers(store: Store) -> None:
    """Build the store's offer index if it does not exist. Later commits keep it up to date."""
    if not store.mark(_OFFERS_INDEXED_MARK):
        with store.transaction() as txn:
            _write_postings(
                txn,
                with_column_exprs(read_live_offers(store), change="1"),
                store.size(PRODUCTS),
            )


def stage_runs(
    txn: Transaction,
    runs: DataFrame,
    rows: DataFrame,
    invalid_rows: DataFrame,
    waiting: int = 0,
    waiting_rows: DataFrame | None = None,
) -> None:
    """Add runs, their valid and invalid rows, and their source positions to ``txn``.

    ``waiting`` is the row count of runs that are not ready. If it is nonzero, ``rows`` must include
    the run's status. Pass those rows as ``waiting_rows`` if that is cheaper than filtering ``rows``.
    """
    txn.append(READY_ROWS, rows.filter("status = 'ready'") if waiting else rows)
    if waiting:
        unapplied_runs = txn.store.read(OPEN_RUNS).union(OPEN_RUNS.conform(runs))
        txn.append(
            STAGED,
            rows.filter("status <> 'ready'") if waiting_rows is None else waiting_rows,
            expected_rows=waiting,
            still_needed=lambda staged: staged.join(unapplied_runs, "run", "left_semi"),
        )
    txn.append(QUARANTINE, invalid_rows)
    open_runs(txn, runs)
    txn.set_mark(_PENDING_COMMIT_MARK, True)


def read_pending_rows(store: Store) -> DataFrame:
    """Return the staged rows that have not been committed yet."""
    waiting_rows = store.read(STAGED).join(store.read(OPEN_RUNS), "run", "left_semi")
    return waiting_rows.unionByName(store.read(READY_ROWS))


def commit(store: Store, matcher: Matcher | None = decide) -> None:
    """Apply the ready runs and, unless ``matcher`` is None, match their rows and queue reviews."""
    with store.transaction() as txn:
        prepare_commit(txn, matcher)


def prepare_commit(txn: Transaction, matcher: Matcher | None) -> bool:
    """Add the commit of all ready runs to ``txn``. Return False if there is nothing to commit."""
    store = txn.store
    if not store.mark(_PENDING_COMMIT_MARK):
        return False
    txn.set_mark(_PENDING_COMMIT_MARK, False)
    with groups_within(store.size(OPEN_RUNS)):
        runs, metrics = materialize_with_metrics(
            assign_commits(store.read(OPEN_RUNS), "status = 'ready'"),
            left_open="count_if(applied_in IS NULL)",
            commits="count_if(status = 'ready')",
            applied="sum(IF(applied_in IS NULL, 0, rows_staged))",
            left="sum(IF(applied_in IS NULL, rows_staged, 0))",
        )
    if not metrics["commits"]:
        return False

    close_runs(txn, runs, metrics["left_open"], matched=matcher is not None)
    txn.clear(READY_ROWS)
    if not metrics["left"]:
        txn.clear(STAGED)

    # When a commit has more rows than the store, a full scan is cheaper than key lookups.
    product_count = store.size(PRODUCTS)
    applied_count = metrics["applied"]
    applied_runs = broadcast_if_small(
        runs.filter("applied_in IS NOT NULL"), metrics["rows"]
    )
    affected_suppliers = applied_runs.filter(
        "status = 'ready' AND next_run IS NULL"
    ).select("supplier")
    products = (
        store.read_near(PRODUCTS, affected_suppliers)
        if applied_count < product_count
        else store.read(PRODUCTS)
    )
    versions = _apply_staged_rows(txn, applied_runs, products, applied_count)
    if matcher or store.mark(_OFFERS_INDEXED_MARK):
        _update_offer_index(txn, versions, applied_count)
    if not matcher:
        txn.set_mark(_UNMATCHED_COMMITS_MARK, True)
        return True

    spans = build_listing_spans(versions)
    if applied_count < product_count and store.mark(_OFFERS_INDEXED_MARK):
        offers = IndexedOffers(store, applied_count, spans, affected_suppliers)
    else:
        unaffected_offers = read_live_offers(store).join(
            affected_suppliers, "supplier", "left_anti"
        )
        offers = Offers(
            spans.unionByName(unaffected_offers, allowMissingColumns=True),
            2 * applied_count + product_count,
        )
    finalized_tables = (
        PRODUCTS,
        DELTAS,
        RUNS,
        OPEN_RUNS,
        STATES,
        OFFER_INDEX,
        LISTING_CHANGES,
    )
    run_concurrently(
        store.spark,
        lambda: txn.write(*finalized_tables),
        lambda: _match_applied_rows(txn, matcher, versions, offers),
    )
    return True


def require_matches(store: Store) -> None:
    """Raise ValueError if any commit skipped matching, since reports would be incomplete."""
    if store.mark(_UNMATCHED_COMMITS_MARK):
        raise ValueError(
            f"{store.location} has commits that were made without matching; "
            "use a new store, or refresh_matches for its products as they are now"
        )


def replay_staged(
    store: Store,
    applied_runs: DataFrame,
    products: DataFrame,
    shuffle_products: bool = False,
) -> DataFrame:
    """Replay the staged rows of ``applied_runs`` on the stored ``products`` and return the versions."""
    run_assignments = applied_runs.select("run", "applied_in", "next_run", "status")
    ready_rows = store.read(READY_ROWS).join(run_assignments, "run")
    carried_over_rows = store.join_near(
        STAGED, run_assignments.filter("status <> 'ready'")
    )
    applied_rows = ready_rows.unionByName(carried_over_rows).selectExpr(
        *KEY_COLUMNS,
        "payload",
        "applied_in AS run",
        "next_run",
        "struct(run, step, ordinal) AS place",
    )
    stored_products = products.select(
        *KEY_COLUMNS, "payload", "missing", "versions", "last_run", "listed_in"
    )
    products_with_commit = join_first_commit(
        stored_products, applied_runs.filter("status = 'ready'")
    )
    match_struct = f"struct({', '.join(MATCH_FIELDS)})"
    is_relisted = f"kind IN ('created', 'restored') OR {match_struct} <> fields_before"
    replay_columns = ReplayColumns(
        _with_fingerprint_and_fields,
        {"fields_before": lag(match_struct), "fields_after": lead(match_struct)},
        {
            "listed_since": latest(
                f"IF({is_relisted}, {store.version + 1}, listed_in)"
            ),
            "listed_from": latest(f"IF({is_relisted}, run, NULL)"),
        },
    )
    # Avoid copying the payload of a stored product that the commits leave unchanged or replace.
    payload_expr = "IF(run IS NULL AND missing_in IS NULL, NULL, payload)"
    return with_column_exprs(
        replay_changes(
            applied_rows,
            "place",
            products_with_commit,
            store.buckets,
            replay_columns,
            shuffle_products,
        ),
        listed_in="listed_since",
        payload=payload_expr,
        fingerprint=product.fingerprint(payload_expr),
        staged_in="place.run",
        step="place.step",
        ordinal="place.ordinal",
        valid_from="listed_from",
        ends_span=f"NOT missing AND (missing_in IS NOT NULL OR NOT fields_after <=> {match_struct})",
    ).drop("place", "next_run", *replay_columns.neighbours, *replay_columns.starts)


def build_listing_spans(versions: DataFrame) -> DataFrame:
    """Return one offer per interval in which a product was live with the same matching fields.

    ``versions`` comes from ``replay_staged``. A price or stock change does not end an interval.
    """
    nonempty_spans = versions.filter(
        "ends_span AND coalesce(valid_from < valid_to, true)"
    )
    return nonempty_spans.select(
        *LISTING_COLUMNS, "listed_in", "valid_from", "valid_to"
    )


def _apply_staged_rows(
    txn: Transaction, applied_runs: DataFrame, products: DataFrame, applied_count: int
) -> DataFrame:
    """Write the replayed versions as snapshots, and derive the products and deltas from them."""
    store = txn.store
    # Shuffle the products with the new rows if they have outgrown their buckets or are the smaller side.
    shuffle_products = not store.make_room(
        PRODUCTS, applied_count
    ) or applied_count >= store.size(PRODUCTS)
    with groups_within(applied_count + 1):
        replayed = replay_staged(store, applied_runs, products, shuffle_products)
    versions = txn.append_and_reread(SNAPSHOTS, replayed, in_buckets=True)
    changed_products = with_column_exprs(
        versions.filter("is_last AND (run IS NOT NULL OR missing_in IS NOT NULL)"),
        missing="missing_in IS NOT NULL",
        versions="version_no",
        last_run="coalesce(run, last_run)",
    )
    txn.upsert(PRODUCTS, changed_products, expected_rows=applied_count, in_buckets=True)
    txn.append(DELTAS, deltas(versions), in_buckets=True)
    return versions


def _with_fingerprint_and_fields(rows: DataFrame) -> DataFrame:
    fields = product.extract_payload_fields("payload", MATCH_FIELDS)
    fingerprint = f"{product.fingerprint('payload')} AS fingerprint"
    return rows.selectExpr("*", fingerprint, f"inline(array({fields}))")


def _update_offer_index(
    txn: Transaction, versions: DataFrame, applied_count: int
) -> None:
    """Write index postings for listings that are live before or after the commits, but not both."""
    store = txn.store
    change_expr = "IF(missing, 0, int(is_last AND missing_in IS NULL) - int(run IS NULL)) AS change"
    listing_changes = versions.selectExpr(
        *LISTING_COLUMNS, "listed_in", change_expr
    ).filter("change <> 0")
    net_changes = sum_net_amounts(listing_changes, "change")
    if store.mark(CATALOG_SETTINGS_MARK):
        net_changes = materialize(net_changes)
        txn.append(LISTING_CHANGES, net_changes)
    if store.mark(_OFFERS_INDEXED_MARK):
        _write_postings(txn, net_changes, applied_count)
    else:
        existing_offers = with_column_exprs(read_live_offers(store), change="1")
        _write_postings(
            txn,
            net_changes.unionByName(existing_offers),
            applied_count + store.size(PRODUCTS),
        )


def _write_postings(
    txn: Transaction, listing_changes: DataFrame, max_listings: int
) -> None:
    txn.append(
        OFFER_INDEX,
        build_postings(listing_changes),
        expected_rows=len(TERMS) * max_listings,
    )
    txn.set_mark(_OFFERS_INDEXED_MARK, True)


def _match_applied_rows(
    txn: Transaction, matcher: Matcher, versions: DataFrame, offers: Offers
) -> None:
    """Match each applied row against the offers that were live just before its commit."""
    probes = versions.filter("run IS NOT NULL").select(
        "run", "occurrence", *LISTING_COLUMNS
    )
    match_results = matcher(probes, offers, txn).drop(*MATCH_FIELDS, "tie_tag")
    decisions = txn.append_and_reread(MATCHES, match_results)
    if review_count := txn.counters()["matches_manual_review"]:
        _queue_reviews(
            txn, decisions.filter("decision = 'MANUAL_REVIEW'"), review_count, offers
        )


def _queue_reviews(
    txn: Transaction, matches_to_review: DataFrame, review_count: int, offers: Offers
) -> None:
    store = txn.store
    queued_in = str(txn.version)
    order_by = ["run", "source_key"]
    first_occurrence = "min_by(struct(confidence, tied_keys), occurrence)"
    reviews = aggregate_by(
        matches_to_review, ["run", *KEY_COLUMNS], first=first_occurrence
    ).selectExpr(
        "run",
        "supplier",
        f"{product.source_key()} AS source_key",
        "'pending' AS decision",
        "first.*",
        f"{queued_in} AS queued_in",
    )
    txn.upsert(
        REVIEWS, lambda: with_new_review_ids(store, reviews, order_by, review_count)
    )
    tied_keys = matches_to_review.selectExpr("explode(tied_keys) AS match_key")
    candidates = semi_join(
        explode_offer_keys(offers.consulted()), tied_keys, ["match_key"]
    )
    txn.append(MATCH_CANDIDATES, with_column_exprs(candidates, queued_in=queued_in))
