"""Ingestion of landed supplier batches: validation, staging, commit, matching and recovery."""

from __future__ import annotations

from datetime import UTC, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.functions.product import KEY_COLUMNS, source_key
from skuloom.functions.sql import with_column_exprs, literal, aggregate_by
from skuloom.jobs import job
from skuloom.layout import DELTAS, MATCHES, PRODUCTS, REVIEWS, RUNS, SNAPSHOTS, STATES
from skuloom.matching.decisions import DECISION_COLUMNS, Matcher, decide
from skuloom.matching.rules import DECISION_COUNTS, MatchSettings
from skuloom.operators import gate
from skuloom.operators.changes import (
    CHANGE_KINDS,
    run_struct,
    run_sort_key,
    with_change_counts,
)
from skuloom.operators.skew import broadcast_if_small, groups_within, join_lookup
from skuloom.plans import views
from skuloom.plans.commit import (
    commit,
    prepare_commit,
    require_matches,
    seed_products,
    stage_runs,
)
from skuloom.plans.reviews import (
    add_reviews,
    answer_reviews,
    read_queued_reviews,
    seed_reviews,
)
from skuloom.plans.runs import read_recorded_runs
from skuloom.scratch import scratch_scope, materialize_with_metrics
from skuloom.sources.batches import validate_batches, staged_rows
from skuloom.sources.plugins import ArchiveSource, Source
from skuloom.sources.tables import read_table, read_tables
from skuloom.store import Store, Transaction

# Successive limits on the earliest batches to search for a valid one before scanning all batches.
_EARLIEST_BATCHES = (16, 4_096)


def stage_batches(txn: Transaction, rows: DataFrame, batches: DataFrame) -> None:
    """Validate and stage the ``batches`` that are not yet recorded in the store.

    ``batches`` may include the source's ``etag`` and ``last_modified`` as optional columns.
    """
    store = txn.store
    if store.has(RUNS):
        recorded_ids = read_recorded_runs(store, batches).select("run.batch_id")
        batches, new_batch_metrics = materialize_with_metrics(
            batches.join(recorded_ids, "batch_id", "left_anti")
        )
        if not new_batch_metrics["rows"]:
            return
    uncommitted = batches.filter("status <> 'committed'")
    pending_batches, metrics = materialize_with_metrics(
        aggregate_by(uncommitted, ["batch_id"], catalog="min(xxhash64(supplier))")
    )
    landed_rows = rows.select(*gate.LANDED_ROW_KEY, "supplier", "item")
    pending_rows = landed_rows.join(
        broadcast_if_small(pending_batches, metrics["rows"]), "batch_id"
    )
    validation_results = gate.check_landed_rows(
        pending_rows, rows.count(), ["catalog"]
    ).drop("catalog")
    checked_rows, metrics = materialize_with_metrics(
        gate.keep_payload_or_item(validation_results)
    )
    with groups_within(metrics["rows"]):
        checked_batches, metrics = materialize_with_metrics(
            validate_batches(batches, checked_rows),
            waiting="sum(IF(verdict = 'accepted', 0, rows_staged))",
            ready="count_if(verdict = 'accepted' AND rows_staged > 0)",
            failed="count_if(verdict <> 'accepted' AND rows_staged > 0)",
        )

    cache_validators = ", ".join(
        name if name in batches.columns else "''" for name in ("etag", "last_modified")
    )
    runs = with_column_exprs(
        checked_batches,
        status="decode(verdict, 'accepted', 'ready', 'duplicate', 'skipped', 'failed')",
        outcome="verdict",
        position=f"IF(pages_staged > 0, (try_add(last_staged_page, 1), {cache_validators}), NULL)",
    )

    def get_staged_rows(status: str) -> DataFrame:
        staged_runs = runs.filter(f"status = '{status}' AND rows_staged > 0")
        return with_column_exprs(
            staged_rows(checked_rows, broadcast_if_small(staged_runs, metrics[status])),
            step="page",
        )

    violations = gate.explode_violations(checked_rows)
    stage_runs(
        txn,
        runs,
        get_staged_rows("ready"),
        violations,
        metrics["waiting"],
        get_staged_rows("failed"),
    )


def ingest(
    store: Store, rows: DataFrame, batches: DataFrame, matcher: Matcher | None = decide
) -> None:
    """Stage the landed batches and commit them to ``store``. This operation is idempotent."""
    with store.transaction() as txn:
        stage_batches(txn, rows, batches)
    commit(store, matcher)


def ingest_source(
    store: Store, source: Source, matcher: Matcher | None = decide
) -> None:
    """Ingest from a custom source, resuming from each supplier's saved cursor and etag."""
    with store.transaction() as txn:
        stage_batches(txn, *source.pages(store.read(STATES)))
    commit(store, matcher)


def run_metrics(store: Store) -> DataFrame:
    """Return per-supplier metrics, counting pages of failed runs but only committed decisions."""
    run_counts = aggregate_by(
        store.read(RUNS),
        ["supplier"],
        runs_completed="count_if(status = 'committed')",
        runs_failed="count_if(status = 'failed')",
        pages_ingested="sum(pages_staged)",
        rows_waiting="sum(IF(applied_in IS NULL, rows_staged, 0))",
    )
    decision_counts = aggregate_by(store.read(MATCHES), ["supplier"], **DECISION_COUNTS)
    return run_counts.join(decision_counts, "supplier", "left").fillna(
        0, list(DECISION_COUNTS)
    )


def open_seeded_store(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Open the store in ``output_dir``, seeding a new one with the products in ``data_dir``."""
    store = Store(spark, output_dir)
    seed_products(store, read_table(spark, data_dir, "stored_products"), indexed=False)
    return store


def open_ingested_store(
    spark: SparkSession, data_dir: str, output_dir: str | None, matcher: Matcher | None
) -> Store:
    """Open the store with ``open_seeded_store`` and ingest the landed batches in ``data_dir``."""
    store = open_seeded_store(spark, data_dir, output_dir)
    if matcher:
        require_matches(store)
    ingest(
        store,
        *read_tables(spark, data_dir, "feed_rows", "crawl_batches"),
        matcher=matcher,
    )
    return store


def _matcher(settings: str, names: str = "exact") -> Matcher:
    if names not in ("exact", "approximate"):
        raise ValueError(f"the name search is 'exact' or 'approximate', not {names!r}")
    return partial(
        decide, settings=MatchSettings.parse(settings), approximate=names != "exact"
    )


@job
def ingest_batches(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all landed batches and return the change log."""
    change_log = open_ingested_store(spark, data_dir, output_dir, matcher=None).read(
        DELTAS
    )
    return change_log.select("run.batch_id", *KEY_COLUMNS, "occurrence", "kind")


@job
def merge_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all landed batches and return the products, with removed ones flagged as missing."""
    store = open_ingested_store(spark, data_dir, output_dir, matcher=None)
    return views.products(store, "last_run.batch_id AS last_batch_id")


@job
def ingest_matches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: str = "standard",
    names: str = "exact",
) -> DataFrame:
    """Ingest batches and match each row against other suppliers' products as of its commit.

    Set ``names`` to ``"approximate"`` to use approximate name matching for very large brands.
    """
    matches = open_ingested_store(
        spark, data_dir, output_dir, _matcher(settings, names)
    ).read(MATCHES)
    return matches.select("run.batch_id", *KEY_COLUMNS, "occurrence", *DECISION_COLUMNS)


@job
def ingest_review_queue(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: str = "standard",
) -> DataFrame:
    """Ingest batches and return the tied and low-confidence matches each commit queued for review."""
    queue = read_queued_reviews(
        open_ingested_store(spark, data_dir, output_dir, _matcher(settings))
    )
    return queue.select(
        "run.batch_id", "source_key", "decision", "candidates", "confidence"
    )


@job
def run_review_cycle(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    settings: str = "standard",
) -> DataFrame:
    """Ingest and match, add manually created reviews, apply resolutions, and return the full queue.

    Stored reviews are imported first and keep their IDs, so resolutions can still reference them.
    """
    rows, batches, stored_reviews, actions = read_tables(
        spark,
        data_dir,
        "feed_rows",
        "crawl_batches",
        "stored_reviews",
        "review_actions",
    )
    store = open_seeded_store(spark, data_dir, output_dir)
    require_matches(store)
    seed_reviews(store, stored_reviews)
    ingest(store, rows, batches, _matcher(settings))
    for step in (add_reviews, answer_reviews):
        with store.transaction() as txn:
            step(txn, actions)

    non_ingest_reviews = store.read(REVIEWS).filter("queued_in IS NULL")
    queue = with_column_exprs(
        non_ingest_reviews, candidates="from_json(candidates, 'ARRAY<STRING>')"
    ).unionByName(read_queued_reviews(store).drop("leader"))
    keyed_products = with_column_exprs(store.read(PRODUCTS), source_key=source_key())
    product_states = aggregate_by(
        keyed_products, ["source_key"], state="min(IF(missing, 'missing', 'live'))"
    )
    return join_lookup(queue, product_states, ["source_key"]).selectExpr(
        "review_id",
        "nvl2(queued_in, 'ingest', nvl2(raised_by, 'added', 'stored')) AS origin",
        "run.batch_id",
        "source_key",
        "candidates",
        "decision",
        "resolution",
        "coalesce(state, 'unknown') AS product_state",
    )


@job
def ingest_metrics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest batches and count completed and failed runs, pages and match decisions per supplier."""
    return run_metrics(open_ingested_store(spark, data_dir, output_dir, matcher=decide))


@job
def custom_source_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest the landed batches through the source plugin interface and summarize each batch."""
    store = Store(spark, output_dir)
    source = ArchiveSource(*read_tables(spark, data_dir, "feed_rows", "crawl_batches"))
    ingest_source(store, source, matcher=None)
    return with_change_counts(store.read(RUNS), store.read(DELTAS)).selectExpr(
        f"{literal(source.name)} AS source",
        "run.batch_id",
        "supplier",
        "status",
        "outcome",
        "applied_in.batch_id AS applied_in",
        "pages_staged",
        "rows_staged",
        *CHANGE_KINDS,
    )


@job
def restart_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    stop_at: datetime = datetime(2025, 3, 16, tzinfo=UTC),
) -> DataFrame:
    """Simulate a crash mid-commit, resume and rerun, returning store row counts for each phase.

    Batches created before ``stop_at`` are ingested normally. The next commit writes its
    products and snapshots and is then abandoned, as if the application had been killed.
    """
    rows, batches = read_tables(spark, data_dir, "feed_rows", "crawl_batches")
    store = open_seeded_store(spark, data_dir, output_dir)
    ingest(store, rows, batches.filter(F.col("created_at") < stop_at), matcher=None)
    with store.transaction() as txn:
        remaining_batches = batches.filter(F.col("created_at") >= stop_at)
        stage_batches(
            txn, rows, _batches_through_first_accepted(rows, remaining_batches)
        )
    with scratch_scope(spark):
        abandoned_txn = Transaction(store)
        if prepare_commit(abandoned_txn, matcher=None):
            abandoned_txn.write(PRODUCTS)

    phase_contents = [
        _snapshot_store_contents(Store(spark, store.location), batches, "stopped")
    ]
    for phase in ("resumed", "repeated"):
        ingest(Store(spark, store.location), rows, batches, matcher=None)
        phase_contents.append(
            _snapshot_store_contents(Store(spark, store.location), batches, phase)
        )
    entry_types = (
        "live_products",
        "missing_products",
        "commits",
        "snapshots",
        "deltas",
    )
    return aggregate_by(
        reduce(DataFrame.union, phase_contents),
        ["phase", "supplier"],
        **{name: f"count_if(entry = '{name}')" for name in entry_types},
    )


def _batches_through_first_accepted(rows: DataFrame, batches: DataFrame) -> DataFrame:
    """Return batches up to and including the first that would commit, or no rows if none would."""
    sort_key = run_sort_key(run_struct(), "")
    fetched = batches.filter("status = 'fetched'").selectExpr(
        "batch_id", f"{sort_key} AS place"
    )
    earliest_subsets = (
        fetched.orderBy("place").limit(limit).hint("broadcast")
        for limit in _EARLIEST_BATCHES
    )
    for candidates in (*earliest_subsets, fetched):
        checked_rows = gate.check_landed_rows(
            rows.join(candidates, "batch_id", "left_semi")
        )
        valid_batches = candidates.join(
            checked_rows.filter("size(faults) > 0"), "batch_id", "left_anti"
        )
        if first_valid_key := valid_batches.selectExpr("min(place)").first()[0]:
            break
    return batches.filter(f"{sort_key} <= {literal(first_valid_key or '')}")


def _snapshot_store_contents(store: Store, batches: DataFrame, phase: str) -> DataFrame:
    """Return one row per visible store entry, plus a placeholder row for each batch's supplier."""
    entry_sources = (
        (store.read(PRODUCTS), "IF(missing, 'missing_products', 'live_products')"),
        (store.read(RUNS), "IF(status = 'committed', 'commits', '')"),
        (store.read(SNAPSHOTS), "'snapshots'"),
        (store.read(DELTAS), "'deltas'"),
        (batches, "''"),
    )
    tagged_dfs = (
        df.selectExpr(
            f"{literal(phase)} AS phase", "supplier", f"{entry_expr} AS entry"
        )
        for df, entry_expr in entry_sources
    )
    return reduce(DataFrame.union, tagged_dfs)
