"""Classify product versions as they arrive."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skuloom.functions import product
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs
from skuloom.jobs import job
from skuloom.layout import PRODUCT_TABLE_OPTIONS, PRODUCT_KEY_COLUMNS
from skuloom.operators.sequences import lead, lag, scan_with_state
from skuloom.operators.skew import groups_within
from skuloom.scratch import materialize
from skuloom.segments import Table
from skuloom.sources.tables import read_table
from skuloom.store import Store, Transaction
from skuloom.streaming.runner import DEFAULT_DELIVERIES, backfill, create_store_writer

LAST_VERSIONS = Table(
    "last_versions",
    (*PRODUCT_KEY_COLUMNS, "snapshot_id BIGINT", "fingerprint STRING"),
    **PRODUCT_TABLE_OPTIONS,
)
VERSION_DELTAS = Table(
    "version_deltas",
    (
        "snapshot_id BIGINT",
        *PRODUCT_KEY_COLUMNS,
        "kind STRING",
        "previous_snapshot_id BIGINT",
    ),
)


def with_adjacent_versions(
    store: Store, arrived: DataFrame, state_df: DataFrame
) -> DataFrame:
    """Add the previous version (``before``) and next snapshot ID (``after``) to incoming rows."""
    window_exprs = {
        "before": lag("(snapshot_id, fingerprint)"),
        "after": lead("snapshot_id"),
    }
    new_rows = with_column_exprs(arrived, is_new="true")
    scanned = scan_with_state(
        new_rows, state_df, store.buckets, KEY_COLUMNS, ["snapshot_id"], window_exprs
    )
    return scanned.filter("is_new")


def _classify_versions(changes: Transaction, arrived: DataFrame) -> None:
    """Append a delta for each incoming version and upsert each product's latest version.

    State is kept in a table rather than keyed streaming state, so a hot key can span many tasks.
    """
    store = changes.store
    in_buckets = store.make_room(LAST_VERSIONS, changes.arrived_rows)
    is_small_batch = changes.arrived_rows < store.size(LAST_VERSIONS)
    state_df = (
        store.read_near(LAST_VERSIONS, arrived)
        if is_small_batch
        else store.read(LAST_VERSIONS)
    )
    with groups_within(changes.arrived_rows + 1):
        versions = materialize(with_adjacent_versions(store, arrived, state_df))
    classified = with_column_exprs(
        versions,
        kind="""CASE WHEN before IS NULL THEN 'created'
                     WHEN before.fingerprint = fingerprint THEN 'unchanged'
                     ELSE 'updated' END""",
        previous_snapshot_id="before.snapshot_id",
    )
    changes.append(VERSION_DELTAS, classified)
    changes.upsert(
        LAST_VERSIONS, versions.filter("after IS NULL"), in_buckets=in_buckets
    )


def follow_versions(store: Store, snapshots: DataFrame) -> DataStreamWriter:
    """Append a delta for each streamed snapshot. Snapshots must arrive in ``snapshot_id`` order."""
    fingerprint_expr = f"{product.fingerprint('payload')} AS fingerprint"
    versions = snapshots.selectExpr(*KEY_COLUMNS, "snapshot_id", fingerprint_expr)
    return create_store_writer(versions, store, "versions", _classify_versions)


@job
def stream_key_deltas(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the snapshots and classify each as created, updated or unchanged."""
    store = Store(spark, output_dir)
    snapshots = read_table(spark, data_dir, "stored_snapshots")
    writer_factory = partial(follow_versions, store)
    backfill(store, "versions", snapshots, writer_factory, ["snapshot_id"], deliveries)
    return store.read(VERSION_DELTAS)
