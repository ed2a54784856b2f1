"""Track products missing from a catalog, opening and closing absence records as batches complete."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs
from skuloom.jobs import job
from skuloom.layout import PRODUCT_TABLE_OPTIONS, PRODUCT_KEY_COLUMNS
from skuloom.operators.changes import (
    RUN_TYPE,
    get_committed_runs,
    join_first_commit,
    with_next_commit,
)
from skuloom.operators.sequences import lead, scan_with_state
from skuloom.scratch import materialize
from skuloom.segments import Table
from skuloom.sources.tables import read_tables
from skuloom.store import Store, Transaction
from skuloom.streaming.batch_ends import (
    END_MARKER,
    ROW_COUNT,
    CompletedBatches,
    BatchBuffer,
)
from skuloom.streaming.runner import DEFAULT_DELIVERIES, backfill, create_store_writer

SIGHTING_BUFFER = BatchBuffer(
    "sightings", ("batch_id STRING", *PRODUCT_KEY_COLUMNS), identity=KEY_COLUMNS
)

# Every product seen so far; `missing_in` is the commit that started its current absence, if any.
PRESENCE = Table(
    "presence",
    (*PRODUCT_KEY_COLUMNS, f"missing_in {RUN_TYPE}"),
    **PRODUCT_TABLE_OPTIONS,
)

ABSENCES = Table(
    "absences",
    (
        *PRODUCT_KEY_COLUMNS,
        "missing_batch_id STRING",
        "missing_since TIMESTAMP",
        "restored_batch_id STRING",
    ),
    key=(*KEY_COLUMNS, "missing_batch_id"),
)

_BATCH_KEY = ["batch_id", "supplier"]


def _get_committed_batches(batches: DataFrame) -> DataFrame:
    return get_committed_runs(
        batches, *(name for name in batches.columns if name == ROW_COUNT)
    )


def _finalize_batches(txn: Transaction, completed: CompletedBatches | None) -> None:
    if not completed:
        return
    store, (rows, batches) = txn.store, completed
    store.make_room(PRESENCE, txn.arrived_rows + store.size(SIGHTING_BUFFER.held))
    # `due` is the next commit expected to contain the product, or the one in which it went missing.
    sightings = rows.join(with_next_commit(batches), _BATCH_KEY).selectExpr(
        *KEY_COLUMNS, "run", "next_run AS due"
    )
    state = join_first_commit(store.read_near(PRESENCE, batches), batches).selectExpr(
        *KEY_COLUMNS, "missing_in", "coalesce(missing_in, next_run) AS due"
    )
    window_columns = {"seen_next": lead("run")}
    history = scan_with_state(
        sightings.distinct(), state, store.buckets, KEY_COLUMNS, ["run"], window_columns
    )
    updates = materialize(history.filter("missing_in IS NULL OR seen_next IS NOT NULL"))
    absences = with_column_exprs(
        updates.filter("due IS NOT NULL AND NOT seen_next <=> due"),
        missing_batch_id="due.batch_id",
        missing_since="due.started_at",
        restored_batch_id="seen_next.batch_id",
    )
    txn.upsert(ABSENCES, absences)
    txn.upsert(
        PRESENCE,
        with_column_exprs(updates.filter("seen_next IS NULL"), missing_in="due"),
    )


def follow_sightings(
    store: Store, snapshots: DataFrame, batches: DataFrame
) -> DataStreamWriter:
    """Update ``ABSENCES`` from a snapshot stream in which each supplier's batches arrive in order.

    Suppliers may interleave freely. A batch completes at its end marker (a row with ``ends_batch``
    true) or at the first row of its supplier's next batch. Batches with a ``row_count`` (their
    distinct product count) may arrive out of order: each completes once all its products arrive.
    """
    commits = _get_committed_batches(batches)

    def process_micro_batch(txn: Transaction, micro_batch: DataFrame) -> None:
        committed_rows = micro_batch.join(commits, _BATCH_KEY, "left_semi")
        _finalize_batches(txn, SIGHTING_BUFFER.take_in(txn, commits, committed_rows))

    columns = [
        name
        for name in snapshots.columns
        if name in ("batch_id", *KEY_COLUMNS, END_MARKER)
    ]
    return create_store_writer(
        snapshots.select(columns), store, "absences", process_micro_batch
    )


def flush_sightings(store: Store, batches: DataFrame) -> None:
    """Signal end of input, completing all open batches and any empty batches after them.

    A batch with fewer rows than its ``row_count`` stays open, as do its supplier's later batches.
    """
    with store.transaction() as txn:
        _finalize_batches(
            txn, SIGHTING_BUFFER.end_all(txn, _get_committed_batches(batches))
        )


@job
def stream_missing_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the snapshots and return every product absence and the batch that ended it, if any."""
    store = Store(spark, output_dir)
    snapshots, batches = read_tables(
        spark, data_dir, "stored_snapshots", "crawl_batches"
    )
    create_writer = partial(follow_sightings, store, batches=batches)
    sightings = snapshots.drop("payload")
    backfill(
        store,
        "absences",
        sightings,
        create_writer,
        ["snapshot_id"],
        deliveries,
        batches,
    )
    flush_sightings(store, batches)
    return store.read(ABSENCES)
