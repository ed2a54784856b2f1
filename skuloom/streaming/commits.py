"""Streaming ingestion of landed rows: each batch is validated and committed once it is complete."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.jobs import job
from skuloom.layout import DELTAS, RUNS, SNAPSHOTS
from skuloom.matching.decisions import Matcher, decide
from skuloom.operators.changes import CHANGE_KINDS, run_struct, with_change_counts
from skuloom.operators.skew import groups_within
from skuloom.plans.commit import commit
from skuloom.plans.ingest import open_seeded_store, stage_batches
from skuloom.sources.tables import read_tables
from skuloom.store import Store, Transaction
from skuloom.streaming.batch_ends import CompletedBatches, BatchBuffer
from skuloom.streaming.runner import DEFAULT_DELIVERIES, backfill, create_store_writer

ROW_BUFFER = BatchBuffer(
    "rows",
    ("batch_id STRING", "supplier STRING", "page BIGINT", "ordinal INT", "item STRING"),
    identity=("page", "ordinal"),
)


def _stage_completed_batches(
    txn: Transaction, completed: CompletedBatches | None
) -> None:
    if completed:
        with groups_within(txn.arrived_rows + txn.store.size(ROW_BUFFER.held)):
            stage_batches(txn, *completed)


def follow_rows(
    store: Store, rows: DataFrame, batches: DataFrame, matcher: Matcher | None = decide
) -> DataStreamWriter:
    """Ingest a stream of landed rows in which each supplier's ``batches`` arrive in order.

    Suppliers may interleave freely. A batch is validated and committed at its end marker (a row
    with ``ends_batch`` true) or at the first row of its supplier's next batch. Rows that arrive
    after that are quarantined in ``ROW_BUFFER.late``.

    Rows of batches with a ``row_count`` may arrive out of order. Such a batch commits once it has
    that many distinct rows and its supplier's earlier batches are complete.
    """
    runs = with_column_exprs(batches, run=run_struct())
    return create_store_writer(
        rows,
        store,
        "commits",
        lambda txn, micro_batch: _stage_completed_batches(
            txn, ROW_BUFFER.take_in(txn, runs, micro_batch)
        ),
        then=lambda: commit(store, matcher),
    )


def flush_rows(
    store: Store, batches: DataFrame, matcher: Matcher | None = decide
) -> None:
    """Signal end of input, completing all open batches and any empty batches after them.

    A batch with fewer rows than its ``row_count`` stays open, as do its supplier's later batches.
    Set its count to null to proceed without the lost rows; their products are then flagged missing.
    """
    with store.transaction() as txn:
        _stage_completed_batches(
            txn, ROW_BUFFER.end_all(txn, with_column_exprs(batches, run=run_struct()))
        )
    commit(store, matcher)


def get_blocking_batches(store: Store, batches: DataFrame) -> DataFrame:
    """Return the batches blocking their suppliers, with ``row_count`` and ``rows_received``."""
    return ROW_BUFFER.shortfalls(store, with_column_exprs(batches, run=run_struct()))


def get_commit_counts(store: Store) -> DataFrame:
    """Count each commit's applied rows, rows carried over from earlier batches, and changes."""
    count_exprs = {
        "rows_applied": "count(*)",
        "rows_carried": "count_if(staged_in <> run)",
    }
    row_counts = aggregate_by(store.read(SNAPSHOTS), ["run"], **count_exprs)
    commits = (
        store.read(RUNS).filter("status = 'committed'").join(row_counts, "run", "left")
    )
    commit_counts = with_change_counts(
        commits.fillna(0, list(count_exprs)), store.read(DELTAS)
    )
    return commit_counts.select("run.batch_id", "supplier", *count_exprs, *CHANGE_KINDS)


@job
def stream_commit_batches(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the landed rows, commit each batch once complete, and return per-commit counts."""
    store = open_seeded_store(spark, data_dir, output_dir)
    rows, batches = read_tables(spark, data_dir, "feed_rows", "crawl_batches")
    create_writer = partial(follow_rows, store, batches=batches, matcher=None)
    backfill(
        store, "commits", rows, create_writer, ["page", "ordinal"], deliveries, batches
    )
    flush_rows(store, batches, matcher=None)
    return get_commit_counts(store)
