"""Run tracking that lets ingestion avoid scanning the full run history.

Previous runs are looked up by batch id. Runs with uncommitted rows are kept in a small separate
table, and each supplier's state is updated by merging its stored state with its new runs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.layout import OPEN_RUNS, RUNS, STATES
from skuloom.operators.skew import semi_join
from skuloom.store import Store, Transaction


def read_recorded_runs(
    store: Store, df: DataFrame, batch_id_col: str = "batch_id"
) -> DataFrame:
    """Return a superset of the runs for the batch ids in ``df``, one row per recorded status."""
    return store.read_log_near(
        RUNS, df.selectExpr(f"{_batch_id_hash(batch_id_col)} AS batch_hash")
    )


def open_runs(txn: Transaction, runs: DataFrame) -> None:
    """Record new runs and append those awaiting a commit to ``OPEN_RUNS``."""
    _upsert_runs(txn, runs)
    txn.append(OPEN_RUNS, runs.filter("status = 'ready' OR pages_staged > 0"))


def close_runs(
    txn: Transaction, assigned_runs: DataFrame, remaining_count: int, matched: bool
) -> None:
    """Record the open runs that have ``applied_in`` set and keep the rest in ``OPEN_RUNS``."""
    status_expr = "IF(status = 'ready', 'committed', status)"
    applied_runs = assigned_runs.filter("applied_in IS NOT NULL")
    _upsert_runs(
        txn, with_column_exprs(applied_runs, status=status_expr, matched=str(matched))
    )
    if remaining_count:
        txn.replace(OPEN_RUNS, assigned_runs.filter("applied_in IS NULL"))
    else:
        txn.clear(OPEN_RUNS)


def _batch_id_hash(batch_id_col: str) -> str:
    return f"xxhash64(string({batch_id_col}))"


def _upsert_runs(txn: Transaction, runs: DataFrame) -> None:
    """Upsert runs and their suppliers' states. The state merge is independent of arrival order."""
    runs = RUNS.conform(
        with_column_exprs(runs, batch_hash=_batch_id_hash("run.batch_id"))
    )
    txn.upsert(RUNS, runs)
    new_states = _supplier_states_after(runs.filter("supplier <> ''"), txn.version)
    stored_states = semi_join(
        txn.store.read_log_near(STATES, new_states), new_states, ["supplier"]
    )
    merged_states = aggregate_by(
        stored_states.unionByName(new_states),
        ["supplier"],
        progress="max(struct(moved_in, completed, next_cursor))",
        validators="max(struct(fetched_in, etag, last_modified, source_fingerprint))",
        attempt="max(struct(last_run, recorded_in, last_outcome))",
    )
    txn.upsert(
        STATES,
        merged_states.select("supplier", "progress.*", "validators.*", "attempt.*"),
    )


def _supplier_states_after(runs: DataFrame, version: int) -> DataFrame:
    """Return the supplier state that each run would produce in isolation."""
    is_committed = "status = 'committed'"
    states = with_column_exprs(
        runs,
        moved_in=f"IF({is_committed} OR position IS NOT NULL, run, NULL)",
        completed=is_committed,
        next_cursor=f"IF({is_committed}, 0, coalesce(position.next_cursor, 0))",
        fetched_in="IF(position IS NULL, NULL, run)",
        etag="coalesce(position.etag, '')",
        last_modified="coalesce(position.last_modified, '')",
        source_fingerprint="IF(position IS NULL, NULL, source_fingerprint)",
        last_run="run",
        recorded_in=str(version),
        last_outcome="outcome",
    )
    return STATES.conform(states)
