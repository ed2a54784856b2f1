"""Change data capture: derive per-product changes from a series of full-catalog commits.

A *run* identifies one attempt to read a supplier's catalog, and sorts in the order in which
attempts take effect. Any number of commits is replayed in a single pass over each product's rows.
Every row carries its own commit and the supplier's next one, so a gap means the product was missing.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.operators.sequences import (
    WindowMeasure,
    lead,
    latest,
    lag,
    running_sum,
    scan,
    scan_with_state,
)
from skuloom.operators.skew import join_lookup, default_partition_count

RUN_TYPE = "STRUCT<started_at: TIMESTAMP, serial: BIGINT, batch_id: STRING>"
CHANGE_KINDS = ("created", "updated", "unchanged", "restored", "missing")


def run_struct(
    started_at: str = "created_at", serial: str = "0L", batch_id: str = "batch_id"
) -> str:
    """Build SQL for a run struct, by default from the columns of the batches table."""
    return f"named_struct('started_at', {started_at}, 'serial', {serial}, 'batch_id', {batch_id})"


def run_sort_key(run: str, if_null: str) -> str:
    """Build SQL that encodes a run as an order-preserving string starting with a hex digit."""
    numeric_exprs = (f"unix_micros({run}.started_at)", f"{run}.serial")
    hex_exprs = ", ".join(
        f"lpad(hex({expr} ^ shiftleft(1L, 63)), 16, '0')" for expr in numeric_exprs
    )
    return f"coalesce(concat({hex_exprs}, {run}.batch_id), '{if_null}')"


def with_next_commit(commits: DataFrame) -> DataFrame:
    """Add ``next_run``, the same supplier's next commit, to rows with ``supplier`` and ``run``."""
    return scan(commits, ["supplier"], ["run"], {"next_run": lead("run")})


def assign_commits(runs: DataFrame, commit_condition: str) -> DataFrame:
    """Add ``applied_in``, the commit that applies each run's staged rows, and its ``next_run``.

    A run that satisfies ``commit_condition`` applies its own rows. Any other run defers them to
    the supplier's next such run; ``applied_in`` is null until there is one.
    """
    assigned = scan(
        runs,
        ["supplier"],
        ["run DESC"],
        {"applied_in": latest(f"IF({commit_condition}, run, NULL)")},
        {"_later": lag("applied_in")},
        {"_next": latest(f"IF({commit_condition}, struct(_later), NULL)")},
    )
    return assigned.selectExpr("* EXCEPT (_later, _next)", "_next._later AS next_run")


def get_committed_runs(batches: DataFrame, *extra_columns: str) -> DataFrame:
    """Return ``(batch_id, supplier, run, *extra_columns)`` for each committed batch."""
    committed = batches.filter("status = 'committed'")
    return committed.selectExpr(
        "batch_id", "supplier", f"{run_struct()} AS run", *extra_columns
    )


def join_first_commit(state: DataFrame, commits: DataFrame) -> DataFrame:
    """Inner-join ``state`` to each supplier's earliest run in ``commits``, added as ``next_run``."""
    first_commits = aggregate_by(commits, ["supplier"], next_run="min(run)")
    return join_lookup(state, first_commits, ["supplier"], "inner")


class ReplayColumns(NamedTuple):
    """Extra columns that reuse the sort and the two windows of ``replay_changes``.

    ``describe`` adds row-level columns. ``neighbours`` may reference those, and ``starts`` may also
    reference the ``neighbours`` columns and each row's ``kind``.
    """

    describe: Callable[[DataFrame], DataFrame]
    neighbours: Mapping[str, WindowMeasure]
    starts: Mapping[str, WindowMeasure]


def replay_changes(
    updates: DataFrame,
    order_column: str,
    state: DataFrame | None = None,
    num_buckets: int | None = None,
    extra_columns: ReplayColumns | None = None,
    move_state: bool = False,
) -> DataFrame:
    """Apply updates to the stored product state and return each version with change metadata.

    ``updates`` has the key, ``payload``, its commit's ``run`` and ``next_run``, and an
    ``order_column`` that orders rows within the commit. ``state`` has the key, ``payload``,
    ``missing``, ``versions`` and ``next_run``; its rows are returned with a null ``run``. State
    already bucketed into ``num_buckets`` is not shuffled; ``move_state`` repartitions it into those
    buckets. ``extra_columns`` are computed in the same pass. Added columns:

    * ``kind``, ``occurrence``: an update's change type and its occurrence number within the commit
    * ``version_no``: the number of times the product has been applied, up to this row
    * ``missing_in``: the commit at which the product goes missing after this row, if any
    * ``is_last``: whether this row is the product's state after all commits
    * ``ends_span``: whether this is the last of a series of identical live versions, valid from
      ``valid_from`` to ``valid_to``; a null bound means the interval is open at that end
    """
    rows = with_column_exprs(updates, missing="false", versions="1L")
    neighbour_measures = {
        "_before": lag("struct(run, next_run, payload, missing)"),
        "_after": lead("struct(run, payload)"),
        "version_no": running_sum("versions"),
    }
    start_measures = {
        "_commit_start": latest("IF(_before.run <=> run, NULL, version_no)"),
        "valid_from": latest("IF(kind = 'unchanged', NULL, run)"),
    }
    steps = neighbour_measures, _classify_changes, start_measures
    if extra_columns:
        neighbour_measures = {**neighbour_measures, **extra_columns.neighbours}
        start_measures = {**start_measures, **extra_columns.starts}
        steps = (
            extra_columns.describe,
            neighbour_measures,
            _classify_changes,
            start_measures,
        )
    scan_args = KEY_COLUMNS, ["run", order_column], *steps
    if state is None:
        scanned = scan(rows, *scan_args)
    else:
        num_buckets = num_buckets or default_partition_count(rows)
        scanned = scan_with_state(
            rows, state, num_buckets, *scan_args, move_state=move_state
        )
    versions = with_column_exprs(
        scanned,
        occurrence="int(version_no - _commit_start + 1)",
        is_last="_after IS NULL",
        ends_span="NOT missing AND (missing_in IS NOT NULL OR NOT _after.payload <=> payload)",
        valid_to="coalesce(missing_in, _after.run)",
    )
    return versions.drop("_before", "_after", "_commit_start", "versions")


def _classify_changes(rows: DataFrame) -> DataFrame:
    return with_column_exprs(
        rows,
        kind="""CASE WHEN run IS NULL THEN NULL
                     WHEN _before IS NULL THEN 'created'
                     WHEN _before.missing OR _before.next_run < run THEN 'restored'
                     WHEN _before.payload = payload THEN 'unchanged'
                     ELSE 'updated' END""",
        missing_in="IF(missing OR _after.run <= next_run, NULL, next_run)",
    )


def deltas(versions: DataFrame, *extra_columns: str) -> DataFrame:
    """Return the change log of replayed versions: the key, ``run``, ``occurrence`` and ``kind``.

    For a missing product, ``extra_columns`` are taken from its last version.
    """
    stack_expr = "stack(2, run, occurrence, kind, missing_in, 1, 'missing') AS (run, occurrence, kind)"
    return versions.selectExpr(*KEY_COLUMNS, *extra_columns, stack_expr).filter(
        "run IS NOT NULL"
    )


def with_change_counts(
    runs: DataFrame, change_log: DataFrame, keys: Sequence[str] = ("run",)
) -> DataFrame:
    """Add one count column per change kind to each run, defaulting to zero."""
    counts = aggregate_by(
        change_log,
        keys,
        **{kind: f"count_if(kind = '{kind}')" for kind in CHANGE_KINDS},
    )
    return runs.join(counts, list(keys), "left").fillna(0, list(CHANGE_KINDS))
