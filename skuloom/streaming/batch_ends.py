"""Detect batch completion in a stream that interleaves batches from many producers.

A *lane* is an ordering key, such as a supplier. Each lane sends its batches sequentially, and a
state table tracks its progress. A batch completes at its end marker, at any row from a later batch
in its lane, or at end of input. Rows from other lanes neither complete nor block it.

When rows can arrive out of order, a batch declares its row count and completes only once all its
rows have arrived. It blocks later batches in its lane, so batches are applied in order.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.operators.changes import RUN_TYPE
from skuloom.operators.skew import broadcast_if_small, join_lookup
from skuloom.scratch import materialize, materialize_with_metrics
from skuloom.segments import Table
from skuloom.store import Store, Transaction

# Optional column; true marks a control row that carries no data and follows its batch's last row.
END_MARKER = "ends_batch"

# Optional batch column: the expected number of distinct rows, or null if unknown.
ROW_COUNT = "row_count"

# A lane's position is a batch and whether it has ended. Everything before `reached` is complete.
# `heard` is the latest position observed, and is ahead of `reached` while the lane waits for rows.
_POSITION_TYPE = f"STRUCT<run: {RUN_TYPE}, ended: BOOLEAN>"
_OPEN_POSITION = "named_struct('run', run, 'ended', false)"
_ENDED_POSITION = "named_struct('run', run, 'ended', true)"


class CompletedBatches(NamedTuple):
    """Newly completed batches and a superset of their rows."""

    rows: DataFrame
    batches: DataFrame


class BatchBuffer:
    """State tables that buffer one stream's incomplete batches.

    ``columns`` defines the row schema, with the batch ID first. Rows are buffered in ``held``, and
    completing another batch never rewrites them. Rows that arrive after their batch has completed,
    or belong to an unknown batch, are quarantined in ``late``. Completion by row count requires
    ``identity``, the columns that uniquely identify a row within a batch.
    """

    def __init__(
        self,
        name: str,
        columns: tuple[str, ...],
        lane: str = "supplier STRING",
        identity: tuple[str, ...] = (),
    ) -> None:
        self._id = columns[0].split()[0]
        self._lane = lane.split()[0]
        self._identity = identity
        self.held = Table(
            f"unfinished_{name}", columns, cluster_by=(self._id,), shards=8
        )
        self.late = Table(
            f"late_{name}", columns, counters=((f"late_{name}", "count(*)"),)
        )
        self.progress = Table(
            f"progress_of_{name}",
            (
                lane,
                f"reached {_POSITION_TYPE}",
                f"heard {_POSITION_TYPE}",
                "rows_seen BIGINT",
            ),
            key=(self._lane,),
            cluster_by=(self._lane,),
        )

    def take_in(
        self, txn: Transaction, batches: DataFrame, micro_batch: DataFrame
    ) -> CompletedBatches | None:
        """Record a micro-batch and return newly completed batches. ``batches`` need a lane and a run."""
        is_marker = (
            f"{END_MARKER} <=> true" if END_MARKER in micro_batch.columns else "false"
        )
        rows = self.held.conform(micro_batch.filter(f"NOT ({is_marker})"))
        batch_stats = aggregate_by(
            micro_batch,
            [self._id],
            ended=f"bool_or({is_marker})",
            arrived=f"count_if(NOT ({is_marker}))",
        )
        return self._advance(txn, batches, batch_stats, rows)

    def end_all(self, txn: Transaction, batches: DataFrame) -> CompletedBatches | None:
        """Complete open and empty batches, stopping at each lane's first batch with missing rows."""
        batch_stats = batches.selectExpr(self._id, "true AS ended", "0L AS arrived")
        empty_df = self.held.empty(txn.store.spark)
        return self._advance(txn, batches, batch_stats, empty_df, all_lanes=True)

    def shortfalls(self, store: Store, batches: DataFrame) -> DataFrame:
        """Return the batches blocking their lanes, with ``row_count`` and ``rows_received``."""
        with_progress = batches.join(store.read(self.progress), self._lane)
        open_batches = with_progress.filter(f"reached = {_OPEN_POSITION}").select(
            self._id, self._lane, ROW_COUNT
        )
        with_counts = self._with_received(
            store, open_batches, self.held.empty(store.spark)
        )
        return with_counts.filter(f"rows_received < {ROW_COUNT}")

    def _advance(
        self,
        txn: Transaction,
        batches: DataFrame,
        batch_stats: DataFrame,
        rows: DataFrame,
        all_lanes: bool = False,
    ) -> CompletedBatches | None:
        store = txn.store
        states, counts = materialize_with_metrics(
            self._states(store, batches, batch_stats, rows),
            finished="count_if(state = 'finished')",
            unfinished="count_if(state = 'open')",
            held="sum(IF(state = 'open', arrived, 0))",
            late="sum(IF(state = 'closed', arrived, 0))",
        )
        states = broadcast_if_small(states, counts["rows"])

        def filter_by_state(state: str) -> DataFrame:
            return rows.join(states.filter(f"state = '{state}'"), self._id, "left_semi")

        txn.upsert(self.progress, states.filter("run = reached.run"))
        if counts["late"]:
            txn.append(self.late, filter_by_state("closed"))
        if counts["held"]:
            txn.append(
                self.held,
                filter_by_state("open"),
                expected_rows=counts["held"],
                still_needed=lambda buffered_rows: self._not_closed(
                    store, batches, buffered_rows
                ),
            )
        elif all_lanes and not counts["unfinished"]:
            txn.clear(self.held)
        if not counts["finished"]:
            return None
        completed = states.filter("state = 'finished'")
        buffered_rows = store.read_near(self.held, completed)
        return CompletedBatches(
            rows.unionByName(buffered_rows), completed.select(batches.columns)
        )

    def _states(
        self, store: Store, batches: DataFrame, batch_stats: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Return the state of each batch that has new rows, just completed or is current in its lane."""
        lane_key = [self._lane]
        lane_updates = aggregate_by(
            batch_stats.join(batches, self._id),
            lane_key,
            newest="max(struct(run, ended))",
            new_rows="sum(arrived)",
        )
        progress = lane_updates.join(
            store.read_near(self.progress, lane_updates), lane_key, "left"
        ).selectExpr(
            *lane_key,
            "reached AS before",
            "greatest(reached, heard, newest) AS heard",
            "coalesce(rows_seen, 0) + new_rows AS rows_seen",
        )
        lane_batches = join_lookup(batches, progress, lane_key, "inner")
        if self._identity and ROW_COUNT in batches.columns:
            with_progress = self._up_to_first_gap(
                store, materialize(lane_batches), rows
            )
        else:
            with_progress = with_column_exprs(lane_batches, reached="heard")
        states = with_column_exprs(
            with_progress.join(batch_stats, self._id, "full"),
            state=f"""CASE WHEN run IS NULL OR {_ENDED_POSITION} <= before THEN 'closed'
                           WHEN {_ENDED_POSITION} <= reached THEN 'finished'
                           ELSE 'open' END""",
        )
        return states.filter("state = 'finished' OR arrived > 0 OR run = reached.run")

    def _up_to_first_gap(
        self, store: Store, lane_batches: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Add the position ``reached``: each lane's first incomplete batch, or the end of its last."""
        pending = lane_batches.filter(f"before IS NULL OR {_ENDED_POSITION} > before")
        is_complete = (
            f"coalesce(rows_received >= {ROW_COUNT}, {_ENDED_POSITION} <= heard)"
        )
        positions = aggregate_by(
            self._with_received(store, pending, rows),
            [self._lane],
            reached=f"coalesce(min(IF({is_complete}, NULL, {_OPEN_POSITION})), max({_ENDED_POSITION}))",
        )
        return with_column_exprs(
            join_lookup(lane_batches, positions, [self._lane]),
            reached="coalesce(reached, before)",
        )

    def _with_received(
        self, store: Store, batches: DataFrame, rows: DataFrame
    ) -> DataFrame:
        """Add ``rows_received`` (distinct buffered and new rows) for batches with a ``row_count``."""
        buffered_rows = store.read_near(self.held, batches.filter(f"{ROW_COUNT} > 0"))
        distinct_keys = (
            rows.unionByName(buffered_rows).select(self._id, *self._identity).distinct()
        )
        received_counts = aggregate_by(
            distinct_keys, [self._id], rows_received="count(*)"
        )
        return batches.join(received_counts, self._id, "left").fillna(
            0, ["rows_received"]
        )

    def _not_closed(
        self, store: Store, batches: DataFrame, buffered_rows: DataFrame
    ) -> DataFrame:
        with_progress = batches.join(store.read(self.progress), self._lane)
        return buffered_rows.join(
            with_progress.filter(f"{_ENDED_POSITION} <= reached"), self._id, "left_anti"
        )
