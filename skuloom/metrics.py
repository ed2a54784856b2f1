"""Counts that come from the work itself, and how they reach a sink of the caller's."""

from __future__ import annotations

from collections.abc import Callable, Mapping
from threading import Condition
from uuid import UUID

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQueryListener
from pyspark.sql.streaming.listener import (
    QueryProgressEvent,
    QueryStartedEvent,
    QueryTerminatedEvent,
)

Counts = dict[str, int]

# Is given increments by name, at times from another thread. ``Counter().update`` is one.
MetricsSink = Callable[[Mapping[str, int]], object]


def observe_metrics(
    rows: DataFrame, /, **measures: str
) -> tuple[DataFrame, Callable[[], Counts]]:
    """The rows, and a function that gives these aggregates of them once they have been written.

    No shuffle may follow, since only the last stage of a job counts a retried task just once.
    """
    observation = Observation()
    named = (
        F.expr(f"coalesce({text}, 0) AS `{name}`") for name, text in measures.items()
    )
    return rows.observe(observation, *named), lambda: observation.get


class StreamReporter(StreamingQueryListener):
    """Tells a sink about each micro-batch of the streams whose name ends in ``suffix``."""

    def __init__(self, sink: MetricsSink, suffix: str) -> None:
        self._sink, self._suffix = sink, suffix
        self._running: set[UUID] = set()
        self._changed = Condition()

    def onQueryStarted(self, event: QueryStartedEvent) -> None:
        if (event.name or "").endswith(self._suffix):
            self._running.add(event.runId)

    def onQueryProgress(self, event: QueryProgressEvent) -> None:
        progress = event.progress
        if progress.runId in self._running and progress.numInputRows:
            arrived = {"micro_batches": 1, "rows_arrived": progress.numInputRows}
            self._sink(arrived | {"micro_batch_ms": progress.batchDuration})

    def onQueryTerminated(self, event: QueryTerminatedEvent) -> None:
        with self._changed:
            failed = event.exception and event.runId in self._running
            self._running.discard(event.runId)
            self._changed.notify_all()
            if failed:
                self._sink({"streams_failed": 1})

    def await_last_report(self, seconds: float) -> None:
        """Events come a little after the fact, so wait for those of streams that have stopped."""
        with self._changed:
            self._changed.wait_for(lambda: not self._running, seconds)
