"""A directory of Parquet tables with atomic multi-table transactions.

Every write goes to a new segment directory. A versioned manifest lists the segments of each table,
and a transaction commits when its manifest claims the next version. Segments that no manifest
references are invisible, so a job that fails midway leaves the store unchanged. A store has one
writer at a time: threads that share a ``Store`` are serialized, and any other writer is rejected.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import partial, reduce
from threading import RLock
from typing import Any, NamedTuple
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skuloom.files import HadoopFileSystem
from skuloom.metrics import Counts, MetricsSink
from skuloom.operators.skew import broadcast_if_small
from skuloom.scratch import (
    run_concurrently,
    output_folder,
    scratch_scope,
    materialize_with_metrics,
)
from skuloom.segments import (
    Segment,
    SegmentFiles,
    Table,
    LookupKeys,
    collect_lookup_keys,
)
from skuloom.session import apply_job_settings

# Upserts accumulate as segments that are merged on read; above this limit they are compacted.
MAX_OVERLAID_SEGMENTS = 8
MAX_APPENDED_SEGMENTS = 24

# Session setting: the minimum number of Spark buckets. A store doubles the count as it grows.
BUCKETS_SETTING = "spark.skuloom.storeBuckets"
DEFAULT_BUCKETS = 8
# One task sorts a whole bucket, payloads included, so this bounds the memory of a commit's tasks.
ROWS_PER_BUCKET = 100_000

_FORMAT = 3

# A DataFrame to write, or a factory for one when building its plan triggers Spark jobs.
Rows = DataFrame | Callable[[], DataFrame]


class ConcurrentWriteError(RuntimeError):
    """Another writer published first; reopen the store and run the job again."""


class Store:
    """The tables at ``location``, as of the last transaction published when the store was opened.

    ``metrics`` receives each transaction's counters as soon as the transaction is published.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str | None = None,
        metrics: MetricsSink | None = None,
    ) -> None:
        apply_job_settings(spark)
        self.spark, self.metrics = spark, metrics
        self.location = output_folder(spark, location).rstrip("/")
        self._files = HadoopFileSystem(spark, self.location)
        self._turn = RLock()
        self.version = self._latest_version()
        self._manifest = self._opened()
        min_buckets = int(spark.conf.get(BUCKETS_SETTING, str(DEFAULT_BUCKETS)))
        num_buckets = max(min_buckets, self._manifest["buckets"])
        self._segments = SegmentFiles(
            spark, self._files.qualified(self.location), num_buckets
        )

    @property
    def buckets(self) -> int:
        return self._segments.buckets

    def make_room(self, table: Table, rows: int) -> bool:
        """Grow the bucket count to fit the table plus ``rows`` additional rows.

        Return whether the table already uses that count. If not, its next upsert rebuckets it.
        """
        while self.buckets * ROWS_PER_BUCKET < self.size(table) + rows:
            self._segments.buckets *= 2
        return all(segment.buckets == self.buckets for segment in self.segments(table))

    def has(self, table: Table) -> bool:
        """Return whether any row was written to the table; an empty write adds no segment."""
        return bool(self.segments(table))

    def segments(self, table: Table) -> list[Segment]:
        return [
            Segment(**segment)
            for segment in self._manifest["tables"].get(table.name, [])
        ]

    def size(self, table: Table) -> int:
        """Return the table's row count, including superseded rows, without running a job."""
        return sum(segment.rows for segment in self.segments(table))

    def next_serial(self, table: Table) -> int:
        """Return the maximum of the table's serial column plus one, without running a job."""
        return (
            max((segment.last_serial for segment in self.segments(table)), default=0)
            + 1
        )

    def counters(self) -> Counts:
        """Return all counter totals. They are published with the data, so the two are consistent."""
        return dict(self._manifest["counters"])

    def mark(self, name: str) -> Any:
        """Return a small metadata value saved with a transaction, such as a stream's position."""
        return self._manifest["marks"].get(name)

    def read(self, table: Table, lookup_keys: LookupKeys | None = None) -> DataFrame:
        return self._segments.read(table, self.segments(table), lookup_keys)

    def read_log(
        self, table: Table, lookup_keys: LookupKeys | None = None
    ) -> DataFrame:
        """Like ``read``, but cheaper, because the result may include superseded rows."""
        return self._segments.read_all(table, self.segments(table), lookup_keys)

    def read_near(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read a table, using the cluster column values in ``rows`` for data skipping.

        The result may include non-matching rows. With too many values, the whole table is read.
        """
        return self.read(table, self._keys_of(table, rows))

    def read_log_near(self, table: Table, rows: DataFrame) -> DataFrame:
        """Like ``read_log``, with the same data skipping as ``read_near``."""
        return self.read_log(table, self._keys_of(table, rows))

    def read_log_at(self, table: Table, rows: DataFrame) -> DataFrame:
        """Read exactly those rows of a prehashed table's log whose hash occurs in ``rows``.

        A small set of hashes is looked up with row group pruning. A larger set is semi-joined to a
        scan, which shuffles the table only if the set is too large to broadcast.
        """
        if not self.has(table):
            return table.empty(self.spark)
        hashes = rows.select(table.cluster_by[0])
        if lookup_keys := self._keys_of(table, hashes):
            return self.read_log(table, lookup_keys)
        distinct_hashes, counts = materialize_with_metrics(hashes.distinct())
        lookup_df = broadcast_if_small(distinct_hashes, counts["rows"])
        return self.read_log(table).join(lookup_df, hashes.columns, "left_semi")

    def join_near(self, table: Table, rows: DataFrame) -> DataFrame:
        """Join a sharded, append-only table to ``rows``, with dynamic partition pruning."""
        parts = [
            self._segments.join_by_shard(table, segment, rows)
            for segment in self.segments(table)
        ]
        return reduce(
            DataFrame.union, parts or [self.read(table).join(rows, table.cluster_by[0])]
        )

    @contextmanager
    def transaction(self) -> Iterator[Transaction]:
        """Open a transaction that is published atomically on exit, or discarded on an exception."""
        with self._turn, scratch_scope(self.spark):
            txn = Transaction(self)
            yield txn
            txn.publish()

    def compact(self, *tables: Table) -> None:
        """Rewrite each table as one segment, laid out for its size and the current bucket count."""
        with self.transaction() as txn:
            for table in tables:
                rows = self.read(table)
                rows = (
                    rows if table.shards or table.bucketed else rows.hint("rebalance")
                )
                txn._add(table, _Change(rows, [], self.size(table), is_new=False))

    def _keys_of(self, table: Table, rows: DataFrame) -> LookupKeys | None:
        """Collect lookup keys from ``rows``, unless the table is too small for data skipping."""
        full_scan_threshold = 0 if table.shards or table.bucketed else table.group_rows
        columns = [column for column in table.cluster_by if column in rows.columns]
        return (
            collect_lookup_keys(rows, columns)
            if self.size(table) > full_scan_threshold
            else None
        )

    def _opened(self) -> dict[str, Any]:
        if not self.version:
            empty = {"tables": {}, "marks": {}, "counters": {}}
            return {"format": _FORMAT, "buckets": 1, **empty}
        manifest = json.loads(self._files.read_text(self._manifest_path(self.version)))
        if manifest.get("format") != _FORMAT:
            raise ValueError(
                f"{self.location} has another layout; export it with the release that wrote it, "
                "and seed a new store from that"
            )
        return manifest

    def _publish(
        self,
        version: int,
        tables: dict[str, list[Segment]],
        marks: dict[str, Any],
        counts: Counter,
    ) -> None:
        table_entries = {
            name: [segment._asdict() for segment in tables[name]] for name in tables
        }
        manifest = self._manifest | {
            "buckets": self.buckets,
            "tables": self._manifest["tables"] | table_entries,
            "marks": self._manifest["marks"] | marks,
            "counters": counts + Counter(self.counters()),
        }
        if not self._files.claim(
            self._manifest_path(version), json.dumps(manifest, indent=1)
        ):
            raise ConcurrentWriteError(
                f"{self.location} already has a version {version}"
            )
        self.version, self._manifest = version, manifest
        if self.metrics and counts:
            self.metrics(counts)

    def _manifest_path(self, version: int) -> str:
        return f"{self.location}/_manifests/{version:012d}.json"

    def _latest_version(self) -> int:
        """Find the latest version. Versions are contiguous, so exponential search avoids a listing."""
        version, stride = 0, 1
        while stride:
            if self._files.exists(self._manifest_path(version + stride)):
                version, stride = version + stride, stride * 2
            else:
                stride //= 2
        return version


class _Change(NamedTuple):
    rows: Rows
    kept: list[Segment]
    expected_rows: int = 0
    in_buckets: bool = False
    still_needed: Callable[[DataFrame], DataFrame] | None = None
    is_new: bool = True


class Transaction:
    """A set of changes to a store, at most one per table, published together as ``version``.

    A change may pass ``expected_rows`` to size its shards, and ``in_buckets`` to skip the shuffle
    for rows that are already bucketed. ``still_needed`` is a retention filter applied whenever
    segments are compacted. In a stream, ``arrived_rows`` is the size of the current micro-batch.
    """

    def __init__(self, store: Store) -> None:
        self.store = store
        self.version = store.version + 1
        self.arrived_rows = 0
        self._waiting: dict[Table, _Change] = {}
        self._written: dict[str, list[Segment]] = {}
        self._counts: list[Counts] = []
        self._marks: dict[str, Any] = {}

    def append(self, table: Table, rows: Rows, **options: Any) -> None:
        self._add(table, _Change(rows, self.store.segments(table), **options))

    def upsert(self, table: Table, rows: Rows, **options: Any) -> None:
        """Insert or update one row per key; keys absent from ``rows`` keep their stored row."""
        self.append(table, rows, **options)

    def replace(self, table: Table, rows: Rows, **options: Any) -> None:
        self._add(table, _Change(rows, [], **options))

    def clear(self, table: Table) -> None:
        self._require_unchanged(table)
        self._written[table.name] = []

    def append_and_reread(
        self, table: Table, rows: DataFrame, **options: Any
    ) -> DataFrame:
        """Append eagerly, keeping extra columns, and read the segment back as a scratch table."""
        self._require_unchanged(table)
        rows = table.conform(rows, keep_others=True)
        path = self._save(
            table, rows, _Change(rows, self.store.segments(table), **options)
        )
        return self.store.spark.read.schema(rows.schema).parquet(
            f"{self.store.location}/{path}"
        )

    def counters(self) -> Counter:
        """Return the counter totals of this transaction's writes so far."""
        return sum(map(Counter, self._counts), Counter())

    def set_mark(self, name: str, value: Any) -> None:
        self._marks[name] = value

    def write(self, *tables: Table) -> None:
        """Flush pending changes to ``tables`` (default: all). They are invisible until ``publish``."""
        pending = [
            table for table in tables or list(self._waiting) if table in self._waiting
        ]
        run_concurrently(
            self.store.spark, *(partial(self._write, table) for table in pending)
        )

    def publish(self) -> None:
        self.write()
        if self._written or self._marks:
            self.store._publish(
                self.version, self._written, self._marks, self.counters()
            )

    def _require_unchanged(self, table: Table) -> None:
        if table in self._waiting or table.name in self._written:
            raise ValueError(f"this transaction already changes {table.name}")

    def _add(self, table: Table, change: _Change) -> None:
        self._require_unchanged(table)
        self._waiting[table] = change

    def _write(self, table: Table) -> None:
        change = self._waiting[table]
        rows = change.rows if isinstance(change.rows, DataFrame) else change.rows()
        self._save(table, table.conform(rows), change)
        del self._waiting[table]

    def _save(self, table: Table, rows: DataFrame, change: _Change) -> str:
        new_segment, counts = self.store._segments.write(
            table, rows, self._new_path(table), change.expected_rows, change.in_buckets
        )
        if change.is_new:
            self._counts.append(counts)
        segments = [segment for segment in (*change.kept, new_segment) if segment.rows]
        num_retained = _segments_to_keep(table, segments)
        if num_retained < len(segments):
            segments[num_retained:] = [
                self._merged(table, segments[num_retained:], change)
            ]
        self._written[table.name] = [segment for segment in segments if segment.rows]
        return new_segment.path

    def _merged(
        self, table: Table, segments: list[Segment], change: _Change
    ) -> Segment:
        files = self.store._segments
        row_count = sum(segment.rows for segment in segments)
        rows = files.read(table, segments)
        rows = table.conform(change.still_needed(rows)) if change.still_needed else rows
        return files.write(
            table, rows, self._new_path(table), row_count, in_buckets=False
        )[0]

    def _new_path(self, table: Table) -> str:
        return f"{table.name}/{self.version:012d}-{uuid4().hex}"


def _segments_to_keep(table: Table, segments: list[Segment]) -> int:
    """Return the number of leading segments to exclude from compaction.

    Above the segment limit, compaction starts at the first segment that is no larger than all later
    ones combined. A keyed table then keeps at most one segment.
    """
    if table.key and len({segment.buckets for segment in segments}) > 1:
        return 0
    if len(segments) <= (MAX_OVERLAID_SEGMENTS if table.key else MAX_APPENDED_SEGMENTS):
        return len(segments)
    sizes = [segment.rows for segment in segments]
    max_retained = 1 if table.key else len(segments) - 2
    return next(
        (i for i in range(max_retained) if sizes[i] <= sum(sizes[i + 1 :])),
        max_retained,
    )
