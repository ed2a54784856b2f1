"""Streaming hourly feed counters per supplier."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skuloom.functions.sql import aggregate_by, utc_hour
from skuloom.jobs import job
from skuloom.operators import gate
from skuloom.operators.skew import semi_join
from skuloom.segments import Table
from skuloom.sources.tables import read_table
from skuloom.store import Store, Transaction
from skuloom.streaming.repeats import mark_as_seen, define_page_bitmap_table
from skuloom.streaming.runner import DEFAULT_DELIVERIES, backfill, create_store_writer

_HOURLY_KEY_COLUMNS = ("supplier STRING", "hour_start TIMESTAMP")
_COUNTER_NAMES = ("rows_delivered", "rows_distinct", "pages_landed", "rows_unusable")

FEED_COUNTERS = Table(
    "feed_counters",
    (*_HOURLY_KEY_COLUMNS, *(f"{name} BIGINT" for name in _COUNTER_NAMES)),
    key=("supplier", "hour_start"),
    cluster_by=("supplier",),
)
COUNTED_PAGES = define_page_bitmap_table(
    "counted_pages", *_HOURLY_KEY_COLUMNS, "usable BOOLEAN"
)


def _update_counters(changes: Transaction, arrived: DataFrame) -> None:
    """Increment the hourly counters, using the page bitmaps to identify newly seen rows."""
    hourly_key = FEED_COUNTERS.key
    new_row_count = "bitmap_count(seen) - coalesce(bitmap_count(before), 0)"
    bitmaps = mark_as_seen(changes, COUNTED_PAGES, arrived)
    page_deltas = aggregate_by(
        bitmaps,
        [*hourly_key, *gate.LANDED_PAGE_KEY],
        rows_delivered="sum(delivered)",
        rows_distinct=f"sum({new_row_count})",
        pages_landed="int(count(before) = 0)",
        rows_unusable=f"sum(IF(usable, 0, {new_row_count}))",
    )
    existing = semi_join(
        changes.store.read_near(FEED_COUNTERS, bitmaps), bitmaps, hourly_key
    )
    combined = FEED_COUNTERS.conform(page_deltas).union(existing)
    sum_exprs = {x: f"sum({x})" for x in _COUNTER_NAMES}
    changes.upsert(FEED_COUNTERS, aggregate_by(combined, hourly_key, **sum_exprs))


def follow_counters(store: Store, rows: DataFrame) -> DataStreamWriter:
    """Update ``FEED_COUNTERS`` from landed rows. State never expires, so late rows always count."""
    validated = gate.parse_and_validate_items(rows).selectExpr(
        *gate.LANDED_ROW_KEY,
        "supplier",
        f"{utc_hour('fetched_at')} AS hour_start",
        "size(faults) = 0 AS usable",
    )
    return create_store_writer(validated, store, "counters", _update_counters)


@job
def stream_feed_counters(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the landed rows and return hourly counters, with total and deduplicated row counts."""
    store = Store(spark, output_dir)
    rows = read_table(spark, data_dir, "feed_rows")
    backfill(
        store, "counters", rows, partial(follow_counters, store), deliveries=deliveries
    )
    return store.read(FEED_COUNTERS)
