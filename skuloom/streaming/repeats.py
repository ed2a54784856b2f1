"""Deduplicate redelivered rows using an exact bitmap of the ordinals seen on each page.

Each page's state takes one stored row per 32,768 ordinals and never expires. Bitmaps are partially
aggregated within each task before the shuffle, so no single task has to process all duplicates of
a row or all rows of a page.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.operators.gate import LANDED_PAGE_KEY, LANDED_ROW_KEY
from skuloom.operators.skew import semi_join
from skuloom.scratch import materialize
from skuloom.segments import Table
from skuloom.store import Transaction

# Spark's bitmap functions are 1-based.
_BITMAP_BUCKET = "bitmap_bucket_number(ordinal + 1L)"
_BIT_POSITION = "bitmap_bit_position(ordinal + 1L)"


def define_page_bitmap_table(name: str, *extra_key_columns: str) -> Table:
    """Define a bitmap state table keyed by batch, page, any ``extra_key_columns`` and chunk."""
    key_columns = ("batch_id STRING", "page BIGINT", *extra_key_columns, "chunk BIGINT")
    key_names = tuple(column.split()[0] for column in key_columns)
    return Table(
        name, (*key_columns, "seen BINARY"), key=key_names, cluster_by=("batch_id",)
    )


def mark_as_seen(
    txn: Transaction, state_table: Table, batch_df: DataFrame
) -> DataFrame:
    """Record rows in ``state_table`` and return all bitmaps of the affected pages.

    Each result row has its key, the previous bitmap (``before``, null if new), the updated bitmap
    (``seen``), and its row count in this micro-batch, including duplicates (``delivered``).
    """
    key = list(state_table.key)
    # Bitmaps are truncated after the last set bit; shorter ones merge as if zero-padded.
    batch_bitmaps = aggregate_by(
        with_column_exprs(batch_df, chunk=_BITMAP_BUCKET),
        key,
        seen=f"substr(bitmap_construct_agg({_BIT_POSITION}), 1, max({_BIT_POSITION}) DIV 8 + 1)",
        delivered="count(*)",
    )
    stored_bitmaps = semi_join(
        txn.store.read_near(state_table, batch_df), batch_df, LANDED_PAGE_KEY
    )
    merged = aggregate_by(
        batch_bitmaps.unionByName(with_column_exprs(stored_bitmaps, delivered="0L")),
        key,
        seen="substr(bitmap_or_agg(seen), 1, max(length(seen)))",
        before="max(IF(delivered = 0, seen, NULL))",
        delivered="sum(delivered)",
    )
    bitmaps = materialize(merged)
    txn.upsert(state_table, bitmaps.filter("NOT seen <=> before"))
    return bitmaps


def deduplicate_deliveries(
    txn: Transaction, state_table: Table, batch_df: DataFrame
) -> DataFrame:
    """Return the distinct rows not yet recorded in ``state_table``, and mark them as seen."""
    key = list(state_table.key)
    bitmaps = mark_as_seen(txn, state_table, batch_df)
    previous_bitmaps = bitmaps.filter("before IS NOT NULL").select(*key, "before")
    distinct = with_column_exprs(
        batch_df.dropDuplicates(list(LANDED_ROW_KEY)), chunk=_BITMAP_BUCKET
    )
    byte_expr = f"int(conv(hex(substr(before, {_BIT_POSITION} DIV 8 + 1, 1)), 16, 10))"
    unseen = distinct.join(previous_bitmaps, key, "left").filter(
        f"NOT getbit({byte_expr}, {_BIT_POSITION} % 8) <=> 1"
    )
    return unseen.select(batch_df.columns)
