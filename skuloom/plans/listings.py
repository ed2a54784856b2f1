"""Ordered listings of the store for downstream systems."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.functions import product
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import aggregate_by
from skuloom.jobs import job
from skuloom.operators.sequences import lead, number_rows, running_sum, scan
from skuloom.scratch import output_folder
from skuloom.sources.tables import read_table, read_tables


@job
def export_products(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Export all products as JSON Lines in key order and return them as typed, numbered rows."""
    numbered = number_rows(read_table(spark, data_dir, "stored_products"), KEY_COLUMNS)
    listing = product.unpack_payload(numbered)
    listing.write.json(
        f"{output_folder(spark, output_dir)}/listing", ignoreNullFields=False
    )
    return listing.selectExpr(
        *KEY_COLUMNS,
        "row_no",
        *product.typed_attributes(),
        "price AS price_text",
        "stock AS stock_text",
        "missing",
    )


@job
def snapshot_history(
    spark: SparkSession,
    data_dir: str,
    supplier: str | None = None,
    external_id: str | None = None,
) -> DataFrame:
    """Return each product's numbered versions, optionally filtered by supplier or external ID."""
    snapshots = read_table(spark, data_dir, "stored_snapshots")
    for column, filter_value in zip(KEY_COLUMNS, (supplier, external_id), strict=True):
        if filter_value is not None:
            snapshots = snapshots.filter(F.col(column) == filter_value)
    window_exprs = {"version_no": running_sum("1"), "next_id": lead("snapshot_id")}
    return product.unpack_payload(
        scan(snapshots, KEY_COLUMNS, ["snapshot_id"], window_exprs)
    ).selectExpr(
        "snapshot_id",
        *KEY_COLUMNS,
        "int(version_no) AS version_no",
        "next_id IS NULL AS is_latest",
        "batch_id",
        "created_at",
        *product.typed_attributes(),
    )


@job
def list_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """List all batches, newest first, with their status and snapshot and product counts."""
    batches, snapshots = read_tables(
        spark, data_dir, "crawl_batches", "stored_snapshots"
    )
    write_stats = aggregate_by(
        snapshots,
        ["batch_id"],
        snapshots="count(*)",
        products="count(DISTINCT external_id)",
        committed_at="max(created_at)",
    )
    order_by = ["created_at", "batch_id"]
    batches_with_next = scan(
        batches, ["supplier"], order_by, {"next": lead("batch_id")}
    )
    runs = batches_with_next.join(write_stats, "batch_id", "left").fillna(
        0, ["snapshots", "products"]
    )
    return number_rows(runs, ["created_at DESC", "batch_id DESC"]).selectExpr(
        "batch_id",
        "row_no",
        "supplier",
        "status",
        "created_at",
        "next IS NULL AS is_latest",
        "snapshots",
        "products",
        "committed_at",
    )
