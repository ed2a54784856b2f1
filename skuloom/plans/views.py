"""Read-only views of a catalog store, and an export for jobs that read a data directory."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuloom.functions import product
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.layout import DELTAS, PRODUCTS, RUNS, SNAPSHOTS
from skuloom.operators.sequences import number_rows, running_sum, scan
from skuloom.plans.reviews import read_review_queue
from skuloom.scratch import run_concurrently
from skuloom.segments import Table
from skuloom.store import Store


def products(store: Store, *extra_exprs: str) -> DataFrame:
    """Return all products, including missing ones, as typed columns plus ``extra_exprs``."""
    unpacked = product.unpack_payload(store.read(PRODUCTS))
    return unpacked.selectExpr(
        *KEY_COLUMNS, *product.typed_attributes(), "missing", *extra_exprs
    )


def runs(store: Store) -> DataFrame:
    """Return all ingestion runs regardless of outcome, newest first."""
    return (
        store.read(RUNS)
        .orderBy(F.desc("run"))
        .selectExpr("run.*", "* EXCEPT (run, batch_hash)")
    )


def read_change_log(store: Store) -> DataFrame:
    """Return all deltas, newest commit first."""
    ordered = store.read(DELTAS).orderBy(
        F.desc("run"), "external_id", F.desc("occurrence")
    )
    return ordered.selectExpr("run.*", "* EXCEPT (run)")


def with_version_numbers(snapshots: DataFrame) -> DataFrame:
    """Number each product's versions from 1, starting with those imported from another store."""
    numbered = scan(
        snapshots,
        KEY_COLUMNS,
        ["version_no", "snapshot_id"],
        {"so_far": running_sum("1")},
    )
    return with_column_exprs(numbered, version_no="so_far").drop("so_far")


def read_product_history(store: Store, supplier: str, external_id: str) -> DataFrame:
    """Return the versions of one product, oldest first."""
    versions = with_version_numbers(
        _read_product_rows(store, SNAPSHOTS, supplier, external_id)
    )
    unpacked = product.unpack_payload(versions).orderBy("version_no")
    return unpacked.selectExpr("version_no", "run.*", *product.typed_attributes())


def read_product_changes(store: Store, supplier: str, external_id: str) -> DataFrame:
    """Return the deltas of one product, oldest first."""
    ordered = _read_product_rows(store, DELTAS, supplier, external_id).orderBy(
        "run", "occurrence"
    )
    return ordered.select("run.*", "occurrence", "kind")


def _read_product_rows(
    store: Store, table: Table, supplier: str, external_id: str
) -> DataFrame:
    """Look up a product key, pruning to one bucket per segment and row groups that may hold it."""
    key_df = store.spark.sql(
        "SELECT ? AS supplier, ? AS external_id", args=[supplier, external_id]
    )
    return store.read_near(table, key_df)


def export_store(store: Store, data_dir: str) -> None:
    """Export the store's tables to a new data directory for the history and matching jobs."""
    created_at_expr = "run.started_at AS created_at"
    history = with_column_exprs(store.read(SNAPSHOTS), is_own="snapshot_id IS NULL")
    numbered = number_rows(
        history, ["is_own", "snapshot_id", "run", "external_id", "version_no"]
    )
    batches = store.read(RUNS).filter("status IN ('committed', 'failed')")
    # A batch may fail several times before it commits, so keep only its latest attempt.
    latest_attempt = (
        f"max_by(struct(run.batch_id, supplier, status, {created_at_expr}), run)"
    )
    tables = {
        "stored_products": store.read(PRODUCTS).select(
            *KEY_COLUMNS, "payload", "missing"
        ),
        "stored_snapshots": numbered.selectExpr(
            "row_no AS snapshot_id",
            "run.batch_id",
            *KEY_COLUMNS,
            "payload",
            created_at_expr,
        ),
        "stored_reviews": read_review_queue(store),
        "crawl_batches": aggregate_by(
            batches, ["run.batch_id"], last=latest_attempt
        ).select("last.*"),
    }
    writes = (
        partial(tables[name].write.parquet, f"{data_dir}/{name}.parquet")
        for name in tables
    )
    run_concurrently(store.spark, *writes)
