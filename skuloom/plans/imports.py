"""Accounting system imports: deduplicate batches and route ambiguous items to review."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions.sql import with_column_exprs
from skuloom.jobs import job
from skuloom.operators.skew import broadcast_if_small
from skuloom.scratch import materialize, materialize_with_metrics
from skuloom.segments import Table
from skuloom.sources.packets import validate_packets, parse_packets
from skuloom.sources.tables import read_table
from skuloom.store import Store, Transaction

_ITEM_SCHEMA = (
    "batch_id STRING",
    "ordinal INT",
    "packet_id BIGINT",
    "external_id STRING",
    "item STRING",
)

ROUTES = {
    "staging": Table("import_staging", _ITEM_SCHEMA),
    "review": Table("import_review_queue", _ITEM_SCHEMA),
}

# The response to each import request. `answered_in` is the store version that recorded it.
RECEIPTS = Table(
    "import_receipts",
    (
        "packet_id BIGINT",
        "batch_id STRING",
        "status STRING",
        "staged_rows BIGINT",
        "review_rows BIGINT",
        "answered_in BIGINT",
    ),
    cluster_by=("batch_id",),
    shards=1,
)


def import_packets(changes: Transaction, packets: DataFrame) -> None:
    """Record packet receipts and route the items of newly accepted batches to staging or review."""
    parsed_packets = materialize(parse_packets(packets))
    receipts, metrics = materialize_with_metrics(
        validate_packets(
            parsed_packets, get_accepted_batches(changes.store, parsed_packets)
        ),
        accepted="count_if(status = 'accepted' AND packet_id IS NOT NULL)",
    )
    versioned_receipts = with_column_exprs(receipts, answered_in=str(changes.version))
    changes.append(RECEIPTS, versioned_receipts, expected_rows=metrics["rows"])
    accepted_packets = parsed_packets
    if metrics["accepted"] < metrics["rows"]:
        accepted_ids = receipts.filter("status = 'accepted'").select("packet_id")
        accepted_packets = parsed_packets.join(
            broadcast_if_small(accepted_ids, metrics["rows"]), "packet_id", "left_semi"
        )
    exploded_items = accepted_packets.selectExpr(
        "* EXCEPT (items)", "posexplode(items) AS (place, sent)"
    )
    items = exploded_items.selectExpr("*", "sent.*", "first_ordinal + place AS ordinal")
    for route, table in ROUTES.items():
        changes.append(table, items.filter(f"route = '{route}'"))


def get_accepted_batches(store: Store, df: DataFrame) -> DataFrame:
    """Return the batch ids in ``df`` that have already been accepted.

    The result may include other accepted ids stored in the same part of the receipts table.
    """
    return (
        store.read_near(RECEIPTS, df).filter("status = 'accepted'").select("batch_id")
    )


def read_imported_items(store: Store) -> DataFrame:
    """Return all imported items with their JSON text and ``route``."""
    staging, review = (
        with_column_exprs(store.read(ROUTES[route]), route=f"'{route}'")
        for route in ROUTES
    )
    return staging.union(review)


def read_item_routes(store: Store) -> DataFrame:
    """Return the route (staging or review) of each imported item."""
    return read_imported_items(store).select(
        "batch_id", "ordinal", "packet_id", "route", "external_id"
    )


@job
def import_erp_packets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Import the accounting system's packets and return the receipt for each."""
    store = Store(spark, output_dir)
    with store.transaction() as changes:
        import_packets(changes, read_table(spark, data_dir, "import_packets"))
    return (
        store.read(RECEIPTS)
        .filter(f"answered_in = {store.version}")
        .drop("answered_in")
    )
