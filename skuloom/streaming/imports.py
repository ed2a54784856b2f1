"""Route items from a stream of import packets."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skuloom.jobs import job
from skuloom.plans.imports import import_packets, read_item_routes
from skuloom.sources.tables import read_table
from skuloom.store import Store
from skuloom.streaming.runner import DEFAULT_DELIVERIES, backfill, create_store_writer


def follow_packets(store: Store, packets: DataFrame) -> DataStreamWriter:
    """Import a stream of packets. The store retains accepted batch IDs indefinitely."""
    return create_store_writer(packets, store, "packets", import_packets)


@job
def stream_import_routing(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the import packets and return each item's route: staging or review."""
    store = Store(spark, output_dir)
    packets = read_table(spark, data_dir, "import_packets")
    arrival_order = ["received_at", "packet_id"]
    backfill(
        store,
        "packets",
        packets,
        partial(follow_packets, store),
        arrival_order,
        deliveries,
    )
    return read_item_routes(store)
