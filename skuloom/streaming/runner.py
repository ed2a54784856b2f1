"""Write streams to a store with exactly-once semantics, and replay tables as file streams."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skuloom.files import HadoopFileSystem
from skuloom.functions.sql import with_column_exprs
from skuloom.metrics import StreamReporter
from skuloom.operators.skew import default_partition_count
from skuloom.scratch import materialize_with_metrics
from skuloom.store import Store, Transaction

DEFAULT_DELIVERIES = 3

_REPORT_INTERVAL_SECONDS = 30


def create_store_writer(
    stream_df: DataFrame,
    store: Store,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    then: Callable[[], None] = lambda: None,
) -> DataStreamWriter:
    """Create a writer that runs ``process_batch`` in one transaction per micro-batch.

    The source is read once per micro-batch into a scratch table, whose row count is available as
    the transaction's ``arrived_rows``. The ``then`` callback runs after the transaction. The batch
    ID is committed with the changes, so a micro-batch replayed after a crash is skipped and only
    ``then`` runs again. The checkpoint is kept in the store because the two must stay consistent.
    Set a trigger and call ``start`` on the result.
    """
    progress_key = f"stream_{name}"

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        last_committed_id = store.mark(progress_key)
        if last_committed_id is not None and batch_id <= last_committed_id:
            # Upstream stateful operators commit their state only when their output is consumed.
            batch_df.write.format("noop").mode("append").save()
        else:
            with store.transaction() as txn:
                materialized_df, counts = materialize_with_metrics(
                    _rebind_to_session(batch_df, store.spark)
                )
                txn.arrived_rows = counts["rows"]
                if txn.arrived_rows:
                    process_batch(txn, materialized_df)
                txn.set_mark(progress_key, batch_id)
        then()

    checkpoint = f"{store.location}/_streams/{name}/checkpoint"
    writer = stream_df.writeStream.queryName(f"{name} into {store.location}")
    return writer.foreachBatch(write_batch).option("checkpointLocation", checkpoint)


@contextmanager
def reporting(store: Store) -> Iterator[None]:
    """Report micro-batch progress to the store's metrics sink for streams run in this context."""
    if store.metrics is None:
        yield
        return
    reporter = StreamReporter(store.metrics, f" into {store.location}")
    store.spark.streams.addListener(reporter)
    try:
        yield
    finally:
        reporter.await_last_report(_REPORT_INTERVAL_SECONDS)
        store.spark.streams.removeListener(reporter)


def _rebind_to_session(batch_df: DataFrame, spark: SparkSession) -> DataFrame:
    """Rebind a micro-batch to ``spark``, since the stream's own session may have AQE disabled."""
    return spark.read.schema(batch_df.schema).parquet().limit(0).union(batch_df)


def backfill(
    store: Store,
    name: str,
    df: DataFrame,
    writer_factory: Callable[[DataFrame], DataStreamWriter],
    order_by: Sequence[str] = (),
    deliveries: int = DEFAULT_DELIVERIES,
    batches: DataFrame | None = None,
) -> None:
    """Replay ``df`` as a file stream, ordered by ``order_by`` if given.

    If ``batches`` is also given, rows are ordered by their batch first.

    The input is split into deliveries once. Each delivery is moved into the stream's input
    directory in turn, and the stream then starts from its checkpoint, processes the available
    files and stops. An interrupted backfill resumes where it left off.
    """
    spark = store.spark
    backfill_key = f"backfill_{name}"
    if not store.mark(backfill_key):
        with store.transaction() as txn:
            staging_dir = f"_streams/{name}/deliveries-{uuid4().hex}"
            split_df = _split_into_deliveries(df, order_by, deliveries, batches)
            split_df.write.partitionBy("delivery").parquet(
                f"{store.location}/{staging_dir}"
            )
            txn.set_mark(backfill_key, [staging_dir, deliveries])

    staging_dir, deliveries = store.mark(backfill_key)
    input_dir = f"{store.location}/_streams/{name}/inbox"
    fs = HadoopFileSystem(spark, input_dir)
    fs.make_folder(input_dir)
    stream_df = spark.readStream.schema(df.schema).parquet(
        input_dir, recursiveFileLookup=True
    )
    writer = writer_factory(stream_df).trigger(availableNow=True)
    with reporting(store):
        for delivery_id in range(deliveries):
            delivery_dir = f"{store.location}/{staging_dir}/delivery={delivery_id}"
            if fs.exists(delivery_dir):
                fs.move_if_free(delivery_dir, f"{input_dir}/{delivery_id}")
            writer.start().awaitTermination()


def _split_into_deliveries(
    df: DataFrame, order_by: Sequence[str], deliveries: int, batches: DataFrame | None
) -> DataFrame:
    if not order_by:
        return with_column_exprs(df, delivery=f"pmod(xxhash64(*), {deliveries})")
    files_per_delivery = -(-default_partition_count(df) // deliveries)
    if batches is not None:
        batch_starts = batches.selectExpr("batch_id", "created_at AS _batch_start")
        df = df.join(batch_starts, "batch_id", "left")
        order_by = ["_batch_start", "batch_id", *order_by]
    partitioned_df = df.repartitionByRange(
        deliveries * files_per_delivery, *order_by
    ).drop("_batch_start")
    return with_column_exprs(
        partitioned_df, delivery=f"spark_partition_id() DIV {files_per_delivery}"
    )
