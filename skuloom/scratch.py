"""Materialize intermediate results on shared storage so they survive executor loss."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from uuid import uuid4

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from skuloom.files import TemporaryDirectory
from skuloom.metrics import Counts, observe_metrics

# Payloads are JSON text, which compresses far better with zstd's entropy coding than with Snappy.
COMPRESSION = "zstd"

# Long values quickly overflow the Parquet dictionary, wasting the work of hashing them.
_LONG_COLUMNS = ("payload", "fingerprint", "item", "body")
WRITE_OPTIONS = {
    "compression": COMPRESSION,
    **{f"parquet.enable.dictionary#{column}": False for column in _LONG_COLUMNS},
}

_scope: ContextVar[TemporaryDirectory | None] = ContextVar(
    "scratch_scope", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. A local session falls back on its warehouse."""
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = f"{spark.conf.get('spark.sql.warehouse.dir')}/_checkpoints"
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a temporary path that is removed when Spark stops."""
    return (
        output_dir
        or f"{TemporaryDirectory(spark, shared_folder(spark)).location}/output"
    )


def scratch_path(spark: SparkSession) -> str:
    """Return a unique path, valid until the enclosing ``scratch_scope`` or the application ends."""
    temp_dir = _scope.get() or TemporaryDirectory(spark, shared_folder(spark))
    return f"{temp_dir.location}/{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Remove the tables materialized inside the block on exit."""
    temp_dir = TemporaryDirectory(spark, shared_folder(spark))
    token = _scope.set(temp_dir)
    try:
        yield
    finally:
        _scope.reset(token)
        temp_dir.remove()


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, so it is computed only once.

    Besides truncating the lineage, this enables column pruning in later steps and gives join
    planning accurate size statistics.
    """
    spark = df.sparkSession
    path = scratch_path(spark)
    df.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, /, **metric_exprs: str
) -> tuple[DataFrame, Counts]:
    """Materialize ``df``, collecting a ``rows`` count and ``metric_exprs`` in the same write."""
    observed_df, get_metrics = observe_metrics(df, rows="count(*)", **metric_exprs)
    return materialize(observed_df), get_metrics()


def materialize_with_cleanup(
    spark: SparkSession, build_df: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_df`` and remove its intermediate scratch tables."""
    path = scratch_path(spark)
    with scratch_scope(spark):
        df = build_df()
        df.write.options(**WRITE_OPTIONS).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint ``df``. Unlike ``materialize``, this preserves partitions and their row order."""
    shared_folder(df.sparkSession)
    return df.checkpoint()


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in input order."""
    if len(actions) < 2:
        return [action() for action in actions]
    with ThreadPoolExecutor(len(actions)) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
    return [future.result() for future in futures]
