"""Skewed group detection and skew-tolerant joins."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from math import inf

from pyspark.sql import DataFrame

from skuloom.functions.sql import with_column_exprs
from skuloom.scratch import materialize_with_metrics

# Session config key for the maximum number of rows of one group that a single task may process.
GROUP_LIMIT_SETTING = "spark.skuloom.maxGroupRows"
DEFAULT_GROUP_LIMIT = 500_000

_SAMPLED_ROWS_AT_LIMIT = 200
_BROADCAST_ROWS = 200_000
_SORTED_ROWS_PER_TASK = 500_000

_largest_group: ContextVar[float] = ContextVar("largest_group", default=inf)


def get_group_limit(rows: DataFrame) -> int:
    return int(
        rows.sparkSession.conf.get(GROUP_LIMIT_SETTING, str(DEFAULT_GROUP_LIMIT))
    )


def default_partition_count(rows: DataFrame) -> int:
    """Return the partition count for a step that AQE must not coalesce: at least one per core."""
    spark = rows.sparkSession
    shuffle_partitions = spark.conf.get("spark.sql.shuffle.partitions", None)
    return max(spark.sparkContext.defaultParallelism, int(shuffle_partitions or 0))


def partition_count_for_rows(rows: DataFrame, expected_rows: int) -> int:
    """Return ``default_partition_count``, or more if tasks would sort too many narrow rows."""
    return max(
        default_partition_count(rows), -(-expected_rows // _SORTED_ROWS_PER_TASK)
    )


def repartition_if_large(
    rows: DataFrame, keys: Sequence[str], expected_rows: int
) -> DataFrame:
    """Repartition by ``keys`` using ``partition_count_for_rows``, unless the rows fit in one task."""
    if expected_rows <= _SORTED_ROWS_PER_TASK:
        return rows
    return rows.repartition(partition_count_for_rows(rows, expected_rows), *keys)


def with_group_key(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Add the keys as a single ``_group`` struct column, which makes comparisons null-safe."""
    return rows.selectExpr("*", f"struct({', '.join(keys)}) AS _group")


@contextmanager
def groups_within(rows: int) -> Iterator[None]:
    """Declare an upper bound on group size within this context, based on exact counts.

    If the bound is within the group limit, ``find_skewed_groups`` skips sampling.
    """
    token = _largest_group.set(rows)
    try:
        yield
    finally:
        _largest_group.reset(token)


def broadcast_if_small(rows: DataFrame, row_count: int) -> DataFrame:
    """Add a broadcast hint to a narrow DataFrame if its known ``row_count`` is small enough."""
    return rows.hint("broadcast") if row_count <= _BROADCAST_ROWS else rows


def find_skewed_groups(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the ``_group`` values estimated by sampling to exceed the limit, or None if none do.

    Rows are counted regardless of input size, since neither file sizes nor inputs predict the size
    of a join's output. The result is only used to choose between equivalent plans.
    """
    limit = get_group_limit(rows)
    if _largest_group.get() <= limit:
        return None
    fraction = min(1.0, _SAMPLED_ROWS_AT_LIMIT / limit)
    sample_counts = (
        with_group_key(rows.select(*keys).sample(fraction, seed=0), keys)
        .groupBy("_group")
        .count()
    )
    skewed_groups, metrics = materialize_with_metrics(
        sample_counts.filter(f"count > {limit * fraction}").select("_group")
    )
    return skewed_groups if metrics["rows"] else None


def join_lookup(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows``, whose keys may be skewed, to a lookup table just aggregated by those keys.

    Spark splits a skewed join partition only if both sides come directly from a shuffle, and an
    aggregate on the join keys needs no further shuffle. Joining on the keys as one struct forces
    that shuffle. The join is null-safe.
    """
    key_list = ", ".join(keys)
    # The join sorts its rows, and sorting on a leading hash is much cheaper than on a struct.
    join_keys = {"_hash": f"xxhash64({key_list})", "_group": f"struct({key_list})"}
    keyed_lookup = with_column_exprs(lookup, **join_keys).drop(*keys)
    return (
        with_column_exprs(rows, **join_keys)
        .join(keyed_lookup, list(join_keys), how)
        .drop(*join_keys)
    )


def semi_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys occur in ``other``, tolerating skew on either side."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_semi")


def anti_join(rows: DataFrame, other: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the ``rows`` whose keys do not occur in ``other``; the complement of ``semi_join``."""
    return join_lookup(rows, other.select(*keys).distinct(), keys, "left_anti")
