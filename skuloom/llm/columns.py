"""Helpers for adding computed columns to a DataFrame with an arbitrary schema."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

SLICE_SIZE = 4 << 20
MAX_BROADCAST_IDS = 2_000_000

BatchFunction = Callable[[pa.Array], Sequence]


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with replacement characters."""
    return F.make_valid_utf8(F.coalesce(F.col(column).cast("string"), F.lit("")))


def apply_batch_udf(
    values: Column,
    make_batch_fn: Callable[[], BatchFunction],
    schema_ddl: str,
    size: int = SLICE_SIZE,
) -> Column:
    """Apply an Arrow UDF to a string or array column, returning a struct of type ``schema_ddl``.

    ``make_batch_fn`` runs once per task. The function it returns receives Arrow slices of about
    ``size`` bytes or elements, plus at most one longer value, and returns one array per field.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_fields = list(to_arrow_type(schema))

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        batch_fn = None
        for batch in batches:
            batch_fn = batch_fn or make_batch_fn()
            for batch_slice in iter_slices(batch, size):
                results = zip(batch_fn(batch_slice), arrow_fields, strict=True)
                arrays = [pa.array(result, field.type) for result, field in results]
                yield pa.StructArray.from_arrays(arrays, fields=arrow_fields)

    return F.arrow_udf(apply, schema)(values)


def iter_slices(values: pa.Array, size: int = SLICE_SIZE) -> Iterator[pa.Array]:
    """Split an array of strings or lists into slices of about ``size`` bytes or elements."""
    is_list = pa.types.is_nested(values.type)
    lengths = (pc.list_value_length if is_list else pc.binary_length)(values).fill_null(
        0
    )
    slice_ids = np.cumsum(lengths.to_numpy(), dtype=np.int64) // size
    for start, end in pairwise(
        [*np.flatnonzero(np.diff(slice_ids, prepend=-1)), len(values)]
    ):
        yield values[start:end]
    # Workers are reused across tasks, and Arrow would otherwise retain its peak memory allocation.
    pa.default_memory_pool().release_unused()


def unused_column_name(df: DataFrame) -> str:
    existing_names = {name.lower() for name in df.columns}
    return next(
        name for suffix in count() if (name := f"_added_{suffix}") not in existing_names
    )


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add a struct's fields as columns, replacing existing columns with the same names.

    The struct passes through a generator, so later filters and projections never recompute it.
    """
    temp_col = unused_column_name(df)
    with_struct = df.select("*", F.explode(F.array(struct_col)).alias(temp_col))
    return (
        with_struct.drop(*with_struct.schema[temp_col].dataType.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )


def with_lookup(
    df: DataFrame,
    join_key: Column,
    lookup_df: DataFrame,
    build_fields: Callable[[Column], Column],
) -> DataFrame:
    """Left join ``lookup_df`` on ``join_key`` and add the fields of ``build_fields(entry)``.

    ``lookup_df`` must have a unique struct column ``key``, whose null fields compare equal.
    ``entry`` is the matching row, or null if there is none. If the lookup table is materialized,
    Spark broadcasts it when its files are small, and otherwise splits skewed partitions.
    """
    temp_col = unused_column_name(df)
    entry = F.col(temp_col)
    joined = df.join(
        lookup_df.select(F.struct("*").alias(temp_col)),
        join_key == entry["key"],
        "left",
    )
    return expand_struct(joined, build_fields(entry)).drop(temp_col)


def filter_by_ids(docs: DataFrame, ids: DataFrame, how: str) -> DataFrame:
    """Semi or anti join on ``doc_id``, shuffling texts only if the ids are too many to broadcast."""
    temp_col = unused_column_name(docs)
    join_keys = ids.select(F.col("doc_id").alias(temp_col))
    if join_keys.count() <= MAX_BROADCAST_IDS:
        join_keys = F.broadcast(join_keys)
    return docs.join(join_keys, F.col("doc_id") == F.col(temp_col), how)
