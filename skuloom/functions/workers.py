"""Support for the few functions that run in Python workers."""

from __future__ import annotations

import sys
from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

# So much of a batch is turned into Python objects at a time, which take several times the room.
_BYTES_PER_BATCH = 2**20


def register_module_by_value(module_name: str) -> None:
    """Send a module's functions along with each task, so executors need not install them."""
    cloudpickle.register_pickle_by_value(sys.modules[module_name])


def make_arrow_udf(function: Callable, result: DataType) -> Callable[..., Column]:
    """``function`` as a column function fed in Arrow batches. Any null argument gives null."""
    arrow_type = to_arrow_type(result)

    def in_one_step(*columns: pa.Array) -> pa.Array:
        rows = zip(*(column.to_pylist() for column in columns), strict=True)
        return pa.array(
            [None if None in row else function(*row) for row in rows], arrow_type
        )

    def apply(*columns: pa.Array) -> pa.Array:
        count = len(columns[0])
        size = sum(column.nbytes for column in columns)
        if size <= _BYTES_PER_BATCH:
            return in_one_step(*columns)
        step = max(1, count * _BYTES_PER_BATCH // size)
        parts = (
            [column.slice(at, step) for column in columns]
            for at in range(0, count, step)
        )
        return pa.concat_arrays([in_one_step(*part) for part in parts])

    apply.__name__ = function.__name__
    return F.arrow_udf(apply, result)
