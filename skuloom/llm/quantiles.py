"""Mergeable quantile sketches as plain tables (DDSketch; Masson, Rim and Lee 2019).

A sketch counts values in logarithmically spaced buckets. Its row count is therefore bounded,
sketches merge by summing counts, and the result does not depend on how the data was partitioned.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skuloom.functions.sql import aggregate_by

RELATIVE_ERROR = 0.005

_BUCKET_GROWTH_FACTOR = f"{(1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)}D"
_MIN_VALUE = "1E-9"


def build_sketches(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Build ``(bucket, n)`` rows per key, skipping nulls and clamping values to at least 1e-9."""
    bucket_expr = f"ceil(log({_BUCKET_GROWTH_FACTOR}, greatest({value_col}, {_MIN_VALUE}))) AS bucket"
    bucketed_df = df.filter(f"{value_col} IS NOT NULL").selectExpr(*keys, bucket_expr)
    return aggregate_by(bucketed_df, [*keys, "bucket"], n="count(*)")


def merge(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Merge sketches with the same ``keys``, for example across days or sources."""
    return aggregate_by(sketches, [*keys, "bucket"], n="sum(n)")


def compress_sketches(sketches: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Downsample each key's sketch to ``size`` values at evenly spaced quantiles."""
    scaled_rank = "floor(({}) * {} / total + 0.5D)".format
    count_expr = (
        f"{scaled_rank('reached', size)} - {scaled_rank('reached - n', size)} AS n"
    )
    return (
        _with_cumulative_counts(sketches, keys)
        .selectExpr(*keys, "bucket", count_expr)
        .filter("n > 0")
    )


def estimate_quantiles(
    sketches: DataFrame, keys: Sequence[str], **probabilities: float
) -> DataFrame:
    """Return the count ``n`` and each named quantile per key, accurate to ``RELATIVE_ERROR``."""
    bucket_value = (
        f"2 * pow({_BUCKET_GROWTH_FACTOR}, bucket) / (1 + {_BUCKET_GROWTH_FACTOR})"
    )
    agg_exprs = {
        name: f"min(IF(reached >= {q}D * total, {bucket_value}, NULL))"
        for name, q in probabilities.items()
    }
    return aggregate_by(
        _with_cumulative_counts(sketches, keys), keys, n="max(total)", **agg_exprs
    )


def _with_cumulative_counts(sketches: DataFrame, keys: Sequence[str]) -> DataFrame:
    window = f"PARTITION BY {', '.join(keys)}"
    return merge(sketches, keys).selectExpr(
        "*",
        f"sum(n) OVER ({window} ORDER BY bucket) AS reached",
        f"sum(n) OVER ({window}) AS total",
    )
