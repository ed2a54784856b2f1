"""Skew-tolerant window functions and row numbering that do not need a whole group in one task."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from functools import partial
from itertools import accumulate
from math import inf
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.operators.skew import (
    get_group_limit,
    find_skewed_groups,
    repartition_if_large,
    default_partition_count,
    with_group_key,
)
from skuloom.scratch import checkpoint, materialize

_RUNNING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"

# monotonically_increasing_id() stores a row's position in its partition in this many low bits.
_ROW_POSITION_BITS = 33

# Slices are hash-partitioned, so the load only balances with several slices per task.
_SLICES_PER_TASK = 4


class WindowMeasure(NamedTuple):
    """A window function and the rules for merging its results across consecutive slices of a group.

    For an unsliced group it is ``function(value) OVER (... frame)``. Otherwise each slice is
    aggregated to its ``slice_summary``, the same function runs over the summaries in
    ``summary_frame``, and ``merge`` combines a row's slice-local result (``own``) with that of the
    other slices (``others``). In these expressions, ``_place`` is the row number within the slice
    and ``_rows`` is the slice's row count.
    """

    function: str
    value: str
    frame: str
    slice_summary: str
    summary_frame: str
    merge: str


def lag(value: str) -> WindowMeasure:
    merge = "IF(_place = 1, {others}, {own})"
    return WindowMeasure("lag({})", value, "", f"max_by({value}, _place)", "", merge)


def lead(value: str) -> WindowMeasure:
    merge = "IF(_place = _rows, {others}, {own})"
    return WindowMeasure("lead({})", value, "", f"min_by({value}, _place)", "", merge)


def latest(value: str) -> WindowMeasure:
    """Forward-fill ``value`` with its last non-null value up to the current row."""
    summary = f"max_by({value}, IF(({value}) IS NULL, NULL, _place))"
    merge = "coalesce({own}, {others})"
    return WindowMeasure(
        "last({}, true)", value, _RUNNING_FRAME, summary, _PRECEDING_FRAME, merge
    )


def running_sum(value: str) -> WindowMeasure:
    merge = "{own} + coalesce({others}, 0)"
    return WindowMeasure(
        "sum({})", value, _RUNNING_FRAME, f"sum({value})", _PRECEDING_FRAME, merge
    )


def running_max(value: str) -> WindowMeasure:
    merge = "greatest({own}, {others})"
    return WindowMeasure(
        "max({})", value, _RUNNING_FRAME, f"max({value})", _PRECEDING_FRAME, merge
    )


def running_xor(value: str) -> WindowMeasure:
    merge = "{own} ^ coalesce({others}, 0)"
    return WindowMeasure(
        "bit_xor({})",
        value,
        _RUNNING_FRAME,
        f"bit_xor({value})",
        _PRECEDING_FRAME,
        merge,
    )


def group_sum(value: str) -> WindowMeasure:
    return WindowMeasure(
        "sum({})",
        value,
        _UNBOUNDED_FRAME,
        f"sum({value})",
        _UNBOUNDED_FRAME,
        "{others}",
    )


def group_min(value: str) -> WindowMeasure:
    return WindowMeasure(
        "min({})",
        value,
        _UNBOUNDED_FRAME,
        f"min({value})",
        _UNBOUNDED_FRAME,
        "{others}",
    )


class SubgroupMeasures(NamedTuple):
    """Window measures over subgroups partitioned by additional non-null ``keys``."""

    keys: Sequence[str]
    measures: Mapping[str, WindowMeasure]


# Window measures by column name, or a row-level transformation. Steps can use earlier results.
Step = Mapping[str, WindowMeasure] | SubgroupMeasures | Callable[[DataFrame], DataFrame]


def windowed(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], *steps: Step
) -> DataFrame:
    """Apply ``steps`` as standard Spark windows. Use only for groups of known bounded size."""
    return _apply_steps(rows, keys, order, steps, _apply_windows)


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Step,
    expected_rows: int = 0,
) -> DataFrame:
    """Apply ``steps`` to each group of ``keys``, of any size, in ``order`` ("x" or "x DESC").

    Unskewed groups cost one window shuffle. A skewed group is range-partitioned by ``order`` into
    slices that are scanned separately, then corrected by a window over one summary row per slice.
    ``expected_rows`` sizes the window shuffle when the rows may far outnumber the job's input.
    """
    skewed_groups = find_skewed_groups(rows, keys)
    if skewed_groups is None:
        return windowed(
            repartition_if_large(rows, keys, expected_rows), keys, order, *steps
        )
    keyed_rows = with_group_key(rows, keys)
    unskewed_rows = repartition_if_large(
        keyed_rows.join(skewed_groups, "_group", "left_anti"), keys, expected_rows
    )
    unskewed_result = windowed(unskewed_rows, keys, order, *steps)
    skewed_result = _scan_in_slices(
        materialize(keyed_rows.join(skewed_groups, "_group", "left_semi")), order, steps
    )
    return unskewed_result.unionByName(skewed_result).drop("_group")


def scan_with_state(
    rows: DataFrame,
    state: DataFrame,
    num_buckets: int,
    keys: Sequence[str],
    order: Sequence[str],
    *steps: Step,
    move_state: bool = False,
) -> DataFrame:
    """Run ``scan`` over new rows and a ``state`` of one row per key, bucketed into ``num_buckets``.

    The new rows are repartitioned to match the buckets, so the state is never shuffled.
    With ``move_state``, the state may have any partitioning and is shuffled along with the new rows.
    A column present on only one side is null on the other.
    """

    def scan_copartitioned(new_rows: DataFrame, state_rows: DataFrame) -> DataFrame:
        if move_state:
            combined = new_rows.unionByName(
                state_rows, allowMissingColumns=True
            ).repartition(num_buckets, *keys)
        else:
            combined = new_rows.repartition(num_buckets, *keys).unionByName(
                state_rows, allowMissingColumns=True
            )
        return windowed(combined, keys, order, *steps)

    skewed_groups = find_skewed_groups(rows, keys)
    if skewed_groups is None:
        return scan_copartitioned(rows, state)
    sides = [with_group_key(side, keys) for side in (rows, state)]
    unskewed_result = scan_copartitioned(
        *(side.join(skewed_groups, "_group", "left_anti") for side in sides)
    )
    combined = sides[0].unionByName(sides[1], allowMissingColumns=True)
    skewed_result = _scan_in_slices(
        materialize(combined.join(skewed_groups, "_group", "left_semi")), order, steps
    )
    return unskewed_result.unionByName(skewed_result).drop("_group")


def scan_all(rows: DataFrame, order: Sequence[str], *steps: Step) -> DataFrame:
    """Run ``scan`` with the whole DataFrame as a single group."""
    return _scan_in_slices(with_column_exprs(rows, _group="0"), order, steps).drop(
        "_group"
    )


def _apply_steps(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    steps: Sequence[Step],
    apply_measures: Callable[..., DataFrame],
) -> DataFrame:
    for step in steps:
        if callable(step):
            rows = step(rows)
        elif isinstance(step, SubgroupMeasures):
            rows = apply_measures(rows, [*keys, *step.keys], order, step.measures)
        else:
            rows = apply_measures(rows, keys, order, step)
    return rows


def _apply_windows(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY {', '.join(order)}"
    window_exprs = (
        f"{measure.function.format(measure.value)} OVER ({window_spec} {measure.frame}) AS {name}"
        for name, measure in measures.items()
    )
    return rows.selectExpr("*", *window_exprs)


def _scan_in_slices(
    keyed_rows: DataFrame, order: Sequence[str], steps: Sequence[Step]
) -> DataFrame:
    num_partitions = _SLICES_PER_TASK * default_partition_count(keyed_rows)
    range_partitioned = keyed_rows.repartitionByRange(
        num_partitions, "_group", *map(_sort_column, order)
    )
    sliced = range_partitioned.selectExpr("*", "spark_partition_id() AS _slice")
    return _apply_steps(
        sliced, ["_group"], order, steps, partial(_apply_sliced_windows, num_partitions)
    ).drop("_slice")


def _apply_sliced_windows(
    tasks: int,
    sliced: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    slice_keys = [*keys, "_slice"]
    # Materialize so both passes see the same slices. Rows of one key compress so well that
    # adaptive query execution would coalesce the slices without an explicit partition count.
    repartitioned = materialize(sliced).repartition(tasks, *slice_keys)
    local_results = _apply_windows(
        repartitioned, slice_keys, order, {**measures, "_place": running_sum("1")}
    )
    summary_exprs = {
        f"_summary_{name}": measure.slice_summary for name, measure in measures.items()
    }
    cross_slice_measures = {
        f"_others_{name}": measure._replace(
            value=f"_summary_{name}", frame=measure.summary_frame
        )
        for name, measure in measures.items()
    }
    slice_summaries = aggregate_by(
        local_results, slice_keys, _rows="count(*)", **summary_exprs
    )
    corrections = _apply_windows(
        slice_summaries, keys, ["_slice"], cross_slice_measures
    ).drop(*summary_exprs)
    merge_exprs = {
        name: measure.merge.format(own=name, others=f"_others_{name}")
        for name, measure in measures.items()
    }
    joined = local_results.join(
        corrections.repartition(tasks, *slice_keys).hint("merge"), slice_keys
    )
    return with_column_exprs(joined, **merge_exprs).drop(
        "_place", "_rows", *cross_slice_measures
    )


def _sort_column(term: str) -> Column:
    name = term.removesuffix(" DESC")
    return F.asc(name) if name == term else F.desc(name)


def number_rows(
    rows: DataFrame,
    order: Sequence[str],
    output_column: str = "row_no",
    first: int = 1,
    max_rows: float = inf,
) -> DataFrame:
    """Sort all rows by a total ``order`` and assign consecutive row numbers.

    Only one count per partition is collected; the sorted partitions number their rows in parallel.
    If ``max_rows``, which must come from an exact count, fits in one task, a single task is used.
    """
    if max_rows <= get_group_limit(rows):
        row_number_expr = (
            f"row_number() OVER (PARTITION BY _task ORDER BY {', '.join(order)})"
        )
        single_partition = with_column_exprs(
            rows.repartition(1), _task="spark_partition_id()"
        )
        return with_column_exprs(
            single_partition, **{output_column: f"{row_number_expr} + {first - 1}L"}
        ).drop("_task")
    ordered = checkpoint(rows.orderBy(*map(_sort_column, order)))
    with_ids = ordered.selectExpr("*", "monotonically_increasing_id() AS _id")
    partition_id_expr = f"int(shiftright(_id, {_ROW_POSITION_BITS}))"
    partition_sizes = dict(
        with_ids.selectExpr(f"{partition_id_expr} AS part")
        .groupBy("part")
        .count()
        .collect()
    )
    preceding_sizes = (
        partition_sizes.get(partition_id, 0)
        for partition_id in range(max(partition_sizes, default=0))
    )
    offsets = ", ".join(
        f"{offset}L" for offset in accumulate(preceding_sizes, initial=first)
    )
    row_number_expr = (
        f"array({offsets})[{partition_id_expr}] + (_id & {2**_ROW_POSITION_BITS - 1})"
    )
    return with_column_exprs(with_ids, **{output_column: row_number_expr}).drop("_id")
