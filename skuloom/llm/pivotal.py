"""Pivotal dependent rounding (Deville and Tillé 1998) of weighted units, in a reduction tree.

Each unit has a ``mass`` between zero and its ``weight``, which is rounded to zero (rejected) or to
the weight (selected). Each pivotal step randomly transfers mass between two undecided units so that
one of them is decided. A step preserves their total mass and each unit's expected mass, so a
group's entire mass ends up in selected units, apart from one undecided residual unit.
"""

from __future__ import annotations

from functools import reduce

import pyarrow as pa
from pyspark.sql import DataFrame

from skuloom.functions.sql import with_column_exprs
from skuloom.scratch import materialize

UNITS_PER_NODE = 256

_DRAW_BITS = 53


def pivotal_sample(
    units: DataFrame, max_pool_size: int, fan_in: int = UNITS_PER_NODE
) -> DataFrame:
    """Return the ``(pool, unit)`` keys of the units selected by pivotal sampling.

    ``units`` has the columns ``pool`` (the group within which mass is transferred), ``pool_units``
    (its size, at most ``max_pool_size``), ``unit`` (a hash unique within the pool), ``weight`` and
    ``mass``. Units are hash-partitioned into leaves of about ``fan_in`` units. Each tree node
    decides all but one of its units and passes that residual to its parent. The residual at the
    root is rounded to zero or its weight, whichever is nearer, so a pool's selected weight differs
    from its total mass by at most half a unit's weight.

    Random draws are derived from the hashes, so they are unaffected by partitioning or task retries.
    """
    if fan_in < 2:
        raise ValueError("a node must hold two units at least")
    leaf_expr = f"pmod(unit, (pool_units - 1) DIV {fan_in} + 1) AS node"
    residuals = units.selectExpr(
        "pool", leaf_expr, "unit", "weight", "double(mass) AS mass"
    )
    schema = with_column_exprs(
        residuals, settled="CAST(NULL AS BOOLEAN)"
    ).schema.toNullable()
    selected_dfs, level = [], 0
    while fan_in**level < max_pool_size:
        draw = f"shiftrightunsigned(xxhash64(unit, {level}), {64 - _DRAW_BITS}) / {2**_DRAW_BITS}D"
        nodes = with_column_exprs(residuals, draw=draw).groupBy("pool", "node")
        reduced_df = materialize(nodes.applyInArrow(_reduce_node, schema))
        selected_dfs.append(
            reduced_df.filter("settled AND mass > 0").select("pool", "unit")
        )
        undecided_df = reduced_df.filter("NOT settled").drop("settled")
        residuals = with_column_exprs(undecided_df, node=f"node DIV {fan_in}")
        level += 1
    selected_roots = residuals.filter("2 * mass >= weight").select("pool", "unit")
    return reduce(DataFrame.union, selected_dfs, selected_roots)


def run_pivotal_steps(
    weights: list[int], masses: list[float], draws: list[float]
) -> int:
    """Run sequential pivotal steps on ``masses`` in place and return the residual unit's index."""
    residual = 0
    for i in range(1, len(weights)):
        total = masses[residual] + masses[i]
        min_mass = max(0.0, total - weights[i])
        max_mass = min(weights[residual], total)
        residual_gains = draws[i] * (max_mass - min_mass) < masses[residual] - min_mass
        recipient, donor = (residual, i) if residual_gains else (i, residual)
        masses[recipient] = float(min(weights[recipient], total))
        masses[donor] = total - masses[recipient]
        residual = recipient if total < weights[recipient] else donor
    return residual


def _reduce_node(node: pa.Table) -> pa.Table:
    """Run the pivotal steps for one tree node and flag the decided units.

    Units are processed by descending weight: large weights are best rounded against each other,
    and this leaves a low-weight residual.
    """
    node = node.sort_by([("weight", "descending"), ("unit", "ascending")])
    masses = node["mass"].to_pylist()
    residual = run_pivotal_steps(
        node["weight"].to_pylist(), masses, node["draw"].to_pylist()
    )
    is_decided = [i != residual for i in range(len(masses))]
    base_table = node.drop_columns(["mass", "draw"])
    return base_table.append_column("mass", [masses]).append_column(
        "settled", [is_decided]
    )
