"""Generate pairs of rows with equal keys, using tiles of bounded size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skuloom.functions.sql import with_column_exprs, fan_out, aggregate_by
from skuloom.operators.sequences import group_sum, latest, lag, running_sum, scan
from skuloom.operators.skew import (
    broadcast_if_small,
    default_partition_count,
    partition_count_for_rows,
    with_group_key,
)
from skuloom.scratch import materialize_with_metrics


def build_tiles(
    rows: DataFrame, keys: Sequence[str], size: int, seats: int = 0
) -> DataFrame:
    """Split each group into tiles that cover every query-candidate pair exactly once.

    Each input row has an ``asking`` (query) struct, an ``offered`` (candidate) struct or both. Each
    output row has the keys and the arrays ``asking`` and ``offered``, of at most ``size`` entries.
    Rows are tiled in sort order, and a group with an empty side produces no tiles. ``seats``, the
    total from ``count_tile_entries``, sets the partition count so that each task stays small.
    """
    side_indicators = {
        "asking": "int(asking IS NOT NULL)",
        "offered": "int(offered IS NOT NULL)",
    }
    measures = {
        f"_{side}_place": running_sum(indicator)
        for side, indicator in side_indicators.items()
    }
    measures |= {
        f"_{side}_rows": group_sum(indicator)
        for side, indicator in side_indicators.items()
    }
    numbered = scan(rows, keys, list(side_indicators), measures).filter(
        "_asking_rows > 0 AND _offered_rows > 0"
    )
    # Assign each row to one block on its side and replicate it for every block on the other side.
    side_exprs = [
        (
            "asking IS NOT NULL",
            "true",
            f"(_asking_place - 1) DIV {size}",
            "_offered_rows",
        ),
        (
            "offered IS NOT NULL",
            "false",
            f"(_offered_place - 1) DIV {size}",
            "_asking_rows",
        ),
    ]
    replicated = fan_out(
        numbered, ["_asks", "_own", "_opposite_rows"], side_exprs
    ).selectExpr(
        "*", f"explode(sequence(0L, (_opposite_rows - 1) DIV {size})) AS _visited"
    )
    tile_entries = replicated.selectExpr(
        *keys,
        "IF(_asks, array(_own, _visited), array(_visited, _own)) AS _tile",
        "IF(_asks, asking, NULL) AS asking",
        "IF(_asks, NULL, offered) AS offered",
    )
    return _aggregate_tiles(tile_entries, keys, seats)


def count_tile_entries(rows: DataFrame, keys: Sequence[str], size: int) -> int:
    """Count the entries ``build_tiles`` would produce. The count is quadratic in group size."""
    side_counts = aggregate_by(
        rows, keys, _asking="count(asking)", _offered="count(offered)"
    )
    entry_count_expr = (
        f"_asking * ceil(_offered / {size}) + _offered * ceil(_asking / {size})"
    )
    return side_counts.selectExpr(f"sum({entry_count_expr})").first()[0] or 0


def build_self_join_tiles(rows: DataFrame, keys: Sequence[str], size: int) -> DataFrame:
    """Like ``build_tiles`` for a self-join: cover each unordered pair of ``entry`` structs once.

    A tile with an empty ``offered`` array represents the pairs among its ``asking`` entries.
    """
    numbered = scan(
        rows, keys, ["entry"], {"_seat": running_sum("1"), "_seats": group_sum("1")}
    )
    replicated = numbered.filter("_seats > 1").selectExpr(
        "*",
        f"(_seat - 1) DIV {size} AS _own",
        f"explode(sequence(0L, (_seats - 1) DIV {size})) AS _visited",
    )
    tile_entries = replicated.selectExpr(
        *keys,
        "sort_array(array(_own, _visited)) AS _tile",
        "IF(_own <= _visited, entry, NULL) AS asking",
        "IF(_own <= _visited, NULL, entry) AS offered",
    )
    return _aggregate_tiles(tile_entries, keys)


def _aggregate_tiles(
    tile_entries: DataFrame, keys: Sequence[str], seats: int = 0
) -> DataFrame:
    tile_keys = [*keys, "_tile"]
    collect_exprs = {side: f"collect_list({side})" for side in ("asking", "offered")}
    repartitioned = tile_entries.repartition(
        partition_count_for_rows(tile_entries, seats), *tile_keys
    )
    return aggregate_by(repartitioned, tile_keys, **collect_exprs).drop("_tile")


def build_salted_tiles(
    rows: DataFrame, member_id: str, sample: DataFrame, sample_block_size: float
) -> DataFrame:
    """Like ``build_tiles`` for many, mostly tiny groups, with one shuffle and no windows or arrays.

    Each row has its group's hash as ``bucket``, a ``member_id`` unique within that bucket, and the
    flags ``asks`` (query) and ``offers`` (candidate). The output replaces ``bucket`` with ``tile``,
    and each tile's rows are contiguous. A side with more than ``sample_block_size`` rows in
    ``sample`` is salted into blocks of that size. The sample only affects load balancing: every
    pair is still covered exactly once.
    """
    block_count_expr = (
        f"greatest(ceil(count_if({{}}) / {sample_block_size}D), 1)".format
    )
    grid_sizes = aggregate_by(
        sample,
        ["bucket"],
        _down=block_count_expr("asks"),
        _across=block_count_expr("offers"),
    )
    skewed_buckets, counts = materialize_with_metrics(
        grid_sizes.filter("_down * _across > 1")
    )
    if counts["rows"]:
        with_grid_sizes = rows.join(
            broadcast_if_small(skewed_buckets, counts["rows"]), "bucket", "left"
        )
        rows = _assign_grid_cells(with_grid_sizes, f"xxhash64({member_id})").select(
            *rows.columns
        )
    tile_entries = rows.withColumnRenamed("bucket", "tile")
    return tile_entries.repartition(
        default_partition_count(rows), "tile"
    ).sortWithinPartitions("tile")


def _assign_grid_cells(rows: DataFrame, salt: str) -> DataFrame:
    """In salted buckets, replicate each query along a grid row and each candidate along a column."""
    # Indices from 0 up are queries; negative ones are candidates. Unsalted rows get one null index.
    replica_indices = "sequence(IF(offers, -_down, 0), IF(asks, _across - 1, -1), 1)"
    query_cell = f"xxhash64(bucket, pmod({salt}, _down), _visit)"
    candidate_cell = f"xxhash64(bucket, _down + _visit, pmod({salt}, _across))"
    return with_column_exprs(
        rows.filter("asks OR offers").selectExpr(
            "*", f"explode_outer({replica_indices}) AS _visit"
        ),
        bucket=f"IF(_visit IS NULL, bucket, IF(_visit >= 0, {query_cell}, {candidate_cell}))",
        asks="coalesce(_visit >= 0, asks)",
        offers="coalesce(_visit < 0, offers)",
    )


def cross_owner_pairs(
    rows: DataFrame, keys: Sequence[str], owner: str, block_rows: int = 256
) -> DataFrame:
    """Self-join rows with equal keys and different owners, for outputs that need every pair.

    Returns the keys and the other columns as structs ``a`` and ``b``, the smaller owner in ``a``.
    Each group is sorted by owner and split into blocks, and a row joins only blocks that contain
    smaller owners. This spreads a large group over many tasks and never emits same-owner pairs.
    """
    value_columns = [column for column in rows.columns if column not in (*keys, owner)]
    member_expr = f"struct({', '.join([owner, *value_columns])}) AS member"
    numbered = scan(
        with_group_key(rows, keys).selectExpr("_group AS shared", member_expr),
        ["shared"],
        ["member"],
        {"place": running_sum("1"), "owner_before": lag(f"member.{owner}")},
        {"partners": latest(f"IF(owner_before <=> member.{owner}, NULL, place - 1)")},
    )
    join_keys = ["shared", "block"]
    blocks = numbered.selectExpr(
        "shared", f"(place - 1) DIV {block_rows} AS block", "member AS a"
    )
    replicated = numbered.filter("partners > 0").selectExpr(
        "shared",
        f"explode(sequence(0L, (partners - 1) DIV {block_rows})) AS block",
        "member AS b",
    )
    num_partitions = default_partition_count(rows)
    partitioned_blocks = blocks.repartition(num_partitions, *join_keys).hint("merge")
    pairs = replicated.repartition(num_partitions, *join_keys).join(
        partitioned_blocks, join_keys
    )
    return pairs.filter(f"a.{owner} < b.{owner}").select("shared.*", "a", "b")
