"""Tests for the shared operators against brute-force results, with a focus on skewed keys."""

import random
from collections import Counter
from itertools import combinations, pairwise, product

import pytest

from skuloom.functions.sql import aggregate_by
from skuloom.operators import sequences
from skuloom.operators.chains import traverse_pages
from skuloom.operators.components import find_connected_components
from skuloom.operators.pairing import (
    cross_owner_pairs,
    build_self_join_tiles,
    build_tiles,
)
from skuloom.operators.skew import find_skewed_groups, join_lookup
from tests.support import (
    assert_same_rows,
    frame,
    get_executed_plan,
    collect_rows,
    collect_sorted_tuples,
)


@pytest.fixture(params=["spark", "strained"])
def either_session(request):
    return request.getfixturevalue(request.param)


def create_skewed_df(session, num_rows=300):
    """Create a DataFrame split into thirds: one hot key, null keys and small groups."""
    key_expr = "CASE id % 3 WHEN 0 THEN -1 WHEN 1 THEN id DIV 9 END AS key"
    return session.range(num_rows).selectExpr(
        "id", key_expr, "IF(id % 97 < 9, hash(id), NULL) AS value"
    )


def test_only_oversized_groups_are_flagged_as_skewed(spark, strained):
    assert collect_sorted_tuples(
        find_skewed_groups(create_skewed_df(strained), ["key"]), "_group.key"
    ) == [(-1,), (None,)]
    assert find_skewed_groups(create_skewed_df(strained), ["id"]) is None
    assert find_skewed_groups(create_skewed_df(spark), ["key"]) is None


def test_skewed_group_is_detected_regardless_of_byte_size(spark, tmp_path):
    spark.range(5_000_000).selectExpr("7 AS key").write.parquet(str(tmp_path / "rows"))
    exploded_df = spark.range(2000).selectExpr("explode(array_repeat(7, 1000)) AS key")
    for df in (spark.read.parquet(str(tmp_path / "rows")), exploded_df):
        assert collect_sorted_tuples(find_skewed_groups(df, ["key"]), "_group.key") == [
            (7,)
        ]


@pytest.mark.parametrize("order", ["id", "id DESC"])
def test_sliced_scan_matches_window_functions(strained, order):
    steps = (
        {
            "before": sequences.lag("value"),
            "after": sequences.lead("value"),
            "filled": sequences.latest("value"),
            "place": sequences.running_sum("1"),
            "parity": sequences.running_xor("id"),
        },
        lambda df: df.filter("place % 5 <> 0").selectExpr("*", "id % 2 AS side"),
        sequences.SubgroupMeasures(
            ["side"], {"on_side": sequences.running_sum("place")}
        ),
        {"kept": sequences.group_sum("place"), "earlier": sequences.lag("place")},
    )
    skewed_df = create_skewed_df(strained)
    assert_same_rows(
        collect_rows(sequences.scan(skewed_df, ["key"], [order], *steps)),
        collect_rows(sequences.windowed(skewed_df, ["key"], [order], *steps)),
    )


def test_skewed_group_is_split_across_partitions(strained):
    scanned_df = sequences.scan(
        create_skewed_df(strained), ["key"], ["id"], {"n": sequences.running_sum("1")}
    )
    partition_sizes = Counter(
        collect_sorted_tuples(scanned_df.filter("key = -1"), "spark_partition_id()")
    )
    assert max(partition_sizes.values()) < partition_sizes.total() / 2


def test_row_numbers_are_consecutive_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    numbered_df = sequences.number_rows(
        session.range(5000).repartition(7), ["id DESC"], first=10
    )
    assert len(set(collect_sorted_tuples(numbered_df, "spark_partition_id()"))) > 1
    assert collect_rows(numbered_df) == [
        {"id": 4999 - i, "row_no": 10 + i} for i in range(5000)
    ]


def test_join_lookup_allows_aqe_skew_join(spark):
    session = spark.newSession()
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "20k")
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    df = session.range(0, 100_000, numPartitions=8).selectExpr(
        "id", "IF(id % 99 = 0, id, 0) AS key"
    )
    joined_df = join_lookup(df, aggregate_by(df, ["key"], members="count(*)"), ["key"])
    assert joined_df.toArrow().num_rows == 100_000
    assert "skew=true" in get_executed_plan(joined_df)


def test_tiles_are_bounded_and_cover_each_pair_once(either_session):
    df = create_skewed_df(either_session, 90).selectExpr(
        "key",
        "IF(id % 2 = 0, struct(id), NULL) AS asking",
        "IF(id % 4 > 0, struct(id), NULL) AS offered",
    )
    tiles = build_tiles(df, ["key"], size=4).collect()
    rows = df.collect()
    assert max(len(tile[side]) for tile in tiles for side in ("asking", "offered")) == 4
    assert_same_rows(
        [
            list(pair)
            for tile in tiles
            for pair in product(tile["asking"], tile["offered"])
        ],
        [
            [a["asking"], b["offered"]]
            for a, b in product(rows, rows)
            if a["key"] == b["key"] and a["asking"] and b["offered"]
        ],
    )


def test_self_join_tiles_cover_each_unordered_pair_once(either_session):
    df = create_skewed_df(either_session, 90).selectExpr("key", "struct(id) AS entry")
    actual = [
        sorted(pair)
        for _, left, right in build_self_join_tiles(df, ["key"], size=4).collect()
        for pair in (product(left, right) if right else combinations(left, 2))
    ]
    all_pairs = combinations(df.collect(), 2)
    assert_same_rows(
        actual, [[a.entry, b.entry] for a, b in all_pairs if a.key == b.key]
    )


def test_cross_owner_pairs_equal_brute_force(either_session):
    df = create_skewed_df(either_session, 120).selectExpr(
        "key", "id", "greatest(id % 7, 3) AS owner"
    )
    sorted_rows = sorted(collect_rows(df), key=lambda row: row["owner"])
    expected = [
        (a["key"], a["id"], b["id"])
        for a, b in combinations(sorted_rows, 2)
        if a["key"] == b["key"] and a["owner"] != b["owner"]
    ]
    pairs_df = cross_owner_pairs(df, ["key"], "owner", block_rows=3)
    assert collect_sorted_tuples(pairs_df, "key", "a.id", "b.id") == sorted(
        expected, key=repr
    )


def test_connected_components_of_path_and_star_graphs(either_session):
    nodes = random.Random(0).sample(range(100), 100)
    components = nodes[:40], nodes[40:42], nodes[42:]
    edges = [
        *pairwise(components[0]),
        components[1],
        components[1][::-1],
        *product(components[2][:1], components[2]),
    ]
    rows = [{"node": {"id": a}, "root": {"id": b}} for a, b in edges]
    roots_df = find_connected_components(
        frame(either_session, "node STRUCT<id: INT>, root STRUCT<id: INT>", rows)
    )
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert collect_sorted_tuples(roots_df, "node.id", "root.id") == sorted(
        expected, key=repr
    )


def test_page_traversal_follows_long_chains_and_stops_at_cycles(either_session):
    tokens = random.Random(0).sample(range(-500, 500), 140)
    paths = {1: tokens, 2: tokens[:64], 3: tokens[:1], 4: tokens[:1]}
    links = [
        (request, *link) for request, path in paths.items() for link in pairwise(path)
    ]
    links += [
        (2, tokens[63], tokens[20]),
        (3, tokens[0], tokens[0]),
        (1, 999, tokens[5]),
    ]
    start_rows = [{"request_id": request, "start_page": tokens[0]} for request in paths]
    link_rows = [
        dict(zip(("request_id", "page", "next_page"), link, strict=True))
        for link in links
    ]
    visited_df = traverse_pages(
        frame(either_session, "request_id BIGINT, start_page BIGINT", start_rows),
        frame(
            either_session,
            "request_id BIGINT, page BIGINT, next_page BIGINT",
            link_rows,
        ),
    )
    expected = [
        (request, step, page, step == len(path))
        for request, path in paths.items()
        for step, page in enumerate(path, 1)
    ]
    assert collect_sorted_tuples(visited_df, "*") == sorted(expected, key=repr)
