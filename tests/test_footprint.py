"""Tests for shuffle volume, output size, and the amount of data held per task or worker."""

import json
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from skuloom.functions.workers import make_arrow_udf
from skuloom.layout import RUNS
from skuloom.matching import decisions
from skuloom.matching.offers import LISTING_COLUMNS
from skuloom.operators.changes import RUN_TYPE
from skuloom.operators.pairing import count_tile_entries, build_tiles
from skuloom.operators.sequences import running_sum, scan
from skuloom.plans import deliveries
from skuloom.plans.ingest import ingest
from skuloom.scratch import materialize
from skuloom.segments import Table
from tests.support import (
    day,
    frame,
    item,
    landed,
    make_landed_batch,
    get_executed_plan,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.side_by_side

LISTING_SCHEMA = ", ".join(f"{name} STRING" for name in LISTING_COLUMNS)


def test_building_packets_shuffles_payloads_once(spark, store):
    same_sku_batch = make_landed_batch(
        "twins", "ferro", day(0), {0: [item("b"), item("a")]}
    )
    pages = {
        0: [item("z"), item("y", sku="Q", name="Tap")],
        1: [item("z", sku="R", name="Saw")],
    }
    ingest(
        store,
        *landed(
            spark, same_sku_batch, make_landed_batch("doubtful", "luma", day(1), pages)
        ),
    )
    packet_items_df = deliveries._build_packet_items(store, store.read(RUNS))
    assert get_executed_plan(packet_items_df).count("Exchange") == 1
    deliveries.enqueue_commit_packets(store)
    outbox_items = [
        (packet_item["external_id"], packet_item["ambiguous"])
        for _, body in collect_sorted_tuples(
            store.read(deliveries.OUTBOX), "packet_id", "body"
        )
        for packet_item in json.loads(body)["items"]
    ]
    assert outbox_items == [
        ("b", False),
        ("a", False),
        ("z", True),
        ("y", False),
        ("z", False),
    ]
    footers = [
        pq.read_metadata(path) for path in Path(store.location).rglob("part-*.parquet")
    ]
    assert {
        footer.row_group(0).column(0).compression
        for footer in footers
        if footer.num_rows
    } == {"ZSTD"}


def test_probes_join_summaries_by_block(spark, catalog):
    probes_df = decisions._assign_probe_ids(
        frame(spark, LISTING_SCHEMA, catalog).coalesce(1)
    )
    probe_ids = collect_sorted_tuples(probes_df, "probe.high", "probe.low")
    assert (
        len(set(probe_ids))
        == len(catalog)
        > 20 * len({block for block, _ in probe_ids})
    )
    summaries_df = probes_df.filter("int(external_id) % 3 = 0").selectExpr(
        "probe", "external_id AS echo"
    )
    joined_df = decisions._join_probe_summaries(
        probes_df, decisions._repartition_by_block(summaries_df).drop("probe")
    )
    assert get_executed_plan(joined_df).count("Exchange") == 2
    expected = [
        (number, None if number % 3 else str(number)) for number in range(len(catalog))
    ]
    assert (
        sorted(collect_sorted_tuples(joined_df, "int(external_id)", "echo")) == expected
    )


def test_only_large_or_multi_key_ties_are_tiled(spark):
    key_expr = "named_struct('high', 0L, 'low', {})".format
    null_run = f"CAST(NULL AS {RUN_TYPE})"
    keyed_offers_df = spark.range(7).selectExpr(
        f"{key_expr('least(id DIV 2, 2)')} AS match_key",
        "IF(id = 0, 'own', 'other') AS supplier",
        "string(id) AS external_id",
        f"{null_run} AS valid_from",
        f"{null_run} AS valid_to",
    )
    ties_df = spark.range(1).selectExpr(
        "stack(3, array(0L), array(2L), array(0L, 1L)) AS lows"
    )
    tied_keys_expr = f"transform(lows, low -> {key_expr('low')}) AS tied_keys"
    decisions_df = materialize(
        ties_df.selectExpr("'own' AS supplier", f"{null_run} AS run", tied_keys_expr)
    )
    candidates_df = decisions.with_candidates(
        decisions_df, keyed_offers_df, tile_rows=2
    )
    assert sorted(
        collect_sorted_tuples(candidates_df, "candidates", "leader.external_id")
    ) == [
        (["1"], "1"),
        (["1", "2", "3"], "1"),
        (["4", "5", "6"], "4"),
    ]
    plan = candidates_df._jdf.queryExecution().analyzed()
    assert plan.nodeName() == "Union"
    assert ["Window" in plan.children().apply(i).toString() for i in (0, 1)] == [
        False,
        True,
    ]


def test_price_change_does_not_create_new_offer(spark, store):
    items_per_batch = [[item("x", price=price)] for price in "123"]
    items_per_batch += [
        [item("x", sku="NEW")],
        [],
        [item("x", sku="NEW")],
        [item("x", sku="NEW", stock="1")],
    ]
    batches = [
        make_landed_batch(str(i), "a", day(i), {0: items})
        for i, items in enumerate(items_per_batch)
    ]
    validity_intervals = []

    def spy_matcher(probes, offers, changes):
        validity_intervals.extend(
            collect_sorted_tuples(
                offers.rows, "sku", "valid_from.batch_id", "valid_to.batch_id"
            )
        )
        return decisions.decide_on_keys(probes, offers, changes)

    ingest(store, *landed(spark, *batches), matcher=spy_matcher)
    assert validity_intervals == [
        ("HB8", "0", "3"),
        ("NEW", "3", "4"),
        ("NEW", "5", None),
    ]


def test_tile_and_scan_partitions_scale_with_expected_size(spark):
    df = spark.range(30).selectExpr(
        "id % 2 AS key",
        "struct(id) AS asking",
        "IF(id < 10, struct(id), NULL) AS offered",
    )
    tiles_df = build_tiles(df, ["key"], 4, seats=10_000_000)
    entry_count = sum(
        len(probes) + len(offers) for _, probes, offers in tiles_df.collect()
    )
    assert entry_count == count_tile_entries(df, ["key"], 4) == 100
    ranked_df = scan(
        df, ["key"], ["asking"], {"place": running_sum("1")}, expected_rows=10_000_000
    )
    assert sorted(collect_sorted_tuples(ranked_df, "asking.id", "place")) == [
        (i, i // 2 + 1) for i in range(30)
    ]
    assert tiles_df.rdd.getNumPartitions() == ranked_df.rdd.getNumPartitions() == 20


def test_arrow_batch_size_is_bounded_for_large_pages(spark):
    pages_df = spark.range(0, 400, 1, 1).selectExpr(
        "id", "repeat('x', 50000 + nullif(id, 7)) AS body"
    )
    batch_bytes_udf = F.arrow_udf(
        lambda bodies: pa.array([bodies.nbytes] * len(bodies)), LongType()
    )
    length_udf = make_arrow_udf(len, LongType())
    rows = pages_df.select("id", length_udf("body"), batch_bytes_udf("body")).collect()
    assert [row[:2] for row in rows] == [
        (i, None if i == 7 else 50000 + i) for i in range(400)
    ]
    assert max(row[2] for row in rows) < 3 * 2**20


def test_payloads_are_written_without_dictionary_encoding(spark, store):
    table = Table("texts", ("supplier STRING", "payload STRING"))
    df = spark.range(0, 1000, 1, 1).selectExpr(
        "'a' AS supplier", "string(id % 3) AS payload"
    )
    with store.transaction() as txn:
        txn.append(table, df)
    for written_df in (store.read(table), materialize(df)):
        row_group = pq.read_metadata(
            written_df.inputFiles()[0].removeprefix("file:")
        ).row_group(0)
        assert [row_group.column(i).has_dictionary_page for i in (0, 1)] == [
            True,
            False,
        ]
