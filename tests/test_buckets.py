"""Test that the store's bucket count scales with row count to keep commit tasks small."""

from pathlib import Path

import pytest

from skuloom.layout import DELTAS, PRODUCTS, SNAPSHOTS
from skuloom.operators import gate
from skuloom.plans.ingest import ingest
from tests.support import (
    day,
    item,
    landed,
    make_landed_batch,
    get_executed_plan,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.side_by_side


def test_large_initial_load_keeps_rows_per_bucket_bounded(store):
    for row_count in (1_300_000, 5_000_000, 40_000_000):
        store.make_room(PRODUCTS, row_count)
        assert 50_000 <= row_count / store.buckets <= 100_000


def test_commit_rebuckets_products_when_bucket_count_grows(spark, store):
    items = [item(str(item_id)) for item_id in range(90)]
    ingest(
        store,
        *landed(spark, make_landed_batch("1", "a", day(0), {0: items[:80]})),
        matcher=None,
    )
    assert not store.make_room(PRODUCTS, 1_000_000)
    ingest(
        store,
        *landed(spark, make_landed_batch("2", "a", day(1), {0: items[30:]})),
        matcher=None,
    )
    kind_counts_df = (
        store.read(DELTAS).filter("run.batch_id = '2'").groupBy("kind").count()
    )
    assert dict(kind_counts_df.collect()) == {
        "unchanged": 50,
        "missing": 30,
        "created": 10,
    }
    states = collect_sorted_tuples(store.read(PRODUCTS), "int(external_id)", "missing")
    assert sorted(states) == [(item_id, item_id < 30) for item_id in range(90)]
    segment_dir = Path(store.location, store.segments(SNAPSHOTS)[-1].path)
    assert len(list(segment_dir.glob("*.parquet"))) <= store.buckets == 16


def test_validation_partition_count_scales_with_row_count(spark):
    rows_df, _ = landed(spark, make_landed_batch("1", "a", day(0), {0: [item("x")]}))
    assert ", 400), REPARTITION_BY_NUM" in get_executed_plan(
        gate.check_landed_rows(rows_df, 40_000_000)
    )
