"""Tests for atomic commits, upserts and scratch storage."""

from concurrent.futures import ThreadPoolExecutor
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import AnalysisException

from skuloom import Store
from skuloom.files import HadoopFileSystem
from skuloom.scratch import run_concurrently, materialize, scratch_scope, shared_folder
from skuloom.segments import MAX_LOOKUP_KEYS, Table, collect_lookup_keys
from skuloom.store import (
    BUCKETS_SETTING,
    MAX_APPENDED_SEGMENTS,
    MAX_OVERLAID_SEGMENTS,
    ROWS_PER_BUCKET,
    ConcurrentWriteError,
    Transaction,
)
from tests.support import collect_scan_metrics, collect_sorted_tuples

LOG_TABLE = Table("log", ("id BIGINT",))
LATEST_TABLE = Table("latest", ("id BIGINT", "value INT"), key=("id",))


def test_reopened_store_reads_committed_data(spark, store):
    for i in range(5):
        with store.transaction() as txn:
            txn.append(LOG_TABLE, spark.range(i, i + 1))
            txn.set_mark("last", i)
        reopened = Store(spark, store.location)
        assert (reopened.version, reopened.mark("last")) == (i + 1, i)
    assert collect_sorted_tuples(reopened.read(LOG_TABLE), "id") == [
        (i,) for i in range(5)
    ]


def test_failed_write_commits_no_tables(spark, store):
    with pytest.raises(Exception, match="made-up failure"), store.transaction() as txn:
        txn.append(LOG_TABLE, spark.range(3))
        txn.write(LOG_TABLE)
        txn.upsert(
            LATEST_TABLE,
            spark.range(3).selectExpr("int(raise_error('made-up failure')) AS value"),
        )
    assert list(Path(store.location, "log").iterdir())
    assert Store(spark, store.location).read(LOG_TABLE).isEmpty()


def test_concurrent_transactions_on_shared_store_are_serialized(spark, store):
    def append():
        with store.transaction() as txn:
            txn.append(LOG_TABLE, spark.range(1))

    run_concurrently(spark, append, append, append)
    assert Store(spark, store.location).read(LOG_TABLE).count() == 3


def test_conform_rejects_missing_required_column(spark):
    with pytest.raises(AnalysisException, match="value"):
        LATEST_TABLE.conform(spark.range(1))


@pytest.mark.parametrize("reopened", [True, False])
def test_stale_transaction_raises_concurrent_write_error(spark, store, reopened):
    stale_txn = Transaction(Store(spark, store.location) if reopened else store)
    stale_txn.append(LOG_TABLE, spark.range(9))
    with store.transaction() as txn:
        txn.append(LOG_TABLE, spark.range(1))
    with pytest.raises(ConcurrentWriteError):
        stale_txn.publish()
    assert Store(spark, store.location).read(LOG_TABLE).count() == 1


@pytest.mark.parametrize(("first_rows", "segments_left"), [(3, 2), (20_000, 3)])
def test_upserts_keep_latest_row_per_key_without_rewriting_large_base_segment(
    spark, store, first_rows, segments_left
):
    expected = {}
    for value in range(MAX_OVERLAID_SEGMENTS + 2):
        end = value + 3 if value else first_rows
        with store.transaction() as txn:
            txn.upsert(
                LATEST_TABLE,
                spark.range(value, end, 1, 1).selectExpr("id", f"{value} value"),
            )
        expected |= dict.fromkeys(range(value, end), value)
    assert len(store.segments(LATEST_TABLE)) == segments_left
    assert sorted(collect_sorted_tuples(store.read(LATEST_TABLE), "*")) == sorted(
        expected.items()
    )
    store.compact(LATEST_TABLE)
    assert len(store.segments(LATEST_TABLE)) == 1
    assert sorted(collect_sorted_tuples(store.read(LATEST_TABLE), "*")) == sorted(
        expected.items()
    )


def test_appended_segments_are_compacted_automatically(spark, store):
    for i in range(MAX_APPENDED_SEGMENTS + 2):
        with store.transaction() as txn:
            txn.append(LOG_TABLE, spark.range(i, i + 1, 1, 1))
    assert len(store.segments(LOG_TABLE)) == 2
    assert sorted(row.id for row in store.read(LOG_TABLE).collect()) == list(
        range(i + 1)
    )


def test_small_key_lookup_prunes_buckets(spark, store):
    table = replace(LATEST_TABLE, cluster_by=("id",), bucketed=True, shards=2)
    for value, end in enumerate((1000, 100)):
        with store.transaction() as txn:
            txn.upsert(table, spark.range(end).selectExpr("id", f"{value} AS value"))
    reopened = Store(spark, store.location)
    assert collect_sorted_tuples(
        reopened.read_near(table, spark.range(99, 101)), "*"
    ) == [(100, 0), (99, 1)]
    assert (
        collect_scan_metrics(
            reopened.read_log(table, collect_lookup_keys(spark.range(7, 8), ["id"]))
        )["numFiles"]
        == 2
    )
    assert reopened.read_near(table, spark.range(0)).count() == 0
    assert reopened.read_near(table, spark.range(MAX_LOOKUP_KEYS + 1)).count() == 1000


@pytest.mark.side_by_side
def test_bucket_count_increases_with_data_volume_or_config(spark, store):
    table = replace(LATEST_TABLE, cluster_by=("id",), bucketed=True)
    configured_session = spark.newSession()
    configured_session.conf.set(BUCKETS_SETTING, "11")
    steps = (
        (spark, 0, [8]),
        (configured_session, 0, [11]),
        (spark, 0, [11, 11]),
        (spark, 20, [22]),
    )
    for value, (session, incoming_buckets, expected_buckets) in enumerate(steps):
        store = Store(session, store.location)
        assert store.make_room(table, incoming_buckets * ROWS_PER_BUCKET) == (
            value % 2 == 0
        )
        with store.transaction() as txn:
            txn.upsert(
                table, session.range(40 - 10 * value).selectExpr("id", f"{value} value")
            )
        assert [
            segment.buckets for segment in store.segments(table)
        ] == expected_buckets
    assert collect_sorted_tuples(store.read(table), "value + id DIV 10") == [(3,)] * 40


@pytest.mark.side_by_side
def test_compaction_drops_net_zero_and_obsolete_rows(spark, store):
    table = Table("balances", ("id BIGINT", "change INT"), netted_by="change")
    for i in range(MAX_APPENDED_SEGMENTS + 1):
        deltas_df = spark.sql(
            f"VALUES ({i}, -1), ({i + 1}, 1) AS t(id, change)"
        ).coalesce(1)
        with store.transaction() as txn:
            txn.append(table, deltas_df, still_needed=lambda df: df.filter("id > 0"))
    assert (
        collect_sorted_tuples(store.read_log(table), "*") == [(i + 1, 1)]
        and store.size(table) == 1
    )


def test_only_one_concurrent_writer_claims_file(spark, tmp_path):
    fs = HadoopFileSystem(spark, str(tmp_path))
    path = tmp_path / "1.json"
    # Simulate a race in which every writer checks for the file before any of them creates it.
    fs.exists = lambda _: False
    with ThreadPoolExecutor(8) as pool:
        claimed = list(
            pool.map(lambda writer_id: fs.claim(str(path), str(writer_id)), range(8))
        )
    assert sum(claimed) == 1 and path.read_text() == str(claimed.index(True))


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        path = Path(materialize(spark.range(3)).inputFiles()[0].removeprefix("file://"))
        assert path.exists() and path.is_relative_to(
            spark.conf.get("spark.checkpoint.dir")
        )
    assert not path.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        shared_folder(SimpleNamespace(conf={}, sparkContext=context))
