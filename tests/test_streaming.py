"""Streaming tests for crash recovery, duplicate deliveries and micro-batch boundaries."""

import random
from collections import Counter
from functools import partial

import pytest
from pyspark.errors import StreamingQueryException

from skuloom import Store
from skuloom.layout import DELTAS, PRODUCTS
from skuloom.segments import Table
from skuloom.streaming import absences, commits, counters, crawls, pages
from skuloom.streaming.repeats import deduplicate_deliveries, define_page_bitmap_table
from skuloom.streaming.runner import backfill, create_store_writer, reporting
from tests.model.items import dump
from tests.support import (
    day,
    frame,
    item,
    landed,
    make_landed_batch,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.side_by_side

SEEN_TABLE = Table("seen", ("id BIGINT",))


def write_and_run_stream(df, input_dir, build_writer):
    """Append ``df`` to ``input_dir`` and run the stream until all available data is processed."""
    df.write.mode("append").parquet(str(input_dir))
    stream_df = df.sparkSession.readStream.schema(df.schema).parquet(str(input_dir))
    build_writer(stream_df).trigger(availableNow=True).start().awaitTermination()


@pytest.mark.parametrize("crash", ["before publishing", "after publishing"])
def test_micro_batch_is_applied_exactly_once_after_crash(spark, store, crash):
    def run_backfill(store, crash_point):
        def maybe_crash(point):
            if point == crash_point and store.has(SEEN_TABLE):
                raise RuntimeError("made-up crash")

        def process_batch(txn, batch_df):
            txn.append(SEEN_TABLE, batch_df)
            txn.write(SEEN_TABLE)
            maybe_crash("before publishing")

        def build_writer(stream_df):
            return create_store_writer(
                stream_df,
                store,
                "ids",
                process_batch,
                lambda: maybe_crash("after publishing"),
            )

        backfill(store, "ids", spark.range(30), build_writer, ["id"])

    with pytest.raises(StreamingQueryException, match="made-up crash"):
        run_backfill(store, crash)
    reopened_store = Store(spark, store.location)
    assert 0 < reopened_store.read(SEEN_TABLE).count() < 30
    run_backfill(reopened_store, crash_point=None)
    assert sorted(collect_sorted_tuples(reopened_store.read(SEEN_TABLE), "id")) == [
        (i,) for i in range(30)
    ]


def test_batch_spanning_micro_batches_commits_once_on_completion(
    spark, store, tmp_path
):
    rows_df, batches = landed(
        spark,
        make_landed_batch(
            "long", "ferro", day(0), {1: [item("a")], 2: [item("b")], 3: [item("c")]}
        ),
        make_landed_batch("short", "ferro", day(1), {4: [item("a")]}),
        make_landed_batch("empty", "ferro", day(2), {}),
    )

    def ingest(condition):
        write_and_run_stream(
            rows_df.filter(condition),
            tmp_path / "inbox",
            lambda stream_df: commits.follow_rows(
                store, stream_df, batches, matcher=None
            ),
        )

    ingest("page = 1")
    ingest("page <= 2")
    assert store.read(PRODUCTS).isEmpty()
    ingest("page >= 3")
    assert collect_sorted_tuples(store.read(DELTAS), "kind") == [("created",)] * 3
    commits.flush_rows(store, batches, matcher=None)
    counts = collect_sorted_tuples(
        commits.get_commit_counts(store), "batch_id", "rows_applied", "missing"
    )
    assert counts == [("empty", 0, 1), ("long", 3, 0), ("short", 1, 2)]


def build_batch_end_markers(rows_df, *batch_ids):
    ended_df = rows_df.filter(rows_df["batch_id"].isin(*batch_ids)).select(
        "batch_id", "supplier"
    )
    return ended_df.distinct().selectExpr("*", "true AS ends_batch")


def test_interleaved_suppliers_complete_batches_independently(spark, store, tmp_path):
    rows_df, batches = landed(
        spark,
        make_landed_batch("before", "ferro", day(0), {0: [item("a"), item("b")]}),
        make_landed_batch(
            "slow", "ferro", day(1), {1: [item("a")], 3: [item("b")], 4: [item("late")]}
        ),
        make_landed_batch("quick", "luma", day(2), {2: [item("c")]}),
    )
    build_writer = partial(commits.follow_rows, store, batches=batches, matcher=None)

    def ingest(condition, *ended_batch_ids):
        markers_df = build_batch_end_markers(rows_df, *ended_batch_ids)
        input_df = rows_df.filter(condition).unionByName(
            markers_df, allowMissingColumns=True
        )
        write_and_run_stream(input_df, tmp_path / "inbox", build_writer)
        return collect_sorted_tuples(
            commits.get_commit_counts(store), "batch_id", "rows_applied", "missing"
        )

    assert ingest("page < 3", "quick") == [("before", 2, 0), ("quick", 1, 0)]
    progress_df = store.read(commits.ROW_BUFFER.progress)
    positions = collect_sorted_tuples(
        progress_df, "reached.run.batch_id", "reached.ended", "rows_seen"
    )
    assert positions == [("quick", True, 1), ("slow", False, 3)]
    commit_counts = ingest("page = 3", "slow", "quick")
    assert commit_counts[-1] == ("slow", 2, 0) and not store.has(
        commits.ROW_BUFFER.late
    )
    assert ingest("page = 4") == commit_counts
    assert collect_sorted_tuples(
        store.read(commits.ROW_BUFFER.late), "batch_id", "page"
    ) == [("slow", 4)]


def test_snapshot_from_another_supplier_does_not_open_absence_notice(
    spark, store, tmp_path
):
    rows_df, batches = landed(
        spark,
        make_landed_batch(
            "first", "ferro", day(0), {0: ["a", "b", "gone"]}, "committed"
        ),
        make_landed_batch("slow", "ferro", day(1), {1: ["a"], 3: ["b"]}, "committed"),
        make_landed_batch("quick", "luma", day(2), {2: ["c"]}, "committed"),
    )
    sightings_df = rows_df.selectExpr("*", """btrim(item, '"') AS external_id""")
    build_writer = partial(absences.follow_sightings, store, batches=batches)
    for condition, ended_batch_id, expected in (
        ("page < 3", "quick", []),
        ("page = 3", "slow", [("gone",)]),
    ):
        markers_df = build_batch_end_markers(rows_df, ended_batch_id)
        input_df = sightings_df.filter(condition).unionByName(
            markers_df, allowMissingColumns=True
        )
        write_and_run_stream(input_df, tmp_path / "inbox", build_writer)
        assert (
            collect_sorted_tuples(store.read(absences.ABSENCES), "external_id")
            == expected
        )


def with_row_counts(batches, row_counts):
    records = [
        {"batch_id": batch_id, "row_count": count}
        for batch_id, count in row_counts.items()
    ]
    counts_df = frame(
        batches.sparkSession, "batch_id STRING, row_count BIGINT", records
    )
    return batches.join(counts_df, "batch_id", "left")


def test_batch_with_row_count_waits_for_delayed_page_and_blocks_only_its_supplier(
    spark, store, tmp_path
):
    rows_df, batches = landed(
        spark,
        make_landed_batch(
            "1 delayed", "ferro", day(0), {0: [item("a")], 9: [item("b")]}
        ),
        make_landed_batch(
            "2 whole", "ferro", day(1), {0: [item("a"), item("b"), item("c")]}
        ),
        make_landed_batch("3 marked", "ferro", day(2), {0: [item("a")]}),
        make_landed_batch("4 open", "ferro", day(3), {0: [item("a")]}),
        make_landed_batch("5 empty", "ferro", day(4), {}),
        make_landed_batch("other", "luma", day(5), {0: [item("x")]}),
    )
    batches = with_row_counts(
        batches, {"1 delayed": 2, "2 whole": 3, "5 empty": 0, "other": 1}
    )
    build_writer = partial(commits.follow_rows, store, batches=batches, matcher=None)

    def ingest(input_df, *ended_batch_ids):
        marked_df = input_df.unionByName(
            build_batch_end_markers(rows_df, *ended_batch_ids), allowMissingColumns=True
        )
        write_and_run_stream(marked_df, tmp_path / "inbox", build_writer)
        return collect_sorted_tuples(
            commits.get_commit_counts(store), "batch_id", "rows_applied", "missing"
        )

    first_page_df = rows_df.filter("page = 0")
    assert ingest(first_page_df.union(first_page_df), "1 delayed", "3 marked") == [
        ("other", 1, 0)
    ]
    assert collect_sorted_tuples(commits.get_blocking_batches(store, batches), "*") == [
        ("1 delayed", "ferro", 2, 1)
    ]
    expected_counts = [
        ("1 delayed", 2, 0),
        ("2 whole", 3, 0),
        ("3 marked", 1, 2),
        ("other", 1, 0),
    ]
    assert ingest(rows_df.filter("page = 9")) == expected_counts
    assert commits.get_blocking_batches(store, batches).isEmpty()
    assert not store.has(commits.ROW_BUFFER.late)


def test_absence_notices_are_independent_of_arrival_order_with_row_counts(spark, store):
    rng = random.Random(4)
    snapshots = []
    row_counts = {}
    expected = []
    for supplier in "fgh":
        active_ids, missing_since = set(), {}
        for day_offset in range(5):
            batch_id, ids = f"{supplier}{day_offset}", rng.choices(
                "abcde", k=rng.randrange(6)
            )
            snapshots.append(
                make_landed_batch(
                    batch_id, supplier, day(day_offset), {0: ids}, "committed"
                )
            )
            expected += [
                (x, missing_since.pop(x), batch_id)
                for x in set(ids) & set(missing_since)
            ]
            missing_since |= dict.fromkeys(active_ids - set(ids), batch_id)
            active_ids, row_counts[batch_id] = set(ids), len(set(ids))
        expected += [(x, batch_id, None) for x, batch_id in missing_since.items()]
    rows_df, batches = landed(spark, *snapshots)
    build_writer = partial(
        absences.follow_sightings, store, batches=with_row_counts(batches, row_counts)
    )
    backfill(
        store,
        "absences",
        rows_df.selectExpr("*", """btrim(item, '"') AS external_id"""),
        build_writer,
    )
    columns = ("external_id", "missing_batch_id", "restored_batch_id")
    assert len(expected) > 10
    assert collect_sorted_tuples(store.read(absences.ABSENCES), *columns) == sorted(
        expected, key=repr
    )


def test_flush_keeps_incomplete_batch_buffered_until_row_count_is_cleared(
    spark, store, tmp_path
):
    rows_df, batches = landed(
        spark,
        make_landed_batch("short", "ferro", day(0), {0: ["a", "b"]}, "committed"),
        make_landed_batch("next", "ferro", day(1), {0: ["a"]}, "committed"),
    )
    batches_with_counts = with_row_counts(batches, {"short": 3})
    sightings_df = rows_df.selectExpr("*", """btrim(item, '"') AS external_id""")
    write_and_run_stream(
        sightings_df,
        tmp_path / "in",
        partial(absences.follow_sightings, store, batches=batches_with_counts),
    )
    absences.flush_sightings(store, batches_with_counts)
    assert (
        not store.has(absences.PRESENCE)
        and store.size(absences.SIGHTING_BUFFER.held) == 3
    )
    absences.flush_sightings(store, with_row_counts(batches, {"short": None}))
    notices = collect_sorted_tuples(
        store.read(absences.ABSENCES), "external_id", "missing_batch_id"
    )
    assert notices == [("b", "next")] and not store.has(absences.SIGHTING_BUFFER.held)


def test_deduplication_stores_one_bitmap_per_page_and_handles_a_million_duplicates(
    spark, store
):
    bitmap_table = define_page_bitmap_table("pages")
    rows_df = spark.range(60_000).selectExpr(
        "'b' batch_id", "id % 3 page", "int(id DIV 3) ordinal"
    )
    boundary_df = spark.sql(
        "SELECT 'c', 0L, explode(array(-2147483648, -1, 32767, 32768, 2147483647))"
    )
    duplicates_df = spark.range(0, 1_000_000, 1, 4).selectExpr(
        "'b'", "0L", "int(id DIV 1000000)"
    )

    def ingest(input_df):
        with store.transaction() as txn:
            return deduplicate_deliveries(txn, bitmap_table, input_df).count()

    assert (
        ingest(rows_df.filter("ordinal % 3 = 1").union(boundary_df.limit(2))) == 20_003
    )
    assert ingest(rows_df.union(boundary_df).union(duplicates_df)) == 40_002
    assert ingest(rows_df.union(boundary_df)) == 0
    bitmap_sizes = collect_sorted_tuples(
        store.read(bitmap_table).filter("batch_id = 'b'"), "page", "length(seen)"
    )
    assert bitmap_sizes == [(page, 2500) for page in range(3)]


def test_crawl_commits_and_reports_metrics_while_earlier_crawl_is_in_progress(
    spark, tmp_path
):
    def make_response(request_id, page, hour, items, next_page=None):
        body = dump({"items": items, "next_page": next_page})
        metadata = {
            "response_id": hour,
            "request_id": request_id,
            "page": page,
            "status_code": 200,
        }
        return metadata | {"body": body, "fetched_at": day(hour / 24)}

    base_request = {"source_kind": "rest", "start_page": 0, "requested_at": day(0)}
    suppliers = enumerate(["slow", "quick", "faulty"])
    requests = [
        base_request | {"request_id": i, "supplier": name} for i, name in suppliers
    ]
    responses = [
        make_response(0, 0, 1, [item("a")], 1),
        make_response(0, 1, 9, [item("b")]),
    ]
    responses += [
        make_response(1, 0, 2, [item("c")]),
        make_response(2, 0, 3, ["no object"]),
    ]
    requests = frame(spark, "crawl_requests", requests)
    marked_df = crawls.with_end_markers(
        frame(spark, "feed_responses", responses), requests
    )
    metrics = Counter()

    def ingest(input_df):
        store = Store(spark, str(tmp_path / "store"), metrics.update)
        with reporting(store):
            write_and_run_stream(
                input_df,
                tmp_path / "in",
                partial(crawls.follow_crawls, store, requests=requests),
            )
        assert metrics.pop("micro_batch_ms") > 0
        return collect_sorted_tuples(
            crawls.summarize_completed_crawls(store),
            "supplier",
            "outcome",
            "matches_match",
        )

    early_crawls = [("faulty", "schema_changed", 0), ("quick", "committed", 0)]
    assert ingest(marked_df.filter(marked_df["fetched_at"] < day(0.2))) == early_crawls
    metric_names = (
        "micro_batches",
        "pages_ingested",
        "runs_completed",
        "runs_failed",
        "deltas_created",
    )
    assert metrics == dict.fromkeys([*metric_names, "matches_no_match"], 1) | {
        "rows_arrived": 5
    }
    assert ingest(marked_df) == [*early_crawls, ("slow", "committed", 2)]
    assert [metrics[name] for name in (*metric_names, "matches_match")] == [
        2,
        3,
        2,
        1,
        3,
        2,
    ]


def test_keeps_latest_page_attempt_regardless_of_arrival_order(spark, store, tmp_path):
    requests = frame(
        spark,
        "crawl_requests",
        [{"request_id": 1, "supplier": "s", "source_kind": "rest"}],
    )

    def ingest(response_id, items):
        attempt = {
            "request_id": 1,
            "page": 0,
            "response_id": response_id,
            "status_code": 200,
        }
        write_and_run_stream(
            frame(
                spark, "feed_responses", [attempt | {"body": dump({"items": items})}]
            ),
            tmp_path / "inbox",
            lambda stream_df: pages.follow_responses(store, stream_df, requests),
        )
        return collect_sorted_tuples(pages.get_staged_page_rows(store), "external_id")

    assert ingest(5, [item("five")]) == [("five",)]
    assert ingest(4, [item("four")]) == [("five",)]
    assert ingest(6, [item("six"), item("six")]) == []
    assert (
        collect_sorted_tuples(store.read(pages.PAGE_FAULTS), "fault")
        == [("duplicate_id",)] * 2
    )


def test_counters_update_immediately_and_handle_very_late_duplicates(
    spark, store, tmp_path
):
    def ingest(batch):
        write_and_run_stream(
            landed(spark, batch)[0],
            tmp_path / "inbox",
            lambda stream_df: counters.follow_counters(store, stream_df),
        )
        return collect_sorted_tuples(
            store.read(counters.FEED_COUNTERS), "* EXCEPT (supplier, hour_start)"
        )

    old_batch = make_landed_batch("old", "ferro", day(0), {0: [item("a"), "no object"]})
    assert ingest(old_batch) == [(2, 2, 1, 1)]
    ingest(make_landed_batch("new", "ferro", day(900), {0: [item("a")]}))
    assert ingest(old_batch) == [(1, 1, 1, 0), (4, 2, 1, 1)]
