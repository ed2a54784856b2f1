"""Tests for incremental ingestion into a persistent store."""

from collections import Counter

import pytest

from skuloom import Store
from skuloom.layout import (
    DELTAS,
    MATCHES,
    PRODUCTS,
    QUARANTINE,
    REVIEWS,
    RUNS,
    SNAPSHOTS,
    STAGED,
)
from skuloom.matching.decisions import decide_on_keys
from skuloom.matching.names import NAME_LINKS
from skuloom.plans import history, views
from skuloom.plans.ingest import (
    ingest,
    ingest_batches,
    ingest_matches,
    restart_ingest,
    run_metrics,
    run_review_cycle,
)
from skuloom.plans.reviews import answer_reviews, resolve_reviews, read_review_queue
from skuloom.sources.tables import read_tables
from tests.expectations import check_job_result
from tests.model import ingest as model
from tests.model.items import pick
from tests.support import (
    day,
    frame,
    item,
    landed,
    make_landed_batch,
    collect_rows,
    collect_sorted_tuples,
    write_tables,
)

pytestmark = pytest.mark.side_by_side


def test_rejected_batch_stays_uncommitted_until_resumed(spark, store):
    pages = {1: [item("a")], 2: [item("b", price="on request")], 3: [item("c")]}
    invalid_batch = make_landed_batch("first", "ferro", day(0), pages)
    ingest(store, *landed(spark, invalid_batch), matcher=None)
    assert store.read(PRODUCTS).isEmpty()
    assert collect_sorted_tuples(store.read(STAGED), "external_id") == [("a",)]
    quarantined = collect_sorted_tuples(
        store.read(QUARANTINE), "page", "fault", "contains(item, 'on request')"
    )
    assert quarantined == [(2, "invalid_price", True)]

    store = Store(spark, store.location)
    resumed_batch = make_landed_batch(
        "second", "ferro", day(1), {2: [item("b"), item("a", price="2.4")]}
    )
    ingest(store, *landed(spark, invalid_batch, resumed_batch), matcher=None)
    assert store.read(STAGED).isEmpty()
    assert collect_sorted_tuples(
        store.read(DELTAS), "run.batch_id", "external_id", "occurrence", "kind"
    ) == [
        ("second", "a", 1, "created"),
        ("second", "a", 2, "updated"),
        ("second", "b", 1, "created"),
    ]
    assert collect_sorted_tuples(
        store.read(SNAPSHOTS), "external_id", "version_no"
    ) == [("a", 1), ("a", 2), ("b", 1)]
    statuses = collect_sorted_tuples(store.read(RUNS), "run.batch_id", "status")
    assert statuses == [("first", "failed"), ("second", "committed")]

    version = store.version
    ingest(store, *landed(spark, invalid_batch, resumed_batch))
    assert Store(spark, store.location).version == version


def test_ties_are_queued_for_review_on_commit_and_can_be_resolved(spark, store):
    same_sku_batches = [
        make_landed_batch(supplier, supplier, day(i), {0: [item(f"{supplier}-1")]})
        for i, supplier in enumerate("abcd")
    ]
    interrupted_batch = make_landed_batch(
        "killed", "e", day(3), {0: [item("e-1")]}, status="running"
    )
    empty_batch = make_landed_batch("emptied", "a", day(2.5), {})
    ingest(store, *landed(spark, *same_sku_batches[:3]))
    ingest(store, *landed(spark, empty_batch, interrupted_batch, same_sku_batches[3]))
    assert collect_sorted_tuples(
        store.read(MATCHES), "supplier", "decision", "canonical_id"
    ) == [
        ("a", "NO_MATCH", None),
        ("b", "MATCH", "a-1"),
        ("c", "MANUAL_REVIEW", None),
        ("d", "MANUAL_REVIEW", None),
    ]

    base_action = {"action_kind": "resolve", "review_id": 1, "submitted_at": day(9)}
    for action_id, resolution in ((8, "b-1"), (7, "too late")):
        actions = [base_action | {"action_id": action_id, "resolution": resolution}]
        with store.transaction() as txn:
            answer_reviews(txn, frame(spark, "review_actions", actions))
    assert list(map(tuple, read_review_queue(store).collect())) == [
        (1, "c:c-1", "resolved", '["a-1","b-1"]', "b-1"),
        (2, "d:d-1", "pending", '["b-1","c-1"]', None),
    ]
    assert collect_sorted_tuples(store.read(REVIEWS), "answered_by") == [(8,), (None,)]


def test_exported_store_passes_audit_and_reproduces_change_log(
    spark, awkward_dir, store, tmp_path
):
    ingest(store, *read_tables(spark, awkward_dir, "feed_rows", "crawl_batches"))
    export_dir = str(tmp_path / "exported")
    views.export_store(store, export_dir)
    assert history.audit_store(spark, export_dir).isEmpty()
    delta_columns = ("batch_id", "supplier", "external_id", "kind")
    log_df = views.read_change_log(store)
    assert collect_sorted_tuples(
        history.rebuild_delta_log(spark, export_dir), *delta_columns
    ) == collect_sorted_tuples(log_df, *delta_columns)

    for view_df in (log_df, views.runs(store)):
        sort_keys = [(row.started_at, row.batch_id) for row in view_df.collect()]
        assert sort_keys == sorted(sort_keys, reverse=True)
    current = (
        views.products(store, "versions").orderBy("versions", ascending=False).first()
    )
    versions = views.read_product_history(
        store, current.supplier, current.external_id
    ).collect()
    assert [row.version_no for row in versions] == list(range(1, current.versions + 1))
    assert (versions[-1].name, versions[-1].price) == (current.name, current.price)


def test_key_only_matching_marks_unmatched_products_unsettled(spark, store):
    first_batch = make_landed_batch("first", "ferro", day(0), {0: [item("a")]})
    second_batch = make_landed_batch(
        "second", "luma", day(1), {0: [item("b"), item("c", sku="other")]}
    )
    ingest(store, *landed(spark, first_batch, second_batch), matcher=decide_on_keys)
    decisions = collect_sorted_tuples(store.read(MATCHES), "external_id", "decision")
    assert decisions == [("a", "UNSETTLED"), ("b", "MATCH"), ("c", "UNSETTLED")]


def test_unchanged_catalog_reuses_name_comparisons(spark, store):
    offer_batch = make_landed_batch(
        "offer", "ferro", day(0), {0: [item("a", sku="", name="Hex bolts")]}
    )
    for number in (1, 2):
        probe_batch = make_landed_batch(
            str(number), "luma", day(number), {0: [item("b")]}
        )
        ingest(store, *landed(spark, offer_batch, probe_batch))
    assert [segment.rows for segment in store.segments(NAME_LINKS)] == [2]
    matches_df = store.read(MATCHES).filter("supplier = 'luma'")
    assert collect_sorted_tuples(matches_df, "confidence") == [(0.65 * (16 / 17),)] * 2


def test_observed_counters_match_table_contents(spark, awkward_dir, tmp_path):
    sink = Counter()
    store = Store(spark, str(tmp_path), sink.update)
    feed_rows_df, batches_df = read_tables(
        spark, awkward_dir, "feed_rows", "crawl_batches"
    )
    for input_batches_df in (
        batches_df.filter("status <> 'fetched'"),
        batches_df,
        batches_df,
    ):
        ingest(store, feed_rows_df, input_batches_df)
    store.compact(RUNS, DELTAS, MATCHES)

    expected = Counter(
        f"deltas_{kind}"
        for (kind,) in collect_sorted_tuples(store.read(DELTAS), "kind")
    )
    expected.update(
        f"matches_{x}"
        for (x,) in collect_sorted_tuples(store.read(MATCHES), "lower(decision)")
    )
    for row in collect_rows(run_metrics(store)):
        expected.update(pick(row, "pages_ingested", "runs_completed", "runs_failed"))
    assert sink == Store(spark, store.location).counters() == expected and len(sink) > 8


def test_ingest_supports_approximate_name_matching(spark, awkward_dir, tables):
    approximate = collect_rows(ingest_matches(spark, awkward_dir, names="approximate"))
    exact = model.ingest_matches(tables)
    assert len(approximate) == len(exact) and sum(
        row in exact for row in approximate
    ) > 0.95 * len(exact)
    assert any(0.3001 < (row["confidence"] or 0) < 0.65 for row in approximate)


@pytest.mark.parametrize(
    ("first", "second", "complaint"),
    [
        (ingest_batches, ingest_matches, "without matching"),
        (ingest_matches, resolve_reviews, "numbered reviews of its own"),
    ],
)
def test_incompatible_jobs_raise_on_shared_store(
    spark, awkward_dir, tmp_path, first, second, complaint
):
    first(spark, awkward_dir, str(tmp_path))
    with pytest.raises(ValueError, match=complaint):
        second(spark, awkward_dir, str(tmp_path))


def test_review_cycle_is_idempotent_and_preserves_matches(
    spark, awkward_dir, tables, tmp_path
):
    for job in (run_review_cycle, run_review_cycle, ingest_matches):
        check_job_result(
            job.__name__, collect_rows(job(spark, awkward_dir, str(tmp_path))), tables
        )


def test_restart_ingest_stops_at_failed_commit_and_stages_remainder_on_resume(
    spark, tmp_path
):
    batches = [
        make_landed_batch("early", "ferro", day(0), {0: [item("a")]}),
        make_landed_batch("faulty", "ferro", day(20), {0: ["no object"]}),
        make_landed_batch("broken", "ferro", day(21), {0: [item("b")]}),
        make_landed_batch("later", "ferro", day(22), {0: [item("c")]}),
    ]
    rows = [row for _, rows in batches for row in rows]
    data_dir = write_tables(
        tmp_path, feed_rows=rows, crawl_batches=[batch for batch, _ in batches]
    )
    restart_ingest(spark, data_dir, f"{data_dir}/store")
    segment_paths = [
        segment.path for segment in Store(spark, f"{data_dir}/store").segments(RUNS)
    ]
    segment_batch_ids = [
        collect_sorted_tuples(
            spark.read.parquet(f"{data_dir}/store/{path}"), "run.batch_id"
        )
        for path in segment_paths
    ]
    assert segment_batch_ids[2:4] == [[("broken",), ("faulty",)], [("later",)]]
