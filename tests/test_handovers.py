"""Tests for a store's downstream outputs: accounting system packets and the raw archive."""

import json
from collections import Counter
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skuloom import Store
from skuloom.plans.archive import verify_archive
from skuloom.plans.catalogs import (
    ingest_catalog_runs,
    summarize_runs,
    build_source_records,
    write_manifest,
)
from skuloom.plans.deliveries import OUTBOX, deliver_packets, enqueue_commit_packets
from skuloom.plans.export_matching import match_catalog_exports
from skuloom.plans.imports import RECEIPTS, import_packets, read_imported_items
from skuloom.plans.ingest import ingest, stage_batches
from skuloom.plans.reviews import read_queued_reviews
from tests.expectations import check_job_result
from tests.support import (
    day,
    frame,
    item,
    landed,
    make_landed_batch,
    collect_rows,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.side_by_side


def test_each_commit_produces_one_packet_imported_exactly_once(spark, store, tmp_path):
    same_sku_batch = make_landed_batch(
        'tw"ins}', "ferro", day(0), {0: [item(external_id) for external_id in "edcba"]}
    )
    ambiguous_batch = make_landed_batch("doubtful", "luma", day(1), {0: [item("z")]})
    ingest(
        store,
        *landed(
            spark,
            same_sku_batch,
            ambiguous_batch,
            make_landed_batch("empty", "nova", day(2), {}),
        )
    )
    with store.transaction() as txn:
        stage_batches(
            txn,
            *landed(spark, make_landed_batch("open", "luma", day(3), {0: [item(1)]}))
        )
    accounting_store = Store(spark, str(tmp_path / "accounting"))
    for _ in range(2):
        enqueue_commit_packets(store, items_per_part=2)
    deliver_packets(store, accounting_store)
    with accounting_store.transaction() as txn:
        import_packets(txn, store.read(OUTBOX))

    bodies = [
        json.loads(body)
        for (body,) in collect_sorted_tuples(store.read(OUTBOX), "body")
    ]
    part_sizes = Counter((body["batch_id"], len(body["items"])) for body in bodies)
    assert part_sizes == {
        ('tw"ins}', 2): 2,
        ('tw"ins}', 1): 1,
        ("doubtful", 1): 1,
        ("empty", 0): 1,
    }
    assert collect_sorted_tuples(
        accounting_store.read(RECEIPTS), "status", "staged_rows", "review_rows"
    ) == [
        *(("accepted", *counts) for counts in ((0, 0), (0, 1), (5, 0))),
        *[("duplicate", 0, 0)] * 3,
    ]
    assert collect_sorted_tuples(
        read_imported_items(accounting_store), "route", "ordinal", "external_id"
    ) == [
        ("review", 0, "z"),
        *(("staging", i, external_id) for i, external_id in enumerate("edcba")),
    ]


def response(run_id, slug):
    body = json.dumps(
        {"products": [{"code": run_id, "product_name": "Jäm"}]}, ensure_ascii=False
    )
    identifiers = {
        "response_id": run_id,
        "run_id": run_id,
        "source_slug": slug,
        "request_url": "/",
    }
    return identifiers | {"status_code": 200, "body": body, "retrieved_at": day(run_id)}


def test_verify_archive_detects_altered_and_absent_bodies_after_move(
    spark, store, registry, tmp_path
):
    for run_id in range(3):
        responses_df = frame(spark, "catalog_responses", [response(run_id, "pantry")])
        ingest_catalog_runs(store, responses_df, registry)
        manifest_df = write_manifest(store)
    raw_paths = dict(
        collect_sorted_tuples(
            manifest_df.dropna(subset="raw_place"), "run_id", "raw_place"
        )
    )
    moved_dir = Path(store.location).rename(tmp_path / "moved")
    # Deliberately modify one body and corrupt one file.
    for checksum in moved_dir.glob("raw_responses/*/.*.crc"):
        checksum.unlink()
    for file in (moved_dir / raw_paths[1]).glob("*.parquet"):
        table = pq.read_table(file)
        altered_bodies = pa.array(["{}"] * len(table), pa.string())
        pq.write_table(
            table.drop_columns("body").append_column("body", altered_bodies), file
        )
    for file in (moved_dir / raw_paths[2]).glob("*.parquet"):
        file.write_text("corrupted on purpose")

    verification_df = verify_archive(spark, str(moved_dir))
    body_size = len(response(0, "pantry")["body"].encode())
    expected = [(0, "intact", body_size), (1, "altered", 2), (2, "absent", None)]
    assert (
        collect_sorted_tuples(verification_df, "run_id", "raw_state", "raw_bytes")
        == expected
    )
    assert (
        len(
            set(
                collect_sorted_tuples(
                    verification_df.filter("duration_ms > 0"), "duration_ms"
                )
            )
        )
        == 3
    )


def test_late_arriving_response_is_not_reported_as_ingested(spark, store, registry):
    for run_id in (2, 1):
        responses_df = frame(spark, "catalog_responses", [response(run_id, "pantry")])
        ingest_catalog_runs(store, responses_df, registry)
    manifest_df = write_manifest(store).filter("source_slug = 'pantry'")
    expected = [(1, "superseded", 0), (2, "accepted", 1)]
    assert (
        collect_sorted_tuples(manifest_df, "run_id", "outcome", "no_match") == expected
    )
    summary_df = summarize_runs(store, build_source_records(store))
    count_columns = ("pages_ingested", "records_accepted", "sources_superseded")
    assert collect_sorted_tuples(summary_df, "run_id", *count_columns) == [
        (1, 0, 0, 1),
        (2, 1, 1, 0),
    ]


def test_export_matching_is_idempotent(spark, awkward_dir, tables, tmp_path):
    for _ in range(2):
        rows = collect_rows(match_catalog_exports(spark, awkward_dir, str(tmp_path)))
    check_job_result("match_catalog_exports", rows, tables)
    review_candidate_counts = [
        row["candidate_count"] for row in rows if row["decision"] == "MANUAL_REVIEW"
    ]
    queued = collect_sorted_tuples(
        read_queued_reviews(Store(spark, str(tmp_path))), "size(candidates)", "decision"
    )
    assert sorted(queued) == [
        (count, "pending") for count in sorted(review_candidate_counts)
    ]
    report = json.loads(
        max(tmp_path.glob("reports/export_matching/*/*.json")).read_text()
    )
    assert report["manual_review_rate"] == pytest.approx(
        len(review_candidate_counts) / len(rows), abs=1e-6
    )
    product_counts = Counter(
        {source["source_slug"]: source["products"] for source in report["sources"]}
    )
    assert product_counts == Counter(row["source_slug"] for row in rows)
