"""Tests for run tracking: the data an ingest reads must not grow with the run history."""

import random
from pathlib import Path

import pytest

from skuloom.layout import (
    DELTAS,
    OPEN_RUNS,
    QUARANTINE,
    READY_ROWS,
    RUNS,
    STAGED,
    STATES,
)
from skuloom.operators.changes import run_struct
from skuloom.plans.commit import commit, stage_runs, read_pending_rows
from skuloom.plans.ingest import ingest, stage_batches
from skuloom.plans.runs import open_runs, read_recorded_runs
from skuloom.store import MAX_APPENDED_SEGMENTS
from tests.support import (
    day,
    frame,
    item,
    landed,
    make_landed_batch,
    collect_scan_metrics,
    collect_sorted_tuples,
)

pytestmark = pytest.mark.side_by_side

STATE_COLUMNS = (
    "supplier",
    "next_cursor",
    "completed",
    "etag",
    "source_fingerprint",
    "last_outcome",
)


def attempt(serial, supplier, status="failed", fetched=False):
    position = {"next_cursor": serial + 1, "etag": f"tag {serial}", "last_modified": ""}
    return {
        "run": {
            "started_at": day(serial // 3),
            "serial": serial,
            "batch_id": str(serial),
        },
        "supplier": supplier,
        "status": status,
        "outcome": f"outcome {serial}",
        "pages_staged": int(fetched),
        "rows_staged": int(fetched),
        "position": position if fetched else None,
        "source_fingerprint": f"digest {serial}",
    }


def record(store, runs):
    with store.transaction() as txn:
        open_runs(txn, frame(store.spark, OPEN_RUNS.schema, runs).coalesce(1))


def compute_states_sequentially(runs):
    states = {}
    for run in filter(lambda run: run["supplier"], runs):
        initial_state = dict(
            zip(STATE_COLUMNS, (run["supplier"], 0, False, "", None, None))
        )
        state = states.setdefault(run["supplier"], initial_state)
        state["last_outcome"] = run["outcome"]
        if position := run["position"]:
            state.update(next_cursor=position["next_cursor"], etag=position["etag"])
            state.update(completed=False, source_fingerprint=run["source_fingerprint"])
        if run["status"] == "committed":
            state.update(next_cursor=0, completed=True)
    return sorted((tuple(state.values()) for state in states.values()), key=repr)


def test_states_are_independent_of_arrival_order(store):
    rng = random.Random(0)
    suppliers = [None, "", *map(str, range(60))]
    runs = [
        attempt(
            i, rng.choice(suppliers), rng.choice(["failed", "committed"]), i % 5 < 2
        )
        for i in range(200)
    ]
    shuffled_runs = rng.sample(runs, len(runs))
    for offset in range(4):
        record(store, shuffled_runs[offset::4])
    assert collect_sorted_tuples(
        store.read(STATES), *STATE_COLUMNS
    ) == compute_states_sequentially(runs)


def test_run_recorded_twice_keeps_latest_outcome(store):
    for outcome in ("no_response", "accepted"):
        record(store, [attempt(5, "ferro") | {"outcome": outcome}])
    record(store, [attempt(1, "ferro")])
    assert collect_sorted_tuples(store.read(STATES), "last_outcome") == [("accepted",)]


def test_commit_reads_only_open_runs(spark, store):
    failed_batches = [
        make_landed_batch(x, x, day(0), {0: [item(f"{x}-1")]}, "failed") for x in "ab"
    ]
    ingest(
        store,
        *landed(spark, *failed_batches, make_landed_batch("c", "c", day(0), {})),
        matcher=None,
    )
    with store.transaction() as txn:
        stage_batches(txn, *landed(spark, make_landed_batch("a2", "a", day(1), {})))
    assert collect_sorted_tuples(store.read(OPEN_RUNS), "run.batch_id") == [
        ("a",),
        ("a2",),
        ("b",),
    ]
    for file in Path(store.location, RUNS.name).rglob("*.parquet"):
        file.write_text("corrupted on purpose")
    commit(store, matcher=None)
    assert collect_sorted_tuples(store.read(DELTAS), "run.batch_id", "external_id") == [
        ("a2", "a-1")
    ]
    assert collect_sorted_tuples(store.read(OPEN_RUNS), "run.batch_id") == [("b",)]
    assert collect_sorted_tuples(
        store.read(STATES).filter("completed"), "supplier"
    ) == [("a",), ("c",)]


def test_batch_id_lookup_scans_one_row_group_of_long_history(spark, store):
    history_df = spark.range(0, 200_000, numPartitions=1).selectExpr(
        f"{run_struct('timestamp_seconds(id)', 'id', 'string(id)')} AS run",
        "string(id DIV 2) AS supplier",
        "inline(array(('failed' AS status, 'interrupted' AS outcome, NULL AS position)))",
        "0 AS pages_staged",
        "0 AS rows_staged",
    )
    with store.transaction() as txn:
        open_runs(txn, history_df)
    matched_runs_df = read_recorded_runs(store, spark.sql("SELECT '77' AS batch_id"))
    assert 0 < collect_scan_metrics(matched_runs_df)["numOutputRows"] <= RUNS.group_rows
    batches = (
        make_landed_batch(batch_id, "38", day(0), {0: [item(batch_id)]})
        for batch_id in ("77", "new")
    )
    ingest(store, *landed(spark, *batches), matcher=None)
    assert collect_sorted_tuples(store.read(DELTAS), "external_id") == [("new",)]
    assert collect_sorted_tuples(
        store.read(STATES).filter("completed"), "supplier"
    ) == [("38",)]


def test_compaction_keeps_staged_rows_of_existing_and_new_open_runs(spark, store):
    closed_run, existing_run, new_run = (
        attempt(i, "ferro", fetched=True) for i in range(3)
    )

    def create_staged_df(run):
        row = run | {"external_id": run["run"]["batch_id"]}
        return frame(spark, f"{READY_ROWS.schema}, status STRING", [row]).coalesce(1)

    record(store, [existing_run])
    for run in (*[closed_run] * (MAX_APPENDED_SEGMENTS - 1), existing_run):
        with store.transaction() as txn:
            txn.append(STAGED, create_staged_df(run))
    with store.transaction() as txn:
        runs_df = frame(spark, OPEN_RUNS.schema, [new_run])
        stage_runs(
            txn, runs_df, create_staged_df(new_run), QUARANTINE.empty(spark), waiting=1
        )
    assert store.size(STAGED) == 2
    assert collect_sorted_tuples(read_pending_rows(store), "external_id") == [
        ("1",),
        ("2",),
    ]
