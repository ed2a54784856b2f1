"""Process concurrent supplier crawls from one response stream, committing each on completion."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skuloom.functions import http
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.jobs import job
from skuloom.layout import DELTAS, MATCHES, RUNS
from skuloom.matching.decisions import Matcher, decide
from skuloom.metrics import MetricsSink
from skuloom.operators.changes import CHANGE_KINDS, run_struct, with_change_counts
from skuloom.operators.sequences import number_rows, running_max, scan
from skuloom.plans.commit import commit, require_matches
from skuloom.plans.crawl import stage_crawls
from skuloom.segments import Table
from skuloom.sources import feeds
from skuloom.sources.tables import HEADERS_COLUMN, read_tables
from skuloom.store import Store, Transaction
from skuloom.streaming.batch_ends import END_MARKER, BatchBuffer
from skuloom.streaming.runner import DEFAULT_DELIVERIES, backfill, create_store_writer

# Each crawl has its own lane key, so only its own end marker can complete it.
RESPONSE_BUFFER = BatchBuffer(
    "responses",
    (
        "request_id BIGINT",
        "response_id BIGINT",
        "page BIGINT",
        "status_code INT",
        HEADERS_COLUMN,
        "body STRING",
    ),
    lane="request_id BIGINT",
)
CRAWL_ENDS = Table(
    "crawl_ends", ("request_id BIGINT", "ended_at TIMESTAMP", "end_no BIGINT")
)


def follow_crawls(
    store: Store,
    responses: DataFrame,
    requests: DataFrame,
    matcher: Matcher | None = decide,
    allowlist: http.Allowlist | None = None,
) -> DataStreamWriter:
    """Traverse, validate, match and commit each crawl in ``requests`` when its end marker arrives.

    An end marker is a stream row with the ``request_id``, the end time as ``fetched_at``, and an
    ``end_no`` that breaks ties between equal end times; ``end_no`` is null for responses. Crawls
    are applied in completion order. Duplicate markers are ignored.
    """
    request_runs = with_column_exprs(
        requests, run=run_struct("requested_at", "request_id", "''")
    )

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        if completed := RESPONSE_BUFFER.take_in(txn, request_runs, batch_df):
            first_marker = "min(struct(fetched_at AS ended_at, end_no))"
            markers = aggregate_by(
                batch_df.filter(END_MARKER), ["request_id"], mark=first_marker
            )
            end_times = markers.select("request_id", "mark.*")
            completed_crawls = completed.batches.drop("run").join(
                end_times, "request_id"
            )
            stage_crawls(
                txn, completed_crawls, completed.rows, feeds.ALL_KINDS, allowlist
            )
            txn.append(CRAWL_ENDS, completed_crawls)

    events = with_column_exprs(responses, **{END_MARKER: "end_no IS NOT NULL"})
    return create_store_writer(
        events, store, "crawls", process_batch, then=lambda: commit(store, matcher)
    )


def with_end_markers(responses: DataFrame, requests: DataFrame) -> DataFrame:
    """Add the end markers that ``follow_crawls`` requires to archived responses that lack them.

    A crawl ends at its last response, but never before the same supplier's earlier crawls.
    """
    order_by = ["requested_at", "request_id"]
    last_responses = aggregate_by(
        responses, ["request_id"], last_answer="max(fetched_at)"
    )
    crawls = with_column_exprs(
        requests.select("supplier", *order_by).join(
            last_responses, "request_id", "left"
        ),
        alone="IF(supplier IS NULL, request_id, NULL)",
    )
    end_time = running_max("greatest(requested_at, last_answer)")
    crawl_ends = scan(crawls, ["supplier", "alone"], order_by, {"fetched_at": end_time})
    markers = number_rows(crawl_ends, order_by, "end_no").select(
        "request_id", "fetched_at", "end_no"
    )
    return responses.unionByName(markers, allowMissingColumns=True)


def summarize_completed_crawls(store: Store) -> DataFrame:
    """Return counts of staged pages, changes and match decisions for each completed crawl."""
    keyed_runs = with_column_exprs(
        store.read(RUNS), ended_at="run.started_at", end_no="run.serial"
    )
    runs = keyed_runs.join(store.read(CRAWL_ENDS), ["ended_at", "end_no"])
    decision_aggs = dict(MATCHES.counters)
    run_counts = runs.join(
        aggregate_by(store.read(MATCHES), ["run"], **decision_aggs), "run", "left"
    )
    return with_change_counts(
        run_counts.fillna(0, list(decision_aggs)), store.read(DELTAS)
    ).selectExpr(
        "request_id",
        "supplier",
        "ended_at",
        "outcome",
        "pages_staged AS pages_ingested",
        *CHANGE_KINDS,
        *decision_aggs,
    )


@job
def stream_concurrent_crawls(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
    *,
    metrics: MetricsSink | None = None,
) -> DataFrame:
    """Stream the responses of overlapping crawls and commit each crawl when it completes."""
    store = Store(spark, output_dir, metrics)
    require_matches(store)
    requests, responses = read_tables(
        spark, data_dir, "crawl_requests", "feed_responses"
    )
    writer_factory = partial(follow_crawls, store, requests=requests)
    events = with_end_markers(responses, requests)
    backfill(
        store, "crawls", events, writer_factory, ["fetched_at", "end_no"], deliveries
    )
    return summarize_completed_crawls(store)
