"""Validate and stage crawled pages as their responses arrive, in any order."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skuloom.functions.sql import aggregate_by
from skuloom.jobs import job
from skuloom.layout import PRODUCT_KEY_COLUMNS
from skuloom.operators import gate
from skuloom.operators.chains import PAGE_KEY
from skuloom.operators.skew import semi_join, join_lookup
from skuloom.scratch import materialize
from skuloom.segments import Table
from skuloom.sources import feeds
from skuloom.sources.tables import read_tables
from skuloom.store import Store, Transaction
from skuloom.streaming.runner import DEFAULT_DELIVERIES, backfill, create_store_writer

_RESPONSE_KEY_COLUMNS = ("request_id BIGINT", "page BIGINT", "response_id BIGINT")

# The latest attempt per page. Superseded rows remain in the other two tables but are ignored.
PAGE_RESPONSES = Table(
    "page_answers",
    (
        *_RESPONSE_KEY_COLUMNS,
        "supplier STRING",
        "page_state STRING",
        "item_count BIGINT",
        "faulty_items BIGINT",
    ),
    key=tuple(PAGE_KEY),
    cluster_by=("request_id",),
    shards=1,
)
PAGE_ROWS = Table(
    "page_rows",
    (*_RESPONSE_KEY_COLUMNS, "ordinal INT", *PRODUCT_KEY_COLUMNS, "payload STRING"),
)
PAGE_FAULTS = Table(
    "page_faults",
    (
        *_RESPONSE_KEY_COLUMNS,
        "ordinal INT",
        "fault STRING",
        "detail STRING",
        "item STRING",
    ),
)


def follow_responses(
    store: Store, responses: DataFrame, requests: DataFrame
) -> DataStreamWriter:
    """Stage each valid page from a response stream. Later attempts supersede earlier ones.

    Earlier attempts are looked up by request to avoid a full table scan per micro-batch.
    """

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        stored = semi_join(
            store.read_log_near(PAGE_RESPONSES, batch_df), batch_df, PAGE_KEY
        )
        joined = join_lookup(
            batch_df,
            aggregate_by(stored, PAGE_KEY, answer_id="max(response_id)"),
            PAGE_KEY,
        )
        newer_responses = joined.filter("answer_id IS NULL OR answer_id < response_id")
        pages = feeds.read_pages(requests, newer_responses)
        validated = materialize(
            feeds.check_pages(pages, feeds.sum_body_bytes(batch_df))
        )
        txn.upsert(
            PAGE_RESPONSES,
            feeds.get_page_summaries(validated),
            expected_rows=txn.arrived_rows,
        )
        txn.append(
            PAGE_ROWS, validated.filter("faulty_items = 0 AND ordinal IS NOT NULL")
        )
        txn.append(PAGE_FAULTS, gate.explode_violations(validated))

    return create_store_writer(responses, store, "pages", process_batch)


def get_staged_page_rows(store: Store) -> DataFrame:
    """Return the normalized rows of every page whose latest attempt is valid."""
    return store.read(PAGE_ROWS).join(
        store.read(PAGE_RESPONSES), [*PAGE_KEY, "response_id"], "left_semi"
    )


def get_staged_pages(store: Store) -> DataFrame:
    """Return each page in the ``ok`` state with its item counts. Page staging is all-or-nothing."""
    ok_pages = store.read(PAGE_RESPONSES).filter("page_state = 'ok'")
    return ok_pages.selectExpr(
        "* EXCEPT (page_state)", "IF(faulty_items = 0, item_count, 0) AS rows_staged"
    )


@job
def stream_stage_pages(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the crawl responses and stage each page once despite retries and duplicates."""
    store = Store(spark, output_dir)
    requests, responses = read_tables(
        spark, data_dir, "crawl_requests", "feed_responses"
    )
    writer_factory = partial(follow_responses, store, requests=requests)
    backfill(store, "pages", responses, writer_factory, deliveries=deliveries)
    return get_staged_pages(store)
