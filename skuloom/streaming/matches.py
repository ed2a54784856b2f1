"""Match incoming rows against the stored catalog before their batch commits."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skuloom.functions.product import normalize_text_fields
from skuloom.jobs import job
from skuloom.layout import DECISION, PRODUCT_KEY_COLUMNS
from skuloom.matching.decisions import Matcher, decide
from skuloom.matching.offers import LISTING_COLUMNS, IndexedOffers
from skuloom.operators import gate
from skuloom.plans.commit import index_offers
from skuloom.plans.ingest import open_seeded_store
from skuloom.scratch import materialize_with_metrics
from skuloom.segments import Table
from skuloom.sources.tables import read_table
from skuloom.store import Store, Transaction
from skuloom.streaming.repeats import deduplicate_deliveries, define_page_bitmap_table
from skuloom.streaming.runner import DEFAULT_DELIVERIES, backfill, create_store_writer

ROW_MATCHES = Table(
    "row_matches",
    ("batch_id STRING", "page BIGINT", "ordinal INT", *PRODUCT_KEY_COLUMNS, *DECISION),
)
MATCHED_PAGES = define_page_bitmap_table("matched_pages")


def follow_matches(
    store: Store, rows: DataFrame, matcher: Matcher = decide
) -> DataStreamWriter:
    """Match each distinct valid row against the store's active products and append the decision.

    Candidates are read from the index by key. Duplicates are dropped however late they arrive.
    """
    index_offers(store)

    def process_batch(txn: Transaction, batch_df: DataFrame) -> None:
        probes, counts = materialize_with_metrics(
            deduplicate_deliveries(txn, MATCHED_PAGES, batch_df)
        )
        if counts["rows"]:
            offers = IndexedOffers(store, counts["rows"])
            txn.append(ROW_MATCHES, matcher(probes, offers, txn))

    valid_rows = gate.parse_and_validate_items(rows).filter("size(faults) = 0")
    listings = normalize_text_fields(valid_rows).select(
        *gate.LANDED_ROW_KEY, *LISTING_COLUMNS
    )
    return create_store_writer(listings, store, "matches", process_batch)


@job
def stream_match_rows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the landed rows and match each against the stored products as it arrives."""
    store = open_seeded_store(spark, data_dir, output_dir)
    rows = read_table(spark, data_dir, "feed_rows")
    backfill(
        store, "matches", rows, partial(follow_matches, store), deliveries=deliveries
    )
    return store.read(ROW_MATCHES)
