"""Update the review queue from a stream of review actions."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from skuloom.jobs import job
from skuloom.layout import REVIEWS
from skuloom.plans.reviews import answer_reviews, open_seeded_queue
from skuloom.sources.tables import read_table
from skuloom.store import Store
from skuloom.streaming.runner import DEFAULT_DELIVERIES, backfill, create_store_writer


def follow_answers(store: Store, actions: DataFrame) -> DataStreamWriter:
    """Merge resolutions into the queue, keeping the earliest submitted even if it arrives last."""
    return create_store_writer(
        actions, store, "answers", partial(answer_reviews, overrule_later=True)
    )


@job
def stream_review_resolutions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    deliveries: int = DEFAULT_DELIVERIES,
) -> DataFrame:
    """Stream the review actions and return the queue with each review's accepted resolution."""
    store = open_seeded_queue(spark, data_dir, output_dir)
    actions = read_table(spark, data_dir, "review_actions")
    backfill(
        store, "answers", actions, partial(follow_answers, store), deliveries=deliveries
    )
    return store.read(REVIEWS).selectExpr(
        "review_id", "source_key", "decision", "resolution", "answered_by AS action_id"
    )
