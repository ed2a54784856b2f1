"""Manual review queue for uncertain matches: enqueueing, resolution and reporting."""

from __future__ import annotations

from collections.abc import Sequence
from math import inf

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.functions import product
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.jobs import job
from skuloom.layout import MATCH_CANDIDATES, REVIEWS
from skuloom.matching.decisions import with_candidates
from skuloom.matching.rules import MATCH_FIELDS
from skuloom.operators.sequences import group_sum, number_rows, scan
from skuloom.operators.skew import join_lookup, default_partition_count
from skuloom.scratch import materialize
from skuloom.sources.tables import read_table, read_tables
from skuloom.store import Store, Transaction

# The resolution that rejects all candidates.
NO_MATCH = "no_match"

CANDIDATE_IDS = "array_distinct(from_json(candidates, 'ARRAY<STRING>'))"

_REVIEWS_SEEDED_MARK = "reviews_seeded"


def open_seeded_queue(
    spark: SparkSession, data_dir: str, output_dir: str | None
) -> Store:
    """Open the store in ``output_dir``, seeding a new queue from the reviews in ``data_dir``."""
    store = Store(spark, output_dir)
    seed_reviews(store, read_table(spark, data_dir, "stored_reviews"))
    return store


def seed_reviews(store: Store, reviews: DataFrame) -> None:
    """Seed the queue once from exported reviews. Must run before the store assigns review ids."""
    if store.mark(_REVIEWS_SEEDED_MARK):
        return
    if store.has(REVIEWS):
        raise ValueError(
            f"{store.location} has numbered reviews of its own, so answers to the imported ones "
            "would reach the wrong reviews; import those first, as run_review_cycle does"
        )
    with store.transaction() as txn:
        txn.replace(REVIEWS, reviews)
        txn.set_mark(_REVIEWS_SEEDED_MARK, True)


def with_new_review_ids(
    store: Store, reviews: DataFrame, order_by: Sequence[str], max_rows: float = inf
) -> DataFrame:
    """Assign sequential review ids sorted by ``order_by``, starting after the highest stored id."""
    return number_rows(
        reviews, order_by, "review_id", store.next_serial(REVIEWS), max_rows
    )


def add_reviews(changes: Transaction, actions: DataFrame) -> None:
    """Enqueue a review for each valid add action that has not already created one."""
    store = changes.store
    is_valid_add = (
        "action_kind = 'add' AND source_key IS NOT NULL AND candidates IS NOT NULL"
    )
    add_actions = actions.filter(is_valid_add).selectExpr(
        "action_id AS raised_by", "submitted_at", "source_key", "candidates"
    )
    new_reviews = add_actions.distinct().join(
        store.read_log(REVIEWS), "raised_by", "left_anti"
    )
    numbered = with_new_review_ids(store, new_reviews, ["submitted_at", "raised_by"])
    changes.upsert(REVIEWS, with_column_exprs(numbered, decision="'pending'"))


def answer_reviews(
    changes: Transaction, actions: DataFrame, overrule_later: bool = False
) -> None:
    """Resolve each pending review with its earliest answer. Small batches avoid a full scan.

    With ``overrule_later``, an answer also replaces one that was submitted later but applied
    first, making the result independent of arrival order.
    """
    answers = aggregate_by(
        actions.filter("action_kind = 'resolve' AND resolution IS NOT NULL"),
        ["review_id"],
        answer="min(struct(submitted_at AS answered_at, action_id AS answered_by, resolution))",
    )
    update_condition = "decision = 'pending'"
    if overrule_later:
        update_condition += " OR answer < struct(answered_at, answered_by, resolution)"
    answered = changes.store.read_near(REVIEWS, answers).join(answers, "review_id")
    resolved = answered.filter(update_condition).selectExpr(
        "* EXCEPT (decision, answered_at, answered_by, resolution)",
        "'resolved' AS decision",
        "answer.*",
    )
    changes.upsert(REVIEWS, resolved)


def read_queued_reviews(store: Store) -> DataFrame:
    """Return the reviews enqueued by commits, with ``candidates`` expanded to an array."""
    queued = store.read(REVIEWS).filter("queued_in IS NOT NULL").drop("candidates")
    return with_candidates(queued, store.read(MATCH_CANDIDATES), scope=["queued_in"])


def read_review_queue(store: Store) -> DataFrame:
    """Return all reviews in the export schema, ordered by ``review_id``."""
    external_reviews = store.read(REVIEWS).filter("queued_in IS NULL")
    queued = with_column_exprs(
        read_queued_reviews(store), candidates="to_json(candidates)"
    )
    columns = ["review_id", "source_key", "decision", "candidates", "resolution"]
    return (
        external_reviews.select(columns)
        .unionByName(queued.select(columns))
        .orderBy("review_id")
    )


def with_product_key(reviews: DataFrame) -> DataFrame:
    """Split ``source_key`` at its first colon; ``external_id`` is null if there is no colon."""
    return with_column_exprs(
        reviews,
        supplier="substring_index(source_key, ':', 1)",
        external_id="get(split(source_key, ':', 2), 1)",
    )


def side_by_side(
    reviews: DataFrame, products: DataFrame, rows_per_salt: int = 256
) -> DataFrame:
    """Return one row per review, ``candidate_id`` and other supplier's product with that id.

    ``subject`` and ``candidate`` hold the two products' match fields, or null for an unknown
    product. ``place`` is the id's zero-based index in the review's candidate list. The join key is
    salted to avoid skew when many suppliers use the same id.
    """
    match_fields = product.extract_payload_fields("payload", MATCH_FIELDS)
    subjects = products.selectExpr(*KEY_COLUMNS, f"{match_fields} AS subject")
    candidate_products = products.selectExpr(
        "external_id AS held_id",
        "supplier AS candidate_supplier",
        f"{match_fields} AS candidate",
        "missing AS candidate_missing",
    )
    review_subjects = with_product_key(reviews).join(
        subjects, list(KEY_COLUMNS), "left"
    )
    review_candidates = review_subjects.selectExpr(
        "* EXCEPT (candidates)", f"posexplode({CANDIDATE_IDS}) AS (place, candidate_id)"
    )
    candidate_ids = reviews.selectExpr(f"explode({CANDIDATE_IDS}) AS candidate_id")
    salt_counts = aggregate_by(
        candidate_ids, ["candidate_id"], blocks=f"ceil(count(*) / {rows_per_salt})"
    )
    salted_reviews = with_column_exprs(
        join_lookup(review_candidates, salt_counts, ["candidate_id"]),
        block="pmod(xxhash64(review_id), blocks)",
    )
    referenced_products = join_lookup(
        candidate_products, salt_counts.toDF("held_id", "blocks"), ["held_id"], "inner"
    )
    replicated_products = with_column_exprs(
        referenced_products, held_block="explode(sequence(0L, blocks - 1))"
    )
    num_partitions = default_partition_count(reviews)
    pairs = salted_reviews.repartition(num_partitions, "candidate_id", "block").join(
        replicated_products.repartition(num_partitions, "held_id", "held_block").hint(
            "merge"
        ),
        F.expr(
            "candidate_id = held_id AND block = held_block AND candidate_supplier <> supplier"
        ),
        "left",
    )
    return pairs.drop("held_id", "held_block", "block", "blocks")


@job
def resolve_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply resolve actions to the review queue and return the outcome of each."""
    store = open_seeded_queue(spark, data_dir, output_dir)
    actions = read_table(spark, data_dir, "review_actions")
    with store.transaction() as txn:
        answer_reviews(txn, actions)
    answers = actions.filter("action_kind = 'resolve'").selectExpr(
        "action_id",
        "review_id",
        "review_id IS NULL OR resolution IS NULL AS incomplete",
    )
    answers_with_id = answers.filter("review_id IS NOT NULL").distinct()
    answers_with_state = answers_with_id.join(
        store.read(REVIEWS), "review_id", "left"
    ).unionByName(
        answers.filter("review_id IS NULL").distinct(), allowMissingColumns=True
    )
    return answers_with_state.selectExpr(
        "action_id",
        "review_id",
        """CASE WHEN incomplete THEN 'invalid'
                WHEN decision IS NULL THEN 'not_found'
                WHEN answered_by = action_id THEN 'applied'
                ELSE 'already_resolved' END AS outcome""",
        "resolution AS final_resolution",
    )


@job
def append_reviews(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Enqueue manually submitted reviews with new ids and return the full queue."""
    store = open_seeded_queue(spark, data_dir, output_dir)
    with store.transaction() as txn:
        add_reviews(txn, read_table(spark, data_dir, "review_actions"))
    return store.read(REVIEWS).selectExpr(
        "review_id",
        "source_key",
        "decision",
        "candidates",
        "resolution",
        "raised_by AS action_id",
    )


@job
def review_worklist(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pending reviews as product pairs, with supplier counts to flag ambiguous ids."""
    reviews, products = read_tables(
        spark, data_dir, "stored_reviews", "stored_products"
    )
    pairs = materialize(side_by_side(reviews.filter("decision = 'pending'"), products))
    supplier_count_agg = {
        "suppliers_with_id": group_sum("int(candidate_supplier IS NOT NULL)")
    }
    return scan(
        pairs, ["review_id", "candidate_id"], ["candidate_supplier"], supplier_count_agg
    ).selectExpr(
        "review_id",
        "candidate_id",
        "coalesce(candidate_supplier, '') AS candidate_supplier",
        "source_key",
        "subject.name",
        "subject.brand",
        "candidate.name AS candidate_name",
        "candidate.brand AS candidate_brand",
        "candidate_missing",
        "suppliers_with_id",
    )


@job
def review_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each supplier's review backlog, including duplicate and stale reviews."""
    reviews, products = read_tables(
        spark, data_dir, "stored_reviews", "stored_products"
    )
    stats_by_key = aggregate_by(
        reviews,
        ["source_key"],
        waiting="count_if(decision = 'pending')",
        answered="count_if(decision = 'resolved')",
        oldest="min(IF(decision = 'pending', review_id, NULL))",
    )
    return aggregate_by(
        with_product_key(stats_by_key).join(products, list(KEY_COLUMNS), "left"),
        ["supplier"],
        pending="sum(waiting)",
        resolved="sum(answered)",
        pending_keys="count_if(waiting > 0)",
        pending_answered="sum(IF(answered > 0, waiting, 0))",
        pending_stale="sum(IF(coalesce(missing, true), waiting, 0))",
        oldest_pending_id="min(oldest)",
    )
