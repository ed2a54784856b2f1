"""Deliver commits to the accounting system as import packets, with ambiguous items flagged.

Packets are built from committed data and queued in an outbox, so none exists before its commit.
The receiver deduplicates by batch id, so an interrupted delivery is safe to retry.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions import product
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.jobs import job
from skuloom.layout import MATCHES, RUNS, SNAPSHOTS
from skuloom.matching.decisions import decide
from skuloom.operators.sequences import (
    SubgroupMeasures,
    group_sum,
    number_rows,
    running_sum,
    scan,
)
from skuloom.operators.skew import groups_within
from skuloom.plans.commit import require_matches
from skuloom.plans.imports import (
    get_accepted_batches,
    import_packets,
    read_imported_items,
)
from skuloom.plans.ingest import open_ingested_store
from skuloom.segments import Table
from skuloom.store import Store

ITEMS_PER_PART = 50_000

OUTBOX = Table(
    "erp_outbox",
    (
        "packet_id BIGINT",
        "batch_id STRING",
        "received_at TIMESTAMP",
        "first_ordinal INT",
        "body STRING",
    ),
    counters=(("packets_written", "count_if(first_ordinal = 0)"),),
)


def enqueue_commit_packets(store: Store, items_per_part: int = ITEMS_PER_PART) -> None:
    """Append a packet to ``OUTBOX`` for each commit not yet enqueued, including empty commits.

    A packet contains the commit's applied rows in order. Packets larger than ``items_per_part``
    are split across rows with the same ``packet_id``, so a batch need not fit in a single value.
    """
    require_matches(store)
    with store.transaction() as changes:
        commits = (
            store.read(RUNS)
            .filter("status = 'committed'")
            .select("run", "run.batch_id")
        )
        new_commits = commits.join(store.read(OUTBOX), "batch_id", "left_anti")
        packets = number_rows(
            new_commits, ["run"], "packet_id", first=store.size(OUTBOX) + 1
        )
        items = with_column_exprs(
            _build_packet_items(store, packets),
            first_ordinal=f"(place - 1) DIV {items_per_part} * {items_per_part}",
            item="""concat(left(payload, length(payload) - 1),
                           ', "ambiguous": ', doubts > 0, '}')""",
        )
        concat_items_expr = (
            "array_join(sort_array(collect_list(struct(place, item))).item, ', ')"
        )
        parts = aggregate_by(items, ["run", "first_ordinal"], items=concat_items_expr)
        outbox_rows = with_column_exprs(
            packets.join(parts.hint("merge"), "run", "left"),
            received_at="run.started_at",
            first_ordinal="coalesce(first_ordinal, 0)",
            body="""concat(trim(TRAILING '}' FROM to_json(struct(batch_id))),
                           ', "items": [', coalesce(items, ''), ']}')""",
        )
        changes.append(OUTBOX, outbox_rows)


def _build_packet_items(store: Store, packets: DataFrame) -> DataFrame:
    """Return the applied rows of the commits in ``packets``.

    Each row gets its position in the commit (``place``) and its manual review count (``doubts``).
    Review decisions are unioned with the rows instead of joined, so payloads are shuffled once.
    """
    row_key = [*KEY_COLUMNS, "occurrence"]
    order_by = ["staged_in", "step", "ordinal"]
    applied_rows = store.read(SNAPSHOTS).filter("occurrence IS NOT NULL")
    review_decisions = store.read(MATCHES).filter("decision = 'MANUAL_REVIEW'")
    combined_rows = applied_rows.selectExpr(
        "run", *row_key, *order_by, "payload", "0 AS doubt"
    ).unionByName(
        review_decisions.selectExpr("run", *row_key, "1 AS doubt"),
        allowMissingColumns=True,
    )
    pending_rows = (
        combined_rows.join(packets, "run", "left_semi")
        if store.has(OUTBOX)
        else combined_rows
    )
    scan_steps = {"place": running_sum("1 - doubt")}, SubgroupMeasures(
        row_key, {"doubts": group_sum("doubt")}
    )
    with groups_within(2 * store.size(SNAPSHOTS)):
        return scan(pending_rows, ["run"], order_by, *scan_steps).filter("doubt = 0")


def deliver_packets(store: Store, accounting_store: Store) -> None:
    """Import the ``OUTBOX`` packets that ``accounting_store`` has not accepted yet."""
    outbox = store.read(OUTBOX)
    pending_packets = outbox.join(
        get_accepted_batches(accounting_store, outbox), "batch_id", "left_anti"
    )
    with accounting_store.transaction() as changes:
        import_packets(changes, pending_packets)


@job
def deliver_erp_packets(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest and match products, deliver one packet per commit, and return the imported items."""
    store = open_ingested_store(spark, data_dir, output_dir, decide)
    enqueue_commit_packets(store)
    accounting_store = Store(spark, f"{store.location}/accounting")
    deliver_packets(store, accounting_store)
    imported_items = read_imported_items(accounting_store).withColumnRenamed(
        "item", "payload"
    )
    return product.unpack_payload(
        imported_items, ("supplier", *product.FIELDS)
    ).selectExpr(
        "batch_id",
        "ordinal",
        "route",
        *KEY_COLUMNS,
        *product.AMOUNT_FIELDS,
        f"{product.fingerprint(product.payload())} AS fingerprint",
    )
