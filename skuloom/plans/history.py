"""Snapshot history analysis: change logs, validity periods, prices, stock outages and audits."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.functions import decimals, product
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.jobs import job
from skuloom.operators import changes
from skuloom.operators.changes import CHANGE_KINDS
from skuloom.operators.sequences import (
    lead,
    latest,
    number_rows,
    lag,
    running_sum,
    scan,
)
from skuloom.scratch import materialize
from skuloom.segments import Table
from skuloom.sources.tables import read_table, read_tables
from skuloom.store import Store

VALIDITY_PERIODS = Table(
    "validity_periods",
    (
        "snapshot_id BIGINT",
        "supplier STRING",
        "external_id STRING",
        "valid_from TIMESTAMP",
        "valid_to TIMESTAMP",
        "end_reason STRING",
        "batches BIGINT",
        "payload STRING",
    ),
)

_BATCH_KEY = ["batch_id", "supplier"]

# Shuffled instead of the full payload when only an equality check is needed.
_PAYLOAD_HASH = "unhex(sha2(payload, 256))"


def _read_history(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    snapshots, batches = read_tables(
        spark, data_dir, "stored_snapshots", "crawl_batches"
    )
    return snapshots, changes.get_committed_runs(batches)


def _get_latest_commits(commits: DataFrame) -> DataFrame:
    return aggregate_by(commits, ["supplier"], batch_id="max(run).batch_id")


def rebuild_change_log(
    snapshots: DataFrame, commits: DataFrame, *extra_columns: str
) -> DataFrame:
    """Rebuild the change log by replaying the snapshots of ``commits`` from an empty store."""
    hashed_snapshots = snapshots.selectExpr(
        "batch_id",
        *KEY_COLUMNS,
        "snapshot_id",
        f"{_PAYLOAD_HASH} AS payload",
        *extra_columns,
    )
    versions = changes.replay_changes(
        hashed_snapshots.join(changes.with_next_commit(commits), _BATCH_KEY),
        "snapshot_id",
    )
    return changes.deltas(versions, "snapshot_id", *extra_columns)


@job
def rebuild_delta_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild the store's full change log from its snapshots, numbered newest first."""
    change_log = with_column_exprs(
        rebuild_change_log(*_read_history(spark, data_dir)),
        gone="kind = 'missing'",
        snapshot_id="IF(kind = 'missing', NULL, snapshot_id)",
    )
    newest_first = ["run DESC", "gone DESC", "snapshot_id DESC", "external_id DESC"]
    numbered_log = number_rows(change_log.drop("occurrence"), newest_first)
    return numbered_log.select(
        "row_no", "run.batch_id", *KEY_COLUMNS, "kind", "snapshot_id"
    )


@job
def batch_churn(
    spark: SparkSession, data_dir: str, suspect_share: float = 0.5
) -> DataFrame:
    """Count changes per commit and flag commits that drop at least ``suspect_share`` of a catalog."""
    snapshots, commits = _read_history(spark, data_dir)
    change_counts = changes.with_change_counts(
        commits, rebuild_change_log(snapshots, commits)
    )
    net_change_expr = "created + restored - missing"
    running_totals = scan(
        materialize(change_counts),
        ["supplier"],
        ["run"],
        {"live_after": running_sum(net_change_expr)},
    )
    return running_totals.selectExpr(
        *_BATCH_KEY,
        *CHANGE_KINDS,
        f"live_after - ({net_change_expr}) AS live_before",
        "live_after",
        "try_divide(missing, live_before) AS missing_share",
        f"coalesce(missing_share >= {suspect_share}D, false) AS suspect",
    )


@job
def catalog_as_of(
    spark: SparkSession,
    data_dir: str,
    moment: datetime = datetime(2025, 2, 1, tzinfo=UTC),
) -> DataFrame:
    """Return a point-in-time view of each supplier's live catalog as of ``moment``."""
    snapshots, commits = _read_history(spark, data_dir)
    latest_commits = _get_latest_commits(
        commits.filter(F.col("run.started_at") <= moment)
    )
    latest_version_expr = "max_by(struct(batch_id, snapshot_id, payload), snapshot_id)"
    versions = aggregate_by(
        snapshots.join(latest_commits, _BATCH_KEY, "left_semi"),
        KEY_COLUMNS,
        version=latest_version_expr,
    )
    return product.unpack_payload(
        versions.select(*KEY_COLUMNS, "version.*")
    ).selectExpr(*KEY_COLUMNS, "batch_id", "snapshot_id", *product.typed_attributes())


@job
def product_validity_periods(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compact the snapshots into SCD Type 2 periods in which a product stayed live and unchanged."""
    snapshots, commits = _read_history(spark, data_dir)
    continues_period = "before <=> (run, payload)"
    versions = scan(
        snapshots.join(changes.with_next_commit(commits), _BATCH_KEY),
        KEY_COLUMNS,
        ["run", "snapshot_id"],
        {"rewritten_in": lead("run")},
        lambda df: df.filter("NOT rewritten_in <=> run"),
        {
            "before": lag("(next_run AS run, payload)"),
            "after": lead("(run, payload)"),
            "place": running_sum("1"),
        },
        {
            "start": latest(
                f"IF({continues_period}, NULL, (snapshot_id, run.started_at, place))"
            )
        },
    )
    period_ends = versions.filter("NOT after <=> (next_run AS run, payload)")
    periods = with_column_exprs(
        period_ends,
        snapshot_id="start.snapshot_id",
        valid_from="start.started_at",
        valid_to="next_run.started_at",
        end_reason="IF(next_run IS NULL, NULL, IF(after.run = next_run, 'updated', 'missing'))",
        batches="place - start.place + 1",
    )
    store = Store(spark, output_dir)
    with store.transaction() as transaction:
        transaction.replace(VALIDITY_PERIODS, periods)
    return store.read(VALIDITY_PERIODS)


@job
def field_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per changed field in each product update, with its old and new values."""
    snapshots = read_table(spark, data_dir, "stored_snapshots")
    updates = with_column_exprs(
        scan(
            snapshots, KEY_COLUMNS, ["snapshot_id"], {"before": lag("payload")}
        ).filter("before <> payload"),
        old=product.extract_payload_fields("before"),
        new=product.extract_payload_fields("payload"),
    )
    field_structs = ", ".join(
        f"('{name}' AS field_name, old.{name} AS old_value, new.{name} AS new_value)"
        for name in product.ATTRIBUTES
    )
    changed_fields_expr = f"filter(array({field_structs}), _field -> NOT _field.old_value <=> _field.new_value)"
    diffs = with_column_exprs(updates, differing=changed_fields_expr).selectExpr(
        "*", "differing.field_name = array('source_updated_at') AS timestamp_only"
    )
    return diffs.selectExpr("*", "inline(differing)").select(
        "snapshot_id",
        "field_name",
        *KEY_COLUMNS,
        "batch_id",
        "old_value",
        "new_value",
        "timestamp_only",
    )


@job
def price_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return price changes, ignoring formatting differences and versions with a null price."""
    snapshots = read_table(spark, data_dir, "stored_snapshots")
    priced_snapshots = product.unpack_payload(
        snapshots, ["price", "currency", "unit"]
    ).filter("price IS NOT NULL")
    measures = {"before": lag("(snapshot_id, price, currency, unit)")}
    price_history = scan(
        with_column_exprs(priced_snapshots, price=decimals.as_decimal("price")),
        KEY_COLUMNS,
        ["snapshot_id"],
        measures,
    )
    changed_prices = price_history.filter(
        "before.currency = currency AND before.unit = unit AND before.price <> price"
    )
    # DECIMAL(38,9) subtraction loses the ninth decimal place, so use DECIMAL(37,9) if the values fit.
    exact_diff_expr = (
        "try_cast(price AS DECIMAL(37,9)) - try_cast(before.price AS DECIMAL(37,9))"
    )
    price_diff_expr = (
        f"coalesce(double({exact_diff_expr}), double(price - before.price))"
    )
    return changed_prices.selectExpr(
        "snapshot_id",
        "before.snapshot_id AS previous_snapshot_id",
        *KEY_COLUMNS,
        "created_at AS changed_at",
        "currency",
        "before.price AS old_price",
        "price AS new_price",
        f"try_divide({price_diff_expr}, double(before.price)) AS change_ratio",
    )


@job
def stock_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the periods in which a listed product was out of stock."""
    stock_levels = product.unpack_payload(
        read_table(spark, data_dir, "stored_snapshots"), ["stock"]
    )
    versions = scan(
        with_column_exprs(stock_levels, available=decimals.is_positive("stock")),
        KEY_COLUMNS,
        ["snapshot_id"],
        {
            "before": lag("available"),
            "after": lead("(created_at, stock, available)"),
            "place": running_sum("1"),
        },
        {
            "start": latest(
                "IF(before <=> available, NULL, (snapshot_id, created_at, place))"
            )
        },
    )
    return versions.filter(
        "NOT available AND coalesce(after.available, true)"
    ).selectExpr(
        "start.snapshot_id AS first_snapshot_id",
        *KEY_COLUMNS,
        "start.created_at AS started_at",
        "after.created_at AS ended_at",
        "place - start.place + 1 AS snapshots",
        f"{decimals.as_decimal('after.stock')} AS restocked_to",
    )


@job
def rekeyed_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect products whose id changed, which are logged as one missing and one created row."""
    snapshots, commits = _read_history(spark, data_dir)
    labelled_snapshots = with_column_exprs(
        snapshots, label=product.extract_payload_fields("payload", ["sku", "brand"])
    )
    change_log = rebuild_change_log(labelled_snapshots, commits, "label")
    candidate_groups = aggregate_by(
        change_log.filter("kind IN ('missing', 'created') AND label.sku <> ''"),
        ["run", "supplier", "label"],
        members="count(*)",
        old_external_id="max(IF(kind = 'missing', external_id, NULL))",
        new_external_id="max(IF(kind = 'created', external_id, NULL))",
    )
    is_one_to_one = (
        "members = 2 AND old_external_id IS NOT NULL AND new_external_id IS NOT NULL"
    )
    return candidate_groups.filter(is_one_to_one).select(
        "run.batch_id", "old_external_id", "new_external_id", "supplier", "label.*"
    )


@job
def audit_store(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that products are consistent with the snapshots and commits, e.g. after a restore."""
    snapshots, commits = _read_history(spark, data_dir)
    latest_commits = with_column_exprs(_get_latest_commits(commits), is_current="true")
    hashed_snapshots = snapshots.selectExpr(
        "batch_id", *KEY_COLUMNS, "snapshot_id", f"{_PAYLOAD_HASH} AS digest"
    )
    expected_state = aggregate_by(
        hashed_snapshots.join(latest_commits, _BATCH_KEY, "left"),
        KEY_COLUMNS,
        last_snapshot_id="max(snapshot_id)",
        last_digest="max_by(digest, snapshot_id)",
        live="count(is_current) > 0",
    )
    products = read_table(spark, data_dir, "stored_products")
    actual_state = products.selectExpr(
        *KEY_COLUMNS, "missing", f"{_PAYLOAD_HASH} AS digest"
    )
    checks_expr = """stack(4, 'no_snapshot', last_snapshot_id IS NULL,
                         'no_product', missing IS NULL,
                         'payload_differs', digest <> last_digest,
                         'flag_differs', missing = live) AS (problem, found)"""
    check_results = actual_state.join(
        expected_state, list(KEY_COLUMNS), "full"
    ).selectExpr(*KEY_COLUMNS, checks_expr, "last_snapshot_id")
    return check_results.filter("found").drop("found")
