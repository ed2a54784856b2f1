"""Key lookups of products and their versions in a store seeded with imported history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.functions.product import KEY_COLUMNS
from skuloom.jobs import job
from skuloom.layout import PRODUCTS, SNAPSHOTS
from skuloom.operators.skew import groups_within
from skuloom.plans.commit import seed_history
from skuloom.plans.ingest import ingest, open_seeded_store
from skuloom.plans.reviews import with_product_key
from skuloom.plans.views import with_version_numbers
from skuloom.scratch import materialize_with_metrics
from skuloom.segments import Table, collect_lookup_keys
from skuloom.sources.tables import read_table, read_tables
from skuloom.store import Store

# Hashes are 8 bytes regardless of key length, so this many can be broadcast to filter a scan.
_MAX_BROADCAST_HASHES = 1_000_000
_KEY_HASH = f"xxhash64({', '.join(KEY_COLUMNS)})"


def look_up_products(store: Store, source_keys: DataFrame) -> DataFrame:
    """Return the state and all versions of each distinct ``source_key`` (supplier:external_id).

    A key without versions gets one row with ``version_no`` 0. For up to a few thousand keys, reads
    are pruned to matching buckets and row groups; up to a million, only matching rows are shuffled.
    """
    requested_keys, metrics = materialize_with_metrics(
        with_product_key(source_keys.select("source_key").dropna().distinct())
    )
    key_filter = collect_lookup_keys(requested_keys.dropna(), KEY_COLUMNS)
    filters_full_key = key_filter and len(key_filter.columns) == len(KEY_COLUMNS)

    def read_prefiltered(table: Table) -> DataFrame:
        df = store.read(table, key_filter)
        if filters_full_key or metrics["rows"] > _MAX_BROADCAST_HASHES:
            return df
        key_hashes = requested_keys.selectExpr(f"{_KEY_HASH} AS _asked").hint(
            "broadcast"
        )
        return df.join(key_hashes, F.expr(f"{_KEY_HASH} = _asked"), "left_semi")

    history = read_prefiltered(SNAPSHOTS).join(
        requested_keys, list(KEY_COLUMNS), "left_semi"
    )
    with groups_within(store.size(SNAPSHOTS)):
        versions = with_version_numbers(history)
    current_products = read_prefiltered(PRODUCTS).selectExpr(
        *KEY_COLUMNS, "payload AS current", "missing"
    )
    return (
        requested_keys.join(current_products, list(KEY_COLUMNS), "left")
        .join(versions, list(KEY_COLUMNS), "left")
        .selectExpr(
            "source_key",
            "int(coalesce(version_no, 0)) AS version_no",
            "run.batch_id",
            "payload",
            "decode(missing, true, 'missing', false, 'live', 'unknown') AS product_state",
            "coalesce(payload = current, false) AS equals_current",
        )
    )


@job
def lookup_products(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    source_key: str | None = None,
) -> DataFrame:
    """Import stored history, ingest batches, and look up the products in manually created reviews.

    If ``source_key`` is given, look up only that product instead.
    """
    store = open_seeded_store(spark, data_dir, output_dir)
    seed_history(store, read_table(spark, data_dir, "stored_snapshots"))
    ingest(
        store, *read_tables(spark, data_dir, "feed_rows", "crawl_batches"), matcher=None
    )
    if source_key is None:
        requested_keys = read_table(spark, data_dir, "review_actions").filter(
            "action_kind = 'add'"
        )
    else:
        requested_keys = spark.sql("SELECT ? AS source_key", args=[source_key])
    return look_up_products(Store(spark, store.location), requested_keys)
