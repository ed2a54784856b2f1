"""Approximate queries using mergeable sketches, for when exact results are too expensive.

Theta sketches retain the smallest hashes of a set, so results are independent of partitioning
and small sets are counted exactly.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skuloom.functions import product
from skuloom.functions.sql import with_column_exprs, aggregate_by, utc_date
from skuloom.jobs import job
from skuloom.operators.pairing import cross_owner_pairs
from skuloom.operators.skew import join_lookup, default_partition_count
from skuloom.plans.assortment import listings_with_sku
from skuloom.scratch import materialize
from skuloom.segments import Table
from skuloom.sources.tables import read_table
from skuloom.store import Store

DAILY_SUMMARIES = Table(
    "daily_summaries",
    ("day DATE", "snapshots BIGINT", "source_keys BINARY", "skus BINARY"),
)

# 2**14 hashes per sketch give a standard error of 0.8%.
_SKETCH_BITS = 14

# With two hashes per band, the false negative rate is about one in a million at a Jaccard
# similarity of 0.3, and the false positive rate is about one in seventy at 0.05.
_NUM_BANDS = 200
_MIN_MATCHING_BANDS = 3


def daily_summaries(snapshots: DataFrame) -> DataFrame:
    """Return one row per UTC day with its snapshot count and product and SKU sketches."""
    # Values are hashed first because the sketch would ignore the empty SKU.
    return aggregate_by(
        with_column_exprs(
            product.unpack_payload(snapshots, ["sku"]), day=utc_date("created_at")
        ),
        ["day"],
        snapshots="count(*)",
        source_keys=f"theta_sketch_agg(xxhash64(supplier, external_id), {_SKETCH_BITS})",
        skus=f"theta_sketch_agg(xxhash64(sku), {_SKETCH_BITS})",
    )


def estimate_range(store: Store, start_date: date, end_date: date) -> DataFrame:
    """Estimate distinct products and SKUs in an inclusive date range from stored summaries."""
    return _estimate_distinct_counts(
        store.read(DAILY_SUMMARIES).filter(F.col("day").between(start_date, end_date)),
        [],
    )


def _estimate_distinct_counts(
    summaries: DataFrame, group_keys: Sequence[str]
) -> DataFrame:
    def estimate_distinct(sketch_col: str) -> str:
        return f"theta_sketch_estimate(theta_union_agg({sketch_col}, {_SKETCH_BITS}))"

    return aggregate_by(
        summaries,
        group_keys,
        snapshots="coalesce(sum(snapshots), 0)",
        unique_source_keys=estimate_distinct("source_keys"),
        unique_normalized_skus=estimate_distinct("skus"),
    )


@job
def approx_unique_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate distinct products and SKUs per day and overall, storing one summary per day."""
    store = Store(spark, output_dir)
    with store.transaction() as txn:
        snapshots = read_table(spark, data_dir, "stored_snapshots")
        txn.replace(DAILY_SUMMARIES, daily_summaries(snapshots))
    summaries = store.read(DAILY_SUMMARIES)
    daily_counts = _estimate_distinct_counts(
        with_column_exprs(summaries, period="string(day)"), ["period"]
    )
    return daily_counts.unionByName(
        with_column_exprs(_estimate_distinct_counts(summaries, []), period="'all'")
    )


@job
def approx_similar_suppliers(
    spark: SparkSession, data_dir: str, min_overlap: float = 0.2
) -> DataFrame:
    """Find suppliers with similar SKU sets without an all-pairs comparison.

    MinHash LSH generates candidate pairs, and theta sketches estimate their Jaccard similarity.
    """
    listings = listings_with_sku(spark, data_dir)
    supplier_skus = materialize(listings.selectExpr("supplier", "xxhash64(sku) AS sku"))
    # Range partitioning co-locates a supplier's rows, so bands are aggregated before the shuffle.
    partitioned = supplier_skus.repartitionByRange(
        default_partition_count(supplier_skus), "supplier", "sku"
    )
    signatures = aggregate_by(
        partitioned.selectExpr("*", f"explode(sequence(1, {_NUM_BANDS})) AS band"),
        ["supplier", "band"],
        first="min(xxhash64(sku, band))",
        second="min(xxhash64(sku, -band))",
    )
    band_matches = cross_owner_pairs(
        materialize(signatures), ["band", "first", "second"], "supplier"
    )
    pairs = band_matches.selectExpr(
        "a.supplier AS supplier_a", "b.supplier AS supplier_b"
    )
    candidate_pairs = (
        pairs.groupBy(*pairs.columns).count().filter(f"count >= {_MIN_MATCHING_BANDS}")
    )
    sketches = aggregate_by(supplier_skus, ["supplier"], sketch="theta_sketch_agg(sku)")
    for side in "ab":
        side_sketches = sketches.toDF(f"supplier_{side}", f"sketch_{side}")
        candidate_pairs = join_lookup(
            candidate_pairs, side_sketches, [f"supplier_{side}"], "inner"
        )
    intersection_size, union_size = (
        f"theta_sketch_estimate({operation}(sketch_a, sketch_b))"
        for operation in ("theta_intersection", "theta_union")
    )
    similarities = candidate_pairs.selectExpr(
        "supplier_a",
        "supplier_b",
        f"least({intersection_size} / {union_size}, 1) AS jaccard_estimate",
    )
    return similarities.filter(f"jaccard_estimate >= {min_overlap}D")
