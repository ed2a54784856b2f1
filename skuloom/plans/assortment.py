"""Cross-supplier assortment analysis: master products, best offers, overlaps and conflicts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions import decimals
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.jobs import job
from skuloom.matching.clusters import CLUSTER_KEY, with_cluster_key
from skuloom.matching.rules import MATCH_FIELDS, get_live_listings
from skuloom.operators.pairing import cross_owner_pairs
from skuloom.operators.skew import join_lookup
from skuloom.scratch import materialize
from skuloom.segments import Table
from skuloom.sources.tables import read_table
from skuloom.store import Store

_VOTED_FIELDS = ("name", "brand", "sku", "manufacturer_sku")

MASTER_PRODUCTS = Table(
    "master_products",
    (
        *(f"{name} STRING" for name in (*CLUSTER_KEY, *_VOTED_FIELDS)),
        "offers BIGINT",
        "brands BIGINT",
    ),
)
MASTER_OFFERS = Table(
    "master_offers", tuple(f"{name} STRING" for name in (*KEY_COLUMNS, *CLUSTER_KEY))
)


def _load_clustered_listings(
    spark: SparkSession, data_dir: str, *extra_fields: str
) -> DataFrame:
    products = read_table(spark, data_dir, "stored_products")
    return with_cluster_key(
        materialize(get_live_listings(products, [*MATCH_FIELDS, *extra_fields]))
    )


def listings_with_sku(spark: SparkSession, data_dir: str) -> DataFrame:
    products = read_table(spark, data_dir, "stored_products")
    return get_live_listings(products, ["sku", "brand"]).filter("sku <> ''")


@job
def product_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group all offers into real-world products by following strong matches transitively."""
    members = _load_clustered_listings(spark, data_dir).select(
        *KEY_COLUMNS, *CLUSTER_KEY
    )
    cluster_sizes = aggregate_by(
        members,
        CLUSTER_KEY,
        cluster_size="count(*)",
        cluster_suppliers="count(DISTINCT supplier)",
    )
    return join_lookup(members, cluster_sizes, CLUSTER_KEY, "inner")


@job
def master_catalog(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge each cluster into a master product with its most common name, brand and SKUs."""
    members = _load_clustered_listings(spark, data_dir)
    field_values = members.unpivot(
        list(CLUSTER_KEY), list(_VOTED_FIELDS), "field", "value"
    )
    value_counts = aggregate_by(
        field_values, [*CLUSTER_KEY, "field", "value"], votes="count(*)"
    )

    def most_common_value_expr(field: str) -> str:
        sort_key = (
            f"IF(field = '{field}' AND value <> '', (-votes AS rank, value), NULL)"
        )
        return f"coalesce(min({sort_key}).value, '')"

    master_products = aggregate_by(
        value_counts,
        CLUSTER_KEY,
        **{field: most_common_value_expr(field) for field in _VOTED_FIELDS},
        offers="sum(IF(field = 'name', votes, 0))",
        brands="count_if(field = 'brand' AND value <> '')",
    )
    store = Store(spark, output_dir)
    with store.transaction() as txn:
        txn.replace(MASTER_PRODUCTS, master_products)
        txn.replace(MASTER_OFFERS, members)
    return store.read(MASTER_PRODUCTS)


@job
def best_offers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the cheapest offer in stock for each matched product, per currency and unit."""
    members = with_column_exprs(
        _load_clustered_listings(spark, data_dir, "price", "currency", "stock", "unit"),
        price=decimals.as_decimal("price"),
        stock=decimals.as_decimal("stock"),
    )
    cheapest_offer = "min(struct(price, supplier, external_id))"
    return aggregate_by(
        members.filter("price > 0 AND stock > 0 AND currency <> ''"),
        [*CLUSTER_KEY, "currency", "unit"],
        offers="count(*)",
        best_supplier=f"{cheapest_offer}.supplier",
        best_external_id=f"{cheapest_offer}.external_id",
        best_price="min(price)",
        highest_price="max(price)",
        total_stock="try_sum(stock)",
    )


@job
def brand_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List pairs of brands that conflict on shared SKUs, a sign of aliases or incorrect SKUs.

    Product pairs are counted without being generated: the two brands' listing counts are
    multiplied per SKU, then the same-supplier pairs are subtracted.
    """
    branded_listings = listings_with_sku(spark, data_dir).filter("brand <> ''")
    scoped_listings = branded_listings.selectExpr(
        "sku", "brand", "explode(array(NULL, supplier)) AS within"
    )
    listing_counts = aggregate_by(
        scoped_listings, ["sku", "within", "brand"], listings="count(*)"
    )
    brand_columns = ["brand_a", "brand_b"]
    brand_pairs = cross_owner_pairs(
        materialize(listing_counts), ["sku", "within"], "brand"
    )
    pairs_per_sku = aggregate_by(
        with_column_exprs(brand_pairs, brand_a="a.brand", brand_b="b.brand"),
        [*brand_columns, "sku"],
        pairs="sum(IF(within IS NULL, 1, -1) * a.listings * b.listings)",
    )
    return aggregate_by(
        pairs_per_sku.filter("pairs > 0"),
        brand_columns,
        product_pairs="sum(pairs)",
        shared_skus="count(*)",
        first_sku="min(sku)",
    )


@job
def duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find SKUs that one supplier lists under several ids, a cause of ties in matching."""
    listings = materialize(listings_with_sku(spark, data_dir))
    duplicates = aggregate_by(
        listings,
        ["supplier", "sku"],
        listings="count(*)",
        external_ids="sort_array(collect_list(external_id))",
        brands="count(DISTINCT nullif(brand, ''))",
    ).filter("listings > 1")
    sku_totals = aggregate_by(listings, ["sku"], products="count(*)")
    return join_lookup(duplicates, sku_totals, ["sku"], "inner").selectExpr(
        "* EXCEPT (products)", "products - listings AS other_products"
    )


@job
def filler_skus(spark: SparkSession, data_dir: str, min_brands: int = 3) -> DataFrame:
    """Find placeholder SKUs that cause matches but span too many brands to identify a product."""
    return aggregate_by(
        listings_with_sku(spark, data_dir),
        ["sku"],
        listings="count(*)",
        suppliers="count(DISTINCT supplier)",
        brands="count(DISTINCT nullif(brand, ''))",
        brandless_listings="count_if(brand = '')",
    ).filter(f"brands >= {min_brands}")


@job
def supplier_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the SKU overlap between pairs of suppliers, to find second sources and resellers."""
    supplier_skus = materialize(
        listings_with_sku(spark, data_dir).select("supplier", "sku").distinct()
    )
    skus_with_totals = join_lookup(
        supplier_skus,
        aggregate_by(supplier_skus, ["supplier"], skus="count(*)"),
        ["supplier"],
        "inner",
    )
    overlaps = aggregate_by(
        cross_owner_pairs(skus_with_totals, ["sku"], "supplier"),
        ["a", "b"],
        skus="count(*)",
    )
    return overlaps.selectExpr(
        "a.supplier AS supplier_a",
        "b.supplier AS supplier_b",
        "a.skus AS skus_a",
        "b.skus AS skus_b",
        "skus AS shared_skus",
        "skus / (a.skus + b.skus - skus) AS jaccard",
    )
