"""Cluster listings into products using the transitive closure of strong matches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.functions.sql import with_column_exprs, fan_out, aggregate_by
from skuloom.matching import keys
from skuloom.operators.components import find_connected_components
from skuloom.operators.skew import join_lookup
from skuloom.scratch import materialize

CLUSTER_KEY = ("cluster_supplier", "cluster_external_id")


def with_cluster_key(listings: DataFrame) -> DataFrame:
    """Add the ``CLUSTER_KEY`` columns: the smallest listing key in each connected component.

    Most listings have the same hub for all their match keys and resolve immediately. The connected
    components search only has to process the edges between different hubs.
    """
    nodes = with_column_exprs(listings, node="struct(supplier, external_id)")
    node_hubs = materialize(
        aggregate_by(
            _build_hub_edges(nodes), ["node"], hubs="sort_array(collect_set(hub))"
        )
    )
    hub_roots = find_connected_components(
        node_hubs.selectExpr("explode(hubs) AS node", "hubs[0] AS root")
    )
    node_roots = with_column_exprs(node_hubs, hub="hubs[0]").join(
        hub_roots.toDF("hub", "root"), "hub", "left"
    )
    return nodes.join(node_roots, "node", "left").selectExpr(
        *listings.columns,
        "coalesce(root, hub, node).supplier AS cluster_supplier",
        "coalesce(root, hub, node).external_id AS cluster_external_id",
    )


def _build_hub_edges(nodes: DataFrame) -> DataFrame:
    """Build at most three edges per listing, with the same connectivity as the strong matches.

    Within a match key, an *anchor* matches every listing from another supplier. If the key includes
    the brand, all listings are anchors; for the SKU-only key, only those without a brand are. All
    listings that have a match on a key end up connected, so each is linked to the smallest of them,
    the *hub*.
    """
    key_rules = [
        (keys.HAS_SKU_AND_BRAND, keys.sku_key("brand"), "true"),
        (keys.HAS_MANUFACTURER_SKU, keys.MANUFACTURER_SKU_KEY, "true"),
        (keys.HAS_SKU, keys.SKU_KEY, "brand = ''"),
    ]
    keyed_nodes = fan_out(nodes, ["match_key", "anchor"], key_rules)
    key_stats = aggregate_by(
        keyed_nodes,
        ["match_key"],
        shared="min(supplier) <> max(supplier)",
        smallest="min(node)",
        first_anchor="min(IF(anchor, node, NULL))",
        last_anchor="max(IF(anchor, node, NULL))",
    )
    hubs = key_stats.filter("shared AND first_anchor IS NOT NULL").selectExpr(
        "match_key",
        "IF(first_anchor.supplier = last_anchor.supplier, last_anchor.supplier, NULL) AS sole",
        "IF(smallest.supplier = sole, first_anchor, smallest) AS hub",
    )
    candidate_edges = join_lookup(keyed_nodes, hubs, ["match_key"], "inner")
    return candidate_edges.filter("anchor OR NOT supplier <=> sole")
