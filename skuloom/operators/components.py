"""Connected components by alternating large-star and small-star steps (Kiveris et al. 2014)."""

from __future__ import annotations

from collections.abc import Hashable, Iterator
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame

from skuloom.functions.sql import aggregate_by
from skuloom.functions.workers import register_module_by_value
from skuloom.operators.skew import get_group_limit, join_lookup
from skuloom.scratch import materialize

register_module_by_value(__name__)


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the smallest node of their component, given edges ``(node, root)``.

    Nodes are scalars or structs. The smallest node of each component has no output row. The number
    of iterations is logarithmic in the longest path, and the edge count never grows.
    Between iterations each task contracts its local edges, which often speeds up convergence.
    """
    contract_partition = partial(_contract_local_edges, get_group_limit(edges))

    def contract_edges(links: DataFrame) -> DataFrame:
        return materialize(
            links.distinct().mapInArrow(contract_partition, links.schema)
        )

    links = contract_edges(edges.filter("node <> root").select("node", "root"))
    while not _is_star_forest(links):
        links = contract_edges(_small_star(_large_star(links)))
    return links


def _contract_local_edges(
    limit: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for offset in range(0, batch.num_rows, limit):
            star_edges = _union_find(batch.slice(offset, limit).to_pylist())
            yield pa.RecordBatch.from_pylist(star_edges, batch.schema)


def _union_find(edges: list[dict]) -> list[dict]:
    """Return an edge from each non-root node to the smallest node of its component."""
    parents: dict[Hashable, Hashable] = {}

    def find_root(node: Hashable) -> Hashable:
        while parents.setdefault(node, node) != node:
            parents[node] = parents[parents[node]]
            node = parents[node]
        return node

    for edge in edges:
        endpoints = (
            tuple(endpoint.values()) if isinstance(endpoint, dict) else endpoint
            for endpoint in edge.values()
        )
        smaller, larger = sorted(map(find_root, endpoints))
        parents[larger] = smaller
    return [
        {"node": node, "root": root}
        for node in parents
        if (root := find_root(node)) != node
    ]


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the smallest node in its neighbourhood."""
    min_neighbours = aggregate_by(
        edges, ["node"], lowest="min(root)"
    ).withColumnRenamed("node", "root")
    return join_lookup(edges, min_neighbours, ["root"]).selectExpr(
        "node", "coalesce(lowest, root) AS root"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    with_min_neighbour = join_lookup(
        edges, aggregate_by(edges, ["node"], lowest="min(root)"), ["node"]
    )
    return with_min_neighbour.selectExpr(
        "IF(root = lowest, node, root) AS node", "lowest AS root"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node that has a root has exactly one and is not a root itself."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (node, attached)"
    )
    degrees = aggregate_by(
        endpoints, ["node"], attached="bool_or(attached)", links="count(*)"
    )
    return degrees.filter("attached AND links > 1").isEmpty()
