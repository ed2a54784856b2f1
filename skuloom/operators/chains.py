"""Traverse pagination chains of any length by following next-page links from a start page."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.functions.workers import make_arrow_udf, register_module_by_value
from skuloom.operators.skew import find_skewed_groups, join_lookup
from skuloom.scratch import materialize

register_module_by_value(__name__)

PAGE_KEY = ["request_id", "page"]


def traverse_pages(start_pages: DataFrame, links: DataFrame) -> DataFrame:
    """Return the pages that each request visits, as ``(request_id, step, page, is_last)``.

    ``start_pages`` has ``(request_id, start_page)`` and ``links`` has
    ``(request_id, page, next_page)``. Traversal stops at a page without a link, or just before
    revisiting a page. A request whose links fit in one task is traversed in that task; larger
    requests use distributed pointer doubling.
    """
    start_pages = start_pages.select("request_id", "start_page")
    links = links.filter("next_page IS NOT NULL").select(*PAGE_KEY, "next_page")
    skewed_groups = find_skewed_groups(links, ["request_id"])
    if skewed_groups is None:
        return _traverse_in_tasks(start_pages, links)
    skewed_requests = skewed_groups.select("_group.request_id")

    def filter_inputs(join_type: str) -> list[DataFrame]:
        return [
            rows.join(skewed_requests, "request_id", join_type)
            for rows in (start_pages, links)
        ]

    return _traverse_in_tasks(*filter_inputs("left_anti")).unionByName(
        _traverse_by_pointer_doubling(*filter_inputs("left_semi"))
    )


def _follow(page: int | None, pages: list[int], next_pages: list[int]) -> list[int]:
    successors = dict(zip(pages, next_pages, strict=True))
    path = {}
    while page is not None and page not in path:
        path[page] = None
        page = successors.get(page)
    return list(path)


def _traverse_in_tasks(start_pages: DataFrame, links: DataFrame) -> DataFrame:
    requests = aggregate_by(
        start_pages.unionByName(links, allowMissingColumns=True),
        ["request_id"],
        start_page="max(start_page)",
        links="collect_list(IF(page IS NULL, NULL, struct(page, next_page)))",
        consecutive="""count(page) = 0 OR (
            count(page) = count_if(next_page = try_add(page, 1)) AND min(page) = max(start_page)
            AND max(next_page) = try_add(min(page), count(page)))""",
    )
    # Most chains are consecutive page numbers. Only the rest are traversed in the Python UDF.
    consecutive_path = F.expr(
        "IF(consecutive, sequence(start_page, start_page + size(links)), NULL)"
    )
    link_columns = (
        F.expr(f"IF(consecutive, NULL, links.{field})")
        for field in ("page", "next_page")
    )
    follow_links_udf = make_arrow_udf(_follow, ArrayType(LongType()))
    path = F.coalesce(consecutive_path, follow_links_udf("start_page", *link_columns))
    paths = with_column_exprs(
        requests.select("request_id", path.alias("path")), steps="size(path)"
    )
    steps = paths.selectExpr("request_id", "steps", "posexplode(path) AS (at, page)")
    return steps.selectExpr(
        "request_id", "at + 1 AS step", "page", "at + 1 = steps AS is_last"
    )


def _traverse_by_pointer_doubling(
    start_pages: DataFrame, links: DataFrame
) -> DataFrame:
    """Traverse chains by doubling the known path length and the hops per link on each iteration."""
    visited = start_pages.selectExpr("request_id", "start_page AS page", "1L AS step")
    hops = 1
    while True:
        successors = visited.join(links, PAGE_KEY).selectExpr(
            "request_id", "next_page AS page", f"step + {hops} AS step"
        )
        visited = materialize(
            aggregate_by(visited.unionByName(successors), PAGE_KEY, step="min(step)")
        )
        hops *= 2
        if visited.filter(f"step = {hops}").isEmpty():
            break
        next_links = links.selectExpr(
            "request_id", "page AS next_page", "next_page AS target"
        )
        doubled_links = links.join(next_links, ["request_id", "next_page"])
        links = materialize(doubled_links.selectExpr(*PAGE_KEY, "target AS next_page"))
    paths = join_lookup(
        visited,
        aggregate_by(visited, ["request_id"], steps="max(step)"),
        ["request_id"],
    )
    return paths.selectExpr(
        "request_id", "int(step) AS step", "page", "step = steps AS is_last"
    )
