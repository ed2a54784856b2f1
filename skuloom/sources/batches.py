"""Validation and staging of raw row batches landed by source plug-ins."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.functions.sql import with_column_exprs, aggregate_by
from skuloom.operators.changes import run_struct
from skuloom.operators.gate import LANDED_PAGE_KEY
from skuloom.operators.sequences import running_sum, scan


def validate_batches(batches: DataFrame, validated_rows: DataFrame) -> DataFrame:
    """Add each batch's ``run``, ``verdict``, and counts of landed and staged pages and rows.

    An already committed batch is a duplicate and stages nothing. A batch with an invalid row is
    rejected and stages only the pages before the first invalid one. A valid batch is accepted if it
    was fully fetched, and marked interrupted otherwise.
    """
    page_stats = aggregate_by(
        validated_rows,
        LANDED_PAGE_KEY,
        items="count(*)",
        bad="bool_or(size(faults) > 0)",
    )
    count_exprs = {
        "pages_landed": "count(*)",
        "rows_landed": "sum(items)",
        "pages_staged": "count_if(bad_so_far = 0)",
        "rows_staged": "sum(IF(bad_so_far = 0, items, 0))",
    }
    batch_stats = aggregate_by(
        scan(
            page_stats, ["batch_id"], ["page"], {"bad_so_far": running_sum("int(bad)")}
        ),
        ["batch_id"],
        first_bad_page="min(IF(bad, page, NULL))",
        last_staged_page="max(IF(bad_so_far = 0, page, NULL))",
        **count_exprs,
    )
    return with_column_exprs(
        batches.join(batch_stats, "batch_id", "left").fillna(0, list(count_exprs)),
        run=run_struct(),
        verdict="""CASE WHEN status = 'committed' THEN 'duplicate'
                        WHEN first_bad_page IS NOT NULL THEN 'rejected'
                        WHEN status = 'fetched' THEN 'accepted'
                        ELSE 'interrupted' END""",
        first_bad_page="IF(status = 'committed', NULL, first_bad_page)",
        pages_staged="IF(status = 'committed', 0, pages_staged)",
        rows_staged="IF(status = 'committed', 0, rows_staged)",
    )


def staged_rows(validated_rows: DataFrame, validated_batches: DataFrame) -> DataFrame:
    """Return the rows to stage, joined with the columns of their validated batch."""
    new_batches = validated_batches.filter("verdict <> 'duplicate'")
    return (
        validated_rows.drop("supplier")
        .join(new_batches, "batch_id")
        .filter("page <= last_staged_page")
    )
