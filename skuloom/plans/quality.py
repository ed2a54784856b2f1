"""Data quality checks on landed supplier rows: validation, normalization and schema drift."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions import json_tokens, product
from skuloom.functions.product import KEY_COLUMNS
from skuloom.functions.sql import (
    with_column_exprs,
    with_column_exprs_once,
    literals,
    aggregate_by,
)
from skuloom.jobs import job
from skuloom.layout import QUARANTINE
from skuloom.operators import gate
from skuloom.operators.changes import assign_commits
from skuloom.operators.gate import LANDED_ROW_KEY
from skuloom.operators.sequences import group_sum, lag, running_sum, scan
from skuloom.scratch import materialize
from skuloom.segments import sum_net_amounts
from skuloom.sources.batches import validate_batches, staged_rows
from skuloom.sources.tables import read_table
from skuloom.store import Store

# A separate quarantine table, so rerunning the audit does not overwrite violations from ingestion.
ROW_VIOLATIONS = replace(QUARANTINE, name="row_violations")


def _read_feed_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feed_rows").drop("fetched_at")


@job
def row_violations(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return all violations in the landed rows and quarantine invalid rows with their raw item."""
    store = Store(spark, output_dir)
    with store.transaction() as txn:
        checked_rows = gate.check_landed_rows(_read_feed_rows(spark, data_dir))
        txn.replace(ROW_VIOLATIONS, gate.explode_violations(checked_rows))
    return store.read(ROW_VIOLATIONS).drop("item")


@job
def normalize_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize loosely typed landed rows to the canonical product schema."""
    products = gate.get_valid_products(_read_feed_rows(spark, data_dir))
    return products.selectExpr(
        *LANDED_ROW_KEY, *KEY_COLUMNS, *product.typed_attributes()
    )


@job
def product_fingerprints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the natural key, stored payload and fingerprint of each normalized row."""
    products = with_column_exprs(
        gate.get_valid_products(_read_feed_rows(spark, data_dir)),
        payload=product.payload(),
    )
    return products.selectExpr(
        *LANDED_ROW_KEY,
        f"{product.source_key()} AS source_key",
        "payload",
        f"{product.fingerprint('payload')} AS fingerprint",
    )


@job
def batch_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each batch can be committed, with its landed and staged counts."""
    checked_rows = gate.check_landed_rows(_read_feed_rows(spark, data_dir)).select(
        *gate.LANDED_PAGE_KEY, "faults"
    )
    return validate_batches(
        read_table(spark, data_dir, "crawl_batches"), materialize(checked_rows)
    ).select(
        "batch_id",
        "supplier",
        "verdict",
        "first_bad_page",
        "pages_landed",
        "rows_landed",
        "pages_staged",
        "rows_staged",
    )


@job
def carry_over_staged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each staged row's commit and order within it, including rows from failed batches."""
    rows = gate.check_landed_rows(_read_feed_rows(spark, data_dir))
    checked_rows = materialize(rows.select(*LANDED_ROW_KEY, "external_id", "faults"))
    validated_batches = materialize(
        validate_batches(read_table(spark, data_dir, "crawl_batches"), checked_rows)
    )
    assigned_batches = materialize(
        assign_commits(validated_batches, "verdict = 'accepted'")
    )
    staged = with_column_exprs(
        staged_rows(checked_rows, assigned_batches),
        taker="coalesce(applied_in.batch_id, batch_id)",
    )
    numbered = scan(
        staged, ["taker"], ["run", "page", "ordinal"], {"place": running_sum("1")}
    )
    return numbered.selectExpr(
        *LANDED_ROW_KEY,
        *KEY_COLUMNS,
        "applied_in.batch_id AS commit_batch_id",
        "IF(applied_in IS NULL, NULL, place) AS commit_order",
    )


@job
def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each supplier's fields: JSON types and present, absent, null and empty counts."""
    rows = _read_feed_rows(spark, data_dir).dropDuplicates(list(LANDED_ROW_KEY))
    parsed = with_column_exprs_once(rows, sent=json_tokens.parse("item"))
    # Append a null-key sentinel member to every object to count the objects per supplier.
    sentinel = "named_struct('key', string(NULL), 'value', string(NULL))"
    members_expr = f"inline(array_append({json_tokens.members('sent')}, {sentinel}))"
    field_values = parsed.selectExpr(
        "supplier", f"{members_expr} AS (field_name, value)"
    )
    type_counts = aggregate_by(
        with_column_exprs(field_values, json_type=json_tokens.type_name("value")),
        ["supplier", "field_name", "json_type"],
        sent="count(*)",
        empty=f"count_if(value = {json_tokens.EMPTY_STRING})",
    )
    field_stats = aggregate_by(
        type_counts,
        ["supplier", "field_name"],
        rows_present="sum(sent)",
        rows_null="sum(IF(json_type = 'null', sent, 0))",
        rows_empty="sum(empty)",
        json_types="sort_array(collect_list(json_type))",
    )
    object_count_agg = {"objects": group_sum("IF(field_name IS NULL, rows_present, 0)")}
    with_totals = scan(
        materialize(field_stats), ["supplier"], ["field_name"], object_count_agg
    )
    return with_totals.filter("field_name IS NOT NULL").selectExpr(
        "supplier",
        "field_name",
        f"""CASE WHEN field_name IN ({literals(product.REQUIRED_FIELDS)}) THEN 'required'
                 WHEN field_name IN ({literals(product.FIELDS)}) THEN 'optional'
                 ELSE 'unknown' END AS field_role""",
        "rows_present",
        "objects - rows_present AS rows_absent",
        "rows_null",
        "rows_empty",
        "json_types",
    )


@job
def feed_schema_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect fields added to or removed from a supplier's feed between consecutive batches.

    Batches are compared field by field, so only the differences are collected into arrays.
    """
    parsed = with_column_exprs_once(
        _read_feed_rows(spark, data_dir), sent=json_tokens.parse("item")
    )
    objects = parsed.filter(f"{json_tokens.type_name('sent')} = 'object'")
    key_lists = objects.selectExpr(
        "batch_id", f"{json_tokens.keys('sent')} AS keys"
    ).distinct()
    fields = key_lists.selectExpr("batch_id", "explode_outer(keys) AS field")
    fields = materialize(fields.distinct())
    batches = read_table(spark, data_dir, "crawl_batches").join(
        fields, "batch_id", "left_semi"
    )
    lag_columns = {"previous_batch_id": lag("batch_id")}
    batch_pairs = scan(
        materialize(batches), ["supplier"], ["created_at", "batch_id"], lag_columns
    )
    pair_columns = ["batch_id", "supplier", "previous_batch_id"]
    pair_sides = batch_pairs.filter("previous_batch_id IS NOT NULL").selectExpr(
        *pair_columns, "stack(2, batch_id, 1, previous_batch_id, -1) AS (side, change)"
    )
    present_fields = fields.filter("field IS NOT NULL").withColumnRenamed(
        "batch_id", "side"
    )
    drift = aggregate_by(
        sum_net_amounts(present_fields.join(pair_sides, "side").drop("side"), "change"),
        pair_columns,
        added_fields="sort_array(collect_list(IF(change > 0, field, NULL)))",
        removed_fields="sort_array(collect_list(IF(change < 0, field, NULL)))",
    )
    required_fields = literals(product.REQUIRED_FIELDS)
    return with_column_exprs(
        drift, breaking=f"arrays_overlap(removed_fields, array({required_fields}))"
    )
