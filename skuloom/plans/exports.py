"""Bulk loads of the public catalogs' export files."""

from __future__ import annotations

from dataclasses import replace
from functools import reduce
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from skuloom.functions import product
from skuloom.functions.sql import with_column_exprs, literal, literals, aggregate_by
from skuloom.jobs import job
from skuloom.operators.skew import semi_join, join_lookup
from skuloom.scratch import materialize, materialize_with_metrics
from skuloom.segments import Table
from skuloom.sources import exports
from skuloom.sources.catalogs import (
    DESCRIPTION_COLUMNS,
    CatalogRegistry,
    to_supplier_rows,
)
from skuloom.sources.tables import read_table
from skuloom.store import Store

MAX_PAGE_SIZE = 100

_LINEAGE_SCHEMA = ("export_id BIGINT", "line_no BIGINT")

CATALOG_PRODUCTS = Table(
    "catalog_products",
    (
        "source_slug STRING",
        "external_id STRING",
        *(f"{field} STRING" for field in DESCRIPTION_COLUMNS),
        "records BIGINT",
    ),
    key=("source_slug", "external_id"),
    partition_by=("source_slug",),
)
SKIPPED_LINES = Table(
    "skipped_export_lines",
    ("source_slug STRING", "file STRING", "skip_reason STRING", "line STRING"),
    optional=_LINEAGE_SCHEMA,
)
LOADED_FILES = Table("loaded_export_files", ("file STRING",))

# Products and quarantined lines from both formats, with lineage back to the archived line.
_FILE_COLUMNS = ("export_id", "source_slug", "file_format")
TRACED_PRODUCTS = replace(
    CATALOG_PRODUCTS,
    name="traced_products",
    optional=(*_LINEAGE_SCHEMA, "file_format STRING"),
)
TRACED_QUARANTINE = Table(
    "traced_quarantine",
    (
        *_LINEAGE_SCHEMA,
        *(
            f"{name} STRING"
            for name in (*_FILE_COLUMNS[1:], "fate", "skip_reason", "line")
        ),
    ),
)
LINE_OUTCOMES = (
    "unregistered",
    "header",
    "blank",
    "malformed",
    "skipped",
    "superseded",
    "loaded",
)

_INTEGER_PATTERN = literal(r"\A[+-]?\d+\z")
_MODIFIED_AT_EXPR = (
    f"try_cast(regexp_substr(source_updated_at, {_INTEGER_PATTERN}) AS DECIMAL(38,0))"
)


def parse_export_lines(
    lines: DataFrame, file_format: str, registry: CatalogRegistry
) -> DataFrame:
    """Parse each line into a normalized product, or set its ``skip_reason``."""
    parsed_lines = _as_products(registry.located(lines), file_format)
    return with_column_exprs(
        parsed_lines, skip_reason="IF(base_url IS NULL, 'unregistered', skip_reason)"
    )


def _as_products(lines_with_source: DataFrame, file_format: str) -> DataFrame:
    supplier_rows = to_supplier_rows(
        exports.with_records(lines_with_source, file_format)
    )
    filled_rows = supplier_rows.fillna(
        "", [field for field in product.ATTRIBUTES if field != "price"]
    )
    return with_column_exprs(product.normalize_text_fields(filled_rows), records="1L")


def get_latest_products(products: DataFrame) -> DataFrame:
    """Deduplicate to the most recently modified record per product, breaking ties by content."""
    latest_expr = f"max(struct({_MODIFIED_AT_EXPR} AS modified, name, brand, url, source_updated_at, sku))"
    latest_records = aggregate_by(
        products, CATALOG_PRODUCTS.key, newest=latest_expr, records="sum(records)"
    )
    return latest_records.select(*CATALOG_PRODUCTS.key, "newest.*", "records")


def load_exports(
    store: Store,
    export_dir: str,
    file_format: str,
    registry: CatalogRegistry,
    archive: DataFrame | None = None,
) -> None:
    """Upsert the export files in ``export_dir`` into the store, skipping files already loaded.

    Each line is parsed into a record or quarantined with its skip reason and file. If the files
    were restored from ``archive``, quarantined lines also get their export id and line number.
    """
    lines = exports.read_export_lines(store.spark, export_dir, file_format)
    with store.transaction() as changes:
        new_lines = lines.join(store.read(LOADED_FILES), "file", "left_anti")
        parsed_lines, metrics = materialize_with_metrics(
            parse_export_lines(new_lines, file_format, registry).selectExpr(
                *CATALOG_PRODUCTS.key,
                *DESCRIPTION_COLUMNS,
                "records",
                "file",
                "skip_reason",
                "IF(skip_reason IS NULL, NULL, line) AS line",
            )
        )
        if not metrics["rows"]:
            return
        incoming_products = CATALOG_PRODUCTS.conform(
            parsed_lines.filter("skip_reason IS NULL")
        )
        existing_products = semi_join(
            store.read(CATALOG_PRODUCTS), incoming_products, CATALOG_PRODUCTS.key
        )
        changes.upsert(
            CATALOG_PRODUCTS,
            get_latest_products(incoming_products.unionByName(existing_products)),
        )
        skipped_lines = parsed_lines.filter("skip_reason IS NOT NULL")
        if archive is not None:
            # Identical lines from a source share an outcome, so source and text suffice as join keys.
            join_keys = ["source_slug", "line"]
            skip_reasons = aggregate_by(
                skipped_lines,
                join_keys,
                skip_reason="min(skip_reason)",
                file="min(file)",
            )
            skipped_lines = join_lookup(
                exports.get_archived_records(archive, file_format),
                skip_reasons,
                join_keys,
                "inner",
            )
        changes.append(SKIPPED_LINES, skipped_lines)
        changes.append(LOADED_FILES, parsed_lines.select("file").distinct())


def _restore_and_load_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None, file_format: str
) -> DataFrame:
    """Restore archived exports to files in the store directory if not yet done, then load them."""
    store = Store(spark, output_dir)
    mark_key = f"restored_{file_format}_exports"
    lines = read_table(spark, data_dir, "catalog_export_lines")
    if not store.mark(mark_key):
        with store.transaction() as changes:
            export_dir = f"exports/{file_format}-{uuid4().hex}"
            exports.write_export_files(
                lines, file_format, f"{store.location}/{export_dir}"
            )
            changes.set_mark(mark_key, export_dir)
    registry = CatalogRegistry(read_table(spark, data_dir, "catalog_sources"))
    load_exports(
        store, f"{store.location}/{store.mark(mark_key)}", file_format, registry, lines
    )
    return store.read(CATALOG_PRODUCTS)


@job
def load_jsonl_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the JSONL exports, keeping the latest record per source and product code."""
    return _restore_and_load_exports(spark, data_dir, output_dir, "jsonl")


@job
def load_csv_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load and deduplicate CSV exports, keeping codes as strings and quarantining malformed lines."""
    return _restore_and_load_exports(spark, data_dir, output_dir, "csv")


def load_archive(
    store: Store, archive: DataFrame, registry: CatalogRegistry
) -> DataFrame:
    """Load archived lines of all formats, quarantine invalid ones, and return the classified lines."""
    lines = materialize(_classify_lines(archive, registry))
    valid_records = lines.filter("fate IS NULL")
    key_columns = CATALOG_PRODUCTS.key
    # Bitwise NOT reverses the ordering, so ties on content go to the lowest export id and line number.
    rank_expr = f"struct({_MODIFIED_AT_EXPR}, name, brand, url, source_updated_at, ~export_id, ~line_no)"
    latest_expr = f"max_by(struct({', '.join(DESCRIPTION_COLUMNS)}, export_id, line_no, file_format), {rank_expr})"
    with store.transaction() as changes:
        latest_records = aggregate_by(
            valid_records, key_columns, winner=latest_expr, records="count(*)"
        )
        changes.replace(TRACED_PRODUCTS, latest_records.select("*", "winner.*"))
        changes.replace(TRACED_QUARANTINE, lines.filter("fate <> 'header'"))
    return lines


@job
def reconcile_exports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the exports of both formats into one table and reconcile line counts per file.

    Loaded and quarantined lines are counted from the output tables. The job fails if the counts
    do not reconcile with the number of input lines.
    """
    store = Store(spark, output_dir)
    registry = CatalogRegistry(read_table(spark, data_dir, "catalog_sources"))
    lines = load_archive(
        store, read_table(spark, data_dir, "catalog_export_lines"), registry
    )
    products = store.read(TRACED_PRODUCTS)
    outcome_dfs = (
        lines.selectExpr(
            *_FILE_COLUMNS,
            "decode(fate, NULL, 'record', 'header', fate) AS fate",
            "copies",
        ),
        store.read(TRACED_QUARANTINE).selectExpr(*_FILE_COLUMNS, "fate", "NULL"),
        products.selectExpr(*_FILE_COLUMNS, "'loaded'", "NULL"),
    )
    count_exprs = {
        outcome: f"count_if(fate = '{outcome}')" for outcome in LINE_OUTCOMES
    }
    count_exprs["superseded"] = f"count_if(fate = 'record') - {count_exprs['loaded']}"
    agg_exprs = {"lines": "count(copies)", "copies": "sum(copies)", **count_exprs}
    reconciliation, metrics = materialize_with_metrics(
        aggregate_by(reduce(DataFrame.union, outcome_dfs), _FILE_COLUMNS, **agg_exprs),
        records="sum(superseded + loaded)",
        unbalanced=f"count_if(lines <> {' + '.join(LINE_OUTCOMES)})",
    )
    merged_record_count = products.selectExpr("coalesce(sum(records), 0)").first()[0]
    if merged_record_count != metrics["records"] or metrics["unbalanced"]:
        raise RuntimeError(
            f"the tables in {store.location} do not account for every line"
        )
    return reconciliation


def _classify_lines(archive: DataFrame, registry: CatalogRegistry) -> DataFrame:
    """Deduplicate archived lines and parse each into a product or assign it an outcome (``fate``).

    ``copies`` is the number of duplicates removed.
    """
    distinct_lines = aggregate_by(archive, archive.columns, copies="count(*) - 1")
    lines_with_source = with_column_exprs(
        registry.located(distinct_lines), line="coalesce(line_text, '')"
    )
    parsed_dfs = (
        _as_products(lines_with_source.filter(f"file_format = '{fmt}'"), fmt)
        for fmt in exports.FORMATS
    )
    unknown_format_lines = lines_with_source.filter(
        f"(file_format IN ({literals(exports.FORMATS)})) IS NOT TRUE"
    )
    all_lines = reduce(DataFrame.unionByName, parsed_dfs).unionByName(
        with_column_exprs(unknown_format_lines, skip_reason="'unknown_format'"),
        allowMissingColumns=True,
    )
    outcome_expr = f"""CASE WHEN base_url IS NULL THEN 'unregistered'
                    WHEN {exports.IS_HEADER} THEN 'header'
                    WHEN btrim(line, concat(' ', chr(9))) = '' THEN 'blank'
                    WHEN skip_reason IN ('invalid_json', 'malformed_line', 'unknown_format')
                    THEN 'malformed'
                    WHEN skip_reason IS NOT NULL THEN 'skipped' END"""
    return with_column_exprs(all_lines, fate=outcome_expr).selectExpr(
        *_FILE_COLUMNS,
        "line_no",
        "copies",
        "fate",
        "IF(fate IN ('malformed', 'skipped'), skip_reason, fate) AS skip_reason",
        "IF(fate IS NULL, NULL, line) AS line",
        "external_id",
        *DESCRIPTION_COLUMNS,
    )


@job
def latest_catalog_page(
    spark: SparkSession, data_dir: str, page_size: int = 12
) -> DataFrame:
    """Return each catalog's most recently modified products from its JSONL exports."""
    if not 1 <= page_size <= MAX_PAGE_SIZE:
        raise ValueError(
            f"page_size must lie between 1 and {MAX_PAGE_SIZE}, not {page_size}"
        )
    registry = CatalogRegistry(read_table(spark, data_dir, "catalog_sources"))
    archived_lines = read_table(spark, data_dir, "catalog_export_lines").filter(
        "file_format = 'jsonl'"
    )
    parsed_lines = parse_export_lines(
        with_column_exprs(archived_lines, line="line_text"), "jsonl", registry
    )
    # The row_no filter lets Spark keep only page_size rows per source and task before the shuffle.
    row_number_expr = "row_number() OVER (PARTITION BY source_slug ORDER BY modified DESC, external_id)"
    ranked_products = with_column_exprs(
        get_latest_products(parsed_lines.filter("skip_reason IS NULL")),
        row_no=row_number_expr,
    )
    return ranked_products.filter(f"row_no <= {page_size}").select(
        "source_slug", "row_no", "external_id", "name", "brand", "source_updated_at"
    )
