"""Registry, record parsing and search response validation for public product catalogs."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.functions import http, json_tokens, text
from skuloom.functions.sql import (
    with_column_exprs,
    with_column_exprs_once,
    let,
    literal,
    literals,
)

MAX_REGISTERED_SOURCES = 1000

# The record fields to extract, and those that must appear in at least one record of a response.
RECORD_FIELDS = ("code", "product_name", "brands", "url", "last_modified_t")
REQUIRED_FIELDS = ("code", "product_name")
SKIP_REASONS = ("not_object", "missing_code", "missing_product_name")

# Catalogs provide only descriptive attributes: no price, stock or manufacturer SKU.
DESCRIPTION_COLUMNS = ("sku", "name", "brand", "url", "source_updated_at")
COLUMN_DEFAULTS = {
    "manufacturer_sku": "''",
    "price": "string(NULL)",
    "currency": "''",
    "stock": "'0'",
    "unit": "'catalog_item'",
}


class CatalogRegistry:
    """The registered catalogs, inlined in the query plan as a literal after a size check."""

    def __init__(self, sources: DataFrame) -> None:
        entries = sources.selectExpr("run_order", "to_json(struct(*)) AS entry")
        rows = entries.take(MAX_REGISTERED_SOURCES + 1)
        if len(rows) > MAX_REGISTERED_SOURCES:
            raise ValueError(
                f"a registry holds at most {MAX_REGISTERED_SOURCES} catalogs"
            )
        self.sources = sources
        entries_json = literal(f"[{', '.join(row.entry for row in sorted(rows))}]")
        self._entries = (
            f"from_json({entries_json}, 'ARRAY<{sources.schema.simpleString()}>')"
        )

    def located(self, df: DataFrame) -> DataFrame:
        """Add the ``base_url`` for each row's ``source_slug``, or null if it is not registered."""
        url_map = (
            f"map_from_arrays({self._entries}.source_slug, {self._entries}.base_url)"
        )
        return with_column_exprs(df, base_url=f"try_element_at({url_map}, source_slug)")

    def known(self, df: DataFrame) -> DataFrame:
        """Filter to rows with a registered ``source_slug`` and add the source's ``base_url``."""
        return self.located(df).filter("base_url IS NOT NULL")

    def for_each_source(self, df: DataFrame) -> DataFrame:
        """Repeat each row per source, adding the registry columns and a 0-based ``turn`` index."""
        exploded_df = df.selectExpr(
            "*", f"posexplode({self._entries}) AS (turn, source)"
        )
        return exploded_df.selectExpr("* EXCEPT (source)", "source.*")


def text_record(field_exprs: dict[str, str], parse_error: str) -> str:
    """Build a record struct expression from string fields, with a ``skip_reason`` if invalid.

    ``parse_error`` evaluates to the reason the record could not be parsed, or null.
    """
    trimmed_exprs = field_exprs | {
        name: text.strip(field_exprs[name]) for name in REQUIRED_FIELDS
    }
    struct_args = ", ".join(
        f"'{name}', {value}" for name, value in trimmed_exprs.items()
    )
    reason = f"""coalesce({parse_error}, CASE WHEN _text.code = '' THEN 'missing_code'
                                             WHEN _text.product_name = ''
                                             THEN 'missing_product_name' END)"""
    field_refs = ", ".join(f"'{name}', _text.{name}" for name in trimmed_exprs)
    record_expr = f"named_struct('skip_reason', {reason}, {field_refs})"
    return let("_text", f"named_struct({struct_args})", record_expr)


def json_record(fields: str, parse_error: str = "'not_object'") -> str:
    """Build a record struct expression from the ``RECORD_FIELDS`` tokens of a JSON value."""
    field_exprs = {
        name: json_tokens.as_text_or_empty(f"_sent.{name}") for name in RECORD_FIELDS
    }
    return let(
        "_sent",
        fields,
        text_record(field_exprs, f"IF(_sent IS NULL, {parse_error}, NULL)"),
    )


def to_supplier_rows(records: DataFrame) -> DataFrame:
    """Replace ``record`` with ``skip_reason`` and the common supplier columns (null if skipped)."""
    column_exprs = {
        "external_id": "record.code",
        "sku": "record.code",
        "name": "record.product_name",
        "brand": "record.brands",
        "url": "IF(record.url = '', concat(base_url, '/product/', record.code), record.url)",
        "source_updated_at": "record.last_modified_t",
        **COLUMN_DEFAULTS,
    }
    select_exprs = (
        f"IF(record.skip_reason IS NULL, {column_exprs[name]}, NULL) AS {name}"
        for name in column_exprs
    )
    return records.selectExpr("* EXCEPT (record)", "record.skip_reason", *select_exprs)


def validate_responses(responses: DataFrame) -> DataFrame:
    """Add each search response's ``verdict``, ``field_names``, ``absent_fields`` and ``records``.

    Each response body is a single value, so validation runs row by row without a shuffle.
    """
    is_success = http.is_success_status("status_code")
    envelope_expr = json_tokens.parse_fields(
        f"IF({is_success}, body, NULL)", ["products"]
    )
    parsed_df = with_column_exprs_once(responses, envelope=envelope_expr)
    products_df = with_column_exprs_once(
        parsed_df, products=json_tokens.array_elements("envelope.products")
    )
    keys_expr = f"transform(products, _product -> coalesce({json_tokens.keys('_product')}, array()))"
    record_expr = json_record(json_tokens.fields("_product", RECORD_FIELDS))
    records_df = with_column_exprs_once(
        products_df, records=f"transform(products, _product -> {record_expr})"
    )
    field_names_df = with_column_exprs(
        records_df, field_names=f"sort_array(array_distinct(flatten({keys_expr})))"
    )
    checks_df = with_column_exprs(
        field_names_df,
        absent_fields=f"array_except(array({literals(REQUIRED_FIELDS)}), field_names)",
        codes="filter(records, _record -> _record.skip_reason IS NULL).code",
    )
    verdict = f"""CASE WHEN status_code = {http.NOT_MODIFIED} THEN 'not_modified'
                       WHEN NOT {is_success} THEN 'http_error'
                       WHEN envelope IS NULL THEN 'invalid_json'
                       WHEN products IS NULL THEN 'not_a_list'
                       WHEN size(absent_fields) > 0 THEN 'missing_fields'
                       WHEN size(array_distinct(codes)) < size(codes) THEN 'duplicate_id'
                       ELSE 'accepted' END"""
    return with_column_exprs(checks_df, verdict=verdict).drop(
        "envelope", "products", "codes"
    )


def record_count_exprs() -> dict[str, str]:
    """Build expressions counting a validated response's accepted records and its skips by reason.

    All counts are zero unless the response was accepted.
    """

    def count_expr(reason: str) -> str:
        matching_records = (
            f"filter(records, _record -> _record.skip_reason <=> {reason})"
        )
        return f"IF(verdict = 'accepted', bigint(size({matching_records})), 0)"

    skip_counts = {reason: count_expr(literal(reason)) for reason in SKIP_REASONS}
    return {"records_accepted": count_expr("NULL"), **skip_counts}


def explode_response_records(responses: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Explode validated responses with a ``base_url`` into one supplier row per record."""
    records = responses.selectExpr(
        *passthrough_cols, "base_url", "posexplode(records) AS (ordinal, record)"
    )
    return to_supplier_rows(records).drop("base_url")
