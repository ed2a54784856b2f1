"""Schema validation: parse raw supplier items into normalized products and report violations."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame

from skuloom.functions import decimals, json_tokens, product
from skuloom.functions.sql import with_column_exprs, with_column_exprs_once, let
from skuloom.operators.sequences import group_sum, scan, windowed
from skuloom.operators.skew import find_skewed_groups, default_partition_count
from skuloom.scratch import materialize

LANDED_PAGE_KEY = ("batch_id", "page")
LANDED_ROW_KEY = (*LANDED_PAGE_KEY, "ordinal")

# Each task sorts its raw rows twice, so large inputs are split into partitions of about this size.
_ROWS_PER_TASK = 100_000

# Supplier-side identifiers and references, which are preserved exactly as received.
_VERBATIM_FIELDS = ("external_id", "url", "source_updated_at")


def parse_and_validate_items(rows: DataFrame, tokens: bool = False) -> DataFrame:
    """Parse the JSON in ``item`` into unnormalized product fields and list violations in ``faults``.

    Price and stock are decimal strings. ``external_id`` is null if the item has none; the other
    fields are only meaningful when ``faults`` is empty. With ``tokens``, ``item`` holds a token
    from an already parsed page instead of JSON text.
    """
    extract_fields = json_tokens.fields if tokens else json_tokens.parse_fields
    parsed = with_column_exprs_once(
        rows, _sent=extract_fields("item", product.FIELDS)
    ).drop(*product.FIELDS, "faults")
    # Validation needs only the amounts converted. The other fields are evaluated only if used.
    field_exprs = {name: _field_text(name) for name in product.FIELDS}
    with_amounts = with_column_exprs_once(
        parsed, **{name: field_exprs[name] for name in product.AMOUNT_FIELDS}
    )
    stock_expr = f"IF(stock IS NULL OR {decimals.is_zero('stock')}, '0', stock)"
    field_exprs.update(price="price", stock=stock_expr)
    return with_amounts.selectExpr(
        f"* EXCEPT (_sent, {', '.join(product.AMOUNT_FIELDS)})",
        *(f"{expr} AS {name}" for name, expr in field_exprs.items()),
        f"{_all_violations_expr()} AS faults",
    )


def _field_text(name: str) -> str:
    token = f"_sent.{name}"
    if name in product.AMOUNT_FIELDS:
        return decimals.normalize_decimal(json_tokens.as_text(token))
    # Keep non-string coercion out of codegen, or the generated code becomes too large to compile.
    fallback_expr = let("_token", token, _coerce_to_text(name, "_token"))
    return f"coalesce({json_tokens.as_string(token)}, {fallback_expr})"


def _coerce_to_text(name: str, token: str) -> str:
    if name not in _VERBATIM_FIELDS:
        return json_tokens.as_text_or_empty(token)
    verbatim_expr = (
        f"IF({token} = {json_tokens.NULL}, 'None', {json_tokens.as_text(token)})"
    )
    return verbatim_expr if name == "external_id" else f"coalesce({verbatim_expr}, '')"


def _violation_expr(name: str, detail: str, condition: str) -> str:
    return f"IF({condition}, array(named_struct('fault', '{name}', 'detail', {detail})), array())"


def _all_violations_expr() -> str:
    required_fields = sorted(product.REQUIRED_FIELDS)
    missing_fields = ", ".join(
        f"IF(_sent.{name} IS NULL, '{name}', NULL)" for name in required_fields
    )
    has_missing_fields = " OR ".join(
        f"_sent.{name} IS NULL" for name in required_fields
    )
    violations = [
        _violation_expr("not_object", "''", "_sent IS NULL"),
        _violation_expr(
            "missing_fields",
            f"concat_ws(', ', {missing_fields})",
            f"_sent IS NOT NULL AND ({has_missing_fields})",
        ),
    ]
    for name in product.AMOUNT_FIELDS:
        has_value = (
            f"_sent.{name} NOT IN ({json_tokens.EMPTY_STRING}, {json_tokens.NULL})"
        )
        is_unparseable = f"{name} IS NULL AND {has_value}"
        violations.append(
            _violation_expr(
                f"invalid_{name}", json_tokens.as_text(f"_sent.{name}"), is_unparseable
            )
        )
    return f"concat({', '.join(violations)})"


def flag_duplicate_ids(
    validated: DataFrame, page: Sequence[str], over: Callable[..., DataFrame] = windowed
) -> DataFrame:
    """Add a ``duplicate_id`` violation to rows that share an external id within their page.

    Pass ``over=scan`` unless the pages are known to be of bounded size. The first column of
    ``page`` identifies the batch or crawl. It sorts last, which keeps a product's versions together.
    """
    window_keys = [*page[1:], "external_id", page[0]]
    with_id_counts = over(
        validated, window_keys, ["ordinal"], {"_listed": group_sum("1")}
    )
    duplicate_violation = _violation_expr(
        "duplicate_id", "external_id", "_listed > 1 AND external_id IS NOT NULL"
    )
    return with_column_exprs(
        with_id_counts, faults=f"concat(faults, {duplicate_violation})"
    ).drop("_listed")


def check_landed_rows(
    rows: DataFrame, most_rows: int = 0, catalog: Sequence[str] = ()
) -> DataFrame:
    """Deduplicate landed rows and add their product fields and all violations.

    A single shuffle by page both drops redelivered rows and finds duplicate ids. If a page is too
    large for that, each step gets its own shuffle. ``most_rows`` sizes the single shuffle.

    ``catalog`` columns, which must be constant within a batch, identify batches of the same catalog.
    Their pages with the same number are then colocated, so that similar rows compress well.
    """
    partition_keys = (*catalog, "page") if catalog else LANDED_PAGE_KEY
    if find_skewed_groups(rows, partition_keys) is None:
        deduplicated = _repartition_by_keys(
            rows, partition_keys, most_rows
        ).dropDuplicates([*catalog, *LANDED_ROW_KEY])
        return flag_duplicate_ids(
            parse_and_validate_items(deduplicated), ("batch_id", *catalog, "page")
        )
    validated = materialize(
        parse_and_validate_items(rows.dropDuplicates(list(LANDED_ROW_KEY)))
    )
    return flag_duplicate_ids(validated, LANDED_PAGE_KEY, over=scan)


def _repartition_by_keys(
    rows: DataFrame, keys: Sequence[str], most_rows: int
) -> DataFrame:
    if most_rows <= _ROWS_PER_TASK:
        return rows.repartition(*keys)
    return rows.repartition(
        max(default_partition_count(rows), -(-most_rows // _ROWS_PER_TASK)), *keys
    )


def get_valid_products(rows: DataFrame) -> DataFrame:
    """Return deduplicated, normalized rows that pass row-level validation, without page checks."""
    validated = parse_and_validate_items(rows.dropDuplicates(list(LANDED_ROW_KEY)))
    return product.normalize_text_fields(validated.filter("size(faults) = 0"))


def keep_payload_or_item(validated: DataFrame, item_json: str = "item") -> DataFrame:
    """Prune rows for storage, keeping the payload of valid rows and the raw item of invalid ones."""
    storage_rows = with_column_exprs(
        product.normalize_text_fields(validated),
        payload=f"IF(size(faults) = 0, {product.payload()}, NULL)",
        item=f"IF(size(faults) = 0, NULL, {item_json})",
    )
    return storage_rows.drop(*product.ATTRIBUTES)


def explode_violations(validated: DataFrame) -> DataFrame:
    """Return one row per violation, with the columns ``fault`` and ``detail``."""
    return validated.selectExpr("* EXCEPT (faults)", "inline(faults)")
