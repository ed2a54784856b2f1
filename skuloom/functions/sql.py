"""Helpers for building and applying SQL expression strings."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def literal(text: str) -> str:
    """Quote ``text`` as a SQL string literal. Also use this for regular expressions."""
    # Escape "${" to prevent Spark's variable substitution.
    escaped = text.replace("\\", "\\\\").replace("'", "\\'").replace("${", "$\\{")
    return f"'{escaped}'"


def literals(texts: Iterable[str]) -> str:
    return ", ".join(map(literal, texts))


def enumerate_char_class(characters: Iterable[str]) -> str:
    """List ASCII characters for a regex character class. Java matches these faster than ranges."""
    return "".join(rf"\x{ord(character):02x}" for character in sorted(characters))


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def safe_ratio(numerator: str, denominator: str) -> str:
    """Divide and round half to even at six decimal places; null if ``denominator`` is zero."""
    return f"bround(try_divide({numerator}, {denominator}), 6)"


def utc_date(timestamp: str) -> str:
    """Return a timestamp's UTC date, regardless of the session time zone."""
    return f"date_from_unix_date(int(floor(unix_seconds({timestamp}) / 86400)))"


def utc_hour(timestamp: str) -> str:
    """Truncate a timestamp to its UTC hour, regardless of the session time zone."""
    return f"timestamp_seconds(unix_seconds({timestamp}) - pmod(unix_seconds({timestamp}), 3600))"


def with_column_exprs(rows: DataFrame, /, **columns: str) -> DataFrame:
    """Apply ``withColumns`` using SQL expression strings."""
    return rows.withColumns({name: F.expr(text) for name, text in columns.items()})


def add_missing_columns(rows: DataFrame, /, **types: str) -> DataFrame:
    """Add any of the given columns that are missing, as typed nulls."""
    existing_columns = rows.columns
    null_exprs = (
        f"CAST(NULL AS {types[name]}) AS {name}"
        for name in types
        if name not in existing_columns
    )
    return rows.selectExpr("*", *null_exprs)


def with_column_exprs_once(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns through a generator, so downstream filters do not recompute them."""
    struct_fields = ", ".join(f"'{name}', {text}" for name, text in columns.items())
    return rows.selectExpr("*", f"inline(array(named_struct({struct_fields})))")


def fan_out(
    rows: DataFrame, column_names: Sequence[str], cases: Iterable[Sequence[str]]
) -> DataFrame:
    """Emit each row once per matching ``(condition, *values)`` case, with the values as columns."""
    case_fields = (
        ", ".join(
            f"'{name}', {text}"
            for name, text in zip(("_holds", *column_names), case, strict=True)
        )
        for case in cases
    )
    structs = ", ".join(f"named_struct({fields})" for fields in case_fields)
    return (
        rows.selectExpr("*", f"inline(array({structs}))")
        .filter("_holds")
        .drop("_holds")
    )


def aggregate_by(rows: DataFrame, keys: Sequence[str], /, **columns: str) -> DataFrame:
    """Group by ``keys`` and aggregate using SQL expression strings."""
    return rows.groupBy(*keys).agg(
        *(F.expr(f"{text} AS {name}") for name, text in columns.items())
    )
