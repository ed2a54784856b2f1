"""Decimal handling for prices and stock levels.

Values are stored as strings, because a change from 10.5 to 10.50 counts as a product change. They
are cast to ``DECIMAL(38,9)`` for numeric operations.
"""

from __future__ import annotations

from skuloom.functions.sql import let, literal
from skuloom.functions.text import WHITE_SPACE

_NUMBER_PATTERN = literal(
    rf"\A{WHITE_SPACE}*+([+-]?(?:\d++\.?\d*+|\.\d++)(?:[eE][+-]?\d++)?){WHITE_SPACE}*+\z"
)
_PLAIN_DECIMAL_PATTERN = literal(r"\A-?(?:0|[1-9]\d{0,28})(?:[.,]\d{1,6})?\z")
_ZERO_PATTERN = r"[0.]+(?:[eE]|$)"


def normalize_decimal(text: str) -> str:
    """Normalize a supplier's number to the decimal standard's scientific string, preserving scale.

    '1 234,50' becomes '1234.50', '.5' becomes '0.5' and '1e3' becomes '1E+3'. The result is null
    unless the input is a number with an absolute value below 1e29.
    """
    number = f"regexp_extract(replace(replace({text}, ' ', ''), ',', '.'), {_NUMBER_PATTERN}, 1)"
    mantissa, fraction, raw_exponent = (
        f"regexp_extract(_raw, {literal(pattern)})"
        for pattern in (r"([\d.]+)", r"\.(\d*)", "[eE](.*)")
    )
    exponent = f"bigint(IF({raw_exponent} = '', 0, try_cast({raw_exponent} AS INT))) - length({fraction})"
    # `_point` is the position of the decimal point relative to the first significant digit.
    unsigned = """CASE WHEN _raw = '' OR (_point > 29 AND _digits <> '0') THEN NULL
        WHEN _point > length(_digits) OR _point < -5
            THEN concat(btrim(overlay(_digits, '.', 2, 0), '.'), printf('E%+d', _point - 1))
        WHEN _point > 0 THEN btrim(overlay(_digits, '.', _point + 1, 0), '.')
        ELSE concat('0.', repeat('0', -_point), _digits) END"""
    signed = f"concat(IF(startswith(_raw, '-'), '-', ''), {unsigned})"
    digits = f"regexp_replace(replace({mantissa}, '.', ''), '^0+(?!$)', '')"
    formatted = let(
        "_digits", digits, let("_point", f"length(_digits) + {exponent}", signed)
    )
    normalized = let("_raw", number, formatted)
    return f"IF({text} RLIKE {_PLAIN_DECIMAL_PATTERN}, replace({text}, ',', '.'), {normalized})"


def is_zero(text: str) -> str:
    return f"({text} RLIKE '^[+-]?{_ZERO_PATTERN}')"


def is_positive(text: str) -> str:
    """Check for a positive value without casting, so digits past the ninth decimal place count."""
    return f"(NOT startswith({text}, '-') AND NOT {is_zero(text)})"


def as_decimal(text: str) -> str:
    """Cast a decimal string to ``DECIMAL(38,9)``, rounding half up."""
    # The cast rejects extreme exponents such as 0E+99, even though the value fits.
    return f"try_cast(IF(abs(try_cast({text} AS DOUBLE)) < 1E-10, '0', {text}) AS DECIMAL(38,9))"
