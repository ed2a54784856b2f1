"""Canonical product model: fields, normalization, stored payload and fingerprint."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from skuloom.functions import decimals, text
from skuloom.functions.sql import with_column_exprs, literal, enumerate_char_class

KEY_COLUMNS = ("supplier", "external_id")

# Product attributes, in the column order used by listings.
ATTRIBUTES = (
    "sku",
    "manufacturer_sku",
    "name",
    "brand",
    "price",
    "currency",
    "stock",
    "unit",
    "url",
    "source_updated_at",
)
FIELDS = ("external_id", *ATTRIBUTES)
AMOUNT_FIELDS = ("price", "stock")

# Keys that must be present in every supplier row, though their values may be null.
REQUIRED_FIELDS = ("external_id", "sku", "name", "price", "currency", "stock", "unit")

_UNESCAPED = enumerate_char_class(set(map(chr, range(0x20, 0x7F))) - set('"\\'))
_PLAIN_ASCII_PATTERN = literal(rf"\A(?>[{_UNESCAPED}]*)\z")
_UNICODE_ESCAPE_PREFIX = literal("\\u")
# Matches either a run of JSON Unicode escapes or the text between two such runs.
_ESCAPE_SEGMENT_PATTERN = literal(r"(?:\\u....)++|(?:(?>[^\\]+)|\\[^u])++")


def normalize_text_fields(df: DataFrame) -> DataFrame:
    """Normalize the descriptive text columns, which must not be null."""
    return with_column_exprs(
        text.normalize_nfkc(
            df, ["sku", "manufacturer_sku", "name", "brand", "currency", "unit"]
        ),
        sku=text.clean_sku("sku"),
        manufacturer_sku=text.clean_sku("manufacturer_sku"),
        name=text.clean("name"),
        brand=f"upper({text.clean('brand')})",
        currency=text.clean_currency("currency"),
        unit=f"lower({text.clean('unit')})",
    )


def payload() -> str:
    """Serialize the current row's product for storage. Amounts must be decimal strings.

    The payload is ASCII-only JSON with sorted keys, a space after each separator and lowercase
    escapes, so equal products always have equal payloads.
    """
    members = (
        f"""'"{name}": ', coalesce({_to_ascii_json(name)}, 'null')"""
        for name in sorted(("supplier", *FIELDS))
    )
    return f"""concat('{{', {", ', ', ".join(members)}, '}}')"""


def _to_ascii_json(value: str) -> str:
    """Encode an ASCII-only JSON string. Unlike ``to_json``, use lowercase hex and escape DEL."""
    json_array = (
        f"to_json(array({value}), map('writeNonAsciiCharacterAsCodePoint', 'true'))"
    )
    quoted = f"replace(btrim({json_array}, '[]'), chr(127), concat({_UNICODE_ESCAPE_PREFIX}, '007F'))"
    lowercased = (
        f"IF(startswith(_piece, {_UNICODE_ESCAPE_PREFIX}), lower(_piece), _piece)"
    )
    segments = f"transform(regexp_extract_all({quoted}, {_ESCAPE_SEGMENT_PATTERN}, 0), _piece -> {lowercased})"
    return f"""IF({value} RLIKE {_PLAIN_ASCII_PATTERN}, concat('"', {value}, '"'), array_join({segments}, ''))"""


def fingerprint(payload_text: str) -> str:
    """Return the SHA-256 of a payload, hashing a null price as the string "None"."""
    return f"""sha2(replace({payload_text}, ', "price": null', ', "price": "None"'), 256)"""


def source_key() -> str:
    """Return the natural key of the current row's product as a single string."""
    return "concat(supplier, ':', external_id)"


def extract_payload_fields(
    payload_text: str, field_names: Sequence[str] = ATTRIBUTES
) -> str:
    """Extract the given payload fields as a struct of strings."""
    return f"from_json({payload_text}, '{', '.join(f'{name} STRING' for name in field_names)}')"


def unpack_payload(df: DataFrame, field_names: Sequence[str] = ATTRIBUTES) -> DataFrame:
    """Replace the ``payload`` column with the given fields as string columns."""
    # A generator keeps Spark from inlining the parse into filters, which would each repeat it.
    parsed = f"inline(array({extract_payload_fields('payload', field_names)}))"
    return df.drop(*field_names).selectExpr("* EXCEPT (payload)", parsed)


def typed_attributes() -> list[str]:
    """Return select expressions for the attribute columns, casting amounts to decimals."""
    return [
        f"{decimals.as_decimal(name)} AS {name}" if name in AMOUNT_FIELDS else name
        for name in ATTRIBUTES
    ]
