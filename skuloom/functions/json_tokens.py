"""Lossless access to loosely typed JSON.

Supplier rows mix numbers, strings and nulls under the same key, and the differences matter:
``0`` is falsy but ``"0"`` is not, ``10.50`` keeps its trailing zero, and null is not a missing key.
``from_json`` and variants each lose some of this information, so a preprocessing pass rewrites
every scalar as a string that encodes its original type. The resulting *tokens* are

* ``:text`` for a string,
* ``10.50:``, ``true:``, ``false:`` or ``null:`` for other scalars, preserved verbatim,
* JSON text whose scalar values are tokens, for an object or an array,
* SQL null for a missing value.
"""

from __future__ import annotations

from collections.abc import Sequence

from skuloom.functions.sql import let, literal, enumerate_char_class

NULL = "'null:'"
TRUE = "'true:'"
EMPTY_STRING = "':'"

_UNESCAPED = rf'(?>[^"\\{enumerate_char_class(map(chr, range(0x20)))}]*)'
_PUNCTUATION = enumerate_char_class("[]{},: \t\n\v\f\r")
_STRING_BODY = rf'{_UNESCAPED}(?:\\(?:["\\/bfnrt]|u[0-9a-fA-F]{{4}}){_UNESCAPED})*+'
_UNQUOTED_SCALAR = (
    r"(?>-?(?:0|[1-9]\d*)(?:\.\d+)?(?:[eE][+-]?\d+)?|true|false|null)(?!\s*:)"
)
# Each match resumes where the last one ended and skips brackets and keys up to the next scalar. On
# any other character, the text is truncated right after it, so invalid JSON stays invalid.
# A string directly after a colon cannot be a key, so the lookbehinds avoid scanning it as one.
_VALUE_PREFIX = (
    rf'\G((?:(?>[{_PUNCTUATION}]+)|"(?<!:")(?<!: "){_STRING_BODY}"(?=\s*:))*+)'
)
_SCALAR_PATTERN = literal(
    rf'(?s){_VALUE_PREFIX}(?:"({_STRING_BODY})"|({_UNQUOTED_SCALAR})|(.).*)'
)
_TOKEN_PATTERN = literal(rf'{_VALUE_PREFIX}(?:("):({_STRING_BODY}")|"([^":]++):")')
_FALSY_PATTERN = literal(r"^(?:null|false|-?[0.]+(?:[eE][+-]?\d+)?)?:\z")
_INTEGER_PATTERN = literal(r"\A(?::\d+|-?\d+:)\z")
_NUMBER_PARTS_PATTERN = literal(r"\A(-?\d+)(?:\.(\d+))?(?:[eE]([+-]?\d+))?:\z")
_STRICT_JSON_OPTIONS = (
    "map('allowSingleQuotes', 'false', 'allowNonNumericNumbers', 'false')"
)


def _parse_with_sentinel(text: str, sentinel: str, element_type: str) -> str:
    """Parse ``[text, sentinel]``. The sentinel is second only if ``text`` is exactly one value."""
    tokens = f"""regexp_replace({text}, {_SCALAR_PATTERN}, '$1"$3:$2"$4')"""
    return f"from_json(concat('[', {tokens}, ',{sentinel}]'), 'ARRAY<{element_type}>', {_STRICT_JSON_OPTIONS})"


def _string_struct_schema(names: Sequence[str]) -> str:
    return f"STRUCT<{', '.join(f'`{name}`: STRING' for name in names)}>"


def parse(text: str) -> str:
    """Parse a document into a token; null unless all of ``text`` is valid JSON."""
    pair = _parse_with_sentinel(text, '"end"', "STRING")
    return let("_pair", pair, "IF(get(_pair, 1) = 'end', _pair[0], NULL)")


def parse_fields(text: str, names: Sequence[str]) -> str:
    """Compute ``fields(parse(text), names)`` in a single pass over the document."""
    pair = _parse_with_sentinel(
        text, '{"_end":""}', _string_struct_schema([*names, "_end"])
    )
    return let("_pair", pair, "IF(get(_pair, 1)._end = '', _pair[0], NULL)")


def fields(token: str, names: Sequence[str]) -> str:
    """Extract the named fields as a struct of tokens; null unless ``token`` is an object."""
    return f"from_json({_null_unless_starts_with(token, '{')}, '{_string_struct_schema(names)}')"


def array_elements(token: str) -> str:
    """Return an array's element tokens, or null for any other type."""
    return f"from_json({_null_unless_starts_with(token, '[')}, 'ARRAY<STRING>')"


def keys(token: str) -> str:
    """Return an object's sorted, distinct keys, or null for any other type."""
    return f"sort_array(array_distinct(json_object_keys({_null_unless_starts_with(token, '{')})))"


def members(token: str) -> str:
    """Return an object's ``(key, value)`` entries, keeping the last value for duplicate keys."""
    entries = f"reverse(map_entries(from_json({_null_unless_starts_with(token, '{')}, 'MAP<STRING, STRING>')))"
    deduplicated = let(
        "_keys",
        "_entries.key",
        "IF(size(array_distinct(_keys)) = size(_keys), _entries,"
        " filter(_entries, (_entry, _at) -> array_position(_keys, _entry.key) = _at + 1))",
    )
    return let("_entries", entries, deduplicated)


def type_name(token: str) -> str:
    return (
        f"CASE left({token}, 1) WHEN ':' THEN 'string' WHEN '{{' THEN 'object'"
        " WHEN '[' THEN 'array' WHEN 'n' THEN 'null' WHEN 't' THEN 'boolean'"
        " WHEN 'f' THEN 'boolean' ELSE 'number' END"
    )


def is_falsy(token: str) -> str:
    """Check whether the value is missing, null, false, numeric zero or an empty string."""
    return f"coalesce({token} RLIKE {_FALSY_PATTERN}, true)"


def as_string(token: str) -> str:
    """Return a string's value, or null for any other type."""
    return f"IF(startswith({token}, ':'), substr({token}, 2), NULL)"


def as_identifier(token: str) -> str:
    """Return a string's value or a number's original text; null for any other type."""
    return f"IF({token} RLIKE '^[-0-9]', btrim({token}, ':'), {as_string(token)})"


def as_integer(token: str) -> str:
    """Cast a whole number (such as 2, 2.0 or 2e1) or a digit string to BIGINT; otherwise null."""
    integer_part, fraction, raw_exponent = (
        f"regexp_extract({token}, {_NUMBER_PARTS_PATTERN}, {group})"
        for group in (1, 2, 3)
    )
    digits = f"trim(TRAILING '0' FROM concat({integer_part}, {fraction}))"
    exponent = f"bigint(IF({raw_exponent} = '', 0, try_cast({raw_exponent} AS INT)))"
    length = f"length({integer_part}) + {exponent}"
    expanded = f"IF({length} - length({digits}) BETWEEN 0 AND 19, rpad({digits}, {length}, '0'), '')"
    return f"try_cast(IF({token} RLIKE {_INTEGER_PATTERN}, btrim({token}, ':'), {expanded}) AS BIGINT)"


def as_text(token: str) -> str:
    """Return a string's value, or the JSON text for any other type."""
    return f"IF(startswith({token}, ':'), substr({token}, 2), {_written(token)})"


def as_text_or_empty(token: str) -> str:
    """Like ``as_text``, but return '' for falsy values."""
    return (
        f"CASE WHEN startswith({token}, ':') THEN substr({token}, 2)"
        f" WHEN {is_falsy(token)} THEN '' ELSE {_written(token)} END"
    )


def as_json(token: str) -> str:
    """Serialize a token back to standard JSON."""
    quoted = f"btrim(to_json(array(substr({token}, 2))), '[]')"
    return f"IF(startswith({token}, ':'), {quoted}, {_written(token)})"


def _written(token: str) -> str:
    nested_json = f"regexp_replace({token}, {_TOKEN_PATTERN}, '$1$2$3$4')"
    return f"IF(endswith({token}, ':'), btrim({token}, ':'), {nested_json})"


def _null_unless_starts_with(token: str, prefix: str) -> str:
    return f"IF(startswith({token}, '{prefix}'), {token}, NULL)"
