"""Text normalization. Arguments must not be null.

Spark has no built-in NFKC normalization or case folding. Most strings need neither. The rest are
normalized by a Python UDF and case-folded by the ICU library that ships with Spark.
"""

from __future__ import annotations

import unicodedata
from collections.abc import Sequence
from itertools import chain

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StringType

from skuloom.functions.sql import with_column_exprs, literal, literals
from skuloom.functions.workers import make_arrow_udf

# Unicode whitespace, plus the four ASCII separator control characters.
WHITE_SPACE = r"[\p{IsWhite_Space}\x1c-\x1f]"

# Currency aliases that suppliers use in place of the ISO 4217 code.
CURRENCY_ALIASES = {"RUR": "RUB", "РУБ": "RUB", "$": "USD", "€": "EUR"}

# NFKC preserves ASCII, accented Latin letters, basic Cyrillic and the euro sign; match the rest.
_MAY_NEED_NFKC_PATTERN = literal(r"[^\x00-\x7f\xc0-\u0131\u0400-\u045f\u20ac]")

# All whitespace except the ASCII space falls outside these two ranges.
_MAY_BE_BLANK_PATTERN = literal(r"[^ -~\xa1-ᙿ]")

_nfkc_udf = make_arrow_udf(
    lambda texts: [unicodedata.normalize("NFKC", text) for text in texts],
    ArrayType(StringType()),
)


def normalize_nfkc(df: DataFrame, column_names: Sequence[str]) -> DataFrame:
    """Normalize the given columns to NFKC. Only values from rows that may change go to Python."""
    conditions = (
        f"NOT {_is_ascii(name)} AND {name} RLIKE {_MAY_NEED_NFKC_PATTERN}"
        for name in column_names
    )
    udf_input = F.expr(
        f"IF({' OR '.join(conditions)}, array({', '.join(column_names)}), NULL)"
    )
    column_exprs = {
        name: f"coalesce(_nfkc[{index}], {name})"
        for index, name in enumerate(column_names)
    }
    return with_column_exprs(
        df.withColumn("_nfkc", _nfkc_udf(udf_input)), **column_exprs
    ).drop("_nfkc")


def _is_ascii(text: str) -> str:
    return f"(length({text}) = octet_length({text}))"


def strip(text: str) -> str:
    """Trim leading and trailing Unicode whitespace."""
    trim_pattern = rf"\A{WHITE_SPACE}+|(?<!{WHITE_SPACE}){WHITE_SPACE}++\z"
    return f"regexp_replace({text}, {literal(trim_pattern)}, '')"


def clean(text: str) -> str:
    """Collapse each run of whitespace to one space and trim. Apply ``normalize_nfkc`` first."""
    collapsed = f"regexp_replace({text}, {literal(WHITE_SPACE + '+')}, ' ')"
    return f"trim(IF({text} RLIKE {_MAY_BE_BLANK_PATTERN} OR contains({text}, '  '), {collapsed}, {text}))"


def fold_case(text: str) -> str:
    """Apply full Unicode case folding, so 'Straße' and 'STRASSE' compare equal."""
    folded = f"reflect('com.ibm.icu.lang.UCharacter', 'foldCase', {text}, true)"
    return f"IF({_is_ascii(text)}, lower({text}), {folded})"


def clean_sku(text: str) -> str:
    return f"regexp_replace(upper({text}), '[^A-Z0-9]+', '')"


def clean_currency(text: str) -> str:
    aliases = f"map({literals(chain.from_iterable(CURRENCY_ALIASES.items()))})"
    code = f"upper({clean(text)})"
    return f"coalesce(try_element_at({aliases}, {code}), {code})"
