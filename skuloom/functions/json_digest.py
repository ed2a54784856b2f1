"""Digests of canonical JSON. Runs in Python workers, as Spark cannot canonicalize JSON."""

from __future__ import annotations

import json
import sys
from collections.abc import Callable
from hashlib import sha256

from pyspark.sql.types import StringType

from skuloom.functions.workers import make_arrow_udf, register_module_by_value

register_module_by_value(__name__)


def _hash_items(body: str, parse_float: Callable[[str], float]) -> str:
    sys.set_int_max_str_digits(0)
    parsed = json.loads(body, parse_float=parse_float)
    items = parsed["items"] if isinstance(parsed, dict) else parsed
    return sha256(json.dumps(items, sort_keys=True).encode()).hexdigest()


def written_digest(body: str) -> str:
    """Return the SHA-256 of a page's items as key-sorted ASCII JSON. ``body`` may be an array."""
    return _hash_items(body, float)


def value_digest(body: str) -> str:
    """Like ``written_digest``, but normalize -0.0 to 0.0 so digests match iff the items are equal.

    Key order, whitespace and escaping are ignored. 7.0 equals 7.00, but not the integer 7.
    """
    return _hash_items(body, lambda text: float(text) + 0.0)


source_fingerprint = make_arrow_udf(written_digest, StringType())
items_digest_udf = make_arrow_udf(value_digest, StringType())
