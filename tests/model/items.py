"""Reference model for validating, normalizing and serializing supplier items."""

import json
import re
import unicodedata
from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Context, Decimal
from fractions import Fraction
from hashlib import sha256

REQUIRED_FIELDS = ["currency", "external_id", "name", "price", "sku", "stock", "unit"]
OPTIONAL_FIELDS = ["manufacturer_sku", "brand", "url", "source_updated_at"]
ATTRIBUTES = "sku manufacturer_sku name brand price currency stock unit url source_updated_at".split()
# Map currency aliases to ISO codes.
CURRENCY_ALIASES = {"RUR": "RUB", "РУБ": "RUB", "$": "USD", "€": "EUR"}
UNPARSEABLE = object()


class JsonNumber(str):
    """A JSON number that preserves its source text."""


def load(text):
    def reject_constant(constant):
        raise ValueError(constant)

    try:
        return json.loads(
            text,
            parse_int=JsonNumber,
            parse_float=JsonNumber,
            parse_constant=reject_constant,
        )
    except (TypeError, ValueError):
        return UNPARSEABLE


def dump(value):
    if isinstance(value, JsonNumber):
        return str(value)
    if isinstance(value, dict):
        return (
            "{"
            + ",".join(f"{dump(key)}:{dump(child)}" for key, child in value.items())
            + "}"
        )
    if isinstance(value, list):
        return "[" + ",".join(map(dump, value)) + "]"
    return json.dumps(value, ensure_ascii=False)


def to_text(value):
    return str(value) if isinstance(value, str) else dump(value)


def to_text_with_none_literal(value):
    return "None" if value is None else to_text(value)


def get_external_id(item):
    value = item.get("external_id") if isinstance(item, dict) else None
    return str(value) if isinstance(value, str) else None


def text_or_empty(value):
    is_zero = isinstance(value, JsonNumber) and Decimal(value) == 0
    return "" if is_zero or value is None or value is False else to_text(value)


def clean_text(value):
    return re.sub(
        r"\s+", " ", unicodedata.normalize("NFKC", text_or_empty(value))
    ).strip()


def parse_amount(value):
    """Parse a Decimal, returning None if empty or UNPARSEABLE if malformed or out of range."""
    if value is None or value == "":
        return None
    text = to_text(value).replace(" ", "").strip().replace(",", ".")
    if not re.fullmatch(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?", text):
        return UNPARSEABLE
    return Decimal(text) if Decimal(text).copy_abs() < Decimal("1e29") else UNPARSEABLE


def round_to_nine_places(text):
    if text is None:
        return None
    return Decimal(text).quantize(Decimal("1e-9"), ROUND_HALF_UP, Context(prec=60))


def rate(part, total):
    return float(round(Fraction(part, total), 6)) if total else None


def find_item_faults(item):
    if not isinstance(item, dict):
        return {"not_object": ""}
    faults = {
        f"invalid_{key}": to_text(item[key])
        for key in ("price", "stock")
        if parse_amount(item.get(key)) is UNPARSEABLE
    }
    missing_fields = [key for key in REQUIRED_FIELDS if key not in item]
    return faults | (
        {"missing_fields": ", ".join(missing_fields)} if missing_fields else {}
    )


def page_faults(items):
    ids = [
        (
            to_text_with_none_literal(item["external_id"])
            if isinstance(item, dict) and "external_id" in item
            else None
        )
        for item in items
    ]
    id_counts = Counter(filter(lambda item_id: item_id is not None, ids))
    return [
        find_item_faults(item)
        | ({"duplicate_id": item_id} if id_counts[item_id] > 1 else {})
        for item, item_id in zip(items, ids, strict=True)
    ]


def build_product(supplier, item):
    """Return the normalized product payload for a valid item as a dict."""
    fields = {key: clean_text(item.get(key)) for key in ATTRIBUTES} | {
        "supplier": supplier
    }
    for key in ("external_id", "url", "source_updated_at"):
        fields[key] = to_text_with_none_literal(item.get(key, ""))
    for key in ("sku", "manufacturer_sku"):
        fields[key] = "".join(
            c for c in fields[key].upper() if c.isascii() and c.isalnum()
        )
    price = parse_amount(item["price"])
    stock = parse_amount(item["stock"])
    currency = fields["currency"].upper()
    return fields | {
        "brand": fields["brand"].upper(),
        "unit": fields["unit"].lower(),
        "currency": CURRENCY_ALIASES.get(currency, currency),
        "price": None if price is None else str(price),
        "stock": str(stock) if stock else "0",
    }


def to_typed_row(product):
    row = {key: product[key] for key in ("supplier", "external_id", *ATTRIBUTES)}
    return row | {key: round_to_nine_places(product[key]) for key in ("price", "stock")}


def pick(row, *names):
    return {name: row[name] for name in names}


def distinct(rows, *key):
    """Deduplicate rows by key, keeping the last occurrence, and sort them by key."""
    rows_by_key = {tuple(row[name] for name in key): row for row in rows}
    return [rows_by_key[key_values] for key_values in sorted(rows_by_key)]


def group_by(rows, *key):
    groups = defaultdict(list)
    for row in rows:
        key_values = tuple(row[name] for name in key)
        groups[key_values if len(key) > 1 else key_values[0]].append(row)
    return groups


def landed(tables):
    """Return sorted, deduplicated landed rows with their parsed ``value`` and ``faults``."""
    rows = distinct(tables["feed_rows"], "batch_id", "page", "ordinal")
    rows = [row | {"value": load(row["item"])} for row in rows]
    for page in group_by(rows, "batch_id", "page").values():
        for row, faults in zip(
            page, page_faults([row["value"] for row in page]), strict=True
        ):
            row["faults"] = faults
    return rows


def usable(tables):
    for row in landed(tables):
        if not find_item_faults(row["value"]):
            row_key = pick(row, "batch_id", "page", "ordinal")
            yield row_key, build_product(row["supplier"], row["value"])


def row_violations(tables):
    return [
        pick(row, "batch_id", "page", "ordinal", "supplier")
        | {"fault": fault, "detail": detail}
        for row in landed(tables)
        for fault, detail in row["faults"].items()
    ]


def normalize_products(tables):
    return [row_key | to_typed_row(product) for row_key, product in usable(tables)]


def compute_fingerprint(product):
    payload = json.dumps(
        product | {"price": product["price"] or "None"}, sort_keys=True
    )
    return sha256(payload.encode()).hexdigest()


def product_fingerprints(tables):
    for row_key, product in usable(tables):
        yield row_key | {
            "source_key": f"{product['supplier']}:{product['external_id']}",
            "payload": json.dumps(product, sort_keys=True),
            "fingerprint": compute_fingerprint(product),
        }


def feed_field_profile(tables):
    types = {
        dict: "object",
        list: "array",
        JsonNumber: "number",
        str: "string",
        bool: "boolean",
    }
    roles = dict.fromkeys(REQUIRED_FIELDS, "required") | dict.fromkeys(
        OPTIONAL_FIELDS, "optional"
    )
    for supplier, rows in group_by(landed(tables), "supplier").items():
        objects = [row["value"] for row in rows if isinstance(row["value"], dict)]
        for key in set().union(*objects):
            values = [item[key] for item in objects if key in item]
            yield {
                "supplier": supplier,
                "field_name": key,
                "field_role": roles.get(key, "unknown"),
                "rows_present": len(values),
                "rows_absent": len(objects) - len(values),
                "rows_null": values.count(None),
                "rows_empty": values.count(""),
                "json_types": sorted(
                    {types.get(type(value), "null") for value in values}
                ),
            }


def feed_schema_drift(tables):
    fields = defaultdict(set)
    last_batch_by_supplier = {}
    for row in landed(tables):
        if isinstance(row["value"], dict):
            fields[row["batch_id"]].update(row["value"])
    for batch in distinct(tables["crawl_batches"], "created_at", "batch_id"):
        if batch["batch_id"] not in fields:
            continue
        previous_id = last_batch_by_supplier.get(batch["supplier"])
        current_fields = fields[batch["batch_id"]]
        last_batch_by_supplier[batch["supplier"]] = batch["batch_id"]
        if previous_id is not None and fields[previous_id] != current_fields:
            yield pick(batch, "batch_id", "supplier") | {
                "previous_batch_id": previous_id,
                "added_fields": sorted(current_fields - fields[previous_id]),
                "removed_fields": sorted(fields[previous_id] - current_fields),
                "breaking": not (fields[previous_id] - current_fields).isdisjoint(
                    REQUIRED_FIELDS
                ),
            }


def stream_feed_counters(tables):
    rows = [
        row
        | {"hour_start": row["fetched_at"].replace(minute=0, second=0, microsecond=0)}
        for row in tables["feed_rows"]
    ]
    for delivered in group_by(rows, "supplier", "hour_start").values():
        deduplicated = distinct(delivered, "batch_id", "page", "ordinal")
        yield pick(delivered[0], "supplier", "hour_start") | {
            "rows_delivered": len(delivered),
            "rows_distinct": len(deduplicated),
            "pages_landed": len(distinct(deduplicated, "batch_id", "page")),
            "rows_unusable": sum(
                bool(find_item_faults(load(row["item"]))) for row in deduplicated
            ),
        }
