"""Import packets of the accounting system: ``{"batch_id": ..., "items": [...]}``."""

from __future__ import annotations

from pyspark.sql import DataFrame

from skuloom.functions import json_tokens
from skuloom.functions.sql import (
    with_column_exprs,
    with_column_exprs_once,
    let,
    aggregate_by,
)
from skuloom.operators.skew import join_lookup


def parse_packets(packets: DataFrame) -> DataFrame:
    """Parse each packet's ``batch_id`` and ``items``; missing or invalid values become null.

    Each item has a ``route`` (review or staging), an ``external_id`` and its full JSON text. A
    large packet may be split across rows that share a ``packet_id``, in which case each row gives
    the ``first_ordinal`` of its items.
    """
    parsed = with_column_exprs_once(
        packets, sent=json_tokens.parse_fields("body", ["batch_id", "items"])
    )
    item_expr = let(
        "_sent",
        json_tokens.fields("_item", ["ambiguous", "external_id"]),
        f"""named_struct('route', IF(_sent.ambiguous = {json_tokens.TRUE}, 'review', 'staging'),
                         'external_id', {json_tokens.as_identifier("_sent.external_id")},
                         'item', {json_tokens.as_json("_item")})""",
    )
    return parsed.selectExpr(
        "packet_id",
        "received_at",
        "first_ordinal" if "first_ordinal" in packets.columns else "0 AS first_ordinal",
        f"nullif({json_tokens.as_string('sent.batch_id')}, '') AS batch_id",
        f"transform({json_tokens.array_elements('sent.items')}, _item -> {item_expr}) AS items",
    )


def validate_packets(parsed_packets: DataFrame, imported_ids: DataFrame) -> DataFrame:
    """Return each packet's ``status`` and the number of items routed to staging and to review.

    For each batch, the earliest packet with an item list is accepted, unless the batch is already
    in ``imported_ids``, which must be distinct. Packets of an already accepted or imported batch
    are duplicates; the rest are invalid.
    """
    packet_summaries = aggregate_by(
        with_column_exprs(parsed_packets, arrival="struct(received_at, packet_id)"),
        ["packet_id", "batch_id", "arrival"],
        item_count="sum(array_size(items.route))",
        ambiguous="sum(array_size(array_remove(items.route, 'staging')))",
    )
    valid_packets = packet_summaries.filter(
        "batch_id IS NOT NULL AND item_count IS NOT NULL"
    )
    first_arrivals = aggregate_by(
        valid_packets, ["batch_id"], first_arrival="min(arrival)"
    )
    joined = join_lookup(packet_summaries, first_arrivals, ["batch_id"]).join(
        with_column_exprs(imported_ids, imported="true"), "batch_id", "left"
    )
    status_expr = """CASE WHEN imported OR first_arrival < arrival THEN 'duplicate'
                     WHEN first_arrival = arrival THEN 'accepted'
                     ELSE 'invalid' END"""
    return with_column_exprs(joined, status=status_expr).selectExpr(
        "packet_id",
        "batch_id",
        "status",
        "IF(status = 'accepted', item_count - ambiguous, 0) AS staged_rows",
        "IF(status = 'accepted', ambiguous, 0) AS review_rows",
    )
