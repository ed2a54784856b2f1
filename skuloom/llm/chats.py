"""Format chat logs as training text, dropping conversations that are a prefix of a longer one.

A chat service logs the full history with every request. Each turn gets a rolling hash of the
conversation up to that turn, and a conversation whose final hash occurs inside another is dropped.
Everything here runs as built-in Spark expressions, and only hashes are shuffled until rendering.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame

from skuloom.functions.sql import with_column_exprs, literal, aggregate_by
from skuloom.operators.sequences import group_sum, running_sum, running_xor, scan
from skuloom.operators.skew import anti_join
from skuloom.scratch import materialize

TURNS_PER_PART = 1_000
BYTES_PER_TURN = 16_384

_ZERO_WIDTH_SPACE = "\N{ZERO WIDTH SPACE}"
_TURN_KEY_EXPR = "struct(conv_id, turn, role, said) AS turn_key"


class ChatTemplate(NamedTuple):
    """The markers that delimit each turn, and the role whose turns the model is trained on."""

    before_role: str = "<|im_start|>"
    after_role: str = "\n"
    after_text: str = "<|im_end|>\n"
    learned_role: str = "assistant"


def find_maximal_conversations(turns: DataFrame) -> DataFrame:
    """Return ``conv_id``, ``n_turns`` and ``n_copies`` of conversations that prefix no longer one.

    The input has one row per turn: conv_id, turn, role and text. Turn numbers only set the order.
    Among duplicates, the smallest id is kept. See ``format_chats`` for edge cases.
    """
    return _filter_maximal(_compute_prefix_hashes(_clean_turns(turns))).drop(
        "last_part"
    )


def format_chats(
    turns: DataFrame,
    template: ChatTemplate = ChatTemplate(),
    turns_per_part: int = TURNS_PER_PART,
) -> DataFrame:
    """Render each maximal conversation: conv_id, part, n_turns, n_copies, text and loss_spans.

    ``loss_spans`` are the code point ranges of ``learned_role`` responses, including end markers.
    A conversation longer than ``turns_per_part`` turns is split into rows whose texts concatenate
    in ``part`` order; ``n_turns`` counts the whole conversation. Turns are never split, but a long
    one counts as one turn per ``BYTES_PER_TURN`` bytes, rounded up. This also bounds the byte size
    of a part, excluding its last turn.

    Null text becomes empty, a null role becomes "unknown", and rows with a null conv_id form one
    conversation. Duplicate rows count once. Null turn numbers sort first, and ties are broken by
    role, then by text hash. Other columns are ignored, and empty input gives empty output.
    Template markers inside a role or text are escaped with a zero-width space after their first
    character, so that content cannot inject a fake turn.
    """
    if turns_per_part < 1:
        raise ValueError("turns_per_part must be positive")
    cleaned = _clean_turns(turns)
    prefixes = _compute_prefix_hashes(cleaned, turns_per_part)
    parts = _filter_maximal(prefixes).selectExpr(
        "*", "explode(sequence(0L, last_part)) AS part"
    )
    overflow_turns = prefixes.filter("part > 0").selectExpr(_TURN_KEY_EXPR, "part")
    turns_with_part = cleaned.selectExpr("*", _TURN_KEY_EXPR).join(
        materialize(overflow_turns), "turn_key", "left"
    )
    part_key = "struct(conv_id, coalesce(part, 0L) AS part) AS part_key"
    messages = turns_with_part.selectExpr(
        part_key, "struct(turn, role, said, text) AS message"
    )
    retained_messages = materialize(
        parts.selectExpr(part_key, "n_turns", "n_copies")
    ).join(messages, "part_key")
    messages_by_part = aggregate_by(
        retained_messages,
        ["part_key"],
        n_turns="first(n_turns)",
        n_copies="first(n_copies)",
        messages="sort_array(collect_set(message))",
    )
    return messages_by_part.selectExpr(
        "part_key.*", "n_turns", "n_copies", *_render_exprs(template)
    )


def _clean_turns(turns: DataFrame) -> DataFrame:
    filled = turns.selectExpr(
        "conv_id",
        "turn",
        "coalesce(string(role), 'unknown') AS role",
        "coalesce(string(text), '') AS text",
    )
    return with_column_exprs(
        filled, said="struct(xxhash64(text) AS a, xxhash64(1, text) AS b)"
    )


def _compute_prefix_hashes(
    cleaned: DataFrame, turns_per_part: int = TURNS_PER_PART
) -> DataFrame:
    """Compute each turn's position (``place``), ``n_turns``, ``part`` and 128-bit ``prefix`` hash.

    Each turn is hashed with its position, so the running XOR of the hashes is order-sensitive.
    """
    turn_weight = f"least(greatest(ceil(octet_length(text) / {BYTES_PER_TURN}), 1), {turns_per_part})"
    running_hashes = scan(
        materialize(
            with_column_exprs(cleaned, room=turn_weight).drop("text").distinct()
        ),
        ["conv_id"],
        ["turn", "role", "said"],
        {
            "place": running_sum("1"),
            "n_turns": group_sum("1"),
            "filled": running_sum("room"),
        },
        {
            half: running_xor(f"xxhash64('{half}', place, role, said.{half})")
            for half in "ab"
        },
    )
    part_expr = f"(filled - room) DIV {turns_per_part}"
    prefixes = with_column_exprs(
        running_hashes, prefix="struct(place, a, b)", part=part_expr
    )
    return materialize(prefixes.drop("a", "b", "room", "filled"))


def _filter_maximal(prefixes: DataFrame) -> DataFrame:
    deduplicated = aggregate_by(
        prefixes.filter("place = n_turns"),
        ["prefix"],
        conv_id="min(conv_id)",
        n_turns="first(n_turns)",
        n_copies="count(*)",
        last_part="first(part)",
    )
    return anti_join(deduplicated, prefixes.filter("place < n_turns"), ["prefix"]).drop(
        "prefix"
    )


def _escape_template_markers(expr: str, template: ChatTemplate) -> str:
    for marker in filter(
        None, (template.before_role.strip(), template.after_text.strip())
    ):
        expr = f"replace({expr}, {literal(marker)}, {literal(marker[0] + _ZERO_WIDTH_SPACE + marker[1:])})"
    return expr


def _render_exprs(template: ChatTemplate) -> list[str]:
    before_role, after_role, after_text, learned_role = map(literal, template)
    header = f"concat({before_role}, {_escape_template_markers('m.role', template)}, {after_role})"
    turn_text = f"concat({header}, {_escape_template_markers('m.text', template)}, {after_text})"
    span = f"struct(done.chars + length({header}) AS start, done.chars + length({turn_text}) AS end)"
    spans = f"""aggregate(
        messages,
        struct(0L AS chars, CAST(array() AS ARRAY<STRUCT<start: BIGINT, end: BIGINT>>) AS spans),
        (done, m) -> struct(
            done.chars + length({turn_text}) AS chars,
            IF(m.role = {learned_role}, array_append(done.spans, {span}), done.spans) AS spans),
        done -> done.spans)"""
    return [
        f"array_join(transform(messages, m -> {turn_text}), '') AS text",
        f"{spans} AS loss_spans",
    ]
