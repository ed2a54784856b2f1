"""PII detection using regexes for four entity types and a CRF tagger for what they miss."""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from functools import partial
from itertools import accumulate
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skuloom.llm import crf
from skuloom.llm.columns import apply_batch_udf, sanitize_text, expand_struct
from skuloom.llm.word_shapes import Tokens, encode_features, tokenize

# Group 1 captures the match. The alternative outside it only consumes long non-matching runs,
# which the regex engine would otherwise retry from every character.
PATTERNS = {
    "email": re.compile(
        r"([A-Za-z0-9._%+-]++@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+)|[A-Za-z0-9._%+-]+"
    ),
    "ip": re.compile(r"([0-9]++\.[0-9]+\.[0-9]+\.[0-9]+)|[0-9]+"),
    "card": re.compile(r"([0-9](?:[ -]?[0-9])+)"),
    "phone": re.compile(r"(\+[0-9][ ().0-9-]+[0-9])"),
}

Span = tuple[str, int, int]


def train_tagger(
    examples: DataFrame,
    max_examples: int = 10_000,
    max_chars: int = 2_000,
    min_cue_count: int = 8,
) -> SimpleNamespace:
    """Fit the CRF on rows of ``text`` and ``spans`` (kind, start, end; in code points).

    Trains on the driver using a hash-based sample of at most ``max_examples`` rows no longer than
    ``max_chars``. Null texts and spans are treated as empty, and a tagger trained on no examples
    tags nothing. Words seen at least ``min_cue_count`` times in or just before a span become
    lexical features.
    """
    sanitized = examples.select(sanitize_text("text").alias("text"), "spans")
    eligible = sanitized.filter(F.length("text") <= max_chars).orderBy(
        F.xxhash64("text", "spans")
    )
    table = eligible.limit(max_examples).toArrow()
    tokens = tokenize(table["text"].combine_chunks())
    kinds, labels = _encode_bio_labels(tokens, table["spans"].to_pylist())
    cues = _select_cue_words(tokens, labels, min_cue_count)
    row_lookups, features, n_features = [], [], 1
    for codes, size in encode_features(tokens, cues):
        # Codes not seen in training map to row 0, whose weights stay zero.
        seen_codes = np.unique(codes)
        code_to_row = np.zeros(size, np.int32)
        code_to_row[seen_codes] = n_features + np.arange(len(seen_codes))
        n_features += len(seen_codes)
        row_lookups.append(code_to_row)
        features.append(code_to_row[codes])
    weights, transitions = crf.fit(
        np.array(features), labels, tokens.line_bounds, 1 + 2 * len(kinds)
    )
    # BIO constraint: an I label may only follow a B or I label of the same kind.
    for inside_label in range(2, len(transitions), 2):
        transitions[: inside_label - 1, inside_label] = transitions[
            inside_label + 1 :, inside_label
        ] = -np.inf
    return SimpleNamespace(
        kinds=kinds,
        cues=cues,
        rows=row_lookups,
        weights=weights,
        transitions=transitions,
    )


def detect_pii(docs: DataFrame, tagger: SimpleNamespace) -> DataFrame:
    """Add a ``spans`` array of (kind, start, end, by_pattern) structs, sorted by start.

    Offsets are in code points, and end is exclusive. All regex matches are kept. The tagger runs on
    each full line and adds spans that overlap no regex match. Tagged spans of a kind that has a regex
    must pass the same validation, such as the Luhn check. Null and empty texts have no spans, and
    long texts are not truncated. Every row is returned, including duplicates, so empty input yields
    empty output. An existing ``spans`` column is replaced.
    """
    broadcast_tagger = docs.sparkSession.sparkContext.broadcast(tagger)
    schema = "spans ARRAY<STRUCT<kind: STRING, start: BIGINT, end: BIGINT, by_pattern: BOOLEAN>>"
    spans = apply_batch_udf(
        sanitize_text("text"),
        lambda: partial(_detect_spans, broadcast_tagger.value),
        schema,
        2 << 20,
    )
    return expand_struct(docs, spans)


def _encode_bio_labels(
    tokens: Tokens, spans: list[list[dict] | None]
) -> tuple[list[str], np.ndarray]:
    """Return the kinds and per-token BIO labels: O = 0, and B = 2k + 1, I = 2k + 2 for kind k."""
    valid_spans = [
        (row, span)
        for row, row_spans in enumerate(spans)
        for span in row_spans or ()
        if span and None not in (span["kind"], span["start"], span["end"])
    ]
    kinds = sorted({span["kind"] for _, span in valid_spans})
    labels = np.zeros(len(tokens.words), np.int64)
    for row, span in valid_spans:
        token_indices = np.arange(*tokens.text_bounds[row : row + 2])
        overlapping = token_indices[
            (tokens.starts[token_indices] < span["end"])
            & (tokens.ends[token_indices] > span["start"])
        ]
        labels[overlapping] = 2 * kinds.index(span["kind"]) + 2
        labels[overlapping[:1]] -= 1
    return kinds, labels


def _select_cue_words(tokens: Tokens, labels: np.ndarray, min_count: int) -> pa.Array:
    """Return words that occur frequently in or just before a span, most frequent first."""
    near_span = np.logical_or.reduce(
        [np.roll(labels > 0, -offset) for offset in range(4)]
    )
    words = pc.utf8_lower(tokens.words.dictionary_decode().filter(near_span))
    word_counts = words.filter(pc.utf8_is_alpha(words)).value_counts()
    frequent = word_counts.filter(
        pc.greater_equal(word_counts.field("counts"), min_count)
    )
    return frequent.sort("descending", by="counts").field("values")


def _detect_spans(tagger: SimpleNamespace, texts: pa.Array) -> list[list]:
    regex_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row in pc.indices_nonzero(
        pc.match_substring_regex(texts, "[0-9@]")
    ).to_pylist():
        regex_spans[row] = sorted(
            _find_pattern_matches(texts[row].as_py()), key=lambda span: span[1:]
        )
    predicted_spans: list[list[Span]] = [[] for _ in range(len(texts))]
    for row, span in _predict_spans(tagger, texts):
        predicted_spans[row].append(span)
    return [
        [
            _merge_spans(*args)
            for args in zip(texts, regex_spans, predicted_spans, strict=True)
        ]
    ]


def _find_pattern_matches(text: str) -> Iterator[Span]:
    for kind, pattern in PATTERNS.items():
        if kind != "email" or "@" in text:
            for match in pattern.finditer(text):
                if match[1] and _is_valid(kind, match[1]):
                    yield kind, *match.span()


def _is_valid(kind: str, value: str) -> bool:
    digits = [int(digit) for digit in re.findall("[0-9]", value)]
    if kind == "ip":
        octets = [octet.lstrip("0").zfill(3) for octet in re.findall("[0-9]+", value)]
        return len(octets) == 4 and all(
            len(octet) == 3 and octet <= "255" for octet in octets
        )
    if kind == "card":
        doubled_sum = sum(2 * digit - 9 * (digit > 4) for digit in digits[-2::-2])
        return 16 <= len(digits) <= 19 and (doubled_sum + sum(digits[-1::-2])) % 10 == 0
    return kind != "phone" or 8 <= len(digits) <= 15


def _predict_spans(
    tagger: SimpleNamespace, texts: pa.Array
) -> Iterator[tuple[int, Span]]:
    tokens = tokenize(texts)
    templates = zip(tagger.rows, encode_features(tokens, tagger.cues), strict=True)
    features = np.array(
        [code_to_row.take(codes) for code_to_row, (codes, _) in templates]
    )
    scores = crf.emission_scores(tagger.weights, features)
    scores[tokens.line_bounds[:-1], 2::2] = -np.inf
    labels = crf.viterbi(scores, tagger.transitions, tokens.line_bounds)
    first_tokens = np.flatnonzero(labels % 2)
    boundaries = np.append(
        np.flatnonzero((labels == 0) | (labels % 2 == 1)), len(labels)
    )
    last_tokens = boundaries[np.searchsorted(boundaries, first_tokens, "right")] - 1
    rows = np.searchsorted(tokens.text_bounds, first_tokens, "right") - 1
    for row, first, last in zip(rows, first_tokens, last_tokens, strict=True):
        kind = tagger.kinds[labels[first] // 2]
        yield row, (kind, int(tokens.starts[first]), int(tokens.ends[last]))


def _merge_spans(
    text: pa.Scalar, regex_spans: list[Span], predicted_spans: list[Span]
) -> list[tuple]:
    spans = [(*span, True) for span in regex_spans]
    if predicted_spans:
        content = text.as_py()
        starts = [start for _, start, _ in regex_spans]
        running_max_end = list(
            accumulate((end for _, _, end in regex_spans), max, initial=0)
        )
        spans += [
            (kind, start, end, False)
            for kind, start, end in predicted_spans
            if running_max_end[bisect_left(starts, end)] <= start
            and _is_valid(kind, content[start:end])
        ]
    return sorted(spans, key=lambda span: span[1:3])
