"""Tokenization and word-shape features for language-independent PII tagging."""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from skuloom.llm.words import (
    replace_non_ascii_symbols,
    build_byte_classes,
    offsets_of,
    split_words,
    to_utf8_buffers,
)

_TOKEN_BYTE_CLASSES = build_byte_classes(
    rb"[0-9A-Za-z\x80-\xFF]", symbol=rb"[\x21-\x7E]"
)

# Shape codes: 0 is a line boundary, 1 to 32 is a number with that many digits, a symbol uses its
# ASCII code, and codes from 128 cover six word types in six length classes. A token that directly
# follows the previous one, with no space between, gets a separate shape.
_LENGTH_CLASSES = (2, 3, 5, 20, 32)
_NUM_BASE_SHAPES = 128 + 6 * 6
_NUM_SHAPES = 2 * _NUM_BASE_SHAPES
_CONTEXT_RADIUS = 3

# Cue words are bucketed into this many codes to bound the model size for any number of cues.
_NUM_CUE_CODES = 4096


class Tokens(NamedTuple):
    """Alphanumeric runs and single symbols, with their offsets in code points."""

    words: pa.DictionaryArray
    text_bounds: np.ndarray
    line_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray


def tokenize(texts: pa.Array) -> Tokens:
    normalized = replace_non_ascii_symbols(texts)
    data, offsets = to_utf8_buffers(normalized)
    words = split_words(normalized, _TOKEN_BYTE_CLASSES)
    encoded = words.values.dictionary_encode()
    lengths = pc.utf8_length(encoded.dictionary).to_numpy()[encoded.indices.to_numpy()]
    # Convert byte offsets to code point offsets. Multi-byte characters only occur inside tokens.
    extra_bytes = offsets_of(words.ends - words.starts - lengths)
    starts = (
        words.starts
        - extra_bytes[:-1]
        - (offsets - extra_bytes[words.bounds])[words.owners()]
    )
    line_bounds = np.union1d(
        words.bounds, np.searchsorted(words.starts, np.flatnonzero(data == 10))
    )
    return Tokens(encoded, words.bounds, line_bounds, starts, starts + lengths)


def encode_features(tokens: Tokens, cues: pa.Array) -> Iterator[tuple[np.ndarray, int]]:
    """Yield the per-token codes and the cardinality of each feature template.

    ``cues`` are the lowercase words used as lexical features; other words only contribute a shape.
    """
    vocabulary = tokens.words.dictionary
    word_indices = tokens.words.indices.to_numpy()
    is_adjacent = tokens.starts == np.roll(tokens.ends, 1)
    shape_context = _context_values(
        _encode_shapes(vocabulary)[word_indices] + _NUM_BASE_SHAPES * is_adjacent,
        tokens.line_bounds,
    )
    cue_indices = pc.index_in(pc.utf8_lower(vocabulary), cues).fill_null(-1).to_numpy()
    cue_codes = np.where(cue_indices < 0, 0, 1 + cue_indices % _NUM_CUE_CODES)
    cue_context = _context_values(cue_codes[word_indices], tokens.line_bounds)
    num_cues = min(len(cues), _NUM_CUE_CODES) + 1
    for offset in range(-2, 3):
        yield shape_context[offset], _NUM_SHAPES
    for left, right in ((-1, 0), (0, 1), (-2, 0), (0, 2)):
        yield shape_context[left] * _NUM_SHAPES + shape_context[right], _NUM_SHAPES**2
    for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1):
        yield cue_context[offset], num_cues
    for offset in (-1, -2):
        yield cue_context[offset] * _NUM_SHAPES + shape_context[
            0
        ], num_cues * _NUM_SHAPES


def _encode_shapes(words: pa.Array) -> np.ndarray:
    is_decimal, is_alpha, is_lower, is_title, is_upper, is_alnum = (
        predicate(words).to_numpy(zero_copy_only=False)
        for predicate in (
            pc.utf8_is_decimal,
            pc.utf8_is_alpha,
            pc.utf8_is_lower,
            pc.utf8_is_title,
            pc.utf8_is_upper,
            pc.utf8_is_alnum,
        )
    )
    data, offsets = to_utf8_buffers(words)
    lengths = pc.utf8_length(words).to_numpy()
    word_types = np.select(
        [~is_alpha & is_upper, ~is_alpha, is_lower, is_upper, is_title], range(5), 5
    )
    word_shapes = (
        128 + 6 * word_types + np.searchsorted(_LENGTH_CLASSES, lengths, "right")
    )
    is_symbol = (np.diff(offsets) == 1) & ~is_alnum
    return np.select(
        [is_decimal, is_symbol],
        [np.minimum(lengths, 32), data[offsets[:-1]]],
        word_shapes,
    )


def _context_values(
    values: np.ndarray, line_bounds: np.ndarray
) -> dict[int, np.ndarray]:
    """Map each context offset to the neighbouring tokens' values, zero-padded at line ends."""
    line_numbers = np.repeat(np.arange(1, len(line_bounds)), np.diff(line_bounds))
    positions = np.arange(len(values)) + _CONTEXT_RADIUS * line_numbers
    padded = np.zeros(len(values) + _CONTEXT_RADIUS * len(line_bounds), np.int32)
    padded[positions] = values
    return {
        offset: padded.take(positions + offset)
        for offset in range(-_CONTEXT_RADIUS, _CONTEXT_RADIUS + 1)
    }
