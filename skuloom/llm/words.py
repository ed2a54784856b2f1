"""Vectorized word splitting for Arrow batches of texts, without a Python object per word."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_GAP, _JOINS, _ALONE = range(3)


class Words(NamedTuple):
    """The flattened words of a batch of texts. Text ``i`` spans ``bounds[i]:bounds[i + 1]``."""

    values: pa.LargeStringArray
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray

    def owners(self) -> np.ndarray:
        """Return the index of each word's source text."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))


def build_byte_classes(word: bytes, symbol: bytes = rb"(?!)") -> bytes:
    """Build a ``split_words`` lookup table: each ``word`` byte run or ``symbol`` byte is a word."""
    all_bytes = (bytes([value]) for value in range(256))
    return bytes(
        _JOINS if re.match(word, byte) else _ALONE if re.match(symbol, byte) else _GAP
        for byte in all_bytes
    )


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes and boundary offsets of an array of non-null texts."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def from_utf8_buffers(data: np.ndarray, offsets: np.ndarray) -> pa.LargeStringArray:
    """Build a string array from bytes and offsets; the inverse of ``to_utf8_buffers``."""
    return pa.LargeStringArray.from_buffers(
        len(offsets) - 1, *map(pa.py_buffer, (offsets, data))
    )


def to_list_array(bounds: np.ndarray, values: np.ndarray | pa.Array) -> pa.ListArray:
    return pa.ListArray.from_arrays(pa.array(bounds, pa.int32()), values)


def offsets_of(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert lengths to offsets: their cumulative sum with a leading zero."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand half-open ranges into parallel arrays of range indices and positions."""
    offsets = offsets_of(ends - starts)
    range_indices = np.repeat(np.arange(len(starts)), ends - starts)
    return (
        range_indices,
        np.arange(offsets[-1]) + (starts - offsets[:-1])[range_indices],
    )


def split_words(texts: pa.Array, byte_classes: bytes) -> Words:
    """Split texts into words using a lookup table from ``build_byte_classes``.

    The returned ``starts`` and ``ends`` are byte offsets into ``to_utf8_buffers(texts)``.
    """
    data, offsets = to_utf8_buffers(texts)
    classes = np.frombuffer(data.tobytes().translate(byte_classes), np.uint8)
    is_joinable = classes == _JOINS
    in_word = classes != _GAP
    is_boundary = np.ones(len(data) + 1, bool)
    is_boundary[1:-1] = ~(is_joinable[1:] & is_joinable[:-1])
    is_boundary[offsets] = True
    starts = np.flatnonzero(in_word & is_boundary[:-1])
    ends = np.flatnonzero(in_word & is_boundary[1:]) + 1
    values = from_utf8_buffers(data[in_word], offsets_of(ends - starts))
    return Words(values, np.searchsorted(starts, offsets), starts, ends)


def replace_non_ascii_symbols(texts: pa.Array) -> pa.Array:
    """Replace each non-ASCII character that is not a letter, digit or accent with one space."""
    return pc.replace_substring_regex(texts, r"[^\x00-\x7F\pL\pN\pM]", " ")


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective mixing function on unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def hash_texts(texts: pa.Array) -> np.ndarray:
    """Hash each short text to a uint64 by summing the hashes of its (position, byte) pairs."""
    data, offsets = to_utf8_buffers(texts)
    positions = np.arange(len(data)) - np.repeat(offsets[:-1], np.diff(offsets))
    prefix_sums = np.cumsum(
        np.append(np.uint64(0), splitmix64((256 * positions + data).astype(np.uint64)))
    )
    return np.diff(prefix_sums[offsets])
