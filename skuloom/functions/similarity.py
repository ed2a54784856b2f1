"""Ratcliff-Obershelp name similarity and cheap upper bounds for pruning. Runs in Python workers."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from difflib import SequenceMatcher

import numpy as np
from pyspark.sql.types import DoubleType

from skuloom.functions.workers import make_arrow_udf, register_module_by_value

register_module_by_value(__name__)

# difflib's autojunk threshold: from this length, frequent candidate characters do not seed matches.
_LONG_NAME_LENGTH = 200
_WORD_BITS = 64
_MAX_COUNTED_REPEATS = 8
_VECTORIZE_THRESHOLD = 24
_ROUNDING_SAFETY_FACTOR = 0.9999
_LETTER_CLASSES = 61


def similarity(name: str, candidate: str) -> float:
    """Return 2 * characters in matching blocks / combined length, or 0 if either name is empty.

    The measure is not symmetric.
    """
    if not name or not candidate:
        return 0.0
    if name == candidate:
        return 1.0
    if len(candidate) >= _LONG_NAME_LENGTH:
        return SequenceMatcher(a=name, b=candidate).ratio()
    match_count, stack = 0, [(name, candidate)]
    while stack:
        left, right = stack.pop()
        start = size = offset = 0
        for _ in left:
            if left[offset : offset + size + 1] in right:
                start, size = offset, size + 1
            else:
                offset += 1
        if size:
            match_count += size
            before, _, after = right.partition(left[start : start + size])
            if before and start:
                stack.append((left[:start], before))
            if after:
                stack.append((left[start + size :], after))
    return 2.0 * match_count / (len(name) + len(candidate))


name_similarity = make_arrow_udf(similarity, DoubleType())


def similarity_upper_bounds(
    names: Sequence[str], candidates: Sequence[str], threshold: float
) -> np.ndarray:
    """Return an upper bound on the similarity of each name-candidate pair, or zero for pairs
    whose character overlap cannot reach ``threshold``.

    Matching blocks form a common subsequence, which in turn uses only shared characters. One
    matrix product gives the character overlap of all pairs; the longest common subsequence (LCS)
    is computed only where that bound is at least ``threshold``. Names must not be empty.
    """
    texts = [*names, *candidates]
    num_names = len(names)
    lengths = np.array([len(text) for text in texts])
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    char_ids = np.unique(code_points, return_inverse=True)[1]
    text_ids = np.repeat(np.arange(len(texts)), lengths)

    overlap = _character_overlap_bounds(text_ids, char_ids, num_names)
    min_matches = (lengths * threshold / 2 * _ROUNDING_SAFETY_FACTOR).astype(np.float32)
    rows, columns = np.nonzero(
        overlap >= min_matches[:num_names, None] + min_matches[num_names:]
    )
    match_counts = overlap[rows, columns].astype(int)
    candidate_ids = num_names + columns
    fits_word = np.maximum(lengths[rows], lengths[candidate_ids]) <= _WORD_BITS
    if fits_word.sum() >= _VECTORIZE_THRESHOLD:
        match_counts[fits_word] = _build_lcs_scorer(text_ids, char_ids, lengths)(
            rows[fits_word], candidate_ids[fits_word]
        )
    bounds = np.zeros(overlap.shape)
    bounds[rows, columns] = (
        2.0 * match_counts / (lengths[rows] + lengths[candidate_ids])
    )
    return bounds


def build_pair_filter(
    texts: Sequence[str], threshold: float
) -> Callable[..., np.ndarray]:
    """Build a filter that applies the bounds of ``similarity_upper_bounds`` to selected pairs.

    The returned function takes two arrays of indices into ``texts`` and returns the positions of
    the pairs that may reach ``threshold``, excluding self-pairs. Characters are hashed into a few
    buckets; collisions can only raise a bound.
    """
    lengths = np.array([len(text) for text in texts], np.int64)
    code_points = np.frombuffer("".join(texts).encode("utf-32-le"), np.uint32)
    char_ids = (code_points % _LETTER_CLASSES).astype(np.uint8)
    text_ids = np.repeat(np.arange(len(texts)), lengths)
    flat_counts = np.bincount(
        text_ids * _LETTER_CLASSES + char_ids, minlength=len(texts) * _LETTER_CLASSES
    )
    char_counts = flat_counts.reshape(-1, _LETTER_CLASSES).astype(
        np.min_scalar_type(lengths.max(initial=0))
    )
    compute_lcs_lengths = _build_lcs_scorer(text_ids, char_ids, lengths)

    def filter_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        min_matches = (lengths[left] + lengths[right]) * (
            threshold / 2 * _ROUNDING_SAFETY_FACTOR
        )
        overlap = np.minimum(
            char_counts.take(left, axis=0), char_counts.take(right, axis=0)
        )
        match_counts = overlap.sum(axis=1, dtype=char_counts.dtype)
        is_candidate = (left != right) & (match_counts >= min_matches)
        short_pairs = np.flatnonzero(
            is_candidate & (np.maximum(lengths[left], lengths[right]) <= _WORD_BITS)
        )
        if len(short_pairs):
            is_candidate[short_pairs] = (
                compute_lcs_lengths(left[short_pairs], right[short_pairs])
                >= min_matches[short_pairs]
            )
        return np.flatnonzero(is_candidate)

    return filter_pairs


def _character_overlap_bounds(
    text_ids: np.ndarray, char_ids: np.ndarray, num_names: int
) -> np.ndarray:
    """Return an upper bound on the size of each pair's character multiset intersection."""
    counts = np.zeros((text_ids[-1] + 1, char_ids.max() + 1), np.int32)
    np.add.at(counts, (text_ids, char_ids), 1)
    max_overlap = np.minimum(counts[:num_names].max(0), counts[num_names:].max(0))
    char_idx, repeat_idx = np.nonzero(
        max_overlap[:, None] > np.arange(_MAX_COUNTED_REPEATS)
    )
    indicators = (counts[:, char_idx] > repeat_idx).astype(np.float32)
    excess = np.maximum(counts - _MAX_COUNTED_REPEATS, 0).sum(1, dtype=np.float32)
    return indicators[:num_names] @ indicators[num_names:].T + np.minimum(
        excess[:num_names, None], excess[num_names:]
    )


def _build_lcs_scorer(
    text_ids: np.ndarray, char_ids: np.ndarray, lengths: np.ndarray
) -> Callable[..., np.ndarray]:
    """Build a bit-parallel LCS length scorer (Hyyrö 2004) for texts that fit a machine word.

    The returned function takes two arrays of text indices. Bit masks are reused across calls.
    """
    positions = np.arange(len(text_ids)) - (np.cumsum(lengths) - lengths)[text_ids]
    fits_word = lengths[text_ids] <= _WORD_BITS
    pad_id = int(char_ids.max()) + 1
    text_ids = text_ids[fits_word]
    char_ids = char_ids[fits_word]
    positions = positions[fits_word]
    masks = np.zeros(len(lengths) * (pad_id + 1), np.uint64)
    np.add.at(
        masks,
        text_ids * (pad_id + 1) + char_ids,
        np.uint64(1) << positions.astype(np.uint64),
    )
    padded_chars = np.full(
        (_WORD_BITS, len(lengths)), pad_id, np.min_scalar_type(pad_id)
    )
    padded_chars[positions, text_ids] = char_ids

    def compute_lcs_lengths(left: np.ndarray, right: np.ndarray) -> np.ndarray:
        mask_offsets = left * (pad_id + 1)
        unmatched = np.full(len(left), np.iinfo(np.uint64).max, np.uint64)
        for chars in padded_chars[: lengths[right].max()]:
            matches = unmatched & masks.take(mask_offsets + chars.take(right))
            unmatched = (unmatched + matches) | (unmatched - matches)
        return np.bitwise_count(~unmatched)

    return compute_lcs_lengths
