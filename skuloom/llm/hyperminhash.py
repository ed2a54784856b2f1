"""HyperMinHash sketches of word shingles (Yu and Weber 2017), vectorized over batches of texts.

Each shingle is hashed into one of 256 buckets. A bucket's minimum hash is stored in a float-like
16-bit register: 6 bits for the leading-zero count, and the 10 bits that follow the first set bit.
"""

from __future__ import annotations

from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from skuloom.llm.words import build_byte_classes, splitmix64, split_words

BUCKET_BITS = 8
BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits compared within a bucket: the most a double can represent exactly.
_VALUE_BITS = 53
_WORD_BYTES = build_byte_classes(rb"[^\x20\x09-\x0D]")


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct shingles of ``width`` words as sorted 64-bit hashes.

    Texts are ASCII-lowercased and split on ASCII whitespace. A text with at least one word but
    fewer than ``width`` yields a single shingle.
    """
    words = split_words(pc.ascii_lower(texts), _WORD_BYTES)
    encoded = words.values.cast(pa.large_binary()).dictionary_encode()
    vocabulary = encoded.dictionary.to_numpy(zero_copy_only=False)
    hashes = np.fromiter(
        map(xxhash.xxh3_64_intdigest, vocabulary), np.uint64, len(vocabulary)
    )
    # Zero-pad between texts so a short text's only shingle does not extend into the next text.
    offsets = words.bounds + width * np.arange(len(words.bounds))
    padded = np.zeros(offsets[-1] + width, np.uint64)
    padded[np.arange(len(encoded)) + width * words.owners()] = hashes[
        encoded.indices.to_numpy()
    ]
    shingles = np.zeros(offsets[-1], np.uint64)
    for shift in range(width):
        shingles = splitmix64(shingles + padded[shift : shift + len(shingles)])
    hash_sets = []
    for start, end in pairwise(offsets.tolist()):
        n_words = end - start - width
        ordered = np.sort(
            shingles[start : start + max(n_words - width + 1, min(n_words, 1))]
        )
        hash_sets.append(
            np.concatenate([ordered[:1], ordered[1:][ordered[1:] != ordered[:-1]]])
        )
    return hash_sets


def compute_registers(hash_sets: list[np.ndarray]) -> np.ndarray:
    """Compute one row of registers per sorted hash set; zero marks an empty bucket."""
    hashes = np.concatenate(hash_sets)
    rows = np.repeat(np.arange(len(hash_sets)), list(map(len, hash_sets)))
    register_ids = rows * BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(np.int64)
    min_indices = np.flatnonzero(np.diff(register_ids, prepend=-1))
    values = (hashes[min_indices] << BUCKET_BITS) >> (64 - _VALUE_BITS)
    fraction, exponent = np.frexp(np.maximum(values, 1).astype(np.float64))
    mantissa = ((2 * fraction - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    registers = np.zeros(len(hash_sets) * BUCKETS, "<u2")
    registers[register_ids[min_indices]] = (
        _VALUE_BITS - exponent + 1
    ) << MANTISSA_BITS | mantissa
    return registers.reshape(-1, BUCKETS)


def rows_per_band(threshold: float, max_miss_rate: float) -> int:
    """Return the largest LSH band size that meets ``max_miss_rate`` for pairs at ``threshold``."""
    miss_rates = {
        rows: (1 - threshold**rows) ** (BUCKETS // rows) for rows in range(1, 33)
    }
    return max(
        (rows for rows, rate in miss_rates.items() if rate <= max_miss_rate), default=1
    )


def band_keys(registers: np.ndarray, band_size: int) -> np.ndarray:
    """Hash each LSH band of ``band_size`` registers to a 64-bit key."""
    n_bands = BUCKETS // band_size
    bands = _densify(registers)[:, : n_bands * band_size].reshape(
        -1, n_bands, band_size
    )
    keys = splitmix64(np.arange(1, n_bands + 1, dtype=np.uint64))
    for row in range(band_size):
        keys = splitmix64(keys + bands[:, :, row])
    return keys.view(np.int64)


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill each empty bucket from the first non-empty one in its own fixed probe sequence.

    Without densification (Shrivastava 2017), short texts would collide on a band just because
    they leave the same buckets empty.
    """
    probes = (
        splitmix64(np.arange(BUCKETS**2, dtype=np.uint64))
        .reshape(BUCKETS, -1)
        .argsort(axis=0)
    )
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe in probes:
        dense[rows, buckets] = fill_values = registers[rows, probe[buckets]]
        rows = rows[fill_values == 0]
        buckets = buckets[fill_values == 0]
        if not len(rows):
            break
    return dense


def estimate_jaccard(
    registers: np.ndarray, sizes: np.ndarray, query_idx: np.ndarray
) -> np.ndarray:
    """Estimate the Jaccard similarity between the sketches at ``query_idx`` and all sketches.

    Truncated registers can match by chance, so the expected number of collisions between unrelated
    sets of the given ``sizes`` is subtracted from the match count.
    """
    non_empty = registers != 0
    # 0xFFFF is never a valid register, so this sentinel keeps empty buckets from matching.
    queries = np.where(non_empty, registers, 0xFFFF)[query_idx]
    matches = np.array(
        [(registers == query).sum(axis=1, dtype=np.int16) for query in queries]
    )
    empty = (~non_empty).astype(np.float32)
    n_occupied = BUCKETS - empty[query_idx] @ empty.T
    return (matches - expected_collisions(sizes[query_idx], sizes)) / np.maximum(
        n_occupied, 1
    )


def expected_collisions(sizes: np.ndarray, other_sizes: np.ndarray) -> np.ndarray:
    """Estimate random register collisions per pair (same leading-zero count and mantissa)."""
    log_survival = np.log1p(-(0.5 ** (BUCKET_BITS + np.arange(_VALUE_BITS + 1))))
    probs, other_probs = (
        np.diff(np.exp(np.outer(x, log_survival))) for x in (sizes, other_sizes)
    )
    return probs @ other_probs.T * BUCKETS / (1 << MANTISSA_BITS)
