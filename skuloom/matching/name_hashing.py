"""Multi-probe MinHash for names (after Lv et al. 2007). Runs in Python workers.

A band key combines the minimum bigram hash from each of several hash functions. Longer keys give
fewer false positives, but similar names are more likely to differ in one component. To compensate,
a name is indexed under its primary key and also probes the keys in which one component is replaced
by the second-smallest hash.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType

from skuloom.functions.similarity import build_pair_filter
from skuloom.functions.workers import register_module_by_value

register_module_by_value(__name__)

# Probing in one direction finds 93% of the pairs that share 50% of their bigrams, 99.5% of those
# that share 60%, and 0.6% of those that share 10%.
BANDS = 20
HASHES_PER_BAND = 4

# Batches are small enough for their arrays to fit in the CPU cache.
_NAMES_PER_BATCH = 400
_PAIRS_PER_BATCH = 16_000
_BYTES_PER_BATCH = 8 << 20
_CODE_POINT_BITS = 21
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def _mix_bits(values: np.ndarray) -> np.ndarray:
    for _ in range(2):
        values = (values ^ values >> 32) * _HASH_MULTIPLIER
    return values ^ values >> 29


def keys_of(names: pa.Array) -> pa.Array:
    """Return each name's primary band keys, then its extra probe keys. Names must be non-empty."""
    key_batches = map(_flat_band_keys, batched(names.to_pylist(), _NAMES_PER_BATCH))
    offsets = np.arange(len(names) + 1, dtype=np.int32) * BANDS * (1 + HASHES_PER_BAND)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, np.int64), *key_batches])
    )


def _flat_band_keys(names: Sequence[str]) -> np.ndarray:
    padded = [f" {name} " for name in names]
    code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32).astype(
        np.uint64
    )
    bigram_counts = np.array([len(name) - 1 for name in padded], np.int64)
    name_ids = np.repeat(np.arange(len(bigram_counts)), bigram_counts)
    offsets = np.cumsum(bigram_counts) - bigram_counts
    positions = np.arange(len(name_ids)) + name_ids
    bigrams = _mix_bits(
        code_points[positions] << _CODE_POINT_BITS | code_points[positions + 1]
    )

    # The smallest and second-smallest hash of each name for each hash function.
    min_hashes = np.empty((2, BANDS * HASHES_PER_BAND, len(bigram_counts)), np.uint64)
    for row, multiplier in enumerate(
        _mix_bits(np.arange(1, 1 + min_hashes.shape[1], dtype=np.uint64)) | 1
    ):
        hashes = bigrams * multiplier
        min_hashes[0, row] = minima = np.minimum.reduceat(hashes, offsets)
        min_hashes[1, row] = (
            np.minimum.reduceat(hashes - minima[name_ids] - 1, offsets) + minima + 1
        )

    components, alternates = _mix_bits(min_hashes).reshape(
        2, BANDS, HASHES_PER_BAND, len(bigram_counts)
    )
    primary_keys = components.sum(axis=1)
    return (
        np.concatenate(
            [primary_keys, *(primary_keys[:, None] - components + alternates)]
        )
        .T.ravel()
        .view(np.int64)
    )


band_keys = F.arrow_udf(keys_of, ArrayType(LongType()))


def plausible_pairs(
    floor: float, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(brand, name, candidate)`` for non-identical names in a tile that may be similar.

    ``floor`` is the similarity threshold. Input must be sorted by ``tile``. Most tiles are tiny, so
    many are filtered in one batch.
    """
    for batch in rebatch_by_tile(batches):
        tile_ids, is_probe, is_offer, offer_counts = _tile_layout(batch)
        probes_with_candidates = np.bincount(
            tile_ids, is_probe & (offer_counts[tile_ids] > is_offer)
        )
        if probes_with_candidates.any():
            yield from _prefilter_pairs(
                floor, batch.filter(probes_with_candidates[tile_ids] > 0)
            )


def rebatch_by_tile(
    batches: Iterator[pa.RecordBatch], target_bytes: int = _BYTES_PER_BATCH
) -> Iterator[pa.RecordBatch]:
    """Regroup rows into batches of about ``target_bytes`` that end on tile boundaries."""
    buffered: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        buffered.append(batch)
        if sum(part.nbytes for part in buffered) >= target_bytes:
            combined = pa.concat_batches(buffered)
            tiles = combined["tile"].to_numpy()
            last_tile_start = int(np.searchsorted(tiles, tiles[-1]))
            buffered = [combined.slice(last_tile_start)]
            if last_tile_start:
                yield combined.slice(0, last_tile_start)
    if buffered:
        yield pa.concat_batches(buffered)


def _tile_layout(batch: pa.RecordBatch) -> tuple[np.ndarray, ...]:
    """Return each row's zero-based tile ID, probe flag and offer flag, and offers per tile."""
    hashes, is_probe, is_offer = (
        np.asarray(batch[column]) for column in ("tile", "asks", "offers")
    )
    tile_ids = np.cumsum(np.append(False, hashes[1:] != hashes[:-1]))
    return (
        tile_ids,
        is_probe,
        is_offer,
        np.bincount(tile_ids[is_offer], minlength=tile_ids[-1] + 1),
    )


def _prefilter_pairs(floor: float, batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    tile_ids, is_probe, is_offer, offer_counts = _tile_layout(batch)
    encoded = batch["name"].dictionary_encode()
    name_ids = encoded.indices.to_numpy()
    pair_filter = build_pair_filter(encoded.dictionary.to_pylist(), floor)
    probe_rows = np.flatnonzero(is_probe)
    offer_rows = np.flatnonzero(is_offer)
    offer_ends = np.cumsum(offer_counts)
    split_points = (
        np.flatnonzero(
            np.diff(np.cumsum(offer_counts[tile_ids[probe_rows]]) // _PAIRS_PER_BATCH)
        )
        + 1
    )
    for probe_chunk in np.split(probe_rows, split_points):
        pair_counts = offer_counts[tile_ids[probe_chunk]]
        left = np.repeat(probe_chunk, pair_counts)
        offsets = np.repeat(
            offer_ends[tile_ids[probe_chunk]] - np.cumsum(pair_counts), pair_counts
        )
        right = offer_rows[offsets + np.arange(len(left))]
        selected = pair_filter(name_ids[left], name_ids[right])
        probe_names = batch.select(["brand", "name"]).take(left[selected])
        yield probe_names.append_column(
            "candidate", batch["name"].take(right[selected])
        )
