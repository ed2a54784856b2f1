"""Find runs of three or more periods using string synchronising sets (Kempa and Kociumaka 2019).

At scale t, each window of t symbols is labelled with its hash. A position is an *anchor* if, among
the t + 1 windows starting there, the first or last has the minimum label. This depends only on the
next 2t symbols, its *context*, so the anchors of a run repeat with its period. Windows with a
period of at most t / 3 are left unlabelled; otherwise every position in a repetitive region would
be an anchor.

Only such regions can span t positions without an anchor. A run with a period in [1.5t, 3t)
therefore has two anchors with equal contexts one period apart, and doubling t covers all periods
of 6 or more. Shorter periods are found by comparing the symbols with a shifted copy. The runs with
smaller periods identify exactly the regions to leave unlabelled at each scale.

Hashes only generate candidates. Every run is verified and extended symbol by symbol, so results
are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np

from skuloom.llm.words import expand_ranges, offsets_of, splitmix64

FIRST_SCALE = 4

_UNLABELLED = np.iinfo(np.uint64).max
_POSITION_BITS = 32
_POSITION_MASK = np.uint64(2**_POSITION_BITS - 1)


def find_cubic_runs(symbols: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return one (start, end, smallest period) row per run, sorted by start and then period.

    Text ``i`` is ``symbols[offsets[i]:offsets[i + 1]]``. Symbols must be non-negative.
    """
    # Concatenate the texts longest first so each scale only processes a prefix. Append a unique
    # sentinel to each text so runs cannot cross text boundaries.
    order = np.argsort(-np.diff(offsets))
    lengths = np.diff(offsets)[order]
    _, source_indices = expand_ranges(offsets[:-1][order], offsets[1:][order] + 1)
    ends = offsets_of(lengths + 1)
    sequence = np.append(symbols, 0)[source_indices]
    sequence[ends[1:] - 1] = -1 - np.arange(len(order))

    runs = _short_period_runs(sequence)
    labels, scale = splitmix64(sequence.astype(np.uint64)), 1
    while size := ends[np.count_nonzero(lengths >= 3 * _min_period(scale))]:
        labels = labels[: size - scale + 1]
        contexts = splitmix64(
            labels[:-scale] * np.uint64(3) + labels[scale:] + np.uint64(scale)
        )
        if scale >= FIRST_SCALE:
            anchors = select_anchors(labels, scale, runs[runs[:, 0] < size])
            candidates = equal_context_pairs(anchors, contexts, scale)
            new_runs = (
                _extend_runs(sequence[:size], positions, period, scale)
                for period, positions in candidates
            )
            runs = _deduplicate_runs(np.concatenate([runs, *new_runs]))
        labels, scale = contexts, 2 * scale

    runs[:, :2] = source_indices[runs[:, :2]]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def select_anchors(labels: np.ndarray, scale: int, runs: np.ndarray) -> np.ndarray:
    """Compute the synchronising set from the window labels and the runs of all smaller scales."""
    labels = labels >> np.uint64(1)
    starts, ends, _ = runs[
        (3 * runs[:, 2] <= scale) & (runs[:, 1] - runs[:, 0] >= scale)
    ].T
    labels[expand_ranges(starts, ends - scale + 1)[1]] = _UNLABELLED
    rolling_min, width = labels[:-1], 1
    while width < scale:
        rolling_min = np.minimum(rolling_min[:-width], rolling_min[width:])
        width = 2 * width
    endpoint_min = np.minimum(labels[:-scale], labels[scale:])
    return np.flatnonzero((endpoint_min <= rolling_min) & (endpoint_min != _UNLABELLED))


def equal_context_pairs(
    anchors: np.ndarray, contexts: np.ndarray, scale: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Pair each candidate period at this scale with the anchors whose context recurs after it."""
    keys = np.sort(contexts[anchors] & ~_POSITION_MASK | anchors.astype(np.uint64))
    candidates = [keys[:0]]
    # Anchors with equal contexts are over scale / 3 apart, so the loop ends within nine steps.
    for step in count(1):
        distances = keys[step:] - keys[:-step]
        in_range = distances < 2 * _min_period(scale)
        if not in_range.any():
            break
        in_range &= distances >= _min_period(scale)
        candidates.append(
            distances[in_range] << _POSITION_BITS
            | keys[:-step][in_range] & _POSITION_MASK
        )
    sorted_candidates = np.sort(np.concatenate(candidates))
    periods, group_starts = np.unique(
        sorted_candidates >> _POSITION_BITS, return_index=True
    )
    positions = np.split(
        (sorted_candidates & _POSITION_MASK).astype(np.int64), group_starts
    )[1:]
    return zip(periods.tolist(), positions, strict=True)


def _min_period(scale: int) -> int:
    return 3 * scale // 2


def _short_period_runs(symbols: np.ndarray) -> np.ndarray:
    periods = range(1, _min_period(FIRST_SCALE))
    runs = [
        _runs_from_positions(np.flatnonzero(symbols[:-p] == symbols[p:]), p)
        for p in periods
    ]
    return _deduplicate_runs(np.concatenate(runs))


def _extend_runs(
    symbols: np.ndarray, anchors: np.ndarray, period: int, scale: int
) -> np.ndarray:
    """Verify candidate anchors and extend them to maximal runs.

    A run has a candidate in every period, so scanning one period around each covers both its ends.
    """
    ends = np.minimum(anchors + period + 2 * scale, len(symbols) - period)
    starts = np.maximum(anchors - period, np.append(0, ends[:-1]))
    _, positions = expand_ranges(starts, ends)
    return _runs_from_positions(
        positions[symbols[positions] == symbols[positions + period]], period
    )


def _runs_from_positions(positions: np.ndarray, period: int) -> np.ndarray:
    """Build runs from the ascending positions whose symbol recurs one ``period`` later."""
    starts = positions[np.diff(positions, prepend=-2) != 1]
    ends = positions[np.diff(positions, append=-2) != 1] + 1 + period
    runs = np.stack([starts, ends, np.full_like(starts, period)], axis=1)
    return runs[ends - starts >= 3 * period]


def _deduplicate_runs(runs: np.ndarray) -> np.ndarray:
    """Keep the smallest period for each span, since multiples of a period match the same span."""
    runs = runs[np.lexsort(runs.T[::-1])]
    return runs[np.diff(runs[:, :2], axis=0, prepend=-1).any(axis=1)]
