"""Fuzzy name matching within one bounded-size tile of a brand. Runs in Python workers."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from skuloom.functions.similarity import similarity, similarity_upper_bounds
from skuloom.functions.workers import register_module_by_value

register_module_by_value(__name__)

_PREFILTER_THRESHOLD = 6
_LINKS_PER_BATCH = 10_000


def similar_names(
    floor: float, both_ways: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield ``(brand, name, candidate, similarity)`` for unequal names scoring at least ``floor``.

    Each tile's ``asking`` names are compared with its ``offered`` names, or with each other if
    ``offered`` is empty. The similarity upper bounds are symmetric, so ``both_ways`` only adds a
    reverse comparison for the few pairs that pass the prefilter.
    """
    links: list[dict] = []
    for batch in batches:
        for tile in zip(batch["brand"], batch["asking"], batch["offered"], strict=True):
            brand, query_entries, candidate_entries = (value.as_py() for value in tile)
            for pair in _prefilter_pairs(query_entries, candidate_entries, floor):
                for name, candidate in (pair, pair[::-1]) if both_ways else (pair,):
                    if (
                        name != candidate
                        and (score := similarity(name, candidate)) >= floor
                    ):
                        link = {"brand": brand, "name": name, "candidate": candidate}
                        links.append(link | {"similarity": score})
                if len(links) >= _LINKS_PER_BATCH:
                    yield pa.RecordBatch.from_pylist(links)
                    links = []
    if links:
        yield pa.RecordBatch.from_pylist(links)


def _prefilter_pairs(
    query_entries: list[dict], candidate_entries: list[dict], floor: float
) -> Iterator[tuple[str, str]]:
    sides = query_entries, candidate_entries or query_entries
    names, candidates = ([entry["name"] for entry in side] for side in sides)
    mask = np.ones((len(names), len(candidates)), bool)
    if not candidate_entries:
        mask = np.triu(mask, 1)
    if np.count_nonzero(mask) >= _PREFILTER_THRESHOLD:
        mask &= similarity_upper_bounds(names, candidates, floor) >= floor
    return (
        (names[row], candidates[column])
        for row, column in zip(*mask.nonzero(), strict=True)
    )
