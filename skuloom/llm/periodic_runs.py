"""Find and collapse periodic runs: word sequences that repeat consecutively within a text."""

from __future__ import annotations

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skuloom.llm.columns import apply_batch_udf, sanitize_text, expand_struct
from skuloom.llm.synchronising import find_cubic_runs
from skuloom.llm.words import (
    to_list_array,
    from_utf8_buffers,
    build_byte_classes,
    offsets_of,
    split_words,
    to_utf8_buffers,
)

MIN_WORDS = 24
MIN_REPEATS = 3

_WORD_BYTES = build_byte_classes(rb"[^ \t-\r]")
_RESULT_SCHEMA = """n_words BIGINT, runs ARRAY<STRUCT<start: BIGINT, length: BIGINT, period: BIGINT>>,
             collapsed STRING"""
_SLICE_BYTES = 1 << 20


def find_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: float = MIN_REPEATS
) -> DataFrame:
    """Add ``n_words``, ``runs`` (sorted by start and period) and the ``collapsed`` form of ``text``.

    Words are split on ASCII whitespace and compared exactly. A run is a maximal periodic sequence
    of words, reported with its smallest ``period``, whose ``length`` is at least ``min_words`` and
    at least ``min_repeats`` periods. ``start`` is a 0-based word index. All runs are reported,
    including overlapping and nested ones. Collapsing removes every word of a run after its first
    period, along with the preceding whitespace, and leaves the rest of the text unchanged.

    Rows are processed independently and in full, with no shuffle, so duplicate rows get the same
    result and empty input yields empty output. Null text is treated as empty. Very long texts need
    about 150 bytes of memory per word. Existing columns with the output names are replaced.
    """
    return expand_struct(docs, _runs_column(min_words, min_repeats))


def collapse_runs(
    docs: DataFrame, min_words: int = MIN_WORDS, min_repeats: float = MIN_REPEATS
) -> DataFrame:
    """Replace ``text`` with its collapsed form (see ``find_runs``), preserving nulls."""
    collapsed = _runs_column(min_words, min_repeats)["collapsed"]
    return docs.withColumn("text", F.when(F.col("text").isNotNull(), collapsed))


def _runs_column(min_words: int, min_repeats: float) -> Column:
    if min_repeats < MIN_REPEATS:
        raise ValueError(f"runs are only found from {MIN_REPEATS} repeats on")
    process_batch = partial(_find_runs_in_batch, min_words, min_repeats)
    return apply_batch_udf(
        sanitize_text("text"), lambda: process_batch, _RESULT_SCHEMA, _SLICE_BYTES
    )


def _find_runs_in_batch(min_words: int, min_repeats: float, texts: pa.Array) -> list:
    words = split_words(texts, _WORD_BYTES)
    runs = find_cubic_runs(
        words.values.dictionary_encode().indices.to_numpy(), words.bounds
    )
    meets_min_length = runs[:, 1] - runs[:, 0] >= np.maximum(
        min_words, min_repeats * runs[:, 2]
    )
    starts, ends, periods = runs[meets_min_length].T
    run_offsets = np.searchsorted(starts, words.bounds)
    text_starts = np.repeat(words.bounds[:-1], np.diff(run_offsets))
    run_structs = pa.StructArray.from_arrays(
        [starts - text_starts, ends - starts, periods], ["start", "length", "period"]
    )
    collapsed = _remove_byte_ranges(
        texts, words.ends[starts + periods - 1], words.ends[ends - 1]
    )
    return [np.diff(words.bounds), to_list_array(run_offsets, run_structs), collapsed]


def _remove_byte_ranges(
    texts: pa.Array, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Remove the given byte ranges, which may overlap, from the texts."""
    data, offsets = to_utf8_buffers(texts)
    keep_mask = np.ones(len(data), bool)
    for start, end in zip(starts.tolist(), ends.tolist(), strict=True):
        keep_mask[start:end] = False
    return from_utf8_buffers(data[keep_mask], offsets_of(keep_mask)[offsets])
