"""Detect and remove benchmark contamination in training documents.

The benchmark's word n-grams are hashed into a broadcast index. Every document n-gram is looked up
in the index, and each hash match is verified word by word. The documents are never materialized.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial, reduce
from itertools import pairwise
from types import SimpleNamespace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from skuloom.functions.sql import aggregate_by
from skuloom.functions.workers import make_arrow_udf
from skuloom.llm.columns import (
    apply_batch_udf,
    sanitize_text,
    unused_column_name,
    expand_struct,
    with_lookup,
)
from skuloom.llm.words import (
    to_list_array,
    build_byte_classes,
    expand_ranges,
    splitmix64,
    split_words,
)
from skuloom.operators.sequences import running_sum, scan_all
from skuloom.scratch import materialize

WINDOW_WORDS = 10
MAX_BROADCAST_BYTES = 16 << 20

# After ASCII lowercasing, words consist of digits, letters and any non-ASCII characters.
_WORD_BYTES = build_byte_classes(rb"[0-9a-z\x80-\xFF]")
_WORD = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_FILTER_BITS = 22
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = WINDOW_WORDS,
    broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Flag words in ``text`` that belong to a ``window``-word n-gram from a benchmark item.

    Adds or replaces ``n_words``, ``n_hit``, ``spans`` (matched word ranges, zero-based and
    end-exclusive), ``item_ids`` (sorted strings) and ``contaminated``. Matching ignores ASCII case
    and punctuation. An item shorter than ``window`` words must match in full.

    Null and empty texts have no words in either input. Returns one row per input document,
    including duplicates. Texts are never truncated. Items with the same id count as one. An item
    with a null id still matches but is omitted from ``item_ids``. A benchmark larger than
    ``broadcast_bytes`` is processed in chunks of that size, with one pass over the documents per
    chunk. Only matches are stored between passes; the last pass joins them back to the documents.
    """
    if window < 1:
        raise ValueError("window must be positive")
    previous_matches, index = [], None
    join_key = F.struct(
        *(F.xxhash64(F.lit(half), sanitize_text("text")).alias(half) for half in "ab")
    )
    for items in _pieces(benchmark, broadcast_bytes):
        if index is not None:
            scanned = expand_struct(
                docs.select(join_key.alias("key"), "text"), _match_ngrams(index)
            )
            contaminated = scanned.filter("size(hit_words) > 0").drop("text")
            previous_matches.append(materialize(contaminated.distinct()))
            index.destroy()
        index = docs.sparkSession.sparkContext.broadcast(
            _build_ngram_index(items, window)
        )
    temp_col = unused_column_name(docs)
    annotated = docs.withColumn(temp_col, F.explode(F.array(_match_ngrams(index))))
    if not previous_matches:
        return expand_struct(annotated, _summarize_matches(F.col(temp_col))).drop(
            temp_col
        )
    agg_exprs = {
        field: f"flatten(collect_list({field}))" for field in ("hit_words", "item_ids")
    }
    lookup_df = materialize(
        aggregate_by(reduce(DataFrame.union, previous_matches), ["key"], **agg_exprs)
    )
    merged = with_lookup(
        annotated,
        join_key,
        lookup_df,
        lambda entry: _summarize_matches(_merge_matches(entry, annotated[temp_col])),
    )
    return merged.drop(temp_col)


def drop_contaminated_documents(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Return the rows not flagged by ``find_contamination``, with their original columns."""
    annotated = find_contamination(
        docs.select(F.struct("*").alias("row"), "text"), benchmark, **options
    )
    return annotated.filter("NOT contaminated").select("row.*")


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, **options: int
) -> DataFrame:
    """Run ``find_contamination`` and remove each matched span from ``text``."""
    annotated = find_contamination(docs, benchmark, **options)
    cleaned_text = make_arrow_udf(_cut, StringType())(
        F.when(annotated.contaminated, sanitize_text("text")), "spans"
    )
    return annotated.withColumn("text", F.coalesce(cleaned_text, "text"))


def _cut(text: str, spans: list[dict]) -> str:
    word_offsets = [word.span() for word in _WORD.finditer(text)]
    char_spans = [
        (word_offsets[span["start"]][0], word_offsets[span["end"] - 1][1])
        for span in spans
    ]
    span_pairs = pairwise([(0, 0), *char_spans, (len(text), len(text))])
    return "".join(
        text[prev_span[1] : next_span[0]] for prev_span, next_span in span_pairs
    )


def _pieces(benchmark: DataFrame, max_bytes: int) -> Iterator[pa.Table]:
    """Collect the benchmark items to the driver in chunks of at most ``max_bytes`` plus one item."""
    items = benchmark.select(
        F.col("item_id").cast("string"), sanitize_text("text").alias("text")
    )
    size_expr = "octet_length(text) + coalesce(octet_length(item_id), 0) + 1"
    total_bytes = items.selectExpr(f"coalesce(sum({size_expr}), 0)").first()[0]
    if total_bytes <= max_bytes:
        yield items.toArrow()
        return
    with_offsets = materialize(
        scan_all(items, ["item_id", "text"], {"reach": running_sum(size_expr)})
    )
    for start in range(0, total_bytes, max_bytes):
        yield with_offsets.filter(
            f"reach > {start} AND reach <= {start + max_bytes}"
        ).toArrow()


def _build_ngram_index(
    items: pa.Table, window: int, multiplier: int = _HASH_MULTIPLIER
) -> SimpleNamespace:
    """Index the distinct n-grams, sorted by hash, with their word offsets and source items."""
    words = split_words(pc.ascii_lower(items["text"].combine_chunks()), _WORD_BYTES)
    encoded = words.values.dictionary_encode()
    word_ids = np.pad(encoded.indices.to_numpy() + 1, (0, window))
    widths = np.minimum(np.diff(words.bounds), window)
    item_indices, starts = expand_ranges(
        words.bounds[:-1], words.bounds[1:] - widths + (widths > 0)
    )
    widths = widths[item_indices]
    hashes = np.zeros(len(starts), np.uint64)
    for width, running_hashes in _ngram_hashes(word_ids, window, multiplier):
        hashes[widths == width] = running_hashes[starts[widths == width]]
    order = np.argsort(hashes)
    hashes, item_indices, starts, widths = (
        array[order] for array in (hashes, item_indices, starts, widths)
    )
    is_first = np.ones(len(hashes), bool)
    is_first[1:] = (widths[1:] != widths[:-1]) | ~_ngrams_equal(
        word_ids, starts[1:], word_ids, starts[:-1], widths[1:]
    )
    hash_filter = np.zeros(1 << _FILTER_BITS, bool)
    hash_filter[hashes >> (64 - _FILTER_BITS)] = True
    return SimpleNamespace(
        vocabulary=encoded.dictionary,
        ids=word_ids,
        multiplier=multiplier,
        present=np.packbits(hash_filter),
        hashes=hashes[is_first],
        starts=starts[is_first].astype(np.int32),
        widths=widths[is_first].astype(np.int32),
        widths_in_use=set(np.unique(widths).tolist()),
        owner_bounds=np.append(np.flatnonzero(is_first), len(is_first)).astype(
            np.int32
        ),
        owners=item_indices.astype(np.int32),
        item_ids=items["item_id"].combine_chunks(),
    )


def _ngram_hashes(
    word_ids: np.ndarray, max_width: int, multiplier: int
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each width with the n-gram hash at every position. ``word_ids`` must be right-padded."""
    word_hashes = splitmix64(word_ids.astype(np.uint64))
    running_hashes = np.zeros(len(word_ids) - max_width, np.uint64)
    for offset in range(max_width):
        running_hashes += word_hashes[offset : offset + len(running_hashes)]
        running_hashes *= np.uint64(multiplier)
        yield offset + 1, running_hashes


def _ngrams_equal(
    left_ids: np.ndarray,
    left_starts: np.ndarray,
    right_ids: np.ndarray,
    right_starts: np.ndarray,
    widths: np.ndarray,
) -> np.ndarray:
    is_equal = np.ones(len(left_starts), bool)
    for offset in range(widths.max(initial=0)):
        is_equal &= (offset >= widths) | (
            left_ids[left_starts + offset] == right_ids[right_starts + offset]
        )
    return is_equal


def _match_ngrams(index: Broadcast) -> Column:
    schema_ddl = "n_words BIGINT, hit_words ARRAY<INT>, item_ids ARRAY<STRING>"
    return apply_batch_udf(
        sanitize_text("text"), lambda: partial(_scan_batch, index.value), schema_ddl
    )


def _scan_batch(index: SimpleNamespace, texts: pa.Array) -> list:
    words = split_words(pc.ascii_lower(texts), _WORD_BYTES)
    max_width = max(index.widths_in_use, default=0)
    word_to_doc = words.owners()
    vocab_indices = pc.index_in(words.values, index.vocabulary).fill_null(-1).to_numpy()
    word_ids = np.pad(vocab_indices + 1, (0, max_width))
    hash_filter = np.unpackbits(index.present).view(bool)
    is_hit = np.zeros(len(vocab_indices), bool)
    matches = [np.empty((2, 0), np.int64)]
    for width, hashes in _ngram_hashes(word_ids, max_width, index.multiplier):
        if width not in index.widths_in_use:
            continue
        starts = np.flatnonzero(
            hash_filter[(hashes >> (64 - _FILTER_BITS)).view(np.int64)]
        )
        starts = starts[starts + width <= words.bounds[word_to_doc[starts] + 1]]
        hash_bounds = (
            np.searchsorted(index.hashes, hashes[starts], side)
            for side in ("left", "right")
        )
        range_indices, ngrams = expand_ranges(*hash_bounds)
        same_width = index.widths[ngrams] == width
        starts, ngrams = starts[range_indices][same_width], ngrams[same_width]
        verified = _ngrams_equal(
            word_ids, starts, index.ids, index.starts[ngrams], index.widths[ngrams]
        )
        for offset in range(width):
            is_hit[starts[verified] + offset] = True
        matches.append(np.stack([word_to_doc[starts], ngrams])[:, verified])

    doc_indices, ngrams = np.unique(np.hstack(matches), axis=1)
    range_indices, postings = expand_ranges(
        index.owner_bounds[ngrams], index.owner_bounds[ngrams + 1]
    )
    doc_indices, item_indices = np.unique(
        np.stack([doc_indices[range_indices], index.owners[postings]]), axis=1
    )
    hit_positions = np.flatnonzero(is_hit)
    return [
        np.diff(words.bounds),
        to_list_array(
            np.searchsorted(hit_positions, words.bounds),
            hit_positions - words.bounds[word_to_doc[hit_positions]],
        ),
        to_list_array(
            np.searchsorted(doc_indices, np.arange(len(texts) + 1)),
            index.item_ids.take(item_indices),
        ),
    ]


def _merge_matches(previous: Column, current: Column) -> Column:
    merged_arrays = (
        F.coalesce(
            F.array_union(previous[field], current[field]), current[field]
        ).alias(field)
        for field in ("hit_words", "item_ids")
    )
    return F.struct(current["n_words"].alias("n_words"), *merged_arrays)


def _summarize_matches(matches: Column) -> Column:
    def build_spans(positions: Column) -> Column:
        def find_boundaries(step: int) -> Column:
            return F.filter(
                positions, lambda x, i: ~F.get(positions, i + step).eqNullSafe(x + step)
            )

        return F.zip_with(
            find_boundaries(-1),
            find_boundaries(1),
            lambda first, last: F.struct(first.alias("start"), (last + 1).alias("end")),
        )

    n_hit = F.size(matches["hit_words"]).cast("long")
    return F.struct(
        matches["n_words"].alias("n_words"),
        n_hit.alias("n_hit"),
        F.transform(F.array(F.sort_array(matches["hit_words"])), build_spans)[0].alias(
            "spans"
        ),
        F.sort_array(F.array_distinct(F.array_compact(matches["item_ids"]))).alias(
            "item_ids"
        ),
        (n_hit > 0).alias("contaminated"),
    )
