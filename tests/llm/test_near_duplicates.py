"""Test HyperMinHash estimates and check near-duplicate groups against an all-pairs comparison."""

import random
import re
from collections import Counter
from fractions import Fraction
from importlib.util import module_from_spec
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from skuloom.llm import hyperminhash, jobs, near_duplicates
from skuloom.llm.near_duplicates import (
    NearDuplicateConfig,
    drop_near_duplicates,
    find_near_duplicates,
)
from tests.llm.corpus import (
    ASCII_LOWER,
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document,
    documents,
    make_text,
    with_extra_columns,
)
from tests.support import collect_sorted_tuples

RESULT_COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force(texts, shingle_size, threshold):
    tokenized = [
        re.findall(r"[^ \t-\r]+", (text or "").translate(ASCII_LOWER)) for text in texts
    ]
    shingles = [
        {
            tuple(words[i : i + shingle_size])
            for i in range(max(len(words) - shingle_size, 0) + 1)
        }
        - {()}
        for words in tokenized
    ]
    roots = list(range(len(texts)))
    for a, b in combinations(range(len(texts)), 2):
        if (
            shingles[a]
            and Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
            >= threshold
        ):
            min_root, max_root = sorted((roots[a], roots[b]))
            roots = [min_root if root == max_root else root for root in roots]
    return [(len(shingles[i]), root, root == i) for i, root in enumerate(roots)]


def apply_random_edits(text, seed, n_edits):
    words, rng = text.split(), random.Random(seed)
    for i in rng.sample(range(len(words)), n_edits):
        words[i] = f"edit{rng.random()}"
    return " ".join(words)


def random_set(seed, size):
    return np.random.default_rng(seed).integers(0, 2**64, size, np.uint64)


def test_registers_encode_leading_zeros_and_mantissa():
    min_hash, larger_hash = (
        5 << 56 | value << 56 - 14 for value in (0b000_1_1100110011, 0b01 << 12)
    )
    (registers,) = hyperminhash.compute_registers(
        [np.array([min_hash, larger_hash], np.uint64)]
    )
    assert registers.nonzero()[0].tolist() == [5]
    assert registers[5] == (3 + 1) << 10 | 0b1100110011


@pytest.mark.parametrize("size", [20, 300, 20_000])
def test_jaccard_estimates_are_accurate_and_unbiased(size):
    pools = [random_set(seed, size) for seed in range(60)]
    sets = [
        np.sort(subset)
        for pool in pools
        for subset in (pool[size // 10 :], pool[: -size // 10])
    ]
    sizes = np.array(list(map(len, sets)))
    registers = hyperminhash.compute_registers(sets)
    estimates = hyperminhash.estimate_jaccard(registers, sizes, np.arange(120))
    related = np.diagonal(estimates, 1)[::2]
    assert related.mean() == pytest.approx(0.8, abs=0.015) and related.min() > 0.7
    unrelated = estimates[np.triu_indices(120, 2)]
    collision_rate = (
        hyperminhash.expected_collisions(sizes[:1], sizes[:1])[0, 0]
        / hyperminhash.BUCKETS
    )
    assert abs(unrelated.mean()) < max(collision_rate / 3, 4e-5)


def test_empty_buckets_do_not_cause_band_collisions_for_short_texts():
    shingles = hyperminhash.shingle_sets(
        pa.array([make_text(seed, 6) for seed in range(300)]), 3
    )
    keys = hyperminhash.band_keys(hyperminhash.compute_registers(shingles), 7)
    assert max(Counter(keys.ravel().tolist()).values()) == 1


@pytest.mark.side_by_side
def test_groups_match_brute_force_on_chains_threshold_boundaries_and_edge_cases(spark):
    words = make_text(0, 400).split()
    long_text = make_text(1, 50_000)
    chain = [
        " ".join(words[start : start + 100])
        for start in random.Random(0).sample(range(90), 40)
    ]
    tokens = [f"w{i}" for i in range(104)]
    boundary_texts = [" ".join(tokens), " ".join(tokens[:84]), " ".join(tokens[21:])]
    texts = [*EDGE_CASE_TEXTS, *chain, *boundary_texts, *EDGE_CASE_TEXTS, "TWO\nWORDS"]
    texts += [long_text, apply_random_edits(long_text, 0, 99)]
    expected = brute_force(texts, 5, Fraction("0.8"))
    assert [is_kept for *_, is_kept in expected[47:50]] == [True, False, True]
    docs_df = with_extra_columns(documents(spark, texts), "kept", "bands", "root")
    assert collect_by_doc_id(find_near_duplicates(docs_df), *RESULT_COLUMNS) == expected


@pytest.mark.side_by_side
def test_splits_large_sparse_group_into_blocks_without_losing_matches(spark):
    base = make_text(2, 150)
    variants = [apply_random_edits(base, seed, 1 + seed % 7) for seed in range(70)]
    # Each of these matches only its parent variant, which is usually in a different block.
    child_variants = [
        apply_random_edits(text, -seed, 1) for seed, text in enumerate(variants[::2], 1)
    ]
    texts = [*variants[::-1], *child_variants, *[base] * 60]
    expected = brute_force(texts, 3, Fraction("0.85"))
    assert 10 < sum(is_kept for *_, is_kept in expected) < 40
    result_df = find_near_duplicates(
        documents(spark, texts), NearDuplicateConfig(3, 0.85, block_docs=8)
    )
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS) == expected


@pytest.mark.side_by_side
def test_scales_linearly_on_text_variants_and_templated_pages(spark):
    # Instrument a private copy of the module so the row counts are isolated from other tests.
    spy_module = module_from_spec(near_duplicates.__spec__)
    spy_module.__loader__.exec_module(spy_module)
    row_counts = []
    spy_module._solve = lambda *args: row_counts.append(
        args[0].count()
    ) or near_duplicates._solve(*args)
    base = make_text(5, 200)
    template = make_text(6, 170)
    texts = [*(apply_random_edits(base, seed, 5) for seed in range(300)), base]
    texts += [f"{template} {make_text(seed, 24)}" for seed in range(1000, 1300)]
    config = NearDuplicateConfig(3, 0.85, block_docs=16)
    result_df = spy_module.find_near_duplicates(documents(spark, texts), config)
    assert collect_by_doc_id(result_df, "component_id") == [0] * 301 + list(
        range(301, 601)
    )
    assert row_counts[0] < 20 * len(texts) and sum(row_counts[1:]) == 0


@pytest.mark.side_by_side
def test_deduplication_keeps_one_row_per_group_and_preserves_columns(spark):
    text_a = make_text(3, 80)
    text_b = make_text(4, 80)
    pairs = [
        (5, text_a),
        (5, text_a),
        (9, text_a + " more"),
        (None, text_a),
        (7, text_b),
        (8, None),
        (6, None),
    ]
    docs_df = documents(
        spark, [make_document(*pair, lang=None, source=None) for pair in pairs]
    )
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(docs_df, "kept", "row", "_added_0")
    )
    assert deduplicated_df.columns == [*docs_df.columns, "kept", "row", "_added_0"]
    assert collect_sorted_tuples(deduplicated_df, "doc_id", "kept") == [
        (doc_id, "extra") for doc_id in (5, 6, 7, 8, None)
    ]


@pytest.mark.side_by_side
def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


@pytest.mark.parametrize(
    "wrong", [{"threshold": 0}, {"threshold": 1.1}, {"shingle_words": 0}]
)
def test_rejects_invalid_config(wrong):
    with pytest.raises(ValueError):
        NearDuplicateConfig(**wrong)


@pytest.mark.side_by_side
def test_job_matches_brute_force_on_sample_documents(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    texts = (
        pq.read_table(f"{data_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    result_df = jobs.near_duplicate_groups(spark, data_dir)
    assert collect_by_doc_id(result_df, *RESULT_COLUMNS) == brute_force(
        texts, 3, Fraction("0.85")
    )
