"""Tests for periodic run detection against a brute-force search over every period and position."""

import random
import re
from itertools import groupby

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from skuloom.llm import jobs
from skuloom.llm.periodic_runs import collapse_runs, find_runs
from skuloom.llm.synchronising import select_anchors, find_cubic_runs
from skuloom.llm.words import offsets_of
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_by_doc_id,
    make_document,
    documents,
    make_text,
    with_extra_columns,
)
from tests.support import get_executed_plan

side_by_side = pytest.mark.side_by_side


def split_words(text):
    return re.findall(r"[^ \t-\r]+", text or "")


def brute_force(words, min_words=24, min_repeats=3):
    """Return every periodic run as a (start, length, period) tuple."""
    period_by_span = {}
    for period in range(len(words) // 3, 0, -1):
        start = 0
        for is_match, group in groupby(a == b for a, b in zip(words, words[period:])):
            group_size = sum(1 for _ in group)
            if is_match and group_size >= 2 * period:
                period_by_span[start, group_size + period] = period
            start += group_size
    runs = [
        (pos, n, p)
        for (pos, n), p in period_by_span.items()
        if n >= max(min_words, min_repeats * p)
    ]
    return sorted(runs, key=lambda run: (run[0], run[2]))


def remove_repeated_words(words, runs):
    dropped_positions = {
        i
        for start, length, period in runs
        for i in range(start + period, start + length)
    }
    return [word for i, word in enumerate(words) if i not in dropped_positions]


def make_nested_repeats(rng, depth, alphabet_size=3):
    """Generate randomly truncated nested repeats, separated by a few noise symbols."""
    if not depth:
        return rng.choices(range(alphabet_size), k=rng.randint(1, 4))
    unit = [
        x
        for _ in range(rng.randint(1, 2))
        for x in make_nested_repeats(rng, depth - 1, alphabet_size)
    ][:150]
    repeated = (unit * 5)[: rng.randint(len(unit), 4 * len(unit) + 1)]
    return repeated + rng.choices(range(alphabet_size), k=rng.randint(0, 2))


def assert_matches_brute_force(texts):
    offsets = offsets_of([len(text) for text in texts])
    actual = find_cubic_runs(
        np.array([x for text in texts for x in text], np.int32), offsets
    )
    expected = [
        [offset + start, offset + start + length, period]
        for offset, text in zip(offsets, texts)
        for start, length, period in brute_force(text, min_words=0)
    ]
    assert actual.tolist() == expected


@settings(max_examples=300, deadline=None)
@given(st.lists(st.lists(st.integers(0, 1), max_size=60), max_size=4))
def test_finds_runs_in_short_binary_sequences(texts):
    assert_matches_brute_force(texts)


@pytest.mark.parametrize("seed", range(12))
def test_finds_nested_runs(seed):
    rng = random.Random(seed)
    assert_matches_brute_force(
        [make_nested_repeats(rng, rng.randint(1, 5), 2 + seed % 3) for _ in range(25)]
    )


def test_three_repeat_boundary_for_each_period():
    rng = random.Random(0)
    for period in range(1, 200):
        for unit in (rng.choices(range(50), k=period), [0] * (period - 1) + [1]):
            rotation = rng.randrange(period)
            cube = (unit[rotation:] + unit[:rotation]) * 3
            assert_matches_brute_force([cube, cube[:-1], [60, *cube, 61]])


def test_finds_runs_in_fibonacci_word():
    previous, current = [0], [0, 1]
    while len(current) < 2500:
        previous, current = current, current + previous
    assert_matches_brute_force([current])


@pytest.mark.parametrize("scale", [4, 16, 64])
def test_anchors_are_consistent_sparse_and_absent_only_from_repetitive_regions(scale):
    rng = random.Random(scale)
    segment = rng.choices(range(9), k=1000)
    text = [*segment, *[9] * 500, *segment]
    hashes = {}
    windows = (tuple(text[i : i + scale]) for i in range(len(text) - scale + 1))
    labels = np.array(
        [hashes.setdefault(x, rng.getrandbits(64)) for x in windows], np.uint64
    )
    anchors = select_anchors(labels, scale, np.array([[1000, 1500, 1]]))
    segment_anchors = anchors[anchors <= 1000 - 2 * scale]
    assert (segment_anchors + 1500).tolist() == anchors[anchors >= 1500].tolist()
    assert (
        np.diff(segment_anchors).max() <= scale
        and len(segment_anchors) < 3 * 1000 / scale
    )
    assert not ((anchors >= 1000) & (anchors <= 1500 - 2 * scale)).any()


@side_by_side
@pytest.mark.parametrize(("min_words", "min_repeats"), [(24, 3), (5, 3.5)])
def test_find_runs_matches_brute_force(spark, min_words, min_repeats):
    rng = random.Random(0)
    vocabulary = ["ab", "Ab", "é ", "a"]
    separators = [" ", " ", "\n", " \t "]
    texts = [
        "".join(
            rng.choice(separators) + vocabulary[x]
            for x in make_nested_repeats(rng, rng.randint(0, 4), 4)
        )
        for _ in range(150)
    ]
    rows = [
        make_document(doc_id, text)
        for doc_id, text in enumerate([*texts, *EDGE_CASE_TEXTS])
    ]
    rows.append(rows[-1])
    docs = with_extra_columns(documents(spark, rows), "RUNS", "collapsed", "start")
    runs_df = find_runs(docs, min_words, min_repeats)
    assert "Exchange" not in get_executed_plan(runs_df)
    for row, result in zip(
        rows, collect_by_doc_id(runs_df, "n_words", "runs", "collapsed"), strict=True
    ):
        words = split_words(row["text"])
        runs = brute_force(words, min_words, min_repeats)
        assert (result[0], list(map(tuple, result[1]))) == (len(words), runs)
        assert split_words(result[2]) == remove_repeated_words(words, runs)
        assert runs or result[2] == (row["text"] or "")


@side_by_side
def test_find_runs_handles_very_long_texts(spark):
    chapter = f"Start {make_text(0, 70_000)}"
    texts = ["ha " * 500_000, " ".join([chapter] * 3), f"{chapter} {chapter}"]
    actual = collect_by_doc_id(find_runs(documents(spark, texts)), "runs", "collapsed")
    assert actual == [
        ([(0, 500_000, 1)], "ha "),
        ([(0, 210_003, 70_001)], chapter),
        ([], texts[2]),
    ]


@side_by_side
def test_collapse_runs_preserves_whitespace_nulls_and_columns(spark):
    texts = ["Title\n\n" + "buy now!\n" * 20 + "The  end", None]
    docs = with_extra_columns(
        documents(spark, [*texts, make_document(None, "", None, None)]), "runs"
    )
    collapsed_df = collapse_runs(docs)
    assert collapsed_df.columns == docs.columns and collapsed_df.count() == 3
    assert collect_by_doc_id(collapsed_df.filter("doc_id >= 0"), "text") == [
        "Title\n\nbuy now!\nThe  end",
        None,
    ]
    assert find_runs(documents(spark, [])).collect() == []
    with pytest.raises(ValueError, match="repeats"):
        find_runs(docs, min_repeats=2)


@side_by_side
def test_repeated_passages_job_matches_brute_force(spark, test_data):
    data_dir = str(test_data / "sf0.001")
    texts = collect_by_doc_id(
        jobs.read_corpus_table(spark, data_dir, "documents"), "text"
    )
    actual = collect_by_doc_id(jobs.repeated_passages(spark, data_dir), "runs")
    assert [list(map(tuple, runs)) for runs in actual] == [
        brute_force(split_words(x)) for x in texts
    ]
