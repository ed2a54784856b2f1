"""Tests for name similarity and its upper bounds, using difflib as the reference."""

from difflib import SequenceMatcher

from hypothesis import given, settings
from hypothesis import strategies as st

from skuloom.functions.similarity import similarity, similarity_upper_bounds

NAME_STRATEGY = st.one_of(
    st.text("ab cé\U0001f525", min_size=1, max_size=12),
    st.text("abc", min_size=60, max_size=68),
    st.text("abcdefgh ", min_size=195, max_size=205),
)


def test_similarity_is_not_symmetric():
    assert (similarity("tide", "diet"), similarity("diet", "tide")) == (0.25, 0.5)


@settings(max_examples=500, deadline=None, database=None, derandomize=True)
@given(NAME_STRATEGY, NAME_STRATEGY)
def test_similarity_equals_difflib(name, other):
    for candidate in (other, name, name[1:] + other[:2]):
        assert (
            similarity(name, candidate) == SequenceMatcher(a=name, b=candidate).ratio()
        )


@settings(max_examples=40, deadline=None, database=None, derandomize=True)
@given(
    st.lists(NAME_STRATEGY, min_size=1, max_size=16), st.sampled_from([0.0, 0.5, 0.72])
)
def test_upper_bounds_never_prune_true_matches(names, threshold):
    candidates = [name[::-1] for name in names] + [name + "a" for name in names]
    bounds = similarity_upper_bounds(names, candidates, threshold)
    for row, name in enumerate(names):
        for column, candidate in enumerate(candidates):
            score = similarity(name, candidate)
            assert score < threshold or score <= bounds[row, column]
