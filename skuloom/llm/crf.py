"""A linear-chain conditional random field (CRF) with batched training and decoding.

The tokens of all sequences are concatenated; sequence ``i`` is ``offsets[i]:offsets[i + 1]``. Every
token has one feature per template, given as a row index into the emission weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import pairwise

import numpy as np

from skuloom.llm.words import expand_ranges, offsets_of

_BLOCK_TOKENS = 256
_BLOCKS_PER_SWEEP = 512
_SEQUENCES_PER_UPDATE = 48


def emission_scores(weights: np.ndarray, features: np.ndarray) -> np.ndarray:
    """Compute the emission score of each label for each token."""
    scores = np.empty((features.shape[1], weights.shape[1]), weights.dtype)
    for start in range(0, len(scores), 1024):
        chunk = slice(start, start + 1024)
        weights.take(features[:, chunk], axis=0).sum(axis=0, out=scores[chunk])
    return scores


def viterbi(
    scores: np.ndarray,
    transitions: np.ndarray,
    offsets: np.ndarray,
    block_size: int = _BLOCK_TOKENS,
) -> np.ndarray:
    """Decode the most likely labels, vectorizing each step over blocks of similar length.

    Long sequences are split into blocks that start from a guessed boundary state. A block is
    recomputed whenever its neighbour's boundary changes, until convergence. Paths quickly become
    independent of their initial state (Maleki, Musuvathi and Mytkowicz 2014), so two passes are
    almost always enough.
    """
    sequence_ids, block_indices = expand_ranges(
        np.zeros_like(offsets[1:]), -(-np.diff(offsets) // block_size)
    )
    block_offsets = np.append(
        offsets[sequence_ids] + block_size * block_indices, len(scores)
    )
    is_continuation = np.append(block_indices > 0, False)
    path_scores = np.zeros_like(scores)
    labels = np.zeros(len(scores), np.int64)

    def get_relative_scores(tokens: np.ndarray) -> np.ndarray:
        return path_scores[tokens] - path_scores[tokens].max(axis=1, keepdims=True)

    stale = np.arange(len(sequence_ids))
    while len(stale):
        old_boundaries = get_relative_scores(block_offsets[stale + 1] - 1)
        for blocks, steps in _iter_sweeps(block_offsets, stale):
            prev_scores = get_relative_scores(steps[0] - 1).T
            for tokens in steps:
                incoming = (
                    prev_scores[:, None, : len(tokens)] + transitions[:, :, None]
                ).max(axis=0)
                if tokens is steps[0]:
                    incoming[:, ~is_continuation[blocks]] = 0
                prev_scores = np.add(incoming, scores.take(tokens, axis=0).T, order="C")
                path_scores[tokens] = prev_scores.T
        changed = stale[
            ~np.isclose(
                get_relative_scores(block_offsets[stale + 1] - 1),
                old_boundaries,
                0,
                1e-3,
            ).all(axis=1)
        ]
        stale = changed[is_continuation[changed + 1]] + 1

    stale = np.arange(len(sequence_ids))
    while len(stale):
        old_boundaries = labels[block_offsets[stale]]
        for blocks, steps in _iter_sweeps(block_offsets, stale):
            next_labels = labels.take(block_offsets[blocks + 1], mode="clip")
            outgoing = np.where(
                is_continuation[blocks + 1], transitions.take(next_labels, axis=1), 0
            )
            for tokens in reversed(steps):
                step_scores = (
                    path_scores.take(tokens, axis=0).T + outgoing[:, : len(tokens)]
                )
                labels[tokens] = best_labels = step_scores.argmax(axis=0)
                outgoing[:, : len(tokens)] = transitions.take(best_labels, axis=1)
        changed = stale[labels[block_offsets[stale]] != old_boundaries]
        stale = changed[is_continuation[changed]] - 1
    return labels


def _iter_sweeps(
    block_offsets: np.ndarray, blocks: np.ndarray
) -> Iterator[tuple[np.ndarray, list[np.ndarray]]]:
    longest_first = blocks[np.argsort(-np.diff(block_offsets)[blocks], kind="stable")]
    for start in range(0, len(blocks), _BLOCKS_PER_SWEEP):
        batch = longest_first[start : start + _BLOCKS_PER_SWEEP]
        yield batch, _token_indices_by_step(block_offsets, batch)


def marginals(
    scores: np.ndarray, transitions: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Compute per-token label marginals and expected transition counts using forward-backward."""
    steps = _token_indices_by_step(
        offsets, np.argsort(-np.diff(offsets), kind="stable")
    )[1:]
    exp_emissions = np.exp(scores - scores.max(axis=1, keepdims=True))
    exp_transitions = np.exp(transitions)
    forward = _normalize_rows(exp_emissions)
    backward = np.ones_like(exp_emissions)
    for tokens in steps:
        forward[tokens] = _normalize_rows(
            forward[tokens - 1] @ exp_transitions * exp_emissions[tokens]
        )
    expected = np.zeros_like(exp_transitions)
    for tokens in reversed(steps):
        weighted_backward = exp_emissions[tokens] * backward[tokens]
        backward_message = weighted_backward @ exp_transitions.T
        normalizer = (forward[tokens - 1] * backward_message).sum(axis=1, keepdims=True)
        expected += (forward[tokens - 1] / normalizer).T @ weighted_backward
        backward[tokens - 1] = _normalize_rows(backward_message)
    return _normalize_rows(forward * backward), expected * exp_transitions


def fit(
    features: np.ndarray,
    labels: np.ndarray,
    offsets: np.ndarray,
    n_labels: int,
    epochs: int = 6,
    l2_penalty: float = 0.3,
) -> tuple[np.ndarray, np.ndarray]:
    """Fit emission and transition weights with AdaGrad, maximizing the L2-penalized likelihood."""
    # Store the transitions in the last rows of the weight matrix so that one update covers both.
    weights = np.zeros((features.max(initial=0) + 1 + n_labels, n_labels))
    squared_grad_sum = np.full_like(weights, 1.0)
    sequences = np.flatnonzero(np.diff(offsets))
    rng = np.random.default_rng(0)
    batch_offsets = [*range(0, len(sequences), _SEQUENCES_PER_UPDATE), len(sequences)]
    for _ in range(epochs):
        order = rng.permutation(sequences)
        for batch in (order[start:end] for start, end in pairwise(batch_offsets)):
            sequence_ids, tokens = expand_ranges(offsets[batch], offsets[batch + 1])
            batch_features = features[:, tokens]
            batch_labels = labels[tokens]
            emission_grad, transition_grad = marginals(
                emission_scores(weights, batch_features),
                weights[-n_labels:],
                offsets_of(np.bincount(sequence_ids)),
            )
            emission_grad[np.arange(len(tokens)), batch_labels] -= 1
            same_sequence = sequence_ids[1:] == sequence_ids[:-1]
            np.subtract.at(
                transition_grad,
                (batch_labels[:-1][same_sequence], batch_labels[1:][same_sequence]),
                1,
            )
            flat_indices = (
                batch_features[:, :, None] * n_labels + np.arange(n_labels)
            ).ravel()
            gradient = np.bincount(
                flat_indices,
                np.tile(emission_grad.ravel(), len(batch_features)),
                weights.size,
            )
            gradient = gradient.reshape(weights.shape)
            gradient[-n_labels:] = transition_grad
            gradient += l2_penalty * len(batch) / len(sequences) * weights
            squared_grad_sum += gradient**2
            weights -= 0.6 * gradient / np.sqrt(squared_grad_sum)
    return weights[:-n_labels].astype(np.float32), weights[-n_labels:].astype(
        np.float32
    )


def _token_indices_by_step(
    offsets: np.ndarray, longest_first: np.ndarray
) -> list[np.ndarray]:
    """Return, for each time step, the token index in every sequence that is long enough."""
    starts = offsets[longest_first]
    lengths = np.diff(offsets)[longest_first]
    active_counts = np.searchsorted(-lengths, -np.arange(lengths.max(initial=0)))
    return [starts[:count] + step for step, count in enumerate(active_counts.tolist())]


def _normalize_rows(rows: np.ndarray) -> np.ndarray:
    return rows / rows.sum(axis=1, keepdims=True)
