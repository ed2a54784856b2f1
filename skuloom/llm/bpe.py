"""Linear-time byte-pair encoding (BPE) of a word, using longest match with backtracking.

A token sequence is a valid encoding if and only if every adjacent pair is the encoding of its own
text. The encoder picks the longest token compatible with the previous one and backtracks when there
is none. The encoding of a prefix is unique, so it backtracks from each position at most once.
"""

from __future__ import annotations

from collections.abc import Mapping

import ahocorasick

# End-of-word symbols are represented as distinct characters, offset by this many code points.
_WORD_END_SHIFT = 0x10000
_NONE = -1
_NO_MERGE_RANK = 1 << 29


class BacktrackingEncoder:
    """Encodes words with the ``model`` section of a byte-level BPE tokenizer file.

    Internally, tokens are indexed by rank: base symbols first, then merged tokens in merge order.
    """

    def __init__(self, model: Mapping) -> None:
        vocabulary = model["vocab"]
        suffix = model.get("end_of_word_suffix") or ""
        self._shift = _WORD_END_SHIFT if suffix else 0
        symbols = [symbol for symbol in vocabulary if symbol[1:] in ("", suffix)]
        patterns = [
            self._closed(symbol[0]) if symbol[1:] else symbol for symbol in symbols
        ]
        ranks = {symbol: rank for rank, symbol in enumerate(symbols)}
        self._parts: list[tuple[int, int] | None] = [None] * len(symbols)
        # Merge lookup table: left token -> right token -> merged token.
        self._merged: list[dict[int, int]] = [{} for _ in symbols]
        for merge in model["merges"]:
            left, right = merge.split(" ") if isinstance(merge, str) else merge
            pair = ranks.get(left), ranks.get(right)
            # Skip unreachable merges, whose parts can never end up adjacent.
            if None not in pair and self._compatible(*pair):
                ranks[left + right] = self._merged[pair[0]][pair[1]] = len(symbols)
                self._merged.append({})
                symbols.append(left + right)
                patterns.append(patterns[pair[0]] + patterns[pair[1]])
                self._parts.append(pair)
        self._ids = [vocabulary[symbol] for symbol in symbols]
        self._lengths = list(map(len, patterns))
        self._matcher = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for token, pattern in enumerate(patterns):
            self._matcher.add_word(pattern, token)
        self._matcher.make_automaton()
        self._shorter = [self._longest_prefix(pattern[:-1]) for pattern in patterns]

    def encode(self, word: str) -> list[int]:
        """Return the token ids of a non-empty word given in the tokenizer's byte alphabet."""
        lengths = self._lengths
        next_shorter = self._shorter
        is_compatible = self._compatible
        longest_match = [_NONE] * (len(word) + 1)
        for end_index, token in self._matcher.iter(self._closed(word)):
            longest_match[end_index + 1 - lengths[token]] = token
        tokens: list[int] = []
        failed_positions: set[int] = set()
        position, token = 0, longest_match[0]
        while position < len(word):
            if token == _NONE:
                if not tokens:
                    raise ValueError(f"the vocabulary cannot spell {word[:40]!r}")
                failed_positions.add(position)
                position -= lengths[tokens[-1]]
                token = next_shorter[tokens.pop()]
            elif position + lengths[token] in failed_positions or (
                tokens and not is_compatible(tokens[-1], token)
            ):
                token = next_shorter[token]
            else:
                tokens.append(token)
                position += lengths[token]
                token = longest_match[position]
        return [self._ids[token] for token in tokens]

    def _compatible(self, left: int, right: int) -> bool:
        """Return whether BPE produces both tokens with no earlier merge across their boundary.

        Undoes their merges in reverse order, looking up each pair that spans the boundary.
        """
        merges = self._merged
        parts = self._parts
        rank_limit = _NO_MERGE_RANK
        while merges[left].get(right, _NO_MERGE_RANK) >= rank_limit:
            if left > right and parts[left]:
                rank_limit, left = left, parts[left][1]
            elif parts[right]:
                # Merges of equal rank apply left to right, so the one at the boundary wins ties.
                rank_limit, right = right + 1, parts[right][0]
            else:
                return True
        return False

    def _closed(self, word: str) -> str:
        return word[:-1] + chr(ord(word[-1]) + self._shift)

    def _longest_prefix(self, pattern: str) -> int:
        while pattern and pattern not in self._matcher:
            pattern = pattern[:-1]
        return self._matcher.get(pattern) if pattern else _NONE
