"""Left-to-right BPE tokenization with backtracking, without running merges over the whole text.

BPE repeatedly merges the adjacent pair that forms the highest-scoring token, taking the leftmost on ties.
A token sequence is the BPE result if and only if every adjacent pair, re-encoded in isolation, yields the
same two tokens (Berglund and van der Merwe, "Formalizing BPE Tokenization", 2023).
It is therefore enough to try the longest token compatible with the previous one and backtrack if there is none.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from functools import lru_cache, partial
from itertools import pairwise

import ahocorasick

_PAIR_CACHE_SIZE = 1 << 18


def merged(text: str, scores: Mapping[str, float]) -> list[str]:
    """Apply greedy BPE merges naively. Takes quadratic time, so it is intended for one or two tokens."""
    tokens = list(text)
    pair_scores = [
        scores.get(left + right, -math.inf) for left, right in pairwise(tokens)
    ]
    while pair_scores and (best_score := max(pair_scores)) > -math.inf:
        merge_index = pair_scores.index(best_score)
        tokens[merge_index] += tokens.pop(merge_index + 1)
        del pair_scores[merge_index]
        for i in range(max(merge_index - 1, 0), min(merge_index + 1, len(pair_scores))):
            pair_scores[i] = scores.get(tokens[i] + tokens[i + 1], -math.inf)
    return tokens


class BacktrackingTokenizer:
    """Splits text into vocabulary tokens. A single character is always a token, even if out of vocabulary."""

    def __init__(self, scores: Mapping[str, float]) -> None:
        reachable = {
            token
            for token in scores
            if len(token) > 1 and merged(token, scores) == [token]
        }
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_LENGTH)
        for token in reachable:
            self._automaton.add_word(token)
        self._automaton.make_automaton()
        # Map each token to the length of its longest proper prefix that is also a token.
        self._shorter = {
            token: next(
                (n for n in range(len(token) - 1, 1, -1) if token[:n] in reachable), 1
            )
            for token in reachable
        }
        self._are_compatible = lru_cache(_PAIR_CACHE_SIZE)(
            partial(_is_valid_token_pair, scores)
        )

    def split(self, text: str) -> list[str]:
        """Return the same tokens as ``merged``, in time linear in the text length.

        Only one compatible token sequence ends at any position, so dead-end positions are recorded
        in the ``failed`` bitset and never revisited.
        """
        match_lengths = self._longest_matches(text)
        failed = bytearray(len(text) // 8 + 1)
        tokens: list[str] = []
        start, length = 0, match_lengths[0]
        while start < len(text):
            end = start + length
            token = text[start:end]
            if not failed[end >> 3] >> (end & 7) & 1 and (
                not tokens or self._are_compatible(tokens[-1], token)
            ):
                tokens.append(token)
                start, length = end, match_lengths[end]
                continue
            while len(token) == 1:
                failed[start >> 3] |= 1 << (start & 7)
                token = tokens.pop()
                start -= len(token)
            length = self._shorter[token]
        return tokens

    def _longest_matches(self, text: str) -> list[int]:
        """Return the longest token length at each position. Matches are ordered by end, so the longest is last."""
        match_lengths = [1] * (len(text) + 1)
        for end_index, length in self._automaton.iter(text) if self._shorter else ():
            match_lengths[end_index + 1 - length] = length
        return match_lengths


def _is_valid_token_pair(scores: Mapping[str, float], left: str, right: str) -> bool:
    return merged(left + right, scores) == [left, right]
