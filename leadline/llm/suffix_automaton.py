"""A word-level generalised suffix automaton that matches passages from many items in one pass over a text."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Hashable, Iterable, Sequence

from leadline.llm.spans import Span


class SuffixAutomaton:
    """Accepts every contiguous word sequence that occurs in an item (Blumer et al., 1987).

    A window is ``window_size`` consecutive words of an item, or the whole item if it is shorter.
    """

    def __init__(
        self, items: Iterable[tuple[Hashable, Sequence[bytes]]], window_size: int
    ) -> None:
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._longest = [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)
        self._windows: dict[int, dict[int, set]] = defaultdict(dict)
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window_size, len(words)))
        self._shortest = min([window_size, *(len(words) for _, words in items)])
        # For each state, the first state on its suffix link chain that has a window, or 0 if there is none.
        self._marked = [0] * len(self._link)
        for state in sorted(range(1, len(self._link)), key=self._longest.__getitem__):
            self._marked[state] = (
                state if state in self._windows else self._marked[self._link[state]]
            )

    def find(self, words: Sequence[bytes]) -> tuple[list[Span], set]:
        """Return the word spans of all matching windows in the text, and the ids of the items they belong to."""
        edges = self._edges
        link = self._link
        longest = self._longest
        shortest = self._shortest
        spans = []
        windows = set()
        state = 0
        match_length = 0
        for end, word in enumerate(words, 1):
            while state and word not in edges[state]:
                state = link[state]
                match_length = longest[state]
            state = edges[state].get(word, 0)
            match_length = match_length + 1 if state else 0
            if match_length >= shortest:
                output_state = self._marked[state]
                while output_state:
                    for length in self._windows[output_state]:
                        if length <= match_length:
                            spans.append((end - length, end))
                            windows.add((output_state, length))
                    output_state = self._marked[link[output_state]]
        return spans, {
            item_id
            for output_state, length in windows
            for item_id in self._windows[output_state][length]
        }

    def _mark_windows(
        self, item_id: Hashable, words: Sequence[bytes], length: int
    ) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._edges[state][word]
            while self._longest[self._link[state]] >= length:
                state = self._link[state]
            if end >= length:
                self._windows[state].setdefault(length, set()).add(item_id)

    def _extend(self, last_state: int, word: bytes) -> int:
        if word in self._edges[last_state]:
            return self._solid_target(last_state, word)
        new_state = self._add_state({}, 0, self._longest[last_state] + 1)
        state = last_state
        while state >= 0 and word not in self._edges[state]:
            self._edges[state][word] = new_state
            state = self._link[state]
        if state >= 0:
            self._link[new_state] = self._solid_target(state, word)
        return new_state

    def _solid_target(self, state: int, word: bytes) -> int:
        """Return the state whose longest sequence is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self._edges[state][word]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            dict(self._edges[target]), self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state >= 0 and self._edges[state].get(word) == target:
            self._edges[state][word] = clone
            state = self._link[state]
        return clone

    def _add_state(self, edges: dict[bytes, int], link: int, longest: int) -> int:
        self._edges.append(edges)
        self._link.append(link)
        self._longest.append(longest)
        return len(self._link) - 1
