"""A generalised suffix automaton over words (Blumer et al., 1985)."""

from collections.abc import Iterable, Iterator, Sequence
from math import inf


class SuffixAutomaton:
    """An index of all word n-grams in the given items that tracks which of them are windows.

    A window is ``window`` consecutive words of an item, or the entire item if it is shorter. Each
    state represents the n-grams with the same set of end positions, so a state and a length
    uniquely identify an n-gram.
    """

    def __init__(
        self, items: Iterable[tuple[str | None, Sequence[bytes]]], window: int
    ) -> None:
        self._moves: list[dict[bytes, int]] = [{}]
        self._links = [-1]
        self._lengths = [0]
        items = [(item_id, words) for item_id, words in items if words]
        for _, words in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # State -> window length -> item IDs, for windows that are suffixes of the state's n-grams.
        self._windows: dict[int, dict[int, set[str | None]]] = {}
        for item_id, words in items:
            self._mark_windows(item_id, words, min(window, len(words)))
        self._shortest = [inf] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._lengths.__getitem__):
            inherited = self._windows.get(self._links[state], {})
            if windows := inherited | self._windows.get(state, {}):
                self._windows[state], self._shortest[state] = windows, min(windows)

    def matches(
        self, words: Iterable[bytes]
    ) -> Iterator[tuple[int, int, set[str | None]]]:
        """Scan words, tracking the longest match, and yield (start, stop, item IDs) per window."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        min_window_sizes = self._shortest
        vocabulary = transitions[0]
        state = match_length = 0
        for stop, word in enumerate(words, start=1):
            if word not in vocabulary:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                match_length = lengths[state]
            state = transitions[state][word]
            match_length += 1
            if match_length >= min_window_sizes[state]:
                for size, item_ids in self._windows[state].items():
                    if size <= match_length:
                        yield stop - size, stop, item_ids

    def _extend(self, last: int, word: bytes) -> int:
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        state = self._new_state({}, 0, self._lengths[last] + 1)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = state
            last = self._links[last]
        if last >= 0:
            self._links[state] = self._exact_successor(last, word)
        return state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Return the successor on ``word`` that is exactly one word longer, cloning if needed."""
        target = self._moves[state][word]
        length = self._lengths[state] + 1
        if self._lengths[target] == length:
            return target
        clone = self._new_state(dict(self._moves[target]), self._links[target], length)
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._links[state]
        return clone

    def _new_state(
        self, transitions: dict[bytes, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1

    def _mark_windows(
        self, item_id: str | None, words: Sequence[bytes], size: int
    ) -> None:
        state = 0
        for count, word in enumerate(words, start=1):
            state = self._moves[state][word]
            while self._lengths[self._links[state]] >= size:
                state = self._links[state]
            if count >= size:
                self._windows.setdefault(state, {}).setdefault(size, set()).add(item_id)
