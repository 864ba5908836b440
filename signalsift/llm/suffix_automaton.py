"""A generalised suffix automaton over word ids, for detecting n-gram overlap between a text and indexed items."""

import math
from collections import Counter
from collections.abc import Sequence


class SuffixAutomaton:
    """An index of all substrings of multiple items, using at most two states per word (Blumer et al., 1987).

    An item's window size is ``max_words`` words or the fraction ``max_coverage`` of its length, whichever is smaller.
    """

    def __init__(
        self, items: Sequence[Sequence[int]], max_words: int, max_coverage: float
    ):
        self.moves: list[dict[int, int]] = [{}]
        self.link, self.length = [-1], [0]
        for item in items:
            state = 0
            for word in item:
                state = self._extend(state, word)

        # Maps state -> window size -> ids of the items that contain that window.
        self.windows: dict[int, dict[int, set[int]]] = {}
        self.window_counts = [
            self._mark(
                item_id,
                item,
                max(1, min(max_words, math.ceil(max_coverage * len(item)))),
            )
            for item_id, item in enumerate(items)
        ]
        # For each state, the nearest state with windows on its suffix link path, and the smallest window size on it.
        self.marked, self.shortest = [0] * len(self.link), [math.inf] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.marked[state] = (
                state if state in self.windows else self.marked[self.link[state]]
            )
            self.shortest[state] = min(
                [self.shortest[self.link[state]], *self.windows.get(state, ())]
            )

    def _new_state(self, length: int, link: int, transitions: dict[int, int]) -> int:
        self.length.append(length)
        self.link.append(link)
        self.moves.append(transitions)
        return len(self.moves) - 1

    def _solid(self, state: int, word: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``word``, cloning the target if needed."""
        target = self.moves[state][word]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._new_state(
            self.length[state] + 1, self.link[target], dict(self.moves[target])
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(word) == target:
            self.moves[state][word] = clone
            state = self.link[state]
        return clone

    def _extend(self, state: int, word: int) -> int:
        if word in self.moves[state]:
            return self._solid(state, word)
        new_state = self._new_state(self.length[state] + 1, 0, {})
        while state >= 0 and word not in self.moves[state]:
            self.moves[state][word] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._solid(state, word)
        return new_state

    def _mark(self, item_id: int, item: Sequence[int], window_size: int) -> int:
        """Register the item at the state of each of its windows and return its number of distinct windows."""
        state, window_states = 0, set()
        for words_read, word in enumerate(item, 1):
            state = self.moves[state][word]
            while self.length[self.link[state]] >= window_size:
                state = self.link[state]
            if words_read >= window_size:
                window_states.add(state)
        for state in window_states:
            self.windows.setdefault(state, {}).setdefault(window_size, set()).add(
                item_id
            )
        return len(window_states)

    def stream(
        self, words: Sequence[int]
    ) -> tuple[int, list[tuple[int, int]], dict[int, float]]:
        """Match a sequence of word ids against the items. Out-of-vocabulary words must have negative ids.

        Returns the length of the longest substring shared with any item, the merged word ranges of the matched
        windows, and for each matched item the fraction of its windows that were found.
        """
        transitions = self.moves
        link = self.link
        length = self.length
        min_window_size = self.shortest
        state = match_length = longest_match = 0
        ranges, seen_windows = [], set()
        for end, word in enumerate(words, 1):
            if word < 0:
                state = match_length = 0
                continue
            while word not in transitions[state]:
                state = link[state]
                match_length = length[state]
            state = transitions[state][word]
            match_length += 1
            if match_length > longest_match:
                longest_match = match_length
            if match_length >= min_window_size[state]:
                matched_windows = self._windows_at(state, match_length)
                seen_windows.update(matched_windows)
                start = end - max(size for _, size in matched_windows)
                while ranges and ranges[-1][1] >= start:
                    start = min(start, ranges.pop()[0])
                ranges.append((start, end))
        match_counts = Counter(
            item for state, size in seen_windows for item in self.windows[state][size]
        )
        return (
            longest_match,
            ranges,
            {
                item: count / self.window_counts[item]
                for item, count in match_counts.items()
            },
        )

    def _windows_at(self, state: int, match_length: int) -> list[tuple[int, int]]:
        matched_windows = []
        while state := self.marked[state]:
            matched_windows += [
                (state, size) for size in self.windows[state] if size <= match_length
            ]
            state = self.link[state]
        return matched_windows
