"""A generalized suffix automaton over words (Blumer et al., 1985).

It accepts every word-level substring of any item and has at most two states per word. Streaming a
text through it yields the longest match ending at each word, in amortized constant time.
"""

import sys
from collections.abc import Hashable, Iterable, Iterator, Sequence

Words = Sequence[bytes]


class SuffixAutomaton:
    """Indexes the word windows (n-grams) of a set of items and finds them in a text.

    Each item is a tuple of its id, its words and its window size, from 1 to its word count.
    """

    def __init__(self, items: Iterable[tuple[Hashable, Words, int]]) -> None:
        items = list(items)
        # Per state: its transitions, the length of its longest substring, and its suffix link.
        self._moves: list[dict[bytes, int]] = [{}]
        self._length = [0]
        self._link = [-1]
        for _, words, _ in items:
            state = 0
            for word in words:
                state = self._extend(state, word)

        # Ids of the items that contain each window, keyed by state and window size.
        self._owners: dict[int, dict[int, set]] = {}
        for item_id, words, window_size in items:
            self._mark_windows(item_id, words, window_size)

        # Per state: the nearest state with windows and the minimum window size on its suffix path.
        self._marked = [0] * len(self._moves)
        self._shortest = [sys.maxsize] * len(self._moves)
        for state in sorted(range(1, len(self._moves)), key=self._length.__getitem__):
            window_sizes = self._owners.get(state, ())
            link = self._link[state]
            self._marked[state] = state if window_sizes else self._marked[link]
            self._shortest[state] = min([self._shortest[link], *window_sizes])

    def search(self, words: Words) -> tuple[list[tuple[int, int]], set]:
        """Return the start and end of every matching window, and the ids of the matched items."""
        spans, matches = [], set()
        for end, state, length in self._long_matches(words):
            state = self._marked[state]
            while state:
                for window_size in self._owners[state]:
                    if window_size <= length:
                        spans.append((end - window_size, end))
                        matches.add((state, window_size))
                state = self._marked[self._link[state]]
        return spans, set().union(
            *(self._owners[state][window_size] for state, window_size in matches)
        )

    def _long_matches(self, words: Words) -> Iterator[tuple[int, int, int]]:
        """Yield ``(end, state, length)`` of the longest match at each word where a window ends."""
        transitions = self._moves
        lengths = self._length
        links = self._link
        min_window_sizes = self._shortest
        vocabulary = transitions[0]
        state = length = 0
        for end, word in enumerate(words, 1):
            if word not in vocabulary:
                state = length = 0
                continue
            while word not in transitions[state]:
                state = links[state]
                length = lengths[state]
            state = transitions[state][word]
            length += 1
            if length >= min_window_sizes[state]:
                yield end, state, length

    def _extend(self, last: int, word: bytes) -> int:
        """Extend the item prefix at state ``last`` by ``word`` and return the resulting state."""
        if word in self._moves[last]:
            return self._exact_successor(last, word)
        new_state = self._new_state({}, self._length[last] + 1, 0)
        while last >= 0 and word not in self._moves[last]:
            self._moves[last][word] = new_state
            last = self._link[last]
        if last >= 0:
            self._link[new_state] = self._exact_successor(last, word)
        return new_state

    def _exact_successor(self, state: int, word: bytes) -> int:
        """Follow a transition, first cloning its target if it also represents longer substrings."""
        target = self._moves[state][word]
        if self._length[target] == self._length[state] + 1:
            return target
        transitions = dict(self._moves[target])
        clone = self._new_state(
            transitions, self._length[state] + 1, self._link[target]
        )
        self._link[target] = clone
        while state >= 0 and self._moves[state].get(word) == target:
            self._moves[state][word] = clone
            state = self._link[state]
        return clone

    def _new_state(self, transitions: dict[bytes, int], length: int, link: int) -> int:
        self._moves.append(transitions)
        self._length.append(length)
        self._link.append(link)
        return len(self._moves) - 1

    def _mark_windows(self, item_id: Hashable, words: Words, window_size: int) -> None:
        state = 0
        for end, word in enumerate(words, 1):
            state = self._moves[state][word]
            while self._length[self._link[state]] >= window_size:
                state = self._link[state]
            if end >= window_size:
                self._owners.setdefault(state, {}).setdefault(window_size, set()).add(
                    item_id
                )
