"""A generalized suffix automaton: the minimal automaton for all substrings of a set of sequences.

Based on Blumer et al., "Complete Inverted Files for Efficient Text Retrieval and Analysis" (1987).
Each state represents the substrings that share a set of end positions. Its suffix link points to
the state of their longest suffix with a larger set of end positions.
"""

from collections.abc import Iterable, Iterator, Sequence

_ROOT, _NONE = 0, -1


class SuffixAutomaton:
    """An automaton built once from token id sequences that matches any text in linear time."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._link, self._longest = [_NONE], [0]
        prefixes = []
        for sequence_id, sequence in enumerate(sequences):
            state = _ROOT
            for end, token in enumerate(sequence, 1):
                state = self._extend(state, token)
                prefixes.append((state, sequence_id, end))

        self._ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, sequence_id, end in prefixes:
            while state != _ROOT:
                self._ends[state].append((sequence_id, end))
                state = self._link[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the length and state of the longest indexed substring ending at each token."""
        state, length = _ROOT, 0
        for token in tokens:
            while state != _ROOT and token not in self._moves[state]:
                state = self._link[state]
                length = self._longest[state]
            if token in self._moves[state]:
                state = self._moves[state][token]
                length = length + 1
            yield length, state

    def occurrences(
        self, state: int, length: int, min_length: int
    ) -> dict[tuple[int, int], int]:
        """Find all occurrences of a match's suffixes of at least ``min_length`` tokens.

        Returns a mapping from ``(sequence_id, end)`` to the longest suffix length at that position.
        """
        match_lengths = {}
        while state != _ROOT and length >= min_length:
            for position in self._ends[state]:
                match_lengths.setdefault(position, length)
            state = self._link[state]
            length = self._longest[state]
        return match_lengths

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._exact_successor(last, token)
        new_state = self._add_state({}, _ROOT, self._longest[last] + 1)
        state = last
        while state != _NONE and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._link[state]
        if state != _NONE:
            self._link[new_state] = self._exact_successor(state, token)
        return new_state

    def _exact_successor(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``.

        Clones the transition's target if no such state exists yet.
        """
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add_state(
            self._moves[target], self._link[target], self._longest[state] + 1
        )
        self._link[target] = clone
        while state != _NONE and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._link[state]
        return clone

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, max_length: int
    ) -> int:
        self._moves.append(dict(transitions))
        self._link.append(suffix_link)
        self._longest.append(max_length)
        return len(self._moves) - 1
