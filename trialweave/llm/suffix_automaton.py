"""Generalised suffix automaton (Blumer et al., 1987) that recognises every substring of a set of token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Suffix automaton with integer states, where the root state 0 represents the empty string.

    Each state represents the substrings that share the same end positions. ``length[state]`` is the token count of
    the longest one. The suffix link ``link[state]`` points to the state of their longest suffix that also ends at
    other positions.
    """

    def __init__(self, sequences: Iterable[Sequence[int]]):
        self.moves = [{}]
        self.link = [-1]
        self.length = [0]
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

    def follow(
        self, tokens: Iterable[int], max_length: float = float("inf")
    ) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest match ending at each token, capped at ``max_length``."""
        transitions = self.moves
        link = self.link
        length = self.length
        state = match_length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = link[state]
                match_length = length[state]
            if token in transitions[state]:
                state = transitions[state][token]
                match_length = min(match_length + 1, max_length)
                if length[link[state]] >= match_length:
                    state = link[state]
            yield state, match_length

    def _extend(self, last_state: int, token: int) -> int:
        if token in self.moves[last_state]:
            return self._exact_target(last_state, token)
        new_state = self._add_state({}, 0, self.length[last_state] + 1)
        state = last_state
        while state >= 0 and token not in self.moves[state]:
            self.moves[state][token] = new_state
            state = self.link[state]
        if state >= 0:
            self.link[new_state] = self._exact_target(state, token)
        return new_state

    def _exact_target(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, cloning a state if needed."""
        target = self.moves[state][token]
        if self.length[target] == self.length[state] + 1:
            return target
        clone = self._add_state(
            dict(self.moves[target]), self.link[target], self.length[state] + 1
        )
        self.link[target] = clone
        while state >= 0 and self.moves[state].get(token) == target:
            self.moves[state][token] = clone
            state = self.link[state]
        return clone

    def _add_state(self, transitions: dict[int, int], link: int, length: int) -> int:
        self.moves.append(transitions)
        self.link.append(link)
        self.length.append(length)
        return len(self.moves) - 1
