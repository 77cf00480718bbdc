"""A generalized suffix automaton for substring matching against multiple token sequences."""

from collections.abc import Iterable, Iterator, Sequence

ROOT = 0


class SuffixAutomaton:
    """A substring index. Each state groups substrings with the same end positions (``ends``).

    Sequences are concatenated with a unique negative separator after each. Tokens are non-negative
    integers, so a match cannot cross a sequence boundary.
    """

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links, self._lengths = [-1], [0]
        last, prefix_states = ROOT, []
        for sequence_id, sequence in enumerate(sequences):
            for end, token in enumerate(sequence, 1):
                last = self._extend(last, token)
                prefix_states.append((last, (sequence_id, end)))
            last = self._extend(last, -2 - sequence_id)
        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for state, end_position in prefix_states:
            while state != ROOT:
                self.ends[state].append(end_position)
                state = self._links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """Yield the state and length of the longest indexed substring ending at each token."""
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        state = length = ROOT
        for token in tokens:
            while state != ROOT and token not in transitions[state]:
                state = links[state]
                length = lengths[state]
            if token in transitions[state]:
                state = transitions[state][token]
                length = length + 1
            yield state, length

    def shortened(self, state: int, length: int) -> int:
        """Return the state for the last ``length`` tokens of a match at least that long."""
        while self._lengths[self._links[state]] >= length:
            state = self._links[state]
        return state

    def _extend(self, last: int, token: int) -> int:
        transitions = self._moves
        links = self._links
        lengths = self._lengths
        new_state = self._add_state({}, ROOT, lengths[last] + 1)
        while last != -1 and token not in transitions[last]:
            transitions[last][token] = new_state
            last = links[last]
        if last == -1:
            return new_state
        target = links[new_state] = transitions[last][token]
        if lengths[target] > lengths[last] + 1:
            clone = self._add_state(
                dict(transitions[target]), links[target], lengths[last] + 1
            )
            links[target] = links[new_state] = clone
            while last != -1 and transitions[last].get(token) == target:
                transitions[last][token] = clone
                last = links[last]
        return new_state

    def _add_state(
        self, transitions: dict[int, int], suffix_link: int, length: int
    ) -> int:
        self._moves.append(transitions)
        self._links.append(suffix_link)
        self._lengths.append(length)
        return len(self._moves) - 1
