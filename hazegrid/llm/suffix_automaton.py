"""A generalised suffix automaton that recognises every substring of multiple token sequences."""

from collections.abc import Iterable, Iterator, Sequence


class SuffixAutomaton:
    """Each state represents substrings with the same end positions, listed in ``ends[state]`` as (sequence, end)."""

    def __init__(self, sequences: Sequence[Sequence[int]]):
        self._moves: list[dict[int, int]] = [{}]
        self._links = [-1]
        self._longest = [0]
        self._lengths = list(map(len, sequences))
        for sequence in sequences:
            state = 0
            for token in sequence:
                state = self._extend(state, token)

        self.ends: list[list[tuple[int, int]]] = [[] for _ in self._moves]
        for seq_idx, sequence in enumerate(sequences):
            for end, (state, _) in enumerate(self.matching_statistics(sequence), 1):
                while state > 0:
                    self.ends[state].append((seq_idx, end))
                    state = self._links[state]

    def whole_sequences(self, state: int) -> Iterator[int]:
        """Yield the index of each complete sequence that is a suffix of the longest substring of ``state``."""
        while state > 0:
            ends = self.ends[state]
            yield from (
                seq_idx
                for seq_idx, end in ends
                if end == self._lengths[seq_idx] == self._longest[state]
            )
            state = self._links[state]

    def matching_statistics(self, tokens: Iterable[int]) -> Iterator[tuple[int, int]]:
        """For each token, yield the state and length of the longest indexed substring ending at that token."""
        transitions = self._moves
        links = self._links
        max_lengths = self._longest
        state = length = 0
        for token in tokens:
            while state and token not in transitions[state]:
                state = links[state]
                length = max_lengths[state]
            state = transitions[state].get(token, 0)
            length = length + 1 if state else 0
            yield state, length

    def _extend(self, last: int, token: int) -> int:
        if token in self._moves[last]:
            return self._split(last, token)
        new_state = self._add({}, 0, self._longest[last] + 1)
        state = last
        while state >= 0 and token not in self._moves[state]:
            self._moves[state][token] = new_state
            state = self._links[state]
        if state >= 0:
            self._links[new_state] = self._split(state, token)
        return new_state

    def _split(self, state: int, token: int) -> int:
        """Return the state whose longest substring is that of ``state`` plus ``token``, creating a clone if needed."""
        target = self._moves[state][token]
        if self._longest[target] == self._longest[state] + 1:
            return target
        clone = self._add(
            dict(self._moves[target]), self._links[target], self._longest[state] + 1
        )
        self._links[target] = clone
        while state >= 0 and self._moves[state].get(token) == target:
            self._moves[state][token] = clone
            state = self._links[state]
        return clone

    def _add(self, transitions: dict[int, int], link: int, max_length: int) -> int:
        self._moves.append(transitions)
        self._links.append(link)
        self._longest.append(max_length)
        return len(self._moves) - 1
