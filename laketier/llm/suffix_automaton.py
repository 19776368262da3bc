"""A word-level suffix automaton that tracks the earliest document containing each substring."""

from collections.abc import Iterable, Sequence
from typing import NamedTuple

# Terminates each passage. Words are never empty, so a match cannot cross a passage boundary.
_SEPARATOR = b""


class SuffixAutomaton(NamedTuple):
    """Transitions, suffix link, longest substring length and earliest document id, per state."""

    edges: list[dict[bytes, int]]
    links: list[int]
    lengths: list[int]
    earliest: list[int]

    @classmethod
    def of(cls, passages: Iterable[tuple[int, bytes]]) -> "SuffixAutomaton":
        """Build an automaton from (document id, text) pairs in linear time (Blumer et al., 1985)."""
        edges, links, lengths, earliest = automaton = cls([{}], [-1], [0], [0])

        def add_state(
            transitions: dict[bytes, int], link: int, length: int, doc_id: int
        ) -> int:
            edges.append(transitions)
            links.append(link)
            lengths.append(length)
            earliest.append(doc_id)
            return len(edges) - 1

        last = 0
        for doc_id, text in sorted(set(passages)):
            for word in [*text.split(), _SEPARATOR]:
                state = last
                last = add_state({}, 0, lengths[last] + 1, doc_id)
                while state >= 0 and word not in edges[state]:
                    edges[state][word] = last
                    state = links[state]
                if state < 0:
                    continue
                target = links[last] = edges[state][word]
                if lengths[target] > lengths[state] + 1:
                    clone = add_state(
                        dict(edges[target]),
                        links[target],
                        lengths[state] + 1,
                        earliest[target],
                    )
                    links[target] = links[last] = clone
                    while state >= 0 and edges[state].get(word) == target:
                        edges[state][word] = clone
                        state = links[state]
        return automaton

    def matching_statistics(self, words: Sequence[bytes], before: int) -> list[int]:
        """Return the length of the longest match ending at each word.

        Only documents with an id less than ``before`` are considered.
        """
        edges, links, lengths, earliest = self
        match_lengths = []
        state = length = 0
        for word in words:
            while True:
                target = edges[state].get(word)
                if target and earliest[target] < before:
                    state, length = target, length + 1
                    break
                if not state:
                    break
                state = links[state]
                length = lengths[state]
            match_lengths.append(length)
        return match_lengths
