"""A suffix automaton over the words of one reference shard (Blumer et al., 1985)."""

from __future__ import annotations

from collections.abc import Iterable


class SuffixAutomaton:
    """Indexes every word-level substring of the added passages and the first document that contains it."""

    def __init__(self) -> None:
        self._edges: list[dict[bytes, int]] = [{}]
        self._link = [-1]
        self._length = [0]
        self._origin = [0]

    def add(self, words: Iterable[bytes], doc: int) -> None:
        """Add a passage. Passages must be added in document order."""
        edges = self._edges
        link = self._link
        length = self._length
        last = 0
        for word in words:
            if word in edges[last]:
                last = self._exactly_after(last, word)
                continue
            state, last = last, len(edges)
            edges.append({})
            link.append(0)
            length.append(length[state] + 1)
            self._origin.append(doc)
            while state >= 0 and word not in edges[state]:
                edges[state][word] = last
                state = link[state]
            if state >= 0:
                link[last] = self._exactly_after(state, word)

    def matching_statistics(self, words: Iterable[bytes], before_doc: int) -> list[int]:
        """Return the length of the longest match ending at each word, against documents numbered below `before_doc`."""
        edges = self._edges
        link = self._link
        length = self._length
        first_doc = self._origin
        state, match_length, match_lengths = 0, 0, []
        for word in words:
            while True:
                target = edges[state].get(word)
                if target and first_doc[target] < before_doc:
                    state = target
                    match_length += 1
                    break
                if not state:
                    break
                state = link[state]
                match_length = length[state]
            match_lengths.append(match_length)
        return match_lengths

    def _exactly_after(self, state: int, word: bytes) -> int:
        """Return the state whose longest substring is that of `state` plus `word`, cloning the target if needed."""
        edges = self._edges
        link = self._link
        length = self._length
        target = edges[state][word]
        if length[target] == length[state] + 1:
            return target
        clone = len(edges)
        edges.append(edges[target].copy())
        link.append(link[target])
        length.append(length[state] + 1)
        self._origin.append(self._origin[target])
        link[target] = clone
        while state >= 0 and edges[state].get(word) == target:
            edges[state][word] = clone
            state = link[state]
        return clone
