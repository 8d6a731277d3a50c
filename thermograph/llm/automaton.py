"""A suffix automaton over word sequences that knows the first document of each passage."""

from __future__ import annotations

from collections.abc import Sequence


class SuffixAutomaton:
    """All passages of the sequences added, each with the smallest document that holds it.

    A state stands for passages that end at the same places; ``links`` lead to the next shorter ones.
    """

    def __init__(self) -> None:
        self.steps: list[dict[int, int]] = [{}]
        self.links = [-1]
        self.lengths = [0]
        self.documents: list[int | None] = [None]

    def _state(self, length: int, steps: dict[int, int], link: int, document: int | None) -> int:
        self.lengths.append(length)
        self.steps.append(steps)
        self.links.append(link)
        self.documents.append(document)
        return len(self.steps) - 1

    def _split(self, at: int, word: int, following: int) -> int:
        """The state of the longest passage of ``at`` with ``word`` behind it, parted from longer ones if need be."""
        length = self.lengths[at] + 1
        if self.lengths[following] == length:
            return following
        part = self._state(length, dict(self.steps[following]), self.links[following], None)
        self.links[following] = part
        while at >= 0 and self.steps[at].get(word) == following:
            self.steps[at][word] = part
            at = self.links[at]
        return part

    def add(self, words: Sequence[int], document: int) -> None:
        """Add one sequence; passages never reach from one sequence into another."""
        last = 0
        for word in words:
            following = self.steps[last].get(word)
            if following is not None:
                last = self._split(last, word, following)
            else:
                new, at = self._state(self.lengths[last] + 1, {}, 0, None), last
                while at >= 0 and word not in self.steps[at]:
                    self.steps[at][word] = new
                    at = self.links[at]
                if at >= 0:
                    self.links[new] = self._split(at, word, self.steps[at][word])
                last = new
            known = self.documents[last]
            self.documents[last] = document if known is None else min(known, document)

    def finish(self) -> None:
        """Tell shorter passages of the documents that hold them as part of longer ones."""
        documents, links = self.documents, self.links
        for state in sorted(range(1, len(links)), key=self.lengths.__getitem__, reverse=True):
            link, document = links[state], documents[state]
            if link > 0 and document is not None and (documents[link] is None or document < documents[link]):
                documents[link] = document

    def first_documents(self, words: Sequence[int], length: int) -> list[int | None]:
        """For each ``length`` consecutive ``words``, the smallest document that holds them, or None.

        The matching statistics of ``words``: the longest known passage that ends at each word, cut to ``length``.
        """
        out, state, matched = [], 0, 0
        for i, word in enumerate(words):
            while state and word not in self.steps[state]:
                state = self.links[state]
                matched = self.lengths[state]
            state = self.steps[state].get(word, 0)
            matched = matched + 1 if state else 0
            while state and self.lengths[self.links[state]] >= length:
                state = self.links[state]
                matched = self.lengths[state]
            if i >= length - 1:
                out.append(self.documents[state] if matched >= length else None)
        return out
