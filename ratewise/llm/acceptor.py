"""Minimal acyclic automata of word lists, and the pairs of words that one edit turns into each other."""

from __future__ import annotations

from collections.abc import Iterator, Sequence


class Acceptors:
    """Word lists as automata that share all states with the same continuations.

    A state has its edges as {letter: (words before it, next state)}. The sum of
    these numbers along a word is the word's place in its sorted list; the word that
    ends at a state comes first.
    """

    def __init__(self) -> None:
        self._known: dict[tuple, int] = {}
        self.final: list[bool] = []
        self.edges: list[dict[str, tuple[int, int]]] = []
        self.sizes: list[int] = []

    def _state(self, final: bool, targets: list[tuple[str, int]]) -> int:
        key = (final, *targets)
        state = self._known.get(key)
        if state is None:
            state = self._known[key] = len(self.final)
            edges, size = {}, int(final)
            for letter, target in targets:
                edges[letter] = (size, target)
                size += self.sizes[target]
            self.final.append(final)
            self.edges.append(edges)
            self.sizes.append(size)
        return state

    def add(self, words: Sequence[str]) -> int:
        """The first state of an automaton for ``words``, which are sorted and distinct."""
        final, targets, last = [False], [[]], ""  # of the states along the last word, which may still get edges

        def close(length: int) -> None:
            for depth in range(len(last), length, -1):
                targets[-2].append((last[depth - 1], self._state(final.pop(), targets.pop())))

        for word in words:
            same = next((k for k, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
            close(same)
            final += [False] * (len(word) - same)
            targets += [[] for _ in range(same, len(word))]
            final[-1] = True
            last = word
        close(0)
        return self._state(final[0], targets[0])

    def _common(self, p: int, i: int, q: int, j: int) -> Iterator[tuple[int, int]]:
        """Numbers of the words that lead on equally from p and from q, counted from i and j."""
        stack = [(p, i, q, j)]
        while stack:
            p, i, q, j = stack.pop()
            if p == q:
                yield from zip(range(i, i + self.sizes[p]), range(j, j + self.sizes[p]))
                continue
            if self.final[p] and self.final[q]:
                yield i, j
            others = self.edges[q]
            for letter, (before, target) in self.edges[p].items():
                if letter in others:
                    stack.append((target, i + before, others[letter][1], j + others[letter][0]))

    def replaced(self, root: int) -> Iterator[tuple[int, int]]:
        """Pairs of one list that differ in one letter: the automaton, a replacement, the automaton again."""
        stack = [(root, 0)]
        while stack:
            state, base = stack.pop()
            edges = [(base + before, target) for before, target in self.edges[state].values()]
            for k, (i, p) in enumerate(edges):
                for j, q in edges[:k]:
                    yield from self._common(q, j, p, i)
                if self.sizes[p] > 1:
                    stack.append((p, i))

    def inserted(self, short: int, long: int, at_end: bool = True) -> Iterator[tuple[int, int]]:
        """Pairs (i, j) where word j of ``long`` is word i of ``short`` with one more letter.

        Of several places for the letter only the last one counts, so each pair
        comes once. ``at_end`` says whether the letter may follow the whole word.
        """
        stack = [(short, 0, long, 0)]
        while stack:
            p, i, q, j = stack.pop()
            rest = self.edges[p]
            for letter, (before, target) in self.edges[q].items():
                if at_end and self.final[p] and self.final[target]:
                    yield i, j + before
                after = self.edges[target]
                for following, (skipped, state) in rest.items():
                    if following != letter and following in after:
                        yield from self._common(state, i + skipped, after[following][1], j + before + after[following][0])
                if letter in rest:
                    stack.append((rest[letter][1], i + rest[letter][0], target, j + before))
