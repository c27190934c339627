"""A word list with ids as a minimal acyclic automaton in one file, read through a memory map."""

from __future__ import annotations

import mmap
from collections.abc import Mapping, Sequence
from pathlib import Path

import numpy as np


def compile_lexicon(words: Mapping[bytes, Sequence[int]], path: Path) -> None:
    """Write an automaton that accepts ``words`` and knows each one's ids.

    States with the same continuations are one state, so words share endings as
    well as beginnings. Each edge tells how many words come before it, which gives
    every word its number in order; the ids are listed by that number.
    """
    known: dict[tuple, int] = {}
    states: list[tuple[bool, tuple[tuple[int, int], ...]]] = []
    totals: list[int] = []

    def close(final: bool, edges: list[tuple[int, int]]) -> int:
        key = (final, tuple(edges))
        if key not in known:
            known[key] = len(states)
            states.append(key)
            totals.append(final + sum(totals[target] for _, target in edges))
        return known[key]

    ordered = sorted(words)
    path_open: list[list] = [[False, []]]  # the states of the last word, not yet closed
    last = b""

    def shorten(length: int) -> None:
        while len(path_open) > length + 1:
            final, edges = path_open.pop()
            path_open[-1][1].append((last[len(path_open) - 1], close(final, edges)))

    for word in ordered:
        same = next((i for i, (a, b) in enumerate(zip(last, word)) if a != b), min(len(last), len(word)))
        shorten(same)
        path_open += [[False, []] for _ in word[same:]]
        path_open[-1][0] = True
        last = word
    shorten(0)
    root = close(*path_open[0])
    first, labels, targets, before = [0], bytearray(), [], []
    for final, edges in states:
        passed = int(final)
        for label, target in edges:
            labels.append(label)
            targets.append(target)
            before.append(passed)
            passed += totals[target]
        first.append(len(labels))
    ids = [words[w] for w in ordered]
    tables = [first, [final for final, _ in states], targets, before, np.cumsum([0, *map(len, ids)]), [i for x in ids for i in x]]
    with path.open("wb") as out:
        np.array([root, len(labels), *map(len, tables)], np.int32).tofile(out)
        for table in tables:
            np.array(table, np.int32).tofile(out)
        out.write(labels)


class Lexicon:
    """A compiled word list. Processes that open the same file share its memory."""

    def __init__(self, path: str):
        with open(path, "rb") as file:
            self._map = mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ)
        numbers = memoryview(self._map)
        self._root, labels, *sizes = numbers[:32].cast("i")
        self._labels = len(self._map) - labels
        at, tables = 32, []
        for size in sizes:
            tables.append(numbers[at : at + 4 * size].cast("i"))
            at += 4 * size
        self._first, self._final, self._targets, self._before, self._starts, self._ids = tables

    def get(self, word: bytes) -> list[int] | None:
        """The word's ids; None if it is not listed."""
        state, number, base = self._root, 0, self._labels
        for i in range(len(word)):
            edge = self._map.find(word[i : i + 1], base + self._first[state], base + self._first[state + 1]) - base
            if edge < 0:
                return None
            number += self._before[edge]
            state = self._targets[edge]
        return self._ids[self._starts[number] : self._starts[number + 1]].tolist() if self._final[state] else None
