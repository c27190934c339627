"""Spelling variants against plain comparison of all words."""

from __future__ import annotations

import re
from collections import Counter
from random import Random

from hypothesis import given, settings
from hypothesis import strategies as st

from ratewise.llm.acceptor import Acceptors


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b))) if len(b) == len(a) + 1 else False


def by_hand(words: dict[str, int], times: int = 5) -> set[tuple]:
    near = {w: [v for v in words if one_edit(w, v)] for w in words}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-words[v], v), default=None)
        form[w] = best if best and words[best] >= times * words[w] else None
    root = {}
    for w in words:
        root[w] = w
        while form[root[w]]:
            root[w] = form[root[w]]
    return {(w, form[w], root[w], n, len(near[w]), words.get(form[w])) for w, n in words.items()}


letters = st.sets(st.text("abc", min_size=3, max_size=3), max_size=12)


@given(letters, st.sets(st.text("abc", min_size=4, max_size=4), max_size=12))
@settings(max_examples=200, deadline=None)
def test_automata_give_each_pair_once(short, long):
    short, long, automata = sorted(short), sorted(long), Acceptors()
    roots = automata.add(short), automata.add(long)
    pairs = [(a, b) for a in range(len(short)) for b in range(len(short)) if a < b and one_edit(short[a], short[b])]
    assert sorted(tuple(sorted(p)) for p in automata.replaced(roots[0])) == pairs
    pairs = [(a, b) for a in range(len(short)) for b in range(len(long)) if one_edit(short[a], long[b])]
    assert sorted(automata.inserted(*roots)) == pairs
    assert sorted(automata.inserted(*roots, at_end=False)) == [(a, b) for a, b in pairs if not long[b].startswith(short[a])]
