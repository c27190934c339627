"""Text jobs against brute force on small tables that hold nulls, empty and repeated rows, and clashing column names."""

from __future__ import annotations

import collections
import gzip
import hashlib
import itertools
import os
import random
import re
from fractions import Fraction

import numpy as np
import pytest

from ratewise.llm import  parity_join, warc

SCHEMA = "doc_id long, text string, source string, span string, n_words long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def _words(text):
    return WORD.findall(text or "")


def _made_up_rows():
    """Invented words with shared passages, near copies and odd texts."""
    draw = random.Random(5)
    vocabulary = ["".join(draw.choices("abdeiknorst", k=draw.randint(1, 7))) for _ in range(400)]
    def say(n):
        return draw.choices(vocabulary, k=n)

    passage, base = say(70), say(150)
    texts = [None, "", " \n", "one", "one", "two words", " ".join(["same"] * 130), " ".join(["same"] * 90)]
    for i in range(12):
        texts.append(" ".join(say(30) + passage[: 45 + 3 * i] + say(40)))
        near = list(base)
        for _ in range(i % 4):
            near[draw.randrange(150)] = "changed"
        texts.append("\t".join(near))
    texts += [texts[10], " ".join(say(20_000)), "x" * 5000 + " é"]
    rows = [(i, t, "ab"[i % 2] if i % 5 else None, "kept", -1) for i, t in enumerate(texts)]
    return rows + [rows[9]]


@pytest.fixture(scope="module")
def rows():
    return _made_up_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def _covered(rows, size=50):
    first, marks = {}, {}
    for i, text, *_ in sorted(rows, key=lambda r: r[0]):
        words = _words(text)
        marks[i] = [False] * len(words)
        for k in range(len(words) - size + 1):
            if first.setdefault(tuple(words[k : k + size]), i) < i:
                marks[i][k : k + size] = [True] * size
    return marks


def _groups(rows, percent, shingle, lower=True):
    sets = {}
    for i, text, *_ in rows:
        words = _words(text.lower() if lower and text else text)
        sets[i] = {tuple(words[k : k + shingle]) for k in range(max(1, len(words) - shingle + 1))} if words else set()
    group = {i: i for i in sets}
    for _ in sets:
        for a, b in itertools.combinations(sorted(sets), 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
    return {i: (len(s), group[i]) for i, s in sets.items()}


@pytest.mark.parametrize("percent", [50, 80, 85, 95])
def test_linked_sets_of_all_small_sizes_share_a_block(percent):
    draw, sets, pairs = np.random.default_rng(2), [], []
    for small, large in itertools.combinations_with_replacement(range(1, 61), 2):
        shared = -(-percent * (small + large) // (100 + percent))  # the fewest that make a link
        if shared <= small and shared < large:
            codes = draw.integers(0, 1 << 63, small + large - shared, np.uint64)
            pairs.append((small, large))
            sets += [codes[:small], codes[small - shared :]]
    sizes = np.array([len(s) for s in sets])
    text, key = parity_join.block_keys(np.repeat(np.arange(len(sets)), sizes), np.concatenate(sets), sizes, Fraction(percent, 100))
    keys = collections.defaultdict(set)
    for t, k in zip(text.tolist(), key.tolist()):
        keys[t].add(k)
    assert [p for i, p in enumerate(pairs) if not keys[2 * i] & keys[2 * i + 1]] == []


@pytest.mark.parametrize("bad", [{0}, {1}, {0, 2, 3}, {4}, {0, 1, 2, 3, 4}])
def test_records_after_a_damaged_one_in_the_same_gzip_member(bad):
    # Made-up records; a wrong digest marks the damaged ones.
    def record(i):
        digest = "0" * 40 if i in bad else hashlib.sha1(b"block%d" % i).hexdigest()
        return f"WARC/1.1\r\nWARC-Block-Digest: sha1:{digest}\r\nContent-Length: 6\r\n\r\nblock{i}\r\n\r\n".encode()

    member, last = gzip.compress(b"".join(map(record, range(5)))), gzip.compress(record(5))
    found = list(warc.salvage(member + last))
    assert [r[3] for r in found if r[2]] == [b"block%d" % i for i in range(6) if i not in bad]
    gaps = [r for r in found if r[4]]
    assert len(gaps) == sum(i - 1 not in bad for i in bad) and all(r[:2] == (0, len(member)) for r in gaps)
