"""Words, shingles and word windows of many texts at once, as numpy arrays.

A word is a run of bytes other than space, tab, line feed, vertical tab, form
feed and carriage return. These are single bytes in UTF-8, so texts are cut as
bytes and never decoded. Words and word sequences are compared by 64-bit hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 << 20
"""Bytes of text handled at a time; a longer single text is handled alone."""

LONG_WORD = 64
"""Words of more bytes are hashed one by one."""

LOWER = np.arange(256, dtype=np.uint8)
"""Byte table that turns A-Z into lower case."""
LOWER[65:91] += 32

_STEP = np.uint64(0x9E3779B97F4A7C15)
_MIX_1 = np.uint64(0xBF58476D1CE4E5B9)
_MIX_2 = np.uint64(0x94D049BB133111EB)
_BASE = 0xD1342543DE82EF95
_POSITION_BITS = np.uint64(28)


def mix(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values evenly (a bijection)."""
    x = (x ^ (x >> np.uint64(30))) * _MIX_1
    x = (x ^ (x >> np.uint64(27))) * _MIX_2
    return x ^ (x >> np.uint64(31))


def slices(batches: Iterable[pa.RecordBatch], column: str = "text", most: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """The batches cut so that the texts, or lists of numbers, of each part hold about ``most`` bytes."""
    for batch in batches:
        if not batch.num_rows:
            continue
        values = batch.column(column)
        sizes = pc.multiply(pc.list_value_length(values), 8) if pa.types.is_list(values.type) else pc.binary_length(values)
        sizes = pc.fill_null(sizes, 0).to_numpy(zero_copy_only=False)
        part = np.cumsum(sizes, dtype=np.int64) // most
        cuts = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), batch.num_rows]
        for start, end in zip(cuts, cuts[1:]):
            yield batch.slice(start, end - start)


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts, end to end, and where each begins (and the last ends). Null is empty."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    ends = np.frombuffer(column.buffers()[1], np.int64)[column.offset : column.offset + len(column) + 1]
    if column.buffers()[2] is None:
        return np.zeros(0, np.uint8), ends - ends[0]
    return np.frombuffer(column.buffers()[2], np.uint8)[ends[0] : ends[-1]], ends - ends[0]


class Words:
    """The words of a run of texts.

    ``starts`` and ``ends`` are byte positions in ``data``; the words of text i
    are ``first[i]:first[i + 1]``; ``hashes`` has one value for each word.
    ``table`` replaces each byte before the text is cut, as ``LOWER`` does.
    """

    def __init__(self, column: pa.Array, table: np.ndarray | None = None):
        data, bounds = text_bytes(column)
        if table is not None:
            data = table[data]
        self.data = data
        filled = (data != 32) & ((data < 9) | (data > 13))
        begins, stops = filled.copy(), filled.copy()
        begins[1:] &= ~filled[:-1]
        stops[:-1] &= ~filled[1:]
        edges = bounds[:-1][np.diff(bounds) > 0]
        begins[edges] = filled[edges]
        stops[edges - 1] |= filled[edges - 1]
        if len(data):
            stops[-1] = filled[-1]
        self.starts, self.ends = np.flatnonzero(begins), np.flatnonzero(stops) + 1
        self.first = np.searchsorted(self.starts, bounds)
        self.hashes = self._hash()

    def _hash(self) -> np.ndarray:
        sizes = self.ends - self.starts
        out = sizes.astype(np.uint64) * _STEP
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))
        at = np.flatnonzero(sizes <= LONG_WORD)
        done = 0
        while len(at):
            left = np.minimum(sizes[at] - done, 8).astype(np.uint64)
            piece = eights[self.starts[at] + done] & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * left))
            out[at] = mix((out[at] ^ piece) + _STEP)
            done += 8
            at = at[sizes[at] > done]
        for i in np.flatnonzero(sizes > LONG_WORD):
            out[i] = int.from_bytes(hashlib.blake2b(self.data[self.starts[i] : self.ends[i]], digest_size=8).digest(), "little")
        return out

    def prefixes(self, size: int) -> np.ndarray:
        """A hash of the first ``size`` bytes (8 at most) of each word."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        eights = np.ndarray((len(self.data) + 1,), "<u8", padded, strides=(1,))[self.starts]
        used = np.minimum(self.ends - self.starts, size).astype(np.uint64)
        return mix((eights & (np.uint64(0xFFFFFFFFFFFFFFFF) >> (np.uint64(64) - np.uint64(8) * used))) + np.uint64(size))

    def word_counts(self) -> np.ndarray:
        return np.diff(self.first)


class Sequences:
    """Hashes of any run of consecutive words, from running sums of the word hashes."""

    def __init__(self, hashes: np.ndarray):
        n = len(hashes)
        powers, back = np.full(n + 1, _BASE, np.uint64), np.full(n + 1, pow(_BASE, -1, 1 << 64), np.uint64)
        powers[0] = back[0] = 1
        self._back = np.multiply.accumulate(back)
        self._sums = np.zeros(n + 1, np.uint64)
        np.cumsum(hashes * np.multiply.accumulate(powers)[:n], out=self._sums[1:])

    def hash(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        """One value for the words ``start:end`` of each pair, equal for equal sequences."""
        return mix((self._sums[end] - self._sums[start]) * self._back[start] + (end - start).astype(np.uint64) * _STEP)


def shingles(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The distinct shingles of each text: (text number, hash), sorted by both.

    A shorter text that has words counts as one shingle.
    """
    counts = words.word_counts()
    each = np.where(counts > 0, np.maximum(counts - size + 1, 1), 0)
    owner = np.repeat(np.arange(len(counts)), each)
    start = np.arange(len(owner)) - np.repeat(np.cumsum(each) - each, each) + words.first[:-1][owner]
    found = Sequences(words.hashes).hash(start, np.minimum(start + size, words.first[1:][owner]))
    order = np.argsort(found)
    order = order[np.argsort(owner[order].astype(np.min_scalar_type(len(counts))), kind="stable")]
    owner, found = owner[order], found[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (found[1:] != found[:-1])
    return owner[new], found[new]


def window_runs(words: Words, window: int, gram: int) -> dict[str, np.ndarray]:
    """All windows of ``window`` words, in runs that share a minimiser.

    The minimiser of a window is the leftmost of its ``gram``-word sequences with
    the least hash. It depends on the window's words alone, so equal windows have
    equal minimisers wherever they stand. Each run gives the text's number, its
    first window's first word (counted in the text), the number of windows, the
    minimiser's hash (``anchor``) and the hash of all words it spans (``span``).
    """
    sequences, n = Sequences(words.hashes), len(words.hashes)
    grams = np.arange(max(0, n - gram + 1))
    values = sequences.hash(grams, grams + gram)
    least = (values >> _POSITION_BITS) << _POSITION_BITS | grams.astype(np.uint64)
    width, covered = window - gram + 1, 1
    while covered < width:  # the least of twice as many, until the window is covered
        step = min(covered, width - covered)
        least = np.minimum(least[: len(least) - step], least[step:])
        covered += step
    owner = np.repeat(np.arange(len(words.first) - 1), words.word_counts())
    start = np.flatnonzero(owner[: max(0, n - window + 1)] == owner[window - 1 :]) if n >= window else np.zeros(0, int)
    place = (least[start] & ((np.uint64(1) << _POSITION_BITS) - np.uint64(1))).astype(np.int64)
    new = np.ones(len(start), bool)
    new[1:] = (place[1:] != place[:-1]) | (start[1:] != start[:-1] + 1)
    head = np.flatnonzero(new)
    count = np.diff(np.append(head, len(start)))
    begin = start[head]
    return {
        "text": owner[begin],
        "start": begin - words.first[:-1][owner[begin]] if len(begin) else begin,
        "windows": count,
        "anchor": values[place[head]],
        "span": sequences.hash(begin, begin + count + window - 1),
    }


def signed(values: np.ndarray) -> pa.Array:
    """Hashes as Spark's long."""
    return pa.array(values.view(np.int64))


def joined(words: Words, keep: np.ndarray) -> pa.Array:
    """Each text's kept words with one space between them."""
    owner = np.repeat(np.arange(len(words.first) - 1), words.word_counts())[keep]
    start, size = words.starts[keep], words.ends[keep] - words.starts[keep]
    inner = np.append(owner[1:] == owner[:-1], False)[: len(owner)]
    room = size + inner
    stop = np.cumsum(room)
    source = np.arange(int(stop[-1]) if len(stop) else 0) + np.repeat(start - (stop - room), room)
    out = np.append(words.data, np.uint8(32))[source]
    out[stop[inner] - 1] = 32
    bounds = np.zeros(len(words.first), np.int64)
    np.add.at(bounds, owner + 1, room)
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(np.cumsum(bounds)), pa.py_buffer(out)).cast(pa.string())


def covered_words(counts: np.ndarray, first: np.ndarray, text: np.ndarray, start: np.ndarray, length: np.ndarray) -> np.ndarray:
    """True for each word that lies in one of the spans (text number, start in the text, length)."""
    change = np.zeros(int(counts.sum()) + 1, np.int64)
    np.add.at(change, first[text] + start, 1)
    np.add.at(change, first[text] + start + length, -1)
    return np.cumsum(change[:-1]) > 0
