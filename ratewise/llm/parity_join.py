"""Near-duplicate documents by a Jaccard join on parity sketches.

Each document's shingles are hashed into a bit vector, where a bit is set if an
odd number of shingles fall on it. Two vectors then differ in at most as many
bits as there are shingles in one document only. For documents of similar size
and likeness of at least ``likeness`` that number is at most D, so if the vector
is cut into more than D blocks, some blocks must be equal. Documents meet in Spark
on such blocks, pairs whose sketches differ in too many bits drop out, and the
shingle sets of the others are compared.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from fractions import Fraction
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.components import connected_components, join_components
from ratewise.llm.tables import stored
from ratewise.llm.words import LOWER, Words, mix, shingles, signed, slices

SPARE = 4
"""One block in so many is spare: each document leaves out its emptiest blocks, which say least."""

UNIT = 512
"""Documents compared with each other in one step where many share a block."""


def size_bands(largest: int, likeness: Fraction) -> np.ndarray:
    """Lower bounds of size bands: documents that can link lie in the same or in neighbouring bands."""
    bounds = [1]
    while bounds[-1] <= largest:
        bounds.append(bounds[-1] * likeness.denominator // likeness.numerator + 1)
    return np.array(bounds)


def differing(sizes: np.ndarray, likeness: Fraction) -> np.ndarray:
    """The most shingles that two linked sets can hold on one side only, by the sum of their sizes."""
    shared, whole = likeness.numerator, likeness.numerator + likeness.denominator
    return sizes - 2 * -(-shared * sizes // whole)


def differing_up_to(sizes: np.ndarray, likeness: Fraction) -> np.ndarray:
    """The same for all sums of at most ``sizes``: a sum that is smaller by one can allow one shingle more."""
    return np.maximum(differing(sizes, likeness), differing(sizes - 1, likeness))


def block_keys(owner: np.ndarray, found: np.ndarray, sizes: np.ndarray, likeness: Fraction) -> tuple[np.ndarray, np.ndarray]:
    """(text number, key) of the sketch blocks on which a text meets others.

    A text joins two tables: that of its own size band, where it meets texts of
    this band and the one below, and that of the next band. Each table has a fixed
    number of blocks, more than any linked pair can differ in. A block is stored
    as the XOR of the codes of the shingles that fall on it, and their number.
    All texts order their blocks alike, fullest first. If two texts differ in at
    most d blocks, they share one of their first d + 1, so only those are sent.
    """
    bounds = size_bands(int(sizes.max(initial=1)) * 2, likeness)
    band = np.searchsorted(bounds, sizes, side="right") - 1
    texts, keys = [], []
    for up in (0, 1):
        table = np.where(sizes > 0, band + up, 0)
        top = bounds[table + 1] - 1
        most = differing_up_to(2 * top, likeness)
        blocks = most + 1 + most // SPARE
        sent = differing_up_to(sizes + np.minimum(top, sizes * likeness.denominator // likeness.numerator), likeness) + 1
        sent = np.where((most > 0) & (sizes > 0), sent, 0)  # where no shingle may differ, only equal sets link
        use = sent[owner] > 0
        text, code = owner[use], found[use]
        base = np.cumsum(blocks) - blocks
        slot = base[text] + ((mix(code + np.uint64(1)) >> np.uint64(33)).astype(np.int64) * blocks[text] >> 31)
        order = np.argsort(slot)
        slot, text, code = slot[order], text[order], mix(code[order] ^ np.uint64(0xA5A5A5A5A5A5A5A5))
        head = np.flatnonzero(np.diff(slot, prepend=-1))
        count = np.diff(np.append(head, len(slot)))
        value = np.bitwise_xor.reduceat(code, head) if len(head) else code
        slot, text = slot[head], text[head]
        short = np.flatnonzero(np.bincount(text, minlength=len(sizes)) < sent)
        if len(short):  # small texts may leave blocks empty that they have to send
            every = np.concatenate([np.arange(base[i], base[i] + blocks[i]) for i in short])
            empty = np.setdiff1d(every, slot, assume_unique=True)
            slot, text = np.append(slot, empty), np.append(text, np.searchsorted(base, empty, side="right") - 1)
            count, value = np.append(count, np.zeros(len(empty), int)), np.append(value, np.zeros(len(empty), np.uint64))
        place = (table[text].astype(np.uint64) << np.uint64(32)) + (slot - base[text]).astype(np.uint64)
        key = mix(value + mix(place) + count.astype(np.uint64))
        order = np.lexsort((key, -count, text))
        text, key = text[order], key[order]
        held = np.bincount(text, minlength=len(sizes))
        keep = np.arange(len(text)) - (np.cumsum(held) - held)[text] < sent[text]
        texts.append(text[keep])
        keys.append(key[keep])
    return np.concatenate(texts), np.concatenate(keys)


def _sets(batch: pa.RecordBatch, shingle: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The shingles of a batch's texts, the sizes of the sets, and a hash of each set."""
    owner, found = shingles(Words(batch.column("text"), LOWER), shingle)
    sizes = np.bincount(owner, minlength=batch.num_rows)
    sums = np.append(np.uint64(0), np.cumsum(mix(found + np.uint64(7)), dtype=np.uint64))
    ends = np.cumsum(sizes)
    return owner, found, sizes, mix(sums[ends] - sums[ends - sizes] + sizes.astype(np.uint64))


def set_hashes(batch: pa.RecordBatch, shingle: int) -> tuple[pa.Array, np.ndarray]:
    """A batch's texts with A-Z in lower case, and the hash of each one's shingle set."""
    return pc.ascii_lower(batch.column("text")), _sets(batch, shingle)[3]


def _sketch(found: np.ndarray) -> bytes:
    """A text's whole sketch: at least four bits for each shingle, in a power of two."""
    bits = max(64, 1 << (4 * len(found) - 1).bit_length())
    place = (mix(found + np.uint64(1)) & np.uint64(bits - 1)).astype(np.int64)
    return np.packbits((np.bincount(place, minlength=bits) & 1).astype(np.uint8), bitorder="little").tobytes()


def _profiles(docs: DataFrame, shingle: int) -> DataFrame:
    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, found, sizes, sets = _sets(batch, shingle)
            ends = np.cumsum(sizes)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id"), "n_shingles": pa.array(sizes), "node": signed(sets),
                "sketch": pa.array([_sketch(found[e - n : e]) if n else None for e, n in zip(ends, sizes)], pa.binary())})

    return docs.mapInArrow(profile, "doc_id long, n_shingles long, node long, sketch binary")


def _keys(texts: DataFrame, shingle: int, likeness: Fraction) -> DataFrame:
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: set[int] = set()  # equal sets of a partition are sent once
        for batch in slices(batches):
            owner, found, sizes, sets = _sets(batch, shingle)
            fresh = np.array([not (s in seen or seen.add(s)) for s in sets.tolist()], bool)
            use = fresh[owner]
            text, key = block_keys(owner[use], found[use], np.where(fresh, sizes, 0), likeness)
            yield pa.RecordBatch.from_pydict({"key": signed(key), "node": signed(sets[text])})

    return texts.mapInArrow(cut, "key long, node long")


def _links(docs: DataFrame, pairs: DataFrame, nodes: DataFrame, shingle: int, likeness: Fraction) -> DataFrame:
    """Those pairs (a, b) of nodes whose shingle sets are alike enough."""

    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            _, found, sizes, _ = _sets(batch, shingle)
            ends, lists = np.cumsum(sizes), batch.column("pairs")
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().to_numpy())
            a, b = lists.flatten().flatten()
            for i in range(0, len(text), 1000):
                part = text[i : i + 1000]
                hashes = pa.array([found[ends[t] - sizes[t] : ends[t]].tobytes() for t in part], pa.binary())
                yield pa.RecordBatch.from_arrays([a[i : i + 1000], b[i : i + 1000], hashes], ["a", "b", "hashes"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for i, both in enumerate(batch.column("sets")):
                x, y = (np.frombuffer(h.as_buffer(), np.uint64) for h in both.values)
                shared = int((y[np.minimum(np.searchsorted(y, x), len(y) - 1)] == x).sum())
                if shared * likeness.denominator >= likeness.numerator * (len(x) + len(y) - shared):
                    keep.append(i)
            yield batch.select(["a", "b"]).take(pa.array(keep, pa.int64()))

    ends = pairs.select("a", "b", F.explode(F.array("a", "b")).alias("node")).join(nodes.select("node", "doc_id"), "node")
    by_doc = ends.groupBy("doc_id").agg(F.collect_list(F.struct("a", "b")).alias("pairs"))
    sent = docs.join(by_doc, "doc_id").mapInArrow(send, "a long, b long, hashes binary")
    return sent.groupBy("a", "b").agg(F.collect_set("hashes").alias("sets")).mapInArrow(compare, "a long, b long")


def _near_pairs(members: list[dict], likeness: Fraction, every: bool) -> list[tuple[int, int]]:
    """Pairs of unconnected nodes whose sketches differ in no more bits than a link allows.

    Unless ``every`` is set, only as many as would connect all of them, the nearest first.
    """
    sketches = [np.frombuffer(m["sketch"], np.uint64) for m in members]
    width = min(map(len, sketches))
    # Longer sketches are folded to the length of the shortest; they still differ in no more bits than shingles.
    bits = np.stack([np.bitwise_xor.reduce(s.reshape(-1, width), axis=0) for s in sketches])
    sizes = np.array([m["n_shingles"] for m in members])
    groups = np.array([m["component"] for m in members])
    found = []
    for i in range(len(members) - 1):
        rest = np.arange(i + 1, len(members))
        alike = np.minimum(sizes[i], sizes[rest]) * likeness.denominator >= np.maximum(sizes[i], sizes[rest]) * likeness.numerator
        rest = rest[alike & (groups[rest] != groups[i])]
        distance = np.bitwise_count(bits[rest] ^ bits[i]).sum(axis=1, dtype=np.int64)
        near = distance <= differing(sizes[i] + sizes[rest], likeness)
        found.append(np.stack([distance[near], np.full(near.sum(), i), rest[near]], axis=1))
    pairs = np.concatenate(found)
    if not every:
        root = {g: g for g in groups.tolist()}

        def top(g: int) -> int:
            while root[g] != g:
                root[g] = g = root[root[g]]
            return g

        keep = []
        for k in np.argsort(pairs[:, 0], kind="stable"):
            a, b = top(int(groups[pairs[k, 1]])), top(int(groups[pairs[k, 2]]))
            if a != b:
                root[a] = b
                keep.append(k)
        pairs = pairs[keep]
    nodes = [m["node"] for m in members]
    return [(min(nodes[i], nodes[j]), max(nodes[i], nodes[j])) for _, i, j in pairs.tolist()]


def _open_pairs(shared: DataFrame, components: DataFrame, nodes: DataFrame, likeness: Fraction, every: bool) -> DataFrame:
    """Pairs (a, b) of nodes that share a block, are not yet connected, and whose sketches are near enough.

    Many keys have the same nodes; each such group is looked at once. A large group
    is cut into parts of ``UNIT`` nodes, and each two parts meet in a row of their own.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = list(chain.from_iterable(_near_pairs(m.as_py(), likeness, every) for m in batch.column("members") if len(m) > 1))
            yield pa.RecordBatch.from_arrays([pa.array([p[k] for p in out], pa.int64()) for k in (0, 1)], ["a", "b"])

    known = shared.select("key", "node").distinct().join(components, "node", "left")
    known = known.select("key", "node", F.coalesce("component", "node").alias("component"))
    groups = known.groupBy("key").agg(
        F.count("node").alias("n"), F.min("component").alias("low"), F.max("component").alias("high"),
        F.sum(F.xxhash64("node").cast("decimal(20,0)")).alias("group")).where("n > 2 AND low < high")
    # Of the keys with the same nodes, one is enough.
    groups = groups.groupBy("group", "n").agg(F.min("key").alias("key"))
    members = stored(known.join(groups.select("key", "n"), "key"), "open-groups")
    part = F.pmod(F.xxhash64("node"), F.ceil(F.col("n") / UNIT))
    placed = members.withColumn("part", part).withColumn("other", F.explode(F.sequence(F.lit(0), F.ceil(F.col("n") / UNIT) - 1)))
    placed = placed.join(nodes.select("node", "n_shingles", "sketch"), "node")
    units = placed.groupBy("key", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high")).agg(
        F.collect_list(F.struct("node", "component", "n_shingles", "sketch")).alias("members"))
    return units.select("members").mapInArrow(compare, "a long, b long").distinct()


def near_duplicate_groups(docs: DataFrame, percent: int = 85, shingle: int = 4) -> DataFrame:
    """Groups of documents that are linked by near-equal texts: doc_id, n_shingles, component_id.

    Two documents link when 100 * shared >= ``percent`` * all of their distinct
    ``shingle``-word shingles (A-Z in lower case; a shorter text is one shingle).
    ``component_id`` is the smallest doc_id reachable by links. Documents without
    words, also null ones, link with nothing. ``docs`` has doc_id and text; rows
    without doc_id are left out, further columns are not read. Every link is found:
    equal sets by their hash, others by a shared block; documents that a chain of
    links connects already are not compared again.
    """
    likeness = Fraction(percent, 100)
    return linked_groups(docs, lambda texts: _keys(texts, shingle, likeness), likeness, shingle)


def linked_groups(docs: DataFrame, keys: Callable[[DataFrame], DataFrame], likeness: Fraction, shingle: int) -> DataFrame:
    """Groups of documents that link, among those that share a key.

    ``keys`` gives (key, node) for a table with a text column, where a node is the
    hash of a shingle set. Neighbours under a key are compared first; then those
    that share a key and are not connected yet.
    """
    docs = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    profiles = stored(_profiles(docs, shingle), "profiles")
    # One document stands for all with the same set.
    nodes = profiles.where("n_shingles > 0").groupBy("node").agg(
        F.min("doc_id").alias("doc_id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch"))
    nodes = stored(nodes, "nodes")
    in_key = Window.partitionBy("key").orderBy("node")
    shared = keys(docs.select("text")).select(
        "key", "node", F.lag("node").over(in_key).alias("before"), F.lead("node").over(in_key).alias("after"))
    shared = stored(shared.where("before != node OR after != node").drop("after"), "shared-blocks")
    neighbours = shared.where("before != node").select(F.col("before").alias("a"), F.col("node").alias("b")).distinct()
    links = stored(_links(docs, neighbours, nodes, shingle, likeness), "links")
    components = connected_components(links)
    # Where several near texts share a block, most are connected by the nearest pairs; then all that remain are compared.
    for every in (False, True):
        pairs = _open_pairs(shared, components, nodes, likeness, every)
        more = stored(_links(docs, pairs, nodes, shingle, likeness), "links")
        if not more.isEmpty():
            components = join_components(components, more)
    grouped = nodes.select("node", "doc_id").join(components, "node", "left")
    grouped = grouped.select("node", "doc_id", F.coalesce("component", "node").alias("component"))
    names = grouped.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = grouped.join(names, "component").select("node", "component_id")
    out = profiles.select("doc_id", "n_shingles", F.when(F.col("n_shingles") > 0, F.col("node")).alias("node")).join(named, "node", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
