"""Document fingerprints by MinHash, and near-duplicate groups from them."""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from ratewise.llm.parity_join import linked_groups, set_hashes
from ratewise.llm.words import Sequences, Words, mix, signed, slices

SLOTS = 128
"""Hash permutations. The likeness of two fingerprints has a standard error of at most 0.045."""

ROWS = 4
"""Slots in a band. Of pairs with a likeness of 0.8, one in 10 million shares none of the 32 bands."""

DIGITS = 4
"""Hexadecimal digits that a fingerprint keeps of each slot."""


def signatures(column: pa.Array, shingle: int, slots: int = SLOTS) -> np.ndarray:
    """For each text the least value of its shingles under each of ``slots`` universal hash functions.

    A text with fewer words than ``shingle`` has one shingle. Texts without words,
    and null, have the largest value in all slots.
    """
    words = Words(column)
    counts = words.word_counts()
    begin = np.arange(len(words.hashes))
    last = np.repeat(words.first[1:], counts)
    # Starts too near the end give the last full shingle again, which changes no minimum.
    begin = np.maximum(np.minimum(begin, last - shingle), np.repeat(words.first[:-1], counts))
    values = (Sequences(words.hashes).hash(begin, np.minimum(begin + shingle, last)) >> np.uint64(32)).astype(np.uint32)
    draws = np.random.default_rng(1).integers(0, 1 << 32, (slots, 2), np.uint32)
    out = np.full((slots, len(counts)), 0xFFFFFFFF, np.uint32)
    filled = np.flatnonzero(counts)
    if len(filled):
        heads = words.first[:-1][filled]
        for slot, (a, b) in enumerate(draws):
            out[slot, filled] = np.minimum.reduceat(values * (a | np.uint32(1)) + b, heads)
    return np.ascontiguousarray(out.T)


def add_fingerprints(texts: DataFrame, columns: Mapping[str, str], shingle: int = 5) -> DataFrame:
    """Add a fingerprint for each text column: ``columns`` maps text columns to new names.

    A fingerprint is a string of 4 hexadecimal digits for each of 128 slots. Equal
    texts have equal fingerprints; null counts as the empty text.
    """

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, next(iter(columns))):
            found = []
            for name in columns:
                values = signatures(batch.column(name), shingle)
                # The low bits of such a product are weak, so the slot's bits are spread first.
                low = (mix(values.astype(np.uint64)) & np.uint64(0xFFFF)).astype(">u2")
                found.append(pa.array([row.tobytes().hex() for row in low], pa.string()))
            yield pa.RecordBatch.from_arrays([*batch.columns, *found], [*batch.schema.names, *columns.values()])

    schema = StructType([*texts.schema.fields, *(StructField(name, StringType()) for name in columns.values())])
    return texts.mapInArrow(add, schema)


def likeness(a: Column, b: Column) -> Column:
    """Estimated Jaccard likeness of two texts, from their fingerprints: the share of equal slots."""
    same = F.filter(
        F.sequence(F.lit(0), F.lit(SLOTS - 1)),
        lambda i: F.substring(a, i * DIGITS + 1, F.lit(DIGITS)) == F.substring(b, i * DIGITS + 1, F.lit(DIGITS)))
    return F.size(same) / F.lit(float(SLOTS))


def similar_documents(docs: DataFrame, percent: int = 80, shingle: int = 5) -> DataFrame:
    """Groups of near-duplicates: doc_id, n_shingles, component_id.

    Documents meet in Spark on equal bands of their signatures, and the Jaccard
    likeness of their shingle sets decides. The columns and the odd cases are those
    of ``parity_join.near_duplicate_groups``, which misses no link; this one looks
    at fewer candidates and may miss one in 10 million.
    """

    def bands(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            column, sets = set_hashes(batch, shingle)
            values = signatures(column, shingle).astype(np.uint64)
            filled = np.flatnonzero(values.min(axis=1) < 0xFFFFFFFF)
            for band in range(0, SLOTS, ROWS):
                key = np.full(len(filled), band, np.uint64)
                for slot in range(band, band + ROWS):
                    key = mix(key + values[filled, slot])
                yield pa.RecordBatch.from_pydict({"key": signed(key), "node": signed(sets[filled])})

    return linked_groups(docs, lambda texts: texts.mapInArrow(bands, "key long, node long"), Fraction(percent, 100), shingle)
