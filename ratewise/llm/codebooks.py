"""Vector compression: each part of a vector becomes the number of its nearest codebook entry."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.tables import stored

SCALE = 256
"""Steps between two whole numbers that components are rounded down to."""

ROWS = 4096
"""Vectors compared with a codebook at a time."""


def whole_vectors(vectors: DataFrame) -> DataFrame:
    """``vectors`` with each component x of ``embedding`` as floor(256 * x).

    Rows whose embedding is null or holds a null or non-finite component are dropped.
    """
    bad = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE).cast("long"))
    return vectors.where(F.col("embedding").isNotNull() & ~bad).withColumn("embedding", scaled)


def nearest_entries(values: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry (the first of equals) of each row of ``values``, and its squared distance.

    Each dimension has a dictionary of the distinct numbers in it. Their squared
    differences to all entries are worked out once; the distance of a row is then
    gathered and added up by its numbers in the dictionaries.
    """
    distance = np.zeros((len(values), len(entries)), np.int64)
    for dimension in range(values.shape[1]):
        distinct, code = np.unique(values[:, dimension], return_inverse=True)
        distance += ((distinct[:, None] - entries[None, :, dimension]) ** 2)[code]
    found = distance.argmin(axis=1)
    return found, distance[np.arange(len(values)), found]


def _matrices(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[pa.RecordBatch, np.ndarray]]:
    """Batches of at most ROWS vectors, each with a matrix of their components."""
    most = int((2**62 / (4 * max(width, 1))) ** 0.5)  # squared distances over all components stay below 2**63
    for whole in batches:
        for start in range(0, whole.num_rows, ROWS):
            batch = whole.slice(start, ROWS)
            lists = batch.column("embedding")
            flat = lists.flatten().to_numpy()
            if len(flat) != width * len(lists) or (np.diff(lists.offsets.to_numpy()) != width).any():
                raise ValueError(f"vectors of {width} components are mixed with others")
            if len(flat) and (flat.max() > most or flat.min() < -most):
                raise ValueError(f"a component is beyond {most / SCALE:.0f}")
            yield batch, flat.reshape(-1, width)


def _moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks after each entry moved to the mean, rounded down, of the parts nearest to it."""
    parts, size, width = books.shape

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts, sums = np.zeros((parts, size), np.int64), np.zeros((parts, size, width), np.int64)
        for _, matrix in _matrices(batches, parts * width):
            for part in range(parts):
                values = matrix[:, part * width : (part + 1) * width]
                found, _ = nearest_entries(values, books[part])
                counts[part] += np.bincount(found, minlength=size)
                np.add.at(sums[part], found, values)
        part, entry = np.nonzero(counts)
        lists = pa.ListArray.from_arrays(np.arange(len(part) + 1, dtype=np.int32) * width, pa.array(sums[part, entry].ravel()))
        yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(entry), pa.array(counts[part, entry]), lists], ["part", "entry", "n", "total"])

    totals = vectors.select("embedding").mapInArrow(add_up, "part long, entry long, n long, total array<long>")
    means = totals.groupBy("part", "entry").agg(F.sum("n"), *(F.sum(F.col("total")[i]) for i in range(width)))
    books = books.copy()
    for part, entry, n, *total in means.collect():  # one row for each entry of the codebooks
        books[part, entry] = [x // n for x in total]
    return books


def fit_codebooks(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> np.ndarray:
    """Codebooks for vectors cut into ``parts`` equal parts: an array of part, entry and component.

    ``vectors`` comes from ``whole_vectors``. Each codebook begins with the parts
    of the ``size`` vectors of smallest vec_id (null last, equal ones by their
    components), or of all if there are fewer. In each round every part goes to its
    nearest entry, and every entry moves to the mean of its parts; entries without
    parts stay. Vectors of another length, or too large for exact sums, are an error.
    """
    first = vectors.orderBy(F.col("vec_id").asc_nulls_last(), "embedding").select("embedding").limit(size).collect()
    if not first:
        return np.zeros((parts, 0, 0), np.int64)
    width, rest = divmod(len(first[0][0]), parts)
    if rest or any(len(x) != parts * width for x, in first):
        raise ValueError(f"vectors don't have one length that divides into {parts} parts")
    books = np.array([x for x, in first], np.int64).reshape(len(first), parts, width).transpose(1, 0, 2)
    for _ in range(rounds):
        books = _moved(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vec_id`` and ``label`` of each vector with its ``code`` and ``error``.

    The code has two hex digits for the nearest entry of each part; the error is
    the squared distance to those entries. Codebooks hold 256 entries at most.
    """
    parts, size, width = books.shape
    if size > 256:
        raise ValueError("a code has room for 256 entries")

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, matrix in _matrices(batches, parts * width):
            codes, errors = np.zeros((len(matrix), parts), np.uint8), np.zeros(len(matrix), np.int64)
            for part in range(parts):
                codes[:, part], error = nearest_entries(matrix[:, part * width : (part + 1) * width], books[part])
                errors += error
            digits = codes.tobytes().hex()
            texts = [digits[i : i + 2 * parts] for i in range(0, len(digits), 2 * parts)]
            yield pa.RecordBatch.from_arrays([batch.column("vec_id"), batch.column("label"), pa.array(texts, pa.string()), pa.array(errors)], ["vec_id", "label", "code", "error"])

    kinds = {name: kind for name, kind in vectors.dtypes}
    schema = f"vec_id {kinds['vec_id']}, label {kinds['label']}, code string, error long"
    return vectors.select("vec_id", "label", "embedding").mapInArrow(encode, schema)


def compress_vectors(vectors: DataFrame, parts: int = 16, size: int = 64, rounds: int = 2) -> tuple[DataFrame, np.ndarray]:
    """Fit codebooks to the vectors and encode all of them: (encoded rows, codebooks).

    ``vectors`` has vec_id, embedding and label; other columns are ignored. Rows
    with an unusable embedding are left out, repeated rows are all encoded. Each row has
    ``label_error`` too, the sum of the errors of its label; null labels count as one.
    """
    whole = stored(whole_vectors(vectors.select("vec_id", "embedding", "label")), "whole-vectors")
    books = fit_codebooks(whole, parts, size, rounds)
    encoded = stored(encode_vectors(whole, books), "vector-codes")
    # Stored, so that the sums are joined by broadcast if labels are few, and a common label can be split if not.
    sums = stored(encoded.groupBy(F.col("label").alias("_label")).agg(F.sum("error").alias("label_error")), "label-errors")
    joined = encoded.join(sums, F.col("label").eqNullSafe(F.col("_label")))
    return joined.select("vec_id", "label", "code", "error", "label_error"), books
