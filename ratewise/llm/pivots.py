"""Approximate nearest neighbours by a permutation index.

A vector is described by the order in which it sees a fixed set of pivots, the
nearest first. Near vectors see them in a similar order. Each pivot has an inverted
file of the vectors that rank it, with the rank. A query adds up the rank
differences (the footrule distance) from the files of its own pivots, and the
vectors with the least sums are compared exactly.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.tables import stored

PIVOTS = 128
SAMPLE = 4096
"""Vectors from which the pivots are picked."""
LISTED = 32
"""Nearest pivots whose files hold a vector."""
COMPARED = 0.3
"""Share of a shard that is compared exactly with a query."""
SHARD, BLOCK = 8192, 1024
"""Vectors in a shard of the index; queries that visit a shard together."""


def usable(vectors: DataFrame) -> DataFrame:
    """Rows whose vector isn't null or zero and has no null or non-finite component, as vec_id and doubles."""
    vector = F.col("embedding").cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    return vectors.select("vec_id", vector.alias("vector")).where(vector.isNotNull() & sound)


def pick_pivots(sample: np.ndarray, count: int) -> np.ndarray:
    """Vectors of the sample that are far from each other: each next one is the farthest from those before."""
    chosen, distance = [0], np.full(len(sample), np.inf)
    while len(chosen) < min(count, len(sample)):
        distance = np.minimum(distance, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        chosen.append(int(distance.argmax()))
    return sample[chosen]


def _ranks(vectors: np.ndarray, pivots: np.ndarray, longest: float) -> np.ndarray:
    """Rank of each pivot for each vector.

    One more component gives all vectors the length ``longest``, so that the
    nearest by distance has the largest inner product with a query, which has 0 there.
    """
    rest = np.sqrt(np.maximum(0, longest**2 - (pivots**2).sum(axis=1)))
    own = np.sqrt(np.maximum(0, longest**2 - (vectors**2).sum(axis=1)))
    order = np.argsort(-(vectors @ pivots.T + own[:, None] * rest), axis=1, kind="stable")
    ranks = np.empty_like(order)
    np.put_along_axis(ranks, order, np.arange(len(pivots))[None, :], axis=1)
    return ranks


def search_shard(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray,
                 pivots: np.ndarray, longest: float, k: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(query id, vector id, inner product) of each query's ``k`` best in one shard."""
    ranks = _ranks(vectors, pivots, longest)
    listed = min(LISTED, len(pivots))
    files = [np.flatnonzero(ranks[:, p] < listed) for p in range(len(pivots))]
    posted = [ranks[rows, p].astype(np.float32) for p, rows in enumerate(files)]
    wanted = min(len(ids), max(int(COMPARED * len(ids)), 50 * k))
    scaled = queries * (longest / np.sqrt((queries**2).sum(axis=1)))[:, None]
    out = []
    for query_id, query, order in zip(query_ids, queries, _ranks(scaled, pivots, longest)):
        # A pivot whose file lacks the vector counts as if ranked last; files add what is saved.
        saved = np.zeros(len(ids), np.float32)
        for p in np.flatnonzero(order < listed):
            saved[files[p]] += listed - np.abs(posted[p] - order[p])
        rows = np.flatnonzero(saved >= np.partition(saved, len(ids) - wanted)[len(ids) - wanted])
        rows = rows[ids[rows] != query_id]
        score = np.einsum("ij,j->i", vectors[rows], query)
        best = np.lexsort((ids[rows], -score))[:k]
        out.append((np.full(len(best), query_id), ids[rows][best], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query: query_id, rank, vec_id, score.

    Both tables have vec_id and embedding. A query's own vec_id is no candidate.
    Scores are exact, in double precision; ties go to the smaller vec_id. Vectors
    that are null or zero, or have null or non-finite components, take no part. A query
    finds vectors of its own length; each length has an index of its own. Pivots are
    picked from a sample of ``SAMPLE`` rows, and all rows are indexed. Every block of
    queries visits every shard of the index.
    """
    base, asked = stored(usable(vectors), "vectors"), usable(queries)
    size = F.size("vector")
    found = vectors.sparkSession.createDataFrame([], "query_id long, rank int, vec_id long, score double")
    for (width,) in sorted(base.select(size).distinct().collect()):
        found = found.unionByName(_nearest(base.where(size == width), asked.where(size == width), width, k))
    return found


def _nearest(base: DataFrame, asked: DataFrame, width: int, k: int) -> DataFrame:
    """``nearest`` for usable vectors of ``width`` components."""
    sample = base.orderBy(F.xxhash64("vec_id"), "vec_id").limit(SAMPLE).collect()
    pivots = pick_pivots(np.array([r["vector"] for r in sample]), PIVOTS)
    squares = F.aggregate("vector", F.lit(0.0), lambda s, x: s + x * x)
    rows, longest = base.agg(F.count("*"), F.sqrt(F.max(squares))).first()
    shards, blocks = -(-rows // SHARD), max(1, -(-asked.count() // BLOCK))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for shard, block in zip(batch.column("shard_rows"), batch.column("block_rows")):
                (ids, own), (query_ids, asked_for) = (
                    (x.values.field("vec_id").to_numpy(), x.values.field("vector").flatten().to_numpy().reshape(-1, width))
                    for x in (shard, block))
                found = search_shard(ids, own, query_ids, asked_for, pivots, longest, k)
                yield pa.RecordBatch.from_arrays([pa.array(x) for x in found], ["query_id", "vec_id", "score"])

    def packed(table: DataFrame, parts: int, name: str) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(parts)).alias(name)
        return table.groupBy(part).agg(F.collect_list(F.struct("vec_id", "vector")).alias(f"{name}_rows"))

    # Each shard meets each block in a task's row of its own; both are of bounded size.
    index = packed(base, shards, "shard").withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))))
    visits = index.join(packed(asked, blocks, "block"), "block").repartition(shards * blocks, "shard", "block")
    found = visits.select("shard_rows", "block_rows").mapInArrow(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
