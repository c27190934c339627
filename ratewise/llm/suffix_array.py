"""Repeated passages from a sparse suffix array.

Of all suffixes of all documents, only those that start at a minimiser are kept:
about one word in 20. Spark sorts them, so that suffixes with the same beginning
are neighbours, over as many partitions as the data needs. A suffix that agrees
with its neighbour over the whole stretch that its minimiser stands for is a
repeat. One that agrees only in part is extended to the left and right of the
minimiser, window by window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ratewise.llm.passages import GRAM, repeated_windows, run_rows, without_words
from ratewise.llm.tables import set_aside, stored

_FIELDS = "doc_id long, start int, windows int, anchor long, earlier_doc long"


def _compare_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Pass on the suffixes that share their minimiser with another one.

    The rows come sorted by (anchor, span, doc_id). ``earlier_doc`` is set where
    an earlier document has a suffix with the same span; where it is null, the
    suffix has to be extended. The first suffix of an anchor waits until one turns
    up that differs. What other partitions hold is unknown here, so a partition's
    first suffix and one still waiting at its end are extended as well.
    """
    head = None  # anchor, span and document of the first row of the current span
    waiting = None
    for batch in batches:
        if not batch.num_rows:
            continue
        anchor, span, doc = (batch.column(c).to_numpy() for c in ("anchor", "span", "doc_id"))
        new_anchor, new_span = np.ones(len(doc), bool), np.ones(len(doc), bool)
        new_anchor[1:] = anchor[1:] != anchor[:-1]
        new_span[1:] = new_anchor[1:] | (span[1:] != span[:-1])
        if head is not None:
            new_anchor[0], new_span[0] = anchor[0] != head[0], (anchor[0], span[0]) != head[:2]
        at = np.maximum.accumulate(np.where(new_span, np.arange(len(doc)), -1))
        earliest = np.where(at >= 0, doc[at], head[2] if head else 0)
        repeats = ~new_span & (doc > earliest)
        extends = ~repeats & ~new_anchor
        group = np.cumsum(new_anchor)  # 0: the anchor of the batch before goes on
        parts = np.bincount(group, weights=extends, minlength=group[-1] + 1) > 0
        first = np.flatnonzero(new_anchor)
        extends[first] = parts[group[first]]
        extends[0] |= head is None
        if waiting is not None and parts[0]:
            yield waiting
        if parts[0] or len(first):
            waiting = None
        if len(first) and not extends[first[-1]]:
            waiting = _rows(batch, first[-1:], None)
        head = (anchor[-1], span[-1], earliest[-1])
        yield _rows(batch, np.flatnonzero(repeats), earliest)
        yield _rows(batch, np.flatnonzero(extends), None)
    if waiting is not None:
        yield waiting


def _rows(batch: pa.RecordBatch, at: np.ndarray, earliest: np.ndarray | None) -> pa.RecordBatch:
    names = ["doc_id", "start", "windows", "anchor"]
    earlier = pa.nulls(len(at), pa.int64()) if earliest is None else pa.array(earliest[at])
    return pa.RecordBatch.from_arrays([*(batch.column(c).take(pa.array(at)) for c in names), earlier], [*names, "earlier_doc"])


def repeated_passages(docs: DataFrame, min_words: int = 50, gram: int = GRAM) -> DataFrame:
    """Passages of at least ``min_words`` words that an earlier document holds too.

    ``docs`` has doc_id (identifies a document) and text; other columns are not
    read. Returns one row for each longest stretch of words of a document that is
    covered by repeated windows of ``min_words`` words: doc_id, start (its first
    word, from 0), n_words, earlier_docs (documents with smaller ids that hold
    parts of it). The document with the smallest id keeps its passage and is only
    named. Null and short texts have no passages; nor do rows without doc_id.
    """
    ordered = run_rows(docs, min_words, gram).repartitionByRange("anchor", "span", "doc_id", "start")
    ordered = ordered.sortWithinPartitions("anchor", "span", "doc_id", "start")
    found = stored(ordered.mapInArrow(_compare_neighbours, _FIELDS), "suffixes")
    whole = found.where("earlier_doc IS NOT NULL").drop("anchor")
    windows = whole.unionByName(repeated_windows(docs, found.where("earlier_doc IS NULL"), min_words))
    # Join touching windows of a document; a document's windows are bounded by its length.
    stop = F.col("start") + F.col("windows") + (min_words - 1)
    in_order = Window.partitionBy("doc_id").orderBy("start", "windows")
    before = F.max(stop).over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    marked = windows.withColumn("stop", stop).withColumn("new", (F.col("start") > F.coalesce(before, F.lit(-1))).cast("int"))
    numbered = marked.withColumn("passage", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
    joined = numbered.groupBy("doc_id", "passage").agg(
        F.min("start").alias("start"), F.max("stop").alias("stop"), F.sort_array(F.collect_set("earlier_doc")).alias("earlier_docs"))
    return joined.select("doc_id", "start", (F.col("stop") - F.col("start")).alias("n_words"), "earlier_docs")


def drop_repeated_passages(docs: DataFrame, min_words: int = 50) -> DataFrame:
    """The documents without the passages that an earlier document holds too.

    Texts without such a passage stay as they are; others keep their remaining
    words with one space between them. Adds n_removed, in place of a column of that
    name; keeps all other columns.
    """
    docs, back = set_aside(docs, "doc_id", "text")
    cut = without_words(docs, repeated_passages(docs, min_words).drop("earlier_docs"))
    text = F.when(F.col("n_removed") > 0, F.col("kept_text")).otherwise(F.col("text"))
    return back(cut.withColumn("text", text), "n_removed")
