"""Word windows that repeat across documents: the steps shared by the passage deduplicators.

Both deduplicators first reduce each document to runs of windows that share a
minimiser (``window_runs``). A run whose whole span repeats is settled by one
hash. Only runs that agree in part are opened into single windows here.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ratewise.llm.tables import set_aside, stored
from ratewise.llm.words import Sequences, Words, covered_words, joined, signed, slices, window_runs

GRAM = 12
"""Words of a minimiser. About one window in 20 starts a new run."""


def run_rows(docs: DataFrame, window: int, gram: int) -> DataFrame:
    """One row for each run of windows: doc_id, start, windows, anchor, span."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            runs = window_runs(Words(batch.column("text")), window, gram)
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(runs["text"])),
                "start": pa.array(runs["start"].astype(np.int32)),
                "windows": pa.array(runs["windows"].astype(np.int32)),
                "anchor": signed(runs["anchor"]),
                "span": signed(runs["span"]),
            })

    known = docs.select(F.col("doc_id").cast("long"), "text").where("doc_id IS NOT NULL")
    return known.mapInArrow(find, "doc_id long, start int, windows int, anchor long, span long")


def repeated_windows(docs: DataFrame, open_runs: DataFrame, window: int) -> DataFrame:
    """Single windows of the given runs that also start in a document with a smaller id.

    ``open_runs`` has doc_id, start, windows, anchor. Equal windows have equal
    anchors, so (anchor, hash of the window) names a window by 128 bits.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, runs = Words(batch.column("text")), batch.column("runs")
            text = np.repeat(np.arange(batch.num_rows), runs.value_lengths().to_numpy())
            start, count, anchor = (x.to_numpy() for x in runs.flatten().flatten())
            each = np.repeat(np.arange(len(start)), count)
            at = start[each] + np.arange(len(each)) - np.repeat(np.cumsum(count) - count, count)
            begin = words.first[:-1][text[each]] + at
            yield pa.RecordBatch.from_pydict({
                "doc_id": batch.column("doc_id").take(pa.array(text[each])),
                "start": pa.array(at.astype(np.int32)),
                "anchor": pa.array(anchor[each]),
                "words": signed(Sequences(words.hashes).hash(begin, begin + window)),
            })

    by_doc = open_runs.groupBy("doc_id").agg(F.collect_list(F.struct("start", "windows", "anchor")).alias("runs"))
    texts = docs.select(F.col("doc_id").cast("long"), "text").join(by_doc, "doc_id")
    single = stored(texts.mapInArrow(cut, "doc_id long, start int, anchor long, words long"), "windows")
    first = single.groupBy("anchor", "words").agg(F.min("doc_id").alias("earlier_doc"), F.max("doc_id").alias("last"))
    first = first.where("earlier_doc < last").drop("last")
    later = single.join(first, ["anchor", "words"]).where("doc_id > earlier_doc")
    return later.select("doc_id", "start", F.lit(1).alias("windows"), "earlier_doc")


def without_words(docs: DataFrame, spans: DataFrame) -> DataFrame:
    """Each document's text without the words of its ``spans`` (doc_id, start, n_words).

    Returns all columns of ``docs`` plus kept_text (the words left, with one
    space between them), n_words and n_removed, which replace columns of these names.
    """
    docs, back = set_aside(docs, "doc_id", "text")
    names = docs.columns

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            words, lists = Words(batch.column("text")), batch.column("_spans")
            text = np.repeat(np.arange(batch.num_rows), lists.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))
            start, length = (x.to_numpy() for x in lists.flatten().flatten())
            gone = covered_words(words.word_counts(), words.first, text, start, length)
            removed = np.diff(np.append(0, np.cumsum(gone))[words.first])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(c) for c in names), joined(words, ~gone), pa.array(words.word_counts()), pa.array(removed)],
                [*names, "kept_text", "n_words", "n_removed"])

    by_doc = spans.groupBy("doc_id").agg(F.collect_list(F.struct("start", "n_words")).alias("_spans"))
    by_doc = by_doc.withColumnRenamed("doc_id", "_doc")
    schema = StructType([*docs.schema.fields]).add("kept_text", "string").add("n_words", "long").add("n_removed", "long")
    cut_docs = docs.join(by_doc, docs["doc_id"] == by_doc["_doc"], "left").drop("_doc").mapInArrow(cut, schema)
    return back(cut_docs, "kept_text", "n_words", "n_removed")
