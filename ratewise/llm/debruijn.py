"""Removal of repeated passages by compacting a De Bruijn graph of the corpus.

Every window of ``window`` consecutive words is an edge of the graph, and each
document is a path. Stretches of a path that share a minimiser are compacted to
one row. Where all documents that pass an anchor go the same way (the graph does
not branch), equal stretches meet in a join on their hash. Where they part, the
stretch is opened into its edges, which are joined one by one. Coordinates in the
source documents then say which words lie on edges of an earlier document.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratewise.llm.passages import GRAM, repeated_windows, run_rows, without_words
from ratewise.llm.tables import stored


def repeated_edges(docs: DataFrame, window: int = 50, gram: int = GRAM) -> DataFrame:
    """Windows of each document that also start in a document with a smaller id.

    Returns doc_id, start (the first window's first word), windows (how many
    follow each other) and earlier_doc.
    """
    paths = stored(run_rows(docs, window, gram), "paths")
    # One row for each anchor that several documents pass; most anchors drop out here.
    anchors = paths.groupBy("anchor").agg(
        F.min("doc_id").alias("low"), F.max("doc_id").alias("high"),
        (F.min("span") != F.max("span")).alias("branches")).where("low < high").drop("low", "high")
    shared = stored(paths.join(anchors, "anchor"), "shared-paths")
    first = shared.groupBy("anchor", "span").agg(F.min("doc_id").alias("earlier_doc"))
    compact = stored(shared.join(first, ["anchor", "span"]), "compact-paths")
    same = compact.where("doc_id > earlier_doc").select("doc_id", "start", "windows", "earlier_doc")
    return same.unionByName(repeated_windows(docs, compact.where("branches AND doc_id = earlier_doc"), window))


def remove_repeated_passages(docs: DataFrame, window: int = 50) -> DataFrame:
    """Drop every word covered by a window that also starts in a document with a smaller id.

    ``docs`` has doc_id (identifies a document) and text; further columns are
    kept. Windows are judged on the input, not on what is left. A null text has
    no words, rows without doc_id keep all their words, and repeated rows of one
    document never count against each other. Adds kept_text, n_words, n_removed.
    """
    spans = repeated_edges(docs, window).select("doc_id", "start", (F.col("windows") + (window - 1)).alias("n_words"))
    return without_words(docs, spans)
