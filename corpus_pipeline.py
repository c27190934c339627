"""From raw documents to token ids for training: filter, deduplicate twice, mix, encode.

``STAGES`` lists the steps in order. Each takes (spark, docs, folder), where docs
is all that the step before kept and folder holds the tables, and returns a
DataFrame. All but the last return the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.bpe import encode_texts
from ratewise.llm.mixing import mixed_documents
from ratewise.llm.parity_join import near_duplicate_groups
from ratewise.llm.suffix_array import drop_repeated_passages
from ratewise.llm.tables import set_aside, stored
from ratewise.llm.toxicity import score, train
from ratewise.sources.raw import dataset_path


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Documents with a toxicity under 0.5, by a model fitted to the table ``labels``."""
    model = train(docs, spark.read.parquet(dataset_path(folder, "labels")))
    docs, back = set_aside(docs, "doc_id", "text")
    return back(score(docs, model).where("toxicity < 0.5"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Of each group of near-duplicates, the document with the smallest doc_id.

    Near-duplicates share 80 percent of their five-word shingles. Documents without
    words or doc_id belong to no group and stay.
    """
    groups = near_duplicate_groups(docs, percent=80, shingle=5)
    copies = stored(groups.where("component_id != doc_id").select("doc_id"), "copies")
    docs, back = set_aside(docs, "doc_id")
    return back(docs.join(copies, "doc_id", "left_anti"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """All documents, without the passages of 50 words or more that one with a smaller doc_id holds too."""
    docs, back = set_aside(docs, "doc_id", "text")
    return back(drop_repeated_passages(docs)).withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Each document as often as the mix of sources by weights 1, 2, 3 takes it."""
    return mixed_documents(docs)


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of each document, by the tokenizer word_bpe_49k.json in the folder TOKENIZER_DIR."""
    encoded = encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return encoded.select("doc_id", "lang", "source", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("source mix", mix),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the table ``documents``; each stage's result is stored before the next begins."""
    docs = spark.read.parquet(dataset_path(sf_dir, "documents"))
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
