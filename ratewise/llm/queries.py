"""Corpus jobs over a folder of tables: documents, labels, pages, conversations, embeddings."""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratewise.llm.bpe import decode_ids, encode_texts
from ratewise.llm.chat import format_chats, read_chats
from ratewise.llm.codebooks import compress_vectors
from ratewise.llm.debruijn import remove_repeated_passages
from ratewise.llm.mixing import mix_sources
from ratewise.llm.parity_join import near_duplicate_groups
from ratewise.llm.pivots import nearest
from ratewise.llm.suffix_array import repeated_passages
from ratewise.llm.token_files import token_index, write_token_files
from ratewise.llm.toxicity import score, train
from ratewise.llm.warc import read_archives, write_archives
from ratewise.session import new_work_dir
from ratewise.sources.raw import dataset_path


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(dataset_path(folder, name))


def repeated_passages_report(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more of each document that an earlier document holds too."""
    return repeated_passages(_table(spark, folder, "documents"))


def passage_free_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's size, removed words and remaining text (as a digest) after passage deduplication."""
    cut = remove_repeated_passages(_table(spark, folder, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def near_duplicate_components(spark: SparkSession, folder: str) -> DataFrame:
    """Each document's number of 4-word shingles and its group of near-duplicates (Jaccard likeness of 85 percent)."""
    return near_duplicate_groups(_table(spark, folder, "documents"), percent=85, shingle=4)


def mixed_sources(spark: SparkSession, folder: str) -> DataFrame:
    """Words of each document that a mix of all sources by weights 1, 2, 3 takes."""
    mixed = mix_sources(_table(spark, folder, "documents").select("doc_id", "source", "text"))
    return mixed.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def chat_digests(messages: DataFrame) -> DataFrame:
    """Format conversations given as one row for each turn, read them back, and digest what was read.

    ``messages`` has conv_id, turn, role and text. Turns of equal number are
    ordered by role and text, those without a number come first.
    """
    message = F.struct("turn", "role", "text")
    chats = messages.groupBy("conv_id").agg(F.sort_array(F.collect_list(message)).alias("messages"))
    content = F.transform("messages", lambda m: F.struct(
        F.coalesce(m["role"], F.lit("")).alias("role"), F.coalesce(m["text"], F.lit("")).alias("content")))
    records = chats.select("conv_id", F.to_variant_object(F.struct(content.alias("messages"))).alias("record"))
    read = read_chats(format_chats(records))
    turns = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select(
        "conv_id", F.size("turns").cast("long").alias("n_turns"), F.sha2(turns, 256).alias("turns_sha256"),
        F.length("loss_text").cast("long").alias("loss_chars"), F.sha2("loss_text", 256).alias("loss_sha256"),
        F.length("formatted").cast("long").alias("formatted_chars"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Archive all pages, read the archives back, and list what each page's record says."""
    path = new_work_dir(spark, "archives")
    write_archives(_table(spark, folder, "pages"), path)
    headers = F.col("headers")
    page = F.regexp_extract(headers["warc-record-id"], r"^<urn:page:(-?\d+)>$", 1).cast("long")
    revisit = headers["warc-type"] == "revisit"
    told = F.substring_index(headers["warc-payload-digest"], ":", -1)
    return read_archives(spark, path).where("error IS NULL").select(
        page.alias("page_id"),
        F.when(revisit, headers["x-payload-length"].cast("long")).otherwise(F.octet_length("payload")).cast("long").alias("payload_bytes"),
        F.when(revisit, told).otherwise(F.sha1("payload")).alias("payload_digest"),
        headers["warc-type"].alias("record_type"),
        F.regexp_extract(headers["warc-refers-to"], r"^<urn:page:(-?\d+)>$", 1).cast("long").alias("refers_to"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score all documents for toxicity with a model that has not seen every fifth document's label."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    model = train(docs, _table(spark, folder, "labels").where(~held_out))
    return score(docs, model).select(
        "doc_id", held_out.alias("held_out"), F.col("toxicity").alias("score"), (F.col("toxicity") >= 0.5).cast("int").alias("predicted"))


def nearest_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, by inner product."""
    vectors = _table(spark, folder, "embeddings")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"), k=20)


def encoded_documents(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Encode all documents, decode them again, and digest both.

    ``tokenizer`` is a tokenizer file; by default word_bpe_49k.json in the folder
    that the environment variable TOKENIZER_DIR names.
    """
    tokenizer = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(_table(spark, folder, "documents").select("doc_id", "text"), tokenizer)
    ids = F.col("ids").cast("array<string>")
    digests = encoded.select("doc_id", F.size("ids").cast("long").alias("n_tokens"), F.sha2(F.array_join(ids, " "), 256).alias("ids_sha256"), "ids")
    return decode_ids(digests, tokenizer).select("doc_id", "n_tokens", "ids_sha256", F.sha2("decoded", 256).alias("decoded_sha256"))


def filed_tokens(spark: SparkSession, folder: str, tokenizer: str | None = None) -> DataFrame:
    """Write the token ids of all documents to files, and list from these where each document stands.

    ``tokenizer`` is a tokenizer file; by default byte_bpe_50k.json in the folder
    that the environment variable TOKENIZER_DIR names. Id 2 ends each document.
    """
    path = new_work_dir(spark, "tokens")
    write_token_files(_table(spark, folder, "documents"), path, tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), end_id=2)
    return token_index(spark, path)


def compressed_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Codes of 16 parts for all embeddings, their errors, and a digest of the codebooks."""
    encoded, books = compress_vectors(_table(spark, folder, "embeddings"))
    digest = sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    return encoded.select("vec_id", "code", "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
