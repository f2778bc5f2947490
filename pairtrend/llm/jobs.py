"""Corpus jobs over a folder of stored tables, each as (spark, folder) -> rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from pairtrend.llm import (exact_copies, filter_audit, mixing, packing, personal_data, quality, repeated_lines,
                           repeated_passages, shingle_join, storage, token_files, tokens, toxicity, vector_copies,
                           whitening)

TOKENIZER = "word_bpe_49k.json"


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix of all sources takes of every document."""
    return mixing.mix(storage.read_table(spark, folder, "documents"))


def equal_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that differ in white space only, and which one stays."""
    return exact_copies.exact_copies(storage.read_table(spark, folder, "documents"))


def common_line_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Lines dropped from each document because many documents share them."""
    documents = storage.id_and_text(storage.read_table(spark, folder, "documents"))
    return repeated_lines.without_common_lines(documents).select(
        "doc_id", "n_lines", "n_dropped", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of 2048 tokens."""
    parts = packing.pieces(storage.read_table(spark, folder, "documents"), tokens.tokenizer_file(TOKENIZER))
    return packing.pack(storage.stored(parts.drop("ids"), "pieces"))


def token_file_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Writes all documents as a file of token ids and sums up what it reads back."""
    path = storage.new_path(spark, "token-ids")
    token_files.write_token_file(storage.read_table(spark, folder, "documents"),
                                 tokens.tokenizer_file(TOKENIZER), path, end=1)
    return token_files.read_token_file(spark, path).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def linked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of near copies by the Jaccard similarity of five-word shingles."""
    return shingle_join.linked_documents(storage.read_table(spark, folder, "documents"))


def repeated_passage_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because 35 words around them stand elsewhere."""
    found = repeated_passages.without_repeated_passages(storage.read_table(spark, folder, "documents"))
    return found.select("doc_id", "n_words", "n_removed",
                        F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document by a model that a quarter of the ids never trained."""
    documents = storage.read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(documents, storage.read_table(spark, folder, "labels").where(~held_out))
    return toxicity.scored(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def vector_near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label with a cosine of at least 0.93."""
    return vector_copies.near_copies(storage.read_table(spark, folder, "embeddings"))


def personal_data_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers and places of personal data in every document."""
    found = personal_data.personal_data(storage.read_table(spark, folder, "documents"))
    strict = list(personal_data.STRICT)
    return found.select("doc_id", *[F.size(kind).cast("long").alias(f"n_{kind}") for kind in strict],
                        F.sha2(personal_data.span_text(strict).cast("binary"), 256).alias("base_sha256"),
                        personal_data.span_text([*strict, "other", "name"]).alias("spans"))


def filter_order_audit(spark: SparkSession, folder: str) -> DataFrame:
    """What each of five quality filters removes in every order, by language."""
    return filter_audit.audit(storage.stream_table(spark, folder, "documents"),
                              storage.read_table(spark, folder, "labels"),
                              buckets=1024 + storage.read_table(spark, folder, "documents").count() // 50_000)


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality of every document by a model that a fifth of the ids never trained."""
    documents = storage.read_table(spark, folder, "documents").select("doc_id", "text")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    model = quality.train(documents, storage.read_table(spark, folder, "labels").where(~held_out))
    return quality.scored(documents, model).select(
        "doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 16 leading whitened components of every embedding.

    ``deviation`` is null where it exceeds a long.
    """
    found = whitening.whitened(storage.read_table(spark, folder, "embeddings"))
    return found.withColumn("deviation", F.col("deviation").try_cast("long"))
