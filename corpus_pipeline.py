"""Turns stored documents into packed training sequences, stage by stage.

Every stage takes (spark, documents, folder of tables) and returns a table; all but
the last return the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pairtrend.llm import mixing, packing, repeated_lines, shingle_join, storage, tokens, toxicity


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leaves out documents that a model trained on the labelled ones finds toxic."""
    model = toxicity.train(docs, storage.read_table(spark, sf_dir, "labels"))
    return toxicity.scored(docs, model, "_toxicity").where("_toxicity < 0.3").select(docs.columns)


def drop_common_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Takes lines that many documents share out of all but one of them."""
    return repeated_lines.without_common_lines(docs).select(docs.columns)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the first document of each group of near copies."""
    first = storage.stored(shingle_join.linked_documents(docs).where("doc_id = component_id")
                           .select("doc_id").distinct(), "first-documents")
    return docs.join(storage.broadcast_up_to(first), "doc_id", "left_semi").select(docs.columns)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeats, cuts or leaves out documents so that sources meet their shares."""
    return mixing.mixed_documents(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in sequences of 2048 tokens."""
    return packing.packed(docs, tokens.tokenizer_file("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_common_lines),
    ("n-gram join", drop_near_copies),
    ("source mix", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the stored documents, each one's table written for the next."""
    docs = storage.read_table(spark, sf_dir, "documents")
    for name, stage in STAGES[:-1]:
        docs = storage.stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return STAGES[-1][1](spark, docs, sf_dir)
