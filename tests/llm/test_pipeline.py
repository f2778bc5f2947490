"""All stages in a row over small made-up tables."""

from __future__ import annotations

import os

import numpy as np

import corpus_pipeline
from pairtrend.llm import storage
from tests.llm.samples import frame, rows


def test_stages_hand_their_documents_on(spark, scratch_dir):
    data = [row[:5] for row in rows()]
    documents = frame(spark).select("doc_id", "text", "lang", "source", "n_chars")
    documents.write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    spark.createDataFrame([(doc_id, 1, int(i % 4 == 0)) for i, (doc_id, *_) in enumerate(data)],
                          "doc_id long, quality int, toxic int").write.parquet(os.path.join(scratch_dir, "labels.parquet"))
    docs = storage.read_table(spark, scratch_dir, "documents")
    before = {row.doc_id for row in docs.collect()}
    for _, stage in corpus_pipeline.STAGES[:-1]:
        found = storage.stored(stage(spark, docs, scratch_dir), "stage")
        assert found.schema.names == docs.schema.names
        docs = found
        kept = {row.doc_id for row in docs.collect()}
        assert kept <= before
        before = kept
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, scratch_dir).collect()
    assert {row.doc_id for row in packed} == before
    assert all(len(np.frombuffer(row.ids, "<u4")) == row.length for row in packed)
    assert corpus_pipeline.run(spark, scratch_dir).count() == len(packed)
