"""The corpus pipeline, stage by stage."""

from __future__ import annotations

import os
import sys

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.dirname(os.path.abspath(__file__)))))

import corpus_pipeline


def test_stages_keep_the_columns_and_make_progress(spark, data_root, documents, odd_docs, no_docs, scratch):
    folder = f"{data_root}/sf0.01"
    for n, start in enumerate((documents, odd_docs.select(documents.columns), no_docs.select(documents.columns))):
        docs, counts = start, [start.count()]
        for name, stage in corpus_pipeline.STAGES:
            out = stage(spark, docs, folder)
            if name != "byte_bpe":
                assert out.columns == documents.columns
            out.write.parquet(f"{scratch}/{n}/{name}")
            docs = spark.read.parquet(f"{scratch}/{n}/{name}")
            counts.append(docs.count())
        assert counts[1] <= counts[0] and counts[2] == counts[1] and counts[3] <= counts[2] and counts[5] == counts[4]
        if n == 0:
            assert counts[1] > 0.8 * counts[0] and counts[3] < counts[2] and docs.where("size(ids) = 0").count() == 0
