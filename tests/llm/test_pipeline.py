"""The corpus pipeline end to end, on the smallest tables."""

from __future__ import annotations

import corpus_pipeline


def test_stages_shrink_and_keep_columns(spark, data_dir, scratch):
    folder = f"{data_dir}/sf0.001"
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    columns = docs.columns
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        before = {r.doc_id for r in docs.select("doc_id").collect()}
        stage(spark, docs, folder).write.parquet(f"{scratch}/{i}")
        docs = spark.read.parquet(f"{scratch}/{i}")
        kept = [r.doc_id for r in docs.select("doc_id").collect()]
        assert len(kept) == len(set(kept)) and set(kept) <= before and len(kept) > 0.5 * len(before)
        if i < len(corpus_pipeline.STAGES) - 1:
            assert docs.columns == columns
    assert {"doc_id", "token_ids"} <= set(docs.columns)


def test_near_dedup_keeps_texts_without_their_own_id(spark):
    texts = {c: " ".join(f"{c}{i}" for i in range(40)) for c in "abcdef"}
    rows = [(1, "a"), (2, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (None, "e"), (None, "a"), (3, "f"), (3, "f")]
    docs = spark.createDataFrame([(i, texts[c]) for i, c in rows], "doc_id long, text string")
    got = [(r.doc_id, r.text[0]) for r in corpus_pipeline.keep_one_near_duplicate(spark, docs, "").collect()]
    assert sorted(got, key=lambda r: r[1]) == [(1, "a"), (2, "b"), (2, "c"), (None, "d"), (None, "e"), (3, "f")]
