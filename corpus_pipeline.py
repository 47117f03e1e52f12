"""From crawled documents to token ids, as a chain of stages.

Each stage takes ``(spark, docs, folder)`` and returns the documents it keeps,
with the columns of ``documents``; the last one returns token ids.  Stages are
written as Parquet and read again, so each one works on all that the one
before kept, and a lost executor costs no more than its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm import contamination, lines, pieces, quality, simhash
from kirana.session import run_folder


def keep_good_quality(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    model = quality.fit(docs, spark.read.parquet(f"{folder}/labels.parquet"))
    return quality.keep_good(docs, model)


def drop_boilerplate_lines(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Cut lines out of the texts whose template recurs across documents."""
    cleaned = lines.without_boilerplate(docs)
    return cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)) if "n_chars" in docs.columns else cleaned


def keep_one_near_duplicate(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one row of each near-duplicate class: the one with the smallest id, then text hash.

    Rows are told apart by id and text, so different texts under one id, or
    without an id, are each judged by their own class.
    """
    row = F.struct(F.col("doc_id").isNull().alias("unnamed"), F.col("doc_id").alias("id"), F.xxhash64("text").alias("hash"))
    classes = simhash.near_duplicates(docs.select(row.alias("doc_id"), "text"), shingle=4, distance=4)
    kept = classes.where("doc_id = component_id").select(F.col("doc_id").alias("kept_row"))
    return docs.join(kept, row == F.col("kept_row"), "left_semi").dropDuplicates(["doc_id", "text"]).select(docs.columns)


def drop_benchmark_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that hold a copy of a benchmark item."""
    return contamination.without_contamination(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Token ids of every document that is left."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return pieces.tokenized(docs, pieces.load_pieces(model))


STAGES = [
    ("quality classifier", keep_good_quality),
    ("line dedup", drop_boilerplate_lines),
    ("SimHash near-dedup", keep_one_near_duplicate),
    ("benchmark decontamination", drop_benchmark_copies),
    ("SentencePiece encoding", encode),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table of ``folder``."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    out = run_folder(spark, "corpus")
    for i, (_, stage) in enumerate(STAGES):
        path = f"{out}/{i}"
        stage(spark, docs, folder).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
