"""Labelled rows for the document classifiers: the held-out fold and the training sample."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def is_held_out(doc_id: Column) -> Column:
    """True for the third of the documents whose labels are never learned from.

    The fold depends on the id alone, so it stays the same as a corpus grows.
    A null id is not held out.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % 3 == 1, F.lit(False))


def training_rows(documents: DataFrame, labels: DataFrame, label: str, sample: int) -> DataFrame:
    """(text, label) of at most ``sample`` labelled documents outside the held-out fold.

    The sample is the labelled ids with the lowest hashes: the same ids
    whatever the partitioning.  It is bounded, so it is broadcast to the
    documents.
    """
    chosen = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isin(0, 1) & ~is_held_out(F.col("doc_id")))
        .select("doc_id", F.col(label).cast("int").alias("label"))
        .orderBy(F.xxhash64("doc_id"), "label")
        .limit(sample)
        .dropDuplicates(["doc_id"])
    )
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "label")
