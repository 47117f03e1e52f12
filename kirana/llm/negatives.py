"""Hard negatives for contrastive training, found with Fagin's threshold algorithm.

An anchor's positives are its closest rows of the same label; its hard
negatives are rows of other labels that score a little lower than a positive.
Both searches read the candidates from one sorted list per vector component,
from the end that the sign of the anchor's component favours.  Each row met is
scored in full.  The sum of the anchor's products with the values last read
bounds the score of every row not met yet, so a search ends once that bound is
strictly below the last score each of its windows needs.

Candidates stand in blocks and anchors in packs of bounded size.  Spark joins
every block with every pack, and only a block's best rows per anchor leave the
task, so no task holds more than one block and one pack at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.session import ensure_checkpoint_dir

BLOCK_ROWS = 4096
PACK_ROWS = 512
FIRST_DEPTH = 1 / 32
LEAST, MOST = -(1 << 63), (1 << 63) - 1


def integer_rows(embeddings: DataFrame, scale: int = 256) -> DataFrame:
    """``id``, ``label`` and ``vector``: every component times ``scale``, rounded down.

    Rows with a null id, label or vector, or with a null or non-finite
    component, take no part.  Of rows that share an id, the one with the least
    label, then vector, stands for all.
    """
    whole = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    vector = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale))
    rows = embeddings.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(whole, F.lit(False)))
    one = rows.groupBy(F.col("vec_id").alias("id")).agg(F.min(F.struct("label", vector.alias("vector"))).alias("row"))
    return one.select("id", "row.label", "row.vector")


class Block:
    """Candidate rows with a sorted list for each vector component."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        by_id = np.argsort(ids)
        self.ids, self.labels, self.vectors = ids[by_id], labels[by_id], vectors[by_id]
        rising = np.argsort(self.vectors, axis=0, kind="stable").T
        self.lists = np.stack([rising, rising[:, ::-1]])
        values = np.take_along_axis(self.vectors.T, rising, 1)
        self.values = np.stack([values, values[:, ::-1]])

    def best(self, anchor: np.ndarray, allowed: np.ndarray, low: np.ndarray, high: np.ndarray, count: int) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield (window, rows, scores): the best ``count`` allowed rows that score from ``low`` to ``high``, ties by id."""
        size, components = self.vectors.shape
        side, each = (anchor > 0).astype(np.intp), np.arange(components)
        unread, depth = np.ones(size, bool), 0
        rows, scores = np.zeros(0, np.intp), np.zeros(0, anchor.dtype)
        while True:
            until = min(size, max(2 * depth, ceil(size * FIRST_DEPTH)))
            met = np.zeros(size, bool)
            met[self.lists[side, each, depth:until]] = True
            met &= unread
            unread &= ~met
            new = np.flatnonzero(met & allowed)
            rows, scores = np.concatenate([rows, new]), np.concatenate([scores, self.vectors[new] @ anchor])
            order = np.lexsort([rows, -scores])
            rows, scores, depth = rows[order], scores[order], until
            start = np.searchsorted(-scores, -high)
            end = np.minimum(np.searchsorted(-scores, -low, "right"), start + count)
            if depth == size or not unread.any():
                break
            bound = self.values[side, each, depth - 1] @ anchor
            needed = np.where(end - start == count, scores[np.maximum(end - 1, 0)] if len(scores) else low, low)
            if (bound < needed).all():
                break
        for window, (a, b) in enumerate(zip(start, end)):
            if a < b:
                yield window, rows[a:b], scores[a:b]


def _matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    """Integer vectors as rows; missing last components are 0."""
    length = vectors.value_lengths().to_numpy()
    out = np.zeros((len(vectors), width), np.int64)
    out[np.arange(width) < length[:, None]] = vectors.flatten().to_numpy()
    return out


def _search(count: int, same_label: bool, low: int, high: int):
    """Task function over joined blocks and packs; a window is one of the anchor's positives, or everything."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in range(batch.num_rows):
                rows, anchors = (batch.column(c)[cell].values for c in ("rows", "anchors"))
                width = max(int(np.max(x.field("vector").value_lengths())) for x in (rows, anchors))
                vectors, asked = (_matrix(x.field("vector"), width) for x in (rows, anchors))
                largest = max(1, width) * int(np.abs(vectors).max(initial=0)) * int(np.abs(asked).max(initial=0))
                # Doubles hold these sums exactly and multiply faster than integers.
                kind = np.float64 if largest < 1 << 53 else np.int64
                block = Block(rows.field("id").to_numpy(), rows.field("label").to_numpy(), vectors.astype(kind))
                found = []
                for i, (anchor, label) in enumerate(zip(anchors.field("id").to_numpy(), anchors.field("label").to_numpy())):
                    allowed = block.labels == label if same_label else block.labels != label
                    if same_label:
                        least, most = np.array([LEAST + 1]), np.array([MOST])
                        allowed &= block.ids != anchor
                    else:
                        positive = anchors.field("scores")[i].as_py()
                        least, most = np.array([-(-low * s // 100) for s in positive]), np.array([high * s // 100 for s in positive])
                    for window, at, scores in block.best(asked[i].astype(kind), allowed, least, most, count):
                        found.append((np.full(len(at), anchor), np.full(len(at), window), block.ids[at], scores.astype(np.int64)))
                if found:
                    columns = [pa.array(np.concatenate(c)) for c in zip(*found)]
                    yield pa.RecordBatch.from_arrays([columns[0], columns[1].cast(pa.int32()), *columns[2:]], ["anchor_id", "window", "id", "score"])

    return run


def _grouped(rows: DataFrame, name: str, groups: int, copies: int, other: str) -> DataFrame:
    """Rows in ``groups`` lists by the hash of their id, each list once for every one of the other side's ``copies``."""
    members = F.collect_list(F.struct(*rows.columns)).alias(name)
    lists = rows.groupBy(F.pmod(F.xxhash64("id"), F.lit(groups)).alias(f"{name}_at")).agg(members)
    return lists.withColumn(f"{other}_at", F.explode(F.sequence(F.lit(0), F.lit(copies - 1)).cast("array<long>")))


def _best_rows(rows: DataFrame, anchors: DataFrame, blocks: int, packs: int, count: int, search) -> DataFrame:
    """The ``count`` best rows of each anchor and window over all blocks."""
    tasks = min(blocks * packs, 4 * rows.sparkSession.sparkContext.defaultParallelism)
    at = ["rows_at", "anchors_at"]
    left = _grouped(rows, "rows", blocks, packs, "anchors").repartition(tasks, *at)
    right = _grouped(anchors, "anchors", packs, blocks, "rows").repartition(tasks, *at)
    found = left.join(right, at).select("rows", "anchors").mapInArrow(search, "anchor_id long, window int, id long, score long")
    best = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= count)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95) -> DataFrame:
    """For each anchor and positive, the best rows of other labels at ``low`` to ``high`` percent of the positive's score.

    ``rows`` holds ``id``, ``label`` and ``vector`` as ``integer_rows`` makes
    them; ``is_anchor`` is a condition on them.  Scores are integer inner
    products, which must fit a long; the last components of a shorter vector
    count as 0.  Ties go to the smaller id.  A positive without such rows, or
    with a negative score, gives no row, and so does an empty table.
    """
    ensure_checkpoint_dir(rows.sparkSession)
    rows = rows.checkpoint()
    anchors = rows.where(is_anchor)
    blocks, packs = max(1, ceil(rows.count() / BLOCK_ROWS)), max(1, ceil(anchors.count() / PACK_ROWS))
    closest = _best_rows(rows, anchors, blocks, packs, positives, _search(positives, True, low, high)).checkpoint()
    windows = closest.groupBy(F.col("anchor_id").alias("id")).agg(F.sort_array(F.collect_list(F.struct("rank", "score"))).score.alias("scores"))
    harder = _best_rows(rows, anchors.join(windows, "id"), blocks, packs, negatives, _search(negatives, False, low, high))
    of = closest.select("anchor_id", (F.col("rank") - 1).alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return harder.join(of, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )


def embedding_negatives(spark: SparkSession, folder: str) -> DataFrame:
    """Hard negatives of every fiftieth embedding; a seventh of the labels is shifted to the next of ten, as noise."""
    table = spark.read.parquet(f"{folder}/embeddings.parquet")
    noisy = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    rows = integer_rows(table.select("vec_id", "embedding", noisy.alias("label")))
    return hard_negatives(rows, F.col("id") % 50 == 0)
