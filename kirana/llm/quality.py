"""Document quality from random-indexing word vectors and a small neural network.

Random indexing gives every token a fixed sparse vector of -1, 0 and 1 and
sums, over a training sample, the vectors of the tokens around each word.
Words used alike end up with like vectors, without a matrix factorisation.

A text is a sequence of pairs: the word in lower case and its shape (runs of
capitals, small letters, digits and each punctuation mark, and whether the
word repeats the one before).  A document's vector is the mean of its words'
and shapes' vectors, and a network with one hidden layer turns it into the
probability of good quality.  A temperature, fitted on documents that the
network did not train on, makes that probability honest.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.labelled import is_held_out, training_rows
from kirana.llm.words import SPACES, folded_table, run_hashes, text_chunks, word_spans

BUCKET_BITS = 15
BUCKETS = 1 << BUCKET_BITS
WIDTH = 24
WINDOW = 1


def _shape_table() -> np.ndarray:
    table = np.arange(1, 257, dtype=np.uint16)
    for group in (range(ord("a"), ord("z") + 1), range(ord("A"), ord("Z") + 1), range(ord("0"), ord("9") + 1)):
        table[list(group)] = group[0]
    table[128:] = ord("a")
    table[list(SPACES)] = 0
    return table


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, word bucket, shape bucket) of each word."""
    folded = folded_table(SPACES)[data]
    row, start, end = word_spans(folded > 0, offsets)
    word = run_hashes(folded, start, end)
    shape = _shape_table()[data]
    kept = np.ones(len(shape), bool)
    kept[1:] = shape[1:] != shape[:-1]
    kept[start] = True
    place = np.concatenate([[0], np.cumsum(kept)])
    shapes = run_hashes(shape[kept], place[start], place[end])
    again = np.zeros(len(word), np.uint64)
    again[1:] = (word[1:] == word[:-1]) & (row[1:] == row[:-1])
    top = np.uint64(64 - BUCKET_BITS)
    return row, (word >> top).astype(np.int32), ((shapes >> top) ^ again).astype(np.int32)


@dataclass(frozen=True)
class QualityNetwork:
    """Word vectors, input scaling, two layers and a temperature."""

    words: np.ndarray
    shapes: np.ndarray
    centre: np.ndarray
    scale: np.ndarray
    layers: tuple[np.ndarray, ...]
    temperature: float

    def pooled(self, row: np.ndarray, word: np.ndarray, shape: np.ndarray, n: int) -> np.ndarray:
        """One vector a row: mean word vector, mean shape vector, log of the length."""
        out = np.zeros((n, 2 * WIDTH + 1), np.float32)
        if len(row):
            first = np.flatnonzero(np.concatenate([[True], row[1:] != row[:-1]]))
            count = np.diff(np.append(first, len(row)))[:, None]
            out[row[first], :WIDTH] = np.add.reduceat(self.words[word], first) / count
            out[row[first], WIDTH : 2 * WIDTH] = np.add.reduceat(self.shapes[shape], first) / count
            out[row[first], -1] = np.log1p(count[:, 0])
        return out

    def scores(self, pooled: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-_logits(self.layers, (pooled - self.centre) / self.scale)[0] / self.temperature))


def _logits(layers: tuple[np.ndarray, ...], x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    inner, bias, outer, last = layers
    hidden = np.tanh(x @ inner + bias)
    return np.clip(hidden @ outer + last, -40, 40), hidden


def word_vectors(row: np.ndarray, word: np.ndarray, shape: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Unit context vectors of the word and the shape buckets of a sample."""
    rng = np.random.default_rng(11)
    index = rng.choice(np.array([-1, 0, 1], np.float32), (2, BUCKETS, WIDTH), p=[0.1, 0.8, 0.1])
    out = []
    for own in (word, shape):
        context = np.zeros((BUCKETS, WIDTH))
        for step in range(1, WINDOW + 1):
            for near, far in ((slice(step, None), slice(None, -step)), (slice(None, -step), slice(step, None))):
                same = row[near] == row[far]
                at, beside = own[near][same], (word[far][same], shape[far][same])
                for d in range(WIDTH):
                    context[:, d] += np.bincount(at, index[0, beside[0], d] + index[1, beside[1], d], BUCKETS)
        # A bucket's own index vector tells rare shapes apart whatever their context.
        context += index[0 if own is word else 1] * (1 + np.bincount(own, minlength=BUCKETS)[:, None])
        out.append((context / np.maximum(np.linalg.norm(context, axis=1, keepdims=True), 1e-9)).astype(np.float32))
    return out[0], out[1]


def fit(documents: DataFrame, labels: DataFrame, label: str = "quality", sample: int = 4_000, hidden: int = 16, steps: int = 400) -> QualityNetwork:
    """Fit on at most ``sample`` labelled documents, a fifth of them for the temperature.

    With labels of one class only, every text scores near that class; without
    any label, 1, so that nothing is rejected.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                n = len(offsets) - 1
                row, word, shape = tokens(data, offsets)
                cuts = np.searchsorted(row, np.arange(n + 1))
                packed = np.stack([word, shape], 1).astype(np.uint16)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("label").slice(first, n), pa.array([packed[a:b].tobytes() for a, b in zip(cuts, cuts[1:])], pa.binary())], ["label", "tokens"]
                )

    table = training_rows(documents, labels, label, sample).mapInArrow(featurise, "label int, tokens binary").toArrow()
    y = np.asarray(table["label"], np.float32)
    packed = table["tokens"].to_pylist()
    row = np.repeat(np.arange(len(y)), [len(p) // 4 for p in packed])
    pairs = np.frombuffer(b"".join(packed), np.uint16).reshape(-1, 2).astype(np.int32)
    words, shapes = word_vectors(row, pairs[:, 0], pairs[:, 1])
    plain = QualityNetwork(words, shapes, np.zeros(1), np.ones(1), (), 1.0)
    x = plain.pooled(row, pairs[:, 0], pairs[:, 1], len(y))
    if y.sum() in (0, len(y)):
        sure = np.float32(-10 if len(y) and not y.any() else 10)
        layers = (np.zeros((x.shape[1], hidden), np.float32), np.zeros(hidden, np.float32), np.zeros(hidden, np.float32), sure)
        return QualityNetwork(words, shapes, np.zeros(1, np.float32), np.ones(1, np.float32), layers, 1.0)
    centre, scale = x.mean(0), x.std(0) + 1e-3
    x = (x - centre) / scale
    held = np.arange(len(y)) % 5 == 4
    layers = _train(x[~held], y[~held], hidden, steps)
    temperature = _temperature(_logits(layers, x[held])[0], y[held])
    return QualityNetwork(words, shapes, centre, scale, layers, temperature)


def _train(x: np.ndarray, y: np.ndarray, hidden: int, steps: int) -> tuple[np.ndarray, ...]:
    """Minimise the logistic loss with Adam over all rows at once."""
    rng = np.random.default_rng(3)
    theta = [rng.normal(0, x.shape[1] ** -0.5, (x.shape[1], hidden)).astype(np.float32), np.zeros(hidden, np.float32), rng.normal(0, hidden**-0.5, hidden).astype(np.float32), np.zeros((), np.float32)]
    first, second = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
    for step in range(1, steps + 1):
        logit, h = _logits(tuple(theta), x)
        error = (1 / (1 + np.exp(-logit)) - y) / len(y)
        back = error[:, None] * theta[2] * (1 - h**2)
        for i, g in enumerate([x.T @ back, back.sum(0), h.T @ error, error.sum()]):
            g = g + 1e-4 * theta[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            theta[i] = theta[i] - 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return tuple(theta)


def _temperature(logit: np.ndarray, y: np.ndarray) -> float:
    """The temperature with the least log loss on rows the network has not seen."""
    grid = np.geomspace(0.25, 8, 60)
    loss = [np.logaddexp(0, np.where(y == 1, -logit, logit) / t).sum() for t in grid]
    return float(grid[int(np.argmin(loss))]) if len(y) else 1.0


def _batch_scores(model: QualityNetwork, text: pa.Array) -> np.ndarray:
    out = [model.scores(model.pooled(*tokens(data, offsets), len(offsets) - 1)) for _, data, offsets in text_chunks(text)]
    return np.concatenate(out or [np.zeros(0)]).astype(np.float64)


def score(documents: DataFrame, model: QualityNetwork) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is better) of every whole text, repeated rows included.

    A null text scores as an empty one.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(_batch_scores(model, batch.column("text")))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def keep_good(documents: DataFrame, model: QualityNetwork, threshold: float = 0.5) -> DataFrame:
    """The rows whose text scores ``threshold`` or more, with all their columns."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_batch_scores(model, batch.column("text")) >= threshold))

    return documents.mapInArrow(run, documents.schema)


def quality_scores(spark: SparkSession, folder: str, threshold: float = 0.5) -> DataFrame:
    """Quality of every document, from labels outside the held-out fold.

    ``predicted`` is 1 (good) from ``threshold`` on.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(documents, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
