"""Toxicity scores from a factorization machine over hashed terms.

A linear model adds up single words; the factorization machine also learns
one weight for every pair of terms, as the product of two short vectors, so
an insult next to a group's name counts for more than either alone.

Terms are the letter runs of a text in lower case, and their first bytes, so
that inflected forms of a word share a term.  The training sample is bounded
(``sample``).  Terms that differ between the classes by chance only, alone and
in every pair, are left out of the model; the rest get a weight and a factor
vector.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.labelled import is_held_out, training_rows
from kirana.llm.words import letter_table, run_hashes, text_chunks, word_spans

TERM_BITS = 20
STEM_BYTES = 6


def hashed_terms(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, term number) of each distinct term of each row, sorted by row."""
    folded = letter_table()[data]
    row, start, end = word_spans(folded > 0, offsets)
    words = run_hashes(folded, start, end) >> np.uint64(64 - TERM_BITS)
    stems = run_hashes(folded, start, np.minimum(end, start + STEM_BYTES)) >> np.uint64(64 - TERM_BITS)
    stems ^= np.uint64(1)
    key = np.concatenate([row, row]).astype(np.int64) << TERM_BITS | np.concatenate([words, stems]).astype(np.int64)
    key = np.unique(key)
    return key >> TERM_BITS, key & ((1 << TERM_BITS) - 1)


@dataclass(frozen=True)
class FactorizationMachine:
    """Fitted weights; ``terms`` are the sorted term numbers that have any."""

    bias: float
    terms: np.ndarray
    weights: np.ndarray
    factors: np.ndarray

    def scores(self, row: np.ndarray, term: np.ndarray, n: int) -> np.ndarray:
        """Probability of each of ``n`` rows, given their (row, term) pairs."""
        logit = np.full(n, self.bias)
        if len(self.terms):
            at = np.minimum(np.searchsorted(self.terms, term), len(self.terms) - 1)
            known = self.terms[at] == term
            row, at = row[known], at[known]
            logit += np.bincount(row, self.weights[at], n)
            for f in self.factors.T:
                logit += 0.5 * (np.bincount(row, f[at], n) ** 2 - np.bincount(row, f[at] ** 2, n))
        return 1 / (1 + np.exp(-np.clip(logit, -40, 40)))


def _errors_apart(on: np.ndarray, off: np.ndarray, n1: int, n0: int) -> np.ndarray:
    """By how many standard errors shares of ``on`` in n1 and ``off`` in n0 documents differ."""
    share = (on + off + 1) / (n1 + n0 + 2)
    apart = np.abs(on / n1 - off / n0) / np.sqrt(share * (1 - share) * (1 / n1 + 1 / n0))
    return np.where(on + off < 4, 0, apart)


def _separating_terms(row: np.ndarray, term: np.ndarray, label: np.ndarray, most: int) -> np.ndarray:
    """Terms whose share of documents differs between the classes by five standard errors."""
    size, positive = 1 << TERM_BITS, label[row] == 1
    apart = _errors_apart(np.bincount(term[positive], minlength=size), np.bincount(term[~positive], minlength=size), label.sum(), (1 - label).sum())
    best = np.argsort(-apart, kind="stable")[:most]
    return np.sort(best[apart[best] >= 5])


def _paired_terms(row: np.ndarray, term: np.ndarray, label: np.ndarray, alone: np.ndarray, most: int) -> np.ndarray:
    """Terms that tell the classes apart only together with another such term.

    Looks at all pairs of terms that stand in a fiftieth of either class and are
    not in ``alone``.  There are millions of pairs, so they must differ by seven
    standard errors.
    """
    size, positive = 1 << TERM_BITS, label[row] == 1
    common = np.bincount(term[positive], minlength=size) >= max(4, label.sum() / 50)
    common |= np.bincount(term[~positive], minlength=size) >= max(4, (1 - label).sum() / 50)
    common[alone] = False
    terms = np.flatnonzero(common)
    # With the positive documents first, both classes are slices of one table.
    place = np.argsort(np.argsort(-label, kind="stable"), kind="stable").astype(np.int32)
    x = _indicators(place[row], term, len(label), terms)
    on, off = x[: label.sum()], x[label.sum() :]
    apart = np.zeros(len(terms))
    for part in np.array_split(np.arange(len(terms)), len(terms) // 256 + 1):
        pairs = _errors_apart(on[:, part].T @ on, off[:, part].T @ off, len(on), len(off))
        pairs[np.arange(len(part)), part] = 0
        apart[part] = pairs.max(1, initial=0)
    best = np.argsort(-apart, kind="stable")[:most]
    return terms[best[apart[best] >= 7]]


def _indicators(row: np.ndarray, term: np.ndarray, n: int, terms: np.ndarray) -> np.ndarray:
    """A row for each of ``n`` documents and a column for each of the sorted ``terms``: 1 where it stands."""
    place = np.full(1 << TERM_BITS, -1, np.int32)
    place[terms] = np.arange(len(terms))
    known = place[term] >= 0
    x = np.zeros((n, len(terms)), np.float32)
    x[row[known], place[term[known]]] = 1
    return x


def fit(documents: DataFrame, labels: DataFrame, label: str = "toxic", sample: int = 12_000, rank: int = 4, most_terms: int = 1024, steps: int = 250) -> FactorizationMachine:
    """Fit on at most ``sample`` labelled documents, with at most ``most_terms`` terms
    that count alone and as many that count in pairs.

    Without a label of either class the model gives every text the same score:
    the share of positives seen, or 0 without any label.
    """

    def featurise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, data, offsets in text_chunks(batch.column("text")):
                n = len(offsets) - 1
                row, term = hashed_terms(data, offsets)
                cuts = np.searchsorted(row, np.arange(n + 1))
                term = term.astype(np.int32)
                packed = [term[a:b].tobytes() for a, b in zip(cuts, cuts[1:])]
                yield pa.RecordBatch.from_arrays([batch.column("label").slice(first, n), pa.array(packed, pa.binary())], ["label", "terms"])

    table = training_rows(documents, labels, label, sample).mapInArrow(featurise, "label int, terms binary").toArrow()
    y = np.asarray(table["label"], np.int64)
    if y.sum() in (0, len(y)):
        rate = float(np.clip(y.mean(), 1e-6, 1 - 1e-6)) if len(y) else 1e-6
        return FactorizationMachine(float(np.log(rate / (1 - rate))), np.zeros(0, np.int64), np.zeros(0), np.zeros((0, rank)))
    packed = table["terms"].to_pylist()
    row = np.repeat(np.arange(len(y), dtype=np.int32), [len(p) // 4 for p in packed])
    term = np.frombuffer(b"".join(packed), np.int32)
    alone = _separating_terms(row, term, y, most_terms)
    terms = np.sort(np.concatenate([alone, _paired_terms(row, term, y, alone, most_terms)]))
    return _descend(_indicators(row, term, len(y), terms), y.astype(np.float32), terms, rank, steps)


def _descend(x: np.ndarray, y: np.ndarray, terms: np.ndarray, rank: int, steps: int) -> FactorizationMachine:
    """Minimise the logistic loss, both classes weighing the same, with Adam over the whole sample."""
    rng = np.random.default_rng(7)
    k = x.shape[1]
    weight = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum()).astype(np.float32)
    theta = [np.zeros(1, np.float32), np.zeros(k, np.float32), rng.normal(0, 0.05, (k, rank)).astype(np.float32)]
    decay = (0, 3e-4, 3e-3)
    first, second = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
    for step in range(1, steps + 1):
        bias, w, v = theta
        sums = x @ v
        logit = bias + x @ w + 0.5 * ((sums**2).sum(1) - x @ (v**2).sum(1))
        error = (1 / (1 + np.exp(-np.clip(logit, -40, 40))) - y) * weight
        back = error @ x
        grads = [error.sum(keepdims=True), back, x.T @ (error[:, None] * sums) - v * back[:, None]]
        for i, g in enumerate(grads):
            g = g + decay[i] * theta[i]
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            theta[i] = theta[i] - 0.05 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)
    return FactorizationMachine(float(theta[0][0]), terms, theta[1].astype(np.float64), theta[2].astype(np.float64))


def score(documents: DataFrame, model: FactorizationMachine) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1) of every whole text, repeated rows included.

    A null text scores as an empty one: by the bias alone.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = [model.scores(*hashed_terms(data, offsets), len(offsets) - 1) for _, data, offsets in text_chunks(batch.column("text"))]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(np.concatenate(out or [np.zeros(0)]))], ["doc_id", "score"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, score double")


def toxicity_scores(spark: SparkSession, folder: str, threshold: float = 0.7) -> DataFrame:
    """Toxicity of every document, from labels outside the held-out fold.

    ``predicted`` is 1 from ``threshold`` on.
    """
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    model = fit(documents, spark.read.parquet(f"{folder}/labels.parquet"))
    return score(documents, model).select(
        "doc_id",
        is_held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )
