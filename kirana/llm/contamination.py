"""Benchmark items that leaked into training documents, edited copies included.

Three words in a row that a document and a test item share seed a comparison:
the two are aligned around them, word by word, by Smith and Waterman's local
alignment.  Its score, against that of the item with itself, tells copies with
changed, missing or added words from chance.

Every word triple of an item is a seed, so a copy is compared wherever three
words in a row survived.  Most seeds meet by chance: an alignment cannot score
more than the item's words that stand in the passage at all, and passages with
too few of them are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.words import letter_table, run_hashes, text_chunks, word_spans

SEED_WORDS = 3
MATCH, MISS, GAP = 2, -1, 1
BLOCK_ITEMS = 20_000
PAIRS = 1 << 20
WORDS = letter_table()
WORDS[ord("0") : ord("9") + 1] = np.arange(ord("0"), ord("9") + 1)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, start, end, hash) of words of letters and digits, in lower case."""
    folded = WORDS[data]
    row, start, end = word_spans(folded > 0, offsets)
    return row, start, end, run_hashes(folded, start, end)


def _seeds(row: np.ndarray, word: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(position, hash) of each run of SEED_WORDS words inside a row."""
    at = np.flatnonzero(row[SEED_WORDS - 1 :] == row[: len(row) - SEED_WORDS + 1]) if len(row) >= SEED_WORDS else np.zeros(0, np.int64)
    return at, run_hashes(word, at, at + SEED_WORDS)


def _find(sorted_keys: np.ndarray, sieve: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which of ``keys`` are in ``sorted_keys``, and where the first equal one is."""
    maybe = np.flatnonzero(sieve[(keys >> np.uint64(44)).astype(np.int64)])
    at = np.searchsorted(sorted_keys, keys[maybe])
    hit = sorted_keys[np.minimum(at, len(sorted_keys) - 1)] == keys[maybe]
    return maybe[hit], at[hit]


def _sieve(keys: np.ndarray) -> np.ndarray:
    out = np.zeros(1 << 20, bool)
    out[(keys >> np.uint64(44)).astype(np.int64)] = True
    return out


@dataclass(frozen=True)
class TestItems:
    """A block of items: their words, and their seeds sorted by hash."""

    ids: pa.Array
    words: np.ndarray
    bounds: np.ndarray
    seed: np.ndarray
    seed_item: np.ndarray
    seed_at: np.ndarray


def _read_items(items: DataFrame) -> TestItems:
    table = items.select("item_id", "text").toArrow().combine_chunks()
    words, sizes = [np.zeros(0, np.uint64)], [np.zeros(1, np.int64)]
    for _, data, offsets in text_chunks(table["text"]):
        row, _, _, word = _words(data, offsets)
        words.append(word)
        sizes.append(np.bincount(row, minlength=len(offsets) - 1))
    word, bounds = np.concatenate(words), np.cumsum(np.concatenate(sizes))
    item = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    at, seed = _seeds(item, word)
    order = np.argsort(seed, kind="stable")
    return TestItems(table["item_id"].combine_chunks(), word, bounds, seed[order], item[at][order], (at - bounds[item[at]])[order])


def _align(item: np.ndarray, passage: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best local alignment of each row of ``item`` with the same row of ``passage``.

    Returns score, first word and last word in the passage.  A cell holds its
    score above 32 bits and where its alignment began below them, so a maximum
    carries both.  0 pads both sides and matches nothing.
    """
    unit = np.int64(1) << 32
    step = np.arange(passage.shape[1], dtype=np.int64)
    fresh = np.broadcast_to(step, passage.shape)
    above = np.broadcast_to(step, passage.shape)
    best, end = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
    for word in item.T:
        equal = (passage == word[:, None]) & (word[:, None] != 0)
        diagonal = fresh.copy()
        diagonal[:, 1:] = np.maximum(above[:, :-1], fresh[:, 1:] * (above[:, :-1] < unit))
        cell = np.maximum(diagonal + np.where(equal, MATCH, MISS) * unit, above - GAP * unit)
        cell = np.maximum(cell, fresh)
        # A gap in the item costs GAP for each skipped word of the passage: a running maximum.
        above = np.maximum.accumulate(cell + step * GAP * unit, axis=1) - step * GAP * unit
        at = above.argmax(1)
        value = above[np.arange(len(item)), at]
        better = value >> 32 > best >> 32
        best[better], end[better] = value[better], at[better]
    return best >> 32, best & (unit - 1), end


def _common_words(item: np.ndarray, passage: np.ndarray) -> np.ndarray:
    """How many words of each row of ``item`` stand anywhere in the same row of ``passage``."""
    out = np.zeros(len(item), np.int64)
    for word in item.T:
        out += ((passage == word[:, None]) & (word[:, None] != 0)).any(1)
    return out


def _matches(items: TestItems, sieve: np.ndarray, data: np.ndarray, offsets: np.ndarray, similarity: float) -> tuple[np.ndarray, ...]:
    """(row, item, similarity, first byte, end byte) of the best alignment of each row and item."""
    row, start, end, word = _words(data, offsets)
    seen, seed = _seeds(row, word)
    hit, first = _find(items.seed, sieve, seed)
    several = np.searchsorted(items.seed, seed[hit], "right") - first
    bounds = np.searchsorted(row, np.arange(len(offsets) + 1))
    found = []
    # Many items can share a seed: about PAIRS places and items are compared at a time.
    for part in np.split(np.arange(len(hit)), np.flatnonzero(np.diff(np.cumsum(several) // PAIRS)) + 1):
        n = several[part]
        at = np.repeat(seen[hit[part]], n)
        known = np.repeat(first[part] - np.cumsum(n) + n, n) + np.arange(n.sum())
        item = items.seed_item[known]
        size = np.diff(items.bounds)[item]
        # Seeds on nearly one diagonal lead to the same alignment.
        shift = at - items.seed_at[known]
        _, one = np.unique(np.stack([item, row[at], shift // np.maximum(size // 4, 1)], 1), axis=0, return_index=True)
        for group in np.array_split(one, len(one) // 256 + 1):
            if not len(group):
                continue
            m, r = size[group], row[at[group]]
            low = np.maximum(shift[group] - m // 2, bounds[r])
            high = np.minimum(shift[group] + m + m // 2, bounds[r + 1])
            across, down = np.arange(m.max()), np.arange((high - low).max())
            a = np.where(across < m[:, None], items.words[np.minimum(items.bounds[item[group]][:, None] + across, len(items.words) - 1)], 0)
            b = np.where(down < (high - low)[:, None], word[np.minimum(low[:, None] + down, len(word) - 1)], 0)
            near = _common_words(a, b) >= similarity * m
            if not near.any():
                continue
            m, r, low, high = m[near], r[near], low[near], high[near]
            score, begin, last = _align(a[near], b[near])
            found.append(np.stack([r, item[group[near]], score / (MATCH * m), start[low + begin], end[low + np.minimum(last, high - low - 1)]], 1))
    table = np.concatenate(found) if found else np.zeros((0, 5))
    table = table[table[:, 2] >= similarity]
    table = table[np.lexsort([-table[:, 2], table[:, 1], table[:, 0]])]
    table = table[np.unique(table[:, :2], axis=0, return_index=True)[1]]
    return *table[:, :2].astype(np.int64).T, table[:, 2], *table[:, 3:].astype(np.int64).T


def test_item_blocks(benchmark: DataFrame) -> list[TestItems]:
    """All items with their seeds, in blocks of about BLOCK_ITEMS, so that each fits in a task.

    Items of fewer than three words have no seed and are never found; null
    texts count as empty.
    """
    blocks = max(1, -(-benchmark.count() // BLOCK_ITEMS))
    read = [_read_items(benchmark.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == k)) for k in range(blocks)]
    return [items for items in read if len(items.seed)]


def find_contamination(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.5) -> DataFrame:
    """Documents that hold a copy of a test item: one row for each such pair of document row and item.

    ``similarity`` is the alignment's share of the score of an exact copy;
    ``start`` and ``end`` are the passage's bounds in code points.  Clean
    documents have no row.
    """
    doc, item = (t.schema[c].dataType.simpleString() for t, c in ((documents, "doc_id"), (benchmark, "item_id")))
    schema = f"doc_id {doc}, item_id {item}, similarity double, start long, end long"

    def search(items: TestItems) -> DataFrame:
        sieve = _sieve(items.seed)

        def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for first, data, offsets in text_chunks(batch.column("text")):
                    row, found, score, start, end = _matches(items, sieve, data, offsets, similarity)
                    places = [[int(((data[offsets[r] : x] & 0xC0) != 0x80).sum()) for r, x in zip(row, ends)] for ends in (start, end)]
                    yield pa.RecordBatch.from_arrays(
                        [batch.column("doc_id").take(pa.array(row + first)), items.ids.take(pa.array(found)), pa.array(score), *[pa.array(p, pa.int64()) for p in places]],
                        ["doc_id", "item_id", "similarity", "start", "end"],
                    )

        return documents.select("doc_id", "text").mapInArrow(run, schema)

    found = [search(items) for items in test_item_blocks(benchmark)]
    return reduce(DataFrame.unionByName, found) if found else documents.sparkSession.createDataFrame([], schema)


def without_contamination(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.5) -> DataFrame:
    """The rows of ``documents`` that hold no copy of a test item, with all their columns."""
    for items in test_item_blocks(benchmark):
        documents = documents.mapInArrow(_clean_rows(items, similarity), documents.schema)
    return documents


def _clean_rows(items: TestItems, similarity: float):
    sieve = _sieve(items.seed)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            for first, data, offsets in text_chunks(batch.column("text")):
                clean[first + _matches(items, sieve, data, offsets, similarity)[0]] = False
            yield batch.filter(pa.array(clean))

    return run


def contaminated_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in the documents table."""
    return find_contamination(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
