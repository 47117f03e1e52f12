"""Passages that repeat across documents, found with a sparse suffix array.

A suffix array sorts every suffix of a corpus, so that repeated text meets
its copies as neighbours.  Keeping one suffix in nine words is enough: the
kept positions are minimisers, the least hash among a few neighbouring word
groups, so copies of a passage keep the same ones wherever they stand.

Each kept suffix is sorted by its first PREFIX words and the CONTEXT words
after them, and compared with the nearest suffixes of other documents.  Equal
prefixes are then extended word by word to both sides.  Every repeated passage
of PREFIX + CONTEXT words or more begins with a kept position close enough
to find its first word, and ends with one close enough to find its last.

A prefix that very many suffixes share is sorted a second time by Spark, by the
words before it, since its suffixes don't fit into one task's memory together.

Suffixes that already meet an equal one within their Arrow batch are merged
before the shuffle, so a passage that a third of all documents share reaches
the sort a few times a batch and not once a document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.words import SPACES, mix, run_hashes, split_table, text_chunks, word_spans
from kirana.session import ensure_checkpoint_dir

PREFIX, CONTEXT = 34, 16
GROUP = 4
LONG_RUN = 50_000
WORDS = split_table(SPACES)
SCHEMA = "key long, context binary, doc_id long, at int, until int"


def kept_positions(row: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Positions of the minimisers among those with PREFIX words left in their row."""
    whole = np.flatnonzero(row[PREFIX - 1 :] == row[: len(row) - PREFIX + 1]) if len(row) >= PREFIX else np.zeros(0, np.int64)
    span = CONTEXT + 1
    if len(whole) < span:
        return whole[:0]
    rank = run_hashes(word, whole, whole + GROUP) >> np.uint64(24) << np.uint64(24) | np.arange(len(whole), dtype=np.uint64)
    least, width = rank, 1
    while width < span:
        step = min(width, span - width)
        least = np.minimum(least[:-step], least[step:])
        width += step
    inside = row[whole[: len(least)]] == row[whole[span - 1 :]]
    return whole[np.unique(least[inside] & np.uint64((1 << 24) - 1)).astype(np.int64)]


def _suffixes(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, word position in the row, key, context) of each kept suffix.

    The context holds 16 bits a word: first those after the prefix, then those
    before it, nearest first.  Zeros stand beyond a text's ends.
    """
    folded = WORDS[data]
    row, start, end = word_spans(folded > 0, offsets)
    word = run_hashes(folded, start, end)
    at = kept_positions(row, word)
    short = ((word >> np.uint64(48)) | np.uint64(1)).astype(np.uint16)
    steps = np.arange(CONTEXT)
    beside = np.concatenate([at[:, None] + PREFIX + steps, at[:, None] - 1 - steps], 1)
    near = np.clip(beside, 0, max(len(row) - 1, 0))
    context = np.where((beside == near) & (row[near] == row[at][:, None]), short[near], 0).astype(np.uint16)
    return row[at], at - np.searchsorted(row, row[at]), run_hashes(word, at, at + PREFIX), context


def _rows(key, context, doc, at, until) -> pa.RecordBatch:
    binary = pa.FixedSizeBinaryArray.from_buffers(pa.binary(4 * CONTEXT), len(context), [None, pa.py_buffer(np.ascontiguousarray(context).tobytes())]).cast(pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(key), binary, pa.array(doc), pa.array(at, pa.int32()), pa.array(until, pa.int32())], ["key", "context", "doc_id", "at", "until"])


def _local_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Suffixes of each batch; ``until`` is 0, or ends a passage already known to repeat from ``at`` on."""
    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        parts = [(ids[row + first], at, key.view(np.int64), context) for first, data, offsets in text_chunks(batch.column("text")) for row, at, key, context in [_suffixes(data, offsets)]]
        if not parts:
            continue
        doc, at, key, context = (np.concatenate(x) for x in zip(*parts))
        same = key.view(np.uint64)
        for four_words in context.view(np.uint64).T:
            same = mix(same ^ four_words)
        full = (context != 0).all(1)
        order = np.lexsort([doc, same])
        first = np.concatenate([[True], same[order][1:] != same[order][:-1]]) if len(doc) else np.zeros(0, bool)
        group = np.cumsum(first) - 1
        head = np.flatnonzero(first)
        tail = np.append(head[1:], len(doc)) - 1
        # Equal prefix and context in two documents: nothing is left to learn, and one of them stands for all.
        shared = np.zeros(len(doc), bool)
        shared[order] = (doc[order[head]] != doc[order[tail]])[group] if len(doc) else False
        shared &= full
        sent = ~shared
        sent[order[head]] = True
        yield _rows(key[sent], context[sent], doc[sent], at[sent], np.zeros(sent.sum(), np.int32))
        d, a, u = _merged(doc[shared], at[shared] - CONTEXT, at[shared] + PREFIX + CONTEXT)
        yield _rows(d, np.zeros((len(d), 2 * CONTEXT), np.uint16), d, a, u)


def _merged(doc: np.ndarray, at: np.ndarray, until: np.ndarray) -> tuple[np.ndarray, ...]:
    """Join overlapping spans of equal length within each document."""
    order = np.lexsort([at, doc])
    doc, at, until = doc[order], at[order], until[order]
    first = np.ones(len(doc), bool)
    first[1:] = (doc[1:] != doc[:-1]) | (at[1:] > until[:-1])
    head = np.flatnonzero(first)
    return doc[head], at[head], until[np.append(head[1:], len(doc)) - 1] if len(doc) else until


def _equal_words(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Length of the equal beginning of each row."""
    differs = np.concatenate([(a != b) | (a == 0), np.ones((len(a), 1), bool)], 1)
    return differs.argmax(1)


def _neighbour_spans(key: np.ndarray, doc: np.ndarray, at: np.ndarray, context: np.ndarray, shortest: int) -> tuple[np.ndarray, ...]:
    """Spans that each suffix shares with the nearest ones of other documents before and after it."""
    first = np.flatnonzero(np.concatenate([[True], (key[1:] != key[:-1]) | (doc[1:] != doc[:-1])])) if len(key) else np.zeros(1, np.int64)
    block = np.repeat(np.arange(len(first)), np.diff(np.append(first, len(key))))
    found = []
    for other, real in ((first[block] - 1, block > 0), (np.append(first[1:], 0)[block], block < len(first) - 1)):
        mine = np.flatnonzero(real & (key[other] == key))
        theirs = other[mine]
        right = _equal_words(context[mine, :CONTEXT], context[theirs, :CONTEXT])
        left = _equal_words(context[mine, CONTEXT:], context[theirs, CONTEXT:])
        long = left + right + PREFIX >= shortest
        found.append((doc[mine[long]], (at[mine] - left)[long], (at[mine] + PREFIX + right)[long]))
    return tuple(np.concatenate(x) for x in zip(*found))


def _contexts(batch: pa.RecordBatch) -> np.ndarray:
    return np.frombuffer(b"".join(batch.column("context").to_pylist()), np.uint16).reshape(-1, 2 * CONTEXT)


def _compare_neighbours(shortest: int, long_run: int):
    """Task function over suffixes sorted by key and following words.

    It returns passages, as rows whose ``until`` is not 0, and the suffixes of
    every key that more than ``long_run`` of them share.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, long_key = None, None
        for batch in batches:
            known = pa.array(batch.column("until").to_numpy() > 0)
            yield batch.filter(known)
            batch = batch.filter(pc.invert(known))
            key, doc, at, context = *(batch.column(c).to_numpy() for c in ("key", "doc_id", "at")), _contexts(batch)
            more = key == long_key
            yield _rows(key[more], context[more], doc[more], at[more], np.zeros(more.sum(), np.int32))
            if held:
                key, doc, at, context = (np.concatenate(x) for x in zip(held, (key, doc, at, context)))
            if not len(key):
                continue
            again = np.zeros(len(key) + 1, bool)
            again[1:-1] = key[1:] == key[:-1]
            several = np.flatnonzero(again[1:] | again[:-1])
            before = np.ascontiguousarray(context[several, CONTEXT:]).view(f"S{2 * CONTEXT}").ravel()
            # Sorted by what follows, neighbours agree longest to the right; sorted by what precedes, to the left.
            for order in (several, several[np.lexsort([at[several], doc[several], before, key[several]])]):
                yield _spans(*_neighbour_spans(key[order], doc[order], at[order], context[order], shortest))
            # The last key may go on in the next batch.
            keep = int(np.searchsorted(key, key[-1]))
            if len(key) - keep > long_run:
                if key[-1] != long_key:
                    long_key = key[-1]
                    yield _rows(key[keep:], context[keep:], doc[keep:], at[keep:], np.zeros(len(key) - keep, np.int32))
                keep = _last_documents(doc, keep)
            held = key[keep:], doc[keep:], at[keep:], context[keep:]

    return run


def _spans(doc: np.ndarray, at: np.ndarray, until: np.ndarray) -> pa.RecordBatch:
    return _rows(doc, np.zeros((len(doc), 2 * CONTEXT), np.uint16), doc, at, until)


def _last_documents(doc: np.ndarray, keep: int) -> int:
    """Where the last two documents begin, ``keep`` at the earliest."""
    turns = np.flatnonzero(doc[keep + 1 :] != doc[keep:-1]) + keep + 1
    return int(turns[-2]) if len(turns) > 1 else keep


def _compare_preceding(shortest: int):
    """Task function over suffixes sorted by key and preceding words, of which it holds two documents' at a time."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            rows = *(batch.column(c).to_numpy() for c in ("key", "doc_id", "at")), _contexts(batch)
            key, doc, at, context = (np.concatenate(x) for x in zip(held, rows)) if held else rows
            if len(key):
                yield _spans(*_neighbour_spans(key, doc, at, context, shortest))
                keep = _last_documents(doc, 0)
                held = key[keep:], doc[keep:], at[keep:], context[keep:]

    return run


def repeated_passages(documents: DataFrame, shortest: int = PREFIX + CONTEXT, long_run: int = LONG_RUN) -> DataFrame:
    """``doc_id``, ``start_word``, ``end_word`` and ``n_words`` of each passage that another document has, too.

    Words are runs of anything but ASCII white space; ``end_word`` is
    exclusive.  ``shortest`` is the least length, 50 words at least.
    Overlapping passages are one.  Documents without any, null or short texts
    and rows with a null id have no row; rows with the same id count as one
    document.  Ids are whole numbers.
    """
    if shortest < PREFIX + CONTEXT:
        raise ValueError(f"passages have {PREFIX + CONTEXT} words or more")
    texts = documents.where("doc_id is not null and text is not null").select(F.col("doc_id").cast("long"), "text")
    sorted_suffixes = texts.mapInArrow(_local_suffixes, SCHEMA).repartition("key").sortWithinPartitions("key", "context", "doc_id", "at")
    ensure_checkpoint_dir(documents.sparkSession)
    first = sorted_suffixes.mapInArrow(_compare_neighbours(shortest, long_run), SCHEMA).checkpoint()
    # Two equal preceding words or more bring suffixes together that the first sort left apart.
    preceding = F.substring("context", 2 * CONTEXT + 1, 2 * CONTEXT)
    again = first.where("until = 0").repartition("key", F.substring(preceding, 1, 4)).sortWithinPartitions("key", preceding, "doc_id", "at")
    spans = first.where("until > 0").unionByName(again.mapInArrow(_compare_preceding(shortest), SCHEMA))
    found = spans.select("doc_id", "at", "until")
    by_start = Window.partitionBy("doc_id").orderBy("at", "until")
    reach = F.max("until").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    islands = found.distinct().withColumn("new", F.when(F.col("at") <= reach, 0).otherwise(1)).withColumn("island", F.sum("new").over(by_start.rowsBetween(Window.unboundedPreceding, 0)))
    merged = islands.groupBy("doc_id", "island").agg(F.min("at").alias("start_word"), F.max("until").alias("end_word"))
    return merged.select("doc_id", "start_word", "end_word", (F.col("end_word") - F.col("start_word")).alias("n_words"))


def document_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that several documents share."""
    return repeated_passages(spark.read.parquet(f"{folder}/documents.parquet"))
