"""Classes of texts that are copies of each other but for edits.

A text is sketched by the least hashes of its word pairs under SKETCH hash
functions, so two sketches agree in about the share of pairs that the texts
have in common.  Texts that agree in a whole band of a sketch meet, and are
linked if their sketches agree in NEAR places.  Each text meets others in
every band, so one comparison that fails by chance does not part a class.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kirana.llm.components import connected_components
from kirana.llm.words import SPACES, mix, run_hashes, split_table, text_chunks, word_spans

SKETCH, BANDS, NEAR = 64, 16, 34
WORDS = split_table(SPACES)
FACTORS = mix(np.arange(1, SKETCH + 1, dtype=np.uint64)) | np.uint64(1)


def sketches(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, sketch) of each row of two words or more."""
    folded = WORDS[data]
    row, start, end = word_spans(folded > 0, offsets)
    at = np.flatnonzero(row[1:] == row[:-1])
    pair = run_hashes(run_hashes(folded, start, end), at, at + 2)
    rows, first = np.unique(row[at], return_index=True)
    out = np.zeros((len(rows), SKETCH), np.uint32)
    for i, factor in enumerate(FACTORS if len(rows) else ()):
        out[:, i] = np.minimum.reduceat(pair * factor, first) >> np.uint64(32)
    return rows, out


def _links(key: np.ndarray, text: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, ...]:
    """(a, b, near) for rows sorted by key: each row's link to the first of its key or the one before it.

    ``near`` marks rows that have such a link.
    """
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    head = np.repeat(first, np.diff(np.append(first, len(key))))
    at = np.arange(len(key))
    near, found = np.zeros(len(key), bool), []
    for other in (head, np.maximum(at - 1, head)):
        linked = (other < at) & ((sketch == sketch[other]).sum(1) >= NEAR)
        near |= linked
        found.append(np.stack([text[linked], text[other[linked]]], 1))
    pairs = np.unique(np.concatenate(found), axis=0)
    pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    return pairs[:, 0], pairs[:, 1], near


def _rows(key: np.ndarray, text: np.ndarray, sketch: np.ndarray, other: pa.Array) -> pa.RecordBatch:
    binary = pa.FixedSizeBinaryArray.from_buffers(pa.binary(SKETCH), len(sketch), [None, pa.py_buffer(sketch.tobytes())]).cast(pa.binary())
    return pa.RecordBatch.from_arrays([pa.array(key), pa.array(text), binary, other], ["key", "text_key", "sketch", "other"])


def _banded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row for each text and band; ``other`` is set in links found within a batch, whose second text is not sent."""
    for batch in batches:
        keys = batch.column("text_key").to_numpy()
        parts = [(keys[row + first], sketch) for first, data, offsets in text_chunks(batch.column("text")) for row, sketch in [sketches(data, offsets)]]
        if not parts:
            continue
        text, sketch = (np.concatenate(x) for x in zip(*parts))
        text, one = np.unique(text, return_index=True)
        bands = np.ascontiguousarray(sketch[one]).view(np.uint64)
        # Eight bits of each hash are enough to compare by.
        sketch = sketch[one].astype(np.uint8)
        for band in range(BANDS):
            key = mix(bands[:, band] + FACTORS[band])
            # Another order in each band, so that a text meets other ones in each.
            order = np.lexsort([mix(text.view(np.uint64) ^ key), key])
            a, b, near = _links(key[order], text[order], sketch[order])
            yield _rows(a, a, np.zeros((len(a), SKETCH), np.uint8), pa.array(b))
            sent = order[~near]
            yield _rows(key[sent].view(np.int64), text[sent], sketch[sent], pa.nulls(len(sent), pa.int64()))


def _meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links among the rows of each key; the first and last row of a key go on to the next batch."""
    held = None
    for batch in batches:
        known = batch.column("other").is_valid()
        done = batch.filter(known)
        yield pa.RecordBatch.from_arrays([done.column("text_key"), done.column("other")], ["a", "b"])
        rest = batch.filter(pc.invert(known))
        if not rest.num_rows:
            continue
        key, text = rest.column("key").to_numpy(), rest.column("text_key").to_numpy()
        sketch = np.frombuffer(b"".join(rest.column("sketch").to_pylist()), np.uint8).reshape(-1, SKETCH)
        if held:
            key, text, sketch = (np.concatenate(x) for x in zip(held, (key, text, sketch)))
        a, b, _ = _links(key, text, sketch)
        yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], ["a", "b"])
        ends = [int(np.flatnonzero(key == key[-1])[0]), len(key) - 1]
        held = key[ends], text[ends], sketch[ends]


def near_copies(texts: DataFrame) -> DataFrame:
    """``node`` and ``root`` for each ``text_key`` of ``texts`` that has near copies; these share a root."""
    banded = texts.select("text_key", "text").mapInArrow(_banded, "key long, text_key long, sketch binary, other long")
    met = banded.repartition("key").sortWithinPartitions("key", F.xxhash64("key", "text_key")).mapInArrow(_meet, "a long, b long")
    return connected_components(met.distinct())
