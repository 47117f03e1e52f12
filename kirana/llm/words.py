"""Word hashes of whole Arrow text columns, computed with numpy.

A batch of texts is one long byte array.  Word borders come from a byte
table, and the hash of any run of values from differences of one running
polynomial sum, so no Python code runs per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BASE = 0x9E3779B97F4A7C15
CHUNK_BYTES = 1 << 20


def split_table(separators: bytes) -> np.ndarray:
    """Byte table for words of everything but ``separators``: 0 ends a word."""
    table = np.arange(1, 257, dtype=np.uint16)
    table[list(separators)] = 0
    return table


def letter_table() -> np.ndarray:
    """Byte table for words of letters, A-Z folded to a-z; bytes above ASCII count as letters."""
    table = np.zeros(256, np.uint16)
    table[ord("a") : ord("z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[ord("A") : ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    table[128:] = np.arange(128, 256)
    return table


def folded_table(separators: bytes) -> np.ndarray:
    """``split_table`` with A-Z folded to a-z."""
    table = split_table(separators)
    table[ord("A") : ord("Z") + 1] = table[ord("a") : ord("z") + 1]
    return table


SPACES = b" \t\n\x0b\x0c\r"


@lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray]:
    up = np.full(size, BASE, np.uint64)
    down = np.full(size, pow(BASE, -1, 1 << 64), np.uint64)
    up[0] = down[0] = 1
    return np.multiply.accumulate(up), np.multiply.accumulate(down)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit hashes (the MurmurHash3 finaliser)."""
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xFF51AFD7ED558CCD)
    h = h ^ (h >> np.uint64(33))
    h = h * np.uint64(0xC4CEB9FE1A85EC53)
    return h ^ (h >> np.uint64(33))


def run_hashes(values: np.ndarray, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """64-bit hash of ``values[s:e]`` for every pair of ``start`` and ``end``."""
    up, down = _powers(max(1 << 21, 1 << int(len(values)).bit_length()))
    total = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values.astype(np.uint64) * up[: len(values)], out=total[1:])
    return mix((total[end] - total[start]) * down[start])


def text_chunks(text: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield (first row, bytes, row offsets) for runs of rows of about ``size`` bytes.

    A longer text is a chunk of its own.  Null texts are empty.
    """
    if isinstance(text, pa.ChunkedArray):
        text = text.combine_chunks()
    text = pc.fill_null(text, "")
    wide = pa.types.is_large_string(text.type)
    offsets = np.frombuffer(text.buffers()[1], np.int64 if wide else np.int32)
    offsets = offsets[text.offset : text.offset + len(text) + 1].astype(np.int64)
    buffer = text.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    i = 0
    while i < len(text):
        j = max(i + 1, int(np.searchsorted(offsets, offsets[i] + size, "right")) - 1)
        yield i, data[offsets[i] : offsets[j]], offsets[i : j + 1] - offsets[i]
        i = j


def word_spans(inside: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(row, start, end) of each run of true bytes; rows end words too."""
    first = np.zeros(len(inside) + 1, bool)
    first[offsets] = True
    start = inside.copy()
    start[1:] &= ~inside[:-1] | first[1:-1]
    end = inside.copy()
    end[:-1] &= ~inside[1:] | first[1:-1]
    starts = np.flatnonzero(start)
    return np.searchsorted(offsets, starts, "right") - 1, starts, np.flatnonzero(end) + 1


def row_starts(rows: np.ndarray, n: int) -> np.ndarray:
    """Where each of ``n`` rows begins in the sorted ``rows``, and the end."""
    return np.searchsorted(rows, np.arange(n + 1))
