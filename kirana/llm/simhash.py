"""SimHash near-duplicates through deletion-variant signatures.

A fingerprint has 64 bits, each the majority vote of a text's shingle hashes.
To find fingerprints at most ``distance`` bits apart without comparing all of
them, the bits are cut into so few segments that one segment of any such pair
differs by at most one bit.  Each segment is indexed once for every bit left
out of it: two segments that differ by one bit are equal without that bit.
Fingerprints that share such a key are verified on all 64 bits.

Copies share a fingerprint, so only different fingerprints are indexed, and
within a key links form a tree instead of all pairs.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.components import connected_components
from kirana.session import ensure_checkpoint_dir

BITS = 64
SEED = 42
BLOCK = 1 << 16


def fingerprint(text: str | None, shingle: int) -> int:
    """SimHash of one text, as a signed 64-bit number.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    A text of fewer words than a shingle counts as one shingle; one without
    words, or null, has fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    end = np.cumsum([len(w) + 1 for w in words]) - 1
    start = np.concatenate([[0], end[:-1] + 1])
    last = end[shingle - 1 :] if len(words) >= shingle else end[-1:]
    votes = np.zeros(BITS, np.int64)
    for i in range(0, len(last), BLOCK):
        spans = zip(start[i : i + BLOCK].tolist(), last[i : i + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in spans], "<u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * votes > len(last), bitorder="little").view("<i8")[0])


def fingerprints(documents: DataFrame, shingle: int) -> DataFrame:
    """``doc_id`` and ``simhash`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [fingerprint(t.as_py(), shingle) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found, pa.int64())], ["doc_id", "simhash"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, simhash long")


def variants(distinct: DataFrame, distance: int) -> DataFrame:
    """One row a fingerprint and bit: ``key`` is the bit's segment without that bit."""
    segments = distance // 2 + 1
    edges = [round(i * BITS / segments) for i in range(segments + 1)]
    masks = []
    for low, high in zip(edges, edges[1:]):
        masks += [((1 << high) - (1 << low)) & ~(1 << bit) for bit in range(low, high)]
    signed = [m - (1 << BITS) if m >> (BITS - 1) else m for m in masks]
    bits = F.posexplode(F.array(*[F.lit(m).cast("long") for m in signed])).alias("bit", "mask")
    return distinct.select("simhash", bits).select(F.xxhash64("bit", F.col("simhash").bitwiseAND(F.col("mask"))).alias("key"), "simhash")


def _tree(member: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all members within ``distance`` of each other, without the other pairs.

    Breadth first: a member is compared only with those not yet reached.
    """
    left, a, b = member, [], []
    while len(left) > 1:
        queue, left = deque([left[0]]), left[1:]
        while queue and len(left):
            at = queue.popleft()
            near = np.bitwise_count(left ^ at) <= distance
            found, left = left[near], left[~near]
            queue.extend(found)
            a.append(np.full(len(found), at))
            b.append(found)
    return (np.concatenate(a), np.concatenate(b)) if a else (member[:0], member[:0])


def links(distinct: DataFrame, distance: int) -> DataFrame:
    """Links ``a``, ``b`` that connect every two fingerprints at most ``distance`` bits apart.

    A key's different fingerprints stand together in one sorted partition; 8
    bytes each, so even millions fit in a task.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key, value = np.zeros(0, np.int64), np.zeros(0, np.int64)
        for batch in _and_last(batches):
            if batch is not None:
                key = np.concatenate([key, batch.column("key").to_numpy()])
                value = np.concatenate([value, batch.column("simhash").to_numpy()])
            cut = len(key) if batch is None else int(np.searchsorted(key, key[-1]))
            a, b = _linked(key[:cut], value[:cut].view(np.uint64), distance)
            key, value = key[cut:], value[cut:]
            pairs = np.unique(np.stack([a, b], 1), axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["a", "b"])

    return variants(distinct, distance).repartition("key").sortWithinPartitions("key", "simhash").mapInArrow(run, "a long, b long").distinct()


def _and_last(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch | None]:
    for batch in batches:
        if batch.num_rows:
            yield batch
    yield None


def _linked(key: np.ndarray, value: np.ndarray, distance: int) -> tuple[np.ndarray, np.ndarray]:
    """Links within each run of equal keys."""
    first = np.flatnonzero(np.concatenate([[True], key[1:] != key[:-1]])) if len(key) else np.zeros(0, np.int64)
    size = np.diff(np.append(first, len(key)))
    a, b = [value[:0]], [value[:0]]
    two = first[size == 2]
    near = two[np.bitwise_count(value[two] ^ value[two + 1]) <= distance]
    a.append(value[near])
    b.append(value[near + 1])
    for at, n in zip(first[size > 2], size[size > 2]):
        x, y = _tree(value[at : at + n], distance)
        a.append(x)
        b.append(y)
    return np.concatenate(a), np.concatenate(b)


def near_duplicates(documents: DataFrame, shingle: int = 4, distance: int = 4) -> DataFrame:
    """``doc_id``, ``simhash`` and ``component_id`` of every row of ``documents``.

    Rows whose fingerprints differ by at most ``distance`` bits are linked;
    ``component_id`` is the smallest id that links reach, the row's own
    included.  Repeated rows stay.  Empty and null texts share fingerprint 0.
    A null id is never the smallest one unless a component has no other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = fingerprints(documents, shingle).checkpoint()
    distinct = rows.groupBy("simhash").agg(F.min("doc_id").alias("least"))
    roots = connected_components(links(distinct.select("simhash"), distance)).withColumnRenamed("node", "simhash")
    linked = distinct.join(roots, "simhash").select("simhash", "root", "least").checkpoint()
    smallest = linked.groupBy("root").agg(F.min("least").alias("reached"))
    reached = linked.select("simhash", "root").join(smallest, "root").select("simhash", "reached")
    classes = distinct.join(reached, "simhash", "left").select("simhash", F.coalesce("reached", "least").alias("component_id"))
    return rows.join(classes, "simhash").select("doc_id", "simhash", "component_id")


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document: shingles of 4 words, at most 4 differing bits."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), shingle=4, distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("simhash"), 16, "0")).alias("fingerprint"), "component_id")
