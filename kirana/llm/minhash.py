"""MinHash near-duplicates through a multi-index Hamming join.

A text's signature holds, for each of SYMBOLS hash functions, some bits of the
least hash among its shingles.  Two texts differ in about as large a share of
the symbols as their shingle sets differ, so similar texts lie within a known
distance.  The symbols are cut into so few chunks that a pair within that
distance has a chunk with one error at most.  Each chunk is indexed once for
every symbol left out of it, which enumerates that error: every pair within the
distance shares a key.

Signatures only tell which texts to compare.  Texts that signatures connect
form a group, and links within a group are decided on whole shingle sets.
Copies are one text there, and no pairs of copies are made.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.components import connected_components
from kirana.llm.words import SPACES, folded_table, mix, run_hashes, text_chunks, word_spans
from kirana.session import ensure_checkpoint_dir

SYMBOLS, DISTANCE = 64, 23  # one pair in 100,000 at 85 % similarity lies further apart
FACTORS = mix(np.arange(1, SYMBOLS + 1, dtype=np.uint64)) | np.uint64(1)
WORDS = folded_table(SPACES)
RUN_TEXTS = 1 << 16
CELL_SHINGLES = 1 << 20
PIVOTS = 64


def shingle_sets(text: pa.Array, size: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (rows, starts, hashes): the sorted distinct shingles of each row with a word.

    Words are runs of anything but ASCII white space, with A-Z in lower case.
    Fewer words than ``size`` are one shingle.
    """
    for first, data, offsets in text_chunks(text):
        folded = WORDS[data]
        row, start, end = word_spans(folded > 0, offsets)
        if not len(row):
            continue
        words = run_hashes(folded, start, end)
        begins = np.searchsorted(row, row)
        ends = np.searchsorted(row, row, "right")
        at = np.flatnonzero((np.arange(len(row)) + size <= ends) | (np.arange(len(row)) == begins))
        hashes = run_hashes(words, at, np.minimum(at + size, ends[at]))
        order = np.lexsort([hashes, row[at]])
        row, hashes = row[at][order], hashes[order]
        new = np.ones(len(row), bool)
        new[1:] = (row[1:] != row[:-1]) | (hashes[1:] != hashes[:-1])
        rows, starts = np.unique(row[new], return_index=True)
        yield rows + first, starts, hashes[new]


def _keys_of_sets(starts: np.ndarray, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(size, key) of each set; equal sets have equal keys."""
    sizes = np.diff(np.append(starts, len(hashes)))
    return sizes, mix(np.add.reduceat(mix(hashes), starts) + sizes.astype(np.uint64)).view(np.int64)


def _binary(rows: np.ndarray) -> pa.Array:
    """Each row of a two-dimensional array as its bytes."""
    width = rows.shape[1] * rows.itemsize
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(width), len(rows), [None, pa.py_buffer(rows.tobytes())]).cast(pa.binary())


def signatures(documents: DataFrame, size: int) -> DataFrame:
    """``doc_id``, ``text_key``, ``n_shingles``, ``node`` (the key of the shingle set) and ``signature`` of every row."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes, nodes = np.zeros((2, batch.num_rows), np.int64)
            found = np.zeros((batch.num_rows, SYMBOLS), np.uint16)
            for rows, starts, hashes in shingle_sets(batch.column("text"), size):
                sizes[rows], nodes[rows] = _keys_of_sets(starts, hashes)
                for i, factor in enumerate(FACTORS):
                    found[rows, i] = np.minimum.reduceat(hashes * factor, starts) >> np.uint64(48)
            columns = [batch.column("doc_id"), batch.column("text_key"), pa.array(sizes), pa.array(nodes, mask=sizes == 0), _binary(found)]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "n_shingles", "node", "signature"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    rows = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, f"doc_id {kind}, text_key long, n_shingles long, node long, signature binary")


def _index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A key for each symbol of a signature: its chunk without it."""
    chunks = DISTANCE // 2 + 1
    edges = [round(i * SYMBOLS / chunks) for i in range(chunks + 1)]
    for batch in batches:
        symbols = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
        spread = mix(symbols.astype(np.uint64) * FACTORS + np.arange(SYMBOLS, dtype=np.uint64))
        for low, high in zip(edges, edges[1:]):
            total = spread[:, low:high].sum(1, dtype=np.uint64)
            for left_out in range(low, high):
                key = mix(total - spread[:, left_out] + np.uint64(left_out)).view(np.int64)
                yield pa.RecordBatch.from_arrays([pa.array(key), batch.column("node")], ["key", "node"])


def _tree(size: int, near: Callable[[int, np.ndarray], np.ndarray]) -> tuple[list[int], list[int]]:
    """Links that connect all of ``size`` members that chains of near ones connect.

    Breadth first: a member is compared only with those not reached yet, so
    members that are all alike cost one comparison each.
    """
    left, a, b = np.arange(size), [], []
    while len(left) > 1:
        queue, left = [left[0]], left[1:]
        while queue and len(left):
            at = queue.pop()
            hit = near(at, left)
            a += [at] * int(hit.sum())
            b += left[hit].tolist()
            queue += left[hit].tolist()
            left = left[~hit]
    return a, b


def _net(symbols: np.ndarray) -> np.ndarray:
    """Members of which each other member has one within DISTANCE."""
    left, net = np.arange(len(symbols)), []
    while len(left):
        net.append(left[0])
        left = left[(symbols[left] != symbols[left[0]]).sum(1) > DISTANCE]
    return np.array(net, np.int64)


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a``, ``b`` that connect each key's texts within DISTANCE of each other.

    Of a key with more than RUN_TEXTS texts, only a net of those read goes on.
    Later texts are linked to its members within twice the distance, which no
    pair within the distance escapes.
    """
    key, node, symbols, net = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros((0, SYMBOLS), np.uint16), 0
    for batch in chain(batches, [None]):
        if batch is not None and batch.num_rows:
            more = np.frombuffer(b"".join(batch.column("signature").to_pylist()), np.uint16).reshape(-1, SYMBOLS)
            key = np.concatenate([key, batch.column("key").to_numpy()])
            node, symbols = np.concatenate([node, batch.column("node").to_numpy()]), np.concatenate([symbols, more])
        ended = len(key) if batch is None else int(np.searchsorted(key, key[-1])) if len(key) else 0
        cut = ended or (len(key) if len(key) - net > RUN_TEXTS else 0)
        if not cut:
            continue
        first = np.flatnonzero(np.append(True, key[1:cut] != key[: cut - 1]))
        size, a, b = np.diff(np.append(first, cut)), [], []
        pairs = first[(size == 2) & (first >= net)]
        pairs = pairs[(symbols[pairs] != symbols[pairs + 1]).sum(1) <= DISTANCE]
        for at, n in zip(first, size):
            if n == 2 and at >= net:
                continue
            known = net if at == 0 else 0
            own, new = symbols[at : at + known], symbols[at + known : at + n]
            for i, row in enumerate(own):
                near = np.flatnonzero((new != row).sum(1) <= 2 * DISTANCE)
                a, b = a + [at + i] * len(near), b + (near + at + known).tolist()
            x, y = _tree(len(new), lambda i, left, new=new: (new[left] != new[i]).sum(1) <= DISTANCE)
            a, b = a + [at + known + i for i in x], b + [at + known + i for i in y]
        links = np.unique(node[np.stack([np.append(pairs, a), np.append(pairs + 1, b)], 1).astype(np.int64)], axis=0)
        yield pa.RecordBatch.from_arrays([pa.array(links[:, 0]), pa.array(links[:, 1])], ["a", "b"])
        keep = np.arange(cut, len(key)) if ended else np.append(np.arange(net), net + _net(symbols[net:]))
        key, node, symbols, net = key[keep], node[keep], symbols[keep], 0 if ended else len(keep)


def similar_groups(nodes: DataFrame) -> DataFrame:
    """``node`` and ``root`` of the texts that chains of signatures within DISTANCE connect; others have no row."""
    keys = nodes.mapInArrow(_index, "key long, node long")
    shared = keys.withColumn("texts", F.count("*").over(Window.partitionBy("key"))).where("texts > 1").select("key", "node")
    met = shared.join(nodes, "node").select("key", "node", "signature").repartition("key").sortWithinPartitions("key")
    return connected_components(met.mapInArrow(_connect, "a long, b long").distinct())


class _Sets:
    """Sets of hashes from a column of binary values, with exact overlaps."""

    def __init__(self, column: pa.BinaryArray):
        self.border = np.concatenate([[0], np.cumsum(pc.binary_length(column).to_numpy() // 8)]).astype(np.int64)
        self.value, self.id = np.unique(np.frombuffer(b"".join(column.to_pylist()), np.uint64), return_inverse=True)
        self.size = np.diff(self.border)
        self.marked = np.zeros(len(self.value), bool)

    def near(self, at: int, others: np.ndarray, percent: int) -> np.ndarray:
        """Which ``others`` share at least ``percent`` of all shingles with set ``at``."""
        own = self.id[self.border[at] : self.border[at + 1]]
        start = np.concatenate([[0], np.cumsum(self.size[others])])
        places = np.arange(start[-1]) + np.repeat(self.border[others] - start[:-1], self.size[others])
        self.marked[own] = True
        both = np.add.reduceat(self.marked[self.id[places]], start[:-1], dtype=np.int64)
        self.marked[own] = False
        return 100 * both >= percent * (self.size[at] + self.size[others] - both)


def _within_cells(percent: int):
    """Task function: links among the texts of a cell."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members in batch.column("members"):
                node, sets = members.values.field("node").to_numpy(), _Sets(members.values.field("shingles"))
                a, b = _tree(len(node), lambda at, left, sets=sets: sets.near(at, left, percent))
                yield pa.RecordBatch.from_arrays([pa.array(node[np.array(x, np.int64)]) for x in (a, b)], ["a", "b"])

    return run


def _with_pivots(percent: int):
    """Task function: links between the pivots of a group and the texts of a cell, one for each class they join."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for members, pivots in zip(batch.column("members"), batch.column("pivots")):
                both = pa.concat_arrays([members.values, pivots.values])
                node, root, sets = both.field("node").to_numpy(), both.field("root").to_numpy().copy(), _Sets(both.field("shingles"))
                a, b = [], []
                for pivot in range(len(members.values), len(node)):
                    other = np.flatnonzero(root != root[pivot])
                    for hit in other[sets.near(pivot, other, percent)] if len(other) else ():
                        if root[hit] != root[pivot]:
                            a.append(node[pivot])
                            b.append(node[hit])
                            root[root == root[hit]] = root[pivot]
                yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in (a, b)], ["a", "b"])

    return run


def exact_links(members: DataFrame, percent: int, cell_shingles: int = CELL_SHINGLES) -> DataFrame:
    """Links ``a``, ``b`` that connect the texts of each group as all pairs of similar sets would.

    ``members`` holds ``grp``, ``node`` and ``shingles``.  A group is cut into
    cells that fit in memory, and each cell is compared in itself.  For groups
    of several cells, rounds of pivots follow: up to PIVOTS texts of the
    smallest classes are compared with the whole group.  A group is done once
    the texts that never were pivots are all in one class, since every other
    pair has then been compared.
    """
    sizes = members.groupBy("grp").agg(F.ceil(F.sum(F.length("shingles")) / (8 * cell_shingles)).alias("cells"))
    cell = F.pmod(F.xxhash64("node"), F.col("cells"))
    dealt = members.join(sizes, "grp").withColumn("cell", cell).checkpoint()
    packed = dealt.groupBy("grp", "cell").agg(F.collect_list(F.struct("node", "shingles")).alias("members"))
    links = packed.select("members").mapInArrow(_within_cells(percent), "a long, b long").checkpoint()
    large = dealt.where("cells > 1")
    if large.isEmpty():
        return links
    tried = large.select("node").limit(0)
    while True:
        roots = connected_components(links)
        state = large.join(roots, "node", "left").withColumn("root", F.coalesce("root", "node"))
        fresh = state.join(tried, "node", "left_anti")
        undone = fresh.groupBy("grp").agg(F.min("root").alias("low"), F.max("root").alias("high")).where("low < high").select("grp")
        counts = state.groupBy("grp", "root").agg(F.count("*").alias("texts"))
        first = Window.partitionBy("grp").orderBy("texts", "root", "node")
        ranked = fresh.join(undone, "grp", "left_semi").join(counts, ["grp", "root"]).withColumn("place", F.row_number().over(first))
        pivots = ranked.where(F.col("place") <= PIVOTS).select("grp", "cells", "node", "root", "shingles").checkpoint()
        if pivots.isEmpty():
            return links
        row = F.struct("node", "root", "shingles")
        asked = pivots.groupBy("grp", "cells").agg(F.collect_list(row).alias("pivots")).withColumn("cell", F.explode(F.sequence(F.lit(0), F.col("cells") - 1)))
        whole = state.groupBy("grp", "cell").agg(F.collect_list(row).alias("members"))
        new = whole.join(asked, ["grp", "cell"]).select("members", "pivots").mapInArrow(_with_pivots(percent), "a long, b long")
        links, tried = links.unionByName(new).checkpoint(), tried.unionByName(pivots.select("node")).checkpoint()


def _sets_of(documents: DataFrame, size: int) -> DataFrame:
    """``node`` and its whole set, ``shingles``, of every row with a word."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, starts, hashes in shingle_sets(batch.column("text"), size):
                ends = np.append(starts[1:], len(hashes))
                sets = pa.array([hashes[a:b].tobytes() for a, b in zip(starts, ends)], pa.binary())
                yield pa.RecordBatch.from_arrays([pa.array(_keys_of_sets(starts, hashes)[1]), sets], ["node", "shingles"])

    return documents.select("text").mapInArrow(run, "node long, shingles binary")


def near_duplicates(documents: DataFrame, size: int = 3, percent: int = 85) -> DataFrame:
    """``doc_id``, ``n_shingles`` and ``component_id`` of every row of ``documents``.

    Rows are linked if the sets of their ``size``-word shingles have at least
    ``percent`` of all their shingles in common; ``component_id`` is the
    smallest id that links reach, the row's own included.  A null text or one
    without words has no shingles and no links.  Repeated rows stay.  A null
    id is a class's id only if the class has no other.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    rows = signatures(documents, size).checkpoint()
    one = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_key")).alias("one")
    nodes = rows.where("node is not null").groupBy("node").agg(one, F.first("signature").alias("signature")).checkpoint()
    groups = similar_groups(nodes.select("node", "signature"))
    wanted = groups.join(nodes, "node").select("one.doc_id", "one.text_key").alias("w")
    texts = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text").alias("t")
    chosen = texts.join(wanted, F.col("t.doc_id").eqNullSafe(F.col("w.doc_id")) & (F.col("t.text_key") == F.col("w.text_key")), "left_semi")
    sets = _sets_of(chosen, size).groupBy("node").agg(F.first("shingles").alias("shingles"))
    members = groups.withColumnRenamed("root", "grp").join(sets, "node")
    roots = connected_components(exact_links(members, percent))
    linked = nodes.select("node", "one.doc_id").join(roots, "node").checkpoint()
    reached = linked.join(linked.groupBy("root").agg(F.min("doc_id").alias("component_id")), "root").select("node", "component_id")
    classes = nodes.join(reached, "node", "left").select("node", F.coalesce("component_id", "one.doc_id").alias("component_id"))
    found = rows.select("doc_id", "n_shingles", "node").join(classes, "node", "left")
    return found.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Near-duplicate class of every document at 85 % of common three-word shingles; one document of each is kept."""
    found = near_duplicates(spark.read.parquet(f"{folder}/documents.parquet"), size=3, percent=85)
    return found.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))
