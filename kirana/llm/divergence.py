"""How far the word use of a corpus's sources lies apart, language by language.

Partitions fold whole documents into stripes: for each term of a language, how
many documents hold it and how often each source uses it.  Stripes are spilled
when they grow past a bound and merged by term, so the shuffle carries a
vocabulary per task instead of words.  Merged stripes then give each source's
divergence from every other source, and the terms that set a source apart from
its whole language.  All arithmetic is in whole numbers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kirana.llm.words import letter_table, run_hashes, text_chunks, word_spans
from kirana.session import ensure_checkpoint_dir

SPILL_CELLS = 1 << 19
SCALE_STEPS = 3  # of a thousand each
LETTERS = letter_table()

# A cell is one source's part of a stripe: how many of its documents hold the term, and how often.
CELL = pa.schema({"lang": pa.string(), "term": pa.string(), "source": pa.string(), "documents": pa.int64(), "uses": pa.int64()})
STRIPE = "lang string, term string, source array<string>, documents array<long>, uses array<long>"
BLOCK = "lang string, terms array<string>, at array<int>, source array<string>, uses array<long>, totals array<struct<source: string, uses: long>>"


def _cells(lang: pa.Array, source: pa.Array, first: int, data: np.ndarray, offsets: np.ndarray) -> pa.Table:
    """Cells of the documents in one chunk of texts, the first of which is row ``first``."""
    letters = LETTERS[data]
    row, start, end = word_spans(letters > 0, offsets)
    term = run_hashes(letters, start, end)
    names = pa.table([lang, source], ["lang", "source"]).slice(first, len(offsets) - 1).append_column("row", pa.array(np.arange(len(offsets) - 1)))
    groups = names.group_by(["lang", "source"], use_threads=False).aggregate([("row", "list")])
    group = np.zeros(len(names), np.int64)
    group[groups["row_list"].combine_chunks().flatten()] = np.repeat(np.arange(len(groups)), pc.list_value_length(groups["row_list"]))
    order = np.lexsort([group[row], term])
    term, row = term[order], row[order]
    cell = np.ones(len(term), bool)
    cell[1:] = (term[1:] != term[:-1]) | (group[row[1:]] != group[row[:-1]])
    document = cell.copy()
    document[1:] |= row[1:] != row[:-1]
    at = np.flatnonzero(cell)
    documents = np.add.reduceat(document, at, dtype=np.int64) if len(at) else at
    begin, length = start[order][at], (end - start)[order][at]
    border = np.concatenate([[0], np.cumsum(length)])
    spelt = letters[np.arange(border[-1]) + np.repeat(begin - border[:-1], length)].astype(np.uint8)
    terms = pa.LargeStringArray.from_buffers(len(at), pa.py_buffer(border.astype(np.int64)), pa.py_buffer(spelt)).cast(pa.string())
    of = groups.take(group[row[at]])
    found = [of["lang"], terms, of["source"], documents, np.diff(np.append(at, len(term)))]
    # The empty term names every source, also those without terms.
    none = np.zeros(len(groups), np.int64)
    seen = [groups["lang"], pa.array([""] * len(groups), pa.string()), groups["source"], none, none]
    return pa.concat_tables([pa.table(found, schema=CELL), pa.table(seen, schema=CELL)])


def _added_up(cells: pa.Table) -> pa.Table:
    sums = cells.group_by(["lang", "term", "source"], use_threads=False).aggregate([("documents", "sum"), ("uses", "sum")])
    return sums.rename_columns(CELL.names)


def _stripes(cells: pa.Table) -> list[pa.RecordBatch]:
    lists = [(name, "list") for name in ("source", "documents", "uses")]
    stripes = cells.group_by(["lang", "term"], use_threads=False).aggregate(lists)
    return stripes.rename_columns(["lang", "term", "source", "documents", "uses"]).to_batches(max_chunksize=1 << 16)


def _fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Stripes of one task's documents."""
    held, new, size = CELL.empty_table(), [], 0
    for batch in batches:
        for first, data, offsets in text_chunks(batch.column("text")):
            new.append(_cells(batch.column("lang"), batch.column("source"), first, data, offsets))
            size += len(new[-1])
            if size > SPILL_CELLS:
                held, new, size = _added_up(pa.concat_tables([held, *new])), [], 0
                if len(held) > SPILL_CELLS:
                    yield from _stripes(held)
                    held = CELL.empty_table()
    yield from _stripes(_added_up(pa.concat_tables([held, *new])))


def _merge(least_documents: int):
    """Task function that adds up sorted stripes and packs the kept terms of each language into blocks."""

    def block(cells: pa.Table) -> Iterator[pa.RecordBatch]:
        for lang in pc.unique(cells["lang"]):
            own = cells.filter(pc.equal(cells["lang"], lang))
            totals = own.group_by("source", use_threads=False).aggregate([("uses", "sum")])
            totals = pa.StructArray.from_arrays([c.combine_chunks() for c in totals.columns], ["source", "uses"])
            own = own.filter(pc.not_equal(own["term"], "")).sort_by("term")
            term = own["term"].combine_chunks().dictionary_encode()
            parts = [term.dictionary, term.indices, own["source"].combine_chunks(), own["uses"].combine_chunks(), totals]
            lists = [pa.ListArray.from_arrays([0, len(part)], part) for part in parts]
            yield pa.RecordBatch.from_arrays([pa.array([lang.as_py()]), *lists], ["lang", "terms", "at", "source", "uses", "totals"])

    def kept(cells: pa.Table) -> pa.Table:
        cells = _added_up(cells)
        held_by = cells.group_by(["lang", "term"], use_threads=False).aggregate([("documents", "sum")])
        few = (pc.field("documents_sum") < least_documents) & (pc.field("term") != "")
        return cells.join(held_by.filter(few), ["lang", "term"], join_type="left anti", use_threads=False)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = CELL.empty_table()
        for batch in batches:
            if not batch.num_rows:
                continue
            stripe = pc.list_parent_indices(batch.column("source"))
            lists = [batch.column(c).flatten() for c in ("source", "documents", "uses")]
            cells = pa.table([batch.column("lang").take(stripe), batch.column("term").take(stripe), *lists], schema=CELL)
            cells = pa.concat_tables([held, cells])
            # Stripes of the last term may go on in the next batch.
            last = pc.and_(pc.equal(cells["lang"], cells["lang"][-1]), pc.equal(cells["term"], cells["term"][-1]))
            held = _added_up(cells.filter(last))
            yield from block(kept(cells.filter(pc.invert(last))))
        yield from block(kept(held))

    return run


def term_stripes(documents: DataFrame, least_documents: int) -> DataFrame:
    """Blocks of terms found in at least ``least_documents`` documents of their language.

    ``at`` (a place in ``terms``), ``source`` and ``uses`` run in parallel.
    ``totals`` adds up a block's uses; over all blocks it names every source.
    """
    rows = documents.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("text", "lang", "source")])
    stripes = rows.mapInArrow(_fold, STRIPE).repartition("lang", "term").sortWithinPartitions("lang", "term")
    return stripes.mapInArrow(_merge(least_documents), BLOCK)


def _shares(count: np.ndarray, total: np.ndarray) -> np.ndarray:
    """1 + floor(10**9 * (count + 1) / total), in steps that stay within a long."""
    share, rest = np.divmod(count + 1, np.maximum(total, 1))
    for _ in range(SCALE_STEPS):
        more, rest = np.divmod(rest * 1000, np.maximum(total, 1))
        share = share * 1000 + more
    return 1 + share


def _diverge(most_terms: int):
    """Task function from blocks, with the totals of their language, to divergences."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                terms, at, source, uses, sizes = (batch.column(c)[i].values for c in ("terms", "at", "source", "uses", "sizes"))
                lang, kept = batch.column("lang")[i].as_py(), batch.column("kept")[i].as_py()
                sources, size = sizes.field("source"), sizes.field("uses").to_numpy()
                count = np.zeros((len(sources), len(terms)), np.int64)
                count[pc.index_in(source, sources), at] = uses
                share, usual = _shares(count, size[:, None] + kept), _shares(count.sum(0), size.sum() + kept)
                for k, name in enumerate(sources.to_pylist()):
                    others = np.arange(len(sources)) != k
                    apart = ((share[k] - share) ** 2 // share).sum(1)
                    yield _rows(lang, name, "pair", sources.filter(pa.array(others)), apart[others])
                    more = np.flatnonzero((count[k] > 0) & (share[k] > usual))
                    value = (share[k, more] - usual[more]) ** 2 // usual[more]
                    # Terms are in order, so a stable sort leaves equal values in it.
                    top = np.argsort(-value, kind="stable")[:most_terms]
                    yield _rows(lang, name, "term", terms.take(more[top]), value[top])

    return run


def _rows(lang: str, source: str, part: str, items: pa.Array, values: np.ndarray) -> pa.RecordBatch:
    same = [pa.repeat(pa.scalar(v, pa.string()), len(items)) for v in (lang, source, part)]
    return pa.RecordBatch.from_arrays([*same, items, pa.array(values, pa.int64())], ["lang", "source", "part", "item", "value"])


def source_divergence(documents: DataFrame, least_documents: int = 3, most_terms: int = 200) -> DataFrame:
    """Divergence of every (lang, source) of ``documents``: ``lang``, ``source``, ``part``, ``item``, ``value``, ``rank``.

    A source uses a term with the share 1 + floor(10**9 * (count + 1) / (all
    its kept terms + number of kept terms)), and two shares p and q lie
    floor((p - q)**2 / q) apart.  Part ``pair`` has that summed over all kept
    terms for every other source of the language; part ``term`` has the
    ``most_terms`` terms used more than in the language as a whole.  Ranks
    start at 1 with the largest value; ties go by item.

    Null texts, languages and sources count as empty ones.  A source without
    terms takes part with count 0, a language without kept terms has pairs of
    value 0, and an empty table gives no rows.  Repeated rows each count.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    blocks = term_stripes(documents, least_documents).checkpoint()
    size = blocks.select("lang", F.inline("totals")).groupBy("lang", "source").agg(F.sum("uses").alias("uses"))
    sizes = size.groupBy("lang").agg(F.collect_list(F.struct("source", "uses")).alias("sizes"))
    kept = blocks.groupBy("lang").agg(F.sum(F.size("terms")).alias("kept"))
    told = blocks.join(kept.join(sizes, "lang"), "lang")
    found = told.mapInArrow(_diverge(most_terms), "lang string, source string, part string, item string, value long")
    summed = found.groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = summed.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= most_terms))


def document_divergence(spark: SparkSession, folder: str) -> DataFrame:
    """Divergence of the sources of ``documents``."""
    return source_divergence(spark.read.parquet(f"{folder}/documents.parquet"))
