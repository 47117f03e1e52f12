"""Boilerplate lines, found as recurring log templates and dropped.

A parse tree of fixed depth sorts lines by their number of words and then by
their first words; what lies deeper is a variable field, and so is any word
with a digit or a mark of an address, path or assignment.  Lines that end in
one leaf are instances of one template ("Page 3 of 20", "Page 4 of 7").  A line
of variable fields alone, as in a table of numbers, is only like its equals.

A line of one or two words says too little by itself: "Yes." stands in many
stories.  It is compared together with the line before it, so the rest of a
notice goes with its beginning, and by itself only as the last line of a text
of several lines, where notices and links stand.

A template recurs when it stands in many different texts.  Texts that are
copies of each other, edited ones included, count as one: the paragraphs of a
text copied a thousand times are not boilerplate, a footer under a thousand
texts is, however often one of them is copied.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from kirana.llm.near_copies import near_copies
from kirana.llm.words import SPACES, mix, run_hashes, split_table, text_chunks, word_spans
from kirana.session import ensure_checkpoint_dir

DEPTH = 6
FEWEST_WORDS = 3
LAST_LINE = np.uint64(0x5BD1E995)
BROADCAST_TEMPLATES = 1_000
VARIABLE_MARKS = b"0123456789@/=_\\"
WORDS = split_table(SPACES)


def parsed_lines(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """(row, line number, template) of each line with words; short lines can have two templates or none."""
    folded = WORDS[data]
    row, start, end = word_spans(folded > 0, offsets)
    marks = np.concatenate([[0], np.cumsum(np.isin(data, np.frombuffer(VARIABLE_MARKS, np.uint8)))])
    spelt = run_hashes(folded, start, end)
    constant = marks[end] == marks[start]
    word = np.where(constant, spelt, np.uint64(0))
    breaks = np.concatenate([[0], np.cumsum(data == ord("\n"))])
    line = breaks[start] + row
    first = np.flatnonzero(np.concatenate([[True], line[1:] != line[:-1]])) if len(line) else np.zeros(0, np.int64)
    count = np.diff(np.append(first, len(line)))
    deep = first + np.minimum(count, DEPTH)
    constants = np.concatenate([[0], np.cumsum(constant)])
    whole = run_hashes(spelt, first, first + count)
    template = np.where(constants[deep] > constants[first], run_hashes(word, first, deep) * np.uint64(31) + count.astype(np.uint64), whole)
    row, number = row[first], line[first] - breaks[offsets[row[first]]] - row[first]
    long = count >= FEWEST_WORDS
    follows = np.zeros(len(row), bool)
    follows[1:] = row[1:] == row[:-1]
    last = follows & np.append(row[1:] != row[:-1], True)[: len(row)]
    noticed = np.flatnonzero(~long & follows & np.append(False, long[:-1])[: len(row)])
    ending = np.flatnonzero(~long & last)
    at = np.concatenate([np.flatnonzero(long), noticed, ending])
    found = np.concatenate([template[long], mix(template[noticed - 1] ^ mix(whole[noticed])), mix(whole[ending] ^ LAST_LINE)])
    return row[at], number[at], found


def _line_rows(keyed: DataFrame) -> DataFrame:
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at, data, offsets in text_chunks(batch.column("text")):
                row, number, template = parsed_lines(data, offsets)
                keys = [batch.column(c).take(pa.array(row + at)) for c in ("row_key", "text_key")]
                yield pa.RecordBatch.from_arrays([*keys, pa.array(number, pa.int32()), pa.array(template.view(np.int64))], ["row_key", "text_key", "line", "template"])

    return keyed.select("row_key", "text_key", "text").mapInArrow(run, "row_key long, text_key long, line int, template long")


def recurring_templates(lines: DataFrame, copies: DataFrame, documents: int) -> DataFrame:
    """Templates in at least ``documents`` different texts; those with one root in ``copies`` count as one."""
    apart = lines.groupBy("template", "text_key").agg(F.count("*").alias("n"))
    rooted = apart.join(copies.select(F.col("node").alias("text_key"), "root"), "text_key", "left")
    classes = rooted.groupBy("template", F.coalesce("root", "text_key").alias("class")).agg(F.sum("n").alias("n"))
    counts = classes.groupBy("template").agg(F.count("*").alias("texts"), F.sum("n").alias("lines"))
    return counts.where(F.col("texts") >= documents).select("template", "lines")


def _boilerplate_lines(lines: DataFrame, recurring: DataFrame) -> DataFrame:
    """The rows of ``lines`` whose template is in ``recurring``.

    The ``BROADCAST_TEMPLATES`` most frequent templates are looked up on each
    task, and their lines are then spread by text; any other template has too
    small a share of all lines to burden the task that gets it.
    """
    frequent = recurring.orderBy(F.desc("lines"), "template").limit(BROADCAST_TEMPLATES).select("template", F.lit(True).alias("frequent"))
    marked = lines.join(F.broadcast(frequent), "template", "left")
    spread = marked.withColumn("key", F.when(F.col("frequent"), F.col("row_key")).otherwise(F.col("template")))
    return spread.join(recurring.select(F.col("template").alias("key"), F.lit(True).alias("seen")), "key", "left").where("frequent or seen")


@F.pandas_udf(StringType())
def _without_lines(text: pd.Series, dropped: pd.Series) -> pd.Series:
    """Texts without the lines of the given numbers."""

    def rest(text: str | None, numbers: np.ndarray | None) -> str | None:
        if text is None or numbers is None:
            return text
        gone = set(numbers.tolist())
        return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

    return pd.Series([rest(*pair) for pair in zip(text, dropped)], dtype=object)


def without_boilerplate(documents: DataFrame, min_documents: int = 5) -> DataFrame:
    """``documents`` with recurring lines cut out of ``text``; rows and other columns stay.

    A text of recurring lines only becomes empty.  Null and empty texts and blank
    lines stay as they are.  Repeated rows lose the same lines.
    """
    key = F.xxhash64(F.col("doc_id"), F.col("text"))
    keyed = documents.select(key.alias("row_key"), F.xxhash64("text").alias("text_key"), "text")
    lines = _line_rows(keyed)
    # The line table is read twice: once to count, once to look up.
    ensure_checkpoint_dir(documents.sparkSession)
    recurring = recurring_templates(lines, near_copies(keyed), min_documents).checkpoint()
    found = _boilerplate_lines(lines, recurring).groupBy("row_key").agg(F.collect_set("line").alias("dropped_lines"))
    base, other = documents.alias("d"), found.alias("f")
    text = _without_lines("d.text", "f.dropped_lines").alias("text")
    keyed = F.xxhash64(F.col("d.doc_id"), F.col("d.text")) == F.col("f.row_key")
    return base.join(other, keyed, "left").select(*[text if c == "text" else F.col(f"d.`{c}`") for c in documents.columns])


def documents_without_boilerplate(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id`` and remaining ``text`` of every document."""
    return without_boilerplate(spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text"))
