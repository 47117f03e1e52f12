"""Quality rules from built-in functions: text statistics and a likelihood ratio.

The ratio asks whether a text reads like trusted text or like the raw corpus.
Words and word pairs are hashed into a fixed number of buckets; bucket shares
among trusted documents and among all documents give every n-gram a log
ratio, and a text's mean over its n-grams decides.  All documents count in
the raw shares and each is judged by the same threshold, without sampling.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.labelled import is_held_out

SPACES = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
BUCKETS = 1 << 14
TRUSTED = 20_000


def words(text: Column) -> Column:
    """Runs of anything but ASCII white space; none for a null text."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(" \t\n\x0b\x0c\r"))
    return F.when(trimmed == "", F.array().cast("array<string>")).otherwise(F.split(trimmed, SPACES))


def n_repeat_words(row: str = "w") -> tuple[Column, Column, Column]:
    """Steps that count words in three-word windows found twice or more in ``row``.

    A window becomes one number, 40 bits of its hash above 24 bits of its
    place, so that sorting plain numbers puts equal windows side by side.
    Neighbours of equal hash are compared word by word.
    """
    windows = F.expr(f"transform(slice({row}, 1, greatest(size({row}) - 2, 0)), (a, i) -> shiftleft(xxhash64(a, {row}[i + 1], {row}[i + 2]), 24) + i)")
    place = "cast({0} & 16777215 as int)"
    a, b = place.format("x"), place.format("sorted_windows[i + 1]")
    same = " and ".join(f"{row}[{a} + {k}] = {row}[{b} + {k}]" for k in range(3))
    # Places of windows equal to their right neighbour, and of those neighbours.
    pairs = F.expr(
        f"sort_array(array_distinct(flatten(transform(filter(transform(sorted_windows, (x, i) -> "
        f"if(i + 1 < size(sorted_windows) and shiftright(x, 24) = shiftright(sorted_windows[i + 1], 24) and {same}, array({a}, {b}), null)), p -> p is not null), p -> p))))"
    )
    covered = F.expr("cast(aggregate(repeats, named_struct('n', 0, 'upto', 0), (s, p) -> named_struct('n', s.n + p + 3 - greatest(s.upto, p), 'upto', p + 3), s -> s.n) as long)")
    return F.sort_array(windows), pairs, covered


def text_statistics(documents: DataFrame) -> DataFrame:
    """``documents`` columns ``doc_id`` and ``w`` (words) with the base statistics.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``;
    ``n_dup_lines``, lines with a word that equal an earlier line;
    ``n_repeat_words``, words in three-word windows found twice or more.
    Null texts count as empty.
    """
    text = F.coalesce("text", F.lit(""))
    lines = F.filter(F.split(text, "\n", -1), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    windows, repeats, covered = n_repeat_words()
    return (
        documents.select(
            "doc_id",
            words(F.col("text")).alias("w"),
            (F.length(text) - F.length(reduce(lambda t, c: F.replace(t, F.lit(c), F.lit("")), SYMBOLS, text))).cast("long").alias("n_symbols"),
            lines.alias("lines"),
        )
        .withColumns({"sorted_windows": windows, "word_chars": F.length(F.array_join("w", "")).cast("long"), "n_words": F.size("w").cast("long"), "n_dup_lines": (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long")})
        .withColumn("repeats", repeats)
        .select("doc_id", "w", "n_words", "word_chars", "n_symbols", "n_dup_lines", covered.alias("n_repeat_words"))
    )


def bucket(*gram: str) -> str:
    """SQL for the bucket, from 0, of an n-gram."""
    return f"cast(pmod(xxhash64({', '.join(gram)}), {BUCKETS}) as int)"


def bucket_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of each bucket's share in trusted documents to its share in all.

    ``trusted`` holds the ``doc_id`` of at most TRUSTED documents, so it is
    broadcast.  Counts are smoothed by one.
    """
    marked = documents.select("doc_id", "text").join(F.broadcast(trusted.withColumn("good", F.lit(1))), "doc_id", "left").select(words(F.col("text")).alias("w"), F.coalesce("good", F.lit(0)).alias("good"))
    # Outer explodes keep the optimiser from computing the words twice, once to see whether there are any.
    placed = marked.select(F.posexplode_outer("w").alias("i", "a"), "w", "good")
    pair = F.when(F.expr("i + 1 < size(w)"), F.expr(bucket("a", "w[i + 1]")))
    hashed = placed.select(F.explode_outer(F.array(F.when(F.col("a").isNotNull(), F.expr(bucket("a"))), pair)).alias("bucket"), "good")
    counts = hashed.where("bucket is not null").groupBy("bucket").agg(F.count("*").alias("n"), F.sum("good").alias("good"))
    total = counts.agg(F.sum("n").alias("n_all"), F.sum("good").alias("good_all"))
    ratio = F.log((F.col("good") + 1) / (F.col("good_all") + BUCKETS)) - F.log((F.col("n") + 1) / (F.col("n_all") + BUCKETS))
    out = [0.0] * BUCKETS
    for r in counts.crossJoin(F.broadcast(total)).select("bucket", ratio.alias("ratio")).collect():
        out[r.bucket] = r.ratio
    return out


def judge(documents: DataFrame, trusted: DataFrame, threshold: float = -0.06) -> DataFrame:
    """Statistics and verdict of every row, repeated rows included.

    ``base_failed``: fewer than 50 words, or more than half of the words in
    repeated windows.  ``ratio`` is the mean log ratio of the text's n-grams,
    0 without any.  ``kept`` is true if the base rules hold and ``ratio`` is
    ``threshold`` or more.
    """
    ratios = F.array(*[F.lit(float(r)) for r in bucket_ratios(documents, trusted)])
    measured = text_statistics(documents).withColumn("ratios", ratios)
    pair = f"if(i + 1 < size(w), ratios[{bucket('a', 'w[i + 1]')}], 0D)"
    mean = F.expr(f"aggregate(transform(w, (a, i) -> ratios[{bucket('a')}] + {pair}), 0D, (s, x) -> s + x) / greatest(2 * size(w) - 1, 1)")
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    return (
        measured.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", failed.alias("base_failed"), mean.alias("ratio"))
        .withColumn("kept", ~F.col("base_failed") & (F.col("ratio") >= threshold))
    )


def document_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rules over the documents table; good labelled documents outside the held-out fold are the trusted ones."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    good = labels.where((F.col("quality") == 1) & ~is_held_out(F.col("doc_id")) & F.col("doc_id").isNotNull())
    trusted = good.select("doc_id").distinct().orderBy(F.xxhash64("doc_id")).limit(TRUSTED)
    return judge(spark.read.parquet(f"{folder}/documents.parquet"), trusted)
