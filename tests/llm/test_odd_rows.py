"""Every text operator on empty tables, null and empty texts, repeated rows and clashing columns."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from kirana.llm import contamination, lines, pages, passages, quality, rules, secrets, simhash, toxicity

CLASHING = ["score", "label", "key", "row_key", "template", "line", "dropped_lines", "w", "words", "bucket", "good", "n", "a", "b", "mask", "simhash", "component_id", "least", "root", "at", "until", "base", "found", "tokens", "ratios", "item_id"]
LONG = "many plain words stand here in one line " * 5_000
TEXTS = [None, "", " \n\t ", "one", "two words", "a tie\na tie", "é ü 日本 \U0001f600 \x00 end", LONG]


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame([(i, i % 2, i % 2) for i in range(8)], "doc_id long, quality int, toxic int")


@pytest.fixture(scope="module")
def benchmark(spark):
    return spark.createDataFrame([(1, "seven quiet owls watch the old river at night"), (2, None), (3, "")], "item_id long, text string")


def operators(labels, benchmark):
    trusted = labels.where("quality = 1").select("doc_id")
    return {
        "toxicity": lambda d: toxicity.score(d, toxicity.fit(d, labels)),
        "quality": lambda d: quality.score(d, quality.fit(d, labels)),
        "keep_good": lambda d: quality.keep_good(d, quality.fit(d, labels.limit(0))),
        "rules": lambda d: rules.judge(d, trusted),
        "lines": lines.without_boilerplate,
        "secrets": lambda d: secrets.find_secrets(d, secrets.training_tokens(d)),
        "simhash": simhash.near_duplicates,
        "clean": lambda d: contamination.without_contamination(d, benchmark),
    }


NAMES = ["toxicity", "quality", "keep_good", "rules", "lines", "secrets", "simhash", "clean"]


@pytest.mark.parametrize("name", NAMES)
def test_row_for_row(spark, labels, benchmark, name):
    """Each row gives one row, repeated ones too, whatever else the table holds."""
    rows = [(i, t) for i, t in enumerate(TEXTS)] + [(3, "one"), (3, "one"), (None, "no id")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").withColumns({c: F.lit("x") for c in CLASHING})
    got = operators(labels, benchmark)[name](docs)
    assert sorted((r.doc_id is None, r.doc_id or 0) for r in got.select("doc_id").collect()) == sorted((i is None, i or 0) for i, _ in rows)


@pytest.mark.parametrize("name", NAMES)
def test_empty_table(spark, labels, benchmark, name):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert operators(labels, benchmark)[name](docs).count() == 0


def test_operators_that_report_finds_only(spark, benchmark):
    docs = spark.createDataFrame([(i, t) for i, t in enumerate(TEXTS)] + [(None, "no id")], "doc_id long, text string").withColumns({c: F.lit("x") for c in CLASHING})
    for table in (docs, docs.limit(0)):
        assert contamination.find_contamination(table, benchmark).count() == 0
        assert contamination.find_contamination(table, benchmark.limit(0)).count() == 0
        assert passages.repeated_passages(table).count() == 0


def test_pages_without_articles(spark):
    table = spark.createDataFrame([(1, "u", None), (1, "u", None), (2, None, ""), (None, "u", "<p>text"), (4, "u", "<" * 50_000)], "page_id long, url string, html string").withColumn("text", F.lit("x"))
    got = pages.main_text(table, pages.fit(table)).collect()
    assert sorted((r.page_id or 0, r.text[:5]) for r in got) == [(0, "text"), (1, ""), (1, ""), (2, ""), (4, "<<<<<")]
    assert pages.main_text(table.limit(0), pages.fit(table.limit(0))).count() == 0
