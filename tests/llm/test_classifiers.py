"""Held-out accuracy of the trained models, and what the folds keep apart."""

from __future__ import annotations

import zlib

import numpy as np
import pytest

from kirana.llm import pages, quality, toxicity


def held_out(spark, folder, scores, label):
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    rows = scores.where("held_out").join(labels, "doc_id").select("score", "predicted", label).toPandas()
    return rows["score"].to_numpy(), rows["predicted"].to_numpy(), rows[label].to_numpy()


@pytest.fixture(scope="module")
def folder(data_dir):
    return f"{data_dir}/sf0.1"


def test_toxicity_on_unseen_documents(spark, folder):
    scores = toxicity.toxicity_scores(spark, folder)
    score, predicted, truth = held_out(spark, folder, scores, "toxic")
    assert (predicted == truth).mean() > 0.97
    assert np.median(score[truth == 1]) > 0.9 > 0.2 > np.median(score[truth == 0])
    for r in scores.limit(50).collect():
        assert r.held_out == (zlib.crc32(str(r.doc_id).encode()) % 3 == 1)


def test_quality_on_unseen_documents(spark, folder):
    _, predicted, truth = held_out(spark, folder, quality.quality_scores(spark, folder), "quality")
    assert (predicted == truth).mean() > 0.98


def test_pairs_count_for_more_than_their_terms():
    """Terms that are harmless alone and harmful together: no linear model tells them apart."""
    rng = np.random.default_rng(1)
    x = (rng.random((600, 4)) < 0.5).astype(np.float32)
    y = x[:, 0] * x[:, 1] + (1 - x[:, 0]) * (1 - x[:, 1])
    model = toxicity._descend(x, y.astype(np.float32), np.arange(4), rank=4, steps=400)
    row, term = np.nonzero(x)
    assert ((model.scores(row, term, len(y)) > 0.5) == y).mean() > 0.95


def test_fit_keeps_terms_that_count_only_as_a_pair(spark):
    """Each of two made-up words is as common in toxic texts as in others; one without the other never is toxic."""
    rng = np.random.default_rng(3)
    rows = []
    for i in range(2_000):
        first, second = map(bool, rng.random(2) < 0.5)
        words = [*(f"filler{chr(97 + k)}" for k in rng.integers(0, 26, 8)), *["grumbu"] * first, *["wazzik"] * second]
        rows.append((i, " ".join(rng.permutation(words)), int(first == second)))
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = toxicity.score(table, toxicity.fit(table.select("doc_id", "text"), table.select("doc_id", "toxic"))).collect()
    truth = {r[0]: r[2] for r in rows}
    unseen = [r for r in scores if zlib.crc32(str(r.doc_id).encode()) % 3 == 1]
    assert np.mean([(r.score > 0.5) == truth[r.doc_id] for r in unseen]) > 0.95


def test_one_class_only(spark):
    docs = spark.createDataFrame([(1, "a b"), (2, "c d")], "doc_id long, text string")
    labels = spark.createDataFrame([(1, 1, 0), (2, 1, 0)], "doc_id long, quality int, toxic int")
    assert {r.score > 0.5 for r in quality.score(docs, quality.fit(docs, labels)).collect()} == {True}
    assert {r.score < 0.01 for r in toxicity.score(docs, toxicity.fit(docs, labels)).collect()} == {True}


# Invented page with the usual furniture, its parts named by classes only.
PAGE = """<html><head><title>t</title><script>var a="</p>";</script></head><body><div class="cookie-notice">We use cookies</div>
<div id="menu"><a href=x>Home</a> <a>News</a></div><div class="content"><h1>Big &amp; new</h1><p>First para<b>graph</b> here with
several words to read.</p><p>Second&nbsp;one, also a sentence with words.</p></div><div class="comments"><p>Nice post</p></div>
<aside>Related</aside><form><label>Mail</label><input></form><footer>&copy; 2020</footer></body></html>"""


def test_main_text(spark, folder):
    table = spark.read.parquet(f"{folder}/pages.parquet")
    model = pages.fit(table)
    page = spark.createDataFrame([(1, "u", PAGE)], "page_id long, url string, html string")
    text = "Big & new First paragraph here with several words to read. Second one, also a sentence with words."
    assert [(r.text, r.n_chars) for r in pages.main_text(page, model).collect()] == [(text, len(text))]
    for r in pages.main_text(table, model).join(table.select("page_id", "html"), "page_id").limit(300).collect():
        inside = [t for path, t in pages.leaf_blocks(r.html) if any(names[0] == "article" for names in path)]
        assert r.text == " ".join(inside)
