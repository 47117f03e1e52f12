"""Passages behind one hot prefix, tables of numbers, short notices and furniture inside articles; all texts are made up."""

from __future__ import annotations

import hashlib
import random
import time

import numpy as np

from kirana.llm import lines, pages, passages, secrets


def test_passages_behind_a_prefix_that_many_suffixes_share(spark):
    """Pairs agree in the words before a hot passage, and everyone in the passage itself."""
    rnd = random.Random(8)
    some = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    hot, texts = some(passages.PREFIX + 8), []
    for _ in range(120):
        before = some(16)
        texts += [[*some(20), *before, *hot, *some(30)] for _ in range(2)]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rnd.sample(texts, len(texts)))], "doc_id long, text string")
    whole = {tuple(r) for r in passages.repeated_passages(table).collect()}
    assert len(whole) == len(texts)
    assert {tuple(r) for r in passages.repeated_passages(table, long_run=20).collect()} == whole


def test_small_batches_lose_no_passage(spark):
    """The same, with suffixes of one prefix spread over many Arrow batches."""
    rnd = random.Random(9)
    some = lambda n: [f"w{rnd.randrange(10**6)}" for _ in range(n)]
    hot, texts = some(passages.PREFIX + 8), []
    for _ in range(60):
        before = some(16)
        texts += [[*some(20), *before, *hot, *some(30)] for _ in range(2)]
    table = spark.createDataFrame([(i, " ".join(words)) for i, words in enumerate(rnd.sample(texts, len(texts)))], "doc_id long, text string")
    size = spark.conf.get("spark.sql.execution.arrow.maxRecordsPerBatch")
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", "25")
    try:
        assert {r.doc_id for r in passages.repeated_passages(table, long_run=30).collect()} == set(range(len(texts)))
    finally:
        spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", size)


def _words(rnd, n):
    return " ".join("".join(rnd.choices("abcdefgh", k=6)) for _ in range(n))


def test_number_tables_stay_and_short_notices_go(spark):
    rnd = random.Random(1)
    table = lambda: [" ".join(str(rnd.randrange(10**6)) for _ in range(3)) for _ in range(4)]
    texts = {i: "\n".join([_words(rnd, 12), *table(), "Yes.", _words(rnd, 9), "Read more"]) for i in range(200)}
    texts |= {1000 + i: "Hello there" for i in range(50)}
    rows = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    got = {r.doc_id: r.text for r in lines.without_boilerplate(rows).collect()}
    assert got == {i: t.removesuffix("\nRead more") for i, t in texts.items()}


def test_a_text_of_boilerplate_lines_takes_seconds(spark):
    rnd, footer = random.Random(2), "the same footer line stands here"
    rows = [(i, _words(rnd, 10) + f"\n{footer}" * (300_000 if i == 0 else 1)) for i in range(9)]
    began = time.time()
    got = lines.without_boilerplate(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert not any(footer in r.text for r in got) and time.time() - began < 60


STORY = ["The title of it", "First paragraph of the story with many plain words in it.", "Second paragraph goes on about the same thing as before.", "The third one ends the story with some more words."]
INSIDE = ['<div class="ad"><p>Buy this cheap thing now</p></div>', "<form><p>Subscribe with your mail</p></form>", '<section class="comments"><p>Great story</p><p>Me too, thanks</p></section>']


def test_furniture_inside_the_article_is_no_text(spark, sf001):
    model = pages.fit(spark.read.parquet(f"{sf001}/pages.parquet"))
    article = "".join(f"<p>{p}</p>{extra}" for p, extra in zip(STORY, ["", *INSIDE]))
    html = f"<html><body><nav><ul><li>Home</li><li>About us</li></ul></nav><article>{article}</article><footer>Imprint</footer></body></html>"
    rows = spark.createDataFrame([(1, "u", html)], "page_id long, url string, html string")
    assert pages.main_text(rows, model).first().text == " ".join(STORY)


def test_long_pages_teach_too(spark):
    rnd = random.Random(3)
    page = lambda: f"<body><nav>{''.join(f'<li>{_words(rnd, 2)}</li>' for _ in range(30))}</nav><article>{''.join(f'<p>{_words(rnd, 20)}</p>' for _ in range(90))}</article></body>"
    rows = spark.createDataFrame([(i, "u", page()) for i in range(40)], "page_id long, url string, html string")
    model = pages.fit(rows)
    kept = model.article_blocks([pages.block_vectors(pages.leaf_blocks(r.html)) for r in rows.take(5)])
    assert np.mean([k == [False] * 30 + [True] * 90 for k in map(list, kept)]) == 1


def test_secret_scan_is_linear_in_a_text(spark):
    """One random token of 600,000 characters, and a list of 6,000 file digests with a random name each; none is real."""
    rnd = random.Random(4)
    token = lambda n: "".join(rnd.choices(secrets.ALPHABET[:62], k=n))
    digests = "\n".join(f"{hashlib.sha256(str(i).encode()).hexdigest()} {token(40)}" for i in range(6_000))
    samples = spark.createDataFrame([(token(60), True) for _ in range(3_000)] + [(secrets.ALPHABET, False)] * 200, "token string, random boolean")
    table = spark.createDataFrame([(1, f"é {token(600_000)} end"), (2, digests)], "doc_id long, text string")
    begun = time.monotonic()
    found = {r.doc_id: (r.base, r.found) for r in secrets.find_secrets(table, samples).collect()}
    assert time.monotonic() - begun < 60
    assert [(s.start, s.end) for s in found[1][1]] == [(2, 600_002)]
    assert [(s.start, s.end) for s in found[2][0]] == [(106 * i, 106 * i + 64) for i in range(6_000)]
    assert len(found[2][1]) == 12_000


def test_random_tokens_that_touch_a_certain_secret_are_left_out(spark):
    span = lambda start, end, kind: (start, {"assign": 0, "access": 1, "hex": 2, "random": 3}[kind], end, kind, "x")
    certain = [span(0, 50, "assign"), span(10, 20, "hex"), span(100, 120, "hex")]
    likely = [span(30, 40, "random"), span(50, 70, "random"), span(80, 101, "random"), span(120, 140, "random")]
    read = spark.createDataFrame([(1, certain, likely), (2, [], likely), (3, certain, [])], f"doc_id long, base {secrets.SPANS}, likely {secrets.SPANS}")
    found = {r.doc_id: [s.start for s in r.found] for r in secrets.without_overlaps(read).collect()}
    assert found == {1: [0, 10, 50, 100, 120], 2: [30, 50, 80, 120], 3: [0, 10, 100]}
