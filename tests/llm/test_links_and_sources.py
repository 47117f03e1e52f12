"""Hard negatives, source divergence and MinHash classes against plain Python on made-up rows."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from kirana.llm import divergence, minhash, negatives

DOCUMENT = "doc_id long, text string, lang string, source string, node string, rank int"


def expected_negatives(rows, is_anchor, positives=5, negatives=3):
    score = lambda a, b: sum(x * y for x, y in zip(a, b))
    out = set()
    for a, (label, vector) in rows.items():
        if not is_anchor(a):
            continue
        ranked = sorted((-score(vector, v), i, name) for i, (name, v) in rows.items() if i != a)
        for best, p, name in [r for r in ranked if r[2] == label][:positives]:
            fit = [r for r in ranked if r[2] != label and 50 * -best <= 100 * -r[0] <= 95 * -best]
            out |= {(a, p, k + 1, n, -best, -s) for k, (s, n, _) in enumerate(fit[:negatives])}
    return out


@pytest.mark.parametrize("width, spread", [(3, 4), (12, 300), (2, 1 << 28)])
def test_hard_negatives_equal_a_full_search(spark, width, spread):
    rnd = random.Random(width)
    rows = {i: (i % 3, [rnd.randint(-spread, spread) for _ in range(width)]) for i in range(300)}
    rows |= {300: (1, [0] * width), 301: (9, [5]), 302: (1, []), 303: (2, rows[3][1]), 305: (0, rows[3][1])}
    table = spark.createDataFrame([(i, *r) for i, r in rows.items()], "id long, label int, vector array<long>")
    got = {tuple(r) for r in negatives.hard_negatives(table, F.col("id") % 10 < 4).collect()}
    assert got == expected_negatives(rows, lambda i: i % 10 < 4)


def test_search_stops_early_and_right():
    """One long vector component decides, so the bound drops below the best rows before all are read."""
    values = np.arange(1000.0)[:, None] * [100, 0] + np.random.default_rng(1).integers(0, 5, (1000, 2))
    block = negatives.Block(np.arange(1000), np.zeros(1000, int), values)
    read = []
    block.vectors = type("Counted", (), {"shape": values.shape, "__getitem__": lambda _, rows: read.extend(rows) or values[rows]})()
    [(_, rows, _)] = block.best(np.array([1.0, 0.01]), np.ones(1000, bool), np.array([-1]), np.array([50_000]), 3)
    assert rows.tolist() == [499, 498, 497] or rows.tolist() == [500, 499, 498]
    assert len(set(read)) == len(read) < 1000


def test_embeddings_that_take_no_part(spark):
    rows = [(1, 0, [0.5, -0.001]), (1, 0, [0.5, -0.001]), (2, None, [1.0, 1.0]), (3, 1, None), (None, 1, [1.0, 1.0]), (4, 1, [1.0, None]), (5, 1, [1.0, float("nan")]), (6, 1, [float("inf"), 1.0])]
    table = spark.createDataFrame(rows, "vec_id long, label int, embedding array<float>").withColumn("id", F.lit("x"))
    assert [tuple(r) for r in negatives.integer_rows(table).collect()] == [(1, 0, [128, -1])]
    assert negatives.hard_negatives(negatives.integer_rows(table.limit(0)), F.lit(True)).collect() == []


def expected_divergence(rows, least=3, most=200):
    lower = {i: i + 32 for i in range(65, 91)}
    documents, uses = defaultdict(Counter), defaultdict(Counter)
    for text, lang, source in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", (text or "").translate(lower))
        documents[lang or ""].update(set(terms))
        uses[lang or "", source or ""].update(terms)
    out = set()
    for lang in documents:
        kept = [t for t, n in documents[lang].items() if n >= least]
        own = {s: c for (at, s), c in uses.items() if at == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        share, usual = {s: shares(c) for s, c in own.items()}, shares(sum(own.values(), Counter()))
        apart = lambda p, q: (p - q) ** 2 // q
        for s, p in share.items():
            pairs = sorted((-sum(apart(p[t], q[t]) for t in kept), o.encode()) for o, q in share.items() if o != s)
            terms = sorted((-apart(p[t], usual[t]), t.encode()) for t in kept if own[s][t] and p[t] > usual[t])[:most]
            for part, found in (("pair", pairs), ("term", terms)):
                out |= {(lang, s, part, item.decode(), -v, k + 1) for k, (v, item) in enumerate(found)}
    return out


def test_divergence_equals_plain_counts(spark):
    rnd = random.Random(3)
    words = [f"{a}{b}" for a in "abcdé日" for b in "XYzé"] + ["12", "it's", "\x7f", "—"]
    rows = [(" ".join(rnd.choices(words, k=rnd.randint(0, 60))), rnd.choice(["en", "de"]), f"s{rnd.randint(0, 4)}") for _ in range(80)]
    rows += [(None, None, None), ("", "fr", "a"), ("un deux", "fr", "b"), ("un", None, "a"), ("un Un UN " * 400_000, "en", "long")] + [("same same", "en", "s1")] * 5
    table = spark.createDataFrame([(1, t, la, s, "x", 2) for t, la, s in rows], DOCUMENT)
    assert {tuple(r) for r in divergence.source_divergence(table, most_terms=9).collect()} == expected_divergence(rows, most=9)
    assert divergence.source_divergence(table.limit(0)).collect() == []


def test_stripes_survive_spills_and_split_batches(monkeypatch):
    monkeypatch.setattr(divergence, "SPILL_CELLS", 3)
    batch = pa.RecordBatch.from_pydict({"text": ["b a c d", "a b", "a e f g", "c a"], "lang": ["x"] * 4, "source": ["s", "t", "s", "t"]})
    spilled = list(divergence._fold(iter([batch.slice(i, 1) for i in range(4)])))
    assert len(spilled) > 1
    stripes = pa.Table.from_batches(spilled).sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()
    blocks = list(divergence._merge(2)(iter(stripes.to_batches(max_chunksize=1))))
    found = {(b["terms"][0][at.as_py()].as_py(), s.as_py()): n.as_py() for b in blocks for at, s, n in zip(b["at"][0].values, b["source"][0].values, b["uses"][0].values)}
    assert found == {("a", "s"): 2, ("a", "t"): 2, ("b", "s"): 1, ("b", "t"): 1, ("c", "s"): 1, ("c", "t"): 1}


def test_shares_are_exact_for_huge_counts():
    count, total = np.array([0, 10**12, 7 * 10**14]), np.array([10**15 + 7] * 3)
    assert divergence._shares(count, total).tolist() == [1 + 10**9 * (c + 1) // (10**15 + 7) for c in count.tolist()]


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").translate({i: i + 32 for i in range(65, 91)}))
    return frozenset(tuple(words[k : k + 3]) for k in range(max(1, len(words) - 2))) if words else frozenset()


def expected_classes(texts):
    sets, root = {i: shingles(t) for i, t in texts.items()}, {i: i for i in texts}
    similar = lambda a, b: a and b and 100 * len(a & b) >= 85 * len(a | b)
    near = [(i, j) for i in texts for j in texts if i < j and similar(sets[i], sets[j])]
    while any(root[i] != root[j] for i, j in near):
        for i, j in near:
            root[i] = root[j] = min(root[i], root[j])
    return {(i, len(sets[i]), root[i]) for i in texts}


def edited_copies(count, length, edits, seed):
    """Texts in which a chain of single-word edits leads from each to the next."""
    rnd = random.Random(seed)
    words, out = [f"w{rnd.randrange(9999)}" for _ in range(length)], []
    for _ in range(count):
        for _ in range(edits):
            words[rnd.randrange(length)] = f"W{rnd.randrange(9999)}"
        out.append(" ".join(words))
    return out


def test_minhash_classes_equal_all_pairs(spark):
    texts = edited_copies(60, 120, 2, 1) + edited_copies(40, 60, 3, 2) + ["One two", "one TWO\n", "one", None, "", " \t", "a b c", "A b  C", "é É é É"]
    texts = dict(enumerate(texts + [texts[5] + " tail", texts[5], texts[0] * 300, texts[0] * 301]))
    table = spark.createDataFrame([(i, t, "", "", "x", 1) for i, t in texts.items()], DOCUMENT)
    assert {tuple(r) for r in minhash.near_duplicates(table).collect()} == expected_classes(texts)
    assert minhash.near_duplicates(table.limit(0)).collect() == []


def test_minhash_repeated_rows_and_ids(spark):
    """Made-up copies under one id or none."""
    a, b = edited_copies(2, 200, 1, 7)
    rows = [(1, a), (1, a), (1, "other text here"), (None, b), (None, "alone and without an id"), (0, None), (0, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string")
    got = Counter((r.doc_id, r.n_shingles, r.component_id) for r in minhash.near_duplicates(table).collect())
    assert got == {(1, 198, 1): 2, (1, 1, 1): 1, (None, 198, 1): 1, (None, 3, None): 1, (0, 0, 0): 2}


def test_groups_of_several_cells_lose_no_link(spark):
    texts = dict(enumerate(edited_copies(150, 60, 2, 4)))
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    sets = minhash._sets_of(documents, 3).withColumn("grp", F.lit(1)).dropDuplicates(["node"])
    links = minhash.exact_links(sets, 85, cell_shingles=500)
    classes = minhash.connected_components(links).groupBy("root").count().collect()
    truth = Counter(r for _, _, r in expected_classes(texts))
    assert sorted(r["count"] for r in classes) == sorted(n for n in truth.values() if n > 1)


def test_keys_with_more_texts_than_fit(monkeypatch):
    monkeypatch.setattr(minhash, "RUN_TEXTS", 8)
    rng = np.random.default_rng(2)
    base = rng.integers(0, 1 << 16, (3, minhash.SYMBOLS), dtype=np.uint16)
    rows = base[rng.integers(0, 3, 90)]
    for row in rows:
        row[rng.choice(minhash.SYMBOLS, 9, replace=False)] = rng.integers(0, 1 << 16, 9)
    batch = pa.RecordBatch.from_pydict({"key": [7] * 90, "node": list(range(90)), "signature": [r.tobytes() for r in rows]})
    found = list(minhash._connect(iter([batch.slice(i, 5) for i in range(0, 90, 5)])))
    root = list(range(90))
    links = [(a.as_py(), b.as_py()) for f in found for a, b in zip(f["a"], f["b"])]
    while any(root[a] != root[b] for a, b in links):
        for a, b in links:
            root[a] = root[b] = min(root[a], root[b])
    assert len(set(root)) == 3
