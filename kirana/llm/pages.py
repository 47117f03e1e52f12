"""Main text of web pages, labelled block by block by a recurrent network.

A page is read as a sequence of leaf blocks: the text between two tags that
start a new line, with the path of open elements above it.  A bidirectional
LSTM reads each block's path, words and length in the company of all blocks
before and after it, and says which belong to the article.

The network learns from pages whose own markup tells: blocks inside an
``article`` or ``main`` element are the text, but for adverts, comments, forms
and the like inside it, and the others are not.  In half of
the examples the telling elements are renamed to other usual ones, and page
furniture is put inside the article, so that plain markup works, too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache
from html import unescape
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kirana.llm.words import letter_table, run_hashes, text_chunks, word_spans

MARKUP = re.compile(r"<!--.*?(?:-->|$)|<(script|style|noscript|template|title|textarea|select|button|svg)\b.*?(?:</\1\s*>|$)|<(/?)([a-zA-Z][a-zA-Z0-9]*)([^>]*)(?:>|$)|<[!?][^>]*(?:>|$)", re.S | re.I)
NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)
INLINE = frozenset("a abbr b bdi bdo cite code data del dfn em font i ins kbd label mark q s samp small span strong sub sup time tt u var wbr".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
NO_NESTING = frozenset("p li dt dd tr td th option".split())
ARTICLE = frozenset(("article", "main"))
TEXT_NAMES = (("article",), ("main",), ("div", "content"), ("div", "post", "body"), ("section", "story"), ("div", "entry"), ("div", "article", "text"))
FURNITURE_NAMES = (
    ("nav",), ("header",), ("footer",), ("aside",), ("form",), ("div", "menu"), ("div", "sidebar"), ("div", "footer"), ("div", "header"), ("div", "ad"), ("div", "ads", "banner"),
    ("div", "promo"), ("div", "cookie", "notice"), ("section", "comments"), ("div", "comment"), ("div", "related"), ("div", "newsletter"), ("div", "share", "social"), ("ul", "breadcrumb"),
)
# What marks furniture wherever it stands; an article may have a header of its own.
FURNITURE = frozenset(name for names in FURNITURE_NAMES for name in names) - {"div", "section", "ul", "header"}
PATH_WIDTH, WORD_WIDTH, HIDDEN = 96, 24, 16
WIDTH = PATH_WIDTH + WORD_WIDTH + 2
EXAMPLE_BLOCKS = 80


def leaf_blocks(html: str) -> list[tuple[tuple[tuple[str, ...], ...], str]]:
    """(path, text) of each block with text, in page order.

    A path holds the different open elements, however deep, and the innermost
    one last, each as its tag and the words of its class, id and role.  Scripts, styles, forms' fields and comments are no text.
    Inline elements don't split a word.  Character references are decoded and
    white space becomes one space.
    """
    out, open_, text = [], [], []
    # The different elements around each open one, and around the next.
    around = [()]

    def flush() -> None:
        joined = " ".join(unescape("".join(text)).split())
        if joined:
            out.append(((*around[-2], open_[-1]) if open_ else (), joined))
        text.clear()

    at = 0
    for m in MARKUP.finditer(html):
        text.append(html[at : m.start()])
        at = m.end()
        tag = (m[3] or "").lower()
        if tag == "br":
            text.append(" ")
        if not tag or tag in INLINE or tag == "br":
            continue
        flush()
        if m[2]:
            places = [i for i, names in enumerate(open_) if names[0] == tag]
            if places:
                del open_[places[-1] :], around[places[-1] + 1 :]
        elif tag not in VOID:
            if tag in NO_NESTING and open_ and open_[-1][0] == tag:
                open_.pop()
                around.pop()
            names = " ".join("".join(x) for x in NAMES.findall(m[4])) if m[4] else ""
            open_.append((tag, *re.findall("[a-z]+", names.lower())))
            around.append(around[-1] if open_[-1] in around[-1] else (*around[-1], open_[-1]))
    text.append(html[at:])
    flush()
    return out


@lru_cache(maxsize=50_000)
def _path_vector(path: tuple[tuple[str, ...], ...]) -> np.ndarray:
    out = np.zeros(PATH_WIDTH, np.float32)
    for names in path:
        for name in names:
            out[crc32(name.encode()) % PATH_WIDTH] = 1
    return out


def block_vectors(blocks: list[tuple[tuple[tuple[str, ...], ...], str]]) -> np.ndarray:
    """One row a block: hashed path names, hashed words by share, length and letter share."""
    out = np.zeros((len(blocks), WIDTH), np.float32)
    if blocks:
        out[:, :PATH_WIDTH] = [_path_vector(path) for path, _ in blocks]
    for first, data, offsets in text_chunks(pa.array([t for _, t in blocks], pa.string())):
        n = len(offsets) - 1
        folded = letter_table()[data]
        row, start, end = word_spans(folded > 0, offsets)
        word = (run_hashes(folded, start, end) % np.uint64(WORD_WIDTH)).astype(np.int64)
        count = np.bincount(row * WORD_WIDTH + word, minlength=n * WORD_WIDTH).reshape(n, WORD_WIDTH)
        out[first : first + n, PATH_WIDTH:-2] = count / np.maximum(count.sum(1, keepdims=True), 1)
        out[first : first + n, -2] = np.log1p(count.sum(1)) / 4
        out[first : first + n, -1] = np.add.reduceat(np.append(folded > 0, False), offsets[:-1]) / np.maximum(np.diff(offsets), 1)
    return out


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * x)


def _reversed(x: np.ndarray, size: np.ndarray) -> np.ndarray:
    """Each sequence of a padded (page, block, value) array backwards, the padding still last."""
    at = np.arange(x.shape[1])
    return np.take_along_axis(x, np.where(at < size[:, None], size[:, None] - 1 - at, at)[:, :, None], 1)


def _run(x: np.ndarray, w: np.ndarray, u: np.ndarray, b: np.ndarray, learning: bool) -> tuple[np.ndarray, list]:
    """LSTM states of a (page, block, value) array and, when ``learning``, what the way back needs."""
    pages, steps, _ = x.shape
    inputs = x @ w + b
    h = c = np.zeros((pages, HIDDEN), np.float32)
    states, trace = np.empty((pages, steps, HIDDEN), np.float32), []
    for t in range(steps):
        z = inputs[:, t] + h @ u
        gates, new = _sigmoid(z[:, : 3 * HIDDEN]), np.tanh(z[:, 3 * HIDDEN :])
        i, f, o = gates[:, :HIDDEN], gates[:, HIDDEN : 2 * HIDDEN], gates[:, 2 * HIDDEN :]
        before, c = c, f * c + i * new
        bent = np.tanh(c)
        if learning:
            trace.append((h, before, i, f, o, new, bent))
        h = o * bent
        states[:, t] = h
    return states, trace


def _run_back(x: np.ndarray, u: np.ndarray, trace: list, error: np.ndarray) -> list[np.ndarray]:
    """Gradients of the three weights from the error at each state."""
    pages, steps, _ = x.shape
    dz = np.empty((pages, steps, 4 * HIDDEN), np.float32)
    du = np.zeros_like(u)
    dh = dc = np.zeros((pages, HIDDEN), np.float32)
    for t in reversed(range(steps)):
        h, before, i, f, o, new, bent = trace[t]
        dh = dh + error[:, t]
        dc = dc + dh * o * (1 - bent**2)
        dz[:, t] = np.concatenate([dc * new * i * (1 - i), dc * before * f * (1 - f), dh * bent * o * (1 - o), dc * i * (1 - new**2)], 1)
        du += h.T @ dz[:, t]
        dh, dc = dz[:, t] @ u.T, dc * f
    flat = dz.reshape(-1, 4 * HIDDEN)
    return [x.reshape(len(flat), -1).T @ flat, du, flat.sum(0)]


@dataclass(frozen=True)
class BlockLabeller:
    """Weights of the two directions and of the output; none at all keeps every block."""

    weights: tuple[np.ndarray, ...]

    def article_blocks(self, pages: list[np.ndarray]) -> list[np.ndarray]:
        """For each page's block vectors, which blocks are the article's."""
        if not self.weights:
            return [np.ones(len(p), bool) for p in pages]
        out: list[np.ndarray] = [np.zeros(0, bool)] * len(pages)
        order = sorted((i for i, p in enumerate(pages) if len(p)), key=lambda i: len(pages[i]))
        while order:
            # Pages of like length run together, as many as fit in a bounded array.
            n = len(pages[order[-1]])
            group = [order.pop() for _ in range(min(len(order), max(1, 20_000 // n)))]
            x, size = _padded([pages[i] for i in group])
            logit = _forward(self.weights, x, size)[0]
            for k, i in enumerate(group):
                out[i] = logit[k, : size[k]] > 0
        return out


def _padded(pages: list[np.ndarray]) -> tuple[np.ndarray, np.ndarray]:
    size = np.array([len(p) for p in pages])
    x = np.zeros((len(pages), size.max(), WIDTH), np.float32)
    for k, p in enumerate(pages):
        x[k, : len(p)] = p
    return x, size


def _forward(weights: tuple[np.ndarray, ...], x: np.ndarray, size: np.ndarray, learning: bool = False) -> tuple:
    turned = _reversed(x, size)
    ahead, one = _run(x, *weights[:3], learning)
    back, two = _run(turned, *weights[3:6], learning)
    both = np.concatenate([ahead, _reversed(back, size)], 2)
    return both @ weights[6] + weights[7], both, turned, one, two


def _train(pages: list[np.ndarray], labels: list[np.ndarray], steps: int = 160, together: int = 96) -> BlockLabeller:
    rng = np.random.default_rng(5)
    theta = [rng.normal(0, 0.1, s).astype(np.float32) for s in 2 * [(WIDTH, 4 * HIDDEN), (HIDDEN, 4 * HIDDEN), (4 * HIDDEN,)] + [(2 * HIDDEN,), ()]]
    theta = [np.asarray(t, np.float32) for t in theta]
    first, second = [np.zeros_like(t) for t in theta], [np.zeros_like(t) for t in theta]
    for step in range(1, steps + 1):
        chosen = rng.choice(len(pages), min(together, len(pages)), replace=False)
        x, size = _padded([pages[i] for i in chosen])
        y = np.zeros(x.shape[:2], np.float32)
        for k, i in enumerate(chosen):
            y[k, : size[k]] = labels[i]
        logit, both, turned, one, two = _forward(tuple(theta), x, size, learning=True)
        real = np.arange(x.shape[1]) < size[:, None]
        error = (_sigmoid(logit) - y) * real / real.sum()
        spread = (error[:, :, None] * theta[6]).astype(np.float32)
        grads = [*_run_back(x, theta[1], one, spread[:, :, :HIDDEN]), *_run_back(turned, theta[4], two, _reversed(spread[:, :, HIDDEN:], size))]
        grads += [(error[:, :, None] * both).sum((0, 1)), error.sum()]
        for i, g in enumerate(grads):
            g = np.clip(g, -1, 1)
            first[i] = 0.9 * first[i] + 0.1 * g
            second[i] = 0.99 * second[i] + 0.01 * g * g
            theta[i] = (theta[i] - 0.02 * (first[i] / (1 - 0.9**step)) / (np.sqrt(second[i] / (1 - 0.99**step)) + 1e-8)).astype(np.float32)
    return BlockLabeller(tuple(theta))


def _renamed(blocks: list, inside: np.ndarray, rng: np.random.Generator) -> tuple[list, np.ndarray]:
    """The page with other usual names for its parts, and half of its furniture moved between the article's blocks."""
    text = TEXT_NAMES[rng.integers(len(TEXT_NAMES))]
    out, moved, names, within, previous = [], [], None, False, None
    for (path, words), is_text in zip(blocks, inside):
        if is_text:
            out.append(((tuple(text if n[0] in ARTICLE else n for n in path), words), True))
            continue
        if path[:-1] != previous:
            names, within = FURNITURE_NAMES[rng.integers(len(FURNITURE_NAMES))], rng.random() < 0.5
            if within:
                moved.append([])
        previous = path[:-1]
        last = (path[-1:], (("p",),), (("li",),), ())[rng.integers(4)]
        block = (("html",), ("body",), *((text,) if within else ()), names, *last), words
        (moved[-1] if within else out).append((block, False))
    for part in moved:
        texts = [i for i, (_, is_text) in enumerate(out) if is_text]
        at = texts[rng.integers(len(texts))] + 1
        out[at:at] = part
    return [block for block, _ in out], np.array([is_text for _, is_text in out], bool)


def _is_text(path: tuple[tuple[str, ...], ...]) -> bool:
    """Whether a block's own markup makes it part of the article."""
    return any(n[0] in ARTICLE for n in path) and not any(FURNITURE.intersection(n) for n in path)


def fit(pages: DataFrame, sample: int = 600) -> BlockLabeller:
    """Learn from at most ``sample`` pages, those with the lowest id hashes.

    Pages without an ``article`` or ``main`` element teach nothing; if no page
    has one, every block is kept.
    """
    chosen = pages.select("page_id").where("page_id is not null").distinct().orderBy(F.xxhash64("page_id")).limit(sample)
    examples, labels = [], []
    rng = np.random.default_rng(9)
    for r in pages.select("page_id", "html").join(F.broadcast(chosen), "page_id").orderBy("page_id", "html").toLocalIterator():
        blocks = leaf_blocks(r.html or "")
        inside = np.array([_is_text(path) for path, _ in blocks], bool)
        if not inside.any():
            continue
        for page, label in ((blocks, inside), _renamed(blocks, inside, rng)):
            vectors = block_vectors(page)
            # A long page is learned from piece by piece.
            for at in range(0, len(label), EXAMPLE_BLOCKS):
                examples.append(vectors[at : at + EXAMPLE_BLOCKS])
                labels.append(label[at : at + EXAMPLE_BLOCKS])
    return _train(examples, labels) if examples else BlockLabeller(())


def main_text(pages: DataFrame, model: BlockLabeller) -> DataFrame:
    """``page_id``, ``url``, ``text`` and ``n_chars`` of every page, repeated rows included.

    ``text`` joins the article's blocks by one space; it is empty for a null or
    empty page and for one without an article.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, 500):
                part = batch.slice(i, 500)
                blocks = [leaf_blocks(h or "") for h in part.column("html").to_pylist()]
                kept = model.article_blocks([block_vectors(b) for b in blocks])
                texts = [" ".join(t for (_, t), k in zip(b, ks) if k) for b, ks in zip(blocks, kept)]
                columns = [part.column("page_id"), part.column("url"), pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
                yield pa.RecordBatch.from_arrays(columns, ["page_id", "url", "text", "n_chars"])

    kinds = {c: pages.schema[c].dataType.simpleString() for c in ("page_id", "url")}
    return pages.select("page_id", "url", "html").mapInArrow(run, f"page_id {kinds['page_id']}, url {kinds['url']}, text string, n_chars long")


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page of the pages table."""
    pages = spark.read.parquet(f"{folder}/pages.parquet")
    return main_text(pages, fit(pages))
