"""SentencePiece encoding and decoding with a batched numpy Viterbi pass.

Texts are cut into units that no piece crosses (a word with its leading
space, for most), and each different unit is encoded once.  Units of equal
length advance together: at each position the hashes of all substrings that
end there probe the sorted hashes of the pieces, a vectorised maximum picks
the best last piece, and a table of back pointers spells out the path.

The vocabulary is a byte-pair one, whose right segmentation follows merge
order and not a sum of scores.  The path therefore scores a piece by whether
it can follow the last piece of the best path before it: merging the two
pieces' characters in order must leave exactly these two.  One path has that
property at every step, and it is what merging the whole unit gives.  Pieces
of the same rank never compete, so the ids equal those of the merge loop.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, repeat
from string import punctuation

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession

SPACE = "▁"
BASE = np.uint64(0x9E3779B97F4A7C15)
NONE = 1 << 30
CACHED_UNITS = 1_000_000
ROWS = 2_000
LONG_UNIT = 24
VITERBI_CELLS = 400_000
SIEVE_SHIFT = np.uint64(43)
RECENT_BITS = 20


def _hash(codes: np.ndarray) -> np.ndarray:
    """Hash of each row of code points, the first one weighing most."""
    h = np.zeros(codes.shape[0], np.uint64)
    for column in codes.T:
        h = h * BASE + column.astype(np.uint64) + np.uint64(1)
    return h


@dataclass
class Pieces:
    """A vocabulary: texts by id, rank by id (lower merges first), and the ids of bytes."""

    texts: list[str]
    ranks: list[int]
    bytes_from: int
    unknown: int
    cache: dict[str, int] = field(default_factory=dict)

    def __getstate__(self) -> dict:
        return {"texts": self.texts, "ranks": self.ranks, "bytes_from": self.bytes_from, "unknown": self.unknown}

    def __setstate__(self, state: dict) -> None:
        self.__dict__.update(state)
        self.prepare()

    def prepare(self) -> Pieces:
        """Sorted piece hashes, merge pairs and each piece's own last merge."""
        self.forget()
        known = {t: i for i, t in enumerate(self.texts) if t}
        self.ids = known
        size = len(self.texts)
        self.rank = np.array(self.ranks + [-1], np.int64)
        self.left, self.right = np.arange(size + 1), np.arange(size + 1)
        pairs = {}
        for t, i in known.items():
            for k in range(1, len(t)):
                a, b = known.get(t[:k]), known.get(t[k:])
                if a is not None and b is not None:
                    pairs[a * (size + 1) + b] = i
        for t, i in known.items():
            if len(t) > 1 and set(t) != {SPACE}:
                parts = self._merged(t, pairs, size + 1, stop=2)
                if parts:
                    self.left[i], self.right[i] = parts
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = self.rank[np.array([pairs[k] for k in self.pair_keys.tolist()], np.int64)]
        by_length = defaultdict(list)
        for t, i in known.items():
            if len(t) == 1 or self.left[i] != i:
                by_length[len(t)].append(i)
        self.longest = max(by_length)
        self.probes = {}
        for n, ids in by_length.items():
            h = _hash(np.array([[ord(c) for c in self.texts[i]] for i in ids], np.uint64).reshape(-1, n))
            order = np.argsort(h)
            self.probes[n] = h[order], np.array(ids, np.int64)[order]
        self.sieve = np.zeros(1 << (64 - int(SIEVE_SHIFT)), bool)
        for keys, _ in self.probes.values():
            self.sieve[(keys >> SIEVE_SHIFT).astype(np.int64)] = True
        self.recent_keys, self.recent = np.full(1 << RECENT_BITS, -1), np.zeros(1 << RECENT_BITS, bool)
        self.neighbours = {t[k : k + 2] for t in known for k in range(len(t) - 1)}
        after_letter = {pair[1] for pair in self.neighbours if pair[0].isalnum()}
        marks = re.escape("".join(c for c in punctuation if c not in after_letter))
        letter = "[0-9A-Za-zÀ-ÖØ-öø-ÿ]"
        plain_word = f"{SPACE}?{letter}++(?=[{SPACE}\n{marks}]|$)"
        word_before_mark = f"{SPACE}*[^{SPACE}\n]*?{letter}(?=[{marks or SPACE}])"
        self.units = re.compile(f"{plain_word}|{word_before_mark}|{SPACE}*[^{SPACE}\n]+|{SPACE}+|\n+")
        return self

    def _merged(self, text: str, pairs: dict[int, int], size: int, stop: int) -> list[int] | None:
        """The ``stop`` pieces that ``text`` passes through while its characters merge."""
        parts = [self.ids.get(c, size - 1) for c in text]
        while len(parts) > stop:
            found = [(self.ranks[pairs[a * size + b]], k) for k, (a, b) in enumerate(zip(parts, parts[1:])) if a * size + b in pairs]
            if not found:
                return None
            k = min(found)[1]
            parts[k : k + 2] = [pairs[parts[k] * size + parts[k + 1]]]
        return parts

    def follows(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """Whether merging the characters of ``before`` and ``piece`` together leaves these two.

        Their merges are undone latest first.  At each step the two parts that
        meet at the border must not merge earlier than the merge just undone.
        """
        ok = np.ones(len(before), bool)
        a, b = before.copy(), piece.copy()
        limit = np.full(len(a), NONE)  # rank that a merge across the border must not beat
        live = np.arange(len(a))
        while len(live):
            x, y = a[live], b[live]
            key = x * len(self.rank) + y
            at = np.minimum(np.searchsorted(self.pair_keys, key), len(self.pair_keys) - 1)
            across = np.where(self.pair_keys[at] == key, self.pair_ranks[at], NONE)
            bad = across < limit[live]
            ok[live[bad]] = False
            whole_x, whole_y = self.left[x] == x, self.left[y] == y
            rank_x, rank_y = np.where(whole_x, -1, self.rank[x]), np.where(whole_y, -1, self.rank[y])
            undo_x = rank_x > rank_y
            a[live] = np.where(undo_x, self.right[x], x)
            b[live] = np.where(undo_x, y, self.left[y])
            # The left of two equal merges comes first, so a tie with a merge on the right loses.
            limit[live] = np.where(undo_x, rank_x, rank_y + 1)
            live = live[~bad & ~(whole_x & whole_y)]
        return ok

    def fits(self, before: np.ndarray, piece: np.ndarray) -> np.ndarray:
        """``follows``, remembering recent answers; anything may follow a start or an unknown character."""
        ok = (before < 0) | (before == len(self.texts))
        key = before * len(self.rank) + piece
        slot = (key.astype(np.uint64) * BASE >> np.uint64(64 - RECENT_BITS)).view(np.int64)
        seen = self.recent_keys[slot] == key
        ok |= seen & self.recent[slot]
        ask = np.flatnonzero(~ok & ~seen)
        ok[ask] = self.follows(before[ask], piece[ask])
        # Two keys may want one slot in the same call: clear it unless key and answer agree.
        self.recent_keys[slot[ask]] = key[ask]
        self.recent[slot[ask]] = ok[ask]
        lost = self.recent_keys[slot[ask]] != key[ask]
        self.recent_keys[slot[ask[lost]]] = -1
        return ok

    def _paths(self, units: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of units of one length and how many each has; an unknown character gets id ``len(texts)``."""
        n, count = len(units[0]), len(units)
        codes = np.frombuffer("".join(units).encode("utf-32-le"), "<u4").reshape(count, n).astype(np.uint64)
        last = np.full((n + 1, count), -1, np.int64)
        back = np.zeros((n + 1, count), np.int64)
        rows = np.arange(count)
        for end in range(1, n + 1):
            h, power = np.zeros(count, np.uint64), np.ones(1, np.uint64)
            last[end], back[end] = len(self.texts), end - 1
            ends_here = []
            for size in range(1, min(end, self.longest) + 1):
                h = h + (codes[:, end - size] + np.uint64(1)) * power
                power = power * BASE
                hit = np.flatnonzero(self.sieve[(h >> SIEVE_SHIFT).view(np.int64)])
                if size not in self.probes or not len(hit):
                    continue
                keys, ids = self.probes[size]
                at = np.minimum(np.searchsorted(keys, h[hit]), len(keys) - 1)
                same = keys[at] == h[hit]
                ends_here.append((size, hit[same], ids[at[same]]))
            best = np.zeros(count, np.int64)
            for size, hit, piece in reversed(ends_here):
                free = best[hit] == 0
                hit, piece = hit[free], piece[free]
                score = np.where(self.fits(last[end - size, hit], piece), size, 0)
                best[hit] = np.maximum(best[hit], score)
                won = score > 0
                last[end, hit[won]], back[end, hit[won]] = piece[won], end - size
        steps, at = [], np.full(count, n)
        while at.any():
            steps.append(np.where(at > 0, last[at, rows], -1))
            at = back[at, rows]
        found = np.array(steps)[::-1].T
        return found[found >= 0], (found >= 0).sum(1)

    def _cut(self, text: str) -> list[str]:
        """Cut where two neighbouring characters stand together in no piece."""
        cuts = [0, *[k for k in range(1, len(text)) if text[k - 1 : k + 1] not in self.neighbours], len(text)]
        return [text[a:b] for a, b in zip(cuts, cuts[1:]) if a < b]

    def learn(self, units: set[str]) -> None:
        """Encode new units into the cache."""
        by_length = defaultdict(list)
        odd = []
        for u in units:
            (odd if len(u) > LONG_UNIT or u[1:2] == SPACE or u[0] == "\n" else by_length[len(u)]).append(u)
        for n, same in by_length.items():
            for i in range(0, len(same), VITERBI_CELLS // n):
                part = same[i : i + VITERBI_CELLS // n]
                ids, sizes = self._paths(part)
                unknown = np.flatnonzero(np.bincount(np.repeat(np.arange(len(part)), sizes), ids == len(self.texts)))
                odd += [part[k] for k in unknown]
                self._remember(part, ids, sizes)
        if odd:
            parts = {u: self._cut((SPACE if u[0] == SPACE else "") + u.lstrip(SPACE)) for u in odd}
            paths = {}
            for n in {len(p) for ps in parts.values() for p in ps}:
                same = list({p for ps in parts.values() for p in ps if len(p) == n})
                ids, sizes = self._paths(same)
                paths.update(zip(same, np.split(ids, np.cumsum(sizes)[:-1])))
            found = [self._spelled(u, [(p, paths[p].tolist()) for p in parts[u]]) for u in odd]
            self._remember(odd, np.array([x for f in found for x in f]), np.array([len(f) for f in found]))

    def forget(self) -> None:
        """Empty the cache, which must not grow without bound."""
        self.cache, self.flat = {}, np.zeros(0, np.int32)
        self.start, self.size = np.zeros(0, np.int64), np.zeros(0, np.int64)

    def _remember(self, units: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.cache.update(zip(units, range(len(self.size), len(self.size) + len(units))))
        self.start = np.concatenate([self.start, len(self.flat) + np.cumsum(sizes) - sizes])
        self.size = np.concatenate([self.size, sizes])
        self.flat = np.concatenate([self.flat, ids.astype(np.int32)])

    def _spelled(self, unit: str, parts: list[tuple[str, list[int]]]) -> list[int]:
        """Ids of a long unit, or one with runs of spaces or unknown characters.

        Spaces merge with each other only after everything else has merged, from
        the left.  Characters outside the vocabulary are spelled as bytes.
        """
        run, path = len(unit) - len(unit.lstrip(SPACE)), []
        for part, pieces in parts if unit.strip(SPACE) else []:
            at = 0
            for piece in pieces:
                known = piece < len(self.texts)
                path += [piece] if known else [self.bytes_from + b for b in part[at].encode()]
                at += len(self.texts[piece]) if known else 1
        if run and path:
            if path[0] == self.ids[SPACE]:
                path = path[1:]
            else:
                run -= 1
        found = []
        while run:
            size = next(k for k in range(min(run, LONG_UNIT), 0, -1) if SPACE * k in self.ids)
            found.append(self.ids[SPACE * size])
            run -= size
        return found + path

    def encode(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in one array, and where each text begins and ends in it."""
        units = [self.units.findall(SPACE + t.replace(" ", SPACE)) if t else [] for t in texts]
        flat = list(chain.from_iterable(units))
        at = np.fromiter(map(self.cache.get, flat, repeat(-1)), np.int64, len(flat))
        new = np.flatnonzero(at < 0).tolist()
        if len(self.cache) + len(new) > CACHED_UNITS:
            self.forget()
            new = range(len(flat))
        self.learn({flat[k] for k in new})
        at[new] = [self.cache[flat[k]] for k in new]
        sizes = self.size[at]
        ends = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.flat[np.repeat(self.start[at] - ends[:-1], sizes) + np.arange(ends[-1])]
        return ids, ends[np.concatenate([[0], np.cumsum([len(u) for u in units])]).astype(np.int64)]

    def decode(self, ids: Iterable[int]) -> str:
        """The text of one list of ids, without the space that encoding puts first."""
        low, high = self.bytes_from, self.bytes_from + 256
        if not hasattr(self, "spelled"):
            self.spelled = [bytes([i - low]) if low <= i < high else t.replace(SPACE, " ").encode() for i, t in enumerate(self.texts)]
        text = b"".join([self.spelled[i] for i in ids]).decode(errors="replace")
        return text[1:] if text.startswith(" ") else text


def load_pieces(path: str) -> Pieces:
    """Read a byte-pair SentencePiece model; its pieces travel to the executors with the tasks."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    size = model.get_piece_size()
    plain = [not (model.is_control(i) or model.is_unknown(i) or model.is_byte(i)) for i in range(size)]
    texts = [model.id_to_piece(i) if p else "" for i, p in enumerate(plain)]
    ranks = [-int(max(model.get_score(i), -(NONE - 1))) for i in range(size)]
    return Pieces(texts, ranks, model.piece_to_id("<0x00>"), model.unk_id())


def tokenized(documents: DataFrame, pieces: Pieces) -> DataFrame:
    """``doc_id``, ``token_ids``, ``n_tokens`` and ``decoded`` (the ids' text) of every whole text.

    Decoding returns the text itself, but for U+2581, which stands for a space
    in the vocabulary.  Empty and null texts have no ids and decode to "".
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(0, batch.num_rows, ROWS):
                part = batch.slice(i, ROWS)
                ids, cuts = pieces.encode([t or "" for t in part.column("text").to_pylist()])
                decoded = [pieces.decode(ids[a:b].tolist()) for a, b in zip(cuts, cuts[1:])]
                lists = pa.ListArray.from_arrays(pa.array(cuts, pa.int32()), pa.array(ids))
                yield pa.RecordBatch.from_arrays(
                    [part.column("doc_id"), lists, pa.array(np.diff(cuts), pa.int32()), pa.array(decoded, pa.string())],
                    ["doc_id", "token_ids", "n_tokens", "decoded"],
                )

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(run, f"doc_id {kind}, token_ids array<int>, n_tokens int, decoded string")


def document_tokens(spark: SparkSession, folder: str, model: str | None = None) -> DataFrame:
    """Token ids of every document; ``model`` defaults to the 32,000-piece file in TOKENIZER_DIR."""
    pieces = load_pieces(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    return tokenized(spark.read.parquet(f"{folder}/documents.parquet"), pieces)
