"""Secrets in texts, from known forms and from character statistics.

Three forms are certain: a value assigned to a password, token or key name, an
access key id, and a long run of hexadecimal digits.  Other long tokens are
scored by two Markov models of neighbouring characters, one learned from
random strings and one from ordinary identifiers: the mean log ratio of their
transition probabilities tells which of the two a token looks like.

Everything is a built-in function; the two models together are one array of
log ratios, bounded by the alphabet.
"""

from __future__ import annotations

from collections.abc import Callable
from math import log

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

NAMES = "(?i:password|passwd|secret|token|api_?key)"
ASSIGN = NAMES + r"""["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
ACCESS = "AKIA[A-Z0-9]{14,}"
HEX = "[0-9a-f]{16,}"
SHORTEST_VALUE = 12
TOKEN = "(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_=-]{20,}"
ALPHABET = "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-"
SAMPLE = 1_000
SPANS = "array<struct<start:int,rank:int,end:int,kind:string,value:string>>"


def running(values: Column, join: Callable[[Column, Column], Column]) -> Column:
    """For each place of an array, all its values up to there joined by ``join`` (a sum, a maximum).

    Each pass joins a value with the one that lies twice as far back as in the
    pass before, so a long array takes few passes and no growing list.
    """

    def reach(seen: Column, power: Column) -> Column:
        back = F.call_function("shiftleft", F.lit(1), power)
        return F.transform(seen, lambda value, i: F.when(i >= back, join(value, F.get(seen, i - back))).otherwise(value))

    passes = lambda given: F.sequence(F.lit(0), F.ceil(F.log2(F.size(given) + 1)).cast("int"))
    return F.flatten(F.transform(F.array(values), lambda given: F.aggregate(passes(given), given, reach)))


def spans(text: Column, pattern: str, rank: int, kind: str, value: tuple[int, int] = (0, 1)) -> Column:
    """Spans of the pattern's matches, leftmost first and without overlap, in code points.

    The lengths of the matches and of what stands between them add up to their
    places.  ``value`` is a group and the least length it needs.
    """
    between, match, group = F.split(text, pattern, -1), F.regexp_extract_all(text, F.lit(pattern), F.lit(0)), F.regexp_extract_all(text, F.lit(pattern), F.lit(value[0]))
    ends = running(F.zip_with(between, match, lambda gap, m: F.length(gap) + F.coalesce(F.length(m), F.lit(0))), lambda a, b: a + b)
    parts = F.filter(F.arrays_zip(match.alias("match"), group.alias("group"), ends.alias("end")), lambda p: F.length(p["group"]) >= value[1])
    found = F.transform(parts, lambda p: F.struct((p["end"] - F.length(p["match"])).alias("start"), F.lit(rank).alias("rank"), p["end"].alias("end"), F.lit(kind).alias("kind"), p["match"].alias("value")))
    return F.when(text.rlike(pattern), found.cast(SPANS)).otherwise(F.array().cast(SPANS))


def spelled(found: Column) -> Column:
    """``kind:start:end`` of each span, comma-joined."""
    return F.array_join(F.transform(found, lambda s: F.concat_ws(":", s.kind, s.start.cast("string"), s.end.cast("string"))), ",")


def _codes(token: str) -> str:
    """SQL for a token's characters as numbers; characters outside the alphabet are 0."""
    return f"transform(split({token}, ''), c -> instr('{ALPHABET}', c))"


def transition_ratios(samples: DataFrame) -> list[float]:
    """Log ratio of each character pair's probability in random strings to that in ordinary ones.

    ``samples`` has ``token`` and ``random`` (true or false).  Pairs are smoothed
    by a tenth of a count, and rows count given the first character.
    """
    size = len(ALPHABET) + 1
    pairs = samples.where("length(token) > 1 and random is not null").select("random", F.expr(f"{_codes('token')} as codes"))
    pairs = pairs.select("random", F.explode(F.expr(f"zip_with(slice(codes, 1, size(codes) - 1), slice(codes, 2, size(codes)), (a, b) -> a * {size} + b)")).alias("pair"))
    n = {False: [0.1] * size * size, True: [0.1] * size * size}
    for r in pairs.groupBy("random", "pair").count().collect():
        n[r.random][r.pair] += r["count"]
    share = {k: [log(v / sum(c[i - i % size : i - i % size + size])) for i, v in enumerate(c)] for k, c in n.items()}
    return [a - b for a, b in zip(share[True], share[False])]


def training_tokens(documents: DataFrame, sample: int = SAMPLE) -> DataFrame:
    """Labelled tokens: digests in usual encodings, and words and joined names of ``sample`` texts."""
    digest = F.sha2(F.col("id").cast("string"), 512)
    encoded = F.array(F.base64(F.unhex(digest)), F.substring(digest, 1, 40), F.upper(F.substring(digest, 41, 40)), F.translate(F.base64(F.unhex(F.substring(digest, 1, 60))), "+/", "-_"))
    random = documents.sparkSession.range(2_000).select(F.explode(encoded).alias("token"), F.lit(True).alias("random"))
    chosen = documents.select("doc_id").where("doc_id is not null").distinct().orderBy(F.xxhash64("doc_id")).limit(sample)
    word = F.regexp_extract_all("text", F.lit("[A-Za-z]{2,}"), F.lit(0))
    names = documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select(F.explode(word).alias("w"))
    joined = F.array(F.col("w"), F.lower("w"), F.concat("w", F.lit("_"), "w"), F.concat(F.lower("w"), F.initcap("w")), F.concat("w", F.lit("-"), F.lower("w"), F.lit("/"), F.lower("w")))
    return random.unionByName(names.select(F.explode(joined).alias("token"), F.lit(False).alias("random")))


def find_secrets(documents: DataFrame, samples: DataFrame, threshold: float = 1.0) -> DataFrame:
    """``doc_id`` with ``base`` and ``found``: spans of the certain forms, and of all secrets.

    ``found`` adds tokens of 20 characters or more whose mean log ratio is
    above ``threshold`` and that overlap no certain form.  Null texts are empty.
    """
    ratios = F.array(*[F.lit(float(r)) for r in transition_ratios(samples)])
    text = F.coalesce("text", F.lit(""))
    certain = F.concat(spans(text, ASSIGN, 0, "assign", (1, SHORTEST_VALUE)), spans(text, ACCESS, 1, "access"), spans(text, HEX, 2, "hex"))
    read = documents.select("doc_id", F.array_sort(certain).alias("base"), spans(text, TOKEN, 3, "random").alias("tokens"), ratios.alias("ratios"))
    # The state is the character before, none at first, and the sum so far.
    add = f"(s, c) -> struct(c as before, s.total + if(s.before is null, 0D, ratios[s.before * {len(ALPHABET) + 1} + c]) as total)"
    total = f"aggregate({_codes('t.value')}, struct(cast(null as int) as before, 0D as total), {add}, s -> s.total)"
    likely = F.expr(f"filter(tokens, t -> {total} / (t.end - t.start - 1) > {threshold})")
    return without_overlaps(read.select("doc_id", "base", likely.alias("likely")))


def without_overlaps(read: DataFrame) -> DataFrame:
    """``found``: the spans of ``base`` and those of ``likely`` that overlap none of them, in order.

    A span overlaps one that begins before it if the furthest end so far lies
    behind its start, and one that begins later if the next start lies before its end.
    """
    every = read.select("doc_id", "base", F.array_sort(F.concat("base", "likely")).alias("every"))
    certain = lambda span: span["kind"] != "random"
    furthest = running(F.transform("every", lambda s: F.when(certain(s), s["end"]).otherwise(0)), F.greatest)
    following = F.reverse(running(F.reverse(F.transform("every", lambda s: F.when(certain(s), s["start"]).otherwise(2**31 - 1))), F.least))
    parts = F.arrays_zip(F.col("every").alias("span"), furthest.alias("furthest"), following.alias("following"))
    apart = F.filter(parts, lambda p: certain(p["span"]) | ((p["furthest"] <= p["span"]["start"]) & (p["following"] >= p["span"]["end"])))
    return every.select("doc_id", "base", F.transform(apart, lambda p: p["span"]).alias("found"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets of every document: counts of the certain forms, their digest, and all spans."""
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    found = find_secrets(documents, training_tokens(documents))
    counts = [F.expr(f"cast(size(filter(base, s -> s.kind = '{kind}')) as long)").alias(f"n_{kind}") for kind in ("assign", "access", "hex")]
    return found.select("doc_id", *counts, F.sha2(spelled(F.col("base")), 256).alias("base_sha256"), spelled(F.col("found")).alias("spans"))
