"""Reproducible random draws as plain column expressions.

``rand(seed)`` depends on how rows are partitioned, so it cannot give the
same table twice on a cluster.  Every draw here is instead a pure function
of ``(seed, stream, key columns)``: a 64-bit xxhash of those values, whose
top 52 bits give a uniform number in (0, 1).  The same seed and keys give
the same draw in any partition, on any retry, and the expressions stay in
Spark's generated code.  Distinct ``stream`` names make independent draws
for the same key.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

_TWO_52 = float(2**52)


def _cols(keys) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def uniform(seed: int, stream: str, *keys) -> Column:
    """Uniform draw in the open interval (0, 1)."""
    h = F.xxhash64(F.lit(int(seed)), F.lit(stream), *_cols(keys))
    top = F.shiftrightunsigned(h, 12).cast("double")
    return (top + F.lit(0.5)) / F.lit(_TWO_52)


def uniform_between(lo, hi, seed: int, stream: str, *keys) -> Column:
    """Uniform draw in [lo, hi)."""
    lo_c = lo if isinstance(lo, Column) else F.lit(float(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(float(hi))
    return lo_c + (hi_c - lo_c) * uniform(seed, stream, *keys)


def uniform_int(lo, hi, seed: int, stream: str, *keys) -> Column:
    """Uniform integer in lo..hi inclusive."""
    lo_c = lo if isinstance(lo, Column) else F.lit(int(lo))
    hi_c = hi if isinstance(hi, Column) else F.lit(int(hi))
    span = (hi_c - lo_c + 1).cast("double")
    return (lo_c + F.floor(uniform(seed, stream, *keys) * span)).cast("long")


def normal(seed: int, stream: str, *keys) -> Column:
    """Standard normal draw by the Box-Muller transform of two keyed uniforms."""
    u1 = uniform(seed, stream + "#1", *keys)
    u2 = uniform(seed, stream + "#2", *keys)
    return F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2.0 * math.pi) * u2)


def poisson_terms(mean: float) -> int:
    """How many outcomes hold practically all probability of a Poisson draw with this mean."""
    return math.ceil(mean + 10 * math.sqrt(mean)) + 20


def poisson_cdf(mean_col: Column, terms: int) -> Column:
    """Cumulative Poisson probabilities P(X <= k) for k = 0 .. terms - 1, as an array.

    Built from the recurrence log p(k) = log p(k - 1) + log(mean / k), which
    large means don't underflow; meant for a small table of distinct means
    that is then joined to the rows needing draws.
    """
    start = F.struct((-mean_col).alias("log_p"), F.array(F.exp(-mean_col)).alias("cdf"))

    def step(acc, k):
        log_p = acc["log_p"] + F.log(F.greatest(mean_col, F.lit(1e-300)) / k.cast("double"))
        last = F.element_at(acc["cdf"], -1)
        return F.struct(log_p.alias("log_p"), F.concat(acc["cdf"], F.array(last + F.exp(log_p))).alias("cdf"))

    return F.aggregate(F.sequence(F.lit(1), F.lit(terms - 1)), start, step)["cdf"]


def with_poisson_draw(df, cdf: str, u: str, out: str, terms: int):
    """Add ``out``, the inverse-CDF Poisson draw: how many entries of ``cdf`` are below ``u``.

    A binary search over the increasing ``cdf`` array, one projection per
    halving step, so the draw is a handful of ``element_at`` comparisons in
    generated code instead of a lambda evaluated for every array element.
    ``terms`` is the array length.
    """
    step = 1
    while step * 2 <= terms:
        step *= 2
    df = df.withColumn(out, F.lit(0))
    while step >= 1:
        probe = F.col(out) + F.lit(step)
        below = F.coalesce(F.element_at(F.col(cdf), probe) < F.col(u), F.lit(False))
        df = df.withColumn(out, F.col(out) + F.when((probe <= F.lit(terms)) & below, F.lit(step)).otherwise(F.lit(0)))
        step //= 2
    return df.withColumn(out, F.col(out).cast("int"))
