"""Exact order statistics and quantiles without holding a column in memory.

Spark's exact ``percentile`` keeps every distinct value of a group in one
buffer, which does not survive a column of billions of rows. Here the value
at an integer rank is found by selection instead:

1. one aggregate gives the count, minimum, maximum and a quantile sketch
   (``percentile_approx``) that brackets each wanted rank;
2. one aggregate counts the values below and inside each bracket, which
   proves (or disproves) that the bracket holds the rank;
3. while a bracket holds more than ``max_collect`` values, one aggregate
   builds an equal-width histogram inside it and keeps only the bucket that
   holds the rank;
4. the final bucket, at most ``max_collect`` values, is gathered sorted and
   indexed exactly.

Every pass is a distributed aggregate with bounded output, so the driver
only ever sees the small fit results. Ranks are integers, so the answers are
exact, never interpolated by floating-point position arithmetic.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SKETCH_ACCURACY = 2_000
MAX_COLLECT = 50_000
HISTOGRAM_BUCKETS = 4096


@dataclass
class _Target:
    column: str
    rank: int
    prob: float
    lo: float | None = None
    hi: float | None = None
    below: int = 0
    inside: int = 0
    value: float | None = None
    done: bool = False


def column_summary(df: DataFrame, columns: list[str]) -> dict[str, dict]:
    """Count of non-null values, minimum and maximum per column, in one pass."""
    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
    row = df.agg(*aggs).first()
    return {c: {"n": row[f"n{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"]}
            for i, c in enumerate(columns)}


def order_statistics(df: DataFrame, wanted: dict[str, "callable"], *,
                     probs: dict[str, list[float]] | None = None,
                     accuracy: int = SKETCH_ACCURACY, max_collect: int = MAX_COLLECT,
                     buckets: int = HISTOGRAM_BUCKETS) -> dict[str, dict]:
    """Exact values at 0-based ranks of the sorted non-null values per column.

    ``wanted`` maps a column to a function of its non-null count ``n`` that
    returns the ranks wanted. ``probs`` optionally gives, per column, the
    probabilities near which those ranks lie; the sketch then runs in the
    same pass as the count. Returns, per column,
    ``{"n", "min", "max", "values": {rank: value}}``.
    """
    columns = list(wanted)
    delta = 4.0 / accuracy
    hints = {c: sorted(set(probs[c])) for c in columns} if probs else None

    aggs = []
    for i, c in enumerate(columns):
        aggs += [F.count(c).alias(f"n{i}"), F.min(c).alias(f"lo{i}"), F.max(c).alias(f"hi{i}")]
        if hints:
            aggs.append(F.percentile_approx(c, _bracket_probs(hints[c], delta), accuracy).alias(f"s{i}"))
    row = df.agg(*aggs).first()
    summary = {c: {"n": row[f"n{i}"], "min": row[f"lo{i}"], "max": row[f"hi{i}"], "values": {}}
               for i, c in enumerate(columns)}

    targets: list[_Target] = []
    for c in columns:
        n = summary[c]["n"]
        if n == 0:
            continue
        for rank in sorted(set(int(r) for r in wanted[c](n))):
            if not 0 <= rank < n:
                raise ValueError(f"rank {rank} outside 0..{n - 1} for {c}")
            targets.append(_Target(c, rank, rank / (n - 1) if n > 1 else 0.5))
    if not targets:
        return summary

    if hints:
        sketches = {c: (_bracket_probs(hints[c], delta), row[f"s{i}"]) for i, c in enumerate(columns)}
    else:
        sketches = _sketch(df, targets, delta, accuracy)
    for t in targets:
        grid, values = sketches[t.column]
        below = [v for p, v in zip(grid, values) if p <= t.prob - delta / 2]
        above = [v for p, v in zip(grid, values) if p >= t.prob + delta / 2]
        t.lo = float(below[-1]) if below else float(summary[t.column]["min"])
        t.hi = float(above[0]) if above else float(summary[t.column]["max"])

    _verify_brackets(df, targets, summary)
    while not all(t.done for t in targets):
        open_ = [t for t in targets if not t.done]
        for t in open_:
            if t.lo == t.hi:
                t.value, t.done = t.lo, True
        small = [t for t in open_ if not t.done and t.inside <= max_collect]
        large = [t for t in open_ if not t.done and t.inside > max_collect]
        if small:
            _gather(df, small)
        if large:
            _narrow(df, large, buckets)
    for t in targets:
        summary[t.column]["values"][t.rank] = t.value
    return summary


def _bracket_probs(hints: list[float], delta: float) -> list[float]:
    """Probabilities just below and above each hint, clamped to [0, 1]."""
    return sorted({min(1.0, max(0.0, p + d)) for p in hints for d in (-delta, delta)})


def _sketch(df, targets, delta, accuracy):
    """One quantile sketch per column, read at probabilities around its targets."""
    grids = {}
    for t in targets:
        grids.setdefault(t.column, set()).add(t.prob)
    grids = {c: _bracket_probs(sorted(ps), delta) for c, ps in grids.items()}
    cols = list(grids)
    row = df.agg(*[F.percentile_approx(c, grids[c], accuracy).alias(f"s{i}")
                   for i, c in enumerate(cols)]).first()
    return {c: (grids[c], row[f"s{i}"]) for i, c in enumerate(cols)}


def _brackets(targets: list[_Target]) -> dict[tuple, int]:
    """Each bracket ``(column, lo, hi)`` once, numbered; ranks side by side share theirs."""
    return {bracket: i for i, bracket in enumerate(dict.fromkeys((t.column, t.lo, t.hi) for t in targets))}


def _held(bracket: tuple) -> Column:
    column, lo, hi = bracket
    return F.col(column).between(F.lit(lo), F.lit(hi))


def _verify_brackets(df, targets, summary):
    brackets, aggs = _brackets(targets), []
    for bracket, i in brackets.items():
        aggs += [F.count_if(F.col(bracket[0]) < F.lit(bracket[1])).alias(f"below{i}"),
                 F.count_if(_held(bracket)).alias(f"in{i}")]
    row = df.agg(*aggs).first()
    for t in targets:
        i = brackets[t.column, t.lo, t.hi]
        t.below, t.inside = row[f"below{i}"], row[f"in{i}"]
        if not (t.below <= t.rank < t.below + t.inside):
            s = summary[t.column]
            t.lo, t.hi, t.below, t.inside = float(s["min"]), float(s["max"]), 0, s["n"]


def _gather(df, targets):
    brackets = _brackets(targets)
    row = df.where(reduce(or_, map(_held, brackets))).agg(*[
        F.sort_array(F.collect_list(F.when(_held(bracket), F.col(bracket[0])))).alias(f"g{i}")
        for bracket, i in brackets.items()]).first()
    for t in targets:
        values = row[f"g{brackets[t.column, t.lo, t.hi]}"]
        t.value, t.done = float(values[t.rank - t.below]), True


def _narrow(df, targets, buckets):
    brackets, cases = _brackets(targets), []
    for bracket, i in brackets.items():
        column, lo, hi = bracket
        v = F.col(column)
        bucket = F.least(F.floor((v - F.lit(lo)) / F.lit((hi - lo) / buckets)), F.lit(buckets - 1))
        cases.append(F.when(_held(bracket), F.struct(F.lit(i).alias("t"), bucket.cast("int").alias("b"), v.alias("v"))))
    # few rows lie in a bracket; only they are taken apart
    hits = (df.where(reduce(or_, map(_held, brackets)))
            .select(F.explode(F.array(*cases)).alias("h")).where(F.col("h").isNotNull()))
    hist = (hits.groupBy(F.col("h.t").alias("t"), F.col("h.b").alias("b"))
            .agg(F.count("*").alias("n"), F.min("h.v").alias("lo"), F.max("h.v").alias("hi"))
            .collect())
    by_bracket: dict[int, list] = {}
    for r in hist:
        by_bracket.setdefault(r["t"], []).append(r)
    for t in targets:
        seen = t.below
        for r in sorted(by_bracket.get(brackets[t.column, t.lo, t.hi], []), key=lambda r: r["b"]):
            if t.rank < seen + r["n"]:
                t.lo, t.hi, t.below, t.inside = float(r["lo"]), float(r["hi"]), seen, r["n"]
                break
            seen += r["n"]


def quantile_ranks(probs: list[float]):
    """Ranks needed for linear-interpolation quantiles at ``probs``."""
    def ranks(n):
        out = []
        for p in probs:
            pos = p * (n - 1)
            out += [math.floor(pos), math.ceil(pos)]
        return out
    return ranks


def interpolate(values: dict[int, float], n: int, p: float) -> float | None:
    """Quantile by linear interpolation between sorted values at position p*(n-1)."""
    if n == 0:
        return None
    pos = p * (n - 1)
    lo, hi = math.floor(pos), math.ceil(pos)
    if lo == hi:
        return values[lo]
    return values[lo] + (pos - lo) * (values[hi] - values[lo])


def exact_quantiles(df: DataFrame, columns: list[str], probs: list[float], **kw) -> dict[str, dict]:
    """Per column: ``n``, ``min``, ``max`` and ``q`` mapping each p to its exact quantile."""
    kw.setdefault("probs", {c: list(probs) for c in columns})
    stats = order_statistics(df, {c: quantile_ranks(probs) for c in columns}, **kw)
    for c in columns:
        s = stats[c]
        s["q"] = {p: interpolate(s["values"], s["n"], p) for p in probs}
    return stats


def winsor_ranks(fraction: float):
    """Ranks k and n-k-1 with k = floor(fraction * n)."""
    def ranks(n):
        k = math.floor(fraction * n)
        return [k, n - k - 1]
    return ranks
