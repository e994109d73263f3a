"""Stretches of a text that repeat themselves: the same words again and again with a fixed period.

A run is found from its root. For either order of the alphabet, the longest
Lyndon word at each place ends where the next smaller suffix begins, and the
smallest rotation of every run's period is such a word under one of the two
orders. Each of these words is extended to both sides for as long as the words
one period apart are equal. How far that goes is a longest common extension:
the depth at which two leaves part in the suffix tree of the text, or in that
of the reversed text. The trees are built by Ukkonen's algorithm, and range
minima over their Euler tours answer all extensions at once.

A run holds most of its short word sequences twice. Parts of a text where that
doesn't hold can have no run and get no tree, so ordinary prose costs little.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.repeats import split_words, window_hashes
from tradelens.llm.staging import prepare_workers

#: Words in a run, at least; it also holds its period twice.
SHORTEST = 12
GRAM_WORDS = 4


class SuffixTree:
    """Suffix tree of ``symbols`` (numbers from 1 up), each edge a range of the text."""

    def __init__(self, symbols: list[int]):
        self.text = text = [*symbols, 0]
        self.width = width = max(text) + 1
        size = len(text)
        # node 0 is the root; node numbers times the alphabet's width plus a symbol name the edges
        self.edges = edges = {}
        self.starts, self.stops, self.suffix = starts, stops, suffix = [0], [0], [-1]
        links = [0]
        node = edge = length = pending = leaves = 0
        for place, symbol in enumerate(text):
            pending += 1
            made = 0
            while pending:
                if not length:
                    edge = place
                key = node * width + text[edge]
                child = edges.get(key)
                if child is None:
                    edges[key] = len(starts)
                    starts.append(place), stops.append(size), suffix.append(leaves), links.append(0)
                    leaves += 1
                    if made:
                        links[made] = node
                        made = 0
                else:
                    start = starts[child]
                    span = stops[child] - start
                    if length >= span:
                        node, edge, length = child, edge + span, length - span
                        continue
                    if text[start + length] == symbol:
                        length += 1
                        if made:
                            links[made] = node
                        break
                    inner = edges[key] = len(starts)
                    starts.append(start), stops.append(start + length), suffix.append(-1), links.append(0)
                    starts[child] = start + length
                    edges[inner * width + text[start + length]] = child
                    edges[inner * width + symbol] = len(starts)
                    starts.append(place), stops.append(size), suffix.append(leaves), links.append(0)
                    leaves += 1
                    if made:
                        links[made] = inner
                    made = inner
                pending -= 1
                if node:
                    node = links[node]
                elif length:
                    length -= 1
                    edge = place - pending + 1

    def tour(self, reverse: bool = False) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Walk the tree in the order of the alphabet, or of the reversed one; the end of text always comes first.

        Returns each suffix's rank, its place in the tour, and the depths of
        the inner nodes in the order in which the walk comes back to them.
        """
        keys = np.fromiter(self.edges, np.int64, len(self.edges))
        children = np.fromiter(self.edges.values(), np.int64, len(self.edges))
        parents, symbols = np.divmod(keys, self.width)
        # the walk takes the last child of a list first
        order = np.lexsort((np.where(symbols > 0, symbols, self.width) if reverse else -symbols, parents))
        bounds = np.searchsorted(parents[order], np.arange(len(self.starts) + 1)).tolist()
        children = children[order].tolist()
        lengths = (np.array(self.stops) - np.array(self.starts)).tolist()
        suffix, ranks, places = self.suffix, [0] * len(self.text), [0] * len(self.text)
        depths, backs, stack, seen = [0] * len(self.starts), [], [0], 0
        while stack:
            node = stack.pop()
            if node < 0:
                backs.append(depths[~node])
            elif suffix[node] >= 0:
                ranks[suffix[node]], places[suffix[node]] = seen, len(backs)
                seen += 1
            else:
                depth = depths[node]
                for child in children[bounds[node]:bounds[node + 1]]:
                    depths[child] = depth + lengths[child]
                    stack += (~node, child)
        return np.array(ranks), np.array(places), np.array(backs, dtype=np.int32)


class Extensions:
    """Longest common extensions between suffixes, each in constant time."""

    def __init__(self, places: np.ndarray, backs: np.ndarray):
        self.places, self.minima = places, [backs]
        while (reach := 1 << len(self.minima)) <= len(backs):
            last = self.minima[-1]
            self.minima.append(np.minimum(last[:-(reach // 2)], last[reach // 2:]))

    def between(self, one: np.ndarray, two: np.ndarray) -> np.ndarray:
        """Length of what the suffixes at ``one`` and at ``two``, which differ pairwise, have in common."""
        low = np.minimum(self.places[one], self.places[two])
        high = np.maximum(self.places[one], self.places[two])
        level = np.frexp(high - low)[1] - 1
        found = np.empty(len(low), np.int64)
        for k in np.unique(level):
            at = level == k
            found[at] = np.minimum(self.minima[k][low[at]], self.minima[k][high[at] - (1 << k)])
        return found


def next_smaller(ranks: np.ndarray) -> np.ndarray:
    """For each place the next one of smaller rank; the last place has the smallest."""
    ranks, after = ranks.tolist(), [0] * len(ranks)
    for place in range(len(ranks) - 2, -1, -1):
        other, own = place + 1, ranks[place]
        while ranks[other] > own:
            other = after[other]
        after[place] = other
    return np.array(after[:-1], dtype=np.int64)


def runs_of(symbols: list[int], shortest: int = SHORTEST) -> np.ndarray:
    """All runs of a sequence as rows ``start, length, period``, sorted by start and period."""
    size, tree = len(symbols), SuffixTree(symbols)
    ranks, places, backs = tree.tour()
    forward = Extensions(places, backs)
    backward = Extensions(*SuffixTree(symbols[::-1]).tour()[1:])
    place, found = np.arange(size), []
    for order in (ranks, tree.tour(reverse=True)[0]):
        after = next_smaller(order)
        start = place - backward.between(size - place, size - after)
        length = after + forward.between(place, after) - start
        period = after - place
        whole = length >= np.maximum(shortest, 2 * period)
        found.append(np.stack([start, period, length], axis=1)[whole])
    return np.unique(np.concatenate(found), axis=0)[:, [0, 2, 1]]


def repetitive_parts(words: list[bytes], shortest: int = SHORTEST) -> Iterator[tuple[int, int]]:
    """Ranges of words outside which no run has a part.

    Within a run, all sequences of a few words recur one period away, except
    for fewer than that many in a row around the middle of a run of just two
    periods. A longer gap between recurring sequences therefore ends a part.
    """
    gram = max(1, min(GRAM_WORDS, (shortest + 1) // 2))
    hashes = window_hashes(words, gram)
    open_parts = [(0, len(words))]
    while open_parts:
        start, stop = open_parts.pop()
        if stop - start < shortest:
            continue
        _, group, times = np.unique(hashes[start:stop - gram + 1], return_inverse=True, return_counts=True)
        again = np.flatnonzero(times[group] > 1)
        if not len(again):
            continue
        gaps = np.flatnonzero(np.diff(again) > gram)
        firsts, lasts = again[np.append(0, gaps + 1)], again[np.append(gaps, len(again) - 1)]
        parts = [(start + int(a), start + int(b) + gram) for a, b in zip(firsts, lasts)]
        if parts == [(start, stop)]:
            yield start, stop
        else:
            open_parts += parts


def text_runs(words: list[bytes], shortest: int = SHORTEST) -> np.ndarray:
    """All runs of a text as rows ``start, length, period``, sorted by start and period."""
    found = [np.empty((0, 3), np.int64)]
    for start, stop in repetitive_parts(words, shortest):
        codes: dict[bytes, int] = {}
        runs = runs_of([codes.setdefault(w, len(codes) + 1) for w in words[start:stop]], shortest)
        found.append(runs + [start, 0, 0])
    runs = np.concatenate(found)
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def collapse(words: list[bytes], runs: np.ndarray) -> list[bytes]:
    """The words without the later periods of any run."""
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edges, runs[:, 0] + runs[:, 1], -1)
    return [w for w, inside in zip(words, np.cumsum(edges)) if not inside] if len(runs) else words


def _runs_column(text: Column, shortest: int) -> Column:
    @F.pandas_udf("start array<long>, length array<long>, period array<long>, collapsed string")
    def find(texts: pd.Series) -> pd.DataFrame:
        rows = []
        for text in texts:
            words = split_words(text)
            runs = text_runs(words, shortest)
            rows.append((*runs.T, b" ".join(collapse(words, runs)).decode()))
        return pd.DataFrame(rows, columns=["start", "length", "period", "collapsed"])
    return find(text)


def word_runs(docs: DataFrame, shortest: int = SHORTEST) -> DataFrame:
    """``(doc_id, runs, collapsed)`` for each row of ``docs (doc_id, text)``.

    ``runs`` lists every run as ``start, length, period`` in words, sorted by
    start and period: words one smallest period apart are equal, the run holds
    two periods and ``shortest`` words at least, and no neighbouring word
    carries it on. ``collapsed`` keeps a run's first period and drops the
    rest. Null, empty and short texts have no runs; repeated rows and rows
    without ``doc_id`` are treated like others, and an empty table gives an
    empty result. Other columns are ignored.
    """
    prepare_workers()
    return (docs.select("doc_id", _runs_column(F.col("text"), shortest).alias("found"))
            .select("doc_id", F.arrays_zip("found.start", "found.length", "found.period").alias("runs"),
                    "found.collapsed"))


def run_summary(docs: DataFrame) -> DataFrame:
    """For each document its number of runs, the longest one, and digests of all runs and of the collapsed text.

    Of equally long runs the one with the smallest start counts, then the one
    with the smallest period. A document without runs has nulls there.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("start"), (-r["period"]).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(
        F.concat_ws(",", r["start"].cast("string"), r["length"].cast("string"), r["period"].cast("string")),
        F.lit("\n")))
    return (word_runs(docs)
            .select("doc_id", F.size("runs").cast("long").alias("n_runs"), longest.alias("longest"),
                    F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
                    F.sha2("collapsed", 256).alias("collapsed_sha256"))
            .select("doc_id", "n_runs", (-F.col("longest.start")).alias("start"), "longest.length",
                    (-F.col("longest.period")).alias("period"),
                    F.expr("1000 * longest.length div -longest.period").alias("exponent_milli"),
                    "runs_sha256", "collapsed_sha256"))
