"""Fill-in-the-middle examples: a document's middle moves to its end.

A text is cut at two places between units (a word of letters, or any other
character), so that a model learns to write what fits between a beginning and
an end. The places where a cut may fall are kept as a compressed set of
offsets. Offsets are grouped by their upper bits; a group is a sorted array, a
bitmap or a list of runs, whichever is smallest. The cut after ``r`` units is
the set's ``r``-th offset: cumulative counts name the group, and a search
inside the group finds the offset.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.staging import prepare_workers, read_table

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
#: Offsets of one container share all bits but the lowest sixteen.
SPAN = 1 << 16
#: Percentage of documents to transform, and of these the percentage that puts the suffix first.
RATE, SUFFIX_FIRST = 90, 20


class ArrayContainer:
    """Few offsets, sorted."""

    def __init__(self, low: np.ndarray):
        self.low = low.astype(np.uint16)

    def select(self, rank: int) -> int:
        return int(self.low[rank])


class BitmapContainer:
    """Many scattered offsets: one bit for each possible one."""

    def __init__(self, low: np.ndarray):
        bits = np.zeros(SPAN, np.uint8)
        bits[low] = 1
        self.bytes = np.packbits(bits)

    def select(self, rank: int) -> int:
        before = np.cumsum(np.bitwise_count(self.bytes), dtype=np.int64)
        place = int(np.searchsorted(before, rank, side="right"))
        left = rank - (int(before[place - 1]) if place else 0)
        return place * 8 + int(np.flatnonzero(np.unpackbits(self.bytes[place:place + 1]))[left])


class RunContainer:
    """Unbroken runs of offsets: where each starts and how many offsets come before it."""

    def __init__(self, low: np.ndarray, heads: np.ndarray):
        self.starts, self.before = low[heads].astype(np.uint16), heads.astype(np.uint16)

    def select(self, rank: int) -> int:
        run = int(np.searchsorted(self.before, rank, side="right")) - 1
        return int(self.starts[run]) + rank - int(self.before[run])


def container(low: np.ndarray) -> ArrayContainer | BitmapContainer | RunContainer:
    """The smallest container for sorted offsets below ``SPAN``."""
    heads = np.flatnonzero(np.diff(low, prepend=-2) != 1)
    if 4 * len(heads) < min(2 * len(low), SPAN // 8):
        return RunContainer(low, heads)
    return ArrayContainer(low) if 2 * len(low) <= SPAN // 8 else BitmapContainer(low)


class BoundarySet:
    """The offsets of a text, in code points, where one unit ends and the next begins, both ends included."""

    def __init__(self, text: str):
        self.keys, self.containers, counts, letter = [], [], [0], False
        for start in range(0, len(text) + 1, SPAN):
            chars = np.frombuffer(text[start:start + SPAN].encode("utf-32-le", "surrogatepass"), np.uint32)
            letters = np.concatenate([[letter], (chars | 32) - 97 < 26])
            low = np.flatnonzero(~(letters[1:] & letters[:-1])).astype(np.int64)
            letter = bool(letters[-1])
            if start + len(chars) == len(text) and len(chars) < SPAN:
                low = np.append(low, len(chars))
            if len(low):
                self.keys.append(start)
                self.containers.append(container(low))
                counts.append(counts[-1] + len(low))
        self.counts = np.array(counts)

    def __len__(self) -> int:
        return int(self.counts[-1])

    def select(self, rank: int) -> int:
        """The offset with ``rank`` smaller ones in the set."""
        place = int(np.searchsorted(self.counts, rank, side="right")) - 1
        return self.keys[place] + self.containers[place].select(rank - int(self.counts[place]))


def draws(doc_id: int | None, seed: int) -> list[int]:
    """Four numbers that depend on the document's id and the seed alone."""
    digest = sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    return [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]


def transform(doc_id: int | None, text: str | None, seed: int = 1, rate: int = RATE,
              suffix_first: int = SUFFIX_FIRST) -> tuple:
    """``(n, form, prefix_chars, middle_chars, output)`` of one document."""
    text = text or ""
    cuts = BoundarySet(text)
    n = len(cuts) - 1
    one, two, chance, order = draws(doc_id, seed)
    if not text or chance % 100 >= rate or any(mark in text for mark in (PREFIX, SUFFIX, MIDDLE)):
        return n, "plain", None, None, text
    start, stop = (cuts.select(rank) for rank in sorted((one % (n + 1), two % (n + 1))))
    prefix, middle, suffix = text[:start], text[start:stop], text[stop:]
    if order % 100 < suffix_first:
        return n, "spm", start, stop - start, f"{SUFFIX}{suffix}{PREFIX}{prefix}{MIDDLE}{middle}"
    return n, "psm", start, stop - start, f"{PREFIX}{prefix}{SUFFIX}{suffix}{MIDDLE}{middle}"


def fill_in_middle(docs: DataFrame, seed: int = 1, rate: int = RATE, suffix_first: int = SUFFIX_FIRST) -> DataFrame:
    """``(doc_id, n, form, prefix_chars, middle_chars, output)`` for each row of ``docs (doc_id, text)``.

    ``form`` is ``psm`` or ``spm`` for the order of prefix, suffix and middle
    in ``output``, or ``plain`` for a text that stays as it is: empty and null
    ones, those that hold a marker already, and ``100 - rate`` percent of the
    others. Cuts depend on ``doc_id`` and ``seed`` alone, so repeated rows are
    cut alike; rows without ``doc_id`` share one draw. An empty table gives an
    empty result. Other columns are ignored.
    """
    prepare_workers()

    @F.pandas_udf("n long, form string, prefix_chars long, middle_chars long, output string")
    def cut(ids: pd.Series, texts: pd.Series) -> pd.DataFrame:
        rows = [transform(None if i is None else int(i), t, seed, rate, suffix_first) for i, t in zip(ids, texts)]
        frame = pd.DataFrame(rows, columns=["n", "form", "prefix_chars", "middle_chars", "output"])
        return frame.astype({"prefix_chars": "Int64", "middle_chars": "Int64"})
    # as text, since ids of a column with nulls would reach Python as floating-point numbers
    return docs.select("doc_id", cut(F.col("doc_id").cast("string"), "text").alias("cut")).select("doc_id", "cut.*")


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` made ``output`` from."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}", -1)
    return (F.when(form == "plain", output)
            .when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))


def fill_in_middle_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cuts of every document, and digests of the example and of the text restored from it."""
    return fill_in_middle(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
        F.sha2(restore(F.col("output"), F.col("form")), 256).alias("restored_sha256"))
