"""Passages that several documents share, kept only where they come first.

Every window of a fixed number of words gets a Rabin-Karp hash: a polynomial
of its word hashes, rolled along the text. Windows with equal hashes are
gathered by a shuffle and counted; all but those of the first document are
repeats, and the repeated windows of a document merge into the longest spans
to remove. Hashes have 64 bits and are not compared word by word afterwards.

A corpus has about as many windows as words, so their way to the shuffle
decides the cost. A task packs them: of each block of documents it sends every
hash once, with the block's first document that has it, in one row a bucket. A
passage that a third of all documents share thus arrives once a block, and the
other copies in the block are known to be repeats without being compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.staging import prepare_workers, read_table

WINDOW_WORDS = 13
#: Multiplier of the rolling hash and its inverse, modulo 2**64.
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)
#: Windows that a task gathers before it sends them.
BLOCK_WINDOWS = 1 << 21
#: Bytes of text whose windows one bucket holds on average; a bucket must fit in a task's memory.
BUCKET_BYTES = 1 << 23


def split_words(text: str | None) -> list[bytes]:
    """Words between ASCII white space."""
    return (text or "").encode().split()


def window_hashes(words: list[bytes], size: int = WINDOW_WORDS) -> np.ndarray:
    """A hash for each ``size`` words in a row, in order."""
    if len(words) < size:
        return np.empty(0, np.uint64)
    values = np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))
    # a window is the difference of two prefix sums, scaled by the place where it starts
    shrink = np.multiply.accumulate(np.full(len(words), INVERSE, np.uint64))
    grow = np.multiply.accumulate(np.full(len(words), BASE, np.uint64))
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(values * shrink, dtype=np.uint64)])
    return (sums[size:] - sums[:-size]) * grow[:len(words) - size + 1]


def first_owners(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the windows by hash and document, and each one's smallest document in that order."""
    order = np.lexsort((docs, hashes))
    ranked = hashes[order]
    heads = np.flatnonzero(np.concatenate([[True], ranked[1:] != ranked[:-1]])) if len(order) else order
    return order, np.repeat(docs[order[heads]], np.diff(np.append(heads, len(order))))


def _pack(docs: np.ndarray) -> bytes:
    return zstandard.compress(np.diff(docs, prepend=0).tobytes(), 1)


def _unpack(packed: bytes) -> np.ndarray:
    return np.cumsum(np.frombuffer(zstandard.decompress(packed), np.int64))


def _rows(keys: np.ndarray, docs: np.ndarray, hashes: np.ndarray, settled: bool) -> list[tuple]:
    """One row for each key, with its documents and hashes packed."""
    order = np.argsort(keys, kind="stable")
    cuts = np.flatnonzero(np.diff(keys[order])) + 1
    return [(int(keys[part[0]]), settled, _pack(docs[part]), hashes[part].tobytes())
            for part in np.split(order, cuts) if len(part)]


def _blocks(frames: Iterator[pd.DataFrame], size: int, block: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Documents and hashes of all windows, about ``block`` at a time."""
    docs, hashes, held = [], [], 0
    for frame in frames:
        for doc_id, text in zip(frame["doc_id"], frame["text"]):
            found = window_hashes(split_words(text), size)
            docs.append(np.full(len(found), doc_id, np.int64))
            hashes.append(found)
            held += len(found)
            if held >= block:
                yield np.concatenate(docs), np.concatenate(hashes)
                docs, hashes, held = [], [], 0
    if held:
        yield np.concatenate(docs), np.concatenate(hashes)


def repeated_windows(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, hashes)``: for each document the windows that also start in one with a smaller id.

    ``hashes`` lists their hashes as signed numbers. Documents without such
    windows have no row; rows without ``doc_id`` neither repeat others nor are
    repeated.
    """
    prepare_workers()
    texts = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets, block = 1 + total // BUCKET_BYTES, BLOCK_WINDOWS

    def send(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for docs, hashes in _blocks(frames, size, block):
            order, owners = first_owners(hashes, docs)
            docs, hashes = docs[order], hashes[order]
            new = np.concatenate([[True], hashes[1:] != hashes[:-1]])
            # a bucket's rows are sorted by document, which packs best
            mine, again = np.flatnonzero(new), np.flatnonzero(docs > owners)
            mine, again = mine[np.argsort(docs[mine], kind="stable")], again[np.argsort(docs[again], kind="stable")]
            yield pd.DataFrame(
                _rows((hashes[mine] % np.uint64(buckets)).astype(np.int64), docs[mine], hashes[mine], False)
                + _rows(docs[again] % buckets, docs[again], hashes[again], True),
                columns=["bucket", "settled", "docs", "hashes"])

    def settle(frame: pd.DataFrame) -> pd.DataFrame:
        parts = {}
        for settled, rows in frame.groupby("settled"):
            parts[settled] = (np.concatenate([_unpack(d) for d in rows["docs"]]),
                              np.frombuffer(b"".join(rows["hashes"]), np.uint64))
        docs, hashes = parts.get(True, (np.empty(0, np.int64), np.empty(0, np.uint64)))
        if False in parts:
            all_docs, all_hashes = parts[False]
            order, owners = first_owners(all_hashes, all_docs)
            order = order[all_docs[order] > owners]
            docs, hashes = np.append(docs, all_docs[order]), np.append(hashes, all_hashes[order])
        return pd.DataFrame({"doc_id": docs, "hash": hashes.view(np.int64)})

    return (texts.mapInPandas(send, "bucket long, settled boolean, docs binary, hashes binary")
            .groupBy("bucket").applyInPandas(settle, "doc_id long, hash long")
            .groupBy("doc_id").agg(F.collect_list("hash").alias("hashes")))


def cut_spans(text: str | None, hashes: np.ndarray, size: int = WINDOW_WORDS) -> tuple:
    """``(n_words, n_removed, starts, stops, kept)`` of a text without the windows in ``hashes``."""
    words = split_words(text)
    edges = np.zeros(len(words) + 2, np.int64)
    if len(hashes):
        found = np.flatnonzero(np.isin(window_hashes(words, size), hashes))
        edges[found + 1] += 1
        edges[found + size + 1] -= 1
    covered = np.cumsum(edges)[:-1] > 0
    turns = np.flatnonzero(np.diff(covered, append=False))
    kept = [w for w, gone in zip(words, covered[1:]) if not gone] if len(turns) else words
    return len(words), len(words) - len(kept), turns[::2], turns[1::2], b" ".join(kept).decode()


def _cut_column(text: Column, hashes: Column, size: int) -> Column:
    @F.pandas_udf("n_words long, n_removed long, starts array<long>, stops array<long>, kept string")
    def cut(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = [cut_spans(t, np.array([] if h is None else h, np.int64).view(np.uint64), size)
                for t, h in zip(texts, found)]
        return pd.DataFrame(rows, columns=["n_words", "n_removed", "starts", "stops", "kept"])
    return cut(text, hashes)


def remove_repeats(docs: DataFrame, size: int = WINDOW_WORDS) -> DataFrame:
    """``(doc_id, n_words, n_removed, starts, stops, kept)`` for each row of ``docs (doc_id, text)``.

    A word goes if a window over it, ``size`` words long, also starts in a
    document with a smaller ``doc_id``; all windows are judged on the texts as
    they come. ``starts`` and ``stops`` bound the removed spans by word number,
    ``kept`` joins the other words by a space. Null and empty texts have no
    words; rows without ``doc_id`` stay whole; rows that share an id lose what
    a smaller id has, not what they share. An empty table gives an empty
    result. Other columns are ignored.
    """
    texts = docs.select("doc_id", "text")
    return (texts.join(repeated_windows(texts, size), "doc_id", "left")
            .select("doc_id", _cut_column(F.col("text"), F.col("hashes"), size).alias("cut"))
            .select("doc_id", "cut.*"))


def remove_repeats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word counts of every document, and a digest of what is left without repeated passages."""
    return (remove_repeats(read_table(spark, data_dir, "documents"))
            .select("doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256")))
