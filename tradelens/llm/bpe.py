"""Byte-level BPE encoding and decoding of texts of any length.

Concatenation of token lists is not the encoding of the joined text: tokens at
the seam may merge or split anew. So a text is encoded as a tree: halves are
encoded on their own, and at each join a window around the seam is encoded
again. The window grows until both of its ends lie where a word ends and white
space begins. No match of the split pattern crosses such a place, whatever
surrounds it, so the tokens outside the window are final. Decoding needs no
window: the ids are halved down to short lists and the bytes of neighbours
are joined.
"""

from __future__ import annotations

import base64
import os
import re
from functools import lru_cache
from hashlib import sha256

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.staging import TOKENIZER_DIR, read_table, prepare_workers

RANK_FILE = "byte_bpe_multi_50k.tiktoken"
#: Pieces that the rank files' tokenizer encodes separately.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Texts up to this many characters are leaves of the tree.
LEAF_CHARS = 4096
#: Lists of up to this many ids are leaves when decoding.
LEAF_IDS = 4096
FIRST_WINDOW = 64
#: White space right after anything else always starts a new piece.
CUT = re.compile(r"(?<=\S)(?=[ \n])")


class TreeEncoder:
    """Encodes by joining halves; equal to encoding the whole text at once."""

    def __init__(self, ranks: bytes, leaf_chars: int = LEAF_CHARS, leaf_ids: int = LEAF_IDS):
        table = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}
        self.bpe = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=table, special_tokens={})
        self.leaf_chars, self.leaf_ids = leaf_chars, leaf_ids

    def encode(self, text: str) -> list[int]:
        if len(text) <= self.leaf_chars:
            return self.bpe.encode_ordinary(text)
        seam = len(text) // 2
        return self.join(text, seam, self.encode(text[:seam]), self.encode(text[seam:]))

    def join(self, text: str, seam: int, left: list[int], right: list[int]) -> list[int]:
        """Tokens of ``text`` from those of its parts before and after ``seam``."""
        start, stop = stable_window(text, seam)
        before = len(self.bpe.encode_ordinary(text[start:seam]))
        after = len(self.bpe.encode_ordinary(text[seam:stop]))
        return left[:len(left) - before] + self.bpe.encode_ordinary(text[start:stop]) + right[after:]

    def decode(self, ids: list[int]) -> bytes:
        if len(ids) <= self.leaf_ids:
            return self.bpe.decode_bytes(ids)
        middle = len(ids) // 2
        return self.decode(ids[:middle]) + self.decode(ids[middle:])


def stable_window(text: str, seam: int) -> tuple[int, int]:
    """The smallest tried window around ``seam`` whose ends are certain piece starts."""
    reach = FIRST_WINDOW
    while True:
        low, high = max(0, seam - reach), min(len(text), seam + reach)
        cuts = [m.start() for m in CUT.finditer(text, low, high)]
        start = max((c for c in cuts if c <= seam), default=0 if low == 0 else None)
        stop = min((c for c in cuts if c >= seam), default=len(text) if high == len(text) else None)
        if start is not None and stop is not None:
            return start, stop
        reach *= 2


@lru_cache(maxsize=2)
def _encoder(ranks: bytes) -> TreeEncoder:
    return TreeEncoder(ranks)


class BpeColumns:
    """Column functions for one rank file, read once and sent to the executors.

    The file may lie on the driver only. Null texts encode like empty ones, to
    no tokens; null token lists decode to no bytes.
    """

    def __init__(self, spark: SparkSession, rank_file: str):
        prepare_workers()
        with open(rank_file, "rb") as file:
            self.ranks = spark.sparkContext.broadcast(file.read())

    def encode(self, text: Column) -> Column:
        """Token ids as ``array<int>``."""
        ranks = self.ranks

        @F.pandas_udf("array<int>")
        def encode(texts: pd.Series) -> pd.Series:
            bpe = _encoder(ranks.value)
            return pd.Series([np.array(bpe.encode(t or ""), dtype=np.int32) for t in texts], dtype=object)
        return encode(text)

    def decode(self, ids: Column) -> Column:
        """The bytes that token ids stand for."""
        ranks = self.ranks

        @F.pandas_udf("binary")
        def decode(lists: pd.Series) -> pd.Series:
            bpe = _encoder(ranks.value)
            return pd.Series([b"" if x is None else bpe.decode(x.tolist()) for x in lists], dtype=object)
        return decode(ids)

    def digests(self, text: Column) -> Column:
        """Count and digest of a text's ids, and digest of what they decode to, without keeping either."""
        ranks = self.ranks

        @F.pandas_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
        def digest(texts: pd.Series) -> pd.DataFrame:
            bpe, rows = _encoder(ranks.value), []
            for text in texts:
                ids = bpe.encode(text or "")
                rows.append((len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(),
                             sha256(bpe.decode(ids)).hexdigest()))
            return pd.DataFrame(rows, columns=["n_tokens", "ids_sha256", "decoded_sha256"])
        return digest(text)


def encode_documents(docs: DataFrame, rank_file: str | None = None) -> DataFrame:
    """``(doc_id, n_tokens, ids_sha256, decoded_sha256)`` for each row of ``docs (doc_id, text)``.

    ``ids_sha256`` digests the decimal ids joined by commas, ``decoded_sha256``
    the decoded bytes, which equal the text's UTF-8 bytes. Other columns are
    ignored; repeated rows and rows without ``doc_id`` are encoded like others.
    """
    columns = BpeColumns(docs.sparkSession, rank_file or os.path.join(TOKENIZER_DIR, RANK_FILE))
    return docs.select("doc_id", columns.digests(F.col("text")).alias("found")).select("doc_id", "found.*")


def encode_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Token counts and digests of every document, and proof that decoding restores it."""
    return encode_documents(read_table(spark, data_dir, "documents"))
