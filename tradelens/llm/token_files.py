"""Token ids of a corpus in seekable binary files.

A file holds one Zstandard frame per document (its ids as little-endian
unsigned 32-bit integers), then a frame that lists the documents, then a seek
table in a skippable frame: compressed size, plain size and checksum of every
frame. A reader takes the table from the end of the file and decompresses only
the documents it is asked for; a plain Zstandard tool can read the file too.

Documents lie in ascending ``doc_id`` order within and across files, so every
document has a position in the corpus-wide sequence of ids.
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import accumulate

import numpy as np
import pandas as pd
import xxhash
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tradelens.llm.shared_files import create, open_input
from tradelens.llm.staging import TOKENIZER_DIR, read_table, prepare_workers, stage
from tradelens.session import run_folder

TOKENIZER_FILE = "byte_bpe_50k.json"
#: Appended to every document.
END_ID = 0
#: Words whose ids a task remembers at once.
MEMO_WORDS = 1_000_000
#: Ids handed from a reading task to Spark at once, in bytes.
READ_BATCH = 16 << 20

#: The seekable Zstandard format: skippable frame, table entries, footer.
SKIPPABLE_MAGIC, SEEKABLE_MAGIC = 0x184D2A5E, 0x8F92EAB1
HEADER, ENTRY, FOOTER = struct.Struct("<II"), struct.Struct("<III"), struct.Struct("<IBI")
HAS_CHECKSUMS = 0x80
#: Documents of a file: id (the smallest value where it is null) and first id's place in the file.
LISTED = np.dtype([("doc_id", "<i8"), ("start", "<i8")])
NO_ID = np.iinfo(np.int64).min
#: Byte-level vocabularies write bytes as letters: printable ones as they are, the others from code point 256 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = {byte: 256 + n for n, byte in enumerate(b for b in range(256) if b not in PRINTABLE)}
SPACE_LETTER = chr(BYTE_LETTERS[ord(" ")])


class WordMemo:
    """The tokenizer library's ids for whole texts, asking it once per word.

    A space or line break after anything but white space starts a new piece in
    byte-level BPE, and so does punctuation after a letter. The ids of the
    parts between such places don't depend on their surroundings. Texts with
    other runs of white space inside go to the library whole.
    """

    MARKS = ".,;:!?"

    def __init__(self, tokenizer_json: str, limit: int = MEMO_WORDS):
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.tokenizer.encode_special_tokens = True
        self.limit = limit
        self.merge = self.tokenizer.model.tokenize
        self.line_break = self.ask("\n")
        self.known: dict[str, bytes] = {}
        self.ends: dict[str, bytes] = {}

    def ask(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def word(self, word: str) -> bytes | None:
        """Ids of ``word`` with a space before it, or as it is if it begins with a line break.

        None for what is empty or ends in white space, as what follows it counts there.
        """
        if not word or word[-1].isspace():
            return None
        core = word.rstrip(self.MARKS)
        letters = core.removeprefix("\n")
        if not letters.isalpha():
            ids = self.ask(word if word[0] == "\n" else " " + word)
        elif core != word:
            marks = word[len(core):]
            ids = (self.known.get(core) or self.word(core)) + (self.ends.get(marks) or self.end(marks))
        else:  # one piece, so only the merges are left to do
            piece = letters if letters.isascii() else letters.encode().decode("latin-1").translate(BYTE_LETTERS)
            start = self.line_break if word[0] == "\n" else b""
            ids = start + array("I", [t.id for t in self.merge(piece if start else SPACE_LETTER + piece)]).tobytes()
        if len(self.known) >= self.limit:
            self.known.clear()
        self.known[word] = ids
        return ids

    def end(self, marks: str) -> bytes:
        ids = self.ask(marks)
        if len(marks) < 4:
            self.ends[marks] = ids
        return ids

    def encode(self, text: str) -> bytes:
        body = text.rstrip(" \n")
        first, *rest = body.replace("\n", " \n").split(" ")
        known, word = self.known.get, self.word
        parts = [known(w) or word(w) for w in rest]
        if first[-1:].isspace() or None in parts:
            return self.ask(text)
        return b"".join([self.ask(first), *parts, self.ask(text[len(body):])])


@lru_cache(maxsize=2)
def _memo(tokenizer_json: str) -> WordMemo:
    return WordMemo(tokenizer_json)


class TokenFileWriter:
    """Writes documents' ids to one file."""

    def __init__(self, file):
        self.file = file
        self.compressor = zstandard.ZstdCompressor(level=3, write_checksum=True, write_content_size=True)
        self.entries: list[bytes] = []
        self.listed: list[tuple[int, int]] = []
        self.n_tokens = 0

    def _frame(self, data: bytes) -> None:
        frame = self.compressor.compress(data)
        self.file.write(frame)
        self.entries.append(ENTRY.pack(len(frame), len(data), xxhash.xxh64_intdigest(data) & 0xFFFFFFFF))

    def add(self, doc_id: int | None, ids: bytes) -> None:
        self._frame(ids)
        self.listed.append((NO_ID if doc_id is None else doc_id, self.n_tokens))
        self.n_tokens += len(ids) // 4

    def close(self) -> None:
        self._frame(np.array(self.listed, dtype=LISTED).tobytes())
        table = b"".join(self.entries) + FOOTER.pack(len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.file.write(HEADER.pack(SKIPPABLE_MAGIC, len(table)) + table)
        self.file.close()


class TokenFileReader:
    """Reads chosen documents of one file."""

    def __init__(self, file):
        self.file = file
        end = file.size()
        frames, _, magic = FOOTER.unpack(self._at(end - FOOTER.size, FOOTER.size))
        if magic != SEEKABLE_MAGIC:
            raise ValueError("no seek table at the end of the file")
        table = self._at(end - FOOTER.size - frames * ENTRY.size, frames * ENTRY.size)
        self.entries = list(ENTRY.iter_unpack(table))
        self.offsets = [0, *accumulate(e[0] for e in self.entries)]
        self.documents = np.frombuffer(self._frame(frames - 1), dtype=LISTED)

    def _at(self, offset: int, size: int) -> bytes:
        self.file.seek(offset)
        return self.file.read(size)

    def _frame(self, number: int) -> bytes:
        packed, plain, checksum = self.entries[number]
        data = zstandard.ZstdDecompressor().decompress(self._at(self.offsets[number], packed), max_output_size=plain)
        if xxhash.xxh64_intdigest(data) & 0xFFFFFFFF != checksum:
            raise ValueError(f"frame {number} doesn't match its checksum")
        return data

    def read(self, wanted: set[int] | None = None) -> Iterator[tuple[int | None, int, bytes]]:
        """``(doc_id, start in the file, ids)`` of all or the wanted documents."""
        for number, (doc_id, start) in enumerate(self.documents.tolist()):
            if wanted is None or doc_id in wanted:
                yield None if doc_id == NO_ID else doc_id, start, self._frame(number)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str) -> DataFrame:
    """Encode ``docs (doc_id, text)`` into files of ``folder``; ``(path, start, n_docs, n_tokens)`` per file.

    Null texts count as empty. Rows without ``doc_id`` come first, repeated
    ids next to each other. ``start`` counts the ids in the files before.
    """
    spark = docs.sparkSession
    with open(tokenizer_file, encoding="utf-8") as file:
        tokenizer = spark.sparkContext.broadcast(file.read())
    end = np.array([END_ID], dtype="<u4").tobytes()

    prepare_workers()

    def write(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        memo, writer, path, place = _memo(tokenizer.value), None, "", 0
        for batch in batches:
            for doc_id, text, task in zip(batch.doc_id.astype(object), batch.text, batch.task):
                if writer is None:
                    path, file = create(folder, ".ids.zst")
                    writer, place = TokenFileWriter(file), task
                writer.add(None if pd.isna(doc_id) else int(doc_id), memo.encode(text or "") + end)
        if writer is not None:
            writer.close()
            yield pd.DataFrame({"task": [place], "path": [path], "n_docs": [len(writer.listed)],
                                "n_tokens": [writer.n_tokens]})

    ordered = (docs.select("doc_id", "text").repartitionByRange("doc_id")
               .sortWithinPartitions("doc_id", "text").withColumn("task", F.spark_partition_id()))
    written = stage(ordered.mapInPandas(write, "task int, path string, n_docs long, n_tokens long"), "token-files")
    files = sorted(written.collect(), key=lambda f: f.task)  # one row per file
    starts = accumulate((f.n_tokens for f in files), initial=0)
    return spark.createDataFrame([(f.path, start, f.n_docs, f.n_tokens) for f, start in zip(files, starts)],
                                 "path string, start long, n_docs long, n_tokens long")


def read_token_files(files: DataFrame, wanted: set[int] | None = None) -> DataFrame:
    """``(doc_id, start, ids)`` of all or a few wanted documents of ``files (path, start)``.

    ``start`` counts the ids of all documents before it, ``ids`` is binary.
    """
    prepare_workers()

    def read(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for path, base in zip(batch.path, batch.start):
                rows, size = [], 0
                with open_input(path) as file:
                    for doc_id, start, ids in TokenFileReader(file).read(wanted):
                        rows.append((doc_id, base + start, ids))
                        size += len(ids) + 100
                        if size > READ_BATCH:
                            yield _table(rows)
                            rows, size = [], 0
                yield _table(rows)

    spread = files.select("path", "start").repartition(max(1, files.count()))
    return spread.mapInPandas(read, "doc_id long, start long, ids binary")


def _table(rows: list[tuple]) -> pd.DataFrame:
    table = pd.DataFrame(rows, columns=["doc_id", "start", "ids"])
    return table.astype({"doc_id": "Int64", "start": "int64"})


def token_files_job(spark: SparkSession, data_dir: str, tokenizer_file: str | None = None) -> DataFrame:
    """Write every document's ids to files, read them back and digest them.

    ``(doc_id, start, n_tokens, ids_crc32)``; the counts include the end id.
    """
    files = write_token_files(read_table(spark, data_dir, "documents"),
                              tokenizer_file or os.path.join(TOKENIZER_DIR, TOKENIZER_FILE),
                              run_folder(spark, "token-files"))
    return read_token_files(files).select(
        "doc_id", "start", F.expr("length(ids) div 4").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
