"""Corpus jobs from end to end: archives, token files, tokens, toxicity, and the pipeline as a whole."""

from __future__ import annotations

import os
import random
from binascii import crc32
from hashlib import sha256

import numpy as np
import pytest
import tiktoken
from pyspark.sql import functions as F
from tiktoken.load import load_tiktoken_bpe
from tokenizers import Tokenizer
from tradelens.llm import bpe, token_files, toxicity, warc
from tradelens.llm.staging import read_table

PAGES = "page_id long, url string, html string, digest string"
LETTERS = "abcdefghijklmnopqrstuvwxyz"


@pytest.fixture
def rng():
    return random.Random(8)


def _words(rng, count):
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(2, 9))) for _ in range(count))


def test_archived_pages_come_back_with_their_first_copy(spark, scratch, rng):
    bodies = ["", None, "short", "x" * 99, "é" * 50, *[_words(rng, 60) for _ in range(12)]]
    pages = {n: rng.choice(bodies) for n in rng.sample(range(10_000), 300)}
    table = spark.createDataFrame([(n, f"http://a.example/{n}", html, "taken") for n, html in pages.items()], PAGES)
    archives = warc.write_archives(table.repartition(5), scratch)
    first = {}
    for n in sorted(pages):
        first.setdefault(pages[n] or "", n)
    for split in (3000, warc.SPLIT_BYTES):
        found = {r.record_id: r for r in warc.read_archives(archives, split).collect()}
        assert len(found) == len(pages)
        for n, html in pages.items():
            row, body = found[f"<urn:page:{n}>"], (html or "").encode()
            revisit = len(body) >= 100 and first[html] != n
            assert (row.payload_bytes, row.payload_digest) == (len(body), sha256(body).hexdigest())
            assert (row.record_type, row.refers_to) == (("revisit", f"<urn:page:{first[html]}>") if revisit
                                                        else ("response", None))
    assert warc.read_archives(warc.write_archives(table.limit(0), scratch)).isEmpty()


def _odd_texts(rng):
    return {1: None, 2: "", 5: "a", 3: "  \n\t ", 9: "é漢😀 <|endoftext|> don't 12345", 7: _words(rng, 9000),
            **{n: _words(rng, rng.randrange(50)) for n in range(20, 80)}}


def test_token_files_keep_the_order_of_all_documents(spark, scratch, rng, vocabulary):
    path = os.path.join(vocabulary, token_files.TOKENIZER_FILE)
    texts, library = _odd_texts(rng), Tokenizer.from_file(path)
    library.encode_special_tokens = True  # a text's own characters never make a special token
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(6)
    files = token_files.write_token_files(docs, path, scratch)
    found = {r.doc_id: (r.start, bytes(r.ids)) for r in token_files.read_token_files(files).collect()}
    start = 0
    for n in sorted(texts):
        ids = np.array([*library.encode(texts[n] or "", add_special_tokens=False).ids, 0], "<u4")
        assert found.pop(n) == (start, ids.tobytes())
        start += len(ids)
    assert not found and files.agg(F.sum("n_tokens")).first()[0] == start
    some = token_files.read_token_files(files, {7, 2}).select("doc_id").collect()
    assert sorted(r.doc_id for r in some) == [2, 7]
    assert token_files.read_token_files(token_files.write_token_files(docs.limit(0), path, scratch)).isEmpty()


def _expected_tokens(library, text):
    ids = library.encode_ordinary(text or "")
    return len(ids), sha256(",".join(map(str, ids)).encode()).hexdigest(), sha256((text or "").encode()).hexdigest()


@pytest.fixture(scope="module")
def library(vocabulary):
    ranks = load_tiktoken_bpe(os.path.join(vocabulary, bpe.RANK_FILE))
    return tiktoken.Encoding("corpus", pat_str=bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})


def test_token_digests_equal_the_library(spark, rng, vocabulary, library):
    texts = _odd_texts(rng)
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    encoded = bpe.encode_documents(docs, os.path.join(vocabulary, bpe.RANK_FILE))
    assert {r.doc_id: tuple(r)[1:] for r in encoded.collect()} == {
        n: _expected_tokens(library, t) for n, t in texts.items()}
    assert bpe.encode_documents(docs.limit(0)).isEmpty()


def test_toxic_documents_without_a_learnt_label_are_found(spark, data_root):
    folder = os.path.join(data_root, "sf0.1")
    docs, labels = read_table(spark, folder, "documents"), read_table(spark, folder, "labels")
    judged = (toxicity.toxicity_report(docs, labels).where("held_out")
              .join(labels.select("doc_id", "toxic").distinct(), "doc_id"))
    shares = {r.toxic: r.rejected for r in judged.groupBy("toxic").agg(F.avg("predicted").alias("rejected")).collect()}
    assert shares[1] >= 0.8 and shares[0] <= 0.03


@pytest.fixture
def corpus(spark, scratch, rng):
    """Made-up documents in a folder; the insults and credentials are inventions for the test."""
    texts, kinds = {}, {}
    for n in range(400):
        text, kind = f"{_words(rng, 30)}. {_words(rng, 30)}.", "clean"
        if n % 4 == 1:
            text, kind = f"{text} {_words(rng, 5)} {rng.choice(['zorgling', 'zorgler'])} {_words(rng, 5)}.", "toxic"
        elif n % 10 == 2:
            text, kind = f"{text} token = {'Q7x' * 6}", "secret"
        elif n % 10 == 4:
            text, kind = texts[n - 4].upper(), "copy"
        texts[n], kinds[n] = text, kind
    rows = [(n, t, rng.choice(["en", "de"]), "hot" if n % 3 else "cold", len(t)) for n, t in texts.items()]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(
        f"{scratch}/documents.parquet")
    spark.createDataFrame([(n, int(kind == "toxic")) for n, kind in kinds.items()], "doc_id long, toxic int").write.parquet(
        f"{scratch}/labels.parquet")
    return scratch, texts, kinds
