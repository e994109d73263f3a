"""Repeated passages, periodic runs and fill-in-the-middle examples against plain versions of their rules."""

from __future__ import annotations

import random
import re
from hashlib import sha256

import numpy as np
import pytest
from pyspark.sql import functions as F

from tradelens.llm import fill_in_middle as fim
from tradelens.llm import repeats, word_runs

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def passages(rng: random.Random, size: int) -> str:
    return " ".join(rng.choice("sun moon tree road house river cloud stone é 漢字".split()) for _ in range(size))


@pytest.fixture(scope="module")
def odd_docs(spark):
    """Made-up texts that share passages, with copies, empty and null texts, rows without id and extra columns."""
    rng = random.Random(7)
    shared = [passages(rng, n) for n in (12, 13, 14, 60)]
    texts = ["  ".join([passages(rng, rng.randrange(30)), rng.choice(shared), passages(rng, rng.randrange(30))])
             for _ in range(60)]
    rows = list(enumerate([*texts, texts[0], texts[1], shared[3], shared[3], "", None, " \n\t", passages(rng, 3000)]))
    rng.shuffle(rows)
    rows += [(None, shared[3]), (None, None)]
    return rows, spark.createDataFrame([(i, t, "x", 1) for i, t in rows],
                                       "doc_id long, text string, hashes string, n_words int").repartition(5)


def removed_words(rows: list[tuple], size: int) -> dict:
    """Kept words of each document by its id."""
    first, kept = {}, {}
    for doc_id, text in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        words, gone = WORD.findall(text or ""), set()
        for i in range(len(words) - size + 1):
            if first.setdefault(tuple(words[i:i + size]), doc_id) < doc_id:
                gone.update(range(i, i + size))
        kept[doc_id] = [w for i, w in enumerate(words) if i not in gone]
    return kept


@pytest.mark.parametrize("block", [50, repeats.BLOCK_WINDOWS])
def test_only_the_first_document_keeps_a_shared_passage(odd_docs, monkeypatch, block):
    rows, docs = odd_docs
    monkeypatch.setattr(repeats, "BLOCK_WINDOWS", block)
    monkeypatch.setattr(repeats, "BUCKET_BYTES", 1000)
    want = removed_words(rows, 13)
    texts = dict(rows)
    got = repeats.remove_repeats(docs).collect()
    assert len(got) == len(rows)
    for row in got:
        words = WORD.findall(texts[row.doc_id] or "") if row.doc_id is not None else row.kept.split()
        assert row.n_words == len(words) and row.n_removed == len(words) - len(row.kept.split())
        if row.doc_id is not None:
            assert row.kept == " ".join(want[row.doc_id])
        spans = list(zip(row.starts, row.stops))
        assert all(stop - start >= 13 for start, stop in spans)
        assert [w for i, w in enumerate(words) if not any(a <= i < b for a, b in spans)] == row.kept.split()
    assert any(row.n_removed for row in got)


def test_rows_with_one_id_lose_what_a_smaller_id_has(spark):
    one, two = passages(random.Random(1), 20), passages(random.Random(2), 20)
    docs = spark.createDataFrame([(1, one), (2, one), (2, two), (2, two)], "doc_id long, text string")
    got = sorted((r.doc_id, r.n_removed) for r in repeats.remove_repeats(docs).collect())
    assert got == [(1, 0), (2, 0), (2, 0), (2, 20)]


def all_runs(words: list, shortest: int) -> list[tuple]:
    """Every run, found by comparing the words for each possible period."""
    found, size = {}, len(words)
    for period in range(1, size // 2 + 1):
        start = 0
        while start + period < size:
            stop = start
            while stop + period < size and words[stop] == words[stop + period]:
                stop += 1
            if stop - start + period >= max(2 * period, shortest):
                found.setdefault((start, stop + period - start), period)
            start = stop + 1
    return sorted(((start, length, period) for (start, length), period in found.items()), key=lambda r: (r[0], r[2]))


def looped(rng: random.Random, size: int, letters: int) -> list[bytes]:
    words = [b"%d" % rng.randrange(letters) for _ in range(size)]
    if size and rng.random() < 0.5:
        start, period = rng.randrange(size), 1 + rng.randrange(1 + size // 3)
        words[start:] = [words[start + i % period] if start + i % period < size else b"0" for i in range(size - start)]
    return words


@pytest.mark.parametrize("shortest", [2, 5, 12])
def test_runs_equal_those_of_every_period_tried(shortest):
    rng = random.Random(shortest)
    for _ in range(700):
        words = looped(rng, rng.randrange(60), rng.choice([1, 2, 3, 20]))
        runs = word_runs.text_runs(words, shortest)
        want = all_runs(words, shortest)
        assert [tuple(r) for r in runs.tolist()] == want, words
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert word_runs.collapse(words, runs) == [w for i, w in enumerate(words) if i not in gone]


def test_run_summary_names_the_longest_run(spark):
    texts = {1: "x " + "a b c " * 5 + "y", 2: "a " * 12 + "- " + "b " * 12, 3: "no run here", 4: "", 5: None}
    rows = [(i, t, 0) for i, t in texts.items()] + [(None, "a " * 11, 0)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs int")
    got = {r.doc_id: r for r in word_runs.run_summary(docs).collect()}
    none = sha256(b"").hexdigest()
    assert tuple(got[1])[1:6] == (1, 1, 15, 3, 5000)
    assert got[1].runs_sha256 == sha256(b"1,15,3\n").hexdigest()
    assert got[1].collapsed_sha256 == sha256(b"x a b c y").hexdigest()
    assert tuple(got[2])[1:6] == (2, 0, 12, 1, 12000)
    for doc_id in (3, 4, 5, None):
        assert tuple(got[doc_id])[1:7] == (0, None, None, None, None, none)


def test_boundary_sets_find_every_cut():
    rng = random.Random(4)
    texts = ["".join(rng.choice(["a", "Bc", "é", " ", "\n", "漢", "😀", "1"]) for _ in range(rng.randrange(40)))
             for _ in range(300)]
    texts += [(unit * n)[:n] for unit in ("a", "1", "ab ", "a1b", "words and words. ") for n in (65535, 65536, 140000)]
    kinds = set()
    for text in texts:
        offsets = np.cumsum([0, *map(len, re.findall("[A-Za-z]+|[^A-Za-z]", text))]).tolist()
        cuts = fim.BoundarySet(text)
        kinds |= {type(c) for c in cuts.containers}
        ranks = range(len(offsets)) if len(offsets) < 100 else [0, len(offsets) - 1, *rng.sample(range(len(offsets)), 50)]
        assert len(cuts) == len(offsets) and all(cuts.select(r) == offsets[r] for r in ranks)
    assert len(kinds) == 3


def test_examples_hold_the_text_in_another_order(odd_docs, spark):
    rows, docs = odd_docs
    marked = spark.createDataFrame([(1000, "a <M> b", "", 0)], docs.schema)
    out = fim.fill_in_middle(docs.unionByName(marked), rate=100, suffix_first=50)
    got = out.withColumn("restored", fim.restore(F.col("output"), F.col("form"))).collect()
    texts = dict(rows) | {1000: "a <M> b"}
    forms = set()
    for row in got:
        if row.doc_id is None:
            continue
        text = texts[row.doc_id] or ""
        forms.add(row.form)
        units = re.findall("[A-Za-z]+|[^A-Za-z]", text)
        assert row.restored == text and row.n == len(units)
        if row.form == "plain":
            assert row.output == text and row.prefix_chars is None and (not text or "<M>" in text)
            continue
        digest = sha256(f"1:{row.doc_id}".encode()).hexdigest()
        start, stop = sorted(int(digest[i:i + 8], 16) % (len(units) + 1) for i in (0, 8))
        prefix, middle, suffix = ("".join(p) for p in (units[:start], units[start:stop], units[stop:]))
        assert (row.prefix_chars, row.middle_chars) == (len(prefix), len(middle))
        assert row.output == (f"<P>{prefix}<S>{suffix}<M>{middle}" if row.form == "psm"
                              else f"<S>{suffix}<P>{prefix}<M>{middle}")
    assert forms == {"plain", "psm", "spm"}
    assert fim.fill_in_middle(docs, rate=0).where("form != 'plain'").isEmpty()


def test_empty_tables_give_empty_results(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    for result in (repeats.remove_repeats(docs), word_runs.run_summary(docs), fim.fill_in_middle(docs)):
        assert result.isEmpty()
