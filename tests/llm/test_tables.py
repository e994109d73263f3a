"""Operators over small tables with nulls, repeated rows, ties and clashing extra columns."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.mixing import keep_mix, mix_documents
from tradelens.llm.quality import judge_quality
from tradelens.llm.secret_scan import secret_report
from tradelens.llm.simhash import close_fingerprints, drop_near_copies, simhash_groups
from tradelens.llm.toxicity import toxicity_report
from tradelens.llm.url_filter import UrlRule, judge_urls
from tradelens.llm.vector_links import link_vectors

DOCS = "doc_id long, text string, lang string, source string, fp long, block int, label string"
LONG = " ".join(f"word{i}" for i in range(30000))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(1, "One two three four"), (1, "One two three four"), (2, "one TWO three four"), (3, None), (4, ""),
            (None, "alone"), (5, LONG)]
    return spark.createDataFrame([(*r, None, None, 7, 7, "x") for r in rows], DOCS)


def test_components_of_paths_and_loops(spark):
    edges = spark.createDataFrame([(n, n + 1) for n in range(20, 40)] + [(5, 5), (9, 7), (7, 9), (None, 3)], "a long, b long")
    assert {tuple(r) for r in connected_components(edges).collect()} == {(n, 20) for n in range(20, 41)} | {(7, 7), (9, 7)}


def test_document_operators_take_odd_rows(docs):
    groups = [(r.doc_id, r.component_id) for r in simhash_groups(docs).collect()]
    assert sorted(groups, key=str) == sorted([(1, 1), (1, 1), (2, 1), (3, 3), (4, 3), (None, None), (5, 5)], key=str)
    kept = drop_near_copies(docs)
    assert kept.columns[0] == "doc_id" and sorted(str(r.doc_id) for r in kept.collect()) == ["1", "3", "5", "None"]
    for report in (judge_quality, secret_report):
        assert report(docs).count() == 7 and report(docs.limit(0)).count() == 0
    assert simhash_groups(docs.limit(0)).count() == 0 and mix_documents(docs.limit(0)).count() == 0
    assert {r.kept for r in judge_quality(docs).where("doc_id = 5").collect()} == {True}
    labels = docs.sparkSession.createDataFrame([(1, None), (None, 1)], "doc_id long, toxic int")
    assert {r.score for r in toxicity_report(docs, labels).collect()} == {0.0}


def test_one_row_of_each_group_of_near_copies_stays(spark):
    rows = [(1, "one two three four", "a"), (1, "one two three four", "a"), (1, "One two three four", "b"),
            (2, "one two three four", "a"), (2, "a text of its own", "a"), (None, "no id but copies", "a"),
            (None, "no id but copies", "a"), (None, "No id but copies", "a"), (None, "one two three four", "a")]
    kept = drop_near_copies(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert sorted((str(r.doc_id), r.text.lower()) for r in kept) == [
        ("1", "one two three four"), ("2", "a text of its own"), ("None", "no id but copies")]


def test_keys_of_fingerprints_are_not_broadcast(spark, capsys):
    links = close_fingerprints(spark.range(0, 9, 4).select(F.col("id").alias("fp")))
    links.explain()
    assert "Broadcast" not in capsys.readouterr().out
    assert {tuple(sorted(r)) for r in links.collect()} == {(0, 4), (0, 8), (4, 8)}


def test_mix_draws_rows_without_id_by_their_text(spark):
    rows = [(None if n % 2 else n, f"text {n}") for n in range(400)]
    docs = spark.createDataFrame([(*r, "en", "a") for r in rows], "doc_id long, text string, lang string, source string")
    kept, drawn = keep_mix(docs).collect(), mix_documents(docs).collect()
    missing = sum(r.doc_id is None for r in kept)
    assert 100 < missing < 180 and missing == sum(r.doc_id is None for r in drawn)
    assert {r.doc_id for r in kept} == {r.doc_id for r in drawn}


def _shares(drawn, name):
    """Share of the drawn tokens that each group of a dimension has."""
    total = drawn.agg(F.sum("tokens")).first()[0]
    return {r[0]: r[1] / total for r in drawn.groupBy(name).agg(F.sum("tokens")).collect()}


@pytest.mark.parametrize("keep", [0.3, 0.7])
def test_the_mix_has_the_shares_it_was_given(spark, keep):
    # German is scarce, and its documents nearly all come from one source
    counts = {("en", "web"): 9000, ("en", "books"): 5000, ("fr", "web"): 4000, ("fr", "books"): 900, ("de", "web"): 150,
              ("de", "books"): 2500}
    rows = [(f"{lang} {source} {n}", "one two three " * (n % 3 + 1), lang, source, "news" if n % 4 else "law")
            for (lang, source), count in counts.items() for n in range(count)]
    docs = spark.createDataFrame(rows, "doc_id string, text string, lang string, source string, topic string")
    want = {"lang": {"en": 0.4, "fr": 0.3, "de": 0.3}, "source": {"web": 0.5, "books": 0.5}}
    shares = {name: spark.createDataFrame(list(groups.items()), f"{name} string, share double") for name, groups in want.items()}
    drawn = mix_documents(docs, shares, keep).cache()
    for name, groups in want.items():
        assert _shares(drawn, name) == pytest.approx(groups, abs=0.02)
    assert _shares(drawn, "topic") == pytest.approx({"news": 0.75, "law": 0.25}, abs=0.02)
    assert drawn.agg(F.max("rate")).first()[0] <= 1 and drawn.count() > 2000


def test_a_source_of_nothing_but_junk_loses_it(spark):
    # made-up texts: junk has symbols between its words
    rng = random.Random(8)
    words = lambda: [rng.choice("sun moon tree road house river cloud stone".split()) + str(rng.randrange(999)) for _ in range(80)]
    rows = [(n, " ".join(words()), "en", f"clean{n % 2}") for n in range(200)]
    rows += [(1000 + n, " #$%& ".join(words()), "en", "junk") for n in range(50)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id long, text string, lang string, source string"))
    assert {r.doc_id for r in judged.where("kept").collect()} == set(range(200))


def test_quality_counts_follow_their_definitions(spark):
    texts = ["a b c a b c\n#x $ y\n\n a b c\n#x $ y", "\n\n", "one", None, "q q q q", "é\u00a0b *\x1c|\t< >\x0b%"]
    docs = spark.createDataFrame([(n, t, "en", "s") for n, t in enumerate(texts)], "doc_id long, text string, lang string, source string")
    for r in judge_quality(docs).collect():
        text = texts[r.doc_id] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        inside = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(inside))


def test_junk_does_not_lift_the_limits_of_its_source(spark):
    # made-up texts: junk has symbols between its words, formulas have fewer, but in every document
    rng = random.Random(7)
    words = lambda: [rng.choice("sun moon tree road house river cloud stone".split()) + str(rng.randrange(999)) for _ in range(80)]
    texts = {"clean": lambda: " ".join(words()), "junk": lambda: " #$%& ".join(words()),
             "formula": lambda: " ".join(w + "*" * rng.randrange(2) for w in words())}
    parts = [("en", "a", "clean", 60), ("en", "b", "clean", 60), ("en", "formulas", "formula", 40),
             ("en", "third", "clean", 42), ("en", "third", "junk", 18), ("en", "half", "clean", 30), ("en", "half", "junk", 30),
             ("en", "tiny", "junk", 2), ("de", "only", "clean", 36), ("de", "only", "junk", 24)]
    rows = [(f"{lang} {source} {kind} {n}", texts[kind](), lang, source)
            for lang, source, kind, count in parts for n in range(count)]
    judged = judge_quality(spark.createDataFrame(rows, "doc_id string, text string, lang string, source string")).collect()
    assert not any(r.base_failed for r in judged)
    assert {r.doc_id for r in judged if r.kept} == {r[0] for r in rows if " junk " not in r[0]}


def test_rules_come_before_the_list(spark):
    urls = ["http://a.example/x/?utm_source=f#top", "http://www.a.example/x", "http://b.example/x", "no address", None,
            "http://ok.a.example/x"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame([("a.example/x",), ("ok.a.example/x",), (None,)], "address string")
    judged = judge_urls(pages, (UrlRule("allow", "ok.a.example/"),), listed)
    assert {r.page_id: r.verdict for r in judged.collect()} == {
        0: "block", 1: "block", 2: "allow", 3: "allow", 4: "allow", 5: "allow"}


@pytest.mark.parametrize("broadcast_blocks", [1, 1 << 17])
def test_listed_addresses_equal_a_plain_search(spark, monkeypatch, broadcast_blocks):
    monkeypatch.setattr("tradelens.llm.url_filter.MAX_BROADCAST_BLOCKS", broadcast_blocks)
    listed = {f"site{n}.example/page" for n in range(0, 4000, 7)}
    pages = spark.createDataFrame([(n, f"https://site{n}.example/page") for n in range(4000)], "page_id long, url string")
    judged = judge_urls(pages, (), spark.createDataFrame([(a,) for a in listed], "address string"))
    assert {r.page_id for r in judged.where("verdict = 'block'").collect()} == set(range(0, 4000, 7))
    assert judged.count() == 4000 and judge_urls(pages.limit(0), (), pages.select(F.col("url").alias("address"))).isEmpty()


def test_vectors_link_within_their_label(spark):
    rows = [(1, [1.0, 0.0], 1), (2, [2.0, 0.1], 1), (3, [1.0, 0.0], 2), (4, [0.0, 0.0], 1), (5, None, 1),
            (6, [1.0, None], 1), (7, [1.0, 0.0], None), (8, [1.0, 0.0], 1), (9, [float("nan"), 1.0], 1)]
    links = link_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int"))
    found = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in links.collect()}
    assert found == {n: (0, n, True) for n in (3, 4, 5, 6, 7, 9)} | {1: (2, 1, True), 2: (2, 1, False), 8: (2, 1, False)}
    assert links.where(F.col("kept")).count() == 7
