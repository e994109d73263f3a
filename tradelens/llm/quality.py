"""Quality rules whose limits follow the data.

Every document is measured with built-in functions. How much of a measure is
normal differs between languages and sources, so each pair of them gets its
own limits from quantile sketches. Sketches merge, so those of a language are
made from those of its sources, without a second pass, and keep a small source
from judging by a few documents of its own. Junk lies above what is normal, so
limits are made from the lower quarter of the documents only: a source that is
half junk doesn't lift its own limits. One that is nothing but junk could, so
no source may stray from its language by more than a few times what is normal
there.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.staging import read_table, stage

SPACE = " \t\n\x0b\f\r"
SYMBOLS = "#*$%&|<>"
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: What is normal is told by these quantiles, which stay among good documents even if half of all are junk.
LOW, HIGH = 0.05, 0.25
#: A document fails if a measure lies above the higher quantile by this many times the distance between the two.
FENCE = 8.0
#: A source's own limit lies at most this many times as far above its language's quantile as the language's limit.
CEILING = 3.0
#: Sources with fewer documents in a language have no limits of their own.
MIN_DOCUMENTS = 20
#: Measures, and the least distance between the quantiles that counts: what less than that adds is never junk.
MEASURES = {"word_length": 0.4, "symbols_per_word": 0.03, "repeated_lines": 0.07,
            "repeated_words": 0.05, "capitals": 0.03}


def _without(text: Column, characters: str) -> Column:
    return F.translate(text, characters, "")


def measure(docs: DataFrame) -> DataFrame:
    """Counts for each row of ``docs (doc_id, text, lang, source)``; null texts count as empty.

    ``n_repeat_words`` are the words inside three-word windows that the text
    holds more than once. Windows are compared by 64-bit hashes.
    """
    text = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("lang"),
                       F.coalesce("source", F.lit("")).alias("source"), F.coalesce("text", F.lit("")).alias("text"))
    window = lambda words: F.transform(
        F.sequence(F.lit(2), F.size(words) - 1),
        lambda i: F.xxhash64(F.get(words, i - 2), F.get(words, i - 1), F.get(words, i)))
    none = F.array().cast("array<bigint>")
    split = text.select(
        "doc_id", "lang", "source",
        F.length(_without(F.col("text"), SPACE)).cast("long").alias("word_chars"),
        (F.length("text") - F.length(_without(F.col("text"), SYMBOLS))).cast("long").alias("n_symbols"),
        (F.length("text") - F.length(_without(F.col("text"), "ABCDEFGHIJKLMNOPQRSTUVWXYZ"))).alias("n_capitals"),
        F.filter(F.split("text", "\n"), lambda line: _without(line, SPACE) != "").alias("lines"),
        F.array_remove(F.split("text", r"[\x20\x09-\x0D]+"), "").alias("words"))
    hashed = split.select("*", F.when(F.size("words") >= 3, window(F.col("words"))).otherwise(none).alias("windows"))
    # equal windows are neighbours once sorted; texts without any need no sorting
    repeats = F.size("windows") > F.size(F.array_distinct("windows"))
    placed = hashed.select("*", F.when(repeats, F.sort_array(
        F.transform("windows", lambda hash, place: F.struct(hash.alias("hash"), place.alias("place"))))).alias("order"))
    equal = lambda i, other: F.get("order", i).hash.eqNullSafe(F.get("order", other).hash)
    found = F.filter(F.transform("order", lambda item, i: F.when(equal(i, i + 1) | equal(i, i - 1), item.place)),
                     lambda place: place.isNotNull())
    covered = F.array_distinct(F.flatten(F.transform(found, lambda place: F.array(place, place + 1, place + 2))))
    count = lambda array: F.size(array).cast("long")
    return placed.select(
        "doc_id", "lang", "source", count("words").alias("n_words"), "word_chars", "n_symbols", "n_capitals",
        count("lines").alias("n_lines"), (count("lines") - count(F.array_distinct("lines"))).alias("n_dup_lines"),
        F.when(repeats, count(covered)).otherwise(F.lit(0).cast("long")).alias("n_repeat_words"))


def limits(measured: DataFrame) -> DataFrame:
    """Upper limits per ``(lang, source)`` of the measures of ``measured``.

    A limit is the wider one of the source's own and its language's, up to a
    ceiling that the language sets; small sources only have their language's.
    """
    sketches = stage(measured.groupBy("lang", "source").agg(
        F.count("*").alias("documents"), *[F.kll_sketch_agg_double(name).alias(name) for name in MEASURES]), "quality-sketches")
    languages = sketches.groupBy("lang").agg(
        *[F.kll_merge_agg_double(name).alias(f"lang_{name}") for name in MEASURES])

    def fence(sketch: str, least: float, times: float = FENCE) -> Column:
        low, high = (F.kll_sketch_get_quantile_double(F.col(sketch), F.lit(q)) for q in (LOW, HIGH))
        return high + times * F.greatest(high - low, F.lit(least))

    own = lambda name, least: F.when(F.col("documents") >= MIN_DOCUMENTS, F.least(
        fence(name, least), fence(f"lang_{name}", least, CEILING * FENCE)))
    return sketches.join(languages, "lang").select(
        "lang", "source", *[F.greatest(own(name, least), fence(f"lang_{name}", least)).alias(f"max_{name}")
                            for name, least in MEASURES.items()])


def judge_quality(docs: DataFrame) -> DataFrame:
    """The counts of ``measure`` with ``base_failed`` and ``kept`` for each row of ``docs``.

    Texts of under ``MIN_WORDS`` words, or mostly of repeated windows, fail at
    once and don't shape the limits. Null languages and sources are a group
    like others. Repeated rows and rows without ``doc_id`` are judged alike.
    """
    share = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    counted = measure(docs).withColumns({
        "base_failed": (F.col("n_words") < MIN_WORDS)
        | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words")),
        "word_length": share("word_chars", "n_words"), "symbols_per_word": share("n_symbols", "n_words"),
        "repeated_lines": share("n_dup_lines", "n_lines"), "repeated_words": share("n_repeat_words", "n_words"),
        "capitals": share("n_capitals", "word_chars")})
    measured = stage(counted, "quality-measures")
    allowed = stage(limits(measured.where("NOT base_failed")), "quality-limits")
    within = F.lit(True)
    for name in MEASURES:
        within &= F.col(name) <= F.col(f"max_{name}")
    # a group whose documents all failed has no limits
    return measured.join(allowed, ["lang", "source"], "left").select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & F.coalesce(within, F.lit(False))).alias("kept"))


def quality_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality counts and verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))
