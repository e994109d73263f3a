"""A training mix with target shares of sources, languages and topics.

Documents are counted in tokens per cell of source, language and topic.
Iterative proportional fitting scales the cells' sampling rates until the
totals of every source, language and topic meet their quotas. Then each
document is drawn with its cell's rate by a hash of its id, or of its text if
it has none, so the same documents are drawn again in a repeated run.

Shares that the caller names are met exactly: where a group is too small for
its share, less is drawn of all the others. Without named shares the mix leans
towards small groups as far as they last.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.staging import read_table, stage

log = logging.getLogger(__name__)

DIMENSIONS = ("source", "lang", "topic")
#: Share of all tokens to draw, as far as the quotas allow.
KEEP = 0.7
#: Shares are the natural ones to this power: 1 leaves the mix as it is, 0 makes all groups equal.
TEMPER = 0.85
SWEEPS, TOLERANCE = 6, 0.01
#: Sweeps for named shares, which have to be met.
EXACT_SWEEPS = 30
SEED = 17
#: Text parts that tell a document's topic; the first that fits counts.
TOPICS = {"licence": ("licensed under", "License", "Copyright"), "table": (" | ",), "contact": ("@",)}


def topic(text: Column, topics: dict[str, tuple[str, ...]] = TOPICS) -> Column:
    """The first topic with one of its parts in ``text``, else ``prose``."""
    choice = F.lit("prose")
    for name, parts in reversed(topics.items()):
        holds = F.lit(False)
        for part in parts:
            holds |= text.contains(part)
        choice = F.when(holds, name).otherwise(choice)
    return choice


def tempered_shares(cells: DataFrame, dimension: str, power: float = TEMPER) -> DataFrame:
    """``(<dimension>, share)``: natural token shares, drawn together by ``power``."""
    totals = cells.groupBy(dimension).agg(F.pow(F.sum("tokens"), F.lit(power)).alias("raised"))
    whole = totals.agg(F.sum("raised").alias("whole"))
    return totals.join(F.broadcast(whole)).select(dimension, (F.col("raised") / F.col("whole")).alias("share"))


def sampling_rates(cells: DataFrame, shares: dict[str, DataFrame] | None = None, keep: float = KEEP) -> DataFrame:
    """``cells (source, lang, topic, tokens)`` with a ``rate`` between 0 and 1.

    ``shares`` has a table ``(<dimension>, share)`` for some dimensions; what
    is missing from it isn't drawn, and the others keep their natural shares.
    Then the total is at most ``keep``, and lower if a cell would otherwise be
    drawn more than whole. Without ``shares`` a group with fewer tokens than
    its share asks for is drawn whole as far as its other groups allow.
    """
    total = cells.agg(F.sum("tokens")).first()[0] or 0
    quotas, sums = {}, {}
    for name in DIMENSIONS:
        held = cells.groupBy(name).agg(F.sum("tokens").alias("held"))
        wanted = (shares or {}).get(name)
        if wanted is None:
            wanted = tempered_shares(cells, name, 1.0 if shares else TEMPER)
        quota = F.col("share") * keep * total
        quotas[name] = stage(held.join(wanted, name).select(
            name, (quota if shares else F.least("held", quota)).alias("quota")), "mix-quotas")
        sums[name] = quotas[name].agg(F.sum("quota")).first()[0] or 0.0
    least = min(sums.values())

    rated, worst = cells.withColumn("rate", F.lit(float(keep))), 0.0
    for _ in range(EXACT_SWEEPS if shares else SWEEPS):
        error = F.lit(0.0)
        for name in DIMENSIONS:
            drawn = rated.groupBy(name).agg(F.sum(F.col("tokens") * F.col("rate")).alias("drawn"))
            scale = drawn.join(quotas[name], name, "left").select(
                name, F.coalesce(F.try_divide(F.col("quota") * (least / max(sums[name], 1e-9)), F.col("drawn")),
                                 F.lit(0.0)).alias(f"scale_{name}"))
            rate = F.col("rate") * F.col(f"scale_{name}")
            rated = rated.join(scale, name).withColumn("rate", rate if shares else F.least(F.lit(1.0), rate))
            free = F.col("rate") > 0 if shares else F.col("rate").between(1e-9, 1 - 1e-9)
            error = F.greatest(error, F.when(free, F.abs(F.col(f"scale_{name}") - 1)).otherwise(0.0))
        swept = stage(rated.select(*DIMENSIONS, "tokens", "rate", error.alias("error")), "mix-rates")
        rated = swept.drop("error")
        worst, highest = swept.agg(F.max("error"), F.max("rate")).first()
        if (worst or 0.0) < TOLERANCE:
            break
    else:
        log.warning("the mix still misses a quota by %.1f%% after the last sweep", 100 * worst)
    return rated.withColumn("rate", F.col("rate") / max(1.0, highest)) if shares and highest else rated


def _groups(docs: DataFrame) -> dict[str, Column]:
    """Source, language and topic of each document; the topic is the table's own if it has such a column."""
    known = F.coalesce(F.col("topic").cast("string"), F.lit("")) if "topic" in docs.columns else None
    return {"source": F.coalesce("source", F.lit("")), "lang": F.coalesce("lang", F.lit("")),
            "topic": topic(F.coalesce("text", F.lit(""))) if known is None else known}


def _tokens() -> Column:
    """Words as an estimate of tokens; an empty text still counts as one."""
    return F.greatest(F.lit(1), F.regexp_count(F.coalesce("text", F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))).cast("long")


def _counted(docs: DataFrame) -> DataFrame:
    return stage(docs.select("doc_id", *[c.alias(n) for n, c in _groups(docs).items()], _tokens().alias("tokens"),
                             _text_key().alias("text_key")), "mix-documents")


def _cell_rates(counted: DataFrame, shares: dict[str, DataFrame] | None = None, keep: float = KEEP) -> DataFrame:
    cells = stage(counted.groupBy(*DIMENSIONS).agg(F.sum("tokens").alias("tokens")), "mix-cells")
    return sampling_rates(cells, shares, keep).select(*DIMENSIONS, "rate")


def _text_key() -> Column:
    """What stands in for the id of a document without one; null for others."""
    return F.when(F.col("doc_id").isNull(), F.xxhash64("text"))


def _chance(tokens: Column, text_key: Column) -> Column:
    """A number from 0 to 1 that depends on the document's id, or text without one, and length only."""
    # nulls don't change a hash, so only one of id and text key counts
    return F.pmod(F.xxhash64(F.col("doc_id"), text_key, tokens, F.lit(SEED)), F.lit(1 << 52)) / float(1 << 52)


def mix_documents(docs: DataFrame, shares: dict[str, DataFrame] | None = None, keep: float = KEEP) -> DataFrame:
    """``(doc_id, source, lang, topic, tokens, rate)`` of the documents drawn from ``docs``.

    Null sources and languages are a group like others. A column ``topic``
    tells topics; without one they are told by parts of the text. Other columns
    are ignored, and an empty table gives an empty mix. Rows that repeat an id and a token count are drawn together, and
    so are rows without ``doc_id`` that repeat a text.
    """
    counted = _counted(docs)
    rates = _cell_rates(counted, shares, keep)
    return counted.join(rates, list(DIMENSIONS)).where(
        _chance(F.col("tokens"), F.col("text_key")) < F.col("rate")).select(
        "doc_id", *DIMENSIONS, "tokens", "rate")


def keep_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``mix_documents`` draws, with all their columns.

    Each row finds its rate by its own cell, so texts are read again but never
    shuffled.
    """
    cell = [f"_mix_{name}" for name in DIMENSIONS]
    rates = _cell_rates(_counted(docs)).toDF(*cell, "_mix_rate")
    placed = docs.withColumns(dict(zip(cell, _groups(docs).values())))
    return (placed.join(rates, cell).where(_chance(_tokens(), _text_key()) < F.col("_mix_rate"))
            .select(*[F.col(f"`{c}`") for c in docs.columns]))


def mix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The documents of the training mix with their sampling rates."""
    return mix_documents(read_table(spark, data_dir, "documents"))
