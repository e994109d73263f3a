"""Allow and block lists for crawled addresses.

Rules for hosts and paths come first. For what no rule decides, a list of
blocked addresses counts, of any length. A Bloom filter of it lets nearly all
unlisted addresses pass at once; only possible hits are joined with the list
itself, which clears the filter's false alarms. The filter grows with the list:
a small one reaches every task, a larger one is joined by its blocks. Addresses
are compared in one canonical spelling.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tradelens.llm.staging import stage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)(?:\?([^#]*))?"
#: Query parameters that say where a visitor came from, not what is shown.
TRACKING = r"(?:^|&)(?:utm_[^=&]*|ref|gclid|fbclid)(?:=[^&]*)?(?=&|$)"

#: A block is eight words of 64 bits; an address sets one bit of each word in one block.
WORDS = 8
KEYS_PER_BLOCK = 32
#: At 72 bytes a block a filter of so many stays under 10 MB and is sent to every task.
MAX_BROADCAST_BLOCKS = 1 << 17


@dataclass(frozen=True)
class UrlRule:
    """``target`` is a host, which stands for its subdomains too, and the start of a path."""

    verdict: str
    target: str


#: Sites that are judged without looking at the list.
SITE_RULES = (UrlRule("block", "net/"), UrlRule("allow", "example.net/en/"), UrlRule("block", "example.com/de/"),
              UrlRule("allow", "org/fr/"))


def host(url: Column) -> Column:
    """The lower-cased host, empty for null and without ``://``."""
    return F.translate(F.coalesce(F.regexp_extract(url, PARTS, 1), F.lit("")), UPPER, LOWER)


def path(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, PARTS, 2), F.lit(""))


def canonical(url: Column) -> Column:
    """The address without scheme, ``www.``, default port, closing slash, tracking parameters and fragment."""
    query = F.regexp_replace(F.coalesce(F.regexp_extract(url, PARTS, 3), F.lit("")), TRACKING, "")
    query = F.ltrim(query, F.lit("&"))
    place = F.concat(F.regexp_replace(host(url), r"^www\.|:(80|443)$", ""), F.rtrim(path(url), F.lit("/")))
    return F.when(query == "", place).otherwise(F.concat(place, F.lit("?"), query))


def matching_rule(host: Column, path: Column, rules: tuple[UrlRule, ...]) -> Column:
    """The longest rule that fits, as a struct of its fields; null if none does."""
    fitting = [F.lit(None).cast("struct<target:string,verdict:string>")]
    for rule in sorted(rules, key=lambda r: -len(r.target)):
        domain, slash, start = rule.target.partition("/")
        fits = ((host == domain) | host.endswith(f".{domain}")) & path.startswith(slash + start)
        fitting.append(F.when(fits, F.struct(F.lit(rule.target).alias("target"), F.lit(rule.verdict).alias("verdict"))))
    return F.coalesce(*fitting)


def _bits(address: Column) -> list[Column]:
    """For each word of a block the one bit that ``address`` sets."""
    hash = F.xxhash64(address, F.lit(1))
    return [F.call_function("shiftleft", F.lit(1).cast("long"),
                            F.shiftrightunsigned(hash, 6 * i).bitwiseAND(63).cast("int")) for i in range(WORDS)]


def bloom_filter(listed: DataFrame, blocks: int) -> DataFrame:
    """The filter of ``listed (address)``: ``(block, word0, word1, ...)`` for blocks with any bit."""
    block = F.pmod(F.xxhash64("address"), F.lit(blocks)).alias("block")
    bits = listed.select(block, *[bit.alias(f"word{i}") for i, bit in enumerate(_bits(F.col("address")))])
    return bits.groupBy("block").agg(*[F.bit_or(f"word{i}").alias(f"word{i}") for i in range(WORDS)])


def judge_urls(pages: DataFrame, rules: tuple[UrlRule, ...], listed: DataFrame) -> DataFrame:
    """``(page_id, host, path, rule, verdict)`` for each row of ``pages (page_id, url)``.

    ``listed (address)`` holds canonical addresses to block where no rule fits;
    nulls and repeats in it change nothing. Null addresses and those without
    ``://`` have an empty host and path and are allowed. Other columns are
    ignored, repeated rows are judged alike, no rows give an empty result.
    """
    listed = stage(listed.where("address <> ''").select("address").distinct(), "listed-addresses")
    blocks = listed.count() // KEYS_PER_BLOCK + 1
    bloom = stage(bloom_filter(listed, blocks), "address-filter")
    bloom = F.broadcast(bloom) if blocks <= MAX_BROADCAST_BLOCKS else bloom

    url = F.col("url")
    known = (pages.select("page_id", "url", host(url).alias("host"), path(url).alias("path"), canonical(url).alias("address"))
             .withColumn("fit", matching_rule(F.col("host"), F.col("path"), rules))
             .withColumn("block", F.pmod(F.xxhash64("address"), F.lit(blocks))))
    passes = F.col("fit").isNull() & F.col("word0").isNotNull()
    for i, bit in enumerate(_bits(F.col("address"))):
        passes &= F.col(f"word{i}").bitwiseAND(bit) != 0
    sifted = known.join(bloom, "block", "left").withColumn("possible", F.coalesce(passes, F.lit(False)))
    hits = sifted.where("possible").join(listed.withColumn("listed", F.lit(True)), "address", "left")
    judged = hits.select("page_id", "host", "path", "fit", F.col("listed").isNotNull().alias("listed")).unionByName(
        sifted.where("NOT possible").select("page_id", "host", "path", "fit", F.lit(False).alias("listed")))
    return judged.select("page_id", "host", "path", F.col("fit.target").alias("rule"),
                         F.coalesce("fit.verdict", F.when(F.col("listed"), "block").otherwise("allow")).alias("verdict"))
