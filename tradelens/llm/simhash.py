"""Near-duplicate documents by SimHash fingerprints.

A fingerprint condenses a document's word shingles into 64 bits. To find all
fingerprints that differ in at most ``k`` bits without comparing all pairs,
the bits are cut into ``k // 2 + 1`` segments: one of them then differs in at
most one bit. Each fingerprint is indexed under every segment as it is and
with each single bit left out; fingerprints that share such a key are compared
in full. Copies share one fingerprint and enter the join once.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.staging import read_table, prepare_workers, stage

BITS = 64
SHINGLE_WORDS = 3
MAX_BITS = 2
SEED = 42
#: Shingles hashed at once; a text of any length needs memory for its words and one block.
BLOCK = 1 << 16
#: The eight bits of every byte value.
_BYTE_BITS = np.unpackbits(np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little").astype(np.int64)
_LANES = np.arange(8, dtype=np.int64) * 256


def fingerprint(text: str | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Unsigned 64-bit SimHash of ``text``; zero without any word.

    Words are separated by ASCII white space, ``A-Z`` is lower-cased. A text
    with fewer words than a shingle is one shingle.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    total = max(1, len(words) - shingle_words + 1)
    ones = np.zeros((8, 8), np.int64)
    digest, join = xxhash.xxh64_intdigest, b" ".join
    for start in range(0, total, BLOCK):
        stop = min(total, start + BLOCK)
        if total == 1:
            shingles = [tuple(words)]
        else:
            shingles = zip(*(words[start + i:stop + i] for i in range(shingle_words)))
        hashes = np.array([digest(join(s), SEED) for s in shingles], dtype="<u8")
        lanes = hashes.view(np.uint8).reshape(-1, 8) + _LANES
        ones += np.bincount(lanes.ravel(), minlength=2048).reshape(8, 256) @ _BYTE_BITS
    return int(np.packbits(ones.ravel() * 2 > total, bitorder="little").view("<u8")[0])


def fingerprint_column(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Fingerprints as signed longs (Spark has no unsigned type)."""
    prepare_workers()
    @F.pandas_udf("long")
    def prints(texts: pd.Series) -> pd.Series:
        values = np.array([fingerprint(t, shingle_words) for t in texts], dtype=np.uint64)
        return pd.Series(values.view(np.int64))
    return prints(text)


def close_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``(a, b)`` between fingerprints at most ``max_bits`` apart.

    ``prints`` holds distinct fingerprints in its column ``fp``. An edge may be
    returned more than once.
    """
    segments = max_bits // 2 + 1
    bounds = [BITS * i // segments for i in range(segments + 1)]
    masks = [(1 << hi) - (1 << lo) for lo, hi in zip(bounds, bounds[1:])]
    # keys 0..63 leave out that bit of its segment, the keys after them are whole segments
    owner = [next(m for m in masks if m >> bit & 1) for bit in range(BITS)]
    kept_bits = [m & ~(1 << bit) for bit, m in enumerate(owner)] + masks
    signed = np.array(kept_bits, dtype=np.uint64).view(np.int64).tolist()
    # each row becomes dozens of keys, so a table of few bytes is still worth many tasks
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keyed = (prints.repartition(tasks, "fp")
             .select("fp", F.explode(F.sequence(F.lit(0), F.lit(len(signed) - 1))).alias("slot"))
             .withColumn("part", F.col("fp").bitwiseAND(
                 F.element_at(F.array(*[F.lit(m) for m in signed]), F.col("slot") + 1)))
             .withColumn("bit", F.when(F.col("slot") < BITS, F.expr("getbit(fp, least(slot, 63))"))))
    zero = keyed.where("bit IS NULL OR bit = 0").select("slot", "part", F.col("fp").alias("a"))
    one = keyed.where("bit IS NULL OR bit = 1").select(
        F.col("slot").alias("other_slot"), F.col("part").alias("other_part"), F.col("fp").alias("b"))
    same_key = (F.col("slot") == F.col("other_slot")) & (F.col("part") == F.col("other_part"))
    apart = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits
    once = (F.col("slot") < BITS) | (F.col("a") < F.col("b"))
    # sizes are estimated from the fingerprints, not from their dozens of keys, which must not be broadcast
    return zero.hint("merge").join(one, same_key & apart & once).select("a", "b")


def _groups(prints: DataFrame, order: Column, max_bits: int) -> DataFrame:
    """``(fp, first, rows)`` for each fingerprint: its group's smallest ``order`` and number of rows."""
    distinct = stage(prints.groupBy("fp").agg(F.min(order).alias("first"), F.count("*").alias("rows")),
                     "distinct-fingerprints")
    linked = connected_components(close_fingerprints(distinct, max_bits)).toDF("fp", "component")
    placed = stage(distinct.join(linked, "fp", "left")
                   .select("fp", F.coalesce("component", "fp").alias("component"), "first", "rows"), "groups")
    whole = placed.groupBy("component").agg(F.min("first").alias("first"), F.sum("rows").alias("rows"))
    return placed.select("fp", "component").join(whole, "component").select("fp", "first", "rows")


def simhash_groups(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                   max_bits: int = MAX_BITS) -> DataFrame:
    """``(doc_id, fingerprint, component_id)`` for each row of ``docs (doc_id, text)``.

    ``component_id`` is the smallest ``doc_id`` that links between fingerprints
    lead to, null if no row there has an id. Null and empty texts have
    fingerprint zero and link like others, and so do rows without ``doc_id``.
    Repeated rows are returned as often as they come. Other columns are ignored.
    """
    prints = stage(docs.select("doc_id", fingerprint_column(F.col("text"), shingle_words).alias("fp")), "fingerprints")
    return prints.join(_groups(prints, F.col("doc_id"), max_bits), "fp").select(
        "doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), F.col("first").alias("component_id"))


def drop_near_copies(docs: DataFrame, shingle_words: int = SHINGLE_WORDS,
                     max_bits: int = MAX_BITS) -> DataFrame:
    """One row of each group of near copies in ``docs``, with all its columns.

    The row with the smallest ``doc_id`` stays, rows without one come last;
    among equal ids a hash of the text decides, then one of the whole row.
    """
    # rows are told apart by two hashes, as ids may be missing or repeated
    key = ["_copy_text", "_copy_row"]
    keyed = docs.withColumns({"_copy_text": F.xxhash64("text"),
                              "_copy_row": F.xxhash64(F.lit(1), *[F.col(f"`{c}`") for c in docs.columns])})
    prints = stage(keyed.select("doc_id", *key, fingerprint_column(F.col("text"), shingle_words).alias("fp")),
                   "fingerprints")
    groups = _groups(prints, F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", *key), max_bits)
    first = (F.col("_copy_text") == F.col("first._copy_text")) & (F.col("_copy_row") == F.col("first._copy_row"))
    copies = stage(prints.join(groups.where("rows > 1"), "fp").groupBy(*key)
                   .agg(F.max(first).alias("stays"), F.count("*").alias("times")).where("NOT stays OR times > 1"),
                   "near-copies")
    kept = keyed.join(copies, key, "left_anti")
    repeated = copies.where("stays")
    if not repeated.isEmpty():
        kept = kept.unionByName(keyed.join(repeated, key, "left_semi").dropDuplicates(key))
    return kept.select(*[F.col(f"`{c}`") for c in docs.columns])


def near_copies_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fingerprint and near-copy group of every document."""
    return simhash_groups(read_table(spark, data_dir, "documents"))
