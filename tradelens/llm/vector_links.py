"""Near-duplicate embeddings: an exact range join in metric space.

Vectors are scaled to length one, where a cosine bound is a distance bound.
Each vector belongs to the cell of its nearest pivot. By the triangle
inequality a partner in another cell can only be near if the vector's distance
to the plane between the two pivots is within the bound; only then a copy goes
to that cell. Each pair of cells meets in one of them, so every pair of vectors
is compared at most once, and cells are joined independently.

Only vectors with one label can link. A label that fits into one block is one
cell; a larger one gets a pivot for each block that it fills, so cells stay
about as large as blocks. Those that are larger still are cut, and compared
block against block. Equal vectors are joined as one with a weight. A block
returns counts and a spanning forest of its links, never the pairs of a dense
group.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tradelens.llm.components import connected_components
from tradelens.llm.staging import read_table, prepare_workers, stage

MIN_COSINE = 0.93
#: Vectors of one side of a block, in bytes.
BLOCK_BYTES = 4 << 20
#: Pivots of all labels together, which every task holds. Beyond that cells outgrow a block.
MAX_PIVOTS = 4096
#: Cosines that are held at once.
STRIPE_CELLS = 1 << 22
SLACK = 1e-9


def unit(vectors: pd.Series) -> np.ndarray:
    """Rows scaled to length one in double precision; largest component first to avoid overflow."""
    rows = np.array(vectors.tolist(), dtype=np.float64)
    rows /= np.abs(rows).max(axis=1, keepdims=True)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def home_and_copies(units: np.ndarray, pivots: np.ndarray, min_cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Each vector's cell, and a table of the other cells that get a copy of it."""
    count = len(pivots)
    near = units @ pivots.T
    home = near.argmax(axis=1)
    apart = np.linalg.norm(pivots[:, None] - pivots[None], axis=2)[home]
    to_plane = near.max(axis=1, keepdims=True) - near  # times the pivots' distance, by the law of cosines
    reach = np.sqrt(2 - 2 * min_cosine) + SLACK
    # cell c takes copies from the half of the cells that follow it in a circle
    follows = (home[:, None] - np.arange(count)) % count
    return home, (to_plane <= reach * apart) & (follows >= 1) & (follows <= count // 2)


def block_links(left: np.ndarray, right: np.ndarray, same: bool, min_cosine: float,
                left_weight: np.ndarray, right_weight: np.ndarray) -> tuple[np.ndarray, np.ndarray, list[tuple[int, int]]]:
    """Weighted link counts of both sides, and a spanning forest of the links.

    With ``same`` both sides are the same rows, and each pair counts once for each end.
    """
    n_left, n_right = np.zeros(len(left), np.int64), np.zeros(len(right), np.int64)
    shift = 0 if same else len(left)
    group, forest = np.arange(shift + len(right)), []
    stripe = max(1, STRIPE_CELLS // len(right))
    for start in range(0, len(left), stripe):
        linked = left[start:start + stripe] @ right.T >= min_cosine
        if same:
            own = np.arange(len(linked))
            linked[own, start + own] = False
        n_left[start:start + stripe] = linked @ right_weight
        if not same:
            n_right += left_weight[start:start + stripe] @ linked
        for row in np.flatnonzero(n_left[start:start + stripe]):
            columns = np.flatnonzero(linked[row])
            # one link to each group that the row touches joins them all
            groups, first = np.unique(group[shift + columns], return_index=True)
            for other, column in zip(groups, columns[first]):
                if other != group[start + row]:
                    forest.append((start + int(row), int(column)))
                    group[group == other] = group[start + row]
    return n_left, n_right, forest


def choose_pivots(groups: DataFrame) -> dict[tuple[str, int], np.ndarray]:
    """For each label and vector length that fill several blocks as many pivots, an odd number of them.

    With an odd number each cell receives copies from equally many others.
    """
    large = (groups.groupBy("label", "size").agg(F.count("*").alias("n")).withColumn(
        "pivots", F.ceil(F.col("n") * F.col("size") * 8 / BLOCK_BYTES)).where("pivots > 1")
        .orderBy(F.desc("pivots"), "label", "size").limit(MAX_PIVOTS // 3).collect())
    if not large:
        return {}
    scale = min(1.0, MAX_PIVOTS / sum(r.pivots for r in large))
    wanted = {(r.label, r["size"]): max(3, int(r.pivots * scale) // 2 * 2 + 1) for r in large}
    rates = groups.sparkSession.createDataFrame(
        [(*key, min(1.0, (2 * wanted[key] + 20) / r.n)) for key, r in zip(wanted, large)], "label string, size int, rate double")
    chance = F.pmod(F.xxhash64("key", F.lit(1)), F.lit(1 << 30)) / (1 << 30)
    sample = groups.join(F.broadcast(rates), ["label", "size"]).where(chance < F.col("rate"))
    found: dict[tuple[str, int], list] = {}
    for r in sample.select("label", "size", "key", "embedding").collect():
        found.setdefault((r.label, r["size"]), []).append((r.key, r.embedding))
    pivots = {}
    for key, rows in found.items():
        units = np.unique(unit(pd.Series([e for _, e in sorted(rows)][:wanted[key]])), axis=0)
        pivots[key] = units[:len(units) - (len(units) + 1) % 2]
    return pivots


def link_vectors(vectors: DataFrame, min_cosine: float = MIN_COSINE) -> DataFrame:
    """``(vec_id, n_links, component_id, kept)`` for each row of ``vectors (vec_id, embedding, label)``.

    Vectors with equal labels link at a cosine of ``min_cosine`` or more. Those
    without label, null, empty, zero or with a null or non-finite component
    link with nothing. Vectors of unequal lengths never link. ``n_links`` counts
    the other vectors linked directly, ``component_id`` is the smallest
    ``vec_id`` that links lead to, and the vector with that id is kept. Rows
    that repeat a ``vec_id`` count as vectors of their own; rows without
    ``vec_id`` are returned without links. An empty table gives an empty
    result. Other columns are ignored.
    """
    prepare_workers()
    part = lambda check: lambda x: check(x.cast("double"))
    usable = (F.col("label").isNotNull() & F.col("vec_id").isNotNull()
              & F.forall("embedding", part(lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
              & F.exists("embedding", part(lambda x: x != 0)))
    rows = vectors.select("vec_id", "embedding", "label")
    # the key tells different vectors with one id apart
    groups = stage(rows.where(usable).groupBy("label", "embedding")
                   .agg(F.min("vec_id").cast("long").alias("id"), F.count("*").alias("weight"))
                   .select("label", "embedding", "id", F.xxhash64("label", "embedding").alias("key"), "weight",
                           F.size("embedding").alias("size")), "distinct-vectors")
    typed = groups.select(F.col("label").cast("string"), F.col("embedding").cast("array<double>"), "id", "key", "weight", "size")
    pivots = choose_pivots(typed)

    def assign(batches):
        for batch in batches:
            for key, part in batch.groupby(["label", "size"]):
                if key not in pivots:
                    yield part.assign(cell=0, guest=False)
                    continue
                home, copies = home_and_copies(unit(part.embedding), pivots[key], min_cosine)
                row, cell = np.nonzero(copies)
                yield pd.concat([part.assign(cell=home, guest=False), part.iloc[row].assign(cell=cell, guest=True)])

    columns = ("label string, embedding array<double>, id long, key long, weight long, size int, cell int, "
               "guest boolean")
    cells = stage(typed.mapInPandas(assign, columns) if pivots else typed.withColumns(
        {"cell": F.lit(0), "guest": F.lit(False)}), "vector-cells")
    key = ["label", "size", "cell"]
    counts = cells.groupBy(*key).agg(*[
        F.ceil(F.count_if(who) * F.col("size") * 8 / BLOCK_BYTES).cast("int").alias(name)
        for name, who in (("homes", ~F.col("guest")), ("guests", F.col("guest")))])
    placed = cells.join(counts, key)

    # home blocks meet each other (a <= b) and every guest block
    block = F.pmod(F.xxhash64("key"), F.when(F.col("guest"), F.col("guests")).otherwise(F.col("homes"))).cast("int")
    own = F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda other: F.struct(
        F.least(other, F.col("block")).alias("a"), F.greatest(other, F.col("block")).alias("b")))
    hosts = F.when(F.col("guests") > 0, F.transform(F.sequence(F.lit(0), F.col("guests") - 1), lambda other: F.struct(
        F.col("block").alias("a"), (-1 - other).alias("b")))).otherwise(F.array().cast("array<struct<a:int,b:int>>"))
    visits = F.when(F.col("homes") > 0, F.transform(F.sequence(F.lit(0), F.col("homes") - 1), lambda other: F.struct(
        other.alias("a"), (-1 - F.col("block")).alias("b"))))
    met = (placed.withColumn("block", block)
           .withColumn("pair", F.explode(F.when(F.col("guest"), visits).otherwise(F.concat(own, hosts))))
           .select(*key, "id", F.col("key").alias("row"), "weight", "embedding", "guest", "block", "pair.a", "pair.b"))

    def join(part: pd.DataFrame) -> pd.DataFrame:
        a, b = int(part.a.iloc[0]), int(part.b.iloc[0])
        part = part.sort_values("id")
        left = part[(part.block == a) & ~part.guest]
        right = left if a == b else part[part.guest] if b < 0 else part[(part.block == b) & ~part.guest]
        if left.empty or right.empty:
            return pd.DataFrame([], columns=["a", "row", "b", "other", "n"])
        units = unit(left.embedding)
        n_left, n_right, forest = block_links(units, units if a == b else unit(right.embedding), a == b, min_cosine,
                                              left.weight.to_numpy(), right.weight.to_numpy())
        ends, others = list(zip(left.id, left.row)), list(zip(right.id, right.row))
        found = [(*end, None, None, n) for end, n in [*zip(ends, n_left), *zip(others, n_right)] if n]
        found += [(*ends[x], *others[y], 0) for x, y in forest]
        # as objects first: numbers beside nulls would lose digits
        return pd.DataFrame(found, columns=["a", "row", "b", "other", "n"], dtype=object).astype("Int64")

    found = stage(met.groupBy(*key, "a", "b").applyInPandas(join, "a long, row long, b long, other long, n long"),
                  "vector-links")
    # nodes sort by id first, so a component is named by its smallest id
    end = lambda id, row: F.struct(F.col(id).alias("id"), F.col(row).alias("key"))
    linked = connected_components(found.where("b IS NOT NULL").select(end("a", "row").alias("a"), end("b", "other").alias("b")))
    linked = linked.select("node.id", "node.key", F.col("component.id").alias("component"))
    degrees = found.where("b IS NULL").groupBy(F.col("a").alias("id"), F.col("row").alias("key")).agg(F.sum("n").alias("n"))
    known = stage(groups.join(degrees, ["id", "key"], "left").join(linked, ["id", "key"], "left").select(
        "label", "embedding", (F.coalesce("n", F.lit(0)) + F.col("weight") - 1).alias("n_links"),
        F.coalesce("component", "id").alias("component_id")), "vector-groups")
    # null vectors and labels equal nothing, so they stay alone; so do unusable ones, which have no group
    return (rows.withColumn("usable", F.coalesce(usable, F.lit(False))).join(known.withColumn("usable", F.lit(True)),
                                                                             ["usable", "label", "embedding"], "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0).cast("long")).alias("n_links"),
                    F.coalesce("component_id", "vec_id").alias("component_id"))
            .withColumn("kept", F.coalesce(F.col("vec_id") == F.col("component_id"), F.lit(True))))


def vector_links_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Near-duplicate groups of all embeddings."""
    return link_vectors(read_table(spark, data_dir, "embeddings"))
