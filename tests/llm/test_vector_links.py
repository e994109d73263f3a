"""The vector join against comparing all pairs, with clusters planted in made-up vectors."""

from __future__ import annotations

import numpy as np
import pytest

from tradelens.llm import vector_links


def planted(rng: np.random.Generator) -> list[tuple]:
    """Groups of near vectors in three labels, equal vectors, repeated ids and unusable rows."""
    rows, centres = [], rng.normal(size=(40, 8))
    for number in range(900):
        centre = centres[number % 40] if number % 3 else rng.normal(size=8)
        vector = (centre + rng.normal(scale=0.15, size=8)) * rng.uniform(0.1, 9)
        rows.append((number, vector.tolist(), number % 7 // 3))
    rows += [(5000 + n, rows[n][1], rows[n][2]) for n in range(0, 60, 3)]
    rows += [(7, (-np.array(rows[7][1])).tolist(), rows[7][2]), (9000, [0.0] * 8, 1), (9001, None, 1),
             (9002, rows[1][1], None), (9003, [1.0, 2.0], 1)]
    return rows


def all_pairs(rows: list[tuple]) -> list[tuple]:
    """Links and smallest reachable id of each row, by comparing every pair."""
    links = {n: set() for n in range(len(rows))}
    units = [None if v is None or not any(v) or label is None else np.array(v) / np.linalg.norm(v) for _, v, label in rows]
    for a, one in enumerate(units):
        for b in range(a):
            two = units[b]
            if one is not None and two is not None and rows[a][2] == rows[b][2] and len(one) == len(two) and one @ two >= 0.93:
                links[a].add(b), links[b].add(a)
    smallest = {}
    for n in sorted(links, key=lambda n: rows[n][0]):
        reached = [n]
        while reached:
            at = reached.pop()
            if at not in smallest:
                smallest[at] = rows[n][0]
                reached += links[at]
    return sorted((rows[n][0], len(links[n]), smallest[n]) for n in links)


@pytest.mark.parametrize("block_bytes", [3000, vector_links.BLOCK_BYTES])
def test_links_equal_those_of_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(vector_links, "BLOCK_BYTES", block_bytes)
    rows = planted(np.random.default_rng(3))
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    got = sorted((r.vec_id, r.n_links, r.component_id) for r in vector_links.link_vectors(vectors).collect())
    want = all_pairs(rows)
    assert got == want
    assert sum(n for _, n, _ in want) > 2000


def test_an_empty_table_has_no_links(spark):
    assert vector_links.link_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int")).isEmpty()
