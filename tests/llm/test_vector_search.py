"""Vector search against a comparison of all pairs, on vectors made for the tests."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from epimarket.llm.vector_search import BestMatches, CoverTree, nearest_vectors


def made(kind: str, n: int = 3000) -> np.ndarray:
    rng = np.random.default_rng(3)
    if kind == "even":
        x = rng.normal(size=(n, 24))
    elif kind == "clustered":
        x = rng.normal(size=(20, 24))[rng.integers(0, 20, n)] + rng.normal(size=(n, 24)) * 0.02
    else:
        x = rng.integers(-1, 2, (n, 3)).astype(float)
    return np.floor(256 * x)


@pytest.mark.parametrize("kind", ["even", "clustered", "tied"])
def test_ball_against_ball_equals_all_pairs(kind):
    x = made(kind)
    ids = np.random.default_rng(1).permutation(len(x))
    best = BestMatches(CoverTree(ids[:200], x[:200]), 5)
    scored = sum(best.search(CoverTree(ids[i:i + 1000], x[i:i + 1000])) for i in range(0, 3000, 1000))
    where = {v: i for i, v in enumerate(ids.tolist())}
    for row, query in enumerate(best.queries.ids.tolist()):
        scores = x @ x[where[query]]
        order = [i for i in np.lexsort((ids, -scores)) if ids[i] != query][:5]
        assert best.ids[row].tolist() == ids[order].tolist() and best.scores[row].tolist() == scores[order].tolist()
    assert kind != "clustered" or scored < 200 * 3000 / 4


def test_balls_cover_their_members():
    tree = CoverTree(np.arange(3000), made("clustered"))
    for i, inner in enumerate(tree.children):
        apart = np.linalg.norm(tree.vectors[tree.begin[i]:tree.end[i]] - tree.centres[i], axis=1)
        assert apart.max() <= tree.radius[i] + 1e-6
        assert not inner or sum(tree.end[j] - tree.begin[j] for j in inner) == tree.end[i] - tree.begin[i]
    assert sorted(tree.ids.tolist()) == list(range(3000))


@pytest.mark.parametrize("part_queries", [1000, 7])
def test_odd_vectors_ties_and_parts(spark, part_queries):
    rng = np.random.default_rng(5)
    rows = [(i, rng.normal(size=4).round(1).tolist(), "kept") for i in range(200)]
    rows += [(200 + i, [0.5, 0.5, 0.5, 0.5], "kept") for i in range(60)]
    rows += [(300, None, ""), (305, [], ""), (310, [1.0, None, 0.0, 0.0], ""), (315, [float("nan")] * 4, ""),
             (320, [float("inf"), 0.0, 0.0, 0.0], ""), (325, [1.0, 2.0], ""), (None, [9.0] * 4, ""), rows[8]]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, rank string").repartition(3)
    got = {}
    for r in nearest_vectors(table, F.col("vec_id") % 5 == 0, 5, part_queries=part_queries).collect():
        got.setdefault(r.query_id, {})[r["rank"]] = (r.vec_id, r.score)
    known = [(i, np.floor(256 * np.array(v, np.float32).astype(float))) for i, v, _ in rows if i is not None and (i < 300)]
    for query in range(0, 260, 5):
        own = dict(known)[query]
        want = sorted(((-int(own @ v), i) for i, v in known if i != query))[:5]
        assert got.pop(query) == {n + 1: (i, -s) for n, (s, i) in enumerate(want)}
    assert got == {}
    assert nearest_vectors(table.limit(0), F.lit(True)).count() == 0
