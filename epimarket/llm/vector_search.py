"""Exact search for the vectors with the highest inner products, with cover trees on both sides.

Vectors are scaled to integers, so that scores are exact. Queries and the
vectors of each task are indexed in cover trees: balls within balls, each
centred on one of its members. A pair of balls is skipped when even their
closest members could not beat the worst k-th score in the query ball. Both
radii enter that bound. Balls whose members lie far apart are scored whole.

Queries travel to the tasks in parts of a bounded size; every part meets all
vectors. What a task returns is its own k best per query.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from epimarket.llm.texts import read_table

# Sums of products stay exact in doubles while the squared lengths of both vectors are below this.
_LONGEST_SQUARED = float(1 << 53)
_PROBES = 16


class CoverTree:
    """Balls over integer vectors (``vectors``, one row each, as doubles) with their ``ids``.

    Rows are reordered so that a ball is a range of rows that starts with its
    centre. Ball 0 holds all; the balls within ``i`` are ``children[i]``.
    """

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, leaf_rows: int = 16, shrink: float = 1.3):
        order = np.arange(len(ids))
        squared = (vectors ** 2).sum(1)
        begin, end, radius, children = [0], [len(ids)], [0.0], [range(0)]
        i = 0
        while i < len(begin):
            rows = order[begin[i]:end[i]]
            apart = self._distances(vectors, squared, rows, rows[0])
            radius[i] = float(apart.max())
            if len(rows) > leaf_rows and radius[i] > 0:
                groups = self._cover(vectors, squared, rows, apart, radius[i] / shrink)
                if groups:
                    order[begin[i]:end[i]] = np.concatenate(groups)
                    edges = begin[i] + np.cumsum([0] + [len(g) for g in groups])
                    children[i] = range(len(begin), len(begin) + len(groups))
                    begin += edges[:-1].tolist()
                    end += edges[1:].tolist()
                    radius += [0.0] * len(groups)
                    children += [range(0)] * len(groups)
            i += 1
        self.ids, self.vectors = ids[order], vectors[order]
        self.begin, self.end, self.radius, self.children = np.array(begin), np.array(end), np.array(radius), children
        self.centres = self.vectors[self.begin]
        self.lengths = np.sqrt((self.centres ** 2).sum(1))

    @staticmethod
    def _distances(vectors: np.ndarray, squared: np.ndarray, rows: np.ndarray, centre: int) -> np.ndarray:
        return np.sqrt(np.maximum(squared[rows] + squared[centre] - 2 * (vectors[rows] @ vectors[centre]), 0))

    def _cover(self, vectors, squared, rows, apart, reach) -> list[np.ndarray]:
        """Members by the first centre within ``reach``; every centre lies outside the earlier ones' reach.

        Empty if the first centres have hardly any other member within reach.
        """
        groups, left = [rows[apart <= reach]], rows[apart > reach]
        while len(left):
            if len(groups) == _PROBES and len(rows) - len(left) < 2 * _PROBES:
                return []
            near = self._distances(vectors, squared, left, left[0]) <= reach
            near[0] = True
            groups.append(left[near])
            left = left[~near]
        return groups


class BestMatches:
    """The k best (score, id) of every query, better meaning a higher score, then a smaller id."""

    def __init__(self, queries: CoverTree, k: int):
        self.queries, self.k = queries, k
        self.scores = np.full((len(queries.ids), k), -np.inf)
        self.ids = np.full((len(queries.ids), k), np.iinfo(np.int64).max)

    def add(self, first: int, last: int, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Score ``vectors`` for the queries ``first`` to ``last`` and keep the best."""
        k, own = self.k, self.queries.ids[first:last]
        scores = self.queries.vectors[first:last] @ vectors.T
        scores[own[:, None] == ids] = -np.inf
        least = self.scores[first:last, -1]
        if len(ids) > 4 * k:
            least = np.maximum(least, np.partition(scores, len(ids) - k, axis=1)[:, -k])
        row, column = np.nonzero((scores >= least[:, None]) & (scores > -np.inf))
        every_row = np.repeat(np.arange(last - first), k)
        row = np.concatenate([every_row, row])
        score = np.concatenate([self.scores[first:last].ravel(), scores[row[len(every_row):], column]])
        found = np.concatenate([self.ids[first:last].ravel(), ids[column]])
        order = np.lexsort((found, -score, row))
        row = row[order]
        best = order[np.arange(len(row)) - np.searchsorted(row, row) < k]
        self.scores[first:last], self.ids[first:last] = score[best].reshape(-1, k), found[best].reshape(-1, k)

    def search(self, data: CoverTree, step_rows: int = 256, batch_rows: int = 4096) -> int:
        """Compare all queries with ``data``, ball against ball; returns how many pairs of vectors were scored."""
        tree, scored = self.queries, 0
        waiting = [(0, np.array([0]))]
        while waiting:
            ball, others = waiting.pop()
            first, last = int(tree.begin[ball]), int(tree.end[ball])
            bounds = self._bounds(ball, data, others)
            if len(tree.children[ball]):
                others = others[bounds >= self.scores[first:last, -1].min()]
                if len(others):
                    inner = self._open(data, others)
                    waiting += [(child, inner) for child in tree.children[ball]]
                continue
            while len(others):
                worst = self.scores[first:last, -1].min()
                order = np.argsort(-bounds, kind="stable")
                others, bounds = others[order], bounds[order]
                near = int(np.searchsorted(-bounds, -worst, side="right"))
                others, bounds = others[:near], bounds[:near]
                if not len(others):
                    break
                rows = np.cumsum(data.end[others] - data.begin[others])
                take = max(1, int(np.searchsorted(rows, step_rows, side="right")))
                now, others, bounds = others[:take], others[take:], bounds[take:]
                whole = np.array([not data.children[i] for i in now])
                if whole.any():
                    rows = np.concatenate([np.arange(data.begin[i], data.end[i]) for i in now[whole]])
                    for part in range(0, len(rows), batch_rows):
                        piece = rows[part:part + batch_rows]
                        self.add(first, last, data.ids[piece], data.vectors[piece])
                        scored += len(piece) * (last - first)
                if not whole.all():
                    inner = self._open(data, now[~whole])
                    others, bounds = np.append(others, inner), np.append(bounds, self._bounds(ball, data, inner))
        return scored

    def _bounds(self, ball: int, data: CoverTree, others: np.ndarray) -> np.ndarray:
        """The highest product that members of the query ball and of each other ball can have, rounded up."""
        q, radius, length = self.queries.centres[ball], self.queries.radius[ball], self.queries.lengths[ball]
        return (data.centres[others] @ q + radius * data.lengths[others]
                + (length + radius) * data.radius[others]) * (1 + 1e-9) + 1 + 2e-9 * length * data.lengths[others]

    @staticmethod
    def _open(data: CoverTree, balls: np.ndarray) -> np.ndarray:
        """The balls within ``balls``; those without inner ones stay."""
        return np.array([x for i in balls.tolist() for x in (data.children[i] or (i,))])


def integer_vectors(ids: pa.Array, vectors: pa.Array, scale: float) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """(size, ids, floor(scale * vector)) for each vector size in a batch, without vectors that take no part."""
    lengths = vectors.value_lengths().fill_null(0).to_numpy(zero_copy_only=False)
    values = vectors.flatten().cast(pa.float64()).to_numpy(zero_copy_only=False)
    starts = np.cumsum(lengths) - lengths
    keys = ids.fill_null(0).to_numpy(zero_copy_only=False)
    lengths = np.where(ids.is_null().to_numpy(zero_copy_only=False), 0, lengths)
    for size in np.unique(lengths[lengths > 0]).tolist():
        rows = np.flatnonzero(lengths == size)
        with np.errstate(all="ignore"):
            scaled = np.floor(scale * values[starts[rows][:, None] + np.arange(size)])
            fit = (scaled ** 2).sum(1) < _LONGEST_SQUARED
        if fit.any():
            yield size, keys[rows[fit]], scaled[fit]


def _trees(batches: Iterator[pa.RecordBatch], scale: float, block_rows: int) -> Iterator[tuple[int, CoverTree]]:
    """Cover trees over the batches' vectors, ``block_rows`` at a time, with the size of their vectors."""
    held: dict[int, list] = {}
    for batch in batches:
        for size, ids, vectors in integer_vectors(batch.column(0), batch.column(1), scale):
            held.setdefault(size, []).append((ids, vectors))
            if sum(len(x) for x, _ in held[size]) >= block_rows:
                yield size, CoverTree(*map(np.concatenate, zip(*held.pop(size))))
    for size, parts in held.items():
        yield size, CoverTree(*map(np.concatenate, zip(*parts)))


MATCH_SCHEMA = "query_id long, vec_id long, score long"


def nearest_vectors(vectors: DataFrame, is_query: Column, k: int = 5, scale: float = 256.0,
                    part_queries: int = 1 << 15, block_rows: int = 1 << 13) -> DataFrame:
    """The ``k`` highest inner products of every query with all other rows: ``query_id``, ``rank``, ``vec_id``, ``score``.

    ``vectors`` has ``vec_id`` (integer) and ``embedding`` (array of numbers);
    components count as floor(scale * x). Equal scores go by ascending id.
    Queries are the rows for which ``is_query`` holds. Vectors of another size
    than the query's are not compared. Rows with a null id, an empty vector, a
    null or non-finite component, or a scaled length of 2^26.5 or more take no
    part. Rows that repeat an id are candidates each for itself; as a query
    the least of their vectors counts. Fewer than ``k`` candidates give fewer rows.

    ``part_queries`` queries at a time travel to the tasks. With more of them,
    each part's matches are stored before the next part starts.
    """
    spark = vectors.sparkSession
    vectors = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), F.col("embedding").cast("array<double>").alias("embedding"))
    queries = vectors.filter(is_query).groupBy("vec_id").agg(F.min("embedding").alias("embedding"))
    parts = max(1, -(-vectors.filter(is_query).select("vec_id").distinct().count() // part_queries))
    matches = None
    for part in range(parts):
        chosen = queries.filter(F.pmod(F.xxhash64("vec_id"), F.lit(parts)) == part).orderBy("vec_id").toArrow()
        trees: dict[int, list[CoverTree]] = {}
        for size, tree in _trees(chosen.to_batches(), scale, 2 * part_queries):
            trees.setdefault(size, []).append(tree)
        sent = spark.sparkContext.broadcast(trees)

        def search(batches: Iterator[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            best: dict[int, list[BestMatches]] = {}
            for size, data in _trees(batches, scale, block_rows):
                if size not in best:
                    best[size] = [BestMatches(tree, k) for tree in sent.value.get(size, [])]
                for matches in best[size]:
                    matches.search(data)
            for found in (x for own in best.values() for x in own):
                row, column = np.nonzero(found.scores > -np.inf)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(found.queries.ids[row]), pa.array(found.ids[row, column]),
                     pa.array(found.scores[row, column].astype(np.int64))], ["query_id", "vec_id", "score"])

        here = vectors.mapInArrow(search, MATCH_SCHEMA)
        if parts > 1:
            here = here.checkpoint()
            sent.unpersist()
        matches = here if matches is None else matches.union(here)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (matches.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def search_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Five nearest rows of ``embeddings`` for every row whose id is divisible by 50."""
    return nearest_vectors(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 50 == 0)
